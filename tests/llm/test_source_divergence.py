import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import lit

from starsift.llm import source_divergence
from starsift.llm.source_divergence import (
    SOURCE_DIVERGENCE_SQL,
    PatternTree,
    audit_document_sources,
    audit_sources,
)
from tests.comparison import assert_same_rows, assert_same_table
from tests.llm.corpus_sql import run_corpus_sql


def reference_source_divergence(
    rows: list[dict], min_documents: int, smoothing: int = 2
) -> list[tuple]:
    counts = defaultdict(lambda: defaultdict(Counter))
    doc_freq = defaultdict(Counter)
    for row in rows:
        terms = [
            term.decode()
            for term in re.findall(
                rb"[a-z\x80-\xff]+", (row["text"] or "").encode().lower()
            )
        ]
        counts[row["lang"] or ""][row["source"] or ""].update(terms)
        doc_freq[row["lang"] or ""].update(set(terms))

    def chi_square(p: int, q: int) -> int:
        return (p - q) ** 2 // (p + q)

    def estimate_distribution(
        term_counts: Counter, vocabulary: list[str]
    ) -> dict[str, int]:
        total = sum(term_counts[term] + smoothing for term in vocabulary)
        return {
            term: 1 + 10**9 * (term_counts[term] + smoothing) // total
            for term in vocabulary
        }

    results = []
    for lang, sources in counts.items():
        vocabulary = [term for term, n in doc_freq[lang].items() if n >= min_documents]
        pooled = estimate_distribution(sum(sources.values(), Counter()), vocabulary)
        by_source = {
            source: estimate_distribution(term_counts, vocabulary)
            for source, term_counts in sources.items()
        }
        for source, probs in by_source.items():
            pairs = {
                name: sum(map(chi_square, probs.values(), other.values()))
                for name, other in by_source.items()
            }
            del pairs[source]
            terms = {
                t: chi_square(probs[t], pooled[t])
                for t in vocabulary
                if sources[source][t] and probs[t] > pooled[t]
            }
            for section, scores, limit in (("pair", pairs, None), ("term", terms, 10)):
                ranked = sorted(
                    scores.items(), key=lambda entry: (-entry[1], entry[0])
                )[:limit]
                results += [
                    (lang, source, section, *entry, rank)
                    for rank, entry in enumerate(ranked, start=1)
                ]
    return results


@pytest.mark.parametrize("min_documents", [1, 10, 1000])
def test_edge_case_documents_match_reference(odd_documents, odd_rows, min_documents):
    documents = odd_documents.withColumns(
        dict.fromkeys(["group", "language", "term", "count"], lit("extra"))
    )
    assert_same_rows(
        audit_sources(documents, min_documents).collect(),
        reference_source_divergence(odd_rows, min_documents),
    )


@pytest.mark.usefixtures("as_if_large")
def test_many_sources_and_small_pattern_trees(spark, odd_rows, monkeypatch):
    for name, value in {
        "TREE_CELLS": 100,
        "SPLIT_BLOCK_BYTES": 2000,
        "COMBINED_BYTES": 9000,
    }.items():
        monkeypatch.setattr(source_divergence, name, value)
    rows = [
        {
            "text": row["text"],
            "lang": "alone" if idx == 14 else "en",
            "source": f"s{idx % 40}",
        }
        for idx, row in enumerate(odd_rows)
    ]
    documents = spark.createDataFrame(rows, "text string, lang string, source string")
    assert_same_rows(
        audit_sources(documents, 2).collect(), reference_source_divergence(rows, 2)
    )


def test_scaled_counts_exceeding_64_bits_do_not_overflow(odd_documents, odd_rows):
    actual = audit_sources(odd_documents, 3, smoothing=10**13).collect()
    assert_same_rows(actual, reference_source_divergence(odd_rows, 3, smoothing=10**13))


def test_rows_with_common_prefix_share_nodes():
    rows = [[0, 1, 2], [0, 1, 3], [0, 1], [1, 2]]
    multiplicities = [5, 1, 2, 7]
    items = np.concatenate(rows)
    tree = PatternTree.of(
        items, np.array(list(map(len, rows))), np.array(multiplicities)
    )
    visits = [
        (items[tree.cells[ancestor]], items[tree.cells[node]], tree.n_terms[node])
        for ancestors, nodes in tree.lineages()
        for ancestor, node in zip(ancestors, nodes)
    ]
    assert len(tree.parents) == 6
    assert sorted(visits) == [
        (0, 1, 8),
        (0, 2, 5),
        (0, 3, 1),
        (1, 2, 5),
        (1, 2, 7),
        (1, 3, 1),
    ]


def test_job_matches_reference_sql(spark, medium_dir):
    expected = run_corpus_sql(SOURCE_DIVERGENCE_SQL, medium_dir)
    assert_same_table(audit_document_sources(spark, medium_dir).toArrow(), expected)


def test_empty_input(spark, empty_corpus):
    assert audit_document_sources(spark, empty_corpus).isEmpty()

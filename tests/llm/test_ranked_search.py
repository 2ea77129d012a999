import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from starsift import runtime
from starsift.llm import ranked_search
from starsift.llm.ranked_search import (
    TOP_DOCUMENTS_SQL,
    Bm25,
    QueryNode,
    mine_shared_sets,
    search_benchmark_items,
    search_documents,
)
from tests.comparison import assert_same_rows, assert_same_table
from tests.llm.corpus_sql import run_corpus_sql


def count_terms(text: str | None) -> Counter:
    return Counter(re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower()))


def reference_ranked_search(
    documents: list[dict], queries: list[tuple], k: int
) -> list[tuple]:
    corpus = [
        (row["doc_id"], terms)
        for row in documents
        if (terms := count_terms(row["text"]))
    ]
    n_terms = sum(terms.total() for _, terms in corpus)
    doc_freq = Counter(t for _, terms in corpus for t in terms)
    results = []
    for item_id, query in set(queries):
        scores, query_terms = [], count_terms(query)
        for doc_id, terms in corpus:
            norm = 75 + 25 * terms.total() * len(corpus) // n_terms
            score = 0
            for term in query_terms.keys() & terms.keys():
                idf = math.floor(
                    1000 * math.log((2 * len(corpus) + 2) / (2 * doc_freq[term] + 1))
                )
                score += (
                    query_terms[term]
                    * idf
                    * (10**9 * terms[term] // (1000 * terms[term] + 12 * norm))
                )
            scores += [(doc_id, score)] if score > 0 else []
        scores.sort(key=lambda pair: (-pair[1], pair[0] is None, pair[0] or 0))
        results += [
            (item_id, rank, *pair) for rank, pair in enumerate(scores[:k], start=1)
        ]
    return results


@pytest.fixture(scope="module")
def odd_queries(odd_rows) -> list[tuple]:
    """Return queries covering every edge-case text, overlapping excerpts, and null or duplicate IDs."""
    words = odd_rows[14]["text"].split()
    texts = [
        *(row["text"] for row in odd_rows[:25]),
        *(" ".join(words[i : i + 30]) for i in range(0, 100, 5)),
    ]
    return [
        *enumerate(texts),
        (3, texts[3]),
        (4, "la LA one"),
        (None, "words two 123"),
        (99, "nowhere0to0be0found"),
    ]


def search(spark, documents, queries: list[tuple], k: int) -> list:
    rows = [(*query, "extra", "extra") for query in queries]
    queries_df = spark.createDataFrame(
        rows, "item_id long, text string, query string, term string"
    )
    return search_documents(documents, queries_df, k).collect()


def test_edge_case_documents_and_queries_match_reference(
    spark, odd_documents, odd_rows, odd_queries
):
    assert_same_rows(
        search(spark, odd_documents, odd_queries, 100),
        reference_ranked_search(odd_rows, odd_queries, 100),
    )


@pytest.mark.usefixtures("as_if_large")
def test_matches_reference_with_many_shards_and_blocks(
    spark, odd_documents, odd_rows, odd_queries, monkeypatch
):
    overrides = {
        "SEGMENT_BYTES": 3000,
        "SHARD_DOCUMENTS": 9,
        "BLOCK_QUERIES": 20,
        "MAX_SHARED_NODES": 16,
    }
    for name, value in (overrides | {"SHARDS_PER_MERGE": 3}).items():
        monkeypatch.setattr(ranked_search, name, value)
    assert_same_rows(
        search(spark, odd_documents, odd_queries, 2),
        reference_ranked_search(odd_rows, odd_queries, 2),
    )


@pytest.mark.parametrize(
    ("team_blocks", "n_copies"), [(16, 1), (4, 3)], ids=["one team", "three teams"]
)
def test_postings_are_shuffled_once_per_query_block_group(
    spark, odd_documents, odd_rows, odd_queries, monkeypatch, team_blocks, n_copies
):
    replica_counts = set()

    def spy_group_by_tile(df, n_tiles):
        if "segment" in df.columns:
            replica_counts.update(
                count
                for _, count in df.filter("term = ''")
                .groupBy("segment")
                .count()
                .collect()
            )
        return runtime.group_by_tile(df, n_tiles)

    overrides = {
        "SEGMENT_BYTES": 3000,
        "SHARD_DOCUMENTS": 18,
        "BLOCK_QUERIES": 5,
        "TEAM_BLOCKS": team_blocks,
    }
    for name, value in (overrides | {"group_by_tile": spy_group_by_tile}).items():
        monkeypatch.setattr(ranked_search, name, value)
    assert_same_rows(
        search(spark, odd_documents, odd_queries, 3),
        reference_ranked_search(odd_rows, odd_queries, 3),
    )
    assert replica_counts == {n_copies}


def test_job_matches_reference_sql(spark, medium_dir):
    expected = run_corpus_sql(TOP_DOCUMENTS_SQL, medium_dir)
    assert_same_table(search_benchmark_items(spark, medium_dir).toArrow(), expected)


def test_empty_inputs_and_texts_without_terms(spark, odd_documents):
    assert search(spark, odd_documents.limit(0), [(1, "one")], 5) == []
    assert search(spark, odd_documents.filter("text IS NULL"), [(1, "one")], 5) == []
    assert search(spark, odd_documents, [], 5) == []


def test_query_graph_preserves_terms_and_reduces_additions():
    rng = random.Random(0)
    coverages = {f"t{idx}": 1 / (idx + 1) for idx in range(300)}
    queries = [
        Counter(rng.choices(list(coverages), list(coverages.values()), k=25))
        for _ in range(300)
    ]
    nodes = mine_shared_sets(
        [
            (query_id, term, terms[term], coverages[term])
            for query_id, terms in enumerate(queries)
            for term in terms
        ]
    )

    def expand_terms(node: QueryNode) -> Counter:
        return sum(
            (expand_terms(nodes[child]) for child in node.parts),
            Counter(dict(zip(node.terms, node.factors))),
        )

    assert [expand_terms(node) for node in nodes if node.query is not None] == queries
    assert all(
        child < idx and nodes[child].query is None
        for idx, node in enumerate(nodes)
        for child in node.parts
    )
    assert any(node.parts for node in nodes if node.query is None)
    assert sum(len(node.terms) + len(node.parts) for node in nodes) < sum(
        map(len, queries)
    )
    postings_read = sum(coverages[term] for node in nodes for term in node.terms)
    assert postings_read < 0.1 * sum(
        coverages[term] for terms in queries for term in terms
    )


def test_length_norms_do_not_overflow_on_large_corpus():
    norms = Bm25(n_documents=10**11, n_terms=10**14).length_norms(
        np.array([0, 1000, 10**9])
    )
    assert norms.tolist() == [75, 100, 25_000_075]

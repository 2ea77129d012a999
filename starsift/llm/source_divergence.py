"""Pairwise lexical divergence between the sources of each language, and each source's most distinctive terms.

The divergence of two sources is the triangular discrimination of their smoothed term probabilities, the sum of
(p - q)^2 / (p + q) over the language's vocabulary. The term-source count matrix is sparse, so the sum is split into
three components, none of which enumerates zero counts:

1. a baseline that assumes all counts are zero in both sources, which is a constant times the vocabulary size;
2. a correction for the terms present in each source, computed from that source's histogram of counts;
3. a correction for the terms present in both. Each term's nonzero counts, ordered by source, form a path in a
   frequent-pattern tree (Han, Pei and Yin, SIGMOD 2000). Paths with a common prefix share nodes, so the correction
   is computed once per (ancestor, node) pair and weighted by the number of terms that pass through the node.

All calculations use integer arithmetic, with probabilities stored as fixed-point values scaled by 10^9.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    call_function,
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    greatest,
    inline,
    least,
    lit,
    row_number,
    sequence,
    sort_array,
    stack,
    struct,
    xxhash64,
)

from starsift.functions.matrices import list_lengths
from starsift.llm.batches import iter_blocks
from starsift.llm.terms import LETTER_TERM_PATTERN, count_terms, terms_sql
from starsift.operators.joins import LookupTable, join_lookup
from starsift.operators.ordering import top_k_per_group, with_position
from starsift.runtime import materialize, repartition_by_keys

MIN_DOCUMENTS, SMOOTHING, TOP_TERMS = 10, 2, 10
PROBABILITY_SCALE = 1_000_000_000
# Bytes of text per tokenization block, and per map-side aggregation before the shuffle.
SPLIT_BLOCK_BYTES = 4 << 20
COMBINED_BYTES = 32 << 20
# Approximate maximum number of nonzero counts per FP-tree.
TREE_CELLS = 500_000
# Length of the path prefix used as the range partitioning key.
PLACING_CELLS = 4

SOURCE_DIVERGENCE_SQL = f"""
WITH texts AS (
    SELECT row_number() OVER () AS place, coalesce(lang, '') AS lang, coalesce(source, '') AS source, text
    FROM documents
),
uses AS (SELECT place, lang, source, unnest({terms_sql("text", LETTER_TERM_PATTERN)}) AS term FROM texts),
kept AS (SELECT lang, term, count(*) AS n FROM uses GROUP BY ALL HAVING count(DISTINCT place) >= {MIN_DOCUMENTS}),
overall AS (
    SELECT lang, term, 1 + {PROBABILITY_SCALE} * (n + {SMOOTHING}) // sum(n + {SMOOTHING}) OVER (PARTITION BY lang) AS q
    FROM kept
),
counts AS (
    SELECT lang, source, term, count(place) AS n
    FROM (SELECT DISTINCT lang, source FROM texts) JOIN kept USING (lang) LEFT JOIN uses USING (lang, source, term)
    GROUP BY lang, source, term
),
shares AS (
    SELECT *, 1 + {PROBABILITY_SCALE} * (n + {SMOOTHING}) // sum(n + {SMOOTHING}) OVER (PARTITION BY lang, source) AS p
    FROM counts
    UNION ALL BY NAME
    SELECT DISTINCT lang, source, '' AS term, 1 AS p FROM texts
),
findings AS (
    SELECT lang, a.source, 'pair' AS part, b.source AS item, sum((a.p - b.p) * (a.p - b.p) // (a.p + b.p)) AS value
    FROM shares a JOIN shares b USING (lang, term)
    WHERE a.source <> b.source
    GROUP BY ALL
    UNION ALL
    SELECT lang, source, 'term', term, (p - q) * (p - q) // (p + q)
    FROM shares JOIN overall USING (lang, term)
    WHERE n > 0 AND p > q
)
SELECT lang, source, part, item, value::BIGINT AS value,
       (row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item))::INT AS rank
FROM findings
QUALIFY part = 'pair' OR rank <= {TOP_TERMS}
"""


class PatternTree(NamedTuple):
    """An FP-tree stored as per-node arrays: parent index (-1 for children of the root), item index and term count."""

    parents: np.ndarray
    cells: np.ndarray
    n_terms: np.ndarray

    @classmethod
    def of(
        cls, items: np.ndarray, lengths: np.ndarray, weights: np.ndarray
    ) -> PatternTree:
        """Build the tree level by level from weighted paths, given their flattened ``items`` and ``lengths``."""
        starts = np.cumsum(lengths) - lengths
        rows = np.arange(len(lengths))
        current_nodes = np.full(len(rows), -1)
        levels = []
        n_nodes = 0
        for depth in range(lengths.max()):
            rows = rows[lengths[rows] > depth]
            item_indices = starts[rows] + depth
            children = np.unique_all(
                (current_nodes[rows] + 1) << 32 | items[item_indices]
            )
            n_terms = np.zeros(len(children.values), np.int64)
            np.add.at(n_terms, children.inverse_indices, weights[rows])
            levels.append(
                (
                    current_nodes[rows[children.indices]],
                    item_indices[children.indices],
                    n_terms,
                )
            )
            current_nodes[rows] = n_nodes + children.inverse_indices
            n_nodes += len(n_terms)
        return cls(*map(np.concatenate, zip(*levels)))

    def lineages(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield every (ancestor, node) pair once: all parents, then all grandparents, and so on."""
        nodes = np.arange(len(self.parents))
        ancestors = self.parents
        while (has_ancestor := ancestors >= 0).any():
            nodes = nodes[has_ancestor]
            ancestors = ancestors[has_ancestor]
            yield ancestors, nodes
            ancestors = self.parents[ancestors]


def _pair_corrections(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial corrections (low, high, value) for terms in both sources, from (path, n_terms) rows."""

    def divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
        return (p - q) ** 2 // (p + q)

    for batch in batches:
        tree_ids = np.cumsum(list_lengths(batch["path"])) // TREE_CELLS
        for start, end in pairwise(
            [*np.flatnonzero(np.diff(tree_ids, prepend=-1)), len(batch)]
        ):
            paths = batch["path"][start:end]
            groups, probs, floors = (
                field.to_numpy().astype(np.int64) for field in paths.flatten().flatten()
            )
            items = np.unique_inverse(groups << 32 | probs).inverse_indices
            tree = PatternTree.of(
                items, list_lengths(paths), batch["n_terms"][start:end].to_numpy()
            )
            for ancestors, nodes in tree.lineages():
                low = tree.cells[ancestors]
                high = tree.cells[nodes]
                with_high = divergence(probs[low], probs[high]) - divergence(
                    floors[low], probs[high]
                )
                without_high = divergence(probs[low], floors[high]) - divergence(
                    floors[low], floors[high]
                )
                corrections = (with_high - without_high) * tree.n_terms[nodes]
                pairs = pa.table(
                    {"low": groups[low], "high": groups[high], "value": corrections}
                )
                yield from _aggregate_table(
                    pairs, ["low", "high"], value="sum"
                ).to_batches()


def _count_by_source(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate the document frequency and nonzero per-group counts of each (language, term), chunk by chunk."""

    def count_block(block: pa.RecordBatch) -> pa.Table:
        term_counts = count_terms(block["text"], with_digits=False)
        term_groups = np.unique_all(
            term_counts.codes << 32 | block["group"].to_numpy()[term_counts.rows]
        )
        rows = term_counts.rows[term_groups.indices]
        return pa.table(
            {
                "language": block["language"].take(rows),
                "term": term_counts.terms.take(term_counts.codes[term_groups.indices]),
                "groups": block["group"].take(rows),
                "counts": np.bincount(
                    term_groups.inverse_indices, term_counts.counts
                ).astype(np.int64),
                "n_documents": term_groups.counts,
            }
        )

    for chunk in iter_blocks(batches, COMBINED_BYTES):
        counts = pa.concat_tables(
            map(count_block, iter_blocks([chunk], SPLIT_BLOCK_BYTES))
        )
        counts = _aggregate_table(
            counts, ["language", "term", "groups"], counts="sum", n_documents="sum"
        )
        terms = _aggregate_table(
            counts,
            ["language", "term"],
            n_documents="sum",
            groups="list",
            counts="list",
        )
        yield from terms.to_batches()


def _aggregate_table(table: pa.Table, keys: list[str], **aggregations: str) -> pa.Table:
    grouped = table.group_by(keys, use_threads=False).aggregate(
        list(aggregations.items())
    )
    agg_columns = [f"{name}_{function}" for name, function in aggregations.items()]
    return grouped.select([*keys, *agg_columns]).rename_columns([*keys, *aggregations])


def audit_sources(
    documents: DataFrame,
    min_documents: int = MIN_DOCUMENTS,
    smoothing: int = SMOOTHING,
    top_terms: int = TOP_TERMS,
) -> DataFrame:
    """Compare the sources within each language and return rows of (lang, source, part, item, value, rank).

    A language's vocabulary is the terms in at least ``min_documents`` of its documents, and ``smoothing`` is added to
    each term count. Rows with part 'pair' give the divergence from each other source in the language. Rows with part
    'term' list the ``top_terms`` that occur in the source and are most overrepresented relative to the whole language.
    Rows are ranked by value descending, with ties broken by item ascending.

    A null ``text``, ``lang`` or ``source`` is treated as an empty string. Texts are not truncated and rows are not
    deduplicated. Sources with no terms are still compared, and all divergences are 0 if the vocabulary is empty. Other
    columns are ignored, and empty input returns no rows.
    """
    texts = documents.select(
        *(coalesce(name, lit("")).alias(name) for name in ("lang", "source", "text"))
    )
    group_ids = _assign_group_ids(texts)
    counts = materialize(
        _vocabulary_counts(group_ids.join(texts, ["lang", "source"]), min_documents)
    )

    def smoothed_prob(count: Column, total_col: str) -> Column:
        # Cast to decimal because a count scaled by 10^9 can overflow 64 bits in a large corpus.
        scaled = (count + smoothing).cast("decimal(20, 0)") * PROBABILITY_SCALE
        return 1 + _integer_divide(
            scaled, greatest(col(total_col) + smoothing * col("n_vocabulary"), lit(1))
        )

    totals = counts.groupBy("language", "group").agg(
        F.sum("count").alias("group_total"), count_if("is_first").alias("n_first")
    )
    totals = materialize(
        group_ids.table.join(totals, ["language", "group"], "left").fillna(0)
    )
    languages = totals.groupBy("language").agg(
        F.sum("group_total").alias("language_total"),
        F.sum("n_first").alias("n_vocabulary"),
    )
    groups = LookupTable(
        join_lookup(totals, languages, ["language"]).withColumn(
            "floor", smoothed_prob(lit(0), "group_total")
        )
    )
    probs = groups.join(counts.drop("language"), ["group"]).withColumn(
        "share", smoothed_prob(col("count"), "group_total")
    )

    order = [desc("value"), "item"]
    overrepresented = (
        probs.withColumn(
            "overall", smoothed_prob(col("language_count"), "language_total")
        )
        .filter(col("share") > col("overall"))
        .select(
            "group",
            col("term").alias("item"),
            _triangular_discrimination("share", "overall").alias("value"),
        )
    )
    terms = top_k_per_group(overrepresented, ["group"], order, top_terms).withColumn(
        "part", lit("term")
    )
    source_names = groups.table.select(
        col("group").alias("other"), col("source").alias("item")
    )
    pairs = (
        groups.join(_pairwise_divergences(probs, groups), ["other"], view=source_names)
        .drop("other")
        .withColumns(
            {
                "rank": row_number().over(Window.partitionBy("group").orderBy(*order)),
                "part": lit("pair"),
            }
        )
    )
    return groups.join(pairs.unionByName(terms), ["group"]).select(
        "lang", "source", "part", "item", "value", "rank"
    )


def _assign_group_ids(texts: DataFrame) -> LookupTable:
    """Assign a ``group`` ID to each (lang, source). A language's IDs range from ``language`` to ``last_group``."""
    group_ids = with_position(
        materialize(texts.select("lang", "source").distinct()),
        ["lang", "source"],
        "group",
    )
    group_ids = group_ids.withColumn("group", col("group").cast("int"))
    id_ranges = group_ids.groupBy("lang").agg(
        F.min("group").alias("language"), F.max("group").alias("last_group")
    )
    return LookupTable(join_lookup(group_ids, id_ranges, ["lang"]))


def _vocabulary_counts(texts: DataFrame, min_documents: int) -> DataFrame:
    """Compute each vocabulary term's nonzero ``count`` per group and its ``language_count`` in a single shuffle."""
    term_window = Window.partitionBy("language", "term")
    schema = "language int, term string, n_documents long, groups array<int>, counts array<bigint>"
    return (
        texts.select("language", "group", "text")
        .mapInArrow(_count_by_source, schema)
        .withColumn("n_documents", F.sum("n_documents").over(term_window))
        .filter(col("n_documents") >= min_documents)
        .select(
            "language",
            "term",
            inline(arrays_zip("groups", "counts")).alias("group", "count"),
        )
        .groupBy("language", "term", "group")
        .agg(F.sum("count").alias("count"))
        .withColumns(
            {
                "language_count": F.sum("count").over(term_window),
                "is_first": col("group") == F.min("group").over(term_window),
            }
        )
    )


def _pairwise_divergences(probs: DataFrame, groups: LookupTable) -> DataFrame:
    """Return the divergence (group, other, value) for every pair of groups in a language, in both directions."""
    other_floors = groups.table.select(
        col("group").alias("other"), col("floor").alias("other_floor")
    )

    def explode_pairs(df: DataFrame, start_col: str, value: Column) -> DataFrame:
        pairs = df.withColumn(
            "other", explode(sequence(start_col, "last_group"))
        ).filter("other != group")
        low = least("group", "other").alias("low")
        high = greatest("group", "other").alias("high")
        return groups.join(pairs, ["other"], view=other_floors).select(
            low, high, value.alias("value")
        )

    baseline = _triangular_discrimination("floor", "other_floor")
    in_neither = explode_pairs(
        repartition_by_keys(groups.table, "group"),
        "group",
        col("n_vocabulary") * baseline,
    )
    histograms = probs.groupBy("group", "language", "last_group", "floor", "share").agg(
        F.count("*").alias("n_terms")
    )
    in_one = explode_pairs(
        repartition_by_keys(histograms, "group", "share"),
        "language",
        col("n_terms")
        * (_triangular_discrimination("share", "other_floor") - baseline),
    )

    path_item = struct("group", col("share").cast("int"), col("floor").cast("int"))
    in_both = (
        probs.groupBy("language", "term")
        .agg(sort_array(collect_list(path_item)).alias("path"))
        .groupBy("path")
        .agg(F.count("*").alias("n_terms"))
        # Co-locate paths with a common prefix; the hash spreads a hot prefix over many trees to avoid skew.
        .repartitionByRange(F.slice("path", 1, PLACING_CELLS), xxhash64("path"))
        .sortWithinPartitions("path")
        .mapInArrow(_pair_corrections, "low long, high long, value long")
    )
    totals = (
        in_neither.union(in_one)
        .union(in_both)
        .groupBy("low", "high")
        .agg(F.sum("value").alias("value"))
    )
    return totals.select(
        stack(lit(2), "low", "high", "high", "low").alias("group", "other"), "value"
    )


def _triangular_discrimination(p: str, q: str) -> Column:
    difference = col(p) - col(q)
    return _integer_divide(difference * difference, col(p) + col(q))


def _integer_divide(dividend: Column, divisor: Column) -> Column:
    """Return the integer quotient. The ``/`` operator would lose precision by converting to double."""
    return call_function("div", dividend, divisor)


def audit_document_sources(
    spark: SparkSession,
    data_dir: str,
    min_documents: int = MIN_DOCUMENTS,
    top_terms: int = TOP_TERMS,
) -> DataFrame:
    """Report pairwise source divergences within each language, and each source's most distinctive terms."""
    return audit_sources(
        spark.read.parquet(f"{data_dir}/documents.parquet"),
        min_documents,
        top_terms=top_terms,
    )

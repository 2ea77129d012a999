"""Exact deduplication by most-significant-digit (MSD) radix partitioning, comparing raw bytes rather than hashes.

Documents are partitioned by their leading bytes, then recursively by the following bytes, until a partition holds a
single text or its texts are exhausted, in which case they are equal. The digit width grows at each level, so even the
longest text needs only a few levels.

A partition too large for one task is split across the cluster, shuffling only its digits and sizes. Every other
partition is shuffled once to a task that finishes splitting it locally. This handles skew: even a text that makes up
a third of the corpus is counted in place and never shuffled to a single task.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    sha2,
    size,
    struct,
    substring,
    when,
    xxhash64,
)

from starsift.functions.columns import quoted
from starsift.llm.batches import iter_blocks
from starsift.operators.joins import LookupTable, join_lookup
from starsift.runtime import materialize

# Size limits for a radix partition processed by a single task.
MAX_PART_ROWS, MAX_PART_BYTES = 1024, 8 << 20
# Bytes of text that a task processes at a time.
BLOCK_BYTES = 8 << 20
FIRST_DIGIT_BYTES = 32
DIGIT_GROWTH = 8
MAX_DIGIT_BYTES = 16 << 20

ADDED_COLUMNS = ("keep_id", "group_size", "kept")

EXACT_DUPLICATES_SQL = """
SELECT doc_id,
       max(doc_id) OVER copies AS keep_id,
       count(*) OVER copies AS group_size,
       row_number() OVER (copies ORDER BY doc_id DESC NULLS LAST) = 1 AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""


def _radix_digit_ranges() -> Iterator[tuple[int, int]]:
    """Yield the (start, end) byte offsets of the radix digit at each level."""
    start, width = 0, FIRST_DIGIT_BYTES
    while True:
        yield start, start + width
        start = start + width
        width = min(width * DIGIT_GROWTH, MAX_DIGIT_BYTES)


def radix_group_texts(texts: pa.Array) -> np.ndarray:
    """Return, for each text, the index of the first row with identical bytes. ``texts`` must not contain nulls."""
    data = texts.cast(pa.large_binary())
    group_ids = np.zeros(len(data), np.int64)
    active_rows = np.arange(len(data))
    for start, end in _radix_digit_ranges():
        if len(active_rows) == 0:
            return group_ids
        keys = pa.table(
            {
                "part": group_ids[active_rows],
                "digit": pc.binary_slice(data, start, end).take(active_rows),
            }
        )
        order = pc.sort_indices(keys, [("part", "ascending"), ("digit", "ascending")])
        active_rows = active_rows[order.to_numpy()]
        is_group_start = np.arange(len(order)) == 0
        for column in keys.take(order).columns:
            is_group_start[1:] |= np.asarray(
                pc.not_equal(column[1:], column[:-1]), dtype=bool
            )
        group_ids[active_rows] = active_rows[is_group_start][
            np.cumsum(is_group_start) - 1
        ]
        is_singleton = is_group_start & np.r_[is_group_start[1:], True]
        is_exhausted = pc.binary_length(data).to_numpy()[active_rows] < end
        active_rows = active_rows[~is_singleton & ~is_exhausted]


def _merge_duplicates(block: pa.RecordBatch) -> pa.RecordBatch:
    """Collapse a block to one row per distinct ``text``, concatenating the ``members`` of its duplicates."""
    group_ids = radix_group_texts(block["text"])
    order = np.argsort(group_ids, stable=True)
    first_rows, starts = np.unique(group_ids[order], return_index=True)
    members = block["members"].take(order)
    merged = pa.ListArray.from_arrays(
        members.offsets.take(np.r_[starts, len(order)]), members.values, members.type
    )
    return (
        block.drop_columns("members").take(first_rows).append_column("members", merged)
    )


def _merge_within_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return map(_merge_duplicates, iter_blocks(batches, BLOCK_BYTES))


def _merge_whole_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge duplicates in rows sorted by ``route``, buffering each block's last key since it may span blocks."""
    pending: list[pa.RecordBatch] = []
    for block in iter_blocks(batches, BLOCK_BYTES):
        rows = pa.concat_batches([*pending, block])
        shuffle_keys = rows["route"].to_numpy()
        last_key_start = int(np.searchsorted(shuffle_keys, shuffle_keys[-1]))
        pending = [rows.slice(last_key_start)]
        if last_key_start:
            yield _merge_duplicates(rows.slice(0, last_key_start))
    yield from map(_merge_duplicates, pending)


def group_exact_duplicates(
    documents: DataFrame,
    max_part_rows: int = MAX_PART_ROWS,
    max_part_bytes: int = MAX_PART_BYTES,
) -> DataFrame:
    """Annotate each row with the maximum id (``keep_id``) and count (``group_size``) of rows with the same ``text``.

    ``kept`` flags exactly one row per group, even if that id is duplicated; a null id is kept only if all ids in the
    group are null. Texts of any length are compared in full without normalization, and a null text equals the empty
    string. Other columns pass through unless they share a name with the three added columns. They must have unique
    names and are serialized as Arrow batches, which support neither year-month intervals nor untyped empty arrays.
    Empty input yields empty output. The two size limits only affect where a partition is split, not the result.
    """
    columns = [name for name in documents.columns if name.lower() not in ADDED_COLUMNS]
    payload = struct(*(quoted(name) for name in columns if name != "text"))
    members = array(
        struct(payload.alias("row"), col("text").isNull().alias("is_null"))
    ).alias("members")
    rows = documents.select(
        lit(0).cast("long").alias("part"),
        coalesce("text", lit("")).alias("text"),
        members,
    )

    small_parts, large_parts = [], []
    for start, end in _radix_digit_ranges():
        rows = rows.withColumn(
            "digit", substring(col("text").cast("binary"), start + 1, end - start)
        )
        oversized = _find_oversized_partitions(rows, max_part_rows, max_part_bytes)
        # The hash only assigns partitions to tasks. Collisions are safe because each task compares the actual bytes.
        shuffle_key = xxhash64(lit(start), "part", "digit").alias("route")
        small_part_rows = (
            oversized.join(rows, ["part", "digit"], "left_anti")
            if oversized.n_rows
            else rows
        )
        small_parts.append(small_part_rows.select(shuffle_key, "text", "members"))
        if oversized.n_rows == 0:
            break
        rows = oversized.join(rows, ["part", "digit"]).select(
            col("subpart").alias("part"), "text", "members"
        )
        if start == 0:
            rows = rows.mapInArrow(_merge_within_blocks, rows.schema)
        rows = materialize(rows.withColumn("bundle", monotonically_increasing_id()))
        is_exhausted = octet_length("text") < end
        large_parts.append(rows.filter(is_exhausted).withColumn("level", lit(start)))
        rows = rows.filter(~is_exhausted)

    resolved = _resolve_small_partitions(reduce(DataFrame.unionByName, small_parts))
    if large_parts:
        resolved = resolved.unionByName(
            _resolve_large_partitions(reduce(DataFrame.unionByName, large_parts))
        )
    text = when(~col("member.is_null"), col("text"))
    return resolved.select("*", posexplode("members").alias("place", "member")).select(
        *(
            (text if name == "text" else col("member.row")[name]).alias(name)
            for name in columns
        ),
        "keep_id",
        "group_size",
        col("place").eqNullSafe(col("kept_place")).alias("kept"),
    )


def _find_oversized_partitions(
    rows: DataFrame, max_rows: int, max_bytes: int
) -> LookupTable:
    """Return the (part, digit) groups too large for one task, each with a ``subpart`` id for the next level."""
    is_large = (F.sum(size("members")) > max_rows) | (
        F.sum(octet_length("text")) > max_bytes
    )
    parts = rows.groupBy("part", "digit").agg(
        (is_large & (count("*") > 1)).alias("is_large")
    )
    return LookupTable(
        parts.filter("is_large").select(
            "part", "digit", monotonically_increasing_id().alias("subpart")
        )
    )


def _max_doc_id() -> Column:
    return array_max("members.row.doc_id")


def _max_doc_id_index() -> Column:
    return coalesce(array_position("members.row.doc_id", _max_doc_id()), lit(1)) - 1


def _resolve_small_partitions(parts: DataFrame) -> DataFrame:
    """Shuffle each small partition to one task and group its duplicates locally."""
    groups = (
        parts.repartition("route")
        .sortWithinPartitions("route")
        .mapInArrow(_merge_whole_parts, parts.schema)
    )
    return groups.select(
        "text",
        "members",
        _max_doc_id().alias("keep_id"),
        size("members").cast("long").alias("group_size"),
        _max_doc_id_index().alias("kept_place"),
    )


def _resolve_large_partitions(partial_groups: DataFrame) -> DataFrame:
    """Aggregate the large partitions whose texts are exhausted and join the results back to their partial groups."""
    group_stats = partial_groups.groupBy("level", "part").agg(
        F.sum(size("members")).alias("group_size"),
        F.max(struct(_max_doc_id().alias("doc_id"), "bundle")).alias("winner"),
    )
    return join_lookup(partial_groups, group_stats, ["level", "part"]).select(
        "text",
        "members",
        col("winner.doc_id").alias("keep_id"),
        "group_size",
        when(col("bundle") == col("winner.bundle"), _max_doc_id_index()).alias(
            "kept_place"
        ),
    )


def drop_exact_duplicates(documents: DataFrame) -> DataFrame:
    """Deduplicate by ``text``, keeping the row flagged by ``group_exact_duplicates``.

    All input columns are preserved, even those whose names appear in ``ADDED_COLUMNS``.
    """
    payload = struct(
        *(quoted(name) for name in documents.columns if name != "text")
    ).alias("others")
    deduped = group_exact_duplicates(
        documents.select("doc_id", "text", payload)
    ).filter("kept")
    return deduped.select(
        *(
            name if name == "text" else deduped["others"][name].alias(name)
            for name in documents.columns
        )
    )


def find_exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which duplicate is kept for each document, with a SHA-256 of its text for downstream tools."""
    grouped = group_exact_duplicates(
        spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    )
    return grouped.select(
        "doc_id",
        *ADDED_COLUMNS,
        sha2(coalesce("text", lit("")), 256).alias("text_sha256"),
    )

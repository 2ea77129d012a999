"""Approximate nearest neighbour search over sparse vectors, in near-linear time in the number of vectors.

Rows are sorted several times by weighted MinHash signatures, so that rows sharing their highest-weighted terms
end up close together. Each sort order is split into equal-sized blocks, which are searched exactly. Unlike hash
buckets, blocks have a bounded size: large groups of duplicates simply span several blocks.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrays_zip,
    arrow_udf,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    every,
    explode,
    flatten,
    floor,
    forall,
    lit,
    posexplode,
    struct,
)

from starsift.functions import cosine
from starsift.functions.matrices import sparse_rows, to_lists
from starsift.operators.ordering import with_position
from starsift.operators.rows import sample_rows
from starsift.operators.similarity import TOP_K, best_matches, best_per_key
from starsift.runtime import group_by_tile, materialize, repartition_by_keys

BLOCK_ROWS = 2048
# Approximate cap on candidate neighbours merged per task. Without it, tasks grow with the table and their sorts spill.
NEIGHBOURS_PER_TASK = 1 << 22

# The number of terms packed into one integer signature, and the bits per term.
_SIGNATURE_TERMS, _TERM_BITS = 5, 12

# A term's probability of coming first in a signature is proportional to its weight raised to this power.
_WEIGHT_POWER = 4


def approximate_neighbours(
    vectors: DataFrame,
    k: int = TOP_K,
    n_orders: int | None = None,
    block_rows: int = BLOCK_ROWS,
    seed: int = 42,
) -> DataFrame:
    """Find up to ``k`` approximate nearest neighbours per row, as (key, neighbour, similarity, rank).

    Cosine similarities are exact, and only those above 0 are returned. More sort orders or larger blocks improve
    recall. By default ``n_orders`` grows logarithmically with the row count; use ``evaluate_neighbours`` to measure
    result quality. ``vectors`` is read several times.
    """
    non_empty = vectors.select("key", "vector").filter(array_size("vector.values") > 0)
    n_rows, downcast_vector = _count_and_downcast(non_empty)
    n_blocks = math.ceil(n_rows / block_rows)
    n_orders = n_orders or 1 + math.ceil(math.log(n_blocks, 6))
    n_tasks = math.ceil(n_rows * n_orders * k / NEIGHBOURS_PER_TASK)

    def partition_by_key(df: DataFrame) -> DataFrame:
        return repartition_by_keys(df, "key", min_tasks=n_tasks)

    @arrow_udf("array<bigint>")
    def compute_signatures(batch: pa.Array) -> pa.Array:
        return to_lists(
            np.column_stack(
                [
                    _weighted_minhash_signatures(batch, [seed, order])
                    for order in range(n_orders)
                ]
            )
        )

    # Sort keys without their vectors. Each vector is shuffled once to join its tile IDs, then once per tile.
    signatures = materialize(
        non_empty.select("key", compute_signatures("vector").alias("signatures"))
    )
    exploded = signatures.select(
        "key", posexplode("signatures").alias("order", "signature")
    )
    indexed = with_position(exploded, ["order", "signature", "key"], "place")
    block = floor(col("place") % n_rows * float(n_blocks) / n_rows)
    tile = (col("order").cast("long") * n_blocks + block).alias("tile")
    tiles = (
        partition_by_key(indexed.select("key", tile))
        .groupBy("key")
        .agg(collect_set("tile").alias("tiles"))
    )
    with_tiles = partition_by_key(non_empty.select("key", downcast_vector)).join(
        tiles, "key"
    )
    replicated = with_tiles.select("key", "vector", explode("tiles").alias("tile"))
    blocks = group_by_tile(replicated, n_orders * n_blocks, tiles_per_task=16)
    key_type = non_empty.schema["key"].dataType.simpleString()
    list_type = f"array<struct<neighbour: {key_type}, similarity: double>>"

    @arrow_udf(list_type)
    def top_k_distinct_udf(candidates: pa.Array) -> pa.Array:
        return cosine.top_k_distinct(candidates, k)

    candidate_lists = blocks.applyInArrow(
        lambda block: cosine.neighbour_lists(block, k),
        f"key {key_type}, found {list_type}",
    )
    # Each key has at most one list of k entries per sort order. Two plain arrays halve its shuffle size.
    shuffled = partition_by_key(
        candidate_lists.select("key", "found.neighbour", "found.similarity")
    )
    merged = shuffled.groupBy("key").agg(
        flatten(collect_list(arrays_zip("neighbour", "similarity"))).alias("found")
    )
    ranked = merged.select("key", posexplode(top_k_distinct_udf("found")))
    return ranked.select("key", "col.*", (col("pos") + 1).alias("rank"))


def evaluate_neighbours(
    vectors: DataFrame,
    neighbours: DataFrame,
    k: int = TOP_K,
    n_probes: int = 200,
    seed: int = 42,
) -> DataFrame:
    """Evaluate approximate ``neighbours`` against an exact search for a random sample of probe vectors.

    Returns one row with the number of probes that have neighbours, and the mean and minimum ratio of
    approximate to exact total similarity.
    """
    non_empty = vectors.select("key", "vector").filter(array_size("vector.values") > 0)
    probes = materialize(sample_rows(non_empty, "key", n_probes, seed))
    exact_matches = best_per_key(
        best_matches(probes, non_empty, k + 1).filter(col("key") != col("neighbour")), k
    )
    exact_totals = materialize(
        exact_matches.groupBy("key").agg(F.sum("similarity").alias("best"))
    )
    approx_matches = neighbours.join(broadcast(exact_totals), "key", "left_semi")
    approx_totals = approx_matches.groupBy("key").agg(
        F.sum("similarity").alias("found")
    )
    ratio = coalesce("found", lit(0)) / col("best")
    return exact_totals.join(approx_totals, "key", "left").agg(
        count("*").alias("n_probes"),
        avg(ratio).alias("mean_ratio"),
        F.min(ratio).alias("min_ratio"),
    )


def _count_and_downcast(vectors: DataFrame) -> tuple[int, Column]:
    """Return the row count (at least 1) and the ``vector`` column, with fields downcast to smallint where lossless."""

    def all_fit_smallint(array: Column) -> Column:
        return every(forall(array, lambda x: x.eqNullSafe(x.try_cast("smallint"))))

    arrays = {name: col("vector")[name] for name in ("indices", "values")}
    n_rows, *downcast_flags = vectors.agg(
        count("*"), *map(all_fit_smallint, arrays.values())
    ).first()
    fields = [
        (array.cast("array<smallint>") if can_downcast else array).alias(name)
        for (name, array), can_downcast in zip(arrays.items(), downcast_flags)
    ]
    return max(1, n_rows), struct(*fields).alias("vector")


def _weighted_minhash_signatures(vectors: pa.Array, seed: list[int]) -> np.ndarray:
    """Compute each row's weighted MinHash signature by packing the terms with the smallest hashes into one integer.

    A term's hash is an exponential random draw divided by a power of its weight, which favours high-weight terms.
    """
    matrix = sparse_rows(vectors)
    draws = np.random.default_rng(seed).exponential(
        size=matrix.columns.max(initial=0) + 1
    )
    hashes = (draws[matrix.columns] / matrix.values**_WEIGHT_POWER).astype(np.float32)
    # Positive floats sort in the same order as their bit patterns, so one integer key sorts by row, then by hash.
    sorted_indices = np.argsort((matrix.rows << 32) + hashes.view(np.int32))
    rank = np.arange(len(sorted_indices)) - np.searchsorted(matrix.rows, matrix.rows)
    in_signature = rank < _SIGNATURE_TERMS
    codes = (matrix.columns[sorted_indices[in_signature]] + 1) % (1 << _TERM_BITS)
    signatures = np.zeros(matrix.n_rows, np.int64)
    np.add.at(
        signatures,
        matrix.rows[in_signature],
        codes << (_TERM_BITS * (_SIGNATURE_TERMS - 1 - rank[in_signature])),
    )
    return signatures

"""Ranking and row numbering without shuffling an entire table or group into a single partition."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    get,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    shiftright,
    spark_partition_id,
    xxhash64,
)

from starsift.functions.columns import collection_literal
from starsift.runtime import materialize

# monotonically_increasing_id stores the row's index within its partition in this many low bits.
_ROW_INDEX_BITS = 33

# The number of salt buckets a large group is split into before its top rows are selected.
_PARTS_PER_GROUP = 256


def with_position(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str, start: int = 0
) -> DataFrame:
    """Add a consecutive global row number. ``order_by`` must define a total order.

    Rows are range-partitioned and numbered within each partition; only the partition sizes are collected.
    Range bounds are sampled, so the sorted rows are checkpointed to keep sizes and row numbers consistent.
    """
    partitioned = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    indexed = materialize(
        partitioned.withColumn(output_col, monotonically_increasing_id())
    )
    partition_id = shiftright(output_col, _ROW_INDEX_BITS).cast("int")
    sizes = dict(indexed.groupBy(partition_id).count().collect())
    offsets = list(
        accumulate(
            (sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=start
        )
    )
    row_index = col(output_col).bitwiseAND((1 << _ROW_INDEX_BITS) - 1)
    return indexed.withColumn(
        output_col,
        get(collection_literal(offsets, "array<bigint>"), partition_id) + row_index,
    )


def with_exclusive_running_sum(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: str,
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add the sum of ``value_col`` over the preceding rows in each group, ordered by the unique column ``order_by``.

    Rows are range-partitioned, so a large group is summed in parallel and only its partition totals go to one task.
    """
    partitioned = materialize(
        df.repartitionByRange(*group_cols, order_by).withColumn(
            "_range", spark_partition_id()
        )
    )
    preceding_total = F.sum("_total").over(
        Window.partitionBy(*group_cols).orderBy("_range")
    ) - col("_total")
    totals = partitioned.groupBy(*group_cols, "_range").agg(
        F.sum(value_col).alias("_total")
    )
    offsets = totals.select(*group_cols, "_range", preceding_total.alias("_start"))
    local_sum = F.sum(value_col).over(
        Window.partitionBy(*group_cols, "_range").orderBy(order_by)
    ) - col(value_col)
    with_offsets = partitioned.join(offsets, [*group_cols, "_range"])
    return with_offsets.withColumn(output_col, col("_start") + local_sum).drop(
        "_range", "_start"
    )


def top_k_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    output_col: str = "rank",
) -> DataFrame:
    """Return the top ``k`` rows of each group, ranked from 1.

    For ``k`` up to 1,000 Spark also applies the limit before the shuffle, so a large group shuffles
    at most ``k`` rows per partition.
    """
    ranked = df.withColumn(
        output_col,
        row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by)),
    )
    return ranked.filter(col(output_col) <= k)


def salted_top_k_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Like ``top_k_per_group``, for distinct rows and any ``k``. Without ``group_cols``, return the global top ``k``.

    Each group is salted by row hash, and only the top ``k`` rows of each salt bucket go to one task.
    """
    if not group_cols:
        return top_k_rows(df, order_by, k)
    salted = df.withColumn("_part", pmod(xxhash64(*df.columns), lit(_PARTS_PER_GROUP)))
    return top_k_per_group(
        top_k_per_group(salted, [*group_cols, "_part"], order_by, k).drop("_part"),
        group_cols,
        order_by,
        k,
    )


def top_k_rows(
    df: DataFrame, order_by: Sequence[Column | str], k: int, output_col: str = "rank"
) -> DataFrame:
    """Return the global top ``k`` rows, ranked from 1. Only those ``k`` rows are ranked in a single task."""
    return (
        df.orderBy(*order_by)
        .limit(k)
        .withColumn(output_col, row_number().over(Window.orderBy(*order_by)))
    )

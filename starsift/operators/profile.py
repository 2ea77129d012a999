"""Data profiling: column types, null counts, distinct counts and summary statistics."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    create_map,
    desc,
    isnull,
    lit,
    monotonically_increasing_id,
    octet_length,
    percentile,
    sha2,
    stddev_samp,
    struct,
    unhex,
    when,
)
from pyspark.sql.types import NumericType

from starsift.functions.columns import quoted
from starsift.operators.ordering import with_position
from starsift.operators.rows import nan_to_null
from starsift.runtime import run_concurrently, materialize, create_small_table

QUARTILES = (0.25, 0.5, 0.75)

# Spark's exact percentile keeps one counter per distinct value in a single task.
MAX_PERCENTILE_VALUES = 500_000

_PREFIX_LENGTH = 48

_DESCRIBE_SCHEMA = (
    "column_name string, n bigint, mean double, std double, min_value double, q25 double, q50 double, q75 double, "
    "max_value double, n_distinct bigint, top_value string, top_count bigint"
)


def null_counts(df: DataFrame) -> DataFrame:
    """Count the missing (null or NaN) values in each column."""
    counts = (count_if(isnull(quoted(name))).alias(name) for name in df.columns)
    return nan_to_null(df).agg(*counts).unpivot([], None, "column_name", "n_null")


def distinct_count(df: DataFrame, column: str) -> DataFrame:
    """Return one row with the exact count of distinct non-null values."""
    return nan_to_null(df).agg(count_distinct(quoted(column)).alias("n_distinct"))


def table_info(df: DataFrame) -> DataFrame:
    """Return each column's data type and exact non-null, null and distinct counts, computed in a single scan."""
    counts = _unpivot_cells(df, df.columns).groupBy("column_name", "digest").count()
    types = create_small_table(
        df.sparkSession, df.dtypes, "column_name string, data_type string"
    )
    totals = counts.groupBy("column_name").agg(
        F.sum("count").alias("n_rows"),
        F.sum(when(col("digest").isNotNull(), col("count"))).alias("n_non_null"),
        F.sum(when(col("digest").isNull(), col("count"))).alias("n_null"),
        count("digest").alias("n_distinct"),
    )
    return types.join(totals, "column_name", "left").fillna(0)


def describe(
    df: DataFrame, max_percentile_values: int = MAX_PERCENTILE_VALUES
) -> DataFrame:
    """Return one row of summary statistics per column.

    Numeric columns get the mean, standard deviation, min, max and exact quartiles. Other columns get the distinct
    count and most frequent value.
    """
    numeric_cols = [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]
    categorical_cols = [name for name in df.columns if name not in numeric_cols]

    def describe_numeric() -> DataFrame:
        cleaned = nan_to_null(df)
        estimates = cleaned.agg(
            *(approx_count_distinct(quoted(name)) for name in numeric_cols)
        ).first()
        high_cardinality = [
            name
            for name, estimate in zip(numeric_cols, estimates)
            if estimate > max_percentile_values
        ]
        return describe_numeric_columns(
            cleaned,
            numeric_cols,
            {name: _quartiles_by_sort(cleaned, name) for name in high_cardinality},
        )

    steps = [
        (numeric_cols, describe_numeric),
        (categorical_cols, lambda: _describe_categorical_columns(df, categorical_cols)),
    ]
    summaries = run_concurrently(
        df.sparkSession, [step for names, step in steps if names]
    )
    empty = create_small_table(df.sparkSession, [], _DESCRIBE_SCHEMA)
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        summaries,
        empty,
    )


def describe_numeric_columns(
    df: DataFrame,
    columns: Sequence[str],
    known_quartiles: dict[str, list[float]] | None = None,
) -> DataFrame:
    """Summarise numeric columns in one pass. Each must have low cardinality or an entry in ``known_quartiles``."""

    def summarise_column(name: str) -> Column:
        value = col(quoted(name)).cast("double")
        precomputed = (known_quartiles or {}).get(name)
        return struct(
            count(value).alias("n"),
            avg(value).alias("mean"),
            stddev_samp(value).alias("std"),
            F.min(value).alias("min_value"),
            (
                percentile(value, list(QUARTILES))
                if precomputed is None
                else lit(precomputed)
            ).alias("q"),
            F.max(value).alias("max_value"),
        ).alias(name)

    summaries = df.agg(*map(summarise_column, columns)).unpivot(
        [], None, "column_name", "s"
    )
    quartiles = (
        col("s.q")[i].alias(name) for i, name in enumerate(["q25", "q50", "q75"])
    )
    return summaries.select(
        "column_name",
        "s.n",
        "s.mean",
        "s.std",
        "s.min_value",
        *quartiles,
        "s.max_value",
    )


def distinct_labels(df: DataFrame, label: str, key: str) -> DataFrame:
    """Return each non-null label with its row count ``n`` and minimum key, ranked from 1 by first appearance."""
    labelled = df.filter(col(quoted(label)).isNotNull())
    label_stats = labelled.groupBy(label).agg(
        F.min(key).alias(key), count("*").alias("n")
    )
    return with_position(label_stats, [key], "appearance_rank", start=1)


def class_distribution(df: DataFrame, label: str, key: str) -> DataFrame:
    """Return ``distinct_labels`` with an additional rank by descending row count."""
    return with_position(
        distinct_labels(df, label, key), [desc("n"), label], "size_rank", start=1
    )


def _unpivot_cells(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot to one row per cell, with its ``value`` as a string and a compact ``digest`` to use as a shuffle key."""
    types, string_cols = dict(df.dtypes), []
    for name in columns:
        # Adding zero normalises -0.0 to 0.0.
        column = (
            col(quoted(name)) + 0
            if types[name] in ("float", "double")
            else col(quoted(name))
        )
        string_cols.append(column.cast("string").alias(name))
    value = col("value")
    digest = when(octet_length(value) < 32, value.cast("binary")).otherwise(
        unhex(sha2(value, 256))
    )
    return (
        nan_to_null(df)
        .select(string_cols)
        .unpivot([], None, "column_name", "value")
        .withColumn("digest", digest)
    )


def _describe_categorical_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Summarise categorical columns, counting values by digest and prefix to avoid shuffling long strings.

    The prefix usually identifies the mode, with ties going to the smallest value. If the mode may have been
    truncated, a second scan counts only the values that start with its prefix.
    """
    prefix = F.left("value", lit(_PREFIX_LENGTH)).alias("head")
    counts = (
        _unpivot_cells(df, columns)
        .filter(col("value").isNotNull())
        .groupBy("column_name", "digest", prefix)
        .count()
    )
    totals = counts.groupBy("column_name").agg(
        F.sum("count"), count("*"), F.min(struct(-col("count"), "head"))
    )
    stats_by_column = {
        name: (n, n_distinct, top[1], -top[0])
        for name, n, n_distinct, top in totals.collect()
    }
    rows = [(name, *stats_by_column.get(name, (0, 0, None, None))) for name in columns]
    schema = "column_name string, n bigint, n_distinct bigint, top_value string, top_count bigint"
    summary = create_small_table(df.sparkSession, rows, schema)
    truncated_modes = {
        name: top for name, _, _, top, _ in rows if len(top or "") == _PREFIX_LENGTH
    }
    if not truncated_modes:
        return summary
    mode_prefix = create_map(*map(lit, chain(*truncated_modes.items())))[
        col("column_name")
    ]
    prefix_matches = _unpivot_cells(df, list(truncated_modes)).filter(
        col("value").startswith(mode_prefix)
    )
    full_modes = (
        prefix_matches.groupBy("column_name", "value")
        .count()
        .groupBy("column_name")
        .agg(F.min(struct(-col("count"), "value"))["value"].alias("whole"))
    )
    joined = summary.join(full_modes, "column_name", "left")
    return joined.withColumn("top_value", coalesce("whole", "top_value")).drop("whole")


def _quartiles_by_sort(df: DataFrame, column: str) -> list[float]:
    """Compute exact quartiles with a distributed sort, collecting at most six values for interpolation."""
    # The row ID breaks ties, so the sort can spread a very frequent value across several partitions.
    sort_cols = [
        col(quoted(column)).cast("double").alias("value"),
        monotonically_increasing_id().alias("row"),
    ]
    values = materialize(df.filter(col(quoted(column)).isNotNull()).select(sort_cols))
    last_index = values.count() - 1
    bounds = [
        (math.floor(q * last_index), math.ceil(q * last_index), q * last_index % 1)
        for q in QUARTILES
    ]
    is_bound = col("place").isin(
        [index for low, high, _ in bounds for index in (low, high)]
    )
    value_at = dict(
        with_position(values, ["value", "row"], "place")
        .filter(is_bound)
        .select("place", "value")
        .collect()
    )
    return [
        value_at[low] + (value_at[high] - value_at[low]) * fraction
        for low, high, fraction in bounds
    ]

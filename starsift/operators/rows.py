"""Row and column selection. DataFrames are unordered, so "first" always means the lowest key."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, isnan, when

from starsift.functions.columns import quoted, seeded_hash
from starsift.operators.ordering import top_k_rows


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in floating-point columns, since Spark treats NaN as the largest number."""
    float_columns = [
        name for name, data_type in df.dtypes if data_type in ("float", "double")
    ]
    if not float_columns:
        return df
    return df.withColumns(
        {name: when(~isnan(quoted(name)), col(quoted(name))) for name in float_columns}
    )


def project_columns(
    df: DataFrame, columns: Sequence[str], rename_map: Mapping[str, str] | None = None
) -> DataFrame:
    """Select ``columns`` in the given order and rename those listed in ``rename_map``."""
    return df.select(*map(quoted, columns)).withColumnsRenamed(dict(rename_map or {}))


def expand_struct(df: DataFrame, column: str) -> DataFrame:
    """Flatten a struct column into top-level columns."""
    return df.select("*", f"{quoted(column)}.*").drop(column)


def sample_rows(df: DataFrame, key: str, n: int, seed: int) -> DataFrame:
    """Sample exactly ``n`` rows, numbered in ``draw``. For a given seed, smaller samples are prefixes of larger ones."""
    hashed_df = df.withColumn("_digest", seeded_hash(key, seed))
    return top_k_rows(hashed_df, ["_digest", key], n, "draw").drop("_digest")


def random_value(df: DataFrame, key: str, column: str, seed: int) -> Any:
    """Return a random non-null value of ``column``, weighted by frequency, or None if there is none."""
    return first_cell_value(
        sample_rows(df.filter(col(column).isNotNull()), key, 1, seed).select(column)
    )


def most_frequent_value(df: DataFrame, column: str) -> Any:
    """Return the most frequent non-null value, or None if there is none. Ties go to the smallest value."""
    counts_df = (
        df.filter(col(column).isNotNull()).groupBy(col(column).alias("value")).count()
    )
    return first_cell_value(counts_df.orderBy(desc("count"), "value"))


def first_cell_value(df: DataFrame) -> Any:
    """Return the first column of the first row, or None if the DataFrame is empty."""
    row = df.first()
    return None if row is None else row[0]

"""Compare catalogue items by their features."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when


def compare_items(
    df: DataFrame, item: str, feature: str, value: str, item_a: Any, item_b: Any
) -> DataFrame:
    """Return both items' values for every feature in a sparse item-feature table. Missing values default to 0."""

    def get_item_value(item_id: Any):
        return coalesce(F.max(when(col(item) == lit(item_id), col(value))), lit(0.0))

    return df.groupBy(feature).agg(
        get_item_value(item_a).alias("value_a"), get_item_value(item_b).alias("value_b")
    )

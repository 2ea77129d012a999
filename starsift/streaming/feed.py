"""Stateful transformations for the review feed.

None of them sets a watermark: redelivered or late messages can arrive at any time, and results must stay
exact. This costs one state key per message, which the RocksDB state store keeps off-heap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_from_unix_date,
    floor,
    rint,
    unix_micros,
    unix_seconds,
    when,
)

from starsift.operators.products import PRODUCT_COLUMNS, filter_complete_product_keys
from starsift.streaming.changes import signed_changes

# Compound scores have four decimal places.
COMPOUND_SCALE = 10_000

_SECONDS_PER_DAY = 86_400


def deduplicate_messages(feed: DataFrame, *required_cols: str) -> DataFrame:
    """Drop messages with a null in ``review_text`` or ``required_cols``, then deduplicate on ``message_id``."""
    return feed.dropna(subset=["review_text", *required_cols]).dropDuplicates(
        ["message_id"]
    )


def compound_points() -> Column:
    """Scale the compound score to an integer, so it can be summed and retracted without floating-point drift."""
    return rint(col("compound") * COMPOUND_SCALE).cast("long")


def mean_compound(count_col: str) -> Column:
    return col("compound_points") / COMPOUND_SCALE / col(count_col)


def daily_sentiment(messages: DataFrame, group_col: str) -> DataFrame:
    """Aggregate message counts, sentiment counts and total compound score by ``group_col`` and UTC review date."""
    epoch_days = floor(
        unix_seconds(coalesce("written_at", "received_at")) / _SECONDS_PER_DAY
    )
    return messages.groupBy(
        date_from_unix_date(epoch_days.cast("int")).alias("review_day"), group_col
    ).agg(
        count("*").alias("n_messages"),
        count_if(col("sentiment") == "positive").alias("n_positive"),
        count_if(col("sentiment") == "negative").alias("n_negative"),
        F.sum(compound_points()).alias("compound_points"),
    )


def product_sentiment(scored_versions: DataFrame) -> DataFrame:
    """Compute running sentiment totals per product, counting only the latest version of each review.

    A product whose reviews have all been retracted remains in the output with ``n_reviews`` 0.
    """
    versions = scored_versions.withColumn("compound_points", compound_points())
    order_by = [unix_micros("version_at"), col("message_id")]
    changes = signed_changes(
        versions,
        "review_id",
        order_by,
        [*PRODUCT_COLUMNS, "has_text", "sentiment", "compound_points"],
    )
    return (
        filter_complete_product_keys(changes)
        .filter(col("has_text"))
        .groupBy(*PRODUCT_COLUMNS)
        .agg(
            F.sum("sign").alias("n_reviews"),
            *(
                F.sum(when(col("sentiment") == label, col("sign")).otherwise(0)).alias(
                    f"n_{label}"
                )
                for label in ("positive", "neutral", "negative")
            ),
            F.sum(col("sign") * col("compound_points")).alias("compound_points"),
        )
    )

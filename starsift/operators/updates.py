"""Upserts from a change feed of new and edited reviews into stored tables.

Each stored review records the version of its source message and is only replaced by a newer one. Updates are
therefore idempotent, and the result does not depend on how messages are ordered or batched.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, desc, lit, struct, when

from starsift.operators.joins import LookupTable
from starsift.operators.ordering import top_k_per_group
from starsift.operators.products import (
    PRODUCT_COLUMNS,
    unpack_product_key,
    filter_complete_product_keys,
)
from starsift.runtime import materialize, repartition_by_keys
from starsift.sources.versioned import VersionedTable

VERSION_COLUMNS = ("version_at", "message_id")
SENTIMENT_MEASURES = ("review_star", "compound", "sentiment")


def with_initial_version(reviews_df: DataFrame) -> DataFrame:
    """Add null version columns, so that any message supersedes the existing reviews."""
    return reviews_df.withColumns(
        {
            "version_at": lit(None).cast("timestamp"),
            "message_id": lit(None).cast("long"),
        }
    )


def latest_versions(messages_df: DataFrame) -> DataFrame:
    """Return the latest message for each review by ``written_at``, falling back to ``received_at`` when it is null."""
    versioned_df = messages_df.withColumn(
        "version_at", coalesce("written_at", "received_at")
    ).drop("written_at", "received_at")
    return top_k_per_group(
        versioned_df,
        ["review_id"],
        [desc(name) for name in VERSION_COLUMNS],
        1,
        "_rank",
    ).drop("_rank")


def filter_newer_versions(
    messages_df: DataFrame, table: VersionedTable, previous_cols: Sequence[str]
) -> DataFrame:
    """Return each review's latest version if it is missing from ``table`` or newer than the stored one.

    The ``previous`` struct holds the version columns and ``previous_cols`` of the row being replaced, if any.
    """
    latest = LookupTable(latest_versions(messages_df))
    stored_df = table.read(near=latest.table).select(
        "review_id", struct(*VERSION_COLUMNS, *previous_cols).alias("previous")
    )
    matched_df = latest.join(stored_df, ["review_id"], "left_semi")
    stored_version = struct("previous.version_at", "previous.message_id")
    is_newer = col("previous.message_id").isNull() | (
        struct(*VERSION_COLUMNS) > stored_version
    )
    return latest.table.join(matched_df, "review_id", "left").filter(is_newer)


def initialize_review_table(table: VersionedTable, reviews_df: DataFrame) -> None:
    """Write the initial snapshot that messages will be merged into."""
    table.write(with_initial_version(reviews_df).withColumn("origin", lit("kept")))


def merge_reviews(table: VersionedTable, messages_df: DataFrame) -> None:
    """Upsert messages into a review table, where ``origin`` marks each row as 'kept', 'updated' or 'inserted'."""
    origin = when(col("previous.origin") != "inserted", "updated").otherwise("inserted")
    newer_df = filter_newer_versions(messages_df, table, ["origin"])
    changes_df = materialize(newer_df.withColumn("origin", origin).drop("previous"))
    if not changes_df.isEmpty():
        table.upsert(changes_df)


def score_versions(
    versions_df: DataFrame,
    score_fn: Callable[[DataFrame], DataFrame],
    *extra_cols: str,
    measures: Sequence[str] = SENTIMENT_MEASURES,
) -> DataFrame:
    """Score review versions for storage. Rows without text remain as tombstones so stale versions cannot reappear."""
    flagged_df = versions_df.withColumn(
        "has_text", col("review_text").isNotNull()
    ).fillna({"review_text": ""})
    output_cols = [
        "review_id",
        *VERSION_COLUMNS,
        *PRODUCT_COLUMNS,
        "has_text",
        *measures,
        *extra_cols,
    ]
    return score_fn(flagged_df).select(*output_cols)


@dataclass(frozen=True)
class ProductSummary:
    """Incrementally maintains a ``products`` summary table from a table of scored ``reviews``.

    ``score`` adds the ``measures`` columns to reviews, and ``summarise`` aggregates scored reviews by product.
    """

    reviews: VersionedTable
    products: VersionedTable
    score: Callable[[DataFrame], DataFrame]
    summarise: Callable[[DataFrame], DataFrame]
    measures: Sequence[str] = SENTIMENT_MEASURES

    def build(self, versions_df: DataFrame) -> None:
        """Run a full refresh of both tables."""
        self.build_from_scored(
            score_versions(versions_df, self.score, measures=self.measures)
        )

    def build_from_scored(self, scored_df: DataFrame) -> None:
        """Run a full refresh of both tables from already scored versions, as returned by ``score_versions``."""
        scored_df = materialize(scored_df)
        self.products.write(self.summarise(self._counted(scored_df)))
        self.reviews.write(scored_df)

    def apply(self, messages_df: DataFrame) -> None:
        """Score only the changed reviews, and recompute summaries only for their previous and current products.

        Reviews are committed last, so replaying the same messages recovers from a failure between the two commits.
        """
        stored_df = self.reviews.read()
        newer_df = repartition_by_keys(
            filter_newer_versions(messages_df, self.reviews, PRODUCT_COLUMNS),
            "review_id",
        )
        changes = LookupTable(
            score_versions(newer_df, self.score, "previous", measures=self.measures)
        )
        if changes.n_rows == 0:
            return
        upserts_df = changes.table.drop("previous")
        product_keys_df = changes.table.select(*unpack_product_key("previous")).union(
            upserts_df.select(*PRODUCT_COLUMNS)
        )
        affected_products = LookupTable(
            filter_complete_product_keys(product_keys_df).distinct()
        )
        merged_df = changes.join(stored_df, ["review_id"], "left_anti").unionByName(
            upserts_df
        )
        summary_df = materialize(
            self.summarise(
                affected_products.join(
                    self._counted(merged_df), PRODUCT_COLUMNS, "left_semi"
                )
            )
        )
        self.products.upsert(
            summary_df,
            removed_keys=affected_products.table.join(
                summary_df, list(PRODUCT_COLUMNS), "left_anti"
            ),
        )
        self.reviews.upsert(upserts_df)

    @staticmethod
    def _counted(scored_df: DataFrame) -> DataFrame:
        return filter_complete_product_keys(scored_df).filter(col("has_text"))

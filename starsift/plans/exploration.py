"""Jobs for profiling and reshaping the reviews table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit

from starsift.operators import products, profile, rows
from starsift.operators.cleaning import TextCleaner
from starsift.operators.ordering import with_position
from starsift.operators.products import (
    PRODUCT_COLUMNS,
    ProductTexts,
    product_medians,
    filter_complete_product_keys,
)
from starsift.operators.rows import nan_to_null
from starsift.runtime import materialize
from starsift.runtime import run_concurrently
from starsift.sources.tables import REVIEW_SCHEMA, repartition_if_small

WORKING_COLUMNS = (*PRODUCT_COLUMNS, "review_star", "review_text")


def table_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each review column with its data type and its non-null, null and distinct counts."""
    reviews = repartition_if_small(
        spark.read.schema(REVIEW_SCHEMA).parquet(f"{data_dir}/reviews.parquet")
    )
    return profile.table_info(nan_to_null(reviews))


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each review column: spread and quartiles for numeric columns, the mode for string columns."""
    reviews = repartition_if_small(
        spark.read.schema(REVIEW_SCHEMA).parquet(f"{data_dir}/reviews.parquet")
    )
    return profile.describe(nan_to_null(reviews).drop("review_id"))


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing values in each review column."""
    reviews = nan_to_null(
        spark.read.schema(REVIEW_SCHEMA).parquet(f"{data_dir}/reviews.parquet")
    )
    return profile.null_counts(reviews)


def distinct_count(
    spark: SparkSession, data_dir: str, column: str = "product_name"
) -> DataFrame:
    """Return the exact distinct count of a review column."""
    reviews = nan_to_null(
        spark.read.schema(REVIEW_SCHEMA).parquet(f"{data_dir}/reviews.parquet")
    )
    return profile.distinct_count(reviews, column)


def distinct_labels(
    spark: SparkSession, data_dir: str, label: str = "main_department"
) -> DataFrame:
    """List the distinct values of a label column in order of first appearance."""
    reviews = nan_to_null(
        spark.read.schema(REVIEW_SCHEMA).parquet(f"{data_dir}/reviews.parquet")
    )
    labelled = reviews.select(
        col(label).alias("label"), col("review_id").alias("first_review_id")
    )
    return profile.distinct_labels(labelled, "label", "first_review_id").drop("n")


def class_distribution(
    spark: SparkSession, data_dir: str, label: str = "product_name"
) -> DataFrame:
    """Count reviews per label, and rank the labels by count and by first appearance."""
    reviews = nan_to_null(
        spark.read.schema(REVIEW_SCHEMA).parquet(f"{data_dir}/reviews.parquet")
    )
    labelled = reviews.select(
        col(label).alias("label"), col("review_id").alias("first_review_id")
    )
    ranked = profile.class_distribution(labelled, "label", "first_review_id")
    return ranked.select(
        "label", "n", "size_rank", "first_review_id", "appearance_rank"
    )


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select ``review_id`` and the five columns used for analysis."""
    reviews = nan_to_null(
        spark.read.schema(REVIEW_SCHEMA).parquet(f"{data_dir}/reviews.parquet")
    )
    return rows.project_columns(reviews, ["review_id", *WORKING_COLUMNS])


def drop_null_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop reviews with null text and select the analysis columns. Empty strings are kept."""
    reviews = nan_to_null(
        spark.read.schema(REVIEW_SCHEMA).parquet(f"{data_dir}/reviews.parquet")
    )
    return reviews.filter(col("review_text").isNotNull()).select(
        "review_id", *WORKING_COLUMNS
    )


def row_ordinal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive zero-based row numbers to reviews with non-null text, ordered by ``review_id``."""
    indexed = with_position(drop_null_text(spark, data_dir), ["review_id"], "ordinal")
    return indexed.select("review_id", "ordinal", *WORKING_COLUMNS)


def product_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate reviews into one indexed document per product, with its rounded median star rating."""
    reviews = filter_complete_product_keys(drop_null_text(spark, data_dir))
    texts, indexed = run_concurrently(
        spark,
        [
            lambda: ProductTexts(reviews, "review_text"),
            lambda: with_position(
                product_medians(reviews), PRODUCT_COLUMNS, "product_index"
            ),
        ],
    )
    return texts.add_to(indexed).select(
        *PRODUCT_COLUMNS, "product_index", "n_reviews", "review_text", "review_star"
    )


def product_text_parts(
    spark: SparkSession, data_dir: str, part_size: int = 8192, cleaned: bool = False
) -> DataFrame:
    """Return each product's concatenated text, raw or ``cleaned``, as ordered chunks of about ``part_size`` bytes."""
    reviews = filter_complete_product_keys(drop_null_text(spark, data_dir))
    if not cleaned:
        return products.product_text_parts(reviews, "review_text", part_size)
    texts = (
        TextCleaner.load(spark, data_dir)
        .clean(repartition_if_small(reviews), "review_text")
        .drop("review_text")
    )
    return products.product_text_parts(materialize(texts), "cleaned_text", part_size)


def rows_for_label(
    spark: SparkSession,
    data_dir: str,
    label: str = "product_name",
    value: str | None = None,
) -> DataFrame:
    """Return the reviews whose label equals ``value``, which defaults to the most frequent label value."""
    reviews = nan_to_null(
        spark.read.schema(REVIEW_SCHEMA).parquet(f"{data_dir}/reviews.parquet")
    )
    if value is None:
        value = rows.most_frequent_value(reviews, label)
    return reviews.filter(col(label) == lit(value))


def first_rows(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Return the first ``n`` reviews, ordered by ``review_id``."""
    reviews = nan_to_null(
        spark.read.schema(REVIEW_SCHEMA).parquet(f"{data_dir}/reviews.parquet")
    )
    return reviews.orderBy("review_id").limit(n)


def sample_rows(
    spark: SparkSession, data_dir: str, n: int = 5, seed: int = 42
) -> DataFrame:
    """Return a reproducible sample of reviews with both raw and cleaned text."""
    reviews = rows.sample_rows(drop_null_text(spark, data_dir), "review_id", n, seed)
    cleaned = TextCleaner.load(spark, data_dir).clean(reviews, "review_text")
    return cleaned.select(
        "draw", "review_id", "product_name", "review_text", "cleaned_text"
    )


def random_item(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Sample one product, with probability proportional to its review count."""
    return rows.sample_rows(
        filter_complete_product_keys(drop_null_text(spark, data_dir)),
        "review_id",
        1,
        seed,
    ).select(*PRODUCT_COLUMNS)


def single_review_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct reviewer names, and how many of them have exactly one review."""
    reviews = spark.read.schema(REVIEW_SCHEMA).parquet(f"{data_dir}/reviews.parquet")
    counts_by_reviewer = (
        reviews.filter(col("reviewer_name").isNotNull())
        .groupBy("reviewer_name")
        .count()
    )
    return counts_by_reviewer.agg(
        count("*").alias("n_reviewers"), count_if(col("count") == 1).alias("n_single")
    )

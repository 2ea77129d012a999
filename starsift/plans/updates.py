"""Incremental table updates from the review feed. Rerun with the same ``output_dir`` as new records arrive."""

from __future__ import annotations

from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starsift.operators.cleaning import TextCleaner
from starsift.operators.products import (
    PRODUCT_COLUMNS,
    QUERY_PRODUCT_COLUMNS,
    unpack_product_key,
    product_key,
    product_medians,
    filter_complete_product_keys,
)
from starsift.operators.rows import nan_to_null
from starsift.operators.search_vectors import (
    SEARCH_FEATURES,
    sum_by_product,
    text_vectors,
)
from starsift.operators.sentiment import SentimentAnalyzer
from starsift.operators.similarity import TOP_K, refresh_neighbours
from starsift.operators.updates import (
    VERSION_COLUMNS,
    ProductSummary,
    with_initial_version,
    merge_reviews,
    score_versions,
    initialize_review_table,
)
from starsift.operators.vocabulary import Terms
from starsift.runtime import materialize, create_small_table
from starsift.sources.tables import (
    FEED_SCHEMA,
    LEXICON_SCHEMA,
    REVIEW_SCHEMA,
    STOP_WORD_SCHEMA,
    repartition_if_small,
)
from starsift.sources.versioned import Outputs


def upsert_reviews(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert new and edited reviews into the ``reviews`` table, initializing it from the input reviews if needed."""
    table = Outputs(spark, output_dir).table("reviews", ["review_id"])
    if not table.exists():
        reviews = nan_to_null(
            spark.read.schema(REVIEW_SCHEMA).parquet(f"{data_dir}/reviews.parquet")
        )
        initialize_review_table(table, reviews)
    feed = nan_to_null(
        spark.read.schema(FEED_SCHEMA).parquet(f"{data_dir}/review_feed.parquet")
    )
    merge_reviews(table, feed)
    return table.read().drop(*VERSION_COLUMNS)


def refresh_product_sentiment(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the ``scored_reviews`` and ``products`` tables with new and changed reviews from the feed."""
    outputs = Outputs(spark, output_dir)
    feed = nan_to_null(
        spark.read.schema(FEED_SCHEMA).parquet(f"{data_dir}/review_feed.parquet")
    )
    lexicon = spark.read.schema(LEXICON_SCHEMA).parquet(
        f"{data_dir}/sentiment_lexicon.parquet"
    )
    cleaner = TextCleaner.load(spark, data_dir)
    analyzer = SentimentAnalyzer(lexicon)
    summary = ProductSummary(
        reviews=outputs.table("scored_reviews", ["review_id"]),
        products=outputs.table("products", PRODUCT_COLUMNS),
        score=lambda versions: analyzer.classify(
            cleaner.clean(versions, "review_text"), "cleaned_text"
        ),
        summarise=partial(product_medians, scores=["compound"]),
    )
    if not summary.reviews.exists():
        reviews = repartition_if_small(
            spark.read.schema(REVIEW_SCHEMA).parquet(f"{data_dir}/reviews.parquet")
        )
        summary.build(with_initial_version(nan_to_null(reviews)))
    summary.apply(feed)
    return summary.products.read()


def refresh_similar_products(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, k: int = TOP_K
) -> DataFrame:
    """Incrementally update each product's nearest neighbours from the feed, without refitting the vocabulary.

    The first run fits ``terms`` on the input reviews and writes ``review_vectors``, ``product_vectors`` and
    ``neighbour_lists``. Later runs clean only changed reviews and recompute only the affected neighbour lists.
    """
    outputs = Outputs(spark, output_dir)
    feed = nan_to_null(
        spark.read.schema(FEED_SCHEMA).parquet(f"{data_dir}/review_feed.parquet")
    )
    clean = partial(TextCleaner.load(spark, data_dir).clean, text="review_text")
    terms_table = outputs.table("terms")
    neighbours_table = outputs.table("neighbour_lists")

    @cache
    def get_cleaned_reviews() -> DataFrame:
        reviews = repartition_if_small(
            spark.read.schema(REVIEW_SCHEMA).parquet(f"{data_dir}/reviews.parquet")
        )
        return materialize(
            score_versions(
                with_initial_version(reviews), clean, measures=["cleaned_text"]
            )
        )

    if not terms_table.exists():
        stop_word_lists = spark.read.schema(STOP_WORD_SCHEMA).parquet(
            f"{data_dir}/stop_words.parquet"
        )
        stop_words = stop_word_lists.filter(col("list_name") == "similarity")
        fitted = Terms.most_frequent(
            filter_complete_product_keys(get_cleaned_reviews()),
            "cleaned_text",
            SEARCH_FEATURES,
            stop_words,
        )
        terms_table.write(create_small_table(spark, zip(fitted.terms), "term string"))
    vocabulary = Terms(sorted(row.term for row in terms_table.read().collect()))
    summary = ProductSummary(
        reviews=outputs.table("review_vectors", ["review_id"]),
        products=outputs.table("product_vectors", PRODUCT_COLUMNS),
        score=lambda reviews: text_vectors(clean(reviews), "cleaned_text", vocabulary),
        summarise=sum_by_product,
        measures=["vector"],
    )

    def update_neighbour_lists() -> DataFrame:
        existing = neighbours_table.read() if neighbours_table.exists() else None
        updated = refresh_neighbours(
            summary.products.read().select(product_key().alias("key"), "vector"),
            existing,
            k,
        )
        return existing if updated is existing else neighbours_table.write(updated)

    if not summary.reviews.exists():
        summary.build_from_scored(
            text_vectors(get_cleaned_reviews(), "cleaned_text", vocabulary)
        )
        update_neighbour_lists()
    summary.apply(feed)
    query_columns = unpack_product_key("key", QUERY_PRODUCT_COLUMNS)
    neighbour_columns = unpack_product_key("neighbour")
    return update_neighbour_lists().select(
        *query_columns, "rank", *neighbour_columns, "similarity"
    )

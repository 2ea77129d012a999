"""Streaming jobs. Each processes the available data, returns its output table, and resumes from its checkpoint
when rerun with the same ``output_dir``. With a trigger ``interval`` such as '1 minute', it keeps running instead.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from starsift.functions.sentiment import SCORES, star_class
from starsift.operators.classifiers import MultinomialNaiveBayes
from starsift.operators.cleaning import TextCleaner
from starsift.operators.products import PRODUCT_COLUMNS
from starsift.operators.ratings import MIN_ITEM_RATINGS, MIN_USER_RATINGS, RatingLog
from starsift.operators.rows import nan_to_null
from starsift.operators.sentiment import SentimentAnalyzer
from starsift.operators.text_classifier import TextClassifier
from starsift.operators.updates import latest_versions, score_versions
from starsift.operators.words import word_counts
from starsift.runtime import materialize, repartition_by_keys
from starsift.sources.exports import REVIEW_COLUMNS, ExportFolder
from starsift.sources.tables import (
    ARCHIVE_SCHEMA,
    FEED_SCHEMA,
    LEXICON_SCHEMA,
    RATING_SCHEMA,
    REVIEW_SCHEMA,
    repartition_if_small,
)
from starsift.sources.versioned import Outputs
from starsift.streaming.changes import UNWATERMARKED_AGGREGATION_SETTINGS
from starsift.streaming.feed import (
    daily_sentiment,
    deduplicate_messages,
    mean_compound,
    product_sentiment,
)
from starsift.streaming.sinks import ANY_FILE_AGE, StreamRunner

# Use enough buckets that each bucket of the stored table is quick to read.
N_BUCKETS = 16

SOURCE_OPTIONS = {"maxFilesPerTrigger": 1000, **ANY_FILE_AGE}
# The file source requires a directory or a glob pattern; a glob also matches a single file.
FEED_FILES = "{review_feed.parquet}"
RATING_FILES = "{ratings.parquet}"


def stream_csv_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    exports_dir: str | None = None,
    interval: str | None = None,
    csv_layout: Mapping | None = None,
) -> DataFrame:
    """Incrementally ingest CSV exports and append their records to the ``landing`` table.

    Returns the ``status=accepted`` partition. Rejected records go to ``status=quarantined`` with their reason and
    raw text. Using one table means each file is read once and both partitions are committed together.
    """
    outputs = Outputs(spark, output_dir)
    if exports_dir is None:
        archive = spark.read.schema(ARCHIVE_SCHEMA).parquet(
            f"{data_dir}/review_files.parquet"
        )
        exports = ExportFolder.unpack(
            archive, outputs.path("exports"), **(csv_layout or {})
        )
    else:
        exports = ExportFolder(spark, exports_dir, **(csv_layout or {}))
    is_rejected = col("reason").isNotNull()
    records = exports.stream_records().select(
        "file_name",
        *REVIEW_COLUMNS,
        "reason",
        when(is_rejected, col("record")).alias("record"),
        when(is_rejected, "quarantined").otherwise("accepted").alias("status"),
    )
    ingested = StreamRunner(outputs, interval).append(
        records, "landing", partition_by=["status"]
    )
    return ingested.filter(col("status") == "accepted").select(
        "file_name", *REVIEW_COLUMNS
    )


def stream_review_sentiment(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Clean, score and classify each incoming message and append it to ``scored_messages``."""
    outputs = Outputs(spark, output_dir)
    feed = (
        spark.readStream.schema(FEED_SCHEMA)
        .options(**SOURCE_OPTIONS)
        .parquet(f"{data_dir}/{FEED_FILES}")
    )
    lexicon = spark.read.schema(LEXICON_SCHEMA).parquet(
        f"{data_dir}/sentiment_lexicon.parquet"
    )
    cleaner = TextCleaner.load(spark, data_dir)
    analyzer = SentimentAnalyzer(lexicon)
    messages = deduplicate_messages(feed)
    table = outputs.table("scored_messages")

    def append_scores(batch: DataFrame, batch_id: int) -> None:
        scored = analyzer.classify(cleaner.clean(batch, "review_text"), "cleaned_text")
        table.append(
            scored.select("message_id", "review_id", *SCORES, "sentiment"), batch_id
        )

    return StreamRunner(outputs, interval).maintain(table, messages, append_scores)


def stream_product_sentiment(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Incrementally update ``product_sentiment`` from the feed, retracting the previous version of edited reviews.

    Spark's state store holds each review's latest version and each product's totals, so a micro-batch reads only its
    own messages, with no table scan, and writes only the changed products. Scores are logged in ``scored_versions``.
    """
    outputs = Outputs(spark, output_dir)
    feed = (
        spark.readStream.schema(FEED_SCHEMA)
        .options(**SOURCE_OPTIONS)
        .parquet(f"{data_dir}/{FEED_FILES}")
    )
    lexicon = spark.read.schema(LEXICON_SCHEMA).parquet(
        f"{data_dir}/sentiment_lexicon.parquet"
    )
    cleaner = TextCleaner.load(spark, data_dir)
    analyzer = SentimentAnalyzer(lexicon)
    runner = StreamRunner(outputs, interval, UNWATERMARKED_AGGREGATION_SETTINGS)
    table = outputs.table("product_sentiment", PRODUCT_COLUMNS)

    def classify(versions: DataFrame) -> DataFrame:
        return analyzer.classify(cleaner.clean(versions, "review_text"), "cleaned_text")

    def score_latest_versions(messages: DataFrame) -> DataFrame:
        # Deduplicate edits within the micro-batch so each review reaches the state store only once.
        latest = repartition_by_keys(latest_versions(messages), "review_id")
        return score_versions(latest, classify, measures=["compound", "sentiment"])

    def upsert_totals(totals: DataFrame, batch_id: int) -> None:
        has_no_reviews = col("n_reviews") == 0
        updates = totals.filter(~has_no_reviews).withColumn(
            "mean_compound", mean_compound("n_reviews")
        )
        table.upsert(
            updates.drop("compound_points"),
            totals.filter(has_no_reviews).select(*PRODUCT_COLUMNS),
        )

    return runner.maintain(
        table,
        product_sentiment(runner.relay(feed, "scored_versions", score_latest_versions)),
        upsert_totals,
    )


def stream_daily_sentiment(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain ``daily_sentiment`` by department and review date, updating past days with late-arriving messages."""
    outputs = Outputs(spark, output_dir)
    feed = (
        spark.readStream.schema(FEED_SCHEMA)
        .options(**SOURCE_OPTIONS)
        .parquet(f"{data_dir}/{FEED_FILES}")
    )
    lexicon = spark.read.schema(LEXICON_SCHEMA).parquet(
        f"{data_dir}/sentiment_lexicon.parquet"
    )
    cleaner = TextCleaner.load(spark, data_dir)
    analyzer = SentimentAnalyzer(lexicon)
    messages = deduplicate_messages(feed, "main_department")
    table = outputs.table("daily_sentiment", ["review_day", "main_department"])

    def update_daily_totals(batch: DataFrame, batch_id: int) -> None:
        scored = analyzer.classify(cleaner.clean(batch, "review_text"), "cleaned_text")
        table.add(
            daily_sentiment(scored, "main_department"),
            batch_id,
            mean_compound=mean_compound("n_messages"),
        )

    return (
        StreamRunner(outputs, interval)
        .maintain(table, messages, update_daily_totals)
        .drop("compound_points")
    )


def stream_word_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
    n_buckets: int = N_BUCKETS,
) -> DataFrame:
    """Incrementally update the ``word_counts`` table used for each department's word cloud."""
    outputs = Outputs(spark, output_dir)
    feed = (
        spark.readStream.schema(FEED_SCHEMA)
        .options(**SOURCE_OPTIONS)
        .parquet(f"{data_dir}/{FEED_FILES}")
    )
    cleaner = TextCleaner.load(spark, data_dir)
    messages = deduplicate_messages(feed, "main_department")
    table = outputs.table("word_counts", ["main_department", "word"], n_buckets)

    def update_word_counts(batch: DataFrame, batch_id: int) -> None:
        table.add(
            word_counts(
                cleaner.clean(batch, "review_text"), "main_department", "cleaned_text"
            ),
            batch_id,
        )

    return StreamRunner(outputs, interval).maintain(table, messages, update_word_counts)


def stream_classify_reviews(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Predict the star class of each incoming message and append it to ``predictions``.

    Uses the ``classifier`` saved in the output directory. If none exists, a naive Bayes model is first
    trained on all stored reviews that have a star rating.
    """
    outputs = Outputs(spark, output_dir)
    feed = (
        spark.readStream.schema(FEED_SCHEMA)
        .options(**SOURCE_OPTIONS)
        .parquet(f"{data_dir}/{FEED_FILES}")
    )
    cleaner = TextCleaner.load(spark, data_dir)
    if not outputs.holds("classifier"):
        reviews = repartition_if_small(
            spark.read.schema(REVIEW_SCHEMA).parquet(f"{data_dir}/reviews.parquet")
        )
        cleaned = cleaner.clean(reviews.dropna(subset=["review_star"]), "review_text")
        train = materialize(
            cleaned.select(star_class().alias("star_class"), "cleaned_text")
        )
        model = TextClassifier.fit(
            MultinomialNaiveBayes(), "bow", train, "cleaned_text", "star_class"
        )
        model.save(spark, outputs.path("classifier"))
    classifier = TextClassifier.load(spark, outputs.path("classifier"))
    messages = deduplicate_messages(feed)
    table = outputs.table("predictions")

    def append_predictions(batch: DataFrame, batch_id: int) -> None:
        predictions = classifier.predict(
            cleaner.clean(batch, "review_text"), "cleaned_text"
        )
        table.append(
            predictions.select("message_id", "review_id", "predicted", "probability"),
            batch_id,
        )

    return StreamRunner(outputs, interval).maintain(table, messages, append_predictions)


def stream_rating_support(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
    min_movie_ratings: int = MIN_ITEM_RATINGS,
    min_user_ratings: int = MIN_USER_RATINGS,
) -> DataFrame:
    """Maintain ``rating_support``, the rating counts of movies and users that meet the minimum thresholds."""
    ratings = (
        spark.readStream.schema(RATING_SCHEMA)
        .options(**SOURCE_OPTIONS)
        .parquet(f"{data_dir}/{RATING_FILES}")
    )
    rating_counts = RatingLog().supported(
        nan_to_null(ratings), min_movie_ratings, min_user_ratings
    )
    outputs = Outputs(spark, output_dir)
    table = outputs.table("rating_support", ["side", "id"])
    # Updated groups carry totals rather than increments, so replaying a micro-batch is idempotent.
    return StreamRunner(outputs, interval).maintain(
        table, rating_counts, lambda updates, _: table.upsert(updates)
    )

"""The input tables and their declared schemas. Each is a Parquet file or folder named ``<table>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame

_REVIEW_FIELDS = (
    "product_name string, main_department string, sub_department string, reviewer_name string, "
    "review_star double, review_text string, lang string"
)

REVIEW_SCHEMA = f"review_id bigint, {_REVIEW_FIELDS}"
FEED_SCHEMA = f"message_id bigint, review_id bigint, {_REVIEW_FIELDS}, written_at timestamp, received_at timestamp"
ARCHIVE_SCHEMA = "file_name string, csv_text string"
RATING_SCHEMA = "user_id bigint, movie_id bigint, rating double"
MOVIE_SCHEMA = "movie_id bigint, title string, synopsis string"
MOVIE_FEATURE_SCHEMA = "movie_id bigint, feature string, feature_value double"
SAMPLE_SCHEMA = "sample_id bigint, features array<double>, class_label string"
STOP_WORD_SCHEMA = "list_name string, word string"
CONTRACTION_SCHEMA = "form string, expansion string"
LEMMA_SCHEMA = "lang string, form string, lemma string"
LEXICON_SCHEMA = "token string, kind string, valence double"
TOKEN_VECTOR_SCHEMA = "token string, embedding array<float>"

SCHEMAS = {
    "reviews": REVIEW_SCHEMA,
    "review_feed": FEED_SCHEMA,
    "review_files": ARCHIVE_SCHEMA,
    "ratings": RATING_SCHEMA,
    "movies": MOVIE_SCHEMA,
    "movie_features": MOVIE_FEATURE_SCHEMA,
    "labelled_vectors": SAMPLE_SCHEMA,
    "stop_words": STOP_WORD_SCHEMA,
    "contractions": CONTRACTION_SCHEMA,
    "lemmas": LEMMA_SCHEMA,
    "sentiment_lexicon": LEXICON_SCHEMA,
    "token_vectors": TOKEN_VECTOR_SCHEMA,
}

# The expected feature vector length in ``labelled_vectors``.
SAMPLE_WIDTH = 64

# The typical size of a Parquet row group, the smallest unit that a task can read.
ROW_GROUP_BYTES = 128 << 20


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition an input table across all cores by its first column if it is smaller than one row group per core.

    Larger tables are returned unchanged, since the scan already provides enough parallelism.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = int(str(df._jdf.queryExecution().analyzed().stats().sizeInBytes()))
    return (
        df.repartition(n_cores, df.columns[0])
        if size_bytes < n_cores * ROW_GROUP_BYTES
        else df
    )

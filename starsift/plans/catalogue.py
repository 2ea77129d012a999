"""Jobs for movie catalogue search and ratings analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from starsift.operators import catalogue
from starsift.operators.ratings import MIN_ITEM_RATINGS, MIN_USER_RATINGS, RatingLog
from starsift.operators.rows import nan_to_null
from starsift.operators.search_vectors import SEARCH_FEATURES, text_vectors
from starsift.operators.similarity import TOP_K, similar_to_first
from starsift.operators.vocabulary import Terms
from starsift.sources.tables import (
    MOVIE_FEATURE_SCHEMA,
    MOVIE_SCHEMA,
    RATING_SCHEMA,
    STOP_WORD_SCHEMA,
    repartition_if_small,
)


def similar_items(
    spark: SparkSession, data_dir: str, title: str | None = None, k: int = TOP_K
) -> DataFrame:
    """Find the movies most similar by synopsis to the first movie matching ``title`` (default: any non-null title)."""
    movies = repartition_if_small(
        spark.read.schema(MOVIE_SCHEMA).parquet(f"{data_dir}/movies.parquet")
    )
    stop_lists = spark.read.schema(STOP_WORD_SCHEMA).parquet(
        f"{data_dir}/stop_words.parquet"
    )
    stop_words = stop_lists.filter(col("list_name") == "similarity")
    movies = movies.filter(col("synopsis").isNotNull()).withColumnRenamed(
        "movie_id", "key"
    )
    vocabulary = Terms.most_frequent(movies, "synopsis", SEARCH_FEATURES, stop_words)
    title_filter = col("title").isNotNull() if title is None else col("title") == title
    neighbours = similar_to_first(
        text_vectors(movies, "synopsis", vocabulary), title_filter, k
    )
    return neighbours.select(
        col("query_key").alias("query_movie_id"),
        "rank",
        col("key").alias("movie_id"),
        "title",
        "similarity",
    )


def id_by_title(
    spark: SparkSession, data_dir: str, title: str | None = None
) -> DataFrame:
    """Return the lowest movie ID and the number of matching rows for ``title``, or for every title by default."""
    movies = spark.read.schema(MOVIE_SCHEMA).parquet(f"{data_dir}/movies.parquet")
    matches = movies.filter(
        col("title").isNotNull() if title is None else col("title") == title
    )
    return matches.groupBy("title").agg(
        F.min("movie_id").alias("movie_id"), count("*").alias("n_matches")
    )


def title_by_id(
    spark: SparkSession, data_dir: str, movie_id: int | None = None
) -> DataFrame:
    """Look up the title of one movie, or of every movie that has been rated."""
    movies = (
        spark.read.schema(MOVIE_SCHEMA)
        .parquet(f"{data_dir}/movies.parquet")
        .select("movie_id", "title")
    )
    if movie_id is not None:
        return movies.filter(col("movie_id") == movie_id)
    ratings = spark.read.schema(RATING_SCHEMA).parquet(f"{data_dir}/ratings.parquet")
    # Deduplicate before the shuffle so the most rated movie does not become a hot key.
    return movies.join(ratings.select("movie_id").distinct(), "movie_id", "left_semi")


def compare_items(
    spark: SparkSession,
    data_dir: str,
    movie_a: int | None = None,
    movie_b: int | None = None,
) -> DataFrame:
    """Compare two movies feature by feature, defaulting to the two with the lowest IDs."""
    features = nan_to_null(
        spark.read.schema(MOVIE_FEATURE_SCHEMA).parquet(
            f"{data_dir}/movie_features.parquet"
        )
    )
    if movie_a is None or movie_b is None:
        lowest_ids = [
            row.movie_id
            for row in features.select("movie_id")
            .distinct()
            .orderBy("movie_id")
            .take(2)
        ]
        default_ids = iter(key for key in lowest_ids if key not in (movie_a, movie_b))
        movie_a, movie_b = [
            next(default_ids, None) if key is None else key
            for key in (movie_a, movie_b)
        ]
    return catalogue.compare_items(
        features, "movie_id", "feature", "feature_value", movie_a, movie_b
    )


def rating_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ratings per movie and per user."""
    ratings = nan_to_null(
        spark.read.schema(RATING_SCHEMA).parquet(f"{data_dir}/ratings.parquet")
    )
    return RatingLog().counts(ratings)


def min_support_filter(
    spark: SparkSession,
    data_dir: str,
    min_movie_ratings: int = MIN_ITEM_RATINGS,
    min_user_ratings: int = MIN_USER_RATINGS,
) -> DataFrame:
    """Keep only ratings whose movie and user both meet the minimum rating counts."""
    ratings = nan_to_null(
        spark.read.schema(RATING_SCHEMA).parquet(f"{data_dir}/ratings.parquet")
    )
    return RatingLog().filter_by_support(ratings, min_movie_ratings, min_user_ratings)


def rating_core(
    spark: SparkSession,
    data_dir: str,
    min_movie_ratings: int = 10,
    min_user_ratings: int = 10,
) -> DataFrame:
    """Compute the k-core: filter iteratively until every remaining movie and user meets the minimum support."""
    ratings = nan_to_null(
        spark.read.schema(RATING_SCHEMA).parquet(f"{data_dir}/ratings.parquet")
    )
    return RatingLog().core(ratings, min_movie_ratings, min_user_ratings)


def similar_movies_by_ratings(
    spark: SparkSession,
    data_dir: str,
    k: int = TOP_K,
    min_movie_ratings: int = MIN_ITEM_RATINGS,
    min_user_ratings: int = MIN_USER_RATINGS,
) -> DataFrame:
    """Find each movie's nearest neighbours by cosine similarity of ratings, after filtering by minimum support."""
    neighbours = RatingLog().similar_items(
        min_support_filter(spark, data_dir, min_movie_ratings, min_user_ratings), k
    )
    return neighbours.select(
        col("key").alias("movie_id"),
        "rank",
        col("neighbour").alias("similar_movie_id"),
        "similarity",
    )

"""Jobs that analyse each language's reviews as a separate corpus.

Reviews with a null language default to the session's language. Every table has a ``lang`` column, so processing
does not depend on the number of languages or on how their names are spelt.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit

from starsift.functions.sentiment import star_class
from starsift.operators.by_group import GroupVocabularies
from starsift.operators.cleaning import TextCleaner
from starsift.operators.ordering import top_k_per_group
from starsift.operators.products import (
    PRODUCT_COLUMNS,
    unpack_product_key,
    product_key,
    filter_complete_product_keys,
)
from starsift.operators.rows import nan_to_null
from starsift.operators.search_vectors import SEARCH_FEATURES
from starsift.operators.similarity import TOP_K
from starsift.operators.splits import stratified_split
from starsift.operators.term_weights import fit_term_weights, predict_from_term_weights
from starsift.operators.vocabulary import MAX_FEATURES
from starsift.operators.words import CLOUD_WORDS, top_words, word_counts
from starsift.runtime import run_concurrently, materialize
from starsift.sources.tables import (
    FEED_SCHEMA,
    REVIEW_SCHEMA,
    STOP_WORD_SCHEMA,
    repartition_if_small,
)
from starsift.sources.versioned import Outputs


def analyse_reviews_by_language(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    only_language: str | None = None,
    product_name: str | None = None,
) -> DataFrame:
    """Build word clouds, TF-IDF, product search and a star classifier per language, and predict on the test set.

    Writes the ``word_clouds``, ``vocabulary``, ``tfidf`` and ``model`` tables, plus ``similar_products`` for
    ``product_name`` (default: each language's most reviewed product name). The train/test split is computed across
    all languages, even when ``only_language`` is set.
    """
    outputs = Outputs(spark, output_dir)
    all_reviews = materialize(_load_cleaned_reviews(spark, data_dir))
    language_filter = (
        lit(True) if only_language is None else col("lang") == only_language
    )
    reviews = all_reviews.filter(language_filter)

    def train_and_predict() -> DataFrame:
        split = stratified_split(
            _label_rated_reviews(all_reviews), "review_id", "actual"
        )
        model = outputs.table("model").write(
            _fit_star_classifier(split.train.filter(language_filter))
        )
        return _predict_stars(
            split.test.filter(language_filter), "review_id", model, "lang", "actual"
        )

    def write_vocabulary_and_tfidf() -> None:
        vocabularies = GroupVocabularies.fit(reviews, "lang", "cleaned_text")
        outputs.table("vocabulary").write(vocabularies.table)
        outputs.table("tfidf").write(
            vocabularies.term_rows(reviews, "review_id", "cleaned_text")
        )

    predictions, *_ = run_concurrently(
        spark,
        [
            train_and_predict,
            write_vocabulary_and_tfidf,
            lambda: outputs.table("word_clouds").write(
                _build_word_clouds(reviews, CLOUD_WORDS)
            ),
            lambda: outputs.table("similar_products").write(
                _find_similar_products(reviews, data_dir, product_name, TOP_K)
            ),
        ],
    )
    return predictions


def vocabulary_by_language(
    spark: SparkSession, data_dir: str, max_features: int = MAX_FEATURES
) -> DataFrame:
    """Fit one vocabulary per language, so high-volume languages cannot displace the terms of low-volume ones."""
    return GroupVocabularies.fit(
        _load_cleaned_reviews(spark, data_dir), "lang", "cleaned_text", max_features
    ).table


def tfidf_by_language(
    spark: SparkSession, data_dir: str, max_features: int = MAX_FEATURES
) -> DataFrame:
    """Compute each review's term counts and TF-IDF using its language's vocabulary and document frequencies."""
    reviews = materialize(
        _load_cleaned_reviews(spark, data_dir).select(
            "review_id", "lang", "cleaned_text"
        )
    )
    vocabularies = GroupVocabularies.fit(reviews, "lang", "cleaned_text", max_features)
    return vocabularies.term_rows(reviews, "review_id", "cleaned_text")


def top_words_by_language(
    spark: SparkSession, data_dir: str, k: int = CLOUD_WORDS
) -> DataFrame:
    """Return the top ``k`` words and their word cloud weights per language and product name."""
    return _build_word_clouds(_load_cleaned_reviews(spark, data_dir), k)


def similar_products_by_language(
    spark: SparkSession, data_dir: str, product_name: str | None = None, k: int = TOP_K
) -> DataFrame:
    """For each language, find the products most similar to a query product by review text.

    The query product is ``product_name``, or by default the most reviewed product name in that language.
    """
    reviews = materialize(
        _load_cleaned_reviews(spark, data_dir).select(
            "lang", *PRODUCT_COLUMNS, "cleaned_text"
        )
    )
    return _find_similar_products(reviews, data_dir, product_name, k)


def classify_new_reviews_by_language(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict the star class of each feed message using the ``model`` for its language, if one exists.

    Models are read from the output directory, where ``analyse_reviews_by_language`` writes them. If the table
    does not exist yet, they are first trained on all stored reviews that have a star rating.
    """
    table = Outputs(spark, output_dir).table("model")
    model = (
        table.read()
        if table.exists()
        else table.write(
            _fit_star_classifier(
                _label_rated_reviews(_load_cleaned_reviews(spark, data_dir))
            )
        )
    )
    feed = repartition_if_small(
        spark.read.schema(FEED_SCHEMA).parquet(f"{data_dir}/review_feed.parquet")
    )
    # Deduplicate redelivered messages.
    messages = _clean_texts(
        feed.select("message_id", "review_id", "lang", "review_text").distinct(),
        data_dir,
    )
    return _predict_stars(
        materialize(messages), "message_id", model, "review_id", "lang"
    )


def _clean_texts(texts: DataFrame, data_dir: str) -> DataFrame:
    cleaner = TextCleaner.load(texts.sparkSession, data_dir, language_column="lang")
    return (
        cleaner.clean(texts, "review_text")
        .fillna({"lang": cleaner.language})
        .drop("review_text")
    )


def _load_cleaned_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    reviews = nan_to_null(
        repartition_if_small(
            spark.read.schema(REVIEW_SCHEMA).parquet(f"{data_dir}/reviews.parquet")
        )
    )
    return _clean_texts(reviews.drop("reviewer_name"), data_dir)


def _label_rated_reviews(reviews: DataFrame) -> DataFrame:
    return reviews.filter(col("review_star").isNotNull()).withColumn(
        "actual", star_class()
    )


def _fit_star_classifier(train: DataFrame) -> DataFrame:
    return fit_term_weights(train, "cleaned_text", "actual", groups=["lang"])


def _predict_stars(
    texts: DataFrame, key: str, model: DataFrame, *passthrough_cols: str
) -> DataFrame:
    predictions = predict_from_term_weights(texts, key, "cleaned_text", model, ["lang"])
    return texts.select(key, *passthrough_cols).join(predictions, key, "left")


def _build_word_clouds(reviews: DataFrame, k: int) -> DataFrame:
    counts = word_counts(
        reviews.withColumnRenamed("product_name", "label"),
        "label",
        "cleaned_text",
        ["lang"],
    )
    return top_words(counts, "label", k, ["lang"]).select(
        "lang", "label", "rank", "word", "n", "weight"
    )


def _find_similar_products(
    reviews: DataFrame, data_dir: str, product_name: str | None, k: int
) -> DataFrame:
    stop_lists = reviews.sparkSession.read.schema(STOP_WORD_SCHEMA).parquet(
        f"{data_dir}/stop_words.parquet"
    )
    stop_words = stop_lists.filter(col("list_name") == "similarity")
    texts = filter_complete_product_keys(reviews).withColumn("key", product_key())
    matches = (
        texts
        if product_name is None
        else texts.filter(col("product_name") == product_name)
    )
    review_counts = matches.groupBy("lang", "product_name").agg(
        count("*").alias("n"), F.min("key").alias("query_key")
    )
    queries = top_k_per_group(
        review_counts, ["lang"], [desc("n"), "product_name"], 1
    ).select("lang", "query_key")
    vocabularies = GroupVocabularies.fit(
        texts, "lang", "cleaned_text", SEARCH_FEATURES, stop_words
    )
    return vocabularies.most_similar(texts, "cleaned_text", queries, k).select(
        "lang",
        col("query_key.product_name").alias("query_name"),
        "rank",
        *unpack_product_key("key"),
        "similarity",
    )

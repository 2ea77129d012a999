"""Review text preprocessing (individual steps or the full pipeline) and word frequency jobs."""

from __future__ import annotations

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starsift.functions.text import normalize
from starsift.operators import tagging
from starsift.operators.cleaning import DEFAULT_LANGUAGE, TextCleaner
from starsift.operators.products import PRODUCT_COLUMNS, filter_complete_product_keys
from starsift.operators.rows import nan_to_null
from starsift.operators.search_vectors import ProductVectors
from starsift.operators.sentiment import SentimentAnalyzer
from starsift.operators.vocabulary import MAX_FEATURES
from starsift.operators.words import (
    CLOUD_WORDS,
    top_words,
    with_label_share,
    word_counts,
)
from starsift.runtime import run_concurrently, materialize
from starsift.sources.tables import LEXICON_SCHEMA, REVIEW_SCHEMA, repartition_if_small

log = logging.getLogger(__name__)


def clean_text(
    spark: SparkSession,
    data_dir: str,
    text_column: str = "review_text",
    cleaned_column: str = "cleaned_text",
) -> DataFrame:
    """Clean every review as English: expand contractions, normalize, remove stop words and lemmatize."""
    reviews = nan_to_null(
        spark.read.schema(REVIEW_SCHEMA).parquet(f"{data_dir}/reviews.parquet")
    )
    null_text_reviews = reviews.filter(col(text_column).isNull())
    n_dropped, cleaner = run_concurrently(
        spark, [null_text_reviews.count, lambda: TextCleaner.load(spark, data_dir)]
    )
    log.info("dropped %d reviews with a null %s", n_dropped, text_column)
    cleaned = cleaner.clean(repartition_if_small(reviews), text_column, cleaned_column)
    return cleaned.select("review_id", *PRODUCT_COLUMNS, "review_star", cleaned_column)


def clean_text_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean every review with the stop words and lemmas of its declared language, defaulting to English."""
    reviews = repartition_if_small(
        spark.read.schema(REVIEW_SCHEMA).parquet(f"{data_dir}/reviews.parquet")
    )
    cleaner = TextCleaner.load(
        spark, data_dir, DEFAULT_LANGUAGE, language_column="lang"
    )
    cleaned = cleaner.clean(reviews, "review_text")
    return cleaned.select("review_id", "lang", "cleaned_text").fillna(
        {"lang": DEFAULT_LANGUAGE}
    )


def expand_contractions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand the contractions in every review, leaving the rest of the text unchanged."""
    reviews = repartition_if_small(
        spark.read.schema(REVIEW_SCHEMA).parquet(f"{data_dir}/reviews.parquet")
    )
    expanded = TextCleaner.load(spark, data_dir).expand_contractions(
        reviews, "review_text"
    )
    return expanded.select("review_id", "expanded_text", "n_expanded")


def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowercase every review and strip digits, punctuation and extra whitespace."""
    reviews = repartition_if_small(
        spark.read.schema(REVIEW_SCHEMA).parquet(f"{data_dir}/reviews.parquet")
    )
    reviews = reviews.filter(col("review_text").isNotNull())
    return reviews.select(
        "review_id", normalize("review_text").alias("normalized_text")
    )


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every review's tokens in order, each with its lemma and a stop word flag."""
    reviews = repartition_if_small(
        spark.read.schema(REVIEW_SCHEMA).parquet(f"{data_dir}/reviews.parquet")
    )
    return TextCleaner.load(spark, data_dir).tokenize(
        reviews.select("review_id", "review_text"), "review_text"
    )


def remove_stopwords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean every review and remove its stop words, without lemmatizing."""
    reviews = repartition_if_small(
        spark.read.schema(REVIEW_SCHEMA).parquet(f"{data_dir}/reviews.parquet")
    )
    cleaner = TextCleaner.load(spark, data_dir)
    cleaned = cleaner.clean(reviews, "review_text", "content_text", lemmatize=False)
    return cleaned.select("review_id", "content_text")


def lemmatize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and lemmatize every review, keeping stop words so that negations are preserved."""
    reviews = repartition_if_small(
        spark.read.schema(REVIEW_SCHEMA).parquet(f"{data_dir}/reviews.parquet")
    )
    cleaner = TextCleaner.load(spark, data_dir)
    cleaned = cleaner.clean(
        reviews, "review_text", "lemmatized_text", drop_stop_words=False
    )
    return cleaned.select("review_id", "lemmatized_text")


def lemmatize_with_tagger(
    spark: SparkSession,
    data_dir: str,
    spacy_model: str | None = None,
    load_tagger: Callable[[], tagging.Tagger] | None = None,
) -> DataFrame:
    """Run part-of-speech tagging on every review and lemmatize each word according to its tag.

    Uses the model that ``load_tagger`` builds on the executors, or an installed ``spacy_model``. If neither is
    given, word forms are learned from the reviews themselves.
    """
    reviews = repartition_if_small(
        spark.read.schema(REVIEW_SCHEMA).parquet(f"{data_dir}/reviews.parquet")
    )
    cleaner = TextCleaner.load(spark, data_dir)
    prepared = tagging.prepare_for_tagging(
        reviews.select("review_id", "review_text"), "review_text", cleaner
    )
    if load_tagger is None and spacy_model is None:
        prepared = materialize(prepared)
        word_forms = materialize(tagging.learn_word_forms(prepared, "review_text"))
        return tagging.lemmatize_with_word_forms(
            prepared, "review_text", cleaner, word_forms
        ).drop("review_text")
    load_tagger = load_tagger or partial(tagging.spacy_tagger, spacy_model)
    return tagging.lemmatize_with_tagger(
        prepared, "review_text", cleaner, load_tagger
    ).drop("review_text")


def word_counts_by_label(
    spark: SparkSession, data_dir: str, label: str = "product_name"
) -> DataFrame:
    """Count the occurrences of each cleaned word per label."""
    reviews = nan_to_null(
        repartition_if_small(
            spark.read.schema(REVIEW_SCHEMA).parquet(f"{data_dir}/reviews.parquet")
        )
    )
    cleaned = TextCleaner.load(spark, data_dir).clean(reviews, "review_text")
    labelled = cleaned.select(col(label).alias("label"), "cleaned_text")
    return word_counts(labelled, "label", "cleaned_text")


def top_words_by_label(
    spark: SparkSession,
    data_dir: str,
    label: str = "product_name",
    k: int = CLOUD_WORDS,
) -> DataFrame:
    """Return the top ``k`` words per label with their word cloud weights."""
    ranked_words = top_words(word_counts_by_label(spark, data_dir, label), "label", k)
    return ranked_words.select("label", "rank", "word", "n", "weight")


def top_words_by_sentiment(
    spark: SparkSession, data_dir: str, k: int = CLOUD_WORDS
) -> DataFrame:
    """Return the top ``k`` words per sentiment class, with the class's share of each word's occurrences."""
    reviews = repartition_if_small(
        spark.read.schema(REVIEW_SCHEMA).parquet(f"{data_dir}/reviews.parquet")
    )
    lexicon = spark.read.schema(LEXICON_SCHEMA).parquet(
        f"{data_dir}/sentiment_lexicon.parquet"
    )
    cleaned = TextCleaner.load(spark, data_dir).clean(reviews, "review_text")
    scored = SentimentAnalyzer(lexicon).classify(cleaned, "cleaned_text")
    counts = word_counts(scored, "sentiment", "cleaned_text")
    ranked_words = top_words(with_label_share(counts, "class_share"), "sentiment", k)
    return ranked_words.select(
        "sentiment", "rank", "word", "n", "weight", "class_share"
    )


def product_keywords(
    spark: SparkSession, data_dir: str, k: int = 10, max_features: int = MAX_FEATURES
) -> DataFrame:
    """Extract the top ``k`` keywords that distinguish each product's reviews from those of other products."""
    reviews = repartition_if_small(
        spark.read.schema(REVIEW_SCHEMA).parquet(f"{data_dir}/reviews.parquet")
    )
    cleaned = TextCleaner.load(spark, data_dir).clean(
        filter_complete_product_keys(reviews), "review_text"
    )
    product_texts = materialize(cleaned.select(*PRODUCT_COLUMNS, "cleaned_text"))
    return ProductVectors.fit(product_texts, "cleaned_text", max_features).keywords(k)

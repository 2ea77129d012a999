"""Load language resources (stop words, lemmas, sentiment lexicons and embeddings) from their standard formats."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, avg, col, lit, lower, rtrim, split

from starsift.runtime import create_small_table

# VADER's booster increment, added to the sentiment intensity of the following word.
BOOST = 0.293

# Common English words that strengthen, weaken or negate what follows. Valence files do not list these.
INTENSIFIERS = (
    "absolutely",
    "completely",
    "deeply",
    "especially",
    "extremely",
    "highly",
    "incredibly",
    "really",
    "so",
    "totally",
    "truly",
    "utterly",
    "very",
)
SOFTENERS = (
    "almost",
    "barely",
    "hardly",
    "marginally",
    "partly",
    "scarcely",
    "slightly",
    "somewhat",
)
NEGATORS = (
    "aren't",
    "can't",
    "cannot",
    "couldn't",
    "didn't",
    "doesn't",
    "don't",
    "hasn't",
    "haven't",
    "isn't",
    "neither",
    "never",
    "none",
    "nor",
    "not",
    "nothing",
    "shouldn't",
    "wasn't",
    "weren't",
    "without",
    "won't",
    "wouldn't",
)


def builtin_stop_words(
    spark: SparkSession, languages: Sequence[str] = ("english", "spanish")
) -> DataFrame:
    """Build ``stop_words`` from Spark's default lists. The English list is also used for similarity search."""
    list_languages = {
        **{language: language for language in languages},
        "similarity": "english",
    }
    lists = {
        name: set(StopWordsRemover.loadDefaultStopWords(language))
        for name, language in list_languages.items()
    }
    return create_small_table(
        spark,
        [(name, word) for name in lists for word in lists[name]],
        "list_name string, word string",
    )


def read_lemmas(spark: SparkSession, path: str, language: str) -> DataFrame:
    """Read ``lemmas`` from tab-separated (lemma, form) lines. An ambiguous form maps to the lemma that sorts first."""
    lemma = lower(col("fields")[0])
    form = lower(col("fields")[1])
    lines = _fields(spark, path, r"\t")
    return lines.groupBy(lit(language).alias("lang"), form.alias("form")).agg(
        F.min(lemma).alias("lemma")
    )


def read_sentiment_lexicon(spark: SparkSession, path: str) -> DataFrame:
    """Read an English ``sentiment_lexicon`` from VADER-style lines starting with a tab-separated token and valence."""
    modifier_rows = [
        *((word, "booster", BOOST) for word in INTENSIFIERS),
        *((word, "booster", -BOOST) for word in SOFTENERS),
        *((word, "negator", 0.0) for word in NEGATORS),
    ]
    modifiers = create_small_table(
        spark, modifier_rows, "token string, kind string, valence double"
    )
    token = lower(col("fields")[0])
    valence = col("fields")[1].cast("double")
    entries = _fields(spark, path, r"\t").select(
        token.alias("token"), valence.alias("valence")
    )
    words = entries.groupBy("token", lit("word").alias("kind")).agg(
        avg("valence").alias("valence")
    )
    return words.join(modifiers, "token", "left_anti").unionByName(modifiers)


def read_token_vectors(spark: SparkSession, path: str) -> DataFrame:
    """Read ``token_vectors`` from the GloVe or word2vec text format: one token and its embedding per line."""
    # Skip the two-field word2vec header (vocabulary size and embedding dimension).
    lines = _fields(spark, path, " ").filter(array_size("fields") > 2)
    embedding = F.slice("fields", 2, array_size("fields")).cast("array<float>")
    return lines.groupBy(col("fields")[0].alias("token")).agg(
        F.min(embedding).alias("embedding")
    )


def _fields(spark: SparkSession, path: str, separator: str) -> DataFrame:
    lines = spark.read.text(path).select(
        split(rtrim("value"), separator).alias("fields")
    )
    return lines.filter(array_size("fields") > 1)

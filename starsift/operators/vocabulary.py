"""Vocabularies for bag-of-words and TF-IDF vectorization.

Vocabulary size is capped at ``max_features`` regardless of corpus size, so it can be broadcast to every executor
and encoding text needs no shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct, Normalizer
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    arrays_zip,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    get,
    inline,
    posexplode,
    struct,
    unwrap_udt,
)

from starsift.functions.columns import (
    collection_literal,
    quoted,
    with_column_evaluated_once,
)
from starsift.functions.text import terms
from starsift.runtime import create_small_table
from starsift.sources.storage import Location, save_metadata, find_latest_model

MAX_FEATURES = 5000
METHODS = ("bow", "tfidf")

# Appended to every document so that documents are counted in the same pass as terms. Real terms are never empty.
DOC_COUNT_SENTINEL = ""


def inverse_document_frequency(doc_count: int, n_documents: int) -> float:
    """Return a term's smoothed IDF, plus one so that no term has zero weight."""
    return math.log((1 + n_documents) / (1 + doc_count)) + 1


def term_totals(
    documents_df: DataFrame, text: str, groups: Sequence[str] = ()
) -> DataFrame:
    """Compute ``total_count`` and ``doc_count`` by ``groups`` and ``term`` in a single pass."""
    distinct_terms = array_append(array_distinct("terms"), DOC_COUNT_SENTINEL)
    return (
        documents_df.select(*groups, terms(text).alias("terms"))
        .select(
            *groups, posexplode(array("terms", distinct_terms)).alias("tally", "terms")
        )
        .select(
            *groups,
            (col("tally") == 1).alias("is_distinct"),
            explode("terms").alias("term"),
        )
        .groupBy(*groups, "term")
        .agg(
            count_if(~col("is_distinct")).alias("total_count"),
            count_if("is_distinct").alias("doc_count"),
        )
    )


def term_frequency_order() -> list[Column]:
    """Return the sort order for ``term_totals``: the document count sentinel, then descending count, then term."""
    return [col("term") != DOC_COUNT_SENTINEL, desc("total_count"), col("term")]


@dataclass(frozen=True)
class Terms:
    """Terms sorted in code point order. A term's position is its index in feature vectors."""

    terms: list[str]

    @staticmethod
    def most_frequent(
        documents_df: DataFrame,
        text: str,
        max_features: int,
        stop_words_df: DataFrame | None = None,
    ) -> Terms:
        """Return the most frequent terms, breaking ties lexicographically and excluding ``stop_words_df.word``."""
        totals_df = (
            documents_df.select(explode(terms(text)).alias("word"))
            .groupBy("word")
            .count()
        )
        if stop_words_df is not None:
            totals_df = totals_df.join(stop_words_df, "word", "left_anti")
        return Terms(
            sorted(
                row.word
                for row in totals_df.orderBy(desc("count"), "word").take(max_features)
            )
        )

    def count(self, df: DataFrame, text: str, output: str) -> DataFrame:
        """Add a sparse MLlib vector of term counts. Null text yields a zero vector."""
        # Equivalent to CountVectorizerModel.from_vocabulary, but avoids its two JVM calls per term.
        jvm = df.sparkSession._jvm
        term_array = (
            getattr(jvm, "java.util.regex.Pattern")
            .compile(" ")
            .split(" ".join(self.terms))
        )
        vectorizer = CountVectorizerModel(
            getattr(jvm, "org.apache.spark.ml.feature.CountVectorizerModel")(term_array)
        )
        tokenized_df = df.withColumn("_terms", coalesce(terms(text), array()))
        return (
            vectorizer.setInputCol("_terms")
            .setOutputCol(output)
            .transform(tokenized_df)
            .drop("_terms")
        )

    def term_at(self, index_col: str) -> Column:
        return get(collection_literal(self.terms, "array<string>"), index_col).alias(
            "term"
        )


@dataclass(frozen=True)
class Vocabulary(Terms):
    """The most frequent terms in a corpus, with the statistics needed for TF-IDF weighting."""

    total_counts: list[int]
    doc_counts: list[int]
    n_documents: int

    @classmethod
    def fit(
        cls, documents_df: DataFrame, text: str, max_features: int = MAX_FEATURES
    ) -> Vocabulary:
        """Fit a vocabulary of the most frequent terms in a single pass, breaking ties lexicographically."""
        rows = sorted(
            term_totals(documents_df, text)
            .orderBy(term_frequency_order())
            .take(max_features + 1)
        )
        if len(rows) < 2:
            raise ValueError(f"empty vocabulary: column {text!r} holds no terms")
        return cls(*map(list, zip(*rows[1:])), n_documents=rows[0].doc_count)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Vocabulary:
        """Load a saved vocabulary. Raises ``NotFittedError`` if none exists at ``path``."""
        _, fields = find_latest_model(Location(spark, path))
        return cls(**fields)

    def save(self, spark: SparkSession, path: str) -> None:
        save_metadata(Location(spark, path), **vars(self))

    @property
    def idf(self) -> list[float]:
        return [
            inverse_document_frequency(doc_count, self.n_documents)
            for doc_count in self.doc_counts
        ]

    def table(self, spark: SparkSession) -> DataFrame:
        rows = zip(
            self.terms,
            range(len(self.terms)),
            self.total_counts,
            self.doc_counts,
            self.idf,
        )
        return create_small_table(
            spark,
            rows,
            "term string, term_index int, total_count bigint, doc_count bigint, idf double",
        )

    def encode(
        self, df: DataFrame, text: str, method: str = "tfidf", output: str = "features"
    ) -> DataFrame:
        """Add a sparse MLlib vector: term counts for 'bow', or L2-normalized weights for 'tfidf'."""
        _validate_method(method)
        if method == "bow":
            return self.count(df, text, output)
        return self._weighted(self.count(df, text, "_counts"), "_counts", output).drop(
            "_counts"
        )

    def attach(self, df: DataFrame, text: str) -> DataFrame:
        """Add both encodings as three aligned arrays: ``term_indexes``, ``term_counts`` and ``weights``."""
        encoded_df = self._weighted(self.count(df, text, "_bow"), "_bow", "_tfidf")
        encodings = struct(
            unwrap_udt("_bow").alias("bow"), unwrap_udt("_tfidf").alias("tfidf")
        )
        return with_column_evaluated_once(encoded_df, "_encoded", encodings).select(
            *map(quoted, df.columns),
            col("_encoded.bow.indices").alias("term_indexes"),
            col("_encoded.bow.values").cast("array<bigint>").alias("term_counts"),
            col("_encoded.tfidf.values").alias("weights"),
        )

    def term_rows(
        self, df: DataFrame, key: str, text: str, methods: Sequence[str] = METHODS
    ) -> DataFrame:
        """Return one row per vocabulary term in each document, with count ``n`` for 'bow' and ``weight`` for 'tfidf'."""
        for method in methods:
            _validate_method(method)
        entries = inline(arrays_zip("term_indexes", "term_counts", "weights")).alias(
            "term_index", "n", "weight"
        )
        exploded_df = self.attach(df.select(key, text), text).select(
            quoted(key), entries
        )
        value_cols = ("n" if method == "bow" else "weight" for method in methods)
        return exploded_df.select(
            key, self.term_at("term_index"), "term_index", *value_cols
        )

    def _weighted(self, df: DataFrame, counts_col: str, output: str) -> DataFrame:
        idf_scaler = ElementwiseProduct(
            scalingVec=Vectors.dense(self.idf), inputCol=counts_col, outputCol="_scaled"
        )
        return (
            Normalizer(inputCol="_scaled", outputCol=output)
            .transform(idf_scaler.transform(df))
            .drop("_scaled")
        )


def _validate_method(method: str) -> None:
    if method not in METHODS:
        raise ValueError(f"unknown method {method!r}: use one of {', '.join(METHODS)}")

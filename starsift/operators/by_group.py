"""Vocabularies, TF-IDF and similarity search for many corpora at once, such as one per language.

A corpus is the set of rows sharing a value in the ``group`` column, which must not be null. The fitted model is a table
keyed by that column, so the same few Spark jobs handle any number of groups, and no group has to fit in a single task.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    first,
    lit,
    log,
    octet_length,
    row_number,
    sqrt,
)

from starsift.functions.columns import order_by_score_desc
from starsift.functions.text import terms
from starsift.operators.joins import LookupTable, join_lookup
from starsift.operators.ordering import salted_top_k_per_group, top_k_per_group
from starsift.operators.similarity import TOP_K
from starsift.operators.vocabulary import (
    DOC_COUNT_SENTINEL,
    MAX_FEATURES,
    term_frequency_order,
    term_totals,
)

# Approximate limit on text per task when counting and sorting terms. The terms take about 30x the size of the text.
TEXT_BYTES_PER_TASK = 4 << 20


class GroupVocabularies:
    """Per-group vocabularies, held in a ``table`` of the group, term, term_index, total_count, doc_count and idf.

    Save that table and pass it back to the constructor to encode new texts with the same vocabularies.
    """

    def __init__(self, table: DataFrame, group: str):
        self._terms = LookupTable(table)
        self.table, self.group = self._terms.table, group

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        group: str,
        text: str,
        max_features: int = MAX_FEATURES,
        stop_words: DataFrame | None = None,
    ) -> GroupVocabularies:
        """Fit each group as in ``Vocabulary.fit``, excluding ``stop_words`` (word). Groups with no terms get no rows."""
        totals = term_totals(documents, text, [group])
        if stop_words is not None:
            stop_terms = stop_words.select(col("word").alias("term")).filter(
                col("term") != DOC_COUNT_SENTINEL
            )
            totals = totals.join(stop_terms, "term", "left_anti")
        term_window = Window.partitionBy(group).orderBy("term")
        n_documents = first("doc_count").over(term_window)
        top_terms = salted_top_k_per_group(
            totals, [group], term_frequency_order(), max_features + 1
        ).select(
            group,
            "term",
            (row_number().over(term_window) - 2).alias("term_index"),
            "total_count",
            "doc_count",
            (log((1 + n_documents) / (1 + col("doc_count"))) + 1).alias("idf"),
        )
        return cls(top_terms.filter(col("term") != DOC_COUNT_SENTINEL), group)

    def term_rows(self, df: DataFrame, key: str, text: str) -> DataFrame:
        """Return one row per text and term in its group's vocabulary, with the count ``n`` and TF-IDF ``weight``.

        ``key`` must be unique. Texts with an unknown group or no vocabulary terms produce no rows. ``df`` is scanned
        twice: partitions are sized by text bytes, since shuffle size is a poor estimate of the terms' memory usage.
        """
        texts = df.select(key, self.group, text)
        n_cores = df.sparkSession.sparkContext.defaultParallelism
        n_bytes = texts.agg(F.sum(octet_length(text))).first()[0] or 0
        n_partitions = max(n_cores, math.ceil(n_bytes / TEXT_BYTES_PER_TASK))
        if self._terms.is_small:
            occurrences = self._known_uses(
                texts.repartition(n_partitions, key), text, key
            )
        else:
            occurrences = self._known_uses(texts, text, key).repartition(
                n_partitions, key
            )
        counts = occurrences.groupBy(key, self.group, "term", "term_index", "idf").agg(
            count("*").alias("n")
        )
        tfidf = col("n") * col("idf")
        return counts.withColumn(
            "weight", tfidf / sqrt(F.sum(tfidf * tfidf).over(Window.partitionBy(key)))
        ).drop("idf")

    def most_similar(
        self, df: DataFrame, text: str, queries: DataFrame, k: int = TOP_K
    ) -> DataFrame:
        """Return the ``k`` other keys most similar to each group's ``query_key``, with ``rank`` and ``similarity``.

        Texts in ``df`` with the same ``key`` form one document. Cosine similarity is computed on raw term counts, as in
        ``similarity.similar_to_first``. ``queries`` has at most one row per group; groups without one produce no rows.
        """
        group = self.group
        joined_df = join_lookup(df.select(group, "key", text), queries, [group])
        is_query = col("key") == col("query_key")
        doc_keys = [group, "query_key", "key"]
        query_counts = (
            self._known_uses(joined_df.filter(is_query), text)
            .groupBy(group, "term")
            .count()
        )
        query_terms = query_counts.select(
            group,
            "term",
            col("count").cast("double").alias("query_n"),
            F.sum(F.pow("count", 2))
            .over(Window.partitionBy(group))
            .alias("query_squares"),
        )

        candidates = joined_df.filter(~is_query)
        counts = (
            self._known_uses(candidates, text, "query_key", "key")
            .groupBy(*doc_keys, "term")
            .count()
        )
        # Add a null-term row for every document, so documents with no vocabulary terms remain candidates.
        candidate_terms = join_lookup(
            counts, query_terms, [group, "term"], "left"
        ).unionByName(candidates.select(doc_keys), allowMissingColumns=True)
        norm_product = sqrt(F.sum(F.pow("count", 2)) * F.max("query_squares"))
        cosine = coalesce(F.sum(col("count") * col("query_n")) / norm_product, lit(0.0))
        scored = candidate_terms.groupBy(doc_keys).agg(cosine.alias("similarity"))
        return top_k_per_group(
            scored, [group], [order_by_score_desc("similarity"), "key"], k
        )

    def _known_uses(self, df: DataFrame, text: str, *kept: str) -> DataFrame:
        """Return one row per occurrence of a vocabulary term, passing through the ``kept`` columns."""
        occurrences = df.select(self.group, *kept, explode(terms(text)).alias("term"))
        return self._terms.join(occurrences, [self.group, "term"])

"""Multinomial naive Bayes for text, with the model stored as a table to support any number of classes and models.

A class's unnormalized log posterior is the sum of count times ``weight`` over a document's terms. Terms unseen in a
class have zero weight and no row. Two sentinel terms hold the class prior and the per-term normalization constant.

With ``groups``, each distinct combination of those columns, which must not be null, gets its own vocabulary, priors
and weights. All groups are fitted and scored by the same few Spark jobs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    concat,
    count_if,
    desc,
    exp,
    explode,
    greatest,
    lit,
    log,
    log1p,
    row_number,
    sequence,
    when,
)

from starsift.functions.columns import order_by_score_desc
from starsift.functions.text import terms
from starsift.operators.joins import join_lookup
from starsift.operators.ordering import salted_top_k_per_group
from starsift.operators.splits import Folds
from starsift.operators.vocabulary import MAX_FEATURES
from starsift.runtime import materialize

# PRIOR counts once per document, ANY_TERM once per in-vocabulary token. Real terms have no spaces, so cannot collide.
PRIOR, ANY_TERM = " prior", " any term"


def fit_term_weights(
    train_df: DataFrame,
    text: str,
    label: str,
    alpha: float = 1.0,
    max_features: int = MAX_FEATURES,
    groups: Sequence[str] = (),
) -> DataFrame:
    """Fit the model table (groups, label, term, weight) on the most frequent terms, with additive smoothing ``alpha``."""
    return _compute_weights(
        _count_terms_by_class(train_df, text, label, groups),
        groups,
        alpha,
        max_features,
    )


def predict_from_term_weights(
    documents_df: DataFrame,
    key: str,
    text: str,
    weights_df: DataFrame,
    groups: Sequence[str] = (),
) -> DataFrame:
    """Return the ``predicted`` class and its ``probability`` for each unique ``key``; ties go to the smallest label.

    Documents with no in-vocabulary terms get the majority class. Documents whose group has no model are dropped.
    """
    # Add a null-label row per vocabulary term, so the same aggregation counts each document's in-vocabulary tokens.
    vocabulary_df = (
        weights_df.filter(~col("term").isin(PRIOR, ANY_TERM))
        .select(*groups, "term")
        .distinct()
    )
    model_df = weights_df.unionByName(
        vocabulary_df.withColumn("weight", lit(1.0)), allowMissingColumns=True
    )
    occurrences_df = documents_df.select(
        key, *groups, _explode_terms(text, PRIOR, ANY_TERM)
    )
    scores_df = (
        join_lookup(occurrences_df, model_df, [*groups, "term"])
        .groupBy(key, "label")
        .agg(
            F.sum(when(col("term") != ANY_TERM, col("weight"))).alias("score"),
            F.max(when(col("term") == ANY_TERM, col("weight"))).alias("per_term"),
        )
    )
    doc_window = Window.partitionBy(key)
    n_vocab_tokens = F.sum(when(col("label").isNull(), col("score")).otherwise(0)).over(
        doc_window
    )
    return (
        scores_df.withColumn("score", col("score") + n_vocab_tokens * col("per_term"))
        .filter(col("label").isNotNull())
        .withColumn("odds", exp(col("score") - F.max("score").over(doc_window)))
        .withColumn("probability", col("odds") / F.sum("odds").over(doc_window))
        .withColumn(
            "rank",
            row_number().over(
                doc_window.orderBy(order_by_score_desc("probability"), "label")
            ),
        )
        .filter(col("rank") == 1)
        .select(key, col("label").alias("predicted"), "probability")
    )


def predict_out_of_fold(
    folds: Folds,
    key: str,
    text: str,
    label: str,
    alpha: float = 1.0,
    max_features: int = MAX_FEATURES,
) -> DataFrame:
    """Predict each row using a model and vocabulary fitted only on the other folds.

    Terms are counted once regardless of the number of folds: each fold's model sums the counts of the other folds.
    """
    fold_counts_df = _count_terms_by_class(folds.rows, text, label, ["fold"])
    other_folds = explode(
        array_remove(sequence(lit(0), lit(folds.n_folds - 1)), col("fold"))
    )
    counts_df = (
        fold_counts_df.withColumn("fold", other_folds)
        .groupBy("fold", "label", "term")
        .agg(F.sum("count").alias("count"))
    )
    return predict_from_term_weights(
        folds.rows,
        key,
        text,
        _compute_weights(counts_df, ["fold"], alpha, max_features),
        ["fold"],
    )


def _explode_terms(text: str, *sentinels: str) -> Column:
    return explode(concat(coalesce(terms(text), array()), lit(list(sentinels)))).alias(
        "term"
    )


def _count_terms_by_class(
    train_df: DataFrame, text: str, label: str, groups: Sequence[str]
) -> DataFrame:
    occurrences_df = train_df.filter(col(label).isNotNull()).select(
        *groups, col(label).alias("label"), _explode_terms(text, PRIOR)
    )
    return occurrences_df.groupBy(*groups, "label", "term").count()


def _compute_weights(
    counts_df: DataFrame, groups: Sequence[str], alpha: float, max_features: int
) -> DataFrame:
    counts_df = materialize(counts_df)
    is_feature = col("term") != PRIOR
    totals_df = counts_df.groupBy(*groups, "term").agg(F.sum("count").alias("total"))
    top_terms_df = salted_top_k_per_group(
        totals_df, groups, [is_feature, desc("total"), "term"], max_features + 1
    )
    vocabulary_df = top_terms_df.select(
        *groups,
        "term",
        count_if(is_feature).over(Window.partitionBy(*groups)).alias("width"),
    )
    vocab_counts_df = join_lookup(counts_df, vocabulary_df, [*groups, "term"])

    term_weight = when(is_feature, log1p(col("count") / alpha)).otherwise(log("count"))
    smoothed_total = F.sum(
        when(is_feature, col("count")).otherwise(0)
    ) + alpha * greatest(F.max("width"), lit(1))
    normalizers_df = vocab_counts_df.groupBy(*groups, "label").agg(
        lit(ANY_TERM), log(alpha / smoothed_total)
    )
    return vocab_counts_df.select(
        *groups, "label", "term", term_weight.alias("weight")
    ).union(normalizers_df)

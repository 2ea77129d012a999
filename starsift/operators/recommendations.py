"""Personalised recommendations based on similarity to a user's history, weighted by sentiment.

``history_df`` has one row per ``user`` and item ``key``. ``neighbours_df`` lists a few similar items per key, as
(key, neighbour, similarity, compound), where ``compound`` is the neighbour's sentiment score.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    lit,
    max_by,
    stack,
    try_divide,
)

from starsift.functions.columns import order_by_score_desc
from starsift.operators.joins import LookupTable, join_lookup
from starsift.operators.ordering import top_k_per_group
from starsift.operators.similarity import TOP_K
from starsift.runtime import create_small_table


def recommend(
    history_df: DataFrame, neighbours_df: DataFrame, k: int = TOP_K
) -> DataFrame:
    """Return each user's top ``k`` unseen items as (user, neighbour, affinity, score, rank).

    ``affinity`` is an item's mean similarity to the user's history. ``score`` is the affinity multiplied by the
    item's sentiment rescaled to [0, 1]. ``history_df`` is read twice.
    """
    history_sizes_df = history_df.groupBy("user").agg(count("*").alias("history_size"))
    candidates_df = _score_candidates(
        join_lookup(history_df.select("user", "key"), history_sizes_df, ["user"]),
        neighbours_df,
    )
    return top_k_per_group(
        candidates_df, ["user"], [order_by_score_desc("score"), "neighbour"], k
    )


def evaluate_leave_last_out(
    history_df: DataFrame, neighbours_df: DataFrame, k: int = TOP_K
) -> DataFrame:
    """Evaluate recommendations by holding out the latest item, by ``last_seen``, of each user with at least two.

    Returns the hit rate and mean reciprocal rank in two rows: one for ranking with sentiment and one without.
    """
    users_df = history_df.groupBy("user").agg(
        (count("*") - 1).alias("history_size"),
        max_by("key", "last_seen").alias("hidden"),
    )
    holdout_lookup = LookupTable(users_df.filter(col("history_size") > 0))
    train_df = holdout_lookup.join(history_df.select("user", "key"), ["user"]).filter(
        col("key") != col("hidden")
    )
    scores = stack(
        lit(2), lit("with_sentiment"), "score", lit("content_only"), "affinity"
    )
    candidates_df = _score_candidates(train_df, neighbours_df).select(
        "user",
        "neighbour",
        (col("neighbour") == col("hidden")).alias("is_hit"),
        scores.alias("variant", "score"),
    )
    recommendations_df = top_k_per_group(
        candidates_df,
        ["user", "variant"],
        [order_by_score_desc("score"), "neighbour"],
        k,
    )
    hits_df = recommendations_df.filter(col("is_hit"))
    n_users = lit(holdout_lookup.n_rows).cast("long")
    variants_df = create_small_table(
        history_df.sparkSession,
        [("with_sentiment",), ("content_only",)],
        "variant string",
    )
    return (
        hits_df.select("variant", "rank")
        .unionByName(variants_df, allowMissingColumns=True)
        .groupBy("variant")
        .agg(
            n_users.alias("n_users"),
            count("rank").alias("n_hits"),
            try_divide(count("rank"), n_users).alias("hit_rate"),
            try_divide(coalesce(F.sum(1 / col("rank")), lit(0)), n_users).alias(
                "mean_reciprocal_rank"
            ),
        )
    )


def _score_candidates(history_df: DataFrame, neighbours_df: DataFrame) -> DataFrame:
    """Score the neighbours of each user's items. All ``history_df`` columns except ``key`` must be user-level."""
    # Adding each item as its own neighbour flags already seen items in the same aggregation, avoiding an anti-join.
    self_pairs_df = neighbours_df.select(
        "key", col("key").alias("neighbour")
    ).distinct()
    neighbour_pairs_df = neighbours_df.select(
        "key", "neighbour", "similarity", "compound"
    )
    pairs_df = neighbour_pairs_df.unionByName(self_pairs_df, allowMissingColumns=True)
    user_columns = [name for name in history_df.columns if name != "key"]
    aggregated_df = (
        join_lookup(history_df, pairs_df, ["key"])
        .groupBy(*user_columns, "neighbour")
        .agg(
            (F.sum("similarity") / col("history_size")).alias("affinity"),
            F.max("compound").alias("compound"),
            bool_or(col("similarity").isNull()).alias("is_known"),
        )
    )
    score = col("affinity") * (1 + col("compound")) / 2
    return aggregated_df.filter(~col("is_known")).select(
        *user_columns, "neighbour", "affinity", score.alias("score")
    )

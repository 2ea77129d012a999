"""Tests for jobs and their options on small synthetic datasets, with hand-computed expected results."""

import math

import pytest
from starsift.operators.recommendations import evaluate_leave_last_out, recommend
from starsift.plans import languages, recommender, sentiment, text
from starsift.runtime import create_small_table
from tests.comparison import assert_same_rows
from tests.odd_tables import write_edge_case_tables, write_table

NEIGHBOURS = [
    ("a", "b", 0.9, 0.0),
    ("a", "c", 0.6, 0.8),
    ("b", "a", 0.9, 0.0),
    ("b", "c", 0.2, 0.8),
]
NEIGHBOUR_SCHEMA = "key string, neighbour string, similarity double, compound double"


def write_reviews(data_dir, reviews: list[tuple]) -> str:
    """Write a test dataset from (product name, star rating, text, language) tuples, with sequential review IDs."""
    write_edge_case_tables(data_dir)
    rows = [
        (review_id, name, "M", "S", None, *rest)
        for review_id, (name, *rest) in enumerate(reviews)
    ]
    write_table(data_dir / "reviews.parquet", "reviews", rows)
    return str(data_dir)


@pytest.fixture
def shop(tmp_path) -> str:
    reviews = [
        ("Pan", "lid lid strap"),
        ("Pot", "lid"),
        ("Pot", "strap"),
        ("Cord", "el cables"),
    ]
    return write_reviews(
        tmp_path, [(name, 5.0, review_text, None) for name, review_text in reviews]
    )


def test_recommendations_average_similarity_over_history_and_weight_by_sentiment(spark):
    history_df = create_small_table(
        spark, [("ann", "a"), ("bob", "a"), ("bob", "b")], "user string, key string"
    )
    recommendations_df = recommend(
        history_df, create_small_table(spark, NEIGHBOURS, NEIGHBOUR_SCHEMA)
    )
    assert_same_rows(
        recommendations_df.select(
            "user", "rank", "neighbour", "affinity", "score"
        ).collect(),
        [
            ("ann", 1, "c", 0.6, 0.54),
            ("ann", 2, "b", 0.9, 0.45),
            ("bob", 1, "c", 0.4, 0.36),
        ],
    )


def test_evaluation_holds_out_latest_item_for_users_with_multiple_items(spark):
    interactions = [
        ("ann", "a", 1),
        ("bob", "a", 2),
        ("bob", "b", 3),
        ("cy", "a", 4),
        ("cy", "z", 5),
    ]
    history_df = create_small_table(
        spark, interactions, "user string, key string, last_seen bigint"
    )
    metrics_df = evaluate_leave_last_out(
        history_df, create_small_table(spark, NEIGHBOURS, NEIGHBOUR_SCHEMA)
    )
    assert_same_rows(
        metrics_df.collect(),
        [("with_sentiment", 2, 1, 0.5, 0.25), ("content_only", 2, 1, 0.5, 0.5)],
    )


def test_duplicate_product_matches_keep_best_rank_and_lowest_similarity(spark, shop):
    assert_same_rows(
        recommender.similar_reviews(spark, shop, product_name="Pan").collect(),
        [
            ("Pan", 0, 1, "Pot", 1 / math.sqrt(5), 2),
            ("Pan", 0, 3, "Cord", 0.0, 1),
        ],
    )


def test_product_keywords_are_ranked_by_tfidf(spark, tmp_path):
    data_dir = write_reviews(
        tmp_path, [("Pan", 5.0, "lid strap", None), ("Pot", 5.0, "lid lid", None)]
    )
    rare_term_idf = 1 + math.log(3 / 2)
    assert_same_rows(
        text.product_keywords(spark, data_dir)
        .drop("main_department", "sub_department")
        .collect(),
        [
            ("Pan", 1, "strap", rare_term_idf / math.hypot(rare_term_idf, 1)),
            ("Pan", 2, "lid", 1 / math.hypot(rare_term_idf, 1)),
            ("Pot", 1, "lid", 1.0),
        ],
    )


def test_sentiment_scores_use_custom_lexicon(spark, shop, tmp_path):
    write_table(
        tmp_path / "own.parquet", "sentiment_lexicon", [("strap", "word", -1.0)]
    )
    scores_df = sentiment.sentiment_scores(
        spark, shop, lexicon_path=str(tmp_path / "own.parquet")
    )
    assert [row.compound for row in sorted(scores_df.collect())] == [-0.25, 0, -0.25, 0]

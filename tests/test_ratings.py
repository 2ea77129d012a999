import numpy as np
import pytest

from starsift.operators import ratings
from starsift.operators.ratings import RatingLog
from starsift.plans import catalogue
from starsift.runtime import create_small_table
from tests import brute_force
from tests.comparison import assert_same_rows
from tests.odd_tables import make_edge_case_tables

RATING_LOG = RatingLog(user="reader", item="book", rating="stars", item_side="book")


def create_ratings_df(spark, rows):
    return create_small_table(spark, rows, "reader int, book int, stars double")


def test_filter_by_support_uses_unfiltered_counts(spark):
    ratings_df = create_ratings_df(
        spark, [(1, 10, 5.0), (1, 11, 4.0), (2, 10, 3.0), (1, 10, None), (2, 12, None)]
    )
    assert_same_rows(
        RATING_LOG.filter_by_support(ratings_df, 2, 2).collect(),
        [(1, 10, 5.0), (1, 10, None)],
    )


def test_k_core_matches_brute_force(spark, odd_dir):
    expected = brute_force.rating_core(make_edge_case_tables()["ratings"], 10, 10)
    assert_same_rows(catalogue.rating_core(spark, odd_dir).collect(), expected)


def test_k_core_converges_on_long_removal_cascade(spark):
    chain = [
        (reader, book, 3.0) for reader in range(3000) for book in (reader, reader + 1)
    ]
    core_rows = [(-1, 0, 5.0)] * 2
    assert_same_rows(
        RATING_LOG.core(create_ratings_df(spark, chain + core_rows), 2, 2).collect(),
        core_rows,
    )
    assert RATING_LOG.core(create_ratings_df(spark, chain), 2, 2).collect() == []


@pytest.mark.usefixtures("as_if_large")
def test_partitioned_k_core_matches_brute_force(spark):
    rows = [
        (int(reader), int(book), 1.0)
        for reader, book in np.random.default_rng(15).geometric(0.02, (900, 2))
    ]
    expected = brute_force.rating_core(rows, 4, 3)
    assert 0 < len(expected) < len(rows)
    assert_same_rows(
        RATING_LOG.core(
            create_ratings_df(spark, rows), 4, 3, ratings_per_task=400
        ).collect(),
        expected,
    )


@pytest.mark.parametrize(
    "ratings_per_task", [10_000, 100], ids=["whole products", "partial products"]
)
def test_similar_items_match_brute_force(spark, monkeypatch, ratings_per_task):
    monkeypatch.setattr(ratings, "BLOCK_USERS", 7)
    samples = np.random.default_rng(16).integers(0, [60, 29, 6], (400, 3)).tolist()
    rows = [(reader, book, float(stars)) for reader, book, stars in samples]
    rows += [(0, 29, 0.0), *rows[:30]]
    matrix = np.zeros((30, 60))
    for reader, book, _ in rows:
        matrix[book, reader] = np.mean(
            [row[2] for row in rows if row[:2] == (reader, book)]
        )
    result_df = RATING_LOG.similar_items(
        create_ratings_df(spark, [*rows, (None, 1, 5.0), (1, 2, None)]),
        5,
        10,
        ratings_per_task,
    )
    assert_same_rows(
        result_df.collect(),
        brute_force.nearest(brute_force.cosine_matrix(matrix, matrix), 5, above=0),
    )


@pytest.mark.usefixtures("as_if_large")
def test_partial_products_handle_multiple_strips_and_hot_item(spark):
    rng = np.random.default_rng(18)
    matrix = (rng.random((700, 40)) < 0.1) * rng.integers(1, 6, (700, 40)).astype(float)
    matrix[3], matrix[400:420] = 5.0, matrix[10]
    rows = [
        (reader, book, matrix[book, reader].item())
        for book, reader in np.argwhere(matrix).tolist()
    ]
    result_df = RATING_LOG.similar_items(
        create_ratings_df(spark, rows), 3, ratings_per_task=1000
    )
    assert_same_rows(
        result_df.collect(),
        brute_force.nearest(brute_force.cosine_matrix(matrix, matrix), 3, above=0),
    )


@pytest.mark.parametrize(
    "rows",
    [[], [(1, 10, 5.0), (2, 11, 4.0), (3, 12, 4.0)]],
    ids=["empty", "no shared reader"],
)
def test_similar_items_returns_empty_without_shared_users(spark, rows):
    assert (
        RATING_LOG.similar_items(
            create_ratings_df(spark, rows), ratings_per_task=1
        ).collect()
        == []
    )

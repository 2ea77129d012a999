import math
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from starsift.functions import cosine
from starsift.operators import similarity
from starsift.operators.components import connected_components
from starsift.operators.neighbours import approximate_neighbours, evaluate_neighbours
from starsift.plans import catalogue, recommender
from starsift.runtime import materialize, create_small_table
from starsift.sources.versioned import Outputs
from tests import brute_force
from tests.comparison import assert_same_rows, run_reference_sql


def create_sparse_vector_df(spark, matrix):
    rows = enumerate(
        {"indices": np.flatnonzero(row).tolist(), "values": row[row != 0].tolist()}
        for row in matrix
    )
    return create_small_table(
        spark,
        rows,
        "key bigint, vector struct<indices: array<int>, values: array<double>>",
    )


def word_counts(n_rows: int, width: int = 12) -> np.ndarray:
    """Generate a word count matrix where about a third of the rows are identical and some are all zeros."""
    matrix = (
        np.random.default_rng(n_rows)
        .poisson(2 / np.arange(1, width + 1), (n_rows, width))
        .astype(float)
    )
    matrix[1::3], matrix[::20] = np.arange(width) < 3, 0
    return matrix


@pytest.mark.parametrize(("n_left", "k"), [(0, 3), (2, 5), (70, 1), (70, 20), (150, 3)])
def test_bidirectional_top_k_matches_separate_searches(spark, monkeypatch, n_left, k):
    monkeypatch.setattr(cosine, "STRIP_ROWS", 8)
    vectors = (
        create_sparse_vector_df(spark, word_counts(150))
        .toArrow()
        .take(np.random.default_rng(2).permutation(150))
    )
    left, right = vectors[:n_left], vectors[n_left:]
    separate_results = [
        cosine.top_k_in_tile(left, right, k, False),
        cosine.top_k_in_tile(right, left, k, False),
    ]
    sort_keys = [("key", "ascending"), ("neighbour", "ascending")]
    assert (
        cosine.top_k_bidirectional(left, right, k)
        .sort_by(sort_keys)
        .equals(pa.concat_tables(separate_results).sort_by(sort_keys))
    )


def test_refresh_neighbours_handles_updates_inserts_and_deletes(spark):
    original = word_counts(90)
    stored_df = materialize(
        similarity.refresh_neighbours(create_sparse_vector_df(spark, original), None, 3)
    )
    assert (
        similarity.refresh_neighbours(
            create_sparse_vector_df(spark, original), stored_df, 3
        )
        is stored_df
    )
    updated = np.vstack([original, 2 * original[[5, 8]]])
    updated[[1, 11]] = original[[14, 0]]
    for matrix in (updated, original[:80]):
        result_df = similarity.refresh_neighbours(
            create_sparse_vector_df(spark, matrix), stored_df, 3
        ).drop("version")
        assert_same_rows(
            result_df.collect(),
            brute_force.nearest(brute_force.cosine_matrix(matrix, matrix), 3),
        )


def generate_topic_word_counts(
    n_rows: int, n_topics: int = 40, width: int = 600
) -> np.ndarray:
    """Generate a word count matrix with common words across all rows and a few high-frequency words per topic."""
    rng = np.random.default_rng(n_rows)
    topics = 6 * (rng.random((n_topics, width)) < 8 / width)
    return rng.poisson(
        4 / np.arange(2, width + 2) ** 0.7 + topics[rng.integers(n_topics, size=n_rows)]
    ).astype(float)


def test_shared_term_contributions_sum_to_similarity(spark):
    vectors_df = create_sparse_vector_df(spark, word_counts(40))
    pairs_df = materialize(similarity.nearest_neighbours(vectors_df, 3))
    sums_df = (
        similarity.top_shared_terms(pairs_df, vectors_df, 12)
        .groupBy("key", "neighbour")
        .agg(F.sum("contribution"))
    )
    assert_same_rows(
        sums_df.collect(), pairs_df.filter("similarity > 0").drop("rank").collect()
    )


@pytest.mark.parametrize("n_rows", [0, 3])
def test_zero_vectors_have_no_similar_pairs(spark, n_rows):
    assert similarity.similar_pairs(
        create_sparse_vector_df(spark, np.zeros((n_rows, 4))), 0.5
    ).isEmpty()


@pytest.mark.parametrize("query", [0, 4, 5])
def test_single_query_search_excludes_self_match(spark, query):
    matrix = word_counts(40)
    result_df = similarity.similar_to_first(
        create_sparse_vector_df(spark, matrix), col("key") >= query, 6
    )
    expected = [
        row
        for row in brute_force.nearest(brute_force.cosine_matrix(matrix, matrix), 6)
        if row[0] == query
    ]
    assert_same_rows(
        result_df.select("query_key", "key", "similarity", "rank").collect(), expected
    )


@pytest.mark.parametrize("max_task_links", [10_000, 0], ids=["one task", "star steps"])
def test_connected_components_handles_chain_and_star_graphs(spark, max_task_links):
    nodes = random.Random(14).sample(range(1000), 120)
    edges = [
        *zip(nodes[:50], nodes[1:51]),
        *((nodes[60], node) for node in nodes[60:110]),
        (nodes[1], nodes[0]),
    ]
    roots = brute_force.component_roots(nodes, edges)
    result_df = connected_components(
        create_small_table(spark, zip(nodes), "key bigint"),
        create_small_table(spark, edges, "key bigint, neighbour bigint"),
        max_task_links,
    )
    expected = [
        (node, root, Counter(roots.values())[root]) for node, root in roots.items()
    ]
    assert_same_rows(result_df.select("key", "root", "size").collect(), expected)


def mean_ratio(neighbour_rows: list[tuple], scores: np.ndarray) -> float:
    """Validate (key, neighbour, similarity, rank) rows and return the mean ratio of approximate to exact score sums."""
    neighbours_by_key = defaultdict(list)
    exact_sums = Counter()
    for key, neighbour, score, rank in sorted(neighbour_rows, key=lambda row: row[3]):
        neighbours_by_key[key].append((-round(score, 9), neighbour))
        assert key != neighbour and rank == len(neighbours_by_key[key])
        assert 0 < score == pytest.approx(scores[key, neighbour])
    assert all(
        entries == sorted(set(entries)) and len(entries) <= 10
        for entries in neighbours_by_key.values()
    )
    for key, _, score, _ in brute_force.nearest(scores, 10, above=0):
        exact_sums[key] += score
    return np.mean(
        [
            -sum(score for score, _ in neighbours_by_key[key]) / total
            for key, total in exact_sums.items()
        ]
    )


def test_approximate_neighbours_are_accurate_with_small_blocks(spark):
    matrix = word_counts(1500, 200)
    vectors_df = create_sparse_vector_df(spark, matrix)
    neighbours_df = materialize(approximate_neighbours(vectors_df, block_rows=50))
    ratio = mean_ratio(
        neighbours_df.collect(), brute_force.cosine_matrix(matrix, matrix)
    )
    assert ratio > 0.95
    assert evaluate_neighbours(
        vectors_df, neighbours_df, n_probes=1500
    ).first().mean_ratio == pytest.approx(ratio)


def test_unknown_name_returns_no_rows(spark, odd_dir):
    assert (
        recommender.similar_reviews(
            spark, odd_dir, product_name="no such thing"
        ).collect()
        == []
    )
    assert (
        catalogue.similar_items(spark, odd_dir, title="no such thing").collect() == []
    )


def test_recommend_products_with_random_query_writes_product_tables(
    spark, odd_dir, tmp_path
):
    recommendations = recommender.recommend_products(
        spark, odd_dir, str(tmp_path), random_seed=1
    ).collect()
    outputs = Outputs(spark, str(tmp_path))
    reviews = run_reference_sql("read_reviews_csv", odd_dir).to_pydict()
    products = (
        run_reference_sql("review_sentiment_report", odd_dir)
        .drop(["compound"])
        .to_pydict()
    )
    assert (
        len(recommendations) == 10
        and recommendations[0].query_name in products["product_name"]
    )
    assert_same_rows(
        outputs.table("products").read().select(*products).collect(),
        zip(*products.values()),
    )
    assert dict(outputs.table("products_per_name").read().collect()) == Counter(
        products["product_name"]
    )
    assert {
        row.column_name for row in outputs.table("product_profile").read().collect()
    } >= set(products)
    assert outputs.last_report() == {
        "n_product_names": len(set(reviews["product_name"]) - {None}),
        "n_null_texts_dropped": reviews["review_text"].count(None),
    }


def test_part_size_does_not_affect_product_table_or_profile(spark, odd_dir, tmp_path):
    recommender.recommend_products(spark, odd_dir, str(tmp_path), part_bytes=40)
    outputs = Outputs(spark, str(tmp_path))
    products = (
        run_reference_sql("review_sentiment_report", odd_dir)
        .drop(["compound"])
        .to_pydict()
    )
    assert_same_rows(
        outputs.table("products").read().select(*products).collect(),
        zip(*products.values()),
    )
    stars = [star for star in products["review_star"] if star is not None]
    profile = (
        outputs.table("product_profile")
        .read()
        .filter(col("column_name") == "review_star")
        .first()
    )
    assert (profile.n, profile.mean, profile.q50) == pytest.approx(
        (len(stars), np.mean(stars), np.median(stars))
    )
    assert not outputs.table("large_product_parts").read().isEmpty()

import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from starsift import runtime
from starsift.llm.neighbours import (
    NeighbourIndex,
    ProjectionIndex,
    chi_square_quantile,
    nearest_neighbours,
    search_embeddings,
)


def make_vector_table(spark, vectors: np.ndarray):
    return spark.createDataFrame(
        pa.table({"vec_id": np.arange(len(vectors)), "embedding": list(vectors)})
    )


def recall(results: list, ids: np.ndarray, vectors: np.ndarray, k: int) -> float:
    id_to_idx = {vec_id: idx for idx, vec_id in enumerate(ids)}
    scores = vectors @ vectors.T - np.diag(np.full(len(ids), np.inf))
    assert len(results) == k * np.count_nonzero(ids % 20 == 0)
    assert all(
        row.score
        == pytest.approx(scores[id_to_idx[row.query_id], id_to_idx[row.vec_id]])
        for row in results
    )
    kth_best = np.partition(scores, -k)[:, -k]
    return np.mean(
        [row.score >= kth_best[id_to_idx[row.query_id]] - 1e-9 for row in results]
    )


def test_embedding_search_recall(spark, medium_dir):
    table = pq.read_table(f"{medium_dir}/embeddings.parquet")
    vectors = np.stack(table["embedding"].to_numpy()).astype(float)
    assert (
        recall(
            search_embeddings(spark, medium_dir).collect(),
            table["vec_id"].to_numpy(),
            vectors,
            20,
        )
        > 0.95
    )


def test_recall_over_many_tiles_with_unequal_norms(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(3000, 24)) * rng.uniform(0.2, 3, (3000, 1))
    df = spark.createDataFrame(
        pa.table({"vec_id": np.arange(3000), "embedding": vectors.tolist()})
    )
    results = nearest_neighbours(
        df.filter(col("vec_id") % 20 == 0), df, k=10, shard_rows=800, block_rows=60
    )
    assert recall(results.collect(), np.arange(3000), vectors, 10) > 0.95


def test_clustered_queries_probe_few_cells_and_compute_few_dot_products(
    spark, monkeypatch
):
    monkeypatch.setattr(runtime, "MAX_TASKS_PER_CORE", 1)
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(160, 32))[rng.integers(160, size=8000)] + rng.normal(
        0, 0.05, (8000, 32)
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    df = make_vector_table(spark, vectors)
    n_products = spark.sparkContext.accumulator(0)
    probe_counts = []
    visit = NeighbourIndex._visit
    monkeypatch.setattr(
        NeighbourIndex,
        "_visit",
        lambda *args: probe_counts.append(args[1].count()) or visit(*args),
    )
    results = nearest_neighbours(
        df.filter(col("vec_id") % 20 == 0), df, 10, shard_rows=250, tally=n_products.add
    )
    assert recall(results.collect(), np.arange(8000), vectors, 10) > 0.95
    assert probe_counts[0] == 400 and len(probe_counts) == 3
    assert 400 * 10 < n_products.value < 0.1 * 400 * 8000
    assert sum(probe_counts) < 0.3 * 400 * 32


@pytest.mark.parametrize("max_cells", [8, 2])
def test_duplicate_vectors_keep_shards_bounded_and_break_ties_by_id(spark, max_cells):
    vectors = np.random.default_rng(4).normal(size=(2400, 8))
    vectors[::3] = 5
    df = make_vector_table(spark, vectors)
    index = NeighbourIndex.build(df, shard_rows=300, max_cells=max_cells)
    ids_per_shard = [
        ProjectionIndex.unpack(row.packed, 12, 42).ids for row in index.shards.collect()
    ]
    assert sorted(np.concatenate(ids_per_shard)) == list(range(2400))
    assert max(map(len, ids_per_shard)) < 450
    results = index.search(df.filter(col("vec_id").isin(3, 2397)), k=3).drop("score")
    assert sorted(results.collect()) == [
        (3, 1, 0),
        (3, 2, 6),
        (3, 3, 9),
        (2397, 1, 0),
        (2397, 2, 3),
        (2397, 3, 6),
    ]


@pytest.mark.parametrize("shard_rows", [100, 1])
def test_edge_case_vectors_and_ties(spark, shard_rows):
    vectors = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (9, [2.0, 5.0]),
        (4, [2.0, 1.0]),
        (4, [2.0, 1.0]),
        (5, [-1.0, 0.0]),
        (1, None),
        (2, [0.0, 0.0]),
        (3, [math.nan, 1.0]),
        (6, [-math.inf, 1.0]),
        (7, [None, 1.0]),
        (8, []),
        (10, [1.0, 1.0, 1.0]),
        (None, [3.0, 3.0]),
        (9, [7.0, 0.0]),
    ]
    df = spark.createDataFrame(
        vectors, "vec_id long, embedding array<float>"
    ).withColumn("tile", lit("extra"))
    results = nearest_neighbours(
        df.filter(col("vec_id").isin(0, 1, 2, 10)), df, shard_rows=shard_rows
    )
    assert sorted(results.collect()) == [
        (0, 1, 4, 2.0),
        (0, 2, 9, 2.0),
        (0, 3, 5, -1.0),
    ]
    assert nearest_neighbours(df.limit(0), df, shard_rows=shard_rows).isEmpty()


def test_empty_index(spark):
    df = make_vector_table(spark, np.eye(2))
    assert nearest_neighbours(df, df.limit(0)).isEmpty()
    assert nearest_neighbours(df.limit(0), df.limit(0)).isEmpty()


def test_search_terminates_early_on_clusters_and_breaks_ties_by_lowest_id(monkeypatch):
    rng = np.random.default_rng(1)
    centroids = rng.normal(size=(20, 32))
    vectors = np.tile(
        centroids / np.linalg.norm(centroids, axis=1, keepdims=True), (300, 1)
    )
    verify, n_verified = ProjectionIndex._verify, []
    monkeypatch.setattr(
        ProjectionIndex,
        "_verify",
        lambda *args: n_verified.append(len(args[-1])) or verify(*args),
    )
    index = ProjectionIndex.build(np.arange(6000), vectors, 12, seed=0)
    results = index.search(
        np.array([20]), vectors[:1], 3, chi_square_quantile(0.98, 12)
    )
    assert results["vec_id"].to_pylist() == [0, 40, 60]
    assert sum(n_verified) < 600


def test_chi_square_quantiles_match_reference_values():
    assert chi_square_quantile(0.95, 1) == pytest.approx(3.841, abs=1e-3)
    assert chi_square_quantile(0.99, 12) == pytest.approx(26.217, abs=1e-3)

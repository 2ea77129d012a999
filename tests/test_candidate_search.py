"""Tests for exact blockwise top-k search with group pruning and incrementally tightened similarity thresholds."""

from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from starsift.functions import bounds
from starsift.operators import similarity
from tests import brute_force
from tests.comparison import assert_same_rows

VECTOR_TYPE = pa.struct(
    {"indices": pa.list_(pa.int32()), "values": pa.list_(pa.float64())}
)
MATRICES = arrays(
    float,
    st.tuples(st.integers(0, 30), st.just(5)),
    elements=st.sampled_from([0, 0, 1, 2, -3, 0.5]),
)


def matrix_to_block(matrix: np.ndarray) -> pa.Table:
    vectors = [
        {"indices": np.flatnonzero(row).tolist(), "values": row[row != 0].tolist()}
        for row in matrix
    ]
    return pa.table(
        {"key": np.arange(len(matrix)), "vector": pa.array(vectors, VECTOR_TYPE)}
    )


def brute_force_top_k(queries, candidates, k: int, threshold: float = 0) -> list[tuple]:
    return brute_force.nearest(
        brute_force.cosine_matrix(queries, candidates),
        k,
        above=threshold,
        skip_self=False,
    )


def generate_topic_word_counts(
    n_rows: int, n_words: int, width: int = 300
) -> np.ndarray:
    """Generate a document-term matrix with about ``n_words`` per row: half common words, half from one of 40 topics."""
    topics = np.random.default_rng(0).dirichlet(np.full(width, 0.02), 40)
    common_weights = 1 / np.arange(5, width + 5)
    rng = np.random.default_rng(n_rows)
    return rng.poisson(
        n_words
        / 2
        * (
            common_weights / common_weights.sum()
            + topics[rng.integers(40, size=n_rows)]
        )
    ).astype(float)


def run_blockwise_search(
    matrix: np.ndarray, k: int, n_blocks: int, remember: bool = True
) -> tuple[list[tuple], int, int]:
    """Return each row's ranked neighbours, plus the cross-block counts of pairs emitted and dot products computed."""
    input_blocks = (
        matrix_to_block(matrix).take(np.arange(offset, len(matrix), n_blocks))
        for offset in range(n_blocks)
    )
    intra_block_pairs, blocks = zip(
        *(bounds.search_block(block, k) for block in input_blocks if len(block))
    )
    dot_product_counts, cross_block_pairs = [], []
    search = bounds.IncrementalTopKSearch(k, dot_product_counts.append)
    for block_pair in combinations(enumerate(blocks), 2):
        cross_block_pairs.append(
            (
                search
                if remember
                else bounds.IncrementalTopKSearch(k, dot_product_counts.append)
            ).meet(dict(block_pair))
        )
    pairs = pa.concat_tables([*intra_block_pairs, *cross_block_pairs])
    scores = np.full((len(matrix), len(matrix)), -3.0)
    scores[pairs["key"].to_numpy(), pairs["neighbour"].to_numpy()] = pairs["similarity"]
    return (
        brute_force.nearest(scores, k, above=-2),
        sum(map(len, cross_block_pairs)),
        sum(dot_product_counts),
    )


@settings(deadline=None, max_examples=60)
@given(MATRICES.filter(len), st.integers(1, 6), st.integers(2, 6))
def test_blockwise_search_matches_brute_force(matrix, k, n_blocks):
    actual, _, _ = run_blockwise_search(matrix, k, n_blocks)
    assert_same_rows(
        actual, brute_force.nearest(brute_force.cosine_matrix(matrix, matrix), k)
    )


def test_incremental_thresholds_prune_most_pairs_for_random_blocks():
    matrix = generate_topic_word_counts(400, 100)
    actual, n_pairs, n_dot_products = run_blockwise_search(matrix, 3, 16)
    baseline, n_baseline_pairs, n_baseline_dot_products = run_blockwise_search(
        matrix, 3, 16, remember=False
    )
    assert_same_rows(actual, baseline)
    assert n_pairs < n_baseline_pairs / 2 and n_dot_products < n_baseline_dot_products


def test_best_matches_returns_no_rows_when_either_input_is_empty(spark):
    vectors_df = spark.createDataFrame(
        matrix_to_block(generate_topic_word_counts(5, 12))
    )
    assert similarity.best_matches(vectors_df.limit(0), vectors_df).collect() == []
    assert similarity.best_matches(vectors_df, vectors_df.limit(0)).collect() == []

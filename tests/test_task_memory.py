"""Test that a task's peak memory does not grow with the number of output pairs or input rows."""

import tracemalloc
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pytest

from starsift.functions import bounds, postings
from starsift.functions.matrices import sparse_rows
from starsift.operators import ratings
from tests import brute_force
from tests.comparison import assert_same_rows
from tests.test_candidate_search import matrix_to_block, generate_topic_word_counts


def measure_peak_memory_mb(func: Callable[[], object]) -> float:
    tracemalloc.start()
    try:
        func()
        return tracemalloc.get_traced_memory()[1] / 2**20
    finally:
        tracemalloc.stop()


def test_dense_tile_emits_pairs_in_bounded_batches():
    block = matrix_to_block(np.random.default_rng(0).random((900, 3)) + 5)
    batch_sizes = [len(batch) for batch in bounds.pairs_in_pieces(block, block, 0.7)]
    assert (
        sum(batch_sizes) == 900 * 899 // 2
        and max(batch_sizes) <= bounds.PAIRS_PER_BATCH
    )


def test_build_sketches_does_not_densify_entire_block():
    unit_vectors = sparse_rows(
        matrix_to_block(generate_topic_word_counts(4096, 20, width=1000))["vector"]
    ).unit()
    lower_bounds = np.zeros(unit_vectors.n_rows)
    assert (
        measure_peak_memory_mb(
            lambda: bounds._build_sketches([unit_vectors, unit_vectors], lower_bounds)
        )
        < 4096 * 1000 * 8 / 2**20
    )


@pytest.mark.parametrize("floor", [0.0, 0.9], ids=["crowded", "pruned"])
def test_cross_block_search_uses_bounded_memory_for_high_dimensional_vectors(floor):
    matrix = generate_topic_word_counts(4096, 1500, width=1000)
    block = matrix_to_block(matrix).append_column(
        "floor", pa.array(np.full(4096, floor))
    )
    left = block[:2048]
    right = block[2048:]
    results = []
    assert (
        measure_peak_memory_mb(
            lambda: results.append(bounds.improving_pairs(left, right, 3))
        )
        < 2 * block.nbytes / 2**20
    )
    scores = brute_force.cosine_matrix(matrix[:2048], matrix[2048:])
    expected = [
        (a, b + 2048, score)
        for a, b, score, _ in brute_force.nearest(
            scores[:50], 3, floor, skip_self=False
        )
    ]
    assert_same_rows(
        [row for row in zip(*results[0].to_pydict().values()) if row[0] < 50], expected
    )


def test_find_candidate_cells_uses_bounded_memory_when_all_postings_match():
    n_rows = 4096
    vectors = matrix_to_block(np.ones((4096, 1)))["vector"].combine_chunks()
    summary = postings.summarise(vectors, np.zeros(1, int), 0.7)
    base_columns = {
        "row": np.arange(n_rows),
        "cell": np.arange(n_rows) % 50,
        "weight": np.ones(n_rows),
    }
    band_columns = {
        name: summary.field(name) for name in ("filled_bands", "band_lengths")
    }
    posting_list = pa.table(
        base_columns | band_columns | {"residual": np.zeros(n_rows)}
    )
    results = []
    assert (
        measure_peak_memory_mb(
            lambda: results.append(
                postings.find_candidate_cells(posting_list, posting_list, 0.7)
            )
        )
        < 40
    )
    candidates = set(zip(*results[0].to_pydict().values()))
    assert candidates == {
        (row, cell) for row in range(n_rows) for cell in range(row % 50)
    }


def test_rating_multiplication_streams_input_batches(monkeypatch):
    monkeypatch.setattr(ratings, "RATINGS_AT_ONCE", 5000)
    matrix = np.random.default_rng(1).random((20_000, 30))
    results = []

    def generate_batches():
        for start in range(0, 2 * matrix.size, 1001):
            tile, flat_index = np.divmod(
                np.arange(start, min(start + 1001, 2 * matrix.size)), matrix.size
            )
            user, item_index = np.divmod(flat_index, 30)
            block_columns = {"row_block": 0 * tile, "column_block": 0 * tile + 1}
            yield pa.record_batch(
                {
                    "tile": tile,
                    "user": user,
                    "number": item_index,
                    "value": matrix.flat[flat_index],
                }
                | block_columns
            )

    assert (
        measure_peak_memory_mb(
            lambda: results.extend(
                ratings._ItemBlocks(2, 15, 3).multiply(generate_batches())
            )
        )
        < 2
    )
    assert len(results) == 2
    assert all(
        np.allclose(products, matrix[:, ::2].T @ matrix[:, 1::2])
        for products, _, _ in results
    )

"""Tests for the data shuffled per sort order in approximate nearest neighbour search."""

import pytest

from starsift import runtime
from starsift.operators import neighbours, ordering
from tests import brute_force
from tests.comparison import assert_same_rows
from tests.test_candidate_search import matrix_to_block, generate_topic_word_counts


@pytest.mark.parametrize(
    ("scale", "kind"), [(1, "smallint"), (0.5, "double"), (40_000, "double")]
)
def test_sort_excludes_vectors_and_shuffle_downcasts_values_losslessly(
    spark, monkeypatch, scale, kind
):
    captured = {}

    def spy_with_position(df, *args):
        captured["sorted"] = df.columns
        return ordering.with_position(df, *args)

    def spy_group_by_tile(df, *args, **kwargs):
        captured["values"] = df.select("vector.values").dtypes[0][1]
        return runtime.group_by_tile(df, *args, **kwargs)

    monkeypatch.setattr(neighbours, "with_position", spy_with_position)
    monkeypatch.setattr(neighbours, "group_by_tile", spy_group_by_tile)
    matrix = generate_topic_word_counts(40, 60) * scale
    actual = neighbours.approximate_neighbours(
        spark.createDataFrame(matrix_to_block(matrix)), 3, n_orders=2
    ).collect()
    assert captured == {
        "sorted": ["key", "order", "signature"],
        "values": f"array<{kind}>",
    }
    assert_same_rows(
        actual,
        brute_force.nearest(brute_force.cosine_matrix(matrix, matrix), 3, above=0),
    )


def test_merge_partition_count_scales_with_neighbour_count(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "NEIGHBOURS_PER_TASK", 24)
    matrix = generate_topic_word_counts(40, 60)
    neighbours_df = neighbours.approximate_neighbours(
        spark.createDataFrame(matrix_to_block(matrix)), 3, n_orders=2
    )
    assert neighbours_df.rdd.getNumPartitions() == 10
    assert_same_rows(
        neighbours_df.collect(),
        brute_force.nearest(brute_force.cosine_matrix(matrix, matrix), 3, above=0),
    )

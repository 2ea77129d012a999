import math

import numpy as np
import pytest

from starsift.operators import statistics
from starsift.plans.sentiment import expand_scores
from starsift.plans.text import clean_text
from starsift.runtime import create_small_table
from tests.comparison import assert_same_rows


def scores(spark, values):
    return create_small_table(spark, zip(values), "score double")


def test_histogram_assigns_boundary_values_to_upper_bin(spark):
    bins = sorted(
        statistics.histogram(
            scores(spark, [0.0, 0.3, 0.6, 0.7, 1.0, None]), "score", bins=10
        ).collect()
    )
    assert [row.n for row in bins] == [1, 0, 0, 1, 0, 0, 1, 1, 0, 1]


def test_histogram_and_density_curve_handle_constant_and_null_scores(spark):
    constant_df = scores(spark, [-0.25] * 3)
    null_df = scores(spark, [None])
    histogram_df = statistics.histogram(constant_df, "score", bins=2)
    assert_same_rows(
        histogram_df.collect(), [(0, -0.75, -0.25, 0), (1, -0.25, 0.25, 3)]
    )
    assert statistics.histogram(null_df, "score").collect() == []
    assert statistics.density_curve(constant_df, "score").collect() == []
    assert statistics.density_curve(null_df, "score").collect() == []


def test_correlation_is_null_for_constant_column(spark):
    df = create_small_table(
        spark, [(0.1, float(n)) for n in range(7)], "flat double, rising double"
    ).repartition(3)
    assert_same_rows(
        statistics.correlation_matrix(df, ["flat", "rising"]).collect(),
        [
            ("flat", "flat", None),
            ("flat", "rising", None),
            ("rising", "flat", None),
            ("rising", "rising", 1.0),
        ],
    )


def test_bootstrap_intervals_match_row_resampling(spark):
    rng = np.random.default_rng(8)
    exponential_values = rng.exponential(size=2000).round(3)
    groups = {
        "wide": exponential_values,
        "few": [0.0, 0.0, 0.0, 1.0],
        "one": [0.3],
        "flat": [0.1] * 7,
    }
    df = create_small_table(
        spark,
        [(name, float(v)) for name in groups for v in groups[name]],
        "name string, x double",
    )
    intervals = statistics.bootstrap_group_means(df, "name", ["x"]).collect()
    assert len(intervals) == len(groups)
    for row in intervals:
        values = groups[row.name]
        expected_interval = np.percentile(
            rng.choice(values, (5000, len(values))).mean(axis=1), [2.5, 97.5]
        )
        standard_error = np.std(values) / math.sqrt(len(values))
        assert [row.ci_low, row.ci_high] == pytest.approx(
            expected_interval, abs=0.3 * standard_error + 1e-12
        )
        assert min(values) <= row.ci_low <= row.ci_high <= max(values)
    assert sorted(
        statistics.bootstrap_group_means(df.repartition(3), "name", ["x"]).collect()
    ) == sorted(intervals)

"""Summary statistics for score charts: correlations, histograms, densities and group means.

Scores are rounded to a few decimals, so their cardinality is bounded regardless of the row count.
The histogram, density and bootstrap operators count rows per value first, then work on those counts.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Sequence
from itertools import combinations_with_replacement, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    covar_pop,
    exp,
    explode,
    floor,
    inline,
    least,
    lit,
    rint,
    sequence,
    sqrt,
    stddev_samp,
    struct,
    when,
)

from starsift.functions.columns import quoted
from starsift.operators.rows import first_cell_value
from starsift.runtime import materialize, create_small_table, repartition_by_keys

SCORE_DECIMALS = 4
HISTOGRAM_BINS = 20
DENSITY_POINTS = 200
Z_SCORE_95 = 1.96


def correlation_matrix(df: DataFrame, scores: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation of each ordered column pair over complete rows; null if either is constant."""
    cols = [quoted(name) for name in scores]
    indices = range(len(cols))
    pairs = combinations_with_replacement(indices, 2)
    moments_df = df.dropna(subset=list(map(quoted, scores))).agg(
        *(covar_pop(cols[i], cols[j]).alias(f"c_{i}_{j}") for i, j in pairs),
        *((F.min(cols[i]) < F.max(cols[i])).alias(f"varies_{i}") for i in indices),
    )

    def build_matrix_entry(i: int, j: int) -> Column:
        correlation = col(f"c_{min(i, j)}_{max(i, j)}") / sqrt(
            col(f"c_{i}_{i}") * col(f"c_{j}_{j}")
        )
        return struct(
            lit(scores[i]).alias("score_a"),
            lit(scores[j]).alias("score_b"),
            when(col(f"varies_{i}") & col(f"varies_{j}"), correlation).alias(
                "correlation"
            ),
        )

    return moments_df.select(
        inline(array(*(build_matrix_entry(i, j) for i, j in product(indices, indices))))
    )


def histogram(
    df: DataFrame,
    score: str,
    bins: int = HISTOGRAM_BINS,
    decimals: int = SCORE_DECIMALS,
) -> DataFrame:
    """Count rows in equal-width bins from the minimum to the maximum score; the last bin includes its upper edge.

    Scores are scaled to integers before binning, so floating-point error cannot misplace a value on a bin edge.
    """
    scale = 10**decimals
    counts_df = _count_quantized_scores(df, score, scale)
    low, high, n_values = (
        value or 0
        for value in counts_df.agg(F.min("units"), F.max("units"), count("*")).first()
    )
    # Work in half units so that the padded range around a constant score also has integer bounds.
    low, high = (
        (2 * low - scale, 2 * high + scale) if low == high else (2 * low, 2 * high)
    )
    bin_expr = least(
        floor((2 * col("units") - low) * bins / (high - low)), lit(bins - 1)
    )
    binned_df = counts_df.select(bin_expr.alias("bin"), "n")
    empty_bins_df = df.sparkSession.range(
        bins if n_values else 0, numPartitions=1
    ).select("id", lit(0))

    def bin_edge(index: Column) -> Column:
        return (float(low * bins) + index * float(high - low)) / (2 * scale * bins)

    totals_df = binned_df.union(empty_bins_df).groupBy("bin").agg(F.sum("n").alias("n"))
    bin_index = col("bin")
    return totals_df.select(
        bin_index.cast("int"),
        bin_edge(bin_index).alias("bin_low"),
        bin_edge(bin_index + 1).alias("bin_high"),
        "n",
    )


def density_curve(
    df: DataFrame,
    score: str,
    n_points: int = DENSITY_POINTS,
    bins: int = HISTOGRAM_BINS,
    decimals: int = SCORE_DECIMALS,
) -> DataFrame:
    """Estimate a Gaussian kernel density with Scott's bandwidth. ``scaled_count`` rescales it to histogram counts.

    Returns no rows for a constant score, whose density is undefined.
    """
    scale = 10**decimals
    counts_df = _count_quantized_scores(df, score, scale)
    value = col("units") / scale
    n = col("n")
    total, low, high, mean = counts_df.agg(
        F.sum(n), F.min(value), F.max(value), F.sum(n * value) / F.sum(n)
    ).first()
    if low == high:
        return create_small_table(
            df.sparkSession,
            [],
            "point int, x double, density double, scaled_count double",
        )
    variance = first_cell_value(
        counts_df.agg(F.sum(n * (value - mean) ** 2) / (total - 1))
    )
    bandwidth = math.sqrt(variance) * total**-0.2
    kernel_sum = F.sum(n * exp(-(((col("x") - value) / bandwidth) ** 2) / 2))
    bin_width = (high - low) / bins
    return (
        counts_df.withColumn("point", explode(sequence(lit(0), lit(n_points - 1))))
        .withColumn("x", low + (high - low) * col("point") / (n_points - 1))
        .groupBy("point", "x")
        .agg((kernel_sum / (total * bandwidth * math.sqrt(math.tau))).alias("density"))
        .withColumn("scaled_count", col("density") * (total * bin_width))
    )


def score_means(df: DataFrame, scores: Sequence[str]) -> DataFrame:
    """Return the mean of each score column, one row per score."""
    means_df = df.agg(*(avg(quoted(name)).alias(name) for name in scores))
    return means_df.unpivot([], None, "score", "mean")


def group_means(df: DataFrame, group: str, scores: Sequence[str]) -> DataFrame:
    """Return each score's mean per non-null group, with a 95% normal confidence interval (null for a single row)."""
    mean = avg("value")
    margin = Z_SCORE_95 * stddev_samp("value") / sqrt(count("*"))
    return (
        _unpivot_scores(df, group, scores)
        .groupBy(group, "score")
        .agg(
            count("*").alias("n"),
            mean.alias("mean"),
            (mean - margin).alias("ci_low"),
            (mean + margin).alias("ci_high"),
        )
    )


def bootstrap_group_means(
    df: DataFrame,
    group: str,
    scores: Sequence[str],
    n_resamples: int = 1000,
    seed: int = 42,
) -> DataFrame:
    """Return each score's mean per non-null group, with a 95% percentile bootstrap confidence interval.

    Sampling n rows with replacement is equivalent to drawing multinomial counts of the distinct scores, so the
    resampling is exact, and its cost does not depend on n.
    """

    def bootstrap_group(counts: pa.Table) -> pa.Table:
        counts = counts.sort_by("value")
        values = counts["value"].to_numpy()
        frequencies = counts["count"].to_numpy()
        n = frequencies.sum()
        result = counts.select([group, "score"]).slice(0, 1)
        rng = np.random.default_rng(
            [seed, zlib.crc32(repr(result.to_pylist()).encode())]
        )
        means = [
            (rng.multinomial(n, frequencies / n) * values).sum() / n
            for _ in range(n_resamples)
        ]
        low, high = np.percentile(means, [2.5, 97.5]).clip(values[0], values[-1])
        for name, value in {
            "n": n,
            "mean": (frequencies * values).sum() / n,
            "ci_low": low,
            "ci_high": high,
        }.items():
            result = result.append_column(name, pa.array([value]))
        return result

    counts_df = (
        _unpivot_scores(df, group, scores).groupBy(group, "score", "value").count()
    )
    fields = "score string, n bigint, mean double, ci_low double, ci_high double"
    schema = f"{quoted(group)} {dict(df.dtypes)[group]}, {fields}"
    return (
        repartition_by_keys(counts_df, group, "score")
        .groupBy(group, "score")
        .applyInArrow(bootstrap_group, schema)
    )


def _count_quantized_scores(df: DataFrame, score: str, scale: int) -> DataFrame:
    quantized = rint(col(quoted(score)) * scale).cast("long").alias("units")
    return materialize(
        df.filter(col(quoted(score)).isNotNull())
        .groupBy(quantized)
        .agg(count("*").alias("n"))
    )


def _unpivot_scores(df: DataFrame, group: str, scores: Sequence[str]) -> DataFrame:
    non_null_df = df.filter(col(quoted(group)).isNotNull())
    return non_null_df.unpivot(group, list(scores), "score", "value").filter(
        col("value").isNotNull()
    )

"""Resample sources to target weights using entropy balancing (Hainmueller, 2012).

Among all per-document sampling rates that give each source its target word count, the job picks those closest,
in relative entropy, to using every document once. They have the form ``min(max_copies, exp(multiplier * size))``,
with one multiplier per source, solved by Newton's method on the convex dual. The rates are then rounded to
integer copy counts. Per-source state stays in DataFrames throughout, so the job scales to any number of sources.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    arrow_udf,
    coalesce,
    col,
    count,
    count_if,
    exp,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    log,
    nanvl,
    pmod,
    signum,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
)

from starsift.llm.batches import iter_blocks, split_words
from starsift.operators.joins import join_lookup
from starsift.operators.ordering import with_position
from starsift.runtime import materialize

MAX_NEWTON_STEPS = 60
# A loose tolerance is enough: one more Newton step follows and squares the error, and rounding uses the exact target.
RELATIVE_TOLERANCE = 1e-3
ROWS_PER_TASK = 1_000_000


def assign_cyclic_weights(
    documents: DataFrame, cycle: Sequence[float] = (5, 2, 1)
) -> DataFrame:
    """Return (source, weight) rows, assigning the ``cycle`` weights round-robin to the sorted sources, nulls last."""
    sources = with_position(
        documents.select("source").distinct(), [col("source").asc_nulls_last()], "place"
    )
    weights = array(*(lit(float(weight)) for weight in cycle))
    return sources.select(
        "source", get(weights, (col("place") % len(cycle)).cast("int")).alias("weight")
    )


def plan_mix(
    documents: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_copies: int = 3,
    seed: int = 42,
) -> DataFrame:
    """Compute per-document copy counts so that each source's share of words matches the (source, weight) table.

    The total budget is ``budget`` times the corpus word count. Each target is capped at ``max_copies`` times the
    source size, and the excess is redistributed by weight. Each source ends within half a document of its target.

    Returns one row per input row: a ``document`` struct with all input columns, plus ``size`` (word count),
    ``source_size``, ``target``, ``rate`` and ``copies``. A null source is treated as its own source, and a source
    without a positive weight gets no words. Null or blank text has size 0 and keeps a single copy. Rows with the
    same ``doc_id`` (including null) and text are rounded together. Long texts are not truncated. Empty input
    produces an empty result.

    Reweighting is stronger for longer documents: a downsampled source drops its longest documents first, and an
    upsampled source repeats them first.
    """

    @arrow_udf("int")
    def count_words(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_blocks(batches):
            yield split_words(texts).value_lengths()

    # Wrap the source in a struct to make the join key null-safe.
    source_key = struct(col("source").cast("string").alias("source")).alias("key")
    sized_documents = documents.select(
        struct("*").alias("document"),
        source_key,
        count_words("text").cast("long").alias("size"),
        (
            (pmod(xxhash64("doc_id", "text", lit(seed)), lit(2**52)) + 0.5) / 2**52
        ).alias("draw"),
    )
    sizes = materialize(sized_documents.drop("document")).filter(col("size") > 0)
    histogram = materialize(
        sizes.groupBy("key", "size").agg(count("*").alias("n_documents"))
    )
    n_histogram_rows, n_documents = histogram.agg(
        count("*"), F.sum("n_documents")
    ).first()
    n_partitions = n_histogram_rows // ROWS_PER_TASK + 1
    histogram = histogram.coalesce(n_partitions)

    sources = (
        histogram.groupBy("key")
        .agg(
            F.sum(col("size") * col("n_documents")).alias("source_size"),
            F.sum("n_documents").alias("n_documents"),
            F.min("size").alias("shortest"),
            F.max("size").alias("longest"),
        )
        .join(
            weights.groupBy(source_key).agg(
                F.max("weight").cast("double").alias("weight")
            ),
            "key",
            "left",
        )
        .withColumn("weight", greatest(nanvl("weight", lit(0.0)), lit(0.0)))
    )
    sources = _with_targets(
        materialize(sources.coalesce(n_partitions)), budget, max_copies
    )
    multipliers = _solve_multipliers(histogram, sources, max_copies, n_partitions)
    rates = join_lookup(sizes, multipliers, ["key"]).withColumn(
        "rate", _sampling_rate(max_copies)
    )
    cutoffs = _find_rounding_cutoffs(rates, math.isqrt(n_documents or 1))
    source_params = multipliers.join(cutoffs, "key", "left")

    should_round_up = (col("rate") % 1 > 0) & (_rounding_priority() <= col("cut"))
    return (
        join_lookup(
            sized_documents, source_params.coalesce(n_partitions), ["key"], "left"
        )
        .fillna({"source_size": 0, "target": 0.0, "multiplier": 0.0, "cut": -1.0})
        .withColumn("rate", _sampling_rate(max_copies))
        .withColumn("copies", (floor("rate") + should_round_up.cast("int")).cast("int"))
        .select("document", "size", "source_size", "target", "rate", "copies")
    )


def _with_targets(sources: DataFrame, budget: float, max_copies: int) -> DataFrame:
    """Add ``target`` by water-filling: raise the words per unit weight until uncapped sources use up the budget."""
    max_words = max_copies * col("source_size")
    words_per_weight, n_capped = 0.0, -1
    while True:
        is_capped = col("weight") * words_per_weight >= max_words
        totals = sources.agg(
            count_if(is_capped).alias("n_full"),
            F.sum(
                budget * col("source_size") - when(is_capped, max_words).otherwise(0)
            ).alias("open_words"),
            F.sum(when(~is_capped, col("weight"))).alias("open_weight"),
        ).first()
        if totals.n_full <= n_capped or not totals.open_weight:
            return sources.withColumn(
                "target", least(col("weight") * words_per_weight, max_words)
            )
        words_per_weight = totals.open_words / totals.open_weight
        n_capped = totals.n_full


def _sampling_rate(max_copies: int) -> Column:
    return least(exp(col("multiplier") * col("size")), lit(float(max_copies)))


def _solve_multipliers(
    histogram: DataFrame, sources: DataFrame, max_copies: int, n_partitions: int
) -> DataFrame:
    """Solve for each source's multiplier by Newton's method on the dual, aggregating the histogram once per step.

    The gradient is a source's expected word count minus its target. Sources share no documents, so the Hessian is
    diagonal. The ``max_copies`` cap can make a step overshoot, in which case the solver falls back to bisection.
    """
    target = col("target")
    multiplier = col("multiplier")
    log_ratio = log(greatest(target / col("source_size"), lit(1e-300)))
    bounds = log_ratio / col("longest"), log_ratio / col("shortest")
    is_zero_or_capped = (target == 0) | (target == max_copies * col("source_size"))
    saturated_multiplier = when(target == 0, -1000.0).otherwise(
        math.log(max_copies) + 1
    )
    initial_guess = log_ratio * col("n_documents") / col("source_size")
    state = sources.select(
        "key",
        "source_size",
        "target",
        when(is_zero_or_capped, saturated_multiplier)
        .otherwise(initial_guess)
        .alias("multiplier"),
        least(*bounds).alias("low"),
        greatest(*bounds).alias("high"),
    )

    rate = _sampling_rate(max_copies)
    expected_words = col("n_documents") * col("size") * rate
    gradient = col("expected") - target
    converged = F.abs(gradient) <= RELATIVE_TOLERANCE * target
    low = when(gradient < 0, multiplier).otherwise(col("low"))
    high = when(gradient > 0, multiplier).otherwise(col("high"))
    newton = multiplier - try_divide(gradient, col("curvature"))
    midpoint = signum(multiplier) * sqrt(low * high)
    next_multiplier = (
        when((newton > low) & (newton < high), newton)
        .when(converged, multiplier)
        .otherwise(midpoint)
    )
    for _ in range(MAX_NEWTON_STEPS):
        observation = Observation()
        state = materialize(
            histogram.join(state.hint("shuffle_hash"), "key")
            .groupBy(state.columns)
            .agg(
                F.sum(expected_words).alias("expected"),
                F.sum(when(rate < max_copies, expected_words * col("size"))).alias(
                    "curvature"
                ),
            )
            .observe(observation, count_if(~converged).alias("n_unsolved"))
            .withColumns({"multiplier": next_multiplier, "low": low, "high": high})
            .select(state.columns)
            .coalesce(n_partitions)
        )
        if not observation.get["n_unsolved"]:
            return state.drop("low", "high")
    raise RuntimeError(
        f"the source multipliers did not converge in {MAX_NEWTON_STEPS} steps"
    )


def _rounding_priority() -> Column:
    """Return the Pareto order sampling priority (Rosén, 1997).

    Selecting the lowest priorities rounds each rate up with a probability close to its fractional part.
    """
    fraction, draw = col("rate") % 1, col("draw")
    return draw * (1 - fraction) / (draw * (1 - fraction) + fraction * (1 - draw))


def _find_rounding_cutoffs(rates: DataFrame, n_bins: int) -> DataFrame:
    """Find the priority cutoff (``cut``) for rounding up that brings each source closest to its target.

    To avoid sorting an entire source, word totals per priority bin locate the bin containing the cutoff, and only
    that bin is sorted.
    """
    binned = rates.select(
        "key",
        "target",
        (floor("rate") * col("size")).alias("certain"),
        when(col("rate") % 1 > 0, col("size")).otherwise(0).alias("optional"),
        _rounding_priority().alias("priority"),
        floor(_rounding_priority() * n_bins).alias("bin"),
    )
    source_window = Window.partitionBy("key")
    earlier_bins = source_window.orderBy("bin").rowsBetween(
        Window.unboundedPreceding, -1
    )
    words_before = F.sum("certain").over(source_window) + coalesce(
        F.sum("optional").over(earlier_bins), lit(0)
    )
    cutoff_bins = (
        binned.groupBy("key", "target", "bin")
        .agg(
            F.sum("certain").alias("certain"),
            F.sum("optional").alias("optional"),
            F.max("priority").alias("last"),
        )
        .withColumns(
            {
                "missing": col("target") - words_before,
                "cut_before": F.max("last").over(earlier_bins),
            }
        )
        .filter((col("missing") > 0) & (col("optional") > 0))
        .groupBy("key")
        .agg(F.max(struct("bin", "missing", "cut_before")).alias("deciding"))
        .select("key", "deciding.*")
    )
    midpoint = (
        F.sum("optional").over(source_window.orderBy("priority")) - col("optional") / 2
    )
    return (
        join_lookup(binned.filter(col("optional") > 0), cutoff_bins, ["key", "bin"])
        .groupBy("key", "missing", "cut_before", "priority")
        .agg(F.sum("optional").alias("optional"))
        .withColumn(
            "cut",
            when(midpoint <= col("missing"), col("priority")).otherwise(
                col("cut_before")
            ),
        )
        .groupBy("key")
        .agg(F.max("cut").alias("cut"))
    )


def mix_documents(
    documents: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_copies: int = 3,
    seed: int = 42,
) -> DataFrame:
    """Return the resampled corpus, repeating each row, with all its columns, by its ``plan_mix`` copy count."""
    plan = plan_mix(documents, weights, budget, max_copies, seed)
    return plan.select("document", explode(array_repeat(lit(0), col("copies")))).select(
        "document.*"
    )


def mix_sources(
    spark: SparkSession, data_dir: str, budget: float = 1.0, max_copies: int = 3
) -> DataFrame:
    """Assign source weights 5, 2, 1 round-robin and report how many words each document contributes to the mix."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    plan = plan_mix(documents, assign_cyclic_weights(documents), budget, max_copies)
    sampled_words = (col("copies") * col("size")).alias("taken")
    return plan.select(
        "document.doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "rate",
        "copies",
    )

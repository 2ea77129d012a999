import math
from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, element_at, lit, repeat

from starsift.llm.mixing import mix_sources, plan_mix


def exact_targets(sizes: dict, weights: dict) -> dict:
    targets, uncapped, budget = {}, set(sizes), Fraction(sum(sizes.values()))
    while True:
        allocations = {
            source: budget * weights[source] / sum(map(weights.get, uncapped))
            for source in uncapped
        }
        capped = {
            source: 3 * sizes[source]
            for source in uncapped
            if allocations[source] > 3 * sizes[source]
        }
        if not capped:
            return targets | allocations
        targets, uncapped, budget = (
            targets | capped,
            uncapped - set(capped),
            budget - sum(capped.values()),
        )


def test_edge_case_documents_meet_source_targets(spark, odd_corpus, odd_rows):
    word_counts = [len((row["text"] or "").encode().split()) for row in odd_rows]
    sizes = Counter()
    for row, n in zip(odd_rows, word_counts):
        sizes[row["source"]] += n
    targets = exact_targets(sizes, {"B": 5, "a": 2, "wordless": 1, "é": 5, None: 2})
    assert any(0 < targets[source] == 3 * size for source, size in sizes.items())

    mixed = mix_sources(spark, odd_corpus).collect()
    expected = [
        (row["doc_id"], n, sizes[row["source"]])
        for row, n in zip(odd_rows, word_counts)
    ]
    assert Counter(row[:3] for row in mixed) == Counter(expected)
    assert all(
        row.taken == row.copies * row.size and abs(row.copies - row.rate) < 1
        for row in mixed
    )
    assert max(row.copies for row in mixed) == 3
    for source, size in sizes.items():
        source_rows = [row for row in mixed if row.source_size == size]
        assert all(
            row.target == pytest.approx(float(targets[source])) for row in source_rows
        )
        assert sum(row.rate * row.size for row in source_rows) == pytest.approx(
            float(targets[source]), rel=1e-3
        )
        assert (
            abs(sum(row.taken for row in source_rows) - targets[source])
            <= max(row.size for row in source_rows) / 2
        )


def test_sampling_rates_match_bisection(spark):
    sizes = {"a": [1, 2, 5, 40, 300], "b": [3, 3, 8, 90]}
    rows = [
        (size, "word " * size, source)
        for source, doc_sizes in sizes.items()
        for size in doc_sizes
    ]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string")
    weights = spark.createDataFrame(
        [("a", 1.0), ("b", 1.0)], "source string, weight double"
    )
    for row in plan_mix(documents, weights).collect():
        low, high = -1.0, 1.0
        for _ in range(60):
            mid = (low + high) / 2
            n_words = sum(
                size * min(3, math.exp(mid * size))
                for size in sizes[row.document.source]
            )
            low, high = (mid, high) if n_words < row.target else (low, mid)
        assert row.rate == pytest.approx(min(3, math.exp(low * row.size)), rel=1e-3)


def test_empty_input(spark, empty_corpus):
    assert mix_sources(spark, empty_corpus).isEmpty()


def test_sampling_is_exponentially_tilted_and_independent_of_physical_plan(
    spark, configure
):
    sources = lit(["hot", "hot", "hot", "rare", "unlisted"])
    documents = spark.range(3000).select(
        col("id").alias("doc_id"),
        repeat(lit("word "), (1 + col("id") % 53).cast("int")).alias("text"),
        element_at(sources, (1 + col("id") % 5).cast("int")).alias("source"),
    )
    weights = spark.createDataFrame(
        [("hot", 1.0), ("rare", 1.0)], "source string, weight double"
    )
    plan = sorted(plan_mix(documents, weights, budget=0.8).collect())
    multipliers = defaultdict(set)
    sampled_words = Counter()
    for row in plan:
        sampled_words[row.document.source] += row.copies * row.size
        if 0 < row.rate < 3:
            multipliers[row.document.source].add(
                round(math.log(row.rate) / row.size, 9)
            )
    (hot_multiplier,), (rare_multiplier,) = multipliers["hot"], multipliers["rare"]
    assert hot_multiplier < 0 < rare_multiplier and sampled_words["unlisted"] == 0
    assert all(
        abs(sampled_words[source] - 0.4 * sum(row.size for row in plan)) <= 27
        for source in ("hot", "rare")
    )

    configure("starsift.join.broadcastBytes", -1)
    configure("starsift.join.rowsPerSalt", 500)
    repartitioned_plan = sorted(
        plan_mix(documents.repartition(3), weights, budget=0.8).collect()
    )
    assert [row.copies for row in repartitioned_plan] == [row.copies for row in plan]

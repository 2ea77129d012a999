import math
import random

import numpy as np
import pytest
from pyspark.sql.functions import col, desc, spark_partition_id

from starsift.operators import profile, rows
from starsift.operators.joins import join_lookup
from starsift.operators.ordering import top_k_per_group, with_position
from starsift.operators.products import (
    PRODUCT_COLUMNS,
    ProductTexts,
    product_medians,
    product_text_parts,
)
from starsift.runtime import create_small_table
from starsift.sources import tables
from tests.comparison import assert_same_rows, physical_plan

REVIEWS_SCHEMA = f"review_id bigint, {', '.join(f'{name} string' for name in PRODUCT_COLUMNS)}, review_star double, text string"


@pytest.mark.usefixtures("as_if_large")
def test_positions_are_consecutive_across_partitions(spark):
    values = [
        (number % 3 == 0, number)
        for number in random.Random(5).sample(range(10_000), 500)
    ]
    df = create_small_table(spark, values, "flag boolean, number bigint").repartition(5)
    numbered_df = with_position(df, ["flag", desc("number")], "place", start=1)
    assert numbered_df.rdd.getNumPartitions() > 1
    sorted_rows = sorted(values, key=lambda row: (row[0], -row[1]))
    assert_same_rows(
        numbered_df.collect(),
        [(*row, position) for position, row in enumerate(sorted_rows, 1)],
    )
    assert with_position(df.filter("false"), ["number"], "place").collect() == []


def test_top_k_per_group_applies_limit_before_shuffle(spark):
    plan = physical_plan(
        top_k_per_group(
            spark.range(100).withColumn("group", col("id") % 2), ["group"], ["id"], 3
        )
    )
    assert plan.index("Exchange") < plan.index("3, Partial")


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    facts_df = create_small_table(
        spark, zip([1] * 60 + [None] * 30 + [2, 2, 3]), "key int"
    ).repartition(6)
    lookup_df = create_small_table(
        spark,
        [(1, "a"), (1, "b"), (2, "c"), (4, "d"), (None, "e")],
        "key int, name string",
    )
    joined_df = join_lookup(facts_df, lookup_df, ["key"], how)
    assert "_salt" in physical_plan(joined_df)
    assert_same_rows(
        joined_df.collect(), facts_df.join(lookup_df, "key", how).collect()
    )


@pytest.mark.usefixtures("as_if_large")
def test_salted_join_distributes_duplicate_hot_key_rows_across_partitions(spark):
    joined_df = join_lookup(
        spark.range(0, 1600, numPartitions=16).selectExpr("id DIV 2000 AS id"),
        spark.range(3),
        ["id"],
    )
    assert (
        max(
            row["count"]
            for row in joined_df.groupBy(spark_partition_id()).count().collect()
        )
        < 1000
    )


@pytest.mark.parametrize(
    "max_percentile_values", [10_000, 0], ids=["counted", "sorted"]
)
def test_quartiles_are_exact(spark, max_percentile_values):
    values = np.random.default_rng(6).normal(size=402).tolist() + [1.5] * 200
    df = create_small_table(spark, zip([*values, None, math.nan]), "`odd.name` double")
    summary = profile.describe(df, max_percentile_values).first()
    assert summary.column_name == "odd.name"
    expected_percentiles = np.percentile(values, [0, 25, 50, 75, 100])
    assert summary[1:9] == pytest.approx(
        [602, np.mean(values), np.std(values, ddof=1), *expected_percentiles]
    )


def test_top_value_is_exact_for_long_strings_with_common_prefix(spark):
    prefix = "é" * 48
    columns = {
        "tied": [
            f"{prefix}b",
            f"{prefix}b",
            f"{prefix}ab",
            f"{prefix}ab",
            f"{prefix}a",
            "a",
        ],
        "unique": [f"{prefix}{suffix}" for suffix in "zyxwvu"],
        "whole_stem": [prefix, f"{prefix}a", None, None, None, None],
    }
    df = create_small_table(
        spark, zip(*columns.values()), ", ".join(f"{name} string" for name in columns)
    )
    assert_same_rows(
        profile.describe(df)
        .select("column_name", "n_distinct", "top_value", "top_count")
        .collect(),
        [
            ("tied", 4, f"{prefix}ab", 2),
            ("unique", 6, f"{prefix}u", 1),
            ("whole_stem", 2, prefix, 1),
        ],
    )


def test_profile_lists_columns_of_empty_table(spark):
    empty_df = create_small_table(spark, [], "number double, word string")
    info = profile.table_info(empty_df).collect()
    summary = profile.describe(empty_df).collect()
    assert_same_rows(
        info, [("number", "double", 0, 0, 0, 0), ("word", "string", 0, 0, 0, 0)]
    )
    assert_same_rows(
        summary, [("number", 0, *[None] * 10), ("word", 0, *[None] * 7, 0, None, None)]
    )


def test_seeded_samples_are_nested_and_independent_of_partitioning(spark):
    large_sample = rows.sample_rows(spark.range(100), "id", 10, seed=1).collect()
    assert (
        rows.sample_rows(spark.range(100).repartition(7), "id", 4, seed=1).collect()
        == large_sample[:4]
    )
    assert (
        rows.sample_rows(spark.range(100), "id", 10, seed=2).collect() != large_sample
    )


def test_project_columns_selects_and_renames(spark):
    df = create_small_table(spark, [(1, 2, 3)], "a int, `b.c` int, d int")
    assert rows.project_columns(df, ["d", "b.c"], {"d": "e"}).first().asDict() == {
        "e": 3,
        "b.c": 2,
    }


def test_median_stars_round_half_to_even(spark):
    stars = {"a": [2.0, 3.0], "b": [3.0, 4.0, None], "c": [1.0, 1.0, 5.0], "d": [None]}
    reviews_df = create_small_table(
        spark,
        [(0, name, "m", "s", star, "") for name in stars for star in stars[name]],
        REVIEWS_SCHEMA,
    )
    medians_df = product_medians(reviews_df).select("product_name", "review_star")
    assert dict(medians_df.collect()) == {"a": 2, "b": 4, "c": 1, "d": None}


@pytest.mark.usefixtures("as_if_large")
def test_large_product_text_is_concatenated_in_parts(spark):
    texts = {
        number * 1500: "" if number % 7 == 0 else f"text {number}"
        for number in range(-50, 250)
    }
    review_rows = [(key, "hot", "m", "s", 5.0, text) for key, text in texts.items()] + [
        (1, "cold", "m", "s", 5.0, "alone")
    ]
    reviews_df = create_small_table(spark, review_rows, REVIEWS_SCHEMA).repartition(4)
    expected_text = " ".join(texts.values())
    parts = sorted(
        product_text_parts(reviews_df, "text", part_bytes=200)
        .filter("product_name = 'hot'")
        .collect()
    )
    assert " ".join(part.part_text for part in parts) == expected_text
    assert [part.part_index for part in parts] == list(range(len(parts)))
    assert max(len(part.part_text) for part in parts) < 210
    joined_df = ProductTexts(reviews_df, "text", part_bytes=200).add_to(
        product_medians(reviews_df)
    )
    assert dict(joined_df.select("product_name", "text").collect()) == {
        "hot": expected_text,
        "cold": "alone",
    }
    last_branch = physical_plan(joined_df).split("\n   +- ")[-1]
    assert (
        last_branch.startswith("ObjectHashAggregate")
        and "collect_list" in last_branch.splitlines()[0]
    )


def test_only_small_tables_are_repartitioned(spark, odd_dir, monkeypatch):
    assert "Exchange" in physical_plan(
        tables.repartition_if_small(spark.read.parquet(f"{odd_dir}/reviews.parquet"))
    )
    monkeypatch.setattr(tables, "ROW_GROUP_BYTES", 100)
    assert "Exchange" not in physical_plan(
        tables.repartition_if_small(spark.read.parquet(f"{odd_dir}/reviews.parquet"))
    )

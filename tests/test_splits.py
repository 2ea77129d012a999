import hashlib

import pytest

from starsift.operators import splits
from starsift.runtime import create_small_table
from tests.comparison import physical_plan


def create_labelled_df(spark, labels):
    return create_small_table(spark, enumerate(labels), "id bigint, label string")


def test_stratified_split_allocates_test_rows_by_largest_remainder(spark):
    split = splits.stratified_split(
        create_labelled_df(spark, "aaaaaabbbbb"), "id", "label"
    )
    assert (
        split.test_sizes
        == dict(split.test.groupBy("label").count().collect())
        == {"a": 2, "b": 1}
    )
    assert split.sizes == {"n_train": 8, "n_test": 3}


def test_imbalanced_classes_are_split_exactly_without_shuffle(spark):
    df = spark.range(60_000).selectExpr("id", "int(id % 100 = 0) AS label")
    split = splits.stratified_split(df, "id", "label", test_share=0.07, seed=3)
    hash_ordered_keys = sorted(
        range(60_000), key=lambda key: hashlib.md5(f"3:{key}".encode()).digest()
    )
    expected = [key for key in hash_ordered_keys if key % 100][:4158] + [
        key for key in hash_ordered_keys if key % 100 == 0
    ][:42]
    assert sorted(row.id for row in split.test.collect()) == sorted(expected)
    assert "Exchange" not in physical_plan(split.rows)


@pytest.mark.parametrize(
    ("labels", "folds"), [("aaaabbbbb", "001201122"), ("babbb", "01012"), ("ab", "01")]
)
def test_stratified_folds_match_known_assignments(spark, labels, folds):
    assignments = (
        splits.stratified_folds(create_labelled_df(spark, labels), "id", "label", 3)
        .rows.orderBy("id")
        .collect()
    )
    assert "".join(str(row.fold) for row in assignments) == folds


def test_empty_input_produces_empty_splits_and_folds(spark):
    assert (
        splits.stratified_split(
            create_labelled_df(spark, ""), "id", "label"
        ).rows.collect()
        == []
    )
    assert (
        splits.stratified_folds(
            create_labelled_df(spark, ""), "id", "label", 2
        ).rows.collect()
        == []
    )


def test_rejects_singleton_class_null_label_and_too_many_classes(spark):
    with pytest.raises(ValueError, match="'b' has a single row"):
        splits.stratified_split(create_labelled_df(spark, "aab"), "id", "label")
    with pytest.raises(ValueError, match="null"):
        splits.stratified_split(
            create_labelled_df(spark, ["a", "a", None]), "id", "label"
        )
    with pytest.raises(ValueError, match="more than"):
        splits.stratified_folds(
            spark.range(2000).selectExpr("id", "id AS label"), "id", "label", 2
        )

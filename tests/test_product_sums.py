"""Tests for efficiently aggregating stored reviews into product vectors."""

import numpy as np
import pyarrow as pa
import pytest

from starsift.operators.cleaning import TextCleaner
from starsift.operators.products import PRODUCT_COLUMNS
from starsift.operators.search_vectors import sum_by_product
from starsift.plans import updates
from tests.comparison import physical_plan
from tests.test_candidate_search import matrix_to_block, generate_topic_word_counts


@pytest.mark.parametrize("batch_rows", [1, 3, 1000])
def test_vectors_are_summed_across_batches_without_exploding_terms(
    spark, configure, batch_rows
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    matrix = generate_topic_word_counts(60, 12)
    names = np.array(["Pan", "Pan", "Pan", "Pot", "é", "😀", "", "blank"] * 8)[:60]
    matrix[names == "blank"] = 0
    product_keys = dict(zip(PRODUCT_COLUMNS, [names, ["Home"] * 60, ["Kitchen"] * 60]))
    sums_df = sum_by_product(
        spark.createDataFrame(
            pa.table(product_keys | {"vector": matrix_to_block(matrix)["vector"]})
        )
    )
    distinct_names = sorted(set(names))
    expected = matrix_to_block(
        np.array([matrix[names == name].sum(axis=0) for name in distinct_names])
    )["vector"].to_pylist()
    assert sums_df.columns == [*PRODUCT_COLUMNS, "vector"]
    assert [
        (row.product_name, row.vector.asDict()) for row in sorted(sums_df.collect())
    ] == list(zip(distinct_names, expected))
    assert "Generate" not in physical_plan(sums_df)


def test_stored_reviews_are_cleaned_once_for_terms_and_vectors(
    spark, monkeypatch, odd_dir, tmp_path
):
    cleaned_paths = []
    original_clean = TextCleaner.clean

    def spy_clean(cleaner, df, *args, **kwargs):
        cleaned_paths.extend(
            path for path in set(df.inputFiles()) if "/reviews.parquet" in path
        )
        return original_clean(cleaner, df, *args, **kwargs)

    monkeypatch.setattr(TextCleaner, "clean", spy_clean)
    monkeypatch.setattr(updates.ProductSummary, "apply", lambda *_: None)
    assert updates.refresh_similar_products(spark, odd_dir, str(tmp_path)).count() > 0
    assert len(cleaned_paths) == len(set(cleaned_paths)) > 0

"""A product whose text exceeds the string size limit raises an error naming it before any text is concatenated.

These tests lower the limit to trigger the error.
"""

import pytest

from starsift.operators.products import MAX_TEXT_BYTES_SETTING, ProductTooLargeError
from starsift.operators.search_vectors import ProductVectors
from starsift.plans import recommender, sentiment
from starsift.sources.versioned import Outputs
from tests.comparison import run_reference_sql

OVERSIZED_PRODUCT_ERROR_PATTERN = (
    r"\('Hot', 'Home', 'Audio'\) has [\d,]+ bytes .* product_text_parts"
)


@pytest.fixture
def short_strings(configure) -> None:
    configure(MAX_TEXT_BYTES_SETTING, 100)


@pytest.mark.usefixtures("short_strings")
def test_recommender_fails_fast_on_oversized_product(
    spark, odd_dir, tmp_path, monkeypatch
):
    fit_calls = []
    monkeypatch.setattr(
        ProductVectors, "fit", lambda *args, **kwargs: fit_calls.append(args)
    )
    with pytest.raises(ProductTooLargeError, match=OVERSIZED_PRODUCT_ERROR_PATTERN):
        recommender.recommend_products(spark, odd_dir, str(tmp_path))
    assert not fit_calls and not Outputs(spark, str(tmp_path)).holds("products")


@pytest.mark.usefixtures("short_strings")
def test_sentiment_report_writes_other_tables_despite_oversized_product(
    spark, odd_dir, tmp_path
):
    with pytest.raises(ProductTooLargeError, match=OVERSIZED_PRODUCT_ERROR_PATTERN):
        sentiment.review_sentiment_report(spark, odd_dir, str(tmp_path))
    outputs = Outputs(spark, str(tmp_path))
    texts = run_reference_sql("read_reviews_csv", odd_dir)["review_text"]
    assert (
        outputs.table("scored_reviews").read().count() == len(texts) - texts.null_count
    )
    assert not outputs.table("sentiment_by_star").read().isEmpty()
    assert outputs.last_report() == {"n_null_texts_dropped": texts.null_count}
    assert not outputs.holds("products")

import pytest
from pyspark.sql.functions import col, lit

from starsift.operators.products import filter_complete_product_keys
from starsift.operators.search_vectors import ProductVectors
from starsift.operators.vocabulary import Terms, Vocabulary
from starsift.plans.text import clean_text
from starsift.runtime import materialize, create_small_table
from starsift.sources.storage import NotFittedError
from tests.comparison import physical_plan


@pytest.fixture(scope="module")
def documents(spark):
    return create_small_table(
        spark, enumerate(["aa aa bb", "aa cc", "AA bb,dd", "x"]), "id int, text string"
    )


def test_frequency_ties_at_cutoff_are_broken_lexicographically(spark, documents):
    assert Vocabulary.fit(documents, "text", max_features=3).terms == ["aa", "bb", "cc"]
    stop_words_df = create_small_table(spark, [("aa",), ("",)], "word string")
    assert Terms.most_frequent(documents, "text", 2, stop_words_df).terms == [
        "bb",
        "cc",
    ]


def test_encoding_plan_has_no_shuffle_or_python_udf(spark, documents):
    texts_df = spark.range(9).selectExpr("string(id) AS text")
    plan = physical_plan(Vocabulary.fit(documents, "text").attach(texts_df, "text"))
    assert "Exchange" not in plan and "Python" not in plan


def test_raises_on_empty_vocabulary_unknown_method_or_unfitted_model(
    spark, documents, tmp_path
):
    with pytest.raises(ValueError, match="empty vocabulary"):
        Vocabulary.fit(documents.filter("id = 3"), "text")
    with pytest.raises(ValueError, match="unknown method"):
        Vocabulary.fit(documents, "text").encode(documents, "text", "word2vec")
    with pytest.raises(NotFittedError):
        Vocabulary.load(spark, str(tmp_path))


def test_large_products_are_vectorized_without_concatenating_text(spark, odd_dir):
    texts_df = materialize(
        filter_complete_product_keys(clean_text(spark, odd_dir)).drop(
            "review_id", "review_star"
        )
    )
    stop_words_df = spark.read.parquet(f"{odd_dir}/stop_words.parquet").filter(
        col("list_name") == "similarity"
    )
    default_vectors = ProductVectors.fit(
        texts_df, "cleaned_text", stop_words=stop_words_df
    )
    low_limit_vectors = ProductVectors.fit(
        texts_df, "cleaned_text", stop_words=stop_words_df, max_gathered_bytes=100
    )
    assert sorted(low_limit_vectors.table.collect()) == sorted(
        default_vectors.table.collect()
    )
    empty_vectors = ProductVectors.fit(
        texts_df.withColumn("cleaned_text", lit("x")),
        "cleaned_text",
        max_gathered_bytes=0,
    )
    assert sorted(empty_vectors.table.collect()) == sorted(
        (row.key, ([], [])) for row in default_vectors.table.collect()
    )

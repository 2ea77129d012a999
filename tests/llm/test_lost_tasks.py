"""Retrying a task that fails after emitting its rows must not drop or duplicate data."""

from collections import Counter

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, lit

import corpus_pipeline
from starsift.llm.exact_dedup import group_exact_duplicates
from starsift.llm.fingerprints import compare_versions
from starsift.llm.language_id import identify_languages, train_language_network
from starsift.llm.neighbours import nearest_neighbours
from starsift.llm.ranked_search import search_documents
from starsift.llm.source_divergence import audit_sources
from starsift.llm.substring_dedup import remove_repeated_spans
from starsift.llm.token_counts import count_tokens


def assert_survives_lost_tasks(transform, df: DataFrame) -> None:
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("lost")

    actual = transform(df.mapInArrow(fail_first_attempt, df.schema)).collect()
    expected = transform(df).collect()
    assert expected
    assert Counter(map(str, actual)) == Counter(map(str, expected))


@pytest.fixture
def documents(odd_documents) -> DataFrame:
    return odd_documents.select("doc_id", "text", "lang", "source", "n_chars")


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_pipeline_stages(spark, documents, odd_corpus, name):
    assert_survives_lost_tasks(
        lambda docs: dict(corpus_pipeline.STAGES)[name](spark, docs, odd_corpus),
        documents,
    )


def test_substring_dedup(documents):
    assert_survives_lost_tasks(remove_repeated_spans, documents)


def test_language_id(documents):
    assert_survives_lost_tasks(
        lambda docs: identify_languages(docs, train_language_network(docs, n_steps=5)),
        documents,
    )


def test_fingerprints(documents):
    versions = documents.withColumn(
        "edited", concat("text", lit("\nOne more paragraph."))
    )
    assert_survives_lost_tasks(
        lambda docs: compare_versions(docs, ["edited"]), versions
    )


def test_token_counts(documents, tokenizer_dir):
    assert_survives_lost_tasks(
        lambda docs: count_tokens(
            docs, f"{tokenizer_dir}/word_bpe_49k.json", n_frequent=50
        ),
        documents,
    )


def test_nearest_neighbours(spark, small_dir):
    embeddings = spark.read.parquet(f"{small_dir}/embeddings.parquet")
    assert_survives_lost_tasks(
        lambda df: nearest_neighbours(
            df.filter(col("vec_id") % 20 == 0), df, shard_rows=128
        ),
        embeddings,
    )


def test_ranked_search(documents):
    assert_survives_lost_tasks(
        lambda docs: search_documents(
            docs, docs.withColumnRenamed("doc_id", "item_id")
        ),
        documents,
    )


def test_exact_dedup(documents):
    assert_survives_lost_tasks(
        lambda docs: group_exact_duplicates(docs, max_part_rows=2), documents
    )


def test_source_divergence(documents):
    assert_survives_lost_tasks(
        lambda docs: audit_sources(docs, min_documents=2), documents
    )

from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, concat, lit, when

from starsift.llm import exact_dedup
from starsift.llm.exact_dedup import (
    ADDED_COLUMNS,
    EXACT_DUPLICATES_SQL,
    drop_exact_duplicates,
    find_exact_copies,
    group_exact_duplicates,
    radix_group_texts,
)
from tests.comparison import assert_same_table
from tests.llm.corpus_sql import run_corpus_sql

# Texts that diverge just before, at and just after the first radix digit boundaries, some inside a multibyte character.
STEMS = ["x" * length for length in (0, 31, 32, 33, 287, 288, 289, 2336)]
ENDINGS = ["", "\0", "\0\0", "a", "A", " ", "é", "è", "e\N{COMBINING ACUTE ACCENT}"]


def assert_grouped_by_text(results: list, input_rows: list[dict]) -> None:
    ids_by_text = defaultdict(list)
    for row in input_rows:
        ids_by_text[row["text"] or ""].append(row["doc_id"])
    assert Counter(tuple(row)[: -len(ADDED_COLUMNS)] for row in results) == Counter(
        tuple(row.values()) for row in input_rows
    )
    for row in results:
        doc_ids = ids_by_text[row.text or ""]
        assert (row.keep_id, row.group_size) == (
            max(set(doc_ids) - {None}, default=None),
            len(doc_ids),
        )
    assert Counter(row.text or "" for row in results if row.kept) == dict.fromkeys(
        ids_by_text, 1
    )
    assert all(row.doc_id == row.keep_id for row in results if row.kept)


@given(
    st.lists(st.builds(str.__add__, st.sampled_from(STEMS), st.sampled_from(ENDINGS)))
)
def test_radix_grouping_maps_texts_to_first_occurrence(texts):
    assert radix_group_texts(pa.array(texts, pa.string())).tolist() == [
        texts.index(text) for text in texts
    ]


@pytest.mark.parametrize("bounds", [{}, {"max_part_rows": 1}, {"max_part_bytes": 100}])
def test_handles_edge_case_documents(odd_documents, odd_rows, bounds):
    with_column_collisions = odd_documents.withColumns(
        dict.fromkeys(ADDED_COLUMNS, lit("old"))
    )
    assert_grouped_by_text(
        group_exact_duplicates(with_column_collisions, **bounds).collect(), odd_rows
    )


@pytest.mark.usefixtures("as_if_large")
def test_handles_skewed_texts_and_long_common_prefixes(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "BLOCK_BYTES", 2000)
    texts = [prefix + suffix for prefix in STEMS for suffix in ENDINGS] * 2 + [
        "x" * 288,
        None,
        "y" * 40,
    ] * 150
    rows = [
        {
            "doc_id": None if text == "y" * 40 else i % 97,
            "text": text,
            "members": i,
            "part": "",
            "digit": "",
        }
        for i, text in enumerate(texts)
    ]
    documents = spark.createDataFrame(pa.Table.from_pylist(rows)).repartition(
        5, "members"
    )
    assert_grouped_by_text(
        group_exact_duplicates(documents, max_part_rows=20).collect(), rows
    )


def test_skewed_text_is_not_merged_in_a_single_task(spark, monkeypatch):
    def merge_with_size_check(batches, original_merge=exact_dedup._merge_whole_parts):
        for merged in original_merge(batches):
            assert max(map(len, merged["members"])) <= 50
            yield merged

    monkeypatch.setattr(exact_dedup, "_merge_whole_parts", merge_with_size_check)
    text = concat(
        lit("the same header " * 9), when(col("id") % 3 == 0, 0).otherwise(col("id"))
    )
    documents = spark.range(3000, numPartitions=6).select(
        col("id").alias("doc_id"), text.alias("text")
    )
    size_counts = (
        group_exact_duplicates(documents, max_part_rows=50)
        .filter("kept")
        .groupBy("group_size")
        .count()
    )
    assert dict(size_counts.collect()) == {1: 2000, 1000: 1}


def test_deduplication_preserves_all_columns(odd_documents, odd_rows):
    documents = odd_documents.withColumns({"kept": lit("mine"), "others": lit(1)})
    deduplicated = drop_exact_duplicates(documents)
    assert deduplicated.dtypes == documents.dtypes
    assert sorted((row.text or "", row.kept) for row in deduplicated.collect()) == [
        (text, "mine") for text in sorted({row["text"] or "" for row in odd_rows})
    ]


def test_job_matches_reference_sql(spark, medium_dir):
    assert_same_table(
        find_exact_copies(spark, medium_dir).toArrow(),
        run_corpus_sql(EXACT_DUPLICATES_SQL, medium_dir),
    )


def test_handles_empty_table(spark, empty_corpus):
    assert find_exact_copies(spark, empty_corpus).isEmpty()

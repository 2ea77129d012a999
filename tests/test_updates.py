"""Tests for versioned tables, upserts and streaming jobs, including recovery after failures and restarts."""

import os
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, md5, pmod
from starsift.plans import streams, updates
from starsift.runtime import create_small_table
from starsift.sources import versioned
from starsift.sources.storage import committed_versions
from starsift.sources.versioned import Outputs, VersionedTable
from starsift.streaming.changes import signed_changes
from starsift.streaming.sinks import StreamRunner
from tests.comparison import assert_same_rows, assert_same_table, run_reference_sql
from tests.odd_tables import make_edge_case_tables, write_table

FEED_JOBS = [
    updates.upsert_reviews,
    updates.refresh_product_sentiment,
    updates.refresh_similar_products,
    streams.stream_review_sentiment,
    streams.stream_product_sentiment,
    streams.stream_daily_sentiment,
    streams.stream_word_counts,
    streams.stream_classify_reviews,
    streams.stream_rating_support,
    streams.stream_csv_ingest,
]


class IncrementalDataset:
    """A test dataset whose review feed, ratings and exports arrive in two batches."""

    GROWING = ("review_feed", "ratings", "review_files")

    def __init__(self, folder: Path):
        self.folder = folder
        self.data_dir = str(folder)
        self.output_dir = str(folder / "out")
        for name, rows in make_edge_case_tables().items():
            if name in self.GROWING:
                (folder / f"{name}.parquet").mkdir()
            else:
                write_table(folder / f"{name}.parquet", name, rows)

    def deliver(self, batch_index: int) -> None:
        """Write batch 0 or 1. Batch 1 gets an old modification time to simulate a copied-in backfill."""
        for name in self.GROWING:
            path = self.folder / f"{name}.parquet" / f"{batch_index}.parquet"
            write_table(path, name, make_edge_case_tables()[name][batch_index::2])
            os.utime(path, (time.time() - batch_index * 30 * 86_400,) * 2)


def run_job_and_assert_matches_sql(spark, dataset, job):
    result_df = job(spark, dataset.data_dir, dataset.output_dir)
    assert_same_table(
        result_df.toArrow(), run_reference_sql(job.__name__, dataset.data_dir)
    )


def create_key_value_df(spark, values_by_key):
    return create_small_table(spark, values_by_key.items(), "key int, value string")


def test_upserts_are_merged_on_read_and_compacted_into_snapshot(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(versioned, "MAX_CHANGE_SETS", 2)
    table = VersionedTable(spark, str(tmp_path), ["key"])
    initial_df = table.write(create_key_value_df(spark, {1: "a", 2: "b", 3: "c"}))
    table.upsert(
        create_key_value_df(spark, {2: None, 4: "d"}),
        removed_keys=create_small_table(spark, [(1,), (3,)], "key int"),
    )
    table.upsert(create_key_value_df(spark, {1: "again", 4: "e"}))
    assert dict(table.read().collect()) == {1: "again", 2: None, 4: "e"}
    table.upsert(create_key_value_df(spark, {5: "f"}))
    assert dict(table.read().collect()) == {1: "again", 2: None, 4: "e", 5: "f"}
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 1
    assert dict(initial_df.collect()) == {1: "a", 2: "b", 3: "c"}


@pytest.mark.parametrize("n_buckets", [None, 4])
def test_small_change_sets_are_compacted_without_rewriting_large_snapshot(
    spark, tmp_path, monkeypatch, n_buckets
):
    monkeypatch.setattr(versioned, "MAX_CHANGE_SETS", 2)
    table = VersionedTable(spark, str(tmp_path), ["key"], n_buckets)
    key = col("id").cast("int").alias("key")
    expected = dict(
        table.write(
            spark.range(20_000).select(key, md5(key.cast("string")).alias("value"))
        ).collect()
    )
    for step in range(5):
        table.upsert(
            create_key_value_df(spark, {-1: str(step), step: "new"}),
            create_small_table(spark, [(step + 3,)], "key int"),
        )
        expected |= {-1: str(step), step: "new"}
        del expected[step + 3]
    assert dict(VersionedTable(spark, str(tmp_path)).read().collect()) == expected
    assert [
        metadata["is_snapshot"] for _, metadata in committed_versions(table.folder)
    ].count(True) == 1
    assert (
        len(
            {
                file.partition(tmp_path.name)[2].split("/")[1]
                for file in table.read().inputFiles()
            }
        )
        == 2
    )


def test_replaying_batch_that_triggered_compaction_is_idempotent(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(versioned, "MAX_CHANGE_SETS", 1)
    monkeypatch.setattr(versioned, "REWRITE_SHARE", 1000)
    table = VersionedTable(spark, str(tmp_path), ["key"])
    for batch_id in (0, 1, 2, 2):
        table.add(create_small_table(spark, [(7, 1)], "key int, n bigint"), batch_id)
    assert table.read().collect() == [(7, 3)]


def test_failed_upsert_leaves_table_unchanged(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), ["key"])
    table.write(create_key_value_df(spark, {1: "a"}))
    with pytest.raises(PySparkException, match="stopped"):
        table.upsert(
            spark.range(8).selectExpr(
                "int(id) AS key", "IF(id = 7, raise_error('stopped'), 'x') AS value"
            )
        )
    assert table.read().collect() == [(1, "a")]
    table.upsert(create_key_value_df(spark, {2: "b"}))
    assert dict(table.read().collect()) == {1: "a", 2: "b"}


@pytest.mark.parametrize(
    "job", [streams.stream_product_sentiment, streams.stream_word_counts]
)
def test_restart_after_post_commit_failure_is_exactly_once(
    spark, tmp_path, monkeypatch, job
):
    dataset = IncrementalDataset(tmp_path)
    original_upsert = VersionedTable.upsert

    def upsert_then_fail(*args, **kwargs):
        original_upsert(*args, **kwargs)
        raise RuntimeError("stopped")

    dataset.deliver(0)
    job(spark, dataset.data_dir, dataset.output_dir)
    dataset.deliver(1)
    with monkeypatch.context() as patch, pytest.raises(
        PySparkException, match="stopped"
    ):
        patch.setattr(VersionedTable, "upsert", upsert_then_fail)
        job(spark, dataset.data_dir, dataset.output_dir)
    run_job_and_assert_matches_sql(spark, dataset, job)


@pytest.mark.parametrize(
    "job",
    [
        streams.stream_review_sentiment,
        streams.stream_product_sentiment,
        streams.stream_rating_support,
    ],
)
def test_stream_can_start_with_empty_source(spark, tmp_path, job):
    dataset = IncrementalDataset(tmp_path)
    assert job(spark, dataset.data_dir, dataset.output_dir).collect() == []


def test_csv_stream_quarantines_invalid_records_with_file_name_and_reason(
    spark, odd_dir, tmp_path
):
    streams.stream_csv_ingest(spark, odd_dir, str(tmp_path))
    quarantined = (
        spark.read.parquet(str(tmp_path / "landing"))
        .filter(col("status") == "quarantined")
        .collect()
    )
    records = run_reference_sql("export_records", odd_dir).to_pylist()
    expected = [(row["file_name"], row["reason"]) for row in records if row["reason"]]
    assert sorted((row.file_name, row.reason) for row in quarantined) == sorted(
        expected
    )
    assert all(row.record for row in quarantined)


def test_stream_uses_rocksdb_state_store_without_changing_session_config(
    spark, odd_dir, tmp_path
):
    streams.stream_review_sentiment(spark, odd_dir, str(tmp_path))
    assert (
        "RocksDBStateStoreProvider"
        in (tmp_path / "checkpoints/scored_messages/offsets/0").read_text()
    )
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_key_lookup_prunes_unrelated_buckets(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), ["key"], n_buckets=8)
    table.write(create_key_value_df(spark, dict.fromkeys(range(100), "old")))
    bucket = spark.range(1).select(pmod(F.hash(lit(7)), lit(8))).first()[0]
    unrelated_files = [
        file
        for file in tmp_path.glob("*/_bucket=*/*.parquet")
        if file.parent.name != f"_bucket={bucket}"
    ]
    assert unrelated_files
    for file in unrelated_files:
        file.write_text("corrupted on purpose, so that reading it would fail")
    assert (7, "old") in table.read(
        near=create_key_value_df(spark, {7: "new"})
    ).collect()


def test_update_batch_does_not_scan_stored_reviews_or_products(spark, tmp_path):
    dataset = IncrementalDataset(tmp_path)
    dataset.deliver(0)
    streams.stream_product_sentiment(spark, dataset.data_dir, dataset.output_dir)
    existing_files = [
        *(tmp_path / "out").rglob("*.parquet"),
        tmp_path / "review_feed.parquet/0.parquet",
    ]
    original_contents = {file: file.read_bytes() for file in existing_files}
    assert {"scored_versions", "product_sentiment"} <= {
        folder.name for file in existing_files for folder in file.parents
    }
    for file in existing_files:
        file.write_text("corrupted on purpose, so that reading it would fail")

    feed = make_edge_case_tables()["review_feed"]
    existing_ids = [message[1] for message in feed[::3]]
    now = feed[0][-1].replace(year=2030)
    edits = [
        (
            10_000 + n,
            review_id,
            f"Item {n % 9}",
            "Home",
            "Misc",
            None,
            5.0,
            "good" * (n % 2),
            None,
            now,
            now,
        )
        for n, review_id in enumerate([*existing_ids, *range(-2000, -1000)][:1000])
    ]
    write_table(tmp_path / "review_feed.parquet/edits.parquet", "review_feed", edits)
    products_df = streams.stream_product_sentiment(
        spark, dataset.data_dir, dataset.output_dir
    )
    for file, content in original_contents.items():
        file.write_bytes(content)
    assert_same_table(
        products_df.toArrow(),
        run_reference_sql("stream_product_sentiment", dataset.data_dir),
    )


def test_only_newer_version_retracts_previous_version(spark, tmp_path):
    schema = "key bigint, time bigint, tie bigint, value string"
    batches = [
        [(1, -5, 0, 'a "😀"\n'), (2, 2**62, 1, None)],
        [
            (1, -5, 0, 'a "😀"\n'),
            (1, -6, 9, "late"),
            (2, 2**62, 0, "loses the tie"),
            (2, None, 9, "no time"),
        ],
        [(1, 3, -1, "never the latest"), (1, 3, 0, "b"), (2, 2**62, 2, "")],
    ]
    for batch in batches:
        create_small_table(spark, batch, schema).write.mode("append").parquet(
            str(tmp_path / "in")
        )
        versions_df = spark.readStream.schema(schema).parquet(str(tmp_path / "in"))
        changes_df = signed_changes(
            versions_df, "key", [col("time"), col("tie")], ["value"]
        )
        changelog_df = StreamRunner(Outputs(spark, str(tmp_path))).append(
            changes_df, "log"
        )
    assert_same_rows(
        changelog_df.collect(),
        [('a "😀"\n', 1), ('a "😀"\n', -1), ("b", 1), (None, 1), (None, -1), ("", 1)],
    )


def test_trigger_interval_keeps_both_queries_running_until_one_stops(spark, tmp_path):
    dataset = IncrementalDataset(tmp_path)
    dataset.deliver(0)
    folders = dataset.data_dir, dataset.output_dir
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            streams.stream_product_sentiment,
            spark,
            *folders,
            interval="200 milliseconds",
        )
        while len(spark.streams.active) < 2 and not future.done():
            time.sleep(0.1)
        try:
            # Files must appear atomically in the source directory.
            write_table(
                tmp_path / "draft",
                "review_feed",
                make_edge_case_tables()["review_feed"][1::2],
            )
            os.link(tmp_path / "draft", tmp_path / "review_feed.parquet/1.parquet")
            # Active queries are listed in arbitrary order, so wait for each one several times.
            for query in 3 * spark.streams.active:
                query.processAllAvailable()
        finally:
            for query in spark.streams.active[:1]:
                query.stop()
    assert spark.streams.active == []
    assert_same_table(
        future.result().toArrow(),
        run_reference_sql("stream_product_sentiment", dataset.data_dir),
    )

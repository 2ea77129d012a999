import re
from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame

from starsift import cli
from starsift.operators.ordering import with_position
from starsift.runtime import (
    SHARED_FOLDER_SETTING,
    run_concurrently,
    materialize,
    new_work_folder,
    get_shared_folder,
)
from starsift.sources.exports import ExportFolder, accepted_reviews, mark_key_conflicts
from starsift.sources.versioned import VersionedTable
from tests.comparison import assert_same_table, run_reference_sql


def test_intermediate_results_use_configured_shared_folder(spark):
    folder = spark.conf.get(SHARED_FOLDER_SETTING)
    assert materialize(spark.range(3)).count() == 3
    assert folder in spark.sparkContext.getCheckpointDir()
    assert new_work_folder(spark).startswith(folder)


def test_shared_folder_is_required_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match=SHARED_FOLDER_SETTING):
        get_shared_folder(cluster_session)


def fail_first_task_attempt(df: DataFrame) -> DataFrame:
    """Return the rows unchanged, failing each task's first attempt after it has emitted its rows."""

    def yield_then_fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("lost")

    return df.mapInArrow(yield_then_fail_once, df.schema)


@pytest.mark.usefixtures("as_if_large")
def test_task_retries_do_not_drop_or_duplicate_rows(spark, odd_dir, tmp_path):
    archive_df = spark.read.parquet(f"{odd_dir}/review_files.parquet")
    exports = ExportFolder.unpack(
        fail_first_task_attempt(archive_df), str(tmp_path / "in")
    )
    reviews_df = accepted_reviews(
        mark_key_conflicts(fail_first_task_attempt(exports.records()))
    )
    numbered_df = with_position(
        fail_first_task_attempt(reviews_df), ["review_id"], "place"
    )
    written_df = VersionedTable(spark, str(tmp_path / "out")).write(
        fail_first_task_attempt(numbered_df)
    )
    assert_same_table(
        written_df.drop("place").toArrow(),
        run_reference_sql("read_reviews_csv", odd_dir),
    )
    assert [row.place for row in sorted(written_df.collect())] == list(
        range(written_df.count())
    )


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark):
    assert run_concurrently(spark, [spark.range(5).count, spark.range(2).count]) == [
        5,
        2,
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [spark.range(5).count, lambda: 1 / 0])


def test_cli_prints_or_writes_result(spark, odd_dir, tmp_path, capsys):
    cli.main(
        ["first_rows", "--data-dir", odd_dir, "--n", "3", "--result-dir", str(tmp_path)]
    )
    assert VersionedTable(spark, str(tmp_path)).read().count() == 3
    cli.main(["single_review_users", "--data-dir", odd_dir])
    assert "n_single" in capsys.readouterr().out


def test_cli_exposes_job_parameters_as_options():
    parser = cli.build_parser()
    assert "recommend_products" in parser.format_help()
    assert parser.parse_args(
        ["grid_search", "--data-dir", "d", "--grid", '{"alpha": [2]}']
    ).grid == {"alpha": [2]}
    assert parser.parse_args(
        ["review_sentiment_report", "--data-dir", "d", "--score-raw-text"]
    ).score_raw_text

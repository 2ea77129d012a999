"""Jobs for ingesting and validating CSV exports."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from starsift.runtime import run_concurrently, materialize, new_work_folder
from starsift.sources.exports import (
    ExportFolder,
    accepted_reviews,
    mark_key_conflicts,
    rejected_records,
    validation_report,
)
from starsift.sources.tables import ARCHIVE_SCHEMA
from starsift.sources.versioned import Outputs


def read_reviews_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    exports_dir: str | None = None,
    csv_layout: Mapping | None = None,
) -> DataFrame:
    """Load the CSV exports into a typed ``reviews`` table, and write invalid records to ``quarantine``.

    Identical records are deduplicated. Conflicting records with the same key are all rejected, because there is
    no way to tell which is correct. ``csv_layout`` may specify ``fields`` in file order, ``quoted_line_breaks``
    and ``max_fields``. With ``{"fields": null}``, field names are read from each file's header.
    """
    outputs = Outputs(spark, output_dir)
    records = mark_key_conflicts(
        materialize(_find_exports(spark, data_dir, exports_dir, csv_layout).records())
    )
    reviews, _ = run_concurrently(
        spark,
        [
            lambda: outputs.table("reviews").write(accepted_reviews(records)),
            lambda: outputs.table("quarantine").write(rejected_records(records)),
        ],
    )
    return reviews


def validate_reviews_csv(
    spark: SparkSession,
    data_dir: str,
    exports_dir: str | None = None,
    csv_layout: Mapping | None = None,
) -> DataFrame:
    """Report the valid record count and the rejection reasons for each CSV export."""
    exports = _find_exports(spark, data_dir, exports_dir, csv_layout)
    records = mark_key_conflicts(materialize(exports.records().drop("record")))
    return validation_report(records, exports.file_names())


def _find_exports(
    spark: SparkSession, data_dir: str, exports_dir: str | None, layout: Mapping | None
) -> ExportFolder:
    """Return the CSV exports in ``exports_dir`` if given; otherwise extract them from the ``review_files`` table."""
    if exports_dir is not None:
        return ExportFolder(spark, exports_dir, **(layout or {}))
    archive = spark.read.schema(ARCHIVE_SCHEMA).parquet(
        f"{data_dir}/review_files.parquet"
    )
    return ExportFolder.unpack(archive, new_work_folder(spark), **(layout or {}))

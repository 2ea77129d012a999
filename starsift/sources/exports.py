"""Read CSV review exports and validate their records."""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    regexp_replace,
    rtrim,
    struct,
    to_csv,
    url_decode,
    when,
)

from starsift.operators.joins import LookupTable, join_lookup
from starsift.runtime import run_concurrently
from starsift.sources.headers import (
    Layout,
    to_arrow_uri,
    group_files_by_layout,
    escape_glob_paths,
)
from starsift.sources.storage import Location

# The nine fields of an export, in file order.
FIELDS = (
    "review_id",
    "product_name",
    "main_department",
    "sub_department",
    "reviewer_name",
    "review_title",
    "review_text",
    "review_star",
    "review_date",
)
REVIEW_COLUMNS = (
    "review_id",
    "product_name",
    "main_department",
    "sub_department",
    "reviewer_name",
    "review_star",
    "review_text",
)
# The CSV header name of each review column except the key, which is the unnamed first column.
HEADER_NAMES = {
    "product_name": "productName",
    "main_department": "mainDepartment",
    "sub_department": "subDepartment",
    "reviewer_name": "reviewerName",
    "review_star": "reviewStar",
    "review_text": "reviewText",
}
OPTIONAL_COLUMNS = ("reviewer_name",)
REJECTION_REASONS = ("bad_shape", "bad_key", "bad_star", "key_conflict")

# Values read as null: the empty string and the missing-value markers written by spreadsheets and pandas.
NULL_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "record",
}

_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"[^,]*+|(?!")[^,]*+)'
_KEY_PATTERN = r"\A[0-9]{1,18}\z"
_STAR_PATTERN = r"\A-?[0-9]+(?:\.[0-9]+)?\z"


@dataclass(frozen=True)
class ExportFolder:
    """A folder of CSV exports.

    ``fields`` lists the field names in file order and must include all ``REVIEW_COLUMNS`` except the reviewer. If it
    is None, fields are resolved by matching ``HEADER_NAMES`` against each file's header. With
    ``quoted_line_breaks``, each file must be read by a single task; otherwise large files are split. ``max_fields``
    is the widest malformed record that can be quarantined without failing the read; the parser allocates four bytes
    per field. ``real_names`` maps each ``stored_name`` to its original ``file_name``.
    """

    spark: SparkSession
    path: str
    fields: Sequence[str] | None = FIELDS
    quoted_line_breaks: bool = True
    max_fields: int = 1_000_000
    real_names: LookupTable | None = None

    @property
    def schema(self) -> str:
        """The read schema, with an extra field to capture the raw text of well-formed records too.

        Spark only populates the corrupt record column on a schema mismatch, and the raw text is needed to detect an
        unclosed quote in the last field.
        """
        return ", ".join(
            f"{name} string" for name in (*self.fields, "surplus_field", "record")
        )

    @property
    def options(self) -> dict:
        """CSV reader options. Multiline mode splits on LF, as Spark would otherwise assume one line ending per file."""
        options = CSV_OPTIONS | {"maxColumns": self.max_fields}
        return (
            options | {"multiLine": True, "lineSep": "\n"}
            if self.quoted_line_breaks
            else options
        )

    @classmethod
    def unpack(cls, archive: DataFrame, path: str, **kwargs: Any) -> ExportFolder:
        """Write each (file_name, csv_text) row to a file from the executors, skipping files that already exist.

        Files are stored under a hash of their name, to avoid file name length limits and names that Spark ignores.
        ``max_fields`` is derived from the archive, since a record cannot have more commas than its file.
        """
        folder = Location(archive.sparkSession, path)
        folder.make_folder()
        uri = to_arrow_uri(folder.uri())
        manifest = LookupTable(
            archive.mapInArrow(
                lambda batches: _write_files(batches, uri),
                "file_name string, stored_name string, n_commas int",
            )
        )
        max_fields = (
            (manifest.table.agg(F.max("n_commas")).first()[0] or 0) + len(FIELDS) + 2
        )
        return cls(
            archive.sparkSession,
            path,
            real_names=manifest,
            **{"max_fields": max_fields} | kwargs,
        )

    def file_names(self) -> DataFrame:
        """Return one row per file, including files with no records, without reading their contents."""
        return self._with_file_name(
            self.spark.read.format("binaryFile").load(self.path)
        ).select("file_name")

    def records(self) -> DataFrame:
        """Return all records with typed columns, file name, raw text and rejection ``reason`` (null if valid).

        When ``fields`` is None, only the headers are read up front. The files of each layout are then scanned once,
        with a fixed schema that does not depend on their records.
        """
        if self.fields is not None:
            return self._scan(self.path)
        layouts = group_files_by_layout(
            self.spark, self.path, list(HEADER_NAMES.values())
        ).items()
        scans = [
            partial(
                replace(self, fields=_fields(layout, files[0]))._scan,
                escape_glob_paths(files),
            )
            for layout, files in layouts
        ]
        return (
            _balanced_union(run_concurrently(self.spark, scans))
            if scans
            else replace(self, fields=FIELDS)._scan([])
        )

    def stream_records(self, files_per_batch: int = 10_000) -> DataFrame:
        """Return the streaming equivalent of ``records``, reading files as they land in the folder."""
        if self.fields is None:
            raise ValueError("a stream has one schema: name the fields of its files")
        reader = self.spark.readStream.schema(self.schema).options(
            **self.options, maxFilesPerTrigger=files_per_batch
        )
        # A copied file may keep an old modification time; by default Spark would skip it after a week.
        return self._checked(reader.option("maxFileAge", "36500d").csv(self.path))

    def _scan(self, paths: str | list[str]) -> DataFrame:
        return self._checked(
            self.spark.read.schema(self.schema).options(**self.options).csv(paths)
        )

    def _with_file_name(self, df: DataFrame) -> DataFrame:
        decoded_name = url_decode(
            F.replace(col("_metadata.file_name"), lit("+"), lit("%2B"))
        )
        if self.real_names is None:
            return df.withColumn("file_name", decoded_name)
        df = df.withColumn("stored_name", decoded_name)
        if df.isStreaming:
            return df.join(self.real_names.table, "stored_name", "left")
        return self.real_names.join(df, ["stored_name"], "left")

    def _checked(self, raw_df: DataFrame) -> DataFrame:
        record = col("record")
        key = col("review_id")
        star = col("review_star")
        rebuilt_record = to_csv(struct(*self.fields, "surplus_field"), {"escape": '"'})
        # Reference the key too: Spark rejects queries that read only the corrupt record column, as a count would.
        is_blank_line = record.eqNullSafe("") & (
            coalesce(rtrim(key, lit("\r")), lit("")) == ""
        )
        # An unquoted last field retains the trailing CR of a CRLF line ending.
        last = self.fields[-1]
        parsed_df = (
            self._with_file_name(raw_df)
            .where(~is_blank_line)
            .withColumns(
                {
                    name: lit(None).cast("string")
                    for name in OPTIONAL_COLUMNS
                    if name not in self.fields
                }
            )
            .withColumn(
                last,
                when(record.endswith('"'), col(last)).otherwise(
                    regexp_replace(last, r"\r\z", "")
                ),
            )
            .select(
                "file_name",
                coalesce(record, rebuilt_record).alias("record"),
                *(
                    when(~col(name).isin(*NULL_MARKERS), col(name)).alias(name)
                    for name in REVIEW_COLUMNS
                ),
            )
        )
        record_pattern = (
            rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{len(self.fields) - 1}}}\z"
        )
        reason = (
            when(~record.rlike(record_pattern), "bad_shape")
            .when(key.isNull() | ~key.rlike(_KEY_PATTERN), "bad_key")
            .when(~star.rlike(_STAR_PATTERN), "bad_star")
        )
        return parsed_df.withColumns(
            {
                "reason": reason,
                "review_id": key.try_cast("long"),
                "review_star": star.try_cast("double"),
            }
        )


def read_by_header(spark: SparkSession, path: str, **kwargs: Any) -> DataFrame:
    """Read exports whose columns vary in order and number, matching ``HEADER_NAMES`` against each file's header.

    Unknown columns are ignored, and a missing reviewer column is filled with nulls. Any other missing column raises
    ``ValueError``. Invalid records are not filtered out: a non-numeric key or star rating becomes null.
    """
    return (
        ExportFolder(spark, path, fields=None, **kwargs)
        .records()
        .select(*REVIEW_COLUMNS)
    )


def mark_key_conflicts(records: DataFrame) -> DataFrame:
    """Reject otherwise valid records that share a review_id but differ in content. ``records`` is scanned twice."""
    versions = records.where(col("reason").isNull()).select(*REVIEW_COLUMNS).distinct()
    conflicts = (
        versions.groupBy("review_id")
        .agg((count("*") > 1).alias("_conflict"))
        .where(col("_conflict"))
    )
    flagged = join_lookup(records, conflicts, ["review_id"], "left")
    reason = coalesce("reason", when(col("_conflict"), "key_conflict"))
    return flagged.withColumn("reason", reason).drop("_conflict")


def accepted_reviews(records: DataFrame) -> DataFrame:
    """Return the valid records as a deduplicated review table."""
    return records.where(col("reason").isNull()).select(*REVIEW_COLUMNS).distinct()


def rejected_records(records: DataFrame) -> DataFrame:
    """Return the quarantine table: the file name, reason and raw text of each rejected record."""
    return (
        records.where(col("reason").isNotNull())
        .select("file_name", "reason", "record")
        .hint("rebalance")
    )


def validation_report(records: DataFrame, file_names: DataFrame) -> DataFrame:
    """Count each file's records by validation outcome."""
    outcomes = records.select(
        "file_name", coalesce("reason", lit("good")).alias("outcome"), "review_text"
    )
    return (
        outcomes.unionByName(file_names, allowMissingColumns=True)
        .groupBy("file_name")
        .agg(
            count("outcome").alias("n_records"),
            *(
                count_if(col("outcome") == outcome).alias(f"n_{outcome}")
                for outcome in (*REJECTION_REASONS, "good")
            ),
            count_if((col("outcome") == "good") & col("review_text").isNull()).alias(
                "n_null_text"
            ),
        )
    )


def _fields(layout: Layout, file_path: str) -> list[str]:
    """Resolve the field names for a header layout. The first field is the key, regardless of its header name."""
    names_by_index = dict(zip(layout.places, HEADER_NAMES)) | {0: "review_id"}
    fields = [
        names_by_index.get(index, f"field_{index}") for index in range(layout.n_fields)
    ]
    if missing := [
        header
        for name, header in HEADER_NAMES.items()
        if name not in (*fields, *OPTIONAL_COLUMNS)
    ]:
        raise ValueError(f"{file_path} has no column {', '.join(missing)}")
    return fields


def _balanced_union(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames as a balanced tree, since chaining unions reanalyzes all earlier inputs at each step."""
    mid = len(dfs) // 2
    return (
        _balanced_union(dfs[:mid]).union(_balanced_union(dfs[mid:])) if mid else dfs[0]
    )


def _write_files(
    batches: Iterator[pa.RecordBatch], folder_uri: str
) -> Iterator[pa.RecordBatch]:
    """Write each file to a hidden temporary path and rename it, so failed or retried tasks expose no partial files."""
    file_system, folder = FileSystem.from_uri(folder_uri)
    for batch in batches:
        stored_names = [
            f"{hashlib.sha256(name.encode()).hexdigest()}.csv"
            for name in batch["file_name"].to_pylist()
        ]
        for name, text in zip(stored_names, batch["csv_text"]):
            temp_path = f"{folder}/.{uuid.uuid4().hex}"
            target_path = f"{folder}/{name}"
            if not file_system.get_file_info(target_path).is_file:
                with file_system.open_output_stream(temp_path) as stream:
                    stream.write(text.as_buffer())
                file_system.move(temp_path, target_path)
        yield pa.record_batch(
            {
                "file_name": batch["file_name"],
                "stored_name": stored_names,
                "n_commas": pc.count_substring(batch["csv_text"], ",").cast(pa.int32()),
            }
        )

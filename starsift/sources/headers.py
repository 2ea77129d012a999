"""Detect the column layout of each CSV file in a folder from its header."""

from __future__ import annotations

import csv
import io
import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    col,
    min_by,
    monotonically_increasing_id,
    struct,
)

# File extensions of the codecs that only Spark's own readers can decompress.
_HADOOP_CODECS = (".deflate", ".snappy", ".lz4")


class Layout(NamedTuple):
    """A header's field count and the index of each requested column (None if it is missing)."""

    n_fields: int
    places: tuple[int | None, ...]


def group_files_by_layout(
    spark: SparkSession, path: str, header_names: Sequence[str]
) -> dict[Layout, list[str]]:
    """Group a folder's files by field count and the positions of ``header_names``, using each name's first occurrence.

    The executors read only the header of each file. Files that Arrow cannot open, because of their file system or
    compression codec, fall back to a Spark scan. Files without a header are skipped.
    """

    def parse_layout(lines: Iterable[str]) -> list[int | None]:
        try:
            header = next(filter(None, csv.reader(lines)), [])
        except csv.Error:
            # An unclosed quote turns the whole file into a single header field.
            header = [""]
        return [
            len(header),
            *(header.index(name) if name in header else None for name in header_names),
        ]

    @arrow_udf("array<int>")
    def read_layout_udf(uris: pa.Array) -> pa.Array:
        return pa.array(
            [_read_file_head(uri, parse_layout) for uri in uris.to_pylist()],
            pa.list_(pa.int32()),
        )

    @arrow_udf("array<int>")
    def parse_layout_udf(lines: pa.Array) -> pa.Array:
        return pa.array(
            [parse_layout([line]) for line in lines.to_pylist()], pa.list_(pa.int32())
        )

    listing = (
        spark.read.format("binaryFile")
        .load(path)
        .select("path", col("_metadata.file_path").alias("uri"))
    )
    # Safe to collect: there is one small row per file, and the driver already holds the file listing.
    files = listing.withColumn("layout", read_layout_udf("uri")).collect()
    fallback_layouts = {}
    if fallback_paths := [file.path for file in files if file.layout is None]:
        fallback_layouts = dict(
            _read_first_lines(spark, fallback_paths)
            .select("uri", parse_layout_udf("line"))
            .collect()
        )
    paths_by_layout = defaultdict(list)
    for file in sorted(files, key=lambda file: file.path):
        n_fields, *indices = file.layout or fallback_layouts.get(file.uri, [0])
        if n_fields:
            paths_by_layout[Layout(n_fields, tuple(indices))].append(file.path)
    return dict(paths_by_layout)


def escape_glob_paths(paths: Iterable[str]) -> list[str]:
    """Escape glob metacharacters, since Spark's readers treat every path as a glob pattern."""
    return [re.sub(r"[{}\[\]*?\\]", r"\\\g<0>", path) for path in paths]


def to_arrow_uri(uri: str) -> str:
    """Convert Hadoop's ``s3a`` and ``s3n`` URI schemes to Arrow's ``s3``."""
    return re.sub(r"^s3[an]:", "s3:", uri)


def _read_file_head(uri: str, parse: Callable[[Iterable[str]], list]) -> list | None:
    """Apply ``parse`` to a lazy iterator over a file's lines. Return None if Arrow cannot open the file."""
    if uri.endswith(_HADOOP_CODECS):
        return None
    try:
        file_system, path = FileSystem.from_uri(to_arrow_uri(uri))
        stream = file_system.open_input_stream(path)
    except (pa.ArrowException, OSError):
        return None
    with io.TextIOWrapper(stream, "utf-8-sig", "replace", newline="") as lines:
        return parse(lines)


def _read_first_lines(spark: SparkSession, paths: list[str]) -> DataFrame:
    order = struct("_metadata.file_block_start", monotonically_increasing_id()).alias(
        "place"
    )
    lines = spark.read.text(escape_glob_paths(paths)).select(
        col("_metadata.file_path").alias("uri"), "value", order
    )
    return (
        lines.filter(col("value") != "")
        .groupBy("uri")
        .agg(min_by("value", "place").alias("line"))
    )

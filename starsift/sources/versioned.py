"""Versioned Parquet tables that stay readable during overwrites and upserts."""

from __future__ import annotations

import logging
import posixpath
from collections.abc import Sequence
from functools import reduce
from itertools import islice
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod
from pyspark.sql.types import StructType

from starsift.operators.joins import LookupTable
from starsift.operators.ordering import top_k_per_group
from starsift.runtime import new_work_folder
from starsift.sources.storage import (
    METADATA_FILE,
    Location,
    committed_versions,
    new_version,
    save_metadata,
)

log = logging.getLogger(__name__)

MAX_CHANGE_SETS = 16
# Compaction rewrites the snapshot only once the change sets reach this fraction of its size.
REWRITE_SHARE = 0.2


class VersionedTable:
    """A merge-on-read table, stored in a folder as a snapshot plus subsequent change sets.

    An update writes only the changed rows, so its cost does not grow with the table. Reads merge the change sets
    into the snapshot on ``key``, which must be unique and have no null columns. If ``n_buckets`` is set, rows are
    hash-partitioned by key, so a lookup of a few keys scans only their buckets.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = (),
        n_buckets: int | None = None,
    ):
        self.spark = spark
        self.folder = Location(spark, path)
        self.key = list(key)
        self.n_buckets = n_buckets

    def exists(self) -> bool:
        return any(committed_versions(self.folder))

    def write(self, rows: DataFrame, **metadata: Any) -> DataFrame:
        """Overwrite the table with ``rows`` and return a DataFrame that reads the new snapshot."""
        return self._commit(rows, is_snapshot=True, **metadata)

    def upsert(
        self, rows: DataFrame, removed_keys: DataFrame | None = None, **metadata: Any
    ) -> None:
        """Upsert ``rows`` and delete ``removed_keys`` in a single commit. The two must not share any keys."""
        n_layers = len(self._layers())
        if n_layers == 0:
            self.write(rows, **metadata)
            return
        changes = rows.withColumn("_removed", lit(False))
        if removed_keys is not None:
            changes = changes.unionByName(
                removed_keys.withColumn("_removed", lit(True)), allowMissingColumns=True
            )
        self._commit(changes, is_snapshot=False, **metadata)
        if n_layers > MAX_CHANGE_SETS:
            self._compact(**metadata)

    def append(self, rows: DataFrame, batch_id: int) -> None:
        """Append a micro-batch to an append-only table, skipping it if it is already committed."""
        if not self._has_batch(batch_id):
            self._commit(rows, is_snapshot=False, only_grows=True, batch_id=batch_id)

    def add(
        self, increments: DataFrame, batch_id: int, **derived_columns: Column
    ) -> None:
        """Add a micro-batch's ``increments`` to the running totals per key, skipping it if it is already committed.

        The first non-key column must be a count; a key is deleted when its count reaches zero. The
        ``derived_columns`` are computed from the updated totals.
        """
        if self._has_batch(batch_id):
            return
        measures = [name for name in increments.columns if name not in self.key]
        if self.exists():
            lookup = LookupTable(increments)
            existing_totals = lookup.join(
                self.read(near=lookup.table), self.key, "left_semi"
            )
            increments = lookup.table.unionByName(
                existing_totals.select(increments.columns)
            )
        totals = increments.groupBy(self.key).agg(
            *(F.sum(name).alias(name) for name in measures)
        )
        is_removed = col(measures[0]) == 0
        upserts = totals.filter(~is_removed)
        removed_keys = totals.filter(is_removed).select(self.key)
        upserts = upserts.select(
            "*", *(column.alias(name) for name, column in derived_columns.items())
        )
        self.upsert(upserts, removed_keys, batch_id=batch_id)

    def read(self, near: DataFrame | None = None) -> DataFrame:
        """Return the current version of the table. Later commits do not affect the result.

        Pass keys as ``near`` to prune the scan to their buckets. The result may still include other keys.
        """
        versions = self._layers()
        if not versions:
            raise FileNotFoundError(f"no table has been written to {self.folder.path}")
        if versions[0][1].get("only_grows"):
            reader = self.spark.read.schema(
                StructType.fromJson(versions[0][1]["schema"])
            )
            return reader.parquet(*(version.path for version, _ in versions))
        buckets = None
        if near is not None and self.n_buckets:
            buckets = [
                row[0] for row in near.select(self._bucket()).distinct().collect()
            ]
        *change_sets, snapshot = (
            self._scan(version, metadata, buckets) for version, metadata in versions
        )
        if not change_sets:
            return snapshot
        key = self.key or versions[0][1]["key"]
        unchanged = snapshot.join(
            reduce(DataFrame.unionByName, change_sets), key, "left_anti"
        )
        return (
            _latest_changes(change_sets, key)
            .filter(~col("_removed"))
            .select(snapshot.columns)
            .unionByName(unchanged)
        )

    def _compact(self, **metadata: Any) -> None:
        """Merge the change sets into one, or rewrite the snapshot if they reach ``REWRITE_SHARE`` of its size."""
        *change_sets, (snapshot, _) = self._layers()
        if (
            sum(version.n_bytes() for version, _ in change_sets)
            >= REWRITE_SHARE * snapshot.n_bytes()
        ):
            self.write(self.read(), **metadata)
        else:
            merged = _latest_changes(
                [self._scan(*change_set) for change_set in change_sets], self.key
            )
            self._commit(
                merged,
                is_snapshot=False,
                all_changes_since=posixpath.basename(snapshot.path),
                **metadata,
            )

    def _has_batch(self, batch_id: int) -> bool:
        return any(
            metadata.get("batch_id") == batch_id
            for _, metadata in islice(committed_versions(self.folder), 1)
        )

    def _bucket(self) -> Column:
        return pmod(F.hash(*self.key), lit(self.n_buckets))

    def _layers(self) -> list[tuple[Location, dict]]:
        """Return the versions that make up the current table, from the newest back to the latest snapshot."""
        layers = []
        for version, metadata in committed_versions(self.folder):
            layers.append((version, metadata))
            if "all_changes_since" in metadata:
                snapshot = self.folder / metadata["all_changes_since"]
                return [*layers, (snapshot, (snapshot / METADATA_FILE).read_json())]
            if metadata["is_snapshot"]:
                break
        return layers

    def _commit(self, rows: DataFrame, **metadata: Any) -> DataFrame:
        metadata |= {
            "schema": rows.schema.jsonValue(),
            "key": self.key,
            "n_buckets": self.n_buckets,
        }
        with new_version(self.folder, **metadata) as version:
            if self.n_buckets:
                bucketed = rows.withColumn("_bucket", self._bucket()).hint(
                    "rebalance", "_bucket"
                )
                bucketed.write.partitionBy("_bucket").parquet(version.path)
            else:
                rows.write.parquet(version.path)
        return self._scan(version, metadata)

    def _scan(
        self, version: Location, metadata: dict, buckets: list[int] | None = None
    ) -> DataFrame:
        schema = StructType.fromJson(metadata["schema"])
        if not metadata.get("n_buckets"):
            return self.spark.read.schema(schema).parquet(version.path)
        df = self.spark.read.schema(schema.add("_bucket", "integer")).parquet(
            version.path
        )
        if buckets is not None and metadata["n_buckets"] == self.n_buckets:
            df = df.filter(col("_bucket").isin(buckets))
        return df.drop("_bucket")


def _latest_changes(change_sets: Sequence[DataFrame], key: Sequence[str]) -> DataFrame:
    """Return the latest change for each key, including deletes. ``change_sets`` must be ordered newest first."""
    if len(change_sets) == 1:
        return change_sets[0]
    with_age = [
        change_set.withColumn("_age", lit(age))
        for age, change_set in enumerate(change_sets)
    ]
    return top_k_per_group(
        reduce(DataFrame.unionByName, with_age), key, ["_age"], 1, "_rank"
    ).drop("_age", "_rank")


class Outputs:
    """The output folder for a job's tables, models and report. Defaults to a new shared work folder."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.folder = Location(spark, path or new_work_folder(spark))

    def path(self, name: str) -> str:
        return (self.folder / name).path

    def holds(self, name: str) -> bool:
        return any(committed_versions(self.folder / name))

    def table(
        self, name: str, key: Sequence[str] = (), n_buckets: int | None = None
    ) -> VersionedTable:
        return VersionedTable(self.spark, self.path(name), key, n_buckets)

    def report(self, **metrics: Any) -> None:
        """Log a run's metrics and save them alongside its results."""
        for name, value in metrics.items():
            log.info("%s: %s", name, value)
        save_metadata(self.folder / "report", **metrics)

    def last_report(self) -> dict:
        return next(
            (metrics for _, metrics in committed_versions(self.folder / "report")), {}
        )

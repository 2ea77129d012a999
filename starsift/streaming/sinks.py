"""Streaming sinks. Each sink records its progress in a checkpoint folder and resumes from it."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from starsift.runtime import materialize
from starsift.sources.versioned import Outputs, VersionedTable

# Use RocksDB because the streams keep every message id in state, which would outgrow the heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# A copied file may keep an old modification time; by default Spark skips files more than a week old.
ANY_FILE_AGE = {"maxFileAge": "36500d"}
# By default Spark launches a listing task for every file in a micro-batch.
_LISTING_TASKS_SETTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_START_LOCK = Lock()
_POLL_INTERVAL_SECONDS = 1


class StreamRunner:
    """Runs streaming queries that write to the tables of an output folder.

    By default a run processes the available data and stops, so it can be scheduled like a batch job. With a trigger
    ``interval`` such as '1 minute', it runs until stopped. State is kept in RocksDB unless the session configures
    another state store. Extra ``settings`` are likewise defaults, and apply only to this runner's queries.
    """

    def __init__(
        self,
        outputs: Outputs,
        interval: str | None = None,
        settings: dict[str, str] | None = None,
    ):
        self.outputs = outputs
        self.interval = interval
        self.settings = STATE_SETTINGS | (settings or {})
        self._relays: list[tuple[DataStreamWriter, str]] = []

    def append(
        self, stream: DataFrame, name: str, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Append the stream to a Parquet table with exactly-once semantics, and return the table."""
        path = self.outputs.path(name)
        writer = stream.writeStream.format("parquet").option("path", path)
        self._run(writer.partitionBy(*partition_by) if partition_by else writer, name)
        return self.outputs.spark.read.schema(stream.schema).parquet(path)

    def maintain(
        self,
        table: VersionedTable,
        stream: DataFrame,
        process_batch: Callable[[DataFrame, int], None],
    ) -> DataFrame:
        """Update ``table`` by calling ``process_batch`` with each micro-batch and its id, and return the table.

        A micro-batch is a static DataFrame, so it supports any join or aggregation. The last one may be replayed
        after a restart. If no data has arrived yet, an empty batch with id -1 creates the table.
        """
        writer = stream.writeStream.outputMode("update")
        name = table.folder.path.rpartition("/")[2]
        self._run(
            writer.foreachBatch(
                lambda batch_df, batch_id: process_batch(
                    materialize(batch_df), batch_id
                )
            ),
            name,
        )
        if not table.exists():
            process_batch(self.outputs.spark.createDataFrame([], stream.schema), -1)
        return table.read()

    def relay(
        self, stream: DataFrame, name: str, transform: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Apply ``transform`` to each micro-batch, and return the results as a stream for this runner's next sink.

        This lets an aggregation run upstream of a stateful operator. Results are staged in the Parquet folder
        ``name``. Delivery is at-least-once: the last micro-batch may be written again after a restart.
        """
        spark = self.outputs.spark
        staging_folder = self.outputs.folder / name
        staging_folder.make_folder()

        def stage_batch(batch_df: DataFrame, batch_id: int) -> None:
            transform(batch_df).hint("rebalance").write.mode("append").parquet(
                staging_folder.path
            )

        self._relays.append((stream.writeStream.foreachBatch(stage_batch), name))
        schema = transform(spark.createDataFrame([], stream.schema).limit(0)).schema
        return (
            spark.readStream.schema(schema)
            .options(**ANY_FILE_AGE)
            .parquet(staging_folder.path)
        )

    def _run(self, writer: DataStreamWriter, name: str) -> None:
        """Run the staging queries and the sink sequentially or, with an interval, concurrently until one terminates."""
        spark, steps, self._relays = (
            self.outputs.spark,
            [*self._relays, (writer, name)],
            [],
        )
        listing_settings = {
            _LISTING_TASKS_SETTING: str(spark.sparkContext.defaultParallelism)
        }
        with _temporary_defaults(spark, listing_settings), ExitStack() as stack:
            queries = []
            for step in steps:
                queries.append(query := self._start(*step))
                stack.callback(query.stop)
                if not self.interval:
                    query.awaitTermination()
            while not any(
                query.awaitTermination(_POLL_INTERVAL_SECONDS) for query in queries
            ):
                continue

    def _start(self, writer: DataStreamWriter, name: str) -> StreamingQuery:
        with_trigger = (
            writer.trigger(processingTime=self.interval)
            if self.interval
            else writer.trigger(availableNow=True)
        )
        # A query copies the session's state store settings at startup.
        with _START_LOCK, _temporary_defaults(self.outputs.spark, self.settings):
            return with_trigger.option(
                "checkpointLocation", self.outputs.path(f"checkpoints/{name}")
            ).start()


@contextmanager
def _temporary_defaults(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply the ``settings`` that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)

"""Sum a fixed-size array over all rows of a DataFrame, the single pass behind each model fitting iteration."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

# Approximate maximum number of partial sums merged by one task or collected to the driver.
FAN_IN = 32

BatchSum = Callable[[pa.RecordBatch], np.ndarray]


class ArraySums:
    """Computes array sums over the rows of ``df``, which is scanned once per sum and should be checkpointed."""

    def __init__(self, df: DataFrame, fan_in: int = FAN_IN):
        self._frame = df
        self._fan_in = fan_in
        self._n_partitions = df.rdd.getNumPartitions()

    def of(self, batch_sum: BatchSum) -> np.ndarray:
        """Apply ``batch_sum`` to each batch and return the flattened total, using tree aggregation."""
        partial_sums = _sum_per_partition(self._frame, batch_sum)
        n_partitions = self._n_partitions
        while n_partitions > self._fan_in:
            n_partitions = math.ceil(n_partitions / self._fan_in)
            partial_sums = _sum_per_partition(
                partial_sums.repartition(n_partitions), _merge_partial_sums
            )
        return _merge_partial_sums(partial_sums.toArrow())


def _sum_per_partition(df: DataFrame, batch_sum: BatchSum) -> DataFrame:
    def sum_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(map(batch_sum, batches))
        if isinstance(total, np.ndarray):
            yield pa.record_batch({"total": [total.astype(np.float64).tobytes()]})

    return df.mapInArrow(sum_batches, "total binary")


def _merge_partial_sums(sums: pa.RecordBatch | pa.Table) -> np.ndarray:
    return sum(np.frombuffer(total.as_buffer()) for total in sums["total"])

"""Broadcast and salted joins that handle skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    octet_length,
    sequence,
    spark_partition_id,
    struct,
)
from pyspark.sql.types import BooleanType, NumericType, StructType, TimestampType

from starsift.functions.columns import quoted
from starsift.runtime import materialize

BROADCAST_BYTES_SETTING = "starsift.join.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 << 20
ROWS_PER_SALT_SETTING = "starsift.join.rowsPerSalt"
DEFAULT_ROWS_PER_SALT = 1_000_000

# If there are more hot keys than this, the less frequent ones are left to Spark's adaptive skew handling.
MAX_SALTED_KEYS = 100_000


class LookupTable:
    """A table with few rows per key, whose estimated size determines the join strategy."""

    def __init__(self, table: DataFrame):
        self.table = materialize(table)
        total_bytes = coalesce(F.sum(_estimate_row_bytes(self.table.schema)), lit(0))
        self.n_rows, self.n_bytes = self.table.agg(count("*"), total_bytes).first()

    @property
    def is_small(self) -> bool:
        return self.n_bytes <= broadcast_limit(self.table.sparkSession)

    def join(
        self,
        rows: DataFrame,
        join_keys: Sequence[str],
        how: str = "inner",
        view: DataFrame | None = None,
    ) -> DataFrame:
        """Join ``rows`` to the table, or to a filtered or renamed ``view`` of it (inner, left, semi or anti join).

        A small table is broadcast. Otherwise each hot key is salted in proportion to its row count,
        and only those keys' lookup rows are replicated.
        """
        table = self.table if view is None else view
        if self.is_small:
            return rows.join(broadcast(table), list(join_keys), how)
        return SaltedRows(rows, join_keys).join(table, how)


class SaltedRows:
    """Possibly skewed rows, salted for joining on ``join_keys`` to tables that are too large to broadcast.

    Every join uses the same salts, so left joins that read the same columns in one plan reuse one shuffle of the rows.
    """

    def __init__(self, rows: DataFrame, join_keys: Sequence[str]):
        self._keys = list(join_keys)
        rows_per_salt = int(
            rows.sparkSession.conf.get(
                ROWS_PER_SALT_SETTING, str(DEFAULT_ROWS_PER_SALT)
            )
        )
        # A struct makes the key comparison null-safe, so frequent null keys are salted like any other hot key.
        by_key = rows.groupBy(struct(*join_keys).alias("_key"))
        salt_counts = by_key.agg(
            ceil(count("*") / rows_per_salt).cast("int").alias("_salts")
        )
        self._hot = materialize(
            salt_counts.filter(col("_salts") > 1)
            .orderBy(desc("_salts"))
            .limit(MAX_SALTED_KEYS)
        )
        # Salting by partition ID spreads even duplicate rows, and is stable across task retries.
        self._rows = self._salted(rows, spark_partition_id() % col("_salts"))

    def join(self, table: DataFrame, how: str = "inner") -> DataFrame:
        replicated = self._salted(table, explode(sequence(lit(0), col("_salts") - 1)))
        return self._rows.join(replicated, [*self._keys, "_salt"], how).drop("_salt")

    def _salted(self, df: DataFrame, salt: Column) -> DataFrame:
        with_salt_counts = df.withColumn("_key", struct(*self._keys)).join(
            broadcast(self._hot), "_key", "left"
        )
        return (
            with_salt_counts.fillna({"_salts": 1})
            .withColumn("_salt", salt)
            .drop("_key", "_salts")
        )


def broadcast_limit(spark: SparkSession) -> int:
    """The most bytes that may be sent to every executor."""
    return int(spark.conf.get(BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES)))


def join_lookup(
    rows: DataFrame, table: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join possibly skewed ``rows`` to a ``table`` with few rows per key."""
    return LookupTable(table).join(rows, join_keys, how)


def _estimate_row_bytes(schema: StructType, prefix: str = "") -> Column:
    """Estimate the in-memory size of a row in bytes."""
    size = lit(16 * len(schema)).cast("long")
    for field in schema:
        name = prefix + quoted(field.name)
        if isinstance(field.dataType, StructType):
            size += _estimate_row_bytes(field.dataType, f"{name}.")
        elif not isinstance(field.dataType, (NumericType, BooleanType, TimestampType)):
            size += coalesce(octet_length(col(name).cast("string")), lit(0))
    return size

"""Convert a stream of record versions into a changelog, so running aggregates can retract superseded values."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    from_json,
    lit,
    lpad,
    stack,
    struct,
    substr,
    to_json,
)
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

# By default Spark rejects an aggregation after a custom stateful operator, as a watermark could drop rows between the
# two. A stream without a watermark drops no rows, but still needs the check disabled to aggregate its changes.
UNWATERMARKED_AGGREGATION_SETTINGS = {
    "spark.sql.streaming.statefulOperator.checkCorrectness.enabled": "false"
}

_HEX_DIGITS_PER_LONG = 16


def signed_changes(
    versions: DataFrame, key: str, order_by: Sequence[Column], value_cols: Sequence[str]
) -> DataFrame:
    """Emit ``value_cols`` with ``sign`` 1 when a version becomes its key's latest, and -1 when it is superseded.

    The latest version is the greatest by ``order_by``, a list of integer columns in which nulls sort first. Versions
    may arrive out of order or more than once: the signs always net to one row per key, its latest version. That
    version is kept in Spark's state store, so a micro-batch accesses only the state of its own keys and reads no table.
    """
    # The cost of passing a group to Python grows with the column count, so encode each version as one sortable string.
    records = versions.select(
        key,
        concat(*map(_to_sortable_hex, order_by), to_json(struct(*value_cols))).alias(
            "record"
        ),
    )
    prefix_length = _HEX_DIGITS_PER_LONG * len(order_by)

    def update_state(
        _: tuple, batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        latest = max(max(batch["record"].array) for batch in batches)
        (previous,) = state.getOption or (None,)
        if previous is None or latest[:prefix_length] > previous[:prefix_length]:
            state.update((latest,))
            yield pd.DataFrame(
                [[latest, previous]], columns=["added", "taken_back"], dtype=object
            )

    updates = records.groupBy(key).applyInPandasWithState(
        update_state,
        "added string, taken_back string",
        "record string",
        "append",
        GroupStateTimeout.NoTimeout,
    )
    changes = updates.select(
        stack(lit(2), lit(1), "added", lit(-1), "taken_back").alias("sign", "record")
    )
    fields = from_json(
        substr("record", lit(prefix_length + 1)), versions.select(*value_cols).schema
    )
    return (
        changes.where(col("record").isNotNull())
        .select(fields.alias("fields"), "sign")
        .select("fields.*", "sign")
    )


def _to_sortable_hex(number: Column) -> Column:
    """Encode an integer as fixed-width hex, flipping the sign bit so that string order matches numeric order."""
    flipped = coalesce(number.cast("long").bitwiseXOR(-(2**63)), lit(0))
    return lpad(F.hex(flipped), _HEX_DIGITS_PER_LONG, "0")

"""Small general-purpose column expressions."""

from __future__ import annotations

import json
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat, explode, from_json, lit, md5, rint

# Round scores to nine decimal places for ranking, so floating-point summation order cannot affect tie-breaking.
RANKING_SCALE = 1e9


def quoted(name: str) -> str:
    """Backtick-quote a column name so Spark treats it literally, even if it contains dots."""
    return "`" + name.replace("`", "``") + "`"


def collection_literal(value: Any, data_type: str) -> Column:
    """Build an array or map literal, sent to the JVM as a single JSON string rather than element by element."""
    return from_json(lit(json.dumps(value)), data_type, {"mode": "FAILFAST"})


def order_by_score_desc(score_col: str) -> Column:
    """Return a descending sort expression for a score column, rounded to ranking precision."""
    return rint(col(quoted(score_col)) * RANKING_SCALE).desc()


def seeded_hash(key_col: str, seed: int) -> Column:
    """Return a deterministic pseudorandom sort key that depends only on the seed and the row's key."""
    return md5(concat(lit(f"{seed:d}:"), col(quoted(key_col)).cast("string")))


def sum_of_arrays(array_col: str, width: int) -> Column:
    """Sum a group's arrays element-wise. Uses map-side partial aggregation, like any other sum."""
    values = col(quoted(array_col))
    return array(*(F.sum(values[i]) for i in range(width)))


def with_column_evaluated_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Like ``withColumn``, but evaluate ``value`` once per row regardless of downstream use.

    Catalyst inlines a projected expression into every filter that references it. A generator prevents this.
    """
    return df.withColumn(name, value).withColumn(name, explode(array(quoted(name))))

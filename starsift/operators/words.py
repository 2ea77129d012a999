"""Per-label word frequencies for word clouds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, explode

from starsift.functions.columns import quoted
from starsift.functions.text import split_on_spaces
from starsift.operators.ordering import top_k_per_group

CLOUD_WORDS = 200


def word_counts(
    df: DataFrame, label: str, text: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Count occurrences (``n``) of each ``word`` in the cleaned text, by ``group_cols`` and non-null label."""
    labelled = df.filter(col(quoted(label)).isNotNull())
    words = labelled.select(
        *group_cols, label, explode(split_on_spaces(text)).alias("word")
    )
    return words.groupBy(*group_cols, label, "word").agg(count("*").alias("n"))


def with_label_share(counts: DataFrame, output: str) -> DataFrame:
    """Add the fraction of each word's occurrences that have the row's label. Intended for low-cardinality labels."""
    return counts.withColumn(
        output, col("n") / F.sum("n").over(Window.partitionBy("word"))
    )


def top_words(
    counts: DataFrame, label: str, k: int = CLOUD_WORDS, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the ``k`` most frequent words per label, with a ``weight`` relative to the most frequent one."""
    top_k = top_k_per_group(counts, [*group_cols, label], [desc("n"), "word"], k)
    return top_k.withColumn(
        "weight", col("n") / F.max("n").over(Window.partitionBy(*group_cols, label))
    )

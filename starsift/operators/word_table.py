"""Dictionary lookups for arrays of words."""

from __future__ import annotations

import zlib
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    collect_list,
    crc32,
    get,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    struct,
    transform,
    when,
)
from pyspark.sql.types import StructType

from starsift.functions.columns import collection_literal
from starsift.operators.joins import LookupTable
from starsift.runtime import materialize

INLINE_ROWS_SETTING = "starsift.dictionary.inlineRows"
DEFAULT_INLINE_ROWS = 100_000


class WordTable:
    """A lookup table keyed by ``word``; the other columns form the word's entry.

    Multiple rows may populate different columns of one entry. A dictionary of up to
    ``starsift.dictionary.inlineRows`` rows is inlined as a literal in the query plan to avoid a shuffle.
    A larger one is joined to the exploded words, with frequent words salted to reduce skew.
    """

    def __init__(self, table: DataFrame):
        self._table = table
        self._entry = StructType(
            [field for field in table.schema if field.name != "word"]
        )
        max_inline_rows = int(
            table.sparkSession.conf.get(INLINE_ROWS_SETTING, str(DEFAULT_INLINE_ROWS))
        )
        rows = table.coalesce(1).take(max_inline_rows + 1)
        self._rows = rows if len(rows) <= max_inline_rows else None

    @property
    def inlined_words(self) -> list[str] | None:
        """The dictionary's words, or None if it is too large to inline."""
        return None if self._rows is None else [row.word for row in self._rows]

    def look_up(self, df: DataFrame, words: Column | str, output: str) -> DataFrame:
        """Add an array column with the entry for each of ``words``, or null for words not in the dictionary."""
        if self._rows is not None:
            return df.withColumn(output, transform(words, self._inlined_entry))
        if df.isStreaming:
            raise ValueError(
                "a dictionary too large to inline is joined: look words up in each batch of the stream"
            )
        return self._joined_entries(df, words, output)

    @cached_property
    def _buckets(self) -> tuple[Column, int]:
        """Hash the entries into many small maps, because Spark map lookups are linear scans."""
        buckets: list[dict] = [
            {} for _ in range(1 << (len(self._rows) // 3).bit_length())
        ]
        for row in self._rows:
            entry = {
                name: value for name, value in row.asDict().items() if value is not None
            }
            word = entry.pop("word")
            buckets[zlib.crc32(word.encode()) % len(buckets)].setdefault(
                word, {}
            ).update(entry)
        return collection_literal(
            buckets, f"array<map<string, {self._entry.simpleString()}>>"
        ), len(buckets)

    def _inlined_entry(self, word: Column) -> Column:
        buckets, n_buckets = self._buckets
        return get(buckets, crc32(word).bitwiseAND(n_buckets - 1).cast("int"))[word]

    @cached_property
    def _lookup(self) -> LookupTable:
        merged_entry = struct(
            *(F.max(name).alias(name) for name in self._entry.names)
        ).alias("entry")
        return LookupTable(self._table.groupBy("word").agg(merged_entry))

    def _joined_entries(
        self, df: DataFrame, words: Column | str, output: str
    ) -> DataFrame:
        words_col = col(words) if isinstance(words, str) else words
        texts = materialize(
            df.withColumns(
                {"_text": monotonically_increasing_id(), "_listed": words_col}
            )
        )
        exploded = texts.select("_text", posexplode("_listed").alias("place", "word"))
        ordered_entries = sort_array(collect_list(struct("place", "entry")))[
            "entry"
        ].alias("_found")
        matches = (
            self._lookup.join(exploded, ["word"], "left")
            .groupBy("_text")
            .agg(ordered_entries)
        )
        entries = when(array_size("_listed") == 0, array()).otherwise(col("_found"))
        return (
            texts.join(matches, "_text", "left")
            .withColumn(output, entries)
            .drop("_text", "_listed", "_found")
        )

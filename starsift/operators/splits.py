"""Exact stratified train/test splits and cross-validation folds.

Both reduce to finding a few boundary keys per class. The boundaries are computed from aggregated counts without
shuffling the rows, so class skew is not a bottleneck, and assigning rows to a split or fold is a simple projection.
The input is scanned several times: checkpoint it first if it is expensive to compute. Labels must not be null.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from fractions import Fraction
from itertools import accumulate
from os.path import commonprefix
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_size,
    col,
    count,
    get,
    inline,
    left,
    lpad,
    when,
)

from starsift.functions.columns import collection_literal, quoted, seeded_hash

# Classes are collected to the driver, and models store one row per class. Use ``term_weights`` to avoid this limit.
MAX_CLASSES_SETTING = "starsift.classifier.maxClasses"
MAX_CLASSES = 1000
TEST_FRACTION = 0.2
SEED = 42

# Approximate upper bound on the number of bucket counts collected per search pass.
_COUNTS_PER_PASS = 1 << 16

# Sorts after every string of hexadecimal digits.
_MAX_KEY_SENTINEL = "~"


class _SortKeyRange(NamedTuple):
    """A contiguous sort key range within one class: its minimum key, maximum key and row count."""

    first: str
    last: str
    n: int


class Split(NamedTuple):
    """The input ``rows`` with a ``split`` column, plus per-class row counts for the train and test sets."""

    rows: DataFrame
    train_sizes: dict[Any, int]
    test_sizes: dict[Any, int]

    @property
    def train(self) -> DataFrame:
        return self.rows.filter(col("split") == "train").drop("split")

    @property
    def test(self) -> DataFrame:
        return self.rows.filter(col("split") == "test").drop("split")

    @property
    def sizes(self) -> dict[str, int]:
        return {
            "n_train": sum(self.train_sizes.values()),
            "n_test": sum(self.test_sizes.values()),
        }


class Folds(NamedTuple):
    """The input ``rows`` with a ``fold`` column, plus per-class row counts for each fold."""

    rows: DataFrame
    n_folds: int
    class_sizes: dict[Any, list[int]]

    @property
    def fold_sizes(self) -> list[int]:
        return [
            sum(sizes[fold] for sizes in self.class_sizes.values())
            for fold in range(self.n_folds)
        ]

    def classes_without(self, held_out_fold: int | None) -> list:
        """Return the sorted classes that have rows outside ``held_out_fold``."""
        train_folds = [fold for fold in range(self.n_folds) if fold != held_out_fold]
        return sorted(
            name
            for name, sizes in self.class_sizes.items()
            if any(sizes[fold] for fold in train_folds)
        )


def stratified_split(
    df: DataFrame,
    key: str,
    label: str,
    test_share: float = TEST_FRACTION,
    seed: int = SEED,
) -> Split:
    """Hold out ``test_share`` of the rows, rounded up and allocated across classes by the largest remainder method.

    Within each class, the test rows are those with the smallest seeded hash of their unique ``key``.
    """
    if not 0 < test_share < 1:
        raise ValueError("the test share must lie between 0 and 1")
    classes = _Classes(df, label, seeded_hash(key, seed))
    sizes = {name: key_range.n for name, key_range in classes.runs.items()}
    singleton_classes = [name for name, size in sizes.items() if size == 1]
    if singleton_classes:
        raise ValueError(
            f"cannot stratify: class {singleton_classes[0]!r} has a single row"
        )
    test_sizes = _allocate_by_largest_remainder(
        sizes, math.ceil(Fraction(str(test_share)) * sum(sizes.values()))
    )
    split_index = classes.cuts_passed(
        {name: [n_test] for name, n_test in test_sizes.items()}
    )
    split_df = df.withColumn("split", when(split_index == 0, "test").otherwise("train"))
    return Split(
        split_df,
        {name: sizes[name] - n_test for name, n_test in test_sizes.items()},
        test_sizes,
    )


def stratified_folds(df: DataFrame, key: str, label: str, n_folds: int) -> Folds:
    """Split each class into ``n_folds`` contiguous ranges, ordered by the unique integer ``key``.

    Remainder rows are allocated to folds round-robin, continuing across classes in order of their smallest key,
    so fold sizes differ by at most one, both overall and within a class.
    """
    if n_folds < 2:
        raise ValueError("cross-validation needs at least two folds")
    # Flip the sign bit so that the hexadecimal strings sort in the same order as the signed integers.
    unsigned_key = col(quoted(key)).cast("long").bitwiseXOR(-(2**63))
    classes = _Classes(df, label, lpad(F.hex(unsigned_key), 16, "0"))
    class_sizes, n_assigned = {}, 0
    for name, key_range in sorted(classes.runs.items(), key=lambda item: item[1].first):
        base_size, remainder = divmod(key_range.n, n_folds)
        class_sizes[name] = [
            base_size + ((fold - n_assigned) % n_folds < remainder)
            for fold in range(n_folds)
        ]
        n_assigned += key_range.n
    fold = classes.cuts_passed(
        {name: list(accumulate(sizes[:-1])) for name, sizes in class_sizes.items()}
    )
    return Folds(df.withColumn("fold", fold), n_folds, class_sizes)


def collect_classes(per_class_df: DataFrame) -> list:
    """Collect a DataFrame with one row per class, sorted by class. Reject null labels or too many classes."""
    max_classes = int(
        per_class_df.sparkSession.conf.get(MAX_CLASSES_SETTING, str(MAX_CLASSES))
    )
    rows = per_class_df.take(max_classes + 1)
    if len(rows) > max_classes:
        raise ValueError(
            f"the label has more than {max_classes} classes: raise {MAX_CLASSES_SETTING}"
        )
    if any(row[0] is None for row in rows):
        raise ValueError("the label is null in some rows")
    return sorted(rows)


def class_index(df: DataFrame, label: str, classes: Sequence) -> Column:
    """Return the zero-based index of each row's label in ``classes``."""
    class_array = collection_literal(
        list(classes), f"array<{df.schema[label].dataType.simpleString()}>"
    )
    return (array_position(class_array, col(label)) - 1).cast("int")


def _allocate_by_largest_remainder(
    sizes: Mapping[Any, int], total: int
) -> dict[Any, int]:
    n_rows = sum(sizes.values())
    quotas = {name: total * size // n_rows for name, size in sizes.items()}
    by_remainder = sorted(
        sizes, key=lambda name: (-(total * sizes[name] % n_rows), name)
    )
    for name in by_remainder[: total - sum(quotas.values())]:
        quotas[name] += 1
    return quotas


class _Classes:
    """Finds per-class split boundaries for rows ordered by a fixed-width hexadecimal ``sort_key``."""

    def __init__(self, df: DataFrame, label: str, sort_key: Column):
        keyed_df = df.select(label, sort_key.alias("_key"))
        self.runs = {
            row[0]: _SortKeyRange(*row[1:])
            for row in collect_classes(self._summarise(keyed_df, label))
        }
        self._index = class_index(df, label, list(self.runs))
        self._sort_key = sort_key
        self._keyed = keyed_df.withColumn("_class", self._index)

    def cuts_passed(self, cut_points: Mapping[Any, Sequence[int]]) -> Column:
        """Return each row's bucket index: the number of its class's ``cut_points`` at or below its zero-based rank."""
        keys = self._keys_at(
            {
                (index, rank)
                for index, name in enumerate(self.runs)
                for rank in cut_points[name]
            }
        )
        bounds = [
            [keys[index, rank] for rank in cut_points[name]]
            for index, name in enumerate(self.runs)
        ]
        class_bounds = get(
            collection_literal(bounds, "array<array<string>>"), self._index
        )
        return array_size(F.filter(class_bounds, lambda bound: bound <= self._sort_key))

    def _keys_at(self, targets: set[tuple[int, int]]) -> dict[tuple[int, int], str]:
        """Find the key at each (class index, rank) by radix selection, narrowing its range until it starts there."""
        class_ranges = list(self.runs.values())
        searches = {
            (index, rank): (class_ranges[index], rank) for index, rank in targets
        }
        while True:
            pending = {
                target: (key_range, offset)
                for target, (key_range, offset) in searches.items()
                if 0 < offset < key_range.n and key_range.first < key_range.last
            }
            if not pending:
                return {
                    target: (
                        key_range.first if offset < key_range.n else _MAX_KEY_SENTINEL
                    )
                    for target, (key_range, offset) in searches.items()
                }
            subranges = self._subdivide(
                {(target[0], key_range) for target, (key_range, _) in pending.items()}
            )
            for target, (key_range, offset) in pending.items():
                for subrange in subranges[target[0], key_range.first]:
                    if offset < subrange.n:
                        searches[target] = (subrange, offset)
                        break
                    offset -= subrange.n

    def _subdivide(
        self, ranges: set[tuple[int, _SortKeyRange]]
    ) -> dict[tuple[int, str], list[_SortKeyRange]]:
        """Split all ranges in a single pass, bucketing keys by the digits after each range's common prefix."""
        n_buckets = min(
            _COUNTS_PER_PASS / len(ranges),
            max(256, math.isqrt(max(key_range.n for _, key_range in ranges))),
        )
        digits = max(1, round(math.log2(n_buckets)) // 4)
        by_class: list[list[dict]] = [[] for _ in self.runs]
        for index, (first, last, _) in ranges:
            by_class[index].append(
                {
                    "low": first,
                    "high": last,
                    "digits": len(commonprefix([first, last])) + digits,
                }
            )
        class_ranges = get(
            collection_literal(
                by_class, "array<array<struct<low: string, high: string, digits: int>>>"
            ),
            "_class",
        )
        in_range_df = self._keyed.select("_class", "_key", inline(class_ranges))
        in_range_df = in_range_df.filter(col("_key").between(col("low"), col("high")))
        subranges = defaultdict(list)
        summary_df = self._summarise(
            in_range_df, "_class", "low", left("_key", "digits")
        )
        for index, low, _, *range_stats in sorted(summary_df.collect()):
            subranges[index, low].append(_SortKeyRange(*range_stats))
        return subranges

    @staticmethod
    def _summarise(keyed_df: DataFrame, *groups: Column | str) -> DataFrame:
        return keyed_df.groupBy(*groups).agg(F.min("_key"), F.max("_key"), count("*"))

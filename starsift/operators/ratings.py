"""Rating operators: minimum-support filtering of users and items, and item-item similarity."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    sqrt,
    stack,
    when,
    xxhash64,
)

from starsift.functions.columns import quoted
from starsift.functions.cosine import STRIP_ROWS, SimilarityBatch
from starsift.functions.graphs import cascade_node_removals
from starsift.operators.joins import LookupTable
from starsift.operators.ordering import with_position
from starsift.operators.similarity import TOP_K, best_per_key
from starsift.runtime import repartition_by_tile, group_by_tile, materialize

MIN_ITEM_RATINGS, MIN_USER_RATINGS = 300, 1500

# Maximum number of ratings per task, and the dimensions of the dense matrices each task builds.
RATINGS_PER_TASK = 4_000_000
BLOCK_ITEMS, BLOCK_USERS = 2048, 2048
# Approximate number of ratings that a matrix multiplication task buffers in memory.
RATINGS_AT_ONCE = 100_000

_STRIP_SCHEMA = (
    "row_block bigint, column_block bigint, first_row bigint, products binary"
)


@dataclass(frozen=True)
class RatingLog:
    """Operators over ratings, configured with the names of the integer id columns and the rating column.

    A missing rating must be null rather than NaN. Duplicate rows are counted separately.
    """

    user: str = "user_id"
    item: str = "movie_id"
    rating: str = "rating"
    item_side: str = "movie"

    def counts(self, ratings: DataFrame) -> DataFrame:
        """Count non-null ratings per item and per user, as (side, id, n_ratings). Supports streaming input."""
        stacked_ids = stack(
            lit(2),
            lit(self.item_side),
            quoted(self.item),
            lit("user"),
            quoted(self.user),
        )
        unpivoted_df = ratings.select(
            stacked_ids.alias("side", "id"), quoted(self.rating)
        ).filter(col("id").isNotNull())
        return unpivoted_df.groupBy("side", "id").agg(
            count(self.rating).alias("n_ratings")
        )

    def supported(
        self,
        ratings: DataFrame,
        min_item: int = MIN_ITEM_RATINGS,
        min_user: int = MIN_USER_RATINGS,
    ) -> DataFrame:
        """Return the ``counts`` of the items and users that meet their minimum support."""
        return self.counts(ratings).filter(_support_surplus(min_item, min_user) >= 0)

    def filter_by_support(
        self,
        ratings: DataFrame,
        min_item: int = MIN_ITEM_RATINGS,
        min_user: int = MIN_USER_RATINGS,
    ) -> DataFrame:
        """Keep rows whose item and user both meet their minimum support, computed once on the unfiltered input."""
        return self._match_both_sides(
            ratings,
            LookupTable(self.supported(ratings, min_item, min_user)),
            "left_semi",
        )

    def core(
        self,
        ratings: DataFrame,
        min_item: int,
        min_user: int,
        ratings_per_task: int = RATINGS_PER_TASK,
    ) -> DataFrame:
        """Return the k-core: the largest set of non-null rows in which every item and user meets its minimum support.

        Items and users below the minimum are pruned iteratively. Removals cascade almost only among those close
        to the minimum, so tasks resolve these cascades in memory, and few passes over the data are needed.
        """
        core_df = ratings.dropna(
            subset=[quoted(self.user), quoted(self.item), quoted(self.rating)]
        )
        margin = max(min_item, min_user)
        while True:
            surplus_df = self.counts(core_df).select(
                "side", "id", _support_surplus(min_item, min_user).alias("spare")
            )
            at_risk_lookup = LookupTable(surplus_df.filter(col("spare") < margin))
            below_min_df = at_risk_lookup.table.filter(col("spare") < 0).select(
                "side", "id"
            )
            if below_min_df.isEmpty():
                return core_df
            n_tasks = math.ceil(at_risk_lookup.n_rows * margin / ratings_per_task)
            removal_lookup = LookupTable(
                below_min_df.union(
                    self._knock_on_removals(core_df, at_risk_lookup, n_tasks)
                )
            )
            core_df = materialize(
                self._match_both_sides(core_df, removal_lookup, "left_anti")
            )

    def similar_items(
        self,
        ratings: DataFrame,
        k: int = TOP_K,
        block_items: int = BLOCK_ITEMS,
        ratings_per_task: int = RATINGS_PER_TASK,
    ) -> DataFrame:
        """Return each item's ``k`` nearest neighbours as (key, neighbour, similarity, rank).

        Items are compared by the cosine similarity of their per-user mean ratings. Each pair of item blocks is
        multiplied once, and the result is used for both blocks. Only each item's top pairs are emitted as rows.
        If the users do not fit in one task, they are hash-partitioned into groups, which also splits the most
        rated item. The groups' partial products are then summed in row strips.
        """
        valid_df = ratings.dropna(
            subset=[quoted(self.user), quoted(self.item), quoted(self.rating)]
        )
        mean_ratings_df = materialize(
            valid_df.groupBy(self.item, self.user)
            .avg(self.rating)
            .toDF("item", "user", "value")
        )
        norm = sqrt(F.sum(col("value") * col("value"))).alias("length")
        item_lookup = LookupTable(
            with_position(
                mean_ratings_df.groupBy("item").agg(norm).filter(col("length") > 0),
                ["item"],
                "number",
            )
        )
        parallelism = ratings.sparkSession.sparkContext.defaultParallelism
        n_blocks = max(
            math.ceil(item_lookup.n_rows / block_items), math.isqrt(parallelism)
        )
        n_groups = max(
            1, math.ceil(2 * mean_ratings_df.count() / n_blocks / ratings_per_task)
        )
        blocks = _ItemBlocks(n_blocks, math.ceil(item_lookup.n_rows / n_blocks), k)
        n_block_pairs = math.comb(n_blocks + 1, 2)

        item_block = col("number") % n_blocks
        row_block = col("row_block")
        column_block = col("column_block")
        user_group = pmod(xxhash64("user"), lit(n_groups))
        replicated_df = (
            item_lookup.join(mean_ratings_df, ["item"])
            .select("number", "user", (col("value") / col("length")).alias("value"))
            .withColumn("partner", explode(sequence(lit(0), lit(n_blocks - 1))))
            .withColumns(
                {
                    "row_block": least(item_block, "partner"),
                    "column_block": greatest(item_block, "partner"),
                }
            )
            .withColumn(
                "tile",
                user_group * n_block_pairs
                + shiftright(column_block * (column_block + 1), 1)
                + row_block,
            )
            .drop("partner")
        )
        tiled_df = repartition_by_tile(
            replicated_df, n_groups * n_block_pairs
        ).sortWithinPartitions("tile", "user")
        schema = "key bigint, neighbour bigint, similarity double"

        def multiply_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for product in blocks.multiply(batches):
                yield from (
                    blocks.cut_into_strips(*product)
                    if n_groups > 1
                    else blocks.best_pairs(*product)
                )

        def merge_partial_products(
            parts: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            yield from blocks.best_pairs(*blocks.sum_strips(parts))

        if n_groups == 1:
            candidates_df = tiled_df.mapInArrow(multiply_blocks, schema)
        else:
            strips_df = tiled_df.mapInArrow(multiply_blocks, _STRIP_SCHEMA)
            candidates_df = strips_df.groupBy(
                "row_block", "column_block", "first_row"
            ).applyInArrow(merge_partial_products, schema)

        neighbours_df = best_per_key(candidates_df, k)
        for id_column in ("key", "neighbour"):
            item_ids_df = item_lookup.table.select(
                "number", col("item").cast("long").alias(id_column)
            )
            neighbours_df = item_lookup.join(
                neighbours_df.withColumnRenamed(id_column, "number"),
                ["number"],
                view=item_ids_df,
            ).drop("number")
        return neighbours_df.select("key", "neighbour", "similarity", "rank")

    def _match_both_sides(
        self, ratings: DataFrame, lookup: LookupTable, how: str
    ) -> DataFrame:
        """Join to a (side, id, ...) lookup table on user and then on item, prefixing its remaining columns."""
        joined_df = ratings
        for side, join_key, prefix in (
            ("user", self.user, "user"),
            (self.item_side, self.item, "item"),
        ):
            prefixed_columns = (
                col(name).alias(f"{prefix}_{name}") for name in lookup.table.columns[2:]
            )
            side_df = lookup.table.filter(col("side") == side).select(
                col("id").alias(join_key), *prefixed_columns
            )
            joined_df = lookup.join(joined_df, [join_key], how, side_df)
        return joined_df.select(
            *ratings.columns,
            *(name for name in joined_df.columns if name not in ratings.columns),
        )

    def _knock_on_removals(
        self, ratings: DataFrame, at_risk_lookup: LookupTable, n_tasks: int
    ) -> DataFrame:
        """Return the (side, id) of items and users that meet their minimum now but are certain to drop below it."""
        edges = self._match_both_sides(
            ratings.select(self.user, self.item), at_risk_lookup, "inner"
        )
        renamed_df = edges.toDF("user", "item", "user_spare", "item_spare")
        tiled_df = renamed_df.withColumn("tile", pmod(xxhash64("user"), lit(n_tasks)))
        removed_df = group_by_tile(tiled_df, n_tasks).applyInArrow(
            _cascade_removals, "is_user boolean, id bigint"
        )
        return removed_df.select(
            when(col("is_user"), "user").otherwise(self.item_side).alias("side"), "id"
        )


def _support_surplus(min_item: int, min_user: int) -> Column:
    return col("n_ratings") - when(col("side") == "user", min_user).otherwise(min_item)


def _cascade_removals(edges: pa.Table) -> pa.Table:
    users, user_nodes = np.unique(edges["user"], return_inverse=True)
    items, item_nodes = np.unique(edges["item"], return_inverse=True)
    ids = np.concatenate([users, items], dtype=np.int64)
    item_nodes = item_nodes + len(users)
    surplus = np.zeros(len(ids), np.int64)
    surplus[user_nodes], surplus[item_nodes] = edges["user_spare"], edges["item_spare"]
    removed_nodes = np.flatnonzero(
        cascade_node_removals(user_nodes, item_nodes, surplus) & (surplus >= 0)
    )
    return pa.table({"is_user": removed_nodes < len(users), "id": ids[removed_nodes]})


def _split_batches_by_tile(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        starts = np.flatnonzero(np.diff(batch["tile"], prepend=-1)).tolist()
        yield from (
            batch[start:stop] for start, stop in pairwise([*starts, len(batch)])
        )


@dataclass(frozen=True)
class _ItemBlocks:
    """A round-robin assignment of item indices to ``n_blocks`` blocks of size ``width``."""

    n_blocks: int
    width: int
    k: int

    def multiply(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[np.ndarray, int, int]]:
        """For each tile, yield the dot products between its two blocks over its users, and the two block indices.

        The input must be sorted by tile and user, so buffered ratings can be released once a user is fully read.
        """
        for _, parts in groupby(
            _split_batches_by_tile(batches), lambda batch: batch["tile"][0].as_py()
        ):
            products = np.zeros((self.width, self.width))
            buffer = []
            for batch in parts:
                buffer.append(batch)
                if sum(map(len, buffer)) >= RATINGS_AT_ONCE:
                    ratings = pa.Table.from_batches(buffer)
                    last_user_start = pc.index(
                        ratings["user"], ratings["user"][-1]
                    ).as_py()
                    self._add_products(ratings[:last_user_start], products)
                    buffer = ratings[last_user_start:].to_batches()
            self._add_products(pa.Table.from_batches(buffer), products)
            yield products, batch["row_block"][0].as_py(), batch["column_block"][
                0
            ].as_py()

    def _add_products(self, ratings: pa.Table, products: np.ndarray) -> None:
        item_offsets, block_indices = np.divmod(
            np.asarray(ratings["number"]), self.n_blocks
        )
        values, (users, user_indices) = np.asarray(ratings["value"]), np.unique(
            ratings["user"], return_inverse=True
        )
        block_masks = [
            block_indices == np.asarray(ratings[name])
            for name in ("row_block", "column_block")
        ]
        for user_start in range(0, len(users), BLOCK_USERS):
            left, right = np.zeros(
                (2, self.width, min(len(users) - user_start, BLOCK_USERS))
            )
            for matrix, block_mask in zip((left, right), block_masks):
                selected = np.flatnonzero(
                    block_mask
                    & (user_indices >= user_start)
                    & (user_indices < user_start + BLOCK_USERS)
                )
                matrix[item_offsets[selected], user_indices[selected] - user_start] = (
                    values[selected]
                )
            for start in range(0, self.width, STRIP_ROWS):
                products[start : start + STRIP_ROWS] += (
                    left[start : start + STRIP_ROWS] @ right.T
                )

    def cut_into_strips(
        self, products: np.ndarray, row_block: int, column_block: int
    ) -> Iterator[pa.RecordBatch]:
        for first_row in range(0, self.width, STRIP_ROWS):
            strip = (
                [row_block],
                [column_block],
                [first_row],
                [products[first_row : first_row + STRIP_ROWS].tobytes()],
            )
            yield pa.record_batch(
                list(map(pa.array, strip)),
                ["row_block", "column_block", "first_row", "products"],
            )

    def sum_strips(
        self, parts: Iterator[pa.RecordBatch]
    ) -> tuple[np.ndarray, int, int, int]:
        """Sum a strip's partial products one user group at a time, and return the sum and the strip's position."""
        total = 0.0
        for batch in parts:
            total = sum(
                (np.frombuffer(part.as_py()) for part in batch["products"]), total
            )
            position = [
                batch[name][0].as_py()
                for name in ("row_block", "column_block", "first_row")
            ]
        return total.reshape(-1, self.width), *position

    def best_pairs(
        self,
        products: np.ndarray,
        row_block: int,
        column_block: int,
        first_row: int = 0,
    ) -> Iterator[pa.RecordBatch]:
        """Yield the top ``k`` positive (key, neighbour, similarity) per row, and per column if the blocks differ."""
        row_items = (first_row + np.arange(len(products))) * self.n_blocks + row_block
        column_items = np.arange(self.width) * self.n_blocks + column_block
        products[row_items[:, None] == column_items] = 0
        orientations = [(row_items, column_items, products)]
        if row_block != column_block:
            orientations.append((column_items, row_items, products.T))
        for all_keys, neighbours, similarities in orientations:
            for start in range(0, len(all_keys), STRIP_ROWS):
                keys = all_keys[start : start + STRIP_ROWS]
                strip = similarities[start : start + STRIP_ROWS]
                batch = SimilarityBatch.of(
                    np.ascontiguousarray(strip),
                    np.ones(len(keys)),
                    np.ones(len(neighbours)),
                )
                key_indices, neighbour_indices, scores = batch.highest(
                    self.k, only_positive=True
                )
                yield pa.record_batch(
                    {
                        "key": keys[key_indices],
                        "neighbour": neighbours[neighbour_indices],
                        "similarity": scores,
                    }
                )

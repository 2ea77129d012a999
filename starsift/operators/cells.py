"""Exact similarity search within one table, with upper-bound pruning.

The (key, vector) rows are partitioned into bounded-size cells so that rows with the same top-weighted terms share one.
Most similar pairs then fall within a cell, and cross-cell comparisons mostly confirm that there are no further matches.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain, combinations
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import QuantileDiscretizer
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    array_remove,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    explode,
    get,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    posexplode,
    sequence,
    shiftright,
    transform,
    xxhash64,
)

from starsift.functions import bounds, postings
from starsift.functions.bounds import CounterCallback
from starsift.functions.columns import collection_literal
from starsift.operators import tiles
from starsift.operators.joins import LookupTable
from starsift.runtime import group_by_tile, materialize

# A table that would fill only a few cells is split into more, smaller cells to increase parallelism.
_FEW_CELLS, _SMALL_CELL_ROWS = 8, 2048
# A row's sort key packs two terms and a hash of its key into the 53 bits that a double represents exactly.
_TERM_VALUES, _HASH_VALUES = 1 << 12, 1 << 28
# Maximum compressed size of a group of cells shuffled together. A task holds two groups and decompresses two cells at once.
MAX_CELL_GROUP_BYTES = 32 << 20

# Compares two blocks and returns a table or an iterator of tables.
PairVerifier = Callable[[pa.Table, pa.Table], pa.Table | Iterator[pa.Table]]


@dataclass(frozen=True)
class CellPartitions:
    """``rows`` (key, vector, cell) partitioned into ``n_cells`` of similar size. Large duplicate sets span many cells."""

    rows: DataFrame
    n_rows: int
    n_cells: int

    @classmethod
    def of(cls, vectors: DataFrame) -> CellPartitions:
        """Fit cell boundaries and assign rows to cells without shuffling them. ``vectors`` is scanned several times."""
        rows = vectors.select(
            col("key").cast(vectors.schema["key"].dataType.simpleString()), "vector"
        )
        if (n_rows := rows.count()) <= tiles.BLOCK_ROWS:
            return cls(rows.withColumn("cell", lit(0).cast("long")), n_rows, 1)
        n_cells = max(
            math.ceil(n_rows / tiles.BLOCK_ROWS),
            min(_FEW_CELLS, n_rows // _SMALL_CELL_ROWS),
        )
        with_sort_key = rows.withColumn("position", _cell_sort_key())
        discretizer = QuantileDiscretizer(
            numBuckets=n_cells, relativeError=0.02 / n_cells
        )
        binned = (
            discretizer.setInputCol("position")
            .setOutputCol("cell")
            .fit(with_sort_key)
            .transform(with_sort_key)
        )
        return cls(
            binned.select(
                "key", "vector", col("cell").cast("long").alias("cell", metadata={})
            ),
            n_rows,
            n_cells,
        )

    @property
    def pair_fields(self) -> str:
        key_type = self.rows.schema["key"].dataType.simpleString()
        return f"key {key_type}, neighbour {key_type}"

    def shortlist(self, k: int, tally: CounterCallback) -> DataFrame:
        """Return distinct (key, neighbour, similarity) candidates that include every row's top ``k``, without self-pairs.

        The first pass searches within each cell to get a score threshold for every row. The second compares every pair
        of cells, each serialized as one compressed value, and scores only row pairs whose upper bound reaches a
        threshold. Cells are shuffled in groups, so a cell is replicated once per group rather than once per other
        cell, and its thresholds tighten as it is compared with each cell in the group.
        """
        schema = f"{self.pair_fields}, similarity double"
        cells = group_by_tile(self.rows.withColumnRenamed("cell", "tile"), self.n_cells)
        if self.n_cells == 1:
            return cells.applyInArrow(
                lambda cell: bounds.search_block(cell, k, tally)[0], schema
            )

        def search_within_cell(cell: pa.Table) -> pa.Table:
            pairs, with_thresholds = bounds.search_block(
                cell.select(["key", "vector"]), k, tally
            )
            serialized_cell = pa.table(
                {
                    "block": cell["tile"][:1],
                    "packed": [_serialize_block(with_thresholds)],
                }
            )
            return pa.concat_tables([pairs, serialized_cell], promote_options="default")

        def search_across_cells(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            records = (
                zip(
                    batch["block"].to_pylist(),
                    batch["team"].to_pylist(),
                    batch["packed"],
                )
                for batch in batches
            )
            _, group_ids, payloads = zip(
                *sorted(chain.from_iterable(records), key=itemgetter(0))
            )
            is_single_group = len(set(group_ids)) == 1
            search = bounds.IncrementalTopKSearch(k, tally)
            for left, right in combinations(range(len(payloads)), 2):
                if is_single_group or group_ids[left] != group_ids[right]:
                    blocks = {
                        index: _deserialize_block(payloads[index])
                        for index in (left, right)
                    }
                    yield from search.meet(blocks).to_batches()
                    blocks.clear()
                    pa.default_memory_pool().release_unused()

        first_pass = materialize(
            cells.applyInArrow(
                search_within_cell, f"{schema}, block long, packed binary"
            )
        )
        serialized_cells = first_pass.filter(col("block").isNotNull()).select(
            "block", "packed"
        )
        score_bytes = 8 * k * self.n_rows // self.n_cells
        second_pass = _pair_cell_groups(
            serialized_cells, self.n_cells, score_bytes
        ).applyInArrow(search_across_cells, schema)
        return (
            first_pass.filter(col("block").isNull())
            .select(second_pass.columns)
            .union(second_pass)
        )

    def verify_reachable(
        self, threshold: float, verify: PairVerifier, schema: str
    ) -> DataFrame:
        """Run ``verify`` on blocks that cover every pair with cosine similarity >= ``threshold`` exactly once.

        Each cell is compared with itself and with the rows that probe it. A row probes an earlier cell only if the
        posting lists show a candidate match there, so most vectors are shuffled only once.
        """
        rows = self.rows
        probe_rows = None
        n_chunks = np.ones(self.n_cells, np.int64)
        if self.n_cells > 1:
            rows = materialize(
                _with_summaries(rows, threshold).withColumn(
                    "row", monotonically_increasing_id()
                )
            )
            probes = _find_cell_probes(rows, self.n_rows, threshold)
            # The set of target cells per row is bounded by the number of cells.
            targets = LookupTable(
                probes.groupBy("row").agg(collect_set("host").alias("hosts"))
            )
            n_probes = _counts(targets.table.select(explode("hosts")), self.n_cells)
            n_chunks = np.maximum(-(-n_probes // tiles.CHUNK_ROWS), 1)
            tile_id = _array_lookup(n_chunks.cumsum() - n_chunks, "host") + pmod(
                xxhash64("row"), _array_lookup(n_chunks, "host")
            )
            exploded = targets.join(
                rows.select("row", "key", "vector"), ["row"]
            ).withColumn("host", explode("hosts"))
            probe_rows = exploded.select("key", "vector", lit(-1), tile_id)

        # Replicate each cell to one tile per chunk of probe rows. The self-comparison runs only in the first tile.
        cell_tiles = sequence(
            _array_lookup(n_chunks.cumsum() - n_chunks, "cell"),
            _array_lookup(n_chunks.cumsum() - 1, "cell"),
        )
        cell_rows = rows.select(
            "key", "vector", posexplode(cell_tiles).alias("chunk", "tile")
        )

        def verify_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            cell, probe_block, is_first = _split_tile(batches)
            for block in [cell, probe_block] if is_first else [probe_block]:
                result = verify(block, cell)
                for table in [result] if isinstance(result, pa.Table) else result:
                    yield from table.to_batches()

        tiled_rows = cell_rows if probe_rows is None else cell_rows.union(probe_rows)
        return group_by_tile(tiled_rows, int(n_chunks.sum())).applyInArrow(
            verify_tile, schema
        )


def _split_tile(batches: Iterator[pa.RecordBatch]) -> tuple[pa.Table, pa.Table, bool]:
    """Return a tile's cell rows, its probe rows, and whether it is the cell's first tile. Retains no other copy."""
    cell_batches = []
    probe_batches = []
    is_first = False
    for batch in batches:
        vectors = batch.select(["key", "vector"])
        chunks = batch["chunk"].to_numpy()
        cell_batches.append(vectors.filter(chunks >= 0))
        probe_batches.append(vectors.filter(chunks < 0))
        is_first |= 0 in chunks
    return (
        *(
            pa.Table.from_batches(side).combine_chunks()
            for side in (cell_batches, probe_batches)
        ),
        is_first,
    )


def _pair_cell_groups(
    serialized_cells: DataFrame, n_cells: int, score_bytes: int
) -> GroupedData:
    """Assign cells to groups round-robin, and build one tile per group and one per pair of groups.

    Groups are as large as ``MAX_CELL_GROUP_BYTES`` allows, provided that leaves about two tiles per core. The same
    limit applies to the top-k scores held for a tile, which take ``score_bytes`` per cell.
    """
    max_cell_bytes = max(
        score_bytes, serialized_cells.agg(F.max(octet_length("packed"))).first()[0]
    )
    min_groups = math.isqrt(
        4 * serialized_cells.sparkSession.sparkContext.defaultParallelism
    )
    n_groups = max(
        math.ceil(n_cells / max(1, MAX_CELL_GROUP_BYTES // max_cell_bytes)),
        min(n_cells, min_groups),
    )
    tiled_cells = (
        serialized_cells.withColumn("team", col("block") % n_groups)
        .withColumn("partner", explode(sequence(lit(0), lit(n_groups - 1))))
        .withColumn(
            "tile",
            _triangular_number(greatest("team", "partner")) + least("team", "partner"),
        )
    )
    has_multiple_cells = col("team") + n_groups < n_cells
    cells_to_compare = tiled_cells.filter(
        (col("team") != col("partner")) | has_multiple_cells
    )
    return group_by_tile(cells_to_compare, math.comb(n_groups + 1, 2))


def _cell_sort_key() -> Column:
    """Build the sort key for range partitioning rows into cells: the two top-weighted terms, then the key's hash."""

    def find_term_by_weight(weight: Column) -> Column:
        index = (array_position("vector.values", weight) - 1).cast("int")
        return (
            coalesce(get("vector.indices", index), index, lit(0)).cast("long")
            % _TERM_VALUES
        )

    max_weight = array_max("vector.values")
    terms = find_term_by_weight(max_weight) * _TERM_VALUES + find_term_by_weight(
        array_max(array_remove("vector.values", max_weight))
    )
    return (terms * _HASH_VALUES + pmod(xxhash64("key"), lit(_HASH_VALUES))).cast(
        "double"
    )


def _with_summaries(rows: DataFrame, threshold: float) -> DataFrame:
    terms = coalesce(
        "vector.indices", transform("vector.values", lambda _, index: index)
    )
    ranks = bounds.frequency_ranks(_counts(rows.select(explode(terms))))

    @arrow_udf(postings.SUMMARY_TYPE)
    def summarise(vectors: pa.Array) -> pa.Array:
        return postings.summarise(vectors, ranks, threshold)

    return rows.withColumn("summary", summarise("vector"))


def _find_cell_probes(rows: DataFrame, n_rows: int, threshold: float) -> DataFrame:
    """Self-join each posting list to find the cells a row must probe. Long lists are compared once per block pair."""
    posting_columns = ["row", "cell", "summary.filled_bands", "summary.band_lengths"]
    postings_df = rows.select(*posting_columns, inline("summary.terms"))
    list_sizes = _counts(postings_df.select("term"))
    # At a low threshold, posting lists yield more pairs than a cross join. A single list of all rows is then cheaper.
    if np.linalg.norm(list_sizes) > n_rows:
        postings_df = rows.select(posting_columns).withColumns(
            {"term": lit(0), "weight": lit(0.0), "residual": lit(1.0)}
        )
        list_sizes = np.array([n_rows])
    n_blocks = -(-list_sizes // tiles.BLOCK_ROWS)
    n_tiles = n_blocks * (n_blocks + 1) // 2
    tile_offset = _triangular_number(greatest("block", "partner")) + least(
        "block", "partner"
    )
    tiled_postings = (
        postings_df.withColumn(
            "block", pmod(xxhash64("row"), _array_lookup(n_blocks, "term"))
        )
        .withColumn(
            "partner", explode(sequence(lit(0), _array_lookup(n_blocks, "term") - 1))
        )
        .withColumn(
            "tile", _array_lookup(n_tiles.cumsum() - n_tiles, "term") + tile_offset
        )
        .withColumn("side", col("block") - col("partner"))
        .drop("term", "block", "partner")
    )

    def find_probes(tile: pa.Table) -> pa.Table:
        sides = tile["side"].to_numpy()
        left, right = (
            (tile.filter(sides < 0), tile.filter(sides > 0))
            if sides.any()
            else (tile, tile)
        )
        return postings.find_candidate_cells(left, right, threshold)

    # Most posting lists are short, so batch tiles to give each task the equivalent of about four full tiles.
    tiles_per_task = max(
        1, int(8 * tiles.BLOCK_ROWS * n_tiles.sum() / max(1, list_sizes @ n_blocks))
    )
    return group_by_tile(
        tiled_postings, int(n_tiles.sum()), tiles_per_task
    ).applyInArrow(find_probes, "row long, host long")


def _counts(df: DataFrame, min_length: int = 1) -> np.ndarray:
    """Count each value of a single-column DataFrame. Values are term or cell ids, so the result is small to collect."""
    counts = dict(df.groupBy(df.columns).count().collect())
    return np.array(
        [
            counts.get(value, 0)
            for value in range(max(max(counts, default=0) + 1, min_length))
        ]
    )


def _array_lookup(values: np.ndarray, index_column: str) -> Column:
    return get(
        collection_literal(values.tolist(), "array<bigint>"),
        col(index_column).cast("int"),
    )


def _triangular_number(n: Column) -> Column:
    return shiftright(n * (n + 1), 1)


def _serialize_block(block: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(
        sink, block.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")
    ) as writer:
        writer.write_table(block)
    return sink.getvalue().to_pybytes()


def _deserialize_block(payload: pa.BinaryScalar) -> pa.Table:
    return pa.ipc.open_stream(payload.as_buffer()).read_all()

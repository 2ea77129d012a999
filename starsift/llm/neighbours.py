"""Approximate nearest neighbour search using stable projections and a kd-tree (SRS; Sun et al., VLDB 2014).

Vectors are projected onto a few random Gaussian directions, so the ratio of squared projected distance to squared
original distance is chi-square distributed. A query visits the leaves of a kd-tree over the projections, nearest
first, and scores each candidate exactly on the original vectors. It terminates early once the next leaf is so far
away that, under that distribution, any better neighbour would very likely have been found already.

The top levels of the kd-tree partition the projections into *cells*, and each cell's subtree is built once, in a
task. A query searches its home cell first. The k-th best score there becomes its minimum score (the ``floor``
column), and the query is then routed only to cells that the same test cannot prune at that score: first to the
nearest few, which may raise the minimum score, and then to the rest.

Pruning effectiveness depends on the data. When a vector's neighbours are much closer than other vectors, few cells
are visited and few candidates scored. When all vectors are roughly equidistant, no projection separates them,
and the search degrades to a nearly exhaustive blockwise scan.
"""

from __future__ import annotations

import io
import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    desc,
    exists,
    explode,
    forall,
    get,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from starsift.functions.bounds import CounterCallback, no_tally
from starsift.functions.columns import collection_literal
from starsift.operators.joins import LookupTable
from starsift.operators.ordering import top_k_per_group
from starsift.runtime import group_by_tile, materialize

LEAF_POINTS = 128
QUERIES_PER_BATCH = 1024
PAIRS_PER_BATCH = 128
# Approximate number of projections sampled per cell to fit the cell boundaries.
SAMPLE_ROWS_PER_CELL = 128
# Number of nearest cells to probe before the rest, since a query near a boundary may have neighbours across it.
NEAR_CELLS = 4
# If more than this fraction of a leaf's points are candidates, one matrix product is faster than scoring each pair.
DENSE_FRACTION = 1 / 8

_ROUNDING_TOLERANCE = 1e-9
_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


def chi_square_quantile(probability: float, dof: int) -> float:
    """Return the chi-square quantile for ``dof`` degrees of freedom, by bisection on the CDF's power series."""
    low, high = 0.0, 10.0 * dof + 100
    for _ in range(50):
        middle = (low + high) / 2
        shapes = (dof / 2 + term for term in range(int(middle) + 100))
        cdf = sum(
            math.exp(shape * math.log(middle / 2) - middle / 2 - math.lgamma(shape + 1))
            for shape in shapes
        )
        low, high = (middle, high) if cdf < probability else (low, middle)
    return high


def _random_projection_matrix(dim: int, n_projections: int, seed: int) -> np.ndarray:
    """Return a Gaussian projection matrix for ``dim`` dimensions plus one extra, identical in every task."""
    return np.random.default_rng(seed).standard_normal((dim + 1, n_projections))


def _squared_search_radius(
    min_scores: np.ndarray,
    norms: np.ndarray,
    radius: np.ndarray | float,
    quantile: float,
) -> np.ndarray:
    """Return the squared projected distance beyond which a vector is unlikely to reach the minimum score."""
    return quantile * (2 - 2 * min_scores / norms / radius) + _ROUNDING_TOLERANCE


@dataclass(frozen=True)
class ProjectionIndex:
    """Index for one shard: its vectors sorted by id, their projections, and the row indices of each kd-tree leaf.

    An extra coordinate maps all vectors onto a sphere, where maximum inner product equals minimum distance.
    """

    ids: np.ndarray
    vectors: np.ndarray
    radius: float
    directions: np.ndarray
    points: np.ndarray
    leaves: list[np.ndarray]

    @classmethod
    def build(
        cls,
        ids: np.ndarray,
        vectors: np.ndarray,
        n_projections: int,
        seed: int,
        leaves: list[np.ndarray] | None = None,
    ) -> ProjectionIndex:
        norms = np.linalg.norm(vectors, axis=1)
        radius = norms.max()
        directions = _random_projection_matrix(vectors.shape[1], n_projections, seed)
        points = (
            np.column_stack([vectors / radius, np.sqrt(1 - (norms / radius) ** 2)])
            @ directions
        )
        return cls(
            ids,
            vectors,
            radius,
            directions,
            points,
            leaves or _split_into_leaves(points),
        )

    def pack(self) -> bytes:
        """Serialize the ids, vectors (as float32 if lossless) and leaves. ``unpack`` recomputes the projections."""
        vectors_f32 = self.vectors.astype(np.float32)
        buffer = io.BytesIO()
        vectors = (
            vectors_f32 if np.array_equal(vectors_f32, self.vectors) else self.vectors
        )
        rows = np.concatenate(self.leaves, dtype=np.int32)
        ends = np.cumsum([len(leaf) for leaf in self.leaves])
        np.savez(buffer, ids=self.ids, vectors=vectors, rows=rows, ends=ends)
        return buffer.getvalue()

    @classmethod
    def unpack(cls, packed: bytes, n_projections: int, seed: int) -> ProjectionIndex:
        arrays = np.load(io.BytesIO(packed))
        leaves = np.split(arrays["rows"], arrays["ends"][:-1])
        return cls.build(
            arrays["ids"],
            arrays["vectors"].astype(np.float64),
            n_projections,
            seed,
            leaves,
        )

    def search(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        k: int,
        quantile: float,
        min_scores: np.ndarray | float = -np.inf,
        tally: CounterCallback = no_tally,
    ) -> pa.Table:
        """Return each query's approximate top ``k`` (query_id, vec_id, score) rows at or above its minimum score."""
        norms = np.linalg.norm(queries, axis=1)
        projections = queries / norms[:, None] @ self.directions[:-1]
        boxes = (
            (self.points[rows].min(axis=0), self.points[rows].max(axis=0))
            for rows in self.leaves
        )
        leaf_distances = np.array(
            [((projections - projections.clip(*box)) ** 2).sum(axis=1) for box in boxes]
        )
        leaf_ranks = leaf_distances.argsort(axis=0, kind="stable").argsort(axis=0)

        best_rows = np.full((len(queries), k), len(self.ids))
        best_scores = np.full((k, len(queries)), min_scores).T
        # Process all queries together, doubling the number of leaves probed in each round.
        for start_rank, end_rank in pairwise(
            [0, *(2**power for power in range(len(self.leaves).bit_length() + 1))]
        ):
            kth_row = best_rows[:, -1]
            kth_score = best_scores[:, -1]
            max_distances = _squared_search_radius(
                kth_score, norms, self.radius, quantile
            )
            probe_mask = (
                (leaf_ranks >= start_rank)
                & (leaf_ranks < end_rank)
                & (leaf_distances <= max_distances)
            )
            if not probe_mask.any():
                break
            matches = [
                (
                    np.repeat(np.arange(len(queries)), k),
                    best_rows.ravel(),
                    best_scores.ravel(),
                )
            ]
            for leaf, active_idx in zip(self.leaves, map(np.flatnonzero, probe_mask)):
                query_pts = projections[active_idx]
                leaf_pts = self.points[leaf]
                distances = (
                    (query_pts**2).sum(axis=1)[:, None]
                    + (leaf_pts**2).sum(axis=1)
                    - 2 * query_pts @ leaf_pts.T
                )
                is_candidate = distances <= max_distances[active_idx, None]
                has_candidates = is_candidate.any(axis=1)
                active_idx = active_idx[has_candidates]
                is_candidate = is_candidate[has_candidates]
                if (
                    n_pairs := np.count_nonzero(is_candidate)
                ) > DENSE_FRACTION * is_candidate.size:
                    # Use one matrix product to drop candidates below the k-th score, allowing for rounding error.
                    thresholds = (
                        kth_score[active_idx]
                        - _ROUNDING_TOLERANCE * norms[active_idx] * self.radius
                    )
                    is_candidate &= (
                        queries[active_idx] @ self.vectors[leaf].T
                        >= thresholds[:, None]
                    )
                    n_pairs = is_candidate.size
                tally(int(n_pairs))
                query_idx, rows = np.nonzero(is_candidate)
                query_idx, rows = active_idx[query_idx], leaf[rows]
                scores = self._verify(queries, query_idx, rows)
                thresholds = kth_score[query_idx]
                accepted = np.flatnonzero(
                    (scores > thresholds)
                    | (scores == thresholds) & (rows < kth_row[query_idx])
                )
                accepted = accepted[
                    self.ids[rows[accepted]] != query_ids[query_idx[accepted]]
                ]
                matches.append((query_idx[accepted], rows[accepted], scores[accepted]))
            query_idx, rows, scores = map(np.concatenate, zip(*matches))
            order = np.lexsort((rows, -scores, query_idx))
            top_k_idx = order[
                np.searchsorted(query_idx[order], np.arange(len(queries)))[:, None]
                + np.arange(k)
            ]
            best_rows = rows[top_k_idx]
            best_scores = scores[top_k_idx]

        query_idx, ranks = np.nonzero(best_rows < len(self.ids))
        vec_ids = self.ids[best_rows[query_idx, ranks]]
        return pa.table(
            {
                "query_id": query_ids[query_idx],
                "vec_id": vec_ids,
                "score": best_scores[query_idx, ranks],
            }
        )

    def _verify(
        self, queries: np.ndarray, query_idx: np.ndarray, rows: np.ndarray
    ) -> np.ndarray:
        """Compute each pair's inner product with a fixed summation order, so identical vectors tie exactly."""
        scores = np.empty(len(rows))
        for start in range(0, len(rows), PAIRS_PER_BATCH):
            batch = slice(start, start + PAIRS_PER_BATCH)
            scores[batch] = np.vecdot(
                queries.take(query_idx[batch], axis=0),
                self.vectors.take(rows[batch], axis=0),
            )
        return scores


def _split_into_leaves(points: np.ndarray) -> list[np.ndarray]:
    leaves, nodes = [], [np.arange(len(points))]
    while nodes:
        rows = nodes.pop()
        if len(rows) <= LEAF_POINTS:
            leaves.append(rows)
        else:
            split_axis = np.ptp(points[rows], axis=0).argmax()
            nodes += np.array_split(
                rows[np.argsort(points[rows, split_axis], kind="stable")], 2
            )
    return leaves


@dataclass(frozen=True)
class CellTree:
    """Top levels of the kd-tree in 1-based heap layout: node ``n`` routes points above its split to ``2n + 1``."""

    axes: np.ndarray
    cuts: np.ndarray

    @classmethod
    def fit(cls, points: np.ndarray, depth: int) -> CellTree:
        """Fit ``depth`` levels to a sample from ``_places``, splitting at the median of the highest-variance axis."""
        axes = np.zeros(2**depth, np.int64)
        splits = np.zeros(2**depth)
        points_by_node = {1: points}
        for node in range(1, 2**depth):
            if len(node_points := points_by_node.pop(node)):
                axes[node] = node_points.std(axis=0).argmax()
                splits[node] = np.median(node_points[:, axes[node]])
            is_above = node_points[:, axes[node]] > splits[node]
            points_by_node |= {
                2 * node: node_points[~is_above],
                2 * node + 1: node_points[is_above],
            }
        return cls(axes, splits)

    @property
    def n_cells(self) -> int:
        return len(self.cuts)

    def cells(self, points: np.ndarray) -> np.ndarray:
        nodes = np.ones(len(points), np.int64)
        for _ in range(self.n_cells.bit_length() - 1):
            nodes = 2 * nodes + (
                points[np.arange(len(points)), self.axes[nodes]] > self.cuts[nodes]
            )
        return nodes - self.n_cells


@dataclass(frozen=True)
class CellBoxes:
    """Bounding box of the projections and maximum vector norm for each non-empty cell."""

    cells: np.ndarray
    radii: np.ndarray
    lows: np.ndarray
    highs: np.ndarray

    @classmethod
    def of(cls, shards: DataFrame, n_projections: int) -> CellBoxes:
        bounds = (
            array(*(agg_fn(col(name)[axis]) for axis in range(n_projections))).alias(
                name
            )
            for name, agg_fn in (("low", F.min), ("high", F.max))
        )
        boxes = (
            shards.groupBy("cell")
            .agg(F.max("radius").alias("radius"), *bounds)
            .toArrow()
        )
        lows, highs = (
            _lists_to_matrix(boxes[name], n_projections) for name in ("low", "high")
        )
        return cls(boxes["cell"].to_numpy(), boxes["radius"].to_numpy(), lows, highs)

    def in_reach(
        self,
        projections: np.ndarray,
        norms: np.ndarray,
        min_scores: np.ndarray,
        quantile: float,
        ranks: slice,
    ) -> pa.ListArray:
        """Return, for each query, the cells at the given distance ``ranks`` that lie within its search radius.

        A negative minimum score disables pruning.
        """
        distances = np.zeros((len(projections), len(self.cells)))
        for coords, low, high in zip(
            projections.T[:, :, None], self.lows.T, self.highs.T
        ):
            distances += (coords - coords.clip(low, high)) ** 2
        max_distances = _squared_search_radius(
            np.where(min_scores < 0, -np.inf, min_scores)[:, None],
            norms[:, None],
            self.radii,
            quantile,
        )
        box_idx = distances.argsort(kind="stable")[:, ranks]
        query_idx, rank_idx = np.nonzero(
            np.take_along_axis(distances <= max_distances, box_idx, axis=1)
        )
        offsets = np.searchsorted(query_idx, np.arange(len(projections) + 1))
        return pa.ListArray.from_arrays(
            offsets, self.cells[box_idx[query_idx, rank_idx]]
        )


@dataclass(frozen=True)
class NeighbourIndex:
    """Distributed kd-tree over a whole table, built once and reusable across searches.

    The top levels and cell bounding boxes are held in memory. ``shards`` stores one serialized tree per
    (cell, shard, width).
    """

    top: CellTree
    boxes: CellBoxes
    shards: DataFrame
    shards_per_cell: int
    n_projections: int
    seed: int

    @classmethod
    def build(
        cls,
        candidates: DataFrame,
        n_projections: int = 12,
        shard_rows: int = 16_384,
        max_cells: int = 4096,
        seed: int = 42,
    ) -> NeighbourIndex:
        """Index all valid (vec_id, embedding) rows, in shards of up to roughly ``shard_rows`` rows.

        Sampling is only used to fit the cell boundaries, with about ``SAMPLE_ROWS_PER_CELL`` rows per cell.
        If the table needs more than ``max_cells`` cells, each cell is split into multiple shards instead.
        """
        vectors = _deduplicate_vectors(candidates)
        n_rows = max(1, vectors.count())
        depth = min(
            (math.ceil(n_rows / shard_rows) - 1).bit_length(),
            max_cells.bit_length() - 1,
        )
        shards_per_cell = math.ceil(n_rows / 2**depth / shard_rows)
        cell_tree = CellTree.fit(
            _sample_projections(vectors, n_rows, depth, n_projections, seed), depth
        )

        @arrow_udf("long")
        def find_cell(ids: pa.Array, embeddings: pa.Array) -> pa.Array:
            return pa.array(
                cell_tree.cells(_places(ids, embeddings, n_projections, seed))
            )

        def build_shard(tile: pa.Table) -> pa.Table:
            cell, shard = divmod(tile["tile"][0].as_py(), shards_per_cell)
            trees = []
            for dim, row_idx in _group_by_dimension(
                (tile := tile.sort_by("vec_id"))["embedding"]
            ):
                tree = ProjectionIndex.build(
                    *_to_ids_and_matrix(tile.take(row_idx)), n_projections, seed
                )
                box = {
                    "radius": tree.radius,
                    "low": tree.points.min(axis=0),
                    "high": tree.points.max(axis=0),
                }
                trees.append(
                    {
                        "cell": cell,
                        "shard": shard,
                        "width": dim,
                        **box,
                        "packed": tree.pack(),
                    }
                )
            return pa.Table.from_pylist(trees)

        tiled = vectors.withColumn(
            "tile",
            find_cell("vec_id", "embedding") * shards_per_cell
            + _shard_id(shards_per_cell),
        )
        shard_trees = group_by_tile(
            tiled, cell_tree.n_cells * shards_per_cell
        ).applyInArrow(
            build_shard,
            "cell long, shard long, width long, radius double, low array<double>, high array<double>, packed binary",
        )
        shards = materialize(shard_trees)
        return cls(
            cell_tree,
            CellBoxes.of(shards, n_projections),
            shards,
            shards_per_cell,
            n_projections,
            seed,
        )

    def search(
        self,
        queries: DataFrame,
        k: int = 20,
        confidence: float = 0.98,
        block_rows: int = 16_384,
        tally: CounterCallback = no_tally,
    ) -> DataFrame:
        """Return the ``nearest_neighbours`` of ``queries``. A task handles about ``block_rows`` queries at a time."""
        cell_tree = self.top
        n_projections = self.n_projections
        seed = self.seed
        quantile = chi_square_quantile(confidence, n_projections)

        @arrow_udf("long")
        def find_home_cell(ids: pa.Array, embeddings: pa.Array) -> pa.Array:
            points = _places(ids, embeddings, n_projections, seed)
            # Start with the highest-norm vectors, which give the largest inner products regardless of query norm.
            points[:, -1] = np.inf
            return pa.array(cell_tree.cells(points))

        home_columns = {
            "cell": find_home_cell("vec_id", "embedding"),
            "shard": _shard_id(self.shards_per_cell),
        }
        assigned_queries = materialize(
            _deduplicate_vectors(queries).withColumns(home_columns)
        )
        matches = self._visit(
            assigned_queries.withColumn("floor", lit(-math.inf)),
            k,
            quantile,
            block_rows,
            tally,
        )
        for ranks in (slice(0, NEAR_CELLS), slice(NEAR_CELLS, None)):
            if cell_tree.n_cells * self.shards_per_cell > 1 and ranks.start < len(
                self.boxes.cells
            ):
                matches = materialize(_rank_top_k(matches, k))
                min_scores = (
                    matches.filter(col("rank") == k)
                    .select("query_id", "score")
                    .toDF("vec_id", "floor")
                )
                probes = self._route(
                    assigned_queries.join(min_scores, "vec_id", "left"), quantile, ranks
                )
                matches = matches.drop("rank").union(
                    self._visit(probes, k, quantile, block_rows, tally)
                )
        return _rank_top_k(matches, k)

    def _route(
        self, queries_with_min_score: DataFrame, quantile: float, ranks: slice
    ) -> DataFrame:
        """Fan out each query to every unpruned (cell, shard) at the given ``ranks``, excluding its home shard."""
        boxes = self.boxes
        n_projections = self.n_projections
        seed = self.seed

        def add_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for chunk in pa.table(batch).to_batches(QUERIES_PER_BATCH):
                    projections, norms = _project(
                        chunk["embedding"], n_projections, seed
                    )
                    cells = boxes.in_reach(
                        projections, norms, chunk["floor"].to_numpy(), quantile, ranks
                    )
                    yield chunk.append_column("cells", cells)

        min_score = coalesce("floor", lit(-math.inf)).alias("floor")
        queries = queries_with_min_score.select(
            "vec_id", "embedding", min_score, struct("cell", "shard").alias("home")
        )
        return (
            queries.mapInArrow(
                add_cells, f"{queries.schema.toDDL()}, cells array<long>"
            )
            .withColumn("cell", explode("cells"))
            .withColumn(
                "shard",
                explode(sequence(lit(0).cast("long"), lit(self.shards_per_cell - 1))),
            )
            .filter(struct("cell", "shard") != col("home"))
        )

    def _visit(
        self,
        probes: DataFrame,
        k: int,
        quantile: float,
        block_rows: int,
        tally: CounterCallback,
    ) -> DataFrame:
        """Search the (cell, shard) of each query in ``probes``, replicating each shard once per query block."""
        n_projections = self.n_projections
        seed = self.seed
        n_probes = dict(probes.groupBy("cell").count().collect())
        probes_per_shard = (
            np.array([n_probes.get(cell, 0) for cell in range(self.top.n_cells)])
            / self.shards_per_cell
        )
        block_counts = np.ceil(probes_per_shard / block_rows).astype(np.int64)
        n_blocks, first_block = (
            get(
                collection_literal(values.tolist(), "array<long>"),
                col("cell").cast("int"),
            )
            for values in (block_counts, block_counts.cumsum() - block_counts)
        )

        def get_tile_id(block: Column) -> Column:
            return ((first_block + block) * self.shards_per_cell + col("shard")).alias(
                "tile"
            )

        def search_tile(tile: pa.Table) -> pa.Table:
            matches = [_RESULT_SCHEMA.empty_table()]
            trees = tile.filter(tile["packed"].is_valid())
            for dim, packed in zip(trees["width"].to_pylist(), trees["packed"]):
                tree = ProjectionIndex.unpack(packed.as_py(), n_projections, seed)
                queries = tile.filter(
                    pc.equal(pc.list_value_length(tile["embedding"]), dim)
                ).sort_by("vec_id")
                for start in range(0, len(queries), QUERIES_PER_BATCH):
                    batch = queries.slice(start, QUERIES_PER_BATCH)
                    matches.append(
                        tree.search(
                            *_to_ids_and_matrix(batch),
                            k,
                            quantile,
                            batch["floor"].to_numpy(),
                            tally,
                        )
                    )
            return pa.concat_tables(matches)

        query_rows = probes.select(
            "vec_id",
            "embedding",
            "floor",
            get_tile_id(pmod(F.hash("vec_id"), n_blocks)),
        )
        replicas = self.shards.filter(n_blocks > 0).withColumn(
            "block", explode(sequence(lit(0), n_blocks - 1))
        )
        index_rows = replicas.select("width", "packed", get_tile_id(col("block")))
        n_tiles = int(block_counts.sum()) * self.shards_per_cell
        tiles = group_by_tile(
            query_rows.unionByName(index_rows, allowMissingColumns=True), n_tiles
        )
        return tiles.applyInArrow(
            search_tile, "query_id long, vec_id long, score double"
        )


def nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 20,
    confidence: float = 0.98,
    n_projections: int = 12,
    shard_rows: int = 16_384,
    block_rows: int = 16_384,
    seed: int = 42,
    tally: CounterCallback = no_tally,
) -> DataFrame:
    """Find the approximate top ``k`` candidates by inner product for each query, excluding the query's own id.

    Both inputs need ``vec_id`` and ``embedding`` columns; other columns are ignored. Each true neighbour is found
    with probability at least ``confidence``. Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and the exact
    ``score``. Ties are broken by ascending ``vec_id``, and with ``k`` or fewer candidates all are returned. The
    ``tally`` callback, such as an accumulator's ``add``, receives the number of full-dimensional vector pairs scored.

    Rows are dropped if the id or vector is null, or if the vector is all zeros or contains a null, NaN or infinity.
    Rows are deduplicated by id, keeping the vector that sorts first. Only vectors of equal dimension are compared.
    If either input is empty, the result is empty.
    """
    index = NeighbourIndex.build(candidates, n_projections, shard_rows, seed=seed)
    return index.search(queries, k, confidence, block_rows, tally)


def _rank_top_k(matches: DataFrame, k: int) -> DataFrame:
    top_k = top_k_per_group(matches, ["query_id"], [desc("score"), "vec_id"], k)
    return top_k.select("query_id", "rank", "vec_id", "score")


def _deduplicate_vectors(vectors: DataFrame) -> DataFrame:
    """Return one valid (vec_id, embedding) row per id. Embeddings are only shuffled for duplicate ids."""
    is_finite = forall(
        "embedding", lambda value: value.isNotNull() & (F.abs(value) < math.inf)
    )
    is_valid = (
        col("vec_id").isNotNull()
        & is_finite
        & exists("embedding", lambda value: value != 0)
    )
    vectors = vectors.select(col("vec_id").cast("long"), "embedding")
    valid = vectors.filter(is_valid)
    duplicate_ids = LookupTable(vectors.groupBy("vec_id").count().filter("count > 1"))
    if duplicate_ids.n_rows == 0:
        return valid
    deduplicated = (
        duplicate_ids.join(valid, ["vec_id"], "left_semi")
        .groupBy("vec_id")
        .agg(F.min("embedding"))
    )
    return duplicate_ids.join(valid, ["vec_id"], "left_anti").union(deduplicated)


def _shard_id(shards_per_cell: int) -> Column:
    return pmod(xxhash64("vec_id"), lit(shards_per_cell))


def _sample_projections(
    vectors: DataFrame, n_rows: int, depth: int, n_projections: int, seed: int
) -> np.ndarray:
    if depth == 0:
        return np.empty((0, n_projections + 1))

    @arrow_udf("array<double>")
    def compute_coordinates(ids: pa.Array, embeddings: pa.Array) -> pa.Array:
        return pa.array(
            list(_places(ids, embeddings, n_projections, seed)), pa.list_(pa.float64())
        )

    stride = math.ceil(n_rows / 2**depth / SAMPLE_ROWS_PER_CELL)
    sample = vectors.filter(pmod(xxhash64("vec_id", lit(seed)), lit(stride)) == 0)
    return _lists_to_matrix(
        sample.select(compute_coordinates("vec_id", "embedding")).toArrow()[0],
        n_projections + 1,
    )


def _places(
    ids: pa.Array, embeddings: pa.Array, n_projections: int, seed: int
) -> np.ndarray:
    """Return the coordinates ``CellTree`` splits on: each vector's projected direction, then its scaled log norm.

    A small jitter derived only from the id lets large groups of duplicate vectors be split across cells.
    """
    projections, norms = _project(embeddings, n_projections, seed)
    jitter = ids.to_numpy().view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) / 2.0**80
    return (
        np.column_stack([projections, np.log(norms) * math.sqrt(n_projections)])
        + jitter[:, None]
    )


def _project(
    embeddings: pa.Array, n_projections: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the unit-vector projections and the norms. Neither depends on batching, so reruns are deterministic."""
    projections = np.empty((len(embeddings), n_projections))
    norms = np.empty(len(embeddings))
    for dim, row_idx in _group_by_dimension(embeddings):
        vectors = _lists_to_matrix(embeddings.take(row_idx), dim)
        directions = _random_projection_matrix(dim, n_projections, seed)[:-1]
        norms[row_idx] = np.linalg.norm(vectors, axis=1)
        projections[row_idx] = (
            np.vecdot(vectors[:, None], directions.T.copy()) / norms[row_idx, None]
        )
    return projections, norms


def _group_by_dimension(
    embeddings: pa.Array | pa.ChunkedArray,
) -> Iterator[tuple[int, np.ndarray]]:
    dims = pc.list_value_length(embeddings).to_numpy()
    return ((int(dim), np.flatnonzero(dims == dim)) for dim in np.unique(dims))


def _lists_to_matrix(lists: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy().astype(np.float64).reshape(len(lists), dim)


def _to_ids_and_matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return table["vec_id"].to_numpy(), _lists_to_matrix(table["embedding"], -1)


def search_embeddings(
    spark: SparkSession, data_dir: str, k: int = 20, query_every: int = 20
) -> DataFrame:
    """Search all embeddings for the nearest neighbours of those whose id is divisible by ``query_every``."""
    embeddings = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return nearest_neighbours(
        embeddings.filter(col("vec_id") % query_every == 0), embeddings, k
    )

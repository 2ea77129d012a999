"""Near-duplicate detection using SimHash (Charikar, 2002) with deletion-variant signatures.

If two fingerprints within Hamming distance ``d`` are split into ``d // 2 + 1`` segments, some segment differs by at
most one bit. They therefore share a *signature*: that segment with one bit masked out. This needs fewer segments than
exact matching, so they are longer and more selective. Fingerprints are joined on their signatures, candidate pairs
are verified by full Hamming distance, and the connected components form the duplicate groups.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_count,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    explode,
    format_string,
    getbit,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
    xxhash64,
)

from starsift.functions.graphs import links_to_roots, merge_components
from starsift.llm.batches import iter_blocks, split_words, utf8_bytes
from starsift.operators.components import connected_components
from starsift.operators.joins import LookupTable, join_lookup
from starsift.runtime import materialize

HASH_SEED = 42
# A signature with more candidate pairs than this is a hot key, and is compared in tiles of bounded size.
MAX_JOINED_PAIRS = 64
TILE_SIDE = 1024
# Each 8-byte fingerprint explodes into 64 signatures, so partitions sized by input bytes would be far too large.
FINGERPRINTS_PER_TASK = 10_000


def simhash(text: Column, shingle_words: int = 4) -> Column:
    """Compute a text's 64-bit fingerprint from the bits set in over half of its shingles' XXH64 hashes.

    Only ASCII letters are lowercased. A text with fewer than ``shingle_words`` words forms a single shingle, and
    null or blank texts have fingerprint 0.
    """

    @arrow_udf("long")
    def compute_fingerprints(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_blocks(batches):
            words = split_words(pc.ascii_lower(texts))
            offsets = words.offsets.to_numpy()
            rows = words.value_parent_indices().to_numpy()
            starts = np.arange(len(rows))
            text_end = offsets[rows + 1]
            is_shingle_start = (starts + shingle_words <= text_end) | (
                starts == offsets[rows]
            )
            starts, ends = (
                starts[is_shingle_start],
                np.minimum(starts + shingle_words, text_end)[is_shingle_start],
            )

            buffer, byte_offsets = utf8_bytes(
                pc.binary_join_element_wise(words.values, "", " ")
            )
            buffer, digest = buffer.tobytes(), xxhash.xxh64_intdigest
            byte_spans = zip(
                byte_offsets[starts].tolist(), (byte_offsets[ends] - 1).tolist()
            )
            hashes = np.array(
                [digest(buffer[start:end], HASH_SEED) for start, end in byte_spans],
                "<u8",
            )

            bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(
                -1, 64
            )
            text_spans = pairwise(np.searchsorted(starts, offsets).tolist())
            majorities = [
                2 * bits[start:end].sum(axis=0, dtype=np.uint32) > end - start
                for start, end in text_spans
            ]
            yield pa.array(np.packbits(majorities, bitorder="little").view("<i8"))

    return compute_fingerprints(text)


def _segment_signatures(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return (key, open_bit, rest, is_left, is_right) per fingerprint bit; ``rest`` is its segment with it masked out.

    Segments that differ in one bit match on that bit's signature, with the 0 on the left of the join and the 1 on the
    right. Equal segments would match on every bit, so only a segment's first bit puts all fingerprints on both sides.
    """
    n_segments = max_distance // 2 + 1
    boundaries = [64 * segment // n_segments for segment in range(n_segments + 1)]
    masks = [
        (2**end - 2**start) ^ 2**bit
        for start, end in pairwise(boundaries)
        for bit in range(start, end)
    ]
    masks = lit(np.array(masks, np.uint64).view(np.int64))
    is_first = col("open_bit").isin(boundaries)
    is_set = getbit("key", col("open_bit")) == 1
    return fingerprints.select(
        "key", posexplode(masks).alias("open_bit", "mask")
    ).select(
        "key",
        "open_bit",
        col("key").bitwiseAND(col("mask")).alias("rest"),
        (is_first | ~is_set).alias("is_left"),
        (is_first | is_set).alias("is_right"),
    )


def link_fingerprints(
    fingerprints: DataFrame,
    max_distance: int,
    max_joined_pairs: int = MAX_JOINED_PAIRS,
    tile_side: int = TILE_SIDE,
) -> DataFrame:
    """Return (key, neighbour) edges between the distinct fingerprints in ``key``.

    The edges form the same connected components as the graph of all pairs within ``max_distance`` bits.
    """
    join_keys = ["open_bit", "rest"]
    n_partitions = fingerprints.count() // FINGERPRINTS_PER_TASK + 1
    signatures = _segment_signatures(
        fingerprints.repartition(n_partitions), max_distance
    )
    hot_keys = LookupTable(
        signatures.groupBy(join_keys)
        .agg(count_if("is_left").alias("n_left"), count_if("is_right").alias("n_right"))
        .filter(col("n_left").cast("double") * col("n_right") > max_joined_pairs)
    )
    left = signatures.filter(col("is_left")).select(*join_keys, "key")
    right = signatures.filter(col("is_right")).select(
        *join_keys, col("key").alias("neighbour")
    )
    hamming_distance = bit_count(col("key").bitwiseXOR(col("neighbour")))
    regular_edges = (
        hot_keys.join(left, join_keys, "anti")
        .join(hot_keys.join(right, join_keys, "anti").hint("merge"), join_keys)
        .filter(hamming_distance.between(1, max_distance))
        .select("key", "neighbour")
    )

    def salt_side(df: DataFrame, column: str, side: str, other_side: str) -> DataFrame:
        """Salt one side of each hot key into bounded slices, replicated for every slice of the other side."""
        salt = pmod(xxhash64(column), ceil(col(f"n_{side}") / tile_side))
        other_salts = sequence(lit(0), ceil(col(f"n_{other_side}") / tile_side) - 1)
        return (
            hot_keys.join(df, join_keys)
            .groupBy(*join_keys, f"n_{other_side}", salt.alias(f"{side}_slice"))
            .agg(collect_list(column).alias(side))
            .withColumn(f"{other_side}_slice", explode(other_salts))
        )

    def build_spanning_edges(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Verify distances within each tile and emit one edge per fingerprint instead of every matching pair."""
        for batch in batches:
            keys = np.union1d(batch["left"].flatten(), batch["right"].flatten())
            roots = np.arange(len(keys))
            for tile in zip(batch["left"], batch["right"]):
                left_idx, right_idx = (
                    np.searchsorted(keys, side.values) for side in tile
                )
                is_match = (
                    np.bitwise_count(
                        (keys[left_idx, None] ^ keys[right_idx]).view(np.uint64)
                    )
                    <= max_distance
                )
                rows, columns = np.nonzero(
                    is_match & (roots[left_idx, None] != roots[right_idx])
                )
                roots = merge_components(roots, left_idx[rows], right_idx[columns])
            yield from links_to_roots(pa.chunked_array([keys]), roots).to_batches()

    hot_key_edges = (
        salt_side(left, "key", "left", "right")
        .join(
            salt_side(right, "neighbour", "right", "left").hint("merge"),
            [*join_keys, "left_slice", "right_slice"],
        )
        .select("left", "right")
        .mapInArrow(build_spanning_edges, "key long, neighbour long")
    )
    return regular_edges.unionByName(hot_key_edges)


def group_near_duplicates(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Group documents into connected components, linking fingerprints that differ by at most ``max_distance`` bits.

    Returns one row per input row: ``doc_id``, ``text_hash``, ``fingerprint`` and ``component_id``, the smallest
    ``doc_id`` in its group. Null and blank texts have fingerprint 0 and are grouped normally. Rows with a null
    ``doc_id`` are included, and ``component_id`` is null only if every id in the group is null. Texts are never
    truncated, other columns are ignored, and empty input returns an empty result.
    """
    return _assign_components(documents, shingle_words, max_distance).drop("root")


def _assign_components(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    fingerprint = simhash(col("text"), shingle_words).alias("fingerprint")
    hashed = materialize(
        documents.select("doc_id", xxhash64("text").alias("text_hash"), fingerprint)
    )
    # Deduplicate by fingerprint so that all copies of a text become a single vertex.
    vertices = materialize(
        hashed.groupBy(col("fingerprint").alias("key")).agg(
            F.min("doc_id").alias("first_id")
        )
    )
    members = materialize(
        connected_components(vertices, link_fingerprints(vertices, max_distance))
    )
    min_ids = members.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = join_lookup(members, min_ids, ["root"]).select(
        col("key").alias("fingerprint"), "root", "component_id"
    )
    return join_lookup(hashed, groups, ["fingerprint"]).select(
        *hashed.columns, "component_id", "root"
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one row, with all its columns, from each group found by ``group_near_duplicates``.

    The row with the smallest ``doc_id`` is kept, nulls last. Ties are broken by text hash.
    """

    # Use a struct as the join key so that comparisons on doc_id are null-safe.
    def build_row_key(text_hash: Column) -> Column:
        return struct(
            col("doc_id").isNull().alias("has_no_id"),
            "doc_id",
            text_hash.alias("text_hash"),
        )

    canonical_keys = LookupTable(
        _assign_components(documents, shingle_words, max_distance)
        .groupBy("root", build_row_key(col("text_hash")).alias("key"))
        .agg(count("*").alias("n_rows"))
        .groupBy("root")
        .agg(F.min(struct("key", "n_rows")).alias("first"))
        .select("first.*")
    )
    keyed = documents.select(
        struct("*").alias("document"), build_row_key(xxhash64("text")).alias("key")
    )
    deduped = canonical_keys.join(
        keyed, ["key"], "semi", canonical_keys.table.filter(col("n_rows") == 1)
    )
    # Only rows with a duplicate key need to be shuffled for deduplication.
    duplicate_keys = canonical_keys.table.filter(col("n_rows") > 1)
    if not duplicate_keys.isEmpty():
        deduped = deduped.unionByName(
            join_lookup(keyed, duplicate_keys, ["key"], "semi").dropDuplicates(["key"])
        )
    return deduped.select("document.*")


def find_near_duplicates(
    spark: SparkSession, data_dir: str, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest ``doc_id`` in its near-duplicate group."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    groups = group_near_duplicates(documents, shingle_words, max_distance)
    return groups.select(
        "doc_id",
        format_string("%016x", "fingerprint").alias("fingerprint"),
        "component_id",
    )

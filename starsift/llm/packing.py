"""Pack tokenized documents into few training sequences, splitting only those that exceed the sequence length.

Full-length pieces need no packing. The rest are hash-partitioned into pools of bounded size, so every pool has
the length distribution of the corpus. Each pool is packed with best-fit decreasing, and a local search then
exchanges pieces between its underfilled sequences. Each exchange increases the sum of squared bin loads, which
moves tokens toward fuller sequences until some of the others are empty.
"""

from __future__ import annotations

import json
import math
import os
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator, Sequence
from functools import cached_property, partial
from itertools import combinations, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_list,
    flatten,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)
from tokenizers import Tokenizer

from starsift.llm.batches import iter_blocks, split_before_spaces, utf8_bytes
from starsift.operators.joins import SaltedRows
from starsift.runtime import group_by_tile, materialize

POOL_PIECES = 8192
# Bytes of text per encoding block. Words are deduplicated within a block, so larger blocks save more work.
ENCODED_BLOCK_BYTES = 4 << 20
# Longer chunks without a word break fall back to ``tokenizers``, as very long ones overflow the ``tiktoken`` stack.
LONG_CHUNK_BYTES = 1 << 14

# The byte-level BPE pre-tokenization pattern, and the bytes that map to themselves in its vocabulary files.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


def _read_vocabulary(
    tokenizer_file: str,
) -> tuple[dict[bytes, int], dict[str, int], str]:
    """Return the ordinary token ids, special token ids and raw JSON of a ``tokenizers`` byte-level BPE file."""
    source = Path(tokenizer_file).read_text(encoding="utf-8")
    config = json.loads(source)
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_byte_level = (
        pre_tokenizer.items()
        >= {"type": "ByteLevel", "use_regex": True, "add_prefix_space": False}.items()
    )
    merged_ids = [
        model["vocab"]["".join(merge).replace(" ", "")]
        for merge in model.get("merges", [])
    ]
    if config["normalizer"] or not is_byte_level or merged_ids != sorted(merged_ids):
        raise ValueError(
            f"{tokenizer_file} is not a plain byte-level BPE whose ids follow its merges"
        )
    char_to_byte = {chr(byte): byte for byte in _PRINTABLE_BYTES}
    char_to_byte |= {
        chr(256 + i): byte
        for i, byte in enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)))
    }
    special = {token["content"]: token["id"] for token in config["added_tokens"]}
    ranks = {
        bytes(map(char_to_byte.get, token)): id_
        for token, id_ in model["vocab"].items()
        if token not in special
    }
    return ranks, special, source


class _Encoder:
    """Produces the ids of ``tokenizers`` several times faster by encoding each distinct word once with ``tiktoken``."""

    def __init__(self, ranks: dict[bytes, int], special: dict[str, int], source: str):
        encoding = tiktoken.Encoding(
            "corpus",
            pat_str=_SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=special,
        )
        self._encode = partial(encoding.encode_to_numpy, allowed_special="all")
        self._special = special
        vocabulary = ranks | {token.encode(): id_ for token, id_ in special.items()}
        self._token_bytes = np.bincount(
            list(vocabulary.values()), list(map(len, vocabulary))
        ).astype(np.int32)
        self._source = source

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._source)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _encode_long(self, chunk: str) -> np.ndarray:
        return np.array(self._tokenizer.encode(chunk, add_special_tokens=False).ids)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text's ids."""
        chunks = split_before_spaces(texts, self._special)
        dict_chunks = chunks.values.dictionary_encode()
        text_offsets = chunks.offsets.to_numpy()
        data, offsets = utf8_bytes(dict_chunks.dictionary)
        # Distinct chunks can be encoded in one run, except that the first chunk of a text may lack a leading space.
        first_chunks = dict_chunks.indices.to_numpy()[
            text_offsets[text_offsets < len(dict_chunks)]
        ]
        long_chunks = np.flatnonzero(np.diff(offsets) > LONG_CHUNK_BYTES)
        runs = pairwise(
            np.union1d(
                offsets[np.r_[first_chunks, long_chunks, long_chunks + 1]], len(data)
            )
        )
        encoders = dict.fromkeys(offsets[long_chunks], self._encode_long)
        encoded = [
            encoders.get(start, self._encode)(data[start:end].tobytes().decode())
            for start, end in runs
        ]
        ids = np.concatenate([np.empty(0, np.int32), *encoded], dtype=np.int32)
        id_offsets = np.searchsorted(
            np.cumsum(self._token_bytes[ids]), offsets, side="right"
        )
        ids_by_chunk = pa.ListArray.from_arrays(id_offsets, ids).take(
            dict_chunks.indices
        )
        return ids_by_chunk.values.to_numpy(), ids_by_chunk.offsets.to_numpy()[
            text_offsets
        ].astype(np.int64)


def tokenize_and_split(
    documents: DataFrame, tokenizer_file: str, max_tokens: int = 1024, end_id: int = 2
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id``, and split it into pieces if it exceeds ``max_tokens``.

    Returns ``doc_id``, a zero-based ``piece`` index, ``start`` in the document, ``length``, ``ids`` and their checksum
    ``ids_crc32``. Only a document's first piece can be short. A null or empty text yields one piece with only
    ``end_id``. Every row yields its own pieces, including duplicates and rows with a null ``doc_id``. Other columns
    are ignored. The tokenizer must be a byte-level BPE. Its file is read on the driver.
    """
    vocabulary = _read_vocabulary(tokenizer_file)

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = None
        for block in iter_blocks(batches, ENCODED_BLOCK_BYTES):
            encoder = encoder or _Encoder(*vocabulary)
            ids, offsets = encoder.encode(block["text"])
            ids, doc_lengths = (
                np.insert(ids, offsets[1:], end_id).astype("<i4", copy=False),
                np.diff(offsets) + 1,
            )
            n_pieces = -(-doc_lengths // max_tokens)
            row_indices = np.repeat(np.arange(len(block)), n_pieces)
            piece_indices = (
                np.arange(len(row_indices))
                - (np.cumsum(n_pieces) - n_pieces)[row_indices]
            )
            ends = (
                doc_lengths[row_indices]
                - (n_pieces[row_indices] - 1 - piece_indices) * max_tokens
            )
            starts = np.maximum(ends - max_tokens, 0)
            bounds = np.r_[0, np.cumsum(ends - starts)]
            yield pa.record_batch(
                {
                    "doc_id": block["doc_id"].take(row_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": starts,
                    "length": ends - starts,
                    "ids_crc32": pa.array(
                        [zlib.crc32(ids[start:end]) for start, end in pairwise(bounds)],
                        pa.int64(),
                    ),
                    "ids": pa.ListArray.from_arrays(bounds, ids),
                }
            )

    return documents.select(col("doc_id").cast("long"), "text").mapInArrow(
        tokenize_partition,
        "doc_id long, piece int, start long, length long, ids_crc32 long, ids array<int>",
    )


def best_fit_decreasing(lengths: Sequence[int], capacity: int) -> list[list[int]]:
    """Assign each item, longest first, to the fullest bin that fits it, and return the item indices per bin."""
    bins, free_space = [], []
    for item in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        position = bisect_left(free_space, (lengths[item], 0))
        remaining, bin_id = (
            free_space.pop(position)
            if position < len(free_space)
            else (capacity, len(bins))
        )
        if bin_id == len(bins):
            bins.append([])
        bins[bin_id].append(item)
        insort(free_space, (remaining - lengths[item], bin_id))
    return bins


def exchange_items(
    bins: list[list[int]], lengths: Sequence[int], capacity: int
) -> list[list[int]]:
    """Improve a packing until the bin count reaches its lower bound or no exchange increases the sum of squared loads.

    Each underfilled bin exchanges up to two of its items for one item from another underfilled bin, choosing the
    exchange with the highest gain. If its load grows by ``delta``, the sum of squared loads grows by ``2 * delta``
    times the difference between its new load and the other bin's old load.
    """
    bins, sizes = [list(items) for items in bins], np.array(lengths)
    item_to_bin = np.empty(len(sizes), int)
    for bin_id, items in enumerate(bins):
        item_to_bin[items] = bin_id
    loads = np.bincount(item_to_bin, sizes).astype(int)
    n_excess_bins = len(bins) - math.ceil(sizes.sum() / capacity)
    is_improving = True
    while is_improving and n_excess_bins:
        is_improving = False
        movable = np.flatnonzero(loads[item_to_bin] < capacity)
        for bin_id in np.argsort(loads, kind="stable"):
            if not (n_excess_bins and 0 < loads[bin_id] < capacity):
                continue
            subsets = _exchange_candidates(bins[bin_id], lengths)
            other_items = movable[
                (item_to_bin[movable] != bin_id)
                & (loads[item_to_bin[movable]] < capacity)
            ]
            other_loads = loads[item_to_bin[other_items]]
            delta = sizes[other_items] - np.fromiter(subsets, int)[:, None]
            fits = (delta <= capacity - loads[bin_id]) & (
                delta >= other_loads - capacity
            )
            gains = fits * delta * (delta + (loads[bin_id] - other_loads))
            if gains.max(initial=0) <= 0:
                continue
            subset_index, other_index = divmod(gains.argmax(), len(other_items))
            incoming, other_bin = (
                other_items[other_index],
                item_to_bin[other_items[other_index]],
            )
            for item, target in [
                (incoming, bin_id),
                *((i, other_bin) for i in list(subsets.values())[subset_index]),
            ]:
                bins[item_to_bin[item]].remove(item)
                bins[target].append(item)
                loads[item_to_bin[item]] -= sizes[item]
                loads[target] += sizes[item]
                item_to_bin[item] = target
            n_excess_bins -= not bins[other_bin]
            is_improving = True
    return [items for items in bins if items]


def _exchange_candidates(
    items: list[int], lengths: Sequence[int]
) -> dict[int, tuple[int, ...]]:
    """Return subsets of at most two items, keyed by total length, keeping one subset per total."""
    subsets = (
        subset for n_items in (2, 1, 0) for subset in combinations(items, n_items)
    )
    return {sum(lengths[item] for item in subset): subset for subset in subsets}


def pack_pieces(
    pieces: DataFrame, max_tokens: int = 1024, pool_pieces: int = POOL_PIECES
) -> DataFrame:
    """Assign each piece from ``tokenize_and_split`` a ``sequence_id`` and an ``offset``, contiguous from 0.

    Only piece metadata is materialized and shuffled, not the ``ids``. Ties in length are broken by ascending
    ``doc_id``. Duplicate pieces are each assigned their own position, and empty input yields no sequences.
    """
    columns = ["doc_id", "piece", "start", "length", "ids_crc32"]
    # Checkpoint to keep the generated serial numbers stable. They distinguish even identical pieces.
    numbered = materialize(
        pieces.select(*columns, monotonically_increasing_id().alias("serial"))
    )
    is_full = col("length") >= max_tokens
    short_pieces = numbered.filter(~is_full)
    n_pools = max(1, math.ceil(short_pieces.count() / pool_pieces))

    def pack_pool(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by([("doc_id", "ascending"), ("serial", "ascending")])
        lengths = pool["length"].to_pylist()
        bins = exchange_items(
            best_fit_decreasing(lengths, max_tokens), lengths, max_tokens
        )
        packed = pool.take(np.concatenate(bins))
        counts = [len(items) for items in bins]
        bin_starts = np.repeat(np.cumsum(counts) - counts, counts)
        token_offsets = np.cumsum(packed["length"]) - packed["length"].to_numpy()
        layout = packed.select(columns).append_column(
            "sequence_id", packed["serial"].take(bin_starts)
        )
        return layout.append_column(
            "offset", pa.array(token_offsets - token_offsets[bin_starts])
        )

    full_pieces = numbered.filter(is_full).withColumnRenamed("serial", "sequence_id")
    full_pieces = full_pieces.withColumn("offset", lit(0).cast("long"))
    pools = group_by_tile(
        short_pieces.withColumn("tile", pmod(xxhash64("serial"), lit(n_pools))), n_pools
    )
    return pools.applyInArrow(pack_pool, full_pieces.schema.toNullable()).unionByName(
        full_pieces
    )


def assemble_sequences(pieces: DataFrame, layout: DataFrame) -> DataFrame:
    """Build training sequences (sequence_id, ids) from ``pieces`` using a ``layout`` from ``pack_pieces``."""
    # A struct join key is null-safe, so rows with a null ``doc_id`` still match.
    join_key = struct("doc_id", "piece", "length", "ids_crc32").alias("key")
    piece_tokens = pieces.select(join_key, "ids").dropDuplicates(["key"])
    # The token ids are as large as the corpus, so materializing and sizing them for a broadcast would be wasted work.
    joined = SaltedRows(layout.select(join_key, "sequence_id", "offset"), ["key"]).join(
        piece_tokens
    )
    sorted_pieces = sort_array(collect_list(struct("offset", "ids")))
    return joined.groupBy("sequence_id").agg(flatten(sorted_pieces["ids"]).alias("ids"))


def pack_documents(
    spark: SparkSession,
    data_dir: str,
    tokenizer_file: str | None = None,
    max_tokens: int = 1024,
    end_id: int = 2,
) -> DataFrame:
    """Lay all documents out in training sequences; by default with ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR``."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    tokenizer_file = tokenizer_file or os.path.join(
        os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"
    )
    return pack_pieces(
        tokenize_and_split(documents, tokenizer_file, max_tokens, end_id), max_tokens
    )

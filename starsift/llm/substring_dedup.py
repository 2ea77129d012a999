"""Exact substring deduplication against earlier documents, using sharded suffix automata.

Matching every document against every shard would be quadratic, so the job generates candidate matches first:

1. Word windows (n-grams) with equal hashes give *candidates*: spans that may duplicate a span of an earlier document.
2. The earlier (reference) spans are partitioned into shards of bounded size, each indexed by a suffix automaton.
3. The later (query) spans are run through the automata to compute matching statistics. The automata are broadcast if
   they fit the broadcast limit; otherwise the queries are shuffled to the task that builds their automaton.
4. Maximal matches of at least the threshold length are removed from the documents.

Hashes are only used for routing. A word is removed only after an automaton confirms an exact match.
Full texts are shuffled at most once, and not at all if the candidates and the spans can be broadcast.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    floor,
    lit,
    octet_length,
    pmod,
    sha2,
    sort_array,
    struct,
    xxhash64,
)

from starsift.llm.batches import iter_blocks, filter_elements, split_words
from starsift.operators.joins import (
    LookupTable,
    SaltedRows,
    broadcast_limit,
    join_lookup,
)
from starsift.runtime import group_by_tile, materialize

# Bytes of text whose windows are hashed and bucketed at a time. Larger blocks give larger shuffle payloads.
HASHED_BLOCK_BYTES = 3 << 20
# Candidates within the same segment of this many words are merged.
PASSAGE_WORDS = 2048
# Maximum occurrences of a window linked to the same earlier one, so a frequent passage does not skew a shard.
CANDIDATES_PER_SOURCE = 256
# An automaton of n words has at most 2n states of 24 bytes and 3n edges of 16 bytes.
AUTOMATON_BYTES_PER_WORD = 96
SHARDS_PER_TASK = 4

_WINDOW_COLUMNS = ["hash", "doc_id", "start", "length"]
_CANDIDATE_COLUMNS = ["doc_id", "start", "length", "source_id", "source_start"]
_PAYLOAD_SCHEMA = "bucket long, holds_leads boolean, columns array<binary>"
_PASSAGE_SCHEMA = "tile long, is_reference boolean, doc_id long, text_hash long, start long, n_words long, words binary"
_MATCH_SCHEMA = "doc_id long, text_hash long, start long, end long"
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class TaskSizes:
    """Tuning parameters for partitioning the work. None of them affects the result."""

    shard_words: int = 200_000
    # A word and its separator take at least two bytes, which bounds the number of windows per bucket.
    bucket_text_bytes: int = 4 << 20
    bucket_bits_per_shuffle: int = 14


def remove_repeated_spans(
    documents: DataFrame, min_words: int = 13, sizes: TaskSizes = TaskSizes()
) -> DataFrame:
    """Remove every span of ``min_words`` or more words that also occurs in a document with a smaller ``doc_id``.

    Returns one row per input row: ``doc_id``, ``n_words``, ``n_removed``, ``removed_spans`` (zero-based word
    positions, end exclusive) and ``kept_text``, the remaining words joined by single spaces. Spans are matched against
    the original input, and repeats within a single document are kept.

    A null or blank text has no words. Rows with the same ``doc_id`` are not deduplicated against each other, and rows
    with a null ``doc_id`` are excluded from matching on both sides. Long texts are not truncated, other columns are
    ignored, and empty input returns an empty result.
    """
    texts = documents.select(
        col("doc_id").cast("long"), "text", xxhash64("text").alias("text_hash")
    )
    valid_texts = texts.where(col("doc_id").isNotNull() & col("text").isNotNull())
    candidates = materialize(
        _find_candidate_matches(valid_texts.drop("text_hash"), min_words, sizes)
    )
    candidate_words = (
        col("end") - col("start") + col("source_end") - col("source_start")
    )
    n_shards = math.ceil(
        (candidates.agg(F.sum(candidate_words)).first()[0] or 1) / sizes.shard_words
    )
    ranges = LookupTable(_candidate_ranges_by_document(candidates, n_shards))
    if ranges.is_small:
        passages = materialize(
            ranges.join(texts, ["doc_id"]).mapInArrow(
                _extract_passages, _PASSAGE_SCHEMA
            )
        )
        match = (
            _match_by_broadcast
            if _automata_fit_broadcast(passages)
            else _match_by_shuffle
        )
        with_spans = join_lookup(
            texts,
            _spans_by_document(match(passages, n_shards, min_words)),
            ["doc_id"],
            "left",
        )
    else:
        # Both are left joins in one plan, with no checkpoint between them, so they share one shuffle of the texts.
        salted = SaltedRows(texts, ["doc_id"])
        passages = salted.join(ranges.table, "left").mapInArrow(
            _extract_passages, _PASSAGE_SCHEMA
        )
        with_spans = salted.join(
            _spans_by_document(_match_by_shuffle(passages, n_shards, min_words)), "left"
        )
    text_spans = F.filter("spans", lambda span: span["text_hash"] == col("text_hash"))
    return with_spans.select("doc_id", "text", text_spans.alias("spans")).mapInArrow(
        _remove_spans,
        "doc_id long, n_words long, n_removed long, removed_spans array<struct<start: long, end: long>>, "
        "kept_text string",
    )


def _find_candidate_matches(
    texts: DataFrame, min_words: int, sizes: TaskSizes
) -> DataFrame:
    """Find spans (doc_id, start, end) that share window hashes with (source_id, source_start, source_end).

    There is one window per word, so windows are shuffled as compressed payloads rather than as rows. They are
    bucketed by hash prefix, over several shuffles if a single one would make the payloads too small.
    """
    n_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 1
    bucket_bits = max(1, math.ceil(math.log2(n_bytes / sizes.bucket_text_bytes)))
    step = sizes.bucket_bits_per_shuffle
    first_bits, *later_bits = [*range(step, bucket_bits, step), bucket_bits]

    def hash_and_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(batches, HASHED_BLOCK_BYTES):
            windows, candidates = _link_windows(
                _hash_windows(block.sort_by("doc_id"), min_words)
            )
            yield from _serialize_payloads(
                windows, candidates, first_bits, bucket_bits
            ).to_batches()

    def rebucket(bucket: pa.Table) -> pa.Table:
        return _serialize_payloads(
            *_merge_payloads(bucket), bucket["hash_bits"][0].as_py(), bucket_bits
        )

    def extract_candidates(bucket: pa.Table) -> pa.Table:
        return pa.Table.from_pandas(_merge_payloads(bucket)[1], preserve_index=False)

    payloads = texts.mapInArrow(hash_and_bucket, _PAYLOAD_SCHEMA)
    for bits in later_bits:
        payloads = (
            payloads.withColumn("hash_bits", lit(bits))
            .groupBy("bucket")
            .applyInArrow(rebucket, _PAYLOAD_SCHEMA)
        )
    return (
        payloads.groupBy("bucket")
        .applyInArrow(
            extract_candidates, ", ".join(f"{name} long" for name in _CANDIDATE_COLUMNS)
        )
        .groupBy(
            "doc_id",
            "source_id",
            floor(col("start") / PASSAGE_WORDS).alias("stretch"),
            floor(col("source_start") / PASSAGE_WORDS).alias("source_stretch"),
        )
        .agg(
            F.min("start").alias("start"),
            F.max(col("start") + col("length")).alias("end"),
            F.min("source_start").alias("source_start"),
            (F.max("source_start") + min_words).alias("source_end"),
        )
    )


def _hash_windows(block: pa.RecordBatch, window_size: int) -> pd.DataFrame:
    words = split_words(block["text"])
    encoded = words.values.cast(pa.large_binary()).dictionary_encode()
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, encoded.dictionary.to_numpy(False)), np.uint64
    )
    word_hashes = np.r_[
        word_hashes[encoded.indices.to_numpy()], np.zeros(window_size, np.uint64)
    ]
    hashes = np.zeros(len(encoded), np.uint64)
    for i in range(window_size):
        hashes *= _HASH_MULTIPLIER
        hashes += word_hashes[i : i + len(hashes)]
    offsets = words.offsets.to_numpy()
    rows = words.value_parent_indices().to_numpy()
    starts = np.flatnonzero(np.arange(len(hashes)) + window_size <= offsets[rows + 1])
    rows = rows[starts]
    columns = [
        hashes[starts].view(np.int64),
        block["doc_id"].to_numpy()[rows],
        starts - offsets[rows],
        window_size,
    ]
    return pd.DataFrame(dict(zip(_WINDOW_COLUMNS, columns)), copy=False)


def _link_windows(windows: pd.DataFrame) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Return the windows from the earliest document for each hash, and candidate matches for all the others.

    Only the former are shuffled as windows, so each task emits even the most frequent window about once.
    """
    is_duplicate = windows.duplicated("hash", keep=False)
    duplicates = (
        windows[is_duplicate]
        .assign(
            stretch=lambda df: df.start // PASSAGE_WORDS,
            end=lambda df: df.start + df.length,
        )
        .groupby(["hash", "doc_id", "stretch"], as_index=False)
        .agg({"start": "min", "end": "max"})
        .assign(length=lambda df: df.end - df.start)
    )
    positions = np.arange(len(duplicates))
    hash_starts = np.maximum.accumulate(
        np.where(duplicates.duplicated("hash"), 0, positions)
    )
    doc_starts = np.maximum.accumulate(
        np.where(duplicates.duplicated(["hash", "doc_id"]), 0, positions)
    )
    n_earlier = doc_starts - hash_starts
    has_source = n_earlier > 0
    sources = duplicates.iloc[
        (
            hash_starts
            + (n_earlier - 1) // CANDIDATES_PER_SOURCE * CANDIDATES_PER_SOURCE
        )[has_source]
    ]
    candidates = duplicates[has_source].assign(
        source_id=sources.doc_id.to_numpy(), source_start=sources.start.to_numpy()
    )
    return (
        pd.concat(
            [windows[~is_duplicate], duplicates.loc[~has_source, _WINDOW_COLUMNS]]
        ),
        candidates[_CANDIDATE_COLUMNS],
    )


def _serialize_payloads(
    windows: pd.DataFrame, candidates: pd.DataFrame, hash_bits: int, bucket_bits: int
) -> pa.Table:
    """Serialize one payload of windows per hash prefix of length ``hash_bits``, plus one payload of candidates.

    A salt fills the remaining bits of the bucket ID, so buckets have the same size after every shuffle.
    """
    hashes = windows.hash.to_numpy().view(np.uint64)
    salt = int(np.bitwise_xor.reduce(hashes))
    salt_bits = bucket_bits - hash_bits
    buckets = (hashes >> np.uint64(64 - hash_bits)).astype(
        np.int64
    ) << salt_bits | salt % 2**salt_bits
    order = np.argsort(
        buckets.astype(np.min_scalar_type(2**bucket_bits)), kind="stable"
    )
    buckets = buckets[order]
    columns = [windows[name].to_numpy()[order] for name in _WINDOW_COLUMNS]
    bounds = [*np.flatnonzero(np.diff(buckets, prepend=-1)), len(buckets)]
    codec = zstandard.ZstdCompressor(level=1)
    payloads = [
        [
            _encode_column(name, column[start:end], codec)
            for name, column in zip(_WINDOW_COLUMNS, columns)
        ]
        for start, end in pairwise(bounds)
    ]
    return pa.table(
        {
            "bucket": np.r_[buckets[bounds[:-1]], salt % 2**bucket_bits],
            "holds_leads": [False] * len(payloads) + [True],
            "columns": [
                *payloads,
                [
                    _encode_column(name, candidates[name].to_numpy(), codec)
                    for name in _CANDIDATE_COLUMNS
                ],
            ],
        }
    )


def _merge_payloads(bucket: pa.Table) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Merge a bucket's payloads into the windows with no earlier match and the candidates found so far."""
    codec = zstandard.ZstdDecompressor()

    def deserialize(is_candidate: bool, names: list[str]) -> pd.DataFrame:
        payloads = (
            bucket["columns"]
            .filter(pc.equal(bucket["holds_leads"], is_candidate))
            .to_pylist()
        )
        parts = [
            [
                _decode_column(name, column, codec)
                for name, column in zip(names, payload)
            ]
            for payload in payloads
        ]
        return pd.DataFrame(
            np.hstack([np.empty((len(names), 0), np.int64), *parts]).T, columns=names
        )

    windows, candidates = _link_windows(deserialize(False, _WINDOW_COLUMNS))
    return windows, pd.concat([candidates, deserialize(True, _CANDIDATE_COLUMNS)])


def _encode_column(
    name: str, values: np.ndarray, codec: zstandard.ZstdCompressor
) -> bytes:
    """Compress a column. Windows are ordered by document, so ``doc_id`` is delta-encoded to save space."""
    return _compress(np.diff(values, prepend=0) if name == "doc_id" else values, codec)


def _decode_column(
    name: str, compressed: bytes, codec: zstandard.ZstdDecompressor
) -> np.ndarray:
    values = _decompress(compressed, codec)
    return values.cumsum() if name == "doc_id" else values


def _compress(values: Sequence[int], codec: zstandard.ZstdCompressor) -> bytes:
    """Compress int64 values using byte stream splitting, so unused high-order bytes take almost no space."""
    return codec.compress(
        np.ascontiguousarray(values, "<i8").view(np.uint8).reshape(-1, 8).T.tobytes()
    )


def _decompress(compressed: bytes, codec: zstandard.ZstdDecompressor) -> np.ndarray:
    return (
        np.frombuffer(codec.decompress(compressed), np.uint8)
        .reshape(8, -1)
        .T.ravel()
        .view("<i8")
    )


def _candidate_ranges_by_document(candidates: DataFrame, n_shards: int) -> DataFrame:
    """Collect each document's query and reference ranges into ``stretches``, tagged with their candidate's shard."""
    candidates = candidates.withColumn(
        "shard", pmod(xxhash64("source_id", "source_stretch"), lit(n_shards))
    )
    queries = candidates.select(
        "doc_id", "shard", lit(False).alias("is_reference"), "start", "end"
    )
    references = candidates.select(
        "source_id", "shard", lit(True), "source_start", "source_end"
    )
    word_range = struct("shard", "is_reference", "start", "end")
    return (
        queries.union(references)
        .groupBy("doc_id")
        .agg(sort_array(collect_set(word_range)).alias("stretches"))
    )


def _extract_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Extract the words of each range in ``stretches``. Rows are deduplicated per task to avoid oversized shards."""
    seen = set()
    has_ranges = pc.field("stretches").is_valid() & pc.field("text").is_valid()
    for block in iter_blocks(
        part
        for batch in batches
        for part in pa.table(batch).filter(has_ranges).to_batches()
    ):
        passages = []
        for document in block.to_pylist():
            if (key := (document["doc_id"], document["text_hash"])) in seen:
                continue
            seen.add(key)
            words = document["text"].encode().split()
            for shard, is_reference, start, end in _merge_overlaps(
                document["stretches"]
            ):
                passages.append(
                    {
                        "tile": shard,
                        "is_reference": is_reference,
                        "doc_id": document["doc_id"],
                        "text_hash": document["text_hash"],
                        "start": start,
                        "n_words": end - start,
                        "words": b" ".join(words[start:end]),
                    }
                )
        if passages:
            yield pa.RecordBatch.from_pylist(passages)


def _merge_overlaps(ranges: list[dict]) -> list[list]:
    merged = []
    for shard, is_reference, start, end in map(dict.values, ranges):
        if (
            merged
            and merged[-1][:2] == [shard, is_reference]
            and start <= merged[-1][3]
        ):
            merged[-1][3] = max(merged[-1][3], end)
        else:
            merged.append([shard, is_reference, start, end])
    return merged


@dataclass(frozen=True)
class SuffixAutomaton:
    """A word-level suffix automaton over a shard's passages that tracks the first document containing each substring.

    Each state stores the length of its longest substring, a suffix link and that first document's ID. ``edges`` maps
    ``state * len(codes) + codes[word]`` to the next state.
    """

    codes: dict[bytes, int]
    edges: dict[int, int]
    lengths: list[int]
    links: list[int]
    first_ids: list[int]

    @classmethod
    def build(cls, passages: Iterable[tuple[int, bytes]]) -> SuffixAutomaton:
        """Build the automaton online (Blumer et al., 1985), inserting (doc_id, words) in ascending order."""
        # The empty word never occurs in a text, so it serves as a sentinel that stops matches from spanning passages.
        codes = {b"": 0}
        transitions = [{}]
        lengths = [0]
        links = [-1]
        first_ids = [0]
        last = 0
        for doc_id, words in sorted(passages):
            for word in [*words.split(), b""]:
                code = codes.setdefault(word, len(codes))
                state, last = last, len(transitions)
                transitions.append({})
                lengths.append(lengths[state] + 1)
                links.append(0)
                first_ids.append(doc_id)
                while state >= 0 and code not in transitions[state]:
                    transitions[state][code] = last
                    state = links[state]
                if state < 0:
                    continue
                target = transitions[state][code]
                if lengths[target] == lengths[state] + 1:
                    links[last] = target
                    continue
                clone = len(transitions)
                transitions.append(transitions[target].copy())
                lengths.append(lengths[state] + 1)
                links.append(links[target])
                first_ids.append(first_ids[target])
                links[target] = links[last] = clone
                while state >= 0 and transitions[state].get(code) == target:
                    transitions[state][code] = clone
                    state = links[state]
        n_codes = len(codes)
        edges = {
            state * n_codes + code: target
            for state, outgoing in enumerate(transitions)
            for code, target in outgoing.items()
        }
        return cls(codes, edges, lengths, links, first_ids)

    def matching_statistics(self, words: list[bytes], doc_id: int) -> list[int]:
        """Return the length of the longest match ending at each word, considering only documents before ``doc_id``."""
        edges = self.edges
        lengths = self.lengths
        links = self.links
        first_ids = self.first_ids
        match_lengths = []
        state = 0
        length = 0
        n_codes = len(self.codes)
        for code in map(self.codes.get, words):
            while code is not None and state >= 0:
                target = edges.get(state * n_codes + code)
                if target is not None and first_ids[target] < doc_id:
                    state, length = target, length + 1
                    break
                state = links[state]
                length = lengths[state]
            else:
                state = length = 0
            match_lengths.append(length)
        return match_lengths

    def pack(self) -> list[bytes]:
        codec = zstandard.ZstdCompressor(level=1)
        tables = (
            list(self.edges),
            list(self.edges.values()),
            self.lengths,
            self.links,
            self.first_ids,
        )
        return [
            codec.compress(b" ".join(self.codes)),
            *(_compress(table, codec) for table in tables),
        ]

    @classmethod
    def unpack(cls, parts: list[bytes]) -> SuffixAutomaton:
        codec = zstandard.ZstdDecompressor()
        codes = {
            word: code
            for code, word in enumerate(codec.decompress(parts[0]).split(b" "))
        }
        keys, targets, *states = (
            _decompress(part, codec).tolist() for part in parts[1:]
        )
        return cls(codes, dict(zip(keys, targets)), *states)


def _automata_fit_broadcast(passages: DataFrame) -> bool:
    size_bound = F.sum(
        (col("n_words") + 1) * AUTOMATON_BYTES_PER_WORD + octet_length("words")
    )
    return (
        passages.where("is_reference").agg(size_bound).first()[0] or 0
    ) <= broadcast_limit(passages.sparkSession)


def _match_by_broadcast(
    passages: DataFrame, n_shards: int, min_words: int
) -> DataFrame:
    """The maximal matches of the later passages in their shards' automata, all of which go to every executor."""

    def build_automaton(shard: pa.Table) -> pa.Table:
        automaton = SuffixAutomaton.build(set(_rows(shard, "doc_id", "words")))
        return pa.table({"tile": shard["tile"][:1], "automaton": [automaton.pack()]})

    def match_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for packed, queries in zip(batch["automaton"], batch["passages"]):
                automaton = SuffixAutomaton.unpack(packed.as_py())
                yield _maximal_matches(
                    automaton, map(dict.values, queries.as_py()), min_words
                )

    shards = group_by_tile(passages.where("is_reference"), n_shards)
    automata = shards.applyInArrow(
        build_automaton, "tile long, automaton array<binary>"
    )
    passage = struct("doc_id", "text_hash", "start", "words")
    shard_queries = (
        passages.where(~col("is_reference"))
        .groupBy("tile")
        .agg(collect_set(passage).alias("passages"))
    )
    return shard_queries.join(broadcast(automata), "tile").mapInArrow(
        match_queries, _MATCH_SCHEMA
    )


def _match_by_shuffle(passages: DataFrame, n_shards: int, min_words: int) -> DataFrame:
    """Find maximal matches for automata of any total size by building and querying each one in the same task."""

    def build_and_match(shard: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        references, queries = set(), set()
        for batch in shard:
            references.update(
                _rows(batch.filter(batch["is_reference"]), "doc_id", "words")
            )
            queries.update(
                _rows(
                    batch.filter(pc.invert(batch["is_reference"])),
                    "doc_id",
                    "text_hash",
                    "start",
                    "words",
                )
            )
        yield _maximal_matches(
            SuffixAutomaton.build(references), sorted(queries), min_words
        )

    return group_by_tile(passages, n_shards, SHARDS_PER_TASK).applyInArrow(
        build_and_match, _MATCH_SCHEMA
    )


def _rows(table: pa.Table | pa.RecordBatch, *names: str) -> Iterator[tuple]:
    return zip(*(table[name].to_pylist() for name in names))


def _maximal_matches(
    automaton: SuffixAutomaton, passages: Iterable[Iterable], min_words: int
) -> pa.RecordBatch:
    """Return the spans (doc_id, text_hash, start, end) of ``passages`` that also occur in earlier documents.

    Each passage is (doc_id, text_hash, start, words). Repetitive text has a maximal match at almost every word, so
    overlapping and adjacent matches are merged immediately.
    """
    spans = []
    for doc_id, text_hash, start, words in passages:
        lengths = np.array([*automaton.matching_statistics(words.split(), doc_id), 0])
        ends = (
            np.flatnonzero((lengths[:-1] >= min_words) & (lengths[1:] <= lengths[:-1]))
            + 1
        )
        starts = ends - lengths[ends - 1]
        is_first = starts > np.r_[-1, ends][:-1]
        merged = zip(start + starts[is_first], start + ends[np.roll(is_first, -1)])
        spans += [(doc_id, text_hash, *span) for span in merged]
    return pa.record_batch(
        list(np.array(spans, np.int64).reshape(-1, 4).T),
        ["doc_id", "text_hash", "start", "end"],
    )


def _spans_by_document(matches: DataFrame) -> DataFrame:
    return matches.groupBy("doc_id").agg(
        collect_set(struct("text_hash", "start", "end")).alias("spans")
    )


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in iter_blocks(batches):
        words = split_words(block["text"])
        offsets = words.offsets.to_numpy()
        spans = block["spans"].flatten()
        span_offsets = np.repeat(
            offsets[:-1], block["spans"].value_lengths().fill_null(0)
        )
        coverage_deltas = np.zeros(offsets[-1] + 1, np.int32)
        np.add.at(coverage_deltas, span_offsets + spans.field("start").to_numpy(), 1)
        np.add.at(coverage_deltas, span_offsets + spans.field("end").to_numpy(), -1)
        is_removed = np.cumsum(coverage_deltas) > 0
        remaining_words = filter_elements(words, ~is_removed[:-1])

        prev_removed = np.r_[False, is_removed[:-1]]
        continues_span = is_removed & prev_removed
        continues_span[offsets] = False
        starts = np.flatnonzero(is_removed & ~continues_span)
        ends = np.flatnonzero(prev_removed & ~continues_span)
        bounds = np.searchsorted(starts, offsets)
        doc_offsets = np.repeat(offsets[:-1], np.diff(bounds))
        merged = pa.StructArray.from_arrays(
            [starts - doc_offsets, ends - doc_offsets], ["start", "end"]
        )

        n_words = np.diff(offsets).astype(np.int64)
        yield pa.record_batch(
            {
                "doc_id": block["doc_id"],
                "n_words": n_words,
                "n_removed": n_words - remaining_words.value_lengths().to_numpy(),
                "removed_spans": pa.ListArray.from_arrays(bounds, merged),
                "kept_text": pc.binary_join(remaining_words, " "),
            }
        )


def deduplicate_substrings(
    spark: SparkSession, data_dir: str, min_words: int = 13
) -> DataFrame:
    """Report how many words of each document duplicate earlier documents, with a SHA-256 of the remaining text."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    deduplicated = remove_repeated_spans(documents, min_words)
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2("kept_text", 256).alias("kept_sha256"),
        "removed_spans",
    )

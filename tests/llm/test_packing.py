import math
import random
import struct
import zlib
from collections import Counter, defaultdict
from unittest import mock

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from starsift.llm import packing
from starsift.llm.packing import (
    assemble_sequences,
    best_fit_decreasing,
    tokenize_and_split,
    exchange_items,
    pack_pieces,
)


@pytest.fixture(scope="module")
def tokenizer_file(tokenizer_dir) -> str:
    return f"{tokenizer_dir}/byte_bpe_50k.json"


@pytest.fixture(scope="module")
def tokenizer(tokenizer_file) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_file)


@pytest.fixture(scope="module")
def encoder(tokenizer_file):
    return packing._Encoder(*packing._read_vocabulary(tokenizer_file))


FRAGMENTS = st.sampled_from(
    [*"  \n\ta1.é語  　\x85\x1c", "'s", "the", "<|endoftext|>"]
) | st.text(max_size=2)


@pytest.mark.parametrize("long_chunk_bytes", [packing.LONG_CHUNK_BYTES, 4])
@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.none() | st.lists(FRAGMENTS, max_size=15).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_token_ids_match_tokenizers_library(
    tokenizer, encoder, long_chunk_bytes, texts
):
    with mock.patch.object(packing, "LONG_CHUNK_BYTES", long_chunk_bytes):
        ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    expected = [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    assert [
        ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
    ] == expected


def test_edge_case_documents_round_trip_losslessly(
    odd_documents, odd_rows, tokenizer, tokenizer_file
):
    expected = []
    for row in odd_rows:
        ids = [*tokenizer.encode(row["text"] or "", add_special_tokens=False).ids, 2]
        for piece_idx, end in enumerate(reversed(range(len(ids), 0, -256))):
            piece = tuple(ids[max(0, end - 256) : end])
            checksum = zlib.crc32(struct.pack(f"<{len(piece)}I", *piece))
            expected.append(
                (
                    row["doc_id"],
                    piece_idx,
                    end - len(piece),
                    len(piece),
                    checksum,
                    piece,
                )
            )

    pieces = tokenize_and_split(odd_documents, tokenizer_file, max_tokens=256)
    layout = pack_pieces(pieces, max_tokens=256, pool_pieces=40)
    sequences = dict(assemble_sequences(pieces, layout).collect())
    sequence_lengths = defaultdict(int)
    actual = []
    for row in sorted(layout.collect(), key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
        actual.append(
            (
                *row[:5],
                tuple(sequences[row.sequence_id][row.offset : row.offset + row.length]),
            )
        )
    assert Counter(actual) == Counter(expected)
    assert (
        max(sequence_lengths.values()) == 256
        and len(sequence_lengths) < sum(sequence_lengths.values()) / 256 + 8
    )


def test_exchange_items_uses_fewer_bins_than_best_fit():
    lengths = [4, 4, 3, 3, 3, 3]
    initial_bins = best_fit_decreasing(lengths, 10)
    assert (len(initial_bins), len(exchange_items(initial_bins, lengths, 10))) == (3, 2)


def test_exchange_items_removes_most_excess_bins_for_hard_to_pack_lengths():
    rng = random.Random(0)
    lengths = [rng.randint(250, 450) for _ in range(900)]
    initial_bins = best_fit_decreasing(lengths, 1024)
    lower_bound = math.ceil(sum(lengths) / 1024)
    assert (
        len(exchange_items(initial_bins, lengths, 1024)) - lower_bound
        < (len(initial_bins) - lower_bound) / 2
    )


@given(st.lists(st.integers(1, 20), min_size=1, max_size=40))
def test_exchange_items_preserves_valid_packing(lengths):
    bins = exchange_items([[item] for item in range(len(lengths))], lengths, 20)
    assert sorted(item for items in bins for item in items) == list(range(len(lengths)))
    bin_loads = sorted(sum(lengths[item] for item in items) for items in bins)
    assert bin_loads[-1] <= 20 and (
        len(bin_loads) == 1 or bin_loads[0] + bin_loads[1] > 20
    )


def test_rejects_unsupported_tokenizer(odd_documents, tokenizer_dir):
    with pytest.raises(ValueError, match="byte-level"):
        tokenize_and_split(odd_documents, f"{tokenizer_dir}/word_bpe_49k.json")

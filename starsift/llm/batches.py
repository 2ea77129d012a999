"""Helpers for processing Arrow text batches within a task, in bounded memory and without a Python object per word."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20

# UTF-8 lead bytes of all non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)


def iter_blocks[T: (pa.RecordBatch, pa.Array)](
    batches: Iterable[T], max_bytes: int = BLOCK_BYTES
) -> Iterator[T]:
    """Slice text arrays, or batches with a ``text`` column, at row boundaries into blocks of about ``max_bytes``."""
    for batch in batches:
        texts = batch["text"] if isinstance(batch, pa.RecordBatch) else batch
        end_offsets = np.cumsum(
            pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64
        )
        block_starts = np.flatnonzero(np.diff(end_offsets // max_bytes, prepend=-1))
        for start, end in pairwise([*block_starts, len(batch)]):
            yield batch.slice(start, end - start)


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and the offsets delimiting each text. Nulls are treated as empty."""
    texts = texts.fill_null("").cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_words(texts: pa.Array) -> pa.ListArray:
    """Split each text into words on ASCII whitespace. A null text yields an empty list."""
    tokens = pc.ascii_split_whitespace(texts.fill_null(""))
    return filter_elements(tokens, pc.binary_length(tokens.values).to_numpy() > 0)


def filter_elements(lists: pa.ListArray, mask: np.ndarray) -> pa.ListArray:
    """Filter the elements of each list using a boolean ``mask`` over the flattened values."""
    prefix_counts = np.r_[0, np.cumsum(mask)]
    return pa.ListArray.from_arrays(
        prefix_counts[lists.offsets.to_numpy()], lists.values.filter(mask)
    )


def split_before_spaces(texts: pa.Array, special_tokens: Iterable[str]) -> pa.ListArray:
    """Split each text into chunks that can be tokenized independently without changing the result.

    Tokenizers that split on whitespace always start a new token at a space followed by a word. Spaces followed by
    more whitespace or a special token are not split points, since they may belong to the preceding token.
    A null text yields an empty list.
    """
    is_word_start = np.arange(256) > 0x20
    is_word_start[
        [*_UNICODE_SPACE_LEAD_BYTES, *(token.encode()[0] for token in special_tokens)]
    ] = False
    data, offsets = utf8_bytes(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    spaces = np.flatnonzero(data[:-1] == 0x20)
    is_boundary[spaces[is_word_start[data[spaces + 1]]]] = True
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    chunks = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    return pa.ListArray.from_arrays(np.searchsorted(boundaries, offsets), chunks)

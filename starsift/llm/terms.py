"""Text tokenization for search and corpus statistics.

A term is a maximal sequence of ASCII letters, non-ASCII characters and, optionally, digits. Only A to Z are
lowercased, so tokenization needs no Unicode tables and is consistent across engines.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_extract_all, translate

from starsift.llm.batches import utf8_bytes

LETTER_TERM_PATTERN = r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+"
ALPHANUMERIC_TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


class TermCounts(NamedTuple):
    """Sparse term frequencies for a block of texts, sorted by index into ``terms`` and then by row."""

    terms: pa.Array
    codes: np.ndarray
    rows: np.ndarray
    counts: np.ndarray


def count_terms(texts: pa.Array, with_digits: bool) -> TermCounts:
    """Count terms in a block of complete texts without creating a Python object per term. Null texts have no terms."""
    data, offsets = utf8_bytes(pc.ascii_lower(texts))
    in_term = (data >= 0x80) | ((data >= ord("a")) & (data <= ord("z")))
    if with_digits:
        in_term |= (data >= ord("0")) & (data <= ord("9"))
    is_boundary = np.r_[True, ~in_term]
    is_boundary[offsets] = True
    is_start = in_term & is_boundary[:-1]
    token_bytes = data[in_term]
    bounds = np.r_[np.flatnonzero(is_start[in_term]), len(token_bytes)]
    tokens = pa.LargeStringArray.from_buffers(
        len(bounds) - 1, pa.py_buffer(bounds), pa.py_buffer(token_bytes)
    )
    encoded = tokens.dictionary_encode()
    rows = np.repeat(
        np.arange(len(texts)),
        np.diff(np.searchsorted(np.flatnonzero(is_start), offsets)),
    )
    pairs, counts = np.unique(
        encoded.indices.to_numpy().astype(np.int64) << 32 | rows, return_counts=True
    )
    return TermCounts(
        encoded.dictionary.cast(pa.string()), pairs >> 32, pairs & 0xFFFFFFFF, counts
    )


def terms_column(text: str, pattern: str) -> Column:
    """Tokenize a text column into an array of terms, keeping duplicates."""
    return regexp_extract_all(
        translate(text, ascii_uppercase, ascii_lowercase), lit(pattern), 0
    )


def terms_sql(text: str, pattern: str) -> str:
    """Return the DuckDB SQL equivalent of ``terms_column``."""
    return f"regexp_extract_all(translate({text}, '{ascii_uppercase}', '{ascii_lowercase}'), '{pattern}')"

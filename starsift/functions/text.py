"""Text normalization and tokenization expressions.

Java's \\w, \\d and \\s are ASCII-only, hence the explicit Unicode classes. These are slow to match, and the
patterns run over the full text of every review, so each one tries an ASCII fast path first.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    col,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    split,
    when,
)

from starsift.functions.columns import quoted

WHITE_SPACE = r"\t-\r\x1c-\x1f\x85\p{Z}"
WORD_CHARACTERS = r"\p{L}\p{N}_"
TYPOGRAPHIC_APOSTROPHE = "\N{RIGHT SINGLE QUOTATION MARK}"
WORD = f"[{WORD_CHARACTERS}]++(?:['{TYPOGRAPHIC_APOSTROPHE}][{WORD_CHARACTERS}]++)*+"

# Above this many alternatives, a regex is slower than a lookup per word.
_MAX_ALTERNATIVES = 100


def normalized_words(text: str) -> Column:
    """The words of a text without digits, case or punctuation. 'well-made.Great 5/5' is one word."""
    column = col(quoted(text))
    # Removing digits before lowercasing only matters for sigma, whose lowercase form depends on whether it ends a word.
    lowered = lower(
        when(column.contains("Σ"), regexp_replace(column, r"\p{Nd}", "")).otherwise(
            column
        )
    )
    stripped = regexp_replace(
        lowered, rf"[^[a-z ][\p{{L}}\p{{Nl}}\p{{No}}_{WHITE_SPACE}]]", ""
    )
    normalized = regexp_replace(stripped, f"[[^ -~]&&[{WHITE_SPACE}]]", " ")
    return array_remove(split(normalized, " "), "")


def normalize(text: str) -> Column:
    """Return the normalized words joined by single spaces."""
    return array_join(normalized_words(text), " ")


def split_at_word_boundaries(
    text: str, keywords: Iterable[str] | None = None
) -> Column:
    """Split text losslessly into words and separators. Internal apostrophes are part of a word.

    If lowercase ``keywords`` are given, runs of other words may be left unsplit.
    """
    ascii_words = (
        None
        if keywords is None
        else sorted(word for word in keywords if re.fullmatch(r"\w+", word, re.ASCII))
    )
    skip_pattern = ""
    if ascii_words is not None and len(ascii_words) <= _MAX_ALTERNATIVES:
        skip_pattern = rf"(?:(?!(?i:{'|'.join(ascii_words)})\W)\w+[ ,.!]+)++|"
    return regexp_extract_all(
        quoted(text), lit(f"{skip_pattern}{WORD}|[^{WORD_CHARACTERS}]++"), 0
    )


def split_on_spaces(text: str) -> Column:
    """Split already normalized text into words."""
    return array_remove(split(quoted(text), " "), "")


def terms(text: str) -> Column:
    """Extract vocabulary terms: lowercased runs of two or more word characters."""
    normalized = regexp_replace(
        lower(quoted(text)), f"[^[a-z ][{WORD_CHARACTERS}]]", " "
    )
    return F.filter(split(normalized, " "), lambda token: length(token) > 1)


def sentiment_tokens(text: str) -> Column:
    """Extract whitespace-delimited tokens of two or more characters for sentiment scoring, preserving case.

    ASCII punctuation is stripped from both ends unless fewer than two characters would remain, which
    keeps emoticons intact.
    """
    non_space = f"[^{WHITE_SPACE}]"
    non_punct = rf"[^\p{{Punct}}{WHITE_SPACE}]"
    ascii_word = r"\p{Alpha}\p{Alpha}+(?=[.,]? )"
    trimmed = f"{non_punct}{non_space}*{non_punct}"
    pattern = rf"(?:\p{{Punct}}++(?={trimmed}))?+({ascii_word}|{trimmed}|{non_space}{non_space}++)(?: |{non_space}*+)"
    return regexp_extract_all(quoted(text), lit(pattern), 1)

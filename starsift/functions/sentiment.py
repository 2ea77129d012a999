"""Lexicon-based sentiment scoring rules, following Hutto and Gilbert's VADER (ICWSM 2014).

The rules are array expressions over a single row, so scoring needs neither a window nor a shuffle.
``starsift.operators.sentiment`` provides the columns that each rule reads.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    coalesce,
    col,
    element_at,
    get,
    greatest,
    least,
    lit,
    octet_length,
    replace,
    signum,
    sqrt,
    struct,
    when,
    zip_with,
)

from starsift.functions.columns import quoted

SCORES = ("neg", "neu", "pos", "compound")

# Constants from the published model.
ALL_CAPS_BOOST = 0.733
NEGATION_FACTOR = -0.74
BOOSTER_FACTORS = (1.0, 0.95, 0.9)  # for a booster one, two and three tokens back
NEVER_SO_FACTORS = (
    NEGATION_FACTOR,
    1.5,
    1.25,
)  # same distances, for the "never" in "never so" and "never this"
BEFORE_BUT_FACTOR, AFTER_BUT_FACTOR = 0.5, 1.5
EXCLAMATION_GAIN, MAX_EXCLAMATIONS = 0.292, 4
QUESTION_GAIN, MANY_QUESTIONS_GAIN = 0.18, 0.96
COMPOUND_DAMPING = 15
NEUTRAL_BAND = 0.05

# Matches a token with at least one uppercase letter and no lowercase letters.
ALL_CAPS_PATTERN = r"\A[^\p{Ll}\p{Lu}]*+\p{Lu}\P{Ll}*+\z"

# Tolerance for floating-point error when comparing sums.
_EPSILON = 1e-10


def valences() -> Column:
    """Return the context-adjusted valence of each lexicon word in a text.

    Reads, per token: the original ``_tokens``, the lowercased ``_words`` and their lexicon ``_entries``. Per
    lexicon word: its position in ``_hits``, and the entry for the bigram ending at it in ``_phrases``. Per
    text: ``_mixed_case``, and ``_but``, the position of the first "but" (-1 if absent).
    """
    tokens, words, entries, but = map(col, ("_tokens", "_words", "_entries", "_but"))

    def get_caps_boost(position: Column) -> Column:
        return when(
            col("_mixed_case") & tokens[position].rlike(ALL_CAPS_PATTERN),
            ALL_CAPS_BOOST,
        ).otherwise(0.0)

    def apply_boost(valence: Column, boost: Column) -> Column:
        return valence + when(valence < 0, -1.0).otherwise(1.0) * boost

    def score_word(hit: Column, phrase: Column) -> Column:
        def apply_modifier(valence: Column, lag: Column) -> Column:
            position = hit - lag
            modifier = get(entries, position)
            boost = (modifier["valence"] + get_caps_boost(position)) * element_at(
                lit(list(BOOSTER_FACTORS)), lag
            )
            is_never_so = (words[position] == "never") & words[position + 1].isin(
                "so", "this"
            )
            negation = when(is_never_so, element_at(lit(list(NEVER_SO_FACTORS)), lag))
            return (
                when(modifier["kind"] == "booster", apply_boost(valence, boost))
                .when(
                    modifier["kind"] == "negator",
                    valence * negation.otherwise(NEGATION_FACTOR),
                )
                .otherwise(valence)
            )

        modified = aggregate(
            lit([1, 2, 3]),
            apply_boost(entries[hit]["valence"], get_caps_boost(hit)),
            apply_modifier,
        )
        valence = when(phrase["kind"] == "idiom", phrase["valence"]).otherwise(modified)
        two_back = coalesce(get(words, hit - 2), lit(""))
        follows_least = (get(words, hit - 1) == "least") & ~two_back.isin("at", "very")
        least_factor = when(follows_least, NEGATION_FACTOR).otherwise(1.0)
        but_factor = (
            when(hit < but, BEFORE_BUT_FACTOR)
            .when(but.between(0, hit - 1), AFTER_BUT_FACTOR)
            .otherwise(1.0)
        )
        is_kind_of = (words[hit] == "kind") & (get(words, hit + 1) == "of")
        return when(is_kind_of, 0.0).otherwise(valence * least_factor * but_factor)

    return zip_with("_hits", "_phrases", score_word)


def punctuation_emphasis(text: str) -> Column:
    """Return the intensity added by a text's exclamation and question marks."""
    n_exclamations, n_questions = (
        octet_length(quoted(text)) - octet_length(replace(quoted(text), lit(mark)))
        for mark in "!?"
    )
    question_boost = when(n_questions > 3, MANY_QUESTIONS_GAIN).when(
        n_questions > 1, QUESTION_GAIN * n_questions
    )
    return EXCLAMATION_GAIN * least(
        n_exclamations, lit(MAX_EXCLAMATIONS)
    ) + question_boost.otherwise(0.0)


def valence_sums() -> dict[str, Column]:
    """Return the total, positive and negative valence sums and neutral count. Reads ``_valences`` and ``_tokens``."""
    zero = lit(0.0)
    return {
        "_sum": aggregate("_valences", zero, lambda acc, value: acc + value),
        "_pos": aggregate(
            "_valences",
            zero,
            lambda acc, value: acc + when(value > 0, value + 1).otherwise(0),
        ),
        "_neg": aggregate(
            "_valences",
            zero,
            lambda acc, value: acc + when(value < 0, 1 - value).otherwise(0),
        ),
        "_neu": array_size("_tokens")
        - array_size(F.filter("_valences", lambda value: value != 0)),
    }


def scores() -> Column:
    """Return the four scores as a struct, null for null text. Reads the ``valence_sums`` columns and ``_emphasis``."""
    valence_sum, pos_sum, neg_sum, neu, emphasis = map(
        col, ("_sum", "_pos", "_neg", "_neu", "_emphasis")
    )
    pos = pos_sum + when(pos_sum - neg_sum > _EPSILON, emphasis).otherwise(0.0)
    neg = neg_sum + when(neg_sum - pos_sum > _EPSILON, emphasis).otherwise(0.0)
    total = greatest(pos + neg + neu, lit(1.0))
    intensity = when(
        F.abs(valence_sum) > _EPSILON, valence_sum + signum(valence_sum) * emphasis
    ).otherwise(0.0)
    return when(
        valence_sum.isNotNull(),
        struct(
            F.round(neg / total, 3).alias("neg"),
            F.round(neu / total, 3).alias("neu"),
            F.round(pos / total, 3).alias("pos"),
            F.round(
                intensity / sqrt(intensity * intensity + COMPOUND_DAMPING), 4
            ).alias("compound"),
        ),
    )


def sentiment_class(compound_col: str = "compound") -> Column:
    """Classify a compound score as 'positive', 'negative' or 'neutral'. Returns null for a null score."""
    score = col(quoted(compound_col))
    return (
        when(score >= NEUTRAL_BAND, "positive")
        .when(score <= -NEUTRAL_BAND, "negative")
        .when(score.isNotNull(), "neutral")
    )


def star_class(star_col: str = "review_star") -> Column:
    """Map a star rating to a sentiment class, with three stars as neutral. Returns null for a null rating."""
    stars = col(quoted(star_col))
    return (
        when(stars < 3, "negative")
        .when(stars == 3, "neutral")
        .when(stars > 3, "positive")
    )

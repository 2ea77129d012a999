"""Lexicon-based sentiment analysis: scores, per-token valences and lexicon coverage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_position,
    col,
    concat,
    count_if,
    exists,
    explode,
    get,
    inline,
    lit,
    lower,
    posexplode,
    struct,
    transform,
    when,
    zip_with,
)

from starsift.functions import sentiment as rules
from starsift.functions.columns import quoted, with_column_evaluated_once
from starsift.functions.text import sentiment_tokens
from starsift.operators.rows import expand_struct
from starsift.operators.word_table import WordTable


class SentimentAnalyzer:
    """Scores text with a lexicon of (token, kind, valence), whose kinds are word, booster, negator and idiom."""

    def __init__(self, lexicon_df: DataFrame):
        self._lexicon = WordTable(
            lexicon_df.select(col("token").alias("word"), "kind", "valence")
        )

    def score_as_struct(
        self, df: DataFrame, text: str, output: str = "scores"
    ) -> DataFrame:
        """Add a struct column of ``neg``, ``neu``, ``pos`` and ``compound``, which is null for null text."""
        sums_df = self._with_valences(df, text).withColumns(
            {**rules.valence_sums(), "_emphasis": rules.punctuation_emphasis(text)}
        )
        return with_column_evaluated_once(sums_df, output, rules.scores()).select(
            *map(quoted, [*df.columns, output])
        )

    def score(self, df: DataFrame, text: str) -> DataFrame:
        """Add the ``neg``, ``neu`` and ``pos`` proportions and a ``compound`` score in [-1, 1]."""
        return expand_struct(self.score_as_struct(df, text, "_scores"), "_scores")

    def classify(self, df: DataFrame, text: str) -> DataFrame:
        """Add the scores and a ``sentiment`` label: positive, negative or neutral."""
        return self.score(df, text).withColumn("sentiment", rules.sentiment_class())

    def explain(self, df: DataFrame, key: str, text: str) -> DataFrame:
        """Return one row per lexicon word in each text, with its context-adjusted valence."""

        def build_entry(position: Column, valence: Column) -> Column:
            return struct(
                position.alias("token_pos"),
                col("_words")[position].alias("token"),
                valence.alias("valence"),
            )

        token_valences = zip_with("_hits", "_valences", build_entry)
        return self._with_valences(df, text).select(quoted(key), inline(token_valences))

    def _with_valences(self, df: DataFrame, text: str) -> DataFrame:
        annotated_df = self._lexicon.look_up(
            _with_tokens(df, text), "_words", "_entries"
        ).withColumns(
            {
                "_hits": array_compact(
                    transform(
                        "_entries", lambda entry, i: when(entry["kind"] == "word", i)
                    )
                ),
                "_but": array_position("_words", "but") - 1,
            }
        )
        bigrams = transform(
            "_hits", lambda i: concat(get("_words", i - 1), lit(" "), get("_words", i))
        )
        return self._lexicon.look_up(annotated_df, bigrams, "_phrases").withColumn(
            "_valences", rules.valences()
        )


def lexicon_coverage(df: DataFrame, text: str, lexicon_df: DataFrame) -> DataFrame:
    """Return each token produced by the sentiment tokenizer, with its lexicon kind, if any, and occurrence counts."""
    all_caps_words = F.filter(
        "_words",
        lambda _, i: col("_mixed_case")
        & col("_tokens")[i].rlike(rules.ALL_CAPS_PATTERN),
    )
    words_by_metric = {
        "n": col("_words"),
        "n_shouted": all_caps_words,
        "n_reviews": array_distinct("_words"),
    }
    counts_df = (
        _with_tokens(df, text)
        .select(posexplode(array(*words_by_metric.values())).alias("tally", "words"))
        .select("tally", explode("words").alias("token"))
        .groupBy("token")
        .agg(
            *(
                count_if(col("tally") == index).alias(name)
                for index, name in enumerate(words_by_metric)
            )
        )
    )
    return counts_df.join(lexicon_df, "token", "left").select(
        "token", "kind", "n", "n_shouted", "n_reviews"
    )


def _with_tokens(df: DataFrame, text: str) -> DataFrame:
    """Add token columns and a ``_mixed_case`` flag. All-caps tokens count as emphasis only in mixed-case text."""
    return df.withColumn("_tokens", sentiment_tokens(text)).withColumns(
        {
            "_words": transform("_tokens", lambda token: lower(token)),
            "_mixed_case": exists(
                "_tokens", lambda token: ~token.rlike(rules.ALL_CAPS_PATTERN)
            ),
        }
    )

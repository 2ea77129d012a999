"""Text cleaning: expand contractions, normalize, remove stop words and lemmatize."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_compact,
    array_size,
    coalesce,
    col,
    concat_ws,
    lit,
    lower,
    posexplode,
    replace,
    rlike,
    struct,
    transform,
    when,
    zip_with,
)

from starsift.functions.columns import quoted, with_column_evaluated_once
from starsift.functions.text import (
    TYPOGRAPHIC_APOSTROPHE,
    WORD,
    split_at_word_boundaries,
    normalized_words,
)
from starsift.operators.word_table import WordTable
from starsift.runtime import run_concurrently
from starsift.sources.tables import CONTRACTION_SCHEMA, LEMMA_SCHEMA, STOP_WORD_SCHEMA

LANGUAGE_SETTING = "starsift.text.language"
DEFAULT_LANGUAGE = "english"

# Separates the language from the word in a lookup key. It counts as whitespace, so it never appears in a token.
_LANGUAGE_SEPARATOR = "\x1f"


class TextCleaner:
    """Cleans a text column using the given lookup tables. Rows with null text are dropped.

    The tables are ``contractions`` (form, expansion), ``stop_words`` (list_name, word) and ``lemmas`` (lang,
    form, lemma); each stop word list is named after its language. Texts are assumed to be in ``language`` unless
    ``language_column`` provides a per-row language. Lemmatization is skipped if ``lemmas`` is omitted.
    """

    def __init__(
        self,
        contractions: DataFrame,
        stop_words: DataFrame,
        lemmas: DataFrame | None = None,
        language: str = DEFAULT_LANGUAGE,
        language_column: str | None = None,
    ):
        self.language = language
        self.language_column = language_column
        words = stop_words.select(col("list_name").alias("lang"), "word")
        words = words.withColumns(
            {"is_stop": lit(True), "lemma": lit(None).cast("string")}
        )
        if lemmas is not None:
            words = words.union(lemmas.select("lang", "form", lit(None), "lemma"))
        if language_column is None:
            words = words.filter(col("lang") == language)
        else:
            words = words.withColumn(
                "word", concat_ws(_LANGUAGE_SEPARATOR, "lang", "word")
            )
        valid_contractions = contractions.filter(rlike("form", lit(rf"\A{WORD}\z")))
        self._contractions, self._words = run_concurrently(
            contractions.sparkSession,
            [
                lambda: WordTable(
                    valid_contractions.select(col("form").alias("word"), "expansion")
                ),
                lambda: WordTable(words.drop("lang")),
            ],
        )

    @classmethod
    def load(
        cls,
        spark: SparkSession,
        data_dir: str,
        language: str | None = None,
        language_column: str | None = None,
    ) -> TextCleaner:
        """Create a cleaner from the tables in ``data_dir``. ``language`` defaults to ``starsift.text.language``."""
        return cls(
            spark.read.schema(CONTRACTION_SCHEMA).parquet(
                f"{data_dir}/contractions.parquet"
            ),
            spark.read.schema(STOP_WORD_SCHEMA).parquet(
                f"{data_dir}/stop_words.parquet"
            ),
            spark.read.schema(LEMMA_SCHEMA).parquet(f"{data_dir}/lemmas.parquet"),
            language or spark.conf.get(LANGUAGE_SETTING, DEFAULT_LANGUAGE),
            language_column,
        )

    def expand_contractions(
        self, df: DataFrame, text: str, output: str = "expanded_text"
    ) -> DataFrame:
        """Add the text with whole-word contractions expanded, and the number of expansions as ``n_expanded``."""
        texts = df.filter(col(quoted(text)).isNotNull())
        split_df = texts.withColumn(
            "_pieces", split_at_word_boundaries(text, self._contractions.inlined_words)
        )

        def to_lookup_key(segment: Column) -> Column:
            return when(
                ~segment.contains(" "),
                lower(replace(segment, lit(TYPOGRAPHIC_APOSTROPHE), lit("'"))),
            )

        replaced = zip_with(
            "_pieces",
            "_forms",
            lambda segment, entry: coalesce(entry["expansion"], segment),
        )
        expanded = self._contractions.look_up(
            split_df, transform("_pieces", to_lookup_key), "_forms"
        ).withColumns(
            {
                output: concat_ws("", replaced),
                "n_expanded": array_size(array_compact("_forms")),
            }
        )
        return expanded.drop("_pieces", "_forms")

    def tokenize(self, df: DataFrame, text: str) -> DataFrame:
        """Return one row per token, replacing the text with ``token_pos``, ``token``, ``is_stop`` and ``lemma``."""

        def annotate_token(token: Column, entry: Column) -> Column:
            is_stop = entry["is_stop"].eqNullSafe(True)
            lemma = coalesce(entry["lemma"], token)
            return struct(
                token.alias("token"), is_stop.alias("is_stop"), lemma.alias("lemma")
            )

        tokens = zip_with("_tokens", "_entries", annotate_token)
        exploded = self._with_tokens(df, text).select(
            "*", posexplode(tokens).alias("token_pos", "_token")
        )
        return (
            exploded.drop(text)
            .select("*", "_token.*")
            .drop("_tokens", "_entries", "_token")
        )

    def clean(
        self,
        df: DataFrame,
        text: str,
        output: str = "cleaned_text",
        drop_stop_words: bool = True,
        lemmatize: bool = True,
    ) -> DataFrame:
        """Add the cleaned text, which is empty if no words remain.

        Stop words are matched before lemmatization, so the output may contain a lemma that is a stop word.
        """

        def clean_token(token: Column, entry: Column) -> Column:
            word = coalesce(entry["lemma"], token) if lemmatize else token
            return (
                when(entry["is_stop"], None).otherwise(word)
                if drop_stop_words
                else word
            )

        cleaned = concat_ws(" ", zip_with("_tokens", "_entries", clean_token))
        return with_column_evaluated_once(
            self._with_tokens(df, text), output, cleaned
        ).drop("_tokens", "_entries")

    def look_up(self, df: DataFrame, tokens: str, output: str) -> DataFrame:
        """Add the (is_stop, lemma) entry for each token in an array column, or null where there is no match."""
        if self.language_column is None:
            return self._words.look_up(df, tokens, output)
        language = coalesce(self.language_column, lit(self.language))
        keys = transform(
            tokens, lambda token: concat_ws(_LANGUAGE_SEPARATOR, language, token)
        )
        return self._words.look_up(df, keys, output)

    def _with_tokens(self, df: DataFrame, text: str) -> DataFrame:
        expanded = self.expand_contractions(df, text, "_tokens").drop("n_expanded")
        return self.look_up(
            expanded.withColumn("_tokens", normalized_words("_tokens")),
            "_tokens",
            "_entries",
        )

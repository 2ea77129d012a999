"""Lemmatization with part-of-speech (POS) tagging, which distinguishes "the building" from "is building"."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    create_map,
    get,
    inline,
    left,
    length,
    lit,
    min_by,
    posexplode,
    regexp_replace,
    struct,
    transform,
    when,
    zip_with,
)

from starsift.functions.columns import collection_literal, with_column_evaluated_once
from starsift.functions.text import normalize, split_on_spaces
from starsift.operators.cleaning import TextCleaner
from starsift.operators.word_table import WordTable
from starsift.runtime import materialize

# Returns the (token, POS tag, lemma) triples for each text in a batch.
Tagger = Callable[[list[str]], Iterable[list[tuple[str, str, str]]]]

# English function words, keyed by the POS tag that usually follows them.
CUE_WORDS = {
    "NOUN": "a an the this these those my your his her its our their another",
    "VERB": "i you he she we they to will would can could should must been",
    "ADJ": "very really so too quite extremely much far",
}

# (suffix, replacement) pairs for regular English inflections, keyed by POS tag.
SUFFIX_RULES = {
    "NOUN": (("ies", "y"), ("s", ""), ("es", ""), ("ves", "f")),
    "VERB": (
        ("ies", "y"),
        ("ied", "y"),
        ("s", ""),
        ("es", ""),
        ("ed", "e"),
        ("ed", ""),
        ("ing", "e"),
        ("ing", ""),
    ),
    "ADJ": (
        ("ier", "y"),
        ("iest", "y"),
        ("er", "e"),
        ("er", ""),
        ("est", "e"),
        ("est", ""),
    ),
}

# The irregular forms of the English auxiliary verbs.
AUXILIARIES = {
    "be": "be am is are was were been being",
    "have": "have has had having",
    "do": "do does did done doing",
}

_TAG_BY_CUE_WORD = {
    word: tag for tag, words in CUE_WORDS.items() for word in words.split()
}
_UNKNOWN_TAG = "X"


def prepare_for_tagging(df: DataFrame, text: str, cleaner: TextCleaner) -> DataFrame:
    """Expand contractions in the ``text`` column and normalize it, dropping rows where it is null."""
    return (
        cleaner.expand_contractions(df, text, text)
        .drop("n_expanded")
        .withColumn(text, normalize(text))
    )


def lemmatize_with_tagger(
    prepared_df: DataFrame,
    text: str,
    cleaner: TextCleaner,
    load_tagger: Callable[[], Tagger],
) -> DataFrame:
    """Add the aligned arrays ``tokens``, ``tags`` and ``lemmas``, and ``cleaned_text`` without stop words.

    The tagger receives the full text, including stop words. ``load_tagger`` runs on the executors, once per task.
    """
    arrow_type = pa.list_(
        pa.struct([(name, pa.string()) for name in ("token", "tag", "lemma")])
    )

    @arrow_udf("array<struct<token: string, tag: string, lemma: string>>")
    def tag_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tagger = load_tagger()
        for texts in batches:
            yield pa.array(list(tagger(texts.to_pylist())), arrow_type)

    return _with_cleaned_text(
        with_column_evaluated_once(prepared_df, "_tagged", tag_batches(text)), cleaner
    )


def _with_cleaned_text(tagged_df: DataFrame, cleaner: TextCleaner) -> DataFrame:
    arrays_df = tagged_df.withColumns(
        {f"{name}s": col(f"_tagged.{name}") for name in ("token", "tag", "lemma")}
    )
    content_lemmas = zip_with(
        "lemmas",
        "_entries",
        lambda lemma, entry: when(~entry["is_stop"].eqNullSafe(True), lemma),
    )
    enriched_df = cleaner.look_up(arrays_df.drop("_tagged"), "tokens", "_entries")
    return enriched_df.withColumn("cleaned_text", concat_ws(" ", content_lemmas)).drop(
        "_entries"
    )


def spacy_tagger(model_name: str) -> Tagger:
    """Load a spaCy tagger. Pass ``lambda: spacy_tagger(name)``; executors need spaCy and the model installed."""
    try:
        import spacy
    except ImportError as error:
        raise ImportError(
            "spacy_tagger needs the spacy package and the model on every executor"
        ) from error
    nlp = spacy.load(model_name, exclude=["parser", "ner"])
    nlp.max_length = 2**31

    def tag_texts(texts: list[str]) -> Iterable[list[tuple[str, str, str]]]:
        return (
            [(token.text, token.pos_, token.lemma_) for token in doc]
            for doc in nlp.pipe(texts)
        )

    return tag_texts


def learn_word_forms(prepared_df: DataFrame, text: str) -> DataFrame:
    """Learn a lightweight English lexicon from unlabeled text, for use when no pretrained model is available.

    Each ``word`` gets the ``tags`` whose cue words it follows more than once, the most frequent tag (``usual``), and
    its ``NOUN``, ``VERB`` and ``ADJ`` stems. A suffix is stripped only if the stem is also observed with that POS tag.
    """
    tokens = col("tokens")
    tagged_tokens = transform(
        tokens,
        lambda word, index: struct(
            word.alias("word"), _tag_from_previous_token(tokens, index).alias("tag")
        ),
    )
    occurrences_df = prepared_df.select(split_on_spaces(text).alias("tokens")).select(
        inline(tagged_tokens)
    )
    counts_df = materialize(occurrences_df.groupBy("word", "tag").count())
    frequent_tags_df = counts_df.filter(col("tag").isNotNull() & (col("count") > 1))
    word_tags_df = frequent_tags_df.groupBy("word").agg(
        collect_list("tag").alias("tags"),
        min_by("tag", struct(-col("count"), "tag")).alias("usual"),
    )

    rule_rows = [
        {"tag": tag, "ending": old, "instead": new}
        for tag, pairs in SUFFIX_RULES.items()
        for old, new in pairs
    ]
    rules = collection_literal(
        rule_rows, "array<struct<tag: string, ending: string, instead: string>>"
    )
    word = col("word")
    stem = concat(left(word, length(word) - length("rule.ending")), "rule.instead")
    candidate_stems = array(stem, regexp_replace(stem, r"(.)\1$", "$1"))
    stems_df = (
        counts_df.select("word")
        .distinct()
        .select("word", posexplode(rules).alias("preference", "rule"))
        .filter(
            word.endswith(col("rule.ending"))
            & ~word.endswith("ss")
            & (length(stem) > 2)
        )
        .select(
            "word",
            "rule.tag",
            "preference",
            posexplode(candidate_stems).alias("undoubled", "stem"),
        )
        .join(
            frequent_tags_df.select(word.alias("stem"), "tag"),
            ["stem", "tag"],
            "left_semi",
        )
        .groupBy("word")
        .pivot("tag", list(SUFFIX_RULES))
        .agg(F.min(struct("preference", "undoubled", "stem")))
        .select("word", *(col(f"{tag}.stem").alias(tag) for tag in SUFFIX_RULES))
    )
    return word_tags_df.join(stems_df, "word", "full")


def lemmatize_with_word_forms(
    prepared_df: DataFrame, text: str, cleaner: TextCleaner, forms_df: DataFrame
) -> DataFrame:
    """Add the same columns as ``lemmatize_with_tagger``, using a ``learn_word_forms`` table of any size.

    Each word gets the POS tag implied by the previous token, unless it has only been observed with other tags.
    """
    tokens = col("tokens")
    aux_lemmas = {
        form: lemma
        for lemma, inflections in AUXILIARIES.items()
        for form in inflections.split()
    }

    def annotate_token(token: Column, index: Column) -> Column:
        form = get("_forms", index)
        context_tag = _tag_from_previous_token(tokens, index)
        aux_lemma = collection_literal(aux_lemmas, "map<string, string>")[token]
        tag = coalesce(
            when(aux_lemma.isNotNull(), "AUX"),
            when(
                form["tags"].isNull() | array_contains(form["tags"], context_tag),
                context_tag,
            ),
            form["usual"],
            when(form["NOUN"].isNotNull(), "NOUN")
            .when(form["VERB"].isNotNull(), "VERB")
            .otherwise(_UNKNOWN_TAG),
        )
        stem = create_map(
            *(part for name in SUFFIX_RULES for part in (lit(name), form[name]))
        )[tag]
        return struct(
            token.alias("token"),
            tag.alias("tag"),
            coalesce(aux_lemma, stem, token).alias("lemma"),
        )

    enriched_df = WordTable(forms_df).look_up(
        prepared_df.withColumn("tokens", split_on_spaces(text)), "tokens", "_forms"
    )
    tagged_df = with_column_evaluated_once(
        enriched_df, "_tagged", transform(tokens, annotate_token)
    )
    return _with_cleaned_text(tagged_df.drop("_forms"), cleaner)


def _tag_from_previous_token(tokens: Column, index: Column) -> Column:
    """Return the POS tag implied by the token before ``index``, or null if there is none."""
    return collection_literal(_TAG_BY_CUE_WORD, "map<string, string>")[
        get(tokens, index - 1)
    ]

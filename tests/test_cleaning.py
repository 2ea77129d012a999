import random

import pytest
import regex

from starsift.functions.text import normalize, terms
from starsift.operators.cleaning import TextCleaner
from starsift.operators.sentiment import SentimentAnalyzer
from starsift.operators.word_table import INLINE_ROWS_SETTING
from starsift.plans import text as text_jobs
from starsift.runtime import create_small_table
from starsift.sources.tables import FEED_SCHEMA
from tests import brute_force
from tests.comparison import assert_same_rows, physical_plan
from tests.odd_tables import CONTRACTIONS, EDGE_CASE_WORDS, SEPARATORS, random_text

NORMALIZATION_CASES = {
    "Niño 42, ¡qué_bien!": "niño qué_bien",
    "well-made.Great 5/5": "wellmadegreat",
    "x² ½ \N{ARABIC-INDIC DIGIT THREE}a": "x² ½ a",
    "cafe\N{COMBINING ACUTE ACCENT} ok": "cafe ok",
    "a\xa0b\x1cc\td\n": "a b c d",
    "İstanbul ΟΔΟΣ ΟΣ1Α": "istanbul οδος οσα",
    "123 !!!": "",
    "love \N{HEAVY BLACK HEART}\N{VARIATION SELECTOR-16} it": "love it",
    "𝒜😀𐐀 𝟙": "𝒜𐐨",
}


@pytest.fixture(scope="module")
def texts() -> list[str]:
    """Return synthetic reviews and fuzzed strings that exercise edge cases in the cleaning rules."""
    rng = random.Random(1)
    fragments = [
        *EDGE_CASE_WORDS,
        *SEPARATORS,
        *"'’_.!-1éΣ\x00\x85",
        "\N{KELVIN SIGN}inda",
    ]
    fuzzed_texts = [
        "".join(rng.choices(fragments, k=rng.randint(1, 8))) for _ in range(1500)
    ]
    return [
        text for text in (random_text(rng) for _ in range(500)) if text is not None
    ] + fuzzed_texts


def create_text_df(spark, texts):
    return create_small_table(spark, zip(texts), "text string").repartition(2)


def test_normalize_matches_expected_output(spark):
    assert (
        dict(
            create_text_df(spark, NORMALIZATION_CASES)
            .select("text", normalize("text"))
            .collect()
        )
        == NORMALIZATION_CASES
    )


def test_terms_are_runs_of_two_or_more_word_characters(spark, texts):
    texts = [text for text in texts + list(NORMALIZATION_CASES) if "Σ" not in text]
    expected = [(text, regex.findall(r"[\pL\pN_]{2,}", text.lower())) for text in texts]
    assert_same_rows(
        create_text_df(spark, texts).select("text", terms("text")).collect(), expected
    )


@pytest.mark.parametrize("inline_rows", [1000, 0], ids=["inlined", "joined"])
def test_cleaning_matches_brute_force(spark, odd_dir, configure, texts, inline_rows):
    configure(INLINE_ROWS_SETTING, inline_rows)
    cleaner = TextCleaner.load(spark, odd_dir)
    texts_df = create_text_df(spark, [*texts, None])
    expanded_df = cleaner.expand_contractions(texts_df, "text").drop("n_expanded")
    assert_same_rows(
        expanded_df.collect(), [(text, brute_force.expand(text)) for text in texts]
    )
    assert_same_rows(
        cleaner.clean(texts_df, "text").collect(),
        [(text, brute_force.clean(text)) for text in texts],
    )


def test_large_contraction_table_uses_per_token_lookup(spark, odd_dir, texts):
    contractions_df = create_small_table(
        spark,
        CONTRACTIONS + [(f"slang{n}", "x") for n in range(300)],
        "form string, expansion string",
    )
    cleaner = TextCleaner(
        contractions_df, spark.read.parquet(f"{odd_dir}/stop_words.parquet")
    )
    expanded_df = cleaner.expand_contractions(create_text_df(spark, texts), "text")
    assert_same_rows(
        expanded_df.drop("n_expanded").collect(),
        [(text, brute_force.expand(text)) for text in texts],
    )


def test_configured_language_applies_to_all_rows(spark, odd_dir):
    cleaner = TextCleaner.load(spark, odd_dir, language="spanish")
    cleaned_df = cleaner.clean(
        create_text_df(spark, ["El niños, MÁS mas the"]), "text", output="text"
    )
    assert cleaned_df.collect() == [("niño mas the",)]


def test_large_text_is_cleaned_without_truncation(spark, odd_dir):
    text = "We don't love the cables, " * 40_000 + "plain " * 100_000 + "end"
    cleaned_df = TextCleaner.load(spark, odd_dir).clean(
        create_text_df(spark, [text]), "text"
    )
    assert cleaned_df.first().cleaned_text == brute_force.clean(text)


def test_downstream_filter_adds_no_shuffle_or_duplicate_evaluation(spark, odd_dir):
    cleaned_df = TextCleaner.load(spark, odd_dir).clean(
        spark.read.parquet(f"{odd_dir}/reviews.parquet"), "review_text"
    )
    analyzer = SentimentAnalyzer(
        spark.read.parquet(f"{odd_dir}/sentiment_lexicon.parquet")
    )
    scored_df = analyzer.classify(cleaned_df, "cleaned_text").filter(
        "compound > 0 AND cleaned_text != ''"
    )
    plan = physical_plan(scored_df.select("review_id", "sentiment"))
    assert "Exchange" not in plan and "Python" not in plan
    assert plan.count("regexp_extract_all(") == 2
    assert "ReadSchema: struct<review_id:bigint,review_text:string>" in plan


def test_join_based_lookup_rejects_streaming_input(spark, odd_dir, configure):
    configure(INLINE_ROWS_SETTING, 0)
    stream_df = spark.readStream.schema(FEED_SCHEMA).parquet(f"{odd_dir}/review_feed.*")
    with pytest.raises(ValueError, match="inline"):
        TextCleaner.load(spark, odd_dir).clean(stream_df, "review_text")


def test_clean_text_logs_dropped_rows_and_accepts_custom_columns(
    spark, odd_dir, caplog
):
    with caplog.at_level("INFO", "starsift"):
        cleaned_df = text_jobs.clean_text(
            spark, odd_dir, text_column="reviewer_name", cleaned_column="name"
        )
    assert cleaned_df.columns[-1] == "name"
    assert f"dropped {300 - cleaned_df.count()} reviews" in caplog.text

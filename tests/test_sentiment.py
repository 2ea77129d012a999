import random

import pytest

from starsift.functions.text import sentiment_tokens
from starsift.operators.sentiment import SentimentAnalyzer
from starsift.operators.word_table import INLINE_ROWS_SETTING
from starsift.runtime import create_small_table
from starsift.sources.tables import SCHEMAS
from tests import brute_force
from tests.comparison import assert_same_rows
from tests.odd_tables import random_text

GOOD, BAD = 1.90113, -2.50271

# Expected valence of the last lexicon word in each text.
VALENCE_RULE_CASES = {
    "good": GOOD,
    "GOOD phone": GOOD + 0.733,
    "GOOD PHONE": GOOD,
    "BAD phone": BAD - 0.733,
    "very bad": BAD - 0.293,
    "VERY good": GOOD + 0.293 + 0.733,
    "barely the good": GOOD - 0.293 * 0.95,
    "very the the good": GOOD + 0.293 * 0.9,
    "very the the the good": GOOD,
    "not a good": GOOD * -0.74,
    "not very good": (GOOD + 0.293) * -0.74,
    "very not good": GOOD * -0.74 - 0.293 * 0.95,
    "never this good": GOOD * 1.5,
    "never so the good": (GOOD + 0.293 * 0.95) * 1.25,
    "not half bad": 1.07185,
    "least good": GOOD * -0.74,
    "at least good": GOOD,
    "kind of": 0.0,
    "good but": GOOD * 0.5,
    "but good but": GOOD * 1.5,
    "phone :)": 1.73287,
}

POLARITY_SCORE_CASES = [
    ("good", 0, 0, 1, 0.4404),
    ("not good", 0.706, 0.294, 0, -0.3412),
    ("very good", 0, 0.238, 0.762, 0.4927),
    ("GOOD phone", 0, 0.216, 0.784, 0.5622),
    ("good!!", 0, 0, 1, 0.5399),
    ("good but bad", 0.617, 0.130, 0.253, -0.5859),
    ("the phone!!!", 0, 1, 0, 0),
    ("a", 0, 0, 0, 0),
    (None, None, None, None, None),
]


def test_applies_valence_rules(spark, odd_dir):
    analyzer = SentimentAnalyzer(
        spark.read.parquet(f"{odd_dir}/sentiment_lexicon.parquet")
    )
    explained_df = analyzer.explain(
        create_small_table(spark, zip(VALENCE_RULE_CASES), "text string"),
        "text",
        "text",
    )
    assert_same_rows(
        explained_df.select("text", "valence").collect(), VALENCE_RULE_CASES.items()
    )


def test_polarity_scores_match_known_values(spark):
    lexicon_rows = [
        ("good", "word", 1.9),
        ("bad", "word", -2.5),
        ("very", "booster", 0.293),
        ("not", "negator", 0.0),
    ]
    analyzer = SentimentAnalyzer(
        create_small_table(spark, lexicon_rows, SCHEMAS["sentiment_lexicon"])
    )
    texts_df = create_small_table(
        spark, [row[:1] for row in POLARITY_SCORE_CASES], "text string"
    )
    assert_same_rows(analyzer.score(texts_df, "text").collect(), POLARITY_SCORE_CASES)


def test_tokens_match_brute_force(spark):
    rng = random.Random(2)
    texts = [
        "".join(rng.choices([*"abZé1:).,!'😀  \n\xa0", "ab"], k=rng.randint(0, 10)))
        for _ in range(3000)
    ]
    tokens_df = create_small_table(spark, zip(texts), "text string").select(
        "text", sentiment_tokens("text")
    )
    assert_same_rows(
        tokens_df.collect(),
        [(text, brute_force.sentiment_tokens(text)) for text in texts],
    )


@pytest.mark.parametrize("inline_rows", [1000, 0], ids=["inlined", "joined"])
def test_scores_match_brute_force(spark, odd_dir, configure, inline_rows):
    configure(INLINE_ROWS_SETTING, inline_rows)
    rng = random.Random(3)
    texts = [random_text(rng, 25) for _ in range(2000)] + [
        "not bad, " * 50_000 + "but GOOD",
        "!" * 100_000 + " good",
    ]
    texts_df = create_small_table(spark, zip(texts), "text string").repartition(2)
    analyzer = SentimentAnalyzer(
        spark.read.parquet(f"{odd_dir}/sentiment_lexicon.parquet")
    )
    scored_df = analyzer.score(texts_df, "text")
    expected = [
        (text, *([None] * 4 if text is None else brute_force.scores(text)))
        for text in texts
    ]
    assert_same_rows(scored_df.collect(), expected)

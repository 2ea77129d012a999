import sys
from types import SimpleNamespace

import pytest

from starsift.operators import tagging
from starsift.operators.cleaning import TextCleaner
from starsift.operators.word_table import INLINE_ROWS_SETTING
from starsift.plans import text as text_jobs
from starsift.runtime import create_small_table
from tests import brute_force


def test_custom_tagger_receives_full_texts_and_supplies_lemmas(spark, odd_dir):
    def tagger(texts):
        return [
            [
                (word, "X", f"{word}{position}")
                for position, word in enumerate(text.split())
            ]
            for text in texts
        ]

    cleaner = TextCleaner.load(spark, odd_dir)
    texts_df = create_small_table(
        spark,
        [(1, "We DON'T love it, 2 cables!"), (2, ""), (3, None)],
        "id int, text string",
    )
    prepared_df = tagging.prepare_for_tagging(texts_df, "text", cleaner)
    tagged_df = tagging.lemmatize_with_tagger(
        prepared_df, "text", cleaner, lambda: tagger
    )
    assert dict(tagged_df.select("id", "cleaned_text").collect()) == {
        1: "love3 cables5",
        2: "",
    }


@pytest.mark.parametrize("inline_rows", [1000, 0], ids=["inlined", "joined"])
def test_learned_word_forms_select_lemmas_by_part_of_speech(
    spark, odd_dir, configure, inline_rows
):
    cleaner = TextCleaner.load(spark, odd_dir)
    configure(INLINE_ROWS_SETTING, inline_rows)
    corpus = [
        "the building",
        "we build",
        "been building",
        "i stop",
        "a battery",
        "really thin",
    ] * 2
    texts = [
        "the building",
        "been building",
        "we stopped",
        "my batteries",
        "much thinner",
        "the thinner",
        "zzz",
    ]
    texts_df = create_small_table(spark, zip(corpus + texts), "text string")
    tagged_df = tagging.lemmatize_with_word_forms(
        texts_df, "text", cleaner, tagging.learn_word_forms(texts_df, "text")
    )
    last_tag_and_lemma = {
        row.text: (row.tags[-1], row.lemmas[-1]) for row in tagged_df.collect()
    }
    assert [last_tag_and_lemma[text] for text in texts] == [
        ("NOUN", "building"),
        ("VERB", "build"),
        ("VERB", "stop"),
        ("NOUN", "battery"),
        ("ADJ", "thin"),
        ("NOUN", "thinner"),
        ("X", "zzz"),
    ]


def test_lemmatize_job_accepts_custom_tagger(spark, odd_dir):
    def tagger(texts):
        return [[(word, "OWN", word) for word in text.split()] for text in texts]

    rows = text_jobs.lemmatize_with_tagger(
        spark, odd_dir, load_tagger=lambda: tagger
    ).collect()
    assert {tag for row in rows for tag in row.tags} == {"OWN"}


def test_lemmatize_job_preserves_all_tokens(spark, odd_dir):
    texts = dict(
        spark.read.parquet(f"{odd_dir}/reviews.parquet")
        .select("review_id", "review_text")
        .dropna()
        .collect()
    )
    rows = text_jobs.lemmatize_with_tagger(spark, odd_dir).collect()
    assert {row.review_id: row.tokens for row in rows} == {
        key: brute_force.normalize(brute_force.expand(text)).split()
        for key, text in texts.items()
    }
    assert all(len(row.tokens) == len(row.tags) == len(row.lemmas) for row in rows)


def test_lemmas_agree_with_held_out_dictionary(spark, medium_dir):
    dictionary_df = spark.read.parquet(f"{medium_dir}/lemmas.parquet").filter(
        "lang = 'english'"
    )
    tokens_df = text_jobs.lemmatize_with_tagger(spark, medium_dir).selectExpr(
        "inline(arrays_zip(tokens, lemmas))"
    )
    matched_df = tokens_df.join(dictionary_df, tokens_df.tokens == dictionary_df.form)
    counts_df = matched_df.selectExpr(
        "count_if(lemmas = lemma)", "count_if(lemmas != form)", "count(*)"
    )
    n_correct, n_changed, n_total = counts_df.first()
    assert n_correct / n_changed > 0.95
    assert n_correct / n_total > 0.55


def test_spacy_adapter_returns_tokens_tags_and_lemmas(monkeypatch):
    token = SimpleNamespace(text="cables", pos_="NOUN", lemma_="cable")
    pipeline = SimpleNamespace(pipe=lambda texts: [[token] for _ in texts])
    monkeypatch.setitem(
        sys.modules, "spacy", SimpleNamespace(load=lambda name, exclude: pipeline)
    )
    assert list(tagging.spacy_tagger("any")(["cables"])) == [
        [("cables", "NOUN", "cable")]
    ]
    monkeypatch.setitem(sys.modules, "spacy", None)
    with pytest.raises(ImportError, match="every executor"):
        tagging.spacy_tagger("any")

"""Tests for loading language resources. The word lists and vectors are synthetic."""

from starsift.operators.cleaning import TextCleaner
from starsift.operators.sentiment import SentimentAnalyzer
from starsift.runtime import create_small_table
from starsift.sources import language
from starsift.sources.tables import SCHEMAS
from tests.comparison import assert_same_rows


def test_cleaning_with_builtin_stop_words_and_a_lemma_list(spark, tmp_path):
    (tmp_path / "lemmas.txt").write_text(
        "cable\tCables\nleave\tleaves\r\nleaf\tleaves\n\n"
    )
    lemmas_df = language.read_lemmas(spark, str(tmp_path), "english")
    contractions_df = create_small_table(spark, [], SCHEMAS["contractions"])
    cleaner = TextCleaner(
        contractions_df, language.builtin_stop_words(spark), lemmas_df
    )
    texts_df = create_small_table(
        spark, [("The cables and the leaves",)], "text string"
    )
    assert cleaner.clean(texts_df, "text").first().cleaned_text == "cable leaf"


def test_valence_file_is_loaded_as_lexicon_with_modifiers(spark, tmp_path):
    (tmp_path / "valences.txt").write_text(
        "good\t1.5\t0.9\t[1, 2]\nGOOD\t2.5\t0.9\t[2, 3]\ntruly\t1.0\t0.5\t[1]\n"
    )
    analyzer = SentimentAnalyzer(language.read_sentiment_lexicon(spark, str(tmp_path)))
    texts_df = create_small_table(spark, [("not truly good",)], "text string")
    assert_same_rows(
        analyzer.explain(texts_df, "text", "text").drop("text").collect(),
        [(2, "good", 2.293 * -0.74)],
    )


def test_word_vectors_are_read_with_or_without_a_header(spark, tmp_path):
    (tmp_path / "a.vec").write_text("1 2\nlid 0.5 -1e1 \n")
    (tmp_path / "b.txt").write_text('" 1 2\n')
    assert dict(language.read_token_vectors(spark, str(tmp_path)).collect()) == {
        "lid": [0.5, -10],
        '"': [1, 2],
    }

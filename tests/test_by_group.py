"""Grouped fitting matches fitting each group separately, and the Spark job count is the same as for one group."""

import math
import random
import uuid
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, desc

from starsift.operators.by_group import GroupVocabularies
from starsift.operators.ordering import salted_top_k_per_group
from starsift.operators.splits import stratified_folds
from starsift.operators.term_weights import (
    fit_term_weights,
    predict_from_term_weights,
    predict_out_of_fold,
)
from starsift.operators.vocabulary import Vocabulary
from starsift.plans import languages
from starsift.runtime import create_small_table
from tests.comparison import assert_same_rows
from tests.odd_tables import make_edge_case_tables, write_edge_case_tables, write_table

TEXT_SCHEMA = "id bigint, corpus string, label string, text string"


def make_synthetic_texts(n_rows: int, seed: int) -> list[tuple]:
    """Generate one large corpus, two small ones with different term distributions, and one with no terms."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(12)]
    rows = [
        (0, "mute", "b", "a ?"),
        (1, "mute", "a", ""),
        (2, "mute", "b", None),
        (3, "large", "a", "w1 w2 " * 5000),
    ]
    for key in range(len(rows), n_rows):
        corpus, shift = rng.choice([("large", 0)] * 4 + [("small", 4), ("", 8)])
        text = " ".join(
            rng.choices(
                words[shift:] + words[:shift], range(12, 0, -1), k=rng.randint(0, 8)
            )
        )
        rows.append((key, corpus, rng.choice("abc" if corpus else "c"), text))
    return rows


def reference_naive_bayes(
    train: list[tuple], text: str | None, max_features: int
) -> tuple[str, float]:
    def tokenize(document: str | None) -> list[str]:
        return [word for word in (document or "").split() if len(word) > 1]

    term_counts = Counter(term for *_, document in train for term in tokenize(document))
    vocab = sorted(term_counts, key=lambda term: (-term_counts[term], term))[
        :max_features
    ]
    scores = {}
    for label, class_size in sorted(Counter(row[2] for row in train).items()):
        class_tf = Counter(
            term
            for row in train
            if row[2] == label
            for term in tokenize(row[3])
            if term in vocab
        )
        likelihoods = (
            (class_tf[term] + 1) / (class_tf.total() + len(vocab))
            for term in tokenize(text)
            if term in vocab
        )
        scores[label] = math.log(class_size) + math.fsum(map(math.log, likelihoods))
    best_label = max(scores, key=lambda label: round(scores[label], 9))
    return best_label, 1 / sum(
        math.exp(score - scores[best_label]) for score in scores.values()
    )


@pytest.fixture(params=["broadcast", "joined"])
def either_join(request) -> None:
    if request.param == "joined":
        request.getfixturevalue("as_if_large")


def test_salted_top_k_is_exact_for_large_groups(spark):
    df = spark.range(9000).withColumn("group", (col("id") % 9 == 0).cast("int"))
    top_rows = salted_top_k_per_group(df, ["group"], [desc("id")], 1500).collect()
    expected_ids = [
        [key for key in range(9000)[::-1] if (key % 9 == 0) == group][:1500]
        for group in (0, 1)
    ]
    assert_same_rows(
        top_rows,
        [
            (key, group, rank)
            for group in (0, 1)
            for rank, key in enumerate(expected_ids[group], 1)
        ],
    )


@pytest.mark.usefixtures("either_join")
def test_group_vocabularies_and_weights_match_separate_fits(spark):
    train_df, test_df = (
        create_small_table(spark, make_synthetic_texts(80, seed), TEXT_SCHEMA)
        for seed in (1, 2)
    )
    train_df = train_df.dropna(subset=["text"])
    fitted = GroupVocabularies.fit(train_df, "corpus", "text", max_features=6)
    expected_terms, expected_rows = [], []
    for corpus in ("large", "small", ""):
        corpus_vocab = Vocabulary.fit(
            train_df.filter(col("corpus") == corpus), "text", max_features=6
        )
        expected_terms += [
            (corpus, *row) for row in corpus_vocab.table(spark).collect()
        ]
        encoded_df = corpus_vocab.term_rows(
            test_df.filter(col("corpus") == corpus), "id", "text"
        )
        expected_rows += [(key, corpus, *rest) for key, *rest in encoded_df.collect()]
    assert_same_rows(fitted.table.collect(), expected_terms)
    restored = GroupVocabularies(fitted.table, "corpus")
    assert_same_rows(restored.term_rows(test_df, "id", "text").collect(), expected_rows)


@pytest.mark.usefixtures("either_join")
def test_each_group_is_classified_by_its_own_model(spark):
    train = make_synthetic_texts(120, 3)
    test = make_synthetic_texts(60, 4)
    model = fit_term_weights(
        create_small_table(spark, train, TEXT_SCHEMA),
        "text",
        "label",
        max_features=7,
        groups=["corpus"],
    )
    test_df = create_small_table(
        spark, [*test, (-1, "without a model", "a", "w1")], TEXT_SCHEMA
    )
    assert_same_rows(
        predict_from_term_weights(test_df, "id", "text", model, ["corpus"]).collect(),
        [
            (
                key,
                *reference_naive_bayes(
                    [row for row in train if row[1] == corpus], text, 7
                ),
            )
            for key, corpus, _, text in test
        ],
    )


def test_out_of_fold_predictions_have_no_data_leakage(spark):
    folds = stratified_folds(
        create_small_table(spark, make_synthetic_texts(60, 5), TEXT_SCHEMA),
        "id",
        "label",
        4,
    )
    rows = folds.rows.collect()
    assert_same_rows(
        predict_out_of_fold(folds, "id", "text", "label", max_features=5).collect(),
        [
            (
                row.id,
                *reference_naive_bayes(
                    [other[:4] for other in rows if other.fold != row.fold], row.text, 5
                ),
            )
            for row in rows
        ],
    )


def run_language_analysis(
    spark, data_dir, language_names: list[str]
) -> tuple[pa.Table, int]:
    """Assign languages to the edge-case reviews round-robin and return the predictions and Spark job count."""
    data_dir.mkdir()
    write_edge_case_tables(data_dir)
    reviews = [
        (*review[:-1], language_names[i % len(language_names)])
        for i, review in enumerate(make_edge_case_tables()["reviews"])
    ]
    write_table(data_dir / "reviews.parquet", "reviews", reviews)
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    predictions = languages.analyse_reviews_by_language(
        spark, str(data_dir), str(data_dir / "out")
    ).toArrow()
    sc.setLocalProperty("spark.jobGroup.id", None)
    return predictions, len(sc.statusTracker().getJobIdsForGroup(job_group_id))

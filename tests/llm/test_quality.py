import itertools
import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from starsift.llm.quality import (
    LabelModel,
    classify_quality,
    score_document_quality,
    train_quality_scorer,
)


def test_predictions_match_held_out_labels(spark, medium_dir):
    preds = {
        row.doc_id: row.keep
        for row in score_document_quality(
            spark, medium_dir, max_training_rows=500
        ).collect()
    }
    labels = pq.read_table(f"{medium_dir}/labels.parquet").to_pylist()
    assert np.mean([preds[row["doc_id"]] for row in labels if row["quality"]]) > 0.99
    assert (
        np.mean([preds[row["doc_id"]] for row in labels if not row["quality"]]) < 0.05
    )


def test_classifies_mostly_junk_corpus(spark, medium_dir):
    documents, labels = (
        pq.read_table(f"{medium_dir}/{name}.parquet")
        for name in ("documents", "labels")
    )
    labelled = documents.join(labels, "doc_id", join_type="inner").sort_by("doc_id")
    junk, prose = (
        labelled.filter(pc.field("quality") == quality) for quality in (0, 1)
    )
    corpus = spark.createDataFrame(pa.concat_tables([junk, prose[: len(junk) // 4]]))
    classified = classify_quality(corpus, train_quality_scorer(corpus)).collect()
    assert np.mean([row.keep for row in classified if not row.quality]) < 0.05
    assert np.mean([row.keep for row in classified if row.quality]) > 0.95


def test_empty_input(spark, empty_corpus):
    assert score_document_quality(spark, empty_corpus).isEmpty()


def test_posterior_follows_bayes_rule_when_any_vote_is_negative():
    priors = [0.5, 0.3, 0.2]
    negative_rates = [[0.1, 0.2, 0.05], [0.9, 0.8, 0.1], [0.2, 0.7, 0.9]]
    model = LabelModel(
        np.array(priors), np.array(negative_rates), np.array([False, True, True])
    )
    for votes in itertools.product([-1, 0, 1], repeat=3):
        joint = [
            prior
            * math.prod(
                {-1: rate, 0: 1, 1: 1 - rate}[vote]
                for vote, rate in zip(votes, class_rates)
            )
            for prior, class_rates in zip(priors, negative_rates)
        ]
        expected = joint[0] / sum(joint) if -1 in votes else 1
        assert model.posterior(np.array([votes])) == pytest.approx(expected, abs=1e-5)


def test_classifies_mostly_clean_edge_case_documents(odd_documents, odd_rows):
    classified = classify_quality(
        odd_documents, train_quality_scorer(odd_documents)
    ).collect()
    assert len(classified) == len(odd_rows)
    assert all(
        (row.score, row.keep) == (0, False)
        for row in classified
        if not (row.text or "").strip()
    )
    prose = {row["text"] for row in odd_rows[18:60]}
    assert all(row.keep for row in classified if row.text in prose)
    assert len({(row.text, row.score) for row in classified}) == len(
        {row.text for row in classified}
    )


def test_label_model_recovers_ground_truth_accuracies():
    rng = np.random.default_rng(0)
    prose_accuracy = np.array([0.99, 0.95, 0.92, 0.98, 0.97])
    junk_accuracy = np.array([0.9, 0.5, 0.7, 0.3, 0.8])
    is_prose = rng.random((200_000, 1)) < 0.8
    is_correct = rng.random((200_000, 5)) < np.where(
        is_prose, prose_accuracy, junk_accuracy
    )
    votes = np.where(is_correct == is_prose, 1, -1) * (rng.random((200_000, 5)) < 0.8)
    model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert model.prose_share == pytest.approx(0.8, abs=0.01)
    assert model.accuracy_on_prose == pytest.approx(prose_accuracy, abs=0.01)
    assert model.accuracy_on_junk == pytest.approx(junk_accuracy, abs=0.02)


def test_label_model_predicts_no_junk_in_clean_corpus():
    votes = np.array([[1] * 10, [0] * 10, [-1] + [1] * 9, [1] * 5 + [0] * 5])
    assert (
        LabelModel.fit(votes, np.array([90_000, 5000, 2000, 3000])).posterior(votes)
        > 0.9
    ).all()

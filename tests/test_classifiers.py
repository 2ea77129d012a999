import numpy as np
import pytest

from starsift.operators import metrics
from starsift.operators.splits import stratified_folds
from starsift.operators.text_classifier import TextClassifier
from starsift.plans import classification
from starsift.plans.text import clean_text
from starsift.runtime import create_small_table
from starsift.sources.versioned import Outputs
from tests import brute_force
from tests.comparison import assert_same_rows
from tests.odd_tables import write_edge_case_tables, write_table

CLASSES = ["negative", "neutral", "positive"]


def assert_predictions_near_optimum(predictions_df, features, split_rows):
    """Assert that the predictions match a reference logistic regression within tolerance.

    ``features`` maps keys to vectors, and ``split_rows`` lists (key, label, "train" or "test").
    """
    train, test = (
        [row for row in split_rows if row[2] == split] for split in ("train", "test")
    )
    train_x, test_x = (
        np.array([features[row[0]] for row in rows]) for rows in (train, test)
    )
    probabilities = brute_force.logistic_probabilities(
        train_x, np.array([row[1] for row in train]), test_x, c=1
    )
    expected = [
        (key, label, CLASSES[row.argmax()], row.max())
        for (key, label, _), row in zip(test, probabilities)
    ]
    assert_same_rows(predictions_df.collect(), expected, tolerance=0.002)


def test_metrics_match_known_values(spark):
    predictions_df = create_small_table(
        spark, zip([0, 0, 0, 1], [0, 0, 1, 1]), "actual int, predicted int"
    )
    metrics_df = metrics.evaluate(
        predictions_df, ["weighted_f1", "accuracy", "macro_f1", "balanced_accuracy"]
    )
    assert_same_rows(metrics_df.collect(), [(4, 23 / 30, 0.75, 11 / 15, 5 / 6)])


def test_compared_classifiers_beat_majority_baseline_and_report_f1(
    spark, medium_dir, tmp_path
):
    result = (
        classification.compare_classifiers(spark, medium_dir, str(tmp_path))
        .toArrow()
        .to_pydict()
    )
    assert list(result) == [
        "review_id",
        "actual",
        "predicted_nb",
        "predicted_logistic",
        "predicted_forest",
    ]
    reported_f1 = Outputs(spark, str(tmp_path)).last_report()["weighted_f1"]
    for name in ("nb", "logistic", "forest"):
        assert reported_f1[name] == pytest.approx(
            brute_force.weighted_f1(result["actual"], result[f"predicted_{name}"])
        )
        assert (
            brute_force.gain_over_majority(
                result["actual"], result[f"predicted_{name}"]
            )
            > 0.08
        )


def test_tuned_classifier_beats_majority_baseline_and_can_be_reloaded(
    spark, medium_dir, tmp_path
):
    predictions_df = classification.train_review_classifier(
        spark, medium_dir, str(tmp_path)
    )
    keys, actual, predicted, selected_c = zip(*predictions_df.collect())
    assert brute_force.gain_over_majority(actual, predicted) > 0.1
    report = Outputs(spark, str(tmp_path)).last_report()
    assert set(selected_c) == {report["best_parameters"]["c"]}
    assert report["n_test"] == len(keys)
    assert (
        len(report["weighted_f1_by_fold"]) == 5
        and len(report["cumulative_explained_variance"]) == 50
    )
    loaded_model = TextClassifier.load(spark, str(tmp_path / "classifier"))
    rescored_df = loaded_model.predict(clean_text(spark, medium_dir), "cleaned_text")
    assert (
        dict(zip(keys, predicted)).items()
        <= dict(rescored_df.select("review_id", "predicted").collect()).items()
    )


def test_predict_departments_supports_high_cardinality_labels(spark, tmp_path):
    def make_token(number: int) -> str:
        return "zz" + "".join("abcdefghij"[int(digit)] for digit in str(number))

    labelled = [
        (number, "P", f"D{number:04}", "S", None, 5.0, make_token(number), None)
        for number in range(1201)
    ]
    unlabelled = [
        (-1, "P", None, "S", None, 5.0, make_token(1200), None),
        (-2, "P", None, "S", None, 5.0, "unheard", None),
    ]
    write_edge_case_tables(tmp_path)
    write_table(tmp_path / "reviews.parquet", "reviews", labelled + unlabelled)
    predictions = classification.predict_departments(spark, str(tmp_path)).collect()
    assert_same_rows(predictions, [(-1, "D1200", 2 / 1202), (-2, "D0000", 1 / 1201)])

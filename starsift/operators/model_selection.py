"""Cross-validation and grid search. Candidates and folds are fitted together rather than sequentially."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import product
from statistics import fmean
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import from_arrow_type

from starsift.functions.columns import RANKING_SCALE, quoted
from starsift.operators.classifiers import (
    Classifier,
    Trial,
    classifier_named,
    fit_trials,
)
from starsift.operators.metrics import validate_metric, evaluate
from starsift.operators.models import ClassifierModel, predict_with_each
from starsift.operators.splits import Folds, stratified_folds
from starsift.runtime import create_small_table


@dataclass(frozen=True)
class CrossValidationResult:
    """A classifier's score on each held-out fold. An empty fold scores 0."""

    classifier: Classifier
    fold_sizes: list[int]
    scores: list[float]

    @property
    def mean(self) -> float:
        return fmean(self.scores)


@dataclass(frozen=True)
class GridSearchResult:
    """The ``candidates``, their cross-validation results, the index of the ``best`` one and its refitted ``model``."""

    candidates: list[dict[str, Any]]
    validations: list[CrossValidationResult]
    best: int
    model: ClassifierModel

    def table(self, spark: SparkSession, score_name: str) -> DataFrame:
        """Return one row per candidate with its hyperparameters, per-fold scores and mean score.

        The score columns are named after ``score_name``.
        """
        param_names = dict.fromkeys(
            name for candidate in self.candidates for name in candidate
        )
        param_values = {
            name: pa.array([candidate.get(name) for candidate in self.candidates])
            for name in param_names
        }
        fields = [
            "candidate int",
            *(
                f"{name} {from_arrow_type(values.type).simpleString()}"
                for name, values in param_values.items()
            ),
            *(
                f"{score_name}_fold{fold} double"
                for fold in range(len(self.validations[0].scores))
            ),
            f"mean_{score_name} double",
            "is_best boolean",
        ]
        rows = [
            (
                i,
                *map(params.get, param_names),
                *cv_result.scores,
                cv_result.mean,
                i == self.best,
            )
            for i, (params, cv_result) in enumerate(
                zip(self.candidates, self.validations)
            )
        ]
        return create_small_table(spark, rows, ", ".join(fields))


def cross_validate(
    classifier: Classifier,
    df: DataFrame,
    key: str,
    label: str,
    n_folds: int = 5,
    metric: str = "weighted_f1",
) -> CrossValidationResult:
    """Run stratified k-fold cross-validation. ``df`` must have a ``features`` column and should be checkpointed."""
    validate_metric(metric)
    folds = stratified_folds(df, key, label, n_folds)
    models = fit_trials(
        [Trial(classifier, fold) for fold in range(n_folds)], folds, label
    )
    return _evaluate_models([classifier], models, folds, label, metric)[0]


def grid_search(
    classifier: Classifier,
    param_grid: Mapping[str, Sequence],
    df: DataFrame,
    key: str,
    label: str,
    n_folds: int = 3,
    metric: str = "weighted_f1",
) -> GridSearchResult:
    """Cross-validate every combination in ``param_grid`` and refit the best. Ties go to the first candidate."""
    validate_metric(metric)
    candidates = [
        dict(zip(param_grid, values)) for values in product(*param_grid.values())
    ]
    classifiers = [replace(classifier, **params) for params in candidates]
    return _run_grid_search(
        candidates,
        classifiers,
        stratified_folds(df, key, label, n_folds),
        label,
        metric,
    )


def search_models(
    param_grids: Mapping[str, Mapping[str, Sequence]],
    df: DataFrame,
    key: str,
    label: str,
    n_folds: int = 3,
    metric: str = "weighted_f1",
) -> GridSearchResult:
    """Run one grid search across several model types. ``param_grids`` maps each model name to its parameter grid."""
    validate_metric(metric)
    configs = [
        (name, dict(zip(grid, values)))
        for name, grid in param_grids.items()
        for values in product(*grid.values())
    ]
    classifiers = [classifier_named(name, **params) for name, params in configs]
    candidates = [{"model": name, **params} for name, params in configs]
    return _run_grid_search(
        candidates,
        classifiers,
        stratified_folds(df, key, label, n_folds),
        label,
        metric,
    )


def _run_grid_search(
    candidates: list[dict],
    classifiers: list[Classifier],
    folds: Folds,
    label: str,
    metric: str,
) -> GridSearchResult:
    trials = [Trial(*trial) for trial in product(classifiers, range(folds.n_folds))]
    # Refitting every candidate in the same data passes is cheaper than extra passes to refit only the best.
    refits = (
        list(map(Trial, classifiers))
        if all(classifier.shares_passes for classifier in classifiers)
        else []
    )
    models = fit_trials(trials + refits, folds, label)
    cv_results = _evaluate_models(
        classifiers, models[: len(trials)], folds, label, metric
    )
    best_index = max(
        range(len(candidates)), key=lambda i: round(cv_results[i].mean * RANKING_SCALE)
    )
    best_model = (
        models[len(trials) + best_index]
        if refits
        else fit_trials([Trial(classifiers[best_index])], folds, label)[0]
    )
    return GridSearchResult(candidates, cv_results, best_index, best_model)


def _evaluate_models(
    classifiers: Sequence[Classifier],
    models: Sequence[ClassifierModel],
    folds: Folds,
    label: str,
    metric: str,
) -> list[CrossValidationResult]:
    """Score each model on its held-out fold. ``models`` must be ordered by classifier, then by fold."""
    n_folds = folds.n_folds
    df = folds.rows.select("fold", "features", col(quoted(label)).alias("actual"))
    predictions = predict_with_each(models, df, "model").where(
        col("fold") == col("model") % n_folds
    )
    scores_by_model = dict(
        evaluate(predictions, [metric], ["model"]).select("model", metric).collect()
    )
    scores = [scores_by_model.get(i, 0.0) for i in range(len(models))]
    return [
        CrossValidationResult(
            classifier, folds.fold_sizes, scores[i * n_folds : (i + 1) * n_folds]
        )
        for i, classifier in enumerate(classifiers)
    ]

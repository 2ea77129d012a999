"""Classification metrics computed from ``predicted`` and ``actual`` columns. Undefined metrics default to 0."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    lit,
    posexplode,
    when,
)

from starsift.operators.splits import collect_classes
from starsift.runtime import materialize, create_small_table

OVERALL_LABEL = "weighted avg"

METRICS = (
    "accuracy",
    "weighted_f1",
    "weighted_precision",
    "weighted_recall",
    "macro_f1",
    "macro_precision",
    "macro_recall",
    "balanced_accuracy",
)
_CLASS_METRICS = ("precision", "recall", "f1")


def confusion_matrix(predictions: DataFrame) -> DataFrame:
    """Count rows for every (actual, predicted) pair of observed classes, including pairs with a count of 0."""
    counts = materialize(
        predictions.groupBy("actual", "predicted").agg(count("*").alias("n"))
    )
    labels = counts.select(explode(array("actual", "predicted"))).distinct()
    classes = [row[0] for row in collect_classes(labels)]
    label_type = counts.schema["actual"].dataType.simpleString()
    class_pairs = create_small_table(
        counts.sparkSession,
        product(classes, classes),
        f"actual {label_type}, predicted {label_type}",
    )
    return class_pairs.join(counts, ["actual", "predicted"], "left").fillna({"n": 0})


def class_scores(predictions: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute precision, recall, F1 and support per group and ``label``."""
    exploded_labels = predictions.select(
        *group_cols,
        (col("actual") == col("predicted")).alias("is_correct"),
        posexplode(array("actual", "predicted")).alias("side", "label"),
    )
    is_actual = col("side") == 0
    totals = exploded_labels.groupBy(*group_cols, "label").agg(
        count_if(is_actual).alias("support"),
        count_if(~is_actual).alias("n_predicted"),
        count_if(is_actual & col("is_correct")).alias("n_correct"),
    )
    return totals.withColumns(
        {
            "precision": col("n_correct") / greatest("n_predicted", lit(1)),
            "recall": col("n_correct") / greatest("support", lit(1)),
            "f1": 2 * col("n_correct") / (col("support") + col("n_predicted")),
        }
    )


def classification_report(predictions: DataFrame) -> DataFrame:
    """Return the ``class_scores`` plus a row with their support-weighted averages."""
    is_overall = col("overall")
    label = when(is_overall, OVERALL_LABEL).otherwise(col("label").cast("string"))
    weight = when(is_overall, col("support")).otherwise(1)
    means = (
        (F.sum(col(name) * weight) / F.sum(weight)).alias(name)
        for name in _CLASS_METRICS
    )
    return (
        class_scores(predictions)
        .withColumn("overall", explode(lit([False, True])))
        .groupBy("overall", label.alias("label"))
        .agg(*means, F.sum("support").alias("support"))
        .drop("overall")
    )


def evaluate(
    predictions: DataFrame, metrics: Sequence[str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return each group's row count ``n`` and one column per requested metric from ``METRICS``."""
    for name in metrics:
        validate_metric(name)
    support = col("support")
    metric_exprs = {
        "accuracy": F.sum("n_correct") / F.sum(support),
        "balanced_accuracy": avg(when(support > 0, col("recall"))),
        **{
            f"weighted_{name}": F.sum(col(name) * support) / F.sum(support)
            for name in _CLASS_METRICS
        },
        **{f"macro_{name}": avg(name) for name in _CLASS_METRICS},
    }
    return (
        class_scores(predictions, group_cols)
        .groupBy(*group_cols)
        .agg(
            coalesce(F.sum(support), lit(0)).alias("n"),
            *(metric_exprs[name].alias(name) for name in metrics),
        )
    )


def validate_metric(name: str) -> None:
    if name not in METRICS:
        raise ValueError(f"unknown metric {name!r}: use one of {', '.join(METRICS)}")

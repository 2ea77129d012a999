"""A fitted classification pipeline for cleaned text that can be saved and applied to new documents."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starsift.operators.classifiers import Classifier, MultinomialNaiveBayes
from starsift.operators.models import ClassifierModel
from starsift.operators.reduction import PcaModel
from starsift.operators.vocabulary import Vocabulary
from starsift.runtime import materialize
from starsift.sources.storage import Location, new_version, find_latest_model


@dataclass(frozen=True)
class TextClassifier:
    """Vectorizes text using ``vocabulary`` and ``method``, optionally applies ``pca``, and predicts a class."""

    vocabulary: Vocabulary
    method: str
    model: ClassifierModel
    pca: PcaModel | None = None

    @classmethod
    def fit(
        cls,
        classifier: Classifier,
        method: str,
        df: DataFrame,
        text: str,
        label: str,
        class_sizes: Mapping[Any, int] | None = None,
    ) -> TextClassifier:
        """Fit a vocabulary and then ``classifier`` on ``df``. The input is scanned several times."""
        vocabulary = Vocabulary.fit(df, text)
        encoded_df = vocabulary.encode(df, text, method).select(label, "features")
        is_single_pass = isinstance(classifier, MultinomialNaiveBayes)
        model = classifier.fit(
            encoded_df if is_single_pass else materialize(encoded_df),
            label,
            class_sizes,
        )
        return cls(vocabulary, method, model)

    def predict(self, df: DataFrame, text: str) -> DataFrame:
        """Add ``predicted`` and ``probability``. No shuffle is needed, so ``df`` may be a streaming DataFrame."""
        encoded_df = self.vocabulary.encode(df, text, self.method)
        if self.pca is not None:
            encoded_df = reduce_features(self.pca, encoded_df)
        return self.model.predict(encoded_df).drop("features")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> TextClassifier:
        """Load a saved pipeline. Raises ``NotFittedError`` if none exists at ``path``."""
        version, metadata = find_latest_model(Location(spark, path))
        return cls(
            Vocabulary.load(spark, (version / "vocabulary").path),
            metadata["method"],
            ClassifierModel.load(spark, (version / "model").path),
            (
                PcaModel.load(spark, (version / "pca").path)
                if metadata["is_reduced"]
                else None
            ),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save all stages atomically, so readers never pair a model with another run's vocabulary."""
        with new_version(
            Location(spark, path), method=self.method, is_reduced=self.pca is not None
        ) as version:
            self.vocabulary.save(spark, (version / "vocabulary").path)
            self.model.save(spark, (version / "model").path)
            if self.pca is not None:
                self.pca.save(spark, (version / "pca").path)


def reduce_features(pca: PcaModel, df: DataFrame) -> DataFrame:
    """Replace ``features`` with its PCA projection, keeping it an MLlib vector."""
    return pca.transform(df, output="features").withColumn(
        "features", array_to_vector(col("features"))
    )

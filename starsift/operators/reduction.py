"""Principal component analysis (PCA) for dense vectors and high-dimensional sparse vectors."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import PCA
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, unwrap_udt

from starsift.functions.matrices import sparse_rows, to_lists
from starsift.operators.array_sums import ArraySums
from starsift.runtime import create_small_table
from starsift.sources.storage import Location, save_metadata, find_latest_model

N_COMPONENTS = 50
VARIANCE_TARGET = 0.95

# The iterative solver stops once a pass raises the cumulative variance at every component by less than this fraction.
CONVERGENCE_TOLERANCE = 0.005


@dataclass(frozen=True, eq=False)
class PcaModel:
    """A fitted PCA model: the training ``mean`` and one row of ``axes`` per component.

    The sign of each axis is chosen so that its largest-magnitude entry is positive.
    """

    mean: np.ndarray
    axes: np.ndarray
    variance_ratios: np.ndarray

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        features_column: str = "features",
        n_components: int = N_COMPONENTS,
        solver: str = "exact",
    ) -> PcaModel:
        """Fit on a column of MLlib vectors, centring but not scaling them. ``df`` is read several times.

        The 'exact' ``solver`` decomposes the covariance matrix on one core, which takes minutes beyond about
        1,000 features. The 'iterative' solver is approximate, never builds that matrix, and preserves sparsity.
        """
        if solver not in ("exact", "iterative"):
            raise ValueError(f"unknown solver {solver!r}: use exact or iterative")
        vectors_df = df.select(col(features_column).alias("features"))
        if len(vectors_df.take(2)) < 2:
            raise ValueError("PCA needs at least two rows")
        summary = vectors_df.select(
            Summarizer.metrics("count", "mean", "variance").summary(vectors_df.features)
        ).first()[0]
        mean = summary["mean"].toArray()
        variances = summary["variance"].toArray()
        if n_components > len(mean):
            raise ValueError(
                f"cannot fit {n_components} components to {len(mean)} features"
            )
        if solver == "exact":
            mllib_model = PCA(
                k=n_components, inputCol="features", outputCol="components"
            ).fit(vectors_df)
            axes = mllib_model.pc.toArray().T
            ratios = np.nan_to_num(mllib_model.explainedVariance.toArray())
        else:
            axes, scatter = _compute_principal_axes(
                vectors_df, mean, variances, n_components
            )
            ratios = scatter / ((summary["count"] - 1) * variances.sum() or 1)
        largest_loadings = axes[np.arange(n_components), np.abs(axes).argmax(axis=1)]
        return cls(
            mean,
            np.ascontiguousarray(axes * np.sign(largest_loadings)[:, None]),
            ratios,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> PcaModel:
        """Load a saved model. Raises ``NotFittedError`` if none has been fitted for this path."""
        _, fields = find_latest_model(Location(spark, path))
        return cls(**{name: np.array(values) for name, values in fields.items()})

    def save(self, spark: SparkSession, path: str) -> None:
        save_metadata(
            Location(spark, path),
            **{name: values.tolist() for name, values in vars(self).items()},
        )

    @property
    def cumulative_ratios(self) -> list[float]:
        return self.variance_ratios.cumsum().clip(max=1).tolist()

    def explained_variance(self, spark: SparkSession) -> DataFrame:
        """Return each component's explained variance ratio, the cumulative ratio, and whether that reaches 95%."""
        ratios = zip(self.variance_ratios.tolist(), self.cumulative_ratios)
        rows = [
            (index, ratio, cumulative, cumulative >= VARIANCE_TARGET)
            for index, (ratio, cumulative) in enumerate(ratios)
        ]
        schema = "component int, variance_ratio double, cumulative_ratio double, reaches_95 boolean"
        return create_small_table(spark, rows, schema)

    def transform(
        self,
        df: DataFrame,
        features_column: str = "features",
        output: str = "components",
    ) -> DataFrame:
        """Replace a column of MLlib vectors with arrays of their PCA projections, centred on the training mean."""
        broadcast_model = df.sparkSession.sparkContext.broadcast(
            (self.axes, self.axes @ self.mean)
        )

        @arrow_udf("array<double>")
        def project(vectors: pa.Array) -> pa.Array:
            axes, projected_mean = broadcast_model.value
            return to_lists(sparse_rows(vectors).dot(axes) - projected_mean)

        return df.withColumn(
            features_column, project(unwrap_udt(features_column))
        ).withColumnRenamed(features_column, output)


def _compute_principal_axes(
    vectors_df: DataFrame, mean: np.ndarray, variances: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run block Krylov iteration (Musco and Musco, NeurIPS 2015), extending a small basis on each pass over the data.

    Returns the top ``k`` principal axes and the sum of squared projections onto each.
    """
    n_features = len(mean)
    rng = np.random.default_rng(0)
    array_sums = ArraySums(vectors_df.select(unwrap_udt("features")))
    # High-variance features tend to dominate the leading axes, so initialise with those, plus a little random noise.
    block = rng.standard_normal((min(n_features, 2 * k + 10), n_features)) * 1e-3
    block[np.arange(len(block)), np.argsort(-variances)[: len(block)]] = 1
    basis = np.empty((0, n_features))
    scatter_products = np.empty((0, n_features))
    scatter = np.zeros(k)
    while True:
        directions = _orthonormalize_block(block[: n_features - len(basis)], basis, rng)
        block = array_sums.of(
            partial(_multiply_by_scatter_matrix, directions=directions, mean=mean)
        ).reshape(-1, n_features)
        basis = np.vstack([basis, directions])
        scatter_products = np.vstack([scatter_products, block])
        eigenvalues, eigenvectors = np.linalg.eigh(scatter_products @ basis.T)
        previous_scatter = scatter
        scatter = eigenvalues[::-1][:k].clip(min=0)
        if len(basis) == n_features or np.all(
            previous_scatter.cumsum() >= (1 - CONVERGENCE_TOLERANCE) * scatter.cumsum()
        ):
            return eigenvectors.T[::-1][:k] @ basis, scatter


def _orthonormalize_block(
    block: np.ndarray, basis: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Orthonormalize the rows of ``block`` against ``basis``. A little noise guards against rank deficiency."""
    block = block / (np.abs(block).max() or 1) + 1e-7 * rng.standard_normal(block.shape)
    for _ in range(2):
        block = block - block @ basis.T @ basis
        eigenvalues, eigenvectors = np.linalg.eigh(block @ block.T)
        block = (
            eigenvectors / np.sqrt(eigenvalues.clip(min=1e-15 * eigenvalues[-1]))
        ).T @ block
    return block


def _multiply_by_scatter_matrix(
    batch: pa.RecordBatch, directions: np.ndarray, mean: np.ndarray
) -> np.ndarray:
    """For each direction, sum the batch's centred vectors, weighted by their projections onto it."""
    rows = sparse_rows(batch.column(0))
    projections = rows.dot(directions) - directions @ mean
    return rows.weighted_sums(projections, len(mean)) - np.outer(
        projections.sum(axis=0), mean
    )

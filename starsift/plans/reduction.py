"""Dimensionality reduction of feature vectors with principal component analysis (PCA)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    lit,
    map_from_entries,
    struct,
)

from starsift.operators.cleaning import TextCleaner
from starsift.operators.reduction import N_COMPONENTS, PcaModel
from starsift.operators.rows import nan_to_null
from starsift.operators.vectors import gather_columns, spread_columns, usable_vectors
from starsift.operators.vocabulary import Vocabulary
from starsift.runtime import materialize
from starsift.sources.tables import (
    MOVIE_FEATURE_SCHEMA,
    MOVIE_SCHEMA,
    REVIEW_SCHEMA,
    SAMPLE_SCHEMA,
    SAMPLE_WIDTH,
    repartition_if_small,
)
from starsift.sources.versioned import Outputs


def pca_fit_transform(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_components: int = N_COMPONENTS,
) -> DataFrame:
    """Fit PCA on the valid feature vectors, save the model as ``pca`` and return the projected vectors."""
    samples = repartition_if_small(
        spark.read.schema(SAMPLE_SCHEMA).parquet(f"{data_dir}/labelled_vectors.parquet")
    )
    vectors = materialize(usable_vectors(samples, "features", SAMPLE_WIDTH))
    model = PcaModel.fit(vectors, n_components=n_components)
    model.save(spark, Outputs(spark, output_dir).path("pca"))
    return model.transform(vectors).select("sample_id", "class_label", "components")


def pca_explained_variance(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Return the explained variance of each component, to help choose how many to keep.

    ``model_dir`` points to a model saved by ``pca_fit_transform``. If omitted, one is fitted on all valid vectors.
    """
    if model_dir is not None:
        return PcaModel.load(spark, model_dir).explained_variance(spark)
    samples = repartition_if_small(
        spark.read.schema(SAMPLE_SCHEMA).parquet(f"{data_dir}/labelled_vectors.parquet")
    )
    return PcaModel.fit(
        materialize(usable_vectors(samples, "features", SAMPLE_WIDTH))
    ).explained_variance(spark)


def pca_transform(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Project the unlabelled vectors onto principal components without fitting on them.

    ``model_dir`` points to a model saved by ``pca_fit_transform``. If omitted, one is fitted on the labelled vectors.
    """
    samples = repartition_if_small(
        spark.read.schema(SAMPLE_SCHEMA).parquet(f"{data_dir}/labelled_vectors.parquet")
    )
    vectors = usable_vectors(samples, "features", SAMPLE_WIDTH)
    if model_dir is None:
        model = PcaModel.fit(
            materialize(vectors.filter(col("class_label").isNotNull()))
        )
    else:
        model = PcaModel.load(spark, model_dir)
    return model.transform(vectors.filter(col("class_label").isNull())).select(
        "sample_id", "components"
    )


def pca_named_columns(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    features: Sequence[str] | None = None,
    n_components: int = N_COMPONENTS,
) -> DataFrame:
    """Write the wide ``movie_features`` table and replace ``features`` (default: all) with principal components.

    Feature column names include an index because Spark resolves column names case-insensitively.
    The model is saved as ``pca``, and its input columns are listed in the report.
    """
    outputs = Outputs(spark, output_dir)
    movies = spark.read.schema(MOVIE_SCHEMA).parquet(f"{data_dir}/movies.parquet")
    long_features = nan_to_null(
        spark.read.schema(MOVIE_FEATURE_SCHEMA).parquet(
            f"{data_dir}/movie_features.parquet"
        )
    )
    feature_names = sorted(
        row.feature for row in long_features.select("feature").distinct().collect()
    )
    columns = {
        name: f"feature_{index}_{name}" for index, name in enumerate(feature_names)
    }
    for name in set(features or ()) - set(feature_names):
        raise ValueError(f"unknown feature {name!r}")

    features_by_movie = (
        long_features.filter(F.abs("feature_value") < float("inf"))
        .groupBy("movie_id")
        .agg(
            map_from_entries(collect_set(struct("feature", "feature_value"))).alias(
                "cells"
            )
        )
    )
    feature_exprs = [
        coalesce(col("cells")[lit(name)], lit(0.0)).alias(column)
        for name, column in columns.items()
    ]
    wide_features = outputs.table("movie_features").write(
        movies.join(features_by_movie, "movie_id", "left").select(
            "movie_id", "title", *feature_exprs
        )
    )
    if wide_features.count() < n_components:
        raise ValueError(f"cannot fit {n_components} components to fewer movies")

    input_columns = [
        column
        for name, column in columns.items()
        if features is None or name in features
    ]
    vectors = materialize(gather_columns(wide_features, input_columns))
    model = PcaModel.fit(vectors, n_components=n_components)
    model.save(spark, outputs.path("pca"))
    outputs.report(reduced_columns=input_columns)
    return spread_columns(
        model.transform(vectors), "components", range(n_components), "pca_componente_"
    )


def tfidf_pca(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_components: int = N_COMPONENTS,
) -> DataFrame:
    """Apply PCA to the reviews' sparse TF-IDF vectors and report the cumulative explained variance."""
    reviews = repartition_if_small(
        spark.read.schema(REVIEW_SCHEMA).parquet(f"{data_dir}/reviews.parquet")
    )
    cleaned = TextCleaner.load(spark, data_dir).clean(reviews, "review_text")
    documents = materialize(cleaned.select("review_id", "cleaned_text"))
    vocabulary = Vocabulary.fit(documents, "cleaned_text")
    vectors = materialize(
        vocabulary.encode(documents, "cleaned_text").drop("cleaned_text")
    )
    model = PcaModel.fit(vectors, n_components=n_components, solver="iterative")
    Outputs(spark, output_dir).report(
        cumulative_explained_variance=model.cumulative_ratios
    )
    return model.transform(vectors)

import numpy as np
import pytest

from starsift.operators.array_sums import ArraySums
from starsift.plans import reduction
from starsift.sources.storage import NotFittedError
from tests import brute_force
from tests.comparison import assert_same_rows
from tests.odd_tables import make_edge_case_tables

VALID_LABELLED_VECTORS = [
    (key, features, label)
    for key, features, label in make_edge_case_tables()["labelled_vectors"]
    if features
    and len(features) == 64
    and None not in features
    and np.isfinite(features).all()
]


def test_pca_fit_transform_and_explained_variance_match_svd(spark, odd_dir, tmp_path):
    matrix = np.array([features for _, features, _ in VALID_LABELLED_VECTORS])
    axes, ratios = brute_force.principal_axes(matrix, 50)
    expected = [
        (key, label, (axes @ (features - matrix.mean(axis=0))).tolist())
        for key, features, label in VALID_LABELLED_VECTORS
    ]
    assert_same_rows(
        reduction.pca_fit_transform(spark, odd_dir, str(tmp_path)).collect(),
        expected,
        1e-7,
    )
    expected_variance = list(
        zip(
            range(50),
            ratios.tolist(),
            ratios.cumsum().tolist(),
            (ratios.cumsum() >= 0.95).tolist(),
        )
    )
    assert_same_rows(
        reduction.pca_explained_variance(spark, odd_dir).collect(), expected_variance
    )
    assert_same_rows(
        reduction.pca_explained_variance(
            spark, "unused", str(tmp_path / "pca")
        ).collect(),
        expected_variance,
    )


def test_pca_transform_centres_new_rows_on_training_mean(spark, odd_dir):
    train = np.array(
        [features for _, features, label in VALID_LABELLED_VECTORS if label]
    )
    axes, _ = brute_force.principal_axes(train, 50)
    expected = [
        (key, (axes @ (features - train.mean(axis=0))).tolist())
        for key, features, label in VALID_LABELLED_VECTORS
        if not label
    ]
    assert_same_rows(reduction.pca_transform(spark, odd_dir).collect(), expected, 1e-7)


@pytest.mark.parametrize(
    "job", [reduction.pca_transform, reduction.pca_explained_variance]
)
def test_pca_jobs_raise_when_model_is_not_fitted(spark, odd_dir, tmp_path, job):
    with pytest.raises(NotFittedError):
        job(spark, odd_dir, model_dir=str(tmp_path))


def test_tree_aggregation_merges_partial_sums(spark):
    sums = ArraySums(spark.range(0, 100, numPartitions=9).filter("id >= 20"), fan_in=2)
    count_and_total = sums.of(
        lambda batch: np.array([len(batch), np.asarray(batch["id"]).sum()])
    )
    assert count_and_total.tolist() == [80, sum(range(20, 100))]


def test_pca_named_columns_replaces_only_selected_features(spark, odd_dir):
    tables = make_edge_case_tables()
    selected_features = ["", "War", "sea", "war"]
    feature_values = {
        (movie, name): value
        for movie, name, value in tables["movie_features"]
        if value in (0.5, 1.0)
    }
    matrix = np.array(
        [
            [feature_values.get((movie, name), 0) for name in selected_features]
            for movie, _, _ in tables["movies"]
        ]
    )
    components = (matrix - matrix.mean(axis=0)) @ brute_force.principal_axes(matrix, 2)[
        0
    ].T
    expected = [
        (
            movie,
            title,
            feature_values.get((movie, "noir"), 0.0),
            feature_values.get((movie, "space"), 0.0),
            *row,
        )
        for (movie, title, _), row in zip(tables["movies"], components.tolist())
    ]
    reduced_df = reduction.pca_named_columns(
        spark, odd_dir, features=selected_features[::-1], n_components=2
    )
    assert reduced_df.columns[2:] == [
        "feature_2_noir",
        "feature_4_space",
        "pca_componente_0",
        "pca_componente_1",
    ]
    assert_same_rows(reduced_df.collect(), expected, 1e-7)
    with pytest.raises(ValueError, match="unknown feature"):
        reduction.pca_named_columns(spark, odd_dir, features=["WAR"])

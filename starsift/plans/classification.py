"""Jobs for training, tuning and evaluating classifiers. Features are always fitted on the training set only."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_repeat, coalesce, col, lit, when

from starsift.functions.sentiment import star_class
from starsift.operators import metrics, model_selection, splits
from starsift.operators.classifiers import (
    Classifier,
    GaussianNaiveBayes,
    LogisticRegression,
    MultinomialNaiveBayes,
    RandomForest,
    classifier_named,
)
from starsift.operators.cleaning import TextCleaner
from starsift.operators.embeddings import WordVectors
from starsift.operators.reduction import PcaModel
from starsift.operators.rows import nan_to_null
from starsift.operators.sentiment import SentimentAnalyzer
from starsift.operators.term_weights import (
    fit_term_weights,
    predict_from_term_weights,
    predict_out_of_fold,
)
from starsift.operators.text_classifier import TextClassifier, reduce_features
from starsift.operators.vectors import usable_vectors
from starsift.operators.vocabulary import Vocabulary
from starsift.runtime import run_concurrently, materialize, create_small_table
from starsift.sources.tables import (
    LEXICON_SCHEMA,
    REVIEW_SCHEMA,
    SAMPLE_SCHEMA,
    SAMPLE_WIDTH,
    TOKEN_VECTOR_SCHEMA,
    repartition_if_small,
)
from starsift.sources.versioned import Outputs

log = logging.getLogger(__name__)

# Default hyperparameter grid for each model type.
DEFAULT_GRIDS = {
    "gaussian_nb": {},
    "multinomial_nb": {"alpha": [0.01, 0.1, 1.0, 10.0]},
    "logistic_regression": {"c": [0.1, 1.0, 10.0]},
    "random_forest": {"max_depth": [8, 16]},
}

# Default search space for tune_model_settings.
TUNED_MODELS = {
    "gaussian_nb": {"var_smoothing": [1e-9, 0.1], "priors": ["observed", "uniform"]},
    "logistic_regression": {
        "class_weight": ["none", "balanced"],
        "fit_intercept": [True, False],
    },
}

# Default models for compare_classifiers, keyed by prediction column suffix.
COMPARED_MODELS = {
    "nb": "gaussian_nb",
    "logistic": "logistic_regression",
    "forest": "random_forest",
}


def train_review_classifier(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model: str = "logistic_regression",
    grid: Mapping[str, Sequence] | None = None,
) -> DataFrame:
    """Train and tune a star classifier on the reviews' PCA-reduced TF-IDF features, and predict on the test set.

    The full pipeline is saved as ``classifier``. The report includes the best parameters and cross-validation scores.
    """
    classifier = classifier_named(model)
    outputs = Outputs(spark, output_dir)
    split = _split_cleaned_reviews(spark, data_dir)
    vocabulary = Vocabulary.fit(split.train, "cleaned_text")
    tfidf = materialize(
        vocabulary.encode(split.train, "cleaned_text").drop("cleaned_text")
    )
    pca = PcaModel.fit(tfidf, solver="iterative")
    train = materialize(reduce_features(pca, tfidf))
    search = model_selection.grid_search(
        classifier, grid or DEFAULT_GRIDS[model], train, "review_id", "actual"
    )
    best_classifier = search.validations[search.best].classifier
    best_params = search.candidates[search.best]
    pipeline = TextClassifier(vocabulary, "tfidf", search.model, pca)
    cv_result, _ = run_concurrently(
        spark,
        [
            lambda: model_selection.cross_validate(
                best_classifier, train, "review_id", "actual"
            ),
            lambda: pipeline.save(spark, outputs.path("classifier")),
        ],
    )
    outputs.report(
        **split.sizes,
        cumulative_explained_variance=pca.cumulative_ratios,
        best_parameters=best_params,
        weighted_f1_by_fold=cv_result.scores,
        mean_weighted_f1=cv_result.mean,
    )
    chosen_c = lit(getattr(best_classifier, "c", None)).cast("double").alias("chosen_c")
    return pipeline.predict(split.test, "cleaned_text").select(
        "review_id", "actual", "predicted", chosen_c
    )


def stratified_split(
    spark: SparkSession,
    data_dir: str,
    test_share: float = splits.TEST_FRACTION,
    seed: int = splits.SEED,
) -> DataFrame:
    """Create a reproducible train/test split of the rated reviews, stratified by star class."""
    split = splits.stratified_split(
        _load_star_classes(spark, data_dir), "review_id", "star_class", test_share, seed
    )
    log.info("%(n_train)d training rows and %(n_test)d test rows", split.sizes)
    return split.rows


def stratified_folds(spark: SparkSession, data_dir: str, n_folds: int = 5) -> DataFrame:
    """Assign the rated reviews to unshuffled cross-validation folds, stratified by star class."""
    return splits.stratified_folds(
        _load_star_classes(spark, data_dir), "review_id", "star_class", n_folds
    ).rows


def gaussian_nb(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train Gaussian naive Bayes on the labelled vectors, save it as ``model`` and predict on the test set."""
    return _predict_test_vectors(GaussianNaiveBayes(), spark, data_dir, output_dir)


def logistic_regression(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, c: float = 1.0
) -> DataFrame:
    """Train a logistic regression on the labelled vectors, save it as ``model`` and predict on the test set."""
    return _predict_test_vectors(LogisticRegression(c), spark, data_dir, output_dir)


def random_forest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_depth: int = RandomForest.max_depth,
) -> DataFrame:
    """Train a random forest on the labelled vectors, save it as ``model`` and predict on the test set."""
    return _predict_test_vectors(
        RandomForest(max_depth=max_depth), spark, data_dir, output_dir
    ).drop("probability")


def multinomial_nb(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    alpha: float = 1.0,
) -> DataFrame:
    """Train naive Bayes on word counts, save it as ``classifier`` and predict star classes on the test set."""
    pipeline, predictions = _predict_test_reviews(
        MultinomialNaiveBayes(alpha), "bow", spark, data_dir
    )
    pipeline.save(spark, Outputs(spark, output_dir).path("classifier"))
    return predictions


def tfidf_logistic_regression(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, c: float = 1.0
) -> DataFrame:
    """Train a logistic regression on TF-IDF without PCA, save it as ``classifier`` and predict on the test set."""
    pipeline, predictions = _predict_test_reviews(
        LogisticRegression(c), "tfidf", spark, data_dir
    )
    pipeline.save(spark, Outputs(spark, output_dir).path("classifier"))
    return predictions


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bag-of-words classifier's test set predictions by actual and predicted class."""
    _, predictions = _predict_test_reviews(
        MultinomialNaiveBayes(), "bow", spark, data_dir
    )
    return metrics.confusion_matrix(predictions)


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bag-of-words classifier's precision, recall and F1 per class, and their weighted averages."""
    _, predictions = _predict_test_reviews(
        MultinomialNaiveBayes(), "bow", spark, data_dir
    )
    return metrics.classification_report(predictions)


def compare_classifiers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    models: Mapping[str, str] | None = None,
) -> DataFrame:
    """Train several classifiers on review embeddings, return a prediction column for each and report weighted F1.

    ``models`` maps each ``predicted_`` column suffix to a model type.
    """
    classifiers = {
        name: classifier_named(model_type)
        for name, model_type in (models or COMPARED_MODELS).items()
    }
    reviews = nan_to_null(
        repartition_if_small(
            spark.read.schema(REVIEW_SCHEMA).parquet(f"{data_dir}/reviews.parquet")
        )
    )
    word_vectors = WordVectors(
        spark.read.schema(TOKEN_VECTOR_SCHEMA).parquet(
            f"{data_dir}/token_vectors.parquet"
        )
    )
    rated_reviews = reviews.dropna(subset=["review_text", "review_star"]).withColumn(
        "star_class", star_class()
    )
    pooled = word_vectors.mean_pool(rated_reviews, "review_text")
    features = array_to_vector(
        coalesce("embedding", array_repeat(lit(0.0), word_vectors.width))
    )
    labelled = materialize(
        pooled.select(
            "review_id", col("star_class").alias("actual"), features.alias("features")
        )
    )
    split = splits.stratified_split(labelled, "review_id", "actual")
    tasks = [
        partial(classifier.fit, split.train, "actual", split.train_sizes)
        for classifier in classifiers.values()
    ]
    predictions = split.test
    for name, model in zip(classifiers, run_concurrently(spark, tasks)):
        predictions = (
            model.predict(predictions)
            .drop("probability")
            .withColumnRenamed("predicted", name)
        )
    predictions = materialize(predictions.drop("features"))
    predictions_by_model = predictions.unpivot(
        "actual", list(classifiers), "model", "predicted"
    )
    scores = metrics.evaluate(predictions_by_model, ["weighted_f1"], ["model"])
    Outputs(spark, output_dir).report(
        weighted_f1=dict(scores.select("model", "weighted_f1").collect())
    )
    return predictions.withColumnsRenamed(
        {name: f"predicted_{name}" for name in classifiers}
    )


def predict_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier on review text and predict ``main_department`` for reviews where it is null."""
    reviews = repartition_if_small(
        spark.read.schema(REVIEW_SCHEMA).parquet(f"{data_dir}/reviews.parquet")
    )
    cleaned = TextCleaner.load(spark, data_dir).clean(reviews, "review_text")
    cleaned = materialize(
        cleaned.select("review_id", "main_department", "cleaned_text")
    )
    has_department = col("main_department").isNotNull()
    weights = fit_term_weights(
        cleaned.filter(has_department), "cleaned_text", "main_department"
    )
    return predict_from_term_weights(
        cleaned.filter(~has_department), "review_id", "cleaned_text", weights
    )


def star_text_conflicts(
    spark: SparkSession, data_dir: str, n_folds: int = 5
) -> DataFrame:
    """Flag reviews whose text contradicts their star rating according to both the lexicon and a classifier.

    The lexicon is applied to the raw text. Classifier predictions are out-of-fold to prevent label leakage from
    the rating being checked.
    """
    reviews = nan_to_null(
        repartition_if_small(
            spark.read.schema(REVIEW_SCHEMA).parquet(f"{data_dir}/reviews.parquet")
        )
    )
    lexicon = spark.read.schema(LEXICON_SCHEMA).parquet(
        f"{data_dir}/sentiment_lexicon.parquet"
    )
    rated_reviews = reviews.dropna(subset=["review_text", "review_star"]).withColumn(
        "star_class", star_class()
    )
    cleaned = TextCleaner.load(spark, data_dir).clean(rated_reviews, "review_text")
    scored = (
        SentimentAnalyzer(lexicon)
        .classify(cleaned, "review_text")
        .withColumnRenamed("sentiment", "lexicon_class")
    )
    labelled = materialize(
        scored.select("review_id", "star_class", "lexicon_class", "cleaned_text")
    )
    folds = splits.stratified_folds(labelled, "review_id", "star_class", n_folds)
    predictions = predict_out_of_fold(folds, "review_id", "cleaned_text", "star_class")
    actual_class = col("star_class")
    opposite_class = when(actual_class == "positive", "negative").when(
        actual_class == "negative", "positive"
    )
    is_conflict = (
        (col("lexicon_class") == opposite_class) & (col("predicted") == opposite_class)
    ).eqNullSafe(True)
    return (
        labelled.drop("cleaned_text")
        .join(predictions, "review_id", "left")
        .withColumn("is_conflict", is_conflict)
    )


def weighted_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the accuracy and weighted F1 of lexicon sentiment against star classes, per department."""
    reviews = nan_to_null(
        repartition_if_small(
            spark.read.schema(REVIEW_SCHEMA).parquet(f"{data_dir}/reviews.parquet")
        )
    )
    lexicon = spark.read.schema(LEXICON_SCHEMA).parquet(
        f"{data_dir}/sentiment_lexicon.parquet"
    )
    rated_reviews = reviews.filter(
        col("main_department").isNotNull() & col("review_star").isNotNull()
    )
    cleaned = TextCleaner.load(spark, data_dir).clean(rated_reviews, "review_text")
    scored = SentimentAnalyzer(lexicon).classify(cleaned, "cleaned_text")
    predictions = scored.select(
        "main_department",
        star_class().alias("actual"),
        col("sentiment").alias("predicted"),
    )
    return metrics.evaluate(
        predictions, ["accuracy", "weighted_f1"], ["main_department"]
    )


def cross_validate(
    spark: SparkSession, data_dir: str, model: str = "gaussian_nb", n_folds: int = 5
) -> DataFrame:
    """Run stratified k-fold cross-validation on the labelled vectors' training set, scored by weighted F1."""
    classifier = classifier_named(model)
    train = _split_vectors(spark, data_dir).train
    cv_result = model_selection.cross_validate(
        classifier, train, "sample_id", "actual", n_folds
    )
    rows = [
        (fold, cv_result.fold_sizes[fold], score, cv_result.mean)
        for fold, score in enumerate(cv_result.scores)
    ]
    return create_small_table(
        spark, rows, "fold int, n_rows bigint, weighted_f1 double, mean_f1 double"
    )


def grid_search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model: str = "multinomial_nb",
    grid: Mapping[str, Sequence] | None = None,
    metric: str = "weighted_f1",
) -> DataFrame:
    """Tune a bag-of-words classifier by cross-validation, then refit the best model and save it as ``classifier``."""
    classifier = classifier_named(model)
    metrics.validate_metric(metric)
    train = _split_cleaned_reviews(spark, data_dir).train
    vocabulary = Vocabulary.fit(train, "cleaned_text")
    counts = materialize(
        vocabulary.encode(train, "cleaned_text", "bow").drop("cleaned_text")
    )
    grid = grid or DEFAULT_GRIDS[model]
    search = model_selection.grid_search(
        classifier, grid, counts, "review_id", "actual", metric=metric
    )
    TextClassifier(vocabulary, "bow", search.model).save(
        spark, Outputs(spark, output_dir).path("classifier")
    )
    return search.table(spark, metric.removeprefix("weighted_"))


def tune_model_settings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    grids: Mapping[str, Mapping] | None = None,
) -> DataFrame:
    """Select the best model type and hyperparameters for the labelled vectors, and save the result as ``model``.

    ``grids`` maps each model type to its hyperparameter grid. Values may be numbers, strings or booleans.
    """
    train = _split_vectors(spark, data_dir).train
    search = model_selection.search_models(
        grids or TUNED_MODELS, train, "sample_id", "actual"
    )
    search.model.save(spark, Outputs(spark, output_dir).path("model"))
    return search.table(spark, "f1")


def _load_star_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    reviews = nan_to_null(
        repartition_if_small(
            spark.read.schema(REVIEW_SCHEMA).parquet(f"{data_dir}/reviews.parquet")
        )
    )
    rated_reviews = reviews.dropna(subset=["review_text", "review_star"]).withColumn(
        "star_class", star_class()
    )
    return materialize(rated_reviews.select("review_id", "star_class"))


def _split_vectors(spark: SparkSession, data_dir: str) -> splits.Split:
    samples = repartition_if_small(
        spark.read.schema(SAMPLE_SCHEMA).parquet(f"{data_dir}/labelled_vectors.parquet")
    )
    vectors = usable_vectors(samples, "features", SAMPLE_WIDTH)
    labelled = vectors.filter(col("class_label").isNotNull()).withColumnRenamed(
        "class_label", "actual"
    )
    return splits.stratified_split(materialize(labelled), "sample_id", "actual")


def _split_cleaned_reviews(spark: SparkSession, data_dir: str) -> splits.Split:
    reviews = nan_to_null(
        repartition_if_small(
            spark.read.schema(REVIEW_SCHEMA).parquet(f"{data_dir}/reviews.parquet")
        )
    )
    rated_reviews = reviews.dropna(subset=["review_text", "review_star"]).withColumn(
        "star_class", star_class()
    )
    cleaned = TextCleaner.load(spark, data_dir).clean(rated_reviews, "review_text")
    labelled = materialize(
        cleaned.select("review_id", col("star_class").alias("actual"), "cleaned_text")
    )
    return splits.stratified_split(labelled, "review_id", "actual")


def _predict_test_vectors(
    classifier: Classifier, spark: SparkSession, data_dir: str, output_dir: str | None
) -> DataFrame:
    split = _split_vectors(spark, data_dir)
    model = classifier.fit(split.train, "actual", split.train_sizes)
    model.save(spark, Outputs(spark, output_dir).path("model"))
    return model.predict(split.test).drop("features")


def _predict_test_reviews(
    classifier: Classifier, method: str, spark: SparkSession, data_dir: str
) -> tuple[TextClassifier, DataFrame]:
    split = _split_cleaned_reviews(spark, data_dir)
    pipeline = TextClassifier.fit(
        classifier, method, split.train, "cleaned_text", "actual", split.train_sizes
    )
    return pipeline, pipeline.predict(split.test, "cleaned_text").drop("cleaned_text")

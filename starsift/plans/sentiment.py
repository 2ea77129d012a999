"""Review sentiment scoring, with aggregations by star rating and by product.

Raw text preserves the capitalisation, punctuation and negations used by the scoring rules. Cleaned text loses
these, but its lemmas have better lexicon coverage. Each job documents which text it scores.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc

from starsift.functions.columns import order_by_score_desc
from starsift.functions.sentiment import SCORES, sentiment_class
from starsift.operators import sentiment, statistics
from starsift.operators.cleaning import TextCleaner
from starsift.operators.ordering import top_k_per_group
from starsift.operators.products import (
    PRODUCT_COLUMNS,
    ProductTexts,
    product_medians,
    filter_complete_product_keys,
)
from starsift.operators.profile import describe_numeric_columns
from starsift.operators.rows import nan_to_null
from starsift.operators.sentiment import SentimentAnalyzer
from starsift.plans.ingest import read_reviews_csv
from starsift.runtime import run_concurrently, materialize
from starsift.sources.tables import LEXICON_SCHEMA, REVIEW_SCHEMA, repartition_if_small
from starsift.sources.versioned import Outputs


def review_sentiment_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    exports_dir: str | None = None,
    score_raw_text: bool = False,
    csv_layout: Mapping | None = None,
) -> DataFrame:
    """Build the ``scored_reviews``, ``sentiment_by_star`` and ``products`` tables from the CSV exports.

    Returns ``products``. Scores the cleaned text unless ``score_raw_text`` is set. If a product's text exceeds
    the maximum string size, the job raises an error but still writes the other two tables.
    """
    outputs = Outputs(spark, output_dir)
    lexicon = spark.read.schema(LEXICON_SCHEMA).parquet(
        f"{data_dir}/sentiment_lexicon.parquet"
    )
    reviews, cleaner, analyzer = run_concurrently(
        spark,
        [
            lambda: read_reviews_csv(
                spark, data_dir, outputs.folder.path, exports_dir, csv_layout
            ),
            lambda: TextCleaner.load(spark, data_dir),
            lambda: SentimentAnalyzer(lexicon),
        ],
    )
    cleaned = cleaner.clean(repartition_if_small(reviews), "review_text")
    scores = analyzer.score(
        cleaned, "review_text" if score_raw_text else "cleaned_text"
    )
    scored = outputs.table("scored_reviews").write(scores.drop("review_text"))
    products, *_ = run_concurrently(
        spark,
        [
            lambda: outputs.table("products").write(_build_product_table(scored)),
            lambda: outputs.table("sentiment_by_star").write(
                statistics.group_means(scored, "review_star", SCORES)
            ),
            lambda: outputs.report(
                n_null_texts_dropped=reviews.count() - scored.count()
            ),
        ],
    )
    return products


def sentiment_scores(
    spark: SparkSession,
    data_dir: str,
    text_column: str = "review_text",
    lexicon_path: str | None = None,
) -> DataFrame:
    """Score the raw text of each review. Reviews with null text get null scores.

    ``lexicon_path`` points to a Parquet table of (token, kind, valence) that overrides ``sentiment_lexicon``.
    """
    reviews = repartition_if_small(
        spark.read.schema(REVIEW_SCHEMA).parquet(f"{data_dir}/reviews.parquet")
    )
    if lexicon_path:
        lexicon = spark.read.parquet(lexicon_path)
    else:
        lexicon = spark.read.schema(LEXICON_SCHEMA).parquet(
            f"{data_dir}/sentiment_lexicon.parquet"
        )
    return (
        SentimentAnalyzer(lexicon)
        .score(reviews, text_column)
        .select("review_id", *SCORES)
    )


def sentiment_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the cleaned text of each review and classify it as positive, negative or neutral."""
    return _score_cleaned_reviews(spark, data_dir).select(
        "review_id", *SCORES, "sentiment"
    )


def expand_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned reviews with the four sentiment scores flattened into separate columns."""
    reviews = nan_to_null(
        repartition_if_small(
            spark.read.schema(REVIEW_SCHEMA).parquet(f"{data_dir}/reviews.parquet")
        )
    )
    lexicon = spark.read.schema(LEXICON_SCHEMA).parquet(
        f"{data_dir}/sentiment_lexicon.parquet"
    )
    cleaned = TextCleaner.load(spark, data_dir).clean(reviews, "review_text")
    selected = cleaned.select(
        "review_id", *PRODUCT_COLUMNS, "review_star", "cleaned_text"
    )
    return (
        SentimentAnalyzer(lexicon)
        .score_as_struct(selected, "cleaned_text")
        .select(*selected.columns, "scores.*")
    )


def sentiment_valences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each lexicon token's valence in the raw text, adjusted for capitalisation, boosters and negations."""
    reviews = repartition_if_small(
        spark.read.schema(REVIEW_SCHEMA).parquet(f"{data_dir}/reviews.parquet")
    )
    lexicon = spark.read.schema(LEXICON_SCHEMA).parquet(
        f"{data_dir}/sentiment_lexicon.parquet"
    )
    return SentimentAnalyzer(lexicon).explain(reviews, "review_id", "review_text")


def lexicon_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw-text tokens used in scoring, to identify frequent tokens missing from the lexicon."""
    reviews = repartition_if_small(
        spark.read.schema(REVIEW_SCHEMA).parquet(f"{data_dir}/reviews.parquet")
    )
    lexicon = spark.read.schema(LEXICON_SCHEMA).parquet(
        f"{data_dir}/sentiment_lexicon.parquet"
    )
    return sentiment.lexicon_coverage(reviews, "review_text", lexicon)


def sentiment_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean negative, neutral and positive proportions of the raw texts."""
    return statistics.score_means(
        sentiment_scores(spark, data_dir), ["neg", "neu", "pos"]
    )


def sentiment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary statistics, including exact quartiles, for the four raw-text scores."""
    return describe_numeric_columns(
        sentiment_scores(spark, data_dir), SCORES
    ).withColumnRenamed("column_name", "score")


def sentiment_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the correlation matrix of the four raw-text scores."""
    return statistics.correlation_matrix(sentiment_scores(spark, data_dir), SCORES)


def compound_histogram(
    spark: SparkSession, data_dir: str, bins: int = statistics.HISTOGRAM_BINS
) -> DataFrame:
    """Return a histogram of the raw-text compound scores with equal-width bins."""
    return statistics.histogram(sentiment_scores(spark, data_dir), "compound", bins)


def compound_density(
    spark: SparkSession, data_dir: str, points: int = statistics.DENSITY_POINTS
) -> DataFrame:
    """Return a density estimate of the raw-text compound scores to accompany the histogram."""
    return statistics.density_curve(
        sentiment_scores(spark, data_dir), "compound", points
    )


def sentiment_by_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean of each cleaned-text score by star rating, with a 95% confidence interval."""
    return statistics.group_means(
        _score_cleaned_reviews(spark, data_dir), "review_star", SCORES
    )


def sentiment_by_rating_bootstrap(
    spark: SparkSession, data_dir: str, resamples: int = 1000, seed: int = 42
) -> DataFrame:
    """Return mean cleaned-text scores by star rating with bootstrap intervals, which do not assume normality."""
    scored = _score_cleaned_reviews(spark, data_dir)
    return statistics.bootstrap_group_means(
        scored, "review_star", SCORES, resamples, seed
    )


def cleaning_effect_on_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often cleaning changes a review's sentiment class and how much it shifts the compound score."""
    reviews = repartition_if_small(
        spark.read.schema(REVIEW_SCHEMA).parquet(f"{data_dir}/reviews.parquet")
    )
    lexicon = spark.read.schema(LEXICON_SCHEMA).parquet(
        f"{data_dir}/sentiment_lexicon.parquet"
    )
    cleaner = TextCleaner.load(spark, data_dir)
    analyzer = SentimentAnalyzer(lexicon)
    raw_scores = analyzer.score(reviews, "review_text").select(
        "review_text", col("compound").alias("raw_compound")
    )
    paired_scores = analyzer.score(
        cleaner.clean(raw_scores, "review_text"), "cleaned_text"
    )
    transitions = paired_scores.groupBy(
        sentiment_class("raw_compound").alias("raw_sentiment"),
        sentiment_class().alias("cleaned_sentiment"),
    ).agg(
        count("*").alias("n"),
        avg(F.abs(col("compound") - col("raw_compound"))).alias("mean_abs_change"),
    )
    # An unpartitioned window is safe here because there are at most nine rows.
    share = col("n") / F.sum("n").over(Window.partitionBy())
    return transitions.select(
        "raw_sentiment",
        "cleaned_sentiment",
        "n",
        share.alias("share"),
        "mean_abs_change",
    )


def product_sentiment_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate stored reviews by product: concatenated cleaned text, rounded median rating and median compound."""
    scored = filter_complete_product_keys(_score_cleaned_reviews(spark, data_dir))
    return _build_product_table(
        materialize(
            scored.select(
                "review_id", *PRODUCT_COLUMNS, "review_star", "cleaned_text", "compound"
            )
        )
    )


def best_products_by_department(
    spark: SparkSession, data_dir: str, k: int = 10
) -> DataFrame:
    """Return the top ``k`` products per sub-department by median compound score, breaking ties by most reviews."""
    products = product_medians(
        filter_complete_product_keys(_score_cleaned_reviews(spark, data_dir)),
        ["compound"],
    )
    group_columns = ["main_department", "sub_department"]
    top_products = top_k_per_group(
        products,
        group_columns,
        [order_by_score_desc("compound"), desc("n_reviews"), "product_name"],
        k,
    )
    return top_products.select(
        *group_columns, "rank", "product_name", "n_reviews", "review_star", "compound"
    )


def _score_cleaned_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reviews with non-null text, replacing it with ``cleaned_text``, its four scores and ``sentiment``."""
    reviews = nan_to_null(
        repartition_if_small(
            spark.read.schema(REVIEW_SCHEMA).parquet(f"{data_dir}/reviews.parquet")
        )
    )
    lexicon = spark.read.schema(LEXICON_SCHEMA).parquet(
        f"{data_dir}/sentiment_lexicon.parquet"
    )
    cleaned = TextCleaner.load(spark, data_dir).clean(reviews, "review_text")
    return SentimentAnalyzer(lexicon).classify(
        cleaned.drop("review_text"), "cleaned_text"
    )


def _build_product_table(scored: DataFrame) -> DataFrame:
    reviews = filter_complete_product_keys(scored)
    products = ProductTexts(reviews, "cleaned_text").add_to(
        product_medians(reviews, ["compound"])
    )
    return products.select(
        *PRODUCT_COLUMNS, "n_reviews", "cleaned_text", "review_star", "compound"
    )

"""Product similarity search and recommendations based on review text."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lit

from starsift.operators import profile, similarity
from starsift.operators.cleaning import TextCleaner
from starsift.operators.components import connected_components
from starsift.operators.embeddings import WordVectors, group_mean_vectors
from starsift.operators.joins import LookupTable
from starsift.operators.neighbours import (
    BLOCK_ROWS,
    approximate_neighbours,
    evaluate_neighbours,
)
from starsift.operators.products import (
    PRODUCT_COLUMNS,
    QUERY_PRODUCT_COLUMNS,
    TEXT_PART_BYTES,
    ProductTexts,
    unpack_product_key,
    product_key,
    product_medians,
    filter_complete_product_keys,
)
from starsift.operators.recommendations import evaluate_leave_last_out, recommend
from starsift.operators.rows import most_frequent_value, nan_to_null, random_value
from starsift.operators.search_vectors import (
    SEARCH_FEATURES,
    ProductVectors,
    dense_vector,
    text_vectors,
)
from starsift.operators.sentiment import SentimentAnalyzer
from starsift.operators.similarity import TOP_K
from starsift.operators.vocabulary import Terms
from starsift.plans.ingest import read_reviews_csv
from starsift.runtime import run_concurrently, materialize, repartition_by_keys
from starsift.sources.tables import (
    FEED_SCHEMA,
    LEXICON_SCHEMA,
    REVIEW_SCHEMA,
    STOP_WORD_SCHEMA,
    TOKEN_VECTOR_SCHEMA,
    repartition_if_small,
)
from starsift.sources.versioned import Outputs

LINK_THRESHOLD = 0.7


def recommend_products(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    exports_dir: str | None = None,
    product_name: str | None = None,
    random_seed: int | None = None,
    k: int = TOP_K,
    part_bytes: int = TEXT_PART_BYTES,
    csv_layout: Mapping | None = None,
) -> DataFrame:
    """Ingest the CSV exports and return the products most similar to a query product by review text.

    The query is ``product_name`` if given, a random product if ``random_seed`` is set, or otherwise the most
    reviewed product name. Also writes the ``products``, ``product_profile`` and ``products_per_name`` tables.
    Texts larger than ``part_bytes`` are split into size-limited rows in ``large_product_parts``.
    """
    outputs = Outputs(spark, output_dir)
    reviews, cleaner = run_concurrently(
        spark,
        [
            lambda: read_reviews_csv(
                spark, data_dir, outputs.folder.path, exports_dir, csv_layout
            ),
            lambda: TextCleaner.load(spark, data_dir),
        ],
    )
    cleaned = cleaner.clean(
        filter_complete_product_keys(repartition_if_small(reviews)), "review_text"
    )
    cleaned = materialize(
        cleaned.select("review_id", *PRODUCT_COLUMNS, "review_star", "cleaned_text")
    )

    def resolve_query_name() -> str | None:
        if product_name is not None:
            return product_name
        if random_seed is not None:
            return random_value(
                cleaned.withColumn("key", product_key()),
                "key",
                "product_name",
                random_seed,
            )
        return most_frequent_value(cleaned, "product_name")

    # Fail fast, before the expensive search, if a product is too large for its table.
    query_name, texts = run_concurrently(
        spark,
        [resolve_query_name, lambda: ProductTexts(cleaned, "cleaned_text", part_bytes)],
    )

    def find_similar_products() -> DataFrame:
        vectors = _fit_product_vectors(spark, data_dir, cleaned).table
        return similarity.similar_to_first(
            vectors, col("key.product_name") == lit(query_name), k
        )

    neighbours, *_ = run_concurrently(
        spark,
        [
            find_similar_products,
            lambda: _write_product_tables(cleaned, texts, outputs),
            lambda: _report_review_stats(reviews, outputs),
        ],
    )
    return neighbours.select(
        col("query_key.product_name").alias("query_name"),
        "rank",
        *unpack_product_key("key"),
        "similarity",
    )


def similar_reviews(
    spark: SparkSession,
    data_dir: str,
    product_name: str | None = None,
    random_seed: int | None = None,
    k: int = TOP_K,
) -> DataFrame:
    """Find the nearest neighbours of a query product's first review and group them by product name.

    The query is ``product_name`` if given, a random review's product if ``random_seed`` is set, or otherwise the
    most reviewed product name. A name with multiple matches gets its best rank and its lowest similarity.
    """
    vectors = _build_review_vectors(spark, data_dir, "product_name")
    if product_name is None and random_seed is not None:
        product_name = random_value(vectors, "key", "product_name", random_seed)
    elif product_name is None:
        product_name = most_frequent_value(vectors, "product_name")
    query_name = lit(product_name).cast("string")
    neighbours = similarity.similar_to_first(
        vectors, col("product_name") == query_name, k
    )
    matches_by_name = neighbours.groupBy("query_key", "product_name").agg(
        F.min("rank").alias("rank"),
        F.min("similarity").alias("similarity"),
        count("*").alias("n_reviews"),
    )
    return matches_by_name.withColumn("query_name", query_name).select(
        "query_name",
        col("query_key").alias("query_review_id"),
        "rank",
        "product_name",
        "similarity",
        "n_reviews",
    )


def approx_similar_reviews(
    spark: SparkSession, data_dir: str, k: int = TOP_K
) -> DataFrame:
    """Find each review's approximate nearest neighbours, avoiding an all-pairs comparison."""
    neighbours = approximate_neighbours(
        materialize(_build_review_vectors(spark, data_dir)), k
    )
    return neighbours.select(
        col("key").alias("review_id"),
        "rank",
        col("neighbour").alias("similar_review_id"),
        "similarity",
    )


def audit_similar_reviews(
    spark: SparkSession, data_dir: str, n_probes: int = 200, k: int = TOP_K
) -> DataFrame:
    """Evaluate ``approx_similar_reviews`` against an exact search on a random sample of query reviews."""
    vectors = materialize(_build_review_vectors(spark, data_dir))
    return evaluate_neighbours(vectors, approximate_neighbours(vectors, k), k, n_probes)


def product_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the most frequent terms in each product's cleaned reviews. These counts form the search vectors."""
    return _build_product_vectors(spark, data_dir).term_rows()


def cosine_pairs(
    spark: SparkSession, data_dir: str, threshold: float = LINK_THRESHOLD
) -> DataFrame:
    """Return all product pairs with a cosine similarity of at least ``threshold``."""
    return similarity.similar_pairs(
        _build_product_vectors(spark, data_dir).table, threshold
    ).select(
        *unpack_product_key("key", ("name_a", "main_department_a", "sub_department_a")),
        *unpack_product_key(
            "neighbour", ("name_b", "main_department_b", "sub_department_b")
        ),
        "similarity",
    )


def product_families(
    spark: SparkSession, data_dir: str, threshold: float = LINK_THRESHOLD
) -> DataFrame:
    """Group products into families using the connected components of their similarity graph."""
    vectors = _build_product_vectors(spark, data_dir).table
    return connected_components(
        vectors.select("key"), similarity.similarity_links(vectors, threshold)
    ).select(
        *unpack_product_key("key"),
        *unpack_product_key(
            "root", ("family_name", "family_main_department", "family_sub_department")
        ),
        col("size").alias("family_size"),
    )


def similar_products_all(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, k: int = TOP_K
) -> DataFrame:
    """Write each product's nearest neighbours to the ``similar_products`` table."""
    neighbours = similarity.nearest_neighbours(
        _build_product_vectors(spark, data_dir).table, k
    )
    return (
        Outputs(spark, output_dir)
        .table("similar_products")
        .write(_format_product_pairs(neighbours))
    )


def explain_similar_products(
    spark: SparkSession, data_dir: str, k: int = TOP_K, n_terms: int = 5
) -> DataFrame:
    """Return the shared terms that contribute most to the similarity of each product and its nearest neighbours."""
    product_vectors = _build_product_vectors(spark, data_dir)
    neighbours = materialize(
        repartition_by_keys(
            similarity.nearest_neighbours(product_vectors.table, k), "key"
        )
    )
    return similarity.top_shared_terms(
        neighbours, product_vectors.table, n_terms
    ).select(
        *unpack_product_key("key", QUERY_PRODUCT_COLUMNS),
        "rank",
        *unpack_product_key("neighbour"),
        "term_rank",
        product_vectors.vocabulary.term_at("place"),
        col("key_value").cast("long").alias("query_n"),
        col("neighbour_value").cast("long").alias("n"),
        "contribution",
    )


def approx_similar_products(
    spark: SparkSession, data_dir: str, k: int = TOP_K, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Find each product's approximate nearest neighbours, for catalogues too large for an exact search."""
    return _format_product_pairs(
        approximate_neighbours(
            _build_product_vectors(spark, data_dir).table, k, block_rows=block_rows
        )
    )


def similar_products_by_embedding(
    spark: SparkSession, data_dir: str, k: int = TOP_K
) -> DataFrame:
    """Find each product's nearest neighbours by mean review embedding."""
    reviews = repartition_if_small(
        spark.read.schema(REVIEW_SCHEMA).parquet(f"{data_dir}/reviews.parquet")
    )
    word_vectors = WordVectors(
        spark.read.schema(TOKEN_VECTOR_SCHEMA).parquet(
            f"{data_dir}/token_vectors.parquet"
        )
    )
    review_embeddings = word_vectors.mean_pool(
        filter_complete_product_keys(reviews), "review_text"
    )
    product_embeddings = group_mean_vectors(
        review_embeddings, PRODUCT_COLUMNS, "embedding", word_vectors.width
    )
    vectors = materialize(
        product_embeddings.select(product_key().alias("key"), dense_vector("embedding"))
    )
    return _format_product_pairs(similarity.nearest_neighbours(vectors, k))


def match_new_reviews(spark: SparkSession, data_dir: str, k: int = TOP_K) -> DataFrame:
    """Match each feed message to the stored products with the most similar review text."""
    feed = repartition_if_small(
        spark.read.schema(FEED_SCHEMA).parquet(f"{data_dir}/review_feed.parquet")
    )
    # Deduplicate redelivered messages.
    messages = feed.select(col("message_id").alias("key"), "review_text").distinct()
    messages = (
        TextCleaner.load(spark, data_dir)
        .clean(messages, "review_text")
        .drop("review_text")
    )
    messages, product_vectors = run_concurrently(
        spark,
        [
            partial(materialize, messages),
            partial(_build_product_vectors, spark, data_dir),
        ],
    )
    matches = similarity.best_matches(
        text_vectors(messages, "cleaned_text", product_vectors.vocabulary),
        product_vectors.table,
        k,
    )
    return matches.select(
        col("key").alias("message_id"),
        "rank",
        *unpack_product_key("neighbour"),
        "similarity",
    )


def recommend_for_user(
    spark: SparkSession, data_dir: str, k: int = TOP_K, approximate: bool = False
) -> DataFrame:
    """Recommend products similar to those each user has reviewed, favouring higher sentiment scores.

    If ``approximate`` is set, neighbours are computed as in ``approx_similar_products``.
    """
    recommendations = recommend(
        *_build_histories_and_neighbours(spark, data_dir, approximate), k
    )
    return recommendations.select(
        col("user").alias("reviewer_name"),
        "rank",
        *unpack_product_key("neighbour"),
        "affinity",
        "score",
    )


def evaluate_recommendations(
    spark: SparkSession, data_dir: str, k: int = TOP_K, approximate: bool = False
) -> DataFrame:
    """Evaluate whether sentiment improves personalised recommendations by holding out each user's latest product."""
    metrics = evaluate_leave_last_out(
        *_build_histories_and_neighbours(spark, data_dir, approximate), k
    )
    return metrics.withColumnRenamed("n_users", "n_reviewers")


def _fit_product_vectors(
    spark: SparkSession, data_dir: str, cleaned: DataFrame
) -> ProductVectors:
    stop_lists = spark.read.schema(STOP_WORD_SCHEMA).parquet(
        f"{data_dir}/stop_words.parquet"
    )
    stop_words = stop_lists.filter(col("list_name") == "similarity")
    return ProductVectors.fit(cleaned, "cleaned_text", stop_words=stop_words)


def _build_product_vectors(spark: SparkSession, data_dir: str) -> ProductVectors:
    reviews = repartition_if_small(
        spark.read.schema(REVIEW_SCHEMA).parquet(f"{data_dir}/reviews.parquet")
    )
    cleaned = TextCleaner.load(spark, data_dir).clean(
        filter_complete_product_keys(reviews), "review_text"
    )
    return _fit_product_vectors(
        spark, data_dir, materialize(cleaned.select(*PRODUCT_COLUMNS, "cleaned_text"))
    )


def _build_review_vectors(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    reviews = repartition_if_small(
        spark.read.schema(REVIEW_SCHEMA).parquet(f"{data_dir}/reviews.parquet")
    )
    stop_lists = spark.read.schema(STOP_WORD_SCHEMA).parquet(
        f"{data_dir}/stop_words.parquet"
    )
    stop_words = stop_lists.filter(col("list_name") == "similarity")
    cleaned = TextCleaner.load(spark, data_dir).clean(reviews, "review_text")
    documents = materialize(
        cleaned.select(col("review_id").alias("key"), "cleaned_text", *extra_columns)
    )
    vocabulary = Terms.most_frequent(
        documents, "cleaned_text", SEARCH_FEATURES, stop_words
    )
    return text_vectors(documents, "cleaned_text", vocabulary)


def _format_product_pairs(neighbours: DataFrame) -> DataFrame:
    query_columns = unpack_product_key("key", QUERY_PRODUCT_COLUMNS)
    neighbour_columns = unpack_product_key("neighbour")
    return neighbours.select(*query_columns, "rank", *neighbour_columns, "similarity")


def _build_histories_and_neighbours(
    spark: SparkSession, data_dir: str, approximate: bool
) -> tuple[DataFrame, DataFrame]:
    find_neighbours = (
        approximate_neighbours if approximate else similarity.nearest_neighbours
    )
    reviews = nan_to_null(
        repartition_if_small(
            spark.read.schema(REVIEW_SCHEMA).parquet(f"{data_dir}/reviews.parquet")
        )
    )
    lexicon = spark.read.schema(LEXICON_SCHEMA).parquet(
        f"{data_dir}/sentiment_lexicon.parquet"
    )
    cleaned = TextCleaner.load(spark, data_dir).clean(
        filter_complete_product_keys(reviews), "review_text"
    )
    scored = SentimentAnalyzer(lexicon).score(cleaned, "cleaned_text")
    scored = materialize(scored.drop("review_text", "lang", "neg", "neu", "pos"))
    user = col("reviewer_name").alias("user")
    product = product_key().alias("key")
    by_user_product = scored.filter(col("reviewer_name").isNotNull()).groupBy(
        user, product
    )
    history, neighbours, sentiment_lookup = run_concurrently(
        spark,
        [
            lambda: materialize(
                repartition_by_keys(
                    by_user_product.agg(F.max("review_id").alias("last_seen")),
                    "user",
                    "key",
                )
            ),
            lambda: materialize(
                find_neighbours(_fit_product_vectors(spark, data_dir, scored).table)
            ),
            lambda: LookupTable(
                product_medians(scored, ["compound"]).select(
                    product_key().alias("neighbour"), "compound"
                )
            ),
        ],
    )
    return history, sentiment_lookup.join(neighbours, ["neighbour"])


def _write_product_tables(
    cleaned: DataFrame, texts: ProductTexts, outputs: Outputs
) -> None:
    documents = texts.add_to(
        product_medians(cleaned), outputs.table("large_product_parts")
    )
    products = outputs.table("products").write(documents)
    column_info = profile.table_info(products).select(
        "column_name", "data_type", "n_null"
    )
    counts_by_name = products.groupBy("product_name").count()
    run_concurrently(
        outputs.spark,
        [
            lambda: outputs.table("product_profile").write(
                column_info.join(profile.describe(products), "column_name")
            ),
            lambda: outputs.table("products_per_name").write(counts_by_name),
        ],
    )


def _report_review_stats(reviews: DataFrame, outputs: Outputs) -> None:
    counts = reviews.agg(
        count_distinct("product_name"), count_if(col("review_text").isNull())
    )
    n_names, n_null_texts = counts.first()
    outputs.report(n_product_names=n_names, n_null_texts_dropped=n_null_texts)

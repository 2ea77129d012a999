"""The word-count vectors that similarity search compares, for single texts and for whole products."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    arrays_zip,
    col,
    collect_list,
    concat_ws,
    explode,
    get,
    inline,
    lit,
    octet_length,
    posexplode,
    rint,
    sort_array,
    sqrt,
    struct,
    unwrap_udt,
    zip_with,
)

from starsift.functions.columns import RANKING_SCALE, collection_literal
from starsift.functions.graphs import factorize_keys
from starsift.functions.matrices import sparse_rows
from starsift.operators.joins import LookupTable
from starsift.operators.products import PRODUCT_COLUMNS, product_key
from starsift.operators.vocabulary import Terms, inverse_document_frequency
from starsift.runtime import run_concurrently, materialize, repartition_by_keys

SEARCH_FEATURES = 1000

# Maximum bytes of review text to concatenate per product before counting terms.
MAX_GATHERED_BYTES = 256 << 10

_VECTOR_TYPE = "struct<indices: array<int>, values: array<double>>"


def text_vectors(df: DataFrame, text: str, vocabulary: Terms) -> DataFrame:
    """Replace the text column with a ``vector`` column of term counts."""
    encoded_df = (
        vocabulary.count(df, text, "vector")
        .drop(text)
        .withColumn("vector", unwrap_udt("vector"))
    )
    return encoded_df.withColumn("vector", _vector("vector.indices", "vector.values"))


def dense_vector(values: str) -> Column:
    """Convert an array column to a dense ``vector`` struct."""
    return _vector(lit(None), values)


@dataclass(frozen=True)
class ProductVectors:
    """One (key, vector) row per product, holding the ``vocabulary`` term counts across all its reviews."""

    table: DataFrame
    vocabulary: Terms

    @classmethod
    def fit(
        cls,
        reviews: DataFrame,
        text: str,
        max_features: int = SEARCH_FEATURES,
        stop_words: DataFrame | None = None,
        max_gathered_bytes: int = MAX_GATHERED_BYTES,
    ) -> ProductVectors:
        """Fit a vocabulary and build a term-count vector for each product.

        ``reviews`` must have complete product keys, and should be checkpointed because it is read several times.

        A typical product's reviews are spread across partitions, and their text is much cheaper to shuffle than
        their term counts. The opposite holds for a skewed product: its counts are pre-aggregated within each batch,
        so even a product with a third of all reviews shuffles only one vector per batch.
        """
        spark = reviews.sparkSession
        texts_df = reviews.select(*PRODUCT_COLUMNS, text).toDF(*PRODUCT_COLUMNS, "text")
        sizes_df = texts_df.groupBy(*PRODUCT_COLUMNS).agg(
            F.sum(octet_length("text") + 1).alias("size")
        )
        vocabulary, skewed_lookup = run_concurrently(
            spark,
            [
                lambda: Terms.most_frequent(texts_df, "text", max_features, stop_words),
                lambda: LookupTable(sizes_df.filter(col("size") > max_gathered_bytes)),
            ],
        )
        non_skewed_df = (
            skewed_lookup.join(texts_df, PRODUCT_COLUMNS, "left_anti")
            if skewed_lookup.n_rows
            else texts_df
        )
        concatenated_text = concat_ws(" ", collect_list("text")).alias("text")
        product_texts_df = (
            repartition_by_keys(non_skewed_df, *PRODUCT_COLUMNS)
            .groupBy(*PRODUCT_COLUMNS)
            .agg(concatenated_text)
        )
        vectors_df = text_vectors(product_texts_df, "text", vocabulary)
        if skewed_lookup.n_rows:
            review_vectors_df = text_vectors(
                skewed_lookup.join(texts_df, PRODUCT_COLUMNS, "left_semi"),
                "text",
                vocabulary,
            )
            vectors_df = vectors_df.union(sum_by_product(review_vectors_df))
        return cls(
            materialize(vectors_df.select(product_key().alias("key"), "vector")),
            vocabulary,
        )

    def term_rows(self) -> DataFrame:
        """Return one row per product and vocabulary term in its reviews, with the term count ``n``."""
        term_counts_df = self.table.select(
            "key",
            inline(arrays_zip("vector.indices", "vector.values")).alias("place", "n"),
        )
        return term_counts_df.select(
            "key.*", self.vocabulary.term_at("place"), col("n").cast("long")
        )

    def keywords(self, k: int) -> DataFrame:
        """Return each product's top ``k`` terms by TF-IDF ``weight``, treating each product as a document."""
        # Append the sentinel index -1 to every vector, so its count gives the number of products.
        term_indices_df = self.table.select(
            explode(array_append("vector.indices", -1)).alias("place")
        )
        (_, n_products), *doc_freqs = sorted(
            term_indices_df.groupBy("place").count().collect()
        ) or [(-1, 0)]
        idf = collection_literal(
            [
                inverse_document_frequency(doc_freq, n_products)
                for _, doc_freq in doc_freqs
            ],
            "array<double>",
        )
        weights = zip_with(
            "vector.indices",
            "vector.values",
            lambda index, count: count * get(idf, index),
        )

        def select_top_terms(squared_norm: Column) -> Column:
            def build_entry(index: Column, raw_weight: Column) -> Column:
                weight = raw_weight / sqrt(squared_norm)
                sort_key = -rint(weight * RANKING_SCALE)
                return struct(
                    sort_key.alias("order"),
                    index.alias("place"),
                    weight.alias("weight"),
                )

            return F.slice(
                sort_array(zip_with("vector.indices", "weights", build_entry)), 1, k
            )

        top_terms = aggregate(
            "weights", lit(0.0), lambda acc, x: acc + x * x, select_top_terms
        )
        top_terms_df = self.table.withColumn("weights", weights).select(
            "key", posexplode(top_terms)
        )
        rank = (col("pos") + 1).alias("rank")
        return top_terms_df.select(
            "key.*", rank, self.vocabulary.term_at("col.place"), "col.weight"
        )


def sum_by_product(reviews: DataFrame) -> DataFrame:
    """Sum the ``vector`` column over each product's reviews.

    Whole vectors are shuffled, so the product key is not repeated for each term. They are aggregated one batch at
    a time, both before and after the shuffle, so a product's reviews never need to fit in memory at once.
    """
    keyed_df = reviews.select(product_key().alias("key"), "vector")
    schema = (
        f"key {keyed_df.schema['key'].dataType.simpleString()}, vector {_VECTOR_TYPE}"
    )
    partial_sums_df = keyed_df.mapInArrow(
        lambda batches: (_sum_by_key(batch) for batch in batches if len(batch)), schema
    )
    sorted_df = repartition_by_keys(partial_sums_df, "key").sortWithinPartitions("key")
    return sorted_df.mapInArrow(_sum_sorted_batches, schema).select("key.*", "vector")


def _sum_by_key(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Sum vectors by key, keeping only positive entries. Returns one row per key, in ascending order."""
    (keys, key_indices), matrix = factorize_keys(
        pa.chunked_array([batch["key"]])
    ), sparse_rows(batch["vector"])
    packed_coords = np.unique_inverse(key_indices[matrix.rows] << 32 | matrix.columns)
    sums = np.bincount(packed_coords.inverse_indices, matrix.values)
    positive_coords = packed_coords.values[sums > 0]
    sums = sums[sums > 0]
    offsets = pa.array(
        np.searchsorted(positive_coords >> 32, np.arange(len(keys) + 1)), pa.int32()
    )
    names = ["indices", "values"]
    fields = [
        pa.array(positive_coords & 0xFFFFFFFF, pa.int32()),
        pa.array(sums, pa.float64()),
    ]
    vectors = pa.StructArray.from_arrays(
        [pa.ListArray.from_arrays(offsets, field) for field in fields], names
    )
    return pa.record_batch({"key": keys.combine_chunks(), "vector": vectors})


def _sum_sorted_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum vectors across key-sorted batches. Each batch's last key is buffered, as it may continue in the next."""
    buffer = []
    for batch in filter(len, batches):
        sums = _sum_by_key(batch)
        if buffer:
            sums = _sum_by_key(pa.concat_batches([*buffer, sums]))
        if len(sums) > 1:
            yield sums.slice(0, len(sums) - 1)
        buffer = [sums.slice(len(sums) - 1)]
    yield from buffer


def _vector(indices: Column | str, values: Column | str) -> Column:
    return struct(indices, values).cast(_VECTOR_TYPE).alias("vector")

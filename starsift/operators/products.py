"""Product-level aggregation of reviews. A product is identified by its name, main department and sub-department."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat_ws,
    count,
    desc,
    floor,
    octet_length,
    rint,
    shiftright,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from starsift.functions.columns import quoted
from starsift.operators.joins import LookupTable, join_lookup
from starsift.operators.ordering import with_exclusive_running_sum
from starsift.runtime import materialize, repartition_by_keys
from starsift.sources.versioned import VersionedTable

PRODUCT_COLUMNS = ("product_name", "main_department", "sub_department")
QUERY_PRODUCT_COLUMNS = ("query_name", "query_main_department", "query_sub_department")

TEXT_PART_BYTES = 32 << 20
# A Spark row is limited to 2 GB. This leaves headroom for the other columns.
MAX_TEXT_BYTES_SETTING = "starsift.product.maxTextBytes"
MAX_TEXT_BYTES = (2 << 30) - (1 << 20)

# A product's text is only split between runs of 2^12 consecutive review IDs.
_RUN_BITS = 12


def filter_complete_product_keys(reviews: DataFrame) -> DataFrame:
    """Return the reviews whose product key columns are all non-null."""
    return reviews.filter(
        col("product_name").isNotNull()
        & col("main_department").isNotNull()
        & col("sub_department").isNotNull()
    )


def product_key() -> Column:
    """Return the composite product key as a struct, which sorts by name and then by department."""
    return struct(*PRODUCT_COLUMNS)


def unpack_product_key(
    key: str, output_cols: Sequence[str] = PRODUCT_COLUMNS
) -> list[Column]:
    """Unpack a ``product_key`` struct into three columns."""
    return [
        col(f"{key}.{field}").alias(name)
        for field, name in zip(PRODUCT_COLUMNS, output_cols)
    ]


def product_medians(reviews: DataFrame, scores: Sequence[str] = ()) -> DataFrame:
    """Compute ``n_reviews``, the median ``review_star`` (rounded half to even) and each score's median per product.

    The medians are exact. They are derived from value counts, which are partially aggregated before the shuffle.
    Stars and rounded scores have low cardinality, so the largest product costs no more than a typical one.
    """
    measures = ["review_star", *scores]
    balances, medians = {}, []
    for i, name in enumerate(measures):
        value = col(quoted(name))
        balance = col(f"balance_{i}")
        n_rows = F.sum(when(value.isNull(), 0).otherwise(col("count")))
        window = Window.partitionBy(*PRODUCT_COLUMNS).orderBy(value)
        cumulative_count = n_rows.over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        total_count = n_rows.over(
            window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        )
        # The cumulative count minus the remaining count changes sign at the median.
        balances[f"balance_{i}"] = 2 * cumulative_count - total_count
        lower = F.min(when(balance >= 0, value))
        upper = F.min(when(balance > 0, value))
        medians.append(((lower + upper) / 2).alias(name))
    counts = repartition_by_keys(
        reviews.groupBy(*PRODUCT_COLUMNS, *map(quoted, measures)).count(),
        *PRODUCT_COLUMNS,
    ).withColumns(balances)
    summary = counts.groupBy(*PRODUCT_COLUMNS).agg(
        F.sum("count").alias("n_reviews"), *medians
    )
    return summary.withColumn("review_star", rint("review_star"))


def product_text_parts(
    reviews: DataFrame, text: str, part_bytes: int = TEXT_PART_BYTES
) -> DataFrame:
    """Concatenate each product's texts with spaces in review_id order, split into rows of bounded size.

    Supports products of any size. A part holds the reviews that start in the same ``part_bytes`` range of the
    concatenated text, so no review is split. Only lengths are sorted to find the part boundaries.
    ``reviews`` is read several times.
    """
    sizes = reviews.select(
        *PRODUCT_COLUMNS, "review_id", (octet_length(text) + 1).alias("size")
    )
    offsets = with_exclusive_running_sum(
        sizes, PRODUCT_COLUMNS, "review_id", "size", "offset"
    )
    ends_part = (col("offset") % part_bytes + col("size") >= part_bytes).cast("int")
    part_indices = with_exclusive_running_sum(
        offsets.withColumn("ends", ends_part),
        PRODUCT_COLUMNS,
        "review_id",
        "ends",
        "part_index",
    )
    return (
        reviews.select(*PRODUCT_COLUMNS, "review_id", text)
        .join(part_indices.select("review_id", "part_index"), "review_id")
        .groupBy(*PRODUCT_COLUMNS, "part_index")
        .agg(
            F.min("review_id").alias("first_review_id"),
            count("*").alias("n_reviews"),
            _concat_in_order(text, "review_id"),
        )
        .withColumnRenamed(text, "part_text")
    )


class ProductTooLargeError(ValueError):
    """Raised when a product's concatenated text exceeds the maximum string size."""


class ProductTexts:
    """Concatenates each product's review texts with spaces, in review_id order.

    Sizes are checked eagerly, before any text is shuffled. If a product's text exceeds the maximum string size,
    a ``ProductTooLargeError`` identifying the product is raised.
    """

    def __init__(
        self, reviews: DataFrame, text: str, part_bytes: int = TEXT_PART_BYTES
    ):
        self._texts = reviews.select(*PRODUCT_COLUMNS, "review_id", text)
        self._text = text
        self._part_bytes = part_bytes
        largest = (
            self._sizes(self._texts)
            .dropna()
            .orderBy(desc("size"), *PRODUCT_COLUMNS)
            .first()
        )
        max_bytes = int(
            reviews.sparkSession.conf.get(MAX_TEXT_BYTES_SETTING, str(MAX_TEXT_BYTES))
        )
        # Subtract 1 because the last text has no trailing separator.
        if largest and largest["size"] - 1 > max_bytes:
            raise ProductTooLargeError(
                f"the product {tuple(largest)[:-1]} has {largest['size'] - 1:,} bytes of {text}, and one string "
                f"holds {max_bytes:,} at most: the job product_text_parts gives its whole text in rows of bounded size"
            )
        self._has_parts = largest is not None and largest["size"] > part_bytes

    def add_to(
        self, products: DataFrame, parts_table: VersionedTable | None = None
    ) -> DataFrame:
        """Add the concatenated text to each row of ``products``.

        Texts larger than ``part_bytes`` are built in parallel as parts, which are written to ``parts_table`` if
        given. The parts are concatenated in the final step, so the full text is never sorted or shuffled.
        """
        columns = [*products.columns, self._text]
        full_text = _concat_in_order(self._text, "review_id")
        if not self._has_parts:
            return products.join(
                self._texts.groupBy(*PRODUCT_COLUMNS).agg(full_text),
                list(PRODUCT_COLUMNS),
            ).select(columns)
        products = materialize(products)
        large_products = LookupTable(
            self._sizes(self._texts).filter(col("size") > self._part_bytes)
        )
        short_texts = (
            large_products.join(self._texts, PRODUCT_COLUMNS, "left_anti")
            .groupBy(*PRODUCT_COLUMNS)
            .agg(full_text)
        )
        parts = self._parts(
            large_products.join(self._texts, PRODUCT_COLUMNS, "left_semi")
        )
        parts = join_lookup(
            parts_table.write(parts) if parts_table else parts,
            products,
            PRODUCT_COLUMNS,
        )
        long_texts = parts.groupBy(products.columns).agg(
            _concat_in_order(self._text, "first_review_id")
        )
        return (
            products.join(short_texts, list(PRODUCT_COLUMNS))
            .select(columns)
            .unionByName(long_texts)
        )

    def _sizes(self, texts: DataFrame, *extra_keys: str) -> DataFrame:
        return texts.groupBy(*PRODUCT_COLUMNS, *extra_keys).agg(
            F.sum(octet_length(quoted(self._text)) + 1).alias("size")
        )

    def _parts(self, texts: DataFrame) -> DataFrame:
        """Concatenate each product's texts into parts.

        Only lengths are shuffled to find the part boundaries, and they are summed in parallel across range partitions.
        """
        texts = texts.withColumn("run", shiftright("review_id", _RUN_BITS))
        runs = (
            self._sizes(texts, "run")
            .repartitionByRange(*PRODUCT_COLUMNS, "run")
            .withColumn("span", spark_partition_id())
        )
        offset = F.sum("size").over(
            Window.partitionBy(*PRODUCT_COLUMNS, "span").orderBy("run")
        ) - col("size")
        with_parts = join_lookup(
            texts,
            runs.withColumn("part", floor(offset / self._part_bytes)),
            [*PRODUCT_COLUMNS, "run"],
        )
        agg_exprs = [
            F.min("review_id").alias("first_review_id"),
            _concat_in_order(self._text, "review_id"),
        ]
        return (
            with_parts.groupBy(*PRODUCT_COLUMNS, "span", "part")
            .agg(*agg_exprs)
            .drop("span", "part")
        )


def _concat_in_order(text: str, order_by: str) -> Column:
    sorted_texts = sort_array(
        collect_list(struct(order_by, col(quoted(text)).alias("text")))
    )
    return concat_ws(" ", sorted_texts["text"]).alias(text)

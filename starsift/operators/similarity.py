"""Exact cosine similarity search over DataFrames of (``key``, ``vector``).

The key is unique, sortable and may be a struct; ties go to the lower key. The vector is a struct of
``indices`` and ``values``, as built by ``starsift.operators.search_vectors``.

A single query takes one scan. All-pairs searches are exact, but compute dot products only for pairs that an upper
bound cannot prune; see ``starsift.operators.cells``. Their ``tally`` callback, such as an accumulator's ``add``,
receives the number of pairs scored. Bounds are still computed for a fraction of all pairs, so the cost is quadratic
in the row count. ``starsift.operators.neighbours`` is the approximate alternative, with near-linear cost.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    coalesce,
    col,
    exists,
    get,
    greatest,
    least,
    lit,
    map_from_arrays,
    map_values,
    map_zip_with,
    posexplode,
    sha2,
    sort_array,
    sqrt,
    struct,
    try_divide,
    unhex,
    when,
    zip_with,
)

from starsift.functions import bounds, group_maxima
from starsift.functions.bounds import CounterCallback, no_tally
from starsift.functions.columns import collection_literal, order_by_score_desc
from starsift.operators.cells import CellPartitions
from starsift.operators.joins import LookupTable, join_lookup
from starsift.operators.ordering import top_k_per_group, top_k_rows
from starsift.operators.rows import first_cell_value
from starsift.operators.tiles import search_candidates
from starsift.runtime import materialize

TOP_K = 10


def most_similar_to(vectors: DataFrame, query: Row, k: int = TOP_K) -> DataFrame:
    """Return the ``k`` rows most similar to a sparse ``query`` vector, with ``rank`` and ``similarity``."""
    weights = [0.0] * (max(query["indices"], default=0) + 1)
    for index, value in zip(query["indices"], query["values"]):
        weights[index] = value
    weights_literal = collection_literal(weights, "array<double>")
    products = zip_with(
        "vector.indices",
        "vector.values",
        lambda index, value: value * get(weights_literal, index),
    )
    dot_product = aggregate(array_compact(products), lit(0.0), lambda acc, x: acc + x)
    squared_norm = aggregate("vector.values", lit(0.0), lambda acc, x: acc + x * x)
    norm_product = sqrt(squared_norm * sum(weight * weight for weight in weights))
    scored_df = vectors.withColumn(
        "similarity", coalesce(try_divide(dot_product, norm_product), lit(0.0))
    )
    return top_k_rows(
        scored_df.drop("vector"), [order_by_score_desc("similarity"), "key"], k
    )


def similar_to_first(
    vectors: DataFrame, condition: Column, k: int = TOP_K
) -> DataFrame:
    """Return the ``k`` nearest neighbours of the lowest-key row that matches ``condition``.

    That row is excluded, and its key is added as ``query_key``. The result is empty if nothing matches.
    """
    min_key_df = vectors.filter(condition).agg(F.min("key").alias("key"))
    query_key = collection_literal(
        min_key_df.first().asDict(recursive=True), min_key_df.schema.simpleString()
    )["key"]
    query = first_cell_value(
        vectors.filter(col("key") == query_key).select("vector")
    ) or Row(indices=[], values=[])
    return most_similar_to(
        vectors.filter(col("key") != query_key), query, k
    ).withColumn("query_key", query_key)


def nearest_neighbours(
    vectors: DataFrame, k: int = TOP_K, tally: CounterCallback = no_tally
) -> DataFrame:
    """Return each row's ``k`` nearest other rows as (key, neighbour, similarity, rank), including zero scores."""
    return best_per_key(CellPartitions.of(vectors).shortlist(k, tally), k)


def top_shared_terms(pairs_df: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """Return the ``k`` terms contributing most to the similarity of each (key, neighbour) pair of sparse ``vectors``.

    Adds ``term_rank``, the term index ``place``, its ``key_value`` and ``neighbour_value``, and its ``contribution``.
    Ties go to the lower index, and pairs with no shared terms produce no rows.
    """
    norm = sqrt(aggregate("vector.values", lit(0.0), lambda acc, x: acc + x * x))
    values_by_index = map_from_arrays("vector.indices", "vector.values")
    lookup = LookupTable(
        vectors.select(
            "key",
            struct(values_by_index.alias("cells"), norm.alias("length")).alias("_own"),
        )
    )
    joined_df = lookup.join(
        lookup.join(
            pairs_df, ["neighbour"], view=lookup.table.toDF("neighbour", "_other")
        ),
        ["key"],
    )

    def build_entry(
        index: Column, key_value: Column, neighbour_value: Column
    ) -> Column:
        values = [
            key_value.alias("key_value"),
            neighbour_value.alias("neighbour_value"),
        ]
        return when(
            key_value * neighbour_value != 0,
            struct(
                (-key_value * neighbour_value).alias("order"),
                index.alias("place"),
                *values,
            ),
        )

    shared_terms = array_compact(
        map_values(map_zip_with("_own.cells", "_other.cells", build_entry))
    )
    return joined_df.select(
        "*", posexplode(F.slice(sort_array(shared_terms), 1, k)).alias("_rank", "_term")
    ).select(
        *pairs_df.columns,
        (col("_rank") + 1).alias("term_rank"),
        "_term.place",
        "_term.key_value",
        "_term.neighbour_value",
        (-col("_term.order") / (col("_own.length") * col("_other.length"))).alias(
            "contribution"
        ),
    )


def refresh_neighbours(
    vectors: DataFrame, previous_df: DataFrame | None, k: int = TOP_K
) -> DataFrame:
    """Incrementally update the ``nearest_neighbours`` of ``vectors`` from the earlier result ``previous_df``.

    Each neighbour list stores the ``version`` of its row's vector. A list is recomputed only if its row has changed,
    or one of its neighbours has changed or been deleted. Other lists can only gain changed rows, so they are compared
    with those alone, using their k-th score as a lower bound. Returns ``previous_df`` itself if nothing has changed.
    """
    current_df = materialize(
        vectors.select("key", "vector", struct(_digest(), lit(k)).alias("version"))
    )
    versions_df = current_df.select("key", "version")
    if previous_df is None:
        return nearest_neighbours(current_df, k).join(versions_df, "key")
    changed_df = materialize(
        current_df.join(previous_df, ["key", "version"], "left_anti")
    )
    stale_df = previous_df.filter(col("rank") == 1).join(
        versions_df, ["key", "version"], "left_anti"
    )
    stale_lookup = LookupTable(stale_df.select(col("key").alias("neighbour")))
    if stale_lookup.n_rows == 0 and changed_df.isEmpty():
        return previous_df

    affected_keys_df = (
        stale_lookup.join(previous_df, ["neighbour"], "left_semi")
        .select("key")
        .union(changed_df.select("key"))
    )
    affected_df, unaffected_df = (
        materialize(current_df.join(affected_keys_df, "key", how))
        for how in ("left_semi", "left_anti")
    )
    recomputed_df = materialize(nearest_neighbours(affected_df, k))

    def find_closer_neighbours(
        queries_df: DataFrame, neighbours_df: DataFrame, candidates_df: DataFrame
    ) -> DataFrame:
        lower_bounds_df = neighbours_df.filter(col("rank") == k).select(
            "key", col("similarity").alias("floor")
        )
        bounded_queries_df = queries_df.join(lower_bounds_df, "key", "left").fillna(
            {"floor": -1.0}
        )
        return search_candidates(
            bounded_queries_df,
            candidates_df,
            partial(bounds.improving_candidates, k=k),
            k,
        )

    candidate_pairs_df = (
        recomputed_df.unionByName(
            previous_df.join(unaffected_df, "key", "left_semi").drop("version")
        )
        .drop("rank")
        .union(find_closer_neighbours(unaffected_df, previous_df, changed_df))
        .union(find_closer_neighbours(affected_df, recomputed_df, unaffected_df))
    )
    return best_per_key(candidate_pairs_df, k).join(versions_df, "key")


def best_matches(
    queries_df: DataFrame,
    candidates_df: DataFrame,
    k: int = TOP_K,
    tally: CounterCallback = no_tally,
) -> DataFrame:
    """Return each query's top ``k`` candidates with positive similarity, as (key, neighbour, similarity, rank).

    A short query is scored only against candidates whose quantized weights can reach its lower bound; see
    ``starsift.functions.group_maxima``. Zero vectors never match, either as queries or as candidates.
    """
    search_fn = partial(group_maxima.best_positive, k=k, tally=tally)
    return best_per_key(search_candidates(queries_df, candidates_df, search_fn, k), k)


def similar_pairs(
    vectors: DataFrame, threshold: float, tally: CounterCallback = no_tally
) -> DataFrame:
    """Return the distinct pairs with similarity at or above a positive ``threshold``, with the lower key first."""
    _validate_threshold(threshold)
    cells = CellPartitions.of(vectors)
    verify_fn = partial(bounds.pairs_in_pieces, threshold=threshold, tally=tally)
    pairs_df = cells.verify_reachable(
        threshold, verify_fn, f"{cells.pair_fields}, similarity double"
    )
    lower_key = least("key", "neighbour")
    higher_key = greatest("key", "neighbour")
    return pairs_df.select(
        lower_key.alias("key"), higher_key.alias("neighbour"), "similarity"
    )


def similarity_links(vectors: DataFrame, threshold: float) -> DataFrame:
    """Return a much smaller set of (key, neighbour) edges with the same connected components as ``similar_pairs``.

    Duplicate vectors are linked to the one with the lowest key, and only that representative is searched.
    Each tile emits a spanning forest of its pairs.
    """
    _validate_threshold(threshold)
    nonzero_df = vectors.filter(exists("vector.values", lambda value: value != 0))
    deduplicated_df = materialize(_limit_duplicate_vectors(nonzero_df, 1))
    cells = CellPartitions.of(deduplicated_df)
    edges_df = cells.verify_reachable(
        threshold, partial(bounds.link_tile, threshold=threshold), cells.pair_fields
    )
    representatives_df = deduplicated_df.select("digest", col("key").alias("neighbour"))
    duplicate_edges_df = join_lookup(
        nonzero_df.select("key", _digest().alias("digest")),
        representatives_df,
        ["digest"],
    )
    return edges_df.union(
        duplicate_edges_df.select("key", "neighbour").filter(
            col("key") != col("neighbour")
        )
    )


def best_per_key(pairs_df: DataFrame, k: int) -> DataFrame:
    """Rank each key's neighbours by similarity and keep the top ``k``."""
    return top_k_per_group(
        pairs_df, ["key"], [order_by_score_desc("similarity"), "neighbour"], k
    )


def _validate_threshold(threshold: float) -> None:
    if not 0 < threshold <= 1:
        raise ValueError(
            "the threshold must be above 0, which all pairs reach, and 1 at most"
        )


def _limit_duplicate_vectors(vectors: DataFrame, k: int) -> DataFrame:
    return top_k_per_group(
        vectors.withColumn("digest", _digest()), ["digest"], ["key"], k
    )


def _digest() -> Column:
    return unhex(sha2(col("vector").cast("string"), 256))

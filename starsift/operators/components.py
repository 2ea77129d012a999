"""Connected components of an undirected graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    stack,
    when,
)

from starsift.functions.graphs import contract_links
from starsift.operators.joins import join_lookup
from starsift.runtime import materialize

MAX_TASK_LINKS = 500_000


def connected_components(
    nodes: DataFrame, edges: DataFrame, max_task_edges: int = MAX_TASK_LINKS
) -> DataFrame:
    """Find the connected components of ``nodes`` (key) and ``edges`` (key, neighbour), labelling each node
    with its component's minimum key (``root``) and node count (``size``).

    Large-star and small-star steps (Kiveris et al., SoCC 2014) contract paths of any length in a roughly
    logarithmic number of iterations. Once at most ``max_task_edges`` edges remain, a single task processes them.
    """
    edges = materialize(_canonicalize_edges(edges))
    while edges.count() > max_task_edges:
        if _is_star_forest(edges):
            break
        edges = materialize(_small_star(materialize(_large_star(edges))))
    else:
        edges = materialize(edges.groupBy().applyInArrow(contract_links, edges.schema))
    node_roots = edges.withColumnRenamed("neighbour", "root")
    sizes = node_roots.groupBy("root").agg((count("*") + 1).alias("size"))
    labelled_nodes = nodes.join(node_roots, "key", "left").withColumn(
        "root", coalesce("root", "key")
    )
    return join_lookup(labelled_nodes, sizes, ["root"], "left").fillna({"size": 1})


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops, orient each edge from the higher key to the lower, and deduplicate."""
    key_type = edges.schema["key"].dataType.simpleString()
    higher = greatest("key", "neighbour").cast(key_type)
    lower = least("key", "neighbour").cast(key_type)
    non_loop_edges = edges.filter(col("key") != col("neighbour"))
    return non_loop_edges.select(
        higher.alias("key"), lower.alias("neighbour")
    ).distinct()


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("key").agg(F.min("neighbour").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that endpoint's minimum neighbour, if it has a lower one."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("key", "neighbour")
    joined = join_lookup(edges, min_neighbours, ["neighbour"], "left")
    return _canonicalize_edges(
        joined.select("key", coalesce("lowest", "neighbour").alias("neighbour"))
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other lower neighbours to its minimum neighbour."""
    joined = join_lookup(edges, _min_neighbours(edges), ["key"])
    source = when(col("neighbour") == col("lowest"), col("key")).otherwise(
        col("neighbour")
    )
    return _canonicalize_edges(
        joined.select(source.alias("key"), col("lowest").alias("neighbour"))
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if every node with an outgoing edge has degree 1."""
    endpoints = edges.select(
        stack(lit(2), "key", lit(True), "neighbour", lit(False)).alias("node", "points")
    )
    degrees = endpoints.groupBy("node").agg(
        bool_or("points").alias("points"), count("*").alias("n_links")
    )
    return degrees.filter(col("points") & (col("n_links") > 1)).isEmpty()

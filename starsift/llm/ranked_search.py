"""Batch BM25 search that computes partial scores shared between queries only once.

1. The documents are scanned once to build posting lists for the query terms.
2. The queries are hash-partitioned into blocks. Each block is mined for term sets shared by several queries, which
   gives a query plan as a DAG: each node sums some terms and earlier nodes, and the final nodes are the queries.
3. Each block's plan is evaluated on each shard of the postings. A shared node's partial scores are materialised
   once and reused, and a task emits only the top k documents per query. Plans are batched into groups, so a shard
   is shuffled and loaded once per group rather than once per block.

Scores are integers, so they do not depend on summation order.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_if,
    desc,
    explode,
    floor,
    lit,
    log,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    xxhash64,
)

from starsift.functions.matrices import list_lengths
from starsift.llm.batches import iter_blocks
from starsift.llm.terms import (
    ALPHANUMERIC_TERM_PATTERN,
    count_terms,
    terms_column,
    terms_sql,
)
from starsift.operators.joins import join_lookup
from starsift.operators.ordering import top_k_per_group
from starsift.runtime import group_by_tile, materialize, create_small_table

TOP_K = 20
# Bytes of text indexed per segment, and the average shard and query block sizes that a task scores at a time.
SEGMENT_BYTES = 4 << 20
SHARD_DOCUMENTS = 16_384
SHARD_POSTINGS = 2_000_000
BLOCK_QUERIES, BLOCK_TERMS = 4096, 200_000
# Query plans per group. A task holds one group in memory with its shard and evaluates the plans sequentially.
TEAM_BLOCKS = 16
# Maximum number of partial score arrays cached by a task. Terms that do not fit are summed separately per query.
MAX_SHARED_NODES = 1024
# Number of shards whose top-k results are merged in one task before the final merge.
SHARDS_PER_MERGE = 1024

# Sentinel term for a segment's header row, which lists its documents and their lengths. Real terms are never empty.
_ALL_DOCUMENTS_TERM = ""
# Partial scores covering more than this fraction of the documents are faster to add as a dense array.
_DENSE_FRACTION = 1 / 8
# Fixed overhead of one array addition, as a fraction of the document count.
_START_COST = 1 / 100

_POSTING_SCHEMA = "segment long, term string, places array<int>, counts array<int>, doc_ids array<bigint>"
_NODE_SCHEMA = "block long, node int, query long, terms array<string>, factors array<bigint>, parts array<int>"
_ARROW_NODE_TYPE = pa.struct(
    {
        "query": pa.int64(),
        "terms": pa.list_(pa.string()),
        "factors": pa.list_(pa.int64()),
        "parts": pa.list_(pa.int32()),
    }
)
_RESULT_SCHEMA = pa.schema(
    dict.fromkeys(["tile", "query", "doc_id", "score"], pa.int64())
)

TOP_DOCUMENTS_SQL = f"""
WITH postings AS (
    SELECT place, doc_id, term, count(*) AS tf
    FROM (
        SELECT place, doc_id, unnest({terms_sql("text", ALPHANUMERIC_TERM_PATTERN)}) AS term
        FROM (SELECT row_number() OVER () AS place, doc_id, text FROM documents)
    )
    GROUP BY ALL
),
corpus AS (SELECT count(DISTINCT place) AS n_documents, sum(tf) AS n_terms FROM postings),
norms AS (SELECT place, 75 + 25 * sum(tf) * any_value(n_documents) // any_value(n_terms) AS m
          FROM postings, corpus GROUP BY place),
weights AS (SELECT term, floor(1000 * ln((2 * any_value(n_documents) + 2) / (2 * count(*) + 1)))::BIGINT AS w
            FROM postings, corpus GROUP BY term),
asked AS (SELECT item_id, text, unnest({terms_sql("text", ALPHANUMERIC_TERM_PATTERN)}) AS term
          FROM (SELECT DISTINCT item_id, text FROM benchmark)),
scores AS (
    SELECT item_id, text, doc_id, sum(w * (1000000000 * tf // (1000 * tf + 12 * m)))::BIGINT AS score
    FROM asked JOIN postings USING (term) JOIN weights USING (term) JOIN norms USING (place)
    GROUP BY item_id, text, place, doc_id
)
SELECT item_id, (row_number() OVER (PARTITION BY item_id, text ORDER BY score DESC, doc_id))::INT AS rank, doc_id, score
FROM scores
WHERE score > 0
QUALIFY rank <= {TOP_K}
"""


@dataclass(frozen=True)
class Bm25:
    """Fixed-point BM25 for a corpus with ``n_terms`` tokens across ``n_documents`` documents with at least one term."""

    n_documents: int
    n_terms: int
    k1_tenths: int = 12
    b_percent: int = 25

    def weight(self, doc_freq: Column) -> Column:
        """Return a term's inverse document frequency, in thousandths."""
        return floor(1000 * log(lit(2.0 * self.n_documents + 2) / (2 * doc_freq + 1)))

    def length_norms(self, lengths: np.ndarray) -> np.ndarray:
        """Return length norms in percent. Uses Python integers, as products may overflow 64 bits on a large corpus."""
        scaled_lengths = (
            lengths.astype(object)
            * (self.b_percent * self.n_documents)
            // max(self.n_terms, 1)
        )
        return 100 - self.b_percent + scaled_lengths.astype(np.int64)

    def saturation(self, counts: np.ndarray, length_norms: np.ndarray) -> np.ndarray:
        """Return the saturated term frequency, in millionths of its upper bound."""
        return 1_000_000_000 * counts // (1000 * counts + self.k1_tenths * length_norms)


class QueryNode(NamedTuple):
    """A sum of ``terms`` weighted by ``factors`` plus the earlier nodes in ``parts``. Shared if ``query`` is None."""

    query: int | None
    terms: list[str]
    factors: list[int]
    parts: list[int]


def search_documents(
    documents: DataFrame,
    queries: DataFrame,
    k: int = TOP_K,
    k1_tenths: int = 12,
    b_percent: int = 25,
) -> DataFrame:
    """Rank ``documents`` for each (item_id, text) in ``queries`` and return (item_id, rank, doc_id, score).

    Each query returns its top ``k`` documents with a positive score, breaking ties by ascending ``doc_id``, nulls
    last. Query terms are weighted by their frequency in the query. Texts are never truncated; null or empty queries
    and documents match nothing. Documents are not deduplicated. Each distinct (item_id, text) gets one ranking, even
    if its id is null or repeated. Other columns are ignored, and empty input returns no rows.
    """
    distinct_queries = queries.select("item_id", "text").distinct()
    keyed_queries = materialize(
        distinct_queries.withColumn("query", monotonically_increasing_id())
    )
    tokens = keyed_queries.select(
        "query", explode(terms_column("text", ALPHANUMERIC_TERM_PATTERN)).alias("term")
    )
    query_terms = materialize(
        tokens.groupBy("query", "term").agg(count("*").alias("repeats"))
    )
    postings = materialize(
        _build_posting_lists(documents, query_terms.select("term").distinct())
    )

    is_header = col("term") == _ALL_DOCUMENTS_TERM
    lengths = postings.filter(is_header).select(explode("counts").alias("length"))
    n_rows, n_documents, n_terms = lengths.agg(
        count("*"), count_if(col("length") > 0), F.sum("length")
    ).first()
    bm25 = Bm25(n_documents, n_terms or 0, k1_tenths, b_percent)
    doc_freqs = materialize(
        postings.filter(~is_header)
        .groupBy("term")
        .agg(F.sum(size("places")).alias("n_holders"))
    )
    n_postings = doc_freqs.agg(F.sum("n_holders")).first()[0] or 0
    n_shards = max(
        1, math.ceil(n_rows / SHARD_DOCUMENTS), math.ceil(n_postings / SHARD_POSTINGS)
    )
    n_blocks = max(
        1,
        math.ceil(keyed_queries.count() / BLOCK_QUERIES),
        math.ceil(query_terms.count() / BLOCK_TERMS),
    )
    groups_for_parallelism = math.ceil(
        documents.sparkSession.sparkContext.defaultParallelism / n_shards
    )
    n_groups = max(
        math.ceil(n_blocks / TEAM_BLOCKS), min(n_blocks, groups_for_parallelism)
    )

    weighted = join_lookup(query_terms, doc_freqs, ["term"]).select(
        pmod(xxhash64("query"), lit(n_blocks)).alias("tile"),
        "query",
        "term",
        (col("repeats") * bm25.weight(col("n_holders"))).alias("factor"),
        (col("n_holders") / max(n_documents, 1)).alias("coverage"),
    )
    plans = group_by_tile(weighted.filter(col("factor") > 0), n_blocks).applyInArrow(
        _plan_query_block, _NODE_SCHEMA
    )

    def score_tile(shard: pa.Table, plan_group: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            _top_k_in_shard(shard, plan_group, bm25, k), _RESULT_SCHEMA
        )

    def replicate_to_tiles(df: DataFrame, tiles: Column) -> GroupedData:
        return group_by_tile(df.withColumn("tile", explode(tiles)), n_shards * n_groups)

    first_tile = pmod(xxhash64("segment"), lit(n_shards)) * n_groups
    group = col("block") % n_groups
    candidates = (
        replicate_to_tiles(postings, sequence(first_tile, first_tile + n_groups - 1))
        .cogroup(
            replicate_to_tiles(
                plans, sequence(group, group + (n_shards - 1) * n_groups, lit(n_groups))
            )
        )
        .applyInArrow(score_tile, "tile long, query long, doc_id long, score long")
    )
    order = [desc("score"), asc_nulls_last("doc_id")]
    merge_key = floor(col("tile") / (n_groups * SHARDS_PER_MERGE))
    merged = top_k_per_group(
        candidates.withColumn("merge", merge_key), ["query", "merge"], order, k
    )
    hits = join_lookup(
        top_k_per_group(merged, ["query"], order, k),
        keyed_queries.select("query", "item_id"),
        ["query"],
    )
    return hits.select("item_id", "rank", "doc_id", "score")


def _build_posting_lists(documents: DataFrame, query_terms: DataFrame) -> DataFrame:
    """Build a posting list per segment and query term: document offsets (``places``) and frequencies (``counts``)."""

    def index_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(batches, SEGMENT_BYTES):
            term_counts = count_terms(block["text"], with_digits=True)
            n_rows = len(block)
            lengths = np.bincount(term_counts.rows, term_counts.counts, n_rows)
            offsets = np.r_[
                0,
                n_rows
                + np.searchsorted(
                    term_counts.codes, np.arange(len(term_counts.terms) + 1)
                ),
            ]
            yield pa.record_batch(
                {
                    "segment": pa.repeat(block["row"][0], len(term_counts.terms) + 1),
                    "term": pa.concat_arrays(
                        [pa.array([_ALL_DOCUMENTS_TERM]), term_counts.terms]
                    ),
                    "places": pa.ListArray.from_arrays(
                        offsets, np.r_[:n_rows, term_counts.rows].astype(np.int32)
                    ),
                    "counts": pa.ListArray.from_arrays(
                        offsets, np.r_[lengths, term_counts.counts].astype(np.int32)
                    ),
                    "doc_ids": pa.ListArray.from_arrays(
                        offsets.clip(max=n_rows), block["doc_id"]
                    ),
                }
            )

    texts = documents.select(
        col("doc_id").cast("long"), "text", monotonically_increasing_id().alias("row")
    )
    vocabulary = query_terms.union(
        create_small_table(
            documents.sparkSession, [(_ALL_DOCUMENTS_TERM,)], "term string"
        )
    )
    return join_lookup(
        texts.mapInArrow(index_segments, _POSTING_SCHEMA),
        vocabulary,
        ["term"],
        "left_semi",
    )


def _plan_query_block(asked: pa.Table) -> pa.Table:
    nodes = mine_shared_sets(
        list(
            zip(
                *asked.select(["query", "term", "factor", "coverage"])
                .to_pydict()
                .values()
            )
        )
    )
    plan = pa.Table.from_struct_array(pa.array(nodes, _ARROW_NODE_TYPE))
    node_ids = pa.array(range(len(nodes)), pa.int32())
    return plan.append_column(
        "block", pa.repeat(asked["tile"][0], len(nodes))
    ).append_column("node", node_ids)


def mine_shared_sets(asked: list[tuple[int, str, int, float]]) -> list[QueryNode]:
    """Build a query plan from (query, term, factor, fraction of documents with the term) rows, shared nodes first.

    Terms used by exactly the same queries form a set. The pair of sets whose shared sum saves the most additions is
    then merged greedily until no merge saves any (Paar, ISIT 1997).
    """
    queries_by_leaf = defaultdict(list)
    closed_sets = defaultdict(list)
    for query, term, factor, coverage in sorted(asked):
        queries_by_leaf[term, factor, coverage].append(query)
    for leaf, queries in queries_by_leaf.items():
        closed_sets[tuple(queries)].append(leaf)

    def estimate_savings(queries: tuple[int, ...]) -> float:
        return (len(queries) - 1) * sum(
            coverage + _START_COST for *_, coverage in closed_sets[queries]
        )

    roots = {
        query: QueryNode(query, [], [], [])
        for query in sorted({row[0] for row in asked})
    }
    shared: list[QueryNode] = []
    is_used = np.zeros((MAX_SHARED_NODES, len(roots)), np.float32)
    coverages = np.zeros(MAX_SHARED_NODES)
    for queries in sorted(closed_sets, key=estimate_savings, reverse=True):
        terms, factors, term_coverages = map(list, zip(*closed_sets[queries]))
        if len(queries) > 1 and len(shared) < MAX_SHARED_NODES // 2:
            is_used[len(shared)] = np.isin(list(roots), queries)
            coverages[len(shared)] = 1 - np.prod(1 - np.array(term_coverages))
            shared.append(QueryNode(None, terms, factors, []))
        else:
            for query in queries:
                roots[query].terms.extend(terms)
                roots[query].factors.extend(factors)

    shared += [
        QueryNode(None, [], [], pair)
        for pair in _select_merge_pairs(is_used, coverages, len(shared))
    ]
    for root, node_mask in zip(roots.values(), is_used.T):
        root.parts.extend(np.flatnonzero(node_mask).tolist())
    return [*shared, *roots.values()]


def _select_merge_pairs(
    is_used: np.ndarray, coverages: np.ndarray, n_sets: int
) -> Iterator[list[int]]:
    """Yield node pairs in merge order, updating the node-by-query matrix ``is_used`` and ``coverages`` in place."""

    def cost(coverage: np.ndarray) -> np.ndarray:
        return np.minimum(coverage, _DENSE_FRACTION) + _START_COST

    savings = np.zeros((len(coverages), len(coverages)), np.float32)
    changed = range(n_sets)
    for new_node in range(n_sets, len(coverages)):
        for node in changed:
            unmerged = cost(coverages[node]) + cost(coverages)
            merged = cost(1 - (1 - coverages[node]) * (1 - coverages))
            savings[node] = savings[:, node] = (is_used @ is_used[node]) * (
                unmerged - merged
            ) - unmerged
            savings[node, node] = 0
        pair = list(divmod(int(savings.argmax()), len(coverages)))
        if savings[*pair] <= 0:
            return
        is_used[new_node], coverages[new_node] = is_used[pair].prod(
            axis=0
        ), 1 - np.prod(1 - coverages[pair])
        is_used[pair] -= is_used[new_node]
        changed = [*pair, new_node]
        yield pair


class _Shard:
    """An in-memory inverted index over a set of segments, with documents numbered in ``doc_id`` order."""

    def __init__(self, postings: pa.Table, bm25: Bm25):
        is_header = pc.equal(postings["term"], _ALL_DOCUMENTS_TERM)
        headers = postings.filter(is_header)
        lists = postings.filter(pc.invert(is_header)).sort_by("term")
        doc_ids = pc.list_flatten(headers["doc_ids"]).combine_chunks()
        sort_order = pc.sort_indices(doc_ids).to_numpy()
        self.doc_ids = doc_ids.take(sort_order)

        segment_sizes = list_lengths(headers["places"])
        list_sizes = list_lengths(lists["places"])
        segments = pc.index_in(lists["segment"], headers["segment"]).to_numpy()
        rows = np.repeat(
            (segment_sizes.cumsum() - segment_sizes)[segments], list_sizes
        ) + _flatten_to_numpy(lists["places"])
        length_norms = bm25.length_norms(_flatten_to_numpy(headers["counts"]))
        self._places = sort_order.argsort()[rows]
        self._values = bm25.saturation(
            _flatten_to_numpy(lists["counts"]), length_norms[rows]
        )

        runs = pc.run_end_encode(lists["term"].combine_chunks())
        ends = list_sizes.cumsum()[runs.run_ends.to_numpy() - 1].tolist()
        self._spans = dict(zip(runs.values.to_pylist(), map(slice, [0, *ends], ends)))

    def evaluate(self, nodes: list[QueryNode]) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each query id with its scores for all documents in the shard."""
        accumulators: list[tuple[np.ndarray | slice, np.ndarray]] = []
        for node in nodes:
            scores = np.zeros(len(self.doc_ids), np.int64)
            for term, factor in zip(node.terms, node.factors):
                if span := self._spans.get(term):
                    scores[self._places[span]] += factor * self._values[span]
            for doc_indices, values in (accumulators[part] for part in node.parts):
                scores[doc_indices] += values
            if node.query is None:
                nonzero = np.flatnonzero(scores > 0)
                doc_indices = (
                    nonzero
                    if len(nonzero) < _DENSE_FRACTION * len(scores)
                    else slice(None)
                )
                accumulators.append((doc_indices, scores[doc_indices]))
            else:
                yield node.query, scores


def _top_k_in_shard(
    postings: pa.Table, plan_group: pa.Table, bm25: Bm25, k: int
) -> Iterator[pa.RecordBatch]:
    """Yield one batch per plan in the group, containing each query's top ``k`` documents in the shard."""
    if not len(postings) or not len(plan_group):
        return
    shard = _Shard(postings, bm25)
    for block in pc.unique(plan_group["block"]):
        plan = plan_group.filter(pc.equal(plan_group["block"], block)).sort_by("node")
        hits = []
        for query, scores in shard.evaluate(
            [QueryNode(**row) for row in plan.select(QueryNode._fields).to_pylist()]
        ):
            kth_score = np.partition(scores, -k)[-k] if len(scores) > k else 0
            candidates = np.flatnonzero(scores >= max(kth_score, 1))
            top_k = candidates[np.argsort(-scores[candidates], stable=True)[:k]]
            hits.append((np.full(len(top_k), query), top_k, scores[top_k]))
        queries, doc_indices, scores = map(np.concatenate, zip(*hits))
        tiles = pa.repeat(plan_group["tile"][0], len(queries))
        yield pa.record_batch(
            [tiles, queries, shard.doc_ids.take(doc_indices), scores],
            schema=_RESULT_SCHEMA,
        )


def _flatten_to_numpy(lists: pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy().astype(np.int64)


def search_benchmark_items(
    spark: SparkSession, data_dir: str, k: int = TOP_K
) -> DataFrame:
    """Retrieve the documents most similar to each benchmark item to identify possible benchmark contamination."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    return search_documents(
        documents, spark.read.parquet(f"{data_dir}/benchmark.parquet"), k
    )

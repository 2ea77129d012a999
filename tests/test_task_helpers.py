"""Properties of the NumPy helpers that run inside tasks, on generated input. No Spark session is needed."""

from collections import defaultdict
from unittest import mock

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from starsift.functions import bounds, cosine, graphs, postings
from tests import brute_force
from tests.comparison import assert_same_rows

BLOCK_SCHEMA = pa.schema(
    {
        "key": pa.int64(),
        "vector": pa.struct(
            {"indices": pa.list_(pa.int32()), "values": pa.list_(pa.float64())}
        ),
    }
)

deterministic_settings = settings(
    deadline=None, derandomize=True, database=None, max_examples=200
)
matrices = st.one_of(
    arrays(
        float,
        st.tuples(st.integers(0, 40), st.just(5)),
        elements=st.sampled_from(values),
    )
    for values in ([0, 1, 2], [0, 1, 3, 4099, 700_001], [0, -1, 0.3, 2])
)
edges = st.lists(
    st.tuples(st.integers(0, 15), st.integers(0, 15)), min_size=1, max_size=60
)


def matrix_to_block(matrix: np.ndarray) -> pa.Table:
    vectors = [
        {"indices": np.flatnonzero(row).tolist(), "values": row[row != 0].tolist()}
        for row in matrix
    ]
    return pa.table(
        {"key": range(len(matrix))[::-1], "vector": vectors[::-1]}, BLOCK_SCHEMA
    )


def table_to_rows(table: pa.Table) -> list[tuple]:
    return list(zip(*table.to_pydict().values()))


@deterministic_settings
@given(matrices, matrices, st.integers(1, 3), st.booleans())
def test_a_tile_finds_what_brute_force_finds(queries, candidates, k, only_positive):
    found = cosine.top_k_in_tile(
        matrix_to_block(queries), matrix_to_block(candidates), k, only_positive
    )
    scores = brute_force.cosine_matrix(queries, candidates)
    expected = brute_force.nearest(
        scores, k, above=1e-12 if only_positive else -2, skip_self=False
    )
    kept = [row for row in table_to_rows(found) if row[2] > 1e-12 or not only_positive]
    assert_same_rows(kept, [row[:3] for row in expected])


@deterministic_settings
@given(matrices, st.sampled_from([0.1, 0.5, 1.0]))
def test_links_connect_what_pairs_connect(matrix, threshold):
    block = matrix_to_block(matrix)
    nodes = range(len(matrix))
    scores = brute_force.cosine_matrix(matrix, matrix).round(9)
    pairs = [
        (a, b) for a in nodes for b in nodes if a < b and scores[a, b] >= threshold
    ]
    found = table_to_rows(bounds.pairs_in_tile(block, block, threshold))
    assert sorted((min(a, b), max(a, b)) for a, b, _ in found) == pairs
    links = table_to_rows(bounds.link_tile(block, block, threshold))
    assert brute_force.component_roots(nodes, links) == brute_force.component_roots(
        nodes, pairs
    )


@deterministic_settings
@given(
    matrices,
    matrices,
    st.integers(1, 3),
    st.sampled_from([2, 256]),
    st.sampled_from([0.1, 0.5, 1]),
)
def test_bounds_keep_every_pair_that_counts(left, right, k, n_bands, crowded_share):
    matrix = np.vstack([left, right])
    scores = brute_force.cosine_matrix(matrix, matrix)
    rows = matrix_to_block(matrix)
    blocks = rows[len(right) :], rows[: len(right)]
    with mock.patch.multiple(
        bounds, N_BANDS=n_bands, N_AXES=3, CROWDED_SHARE=crowded_share
    ):
        within, floored = zip(*(bounds.search_block(block, k) for block in blocks))
        shortlist = table_to_rows(
            pa.concat_tables([*within, bounds.improving_pairs(*floored, k)])
        )
        reaching = table_to_rows(bounds.pairs_in_tile(*blocks, 0.5))
    assert len({row[:2] for row in shortlist}) == len(shortlist)
    best = {row[:2]: row[:3] for row in brute_force.nearest(scores, k)}
    assert_same_rows([row for row in shortlist if row[:2] in best], best.values())
    across = [
        (a, b)
        for a, b in np.argwhere(scores.round(9) >= 0.5).tolist()
        if a < len(left) <= b
    ]
    assert_same_rows(reaching, [(a, b, scores[a, b]) for a, b in across])


def test_wide_embeddings_are_pruned_along_their_leading_axes():
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(2000, 40)) @ rng.normal(size=(40, 400)) + rng.normal(
        size=(2000, 400)
    )
    rows, n_products = matrix_to_block(matrix), []
    within, floored = zip(
        *(bounds.search_block(block, 3) for block in (rows[:1000], rows[1000:]))
    )
    shortlist = pa.concat_tables(
        [*within, bounds.improving_pairs(*floored, 3, n_products.append)]
    )
    best = np.argsort(-brute_force.cosine_matrix(matrix, matrix))[:, 1:4]
    assert {row[:2] for row in table_to_rows(shortlist)} >= {
        (row, other) for (row, _), other in np.ndenumerate(best)
    }
    assert sum(n_products) < 0.02 * 1000 * 1000


@deterministic_settings
@given(matrices, st.sampled_from([0.1, 0.7, 1.0]))
def test_a_pair_that_reaches_the_threshold_causes_a_visit(matrix, threshold):
    lists = defaultdict(list)
    summaries = postings.summarise(
        matrix_to_block(matrix)["vector"][::-1], np.array([3, 0, 4, 1, 2]), threshold
    )
    for row, summary in enumerate(pa.Table.from_struct_array(summaries).to_pylist()):
        for listed in summary.pop("terms"):
            lists[listed["term"]].append({"row": row, "cell": row, **listed, **summary})
    terms, *bands = summaries.type
    schema = pa.schema(
        [("row", "int64"), ("cell", "int64"), *terms.type.value_type, *bands]
    )
    blocks = [pa.Table.from_pylist(entries, schema) for entries in lists.values()]
    visits = {
        visit
        for block in blocks
        for visit in table_to_rows(
            postings.find_candidate_cells(block, block, threshold)
        )
    }
    scores = brute_force.cosine_matrix(matrix, matrix).round(9)
    assert visits >= {
        (a, b) for a, b in np.argwhere(scores >= threshold).tolist() if a > b
    }


@deterministic_settings
@given(edges)
def test_contracted_links_point_to_the_lowest_connected_key(links):
    table = pa.table(dict(zip(["key", "neighbour"], zip(*links))))
    roots = brute_force.component_roots(range(16), links)
    assert dict(table_to_rows(graphs.contract_links(table))) == {
        node: root for node, root in roots.items() if node != root
    }


@deterministic_settings
@given(edges, st.integers(1, 4))
def test_a_cascade_over_a_whole_graph_leaves_its_core(links, minimum):
    users, items = np.array(links).T + [[0], [16]]
    gone = graphs.cascade_node_removals(
        users, items, np.bincount([*users, *items]) - minimum
    )
    kept = [
        (*link, 1.0) for link, lost in zip(links, gone[users] | gone[items]) if not lost
    ]
    assert kept == brute_force.rating_core(
        [(*link, 1.0) for link in links], minimum, minimum
    )

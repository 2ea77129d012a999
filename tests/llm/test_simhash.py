import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from starsift.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicates,
    link_fingerprints,
)


def reference_simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingle_starts = range(max(1, len(words) - 3) if words else 0)
    hashes = [
        xxhash.xxh64_intdigest(b" ".join(words[start : start + 4]), 42)
        for start in shingle_starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_components(nodes, edges) -> dict:
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components


def near_duplicate_groups(fingerprints: list[int], max_distance: int) -> dict:
    edges = (
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    )
    return reference_components(fingerprints, edges)


@pytest.fixture(scope="module")
def expected(odd_rows) -> list[tuple]:
    fingerprints = [reference_simhash(row["text"]) for row in odd_rows]
    groups = near_duplicate_groups(fingerprints, 4)
    doc_hashes = [(row["doc_id"], value) for row, value in zip(odd_rows, fingerprints)]
    return [
        (
            doc_id,
            f"{value:016x}",
            min(
                (i for i, v in doc_hashes if v in groups[value] and i is not None),
                default=None,
            ),
        )
        for doc_id, value in doc_hashes
    ]


def test_edge_case_documents_match_brute_force(spark, odd_corpus, expected):
    assert Counter(find_near_duplicates(spark, odd_corpus).collect()) == Counter(
        expected
    )


def test_keeps_one_row_per_near_duplicate_group(odd_documents, expected):
    deduplicated = drop_near_duplicates(odd_documents)
    assert deduplicated.dtypes == odd_documents.dtypes
    groups = near_duplicate_groups(
        [int(fingerprint, 16) for _, fingerprint, _ in expected], 4
    )
    canonical_ids = {
        groups[int(fingerprint, 16)]: canonical_id
        for _, fingerprint, canonical_id in expected
    }
    retained_ids = Counter(
        (groups[reference_simhash(row.text)], row.doc_id)
        for row in deduplicated.collect()
    )
    assert retained_ids == Counter(canonical_ids.items())


@pytest.mark.parametrize("max_distance", [1, 4])
def test_connected_components_match_all_pairs_comparison(spark, max_distance):
    rng, fingerprints = random.Random(3), set()

    def flip_random_bits(value: int, n_bits: int) -> int:
        return value ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))

    for _ in range(150):
        fingerprint = rng.getrandbits(64)
        fingerprints.update(
            fingerprint := flip_random_bits(fingerprint, rng.randint(1, 5))
            for _ in range(4)
        )
    fingerprints.update(
        flip_random_bits(fingerprint, rng.randint(1, 5)) for _ in range(500)
    )
    keys = np.array(list(fingerprints), np.uint64).view(np.int64).tolist()
    edges = link_fingerprints(
        spark.createDataFrame(pa.table({"key": keys})), max_distance, tile_side=40
    ).collect()
    assert reference_components(keys, edges) == near_duplicate_groups(
        keys, max_distance
    )

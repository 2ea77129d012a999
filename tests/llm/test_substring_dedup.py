import hashlib
import random
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from starsift.llm.substring_dedup import (
    SuffixAutomaton,
    TaskSizes,
    deduplicate_substrings,
    remove_repeated_spans,
)


def reference_substring_dedup(documents: list[tuple], ngram_size: int) -> list[tuple]:
    """Return (doc_id, n_words, removed positions, kept text) for each (doc_id, text) pair."""
    tokenized = [(doc_id, (text or "").encode().split()) for doc_id, text in documents]
    min_doc_ids = {}
    for doc_id, words in tokenized:
        for start in range(len(words) - ngram_size + 1 if doc_id is not None else 0):
            ngram = tuple(words[start : start + ngram_size])
            min_doc_ids[ngram] = min(doc_id, min_doc_ids.get(ngram, doc_id))
    results = []
    for doc_id, words in tokenized:
        starts = range(len(words) - ngram_size + 1 if doc_id is not None else 0)
        duplicate_starts = [
            start
            for start in starts
            if min_doc_ids[tuple(words[start : start + ngram_size])] < doc_id
        ]
        removed = frozenset(
            start + offset for start in duplicate_starts for offset in range(ngram_size)
        )
        kept_text = b" ".join(
            word for idx, word in enumerate(words) if idx not in removed
        )
        results.append((doc_id, len(words), removed, kept_text.decode()))
    return results


@pytest.mark.parametrize(
    "limit",
    [64 << 20, 20_000, -1],
    ids=["all broadcast", "leads broadcast", "none broadcast"],
)
def test_edge_case_documents_match_brute_force(
    spark, configure, odd_corpus, odd_rows, limit
):
    configure("starsift.join.broadcastBytes", limit)
    expected = [
        (doc_id, n_words, len(removed), hashlib.sha256(kept_text.encode()).hexdigest())
        for doc_id, n_words, removed, kept_text in reference_substring_dedup(
            [(row["doc_id"], row["text"]) for row in odd_rows], 13
        )
    ]
    assert sum(n_removed > 0 for _, _, n_removed, _ in expected) >= 8
    assert Counter(
        row[:4] for row in deduplicate_substrings(spark, odd_corpus).collect()
    ) == Counter(expected)


def test_many_shards_and_shuffles_without_broadcasts(spark, as_if_large):
    rng = random.Random(2)
    texts = [" ".join(rng.choices("abcde", k=rng.randint(0, 60))) for _ in range(300)]
    texts += ["x y z x y z y x " + rng.choice("abc") for _ in range(700)] + [
        " ".join(rng.choices("abc", k=5000))
    ]
    documents = list(zip(rng.sample(range(10_000), len(texts)), texts))
    sizes = TaskSizes(
        shard_words=3000, bucket_text_bytes=4000, bucket_bits_per_shuffle=2
    )
    results = remove_repeated_spans(
        spark.createDataFrame(documents, "doc_id long, text string"), 6, sizes
    ).collect()

    def expand_spans(spans):
        assert all(first.end < second.start for first, second in zip(spans, spans[1:]))
        return frozenset(idx for span in spans for idx in range(*span))

    actual = [
        (row.doc_id, row.n_words, expand_spans(row.removed_spans), row.kept_text)
        for row in results
    ]
    assert Counter(actual) == Counter(reference_substring_dedup(documents, 6))


def test_large_input_is_scanned_once(spark, odd_corpus, as_if_large):
    report = deduplicate_substrings(spark, odd_corpus)
    report.collect()
    executed_plan = (
        report._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
    assert executed_plan.count("FileScan parquet") == 1


def test_skewed_and_null_ids_are_salted(spark, as_if_large):
    documents = [(1, "a b c d")] + [
        (2, "x a b c"),
        (2, "b c d y"),
        (2, None),
        (None, "a b c"),
        (3, "x a b y"),
    ] * 20
    actual = remove_repeated_spans(
        spark.createDataFrame(documents, "doc_id long, text string"), 3
    )
    expected = Counter(
        (doc_id, kept_text)
        for doc_id, _, _, kept_text in reference_substring_dedup(documents, 3)
    )
    assert (
        Counter(map(tuple, actual.select("doc_id", "kept_text").collect())) == expected
    )


@pytest.mark.parametrize("limit", [64 << 20, -1])
def test_empty_input(spark, configure, empty_corpus, limit):
    configure("starsift.join.broadcastBytes", limit)
    assert deduplicate_substrings(spark, empty_corpus).isEmpty()


@given(
    st.lists(st.tuples(st.integers(0, 3), st.text("ab", max_size=12)), max_size=4),
    st.text("abc", max_size=20),
)
def test_matching_statistics_count_only_earlier_documents(passages, text):
    automaton = SuffixAutomaton.build(
        (doc_id, " ".join(letters).encode()) for doc_id, letters in passages
    )
    earlier_passages = ["", *(letters for doc_id, letters in passages if doc_id < 2)]
    expected = [
        max(
            n
            for n in range(end + 1)
            if any(text[end - n : end] in passage for passage in earlier_passages)
        )
        for end in range(1, len(text) + 1)
    ]
    assert (
        SuffixAutomaton.unpack(automaton.pack()).matching_statistics(
            [c.encode() for c in text], 2
        )
        == expected
    )

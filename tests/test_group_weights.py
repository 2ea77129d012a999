"""Tests for partition sizing when computing per-group term weights."""

import math

import pytest

from starsift.operators import by_group
from starsift.runtime import create_small_table
from tests.comparison import assert_same_rows


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, -1], ids=["broadcast", "joined"])
def test_partition_count_scales_with_text_size(
    spark, monkeypatch, configure, broadcast_bytes
):
    configure("starsift.join.broadcastBytes", broadcast_bytes)
    monkeypatch.setattr(by_group, "TEXT_BYTES_PER_TASK", 80)
    texts_df = create_small_table(
        spark,
        [(key, "english", "aa bb aa") for key in range(100)],
        "id int, lang string, text string",
    )
    weights_df = by_group.GroupVocabularies.fit(texts_df, "lang", "text").term_rows(
        texts_df, "id", "text"
    )
    assert weights_df.rdd.getNumPartitions() == 10
    expected = [
        (key, term, n, n / math.sqrt(5))
        for key in range(100)
        for term, n in (("aa", 2), ("bb", 1))
    ]
    assert_same_rows(weights_df.select("id", "term", "n", "weight").collect(), expected)

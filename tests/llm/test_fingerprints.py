import re

import pyarrow as pa
import pytest
import xxhash
from pyspark.sql.functions import col

from starsift.llm.fingerprints import (
    FINGERPRINT_WIDTH,
    compare_fingerprints,
    compare_versions,
    fingerprint_documents,
)
from tests.comparison import physical_plan


def paragraph_digests(text: str | None) -> set[int]:
    paragraphs = set(re.split(r"[\r\n]+", text or "")) - {""}
    return {
        int.from_bytes(xxhash.xxh64_digest(paragraph.encode(), 42), signed=True)
        for paragraph in paragraphs
    }


def make_numbered_paragraphs(start: int, stop: int) -> str:
    return "\n".join(f"paragraph {number}" for number in range(start, stop))


def test_peeling_recovers_exactly_the_changed_paragraphs(spark, odd_rows):
    texts = [row["text"] for row in odd_rows]
    pairs = [
        *zip(texts, texts[1:]),
        ("a\nb\na", "b\r\n\r\na"),
        (None, None),
        (make_numbered_paragraphs(0, 9000), make_numbered_paragraphs(4000, 9100)),
    ]
    pairs += [
        (make_numbered_paragraphs(0, 40), make_numbered_paragraphs(shift, 40 + shift))
        for shift in range(45)
    ]
    old, new = zip(*pairs)
    df = spark.createDataFrame(
        pa.table({"text": old, "new": new, "fingerprint": range(len(pairs))})
    ).repartition(2)
    diffs = compare_versions(df, ["new"])
    assert not re.search("Python|Pandas|Arrow", physical_plan(diffs))
    results = diffs.collect()
    assert len(results) == len(pairs)
    for row in results:
        before = paragraph_digests(row.text)
        after = paragraph_digests(row.new)
        assert (row.new_changes.removed, row.new_changes.added) == (
            sorted(before - after),
            sorted(after - before),
        )
        assert row.new_changes.likeness == pytest.approx(
            1 - len(before ^ after) / max(1, len(before | after))
        )
        assert (row.fingerprint == row.new_fingerprint) == (before == after)
        assert len(row.fingerprint) < 2100


def test_stored_fingerprints_alone_decode_small_diff_in_long_text(spark, tmp_path):
    versions = [
        (0, make_numbered_paragraphs(0, 5000)),
        (1, make_numbered_paragraphs(1, 5001)),
        (2, make_numbered_paragraphs(500, 5000)),
    ]
    spark.createDataFrame(versions, "doc_id long, text string").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    stored = dict(fingerprint_documents(spark, str(tmp_path)).collect())
    pairs = spark.createDataFrame(
        [(stored[0], stored[1]), (stored[0], stored[2])], "old string, new string"
    )
    (small_diff,), (large_diff,) = pairs.select(
        compare_fingerprints(col("old"), col("new")).alias("changes")
    ).collect()
    assert set(small_diff) == {
        (*paragraph_digests("paragraph 0"), 1),
        (*paragraph_digests("paragraph 5000"), -1),
    }
    assert large_diff is None


def test_width_indicates_whether_diff_is_decodable_from_fingerprints(spark):
    pairs = [
        (shift, make_numbered_paragraphs(0, 400), make_numbered_paragraphs(shift, 400))
        for shift in (0, 2, 20, 40, 60, 400)
    ]
    diffs = compare_versions(
        spark.createDataFrame(pairs, "shift int, text string, new string"), ["new"]
    )
    is_decodable = compare_fingerprints(
        col("fingerprint"), col("new_fingerprint")
    ).isNotNull()
    _, widths, decodable = zip(
        *sorted(
            diffs.select(
                "shift", "new_changes.width", is_decodable.alias("enough")
            ).collect()
        )
    )
    assert decodable == tuple(width == FINGERPRINT_WIDTH for width in widths)
    assert list(widths) == sorted(widths) and (widths[0], widths[-1]) == (
        FINGERPRINT_WIDTH,
        16 * FINGERPRINT_WIDTH,
    )


def test_handles_empty_table(spark, empty_corpus):
    assert fingerprint_documents(spark, empty_corpus).collect() == []

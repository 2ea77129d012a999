"""Document fingerprints for paragraph-level change detection, using invertible Bloom lookup tables (IBLTs; Goodrich
and Mitzenmacher, 2011) implemented entirely with Spark array functions.

Each distinct paragraph's digest is inserted into three cells of a table. A cell stores a count, the XOR of its digests
and the XOR of their checksums. Subtracting the tables of two versions cancels out their shared paragraphs.
A pure cell, with only one digest left, can be decoded, and peeling that digest from its other cells exposes more.
If decoding fails, the table was too small for the difference, and the comparison is retried with a larger one.

Tables are stored as sorted arrays of non-empty cells, so cost scales with paragraph count rather than table width.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_remove,
    array_size,
    coalesce,
    col,
    concat,
    concat_ws,
    flatten,
    get,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    when,
    xxhash64,
)

# A table has one row of cells per hash function. Three rows of 16 recover up to about 25 changed paragraphs.
N_HASHES = 3
FINGERPRINT_WIDTH = 16
RETRY_WIDTHS = [FINGERPRINT_WIDTH * 4**attempt for attempt in range(1, 13)]
# A table that needs more rounds is near capacity, so retrying with a larger one is faster.
PEELING_ROUNDS = 12

_ITEMS_TYPE = "array<struct<digest: bigint, count: int>>"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. Spark re-evaluates each reference in higher-order functions."""
    return transform(array(value), body)[0]


def paragraph_digests(text: Column) -> Column:
    """Return the XXH64 digest of each distinct paragraph (non-empty line). A null text yields an empty array."""
    paragraphs = array_remove(split(coalesce(text, lit("")), r"[\r\n]+"), "")
    return array_distinct(transform(paragraphs, lambda paragraph: xxhash64(paragraph)))


def _make_cell(
    index: Column, count: Column, digest: Column, checksum: Column
) -> Column:
    return struct(
        index.alias("place"),
        count.alias("count"),
        digest.alias("digest"),
        checksum.alias("checksum"),
    )


def _entries(digest: Column, count: Column, width: Column) -> Column:
    """Return the cell updates for inserting a digest ``count`` times, one per hash function."""
    indices = (
        row * width + pmod(xxhash64(digest, lit(row)), width).cast("int")
        for row in range(N_HASHES)
    )
    return array(
        *(_make_cell(index, count, digest, F.hash(digest)) for index in indices)
    )


def _sum_cells(entries: Column) -> Column:
    """Aggregate entries by cell index into a table, dropping empty cells."""

    def merge_entry(acc: Column, entry: Column) -> Column:
        digest, checksum = (
            acc[name].bitwiseXOR(entry[name]) for name in ("digest", "checksum")
        )
        return _make_cell(acc["place"], acc["count"] + entry["count"], digest, checksum)

    def sum_runs(sorted_entries: Column) -> Column:
        def mark_run_start(entry: Column, index: Column) -> Column:
            return when(
                ~entry["place"].eqNullSafe(get(sorted_entries, index - 1)["place"]),
                index,
            )

        def sum_run(start: Column, end: Column) -> Column:
            rest = F.slice(
                sorted_entries,
                start + 2,
                coalesce(end, size(sorted_entries)) - start - 1,
            )
            return aggregate(rest, get(sorted_entries, start), merge_entry)

        run_starts = F.filter(
            transform(sorted_entries, mark_run_start), lambda start: start.isNotNull()
        )
        return _let(
            run_starts,
            lambda starts: transform(
                starts, lambda start, i: sum_run(start, get(starts, i + 1))
            ),
        )

    cells = _let(sort_array(entries), sum_runs)
    return F.filter(
        cells,
        lambda cell: (cell["count"] != 0)
        | (cell["digest"] != 0)
        | (cell["checksum"] != 0),
    )


def _table(digests: Column, width: Column) -> Column:
    return _sum_cells(
        flatten(transform(digests, lambda digest: _entries(digest, lit(1), width)))
    )


def _decode_difference(old: Column, new: Column, width: Column) -> Column:
    """Decode the difference of two tables into (digest, count) items: 1 if removed, -1 if added. Null on failure."""

    def is_pure(cell: Column) -> Column:
        return (F.abs(cell["count"]) == 1) & (
            cell["checksum"] == F.hash(cell["digest"])
        )

    def peel(state: Column, _: Column) -> Column:
        def remove_items(items: Column) -> Column:
            deletions = transform(
                items, lambda item: _entries(item["digest"], -item["count"], width)
            )
            cells = _sum_cells(concat(state["cells"], flatten(deletions)))
            next_state = struct(
                cells.alias("cells"), concat(state["found"], items).alias("found")
            )
            return when(size(items) > 0, next_state)

        decoded = transform(
            F.filter(state["cells"], is_pure),
            lambda cell: struct(
                cell["digest"].alias("digest"), cell["count"].alias("count")
            ),
        )
        return when(
            array_size(state["cells"]) > 0, _let(array_distinct(decoded), remove_items)
        ).otherwise(state)

    negated = transform(new, lambda cell: cell.withField("count", -cell["count"]))
    initial = struct(
        _sum_cells(concat(old, negated)).alias("cells"),
        array().cast(_ITEMS_TYPE).alias("found"),
    )
    rounds = sequence(lit(1), lit(PEELING_ROUNDS))
    return aggregate(
        rounds,
        initial,
        peel,
        lambda state: when(array_size(state["cells"]) == 0, state["found"]),
    )


def fingerprint(text: Column) -> Column:
    """Serialize a text's IBLT as a string: the paragraph count, then ``place:count:digest:checksum`` per cell.

    The result is at most about 2,000 characters long. Texts with the same set of paragraphs have the same fingerprint.
    """

    def serialize(digests: Column) -> Column:
        cells = transform(
            _table(digests, lit(FINGERPRINT_WIDTH)),
            lambda cell: concat_ws(
                ":", cell["place"], cell["count"], cell["digest"], cell["checksum"]
            ),
        )
        return concat_ws(" ", size(digests), cells)

    return _let(paragraph_digests(text), serialize)


def compare_fingerprints(old: Column, new: Column) -> Column:
    """Return the changed paragraphs using only two fingerprints, or null if the difference is too large to decode.

    Each item is a (digest, count), with count 1 for a paragraph only in ``old`` and -1 for one only in ``new``.
    """

    def parse_cell(fields: Column) -> Column:
        return _make_cell(
            fields[0].cast("int"),
            fields[1].cast("int"),
            fields[2].cast("long"),
            fields[3].cast("int"),
        )

    def parse(serialized: Column) -> Column:
        cells = F.filter(split(serialized, " "), lambda _, index: index > 0)
        return transform(transform(cells, lambda cell: split(cell, ":")), parse_cell)

    return _decode_difference(parse(old), parse(new), lit(FINGERPRINT_WIDTH))


def _peeling_result(items: Column, width: Column) -> Column:
    """Return a struct of the decoded ``items`` and the table ``width`` used, or null if decoding failed."""
    return _let(
        items,
        lambda diff: when(
            diff.isNotNull(), struct(diff.alias("items"), width.alias("width"))
        ),
    )


def _compare_with_larger_tables(old_text: Column, new_text: Column) -> Column:
    def decode_with_retries(digests: Column) -> Column:
        def decode(result: Column, width: Column) -> Column:
            items = _decode_difference(
                _table(digests[0], width), _table(digests[1], width), width
            )
            return coalesce(result, _peeling_result(items, width))

        return aggregate(
            lit(RETRY_WIDTHS),
            lit(None).cast(f"struct<items: {_ITEMS_TYPE}, width: int>"),
            decode,
        )

    return _let(
        array(paragraph_digests(old_text), paragraph_digests(new_text)),
        decode_with_retries,
    )


def compare_versions(
    documents: DataFrame, versions: Sequence[str], text: str = "text"
) -> DataFrame:
    """Compare each row's ``text`` with its other versions, stored in the columns named by ``versions``.

    Adds ``fingerprint`` and, for each version, ``<version>_fingerprint`` and the struct ``<version>_changes``: the
    sorted digests of the ``removed`` and ``added`` paragraphs; ``likeness``, the Jaccard similarity of the two
    paragraph sets; and the table ``width`` at which decoding succeeded. A width of ``FINGERPRINT_WIDTH`` means the
    two fingerprints were sufficient. A larger one means the tables had to be rebuilt from the texts.

    A null text is treated as empty, and two empty texts have similarity 1. Duplicate paragraphs count once. Texts of
    any length are compared in full. Rows are processed independently and none are dropped. Input columns with the
    same names as the added columns are overwritten. Empty input yields empty output.
    """
    n_paragraphs = substring_index("fingerprint", " ", 1).cast("int")

    def summarize(result: Column) -> Column:
        items = result["items"]
        width = result["width"].alias("width")
        removed = sort_array(F.filter(items, lambda item: item["count"] > 0)["digest"])
        added = sort_array(F.filter(items, lambda item: item["count"] < 0)["digest"])
        jaccard = when(size(items) == 0, 1.0)
        jaccard = jaccard.otherwise(
            (n_paragraphs - size(removed)) / (n_paragraphs + size(added))
        )
        return struct(
            removed.alias("removed"),
            added.alias("added"),
            jaccard.alias("likeness"),
            width,
        )

    def compute_changes(version: str) -> Column:
        fingerprint_diff = compare_fingerprints(
            col("fingerprint"), col(f"{version}_fingerprint")
        )
        fallback = _compare_with_larger_tables(col(text), col(version))
        return _let(
            coalesce(
                _peeling_result(fingerprint_diff, lit(FINGERPRINT_WIDTH)), fallback
            ),
            summarize,
        )

    return (
        documents.withColumn("fingerprint", fingerprint(col(text)))
        .withColumns(
            {
                f"{version}_fingerprint": fingerprint(col(version))
                for version in versions
            }
        )
        .withColumns(
            {f"{version}_changes": compute_changes(version) for version in versions}
        )
    )


def fingerprint_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint every document so that later versions can be compared against it without storing its text."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    return documents.select("doc_id", fingerprint(col("text")).alias("fingerprint"))

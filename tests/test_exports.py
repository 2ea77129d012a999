"""Tests for reading CSV exports. The data is synthetic, and much of it is deliberately malformed."""

import gzip
import random
import re
import zlib

import pytest

from starsift.plans.ingest import read_reviews_csv, validate_reviews_csv
from starsift.plans.streams import stream_csv_ingest
from starsift.sources.exports import (
    HEADER_NAMES,
    NULL_MARKERS,
    REVIEW_COLUMNS,
    ExportFolder,
    read_by_header,
)
from starsift.sources.headers import Layout, group_files_by_layout
from starsift.sources.versioned import Outputs
from tests import brute_force
from tests.comparison import assert_same_rows, physical_plan
from tests.odd_tables import CSV_HEADER, write_table


def generate_csv_field(rng: random.Random) -> str:
    fragments = [
        "a",
        " ",
        "é😀",
        "\\",
        '"',
        ",",
        "\n",
        "\r\n",
        "N/A",
        "#",
        "\t",
        "long text " * 30,
    ]
    value = "".join(rng.choices(fragments, k=rng.randint(0, 3)))
    needs_quotes = value.startswith('"') or "," in value or "\n" in value
    return (
        '"' + value.replace('"', '""') + '"'
        if needs_quotes or rng.random() < 0.2
        else value
    )


def generate_csv_export(rng: random.Random, n_records: int) -> str:
    text = CSV_HEADER
    for _ in range(n_records):
        fields = [generate_csv_field(rng) for _ in range(11)]
        fields[0] = rng.choice(
            ["1", "007", '"12"', "9" * 18, "9" * 19, "-1", "٣", '"1\n"', fields[0]]
        )
        fields[7] = rng.choice(
            ["5", '"4.5"', "-1", "", "nan", "5.", ".5", "1e1", fields[7]]
        )
        text += rng.choice(["\n", "\r\n", "\n\n", "\r\n\r\n"])
        text += ",".join(fields[: rng.choice([9] * 8 + [1, 8, 10, 11])])
    unclosed_quote_records = [
        '\n1,p,m,s,u,t,"open\n2,p,m,s,u,t,x,5,d\n',
        '\n1,p,m,s,u,t,x,5,"d',
        '\n1,,,,,,,,"d""',
    ]
    return text + rng.choice(["", "\n", "\r\n", *unclosed_quote_records])


def parse_expected_record(fields: list[str] | None) -> tuple:
    if fields is None or len(fields) != 9:
        return ("bad_shape",)
    key, product, _, _, author, _, text, star, _ = (
        None if field in NULL_MARKERS else field for field in fields
    )
    if not re.fullmatch("[0-9]{1,18}", key or ""):
        return ("bad_key",)
    if star is not None and not re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", star):
        return ("bad_star",)
    return int(key), product, author, text, star and float(star)


def test_records_match_reference_csv_parser(spark, tmp_path):
    rng = random.Random(4)
    # The first file spans several of the CSV reader's buffers.
    exports = {
        f"export {n}+%20.csv": generate_csv_export(
            rng, rng.randint(0, 30) if n else 9000
        )
        for n in range(40)
    }
    for name, text in exports.items():
        (tmp_path / name).write_bytes(text.encode())
    compared_columns = [
        "review_id",
        "product_name",
        "reviewer_name",
        "review_text",
        "review_star",
    ]
    actual = [
        (
            row.file_name,
            *(
                [row.reason]
                if row.reason
                else [row[column] for column in compared_columns]
            ),
        )
        for row in ExportFolder(spark, str(tmp_path)).records().collect()
    ]
    expected = [
        (name, *parse_expected_record(fields))
        for name, text in exports.items()
        for fields in brute_force.split_csv(text)
    ]
    assert_same_rows(actual, expected)


def test_ingest_quarantines_invalid_records_and_is_idempotent(spark, tmp_path):
    exports_dir = tmp_path / "exports"
    output_dir = str(tmp_path / "out")
    exports_dir.mkdir()
    records_a = [
        '1,P,M,S,u,t,"say ""hi""\nnext",5,d',
        "2,P,M,S,u,t,x,1,d",
        "3,P,M,S,u,t,None,,d",
        "4,P",
    ]
    records_b = [
        "2,P,M,S,u,t,y,1,d",
        "03,P,M,S,u,other title,N/A,,d",
        "5,P,M,S,u,t,x,five,d",
    ]
    (exports_dir / "a.csv").write_text("\n".join([CSV_HEADER, *records_a]))
    (exports_dir / "b.csv").write_text("\n".join([CSV_HEADER, *records_b]))
    for _ in range(2):
        reviews_df = read_reviews_csv(spark, "unused", output_dir, str(exports_dir))
        assert_same_rows(
            reviews_df.select("review_id", "review_text").collect(),
            [(1, 'say "hi"\nnext'), (3, None)],
        )
        assert_same_rows(
            Outputs(spark, output_dir).table("quarantine").read().collect(),
            [
                ("a.csv", "key_conflict", "2,P,M,S,u,t,x,1,d"),
                ("a.csv", "bad_shape", "4,P"),
                ("b.csv", "key_conflict", "2,P,M,S,u,t,y,1,d"),
                ("b.csv", "bad_star", "5,P,M,S,u,t,x,five,d"),
            ],
        )


def test_exports_support_custom_fields(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(
        b'header\r\n1,P,M,S,u,5,plain\r\n2,P,M,S,u,5,"kept\r"\r\n3,P,M,S,u,5,NA\r\n'
    )
    valid_df = (
        ExportFolder(spark, str(tmp_path), fields=REVIEW_COLUMNS)
        .records()
        .filter("reason IS NULL")
    )
    assert dict(valid_df.select("review_id", "review_text").collect()) == {
        1: "plain",
        2: "kept\r",
        3: None,
    }


def test_large_file_without_multiline_fields_is_split_into_partitions(
    spark, tmp_path, configure
):
    configure("spark.sql.files.maxPartitionBytes", 2000)
    lines = [
        f'{key},P,M,S,u,t,"a, ""b""",{key % 3 or "bad"},d'[: 99 if key % 7 else 18]
        for key in range(500)
    ]
    (tmp_path / "a.csv").write_bytes("\r\n".join([CSV_HEADER, *lines, "", ""]).encode())
    records_df = ExportFolder(spark, str(tmp_path), quoted_line_breaks=False).records()
    assert records_df.rdd.getNumPartitions() > 5
    assert_same_rows(
        records_df.drop("record").filter("reason IS NULL").collect(),
        [
            ("a.csv", key, "P", "M", "S", "u", float(key % 3), 'a, "b"', None)
            for key in range(500)
            if key % 3 and key % 7
        ],
    )
    assert sorted(row.record for row in records_df.collect()) == sorted(lines)


@pytest.mark.parametrize("is_archived", [True, False])
def test_quarantines_very_wide_record_and_preserves_long_file_name(
    spark, tmp_path, is_archived
):
    file_name = "評" * 80 + ".csv"
    text = "\n".join([CSV_HEADER, "," * 25_000, "1,P,M,S,u,t,x,5,d"])
    write_table(tmp_path / "review_files.parquet", "review_files", [(file_name, text)])
    exports_dir = None
    if not is_archived:
        file_name = "a.csv"
        exports_dir = str(tmp_path / "exports")
        (tmp_path / "exports").mkdir()
        (tmp_path / "exports" / file_name).write_text(text)
    assert validate_reviews_csv(spark, str(tmp_path), exports_dir).collect() == [
        (file_name, 2, 1, 0, 0, 0, 1, 0)
    ]
    ingested_df = stream_csv_ingest(spark, str(tmp_path), exports_dir=exports_dir)
    assert ingested_df.select("file_name", "review_id").collect() == [(file_name, 1)]


def test_ingest_accepts_custom_csv_layout(spark, tmp_path):
    (tmp_path / "a.csv").write_text("header\n1,P,M,S,u,5,plain\n")
    layout = {"fields": REVIEW_COLUMNS, "quoted_line_breaks": False}
    reviews_df = read_reviews_csv(
        spark, "unused", exports_dir=str(tmp_path), csv_layout=layout
    )
    assert reviews_df.collect() == [(1, "P", "M", "S", "u", 5.0, "plain")]


def test_columns_are_resolved_from_each_file_header(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        f'{CSV_HEADER}\n1,P,M,S,u,t," two\n,lines\\",4.5,d\n'
    )
    (tmp_path / "b.csv").write_bytes(
        b',reviewStar,reviewText,subDepartment,mainDepartment,productName\r\n2,N/A,"a ""b""",s,,p\r\n\r\n'
    )
    assert sorted(read_by_header(spark, str(tmp_path)).collect()) == [
        (1, "P", "M", "S", "u", 4.5, " two\n,lines\\"),
        (2, "p", None, "s", None, None, 'a "b"'),
    ]
    (tmp_path / "c.csv").write_text(CSV_HEADER.replace("reviewText", "reviewtext"))
    with pytest.raises(ValueError, match="c.csv has no column reviewText"):
        read_by_header(spark, str(tmp_path))


def test_record_content_does_not_affect_schema(spark, tmp_path):
    texts = ["first\n" + "," * 21_000 + "\nlast", f"\n{CSV_HEADER}\n"]
    records = [f'{key},P,M,S,u,t,"{text}",5,d' for key, text in enumerate(texts)]
    (tmp_path / "a.csv").write_text(
        "\n".join([CSV_HEADER, *records, "2,P,M,S,u,t,wide,5,d" + "," * 25_000])
    )
    reviews_df = read_by_header(spark, str(tmp_path))
    assert dict(reviews_df.select("review_id", "review_text").collect()) == dict(
        enumerate([*texts, "wide"])
    )
    assert physical_plan(reviews_df).count(
        "FileScan"
    ) == 1 and "field_9" not in physical_plan(reviews_df)


def test_each_layout_is_scanned_once_regardless_of_file_names(spark, tmp_path):
    rng, expected = random.Random(8), []
    layouts = [
        rng.sample(
            [*HEADER_NAMES, *["unknown"] * n_unknown], len(HEADER_NAMES) + n_unknown
        )
        for n_unknown in range(5)
    ]
    # Only Spark can read the .deflate files.
    codecs = {".csv": bytes, ".csv.gz": gzip.compress, ".csv.deflate": zlib.compress}
    for key in range(30):
        layout, (extension, compress), line_end = (
            layouts[key % 5],
            list(codecs.items())[key % 3],
            rng.choice(["\n", "\r\n"]),
        )
        review = {
            name: f'{name} {key}, "quoted"\r\n\r' for name in [*HEADER_NAMES, "unknown"]
        } | {"review_star": "2.5"}
        headers = [HEADER_NAMES.get(name, f'"notes, {key}"') for name in layout]
        fields = ['"' + review[name].replace('"', '""') + '"' for name in layout]
        lines = [
            ",".join([rng.choice(["", '""', "\N{BOM}"]), *headers]),
            ",".join([str(key), *fields]),
            "",
        ]
        (tmp_path / f"[{key}] {{a,b}}*+%20 é{extension}").write_bytes(
            compress(line_end.join(lines).encode())
        )
        expected.append(
            (
                key,
                *(
                    2.5 if name == "review_star" else review[name]
                    for name in REVIEW_COLUMNS[1:]
                ),
            )
        )
    (tmp_path / "empty.csv").write_text("")
    (tmp_path / "blank.csv").write_text("\n\n")
    reviews_df = read_by_header(spark, str(tmp_path))
    assert physical_plan(reviews_df).count("FileScan") == len(
        layouts
    ) and "Exchange" not in physical_plan(reviews_df)
    assert_same_rows(reviews_df.collect(), expected)
    assert reviews_df.count() == len(expected)


def test_layout_detection_reads_only_headers(spark, tmp_path):
    compressed = gzip.compress(
        b',"two\nlines",b,a,b\n' + random.Random(9).randbytes(4 << 20).hex().encode()
    )
    (tmp_path / "cut short.csv.gz").write_bytes(compressed[:-1000])
    assert list(group_files_by_layout(spark, str(tmp_path), ["a", "b", "c"])) == [
        Layout(5, (3, 2, None))
    ]


def test_unclosed_quote_in_header_raises_error_with_file_name(spark, tmp_path):
    (tmp_path / "open.csv").write_text(
        ',"productName,reviewText\n' + "1,P,text\n" * 50_000
    )
    with pytest.raises(ValueError, match="open.csv has no column productName"):
        read_by_header(spark, str(tmp_path))


def test_empty_directory_returns_empty_dataframe(spark, tmp_path):
    reviews_df = read_by_header(spark, str(tmp_path))
    assert reviews_df.columns == list(REVIEW_COLUMNS) and reviews_df.isEmpty()


def test_mixed_layout_exports_are_validated_and_quarantined(spark, tmp_path):
    alternate_header = ",reviewStar,reviewText,subDepartment,mainDepartment,productName"
    write_table(
        tmp_path / "review_files.parquet",
        "review_files",
        [
            ("a.csv", f"{CSV_HEADER}\n1,P,M,S,u,t,x,5,d\n2,P,M,S,,t,y,1,d\n"),
            ("b.csv", f"{alternate_header}\n2,1,y,S,M,P\n3,five,z,S,M,P\n4,1\n"),
        ],
    )
    reviews_df = read_reviews_csv(
        spark, str(tmp_path), str(tmp_path / "out"), csv_layout={"fields": None}
    )
    assert_same_rows(
        reviews_df.collect(),
        [(1, "P", "M", "S", "u", 5.0, "x"), (2, "P", "M", "S", None, 1.0, "y")],
    )
    assert_same_rows(
        Outputs(spark, str(tmp_path / "out")).table("quarantine").read().collect(),
        [
            ("b.csv", "bad_star", "3,five,z,S,M,P"),
            ("b.csv", "bad_shape", "4,1"),
        ],
    )

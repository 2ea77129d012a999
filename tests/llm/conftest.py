from __future__ import annotations

import os
import random

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

# Input column names that collide with the operators' own columns.
CLASHING_COLUMNS = (
    "key",
    "size",
    "score",
    "keep",
    "spans",
    "document",
    "fingerprint",
    "text_hash",
    "rate",
    "n_tokens",
    "a.b",
)


@pytest.fixture(scope="session")
def odd_rows() -> list[dict]:
    """Build edge-case documents. All text, including the PII in it, is synthetic."""
    rng = random.Random(1)
    vocabulary = [
        "".join(rng.choices("aeiostrnlé", k=rng.randint(1, 7))) for _ in range(3000)
    ]

    def make_text(n_words: int) -> str:
        separators = rng.choices([" ", ", ", ". ", ".\n"], [30, 2, 2, 1], k=n_words)
        return "".join(
            rng.choice(vocabulary) + separator for separator in separators
        ).strip()

    passage, article = make_text(60), make_text(900)
    texts = [
        None,
        "",
        " \t\n\x0b\x0c\r",
        "one",
        "Two WORDS",
        "123 456 !!!",
        "a b c\x1cd\x85e  f \n g　 h ",
        "İstanbul ΟΔΟΣ été 日本語のテキスト 😀😀 it's <|endoftext|>x \n <|startoftext|> <|ENDOFTEXT|> \x00",
        "la " * 3000,
        "la " * 40,
        passage,
        passage,
        f"{make_text(30)} {passage}\n{make_text(5)}",
        f"{passage} {passage}",
        article,
        article.replace(" ", "\t ", 3),
        f"{article} end",
        article.upper(),
        f"{make_text(30_000)} {passage}",
        f"{make_text(40)} ann.lee@mail.example.com {make_text(9)} 4111 1111 1111 1111, +1 (555) 555-0100 {make_text(20)}",
        *(make_text(rng.randint(1, 400)) for _ in range(40)),
    ]
    ids = rng.sample(range(-20, 200), len(texts) - 1) + [2**62 + 1]
    rows = [
        {
            "doc_id": doc_id,
            "text": text,
            "lang": rng.choice(["en", "fr", None]),
            "source": source,
            "n_chars": None,
        }
        for doc_id, text, source in zip(
            ids, texts, rng.choices(["a", "B", "é", None], [4, 1, 1, 1], k=len(texts))
        )
    ]
    rows += [
        rows[10],
        rows[30],
        rows[31] | {"text": f"{make_text(20)} {passage}"},
        rows[32] | {"doc_id": None},
        rows[33] | {"doc_id": None, "text": make_text(50)},
        dict.fromkeys(rows[0]) | {"source": "wordless"},
        rows[34]
        | {
            "doc_id": 300,
            "text": f"{make_text(80)} Email: ____@____.___ or --- @ ---.--- {make_text(80)}",
        },
        rows[35]
        | {"doc_id": 301, "text": make_text(80) + "\n" * 1_100_000 + make_text(80)},
    ]
    return [row | dict.fromkeys(CLASHING_COLUMNS, "extra") for row in rows]


@pytest.fixture(scope="session")
def odd_documents(spark, odd_rows, tmp_path_factory) -> DataFrame:
    path = str(tmp_path_factory.mktemp("corpus") / "documents.parquet")
    table = pa.Table.from_pylist(odd_rows)
    table = table.set_column(4, "n_chars", table["n_chars"].cast(pa.int64()))
    spark.createDataFrame(table).repartition(2).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="session")
def odd_corpus(odd_documents) -> str:
    """Return the data directory that contains ``odd_documents``."""
    return odd_documents.inputFiles()[0].partition("/documents.parquet")[0]


@pytest.fixture(scope="session")
def empty_corpus(odd_documents, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("empty")
    odd_documents.limit(0).write.parquet(str(data_dir / "documents.parquet"))
    return str(data_dir)


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    return os.environ["TOKENIZER_DIR"]

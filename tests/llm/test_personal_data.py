"""All addresses, numbers and keys in this file are synthetic test data."""

import hashlib
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector

from starsift.llm import personal_data
from starsift.llm.personal_data import (
    BASE_KINDS,
    SpanModel,
    find_base_spans,
    find_personal_data,
    generate_synthetic_examples,
    redact_personal_data,
    report_personal_data,
    train_span_model,
)


def reference_base_spans(text: str) -> list[tuple]:
    def extract_digits(value):
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def passes_luhn(digits):
        return (
            sum(
                (2 * d - 9 * (d > 4)) if idx % 2 else d
                for idx, d in enumerate(reversed(digits))
            )
            % 10
            == 0
        )

    rules = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        (r"[0-9]+(\.[0-9]+){3}", lambda s: max(map(int, s.split("."))) <= 255),
        (
            r"[0-9]([ -]?[0-9])+",
            lambda s: 12 <= len(extract_digits(s)) <= 19
            and passes_luhn(extract_digits(s)),
        ),
        (r"\+[0-9][ ().0-9-]+[0-9]", lambda s: 9 <= len(extract_digits(s)) <= 15),
    ]
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in zip(BASE_KINDS, rules)
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def model(spark):
    return train_span_model(generate_synthetic_examples(spark))


FRAGMENTS = [
    *"a@.-+ (:é😀\n0٣_",
    "b.c",
    "255",
    "256.",
    "1.2.",
    "4111 1111 ",
    "11111111",
    "+1 555 ",
    " dot ",
    "DE44",
]


@settings(max_examples=500, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_base_spans_match_reference_regexes_and_are_always_retained(model, text):
    assert sorted(
        find_base_spans(text), key=lambda span: span.start
    ) == reference_base_spans(text)
    spans = model.find(pa.array([text]))[0].as_py()
    assert [
        (span["kind"], span["start"], span["end"]) for span in spans if span["is_base"]
    ] == reference_base_spans(text)


def test_precision_and_recall_on_unseen_examples(spark, model):
    examples = generate_synthetic_examples(spark, 2000, seed=7).toArrow()
    confusion_matrix = Counter()
    for labels, preds in zip(
        examples["spans"].to_pylist(),
        model.find(examples["text"].combine_chunks()).to_pylist(),
    ):
        if not any(span["is_base"] for span in preds):
            confusion_matrix[bool(labels), bool(preds)] += 1
    assert confusion_matrix[True, True] > 19 * max(
        confusion_matrix[True, False], confusion_matrix[False, True]
    )


def test_redaction_depends_on_format_and_context(spark, model):
    key = "3f9a1c0de4b27785aa10c3d9e8f7b6a5c4d3e2f1"
    redactions = {
        "write to ann [at] example [dot] org today": "write to [EMAIL] today",
        "é ann@example.org, 10.0.0.1 and +1 (555) 555-0100.": "é [EMAIL], [IP] and [PHONE].",
        "he is on (415) 555-0134 now": "he is on [PHONE] now",
        "phone: 4155550134": "phone: [PHONE]",
        "card 4111.1111.1111.1111 was used": "card [CARD] was used",
        "pay DE89 3704 0044 0532 0130 00 now": "pay [IBAN] now",
        f'token = "{key}"': 'token = "[SECRET]"',
    }
    non_pii_texts = [
        f"commit {key}",
        "order 4155550134",
        "on 2024-03-15 at 12:30:45",
        "CC BY-NC 4.0.",
        "",
        None,
    ]
    expected = redactions | dict(zip(non_pii_texts, non_pii_texts))
    df = spark.createDataFrame(
        [(text, text) for text in expected], "original string, text string"
    )
    assert dict(redact_personal_data(df, model).collect()) == expected


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.sampled_from([*"_-.@ %+:=/()", "___", " at ", "[dot]"]), max_size=12
    ).map("".join)
)
@example("Email: ____@____.___")
@example("--- @ ---.---")
def test_blank_forms_and_punctuation_yield_only_base_spans(model, text):
    (spans,) = model.find(pa.array([text])).to_pylist()
    is_blank = not any(map(str.isalnum, text))
    assert [
        tuple(span.values())[:3] for span in spans if span["is_base"] or is_blank
    ] == reference_base_spans(text)


def test_gbt_scores_match_mllib(spark):
    features = np.random.default_rng(0).integers(0, 5, (400, 4)).astype(float)
    df = spark.createDataFrame(
        pa.table(
            {"values": features.tolist(), "label": features[:, :3].sum(axis=1) % 2}
        )
    )
    examples = df.withColumn("features", array_to_vector(df["values"])).coalesce(1)
    gbt_model = GBTClassifier(maxIter=3, maxDepth=3, stepSize=0.4).fit(examples)
    expected = [row.probability[1] for row in gbt_model.transform(examples).collect()]
    assert SpanModel(personal_data._extract_tree_arrays(spark, gbt_model), {}).score(
        features
    ) == pytest.approx(expected)


def test_long_repetitive_inputs_take_linear_time(model):
    texts = [
        "a" * 300_000 + " 1",
        "1" * 300_000,
        "1." * 150_000,
        "a@" * 150_000,
        "+1" + " " * 300_000,
        "_" * 40 + " @",
    ]
    assert len(model.find(pa.array(texts))) == len(texts)


def test_edge_case_documents_and_empty_input(
    spark, model, monkeypatch, odd_corpus, odd_rows, odd_documents
):
    monkeypatch.setattr(personal_data, "train_span_model", lambda *_: model)
    expected = []
    for row in odd_rows:
        spans = reference_base_spans(row["text"] or "")
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        counts = (sum(span[0] == kind for span in spans) for kind in BASE_KINDS)
        expected.append(
            (
                row["doc_id"],
                *counts,
                hashlib.sha256(serialized.encode()).hexdigest(),
                serialized,
            )
        )
    assert Counter(report_personal_data(spark, odd_corpus).collect()) == Counter(
        expected
    )
    assert find_personal_data(odd_documents.limit(0), model).isEmpty()

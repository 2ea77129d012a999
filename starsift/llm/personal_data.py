"""Detect and redact personal data (PII).

Strict patterns detect unambiguous e-mail addresses, IPv4 addresses, card numbers and international phone numbers;
these *base* spans are always included. For everything else, high-recall patterns generate overlapping candidates,
gradient-boosted trees score each on format and context features, and a threshold per kind, calibrated on held-out
examples, selects the ones to add.
"""

from __future__ import annotations

import ipaddress
import math
import random
import re
import string
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    col,
    concat_ws,
    get,
    lit,
    pmod,
    sha2,
    size,
    transform,
    xxhash64,
)

from starsift.llm.batches import iter_blocks
from starsift.runtime import materialize, new_work_folder

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "national_id", "iban", "secret")
CONTEXT_CHARACTERS = 32

# Preceding keywords that indicate each kind of PII, and negative keywords that indicate a non-PII number or code.
CONTEXT_KEYWORDS = {
    "email": "mail|contact|write|correo|courriel",
    "ip": r"ip\b|ipv6|host|client|address",
    "card": "card|visa|mastercard|amex|tarjeta|karte|carte",
    "phone": r"phone|tel\b|tél|telefon|teléfono|telephone|call|mobile|fax",
    "national_id": "ssn|social security|taxpayer",
    "iban": "iban|account|konto|cuenta|compte",
    "secret": "token|secret|password|passwd|key|bearer",
}
NEGATIVE_KEYWORDS = "order|invoice|isbn|version|commit|sha|checksum|serial|tracking|sku|total|build|part no"


class Span(NamedTuple):
    """A text span with zero-based code point offsets; ``end`` is exclusive."""

    kind: str
    start: int
    end: int


_SPAN_TYPE = (
    "array<struct<kind: string, start: int, end: int, is_base: boolean, score: double>>"
)
_ARROW_SPAN_TYPE = pa.list_(
    pa.struct(
        {
            "kind": "string",
            "start": "int32",
            "end": "int32",
            "is_base": "bool",
            "score": "double",
        }
    )
)

_LOCAL_PART_CHARACTERS = frozenset(string.ascii_letters + string.digits + "._%+-")
_EMAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IPV4 = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_AT = r"(?: ?[\[({]at[\])}] ?| at | ?@ ?)"
_DOT = r"(?: ?[\[({]dot[\])}] ?| dot )"
_CANDIDATE_PATTERNS = [
    (
        "email",
        re.compile(
            rf"(?i)(?<![\w.%+-])[\w.%+-]++{_AT}[\w-]++(?:(?:{_DOT}|\.)[\w-]++)+"
        ),
    ),
    ("ip", re.compile(r"(?i)(?<![\w:])(?:[0-9a-f]{0,4}:){2,7}[0-9a-f]{1,4}(?![\w:])")),
    ("card", re.compile(r"(?<![0-9])(?:[0-9]{4}[ ./_-]{0,3}){3}[0-9]{4}(?![0-9])")),
    ("card", re.compile(r"(?<![0-9])[0-9]{4}[ .-]?[0-9]{6}[ .-]?[0-9]{5}(?![0-9])")),
    ("phone", re.compile(r"(?<![\w+])\(?\+?[0-9](?:[ ()./-]{0,2}[0-9]){6,14}(?!\w)")),
    ("phone", re.compile(r"(?<!\w)\(?[0-9]{3}\)?[ .-]?[0-9]{3}[ .-][0-9]{4}(?!\w)")),
    (
        "national_id",
        re.compile(r"(?<![\w-])[0-9]{3}[ -]?[0-9]{2}[ -]?[0-9]{4}(?![\w-])"),
    ),
    (
        "iban",
        re.compile(r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?\b"),
    ),
    ("secret", re.compile(r"(?a)(?<![\w+-])(?=[\w+-]*?[0-9])[\w+-]{16,}+={0,2}")),
]
# Every span contains a match for this pattern, so texts without one are skipped.
_PREFILTER_PATTERN = r"(?i)[0-9@]|[ \[({]dot[ \])}]|[\[({]at[\])}]"
_LETTERS_OR_DIGITS = re.compile(r"[^\W_]+")
_DATE = re.compile(
    r"(?:19|20)[0-9]{2}[./-][01][0-9][./-][0-3][0-9]|[0-3]?[0-9][./-][0-3]?[0-9][./-](?:19|20)[0-9]{2}"
)
_CONTEXT_KEYWORD_PATTERNS = {
    kind: re.compile(rf"(?<![^\W_])(?:{words})")
    for kind, words in CONTEXT_KEYWORDS.items()
}
_NEGATIVE_KEYWORD_PATTERN = re.compile(
    rf"(?<![^\W_])(?:{NEGATIVE_KEYWORDS})(?![^\W\d_])"
)


def _extract_digits(value: str) -> str:
    return re.sub(r"[^0-9]", "", value)


def _passes_luhn(digits: str) -> bool:
    values = [int(digit) for digit in reversed(digits)]
    return (
        sum(values[::2]) + sum(sum(divmod(2 * value, 10)) for value in values[1::2])
    ) % 10 == 0


def _passes_iban_check(value: str) -> bool:
    compact = value.replace(" ", "")
    return (
        int("".join(str(int(character, 36)) for character in compact[4:] + compact[:4]))
        % 97
        == 1
    )


def _is_ipv6(value: str) -> bool:
    try:
        return ipaddress.ip_address(value).version == 6
    except ValueError:
        return False


_FORMAT_CHECKS = {
    "email": re.compile(
        r"(?i)[\[({]at[\])}]|(?:\.|dot\W+)(?:com|org|net|edu|gov|io|de|fr|es|uk)$"
    ).search,
    "ip": _is_ipv6,
    "card": lambda value: value[0] in "23456" and _passes_luhn(_extract_digits(value)),
    "phone": re.compile(
        r"(\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}|(\(\+\d+\)|0\d{1,4})([ .-]\d{2,8}){1,5}"
    ).fullmatch,
    "national_id": re.compile(
        r"(?!000|666|9)\d{3}-(?!00)\d{2}-(?!0000)\d{4}"
    ).fullmatch,
    "iban": _passes_iban_check,
    "secret": re.compile(r"AKIA|gh[pos]_|sk[_-]|xox[bp]-").match,
}


def find_base_spans(text: str) -> Iterator[Span]:
    """Yield the leftmost, non-overlapping matches of each strict pattern that pass validation."""
    # Match the e-mail domain first, as scanning for the local part takes quadratic time on long words.
    previous_end = 0
    for match in _EMAIL_DOMAIN.finditer(text):
        start = match.start()
        while start > previous_end and text[start - 1] in _LOCAL_PART_CHARACTERS:
            start -= 1
        if start < match.start():
            previous_end = match.end()
            yield Span("email", start, match.end())
    for match in _IPV4.finditer(text):
        if all(float(octet) <= 255 for octet in match[0].split(".")):
            yield Span("ip", *match.span())
    for match in _CARD.finditer(text):
        if 12 <= len(digits := _extract_digits(match[0])) <= 19 and _passes_luhn(
            digits
        ):
            yield Span("card", *match.span())
    for match in _PHONE.finditer(text):
        if 9 <= len(_extract_digits(match[0])) <= 15:
            yield Span("phone", *match.span())


def find_candidate_spans(text: str) -> list[Span]:
    """Return candidate PII spans, excluding blank placeholders. They may overlap, and most are false positives."""
    matches = (
        (kind, match)
        for kind, pattern in _CANDIDATE_PATTERNS
        for match in pattern.finditer(text)
    )
    non_blank = (
        (kind, match) for kind, match in matches if _LETTERS_OR_DIGITS.search(match[0])
    )
    return sorted(
        {
            Span(kind, *match.span())
            for kind, match in non_blank
            if re.search(_PREFILTER_PATTERN, match[0])
        }
    )


def _extract_features(text: str, span: Span) -> list[float]:
    value = text[span.start : span.end]
    context = text[max(0, span.start - CONTEXT_CHARACTERS) : span.start].lower()
    groups = _LETTERS_OR_DIGITS.findall(value)
    char_frequencies = [count / len(value) for count in Counter(value).values()]
    features = [
        *(span.kind == kind for kind in KINDS),
        bool(_FORMAT_CHECKS[span.kind](value)),
        bool(_DATE.search(value)),
        len(value),
        len(_extract_digits(value)),
        sum(map(str.isupper, value)) / len(value),
        len(groups),
        len(groups[0]),
        len(groups[-1]),
        *(value.count(separator) for separator in " .-(/"),
        -sum(frequency * math.log2(frequency) for frequency in char_frequencies),
        bool(_CONTEXT_KEYWORD_PATTERNS[span.kind].search(context)),
        bool(_NEGATIVE_KEYWORD_PATTERN.search(context)),
        context.rstrip(" \"'").endswith(("=", ":")),
        bool(re.search(r"[0-9][ ./-]?$", context)),
        bool(re.match(r"[ ./-]?[0-9]", text[span.end : span.end + 2])),
    ]
    return list(map(float, features))


# Templates for synthetic values: # is a digit, % a digit from 2 to 5, ~ a hexadecimal digit, ^ an uppercase letter or
# digit, * a letter or digit, and $ a word. Unambiguous formats are PII on their own, ambiguous ones after a keyword.
_UNAMBIGUOUS_FORMATS = {
    "email": [
        "$ [at] $ [dot] com",
        "$.$(at)$.org",
        "$## at $ dot net",
        "$ @ $.de",
        "${at}$.fr",
        "$.##@$.$.com",
    ],
    "ip": [
        "2001:db8:~~~~:~~~:~~~~:~~:~~~~:~~~~",
        "2001:db8::~~~~:~~~",
        "fe80::~~~~:~~~~:~~~~",
    ],
    "card": [
        "%###.####.####.####",
        "%### #### #### ####",
        "%###############",
        "37## ###### #####",
    ],
    "phone": [
        "(%##) 555-####",
        "%##-555-####",
        "%##.555.####",
        "0% ## ## ## ##",
        "0%# #### ####",
        "(+%#) ### ######",
    ],
    "national_id": ["%##-%#-%###"],
    "iban": [
        "DE## #### #### #### #### ##",
        "FR#########################",
        "GB##^^^^##############",
    ],
    "secret": ["AKIA" + "^" * 15 + "#", "ghp_#" + "*" * 35, "sk-#" + "*" * 31],
}
_AMBIGUOUS_FORMATS = {
    "phone": ["%##555####", "555-####", "%## ### ###", "%## ### ####"],
    "national_id": ["%########", "%## ## ####"],
    "card": ["%###############", "%###-####-####-####"],
    "secret": [
        "#" + "~" * 31,
        "#" + "~" * 39,
        "#" + "~" * 63,
        "#" + "^" * 39,
        "#" + "*" * 19,
        "#" + "*" * 42 + "=",
    ],
}
_NON_PII_FORMATS = [
    "20%#-0%-1#",
    "1#.0%.20%#",
    "1#/0%/19##",
    "20%#-0%-1# 1#:%#:%#",
    "1#:%#:%#",
    "19##-20##",
    "19## 19## 20## 20##",
    "%.###.###",
    "% ### ###",
    "%#.######",
    "%######",
    "1############",
    "## ## ## ## ## ##",
    "%.#.####.##",
    "%##.%#.%##.###",
    "978-#-####-####-#",
    "%#####-###",
    "~~:~~:~~:~~:~~:#~",
    "~~~~~~~~-~~~~-4~~~-a~~~-~~~~~~~~~~~~",
    "$_$_$_v#",
    "$-$-20##-$",
    "$ at %.##",
    "$ @ %.##",
    "$ at $ dot $",
]


def generate_synthetic_examples(
    spark: SparkSession, n_examples: int = 6000, seed: int = 42
) -> DataFrame:
    """Generate annotated (text, spans) training examples for when no real ones exist. All values are synthetic."""
    rng = random.Random(seed)
    alphabets = {
        "#": string.digits,
        "%": "2345",
        "~": string.digits + "abcdef",
        "^": string.ascii_uppercase + string.digits,
        "*": string.ascii_letters + string.digits,
    }

    def fill_template(template: str) -> str:
        filled = "".join(
            rng.choice(alphabets.get(symbol, symbol)) for symbol in template
        )
        return re.sub(
            r"\$",
            lambda _: "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 9))),
            filled,
        )

    examples = []
    for _ in range(n_examples):
        formats = rng.choice(
            [
                _UNAMBIGUOUS_FORMATS,
                _AMBIGUOUS_FORMATS,
                dict.fromkeys(KINDS, _NON_PII_FORMATS),
            ]
        )
        kind = rng.choice(list(formats))
        value = fill_template(template := rng.choice(formats[kind]))
        while formats is _UNAMBIGUOUS_FORMATS and not _FORMAT_CHECKS[kind](value):
            value = fill_template(template)
        keywords = rng.choices(
            [CONTEXT_KEYWORDS[kind], NEGATIVE_KEYWORDS, "$"], weights=[2, 1, 2]
        )[0]
        keyword = fill_template(rng.choice(keywords.split("|")).removesuffix(r"\b"))
        prefix = (
            fill_template("$ $ ")
            + keyword
            + rng.choice([" ", " ", ": ", ' = "', " is ", "\n"])
        )
        suffix = fill_template(rng.choice([" $ $", ". $", ", $", '" $', " $ ##", ""]))
        if formats is _UNAMBIGUOUS_FORMATS:
            is_pii = keywords != NEGATIVE_KEYWORDS or kind not in (
                "card",
                "phone",
                "national_id",
            )
        else:
            is_pii = (
                formats is _AMBIGUOUS_FORMATS and keywords == CONTEXT_KEYWORDS[kind]
            )
        spans = (
            [Span(kind, len(prefix), len(prefix) + len(value))._asdict()]
            if is_pii
            else []
        )
        examples.append({"text": prefix + value + suffix, "spans": spans})
    return spark.createDataFrame(pa.Table.from_pylist(examples))


@dataclass(frozen=True)
class SpanModel:
    """Boosted trees, stored as node arrays so tasks can score while reading, with a score threshold per kind."""

    trees: list[dict[str, np.ndarray]]
    thresholds: dict[str, float]

    def score(self, features: np.ndarray) -> np.ndarray:
        margins = np.zeros(len(features))
        row_indices = np.arange(len(features))
        for tree in self.trees:
            nodes = np.zeros(len(features), int)
            while (is_internal := tree["left"][nodes] >= 0).any():
                goes_left = (
                    features[row_indices, tree["feature"][nodes]]
                    <= tree["threshold"][nodes]
                )
                nodes = np.where(
                    is_internal,
                    np.where(goes_left, tree["left"][nodes], tree["right"][nodes]),
                    nodes,
                )
            margins += tree["value"][nodes]
        return 1 / (1 + np.exp(-2 * margins))

    def find(self, texts: pa.Array) -> pa.Array:
        """Return the PII spans of each text, sorted by start offset and then by kind."""
        filtered = (
            pc.if_else(pc.match_substring_regex(texts, _PREFILTER_PATTERN), texts, "")
            .fill_null("")
            .to_pylist()
        )
        candidates = [find_candidate_spans(text) if text else [] for text in filtered]
        features = [
            _extract_features(text, span)
            for text, spans in zip(filtered, candidates)
            for span in spans
        ]
        scores = np.split(
            self.score(np.array(features)),
            np.cumsum([len(spans) for spans in candidates]),
        )
        return pa.array(
            list(map(self._select, filtered, candidates, scores)), _ARROW_SPAN_TYPE
        )

    def _select(
        self, text: str, candidates: list[Span], scores: np.ndarray
    ) -> list[tuple]:
        """Select all base spans, then add candidates that meet their threshold, longest first, unless fully covered."""
        selected = [(*span, True, 1.0) for span in find_base_spans(text)]
        covered = bytearray(len(text))
        for _, start, end, *_ in selected:
            covered[start:end] = b"\1" * (end - start)
        accepted = [
            (span, score)
            for span, score in zip(candidates, scores)
            if score >= self.thresholds[span.kind]
        ]
        for (kind, start, end), score in sorted(
            accepted, key=lambda pair: (pair[0].start - pair[0].end, -pair[1])
        ):
            if 0 in covered[start:end]:
                covered[start:end] = b"\1" * (end - start)
                selected.append((kind, start, end, False, score))
        return sorted(selected, key=lambda span: (span[1], KINDS.index(span[0])))


def train_span_model(
    annotated: DataFrame,
    min_precision: float = 0.97,
    max_candidates: int = 100_000,
    seed: int = 42,
) -> SpanModel:
    """Train a span classifier on texts annotated with PII ``spans`` as (kind, start, end); null means no spans.

    At most ``max_candidates`` candidates are sampled. Three quarters train the trees, and the rest are held out to
    choose, for each kind, the lowest threshold of at least 0.5 that reaches ``min_precision``. A kind that never
    reaches it uses only the base patterns. If the examples contain no candidates, the model finds only base spans.
    """

    def label_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(batches):
            labelled = []
            for text, spans in zip(
                block["text"].fill_null("").to_pylist(), block["spans"].to_pylist()
            ):
                true_spans = {
                    Span(span["kind"], span["start"], span["end"])
                    for span in spans or []
                }
                labelled += [
                    {
                        "kind": span.kind,
                        "features": _extract_features(text, span),
                        "label": float(span in true_spans),
                    }
                    for span in find_candidate_spans(text)
                ]
            if labelled:
                yield pa.RecordBatch.from_pylist(labelled)

    candidates = materialize(
        annotated.select("text", "spans")
        .mapInArrow(
            label_candidates, "kind string, features array<double>, label double"
        )
        .withColumn("draw", xxhash64("features", lit(seed)))
        .orderBy("draw", "label")
        .limit(max_candidates)
    )
    is_held_out = pmod("draw", lit(4)) == 0
    training = candidates.where(~is_held_out).select(
        array_to_vector(col("features")).alias("features"), "label"
    )
    thresholds = dict.fromkeys(KINDS, math.inf)
    if training.isEmpty():
        return SpanModel([], thresholds)
    gbt_model = GBTClassifier(
        maxIter=12, maxDepth=5, stepSize=0.4, minInstancesPerNode=3, seed=seed
    ).fit(training)
    trees = _extract_tree_arrays(annotated.sparkSession, gbt_model)

    held_out = candidates.where(is_held_out).toArrow().to_pandas()
    for kind, rows in held_out.groupby("kind"):
        scores = SpanModel(trees, {}).score(np.stack(rows["features"]))
        cumulative = rows["label"].groupby(scores).agg(["sum", "count"])[::-1].cumsum()
        valid_cutoffs = cumulative.index[
            cumulative["sum"] >= min_precision * cumulative["count"]
        ]
        if len(valid_cutoffs):
            # Use the midpoint to the next lower score, so unseen examples just below the cutoff are still accepted.
            thresholds[kind] = max(
                0.5,
                (
                    valid_cutoffs.min()
                    + scores[scores < valid_cutoffs.min()].max(initial=0)
                )
                / 2,
            )
    return SpanModel(trees, thresholds)


def _extract_tree_arrays(
    spark: SparkSession, boosted: GBTClassificationModel
) -> list[dict[str, np.ndarray]]:
    """Save the model and read back each tree's node arrays, since MLlib exposes nodes only in the saved data."""
    model_dir = new_work_folder(spark)
    boosted.save(model_dir)
    nodes = (
        spark.read.parquet(f"{model_dir}/data")
        .select("treeID", "nodeData.*")
        .select(
            "treeID",
            "id",
            col("leftChild").alias("left"),
            col("rightChild").alias("right"),
            col("split.featureIndex").alias("feature"),
            get("split.leftCategoriesOrThreshold", 0).alias("threshold"),
            (col("prediction") * get(lit(boosted.treeWeights), col("treeID"))).alias(
                "value"
            ),
        )
    )
    nodes_by_tree = nodes.toArrow().to_pandas().sort_values("id").groupby("treeID")
    return [
        {name: column.to_numpy() for name, column in tree.items()}
        for _, tree in nodes_by_tree
    ]


def find_personal_data(documents: DataFrame, model: SpanModel) -> DataFrame:
    """Add a ``spans`` column of all (kind, start, end, is_base, score) in ``text``, sorted by start and then by kind.

    A null or empty text has no spans. Spans of different kinds may overlap. All rows are preserved, including
    duplicates. An existing ``spans`` column is replaced, and empty input yields empty output.
    """

    @arrow_udf(_SPAN_TYPE)
    def find_spans(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(model.find, iter_blocks(batches))

    return documents.withColumn("spans", find_spans("text"))


def redact_personal_data(documents: DataFrame, model: SpanModel) -> DataFrame:
    """Replace each span in ``text`` with a placeholder for its kind, such as ``[EMAIL]``, merging overlapping spans.

    Null texts, texts without spans and all other columns are unchanged, and all rows are preserved.
    Empty input yields empty output.
    """

    def replace_spans(text: str, spans: list[dict]) -> str:
        parts, cursor = [], 0
        for span in spans:
            if span["start"] >= cursor:
                parts += [text[cursor : span["start"]], f"[{span['kind'].upper()}]"]
            cursor = max(cursor, span["end"])
        return "".join(parts) + text[cursor:]

    @arrow_udf("string")
    def redact(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_blocks(batches):
            text_spans = zip(texts.to_pylist(), model.find(texts).to_pylist())
            yield pa.array(
                [
                    replace_spans(text, spans) if spans else text
                    for text, spans in text_spans
                ],
                pa.string(),
            )

    return documents.withColumn("text", redact("text"))


def report_personal_data(
    spark: SparkSession, data_dir: str, min_precision: float = 0.97
) -> DataFrame:
    """Report the PII spans in each document, with per-kind counts and a SHA-256 digest of the base spans."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = train_span_model(generate_synthetic_examples(spark), min_precision)
    detected = find_personal_data(documents, model).withColumn(
        "base", F.filter("spans", lambda span: span["is_base"])
    )

    def serialize_spans(column_name: str) -> Column:
        parts = transform(
            column_name,
            lambda span: concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return array_join(parts, ",")

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter("base", lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    digest = sha2(serialize_spans("base"), 256).alias("base_sha256")
    return detected.select(
        "doc_id",
        *map(count_spans, BASE_KINDS),
        digest,
        serialize_spans("spans").alias("spans"),
    )

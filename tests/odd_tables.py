"""Small input tables covering nulls, duplicates, ties and text edge cases.

All names, reviews and deliberately malformed records are synthetic test data.
"""

from __future__ import annotations

import csv
import io
import math
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from starsift.sources.tables import SCHEMAS

CSV_HEADER = ",productName,mainDepartment,subDepartment,reviewerName,reviewTitle,reviewText,reviewStar,reviewDate"

CONTRACTIONS = [
    ("don't", "do not"),
    ("dont", "do not"),
    ("it's", "it is"),
    ("we'll", "we will"),
    ("gonna", "going to"),
    ("kinda", "kind of"),
    ("wouldn't've", "would not have"),
    ("ain't", "don't"),
    ("'tis", "it is"),
    ("&", "and"),
]
STOP_WORDS = [
    *(
        ("english", word)
        for word in "a at but do i is it not of so the this to very we".split()
    ),
    *(("spanish", word) for word in "el es más".split()),
    *(("similarity", word) for word in "be go never the will".split()),
]
LEMMAS = [
    ("english", "cables", "cable"),
    ("english", "loved", "love"),
    ("english", "was", "be"),
    ("english", "did", "do"),
    ("english", "going", "go"),
    ("english", "best", "better"),
    ("english", "better", "good"),
    ("spanish", "cables", "cablear"),
    ("spanish", "niños", "niño"),
]
LEXICON = [
    ("good", "word", 1.90113),
    ("bad", "word", -2.50271),
    ("love", "word", 3.21937),
    ("kind", "word", 1.94081),
    ("okay", "word", 0.10357),
    ("broken", "word", -2.05884),
    (":)", "word", 1.73287),
    (":d", "word", 2.54736),
    ("very", "booster", 0.293),
    ("so", "booster", 0.293),
    ("barely", "booster", -0.293),
    ("not", "negator", 0.0),
    ("never", "negator", 0.0),
    ("don't", "negator", 0.0),
    ("half bad", "idiom", 1.07185),
]
PLAIN_WORDS = """good GOOD bad BAD love loved kind of okay broken :) :D very VERY so barely not never this half least
    at but BUT cables cable phone lid strap battery was did best better the a I x review_id niños más el""".split()
EDGE_CASE_WORDS = [
    "don't",
    "DON’T",
    "dont",
    "Dont,",
    "dont-care",
    "dont2",
    "it's",
    "'it's'",
    "we'll",
    "well",
    "gonna",
    "gonnabe",
    "Kinda",
    "wouldn't've",
    "ain't",
    "'tis",
    "&",
    "sister's",
    "good!",
    "bad?",
    "??",
    "(good)",
    "...",
    "well-made.Great",
    "5/5",
    "x²",
    "½",
    "\N{ARABIC-INDIC DIGIT THREE}a",
    "cafe\N{COMBINING ACUTE ACCENT}",
    "İstanbul",
    "ΟΔΟΣ",
    "Größe",
    "好用",
    "😀",
    "😀😀",
    "𝒜𝒜",
    "\N{FULLWIDTH LATIN SMALL LETTER Z}" * 2,
    "<br />",
    'say "hi"',
    "back\\slash",
]
SEPARATORS = [" "] * 12 + [
    "  ",
    "\n",
    "\r\n",
    "\t",
    "\xa0",
    "\x1c",
    "\N{EM SPACE}",
    ", ",
    ". ",
]
EDGE_CASE_TEXTS = [
    None,
    "",
    "   ",
    "123 !!!",
    "the a I",
    "ALL GOOD BUT BAD",
    "good phone",
    "good phone",
    "N/A",
]

# The last two names sort differently by code point than in UTF-16.
NAMES = [
    None,
    "",
    "Lid",
    "lid",
    "Lid ",
    'Pan 12", 2-Pack',
    *(f"Item {n}" for n in range(6)),
    "ｚ",
    "𝒜",
]

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "double": pa.float64(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<double>": pa.list_(pa.float64()),
    "array<float>": pa.list_(pa.float32()),
}


def random_text(rng: random.Random, max_words: int = 14) -> str | None:
    if rng.random() < 0.15:
        return rng.choice(EDGE_CASE_TEXTS)
    words = rng.choices(PLAIN_WORDS * 3 + EDGE_CASE_WORDS, k=rng.randint(1, max_words))
    return "".join(word + rng.choice(SEPARATORS) for word in words[:-1]) + words[-1]


def write_table(path: Path, table_name: str, rows: list[tuple]) -> None:
    fields = [field.split() for field in SCHEMAS[table_name].split(", ")]
    schema = pa.schema(
        [(field, _ARROW_TYPES[data_type]) for field, data_type in fields]
    )
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        path,
    )


def write_edge_case_tables(data_dir: Path) -> None:
    for table_name, rows in make_edge_case_tables().items():
        write_table(data_dir / f"{table_name}.parquet", table_name, rows)


def make_edge_case_tables() -> dict[str, list[tuple]]:
    rng = random.Random(7)
    review_ids = [-(2**62), -5, *rng.sample(range(50_000), 296), 2**40, 2**62]
    movie_ids = rng.sample(range(1000), 40)
    vocabulary = [
        "[CLS]",
        "[SEP]",
        "[UNK]",
        *sorted({word.lower() for word in PLAIN_WORDS[::2]}),
    ]
    return {
        "reviews": [(review_id, *_make_review(rng)) for review_id in review_ids],
        "review_files": _make_review_files(rng),
        "review_feed": _make_feed(rng, review_ids[:30]),
        "ratings": _make_ratings(rng, movie_ids),
        "movies": [
            (movie_id, rng.choice(NAMES), random_text(rng)) for movie_id in movie_ids
        ],
        "movie_features": [
            (movie_id, feature, rng.choice([None, math.nan, 0.5, 1.0]))
            for movie_id in movie_ids
            for feature in rng.sample(["war", "War", "noir", "space", "", "sea"], 3)
        ],
        "labelled_vectors": [(3 * n, *_make_labelled_vector(rng)) for n in range(150)],
        "stop_words": STOP_WORDS,
        "contractions": CONTRACTIONS,
        "lemmas": LEMMAS,
        "sentiment_lexicon": LEXICON,
        "token_vectors": [
            (token, [rng.gauss(0, 0.5) for _ in range(64)]) for token in vocabulary
        ],
    }


def _make_review(rng: random.Random) -> tuple:
    product = (
        rng.choice(NAMES),
        rng.choice([None, *["Home", "Toys"] * 4]),
        rng.choice([None, *["Misc"] * 12]),
    )
    return (
        *(("Hot", "Home", "Audio") if rng.random() < 1 / 3 else product),
        rng.choice(
            [None, "Customer", f"user {rng.randrange(60)}", f"user {rng.randrange(60)}"]
        ),
        rng.choice([None, math.nan, 0.0, 1.0, 2.0, 2.5, 3.0, 3.0, 4.0, 5.0, 5.0, 5.0]),
        random_text(rng),
        rng.choice([None, "english", "english", "spanish", "greek"]),
    )


def _make_review_files(rng: random.Random) -> list[tuple]:
    files = [("header only.csv", CSV_HEADER)]
    duplicate_records = []
    for file_name in ["a.csv", "_hidden.csv", ".dot", "50% +ñ:[1].csv", "plain.gz"]:
        records = []
        for _ in range(30):
            product, main_dept, sub_dept, author, star, text, _ = _make_review(rng)
            key = rng.choice([*[str(rng.randrange(600))] * 12, "x1", "", "9" * 19])
            star = rng.choice([*[star] * 9, "five", " 4", "-1"])
            n_fields = rng.choice([9] * 12 + [3, 10])
            records.append(
                [
                    key,
                    product,
                    main_dept,
                    sub_dept,
                    author,
                    "title",
                    text,
                    star,
                    "2024-01-01",
                    "",
                ][:n_fields]
            )
        body = io.StringIO()
        csv.writer(body, lineterminator=rng.choice(["\n", "\r\n"])).writerows(
            [*records, [], *duplicate_records]
        )
        files.append(
            (
                file_name,
                f"{CSV_HEADER}\n{body.getvalue()}"
                + rng.choice(["", '7,P,M,S,u,t,"cut off,\nhere']),
            )
        )
        duplicate_records = records[:5]
    return files


def _make_feed(rng: random.Random, existing_ids: list[int]) -> list[tuple]:
    start = datetime(2024, 3, 1, tzinfo=UTC)
    messages = []
    for message_id in range(120):
        event_time = rng.choice(
            [None, *[start + timedelta(hours=11 * rng.randrange(8))] * 6]
        )
        arrival_time = start + timedelta(hours=rng.randrange(120))
        review_id = rng.choice([*existing_ids, *range(60_000, 60_030)])
        messages.append(
            (message_id, review_id, *_make_review(rng), event_time, arrival_time)
        )
    return rng.sample(messages + messages[:15], 135)


def _make_ratings(rng: random.Random, movie_ids: list[int]) -> list[tuple]:
    skewed_movie_ids = [None, 5000, *movie_ids[:6] * 4, *movie_ids[:25]]
    rows = [
        (user_id, rng.choice(skewed_movie_ids), rng.randint(1, 10) / 2)
        for user_id, n_ratings in {1: 1499, 2: 1500, 2**40: 1700, None: 1600}.items()
        for _ in range(n_ratings)
    ]
    rating_values = [None, math.nan, 1.0, 4.5, 5.0]
    return rows + [
        (rng.randint(1, 60), rng.choice(movie_ids), rng.choice(rating_values))
        for _ in range(1000)
    ]


def _make_labelled_vector(rng: random.Random) -> tuple:
    label = rng.choice(
        [None, "negative", "negative", "neutral", "positive", "positive", "positive"]
    )
    class_offset = {"negative": -0.3, "positive": 0.3}.get(label, 0.0)
    features = [rng.gauss(10 + class_offset, 1 + dim / 32) for dim in range(64)]
    invalid_vectors = [
        None,
        features[:63],
        *([*features[:63], value] for value in (None, math.nan, math.inf, -math.inf)),
    ]
    return rng.choice(invalid_vectors) if rng.random() < 0.15 else features, label

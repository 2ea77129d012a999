"""A weakly supervised document quality classifier that needs no manual labels.

1. Several cheap, overlapping labelling functions vote on every document: prose, junk or abstain.
2. Expectation-maximisation (EM) estimates each function's accuracy from their agreement (Dawid and Skene, 1979),
   which gives every document a posterior probability of being prose.
3. A logistic regression over hashed features is trained on those soft labels and makes the final prediction.
"""

from __future__ import annotations

import logging
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    count,
    inline,
    lit,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from starsift.llm.batches import iter_blocks, split_words, utf8_bytes
from starsift.runtime import materialize

LOG = logging.getLogger(__name__)

# Metric name -> (lower bound for prose, upper bound for prose, minimum word count required to vote).
LABELLING_FUNCTIONS = {
    "letter_share": (0.72, 1.0, 8),
    "capital_share": (0.0, 0.4, 8),
    "plain_word_share": (0.7, 1.0, 8),
    "symbol_word_share": (0.0, 0.2, 8),
    "short_word_share": (0.04, 1.0, 20),
    "sentence_end_share": (0.01, 1.0, 60),
    "top_word_share": (0.0, 0.3, 20),
    "stutter_share": (0.0, 0.3, 8),
    "repeated_phrase_share": (0.0, 0.5, 20),
    "vocabulary_richness": (2.0, np.inf, 20),
}
HASH_BUCKETS_PER_FAMILY = 4096
N_FEATURES = 4 * HASH_BUCKETS_PER_FAMILY
TRAINING_ROWS_PER_TASK = 4000
# Agreement alone cannot identify junk, so a latent class is junk if its texts average at least this many junk votes.
JUNK_VOTE_THRESHOLD = 1.5
MAX_LATENT_CLASSES = 12

_SMALL, _CAPITAL, _DIGIT, _STOP, _PUNCTUATION, _SYMBOL = range(6)
_SENTENCE_TERMINATORS = ".!?…。！？।"
_SYMBOLS_AMONG_PUNCTUATION = "#%&*@\\_"
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _build_character_classes() -> np.ndarray:
    """Build a character class lookup table for the Unicode BMP. Higher code points use the last entry, a symbol."""
    by_category = {"L": _SMALL, "M": _SMALL, "N": _DIGIT, "P": _PUNCTUATION}
    categories = map(unicodedata.category, map(chr, range(0x10000)))
    classes = np.array(
        [
            _CAPITAL if cat == "Lu" else by_category.get(cat[0], _SYMBOL)
            for cat in categories
        ],
        np.uint8,
    )
    classes[list(map(ord, _SENTENCE_TERMINATORS))] = _STOP
    classes[list(map(ord, _SYMBOLS_AMONG_PUNCTUATION))] = _SYMBOL
    return classes


_CHARACTER_CLASSES = _build_character_classes()


def _hash(*columns: np.ndarray) -> np.ndarray:
    hashes = np.zeros(len(columns[0]), np.uint64)
    for column in columns:
        hashes += column.astype(np.uint64)
        hashes *= _HASH_MULTIPLIER
    return hashes


class _TokenizedBlock:
    """A tokenized block of texts, used by both the labelling functions and the scorer.

    Character statistics are computed once per distinct word. ``codes`` and ``rows`` hold each token's vocabulary
    index and text index.
    """

    def __init__(self, texts: pa.Array):
        words = split_words(texts)
        encoded = words.values.dictionary_encode()
        self.distinct = encoded.dictionary
        self.codes = encoded.indices.to_numpy().astype(np.int64)
        self.rows = words.value_parent_indices().to_numpy()
        self.counts = words.value_lengths().to_numpy()

        self.lengths = pc.utf8_length(self.distinct).to_numpy()
        code_points = np.frombuffer(
            utf8_bytes(self.distinct)[0].tobytes().decode().encode("utf-32-le"),
            np.uint32,
        )
        classes = _CHARACTER_CLASSES.take(code_points, mode="clip")
        word_ids = np.repeat(np.arange(len(self.distinct)), self.lengths)
        self.kind_counts = (
            np.bincount(word_ids * 6 + classes, minlength=6 * len(self.distinct))
            .reshape(-1, 6)
            .T
        )
        self.last_kinds = classes[np.cumsum(self.lengths) - 1]

        self.places = np.arange(len(self.codes)) - words.offsets.to_numpy()[self.rows]
        previous = self.before(self.codes)
        self.stutters = self.codes == previous
        trigram_hashes = _hash(self.rows, self.before(previous), previous, self.codes)
        self.repeats_phrase = pd.Series(trigram_hashes).duplicated().to_numpy()

    def before(self, values: np.ndarray) -> np.ndarray:
        """Lag per-token ``values`` by one position, using -1 at the start of each text."""
        return np.where(self.places > 0, np.roll(values, 1), -1)

    def votes(self) -> np.ndarray:
        """Return one vote per text and labelling function: 1 for prose, -1 for junk and 0 for abstain."""
        pairs, frequencies = np.unique(self.rows << 32 | self.codes, return_counts=True)
        rows = pairs >> 32
        codes = pairs & 0xFFFFFFFF
        n_texts = len(self.counts)

        def sum_by_text(word_values: np.ndarray) -> np.ndarray:
            return np.bincount(rows, word_values[codes] * frequencies, n_texts)

        n_letters = self.kind_counts[_SMALL] + self.kind_counts[_CAPITAL]
        has_symbols = (self.kind_counts[_SYMBOL] > 0) | (self.kind_counts[_STOP] > 1)
        is_plain = (n_letters > 0) & ~has_symbols & (self.kind_counts[_DIGIT] == 0)
        max_frequency = np.zeros(n_texts, np.int64)
        n_words = np.maximum(self.counts, 1)
        np.maximum.at(max_frequency, rows, frequencies)
        metrics = {
            "letter_share": sum_by_text(n_letters)
            / np.maximum(sum_by_text(self.lengths), 1),
            "capital_share": sum_by_text(self.kind_counts[_CAPITAL])
            / np.maximum(sum_by_text(n_letters), 1),
            "plain_word_share": sum_by_text(is_plain) / n_words,
            "symbol_word_share": sum_by_text(has_symbols) / n_words,
            "short_word_share": sum_by_text(is_plain & (n_letters <= 3)) / n_words,
            "sentence_end_share": sum_by_text(is_plain & (self.last_kinds == _STOP))
            / n_words,
            "top_word_share": max_frequency / n_words,
            "stutter_share": np.bincount(self.rows[self.stutters], minlength=n_texts)
            / n_words,
            "repeated_phrase_share": np.bincount(
                self.rows[self.repeats_phrase], minlength=n_texts
            )
            / n_words,
            "vocabulary_richness": np.bincount(rows, minlength=n_texts)
            / np.sqrt(n_words),
        }
        return np.column_stack(
            [
                np.where((low <= metrics[name]) & (metrics[name] <= high), 1, -1)
                * (self.counts >= min_words)
                for name, (low, high, min_words) in LABELLING_FUNCTIONS.items()
            ]
        )

    def features(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return sparse (row, index, value) features for words, word shapes, shape bigrams and repetition flags.

        Each value is the square root of the feature's relative frequency in the text, so each family has unit L2 norm.
        """
        word_bytes = self.distinct.cast(pa.large_binary()).to_numpy(False)
        word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64)
        shapes = (
            6 * (3 ** np.arange(6) @ np.minimum(self.kind_counts, 2)) + self.last_kinds
        )
        families = [
            word_hashes[self.codes],
            _hash(shapes, np.minimum(self.lengths, 12))[self.codes],
            _hash(self.before(shapes[self.codes]), shapes[self.codes]),
            _hash(self.stutters, self.repeats_phrase),
        ]
        buckets = [
            (hashes // np.uint64(2**64 // HASH_BUCKETS_PER_FAMILY)).astype(np.int64)
            for hashes in families
        ]
        keys = [
            self.rows * N_FEATURES + family * HASH_BUCKETS_PER_FAMILY + ids
            for family, ids in enumerate(buckets)
        ]
        keys, frequencies = np.unique(np.concatenate(keys), return_counts=True)
        rows = keys // N_FEATURES
        return rows, keys % N_FEATURES, np.sqrt(frequencies / self.counts[rows])


def count_votes(documents: DataFrame) -> DataFrame:
    """Return the document ``count`` for each distinct ``votes`` array. Votes follow ``LABELLING_FUNCTIONS`` order."""

    def count_block_votes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(batches):
            votes, counts = np.unique(
                _TokenizedBlock(block["text"]).votes(), axis=0, return_counts=True
            )
            yield pa.record_batch({"votes": votes.tolist(), "count": counts})

    block_counts = documents.select("text").mapInArrow(
        count_block_votes, "votes array<bigint>, count long"
    )
    return block_counts.groupBy("votes").agg(F.sum("count").alias("count"))


@dataclass(frozen=True)
class LabelModel:
    """A latent class model with class priors (``shares``), junk vote rates (``objection_rates``) and ``is_junk`` flags.

    Labelling function errors are independent only within a class. Functions that reject numeric tables accept a
    phrase repeated for pages, so a model with a single junk class would misclassify one of the two as prose.
    """

    shares: np.ndarray
    objection_rates: np.ndarray
    is_junk: np.ndarray

    @classmethod
    def fit(
        cls, votes: np.ndarray, counts: np.ndarray, max_iter: int = 500
    ) -> LabelModel:
        """Fit the model with EM on the distinct patterns in ``votes``, weighted by their document ``counts``.

        Starts with two classes, then adds classes seeded from the worst-fitting suspected junk pattern while the
        log-likelihood gain exceeds the parameter penalty. Junk may be any fraction of the corpus, including zero.
        """
        is_suspect = (votes < 0).sum(axis=1) > JUNK_VOTE_THRESHOLD
        model = cls._maximised(
            votes, counts, np.column_stack([~is_suspect, is_suspect]), max_iter
        )
        while is_suspect.any() and len(model.shares) < MAX_LATENT_CLASSES:
            log_likelihood = np.log(model._joint(votes).sum(axis=1))
            divergence = counts * (np.log(counts / counts.sum()) - log_likelihood)
            is_seed = (
                np.arange(len(votes))
                == np.where(is_suspect, divergence, -np.inf).argmax()
            )
            memberships = np.column_stack(
                [model._memberships(votes) * ~is_seed[:, None], is_seed]
            )
            candidate = cls._maximised(votes, counts, memberships, max_iter)
            if (
                counts @ (np.log(candidate._joint(votes).sum(axis=1)) - log_likelihood)
                <= votes.shape[1] + 1
            ):
                break
            model = candidate
        return model

    @classmethod
    def _maximised(
        cls,
        votes: np.ndarray,
        counts: np.ndarray,
        memberships: np.ndarray,
        max_iter: int,
    ) -> LabelModel:
        # Smooth with pseudo-counts: 1 junk vote in 100 for the first class (plain prose), and 1 in 2 for the others.
        pseudo_counts = np.r_[100, np.full(memberships.shape[1] - 1, 2)][:, None]
        for _ in range(max_iter):
            soft_counts = memberships.T * counts
            sizes = soft_counts.sum(axis=1)
            junk_votes = soft_counts @ (votes < 0)
            rates = (junk_votes + 1) / (soft_counts @ (votes != 0) + pseudo_counts)
            model = cls(
                (sizes + 1) / (sizes + 1).sum(),
                rates,
                junk_votes.sum(axis=1) >= JUNK_VOTE_THRESHOLD * sizes,
            )
            previous = memberships
            memberships = model._memberships(votes)
            if np.allclose(previous, memberships, rtol=0, atol=1e-7):
                break
        return model

    def _joint(self, votes: np.ndarray) -> np.ndarray:
        rates = self.objection_rates.T
        return self.shares * np.exp(
            (votes < 0) @ np.log(rates) + (votes > 0) @ np.log1p(-rates)
        )

    def _memberships(self, votes: np.ndarray) -> np.ndarray:
        joint = self._joint(votes)
        return joint / joint.sum(axis=1, keepdims=True)

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability of prose for each row of votes, clipped so that both labels have nonzero weight.

        A text with no junk votes, such as one too short to judge, is treated as prose regardless of the junk prior.
        """
        prose_probability = self._memberships(votes)[:, ~self.is_junk].sum(axis=1)
        return np.where((votes < 0).any(axis=1), prose_probability, 1).clip(
            1e-6, 1 - 1e-6
        )

    @property
    def prose_share(self) -> float:
        return float(self.shares[~self.is_junk].sum())

    @property
    def accuracy_on_prose(self) -> np.ndarray:
        return 1 - self._mean_objection_rates(~self.is_junk)

    @property
    def accuracy_on_junk(self) -> np.ndarray:
        return self._mean_objection_rates(self.is_junk)

    def _mean_objection_rates(self, class_mask: np.ndarray) -> np.ndarray:
        return (
            self.shares[class_mask]
            @ self.objection_rates[class_mask]
            / (self.shares[class_mask].sum() or 1)
        )


@dataclass(frozen=True)
class QualityScorer:
    label_model: LabelModel
    weights: np.ndarray
    intercept: float

    def score(self, texts: pa.Array) -> pa.Array:
        tokenized = _TokenizedBlock(texts)
        rows, indices, values = tokenized.features()
        margins = self.intercept + np.bincount(
            rows, self.weights[indices] * values, len(texts)
        )
        return pa.array(np.where(tokenized.counts > 0, 1 / (1 + np.exp(-margins)), 0.0))


def train_quality_scorer(
    documents: DataFrame, max_training_rows: int = 10_000, seed: int = 42
) -> QualityScorer:
    """Fit the label model on the votes for all texts, then train the scorer on at most ``max_training_rows`` texts.

    The training sample is deduplicated and excludes texts without words. If it is empty, the scorer accepts every
    text that contains a word.
    """
    # Safe to collect: there are at most 3 ** len(LABELLING_FUNCTIONS) vote patterns, regardless of corpus size.
    patterns = sorted(count_votes(documents).collect())
    counts = np.array([row["count"] for row in patterns])
    label_model = LabelModel.fit(
        np.array([row.votes for row in patterns]).reshape(-1, len(LABELLING_FUNCTIONS)),
        counts,
    )
    for name, on_prose, on_junk in zip(
        LABELLING_FUNCTIONS, label_model.accuracy_on_prose, label_model.accuracy_on_junk
    ):
        LOG.info(
            "%s is right on %.1f%% of prose and %.1f%% of junk",
            name,
            100 * on_prose,
            100 * on_junk,
        )

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(batches):
            tokenized = _TokenizedBlock(block["text"])
            rows, indices, values = tokenized.features()
            offsets = np.searchsorted(rows, np.arange(len(block) + 1))
            sparse_vectors = pa.record_batch(
                {
                    "type": np.zeros(len(block), np.int8),
                    "size": np.full(len(block), N_FEATURES),
                    "indices": pa.ListArray.from_arrays(offsets, indices),
                    "values": pa.ListArray.from_arrays(offsets, values),
                }
            )
            yield pa.record_batch(
                {
                    "features": sparse_vectors.to_struct_array().cast(
                        to_arrow_type(VectorUDT())
                    ),
                    "posterior": label_model.posterior(tokenized.votes()),
                }
            )

    bucket = pmod(xxhash64("doc_id", "text", lit(seed)), lit(max(int(counts.sum()), 1)))
    sample = materialize(
        documents.where(bucket < max_training_rows).select(
            "text", xxhash64("text").alias("order")
        )
    )
    sample = sample.where(col("text").rlike(r"[^\x20\x09-\x0D]"))
    selected_hashes = (
        sample.select("order").distinct().orderBy("order").limit(max_training_rows)
    )
    n_rows, max_hash = selected_hashes.agg(count("*"), F.max("order")).first()
    if not n_rows:
        return QualityScorer(label_model, np.zeros(N_FEATURES), 1.0)
    training = (
        sample.where(col("order") <= max_hash)
        .distinct()
        .repartition(n_rows // TRAINING_ROWS_PER_TASK + 1)
    )

    # Encode soft labels by emitting each row once per class, weighted by that class's probability.
    prose_label = struct(lit(1.0).alias("label"), col("posterior").alias("weight"))
    junk_label = struct(lit(0.0).alias("label"), (1 - col("posterior")).alias("weight"))
    featurized = training.mapInArrow(
        featurize, StructType().add("features", VectorUDT()).add("posterior", "double")
    )
    examples = materialize(featurized).select(
        "features", inline(array(prose_label, junk_label))
    )
    estimator = LogisticRegression(
        weightCol="weight", regParam=1e-4, standardization=False, maxIter=30, tol=1e-4
    )
    model = estimator.fit(examples)
    return QualityScorer(label_model, model.coefficients.toArray(), model.intercept)


def classify_quality(
    documents: DataFrame, scorer: QualityScorer, threshold: float = 0.5
) -> DataFrame:
    """Add ``score``, the probability that the full ``text`` is prose, and ``keep``, true if ``score >= threshold``.

    Null or blank texts score 0, and identical texts get identical scores. All rows are preserved, existing ``score``
    and ``keep`` columns are overwritten, and empty input returns an empty result.
    """

    @arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(scorer.score, iter_blocks(batches))

    return documents.withColumn("score", score("text")).withColumn(
        "keep", col("score") >= threshold
    )


def score_document_quality(
    spark: SparkSession,
    data_dir: str,
    threshold: float = 0.5,
    max_training_rows: int = 10_000,
) -> DataFrame:
    """Train a quality scorer on the corpus and return each document's score and keep flag."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    scorer = train_quality_scorer(documents, max_training_rows)
    return classify_quality(documents, scorer, threshold).select(
        "doc_id", "score", "keep"
    )

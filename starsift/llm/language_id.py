"""Language identification with a small byte-level convolutional network.

Each text is lowercased and split into fixed-size byte windows. Filters of several widths are convolved over each
window, max pooling keeps each filter's highest activation, and a softmax layer converts those into probabilities.
The network is trained in NumPy on a bounded sample, and then applied to every window of every text.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    count,
    crc32,
    least,
    length,
    lit,
    lower,
    pmod,
    sequence,
    substring,
    transform,
    when,
    xxhash64,
)

from starsift.functions.columns import with_column_evaluated_once
from starsift.llm.batches import iter_blocks, utf8_bytes
from starsift.operators.joins import LookupTable

UNDETERMINED = "und"
WINDOW_BYTES = 64
FILTER_WIDTHS = (2, 3, 4)
WINDOWS_PER_BATCH = 128
LEARNING_RATE = 0.02
# Fraction of training windows that are partially padded, to mimic short texts and the last window of a long text.
PADDED_SHARE = 1 / 8

# This byte never occurs in valid UTF-8.
_PADDING = 0xFF
_LETTER = r"\p{L}"


@dataclass(frozen=True)
class LanguageNetwork:
    """Byte-level CNN classifier. ``filters`` holds one (width, byte value, filter) weight array per filter width."""

    languages: list[str]
    filters: list[np.ndarray]
    weights: np.ndarray
    biases: np.ndarray

    def convolve(self, windows: np.ndarray) -> Iterator[np.ndarray]:
        """Yield (position, window, filter) activations for each filter width, given (position, window) bytes.

        The input is one-hot, so multiplying by a filter reduces to a weight lookup.
        """
        for kernel in self.filters:
            n_positions = WINDOW_BYTES - len(kernel) + 1
            activations = kernel[0].take(windows[:n_positions], axis=0)
            for shift in range(1, len(kernel)):
                activations += kernel[shift].take(
                    windows[shift : shift + n_positions], axis=0
                )
            yield activations

    def probabilities(self, pooled: np.ndarray) -> np.ndarray:
        logits = pooled @ self.weights + self.biases
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Predict each text's language from the mean of its window probabilities, weighted by letter count."""
        encoded = pc.utf8_lower(texts).fill_null("").cast(pa.large_binary()).to_pylist()
        n_windows = np.array(
            [max(1, -(-len(text) // WINDOW_BYTES)) for text in encoded]
        )
        padded = b"".join(
            text.ljust(n * WINDOW_BYTES, bytes([_PADDING]))
            for text, n in zip(encoded, n_windows)
        )
        windows = np.frombuffer(padded, np.uint8).reshape(-1, WINDOW_BYTES)
        window_scores = np.empty((len(windows), len(self.languages)))
        for start in range(0, len(windows), WINDOWS_PER_BATCH):
            batch = np.ascontiguousarray(
                windows[start : start + WINDOWS_PER_BATCH].T, np.intp
            )
            pooled = np.hstack(
                [activations.max(axis=0) for activations in self.convolve(batch)]
            )
            window_scores[start : start + WINDOWS_PER_BATCH] = self.probabilities(
                pooled
            )
        window_scores *= 1 + ((windows >= ord("a")) & (windows != _PADDING)).sum(
            axis=1, keepdims=True
        )
        totals = np.add.reduceat(window_scores, np.cumsum(n_windows) - n_windows)
        predictions = pa.array(self.languages).take(totals.argmax(axis=1))
        return pa.StructArray.from_arrays(
            [predictions, totals.max(axis=1) / totals.sum(axis=1)], ["lang", "score"]
        )


def train_language_network(
    labelled: DataFrame,
    max_training_rows: int = 20_000,
    filters_per_width: int = 16,
    n_steps: int = 800,
    seed: int = 42,
) -> LanguageNetwork:
    """Train on the ``text`` and ``lang`` of at most ``max_training_rows`` rows, roughly balanced across languages.

    Windows for the ``n_steps`` training steps are sampled from the full text of those rows. Rows with a null ``lang``
    or no letters are excluded, and duplicate rows count once. If no rows remain, the network only predicts ``und``.
    """
    sample = _sample_windows(
        labelled, max_training_rows, n_steps * WINDOWS_PER_BATCH, seed
    )
    windows = sample["windows"].combine_chunks()
    labels = sample["lang"].take(windows.value_parent_indices()).to_pylist()
    return _fit(
        windows.flatten(),
        labels,
        filters_per_width,
        n_steps,
        np.random.default_rng(seed),
    )


def _sample_windows(
    labelled: DataFrame, max_rows: int, n_windows: int, seed: int
) -> pa.Table:
    """Collect about ``n_windows`` sampled ``windows``, stratified by ``lang``. Full texts stay on the executors."""
    rows = labelled.filter(col("lang").isNotNull() & col("text").rlike(_LETTER)).select(
        "lang", "text"
    )
    lang_counts = LookupTable(rows.groupBy("lang").agg(count("*").alias("n_rows")))
    row_quota, window_quota = (
        total / max(lang_counts.n_rows, 1) for total in (max_rows, n_windows)
    )
    # Approximate each row's rank in a random ordering of the rows in its language.
    random_rank = pmod(xxhash64("text", lit(seed)), lit(2**52)) / 2**52 * col("n_rows")
    sampled = (
        lang_counts.join(rows, ["lang"])
        .withColumn("draw", random_rank)
        .filter(col("draw") < row_quota)
    )

    def sample_window(index: Column) -> Column:
        return substring(
            "lowered", 1 + pmod(F.hash("draw", index), length("lowered")), WINDOW_BYTES
        )

    window_indices = sequence(
        lit(1), ceil(window_quota / least("n_rows", lit(row_quota)))
    )
    return (
        with_column_evaluated_once(sampled, "lowered", lower("text").cast("binary"))
        .select(
            "draw", "lang", transform(window_indices, sample_window).alias("windows")
        )
        .distinct()
        .orderBy("draw", "lang", "windows")
        .limit(max_rows)
        .toArrow()
    )


def _fit(
    examples: pa.Array,
    labels: Sequence[str],
    n_filters: int,
    n_steps: int,
    rng: np.random.Generator,
) -> LanguageNetwork:
    """Minimize the cross-entropy loss on the example windows with Adam."""
    languages, targets = np.unique(
        np.array(labels or [UNDETERMINED], object), return_inverse=True
    )
    network = LanguageNetwork(
        languages.tolist(),
        [
            rng.normal(0, 0.1, (width, 256, n_filters)).astype(np.float32)
            for width in FILTER_WIDTHS
        ],
        rng.normal(0, 0.1, (n_filters * len(FILTER_WIDTHS), len(languages))).astype(
            np.float32
        ),
        np.zeros(len(languages), np.float32),
    )
    if len(languages) == 1:
        return network

    data, offsets = utf8_bytes(examples)
    sample_probs = 1 / np.bincount(targets)[targets] / len(languages)
    params = [*network.filters, network.weights, network.biases]
    moments1 = [np.zeros_like(param) for param in params]
    moments2 = [np.zeros_like(param) for param in params]
    for step, rows in enumerate(
        rng.choice(len(targets), (n_steps, WINDOWS_PER_BATCH), p=sample_probs), start=1
    ):
        crop_starts = rng.integers(offsets[rows], offsets[rows + 1])
        starts = np.where(
            rng.random(len(rows)) < PADDED_SHARE, crop_starts, offsets[rows]
        )
        positions = starts + np.arange(WINDOW_BYTES)[:, None]
        windows = np.where(
            positions < offsets[rows + 1], data.take(positions, mode="clip"), _PADDING
        )
        step_size = (
            LEARNING_RATE
            * (1 - (step - 1) / n_steps)
            * (1 - 0.999**step) ** 0.5
            / (1 - 0.9**step)
        )
        gradients = _gradients(network, windows, targets[rows])
        for param, gradient, moment1, moment2 in zip(
            params, gradients, moments1, moments2
        ):
            moment1 += 0.1 * (gradient - moment1)
            moment2 += 0.001 * (gradient**2 - moment2)
            param -= step_size * moment1 / (np.sqrt(moment2) + 1e-8)
    return network


def _gradients(
    network: LanguageNetwork, windows: np.ndarray, targets: np.ndarray
) -> list[np.ndarray]:
    """Compute gradients for the filters, weights and biases. Max pooling backpropagates only to the argmax position."""
    activations = list(network.convolve(windows))
    pooled = np.hstack([activation.max(axis=0) for activation in activations])
    rows = np.arange(len(targets))
    logit_grads = network.probabilities(pooled)
    logit_grads[rows, targets] -= 1
    logit_grads /= len(targets)
    pooled_grads = np.hsplit(logit_grads @ network.weights.T, len(activations))
    gradients = []
    for kernel, activation, delta in zip(network.filters, activations, pooled_grads):
        argmax = activation.argmax(axis=0)
        kernel_grad = np.zeros_like(kernel)
        for shift in range(len(kernel)):
            np.add.at(
                kernel_grad[shift],
                (windows[argmax + shift, rows[:, None]], np.arange(kernel.shape[2])),
                delta,
            )
        gradients.append(kernel_grad)
    return [*gradients, pooled.T @ logit_grads, logit_grads.sum(axis=0)]


def identify_languages(documents: DataFrame, network: LanguageNetwork) -> DataFrame:
    """Add the predicted language ``lang_pred`` and its probability ``score``, based only on the full ``text``.

    Null texts and texts with no letters get ``und`` with score 0. Ties resolve to the language that sorts first.
    All rows are preserved, including duplicates, and existing columns with either name are overwritten. Empty input
    yields empty output.
    """

    @arrow_udf("lang string, score double")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(network.predict, iter_blocks(batches))

    has_letter = col("text").rlike(_LETTER)
    prediction = predict("text")
    return documents.withColumns(
        {
            "lang_pred": when(has_letter, prediction["lang"]).otherwise(UNDETERMINED),
            "score": when(has_letter, prediction["score"]).otherwise(0.0),
        }
    )


def predict_document_languages(
    spark: SparkSession, data_dir: str, max_training_rows: int = 20_000
) -> DataFrame:
    """Predict the language of every document, holding out a third of the documents from training."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select(
        "doc_id", "text", "lang"
    )
    documents = documents.withColumn(
        "held_out", (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
    )
    network = train_language_network(
        documents.filter(~col("held_out")), max_training_rows
    )
    return identify_languages(documents, network).select(
        "doc_id", "held_out", "lang_pred", "score"
    )

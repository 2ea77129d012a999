import zlib
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from starsift.llm import language_id
from starsift.llm.language_id import (
    identify_languages,
    predict_document_languages,
    train_language_network,
)


def test_held_out_accuracy(spark, medium_dir):
    documents = pq.read_table(f"{medium_dir}/documents.parquet").to_pydict()
    labels = dict(zip(documents["doc_id"], documents["lang"]))
    predictions = predict_document_languages(spark, medium_dir).collect()
    assert len(predictions) == len(labels)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        for row in predictions
    )
    assert (
        np.mean(
            [row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out]
        )
        > 0.97
    )


def test_handles_edge_case_documents(odd_documents, odd_rows):
    network = train_language_network(odd_documents, max_training_rows=20, n_steps=5)
    predictions = identify_languages(odd_documents, network).collect()
    assert len(predictions) == len(odd_rows)
    for row in predictions:
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in ("en", "fr") and 0.5 <= row.score <= 1
        else:
            assert (row.lang_pred, row.score) == ("und", 0)


def test_handles_empty_table(spark, empty_corpus):
    assert predict_document_languages(spark, empty_corpus).isEmpty()


def test_prediction_uses_full_text():
    snippets = pa.array(["abab baba " * 9, "xyxy yxyx " * 9])
    network = language_id._fit(snippets, ["ab", "xy"], 4, 60, np.random.default_rng(0))
    texts = pa.array(["abab baba " * 2000 + "xyxy yxyx " * 5000, "ABAB"])
    assert network.predict(texts).field("lang").to_pylist() == ["xy", "ab"]


def test_training_windows_are_sampled_across_full_text(spark):
    text = "".join(letter * 10_000 for letter in ascii_uppercase)
    sample = language_id._sample_windows(
        spark.createDataFrame([("en", text)], "lang string, text string"), 1, 500, 0
    )
    assert {chr(window[0]) for window in sample["windows"][0].as_py()} == set(
        ascii_lowercase
    )


def test_weight_lookup_matches_one_hot_convolution():
    rng = np.random.default_rng(0)
    filters = [rng.normal(size=(width, 256, 3)) for width in language_id.FILTER_WIDTHS]
    window = rng.integers(0, 256, language_id.WINDOW_BYTES)
    network = language_id.LanguageNetwork(["a"], filters, np.zeros((9, 1)), np.zeros(1))
    for filter_bank, activations in zip(filters, network.convolve(window[:, None])):
        ngrams = np.lib.stride_tricks.sliding_window_view(window, len(filter_bank))
        assert activations[:, 0] == pytest.approx(
            np.einsum("pwb,wbf->pf", np.eye(256)[ngrams], filter_bank)
        )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    filters = [rng.normal(size=(width, 256, 2)) for width in language_id.FILTER_WIDTHS]
    network = language_id.LanguageNetwork(
        ["a", "b", "c"], filters, rng.normal(size=(6, 3)), rng.normal(size=3)
    )
    windows = rng.integers(0, 256, (language_id.WINDOW_BYTES, 5))
    targets = rng.integers(0, 3, 5)

    def compute_loss() -> float:
        pooled = np.hstack(
            [activations.max(axis=0) for activations in network.convolve(windows)]
        )
        return -np.log(network.probabilities(pooled)[np.arange(5), targets]).mean()

    gradients = language_id._gradients(network, windows, targets)
    for parameter, gradient in zip(
        [*filters, network.weights, network.biases], gradients
    ):
        loss_before = compute_loss()
        delta = 1e-7 * rng.normal(size=parameter.shape)
        parameter += delta
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * delta).sum(), rel=1e-3
        )

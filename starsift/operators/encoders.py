"""Built-in encoders for ``embed_with_encoder``."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
)

from starsift.functions.text import split_on_spaces
from starsift.operators.embeddings import WordVectors, embed_with_encoder
from starsift.operators.joins import join_lookup

FIRST_TOKEN = "[CLS]"
LAST_TOKEN = "[SEP]"
UNKNOWN_TOKEN = "[UNK]"


class AttentionEncoder:
    """Contextual encoder that applies one self-attention layer, with no trained weights, to static word vectors.

    Expects normalised text with space-separated words.
    """

    def __init__(self, tokens: pa.Array, vectors: np.ndarray):
        self._ids = {
            token: token_id for token_id, token in enumerate(tokens.to_pylist())
        }
        self._vectors = vectors

    @classmethod
    def loader(cls, vectors: WordVectors) -> Callable[[], AttentionEncoder]:
        """Return a factory that builds the encoder on an executor. ``vectors`` must include the three special tokens."""
        broadcast_vectors = vectors.broadcast()
        return lambda: cls(*broadcast_vectors.value)

    def tokenize(self, texts: list[str], max_length: int) -> list[Sequence[int]]:
        cls_id, sep_id, unk_id = (
            self._ids[token] for token in (FIRST_TOKEN, LAST_TOKEN, UNKNOWN_TOKEN)
        )
        return [
            [
                cls_id,
                *[
                    self._ids.get(word, unk_id)
                    for word in text.split()[: max_length - 2]
                ],
                sep_id,
            ]
            for text in texts
        ]

    def encode(self, ids: np.ndarray, mask: np.ndarray) -> np.ndarray:
        return _self_attention(self._vectors[ids], mask)


def _self_attention(vectors: np.ndarray, mask: np.ndarray) -> np.ndarray:
    scores = vectors @ vectors.transpose(0, 2, 1) / math.sqrt(vectors.shape[2])
    scores = np.where(mask[:, None, :], scores, -np.inf)
    weights = np.exp(scores - scores.max(axis=2, keepdims=True))
    return weights @ vectors / weights.sum(axis=2, keepdims=True)


def embed_by_attention(
    texts: DataFrame, key: str, text: str, vectors: WordVectors, max_length: int
) -> DataFrame:
    """Compute ``AttentionEncoder`` embeddings as (key, n_positions, embedding), for a vector table of any size.

    A table too large to broadcast is joined to the exploded tokens, at most ``max_length`` per text.
    """
    if vectors.fits_broadcast:
        embedded = embed_with_encoder(
            texts, text, AttentionEncoder.loader(vectors), max_length
        )
        return embedded.select(key, "n_positions", "embedding")

    @arrow_udf("array<float>")
    def encode_and_pool(sequences: pa.Array) -> pa.Array:
        inputs = (
            np.asarray(row.values.flatten(), np.float64).reshape(1, len(row), -1)
            for row in sequences
        )
        outputs = (
            _self_attention(row, np.ones(row.shape[:2], bool))[0] for row in inputs
        )
        return pa.array(
            [row.mean(axis=0).astype(np.float32) for row in outputs],
            pa.list_(pa.float32()),
        )

    unk_vector = lit(
        vectors.table.filter(col("token") == UNKNOWN_TOKEN).first().embedding
    ).cast("array<float>")
    words = F.slice(split_on_spaces(text), 1, max_length - 2)
    tokens = concat(array(lit(FIRST_TOKEN)), words, array(lit(LAST_TOKEN)))
    sorted_vectors = sort_array(
        collect_list(
            struct("position", coalesce("embedding", unk_vector).alias("vector"))
        )
    )
    exploded_tokens = texts.select(key, posexplode(tokens).alias("position", "token"))
    return (
        join_lookup(exploded_tokens, vectors.table, ["token"], "left")
        .groupBy(key)
        .agg(sorted_vectors["vector"].alias("sequence"))
        .select(
            key,
            size("sequence").alias("n_positions"),
            encode_and_pool("sequence").alias("embedding"),
        )
    )


class OnnxEncoder:
    """A BERT-style transformer exported to ONNX, with its ``tokenizer.json``.

    Build it on the executors, from paths that they can read, as in ``lambda: OnnxEncoder(model, tokenizer)``.
    They need the ``onnxruntime`` and ``tokenizers`` packages. The model's first output is its last hidden layer.
    """

    def __init__(self, model_path: str, tokenizer_path: str):
        try:
            import onnxruntime
            import tokenizers
        except ImportError as error:
            raise ImportError(
                "OnnxEncoder needs the onnxruntime and tokenizers packages"
            ) from error
        options = onnxruntime.SessionOptions()
        # Use a single thread, since Spark already runs one task per core.
        options.intra_op_num_threads = 1
        self._session = onnxruntime.InferenceSession(
            model_path, options, providers=["CPUExecutionProvider"]
        )
        self._tokenizer = tokenizers.Tokenizer.from_file(tokenizer_path)
        self._tokenizer.no_padding()

    def tokenize(self, texts: list[str], max_length: int) -> list[Sequence[int]]:
        self._tokenizer.enable_truncation(max_length)
        return [self._tokenizer.encode(text).ids for text in texts]

    def encode(self, ids: np.ndarray, mask: np.ndarray) -> np.ndarray:
        inputs = {
            "input_ids": ids,
            "attention_mask": mask.astype(np.int64),
            "token_type_ids": np.zeros_like(ids),
        }
        return self._session.run(
            None, {node.name: inputs[node.name] for node in self._session.get_inputs()}
        )[0]

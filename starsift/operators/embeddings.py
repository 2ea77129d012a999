"""Dense text embeddings: mean-pooled static word vectors, or the pooled output of a contextual encoder."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrow_udf,
    col,
    count,
    explode,
    monotonically_increasing_id,
    octet_length,
    transform,
)

from starsift.functions.columns import quoted, sum_of_arrays, with_column_evaluated_once
from starsift.functions.matrices import SparseRows, list_lengths, to_lists
from starsift.functions.text import normalized_words
from starsift.operators.joins import join_lookup
from starsift.operators.rows import expand_struct
from starsift.runtime import materialize

MAX_LENGTH = 512
MAX_BROADCAST_BYTES = 256 << 20

# Maximum number of token positions per encoder batch, including padding.
POSITIONS_PER_BATCH = 4096


class Encoder(Protocol):
    """A contextual text encoder, such as a transformer with its tokenizer."""

    def tokenize(self, texts: list[str], max_length: int) -> list[Sequence[int]]:
        """Return between 1 and ``max_length`` token ids for each text, including special tokens."""

    def encode(self, ids: np.ndarray, mask: np.ndarray) -> np.ndarray:
        """Return a vector per text and position. ``mask`` is false at padding, which must not affect other positions."""


class WordVectors:
    """A (token, embedding) lookup table, broadcast if it fits in ``max_broadcast_bytes`` and joined otherwise."""

    def __init__(
        self, table: DataFrame, max_broadcast_bytes: int = MAX_BROADCAST_BYTES
    ):
        self.table = table.select("token", "embedding")
        dim = array_size("embedding")
        sizes = table.agg(
            F.max(dim).alias("width"),
            F.sum(octet_length("token") + 8 * dim).alias("n_bytes"),
        )
        self.width, n_bytes = sizes.fillna(0).first()
        self.fits_broadcast = n_bytes <= max_broadcast_bytes

    def mean_pool(
        self, df: DataFrame, text: str, max_length: int | None = MAX_LENGTH
    ) -> DataFrame:
        """Add ``embedding`` (the mean word vector), ``n_tokens`` (words read) and ``n_known`` (in-vocabulary words).

        ``max_length`` is the model's context window in words; None disables truncation. The embedding is null if
        every word is out of vocabulary, and rows with null text are dropped.
        """
        words = (
            normalized_words(text)
            if max_length is None
            else F.slice(normalized_words(text), 1, max_length)
        )
        texts = df.filter(col(quoted(text)).isNotNull())
        tokenized = texts.withColumn("_words", words).withColumn(
            "n_tokens", array_size("_words")
        )
        pooled = (
            self._pool_from_broadcast(tokenized)
            if self.fits_broadcast
            else self._pool_by_join(tokenized)
        )
        return pooled.select(
            *map(quoted, df.columns), "n_tokens", "n_known", "embedding"
        )

    def broadcast(self) -> Broadcast:
        """Broadcast the Arrow array of tokens and the embedding matrix to the executors."""
        if not self.fits_broadcast:
            raise ValueError("the word vectors are too large to broadcast")
        tokens, vectors = (
            column.combine_chunks() for column in self.table.toArrow().columns
        )
        matrix = np.asarray(vectors.flatten(), dtype=np.float64).reshape(
            len(tokens), self.width
        )
        return self.table.sparkSession.sparkContext.broadcast((tokens, matrix))

    def _pool_from_broadcast(self, tokenized: DataFrame) -> DataFrame:
        broadcast_vectors = self.broadcast()

        @arrow_udf("n_known int, embedding array<double>")
        def pool(words: pa.Array) -> pa.Array:
            tokens, matrix = broadcast_vectors.value
            token_ids = np.asarray(
                pc.index_in(words.flatten(), tokens).fill_null(-1), dtype=np.int64
            )
            row_indices = np.repeat(np.arange(len(words)), list_lengths(words))[
                token_ids >= 0
            ]
            n_known = np.bincount(row_indices, minlength=len(words))
            sums = SparseRows(
                len(words),
                row_indices,
                token_ids[token_ids >= 0],
                np.ones(len(row_indices)),
            ).dot(matrix.T)
            means = to_lists(
                sums.reshape(len(words), matrix.shape[1])
                / n_known.clip(min=1)[:, None],
                n_known == 0,
            )
            return pa.StructArray.from_arrays(
                [pa.array(n_known, pa.int32()), means], ["n_known", "embedding"]
            )

        return expand_struct(
            with_column_evaluated_once(tokenized, "_pooled", pool("_words")), "_pooled"
        )

    def _pool_by_join(self, tokenized: DataFrame) -> DataFrame:
        texts = materialize(
            tokenized.withColumn("_text", monotonically_increasing_id())
        )
        token_vectors = join_lookup(
            texts.select("_text", explode("_words").alias("token")),
            self.table,
            ["token"],
        )
        pooled = group_mean_vectors(token_vectors, ["_text"], "embedding", self.width)
        embeddings = pooled.select(
            "_text", "embedding", col("n_vectors").cast("int").alias("n_known")
        )
        return texts.join(embeddings, "_text", "left").fillna({"n_known": 0})


def embed_with_encoder(
    df: DataFrame,
    text: str,
    load_encoder: Callable[[], Encoder],
    max_length: int = MAX_LENGTH,
) -> DataFrame:
    """Add ``embedding``, the mean encoder output over a text's ``n_positions``. Rows with null text are dropped.

    ``load_encoder`` runs on the executors, once per task. Padding is excluded from the mean, so a text's embedding
    does not depend on the other texts in its batch.
    """

    @arrow_udf("n_positions int, embedding array<float>")
    def embed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = load_encoder()
        for texts in batches:
            sequences = encoder.tokenize(texts.to_pylist(), max_length)
            lengths = np.array(
                [len(sequence) for sequence in sequences], dtype=np.int32
            )
            vectors = _encode_and_pool(encoder, sequences, lengths).astype(np.float32)
            yield pa.StructArray.from_arrays(
                [pa.array(lengths), to_lists(vectors)], ["n_positions", "embedding"]
            )

    texts = df.filter(col(quoted(text)).isNotNull())
    return expand_struct(
        with_column_evaluated_once(texts, "_encoded", embed(text)), "_encoded"
    )


def group_mean_vectors(
    df: DataFrame, group_columns: Sequence[str], vector: str, dim: int
) -> DataFrame:
    """Return the element-wise mean and count (``n_vectors``) of each group's non-null vectors."""
    aggregations = [
        sum_of_arrays(vector, dim).alias(vector),
        count("*").alias("n_vectors"),
    ]
    sums = (
        df.filter(col(quoted(vector)).isNotNull())
        .groupBy(*group_columns)
        .agg(*aggregations)
    )
    return sums.withColumn(
        vector, transform(quoted(vector), lambda total: total / col("n_vectors"))
    )


def _encode_and_pool(
    encoder: Encoder, sequences: list[Sequence[int]], lengths: np.ndarray
) -> np.ndarray:
    """Encode and mean-pool the sequences, batching them by length to minimize padding."""
    order = np.argsort(-lengths)
    pooled, start = [], 0
    while start < len(order):
        padded_length = int(lengths[order[start]])
        batch = order[start : start + max(1, POSITIONS_PER_BATCH // padded_length)]
        mask = np.arange(padded_length) < lengths[batch, None]
        ids = np.zeros(mask.shape, dtype=np.int64)
        ids[mask] = np.concatenate([sequences[row] for row in batch])
        pooled.append(
            encoder.encode(ids, mask).sum(axis=1, where=mask[:, :, None])
            / lengths[batch, None]
        )
        start += len(batch)
    return np.concatenate(pooled)[np.argsort(order)]

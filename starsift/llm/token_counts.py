"""Count the tokens in documents without encoding them.

A tokenizer first splits text into pre-tokens (roughly words), then splits each into subwords regardless of context.
The job therefore counts the subwords of each distinct pre-token once, joins those counts to the per-document
pre-token frequencies, and sums the products. Token id lists are never built.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    concat_ws,
    count_if,
    explode,
    floor,
    lit,
    log2,
    octet_length,
    posexplode_outer,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)
from tokenizers import Tokenizer, models

from starsift.llm.batches import iter_blocks, split_before_spaces, split_words
from starsift.runtime import materialize

# The most frequent pre-tokens are broadcast. These count and length limits keep the broadcast under 50 MB.
FREQUENT_PRE_TOKENS = 500_000
FREQUENT_PRE_TOKEN_BYTES = 32
# Bytes of text per pre-tokenization block. Words are deduplicated per block, so larger blocks save more work.
SPLIT_BLOCK_BYTES = 4 << 20

# Latin-1 letters followed by ASCII punctuation, excluding characters that start contractions and special tokens.
_PLAIN_WORD = r"^(?P<letters>[A-Za-zÀ-ÖØ-öø-ÿ]*)(?P<marks>[!-&(-/:;=-@\[-`{-~]*)$"


class _PreTokenizer:
    """Splits texts into pre-tokens, applying the tokenizer's rules once per distinct word in a block."""

    def __init__(self, tokenizer_json: str):
        tokenizer = Tokenizer.from_str(tokenizer_json)
        self._normalize = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        self._pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
        self._special = sorted(
            (token.content for token in tokenizer.get_added_tokens_decoder().values()),
            key=len,
        )
        self._special_pattern = re.compile(
            f"({'|'.join(map(re.escape, reversed(self._special))) or '(?!)'})"
        )
        # If the tokenizer lowercases and drops whitespace, plain words can be split without calling it.
        self._is_word_level = self._split_chunk(" Été?!\t\nOk") == ["été", "?!", "ok"]

    def split(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
        """Return each pre-token's row index and dictionary code, plus the dictionary of distinct pre-tokens."""
        chunks = (
            split_words(texts)
            if self._is_word_level
            else split_before_spaces(texts, self._special)
        )
        encoded = chunks.values.cast(pa.string()).dictionary_encode()
        chunk_ids = []
        token_arrays = []
        unsplit = np.arange(len(encoded.dictionary))
        if self._is_word_level:
            letters, punctuation = pc.extract_regex(
                encoded.dictionary, _PLAIN_WORD
            ).flatten()
            unsplit = np.flatnonzero(letters.is_null())
            for part in (pc.utf8_lower(letters), punctuation):
                chunk_ids.append(np.flatnonzero(pc.binary_length(part).fill_null(0)))
                token_arrays.append(part.take(chunk_ids[-1]))
        splits = pa.array(
            map(self._split_chunk, encoded.dictionary.take(unsplit).to_pylist()),
            pa.list_(pa.string()),
        )
        chunk_ids = np.concatenate(
            [*chunk_ids, unsplit[splits.value_parent_indices().to_numpy()]]
        )
        pre_tokens = pa.concat_arrays(
            [*token_arrays, splits.values]
        ).dictionary_encode()

        offsets = np.r_[
            0, np.cumsum(np.bincount(chunk_ids, minlength=len(encoded.dictionary)))
        ]
        by_chunk = pa.ListArray.from_arrays(
            offsets, pre_tokens.indices.take(np.argsort(chunk_ids, kind="stable"))
        )
        codes = by_chunk.take(encoded.indices)
        n_per_text = np.diff(codes.offsets.to_numpy()[chunks.offsets.to_numpy()])
        return (
            np.repeat(np.arange(len(texts)), n_per_text),
            codes.values.to_numpy(),
            pre_tokens.dictionary,
        )

    def _split_chunk(self, chunk: str) -> list[str]:
        parts = self._special_pattern.split(chunk)
        normalized = map(self._normalize, parts[::2])
        return [
            part[start:end]
            for part in normalized
            for _, (start, end) in self._pre_tokenize(part)
        ] + parts[1::2]


def _load_pre_tokenizer_config(tokenizer_file: str) -> str:
    """Return the tokenizer JSON without the vocabulary, which is slow to load and not needed for pre-tokenization."""
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.model = models.BPE()
    return tokenizer.to_str()


def count_subwords(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """Return each distinct ``pre_token`` with its frequency (``n_uses``) and subword count (``n_pieces``)."""
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    config = _load_pre_tokenizer_config(tokenizer_file)

    def count_pre_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pre_tokenizer = _PreTokenizer(config)
        for block in iter_blocks(batches, SPLIT_BLOCK_BYTES):
            _, codes, dictionary = pre_tokenizer.split(block["text"])
            yield pa.record_batch(
                {"pre_token": dictionary, "n_uses": np.bincount(codes)}
            )

    @arrow_udf("int")
    def get_subword_counts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = Tokenizer.from_str(tokenizer_json)
        special_tokens = {
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        }
        pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
        tokenize = tokenizer.model.tokenize
        for pre_tokens in batches:
            counts = [
                (
                    1
                    if pre_token in special_tokens
                    else sum(len(tokenize(part)) for part, _ in pre_tokenize(pre_token))
                )
                for pre_token in pre_tokens.to_pylist()
            ]
            yield pa.array(counts, pa.int32())

    return (
        documents.select("text")
        .mapInArrow(count_pre_tokens, "pre_token string, n_uses long")
        .groupBy("pre_token")
        .agg(F.sum("n_uses").alias("n_uses"))
        .withColumn("n_pieces", get_subword_counts("pre_token"))
    )


def count_tokens(
    documents: DataFrame, tokenizer_file: str, n_frequent: int = FREQUENT_PRE_TOKENS
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (the UTF-8 size of the full ``text``) and ``n_tokens`` for each input row.

    BOS and EOS tokens are not added, and a special token in the text counts as one. Null text is treated as empty.
    Duplicate rows and null ids are preserved, other columns are ignored, and empty input gives an empty result.
    The tokenizer must split on whitespace. Its file is read on the driver.
    """
    config = _load_pre_tokenizer_config(tokenizer_file)
    vocabulary = materialize(count_subwords(documents, tokenizer_file))
    frequent_pre_tokens = _top_pre_tokens(vocabulary, n_frequent).select(
        "pre_token", "n_pieces"
    )

    def count_pre_tokens_per_document(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pre_tokenizer = _PreTokenizer(config)
        for block in iter_blocks(batches, SPLIT_BLOCK_BYTES):
            row_indices, codes, dictionary = pre_tokenizer.split(block["text"])
            pairs, counts = np.unique(row_indices << 32 | codes, return_counts=True)
            entries = pa.StructArray.from_arrays(
                [dictionary.take(pairs & 0xFFFFFFFF), counts], ["pre_token", "n_uses"]
            )
            offsets = np.searchsorted(pairs >> 32, np.arange(len(block) + 1))
            yield block.drop_columns("text").append_column(
                "uses", pa.ListArray.from_arrays(offsets, entries)
            )

    text = coalesce("text", lit(""))
    texts = documents.select(
        col("doc_id").cast("long"),
        octet_length(text).cast("long").alias("n_bytes"),
        xxhash64(text, "doc_id", spark_partition_id()).alias("row_hash"),
        "text",
    )
    doc_keys = ["doc_id", "n_bytes", "row_hash"]
    pre_token_counts = texts.mapInArrow(
        count_pre_tokens_per_document,
        "doc_id long, n_bytes long, row_hash long, uses array<struct<pre_token: string, n_uses: long>>",
    ).select(*doc_keys, posexplode_outer("uses").alias("place", "use"))

    # Broadcast join and aggregate the frequent pre-tokens, which include all hot keys, before any shuffle. This
    # reduces each document to one row for all its frequent pre-tokens, plus one row per rare pre-token.
    token_count = col("n_uses") * col("n_pieces")
    partial_counts = (
        pre_token_counts.select(*doc_keys, "place", "use.*")
        .join(broadcast(frequent_pre_tokens), "pre_token", "left")
        .groupBy(
            *doc_keys,
            when(col("n_pieces").isNull(), col("pre_token")).alias("pre_token"),
        )
        .agg(
            F.sum(token_count).alias("n_tokens"),
            F.sum("n_uses").alias("n_uses"),
            count_if(coalesce("place", lit(0)) == 0).alias("n_rows"),
        )
    )
    # Salt the null join key of already counted rows to avoid skew. A two-word key never matches a pre-token.
    salted_key = concat_ws(" ", lit("priced"), "row_hash")
    return (
        partial_counts.withColumn("pre_token", coalesce("pre_token", salted_key))
        .join(vocabulary.select("pre_token", "n_pieces"), "pre_token", "left")
        .groupBy(doc_keys)
        .agg(
            F.sum(coalesce("n_tokens", token_count, lit(0))).alias("n_tokens"),
            F.sum("n_rows").alias("n_rows"),
        )
        # Duplicate rows within a partition were aggregated together, so restore the individual rows.
        .withColumn("n_tokens", (col("n_tokens") / col("n_rows")).cast("long"))
        .withColumn("repeat", explode(sequence(lit(1), "n_rows")))
        .select("doc_id", "n_bytes", "n_tokens")
    )


def _top_pre_tokens(vocabulary: DataFrame, n_frequent: int) -> DataFrame:
    """Return up to ``n_frequent`` of the most frequent short pre-tokens, using a histogram cutoff to avoid a sort."""
    short_pre_tokens = vocabulary.filter(
        octet_length("pre_token") <= FREQUENT_PRE_TOKEN_BYTES
    )
    bucket = floor(8 * log2("n_uses")).alias("band")
    for bucket_id, n_pre_tokens in sorted(
        short_pre_tokens.groupBy(bucket).count().collect(), reverse=True
    ):
        n_frequent -= n_pre_tokens
        if n_frequent < 0:
            return short_pre_tokens.filter(bucket > bucket_id)
    return short_pre_tokens


def count_document_tokens(
    spark: SparkSession,
    data_dir: str,
    tokenizer_file: str | None = None,
    max_tokens: int = 2048,
) -> DataFrame:
    """Count every document's tokens and flag long ones; by default with ``word_bpe_49k.json`` in ``$TOKENIZER_DIR``."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    tokenizer_file = tokenizer_file or os.path.join(
        os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"
    )
    return count_tokens(documents, tokenizer_file).withColumn(
        "over_limit", col("n_tokens") > max_tokens
    )

from functools import partial

import numpy as np
import pytest

from starsift.operators.embeddings import WordVectors, embed_with_encoder
from starsift.operators.encoders import OnnxEncoder
from starsift.runtime import create_small_table
from tests import brute_force
from tests.comparison import assert_same_rows


@pytest.fixture(scope="module")
def words(spark, odd_dir) -> dict[int, list[str]]:
    reviews_df = (
        spark.read.parquet(f"{odd_dir}/reviews.parquet")
        .select("review_id", "review_text")
        .dropna()
    )
    return {
        key: brute_force.normalize(text).split() for key, text in reviews_df.collect()
    }


@pytest.fixture(scope="module")
def vectors(spark, odd_dir) -> dict[str, list[float]]:
    return dict(spark.read.parquet(f"{odd_dir}/token_vectors.parquet").collect())


def compute_pooled_embeddings(tokens_by_key, vectors, max_length):
    for key, tokens in tokens_by_key.items():
        matched_vectors = [
            vectors[token] for token in tokens[:max_length] if token in vectors
        ]
        yield key, len(tokens[:max_length]), len(matched_vectors), (
            np.mean(matched_vectors, axis=0).tolist() if matched_vectors else None
        )


def test_mean_pool_falls_back_to_join_above_broadcast_limit(
    spark, odd_dir, words, vectors
):
    reviews_df = spark.read.parquet(f"{odd_dir}/reviews.parquet").select(
        "review_id", "review_text"
    )
    word_vectors = WordVectors(
        spark.read.parquet(f"{odd_dir}/token_vectors.parquet"), max_broadcast_bytes=0
    )
    pooled_df = word_vectors.mean_pool(reviews_df, "review_text", max_length=None)
    assert_same_rows(
        pooled_df.drop("review_text").collect(),
        compute_pooled_embeddings(words, vectors, None),
    )


def encode_protobuf_message(*fields: tuple[int, int | str | bytes]) -> bytes:
    """Encode (field number, value) pairs as protobuf. Supports only what a minimal ONNX model needs."""
    encoded = b""
    for field_number, value in fields:
        if isinstance(value, int):
            encoded += bytes([field_number << 3, value])
        else:
            payload = value.encode() if isinstance(value, str) else value
            encoded += (
                bytes(
                    [field_number << 3 | 2, len(payload) & 127 | 128, len(payload) >> 7]
                )
                + payload
            )
    return encoded


def build_onnx_lookup_model(embeddings: np.ndarray) -> bytes:
    """Build a serialized ONNX model whose hidden state is the row of ``embeddings`` for each input ID."""
    float_type, int64_type = (
        encode_protobuf_message((1, encode_protobuf_message((1, type_code))))
        for type_code in (1, 7)
    )
    graph = encode_protobuf_message(
        (
            1,
            encode_protobuf_message(
                (1, "table"), (1, "input_ids"), (2, "hidden"), (4, "Gather")
            ),
        ),
        (2, "lookup"),
        (
            5,
            encode_protobuf_message(
                *((1, size) for size in embeddings.shape),
                (2, 1),
                (8, "table"),
                (9, embeddings.astype("<f4").tobytes()),
            ),
        ),
        (11, encode_protobuf_message((1, "input_ids"), (2, int64_type))),
        (11, encode_protobuf_message((1, "attention_mask"), (2, int64_type))),
        (12, encode_protobuf_message((1, "hidden"), (2, float_type))),
    )
    return encode_protobuf_message(
        (1, 8), (7, graph), (8, encode_protobuf_message((2, 13)))
    )


def test_onnx_encoder_excludes_padding_from_pooling(spark, tmp_path):
    pytest.importorskip("onnxruntime")
    tokenizers = pytest.importorskip("tokenizers")
    token_ids = {"[UNK]": 0, "[CLS]": 1, "[SEP]": 2, "good": 3}
    tokenizer = tokenizers.Tokenizer(tokenizers.models.WordLevel(token_ids, "[UNK]"))
    tokenizer.pre_tokenizer = tokenizers.pre_tokenizers.Whitespace()
    tokenizer.post_processor = tokenizers.processors.BertProcessing(
        ("[SEP]", 2), ("[CLS]", 1)
    )
    tokenizer.save(str(tmp_path / "tokenizer.json"))
    (tmp_path / "model.onnx").write_bytes(build_onnx_lookup_model(np.eye(4)))
    load_encoder = partial(
        OnnxEncoder, str(tmp_path / "model.onnx"), str(tmp_path / "tokenizer.json")
    )
    texts_df = create_small_table(
        spark, zip(["", "good other good", None]), "text string"
    ).coalesce(1)
    assert_same_rows(
        embed_with_encoder(texts_df, "text", load_encoder, max_length=4).collect(),
        [
            ("", 2, [0.0, 0.5, 0.5, 0.0]),
            ("good other good", 4, [0.25] * 4),
        ],
    )

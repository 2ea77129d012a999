import random
from collections import Counter

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from starsift.llm.token_counts import count_document_tokens, count_tokens


def reference_token_counts(rows: list[dict], tokenizer_file: str) -> list[tuple]:
    encode = Tokenizer.from_file(tokenizer_file).encode
    texts = ((row["doc_id"], row["text"] or "") for row in rows)
    return [
        (doc_id, len(text.encode()), len(encode(text, add_special_tokens=False)))
        for doc_id, text in texts
    ]


def test_edge_case_documents_match_tokenizers_library(
    spark, odd_corpus, odd_rows, tokenizer_dir
):
    expected = [
        (*row, row[-1] > 2048)
        for row in reference_token_counts(
            odd_rows, f"{tokenizer_dir}/word_bpe_49k.json"
        )
    ]
    assert Counter(count_document_tokens(spark, odd_corpus).collect()) == Counter(
        expected
    )


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_random_text_with_most_pre_tokens_counted_via_join(spark, tokenizer_dir, name):
    rng = random.Random(4)
    fragments = [
        *map(chr, range(0x180)),
        *" " * 80,
        *"Σ́ 語😀",
        *["'s", "'LL", "The", "<|endoftext|>"] * 9,
    ]
    rows = [
        {"doc_id": n, "text": "".join(rng.choices(fragments, k=rng.randint(0, 40)))}
        for n in range(1500)
    ]
    rows += rows[-3:] * 2
    actual = count_tokens(
        spark.createDataFrame(pa.Table.from_pylist(rows)),
        f"{tokenizer_dir}/{name}",
        n_frequent=50,
    )
    assert Counter(actual.collect()) == Counter(
        reference_token_counts(rows, f"{tokenizer_dir}/{name}")
    )


def test_empty_input(spark, empty_corpus):
    assert count_document_tokens(spark, empty_corpus).isEmpty()

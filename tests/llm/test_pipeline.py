from collections import Counter

import pyarrow.parquet as pq

import corpus_pipeline


def test_applies_every_stage_to_edge_case_documents(
    spark, odd_corpus, odd_rows, tmp_path
):
    corpus_pipeline.main([odd_corpus, str(tmp_path)])
    tables = [pq.read_table(tmp_path / name) for name, _ in corpus_pipeline.STAGES]
    assert all(table.column_names == list(odd_rows[0]) for table in tables[:-1])
    filtered, deduplicated, redacted, mixed, layout = (
        table.to_pylist() for table in tables
    )

    assert all(row["text"].strip() for row in filtered)
    assert {row["text"] for row in odd_rows[18:60]} <= {row["text"] for row in filtered}
    assert (
        len({row["text"] for row in deduplicated}) == len(deduplicated) < len(filtered)
    )
    assert len(redacted) == len(deduplicated) and all(
        row["n_chars"] == len(row["text"]) for row in redacted
    )
    (redacted_text,) = {row["text"] for row in redacted} - {
        row["text"] for row in deduplicated
    }
    assert all(
        placeholder in redacted_text for placeholder in ("[EMAIL]", "[CARD]", "[PHONE]")
    )
    assert (
        all(row in redacted for row in mixed)
        and max(Counter(row["text"] for row in mixed).values()) == 3
    )
    assert Counter(row["doc_id"] for row in layout if row["piece"] == 0) == Counter(
        row["doc_id"] for row in mixed
    )
    sequences = pq.read_table(tmp_path / "sequences")["ids"].to_pylist()
    assert (
        sum(map(len, sequences)) == sum(row["length"] for row in layout)
        and max(map(len, sequences)) == 1024
    )


def test_all_stages_handle_empty_input(spark, empty_corpus):
    layout = corpus_pipeline.run(spark, empty_corpus)
    assert layout.columns == [
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
    ]
    assert layout.isEmpty()

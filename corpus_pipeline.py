"""Pipeline that converts raw documents into packed training sequences.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <data folder> <output folder>

Each stage consumes the full output of the previous stage. Outputs are materialized as Parquet and read back, so no
stage is recomputed, even after executor loss. Every stage except the last preserves the document schema, including
any extra columns, and all stages accept empty input.
"""

from __future__ import annotations

import argparse
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct

from starsift.llm.mixing import mix_documents, assign_cyclic_weights
from starsift.llm.packing import assemble_sequences, tokenize_and_split, pack_pieces
from starsift.llm.personal_data import (
    generate_synthetic_examples,
    redact_personal_data,
    train_span_model,
)
from starsift.llm.quality import classify_quality, train_quality_scorer
from starsift.llm.simhash import drop_near_duplicates
from starsift.runtime import new_work_folder

TOKENIZER = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 1024


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including those with null or blank text."""
    scorer = train_quality_scorer(docs)
    classified_df = classify_quality(
        docs.select(struct("*").alias("document"), "text"), scorer
    )
    return classified_df.filter(col("keep")).select("document.*")


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id in each group (nulls last)."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data with placeholders and recompute ``n_chars``. Preserves all rows and null values."""
    model = train_span_model(generate_synthetic_examples(spark))
    return redact_personal_data(docs, model).withColumn(
        "n_chars", length("text").cast("long")
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources with cyclic weights 5, 2, 1 (nulls last), emitting up to three same-id copies per document."""
    return mix_documents(
        docs, assign_cyclic_weights(docs, cycle=(5, 2, 1)), budget=1.0, max_copies=3
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each chunk of each document copy a position in a training sequence. Null text is treated as empty."""
    chunks_df = tokenize_and_split(
        docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER), SEQUENCE_TOKENS
    )
    return pack_pieces(chunks_df, SEQUENCE_TOKENS)


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", remove_near_duplicates),
    ("personal_data", redact),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the sequence layout.

    Each stage's output is written to ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
    """
    output_dir = output_dir or new_work_folder(spark)
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs


def main(argv: list[str] | None = None) -> None:
    """Run the pipeline, then write the sequences' token ids alongside the stage outputs."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument(
        "output_dir",
        help="a new folder for the table of each stage and for the sequences",
    )
    args = parser.parse_args(argv)

    spark = (
        SparkSession.builder.appName("corpus_pipeline")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    layout_df = run(spark, args.data_dir, args.output_dir)
    mixed_df = spark.read.parquet(f"{args.output_dir}/mixing")
    chunks_df = tokenize_and_split(
        mixed_df, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER), SEQUENCE_TOKENS
    )
    assemble_sequences(chunks_df, layout_df).write.parquet(
        f"{args.output_dir}/sequences"
    )


if __name__ == "__main__":
    main()

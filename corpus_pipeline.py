"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage reads the full output of the previous one. Per-document filters run first to reduce the data shuffled
during deduplication. The four filters only drop rows and preserve every input column, regardless of its name.
Text is never truncated, and empty input produces empty output at every stage.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from seatledger.llm import decontamination, language, near_duplicates, packing, quality
from seatledger.llm.queries import HELD_OUT, read_table
from seatledger.runtime import (
    configure_session,
    releasing_scratch,
    new_scoped_scratch_path,
)


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail any quality rule, including null or empty text. Duplicate rows get the same result."""
    return quality.filter_by_quality(docs)


def filter_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language classifier on the documents' labels and keep those with at least 50% of words in one language.

    Classification uses only the text, so a document with a null or incorrect label can pass. Documents with no
    letters or in an unseen script are dropped. Ties are broken by language name, and duplicate rows get the same
    result. If no document is labeled, there is no training data and all rows are kept.
    """
    return language.filter_by_language(
        docs, language.train_language_model(docs.filter(f"NOT {HELD_OUT}"))
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the lowest ``doc_id`` (nulls last). Null text is treated as empty."""
    configure_session(spark)
    return near_duplicates.drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which 5% or more of the text overlaps the benchmark.

    Benchmark items can be any length. Null and empty texts are kept, and duplicate rows get the same result.
    """
    return decontamination.remove_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and chunk each document, then assign the chunks and their token IDs to sequences.

    Null text encodes to just the end token. Duplicate rows are packed separately, and chunks of equal length may
    swap positions.
    """
    configure_session(spark)
    return packing.pack_chunks(packing.chunk_documents(docs)).selectExpr(
        "doc_id",
        "piece",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("language_id", filter_language),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the chunks with their sequence positions.

    Each stage's output is materialized to shared storage and read back, so losing an executor only recomputes tasks
    from one stage. A stage's scratch tables are deleted as soon as its output is written.
    """
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = new_scoped_scratch_path(spark, name)
        with releasing_scratch(spark):
            result = stage(spark, docs, sf_dir)
            result.write.parquet(path)
        docs = spark.read.schema(result.schema).parquet(path)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Clean a corpus and write it as packed training sequences."
    )
    parser.add_argument(
        "--data",
        required=True,
        help="folder of documents.parquet and benchmark.parquet",
    )
    parser.add_argument("--output", required=True, help="new folder for the sequences")
    args = parser.parse_args()
    spark = SparkSession.builder.appName("corpus-pipeline").getOrCreate()
    with releasing_scratch(spark):
        packing.assemble_sequences(run(spark, args.data)).write.parquet(args.output)


if __name__ == "__main__":
    main()

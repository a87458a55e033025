"""The command line of the text operators: ``python -m seatledger.llm --help``."""

from __future__ import annotations

import argparse
import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from seatledger.llm import chat, manifest, mixing, queries, verification
from seatledger.llm.packing import assemble_sequences, chunk_documents, pack_chunks
from seatledger.llm.sharding import assign_shards, with_size, write_shards
from seatledger.llm.token_store import write_token_store
from seatledger.runtime import materialize, releasing_scratch

REPORTS = {
    "urls": queries.url_verdicts,
    "licenses": queries.document_licenses,
    "languages": queries.document_languages,
    "quality": queries.document_quality,
    "overlap": queries.benchmark_overlap,
    "duplicates": queries.duplicate_classes,
    "spellings": queries.spelling_groups,
    "manifest": queries.dataset_manifest,
}
OTHER_JOBS = ("verify", "chat", "tokens", "sequences", "shards", "mix")


def main(argv: Sequence[str] | None = None) -> int:
    parser = argparse.ArgumentParser(
        prog="seatledger.llm",
        description="Judge a corpus, or write it as training data.",
    )
    parser.add_argument("job", choices=[*REPORTS, *OTHER_JOBS])
    parser.add_argument("--data", required=True, help="folder of the corpus tables")
    parser.add_argument("--output", required=True, help="new folder for the result")
    parser.add_argument(
        "--shards",
        type=int,
        default=queries.SHARDS,
        help="how many the job 'shards' cuts",
    )
    parser.add_argument(
        "--manifest",
        help="output of the job 'manifest' that 'verify' holds the documents to",
    )
    parser.add_argument(
        "--root",
        help="root that 'verify' trusts; by default the one that the manifest states",
    )
    parser.add_argument(
        "--weights",
        help="CSV file of source and weight, with a header, for the job 'mix'",
    )
    parser.add_argument(
        "--budget",
        type=int,
        help="words in the mix; by default as many as in the corpus",
    )
    args = parser.parse_args(argv)
    for job, option in (("verify", "manifest"), ("mix", "weights")):
        if args.job == job and not getattr(args, option):
            parser.error(f"the job '{job}' needs --{option}")

    spark = SparkSession.builder.appName(f"seatledger-{args.job}").getOrCreate()
    with releasing_scratch(spark):
        if args.job in REPORTS:
            REPORTS[args.job](spark, args.data).write.parquet(args.output)
            return 0
        df = queries.read_table(
            spark, args.data, "conversations" if args.job == "chat" else "documents"
        )
        match args.job:
            case "chat":
                chat.expand_replies(df).write.parquet(args.output)
            case "tokens":
                write_token_store(df, args.output)
            case "sequences":
                assemble_sequences(pack_chunks(chunk_documents(df))).write.parquet(
                    args.output
                )
            case "shards":
                write_shards(assign_shards(with_size(df), args.shards), args.output)
            case "verify":
                return _verify_copy(
                    df, spark.read.parquet(args.manifest), args.root, args.output
                )
            case "mix":
                weights = spark.read.csv(
                    args.weights,
                    "source string, weight double",
                    header=True,
                    mode="FAILFAST",
                )
                _build_mix(df, weights, args.budget).write.parquet(args.output)
    return 0


def _verify_copy(
    documents: DataFrame, entries: DataFrame, merkle_root: str | None, output_path: str
) -> int:
    """Check the manifest's Merkle root and, if it matches, write each ID's status. Return 0 only if all verify."""
    if merkle_root is None:
        [merkle_root] = entries.selectExpr("max(root)").first()
    if not verification.matches_merkle_root(entries, merkle_root):
        print(
            f"the manifest's leaves do not give the root {merkle_root}", file=sys.stderr
        )
        return 1
    verification.compare_copy_to_manifest(
        entries, manifest.compute_leaves(documents)
    ).write.parquet(output_path)
    return (
        0
        if documents.sparkSession.read.parquet(output_path)
        .filter("NOT verified")
        .isEmpty()
        else 1
    )


def _build_mix(
    documents: DataFrame, weights: DataFrame, budget: int | None
) -> DataFrame:
    scored_documents = mixing.with_size_and_quality(documents)
    metrics = materialize(
        scored_documents.select("doc_id", "source", "size", "quality"), "measured"
    )
    return mixing.explode_copies(
        mixing.apply_mix(scored_documents, mixing.plan_mix(metrics, weights, budget))
    )


if __name__ == "__main__":
    sys.exit(main())

"""Queries that run each operator with its production settings on a full table in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, expr

from seatledger.llm import (
    chat,
    decontamination,
    language,
    licenses,
    manifest,
    mixing,
    near_duplicates,
    packing,
    quality,
    sharding,
    spelling,
    url_filter,
)
from seatledger.llm.token_store import TokenStore, write_token_store
from seatledger.llm.url_filter import SiteRule
from seatledger.runtime import materialize, configure_session, new_scratch_path

SITE_RULES = (
    SiteRule("allow", "com", "/"),
    SiteRule("block", "example.com", "/en/"),
    SiteRule("allow", "www.example.com", "/en/"),
    SiteRule("block", "net", "/es/"),
    SiteRule("block", "net", "/fr/"),
)
# Hold out a quarter of the documents from language model training so that its accuracy can be measured.
HELD_OUT = "coalesce(crc32(CAST(doc_id AS STRING)) % 4 = 2, false)"
SHARDS = 8
# Weights assigned round-robin to the sources, in order.
WEIGHT_CYCLE = (1, 2, 3)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return configure_session(spark).read.parquet(f"{data_dir}/{name}.parquet")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked by the site rules, falling back to the terms in its URL."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return (
        url_filter.classify_urls(pages, SITE_RULES)
        .drop("url")
        .withColumn("terms", array_join("terms", ","))
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's best-matching license, if any, and all licenses detected in it."""
    scanned = licenses.scan_licenses(read_table(spark, data_dir, "documents"))
    return scanned.selectExpr(
        "doc_id", "license", "dice", "array_join(licenses.license, ',') AS all_licenses"
    )


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a token store, then fetch each by key and return its offset, length and checksum."""
    documents = read_table(spark, data_dir, "documents")
    store = write_token_store(documents, new_scratch_path(spark, "token-store"))
    fetched = TokenStore.open(store.folder).read(documents)
    return fetched.selectExpr("doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the training sequences and the checksum of its token ids."""
    chunks = packing.chunk_documents(read_table(spark, data_dir, "documents"))
    return packing.pack_chunks(
        chunks.selectExpr("* EXCEPT (ids)", "crc32(ids) AS ids_crc32")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the held-out documents."""
    documents = read_table(spark, data_dir, "documents")
    model = language.train_language_model(documents.filter(f"NOT {HELD_OUT}"))
    return language.identify_languages(documents, model).selectExpr(
        "doc_id",
        f"{HELD_OUT} AS held_out",
        "lang_pred",
        "score",
        "greatest(size(spans) - 1, 0) AS n_switches",
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic counts, whether it is too short or repetitive, and whether it passes all rules."""
    measures = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    evaluated = quality.evaluate_quality(
        read_table(spark, data_dir, "documents"), report=measures
    )
    base_failed = f"n_words < {quality.TOO_SHORT.least} OR n_repeat_words > {quality.REPETITIVE.most} * n_words"
    return evaluated.selectExpr(
        "doc_id", *measures, f"{base_failed} AS base_failed", "kept"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's benchmark overlap, the items it matches, and whether it is contaminated."""
    documents, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    contamination = decontamination.find_contamination(documents, benchmark)
    return contamination.withColumn(
        "items", expr("sort_array(array_distinct(matches.item_id))")
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "CAST(size(items) AS BIGINT) AS n_items",
        "sha2(array_join(items, ','), 256) AS items_sha256",
        "contaminated",
        "longest_match",
    )


def duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster of exact and near duplicates, and whether it is the representative to keep."""
    clustered = near_duplicates.assign_near_duplicate_classes(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return clustered.selectExpr(
        "doc_id", "class_id", "class_size", "doc_id = class_id AS kept"
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot. Shards are balanced by bytes, so assignments can shift with the data."""
    sized = sharding.with_size(read_table(spark, data_dir, "documents")).select(
        "doc_id", "size", "text_crc32"
    )
    return sharding.assign_shards(materialize(sized, "sizes"), SHARDS).selectExpr(
        *sized.columns,
        "'bytes' AS law",
        "shard",
        "slot",
        "CAST(NULL AS INT) AS grown_shard",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words each document contributes to a corpus-sized mix, with at most three epochs per source."""
    documents = read_table(spark, data_dir, "documents").select(
        "doc_id", "source", "text"
    )
    doc_stats = materialize(
        mixing.with_size_and_quality(documents).drop("text"), "measured"
    )
    plan = mixing.plan_mix(
        doc_stats, mixing.assign_cyclic_weights(doc_stats, WEIGHT_CYCLE)
    )
    return mixing.apply_mix(doc_stats, plan).select(
        "doc_id", "size", "source_size", "target", "taken", "copies"
    )


def spelling_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each frequent word in the documents to the more common spelling it is a variant of, if any."""
    occurrences = spelling.explode_words(read_table(spark, data_dir, "documents"))
    return spelling.group_variants(spelling.count_words(occurrences))


def dataset_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's leaf hash and its inclusion proof against the table's Merkle root."""
    return manifest.build_manifest(
        manifest.compute_leaves(read_table(spark, data_dir, "documents"))
    ).entries


def audit_corpus_copy(documents: DataFrame, corpus_copy: DataFrame) -> DataFrame:
    """Build the documents' manifest and verify each row of a copy against the Merkle proof for its document id."""
    leaves = manifest.with_received_leaf(
        manifest.compute_leaves(documents), manifest.compute_leaves(corpus_copy)
    )
    proof_digest = manifest.siblings_digest().alias("proof_sha256")
    results = manifest.verify_proofs(manifest.build_manifest(leaves).entries)
    return results.select(
        "doc_id", "leaf", "subroot", "root", proof_digest, "folded_root", "verified"
    )


def chat_round_trip(conversations: DataFrame) -> DataFrame:
    """Expand conversations into training examples, then summarize each conversation as read back from them."""
    return chat.summarize_examples(
        chat.expand_replies(conversations, train_turn_end=False, keep_unanswered=True)
    )

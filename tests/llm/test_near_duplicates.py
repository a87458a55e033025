"""Test near-duplicate clustering against a brute-force all-pairs comparison."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import numpy as np
import pytest

from seatledger.llm.arrays import mix64
from seatledger.llm.components import connected_components
from seatledger.llm.darts import WeightedShingles, compute_dart_minhash
from seatledger.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    assign_near_duplicate_classes,
)
from seatledger.llm.queries import duplicate_classes
from seatledger.operators.relational import create_local_table
from tests.llm.corpus import (
    assert_input_preserved,
    make_documents,
    tokenize_words,
    make_edge_case_documents,
    generate_text,
    make_documents_from_rows,
    read_parquet_rows,
)
from tests.rows import collect_by_key
from tests.test_scale import configured, get_physical_plan


def reference_connected_components(nodes, edges) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def cluster_brute_force(texts: dict[int, str | None]) -> dict[int, int]:
    weights, inverted_index = {}, defaultdict(list)
    for doc_id, text in texts.items():
        words = tokenize_words(text) or [text or ""]
        shingle_counts = Counter(
            tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
        )
        weights[doc_id] = {
            shingle: 1 + math.log(count) for shingle, count in shingle_counts.items()
        }
        for shingle in shingle_counts:
            inverted_index[shingle].append(doc_id)
    overlaps = Counter()
    totals = {
        doc_id: sum(doc_weights.values()) for doc_id, doc_weights in weights.items()
    }
    for shingle, doc_ids in inverted_index.items():
        for left, right in combinations(doc_ids, 2):
            overlaps[left, right] += min(
                weights[left][shingle], weights[right][shingle]
            )
    edges = (
        pair
        for pair, overlap in overlaps.items()
        if overlap / (totals[pair[0]] + totals[pair[1]] - overlap) >= 0.8 - 1e-12
    )
    return reference_connected_components(texts, edges)


def apply_random_edits(text: str, n_edits: int, rng: random.Random) -> str:
    words = text.split()
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"w{rng.getrandbits(40)}"
    return " ".join(words)


@pytest.mark.parametrize("size", [1, 3, 200, 30_000])
def test_minhash_collision_rate_approximates_weighted_jaccard(size):
    rng = np.random.default_rng(size)
    hashes = mix64(np.arange(size, dtype=np.uint64))
    weights_a = rng.uniform(1, 3, size)
    weights_b = rng.uniform(1, 6, size)
    signature_a, signature_b = (
        compute_dart_minhash(WeightedShingles(hashes, weights), 8000)
        for weights in (weights_a, weights_b)
    )
    jaccard = (
        np.minimum(weights_a, weights_b).sum() / np.maximum(weights_a, weights_b).sum()
    )
    assert np.mean(signature_a == signature_b) == pytest.approx(jaccard, abs=0.02)


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(5)
    edges = [
        *pairwise(rng.sample(range(300), 300)),
        *((999, leaf) for leaf in range(400, 700)),
    ]
    edges += [tuple(rng.sample(range(1000, 1400), 2)) for _ in range(200)] * 2
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert (
        collect_by_key(
            connected_components(
                create_local_table(spark, edges, "node long, peer long")
            ),
            "node",
            "root",
        )
        == expected
    )


@pytest.mark.parametrize(
    "similarity",
    [SimilarityConfig(), SimilarityConfig(block_bytes=6000, broadcast_rows=0)],
)
def test_variants_chains_and_shared_passages_match_brute_force_across_block_sizes(
    spark, similarity
):
    rng = random.Random(6)
    chain = [generate_text(1, 120)]
    for _ in range(25):
        chain.append(apply_random_edits(chain[-1], 2, rng))
    variants = [
        apply_random_edits(generate_text(2, 120), rng.randint(0, 4), rng)
        for _ in range(150)
    ]
    shared_prefix_texts = [
        f"{generate_text(3, 100)} {generate_text(100 + seed, rng.randint(10, 60))}"
        for seed in range(100)
    ]
    texts = (
        chain
        + variants
        + shared_prefix_texts
        + [
            apply_random_edits(text, 1, rng)
            for text in variants[:20] + shared_prefix_texts[:20]
        ]
    )
    rng.shuffle(texts)
    expected = cluster_brute_force(dict(enumerate(texts)))
    class_sizes = Counter(expected.values())
    classes = collect_by_key(
        assign_near_duplicate_classes(make_documents(spark, texts), similarity),
        "doc_id",
        "class_id class_size",
    )
    assert classes == {
        doc_id: (class_id, class_sizes[class_id])
        for doc_id, class_id in expected.items()
    }


@pytest.mark.parametrize("crowd", ["template", "edits"])
def test_below_threshold_candidates_avoid_all_pairs_comparison(spark, crowd):
    rng = random.Random(8)
    comparison_count = spark.sparkContext.accumulator(0)

    class CountingSimilarityConfig(SimilarityConfig):
        def are_similar(self, texts):
            comparison_count.add(len(texts))
            return SimilarityConfig.are_similar(self, texts)

    if crowd == "template":
        texts = [
            f"{generate_text(4, 80)} {apply_random_edits(generate_text(5, 16), 16, rng)}"
            for _ in range(300)
        ]
    else:
        texts = [
            generate_text(4, 96),
            *(
                apply_random_edits(generate_text(4, 96), rng.choice([1, 6]), rng)
                for _ in range(300)
            ),
        ]
    texts += [f"{text} again" for text in texts[-3:]]
    expected = cluster_brute_force(dict(enumerate(texts)))
    classes = assign_near_duplicate_classes(
        make_documents(spark, texts), CountingSimilarityConfig(block_bytes=8000)
    )
    assert collect_by_key(classes, "doc_id", "class_id") == expected
    assert len(texts) / 2 < comparison_count.value < 5 * len(texts)


def test_total_comparisons_scale_near_linearly_on_templated_pages(spark):
    def count_comparisons(n_pages: int) -> int:
        comparison_count = spark.sparkContext.accumulator(0)

        def wrap_with_counter(predicate):
            return lambda member, candidates: comparison_count.add(
                len(candidates)
            ) or predicate(member, candidates)

        class CountingSimilarityConfig(SimilarityConfig):
            def may_be_similar(self, sketches):
                return wrap_with_counter(
                    SimilarityConfig.may_be_similar(self, sketches)
                )

            def are_similar(self, texts):
                return wrap_with_counter(SimilarityConfig.are_similar(self, texts))

        texts = [
            f"{generate_text(4, 72)} {generate_text(100 + page, 28, 'south')}"
            for page in range(n_pages)
        ]
        near_duplicates = [f"{text} again" for text in texts[: n_pages // 2]]
        classes = assign_near_duplicate_classes(
            make_documents(spark, texts + near_duplicates),
            CountingSimilarityConfig(block_bytes=8000),
        )
        assert collect_by_key(classes, "doc_id", "class_id") == {
            doc_id: doc_id % n_pages for doc_id in range(n_pages * 3 // 2)
        }
        return comparison_count.value

    assert count_comparisons(3000) < 2.3 * count_comparisons(1500)


def test_threshold_is_inclusive_and_short_texts_require_identical_words(spark):
    words = generate_text(7, 104).split()
    texts = [
        " ".join(words),
        " ".join(words[:84]),
        " ".join(words[21:]),
        "Hi, there",
        "hi there!",
        "hi",
        "?",
        "!",
        "?",
    ]
    classes = collect_by_key(
        assign_near_duplicate_classes(make_documents(spark, texts)),
        "doc_id",
        "class_id",
    )
    assert [classes[doc_id] for doc_id in range(9)] == [0, 0, 2, 3, 3, 5, 6, 7, 6]


def test_handles_edge_case_rows_and_empty_table(spark):
    documents = make_edge_case_documents(spark, "class_id", "copies")
    result = assign_near_duplicate_classes(documents).toArrow()
    assert_input_preserved(result)
    classes = Counter(
        zip(
            *(result[name].to_pylist() for name in ("doc_id", "class_id", "class_size"))
        )
    )
    singletons = [(3, 3, 1), (4, 4, 1), (6, 6, 1), (6, 6, 1), (None, None, 1)]
    assert classes == Counter([(1, 1, 2), (2, 1, 2), (5, 5, 2), (5, 5, 2), *singletons])
    deduplicated = drop_near_duplicates(documents).toArrow()
    assert_input_preserved(deduplicated, 7)
    assert deduplicated.column_names == documents.columns
    assert Counter(deduplicated["doc_id"].to_pylist()) == Counter(
        [1, 3, 4, 5, 6, 6, None]
    )
    assert drop_near_duplicates(make_documents_from_rows(spark, [])).count() == 0


def test_keeps_one_row_per_class_with_duplicate_or_null_ids(spark):
    rows = [
        (None, generate_text(1)),
        (None, generate_text(1) + " x"),
        (3, generate_text(2)),
        (3, generate_text(2) + " x"),
        (None, generate_text(2)),
    ]
    assert Counter(
        row.doc_id
        for row in drop_near_duplicates(make_documents_from_rows(spark, rows)).collect()
    ) == {None: 1, 3: 1}


def test_deduplication_without_broadcast_shuffles_corpus_once(spark, corpus_data):
    corpus = spark.read.parquet(f"{corpus_data}/documents.parquet")
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        deduplicated = drop_near_duplicates(corpus, SimilarityConfig(broadcast_rows=0))
        retained_ids = sorted(row.doc_id for row in deduplicated.collect())
    assert retained_ids == sorted(
        set(cluster_brute_force(collect_by_key(corpus, "doc_id", "text")).values())
    )
    assert (
        get_physical_plan(deduplicated)
        .partition("== Initial Plan ==")[0]
        .count("FileScan parquet [doc_id")
        == 1
    )


def test_sample_corpus_matches_brute_force(spark, corpus_data):
    expected = cluster_brute_force(
        {
            row["doc_id"]: row["text"]
            for row in read_parquet_rows(corpus_data, "documents")
        }
    )
    assert (
        collect_by_key(duplicate_classes(spark, corpus_data), "doc_id", "class_id")
        == expected
    )

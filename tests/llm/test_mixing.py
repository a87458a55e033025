"""Test source mixing against iterative budget reallocation and a per-source sort in pure Python."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from seatledger.llm import mixing
from seatledger.llm.mixing import (
    apply_mix,
    assign_cyclic_weights,
    plan_mix,
    explode_copies,
    with_size_and_quality,
)
from seatledger.llm.queries import source_mix
from seatledger.operators.relational import create_local_table
from tests.llm.corpus import (
    assert_input_preserved,
    make_edge_case_documents,
    generate_text,
    make_documents_from_rows,
    read_parquet_rows,
)
from tests.rows import fetch, collect_by_key

DOC_METRICS_SCHEMA = "doc_id long, source string, size long, quality double"


def make_weights(spark, weights: dict):
    return create_local_table(spark, weights.items(), "source string, weight double")


def reference_allocate_budget(
    sizes: dict, weights: dict, budget: float, max_epochs: float = 3
) -> dict:
    targets, uncapped = dict.fromkeys(sizes, 0.0), {
        source for source in sizes if weights.get(source, 0) > 0
    }
    while uncapped:
        remaining = budget - sum(targets[source] for source in sizes.keys() - uncapped)
        targets |= {
            source: remaining * weights[source] / sum(map(weights.get, uncapped))
            for source in uncapped
        }
        over_cap = {
            source
            for source in uncapped
            if targets[source] > max_epochs * sizes[source]
        }
        if not over_cap:
            break
        targets |= {source: max_epochs * sizes[source] for source in over_cap}
        uncapped -= over_cap
    return targets


@pytest.mark.parametrize("budget", [None, 0, 90_000, 10**9])
def test_source_targets_match_iterative_reallocation(spark, budget, many_partitions):
    rng = random.Random(1)
    sizes = {f"s{i}": int(10 ** rng.uniform(0, 4)) for i in range(40)} | {
        None: 900,
        "empty": 0,
        "off": 5,
    }
    weights = {source: rng.choice([0.25, 1, 7]) for source in sizes} | {
        "off": 0,
        "absent": 9,
    }
    del weights["s3"]
    documents = create_local_table(
        spark,
        [(0, source, size, 1.0) for source, size in sizes.items()],
        DOC_METRICS_SCHEMA,
    )
    targets = collect_by_key(
        mixing.compute_source_targets(documents, make_weights(spark, weights), budget),
        "source",
        "target",
    )
    assert targets == pytest.approx(
        reference_allocate_budget(
            sizes, weights, sum(sizes.values()) if budget is None else budget
        )
    )


def test_takes_full_epochs_then_fills_remainder_by_lowest_sampling_key(
    spark, many_partitions
):
    rng = random.Random(2)
    sources = rng.choices(["hot", "b", "c", None], [20, 6, 3, 1], k=1500)
    rows = [
        (n, source, rng.randrange(400), rng.random())
        for n, source in enumerate(sources)
    ]
    documents = create_local_table(spark, rows, DOC_METRICS_SCHEMA)
    plan = plan_mix(
        documents.repartition(5), make_weights(spark, dict.fromkeys(sources, 1)), seed=4
    )
    mixed = fetch(
        apply_mix(
            documents.selectExpr("*", "4L AS seed", f"{mixing._sampling_key()} AS key"),
            plan,
        )
    )
    for source in set(sources):
        source_rows = sorted(
            (row for row in mixed if row.source == source and row.size),
            key=lambda row: row.key,
        )
        epochs, remaining = divmod(
            source_rows[0].target, sum(row.size for row in source_rows)
        )
        for row in source_rows:
            assert row.copies == epochs + (row.size / 2 <= remaining)
            remaining -= row.size
    assert {row.copies for row in mixed} == {0, 1, 2, 3}
    copy_counts = Counter(
        row.doc_id
        for row in fetch(explode_copies(apply_mix(documents.repartition(2), plan)))
    )
    assert copy_counts == {row.doc_id: row.copies for row in mixed if row.copies}


def test_small_sample_selects_documents_in_proportion_to_quality(spark):
    quality_expr = "get(array(NULL, 1D, 4D), int(id % 3)) AS quality"
    documents = spark.range(90_000).selectExpr(
        "id AS doc_id", "'a' AS source", "1L AS size", quality_expr
    )
    mixed = apply_mix(
        documents, plan_mix(documents, make_weights(spark, {"a": 1}), budget=2500)
    )
    taken_by_quality = collect_by_key(
        mixed.groupBy("quality").sum("taken"), "quality", "sum(taken)"
    )
    assert taken_by_quality == {
        None: 0,
        1: pytest.approx(510, abs=70),
        4: pytest.approx(1990, abs=70),
    }
    assert sum(taken_by_quality.values()) == 2500


@pytest.mark.parametrize(
    ("budget", "taken"), [(100, 0), (499, 0), (500, 1000), (1100, 1000)]
)
def test_duplicate_rows_are_sampled_only_if_half_fit_budget(spark, budget, taken):
    documents = create_local_table(spark, [(7, "a", 10, 1.0)] * 100, DOC_METRICS_SCHEMA)
    mixed = apply_mix(
        documents, plan_mix(documents, make_weights(spark, {"a": 1}), budget)
    )
    assert mixed.selectExpr("sum(taken)").first() == (taken,)


def test_infinite_quality_is_sampled_first_and_meets_target(spark):
    documents = create_local_table(
        spark,
        [(n, "a", 1, float("inf") if n < 500 else 1.0) for n in range(1000)],
        DOC_METRICS_SCHEMA,
    )
    mixed = apply_mix(
        documents, plan_mix(documents, make_weights(spark, {"a": 1}), budget=100)
    )
    assert collect_by_key(
        mixed.groupBy("quality").sum("taken"), "quality", "sum(taken)"
    ) == {float("inf"): 100, 1: 0}


def test_non_alphabetic_words_and_repetition_lower_quality(spark):
    rows = enumerate(
        [
            generate_text(1),
            generate_text(1, 40) + " 12 %%" * 20,
            "buy it now " * 30,
            None,
        ]
    )
    actual = collect_by_key(
        with_size_and_quality(make_documents_from_rows(spark, rows)),
        "doc_id",
        "size quality",
    )
    assert actual == {0: (80, 1), 1: (80, 0.25), 2: (90, 0), 3: (0, 0)}


def test_handles_edge_case_rows_and_empty_table(spark):
    documents = make_edge_case_documents(
        spark, "size", "taken", "seed", "stratum"
    ).selectExpr("*", "'a' AS source")
    documents = with_size_and_quality(documents)
    weights = assign_cyclic_weights(documents, [1])
    result = (
        apply_mix(documents, plan_mix(documents, weights, budget=100_000))
        .orderBy("doc_id")
        .toArrow()
    )
    assert_input_preserved(result)
    assert result["size"].to_pylist() == [80, 0, 0, 0, 60_000, 80, 80, 80, 80]
    _, *blank_taken, long_taken, original_taken, duplicate_taken, _, _ = result[
        "taken"
    ].to_pylist()
    assert (
        blank_taken == [0, 0, 0]
        and long_taken == 120_000
        and original_taken == duplicate_taken
    )
    assert (
        apply_mix(documents.limit(0), plan_mix(documents.limit(0), weights)).count()
        == 0
    )


def test_sample_corpus_mix_meets_targets_and_is_deterministic(spark, corpus_data):
    rows = read_parquet_rows(corpus_data, "documents")
    sizes = defaultdict(dict)
    for row in rows:
        sizes[row["source"]][row["doc_id"]] = len(
            re.findall(r"[^\x20\x09-\x0D]+", row["text"] or "")
        )
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    totals = {source: sum(sizes[source].values()) for source in sorted_sources}
    targets = reference_allocate_budget(
        totals,
        {source: i % 3 + 1 for i, source in enumerate(sorted_sources)},
        sum(totals.values()),
    )
    result = collect_by_key(
        source_mix(spark, corpus_data), "doc_id", "size source_size target taken"
    )
    assert len(result) == len(rows)
    for source, doc_sizes in sizes.items():
        for doc_id, size in doc_sizes.items():
            assert result[doc_id][:3] == (
                size,
                totals[source],
                pytest.approx(targets[source]),
            )
            assert result[doc_id][3] in (0, size, 2 * size, 3 * size)
        assert (
            abs(sum(result[doc_id][3] for doc_id in doc_sizes) - targets[source])
            <= max(doc_sizes.values()) / 2
        )
    assert (
        collect_by_key(
            source_mix(spark, corpus_data), "doc_id", "size source_size target taken"
        )
        == result
    )

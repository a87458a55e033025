"""Test the quality filter cascade on synthetic clean and low-quality texts."""

from __future__ import annotations

import re
from collections import Counter

import pyarrow as pa
import pytest

from seatledger.llm import quality
from seatledger.llm.measures import TextMeasures
from seatledger.llm.quality import (
    RULES,
    RuleEstimate,
    QualityRule,
    apply_cascade,
    order_cascade,
    estimate_rules,
    evaluate_quality,
)
from seatledger.llm.queries import document_quality
from tests.expected import assert_same_rows
from tests.llm.corpus import (
    assert_input_preserved,
    make_documents,
    make_edge_case_documents,
    generate_text,
    run_documents_sql,
    read_parquet_rows,
)
from tests.rows import collect_by_key

RULES_WITH_ABUSE = (*RULES, quality.ABUSIVE)
LOW_QUALITY_TEXTS = {
    "too_short": generate_text(1, 49),
    "repetitive": f"{generate_text(2, 30)} " * 3,
    "repeated_lines": "".join(
        f"{generate_text(seed, 40)}\nhome\nhome\n" for seed in range(3)
    ),
    "symbols": generate_text(3).replace(" ", "# "),
    "odd_word_length": generate_text(4).replace(" ", "abcdefghij "),
    "few_letters": " ".join(
        f"{word} {1000 + i}" for i, word in enumerate(generate_text(5).split())
    ),
    "shouting": generate_text(6).upper(),
    "teasers": "".join(f"{generate_text(seed, 10)}...\n" for seed in range(8)),
    "abusive": f"Idiot! {generate_text(7)} you moron.",
    None: generate_text(8, 50),
}


@pytest.mark.parametrize("rules", [RULES_WITH_ABUSE, RULES_WITH_ABUSE[::-1]])
def test_each_rule_rejects_its_target_text_regardless_of_order(spark, rules):
    actual = collect_by_key(
        apply_cascade(make_documents(spark, LOW_QUALITY_TEXTS.values(), 1), rules),
        "text",
        "rejected_by kept",
    )
    assert actual == {
        text: (rule, rule is None) for rule, text in LOW_QUALITY_TEXTS.items()
    }


def test_abuse_rule_allows_occasional_flagged_words(spark):
    texts = [
        f"{generate_text(1)} trash",
        f"stupid {generate_text(2, 3000)} clown, clown",
    ]
    assert (
        apply_cascade(make_documents(spark, texts), RULES_WITH_ABUSE)
        .filter("kept")
        .count()
        == 2
    )


def test_default_rules_allow_benign_use_of_flagged_words(spark):
    notice = f"Put your trash out by seven. {generate_text(1)} Trash left later is collected on Friday."
    assert evaluate_quality(make_documents(spark, [notice])).first().kept


def test_text_metrics_match_hand_computed_values():
    metrics = TextMeasures.of(
        pa.array(["a b c x a b c\n \n \né|\né|\né| ", "a a a a", "a b"])
    )
    metric_names = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_lines",
        "n_dup_lines",
        "n_repeat_words",
    )
    metrics_by_text = list(zip(*(metrics[name] for name in metric_names)))
    assert metrics_by_text == [
        (10, 13, 3, 4, 1, 6),
        (4, 4, 0, 1, 0, 4),
        (2, 2, 0, 1, 0, 0),
    ]


def test_cascade_short_circuits_on_rejection(spark):
    class MinLengthAssertingRule(QualityRule):
        def rejects(self, metrics):
            assert (metrics["n_words"] >= 50).all()
            return super().rejects(metrics)

    rules = [RULES[0], MinLengthAssertingRule("later", "n_symbols", most=0)]
    assert (
        apply_cascade(
            make_documents(spark, ["short", generate_text(1), None], 1), rules
        )
        .filter("kept")
        .count()
        == 1
    )


def test_rules_are_ordered_by_rejection_rate_per_unit_cost(spark):
    expensive, cheap, cheap_noop, expensive_noop = RULES[:4]
    estimates = [
        RuleEstimate(expensive_noop, 0, 2),
        RuleEstimate(expensive, 0.9, 10),
        RuleEstimate(cheap_noop, 0, 1),
        RuleEstimate(cheap, 0.1, 1),
    ]
    assert order_cascade(estimates) == [cheap, expensive, cheap_noop, expensive_noop]
    measured = estimate_rules(
        make_documents(
            spark, [generate_text(seed, 40 if seed % 4 else 60) for seed in range(200)]
        )
    )
    assert measured[0].rejection == 0.75 and all(
        estimate.cost > 0 for estimate in measured
    )
    assert order_cascade(measured[::-1])[0].name == "too_short"


def test_handles_edge_case_rows_and_empty_table(spark):
    documents = make_edge_case_documents(spark, "kept", "n_words")
    result = evaluate_quality(documents, report=["n_words"]).toArrow()
    assert_input_preserved(result)
    assert result["n_words"].to_pylist() == [0, 0, 0, 60_000, 80, 80, 80, 80, 80]
    assert result["kept"].to_pylist() == [False] * 3 + [True] * 6
    assert evaluate_quality(documents.filter("doc_id < 0")).count() == 0


def reference_quality_metrics(text: str) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_words = len(words)
    word_chars = sum(map(len, words))
    n_dup_lines = len(lines) - len(set(lines))
    n_symbols, base_failed = (
        len(re.findall("[#*$%&|<>]", text)),
        n_words < 50 or 2 * n_repeat_words > n_words,
    )
    checks = [
        2 * n_dup_lines <= len(lines),
        10 * n_symbols <= n_words,
        3 * n_words <= word_chars <= 12 * n_words,
        10 * sum(any(map(str.isalpha, word)) for word in words) >= 7 * n_words,
        2 * sum(map(str.isupper, words)) <= n_words,
        2 * sum(line.rstrip().endswith(("...", "…")) for line in lines) <= len(lines),
    ]
    return (
        n_words,
        word_chars,
        n_symbols,
        n_dup_lines,
        n_repeat_words,
        base_failed,
        not base_failed and all(checks),
    )


def test_sample_corpus_matches_python_reference(spark, corpus_data):
    columns = "n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed kept"
    expected = {
        row["doc_id"]: reference_quality_metrics(row["text"] or "")
        for row in read_parquet_rows(corpus_data, "documents")
    }
    assert (
        collect_by_key(document_quality(spark, corpus_data), "doc_id", columns)
        == expected
    )


def test_sample_corpus_matches_sql_reference(spark, corpus_data):
    assert_same_rows(
        document_quality(spark, corpus_data).toArrow(),
        run_documents_sql("document_quality", corpus_data),
    )

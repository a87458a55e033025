"""Heuristic quality rules, applied as a cascade that skips the remaining rules once a text is rejected."""

from __future__ import annotations

import time
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from seatledger.llm.measures import MEASURES, TextMeasures
from seatledger.llm.tasks import (
    prepare_tasks,
    slice_by_bytes,
    with_text_columns,
    wrap_rows,
)
from seatledger.operators.relational import aggregate


@dataclass(frozen=True)
class QualityRule:
    """Rejects a text whose ``measure``, or its ratio to the ``per`` measure if given, is out of bounds.

    ``tolerated`` is added to the upper bound after scaling, so that a single word does not reject a short text.
    """

    name: str
    measure: str
    per: str | None = None
    least: float | None = None
    most: float | None = None
    tolerated: int = 0

    def __post_init__(self):
        if unknown := {self.measure, self.per or self.measure} - MEASURES.keys():
            raise ValueError(
                f"rule {self.name} uses unknown measures: {sorted(unknown)}"
            )

    def rejects(self, measures: TextMeasures) -> np.ndarray:
        values = measures[self.measure]
        scale = measures[self.per] if self.per else 1
        rejected = np.zeros(len(values), bool)
        if self.least is not None:
            rejected |= values < self.least * scale
        if self.most is not None:
            rejected |= values > self.most * scale + self.tolerated
        return rejected


TOO_SHORT = QualityRule("too_short", "n_words", least=50)
REPETITIVE = QualityRule("repetitive", "n_repeat_words", per="n_words", most=0.5)
RULES = (
    TOO_SHORT,
    REPETITIVE,
    QualityRule("repeated_lines", "n_dup_lines", per="n_lines", most=0.5),
    QualityRule("symbols", "n_symbols", per="n_words", most=0.1),
    QualityRule("odd_word_length", "word_chars", per="n_words", least=3, most=12),
    QualityRule("few_letters", "n_letter_words", per="n_words", least=0.7),
    QualityRule("shouting", "n_capital_words", per="n_words", most=0.5),
    QualityRule("teasers", "n_ellipsis_lines", per="n_lines", most=0.5),
)
# Not enabled by default: a word list gives false positives, such as a notice about trash collection.
ABUSIVE = QualityRule("abusive", "n_insults", per="n_words", most=0.001, tolerated=1)


class RuleEstimate(NamedTuple):
    """A rule's rejection rate and CPU seconds per text, measured in isolation."""

    rule: QualityRule
    rejection: float
    cost: float


def estimate_rules(
    documents: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    precomputed: Sequence[str] = (),
    sample_size: int = 2000,
    text_column: str = "text",
) -> list[RuleEstimate]:
    """Profile each rule on the executors, using a uniform sample of about ``sample_size`` texts.

    Rule costs exclude word splitting, which all rules share, and the ``precomputed`` measures.
    All estimates are zero for empty input.
    """
    prepare_tasks(documents.sparkSession)

    def profile_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_bytes(batch["text"]):
                measures = TextMeasures.of(
                    batch["text"][row_slice].cast(pa.string()), precomputed
                )
                yield pa.RecordBatch.from_pylist(
                    [
                        _profile_rule(idx, rule, measures)
                        for idx, rule in enumerate(rules)
                    ]
                )

    texts = documents.select(
        coalesce(col(text_column).cast("string"), lit("")).alias("text")
    )
    sample = texts.sample(
        fraction=min(1.0, sample_size / max(texts.count(), 1)), seed=0
    )
    profiles = sample.mapInArrow(
        profile_batches, "place long, texts long, rejected long, seconds double"
    )
    averages = aggregate(
        profiles, ["place"], "sum(rejected) / sum(texts)", "sum(seconds) / sum(texts)"
    )
    stats_by_rule = {idx: stats for idx, *stats in averages.collect()} if rules else {}
    return [
        RuleEstimate(rule, *stats_by_rule.get(idx, (0.0, 0.0)))
        for idx, rule in enumerate(rules)
    ]


def order_cascade(estimates: Sequence[RuleEstimate]) -> list[QualityRule]:
    """Sort rules by descending rejections per second, then by cost. This order is optimal for independent rules."""
    ranked = sorted(
        estimates,
        key=lambda estimate: (
            -estimate.rejection / max(estimate.cost, 1e-12),
            estimate.cost,
        ),
    )
    return [estimate.rule for estimate in ranked]


def apply_cascade(
    documents: DataFrame,
    rules: Sequence[QualityRule],
    report: Sequence[str] = (),
    text_column: str = "text",
) -> DataFrame:
    """Apply the rules in the given order, skipping texts that are already rejected. See ``evaluate_quality``."""

    def apply_rules(texts: pa.Array) -> dict:
        remaining = TextMeasures.of(texts, report)
        reported = {name: remaining[name] for name in report}
        row_indices = np.arange(len(texts))
        rejected_by = np.full(len(texts), None, object)
        for rule in rules:
            rejected = rule.rejects(remaining)
            if rejected.any():
                rejected_by[row_indices[rejected]] = rule.name
                row_indices, remaining = row_indices[~rejected], remaining.subset(
                    ~rejected
                )
        return {
            **reported,
            "kept": np.equal(rejected_by, None),
            "rejected_by": rejected_by,
        }

    schema = ", ".join(
        [*(f"{name} long" for name in report), "kept boolean", "rejected_by string"]
    )
    return with_text_columns(documents, text_column, schema, apply_rules)


def evaluate_quality(
    documents: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    report: Sequence[str] = (),
    sample_size: int = 2000,
    text_column: str = "text",
) -> DataFrame:
    """Add ``kept``, ``rejected_by`` and the measures named in ``report``, replacing columns with the same names.

    Sampling affects only the rule order. ``kept`` is true if the full text passes every rule, regardless of order.
    ``rejected_by`` names the first failing rule, so it can vary between runs when a text fails several.
    Reported measures are computed for every text, the others only for texts that reach a rule that needs them.

    A null text is treated as empty, so it has no words and is rejected as too short. Rule bounds are inclusive.
    Rows are evaluated independently, so duplicates are preserved and empty input produces empty output.
    """
    estimates = estimate_rules(documents, rules, report, sample_size, text_column)
    return apply_cascade(documents, order_cascade(estimates), report, text_column)


def filter_by_quality(
    documents: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, unchanged."""
    return (
        evaluate_quality(wrap_rows(documents, text_column), rules)
        .filter("kept")
        .select("row.*")
    )


def _profile_rule(
    rule_idx: int, rule: QualityRule, shared_measures: TextMeasures
) -> dict:
    measures = shared_measures.subset(np.ones(len(shared_measures.texts), bool))
    start_time = time.thread_time()
    rejected = rule.rejects(measures)
    seconds = time.thread_time() - start_time
    return {
        "place": rule_idx,
        "texts": len(rejected),
        "rejected": int(rejected.sum()),
        "seconds": seconds,
    }

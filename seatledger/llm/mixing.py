"""Mix sources according to target weights, preferring higher-quality documents in partial epochs.

Each source is first repeated for as many full epochs as its target allows. The remainder is a weighted sample
without replacement (Efraimidis-Spirakis): each document draws an exponential key divided by its quality, the source
is sorted by key, and a prefix sum of the sizes finds the cutoff key. Planning shuffles only sizes and keys. The plan
has one row per source, which is enough to compute each document's copy count, so text never needs to be shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from seatledger.functions.sql import literal
from seatledger.llm.measures import TextMeasures
from seatledger.llm.tasks import with_text_columns
from seatledger.operators.relational import aggregate, join_skewed
from seatledger.operators.running import with_running_totals
from seatledger.runtime import materialize

# Wrap the source in a struct to make the join key null-safe.
_STRATUM_EXPR = "struct(source) AS stratum"
_SIZE_EXPR = "CAST(greatest(size, 0) AS BIGINT)"
_ADDED_COLUMNS = ("source_size", "target", "copies", "taken")


def with_size_and_quality(documents: DataFrame, text_column: str = "text") -> DataFrame:
    """Add or replace ``size`` (the word count, split on ASCII whitespace) and ``quality`` (a score from 0 to 1).

    Quality is the fraction of words containing a letter times the fraction outside repeated trigrams. Any other
    positive score, or a size in tokens, can be used instead. Null and empty texts get 0 for both.
    """

    def compute_size_and_quality(texts: pa.Array) -> dict[str, np.ndarray]:
        measures = TextMeasures.of(texts)
        n_words = np.maximum(measures["n_words"], 1)
        quality = (
            measures["n_letter_words"]
            / n_words
            * (1 - measures["n_repeat_words"] / n_words)
        )
        return {"size": measures["n_words"], "quality": quality}

    return with_text_columns(
        documents, text_column, "size long, quality double", compute_size_and_quality
    )


def assign_cyclic_weights(
    documents: DataFrame, weight_cycle: Sequence[float]
) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin, with sources sorted by code point and nulls last."""
    sources = (
        documents.select("source")
        .distinct()
        .selectExpr("*", "source IS NULL AS last", "0 AS everything")
    )
    numbered = with_running_totals(
        sources, ["everything"], ["last", "source"], {"number": "1"}
    )
    weight_literals = ", ".join(literal(float(weight)) for weight in weight_cycle)
    return numbered.selectExpr(
        "source",
        f"get(array({weight_literals}), int(number % {len(weight_cycle)})) AS weight",
    )


def compute_source_targets(
    documents: DataFrame,
    weights: DataFrame,
    budget: float | None = None,
    max_epochs: float = 3,
) -> DataFrame:
    """Allocate the budget (default: total size) by weight, returning ``source``, ``source_size`` and ``target``.

    Targets are capped at ``max_epochs`` times the source size, and the excess is redistributed by weight
    (water-filling). Each source therefore gets the lesser of its cap and its weight times a common level. With
    sources sorted by the level at which they reach their cap, each yields a candidate level: the budget left after
    capping the preceding sources, divided by the remaining weight. No candidate overestimates, and that of the
    first uncapped source is exact, so the maximum is the true level.

    A source without a positive weight gets a zero target. Weights are summed if a source is listed more than once.
    """
    source_sizes = aggregate(
        documents, [_STRATUM_EXPR], f"sum({_SIZE_EXPR}) AS source_size"
    )
    # Use decimals so that the sum does not depend on row order.
    source_weights = aggregate(
        weights, [_STRATUM_EXPR], "sum(CAST(weight AS DECIMAL(28, 12))) AS weight"
    )
    sources = source_sizes.join(source_weights, "stratum", "left").selectExpr(
        "stratum.source",
        "source_size",
        "greatest(weight, 0) AS weight",
        "0 AS everything",
    )
    sources = materialize(sources, "sources")
    total_size, total_weight = sources.selectExpr(
        "coalesce(sum(source_size), 0)", "coalesce(sum(weight), 0)"
    ).first()
    epochs = literal(float(max_epochs))
    budget = literal(float(total_size if budget is None else budget))

    active_sources = sources.filter("weight > 0").selectExpr(
        "*", "source_size / double(weight) AS full_at"
    )
    prefix_sums = {"size_before": "source_size", "weight_before": "weight"}
    candidate_levels = with_running_totals(
        active_sources, ["everything"], ["full_at", "source"], prefix_sums
    ).selectExpr(
        f"{budget} - {epochs} * size_before AS rest",
        f"double({total_weight:f}BD - weight_before) AS rest_weight",
    )
    [level] = candidate_levels.selectExpr(
        "max(struct(rest / rest_weight, rest, rest_weight))"
    ).first()
    allocation_expr = (
        f"{literal(level.rest)} * double(weight) / {literal(level.rest_weight)}"
        if level
        else "0D"
    )
    return sources.selectExpr(
        "source",
        "source_size",
        f"least({epochs} * source_size, {allocation_expr}) AS target",
    )


def plan_mix(
    documents: DataFrame,
    weights: DataFrame,
    budget: float | None = None,
    max_epochs: float = 3,
    seed: int = 0,
) -> DataFrame:
    """Extend ``compute_source_targets`` with each source's full ``epochs``, the ``seed`` and the cutoff ``last_key``.

    ``documents`` must have ``doc_id``, ``source``, ``size`` and ``quality``. It is scanned several times, so it
    should be materialized. Documents are never split: one is sampled if at least half of it fits, so a source
    misses its target by at most half a document. Rows with the same sampling key count as one document here.
    """
    if max_epochs <= 0 or (budget or 0) < 0:
        raise ValueError(
            "max_epochs must be positive and the budget must not be negative"
        )
    targets = compute_source_targets(documents, weights, budget, max_epochs).selectExpr(
        "*",
        _STRATUM_EXPR,
        "coalesce(floor(try_divide(target, source_size)), 0) AS epochs",
        f"{seed}L AS seed",
    )
    remainders = targets.selectExpr(
        "stratum", "seed", "target - epochs * source_size AS rest"
    ).filter("rest > 0")
    rows = documents.selectExpr(
        _STRATUM_EXPR, "doc_id", f"{_SIZE_EXPR} AS size", "quality"
    ).filter("size > 0")
    keyed = join_skewed(rows, remainders, "stratum", "inner").selectExpr(
        "stratum", "rest", "size", f"{_sampling_key()} AS key"
    )
    # Neither the cutoff nor range partitioning can split equal keys, so aggregate them first.
    sizes_by_key = aggregate(keyed, ["stratum", "rest", "key"], "sum(size) AS size")
    cumulative_sizes = with_running_totals(
        sizes_by_key, ["stratum"], ["key"], {"before": "size"}
    )
    cutoffs = aggregate(
        cumulative_sizes.filter("before + size / 2 <= rest"),
        ["stratum"],
        "max(key) AS last_key",
    )
    return materialize(
        targets.join(cutoffs, "stratum", "left").drop("stratum"), "mix_plan"
    )


def apply_mix(documents: DataFrame, plan: DataFrame) -> DataFrame:
    """Add the source's ``source_size`` and ``target``, the row's ``copies`` in the mix and their total size, ``taken``.

    Sampling keys depend only on the seed and the row, so results are deterministic regardless of partitioning.
    Duplicate rows each count, but share a key and are sampled or skipped together, as are rows with null ids and
    equal size and quality. Rows with infinite quality are sampled first, rows without a positive quality last, and
    rows without a positive size never. Null is treated as its own source, and sources missing from the plan get no
    copies. Existing columns with the same names as the four added ones are replaced; others pass through. Empty
    input produces empty output.
    """
    rows = documents.drop(*_ADDED_COLUMNS).selectExpr(
        "struct(*) AS row", _STRATUM_EXPR, "doc_id", f"{_SIZE_EXPR} AS size", "quality"
    )
    copies_expr = f"IF(size > 0, coalesce(epochs, 0) + IF({_sampling_key()} <= last_key, 1, 0), 0)"
    return join_skewed(
        rows, plan.selectExpr(_STRATUM_EXPR, "* EXCEPT (source)"), "stratum"
    ).selectExpr(
        "row.*",
        "source_size",
        "coalesce(target, 0) AS target",
        f"{copies_expr} AS copies",
        f"{copies_expr} * size AS taken",
    )


def explode_copies(mixed: DataFrame) -> DataFrame:
    """Expand the output of ``apply_mix`` to one row per copy, with a zero-based ``epoch``."""
    return (
        mixed.filter("copies > 0")
        .drop("epoch")
        .selectExpr("*", "explode(sequence(0, copies - 1)) AS epoch")
    )


def _sampling_key() -> str:
    """Return SQL for an exponential variate whose rate is the row's quality. Smaller keys are sampled first."""
    uniform_expr = (
        f"(shiftrightunsigned(xxhash64(seed, doc_id, size), 12) + 0.5D) / {1 << 52}D"
    )
    return f"(-ln({uniform_expr}) / least(greatest(nanvl(double(quality), 0D), 1E-200D), 1E200D))"

"""Additive model of seats sold per class: the training mean plus one effect per factor.

Coefficients are fitted by ridge regression, so the effect of a rare venue or instructor shrinks toward zero
and an unseen one has no effect. The sparse normal equations are built in a single pass with exact sums,
which makes the predictions deterministic.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from seatledger.functions.amounts import total
from seatledger.functions.sql import literal
from seatledger.operators.relational import aggregate, join_skewed, create_local_table
from seatledger.runtime import materialize

CATEGORICAL_FACTORS = (
    "market",
    "venue_key",
    "instructor_key",
    "weekday",
    "start_hour_local",
    "event_month",
)
NUMERIC_FACTORS = {"ticket_price": "ticket_price", "capacity": "ln(capacity)"}

_EFFECT_KEYS = ("factor", "level")
_EVENT_COLUMNS = ("event_key", "split", "seats_sold")


@dataclass(frozen=True)
class DemandModel:
    """Predictions per class, mean absolute errors per split, and each factor's mean absolute effect in seats."""

    predictions: DataFrame
    errors: DataFrame
    influence: DataFrame


def fit(
    segments: DataFrame,
    first_test_year: int = 2026,
    l2_penalty: float = 3.0,
    tolerance: float = 1e-8,
    max_training_rows: int = 250_000,
) -> DemandModel:
    """Fit on public classes before ``first_test_year`` and predict seats sold for all public classes.

    Coefficients are fitted on at most ``max_training_rows`` classes, sampled by a hash of the event key. The
    solver stops when the gradient norm falls to ``tolerance`` times its initial value.
    """
    split_expr = f"IF(event_year < {first_test_year}, 'train', 'test') AS split"
    classes = materialize(
        segments.where("is_public").selectExpr("*", split_expr), "public_classes"
    )
    train = classes.where("split = 'train'")
    stats = _compute_mean_stddev(train, {"seats_sold": "seats_sold", **NUMERIC_FACTORS})
    baseline = literal(stats["seats_sold"][0])
    sample = train.orderBy(xxhash64("event_key"), "event_key").limit(max_training_rows)
    coefficients = _solve_conjugate_gradient(
        _build_normal_equations(_terms(sample, stats), baseline).toArrow().to_pandas(),
        l2_penalty,
        tolerance,
    )

    coefficients = create_local_table(
        segments.sparkSession,
        coefficients,
        "factor string, level string, effect double",
    )
    features = _terms(classes, stats).selectExpr(*_EVENT_COLUMNS, "inline(terms)")
    scored = join_skewed(features, coefficients, _EFFECT_KEYS).fillna({"effect": 0.0})
    predictions = aggregate(
        scored,
        _EVENT_COLUMNS,
        f"greatest({baseline} + {total('x * effect')}, 0) AS predicted_seats",
    )
    errors = aggregate(
        predictions,
        ["split"],
        "count(*) AS classes",
        "avg(abs(seats_sold - predicted_seats)) AS model_error",
        f"avg(abs(seats_sold - {baseline})) AS baseline_error",
    )
    return DemandModel(
        predictions,
        errors,
        aggregate(scored, ["factor"], "avg(abs(x * effect)) AS mean_effect_seats"),
    )


def _compute_mean_stddev(
    df: DataFrame, exprs: dict[str, str]
) -> dict[str, tuple[float, float]]:
    """Return each expression's mean (0 if undefined) and standard deviation (1 if undefined or near zero)."""
    moment_exprs = (
        f"coalesce(try_divide({total(f'pow({expr}, {power})')}, count({expr})), 0D)"
        for expr in exprs.values()
        for power in (1, 2)
    )
    moments = aggregate(df, [], *moment_exprs).first()
    return {
        name: (
            mean,
            math.sqrt(mean_square - mean**2) if mean_square - mean**2 > 1e-9 else 1.0,
        )
        for name, mean, mean_square in zip(
            exprs, moments[::2], moments[1::2], strict=True
        )
    }


def _terms(classes: DataFrame, stats: dict[str, tuple[float, float]]) -> DataFrame:
    """Encode each class as a ``terms`` array holding each factor's ``level`` and feature value ``x``."""
    terms = {
        name: (f"coalesce(concat('=', {name}), 'unknown')", "1D")
        for name in CATEGORICAL_FACTORS
    }
    for name, expr in NUMERIC_FACTORS.items():
        mean, stddev = map(literal, stats[name])
        terms[name] = ("'slope'", f"coalesce(({expr} - {mean}) / {stddev}, 0D)")
    structs = ", ".join(
        f"('{name}' AS factor, {level} AS level, {x} AS x)"
        for name, (level, x) in terms.items()
    )
    return classes.selectExpr(*_EVENT_COLUMNS, f"array({structs}) AS terms")


def _build_normal_equations(features: DataFrame, baseline: str) -> DataFrame:
    """Return the X'X entry (``product``) per co-occurring level pair and the first level's X'y entry (``target``)."""
    term_pairs = (
        features.repartition("event_key")
        .selectExpr("*", "inline(terms)")
        .selectExpr("*", "explode(terms) AS other")
    )
    return aggregate(
        term_pairs,
        [*_EFFECT_KEYS, "other.factor AS other_factor", "other.level AS other_level"],
        f"{total('x * other.x')} AS product",
        f"{total(f'x * (seats_sold - {baseline})')} AS target",
    )


def _solve_conjugate_gradient(
    equations: pd.DataFrame, l2_penalty: float, tolerance: float
) -> list[tuple[str, str, float]]:
    """Solve for each level's coefficient using conjugate gradient with a Jacobi (diagonal) preconditioner."""
    equations = equations.sort_values(list(equations.columns[:4]))
    row_idx = equations.groupby(["factor", "level"]).ngroup().to_numpy()
    col_idx = equations.groupby(["other_factor", "other_level"]).ngroup().to_numpy()
    entries = equations["product"].to_numpy() + l2_penalty * (row_idx == col_idx)
    levels = equations[row_idx == col_idx]
    diagonal = entries[row_idx == col_idx]
    residual = levels["target"].to_numpy(float)
    coefficients = np.zeros(len(levels))
    direction = residual / diagonal
    threshold = tolerance * np.linalg.norm(residual)
    while np.linalg.norm(residual) > threshold:
        matvec = np.bincount(row_idx, entries * direction[col_idx])
        rho = residual @ (residual / diagonal)
        step_size = rho / (direction @ matvec)
        coefficients = coefficients + step_size * direction
        residual = residual - step_size * matvec
        direction = (
            residual / diagonal + residual @ (residual / diagonal) / rho * direction
        )
    return list(
        zip(levels["factor"], levels["level"], coefficients.tolist(), strict=True)
    )

"""Tests for the seat demand model, evaluated on held-out classes."""

from __future__ import annotations

import pytest

from seatledger.plans.lineage import derive_table
from seatledger.reports import demand_model
from seatledger.runtime import materialize
from tests.rows import collect_by_key


@pytest.fixture(scope="module")
def segments(spark, large_data):
    return materialize(derive_table(spark, large_data, "event_segments"), "segments")


@pytest.fixture(scope="module")
def model(segments):
    return demand_model.fit(segments)


def predictions(model) -> dict[str, float]:
    return collect_by_key(model.predictions, "event_key", "predicted_seats")


def test_model_outperforms_mean_baseline_on_test_split(model):
    event_count, model_error, baseline_error = collect_by_key(
        model.errors, "split", "classes model_error baseline_error"
    )["test"]
    assert event_count >= 50 and model_error <= 0.95 * baseline_error


def test_every_feature_has_nonzero_effect(model):
    feature_effects = collect_by_key(model.influence, "factor", "mean_effect_seats")
    assert set(feature_effects) == {
        *demand_model.CATEGORICAL_FACTORS,
        *demand_model.NUMERIC_FACTORS,
    }
    assert min(feature_effects.values()) > 0


def test_model_converges_at_default_tolerance(segments, model):
    tight_tolerance_model = demand_model.fit(segments, tolerance=1e-13)
    feature_effects = (
        collect_by_key(fitted.influence, "factor", "mean_effect_seats")
        for fitted in (model, tight_tolerance_model)
    )
    assert next(feature_effects) == pytest.approx(next(feature_effects), abs=1e-5)
    assert predictions(model) == pytest.approx(
        predictions(tight_tolerance_model), abs=1e-5
    )


def test_predictions_are_independent_of_test_labels_and_partitioning(segments, model):
    corrupted_df = segments.selectExpr(
        "* EXCEPT (seats_sold)", "IF(event_year < 2026, seats_sold, 999) AS seats_sold"
    )
    assert predictions(demand_model.fit(corrupted_df.repartition(7))) == predictions(
        model
    )


def test_model_predicts_zero_without_training_data(segments):
    assert set(
        predictions(demand_model.fit(segments.filter("event_year >= 2026"))).values()
    ) == {0.0}

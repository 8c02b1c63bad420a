"""Predict delay and cancellation probabilities from features available before departure."""

from __future__ import annotations

from datetime import date

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame

from skyledger.functions.expressions import literal, named_columns
from skyledger.functions.labels import IS_DELAYED, IS_VERY_LATE
from skyledger.learning.training import (
    DEPARTURE_HOUR,
    WEEKDAY,
    Classifier,
    record_model_metric,
)
from skyledger.operators.ordered import over
from skyledger.operators.scratch import materialize, materialize_with_metrics
from skyledger.plans.airports import ROLES, with_airports
from skyledger.warehouse.layout import Warehouse

_POSITIVE_CLASS_PROBABILITY = "coalesce(get(chances, 1), 0)"

# Pseudocount used to smooth each rolling rate towards its prior.
_SMOOTHING_FLIGHTS = 30
# Airport disruption features: name -> (count column, lookback days, prior rate).
_DISRUPTION_FEATURES = {
    "cancelled_1d": ("called_off", 1, 0.02),
    "cancelled_3d": ("called_off", 3, 0.02),
    "very_late_1d": ("very_late", 1, 0.06),
    "late_1d": ("late", 1, 0.35),
    "late_28d": ("late", 28, 0.35),
}


def predict_delay_probabilities(
    warehouse: Warehouse, flights: DataFrame, score_from: date
) -> DataFrame:
    """Train on flights before ``score_from`` and predict departure delay probability for the rest.

    Only schedule features are used. The Brier score is recorded against a baseline that always
    predicts the mean training label.
    """
    labelled_df = flights.where("NOT cancelled AND dep_delay_min IS NOT NULL").select(
        "*",
        *named_columns(
            hour=DEPARTURE_HOUR, weekday=WEEKDAY, label=f"int({IS_DELAYED})"
        ),
    )
    feature_columns = ["carrier_code", "origin_code", "hour", "weekday"]
    model = Classifier(warehouse, "departure_delay", feature_columns)
    model.fit(labelled_df.where(f"flight_dt < {literal(score_from)}"))
    predictions, metrics = materialize_with_metrics(
        model.score(
            labelled_df.where(f"flight_dt >= {literal(score_from)}")
        ).selectExpr(
            "flight_raw_id",
            f"{IS_DELAYED} AS is_delayed",
            f"{_POSITIVE_CLASS_PROBABILITY} AS probability",
        ),
        "delay_chances",
        value="avg(pow(probability - int(is_delayed), 2))",
        baseline=f"avg(pow({literal(model.mean_label)} - int(is_delayed), 2))",
    )
    record_model_metric(warehouse, model.name, "brier_score", **metrics)
    return predictions


def _build_disruption_features(flights: DataFrame) -> DataFrame:
    """Compute ``_DISRUPTION_FEATURES`` per airport and day as ln(smoothed rate / prior rate)."""
    feature_exprs = {}
    for feature, (
        count_column,
        lookback_days,
        prior_rate,
    ) in _DISRUPTION_FEATURES.items():
        window_frame = f"RANGE BETWEEN {lookback_days} PRECEDING AND 1 PRECEDING"
        window = over(["iata_code"], ["flight_dt"], window_frame)
        numerator = f"coalesce(sum({count_column}) {window}, 0) / {prior_rate}D + {_SMOOTHING_FLIGHTS}"
        feature_exprs[feature] = (
            f"ln(({numerator}) / (coalesce(sum(flights) {window}, 0) + {_SMOOTHING_FLIGHTS}))"
        )
    unpivot_expr = (
        "stack(2, origin_code, true, dest_code, false) AS (iata_code, departs)"
    )
    return (
        flights.selectExpr("*", unpivot_expr)
        .groupBy("iata_code", "flight_dt")
        .agg(
            *named_columns(
                flights="count_if(departs)",
                called_off="count_if(departs AND cancelled)",
                late=f"count_if(departs AND {IS_DELAYED})",
                very_late=f"count_if(departs AND {IS_VERY_LATE})",
            )
        )
        .select("iata_code", "flight_dt", *named_columns(**feature_exprs))
    )


def predict_cancellation_probabilities(
    warehouse: Warehouse, flights: DataFrame, score_from: date
) -> DataFrame:
    """Train on flights before ``score_from`` and predict day-ahead cancellation risk for the rest.

    Bad weather tends to persist, so the model uses recent disruption rates at the origin and
    destination in addition to the carrier. The area under the ROC curve is recorded.
    """
    valid_flights = flights.dropna(subset=["flight_dt", "cancelled"])
    disruption_df = materialize(
        _build_disruption_features(valid_flights), "airport_trouble"
    )
    features_df = with_airports(
        valid_flights.selectExpr("*", "int(cancelled) AS label"),
        disruption_df,
        "flight_dt",
        **{feature: feature for feature in _DISRUPTION_FEATURES},
    )
    disruption_columns = [
        f"{role}_{feature}" for role in ROLES for feature in _DISRUPTION_FEATURES
    ]
    model = Classifier(warehouse, "cancellation", ["carrier_code", *disruption_columns])
    model.fit(features_df.where(f"flight_dt < {literal(score_from)}"))
    predictions, metrics = materialize_with_metrics(
        model.score(
            features_df.where(f"flight_dt >= {literal(score_from)}")
        ).selectExpr(
            "flight_raw_id", "cancelled", f"{_POSITIVE_CLASS_PROBABILITY} AS risk"
        ),
        "cancellation_risks",
        has_both="any(cancelled) AND any(NOT cancelled)",
    )
    evaluation_df = predictions.selectExpr(
        "risk AS rawPrediction", "double(cancelled) AS label"
    )
    auc = (
        BinaryClassificationEvaluator().evaluate(evaluation_df)
        if metrics["has_both"]
        else None
    )
    record_model_metric(warehouse, model.name, "area_under_roc", auc, baseline=0.5)
    return predictions

"""Train and apply the models on a snapshot."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from skyledger.learning import peers, reasons, regression, risks, volumes
from skyledger.snapshot import open_snapshot
from skyledger.warehouse.layout import Warehouse

# Default train/test split: train on flights before this date and score the rest.
SCORE_FROM = date(2024, 2, 15)


def predict_departure_delay(
    spark: SparkSession, data_dir: str, score_from: date = SCORE_FROM
) -> DataFrame:
    """Predict departure delay probabilities from ``score_from`` onward using schedule features."""
    flights = open_snapshot(spark, data_dir).flights
    return risks.predict_delay_probabilities(
        Warehouse.scratch(spark), flights, score_from
    )


def predict_cancellation(
    spark: SparkSession, data_dir: str, score_from: date = SCORE_FROM
) -> DataFrame:
    """Predict day-ahead cancellation probabilities for flights on or after ``score_from``."""
    flights = open_snapshot(spark, data_dir).flights
    return risks.predict_cancellation_probabilities(
        Warehouse.scratch(spark), flights, score_from
    )


def infer_unknown_delay_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a reason for each delayed flight labelled ``UNKNOWN`` in the performed fact table."""
    return reasons.predict_delay_reasons(
        Warehouse.scratch(spark), open_snapshot(spark, data_dir).flights
    )


def fit_arrival_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a per-carrier linear regression of arrival delay on departure delay and taxi-out time."""
    return regression.fit_arrival_delay_models(open_snapshot(spark, data_dir).flights)


def cluster_airport_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster origins into five groups by volume and delayed, cancelled and short-flight shares."""
    return peers.cluster_origins(open_snapshot(spark, data_dir).flights)


def forecast_origin_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual staged flight counts per origin for the last two weeks."""
    return volumes.forecast_volumes(
        Warehouse.scratch(spark), open_snapshot(spark, data_dir).flights
    )

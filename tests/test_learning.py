"""Tests that models outperform their baselines on held-out flights without data leakage."""

from __future__ import annotations

import random
from datetime import date, timedelta

import numpy as np
import pytest

from skyledger.learning import peers, reasons, regression, risks, volumes
from skyledger.learning.queries import SCORE_FROM
from skyledger.learning.training import MODEL_QUALITY
from skyledger.plans.versions import get_current_versions
from skyledger.schemas import DELAY_CAUSE_COLUMNS
from skyledger.snapshot import open_snapshot
from tests.builders import flight, make_staged_flights_df


@pytest.fixture
def flights(spark, data_root):
    return open_snapshot(spark, str(data_root / "sf0.1")).flights


def test_delay_probabilities_beat_constant_baseline(warehouse, flights):
    scores = risks.predict_delay_probabilities(
        warehouse, flights, SCORE_FROM
    ).toPandas()
    labeled_df = flights.where("NOT cancelled AND dep_delay_min IS NOT NULL")
    training_df = labeled_df.where(labeled_df.flight_dt < SCORE_FROM)
    (delay_rate,) = training_df.selectExpr("avg(int(dep_delay_min > 0))").first()
    brier_score, baseline_score = (
        ((prediction - scores.is_delayed) ** 2).mean()
        for prediction in (scores.probability, delay_rate)
    )
    assert len(scores) == labeled_df.where(labeled_df.flight_dt >= SCORE_FROM).count()
    assert scores.probability.between(0, 1).all()
    assert brier_score <= 0.95 * baseline_score
    metric = warehouse.read(MODEL_QUALITY).first()
    assert (metric.value, metric.baseline) == pytest.approx(
        (brier_score, baseline_score)
    )


def test_delay_model_scores_identical_schedules_equally_and_handles_unknown_values(
    spark, warehouse
):
    training_rows = [
        flight(
            flight_dt=SCORE_FROM - timedelta(1),
            carrier_code=carrier,
            dep_delay_min=delay,
        )
        for carrier, delays in {"slow": [0] + [9] * 4, "fast": [0] * 4 + [9]}.items()
        for delay in delays * 40
    ]
    scoring_rows = [
        flight(carrier_code="slow", dep_delay_min=0, tail_num="N1"),
        flight(carrier_code="slow", dep_delay_min=99, tail_num="N2"),
        flight(carrier_code=None, origin_code="unseen", scheduled_dep_tm="noon"),
        flight(carrier_code="fast"),
    ]
    flights_df = make_staged_flights_df(spark, training_rows + scoring_rows)
    predictions_df = risks.predict_delay_probabilities(
        warehouse, flights_df, SCORE_FROM
    )
    p_slow_1, p_slow_2, p_unknown, p_fast = (
        row.probability for row in sorted(predictions_df.collect())
    )
    assert 0.2 < p_fast < 0.3 < p_unknown < 0.7 < p_slow_1 == p_slow_2 < 0.8


def test_cancellation_model_meets_minimum_auc(warehouse, flights):
    scores = risks.predict_cancellation_probabilities(
        warehouse, flights, SCORE_FROM
    ).toPandas()
    positive_ranks = scores.risk.rank()[scores.cancelled]
    auc = (positive_ranks.mean() - (len(positive_ranks) + 1) / 2) / (
        len(scores) - len(positive_ranks)
    )
    assert scores.risk.between(0, 1).all()
    assert auc >= 0.6
    assert warehouse.read(MODEL_QUALITY).first().value == pytest.approx(auc, abs=0.005)


def test_cancellation_risk_does_not_leak_same_day_or_future_outcomes(spark, warehouse):
    def predict_daily_risks(disruption_start: int):
        rng = random.Random(1)
        rows = [
            flight(
                flight_dt=SCORE_FROM + timedelta(day),
                cancelled=rng.random() < (0.5 if day % 10 < 4 else 0.05)
                or day >= disruption_start,
                dep_delay_min=90 * (day >= disruption_start),
            )
            for day in range(-30, 3)
            for _ in range(10)
        ]
        scores_df = risks.predict_cancellation_probabilities(
            warehouse, make_staged_flights_df(spark, rows), SCORE_FROM
        )
        return [row.risk for row in sorted(scores_df.collect())[::10]]

    normal_risks = predict_daily_risks(disruption_start=3)
    disrupted_risks = predict_daily_risks(disruption_start=1)
    assert disrupted_risks[:2] == pytest.approx(normal_risks[:2])
    assert disrupted_risks[2] != pytest.approx(normal_risks[2])


def test_predicted_delay_reasons_beat_majority_class_baseline(warehouse, flights):
    predictions = reasons.predict_delay_reasons(warehouse, flights).toPandas()
    no_cause_filter = " AND ".join(
        f"coalesce({column}, 0) = 0" for column in DELAY_CAUSE_COLUMNS.values()
    )
    current_df = get_current_versions(flights)
    unlabeled_df = current_df.where(
        f"NOT cancelled AND dep_delay_min > 0 AND {no_cause_filter}"
    )
    assert sorted(predictions.flight_raw_id) == sorted(
        unlabeled_df.toArrow()["flight_raw_id"].to_pylist()
    )
    assert predictions.proposed_reason.isin(list(DELAY_CAUSE_COLUMNS)).all()
    metric = warehouse.read(MODEL_QUALITY).first()
    assert metric.value >= metric.baseline + 0.05


def test_regression_matches_least_squares_and_is_null_only_when_singular(spark):
    rng = random.Random(2)
    predictors = {
        "plain": [
            (rng.randint(-5, 300), rng.randint(500, 4000) / 100) for _ in range(200)
        ],
        "nearly": [(n * 1000, n * 2000 + (n == 7)) for n in range(40)],
        "collinear": [(n, round(0.07 * n + 3, 2)) for n in range(40)],
        "constant": [(n, 12) for n in range(40)],
        "few": [(n, n * n) for n in range(29)],
    }
    samples_by_carrier = {
        carrier: [
            (dep_delay, taxi_out, dep_delay + rng.randint(-20, 20))
            for dep_delay, taxi_out in pairs
        ]
        for carrier, pairs in predictors.items()
    }
    rows = [
        flight(
            carrier_code=carrier,
            dep_delay_min=dep_delay,
            taxi_out_min=taxi_out,
            arr_delay_min=arr_delay,
        )
        for carrier, samples in samples_by_carrier.items()
        for dep_delay, taxi_out, arr_delay in samples
    ]
    fits = {
        row[0]: row[1:]
        for row in regression.fit_arrival_delay_models(
            make_staged_flights_df(spark, rows)
        ).collect()
    }
    assert fits.pop("collinear") == fits.pop("constant") == (40, None, None, None, None)
    assert set(fits) == {"plain", "nearly"}
    for carrier, fit in fits.items():
        matrix = np.array([(1, *sample) for sample in samples_by_carrier[carrier]])
        coefficients, (rss,), *_ = np.linalg.lstsq(matrix[:, :3], matrix[:, 3])
        assert fit == pytest.approx(
            (len(matrix), *coefficients, (rss / len(matrix)) ** 0.5)
        )


@pytest.mark.parametrize("snapshot", ["sf0.01", "sf0.1"])
def test_origin_clusters_are_compact(spark, data_root, snapshot):
    origins = peers.cluster_origins(
        open_snapshot(spark, str(data_root / snapshot)).flights
    ).toPandas()
    features = origins.filter(like="_share").assign(size=np.log(origins.flights))
    scaled_features = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled_features.groupby(origins.cluster_id).mean()
    squared_distances = (
        (scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (squared_distances.argmin(axis=1) == origins.cluster_id).mean() >= 0.99
    assert (
        squared_distances[origins.index, origins.cluster_id].sum()
        <= 0.55 * scaled_features.size
    )


def test_identical_airports_share_one_cluster(spark):
    rows = [flight(origin_code=code) for code in ("AAA", "BBB") for _ in range(20)]
    clusters_df = peers.cluster_origins(
        make_staged_flights_df(spark, [*rows, flight(origin_code="tiny")])
    )
    assert [row.cluster_id for row in clusters_df.collect()] == [0, 0]


@pytest.mark.parametrize("snapshot", ["sf0.01", "sf0.1"])
def test_volume_forecast_beats_daily_mean_baseline(
    spark, warehouse, data_root, snapshot
):
    flights_df = open_snapshot(spark, str(data_root / snapshot)).flights
    forecasts = volumes.forecast_volumes(warehouse, flights_df).toPandas()
    rows = flights_df.select("origin_code", "flight_dt").dropna().toPandas()
    history = rows[rows.flight_dt < forecasts.flight_dt.min()]
    daily_mean = history.origin_code.value_counts() / history.flight_dt.nunique()
    baseline_error = (
        (forecasts.origin_code.map(daily_mean) - forecasts.actual_flights).abs().sum()
    )
    forecast_error = (forecasts.forecast_flights - forecasts.actual_flights).abs().sum()
    assert len(forecasts) == 14 * len(daily_mean)
    assert forecast_error <= 0.85 * baseline_error
    metric = warehouse.read(MODEL_QUALITY).first()
    assert (metric.value, metric.baseline) == pytest.approx(
        (forecast_error, baseline_error)
    )


def test_forecast_learns_weekly_seasonality_from_training_data_only(spark, warehouse):
    monday = date(2024, 1, 1)
    weekly_pattern = [3, 1, 1, 1, 1, 0, 2]
    daily_counts = weekly_pattern * 4 + [9] * 14
    rows = [
        flight(flight_dt=monday + timedelta(n))
        for n, count in enumerate(daily_counts)
        for _ in range(count)
    ]
    rows += [
        flight(flight_dt=monday + timedelta(n), origin_code="daily") for n in range(28)
    ]
    rows.append(flight(flight_dt=monday + timedelta(40), origin_code="new"))
    forecasts = sorted(
        volumes.forecast_volumes(
            warehouse, make_staged_flights_df(spark, rows)
        ).collect()
    )
    assert [row[2:] for row in forecasts] == [(9, n) for n in weekly_pattern * 2] + [
        (0, 1)
    ] * 14


def test_forecast_trains_on_full_history(spark, warehouse):
    days = [date(2023, 1, 2) + timedelta(n) for n in range(350)]
    rows = [flight(flight_dt=day, origin_code="daily") for day in days]
    rows += [flight(flight_dt=day, origin_code="early") for day in days[:231]]
    flights_df = make_staged_flights_df(spark, rows)
    for half_life_days, expected in ((10_000, 1), (volumes.HALF_LIFE_DAYS, 0)):
        forecasts_df = volumes.forecast_volumes(
            warehouse, flights_df, half_life_days=half_life_days
        )
        early_rows = forecasts_df.where("origin_code = 'early'").collect()
        assert [row.forecast_flights for row in early_rows] == [expected] * 14

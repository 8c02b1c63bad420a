"""Daily flight volume forecasts per origin, used to validate each day's load."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame

from skyledger.functions.expressions import literal, named_columns
from skyledger.learning.training import record_model_metric
from skyledger.operators.ordered import over
from skyledger.operators.scratch import materialize_with_metrics
from skyledger.warehouse.layout import Warehouse

HALF_LIFE_DAYS = 56


def _compute_weekday_medians(
    daily_df: DataFrame, days: Sequence[date], half_life_days: float
) -> DataFrame:
    """Compute the weighted ``median`` flight count per origin and ``weekday`` over ``days``.

    With days sorted by descending flight count, the median is where the cumulative weight reaches
    half the weekday's total. Days with no flights would sort last, so they need no input rows.
    Medians of zero are omitted from the result.
    """
    half_weights = [0.0] * 7
    for day in days:
        half_weights[day.weekday()] += (
            0.5 ** ((days[-1] - day).days / half_life_days) / 2
        )
    weight_expr = f"pow(0.5, datediff({literal(days[-1])}, flight_dt) / {literal(half_life_days)})"
    window = over(["origin_code", "weekday"], ["flights DESC"])
    return (
        daily_df.where(f"flight_dt <= {literal(days[-1])}")
        .selectExpr("*", "weekday(flight_dt) AS weekday")
        .selectExpr("*", f"sum({weight_expr}) {window} AS passed")
        .where(f"passed >= array({', '.join(map(literal, half_weights))})[weekday]")
        .groupBy("origin_code", "weekday")
        .agg(*named_columns(median="double(max(flights))"))
    )


def forecast_volumes(
    warehouse: Warehouse,
    flights_df: DataFrame,
    horizon_days: int = 14,
    half_life_days: float = HALF_LIFE_DAYS,
) -> DataFrame:
    """Return forecast and actual flight counts per origin, holding out the last ``horizon_days``.

    Schedules repeat weekly, so the forecast is the origin's median for that weekday over all
    earlier days. Schedules also drift, so a day's weight halves every ``half_life_days``.
    Days with no data for any origin are excluded from the history. The total absolute error is
    recorded, with the origin's unweighted daily mean as the baseline.
    """
    daily_df, metrics = materialize_with_metrics(
        flights_df.groupBy("origin_code", "flight_dt")
        .agg(*named_columns(flights="count(*)"))
        .dropna(),
        "daily_volumes",
        days="sort_array(collect_set(flight_dt))",
    )
    days = metrics["days"]
    train_days = [day for day in days if (days[-1] - day).days >= horizon_days]
    if not train_days:
        return daily_df.limit(0).selectExpr(
            "origin_code",
            "flight_dt",
            "flights AS actual_flights",
            "0D AS forecast_flights",
        )

    holdout_expr = f"sequence({literal(days[-1] - timedelta(horizon_days - 1))}, {literal(days[-1])})"
    forecasts_df = (
        daily_df.where(f"flight_dt <= {literal(train_days[-1])}")
        .groupBy("origin_code")
        .agg(*named_columns(daily_mean=f"sum(flights) / {len(train_days)}"))
        .selectExpr("*", f"explode({holdout_expr}) AS flight_dt")
        .selectExpr("*", "weekday(flight_dt) AS weekday")
        .join(
            _compute_weekday_medians(daily_df, train_days, half_life_days),
            ["origin_code", "weekday"],
            "left",
        )
        .join(daily_df, ["origin_code", "flight_dt"], "left")
        .selectExpr(
            "origin_code",
            "flight_dt",
            "coalesce(flights, 0) AS actual_flights",
            "coalesce(median, 0) AS forecast_flights",
            "daily_mean",
        )
    )
    forecasts_df, error_metrics = materialize_with_metrics(
        forecasts_df,
        "volume_forecasts",
        value="sum(abs(forecast_flights - actual_flights))",
        baseline="sum(abs(daily_mean - actual_flights))",
    )
    record_model_metric(warehouse, "origin_volume", "absolute_error", **error_metrics)
    return forecasts_df.drop("daily_mean")

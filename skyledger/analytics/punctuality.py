"""Delays and cancellations by carrier, airport, route and time."""

from __future__ import annotations

from pyspark.sql import DataFrame

from skyledger.functions import labels
from skyledger.functions.expressions import named_columns
from skyledger.functions.labels import IS_DELAYED
from skyledger.functions.measures import to_hundredths, mean, percent
from skyledger.operators.frames import union_by_name
from skyledger.operators.ordered import collapse_runs, over
from skyledger.plans import marts
from skyledger.plans.marts import AVG_DELAY, DELAYED_PCT, PUNCTUALITY_TOTALS
from skyledger.plans.timelines import with_departures
from skyledger.plans.versions import current_reports
from skyledger.schemas import DELAY_CAUSE_COLUMNS

_PUNCTUALITY_METRICS = (
    "total_flights",
    "total_delayed_flights",
    DELAYED_PCT,
    AVG_DELAY,
)


def aggregate_delays_by_local_hour(flights: DataFrame, zones: DataFrame) -> DataFrame:
    """Aggregate delays by departure date and hour in the origin's time zone."""
    departures = with_departures(flights.where("NOT cancelled"), zones).selectExpr(
        "*", "from_utc_timestamp(departure, origin_zone) AS wall_time"
    )
    group_keys = (
        "local_date",
        "local_hour",
        "local_day_of_week",
        "carrier_code",
        "origin_code",
    )
    return (
        marts.with_calendar_parts(departures, "wall_time", prefix="local")
        .groupBy(*group_keys)
        .agg(*named_columns(**PUNCTUALITY_TOTALS))
        .selectExpr(*group_keys, *_PUNCTUALITY_METRICS)
    )


def build_delay_cube(performed_flights: DataFrame) -> DataFrame:
    """Aggregate delays by carrier, airport type, distance band and weekday, with all subtotals.

    ``totalled`` is the ``grouping_id`` bitmask (8, 4, 2, 1) of the rolled-up dimensions. Flights are
    pre-aggregated to the finest grain, so the cube's 16x expansion applies to few rows.
    """
    dimensions = (
        "carrier_code",
        "origin_airport_type",
        "flight_range",
        "flight_day_of_week",
    )
    sum_exprs = {column: f"sum({column})" for column in PUNCTUALITY_TOTALS}
    return (
        marts.with_delay_groups(performed_flights)
        .groupBy(*dimensions)
        .agg(*named_columns(**PUNCTUALITY_TOTALS))
        .cube(*dimensions)
        .agg(*named_columns(totalled="int(grouping_id())", **sum_exprs))
        .selectExpr("totalled", *dimensions, *_PUNCTUALITY_METRICS)
    )


def compute_disruption_rates(
    delay_mart: DataFrame, cancellation_mart: DataFrame
) -> DataFrame:
    """Compute daily cancellation and disruption (cancelled or delayed) rates per carrier and origin."""
    scheduled_count = "performed_flights + cancelled_flights"
    return (
        union_by_name([delay_mart, cancellation_mart])
        .groupBy("flight_date", "carrier_code", "origin_airport_dk")
        .agg(
            *named_columns(
                performed_flights="coalesce(sum(total_flights), 0)",
                delayed_flights="coalesce(sum(total_delayed_flights), 0)",
                cancelled_flights="coalesce(sum(total_cancelled_flights), 0)",
            )
        )
        .selectExpr(
            "*",
            f"{percent('cancelled_flights', scheduled_count)} AS cancelled_pct",
            f"{percent('cancelled_flights + delayed_flights', scheduled_count)} AS disrupted_pct",
        )
    )


def build_carrier_scorecard(flights: DataFrame) -> DataFrame:
    """Compute each carrier's monthly punctuality, rank and month-over-month change."""
    performed_delay = "if(cancelled, NULL, dep_delay_min)"
    rank_window = over(["month_start"], ["delayed_pct NULLS LAST"])
    carrier_window = over(["carrier_code"], ["month_start"])
    is_consecutive_month = (
        f"lag(month_start) {carrier_window} = add_months(month_start, -1)"
    )
    return (
        flights.dropna(subset=["flight_dt", "carrier_code", "cancelled"])
        .groupBy(
            *named_columns(month_start="trunc(flight_dt, 'month')"), "carrier_code"
        )
        .agg(
            *named_columns(
                flights="count(*)",
                cancelled_pct=percent("count_if(cancelled)", "count(*)"),
                delayed_pct=percent(
                    f"count_if({performed_delay} > 0)", "count_if(NOT cancelled)"
                ),
                avg_delay_mins=mean(performed_delay),
            )
        )
        .selectExpr(
            "*",
            f"if(delayed_pct IS NULL, NULL, rank() {rank_window}) AS punctuality_rank",
            f"cast(if({is_consecutive_month}, delayed_pct - lag(delayed_pct) {carrier_window}, NULL) "
            "AS decimal(12,2)) AS delayed_pct_change",
        )
    )


def aggregate_delays_by_cause(flights: DataFrame) -> DataFrame:
    """Sum delay minutes per carrier, origin and cause, counting when it was first or largest."""
    cause_structs = ", ".join(
        f"struct('{cause}' AS cause, count_if({column} > 0) AS flights, "
        f"sum({to_hundredths(f'greatest({column}, 0)')}) AS total, "
        f"count_if(first_cause = '{cause}') AS first_cause_flights, "
        f"count_if(largest_cause = '{cause}') AS largest_cause_flights)"
        for cause, column in DELAY_CAUSE_COLUMNS.items()
    )
    total_delay = " + ".join(
        f"causes[{index}].total" for index in range(len(DELAY_CAUSE_COLUMNS))
    )
    return (
        flights.where(
            f"NOT cancelled AND greatest({', '.join(DELAY_CAUSE_COLUMNS.values())}) > 0"
        )
        .select(
            "*",
            *named_columns(
                first_cause=labels.first_cause(), largest_cause=labels.largest_cause()
            ),
        )
        .groupBy("carrier_code", "origin_code")
        .agg(*named_columns(causes=f"array({cause_structs})"))
        .selectExpr(
            "carrier_code",
            "origin_code",
            f"{total_delay} AS all_causes",
            "inline(causes)",
        )
        .where("flights > 0")
        .selectExpr(
            "carrier_code",
            "origin_code",
            "cause",
            "flights",
            "cast(total * 0.01 AS decimal(22,2)) AS total_minutes",
            f"{percent('cast(total AS decimal(20,0))', 'all_causes')} AS minutes_pct",
            "first_cause_flights",
            "largest_cause_flights",
        )
    )


def compute_exact_route_percentiles(flights: DataFrame) -> DataFrame:
    """Compute the exact p50, p90 and p99 of arrival delay per route and carrier.

    Uses a histogram, so the cost per route scales with distinct delay values, not flight count.
    """
    route_keys = ["origin_code", "dest_code", "carrier_code"]
    percentile_exprs = {
        f"p{percentile}_min": f"min(if(up_to * 100 >= total * {percentile}, arr_delay_min, NULL))"
        for percentile in (50, 90, 99)
    }
    return (
        flights.where("NOT cancelled AND arr_delay_min IS NOT NULL")
        .groupBy(*route_keys, "arr_delay_min")
        .agg(*named_columns(frequency="count(*)"))
        .selectExpr(
            "*",
            f"sum(frequency) {over(route_keys, ['arr_delay_min'])} AS up_to",
            f"sum(frequency) OVER (PARTITION BY {', '.join(route_keys)}) AS total",
        )
        .groupBy(*route_keys)
        .agg(
            *named_columns(
                flights="sum(frequency)",
                **percentile_exprs,
                max_min="max(arr_delay_min)",
            )
        )
    )


def compute_rolling_delay_rates(
    flights: DataFrame, window_days: tuple[int, ...] = (7, 28)
) -> DataFrame:
    """Compute each origin's daily flight counts and delay rates over trailing calendar-day windows."""
    rolling_exprs = []
    for days in window_days:
        window = over(["origin_code"], ["flight_dt"], f"RANGE {days - 1} PRECEDING")
        delay_rate = percent(f"sum(delayed_flights) {window}", f"sum(flights) {window}")
        rolling_exprs += [
            f"sum(flights) {window} AS flights_{days}d",
            f"{delay_rate} AS delayed_pct_{days}d",
        ]
    return (
        flights.where(
            "NOT cancelled AND origin_code IS NOT NULL AND flight_dt IS NOT NULL"
        )
        .groupBy("origin_code", "flight_dt")
        .agg(
            *named_columns(
                flights="count(*)", delayed_flights=f"count_if({IS_DELAYED})"
            )
        )
        .selectExpr("*", *rolling_exprs)
    )


def find_disruption_streaks(flights: DataFrame) -> DataFrame:
    """Find consecutive days with at least two, and at least 25%, of an origin's flights disrupted."""
    disrupted_days = (
        flights.dropna(subset=["origin_code", "flight_dt", "cancelled"])
        .groupBy("origin_code", "flight_dt")
        .agg(
            *named_columns(
                scheduled="count(*)",
                disrupted=f"count_if({labels.IS_DISRUPTED})",
                called_off="count_if(cancelled)",
            )
        )
        .where("disrupted >= 2 AND disrupted * 4 >= scheduled")
    )
    return collapse_runs(
        disrupted_days,
        keys=["origin_code"],
        order=["flight_dt"],
        continues="flight_dt = lag(flight_dt) {window} + 1",
        folds={
            "start_dt": "min(flight_dt)",
            "end_dt": "max(flight_dt)",
            "length_days": "int(count(*))",
            "flights": "sum(scheduled)",
            "disrupted_flights": "sum(disrupted)",
            "cancelled_flights": "sum(called_off)",
            "worst_dt": "min(struct(-disrupted, flight_dt)).flight_dt",
        },
    )


def rank_most_delayed_services(
    flights: DataFrame, top_n: int = 10, min_flights: int = 10
) -> DataFrame:
    """Return each carrier's ``top_n`` scheduled services by delay rate, using current reports."""
    service_keys = ["carrier_flight_number", "origin_code", "dest_code"]
    rank_window = over(
        ["carrier_code"], ["delayed_pct DESC", "flights DESC", *service_keys]
    )
    return (
        current_reports(flights, "dest_code", "dep_delay_min", "cancelled")
        .where("NOT cancelled")
        .dropna(subset=["carrier_code", *service_keys])
        .groupBy("carrier_code", *service_keys)
        .agg(
            *named_columns(
                flights="count(*)",
                delayed_flights=f"count_if({IS_DELAYED})",
                delayed_pct=percent(f"count_if({IS_DELAYED})", "count(*)"),
                avg_delay_mins=mean("dep_delay_min"),
            )
        )
        .where(f"flights >= {min_flights}")
        .selectExpr(
            "carrier_code",
            f"row_number() {rank_window} AS place",
            "* EXCEPT (carrier_code)",
        )
        .where(f"place <= {top_n}")
    )

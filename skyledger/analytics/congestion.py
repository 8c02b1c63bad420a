"""Airport congestion, measured as the number of aircraft taxiing out concurrently."""

from __future__ import annotations

from pyspark.sql import DataFrame

from skyledger.functions.clocks import add_minutes, utc_date
from skyledger.functions.expressions import named_columns
from skyledger.functions.measures import divide_hundredths
from skyledger.operators.ordered import with_running_total
from skyledger.plans.timelines import with_departures
from skyledger.plans.versions import current_reports


def compute_daily_taxi_queues(flights: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute the peak and mean taxi queue length at departure, per origin and UTC date.

    A flight is queued from departure (inclusive) to takeoff (exclusive). Queue length is a running
    total of these +1 and -1 events, which avoids a self-join.
    """
    taxiing_flights = current_reports(
        flights, "scheduled_dep_tm", "dep_delay_min", "taxi_out_min", "cancelled"
    ).where("NOT cancelled AND origin_code IS NOT NULL AND taxi_out_min > 0")
    takeoff_sql = add_minutes("departure", "taxi_out_min")
    queue_events = (
        with_departures(taxiing_flights, zones)
        .where("scheduled_departure IS NOT NULL")
        .selectExpr(
            "origin_code",
            f"stack(2, departure, 1, {takeoff_sql}, -1) AS (moment, step)",
        )
        .groupBy("origin_code", "moment")
        .agg(*named_columns(joining="count_if(step > 0)", leaving="count_if(step < 0)"))
    )
    queue_lengths = with_running_total(
        queue_events,
        ["origin_code"],
        ["moment"],
        utc_date("moment"),
        "joining - leaving",
        name="queue",
    )
    return (
        queue_lengths.where("joining > 0")
        .groupBy("origin_code", *named_columns(departure_date=utc_date("moment")))
        .agg(
            *named_columns(
                departures="sum(joining)",
                peak_queue="max(queue)",
                peak_at="min(struct(-queue, moment)).moment",
                avg_queue=divide_hundredths(
                    "sum(queue * joining) * 100BD", "sum(joining)"
                ),
            )
        )
    )

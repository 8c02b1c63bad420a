from __future__ import annotations

import random
from datetime import UTC, date, datetime, time, timedelta
from zoneinfo import ZoneInfo

from skyledger.operators.frames import create_local_df
from skyledger.plans.facts import performed_fact
from skyledger.plans.timelines import build_gate_to_gate_timeline
from skyledger.plans.zones import known_zone_names
from tests.builders import (
    make_airports_df,
    flight,
    make_staged_flights_df,
    make_timezones_df,
)

TIMEZONES = {
    "NYC": "America/New_York",
    "LAX": "America/Los_Angeles",
    "GUM": "Pacific/Guam",
    "LDH": "Australia/Lord_Howe",
    "HAV": "America/Havana",
    "CXI": "Pacific/Kiritimati",
    "PPG": "Pacific/Pago_Pago",
    "UTC": "UTC",
}


def test_local_departure_times_convert_to_utc(spark):
    cases = [
        ("2024-03-01", "930", "NYC", 0, "2024-03-01 14:30"),
        ("2024-03-01", "5", "NYC", None, "2024-03-01 05:05"),
        ("2024-03-01", "2400", "NYC", 0, "2024-03-02 05:00"),
        ("2024-03-01", "2350", "LAX", 20, "2024-03-02 08:10"),
        ("2024-03-01", "0700", "GUM", 0, "2024-02-29 21:00"),
        ("2024-03-10", "0230", "NYC", 0, "2024-03-10 07:30"),
        ("2024-11-03", "0130", "NYC", 0, "2024-11-03 06:30"),
        ("2024-03-10", "0130", "NYC", 60, "2024-03-10 07:30"),
        ("2024-03-01", "1200", "unlisted", 1.5, "2024-03-01 12:01:30"),
        ("2024-03-01", "1275", "NYC", 0, None),
        ("2024-03-01", "1200", "BAD", 0, None),
    ]
    flights = [
        flight(
            flight_dt=date.fromisoformat(day),
            scheduled_dep_tm=dep_time,
            origin_code=origin,
            dep_delay_min=delay,
        )
        for day, dep_time, origin, delay, _ in cases
    ]
    timezones_df = make_timezones_df(spark, **TIMEZONES, BAD="+02:00")
    fact_df = performed_fact(
        make_staged_flights_df(spark, flights), make_airports_df(spark), timezones_df
    )
    assert fact_df.toArrow()["flight_dttm_local"].to_pylist() == [
        expected_utc and datetime.fromisoformat(expected_utc).replace(tzinfo=UTC)
        for *_, expected_utc in cases
    ]


def _local_to_utc(day: date, minutes: int, airport_code: str) -> datetime:
    local_time = datetime.combine(
        day, time(), ZoneInfo(TIMEZONES[airport_code])
    ) + timedelta(minutes=minutes)
    return max(local_time.replace(fold=fold).astimezone(UTC) for fold in (0, 1))


def test_timestamps_match_zoneinfo_around_dst_transitions(spark):
    rng = random.Random(7)
    dst_transitions = [
        date(2024, 3, 10),
        date(2024, 4, 7),
        date(2024, 10, 6),
        date(2024, 11, 3),
    ]
    minutes = [*range(0, 240, 10), *range(240, 1441, 120)]
    flights, expected = [], []
    for _ in range(20_000):
        day = rng.choice(dst_transitions) + timedelta(rng.randint(-2, 1))
        origin, dest = rng.choices(list(TIMEZONES), k=2)
        dep_minutes, arr_minutes = rng.choices(minutes, k=2)
        departure = _local_to_utc(day, dep_minutes, origin)
        arrival_candidates = (
            _local_to_utc(day + timedelta(n), arr_minutes, dest) for n in range(-1, 3)
        )
        expected.append(
            (departure, next((t for t in arrival_candidates if t > departure), None))
        )
        flights.append(
            flight(
                flight_dt=day,
                origin_code=origin,
                dest_code=dest,
                scheduled_dep_tm=f"{dep_minutes // 60}{dep_minutes % 60:02}",
                scheduled_arr_tm=f"{arr_minutes // 60}{arr_minutes % 60:02}",
            )
        )
    timeline_df = build_gate_to_gate_timeline(
        make_staged_flights_df(spark, flights), make_timezones_df(spark, **TIMEZONES)
    )
    rows = timeline_df.toArrow().sort_by("flight_raw_id").to_pylist()
    assert [
        (row["scheduled_departure"], row["scheduled_arrival"]) for row in rows
    ] == expected


def test_spark_resolves_every_known_timezone(spark):
    zone_names = known_zone_names(spark)
    assert {"UTC", "US/Eastern", "EST"} <= zone_names
    assert not {"PST", "utc", "localtime", "SystemV/EST5"} & zone_names
    timezones_df = create_local_df(
        spark, [{"zone": name} for name in zone_names], "zone string"
    )
    assert all(
        row[0]
        for row in timezones_df.selectExpr("to_utc_timestamp(now(), zone)").collect()
    )

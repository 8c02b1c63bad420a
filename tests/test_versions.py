"""Tests for deduplicating flight reports to the latest version of each flight."""

from __future__ import annotations

from datetime import timedelta

import pytest

from skyledger.plans import versions
from tests.builders import LOADED_AT, flight, make_staged_flights_df
from tests.comparison import collect_row_counts

EXPECTED_CURRENT_FLIGHTS = {
    (2, "N2", 2, False): 1,
    **{(raw_id, "N1", 1, True): 1 for raw_id in (3, 4, 5)},
}


def collect_current_flights(spark):
    reports = [
        flight(),
        flight(tail_num="N2", loaded_at=LOADED_AT + timedelta(days=1)),
        flight(carrier_code="C2"),
        *[flight(origin_code=None)] * 2,
    ]
    current_df = versions.get_current_versions(make_staged_flights_df(spark, reports))
    is_first_version = "first_loaded_at = loaded_at"
    return collect_row_counts(
        current_df.selectExpr("flight_raw_id", "tail_num", "reports", is_first_version)
    )


def test_deduplication_only_compares_flights_with_multiple_reports(spark, monkeypatch):
    compared_ids = []
    original_current_reports = versions.current_reports

    def spy_current_reports(flights, *columns, **kwargs):
        compared_ids.extend(row.flight_raw_id for row in flights.collect())
        return original_current_reports(flights, *columns, **kwargs)

    monkeypatch.setattr(versions, "current_reports", spy_current_reports)
    assert collect_current_flights(spark) == EXPECTED_CURRENT_FLIGHTS
    assert sorted(compared_ids) == [1, 2]


def test_hash_collisions_do_not_merge_distinct_flights(spark, monkeypatch):
    monkeypatch.setattr(versions, "_FLIGHT_HASH", "length(carrier_code) AS flight_hash")
    assert collect_current_flights(spark) == EXPECTED_CURRENT_FLIGHTS


@pytest.mark.usefixtures("without_broadcasts")
def test_result_is_unchanged_when_duplicates_exceed_broadcast_limit(spark):
    assert collect_current_flights(spark) == EXPECTED_CURRENT_FLIGHTS

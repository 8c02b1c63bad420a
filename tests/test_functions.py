from __future__ import annotations

from datetime import UTC, date, datetime
from decimal import Decimal

import pytest

from skyledger.functions import cleaning, clocks, labels, measures
from skyledger.functions.expressions import is_one_of, literal
from skyledger.operators.frames import create_local_df
from skyledger.schemas import DELAY_CAUSE_COLUMNS
from skyledger.sources.landing import folder_date_expr
from tests.builders import flight, make_staged_flights_df


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def evaluate(request, spark):
    """Evaluate a SQL expression for each given value of ``x``, with ANSI mode on and off."""
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", request.param)

    def evaluate_expression(expression, values, sql_type="string"):
        df = create_local_df(
            session, [{"x": value} for value in values], f"x {sql_type}"
        )
        return dict(df.selectExpr("x", expression).collect())

    return evaluate_expression


INVALID_NUMBER_CASES = dict.fromkeys(
    [None, "", " ", "NA", "NaN", "Infinity", "true", "1d", "1_0", "1\n", "١", "."]
)


def test_parse_decimal_rounds_half_away_from_zero_and_returns_null_on_overflow(
    evaluate,
):
    valid_cases = {
        "007": "7",
        " .5 ": "0.5",
        "6.": "6",
        "+1e2": "100",
        "1.005": "1.01",
        "-1.005": "-1.01",
        "1.00499999999999999999": "1",
        "9999999999.994": "9999999999.99",
        "0e99": "0",
        "1e-999999999": "0",
    }
    expected = {text: Decimal(value) for text, value in valid_cases.items()}
    expected |= INVALID_NUMBER_CASES | dict.fromkeys(["9999999999.995", "1e999999999"])
    assert evaluate(cleaning.parse_decimal("x", "decimal(12,2)"), expected) == expected


def test_parse_integer_rejects_decimal_points_and_exponents(evaluate):
    expected = {
        " -007 ": -7,
        "+5": 5,
        "1.0": None,
        "1e2": None,
        "2147483648": None,
    } | INVALID_NUMBER_CASES
    assert evaluate(cleaning.parse_integer("x", "int"), expected) == expected


def test_flag_is_true_only_for_numeric_one(evaluate):
    expected = {
        "1": True,
        "1.00": True,
        "10e-1": True,
        "1.004": False,
        "2": False,
    } | INVALID_NUMBER_CASES
    assert evaluate(cleaning.flag("x"), expected) == expected


def test_calendar_date_rejects_invalid_dates_and_extra_characters(evaluate):
    invalid = [
        "2023-02-29",
        "2024-03",
        " 2024-03-01",
        "2024-03-01T",
        "2024-03-01\n",
        "0000-01-01",
    ]
    expected = {"2024-2-29": date(2024, 2, 29)} | dict.fromkeys(invalid)
    assert evaluate(cleaning.calendar_date("x"), expected) == expected


def test_text_preserves_na_markers_treated_as_null_in_timezone_file(evaluate):
    values = ["", " ", "NA", "na", "#N/A N/A"]
    assert list(evaluate(cleaning.text("x"), values).values()) == [None, *values[1:]]
    cleaned = evaluate(cleaning.null_if_missing("x"), values)
    assert list(cleaned.values()) == [None, " ", None, "na", None]


def test_clock_times_are_padded_or_truncated_to_four_digits(evaluate):
    expected = {"930": 570, "5": 5, "": 0, "12345": 754, "2400": 1440}
    expected |= dict.fromkeys(["2401", "1275", "930.0", "9:30", " 930", "-930", None])
    assert evaluate(clocks.clock_minutes("x"), expected) == expected


def test_date_parts_use_utc_with_sunday_as_zero(evaluate):
    timestamp_expr = "timestamp_micros(x)"
    date_expr = clocks.utc_date(timestamp_expr)
    parts_expr = f"struct({date_expr}, {clocks.utc_hour(timestamp_expr)}, {clocks.day_of_week(date_expr)})"
    expected = {
        -1: (date(1969, 12, 31), 23, 3),
        3 * 86400 * 10**6: (date(1970, 1, 4), 0, 0),
    }
    assert evaluate(parts_expr, expected, "bigint") == expected


def test_quotients_are_rounded_only_once(evaluate):
    assert evaluate(
        measures.divide_hundredths("10000", "x"), [20001, 20000, 0], "bigint"
    ) == {
        20001: Decimal("0.00"),
        20000: Decimal("0.01"),
        0: None,
    }
    assert evaluate(measures.divide_hundredths("x", "2"), [-1, -4], "bigint") == {
        -1: Decimal("-0.01"),
        -4: Decimal("-0.02"),
    }


def test_distance_band_and_delay_bucket_boundaries(evaluate):
    bands = {
        499.99: "short",
        500: "medium",
        1499.99: "medium",
        1500: "long",
        None: "long",
    }
    assert evaluate(labels.flight_range("x"), bands, "double") == bands
    buckets = {14.99: 0, 15: 1, -3: -1, -99: -2, 180: 12, 999: 12, None: None}
    assert evaluate(labels.bucket_index("x", 15, -2, 12), buckets, "double") == buckets


def test_folder_date_accepts_nested_files_and_rejects_invalid_paths(evaluate):
    invalid_paths = [
        "a_b/2026-02-30/f.csv.gz",
        "aXb/2026-03-01/f.csv.gz",
        "a_b/2026-03-01/f.CSV.GZ",
        None,
    ]
    expected = {"a_b/2026-03-01/x y/f.csv.gz": date(2026, 3, 1)} | dict.fromkeys(
        invalid_paths
    )
    assert evaluate(folder_date_expr("x", "/a_b/"), expected) == expected


def test_sql_literals_handle_quotes_nulls_and_timestamps(evaluate):
    special_text = "it's a \\' ${trap}"
    matches = evaluate(is_one_of("x", [special_text, None]), [special_text, None, "it"])
    assert matches == {special_text: True, None: True, "it": False}
    timestamp_literal = literal(datetime(1970, 1, 1, 0, 0, 1, 5, tzinfo=UTC))
    assert evaluate(f"unix_micros({timestamp_literal})", [""]) == {"": 1_000_005}


@pytest.mark.parametrize(
    ("delay", "causes", "reason"),
    [
        (60, (1, 59, 0, 0, 0), "CARRIER"),
        (60, (0, 5, 55, 0, 0), "WEATHER"),
        (0, (0, 0, 20, 0, 0), "NAS"),
        (30, (None, None, None, 5, 25), "SECURITY"),
        (30, (0, 0, 0, 0, 30), "LATE_AIRCRAFT"),
        (5, (None, None, 0, None, None), "UNKNOWN"),
        (5, (-1, 0, 0, 0, 0), None),
        (None, (0, 0, 0, 0, 0), None),
    ],
)
def test_delay_reason_is_first_positive_cause(spark, delay, causes, reason):
    df = make_staged_flights_df(
        spark,
        [
            flight(
                dep_delay_min=delay, **dict(zip(DELAY_CAUSE_COLUMNS.values(), causes))
            )
        ],
    )
    assert df.selectExpr(labels.delay_reason()).first()[0] == reason


def test_folder_date_is_parsed_without_regexp_extract(evaluate):
    expected = {
        "flights/2026-03-01/.csv.gz": date(2026, 3, 1),
        "flights/2026-03-01/a\nb/c.csv.gz": date(2026, 3, 1),
        "flights/2026-03-01.csv.gz": None,
        "flights/2026-03-011/a.csv.gz": None,
        "flights/2026-03-01/a.csv.gz\n": None,
    }
    assert evaluate(folder_date_expr("x"), expected) == expected
    assert "regexp_extract" not in folder_date_expr("x")

"""Strict typing of raw CSV text."""

from datetime import date, datetime

import pytest

from dailygrid.functions.parsing import strict_date, strict_double, strict_long, strict_utc_timestamp


def parse(spark, parser, values):
    df = spark.createDataFrame([(v,) for v in values], "raw string")
    value, bad = parser("raw")
    return [(r[0], r[1]) for r in df.select(value.alias("v"), bad.alias("b")).collect()]


def test_integers(spark):
    good = ["7", "007", "+7", " 7 ", "-3", "9223372036854775807"]
    bad = ["795220.0", "abc", "", "1_000", "12.0", "9223372036854775808", "+ 7", "7a"]
    result = parse(spark, strict_long, good + bad)
    assert [v for v, _ in result[: len(good)]] == [7, 7, 7, 7, -3, 9223372036854775807]
    assert all(not b for _, b in result[: len(good)])
    assert all(b and v is None for v, b in result[len(good):])


def test_prices(spark):
    good = ["12", "12.00", "12.0", "-1.5", "0", "1e3", ".5"]
    bad = ["abc", "", "nan", "inf", "-inf", "12.99 EUR", "1_000.0", "1e999", " 12"]
    result = parse(spark, strict_double, good + bad)
    assert [v for v, _ in result[: len(good)]] == [12.0, 12.0, 12.0, -1.5, 0.0, 1000.0, 0.5]
    assert all(b for _, b in result[len(good):])


def test_order_dates(spark):
    good = ["2025-01-05", "2024-02-29"]
    bad = ["2025/01/05", "31.01.2025", "", "2025-01-05 10:00:00", "2025-1-5", "2025-02-30", "2025-13-01"]
    result = parse(spark, strict_date, good + bad)
    assert [v for v, _ in result[:2]] == [date(2025, 1, 5), date(2024, 2, 29)]
    assert all(b for _, b in result[2:])


def test_timestamps(spark):
    cases = {
        "2025-01-05T10:00:00Z": datetime(2025, 1, 5, 10),
        "2025-01-05T10:00:00": datetime(2025, 1, 5, 10),
        "2025-01-05T11:00:00+01:00": datetime(2025, 1, 5, 10),
        "2025-01-05T08:30:00-01:30": datetime(2025, 1, 5, 10),
        "2025-01-05T10:00:00.123456Z": datetime(2025, 1, 5, 10, 0, 0, 123456),
        "2025-01-01T00:30:00+01:00": datetime(2024, 12, 31, 23, 30),
    }
    bad = ["yesterday", "not a time", "2025-01-32T10:00:00Z", "2025-01-05T24:00:00", "2025-01-05T10:00:60", "2025-01-05 10:00:00", "2025-01-05T10:00:00.1234567"]
    result = parse(spark, strict_utc_timestamp, list(cases) + bad + [""])
    assert [v for v, _ in result[: len(cases)]] == list(cases.values())
    assert all(not b for _, b in result[: len(cases)])
    assert all(b for _, b in result[len(cases): -1])
    assert result[-1] == (None, False)


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kolkata"])
def test_timestamps_do_not_depend_on_session_zone(spark, zone):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        assert parse(spark, strict_utc_timestamp, ["2025-03-09T02:30:00Z"]) == [(datetime(2025, 3, 9, 2, 30), False)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)

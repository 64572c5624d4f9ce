"""Golden cases for the column functions every job shares."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from coffer.functions.amounts import amount_reject_reason, parse_amount, scale_units
from coffer.functions.calendar import end_of_day, epoch_to_timestamp, sunday_week, week_start
from coffer.functions.keys import address_key, coin_key, exchange_key


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()[0]


@pytest.mark.parametrize(
    "text, expected",
    [
        ("1.5", Decimal("1.5")),
        ("  12.25 \n", Decimal("12.25")),
        ("-0", Decimal("0")),
        ("0.000", Decimal("0")),
        ("1.2e-07", Decimal("1.2E-7")),
        ("1E+3", Decimal("1000")),
        (".5", Decimal("0.5")),
        ("5.", Decimal("5")),
        ("-111.1", Decimal("-111.1")),
        ("123456789012345678901", None),  # 21 integer digits
        ("0.0000000000000000001", None),  # 19 fraction digits
        ("1.10000000000000000000", Decimal("1.1")),  # trailing zeros do not count
        ("1e-19", None),
        ("0e999999999999", Decimal("0")),
        ("1,204.55", None),
        ("12.5 BTC", None),
        ("NaN", None),
        ("N/A", None),
        ("-", None),
        ("", None),
        (None, None),
    ],
)
def test_parse_amount(spark, text, expected):
    got = one(spark, parse_amount(F.col("v")), text)
    assert got == expected if expected is not None else got is None


@pytest.mark.parametrize(
    "text, reason",
    [(" ", "empty"), (None, "empty"), ("null", "not_a_number"), ("1,0", "not_a_number"),
     ("1" * 21, "out_of_range"), ("7", None), ("-2.5E3", None)],
)
def test_amount_reject_reason(spark, text, reason):
    assert one(spark, amount_reject_reason(F.col("v")), text) == reason


def test_scale_units_is_exact(spark):
    # the worked example of 6-decimal units, and a wei amount far beyond a long
    assert one(spark, scale_units(F.col("v"), 6), "456789002233") == Decimal("456789.002233")
    assert one(spark, scale_units(F.col("v"), 18), "61737305780917846046343") == Decimal("61737.305780917846046343")
    assert one(spark, scale_units(F.col("v"), 18), "0000000000000000001") == Decimal("1E-18")
    assert one(spark, scale_units(F.col("v"), 6), "12a") is None


def test_keys(spark):
    assert one(spark, exchange_key(F.col("v")), "  Foo.Pro \t") == "foo.pro"
    assert one(spark, coin_key(F.col("v")), " usdt") == "USDT"
    assert one(spark, address_key(F.col("v")), " 0XABcd ") == "0xabcd"
    assert one(spark, address_key(F.col("v")), "1AbC") == "1AbC"


@pytest.mark.parametrize(
    "day, week",
    [
        ("2022-01-01", 0),  # a Saturday before the year's first Sunday
        ("2022-01-02", 1),  # the first Sunday
        ("2024-12-31", 52),
        ("2025-01-01", 0),  # the week spanning New Year splits
        ("2023-01-01", 1),  # the year starts on a Sunday
    ],
)
def test_sunday_week(spark, day, week):
    assert one(spark, sunday_week(F.col("v").cast("date")), day) == week


def test_calendar(spark):
    assert one(spark, week_start(F.col("v").cast("timestamp_ntz")), "2024-07-03 10:00:00") == dt.date(2024, 6, 30)
    assert one(spark, epoch_to_timestamp(F.col("v").cast("bigint")), "1671496111") == dt.datetime(2022, 12, 20, 0, 28, 31)
    assert one(spark, end_of_day(F.col("v").cast("date")), "2024-02-29") == dt.datetime(2024, 2, 29, 23, 59, 59)

"""Money arithmetic up to the limits of decimal(38,18), with ANSI mode on and off."""

from __future__ import annotations

import decimal
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from coffer.plans.reports import current_reserves

decimal.getcontext().prec = 80
AMOUNTS = [
    "0", "1", "-1", "0.000000000000000001", "-0.000000000000000001", "0.005", "0.015", "-0.005", "1500000000.123456789012345678",
    "20000000000", "-20000000000.5", "9999999999999999999.999999999999999999", "10000000000000000000",
    "99999999999999999999.999999999999999999", "-99999999999999999999.999999999999999998", "12345678901234567890.000000000000000001",
]


@pytest.fixture(params=["true", "false"])
def ansi(spark, request):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield
    spark.conf.set("spark.sql.ansi.enabled", before)


def pairs(spark):
    rows = [(Decimal(a), Decimal(b)) for a in AMOUNTS for b in AMOUNTS]
    return spark.createDataFrame(rows, "a decimal(38,18), b decimal(38,18)")


def test_an_exchange_holds_more_than_one_balance_can_say(spark, ansi):
    balance, at = "60000000000000000000.000000000000000005", "timestamp_ntz'2024-01-01 00:00:00'"
    ids = spark.range(5).select(F.col("id").alias("seq"), F.concat(F.lit("a"), "id").alias("address"), F.expr(at).alias("create_time"))
    registry = ids.withColumns({"exchange": F.lit("acme")})
    held = ids.withColumns({"coin": F.when(F.col("seq") < 3, "USDT").otherwise("ETH"), "balance": F.lit(balance), "source": F.lit("s")})
    feed = spark.createDataFrame([(1, "acme", "BTC", "BTC", "0.000000015", "s")], "seq long, exchange string, chain string, coin string, balance string, source string")
    row = current_reserves(registry, held, feed.withColumn("create_time", F.expr(at)), "43000.5", "2250.25").first()
    one = Decimal(balance)
    total = 3 * one + 2 * one * Decimal("2250.25") + Decimal("0.000000015") * Decimal("43000.5")
    assert row.USDT_reserves == 18 * 10**19 and row.ETH_reserves == 12 * 10**19 and row.BTC_reserves == Decimal("0.00000002")
    assert row.total_reserves_USD == total.quantize(Decimal("0.01"), decimal.ROUND_HALF_EVEN)

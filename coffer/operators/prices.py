"""Prices: daily USD ticks, ticker lookups and venue price resolution.

Ticker and stable-asset tables are fixed-size reference data (a few hundred
rows whatever the data volume), so they are broadcast.  Price history grows
only with the number of days covered.
"""

from __future__ import annotations

from decimal import Decimal, localcontext

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StructField, StructType

from coffer.functions.calendar import epoch_to_timestamp
from coffer.functions.keys import coin_key
from coffer.operators.captures import is_json

PRICE = DecimalType(38, 10)
QUOTES = ("USD", "USDT", "BTC", "ETH")

_TICKER_FIELDS = StructType([StructField("price", PRICE), StructField("fiat", PRICE)])


def daily_usd_prices(price_ticks: DataFrame) -> DataFrame:
    """One USD price per asset and UTC day: that of the tick with the highest id.

    The id, not the time of day, decides; a null price on the winning tick
    stays null.
    """
    ticks = price_ticks.select(
        coin_key("base").alias("base"),
        F.to_date(epoch_to_timestamp(F.col("timestamp"))).alias("date"),
        "usd_price",
        "id",
    )
    return ticks.groupBy("base", "date").agg(
        F.max_by("usd_price", "id").alias("usd_price"), F.max("id").alias("id")
    )


def resolve_tickers(ticker_index: DataFrame, ticker_bodies: DataFrame) -> DataFrame:
    """Price of every indexed venue pair, read from its ticker payload.

    A USD quote on a real venue reads the ``fiat`` field; everything else,
    including the composite (averaging) venue, reads ``price``.  Numbers are
    decoded straight into decimals, so no digit passes through a double.
    Missing bodies, broken JSON, text after the JSON and non-numeric fields give null.
    """
    bodies = ticker_bodies.select(
        "ticker_id", F.when(is_json(), F.from_json("body", _TICKER_FIELDS, {"mode": "PERMISSIVE"})).alias("t")
    )
    joined = ticker_index.join(F.broadcast(bodies), "ticker_id", "left")
    use_fiat = (F.col("quote") == "USD") & ~F.coalesce(F.col("is_composite"), F.lit(False))
    return joined.select(
        "venue",
        "base",
        "quote",
        F.when(use_fiat, F.col("t.fiat")).otherwise(F.col("t.price")).cast(PRICE).alias("price"),
    )


def _stable_flags(pairs: DataFrame, stable_assets: DataFrame, venue_col: str, currency_col: str, name: str) -> DataFrame:
    everywhere = stable_assets.where(F.col("venue").isNull()).select(
        coin_key("currency").alias("_c")
    ).distinct().withColumn("_all", F.lit(True))
    per_venue = stable_assets.where(F.col("venue").isNotNull()).select(
        F.col("venue").alias("_v"), coin_key("currency").alias("_c")
    ).distinct().withColumn("_one", F.lit(True))
    out = pairs.join(F.broadcast(everywhere), pairs[currency_col] == F.col("_c"), "left").drop("_c")
    out = out.join(
        F.broadcast(per_venue), (out[venue_col] == F.col("_v")) & (out[currency_col] == F.col("_c")), "left"
    ).drop("_v", "_c")
    return out.withColumn(name, F.coalesce(F.col("_all"), F.col("_one"), F.lit(False))).drop("_all", "_one")


def rounded_ratio(base: Decimal, quote: Decimal) -> Decimal | None:
    """``base / quote`` rounded once, half-even, to 10 places; None if that doesn't fit a price."""
    places = PRICE.scale
    with localcontext(prec=100):  # more digits than any of these numbers has
        over, under = int(base.scaleb(2 * places)), int(quote.scaleb(places))
        ratio, rest = divmod(over, under) if under > 0 else divmod(-over, -under)
        ratio += 2 * rest > abs(under) or (2 * rest == abs(under) and ratio % 2)
        return Decimal(ratio).scaleb(-places) if abs(ratio) < 10**PRICE.precision else None


def price_ratio(base: Column, quote: Column) -> Column:
    """One price divided by another, exactly; null where one is missing.

    Spark's own division keeps fewer places the larger the numbers, and so would
    round twice.  The price tables are small and fixed, so this runs on few rows.
    """
    def ratios(bases: pa.Array, quotes: pa.Array) -> pa.Array:
        pairs = zip(bases.to_pylist(), quotes.to_pylist())
        found = [rounded_ratio(b, q) if b is not None and q else None for b, q in pairs]
        return pa.array(found, pa.decimal128(PRICE.precision, PRICE.scale))

    return F.arrow_udf(ratios, PRICE)(base, quote)


def resolve_prices(ticker_index: DataFrame, ticker_bodies: DataFrame, stable_assets: DataFrame) -> DataFrame:
    """Price each base on each venue against USD, USDT, BTC and ETH.

    Rules, in order: the same asset is 1; a stable quote counts as USD; a
    stable base against USD is 1; the venue's direct ticker; for a non-USD
    quote, base/USD divided by quote/USD (each leg by the same rules), rounded
    half-even to 10 places.  A missing or zero price gives null.  Every step
    is a join against small broadcast tables; the one-level recursion of the
    cross rate is spelled out, so there is no loop.
    """
    direct = (
        resolve_tickers(ticker_index, ticker_bodies)
        .where(F.col("price").isNotNull() & (F.col("price") != 0))
        .groupBy("venue", "base", "quote")
        .agg(F.first("price").alias("price"))
    )
    pairs = ticker_index.select("venue", "base").distinct().withColumn(
        "quote", F.explode(F.array(*[F.lit(q) for q in QUOTES]))
    )
    pairs = _stable_flags(pairs, stable_assets, "venue", "quote", "quote_stable")
    pairs = _stable_flags(pairs, stable_assets, "venue", "base", "base_stable")
    pairs = pairs.withColumn("q", F.when(F.col("quote_stable"), F.lit("USD")).otherwise(F.col("quote")))

    def lookup(df: DataFrame, base_col: str, quote_col: str | None, name: str) -> DataFrame:
        d = direct.select(
            F.col("venue").alias("_v"), F.col("base").alias("_b"), F.col("quote").alias("_q"), F.col("price").alias(name)
        )
        quote_match = (F.col("_q") == F.col(quote_col)) if quote_col else (F.col("_q") == F.lit("USD"))
        cond = (df["venue"] == F.col("_v")) & (df[base_col] == F.col("_b")) & quote_match
        return df.join(F.broadcast(d), cond, "left").drop("_v", "_b", "_q")

    pairs = lookup(pairs, "base", "q", "direct")
    pairs = lookup(pairs, "base", None, "base_usd_direct")
    pairs = lookup(pairs, "q", None, "quote_usd_direct")
    pairs = _stable_flags(pairs, stable_assets, "venue", "q", "q_stable")
    one = F.lit(1).cast(PRICE)
    base_leg = F.when(F.col("base") == "USD", one).when(F.col("base_stable"), one).otherwise(F.col("base_usd_direct"))
    quote_leg = F.when(F.col("q") == "USD", one).when(F.col("q_stable"), one).otherwise(F.col("quote_usd_direct"))
    cross = price_ratio(base_leg.cast(PRICE), quote_leg.cast(PRICE))
    price = (
        F.when(F.col("base") == F.col("quote"), one)
        .when(F.col("base_stable") & (F.col("q") == "USD"), one)
        .when(F.col("direct").isNotNull(), F.col("direct"))
        .when(F.col("q") != "USD", cross)
    )
    return pairs.select("venue", "base", "quote", price.cast(PRICE).alias("price"))

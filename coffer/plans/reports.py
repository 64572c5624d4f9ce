"""Reserve reports: current, weekly, week-over-week, daily and latest-day.

Each report is one logical plan: typed scans, the latest snapshot per key and
period, attribution to exchanges, a sum per exchange, then a small pivot.  The
only large shuffles are the ones that choose latest snapshots (on address and
coin, or exchange and coin) and the registry join; everything after the
exchange aggregate has one row per exchange and period.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coffer.functions.amounts import AMOUNT
from coffer.functions.calendar import date_literal, sunday_week, ts_literal, week_start
from coffer.functions.formatting import (
    CENTS, REPORT_SCALE, exact_difference, price_literal, rounded, rounded_sum, rounded_value, total_value, value_of,
)
from coffer.functions.keys import exchange_key
from coffer.operators.holdings import (
    COINS,
    address_observations,
    address_owners,
    attributed_closes,
    exchange_observations,
    exchange_totals,
    pivot_coins,
    with_day,
)
from coffer.operators.prices import daily_usd_prices
from coffer.sinks.files import write_prices_csv, write_report_csv
from coffer.sinks.workspace import materialize, new_location
from coffer.sources.tables import Tables


from coffer.plans.sql_common import closes, coin_sum, ex

_WIDE = f"""{coin_sum('BTC')} AS btc, {coin_sum('ETH')} AS eth, {coin_sum('USDT')} AS usdt,
       max(create_time) AS update_time"""

# Current reserves at btc_usd = 43000.5 and eth_usd = 2250.25, as reference SQL for the tests.
CURRENT_RESERVES_SQL = f"""WITH {closes()},
wide AS (SELECT exchange, {_WIDE} FROM closes GROUP BY exchange),
report AS (
  SELECT exchange AS market,
         CAST(round_even(btc, 8) AS DECIMAL(38,8)) AS BTC_reserves,
         CAST(round_even(eth, 4) AS DECIMAL(38,4)) AS ETH_reserves,
         CAST(round_even(usdt, 2) AS DECIMAL(38,2)) AS USDT_reserves,
         CAST(round_even(btc * 43000.5 + eth * 2250.25 + usdt, 2) AS DECIMAL(38,2)) AS total_reserves_USD,
         update_time
  FROM wide)
SELECT *, CAST(row_number() OVER (ORDER BY total_reserves_USD DESC, market) AS INTEGER) AS position FROM report"""

# Closing reserves per exchange and Sunday-start week (MySQL week mode 0).
WEEKLY_RESERVES_SQL = f"""WITH {closes([("CAST(year(create_time) AS INTEGER)", "year"),
                                       ("CAST(strftime(create_time, '%U') AS INTEGER)", "week")])},
wide AS (SELECT exchange, year, week, {_WIDE} FROM closes GROUP BY exchange, year, week)
SELECT exchange AS market, year, week,
       CAST(round_even(btc, 8) AS DECIMAL(38,8)) AS BTC_reserves,
       CAST(round_even(eth, 4) AS DECIMAL(38,4)) AS ETH_reserves,
       CAST(round_even(usdt, 2) AS DECIMAL(38,2)) AS USDT_reserves,
       update_time,
       CAST(row_number() OVER (PARTITION BY exchange ORDER BY update_time) AS INTEGER) AS position
FROM wide"""

_AS_OF_WEEK = "(CAST(TIMESTAMP '2024-07-03 00:00:00' AS DATE) - CAST(dayofweek(TIMESTAMP '2024-07-03 00:00:00') AS INTEGER))"

# Week-over-week change at as_of = 2024-07-03: the week two weeks back against last week.
WEEKLY_CHANGE_SQL = f"""WITH {closes(
    [(f"CASE WHEN create_time < CAST({_AS_OF_WEEK} - 7 AS TIMESTAMP) THEN 'from' ELSE 'to' END", "period")],
    f"create_time >= CAST({_AS_OF_WEEK} - 14 AS TIMESTAMP) AND create_time < CAST({_AS_OF_WEEK} AS TIMESTAMP)")},
wide AS (SELECT exchange, period,
                round_even({coin_sum('BTC')}, 8) AS btc, round_even({coin_sum('ETH')}, 4) AS eth,
                round_even({coin_sum('USDT')}, 2) AS usdt, max(create_time) AS t
         FROM closes GROUP BY exchange, period),
f AS (SELECT * FROM wide WHERE period = 'from'),
t AS (SELECT * FROM wide WHERE period = 'to'),
ranks AS (SELECT {ex('exchange')} AS market, min(rank) AS rank FROM venue_ranks GROUP BY 1),
report AS (
  SELECT f.exchange AS market,
         CAST(f.btc AS DECIMAL(38,8)) AS BTC_from, CAST(coalesce(t.btc, 0) AS DECIMAL(38,8)) AS BTC_to,
         CAST(coalesce(t.btc, 0) - f.btc AS DECIMAL(38,8)) AS BTC_change,
         CAST(f.eth AS DECIMAL(38,4)) AS ETH_from, CAST(coalesce(t.eth, 0) AS DECIMAL(38,4)) AS ETH_to,
         CAST(coalesce(t.eth, 0) - f.eth AS DECIMAL(38,4)) AS ETH_change,
         CAST(f.usdt AS DECIMAL(38,2)) AS USDT_from, CAST(coalesce(t.usdt, 0) AS DECIMAL(38,2)) AS USDT_to,
         CAST(coalesce(t.usdt, 0) - f.usdt AS DECIMAL(38,2)) AS USDT_change,
         f.t AS from_time, t.t AS to_time
  FROM f LEFT JOIN t ON f.exchange = t.exchange)
SELECT report.*, CAST(row_number() OVER (ORDER BY coalesce(r.rank, 1000), report.market) AS INTEGER) AS position
FROM report LEFT JOIN ranks r ON report.market = r.market"""

# Daily closing reserves from 2024-01-01, valued at each day's highest-id price tick.
DAILY_HISTORY_SQL = f"""WITH {closes([("CAST(create_time AS DATE)", "date")],
                                     "create_time >= TIMESTAMP '2024-01-01 00:00:00'")},
wide AS (SELECT exchange, date, {_WIDE} FROM closes GROUP BY exchange, date),
ticks AS (SELECT upper(trim(base)) AS base, CAST(make_timestamp(timestamp * 1000000) AS DATE) AS date, id, usd_price
          FROM price_ticks),
day_price AS (SELECT * FROM ticks WHERE date >= DATE '2024-01-01'
              QUALIFY row_number() OVER (PARTITION BY base, date ORDER BY id DESC) = 1),
prices AS (SELECT date,
                  CAST(round_even(max(usd_price) FILTER (WHERE base = 'BTC'), 2) AS DECIMAL(15,2)) AS btc_price,
                  CAST(round_even(max(usd_price) FILTER (WHERE base = 'ETH'), 2) AS DECIMAL(15,2)) AS eth_price
           FROM day_price GROUP BY date),
valued AS (
  SELECT w.*, p.btc_price, p.eth_price,
         CASE WHEN (btc <> 0 AND p.btc_price IS NULL) OR (eth <> 0 AND p.eth_price IS NULL) THEN NULL
              ELSE btc * coalesce(p.btc_price, 0) + eth * coalesce(p.eth_price, 0) + usdt END AS total
  FROM wide w LEFT JOIN prices p ON w.date = p.date)
SELECT date, exchange,
       CAST(nullif(round_even(btc, 8), 0) AS DECIMAL(38,8)) AS btc_balance,
       CAST(nullif(round_even(eth, 4), 0) AS DECIMAL(38,4)) AS eth_balance,
       CAST(nullif(round_even(usdt, 2), 0) AS DECIMAL(38,2)) AS usdt_balance,
       CAST(nullif(round_even(total, 2), 0) AS DECIMAL(38,2)) AS total_usd,
       btc_price, eth_price,
       CAST(row_number() OVER (PARTITION BY exchange ORDER BY date) AS INTEGER) AS position
FROM valued"""

# Reserves from each fact table's newest day only.
LATEST_DAY_RESERVES_SQL = f"""WITH {closes(
    where="CAST(create_time AS DATE) = (SELECT CAST(max(create_time) AS DATE) FROM address_snapshots)",
    exchange_where="CAST(create_time AS DATE) = (SELECT CAST(max(create_time) AS DATE) FROM exchange_snapshots)")}
SELECT exchange, CAST({coin_sum('BTC')} AS DECIMAL(38,18)) AS btc, CAST({coin_sum('USDT')} AS DECIMAL(38,18)) AS usdt,
       CAST({coin_sum('ETH')} AS DECIMAL(38,18)) AS eth
FROM closes GROUP BY exchange"""

_DAILY = f"""WITH {closes([("CAST(create_time AS DATE)", "date")])},
daily AS (SELECT exchange, coin, CAST(sum(amount) AS DECIMAL(38,18)) AS balance, date
          FROM closes GROUP BY exchange, coin, date)"""

# The long daily table of closing balances per exchange, coin and day.
MATERIALIZE_DAILY_BALANCES_SQL = f"""{_DAILY}
SELECT * FROM daily"""

# Day-over-day change of each exchange's daily closing total per coin.
EXCHANGE_DAILY_CHANGES_SQL = f"""{_DAILY},
prev AS (SELECT *, lag(date) OVER w AS previous_date, lag(balance) OVER w AS previous_balance
         FROM daily WINDOW w AS (PARTITION BY exchange, coin ORDER BY date))
SELECT exchange, coin, date, balance, previous_date, previous_balance,
       CAST(balance - previous_balance AS DECIMAL(38,18)) AS change
FROM prev"""


def _as_totals(closes: DataFrame) -> DataFrame:
    """Closing rows in the shape ``pivot_coins`` sums: one aggregate per exchange and period,
    with the per-coin sums taken inside it, instead of a per-coin aggregate followed by a pivot."""
    return closes.withColumnRenamed("create_time", "update_time")


def _reserve_columns() -> list:
    return [rounded(F.col(c), REPORT_SCALE[c]).alias(f"{c}_reserves") for c in ("BTC", "ETH", "USDT")]


# ---------------------------------------------------------------- current


def current_reserves(
    wallet_registry: DataFrame,
    address_snapshots: DataFrame,
    exchange_snapshots: DataFrame,
    btc_usd: Decimal | str,
    eth_usd: Decimal | str,
) -> DataFrame:
    """Latest BTC, ETH and USDT per exchange, valued in USD, largest first.

    A snapshot counts however old it is; USDT is valued at par.  The USD total
    uses unrounded balances and is rounded half-even to cents at the end.
    """
    closes = attributed_closes(
        address_observations(address_snapshots, usable_only=False),
        exchange_observations(exchange_snapshots, usable_only=False),
        address_owners(wallet_registry),
    )
    prices = {"BTC": price_literal(btc_usd), "ETH": price_literal(eth_usd), "USDT": price_literal(1)}
    held = {c: F.when(F.col("coin") == c, F.col("balance")) for c in prices}
    # valued row by row: an exchange's addresses may together hold more than one balance can say
    cents, rest = (F.sum(F.coalesce(*parts)) for parts in zip(*(value_of(held[c], price) for c, price in prices.items())))
    report = closes.groupBy(F.col("exchange").alias("market")).agg(
        *(rounded_sum(held[c], REPORT_SCALE[c]).alias(f"{c}_reserves") for c in prices),
        rounded_value(cents.cast(CENTS), rest.cast("decimal(35,28)")).alias("total_reserves_USD"),
        F.max("create_time").alias("update_time"),
    )
    # one row per exchange: a single ordered partition is small by construction
    order = Window.orderBy(F.col("total_reserves_USD").desc(), F.col("market").asc())
    return report.withColumn("position", F.row_number().over(order))


CURRENT_COLUMNS = ["market", "BTC_reserves", "ETH_reserves", "USDT_reserves", "total_reserves_USD", "update_time"]


def run_current_reserves(spark: SparkSession, root: str, btc_usd: str = "43000.5", eth_usd: str = "2250.25") -> DataFrame:
    """Current-reserves report over the tables in ``root``; writes the CSV report and a price file."""
    t = Tables(spark, root)
    report = materialize(
        spark, current_reserves(t.wallet_registry, t.address_snapshots, t.exchange_snapshots, btc_usd, eth_usd),
        "current_reserves",
    )
    write_report_csv(report, CURRENT_COLUMNS, new_location(spark, "current_reserves_csv"), ["position"])
    write_prices_csv(spark, {"BTC": btc_usd, "ETH": eth_usd, "USDT": "1"}, new_location(spark, "current_prices_csv"))
    return report


# ---------------------------------------------------------------- weekly


def _add_week(df: DataFrame) -> DataFrame:
    return df.withColumn("year", F.year("create_time")).withColumn("week", sunday_week(F.col("create_time")))


def weekly_reserves(wallet_registry: DataFrame, address_snapshots: DataFrame, exchange_snapshots: DataFrame) -> DataFrame:
    """Closing reserves per exchange and Sunday-start week (weeks split at New Year)."""
    buckets = ["year", "week"]
    closes = attributed_closes(
        address_observations(address_snapshots, usable_only=False),
        exchange_observations(exchange_snapshots, usable_only=False),
        address_owners(wallet_registry),
        _add_week,
        buckets,
    )
    wide = pivot_coins(_as_totals(closes), ["exchange", *buckets])
    report = wide.select(
        F.col("exchange").alias("market"), "year", "week", *_reserve_columns(), "update_time"
    )
    order = Window.partitionBy("market").orderBy("update_time", "year", "week")
    return report.withColumn("position", F.row_number().over(order))


WEEKLY_COLUMNS = ["market", "year", "week", "BTC_reserves", "ETH_reserves", "USDT_reserves", "update_time"]


def run_weekly_reserves(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    report = materialize(spark, weekly_reserves(t.wallet_registry, t.address_snapshots, t.exchange_snapshots), "weekly")
    write_report_csv(report, WEEKLY_COLUMNS, new_location(spark, "weekly_reserves_csv"), ["market", "update_time"])
    return report


# ---------------------------------------------------------------- week over week


def weekly_change(
    wallet_registry: DataFrame,
    address_snapshots: DataFrame,
    exchange_snapshots: DataFrame,
    venue_ranks: DataFrame,
    as_of: str | dt.datetime,
) -> DataFrame:
    """Close of two weeks ago against the close of last week, per exchange and coin.

    Weeks run Sunday to Saturday and are whole weeks even across New Year.
    Exchanges are those present in the earlier week; one that vanished in the
    later week shows zeros and a null ``to_time``.  The time range is pushed
    into both scans before any snapshot is chosen.
    """
    this_week = week_start(ts_literal(as_of))
    from_start = F.date_sub(this_week, 14)
    to_start = F.date_sub(this_week, 7)

    def in_range(df: DataFrame) -> DataFrame:
        return df.where((F.col("create_time") >= from_start.cast("timestamp_ntz")) & (F.col("create_time") < this_week.cast("timestamp_ntz")))

    def add_period(df: DataFrame) -> DataFrame:
        return df.withColumn("period", F.when(F.to_date("create_time") < to_start, F.lit("from")).otherwise(F.lit("to")))

    closes = attributed_closes(
        address_observations(in_range(address_snapshots), usable_only=False),
        exchange_observations(in_range(exchange_snapshots), usable_only=False),
        address_owners(wallet_registry),
        add_period,
        ["period"],
    )
    def total(period: str, coin: str) -> Column:
        held = F.sum(F.when((F.col("period") == period) & (F.col("coin") == coin), F.col("balance")))
        return rounded(F.coalesce(held, F.lit(0)).cast(AMOUNT), REPORT_SCALE[coin]).alias(f"{coin}_{period}")

    def newest(period: str) -> Column:
        return F.max(F.when(F.col("period") == period, F.col("create_time"))).alias(f"{period}_time")

    periods = ("from", "to")
    wide = closes.groupBy("exchange").agg(
        *[total(p, c) for c in COINS for p in periods], *[newest(p) for p in periods]
    ).where("from_time is not null")
    cols = [F.col("exchange").alias("market")]
    for c in COINS:
        change = exact_difference(F.col(f"{c}_to"), F.col(f"{c}_from"), REPORT_SCALE[c])
        cols += [f"{c}_from", f"{c}_to", change.alias(f"{c}_change")]
    cols += ["from_time", "to_time"]
    report = wide.select(*cols)
    ranks = venue_ranks.select(exchange_key("exchange").alias("market"), "rank").groupBy("market").agg(
        F.min("rank").alias("rank")
    )
    report = report.join(F.broadcast(ranks), "market", "left")
    order = Window.orderBy(F.coalesce(F.col("rank"), F.lit(1000)), F.col("market"))
    return report.withColumn("position", F.row_number().over(order)).drop("rank")


CHANGE_COLUMNS = ["market"] + [f"{c}_{s}" for c in ("BTC", "ETH", "USDT") for s in ("from", "to", "change")] + [
    "from_time",
    "to_time",
]


def run_weekly_change(spark: SparkSession, root: str, as_of: str = "2024-07-03 00:00:00") -> DataFrame:
    t = Tables(spark, root)
    report = materialize(
        spark,
        weekly_change(t.wallet_registry, t.address_snapshots, t.exchange_snapshots, t.venue_ranks, as_of),
        "weekly_change",
    )
    write_report_csv(report, CHANGE_COLUMNS, new_location(spark, "weekly_change_csv"), ["position"])
    return report


# ---------------------------------------------------------------- daily history


def daily_closes(
    wallet_registry: DataFrame,
    address_snapshots: DataFrame,
    exchange_snapshots: DataFrame,
    from_date: str | None = None,
) -> DataFrame:
    """Closing rows ``(exchange, coin, date, balance, create_time)`` per day, from ``from_date`` on."""
    addr, exch = address_snapshots, exchange_snapshots
    if from_date is not None:
        start = ts_literal(f"{from_date} 00:00:00")
        addr = addr.where(F.col("create_time") >= start)
        exch = exch.where(F.col("create_time") >= start)
    closes = attributed_closes(
        address_observations(addr, usable_only=False), exchange_observations(exch, usable_only=False), address_owners(wallet_registry),
        with_day, ["date"],
    )
    return closes


def daily_closing_totals(
    wallet_registry: DataFrame,
    address_snapshots: DataFrame,
    exchange_snapshots: DataFrame,
    from_date: str | None = None,
) -> DataFrame:
    """Long table ``(exchange, coin, date, balance, update_time)`` of daily closing sums, unrounded."""
    closes = daily_closes(wallet_registry, address_snapshots, exchange_snapshots, from_date)
    return exchange_totals(closes, ["date"])


def daily_history(
    wallet_registry: DataFrame,
    address_snapshots: DataFrame,
    exchange_snapshots: DataFrame,
    price_ticks: DataFrame,
    from_date: str,
) -> DataFrame:
    """Daily closing reserves per exchange from ``from_date``, valued at that day's prices.

    Prices are the highest-id tick of the day, rounded to cents, and are not
    carried forward: a day without a BTC or ETH price has a null total when it
    holds that coin.  Figures that round to zero are shown as null.
    """
    wide = pivot_coins(
        _as_totals(daily_closes(wallet_registry, address_snapshots, exchange_snapshots, from_date)), ["exchange", "date"]
    )
    # the start date as epoch seconds, so the bound reaches the Parquet scan of the ticks
    start = int(dt.datetime.fromisoformat(from_date).replace(tzinfo=dt.timezone.utc).timestamp())
    prices = daily_usd_prices(price_ticks.where(F.col("timestamp") >= start)).where(F.col("date") >= date_literal(from_date))
    day_prices = prices.groupBy("date").agg(
        rounded(F.max(F.when(F.col("base") == "BTC", F.col("usd_price"))), 2).cast("decimal(15,2)").alias("btc_price"),
        rounded(F.max(F.when(F.col("base") == "ETH", F.col("usd_price"))), 2).cast("decimal(15,2)").alias("eth_price"),
    )
    # one row per calendar day: bounded by the length of the history, not by the data volume
    valued = wide.join(F.broadcast(day_prices), "date", "left")
    value = total_value(
        (F.col("BTC"), F.col("btc_price").cast("decimal(10,2)")),
        (F.col("ETH"), F.col("eth_price").cast("decimal(10,2)")),
        (F.col("USDT"), price_literal(1)),
    )
    total = F.when(
        ((F.col("BTC") != 0) & F.col("btc_price").isNull()) | ((F.col("ETH") != 0) & F.col("eth_price").isNull()),
        F.lit(None),
    ).otherwise(value)

    def shown(col, scale):
        r = rounded(col, scale)
        return F.when(r != 0, r)

    report = valued.select(
        "date",
        "exchange",
        shown(F.col("BTC"), 8).alias("btc_balance"),
        shown(F.col("ETH"), 4).alias("eth_balance"),
        shown(F.col("USDT"), 2).alias("usdt_balance"),
        F.when(total != 0, total).alias("total_usd"),
        "btc_price",
        "eth_price",
    )
    return report.withColumn("position", F.row_number().over(Window.partitionBy("exchange").orderBy("date")))


HISTORY_COLUMNS = ["date", "exchange", "btc_balance", "eth_balance", "usdt_balance", "total_usd", "btc_price", "eth_price"]


def run_daily_history(spark: SparkSession, root: str, from_date: str = "2024-01-01") -> DataFrame:
    t = Tables(spark, root)
    report = materialize(
        spark,
        daily_history(t.wallet_registry, t.address_snapshots, t.exchange_snapshots, t.price_ticks, from_date),
        "daily_history",
    )
    write_report_csv(report, HISTORY_COLUMNS, new_location(spark, "daily_history_csv"), ["exchange", "date"])
    return report


# ---------------------------------------------------------------- latest day


def _newest_day_rows(df: DataFrame) -> DataFrame:
    """Rows dated on the table's newest day (midnight included), whatever their balance.

    The day is looked up first, so that the scan gets it as a literal bound and skips older files.
    """
    newest = df.agg(F.to_date(F.max("create_time"))).first()[0]
    if newest is None:
        return df.limit(0)
    return df.where(F.col("create_time") >= F.lit(dt.datetime.combine(newest, dt.time())).cast("timestamp_ntz"))


def latest_day_reserves(wallet_registry: DataFrame, address_snapshots: DataFrame, exchange_snapshots: DataFrame) -> DataFrame:
    """Reserves from each fact table's newest day only; addresses not seen that day drop out."""
    closes = attributed_closes(
        address_observations(_newest_day_rows(address_snapshots), usable_only=False),
        exchange_observations(_newest_day_rows(exchange_snapshots), usable_only=False),
        address_owners(wallet_registry),
    )
    wide = pivot_coins(_as_totals(closes), ["exchange"])
    return wide.select("exchange", F.col("BTC").alias("btc"), F.col("USDT").alias("usdt"), F.col("ETH").alias("eth"))


def run_latest_day_reserves(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return latest_day_reserves(t.wallet_registry, t.address_snapshots, t.exchange_snapshots)


# ---------------------------------------------------------------- daily table and changes


def materialize_daily_balances(wallet_registry: DataFrame, address_snapshots: DataFrame, exchange_snapshots: DataFrame) -> DataFrame:
    """The long daily table ``(exchange, coin, balance, date)`` of closing sums; zeros count."""
    return daily_closing_totals(wallet_registry, address_snapshots, exchange_snapshots).select(
        "exchange", "coin", F.col("balance").cast(AMOUNT).alias("balance"), "date"
    )


def run_materialize_daily_balances(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Rebuild the stored daily table (overwritten as a whole) and return what was stored."""
    t = Tables(spark, root)
    daily = materialize_daily_balances(t.wallet_registry, t.address_snapshots, t.exchange_snapshots)
    path = target or new_location(spark, "daily_balances")
    # one row per exchange, coin and day is too little for a folder per day
    daily.write.mode("overwrite").parquet(path)
    return spark.read.schema(daily.schema).parquet(path)


def with_previous(df: DataFrame, keys: list[str]) -> DataFrame:
    """Add the nearest earlier day's value per key, and the change to it."""
    w = Window.partitionBy(*keys).orderBy("date")
    return (
        df.withColumn("previous_date", F.lag("date").over(w))
        .withColumn("previous_balance", F.lag("balance").over(w))
        .withColumn("change", exact_difference(F.col("balance"), F.col("previous_balance"), 18))
    )


def exchange_daily_changes(wallet_registry: DataFrame, address_snapshots: DataFrame, exchange_snapshots: DataFrame) -> DataFrame:
    """Day-over-day change of each exchange's daily closing total per coin.

    The window runs over one row per exchange, coin and day, so even the
    busiest exchange contributes only one row per day to its partition.
    """
    daily = materialize_daily_balances(wallet_registry, address_snapshots, exchange_snapshots)
    return with_previous(daily, ["exchange", "coin"]).select(
        "exchange", "coin", "date", "balance", "previous_date", "previous_balance", "change"
    )


def run_exchange_daily_changes(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return exchange_daily_changes(t.wallet_registry, t.address_snapshots, t.exchange_snapshots)


# ---------------------------------------------------------------- daily USD flows

def exchange_usd_flows(
    wallet_registry: DataFrame, address_snapshots: DataFrame, exchange_snapshots: DataFrame, price_ticks: DataFrame
) -> DataFrame:
    """Net USD flow per exchange and day: each coin's change in daily closing reserves times that day's price.

    A change is measured against the exchange's nearest earlier day with a
    close for that coin, as in ``exchange_daily_changes``.  BTC and ETH are
    valued at the day's highest-id tick rounded to cents, USDT at par; the flow
    is null when a coin that moved has no price that day.
    """
    changes = exchange_daily_changes(wallet_registry, address_snapshots, exchange_snapshots).where(
        F.col("change").isNotNull()
    )
    prices = daily_usd_prices(price_ticks).where(F.col("base").isin("BTC", "ETH")).select(
        F.col("base").alias("coin"), "date", rounded(F.col("usd_price"), 2).cast("decimal(10,2)").alias("price")
    )
    # one row per asset and calendar day: bounded by the length of the history, not by the data volume
    valued = changes.join(F.broadcast(prices), ["coin", "date"], "left")
    price = F.when(F.col("coin") == "USDT", F.lit(1).cast("decimal(10,2)")).otherwise(F.col("price"))
    cents, rest = value_of(F.col("change"), price)
    unpriced = ((F.col("change") != 0) & price.isNull()).cast("int")
    return valued.groupBy("exchange", "date").agg(
        F.when(F.max(unpriced) == 1, F.lit(None)).otherwise(
            rounded_value(
                F.coalesce(F.sum(cents), F.lit(0)).cast("decimal(36,2)"), F.coalesce(F.sum(rest), F.lit(0)).cast("decimal(30,28)")
            )
        ).alias("flow_usd"),
        F.count("*").alias("coins"),
    )


def run_exchange_usd_flows(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return exchange_usd_flows(t.wallet_registry, t.address_snapshots, t.exchange_snapshots, t.price_ticks)


# Net daily USD flow per exchange, as reference SQL for the tests.
EXCHANGE_USD_FLOWS_SQL = f"""{_DAILY},
prev AS (SELECT *, lag(balance) OVER (PARTITION BY exchange, coin ORDER BY date) AS previous_balance FROM daily),
moves AS (SELECT exchange, coin, date, balance - previous_balance AS change FROM prev WHERE previous_balance IS NOT NULL),
ticks AS (SELECT upper(trim(base)) AS base, CAST(make_timestamp(timestamp * 1000000) AS DATE) AS date, id, usd_price
          FROM price_ticks),
day_price AS (SELECT base AS coin, date, round_even(usd_price, 2) AS price FROM ticks
              QUALIFY row_number() OVER (PARTITION BY base, date ORDER BY id DESC) = 1),
valued AS (SELECT m.*, CASE WHEN m.coin = 'USDT' THEN 1 ELSE p.price END AS price
           FROM moves m LEFT JOIN day_price p ON m.coin = p.coin AND m.date = p.date)
SELECT exchange, date,
       CASE WHEN bool_or(change <> 0 AND price IS NULL) THEN NULL
            ELSE CAST(round_even(sum(coalesce(change * price, 0)), 2) AS DECIMAL(38,2)) END AS flow_usd,
       CAST(count(*) AS BIGINT) AS coins
FROM valued GROUP BY exchange, date"""


# ---------------------------------------------------------------- reserve shares


def reserve_shares(wallet_registry: DataFrame, address_snapshots: DataFrame, exchange_snapshots: DataFrame) -> DataFrame:
    """Each exchange's share of all tracked reserves per coin and day, from daily closing balances.

    ``total`` sums the closing balances of every exchange for that coin and
    day, exactly; ``share`` is the ratio as a double (null when the total is
    zero); ``position`` ranks the exchanges by balance, largest first, ties by
    name.  The window holds one coin-day: its size is bounded by the number of
    exchanges, however large the history.
    """
    daily = materialize_daily_balances(wallet_registry, address_snapshots, exchange_snapshots)
    day = Window.partitionBy("coin", "date")
    total = F.sum("balance").over(day).cast(AMOUNT)
    with_total = daily.withColumn("total", total)
    share = F.when(F.col("total") != 0, F.col("balance").cast("double") / F.col("total").cast("double"))
    order = Window.partitionBy("coin", "date").orderBy(F.col("balance").desc(), F.col("exchange"))
    return with_total.select(
        "exchange", "coin", "date", "balance", "total", share.alias("share"),
        F.row_number().over(order).alias("position"),
    )


def run_reserve_shares(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return reserve_shares(t.wallet_registry, t.address_snapshots, t.exchange_snapshots)

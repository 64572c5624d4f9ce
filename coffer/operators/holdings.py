"""Typed observations, ownership and closing balances.

Balances are semi-additive: they add up across addresses, never across time.
Every reserve figure is therefore built in two steps:

1. keep the *latest usable* snapshot per key and period (``latest_rows``), then
2. sum those snapshots per exchange and coin (``exchange_totals``).

The coin decides the source table: BTC comes from exchange-level snapshots,
ETH and USDT from address-level snapshots attributed through the registry.
Adding both for one coin would count the same holdings twice.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coffer.functions.amounts import AMOUNT, parse_amount
from coffer.functions.keys import address_key, coin_key, exchange_key

ADDRESS_COINS = ("ETH", "USDT")
EXCHANGE_COINS = ("BTC",)
COINS = ("BTC", "ETH", "USDT")


def drop_empty_balances(observations: DataFrame, drop_zero: bool = False) -> DataFrame:
    """Observations that have a balance; with ``drop_zero``, one other than zero."""
    return observations.where(F.col("balance").isNotNull() & ((F.col("balance") != 0) | F.lit(not drop_zero)))


def address_observations(address_snapshots: DataFrame, usable_only: bool = True) -> DataFrame:
    """Address snapshots with normalised keys and the balance typed as decimal(38,18)."""
    df = address_snapshots.select(
        "seq",
        address_key("address").alias("address"),
        coin_key("coin").alias("coin"),
        parse_amount("balance").alias("balance"),
        "source",
        "create_time",
    )
    return drop_empty_balances(df) if usable_only else df


def exchange_observations(exchange_snapshots: DataFrame, usable_only: bool = True) -> DataFrame:
    """Exchange snapshots with normalised keys and the balance typed as decimal(38,18)."""
    df = exchange_snapshots.select(
        "seq",
        exchange_key("exchange").alias("exchange"),
        "chain",
        coin_key("coin").alias("coin"),
        parse_amount("balance").alias("balance"),
        "source",
        "create_time",
    )
    return drop_empty_balances(df) if usable_only else df


def address_owners(wallet_registry: DataFrame) -> DataFrame:
    """One owner per normalised address: the registry row with the highest seq.

    Two stored spellings of one hex address (``0xAB…``/``0xab…``) collapse to a
    single owner here.  The aggregate combines map-side, so a hot exchange that
    owns many addresses does not gather in one task.
    """
    return (
        wallet_registry.select(
            address_key("address").alias("address"), exchange_key("exchange").alias("exchange"), "seq"
        )
        .groupBy("address")
        .agg(F.max_by("exchange", "seq").alias("exchange"))
    )


def latest_rows(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str] = ("create_time", "seq"),
    usable: str | None = None,
    ties: str = "last",
) -> DataFrame:
    """Keep the newest row per key: greatest ``create_time``, ties broken by ``seq``.

    ``row_number() == 1`` plans as a WindowGroupLimit that already discards
    older rows before the shuffle, so a hot key sends one row per map task
    rather than its whole history to a single reducer.

    With ``usable``, rows where that column is null rank after every other
    row of their key and are dropped after the window: the newest usable row
    wins, and the column is computed once instead of again in a pushed-down
    filter.

    ``ties="all"`` keeps every row that shares the newest value of the first order column.
    """
    if ties not in ("last", "all"):
        raise ValueError(f"ties is 'last' or 'all', not {ties!r}")
    place, order = (F.rank(), order[:1]) if ties == "all" else (F.row_number(), order)
    ranks = ([F.col(usable).isNull().asc()] if usable else []) + [F.col(c).desc() for c in order]
    w = Window.partitionBy(*keys).orderBy(*ranks)
    out = df.withColumn("_rn", place.over(w)).where("_rn = 1").drop("_rn")
    return out.where(F.col(usable).isNotNull()) if usable else out


def attributed_closes(
    address_obs: DataFrame,
    exchange_obs: DataFrame,
    owners: DataFrame,
    buckets: Callable[[DataFrame], DataFrame] | None = None,
    bucket_cols: Sequence[str] = (),
) -> DataFrame:
    """Closing snapshots per period, in one long table ``(exchange, coin, *bucket, balance, create_time)``.

    ``buckets`` adds period columns (a day, or a year and week) to both fact
    tables before the latest row is chosen, so each period closes separately.
    Observations may include unusable rows (null balance); the latest usable
    row of each key and period closes it.
    ETH/USDT closes are taken per address and then attributed; BTC closes per
    exchange.  Unregistered addresses drop out at the inner join.
    """
    add = buckets or (lambda d: d)
    a = add(address_obs.where(F.col("coin").isin(*ADDRESS_COINS)))
    a = latest_rows(a, ["address", "coin", *bucket_cols], usable="balance")
    a = a.join(owners, "address", "inner").select("exchange", "coin", *bucket_cols, "balance", "create_time")
    e = add(exchange_obs.where(F.col("coin").isin(*EXCHANGE_COINS)))
    e = latest_rows(e, ["exchange", "coin", *bucket_cols], usable="balance").select(
        "exchange", "coin", *bucket_cols, "balance", "create_time"
    )
    return a.unionByName(e)


def exchange_totals(closes: DataFrame, bucket_cols: Sequence[str] = ()) -> DataFrame:
    """Sum closing balances per exchange, coin and period; keep the newest time used."""
    return closes.groupBy("exchange", "coin", *bucket_cols).agg(
        F.sum("balance").cast(AMOUNT).alias("balance"),
        F.max("create_time").alias("update_time"),
    )


def pivot_coins(totals: DataFrame, keys: Sequence[str], coins: Sequence[str] = COINS) -> DataFrame:
    """One column per coin (0 when absent) and the newest ``update_time`` over all coins.

    Written as conditional sums rather than ``pivot`` so the coin list is fixed
    and no extra job is run to discover the pivot values.
    """
    aggs: list[Column] = [
        F.coalesce(F.sum(F.when(F.col("coin") == c, F.col("balance"))), F.lit(0)).cast(AMOUNT).alias(c)
        for c in coins
    ]
    aggs.append(F.max("update_time").alias("update_time"))
    return totals.groupBy(*keys).agg(*aggs)


def with_day(df: DataFrame) -> DataFrame:
    return df.withColumn("date", F.to_date("create_time"))

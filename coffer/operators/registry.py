"""Registry and fact-table maintenance as pure functions ``(current, incoming) -> next``.

Parquet has no MERGE, so each function returns the complete next state (or
only the rows to append) and the caller writes it to a new location or
overwrites just the affected day partitions.  "Last one wins" needs an order,
so every incoming batch carries an explicit order column.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coffer.functions.amounts import AMOUNT
from coffer.functions.calendar import ts_literal
from coffer.functions.keys import address_key, exchange_key
from coffer.operators.holdings import latest_rows

REGISTRY_COLUMNS = ["address", "exchange", "chain", "tag", "source", "create_time", "modify_time"]


def current_registry(wallet_registry: DataFrame) -> DataFrame:
    """The stored registry with normalised keys, one row per address (highest seq wins)."""
    df = wallet_registry.select(
        "seq",
        address_key("address").alias("address"),
        exchange_key("exchange").alias("exchange"),
        "chain",
        "tag",
        "source",
        "create_time",
        "modify_time",
    )
    return latest_rows(df, ["address"], ["seq"]).select(*REGISTRY_COLUMNS)


def legacy_assignments(legacy_wallets: DataFrame) -> DataFrame:
    """Owner assignments from the old per-chain lists, ordered ETH list first, then by id.

    ``ord`` is the arrival order used when one address is assigned twice.
    """
    chain_rank = F.when(F.upper(F.trim("chain")) == "ETH", F.lit(0)).otherwise(F.lit(1))
    return legacy_wallets.select(
        address_key("address").alias("address"),
        exchange_key("exchange").alias("exchange"),
        "chain",
        "tag",
        F.struct(chain_rank.alias("list"), F.col("id").alias("id")).alias("ord"),
    )


def _pick(incoming: DataFrame, last: bool) -> DataFrame:
    w = Window.partitionBy("address").orderBy(F.col("ord").desc() if last else F.col("ord").asc())
    return incoming.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn", "ord")


def upsert_registry(current: DataFrame, incoming: DataFrame, as_of: str | dt.datetime, source: str) -> DataFrame:
    """Merge owner assignments: matched addresses take the incoming owner, chain and tag
    (a null tag overwrites) and keep their first-seen time; new ones are added.
    """
    stamp = ts_literal(as_of)
    inc = _pick(incoming, last=True).select(
        "address", *[F.col(c).alias(f"i_{c}") for c in ("exchange", "chain", "tag")], F.lit(True).alias("_hit")
    )
    joined = current.join(inc, "address", "full")
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    return joined.select(
        "address",
        F.when(hit, F.col("i_exchange")).otherwise(F.col("exchange")).alias("exchange"),
        F.when(hit, F.col("i_chain")).otherwise(F.col("chain")).alias("chain"),
        F.when(hit, F.col("i_tag")).otherwise(F.col("tag")).alias("tag"),
        F.when(hit, F.lit(source)).otherwise(F.col("source")).alias("source"),
        F.coalesce(F.col("create_time"), stamp).alias("create_time"),
        F.when(hit, stamp).otherwise(F.col("modify_time")).alias("modify_time"),
    )


def replace_registry(current: DataFrame, incoming: DataFrame, as_of: str | dt.datetime, source: str) -> DataFrame:
    """Replace whole rows for incoming addresses (last one wins), resetting their times."""
    stamp = ts_literal(as_of)
    inc = _pick(incoming, last=True).select(
        "address", "exchange", "chain", "tag", F.lit(source).alias("source"),
        stamp.alias("create_time"), stamp.alias("modify_time"),
    )
    return current.join(inc.select("address"), "address", "left_anti").unionByName(inc)


def insert_new_addresses(current: DataFrame, incoming: DataFrame, as_of: str | dt.datetime, source: str) -> DataFrame:
    """Rows to append for addresses the registry lacks; the first incoming row wins."""
    stamp = ts_literal(as_of)
    inc = _pick(incoming, last=False)
    return inc.join(current.select("address"), "address", "left_anti").select(
        "address", "exchange", "chain", "tag", F.lit(source).alias("source"),
        stamp.alias("create_time"), stamp.alias("modify_time"),
    )


def upsert_observations(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """One row per ``(address, coin, create_time)``: incoming beats current, highest seq within a side."""
    keyed = current.withColumn("_side", F.lit(0)).unionByName(incoming.withColumn("_side", F.lit(1)))
    return latest_rows(keyed, ["address", "coin", "create_time"], ["_side", "seq"]).drop("_side")


def restate_days(current: DataFrame, batch: DataFrame) -> DataFrame:
    """Replace every ``(exchange, coin, day)`` present in ``batch``; other keys stay untouched."""
    keys = batch.select("exchange", "coin", F.to_date("create_time").alias("_day")).distinct()
    kept = current.withColumn("_day", F.to_date("create_time")).join(keys, ["exchange", "coin", "_day"], "left_anti")
    return kept.drop("_day").unionByName(batch)


def typed_exchange_rows(exchange_snapshots: DataFrame) -> DataFrame:
    """Exchange snapshots keyed and typed for maintenance jobs (unusable balances dropped)."""
    from coffer.operators.holdings import exchange_observations

    return exchange_observations(exchange_snapshots).select(
        "seq", "exchange", "chain", "coin", F.col("balance").cast(AMOUNT).alias("balance"), "source", "create_time"
    )


def typed_address_rows(address_snapshots: DataFrame) -> DataFrame:
    from coffer.operators.holdings import address_observations

    return address_observations(address_snapshots).select(
        "address", "coin", "create_time", "balance", "source", "seq"
    )


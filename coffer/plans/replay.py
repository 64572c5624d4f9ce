"""Rebuilding everything from archived captures alone, as after a fix of a parser.

The steps run in order of dependence: first who owns which address, then what these addresses and
the exchanges held, then the report.  Nothing stored earlier is read, and all times come from the captures
or the given moment, so a second run gives the same tables.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coffer.operators.holdings import latest_rows
from coffer.plans import pipelines
from coffer.plans.reports import current_reserves
from coffer.sinks.workspace import materialize
from coffer.sources.tables import SCHEMAS, Tables

#: Where sources disagree on an address's balance at one time, the later one in this list counts.
PRECEDENCE = ["chart_history", "page_scrape", "btc_api", "rich_list", "account_api"]


class Replay(NamedTuple):
    """The rebuilt tables."""

    registry: DataFrame
    address_balances: DataFrame
    exchange_balances: DataFrame


def rebuilt_registry(spark: SparkSession, captures: DataFrame, venue_aliases: DataFrame, as_of: str) -> DataFrame:
    """Owners by tagged rich lists, label searches and label pages; a search overrules a list, and pages add what is unknown."""
    def stored(registry: DataFrame) -> DataFrame:
        return materialize(spark, registry.withColumn("seq", F.lit(0).cast("long")), "replayed_registry")

    nothing = spark.createDataFrame([], SCHEMAS["wallet_registry"])
    registry = stored(pipelines.rich_list_registry(captures, venue_aliases, nothing))
    registry = stored(pipelines.discover_exchange_addresses(captures, registry, as_of))
    listed, _ = pipelines.ingest_label_pages(captures, registry, as_of)
    return registry.drop("seq").unionByName(listed)


def rebuilt_address_balances(captures: DataFrame, registry: DataFrame, venue_aliases: DataFrame, start: str, as_of: str) -> DataFrame:
    """One balance per registered address, coin and time, from every kind of capture that holds one."""
    columns = pipelines.ADDRESS_BALANCES
    numbered = registry.withColumn("seq", F.lit(0).cast("long"))
    accounts, _ = pipelines.ingest_address_balances(captures, registry)
    lists = pipelines.ingest_rich_list(captures, numbered, venue_aliases)
    no_seeds = captures.sparkSession.createDataFrame([], SCHEMAS["seed_addresses"])
    _, pages, _ = pipelines.ingest_page_balances(captures, numbered, no_seeds, as_of)
    history = pipelines.backfill_address_history(captures, start, as_of).withColumns({
        "source": F.lit("chart_history"), "seq": F.lit(None).cast("long"),
    })
    # each kind is decoded and stored by itself, so that no plan holds the decoding of all
    kinds = {"accounts": accounts, "rich_lists": lists, "pages": pages, "charts": history}
    stored = [materialize(captures.sparkSession, rows.select(*columns), f"replayed_{name}") for name, rows in kinds.items()]
    rows = reduce(DataFrame.unionByName, stored).where(F.col("balance").isNotNull()).join(registry.select("address"), "address", "left_semi")
    rows = rows.withColumn("_rank", F.array_position(F.array(*map(F.lit, PRECEDENCE)), F.col("source")))
    return latest_rows(rows, ["address", "coin", "create_time"], ["_rank", "seq", "balance"]).select(*columns)


def rebuilt_exchange_balances(captures: DataFrame, venue_aliases: DataFrame, as_of: str, days: int = 36_500) -> DataFrame:
    """Every day of the primary feed, and the secondary list where the newest day lacks an exchange.

    If a feed lists an exchange under several names, the largest balance counts.
    """
    columns = ["exchange", "chain", "coin", "balance", "source", "create_time"]
    feeds = pipelines.backfill_entity_balances(captures, venue_aliases, as_of, days).select(*columns)
    newest, _ = pipelines.ingest_entity_balances(captures, venue_aliases, as_of)
    rows = feeds.unionByName(newest.where("source = 'feed_secondary'").select(*columns)).where(F.col("balance").isNotNull())
    return latest_rows(rows, ["exchange", "coin", "create_time"], ["balance", "source"])


def replay_captures(
    spark: SparkSession, captures: DataFrame, venue_aliases: DataFrame, as_of: str, start: str = "2019-11-01"
) -> Replay:
    """Rebuild and store the registry and both balance tables; charts count from ``start``."""
    registry = materialize(spark, rebuilt_registry(spark, captures, venue_aliases, as_of), "registry")
    balances = rebuilt_address_balances(captures, registry, venue_aliases, start, as_of)
    reserves = rebuilt_exchange_balances(captures, venue_aliases, as_of)
    return Replay(registry, *(materialize(spark, rows, name) for name, rows in (("address_balances", balances), ("exchange_balances", reserves))))


def run_replay_captures(
    spark: SparkSession, root: str, as_of: str = "2025-01-01 00:00:00", btc_usd: str = "43000.5", eth_usd: str = "2250.25"
) -> DataFrame:
    """Rebuild all tables from the captures under ``root``; returns the current reserves that they give."""
    t = Tables(spark, root)
    registry, balances, reserves = replay_captures(spark, t.captures, t.venue_aliases, as_of)

    def as_snapshots(rows: DataFrame) -> DataFrame:
        return rows.withColumns({"balance": F.col("balance").cast("string"), "seq": F.lit(0).cast("long")})

    report = current_reserves(
        registry.withColumn("seq", F.lit(0).cast("long")), as_snapshots(balances), as_snapshots(reserves), btc_usd, eth_usd
    )
    return materialize(spark, report, "replayed_reserves")

"""Per-address analytics, data-quality checks and registry audits.

These jobs read the raw tables, apply the same key normalisation and balance
typing as the reports, and answer one question each.  Aggregations combine
map-side before their shuffle, so the hot address (a tenth of all
observations) or the hot exchange never gathers its raw rows in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coffer.functions.amounts import amount_reject_reason, parse_amount
from coffer.functions.calendar import date_literal, ts_literal
from coffer.functions.keys import address_key, coin_key, exchange_key
from coffer.operators.holdings import address_observations, address_owners, exchange_observations, latest_rows
from coffer.operators.prices import daily_usd_prices
from coffer.plans.reports import with_previous
from coffer.sinks.files import append_by_day
from coffer.sinks.workspace import new_location
from coffer.sources.tables import Tables

from coffer.plans.sql_common import ADDRESS_OBS, EXCHANGE_OBS, OWNERS, ad, co, ex, trim, typed

# Reference SQL for the tests, one constant per job, over the tables as views.

_DAILY_CLOSES = f"""SELECT address, coin, CAST(create_time AS DATE) AS date, amount AS balance, create_time, seq
FROM ({ADDRESS_OBS})
QUALIFY row_number() OVER (PARTITION BY address, coin, CAST(create_time AS DATE) ORDER BY create_time DESC, seq DESC) = 1"""

LATEST_BALANCE_PER_ADDRESS_SQL = f"""SELECT address, coin, amount AS balance, create_time, seq FROM ({ADDRESS_OBS})
QUALIFY row_number() OVER (PARTITION BY address, coin ORDER BY create_time DESC, seq DESC) = 1"""

DAILY_CLOSE_PER_ADDRESS_SQL = _DAILY_CLOSES

# Forward-filled daily balances through 2024-12-31 (as_of = 2025-01-01).
DENSE_DAILY_BALANCES_SQL = f"""WITH c AS ({_DAILY_CLOSES}),
spans AS (SELECT address, coin, date, balance,
                 coalesce(lead(date) OVER (PARTITION BY address, coin ORDER BY date), DATE '2025-01-01') AS stop
          FROM c WHERE date < DATE '2025-01-01'),
days AS (SELECT address, coin, date AS close_date, balance,
                unnest(range(CAST(date AS TIMESTAMP), CAST(stop AS TIMESTAMP), INTERVAL 1 DAY)) AS d
         FROM spans)
SELECT address, coin, CAST(d AS DATE) AS date, balance, CAST(d AS DATE) = close_date AS observed FROM days"""

ADDRESS_DAILY_CHANGES_SQL = f"""WITH c AS ({_DAILY_CLOSES}),
p AS (SELECT *, lag(date) OVER w AS previous_date, lag(balance) OVER w AS previous_balance
      FROM c WINDOW w AS (PARTITION BY address, coin ORDER BY date))
SELECT address, coin, date, balance, previous_date, previous_balance,
       CAST(balance - previous_balance AS DECIMAL(38,18)) AS change FROM p"""

DAILY_USD_PRICES_SQL = """SELECT base, date, usd_price, id FROM (
  SELECT upper(trim(base)) AS base, CAST(make_timestamp(timestamp * 1000000) AS DATE) AS date, usd_price, id
  FROM price_ticks)
QUALIFY row_number() OVER (PARTITION BY base, date ORDER BY id DESC) = 1"""

TABLE_FRESHNESS_SQL = """SELECT 'address_snapshots' AS "table", CAST(max(create_time) AS DATE) AS newest_day FROM address_snapshots
UNION ALL
SELECT 'exchange_snapshots', CAST(max(create_time) AS DATE) FROM exchange_snapshots"""

_REASON = f"""CASE WHEN {trim('balance')} IS NULL OR {trim('balance')} = '' THEN 'empty'
     WHEN NOT regexp_full_match({trim('balance')}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') THEN 'not_a_number'
     WHEN amount IS NULL THEN 'out_of_range' END"""

VALIDATE_BALANCE_SNAPSHOTS_SQL = f"""SELECT * FROM (
  SELECT 'address_snapshots' AS "table", seq, {_REASON} AS reject_reason FROM {typed('address_snapshots')}
  UNION ALL
  SELECT 'exchange_snapshots', seq, {_REASON} FROM {typed('exchange_snapshots')})
WHERE reject_reason IS NOT NULL"""

EXCHANGE_RESTATEMENTS_SQL = f"""SELECT * FROM (
  SELECT exchange, coin, CAST(create_time AS DATE) AS date, CAST(count(DISTINCT amount) AS BIGINT) AS versions,
         arg_min(amount, seq) AS first_balance, arg_max(amount, seq) AS last_balance
  FROM ({EXCHANGE_OBS}) GROUP BY exchange, coin, CAST(create_time AS DATE))
WHERE versions >= 2"""

DISTINCT_ADDRESSES_PER_EXCHANGE_SQL = f"""SELECT {ex('exchange')} AS exchange, {co('chain')} AS chain,
       CAST(count(DISTINCT {ad('address')}) AS BIGINT) AS addresses
FROM wallet_registry GROUP BY 1, 2"""

UNREGISTERED_ADDRESSES_SQL = f"""SELECT {ad('address')} AS address, CAST(count(*) AS BIGINT) AS observations,
       min(create_time) AS first_seen, max(create_time) AS last_seen
FROM address_snapshots s
WHERE NOT EXISTS (SELECT 1 FROM wallet_registry r WHERE {ad('r.address')} = {ad('s.address')})
GROUP BY 1"""

# Registered addresses not seen usable since 2024-12-02 (as_of 2025-01-01 minus 30 days).
STALE_ADDRESSES_SQL = f"""WITH owners AS ({OWNERS}),
seen AS (SELECT address, max(create_time) AS last_seen FROM ({ADDRESS_OBS}) GROUP BY address)
SELECT o.address, o.exchange, s.last_seen FROM owners o LEFT JOIN seen s ON o.address = s.address
WHERE s.last_seen IS NULL OR s.last_seen < TIMESTAMP '2024-12-02 00:00:00'"""

LEGACY_OWNER_CONFLICTS_SQL = f"""WITH lw AS (SELECT {ad('address')} AS address, {ex('exchange')} AS exchange, chain FROM legacy_wallets),
owners AS ({OWNERS}),
l AS (SELECT address, list_sort(list_distinct(list(exchange))) AS legacy_exchanges,
             list_sort(list_distinct(list(chain))) AS chains FROM lw GROUP BY address)
SELECT l.address, o.exchange AS current_exchange, legacy_exchanges, chains
FROM l LEFT JOIN owners o ON l.address = o.address
WHERE len(list_distinct(list_concat(legacy_exchanges, CASE WHEN o.exchange IS NULL THEN [] ELSE [o.exchange] END))) >= 2"""

# ---------------------------------------------------------------- per address


def latest_balance_per_address(address_snapshots: DataFrame) -> DataFrame:
    """Newest usable balance per address and coin, however old."""
    return latest_rows(address_observations(address_snapshots, usable_only=False), ["address", "coin"], usable="balance").select(
        "address", "coin", "balance", "create_time", "seq"
    )


def daily_close_per_address(address_snapshots: DataFrame) -> DataFrame:
    """Last usable balance per address, coin and UTC day."""
    obs = address_observations(address_snapshots, usable_only=False).withColumn("date", F.to_date("create_time"))
    return latest_rows(obs, ["address", "coin", "date"], usable="balance").select(
        "address", "coin", "date", "balance", "create_time", "seq"
    )


def dense_daily_balances(address_snapshots: DataFrame, as_of: str | dt.date) -> DataFrame:
    """One row per address, coin and day from the first close through the day before ``as_of``.

    Each close is spread over the days up to the next close with ``sequence``
    and ``explode``, a per-row expansion after one window over daily closes;
    ``observed`` marks the days that have their own close.
    """
    last_day = F.date_sub(date_literal(str(as_of)[:10]), 1)
    closes = daily_close_per_address(address_snapshots).where(F.col("date") <= last_day)
    w = Window.partitionBy("address", "coin").orderBy("date")
    spans = closes.withColumn("_next", F.lead("date").over(w)).withColumn(
        "_end", F.coalesce(F.date_sub(F.col("_next"), 1), last_day)
    )
    days = spans.select(
        "address",
        "coin",
        "balance",
        F.col("date").alias("_close"),
        F.explode(F.sequence(F.col("date"), F.col("_end"))).alias("date"),
    )
    return days.select("address", "coin", "date", "balance", (F.col("date") == F.col("_close")).alias("observed"))


def address_daily_changes(address_snapshots: DataFrame) -> DataFrame:
    """Change of each address's daily close against its previous observed day."""
    closes = daily_close_per_address(address_snapshots).select("address", "coin", "date", "balance")
    return with_previous(closes, ["address", "coin"]).select(
        "address", "coin", "date", "balance", "previous_date", "previous_balance", "change"
    )


# ---------------------------------------------------------------- tables and quality


def table_freshness(address_snapshots: DataFrame, exchange_snapshots: DataFrame) -> DataFrame:
    """Date of the newest row of each balance table (null for an empty table)."""
    a = address_snapshots.agg(F.to_date(F.max("create_time")).alias("newest_day")).select(
        F.lit("address_snapshots").alias("table"), "newest_day"
    )
    e = exchange_snapshots.agg(F.to_date(F.max("create_time")).alias("newest_day")).select(
        F.lit("exchange_snapshots").alias("table"), "newest_day"
    )
    return a.unionByName(e)


def typed_or_rejected(snapshots: DataFrame) -> DataFrame:
    """Snapshots with the balance typed as decimal(38,18), or a ``reject_reason`` where that fails."""
    typed = snapshots.withColumn("_typed", parse_amount("balance"))
    reason = amount_reject_reason("balance", F.col("_typed"))
    return typed.withColumn("reject_reason", reason).withColumn("balance", F.col("_typed")).drop("_typed")


def run_validate_balance_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine unusable balances: usable rows are stored typed and by day, the others apart with their reason.

    Each table is read and typed once, and written once to two folders, ``usable=true`` and ``usable=false``.
    """
    t = Tables(spark, root)
    rejects = []
    for name in ("address_snapshots", "exchange_snapshots"):
        path = new_location(spark, name)
        judged = typed_or_rejected(getattr(t, name))
        usable = F.col("reject_reason").isNull()
        judged = judged.withColumns({"usable": usable, "day": F.when(usable, F.to_date("create_time"))})
        judged.hint("rebalance", "usable", "day").write.partitionBy("usable", "day").parquet(path)
        stored = spark.read.schema("seq bigint, reject_reason string, usable boolean, day date").parquet(path)
        rejects.append(stored.where("not usable").select(F.lit(name).alias("table"), "seq", "reject_reason"))
    return rejects[0].unionByName(rejects[1])


def exchange_restatements(exchange_snapshots: DataFrame) -> DataFrame:
    """Exchange, coin and day keys holding two or more different usable balances."""
    obs = exchange_observations(exchange_snapshots).withColumn("date", F.to_date("create_time"))
    grouped = obs.groupBy("exchange", "coin", "date").agg(
        F.count_distinct("balance").alias("versions"),
        F.min_by("balance", "seq").alias("first_balance"),
        F.max_by("balance", "seq").alias("last_balance"),
    )
    return grouped.where(F.col("versions") >= 2)


# ---------------------------------------------------------------- registry audits


def distinct_addresses_per_exchange(wallet_registry: DataFrame) -> DataFrame:
    """Number of distinct registered addresses per exchange and chain."""
    rows = wallet_registry.select(
        exchange_key("exchange").alias("exchange"), coin_key("chain").alias("chain"), address_key("address").alias("address")
    )
    return rows.groupBy("exchange", "chain").agg(F.count_distinct("address").alias("addresses"))


def approx_observed_addresses(address_snapshots: DataFrame, wallet_registry: DataFrame, lg_k: int = 12) -> DataFrame:
    """Approximate distinct observed addresses per owner exchange and coin.

    Per-partition HyperLogLog sketches are merged, so the shuffle carries one
    small sketch per group and map task.  With ``lg_k = 12`` the relative
    standard error is about 1.6%; small groups are counted exactly.
    """
    # de-duplicating first combines map-side, so the hot address reaches the join as one row per task
    obs = address_snapshots.select(address_key("address").alias("address"), coin_key("coin").alias("coin")).distinct()
    owned = obs.join(address_owners(wallet_registry), "address", "left")
    return owned.groupBy("exchange", "coin").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("address", lg_k)).alias("addresses")
    )


def unregistered_addresses(wallet_registry: DataFrame, address_snapshots: DataFrame) -> DataFrame:
    """Observed addresses that no registry row owns, with counts and first and last sighting.

    Observations are aggregated per address first, so the anti join sees one
    row per address instead of every observation.
    """
    per_address = address_snapshots.select(address_key("address").alias("address"), "create_time").groupBy(
        "address"
    ).agg(
        F.count("*").alias("observations"),
        F.min("create_time").alias("first_seen"),
        F.max("create_time").alias("last_seen"),
    )
    registered = wallet_registry.select(address_key("address").alias("address"))
    return per_address.join(registered, "address", "left_anti")


def stale_addresses(
    wallet_registry: DataFrame, address_snapshots: DataFrame, as_of: str | dt.datetime, max_age_days: int
) -> DataFrame:
    """Registered addresses whose newest usable observation is older than the cut-off, or missing."""
    last = address_observations(address_snapshots).groupBy("address").agg(F.max("create_time").alias("last_seen"))
    owners = address_owners(wallet_registry)
    cutoff = F.timestamp_add("DAY", F.lit(-max_age_days), ts_literal(as_of))
    joined = owners.join(last, "address", "left")
    return joined.where(F.col("last_seen").isNull() | (F.col("last_seen") < cutoff)).select(
        "address", "exchange", "last_seen"
    )


def legacy_owner_conflicts(legacy_wallets: DataFrame, wallet_registry: DataFrame) -> DataFrame:
    """Addresses whose owners disagree across the old lists and the current registry."""
    legacy = legacy_wallets.select(
        address_key("address").alias("address"), exchange_key("exchange").alias("exchange"), "chain"
    )
    grouped = legacy.groupBy("address").agg(
        F.array_sort(F.collect_set("exchange")).alias("legacy_exchanges"),
        F.array_sort(F.collect_set("chain")).alias("chains"),
    )
    owners = address_owners(wallet_registry).withColumnRenamed("exchange", "current_exchange")
    joined = grouped.join(owners, "address", "left")
    together = F.array_union(
        F.col("legacy_exchanges"),
        F.when(F.col("current_exchange").isNotNull(), F.array(F.col("current_exchange"))).otherwise(
            F.array().cast("array<string>")
        ),
    )
    return joined.where(F.size(together) >= 2).select("address", "current_exchange", "legacy_exchanges", "chains")


# ---------------------------------------------------------------- jobs over a folder of tables


def run_latest_balance_per_address(spark: SparkSession, root: str) -> DataFrame:
    return latest_balance_per_address(Tables(spark, root).address_snapshots)


def run_daily_close_per_address(spark: SparkSession, root: str) -> DataFrame:
    return daily_close_per_address(Tables(spark, root).address_snapshots)


def run_dense_daily_balances(spark: SparkSession, root: str, as_of: str = "2025-01-01") -> DataFrame:
    return dense_daily_balances(Tables(spark, root).address_snapshots, as_of)


def run_address_daily_changes(spark: SparkSession, root: str) -> DataFrame:
    return address_daily_changes(Tables(spark, root).address_snapshots)


def run_daily_usd_prices(spark: SparkSession, root: str) -> DataFrame:
    return daily_usd_prices(Tables(spark, root).price_ticks)


def run_table_freshness(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return table_freshness(t.address_snapshots, t.exchange_snapshots)


def run_exchange_restatements(spark: SparkSession, root: str) -> DataFrame:
    return exchange_restatements(Tables(spark, root).exchange_snapshots)


def run_distinct_addresses_per_exchange(spark: SparkSession, root: str) -> DataFrame:
    return distinct_addresses_per_exchange(Tables(spark, root).wallet_registry)


def run_approx_observed_addresses(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return approx_observed_addresses(t.address_snapshots, t.wallet_registry)


def run_unregistered_addresses(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return unregistered_addresses(t.wallet_registry, t.address_snapshots)


def run_stale_addresses(spark: SparkSession, root: str, as_of: str = "2025-01-01 00:00:00", max_age_days: int = 30) -> DataFrame:
    t = Tables(spark, root)
    return stale_addresses(t.wallet_registry, t.address_snapshots, as_of, max_age_days)


def run_legacy_owner_conflicts(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return legacy_owner_conflicts(t.legacy_wallets, t.wallet_registry)


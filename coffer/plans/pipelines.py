"""Collection pipelines: captured responses flow into the registry and the fact tables.

Each pipeline composes extraction jobs with registry and fact maintenance.
Pure functions return the rows a run produces; the ``run_*`` jobs also perform
the writes (appends partitioned by day, new registry locations, day-partition
restatements) under the session's shared work folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coffer.functions.amounts import AMOUNT
from coffer.functions.calendar import date_literal, end_of_day, ts_literal
from coffer.functions.keys import address_key, coin_key, exchange_key, is_hex_address, strip_ws
from coffer.operators import captures as X
from coffer.operators.holdings import latest_rows
from coffer.operators.identity import alias_lookup, canonical_name
from coffer.operators.registry import (
    REGISTRY_COLUMNS, current_registry, restate_days, typed_address_rows, typed_exchange_rows, upsert_observations, upsert_registry,
)
from coffer.sinks.files import append_by_day, change_days, read_back
from coffer.sinks.workspace import materialize, new_location
from coffer.sources.tables import Tables

from coffer.plans.extraction import _ACCOUNT_BALANCES, _CHART_POINTS, _LABEL_ROWS, _PAGE_AMOUNTS, _RICH_ITEMS, _SEARCH_HITS
from coffer.plans.sql_common import ALIAS_LOOKUP, ad, co, ex, trim

#: Exchange feeds count for these coins only.
TRACKED_COINS = ("BTC", "ETH", "USDT")

# Reference SQL for the tests, one constant per job, over the tables as views.

INGEST_ADDRESS_BALANCES_SQL = f"""SELECT seq, address, coin, balance, 'account_api' AS source, fetched_at AS create_time
FROM ({_ACCOUNT_BALANCES}) a
WHERE EXISTS (SELECT 1 FROM wallet_registry r WHERE {ad('r.address')} = a.address)"""

_CURRENT = f"""SELECT {ad('address')} AS address, {ex('exchange')} AS exchange, chain, tag, source, create_time, modify_time
FROM wallet_registry QUALIFY row_number() OVER (PARTITION BY {ad('address')} ORDER BY seq DESC) = 1"""

# The next registry after label-search hits at as_of = 2025-01-01.
DISCOVER_EXCHANGE_ADDRESSES_SQL = f"""WITH hits AS (
  SELECT address, {ex('match_name')} AS exchange, label FROM ({_SEARCH_HITS})
  QUALIFY row_number() OVER (PARTITION BY address ORDER BY seq DESC, position DESC) = 1),
cur AS ({_CURRENT})
SELECT coalesce(h.address, c.address) AS address,
       CASE WHEN h.address IS NOT NULL THEN h.exchange ELSE c.exchange END AS exchange,
       CASE WHEN h.address IS NOT NULL THEN 'ETH' ELSE c.chain END AS chain,
       CASE WHEN h.address IS NOT NULL THEN h.label ELSE c.tag END AS tag,
       CASE WHEN h.address IS NOT NULL THEN 'label_search' ELSE c.source END AS source,
       coalesce(c.create_time, TIMESTAMP '2025-01-01 00:00:00') AS create_time,
       CASE WHEN h.address IS NOT NULL THEN TIMESTAMP '2025-01-01 00:00:00' ELSE c.modify_time END AS modify_time
FROM cur c FULL JOIN hits h ON c.address = h.address"""

_TAGGED = f"""SELECT r.*, {ex("split_part(tag, '-', 1)")} AS raw_owner,
       CASE WHEN strpos(tag, '-') > 0 THEN substr(tag, strpos(tag, '-') + 1) ELSE '' END AS wallet_tag
FROM ({_RICH_ITEMS}) r WHERE tag IS NOT NULL AND tag <> ''"""

_OWNED = f"""SELECT t.*, coalesce(l.canonical, t.raw_owner) AS owner
FROM ({_TAGGED}) t LEFT JOIN ({ALIAS_LOOKUP}) l ON t.raw_owner = l.name"""

RICH_LIST_BALANCES_SQL = f"""SELECT seq, position, address, owner, 'BTC' AS coin, balance, list_time AS create_time,
       'rich_list' AS source FROM ({_OWNED})"""

RICH_LIST_REGISTRY_SQL = f"""WITH items AS (
  SELECT * FROM ({_OWNED}) QUALIFY row_number() OVER (PARTITION BY address ORDER BY seq DESC, position DESC) = 1)
SELECT address, {ex('exchange')} AS exchange, chain, tag, source, create_time, modify_time FROM wallet_registry
WHERE address NOT IN (SELECT address FROM items)
UNION ALL
SELECT address, owner, 'BTC', wallet_tag, 'rich_list', list_time, list_time FROM items"""

OFF_LIST_ADDRESSES_SQL = f"""SELECT {trim('address')} AS address, {ex('exchange')} AS exchange FROM wallet_registry
WHERE upper({trim('chain')}) = 'BTC'
  AND {trim('address')} NOT IN (SELECT {trim('address')} FROM ({_TAGGED}))"""

SPLIT_OWNER_TAGS_SQL = f"""SELECT seq, position, address, split_part(tag, '-', 1) AS owner, wallet_tag AS tag FROM ({_TAGGED})"""

# Feed day per coin at as_of = 2024-12-31 12:00:00, looking back at most ten days.
LATEST_AVAILABLE_FEED_DAY_SQL = f"""SELECT coin, feed_day, seq,
       CASE WHEN feed_day = DATE '2024-12-31' THEN TIMESTAMP '2024-12-31 12:00:00'
            ELSE CAST(feed_day AS TIMESTAMP) + INTERVAL '23:59:59' END AS stamp
FROM (SELECT {co('coin')} AS coin, feed_day, seq FROM captures
      WHERE kind = 'entity_primary' AND status = 200 AND feed_day BETWEEN DATE '2024-12-21' AND DATE '2024-12-31')
QUALIFY row_number() OVER (PARTITION BY coin ORDER BY feed_day DESC, seq DESC) = 1"""

_ENTITY_ITEMS = """SELECT seq, r[p + 1].entity AS name, r[p + 1].balance AS balance FROM (
  SELECT *, unnest(range(len(r))) AS p FROM (
    SELECT seq, CASE WHEN coalesce(json_valid(body), false)
                     THEN json_transform(body, '{"result": [{"entity": "VARCHAR", "balance": "DECIMAL(38,18)"}]}').result END AS r
    FROM captures WHERE kind = 'entity_primary') WHERE r IS NOT NULL)"""

_SECONDARY_ITEMS = """SELECT seq, r[p + 1].name AS name, coalesce(r[p + 1].balance, CAST(0 AS DECIMAL(38,18))) AS balance FROM (
  SELECT *, unnest(range(len(r))) AS p FROM (
    SELECT seq, CASE WHEN coalesce(json_valid(body), false)
                     THEN json_transform(body, '{"data": {"entityList": [{"name": "VARCHAR", "balance": "DECIMAL(38,18)"}]}}').data.entityList END AS r
    FROM captures WHERE kind = 'entity_secondary') WHERE r IS NOT NULL)"""

INGEST_ENTITY_BALANCES_SQL = f"""WITH lookup AS ({ALIAS_LOOKUP}),
chosen AS ({LATEST_AVAILABLE_FEED_DAY_SQL}),
primary_rows AS (
  SELECT coalesce(l.canonical, {ex('i.name')}) AS exchange, c.coin, i.balance, 'feed_primary' AS source, c.stamp AS create_time
  FROM chosen c JOIN ({_ENTITY_ITEMS}) i ON i.seq = c.seq LEFT JOIN lookup l ON {ex('i.name')} = l.name
  WHERE c.coin IN ('BTC', 'ETH', 'USDT')),
secondary AS (
  SELECT {co('coin')} AS coin, seq FROM captures
  WHERE kind = 'entity_secondary' AND status = 200 AND fetched_at <= TIMESTAMP '2024-12-31 12:00:00'
  QUALIFY row_number() OVER (PARTITION BY {co('coin')} ORDER BY seq DESC) = 1),
secondary_rows AS (
  SELECT coalesce(l.canonical, {ex('i.name')}) AS exchange, s.coin, i.balance, 'feed_secondary' AS source, c.stamp AS create_time
  FROM secondary s JOIN chosen c ON s.coin = c.coin JOIN ({_SECONDARY_ITEMS}) i ON i.seq = s.seq
  LEFT JOIN lookup l ON {ex('i.name')} = l.name
  WHERE s.coin IN ('BTC', 'ETH', 'USDT'))
SELECT exchange, 'multiple' AS chain, coin, balance, source, create_time FROM primary_rows
UNION ALL
SELECT exchange, 'multiple', coin, balance, source, create_time FROM secondary_rows s
WHERE NOT EXISTS (SELECT 1 FROM primary_rows p WHERE p.coin = s.coin AND p.exchange = s.exchange)"""

# Restated days 2024-11-20 .. 2024-12-31 (as_of 2024-12-31, 42 days) from the primary feed.
BACKFILL_ENTITY_BALANCES_SQL = f"""WITH lookup AS ({ALIAS_LOOKUP}),
chosen AS (
  SELECT c.seq, {co('c.coin')} AS coin, c.feed_day FROM captures c
  WHERE c.kind = 'entity_primary' AND c.status = 200 AND c.feed_day BETWEEN DATE '2024-11-20' AND DATE '2024-12-31'
    AND {co('c.coin')} IN ('BTC', 'ETH', 'USDT') AND c.seq IN (SELECT seq FROM ({_ENTITY_ITEMS}))
  QUALIFY row_number() OVER (PARTITION BY {co('c.coin')}, c.feed_day ORDER BY c.seq DESC) = 1)
SELECT coalesce(l.canonical, {ex('i.name')}) AS exchange, c.coin, c.feed_day AS date, 'multiple' AS chain, i.balance,
       'feed_primary' AS source, CAST(c.feed_day AS TIMESTAMP) + INTERVAL '23:59:59' AS create_time
FROM chosen c JOIN ({_ENTITY_ITEMS}) i ON i.seq = c.seq LEFT JOIN lookup l ON {ex('i.name')} = l.name"""

# Dense daily history from chart pages: start 2019-11-01, through 2024-12-31 (as_of 2025-01-01).
BACKFILL_ADDRESS_HISTORY_SQL = f"""WITH latest AS (
  SELECT seq FROM captures WHERE kind = 'chart' AND status = 200
  QUALIFY row_number() OVER (PARTITION BY {ad('address')}, {co('coin')} ORDER BY seq DESC) = 1),
pts AS (SELECT address, coin, date, balance FROM ({_CHART_POINTS}) WHERE seq IN (SELECT seq FROM latest)
        QUALIFY row_number() OVER (PARTITION BY address, coin, date ORDER BY position DESC) = 1),
anchored AS (
  SELECT address, coin, greatest(date, DATE '2019-11-01') AS date, balance, date AS orig FROM pts
  QUALIFY row_number() OVER (PARTITION BY address, coin, greatest(date, DATE '2019-11-01') ORDER BY date DESC) = 1),
spans AS (SELECT address, coin, date, balance,
                 coalesce(lead(date) OVER (PARTITION BY address, coin ORDER BY date), DATE '2025-01-01') AS stop
          FROM anchored WHERE date < DATE '2025-01-01'),
days AS (SELECT address, coin, balance, unnest(range(CAST(date AS TIMESTAMP), CAST(stop AS TIMESTAMP), INTERVAL 1 DAY)) AS d
         FROM spans)
SELECT address, coin, CAST(d AS DATE) AS date, balance, d + INTERVAL '23:59:59' AS create_time FROM days"""

PAGE_RUN_TOTALS_SQL = f"""SELECT run_id, exchange, coin, CAST(sum(balance) AS DECIMAL(38,18)) AS balance,
       CAST(count(balance) AS BIGINT) AS addresses, max(fetched_at) AS create_time, 'multiple' AS chain
FROM ({_PAGE_AMOUNTS}) GROUP BY run_id, exchange, coin HAVING count(balance) > 0"""

# Unseen addresses from label pages at as_of = 2025-01-01; the first listing wins.
INGEST_LABEL_PAGES_SQL = f"""WITH listed AS (
  SELECT lower(address) AS address, lower(exchange) AS exchange FROM ({_LABEL_ROWS})
  WHERE regexp_full_match(address, '0[xX][0-9a-fA-F]{{40}}')
  QUALIFY row_number() OVER (PARTITION BY lower(address) ORDER BY seq, position) = 1)
SELECT address, exchange, 'ETH' AS chain, CAST(NULL AS VARCHAR) AS tag, 'label_page' AS source,
       TIMESTAMP '2025-01-01 00:00:00' AS create_time, TIMESTAMP '2025-01-01 00:00:00' AS modify_time
FROM listed WHERE address NOT IN (SELECT {ad('address')} FROM wallet_registry)"""


def _registered(wallet_registry: DataFrame) -> DataFrame:
    return wallet_registry.select(address_key("address").alias("address")).distinct()


# ---------------------------------------------------------------- account balances


def ingest_address_balances(captures: DataFrame, wallet_registry: DataFrame) -> tuple[DataFrame, DataFrame]:
    """ETH and USDT observations for registered addresses from account responses, and the rejects.

    Zero balances are kept, so an emptied wallet is recorded as empty.
    """
    good, rejects = X.account_balances_with_rejects(captures)
    rows = good.join(_registered(wallet_registry), "address", "left_semi").select(
        "seq",
        "address",
        "coin",
        "balance",
        F.lit("account_api").alias("source"),
        F.col("fetched_at").alias("create_time"),
    )
    return rows, rejects


def run_ingest_address_balances(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    rows, rejects = ingest_address_balances(t.captures, t.wallet_registry)
    target = new_location(spark, "address_balances")
    append_by_day(rows, target)
    rejects.write.parquet(new_location(spark, "account_rejects"))
    return read_back(spark, target, rows.schema)


# ---------------------------------------------------------------- label searches


def discover_exchange_addresses(captures: DataFrame, wallet_registry: DataFrame, as_of: str) -> DataFrame:
    """The next registry after upserting label-search hits as ETH addresses.

    Per address the hit from the highest-seq capture wins.  Known addresses
    keep their first-seen time; new ones are stamped ``as_of``.
    """
    stamp = ts_literal(as_of)
    hits = X.extract_search_labels(captures).select(
        "address", exchange_key("match_name").alias("h_exchange"), F.col("label").alias("h_tag"), "seq", "position"
    )
    hits = latest_rows(hits, ["address"], ["seq", "position"]).drop("seq", "position").withColumn("_hit", F.lit(True))
    joined = current_registry(wallet_registry).join(hits, "address", "full")
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    return joined.select(
        "address",
        F.when(hit, F.col("h_exchange")).otherwise(F.col("exchange")).alias("exchange"),
        F.when(hit, F.lit("ETH")).otherwise(F.col("chain")).alias("chain"),
        F.when(hit, F.col("h_tag")).otherwise(F.col("tag")).alias("tag"),
        F.when(hit, F.lit("label_search")).otherwise(F.col("source")).alias("source"),
        F.coalesce(F.col("create_time"), stamp).alias("create_time"),
        F.when(hit, stamp).otherwise(F.col("modify_time")).alias("modify_time"),
    )


def run_discover_exchange_addresses(spark: SparkSession, root: str, as_of: str = "2025-01-01 00:00:00") -> DataFrame:
    t = Tables(spark, root)
    return materialize(spark, discover_exchange_addresses(t.captures, t.wallet_registry, as_of), "registry")


# ---------------------------------------------------------------- rich list


def rich_list_owners(captures: DataFrame, venue_aliases: DataFrame) -> DataFrame:
    """Tagged rich-list items with canonical owners: ``seq, position, address, owner, tag, balance, list_time``."""
    items = X.split_owner_tags(X.extract_rich_list(captures))
    return canonical_name(items, "owner", alias_lookup(venue_aliases), out="canonical_owner").select(
        "seq", "position", "address", F.col("canonical_owner").alias("owner"), "tag", "balance", "list_time"
    )


def rich_list_balances(captures: DataFrame, venue_aliases: DataFrame) -> DataFrame:
    """BTC observations recorded from tagged rich-list entries (already in BTC, not satoshi)."""
    return rich_list_owners(captures, venue_aliases).select(
        "seq",
        "position",
        "address",
        "owner",
        F.lit("BTC").alias("coin"),
        "balance",
        F.col("list_time").alias("create_time"),
        F.lit("rich_list").alias("source"),
    )


def rich_list_registry(captures: DataFrame, venue_aliases: DataFrame, wallet_registry: DataFrame) -> DataFrame:
    """The next registry: tagged rich-list addresses replace their rows under canonical owners."""
    items = latest_rows(rich_list_owners(captures, venue_aliases), ["address"], ["seq", "position"])
    incoming = items.select(
        "address",
        F.col("owner").alias("exchange"),
        F.lit("BTC").alias("chain"),
        "tag",
        F.lit("rich_list").alias("source"),
        F.col("list_time").alias("create_time"),
        F.col("list_time").alias("modify_time"),
    )
    current = wallet_registry.select(
        "address", exchange_key("exchange").alias("exchange"), "chain", "tag", "source", "create_time", "modify_time"
    )
    kept = current.join(incoming.select(F.col("address").alias("_a")), strip_ws("address") == F.col("_a"), "left_anti")
    return kept.unionByName(incoming)


def off_list_addresses(wallet_registry: DataFrame, captures: DataFrame) -> DataFrame:
    """Registered BTC addresses whose balance no tagged rich-list entry recorded."""
    covered = X.split_owner_tags(X.extract_rich_list(captures)).select(strip_ws("address").alias("address")).distinct()
    btc = wallet_registry.where(coin_key("chain") == "BTC").select(
        strip_ws("address").alias("address"), "seq", exchange_key("exchange").alias("exchange")
    )
    btc = btc.groupBy("address").agg(F.max_by("exchange", "seq").alias("exchange"))
    return btc.join(covered, "address", "left_anti")


def ingest_rich_list(captures: DataFrame, wallet_registry: DataFrame, venue_aliases: DataFrame) -> DataFrame:
    """BTC balances of one rich-list pass: tagged list entries plus own lookups of registered
    addresses the list missed, stamped with the list time.  ``table`` tells the two apart.
    """
    listed = rich_list_balances(captures, venue_aliases)
    latest_list = X.extract_rich_list(captures).agg(F.max("list_time").alias("list_time")).withColumn("_k", F.lit(1))
    missed = off_list_addresses(wallet_registry, captures)
    lookups = X.extract_satoshi_balances(captures).select("seq", "address", "balance", "fetched_at")
    lookups = latest_rows(lookups.withColumnRenamed("fetched_at", "create_time"), ["address"]).drop("create_time")
    # one-row table of the newest list time: bounded by construction
    looked_up = (
        missed.join(lookups, "address", "inner").withColumn("_k", F.lit(1)).join(F.broadcast(latest_list), "_k").drop("_k")
    )
    a = listed.select(
        F.lit("rich_list").alias("table"), "seq", "address", F.col("owner").alias("exchange"), "coin", "balance",
        "create_time", "source",
    )
    b = looked_up.select(
        F.lit("off_list_lookup").alias("table"), "seq", "address", "exchange", F.lit("BTC").alias("coin"), "balance",
        F.col("list_time").alias("create_time"), F.lit("btc_api").alias("source"),
    )
    return a.unionByName(b)


def run_rich_list_balances(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    rows = rich_list_balances(t.captures, t.venue_aliases)
    target = new_location(spark, "address_balances")
    append_by_day(rows, target)
    return read_back(spark, target, rows.schema)


def run_rich_list_registry(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return materialize(spark, rich_list_registry(t.captures, t.venue_aliases, t.wallet_registry), "registry")


def run_ingest_rich_list(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Store the next registry and append the balances to the address balance table.

    ``table`` is where that table is stored by day; without it, a new one is begun.  Returns the appended
    balances with their owners, and whether the list or a lookup gave them.
    """
    t = Tables(spark, root)
    rich_list_registry(t.captures, t.venue_aliases, t.wallet_registry).write.parquet(new_location(spark, "registry"))
    rows = materialize(spark, ingest_rich_list(t.captures, t.wallet_registry, t.venue_aliases), "rich_list_pass")
    append_by_day(rows.select(*ADDRESS_BALANCES), table or new_location(spark, "address_balances"))
    return rows


def run_off_list_addresses(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return off_list_addresses(t.wallet_registry, t.captures)


def run_split_owner_tags(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return X.split_owner_tags(X.extract_rich_list(t.captures)).select("seq", "position", "address", "owner", "tag")


# ---------------------------------------------------------------- exchange feeds


def latest_available_feed_day(captures: DataFrame, as_of: str, max_back: int = 10) -> DataFrame:
    """Per coin, the feed day a primary-feed run uses: today, else the newest good day within ``max_back``.

    A backward as-of match: an equi-join on coin with a range condition on the
    day, reduced to the newest day and its highest seq.
    """
    stamp = ts_literal(as_of)
    today = F.to_date(stamp)
    c = captures.where(
        (F.col("kind") == "entity_primary")
        & (F.col("status") == 200)
        & F.col("feed_day").between(F.date_sub(today, max_back), today)
    ).select(coin_key("coin").alias("coin"), "feed_day", "seq")
    best = latest_rows(c, ["coin"], ["feed_day", "seq"])
    return best.select(
        "coin",
        "feed_day",
        "seq",
        F.when(F.col("feed_day") == today, stamp).otherwise(end_of_day(F.col("feed_day"))).alias("stamp"),
    )


def ingest_entity_balances(captures: DataFrame, venue_aliases: DataFrame, as_of: str) -> tuple[DataFrame, DataFrame]:
    """Exchange snapshots of one feed run per coin: the newest available primary feed,
    topped up with secondary-list exchanges that the primary lacks.  Returns ``(rows, rejects)``.
    """
    lookup = alias_lookup(venue_aliases)
    captures = captures.where(coin_key("coin").isin(*TRACKED_COINS))
    chosen = latest_available_feed_day(captures, as_of).select("seq", "stamp")
    primary_items = X.extract_entity_balances(captures).join(F.broadcast(chosen), "seq", "inner")
    primary = canonical_name(primary_items, "entity", lookup).select(
        "exchange", "chain", "coin", "balance", F.lit("feed_primary").alias("source"), F.col("stamp").alias("create_time")
    )
    stamps = latest_available_feed_day(captures, as_of).select("coin", F.col("stamp").alias("create_time"))
    secondary_pick = captures.where(
        (F.col("kind") == "entity_secondary") & (F.col("status") == 200) & (F.col("fetched_at") <= ts_literal(as_of))
    ).select(coin_key("coin").alias("coin"), "seq")
    secondary_pick = latest_rows(secondary_pick.withColumn("create_time", F.lit(0)), ["coin"], ["seq"]).select("seq")
    secondary_items = X.extract_secondary_entities(captures).join(F.broadcast(secondary_pick), "seq", "inner")
    secondary = canonical_name(secondary_items, "name", lookup).join(F.broadcast(stamps), "coin", "inner")
    secondary = secondary.join(primary.select("coin", "exchange").distinct(), ["coin", "exchange"], "left_anti").select(
        "exchange", F.lit("multiple").alias("chain"), "coin", "balance", F.lit("feed_secondary").alias("source"),
        "create_time",
    )
    rows = primary.unionByName(secondary).select(
        "exchange", "chain", "coin", F.col("balance").cast(AMOUNT).alias("balance"), "source", "create_time"
    )
    used = chosen.select("seq").unionByName(secondary_pick)
    rejects = X.classify_captures(captures.join(used, "seq", "left_semi")).where(F.col("reject_reason").isNotNull())
    return rows, rejects


def run_latest_available_feed_day(spark: SparkSession, root: str, as_of: str = "2024-12-31 12:00:00") -> DataFrame:
    return latest_available_feed_day(Tables(spark, root).captures, as_of)


def run_ingest_entity_balances(spark: SparkSession, root: str, as_of: str = "2024-12-31 12:00:00") -> DataFrame:
    t = Tables(spark, root)
    rows, rejects = ingest_entity_balances(t.captures, t.venue_aliases, as_of)
    target = new_location(spark, "exchange_balances")
    append_by_day(rows, target)
    rejects.write.parquet(new_location(spark, "feed_rejects"))
    return read_back(spark, target, rows.schema)


def backfill_entity_balances(captures: DataFrame, venue_aliases: DataFrame, as_of: str, days: int = 42) -> DataFrame:
    """Restated end-of-day exchange balances for the last ``days`` days, from the primary feed only.

    Per coin and day the highest-seq readable capture with a result array is
    used; days without one are skipped.
    """
    end = date_literal(as_of[:10])
    captures = captures.where(coin_key("coin").isin(*TRACKED_COINS))
    usable = captures.where(
        (F.col("kind") == "entity_primary")
        & (F.col("status") == 200)
        & F.col("feed_day").between(F.date_sub(end, days - 1), end)
        & X.is_json()
    ).withColumn("_has_result", F.from_json("body", "struct<result: array<string>>").getField("result").isNotNull())
    usable = usable.where("_has_result").select(coin_key("coin").alias("coin"), "feed_day", "seq")
    chosen = latest_rows(usable, ["coin", "feed_day"], ["seq"]).select("seq")
    items = X.extract_entity_balances(captures).join(chosen, "seq", "left_semi")
    rows = canonical_name(items, "entity", alias_lookup(venue_aliases))
    return rows.select(
        "exchange",
        "coin",
        F.col("feed_day").alias("date"),
        "chain",
        F.col("balance").cast(AMOUNT).alias("balance"),
        F.lit("feed_primary").alias("source"),
        end_of_day(F.col("feed_day")).alias("create_time"),
    )


def run_backfill_entity_balances(
    spark: SparkSession, root: str, as_of: str = "2024-12-31", days: int = 42, table: str | None = None
) -> DataFrame:
    """Restate the affected (exchange, coin, day) keys of the exchange balance table.

    ``table`` is where that table is stored by day; other days' files stay as they are.
    Without it, a new table is stored from the snapshots and the restated rows.
    """
    t = Tables(spark, root)
    restated = materialize(spark, backfill_entity_balances(t.captures, t.venue_aliases, as_of, days), "restated_days")
    batch = restated.select(
        F.lit(None).cast("bigint").alias("seq"), "exchange", "chain", "coin", "balance", "source", "create_time"
    )
    if table:
        change_days(spark, table, batch, restate_days)
    else:
        append_by_day(restate_days(typed_exchange_rows(t.exchange_snapshots), batch), new_location(spark, "exchange_balances"))
    return restated


# ---------------------------------------------------------------- chart history


def last_fill_day(as_of: str) -> "F.Column":
    """The last day whose 23:59:59 stamp lies strictly before ``as_of``."""
    t = F.timestamp_add("SECOND", F.lit(-86399), ts_literal(as_of))
    return F.when(t == F.date_trunc("DAY", t).cast("timestamp_ntz"), F.date_sub(F.to_date(t), 1)).otherwise(F.to_date(t))


def anchor_and_fill(points: DataFrame, start: str, as_of: str, backdate_first: bool = False) -> DataFrame:
    """Dense end-of-day history from chart points.

    On one date the later point wins.  Points before ``start`` are dropped,
    except that the last earlier point moves onto ``start`` when no point
    falls on it.  From the first remaining date, every day whose 23:59:59 is
    before ``as_of`` carries the last balance forward.

    With ``backdate_first``, a series that begins after ``start`` has its first point moved back to it.
    """
    start_d = date_literal(start)
    daily = latest_rows(points, ["address", "coin", "date"], ["position", "seq"])
    if backdate_first:
        first = F.min("date").over(Window.partitionBy("address", "coin"))
        daily = daily.withColumn("date", F.when(F.col("date") == first, F.least("date", start_d)).otherwise(F.col("date")))
    anchored = daily.withColumn("_orig_date", F.col("date")).withColumn("date", F.greatest(F.col("date"), start_d))
    anchored = latest_rows(anchored, ["address", "coin", "date"], ["_orig_date"])
    w = Window.partitionBy("address", "coin").orderBy("date")
    spans = anchored.withColumn("_next", F.lead("date").over(w)).withColumn(
        "_end", F.least(F.coalesce(F.date_sub(F.col("_next"), 1), last_fill_day(as_of)), last_fill_day(as_of))
    ).where(F.col("_end") >= F.col("date"))
    days = spans.select("address", "coin", "balance", F.explode(F.sequence("date", "_end")).alias("date"))
    return days.select("address", "coin", "date", "balance", end_of_day(F.col("date")).alias("create_time"))


def backfill_address_history(captures: DataFrame, start: str, as_of: str) -> DataFrame:
    """Dense daily balance history per address and coin from the newest chart page of each."""
    charts = captures.where((F.col("kind") == "chart") & (F.col("status") == 200)).select(
        "seq", address_key("address").alias("address"), coin_key("coin").alias("coin")
    )
    newest = charts.groupBy("address", "coin").agg(F.max("seq").alias("seq")).select("seq")
    points = X.extract_chart_series(captures).join(newest, "seq", "left_semi").where(F.col("balance").isNotNull())
    # ordering within a date uses the position in the page: the later point wins
    points = points.select("seq", "position", "address", "coin", "date", "balance")
    return anchor_and_fill(points, start, as_of)


def run_backfill_address_history(
    spark: SparkSession, root: str, start: str = "2019-11-01", as_of: str = "2025-01-01 00:00:00", table: str | None = None
) -> DataFrame:
    """Build the history and upsert it into the address balance table on (address, coin, create_time).

    ``table`` is where that table is stored by day; other days' files stay as they are.
    Without it, a new table is stored from the snapshots and the history.
    """
    t = Tables(spark, root)
    history = materialize(spark, backfill_address_history(t.captures, start, as_of), "chart_history")
    X.chart_rejects(t.captures).write.parquet(new_location(spark, "chart_rejects"))
    incoming = history.select(
        "address", "coin", "create_time", "balance", F.lit("chart_history").alias("source"),
        F.lit(None).cast("bigint").alias("seq"),
    )
    if table:
        change_days(spark, table, incoming, upsert_observations)
    else:
        merged = upsert_observations(typed_address_rows(t.address_snapshots), incoming)
        append_by_day(merged, new_location(spark, "address_balances"))
    return history


# ---------------------------------------------------------------- explorer pages

ADDRESS_BALANCES = ["address", "coin", "create_time", "balance", "source", "seq"]


def page_run_totals(captures: DataFrame) -> DataFrame:
    """Exchange snapshots summed from one collection run's page reads, with observed-address counts."""
    pages = X.extract_page_balances(captures)
    grouped = pages.groupBy("run_id", "exchange", "coin").agg(
        F.sum("balance").cast(AMOUNT).alias("balance"),
        F.count("balance").alias("addresses"),
        F.max("fetched_at").alias("create_time"),
    )
    return grouped.where(F.col("addresses") > 0).withColumn("chain", F.lit("multiple"))


def ingest_page_balances(
    captures: DataFrame, wallet_registry: DataFrame, seed_addresses: DataFrame, as_of: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """One explorer-page pass: ``(registry, address balances, exchange totals)``.

    First the addresses that users list by hand are registered; an address that is listed again takes its
    last line, and known ones keep their first-seen time.  Then the balances on the pages of registered addresses
    are recorded, and summed for each exchange and collection run.
    """
    seeds = seed_addresses.select(
        address_key("address").alias("address"), exchange_key("exchange").alias("exchange"), coin_key("chain").alias("chain"),
        "tag", F.struct("seq").alias("ord"),
    )
    registry = upsert_registry(current_registry(wallet_registry), seeds, as_of, "seed_list")
    pages = captures.where(F.col("kind") == "balance_page").withColumn("_key", address_key("address"))
    pages = pages.join(registry.select(F.col("address").alias("_key")), "_key", "left_semi").drop("_key")
    read = X.extract_page_balances(pages).where(F.col("balance").isNotNull())
    balances = read.select(
        address_key("address").alias("address"), "coin", F.col("fetched_at").alias("create_time"), "balance",
        F.lit("page_scrape").alias("source"), "seq",
    )
    totals = page_run_totals(pages).select(
        "run_id", "exchange", "chain", "coin", "balance", "addresses", F.lit("page_sum").alias("source"), "create_time"
    )
    return registry, balances, totals


def run_ingest_page_balances(spark: SparkSession, root: str, as_of: str = "2025-01-01 00:00:00") -> DataFrame:
    """Store the next registry, the address balances and the exchange totals as three tables; returns the totals."""
    t = Tables(spark, root)
    registry, balances, totals = ingest_page_balances(t.captures, t.wallet_registry, t.seed_addresses, as_of)
    registry = materialize(spark, registry, "registry")
    append_by_day(balances, new_location(spark, "address_balances"))
    stored = new_location(spark, "exchange_balances")
    append_by_day(totals, stored)
    return read_back(spark, stored, totals.schema)


def run_page_run_totals(spark: SparkSession, root: str) -> DataFrame:
    return page_run_totals(Tables(spark, root).captures)


# ---------------------------------------------------------------- label pages


def ingest_label_pages(captures: DataFrame, wallet_registry: DataFrame, as_of: str) -> tuple[DataFrame, DataFrame]:
    """Registry rows for unseen label-page addresses (first writer wins) and USDT observations
    for every listed address from its account capture, zeros included.  Returns ``(new_rows, observations)``.
    """
    stamp = ts_literal(as_of)
    listed = X.extract_label_page_addresses(captures).where(is_hex_address(F.col("address"))).select(
        F.lower("address").alias("address"), F.lower("exchange").alias("exchange"), "seq", "position"
    )
    first = latest_rows(
        listed.withColumn("_neg_seq", -F.col("seq")).withColumn("_neg_pos", -F.col("position")),
        ["address"],
        ["_neg_seq", "_neg_pos"],
    )
    new_rows = first.join(_registered(wallet_registry), "address", "left_anti").select(
        "address", "exchange", F.lit("ETH").alias("chain"), F.lit(None).cast("string").alias("tag"),
        F.lit("label_page").alias("source"), stamp.alias("create_time"), stamp.alias("modify_time"),
    )
    balances = X.extract_account_balances(captures).where(F.col("coin") == "USDT")
    observations = balances.join(listed.select("address").distinct(), "address", "left_semi").select(
        "seq", "address", "coin", "balance", F.lit("label_page").alias("source"), F.col("fetched_at").alias("create_time")
    )
    return new_rows, observations


def run_ingest_label_pages(spark: SparkSession, root: str, as_of: str = "2025-01-01 00:00:00") -> DataFrame:
    """Append unseen addresses to a new registry location and record their USDT observations."""
    t = Tables(spark, root)
    new_rows, observations = ingest_label_pages(t.captures, t.wallet_registry, as_of)
    added = materialize(spark, new_rows, "registry_additions")
    registry = new_location(spark, "registry")
    current = t.wallet_registry.select(*REGISTRY_COLUMNS)
    current.unionByName(added).write.parquet(registry)
    append_by_day(observations, new_location(spark, "address_balances"))
    return added

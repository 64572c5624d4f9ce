"""Registry upkeep and the migration of the old per-chain tables.

The old schema kept one address list and one balance table per chain.  The
migration unions them into the unified shapes, and the owner assignments of
the old lists can be merged into the current registry in three ways: upsert
(keep first-seen times), replace (reset them) or insert-only (first writer
wins).  Each job writes its result to a new location.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coffer.functions.amounts import AMOUNT
from coffer.functions.keys import coin_key, exchange_key, strip_ws
from coffer.operators.registry import (
    current_registry,
    insert_new_addresses,
    legacy_assignments,
    replace_registry,
    upsert_registry,
)
from coffer.sinks.files import append_by_day, read_back
from coffer.sinks.workspace import materialize, new_location
from coffer.sources.tables import Tables

ADDRESS_FILE = "address_file"


from coffer.plans.sql_common import ad, co, ex, trim, typed

# Reference SQL for the tests, one constant per job, over the tables as views.

MIGRATE_LEGACY_REGISTRY_SQL = f"""SELECT {trim('address')} AS address, {ex('exchange')} AS exchange, chain, tag, 'old' AS source,
       create_time, modify_time
FROM legacy_wallets
WHERE {trim('address')} IN (SELECT {trim('address')} FROM legacy_wallets GROUP BY 1 HAVING count(*) = 1)"""

MIGRATE_LEGACY_BALANCES_SQL = f"""SELECT id AS seq, {trim('address')} AS address, {co('currency')} AS coin,
       CAST(balance AS DECIMAL(38,18)) AS balance, 'old' AS source, create_time
FROM legacy_address_facts WHERE abs(balance) < CAST('100000000000000000000' AS DECIMAL(38,0))"""

# Incoming owner assignments from the old lists: ETH rows before BTC rows, each in id order.
_INCOMING = f"""SELECT {ad('address')} AS address, {ex('exchange')} AS exchange, chain, tag,
       row_number() OVER (ORDER BY CASE WHEN chain = 'ETH' THEN 0 ELSE 1 END, id) AS ord
FROM legacy_wallets"""

_CURRENT = f"""SELECT {ad('address')} AS address, {ex('exchange')} AS exchange, chain, tag, source, create_time, modify_time
FROM wallet_registry QUALIFY row_number() OVER (PARTITION BY {ad('address')} ORDER BY seq DESC) = 1"""

_LAST_INCOMING = f"""SELECT * FROM ({_INCOMING}) QUALIFY row_number() OVER (PARTITION BY address ORDER BY ord DESC) = 1"""

# Registry merges at as_of = 2025-01-01 00:00:00.
UPSERT_REGISTRY_SQL = f"""SELECT coalesce(i.address, c.address) AS address,
       CASE WHEN i.address IS NOT NULL THEN i.exchange ELSE c.exchange END AS exchange,
       CASE WHEN i.address IS NOT NULL THEN i.chain ELSE c.chain END AS chain,
       CASE WHEN i.address IS NOT NULL THEN i.tag ELSE c.tag END AS tag,
       CASE WHEN i.address IS NOT NULL THEN 'address_file' ELSE c.source END AS source,
       coalesce(c.create_time, TIMESTAMP '2025-01-01 00:00:00') AS create_time,
       CASE WHEN i.address IS NOT NULL THEN TIMESTAMP '2025-01-01 00:00:00' ELSE c.modify_time END AS modify_time
FROM ({_CURRENT}) c FULL JOIN ({_LAST_INCOMING}) i ON c.address = i.address"""

REPLACE_REGISTRY_SQL = f"""SELECT * FROM ({_CURRENT}) WHERE address NOT IN (SELECT address FROM ({_INCOMING}))
UNION ALL
SELECT address, exchange, chain, tag, 'address_file', TIMESTAMP '2025-01-01 00:00:00', TIMESTAMP '2025-01-01 00:00:00'
FROM ({_LAST_INCOMING})"""

INSERT_NEW_ADDRESSES_SQL = f"""SELECT address, exchange, chain, tag, 'address_file' AS source,
       TIMESTAMP '2025-01-01 00:00:00' AS create_time, TIMESTAMP '2025-01-01 00:00:00' AS modify_time
FROM ({_INCOMING}) WHERE address NOT IN (SELECT address FROM ({_CURRENT}))
QUALIFY row_number() OVER (PARTITION BY address ORDER BY ord) = 1"""


def migrate_legacy_registry(legacy_wallets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Old address lists in the unified registry shape, and the addresses rejected as duplicates.

    Exact copies of one old row (same chain and id) count once; an address
    listed by two different rows (for example on both chains) cannot keep a
    unique key and is rejected.
    """
    rows = legacy_wallets.dropDuplicates(["chain", "id"]).withColumn("address", strip_ws("address"))
    counted = rows.withColumn("_n", F.count("*").over(Window.partitionBy("address")))
    good = counted.where("_n = 1").select(
        "address",
        exchange_key("exchange").alias("exchange"),
        "chain",
        "tag",
        F.lit("old").alias("source"),
        "create_time",
        "modify_time",
    )
    rejects = counted.where("_n > 1").select(
        "address", "chain", "id", F.lit("duplicate_address").alias("reject_reason")
    )
    return good, rejects


def migrate_legacy_balances(legacy_address_facts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Old address balances in the unified shape; values decimal(38,18) cannot hold are rejected."""
    typed = legacy_address_facts.withColumn("_b", F.col("balance").try_cast(AMOUNT))
    good = typed.where(F.col("_b").isNotNull()).select(
        F.col("id").alias("seq"),
        strip_ws("address").alias("address"),
        coin_key("currency").alias("coin"),
        F.col("_b").alias("balance"),
        F.lit("old").alias("source"),
        "create_time",
    )
    rejects = typed.where(F.col("_b").isNull()).select(
        F.col("id").alias("seq"), F.lit("out_of_range").alias("reject_reason")
    )
    return good, rejects


def run_migrate_legacy_registry(spark: SparkSession, root: str) -> DataFrame:
    good, rejects = migrate_legacy_registry(Tables(spark, root).legacy_wallets)
    rejects.write.parquet(new_location(spark, "legacy_registry_rejects"))
    return materialize(spark, good, "registry")


def run_migrate_legacy_balances(spark: SparkSession, root: str) -> DataFrame:
    good, rejects = migrate_legacy_balances(Tables(spark, root).legacy_address_facts)
    target = new_location(spark, "address_balances")
    append_by_day(good, target)
    rejects.write.parquet(new_location(spark, "legacy_balance_rejects"))
    return read_back(spark, target, good.schema)


def _merge_job(spark: SparkSession, root: str, as_of: str, merge) -> DataFrame:
    t = Tables(spark, root)
    nxt = merge(current_registry(t.wallet_registry), legacy_assignments(t.legacy_wallets), as_of, ADDRESS_FILE)
    return materialize(spark, nxt, "registry")


def run_upsert_registry(spark: SparkSession, root: str, as_of: str = "2025-01-01 00:00:00") -> DataFrame:
    return _merge_job(spark, root, as_of, upsert_registry)


def run_replace_registry(spark: SparkSession, root: str, as_of: str = "2025-01-01 00:00:00") -> DataFrame:
    return _merge_job(spark, root, as_of, replace_registry)


def run_insert_new_addresses(spark: SparkSession, root: str, as_of: str = "2025-01-01 00:00:00") -> DataFrame:
    """Append unseen addresses to a copy of the registry; returns only the rows added."""
    t = Tables(spark, root)
    added = materialize(
        spark,
        insert_new_addresses(current_registry(t.wallet_registry), legacy_assignments(t.legacy_wallets), as_of, ADDRESS_FILE),
        "registry_additions",
    )
    current_registry(t.wallet_registry).unionByName(added).write.parquet(new_location(spark, "registry"))
    return added

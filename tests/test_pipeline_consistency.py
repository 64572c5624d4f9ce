"""The combined pipeline runs agree with the single jobs they are made of."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from coffer.plans import pipelines
from coffer.sources.tables import Tables
from tests.conftest import canonical_rows


def test_ingest_rich_list_parts(spark, data_dir):
    t = Tables(spark, os.path.join(data_dir, "sf0.01"))
    out = pipelines.ingest_rich_list(t.captures, t.wallet_registry, t.venue_aliases)
    listed = out.where(F.col("table") == "rich_list").select("seq", "address", "exchange", "balance", "create_time")
    single = pipelines.rich_list_balances(t.captures, t.venue_aliases).select(
        "seq", "address", F.col("owner").alias("exchange"), "balance", "create_time"
    )
    assert canonical_rows(listed.collect()) == canonical_rows(single.collect())
    looked_up = {r.address for r in out.where(F.col("table") == "off_list_lookup").select("address").collect()}
    missed = {r.address for r in pipelines.off_list_addresses(t.wallet_registry, t.captures).collect()}
    assert looked_up <= missed


def test_ingest_page_balances_of_registered_addresses(spark, data_dir):
    t = Tables(spark, os.path.join(data_dir, "sf0.001"))
    registry, balances, totals = pipelines.ingest_page_balances(t.captures, t.wallet_registry, t.seed_addresses, "2025-01-01 00:00:00")
    owners = {r.address: r for r in registry.collect()}
    seeds = {}
    for r in t.seed_addresses.orderBy("seq").collect():
        name = r.address.strip()
        seeds[name.lower() if name.lower().startswith("0x") else name] = r
    assert set(seeds) <= set(owners) and len(owners) == registry.count()
    assert all(owners[a].exchange == r.exchange.strip().lower() and owners[a].tag == r.tag for a, r in seeds.items())
    read = balances.collect()
    assert read and all(r.address in owners and r.balance is not None for r in read)
    assert sum(r.balance for r in read) == sum(r.balance for r in totals.collect())
    assert len(read) == sum(r.addresses for r in totals.collect())

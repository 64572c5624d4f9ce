"""Queries without reference SQL: checked against brute force or against their batch twin."""

from __future__ import annotations

import glob
import os

from pyspark.sql import functions as F

from coffer.functions.keys import address_key, coin_key
from coffer.operators.holdings import address_owners
from coffer.plans import analytics
from coffer.plans.pipelines import ingest_address_balances
from coffer.sinks.workspace import new_location
from coffer.sources.tables import Tables
from coffer.streaming import streams
from tests.conftest import canonical_rows


def test_approx_observed_addresses_within_five_percent(spark, data_dir):
    t = Tables(spark, os.path.join(data_dir, "sf0.01"))
    approx = analytics.approx_observed_addresses(t.address_snapshots, t.wallet_registry)
    obs = t.address_snapshots.select(address_key("address").alias("address"), coin_key("coin").alias("coin"))
    exact = obs.join(address_owners(t.wallet_registry), "address", "left").groupBy("exchange", "coin").agg(
        F.count_distinct("address").alias("exact")
    )
    a, e = approx.alias("a"), exact.alias("e")
    on = F.col("e.exchange").eqNullSafe(F.col("a.exchange")) & (F.col("e.coin") == F.col("a.coin"))
    joined = e.join(a, on, "full").select("e.exchange", "e.coin", "exact", "addresses").collect()
    assert joined
    for r in joined:
        assert r.addresses is not None and r.exact is not None, r
        if r.exact <= 100:
            assert r.addresses == r.exact, r
        else:
            assert abs(r.addresses - r.exact) <= 0.05 * r.exact, r


def _arrive_in_batches(df, inbox, batches=3):
    lo, hi = df.agg(F.min("seq"), F.max("seq")).first()
    step = (hi - lo) // batches + 1
    for k in range(batches):
        yield df.where((F.col("seq") >= lo + k * step) & (F.col("seq") < lo + (k + 1) * step))


def test_stream_latest_balances_survives_restarts(spark, data_dir):
    snaps = Tables(spark, os.path.join(data_dir, "odd")).address_snapshots
    inbox, target, checkpoint = (new_location(spark, n) for n in ("inbox", "latest", "checkpoint"))
    for part in _arrive_in_batches(snaps, inbox):
        part.write.mode("append").parquet(inbox)
        streams.stream_latest_balances(spark, inbox, target, checkpoint)
    again = streams.stream_latest_balances(spark, inbox, target, checkpoint)  # a restart with nothing new
    batch = analytics.latest_balance_per_address(snaps)
    assert canonical_rows(again.collect()) == canonical_rows(batch.collect())


def test_stream_latest_balances_adds_batches_and_merges_them(spark, data_dir):
    snaps = Tables(spark, os.path.join(data_dir, "odd")).address_snapshots
    inbox, target, checkpoint = (new_location(spark, n) for n in ("inbox", "latest", "checkpoint"))

    def stored():
        found = glob.glob(f"{target.removeprefix('file:')}/table/half=*/batch=*/*.parquet")
        return {f: os.stat(f).st_mtime_ns for f in found}

    files = []
    for k in range(5):  # each batch has rows of all times
        part = snaps.where(F.pmod("seq", F.lit(5)) == 4 - k)
        part.write.mode("append").parquet(inbox)
        out = streams.stream_latest_balances(spark, inbox, target, checkpoint, merge_every=2)
        files.append(stored())
        so_far = analytics.latest_balance_per_address(snaps.where(F.pmod("seq", F.lit(5)) >= 4 - k))
        assert canonical_rows(out.collect()) == canonical_rows(so_far.collect())
    assert files[0].items() < files[1].items() < files[2].items() < files[3].items()  # nothing stored is rewritten
    assert not files[1].keys() & files[4].keys()  # the next merge replaces the first half only
    assert files[3].items() - files[1].items() < files[4].items()


def test_stream_ingest_balances_exactly_once(spark, data_dir):
    t = Tables(spark, os.path.join(data_dir, "odd"))
    inbox, target, rejects, checkpoint = (new_location(spark, n) for n in ("inbox", "obs", "rejects", "checkpoint"))
    out = None
    for part in _arrive_in_batches(t.captures, inbox):
        part.write.mode("append").parquet(inbox)
        out = streams.stream_ingest_balances(spark, inbox, t.wallet_registry, target, rejects, checkpoint)
    out = streams.stream_ingest_balances(spark, inbox, t.wallet_registry, target, rejects, checkpoint)
    batch, _ = ingest_address_balances(t.captures, t.wallet_registry)
    assert canonical_rows(out.collect()) == canonical_rows(batch.collect())

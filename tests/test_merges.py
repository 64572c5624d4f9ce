"""Registry and fact-table merges on small rows built here: who wins, what is kept,
and that replaying a merge changes nothing."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from coffer.operators.registry import (
    insert_new_addresses,
    replace_registry,
    restate_days,
    upsert_observations,
    upsert_registry,
)
from tests.conftest import canonical_rows

T0 = dt.datetime(2023, 1, 1, 0, 0, 0)
AS_OF = "2025-01-01 00:00:00"
STAMP = dt.datetime(2025, 1, 1)

REGISTRY = "address string, exchange string, chain string, tag string, source string, create_time timestamp_ntz, modify_time timestamp_ntz"
INCOMING = "address string, exchange string, chain string, tag string, ord struct<list:int,id:long>"


def _current(spark):
    return spark.createDataFrame(
        [("0xa", "old", "ETH", "t-a", "seed", T0, T0), ("0xb", "keep", "ETH", None, "seed", T0, T0)], REGISTRY
    )


def _incoming(spark):
    return spark.createDataFrame(
        [
            ("0xa", "first", "ETH", "x", (0, 1)),
            ("0xa", "second", "BTC", None, (0, 2)),  # the later row; its null tag overwrites
            ("0xc", "new1", "ETH", "c1", (0, 3)),
            ("0xc", "new2", "ETH", "c2", (1, 1)),
        ],
        INCOMING,
    )


def _by_address(df):
    return {r.address: r for r in df.collect()}


def test_upsert_keeps_first_seen_and_lets_null_tags_overwrite(spark):
    out = _by_address(upsert_registry(_current(spark), _incoming(spark), AS_OF, "address_file"))
    assert (out["0xa"].exchange, out["0xa"].chain, out["0xa"].tag) == ("second", "BTC", None)
    assert (out["0xa"].create_time, out["0xa"].modify_time, out["0xa"].source) == (T0, STAMP, "address_file")
    assert (out["0xb"].exchange, out["0xb"].modify_time, out["0xb"].source) == ("keep", T0, "seed")
    assert (out["0xc"].exchange, out["0xc"].create_time) == ("new2", STAMP)


def test_replace_resets_first_seen(spark):
    out = _by_address(replace_registry(_current(spark), _incoming(spark), AS_OF, "address_file"))
    assert (out["0xa"].exchange, out["0xa"].create_time) == ("second", STAMP)
    assert out["0xb"].create_time == T0


def test_insert_only_adds_unseen_addresses_and_the_first_writer_wins(spark):
    out = _by_address(insert_new_addresses(_current(spark), _incoming(spark), AS_OF, "address_file"))
    assert set(out) == {"0xc"} and out["0xc"].exchange == "new1"


def test_registry_merges_are_idempotent(spark):
    cur, inc = _current(spark), _incoming(spark)
    for merge in (upsert_registry, replace_registry):
        once = merge(cur, inc, AS_OF, "address_file")
        twice = merge(once, inc, AS_OF, "address_file")
        assert canonical_rows(once.collect()) == canonical_rows(twice.collect())


OBS = "address string, coin string, create_time timestamp_ntz, balance decimal(38,18), source string, seq bigint"


def test_upsert_observations_incoming_wins_and_replays_cleanly(spark):
    t1, t2 = dt.datetime(2024, 1, 1, 23, 59, 59), dt.datetime(2024, 1, 2, 23, 59, 59)
    current = spark.createDataFrame(
        [("0xa", "ETH", t1, Decimal("1"), "account_api", 1), ("0xa", "ETH", t1, Decimal("2"), "account_api", 2),
         ("0xa", "ETH", t2, Decimal("3"), "account_api", 3)], OBS)
    incoming = spark.createDataFrame([("0xa", "ETH", t1, Decimal("9"), "chart_history", None)], OBS)
    once = upsert_observations(current, incoming)
    got = sorted((r.create_time, r.balance) for r in once.collect())
    assert got == [(t1, Decimal("9")), (t2, Decimal("3"))]
    twice = upsert_observations(once, incoming)
    assert canonical_rows(once.collect()) == canonical_rows(twice.collect())


EXCH = "seq bigint, exchange string, chain string, coin string, balance decimal(38,18), source string, create_time timestamp_ntz"


def test_restate_days_replaces_only_the_batch_keys(spark):
    d1, d2 = dt.datetime(2024, 3, 1, 10), dt.datetime(2024, 3, 2, 10)
    current = spark.createDataFrame(
        [(1, "foo", "multiple", "BTC", Decimal("1"), "page_sum", d1),
         (2, "foo", "multiple", "ETH", Decimal("5"), "page_sum", d1),   # another coin that day stays
         (3, "foo", "multiple", "BTC", Decimal("2"), "page_sum", d2)], EXCH)
    batch = spark.createDataFrame(
        [(9, "foo", "multiple", "BTC", Decimal("7"), "feed_primary", dt.datetime(2024, 3, 1, 23, 59, 59))], EXCH)
    once = restate_days(current, batch)
    assert sorted(r.seq for r in once.collect()) == [2, 3, 9]
    twice = restate_days(once, batch)
    assert canonical_rows(once.collect()) == canonical_rows(twice.collect())
    assert once.where(F.col("coin") == "BTC").count() == 2

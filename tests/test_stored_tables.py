"""Jobs that change stored tables in place leave the files of other days alone; a replay gives the same tables again."""

from __future__ import annotations

import os
from glob import glob

from pyspark.sql import functions as F

from coffer.operators.holdings import drop_empty_balances, latest_rows
from coffer.operators.registry import typed_address_rows, typed_exchange_rows
from coffer.plans import pipelines
from coffer.plans.replay import replay_captures
from coffer.sinks.files import append_by_day, read_back
from coffer.sources.tables import Tables
from tests.conftest import canonical_rows


def files(table: str) -> dict[str, set[str]]:
    """Data files by day."""
    days: dict[str, set[str]] = {}
    for path in glob(f"{table}/day=*/*.parquet"):
        days.setdefault(path.split("day=")[1][:10], set()).add(os.path.basename(path))
    return days


def test_restating_keeps_other_days(spark, data_dir, tmp_path):
    root, table = os.path.join(data_dir, "odd"), str(tmp_path / "exchange_balances")
    stored = typed_exchange_rows(Tables(spark, root).exchange_snapshots)
    append_by_day(stored, table)
    before = files(table)
    restated = pipelines.run_backfill_entity_balances(spark, root, "2024-12-31", 42, table=table)
    days = {str(r.date) for r in restated.select("date").distinct().collect()}
    after = files(table)
    assert days and before.keys() - days and after.keys() == before.keys() | days
    assert all(after[d] == before[d] for d in before.keys() - days)
    assert all(after[d].isdisjoint(before.get(d, set())) for d in days)
    keys = {(r.exchange, r.coin, r.date) for r in restated.collect()}
    want = [r for r in stored.collect() if (r.exchange, r.coin, r.create_time.date()) not in keys]
    found = read_back(spark, table, stored.schema)
    assert canonical_rows(found.where("seq is not null").collect()) == canonical_rows(want)
    assert found.where("seq is null").count() == restated.count()


def test_history_is_merged_into_its_days(spark, data_dir, tmp_path):
    root, table = os.path.join(data_dir, "sf0.001"), str(tmp_path / "address_balances")
    stored = typed_address_rows(Tables(spark, root).address_snapshots)
    append_by_day(stored, table)
    before = files(table)
    history = pipelines.run_backfill_address_history(spark, root, "2024-12-20", "2025-01-01 00:00:00", table=table)
    days = {str(r.date) for r in history.select("date").distinct().collect()}
    after = files(table)
    assert days and all(after[d] == before[d] for d in before.keys() - days)
    rows = read_back(spark, table, stored.schema).where("source = 'chart_history' and seq is null")
    assert rows.count() == history.count()


def test_replay_gives_the_same_tables_again(spark, data_dir):
    t = Tables(spark, os.path.join(data_dir, "sf0.001"))
    first, second = (replay_captures(spark, t.captures, t.venue_aliases, "2025-01-01 00:00:00", "2024-12-15") for _ in range(2))
    for a, b in zip(first, second):
        rows = canonical_rows(a.collect())
        assert rows and rows == canonical_rows(b.collect())
    registry, balances, reserves = first
    assert registry.count() == registry.select("address").distinct().count()
    assert balances.join(registry, "address", "left_anti").count() == 0
    assert balances.groupBy("address", "coin", "create_time").count().where("count > 1").count() == 0
    assert {r.coin for r in reserves.select("coin").distinct().collect()} <= {"BTC", "ETH", "USDT"}


def test_ties_and_zeros_on_request(spark):
    rows = [("a", 1, 1, 5), ("a", 2, 2, 0), ("a", 2, 3, 7), ("b", 1, 4, None)]
    frame = spark.createDataFrame(rows, "k string, create_time int, seq int, balance int")
    assert {r.seq for r in latest_rows(frame, ["k"]).collect()} == {3, 4}
    assert {r.seq for r in latest_rows(frame, ["k"], ties="all").collect()} == {2, 3, 4}
    assert {r.seq for r in drop_empty_balances(frame).collect()} == {1, 2, 3}
    assert {r.seq for r in drop_empty_balances(frame, drop_zero=True).collect()} == {1, 3}


def test_first_point_moves_back_on_request(spark):
    points = spark.createDataFrame([("a", "ETH", 1, 1, "2024-01-03", 5)], "address string, coin string, seq int, position int, date string, balance int")
    points = points.withColumn("date", F.col("date").cast("date"))
    days = [pipelines.anchor_and_fill(points, "2024-01-01", "2024-01-05 00:00:00", back).count() for back in (False, True)]
    assert days == [2, 4]

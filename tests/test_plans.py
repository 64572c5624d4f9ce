"""Plan checks: scans read only the columns a job needs, time filters reach the scan,
and the reports run without Python on the executors."""

from __future__ import annotations

import os

from coffer.plans import reports
from coffer.sources.tables import Tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_current_reserves_prunes_columns_and_stays_in_the_jvm(spark, data_dir):
    t = Tables(spark, os.path.join(data_dir, "sf0.001"))
    plan = _plan(reports.current_reserves(t.wallet_registry, t.address_snapshots, t.exchange_snapshots, "1", "1"))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    # the registry scan reads address, exchange and seq only
    assert "ReadSchema: struct<seq:bigint,exchange:string,address:string>" in plan


def test_weekly_change_pushes_the_time_range_into_the_scans(spark, data_dir):
    t = Tables(spark, os.path.join(data_dir, "sf0.001"))
    plan = _plan(
        reports.weekly_change(
            t.wallet_registry, t.address_snapshots, t.exchange_snapshots, t.venue_ranks, "2024-07-03 00:00:00"
        )
    )
    assert "PushedFilters: [IsNotNull(create_time), GreaterThanOrEqual(create_time" in plan

"""Reserve shares against a brute-force computation in Python over the same daily balances."""

from __future__ import annotations

import math
import os
from collections import defaultdict
from decimal import Decimal

from coffer.plans import reports
from coffer.sources.tables import Tables


def test_reserve_shares_match_brute_force(spark, data_dir):
    for folder in ("sf0.001", "odd"):
        t = Tables(spark, os.path.join(data_dir, folder))
        daily = reports.materialize_daily_balances(t.wallet_registry, t.address_snapshots, t.exchange_snapshots).collect()
        groups: dict[tuple, list] = defaultdict(list)
        for r in daily:
            groups[(r.coin, r.date)].append((r.exchange, r.balance))
        expected = {}
        for (coin, day), rows in groups.items():
            total = sum((b for _, b in rows), Decimal(0))
            ranked = sorted(rows, key=lambda x: (-x[1], x[0]))
            for pos, (ex, bal) in enumerate(ranked, start=1):
                share = float(bal) / float(total) if total != 0 else None
                expected[(ex, coin, day)] = (bal, total, share, pos)
        got = reports.reserve_shares(t.wallet_registry, t.address_snapshots, t.exchange_snapshots).collect()
        assert len(got) == len(expected) == len(daily)
        for r in got:
            bal, total, share, pos = expected[(r.exchange, r.coin, r.date)]
            assert (r.balance, r.total, r.position) == (bal, total, pos)
            if share is None:
                assert r.share is None
            else:
                assert math.isclose(r.share, share, rel_tol=1e-12, abs_tol=1e-300)

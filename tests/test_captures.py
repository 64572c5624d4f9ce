"""Extraction edge cases on small captures built here.

All bodies below are made up for the tests: they imitate API answers and pages
in shape only.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from coffer.operators import captures as X
from coffer.operators.deposits import extract_deposit_addresses
from coffer.sources.tables import SCHEMAS

T0 = dt.datetime(2024, 5, 1, 12, 0, 0)


def captures(spark, rows):
    """Capture rows from dicts; unspecified columns are null, status defaults to 200."""
    names = SCHEMAS["captures"].fieldNames()
    full = []
    for i, r in enumerate(rows):
        base = {"seq": i + 1, "run_id": 1, "source": "test", "status": 200, "fetched_at": T0}
        base.update(r)
        full.append(tuple(base.get(n) for n in names))
    return spark.createDataFrame(full, SCHEMAS["captures"])


def test_classify_order_of_reasons(spark):
    df = captures(spark, [
        {"kind": "account", "status": 500, "body": ""},
        {"kind": "account", "body": "   "},
        {"kind": "account", "body": '{"message": "OK", "result": "1"'},
        {"kind": "account", "body": '{"status": "0", "message": "notok", "result": "rate limit"}'},
        {"kind": "chart", "body": "<script>broken"},
        {"kind": "account", "body": '{"status": "1", "message": "OK", "result": "10"}'},
    ])
    got = [r.reject_reason for r in X.classify_captures(df).orderBy("seq").collect()]
    assert got == ["status", "empty", "unreadable", "notok", None, None]


def test_account_and_satoshi_scaling(spark):
    df = captures(spark, [
        {"kind": "account", "coin": "eth", "address": " 0xAB ", "body": '{"message": "OK", "result": "1000000000000000001"}'},
        {"kind": "account", "coin": "USDT", "address": "0xcd", "body": '{"message": "OK", "result": "0"}'},
        {"kind": "account", "coin": "BTC", "address": "0xef", "body": '{"message": "OK", "result": "5"}'},
        {"kind": "account", "coin": "ETH", "address": "0x12", "body": '{"message": "OK", "result": 5}'},
        {"kind": "satoshi", "address": "1Abc", "body": '{"address": "1Abc", "balance": 150000001}'},
        {"kind": "satoshi", "address": "1Def", "body": '{"address": "1Def", "balance": 1.5}'},
    ])
    acc = {r.address: (r.coin, r.balance) for r in X.extract_account_balances(df).collect()}
    assert acc == {"0xab": ("ETH", Decimal("1.000000000000000001")), "0xcd": ("USDT", Decimal("0"))}
    sat = {r.address: r.balance for r in X.extract_satoshi_balances(df).collect()}
    assert sat == {"1Abc": Decimal("1.50000001")}


def test_search_label_matching_is_literal_and_case_blind(spark):
    hex40 = "0x" + "a" * 40
    entries = [
        f"Foo.Pro\\t{hex40}\\tx",        # the name itself
        f"foo.pro 12\\t{hex40.upper()[:2].lower() + 'B' * 40}\\tx",  # name, space, digits; upper-case hex
        f"FOO.PRO: Hot_1\\t{hex40}\\tx",  # name, colon, one word
        f"FooXPro\\t{hex40}\\tx",         # a dot is not a wildcard
        f"Foo.Pro: Hot Wallet\\t{hex40}\\tx",  # two words
        "Foo.Pro\\t0x123\\tx",            # not 40 hex digits
    ]
    body = "[" + ", ".join(f'"{e}"' for e in entries) + "]"
    df = captures(spark, [{"kind": "search", "match_name": "Foo.Pro", "body": body}])
    got = sorted((r.position, r.address) for r in X.extract_search_labels(df).collect())
    assert got == [(0, hex40), (1, "0x" + "b" * 40), (2, hex40)]


def test_label_page_rows(spark):
    page = (
        "<table><tr><th>Address</th></tr>"
        "<tr><td><a href='/a/1'> 0xAAA </a></td><td>x</td></tr>"
        "<tr><td>no link</td></tr>"
        "<tr><td><a>0xBBB</a></td></tr></table>"
    )
    df = captures(spark, [{"kind": "label_page", "url": "https://x.example/label/foo-pro", "body": page}])
    got = [(r.position, r.exchange, r.address) for r in X.extract_label_page_addresses(df).orderBy("position").collect()]
    assert got == [(0, "foo-pro", "0xAAA"), (1, "foo-pro", "0xBBB")]


def test_page_amount_follows_the_coin_span(spark):
    page = (
        "<span>Balance</span><span>9</span>"          # a Balance before the coin does not count
        "<span> USDT </span><span>x</span><span>Balance</span><span> 1,234.5 </span>"
    )
    df = captures(spark, [
        {"kind": "balance_page", "coin": "usdt", "exchange": " Foo ", "address": "a", "body": page},
        {"kind": "balance_page", "coin": "BTC", "exchange": "foo", "address": "b", "body": page},
    ])
    got = {r.address: r.balance for r in X.extract_page_balances(df).collect()}
    assert got == {"a": Decimal("1234.5"), "b": None}


def test_chart_series(spark):
    eth = "<script>var plotData = eval([[Date.UTC(2024,0,31),1.5e-7,3],[Date.UTC(2024,1,30),2,1],[Date.UTC(2024,11,31),3,1],]);</script>"
    usdt = "<script>var plotData2ab = eval([[Date.UTC(2023,1,28),1,2,3,4,5,66.5],]);</script>"
    df = captures(spark, [
        {"kind": "chart", "coin": "ETH", "address": "0xAB", "body": eth},
        {"kind": "chart", "coin": "USDT", "address": "0xCD", "body": usdt},
    ])
    got = sorted((r.address, r.position, r.date, r.balance) for r in X.extract_chart_series(df).collect())
    assert got == [
        ("0xab", 0, dt.date(2024, 1, 31), Decimal("1.5E-7")),
        ("0xab", 2, dt.date(2024, 12, 31), Decimal("3")),
        ("0xcd", 0, dt.date(2023, 2, 28), Decimal("66.5")),
    ]


def test_chart_series_stay_apart_on_one_page(spark):
    both = (
        "<script>var plotData = eval([[Date.UTC(2024,0,1),1,9]]);"
        "var plotData2ab = eval([[Date.UTC(2024,0,2),1,2,3,4,5,7],]);</script>"
    )
    df = captures(spark, [
        {"kind": "chart", "coin": "ETH", "address": "0xab", "body": both},
        {"kind": "chart", "coin": "USDT", "address": "0xab", "body": both},
    ])
    got = sorted((r.coin, r.date, r.balance) for r in X.extract_chart_series(df).collect())
    assert got == [("ETH", dt.date(2024, 1, 1), Decimal("1")), ("USDT", dt.date(2024, 1, 2), Decimal("7"))]


def test_deposit_dialects(spark):
    df = captures(spark, [
        {"kind": "deposit", "exchange": "A", "coin": "USDT", "body": '{"success": true, "address": "a1"}'},
        {"kind": "deposit", "exchange": "B", "coin": "USDT", "body": '{"success": false, "address": "b1"}'},
        {"kind": "deposit", "exchange": "C", "coin": "BTC", "body": '{"BTC": "c1", "ETH": "c2"}'},
        {"kind": "deposit", "exchange": "D", "coin": "USDT",
         "body": '{"data": [{"address": "d1", "chain": "usdt"}, {"address": "d2", "chain": "erc20"}]}'},
        {"kind": "deposit", "exchange": "E", "coin": "ETH", "body": '{"data": {"address": "e1"}}'},
        {"kind": "deposit", "exchange": "F", "coin": "ETH", "body": '{"result": [{"Address": "f1"}, {"Address": "f2"}]}'},
        {"kind": "deposit", "exchange": "G", "coin": "ETH",
         "body": '[{"address": "g1", "currency": "eth"}, {"address": "g2", "currency": "btc"}]'},
        {"kind": "deposit", "exchange": "H", "coin": "ETH", "body": '{"addr": "h1"}'},
        {"kind": "deposit", "exchange": "I", "coin": "ETH", "status": 500, "body": None},
        {"kind": "deposit", "exchange": "J", "coin": "USDT",
         "body": '{"data": [{"value": "j1", "chain": "Bitcoin"}, {"value": "j2", "chain": "Ethereum"}]}'},
        {"kind": "deposit", "exchange": "K", "coin": "USDT",
         "body": '{"data": [{"addressData": {"address": "k1"}, "blockChain": "Omni"}, {"addressData": {"address": "k2"}, "blockChain": "Eth"}]}'},
        {"kind": "deposit", "exchange": "L", "coin": "ETH", "body": '{"data": {"wallet_address": "l1"}}'},
        {"kind": "deposit", "exchange": "M", "coin": "ETH", "body": '{"data": [{"memo": ""}]}'},
        {"kind": "deposit", "exchange": "N", "coin": "ETH", "body": '{"unknown": "n1"}'},
    ])
    rows, rejects = extract_deposit_addresses(df)
    got = sorted((r.exchange, r.address) for r in rows.collect())
    assert got == [("a", "a1"), ("c", "c1"), ("d", "d1"), ("e", "e1"), ("f", "f1"), ("f", "f2"), ("g", "g1"), ("h", "h1"),
                   ("j", "j1"), ("k", "k1"), ("l", "l1")]
    assert sorted((r.seq, r.reject_reason) for r in rejects.collect()) == [
        (2, "no_address"), (9, "status"), (13, "no_address"), (14, "unknown_dialect"),
    ]

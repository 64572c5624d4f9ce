"""Deposit responses read by a table of dialects; exchanges and addresses are made up for the test."""

from __future__ import annotations

from coffer.operators.deposits import read_deposit_responses

DIALECTS = [
    ("plain", True, None, "address", "address", "both", "currency", "{coin}", None),
    ("nested", False, "data", None, "info.address", "array", "chain", "main", "USDT"),
    ("bycoin", True, None, "{coin}", None, None, None, None, None),
]
RESPONSES = [
    (1, " Plain", "eth", 200, '{"address": "a1", "currency": "ETH"}'),
    (2, "plain", "ETH", 200, '[{"address": "a2", "currency": "BTC"}, {"address": "a3", "currency": "ETH"}]'),
    (3, "plain", "ETH", 500, '{"address": "a4", "currency": "ETH"}'),
    (4, "nested", "USDT", 500, '{"data": [{"info": {"address": "b1"}, "chain": "main"}, {"info": {"address": "b2"}, "chain": "x"}]}'),
    (5, "nested", "BTC", 200, '{"data": [{"info": {"address": "b3"}, "chain": "x"}, {"info": {"address": ""}}]}'),
    (6, "nested", "BTC", 200, '{"data": {"address": "b4"}}'),
    (7, "bycoin", "btc", 200, '{"BTC": "c1", "ETH": "c2"}'),
    (8, "bycoin", "BTC", 200, '{"BTC": '),
    (9, "bycoin", "BTC", 200, None),
    (10, "other", "BTC", 200, '{"address": "d1"}'),
    (11, "nested", "BTC", 200, '{"data": []}'),
]


def test_each_response_gives_addresses_or_a_reason(spark):
    dialects = spark.createDataFrame(
        DIALECTS,
        "exchange string, needs_ok boolean, container string, object_path string, item_path string,"
        " filter_shape string, filter_field string, filter_value string, filter_coin string",
    )
    responses = spark.createDataFrame(RESPONSES, "seq long, exchange string, coin string, status int, body string")
    rows, rejects = read_deposit_responses(responses, dialects)
    assert sorted((r["seq"], r["address"]) for r in rows.collect()) == [(1, "a1"), (2, "a3"), (4, "b1"), (5, "b3"), (7, "c1")]
    assert dict(sorted(map(tuple, rejects.collect()))) == {
        3: "status", 6: "no_address", 8: "unreadable", 9: "empty", 10: "no_dialect", 11: "no_address",
    }

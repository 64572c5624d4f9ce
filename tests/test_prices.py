"""Cross rates are rounded once, and only whole JSON gives a price."""

from __future__ import annotations

from decimal import Decimal, localcontext
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st

from coffer.operators.prices import resolve_prices, resolve_tickers, rounded_ratio

PRICES = st.integers(1, 10**38 - 1).map(lambda n: Decimal(n).scaleb(-10))


@settings(max_examples=300)
@given(PRICES, PRICES)
def test_ratio_equals_exact_fractions(base, quote):
    with localcontext(prec=100):
        exact = round(Fraction(base) / Fraction(quote) * 10**10)  # half-even
        found = rounded_ratio(base, quote)
        assert found == (Decimal(exact).scaleb(-10) if exact < 10**38 else None)


def test_prices_next_to_a_tie(spark):
    """Made-up tickers; rounding 0.00000101105034 to 12 places first would end on 0.0000010110 or so."""
    index = spark.createDataFrame(
        [("v", b, q, f"{b}{q}", False) for b, q in (("K", "USD"), ("BTC", "USD"), ("TIE", "USD"), ("JUNK", "USD"))],
        "venue string, base string, quote string, ticker_id string, is_composite boolean",
    )
    bodies = spark.createDataFrame(
        [
            ("KUSD", '{"fiat": "0.0000010115"}'), ("BTCUSD", '{"fiat": "2"}'), ("TIEUSD", '{"fiat": "0.0000000003"}'),
            ("JUNKUSD", '{"fiat": "5"} junk'),
        ],
        "ticker_id string, body string",
    )
    stable = spark.createDataFrame([], "venue string, currency string")
    found = {(r.base, r.quote): r.price for r in resolve_prices(index, bodies, stable).collect()}
    assert found["K", "BTC"] == Decimal("0.0000005058")  # half of ...0115 is a tie, so the even digit
    assert found["TIE", "BTC"] == Decimal("0.0000000002")
    assert found["JUNK", "USD"] is None and found["JUNK", "BTC"] is None
    assert {r.base: r.price for r in resolve_tickers(index, bodies).collect()}["JUNK"] is None

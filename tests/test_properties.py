"""Properties: exact typing agrees with Python's decimal arithmetic, and results do not
depend on how the data is partitioned."""

from __future__ import annotations

import os
from decimal import Context, Decimal, InvalidOperation, localcontext

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from coffer.functions.amounts import parse_amount, scale_units
from coffer.plans import reports
from coffer.sources.tables import Tables
from tests.conftest import canonical_rows

LIMIT = Decimal(10) ** 20


def expected_amount(text: str | None) -> Decimal | None:
    """The rule in plain Python: trimmed number text whose exact value decimal(38,18) holds."""
    if text is None:
        return None
    t = text.strip(" \t\n\r\f\v")
    if not t or any(c not in "0123456789+-.eE" for c in t) or t.count(".") > 1:
        return None
    if t[0] in "eE.+-" and not (t[0] in "+-." and len(t) > 1):
        return None
    with localcontext(Context(prec=200, Emax=10**6, Emin=-(10**6))):
        try:
            v = Decimal(t)
        except InvalidOperation:
            return None
        if not v.is_finite():
            return None
        if v == 0:
            return Decimal(0)
        if abs(v) >= LIMIT or v != v.quantize(Decimal("1e-18"), rounding="ROUND_DOWN"):
            return None
        return v


digits = st.text(alphabet="0123456789", min_size=1, max_size=24)
numbers = st.builds(
    lambda sign, whole, frac, exp, pad: f"{pad}{sign}{whole}{frac}{exp}{pad}",
    st.sampled_from(["", "-", "+"]),
    digits,
    st.one_of(st.just(""), st.builds(lambda d: "." + d, st.text(alphabet="0123456789", max_size=22))),
    st.one_of(st.just(""), st.builds(lambda e, n: f"{e}{n}", st.sampled_from(["e", "E", "e-", "e+"]),
                                     st.integers(0, 40))),
    st.sampled_from(["", " ", "\n", " \t"]),
)
texts = st.one_of(numbers, st.text(alphabet="0123456789.,-+eE aN/", max_size=12))


@settings(max_examples=6, deadline=None)
@given(st.lists(texts, min_size=300, max_size=300))
def test_parse_amount_agrees_with_decimal(spark, batch):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(batch)], "i int, v string")
    got = {r.i: r.a for r in df.select("i", parse_amount(F.col("v")).alias("a")).collect()}
    for i, t in enumerate(batch):
        want = expected_amount(t)
        assert (got[i] is None and want is None) or (got[i] == want), (t, got[i], want)


@settings(max_examples=6, deadline=None)
@given(st.lists(st.tuples(digits, st.sampled_from([6, 8, 18])), min_size=200, max_size=200))
def test_scale_units_is_exact_integer_arithmetic(spark, cases):
    df = spark.createDataFrame([(i, u, d) for i, (u, d) in enumerate(cases)], "i int, u string, d int")
    got = {r.i: r.a for r in df.select("i", scale_units(F.col("u"), F.col("d")).alias("a")).collect()}
    for i, (u, d) in enumerate(cases):
        want = Decimal(int(u)).scaleb(-d)
        want = want if abs(want) < LIMIT else None
        assert got[i] == want, (u, d, got[i], want)


def test_current_reserves_do_not_depend_on_partitioning(spark, data_dir):
    t = Tables(spark, os.path.join(data_dir, "odd"))
    results = []
    for n in (1, 7):
        spark.conf.set("spark.sql.shuffle.partitions", str(n))
        snaps = t.address_snapshots.repartition(n)
        results.append(canonical_rows(
            reports.current_reserves(t.wallet_registry, snaps, t.exchange_snapshots, "43000.5", "2250.25").collect()
        ))
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert results[0] == results[1]

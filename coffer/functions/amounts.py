"""Exact decimal amounts.

Balances are stored as text.  A usable balance is an optionally signed decimal
with an optional exponent that ``decimal(38,18)`` holds *exactly*: at most 20
integer digits and at most 18 significant fraction digits.  Spark's own cast
rounds extra fraction digits silently, so exactness is decided here from the
digits themselves, with plain column expressions that stay inside codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from coffer.functions.keys import strip_ws

AMOUNT = DecimalType(38, 18)
INT_DIGITS = 20
FRACTION_DIGITS = 18

_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _fits(text: Column) -> Column:
    """For text that is a number: does decimal(38,18) hold it exactly?

    Without an exponent this is a digit count on the integer part (leading
    zeros dropped) and the fraction (trailing zeros dropped).  With an
    exponent the decimal point is moved first, counted from the first
    significant digit.
    """
    exponent_text = F.regexp_extract(text, r"[eE]([+-]?[0-9]+)$", 1)
    whole = F.regexp_extract(text, r"^[+-]?0*([0-9]*)", 1)
    fraction = F.regexp_extract(text, r"\.([0-9]*?)0*(?:[eE]|$)", 1)
    plain = (F.length(whole) <= INT_DIGITS) & (F.length(fraction) <= FRACTION_DIGITS)

    all_digits = F.regexp_replace(F.regexp_extract(text, r"^[+-]?([0-9.]*)", 1), r"\.", "")
    int_len = F.length(F.regexp_extract(text, r"^[+-]?([0-9]*)", 1))
    stripped = F.regexp_replace(all_digits, "^0+", "")
    significant = F.regexp_replace(stripped, "0+$", "")
    exp_ok = F.length(F.regexp_replace(exponent_text, "^[+-]", "")) <= 9
    exponent = F.when(exp_ok, exponent_text.try_cast("bigint"))
    point = int_len.cast("bigint") + exponent - (F.length(all_digits) - F.length(stripped))
    scaled = (
        (F.length(significant) == 0)
        | (
            exp_ok
            & (F.greatest(point, F.lit(0)) <= INT_DIGITS)
            & (F.greatest(F.length(significant) - point, F.lit(0)) <= FRACTION_DIGITS)
        )
    )
    return F.when(F.length(exponent_text) == 0, plain).otherwise(F.coalesce(scaled, F.lit(False)))


def _has_exponent(text: Column) -> Column:
    return (F.instr(text, "e") > 0) | (F.instr(text, "E") > 0)


def _plain_fraction_fits(text: Column) -> Column:
    """For a number without exponent: at most 18 fraction digits once trailing zeros are dropped.

    The integer part needs no check: a cast that would need more than 20
    integer digits overflows and gives null.
    """
    fraction = F.when(F.instr(text, ".") > 0, F.substring_index(text, ".", -1)).otherwise(F.lit(""))
    return F.length(F.regexp_replace(fraction, "0+$", "")) <= FRACTION_DIGITS


def _zero(text: Column) -> Column:
    return ~F.regexp_extract(text, r"^[+-]?([0-9.]*)", 1).rlike("[1-9]")


def _typed(t: Column) -> Column:
    """Trimmed number text as an exact decimal(38,18), or null.

    Most balances carry no exponent: for them one cast and a count of the
    fraction digits decide.  Only text with an exponent takes the longer,
    digit-by-digit check, which CASE evaluates for those rows alone.
    """
    return (
        F.when(~t.rlike(_NUMBER), F.lit(None).cast(AMOUNT))
        .when(~_has_exponent(t), F.when(_plain_fraction_fits(t), t.try_cast(AMOUNT)))
        .when(_fits(t), F.when(_zero(t), F.lit(0).cast(AMOUNT)).otherwise(t.try_cast(AMOUNT)))
    )


def amount_reject_reason(col: Column | str, typed: Column | None = None) -> Column:
    """Why balance text is unusable: 'empty', 'not_a_number', 'out_of_range', or null.

    ``typed`` is the text as ``parse_amount`` reads it, where a row has that already.
    """
    c = F.col(col) if isinstance(col, str) else col
    t = strip_ws(c)
    return (
        F.when(c.isNull() | (F.length(t) == 0), F.lit("empty"))
        .when(~t.rlike(_NUMBER), F.lit("not_a_number"))
        .when((_typed(t) if typed is None else typed).isNull(), F.lit("out_of_range"))
    )


def parse_amount(col: Column | str) -> Column:
    """Balance text as an exact decimal(38,18); null when unusable."""
    c = F.col(col) if isinstance(col, str) else col
    return _typed(strip_ws(c))


def scale_units(units: Column | str, decimals: Column | int) -> Column:
    """Integer base units (text of digits) as an exact coin amount.

    The decimal point is inserted as text, so no division can lose scale:
    ``scale_units('456789002233', 6)`` is 456789.002233.  Amounts that do not
    fit decimal(38,18) exactly give null.
    """
    u = F.col(units) if isinstance(units, str) else units
    d = F.lit(decimals) if isinstance(decimals, int) else decimals
    digits = F.regexp_replace(u, "^0+", "")
    padded = F.lpad(digits, F.greatest(F.length(digits), d + 1), "0")
    text = F.concat(
        F.substring(padded, F.lit(1), F.length(padded) - d),
        F.lit("."),
        F.substring(padded, F.length(padded) - d + 1, d),
    )
    return F.when(u.rlike(r"^[0-9]+\z"), parse_amount(text))

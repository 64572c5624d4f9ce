"""Key normalisation.

Exchange names, coins and addresses arrive in mixed case and with stray white
space.  Every job compares keys only after these column expressions, so two
spellings of one key always meet in the same shuffle partition.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


# The white-space characters trimmed from keys and amounts (those of the regex class \s).
WHITE_SPACE = " \t\n\r\f\u000b"


def strip_ws(col: Column | str) -> Column:
    """Remove leading and trailing white space (spaces, tabs, newlines).

    A plain character trim rather than a regular expression: it runs on every
    key of every row.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.btrim(c, F.lit(WHITE_SPACE))


def exchange_key(col: Column | str) -> Column:
    """Exchange names compare trimmed and in lower case."""
    return F.lower(strip_ws(col))


def coin_key(col: Column | str) -> Column:
    """Coin symbols compare trimmed and in upper case."""
    return F.upper(strip_ws(col))


def address_key(col: Column | str) -> Column:
    """Hex (0x) addresses ignore case; base58 and other addresses keep it."""
    t = strip_ws(col)
    return F.when(F.lower(t).startswith("0x"), F.lower(t)).otherwise(t)


def is_hex_address(col: Column | str) -> Column:
    """True for 0x followed by exactly 40 hex digits, in any case."""
    c = F.col(col) if isinstance(col, str) else col
    return c.rlike(r"^0[xX][0-9a-fA-F]{40}\z")

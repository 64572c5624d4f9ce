"""Shared pieces of the reference SQL that the tests run in DuckDB.

Each job module keeps, beside its Spark code, a SQL constant that states what
the job returns over the same tables (registered as views under their table
names).  The SQL is written from the rules, not from the Spark plan, so the two
can disagree; the tests compare them.  These helpers spell out the rules that
almost every job shares: key normalisation and exact balance typing.
"""

from __future__ import annotations


def trim(col: str) -> str:
    """Text with leading and trailing white space (spaces, tabs, newlines) removed."""
    return f"regexp_replace({col}, '^\\s+|\\s+$', '', 'g')"


def ex(col: str) -> str:
    """Exchange key: trimmed, lower case."""
    return f"lower({trim(col)})"


def co(col: str) -> str:
    """Coin key: trimmed, upper case."""
    return f"upper({trim(col)})"


def ad(col: str) -> str:
    """Address key: trimmed; lower case when 0x-prefixed in any case."""
    return f"(CASE WHEN lower({trim(col)}) LIKE '0x%' THEN lower({trim(col)}) ELSE {trim(col)} END)"


def typed(source: str, balance: str = "balance") -> str:
    """Rows of ``source`` plus ``amount``: the balance text as an exact decimal(38,18), else NULL.

    Usable text is an optionally signed decimal with an optional exponent whose
    value decimal(38,18) holds exactly: at most 20 integer digits and 18
    fraction digits once the point is moved and zeros are dropped.
    """
    number = "[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?"
    return f"""(
SELECT * EXCLUDE (_t, _m, _d, _e, _s, _p),
       CASE WHEN _t IS NULL OR NOT regexp_full_match(_t, '{number}') THEN NULL
            WHEN _s = '' THEN CAST(0 AS DECIMAL(38,18))
            WHEN _e IS NULL THEN NULL
            WHEN greatest(_p, 0) <= 20 AND greatest(length(_s) - _p, 0) <= 18
                 THEN TRY_CAST(_t AS DECIMAL(38,18))
       END AS amount
FROM (SELECT *, rtrim(ltrim(_d, '0'), '0') AS _s,
             length(split_part(_m, '.', 1)) + _e - (length(_d) - length(ltrim(_d, '0'))) AS _p
      FROM (SELECT *, regexp_extract(_t, '^[+-]?([0-9.]*)', 1) AS _m,
                   replace(regexp_extract(_t, '^[+-]?([0-9.]*)', 1), '.', '') AS _d,
                   CASE WHEN regexp_matches(_t, '[eE]')
                        THEN TRY_CAST(regexp_extract(_t, '[eE]([+-]?[0-9]+)$', 1) AS BIGINT) ELSE 0 END AS _e
            FROM (SELECT *, {trim(balance)} AS _t FROM {source}) _a) _b) _c)"""


# Owner per normalised address: the registry row with the highest seq.
OWNERS = f"""SELECT {ad('address')} AS address, arg_max({ex('exchange')}, seq) AS exchange
FROM wallet_registry GROUP BY 1"""

# Usable address and exchange observations with normalised keys.
ADDRESS_OBS = f"""SELECT seq, {ad('address')} AS address, {co('coin')} AS coin, amount, source, create_time
FROM {typed('address_snapshots')} WHERE amount IS NOT NULL"""

EXCHANGE_OBS = f"""SELECT seq, {ex('exchange')} AS exchange, chain, {co('coin')} AS coin, amount, source, create_time
FROM {typed('exchange_snapshots')} WHERE amount IS NOT NULL"""


def closes(
    buckets: list[tuple[str, str]] | None = None, where: str = "TRUE", exchange_where: str | None = None
) -> str:
    """CTEs ending in ``closes(exchange, coin, [bucket columns], amount, create_time)``.

    ``buckets`` is a list of ``(expression, name)`` pairs that split time into
    periods; the latest usable row per (address, coin) or (exchange, BTC) and
    period closes it.  ETH and USDT come from address rows owned through the
    registry, BTC from exchange rows.  ``where`` filters both tables unless
    ``exchange_where`` gives the exchange rows their own filter.
    """
    buckets = buckets or []
    e_where = where if exchange_where is None else exchange_where
    add = "".join(f", {expr} AS {name}" for expr, name in buckets)
    by = "".join(f", {name}" for _, name in buckets)
    a_by = "".join(f", a.{name}" for _, name in buckets)
    return f"""
a_rows AS (SELECT *{add} FROM ({ADDRESS_OBS}) WHERE coin IN ('ETH', 'USDT') AND {where}),
a_close AS (SELECT * FROM a_rows
            QUALIFY row_number() OVER (PARTITION BY address, coin{by} ORDER BY create_time DESC, seq DESC) = 1),
e_rows AS (SELECT *{add} FROM ({EXCHANGE_OBS}) WHERE coin = 'BTC' AND {e_where}),
e_close AS (SELECT * FROM e_rows
            QUALIFY row_number() OVER (PARTITION BY exchange, coin{by} ORDER BY create_time DESC, seq DESC) = 1),
owners AS ({OWNERS}),
closes AS (SELECT o.exchange, a.coin{a_by}, a.amount, a.create_time
           FROM a_close a JOIN owners o ON a.address = o.address
           UNION ALL
           SELECT exchange, coin{by}, amount, create_time FROM e_close)"""


def coin_sum(coin: str) -> str:
    return f"coalesce(sum(amount) FILTER (WHERE coin = '{coin}'), 0)"


def scaled(digits: str, decimals: int) -> str:
    """Text of decimal digits (optionally signed) times 10^-decimals, exact, as decimal(38,18); NULL if it does not fit."""
    mag = f"ltrim(regexp_replace({digits}, '^[+-]', ''), '0')"
    padded = f"lpad({mag}, CAST(greatest(length({mag}), {decimals + 1}) AS INTEGER), '0')"
    text = f"(left({padded}, length({padded}) - {decimals}) || '.' || right({padded}, {decimals}))"
    return (
        f"(CASE WHEN length({padded}) - {decimals} <= 20 THEN "
        f"CAST((CASE WHEN starts_with({digits}, '-') THEN '-' ELSE '' END) || {text} AS DECIMAL(38,18)) END)"
    )


def exact_text(col: str) -> str:
    """Number text read by the balance rule: trimmed, signed, exponent allowed, exact in decimal(38,18), else NULL."""
    return f"(SELECT amount FROM {typed(f'(SELECT {col} AS _x)', '_x')})"


ALIAS_ROWS = "SELECT * FROM venue_aliases WHERE NOT (exchange = 'exchange' AND search_name = 'search_name')"

# Canonical exchange per name: every alias row maps its exchange and its search name to
# its exchange; the highest seq wins when a name has several rows.
ALIAS_LOOKUP = f"""SELECT name, arg_max(canonical, seq) AS canonical FROM (
  SELECT seq, {ex('exchange')} AS canonical, {ex('exchange')} AS name FROM ({ALIAS_ROWS})
  UNION ALL
  SELECT seq, {ex('exchange')}, {ex('search_name')} FROM ({ALIAS_ROWS})) GROUP BY name"""

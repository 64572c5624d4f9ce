"""Extraction and reference-data jobs over a folder of tables.

Thin job entry points: each reads the tables it needs from ``root`` and runs
one operator over them in full.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coffer.operators import captures as X
from coffer.operators import identity as ID
from coffer.operators import prices as P
from coffer.operators.deposits import extract_deposit_addresses, read_deposit_responses
from coffer.sinks.workspace import new_location
from coffer.sources.tables import Tables


from coffer.plans.sql_common import ALIAS_LOOKUP, ALIAS_ROWS, ad, co, ex, exact_text, scaled, trim

# Reference SQL for the tests, one constant per job, over the tables as views.

_JSON_KINDS = "('account', 'satoshi', 'rich_list', 'entity_primary', 'entity_secondary', 'search', 'deposit')"

CLASSIFY_CAPTURES_SQL = f"""SELECT seq, kind,
  CASE WHEN status IS NULL OR status <> 200 THEN 'status'
       WHEN body IS NULL OR {trim('body')} = '' THEN 'empty'
       WHEN kind IN {_JSON_KINDS} AND NOT coalesce(json_valid(body), false) THEN 'unreadable'
       WHEN kind = 'account' AND upper(json_extract_string(body, '$.message')) = 'NOTOK' THEN 'notok'
  END AS reject_reason
FROM captures"""

_ACCOUNT = f"""SELECT seq, {ad('address')} AS address, {co('coin')} AS coin, fetched_at,
       json_extract_string(body, '$.result') AS result
FROM captures
WHERE kind = 'account' AND status = 200 AND coalesce(json_valid(body), false)
  AND json_extract_string(body, '$.message') = 'OK' AND json_type(body, '$.result') = 'VARCHAR'
  AND regexp_full_match(json_extract_string(body, '$.result'), '[0-9]+')"""

_ACCOUNT_BALANCES = f"""SELECT * FROM (
  SELECT seq, address, coin,
         CASE coin WHEN 'ETH' THEN {scaled('result', 18)} WHEN 'USDT' THEN {scaled('result', 6)} END AS balance,
         fetched_at
  FROM ({_ACCOUNT})) WHERE balance IS NOT NULL"""

EXTRACT_ACCOUNT_BALANCES_SQL = _ACCOUNT_BALANCES

EXTRACT_SATOSHI_BALANCES_SQL = f"""SELECT seq, address, {scaled('units', 8)} AS balance, fetched_at FROM (
  SELECT seq, {trim('address')} AS address, fetched_at, CAST(json_extract(body, '$.balance') AS VARCHAR) AS units
  FROM captures
  WHERE kind = 'satoshi' AND status = 200 AND coalesce(json_valid(body), false) AND json_type(body) = 'OBJECT')
WHERE regexp_full_match(units, '-?[0-9]+')"""

_RICH = """SELECT seq, j.data.time AS t, j.data.richList AS items FROM (
  SELECT seq, CASE WHEN coalesce(json_valid(body), false) THEN json_transform(body,
    '{"data": {"time": "BIGINT", "richList": [{"address": "VARCHAR", "tag": "VARCHAR", "balance": "DECIMAL(38,18)"}]}}') END AS j
  FROM captures WHERE kind = 'rich_list' AND status = 200)
WHERE j.data.time IS NOT NULL AND j.data.richList IS NOT NULL"""

_RICH_ITEMS = f"""SELECT seq, CAST(p AS INTEGER) AS position, items[p + 1].address AS address, items[p + 1].tag AS tag,
       items[p + 1].balance AS balance, make_timestamp(t * 1000000) AS list_time
FROM (SELECT *, unnest(range(len(items))) AS p FROM ({_RICH}))
WHERE items[p + 1].address IS NOT NULL"""

EXTRACT_RICH_LIST_SQL = _RICH_ITEMS

EXTRACT_ENTITY_BALANCES_SQL = f"""SELECT seq, CAST(p AS INTEGER) AS position, r[p + 1].entity AS entity, coin, feed_day,
       r[p + 1].balance AS balance, 'multiple' AS chain
FROM (SELECT *, unnest(range(len(r))) AS p FROM (
  SELECT seq, {co('coin')} AS coin, feed_day, CASE WHEN coalesce(json_valid(body), false) THEN json_transform(body,
    '{{"result": [{{"entity": "VARCHAR", "balance": "DECIMAL(38,18)"}}]}}').result END AS r
  FROM captures WHERE kind = 'entity_primary' AND status = 200) WHERE r IS NOT NULL)"""

EXTRACT_SECONDARY_ENTITIES_SQL = f"""SELECT seq, CAST(p AS INTEGER) AS position, lower({trim('r[p + 1].name')}) AS name, coin,
       coalesce(r[p + 1].balance, CAST(0 AS DECIMAL(38,18))) AS balance
FROM (SELECT *, unnest(range(len(r))) AS p FROM (
  SELECT seq, {co('coin')} AS coin, CASE WHEN coalesce(json_valid(body), false) THEN json_transform(body,
    '{{"data": {{"entityList": [{{"name": "VARCHAR", "balance": "DECIMAL(38,18)"}}]}}}}').data.entityList END AS r
  FROM captures WHERE kind = 'entity_secondary' AND status = 200) WHERE r IS NOT NULL)"""

# A label names the searched exchange when, ignoring case, it is the name itself, the name and a
# space and digits, or the name, ': ' and one word.
_LABEL_MATCH = """(lower(label) = lower(match_name)
   OR (starts_with(lower(label), lower(match_name) || ' ')
       AND regexp_full_match(substr(label, length(match_name) + 2), '[0-9]+'))
   OR (starts_with(lower(label), lower(match_name) || ': ')
       AND regexp_full_match(substr(label, length(match_name) + 3), '[A-Za-z0-9_]+')))"""

_SEARCH_ENTRIES = """SELECT seq, CAST(p AS INTEGER) AS position, match_name, fetched_at,
       split_part(e[p + 1], chr(9), 1) AS label, split_part(e[p + 1], chr(9), 2) AS address
FROM (SELECT *, unnest(range(len(e))) AS p FROM (
  SELECT seq, match_name, fetched_at,
         CASE WHEN coalesce(json_valid(body), false) AND json_type(body) = 'ARRAY'
              THEN json_transform(body, '["VARCHAR"]') END AS e
  FROM captures WHERE kind = 'search' AND status = 200) WHERE e IS NOT NULL)"""

_SEARCH_HITS = f"""SELECT seq, position, match_name, label, lower(address) AS address, fetched_at FROM ({_SEARCH_ENTRIES})
WHERE {_LABEL_MATCH} AND regexp_full_match(address, '0[xX][0-9a-fA-F]{{40}}')"""

EXTRACT_SEARCH_LABELS_SQL = f"""SELECT seq, position, match_name, label, address FROM ({_SEARCH_HITS})"""

_LABEL_ROWS = """SELECT seq, exchange, row_number() OVER (PARTITION BY seq ORDER BY i) - 1 AS position, address FROM (
  SELECT seq, exchange, i, trim(regexp_extract(cell, '(?is)<a\\b[^>]*>([^<]*)', 1), ' \t\n\r') AS address, cell
  FROM (SELECT seq, exchange, i,
               regexp_extract(piece, '(?is)^[^>]*>\\s*<td\\b[^>]*>(.*?)(?:</td>|<td\\b|$)', 1) AS cell,
               regexp_matches(piece, '(?is)^[^>]*>\\s*<td\\b') AS td
        FROM (SELECT seq, regexp_extract(url, '[^/]*$') AS exchange, unnest(range(1, len(pieces))) AS i, pieces
              FROM (SELECT seq, url, string_split_regex(body, '(?i)<tr\\b') AS pieces
                    FROM captures WHERE kind = 'label_page' AND status = 200 AND body IS NOT NULL))
        CROSS JOIN LATERAL (SELECT pieces[i + 1] AS piece))
  WHERE td AND regexp_matches(cell, '(?is)<a\\b[^>]*>'))"""

EXTRACT_LABEL_PAGE_ADDRESSES_SQL = f"""SELECT seq, CAST(position AS INTEGER) AS position, exchange, address FROM ({_LABEL_ROWS})"""

# The amount on an explorer page: the span after the first 'Balance' span that follows the
# first span reading the coin.
_PAGE_AMOUNTS = f"""SELECT seq, run_id, address, exchange, coin, fetched_at,
       {exact_text("replace(" + trim("spans[b + 1]") + ", ',', '')")} AS balance
FROM (SELECT *, (SELECT min(i) FROM unnest(range(coalesce(list_position(spans, coin), 0) + 1, len(spans) + 1)) t(i)
                 WHERE list_position(spans, coin) IS NOT NULL AND spans[i] = 'Balance') AS b
      FROM (SELECT seq, run_id, address, {ex('exchange')} AS exchange, {co('coin')} AS coin, fetched_at,
                   list_transform(regexp_extract_all(coalesce(body, ''), '(?is)<span\\b[^>]*>(.*?)</span>', 1),
                                  lambda x: {trim('x')}) AS spans
            FROM captures WHERE kind = 'balance_page' AND status = 200))"""

EXTRACT_PAGE_BALANCES_SQL = f"""SELECT seq, address, exchange, coin, balance, fetched_at FROM ({_PAGE_AMOUNTS})"""

_CHART_ITEMS = f"""SELECT seq, fetched_at, address, coin, CAST(p AS INTEGER) AS position, items[p + 1] AS item, pick
FROM (SELECT *, unnest(range(len(items))) AS p FROM (
  SELECT seq, fetched_at, {ad('address')} AS address, {co('coin')} AS coin,
         CASE {co('coin')} WHEN 'ETH' THEN 1 WHEN 'USDT' THEN 6 END AS pick,
         regexp_extract_all(
           regexp_extract(body, CASE {co('coin')} WHEN 'ETH' THEN '(?s)\\bplotData\\s*=\\s*eval\\(\\s*\\[(.*?)\\]\\s*\\)'
                                                WHEN 'USDT' THEN '(?s)\\bplotData2ab\\s*=\\s*eval\\(\\s*\\[(.*?)\\]\\s*\\)' END, 1),
           '\\[\\s*(Date\\.UTC\\([^\\]\\[]*)\\]', 1) AS items
  FROM captures WHERE kind = 'chart' AND status = 200 AND body IS NOT NULL) WHERE items IS NOT NULL)"""

_CHART_POINTS = f"""SELECT seq, fetched_at, position, address, coin,
       TRY_CAST(printf('%04d-%02d-%02d', y, m + 1, d) AS DATE) AS date,
       {exact_text("string_split(regexp_replace(rest, '^\\s*,', ''), ',')[pick]")} AS balance
FROM (SELECT *, TRY_CAST(regexp_extract(item, '^Date\\.UTC\\(\\s*(-?[0-9]+)', 1) AS INTEGER) AS y,
             TRY_CAST(regexp_extract(item, '^Date\\.UTC\\(\\s*-?[0-9]+\\s*,\\s*(-?[0-9]+)', 1) AS INTEGER) AS m,
             TRY_CAST(regexp_extract(item, '^Date\\.UTC\\(\\s*-?[0-9]+\\s*,\\s*-?[0-9]+\\s*,\\s*(-?[0-9]+)\\s*\\)', 1) AS INTEGER) AS d,
             regexp_replace(item, '^Date\\.UTC\\([^)]*\\)', '') AS rest
      FROM ({_CHART_ITEMS}))
WHERE y BETWEEN 1 AND 9999 AND m BETWEEN 0 AND 11 AND d BETWEEN 1 AND 31
  AND TRY_CAST(printf('%04d-%02d-%02d', y, m + 1, d) AS DATE) IS NOT NULL"""

EXTRACT_CHART_SERIES_SQL = f"""SELECT seq, position, address, coin, date, balance FROM ({_CHART_POINTS})"""

LOAD_VENUE_ALIASES_SQL = f"""SELECT {ex('exchange')} AS exchange, arg_max({ex('search_name')}, seq) AS search_name
FROM ({ALIAS_ROWS}) GROUP BY 1"""

CANONICALIZE_EXCHANGE_NAMES_SQL = f"""WITH lookup AS ({ALIAS_LOOKUP})
SELECT s.exchange AS raw_name, coalesce(l.canonical, {ex('s.exchange')}) AS exchange, CAST(count(*) AS BIGINT) AS rows
FROM exchange_snapshots s LEFT JOIN lookup l ON {ex('s.exchange')} = l.name GROUP BY 1, 2"""

SEARCH_WORKLIST_SQL = f"""WITH a AS (SELECT {ex('exchange')} AS exchange, arg_max({trim('search_name')}, seq) AS match_name
           FROM ({ALIAS_ROWS}) GROUP BY 1)
SELECT exchange, term_kind, match_name || suffix AS term, match_name
FROM a CROSS JOIN (VALUES ('name', ''), ('name_space', ' '), ('hot', ': Hot Wallet'), ('cold', ': Cold Wallet')) t(term_kind, suffix)"""

_TICKERS = f"""SELECT i.venue, i.base, i.quote,
       {exact_text("CASE WHEN i.quote = 'USD' AND NOT i.is_composite THEN json_extract_string(b.body, '$.fiat') ELSE json_extract_string(b.body, '$.price') END")} AS price
FROM ticker_index i LEFT JOIN (SELECT ticker_id, CASE WHEN coalesce(json_valid(body), false) THEN body END AS body FROM ticker_bodies) b
  ON i.ticker_id = b.ticker_id"""

RESOLVE_TICKERS_SQL = f"""SELECT venue, base, quote, CAST(price AS DECIMAL(38,10)) AS price FROM ({_TICKERS})"""

RESOLVE_PRICES_SQL = f"""WITH direct AS (SELECT venue, base, quote, max(price) AS price FROM ({_TICKERS})
                WHERE price IS NOT NULL AND price <> 0 GROUP BY ALL),
stable AS (SELECT DISTINCT venue, {co('currency')} AS currency FROM stable_assets),
pairs AS (SELECT DISTINCT i.venue, i.base, q.qq AS quote FROM ticker_index i
          CROSS JOIN (VALUES ('USD'), ('USDT'), ('BTC'), ('ETH')) q(qq)),
flags AS (
  SELECT p.*,
         EXISTS (SELECT 1 FROM stable s WHERE s.currency = p.quote AND (s.venue IS NULL OR s.venue = p.venue)) AS quote_stable,
         EXISTS (SELECT 1 FROM stable s WHERE s.currency = p.base AND (s.venue IS NULL OR s.venue = p.venue)) AS base_stable
  FROM (SELECT venue, base, quote FROM pairs) p),
legs AS (
  SELECT f.*, CASE WHEN quote_stable THEN 'USD' ELSE quote END AS q FROM flags f),
usd AS (
  SELECT l.*,
    (SELECT price FROM direct d WHERE d.venue = l.venue AND d.base = l.base AND d.quote = l.q) AS dir,
    CASE WHEN l.base = 'USD' OR l.base_stable THEN 1
         ELSE (SELECT price FROM direct d WHERE d.venue = l.venue AND d.base = l.base AND d.quote = 'USD') END AS base_usd,
    CASE WHEN l.q = 'USD' OR EXISTS (SELECT 1 FROM stable s WHERE s.currency = l.q AND (s.venue IS NULL OR s.venue = l.venue)) THEN 1
         ELSE (SELECT price FROM direct d WHERE d.venue = l.venue AND d.base = l.q AND d.quote = 'USD') END AS quote_usd
  FROM legs l)
SELECT venue, base, quote, CAST(CASE
    WHEN base = quote THEN 1
    WHEN base_stable AND q = 'USD' THEN 1
    WHEN dir IS NOT NULL THEN dir
    WHEN q <> 'USD' AND quote_usd <> 0 THEN round_even(CAST(base_usd AS DECIMAL(38,18)) / CAST(quote_usd AS DECIMAL(38,18)), 10)
  END AS DECIMAL(38,10)) AS price
FROM usd"""


SUGGEST_ALIASES_SQL = f"""WITH known AS ({ALIAS_LOOKUP}),
names AS (SELECT name, CAST(count(*) AS BIGINT) AS uses FROM (
  SELECT {ex('exchange')} AS name FROM wallet_registry UNION ALL SELECT {ex('exchange')} FROM legacy_wallets
  UNION ALL SELECT {ex('exchange')} FROM exchange_snapshots
  UNION ALL SELECT {ex("regexp_extract(url, '[^/]*$')")} FROM captures WHERE kind = 'label_page' AND status = 200)
  WHERE name <> '' GROUP BY name)
SELECT n.name, n.uses, k.canonical AS nearest, CAST(levenshtein(n.name, k.name) AS INTEGER) AS distance
FROM names n, known k WHERE k.name <> '' AND n.name NOT IN (SELECT name FROM known)
QUALIFY row_number() OVER (PARTITION BY n.name ORDER BY levenshtein(n.name, k.name), k.canonical) = 1"""


def run_classify_captures(spark: SparkSession, root: str) -> DataFrame:
    return X.classify_captures(Tables(spark, root).captures)


def run_extract_account_balances(spark: SparkSession, root: str) -> DataFrame:
    good, rejects = X.account_balances_with_rejects(Tables(spark, root).captures)
    rejects.write.parquet(new_location(spark, "account_rejects"))
    return good


def run_extract_satoshi_balances(spark: SparkSession, root: str) -> DataFrame:
    good, rejects = X.satoshi_balances_with_rejects(Tables(spark, root).captures)
    rejects.write.parquet(new_location(spark, "satoshi_rejects"))
    return good


def run_extract_rich_list(spark: SparkSession, root: str) -> DataFrame:
    return X.extract_rich_list(Tables(spark, root).captures)


def run_extract_entity_balances(spark: SparkSession, root: str) -> DataFrame:
    return X.extract_entity_balances(Tables(spark, root).captures)


def run_extract_secondary_entities(spark: SparkSession, root: str) -> DataFrame:
    return X.extract_secondary_entities(Tables(spark, root).captures)


def run_extract_search_labels(spark: SparkSession, root: str) -> DataFrame:
    return X.extract_search_labels(Tables(spark, root).captures)


def run_extract_label_page_addresses(spark: SparkSession, root: str) -> DataFrame:
    return X.extract_label_page_addresses(Tables(spark, root).captures)


def run_extract_page_balances(spark: SparkSession, root: str) -> DataFrame:
    return X.extract_page_balances(Tables(spark, root).captures).drop("run_id")


def run_extract_chart_series(spark: SparkSession, root: str) -> DataFrame:
    return X.extract_chart_series(Tables(spark, root).captures)


def run_read_deposit_responses(spark: SparkSession, root: str) -> DataFrame:
    """Deposit addresses of all stored responses, read by each exchange's own dialect."""
    responses, dialects = (spark.read.parquet(f"{root}/{name}.parquet") for name in ("deposit_responses", "deposit_dialects"))
    rows, rejects = read_deposit_responses(responses, dialects)
    rejects.write.parquet(new_location(spark, "deposit_response_rejects"))
    return rows


def run_extract_deposit_addresses(spark: SparkSession, root: str) -> DataFrame:
    rows, rejects = extract_deposit_addresses(Tables(spark, root).captures)
    rejects.write.parquet(new_location(spark, "deposit_rejects"))
    return rows


def run_load_venue_aliases(spark: SparkSession, root: str) -> DataFrame:
    return ID.load_venue_aliases(Tables(spark, root).venue_aliases)


def run_canonicalize_exchange_names(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return ID.canonicalize_exchange_names(t.exchange_snapshots, t.venue_aliases)


def run_suggest_aliases(spark: SparkSession, root: str) -> DataFrame:
    """Names from both registries, the exchange snapshots and the addresses of label pages."""
    t = Tables(spark, root)
    pages = t.captures.where("kind = 'label_page' and status = 200").select(F.substring_index("url", "/", -1).alias("name"))
    names = [rows.select(F.col("exchange").alias("name")) for rows in (t.wallet_registry, t.legacy_wallets, t.exchange_snapshots)]
    return ID.suggest_aliases(reduce(DataFrame.unionByName, names, pages), ID.alias_lookup(t.venue_aliases))


def run_search_worklist(spark: SparkSession, root: str) -> DataFrame:
    return ID.search_worklist(Tables(spark, root).venue_aliases)


def run_resolve_tickers(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return P.resolve_tickers(t.ticker_index, t.ticker_bodies)


def run_resolve_prices(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return P.resolve_prices(t.ticker_index, t.ticker_bodies, t.stable_assets)

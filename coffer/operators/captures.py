"""Extraction jobs: captured responses in, typed rows out.

Every job reads the whole ``captures`` table and decodes one kind of payload
with built-in expressions (JSON through VARIANT or ``from_json`` straight into
decimals, HTML and inline scripts through regular expressions), so the work
is spread over the scan partitions with no shuffle.  A payload that cannot be
used becomes a reject row with a reason instead of failing the run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coffer.functions.amounts import AMOUNT, parse_amount, scale_units
from coffer.functions.calendar import epoch_to_timestamp
from coffer.functions.keys import address_key, coin_key, exchange_key, is_hex_address, strip_ws

JSON_KINDS = ("account", "satoshi", "rich_list", "entity_primary", "entity_secondary", "search", "deposit")
HTML_KINDS = ("label_page", "balance_page", "chart")

# Base-unit decimals of the coins that account responses report.
ACCOUNT_DECIMALS = {"ETH": 18, "USDT": 6}
SATOSHI_DECIMALS = 8


def _variant(body: str = "body") -> Column:
    """The body's JSON value; null unless the body is one JSON value and nothing else.

    The parser stops after the first value.  As the first item of an array whose
    second item is known, text that follows the value shows.
    """
    items = F.try_parse_json(F.concat(F.lit("["), F.col(body), F.lit(",0]")))
    alone = (F.try_variant_get(items, "$[1]", "int") == 0) & F.try_variant_get(items, "$[2]", "variant").isNull()
    return F.when(alone, F.try_variant_get(items, "$[0]", "variant"))


def is_json(body: str = "body") -> Column:
    """Whether text is one JSON value and nothing else."""
    return F.coalesce(_variant(body).isNotNull(), F.lit(False))


def _vget(v: Column, path: str, type_name: str) -> Column:
    return F.try_variant_get(v, path, type_name)


def _vtype(v: Column, path: str) -> Column:
    return F.schema_of_variant(F.try_variant_get(v, path, "variant"))


def capture_reject_reason() -> Column:
    """Why a capture is unusable, or null.

    Checked in order: a non-200 status; an empty body; a JSON kind whose body
    is not valid JSON; an account response whose message is NOTOK.  HTML kinds
    are never unreadable at this stage.
    """
    v = _variant()
    return (
        F.when(F.col("status").isNull() | (F.col("status") != 200), F.lit("status"))
        .when(F.col("body").isNull() | (F.length(strip_ws("body")) == 0), F.lit("empty"))
        .when(F.col("kind").isin(*JSON_KINDS) & v.isNull(), F.lit("unreadable"))
        .when(
            (F.col("kind") == "account") & (F.upper(_vget(v, "$.message", "string")) == "NOTOK"), F.lit("notok")
        )
    )


def classify_captures(captures: DataFrame) -> DataFrame:
    """Label every capture: null ``reject_reason`` when usable, else why not."""
    return captures.select("seq", "kind", capture_reject_reason().alias("reject_reason"))


def _with_reason(captures: DataFrame, kind: str) -> DataFrame:
    """Captures of one kind with the generic reject reason and the parsed body (no join, so it also streams)."""
    c = captures.where(F.col("kind") == kind)
    return c.withColumn("_reason", capture_reject_reason()).withColumn("_v", _variant())


def _rejects(df: DataFrame, reason: Column, kind: str) -> DataFrame:
    return df.select("seq", F.lit(kind).alias("kind"), reason.alias("reject_reason")).where(
        F.col("reject_reason").isNotNull()
    )


# ---------------------------------------------------------------- account and satoshi


def _account_decimals(coin: Column) -> Column:
    expr = None
    for name, dec in ACCOUNT_DECIMALS.items():
        expr = (F.when(coin == name, F.lit(dec)) if expr is None else expr.when(coin == name, F.lit(dec)))
    return expr


def account_balances_with_rejects(captures: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Decode ``account`` responses: ETH in wei (18 places) or USDT in 6-place units.

    Returns ``(balances, rejects)``.  Scaling inserts the decimal point into
    the digit string, so large wei amounts stay exact.  Decoded fields are
    staged as columns so each is computed once per row.
    """
    df = (
        _with_reason(captures, "account")
        .withColumn("_msg", _vget(F.col("_v"), "$.message", "string"))
        .withColumn("_result", _vget(F.col("_v"), "$.result", "string"))
        .withColumn("_result_type", _vtype(F.col("_v"), "$.result"))
        .withColumn("_coin", coin_key("coin"))
    )
    df = df.withColumn("_decimals", _account_decimals(F.col("_coin")))
    df = df.withColumn(
        "_balance",
        F.when(F.col("_result").rlike(r"^[0-9]+\z") & F.col("_decimals").isNotNull(), scale_units(F.col("_result"), F.col("_decimals"))),
    )
    reason = (
        F.when(F.col("_reason").isNotNull(), F.col("_reason"))
        .when(F.col("_msg").isNull() | (F.col("_msg") != "OK"), F.lit("not_ok"))
        .when((F.col("_result_type") != "STRING") | ~F.col("_result").rlike(r"^[0-9]+\z"), F.lit("not_digits"))
        .when(F.col("_decimals").isNull(), F.lit("unsupported_coin"))
        .when(F.col("_balance").isNull(), F.lit("out_of_range"))
    )
    df = df.withColumn("reject_reason", reason)
    good = df.where(F.col("reject_reason").isNull()).select(
        "seq", address_key("address").alias("address"), F.col("_coin").alias("coin"),
        F.col("_balance").alias("balance"), "fetched_at",
    )
    return good, _rejects(df, F.col("reject_reason"), "account")


def extract_account_balances(captures: DataFrame) -> DataFrame:
    return account_balances_with_rejects(captures)[0]


def satoshi_balances_with_rejects(captures: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Decode ``satoshi`` responses (integer satoshi) into exact BTC amounts."""
    df = (
        _with_reason(captures, "satoshi")
        .withColumn("_root_type", _vtype(F.col("_v"), "$"))
        .withColumn("_bal_type", _vtype(F.col("_v"), "$.balance"))
        .withColumn("_digits", _vget(F.col("_v"), "$.balance", "string"))
    )
    integral = F.col("_bal_type").isin("BIGINT", "INT", "SMALLINT", "TINYINT") | F.col("_bal_type").startswith("DECIMAL(")
    reason = (
        F.when(F.col("_reason").isNotNull(), F.col("_reason"))
        .when(~F.col("_root_type").startswith("OBJECT"), F.lit("not_object"))
        .when(~F.coalesce(integral & F.col("_digits").rlike(r"^-?[0-9]+\z"), F.lit(False)), F.lit("not_integer"))
    )
    df = df.withColumn("reject_reason", reason)
    good = df.where(F.col("reject_reason").isNull()).select(
        "seq",
        strip_ws("address").alias("address"),
        _signed_units(F.col("_digits"), SATOSHI_DECIMALS).alias("balance"),
        "fetched_at",
    )
    return good, _rejects(df, F.col("reject_reason"), "satoshi")


def _signed_units(digits: Column, decimals: int) -> Column:
    magnitude = scale_units(F.regexp_replace(digits, "^-", ""), decimals)
    return F.when(digits.startswith("-"), -magnitude).otherwise(magnitude).cast(AMOUNT)


def extract_satoshi_balances(captures: DataFrame) -> DataFrame:
    return satoshi_balances_with_rejects(captures)[0]


# ---------------------------------------------------------------- rich list

_RICH_LIST = "struct<data: struct<time: bigint, richList: array<struct<address: string, tag: string, balance: decimal(38,18)>>>>"


def extract_rich_list(captures: DataFrame) -> DataFrame:
    """One row per listed address of usable ``rich_list`` responses (balances unscaled BTC)."""
    c = captures.where((F.col("kind") == "rich_list") & (F.col("status") == 200) & is_json())
    parsed = c.select("seq", F.from_json("body", _RICH_LIST).alias("j")).where(
        F.col("j.data.time").isNotNull() & F.col("j.data.richList").isNotNull()
    )
    items = parsed.select(
        "seq", F.col("j.data.time").alias("time"), F.posexplode("j.data.richList").alias("position", "item")
    )
    return items.where(F.col("item.address").isNotNull()).select(
        "seq",
        F.col("position").cast("int").alias("position"),
        F.col("item.address").alias("address"),
        F.col("item.tag").alias("tag"),
        F.col("item.balance").alias("balance"),
        epoch_to_timestamp(F.col("time")).alias("list_time"),
    )


def split_owner_tags(rich_items: DataFrame) -> DataFrame:
    """Keep tagged items; the owner is the text before the first hyphen, the tag the rest."""
    tagged = rich_items.where(F.col("tag").isNotNull() & (F.length("tag") > 0))
    parts = F.split(F.col("tag"), "-", 2)
    return tagged.withColumn("owner", F.get(parts, 0)).withColumn(
        "tag", F.coalesce(F.get(parts, 1), F.lit(""))
    )


# ---------------------------------------------------------------- exchange feeds

_PRIMARY = "struct<result: array<struct<entity: string, balance: decimal(38,18)>>>"
_SECONDARY = "struct<data: struct<entityList: array<struct<name: string, balance: decimal(38,18)>>>>"


def extract_entity_balances(captures: DataFrame) -> DataFrame:
    """One exchange snapshot per ``result`` item of usable primary-feed responses."""
    c = captures.where((F.col("kind") == "entity_primary") & (F.col("status") == 200) & is_json())
    parsed = c.select("seq", "coin", "feed_day", F.from_json("body", _PRIMARY).alias("j")).where(
        F.col("j.result").isNotNull()
    )
    items = parsed.select("seq", "coin", "feed_day", F.posexplode("j.result").alias("position", "item"))
    return items.select(
        "seq",
        F.col("position").cast("int").alias("position"),
        F.col("item.entity").alias("entity"),
        coin_key("coin").alias("coin"),
        "feed_day",
        F.col("item.balance").alias("balance"),
        F.lit("multiple").alias("chain"),
    )


def extract_secondary_entities(captures: DataFrame) -> DataFrame:
    """One row per ``entityList`` item of usable secondary-feed responses; a missing balance is 0."""
    c = captures.where((F.col("kind") == "entity_secondary") & (F.col("status") == 200) & is_json())
    parsed = c.select("seq", "coin", F.from_json("body", _SECONDARY).alias("j")).where(
        F.col("j.data.entityList").isNotNull()
    )
    items = parsed.select("seq", "coin", F.posexplode("j.data.entityList").alias("position", "item"))
    return items.select(
        "seq",
        F.col("position").cast("int").alias("position"),
        F.lower(strip_ws(F.col("item.name"))).alias("name"),
        coin_key("coin").alias("coin"),
        F.coalesce(F.col("item.balance"), F.lit(0).cast(AMOUNT)).alias("balance"),
    )


# ---------------------------------------------------------------- label search


def label_pattern(match_name: Column) -> Column:
    """Case-insensitive pattern: the name, optionally + space + digits, or + ': ' + one word.

    The name is quoted literally (``\\Q…\\E``), so a dot matches only a dot.
    """
    quoted = F.regexp_replace(match_name, r"\\E", r"\\E\\\\E\\Q")
    return F.concat(F.lit("(?i)^\\Q"), quoted, F.lit("\\E( [0-9]+|: [A-Za-z0-9_]+)?\\z"))


def extract_search_labels(captures: DataFrame) -> DataFrame:
    """Addresses whose search label names the searched exchange."""
    c = captures.where((F.col("kind") == "search") & (F.col("status") == 200) & is_json())
    parsed = c.select("seq", "match_name", F.from_json("body", "array<string>").alias("entries")).where(
        F.col("entries").isNotNull()
    )
    items = parsed.select("seq", "match_name", F.posexplode("entries").alias("position", "entry"))
    fields = F.split(F.col("entry"), "\t")
    items = items.select(
        "seq",
        F.col("position").cast("int").alias("position"),
        "match_name",
        F.get(fields, 0).alias("label"),
        F.get(fields, 1).alias("address"),
    )
    keep = (
        F.col("label").isNotNull()
        & F.col("match_name").isNotNull()
        & F.regexp_like(F.col("label"), label_pattern(F.col("match_name")))
        & F.coalesce(is_hex_address(F.col("address")), F.lit(False))
    )
    return items.where(keep).withColumn("address", F.lower("address"))


# ---------------------------------------------------------------- HTML pages

_ROW = r"(?is)<tr\b[^>]*>(.*?)(?=<tr\b|</tr>|</tbody>|</table>|$)"


def _first_cell_link(row: Column) -> Column:
    cell = F.regexp_extract(row, r"(?is)^\s*<td\b[^>]*>(.*?)(?:</td>|<td\b|$)", 1)
    return F.when(
        row.rlike(r"(?is)^\s*<td\b") & cell.rlike(r"(?is)<a\b[^>]*>"),
        strip_ws(F.regexp_extract(cell, r"(?is)<a\b[^>]*>([^<]*)", 1)),
    )


def extract_label_page_addresses(captures: DataFrame) -> DataFrame:
    """Link text in the first cell of every table row whose first cell is a ``td``.

    Rows are cut from the page, filtered and numbered as arrays inside one
    expression, so the page never leaves its scan task.
    """
    c = captures.where((F.col("kind") == "label_page") & (F.col("status") == 200) & F.col("body").isNotNull())
    links = F.filter(
        F.transform(F.regexp_extract_all(F.col("body"), F.lit(_ROW), 1), _first_cell_link), lambda x: x.isNotNull()
    )
    rows = c.select("seq", F.substring_index(F.col("url"), "/", -1).alias("exchange"), links.alias("links"))
    return rows.select("seq", "exchange", F.posexplode("links").alias("position", "address")).select(
        "seq", F.col("position").cast("int").alias("position"), "exchange", "address"
    )


_SPAN = r"(?is)<span\b[^>]*>(.*?)</span>"


def page_amount(body: Column, coin: Column) -> Column:
    """The amount on an explorer page: the span after the first 'Balance' span that follows the coin's span."""
    spans = F.transform(F.regexp_extract_all(body, F.lit(_SPAN), 1), lambda x: strip_ws(x))
    coin_at = F.array_position(spans, coin)  # 1-based, 0 when absent
    balance_at = F.array_min(
        F.transform(
            spans, lambda x, i: F.when((i + 1 > coin_at) & (coin_at > 0) & (x == "Balance"), i + 1)
        )
    )
    text = F.try_element_at(spans, (balance_at + 1).cast("int"))
    return parse_amount(F.regexp_replace(strip_ws(text), ",", ""))


def extract_page_balances(captures: DataFrame) -> DataFrame:
    """One row per usable explorer page: the context coin's amount, null when unreadable."""
    c = captures.where((F.col("kind") == "balance_page") & (F.col("status") == 200))
    coin = coin_key("coin")
    return c.select(
        "seq",
        "address",
        exchange_key("exchange").alias("exchange"),
        coin.alias("coin"),
        F.when(F.col("body").isNotNull(), page_amount(F.col("body"), coin)).alias("balance"),
        "fetched_at",
        "run_id",
    )


# ---------------------------------------------------------------- chart pages

# Which inline series holds each coin, and which number after the date is the balance.
CHART_SERIES = {"ETH": ("plotData", 1), "USDT": ("plotData2ab", 6)}


def _series_text(body: Column, var: str) -> Column:
    """The items of ``var = eval([...])``, up to the ``])`` that closes that array only."""
    return F.regexp_extract(body, rf"(?s)\b{var}\s*=\s*eval\(\s*\[(.*?)\]\s*\)", 1)


def extract_chart_series(captures: DataFrame) -> DataFrame:
    """Daily balance points from inline chart scripts (zero-based months, exponents allowed)."""
    c = captures.where((F.col("kind") == "chart") & (F.col("status") == 200) & F.col("body").isNotNull())
    coin = coin_key("coin")
    text = F.when(coin == "ETH", _series_text(F.col("body"), "plotData")).when(
        coin == "USDT", _series_text(F.col("body"), "plotData2ab")
    )
    pick = F.when(coin == "ETH", F.lit(CHART_SERIES["ETH"][1])).when(coin == "USDT", F.lit(CHART_SERIES["USDT"][1]))
    items = c.select(
        "seq",
        address_key("address").alias("address"),
        coin.alias("coin"),
        pick.alias("pick"),
        F.regexp_extract_all(text, F.lit(r"\[\s*(Date\.UTC\([^\]\[]*)\]"), 1).alias("items"),
    ).where(F.col("items").isNotNull())
    items = items.select("seq", "address", "coin", "pick", F.posexplode("items").alias("position", "item"))
    date_re = r"^Date\.UTC\(\s*(-?[0-9]+)\s*,\s*(-?[0-9]+)\s*,\s*(-?[0-9]+)\s*\)"
    y = F.regexp_extract("item", date_re, 1).try_cast("int")
    m = F.regexp_extract("item", date_re, 2).try_cast("int")
    d = F.regexp_extract("item", date_re, 3).try_cast("int")
    numbers = F.split(F.regexp_replace(F.regexp_replace("item", date_re, ""), r"^\s*,", ""), r"\s*,\s*")
    ok_month = y.between(1, 9999) & m.between(0, 11)
    first = F.when(ok_month, F.make_date(y, m + 1, F.lit(1)))
    valid = ok_month & d.between(1, 31) & (d <= F.dayofmonth(F.last_day(first)))
    out = items.select(
        "seq",
        F.col("position").cast("int").alias("position"),
        "address",
        "coin",
        F.when(valid, F.make_date(y, m + 1, d)).alias("date"),
        parse_amount(F.try_element_at(numbers, F.col("pick"))).alias("balance"),
    )
    return out.where(F.col("date").isNotNull())


def chart_rejects(captures: DataFrame) -> DataFrame:
    """Chart captures that yield no point at all, with a reason."""
    c = captures.where(F.col("kind") == "chart")
    reasons = classify_captures(c)
    points = extract_chart_series(c).select("seq").distinct().withColumn("_has", F.lit(True))
    joined = reasons.join(points, "seq", "left")
    return joined.select(
        "seq",
        "kind",
        F.coalesce(
            F.col("reject_reason"), F.when(F.col("_has").isNull(), F.lit("no_points"))
        ).alias("reject_reason"),
    ).where(F.col("reject_reason").isNotNull())

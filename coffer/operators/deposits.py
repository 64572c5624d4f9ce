"""Deposit-address responses in many exchange dialects, normalised to (exchange, coin, address).

Exchanges answer the same request in different shapes.  Captured responses are
matched to the first dialect whose shape they have; stored responses are read by
a table of dialects.  A response that gives no address becomes a reject.
Everything is field access on the body, so each job is a single scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coffer.functions.keys import coin_key, exchange_key
from coffer.operators.captures import capture_reject_reason, is_json

# Where an entry's address may lie.
ADDRESS_PATHS = ("$.address", "$.value", "$.addressData.address", "$.wallet_address", "$.addr")


def _address(entry: Column) -> Column:
    return F.coalesce(*[F.try_variant_get(entry, path, "string") for path in ADDRESS_PATHS])


def _entries_filter(coin: Column):
    def keep(e: Column) -> Column:
        chain = F.lower(F.try_variant_get(e, "$.chain", "string"))
        currency = F.upper(F.try_variant_get(e, "$.currency", "string"))
        # entries under "value" name the chain that carries USDT, those under "addressData" the token layer
        usdt_chain = F.when(F.try_variant_get(e, "$.value", "string").isNotNull(), "bitcoin").otherwise("usdt")
        usdt_ok = (coin != "USDT") | F.coalesce(chain == usdt_chain, F.lit(True))
        layer_ok = F.coalesce(F.lower(F.try_variant_get(e, "$.blockChain", "string")) == "omni", F.lit(True))
        currency_ok = F.coalesce(currency == coin, F.lit(True))
        return _address(e).isNotNull() & usdt_ok & layer_ok & currency_ok

    return keep


def read_deposit_responses(responses: DataFrame, dialects: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(addresses, rejects)`` from responses whose exchanges have a row in the table of dialects.

    A dialect names the field that holds the answer, the path of the address when the
    answer is one object or in each object of a list, and which entries count.
    Every response without an address gives a reject with its reason.
    """
    fixed = dialects.withColumnRenamed("exchange", "_name")
    c = responses.select("seq", exchange_key("exchange").alias("exchange"), coin_key("coin").alias("coin"), "status", "body")
    c = c.join(fixed, c["exchange"] == fixed["_name"], "left").where("seq is not null")

    def filled(column: str) -> Column:
        return F.replace(F.col(column), F.lit("{coin}"), F.col("coin"))

    def field(json: Column, path: Column) -> Column:
        return F.call_function("get_json_object", json, F.concat(F.lit("$."), path))

    readable = is_json()
    answer = F.when(F.col("container").isNull(), F.col("body")).otherwise(field(F.col("body"), filled("container")))
    c = c.withColumn("answer", F.when(readable, F.btrim(answer))).withColumn("is_list", F.col("answer").startswith("["))
    items = F.when(F.col("is_list"), F.from_json("answer", "array<string>")).otherwise(F.array("answer"))
    shape = F.when(F.col("is_list"), "array").otherwise("object")
    filtered = F.coalesce(
        F.col("filter_shape").isin("both") | (F.col("filter_shape") == shape), F.lit(False)
    ) & F.coalesce(F.col("filter_coin") == F.col("coin"), F.lit(True))
    path = F.when(F.col("is_list"), filled("item_path")).otherwise(filled("object_path"))
    c = c.withColumns({"items": items, "filtered": filtered, "path": path, "wanted": filled("filter_value")})
    kept = F.filter("items", lambda item: ~F.col("filtered") | (field(item, F.col("filter_field")) == F.col("wanted")))
    found = F.filter(F.transform(kept, lambda item: field(item, F.col("path"))), lambda a: F.length(F.btrim(a)) > 0)
    reason = (
        F.when(F.col("_name").isNull(), "no_dialect")
        .when(F.col("needs_ok") & ~F.coalesce(F.col("status") == 200, F.lit(False)), "status")
        .when(F.length(F.btrim(F.coalesce("body", F.lit("")))) == 0, "empty")
        .when(~readable, "unreadable")
        .when(F.coalesce(F.size("addresses"), F.lit(0)) < 1, "no_address")
    )
    read = c.withColumn("addresses", found).withColumn("reject_reason", reason)
    rows = read.where("reject_reason is null").select("seq", "exchange", "coin", F.explode("addresses").alias("address"))
    return rows, read.where("reject_reason is not null").select("seq", "reject_reason")


def extract_deposit_addresses(captures: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(addresses, rejects)`` from ``deposit`` captures.

    ``addresses`` has seq, exchange, coin, address and the dialect that read it.
    """
    c = captures.where(F.col("kind") == "deposit").select(
        "seq",
        exchange_key("exchange").alias("exchange"),
        coin_key("coin").alias("coin"),
        capture_reject_reason().alias("_reason"),
        F.try_parse_json("body").alias("v"),
    )
    v, coin = F.col("v"), F.col("coin")
    success = F.try_variant_get(v, "$.success", "boolean")
    root_address = _address(v)
    coin_map = F.try_element_at(F.from_json(F.to_json(v), "map<string,string>"), coin)
    data_list = F.try_variant_get(v, "$.data", "array<variant>")
    data_address = _address(F.try_variant_get(v, "$.data", "variant"))
    result_list = F.coalesce(
        F.try_variant_get(v, "$.result", "array<variant>"),
        F.when(F.try_variant_get(v, "$.result.Address", "string").isNotNull(), F.array(F.try_variant_get(v, "$.result", "variant"))),
    )
    root_list = F.try_variant_get(v, "$", "array<variant>")
    dialect = (
        F.when(success.isNotNull() & root_address.isNotNull(), F.lit("flagged"))
        .when(coin_map.isNotNull() & root_address.isNull(), F.lit("coin_map"))
        .when(data_list.isNotNull(), F.lit("data_list"))
        .when(data_address.isNotNull(), F.lit("data_record"))
        .when(result_list.isNotNull(), F.lit("result_record"))
        .when(root_list.isNotNull(), F.lit("root_list"))
        .when(root_address.isNotNull(), F.lit("root_record"))
    )
    keep = _entries_filter(coin)
    addresses = (
        F.when(dialect == "flagged", F.when(success, F.array(root_address)))
        .when(dialect == "coin_map", F.array(coin_map))
        .when(
            dialect == "data_list",
            F.transform(F.filter(data_list, keep), _address),
        )
        .when(
            dialect == "data_record",
            F.when(
                F.coalesce(F.upper(F.try_variant_get(v, "$.data.currency", "string")) == coin, F.lit(True)),
                F.array(data_address),
            ),
        )
        .when(dialect == "result_record", F.transform(result_list, lambda e: F.try_variant_get(e, "$.Address", "string")))
        .when(
            dialect == "root_list",
            F.transform(F.filter(root_list, keep), _address),
        )
        .when(dialect == "root_record", F.array(root_address))
    )
    parsed = c.withColumn("dialect", dialect).withColumn("addresses", addresses)
    some = F.exists("addresses", lambda address: address.isNotNull())
    reason = F.coalesce(
        F.col("_reason"),
        F.when(F.col("dialect").isNull(), F.lit("unknown_dialect")).when(~F.coalesce(some, F.lit(False)), F.lit("no_address")),
    )
    rejects = parsed.select("seq", F.lit("deposit").alias("kind"), reason.alias("reject_reason")).where(
        F.col("reject_reason").isNotNull()
    )
    good = parsed.where(F.col("_reason").isNull() & F.col("dialect").isNotNull())
    rows = good.select("seq", "exchange", "coin", "dialect", F.explode_outer("addresses").alias("address"))
    return rows.where(F.col("address").isNotNull()).select("seq", "exchange", "coin", "address", "dialect"), rejects

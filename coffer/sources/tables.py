"""Stored tables and their fixed schemas.

Every table is read with an explicit schema (never inferred), so a column that
goes missing or changes type fails loudly at the scan, and Parquet column
pruning and filter pushdown apply to the projection each job asks for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


S, L, I, TS, D, B = StringType(), LongType(), IntegerType(), TimestampNTZType(), DateType(), BooleanType()

SCHEMAS: dict[str, StructType] = {
    "wallet_registry": _schema(
        ("seq", L), ("exchange", S), ("chain", S), ("address", S), ("tag", S),
        ("source", S), ("create_time", TS), ("modify_time", TS),
    ),
    "address_snapshots": _schema(
        ("seq", L), ("address", S), ("coin", S), ("balance", S), ("source", S), ("create_time", TS),
    ),
    "exchange_snapshots": _schema(
        ("seq", L), ("exchange", S), ("chain", S), ("coin", S), ("balance", S), ("source", S),
        ("create_time", TS),
    ),
    "captures": _schema(
        ("seq", L), ("run_id", L), ("kind", S), ("source", S), ("url", S), ("status", I),
        ("body", S), ("fetched_at", TS), ("exchange", S), ("address", S), ("coin", S),
        ("match_name", S), ("feed_day", D),
    ),
    "price_ticks": _schema(("id", L), ("base", S), ("usd_price", DecimalType(15, 8)), ("timestamp", L)),
    "legacy_wallets": _schema(
        ("id", L), ("chain", S), ("address", S), ("exchange", S), ("tag", S), ("status", S),
        ("create_time", TS), ("modify_time", TS),
    ),
    "legacy_address_facts": _schema(
        ("id", L), ("address", S), ("balance", DecimalType(38, 10)), ("currency", S), ("create_time", TS),
    ),
    "seed_addresses": _schema(("seq", L), ("exchange", S), ("chain", S), ("address", S), ("tag", S)),
    "venue_aliases": _schema(("seq", L), ("exchange", S), ("search_name", S)),
    "venue_ranks": _schema(("exchange", S), ("rank", I)),
    "stable_assets": _schema(("venue", S), ("currency", S)),
    "ticker_index": _schema(
        ("venue", S), ("base", S), ("quote", S), ("ticker_id", S), ("is_composite", B),
    ),
    "ticker_bodies": _schema(("ticker_id", S), ("body", S)),
}

# Shapes written by the jobs: the unified registry and the typed fact tables.
REGISTRY = _schema(
    ("address", S), ("exchange", S), ("chain", S), ("tag", S), ("source", S),
    ("create_time", TS), ("modify_time", TS),
)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<root>/<name>.parquet`` with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{root.rstrip('/')}/{name}.parquet")


class Tables:
    """Lazy accessor for the tables under one folder: ``Tables(spark, root).captures``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)

"""Day-partitioned sinks: appends, partition-level overwrites and reading outputs back."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from coffer.sinks.files import append_by_day, overwrite_days, read_back
from coffer.sinks.workspace import new_location

SCHEMA = "k string, v int, create_time timestamp_ntz"


def test_overwrite_replaces_only_the_days_it_holds(spark):
    d1, d2 = dt.datetime(2024, 1, 1, 12), dt.datetime(2024, 1, 2, 12)
    table = new_location(spark, "facts")
    rows = spark.createDataFrame([("a", 1, d1), ("b", 2, d1), ("c", 3, d2)], SCHEMA)
    append_by_day(rows, table)
    fix = spark.createDataFrame([("a", 10, d1)], SCHEMA).withColumn("day", F.to_date("create_time"))
    overwrite_days(fix, table)
    got = sorted((r.k, r.v) for r in read_back(spark, table, rows.schema).collect())
    assert got == [("a", 10), ("c", 3)]


def test_empty_output_reads_back_empty_with_its_schema(spark):
    table = new_location(spark, "empty")
    rows = spark.createDataFrame([], SCHEMA)
    append_by_day(rows, table)
    back = read_back(spark, table, rows.schema)
    assert back.columns == ["k", "v", "create_time"] and back.count() == 0
    with_day = read_back(spark, table, rows.schema, partition="day")
    assert with_day.columns == ["k", "v", "create_time", "day"]

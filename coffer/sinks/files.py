"""Writers: report CSV files and day-partitioned fact tables.

Decimals are cast to text before the CSV writer sees them, because the writer
prints small decimals in scientific notation (``1E-8``).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DecimalType, StructField, StructType

from coffer.sinks.workspace import materialize


def write_report_csv(report: DataFrame, columns: Sequence[str], path: str, order_by: Sequence[str]) -> str:
    """Write ``columns`` of ``report`` as CSV with a header, rows in ``order_by`` order."""
    typed = {f.name: f.dataType for f in report.schema.fields}
    cols = [
        F.col(c).cast("string").alias(c) if isinstance(typed[c], DecimalType) else F.col(c) for c in columns
    ]
    (
        report.orderBy(*order_by)
        .select(*cols)
        .write.mode("overwrite")
        .option("header", True)
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss")
        .csv(path)
    )
    return path


def write_prices_csv(spark, prices: dict[str, str], path: str) -> str:
    """Write the prices a report was valued at as a small two-column CSV."""
    rows = [(k, f"{v}") for k, v in prices.items()]
    spark.createDataFrame(rows, "asset string, usd_price string").coalesce(1).write.mode("overwrite").option(
        "header", True
    ).csv(path)
    return path


def append_by_day(df: DataFrame, path: str, time_col: str = "create_time") -> str:
    """Append rows to a fact table stored partitioned by ``day`` (the date of ``time_col``).

    The rebalance hint lets adaptive execution cut the output into evenly
    sized tasks by day: each task writes few day folders, and a day that holds
    a large share of the rows is split over several tasks instead of one.
    """
    staged = df.withColumn("day", F.to_date(time_col)).hint("rebalance", "day")
    staged.write.mode("append").partitionBy("day").parquet(path)
    return path


def overwrite_days(df: DataFrame, path: str, day_col: str = "day") -> str:
    """Replace only the ``day`` partitions present in ``df``; other days stay as they are."""
    (
        df.hint("rebalance", day_col)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(day_col)
        .parquet(path)
    )
    return path


def change_days(spark, table: str, incoming: DataFrame, merge: Callable[[DataFrame, DataFrame], DataFrame]) -> str:
    """Merge rows into a stored table in place, reading and rewriting only the days that they touch.

    ``merge(stored, incoming)`` gives the new contents of these days.  They are staged before
    anything is overwritten, so a failure leaves the table as it was.
    """
    days = incoming.select(F.to_date("create_time").alias("day")).distinct().collect()  # one row for each calendar day
    stored = read_back(spark, table, incoming.schema, partition="day")
    touched = stored.where(F.col("day").isin([r["day"] for r in days])).drop("day")
    merged = merge(touched, incoming).withColumn("day", F.to_date("create_time"))
    return overwrite_days(materialize(spark, merged, "changed_days"), table)


def read_back(spark, path: str, schema: StructType, partition: str | None = None) -> DataFrame:
    """Read a table this job wrote, with the schema it was written with.

    An empty result writes no data files, so nothing can be inferred from the
    folder; the explicit schema makes an empty table read back as empty.
    ``partition`` names a date partition column to keep (by default the
    ``day`` partition column is dropped).
    """
    fields = list(schema.fields)
    if partition and partition not in schema.fieldNames():
        fields.append(StructField(partition, DateType(), True))
    names = [f.name for f in fields]
    full = StructType(fields + ([] if "day" in names else [StructField("day", DateType(), True)]))
    return spark.read.schema(full).parquet(path).select(*names)

"""Reading the corpus tables, and small driver-side tables as DataFrames."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: A word is a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def corpus_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def local_table(spark: SparkSession, columns: dict[str, Sequence], types: dict[str, pa.DataType]) -> DataFrame:
    """A DataFrame of values that the driver already holds.

    Going through Arrow gives Catalyst the table's true size, so a join with it
    is broadcast only while it is below ``spark.sql.autoBroadcastJoinThreshold``.
    """
    schema = pa.schema(list(types.items()))
    return spark.createDataFrame(pa.table({c: pa.array(columns[c], types[c]) for c in types}, schema=schema))

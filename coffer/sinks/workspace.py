"""Where jobs write: the shared folder the cluster names in ``spark.checkpoint.dir``.

Outputs, staged tables and stream checkpoints live below that folder so they
survive the loss of any executor.  When the session names no such folder, a
fresh one below the session's warehouse, which executors share as well, is
registered as the checkpoint folder, so the rest of the run uses it too.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

_CONF = "spark.checkpoint.dir"


def work_root(spark: SparkSession) -> str:
    """The shared work folder of this session."""
    root = spark.conf.get(_CONF, None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root:
        root = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/coffer-work-{uuid.uuid4().hex[:12]}"
        spark.sparkContext.setCheckpointDir(root)
        spark.conf.set(_CONF, root)
    return root.rstrip("/")


def new_location(spark: SparkSession, name: str) -> str:
    """A path under the work folder that no earlier run has used."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(spark: SparkSession, df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet to a new location and return the table read back.

    Used to cut lineage between a job's stages and to hand back exactly what
    was stored.
    """
    path = new_location(spark, name)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return spark.read.schema(df.schema).parquet(path)

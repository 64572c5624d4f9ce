"""Incremental jobs over arriving files, built on Structured Streaming.

Each job reads an inbox folder of Parquet files with a fixed schema, keeps a
checkpoint under the shared work folder and runs with ``availableNow``: every
run processes what has arrived since the last one and stops.  Outputs are
written so that replaying a micro-batch after a failure gives the same table:
the file sink commits through its own log, and ``foreachBatch`` writers key
everything they write by the batch id.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from coffer.operators.holdings import address_observations, exchange_observations, latest_rows
from coffer.plans.pipelines import ingest_address_balances
from coffer.sinks.files import read_back
from coffer.sources.tables import SCHEMAS

HORIZON_DAYS = 42


def _inbox(spark: SparkSession, path: str, table: str) -> DataFrame:
    return spark.readStream.schema(SCHEMAS[table]).option("maxFilesPerTrigger", 1000).parquet(path)


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# ---------------------------------------------------------------- account captures


def stream_ingest_balances(
    spark: SparkSession, inbox: str, wallet_registry: DataFrame, target: str, rejects: str, checkpoint: str
) -> DataFrame:
    """Append account-response observations of newly arrived captures; each capture exactly once.

    The registry is a static side of a stream-static semi join.  Observations
    go to a day-partitioned Parquet sink and rejects to a second sink; both
    commit through their checkpoints, so a restart neither loses nor repeats rows.
    """
    captures = _inbox(spark, inbox, "captures")
    rows, bad = ingest_address_balances(captures, wallet_registry)
    q1 = (
        rows.withColumn("day", F.to_date("create_time"))
        .writeStream.format("parquet")
        .partitionBy("day")
        .option("checkpointLocation", f"{checkpoint}/observations")
        .trigger(availableNow=True)
        .start(target)
    )
    q2 = (
        bad.writeStream.format("parquet")
        .option("checkpointLocation", f"{checkpoint}/rejects")
        .trigger(availableNow=True)
        .start(rejects)
    )
    _run(q1)
    _run(q2)
    return spark.read.schema(
        "seq bigint, address string, coin string, balance decimal(38,18), source string, create_time timestamp_ntz"
    ).parquet(target).select("seq", "address", "coin", "balance", "source", "create_time")


# ---------------------------------------------------------------- exchange corrections


def applicable_corrections(batch: DataFrame, prior_max_day) -> DataFrame:
    """Rows of one micro-batch that fall within the horizon, judged in seq order.

    A row applies when its day is at most ``HORIZON_DAYS - 1`` days before the
    newest day seen among rows up to its own seq.  That newest day only rises
    when a later day first appears, so instead of a running maximum over every
    row, the check uses one small table per distinct day: the lowest seq at
    which any day beyond the row's horizon appears.
    """
    obs = exchange_observations(batch, usable_only=False).withColumn("date", F.to_date("create_time"))
    usable = obs.where(F.col("balance").isNotNull())
    days = usable.select("date", "seq").groupBy("date").agg(F.min("seq").alias("first_seq"))
    d, later = days.alias("d"), days.alias("l")
    # both sides hold one row per distinct day of the batch
    cut = (
        d.join(F.broadcast(later), F.col("l.date") > F.date_add(F.col("d.date"), HORIZON_DAYS - 1), "left")
        .groupBy(F.col("d.date").alias("date"))
        .agg(F.min("l.first_seq").alias("blocked_from"))
    )
    joined = usable.join(F.broadcast(cut), "date", "left")
    within_prior = F.lit(True) if prior_max_day is None else (
        F.date_add(F.col("date"), HORIZON_DAYS - 1) >= F.lit(prior_max_day)
    )
    applied = joined.where(within_prior & (F.col("blocked_from").isNull() | (F.col("seq") < F.col("blocked_from"))))
    return applied.select("exchange", "coin", "date", "balance", "seq", "create_time")


_RESTATED = StructType([
    StructField("exchange", StringType()), StructField("coin", StringType()), StructField("date", DateType()),
    StructField("balance", DecimalType(38, 18)), StructField("seq", LongType()),
    StructField("create_time", TimestampNTZType()),
])


def stream_restate_days(spark: SparkSession, inbox: str, target: str, checkpoint: str) -> DataFrame:
    """Apply exchange-level corrections as they arrive, each replacing its exchange, coin and day.

    Only the day partitions a batch touches are rewritten.  The newest day
    seen so far is kept per batch id next to the checkpoint, so a replayed
    batch starts from the same state and rewrites the same partitions.
    """
    state_dir = f"{checkpoint}/newest_day"

    def prior_state(batch_id: int):
        try:
            st = spark.read.schema("newest_day date, batch_id bigint").parquet(state_dir)
        except AnalysisException:  # no state written yet: the first batch
            return None
        st = st.where(F.col("batch_id") < batch_id)
        row = st.agg(F.max("newest_day")).first()
        return row[0] if row else None

    def apply(batch: DataFrame, batch_id: int) -> None:
        prior = prior_state(batch_id)
        applied = latest_rows(applicable_corrections(batch, prior), ["exchange", "coin", "date"], ["seq"])
        usable = exchange_observations(batch)
        newest = usable.agg(F.to_date(F.max("create_time")).alias("newest_day")).first()[0]
        state = max([x for x in (prior, newest) if x is not None], default=None)
        spark.createDataFrame([(batch_id, state)], "batch_id long, newest_day date").write.mode("overwrite").parquet(
            f"{state_dir}/batch_id={batch_id}"
        )
        staged = f"{checkpoint}/staged/batch_id={batch_id}"
        try:
            current = read_back(spark, target, _RESTATED, partition="day")
        except AnalysisException:  # the table does not exist yet
            current = None
        if current is not None:
            touched = applied.select(F.col("date").alias("day")).distinct()
            affected = current.join(touched, "day", "left_semi").drop("day")
            merged = latest_rows(affected.unionByName(applied), ["exchange", "coin", "date"], ["seq"])
        else:
            merged = applied
        merged.withColumn("day", F.col("date")).write.mode("overwrite").parquet(staged)
        out = read_back(spark, staged, _RESTATED, partition="day")
        out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(target)

    q = (
        _inbox(spark, inbox, "exchange_snapshots")
        .writeStream.foreachBatch(apply)
        .option("checkpointLocation", f"{checkpoint}/stream")
        .trigger(availableNow=True)
        .start()
    )
    _run(q)
    return read_back(spark, target, _RESTATED).select("exchange", "coin", "date", "balance", "seq", "create_time")


# ---------------------------------------------------------------- latest balances

#: Every so many batches, the stored rows are merged to one for each key.
MERGE_EVERY = 32
_LATEST = StructType([
    StructField("address", StringType()), StructField("coin", StringType()),
    StructField("balance", DecimalType(38, 18)), StructField("create_time", TimestampNTZType()),
    StructField("seq", LongType()),
])


def stream_latest_balances(
    spark: SparkSession, inbox: str, target: str, checkpoint: str, merge_every: int = MERGE_EVERY
) -> DataFrame:
    """Keep the newest balance per address and coin as observations stream in, late ones included.

    Each micro-batch adds its own newest row per key to the stored table, and
    readers take the newest of a key's rows (greatest create_time, then seq), so a
    batch costs what it brings, however large the table.  Every ``merge_every``
    batches, the table is merged to one row per key.  It has two halves for that: a merge
    replaces one while the other still holds every key, so a failure loses
    nothing.  Replayed batches replace what they wrote, and no key is kept in streaming state.
    """
    table = f"{target}/table"

    def newest_of(rows: DataFrame) -> DataFrame:
        return latest_rows(rows.select(*_LATEST.fieldNames()), ["address", "coin"], usable="balance")

    def add(batch: DataFrame, batch_id: int) -> None:
        newest = newest_of(batch)
        half = f"{table}/half={batch_id // merge_every % 2}"
        if batch_id % merge_every:
            newest.write.mode("overwrite").parquet(f"{half}/batch={batch_id}")
            return
        try:
            newest = newest_of(spark.read.schema(_LATEST).parquet(table).select(*newest.columns).unionByName(newest))
        except AnalysisException:  # the first batch: no table yet
            pass
        # staged first: the merge reads the half it is about to replace
        staged = f"{checkpoint}/staged/batch_id={batch_id}"
        newest.write.mode("overwrite").parquet(staged)
        merged = spark.read.schema(_LATEST).parquet(staged).withColumn("batch", F.lit(batch_id))
        merged.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("batch").parquet(half)

    q = (
        address_observations(_inbox(spark, inbox, "address_snapshots"), usable_only=False)
        .writeStream.foreachBatch(add)
        .option("checkpointLocation", f"{checkpoint}/stream")
        .trigger(availableNow=True)
        .start()
    )
    _run(q)
    return newest_of(spark.read.schema(_LATEST).parquet(table))

"""Structured Streaming over the streaming (intraday) export.

The stream is read from a folder (or file pattern) of export files in arrival
order.  Each job keeps its progress in a checkpoint folder, so a stopped job
resumes where it stopped, and writes every micro-batch to its own
``batch_id=N`` partition with dynamic partition overwrite, so a batch that is
replayed after a failure replaces its own earlier output instead of adding to it.
No watermark is used: the streaming export sends rows days late, and every row,
however late, must count.

* :func:`stream_fact_events` appends flattened rows to the event fact.  Event
  ids are numbered over the whole stream: a row's ordinal continues after the
  rows with the same id inputs of earlier batches.  Each batch stores how many rows it had
  of every id input, by the day of their timestamp, so a batch reads only the
  counts of its own days, and one that was stored but not confirmed at a stop is numbered alike again.
* :func:`stream_daily_kpis` keeps running daily counts with Spark's own state:
  a streaming aggregation for events, purchases and revenue, streaming
  deduplication for distinct devices, and a per-session earliest day.
* :func:`stream_sessions` maintains session rows: each batch of stored fact rows
  has its (device, session id) pairs computed again from all their stored events.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.functions import keys
from eventide.functions.measures import money_sum
from eventide.functions.params import param_value
from eventide.operators import dimensions as D
from eventide.operators import flatten as FL
from eventide.session import is_file, path_exists
from eventide.sources.export import conform_export

FACT = "stream_fact_events"
CHANGES = "stream_fact_changes"
HELD = "stream_quarantine"
NUMBERS = "stream_event_numbers"


def _stream_pattern(spark: SparkSession, path: str) -> str:
    """A file stream needs a folder or a pattern; a single file becomes a one-file pattern."""
    if is_file(spark, path):
        return path[:-1] + "[" + path[-1] + "]"
    return path


def read_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The export files under ``path`` as an unbounded stream, in arrival order, conformed by name."""
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return conform_export(reader.parquet(_stream_pattern(spark, path)))


def _write_batch(df: DataFrame, path: str, batch_id: int, partition_cols: list[str]) -> None:
    (
        df.withColumn("batch_id", F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols, "batch_id")
        .parquet(path)
    )


def _stored(spark: SparkSession, path: str) -> DataFrame | None:
    return spark.read.parquet(path) if path_exists(spark, path) else None


def _number_batch(spark: SparkSession, batch: DataFrame, numbers_path: str, batch_id: int) -> DataFrame:
    """Give a micro-batch event ids that continue the numbering of earlier batches, and store its own counts."""
    names = list(keys.EVENT_ID_INPUTS)
    moment = F.timestamp_micros("event_timestamp").cast("date").alias("moment_day")
    counts = batch.where("event_timestamp is not null").groupBy(*names, moment).agg(F.count(F.lit(1)).alias("n"))
    numbered, known = FL.with_ordinal(batch), _stored(spark, numbers_path)
    if known is not None:
        days = [r[0] for r in counts.select("moment_day").distinct().collect()]
        earlier = known.where((F.col("batch_id") < batch_id) & F.col("moment_day").isin(days))
        prior = earlier.groupBy(*[F.col(c).alias(f"_{c}") for c in names]).agg(F.sum("n").alias("_prior"))
        same = [numbered[c].eqNullSafe(prior[f"_{c}"]) for c in names]
        joined = numbered.join(prior, same[0] & same[1] & same[2] & same[3], "left")
        numbered = joined.withColumn("_n", F.col("_n") + F.coalesce("_prior", F.lit(0)))
    _write_batch(counts, numbers_path, batch_id, ["moment_day"])
    return numbered.withColumn("event_id", keys.event_id(F.col("_n"))).select(*batch.columns, "event_id")


def stream_fact_events(
    spark: SparkSession, source: str, warehouse: str, max_files_per_trigger: int | None = None,
    on_stored: Callable[[int], None] | None = None,
):
    """Append every streamed row to the fact (shard mismatches to quarantine); runs until caught up.

    ``on_stored`` is called with the number of each batch once its rows are stored and before
    the stream confirms it.  An exception there stops the stream; the next run stores
    that batch again in place of its first copy and goes on.
    """
    fact_path = f"{warehouse}/{FACT}"
    changes_path = f"{warehouse}/{CHANGES}"
    held_path = f"{warehouse}/{HELD}"

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            own = FL.in_own_shard(batch)
            _write_batch(
                FL.export_rejections(batch.where(~F.coalesce(own, F.lit(False)))), held_path, batch_id, []
            )
            kept = batch.where(own)
            with_ids = _number_batch(spark, kept, f"{warehouse}/{NUMBERS}", batch_id)
            rows = FL.flatten_events(with_ids)
            _write_batch(rows, fact_path, batch_id, ["date_key"])
            rows.write.mode("overwrite").parquet(f"{changes_path}/batch_{batch_id:012d}")
        finally:
            batch.unpersist()
        if on_stored:
            on_stored(batch_id)

    query = (
        read_stream(spark, source, max_files_per_trigger)
        .writeStream.foreachBatch(handle)
        .option("checkpointLocation", f"{warehouse}/_checkpoints/{FACT}")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query


def stored_stream_fact(spark: SparkSession, warehouse: str) -> DataFrame:
    return spark.read.parquet(f"{warehouse}/{FACT}").drop("batch_id")


# ---- daily KPIs -------------------------------------------------------------------


def _daily_rows(stream: DataFrame) -> DataFrame:
    kept = stream.where(FL.in_own_shard(stream))
    return kept.select(
        FL.local_date(F.col("event_date")).alias("date_key"),
        F.col("user_pseudo_id").alias("user_key"),
        param_value(F.col("event_params"), "ga_session_id", "int_value").alias("session_id"),
        F.col("event_name"),
        F.col("ecommerce")["purchase_revenue_in_usd"].alias("revenue"),
    )


def _run_update(df: DataFrame, path: str, checkpoint: str, partition_cols: list[str]):
    def handle(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch, path, batch_id, partition_cols)

    query = (
        df.writeStream.outputMode("update")
        .foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _latest(df: DataFrame, key: list[str], cols: list[str]) -> DataFrame:
    picked = df.groupBy(*key).agg(F.max_by(F.struct(*cols), F.col("batch_id")).alias("_v"))
    return picked.select(*key, *[F.col("_v")[c].alias(c) for c in cols])


def stream_daily_kpis(spark: SparkSession, source: str, warehouse: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the daily counters until caught up and return their current state."""
    rows = _daily_rows(read_stream(spark, source, max_files_per_trigger))
    base = f"{warehouse}/stream_daily"
    counts = rows.groupBy("date_key").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("event_name") == "purchase").alias("purchases"),
        money_sum(F.col("revenue")).alias("revenue"),
    )
    _run_update(counts, f"{base}/counts", f"{base}/_checkpoints/counts", [])
    users = rows.select("date_key", "user_key").dropDuplicates(["date_key", "user_key"]).groupBy("date_key").agg(
        F.count(F.lit(1)).alias("users")
    )
    _run_update(users, f"{base}/users", f"{base}/_checkpoints/users", [])
    first_day = rows.where(F.col("session_id").isNotNull()).groupBy("user_key", "session_id").agg(
        F.min("date_key").alias("date_key")
    )
    _run_update(first_day, f"{base}/session_first_day", f"{base}/_checkpoints/session_first_day", [])
    return daily_kpi_state(spark, warehouse)


def daily_kpi_state(spark: SparkSession, warehouse: str) -> DataFrame:
    base = f"{warehouse}/stream_daily"
    counts = _latest(spark.read.parquet(f"{base}/counts"), ["date_key"], ["events", "purchases", "revenue"])
    users = _latest(spark.read.parquet(f"{base}/users"), ["date_key"], ["users"])
    sessions_path = f"{base}/session_first_day"
    if path_exists(spark, sessions_path):
        first = spark.read.parquet(sessions_path).groupBy("user_key", "session_id").agg(F.min("date_key").alias("date_key"))
        sessions = first.groupBy("date_key").agg(F.count(F.lit(1)).alias("sessions"))
    else:
        sessions = spark.createDataFrame([], T.StructType.fromDDL("date_key date, sessions bigint"))
    out = counts.join(users, "date_key", "full").join(sessions, "date_key", "left")
    return out.select(
        "date_key",
        F.coalesce("events", F.lit(0)).cast("long").alias("events"),
        F.coalesce("users", F.lit(0)).cast("long").alias("users"),
        F.coalesce("sessions", F.lit(0)).cast("long").alias("sessions"),
        F.coalesce("purchases", F.lit(0)).cast("long").alias("purchases"),
        F.col("revenue").cast("double").alias("revenue"),
    )


# ---- sessions ---------------------------------------------------------------------


def stream_sessions(spark: SparkSession, warehouse: str) -> DataFrame:
    """Maintain sessions from the stream of stored fact rows; return the current session table.

    Sessions touched by a batch are computed again from their stored events, so a
    batch that the fact stream repeated after a stop is counted once.
    """
    changes = f"{warehouse}/{CHANGES}"
    schema = spark.read.parquet(f"{changes}/*").schema
    rows = spark.readStream.schema(schema).parquet(f"{changes}/*")
    path = f"{warehouse}/stream_sessions"

    def handle(batch: DataFrame, batch_id: int) -> None:
        touched = batch.where(F.col("session_id").isNotNull()).select(F.col("user_key").alias("_u"), F.col("session_id").alias("_s"))
        fact = stored_stream_fact(batch.sparkSession, warehouse)
        same = fact["user_key"].eqNullSafe(F.col("_u")) & (fact["session_id"] == F.col("_s"))
        events = fact.join(touched.distinct(), same, "left_semi")
        _write_batch(events.groupBy("user_key", "session_id").agg(*D.session_aggregates()), path, batch_id, [])

    query = (
        rows.writeStream.foreachBatch(handle)
        .option("checkpointLocation", f"{warehouse}/_checkpoints/stream_sessions")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return session_state(spark, warehouse)


def session_state(spark: SparkSession, warehouse: str) -> DataFrame:
    versions = spark.read.parquet(f"{warehouse}/stream_sessions")
    cols = [c for c in versions.columns if c not in ("user_key", "session_id", "batch_id")]
    latest = versions.groupBy("user_key", "session_id").agg(F.max_by(F.struct(*cols), F.col("batch_id")).alias("_v"))
    return D.finish_sessions(latest.select("user_key", "session_id", *[F.col("_v")[c].alias(c) for c in cols]))

"""The warehouse folder and the jobs that load it.

Layout under the warehouse root, one Parquet table per folder::

    fact_events/date_key=YYYY-MM-DD/        stored per local day
    fact_event_items/date_key=.../          stored per day, from the same rows
    bridge_event_params/date_key=.../
    bridge_user_properties/date_key=.../
    _days/key_days/date_key=.../            what each day adds to the dimensions, devices and
    _days/user_days/date_key=.../           sessions; the model tables are merged from these
    _days/session_days/date_key=.../
    _days/stray_events/date_key=.../        ids of events whose timestamp lies on another day
    dim_device/ dim_geo/ dim_traffic_source/ dim_app_info/ dim_item/ dim_user/ dim_date/
    fact_sessions/date_key=.../             sessions by their first day
    source_reach/date_key=.../              sketches of the devices that each source reaches a day
    _quarantine/export_rows/shard_date=.../ rows held back by the last load of each shard
    _erased/devices/                        devices that every load leaves out

A window reload (:func:`replace_date_window`) swaps in the window's day
partitions through Spark's dynamic partition overwrite, whose commit replaces
only the days present in the new data, so a failed computation leaves the stored
days untouched.  Days of the window that come back empty are overwritten with an
empty file set.  A crash between the table writes can leave a mixed window until
the job is rerun; rerunning is always safe because the reload is idempotent.
"""

from __future__ import annotations

import datetime as dt
import threading
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.functions.keys import EVENT_ID_INPUTS
from eventide.functions.params import repeats_lifted_key
from eventide.operators import dimensions as D
from eventide.operators.attribution import daily_reach
from eventide.operators import flatten as FL
from eventide.operators.star import ALL_TABLES, Star
from eventide.session import cached, list_children, path_exists, setting, stored
from eventide.sources.export import export_schema, scan_export

DAY_TABLES = ("fact_events", "fact_event_items", "bridge_event_params", "bridge_user_properties")
SUMMARIES = ("_days/key_days", "_days/user_days", "_days/session_days", "_days/stray_events")
MODEL_TABLES = (
    "dim_device", "dim_geo", "dim_traffic_source", "dim_app_info", "dim_item", "dim_user", "dim_date",
    "fact_sessions",
)
QUARANTINE = "_quarantine/export_rows"
REACH = "source_reach"
ERASED = "_erased/devices"

# Rows per output file when a day is written; bounds file size for heavy days.
MAX_RECORDS_PER_FILE = 2_000_000
# A load of at most so many events is written by one task per table, without another shuffle.
ONE_TASK_EVENTS = 20_000
# A load of at most so many events is kept in memory while its tables are written.
SMALL_LOAD_EVENTS = 200_000
# Up to so many repeated id inputs (8 bytes each) are sent to every executor.
MAX_REPEATED = 4_000_000
# Up to so many erased devices are sent to every executor.
MAX_ERASED_SENT = 1_000_000
# Stored tables hold many MD5 keys; this codec halves their hexadecimal text, the default one does not.
COMPRESSION = "zstd"
# Days that one task writes side by side; only a task with more of them sorts its rows.
OPEN_DAYS = 100


class Warehouse:
    """Paths and typed readers of one warehouse folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def exists(self, name: str) -> bool:
        return path_exists(self.spark, self.path(name))

    def read(self, name: str) -> DataFrame:
        schema = table_schema(self.spark, name)
        if not self.exists(name):
            return self.spark.createDataFrame([], schema)
        df = self.spark.read.schema(schema).parquet(self.path(name))
        return df.select(*schema.fieldNames())

    def star(self) -> Star:
        return Star({name: self.read(name) for name in ALL_TABLES})

    def stored_days(self, name: str = "fact_events", column: str = "date_key") -> list[dt.date]:
        out = []
        for child in list_children(self.spark, self.path(name)):
            if child.startswith(f"{column}="):
                out.append(dt.date.fromisoformat(child.split("=", 1)[1]))
        return sorted(out)


# Independent table writes run as concurrent Spark jobs so that small jobs share the executors.
WRITE_THREADS = 8


def run_concurrently(tasks: list) -> None:
    """Run independent Spark actions from a few driver threads; re-raise the first failure."""
    with ThreadPoolExecutor(max_workers=WRITE_THREADS) as pool:
        for future in [pool.submit(task) for task in tasks]:
            future.result()


_schema_cache: dict[str, T.StructType] = {}
_schema_lock = threading.Lock()


def _empty_export(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], export_schema())


def day_tables(raw_with_ids: DataFrame, raw: DataFrame) -> dict[str, DataFrame]:
    """The four per-day tables derived from export rows (``raw_with_ids`` carries event ids)."""
    return {
        "fact_events": FL.flatten_events(raw_with_ids),
        "fact_event_items": FL.flatten_items(raw_with_ids, keep_position=True),
        "bridge_event_params": FL.flatten_params(raw_with_ids),
        "bridge_user_properties": FL.flatten_user_properties(raw),
    }


def day_summaries(fact: DataFrame, items: DataFrame) -> dict[str, DataFrame]:
    """What the days of ``fact`` and ``items`` add to the model tables, and their stray events."""
    found = (D.key_days(fact, items), D.user_days(fact), D.session_days(fact), stray_events(fact))
    return dict(zip(SUMMARIES, found))


def model_tables(spark: SparkSession, days: dict[str, DataFrame], today: dt.date) -> dict[str, DataFrame]:
    """The dimensions, the calendar and the sessions, merged from the summaries of all stored days."""
    keys, users, sessions = (days[name] for name in SUMMARIES[:3])
    return {
        **{name: D.merged_dimension(name, keys) for name in D.KEYED},
        "dim_user": D.merged_users(users),
        "dim_date": D.dim_date(spark, today),
        "fact_sessions": D.merged_sessions(sessions),
    }


def table_schema(spark: SparkSession, name: str) -> T.StructType:
    """Schema of a warehouse table, derived from the operators over an empty export."""
    with _schema_lock:
        if name not in _schema_cache:
            raw = _empty_export(spark)
            ids = FL.with_event_id(raw)
            frames = day_tables(ids, raw)
            frames |= day_summaries(frames["fact_events"], frames["fact_event_items"])
            frames |= model_tables(spark, frames, dt.date(2000, 1, 1))
            for table, df in frames.items():
                _schema_cache[table] = df.schema
            _schema_cache[QUARANTINE] = raw.withColumn("reason", F.lit(None).cast("string")).schema
        return _schema_cache[name]


def _write_days(df: DataFrame, path: str, events: int | None = None, in_place: bool = False) -> None:
    """Replace the days that ``df`` holds; ``events`` is the size of the load, if known.

    ``in_place`` writes the rows where they are read, without gathering those of a day.
    """
    one_task = events is not None and events <= ONE_TASK_EVENTS
    (
        (df if in_place else df.coalesce(1) if one_task else df.hint("rebalance", "date_key"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
        .option("compression", COMPRESSION)
        .partitionBy("date_key")
        .parquet(path)
    )


@contextmanager
def days_side_by_side(spark: SparkSession, days: int) -> Iterator[None]:
    """Let each task write up to ``days`` days at once, so that it need not sort its rows by day first."""
    with setting(spark, "spark.sql.maxConcurrentOutputFileWriters", days):
        yield


def _clear_day(spark: SparkSession, schema: T.StructType, path: str, day: dt.date, column: str = "date_key") -> None:
    """Replace one stored day with an empty file set (the day then holds no rows)."""
    data_fields = [f for f in schema.fields if f.name != column]
    empty = spark.createDataFrame([], T.StructType(data_fields))
    empty.write.mode("overwrite").parquet(f"{path}/{column}={day.isoformat()}")


def _clear_days(wh: Warehouse, name: str, days: set[dt.date], column: str = "date_key") -> None:
    for day in sorted(days & set(wh.stored_days(name, column))):
        _clear_day(wh.spark, table_schema(wh.spark, name), wh.path(name), day, column)


def _utc_day(micros: str) -> Column:
    return F.timestamp_micros(micros).cast("date")


def stray_events(fact: DataFrame) -> DataFrame:
    """Events stored over a day away from the day of their timestamp, by the inputs of their id."""
    away = F.abs(F.datediff(_utc_day("event_timestamp"), "date_key")) > 1
    return fact.where(away).select("date_key", F.col("user_key").alias("user_pseudo_id"), *EVENT_ID_INPUTS[1:], "event_id")


def taken_ids(wh: Warehouse, rows: DataFrame, homes: set[dt.date], days: set[dt.date]) -> DataFrame | None:
    """Ids that events stored on other days than ``days`` share with ``rows``, by the id inputs; None if there are none.

    Events with equal id inputs have one timestamp, so they lie on its day (``homes`` has
    those of ``rows``), on a neighbouring day, or among the stray events: only those are read.
    """
    outside = set(wh.stored_days()) - days
    if not outside:
        return None
    near = {h + dt.timedelta(days=k) for h in homes for k in (-1, 0, 1)} & outside
    names = [*EVENT_ID_INPUTS, "event_id"]
    fact = wh.read("fact_events").where(F.col("date_key").isin(near)).withColumnRenamed("user_key", "user_pseudo_id")
    strays = wh.read(SUMMARIES[3]).where(F.col("date_key").isin(outside))
    others = fact.select(*names).unionByName(strays.select(*names))
    if others.join(rows.select("event_id"), "event_id", "left_semi").isEmpty():
        return None
    same = [others[c].eqNullSafe(rows[c]) for c in EVENT_ID_INPUTS]
    shared = others.join(rows.select(*EVENT_ID_INPUTS), same[0] & same[1] & same[2] & same[3], "left_semi")
    return stored(shared.groupBy(*EVENT_ID_INPUTS).agg(F.collect_set("event_id").alias("ids")), "taken-ids")


def numbered_rows(rows: DataFrame) -> DataFrame:
    """:func:`eventide.operators.flatten.with_ordinal` for many rows, of which few are equal on the id inputs.

    Whole events are wide, so only those that may have an equal are shuffled, in order of
    time, and stored; all others are number 1 and are read from the export again for each table.  What tells them apart is a hash: if two different events share
    one, both are merely numbered the longer way.
    """
    inputs = F.xxhash64(*EVENT_ID_INPUTS).alias("_inputs")
    repeated = stored(rows.groupBy(inputs).count().where("count > 1").select("_inputs"), "repeated-inputs")
    if repeated.count() > MAX_REPEATED:
        return stored(FL.with_ordinal(rows.repartitionByRange("event_timestamp")), "numbered-events")
    hashed, repeated = rows.withColumn("_inputs", inputs), F.broadcast(repeated)
    alike = hashed.join(repeated, "_inputs", "left_semi").drop("_inputs").repartitionByRange("event_timestamp")
    alone = hashed.join(repeated, "_inputs", "left_anti").drop("_inputs").withColumn("_n", F.lit(1))
    return alone.unionByName(stored(FL.with_ordinal(alike), "numbered-events"))


@cache
def _day_counts() -> list[Column]:
    """How many export rows of a day have something to store in each day table or break a rule, and the days of their timestamps."""
    some = lambda c: F.size(c) > 0
    day, session = FL.local_date(F.col("event_date")), F.exists("event_params", lambda p: (p["key"] == "ga_session_id") & p["value"]["int_value"].isNotNull())
    holds = {
        "fact_events": F.lit(True),
        "fact_event_items": some("items.item_id"),
        "bridge_event_params": some("event_params"),
        "bridge_user_properties": some("user_properties.key"),
        SUMMARIES[0]: F.lit(True),
        SUMMARIES[1]: F.col("user_pseudo_id").isNotNull(),
        SUMMARIES[2]: session,
        SUMMARIES[3]: F.abs(F.datediff(_utc_day("event_timestamp"), day)) > 1,
        "repeats": repeats_lifted_key(F.col("event_params")),
    }
    return [F.count_if(condition).alias(name) for name, condition in holds.items()] + [F.collect_set(_utc_day("event_timestamp")).alias("homes")]


def replace_date_window(
    spark: SparkSession, source: str, warehouse: str, start: dt.date, end: dt.date, only: set[dt.date] | None = None
) -> dict[dt.date, int]:
    """Reload the export shards ``start..end`` into the day tables and summaries, replacing those days.

    ``only`` names the days of the window to reload, all of them unless given.

    Rows whose ``event_date`` is not their shard day are quarantined, not stored.
    Window days left without rows disappear.  Event ids avoid those of equal events on
    other days, so loading a range in pieces gives the ids of loading it whole.  Returns
    the stored row count per day of the window (days without rows omitted).

    An event that repeats a lifted parameter fails the load before anything is written.
    Each table is written with dynamic partition overwrite, whose commit swaps
    in only the days present in the new data.  A large load writes its events where it
    reads them and summarises the stored days afterwards, so few whole events are shuffled.
    """
    if start is None or end is None or start > end:
        raise ValueError(f"invalid load window {start}..{end}: start must not be after end")
    wh = Warehouse(spark, warehouse)
    window_days = {start + dt.timedelta(days=i) for i in range((end - start).days + 1)}
    raw = scan_export(spark, source, start, end)
    if only is not None:
        window_days &= only
        raw = raw.where(F.col("shard_date").isin(window_days))
    if wh.exists(ERASED):
        erased = spark.read.parquet(wh.path(ERASED))
        erased = F.broadcast(erased) if erased.count() <= MAX_ERASED_SENT else erased
        raw = raw.join(erased, raw["user_pseudo_id"] == erased["user_key"], "left_anti")
    own = FL.in_own_shard(raw)
    kept = raw.where(own)
    held = FL.export_rejections(raw.where(~F.coalesce(own, F.lit(False)))).withColumn(
        "reason", F.coalesce(F.col("reason"), F.lit("shard_mismatch"))
    )
    per_day = kept.groupBy(FL.local_date(F.col("event_date")).alias("date_key")).agg(*_day_counts()).collect()
    if any(r["repeats"] for r in per_day):  # a lifted parameter must be single
        raise ValueError(f"an event parameter occurs more than once in one event: {sum(r['repeats'] for r in per_day)} events")
    events = sum(r["fact_events"] for r in per_day)
    small = events <= SMALL_LOAD_EVENTS
    numbered = cached(FL.with_ordinal(kept)) if small else numbered_rows(kept)

    def publish(name: str, df: DataFrame, in_place: bool = False) -> None:
        fresh = {r["date_key"] for r in per_day if r[name]}
        if fresh or not wh.exists(name):
            _write_days(df, wh.path(name), events, in_place)
        _clear_days(wh, name, window_days - fresh)

    def quarantine() -> None:
        fresh = {r["shard_date"] for r in held.select("shard_date").distinct().collect()}
        if fresh or not wh.exists(QUARANTINE):
            (
                held.write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("shard_date")
                .parquet(wh.path(QUARANTINE))
            )
        _clear_days(wh, QUARANTINE, window_days - fresh, "shard_date")

    try:
        taken = taken_ids(wh, FL.identified(numbered), {d for r in per_day for d in r["homes"]}, window_days)
        with_ids = FL.identified(numbered, taken)
        frames = day_tables(with_ids, with_ids)
        if small:
            frames |= day_summaries(frames["fact_events"], frames["fact_event_items"])
            run_concurrently([lambda n=n, df=df: publish(n, df) for n, df in frames.items()] + [quarantine])
        else:
            with days_side_by_side(spark, OPEN_DAYS):
                run_concurrently([lambda n=n, df=df: publish(n, df, True) for n, df in frames.items()] + [quarantine])
            loaded = [wh.read(name).where(F.col("date_key").isin(window_days)) for name in DAY_TABLES[:2]]
            run_concurrently([lambda n=n, df=df: publish(n, df) for n, df in day_summaries(*loaded).items()])
    finally:
        numbered.unpersist()
    return {r["date_key"]: r["fact_events"] for r in per_day if r["date_key"] in window_days}


def build_models(spark: SparkSession, warehouse: str, today: dt.date) -> None:
    """Rebuild every dimension, the calendar and the session fact from the summaries of all stored days.

    Events are not read again.  An empty fact is an error.  All tables are computed
    first and replace the stored ones only when every one of them has
    succeeded, so a failing rebuild changes none; an executor lost in between costs a
    second merge of the summaries.  Of the sessions only the days that changed are written.
    """
    wh = Warehouse(spark, warehouse)
    days: dict[str, DataFrame] = {}
    run_concurrently([lambda name=name: days.update({name: wh.read(name)}) for name in SUMMARIES[:3]])
    if days[SUMMARIES[0]].isEmpty():
        raise ValueError("the event fact is empty: load a window before building the models")
    tables = {name: cached(df) for name, df in model_tables(spark, days, today).items()}
    try:
        run_concurrently([df.count for df in tables.values()])
        sessions = tables["fact_sessions"]
        rest = [lambda name=name, df=df: df.write.mode("overwrite").parquet(wh.path(name), compression=COMPRESSION) for name, df in tables.items() if df is not sessions]
        run_concurrently([lambda: publish_sessions(wh, sessions), *rest])
    finally:
        for df in tables.values():
            df.unpersist()


def _day_sums(df: DataFrame) -> dict[dt.date, tuple]:
    """Rows and checksum of every day of a table."""
    sums = df.groupBy("date_key").agg(F.count(F.lit(1)).alias("n"), F.expr(f"bit_xor(xxhash64({', '.join(df.columns)}))").alias("s"))
    return {r["date_key"]: (r["n"], r["s"]) for r in sums.collect()}


def publish_sessions(wh: Warehouse, sessions: DataFrame) -> None:
    """Make ``sessions`` the stored session fact, writing only the days that differ from it."""
    new, old = _day_sums(sessions), _day_sums(wh.read("fact_sessions"))
    changed = [d for d in new if new[d] != old.get(d)]
    if changed or not old:
        _write_days(sessions.where(F.col("date_key").isin(changed)) if old else sessions, wh.path("fact_sessions"))
    _clear_days(wh, "fact_sessions", set(old) - set(new))


def refresh_sessions(spark: SparkSession, warehouse: str) -> None:
    """Bring the stored sessions up to date with the stored days, leaving the other model tables alone."""
    wh = Warehouse(spark, warehouse)
    publish_sessions(wh, stored(D.merged_sessions(wh.read(SUMMARIES[2])), "sessions"))


def table_row_counts(star: Star) -> dict[str, int]:
    return {name: star[name].count() for name in ALL_TABLES}


def refresh_window(
    spark: SparkSession, source: str, warehouse: str, start: dt.date, end: dt.date, today: dt.date
) -> dict[dt.date, int]:
    """Reload a window and rebuild the models: the one path for history and daily loads."""
    days = replace_date_window(spark, source, warehouse, start, end)
    build_models(spark, warehouse, today)
    return days


def stored_fact_summary(spark: SparkSession, warehouse: str) -> DataFrame:
    """The stored event fact read back, with the columns a load reports."""
    return Warehouse(spark, warehouse).read("fact_events").select(*FL.STORED_FACT_SUMMARY)


def store_daily_reach(wh: Warehouse, start: dt.date, end: dt.date) -> DataFrame:
    """Summarise which devices each source reached on the days ``start..end``, and return all stored summaries.

    Run it for the days of a load; reports on any period then merge the stored days.
    """
    reach = stored(daily_reach(wh.star(), start, end), "reach")
    _write_days(reach, wh.path(REACH))
    kept = {r[0] for r in reach.select("date_key").distinct().collect()}
    schema = reach.schema
    for day in wh.stored_days(REACH):
        if start <= day <= end and day not in kept:
            _clear_day(wh.spark, schema, wh.path(REACH), day)
    return wh.spark.read.schema(schema).parquet(wh.path(REACH))

"""Erasing devices that withdrew their consent to analytics, and keeping them out.

Erased devices are listed in the warehouse, and every load leaves them out.  So the
days that still hold such a device are simply loaded again, which leaves every table
as if the device had never been collected, also where rows carry no device key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.quality import table_row_counts
from eventide.operators.star import ALL_TABLES
from eventide.plans.warehouse import ERASED, QUARANTINE, REACH, Warehouse, build_models, replace_date_window, store_daily_reach
from eventide.session import stored

REFUSED = "No"


def withdrawn_devices(fact: DataFrame) -> DataFrame:
    """(user_key) of devices whose latest stated consent is a refusal; of answers at one moment a refusal counts."""
    stated = fact.where("user_key is not null and analytics_storage is not null")
    latest = F.max(F.struct("event_timestamp", (F.col("analytics_storage") == REFUSED).alias("refused")))
    return stated.groupBy("user_key").agg(latest.alias("latest")).where("latest.refused").select("user_key")


def _days_with(rows: DataFrame, user: str, day: str, erased: DataFrame) -> set[dt.date]:
    found = rows.select(F.col(user).alias("user_key"), F.col(day).alias("day")).distinct().join(erased, "user_key", "left_semi")
    return {r[0] for r in found.select("day").distinct().collect()}


def erase_withdrawn_devices(spark: SparkSession, source: str, warehouse: str, today: dt.date) -> int:
    """Erase all rows of withdrawn devices from every table; returns how many days were loaded again.

    The list is written first, so a stopped run is completed by running it again, and a
    finished one finds nothing more to erase.
    """
    wh = Warehouse(spark, warehouse)
    known = spark.read.parquet(wh.path(ERASED)) if wh.exists(ERASED) else None
    new = withdrawn_devices(wh.read("fact_events"))
    new = stored(new.join(known, "user_key", "left_anti") if known is not None else new, "withdrawn")
    if not new.isEmpty():
        new.write.mode("append").parquet(wh.path(ERASED))
    elif known is None:
        return 0
    erased = spark.read.parquet(wh.path(ERASED))
    days = _days_with(wh.read("fact_events"), "user_key", "date_key", erased)
    days |= _days_with(wh.read(QUARANTINE), "user_pseudo_id", "shard_date", erased)
    if days:
        replace_date_window(spark, source, warehouse, min(days), max(days), days)
        if wh.exists(REACH):
            store_daily_reach(wh, min(days), max(days))
    build_models(spark, warehouse, today)
    return len(days)


def erasure_report(spark: SparkSession, source: str, warehouse: str, today: dt.date) -> DataFrame:
    """Erase withdrawn devices and return each table's rows before and after."""
    counts = lambda name: table_row_counts(Warehouse(spark, warehouse).star(), ALL_TABLES).withColumnRenamed("row_count", name)
    before = stored(counts("rows_before"), "row-counts")
    erase_withdrawn_devices(spark, source, warehouse, today)
    return before.join(counts("rows_after"), "table_name")

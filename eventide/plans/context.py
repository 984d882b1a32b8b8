"""Opening an export folder for reporting: the loaded warehouse, its clock and default period.

An export folder holds ``export_events`` (the daily export), ``intraday_events``
(the streaming export of the latest days) and ``refresh_calls`` (the load log),
each as ``<name>.parquet``.  Saved queries load the whole daily export once per
Spark application into a warehouse under the shared scratch folder and reuse it,
the way a report imports the model once and queries it often.

Saved queries run *as of the source's own clock*: the time of the newest event
in its streaming export (or, without one, in its daily export).  A rerun over the
same export therefore reproduces the same report, freshness check and calendar.
"""

from __future__ import annotations

import datetime as dt
import os
import threading
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from eventide.operators.star import Selection, Star, default_selection
from eventide.plans.warehouse import Warehouse, refresh_window
from eventide.session import path_exists, path_signature, scratch_path
from eventide.sources.export import read_export, table_path

PROPERTY_TIME_ZONE = "America/Los_Angeles"

_lock = threading.Lock()
_loaded: dict[tuple, "LoadedSource"] = {}


def export_path(source_dir: str) -> str:
    return table_path(source_dir, "export_events")


def intraday_path(source_dir: str) -> str:
    return table_path(source_dir, "intraday_events")


def calls_path(source_dir: str) -> str:
    return table_path(source_dir, "refresh_calls")


def shard_range(spark: SparkSession, path: str) -> tuple[dt.date | None, dt.date | None]:
    row = read_export(spark, path).agg(F.min("shard_date"), F.max("shard_date")).first()
    return row[0], row[1]


def source_clock(spark: SparkSession, source_dir: str) -> dt.datetime:
    """The newest event time of the source (UTC): the moment the export is "as of"."""
    path = intraday_path(source_dir)
    if not path_exists(spark, path):
        path = export_path(source_dir)
    micros = read_export(spark, path).agg(F.max("event_timestamp")).first()[0]
    if micros is None:
        return dt.datetime.now(dt.timezone.utc)
    return dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=int(micros))


def as_of_date(spark: SparkSession, source_dir: str) -> dt.date:
    """The calendar date of the source clock (UTC)."""
    return source_clock(spark, source_dir).date()


@dataclass
class LoadedSource:
    """A source whose whole daily export is loaded into a warehouse."""

    source_dir: str
    warehouse: Warehouse
    start: dt.date
    end: dt.date
    today: dt.date
    _star: Star | None = None
    _selection: Selection | None = None

    def star(self) -> Star:
        """The stored star; one instance per load, so dimension sizes are measured once."""
        if self._star is None:
            self._star = self.warehouse.star()
        return self._star

    def selection(self) -> Selection:
        """The default report selection (the trailing two weeks), computed once per load."""
        if self._selection is None:
            self._selection = default_selection(self.star())
        return self._selection


def load_source(spark: SparkSession, source_dir: str) -> LoadedSource:
    """Load every shard of the daily export (once per application and input version)."""
    export = export_path(source_dir)
    key = (spark.sparkContext.applicationId, os.path.abspath(source_dir), path_signature(spark, export))
    with _lock:
        hit = _loaded.get(key)
        if hit is not None and hit.warehouse.exists("fact_events"):
            return hit
        start, end = shard_range(spark, export)
        if start is None:
            raise ValueError(f"the export at {export} has no rows")
        today = as_of_date(spark, source_dir)
        root = scratch_path(spark, "warehouse")
        refresh_window(spark, export, root, start, end, today)
        loaded = LoadedSource(source_dir, Warehouse(spark, root), start, end, today)
        _loaded[key] = loaded
        return loaded


def loaded_star(spark: SparkSession, source_dir: str) -> Star:
    return load_source(spark, source_dir).star()


def report_context(spark: SparkSession, source_dir: str) -> tuple[Star, Selection]:
    """The loaded star and its default selection (the trailing two weeks)."""
    loaded = load_source(spark, source_dir)
    return loaded.star(), loaded.selection()

"""Saved streaming jobs over the streaming (intraday) export.

Each job runs its streams until they have caught up with every available file
(``availableNow``) against a fresh warehouse folder, and returns the stored
state; rerunning against the same folder resumes from the checkpoints.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventide.operators.flatten import STORED_FACT_SUMMARY
from eventide.plans.context import intraday_path
from eventide.session import scratch_path
from eventide.streaming import intraday as S


def stream_fact_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Streamed rows appended to the event fact, read back."""
    warehouse = scratch_path(spark, "stream-warehouse")
    S.stream_fact_events(spark, intraday_path(source_dir), warehouse)
    return S.stored_stream_fact(spark, warehouse).select(*STORED_FACT_SUMMARY)


def stream_daily_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Running daily events, devices, sessions, purchases and revenue of the streaming export."""
    warehouse = scratch_path(spark, "stream-kpi-warehouse")
    return S.stream_daily_kpis(spark, intraday_path(source_dir), warehouse)


def stream_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sessions maintained from the streamed fact rows."""
    warehouse = scratch_path(spark, "stream-session-warehouse")
    S.stream_fact_events(spark, intraday_path(source_dir), warehouse)
    return S.stream_sessions(spark, warehouse)

"""Saved queries over the raw export and the model tables.

Raw-level queries (ids, keys, parameters, items, bridges, channel groups, the
lean extract) read the whole daily export.  Model-level queries (dimensions,
sessions, dates and filter values) read the warehouse loaded from it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions import keys as KEYS
from eventide.functions.channels import channel_group
from eventide.operators import flatten as FL
from eventide.operators import star as S
from eventide.plans.context import export_path, load_source, shard_range
from eventide.sources.export import read_export, scan_export as scan


def _raw(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_export(spark, export_path(source_dir))


def scan_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """The first half (days 1-15) of the month holding the newest shard, as stored."""
    _, last = shard_range(spark, export_path(source_dir))
    start = last.replace(day=1)
    end = start + dt.timedelta(days=14)
    rows = scan(spark, export_path(source_dir), start, end)
    return rows.select(
        "shard_date", "event_date", "event_name", "user_pseudo_id", "event_timestamp",
        "event_bundle_sequence_id", "stream_id",
    )


def event_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every export row with its stable event id."""
    with_ids = FL.with_event_id(_raw(spark, source_dir))
    return with_ids.select(
        "shard_date", "event_date", "user_pseudo_id", "event_name", "event_timestamp",
        "event_bundle_sequence_id", "event_id",
    )


def dimension_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """The four hashed keys of export rows and the number of rows carrying each key."""
    raw = _raw(spark, source_dir)
    kinds = F.array(
        F.struct(F.lit("device").alias("key_kind"), KEYS.device_key(F.col("device")).alias("key_value")),
        F.struct(F.lit("geo").alias("key_kind"), KEYS.geo_key(F.col("geo")).alias("key_value")),
        F.struct(F.lit("traffic_source").alias("key_kind"), KEYS.traffic_source_key(F.col("traffic_source")).alias("key_value")),
        F.struct(F.lit("app_info").alias("key_kind"), KEYS.app_info_key(F.col("app_info")).alias("key_value")),
    )
    keyed = raw.select(F.inline(kinds)).where(F.col("key_value").isNotNull())
    return keyed.groupBy("key_kind", "key_value").agg(F.count(F.lit(1)).alias("events"))


def pivot_event_params(spark: SparkSession, source_dir: str) -> DataFrame:
    return FL.pivot_event_params(FL.with_event_id(_raw(spark, source_dir)))


def fact_event_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product lines of every export row, with the event's id, date and time."""
    return FL.flatten_items(FL.with_event_id(_raw(spark, source_dir)))


def bridge_event_params(spark: SparkSession, source_dir: str) -> DataFrame:
    return FL.flatten_params(FL.with_event_id(_raw(spark, source_dir)))


def bridge_user_properties(spark: SparkSession, source_dir: str) -> DataFrame:
    return FL.flatten_user_properties(_raw(spark, source_dir))


def classify_channel(spark: SparkSession, source_dir: str) -> DataFrame:
    """The default channel group of every distinct first-touch (source, medium, campaign)."""
    t = F.col("traffic_source")
    triples = _raw(spark, source_dir).select(
        t["source"].alias("traffic_source"), t["medium"].alias("traffic_medium"), t["name"].alias("traffic_campaign")
    ).distinct()
    return triples.withColumn(
        "channel_group", channel_group(F.col("traffic_source"), F.col("traffic_medium"), F.col("traffic_campaign"))
    )


def lean_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten-column reporting extract of every export row (no event id, so no shuffle)."""
    return FL.lean_events(FL.flatten_events(_raw(spark, source_dir).withColumn("event_id", F.lit(None).cast("string"))))


def _model(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return load_source(spark, source_dir).star()[name]


def dim_device(spark: SparkSession, source_dir: str) -> DataFrame:
    return _model(spark, source_dir, "dim_device")


def dim_geo(spark: SparkSession, source_dir: str) -> DataFrame:
    return _model(spark, source_dir, "dim_geo")


def dim_app_info(spark: SparkSession, source_dir: str) -> DataFrame:
    return _model(spark, source_dir, "dim_app_info")


def dim_traffic_source(spark: SparkSession, source_dir: str) -> DataFrame:
    return _model(spark, source_dir, "dim_traffic_source")


def dim_item(spark: SparkSession, source_dir: str) -> DataFrame:
    return _model(spark, source_dir, "dim_item")


def dim_user(spark: SparkSession, source_dir: str) -> DataFrame:
    return _model(spark, source_dir, "dim_user")


def fact_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    return _model(spark, source_dir, "fact_sessions")


def active_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    return S.active_dates(load_source(spark, source_dir).star())


def trailing_period(spark: SparkSession, source_dir: str) -> DataFrame:
    return S.trailing_period(load_source(spark, source_dir).star())


def dimension_members(spark: SparkSession, source_dir: str) -> DataFrame:
    return S.dimension_members(load_source(spark, source_dir).star())


# Independent DuckDB statements of the same results, over views named after the source tables (used by tests).
DIMENSION_KEYS_SQL = r"""
WITH k AS (
  SELECT md5(concat_ws('|', coalesce(device.category, ''), coalesce(device.mobile_brand_name, ''),
                       coalesce(device.operating_system, ''), coalesce(device.web_info.browser, ''))) AS device,
         md5(concat_ws('|', coalesce(geo.continent, ''), coalesce(geo.country, ''), coalesce(geo.region, ''),
                       coalesce(geo.city, ''))) AS geo,
         md5(concat_ws('|', coalesce(traffic_source.medium, ''), coalesce(traffic_source.name, ''),
                       coalesce(traffic_source.source, ''))) AS traffic_source,
         CASE WHEN app_info.id IS NOT NULL
              THEN md5(concat_ws('|', coalesce(app_info.id, ''), coalesce(app_info.version, ''))) END AS app_info
  FROM export_events
)
SELECT key_kind, key_value, count(*) AS events FROM (
  SELECT 'device' AS key_kind, device AS key_value FROM k
  UNION ALL SELECT 'geo', geo FROM k
  UNION ALL SELECT 'traffic_source', traffic_source FROM k
  UNION ALL SELECT 'app_info', app_info FROM k
) WHERE key_value IS NOT NULL GROUP BY key_kind, key_value
"""

BRIDGE_USER_PROPERTIES_SQL = r"""
SELECT user_pseudo_id AS user_key, strptime(event_date, '%Y%m%d')::DATE AS date_key, p.key AS property_key,
       p.value.string_value AS string_value, p.value.int_value AS int_value, p.value.float_value AS float_value,
       p.value.double_value AS double_value, p.value.set_timestamp_micros AS set_timestamp_micros
FROM (SELECT user_pseudo_id, event_date, unnest(user_properties) AS p FROM export_events)
"""

SCAN_EXPORT_SQL = r"""
WITH b AS (SELECT date_trunc('month', max(shard_date))::DATE AS s FROM export_events)
SELECT shard_date, event_date, event_name, user_pseudo_id, event_timestamp, event_bundle_sequence_id, stream_id
FROM export_events, b WHERE shard_date BETWEEN b.s AND b.s + INTERVAL 14 DAY
"""

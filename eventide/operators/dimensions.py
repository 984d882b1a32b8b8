"""Dimensions of all loaded history, and the session fact.

Every dimension keeps one row per key with the attributes of the key's latest
event.  "Latest" is the greatest ``(event_timestamp, event_id)``, NULL
timestamps lowest, computed with ``max_by`` over a struct: it aggregates
partially on the map side, so only one row per key and task is shuffled, also for a
key that carries a third of all events.  Spark sorts each task's rows by key for it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.channels import ChannelRules, channel_group
from eventide.functions.measures import money_sum

DEVICE_ATTRS = (
    "device_category", "mobile_brand_name", "mobile_model_name", "mobile_marketing_name",
    "operating_system", "operating_system_version", "language", "is_limited_ad_tracking",
    "browser", "browser_version",
)
GEO_ATTRS = ("continent", "sub_continent", "country", "region", "city", "metro")
APP_ATTRS = ("app_id", "app_version", "install_store", "firebase_app_id", "install_source")
TRAFFIC_ATTRS = ("traffic_medium", "traffic_campaign", "traffic_source")
ITEM_ATTRS = (
    "item_name", "item_brand", "item_variant", "item_category", "item_category2",
    "item_category3", "item_category4", "item_category5",
)

DIM_DATE_START = dt.date(2020, 1, 1)


def latest_order() -> Column:
    """Ordering value of "latest": timestamp, then event id (greatest wins, NULL lowest)."""
    return F.struct(F.col("event_timestamp"), F.col("event_id"))


def first_order() -> Column:
    """Ordering value of "first": least timestamp, then least event id; NULL timestamps last."""
    return F.struct(F.col("event_timestamp").isNull(), F.col("event_timestamp"), F.col("event_id"))


def latest_per_key(df: DataFrame, key: str, attrs: tuple[str, ...], order: Column | None = None) -> DataFrame:
    """One row per key with ``attrs`` taken from the key's latest row (NULLs in that row kept)."""
    order = latest_order() if order is None else order
    picked = df.groupBy(key).agg(F.max_by(F.struct(*[F.col(a) for a in attrs]), order).alias("_latest"))
    return picked.select(key, *[F.col("_latest")[a].alias(a) for a in attrs])


def dim_device(fact: DataFrame) -> DataFrame:
    return latest_per_key(fact.where(F.col("device_key").isNotNull()), "device_key", DEVICE_ATTRS)


def dim_geo(fact: DataFrame) -> DataFrame:
    return latest_per_key(fact.where(F.col("geo_key").isNotNull()), "geo_key", GEO_ATTRS)


def dim_app_info(fact: DataFrame) -> DataFrame:
    """App builds; web-only history gives an empty table."""
    return latest_per_key(fact.where(F.col("app_info_key").isNotNull()), "app_info_key", APP_ATTRS)


def dim_traffic_source(fact: DataFrame, rules: ChannelRules = ChannelRules()) -> DataFrame:
    """First-touch sources: latest attributes per key, then the channel group of that row.

    Values that hash alike (NULL and ``''``, or values holding ``|``) still give
    one row.  Classification runs on the dimension, never on events.
    """
    latest = latest_per_key(fact, "traffic_source_key", TRAFFIC_ATTRS)
    return latest.withColumn(
        "first_user_default_channel_group",
        channel_group(F.col("traffic_source"), F.col("traffic_medium"), F.col("traffic_campaign"), rules),
    )


def dim_item(items: DataFrame) -> DataFrame:
    """Products: the latest line per item id (timestamp, event id, then position in the list)."""
    order = F.struct(F.col("event_timestamp"), F.col("event_id"), F.col("item_position"))
    latest = latest_per_key(items.where(F.col("item_id").isNotNull()), "item_id", ITEM_ATTRS, order)
    return latest.withColumnRenamed("item_id", "item_key").select("item_key", *ITEM_ATTRS)


def dim_user(fact: DataFrame) -> DataFrame:
    """Devices (pseudo ids): signed-in id, first touch, first and last day, latest lifetime value."""
    order = latest_order()
    grouped = fact.where(F.col("user_key").isNotNull()).groupBy("user_key").agg(
        F.max_by(F.col("user_id"), F.when(F.col("user_id").isNotNull(), order)).alias("user_id"),
        F.min("user_first_touch_timestamp").alias("_first_touch"),
        F.min("date_key").alias("first_seen_date"),
        F.max("date_key").alias("last_seen_date"),
        F.max_by(F.struct("user_ltv_revenue", "user_ltv_currency"), order).alias("_ltv"),
    )
    return grouped.select(
        "user_key",
        "user_id",
        F.timestamp_micros(F.col("_first_touch")).alias("first_touch_timestamp"),
        "first_seen_date",
        "last_seen_date",
        F.col("_ltv")["user_ltv_revenue"].alias("user_ltv_revenue"),
        F.col("_ltv")["user_ltv_currency"].alias("user_ltv_currency"),
    )


def dim_date(spark: SparkSession, today: dt.date) -> DataFrame:
    """Calendar from 2020-01-01 to 31 December of the year after ``today``."""
    end = dt.date(today.year + 1, 12, 31)
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(DIM_DATE_START), F.lit(end), F.expr("interval 1 day"))).alias("date_key")
    )
    d = F.col("date_key")
    return days.select(
        d,
        F.year(d).cast("long").alias("year"),
        F.quarter(d).cast("long").alias("quarter"),
        F.month(d).cast("long").alias("month"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.dayofmonth(d).cast("long").alias("day"),
        F.date_format(d, "EEEE").alias("day_name"),
        F.dayofweek(d).isin(1, 7).alias("is_weekend"),
    )


SESSION_COLUMNS = (
    "user_key", "session_id", "date_key", "session_start_ts", "session_end_ts",
    "session_duration_seconds", "event_count", "has_purchase", "session_revenue_usd",
    "is_engaged", "entrance_page", "device_key", "geo_key", "traffic_source_key",
)


def session_aggregates() -> list[Column]:
    """Aggregates of one session's events (all partial-aggregation friendly)."""
    engaged = F.when(F.col("session_engaged").isNotNull(), F.col("session_engaged") == F.lit("1"))
    return [
        F.min("date_key").alias("date_key"),
        F.min("event_timestamp").alias("session_start_ts"),
        F.max("event_timestamp").alias("session_end_ts"),
        F.count(F.lit(1)).alias("event_count"),
        F.max(F.col("event_name") == F.lit("purchase")).alias("has_purchase"),
        money_sum(F.col("purchase_revenue_in_usd")).alias("_revenue"),
        F.max(engaged).alias("is_engaged"),
        F.min_by(
            F.struct(
                F.col("page_location").alias("entrance_page"), "device_key", "geo_key", "traffic_source_key"
            ),
            first_order(),
        ).alias("_first"),
    ]


def finish_sessions(grouped: DataFrame) -> DataFrame:
    return grouped.select(
        "user_key",
        "session_id",
        "date_key",
        "session_start_ts",
        "session_end_ts",
        F.expr("(session_end_ts - session_start_ts) div 1000000").alias("session_duration_seconds"),
        "event_count",
        F.coalesce(F.col("has_purchase"), F.lit(False)).alias("has_purchase"),
        F.col("_revenue").cast("double").alias("session_revenue_usd"),
        "is_engaged",
        F.col("_first")["entrance_page"].alias("entrance_page"),
        F.col("_first")["device_key"].alias("device_key"),
        F.col("_first")["geo_key"].alias("geo_key"),
        F.col("_first")["traffic_source_key"].alias("traffic_source_key"),
    )


def fact_sessions(fact: DataFrame) -> DataFrame:
    """Sessions: events with a session id grouped by device and session id.

    The id and the engagement flag come from the collector, so no gap rule is
    applied here.  A NULL device is a valid group value.  A session across
    midnight counts on its first day; revenue and engagement stay NULL when all
    their inputs are.
    """
    grouped = fact.where(F.col("session_id").isNotNull()).groupBy("user_key", "session_id").agg(
        *session_aggregates()
    )
    return finish_sessions(grouped)


# ---- daily summaries ---------------------------------------------------------------
#
# A load summarises each of its days per key, device and session.  The model tables are
# merged from these summaries, so a reload reads only its own days of events.

KEYED = {
    "dim_device": ("device_key", DEVICE_ATTRS),
    "dim_geo": ("geo_key", GEO_ATTRS),
    "dim_traffic_source": ("traffic_source_key", TRAFFIC_ATTRS),
    "dim_app_info": ("app_info_key", APP_ATTRS),
    "dim_item": ("item_key", ITEM_ATTRS),
}


def _keyed(table: str, key: str | None = None) -> Column:
    name, attrs = KEYED[table]
    return F.struct(F.lit(table).alias("table"), F.col(key or name).alias("key"), F.array(*attrs).alias("attributes"))


def key_days(fact: DataFrame, items: DataFrame) -> DataFrame:
    """Per day and dimension key: the attributes of the key's latest event or product line, and when that was."""
    parts = F.explode(F.array(*[_keyed(table) for table in KEYED if table != "dim_item"])).alias("k")
    seen = fact.select("date_key", parts, F.struct("event_timestamp", "event_id", F.lit(0).alias("item_position")).alias("at"))
    lines = items.select("date_key", _keyed("dim_item", "item_id").alias("k"), F.struct("event_timestamp", "event_id", "item_position").alias("at"))
    rows = seen.unionByName(lines).where("k.key is not null").groupBy("date_key", "k.table", "k.key")
    return rows.agg(F.max("at").alias("at"), F.max_by("k.attributes", "at").alias("attributes"))


def user_days(fact: DataFrame) -> DataFrame:
    """Per day and device: signed-in id, first touch and lifetime value, each with the event it comes from."""
    order, known = latest_order(), F.col("user_id").isNotNull()
    return fact.where("user_key is not null").groupBy("date_key", "user_key").agg(
        F.max_by("user_id", F.when(known, order)).alias("user_id"),
        F.max(F.when(known, order)).alias("user_id_at"),
        F.min("user_first_touch_timestamp").alias("first_touch"),
        F.max_by(F.struct("user_ltv_revenue", "user_ltv_currency"), order).alias("ltv"),
        F.max(order).alias("ltv_at"),
    )


def session_days(fact: DataFrame) -> DataFrame:
    """Per day, device and session: the session's aggregates over the events of that day."""
    grouped = fact.where("session_id is not null").groupBy("date_key", "user_key", "session_id")
    return grouped.agg(*session_aggregates()[1:], F.min(first_order()).alias("_first_at"))


def merged_dimension(table: str, days: DataFrame, rules: ChannelRules = ChannelRules()) -> DataFrame:
    """A keyed dimension from :func:`key_days`: the attributes of each key's latest day and event."""
    key, attrs = KEYED[table]
    latest = days.where(F.col("table") == table).groupBy(F.col("key").alias(key)).agg(F.max_by("attributes", "at").alias("a"))
    out = latest.select(key, *[F.col("a")[k].alias(name) for k, name in enumerate(attrs)])
    if table != "dim_traffic_source":
        return out
    group = channel_group(F.col("traffic_source"), F.col("traffic_medium"), F.col("traffic_campaign"), rules)
    return out.withColumn("first_user_default_channel_group", group)


def merged_users(days: DataFrame) -> DataFrame:
    """``dim_user`` from :func:`user_days`."""
    merged = days.groupBy("user_key").agg(
        F.max_by("user_id", "user_id_at").alias("user_id"),
        F.timestamp_micros(F.min("first_touch")).alias("first_touch_timestamp"),
        F.min("date_key").alias("first_seen_date"),
        F.max("date_key").alias("last_seen_date"),
        F.max_by("ltv", "ltv_at").alias("ltv"),
    )
    return merged.select("user_key", "user_id", "first_touch_timestamp", "first_seen_date", "last_seen_date", "ltv.*")


def merged_sessions(days: DataFrame) -> DataFrame:
    """``fact_sessions`` from :func:`session_days`."""
    merged = days.groupBy("user_key", "session_id").agg(
        F.min("date_key").alias("date_key"),
        F.min("session_start_ts").alias("session_start_ts"),
        F.max("session_end_ts").alias("session_end_ts"),
        F.sum("event_count").alias("event_count"),
        F.max("has_purchase").alias("has_purchase"),
        F.sum("_revenue").alias("_revenue"),
        F.max("is_engaged").alias("is_engaged"),
        F.min_by("_first", "_first_at").alias("_first"),
    )
    return finish_sessions(merged)

"""Flattening the nested export into the fact, item, parameter and property grains.

``with_event_id`` numbers rows that agree on user, event name, timestamp and
upload batch.  Groups are tiny (true duplicates), so hashing on the four columns
spreads even a device that sends a large share of all rows.  Everything else here is
a per-row projection or an ``explode`` and runs inside one stage.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions import keys
from eventide.functions.params import LIFTED_PARAMS, param_value, repeats_lifted_key

# Columns that break ties between rows equal on the id inputs, params and items.
# Rows still tied after these are interchangeable for the id.
_TIEBREAK = ("shard_date", "event_date")

FACT_EVENT_COLUMNS = (
    "event_id", "date_key", "event_timestamp", "event_name", "event_previous_timestamp",
    "event_value_in_usd", "event_bundle_sequence_id", "event_server_timestamp_offset", "user_id",
    "user_key", "user_first_touch_timestamp", "user_ltv_revenue", "user_ltv_currency",
    "analytics_storage", "ads_storage", "uses_transient_token", "device_key", "geo_key",
    "traffic_source_key", "app_info_key", "device_category", "mobile_brand_name",
    "mobile_model_name", "mobile_marketing_name", "operating_system", "operating_system_version",
    "language", "is_limited_ad_tracking", "browser", "browser_version", "continent",
    "sub_continent", "country", "region", "city", "metro", "app_id", "app_version",
    "install_store", "firebase_app_id", "install_source", "traffic_medium", "traffic_campaign",
    "traffic_source", "stream_id", "platform", "hostname", "total_item_quantity",
    "purchase_revenue_in_usd", "purchase_revenue", "refund_value_in_usd", "refund_value",
    "shipping_value_in_usd", "shipping_value", "tax_value_in_usd", "tax_value", "unique_items",
    "transaction_id", "page_location", "page_title", "page_referrer", "session_id",
    "session_number", "engagement_time_msec", "is_entrance", "session_engaged",
)

ITEM_FIELDS = (
    "item_id", "item_name", "item_brand", "item_variant", "item_category", "item_category2",
    "item_category3", "item_category4", "item_category5", "price_in_usd", "price", "quantity",
    "item_revenue_in_usd", "item_revenue", "item_refund_in_usd", "item_refund", "coupon",
    "affiliation", "location_id", "item_list_id", "item_list_name", "item_list_index",
    "promotion_id", "promotion_name", "creative_name", "creative_slot",
)

FACT_ITEM_COLUMNS = ("event_id", "date_key", "event_timestamp") + ITEM_FIELDS

PARAM_COLUMNS = ("event_id", "date_key", "param_key", "string_value", "int_value", "float_value", "double_value")

USER_PROPERTY_COLUMNS = (
    "user_key", "date_key", "property_key", "string_value", "int_value", "float_value",
    "double_value", "set_timestamp_micros",
)

LEAN_COLUMNS = (
    "date_key", "event_name", "user_key", "device_key", "geo_key", "traffic_source_key",
    "purchase_revenue_in_usd", "transaction_id", "engagement_time_msec", "session_number",
)

# The columns a refresh returns from the stored fact.
STORED_FACT_SUMMARY = (
    "event_id", "date_key", "event_name", "user_key", "event_timestamp", "session_id",
    "traffic_source_key", "purchase_revenue_in_usd",
)


def local_date(event_date: Column) -> Column:
    """The event's local date parsed from ``yyyyMMdd``; NULL when it is not a valid date."""
    return F.try_to_date(event_date, "yyyyMMdd")


def in_own_shard(raw: DataFrame) -> Column:
    """True for rows whose ``event_date`` is their shard day; other rows are held back."""
    return F.col("event_date") == F.date_format(F.col("shard_date"), "yyyyMMdd")


def with_ordinal(raw: DataFrame) -> DataFrame:
    """Number the rows equal on the id inputs (NULLs equal) 1..n, in order of parameters, items, shard and local date."""
    order = [F.col("event_params"), F.col("items")] + [F.col(c) for c in _TIEBREAK]
    return raw.withColumn("_n", F.row_number().over(Window.partitionBy(*keys.EVENT_ID_INPUTS).orderBy(*order)))


def with_event_id(raw: DataFrame, taken: DataFrame | None = None) -> DataFrame:
    """Add ``event_id``: a stable id that keeps repeated rows apart.

    The id is the MD5 of the id inputs and the row's ordinal among the rows equal on
    them.  The set of ids does not depend on row order or partitioning.  ``taken`` lists ids
    that equal rows stored elsewhere already have (the id inputs and an array ``ids``); the
    rows here get the least free ordinals.
    """
    return identified(with_ordinal(raw), taken)


def identified(numbered: DataFrame, taken: DataFrame | None = None) -> DataFrame:
    """:func:`with_event_id` for rows that already carry their ordinal ``_n``."""
    if taken is None:
        return numbered.withColumn("event_id", keys.event_id(F.col("_n"))).drop("_n")
    others = taken.select(*[F.col(c).alias(f"_{c}") for c in keys.EVENT_ID_INPUTS], F.col("ids").alias("_ids"))
    same = [numbered[c].eqNullSafe(others[f"_{c}"]) for c in keys.EVENT_ID_INPUTS]
    joined = numbered.join(others, same[0] & same[1] & same[2] & same[3], "left")
    ordinals = F.sequence(F.lit(1), F.size("_ids") + F.col("_n"))
    free = F.filter(F.transform(ordinals, keys.event_id), lambda e: ~F.array_contains(F.col("_ids"), e))
    chosen = F.when(F.col("_ids").isNull(), keys.event_id(F.col("_n"))).otherwise(F.get(free, F.col("_n") - 1))
    return joined.withColumn("event_id", chosen).select(*[c for c in numbered.columns if c != "_n"], "event_id")


@cache
def _fact_projection() -> list[Column]:
    """The fact's columns; they do not depend on the rows, and building them takes longer than a small load."""
    d, g, a, t, e = F.col("device"), F.col("geo"), F.col("app_info"), F.col("traffic_source"), F.col("ecommerce")
    params = F.col("event_params")
    lifted = {name: param_value(params, key, slot).alias(name) for name, key, slot in LIFTED_PARAMS}
    projection = {
        "event_id": F.col("event_id"),
        "date_key": local_date(F.col("event_date")),
        "event_timestamp": F.col("event_timestamp"),
        "event_name": F.col("event_name"),
        "event_previous_timestamp": F.col("event_previous_timestamp"),
        "event_value_in_usd": F.col("event_value_in_usd"),
        "event_bundle_sequence_id": F.col("event_bundle_sequence_id"),
        "event_server_timestamp_offset": F.col("event_server_timestamp_offset"),
        "user_id": F.col("user_id"),
        "user_key": F.col("user_pseudo_id"),
        "user_first_touch_timestamp": F.col("user_first_touch_timestamp"),
        "user_ltv_revenue": F.col("user_ltv")["revenue"],
        "user_ltv_currency": F.col("user_ltv")["currency"],
        "analytics_storage": F.col("privacy_info")["analytics_storage"],
        "ads_storage": F.col("privacy_info")["ads_storage"],
        "uses_transient_token": F.col("privacy_info")["uses_transient_token"],
        "device_key": keys.device_key(d),
        "geo_key": keys.geo_key(g),
        "traffic_source_key": keys.traffic_source_key(t),
        "app_info_key": keys.app_info_key(a),
        "device_category": d["category"],
        "mobile_brand_name": d["mobile_brand_name"],
        "mobile_model_name": d["mobile_model_name"],
        "mobile_marketing_name": d["mobile_marketing_name"],
        "operating_system": d["operating_system"],
        "operating_system_version": d["operating_system_version"],
        "language": d["language"],
        "is_limited_ad_tracking": d["is_limited_ad_tracking"],
        "browser": d["web_info"]["browser"],
        "browser_version": d["web_info"]["browser_version"],
        "continent": g["continent"],
        "sub_continent": g["sub_continent"],
        "country": g["country"],
        "region": g["region"],
        "city": g["city"],
        "metro": g["metro"],
        "app_id": a["id"],
        "app_version": a["version"],
        "install_store": a["install_store"],
        "firebase_app_id": a["firebase_app_id"],
        "install_source": a["install_source"],
        "traffic_medium": t["medium"],
        "traffic_campaign": t["name"],
        "traffic_source": t["source"],
        "stream_id": F.col("stream_id"),
        "platform": F.col("platform"),
        "hostname": F.col("event_dimensions")["hostname"],
        "total_item_quantity": e["total_item_quantity"],
        "purchase_revenue_in_usd": e["purchase_revenue_in_usd"],
        "purchase_revenue": e["purchase_revenue"],
        "refund_value_in_usd": e["refund_value_in_usd"],
        "refund_value": e["refund_value"],
        "shipping_value_in_usd": e["shipping_value_in_usd"],
        "shipping_value": e["shipping_value"],
        "tax_value_in_usd": e["tax_value_in_usd"],
        "tax_value": e["tax_value"],
        "unique_items": e["unique_items"],
        "transaction_id": e["transaction_id"],
    }
    out = []
    for name in FACT_EVENT_COLUMNS:
        out.append(lifted[name] if name in lifted else projection[name].alias(name))
    return out


def flatten_events(with_ids: DataFrame) -> DataFrame:
    """One 66-column fact row per export row that already carries ``event_id``."""
    return with_ids.select(*_fact_projection())


def pivot_event_params(with_ids: DataFrame) -> DataFrame:
    """The eight lifted parameters of each row as typed columns, beside ``event_id``."""
    params = F.col("event_params")
    return with_ids.select(
        "event_id", *[param_value(params, key, slot).alias(name) for name, key, slot in LIFTED_PARAMS]
    )


def flatten_items(with_ids: DataFrame, keep_position: bool = False) -> DataFrame:
    """One row per product line; events with NULL or empty ``items`` give none."""
    exploded = with_ids.select(
        "event_id",
        local_date(F.col("event_date")).alias("date_key"),
        "event_timestamp",
        F.posexplode("items").alias("item_position", "item"),
    )
    cols = [F.col("event_id"), F.col("date_key"), F.col("event_timestamp")]
    cols += [F.col("item")[f].alias(f) for f in ITEM_FIELDS]
    if keep_position:
        cols.append(F.col("item_position"))
    return exploded.select(*cols)


def flatten_params(with_ids: DataFrame) -> DataFrame:
    """One row per element of ``event_params``, repeated and custom keys included."""
    exploded = with_ids.select(
        "event_id", local_date(F.col("event_date")).alias("date_key"), F.explode("event_params").alias("p")
    )
    return exploded.select(
        "event_id",
        "date_key",
        F.col("p")["key"].alias("param_key"),
        F.col("p")["value"]["string_value"].alias("string_value"),
        F.col("p")["value"]["int_value"].alias("int_value"),
        F.col("p")["value"]["float_value"].alias("float_value"),
        F.col("p")["value"]["double_value"].alias("double_value"),
    )


def flatten_user_properties(raw: DataFrame) -> DataFrame:
    """One row per user property per event; no event id and no deduplication."""
    exploded = raw.select(
        F.col("user_pseudo_id").alias("user_key"),
        local_date(F.col("event_date")).alias("date_key"),
        F.explode("user_properties").alias("p"),
    )
    v = F.col("p")["value"]
    return exploded.select(
        "user_key",
        "date_key",
        F.col("p")["key"].alias("property_key"),
        v["string_value"].alias("string_value"),
        v["int_value"].alias("int_value"),
        v["float_value"].alias("float_value"),
        v["double_value"].alias("double_value"),
        v["set_timestamp_micros"].alias("set_timestamp_micros"),
    )


def lean_events(fact: DataFrame) -> DataFrame:
    """The ten-column reporting extract of the event fact."""
    return fact.select(*LEAN_COLUMNS)


def export_rejections(raw: DataFrame) -> DataFrame:
    """Add ``reason``: the first validation rule a raw row fails, NULL when it passes.

    Rules, in order: no timestamp, an ``event_date`` that is not a valid
    ``yyyyMMdd`` date, an ``event_date`` other than the shard day, and a lifted
    parameter key repeated within the event.
    """
    valid_date = F.col("event_date").rlike(r"^[0-9]{8}\z") & local_date(F.col("event_date")).isNotNull()
    reason = (
        F.when(F.col("event_timestamp").isNull(), F.lit("no_timestamp"))
        .when(~F.coalesce(valid_date, F.lit(False)), F.lit("bad_date"))
        .when(~F.coalesce(in_own_shard(raw), F.lit(False)), F.lit("shard_mismatch"))
        .when(repeats_lifted_key(F.col("event_params")), F.lit("repeated_param"))
    )
    return raw.withColumn("reason", reason)

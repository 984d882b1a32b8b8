"""Builders of small export rows for tests (all values are made up for the tests)."""

from __future__ import annotations

import datetime as dt

from eventide.operators import flatten as FL
from eventide.operators.star import Star
from eventide.plans.warehouse import day_summaries, day_tables, model_tables
from eventide.sources.export import export_schema

FIELDS = (
    "shard_date", "event_date", "event_timestamp", "event_name", "event_params", "event_previous_timestamp",
    "event_value_in_usd", "event_bundle_sequence_id", "event_server_timestamp_offset", "user_id",
    "user_pseudo_id", "privacy_info", "user_properties", "user_first_touch_timestamp", "user_ltv", "device",
    "geo", "app_info", "traffic_source", "stream_id", "platform", "event_dimensions", "ecommerce", "items",
)

LA = dt.timezone(dt.timedelta(hours=-8))


def micros(day: dt.date, hh: int, mm: int = 0, ss: float = 0.0) -> int:
    moment = dt.datetime(day.year, day.month, day.day, hh, mm, tzinfo=LA) + dt.timedelta(seconds=ss)
    return int(moment.timestamp() * 1_000_000)


def param(key, string=None, integer=None):
    return {"key": key, "value": {"string_value": string, "int_value": integer, "float_value": None, "double_value": None}}


def item(item_id, name="thing", price=10.0, quantity=1, revenue=None):
    fields = {f: None for f in [
        "item_id", "item_name", "item_brand", "item_variant", "item_category", "item_category2",
        "item_category3", "item_category4", "item_category5", "price_in_usd", "price", "quantity",
        "item_revenue_in_usd", "item_revenue", "item_refund_in_usd", "item_refund", "coupon", "affiliation",
        "location_id", "item_list_id", "item_list_name", "item_list_index", "promotion_id", "promotion_name",
        "creative_name", "creative_slot"]}
    fields.update(item_id=item_id, item_name=name, price_in_usd=price, price=price, quantity=quantity,
                  item_revenue_in_usd=revenue, item_revenue=revenue)
    return fields


def event(day: dt.date, ts: int | None, name: str, user="u1", session=None, page=None, engaged=None,
          params=None, items=None, revenue=None, source=("google", "organic", "(organic)"), shard=None,
          user_id=None, category="mobile", country="Narnia", bundle=1, transaction=None, platform="WEB",
          app_id=None, ltv=None, properties=None):
    p = list(params or [])
    if session is not None:
        p.append(param("ga_session_id", integer=session))
    if page is not None:
        p.append(param("page_location", string=page))
    if engaged is not None:
        p.append(param("session_engaged", string=engaged))
    row = {f: None for f in FIELDS}
    row.update(
        shard_date=shard or day,
        event_date=day.strftime("%Y%m%d"),
        event_timestamp=ts,
        event_name=name,
        event_params=p,
        event_bundle_sequence_id=bundle,
        user_id=user_id,
        user_pseudo_id=user,
        user_properties=properties or [],
        user_ltv=ltv,
        device={"category": category, "mobile_brand_name": None, "mobile_model_name": None,
                "mobile_marketing_name": None, "operating_system": "os", "operating_system_version": None,
                "language": "en", "is_limited_ad_tracking": "No", "web_info": {"browser": "b", "browser_version": "1"}},
        geo={"continent": "Europe", "sub_continent": None, "country": country, "region": None, "city": None, "metro": None},
        app_info=({"id": app_id, "version": "1.0", "install_store": None, "firebase_app_id": None,
                   "install_source": None} if app_id else None),
        traffic_source=({"source": source[0], "medium": source[1], "name": source[2]} if source else None),
        stream_id="1",
        platform=platform,
        ecommerce=({"total_item_quantity": None, "purchase_revenue_in_usd": revenue, "purchase_revenue": revenue,
                    "refund_value_in_usd": None, "refund_value": None, "shipping_value_in_usd": None,
                    "shipping_value": None, "tax_value_in_usd": None, "tax_value": None, "unique_items": None,
                    "transaction_id": transaction} if revenue is not None or transaction is not None else None),
        items=items,
    )
    return row


def frame(spark, rows):
    return spark.createDataFrame(rows, export_schema())


def write_export(spark, rows, folder: str) -> str:
    path = f"{folder}/export_events.parquet"
    frame(spark, rows).coalesce(1).write.mode("overwrite").parquet(path)
    return path


def small_star(spark, rows, today=dt.date(2025, 12, 1)):
    """The star of some export rows, without writing a warehouse."""
    ids = FL.with_event_id(frame(spark, rows))
    tables = day_tables(ids, ids)
    tables |= model_tables(spark, day_summaries(tables["fact_events"], tables["fact_event_items"]), today)
    return Star({name: table.cache() for name, table in tables.items()})

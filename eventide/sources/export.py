"""Readers for the raw event export and the load-call log.

The export is one nested row per collected event, stored by shard day
(``shard_date``).  Newer export versions add fields and some producers write the
storage flags, ``stream_id`` and ``item_list_index`` as integers, so every read
goes through :func:`conform_export`: fields are picked by name into the
canonical shape below, extra fields are ignored, missing ones become NULL and
the four loosely typed fields are cast to strings.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from functools import lru_cache, reduce

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.session import is_file, list_children

PARAM_VALUE_DDL = "struct<string_value:string,int_value:bigint,float_value:double,double_value:double>"
PROPERTY_VALUE_DDL = (
    "struct<string_value:string,int_value:bigint,float_value:double,double_value:double,"
    "set_timestamp_micros:bigint>"
)
ITEM_DDL = (
    "struct<item_id:string,item_name:string,item_brand:string,item_variant:string,"
    "item_category:string,item_category2:string,item_category3:string,item_category4:string,"
    "item_category5:string,price_in_usd:double,price:double,quantity:bigint,"
    "item_revenue_in_usd:double,item_revenue:double,item_refund_in_usd:double,item_refund:double,"
    "coupon:string,affiliation:string,location_id:string,item_list_id:string,item_list_name:string,"
    "item_list_index:string,promotion_id:string,promotion_name:string,creative_name:string,"
    "creative_slot:string>"
)

EXPORT_DDL = ", ".join(
    [
        "shard_date date",
        "event_date string",
        "event_timestamp bigint",
        "event_name string",
        f"event_params array<struct<key:string,value:{PARAM_VALUE_DDL}>>",
        "event_previous_timestamp bigint",
        "event_value_in_usd double",
        "event_bundle_sequence_id bigint",
        "event_server_timestamp_offset bigint",
        "user_id string",
        "user_pseudo_id string",
        "privacy_info struct<analytics_storage:string,ads_storage:string,uses_transient_token:string>",
        f"user_properties array<struct<key:string,value:{PROPERTY_VALUE_DDL}>>",
        "user_first_touch_timestamp bigint",
        "user_ltv struct<revenue:double,currency:string>",
        "device struct<category:string,mobile_brand_name:string,mobile_model_name:string,"
        "mobile_marketing_name:string,operating_system:string,operating_system_version:string,"
        "language:string,is_limited_ad_tracking:string,web_info:struct<browser:string,browser_version:string>>",
        "geo struct<continent:string,sub_continent:string,country:string,region:string,city:string,metro:string>",
        "app_info struct<id:string,version:string,install_store:string,firebase_app_id:string,install_source:string>",
        "traffic_source struct<name:string,medium:string,source:string>",
        "stream_id string",
        "platform string",
        "event_dimensions struct<hostname:string>",
        "ecommerce struct<total_item_quantity:bigint,purchase_revenue_in_usd:double,purchase_revenue:double,"
        "refund_value_in_usd:double,refund_value:double,shipping_value_in_usd:double,shipping_value:double,"
        "tax_value_in_usd:double,tax_value:double,unique_items:bigint,transaction_id:string>",
        f"items array<{ITEM_DDL}>",
    ]
)

REFRESH_CALLS_DDL = (
    "call_id bigint, requested_at timestamp, kind string, time_zone string, lookback_days int, "
    "start_date date, end_date date, chunk_days int"
)


@lru_cache(maxsize=None)
def schema_of(ddl: str) -> T.StructType:
    """Parse a DDL schema string (needs an active Spark session)."""
    return T.StructType.fromDDL(ddl)


def export_schema() -> T.StructType:
    """The canonical schema of an export row."""
    return schema_of(EXPORT_DDL)


def _conform(col: Column, have: T.DataType, want: T.DataType) -> Column:
    """Rebuild ``col`` of type ``have`` into type ``want``, matching struct fields by name."""
    if have == want:
        return col
    if isinstance(want, T.StructType) and isinstance(have, T.StructType):
        present = {f.name: f.dataType for f in have.fields}
        parts = []
        for field in want.fields:
            if field.name in present:
                part = _conform(col[field.name], present[field.name], field.dataType)
            else:
                part = F.lit(None).cast(field.dataType)
            parts.append(part.alias(field.name))
        return F.when(col.isNotNull(), F.struct(*parts))
    if isinstance(want, T.ArrayType) and isinstance(have, T.ArrayType):
        return F.transform(col, lambda x: _conform(x, have.elementType, want.elementType))
    return col.cast(want)


def conform_export(raw: DataFrame) -> DataFrame:
    """Select the export fields by name in canonical order and types; ignore all other columns."""
    present = {f.name: f.dataType for f in raw.schema.fields}
    cols = []
    for field in export_schema().fields:
        if field.name in present:
            cols.append(_conform(F.col(field.name), present[field.name], field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return raw.select(*cols)


SHARD = "shard_date="


def _parts(spark: SparkSession, path: str, start: dt.date | None, end: dt.date | None) -> list[str] | None:
    """The shard folders from ``start`` to ``end``, or the files of a flat folder; None for a single file or a pattern."""
    names = [] if is_file(spark, path) else [n for n in list_children(spark, path) if n[0] not in "_."]
    if not names:
        return None
    days = {n: dt.date.fromisoformat(n.removeprefix(SHARD)) for n in names if n.startswith(SHARD) and n[-1].isdigit()}
    wanted = [n for n, d in days.items() if (start is None or d >= start) and (end is None or d <= end)] if days else names
    return [f"{path.rstrip('/')}/{n}" for n in sorted(wanted)]


def _read_by_schema(spark: SparkSession, path: str, parts: list[str]) -> DataFrame:
    """Parts that store a field with different types: those of one schema are read together and then converted."""
    with ThreadPoolExecutor(max_workers=8) as pool:
        schemas = list(pool.map(lambda part: spark.read.parquet(part).schema.json(), parts))
    groups: dict[str, list[str]] = {}
    for part, schema in zip(parts, schemas):
        groups.setdefault(schema, []).append(part)
    reader = spark.read.option("basePath", path)
    return reduce(DataFrame.unionByName, [conform_export(reader.parquet(*alike)) for alike in groups.values()])


def read_export(spark: SparkSession, path: str, start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """Read an export: a Parquet file, or a folder of files or of ``shard_date=`` shards.

    Of such shards only those from ``start`` to ``end`` are opened.  Newer shards may have
    more fields than older ones, or store a field with another type.
    """
    parts = _parts(spark, path, start, end)
    if parts is None:
        return conform_export(spark.read.parquet(path))
    if not parts:
        return spark.createDataFrame([], export_schema())
    try:
        return conform_export(spark.read.option("basePath", path).option("mergeSchema", True).parquet(*parts))
    except Py4JJavaError as failed:  # schemas are merged before any row is read
        if "MERGE_SCHEMA" not in str(failed):
            raise
        return _read_by_schema(spark, path, parts)


def scan_export(
    spark: SparkSession, path: str, start: dt.date | None = None, end: dt.date | None = None
) -> DataFrame:
    """Export rows whose shard day lies in the inclusive range ``[start, end]``.

    The filter is on ``shard_date`` only, so it prunes partitions or Parquet row
    groups; ``event_date`` plays no part in the choice.  ``start > end`` gives no rows.
    """
    df = read_export(spark, path, start, end)
    if start is not None:
        df = df.where(F.col("shard_date") >= F.lit(start))
    if end is not None:
        df = df.where(F.col("shard_date") <= F.lit(end))
    return df


def read_refresh_calls(spark: SparkSession, path: str) -> DataFrame:
    """The log of load calls, fields picked by name."""
    raw = spark.read.parquet(path)
    present = {f.name: f.dataType for f in raw.schema.fields}
    cols = [
        (F.col(f.name).cast(f.dataType) if f.name in present else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in schema_of(REFRESH_CALLS_DDL).fields
    ]
    return raw.select(*cols)


def table_path(folder: str, name: str) -> str:
    """Path of a named table inside a folder of Parquet tables (``<folder>/<name>.parquet``)."""
    return f"{folder.rstrip('/')}/{name}.parquet"

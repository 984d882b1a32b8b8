"""Hashed surrogate keys and the stable event id.

Keys are lower-case hex MD5 digests of attribute values joined by ``|``.  A NULL
attribute is hashed as the empty string, so NULL and ``''`` share a key, while
case and spaces are kept.  Hashing needs no lookup table, so a load never joins
against existing dimensions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SEPARATOR = "|"

# Columns whose equality defines a group of candidate duplicates for the event id.
EVENT_ID_INPUTS = ("user_pseudo_id", "event_name", "event_timestamp", "event_bundle_sequence_id")


def hash_key(*values: Column) -> Column:
    """MD5 of the values joined by ``|``, NULL read as ``''``."""
    return F.md5(F.concat_ws(SEPARATOR, *[F.coalesce(v.cast("string"), F.lit("")) for v in values]))


def device_key(device: Column) -> Column:
    return hash_key(
        device["category"], device["mobile_brand_name"], device["operating_system"], device["web_info"]["browser"]
    )


def geo_key(geo: Column) -> Column:
    return hash_key(geo["continent"], geo["country"], geo["region"], geo["city"])


def traffic_source_key(traffic: Column) -> Column:
    return hash_key(traffic["medium"], traffic["name"], traffic["source"])


def app_info_key(app: Column) -> Column:
    """Key of the app build; NULL for events without an app id (web events)."""
    return F.when(app["id"].isNotNull(), hash_key(app["id"], app["version"]))


def event_id(ordinal: Column) -> Column:
    """MD5 of user, name, timestamp, bundle and ordinal; NULL when the timestamp is NULL."""
    ts = F.col("event_timestamp")
    return F.when(
        ts.isNotNull(),
        F.md5(
            F.concat_ws(
                SEPARATOR,
                F.coalesce(F.col("user_pseudo_id"), F.lit("")),
                F.coalesce(F.col("event_name"), F.lit("")),
                ts.cast("string"),
                F.coalesce(F.col("event_bundle_sequence_id").cast("string"), F.lit("")),
                ordinal.cast("string"),
            )
        ),
    )

"""Lookup of keyed values inside the open ``event_params`` list.

A parameter is found with a higher-order ``filter`` over the array, so the
lookup stays inside the row (no explode, no join).  Exactly one value slot is
read: a value sent in another slot reads as NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The parameters lifted to columns of the event fact: (column, parameter key, value slot).
LIFTED_PARAMS = (
    ("page_location", "page_location", "string_value"),
    ("page_title", "page_title", "string_value"),
    ("page_referrer", "page_referrer", "string_value"),
    ("session_engaged", "session_engaged", "string_value"),
    ("session_id", "ga_session_id", "int_value"),
    ("session_number", "ga_session_number", "int_value"),
    ("is_entrance", "entrances", "int_value"),
    ("engagement_time_msec", "engagement_time_msec", "int_value"),
)

LIFTED_KEYS = tuple(key for _, key, _ in LIFTED_PARAMS)


def matching(params: Column, key: str) -> Column:
    return F.filter(params, lambda p: p["key"] == F.lit(key))


def param_value(params: Column, key: str, slot: str) -> Column:
    """Value of parameter ``key`` from ``slot``.

    Fails the job when the key occurs twice in one event, because a single value
    cannot be chosen.
    """
    hits = matching(params, key)
    value = F.get(hits, 0)["value"][slot]
    return F.when(
        F.size(hits) > 1, F.raise_error(F.lit(f"event parameter '{key}' occurs more than once in one event"))
    ).otherwise(value)


def repeats_lifted_key(params: Column) -> Column:
    """True when any lifted parameter key occurs more than once in the list."""
    checks = [F.coalesce(F.size(matching(params, key)), F.lit(0)) > 1 for key in LIFTED_KEYS]
    out = checks[0]
    for c in checks[1:]:
        out = out | c
    return out

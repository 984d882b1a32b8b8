"""The star schema as a value, and the joins that slice and label its facts.

Three facts share seven dimensions and are never joined to each other.  A
report filters and groups a fact only through its dimensions (never the fact's
own copy of an attribute), aggregates each fact alone, and aligns the results on
the shared attributes, so grains never multiply.

Dimension joins are broadcast only behind a size check: the dimension's row
count is measured (cheap on a stored table) and compared with a bound; beyond it
the join is an ordinary shuffle join that adaptive execution may still convert.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FACTS = ("fact_events", "fact_sessions", "fact_event_items")
DIMENSIONS = ("dim_date", "dim_traffic_source", "dim_device", "dim_geo", "dim_user", "dim_app_info", "dim_item")
BRIDGES = ("bridge_event_params", "bridge_user_properties")
ALL_TABLES = (
    "fact_events", "fact_event_items", "fact_sessions", "bridge_event_params", "bridge_user_properties",
    "dim_device", "dim_geo", "dim_traffic_source", "dim_app_info", "dim_item", "dim_user", "dim_date",
)

# The documented many-to-one links: (fact, fact column) -> (dimension, dimension key).
RELATIONSHIPS = {
    ("fact_events", "date_key"): ("dim_date", "date_key"),
    ("fact_events", "traffic_source_key"): ("dim_traffic_source", "traffic_source_key"),
    ("fact_events", "device_key"): ("dim_device", "device_key"),
    ("fact_events", "geo_key"): ("dim_geo", "geo_key"),
    ("fact_events", "user_key"): ("dim_user", "user_key"),
    ("fact_events", "app_info_key"): ("dim_app_info", "app_info_key"),
    ("fact_sessions", "date_key"): ("dim_date", "date_key"),
    ("fact_sessions", "traffic_source_key"): ("dim_traffic_source", "traffic_source_key"),
    ("fact_sessions", "device_key"): ("dim_device", "device_key"),
    ("fact_sessions", "geo_key"): ("dim_geo", "geo_key"),
    ("fact_sessions", "user_key"): ("dim_user", "user_key"),
    ("fact_event_items", "date_key"): ("dim_date", "date_key"),
    ("fact_event_items", "item_id"): ("dim_item", "item_key"),
}

# Reporting attributes and the dimension that owns each.
ATTRIBUTE_OWNER = {
    "traffic_source": "dim_traffic_source",
    "traffic_medium": "dim_traffic_source",
    "traffic_campaign": "dim_traffic_source",
    "first_user_default_channel_group": "dim_traffic_source",
    "device_category": "dim_device",
    "mobile_brand_name": "dim_device",
    "mobile_model_name": "dim_device",
    "operating_system": "dim_device",
    "browser": "dim_device",
    "language": "dim_device",
    "continent": "dim_geo",
    "sub_continent": "dim_geo",
    "country": "dim_geo",
    "region": "dim_geo",
    "city": "dim_geo",
    "metro": "dim_geo",
    "app_id": "dim_app_info",
    "app_version": "dim_app_info",
    "item_name": "dim_item",
    "item_brand": "dim_item",
    "item_category": "dim_item",
    "year": "dim_date",
    "month": "dim_date",
    "month_name": "dim_date",
    "day_name": "dim_date",
    "is_weekend": "dim_date",
}

# A dimension with at most this many rows is broadcast to the fact side.
BROADCAST_MAX_ROWS = 500_000


@dataclass(frozen=True)
class Selection:
    """A report selection: an inclusive period and optional attribute filters.

    ``filters`` maps an attribute (such as ``device_category`` or ``country``)
    to the allowed values; ``None`` inside the values selects NULL.
    """

    start: dt.date
    end: dt.date
    filters: tuple = ()

    @property
    def days(self) -> int:
        return (self.end - self.start).days + 1

    def with_period(self, start: dt.date, end: dt.date) -> "Selection":
        return Selection(start, end, self.filters)


@dataclass
class Star:
    """Named tables of the warehouse plus the cached size of each dimension."""

    tables: dict[str, DataFrame]
    _sizes: dict = field(default_factory=dict)

    def __getitem__(self, name: str) -> DataFrame:
        return self.tables[name]

    def dim_rows(self, name: str) -> int:
        if name not in self._sizes:
            self._sizes[name] = self.tables[name].count()
        return self._sizes[name]

    def small_enough(self, name: str, bound: int = BROADCAST_MAX_ROWS) -> bool:
        return self.dim_rows(name) <= bound


def dimension_link(fact: str, dim: str) -> tuple[str, str]:
    """The fact column and dimension key that link ``fact`` to ``dim``."""
    for (f, col), (d, key) in RELATIONSHIPS.items():
        if f == fact and d == dim:
            return col, key
    raise ValueError(f"{dim} does not filter {fact}")


def _dim_side(star: Star, dim: str, key: str, attrs: list[str]) -> DataFrame:
    side = star[dim].select(F.col(key).alias("_dim_key"), *attrs)
    return F.broadcast(side) if star.small_enough(dim) else side


def label(star: Star, fact_name: str, df: DataFrame, by: list[str] | tuple[str, ...]) -> DataFrame:
    """Attach reporting attributes to fact rows, always through the owning dimension.

    A fact row whose key has no dimension row gets NULL attributes (it stays a
    member under NULL).  The fact's own copies of the attributes are dropped.
    Attributes that are the fact's own keys (such as ``date_key``) pass through.
    """
    owned = [a for a in by if a in ATTRIBUTE_OWNER]
    for attr in by:
        if attr not in ATTRIBUTE_OWNER and attr not in df.columns:
            raise ValueError(f"unknown reporting attribute {attr!r}")
    out = df.drop(*[c for c in owned if c in df.columns])
    per_dim: dict[str, list[str]] = {}
    for attr in owned:
        per_dim.setdefault(ATTRIBUTE_OWNER[attr], []).append(attr)
    for dim, attrs in per_dim.items():
        col, key = dimension_link(fact_name, dim)
        side = _dim_side(star, dim, key, attrs)
        out = out.join(side, out[col] == side["_dim_key"], "left").drop("_dim_key")
    return out


def apply_filters(star: Star, fact_name: str, df: DataFrame, sel: Selection) -> DataFrame:
    """Keep fact rows whose dimension attributes pass the selection's filters (semi joins)."""
    for attr, values in sel.filters:
        dim = ATTRIBUTE_OWNER[attr]
        col, key = dimension_link(fact_name, dim)
        values = list(values)
        cond = F.col(attr).isin(*[v for v in values if v is not None])
        if any(v is None for v in values):
            cond = cond | F.col(attr).isNull()
        keys = star[dim].where(cond).select(F.col(key).alias("_dim_key"))
        keys = F.broadcast(keys) if star.small_enough(dim) else keys
        df = df.join(keys, df[col] == keys["_dim_key"], "left_semi")
    return df


def in_period(df: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    return df.where(F.col("date_key").between(F.lit(start), F.lit(end)))


def active_dates(star: Star) -> DataFrame:
    """Calendar days on which at least one session starts."""
    return star["fact_sessions"].select("date_key").distinct()


def trailing_period(star: Star, days: int = 14) -> DataFrame:
    """The default period: ``days`` days ending on the last day that has a session."""
    last = star["fact_sessions"].agg(F.max("date_key").alias("period_end"))
    return last.select(F.date_sub(F.col("period_end"), days - 1).alias("period_start"), "period_end")


def default_selection(star: Star, days: int = 14) -> Selection:
    """The trailing period as a :class:`Selection` (two dates reach the driver)."""
    row = trailing_period(star, days).first()
    if row is None or row["period_end"] is None:
        raise ValueError("no session has been loaded, so there is no default period")
    return Selection(row["period_start"], row["period_end"])


def first_data_date(star: Star) -> dt.date | None:
    """The first day of the loaded event fact, ignoring every filter (measured once per star)."""
    if "first_data_date" not in star._sizes:
        star._sizes["first_data_date"] = star["fact_events"].agg(F.min("date_key")).first()[0]
    return star._sizes["first_data_date"]


def dimension_members(star: Star, attributes=("device_category", "country")) -> DataFrame:
    """Distinct values a report filter offers, one row per (attribute, value)."""
    parts = [
        star[ATTRIBUTE_OWNER[a]].select(F.lit(a).alias("attribute"), F.col(a).cast("string").alias("value")).distinct()
        for a in attributes
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out

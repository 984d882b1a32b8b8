"""Acquisition KPIs over the star: users, new users, sessions, purchases, revenue and ratios.

Each fact is aggregated alone and the results are aligned on the grouping
attributes (drill-across): events give users, new users, purchases and revenue;
sessions give sessions and engaged sessions; ratios are formed afterwards.
Distinct users are reduced to the (attributes, user) grain first, with partial
aggregation, so one heavy device never lands whole in a task and no ``Expand``
of several distinct counts is needed.

One pass can compute several windows at once (the period and its comparison
window): rows are tagged with their window and the tag is one more grouping
column, so the fact is scanned once over the union of the windows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.functions.measures import blank_zero, money_sum, ratio
from eventide.operators.star import Selection, Star, apply_filters, label

NEW_USER_EVENTS = ("first_visit", "first_open")
PURCHASE_EVENT = "purchase"

# The selectable KPIs in their report order: (order, name in reports, column).
SELECTABLE_KPIS = (
    (0, "Total users", "users"),
    (1, "New users", "new_users"),
    (2, "Ecommerce purchases", "purchases"),
    (3, "ECVR", "ecvr"),
    (4, "Purchase revenue", "revenue"),
)
KPI_COLUMNS = ("users", "new_users", "sessions", "purchases", "revenue", "ecvr", "engagement_rate", "revenue_per_user")
RAW_COLUMNS = ("users_n", "new_users_n", "purchases_n", "revenue_dec", "sessions_n", "engaged_n")
COUNT_KPIS = ("users", "new_users", "sessions", "purchases")

Window = tuple[str, dt.date, dt.date]


def _tagged(df: DataFrame, windows: list[Window]) -> DataFrame:
    lo = min(w[1] for w in windows)
    hi = max(w[2] for w in windows)
    df = df.where(F.col("date_key").between(F.lit(lo), F.lit(hi)))
    tag = None
    for name, start, end in windows:
        cond = F.col("date_key").between(F.lit(start), F.lit(end))
        tag = F.when(cond, F.lit(name)) if tag is None else tag.when(cond, F.lit(name))
    return df.withColumn("_window", tag).where(F.col("_window").isNotNull())


def event_measures(events: DataFrame, group: list[str]) -> DataFrame:
    """Users, new users, purchases and revenue per group, from labelled event rows."""
    per_user = events.groupBy(*group, "user_key").agg(
        F.max(F.col("event_name").isin(*NEW_USER_EVENTS)).alias("_new"),
        F.count_if(F.col("event_name") == F.lit(PURCHASE_EVENT)).alias("_purchases"),
        money_sum(F.col("purchase_revenue_in_usd")).alias("_revenue"),
    )
    return per_user.groupBy(*group).agg(
        F.count(F.lit(1)).alias("users_n"),
        F.count_if(F.col("_new")).alias("new_users_n"),
        F.sum("_purchases").alias("purchases_n"),
        F.sum("_revenue").alias("revenue_dec"),
    )


def session_measures(sessions: DataFrame, group: list[str]) -> DataFrame:
    return sessions.groupBy(*group).agg(
        F.count(F.lit(1)).alias("sessions_n"),
        F.count_if(F.col("is_engaged")).alias("engaged_n"),
    )


def align(parts: list[DataFrame], group: list[str]) -> DataFrame:
    """Drill-across: union per-fact results and regroup on the shared attributes (NULL is a member)."""
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    present = [c for c in RAW_COLUMNS if c in out.columns]
    return out.groupBy(*group).agg(*[F.max(c).alias(c) for c in present])


def raw_measures(star: Star, sel: Selection, by=(), windows: list[Window] | None = None) -> DataFrame:
    """Long form: one row per (by..., window) present in either fact, raw counts and sums."""
    by = list(by)
    windows = windows or [("cur", sel.start, sel.end)]
    group = by + ["_window"]
    ev = _tagged(apply_filters(star, "fact_events", star["fact_events"], sel), windows)
    ev = label(star, "fact_events", ev, by) if by else ev
    se = _tagged(apply_filters(star, "fact_sessions", star["fact_sessions"], sel), windows)
    se = label(star, "fact_sessions", se, by) if by else se
    return align([event_measures(ev, group), session_measures(se, group)], group)


def finish(prefix_cols: dict[str, Column]) -> list[Column]:
    """KPI columns from raw measure columns (keys of ``prefix_cols`` are the raw names)."""
    users = blank_zero(prefix_cols["users_n"])
    new_users = blank_zero(prefix_cols["new_users_n"])
    sessions = blank_zero(prefix_cols["sessions_n"])
    purchases = blank_zero(prefix_cols["purchases_n"])
    revenue = prefix_cols["revenue_dec"].cast("double")
    engaged = blank_zero(prefix_cols["engaged_n"])
    return [
        users.cast("long").alias("users"),
        new_users.cast("long").alias("new_users"),
        sessions.cast("long").alias("sessions"),
        purchases.cast("long").alias("purchases"),
        revenue.alias("revenue"),
        ratio(purchases, sessions).alias("ecvr"),
        ratio(engaged, sessions).alias("engagement_rate"),
        ratio(revenue, users).alias("revenue_per_user"),
    ]


def wide_measures(star: Star, sel: Selection, by=(), windows: list[Window] | None = None) -> DataFrame:
    """One row per member (or exactly one row without ``by``), raw columns suffixed by window."""
    by = list(by)
    windows = windows or [("cur", sel.start, sel.end)]
    long = raw_measures(star, sel, by, windows)
    aggs = [
        F.max(F.when(F.col("_window") == F.lit(name), F.col(c))).alias(f"{c}__{name}")
        for name, _, _ in windows
        for c in RAW_COLUMNS
    ]
    return long.groupBy(*by).agg(*aggs)


def kpi_columns(window: str, suffix: str = "") -> list[Column]:
    cols = finish({c: F.col(f"{c}__{window}") for c in RAW_COLUMNS})
    if not suffix:
        return cols
    return [c.alias(name + suffix) for c, name in zip(cols, KPI_COLUMNS)]


def kpis(star: Star, sel: Selection, by=()) -> DataFrame:
    """The eight KPIs per member of ``by`` (members with an event or session in the period)."""
    by = list(by)
    return wide_measures(star, sel, by).select(*by, *kpi_columns("cur"))


def kpi_totals(star: Star, sel: Selection) -> DataFrame:
    """The eight KPIs over all members together: always exactly one row."""
    return kpis(star, sel, ())


def share_of_total(star: Star, sel: Selection, by=("traffic_source",)) -> DataFrame:
    """Each member's users, new users, sessions and revenue over the recomputed all-member total."""
    by = list(by)
    members = kpis(star, sel, by)
    total = kpi_totals(star, sel).select(
        *[F.col(c).alias(f"_total_{c}") for c in ("users", "new_users", "sessions", "revenue")]
    )
    joined = members.crossJoin(F.broadcast(total))
    return joined.select(
        *by,
        *[
            ratio(F.col(c), F.col(f"_total_{c}")).alias(f"{c}_share")
            for c in ("users", "new_users", "sessions", "revenue")
        ],
    )


def kpi_by_name(star: Star, sel: Selection, by=("traffic_source",)) -> DataFrame:
    """The five selectable KPIs of each member as rows: (by..., kpi_order, kpi_name, value)."""
    by = list(by)
    wide = kpis(star, sel, by)
    stack = F.explode(
        F.array(
            *[
                F.struct(F.lit(order).alias("kpi_order"), F.lit(name).alias("kpi_name"), F.col(col).cast("double").alias("value"))
                for order, name, col in SELECTABLE_KPIS
            ]
        )
    ).alias("_k")
    return wide.select(*by, stack).select(*by, "_k.kpi_order", "_k.kpi_name", "_k.value")

"""Period-over-period comparison: window bounds, previous-window KPIs and changes.

The comparison window is the equally long run of calendar days just before the
period.  It is available only when it starts on or after the first loaded day
(ignoring every filter).  Both windows are computed in one pass over the facts.
Blank arithmetic follows the report rules: a missing side reads as 0 in
differences, and a relative change over a blank or zero base is blank.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.functions.measures import ratio
from eventide.operators.kpis import COUNT_KPIS, KPI_COLUMNS, SELECTABLE_KPIS, kpi_columns, wide_measures
from eventide.operators.star import Selection, Star, first_data_date

FIVE = [col for _, _, col in SELECTABLE_KPIS]


@dataclass(frozen=True)
class Comparison:
    period: Selection
    comparison_start: dt.date
    comparison_end: dt.date
    first_data_date: dt.date | None

    @property
    def available(self) -> bool:
        return self.first_data_date is not None and self.comparison_start >= self.first_data_date

    @property
    def windows(self) -> list[tuple[str, dt.date, dt.date]]:
        return [("cur", self.period.start, self.period.end), ("prev", self.comparison_start, self.comparison_end)]


def comparison(star: Star, sel: Selection) -> Comparison:
    days = sel.days
    return Comparison(
        sel, sel.start - dt.timedelta(days=days), sel.start - dt.timedelta(days=1), first_data_date(star)
    )


def period_bounds(star: Star, sel: Selection) -> DataFrame:
    """One row: the period, its length, the comparison window and whether it is inside the data."""
    first = star["fact_events"].agg(F.min("date_key").alias("first_data_date"))
    start, end = F.lit(sel.start), F.lit(sel.end)
    days = F.datediff(end, start) + 1
    comp_start = F.date_sub(start, days)
    return first.select(
        start.alias("period_start"),
        end.alias("period_end"),
        days.cast("int").alias("period_days"),
        comp_start.alias("comparison_start"),
        F.date_sub(start, 1).alias("comparison_end"),
        "first_data_date",
        F.coalesce(comp_start >= F.col("first_data_date"), F.lit(False)).alias("comparison_available"),
    )


def two_window_kpis(star: Star, cmp: Comparison, by=()) -> DataFrame:
    """All eight KPIs per member for the period (plain names) and the comparison (``_prev``).

    The ``_prev`` side is NULL throughout when the comparison is not available.
    Members are those with an event or session in either window.
    """
    by = list(by)
    wide = wide_measures(star, cmp.period, by, cmp.windows)
    if cmp.available:
        prev = kpi_columns("prev", "_prev")
    else:
        prev = [
            F.lit(None).cast("long" if n in COUNT_KPIS else "double").alias(f"{n}_prev") for n in KPI_COLUMNS
        ]
    return wide.select(*by, *kpi_columns("cur"), *prev)


def previous_period_kpis(star: Star, cmp: Comparison, by=("traffic_source",)) -> DataFrame:
    by = list(by)
    both = two_window_kpis(star, cmp, by)
    return both.select(*by, *FIVE, *[f"{c}_prev" for c in FIVE])


def change_pct(current: Column, previous: Column) -> Column:
    """(current - previous) / previous with a blank current as 0; blank over a blank or zero base."""
    return ratio(F.coalesce(current.cast("double"), F.lit(0.0)) - previous.cast("double"), previous)


def kpi_change_pct(star: Star, cmp: Comparison, by=("traffic_source",)) -> DataFrame:
    by = list(by)
    both = two_window_kpis(star, cmp, by)
    return both.select(*by, *[change_pct(F.col(c), F.col(f"{c}_prev")).alias(f"{c}_change_pct") for c in FIVE])


KPI_UNITS = {"users": "count", "new_users": "count", "purchases": "count", "ecvr": "pp", "revenue": "usd"}


def delta(current: Column, previous: Column, kpi: str) -> Column:
    """current - previous, each missing side as 0; ECVR in percentage points."""
    d = F.coalesce(current.cast("double"), F.lit(0.0)) - F.coalesce(previous.cast("double"), F.lit(0.0))
    return d * F.lit(100.0) if kpi == "ecvr" else d


def kpi_change_abs(star: Star, cmp: Comparison, by=("traffic_source",), kpis=tuple(FIVE)) -> DataFrame:
    """One row per member and KPI: absolute change, its unit and the comparison flag."""
    by = list(by)
    both = two_window_kpis(star, cmp, by)
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(k).alias("kpi"),
                    delta(F.col(k), F.col(f"{k}_prev"), k).alias("delta"),
                    F.lit(KPI_UNITS[k]).alias("unit"),
                )
                for k in kpis
            ]
        )
    ).alias("_r")
    return both.select(*by, rows).select(
        *by, "_r.kpi", "_r.delta", "_r.unit", F.lit(cmp.available).alias("comparison_available")
    )


def kpi_long(star: Star, cmp: Comparison, by=("traffic_source",)) -> DataFrame:
    """One row per member and selectable KPI: value in the period, previous value, and the flag."""
    by = list(by)
    both = two_window_kpis(star, cmp, by)
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(order).alias("kpi_order"),
                    F.lit(name).alias("kpi_name"),
                    F.col(col).cast("double").alias("value"),
                    F.col(f"{col}_prev").cast("double").alias("previous"),
                )
                for order, name, col in SELECTABLE_KPIS
            ]
        )
    ).alias("_r")
    return both.select(*by, rows).select(
        *by, "_r.kpi_order", "_r.kpi_name", "_r.value", "_r.previous",
        F.lit(cmp.available).alias("comparison_available"),
    )

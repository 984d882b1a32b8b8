"""Saved acquisition reports: each runs end to end from an export folder.

Every function takes ``(spark, source_dir)``, loads the export (once per
application, see :mod:`eventide.plans.context`), selects the default period
(the two weeks ending on the last day with a session) and its comparison window
(the two weeks before), and returns the report as a DataFrame.  The default
member is the device's first-touch traffic source, taken from the traffic-source
dimension.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators import analyses as A
from eventide.operators import compare as C
from eventide.operators import kpis as K
from eventide.operators import reports as R
from eventide.operators.star import Selection
from eventide.plans.context import load_source, report_context

SOURCE = "traffic_source"


def _compared(spark: SparkSession, source_dir: str):
    star, sel = report_context(spark, source_dir)
    return star, C.comparison(star, sel)


def _all_loaded_days(spark: SparkSession, source_dir: str):
    loaded = load_source(spark, source_dir)
    return loaded.star(), Selection(loaded.start, loaded.end)


def kpi_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """The eight KPIs over all members together in the default period (one row)."""
    star, sel = report_context(spark, source_dir)
    return K.kpi_totals(star, sel)


def kpis_by_source(spark: SparkSession, source_dir: str) -> DataFrame:
    """Users, new users, sessions, purchases, revenue and ratios per first-touch source."""
    star, sel = report_context(spark, source_dir)
    return K.kpis(star, sel, [SOURCE])


def kpis_by_device_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """The eight KPIs per (device category, country)."""
    star, sel = report_context(spark, source_dir)
    return K.kpis(star, sel, ["device_category", "country"])


def kpis_by_channel_group(spark: SparkSession, source_dir: str) -> DataFrame:
    """The eight KPIs per first-touch default channel group."""
    star, sel = report_context(spark, source_dir)
    group = "first_user_default_channel_group"
    return K.kpis(star, sel, [group]).withColumnRenamed(group, "channel_group")


def filtered_selection(
    spark: SparkSession, source_dir: str, device_category: str | None = "mobile", country: str | None = "United States"
) -> DataFrame:
    """The eight KPIs of one device category and one country; a filter given as None keeps everything."""
    star, sel = report_context(spark, source_dir)
    chosen = {"device_category": device_category, "country": country}
    filters = tuple((name, (value,)) for name, value in chosen.items() if value is not None)
    return K.kpi_totals(star, Selection(sel.start, sel.end, filters))


def share_of_total(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each source's share of users, new users, sessions and revenue of the recomputed total."""
    star, sel = report_context(spark, source_dir)
    return K.share_of_total(star, sel, [SOURCE])


def kpi_by_name(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five selectable KPIs per source as (kpi_order, kpi_name, value) rows."""
    star, sel = report_context(spark, source_dir)
    return K.kpi_by_name(star, sel, [SOURCE])


def period_bounds(spark: SparkSession, source_dir: str) -> DataFrame:
    """The default period, its comparison window and whether that window holds data."""
    star, sel = report_context(spark, source_dir)
    return C.period_bounds(star, sel)


def previous_period_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    star, cmp = _compared(spark, source_dir)
    return C.previous_period_kpis(star, cmp, [SOURCE])


def kpi_change_pct(spark: SparkSession, source_dir: str) -> DataFrame:
    star, cmp = _compared(spark, source_dir)
    return C.kpi_change_pct(star, cmp, [SOURCE])


def kpi_change_abs(spark: SparkSession, source_dir: str) -> DataFrame:
    star, cmp = _compared(spark, source_dir)
    return C.kpi_change_abs(star, cmp, [SOURCE])


def kpi_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    star, cmp = _compared(spark, source_dir)
    return R.kpi_scorecard(star, cmp)


def daily_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    star, sel = report_context(spark, source_dir)
    return R.daily_trend(star, sel)


def acquisition_table(spark: SparkSession, source_dir: str) -> DataFrame:
    star, cmp = _compared(spark, source_dir)
    return R.acquisition_table(star, cmp, [SOURCE])


def actual_vs_previous(spark: SparkSession, source_dir: str) -> DataFrame:
    star, cmp = _compared(spark, source_dir)
    return R.actual_vs_previous(star, cmp, [SOURCE])


def absolute_variance(spark: SparkSession, source_dir: str) -> DataFrame:
    star, cmp = _compared(spark, source_dir)
    return R.absolute_variance(star, cmp, [SOURCE])


def relative_variance(spark: SparkSession, source_dir: str) -> DataFrame:
    star, cmp = _compared(spark, source_dir)
    return R.relative_variance(star, cmp, [SOURCE])


def top_countries(spark: SparkSession, source_dir: str) -> DataFrame:
    star, sel = report_context(spark, source_dir)
    return R.top_countries(star, sel)


def device_momentum(spark: SparkSession, source_dir: str) -> DataFrame:
    star, cmp = _compared(spark, source_dir)
    return R.device_momentum(star, cmp)


def top_movers(spark: SparkSession, source_dir: str) -> DataFrame:
    star, cmp = _compared(spark, source_dir)
    return R.top_movers(star, cmp, SOURCE)


def lift_and_drag(spark: SparkSession, source_dir: str) -> DataFrame:
    star, cmp = _compared(spark, source_dir)
    return R.lift_and_drag(star, cmp, SOURCE)


def source_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    star, sel = report_context(spark, source_dir)
    return R.source_rank(star, sel, SOURCE)


def source_verdict(spark: SparkSession, source_dir: str) -> DataFrame:
    star, sel = report_context(spark, source_dir)
    return R.source_verdict(star, sel, SOURCE)


def channel_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    star, sel = report_context(spark, source_dir)
    return R.channel_quality(star, sel, SOURCE)


def quality_quadrant(spark: SparkSession, source_dir: str) -> DataFrame:
    star, sel = report_context(spark, source_dir)
    return R.quality_quadrant(star, sel, SOURCE)


def quality_benchmark(spark: SparkSession, source_dir: str) -> DataFrame:
    star, sel = report_context(spark, source_dir)
    return R.quality_benchmark(star, sel)


def event_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    star, sel = report_context(spark, source_dir)
    return A.event_funnel(star, sel)


def landing_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    star, sel = report_context(spark, source_dir)
    return A.landing_pages(star, sel)


def product_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    star, sel = report_context(spark, source_dir)
    return A.product_sales(star, sel)


def product_sales_breakdown(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units sold and item revenue by product brand, by category and by coupon."""
    star, sel = report_context(spark, source_dir)
    return A.product_sales_breakdown(star, sel)


def carted_not_bought(spark: SparkSession, source_dir: str) -> DataFrame:
    star, sel = report_context(spark, source_dir)
    return A.carted_not_bought(star, sel)


def returning_users(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.returning_users(load_source(spark, source_dir).star())


def daily_kpi_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily users, sessions, purchases and revenue per channel group, device and country, all days."""
    star, sel = _all_loaded_days(spark, source_dir)
    return A.daily_kpi_cube(star, sel)


def approx_daily_users(spark: SparkSession, source_dir: str) -> DataFrame:
    star, sel = _all_loaded_days(spark, source_dir)
    return A.approx_daily_users(star, sel, SOURCE)


def approx_session_duration_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    star, sel = _all_loaded_days(spark, source_dir)
    return A.approx_session_duration_quantiles(star, sel)


def stitch_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Devices grouped into people through shared signed-in ids."""
    return A.stitch_users(load_source(spark, source_dir).star()["fact_events"])


def acquisition_page(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every figure of the acquisition page for the default selection, in one long table.

    Columns: ``figure``, ``member`` (source, country, device or day, NULL for
    page totals), ``kpi_order``, ``measure``, ``value`` and ``label`` (text
    outcomes such as a verdict or direction).
    """
    star, sel = report_context(spark, source_dir)
    cmp = C.comparison(star, sel)

    def shape(df: DataFrame, figure: str, member, kpi, measures: list[str], labels: list[str] = ()) -> DataFrame:
        parts = []
        member_col = F.col(member).cast("string") if member else F.lit(None).cast("string")
        kpi_col = F.col(kpi).cast("int") if kpi else F.lit(None).cast("int")
        for m in measures:
            parts.append(df.select(
                F.lit(figure).alias("figure"), member_col.alias("member"), kpi_col.alias("kpi_order"),
                F.lit(m).alias("measure"), F.col(m).cast("double").alias("value"), F.lit(None).cast("string").alias("label"),
            ))
        for lab in labels:
            parts.append(df.select(
                F.lit(figure).alias("figure"), member_col.alias("member"), kpi_col.alias("kpi_order"),
                F.lit(lab).alias("measure"), F.lit(None).cast("double").alias("value"), F.col(lab).cast("string").alias("label"),
            ))
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    figures = [
        shape(R.kpi_scorecard(star, cmp), "scorecard", None, "kpi_order", ["value", "previous", "change_pct"], ["direction"]),
        shape(R.daily_trend(star, sel), "trend", "date_key", "kpi_order", ["value"]),
        shape(R.acquisition_table(star, cmp, [SOURCE]), "source_table", SOURCE, "kpi_order", ["value", "previous", "delta"]),
        shape(R.actual_vs_previous(star, cmp, [SOURCE]), "bars", SOURCE, "kpi_order", ["scale_max"], ["below_previous"]),
        shape(R.absolute_variance(star, cmp, [SOURCE]), "absolute_variance", SOURCE, "kpi_order", ["delta", "relative"]),
        shape(R.relative_variance(star, cmp, [SOURCE]), "relative_variance", SOURCE, "kpi_order", ["pct", "capped_pct"],
              ["is_outlier", "is_new"]),
        shape(R.top_movers(star, cmp, SOURCE), "movers", "display_name", "kpi_order", ["rank", "change", "change_pct"]),
        shape(R.lift_and_drag(star, cmp, SOURCE), "lift_and_drag", None, "kpi_order",
              ["overall_change", "overall_change_pct", "lift_change", "drag_change"], ["lift_source", "drag_source"]),
        shape(R.channel_quality(star, sel, SOURCE), "channel_quality", SOURCE, None,
              ["rank", "sessions", "share", "engagement_rate", "ecvr", "revenue_per_user"], ["verdict"]),
        shape(R.quality_quadrant(star, sel, SOURCE), "quality_quadrant", SOURCE, None,
              ["x", "y", "threshold_x", "threshold_y"]),
        shape(R.quality_benchmark(star, sel), "quality_benchmark", None, None,
              ["sessions", "engagement_rate", "ecvr", "revenue_per_user"]),
    ]
    out = figures[0]
    for f in figures[1:]:
        out = out.unionByName(f)
    return out


# Independent DuckDB statements of the same results, over views named after the source tables (used by tests).
_LOADED_FACT_SQL = r"""
WITH fact AS (
  SELECT strptime(event_date, '%Y%m%d')::DATE AS date_key, user_pseudo_id AS user_key, event_name,
         ecommerce.purchase_revenue_in_usd AS revenue,
         (list_filter(event_params, lambda p: p.key = 'ga_session_id'))[1].value.int_value AS session_id,
         (list_filter(event_params, lambda p: p.key = 'session_engaged'))[1].value.string_value AS session_engaged
  FROM export_events WHERE event_date = strftime(shard_date, '%Y%m%d')
), sessions AS (
  SELECT user_key, session_id, min(date_key) AS date_key, bool_or(session_engaged = '1') AS is_engaged
  FROM fact WHERE session_id IS NOT NULL GROUP BY user_key, session_id
), period AS (
  SELECT max(date_key) - INTERVAL 13 DAY AS s, max(date_key) AS e FROM sessions
)
"""

KPI_TOTALS_SQL = _LOADED_FACT_SQL + r"""
, ev AS (
  SELECT nullif(count(DISTINCT user_key) + max(CASE WHEN user_key IS NULL THEN 1 ELSE 0 END), 0) AS users,
         nullif(count(DISTINCT user_key) FILTER (WHERE event_name IN ('first_visit', 'first_open'))
                + coalesce(max(CASE WHEN user_key IS NULL AND event_name IN ('first_visit', 'first_open') THEN 1 ELSE 0 END), 0), 0) AS new_users,
         nullif(count(*) FILTER (WHERE event_name = 'purchase'), 0) AS purchases,
         sum(revenue::DECIMAL(38, 9))::DOUBLE AS revenue
  FROM fact, period WHERE date_key BETWEEN period.s AND period.e
), se AS (
  SELECT nullif(count(*), 0) AS sessions, nullif(count(*) FILTER (WHERE is_engaged), 0) AS engaged
  FROM sessions, period WHERE date_key BETWEEN period.s AND period.e
)
SELECT users, new_users, sessions, purchases, revenue,
       purchases::DOUBLE / sessions AS ecvr, engaged::DOUBLE / sessions AS engagement_rate,
       revenue / users AS revenue_per_user
FROM ev, se
"""

EVENT_FUNNEL_SQL = _LOADED_FACT_SQL + r"""
, c AS (
  SELECT count(*) FILTER (WHERE event_name = 'view_item') AS a,
         count(*) FILTER (WHERE event_name = 'add_to_cart') AS b,
         count(*) FILTER (WHERE event_name = 'purchase') AS p
  FROM fact, period WHERE date_key BETWEEN period.s AND period.e
)
SELECT 1 AS step, 'view_item' AS event_name, a AS events, NULL::DOUBLE AS drop_off FROM c
UNION ALL SELECT 2, 'add_to_cart', b, CASE WHEN a = 0 THEN NULL ELSE 1 - b::DOUBLE / a END FROM c
UNION ALL SELECT 3, 'purchase', p, CASE WHEN b = 0 THEN NULL ELSE 1 - p::DOUBLE / b END FROM c
"""

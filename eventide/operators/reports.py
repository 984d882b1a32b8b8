"""Report figures: scorecards, trends, per-source tables, variances, movers, rankings and quality.

Every figure is one aggregation of the facts (both windows in one pass) followed
by one-row totals and maxima joined back to the members.  Members such as referring
sites grow with the data, so only their distinct values are ranked in one task; the
few countries and device categories are ranked directly.  Ties are kept: rankings are ``rank``/``dense_rank`` filters, not
``limit``, so a tie at the cut can return more than n rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.measures import ratio
from eventide.operators import compare as C
from eventide.operators import kpis as K
from eventide.operators.star import ATTRIBUTE_OWNER, Selection, Star

BAR_HEADROOM = 1.15


def _with_largest(members: DataFrame, value: Column) -> DataFrame:
    """Add ``_largest``, the greatest value of each KPI over all members."""
    return members.join(F.broadcast(members.groupBy("kpi_order").agg(F.max(value).alias("_largest"))), "kpi_order")


def _with_rank(members: DataFrame, value: str, within: tuple[str, ...] = ()) -> DataFrame:
    """Add the dense ``rank`` of a non-NULL value, greatest first."""
    order = Window.partitionBy(*within).orderBy(F.col(value).desc())
    values = members.select(*within, value).distinct()
    return members.join(values.withColumn("rank", F.dense_rank().over(order).cast("int")), [*within, value])


def kpi_scorecard(star: Star, cmp: C.Comparison) -> DataFrame:
    """Five cards: each KPI in the period over all members, its previous value, change and direction."""
    long = C.kpi_long(star, cmp, ())
    pct = C.change_pct(F.col("value"), F.col("previous"))
    direction = (
        F.when(F.col("change_pct").isNull(), F.lit("not available"))
        .when(F.col("change_pct") > 0, F.lit("up"))
        .when(F.col("change_pct") < 0, F.lit("down"))
        .otherwise(F.lit("flat"))
    )
    return (
        long.select("kpi_order", "kpi_name", "value", "previous", pct.alias("change_pct"))
        .withColumn("direction", direction)
    )


def daily_trend(star: Star, sel: Selection) -> DataFrame:
    """Each selectable KPI per day of the period; users are distinct within the day."""
    return K.kpi_by_name(star, sel, ["date_key"]).select("date_key", "kpi_order", "value")


def acquisition_table(star: Star, cmp: C.Comparison, by=("traffic_source",)) -> DataFrame:
    """Per member and KPI: value, previous, absolute change (ECVR in points) and the flag."""
    by = list(by)
    long = C.kpi_long(star, cmp, by)
    d = F.coalesce(F.col("value"), F.lit(0.0)) - F.coalesce(F.col("previous"), F.lit(0.0))
    d = F.when(F.col("kpi_order") == 3, d * F.lit(100.0)).otherwise(d)
    return long.select(*by, "kpi_order", "value", "previous", d.alias("delta"), "comparison_available")


def actual_vs_previous(star: Star, cmp: C.Comparison, by=("traffic_source",)) -> DataFrame:
    """Both periods on one scale per KPI, and whether a member fell below its previous value."""
    by = list(by)
    long = C.kpi_long(star, cmp, by)
    scaled = _with_largest(long, F.greatest("value", "previous"))
    scale = F.lit(BAR_HEADROOM) * F.col("_largest")
    below = F.coalesce(
        F.col("previous").isNotNull() & (F.coalesce(F.col("value"), F.lit(0.0)) < F.col("previous")), F.lit(False)
    )
    return scaled.select(*by, "kpi_order", "value", "previous", scale.alias("scale_max"), below.alias("below_previous"))


def absolute_variance(star: Star, cmp: C.Comparison, by=("traffic_source",)) -> DataFrame:
    """Signed change per member and its ratio to the largest absolute change of that KPI."""
    by = list(by)
    long = C.kpi_long(star, cmp, by)
    defined = F.lit(cmp.available) & F.col("value").isNotNull()
    d = F.when(defined, F.col("value") - F.coalesce(F.col("previous"), F.lit(0.0)))
    with_delta = _with_largest(long.select(*by, "kpi_order", d.alias("delta")), F.abs("delta"))
    return with_delta.select(*by, "kpi_order", "delta", ratio(F.col("delta"), F.col("_largest")).alias("relative"))


def relative_variance(star: Star, cmp: C.Comparison, by=("traffic_source",)) -> DataFrame:
    """Change in whole percent, capped at 100, with outlier and new-member flags."""
    by = list(by)
    long = C.kpi_long(star, cmp, by)
    value, base = F.col("value"), F.coalesce(F.col("previous"), F.lit(0.0))
    no_data = (~F.lit(cmp.available)) | value.isNull() | ((value == 0) & (base == 0))
    pct = F.when(base != 0, F.round(F.lit(100.0) * (value - base) / base, 0).cast("long"))
    staged = long.select(*by, "kpi_order", no_data.alias("_none"), pct.alias("_pct"), value.alias("_v"), base.alias("_b"))
    p = F.col("_pct")
    capped = F.signum(p).cast("long") * F.least(F.lit(100), F.abs(p))
    out = staged.select(
        *by,
        "kpi_order",
        F.when(~F.col("_none"), p).alias("pct"),
        F.when(~F.col("_none") & p.isNotNull(), capped).cast("long").alias("capped_pct"),
        F.when(~F.col("_none"), F.coalesce(F.abs(p) > 100, F.lit(False))).alias("is_outlier"),
        F.when(~F.col("_none"), (F.col("_v") > 0) & (F.col("_b") == 0)).alias("is_new"),
    )
    return out


def top_movers(star: Star, cmp: C.Comparison, by: str = "traffic_source", n: int = 5) -> DataFrame:
    """Members densely ranked by absolute change per KPI; non-zero changes only, none without comparison."""
    long = C.kpi_long(star, cmp, [by])
    change = F.coalesce(F.col("value"), F.lit(0.0)) - F.coalesce(F.col("previous"), F.lit(0.0))
    changes = long.select(
        "kpi_order",
        by,
        F.coalesce(F.col(by), F.lit("(not set)")).alias("display_name"),
        change.alias("change"),
        C.change_pct(F.col("value"), F.col("previous")).alias("change_pct"),
        F.abs(change).alias("_size"),
    ).where((F.col("change") != 0) & F.lit(cmp.available))
    out = _with_rank(changes, "_size", ("kpi_order",)).where(F.col("rank") <= n)
    return out.select("kpi_order", by, "display_name", "rank", "change", "change_pct")


def lift_and_drag(star: Star, cmp: C.Comparison, by: str = "traffic_source") -> DataFrame:
    """Per KPI: overall change, and the members that lifted and dragged it most (ties: greatest name)."""
    totals = C.kpi_long(star, cmp, ()).select(
        "kpi_order",
        (F.coalesce(F.col("value"), F.lit(0.0)) - F.coalesce(F.col("previous"), F.lit(0.0))).alias("overall_change"),
        C.change_pct(F.coalesce(F.col("value"), F.lit(0.0)), F.col("previous")).alias("_pct"),
    )
    members = C.kpi_long(star, cmp, [by]).select(
        "kpi_order",
        F.col(by).alias("_name"),
        (F.coalesce(F.col("value"), F.lit(0.0)) - F.coalesce(F.col("previous"), F.lit(0.0))).alias("_change"),
    )
    ch, name = F.col("_change"), F.col("_name")
    best = members.groupBy("kpi_order").agg(
        F.max_by(F.struct(name.alias("n"), ch.alias("c")), F.when(ch > 0, F.struct(ch, name))).alias("_lift"),
        F.max_by(F.struct(name.alias("n"), ch.alias("c")), F.when(ch < 0, F.struct(-ch, name))).alias("_drag"),
    )
    joined = totals.join(best, "kpi_order", "left")
    ok = F.lit(cmp.available)
    return joined.select(
        "kpi_order",
        F.when(ok, F.col("overall_change")).alias("overall_change"),
        F.when(ok, F.col("_pct")).alias("overall_change_pct"),
        F.when(ok, F.col("_lift")["n"]).alias("lift_source"),
        F.when(ok, F.col("_lift")["c"]).alias("lift_change"),
        F.when(ok, F.col("_drag")["n"]).alias("drag_source"),
        F.when(ok, F.col("_drag")["c"]).alias("drag_change"),
    )


def _candidates(star: Star, attribute: str) -> DataFrame:
    return star[ATTRIBUTE_OWNER[attribute]].select(attribute).distinct()


def _ranked_by_new_users(df: DataFrame, n: int) -> DataFrame:
    ranked = df.withColumn("rank", F.rank().over(Window.orderBy(F.col("new_users").desc_nulls_last())))
    return ranked.where(F.col("rank") <= n)


def top_countries(star: Star, sel: Selection, n: int = 6, min_ecvr: float = 0.01) -> DataFrame:
    """Top countries by new users (ties kept; candidates come from the geography dimension)."""
    per = K.kpis(star, sel, ["country"])
    cands = _candidates(star, "country")
    joined = cands.join(per, cands["country"].eqNullSafe(per["country"]), "left").select(
        cands["country"], "new_users", "ecvr"
    )
    kept = _ranked_by_new_users(joined, n)
    leader = F.max("new_users").over(Window.partitionBy())
    return kept.select(
        "country",
        "new_users",
        F.col("rank").cast("int").alias("rank"),
        ratio(F.col("new_users"), leader).alias("ratio_to_leader"),
        "ecvr",
        F.coalesce(F.col("ecvr") >= F.lit(min_ecvr), F.lit(False)).alias("ecvr_ok"),
    )


def device_momentum(star: Star, cmp: C.Comparison, n: int = 5) -> DataFrame:
    """Top device categories by new users, with their change against the comparison window."""
    both = C.two_window_kpis(star, cmp, ["device_category"])
    cands = _candidates(star, "device_category")
    joined = cands.join(both, cands["device_category"].eqNullSafe(both["device_category"]), "left").select(
        cands["device_category"], "new_users", "new_users_prev"
    )
    kept = _ranked_by_new_users(joined, n)
    change = F.coalesce(F.col("new_users"), F.lit(0)) - F.coalesce(F.col("new_users_prev"), F.lit(0))
    with_change = kept.select(
        F.coalesce(F.col("device_category"), F.lit("Unknown")).alias("name"),
        "new_users",
        "new_users_prev",
        change.cast("long").alias("change"),
    )
    biggest = F.max(F.abs(F.col("change"))).over(Window.partitionBy())
    return with_change.select(
        "name",
        "new_users",
        "new_users_prev",
        "change",
        ratio(F.col("change"), F.col("new_users_prev")).alias("change_pct"),
        ratio(F.abs(F.col("change")), biggest).alias("relative"),
    )


# ---- channel quality -------------------------------------------------------------

MIN_SESSIONS = 100


def _active_members(star: Star, sel: Selection, by: str) -> DataFrame:
    per = K.kpis(star, sel, [by]).where(F.col("sessions") > 0)
    total = K.kpi_totals(star, sel).select(
        F.col("sessions").alias("_all_sessions"), F.coalesce(F.col("ecvr"), F.lit(0.0)).alias("_bench_ecvr")
    )
    largest = per.agg(
        F.count(F.lit(1)).alias("_active"),
        F.max("sessions").alias("_most_sessions"),
        F.max(F.coalesce("ecvr", F.lit(0.0))).alias("_best_ecvr"),
    )
    one_row = total.crossJoin(largest)
    return _with_rank(per, "sessions").crossJoin(F.broadcast(one_row)).withColumn(
        "share", ratio(F.col("sessions"), F.col("_all_sessions"))
    )


def _verdict(min_sessions: int) -> Column:
    big = F.col("share") >= F.lit(1.0) / F.col("_active")
    converts = F.coalesce(F.col("ecvr"), F.lit(0.0)) >= F.col("_bench_ecvr")
    return (
        F.when(F.col("sessions") < F.lit(min_sessions), F.lit("Low data"))
        .when(big & converts, F.lit("Scale"))
        .when(big, F.lit("Fix funnel"))
        .when(converts, F.lit("Hidden gem"))
        .otherwise(F.lit("Monitor"))
    )


def source_rank(star: Star, sel: Selection, by: str = "traffic_source") -> DataFrame:
    return _active_members(star, sel, by).select(by, "sessions", "rank")


def source_verdict(star: Star, sel: Selection, by: str = "traffic_source", min_sessions: int = MIN_SESSIONS) -> DataFrame:
    return _active_members(star, sel, by).select(by, "sessions", "share", _verdict(min_sessions).alias("verdict"))


def channel_quality(
    star: Star, sel: Selection, by: str = "traffic_source", n: int = 6, min_sessions: int = MIN_SESSIONS
) -> DataFrame:
    active = _active_members(star, sel, by)
    return active.where(F.col("rank") <= n).select(
        by,
        "rank",
        "sessions",
        "share",
        "engagement_rate",
        F.coalesce(F.col("ecvr"), F.lit(0.0)).alias("ecvr"),
        F.coalesce(F.col("revenue_per_user"), F.lit(0.0)).alias("revenue_per_user"),
        _verdict(min_sessions).alias("verdict"),
    )


def quality_quadrant(
    star: Star, sel: Selection, by: str = "traffic_source", n: int = 6, min_sessions: int = MIN_SESSIONS
) -> DataFrame:
    """Share against conversion as 0-100 positions, with the two threshold lines."""
    active = _active_members(star, sel, by)
    e = F.coalesce(F.col("ecvr"), F.lit(0.0))
    largest_share = ratio(F.col("_most_sessions"), F.col("_all_sessions"))
    placed = (
        active.withColumn("_e", e)
        .withColumn("_x_max", F.greatest(F.lit(0.01), F.lit(BAR_HEADROOM) * largest_share))
        .withColumn("_y_max", F.greatest(F.lit(0.001), F.lit(BAR_HEADROOM) * F.col("_best_ecvr")))
    )
    return placed.where(F.col("rank") <= n).select(
        by,
        F.round(F.lit(100.0) * F.col("share") / F.col("_x_max"), 1).alias("x"),
        F.round(F.lit(100.0) * F.col("_e") / F.col("_y_max"), 1).alias("y"),
        F.least(F.lit(100.0), F.lit(100.0) * (F.lit(1.0) / F.col("_active")) / F.col("_x_max")).alias("threshold_x"),
        F.least(F.lit(100.0), F.lit(100.0) * F.col("_bench_ecvr") / F.col("_y_max")).alias("threshold_y"),
        _verdict(min_sessions).alias("verdict"),
    )


def quality_benchmark(star: Star, sel: Selection) -> DataFrame:
    """All-member sessions, engagement, conversion and revenue per user (not an average of members)."""
    return K.kpi_totals(star, sel).select("sessions", "engagement_rate", "ecvr", "revenue_per_user")

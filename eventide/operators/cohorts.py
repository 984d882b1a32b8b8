"""Retention of weekly cohorts of new devices."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.functions.measures import ratio
from eventide.operators.kpis import NEW_USER_EVENTS

WORD = 64


def retention_cohorts(fact: DataFrame) -> DataFrame:
    """What share of each week's new devices is active in every later week.

    A device's activity is a bitmap of weeks, 64 to a word, merged by bitwise or, so
    repeated events change nothing and a device costs a few words however often
    it comes.  Equal bitmaps are counted before they are opened.  The result has every
    week from a cohort's own to the last loaded one, also those in which nobody returns.
    """
    first, last = fact.agg(F.min("date_key"), F.max("date_key")).first()
    first = first or dt.date(2000, 1, 1)
    start = first - dt.timedelta(days=first.weekday())
    weeks = ((last or first) - start).days // 7 + 1
    week = F.expr("datediff(date_key, start) div 7").cast("int")
    rows = fact.where("user_key is not null").withColumn("start", F.lit(start)).select("user_key", "event_name", week.alias("week"))
    rows = rows.groupBy("user_key", F.expr(f"week div {WORD}").cast("int").alias("word")).agg(
        F.expr(f"bit_or(shiftleft(1L, week % {WORD}))").alias("bits"),
        F.min(F.when(F.col("event_name").isin(*NEW_USER_EVENTS), F.col("week"))).alias("cohort"),
    )
    devices = rows.groupBy("user_key").agg(F.min("cohort").alias("cohort"), F.collect_list(F.struct("word", "bits")).alias("words"))
    devices = devices.where("cohort is not null")
    sizes = devices.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    alike = devices.select("cohort", F.explode("words").alias("w")).groupBy("cohort", "w.word", "w.bits").agg(F.count(F.lit(1)).alias("n"))
    bit = F.explode(F.expr(f"filter(sequence(0, {WORD - 1}), k -> getbit(bits, k) = 1)"))
    active = alike.select("cohort", "word", "n", bit.alias("bit")).groupBy("cohort", F.expr(f"word * {WORD} + bit - cohort").alias("week_number"))
    grid = sizes.select("cohort", "cohort_size", F.explode(F.sequence(F.lit(0), F.lit(weeks - 1) - F.col("cohort"))).alias("week_number"))
    found = grid.join(active.agg(F.sum("n").alias("n")), ["cohort", "week_number"], "left")
    returned = F.coalesce("n", F.lit(0))
    return found.select(
        F.date_add(F.lit(start), F.col("cohort") * 7).alias("cohort_week"),
        F.col("week_number").cast("int").alias("week_number"),
        "cohort_size",
        returned.alias("active_users"),
        ratio(returned, F.col("cohort_size")).alias("retention"),
    )

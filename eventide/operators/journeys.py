"""What visitors do one after another: an ordered funnel, and page paths that many sessions share."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.measures import ratio
from eventide.operators.analyses import FUNNEL_STEPS

LONGEST_PATH = 2**31 - 1


def ordered_funnel(fact: DataFrame, steps=FUNNEL_STEPS, max_gap: dt.timedelta = dt.timedelta(hours=24)) -> DataFrame:
    """Devices that go through the first n steps in order, each at most ``max_gap`` after the one before.

    Any chain of events counts, and other events may lie between.  In time order an
    event continues a chain if the latest event that reached the step before is recent
    enough.  No chain is longer than ``(len(steps) - 1) * max_gap``, so a device's time is cut
    into periods of that length and each is read with the next one; the tasks' work
    depends on a device's pace, not on its history.
    """
    gap = max_gap // dt.timedelta(microseconds=1)
    period = max(gap * (len(steps) - 1), 1)
    at = "event_timestamp"
    events = fact.where(F.col("event_name").isin(*steps) & F.col("user_key").isNotNull() & F.col(at).isNotNull())
    events = events.select("user_key", at, "event_name").distinct()
    number = F.expr(f"({at} - pmod({at}, {period}L)) div {period}L")
    rows = events.withColumn("period", F.explode(F.array(number - 1, number)))
    before = Window.partitionBy("user_key", "period").orderBy(at).rangeBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("reached_1", F.when(F.col("event_name") == steps[0], F.col(at)))
    for n, name in enumerate(steps[1:], 2):
        rows = rows.withColumn("_last", F.max(f"reached_{n - 1}").over(before))
        rows = rows.withColumn(f"reached_{n}", F.when((F.col("event_name") == name) & (F.col(at) - F.col("_last") <= gap), F.col(at)))
    reached = [F.count(f"reached_{n}").alias(f"n_{n}") for n in range(1, len(steps) + 1)]
    totals = rows.groupBy("user_key").agg(*reached).agg(*[F.count_if(F.col(f"n_{n}") > 0).alias(f"n_{n}") for n in range(1, len(steps) + 1)])
    lines = [
        F.struct(
            F.lit(n).alias("step"),
            F.lit(name).alias("event_name"),
            F.col(f"n_{n}").alias("devices"),
            (1.0 - ratio(F.col(f"n_{n}"), F.col(f"n_{n - 1}")) if n > 1 else F.lit(None).cast("double")).alias("drop_off"),
        )
        for n, name in enumerate(steps, 1)
    ]
    return totals.select(F.inline(F.array(*lines)))


def session_pages(fact: DataFrame) -> DataFrame:
    """(user_key, session_id, event_timestamp, page): pages of every session; one that follows itself counts once.

    A page is its address up to the first ``?`` or ``#``.
    """
    views = fact.where("event_name = 'page_view' and session_id is not null and page_location is not null and event_timestamp is not null")
    page = F.regexp_extract("page_location", r"^[^?#]*", 0).alias("page")
    views = views.select("user_key", "session_id", "event_timestamp", page).distinct()
    order = Window.partitionBy("user_key", "session_id").orderBy("event_timestamp", "page")
    return views.withColumn("_last", F.lag("page").over(order)).where("_last is null or _last != page").drop("_last")


def frequent_page_paths(fact: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Lists of two or more pages that at least ``min_share`` of the sessions visit in this order.

    PrefixSpan extends only paths that are frequent themselves.  Pages too rare for
    any frequent path are dropped before a session's pages are gathered.
    """
    pages = session_pages(fact)
    visits = pages.select("user_key", "session_id", "page").distinct()
    sessions = visits.select("user_key", "session_id").distinct().count()
    least = max(1, math.ceil(round(min_share * sessions, 6)))
    common = visits.groupBy("page").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least).select("page")
    ordered = F.array_sort(F.collect_list(F.struct("event_timestamp", "page")))
    paths = pages.join(common, "page").groupBy("user_key", "session_id").agg(ordered.alias("views"))
    sequences = paths.select(F.transform("views", lambda v: F.array(v["page"])).alias("sequence"))
    # half a session less, so that rounding does not lift the bound above ``least``
    share = min(1.0, (least - 0.5) / max(sequences.count(), 1))
    miner = PrefixSpan(minSupport=share, maxPatternLength=LONGEST_PATH)
    found = miner.findFrequentSequentialPatterns(sequences).where((F.size("sequence") > 1) & (F.col("freq") >= least))
    return found.select(F.flatten("sequence").alias("pages"), F.col("freq").alias("sessions"), (F.col("freq") / F.lit(float(max(sessions, 1)))).alias("share"))

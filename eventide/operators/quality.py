"""Data-quality rules over a loaded warehouse.

Each rule gives one row ``(test, severity, failing_rows, what_it_checks)``; zero
failing rows is a pass.  The report grades the rules (PASS, or FAIL/WARN by
severity) and sorts failures first.  Rules that only count share one scan of the
event fact, and all links of a fact to its dimensions share another, which counts
keys before anti-joining them: it shuffles one row per key, not one per event.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.operators.star import Star

RULE_COLUMNS = ("test", "severity", "failing_rows", "what_it_checks")

KEYED_DIMENSIONS = (
    ("device", "dim_device", "device_key"),
    ("geo", "dim_geo", "geo_key"),
    ("traffic_source", "dim_traffic_source", "traffic_source_key"),
    ("item", "dim_item", "item_key"),
    ("user", "dim_user", "user_key"),
)

ORPHAN_LINKS = (
    ("device", "dim_device", "device_key", False),
    ("geo", "dim_geo", "geo_key", False),
    ("traffic_source", "dim_traffic_source", "traffic_source_key", False),
    ("user", "dim_user", "user_key", True),
    ("date", "dim_date", "date_key", False),
)

FRESHNESS_DAYS = 3


Rule = tuple[str, str, Column, str]


def _rules(df: DataFrame, rules: list[Rule]) -> DataFrame:
    """One row per rule (name, severity, failing rows, meaning) from a frame of one row."""
    rows = [
        F.struct(
            F.lit(test).alias("test"),
            F.lit(severity).alias("severity"),
            F.coalesce(failing, F.lit(0)).cast("long").alias("failing_rows"),
            F.lit(what).alias("what_it_checks"),
        )
        for test, severity, failing, what in rules
    ]
    return df.select(F.inline(F.array(*rows)))


def _rule(df: DataFrame, test: str, severity: str, failing: Column, what: str) -> DataFrame:
    return _rules(df, [(test, severity, failing, what)])


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def fact_stats(star: Star) -> DataFrame:
    """The counts of the event fact that several rules use, as one row; unused ones are not computed."""
    return star["fact_events"].agg(
        F.count(F.lit(1)).alias("stored"),
        F.count_if(F.col("event_id").isNull() | F.col("date_key").isNull()).alias("unkeyed"),
        F.count("session_id").alias("in_session"),
        F.min("date_key").alias("first_day"),
        F.max("date_key").alias("last_day"),
        F.size(F.collect_set("date_key")).alias("days"),
    )


def _with_source(stats: DataFrame, star: Star, export: DataFrame) -> DataFrame:
    """Add ``source``: the export's rows in the loaded range, whose bounds are literals so that the scan prunes shards."""
    first, last = star["fact_events"].agg(F.min("date_key"), F.max("date_key")).first()
    source = export.where(F.col("shard_date").between(F.lit(first), F.lit(last))) if first is not None else export.limit(0)
    return stats.crossJoin(source.agg(F.count(F.lit(1)).alias("source")))


def _with_sessions(stats: DataFrame, star: Star) -> DataFrame:
    return stats.crossJoin(star["fact_sessions"].agg(F.coalesce(F.sum("event_count"), F.lit(0)).alias("accounted")))


def _not_empty() -> Rule:
    return ("fact_events_not_empty", "error", F.when(F.col("stored") == 0, 1), "the event fact has at least one row")


def _source_count() -> Rule:
    failing = F.abs(F.col("stored") - F.col("source"))
    return ("fact_events_matches_source_row_count", "error", failing, "stored event rows equal export rows of the loaded shard range")


def _not_null() -> Rule:
    return ("event_id_and_date_key_not_null", "error", F.col("unkeyed"), "every event has an event id and a date key")


def _sessions_reconcile() -> Rule:
    failing = F.abs(F.col("in_session") - F.col("accounted"))
    return ("sessions_account_for_all_events", "error", failing, "events with a session id add up to the sessions' event counts")


def _date_coverage(today: dt.date, max_age_days: int) -> list[Rule]:
    missing = F.datediff("last_day", "first_day") + 1 - F.col("days")
    stale = F.when(F.datediff(F.lit(today), "last_day") > max_age_days, 1)
    return [
        ("no_missing_days", "warn", missing, "every day between the first and last loaded day has events"),
        ("data_is_fresh", "warn", stale, f"the last loaded day is at most {max_age_days} days old"),
    ]


def check_not_empty(star: Star) -> DataFrame:
    return _rules(fact_stats(star), [_not_empty()])


def check_source_count(star: Star, export: DataFrame) -> DataFrame:
    """Stored rows against export rows whose shard lies in the loaded date range."""
    return _rules(_with_source(fact_stats(star), star, export), [_source_count()])


def check_not_null(star: Star) -> DataFrame:
    return _rules(fact_stats(star), [_not_null()])


def check_sessions_reconcile(star: Star) -> DataFrame:
    return _rules(_with_sessions(fact_stats(star), star), [_sessions_reconcile()])


def check_date_coverage(star: Star, today: dt.date, max_age_days: int = FRESHNESS_DAYS) -> DataFrame:
    return _rules(fact_stats(star), _date_coverage(today, max_age_days))


def check_event_id_unique(star: Star, examples: int = 10) -> DataFrame:
    """Event ids (NULL counted as one value) on two or more rows, with a few examples."""
    repeated = star["fact_events"].groupBy("event_id").count().where(F.col("count") > 1)
    failing = repeated.agg(F.count(F.lit(1)).alias("n"))
    sample = (
        repeated.select("event_id")
        .orderBy(F.col("event_id").asc_nulls_first())
        .limit(examples)
        .agg(F.collect_list(F.struct("event_id")).alias("_s"))
        .select(F.transform("_s", lambda s: s["event_id"]).alias("examples"))
    )
    rule = _rule(failing, "event_id_unique", "error", F.col("n"), "every event id occurs once")
    return rule.crossJoin(sample).select("test", "severity", "failing_rows", "examples", "what_it_checks")


def check_dimension_keys(star: Star) -> DataFrame:
    """Surplus rows per keyed dimension: rows minus distinct non-NULL keys."""
    parts = []
    for name, dim, key in KEYED_DIMENSIONS:
        agg = star[dim].agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(key).alias("keys"))
        parts.append(
            _rule(agg, f"dim_{name}_one_row_per_key", "error", F.col("rows") - F.col("keys"),
                  f"{dim} has exactly one row per {key}")
        )
    return _union(parts)


def orphan_counts(star: Star, fact: str, links) -> DataFrame:
    """One row with a column per link ``(name, dimension, key, null_exempt)``: the fact's rows without a dimension row.

    One scan of the fact serves all links.
    """
    column = lambda key: "item_id" if key == "item_key" else key
    pairs = [F.struct(F.lit(name).alias("link"), F.col(column(key)).cast("string").alias("key")) for name, _, key, _ in links]
    per_key = star[fact].select(F.inline(F.array(*pairs))).groupBy("link", "key").agg(F.count(F.lit(1)).alias("n"))
    exempt = [name for name, _, _, null_exempt in links if null_exempt]
    per_key = per_key.where(F.col("key").isNotNull() | ~F.col("link").isin(exempt))
    known = _union([star[dim].select(F.lit(name).alias("link"), F.col(key).cast("string").alias("key")) for name, dim, key, _ in links])
    missing = per_key.join(known, ["link", "key"], "left_anti")
    return missing.agg(*[F.coalesce(F.sum(F.when(F.col("link") == name, F.col("n"))), F.lit(0)).alias(name) for name, *_ in links])


def check_orphans(star: Star) -> DataFrame:
    parts = []
    for label, fact in (("events", "fact_events"), ("sessions", "fact_sessions")):
        rules = [
            (f"orphans_{label}_to_dim_{name}", "error", F.col(name), f"every {fact} row's {key} has a row in {dim}")
            for name, dim, key, _ in ORPHAN_LINKS
        ]
        parts.append(_rules(orphan_counts(star, fact, ORPHAN_LINKS), rules))
    items = orphan_counts(star, "fact_event_items", [("item", "dim_item", "item_key", True)])
    parts.append(_rule(items, "orphans_items_to_dim_item", "error", F.col("item"), "every item line's item id has a dim_item row"))
    return _union(parts)


def check_duplicate_transactions(star: Star) -> DataFrame:
    purchases = star["fact_events"].where(
        (F.col("event_name") == "purchase")
        & F.col("transaction_id").isNotNull()
        & (F.col("transaction_id") != "(not set)")
    )
    repeated = purchases.groupBy("transaction_id").count().where(F.col("count") > 1)
    return _rule(
        repeated.agg(F.count(F.lit(1)).alias("n")), "duplicate_purchase_transaction_ids", "warn", F.col("n"),
        "no transaction id is shared by several purchase events",
    )


def quality_rules(star: Star, export: DataFrame, today: dt.date) -> DataFrame:
    """All 24 rules as (test, severity, failing_rows, what_it_checks)."""
    stats = _with_sessions(_with_source(fact_stats(star), star, export), star)
    counted = [_not_empty(), _source_count(), _not_null(), _sessions_reconcile(), *_date_coverage(today, FRESHNESS_DAYS)]
    return _union(
        [
            _rules(stats, counted),
            check_event_id_unique(star).drop("examples"),
            check_dimension_keys(star),
            check_orphans(star),
            check_duplicate_transactions(star),
        ]
    )


def quality_report(star: Star, export: DataFrame, today: dt.date) -> DataFrame:
    """Graded rules: PASS at zero, else FAIL (errors) or WARN (warnings); failures first."""
    rules = quality_rules(star, export, today)
    status = (
        F.when(F.col("failing_rows") == 0, F.lit("PASS"))
        .when(F.col("severity") == "error", F.lit("FAIL"))
        .otherwise(F.lit("WARN"))
    )
    graded = rules.withColumn("status", status)
    return graded.orderBy(status_order(), "test").select("test", "status", "failing_rows", "what_it_checks")


def status_order() -> Column:
    """Sort key of a graded report: FAIL, then WARN, then PASS."""
    return F.when(F.col("status") == "FAIL", 0).when(F.col("status") == "WARN", 1).otherwise(2)


def table_row_counts(star: Star, tables) -> DataFrame:
    return _union([star[t].agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(t).alias("table_name"), "row_count")
                   for t in tables])


def dimension_key_profile(star: Star) -> DataFrame:
    parts = [
        star[dim].agg(F.count(F.lit(1)).alias("row_count"), F.count_distinct(key).alias("distinct_keys")).select(
            F.lit(dim).alias("table_name"), "row_count", "distinct_keys"
        )
        for _, dim, key in KEYED_DIMENSIONS
    ]
    return _union(parts)


def orphan_profile(star: Star) -> DataFrame:
    """Events without a device, geo or traffic-source row."""
    links = ORPHAN_LINKS[:3]
    rows = [F.struct(F.lit(name).alias("dimension"), F.col(name).cast("long").alias("orphan_events")) for name, *_ in links]
    return orphan_counts(star, "fact_events", links).select(F.inline(F.array(*rows)))


def platform_coverage(star: Star) -> DataFrame:
    return star["fact_events"].groupBy("platform").agg(
        F.count(F.lit(1)).alias("events"), F.count("app_info_key").alias("events_with_app")
    )

"""Every counting rule fires on data made faulty for the test, and small extracts are worked out by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from eventide.operators import flatten as FL
from eventide.operators import quality as Q
from eventide.operators.star import Selection, Star
from tests.rows import event, frame, item, micros, small_star

DAY = dt.date(2025, 11, 20)
LATER = DAY + dt.timedelta(days=3)


@pytest.fixture(scope="module")
def rows():
    return [
        event(DAY, micros(DAY, 9), "page_view", user="a", session=1, page="/a"),
        event(DAY, micros(DAY, 10), "purchase", user="a", session=1, revenue=9.0, transaction="T", app_id="app",
              items=[item("p", quantity=2, revenue=6.0), item("p", quantity=1, revenue=3.0), item("q")]),
        event(LATER, micros(LATER, 9), "page_view", user="b", session=2),
    ]


@pytest.fixture(scope="module")
def star(spark, rows):
    return small_star(spark, rows)


def failing(star, export, today=LATER):
    return {r["test"]: r["failing_rows"] for r in Q.quality_rules(star, export, today).collect() if r["failing_rows"]}


def changed(star, **tables):
    return Star({**star.tables, **tables})


def test_counting_rules_fire_on_faulty_tables(spark, star, rows):
    export, fact = frame(spark, rows), star["fact_events"]
    assert failing(star, export) == {"no_missing_days": 2}
    assert failing(star, export, LATER + dt.timedelta(days=4)) == {"no_missing_days": 2, "data_is_fresh": 1}
    twice = changed(star, fact_events=fact.unionByName(fact.where("user_key = 'b'")))
    assert failing(twice, export) == {
        "no_missing_days": 2, "fact_events_matches_source_row_count": 1, "event_id_unique": 1, "sessions_account_for_all_events": 1}
    unkeyed = changed(star, fact_events=fact.withColumn("event_id", F.when(F.col("user_key") == "a", F.col("event_id"))))
    assert failing(unkeyed, export) == {"no_missing_days": 2, "event_id_and_date_key_not_null": 1}
    empty = failing(changed(star, fact_events=fact.limit(0)), export)
    assert empty == {"fact_events_not_empty": 1, "sessions_account_for_all_events": 3}
    no_items = changed(star, dim_item=star["dim_item"].where("item_key = 'q'"), dim_user=star["dim_user"].limit(0))
    assert failing(no_items, export) == {
        "no_missing_days": 2, "orphans_items_to_dim_item": 2, "orphans_events_to_dim_user": 3, "orphans_sessions_to_dim_user": 2}


def test_single_checks_agree_with_the_report(spark, star, rows):
    export = frame(spark, rows)
    broken = changed(star, fact_events=star["fact_events"].limit(0))
    single = [Q.check_not_empty(broken), Q.check_source_count(broken, export), Q.check_not_null(broken),
              Q.check_sessions_reconcile(broken), Q.check_date_coverage(broken, LATER)]
    assert {r["test"]: r["failing_rows"] for part in single for r in part.collect()} == {
        "fact_events_not_empty": 1, "fact_events_matches_source_row_count": 0, "event_id_and_date_key_not_null": 0,
        "sessions_account_for_all_events": 3, "no_missing_days": 0, "data_is_fresh": 0}
    lost = changed(star, dim_geo=star["dim_geo"].limit(0))
    assert {r[0]: r[1] for r in Q.orphan_profile(lost).collect()} == {"device": 0, "geo": 3, "traffic_source": 0}

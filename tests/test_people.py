"""Persons, likely buyers, crawlers and erased devices in small shops made up for the tests."""

import datetime as dt
import random

import pytest

from eventide.operators import people
from eventide.plans import privacy
from eventide.plans.warehouse import ERASED, Warehouse, refresh_window
from tests.rows import event, item, micros, param, small_star, write_export

DAY = dt.date(2025, 11, 20)
NEXT = DAY + dt.timedelta(days=1)


def test_person_profiles_by_hand(spark):
    organic, mail = ("google", "organic", None), ("news", "email", None)
    buy = lambda day, user, revenue, transaction, **more: event(day, micros(day, 12), "purchase", user=user, revenue=revenue, transaction=transaction, **more)
    rows = [
        event(DAY, micros(DAY, 9), "page_view", user="a", user_id="C1", session=1, source=organic) | {"user_first_touch_timestamp": 7},
        event(NEXT, micros(NEXT, 9), "page_view", user="b", user_id="C1", session=1, source=mail) | {"user_first_touch_timestamp": 5},
        event(NEXT, micros(NEXT, 9), "page_view", user="b", session=2, source=organic),
        buy(DAY, "a", 10.0, "T1"), buy(DAY, "a", 10.0, "T1"), buy(NEXT, "b", 4.0, "T1", session=2), buy(NEXT, "b", 1.5, "T2", session=2),
        buy(NEXT, "z", 3.0, "T1"), event(DAY, 1, "page_view", user=None, session=9),
    ]
    got = {r[0]: tuple(r)[1:] for r in people.person_profiles(small_star(spark, rows * 2)).collect()}
    assert got == {"a": (2, DAY, NEXT, "Email", 3, 2, 15.5), "z": (1, NEXT, NEXT, "Organic Search", 0, 1, 3.0)}


def test_likely_buyers_score_higher_and_the_future_is_not_read(spark):
    rng, first = random.Random(7), dt.date(2025, 9, 1)
    rows = []
    for k in range(120):
        keen = k % 4 == 0
        for d in range(0, 90, 3):
            day = first + dt.timedelta(days=d)
            rows.append(event(day, micros(day, 9), "add_to_cart" if keen and rng.random() < 0.7 else "page_view", user=f"u{k}"))
            if keen and rng.random() < 0.2:
                rows.append(event(day, micros(day, 10), "purchase", user=f"u{k}"))
    as_of = dt.date(2025, 11, 10)
    fact = small_star(spark, rows)["fact_events"]
    scores = {r.user_key: r.score for r in people.purchase_propensity(fact, as_of).collect()}
    keen = [s for u, s in scores.items() if int(u[1:]) % 4 == 0]
    other = [s for u, s in scores.items() if int(u[1:]) % 4]
    assert len(scores) == 120 and min(keen) > max(other) and all(0 <= s <= 1 for s in scores.values())
    past = {r.user_key: r.score for r in people.purchase_propensity(fact.where(f"date_key <= '{as_of}'"), as_of).collect()}
    assert past == pytest.approx(scores)
    assert {r.score for r in people.purchase_propensity(fact.where("event_name != 'purchase'"), as_of).collect()} == {0.0}


def test_only_the_crawler_is_automated(spark):
    rows = [event(DAY, micros(DAY, 0, 1, k), "page_view", user="bot", session=k) for k in range(40)]
    rows += [event(DAY, micros(DAY, 0, 1, k), "page_view", user="fan", session=k, engaged="1") for k in range(38)]
    rows += [event(DAY, micros(DAY, 9), "page_view", user="guest", session=1), event(DAY, micros(DAY, 9), "purchase", user="buyer", session=1)]
    found = people.automated_traffic(small_star(spark, rows)).collect()
    assert [(r.user_key, r.sessions, r.share_of_sessions) for r in found] == [("bot", 40, 0.5)]
    assert tuple(found[0])[6:] == (38 / 80, 38 / 40, 1 / 80, 1 / 40)


def consent(day, ts, user, answer, **more):
    return event(day, ts, "page_view", user=user, **more) | {"privacy_info": {"analytics_storage": answer, "ads_storage": None, "uses_transient_token": None}}


def test_erased_devices_are_gone_everywhere_and_stay_out(spark, scratch):
    here = dict(country="Narnia", session=1, items=[item("only-theirs")], properties=[param("tier", "Gold")])
    gone = [
        consent(DAY, micros(DAY, 9), "left", "Yes", **here), consent(NEXT, micros(NEXT, 9), "left", "No", session=1),
        event(DAY, None, "page_view", user="left", items=[item("no-time")]), event(DAY, micros(DAY, 9), "page_view", user="left", shard=NEXT),
        consent(DAY, 5, "both", "Yes"), consent(DAY, 5, "both", "No"), event(DAY, 9, "scroll", user="both"),
    ]
    stay = [consent(DAY, 1, "back", "No"), consent(DAY, 2, "back", "Yes"), consent(DAY, 1, None, "No"), event(DAY, 1, "page_view", user="quiet", country="Oz")]
    refresh_window(spark, write_export(spark, stay, f"{scratch}/clean"), f"{scratch}/want", DAY, NEXT, NEXT)
    want = {r.table_name: r.row_count for r in privacy.table_row_counts(Warehouse(spark, f"{scratch}/want").star(), privacy.ALL_TABLES).collect()}
    source, wh = write_export(spark, gone + stay, f"{scratch}/all"), f"{scratch}/wh"
    refresh_window(spark, source, wh, DAY, NEXT, NEXT)
    report = {r.table_name: (r.rows_before, r.rows_after) for r in privacy.erasure_report(spark, source, wh, NEXT).collect()}
    assert {name: after for name, (_, after) in report.items()} == want and report["fact_events"] == (10, 4)
    assert {r[0] for r in spark.read.parquet(f"{wh}/{ERASED}").collect()} == {"left", "both"}
    assert spark.read.parquet(f"{wh}/_quarantine/export_rows").count() == 0
    assert privacy.erase_withdrawn_devices(spark, source, wh, NEXT) == 0
    refresh_window(spark, source, wh, DAY, NEXT, NEXT)
    assert Warehouse(spark, wh).read("fact_events").count() == 4

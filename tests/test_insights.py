"""Attribution, cohorts, orders, journeys and change drivers over small made-up shops, by hand and by brute force."""

import datetime as dt
import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

import pytest

from eventide.operators import cohorts, journeys
from eventide.operators.compare import comparison
from eventide.operators.star import Selection
from tests.rows import event, micros, param, small_star

DAY = dt.date(2025, 11, 20)
HOUR = 3_600_000_000
NOON = micros(DAY, 12)


def touch(ts, user, source, **more):
    return event(DAY, ts, "page_view", user=user, params=[param("source", source)], **more)


def buy(ts, user, revenue=None, **more):
    return event(DAY, ts, "purchase", user=user, revenue=revenue, transaction="T", **more)


def test_cohorts_show_every_week(spark):
    monday = dt.date(2025, 11, 3)
    on = lambda day, name, user: event(monday + dt.timedelta(days=day), 1, name, user=user)
    rows = [on(0, "first_visit", "a"), on(6, "page_view", "a"), on(14, "page_view", "a"), on(14, "page_view", "a"), on(3, "first_open", "b")]
    rows += [on(8, "first_visit", "c"), on(1, "page_view", "c"), on(9, "page_view", "old"), on(22, "page_view", None), on(14, "first_visit", "a")]
    got = {tuple(r)[:2]: tuple(r)[2:] for r in cohorts.retention_cohorts(small_star(spark, rows)["fact_events"]).collect()}
    second = monday + dt.timedelta(days=7)
    assert got == {
        (monday, 0): (2, 2, 1.0), (monday, 1): (2, 0, 0.0), (monday, 2): (2, 1, 0.5), (monday, 3): (2, 0, 0.0),
        (second, 0): (1, 1, 1.0), (second, 1): (1, 0, 0.0), (second, 2): (1, 0, 0.0),
    }


def test_cohorts_reach_over_many_years(spark):
    monday = dt.date(2020, 1, 6)
    rows = [event(monday, 1, "first_visit", user="a")] + [event(monday + dt.timedelta(weeks=w), 1, "x", user="a") for w in (63, 64, 200)]
    fact = small_star(spark, rows)["fact_events"]
    assert [r.week_number for r in cohorts.retention_cohorts(fact).orderBy("week_number").collect() if r.active_users] == [0, 63, 64, 200]
    assert cohorts.retention_cohorts(fact.where("false")).collect() == []


def refund(ts, transaction, value, user="a"):
    row = event(DAY, ts, "refund", user=user, transaction=transaction)
    row["ecommerce"]["refund_value_in_usd"] = value
    return row


def brute_pairs(baskets, least):
    single, pairs = Counter(), Counter()
    for products in baskets.values():
        single.update(products)
        pairs.update(combinations(sorted(products), 2))
    return {p: (n, single[p[0]], single[p[1]], pytest.approx(n * len(baskets) / (single[p[0]] * single[p[1]]))) for p, n in pairs.items() if n >= least}


def brute_funnel(rows, steps, gap):
    furthest = Counter()
    for user in {r["user_pseudo_id"] for r in rows}:
        times = [[r["event_timestamp"] for r in rows if r["user_pseudo_id"] == user and r["event_name"] == s] for s in steps]
        alive, n = set(times[0]), 0
        while alive and n < len(steps):
            n += 1
            furthest[n] += 1
            alive = {t for t in times[n] if any(0 < t - a <= gap for a in alive)} if n < len(steps) else set()
    return [furthest[n] for n in range(1, len(steps) + 1)]


def test_ordered_funnel_matches_brute_force(spark):
    rng, steps = random.Random(3), ("view_item", "add_to_cart", "purchase")
    rows = [event(DAY, NOON + rng.randrange(0, 120) * HOUR, rng.choice(steps), user=f"u{rng.randrange(80)}") for _ in range(400)]
    fact = small_star(spark, rows + rows[:50] + [event(DAY, NOON, "view_item", user=None), event(DAY, None, "view_item", user="n")])["fact_events"]
    got = journeys.ordered_funnel(fact).orderBy("step").collect()
    want = brute_funnel(rows, steps, 24 * HOUR)
    assert [r.devices for r in got] == want and 0 < want[2] < want[1] < want[0]
    assert [r.drop_off for r in got] == [None, pytest.approx(1 - want[1] / want[0]), pytest.approx(1 - want[2] / want[1])]
    twice = journeys.ordered_funnel(fact, ("view_item", "view_item"), dt.timedelta(hours=2)).orderBy("step").collect()
    assert [r.devices for r in twice] == brute_funnel(rows, ("view_item", "view_item"), 2 * HOUR)


def test_a_cart_before_its_view_does_not_count(spark):
    rows = [event(DAY, 5, "add_to_cart"), event(DAY, 6, "view_item"), event(DAY, 6, "add_to_cart"), event(DAY, 7, "purchase")]
    assert [tuple(r) for r in journeys.ordered_funnel(small_star(spark, rows)["fact_events"]).orderBy("step").collect()] == [
        (1, "view_item", 1, None), (2, "add_to_cart", 0, 1.0), (3, "purchase", 0, None)]
    assert journeys.ordered_funnel(small_star(spark, rows[:1])["fact_events"].where("false")).count() == 3


def test_frequent_paths_match_brute_force(spark):
    rng = random.Random(4)
    rows = []
    for s in range(40):
        user = rng.choice(["a", None])
        rows += [event(DAY, NOON + rng.randrange(6), "page_view", user=user, session=s, page=f"/{rng.choice('abcde')}{rng.choice(['', '?q=1', '#x'])}") for _ in range(rng.randrange(1, 7))]
    visits = defaultdict(set)
    for r in rows:
        place = {p["key"]: p["value"] for p in r["event_params"]}
        visits[r["user_pseudo_id"], place["ga_session_id"]["int_value"]].add((r["event_timestamp"], place["page_location"]["string_value"][:2]))
    want = Counter()
    for seen in visits.values():
        pages = [p for _, p in sorted(seen)]
        pages = [p for k, p in enumerate(pages) if k == 0 or pages[k - 1] != p]
        want.update({c for n in range(2, len(pages) + 1) for c in combinations(pages, n)})
    extra = [event(DAY, NOON, "page_view", session=None, page="/a"), event(DAY, None, "page_view", session=1, page="/a"), event(DAY, 1, "scroll", session=1, page="/a")]
    for share in (Fraction(1, 10), Fraction(7, 40)):
        least = -(-share * len(visits) // 1)
        found = journeys.frequent_page_paths(small_star(spark, rows + rows[:9] + extra)["fact_events"], float(share)).collect()
        assert {tuple(r.pages): (r.sessions, r.share) for r in found} == {p: (n, n / len(visits)) for p, n in want.items() if n >= least}
    assert journeys.frequent_page_paths(small_star(spark, rows)["fact_events"].where("false")).collect() == []


def visits(day, n, bought, tag, **attributes):
    return [event(day, micros(day, 9), "purchase" if k < bought else "page_view", user=f"{tag}{k}", session=1, **attributes) for k in range(n)]

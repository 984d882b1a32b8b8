"""Reports over one small shop whose figures are worked out by hand.

Two days, four first-touch sources (all made up): google sells on both days, bing
vanishes, news is new, and one device has no source at all.
"""

import datetime as dt
import tempfile

import pytest
from eventide.operators import compare as C
from eventide.operators import kpis as K
from eventide.operators import reports as R
from eventide.operators import star as S
from eventide.plans.warehouse import Warehouse, refresh_window
from tests.rows import event, item, micros, write_export

BEFORE, DAY = dt.date(2025, 11, 19), dt.date(2025, 11, 20)
TODAY = S.Selection(DAY, DAY)
USERS, NEW_USERS, PURCHASES, ECVR, REVENUE = range(5)


@pytest.fixture(scope="module")
def star(spark):
    google = dict(source=("google", "organic", None), category="mobile", country="Narnia")
    bing = dict(source=("bing", "organic", None), category="tablet", country="Mordor")
    news = dict(source=("news", "email", None), category="desktop", country="Oz")
    unknown = dict(source=None, category="desktop", country="Oz")
    cart = [item("i1"), item("i2")]
    rows = [
        event(BEFORE, micros(BEFORE, 9), "first_visit", user="g1", session=1, **google),
        event(BEFORE, micros(BEFORE, 10), "purchase", user="g1", session=1, revenue=10.0, **google),
        event(BEFORE, micros(BEFORE, 9), "session_start", user="b1", session=2, **bing),
        event(DAY, micros(DAY, 9), "session_start", user="g1", session=3, page="/a", **google),
        event(DAY, micros(DAY, 9, 10), "purchase", user="g1", session=3, revenue=15.0, **google),
        event(DAY, micros(DAY, 9), "first_visit", user="g2", session=4, page="/a", engaged="1", **google),
        event(DAY, micros(DAY, 9), "first_visit", user="n1", session=5, **news),
        event(DAY, micros(DAY, 9, 1), "add_to_cart", user="n1", session=5, items=cart, **news),
        event(DAY, micros(DAY, 9, 2), "purchase", user="n1", session=5, revenue=5.0, items=cart[:1], **news),
        event(DAY, micros(DAY, 9), "page_view", user="z1", session=6, **unknown),
    ]
    folder = tempfile.mkdtemp(prefix="eventide-test-")
    refresh_window(spark, write_export(spark, rows, f"{folder}/src"), f"{folder}/wh", BEFORE, DAY, DAY)
    return Warehouse(spark, f"{folder}/wh").star()


@pytest.fixture(scope="module")
def change(star):
    return C.comparison(star, TODAY)


@pytest.fixture(scope="module")
def no_change(star):
    """The first loaded day has no day before it to compare with."""
    return C.comparison(star, S.Selection(BEFORE, BEFORE))


def rows(df, *columns):
    return {tuple(r) for r in (df.select(*columns) if columns else df).collect()}


def of_kpi(df, kpi, *columns):
    return rows(df.where(df["kpi_order"] == kpi), *columns)


def test_periods_and_members(star):
    assert rows(S.active_dates(star)) == {(BEFORE,), (DAY,)}
    assert rows(S.trailing_period(star, 7)) == {(DAY - dt.timedelta(days=6), DAY)}
    assert rows(C.period_bounds(star, TODAY)) == {(DAY, DAY, 1, BEFORE, BEFORE, BEFORE, True)}
    assert rows(C.period_bounds(star, S.Selection(BEFORE, DAY)), "comparison_available") == {(False,)}
    assert rows(S.dimension_members(star)) == {
        *[("device_category", c) for c in ("mobile", "tablet", "desktop")], *[("country", c) for c in ("Narnia", "Mordor", "Oz")],
    }


def test_kpis_per_source_and_their_shares(star):
    assert rows(K.kpis(star, TODAY, ["traffic_source"])) == {
        ("google", 2, 1, 2, 1, 15.0, 0.5, 0.5, 7.5), ("news", 1, 1, 1, 1, 5.0, 1.0, None, 5.0), (None, 1, None, 1, None, None, None, None, None),
    }
    assert rows(K.kpis(star, TODAY, ["device_category", "country"]), "device_category", "country", "users", "revenue") == {
        ("mobile", "Narnia", 2, 15.0), ("desktop", "Oz", 2, 5.0),
    }
    assert rows(K.share_of_total(star, TODAY)) == {("google", 0.5, 0.5, 0.5, 0.75), ("news", 0.25, 0.5, 0.25, 0.25), (None, 0.25, None, 0.25, None)}
    assert of_kpi(K.kpi_by_name(star, TODAY), ECVR, "traffic_source", "value") == {("google", 0.5), ("news", 1.0), (None, None)}
    assert rows(R.quality_benchmark(star, TODAY)) == {(4, 0.25, 0.5, 5.0)}
    assert rows(R.daily_trend(star, TODAY)) == {(DAY, USERS, 4.0), (DAY, NEW_USERS, 2.0), (DAY, PURCHASES, 2.0), (DAY, ECVR, 0.5), (DAY, REVENUE, 20.0)}


def test_changes_against_the_day_before(star, change):
    before = {r[0]: tuple(r)[1:] for r in C.previous_period_kpis(star, change).collect()}
    assert before["google"] == (2, 1, 1, 0.5, 15.0, 1, 1, 1, 1.0, 10.0)
    assert before["bing"] == (None, None, None, None, None, 1, None, None, None, None)
    relative = {r[0]: tuple(r)[1:] for r in C.kpi_change_pct(star, change).collect()}
    assert relative == {"google": (1.0, 0.0, 0.0, -0.5, 0.5), "bing": (-1.0, None, None, None, None), "news": (None,) * 5, None: (None,) * 5}
    absolute = {(r[0], r[1]): tuple(r)[2:] for r in C.kpi_change_abs(star, change).collect()}
    assert absolute["google", "ecvr"] == (-50.0, "pp", True)
    assert absolute["bing", "users"] == (-1.0, "count", True) and absolute["news", "revenue"] == (5.0, "usd", True)
    assert of_kpi(R.acquisition_table(star, change), ECVR, "traffic_source", "delta") == {("google", -50.0), ("news", 100.0), ("bing", 0.0), (None, 0.0)}


def test_scorecard(star, change, no_change):
    assert rows(R.kpi_scorecard(star, change).drop("kpi_name")) == {
        (USERS, 4.0, 2.0, 1.0, "up"), (NEW_USERS, 2.0, 1.0, 1.0, "up"), (PURCHASES, 2.0, 1.0, 1.0, "up"), (ECVR, 0.5, 0.5, 0.0, "flat"),
        (REVENUE, 20.0, 10.0, 1.0, "up"),
    }
    assert rows(R.kpi_scorecard(star, no_change), "previous", "direction") == {(None, "not available")}


def test_bars_and_variances(star, change, no_change):
    bars = {r[0]: tuple(r)[1:] for r in of_kpi(R.actual_vs_previous(star, change), USERS, "traffic_source", "scale_max", "below_previous")}
    assert {k: v[1] for k, v in bars.items()} == {"google": False, "news": False, None: False, "bing": True}
    assert [v[0] for v in bars.values()] == pytest.approx([2.3] * 4)
    variance = R.absolute_variance(star, change)
    assert of_kpi(variance, REVENUE, "traffic_source", "delta", "relative") == {("google", 5.0, 1.0), ("news", 5.0, 1.0), ("bing", None, None), (None, None, None)}
    assert of_kpi(variance, ECVR, "traffic_source", "relative") == {("google", -0.5), ("news", 1.0), ("bing", None), (None, None)}
    assert rows(R.absolute_variance(star, no_change), "delta", "relative") == {(None, None)}
    percent = R.relative_variance(star, change)
    assert of_kpi(percent, USERS, "traffic_source", "pct", "capped_pct", "is_outlier", "is_new") == {
        ("google", 100, 100, False, False), ("news", None, None, False, True), (None, None, None, False, True), ("bing", None, None, None, None),
    }


def test_movers_keep_ties(star, change, no_change):
    movers = R.top_movers(star, change, n=1)
    assert of_kpi(movers, USERS, "display_name", "rank", "change") == {("google", 1, 1.0), ("news", 1, 1.0), ("(not set)", 1, 1.0), ("bing", 1, -1.0)}
    assert of_kpi(movers, ECVR, "display_name") == {("news",)}
    assert of_kpi(R.top_movers(star, change), ECVR, "display_name", "rank", "change") == {("news", 1, 1.0), ("google", 2, -0.5)}
    assert rows(R.top_movers(star, no_change)) == set()
    moved = R.lift_and_drag(star, change)
    assert of_kpi(moved, USERS) == {(USERS, 2.0, 1.0, "news", 1.0, "bing", -1.0)}
    assert of_kpi(moved, ECVR) == {(ECVR, 0.0, 0.0, "news", 1.0, "google", -0.5)}


def test_countries_and_devices(star, change):
    assert rows(R.top_countries(star, TODAY)) == {("Narnia", 1, 1, 1.0, 0.5, True), ("Oz", 1, 1, 1.0, 0.5, True), ("Mordor", None, 3, None, None, False)}
    assert {r[0] for r in rows(R.top_countries(star, TODAY, n=1))} == {"Narnia", "Oz"}
    assert rows(R.device_momentum(star, change)) == {("mobile", 1, 1, 0, 0.0, 0.0), ("desktop", 1, None, 1, None, 1.0), ("tablet", None, None, 0, None, 0.0)}


def test_source_quality(star):
    assert rows(R.source_rank(star, TODAY)) == {("google", 2, 1), ("news", 1, 2), (None, 1, 2)}
    verdicts = lambda least: rows(R.source_verdict(star, TODAY, min_sessions=least), "traffic_source", "verdict")
    assert verdicts(1) == {("google", "Scale"), ("news", "Hidden gem"), (None, "Monitor")}
    assert verdicts(2) == {("google", "Scale"), ("news", "Low data"), (None, "Low data")}
    assert rows(R.channel_quality(star, TODAY, n=1)) == {("google", 1, 2, 0.5, 0.5, 0.5, 7.5, "Low data")}
    # largest share 1/2 and best conversion 1, each with 15 % headroom; three active sources
    (place,) = R.quality_quadrant(star, TODAY, n=1, min_sessions=1).collect()
    assert tuple(place)[:3] == ("google", 87.0, 43.5) and place["verdict"] == "Scale"
    assert (place["threshold_x"], place["threshold_y"]) == (pytest.approx(100 / 3 / 0.575), pytest.approx(50 / 1.15))

import datetime as dt

from eventide.operators import dimensions as D
from eventide.operators import flatten as FL
from tests.rows import event, frame, item, micros

DAY = dt.date(2025, 11, 20)
NEXT = DAY + dt.timedelta(days=1)


def fact_of(spark, rows):
    return FL.flatten_events(FL.with_event_id(frame(spark, rows)))


def test_worked_visit_gives_one_session(spark):
    # One made-up visit: six events with a purchase of 50.
    t0 = micros(DAY, 10)
    s = 1
    rows = [
        event(DAY, t0, "session_start", session=s, page="/store"),
        event(DAY, t0 + 1_000_000, "page_view", session=s, engaged="1"),
        event(DAY, t0 + 80_000_000, "view_item", session=s, items=[item("tee", price=20.0)]),
        event(DAY, t0 + 125_000_000, "add_to_cart", session=s, items=[item("tee", price=20.0)]),
        event(DAY, t0 + 210_000_000, "add_to_cart", session=s, items=[item("mug", price=15.0, quantity=2)]),
        event(DAY, t0 + 310_000_000, "purchase", session=s, revenue=50.0, transaction="T-1001",
              items=[item("tee", price=20.0, revenue=20.0), item("mug", price=15.0, quantity=2, revenue=30.0)]),
    ]
    sessions = D.fact_sessions(fact_of(spark, rows)).collect()
    assert len(sessions) == 1
    row = sessions[0]
    assert row["event_count"] == 6
    assert row["session_duration_seconds"] == 310
    assert row["has_purchase"] is True
    assert row["is_engaged"] is True
    assert row["session_revenue_usd"] == 50.0
    assert row["entrance_page"] == "/store"
    assert FL.flatten_items(FL.with_event_id(frame(spark, rows))).count() == 5


def test_session_across_midnight_and_shared_id(spark):
    late = micros(DAY, 23, 59)
    rows = [
        event(DAY, late, "page_view", session=5, user="a"),
        event(NEXT, late + 120_000_000, "page_view", session=5, user="a"),
        event(DAY, late, "page_view", session=5, user="b"),
        event(DAY, late + 5, "page_view", session=5, user=None),
    ]
    sessions = {(r["user_key"], r["date_key"]) for r in D.fact_sessions(fact_of(spark, rows)).collect()}
    assert sessions == {("a", DAY), ("b", DAY), (None, DAY)}


def test_duration_is_whole_seconds(spark):
    t = micros(DAY, 8)
    rows = [event(DAY, t + 900_000, "a", session=1), event(DAY, t + 2_100_000, "b", session=1)]
    assert D.fact_sessions(fact_of(spark, rows)).collect()[0]["session_duration_seconds"] == 1


def test_engagement_stays_null_when_unknown(spark):
    rows = [event(DAY, 1, "a", session=1), event(DAY, 2, "b", session=2, engaged="0")]
    got = {r["session_id"]: r["is_engaged"] for r in D.fact_sessions(fact_of(spark, rows)).collect()}
    assert got == {1: None, 2: False}


def test_user_keeps_last_known_signed_in_id_and_latest_ltv(spark):
    rows = [
        event(DAY, 1, "a", user_id="C1", ltv={"revenue": 5.0, "currency": "USD"}),
        event(DAY, 2, "b", user_id=None, ltv=None),
    ]
    user = D.dim_user(fact_of(spark, rows)).collect()[0]
    assert user["user_id"] == "C1"
    assert user["user_ltv_revenue"] is None


def test_dimension_takes_latest_row_and_null_timestamps_lose(spark):
    rows = [
        event(DAY, 10, "a", category="mobile"),
        event(DAY, None, "b", category="mobile"),
    ]
    fact = fact_of(spark, rows)
    assert D.dim_device(fact).count() == 1
    dims = D.dim_traffic_source(fact).collect()
    assert dims[0]["first_user_default_channel_group"] == "Organic Search"


def test_web_only_history_gives_empty_app_dimension(spark):
    assert D.dim_app_info(fact_of(spark, [event(DAY, 1, "a")])).count() == 0


def test_item_dimension_takes_last_position_of_latest_event(spark):
    rows = [event(DAY, 5, "a", items=[item("x", name="old"), item("x", name="new")]), event(DAY, 1, "b", items=[item("x", name="older")])]
    items = FL.flatten_items(FL.with_event_id(frame(spark, rows)), keep_position=True)
    assert D.dim_item(items).collect()[0]["item_name"] == "new"


def test_calendar_runs_to_end_of_next_year(spark):
    cal = D.dim_date(spark, dt.date(2025, 12, 1))
    row = cal.agg({"date_key": "max"}).collect()[0][0]
    assert row == dt.date(2026, 12, 31)
    first = cal.orderBy("date_key").first()
    assert first["date_key"] == dt.date(2020, 1, 1) and first["day_name"] == "Wednesday" and not first["is_weekend"]

import datetime as dt

import pytest
from pyspark.sql import functions as F

from eventide.operators import flatten as FL
from eventide.sources.export import read_export, scan_export
from tests.rows import event, frame, item, micros, param

DAY = dt.date(2025, 11, 20)


def ids(spark, rows):
    return FL.with_event_id(frame(spark, rows))


def test_repeated_rows_get_distinct_ids_that_survive_reordering(spark):
    a = event(DAY, micros(DAY, 10), "page_view", params=[param("x", "1")])
    b = event(DAY, micros(DAY, 10), "page_view", params=[param("x", "2")])
    rows = [a, a, b]
    first = {(r["event_id"], str(r["event_params"])) for r in ids(spark, rows).collect()}
    second = {(r["event_id"], str(r["event_params"])) for r in ids(spark, list(reversed(rows))).repartition(3).collect()}
    assert len({i for i, _ in first}) == 3
    assert first == second


def test_null_timestamp_gives_null_id(spark):
    out = ids(spark, [event(DAY, None, "page_view")]).collect()
    assert out[0]["event_id"] is None


def test_id_is_md5_of_inputs(spark):
    import hashlib

    ts = micros(DAY, 9)
    out = ids(spark, [event(DAY, ts, "page_view", user=None, bundle=None)]).collect()[0]["event_id"]
    assert out == hashlib.md5(f"|page_view|{ts}||1".encode()).hexdigest()


def test_keys_hash_null_as_empty_and_keep_order(spark):
    a = event(DAY, 1, "x", source=("a", None, None))
    b = event(DAY, 2, "x", source=(None, "a", None))
    c = event(DAY, 3, "x", source=("", "", ""))
    d = event(DAY, 4, "x", source=None)
    fact = FL.flatten_events(ids(spark, [a, b, c, d])).orderBy("event_timestamp").collect()
    keys = [r["traffic_source_key"] for r in fact]
    assert keys[0] != keys[1]
    assert keys[2] == keys[3]


def test_parameters_missing_and_wrong_slot_read_null(spark):
    r = event(DAY, 1, "x", params=[param("session_engaged", integer=1), param("ga_session_id", integer=7)])
    out = FL.flatten_events(ids(spark, [r])).collect()[0]
    assert out["session_engaged"] is None
    assert out["session_id"] == 7
    assert out["page_location"] is None


def test_repeated_lifted_parameter_fails_the_job(spark):
    r = event(DAY, 1, "x", params=[param("page_location", "/a"), param("page_location", "/b")])
    with pytest.raises(Exception, match="more than once"):
        FL.flatten_events(ids(spark, [r])).collect()


def test_repeated_custom_parameter_is_kept_in_the_bridge(spark):
    r = event(DAY, 1, "x", params=[param("percent_scrolled", integer=90), param("percent_scrolled", integer=90)])
    assert FL.flatten_params(ids(spark, [r])).where(F.col("param_key") == "percent_scrolled").count() == 2


def test_empty_and_null_items_give_no_lines(spark):
    rows = [event(DAY, 1, "x", items=[]), event(DAY, 2, "x", items=None), event(DAY, 3, "x", items=[item("a"), item("b")])]
    lines = FL.flatten_items(ids(spark, rows)).collect()
    assert sorted(r["item_id"] for r in lines) == ["a", "b"]
    assert FL.flatten_events(ids(spark, rows)).count() == 3


def test_rejections_take_the_first_failed_rule(spark):
    rows = [
        event(DAY, None, "a", shard=DAY + dt.timedelta(days=1)),
        event(DAY, 1, "b", shard=DAY + dt.timedelta(days=1)),
        event(DAY, 2, "c", params=[param("entrances", integer=1), param("entrances", integer=1)]),
        event(DAY, 3, "d"),
    ]
    df = frame(spark, rows)
    bad = frame(spark, [event(DAY, 4, "e")]).withColumn("event_date", F.lit("2025-1120"))
    got = {r["event_name"]: r["reason"] for r in FL.export_rejections(df.unionByName(bad)).collect()}
    assert got == {"a": "no_timestamp", "b": "shard_mismatch", "c": "repeated_param", "d": None, "e": "bad_date"}


@pytest.mark.parametrize("flat", [True, False])
def test_shards_may_store_a_field_with_different_types(spark, scratch, flat):
    days = [dt.date(2025, 11, 18) + dt.timedelta(days=k) for k in range(3)]
    for k, day in enumerate(days):
        shard = frame(spark, [event(day, 1, f"e{k}", user="a")]).withColumn("stream_id", F.lit(k).cast(("string", "int", "bigint")[k]))
        shard = shard.withColumn("new_field", F.lit(1)) if k == 2 else shard
        shard = shard.coalesce(1).write.mode("append")
        (shard if flat else shard.partitionBy("shard_date")).parquet(f"{scratch}/export")
    rows = read_export(spark, f"{scratch}/export").collect()
    assert sorted((r["event_name"], r["stream_id"], r["shard_date"]) for r in rows) == [(f"e{k}", str(k), day) for k, day in enumerate(days)]
    assert [r["event_name"] for r in scan_export(spark, f"{scratch}/export", days[1], days[1]).collect()] == ["e1"]
    assert scan_export(spark, f"{scratch}/export", days[2], days[1]).count() == 0

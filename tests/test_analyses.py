import datetime as dt
import os
import shutil

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from eventide.operators import flatten as FL
from eventide.operators import quality as Q
from eventide.operators.star import Selection, Star
from eventide.plans.warehouse import Warehouse, refresh_window
from eventide.streaming import intraday as S
from tests.rows import event, frame, micros, param, write_export

DAY = dt.date(2025, 11, 20)


def test_quality_rules_pass_clean_data_and_catch_corruption(spark, scratch):
    rows = [
        event(DAY, micros(DAY, 9), "purchase", user="a", session=1, revenue=5.0, transaction="T1"),
        event(DAY, micros(DAY, 10), "purchase", user="a", session=1, revenue=5.0, transaction="T1"),
        event(DAY, micros(DAY, 11), "purchase", user="b", session=2, revenue=5.0, transaction="(not set)"),
        event(DAY, micros(DAY, 12), "purchase", user="c", session=3, revenue=5.0, transaction="(not set)"),
    ]
    src = write_export(spark, rows, f"{scratch}/src")
    refresh_window(spark, src, f"{scratch}/wh", DAY, DAY, DAY)
    star = Warehouse(spark, f"{scratch}/wh").star()
    export = spark.read.parquet(src)
    report = {r["test"]: (r["status"], r["failing_rows"]) for r in Q.quality_report(star, export, DAY).collect()}
    assert len(report) == 24
    assert report["duplicate_purchase_transaction_ids"] == ("WARN", 1)
    assert all(status == "PASS" for test, (status, _) in report.items() if test != "duplicate_purchase_transaction_ids")
    # corrupt: drop the device dimension rows and repeat a device key
    broken = dict(star.tables)
    dev = star["dim_device"]
    broken["dim_device"] = dev.unionByName(dev).unionByName(dev.withColumn("device_key", F.lit(None).cast("string")))
    broken["dim_geo"] = star["dim_geo"].limit(0)
    report = {r["test"]: r["failing_rows"] for r in Q.quality_rules(Star(broken), export, DAY).collect()}
    assert report["dim_device_one_row_per_key"] == 2
    assert report["orphans_events_to_dim_geo"] == 4
    assert report["orphans_sessions_to_dim_geo"] == 3


def test_stream_numbers_ids_over_the_whole_stream_and_survives_restart(spark, scratch):
    a = event(DAY, micros(DAY, 9), "page_view", user="a", session=1)
    b = event(DAY, micros(DAY, 10), "page_view", user="b", session=1)
    late = event(DAY, micros(DAY, 8), "session_start", user="a", session=1, page="/first")
    files = f"{scratch}/incoming"
    os.makedirs(files)
    # equal to the first row but for the day that it is stored on
    moved = event(DAY + dt.timedelta(days=3), micros(DAY, 9), "page_view", user="a")
    batches = [[a, b], [a], [late], [moved]]
    wh = f"{scratch}/wh"
    for i, batch in enumerate(batches):
        part = f"{scratch}/part{i}"
        frame(spark, batch).coalesce(1).write.parquet(part)
        name = [f for f in os.listdir(part) if f.endswith(".parquet")][0]
        shutil.copy(f"{part}/{name}", f"{files}/{i:03d}.parquet")
        # each file is one trigger; the job stops and is restarted after every file
        S.stream_fact_events(spark, files, wh, max_files_per_trigger=1)
    streamed = sorted(r["event_id"] for r in S.stored_stream_fact(spark, wh).collect())
    whole = sorted(r["event_id"] for r in FL.with_event_id(frame(spark, [a, b, a, late, moved])).collect())
    assert streamed == whole
    sessions = S.stream_sessions(spark, wh).collect()
    first = [r for r in sessions if r["user_key"] == "a"][0]
    assert first["entrance_page"] == "/first" and first["event_count"] == 3

    # the fact stream stopped before its commit and wrote its last batch again
    changes = f"{wh}/{S.CHANGES}/batch_{2:012d}"
    rows = spark.read.parquet(changes)
    spark.createDataFrame(rows.collect(), rows.schema).write.mode("overwrite").parquet(changes)
    again = [r for r in S.stream_sessions(spark, wh).collect() if r["user_key"] == "a"]
    assert [r["event_count"] for r in again] == [3]


def test_stream_stops_between_storing_and_confirming(spark, scratch):
    row = event(DAY, micros(DAY, 9), "page_view", user="a", session=1)
    held = event(DAY, micros(DAY, 9), "page_view", user="a", shard=DAY + dt.timedelta(days=1))
    files, wh, seen = f"{scratch}/incoming", f"{scratch}/wh", []
    for _ in range(4):
        frame(spark, [row, row, held]).coalesce(1).write.mode("append").parquet(files)

    def stop(batch):
        seen.append(batch)
        if len(seen) in (2, 3):
            raise RuntimeError("made to stop")

    for _ in range(3):
        try:
            S.stream_fact_events(spark, files, wh, 1, stop)
        except StreamingQueryException as stopped:
            assert "made to stop" in str(stopped)
    assert seen == [0, 1, 1, 1, 2, 3]
    streamed = sorted(r["event_id"] for r in S.stored_stream_fact(spark, wh).collect())
    assert streamed == sorted(r["event_id"] for r in FL.with_event_id(frame(spark, [row] * 8)).collect())
    assert spark.read.parquet(f"{wh}/{S.HELD}").count() == 4


def test_stream_fails_on_a_repeated_lifted_parameter(spark, scratch):
    twice = event(DAY, micros(DAY, 9), "page_view", session=1, params=[param("ga_session_id", integer=2)])
    files = f"{scratch}/twice"
    frame(spark, [twice]).coalesce(1).write.parquet(files)
    with pytest.raises(Exception):
        S.stream_fact_events(spark, files, f"{scratch}/wh")

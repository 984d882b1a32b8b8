import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from eventide.plans.warehouse import Warehouse, refresh_window, replace_date_window
from tests.rows import event, frame, micros, param, write_export

D1 = dt.date(2025, 11, 20)
D2 = D1 + dt.timedelta(days=1)
TODAY = dt.date(2025, 11, 25)


def _rows():
    return [
        event(D1, micros(D1, 23, 59), "session_start", user="a", session=1, page="/a", engaged="1"),
        event(D2, micros(D1, 23, 59) + 120_000_000, "purchase", user="a", session=1, revenue=10.0,
              transaction="T1", shard=D2),
        event(D2, micros(D2, 9), "page_view", user="b", session=2),
        event(D1, micros(D1, 10), "page_view", user="c", session=3, shard=D2),
    ]


def _fact(spark, wh):
    return sorted((r["event_id"], r["date_key"]) for r in Warehouse(spark, wh).read("fact_events").collect())


def test_rerun_is_idempotent_and_mismatches_are_held(spark, scratch):
    src = write_export(spark, _rows(), f"{scratch}/src")
    wh = f"{scratch}/wh"
    refresh_window(spark, src, wh, D1, D2, TODAY)
    first = _fact(spark, wh)
    refresh_window(spark, src, wh, D1, D2, TODAY)
    assert _fact(spark, wh) == first
    assert len(first) == 3
    held = spark.read.parquet(f"{wh}/_quarantine/export_rows").collect()
    assert [r["reason"] for r in held] == ["shard_mismatch"]


def test_pieces_equal_whole(spark, scratch):
    src = write_export(spark, _rows(), f"{scratch}/src")
    whole, parts = f"{scratch}/whole", f"{scratch}/parts"
    replace_date_window(spark, src, whole, D1, D2)
    replace_date_window(spark, src, parts, D1, D1)
    replace_date_window(spark, src, parts, D2, D2)
    assert _fact(spark, whole) == _fact(spark, parts)


@pytest.mark.parametrize("apart", [1, 40])
def test_equal_events_of_different_days_keep_different_ids(spark, scratch, apart):
    # three events equal on the id inputs, stored on two days; the second day may be far from their timestamp
    later = D1 + dt.timedelta(days=apart)
    rows = [event(day, micros(D1, 12), "page_view", user=None, session=k) for k, day in enumerate([D1, D1, later, later + dt.timedelta(days=1)])]
    src = write_export(spark, rows, f"{scratch}/src")
    ids = lambda wh: sorted(i for i, _ in _fact(spark, wh))
    replace_date_window(spark, src, f"{scratch}/whole", D1, rows[-1]["shard_date"])
    assert len(set(ids(f"{scratch}/whole"))) == 4
    for order in ([D1, later, rows[-1]["shard_date"]], [rows[-1]["shard_date"], later, D1, D1, later]):
        parts = f"{scratch}/parts{len(order)}"
        for day in order:
            replace_date_window(spark, src, parts, day, day)
        assert ids(parts) == ids(f"{scratch}/whole")


def test_a_large_load_equals_a_small_one(spark, data_root, scratch, monkeypatch):
    from eventide.plans import warehouse as W

    src = os.path.join(data_root, "sf0.001", "export_events.parquet")
    first, last = dt.date(2025, 9, 1), dt.date(2025, 11, 29)
    small, large = Warehouse(spark, f"{scratch}/small"), Warehouse(spark, f"{scratch}/large")
    refresh_window(spark, src, small.root, first, last, TODAY)
    monkeypatch.setattr(W, "SMALL_LOAD_EVENTS", 0)
    refresh_window(spark, src, large.root, first, last, TODAY)
    replace_date_window(spark, src, large.root, dt.date(2025, 10, 1), dt.date(2025, 10, 9))
    for name in (*W.ALL_TABLES, *W.SUMMARIES):
        assert small.read(name).exceptAll(large.read(name)).count() == 0 == large.read(name).exceptAll(small.read(name)).count(), name


def test_only_repeated_events_are_shuffled_for_their_number(spark, monkeypatch):
    from eventide.plans import warehouse as W

    view = lambda user, bundle, page=None: event(D1, micros(D1, 9), "page_view", user=user, bundle=bundle, page=page)
    rows = frame(spark, [view("a", 1, "/2"), view("a", 1, "/1"), view("a", 2), view(None, 3), view(None, 3), *[view(f"u{k}", 1) for k in range(50)]])
    seen, number = [], W.FL.with_ordinal
    monkeypatch.setattr(W.FL, "with_ordinal", lambda df: (seen.append(df.count()), number(df))[1])
    got, want = W.numbered_rows(rows), number(rows)
    assert seen == [4]
    assert sorted(map(repr, got.collect())) == sorted(map(repr, want.collect()))


def test_a_large_load_keeps_no_second_copy_of_its_events(spark, scratch, monkeypatch):
    from eventide.plans import warehouse as W

    rows = [event(D1, micros(D1, 9), "page_view", user=f"u{k}") for k in range(30)]
    kept, store = {}, W.stored
    monkeypatch.setattr(W, "SMALL_LOAD_EVENTS", 0)
    monkeypatch.setattr(W, "stored", lambda df, purpose: (kept.update({purpose: df.count()}), store(df, purpose))[1])
    replace_date_window(spark, write_export(spark, [*rows, rows[0]], f"{scratch}/in"), f"{scratch}/wh", D1, D1)
    assert kept["numbered-events"] == 2
    assert len(_fact(spark, f"{scratch}/wh")) == 31


def test_small_results_are_kept_in_few_partitions(spark):
    from eventide.session import cached

    kept = cached(spark.range(100).groupBy((F.col("id") % 50).alias("key")).count())
    assert kept.count() == 50
    assert kept.rdd.getNumPartitions() == 1
    kept.unpersist()


def test_stored_days_are_compressed_with_zstd(spark, scratch):
    import pyarrow.parquet as pq

    replace_date_window(spark, write_export(spark, _rows(), f"{scratch}/in"), f"{scratch}/wh", D1, D2)
    files = Warehouse(spark, f"{scratch}/wh").read("fact_events").inputFiles()
    groups = [pq.ParquetFile(f.removeprefix("file://")).metadata.row_group(0) for f in files]
    assert groups and {g.column(0).compression for g in groups} == {"ZSTD"}


def test_a_repeated_lifted_parameter_changes_nothing(spark, scratch):
    wh = f"{scratch}/wh"
    replace_date_window(spark, write_export(spark, _rows(), f"{scratch}/v1"), wh, D1, D2)
    before = _fact(spark, wh)
    bad = _rows() + [event(D2, micros(D2, 9), "page_view", session=1, params=[param("ga_session_id", integer=2)])]
    with pytest.raises(ValueError, match="more than once"):
        replace_date_window(spark, write_export(spark, bad, f"{scratch}/v2"), wh, D1, D2)
    assert _fact(spark, wh) == before


def test_emptied_day_disappears_and_late_event_is_added(spark, scratch):
    wh = f"{scratch}/wh"
    src1 = write_export(spark, _rows(), f"{scratch}/v1")
    replace_date_window(spark, src1, wh, D1, D2)
    later = [r for r in _rows() if r["shard_date"] != D1] + [
        event(D2, micros(D2, 11), "page_view", user="d", session=4)
    ]
    src2 = write_export(spark, later, f"{scratch}/v2")
    replace_date_window(spark, src2, wh, D1, D2)
    days = Warehouse(spark, wh).read("fact_events").groupBy("date_key").count().collect()
    assert {r["date_key"]: r["count"] for r in days} == {D2: 3}


def test_start_after_end_writes_nothing(spark, scratch):
    src = write_export(spark, _rows(), f"{scratch}/src")
    with pytest.raises(ValueError):
        refresh_window(spark, src, f"{scratch}/wh", D2, D1, TODAY)
    assert not Warehouse(spark, f"{scratch}/wh").exists("fact_events")


def test_clean_reload_clears_the_quarantine(spark, scratch):
    wh = f"{scratch}/wh"
    replace_date_window(spark, write_export(spark, _rows(), f"{scratch}/v1"), wh, D1, D2)
    held = lambda: spark.read.parquet(f"{wh}/_quarantine/export_rows").count()
    assert held() == 1
    clean = [r for r in _rows() if r["event_date"] == r["shard_date"].strftime("%Y%m%d")]
    replace_date_window(spark, write_export(spark, clean, f"{scratch}/v2"), wh, D1, D2)
    assert held() == 0


def test_failed_model_rebuild_keeps_the_stored_models(spark, scratch, monkeypatch):
    from eventide.plans import warehouse as W

    wh = f"{scratch}/wh"
    refresh_window(spark, write_export(spark, _rows(), f"{scratch}/src"), wh, D1, D2, TODAY)
    counts = lambda: {t: Warehouse(spark, wh).read(t).count() for t in W.MODEL_TABLES}
    before, right = counts(), W.model_tables

    def failing(*args):
        tables = right(*args)
        tables["dim_user"] = tables["dim_user"].withColumn("user_id", F.raise_error(F.lit("made to fail")).cast("string"))
        return tables

    monkeypatch.setattr(W, "model_tables", failing)
    with pytest.raises(Exception, match="made to fail"):
        W.build_models(spark, wh, TODAY)
    assert counts() == before and before["dim_user"] > 0

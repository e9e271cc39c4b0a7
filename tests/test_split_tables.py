"""Tables that are folders of several files. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from flakeline.jobs import quality, streams
from flakeline.sources.export import with_file_position

from .builders import batch_rows, export_rows


@pytest.fixture(scope="module")
def split_dir(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("split")
    export = export_rows(spark, [{}, {"order_item_id": 102}, {"order_id": None}, {}])
    landed = batch_rows(spark, [
        {"run_id": 5, "batch_file": "b5", "order_id": 50 + i, "order_item_id": 500 + i, "landed_at": dt.datetime(2025, 3, 1, 10 + i // 2),
         "late_delivery_risk": i % 2} for i in range(4)])
    for name, rows in [("supply_orders", export), ("order_batches", landed)]:
        for half in ("_seq < 2", "_seq >= 2"):
            rows.where(half).drop("_seq").coalesce(1).write.mode("append").parquet(str(folder / f"{name}.parquet"))
    return str(folder)


def test_positions_leave_rows_where_they_are_read(spark, split_dir):
    table = with_file_position(spark.read.parquet(f"{split_dir}/supply_orders.parquet"))
    assert sorted(r["_seq"] for r in table.select("_seq").collect()) == [0, 1, 2, 3]
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        plan = with_file_position(spark.read.parquet(f"{split_dir}/supply_orders.parquet"))._jdf.queryExecution().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_late_items_read_every_file(spark, split_dir):
    late = streams.stream_late_delivery_by_window(spark, split_dir).collect()
    assert [(r.window_start, r["items"], r.late_items) for r in late] == [(dt.datetime(2025, 3, 1), 4, 2)]


def test_a_run_in_two_files_is_loaded_whole(spark, split_dir):
    loaded = streams.batch_stream_load(spark, split_dir).collect()
    assert [(r.run_id, r.outcome, r.orders_appended) for r in loaded] == [(5, "SUCCESS", 4)]


def test_hourly_sales_read_every_file(spark, split_dir):
    sales = streams.stream_sales_by_market_hour(spark, split_dir).collect()
    assert sorted((r.window_start.hour, r["items"], r.total) for r in sales) == [(10, 2, 200.0), (11, 2, 200.0)]


def test_quarantine_stores_whole_rows_and_returns_every_reason(spark, split_dir, monkeypatch):
    targets = quality.new_targets(spark, "quarantine")
    monkeypatch.setattr(quality, "new_targets", lambda *_: targets)
    reasons = [r.reason for r in quality.quarantine_bad_rows(spark, split_dir).orderBy("_seq").collect()]
    stored = spark.read.parquet(targets.warehouse.path("quarantine"))
    assert sorted(r.reason for r in stored.collect()) == sorted(r for r in reasons if r)
    assert {"market", "profit_ratio_calc", "reason"} <= set(stored.columns)
    assert reasons.count("null_key") == reasons.count("duplicate_item") == 1

"""Loads, landing, checks and audit on small made-up exports."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from flakeline.model import BATCH_COLUMNS, EXPORT_COLUMNS
from flakeline.operators.quality import (
    check_column_types,
    check_foreign_keys,
    check_primary_keys,
)
from flakeline.plans import loads as L
from flakeline.plans.clean import clean_orders
from flakeline.plans.dimensions import build_dimensions
from flakeline.plans.incremental import UnknownMembersError, snowflake_incremental
from flakeline.plans.snowflake import build_model
from flakeline.sources import bronze
from flakeline.sources.export import prepare_export
from flakeline.sources.warehouse import Warehouse
from tests.builders import batch_rows, export_rows

RUN_TIME = dt.datetime(2025, 1, 2, 1, 0, 5)
L_BATCH = BATCH_COLUMNS + EXPORT_COLUMNS

ITEMS = [
    {"order_id": 1, "order_item_id": 101, "order_date_dateorders": "1/1/2025 10:00"},
    {"order_id": 1, "order_item_id": 102, "delivery_status": "Late delivery"},
    {"order_id": 2, "order_item_id": 201, "customer_id": 51, "order_city": "Rosa",
     "order_state": "Norte", "order_country": "Chile", "order_date_dateorders": "2/5/2025 8:00"},
    {"order_id": 3, "order_item_id": 301, "customer_id": 52, "order_city": "Rosa",
     "order_state": "Norte", "order_country": "Peru", "order_date_dateorders": "garbage"},
]


def targets(tmp_path) -> L.LoadTargets:
    return L.LoadTargets(str(tmp_path / "bronze"), Warehouse(root=str(tmp_path / "wh")))


def full(spark, tmp_path, rows=ITEMS):
    t = targets(tmp_path)
    raw = export_rows(spark, rows)
    out = L.full_load(raw, prepare_export(raw), t)
    return t, {r.table_name: r.row_count for r in out.collect()}


def test_unknown_mode_is_refused_before_work(spark, tmp_path):
    raw = export_rows(spark, ITEMS)
    t = targets(tmp_path)
    with pytest.raises(ValueError):
        L.full_load(raw, prepare_export(raw), t, mode="global")
    assert not os.path.exists(tmp_path / "bronze")


def test_shared_state_name_fans_out_by_name(spark):
    dims = build_dimensions(clean_orders(export_rows(spark, ITEMS)))
    states = dims["dim_state"].where(F.col("state_name") == "Norte").count()
    cities = dims["dim_city"].where(F.col("city_name") == "Rosa").count()
    assert states == 2 and cities == 2


def test_checks_find_planted_violations(spark):
    model = build_model(clean_orders(export_rows(spark, ITEMS)))
    model["dim_type"] = model["dim_type"].unionByName(
        model["dim_type"].select(F.lit(1).cast("long").alias("type_id"),
                                 F.lit("x" * 51).alias("type_name")))
    model["fact_item_order"] = model["fact_item_order"].withColumn(
        "product_id", F.when(F.col("order_item_id") == 301, F.lit(555)).otherwise(
            F.col("product_id")))
    pk = [(r.table_name, r.key_value) for r in check_primary_keys(model).collect()]
    fk = [(r.table_name, r.column_name, r.key_value) for r in check_foreign_keys(model).collect()]
    ty = [(r.table_name, r.column_name, r.bad_values) for r in check_column_types(model).collect()]
    assert pk == [("dim_type", "1")]
    assert fk == [("fact_item_order", "product_id", "555")]
    assert ty == [("dim_type", "type_name", 1)]


@pytest.mark.parametrize("stop_at", ["fact_order", "fact_item_order", "audit_logs"])
def test_stopped_run_is_completed_once(spark, tmp_path, monkeypatch, stop_at):
    t, _ = full(spark, tmp_path)
    batch = batch_rows(spark, [{"run_id": 9, "batch_file": "b", "landed_at": dt.datetime(2025, 3, 1),
                                "order_id": 7 + i // 2, "order_item_id": 701 + i} for i in range(4)])
    typed = prepare_export(batch, declared=L_BATCH)
    append = Warehouse.append

    class Stop(BaseException):
        """Stands for a process that ends without any clean-up."""

    def stopping(self, df, name):
        if name == stop_at:
            raise Stop
        append(self, df, name)

    with monkeypatch.context() as m, pytest.raises(Stop):
        m.setattr(Warehouse, "append", stopping)
        L.incremental_load(batch, typed, t, 9, RUN_TIME)
    for _ in range(2):
        results = L.restart_after_stop(batch, typed, t).collect()
        if results:
            assert [(r.run_id, r.outcome, r.orders_appended) for r in results] == [(9, "SUCCESS", 2)]
    assert results == []
    assert t.warehouse.read(spark, "fact_order").count() == 3 + 2
    assert t.warehouse.read(spark, "fact_item_order").select("order_item_id").distinct().count() == 4 + 4
    assert t.warehouse.read(spark, "fact_item_order").count() == 4 + 4
    assert bronze.read_bronze(spark, t.batch_bronze, batch.schema).count() == 4
    with pytest.raises(L.KeyConflictError):
        L.incremental_load(batch, typed, t, 9, RUN_TIME)


def test_unknown_member_refuses_the_batch(spark, tmp_path):
    stored = build_model(clean_orders(export_rows(spark, ITEMS)))
    batch = batch_rows(spark, [{"run_id": 3, "batch_file": "b", "landed_at": dt.datetime(2025, 3, 1),
                                "order_city": "Brand New Town"}])
    with pytest.raises(UnknownMembersError, match="1 in all, stored in"):
        snowflake_incremental(prepare_export(batch, declared=L_BATCH), stored, RUN_TIME)


def test_full_bronze_leaves_batches_and_other_months(spark, tmp_path):
    t = targets(tmp_path)
    batch = batch_rows(spark, [{"run_id": 1, "batch_file": "b", "landed_at": dt.datetime(2025, 1, 5)}])
    bronze.append_batches(batch, t.batch_bronze)
    bronze.write_full(export_rows(spark, ITEMS), t.full_bronze)
    bronze.write_full(export_rows(spark, ITEMS[2:3]), t.full_bronze)
    landed = bronze.read_bronze(spark, t.full_bronze, export_rows(spark, ITEMS).schema)
    assert landed.where("month = '01'").count() == 2
    assert landed.where("month = '02'").count() == 1
    assert bronze.read_bronze(spark, t.batch_bronze, batch.schema).count() == 1


def test_empty_export_gives_sixteen_empty_tables(spark):
    from flakeline.plans.snowflake import snowflake_full, table_summary

    tables, clean = snowflake_full(prepare_export(export_rows(spark, ITEMS).limit(0)))
    rows = {r.table_name: (r.row_count, r.key_sum) for r in table_summary(tables).collect()}
    clean.unpersist()
    assert len(rows) == 16 and set(rows.values()) == {(0, None)}


def test_stream_results_survive_a_stop_after_the_load(spark, tmp_path):
    from flakeline.streaming.landing import load_stream, read_landed

    t, _ = full(spark, tmp_path)
    rows = batch_rows(spark, [{"run_id": 5, "batch_file": "b5", "order_id": 50, "order_item_id": 501,
                               "landed_at": dt.datetime(2025, 3, 1)}])
    rows.drop("_seq").coalesce(1).write.parquet(str(tmp_path / "landing"))
    L.incremental_load(rows, prepare_export(rows, declared=L_BATCH), t, 5, RUN_TIME)
    stream = read_landed(spark, str(tmp_path / "landing"), "*.parquet", rows.drop("_seq").schema)
    load_stream(stream, t, str(tmp_path / "results"), str(tmp_path / "ckpt"))
    found = spark.read.parquet(str(tmp_path / "results")).collect()
    assert [(r.run_id, r.outcome, r.orders_appended) for r in found] == [(5, "SUCCESS", 1)]

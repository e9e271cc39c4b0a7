"""Versions of the warehouse, runs loaded together, growing dimensions and customer history, on made-up rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from flakeline.model import BATCH_COLUMNS, EXPORT_COLUMNS, TABLE_ORDER
from flakeline.plans import loads as L
from flakeline.plans.customer_versions import current_history, extend_history
from flakeline.sources import bronze
from flakeline.sources.export import prepare_export
from flakeline.sources.warehouse import Warehouse
from tests.builders import batch_rows, export_rows

DECLARED = BATCH_COLUMNS + EXPORT_COLUMNS
ITEMS = [{"order_id": 1, "order_item_id": 101}, {"order_id": 2, "order_item_id": 201, "type": "CASH", "customer_id": 51}]


def run(run_id, hour, *rows):
    landed = {"run_id": run_id, "batch_file": "b", "landed_at": dt.datetime(2025, 3, 1, hour)}
    return [{**landed, "order_id": run_id * 10, "order_item_id": run_id * 100 + i, **row} for i, row in enumerate(rows)]


def loaded(spark, tmp_path, name="wh", by_path=False):
    targets = L.LoadTargets(str(tmp_path / f"{name}-bronze"), Warehouse(root=str(tmp_path / name)))
    raw = export_rows(spark, ITEMS)
    L.full_load(raw, prepare_export(raw), targets, by_path=by_path)
    return targets


def load(spark, targets, rows, **options):
    raw = batch_rows(spark, rows)
    found = L.restart_after_stop(raw, prepare_export(raw, declared=DECLARED), targets, **options).collect()
    return {r.run_id: (r.outcome, r.orders_appended) for r in found}


def contents(spark, warehouse):
    pinned = warehouse.pinned(spark)
    return {name: sorted(map(tuple, pinned.read(spark, name).collect()), key=str) for name in TABLE_ORDER}


def test_an_empty_export_loads_empty_tables(spark, tmp_path):
    targets = L.LoadTargets(str(tmp_path / "bronze"), Warehouse(root=str(tmp_path / "wh")))
    raw = export_rows(spark, ITEMS).limit(0)
    counts = L.full_load(raw, prepare_export(raw), targets).collect()
    assert {r.row_count for r in counts} == {0} and len(counts) == 16


RUNS = [
    *run(4, 9, {"order_city": "Newtown"}, {"order_city": "Newtown", "customer_id": 77, "customer_segment": "Club"}),
    *run(5, 8, {"order_city": "Oldtown", "type": "VOUCHER"}, {"order_city": "Newtown", "order_country": "Chile"}),
    *run(6, 10, {"product_card_id": None, "customer_id": 78, "type": "BARTER"}),
    *run(7, 11, {"product_card_id": 5, "product_name": "Net", "category_id": 12, "category_name": "Nets", "department_id": 3}),
]


def history(spark, warehouse):
    columns = ["customer_id", "version", "customer_street", "valid_from", "valid_to", "is_current"]
    return sorted(tuple(r) for r in current_history(spark, warehouse).select(columns).collect())


def test_customer_history_takes_late_orders_and_repeated_runs(spark, tmp_path):
    def order(item, day, street, **more):
        return {"order_item_id": item, "order_date_dateorders": f"1/{day}/2025 10:00", "customer_street": street, **more}

    first = [order(1, 1, "A"), order(2, 20, "A"), order(3, 5, "Z", benefit_per_order=-500.0), order(4, 1, "A", customer_id=51)]
    runs = [*run(1, 1, order(5, 10, "B"), order(2, 2, "copy"), order(3, 5, "copy")), *run(2, 2, order(6, 30, "C"), order(7, 20, "D"))]
    export = prepare_export(export_rows(spark, first))
    batches = prepare_export(batch_rows(spark, runs), declared=DECLARED)
    one, two = Warehouse(root=str(tmp_path / "one")), Warehouse(root=str(tmp_path / "two"))
    extend_history(export, one)
    assert [row[:3] for row in history(spark, one)] == [(50, 1, "A"), (51, 1, "A")]
    extend_history(bronze.in_landing_order(batches), one)
    for rows in (export, *(bronze.in_landing_order(batches.where(F.col("run_id") == r)) for r in (1, 2, 1))):
        extend_history(rows, two)
    at = {day: dt.datetime(2025, 1, day, 10) for day in (1, 10, 20, 30)}
    assert history(spark, one) == history(spark, two) == [
        (50, 1, "A", at[1], at[10], False), (50, 2, "B", at[10], at[20], False), (50, 3, "A", at[20], at[20], False),
        (50, 4, "D", at[20], at[30], False), (50, 5, "C", at[30], None, True), (51, 1, "A", at[1], None, True)]

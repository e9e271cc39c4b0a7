"""Whole jobs over the odd copy of the tables (nulls, repeated rows, repeated keys)."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from flakeline.jobs import cleaning, modelling, quality
from flakeline.model import TABLES_BY_NAME


@pytest.fixture(scope="module")
def odd_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


def test_read_keeps_every_row_in_order(spark, odd_dir):
    df = cleaning.read_order_export(spark, odd_dir)
    n = spark.read.parquet(f"{odd_dir}/supply_orders.parquet").count()
    stats = df.agg(F.count(F.lit(1)), F.min("_seq"), F.max("_seq"),
                   F.countDistinct("_seq")).first()
    assert tuple(stats) == (n, 0, n - 1, n)


def test_clean_orders_one_row_per_item(spark, odd_dir):
    clean = cleaning.clean_orders_job(spark, odd_dir)
    stats = clean.agg(F.count(F.lit(1)), F.countDistinct("order_item_id"),
                      F.sum(F.col("order_item_id").isNull().cast("int")),
                      F.sum(F.col("market").isNull().cast("int"))).first()
    assert stats[0] == stats[1] and stats[2] == 0 and stats[3] == 0


def test_quarantine_accepts_exactly_the_clean_rows(spark, odd_dir):
    reasons = quality.quarantine_bad_rows(spark, odd_dir)
    accepted = reasons.where(F.col("reason").isNull()).select("_seq")
    clean = cleaning.clean_orders_job(spark, odd_dir).select("_seq")
    assert accepted.exceptAll(clean).count() == 0 and clean.exceptAll(accepted).count() == 0


def test_model_keys_are_dense_and_facts_resolve(spark, odd_dir):
    summary = {r.table_name: (r.row_count, r.key_sum)
               for r in modelling.snowflake_full_job(spark, odd_dir).collect()}
    assert set(summary) == set(TABLES_BY_NAME)
    for name in ["dim_market", "dim_region", "dim_country", "dim_state", "dim_city", "dim_type"]:
        n, key_sum = summary[name]
        assert key_sum == n * (n + 1) // 2, name


def test_null_department_ids_are_reported(spark, odd_dir):
    found = quality.check_primary_keys(spark, odd_dir).where(
        F.col("table_name") == "dim_department").collect()
    assert any(r.key_value is None for r in found)

"""Jobs over the raw export: reading, normalising, parsing and cleaning rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flakeline.functions.keys import run_scoped_keys
from flakeline.functions.measures import cast_flags, filter_outliers, with_profit_ratio
from flakeline.functions.text import normalize_headers, normalize_text_columns
from flakeline.functions.timestamps import parse_timestamps, partition_keys, rebase_to_anchor
from flakeline.jobs.common import (
    clean_export,
    read_batches,
    read_export,
)
from flakeline.model import DATE_COLUMNS, TEXT_COLUMNS
from flakeline.operators.dedupe import keep_first
from flakeline.plans.clean import drop_null_keys, rejection_reasons

# Anchor day and run time used by the example jobs below.
EXAMPLE_ANCHOR_DAY = dt.date(2024, 7, 15)
EXAMPLE_RUN_TIME = dt.datetime(2025, 1, 2, 1, 0, 5)


def read_order_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every export row, declared types, missing tokens as null, file position as ``_seq``."""
    return read_export(spark, data_dir)


def normalize_headers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The export with snake-case headers (already snake case, so names are unchanged)."""
    return normalize_headers(read_export(spark, data_dir))


def drop_null_keys_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export rows that carry an order id, a customer id and an order item id."""
    return drop_null_keys(read_export(spark, data_dir))


def profit_ratio_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each row's profit ratio (0.0 for a zero total)."""
    return with_profit_ratio(read_export(spark, data_dir)).select(
        "_seq", "order_item_id", "benefit_per_order", "order_item_total", "profit_ratio_calc")


def filter_outliers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose profit ratio is a number of at least -1, judged row by row."""
    return filter_outliers(with_profit_ratio(read_export(spark, data_dir))).select(
        "_seq", "order_item_id", "profit_ratio_calc")


def parse_timestamps_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order and shipping date text parsed to zone-less timestamps; bad text gives null."""
    return parse_timestamps(read_export(spark, data_dir), DATE_COLUMNS).select(
        "_seq", *DATE_COLUMNS)


def normalize_text_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fourteen descriptive text columns trimmed and title-cased; null becomes ``Nan``."""
    return normalize_text_columns(read_export(spark, data_dir), TEXT_COLUMNS).select(
        "_seq", *TEXT_COLUMNS)


def cast_flags_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product status and late-delivery flags as booleans."""
    return cast_flags(read_export(spark, data_dir), ["product_status", "late_delivery_risk"]) \
        .select("_seq", "product_status", "late_delivery_risk")


def date_partition_keys_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year, month and day text keys of each row's order time."""
    parsed = parse_timestamps(read_export(spark, data_dir), ["order_date_dateorders"])
    keys = partition_keys(F.col("order_date_dateorders"))
    return parsed.select("_seq", *[v.alias(k) for k, v in keys.items()])


def rebase_timestamps_job(spark: SparkSession, data_dir: str,
                          anchor: dt.date = EXAMPLE_ANCHOR_DAY) -> DataFrame:
    """Order time moved to midnight of the anchor day, the gap to shipping kept."""
    parsed = parse_timestamps(read_export(spark, data_dir), DATE_COLUMNS)
    return rebase_to_anchor(parsed, *DATE_COLUMNS, anchor).select("_seq", *DATE_COLUMNS)


def run_scoped_keys_job(spark: SparkSession, data_dir: str,
                        run_time: dt.datetime = EXAMPLE_RUN_TIME) -> DataFrame:
    """Batch order and item ids prefixed with the run stamp of ``run_time``."""
    return run_scoped_keys(read_batches(spark, data_dir), run_time).select(
        "_seq", "run_id", "order_id", "order_item_id")


def clean_orders_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One valid, normalised row per order item."""
    return clean_export(spark, data_dir)


def dedupe_keep_first_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The earliest row of each order item among rows with all keys."""
    return keep_first(drop_null_keys(read_export(spark, data_dir)), ["order_item_id"], "_seq")


def quarantine_bad_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each export row with the reason it is rejected, or null when accepted."""
    return rejection_reasons(read_export(spark, data_dir)).select(
        "_seq", "order_item_id", "reason")

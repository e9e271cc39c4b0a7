"""Streaming jobs over the landed batches table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flakeline.jobs.common import BATCH_TABLE, EXPORT_TABLE, read_export, table_path
from flakeline.jobs.loading import new_targets, raw_with_position
from flakeline.plans import loads as L
from flakeline.sources.files import is_folder, path_exists
from flakeline.streaming import landing as S


def _landed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed batches as a stream; a table of several files comes whole, since a run may be spread over them."""
    table = table_path(data_dir, BATCH_TABLE)
    schema = spark.read.parquet(table).schema
    if is_folder(spark, table):
        return S.read_landed(spark, table, "*.parquet", schema, max_files_per_trigger=None)
    return S.read_landed(spark, data_dir.rstrip("/"), f"{BATCH_TABLE}.parquet", schema)


def stream_late_delivery_by_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed items and late items per landing day and shipping mode, computed as a stream."""
    folder = new_targets(spark, "stream-late").warehouse.path("late_by_day")
    S.run_complete(S.late_delivery_by_day(_landed(spark, data_dir)), folder + "/table",
                   folder + "/_checkpoint")
    return spark.read.parquet(folder + "/table")


def stream_sales_by_market_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net sales per market and landing hour, computed as a stream."""
    folder = new_targets(spark, "stream-sales").warehouse.path("sales_by_hour")
    S.run_complete(S.sales_by_market_hour(_landed(spark, data_dir)), folder + "/table",
                   folder + "/_checkpoint")
    return spark.read.parquet(folder + "/table")


def batch_stream_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full load, then every landed run loaded from a stream with a restartable checkpoint."""
    targets = new_targets(spark, "stream-load")
    raw = raw_with_position(spark, data_dir, EXPORT_TABLE)
    L.full_load(raw, read_export(spark, data_dir), targets)
    results = targets.warehouse.path("stream_load_results")
    S.load_stream(_landed(spark, data_dir), targets, results,
                  targets.warehouse.path("_stream_checkpoint"))
    if not path_exists(spark, results):
        return spark.createDataFrame([], L.RUN_RESULT_SCHEMA)
    return spark.read.parquet(results).select(
        "run_id", "landed_at", "outcome", F.col("orders_appended").cast("long"))

"""Landed batches as a stream: windowed reports and continuous incremental loading.

Batch files arrive in a landing folder. The stream keeps each row's position in its file as
``_seq``. Windowed reports run in complete mode: no row is ever dropped for arriving late, and the
state kept is one row per window and key. Loading takes the runs of a micro-batch together, with the
result of taking them one by one in landing order; the stream's checkpoint records which files were consumed, and the audit log
records which runs were attempted, so a restarted stream neither skips nor repeats a run. Result
rows come from the audit log too, so a stop cannot lose any.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flakeline.functions.text import normalize_text
from flakeline.model import BATCH_COLUMNS, EXPORT_COLUMNS
from flakeline.plans import loads as L
from flakeline.plans.clean import drop_null_keys
from flakeline.session import materialize
from flakeline.sources.audit import read_audit_log
from flakeline.sources.export import number_across_files, prepare_export
from flakeline.sources.files import path_exists

BATCH_DECLARED = BATCH_COLUMNS + EXPORT_COLUMNS


def read_landed(spark: SparkSession, folder: str, file_glob: str, schema: T.StructType,
                max_files_per_trigger: int | None = 1) -> DataFrame:
    """Stream the landed files of ``folder`` matching ``file_glob``, oldest first, with ``_seq`` and ``_file_path``.

    Without ``max_files_per_trigger``, all files that are there come in one micro-batch.
    """
    reader = spark.readStream.schema(schema).option("pathGlobFilter", file_glob).option("latestFirst", False)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder).select("*", F.col("_metadata.row_index").alias("_seq"), F.col("_metadata.file_path").alias("_file_path"))


def late_delivery_by_day(landed: DataFrame) -> DataFrame:
    """Items and late items per landing day and normalised shipping mode."""
    landed = prepare_export(landed, declared=BATCH_DECLARED)
    return landed.groupBy(F.window("landed_at", "1 day"),
                          normalize_text(F.col("shipping_mode")).alias("shipping_mode")).agg(
        F.count(F.lit(1)).cast("long").alias("items"),
        F.sum(F.when(F.col("late_delivery_risk") != 0, 1).otherwise(0)).cast("long")
        .alias("late_items"))


def sales_by_market_hour(landed: DataFrame) -> DataFrame:
    """Items and net total per landing hour and normalised market (rows with all keys)."""
    keyed = drop_null_keys(prepare_export(landed, declared=BATCH_DECLARED))
    return keyed.groupBy(F.window("landed_at", "1 hour"),
                         normalize_text(F.col("market")).alias("market")).agg(
        F.count(F.lit(1)).cast("long").alias("items"),
        F.sum("order_item_total").alias("total"))


def flatten_window(df: DataFrame) -> DataFrame:
    return df.select(F.col("window.start").alias("window_start"),
                     F.col("window.end").alias("window_end"),
                     *[c for c in df.columns if c != "window"])


def run_complete(aggregate: DataFrame, table_path: str, checkpoint: str) -> None:
    """Run a streaming aggregate over everything landed so far, keeping its result table current.

    Each micro-batch replaces the table with the complete aggregate, so the table always holds
    one row per window and key.
    """
    def publish(batch: DataFrame, epoch_id: int) -> None:
        flatten_window(batch).write.mode("overwrite").parquet(table_path)

    query = (aggregate.writeStream.outputMode("complete").foreachBatch(publish)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def load_stream(landed: DataFrame, targets: L.LoadTargets, results_path: str, checkpoint: str,
                run_time: dt.datetime | None = None) -> None:
    """Load every landed run once, in landing order, as incremental loads.

    Runs that already have an audit row in the target warehouse are skipped, so replaying a
    micro-batch after a stop does not load a run twice. ``results_path`` gets one row per run.
    """
    def load_batch(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        attempted = (read_audit_log(spark, targets.warehouse)
                     .where(F.col("run_id").isNotNull()).select("run_id").distinct())
        raw = number_across_files(batch.withColumnRenamed("_seq", "_row_index")).persist()
        landed_runs = raw.groupBy("run_id").agg(F.min("landed_at").alias("landed_at"))
        runs = landed_runs.join(attempted, "run_id", "left_anti")
        if not runs.isEmpty():
            L.load_runs(raw, prepare_export(raw, declared=BATCH_DECLARED), runs, targets, run_time)
        results = L.run_results(landed_runs, read_audit_log(spark, targets.warehouse))
        if path_exists(spark, f"{results_path}/_SUCCESS"):
            written = spark.read.parquet(results_path).select("run_id")
            results = results.join(written, "run_id", "left_anti")
        materialize(results, "run-results").write.mode("append").parquet(results_path)
        raw.unpersist()

    query = (landed.writeStream.foreachBatch(load_batch)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()

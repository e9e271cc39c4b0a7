"""Jobs that land, load and audit: each works in a fresh folder under the shared work folder."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flakeline.functions.measures import filter_outliers, with_profit_ratio
from flakeline.functions.timestamps import unreadable_dates
from flakeline.jobs.cleaning import EXAMPLE_RUN_TIME
from flakeline.jobs.common import (
    BATCH_TABLE,
    EXPORT_TABLE,
    read_audit,
    read_batches,
    read_export,
    table_path,
)
from flakeline.operators.dedupe import keep_first
from flakeline.plans import loads as L
from flakeline.plans.clean import drop_null_keys
from flakeline.plans.customer_versions import current_history, extend_history
from flakeline.plans.conform import conform_table
from flakeline.model import DATE_COLUMNS, TABLE_ORDER, TABLES_BY_NAME
from flakeline.plans.facts import ITEM_COLUMNS
from flakeline.plans.growth import members
from flakeline.plans.incremental import snowflake_incremental, split_facts
from flakeline.plans.snowflake import snowflake_full, table_summary
from flakeline.session import materialize, run_folder
from flakeline.sources import bronze
from flakeline.sources.audit import read_audit_log, seed_audit_log
from flakeline.sources.export import with_file_position
from flakeline.sources.warehouse import Warehouse


# Date forms of the example strict load.
EXAMPLE_DATE_FORMATS = ("M/d/yyyy H:mm:ss", "M/d/yyyy H:mm", "yyyy-MM-dd HH:mm:ss")
ITEM_TYPES = TABLES_BY_NAME["fact_item_order"].columns


def new_targets(spark: SparkSession, name: str) -> L.LoadTargets:
    root = run_folder(spark, name)
    return L.LoadTargets(bronze_root=f"{root}/bronze", warehouse=Warehouse(root=f"{root}/warehouse"))


def raw_with_position(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """A table exactly as stored, plus its file position ``_seq``."""
    return with_file_position(spark.read.parquet(table_path(data_dir, table)))


def first_run_id(batches: DataFrame) -> int:
    return batches.agg(F.min("run_id")).first()[0]


def bronze_full_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the export in Bronze by order month and read back where each row went."""
    targets = new_targets(spark, "bronze-full")
    raw = raw_with_position(spark, data_dir, EXPORT_TABLE)
    bronze.write_full(raw, targets.full_bronze)
    landed = bronze.read_bronze(spark, targets.full_bronze, raw.schema)
    return landed.select("_seq", "order_item_id", "year", "month")


def bronze_batch_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append every landed batch to Bronze, tagged by run, and read back where each row went."""
    targets = new_targets(spark, "bronze-batches")
    raw = raw_with_position(spark, data_dir, BATCH_TABLE)
    bronze.append_batches(raw, targets.batch_bronze)
    landed = bronze.read_bronze(spark, targets.batch_bronze, raw.schema)
    return landed.select("_seq", "run_id", "year", "month")


def _full_load(spark: SparkSession, data_dir: str, targets: L.LoadTargets, by_path: bool = False) -> DataFrame:
    raw = raw_with_position(spark, data_dir, EXPORT_TABLE)
    return L.full_load(raw, read_export(spark, data_dir), targets, by_path=by_path)


def full_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full rebuild of a new warehouse from the export; one row per table replaced."""
    return _full_load(spark, data_dir, new_targets(spark, "full-load"))


def refuse_unreadable_dates(spark: SparkSession, data_dir: str,
                            date_formats: tuple[str, ...] = EXAMPLE_DATE_FORMATS,
                            strict: bool = True) -> DataFrame:
    """Load the export into a new warehouse; return the date texts for which a strict load is refused.

    A lenient load reads them as null and returns them too.
    """
    formats, targets = list(date_formats), new_targets(spark, "strict-load")
    export = read_export(spark, data_dir)
    try:
        L.full_load(raw_with_position(spark, data_dir, EXPORT_TABLE), export, targets,
                    date_formats=formats, strict_dates=strict)
    except L.UnreadableDatesError as refusal:
        return refusal.values
    return materialize(unreadable_dates(export, DATE_COLUMNS, formats), "unreadable-dates")


def incremental_load_job(spark: SparkSession, data_dir: str,
                         run_time: dt.datetime = EXAMPLE_RUN_TIME) -> DataFrame:
    """Full load, then the first landed run appended incrementally."""
    targets = new_targets(spark, "incremental-load")
    _full_load(spark, data_dir, targets)
    raw = raw_with_position(spark, data_dir, BATCH_TABLE)
    batches = read_batches(spark, data_dir)
    run_id = first_run_id(batches)
    return L.incremental_load(raw.where(F.col("run_id") == run_id),
                              batches.where(F.col("run_id") == run_id), targets, run_id,
                              run_time)


def restart_after_stop_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the audit log, rebuild the warehouse, then load every run not yet loaded."""
    targets = new_targets(spark, "restart")
    seed_audit_log(read_audit(spark, data_dir), targets.warehouse)
    _full_load(spark, data_dir, targets)
    raw = raw_with_position(spark, data_dir, BATCH_TABLE)
    return L.restart_after_stop(raw, read_batches(spark, data_dir), targets)


def medallion_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole lifecycle: a full load, then every landed run loaded in landing order.

    One row per load run: the full load first (null run id, its landing time left null), then one
    per landed run with its outcome and the orders it appended.
    """
    targets = new_targets(spark, "medallion")
    full = _full_load(spark, data_dir, targets)
    loaded = dict((r.table_name, r.row_count) for r in full.collect())["fact_order"]
    raw = raw_with_position(spark, data_dir, BATCH_TABLE)
    runs = L.restart_after_stop(raw, read_batches(spark, data_dir), targets)
    first = spark.createDataFrame([(None, None, "SUCCESS", loaded)], L.RUN_RESULT_SCHEMA)
    return first.unionByName(runs)


def grow_dimensions_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every landed run on top of a full load, adding the members that the dimensions lack.

    One row per member of the 14 dimensions afterwards, with the run that brought it.
    """
    targets = new_targets(spark, "grow")
    _full_load(spark, data_dir, targets, by_path=True)
    L.restart_after_stop(raw_with_position(spark, data_dir, BATCH_TABLE), read_batches(spark, data_dir), targets, grow=True)
    return members(spark, targets.warehouse)


def _land_everything(spark: SparkSession, data_dir: str, targets: L.LoadTargets) -> None:
    """Bronze as the full export and all landed runs leave it."""
    bronze.write_full(raw_with_position(spark, data_dir, EXPORT_TABLE), targets.full_bronze)
    bronze.append_batches(raw_with_position(spark, data_dir, BATCH_TABLE), targets.batch_bronze)


def rebuild_from_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the export and every run, then rebuild the warehouse from Bronze alone; one row per table."""
    targets = new_targets(spark, "rebuild")
    _land_everything(spark, data_dir, targets)
    L.rebuild_from_bronze(spark, targets)
    return table_summary(_stored_tables(spark, targets.warehouse))


class StoppedLoadError(RuntimeError):
    """A load was stopped on purpose."""


@dataclass
class StoppingWarehouse(Warehouse):
    """A warehouse whose loads stop once ``tables_left`` is used up, and before they publish anything."""

    tables_left: list[int] = field(default_factory=list)

    def replace(self, df: DataFrame, name: str) -> None:
        if not self.tables_left:
            raise StoppedLoadError(f"stopped before {name}")
        self.tables_left.pop()
        super().replace(df, name)

    def publish(self, spark: SparkSession, tables: Warehouse) -> None:
        raise StoppedLoadError("stopped before publishing")


def publish_warehouse(spark: SparkSession, data_dir: str, stop_after: int = 8) -> DataFrame:
    """What readers see of two warehouse versions: after the first load, after a second one that stopped
    with ``stop_after`` tables written, after it ran to the end, and after going back to the first."""
    targets = new_targets(spark, "publish")
    warehouse = targets.warehouse
    seen = []

    def look() -> None:
        version = warehouse.publications(spark)[-1][0]
        seen.append(table_summary(_stored_tables(spark, warehouse)).select(
            F.lit(len(seen) + 1).alias("step"), "table_name", F.lit(version).alias("version"), "row_count", "key_sum"))

    _full_load(spark, data_dir, targets)
    bronze.append_batches(raw_with_position(spark, data_dir, BATCH_TABLE), targets.batch_bronze)
    look()
    try:
        L.rebuild_from_bronze(spark, L.LoadTargets(targets.bronze_root, StoppingWarehouse(root=warehouse.root, tables_left=[1] * stop_after)))
    except StoppedLoadError:
        look()
    L.rebuild_from_bronze(spark, targets)
    look()
    warehouse.go_back(spark, 1)
    look()
    return reduce(DataFrame.unionByName, seen)


def customer_history_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store every customer's dated versions from the export, then extend them with all landed runs."""
    warehouse = new_targets(spark, "customer-versions").warehouse
    extend_history(read_export(spark, data_dir), warehouse)
    extend_history(bronze.in_landing_order(read_batches(spark, data_dir)), warehouse)
    return current_history(spark, warehouse)


def _stored_tables(spark: SparkSession, warehouse: Warehouse) -> dict[str, DataFrame]:
    pinned = warehouse.pinned(spark)
    return {name: pinned.read(spark, name) for name in TABLE_ORDER}


def audit_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the audit log, run one full load and read the log back."""
    targets = new_targets(spark, "audit")
    seed_audit_log(read_audit(spark, data_dir), targets.warehouse)
    _full_load(spark, data_dir, targets)
    return read_audit_log(spark, targets.warehouse)


def snowflake_incremental_job(spark: SparkSession, data_dir: str,
                              run_time: dt.datetime = EXAMPLE_RUN_TIME) -> DataFrame:
    """The first landed run's fact rows, keyed against the dimensions of a full build."""
    tables, _ = snowflake_full(read_export(spark, data_dir))
    batches = read_batches(spark, data_dir)
    run_id = first_run_id(batches)
    return snowflake_incremental(batches.where(F.col("run_id") == run_id), tables, run_time)


def warehouse_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the 16 tables, parents first, and summarise what the warehouse holds after."""
    targets = new_targets(spark, "replace")
    tables, clean = snowflake_full(read_export(spark, data_dir))
    for name in TABLE_ORDER:
        targets.warehouse.replace(tables[name], name)
    clean.unpersist()
    stored = {name: targets.warehouse.read(spark, name) for name in TABLE_ORDER}
    return table_summary(stored)


def warehouse_append(spark: SparkSession, data_dir: str,
                     run_time: dt.datetime = EXAMPLE_RUN_TIME) -> DataFrame:
    """Write the 16 tables, then append the first run's facts (orders first)."""
    targets = new_targets(spark, "append")
    tables, clean = snowflake_full(read_export(spark, data_dir))
    for name in TABLE_ORDER:
        targets.warehouse.replace(tables[name], name)
    clean.unpersist()
    stored = {name: targets.warehouse.read(spark, name) for name in TABLE_ORDER}
    batches = read_batches(spark, data_dir)
    run_id = first_run_id(batches)
    rows = snowflake_incremental(batches.where(F.col("run_id") == run_id), stored, run_time)
    orders, items = split_facts(rows)
    targets.warehouse.append(conform_table("fact_order", orders), "fact_order")
    targets.warehouse.append(conform_table("fact_item_order", items), "fact_item_order")
    after = {name: targets.warehouse.read(spark, name) for name in ["fact_order",
                                                                   "fact_item_order"]}
    return table_summary(after).select("table_name", "row_count")


def merge_items(current: DataFrame, batches: DataFrame) -> DataFrame:
    """Later versions of an item replace earlier ones; new items are inserted.

    Batch rows are cleaned by the key, ratio and outlier rules; among the survivors and the
    current rows, each item keeps the row that comes last in (landing time, run id, file
    position), the current table counting as earliest. This is a set-based merge, one keyed
    window with a partial per-task limit, instead of a loop over runs.
    """
    survivors = filter_outliers(with_profit_ratio(drop_null_keys(batches)))
    incoming = survivors.withColumn("product_id", F.col("product_card_id")).select(
        *ITEM_COLUMNS, F.col("run_id").alias("last_run_id"),
        F.struct(F.lit(1).alias("src"), F.col("landed_at").alias("at"),
                 F.col("run_id").alias("run"), F.col("_seq").alias("pos")).alias("_version"))
    stored_run = (F.col("last_run_id") if "last_run_id" in current.columns
                  else F.lit(None)).cast("long")
    existing = current.select(
        *ITEM_COLUMNS, stored_run.alias("last_run_id"),
        F.struct(F.lit(0).alias("src"), F.lit(None).cast("timestamp_ntz").alias("at"),
                 F.lit(None).cast("long").alias("run"),
                 F.lit(None).cast("long").alias("pos")).alias("_version"))
    latest = keep_first(existing.unionByName(incoming), ["order_item_id"], "_version", last=True)
    return latest.select(*[F.col(c).cast(t).alias(c) for c, t in ITEM_TYPES], "last_run_id")


def incremental_upsert_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge every landed run into the stored current-item table, started from the full build.

    The current table is seeded from ``fact_item_order`` (no run yet), the merge is staged as a
    table of its own, and the current table is then replaced from the stage, so it is never read
    and overwritten by the same job.
    """
    targets = new_targets(spark, "upsert")
    tables, clean = snowflake_full(read_export(spark, data_dir))
    current = "fact_item_order_current"
    targets.warehouse.replace(
        tables["fact_item_order"].withColumn("last_run_id", F.lit(None).cast("long")), current)
    clean.unpersist()
    merged = materialize(merge_items(targets.warehouse.read(spark, current),
                                     read_batches(spark, data_dir)), "upsert-stage")
    targets.warehouse.replace(merged, current)
    return targets.warehouse.read(spark, current)

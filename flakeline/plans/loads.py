"""Full and incremental warehouse loads, with Bronze landing, validation and an audit trail.

* ``full_load`` lands the export in Bronze, builds the snowflake from one cleaned result in a new
  version of the warehouse, checks its primary keys, foreign keys and column types there, switches
  readers to all 16 tables at once, and appends one audit row whatever happens.
* ``rebuild_from_bronze`` does the same from what Bronze holds, without the source.
* ``incremental_load`` appends one landed batch to Bronze, builds its facts against the stored
  dimensions, refuses keys the warehouse already holds, appends orders before items and audits
  the run with its run id. Before the first append the facts are staged as a table of their own.
  If the load stops halfway, the next attempt appends what is missing of the staged rows, so every
  row is stored exactly once.
* ``load_runs`` loads any number of landed runs in the jobs of one, with an outcome for each. Their
  facts and outcomes are staged before the first append too.
* ``restart_after_stop`` loads every landed run without a successful audit row; a failing run does
  not stop the others.

The load mode is checked first: anything but ``GLOBAL`` or ``INCREMENTAL`` is refused before any
work starts.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flakeline.functions.keys import stamp_of
from flakeline.functions.timestamps import unreadable_dates
from flakeline.model import DATE_COLUMNS, FACT_TABLES, LOAD_MODES, MODEL_COLUMNS, TABLE_ORDER, TABLES_BY_NAME
from flakeline.operators.quality import misfits, validate_model
from flakeline.plans.clean import clean_first_copies, clean_orders, first_copies
from flakeline.plans.conform import conform_table
from flakeline.plans.growth import grow_dimensions, stored_places
from flakeline.plans.incremental import facts_of_runs, snowflake_incremental, split_facts
from flakeline.plans.snowflake import build_model
from flakeline.session import discard, materialize, write_rejections
from flakeline.sources import bronze
from flakeline.sources.audit import FAILED, SUCCESS, read_audit_log, record_run, record_runs
from flakeline.sources.export import prepare_export
from flakeline.sources.files import create_marker, folder_names, path_exists
from flakeline.sources.warehouse import Warehouse

FULL_BRONZE = "full"
BATCH_BRONZE = "batches"
STAGED_FACTS = "staged_facts"
STAGED_RUNS = "staged_runs"
STAGE_FACTS, STAGE_AUDIT, STAGE_DONE = "facts", "audit", "_STORED"

log = logging.getLogger(__name__)


@dataclass
class LoadTargets:
    """Where a load writes: the Bronze root and the warehouse (which also holds the audit log)."""

    bronze_root: str
    warehouse: Warehouse

    @property
    def full_bronze(self) -> str:
        return f"{self.bronze_root.rstrip('/')}/{FULL_BRONZE}"

    @property
    def batch_bronze(self) -> str:
        return f"{self.bronze_root.rstrip('/')}/{BATCH_BRONZE}"

    @property
    def run_stages(self) -> str:
        """Holds a folder for every run that was staged on its own."""
        return f"{self.bronze_root.rstrip('/')}/{STAGED_FACTS}"

    @property
    def stages(self) -> str:
        """Holds a folder for every set of runs that was staged together."""
        return f"{self.bronze_root.rstrip('/')}/{STAGED_RUNS}"

    def new_stage(self) -> str:
        return f"{self.stages}/{uuid.uuid4().hex}"

    def staged_facts(self, spark: SparkSession, run_id: int) -> tuple[str, bool]:
        """Where a run's checked facts are staged, and whether they are there in full.

        A stage whose write was cut off is left behind and the next free folder is used.
        """
        attempt = 1
        while True:
            path = f"{self.run_stages}/run-{run_id}/attempt-{attempt}"
            complete = path_exists(spark, f"{path}/_SUCCESS")
            if complete or not path_exists(spark, path):
                return path, complete
            attempt += 1


class UnreadableDatesError(RuntimeError):
    """A strict load met date texts that fit no date form; ``values`` holds all of them."""

    def __init__(self, values: DataFrame) -> None:
        super().__init__(f"{values.count()} date texts fit no date form, stored in {values.inputFiles()[0].rpartition('/')[0]}")
        self.values = values


class KeyConflictError(RuntimeError):
    """Appended rows would repeat keys the warehouse already holds."""


def check_mode(mode: str) -> str:
    if mode not in LOAD_MODES:
        raise ValueError(f"unknown load mode {mode!r}; expected one of {LOAD_MODES}")
    return mode


def dependency_levels(names: list[str]) -> list[list[str]]:
    """Group tables so that every table comes after all of its parents."""
    level: dict[str, int] = {}
    for name in TABLE_ORDER:
        if name in names:
            parents = [fk.parent for fk in TABLES_BY_NAME[name].foreign_keys
                       if fk.parent in names]
            level[name] = 1 + max((level[p] for p in parents), default=-1)
    return [[n for n in TABLE_ORDER if level.get(n) == i] for i in range(max(level.values()) + 1)]


def write_parents_first(tables: dict[str, DataFrame], write: Callable[[DataFrame, str], int]) -> list[tuple[str, int]]:
    """Write every table, parents before children; tables of one level are written concurrently.

    Returns (table, what ``write`` returned) in declaration order.
    """
    counts: dict[str, int] = {}
    with ThreadPoolExecutor(max_workers=8) as pool:
        for names in dependency_levels(list(tables)):
            futures = {n: pool.submit(write, tables[n], n) for n in names}
            for n, fut in futures.items():
                counts[n] = fut.result()
    return [(n, counts[n]) for n in TABLE_ORDER if n in counts]


def _counts_frame(spark: SparkSession, counts: list[tuple[str, int]], count_col: str) -> DataFrame:
    schema = T.StructType([T.StructField("table_name", T.StringType()),
                           T.StructField(count_col, T.LongType())])
    return spark.createDataFrame(counts, schema)


def replace_model(export: DataFrame, targets: LoadTargets, date_formats: list[str] | None = None,
                  by_path: bool = False, landing: Future | None = None) -> list[tuple[str, int]]:
    """Build all 16 tables from an export and publish them at once; return each table's row count.

    The cleaned items are written once, then every table goes into a new version of the warehouse,
    where its keys are checked. Readers keep the old version until everything holds and ``landing``,
    work that has to be done first, has ended.
    """
    spark, warehouse = export.sparkSession, targets.warehouse
    clean = materialize(clean_first_copies(first_copies(export), date_formats).select(*MODEL_COLUMNS), "clean-items")
    version = warehouse.new_version(spark)
    bad_columns: list[tuple[str, str, int]] = []

    def write(df: DataFrame, name: str) -> int:
        seen = Observation()
        checked = df.observe(seen, F.count(F.lit(1)).alias("_rows"), *misfits(name, df))
        version.replace(conform_table(name, checked, strict=False), name)
        bad_columns.extend((name, column, n) for column, n in seen.get.items() if column != "_rows" and n)
        return int(seen.get["_rows"])

    counts = write_parents_first(build_model(clean, by_path), write)
    validate_model({name: version.read(spark, name) for name in TABLE_ORDER}, bad_columns)
    if landing:
        landing.result()
    warehouse.publish(spark, version)
    discard(clean)
    return counts


def full_load(raw_export: DataFrame, export: DataFrame, targets: LoadTargets,
              mode: str = "GLOBAL", date_formats: list[str] | None = None,
              strict_dates: bool = False, by_path: bool = False) -> DataFrame:
    """Rebuild the whole warehouse from the export; one row per table replaced.

    ``raw_export`` is the export as stored (with ``_seq``), landed unchanged in Bronze;
    ``export`` is the same rows with declared types and missing tokens as null. Dates are read by
    ``date_formats``, or else the export's own forms. Unreadable dates become null; with
    ``strict_dates`` the load is refused before anything but its audit row is written. Places are
    matched by name one level up, or ``by_path`` by their whole path.
    """
    if check_mode(mode) != "GLOBAL":
        raise ValueError("a full load runs in GLOBAL mode")
    with _audited_rebuild(export.sparkSession, targets) as counts:
        if strict_dates:
            unreadable = materialize(unreadable_dates(export, DATE_COLUMNS, date_formats), "unreadable-dates")
            if not unreadable.isEmpty():
                raise UnreadableDatesError(unreadable)
        # Bronze lands while the model is built; it must be complete before Silver is replaced.
        with ThreadPoolExecutor(max_workers=1) as pool:
            landing = pool.submit(bronze.write_full, raw_export, targets.full_bronze)
            counts += replace_model(export, targets, date_formats, by_path, landing)
    return _counts_frame(export.sparkSession, counts, "row_count")


def rebuild_from_bronze(spark: SparkSession, targets: LoadTargets, by_path: bool = False) -> DataFrame:
    """Rebuild the whole warehouse from everything Bronze holds; one row per table replaced.

    The full landing counts first, then every landed run in landing order, as one long file: an item
    that was sent again, or whose run landed twice, is counted once.
    """
    with _audited_rebuild(spark, targets) as counts:
        counts += replace_model(prepare_export(bronze.replay(spark, targets.full_bronze, targets.batch_bronze)),
                                targets, by_path=by_path)
    return _counts_frame(spark, counts, "row_count")


@contextmanager
def _audited_rebuild(spark: SparkSession, targets: LoadTargets) -> Iterator[list[tuple[str, int]]]:
    """Append one audit row for a rebuild, with the orders among the row counts that it fills in."""
    counts: list[tuple[str, int]] = []
    try:
        yield counts
    except Exception as exc:
        record_run(spark, targets.warehouse, "GLOBAL", FAILED, 0, _error_text(exc))
        raise
    record_run(spark, targets.warehouse, "GLOBAL", SUCCESS, dict(counts)["fact_order"])


def stored_dimensions(spark: SparkSession, warehouse: Warehouse) -> dict[str, DataFrame]:
    warehouse = warehouse.pinned(spark)
    return {name: warehouse.read(spark, name) for name in TABLE_ORDER if name not in FACT_TABLES}


def incremental_load(raw_batch: DataFrame, batch: DataFrame, targets: LoadTargets, run_id: int,
                     run_time: dt.datetime, mode: str = "INCREMENTAL") -> DataFrame:
    """Load one landed run; one row per fact table with the rows appended.

    ``raw_batch`` is the run's rows as landed (landed to Bronze unchanged); ``batch`` is the same
    rows with declared types and missing tokens as null. A run that stopped halfway is completed
    with the keys of its first attempt; a run that is already loaded is refused.
    """
    if check_mode(mode) != "INCREMENTAL":
        raise ValueError("an incremental load runs in INCREMENTAL mode")
    spark = batch.sparkSession
    try:
        staged, complete = targets.staged_facts(spark, run_id)
        if complete and _is_loaded(spark, targets.warehouse, run_id):
            raise KeyConflictError(f"run {run_id} is already loaded")
        bronze.land_run(raw_batch, targets.batch_bronze, run_id)
        if not complete:
            _stage_facts(batch, targets.warehouse, run_time, staged)
        orders, items = _conformed_facts(spark.read.parquet(staged))
        for name, rows in (("fact_order", orders), ("fact_item_order", items)):
            if complete:
                rows = _not_stored(rows, targets.warehouse, name)
            targets.warehouse.append(rows, name)
        n_orders, n_items = orders.count(), items.count()
        record_run(spark, targets.warehouse, "INCREMENTAL", SUCCESS, n_orders, run_id=run_id)
        return _counts_frame(spark, [("fact_order", n_orders), ("fact_item_order", n_items)],
                             "rows_appended")
    except Exception as exc:
        record_run(spark, targets.warehouse, "INCREMENTAL", FAILED, 0, _error_text(exc),
                   run_id=run_id)
        raise


def _is_loaded(spark: SparkSession, warehouse: Warehouse, run_id: int) -> bool:
    log = read_audit_log(spark, warehouse)
    return bool(log.where((F.col("run_id") == run_id) & (F.upper("estado") == SUCCESS)).take(1))


def _conformed_facts(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    orders, items = split_facts(rows)
    return conform_table("fact_order", orders), conform_table("fact_item_order", items)


def _stage_facts(batch: DataFrame, warehouse: Warehouse, run_time: dt.datetime, path: str) -> None:
    """Write a batch's facts to ``path`` once all checks have passed."""
    spark = batch.sparkSession
    rows = snowflake_incremental(batch, stored_dimensions(spark, warehouse), run_time).persist(
        StorageLevel.MEMORY_AND_DISK)
    try:
        _refuse_stored_keys(spark, warehouse, *_conformed_facts(rows))
        rows.write.parquet(path)
    finally:
        rows.unpersist()


def _not_stored(rows: DataFrame, warehouse: Warehouse, name: str) -> DataFrame:
    """The rows that the stored table lacks; fail if other rows are stored under their keys."""
    spark, key = rows.sparkSession, TABLES_BY_NAME[name].key
    if not warehouse.exists(spark, name):
        return rows
    stored = materialize(warehouse.read(spark, name).join(rows.select(key), key, "left_semi")
                         .select(rows.columns), "stored-facts")
    if stored.subtract(rows).take(1):
        raise KeyConflictError(f"{name}: another run has stored rows under the keys of this one")
    return rows.join(stored, key, "left_anti")


def _taken_keys(warehouse: Warehouse, name: str, rows: DataFrame) -> DataFrame:
    """The keys of ``rows`` that table ``name`` already holds.

    Run-scoped keys of one load lie close together. Their smallest and largest are pushed down to the
    scan, which skips every stored file or row group whose own range lies outside.
    """
    key = TABLES_BY_NAME[name].key
    lowest, highest = rows.agg(F.min(key), F.max(key)).first()
    stored = warehouse.read(rows.sparkSession, name).select(key).where(F.col(key).between(lowest, highest))
    return stored.join(rows.select(key), key, "left_semi")


def _refuse_stored_keys(spark: SparkSession, warehouse: Warehouse, orders: DataFrame,
                        items: DataFrame) -> None:
    """Fail if a key repeats within the batch or is already stored; all checks in one action.

    The message shows one such key and names the table that holds all of them.
    """
    checks = []
    for name, df, key in [("fact_order", orders, "order_id"),
                          ("fact_item_order", items, "order_item_id")]:
        keys = df.select(F.col(key).alias("k"))
        checks.append(keys.groupBy("k").count().where(F.col("count") > 1).select(
            F.lit(name).alias("table_name"), "k", F.lit("repeats within the batch").alias("why")))
        if warehouse.exists(spark, name):
            checks.append(_taken_keys(warehouse, name, df).withColumnRenamed(key, "k").select(
                F.lit(name).alias("table_name"), "k", F.lit("is already stored").alias("why")))
    conflicts = reduce(DataFrame.unionByName, checks)
    found = conflicts.take(1)
    if found:
        raise KeyConflictError(f"{found[0].table_name}: key {found[0].k} {found[0].why} "
                               f"({write_rejections(conflicts, 'key-conflicts')})")


def _error_text(exc: BaseException) -> str:
    return f"{type(exc).__name__}: {exc}"


def pending_runs(batches: DataFrame, audit: DataFrame) -> DataFrame:
    """Landed runs with no successful audit row, as (run_id, landed_at)."""
    done = audit.where(F.upper(F.col("estado")) == SUCCESS).where(F.col("run_id").isNotNull()) \
        .select("run_id").distinct()
    runs = batches.groupBy("run_id").agg(F.min("landed_at").alias("landed_at"))
    return runs.join(done, "run_id", "left_anti")


RUN_RESULT_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()), T.StructField("landed_at", T.TimestampNTZType()),
    T.StructField("outcome", T.StringType()), T.StructField("orders_appended", T.LongType())])


def run_results(runs: DataFrame, audit: DataFrame) -> DataFrame:
    """The outcome of each run's latest attempt, for runs as (run_id, landed_at)."""
    outcome = F.struct(F.col("estado").alias("outcome"),
                       F.col("filas_insertadas").cast("long").alias("orders_appended"))
    last = audit.where("run_id is not null").groupBy("run_id").agg(F.max_by(outcome, "log_id").alias("last"))
    return runs.join(last, "run_id").select("run_id", "landed_at", "last.*")


def load_runs(raw_batches: DataFrame, batches: DataFrame, runs: DataFrame, targets: LoadTargets,
              run_time: dt.datetime | None = None, grow: bool = False) -> DataFrame:
    """Load many landed runs together; return each run's outcome.

    ``runs`` has one row (run_id, landed_at) per run to load. The result is that of loading them one by
    one in landing order: a run that cannot be loaded fails alone, and has its own audit row. The run stamp
    is ``run_time`` if given, else the run's landing time. Runs with the same stamp may hold the same keys,
    so they take turns; all others are loaded at once, in as many jobs as one run takes.

    With ``grow``, members that the dimensions lack are added first (see :mod:`flakeline.plans.growth`),
    and places are matched by their whole path.
    """
    spark = batches.sparkSession
    finish_stopped_loads(spark, targets)
    stamp = stamp_of(F.lit(run_time) if run_time else F.col("landed_at"))
    turn = F.row_number().over(Window.partitionBy("stamp").orderBy("landed_at", "run_id"))
    runs = materialize(runs.select("run_id", "landed_at", stamp.alias("stamp")).withColumn("turn", turn), "runs")
    bronze.land_runs(raw_batches.join(runs.select("run_id"), "run_id", "left_semi").select(raw_batches.columns), targets.batch_bronze)
    wanted = bronze.in_landing_order(batches).drop("landed_at").join(runs, "run_id")
    clean = materialize(clean_orders(wanted, per=("run_id",)).select("run_id", "stamp", "turn", *MODEL_COLUMNS), "clean-batches")
    if grow:
        grow_dimensions(clean, targets.warehouse)
    stored = stored_dimensions(spark, targets.warehouse)
    places = materialize(stored_places(stored), "stored-places") if grow else None
    for turn_now in range(1, (runs.agg(F.max("turn")).first()[0] or 0) + 1):
        now = F.col("turn") == turn_now
        stage = targets.new_stage()
        facts_of_runs(clean.where(now), stored, places).write.parquet(f"{stage}/{STAGE_FACTS}")
        _judge_runs(spark, runs.where(now), targets.warehouse, stage)
        _store_stage(spark, targets.warehouse, stage)
    discard(clean)
    return run_results(runs.select("run_id", "landed_at"), read_audit_log(spark, targets.warehouse))


def _judge_runs(spark: SparkSession, runs: DataFrame, warehouse: Warehouse, stage: str) -> None:
    """Write the audit rows of staged runs: who may be stored, how many orders each has, or what is wrong."""
    facts = spark.read.parquet(f"{stage}/{STAGE_FACTS}")
    problems = [facts.select("run_id", "problem").where("problem is not null")]
    for name in FACT_TABLES:
        key = TABLES_BY_NAME[name].key
        if warehouse.exists(spark, name):
            taken = _taken_keys(warehouse, name, facts)
            problems.append(facts.join(taken, key, "left_semi").select(
                "run_id", F.concat(F.lit(f"{name}: key "), F.col(key), F.lit(" is already stored")).alias("problem")))
    problem = reduce(DataFrame.unionByName, problems).groupBy("run_id").agg(
        F.concat(F.min("problem"), F.lit(" ("), F.count("*"), F.lit(" in all)")).alias("mensaje_error"))
    orders = facts.select("run_id", "order_id").distinct().groupBy("run_id").agg(F.count("*").alias("orders"))
    failed = F.col("mensaje_error").isNotNull()
    (runs.join(problem, "run_id", "left").join(orders, "run_id", "left").select(
        "run_id", "landed_at", F.lit(dt.datetime.now()).cast("timestamp_ntz").alias("fecha_ejecucion"),
        F.lit("INCREMENTAL").alias("tipo_carga"), F.when(failed, FAILED).otherwise(SUCCESS).alias("estado"),
        F.when(failed, 0).otherwise(F.coalesce("orders", F.lit(0))).alias("filas_insertadas"), "mensaje_error")
     .write.parquet(f"{stage}/{STAGE_AUDIT}"))


def _store_stage(spark: SparkSession, warehouse: Warehouse, stage: str, again: bool = False) -> None:
    """Append a stage's facts and audit rows; ``again`` leaves out what an earlier attempt stored."""
    audit = spark.read.parquet(f"{stage}/{STAGE_AUDIT}")
    good = spark.read.parquet(f"{stage}/{STAGE_FACTS}").join(audit.where(F.col("estado") == SUCCESS).select("run_id"), "run_id", "left_semi")
    for name, rows in zip(FACT_TABLES, _conformed_facts(good)):
        warehouse.append(_not_stored(rows, warehouse, name) if again else rows, name)
    if again:
        audit = audit.join(read_audit_log(spark, warehouse).select("run_id", "fecha_ejecucion"), ["run_id", "fecha_ejecucion"], "left_anti")
    record_runs(audit, warehouse)
    create_marker(spark, f"{stage}/{STAGE_DONE}")


def finish_stopped_loads(spark: SparkSession, targets: LoadTargets) -> None:
    """Store the rest of every stage whose runs were judged but not all stored when their load stopped."""
    for name in folder_names(spark, targets.stages):
        stage = f"{targets.stages}/{name}"
        if path_exists(spark, f"{stage}/{STAGE_AUDIT}/_SUCCESS") and not path_exists(spark, f"{stage}/{STAGE_DONE}"):
            _store_stage(spark, targets.warehouse, stage, again=True)


def restart_after_stop(raw_batches: DataFrame, batches: DataFrame, targets: LoadTargets,
                       run_time: dt.datetime | None = None, grow: bool = False) -> DataFrame:
    """Load every pending run as if in ascending landing time, then run id; one row per run.

    A run that :func:`incremental_load` had begun is completed by it, with the keys it began with.
    """
    spark = batches.sparkSession
    finish_stopped_loads(spark, targets)
    todo = materialize(pending_runs(batches, read_audit_log(spark, targets.warehouse)), "pending-runs")
    begun = [(int(name.removeprefix("run-")),) for name in folder_names(spark, targets.run_stages)]
    begun_runs = todo.join(spark.createDataFrame(begun, "run_id long"), "run_id", "left_semi")
    for run in begun_runs.orderBy("landed_at", "run_id").collect():
        mine = F.col("run_id") == run.run_id
        try:
            incremental_load(raw_batches.where(mine), batches.where(mine), targets, run.run_id, run_time or run.landed_at)
        except Exception as exc:
            log.warning("run %s failed: %s", run.run_id, exc)
    load_runs(raw_batches, batches, todo.join(begun_runs, "run_id", "left_anti"), targets, run_time, grow)
    return run_results(todo, read_audit_log(spark, targets.warehouse))

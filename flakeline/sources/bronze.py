"""Bronze: the raw export landed as Parquet, partitioned by order year and month.

Full loads and incremental batches live under separate roots. A full load overwrites only the
months present in its input (dynamic partition overwrite), so untouched months and every batch
survive. Batches are only ever appended, with Spark's own unique file names, so two runs landing
in the same minute never replace each other. Rows keep their raw headers and values plus their
file position ``_seq``; a row without a readable order time goes to the null partition.

A full export is written by the tasks that read it, each with one open file a month, so that its wide rows are
neither shuffled nor sorted. A month gets at most one file from each part of the export. Batches are small and
many: their rows are dealt by month before the write, with adaptive execution sizing the parts, so that a month
ends up in few files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flakeline.functions.timestamps import parse_export_timestamp
from flakeline.operators.numbering import number_rows
from flakeline.session import materialize, session_setting
from flakeline.sources.files import path_exists

PARTITION_COLUMNS = ["year", "month"]
ORDER_TIME = "order_date_dateorders"
#: What tells a landed row from every other one; ``batch_file`` only where a batch has it.
ROW_PLACE = ["run_id", "batch_file", "_seq"]
#: Bits of a position that count rows within one run.
RUN_BITS = 40
#: A task that meets more months than this sorts the rest of its rows.
OPEN_MONTHS = 120
_OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"


def by_month(df: DataFrame, time_col: str) -> DataFrame:
    """The rows with their month, in parts of even size that hold few months each."""
    return with_month_partition(df, time_col).hint("rebalance", *[F.col(c) for c in PARTITION_COLUMNS])


def with_month_partition(df: DataFrame, time_col: str = ORDER_TIME) -> DataFrame:
    ts = parse_export_timestamp(F.col(time_col))
    return df.withColumns({"year": F.date_format(ts, "yyyy"), "month": F.date_format(ts, "MM")})


def write_full(df: DataFrame, root: str, time_col: str = ORDER_TIME,
               max_records_per_file: int = 5_000_000) -> None:
    """Land a full export, replacing only the (year, month) partitions present in ``df``."""
    with session_setting(df.sparkSession, _OPEN_FILES, str(OPEN_MONTHS)):
        (with_month_partition(df, time_col).write
         .mode("overwrite")
         .option("partitionOverwriteMode", "dynamic")
         .option("maxRecordsPerFile", max_records_per_file)
         .partitionBy(*PARTITION_COLUMNS)
         .parquet(root))


def append_batches(df: DataFrame, root: str, time_col: str = ORDER_TIME,
                   run_id: int | None = None) -> None:
    """Append landed batch rows under their own order months; earlier files are never touched.

    Every row must carry its run: either a ``run_id`` column or the ``run_id`` argument.
    """
    if run_id is not None:
        df = df.withColumn("run_id", F.lit(run_id).cast("long"))
    if "run_id" not in df.columns:
        raise ValueError("a landed batch needs a run_id")
    by_month(df, time_col).write.mode("append").partitionBy(
        *PARTITION_COLUMNS).parquet(root)


def land_run(df: DataFrame, root: str, run_id: int) -> None:
    """Append those rows of a run that Bronze lacks, so that landing it again repeats nothing."""
    land_runs(df.withColumn("run_id", F.lit(run_id).cast("long")), root, F.col("run_id") == run_id)


def land_runs(df: DataFrame, root: str, only: Column | None = None) -> None:
    """Append those rows of any runs that Bronze lacks; ``only`` narrows what is looked through."""
    if path_exists(df.sparkSession, root):
        place = [c for c in ROW_PLACE if c in df.columns]
        landed = read_bronze(df.sparkSession, root, df.schema)
        landed = (landed if only is None else landed.where(only)).select(F.struct(*place).alias("landed"))
        df = df.join(landed, F.struct(*place).eqNullSafe(F.col("landed")), "left_anti")
    append_batches(df, root)


def read_bronze(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """Read Bronze back; partition keys stay text (``month=01`` reads as ``'01'``)."""
    full = T.StructType([*schema.fields, T.StructField("year", T.StringType()),
                         T.StructField("month", T.StringType())])
    return spark.read.schema(full).parquet(root)


def in_landing_order(batches: DataFrame) -> DataFrame:
    """Make ``_seq`` a position over all runs: by landing time, run id and place in the run, from 2^40 up.

    A run lands when its first row does. Up to 2^40 rows a run and 2^23 runs keep apart.
    """
    runs = batches.groupBy("run_id").agg(F.min("landed_at").alias("landed_at"))
    places = materialize(number_rows(runs, ["landed_at", "run_id"], "_run").select("run_id", "_run"), "run-order")
    return (batches.join(places, "run_id")
            .withColumn("_seq", F.shiftleft("_run", RUN_BITS) + F.col("_seq")).drop("_run"))


def replay(spark: SparkSession, full_root: str, batch_root: str) -> DataFrame:
    """Everything that landed as one long file: the full export, then every run in landing order."""
    full = spark.read.parquet(full_root).drop(*PARTITION_COLUMNS)
    if not path_exists(spark, batch_root):
        return full
    batches = in_landing_order(spark.read.parquet(batch_root).drop(*PARTITION_COLUMNS))
    return full.unionByName(batches.select(*[c for c in batches.columns if c in full.columns]), allowMissingColumns=True)

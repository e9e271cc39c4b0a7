"""Session helpers: the shared work folder and lineage cuts.

Jobs that need scratch space (Bronze, warehouse tables, checkpoints, models) put it under the
shared folder that the cluster names in ``spark.checkpoint.dir``. Only a local session without that
setting gets a fresh folder of its own, so tests and single-machine runs work unchanged.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, creating one only for a local session without it."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="flakeline-"))
    return sc.getCheckpointDir().rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/flakeline/{name}-{uuid.uuid4().hex[:12]}"


def write_rejections(rows: DataFrame, name: str) -> str:
    """Store every row that speaks against a load; return how many there are and where, as text."""
    path = run_folder(rows.sparkSession, name)
    rows.write.parquet(path)
    return f"{rows.sparkSession.read.parquet(path).count()} in all, stored in {path}"


_WRITTEN: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def session_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Give a setting of the session another value for a while."""
    before = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def materialize(df: DataFrame, name: str = "stage", compression: str | None = None) -> DataFrame:
    """Write ``df`` as a Parquet table in a new folder under the shared folder and read it back.

    Cuts lineage like a checkpoint, in one job, and the read-back table carries its real size,
    so the planner can decide broadcasts from facts rather than estimates. The shuffle files of
    the job are deleted as soon as the table is written, not when the driver next collects garbage.
    ``compression`` names a codec for tables that are large for their use; by default it is the session's.
    """
    spark = df.sparkSession
    path = run_folder(spark, name)
    with session_setting(spark, _FREE_SHUFFLES, "true"):
        df.write.parquet(path, compression=compression)
    table = spark.read.parquet(path)
    _WRITTEN[table] = path
    return table


def discard(*tables: DataFrame) -> None:
    """Delete tables that :func:`materialize` returned, once everything made from them is written."""
    for table in tables:
        spark, path = table.sparkSession, _WRITTEN.pop(table)
        place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(place, True)

"""Shared inputs of the ready-made jobs: where the tables are and how they are read."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flakeline.model import BATCH_COLUMNS, EXPORT_COLUMNS, MODEL_COLUMNS
from flakeline.plans.clean import clean_orders
from flakeline.session import materialize
from flakeline.sources.export import read_parquet_export

EXPORT_TABLE = "supply_orders"
BATCH_TABLE = "order_batches"
AUDIT_TABLE = "load_audit"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order-item export with declared types, missing tokens as null and ``_seq``."""
    return read_parquet_export(spark, table_path(data_dir, EXPORT_TABLE))


def read_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed batch row with declared types, missing tokens as null and ``_seq``."""
    return read_parquet_export(spark, table_path(data_dir, BATCH_TABLE),
                               declared=BATCH_COLUMNS + EXPORT_COLUMNS)


def read_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, AUDIT_TABLE))


def clean_export(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_orders(read_export(spark, data_dir))


def clean_items(spark: SparkSession, data_dir: str, columns: Sequence[str] = MODEL_COLUMNS) -> DataFrame:
    """Columns of the cleaned export, by default those of the model, written once for jobs that read them often."""
    return materialize(clean_export(spark, data_dir).select(*columns), "clean-items")


def select_seq_first(df: DataFrame, columns: list[str]) -> DataFrame:
    return df.select("_seq", *[F.col(c) for c in columns])

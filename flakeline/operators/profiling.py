"""Data profiling: per-column statistics, repeated items and exact-size samples.

All of these are aggregations that stay distributed: columns are unpivoted into (column, value)
pairs and counted with partial aggregation, rather than one ``count(distinct)`` per column (which
Spark would expand into a copy of the data per column).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _value_text(field: T.StructField) -> F.Column:
    c = F.col(f"`{field.name}`")
    if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
        # One text per number: -0.0 and 0.0 are one value, every NaN is one value.
        c = F.when(c == 0, F.lit(0.0)).otherwise(c)
    return c.cast("string")


def profile_columns(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Per column: ``row_count``, ``null_count`` and ``distinct_count`` of non-null values."""
    fields = [f for f in df.schema.fields if columns is None or f.name in columns]
    pairs = F.explode(F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), _value_text(f).alias("value"))
        for f in fields]))
    long = df.select(pairs.alias("p")).select("p.*")
    per_value = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    return per_value.groupBy("column_name").agg(
        F.sum("n").cast("long").alias("row_count"),
        F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).cast("long")
        .alias("null_count"),
        F.count("value").cast("long").alias("distinct_count"))


def duplicate_report(df: DataFrame, key: str, seq: str = "_seq") -> DataFrame:
    """Keys on more than one row: copies, distinct whole-row versions, first and last position.

    Whole rows are compared on every column but the position; grouping treats NaN as equal to
    NaN and null as equal to null.
    """
    content = [c for c in df.columns if c != seq]
    versions = df.where(F.col(key).isNotNull()).groupBy(*content).agg(
        F.count(F.lit(1)).alias("_n"), F.min(seq).alias("_first"), F.max(seq).alias("_last"))
    per_key = versions.groupBy(key).agg(
        F.sum("_n").cast("long").alias("copies"), F.count(F.lit(1)).cast("long").alias("versions"),
        F.min("_first").alias("first_seq"), F.max("_last").alias("last_seq"))
    return per_key.where(F.col("copies") > 1)


def sample_exact(df: DataFrame, n: int, seed: int, seq: str = "_seq") -> DataFrame:
    """Exactly ``min(n, rows)`` distinct rows, the same ones for the same seed and input.

    Rows are ranked by a seeded hash of their position and the ``n`` smallest are kept: a top-k
    that each task computes on its own rows before one small merge, never a full sort.
    """
    rank = F.struct(F.xxhash64(F.lit(seed), F.col(seq)).alias("h"), F.col(seq).alias("s"))
    return df.withColumn("_rank", rank).orderBy("_rank").limit(n).drop("_rank")

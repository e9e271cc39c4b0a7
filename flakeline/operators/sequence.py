"""Running numbers and totals within groups, safe when one group holds much of the data.

A window partitioned by the group sends a whole group to one task. Here rows are range-partitioned
on (group, order) and the layout is frozen as a written table; each task computes numbers and sums
within its own part of a group, and a small table of per-(group, partition) counts and sums
(at most one row per partition for a group) supplies what earlier partitions contributed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flakeline.session import materialize


def running_totals(df: DataFrame, within: list[str], order_by: list[str], value: str,
                   number_col: str, total_col: str) -> DataFrame:
    """Add ``number_col`` (1, 2, ... per group) and ``total_col`` (running sum of ``value``).

    The order must be total within a group. Null values are skipped by the sum, as in SQL.
    """
    keys = [*within, *order_by]
    tagged = materialize(df.repartitionByRange(*keys).sortWithinPartitions(*keys)
                         .withColumn("_part", F.spark_partition_id()), "running")
    local_w = Window.partitionBy("_part", *within).orderBy(*order_by)
    local = (tagged.withColumn("_n", F.row_number().over(local_w))
             .withColumn("_s", F.sum(value).over(
                 local_w.rowsBetween(Window.unboundedPreceding, 0))))
    parts = tagged.groupBy(*within, "_part").agg(
        F.count(F.lit(1)).alias("_cnt"), F.sum(value).alias("_sum"))
    earlier = Window.partitionBy(*within).orderBy("_part").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = parts.select(*within, "_part",
                           F.coalesce(F.sum("_cnt").over(earlier), F.lit(0)).alias("_n0"),
                           F.sum("_sum").over(earlier).alias("_s0"))
    total = F.when(F.col("_s").isNull() & F.col("_s0").isNull(), F.lit(None)).otherwise(
        F.coalesce(F.col("_s0"), F.lit(0.0)) + F.coalesce(F.col("_s"), F.lit(0.0)))
    return (local.join(offsets, [*within, "_part"])
            .withColumn(number_col, F.col("_n0") + F.col("_n"))
            .withColumn(total_col, total)
            .drop("_part", "_n", "_s", "_n0", "_s0"))

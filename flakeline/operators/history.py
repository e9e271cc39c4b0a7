"""Dated versions of slowly changing attributes (type-2 history).

Within each entity, rows are taken in time order; a new version starts at the first row and
wherever the tracked attributes differ from the previous row (null equal to null). Each version
records when it became valid, when the next one replaced it and whether it is current.

An entity may hold a large share of all rows, so nothing is windowed per entity. Rows are
range-partitioned on (entity, time, position) and the layout is written out; every window then
runs per (partition, entity), which splits a hot entity across tasks. What a window cannot see
across a partition boundary comes from a small table with one row per (entity, partition): the
previous partition's last values, the number of versions started in earlier partitions, and the
first version start of later partitions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flakeline.session import materialize


def _same(tracked: list[str], other: str) -> Column:
    """Null-safe equality of the tracked columns with the fields of struct column ``other``."""
    return reduce(lambda a, b: a & b,
                  [F.col(c).eqNullSafe(F.col(other).getField(c)) for c in tracked])


def versions(df: DataFrame, entity: str, tracked: list[str], time_col: str,
             seq: str = "_seq") -> DataFrame:
    """One row per (entity, version): the tracked values, ``valid_from``, ``valid_to``, current."""
    keys = [entity, time_col, seq]
    tagged = materialize(
        df.select(entity, time_col, seq, *tracked).repartitionByRange(*keys)
        .sortWithinPartitions(*keys).withColumn("_part", F.spark_partition_id()), "history")
    values = F.struct(*[F.col(c) for c in tracked])
    local = Window.partitionBy("_part", entity).orderBy(time_col, seq)

    # The last values of each (entity, partition), and the previous partition's last values.
    lasts = tagged.groupBy(entity, "_part").agg(
        F.max_by(values, F.struct(time_col, seq)).alias("_last"))
    by_part = Window.partitionBy(entity).orderBy("_part")
    edges = lasts.select(entity, "_part", F.lag("_last").over(by_part).alias("_prev_last"))

    flagged = (tagged.withColumn("_prev", F.lag(values).over(local))
               .withColumn("_first_here", F.lag(seq).over(local).isNull())
               .join(edges, [entity, "_part"]))
    change = F.when(F.col("_first_here"),
                    F.col("_prev_last").isNull() | ~_same(tracked, "_prev_last")) \
        .otherwise(~_same(tracked, "_prev"))
    flagged = flagged.withColumn("_change", change.cast("int")).drop(
        "_prev", "_first_here", "_prev_last")

    # Versions started in earlier partitions, and the first start of each later partition.
    starts_here = flagged.groupBy(entity, "_part").agg(
        F.sum("_change").alias("_n"),
        F.min(F.when(F.col("_change") == 1, F.struct(time_col, seq))).alias("_first_start"))
    later = by_part.rowsBetween(1, Window.unboundedFollowing)
    offsets = starts_here.select(
        entity, "_part",
        F.coalesce(F.sum("_n").over(by_part.rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_before"),
        F.first("_first_start", ignorenulls=True).over(later).alias("_next_start"))

    starts = flagged.where(F.col("_change") == 1).join(offsets, [entity, "_part"])
    start_w = Window.partitionBy("_part", entity).orderBy(time_col, seq)
    starts = (starts.withColumn("_k", F.row_number().over(start_w))
              .withColumn("_next_here", F.lead(time_col).over(start_w)))
    valid_to = F.coalesce(F.col("_next_here"), F.col("_next_start").getField(time_col))
    is_last_here = F.col("_next_here").isNull()
    return starts.select(
        entity, (F.col("_before") + F.col("_k")).cast("int").alias("version"), *tracked,
        F.col(time_col).alias("valid_from"), valid_to.alias("valid_to"),
        (is_last_here & F.col("_next_start").isNull()).alias("is_current"))

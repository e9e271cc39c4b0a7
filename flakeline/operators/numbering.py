"""Dense surrogate numbering without a single-task window.

``row_number()`` over an unpartitioned window moves every row into one task. Here rows are
range-partitioned on the sort key and sorted inside each partition; the layout is frozen with a
written table (range bounds come from sampling and must not change if a task is re-run).
Each row's place inside its partition is read off ``monotonically_increasing_id``; a small table of
per-partition counts (one row per partition and group) gives every partition its offset.

``within`` numbers independently per group, so several small lookups can be numbered in one job;
a group larger than a partition simply spans several partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flakeline.session import materialize


def number_rows(df: DataFrame, order_by: list[str | Column], id_col: str,
                within: list[str] | None = None) -> DataFrame:
    """Add ``id_col`` = 1, 2, ... in ``order_by`` order (per ``within`` group), without gaps.

    The order must be total (no ties) for the numbering to be repeatable.
    """
    within = list(within or [])
    keys = [F.col(k) if isinstance(k, str) else k for k in [*within, *order_by]]
    ordered = df.repartitionByRange(*keys).sortWithinPartitions(*keys)
    tagged = materialize(ordered.withColumn("_part", F.spark_partition_id())
                         .withColumn("_pos", F.monotonically_increasing_id()), "numbering")
    starts = tagged.groupBy("_part", *within).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first"))
    earlier = (Window.partitionBy(*within).orderBy("_part")
               .rowsBetween(Window.unboundedPreceding, -1))
    starts = starts.withColumn("_offset", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    starts = starts.select("_part", *within, "_first", "_offset")
    if not within:
        # At most one row per partition: a proven bound, so it is broadcast.
        starts = F.broadcast(starts)
    return (tagged.join(starts, ["_part", *within])
            .withColumn(id_col, (F.col("_pos") - F.col("_first") + F.col("_offset") + 1)
                        .cast("long"))
            .drop("_part", "_pos", "_first", "_offset"))


# Positions per bucket when numbering by file position: a bucket never holds more rows than this
# (times the fan-out of one position), whatever the data.
POSITION_BUCKET_BITS = 20


def number_by_position(df: DataFrame, position: str, id_col: str,
                       tie_break: list[str] | None = None,
                       bucket_bits: int = POSITION_BUCKET_BITS) -> DataFrame:
    """Add ``id_col`` = 1, 2, ... in order of a file position (then ``tie_break``).

    Positions are cut into fixed ranges of ``2**bucket_bits``; rows are numbered inside their
    range with a window partitioned by the range, and each range is offset by the row counts of
    the ranges before it (one small row per range). Every step is a deterministic function of the
    data, so nothing needs to be checkpointed, and no window group can exceed one range.
    """
    order = [F.col(position), *[F.col(c) for c in (tie_break or [])]]
    bucketed = df.withColumn("_bucket", F.shiftright(F.col(position), bucket_bits))
    local = F.row_number().over(Window.partitionBy("_bucket").orderBy(*order))
    counts = bucketed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_bucket", F.coalesce(F.sum("_n").over(earlier), F.lit(0))
                            .alias("_offset"))
    return (bucketed.withColumn("_local", local).join(offsets, "_bucket")
            .withColumn(id_col, (F.col("_offset") + F.col("_local")).cast("long"))
            .drop("_bucket", "_local", "_offset"))


def lookup_dimension(values: DataFrame, column: str, id_col: str = "value_id",
                     name_col: str = "value_name") -> DataFrame:
    """Distinct values of ``column`` numbered 1, 2, ... in binary (code-point) order."""
    distinct = values.select(F.col(column).alias(name_col)).distinct()
    return number_rows(distinct, [name_col], id_col).select(id_col, name_col)


def lookup_dimensions(df: DataFrame, columns: list[str]) -> DataFrame:
    """Several lookups in one pass: rows ``(source, value_name, value_id)`` per listed column.

    The columns are unpivoted, de-duplicated with map-side partial aggregation and numbered per
    source column.
    """
    pairs = F.explode(F.array(*[
        F.struct(F.lit(c).alias("source"), F.col(c).cast("string").alias("value_name"))
        for c in columns
    ]))
    distinct = df.select(pairs.alias("p")).select("p.*").distinct()
    return number_rows(distinct, ["value_name"], "value_id", within=["source"])


def first_seen_keys(df: DataFrame, column: str, id_col: str = "seen_id",
                    seq: str = "_seq") -> DataFrame:
    """Distinct values of ``column`` numbered by their first position in the file."""
    firsts = df.groupBy(column).agg(F.min(seq).alias("first_seq"))
    return number_by_position(firsts, "first_seq", id_col).select(id_col, column, "first_seq")

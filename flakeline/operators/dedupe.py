"""Keep-first de-duplication and first-seen distinct projections.

"First" is the row with the smallest position. ``row_number() == 1`` over a window partitioned by
the key is planned with a partial ``WindowGroupLimit`` before the shuffle, so every map task sends
at most one row per key: a key held by a third of all rows costs one row per task, not a third of
the data in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def keep_first(df: DataFrame, keys: list[str], order: str = "_seq",
               last: bool = False) -> DataFrame:
    """For each ``keys`` value, the whole row with the smallest ``order`` (later copies dropped).

    With ``last=True`` the row with the largest ``order`` is kept instead.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(order).desc() if last else F.col(order).asc())
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def distinct_first_seen(df: DataFrame, columns: list[str], seq: str = "_seq",
                        first_col: str = "first_seq") -> DataFrame:
    """Distinct combinations of ``columns`` with the smallest position at which each occurs."""
    return df.groupBy(*columns).agg(F.min(seq).alias(first_col))

"""Item measures and the financial outlier rule.

The profit ratio is profit over item total, exactly 0.0 when the total is zero (whatever the
profit), null when the total is null or when the profit is null or NaN with a non-zero total. An
item is an outlier unless its ratio is a number of at least -1.0; there is no upper bound. Spark
orders NaN above every number, so the NaN test is explicit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_PROFIT_RATIO = -1.0


def profit_ratio(benefit: Column, total: Column) -> Column:
    return (F.when(total.isNull(), F.lit(None).cast("double"))
            .when(total == 0, F.lit(0.0))
            .when(benefit.isNull() | F.isnan(benefit), F.lit(None).cast("double"))
            .otherwise(benefit / total))


def with_profit_ratio(df: DataFrame, benefit: str = "benefit_per_order",
                      total: str = "order_item_total",
                      out: str = "profit_ratio_calc") -> DataFrame:
    return df.withColumn(out, profit_ratio(F.col(benefit), F.col(total)))


def is_valid_ratio(ratio: Column, floor: float = MIN_PROFIT_RATIO) -> Column:
    """True for a ratio that is a number of at least ``floor``; false for null and NaN."""
    return F.coalesce(ratio.isNotNull() & ~F.isnan(ratio) & (ratio >= floor), F.lit(False))


def filter_outliers(df: DataFrame, ratio: str = "profit_ratio_calc",
                    floor: float = MIN_PROFIT_RATIO) -> DataFrame:
    return df.where(is_valid_ratio(F.col(ratio), floor))


def cast_flags(df: DataFrame, columns: list[str]) -> DataFrame:
    """Numeric flags to boolean: 0 is false, any other number true, null stays null."""
    present = [c for c in columns if c in df.columns]
    return df.withColumns({c: F.col(c) != 0 for c in present})

"""Cleaning the raw export into one valid row per order item.

The steps run in a fixed order, and the order matters: de-duplication comes before the outlier
filter, so an item whose first copy is an outlier is dropped even if a later copy is valid; and
text is normalised after de-duplication, so two copies that differ only in spelling are still
copies of one item.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flakeline.functions.measures import (
    cast_flags,
    filter_outliers,
    is_valid_ratio,
    with_profit_ratio,
)
from flakeline.functions.text import normalize_text_columns
from flakeline.functions.timestamps import parse_timestamps
from flakeline.model import DATE_COLUMNS, ITEM_KEYS, TEXT_COLUMNS
from flakeline.operators.dedupe import keep_first
from flakeline.session import materialize

SEQ = "_seq"


def drop_null_keys(df: DataFrame, keys: list[str] = ITEM_KEYS) -> DataFrame:
    """Rows whose listed keys are all present (no stand-in columns are consulted)."""
    return df.dropna(subset=keys)


def seq_last(df: DataFrame) -> DataFrame:
    """Move ``_seq`` to the last column."""
    return df.select(*[c for c in df.columns if c != SEQ], SEQ)


def clean_orders(export: DataFrame, date_formats: list[str] | None = None,
                 per: tuple[str, ...] = ()) -> DataFrame:
    """Null keys, item de-duplication, profit ratio, outliers, text, timestamps and flags.

    ``date_formats`` replaces the export's own date forms. ``per`` names columns, such as the run,
    whose values are cleaned each on their own: an item then counts once in every run.
    """
    return clean_first_copies(keep_first(drop_null_keys(export), [*per, "order_item_id"], SEQ), date_formats)


def first_copies(export: DataFrame) -> DataFrame:
    """The rows with all keys that are the first of their item, for exports too wide to be shuffled.

    Only item ids and positions are shuffled, to find the items that were sent more than once. These are
    written as a table, so that the planner can send them to the rows if they are few.
    """
    keyed = drop_null_keys(export)
    repeated = materialize(keyed.groupBy("order_item_id").agg(F.min(SEQ).alias("_first"), F.count("*").alias("_copies"))
                           .where("_copies > 1").drop("_copies"), "repeated-items")
    return keyed.join(repeated, "order_item_id", "left").where(F.col("_first").isNull() | (F.col("_first") == F.col(SEQ))).drop("_first")


def clean_first_copies(df: DataFrame, date_formats: list[str] | None = None) -> DataFrame:
    """What :func:`clean_orders` does with the rows that are left when later copies are gone."""
    df = with_profit_ratio(df)
    df = filter_outliers(df)
    df = normalize_text_columns(df, TEXT_COLUMNS)
    df = parse_timestamps(df, DATE_COLUMNS, date_formats)
    df = cast_flags(df, ["product_status"])
    return seq_last(df)


def rejection_reasons(export: DataFrame) -> DataFrame:
    """Every export row with the first cleaning rule it fails, or null if it is accepted.

    Rules in order: ``null_key``, ``duplicate_item`` (an earlier row with all keys has the same
    item id) and ``outlier``. Accepted rows are exactly the rows :func:`clean_orders` keeps. The
    first position per item comes from a partially aggregated ``groupBy`` joined back on the item
    id, a join that adaptive execution can split when one item is very frequent.
    """
    keys_ok = F.col("order_id").isNotNull() & F.col("customer_id").isNotNull() \
        & F.col("order_item_id").isNotNull()
    firsts = (drop_null_keys(export).groupBy("order_item_id")
              .agg(F.min(SEQ).alias("_first_seq")))
    with_ratio = with_profit_ratio(export).join(firsts, "order_item_id", "left")
    reason = (F.when(~keys_ok, F.lit("null_key"))
              .when(F.col("_first_seq") < F.col(SEQ), F.lit("duplicate_item"))
              .when(~is_valid_ratio(F.col("profit_ratio_calc")), F.lit("outlier")))
    return with_ratio.withColumn("reason", reason).drop("_first_seq")

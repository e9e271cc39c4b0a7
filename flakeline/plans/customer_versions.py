"""The history of every customer's address and segment, extended as orders land.

Two append-only tables are kept. ``customer_items`` has every order item that landed with all its keys,
once: its first copy counts, wherever it landed. ``customer_versions`` has the dated versions. New items
rebuild the versions of their customers alone, from all their items, so an order that comes late can
split, backdate or renumber versions. The rebuilt versions are appended under a new revision, and
readers take each customer's latest one.

An extension that stops after storing items is made up for by the next one, which rebuilds every
customer with items newer than the versions. Landing the same rows again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flakeline.functions.measures import is_valid_ratio, with_profit_ratio
from flakeline.functions.text import normalize_text_columns
from flakeline.functions.timestamps import parse_timestamps
from flakeline.operators.dedupe import keep_first
from flakeline.operators.history import versions
from flakeline.plans.clean import drop_null_keys
from flakeline.session import materialize
from flakeline.sources.bronze import RUN_BITS
from flakeline.sources.warehouse import Warehouse

ITEMS = "customer_items"
VERSIONS = "customer_versions"
TRACKED = ["customer_street", "customer_zipcode", "customer_city", "customer_state", "customer_country", "customer_segment"]
_TEXT = ["customer_city", "customer_state", "customer_segment"]
ORDER_TIME = "order_date_dateorders"


def extend_history(export: DataFrame, warehouse: Warehouse) -> None:
    """Take in rows that landed after all earlier ones: an export, or runs in landing order.

    ``_seq`` is the position among the new rows. Items that are outliers or lack an order time start no
    version, but later copies of them do not count either.
    """
    spark = export.sparkSession
    first = keep_first(drop_null_keys(export), ["order_item_id"])
    revision, last = 1, -1
    if warehouse.exists(spark, ITEMS):
        stored = warehouse.read(spark, ITEMS)
        revision, last = (x or 0 for x in stored.agg(F.max("revision") + 1, F.max("_seq")).first())
        wanted = materialize(first.select("order_item_id"), "new-items")
        known = stored.select("order_item_id").join(wanted, "order_item_id", "left_semi")
        first = first.join(known, "order_item_id", "left_anti")
    rows = parse_timestamps(normalize_text_columns(with_profit_ratio(first), _TEXT), [ORDER_TIME])
    counts = F.coalesce(is_valid_ratio(F.col("profit_ratio_calc")), F.lit(False)) & F.col(ORDER_TIME).isNotNull()
    # Later rows follow all stored ones; the bits of a run's own positions stay free.
    after = ((last >> RUN_BITS) << RUN_BITS) if last >= 0 else 0
    new = rows.select("order_item_id", "customer_id", F.col(ORDER_TIME).alias("valid_from"), (F.col("_seq") + after).alias("_seq"),
                      *TRACKED, counts.alias("counts"), F.lit(revision).cast("long").alias("revision"))
    warehouse.append(new, ITEMS)
    _rebuild_versions(spark, warehouse)


def _rebuild_versions(spark: SparkSession, warehouse: Warehouse) -> None:
    """Append new versions of every customer with items that the stored versions do not cover."""
    items = warehouse.read(spark, ITEMS).where("counts")
    built = 0
    if warehouse.exists(spark, VERSIONS):
        built = warehouse.read(spark, VERSIONS).agg(F.max("revision")).first()[0] or 0
    newer = F.col("revision") > built
    latest = items.where(newer).agg(F.max("revision")).first()[0]
    if latest is None:
        return
    touched = materialize(items.where(newer).select("customer_id").distinct(), "touched-customers")
    rebuilt = versions(items.join(touched, "customer_id", "left_semi").withColumnRenamed("valid_from", "at"), "customer_id", TRACKED, "at")
    warehouse.append(rebuilt.withColumn("revision", F.lit(latest)), VERSIONS)


def current_history(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Every customer's versions as of the latest extension."""
    stored = warehouse.read(spark, VERSIONS)
    latest = stored.groupBy("customer_id").agg(F.max("revision").alias("revision"))
    return stored.join(latest, ["customer_id", "revision"]).select(
        "customer_id", "version", *TRACKED, "valid_from", "valid_to", "is_current")

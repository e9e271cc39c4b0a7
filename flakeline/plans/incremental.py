"""Fact rows for one landed batch, keyed against the stored dimensions.

A batch is cleaned like the full export. Its names are then resolved against the dimensions the
warehouse already holds, never renumbered from the batch alone: the city by (city, state) name
through the reduced bridge, the four order lookups by name, and the customer and product by id.
Any member the warehouse does not know makes the batch fail as a whole, rather than silently
dropping rows or pointing keys at the wrong members. Order and item ids are then made unique to
the run with the run stamp.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flakeline.functions.keys import run_scoped_keys, stamped_id
from flakeline.model import TABLES_BY_NAME
from flakeline.operators.dedupe import keep_first
from flakeline.operators.joins import geo_bridge, resolve_by_name, \
    resolve_composite_key
from flakeline.plans.clean import clean_orders
from flakeline.plans.facts import ITEM_COLUMNS, ORDER_COLUMNS, ORDER_LOOKUPS, PATH_COLUMNS, item_rows, \
    order_rows
from flakeline.session import write_rejections

SEQ = "_seq"
INCREMENTAL_TYPES = TABLES_BY_NAME["fact_item_order"].columns + [
    (c, t) for c, t in TABLES_BY_NAME["fact_order"].columns if c != "order_id"]


class UnknownMembersError(RuntimeError):
    """A batch names a dimension member, customer or product the warehouse does not hold."""


def resolve_against_stored(clean: DataFrame, stored: dict[str, DataFrame],
                           places: DataFrame | None = None) -> DataFrame:
    """Add stored ids (left joins) and a ``_unknown`` text naming anything unresolved.

    Cities are matched by city and state name, or by their whole path if ``places`` gives the city
    id of every path.
    """
    if places is None:
        rows = resolve_composite_key(clean, geo_bridge(stored["dim_city"], stored["dim_state"]))
    else:
        rows = clean.join(places, PATH_COLUMNS, "left")
    for table, src, id_col, name_col in ORDER_LOOKUPS:
        rows = resolve_by_name(rows, stored[table], src, name_col, id_col,
                               "left")
    customers = known_keys(rows, "customer_id", stored["dim_customer"], "customer_id")
    products = known_keys(rows, "product_card_id", stored["dim_product"], "product_id")
    rows = (rows.join(customers.withColumnRenamed("_key", "_known_customer"),
                      F.col("customer_id") == F.col("_known_customer"), "left")
            .join(products.withColumnRenamed("_key", "_known_product"),
                  F.col("product_card_id") == F.col("_known_product"), "left"))
    checks = [
        F.when(F.col("city_id").isNull(),
               F.concat(F.lit("city "), F.col("order_city"), F.lit(" / "), F.col("order_state"))),
        *[F.when(F.col(id_col).isNull(), F.concat(F.lit(f"{src} "), F.col(src)))
          for _, src, id_col, _ in ORDER_LOOKUPS],
        F.when(F.col("_known_customer").isNull(),
               F.concat(F.lit("customer "), _id_text("customer_id"))),
        F.when(F.col("_known_product").isNull(),
               F.concat(F.lit("product "), _id_text("product_card_id"))),
    ]
    return rows.withColumn("_unknown", F.concat_ws("; ", *checks)) \
        .drop("_known_customer", "_known_product")


def _id_text(column: str) -> Column:
    """An id for a message; a missing id must not make the whole message null."""
    return F.coalesce(F.col(column).cast("string"), F.lit("without id"))


def known_keys(rows: DataFrame, row_key: str, stored: DataFrame, stored_key: str) -> DataFrame:
    """The distinct keys of ``rows`` that ``stored`` holds, as column ``_key``.

    Only the key column of the stored table is read; the planner broadcasts the batch's keys
    while they are small.
    """
    wanted = rows.select(F.col(row_key).alias("_key")).where(F.col("_key").isNotNull()).distinct()
    return stored.select(F.col(stored_key).alias("_key")).join(wanted, "_key", "left_semi") \
        .distinct()


def snowflake_incremental(batch_export: DataFrame, stored: dict[str, DataFrame],
                          run_time: dt.datetime, examples: int = 10) -> DataFrame:
    """One row per surviving batch item: item measures plus its order's keys, ids run-scoped.

    Raises :class:`UnknownMembersError` if any surviving row cannot be resolved; the message names
    the table that holds every unknown member.
    """
    clean = clean_orders(batch_export)
    resolved = resolve_against_stored(clean, stored).persist(StorageLevel.MEMORY_AND_DISK)
    unknown = resolved.where(F.col("_unknown") != "").select(F.col("_unknown").alias("unknown")).distinct()
    found = unknown.take(examples)
    if found:
        stored_at = write_rejections(unknown, "unknown-members")
        resolved.unpersist()
        raise UnknownMembersError("batch names members the warehouse does not hold: "
                                  + "; ".join(r[0] for r in found) + f" ({stored_at})")
    orders = order_rows(keep_first(resolved, ["order_id"], SEQ))
    items = item_rows(resolved)
    joined = items.join(orders, "order_id", "inner").select(*ITEM_COLUMNS, *[
        c for c in ORDER_COLUMNS if c != "order_id"])
    keyed = run_scoped_keys(joined, run_time)
    return keyed.select(*[F.col(c).cast(t).alias(c) for c, t in INCREMENTAL_TYPES])


def facts_of_runs(clean: DataFrame, stored: dict[str, DataFrame], places: DataFrame | None = None) -> DataFrame:
    """The rows of :func:`snowflake_incremental` for many runs at once, with ``run_id`` and ``problem``.

    ``clean`` holds the items of all runs, each cleaned on its own, with its run's ``stamp``. ``problem``
    says why an item, and so its run, cannot be loaded; it is null if nothing speaks against it.
    """
    resolved = resolve_against_stored(clean, stored, places)
    orders = order_rows(keep_first(resolved, ["run_id", "order_id"], SEQ), "run_id")
    items = item_rows(resolved, "run_id", "stamp", "_unknown")
    rows = items.join(orders, ["run_id", "order_id"])
    new_ids = {c: stamped_id(F.col(c), F.col("stamp")) for c in ("order_id", "order_item_id")}
    too_long = F.when(new_ids["order_id"].isNull() | new_ids["order_item_id"].isNull(),
                      F.concat(F.lit("run-scoped id does not fit a bigint: order "), _id_text("order_id"),
                               F.lit(", item "), _id_text("order_item_id")))
    unknown = F.when(F.col("_unknown") != "", F.concat(F.lit("batch names members the warehouse does not hold: "), "_unknown"))
    return rows.withColumn("problem", F.coalesce(unknown, too_long)).withColumns(new_ids).select(
        "run_id", "problem", *[F.col(c).cast(t).alias(c) for c, t in INCREMENTAL_TYPES])


def split_facts(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The ``fact_order`` rows (one per order) and ``fact_item_order`` rows of a batch result."""
    orders = rows.select(*ORDER_COLUMNS).dropDuplicates(["order_id"])
    items = rows.select(*ITEM_COLUMNS)
    return orders, items

"""The whole snowflake from one cleaned result.

All 16 tables read one cleaned DataFrame. It is persisted (memory, spilling to disk): its lineage
is deterministic, so a lost block is recomputed to the same rows. Only numbered dimensions, whose
layout comes from sampled range partitioning, are written out as tables.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flakeline.model import MODEL_COLUMNS, TABLE_ORDER, TABLES_BY_NAME
from flakeline.plans.clean import clean_orders
from flakeline.plans.conform import conform_table
from flakeline.plans.dimensions import (
    build_categories,
    build_customers,
    build_departments,
    build_dimensions,
    build_lookups,
    build_products,
    geo_paths,
    geography_by_path,
    lookups_and_geography,
)
from flakeline.plans.facts import build_fact_item_order, build_fact_order
from flakeline.session import materialize


def build_model(clean: DataFrame, by_path: bool = False) -> dict[str, DataFrame]:
    """The 14 dimensions and 2 facts (wide types), keyed by table name, in write order.

    Places are matched by name one level up, or ``by_path`` by their whole path from the market.
    """
    geography, places = None, None
    if by_path:
        geography = build_lookups(clean)
        levels, places = geography_by_path(materialize(geo_paths(clean), "geo-paths"), geography["dim_market"])
        geography |= levels
    tables = build_dimensions(clean, geography)
    tables["fact_order"] = build_fact_order(clean, tables, places)
    tables["fact_item_order"] = build_fact_item_order(clean)
    return {name: tables[name] for name in TABLE_ORDER}


# Tables that need the numbered lookups or geography; the others are plain projections.
_NEEDS_LOOKUPS = {"dim_market", "dim_type", "dim_order_status", "dim_delivery_status",
                  "dim_shipping_mode", "dim_customer_segment", "dim_customer", "fact_order",
                  "dim_region", "dim_country", "dim_state", "dim_city"}
_NEEDS_GEOGRAPHY = {"dim_region", "dim_country", "dim_state", "dim_city", "fact_order"}


class LazyModel(Mapping):
    """The conformed 16 tables, each built the first time it is read.

    Numbering a dimension runs jobs when the plan is built, so a report that only reads the item
    fact and the product dimension never pays for the lookups or the geography.
    """

    def __init__(self, clean: DataFrame) -> None:
        self.clean = clean
        self._raw: dict[str, DataFrame] = {}
        self._tables: dict[str, DataFrame] = {}

    def _build(self, name: str) -> DataFrame:
        raw = self._raw
        if name in _NEEDS_GEOGRAPHY and "dim_city" not in raw:
            raw.update(lookups_and_geography(self.clean))
        if name in _NEEDS_LOOKUPS and "dim_market" not in raw:
            raw.update(build_lookups(self.clean))
        if name not in raw:
            builders = {
                "dim_department": lambda: build_departments(self.clean),
                "dim_category": lambda: build_categories(self.clean),
                "dim_product": lambda: build_products(self.clean),
                "dim_customer": lambda: build_customers(self.clean, raw["dim_customer_segment"]),
                "fact_order": lambda: build_fact_order(self.clean, raw),
                "fact_item_order": lambda: build_fact_item_order(self.clean),
            }
            raw[name] = builders[name]()
        return conform_table(name, raw[name])

    def __getitem__(self, name: str) -> DataFrame:
        if name not in TABLES_BY_NAME:
            raise KeyError(name)
        if name not in self._tables:
            self._tables[name] = self._build(name)
        return self._tables[name]

    def __contains__(self, name: object) -> bool:
        return name in TABLES_BY_NAME

    def __iter__(self):
        return iter(TABLE_ORDER)

    def __len__(self) -> int:
        return len(TABLE_ORDER)


def snowflake_full(export: DataFrame) -> tuple[LazyModel, DataFrame]:
    """Clean the export once, write it out, and give the conformed 16-table model over it.

    Tables are built on first access (all of them when iterated) and read only the columns they
    use. Returns the model and the cleaned items. Nothing stays in the session's cache.
    """
    clean = materialize(clean_orders(export).select(*MODEL_COLUMNS), "clean-items")
    return LazyModel(clean), clean


def report_model(export: DataFrame) -> LazyModel:
    """The model for a report over a few tables: nothing is stored, so the scan reads few columns."""
    return LazyModel(clean_orders(export))


def table_summary(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table: ``table_name``, ``row_count`` and ``key_sum`` (first column summed)."""
    parts = []
    for name, df in tables.items():
        key = TABLES_BY_NAME[name].key if name in TABLES_BY_NAME else df.columns[0]
        parts.append(df.agg(F.count(F.lit(1)).cast("long").alias("row_count"),
                            F.sum(F.col(key).cast("long")).alias("key_sum"))
                     .select(F.lit(name).alias("table_name"), "row_count", "key_sum"))
    return reduce(DataFrame.unionByName, parts)


def long_format(tables: dict[str, DataFrame], names: list[str], level_of: dict[str, str],
                id_of: dict[str, str], name_of: dict[str, str],
                parent_of: dict[str, str | None]) -> DataFrame:
    """Stack several tables into (level, id, name, parent_id)."""
    parts = []
    for table in names:
        df = tables[table]
        parent = F.col(parent_of[table]) if parent_of[table] else F.lit(None)
        parts.append(df.select(F.lit(level_of[table]).alias("level"),
                               F.col(id_of[table]).alias("id"),
                               F.col(name_of[table]).alias("name"),
                               parent.alias("parent_id")))
    return reduce(DataFrame.unionByName, parts)

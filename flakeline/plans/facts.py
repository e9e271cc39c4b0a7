"""Facts of the supply-chain snowflake.

``fact_order`` takes each order's first cleaned item and resolves five surrogate keys: the city by
(city name, state name) through the reduced geography bridge, and the four lookups by name.
Orders are de-duplicated before any join, so the joins see one row per order. ``fact_item_order``
is a projection of the cleaned items and needs no join at all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flakeline.operators.dedupe import keep_first
from flakeline.operators.joins import (
    geo_bridge,
    resolve_by_name,
    resolve_composite_key,
)

SEQ = "_seq"

# The four order attributes resolved against lookups: table, item column, id, name.
ORDER_LOOKUPS = [
    ("dim_type", "type", "type_id", "type_name"),
    ("dim_order_status", "order_status", "order_status_id", "order_status_name"),
    ("dim_delivery_status", "delivery_status", "delivery_status_id", "delivery_status_name"),
    ("dim_shipping_mode", "shipping_mode", "shipping_mode_id", "shipping_mode_name"),
]

ORDER_COLUMNS = ["order_id", "customer_id", "city_id", "order_date_dateorders",
                 "shipping_date_dateorders", "type_id", "order_status_id", "delivery_status_id",
                 "shipping_mode_id", "late_delivery_risk"]

ITEM_COLUMNS = ["order_item_id", "order_id", "product_id", "order_item_quantity", "sales",
                "order_item_discount_rate", "order_item_discount", "order_item_total",
                "benefit_per_order", "profit_ratio_calc"]

PATH_COLUMNS = ["market", "order_region", "order_country", "order_state", "order_city"]

_ORDER_SOURCE = ["order_id", "customer_id", "order_city", "order_state", "order_date_dateorders",
                 "shipping_date_dateorders", "type", "order_status", "delivery_status",
                 "shipping_mode", "late_delivery_risk", SEQ]


def resolve_order_keys(rows: DataFrame, dims: dict[str, DataFrame], how: str = "inner",
                       places: DataFrame | None = None) -> DataFrame:
    """Add ``city_id`` and the four lookup ids to cleaned rows.

    Cities are matched by city and state name, or by their whole path if ``places`` gives the city
    id of every path.
    """
    if places is None:
        out = resolve_composite_key(rows, geo_bridge(dims["dim_city"], dims["dim_state"]))
    else:
        out = rows.join(places.select(*PATH_COLUMNS, "city_id"), PATH_COLUMNS)
    for table, src, id_col, name_col in ORDER_LOOKUPS:
        out = resolve_by_name(out, dims[table], src, name_col, id_col, how)
    return out


def order_rows(resolved: DataFrame, *more: str) -> DataFrame:
    """Project resolved rows onto the ``fact_order`` columns, and ``more`` of their own."""
    return resolved.withColumn("late_delivery_risk", F.col("late_delivery_risk") != 0) \
        .select(*ORDER_COLUMNS, *more)


def build_fact_order(clean: DataFrame, dims: dict[str, DataFrame],
                     places: DataFrame | None = None) -> DataFrame:
    """One row per order, from its first cleaned item, with five surrogate keys."""
    source = _ORDER_SOURCE + [c for c in PATH_COLUMNS if places is not None and c not in _ORDER_SOURCE]
    first = keep_first(clean.select(*source), ["order_id"], SEQ)
    return order_rows(resolve_order_keys(first, dims, places=places))


def item_rows(clean: DataFrame, *more: str) -> DataFrame:
    """Project cleaned items onto the ``fact_item_order`` columns, and ``more`` of their own."""
    return clean.withColumn("product_id", F.col("product_card_id")).select(*ITEM_COLUMNS, *more)


def build_fact_item_order(clean: DataFrame) -> DataFrame:
    """One row per cleaned item with its measures and profit ratio."""
    return item_rows(clean)

"""Small export-shaped frames for tests. All names, places and people here are made up."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from flakeline.model import BATCH_COLUMNS, EXPORT_COLUMNS

DEFAULTS = {
    "type": "DEBIT", "days_for_shipment_scheduled": 4, "benefit_per_order": 10.0,
    "delivery_status": "Shipping on time", "late_delivery_risk": 0, "category_id": 10,
    "category_name": "Soccer", "customer_city": "Lumen", "customer_country": "Nowhere",
    "customer_email": "XXXXXXXXX", "customer_fname": "Ana", "customer_id": 50,
    "customer_lname": "Example", "customer_password": "XXXXXXXXX",
    "customer_segment": "Consumer", "customer_state": "ZZ", "customer_street": "1 Test Way",
    "customer_zipcode": "00725", "sales_per_customer": 100.0, "department_id": 1,
    "department_name": "Sports", "latitude": -34.6, "longitude": -58.4, "market": "LATAM",
    "order_city": "Caba", "order_country": "Argentina", "order_customer_id": 50,
    "order_date_dateorders": "1/1/2025 10:00", "order_id": 1, "order_item_cardprod_id": 999,
    "order_item_discount": 10.0, "order_item_discount_rate": 0.1, "order_item_id": 101,
    "order_item_product_price": 50.0, "order_item_quantity": 2, "sales": 100.0,
    "order_item_total": 100.0, "order_profit_per_order": 10.0,
    "order_region": "South America", "order_state": "Caba", "order_status": "COMPLETE",
    "order_zipcode": None, "product_card_id": 999, "product_category_id": 10,
    "product_description": None, "product_image": None, "product_name": "Ball",
    "product_price": 50.0, "product_status": 0, "shipping_date_dateorders": "1/3/2025 10:00",
    "shipping_mode": "Standard Class",
}

SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in EXPORT_COLUMNS]
                      + [T.StructField("_seq", T.LongType(), False)])
BATCH_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in BATCH_COLUMNS]
                            + list(SCHEMA.fields))


def export_rows(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """One export row per dict (defaults fill the rest); ``_seq`` is the list position."""
    data = []
    for seq, overrides in enumerate(rows):
        values = {**DEFAULTS, **overrides}
        data.append(tuple(values[n] for n, _ in EXPORT_COLUMNS) + (seq,))
    return spark.createDataFrame(data, SCHEMA)


def batch_rows(spark: SparkSession, rows: list[dict]) -> DataFrame:
    data = []
    for seq, overrides in enumerate(rows):
        values = {**DEFAULTS, **overrides}
        data.append(tuple(values[n] for n, _ in BATCH_COLUMNS)
                    + tuple(values[n] for n, _ in EXPORT_COLUMNS) + (seq,))
    return spark.createDataFrame(data, BATCH_SCHEMA)

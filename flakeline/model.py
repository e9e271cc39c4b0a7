"""Declarations of the supply-chain export and of the warehouse snowflake built from it.

Everything the generic operators need to know about this business lives here as data: the raw
export schema, the declared warehouse tables with their column types, primary keys, foreign keys
and text widths, and the order in which tables must be written (parents before children).
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# Raw export: column name and Spark type, in export order. Ids are bigint, zip codes text.
EXPORT_COLUMNS: list[tuple[str, T.DataType]] = [
    ("type", T.StringType()),
    ("days_for_shipment_scheduled", T.LongType()),
    ("benefit_per_order", T.DoubleType()),
    ("delivery_status", T.StringType()),
    ("late_delivery_risk", T.LongType()),
    ("category_id", T.LongType()),
    ("category_name", T.StringType()),
    ("customer_city", T.StringType()),
    ("customer_country", T.StringType()),
    ("customer_email", T.StringType()),
    ("customer_fname", T.StringType()),
    ("customer_id", T.LongType()),
    ("customer_lname", T.StringType()),
    ("customer_password", T.StringType()),
    ("customer_segment", T.StringType()),
    ("customer_state", T.StringType()),
    ("customer_street", T.StringType()),
    ("customer_zipcode", T.StringType()),
    ("sales_per_customer", T.DoubleType()),
    ("department_id", T.LongType()),
    ("department_name", T.StringType()),
    ("latitude", T.DoubleType()),
    ("longitude", T.DoubleType()),
    ("market", T.StringType()),
    ("order_city", T.StringType()),
    ("order_country", T.StringType()),
    ("order_customer_id", T.LongType()),
    ("order_date_dateorders", T.StringType()),
    ("order_id", T.LongType()),
    ("order_item_cardprod_id", T.LongType()),
    ("order_item_discount", T.DoubleType()),
    ("order_item_discount_rate", T.DoubleType()),
    ("order_item_id", T.LongType()),
    ("order_item_product_price", T.DoubleType()),
    ("order_item_quantity", T.LongType()),
    ("sales", T.DoubleType()),
    ("order_item_total", T.DoubleType()),
    ("order_profit_per_order", T.DoubleType()),
    ("order_region", T.StringType()),
    ("order_state", T.StringType()),
    ("order_status", T.StringType()),
    ("order_zipcode", T.StringType()),
    ("product_card_id", T.LongType()),
    ("product_category_id", T.LongType()),
    ("product_description", T.StringType()),
    ("product_image", T.StringType()),
    ("product_name", T.StringType()),
    ("product_price", T.DoubleType()),
    ("product_status", T.LongType()),
    ("shipping_date_dateorders", T.StringType()),
    ("shipping_mode", T.StringType()),
]

EXPORT_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in EXPORT_COLUMNS])

# Extra leading columns of a landed incremental batch.
BATCH_COLUMNS: list[tuple[str, T.DataType]] = [
    ("run_id", T.LongType()),
    ("batch_file", T.StringType()),
    ("landed_at", T.TimestampNTZType()),
]

# Row keys that every modelled item must carry.
ITEM_KEYS = ["order_id", "customer_id", "order_item_id"]

# The descriptive text columns that are trimmed and title-cased during cleaning.
TEXT_COLUMNS = [
    "customer_city", "customer_state", "order_city", "order_state", "order_country",
    "order_region", "product_name", "category_name", "market", "customer_segment", "type",
    "order_status", "delivery_status", "shipping_mode",
]

DATE_COLUMNS = ["order_date_dateorders", "shipping_date_dateorders"]

# What the warehouse tables are built from: columns of the cleaned items.
MODEL_COLUMNS = [
    "order_id", "order_item_id", "customer_id", "customer_fname", "customer_lname", "customer_email", "customer_street",
    "customer_zipcode", "customer_segment", "latitude", "longitude", "market", "order_region", "order_country", "order_state",
    "order_city", "order_date_dateorders", "shipping_date_dateorders", "type", "order_status", "delivery_status", "shipping_mode",
    "late_delivery_risk", "department_id", "department_name", "category_id", "category_name", "product_card_id", "product_name",
    "product_price", "order_item_quantity", "sales", "order_item_discount_rate", "order_item_discount", "order_item_total",
    "benefit_per_order", "profit_ratio_calc", "_seq",
]

INT = "int"
BIGINT = "bigint"
DOUBLE = "double"
STRING = "string"
BOOLEAN = "boolean"
TIMESTAMP = "timestamp_ntz"


@dataclass(frozen=True)
class ForeignKey:
    column: str
    parent: str
    parent_column: str


@dataclass(frozen=True)
class Table:
    """A declared warehouse table. The first column is the primary key."""

    name: str
    columns: list[tuple[str, str]]
    foreign_keys: list[ForeignKey] = field(default_factory=list)
    text_limits: dict[str, int] = field(default_factory=dict)

    @property
    def key(self) -> str:
        return self.columns[0][0]

    @property
    def column_names(self) -> list[str]:
        return [c for c, _ in self.columns]


def _lookup(name: str, prefix: str, width: int) -> Table:
    return Table(name, [(f"{prefix}_id", INT), (f"{prefix}_name", STRING)],
                 text_limits={f"{prefix}_name": width})


# The 14 dimensions and 2 facts, parents before children.
TABLES: list[Table] = [
    _lookup("dim_market", "market", 100),
    Table("dim_region", [("region_id", INT), ("region_name", STRING), ("market_id", INT)],
          [ForeignKey("market_id", "dim_market", "market_id")], {"region_name": 100}),
    Table("dim_country", [("country_id", INT), ("country_name", STRING), ("region_id", INT)],
          [ForeignKey("region_id", "dim_region", "region_id")], {"country_name": 100}),
    Table("dim_state", [("state_id", INT), ("state_name", STRING), ("country_id", INT)],
          [ForeignKey("country_id", "dim_country", "country_id")], {"state_name": 100}),
    Table("dim_city", [("city_id", INT), ("city_name", STRING), ("state_id", INT)],
          [ForeignKey("state_id", "dim_state", "state_id")], {"city_name": 100}),
    _lookup("dim_type", "type", 50),
    _lookup("dim_order_status", "order_status", 50),
    _lookup("dim_delivery_status", "delivery_status", 50),
    _lookup("dim_shipping_mode", "shipping_mode", 50),
    _lookup("dim_customer_segment", "customer_segment", 50),
    Table("dim_department", [("department_id", INT), ("department_name", STRING)],
          text_limits={"department_name": 100}),
    Table("dim_category",
          [("category_id", INT), ("category_name", STRING), ("department_id", INT)],
          [ForeignKey("department_id", "dim_department", "department_id")],
          {"category_name": 100}),
    Table("dim_product",
          [("product_id", BIGINT), ("category_id", INT), ("product_name", STRING),
           ("product_price", DOUBLE)],
          [ForeignKey("category_id", "dim_category", "category_id")], {"product_name": 255}),
    Table("dim_customer",
          [("customer_id", BIGINT), ("customer_fname", STRING), ("customer_lname", STRING),
           ("customer_email", STRING), ("customer_street", STRING),
           ("customer_zipcode", STRING), ("latitude", DOUBLE), ("longitude", DOUBLE),
           ("customer_segment_id", INT)],
          [ForeignKey("customer_segment_id", "dim_customer_segment", "customer_segment_id")],
          {"customer_fname": 100, "customer_lname": 100, "customer_email": 150,
           "customer_street": 255, "customer_zipcode": 20}),
    Table("fact_order",
          [("order_id", BIGINT), ("customer_id", BIGINT), ("city_id", INT),
           ("order_date_dateorders", TIMESTAMP), ("shipping_date_dateorders", TIMESTAMP),
           ("type_id", INT), ("order_status_id", INT), ("delivery_status_id", INT),
           ("shipping_mode_id", INT), ("late_delivery_risk", BOOLEAN)],
          [ForeignKey("customer_id", "dim_customer", "customer_id"),
           ForeignKey("city_id", "dim_city", "city_id"),
           ForeignKey("type_id", "dim_type", "type_id"),
           ForeignKey("order_status_id", "dim_order_status", "order_status_id"),
           ForeignKey("delivery_status_id", "dim_delivery_status", "delivery_status_id"),
           ForeignKey("shipping_mode_id", "dim_shipping_mode", "shipping_mode_id")]),
    Table("fact_item_order",
          [("order_item_id", BIGINT), ("order_id", BIGINT), ("product_id", BIGINT),
           ("order_item_quantity", INT), ("sales", DOUBLE), ("order_item_discount_rate", DOUBLE),
           ("order_item_discount", DOUBLE), ("order_item_total", DOUBLE),
           ("benefit_per_order", DOUBLE), ("profit_ratio_calc", DOUBLE)],
          [ForeignKey("order_id", "fact_order", "order_id"),
           ForeignKey("product_id", "dim_product", "product_id")]),
]

TABLES_BY_NAME: dict[str, Table] = {t.name: t for t in TABLES}
TABLE_ORDER: list[str] = [t.name for t in TABLES]
FACT_TABLES = ["fact_order", "fact_item_order"]

# The six lookup dimensions: table, source column of the cleaned items, id column, name column.
LOOKUPS: list[tuple[str, str, str, str]] = [
    ("dim_market", "market", "market_id", "market_name"),
    ("dim_type", "type", "type_id", "type_name"),
    ("dim_order_status", "order_status", "order_status_id", "order_status_name"),
    ("dim_delivery_status", "delivery_status", "delivery_status_id", "delivery_status_name"),
    ("dim_shipping_mode", "shipping_mode", "shipping_mode_id", "shipping_mode_name"),
    ("dim_customer_segment", "customer_segment", "customer_segment_id", "customer_segment_name"),
]

LOAD_MODES = ("GLOBAL", "INCREMENTAL")

AUDIT_SCHEMA = T.StructType([
    T.StructField("log_id", T.LongType(), False),
    T.StructField("fecha_ejecucion", T.TimestampNTZType(), False),
    T.StructField("tipo_carga", T.StringType(), False),
    T.StructField("estado", T.StringType(), False),
    T.StructField("filas_insertadas", T.LongType(), False),
    T.StructField("mensaje_error", T.StringType(), True),
    T.StructField("run_id", T.LongType(), True),
])

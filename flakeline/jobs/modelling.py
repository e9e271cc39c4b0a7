"""Jobs that build the snowflake model, or one of its parts, from the export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flakeline.jobs.common import clean_export, clean_items, read_export
from flakeline.model import LOOKUPS
from flakeline.operators.dedupe import distinct_first_seen
from flakeline.operators.joins import (
    geo_bridge,
    hierarchy_level_join,
    resolve_by_name,
    resolve_composite_key,
)
from flakeline.operators.numbering import first_seen_keys, lookup_dimension
from flakeline.plans import dimensions as D
from flakeline.plans.conform import conform_table, declared_columns
from flakeline.plans.facts import ORDER_LOOKUPS, build_fact_item_order, build_fact_order
from flakeline.plans.snowflake import long_format, snowflake_full, table_summary
from flakeline.session import materialize, run_folder
from flakeline.sources.warehouse import Warehouse


def _lookup_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    source, id_col, name_col = next((s, i, n) for t, s, i, n in LOOKUPS if t == table)
    dim = lookup_dimension(clean_export(spark, data_dir), source, id_col, name_col)
    return conform_table(table, dim)


def dim_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Markets numbered in code-point order of their cleaned names."""
    return _lookup_table(spark, data_dir, "dim_market")


def dim_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment types numbered in code-point order."""
    return _lookup_table(spark, data_dir, "dim_type")


def dim_order_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order statuses numbered in code-point order."""
    return _lookup_table(spark, data_dir, "dim_order_status")


def dim_delivery_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivery statuses numbered in code-point order."""
    return _lookup_table(spark, data_dir, "dim_delivery_status")


def dim_shipping_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shipping modes numbered in code-point order."""
    return _lookup_table(spark, data_dir, "dim_shipping_mode")


def dim_customer_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer segments numbered in code-point order."""
    return _lookup_table(spark, data_dir, "dim_customer_segment")


def _geography(clean: DataFrame) -> dict[str, DataFrame]:
    market = lookup_dimension(clean, "market", "market_id", "market_name")
    geo = D.build_geography(clean, market)
    geo["dim_market"] = market
    return geo


def dim_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (region, market) pairs numbered by first appearance."""
    return conform_table("dim_region", _geography(clean_items(spark, data_dir))["dim_region"])


def dim_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (country, region) pairs matched to regions by name, numbered by first appearance."""
    return conform_table("dim_country", _geography(clean_items(spark, data_dir))["dim_country"])


def dim_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (state, country) pairs matched to countries by name."""
    return conform_table("dim_state", _geography(clean_items(spark, data_dir))["dim_state"])


def dim_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (city, state) pairs matched to states by name."""
    return conform_table("dim_city", _geography(clean_items(spark, data_dir))["dim_city"])


def dim_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct department id and (unnormalised) name pairs."""
    return conform_table("dim_department", D.build_departments(clean_export(spark, data_dir)))


def dim_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct category id, normalised name and department id."""
    return conform_table("dim_category", D.build_categories(clean_export(spark, data_dir)))


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product from its first cleaned item."""
    return conform_table("dim_product", D.build_products(clean_export(spark, data_dir)))


def customer_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer from its first cleaned item, with the segment's surrogate id."""
    clean = clean_items(spark, data_dir)
    segment = lookup_dimension(clean, "customer_segment", "customer_segment_id",
                               "customer_segment_name")
    return conform_table("dim_customer", D.build_customers(clean, segment))


def distinct_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (country, region) pairs of cleaned items with their first position."""
    return distinct_first_seen(clean_export(spark, data_dir), ["order_country", "order_region"])


def lookup_dimension_job(spark: SparkSession, data_dir: str,
                         column: str = "order_status") -> DataFrame:
    """Distinct values of one cleaned column numbered in code-point order."""
    dim = lookup_dimension(clean_export(spark, data_dir), column)
    return dim.select(F.col("value_id").cast("int"), "value_name")


def first_seen_keys_job(spark: SparkSession, data_dir: str,
                        column: str = "order_city") -> DataFrame:
    """Distinct values of one cleaned column numbered by first appearance."""
    keys = first_seen_keys(clean_export(spark, data_dir), column)
    return keys.select(F.col("seen_id").cast("int"), column, "first_seq")


def hierarchy_level_join_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (country, region) pairs with every region id whose name matches."""
    clean = clean_items(spark, data_dir)
    geo = _geography(clean)
    pairs = clean.select("order_country", "order_region").distinct()
    matched = hierarchy_level_join(pairs, geo["dim_region"], "order_region", "region_name",
                                   "region_id")
    return matched.select(F.col("order_country").alias("country_name"),
                          F.col("order_region").alias("region_name"),
                          F.col("region_id").cast("int"))


def resolve_key_left_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cleaned item's customer segment swapped for its surrogate id."""
    clean = clean_items(spark, data_dir)
    segment = lookup_dimension(clean, "customer_segment", "customer_segment_id",
                               "customer_segment_name")
    resolved = resolve_by_name(clean.select("_seq", "customer_segment"), segment,
                               "customer_segment", "customer_segment_name",
                               "customer_segment_id", how="left")
    return resolved.select("_seq", F.col("customer_segment_id").cast("int"))


def geo_bridge_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every city with its state's name."""
    geo = _geography(clean_items(spark, data_dir))
    bridge = geo_bridge(geo["dim_city"], geo["dim_state"])
    return bridge.select(*[F.col(c).cast("int") if c.endswith("_id") else F.col(c)
                           for c in bridge.columns])


def resolve_composite_key_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cleaned item's (city, state) names resolved to the lowest matching city id."""
    clean = clean_items(spark, data_dir)
    geo = _geography(clean)
    bridge = geo_bridge(geo["dim_city"], geo["dim_state"])
    resolved = resolve_composite_key(clean.select("_seq", "order_city", "order_state"), bridge)
    return resolved.select("_seq", F.col("city_id").cast("int"))


def resolve_keys_inner_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cleaned item's four order attributes swapped for their lookup ids."""
    clean = clean_items(spark, data_dir)
    dims = D.build_lookups(clean)
    out = clean.select("_seq", *[src for _, src, _, _ in ORDER_LOOKUPS])
    for table, src, id_col, name_col in ORDER_LOOKUPS:
        out = resolve_by_name(out, dims[table], src, name_col, id_col, "inner")
    return out.select("_seq", *[F.col(i).cast("int") for _, _, i, _ in ORDER_LOOKUPS])


def _model(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    tables, _ = snowflake_full(read_export(spark, data_dir))
    return tables


def geo_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five geography levels stacked as (level, id, name, parent_id)."""
    geo = _geography(clean_items(spark, data_dir))
    names = ["dim_market", "dim_region", "dim_country", "dim_state", "dim_city"]
    out = long_format(
        geo, names,
        level_of=dict(zip(names, ["market", "region", "country", "state", "city"])),
        id_of={"dim_market": "market_id", "dim_region": "region_id",
               "dim_country": "country_id", "dim_state": "state_id", "dim_city": "city_id"},
        name_of={"dim_market": "market_name", "dim_region": "region_name",
                 "dim_country": "country_name", "dim_state": "state_name",
                 "dim_city": "city_name"},
        parent_of={"dim_market": None, "dim_region": "market_id", "dim_country": "region_id",
                   "dim_state": "country_id", "dim_city": "state_id"})
    return out.select("level", F.col("id").cast("int"), "name",
                      F.col("parent_id").cast("int"))


def product_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departments, categories and products stacked as (level, id, name, parent_id, price)."""
    clean = clean_items(spark, data_dir)
    dept = D.build_departments(clean).select(
        F.lit("department").alias("level"), F.col("department_id").alias("id"),
        F.col("department_name").alias("name"), F.lit(None).cast("long").alias("parent_id"),
        F.lit(None).cast("double").alias("price"))
    cat = D.build_categories(clean).select(
        F.lit("category").alias("level"), F.col("category_id").alias("id"),
        F.col("category_name").alias("name"), F.col("department_id").alias("parent_id"),
        F.lit(None).cast("double").alias("price"))
    prod = D.build_products(clean).select(
        F.lit("product").alias("level"), F.col("product_id").alias("id"),
        F.col("product_name").alias("name"), F.col("category_id").alias("parent_id"),
        F.col("product_price").alias("price"))
    return dept.unionByName(cat).unionByName(prod).select(
        "level", F.col("id").cast("long"), "name", F.col("parent_id").cast("long"), "price")


def fact_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per order from its first cleaned item, with five surrogate keys."""
    clean = clean_items(spark, data_dir)
    dims = D.build_lookups(clean)
    dims.update(D.build_geography(clean, dims["dim_market"]))
    return conform_table("fact_order", build_fact_order(clean, dims))


def fact_item_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per cleaned item with its measures and profit ratio."""
    return conform_table("fact_item_order", build_fact_item_order(clean_export(spark, data_dir)))


def snowflake_full_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All 16 tables from one cleaned result, summarised as row count and key sum."""
    return table_summary(_model(spark, data_dir))


def conform_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """The declared column names, positions and types of the 16 written tables."""
    return declared_columns(spark, _model(spark, data_dir))


def load_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of ``fact_order`` a full load writes, for the audit record."""
    fact = fact_order(spark, data_dir)
    return fact.agg(F.count(F.lit(1)).cast("long").alias("rows_loaded")).select(
        F.lit("GLOBAL").alias("load_mode"), "rows_loaded")


def order_places_by_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order's place at all five levels, matched by its whole path.

    The place tables and an order fact keyed to their cities are written to a new warehouse first.
    """
    clean = clean_items(spark, data_dir)
    dims = D.build_lookups(clean)
    geography, places = D.geography_by_path(materialize(D.geo_paths(clean), "geo-paths"), dims["dim_market"])
    warehouse = Warehouse(root=run_folder(spark, "places-by-path"))
    for name in ("dim_market", *geography):
        warehouse.replace(conform_table(name, (dims | geography)[name]), name)
    warehouse.replace(conform_table("fact_order", build_fact_order(clean, dims | geography, places)), "fact_order")
    ids = [F.col(f"{level}_id").cast("int") for level in ("market", "region", "country", "state", "city")]
    return warehouse.read(spark, "fact_order").select("order_id", "city_id").join(places, "city_id").select("order_id", *ids)

"""Dimensions of the supply-chain snowflake, derived from the cleaned items.

* Six lookups (market, payment type, order status, delivery status, shipping mode, customer
  segment) number their distinct cleaned values in code-point order, all in one job.
* The shipping geography is five levels, each identified by its name and its parent's name. The
  distinct five-level paths are computed once, with the first position of each; every level is
  then derived from that small table. A level's rows are its distinct (name, parent name) pairs,
  joined to the parent level **by name**, numbered by first appearance then parent id. A parent
  name shared by several grandparents fans out, exactly as the warehouse has always been built.
* Customers and products keep their first cleaned row; departments and categories are distinct
  on the whole row, so an id with two spellings yields two rows (a key violation the checks
  report).

Ids are ``long`` here; :mod:`flakeline.plans.conform` gives the declared warehouse types.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flakeline.model import LOOKUPS
from flakeline.operators.dedupe import distinct_first_seen, keep_first
from flakeline.operators.joins import hierarchy_level_join, resolve_by_name
from flakeline.operators.numbering import lookup_dimensions, number_by_position
from flakeline.session import materialize

SEQ = "_seq"


def build_lookups(clean: DataFrame) -> dict[str, DataFrame]:
    """The six lookup dimensions, numbered together in one pass over the cleaned items."""
    numbered = materialize(lookup_dimensions(clean, [src for _, src, _, _ in LOOKUPS]),
                           "lookups")
    return {
        table: numbered.where(F.col("source") == src)
        .select(F.col("value_id").alias(id_col), F.col("value_name").alias(name_col))
        for table, src, id_col, name_col in LOOKUPS
    }


def geo_paths(clean: DataFrame) -> DataFrame:
    """Distinct (market, region, country, state, city) paths with their first position."""
    return distinct_first_seen(
        clean, ["market", "order_region", "order_country", "order_state", "order_city"], SEQ)


def pairs_with_first_seen(paths: DataFrame, child: str, parent: str) -> DataFrame:
    """Distinct (child, parent) name pairs with the first position of each pair."""
    return paths.groupBy(child, parent).agg(F.min("first_seq").alias("first_seq"))


def hierarchy_level(paths: DataFrame, child: str, parent: str, parent_dim: DataFrame,
                    parent_name: str, parent_id: str, id_col: str, name_col: str) -> DataFrame:
    """One geography level: (child, parent) pairs matched to the parent by name and numbered."""
    pairs = pairs_with_first_seen(paths, child, parent)
    matched = hierarchy_level_join(pairs, parent_dim, parent, parent_name, parent_id)
    numbered = number_by_position(matched, "first_seq", id_col, tie_break=[parent_id])
    # Each level feeds the next twice; writing it out keeps the plans from nesting level by level.
    return materialize(numbered.select(id_col, F.col(child).alias(name_col), parent_id),
                       f"dim-{name_col}")


def build_geography(clean: DataFrame, dim_market: DataFrame,
                    paths: DataFrame | None = None) -> dict[str, DataFrame]:
    """dim_region, dim_country, dim_state and dim_city below an existing dim_market.

    ``paths`` is the written table of :func:`geo_paths`, if the caller already made it.
    """
    if paths is None:
        paths = materialize(geo_paths(clean), "geo-paths")
    region = hierarchy_level(paths, "order_region", "market", dim_market, "market_name",
                             "market_id", "region_id", "region_name")
    country = hierarchy_level(paths, "order_country", "order_region", region, "region_name",
                              "region_id", "country_id", "country_name")
    state = hierarchy_level(paths, "order_state", "order_country", country, "country_name",
                            "country_id", "state_id", "state_name")
    city = hierarchy_level(paths, "order_city", "order_state", state, "state_name",
                           "state_id", "city_id", "city_name")
    return {"dim_region": region, "dim_country": country, "dim_state": state, "dim_city": city}


def geography_by_path(paths: DataFrame, dim_market: DataFrame) -> tuple[dict[str, DataFrame], DataFrame]:
    """The four levels below ``dim_market``, each place identified by its whole path from the market.

    Equal names under different parents stay different places. Returns the tables and ``paths``
    (see :func:`geo_paths`) with the ids of all five levels.
    """
    placed = paths.join(dim_market.withColumnRenamed("market_name", "market"), "market")
    tables, parent = {}, "market_id"
    for level in ("region", "country", "state", "city"):
        name, id_col = f"order_{level}", f"{level}_id"
        firsts = placed.groupBy(parent, name).agg(F.min("first_seq").alias("first_seq"))
        places = materialize(number_by_position(firsts, "first_seq", id_col)
                             .select(id_col, F.col(name).alias(f"{level}_name"), parent), f"places-{level}")
        tables[f"dim_{level}"] = places
        placed = placed.join(places.withColumnRenamed(f"{level}_name", name), [parent, name])
        parent = id_col
    return tables, materialize(placed, "placed-paths")


def build_customers(clean: DataFrame, dim_segment: DataFrame) -> DataFrame:
    """First cleaned row per customer, with the segment's id (null if the name is unknown)."""
    first = keep_first(clean.select(
        "customer_id", "customer_fname", "customer_lname", "customer_email", "customer_street",
        "customer_zipcode", "latitude", "longitude", "customer_segment", SEQ),
        ["customer_id"], SEQ)
    resolved = resolve_by_name(first, dim_segment, "customer_segment", "customer_segment_name",
                               "customer_segment_id", how="left")
    return resolved.select("customer_id", "customer_fname", "customer_lname", "customer_email",
                           "customer_street", "customer_zipcode", "latitude", "longitude",
                           "customer_segment_id")


def build_products(clean: DataFrame) -> DataFrame:
    """First cleaned row per product; later price changes are ignored."""
    first = keep_first(clean.select("product_card_id", "category_id", "product_name",
                                    "product_price", SEQ), ["product_card_id"], SEQ)
    return first.select(F.col("product_card_id").alias("product_id"), "category_id",
                        "product_name", "product_price")


def build_departments(clean: DataFrame) -> DataFrame:
    return clean.select("department_id", "department_name").distinct()


def build_categories(clean: DataFrame) -> DataFrame:
    return clean.select("category_id", "category_name", "department_id").distinct()


def lookups_and_geography(clean: DataFrame) -> dict[str, DataFrame]:
    """The six lookups and the four geography levels.

    The geography's path table does not depend on the lookups, so it is written while the
    lookups are numbered (Spark runs jobs from several threads at once).
    """
    with ThreadPoolExecutor(max_workers=2) as pool:
        paths = pool.submit(materialize, geo_paths(clean), "geo-paths")
        dims = build_lookups(clean)
        dims.update(build_geography(clean, dims["dim_market"], paths.result()))
    return dims


def build_dimensions(clean: DataFrame, geography: dict[str, DataFrame] | None = None) -> dict[str, DataFrame]:
    """All 14 dimensions (ids still ``long``), keyed by table name.

    ``geography`` holds the lookups and places if they are already built.
    """
    dims = dict(geography or lookups_and_geography(clean))
    dims["dim_department"] = build_departments(clean)
    dims["dim_category"] = build_categories(clean)
    dims["dim_product"] = build_products(clean)
    dims["dim_customer"] = build_customers(clean, dims["dim_customer_segment"])
    return dims

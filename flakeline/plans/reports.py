"""Business reports over the snowflake model.

Every report reads the conformed tables (``dict`` of table name to DataFrame) and joins facts to
the dimensions it needs. Dimension chains (city to market, product to category) are joined among
themselves first, while still small, and only the resulting mapping meets the facts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flakeline.functions.timestamps import days_between, hours_between, ntz_literal
from flakeline.session import materialize


def city_markets(t: dict[str, DataFrame]) -> DataFrame:
    """``city_id`` to ``market_name`` through state, country and region, as a written table."""
    return materialize(t["dim_city"].select("city_id", "state_id")
            .join(t["dim_state"].select("state_id", "country_id"), "state_id")
            .join(t["dim_country"].select("country_id", "region_id"), "country_id")
            .join(t["dim_region"].select("region_id", "market_id"), "region_id")
            .join(t["dim_market"], "market_id")
            .select("city_id", "market_name"), "city-markets")


def monthly_sales_by_market(t: dict[str, DataFrame]) -> DataFrame:
    """Items are first summed per order (partially aggregated), so the join meets one row per
    order and orders are counted without a distinct aggregation."""
    orders = (t["fact_order"].where(F.col("order_date_dateorders").isNotNull())
              .select("order_id", "city_id",
                      F.date_format("order_date_dateorders", "yyyy-MM").alias("month"))
              .join(city_markets(t), "city_id"))
    per_order = t["fact_item_order"].groupBy("order_id").agg(
        F.count(F.lit(1)).alias("items"), F.sum("sales").alias("sales"),
        F.sum("order_item_total").alias("total"), F.sum("benefit_per_order").alias("profit"))
    return per_order.join(orders, "order_id").groupBy("market_name", "month").agg(
        F.sum("items").cast("long").alias("items"),
        F.count(F.lit(1)).cast("long").alias("orders"),
        F.sum("sales").alias("sales"), F.sum("total").alias("total"),
        F.sum("profit").alias("profit"))


def late_delivery_rate_by_mode(t: dict[str, DataFrame]) -> DataFrame:
    per_mode = t["fact_order"].groupBy("shipping_mode_id").agg(
        F.count(F.lit(1)).cast("long").alias("orders"),
        F.sum(F.when(F.col("late_delivery_risk"), 1).otherwise(0)).cast("long")
        .alias("late_orders"))
    return per_mode.join(t["dim_shipping_mode"], "shipping_mode_id").select(
        "shipping_mode_name", "orders", "late_orders",
        (F.col("late_orders") / F.col("orders")).alias("late_rate"))


def category_profit(t: dict[str, DataFrame]) -> DataFrame:
    per_product = t["fact_item_order"].groupBy("product_id").agg(
        F.count(F.lit(1)).alias("items"), F.sum("order_item_total").alias("total"),
        F.sum("benefit_per_order").alias("profit"))
    categories = t["dim_product"].select("product_id", "category_id").join(
        t["dim_category"], "category_id")
    out = per_product.join(categories, "product_id").groupBy(
        "department_id", "category_id", "category_name").agg(
        F.sum("items").cast("long").alias("items"), F.sum("total").alias("total"),
        F.sum("profit").alias("profit"))
    return out.withColumn("margin", F.when(F.col("total") != 0,
                                           F.col("profit") / F.col("total")))


def top_products_by_sales(t: dict[str, DataFrame], k: int = 10) -> DataFrame:
    per_product = t["fact_item_order"].groupBy("product_id").agg(
        F.sum("order_item_total").alias("total_sales"),
        F.count(F.lit(1)).cast("long").alias("items"))
    top = per_product.orderBy(F.col("total_sales").desc(), F.col("product_id").asc()).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("total_sales").desc(), F.col("product_id").asc())).cast("int"))
    names = t["dim_product"].select("product_id", "product_name")
    return ranked.join(names, "product_id", "left").select(
        "rank", "product_id", "product_name", "total_sales", "items")


def order_values(t: dict[str, DataFrame]) -> DataFrame:
    """Orders with an order time and their value (sum of item totals); one row per order."""
    values = t["fact_item_order"].groupBy("order_id").agg(
        F.sum("order_item_total").alias("order_value"))
    return (t["fact_order"].where(F.col("order_date_dateorders").isNotNull())
            .select("order_id", "customer_id", "order_date_dateorders")
            .join(values, "order_id", "left"))


def customer_rfm(t: dict[str, DataFrame]) -> DataFrame:
    orders = order_values(t)
    # The latest order time is one scalar, read back once and used as a literal.
    latest = orders.agg(F.max("order_date_dateorders")).first()[0]
    per_customer = orders.groupBy("customer_id").agg(
        F.max("order_date_dateorders").alias("last_order"),
        F.count(F.lit(1)).cast("long").alias("orders"),
        F.sum("order_value").alias("monetary"))
    now = ntz_literal(latest) if latest is not None else F.lit(None).cast("timestamp_ntz")
    return per_customer.withColumn("recency_days", days_between(F.col("last_order"), now))


def delays(t: dict[str, DataFrame]) -> DataFrame:
    """Orders with both times, their shipping mode name and delay in hours."""
    both = t["fact_order"].where(F.col("order_date_dateorders").isNotNull()
                                 & F.col("shipping_date_dateorders").isNotNull())
    return both.join(t["dim_shipping_mode"], "shipping_mode_id").select(
        "order_id", "shipping_mode_name",
        hours_between(F.col("order_date_dateorders"), F.col("shipping_date_dateorders"))
        .alias("delay_hours"))


def shipping_delay_stats(t: dict[str, DataFrame]) -> DataFrame:
    return delays(t).groupBy("shipping_mode_name").agg(
        F.count(F.lit(1)).cast("long").alias("orders"),
        F.min("delay_hours").alias("min_hours"), F.avg("delay_hours").alias("avg_hours"),
        F.max("delay_hours").alias("max_hours"))


def order_value_running_total(t: dict[str, DataFrame]) -> DataFrame:
    from flakeline.operators.sequence import running_totals

    return running_totals(order_values(t), within=["customer_id"],
                          order_by=["order_date_dateorders", "order_id"], value="order_value",
                          number_col="order_number", total_col="running_value").select(
        "order_id", "customer_id", "order_date_dateorders", "order_value",
        F.col("order_number").cast("int"), "running_value")


def approx_distinct_customers(t: dict[str, DataFrame], rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct customers per market (mergeable, fixed memory)."""
    orders = t["fact_order"].select("customer_id", "city_id").join(city_markets(t), "city_id")
    return orders.groupBy("market_name").agg(
        F.approx_count_distinct("customer_id", rsd).cast("long").alias("customers_est"))


def approx_delivery_delay_quantiles(t: dict[str, DataFrame],
                                    accuracy: int = 10_000) -> DataFrame:
    """Greenwald-Khanna quantile sketches per mode; rank error at most orders / accuracy."""
    q = F.percentile_approx("delay_hours", [0.5, 0.9, 0.99], accuracy)
    out = delays(t).groupBy("shipping_mode_name").agg(
        F.count(F.lit(1)).cast("long").alias("orders"), q.alias("q"))
    return out.select("shipping_mode_name", "orders", F.col("q")[0].alias("p50"),
                      F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


def approx_top_cities(t: dict[str, DataFrame], min_share: float = 0.01) -> DataFrame:
    """Cities with at least ``min_share`` of all orders.

    Per-city counts are a partially aggregated ``groupBy`` (one small row per city and task), so
    the counts are exact at no more cost than a sketch; the threshold is applied to them.
    """
    per_city = t["fact_order"].groupBy("city_id").agg(F.count(F.lit(1)).alias("orders"))
    total = t["fact_order"].count()
    hot = per_city.where(F.col("orders") >= F.lit(min_share * total))
    return hot.join(t["dim_city"].select("city_id", "city_name"), "city_id", "left").select(
        "city_id", "city_name", F.col("orders").cast("long").alias("orders_est"))


def customer_cohorts(tables: dict[str, DataFrame]) -> DataFrame:
    """Activity and spend per cohort (month of the first order) and month since then."""
    placed = F.col("order_date_dateorders")
    orders = tables["fact_order"].where(placed.isNotNull()).select(
        "order_id", "customer_id", F.date_format(placed, "yyyy-MM").alias("month"),
        (F.year(placed) * 12 + F.month(placed)).alias("index"))
    spent = tables["fact_item_order"].groupBy("order_id").agg(F.sum("order_item_total").alias("total"))
    monthly = (orders.join(spent, "order_id", "left").groupBy("customer_id", "month", "index")
               .agg(F.sum("total").alias("total")))
    starts = monthly.groupBy("customer_id").agg(F.min("month").alias("cohort"), F.min("index").alias("start"))
    sizes = starts.groupBy("cohort").agg(F.count("*").alias("cohort_size"))
    active = (monthly.join(starts, "customer_id")
              .groupBy("cohort", (F.col("index") - F.col("start")).cast("int").alias("month_number"))
              .agg(F.count("*").alias("active_customers"), F.sum("total").alias("total")))
    return active.join(sizes, "cohort").select(
        "cohort", "month_number", "cohort_size", "active_customers",
        (F.col("active_customers") / F.col("cohort_size")).alias("retention"), "total")


PLACES = ["market", "order_region", "order_country", "order_state", "order_city"]
PRODUCTS = ["department_id", "category_id"]
CUBE_COLUMNS = ["order_id", *PLACES, *PRODUCTS, "order_item_total", "benefit_per_order", "_seq"]


def sales_cube(clean: DataFrame) -> DataFrame:
    """Orders, items, total and profit at every level of places and of products, each by each.

    An item counts at the place of its order's first row. Columns below a row's level are null; the level
    tells such a subtotal from a group whose own value is missing.

    An order has one place but may have several departments and categories. So its items are first summed
    by category, and one of these sums stands for the order, one for each of its departments. All levels then
    come from one small table with a row for each city and category.
    """
    place = clean.groupBy("order_id").agg(F.min_by(F.struct(*PLACES), "_seq").alias("place")).select("order_id", "place.*")
    sums = [F.sum(F.coalesce(F.col(c), F.lit(0.0))).alias(name) for c, name in (("order_item_total", "total"), ("benefit_per_order", "profit"))]
    parts = clean.groupBy("order_id", *PRODUCTS).agg(F.count("*").alias("items"), *sums).join(place, "order_id")
    # For each product level, whether a part is the first one of its order and product at that level.
    firsts = [(F.row_number().over(Window.partitionBy("order_id", *PRODUCTS[:j]).orderBy(*PRODUCTS)) == 1).cast("long").alias(f"orders{j}")
              for j in range(len(PRODUCTS) + 1)]
    counts = [f"orders{j}" for j in range(len(PRODUCTS) + 1)] + ["items", "total", "profit"]
    cells = parts.select("*", *firsts).groupBy(*PLACES, *PRODUCTS).agg(*[F.sum(c).alias(c) for c in counts])
    levels = [[F.col(c) for c in PLACES[:i] + PRODUCTS[:j]] for i in range(len(PLACES) + 1) for j in range(len(PRODUCTS) + 1)]
    cube = cells.groupingSets(levels, *PLACES, *PRODUCTS).agg(F.grouping_id().alias("missing"), *[F.sum(c).alias(c) for c in counts])
    product_level = len(PRODUCTS) - F.bit_count(F.col("missing").bitwiseAND(F.lit(2 ** len(PRODUCTS) - 1)))
    return cube.select(
        (len(PLACES) - F.bit_count(F.shiftright("missing", len(PRODUCTS)))).alias("place_level"), product_level.alias("product_level"),
        *PLACES, *PRODUCTS, F.get(F.array(*counts[:len(PRODUCTS) + 1]), product_level).alias("orders"), "items", "total", "profit")

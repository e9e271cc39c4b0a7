"""Report jobs over a full build of the snowflake model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flakeline.jobs.common import clean_items, read_export
from flakeline.plans import reports as R
from flakeline.plans.snowflake import report_model


def model(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return report_model(read_export(spark, data_dir))


def monthly_sales_by_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items, orders, sales, net total and profit per market and order month."""
    return R.monthly_sales_by_market(model(spark, data_dir))


def late_delivery_rate_by_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of orders flagged late per shipping mode."""
    return R.late_delivery_rate_by_mode(model(spark, data_dir))


def category_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items, total, profit and margin per department and category."""
    return R.category_profit(model(spark, data_dir))


def top_products_by_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten products with the highest net sales."""
    return R.top_products_by_sales(model(spark, data_dir))


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recency, frequency and monetary value per customer."""
    return R.customer_rfm(model(spark, data_dir))


def shipping_delay_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact minimum, mean and maximum shipping delay in hours per shipping mode."""
    return R.shipping_delay_stats(model(spark, data_dir))


def order_value_running_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's cumulative spend, order by order."""
    return R.order_value_running_total(model(spark, data_dir))


def approx_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct customers per market."""
    return R.approx_distinct_customers(model(spark, data_dir))


def approx_delivery_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of shipping delay per mode."""
    return R.approx_delivery_delay_quantiles(model(spark, data_dir))


def approx_top_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cities receiving at least one percent of all orders."""
    return R.approx_top_cities(model(spark, data_dir))


def customer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many customers of each starting month order again in later months, and what they spend."""
    return R.customer_cohorts(model(spark, data_dir))


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales at every level from the whole business down to one category in one city."""
    return R.sales_cube(clean_items(spark, data_dir, R.CUBE_COLUMNS))

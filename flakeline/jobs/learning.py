"""Jobs that train, save and apply models over the export and the landed batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flakeline.jobs.common import clean_export, read_batches, read_export
from flakeline.jobs.loading import new_targets
from flakeline.operators.dedupe import keep_first
from flakeline.plans import learning as ML
from flakeline.plans import reports as R
from flakeline.plans.clean import clean_orders
from flakeline.plans.snowflake import report_model, snowflake_full

# Minimum share of order baskets for a product set in the example mining job.
EXAMPLE_MIN_SUPPORT = 0.001
FRAUD_STATUS = "Suspected_Fraud"


def product_pair_mining(spark: SparkSession, data_dir: str,
                        min_support: float = EXAMPLE_MIN_SUPPORT) -> DataFrame:
    """Every product set found in at least ``min_support`` of order baskets."""
    tables = report_model(read_export(spark, data_dir))
    return ML.frequent_product_sets(tables["fact_item_order"], min_support)


def customer_kmeans(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Five customer clusters by recency, frequency and monetary value."""
    tables, _ = snowflake_full(read_export(spark, data_dir))
    clusters, model = ML.customer_segments(R.customer_rfm(tables), k=k)
    model.write().overwrite().save(new_targets(spark, "customer-kmeans").warehouse.path("model"))
    return clusters


def late_delivery_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on cleaned history, save the model, score every cleaned landed item."""
    train = ML.order_time_features(clean_export(spark, data_dir))
    folder = new_targets(spark, "late-delivery").warehouse.path("late_delivery")
    fitted = ML.train_classifier(train, "late_delivery_risk", ML.LATE_CATEGORICAL,
                                 ML.LATE_NUMERIC, path=folder)
    landed = ML.order_time_features(clean_orders(read_batches(spark, data_dir)))
    scored = ML.probability(fitted.model, landed, "late_probability")
    return scored.select("_seq", "order_item_id", "late_probability")


def fraud_status_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on each order's first cleaned item, save the model, score landed orders."""
    first = keep_first(clean_export(spark, data_dir), ["order_id"])
    train = ML.order_time_features(first).withColumn(
        "is_fraud", F.col("order_status") == FRAUD_STATUS)
    folder = new_targets(spark, "fraud").warehouse.path("fraud_status")
    fitted = ML.train_classifier(train, "is_fraud", ML.FRAUD_CATEGORICAL, ML.FRAUD_NUMERIC,
                                 path=folder, kind="logistic")
    landed = keep_first(clean_orders(read_batches(spark, data_dir)), ["order_id"])
    scored = ML.probability(fitted.model, ML.order_time_features(landed), "fraud_probability")
    return scored.select("order_id", "fraud_probability")


def demand_forecast(spark: SparkSession, data_dir: str, horizon: int = 8) -> DataFrame:
    """Weekly units per category forecast for the weeks after the history ends."""
    clean = clean_export(spark, data_dir)
    forecast = ML.forecast_weekly_units(ML.weekly_units(clean), horizon=horizon)
    names = clean.groupBy("category_id").agg(F.min("category_name").alias("category_name"))
    return forecast.join(names, "category_id", "left").select(
        "category_id", "category_name", "week_start", "forecast_units")


def category_forecast_backtest(spark: SparkSession, data_dir: str, held_out: int = 8) -> DataFrame:
    """The weekly forecast per category against the last weeks of history, which it does not see."""
    return ML.backtest_forecast(clean_export(spark, data_dir), held_out)

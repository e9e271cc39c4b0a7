"""Jobs that check, profile and explain the data rather than load it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flakeline.functions.measures import with_profit_ratio
from flakeline.functions.timestamps import days_between, parse_export_timestamp
from flakeline.jobs.common import (
    BATCH_TABLE,
    EXPORT_TABLE,
    clean_export,
    clean_items,
    read_audit,
    read_batches,
    read_export,
    table_path,
)
from flakeline.jobs.loading import new_targets, raw_with_position
from flakeline.operators import quality as Q
from flakeline.operators.dedupe import keep_first
from flakeline.operators.history import versions
from flakeline.operators.joins import geo_bridge, resolve_composite_key
from flakeline.operators.numbering import lookup_dimension
from flakeline.operators.profiling import duplicate_report, profile_columns, sample_exact
from flakeline.plans import dimensions as D
from flakeline.plans.clean import clean_orders, rejection_reasons
from flakeline.plans.snowflake import build_model, snowflake_full
from flakeline.session import materialize

# Sample size and seed of the example sampling job.
EXAMPLE_SAMPLE_SIZE = 100
EXAMPLE_SAMPLE_SEED = 7


def _model(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    tables, _ = snowflake_full(read_export(spark, data_dir))
    return tables


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated or null primary-key values in the 16 tables of a full build."""
    return Q.check_primary_keys(_model(spark, data_dir))


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Foreign-key values with no parent row in the 16 tables of a full build."""
    return Q.check_foreign_keys(_model(spark, data_dir))


def check_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values that do not fit their declared type or width in the 16 tables of a full build."""
    # Before conforming: a cast to the declared type would hide the values that do not fit it.
    return Q.check_column_types(build_model(clean_items(spark, data_dir)))


def quarantine_bad_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the export into accepted and rejected rows; rejected rows are written with reasons.

    The quarantine table is written to a new folder; the job returns every row with its reason
    (null when accepted).
    """
    targets = new_targets(spark, "quarantine")
    export = read_export(spark, data_dir)
    # Found on the few columns that the rules read, once; whole rows are only moved for the quarantine table.
    reasons = materialize(rejection_reasons(export).select("_seq", "order_item_id", "reason"), "rejection-reasons")
    rejected = reasons.where(F.col("reason").isNotNull()).select("_seq", "reason")
    with_profit_ratio(export).join(rejected, "_seq").write.mode("overwrite").parquet(targets.warehouse.path("quarantine"))
    return reasons


def profile_columns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row, null and distinct counts of every raw export column, as stored."""
    return profile_columns(spark.read.parquet(table_path(data_dir, EXPORT_TABLE)))


def duplicate_item_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order items sent more than once, with how many distinct versions were sent."""
    raw = raw_with_position(spark, data_dir, EXPORT_TABLE)
    return duplicate_report(raw, "order_item_id").select(
        "order_item_id", "copies", "versions", "first_seq", "last_seq")


def sample_exact_job(spark: SparkSession, data_dir: str, n: int = EXAMPLE_SAMPLE_SIZE,
                     seed: int = EXAMPLE_SAMPLE_SEED) -> DataFrame:
    """An exact-size, seeded sample of export rows."""
    return sample_exact(read_export(spark, data_dir), n, seed)


def geo_path_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders whose name-matched city lies in another country than the order names."""
    clean = clean_items(spark, data_dir)
    market = lookup_dimension(clean, "market", "market_id", "market_name")
    geo = D.build_geography(clean, market)
    first = keep_first(clean.select("order_id", "order_country", "order_city", "order_state",
                                    "_seq"), ["order_id"])
    resolved = resolve_composite_key(first, geo_bridge(geo["dim_city"], geo["dim_state"]))
    country_of_city = (geo["dim_city"].select("city_id", "state_id")
                       .join(geo["dim_state"].select("state_id", "country_id"), "state_id")
                       .join(geo["dim_country"].select("country_id", "country_name"),
                             "country_id")
                       .select("city_id", F.col("country_name").alias("resolved_country")))
    return (resolved.join(country_of_city, "city_id")
            .where(F.col("resolved_country") != F.col("order_country"))
            .select("order_id", "order_country", "resolved_country"))


CUSTOMER_TRACKED = ["customer_street", "customer_zipcode", "customer_city", "customer_state",
                    "customer_country", "customer_segment"]


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer's address and segment versions, dated by order time; written as a table."""
    clean = clean_export(spark, data_dir).where(F.col("order_date_dateorders").isNotNull())
    hist = versions(clean, "customer_id", CUSTOMER_TRACKED, "order_date_dateorders")
    hist = hist.select("customer_id", "version", *CUSTOMER_TRACKED, "valid_from", "valid_to",
                       "is_current")
    targets = new_targets(spark, "customer-history")
    hist.write.mode("overwrite").parquet(targets.warehouse.path("dim_customer_history"))
    return targets.warehouse.read(spark, "dim_customer_history")


def load_history_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attempts, failures, first and last attempt and final state per loaded run."""
    audit = read_audit(spark, data_dir).where(F.col("run_id").isNotNull())
    status = F.upper(F.col("estado"))
    return audit.groupBy("run_id").agg(
        F.count(F.lit(1)).cast("long").alias("attempts"),
        F.sum(F.when(status == "FAILED", 1).otherwise(0)).cast("long").alias("failures"),
        F.min("fecha_ejecucion").alias("first_attempt"),
        F.max("fecha_ejecucion").alias("last_attempt"),
        F.max(status == "SUCCESS").alias("loaded"))


def batch_late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed run: rows, rows ordered before the landing day, and the largest lateness."""
    batches = read_batches(spark, data_dir)
    order_time = parse_export_timestamp(F.col("order_date_dateorders"))
    landing_day = F.to_date(F.col("landed_at")).cast("timestamp_ntz")
    late = order_time < landing_day
    lateness = days_between(order_time, landing_day)
    return batches.groupBy("run_id").agg(
        F.min("landed_at").alias("landed_at"),
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.sum(F.when(late, 1).otherwise(0)).cast("long").alias("late_rows"),
        F.max(F.when(late, lateness)).alias("max_late_days"))


def relanded_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs whose items landed before, in history or in an earlier run."""
    landed = spark.read.parquet(table_path(data_dir, BATCH_TABLE))
    history = spark.read.parquet(table_path(data_dir, EXPORT_TABLE))
    return Q.relanded_runs(landed, history)


def audit_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the audit log says was loaded against what landed, run by run."""
    batches = read_batches(spark, data_dir)
    return Q.audit_reconciliation(batches, clean_orders(batches, per=("run_id",)), read_audit(spark, data_dir))

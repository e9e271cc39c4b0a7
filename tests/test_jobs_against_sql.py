"""Each job against its DuckDB statement over the same tables (sf0.01)."""

from __future__ import annotations

import pytest

from flakeline.jobs import cleaning as C
from flakeline.jobs import duckdb_sql as S
from flakeline.jobs import loading as LD
from flakeline.jobs import modelling as M
from flakeline.jobs import quality as Q
from flakeline.jobs import reports as R
from flakeline.jobs import streams as ST
from tests.conftest import assert_same_rows

CASES = [
    ("read_order_export", C.read_order_export, S.READ_ORDER_EXPORT_SQL),
    ("drop_null_keys", C.drop_null_keys_job, S.DROP_NULL_KEYS_SQL),
    ("dedupe_keep_first", C.dedupe_keep_first_job, S.DEDUPE_KEEP_FIRST_SQL),
    ("profit_ratio", C.profit_ratio_job, S.PROFIT_RATIO_SQL),
    ("filter_outliers", C.filter_outliers_job, S.FILTER_OUTLIERS_SQL),
    ("parse_timestamps", C.parse_timestamps_job, S.PARSE_TIMESTAMPS_SQL),
    ("normalize_text", C.normalize_text_job, S.NORMALIZE_TEXT_SQL),
    ("cast_flags", C.cast_flags_job, S.CAST_FLAGS_SQL),
    ("date_partition_keys", C.date_partition_keys_job, S.DATE_PARTITION_KEYS_SQL),
    ("rebase_timestamps", C.rebase_timestamps_job, S.REBASE_TIMESTAMPS_SQL),
    ("clean_orders", C.clean_orders_job, S.CLEAN_ORDERS_SQL),
    ("quarantine_bad_rows", C.quarantine_bad_rows_job, S.QUARANTINE_BAD_ROWS_SQL),
    ("dim_market", M.dim_market, S.DIM_SQL["dim_market"]),
    ("dim_region", M.dim_region, S.DIM_SQL["dim_region"]),
    ("dim_country", M.dim_country, S.DIM_SQL["dim_country"]),
    ("dim_state", M.dim_state, S.DIM_SQL["dim_state"]),
    ("dim_city", M.dim_city, S.DIM_SQL["dim_city"]),
    ("dim_type", M.dim_type, S.DIM_SQL["dim_type"]),
    ("dim_order_status", M.dim_order_status, S.DIM_SQL["dim_order_status"]),
    ("dim_delivery_status", M.dim_delivery_status, S.DIM_SQL["dim_delivery_status"]),
    ("dim_shipping_mode", M.dim_shipping_mode, S.DIM_SQL["dim_shipping_mode"]),
    ("dim_customer_segment", M.dim_customer_segment, S.DIM_SQL["dim_customer_segment"]),
    ("dim_department", M.dim_department, S.DIM_SQL["dim_department"]),
    ("dim_category", M.dim_category, S.DIM_SQL["dim_category"]),
    ("dim_product", M.dim_product, S.DIM_SQL["dim_product"]),
    ("customer_dimension", M.customer_dimension, S.DIM_SQL["dim_customer"]),
    ("fact_order", M.fact_order, S.DIM_SQL["fact_order"]),
    ("fact_item_order", M.fact_item_order, S.DIM_SQL["fact_item_order"]),
    ("snowflake_full", M.snowflake_full_job, S.SNOWFLAKE_FULL_SQL),
    ("distinct_projection", M.distinct_projection, S.DISTINCT_PROJECTION_SQL),
    ("lookup_dimension", M.lookup_dimension_job, S.LOOKUP_DIMENSION_SQL),
    ("first_seen_keys", M.first_seen_keys_job, S.FIRST_SEEN_KEYS_SQL),
    ("hierarchy_level_join", M.hierarchy_level_join_job, S.HIERARCHY_LEVEL_JOIN_SQL),
    ("resolve_key_left", M.resolve_key_left_job, S.RESOLVE_KEY_LEFT_SQL),
    ("geo_bridge", M.geo_bridge_job, S.GEO_BRIDGE_SQL),
    ("resolve_composite_key", M.resolve_composite_key_job, S.RESOLVE_COMPOSITE_KEY_SQL),
    ("resolve_keys_inner", M.resolve_keys_inner_job, S.RESOLVE_KEYS_INNER_SQL),
    ("geo_hierarchy", M.geo_hierarchy, S.GEO_HIERARCHY_SQL),
    ("product_hierarchy", M.product_hierarchy, S.PRODUCT_HIERARCHY_SQL),
    ("load_row_count", M.load_row_count, S.LOAD_ROW_COUNT_SQL),
    ("run_scoped_keys", C.run_scoped_keys_job, S.RUN_SCOPED_KEYS_SQL),
    ("monthly_sales_by_market", R.monthly_sales_by_market, S.MONTHLY_SALES_BY_MARKET_SQL),
    ("late_delivery_rate_by_mode", R.late_delivery_rate_by_mode,
     S.LATE_DELIVERY_RATE_BY_MODE_SQL),
    ("category_profit", R.category_profit, S.CATEGORY_PROFIT_SQL),
    ("top_products_by_sales", R.top_products_by_sales, S.TOP_PRODUCTS_BY_SALES_SQL),
    ("customer_rfm", R.customer_rfm, S.CUSTOMER_RFM_SQL),
    ("shipping_delay_stats", R.shipping_delay_stats, S.SHIPPING_DELAY_STATS_SQL),
    ("order_value_running_total", R.order_value_running_total,
     S.ORDER_VALUE_RUNNING_TOTAL_SQL),
    ("sales_cube", R.sales_cube, S.SALES_CUBE_SQL),
    ("geo_path_conflicts", Q.geo_path_conflicts, S.GEO_PATH_CONFLICTS_SQL),
    ("check_primary_keys", Q.check_primary_keys, S.CHECK_PRIMARY_KEYS_SQL),
    ("check_foreign_keys", Q.check_foreign_keys, S.CHECK_FOREIGN_KEYS_SQL),
    ("profile_columns", Q.profile_columns_job, S.PROFILE_COLUMNS_SQL),
    ("duplicate_item_report", Q.duplicate_item_report, S.DUPLICATE_ITEM_REPORT_SQL),
    ("load_history_summary", Q.load_history_summary, S.LOAD_HISTORY_SUMMARY_SQL),
    ("batch_late_arrivals", Q.batch_late_arrivals, S.BATCH_LATE_ARRIVALS_SQL),
    ("customer_history", Q.customer_history, S.CUSTOMER_HISTORY_SQL),
    ("stream_late_delivery_by_window", ST.stream_late_delivery_by_window,
     S.STREAM_LATE_DELIVERY_BY_WINDOW_SQL),
    ("stream_sales_by_market_hour", ST.stream_sales_by_market_hour,
     S.STREAM_SALES_BY_MARKET_HOUR_SQL),
    ("audit_reconciliation", Q.audit_reconciliation, S.AUDIT_RECONCILIATION_SQL),
    ("order_places_by_path", M.order_places_by_path, S.ORDER_PLACES_BY_PATH_SQL),
    ("refuse_unreadable_dates", LD.refuse_unreadable_dates, S.UNREADABLE_DATES_SQL),
    ("grow_dimensions_load", LD.grow_dimensions_load, S.GROWN_MEMBERS_SQL),
    ("rebuild_from_bronze", LD.rebuild_from_bronze, S.REBUILD_FROM_BRONZE_SQL),
    ("publish_warehouse", LD.publish_warehouse, S.PUBLISH_WAREHOUSE_SQL),
    ("customer_history_load", LD.customer_history_load, S.CUSTOMER_HISTORY_LOAD_SQL),
    ("incremental_upsert_items", LD.incremental_upsert_items, S.INCREMENTAL_UPSERT_ITEMS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, sf_dir, duck, name, job, sql):
    assert_same_rows(job(spark, sf_dir), duck.sql(sql).fetchall())

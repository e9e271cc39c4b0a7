"""The forecast's backtest, places matched by their whole path, and strict loads."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from flakeline.functions.timestamps import parse_timestamps, unreadable_dates
from flakeline.jobs.common import clean_export
from flakeline.jobs.learning import category_forecast_backtest
from flakeline.jobs.loading import new_targets
from flakeline.operators.quality import check_foreign_keys
from flakeline.plans import dimensions as D
from flakeline.plans.clean import clean_orders
from flakeline.plans.facts import build_fact_order
from flakeline.plans.learning import backtest_forecast, weekly_units
from flakeline.plans.loads import UnreadableDatesError, full_load
from tests.builders import export_rows


def test_backtest_beats_the_usual_weekly_change(spark, sf_dir):
    result = category_forecast_backtest(spark, sf_dir).toPandas()
    assert (result.groupby("category_id").size() == 8).all()
    first = result.week_start.min()
    units = weekly_units(clean_export(spark, sf_dir).where("category_id is not null")).toPandas()
    before = units[units.week_start < first].pivot(index="week_start", columns="category_id", values="units").fillna(0)
    usual = before.diff().abs().mean().sum()
    assert result.groupby("category_id").mean_abs_error.first().sum() <= 1.1 * usual


def test_backtest_of_an_empty_history(spark):
    assert backtest_forecast(clean_orders(export_rows(spark, []))).count() == 0


def test_equal_names_in_two_countries_stay_two_places(spark):
    # Made-up places: both countries have a state Norte with a city Puerto.
    rows = [{"order_id": i, "order_item_id": i, "order_country": country, "order_state": "Norte", "order_city": "Puerto"}
            for i, country in enumerate(["Arda", "Bree", "Arda"], 1)]
    clean = clean_orders(export_rows(spark, rows))
    dims = D.build_lookups(clean)
    tables, places = D.geography_by_path(D.geo_paths(clean), dims["dim_market"])
    by_path = build_fact_order(clean, dims | tables, places)
    assert dict(by_path.select("order_id", "city_id").collect()) == {1: 1, 2: 2, 3: 1}
    by_name = build_fact_order(clean, dims | D.build_geography(clean, dims["dim_market"]))
    assert {r.city_id for r in by_name.collect()} == {1}


def test_dates_fit_a_form_as_a_whole(spark):
    texts = ["1/2/2024 3:04", "1/2/2024 3:04 ", "1/2/2024 3:04\n", "001/2/2024 3:04", "2/30/2024 3:04", "1/2/2024 24:00",
             "1/2/0000 3:04", "1/2/2024 3:04:60", None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "_seq long, t string")
    forms = ["M/d/yyyy H:mm:ss", "M/d/yyyy H:mm"]
    assert [r._seq for r in unreadable_dates(df, ["t"], forms).orderBy("_seq").collect()] == list(range(1, 8))
    assert parse_timestamps(df, ["t"], forms).where(F.col("t").isNotNull()).count() == 1


def test_a_strict_load_with_an_unreadable_date_changes_no_table(spark):
    export = export_rows(spark, [{}, {"order_item_id": 102, "order_date_dateorders": "soon"}])
    targets = new_targets(spark, "strict")
    with pytest.raises(UnreadableDatesError) as refusal:
        full_load(export, export, targets, strict_dates=True)
    assert [tuple(r) for r in refusal.value.values.collect()] == [(1, "order_date_dateorders", "soon")]
    with pytest.raises(Exception, match="(?i)path"):
        targets.warehouse.read(spark, "fact_order").count()


def test_orphans_of_several_foreign_keys_of_one_table(spark):
    orders = spark.createDataFrame([(1, 7, 5), (2, 8, None), (3, 7, 6)], "order_id long, customer_id long, city_id int")
    missing = {"type_id", "order_status_id", "delivery_status_id", "shipping_mode_id"}
    orders = orders.withColumns({c: F.lit(None).cast("int") for c in missing})
    parents = {"dim_customer": spark.createDataFrame([(7,)], "customer_id long"),
               "dim_city": spark.createDataFrame([(5, None)], "city_id int, state_id int")}
    found = check_foreign_keys({**parents, "fact_order": orders}).collect()
    assert {tuple(r) for r in found} == {("fact_order", "customer_id", "8", 1), ("fact_order", "city_id", "6", 1)}

"""Learned models over the snowflake: item sets, customer segments, classifiers and a forecast.

All training and scoring run as Spark ML pipelines on the cluster; nothing is collected to the
driver except model coefficients and one evaluation metric.

* Product sets bought together: parallel FP-growth over per-order baskets.
* Customer clusters: k-means on standardised log recency, frequency and monetary value.
* Late delivery and suspected fraud: gradient-boosted trees on order attributes known before
  shipping, with a held-out area under the ROC curve reported alongside the saved model.
* Weekly demand per category: a linear trend and yearly season over the whole history, fitted with
  aggregates and projected over the following weeks.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import (
    OneHotEncoder,
    SQLTransformer,
    StandardScaler,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.fpm import FPGrowth
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flakeline.session import discard, materialize, run_folder

log = logging.getLogger(__name__)


def frequent_product_sets(items: DataFrame, min_support: float) -> DataFrame:
    """Every product set contained in at least ``ceil(min_support * baskets)`` order baskets."""
    baskets = (items.select("order_id", "product_id").distinct()
               .groupBy("order_id").agg(F.collect_set("product_id").alias("items")))
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=1.0).fit(baskets)
    return model.freqItemsets.select(F.array_sort("items").cast("array<bigint>").alias("items"),
                                     F.col("freq").cast("long"))


def customer_segments(rfm: DataFrame, k: int = 5, seed: int = 17) -> tuple[DataFrame, object]:
    """k-means clusters of customers on standardised log(1 + R), log(1 + F), log(1 + M).

    Fitting reads the customers many times, so they are written first.
    """
    feats = materialize(rfm, "customer-values").select(
        "customer_id", "recency_days", "orders", "monetary",
        F.log1p(F.greatest(F.col("recency_days"), F.lit(0.0))).alias("_r"),
        F.log1p(F.col("orders").cast("double")).alias("_f"),
        F.log1p(F.greatest(F.coalesce(F.col("monetary"), F.lit(0.0)), F.lit(0.0))).alias("_m"))
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=["_r", "_f", "_m"], outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
        KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster"),
    ])
    model = pipeline.fit(feats)
    out = model.transform(feats).select("customer_id", F.col("cluster").cast("int"),
                                        "recency_days", "orders", "monetary")
    return out, model


@dataclass
class Classifier:
    """A fitted pipeline, its held-out area under the ROC curve and where it was saved."""

    model: PipelineModel
    holdout_auc: float
    path: str | None = None


def _features(df: DataFrame, categorical: list[str], numeric: list[str]) -> list:
    # Missing or NaN numbers get a sentinel the trees can split on; the step is part of the
    # saved pipeline, so scoring applies it too.
    filled = ", ".join(f"coalesce(nanvl(CAST({c} AS DOUBLE), -1D), -1D) AS {c}_num"
                       for c in numeric)
    fill = SQLTransformer(statement=f"SELECT *, {filled} FROM __THIS__")
    indexer = StringIndexer(inputCols=categorical, outputCols=[f"{c}_idx" for c in categorical], handleInvalid="keep")
    encoder = OneHotEncoder(inputCols=[f"{c}_idx" for c in categorical],
                            outputCols=[f"{c}_vec" for c in categorical], handleInvalid="keep")
    assembler = VectorAssembler(
        inputCols=[f"{c}_vec" for c in categorical] + [f"{c}_num" for c in numeric],
        outputCol="features", handleInvalid="keep")
    return [fill, indexer, encoder, assembler]


def train_classifier(train: DataFrame, label: str, categorical: list[str], numeric: list[str],
                     path: str | None = None, seed: int = 11, max_iter: int = 40,
                     max_depth: int = 5, kind: str = "trees") -> Classifier:
    """Fit one-hot features and a classifier; report the area under ROC on a 20% holdout.

    ``kind="trees"`` uses gradient-boosted trees; ``kind="logistic"`` a regularised logistic
    regression, steadier when positives are rare. Fitting reads the rows many times, so the columns
    that it needs are written first.
    """
    # Rows without a known label teach nothing and are left out of training and evaluation.
    known = train.select("order_id", F.col(label).cast("double").alias("label"), *categorical, *numeric).where(
        F.col("label").isNotNull() & ~F.isnan("label"))
    data = materialize(known, "training-rows")
    # Items of one order are alike, so an order is wholly in one part.
    part = F.pmod(F.xxhash64("order_id", F.lit(seed)), F.lit(5))
    fit_part, holdout = data.where(part != 0), data.where(part == 0)
    if kind == "trees":
        estimator = GBTClassifier(featuresCol="features", labelCol="label", maxIter=max_iter,
                                  maxDepth=max_depth, seed=seed)
    elif kind == "logistic":
        estimator = LogisticRegression(featuresCol="features", labelCol="label",
                                       maxIter=max_iter * 5, regParam=0.01,
                                       elasticNetParam=0.0, standardization=True)
    else:
        raise ValueError(f"unknown classifier kind {kind!r}")
    stages = _features(data, categorical, numeric) + [estimator]
    path = path or run_folder(data.sparkSession, "classifier")
    Pipeline(stages=stages).fit(fit_part).write().overwrite().save(f"{path}/model")
    # A fitted model can keep its training session, which tasks cannot receive; a loaded one never does.
    model = PipelineModel.load(f"{path}/model")
    auc = BinaryClassificationEvaluator(labelCol="label").evaluate(model.transform(holdout))
    log.info("holdout area under ROC for %s: %.4f", label, auc)
    data.sparkSession.createDataFrame(
        [(label, float(auc))], "label string, holdout_auc double").write.mode(
        "overwrite").json(f"{path}/metrics")
    discard(data)
    return Classifier(model, auc, path)


def probability(model: PipelineModel, rows: DataFrame, out_col: str) -> DataFrame:
    """Score rows: the model's probability of the positive class."""
    scored = model.transform(rows)
    return scored.withColumn(out_col, vector_to_array("probability")[1])


def order_time_features(df: DataFrame, time_col: str = "order_date_dateorders") -> DataFrame:
    return df.withColumns({
        "order_hour": F.hour(time_col).cast("double"),
        "order_weekday": F.dayofweek(time_col).cast("double"),
        "order_month": F.month(time_col).cast("double"),
    })


LATE_CATEGORICAL = ["shipping_mode", "type", "market", "order_region", "customer_segment",
                    "department_name"]
LATE_NUMERIC = ["days_for_shipment_scheduled", "order_item_quantity",
                "order_item_discount_rate", "order_item_product_price", "order_item_total",
                "order_hour", "order_weekday", "order_month"]

FRAUD_CATEGORICAL = ["type", "market", "order_region", "customer_segment", "shipping_mode"]
FRAUD_NUMERIC = ["days_for_shipment_scheduled", "order_item_discount_rate"]


def weekly_units(clean: DataFrame) -> DataFrame:
    """Units sold per category and week (Monday start) from cleaned items with an order time."""
    dated = clean.where(F.col("order_date_dateorders").isNotNull())
    return dated.groupBy(
        "category_id",
        F.date_trunc("week", F.col("order_date_dateorders").cast("timestamp")).cast("date")
        .alias("week_start")).agg(F.coalesce(F.sum("order_item_quantity"), F.lit(0)).cast("double").alias("units"))


def forecast_weekly_units(weekly: DataFrame, horizon: int = 8, through: dt.date | None = None) -> DataFrame:
    """Per-category linear trend and yearly season over the whole history, ``horizon`` weeks ahead.

    Weeks without sales count as zero. The trend is ordinary least squares; the season is the mean
    distance from it in the same week of earlier years. Both are plain aggregations. ``through`` is
    the last week of the history if nothing may have been sold in it.
    """
    first_week, last_week = weekly.agg(F.min("week_start"), F.max("week_start")).first()
    if last_week is None:
        return weekly.sparkSession.createDataFrame(
            [], "category_id bigint, week_start date, forecast_units double")
    last_week = through or last_week
    cats = weekly.select("category_id").distinct()
    grid = cats.select("category_id", F.explode(F.sequence(
        F.lit(first_week), F.lit(last_week), F.expr("INTERVAL 7 DAYS"))).alias("week_start"))
    week_number = (F.datediff("week_start", F.lit(first_week)) / 7).cast("double")
    filled = grid.join(weekly, ["category_id", "week_start"], "left").select(
        "category_id", F.weekofyear("week_start").alias("week"), F.coalesce("units", F.lit(0.0)).alias("y"),
        week_number.alias("x"))
    fit = filled.groupBy("category_id").agg(
        F.coalesce(F.regr_slope("y", "x"), F.lit(0.0)).alias("slope"),
        F.coalesce(F.regr_intercept("y", "x"), F.avg("y")).alias("intercept"))
    trend = F.col("intercept") + F.col("slope") * F.col("x")
    season = filled.join(fit, "category_id").groupBy("category_id", "week").agg(F.avg(F.col("y") - trend).alias("season"))
    steps = F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step")
    ahead = (fit.select("*", steps)
             .withColumn("week_start", F.date_add(F.lit(last_week), F.col("step") * 7))
             .withColumns({"x": week_number, "week": F.weekofyear("week_start")}))
    return ahead.join(season, ["category_id", "week"], "left").select(
        "category_id", "week_start",
        F.greatest(F.lit(0.0), trend + F.coalesce("season", F.lit(0.0))).alias("forecast_units"))


def backtest_forecast(clean: DataFrame, held_out: int = 8) -> DataFrame:
    """Forecast the last ``held_out`` full weeks from the weeks before them, and compare with the sales.

    One row per category sold before and held-out week; ``mean_abs_error`` is the category's own.
    """
    sales = clean.where("category_id is not null and order_date_dateorders is not null")
    last_day = sales.agg(F.max("order_date_dateorders")).first()[0]
    if last_day is None:
        return clean.sparkSession.createDataFrame(
            [], "category_id bigint, week_start date, actual_units bigint, forecast_units double, mean_abs_error double")
    after = last_day.date() + dt.timedelta(days=1)
    open_week = after - dt.timedelta(days=after.weekday())
    first_held_out = open_week - dt.timedelta(weeks=held_out)
    weekly = materialize(weekly_units(sales).where(F.col("week_start") < F.lit(open_week)), "weekly-units")
    forecast = forecast_weekly_units(weekly.where(F.col("week_start") < F.lit(first_held_out)), held_out,
                                     through=first_held_out - dt.timedelta(weeks=1))
    actual = F.coalesce("units", F.lit(0.0))
    error = F.avg(F.abs(actual - F.col("forecast_units"))).over(Window.partitionBy("category_id"))
    return forecast.join(weekly, ["category_id", "week_start"], "left").select(
        "category_id", "week_start", actual.cast("long").alias("actual_units"), "forecast_units",
        error.alias("mean_abs_error"))

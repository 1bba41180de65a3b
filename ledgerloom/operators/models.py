"""Learned scores and forecasts over the clean tables.

* Return risk: a logistic regression (Spark ML, trained distributed) on the
  courier, the store and the order value, evaluated by holdout ROC area.
* Daily sales forecast: a weekday-seasonal level model fitted per store with
  ordinary aggregations; no data leaves the executors.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.sources.snapshots import materialize


def return_risk(shipments: DataFrame, orders: DataFrame, holdout_from: str
                ) -> tuple[DataFrame, float | None]:
    """Score every shipment tied to a known order with a return probability.

    Training rows are finished (delivered or returned) shipments of orders
    created before ``holdout_from``; finished shipments of later orders form
    the holdout.  Returns (scores, holdout ROC area or None if the holdout
    lacks either class).  Fitting, evaluation and scores all read the joined
    rows, so those are written once.
    """
    t = F.lit(holdout_from).cast("timestamp")
    rows = shipments.join(orders.select("store_id", "order_id", "total_minor", "created_at"),
                          ["store_id", "order_id"])
    rows = rows.withColumn("log_value", F.log1p(F.greatest(F.coalesce("total_minor", F.lit(0)), F.lit(0))
                                                .cast("double")))
    finished = F.col("status").isin("delivered", "returned")
    rows = rows.withColumn("label", (F.col("status") == "returned").cast("double"))
    rows = materialize(rows.select("store_id", "shipping_partner", "awb", "status", "created_at", "log_value", "label"), "return-risk")
    train = rows.where(finished & (F.col("created_at") < t))
    hold = rows.where(finished & (F.col("created_at") >= t))

    idx = StringIndexer(inputCols=["store_id", "shipping_partner"], outputCols=["_si", "_pi"],
                        handleInvalid="keep")
    ohe = OneHotEncoder(inputCols=["_si", "_pi"], outputCols=["_sv", "_pv"], handleInvalid="keep")
    vec = VectorAssembler(inputCols=["_sv", "_pv", "log_value"], outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=50)
    model = Pipeline(stages=[idx, ohe, vec, lr]).fit(train)

    def score(df: DataFrame) -> DataFrame:
        return model.transform(df).withColumn("return_score", vector_to_array("probability")[1])

    auc = None
    h = score(hold)
    classes = h.agg(F.countDistinct("label").alias("k")).first()["k"]
    if classes == 2:
        auc = BinaryClassificationEvaluator(rawPredictionCol="return_score", labelCol="label",
                                            metricName="areaUnderROC").evaluate(h)
    scores = score(rows).select("store_id", "shipping_partner", "awb", "return_score")
    return scores, auc


def daily_sales_forecast(daily: DataFrame, horizon_days: int = 28, level_days: int = 28,
                         season_weeks: int = 8) -> DataFrame:
    """Forecast daily sales per store for ``horizon_days`` after the data ends.

    Days with no dashboard row count as zero sales.  The level is the mean of
    the last ``level_days`` days; each weekday gets the ratio of its mean over
    the last ``season_weeks`` weeks to the overall mean of those weeks.  The
    only value brought to the driver is the last business day of the data.
    The daily rows are written once, since every part of the model reads them.
    """
    daily = materialize(daily.select("store_id", "business_day", "sales_minor"), "daily-sales")
    end = daily.agg(F.max("business_day").alias("end")).first()["end"]
    if end is None:
        return daily.sparkSession.createDataFrame(
            [], "store_id string, business_day date, forecast_sales_minor double, "
                "level double, weekday_factor double")
    end_c = F.lit(end)
    d = daily.select("store_id", "business_day", F.col("sales_minor").cast("double").alias("y"))
    cal = d.groupBy("store_id").agg(F.min("business_day").alias("first")).select(
        "store_id", F.explode(F.sequence("first", end_c)).alias("business_day"))
    filled = cal.join(d, ["store_id", "business_day"], "left").fillna(0.0, ["y"])
    age = F.datediff(end_c, "business_day")
    recent = filled.where(age < level_days).groupBy("store_id").agg(F.avg("y").alias("level"))
    season = filled.where(age < season_weeks * 7).withColumn("wd", F.weekday("business_day"))
    wd = season.groupBy("store_id", "wd").agg(F.avg("y").alias("wd_mean"))
    base = season.groupBy("store_id").agg(F.avg("y").alias("base_mean"))
    factors = wd.join(base, "store_id").select(
        "store_id", "wd",
        F.coalesce(F.try_divide("wd_mean", "base_mean"), F.lit(1.0)).alias("weekday_factor"))
    horizon = recent.select("store_id", "level", F.explode(F.sequence(
        F.date_add(end_c, 1), F.date_add(end_c, horizon_days))).alias("business_day"))
    out = horizon.withColumn("wd", F.weekday("business_day")).join(factors, ["store_id", "wd"], "left")
    out = out.withColumn("weekday_factor", F.coalesce("weekday_factor", F.lit(1.0)))
    return out.select("store_id", "business_day",
                      (F.col("level") * F.col("weekday_factor")).alias("forecast_sales_minor"),
                      "level", "weekday_factor")


def backtest_forecast(daily: DataFrame, holdout_days: int = 28) -> DataFrame:
    """Refit on all but the last ``holdout_days`` and compare with actual sales.

    Per store: forecast and actual totals over the held-out days and the
    weighted absolute percentage error.
    """
    daily = materialize(daily.select("store_id", "business_day", "sales_minor"), "daily-sales")
    end = daily.agg(F.max("business_day").alias("end")).first()["end"]
    cut = end - dt.timedelta(days=holdout_days)
    fc = daily_sales_forecast(daily.where(F.col("business_day") <= F.lit(cut)), holdout_days)
    actual = daily.where(F.col("business_day") > F.lit(cut)).select("store_id", "business_day", "sales_minor")
    j = fc.join(actual, ["store_id", "business_day"], "left").fillna(0, ["sales_minor"])
    return (j.withColumn("_abs", F.abs(F.col("forecast_sales_minor") - F.col("sales_minor")))
            .groupBy("store_id").agg(F.sum("forecast_sales_minor").alias("forecast_total"),
                                     F.sum("sales_minor").alias("actual_total"),
                                     F.try_divide(F.sum("_abs"), F.sum("sales_minor").cast("double"))
                                     .alias("wape")))

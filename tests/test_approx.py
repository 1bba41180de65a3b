"""Approximate reports stay within their stated error against brute force."""

import datetime as dt
import math

import numpy as np
from pyspark.sql import functions as F

from ledgerloom.operators import latency, models
from ledgerloom.plans import reports
from ledgerloom.plans.ledger import Ledger


def test_approx_latency_values_occur_and_ranks_are_close(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    lg = Ledger(spark, root)
    lat = latency.latency_events(lg.shop_events, lg.payment_events)
    values = {}
    for r in lat.groupBy("store_id", "topic").agg(F.collect_list("latency_us").alias("v")).collect():
        values[(r["store_id"], r["topic"])] = np.sort(np.array(r["v"], dtype=np.int64)) / 1e6
    exact = {(r["store_id"], r["topic"]): r for r in reports.webhook_ingest_latency(spark, root).collect()}
    for r in reports.approx_ingest_latency(spark, root).collect():
        key = (r["store_id"], r["topic"])
        v = values[key]
        n = len(v)
        assert r["events"] == n == exact[key]["events"]
        assert r["max_s"] == exact[key]["max_s"] and r["over_target"] == exact[key]["over_target"]
        slack = math.ceil(0.01 * n)
        for p, got in ((0.5, r["median_s"]), (0.95, r["p95_s"])):
            ranks = np.nonzero(np.isclose(v, got, rtol=0, atol=1e-9))[0]
            assert len(ranks), (key, p, got)
            target = p * (n - 1)
            assert min(abs(ranks - target)) <= slack, (key, p)


def test_approx_distinct_orders_within_ten_percent(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    lg = Ledger(spark, root)
    tz = lg.t.store_registry.select("store_id", "timezone")
    exact = (lg.shop_events.where("reject_reason IS NULL AND order_id IS NOT NULL").join(tz, "store_id")
             .groupBy("store_id", F.to_date(F.from_utc_timestamp("event_ts", F.col("timezone"))).alias("d"))
             .agg(F.countDistinct("order_id").alias("n")))
    want = {(r["store_id"], r["d"]): r["n"] for r in exact.collect()}
    got = {(r["store_id"], r["business_day"]): r["distinct_orders_est"]
           for r in reports.approx_daily_distinct_orders(spark, root).collect()}
    assert set(got) == set(want)
    for k, n in want.items():
        assert abs(got[k] - n) <= 0.1 * n, (k, got[k], n)


def test_return_risk_scores_every_joined_shipment(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    scores = reports.return_risk_model(spark, root)
    lg = Ledger(spark, root)
    joined = lg.tracked_shipments.join(lg.orders.select("store_id", "order_id"), ["store_id", "order_id"])
    assert scores.count() == joined.count()
    assert scores.where("return_score < 0 OR return_score > 1 OR return_score IS NULL").count() == 0


def test_forecast_covers_each_store_after_the_data(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    fc = reports.daily_sales_forecast(spark, root)
    end = Ledger(spark, root).daily.agg(F.max("business_day")).first()[0]
    stats = fc.groupBy("store_id").agg(F.count(F.lit(1)).alias("n"), F.min("business_day").alias("first"))
    for r in stats.collect():
        assert r["n"] == 28 and r["first"] > end
    assert fc.where("forecast_sales_minor < 0").count() == 0


def _counted(spark, df):
    """`df` with a column that counts how often its rows are computed."""
    times = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            times.add(batch.num_rows)
            yield batch
    return df.coalesce(1).mapInArrow(count, df.schema), times


def test_forecast_computes_its_history_once(spark, frame):
    days = [("st-a", dt.date(2025, 8, 1) + dt.timedelta(days=k), 100 + k) for k in range(60)]
    daily, times = _counted(spark, frame(days, "store_id string, business_day date, sales_minor bigint"))
    assert models.daily_sales_forecast(daily).count() == 28
    assert times.value == len(days)


def test_return_risk_computes_its_shipments_once(spark, frame):
    at = dt.datetime(2025, 10, 1)
    orders = [("st-a", k, 1000 * k, at + dt.timedelta(days=k)) for k in range(60)]
    ships = [("st-a", ("velocity", "itl")[k % 2], f"awb-{k}", k, ("delivered", "returned")[k % 3 == 0]) for k in range(60)]
    shipments, times = _counted(spark, frame(ships, "store_id string, shipping_partner string, awb string, order_id bigint, status string"))
    scores, area = models.return_risk(shipments, frame(orders, "store_id string, order_id bigint, total_minor bigint, created_at timestamp"), "2025-11-01T00:00:00Z")
    assert scores.where("return_score between 0 and 1").count() == 60 and 0 <= area <= 1
    assert times.value == len(ships)

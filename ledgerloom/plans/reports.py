"""Reports over the landed tables: one function per report, ``(spark, root) -> DataFrame``.

Each function builds a lazy plan from the landed tables under ``root`` and
returns it with exactly the report's columns.  Reports that are jobs writing
tables live in ``plans.jobs``; the streaming ones in ``streaming``.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.time import MICROS_PER_HOUR, whole_days_between
from ledgerloom.operators import (
    ads, baskets, books, finance, graph, health, latency, models, orders, payments, profit, reconcile, shipping, webhooks,
)
from ledgerloom.plans.ledger import (
    AS_OF, FIRST_HOURLY_CHECK, PERIOD_START, RISK_HOLDOUT_FROM, Ledger,
)
from ledgerloom.operators.percentiles import exact_percentiles
from ledgerloom.sources.snapshots import materialize
from ledgerloom.sources.tables import ARRIVAL, Tables, read_store_table

SPEND_RANGE = (dt.date(2025, 10, 1), dt.date(2025, 12, 31))


# -- stores ---------------------------------------------------------------------

def store_scoped_read(spark: SparkSession, root: str) -> DataFrame:
    """Deliveries of the first store (smallest store_id) only; the store filter
    is pushed into the Parquet scan."""
    first = (read_store_table(spark, root, "store_registry")
             .agg(F.min("store_id").alias("s")).first()["s"])
    return read_store_table(spark, root, "webhook_deliveries", store_id=first)


# -- webhook intake -------------------------------------------------------------

def webhook_signature_check(spark: SparkSession, root: str) -> DataFrame:
    return Ledger(spark, root).verified.select(
        "store_id", "source", "delivery_id", "topic", "received_at", "signature_ok")


def delivery_dedupe(spark: SparkSession, root: str) -> DataFrame:
    return Ledger(spark, root).deduped.select(
        "store_id", "source", "delivery_id", "topic", "received_at", "body", "signature_ok")


def shop_event_decode(spark: SparkSession, root: str) -> DataFrame:
    return Ledger(spark, root).shop_events.select(*webhooks.SHOP_EVENT_COLUMNS)


def payment_event_decode(spark: SparkSession, root: str) -> DataFrame:
    return Ledger(spark, root).payment_events.select(*webhooks.PAYMENT_EVENT_COLUMNS)


def delivery_reject_report(spark: SparkSession, root: str) -> DataFrame:
    return webhooks.reject_report(Ledger(spark, root).verified)


# -- orders ---------------------------------------------------------------------

def orders_from_webhooks(spark: SparkSession, root: str) -> DataFrame:
    return Ledger(spark, root).webhook_orders.select(*orders.ORDER_COLUMNS)


def current_fulfillments(spark: SparkSession, root: str) -> DataFrame:
    return Ledger(spark, root).fulfillments.select(*orders.FULFILLMENT_COLUMNS)


def orders_paid_marks(spark: SparkSession, root: str) -> DataFrame:
    return Ledger(spark, root).paid_marks


def order_identity_clusters(spark: SparkSession, root: str) -> DataFrame:
    lg = Ledger(spark, root)
    return graph.order_identity_clusters(lg.orders, lg.t.order_id_map)


# -- payments -------------------------------------------------------------------

def payments_from_webhooks(spark: SparkSession, root: str) -> DataFrame:
    return Ledger(spark, root).webhook_payments.select(*payments.PAYMENT_COLUMNS)


def payment_refunds_log(spark: SparkSession, root: str) -> DataFrame:
    return Ledger(spark, root).refunds.select(*payments.REFUND_COLUMNS)


def payment_refunds(spark: SparkSession, root: str) -> DataFrame:
    return Ledger(spark, root).payments_with_refunds.select(
        "store_id", "payment_id", "order_id", "status", "amount_minor", "refunded_minor",
        "refunds", "net_minor")


def settlements_current(spark: SparkSession, root: str) -> DataFrame:
    return Ledger(spark, root).settlements.select(*payments.SETTLEMENT_COLUMNS)


def orphan_refunds(spark: SparkSession, root: str) -> DataFrame:
    lg = Ledger(spark, root)
    return lg.refunds.join(lg.payments.select("store_id", "payment_id"),
                           ["store_id", "payment_id"], "left_anti").select(*payments.REFUND_COLUMNS)


def payment_failure_rates(spark: SparkSession, root: str) -> DataFrame:
    g = Ledger(spark, root).payments.groupBy("store_id", "method").agg(
        F.count(F.lit(1)).alias("attempts"), F.count_if(F.col("status") == "failed").alias("failed"))
    return g.withColumn("failure_rate", F.col("failed") / F.col("attempts"))


def duplicate_captures(spark: SparkSession, root: str) -> DataFrame:
    cap = Ledger(spark, root).payments.where(
        (F.col("status") == "captured") & F.col("order_id").isNotNull())
    g = cap.groupBy("store_id", "order_id").agg(
        F.count(F.lit(1)).alias("captured_payments"),
        F.sum("amount_minor").cast("bigint").alias("captured_minor"),
        F.min("event_ts").alias("first_capture_ts"), F.max("event_ts").alias("last_capture_ts"))
    return g.where(F.col("captured_payments") >= 2)


def settlement_lag(spark: SparkSession, root: str) -> DataFrame:
    s = Ledger(spark, root).settlements
    lag = F.datediff(F.to_date("settled_at"), F.col("capture_date"))
    return s.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("settlements"), F.avg(lag).alias("mean_lag_days"),
        F.max(lag).cast("int").alias("max_lag_days"))


def settlement_fee_rate(spark: SparkSession, root: str) -> DataFrame:
    s = Ledger(spark, root).settlements
    g = s.groupBy("store_id", F.trunc("capture_date", "month").alias("month")).agg(
        F.sum(F.col("amount_minor") + F.col("fee_minor")).cast("bigint").alias("gross_minor"),
        F.sum("fee_minor").cast("bigint").alias("fee_minor"))
    return g.withColumn("fee_rate", F.try_divide(F.col("fee_minor").cast("double"),
                                                 F.col("gross_minor").cast("double")))


def settlement_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    lg = Ledger(spark, root)
    return reconcile.reconcile_settlements(lg.payments, lg.settlements)


# -- ads ------------------------------------------------------------------------

def campaign_spend_range(spark: SparkSession, root: str) -> DataFrame:
    return ads.campaign_spend(Ledger(spark, root).ad_spend, *SPEND_RANGE)


def campaign_daily_trend(spark: SparkSession, root: str) -> DataFrame:
    return ads.campaign_trend(Ledger(spark, root).ad_spend)


def top_campaigns_per_store(spark: SparkSession, root: str) -> DataFrame:
    return ads.top_campaigns(Ledger(spark, root).ad_spend, 5)


def ad_spend_restatements(spark: SparkSession, root: str) -> DataFrame:
    return ads.spend_restatements(Tables(spark, root).ad_pulls)


# -- shipping -------------------------------------------------------------------

def velocity_feed_normalize(spark: SparkSession, root: str) -> DataFrame:
    return Ledger(spark, root).velocity_rows


def itl_feed_normalize(spark: SparkSession, root: str) -> DataFrame:
    return Ledger(spark, root).itl_rows


def shipping_aggregate_metrics(spark: SparkSession, root: str) -> DataFrame:
    return shipping.shipping_metrics(Ledger(spark, root).tracked_shipments)


def shipment_status_history(spark: SparkSession, root: str) -> DataFrame:
    return shipping.status_history(Tables(spark, root).tracking_scans)


def orphan_shipments(spark: SparkSession, root: str) -> DataFrame:
    """Shipments without an order id, or whose order is unknown in its store.

    Shipments with a null order id never enter the join (null keys would all
    hash to one partition); only keyed shipments are anti-joined with orders.
    """
    lg = Ledger(spark, root)
    cols = ("store_id", "shipping_partner", "awb", "order_id", "status")
    s = lg.tracked_shipments
    no_id = s.where(F.col("order_id").isNull()).select(*cols, F.lit("no_order_id").alias("reason"))
    unknown = (s.where(F.col("order_id").isNotNull())
               .join(lg.orders.select("store_id", "order_id"), ["store_id", "order_id"], "left_anti")
               .select(*cols, F.lit("unknown_order").alias("reason")))
    return no_id.unionByName(unknown)


def stuck_shipments(spark: SparkSession, root: str) -> DataFrame:
    t = F.lit(AS_OF).cast("timestamp")
    s = Ledger(spark, root).tracked_shipments
    s = s.where(~F.col("status").isin("delivered", "returned")
                & (F.col("updated_at") < t - F.expr("INTERVAL 7 DAYS")))
    return s.select("store_id", "shipping_partner", "awb", "order_id", "status", "updated_at",
                    whole_days_between(F.col("updated_at"), t).alias("days_since_update"))


def courier_transit_percentiles(spark: SparkSession, root: str) -> DataFrame:
    s = Ledger(spark, root).tracked_shipments.where(
        (F.col("status") == "delivered") & F.col("shipped_at").isNotNull()
        & F.col("delivered_at").isNotNull())
    s = materialize(s.select("store_id", "shipping_partner",
                             (F.unix_micros("delivered_at") - F.unix_micros("shipped_at")).alias("_us")),
                    "transit")
    counts = s.groupBy("store_id", "shipping_partner").agg(F.count(F.lit(1)).alias("delivered"))
    pct = exact_percentiles(s, ["store_id", "shipping_partner"], "_us", [0.5, 0.9],
                            ["p50_hours", "p90_hours"], scale=MICROS_PER_HOUR, bounded_groups=True,
                            materialized=True)
    return counts.join(pct, ["store_id", "shipping_partner"]).select(
        "store_id", "shipping_partner", "delivered", "p50_hours", "p90_hours")


def return_rate_by_value_band(spark: SparkSession, root: str) -> DataFrame:
    lg = Ledger(spark, root)
    s = lg.tracked_shipments.where(F.col("status").isin("delivered", "returned")).join(
        lg.orders.select("store_id", "order_id", "total_minor"), ["store_id", "order_id"])
    t = F.col("total_minor")
    band = (F.when(t.isNull(), "unknown").when(t < 100_000, "low").when(t < 300_000, "mid")
            .otherwise("high"))
    g = s.groupBy("shipping_partner", band.alias("band")).agg(
        F.count(F.lit(1)).alias("finished"), F.count_if(F.col("status") == "returned").alias("returned"))
    return g.withColumn("return_rate", F.col("returned") / F.col("finished"))


def return_risk_model(spark: SparkSession, root: str) -> DataFrame:
    lg = Ledger(spark, root)
    scores, _ = models.return_risk(lg.tracked_shipments, lg.orders, RISK_HOLDOUT_FROM)
    return scores


# -- health ---------------------------------------------------------------------

def integration_outage_intervals(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return health.outage_intervals(t.integration_runs, t.integration_catalog, PERIOD_START, AS_OF)


def integration_uptime_share(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return health.uptime_share(t.integration_runs, t.integration_catalog, FIRST_HOURLY_CHECK, AS_OF)


def store_go_live_check(spark: SparkSession, root: str) -> DataFrame:
    lg = Ledger(spark, root)
    t = lg.t
    reg = t.store_registry.select("store_id")

    def flag(df: DataFrame, name: str) -> DataFrame:
        return df.select("store_id").distinct().withColumn(name, F.lit(True))

    sec = t.webhook_secrets
    flags = [
        flag(sec.where(F.col("source") == "shop"), "shop_secret"),
        flag(sec.where(F.col("source") == "payment"), "payment_secret"),
        flag(webhooks.accepted(lg.shop_events).where(F.col("topic").isin(*webhooks.SHOP_ORDER_TOPICS)), "orders_flowing"),
        flag(webhooks.accepted(lg.payment_events), "payments_flowing"),
        flag(t.ad_pulls, "ad_spend_present"),
        flag(t.velocity_feed, "velocity_present"),
        flag(t.itl_feed, "itl_present"),
    ]
    cat = t.integration_catalog
    needs = (cat.groupBy("store_id").agg(
        F.bool_or(F.col("pipeline") == "velocity").alias("_need_v"),
        F.bool_or(F.col("pipeline") == "itl").alias("_need_i")))
    healthy = (health.pipeline_health(t.integration_runs, cat, AS_OF)
               .groupBy("store_id").agg(F.bool_and("all_healthy").alias("integrations_healthy")))
    out = reg
    for f in flags:
        out = out.join(f, "store_id", "left")
    out = out.join(needs, "store_id", "left").join(healthy, "store_id", "left")
    names = ["shop_secret", "payment_secret", "orders_flowing", "payments_flowing",
             "ad_spend_present", "velocity_present", "itl_present", "integrations_healthy"]
    out = out.fillna(False, names)
    ready = (F.col("shop_secret") & F.col("payment_secret") & F.col("orders_flowing")
             & F.col("payments_flowing") & F.col("ad_spend_present") & F.col("integrations_healthy")
             & (~F.coalesce("_need_v", F.lit(False)) | F.col("velocity_present"))
             & (~F.coalesce("_need_i", F.lit(False)) | F.col("itl_present")))
    return out.select("store_id", *names, ready.alias("ready"))


# -- latency --------------------------------------------------------------------

def webhook_ingest_latency(spark: SparkSession, root: str) -> DataFrame:
    lg = Ledger(spark, root)
    return latency.ingest_latency(latency.latency_events(lg.shop_events, lg.payment_events))


def approx_ingest_latency(spark: SparkSession, root: str) -> DataFrame:
    lg = Ledger(spark, root)
    return latency.approx_ingest_latency(latency.latency_events(lg.shop_events, lg.payment_events))


def approx_daily_distinct_orders(spark: SparkSession, root: str) -> DataFrame:
    lg = Ledger(spark, root)
    return latency.approx_daily_distinct_orders(lg.shop_events, lg.t.store_registry)


# -- finance --------------------------------------------------------------------

def daily_finance_dashboard(spark: SparkSession, root: str, store_id: str | None = None,
                            tables: str | None = None) -> DataFrame:
    """Flagship daily summary; with ``store_id`` every input scan is limited to that store, and with
    ``tables`` it starts from the tables that jobs and streams keep there."""
    return Ledger(spark, root, store_id, tables).daily.select(*finance.DASHBOARD_COLUMNS)


def finance_monthly_rollup(spark: SparkSession, root: str) -> DataFrame:
    return finance.monthly_rollup(Ledger(spark, root).daily)


def store_month_growth(spark: SparkSession, root: str) -> DataFrame:
    return finance.month_growth(Ledger(spark, root).daily)


def net_cash_running_total(spark: SparkSession, root: str) -> DataFrame:
    return finance.running_net_cash(Ledger(spark, root).daily)


def roas_weekly(spark: SparkSession, root: str) -> DataFrame:
    return finance.weekly_roas(Ledger(spark, root).daily)


def store_sales_rank_monthly(spark: SparkSession, root: str) -> DataFrame:
    lg = Ledger(spark, root)
    return finance.sales_rank_by_currency(lg.daily, lg.t.store_registry)


def daily_sales_forecast(spark: SparkSession, root: str) -> DataFrame:
    return models.daily_sales_forecast(Ledger(spark, root).daily)


def order_funnel_daily(spark: SparkSession, root: str) -> DataFrame:
    lg = Ledger(spark, root)
    paid = lg.paid_marks.where(F.col("paid_at").isNotNull()).select("store_id", "order_id").unionByName(
        lg.payments.where(F.col("status") == "captured").select("store_id", "order_id"))
    delivered = lg.tracked_shipments.where(F.col("status") == "delivered")
    return finance.order_funnel(lg.orders, lg.t.store_registry, paid,
                                lg.fulfillments.where(F.col("order_id").isNotNull()), delivered)


def hourly_order_heatmap(spark: SparkSession, root: str) -> DataFrame:
    lg = Ledger(spark, root)
    return finance.order_heatmap(lg.orders, lg.t.store_registry)


def order_value_histogram(spark: SparkSession, root: str) -> DataFrame:
    return finance.value_histogram(Ledger(spark, root).orders)


def cancellation_refund_rates(spark: SparkSession, root: str) -> DataFrame:
    lg = Ledger(spark, root)
    return finance.cancellation_refund_rates(lg.orders, lg.payments, lg.refunds, lg.t.store_registry)


def fulfillment_sla(spark: SparkSession, root: str) -> DataFrame:
    lg = Ledger(spark, root)
    return finance.fulfillment_sla(lg.orders, lg.fulfillments, lg.t.store_registry)


def paid_not_shipped(spark: SparkSession, root: str) -> DataFrame:
    lg = Ledger(spark, root)
    t = F.lit(AS_OF).cast("timestamp")
    first_cap = (lg.payments.where(F.col("status") == "captured")
                 .groupBy("store_id", "order_id").agg(F.min("event_ts").alias("_cap")))
    o = (lg.orders.where(F.col("cancelled_at").isNull()).select("store_id", "order_id")
         .join(lg.paid_marks, ["store_id", "order_id"], "left")
         .join(first_cap, ["store_id", "order_id"], "left")
         .withColumn("paid_at", F.least("paid_at", "_cap")))
    o = o.where(F.col("paid_at").isNotNull() & (F.col("paid_at") <= t - F.expr("INTERVAL 3 DAYS")))
    shipped = (lg.fulfillments.select("store_id", "order_id")
               .unionByName(lg.tracked_shipments.select("store_id", "order_id"))
               .where(F.col("order_id").isNotNull()))
    o = o.join(shipped, ["store_id", "order_id"], "left_anti")
    return o.select("store_id", "order_id", "paid_at",
                    whole_days_between(F.col("paid_at"), t).alias("days_waiting"))


# -- added reports ----------------------------------------------------------------

def courier_cost_per_order(spark: SparkSession, root: str) -> DataFrame:
    """Freight per delivered shipment, per store, courier and month of shipping.

    Shipments are those of the tracking sync with a ship time; the month is
    the first day of the store-zone business day of ``shipped_at``.
    """
    lg = Ledger(spark, root)
    s = finance.with_business_day(lg.tracked_shipments.where(F.col("shipped_at").isNotNull()),
                                  lg.t.store_registry, "shipped_at")
    g = s.groupBy("store_id", "shipping_partner", F.trunc("business_day", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("shipments"), F.count_if(F.col("status") == "delivered").alias("delivered"),
        F.coalesce(F.sum("freight_minor"), F.lit(0)).cast("bigint").alias("freight_minor"))
    return g.withColumn("freight_per_delivered", F.try_divide(F.col("freight_minor").cast("double"),
                                                              F.col("delivered").cast("double")))


# Age buckets of unsettled capture days, in days since capture: label, lowest, highest.
AGING_BUCKETS = (("0-2", 0, 2), ("3-7", 3, 7), ("8-30", 8, 30), ("31+", 31, None))


def settlement_aging(spark: SparkSession, root: str) -> DataFrame:
    """Captured money of days with no settlement yet, by age as of the report instant.

    Unsettled days come from the settlement reconciliation; the age is the
    UTC date of the report instant minus the capture date.
    """
    lg = Ledger(spark, root)
    rec = reconcile.reconcile_settlements(lg.payments, lg.settlements).where(F.col("status") == "unsettled")
    age = F.datediff(F.to_date(F.lit(AS_OF).cast("timestamp")), F.col("capture_date"))
    bucket = F.lit(None).cast("string")
    for label, lo, hi in reversed(AGING_BUCKETS):
        cond = age >= lo if hi is None else age.between(lo, hi)
        bucket = F.when(cond, F.lit(label)).otherwise(bucket)
    return (rec.where(age >= 0).groupBy("store_id", bucket.alias("age_bucket"))
            .agg(F.count(F.lit(1)).alias("days"), F.sum("captured_minor").cast("bigint").alias("captured_minor")))


def refund_latency(spark: SparkSession, root: str) -> DataFrame:
    """Hours from capture to refund, per store and month of the refund.

    Refunds are joined to their captured payment (one row per refund id and
    per payment id, so nothing multiplies); the month is that of the refund's
    store-zone business day.  Median and 90th percentile are exact, by linear
    interpolation, from the distributed percentile operator (groups are
    stores times months, a bounded number).
    """
    lg = Ledger(spark, root)
    cap = lg.payments.where(F.col("status") == "captured").select(
        "store_id", "payment_id", F.col("event_ts").alias("captured_at"))
    r = finance.with_business_day(lg.refunds.join(cap, ["store_id", "payment_id"]),
                                  lg.t.store_registry, "refunded_at")
    r = materialize(r.select("store_id", F.trunc("business_day", "month").alias("month"),
                             (F.unix_micros("refunded_at") - F.unix_micros("captured_at")).alias("_us")),
                    "refund-latency")
    counts = r.groupBy("store_id", "month").agg(F.count(F.lit(1)).alias("refunds"))
    pct = exact_percentiles(r, ["store_id", "month"], "_us", [0.5, 0.9], ["median_hours", "p90_hours"],
                            scale=MICROS_PER_HOUR, bounded_groups=True, materialized=True)
    return counts.join(pct, ["store_id", "month"]).select(
        "store_id", "month", "refunds", "median_hours", "p90_hours")


def store_health_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Daily count of healthy, stale, failing and missing pipelines per store."""
    t = Tables(spark, root)
    return health.health_timeline(t.integration_runs, t.integration_catalog, PERIOD_START, AS_OF)


def campaign_pacing(spark: SparkSession, root: str) -> DataFrame:
    """Each campaign-day's month-to-date spend against the previous month's pace."""
    return ads.campaign_pacing(Ledger(spark, root).ad_spend)


# -- profit -----------------------------------------------------------------------

def order_profit(spark: SparkSession, root: str, tables: str | None = None) -> DataFrame:
    """What each order earned after refunds, cost of goods, gateway fees and freight."""
    return Ledger(spark, root, tables=tables).order_profit.select(*profit.ORDER_PROFIT_COLUMNS)


def product_margins(spark: SparkSession, root: str, tables: str | None = None) -> DataFrame:
    """Units, sales, cost of goods and margin per store and product."""
    return profit.product_margins(Ledger(spark, root, tables=tables).costed_lines)


def profit_and_loss_monthly(spark: SparkSession, root: str, tables: str | None = None) -> DataFrame:
    """Monthly profit and loss per store, after ad spend."""
    lg = Ledger(spark, root, tables=tables)
    return profit.monthly_profit(lg.order_profit, lg.ad_spend)


def products_bought_together(spark: SparkSession, root: str, tables: str | None = None) -> DataFrame:
    """Pairs of products in the same orders, with their lift, for bundles and recommendations."""
    lg = Ledger(spark, root, tables=tables)
    kept = lg.orders.where("cancelled_at is null").select("store_id", "order_id")
    items = profit.current_lines(lg.t.order_lines).where("quantity > 0 and product_id is not null").join(kept, ["store_id", "order_id"], "left_semi")
    return baskets.bought_together(materialize(items.select("store_id", "order_id", "product_id").distinct(), "basket-items"))


def campaign_returns(spark: SparkSession, root: str, tables: str | None = None) -> DataFrame:
    """Return on ad spend per campaign and month, from the purchases that the ad platform credits to it."""
    lg = Ledger(spark, root, tables=tables)
    return ads.campaign_returns(lg.ad_spend, lg.t.ad_result_pulls)


def missed_webhooks(spark: SparkSession, root: str, tables: str | None = None) -> DataFrame:
    """Share of orders and payments that only pulls reported, to spot a broken webhook subscription."""
    lg = Ledger(spark, root, tables=tables)
    return health.missed_webhooks(lg.orders, lg.payments)


# -- month ends ---------------------------------------------------------------------

RESTATED = {"sales_minor": "sales", "captured_minor": "captured", "refunded_minor": "refunded", "ad_spend_minor": "ad_spend",
            "freight_minor": "freight", "net_cash_minor": "net_cash"}


def closed_month_restatements(spark: SparkSession, root: str) -> DataFrame:
    """How input that came after a month was closed changed its figures. Every source is read once for all months."""
    lg = Ledger(spark, root)
    t = lg.t
    arrivals = reduce(DataFrame.union, (getattr(t, source).select(F.col(at).alias("at")) for source, at in ARRIVAL.items()))
    span = arrivals.agg(F.min("at").alias("first"), F.max("at").alias("last")).first()
    if span["first"] is None:
        return spark.createDataFrame([], "store_id string, month date, measure string, closed_minor bigint, current_minor bigint, difference_minor bigint")
    closes = books.closes_between(span["first"].astimezone(dt.timezone.utc), span["last"].astimezone(dt.timezone.utc))
    at = lambda rows, arrived: books.as_of_closes(rows, arrived, closes)
    shop, paid = at(lg.shop_events, "received_at"), at(lg.payment_events, "received_at")
    feeds = shipping.tracking_states(at(lg.velocity_rows.unionByName(lg.itl_rows), "updated_at"), at(t.tracking_scans, "scan_ts"))
    stores = books.as_of_closes(t.store_registry.withColumn("always", F.lit(span["first"])), "always", closes)
    daily = finance.daily_finance_summary(
        stores, orders.sync_orders(orders.order_versions_from_events(shop), at(t.order_pulls, "pulled_at")),
        payments.sync_payments(payments.payment_versions_from_events(paid), at(t.payment_pulls, "pulled_at")), payments.refunds_log(paid),
        ads.sync_ad_spend(at(t.ad_pulls, "pulled_at")), shipping.tracked(shipping.fold_tracking(feeds)))
    monthly = daily.groupBy("store_id", F.trunc("business_day", "month").alias("month")).agg(*(F.sum(c).alias(c) for c in RESTATED))
    return books.restatements(monthly, closes, RESTATED)

"""Daily finance summary per store and business day, and reports built on it.

Every fact (orders, captures, refunds, ad spend, freight) is projected to the
same narrow measure columns and unioned, the store registry (size-checked,
broadcast) supplies each store's time zone, and one aggregation produces the
summary.  That is one shuffle of narrow rows for the whole dashboard, with
partial aggregation before it; the output has one row per store and day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.sizing import broadcast_if_small
from ledgerloom.functions.time import business_day, local_time, month_start

MEASURES = ("orders_created", "orders_cancelled", "orders_kept", "sales_minor", "captured_minor",
            "refunded_minor", "ad_spend_minor", "freight_minor")

DASHBOARD_COLUMNS = ("store_id", "business_day", "orders_created", "orders_cancelled",
                     "sales_minor", "captured_minor", "refunded_minor", "ad_spend_minor",
                     "freight_minor", "net_cash_minor", "aov", "roas")


def _fact(df: DataFrame, ts: Column | None, day: Column | None, **measures: Column) -> DataFrame:
    cols = [F.col("store_id"),
            (ts if ts is not None else F.lit(None).cast("timestamp")).alias("_ts"),
            (day if day is not None else F.lit(None).cast("date")).alias("_day")]
    for m in MEASURES:
        cols.append((measures.get(m, F.lit(0))).cast("bigint").alias(m))
    return df.select(*cols)


def with_business_day(df: DataFrame, registry: DataFrame, ts_col: str, out: str = "business_day") -> DataFrame:
    """Attach the business day of ``ts_col`` in the store's zone."""
    tz = broadcast_if_small(registry.select("store_id", "timezone"))
    return df.join(tz, "store_id").withColumn(out, business_day(F.col(ts_col), F.col("timezone"))).drop(
        "timezone")


def daily_finance_summary(registry: DataFrame, orders: DataFrame, payments: DataFrame,
                          refunds: DataFrame, ad_spend: DataFrame, shipments: DataFrame) -> DataFrame:
    """Per store and business day: orders, cancellations, sales, captures,
    refunds, ad spend, freight, net cash, AOV and ROAS.  Also carries
    ``orders_kept`` (never-cancelled orders created that day), the AOV
    denominator that coarser roll-ups need."""
    kept = F.col("cancelled_at").isNull()
    zero = F.lit(0).cast("bigint")

    def measures(ts, **vals):
        return F.struct(ts.alias("_ts"), F.lit(None).cast("date").alias("_day"),
                        *[(vals.get(m, zero)).cast("bigint").alias(m) for m in MEASURES])

    # Each order yields its creation fact and, if cancelled, its cancellation
    # fact in one pass, so the order fold is computed once.
    order_facts = orders.select("store_id", F.inline(F.array(
        measures(F.col("created_at"), orders_created=F.lit(1), orders_kept=kept.cast("int"),
                 sales_minor=F.when(kept, F.col("total_minor")).otherwise(0)),
        measures(F.col("cancelled_at"), orders_cancelled=F.lit(1)))))
    facts = (
        order_facts
        .unionByName(_fact(payments.where(F.col("status") == "captured"), F.col("event_ts"), None,
                           captured_minor=F.col("amount_minor")))
        .unionByName(_fact(refunds, F.col("refunded_at"), None,
                           refunded_minor=F.col("amount_minor")))
        .unionByName(_fact(ad_spend, None, F.col("spend_date"), ad_spend_minor=F.col("spend_minor")))
        .unionByName(_fact(shipments, F.col("shipped_at"), None,
                           freight_minor=F.coalesce(F.col("freight_minor"), F.lit(0))))
    ).where(F.col("_ts").isNotNull() | F.col("_day").isNotNull())
    tz = broadcast_if_small(registry.select("store_id", "timezone"))
    facts = facts.join(tz, "store_id").withColumn(
        "business_day", F.coalesce(F.col("_day"), business_day(F.col("_ts"), F.col("timezone"))))
    daily = facts.groupBy("store_id", "business_day").agg(
        *[F.coalesce(F.sum(m), F.lit(0)).cast("bigint").alias(m) for m in MEASURES])
    return add_ratios(daily)


def add_ratios(df: DataFrame) -> DataFrame:
    """net cash, AOV and ROAS recomputed from summed measures."""
    return (df.withColumn("net_cash_minor", F.col("captured_minor") - F.col("refunded_minor")
                          - F.col("ad_spend_minor") - F.col("freight_minor"))
            .withColumn("aov", F.try_divide(F.col("sales_minor").cast("double"),
                                            F.col("orders_kept").cast("double")))
            .withColumn("roas", F.try_divide(F.col("sales_minor").cast("double"),
                                             F.col("ad_spend_minor").cast("double"))))


def monthly_rollup(daily: DataFrame) -> DataFrame:
    """Store-month rows, a per-store total and a grand total (grouping sets)."""
    d = daily.withColumn("month", month_start(F.col("business_day")))
    g = d.rollup("store_id", "month").agg(
        *[F.sum(m).cast("bigint").alias(m) for m in MEASURES], F.grouping_id().alias("_gid"))
    level = F.when(F.col("_gid") == 0, "store_month").when(F.col("_gid") == 1, "store").otherwise("all")
    return add_ratios(g.withColumn("level", level)).select(
        "level", "store_id", "month", *[c for c in DASHBOARD_COLUMNS[2:]])


def month_growth(daily: DataFrame) -> DataFrame:
    m = (daily.groupBy("store_id", month_start(F.col("business_day")).alias("month"))
         .agg(F.sum("sales_minor").cast("bigint").alias("sales_minor")))
    prev = m.select("store_id", F.add_months("month", 1).alias("month"),
                    F.col("sales_minor").alias("prev_sales_minor"))
    j = m.join(prev, ["store_id", "month"], "left")
    growth = F.try_divide((F.col("sales_minor") - F.col("prev_sales_minor")).cast("double"),
                          F.col("prev_sales_minor").cast("double"))
    return j.select("store_id", "month", "sales_minor", "prev_sales_minor", growth.alias("growth"))


def running_net_cash(daily: DataFrame) -> DataFrame:
    """Cumulative net cash per store; the window holds one store's days only."""
    w = (Window.partitionBy("store_id").orderBy("business_day")
         .rowsBetween(Window.unboundedPreceding, 0))
    return daily.select("store_id", "business_day", "net_cash_minor",
                        F.sum("net_cash_minor").over(w).cast("bigint").alias("cumulative_net_cash_minor"))


def weekly_roas(daily: DataFrame) -> DataFrame:
    g = daily.groupBy("store_id", F.date_trunc("week", "business_day").cast("date").alias("week_start")).agg(
        F.sum("sales_minor").cast("bigint").alias("sales_minor"),
        F.sum("ad_spend_minor").cast("bigint").alias("ad_spend_minor"))
    return g.withColumn("roas", F.try_divide(F.col("sales_minor").cast("double"),
                                             F.col("ad_spend_minor").cast("double")))


def sales_rank_by_currency(daily: DataFrame, registry: DataFrame) -> DataFrame:
    """Monthly sales rank among stores of the same currency."""
    m = (daily.groupBy("store_id", month_start(F.col("business_day")).alias("month"))
         .agg(F.sum("sales_minor").cast("bigint").alias("sales_minor")))
    m = m.join(broadcast_if_small(registry.select("store_id", "currency")), "store_id")
    w = Window.partitionBy("currency", "month")
    return m.select("currency", "month", "store_id", "sales_minor",
                    F.rank().over(w.orderBy(F.desc("sales_minor"))).cast("int").alias("sales_rank"),
                    F.try_divide(F.col("sales_minor").cast("double"),
                                 F.sum("sales_minor").over(w).cast("double")).alias("share"))


def order_funnel(orders: DataFrame, registry: DataFrame, paid_orders: DataFrame,
                 fulfilled_orders: DataFrame, delivered_orders: DataFrame) -> DataFrame:
    """Created, paid, fulfilled, delivered, cancelled per store and creation day.

    The three flag inputs are (store_id, order_id) frames; each is reduced to
    distinct keys before its left join so an order counts at most once.
    """
    o = orders.select("store_id", "order_id", "created_at", "cancelled_at")
    for name, flags in (("_paid", paid_orders), ("_ful", fulfilled_orders), ("_del", delivered_orders)):
        o = o.join(flags.select("store_id", "order_id").distinct().withColumn(name, F.lit(True)),
                   ["store_id", "order_id"], "left")
    o = with_business_day(o.where(F.col("created_at").isNotNull()), registry, "created_at")
    return o.groupBy("store_id", "business_day").agg(
        F.count(F.lit(1)).alias("created"), F.count("_paid").alias("paid"),
        F.count("_ful").alias("fulfilled"), F.count("_del").alias("delivered"),
        F.count("cancelled_at").alias("cancelled"))


def order_heatmap(orders: DataFrame, registry: DataFrame) -> DataFrame:
    tz = broadcast_if_small(registry.select("store_id", "timezone"))
    o = orders.where(F.col("created_at").isNotNull()).join(tz, "store_id")
    local = local_time(F.col("created_at"), F.col("timezone"))
    return o.groupBy("store_id", (F.weekday(local) + 1).alias("weekday"),
                     F.hour(local).alias("hour")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.coalesce(F.sum(F.when(F.col("cancelled_at").isNull(), F.col("total_minor"))), F.lit(0))
        .cast("bigint").alias("sales_minor"))


def value_histogram(orders: DataFrame, width: int = 50_000) -> DataFrame:
    """Kept orders by value; orders without a total have a bucket of their own, with a null start."""
    o = orders.where(F.col("cancelled_at").isNull())
    bucket = (F.floor(F.col("total_minor") / F.lit(width)) * F.lit(width)).cast("bigint")
    return o.groupBy("store_id", bucket.alias("bucket_start_minor")).agg(
        F.count(F.lit(1)).alias("orders"), F.coalesce(F.sum("total_minor"), F.lit(0)).cast("bigint").alias("sales_minor"))


def cancellation_refund_rates(orders: DataFrame, payments: DataFrame, refunds: DataFrame,
                              registry: DataFrame) -> DataFrame:
    z = F.lit(0).cast("bigint")
    facts = (orders.select("store_id", F.col("created_at").alias("_ts"), F.lit(1).cast("bigint").alias("oc"),
                           F.col("cancelled_at").isNotNull().cast("bigint").alias("ox"),
                           z.alias("cap"), z.alias("ref"))
             .unionByName(payments.where(F.col("status") == "captured").select(
                 "store_id", F.col("event_ts").alias("_ts"), z.alias("oc"), z.alias("ox"),
                 F.col("amount_minor").alias("cap"), z.alias("ref")))
             .unionByName(refunds.select("store_id", F.col("refunded_at").alias("_ts"), z.alias("oc"),
                                         z.alias("ox"), z.alias("cap"), F.col("amount_minor").alias("ref"))))
    facts = with_business_day(facts.where(F.col("_ts").isNotNull()), registry, "_ts", "_day")
    g = facts.groupBy("store_id", month_start(F.col("_day")).alias("month")).agg(
        F.sum("oc").alias("orders_created"), F.sum("ox").alias("orders_cancelled"),
        F.coalesce(F.sum("cap"), z).alias("captured_minor"),
        F.coalesce(F.sum("ref"), z).alias("refunded_minor"))
    return g.select("store_id", "month", "orders_created", "orders_cancelled",
                    F.try_divide(F.col("orders_cancelled").cast("double"),
                                 F.col("orders_created").cast("double")).alias("cancel_rate"),
                    "captured_minor", "refunded_minor",
                    F.try_divide(F.col("refunded_minor").cast("double"),
                                 F.col("captured_minor").cast("double")).alias("refund_rate"))


def fulfillment_sla(orders: DataFrame, fulfillments: DataFrame, registry: DataFrame,
                    hours: int = 48) -> DataFrame:
    first = (fulfillments.where(F.col("order_id").isNotNull())
             .groupBy("store_id", "order_id").agg(F.min("created_at").alias("fulfilled_at")))
    o = orders.where(F.col("created_at").isNotNull()).join(first, ["store_id", "order_id"])
    o = with_business_day(o, registry, "created_at")
    within = (F.unix_micros("fulfilled_at") - F.unix_micros("created_at")) <= F.lit(hours * 3_600_000_000)
    g = o.groupBy("store_id", month_start(F.col("business_day")).alias("month")).agg(
        F.count(F.lit(1)).alias("fulfilled"), F.count_if(within).alias("within_48h"))
    return g.withColumn("sla_share", F.col("within_48h") / F.col("fulfilled"))

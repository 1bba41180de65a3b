"""Money reconciliation: orders against payments, captures against settlements.

Both sides are reduced to one row per key before the full outer join, so no
amount is ever multiplied by a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def reconcile_orders(orders: DataFrame, payments_with_refunds: DataFrame) -> DataFrame:
    """Classify every order and every orphan captured payment.

    expected is 0 for a cancelled order, else its total; net is captured
    minus refunded.  First match: orphan_payment, matched, refund_due,
    unpaid, underpaid, overpaid.
    """
    cap = (payments_with_refunds.where(F.col("status") == "captured")
           .groupBy("store_id", "order_id")
           .agg(F.sum("amount_minor").alias("captured_minor"),
                F.sum("refunded_minor").alias("refunded_minor")))
    o = orders.select("store_id", "order_id",
                      F.when(F.col("cancelled_at").isNotNull(), F.lit(0).cast("bigint"))
                      .otherwise(F.col("total_minor")).alias("expected_minor"),
                      F.col("cancelled_at").isNotNull().alias("_cancelled"),
                      F.lit(True).alias("_has_order"))
    j = o.join(cap, ["store_id", "order_id"], "full_outer")
    captured = F.coalesce(F.col("captured_minor"), F.lit(0)).cast("bigint")
    refunded = F.coalesce(F.col("refunded_minor"), F.lit(0)).cast("bigint")
    j = (j.withColumn("captured_minor", captured).withColumn("refunded_minor", refunded)
         .withColumn("net_minor", captured - refunded))
    has_order = F.col("_has_order").isNotNull()
    status = (F.when(~has_order, "orphan_payment")
              .when(F.col("net_minor") == F.col("expected_minor"), "matched")
              .when(F.col("_cancelled"), "refund_due")
              .when(F.col("captured_minor") == 0, "unpaid")
              .when(F.col("net_minor") < F.col("expected_minor"), "underpaid")
              .otherwise("overpaid"))
    return j.select("store_id", "order_id", "expected_minor", "captured_minor", "refunded_minor",
                    "net_minor", (F.col("net_minor") - F.col("expected_minor")).alias("difference_minor"),
                    status.alias("status"))


def reconcile_settlements(payments: DataFrame, settlements: DataFrame) -> DataFrame:
    """Per store and UTC capture date: captured total against settled plus fees."""
    cap = (payments.where(F.col("status") == "captured")
           .groupBy("store_id", F.to_date("event_ts").alias("capture_date"))
           .agg(F.sum("amount_minor").alias("captured_minor")))
    st = (settlements.groupBy("store_id", "capture_date")
          .agg(F.sum("amount_minor").alias("settled_minor"), F.sum("fee_minor").alias("fee_minor"),
               F.count(F.lit(1)).alias("settlements")))
    j = cap.join(st, ["store_id", "capture_date"], "full_outer")
    has_cap = F.col("captured_minor").isNotNull()
    has_set = F.col("settlements").isNotNull()
    c = F.coalesce(F.col("captured_minor"), F.lit(0)).cast("bigint")
    s = F.coalesce(F.col("settled_minor"), F.lit(0)).cast("bigint")
    f = F.coalesce(F.col("fee_minor"), F.lit(0)).cast("bigint")
    diff = s + f - c
    status = (F.when(~has_set, "unsettled").when(~has_cap, "orphan_settlement")
              .when(diff == 0, "matched").when(diff < 0, "short").otherwise("over"))
    return j.select("store_id", "capture_date", c.alias("captured_minor"), s.alias("settled_minor"),
                    f.alias("fee_minor"),
                    F.coalesce(F.col("settlements"), F.lit(0)).cast("bigint").alias("settlements"),
                    diff.alias("difference_minor"), status.alias("status"))

"""Payments, refunds and settlements from gateway webhooks and pulls.

Rule: for one payment id a capture beats a failure whatever the times; ties
go to the greatest (event_ts, source_rank, version_id).  The fold orders
versions by (is_captured, event_ts, source_rank, version_id) so a single
``max_by`` applies the whole rule and stays associative.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.orders import PULL_RANK, WEBHOOK_RANK
from ledgerloom.operators.webhooks import PAYMENT_ATTEMPT_TOPICS, accepted

PAYMENT_COLUMNS = ("store_id", "payment_id", "order_id", "status", "amount_minor",
                   "fee_minor", "method", "event_ts")
PAYMENT_VERSION_COLUMNS = PAYMENT_COLUMNS + ("source_rank", "version_id", "by_webhook")


def payment_versions_from_events(payment_events: DataFrame) -> DataFrame:
    ev = accepted(payment_events, *PAYMENT_ATTEMPT_TOPICS)
    status = F.when(F.col("topic") == "payment.captured", "captured").otherwise("failed")
    return ev.select("store_id", "payment_id", "order_id", status.alias("status"),
                     "amount_minor", "fee_minor", "method", "event_ts",
                     F.lit(WEBHOOK_RANK).alias("source_rank"),
                     F.col("delivery_id").alias("version_id"), F.lit(True).alias("by_webhook"))


def payment_versions_from_pulls(pulls: DataFrame) -> DataFrame:
    """Pulled payments with status captured or failed; others are ignored."""
    return (pulls.where(F.col("status").isin("captured", "failed"))
            .select("store_id", "payment_id", "order_id", "status", "amount_minor",
                    "fee_minor", "method", F.col("created_at").alias("event_ts"),
                    F.lit(PULL_RANK).alias("source_rank"),
                    F.col("pull_id").alias("version_id"), F.lit(False).alias("by_webhook")))


def fold_payments(versions: DataFrame) -> DataFrame:
    """One row per (store_id, payment_id) under the capture-beats-failure rule."""
    key = F.struct((F.col("status") == "captured").alias("c"), "event_ts", "source_rank",
                   "version_id")
    chosen = PAYMENT_VERSION_COLUMNS[2:-1]
    return (versions.groupBy("store_id", "payment_id")
            .agg(F.max_by(F.struct(*chosen), key).alias("w"), F.bool_or("by_webhook").alias("by_webhook"))
            .select("store_id", "payment_id", *[F.col(f"w.{c}").alias(c) for c in chosen], "by_webhook"))


def current_payments(payment_events: DataFrame) -> DataFrame:
    return fold_payments(payment_versions_from_events(payment_events))


def sync_payments(payment_versions: DataFrame, pulls: DataFrame) -> DataFrame:
    return fold_payments(payment_versions.select(*PAYMENT_VERSION_COLUMNS)
                         .unionByName(payment_versions_from_pulls(pulls)))


REFUND_COLUMNS = ("store_id", "refund_id", "payment_id", "order_id", "amount_minor",
                  "refunded_at")


def refund_versions(payment_events: DataFrame) -> DataFrame:
    return accepted(payment_events, "refund.created").select(
        "store_id", "refund_id", "payment_id", "order_id", "amount_minor",
        F.col("event_ts").alias("refunded_at"), F.col("delivery_id").alias("version_id"))


def fold_refunds(versions: DataFrame) -> DataFrame:
    """One row per (store_id, refund_id): a refund sent again counts once."""
    win = F.max_by(F.struct("payment_id", "order_id", "amount_minor", "refunded_at", "version_id"),
                   F.struct("refunded_at", "version_id"))
    return (versions.groupBy("store_id", "refund_id").agg(win.alias("w"))
            .select("store_id", "refund_id", "w.payment_id", "w.order_id", "w.amount_minor",
                    "w.refunded_at", "w.version_id"))


def refunds_log(payment_events: DataFrame) -> DataFrame:
    return fold_refunds(refund_versions(payment_events))


def apply_refunds(payments: DataFrame, refunds: DataFrame) -> DataFrame:
    """Add refunded_minor, refunds and net_minor to every payment.

    Refunds are summed per payment before the join so the payment side is
    never multiplied; refunds of unknown payments do not appear.
    """
    per_payment = (refunds.groupBy("store_id", "payment_id")
                   .agg(F.sum("amount_minor").alias("refunded_minor"),
                        F.count(F.lit(1)).alias("refunds")))
    j = payments.join(per_payment, ["store_id", "payment_id"], "left")
    refunded = F.coalesce(F.col("refunded_minor"), F.lit(0)).cast("bigint")
    captured = F.when(F.col("status") == "captured", F.col("amount_minor")).otherwise(F.lit(0))
    return (j.withColumn("refunded_minor", refunded)
            .withColumn("refunds", F.coalesce(F.col("refunds"), F.lit(0)).cast("bigint"))
            .withColumn("net_minor", (captured - F.col("refunded_minor")).cast("bigint")))


SETTLEMENT_COLUMNS = ("store_id", "settlement_id", "amount_minor", "fee_minor", "capture_date",
                      "settled_at")


def settlement_versions(payment_events: DataFrame) -> DataFrame:
    return accepted(payment_events, "settlement.processed").select(
        "store_id", "settlement_id", "amount_minor", "fee_minor", "capture_date",
        F.col("event_ts").alias("settled_at"), F.col("delivery_id").alias("version_id"))


def fold_settlements(versions: DataFrame) -> DataFrame:
    win = F.max_by(F.struct("amount_minor", "fee_minor", "capture_date", "settled_at",
                            "version_id"), F.struct("settled_at", "version_id"))
    return (versions.groupBy("store_id", "settlement_id").agg(win.alias("w"))
            .select("store_id", "settlement_id", "w.amount_minor", "w.fee_minor",
                    "w.capture_date", "w.settled_at", "w.version_id"))


def current_settlements(payment_events: DataFrame) -> DataFrame:
    return fold_settlements(settlement_versions(payment_events))

"""Orders and fulfillments: fold events and pulls into current rows.

Every fold here is a commutative, idempotent aggregate (``max_by`` over a
total order, ``min``, ``max``), so the result is the same for any arrival
order, any split into batches and any replay.  A folded row keeps its
winning version key (``source_rank``, ``version_id``) so it can itself be
folded again with newer versions; that is what lets the streaming job and
incremental upserts reuse these functions.

All folds group by (store_id, order_id) or finer, never by store alone, so a
store that holds a large share of the orders is still spread evenly; partial
aggregation runs before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.webhooks import SHOP_FULFILLMENT_TOPICS, SHOP_ORDER_TOPICS, accepted

WEBHOOK_RANK, PULL_RANK = 0, 1

ORDER_COLUMNS = ("store_id", "order_id", "platform_order_id", "created_at", "updated_at",
                 "cancelled_at", "total_minor", "currency")
#: ``by_webhook`` tells whether any webhook built the row; pulls alone leave it false.
ORDER_VERSION_COLUMNS = ORDER_COLUMNS + ("source_rank", "version_id", "by_webhook")


def order_versions_from_events(shop_events: DataFrame) -> DataFrame:
    """Accepted order events as versions: time event_ts, rank 0, id delivery_id."""
    ev = accepted(shop_events, *SHOP_ORDER_TOPICS)
    return ev.select(
        "store_id", "order_id", "platform_order_id", "created_at",
        F.col("event_ts").alias("updated_at"), "cancelled_at", "total_minor", "currency",
        F.lit(WEBHOOK_RANK).alias("source_rank"), F.col("delivery_id").alias("version_id"),
        F.lit(True).alias("by_webhook"))


def order_versions_from_pulls(pulls: DataFrame) -> DataFrame:
    """Pulled snapshots as versions: time updated_at, rank 1, id pull_id."""
    return pulls.select(
        "store_id", "order_id", "platform_order_id", "created_at", "updated_at",
        "cancelled_at", "total_minor", "currency",
        F.lit(PULL_RANK).alias("source_rank"), F.col("pull_id").alias("version_id"),
        F.lit(False).alias("by_webhook"))


def fold_orders(versions: DataFrame) -> DataFrame:
    """One row per (store_id, order_id) from any mix of versions or folded rows.

    The greatest (updated_at, source_rank, version_id) gives total, currency
    and updated_at; created_at and cancelled_at are the earliest non-null
    values (a cancellation is permanent); platform_order_id the greatest.
    """
    order_key = F.struct("updated_at", "source_rank", "version_id")
    win = F.max_by(F.struct("total_minor", "currency", "updated_at", "source_rank", "version_id"),
                   order_key)
    return (versions.groupBy("store_id", "order_id")
            .agg(win.alias("w"), F.min("created_at").alias("created_at"),
                 F.min("cancelled_at").alias("cancelled_at"),
                 F.max("platform_order_id").alias("platform_order_id"),
                 F.bool_or("by_webhook").alias("by_webhook"))
            .select("store_id", "order_id", "platform_order_id", "created_at",
                    F.col("w.updated_at").alias("updated_at"), "cancelled_at",
                    F.col("w.total_minor").alias("total_minor"),
                    F.col("w.currency").alias("currency"),
                    F.col("w.source_rank").alias("source_rank"),
                    F.col("w.version_id").alias("version_id"), "by_webhook"))


def current_orders(shop_events: DataFrame) -> DataFrame:
    """Orders table from webhooks alone (with version columns)."""
    return fold_orders(order_versions_from_events(shop_events))


def sync_orders(order_versions: DataFrame, pulls: DataFrame) -> DataFrame:
    """Upsert pulled snapshots into orders; an older pull never wins."""
    return fold_orders(order_versions.select(*ORDER_VERSION_COLUMNS)
                       .unionByName(order_versions_from_pulls(pulls)))


FULFILLMENT_COLUMNS = ("store_id", "fulfillment_id", "order_id", "fulfillment_status",
                       "tracking_company", "tracking_number", "created_at", "updated_at")


def fulfillment_versions(shop_events: DataFrame) -> DataFrame:
    ev = accepted(shop_events, *SHOP_FULFILLMENT_TOPICS)
    return ev.select("store_id", "fulfillment_id", "order_id", "fulfillment_status",
                     "tracking_company", "tracking_number", "created_at",
                     F.col("event_ts").alias("updated_at"),
                     F.col("delivery_id").alias("version_id"))


def fold_fulfillments(versions: DataFrame) -> DataFrame:
    """Latest state per (store_id, fulfillment_id) by (updated_at, version_id)."""
    win = F.max_by(F.struct("order_id", "fulfillment_status", "tracking_company",
                            "tracking_number", "updated_at", "version_id"),
                   F.struct("updated_at", "version_id"))
    return (versions.groupBy("store_id", "fulfillment_id")
            .agg(win.alias("w"), F.min("created_at").alias("created_at"))
            .select("store_id", "fulfillment_id", "w.order_id", "w.fulfillment_status",
                    "w.tracking_company", "w.tracking_number", "created_at",
                    "w.updated_at", "w.version_id"))


def current_fulfillments(shop_events: DataFrame) -> DataFrame:
    return fold_fulfillments(fulfillment_versions(shop_events))


def backfill_order_ids(orders: DataFrame, id_map: DataFrame) -> DataFrame:
    """Fill a null platform_order_id when the id map has exactly one candidate.

    ``backfill_status`` is 'present', 'filled', 'ambiguous' or 'unmatched'.
    The map is reduced to one row per order before the join, so repeated map
    rows count once and the order side is never multiplied.
    """
    cands = (id_map.select("store_id", "order_id", "platform_order_id").distinct()
             .groupBy("store_id", "order_id")
             .agg(F.count(F.lit(1)).alias("_n"), F.max("platform_order_id").alias("_only")))
    j = orders.join(cands, ["store_id", "order_id"], "left")
    present = F.col("platform_order_id").isNotNull()
    n = F.coalesce(F.col("_n"), F.lit(0))
    status = (F.when(present, "present").when(n == 1, "filled")
              .when(n >= 2, "ambiguous").otherwise("unmatched"))
    pid = F.when(present, F.col("platform_order_id")).when(n == 1, F.col("_only"))
    return j.withColumn("backfill_status", status).withColumn("platform_order_id", pid).drop(
        "_n", "_only")


def mark_orders_paid(orders: DataFrame, payment_events: DataFrame) -> DataFrame:
    """(store_id, order_id, paid_at): earliest accepted order.paid event, else null."""
    paid = (accepted(payment_events, "order.paid")
            .groupBy("store_id", "order_id").agg(F.min("event_ts").alias("paid_at")))
    return orders.select("store_id", "order_id").join(paid, ["store_id", "order_id"], "left")

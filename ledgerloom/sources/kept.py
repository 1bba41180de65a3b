"""The tables that jobs and streams keep: what is stored of each, and how stored rows fold into current ones."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators import ads, orders, payments, shipping
from ledgerloom.sources.snapshots import StoredTable


class Kept(NamedTuple):
    columns: str
    fold: Callable[[DataFrame], DataFrame]
    partition: str = "store_id"


def fold_paid(rows: DataFrame) -> DataFrame:
    return rows.groupBy("store_id", "order_id").agg(F.min("paid_at").alias("paid_at"))


def fold_scan_states(rows: DataFrame) -> DataFrame:
    """Fold per-batch scan aggregates (winning scan, first delivery, count)."""
    key = F.struct(F.col("status").isin("delivered", "returned").alias("t"),
                   F.col("updated_at").alias("ts"),
                   shipping.status_rank(F.col("status")).alias("r"))
    return (rows.groupBy(*shipping.SHIPMENT_KEY)
            .agg(F.max_by(F.struct("status", "updated_at"), key).alias("w"),
                 F.min("delivered_at").alias("delivered_at"),
                 F.sum("scans").cast("bigint").alias("scans"))
            .select(*shipping.SHIPMENT_KEY, "w.status", "w.updated_at", "delivered_at", "scans"))


def as_stored(rows: DataFrame) -> DataFrame:
    """Tables whose rows only ever add up."""
    return rows


_VERSION = "source_rank int, version_id string, by_webhook boolean"
_SHIPMENT = "store_id string, shipping_partner string, awb string"
_REJECTS = Kept("store_id string, delivery_id string, topic string, received_at timestamp, reject_reason string", as_stored)
#: Keys of signed deliveries already taken. A batch reads only the buckets that its own deliveries fall into.
_DELIVERIES = Kept("store_id string, delivery_id string, bucket int", as_stored, "bucket")

TABLES = {
    "orders": Kept("store_id string, order_id bigint, platform_order_id bigint, created_at timestamp, updated_at timestamp, "
                   f"cancelled_at timestamp, total_minor bigint, currency string, {_VERSION}", orders.fold_orders),
    "fulfillments": Kept("store_id string, fulfillment_id bigint, order_id bigint, fulfillment_status string, tracking_company string, "
                         "tracking_number string, created_at timestamp, updated_at timestamp, version_id string", orders.fold_fulfillments),
    "payments": Kept("store_id string, payment_id string, order_id bigint, status string, amount_minor bigint, fee_minor bigint, "
                     f"method string, event_ts timestamp, {_VERSION}", payments.fold_payments),
    "refunds": Kept("store_id string, refund_id string, payment_id string, order_id bigint, amount_minor bigint, refunded_at timestamp, "
                    "version_id string", payments.fold_refunds),
    "settlements": Kept("store_id string, settlement_id string, amount_minor bigint, fee_minor bigint, capture_date date, "
                        "settled_at timestamp, version_id string", payments.fold_settlements),
    "paid_marks": Kept("store_id string, order_id bigint, paid_at timestamp", fold_paid),
    "ad_spend": Kept("store_id string, campaign_id bigint, spend_date date, ad_account_id string, campaign_name string, spend_minor bigint, "
                     "currency string, impressions bigint, clicks bigint, pulled_at timestamp", ads.sync_ad_spend),
    "shipments": Kept(f"{_SHIPMENT}, order_id bigint, status string, freight_minor bigint, shipped_at timestamp, updated_at timestamp, is_new boolean",
                      lambda rows: shipping.sync_shipments(rows, None)),
    "shipments_tracked": Kept(f"{_SHIPMENT}, order_id bigint, status string, updated_at timestamp, freight_minor bigint, shipped_at timestamp, "
                              "scan_status string, scan_ts timestamp, delivered_at timestamp", shipping.fold_tracking),
    "scan_states": Kept(f"{_SHIPMENT}, status string, updated_at timestamp, delivered_at timestamp, scans bigint", fold_scan_states),
    "shop_rejects": _REJECTS,
    "payment_rejects": _REJECTS,
    "shop_deliveries": _DELIVERIES,
    "payment_deliveries": _DELIVERIES,
}


def stored(spark: SparkSession, tables: str, name: str) -> StoredTable:
    kept = TABLES[name]
    return StoredTable(spark, f"{tables.rstrip('/')}/{name}", kept.columns, kept.partition)


def read_table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """Current rows of a table, whichever jobs and streams wrote it. Empty if none has."""
    return TABLES[name].fold(stored(spark, tables, name).rows())


def upsert(rows: DataFrame, tables: str, name: str, writer: str | None = None) -> None:
    """Add rows to a table; ``writer`` names a batch that may be tried again."""
    stored(rows.sparkSession, tables, name).upsert(rows, TABLES[name].fold, writer)


def merge(spark: SparkSession, tables: str, name: str) -> None:
    """Fold all batches of a table into its next snapshot. Old folders are left for the operator to expire."""
    stored(spark, tables, name).merge(TABLES[name].fold)

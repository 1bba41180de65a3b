"""Jobs that write the clean tables.

Each job reads landed tables from ``root`` and adds to the tables under ``out`` (a folder every executor can
reach).  Tables take versions and fold them when they are read, so

* a small input writes a small file; batches are merged now and then,
* nothing that is being read is overwritten,
* rerunning a job with the same input changes no current row, and
* a failed run leaves nothing that readers see.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators import ads, books, health, orders, payments, reconcile, shipping, webhooks
from ledgerloom.plans.ledger import AS_OF, NEW_AWB_SINCE, Ledger
from ledgerloom.session import scratch_dir
from ledgerloom.sources.kept import read_table, stored, upsert
from ledgerloom.sources.snapshots import StoredTable, materialize
from ledgerloom.sources.tables import Tables

REJECT_COLUMNS = ("store_id", "delivery_id", "topic", "received_at", "reject_reason")


def _upsert(rows: DataFrame, out: str, name: str) -> DataFrame:
    """Add rows to a kept table and return its current rows."""
    upsert(rows, out, name)
    return read_table(rows.sparkSession, out, name)


def _write(rows: DataFrame, out: str, name: str, partition: str = "store_id") -> DataFrame:
    """Make ``rows`` the whole content of a report table and read it back."""
    table = StoredTable(rows.sparkSession, f"{out}/{name}", rows.schema, partition)
    table.replace(rows)
    return table.rows()


# -- webhook ingest -------------------------------------------------------------

def shop_ingest(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Landed shop deliveries -> rejects, fulfillments and the orders table.

    The deliveries are verified, deduplicated and decoded once; the decoded
    events are written to the shared checkpoint folder and every output
    table is derived from that copy.  Returns the orders table as written
    (public columns).
    """
    shop = materialize(Ledger(spark, root).shop_events, "shop-events")
    stored(spark, out, "shop_rejects").replace(shop.where(F.col("reject_reason").isNotNull()).select(*REJECT_COLUMNS))
    upsert(orders.fulfillment_versions(shop), out, "fulfillments")
    return _upsert(orders.order_versions_from_events(shop), out, "orders").select(*orders.ORDER_COLUMNS)


def payment_ingest(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Landed payment deliveries -> rejects, refunds, settlements, paid marks, payments."""
    ev = materialize(Ledger(spark, root).payment_events, "payment-events")
    stored(spark, out, "payment_rejects").replace(ev.where(F.col("reject_reason").isNotNull()).select(*REJECT_COLUMNS))
    upsert(payments.refund_versions(ev), out, "refunds")
    upsert(payments.settlement_versions(ev), out, "settlements")
    upsert(webhooks.accepted(ev, "order.paid").select("store_id", "order_id", F.col("event_ts").alias("paid_at")), out, "paid_marks")
    return _upsert(payments.payment_versions_from_events(ev), out, "payments").select(*payments.PAYMENT_COLUMNS)


# -- pulls ----------------------------------------------------------------------

def order_sync(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Upsert pulled order snapshots into the orders table under ``out``."""
    return _upsert(orders.order_versions_from_pulls(Tables(spark, root).order_pulls), out, "orders")


def payment_sync(spark: SparkSession, root: str, out: str) -> DataFrame:
    return _upsert(payments.payment_versions_from_pulls(Tables(spark, root).payment_pulls), out, "payments")


def order_id_backfill(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Write orders with filled platform ids; returns (key, id, status)."""
    return _write(orders.backfill_order_ids(read_table(spark, out, "orders"), Tables(spark, root).order_id_map), out, "orders_backfilled")


def ad_spend_sync(spark: SparkSession, root: str, out: str) -> DataFrame:
    return _upsert(Tables(spark, root).ad_pulls.select(*ads.AD_SPEND_COLUMNS), out, "ad_spend")


def shipment_sync(spark: SparkSession, root: str, out: str, couriers=("velocity", "itl"),
                  new_since: str = NEW_AWB_SINCE) -> DataFrame:
    """Normalize the couriers' extracts and upsert them into the shipments table."""
    t = Tables(spark, root)
    parts = []
    if "velocity" in couriers:
        parts.append(shipping.normalize_velocity(t.velocity_feed))
    if "itl" in couriers:
        parts.append(shipping.normalize_itl(t.itl_feed))
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    rows = rows.withColumn("is_new", F.col("updated_at") >= F.lit(new_since).cast("timestamp"))
    return _upsert(rows.select(*shipping.FEED_COLUMNS, "is_new"), out, "shipments")


def tracking_sync(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Add the current shipments and the tracking scans to the table of tracked shipments."""
    states = shipping.tracking_states(read_table(spark, out, "shipments"), Tables(spark, root).tracking_scans)
    return shipping.tracked(_upsert(states, out, "shipments_tracked"))


# -- reconciliation and health ----------------------------------------------------

def order_payment_reconciliation(spark: SparkSession, root: str, out: str) -> DataFrame:
    lg = Ledger(spark, root)
    rec = reconcile.reconcile_orders(lg.orders, lg.payments_with_refunds)
    return _write(rec, out, "order_reconciliation")


def general_ledger(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Write the double-entry ledger. A document whose postings do not add up to 0 stops the write."""
    lg = Ledger(spark, root)
    return _write(books.general_ledger(lg.t.store_registry, lg.payments, lg.refunds, lg.settlements, lg.ad_spend, lg.tracked_shipments), out, "general_ledger")


def integration_watchdog(spark: SparkSession, root: str, out: str, as_of: str = AS_OF) -> DataFrame:
    t = Tables(spark, root)
    snap = health.pipeline_health(t.integration_runs, t.integration_catalog, as_of)
    snap = snap.withColumn("as_of", F.lit(as_of).cast("timestamp"))
    return _write(snap, out, "pipeline_health").drop("as_of")


# -- (spark, root) entry points that write into a fresh folder --------------------

def _fresh(spark: SparkSession, name: str) -> str:
    return scratch_dir(spark, name)


def shop_webhook_ingest(spark: SparkSession, root: str) -> DataFrame:
    return shop_ingest(spark, root, _fresh(spark, "shop_ingest"))


def payment_webhook_ingest(spark: SparkSession, root: str) -> DataFrame:
    return payment_ingest(spark, root, _fresh(spark, "payment_ingest"))


def order_sync_from_pulls(spark: SparkSession, root: str) -> DataFrame:
    out = _fresh(spark, "order_sync")
    shop_ingest(spark, root, out)
    return order_sync(spark, root, out).select(*orders.ORDER_COLUMNS)


def order_id_backfill_job(spark: SparkSession, root: str) -> DataFrame:
    out = _fresh(spark, "order_backfill")
    shop_ingest(spark, root, out)
    order_sync(spark, root, out)
    return order_id_backfill(spark, root, out).select(
        "store_id", "order_id", "platform_order_id", "backfill_status")


def payment_sync_from_pulls(spark: SparkSession, root: str) -> DataFrame:
    out = _fresh(spark, "payment_sync")
    payment_ingest(spark, root, out)
    return payment_sync(spark, root, out).select(*payments.PAYMENT_COLUMNS)


def ad_spend_sync_job(spark: SparkSession, root: str) -> DataFrame:
    return ad_spend_sync(spark, root, _fresh(spark, "ad_spend")).select(*ads.AD_SPEND_COLUMNS)


def shipment_sync_job(spark: SparkSession, root: str) -> DataFrame:
    return shipment_sync(spark, root, _fresh(spark, "shipments")).select(*shipping.SHIPMENT_COLUMNS)


def velocity_shipment_sync(spark: SparkSession, root: str) -> DataFrame:
    return shipment_sync(spark, root, _fresh(spark, "velocity"), ("velocity",)).select(
        *shipping.SHIPMENT_COLUMNS)


def itl_shipment_sync(spark: SparkSession, root: str) -> DataFrame:
    return shipment_sync(spark, root, _fresh(spark, "itl"), ("itl",)).select(*shipping.SHIPMENT_COLUMNS)


def tracking_sync_job(spark: SparkSession, root: str) -> DataFrame:
    out = _fresh(spark, "tracking")
    shipment_sync(spark, root, out)
    return tracking_sync(spark, root, out).select(*shipping.TRACKING_COLUMNS)


def order_payment_reconciliation_job(spark: SparkSession, root: str) -> DataFrame:
    return order_payment_reconciliation(spark, root, _fresh(spark, "reconcile")).select(
        "store_id", "order_id", "expected_minor", "captured_minor", "refunded_minor", "net_minor",
        "difference_minor", "status")


def integration_watchdog_job(spark: SparkSession, root: str) -> DataFrame:
    return integration_watchdog(spark, root, _fresh(spark, "watchdog")).select(
        "store_id", "pipeline", "status", "last_run_ts", "last_success_ts", "all_healthy")


def general_ledger_job(spark: SparkSession, root: str) -> DataFrame:
    return general_ledger(spark, root, _fresh(spark, "ledger"))

"""Shipments from two couriers' extracts and tracking scans.

Rule: statuses rank unknown < picked_up < in_transit < delivered < returned;
delivered and returned are terminal.  The greatest (is_terminal, updated_at,
status_rank, freight_minor) wins, so a late in_transit scan after delivery
changes nothing.  An AWB is unique only within store and courier, so every
key is (store_id, shipping_partner, awb).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.text import (
    FEED_SEPARATORS, SCAN_SEPARATORS, canonical_status, is_terminal, major_text_to_minor,
    parse_order_number, status_rank,
)
from ledgerloom.functions.time import hours_between

SHIPMENT_KEY = ("store_id", "shipping_partner", "awb")
FEED_COLUMNS = SHIPMENT_KEY + ("order_id", "status", "freight_minor", "shipped_at", "updated_at")
SHIPMENT_COLUMNS = SHIPMENT_KEY + ("order_id", "status", "updated_at", "freight_minor",
                                   "shipped_at", "is_new")


def normalize_velocity(feed: DataFrame) -> DataFrame:
    """First courier's rows in the common shipments schema."""
    return feed.select(
        "store_id", F.lit("velocity").alias("shipping_partner"), F.trim("awb").alias("awb"),
        F.col("order_ref").alias("order_id"),
        canonical_status(F.col("status"), FEED_SEPARATORS).alias("status"),
        "freight_minor", "shipped_at", "updated_at")


def normalize_itl(feed: DataFrame) -> DataFrame:
    """Second courier's text extract parsed into the common shipments schema."""
    return feed.select(
        "store_id", F.lit("itl").alias("shipping_partner"), F.trim("waybill").alias("awb"),
        parse_order_number(F.col("order_no")).alias("order_id"),
        canonical_status(F.coalesce(F.col("state"), F.lit("")), FEED_SEPARATORS).alias("status"),
        major_text_to_minor(F.col("freight")).alias("freight_minor"),
        "shipped_at", "updated_at")


def _win_key(status: Column, ts: Column, freight: Column | None = None) -> Column:
    parts = [is_terminal(status).alias("t"), ts.alias("ts"), status_rank(status).alias("r")]
    if freight is not None:
        parts.append(freight.alias("f"))
    return F.struct(*parts)


def sync_shipments(rows: DataFrame, new_since: str) -> DataFrame:
    """Fold normalized feed rows (and/or previously synced rows) per AWB.

    ``rows`` has FEED_COLUMNS and optionally ``is_new``; raw feed rows are
    new when their updated_at is at or after ``new_since``.  The fold is
    associative and idempotent, so syncing a stored table with a repeated
    extract leaves it unchanged.  Nulls in freight_minor sort lowest.
    """
    if "is_new" not in rows.columns:
        rows = rows.withColumn("is_new", F.col("updated_at") >= F.lit(new_since).cast("timestamp"))
    win = F.max_by(F.struct("status", "updated_at", "freight_minor"),
                   _win_key(F.col("status"), F.col("updated_at"), F.col("freight_minor")))
    return (rows.groupBy(*SHIPMENT_KEY)
            .agg(win.alias("w"), F.max("order_id").alias("order_id"),
                 F.min("shipped_at").alias("shipped_at"), F.bool_and("is_new").alias("is_new"))
            .select(*SHIPMENT_KEY, "order_id", "w.status", "w.updated_at", "w.freight_minor",
                    "shipped_at", "is_new"))


def normalize_scans(scans: DataFrame) -> DataFrame:
    return scans.select(
        "store_id", "shipping_partner", F.trim("awb").alias("awb"),
        canonical_status(F.col("status"), SCAN_SEPARATORS).alias("status"), "scan_ts")


def fold_scans(norm_scans: DataFrame) -> DataFrame:
    """Per AWB: the winning scan, first delivered scan, and number of scans."""
    win = F.max_by(F.struct("status", "scan_ts"), _win_key(F.col("status"), F.col("scan_ts")))
    return (norm_scans.groupBy(*SHIPMENT_KEY)
            .agg(win.alias("w"),
                 F.min(F.when(F.col("status") == "delivered", F.col("scan_ts"))).alias("delivered_at"),
                 F.count(F.lit(1)).alias("scans"))
            .select(*SHIPMENT_KEY, F.col("w.status").alias("status"),
                    F.col("w.scan_ts").alias("updated_at"), "delivered_at", "scans"))


def sync_tracking(shipments: DataFrame, scans: DataFrame) -> DataFrame:
    """Update status, updated_at and delivered_at of shipments from scans.

    Scans are reduced to one row per AWB before the join (partial
    aggregation on the map side), then compared with the shipment's own
    state; scans of unknown shipments are ignored by the left join.
    """
    agg = fold_scans(normalize_scans(scans)).select(
        *SHIPMENT_KEY, F.col("status").alias("_s_status"),
        F.col("updated_at").alias("_s_ts"), "delivered_at")
    j = shipments.join(agg, list(SHIPMENT_KEY), "left")
    own = _win_key(F.col("status"), F.col("updated_at"))
    scan = _win_key(F.col("_s_status"), F.col("_s_ts"))
    take_scan = F.col("_s_status").isNotNull() & (scan > own)
    return j.select(
        *SHIPMENT_KEY, "order_id",
        F.when(take_scan, F.col("_s_status")).otherwise(F.col("status")).alias("status"),
        F.when(take_scan, F.col("_s_ts")).otherwise(F.col("updated_at")).alias("updated_at"),
        "delivered_at", "freight_minor", "shipped_at")


#: What the couriers' extracts and the scans say about a shipment, side by side. Either may come first.
TRACKED_COLUMNS = SHIPMENT_KEY + ("order_id", "status", "updated_at", "freight_minor", "shipped_at",
                                  "scan_status", "scan_ts", "delivered_at")
TRACKING_COLUMNS = SHIPMENT_KEY + ("order_id", "status", "updated_at", "delivered_at", "freight_minor", "shipped_at")


def tracking_states(feed_rows: DataFrame, scans: DataFrame) -> DataFrame:
    """Normalized feed rows (or synced shipments) and raw scans as rows of one table; see ``fold_tracking``."""
    scanned = normalize_scans(scans).select(
        *SHIPMENT_KEY, F.col("status").alias("scan_status"), "scan_ts",
        F.when(F.col("status") == "delivered", F.col("scan_ts")).alias("delivered_at"))
    return feed_rows.select(*SHIPMENT_KEY, "order_id", "status", "updated_at", "freight_minor", "shipped_at").unionByName(
        scanned, allowMissingColumns=True).select(*TRACKED_COLUMNS)


def fold_tracking(states: DataFrame) -> DataFrame:
    """One row per AWB from any mix of states or folded rows."""
    fed = F.when(F.col("status").isNotNull(), _win_key(F.col("status"), F.col("updated_at"), F.col("freight_minor")))
    scanned = F.when(F.col("scan_status").isNotNull(), _win_key(F.col("scan_status"), F.col("scan_ts")))
    return (states.groupBy(*SHIPMENT_KEY)
            .agg(F.max_by(F.struct("status", "updated_at", "freight_minor"), fed).alias("f"),
                 F.max_by(F.struct("scan_status", "scan_ts"), scanned).alias("s"), F.max("order_id").alias("order_id"),
                 F.min("shipped_at").alias("shipped_at"), F.min("delivered_at").alias("delivered_at"))
            .select(*SHIPMENT_KEY, "order_id", "f.status", "f.updated_at", "f.freight_minor", "shipped_at",
                    "s.scan_status", "s.scan_ts", "delivered_at"))


def tracked(folded: DataFrame) -> DataFrame:
    """The shipments of folded states. Scans without a shipment wait until it appears."""
    scan_wins = F.coalesce(_win_key(F.col("scan_status"), F.col("scan_ts")) > _win_key(F.col("status"), F.col("updated_at")), F.lit(False))
    scan_wins = F.col("scan_status").isNotNull() & scan_wins
    return folded.where(F.col("status").isNotNull()).select(
        *SHIPMENT_KEY, "order_id", F.when(scan_wins, F.col("scan_status")).otherwise(F.col("status")).alias("status"),
        F.when(scan_wins, F.col("scan_ts")).otherwise(F.col("updated_at")).alias("updated_at"),
        "delivered_at", "freight_minor", "shipped_at")


def shipping_metrics(shipments: DataFrame) -> DataFrame:
    """Per store and courier, plus a store subtotal row with a null courier."""
    delivered = F.col("status") == "delivered"
    returned = F.col("status") == "returned"
    transit = F.when(delivered & F.col("delivered_at").isNotNull() & F.col("shipped_at").isNotNull(),
                     hours_between(F.col("shipped_at"), F.col("delivered_at")))
    g = (shipments.rollup("store_id", "shipping_partner")
         .agg(F.count(F.lit(1)).alias("shipments"),
              F.count_if(delivered).alias("delivered"), F.count_if(returned).alias("returned"),
              F.avg(transit).alias("mean_transit_hours"),
              F.coalesce(F.sum("freight_minor"), F.lit(0)).cast("bigint").alias("freight_minor"),
              F.grouping_id().alias("_gid")))
    finished = (F.col("delivered") + F.col("returned")).cast("double")
    return g.where(F.col("_gid") < 3).select(
        "store_id", "shipping_partner", "shipments", "delivered", "returned",
        (F.col("shipments") - F.col("delivered") - F.col("returned")).alias("open"),
        F.try_divide(F.col("delivered").cast("double"), finished).alias("delivery_rate"),
        F.try_divide(F.col("returned").cast("double"), finished).alias("return_rate"),
        "mean_transit_hours", "freight_minor")


def status_history(scans: DataFrame) -> DataFrame:
    """Each AWB's scans collapsed into steps of unchanged status.

    Gaps-and-islands with windows per AWB (a handful of scans each): a new
    step starts where the status differs from the previous scan's.
    """
    s = normalize_scans(scans).dropDuplicates([*SHIPMENT_KEY, "status", "scan_ts"])
    w = Window.partitionBy(*SHIPMENT_KEY).orderBy("scan_ts", status_rank(F.col("status")))
    s = s.withColumn("_new", F.coalesce(F.lag("status").over(w) != F.col("status"), F.lit(True)))
    s = s.withColumn("seq", F.sum(F.col("_new").cast("int")).over(
        w.rowsBetween(Window.unboundedPreceding, 0)).cast("int"))
    steps = s.groupBy(*SHIPMENT_KEY, "seq").agg(
        F.first("status").alias("status"), F.min("scan_ts").alias("from_ts"))
    w2 = Window.partitionBy(*SHIPMENT_KEY).orderBy("seq")
    return steps.select(*SHIPMENT_KEY, "seq", "status", "from_ts",
                        F.lead("from_ts").over(w2).alias("to_ts"))

"""Webhook arrival delay and touched-order counts.

Arrival delay is ``received_at - event_ts`` of accepted first copies; the
reference target is ten seconds from event to stored row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.time import MICROS_PER_SECOND, business_day
from ledgerloom.functions.sizing import broadcast_if_small
from ledgerloom.operators.percentiles import exact_percentiles
from ledgerloom.operators.webhooks import accepted
from ledgerloom.sources.snapshots import materialize

TARGET_SECONDS = 10


def latency_events(shop_events: DataFrame, payment_events: DataFrame) -> DataFrame:
    cols = ["store_id", "topic",
            (F.unix_micros("received_at") - F.unix_micros("event_ts")).alias("latency_us")]
    return accepted(shop_events).select(*cols).unionByName(accepted(payment_events).select(*cols))


def _counts(lat: DataFrame, target_s: int):
    sec = F.col("latency_us") / F.lit(float(MICROS_PER_SECOND))
    return [F.count(F.lit(1)).alias("events"), F.max(sec).alias("max_s"),
            F.count_if(F.col("latency_us") > target_s * MICROS_PER_SECOND).alias("over_target")]


def ingest_latency(lat: DataFrame, target_s: int = TARGET_SECONDS) -> DataFrame:
    """Exact count, median, p95, max and over-target per store and topic.

    The narrow latency table is written once to the shared checkpoint
    folder and read by both aggregations.  Groups are stores times a fixed
    topic list, so the exact percentile operator may broadcast its small
    bucket tables.
    """
    lat = materialize(lat.select("store_id", "topic", "latency_us"), "latency")
    base = lat.groupBy("store_id", "topic").agg(*_counts(lat, target_s))
    pct = exact_percentiles(lat, ["store_id", "topic"], "latency_us", [0.5, 0.95],
                            ["median_s", "p95_s"], scale=MICROS_PER_SECOND, bounded_groups=True,
                            materialized=True)
    return base.join(pct, ["store_id", "topic"]).select(
        "store_id", "topic", "events", "median_s", "p95_s", "max_s", "over_target")


def approx_ingest_latency(lat: DataFrame, target_s: int = TARGET_SECONDS,
                          accuracy: int = 1000) -> DataFrame:
    """As ``ingest_latency`` with mergeable-sketch percentiles.

    ``percentile_approx`` keeps a bounded sketch per group and merges sketches
    after partial aggregation; its rank error is at most n / accuracy.
    """
    sec = F.col("latency_us") / F.lit(float(MICROS_PER_SECOND))
    g = lat.groupBy("store_id", "topic").agg(
        *_counts(lat, target_s), F.percentile_approx(sec, [0.5, 0.95], accuracy).alias("_q"))
    return g.select("store_id", "topic", "events", F.col("_q")[0].alias("median_s"),
                    F.col("_q")[1].alias("p95_s"), "max_s", "over_target")


def approx_daily_distinct_orders(shop_events: DataFrame, registry: DataFrame,
                                 rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct orders per store and business day."""
    ev = accepted(shop_events).where(F.col("order_id").isNotNull())
    tz = broadcast_if_small(registry.select("store_id", "timezone"))
    ev = ev.join(tz, "store_id")
    return ev.groupBy("store_id", business_day(F.col("event_ts"), F.col("timezone")).alias("business_day")).agg(
        F.approx_count_distinct("order_id", rsd).alias("distinct_orders_est"))

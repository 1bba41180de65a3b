"""Integration pipeline health: watchdog snapshot, outages, uptime and a daily timeline.

The catalog lists the pipelines each store is expected to run and their
cadence.  Runs are the integration run log; runs of pipelines outside the
catalog are ignored.  Nothing here reads the clock: ``as_of`` is a parameter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.sizing import broadcast_if_small
from ledgerloom.functions.time import MICROS_PER_HOUR, MICROS_PER_SECOND

PIPELINE_KEY = ("store_id", "pipeline")


def _catalog(catalog: DataFrame) -> DataFrame:
    return broadcast_if_small(catalog.dropDuplicates(list(PIPELINE_KEY)))


def pipeline_health(runs: DataFrame, catalog: DataFrame, as_of: str) -> DataFrame:
    """Status per expected pipeline as of an instant, and ``all_healthy`` per store.

    First match: missing (no finished run), failing (last run failed),
    stale (last run more than two cadences before as_of), healthy.
    """
    t = F.lit(as_of).cast("timestamp")
    finished = runs.where(F.col("ok").isNotNull() & (F.col("run_ts") <= t))
    last = (finished.groupBy(*PIPELINE_KEY)
            .agg(F.max_by(F.struct("ok", "run_ts"), F.struct("run_ts", "run_id")).alias("l"),
                 F.max(F.when(F.col("ok"), F.col("run_ts"))).alias("last_success_ts")))
    j = _catalog(catalog).join(last, list(PIPELINE_KEY), "left")
    age_s = (F.unix_micros(t) - F.unix_micros(F.col("l.run_ts"))) / F.lit(MICROS_PER_SECOND)
    status = (F.when(F.col("l").isNull(), "missing").when(~F.col("l.ok"), "failing")
              .when(age_s > 2 * F.col("cadence_s"), "stale").otherwise("healthy"))
    per = j.select(*PIPELINE_KEY, status.alias("status"), F.col("l.run_ts").alias("last_run_ts"),
                   "last_success_ts")
    stores = per.groupBy("store_id").agg(F.bool_and(F.col("status") == "healthy").alias("all_healthy"))
    return per.join(stores, "store_id")


def outage_intervals(runs: DataFrame, catalog: DataFrame, period_start: str, as_of: str) -> DataFrame:
    """Gaps of more than two cadences between successes (and the period ends)."""
    t0, t1 = F.lit(period_start).cast("timestamp"), F.lit(as_of).cast("timestamp")
    cat = _catalog(catalog)
    ok = (runs.where(F.col("ok") & F.col("run_ts").between(t0, t1))
          .select(*PIPELINE_KEY, "run_ts").distinct()
          .join(cat.select(*PIPELINE_KEY), list(PIPELINE_KEY), "left_semi"))
    bounds = cat.select(*PIPELINE_KEY, F.explode(F.array(t0, t1)).alias("run_ts"))
    points = ok.unionByName(bounds).distinct()
    w = Window.partitionBy(*PIPELINE_KEY).orderBy("run_ts")
    gaps = points.select(*PIPELINE_KEY, F.col("run_ts").alias("gap_start"),
                         F.lead("run_ts").over(w).alias("gap_end"))
    gaps = gaps.where(F.col("gap_end").isNotNull()).join(cat, list(PIPELINE_KEY))
    span_us = F.unix_micros("gap_end") - F.unix_micros("gap_start")
    return gaps.where(span_us > F.col("cadence_s") * 2 * MICROS_PER_SECOND).select(
        *PIPELINE_KEY, "gap_start", "gap_end",
        (span_us / F.lit(float(MICROS_PER_HOUR))).alias("gap_hours"),
        (F.col("gap_end") == t1).alias("is_open"))


def uptime_share(runs: DataFrame, catalog: DataFrame, first_check: str, last_check: str) -> DataFrame:
    """Share of whole-hour checkpoints in [first_check, last_check] judged healthy.

    Instead of expanding every checkpoint, each finished run state is turned
    into the range of checkpoints it governs: from its run_ts until the next
    run's run_ts (exclusive), capped at two cadences after it.  Counting the
    whole hours in those ranges is arithmetic, so the work grows with the
    number of runs, not with runs times checkpoints.
    """
    h0 = F.unix_micros(F.lit(first_check).cast("timestamp"))
    h1 = F.unix_micros(F.lit(last_check).cast("timestamp"))
    cat = _catalog(catalog)
    # One state per distinct run_ts: the run with the greatest run_id is the last.
    states = (runs.where(F.col("ok").isNotNull())
              .join(cat.select(*PIPELINE_KEY), list(PIPELINE_KEY), "left_semi")
              .groupBy(*PIPELINE_KEY, "run_ts")
              .agg(F.max_by("ok", "run_id").alias("ok")))
    w = Window.partitionBy(*PIPELINE_KEY).orderBy("run_ts")
    states = states.withColumn("_next", F.unix_micros(F.lead("run_ts").over(w)))
    states = states.where("ok").join(cat, list(PIPELINE_KEY))
    ts = F.unix_micros("run_ts")
    lo = F.greatest(ts, h0)
    hi = F.least(F.coalesce(F.col("_next") - 1, h1), ts + F.col("cadence_s") * MICROS_PER_SECOND * 2, h1)
    hour = F.lit(MICROS_PER_HOUR)
    n = F.floor(hi / hour) - F.ceil(lo / hour) + 1
    healthy = states.select(*PIPELINE_KEY, F.when(hi >= lo, F.greatest(n, F.lit(0))).otherwise(0)
                            .alias("n")).groupBy(*PIPELINE_KEY).agg(F.sum("n").alias("n"))
    total = (F.floor(h1 / hour) - F.ceil(h0 / hour) + 1)
    return cat.join(healthy, list(PIPELINE_KEY), "left").select(
        *PIPELINE_KEY, F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("healthy_checkpoints"),
        (F.coalesce(F.col("n"), F.lit(0)) / total.cast("double")).alias("uptime_share"))


def health_timeline(runs: DataFrame, catalog: DataFrame, period_start: str, as_of: str) -> DataFrame:
    """Per store and UTC day: pipelines healthy, stale, failing and missing at the day's end.

    Each catalog pipeline is judged by the watchdog rule at every midnight
    after ``period_start`` up to ``as_of``.  This is an as-of join: checkpoint
    rows and run states are interleaved in one window per pipeline ordered by
    time (a run at the checkpoint itself counts), and the last state is
    carried forward, so work grows with runs plus days, never runs times days.
    """
    cat = _catalog(catalog)
    t0, t1 = F.lit(period_start).cast("timestamp"), F.lit(as_of).cast("timestamp")
    checks = cat.select(*PIPELINE_KEY, "cadence_s", F.explode(F.sequence(
        F.to_date(t0) + F.expr("INTERVAL 1 DAY"), F.to_date(t1), F.expr("INTERVAL 1 DAY"))).alias("_d"))
    checks = checks.select(*PIPELINE_KEY, "cadence_s", F.col("_d").cast("timestamp").alias("ts"),
                           F.lit(1).alias("_kind"), F.lit(None).cast("boolean").alias("ok"),
                           F.lit(None).cast("timestamp").alias("run_ts"))
    states = (runs.where(F.col("ok").isNotNull())
              .join(cat.select(*PIPELINE_KEY), list(PIPELINE_KEY), "left_semi")
              .groupBy(*PIPELINE_KEY, "run_ts").agg(F.max_by("ok", "run_id").alias("ok"))
              .select(*PIPELINE_KEY, F.lit(None).cast("bigint").alias("cadence_s"),
                      F.col("run_ts").alias("ts"), F.lit(0).alias("_kind"), "ok", "run_ts"))
    w = (Window.partitionBy(*PIPELINE_KEY).orderBy("ts", "_kind")
         .rowsBetween(Window.unboundedPreceding, 0))
    both = checks.unionByName(states).select(
        *PIPELINE_KEY, "cadence_s", "ts", "_kind",
        F.last("ok", ignorenulls=True).over(w).alias("last_ok"),
        F.last("run_ts", ignorenulls=True).over(w).alias("last_ts"))
    judged = both.where(F.col("_kind") == 1)
    age_s = (F.unix_micros("ts") - F.unix_micros("last_ts")) / F.lit(MICROS_PER_SECOND)
    status = (F.when(F.col("last_ts").isNull(), "missing").when(~F.col("last_ok"), "failing")
              .when(age_s > 2 * F.col("cadence_s"), "stale").otherwise("healthy"))
    judged = judged.withColumn("status", status)
    day = (F.to_date("ts") - F.expr("INTERVAL 1 DAY")).alias("day")
    return judged.groupBy("store_id", day).agg(
        *[F.count_if(F.col("status") == s).alias(s) for s in ("healthy", "stale", "failing", "missing")])


def missed_webhooks(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Per store, kind of record and UTC day: how many records no webhook built, only a pull."""
    rows = orders.select("store_id", F.lit("order").alias("record"), F.to_date("created_at").alias("day"), "by_webhook").unionByName(
        payments.select("store_id", F.lit("payment").alias("record"), F.to_date("event_ts").alias("day"), "by_webhook"))
    counts = rows.groupBy("store_id", "record", "day").agg(F.count("*").alias("records"), F.count_if(~F.col("by_webhook")).alias("missed"))
    return counts.withColumn("missed_share", F.col("missed") / F.col("records"))

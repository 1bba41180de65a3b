"""The hourly refresh: newly arrived input goes into one set of store tables, and what changed is logged.

    refresh(spark, "hdfs:///landing", "hdfs:///tables", upto="2025-08-01T00:00:00Z")
    Ledger(spark, "hdfs:///landing", tables="hdfs:///tables").daily   # the dashboard, from the tables alone

Each refresh reads the input that arrived since the position where the last one ended. Rows that it adds are
compared with the rows they replace, so unchanged rows are never looked at twice. Webhooks and pulls feed the
same tables. Positions are written last: a refresh that fails is simply run again and replaces what it wrote.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators import ads, orders, payments, shipping
from ledgerloom.session import scratch_dir
from ledgerloom.sources.kept import TABLES, read_table, stored
from ledgerloom.sources.snapshots import StoredTable
from ledgerloom.sources.tables import ARRIVAL, Tables
from ledgerloom.streaming import ingest

#: Reported tables: where each is kept, its key and its public columns.
REPORTED = {
    "orders": ("orders", orders.ORDER_COLUMNS[:2], orders.ORDER_COLUMNS),
    "payments": ("payments", payments.PAYMENT_COLUMNS[:2], payments.PAYMENT_COLUMNS),
    "refunds": ("refunds", payments.REFUND_COLUMNS[:2], payments.REFUND_COLUMNS),
    "settlements": ("settlements", payments.SETTLEMENT_COLUMNS[:2], payments.SETTLEMENT_COLUMNS),
    "fulfillments": ("fulfillments", orders.FULFILLMENT_COLUMNS[:2], orders.FULFILLMENT_COLUMNS),
    "ad_spend": ("ad_spend", ads.AD_SPEND_KEY, ads.AD_SPEND_COLUMNS),
    "shipments": ("shipments_tracked", shipping.SHIPMENT_KEY, shipping.TRACKING_COLUMNS),
}
COUNTS = ("rows_total", "rows_new", "rows_changed")
_LOG = "refresh_no int, table_name string, store_id string, rows_total bigint, rows_new bigint, rows_changed bigint"
_POSITIONS = "refresh_no int, source string, upto timestamp"

#: Ends of the monthly refreshes over the landed half year; the last one takes whatever is left.
MONTH_ENDS = ("2025-08-01T00:00:00Z", "2025-09-01T00:00:00Z", "2025-10-01T00:00:00Z", "2025-11-01T00:00:00Z",
              "2025-12-01T00:00:00Z", "2026-01-01T00:00:00Z", None)


def _positions(spark: SparkSession, out: str) -> StoredTable:
    return StoredTable(spark, f"{out}/refresh_positions", _POSITIONS, "source")


def refresh_log(spark: SparkSession, out: str) -> DataFrame:
    """What each refresh changed, per table and store."""
    return StoredTable(spark, f"{out}/refresh_log", _LOG, "refresh_no").rows()


def _arrived(rows: DataFrame, at: str, after: Column | None, upto: Column) -> DataFrame:
    """Rows that arrived from ``after`` on and before ``upto``; both bounds reach the scan."""
    rows = rows.where(F.col(at) < upto)
    return rows if after is None else rows.where(F.col(at) >= after)


def _dealt_out(rows: DataFrame) -> DataFrame:
    """The same rows in equal parts for all cores. What arrived in one span of time often lies in one or two files,
    and so the few tasks that read them would also check every signature."""
    return rows.repartition(max(rows.rdd.getNumPartitions(), rows.sparkSession.sparkContext.defaultParallelism))


def _public(rows: DataFrame, name: str) -> DataFrame:
    kept, _, columns = REPORTED[name]
    folded = TABLES[kept].fold(rows)
    return (shipping.tracked(folded) if kept == "shipments_tracked" else folded).select(*columns)


def changes(spark: SparkSession, out: str, name: str, writer: str) -> DataFrame:
    """Per store, how many keys the batch of ``writer`` brought, and for how many it changed any column.

    Only keys of that batch are folded: their earlier rows once without and once with it.
    """
    kept, key, columns = REPORTED[name]
    table = stored(spark, out, kept)
    earlier, added = table.rows(without=writer), table.batch(writer)
    earlier = earlier.join(added.select(*key).distinct(), list(key), "left_semi")
    before = _public(earlier, name).select(*key, F.struct(*columns).alias("was"))
    after = _public(earlier.unionByName(added), name).select(*key, F.struct(*columns).alias("is"))
    compared = after.join(before, list(key), "left")
    is_new = F.col("was").isNull()
    return compared.groupBy("store_id").agg(
        F.count_if(is_new).alias("rows_new"), F.count_if(~is_new & ~F.col("is").eqNullSafe(F.col("was"))).alias("rows_changed")
    ).select(F.lit(name).alias("table_name"), "store_id", *COUNTS[1:])


def refresh(spark: SparkSession, root: str, out: str, upto: str | None = None) -> DataFrame:
    """Bring the tables under ``out`` up to date with input under ``root`` that arrived before ``upto`` (an
    instant with its offset; by default all that is there) and return the log rows of this refresh."""
    past = {r["source"]: r for r in _positions(spark, out).rows().groupBy("source").agg(F.max(F.struct("refresh_no", "upto")).alias("p")).select("source", "p.*").collect()}
    number = max((r["refresh_no"] for r in past.values()), default=0) + 1
    writer, landed = f"refresh-{number:06d}", Tables(spark, root)
    ends, new = {}, {}
    for source, at in ARRIVAL.items():
        rows, after = getattr(landed, source), F.lit(past[source]["upto"]) if source in past else None
        if upto is None:
            rest = rows if after is None else rows.where(F.col(at) >= after)
            last = rest.agg((F.max(at) + F.expr("INTERVAL 0.000001 SECOND")).alias("end")).first()["end"]
            ends[source] = last or (past[source]["upto"] if source in past else None)
        else:
            ends[source] = spark.range(1).select(F.lit(upto).cast("timestamp").alias("t")).first()["t"]
            if source in past:
                ends[source] = max(ends[source], past[source]["upto"])
        new[source] = _arrived(rows, at, after, F.lit(ends[source]).cast("timestamp"))

    cached: list[DataFrame] = []
    batches = [new["webhook_deliveries"].where(F.col("source") == source) for source in ("shop", "payment")]
    made = {}
    for batch, make, taken in zip(batches, (ingest.shop_tables, ingest.payment_tables), ("shop_deliveries", "payment_deliveries")):
        made |= make(_dealt_out(batch), landed.webhook_secrets, cached, ingest.taken_deliveries(batch, out, taken, writer))
    made["orders"] = made["orders"].unionByName(orders.order_versions_from_pulls(new["order_pulls"]))
    made["payments"] = made["payments"].unionByName(payments.payment_versions_from_pulls(new["payment_pulls"]))
    made["ad_spend"] = new["ad_pulls"].select(*ads.AD_SPEND_COLUMNS)
    feeds = shipping.normalize_velocity(new["velocity_feed"]).unionByName(shipping.normalize_itl(new["itl_feed"]))
    made["shipments_tracked"] = shipping.tracking_states(feeds, new["tracking_scans"])
    ingest.write_tables(made, cached, out, writer)
    for events in cached:
        events.unpersist()

    def counted_changes(name: str) -> DataFrame:
        counts = changes(spark, out, name, writer).persist()
        counts.count()
        return counts

    counts = ingest.side_by_side(spark, counted_changes, list(REPORTED))
    found = reduce(DataFrame.unionByName, counts)
    log = StoredTable(spark, f"{out}/refresh_log", _LOG, "refresh_no")
    keys = ["table_name", "store_id"]
    before = log.rows(without=writer).where(F.col("refresh_no") == number - 1).select(*keys, F.col("rows_total").alias("held"))
    zero = lambda c: F.coalesce(c, F.lit(0)).cast("bigint")
    counted = before.join(found, keys, "full_outer").select(
        F.lit(number).alias("refresh_no"), *keys, (zero("held") + zero("rows_new")).alias("rows_total"), zero("rows_new").alias("rows_new"), zero("rows_changed").alias("rows_changed"))
    log.append(counted.where("rows_total > 0").coalesce(1), writer)
    for rows in counts:
        rows.unpersist()
    _positions(spark, out).append(spark.createDataFrame([(number, source, end) for source, end in ends.items() if end], _POSITIONS).coalesce(1), writer)
    return log.batch(writer)


def store_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Refresh a fresh set of tables month by month and return the whole log."""
    out = scratch_dir(spark, "refresh")
    for upto in MONTH_ENDS:
        refresh(spark, root, out, upto)
    return refresh_log(spark, out)

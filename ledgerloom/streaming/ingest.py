"""Streaming intake of landed webhook deliveries and tracking scans.

Deliveries land as Parquet files in a folder; a file stream source with an explicit schema reads them and
``foreachBatch`` runs the batch operators on each micro-batch:

    verify -> first copy -> decode -> fold -> add to each table

Each batch is verified and decoded once.  The tables keep the folded rows of every batch, and their folds are
associative and idempotent, so the current table equals the batch job over the whole input whatever the
batching, the arrival order or a replay.  There is no watermark: a refund or cancellation days late still counts.

A batch is named after the stream's own id and its number there.  A retried batch therefore replaces only what
it wrote itself, and a stream that starts anew with another checkpoint never hides what an earlier one stored.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerloom import schemas
from ledgerloom.functions.sizing import broadcast_if_small
from ledgerloom.operators import orders, payments, shipping, webhooks
from ledgerloom.sources.kept import merge, read_table, stored, upsert

DELIVERY_KEY = ["store_id", "delivery_id"]
BUCKETS = 256
#: Tables that are written side by side; most batches are small, so one write alone leaves a cluster idle.
AT_ONCE = 8


def _bucket():
    return F.pmod(F.xxhash64(*DELIVERY_KEY), F.lit(BUCKETS)).cast("int").alias("bucket")


def taken_deliveries(batch: DataFrame, tables_dir: str, name: str, writer: str | None = None) -> DataFrame:
    """Keys of deliveries that other batches took, from the buckets that this batch needs."""
    needed = [r["bucket"] for r in batch.select(_bucket()).distinct().collect()]
    return stored(batch.sparkSession, tables_dir, name).rows(without=writer).where(F.col("bucket").isin(needed)).select(*DELIVERY_KEY)


def _signed():
    """Whether a decoded event's delivery was signed."""
    return F.coalesce(F.col("reject_reason") != "bad_signature", F.lit(True))


def _events(batch: DataFrame, source: str, secrets: DataFrame, seen: DataFrame | None) -> DataFrame:
    """Decoded first copies of a batch from one source, without signed deliveries that an earlier batch took.
    Those are left out after decoding, so that no body crosses the join's shuffle."""
    decode = {"shop": webhooks.decode_shop_webhooks, "payment": webhooks.decode_payment_webhooks}[source]
    events = decode(webhooks.dedupe_deliveries(webhooks.verify_webhooks(batch, secrets)))
    if seen is None:
        return events
    own = batch.where(F.col("source") == source).select(*DELIVERY_KEY).distinct()
    few = broadcast_if_small(own)
    # a large batch meets the taken keys in one join; finding its own among them first would shuffle both once more
    again = seen if few is own else seen.join(few, DELIVERY_KEY, "left_semi").distinct()
    return events.withColumn("signed", _signed()).join(
        again.withColumn("signed", F.lit(True)), [*DELIVERY_KEY, "signed"], "left_anti").select(*events.columns)


def _taken(events: DataFrame) -> DataFrame:
    """Keys of the signed deliveries among decoded events."""
    return events.where(_signed()).select(*DELIVERY_KEY, _bucket())


def shop_tables(batch: DataFrame, secrets: DataFrame, cache: list | None = None,
                seen: DataFrame | None = None) -> dict[str, DataFrame]:
    """Folded rows of one batch of deliveries for the shop tables.

    With ``cache`` the decoded events are persisted for the batch (and
    appended to the list so the caller can release them).  ``seen`` has the
    keys of deliveries that earlier batches took.  The batch's own keys come last: once they are stored, all
    its tables are.
    """
    shop = _events(batch, "shop", secrets, seen)
    if cache is not None:
        shop = shop.persist()
        cache.append(shop)
    return {
        "shop_rejects": shop.where(F.col("reject_reason").isNotNull()).select(
            "store_id", "delivery_id", "topic", "received_at", "reject_reason"),
        "orders": orders.fold_orders(orders.order_versions_from_events(shop)),
        "fulfillments": orders.fold_fulfillments(orders.fulfillment_versions(shop)),
        "shop_deliveries": _taken(shop),
    }


def payment_tables(batch: DataFrame, secrets: DataFrame, cache: list | None = None,
                   seen: DataFrame | None = None) -> dict[str, DataFrame]:
    ev = _events(batch, "payment", secrets, seen)
    if cache is not None:
        ev = ev.persist()
        cache.append(ev)
    paid = (webhooks.accepted(ev, "order.paid").groupBy("store_id", "order_id")
            .agg(F.min("event_ts").alias("paid_at")))
    return {
        "payment_rejects": ev.where(F.col("reject_reason").isNotNull()).select(
            "store_id", "delivery_id", "topic", "received_at", "reject_reason"),
        "payments": payments.fold_payments(payments.payment_versions_from_events(ev)),
        "refunds": payments.fold_refunds(payments.refund_versions(ev)),
        "settlements": payments.fold_settlements(payments.settlement_versions(ev)),
        "paid_marks": paid,
        "payment_deliveries": _taken(ev),
    }


def scan_tables(batch: DataFrame, cache: list | None = None) -> dict[str, DataFrame]:
    return {"scan_states": shipping.fold_scans(shipping.normalize_scans(batch))}


def side_by_side(spark: SparkSession, run: Callable, items: list) -> list:
    """Results of ``run`` for each item, each from a thread with the Spark properties of this one."""
    def carried() -> Callable:
        wrap = inheritable_thread_target(spark)
        return run if wrap is spark else wrap(run)  # without pinned threads there is nothing to carry over

    with ThreadPoolExecutor(AT_ONCE) as pool:
        return [job.result() for job in [pool.submit(carried(), x) for x in items]]


def write_tables(made: dict[str, DataFrame], cached: list[DataFrame], tables_dir: str, writer: str) -> None:
    """Add one batch's rows to their tables, side by side.

    The decoded events that the tables share are computed first: writes that need them at the same time would
    hold cores while they wait for each other. The keys of taken deliveries are stored last, when everything
    made of those deliveries is.
    """
    spark = next(iter(made.values())).sparkSession
    side_by_side(spark, lambda events: events.count(), cached)
    for last in (False, True):
        side_by_side(spark, lambda name: upsert(made[name], tables_dir, name, writer), [x for x in made if x.endswith("_deliveries") == last])


def _start(spark: SparkSession, landing_dir: str, schema, tables_dir: str, checkpoint_dir: str,
           make_tables: Callable[[DataFrame, list, DataFrame | None], dict[str, DataFrame]],
           max_files_per_trigger: int | None,
           available_now: bool, processing_time: str | None, taken: str | None = None) -> StreamingQuery:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    src = reader.parquet(landing_dir)

    def run_batch(df: DataFrame, batch_id: int) -> None:
        cached: list[DataFrame] = []
        stream = df.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
        writer = f"{stream}-{batch_id:09d}"
        # A retried batch must not take its own deliveries for repeats.
        seen = taken_deliveries(df, tables_dir, taken, writer) if taken else None
        try:
            write_tables(make_tables(df, cached, seen), cached, tables_dir, writer)
        finally:
            for c in cached:
                c.unpersist()

    w = src.writeStream.foreachBatch(run_batch).option("checkpointLocation", checkpoint_dir)
    if available_now:
        w = w.trigger(availableNow=True)
    elif processing_time:
        w = w.trigger(processingTime=processing_time)
    return w.start()


def start_shop_ingest(spark: SparkSession, landing_dir: str, secrets: DataFrame, tables_dir: str,
                      checkpoint_dir: str, max_files_per_trigger: int | None = None,
                      available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Keep orders, fulfillments and shop rejects current as deliveries land."""
    return _start(spark, landing_dir, schemas.WEBHOOK_DELIVERIES, tables_dir, checkpoint_dir,
                  lambda b, c, seen: shop_tables(b, secrets, c, seen), max_files_per_trigger, available_now,
                  processing_time, "shop_deliveries")


def start_payment_ingest(spark: SparkSession, landing_dir: str, secrets: DataFrame, tables_dir: str,
                         checkpoint_dir: str, max_files_per_trigger: int | None = None,
                         available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Keep payments, refunds, settlements, paid marks and rejects current."""
    return _start(spark, landing_dir, schemas.WEBHOOK_DELIVERIES, tables_dir, checkpoint_dir,
                  lambda b, c, seen: payment_tables(b, secrets, c, seen), max_files_per_trigger, available_now,
                  processing_time, "payment_deliveries")


def start_tracking_stream(spark: SparkSession, landing_dir: str, tables_dir: str, checkpoint_dir: str,
                          max_files_per_trigger: int | None = None, available_now: bool = True,
                          processing_time: str | None = None) -> StreamingQuery:
    """Keep each shipment's scan status current; late scans are never dropped."""
    return _start(spark, landing_dir, schemas.TRACKING_SCANS, tables_dir, checkpoint_dir,
                  lambda b, c, _: scan_tables(b, c), max_files_per_trigger, available_now, processing_time)


def compact(spark: SparkSession, tables_dir: str, name: str) -> None:
    """Fold all batches of a table into its next snapshot, so that readers open fewer files."""
    merge(spark, tables_dir, name)


def stream_orders(spark: SparkSession, landing_dir: str, secrets: DataFrame, root: str, checkpoint: str,
                  **options) -> StreamingQuery:
    """Keep the orders and fulfillments tables under ``root`` current as deliveries land."""
    return start_shop_ingest(spark, landing_dir, secrets, root, checkpoint, **options)


def stream_payments(spark: SparkSession, landing_dir: str, secrets: DataFrame, root: str, checkpoint: str,
                    **options) -> StreamingQuery:
    """Keep payments, refunds, settlements and paid marks under ``root`` current."""
    return start_payment_ingest(spark, landing_dir, secrets, root, checkpoint, **options)

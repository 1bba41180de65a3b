"""Streams end equal to the batch folds, survive restarts and retried batches."""

import glob
import os
import shutil

from builders import deliveries_df, delivery, order_body, secrets_df
from compare import diff, rows_of_spark
from ledgerloom.operators import orders, payments, shipping
from ledgerloom.plans.ledger import Ledger
from ledgerloom.sources.tables import read_store_table
from ledgerloom.streaming import ingest


def _land(spark, df, order_col, parts, staging, landing):
    """Write ``df`` as ``parts`` files ordered by ``order_col`` into a staging folder."""
    (df.repartitionByRange(parts, order_col).sortWithinPartitions(order_col)
     .write.mode("overwrite").parquet(staging))
    os.makedirs(landing, exist_ok=True)
    return sorted(glob.glob(f"{staging}/part-*.parquet"))


def _move(files, landing, start):
    for i, f in enumerate(files):
        dst = f"{landing}/{start + i:05d}.parquet"
        shutil.move(f, dst)
        os.utime(dst, (1_700_000_000 + start + i, 1_700_000_000 + start + i))


def test_order_and_payment_streams_equal_batch_after_restart(spark, data_dir, tmp_path):
    root = f"{data_dir}/sf0.001"
    d = read_store_table(spark, root, "webhook_deliveries")
    secrets = read_store_table(spark, root, "webhook_secrets")
    landing = str(tmp_path / "landing")
    files = _land(spark, d, "received_at", 5, str(tmp_path / "staging"), landing)
    tables, ck_o, ck_p = str(tmp_path / "tables"), str(tmp_path / "ck_o"), str(tmp_path / "ck_p")

    def run():
        for start in (ingest.start_shop_ingest, ingest.start_payment_ingest):
            ck = ck_o if start is ingest.start_shop_ingest else ck_p
            start(spark, landing, secrets, tables, ck, max_files_per_trigger=1).awaitTermination()

    _move(files[:2], landing, 0)
    run()
    _move(files[2:], landing, 2)  # restart from the checkpoints
    run()
    run()  # nothing new: no change

    lg = Ledger(spark, root)
    got_o = ingest.read_table(spark, tables, "orders").select(*orders.ORDER_COLUMNS)
    assert diff(rows_of_spark(got_o), rows_of_spark(lg.webhook_orders.select(*orders.ORDER_COLUMNS))) is None
    got_f = ingest.read_table(spark, tables, "fulfillments").select(*orders.FULFILLMENT_COLUMNS)
    assert diff(rows_of_spark(got_f), rows_of_spark(lg.fulfillments.select(*orders.FULFILLMENT_COLUMNS))) is None
    got_p = ingest.read_table(spark, tables, "payments").select(*payments.PAYMENT_COLUMNS)
    assert diff(rows_of_spark(got_p), rows_of_spark(lg.webhook_payments.select(*payments.PAYMENT_COLUMNS))) is None
    got_r = ingest.read_table(spark, tables, "refunds").select(*payments.REFUND_COLUMNS)
    assert diff(rows_of_spark(got_r), rows_of_spark(lg.refunds.select(*payments.REFUND_COLUMNS))) is None

    # compaction keeps the content
    ingest.compact(spark, tables, "payments")
    again = ingest.read_table(spark, tables, "payments").select(*payments.PAYMENT_COLUMNS)
    assert diff(rows_of_spark(again), rows_of_spark(got_p)) is None


def test_tracking_stream_equals_batch_fold(spark, data_dir, tmp_path):
    root = f"{data_dir}/sf0.001"
    scans = read_store_table(spark, root, "tracking_scans")
    landing = str(tmp_path / "landing")
    files = _land(spark, scans, "scan_ts", 4, str(tmp_path / "staging"), landing)
    tables, ck = str(tmp_path / "tables"), str(tmp_path / "ck")
    _move(files[:1], landing, 0)
    ingest.start_tracking_stream(spark, landing, tables, ck, max_files_per_trigger=1).awaitTermination()
    _move(files[1:], landing, 1)
    ingest.start_tracking_stream(spark, landing, tables, ck, max_files_per_trigger=1).awaitTermination()
    got = ingest.read_table(spark, tables, "scan_states")
    want = shipping.fold_scans(shipping.normalize_scans(scans))
    assert diff(rows_of_spark(got.select(*want.columns)), rows_of_spark(want)) is None


def test_redeliveries_are_left_out_after_decoding(spark):
    """No body crosses the join with the keys of taken deliveries, and only the signed repeat is left out."""
    at = "2025-08-01T10:00:00+00:00"
    batch = deliveries_df(spark, [delivery("st-a", "shop", f"d-{k}", "orders/create", at, order_body(k, at, at, 100)) for k in range(3)]
                          + [delivery("st-a", "shop", "d-0", "orders/create", at, order_body(9, at, at, 100), signature="ab" * 32)])
    seen = spark.createDataFrame([("st-a", "d-0")], "store_id string, delivery_id string")
    events = ingest._events(batch, "shop", secrets_df(spark), seen)
    plan = events._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("LeftAnti") < plan.index("Generate")
    assert sorted(((r["delivery_id"], r["reject_reason"]) for r in events.collect()), key=str) == [("d-0", "bad_signature"), ("d-1", None), ("d-2", None)]


def test_large_batches_meet_taken_keys_in_one_join(spark, monkeypatch):
    at = "2025-08-01T10:00:00+00:00"
    batch = deliveries_df(spark, [delivery("st-a", "shop", f"d-{k}", "orders/create", at, order_body(k, at, at, 100)) for k in range(3)])
    seen = spark.createDataFrame([("st-a", "d-0"), ("st-a", "d-0"), ("st-a", "d-9")], "store_id string, delivery_id string")
    monkeypatch.setattr(ingest, "broadcast_if_small", lambda rows: rows)
    events = ingest._events(batch, "shop", secrets_df(spark), seen)
    assert "LeftSemi" not in events._jdf.queryExecution().optimizedPlan().toString()
    assert sorted(r["delivery_id"] for r in events.collect()) == ["d-1", "d-2"]

"""Streams and syncs write the same tables.  All deliveries are made up for the tests."""

import sys

import pytest

from builders import deliveries_df, delivery, order_body, secrets_df, ts
from compare import diff, rows_of_spark
from ledgerloom import __main__ as cli
from ledgerloom.operators import orders
from ledgerloom.operators.graph import order_identity_clusters
from ledgerloom.plans import jobs, reports
from ledgerloom.plans.ledger import Ledger
from ledgerloom.sources import snapshots
from ledgerloom.sources.kept import upsert
from ledgerloom.sources.tables import read_store_table
from ledgerloom.streaming import ingest


def _created(delivery_id, order_id, total=1000, received="2025-08-01T10:00:05+00:00", store="st-a"):
    at = "2025-08-01T10:00:00+00:00"
    return delivery(store, "shop", delivery_id, "orders/create", received, order_body(order_id, at, at, total))


def _land(spark, rows, landing):
    deliveries_df(spark, rows).coalesce(1).write.mode("append").parquet(landing)


def test_sync_between_stream_batches_keeps_every_order(spark, data_dir, tmp_path):
    root, tables, landing = f"{data_dir}/sf0.001", str(tmp_path / "tables"), str(tmp_path / "landing")
    secrets = read_store_table(spark, root, "webhook_secrets")
    early, late = (read_store_table(spark, root, "webhook_deliveries").where(f"received_at {side} '2025-10-01'") for side in ("<", ">="))
    for part in (early, late):
        part.coalesce(2).write.mode("append").parquet(landing)
        ingest.start_shop_ingest(spark, landing, secrets, tables, str(tmp_path / "ck"), max_files_per_trigger=1).awaitTermination()
        if part is early:
            jobs.order_sync(spark, root, tables)
    want = rows_of_spark(Ledger(spark, root).orders.select(*orders.ORDER_COLUMNS))
    assert diff(rows_of_spark(ingest.read_table(spark, tables, "orders").select(*orders.ORDER_COLUMNS)), want) is None
    ingest.compact(spark, tables, "orders")
    assert diff(rows_of_spark(ingest.read_table(spark, tables, "orders").select(*orders.ORDER_COLUMNS)), want) is None


def test_redelivery_in_a_later_batch_changes_nothing(spark, tmp_path):
    tables, landing = str(tmp_path / "tables"), str(tmp_path / "landing")
    for total, received in ((100, "2025-08-01T10:00:05+00:00"), (999, "2025-08-01T11:00:00+00:00")):
        _land(spark, [_created("d-1", 1, total, received)], landing)
        ingest.start_shop_ingest(spark, landing, secrets_df(spark), tables, str(tmp_path / "ck")).awaitTermination()
    got = ingest.read_table(spark, tables, "orders").collect()
    assert [(r["order_id"], r["total_minor"]) for r in got] == [(1, 100)]


def test_numeric_store_ids_stay_text(spark, tmp_path):
    upsert(spark.createDataFrame([("0012", 1, None)], "store_id string, order_id bigint, paid_at timestamp"), str(tmp_path), "paid_marks")
    assert [r["store_id"] for r in ingest.read_table(spark, str(tmp_path), "paid_marks").collect()] == ["0012"]
    assert list(tmp_path.glob("paid_marks/snapshot=*/store_id=0012"))


def test_new_checkpoint_keeps_what_an_earlier_stream_stored(spark, tmp_path):
    tables, landing = str(tmp_path / "tables"), str(tmp_path / "landing")
    for k in (1, 2, 3):
        _land(spark, [_created(f"d-{k}", k)], landing + str(k))
        ingest.start_shop_ingest(spark, landing + str(k), secrets_df(spark), tables, str(tmp_path / f"ck{k}")).awaitTermination()
        if k == 1:
            ingest.compact(spark, tables, "orders")
    assert sorted(r["order_id"] for r in ingest.read_table(spark, tables, "orders").collect()) == [1, 2, 3]


def test_many_batches_are_merged_and_a_retry_replaces_its_own(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(snapshots, "MERGE_AFTER", 3)
    marks = lambda k, day: spark.createDataFrame([("st-a", k, ts(f"2025-08-{day:02d}T00:00:00+00:00"))], "store_id string, order_id bigint, paid_at timestamp")
    for k in range(8):
        upsert(marks(k, 9), str(tmp_path), "paid_marks", f"w-{k}")
    upsert(marks(99, 9), str(tmp_path), "paid_marks", "w-7")
    got = sorted(r["order_id"] for r in ingest.read_table(spark, str(tmp_path), "paid_marks").collect())
    assert got == [0, 1, 2, 3, 4, 5, 6, 99] and len(list(tmp_path.glob("paid_marks/snapshot=*"))) >= 2


def test_dashboard_from_maintained_tables(spark, data_dir, tmp_path):
    root, tables = f"{data_dir}/sf0.001", str(tmp_path / "tables")
    for job in (jobs.shop_ingest, jobs.payment_ingest, jobs.order_sync, jobs.payment_sync, jobs.ad_spend_sync,
                jobs.shipment_sync, jobs.tracking_sync):
        job(spark, root, tables)
    got = reports.daily_finance_dashboard(spark, root, tables=tables)
    assert not any("webhook_deliveries" in f for f in got.inputFiles())
    assert diff(rows_of_spark(got), rows_of_spark(reports.daily_finance_dashboard(spark, root))) is None


def test_long_chain_of_orders_is_one_cluster(spark):
    n = 300
    known = spark.range(n + 1).selectExpr("'st-a' store_id", "id order_id", "cast(null as bigint) platform_order_id")
    ids = spark.range(n - 1).selectExpr("'st-a' store_id", "explode(array(id, id + 1)) order_id", "id platform_order_id")
    got = order_identity_clusters(known, ids).groupBy("cluster_id", "cluster_size").count().collect()
    assert sorted(tuple(r) for r in got) == [(0, n, n), (n, 1, 1)]


def test_other_session_zone_is_refused(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        with pytest.raises(ValueError, match="UTC"):
            Ledger(spark, "unused")
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_command_line_asks_for_the_folder_of_tables(monkeypatch):
    monkeypatch.setattr(sys, "argv", ["ledgerloom", "shop_ingest", "unused"])
    with pytest.raises(SystemExit):
        cli.main()

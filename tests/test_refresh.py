"""The refresh job: counts of what changed, no loss over any cut, nothing on a repeat. All rows are made up for the tests."""

import shutil

from pyspark.sql import functions as F

from builders import deliveries_df, delivery, order_body, secrets_df, ts
from ledgerloom import schemas
from ledgerloom.plans.refresh import refresh
from ledgerloom.streaming import ingest

AT = "2025-08-0{}T10:00:00+00:00"


def _landed(spark, folder, **tables):
    secrets_df(spark).write.parquet(f"{folder}/webhook_secrets.parquet")
    for name, schema in schemas.TABLES.items():
        if name != "webhook_secrets":
            rows = tables.get(name, [])
            (deliveries_df(spark, rows) if name == "webhook_deliveries" else spark.createDataFrame(rows, schema)).write.parquet(f"{folder}/{name}.parquet")


def _order(delivery_id, order_id, day, total=1000):
    return delivery("st-a", "shop", delivery_id, "orders/updated", AT.format(day), order_body(order_id, AT.format(day), AT.format(1), total))


def test_refreshes_count_what_they_change(spark, tmp_path):
    root, out = str(tmp_path / "landed"), str(tmp_path / "tables")
    at = lambda day: ts(AT.format(day))
    _landed(spark, root,
            webhook_deliveries=[_order("d-1", 1, 1), _order("d-2", 2, 1), _order("d-3", 1, 2, 500), _order("d-2", 2, 2, 7), _order("d-4", 3, 3)],
            order_pulls=[("st-a", 2, None, at(1), at(1), None, 1000, "INR", "paid", "unfulfilled", "p-1", at(2))],
            velocity_feed=[("st-a", "VX1", 1, "IN_TRANSIT", 50, at(1), at(3))],
            tracking_scans=[("st-a", "velocity", "VX1", "DELIVERED", at(2), None)])
    seen = lambda rows: {(r["table_name"], r["rows_total"], r["rows_new"], r["rows_changed"]) for r in rows.collect()}
    assert seen(refresh(spark, root, out, "2025-08-02T00:00:00Z")) == {("orders", 2, 2, 0)}
    # order 1 has a new total; order 2 got the same figures from a pull, and its repeated delivery counts for nothing
    assert seen(refresh(spark, root, out, "2025-08-03T00:00:00Z")) == {("orders", 2, 0, 1)}
    # the scan came a day before the shipment it belongs to
    assert seen(refresh(spark, root, out)) == {("orders", 3, 1, 0), ("shipments", 1, 1, 0)}
    assert seen(refresh(spark, root, out)) == {("orders", 3, 0, 0), ("shipments", 1, 0, 0)}


def test_failed_refresh_is_run_again(spark, tmp_path):
    root, out = str(tmp_path / "landed"), tmp_path / "tables"
    _landed(spark, root, webhook_deliveries=[_order("d-1", 1, 1), _order("d-2", 2, 1)])
    refresh(spark, root, str(out))
    shutil.rmtree(out / "refresh_positions")  # as if it had ended just before its last write
    assert [(r["rows_total"], r["rows_new"]) for r in refresh(spark, root, str(out)).collect()] == [(2, 2)]


def test_all_cores_check_what_lies_in_one_file(spark, tmp_path, monkeypatch):
    """A month's deliveries lie in one of four files; the tables made of them are written once they are decoded."""
    root, parts, held = str(tmp_path / "landed"), [], []
    _landed(spark, root, webhook_deliveries=[_order(f"d-{k}", k, 1 + k // 10) for k in range(40)])
    decoded = lambda: sum(x.numCachedPartitions() == x.numPartitions() for x in spark.sparkContext._jsc.sc().getRDDStorageInfo())
    before, make, upsert = decoded(), ingest.shop_tables, ingest.upsert
    monkeypatch.setattr(ingest, "shop_tables", lambda batch, *rest: parts.append(batch.select(F.spark_partition_id()).distinct().count()) or make(batch, *rest))
    monkeypatch.setattr(ingest, "upsert", lambda *a: held.append(decoded()) or upsert(*a))
    assert [r["rows_new"] for r in refresh(spark, root, str(tmp_path / "tables"), "2025-08-02T00:00:00Z").collect()] == [10]
    assert parts[0] > 1
    assert held and min(held) > before

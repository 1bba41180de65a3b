"""Jobs that write tables: a rerun with the same input writes the same table."""

from compare import diff, rows_of_spark
from ledgerloom.plans import jobs


def test_order_payment_and_ad_syncs_are_idempotent(spark, data_dir, tmp_path):
    root = f"{data_dir}/odd"
    out = str(tmp_path / "tables")
    jobs.shop_ingest(spark, root, out)
    jobs.payment_ingest(spark, root, out)
    for run in (jobs.order_sync, jobs.payment_sync, jobs.ad_spend_sync):
        first = rows_of_spark(run(spark, root, out))
        second = rows_of_spark(run(spark, root, out))
        assert diff(second, first) is None, run.__name__
    # the first load is a snapshot, and every sync added one batch without rewriting it
    names = sorted(x.name.split("=")[0] for x in (tmp_path / "tables/orders").iterdir() if x.name.startswith(("batch", "snapshot")))
    assert names == ["batch", "batch", "snapshot"]


def test_backfill_and_tracking_jobs_write_whole_tables(spark, data_dir, tmp_path):
    root = f"{data_dir}/sf0.001"
    out = str(tmp_path / "tables")
    orders = jobs.shop_ingest(spark, root, out)
    synced = jobs.order_sync(spark, root, out)
    filled = jobs.order_id_backfill(spark, root, out)
    assert filled.count() == synced.count() >= orders.count()
    shipments = jobs.shipment_sync(spark, root, out)
    tracked = jobs.tracking_sync(spark, root, out)
    assert tracked.count() == shipments.count()

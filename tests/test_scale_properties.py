"""Properties that matter at scale: hot keys, conservation, pruning, partial aggregation."""

from pyspark.sql import functions as F

from builders import delivery, deliveries_df, order_body, secrets_df
from ledgerloom.operators import webhooks
from ledgerloom.plans import reports
from ledgerloom.sources.tables import read_store_table


def test_hot_delivery_id_collapses_to_one_kept_copy(spark):
    # One delivery id redelivered many times, plus forgeries reusing it; all made up for the test.
    body = order_body(1, "2025-08-01T10:00:00+05:30", created="2025-08-01T10:00:00+05:30")
    rows = [delivery("st-a", "shop", "hot", "orders/create", f"2025-08-01T05:{m:02d}:{s:02d}+00:00", body)
            for m in range(60) for s in range(0, 60, 3)]
    rows += [delivery("st-a", "shop", "hot", "orders/create", "2025-08-01T04:00:00+00:00", body,
                      signature="cd" * 32)] * 50
    verified = webhooks.verify_webhooks(deliveries_df(spark, rows).repartition(8), secrets_df(spark))
    kept = webhooks.dedupe_deliveries(verified)
    assert kept.where("signature_ok").count() == 1
    assert kept.where("NOT signature_ok").count() == 50
    first = kept.where("signature_ok").first()
    assert str(first["received_at"]) == "2025-08-01 05:00:00"
    report = {r["outcome"]: r["rows"] for r in webhooks.reject_report(verified).collect()}
    assert report == {"accepted": 1, "duplicate": len(rows) - 51, "bad_signature": 50}


def test_every_landed_delivery_is_accounted_for(spark, data_dir):
    root = f"{data_dir}/odd"
    report = reports.delivery_reject_report(spark, root).groupBy("store_id", "source").agg(
        F.sum("rows").alias("n"))
    landed = read_store_table(spark, root, "webhook_deliveries").groupBy("store_id", "source").agg(
        F.count(F.lit(1)).alias("n"))
    assert sorted(report.collect()) == sorted(landed.collect())


def test_one_store_read_prunes_partitions(spark, data_dir, tmp_path):
    src = read_store_table(spark, f"{data_dir}/sf0.001", "webhook_deliveries")
    root = str(tmp_path)
    src.write.partitionBy("store_id").parquet(f"{root}/webhook_deliveries.parquet")
    sid = src.select(F.min("store_id")).first()[0]
    one = read_store_table(spark, root, "webhook_deliveries", store_id=sid)
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(store_id" in plan and f"(store_id#" in plan
    assert one.count() == src.where(F.col("store_id") == sid).count()
    assert one.select("store_id").distinct().count() == 1

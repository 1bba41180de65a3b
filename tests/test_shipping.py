from builders import ts
from compare import diff, rows_of_spark
from ledgerloom import schemas
from ledgerloom.operators import shipping
from ledgerloom.plans import jobs


def test_itl_parsing(spark):
    rows = [("st-a", " 123456789012 ", " 58 ", " In Transit ", " 72.50 ", ts("2025-08-01T00:00:00+00:00"),
             ts("2025-08-02T00:00:00+00:00")),
            ("st-a", "1", "12x", "", "65", ts("2025-08-01T00:00:00+00:00"), ts("2025-08-02T00:00:00+00:00")),
            ("st-a", "2", None, "ndr raised", "NA", ts("2025-08-01T00:00:00+00:00"), ts("2025-08-02T00:00:00+00:00")),
            ("st-a", "3", "1234567890123456789", "picked-up", "-", ts("2025-08-01T00:00:00+00:00"),
             ts("2025-08-02T00:00:00+00:00")),
            ("st-a", "4", "٣", "Delivered", "7.5", ts("2025-08-01T00:00:00+00:00"), ts("2025-08-02T00:00:00+00:00"))]
    got = [(r["awb"], r["order_id"], r["status"], r["freight_minor"])
           for r in shipping.normalize_itl(spark.createDataFrame(rows, schemas.ITL_FEED)).collect()]
    assert got == [("123456789012", 58, "in_transit", 7250), ("1", None, "unknown", 6500),
                   ("2", None, "unknown", None), ("3", None, "picked_up", None), ("4", None, "delivered", 750)]


def test_velocity_statuses(spark):
    rows = [("st-a", "VX1", 1, s, 5000, ts("2025-08-01T00:00:00+00:00"), ts("2025-08-02T00:00:00+00:00"))
            for s in ("PICKED_UP", "OUT_FOR_DELIVERY", "returned", "In-Transit", "RTO_INITIATED")]
    got = [r["status"] for r in shipping.normalize_velocity(spark.createDataFrame(rows, schemas.VELOCITY_FEED)).collect()]
    assert got == ["picked_up", "unknown", "returned", "in_transit", "unknown"]


def test_tracking_late_in_transit_after_delivery_changes_nothing(spark):
    ship = spark.createDataFrame(
        [("st-a", "velocity", "VX1", 1, "picked_up", ts("2025-08-01T00:00:00+00:00"), 5000,
          ts("2025-08-01T00:00:00+00:00"), False)],
        "store_id string, shipping_partner string, awb string, order_id bigint, status string, "
        "updated_at timestamp, freight_minor bigint, shipped_at timestamp, is_new boolean")
    scans = spark.createDataFrame([
        ("st-a", "velocity", "VX1 ", "DELIVERED ", ts("2025-08-03T00:00:00+00:00"), None),
        ("st-a", "velocity", "VX1", "IN_TRANSIT", ts("2025-08-04T00:00:00+00:00"), None),
        ("st-a", "velocity", "VX1", "misrouted", ts("2025-08-05T00:00:00+00:00"), None),
        ("st-a", "itl", "VX1", "returned", ts("2025-08-05T00:00:00+00:00"), None),  # other courier
    ], schemas.TRACKING_SCANS)
    got = shipping.sync_tracking(ship, scans).collect()
    assert len(got) == 1
    assert got[0]["status"] == "delivered"
    assert str(got[0]["delivered_at"]) == "2025-08-03 00:00:00"
    assert str(got[0]["updated_at"]) == "2025-08-03 00:00:00"


def test_shipment_sync_rerun_adds_nothing(spark, data_dir, tmp_path):
    root = f"{data_dir}/sf0.001"
    out = str(tmp_path / "tables")
    first = jobs.shipment_sync(spark, root, out)
    second = jobs.shipment_sync(spark, root, out)
    assert diff(rows_of_spark(second), rows_of_spark(first)) is None
    assert first.where("is_new").count() <= first.count()

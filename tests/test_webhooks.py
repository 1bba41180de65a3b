import hashlib
import hmac

from pyspark.sql import functions as F

from builders import delivery, deliveries_df, order_body, payment_body, secrets_df
from ledgerloom.functions.crypto import hmac_keys, hmac_sha256_hex
from ledgerloom.operators import webhooks


def test_hmac_matches_rfc4231_and_long_keys(spark):
    cases = [
        ("\x0b" * 20, "Hi There",
         "b0344c61d8db38535ca8afceaf0bf12b881dc200c9833da726e9376c2e32cff7"),
        ("Jefe", "what do ya want for nothing?",
         "5bdcc146bf60754e6a042426089575c75a003f089d2739839dec58b964ec3843"),
    ]
    long_key = "k" * 131
    msg = "Test Using Larger Than Block-Size Key - Hash Key First ✓ दुकान"
    cases.append((long_key, msg, hmac.new(long_key.encode(), msg.encode(), hashlib.sha256).hexdigest()))
    df = spark.createDataFrame([(k, m) for k, m, _ in cases], "k string, m string")
    ik, ok = hmac_keys(F.col("k"))
    got = [r[0] for r in df.select(hmac_sha256_hex(ik, ok, F.col("m"))).collect()]
    assert got == [h for _, _, h in cases]


def _intake(spark):
    good = order_body(1, "2025-08-01T10:00:00+05:30", created="2025-08-01T10:00:00+05:30")
    rows = [
        delivery("st-a", "shop", "d1", "orders/create", "2025-08-01T04:30:05+00:00", good),
        # redelivery of d1, later
        delivery("st-a", "shop", "d1", "orders/create", "2025-08-01T04:31:00+00:00", good),
        # forgery reusing d1's id, received before the real one
        delivery("st-a", "shop", "d1", "orders/create", "2025-08-01T04:30:00+00:00",
                 order_body(1, "2025-08-01T11:00:00+05:30", total=1), signature="ab" * 32),
        delivery("st-a", "shop", "d2", "products/update", "2025-08-01T05:00:00+00:00", {"id": 3}),
        delivery("st-a", "shop", "d3", "orders/updated", "2025-08-01T05:00:00+00:00", '{"order_id": 1, "upd'),
        delivery("st-a", "shop", "d4", "orders/updated", "2025-08-01T05:00:00+00:00",
                 {"updated_at": "2025-08-01T10:00:00+05:30"}),
        delivery("st-a", "shop", "d5", "orders/updated", "2025-08-01T05:00:00+00:00",
                 {"order_id": 1, "updated_at": None}),
        delivery("st-a", "shop", "d6", "orders/updated", "2025-08-01T05:00:00+00:00",
                 '{"order_id": 1, "updated_at": "2025-08-01T10:00:00+05:30"} trailing'),
        delivery("st-a", "shop", "d7", "orders/updated", "2025-08-01T05:00:00+00:00",
                 order_body(1, "2025-08-01T12:00:00+05:30", total=900), signature=None),
        # store st-b has no payment secret
        delivery("st-b", "payment", "p1", "payment.captured", "2025-08-01T05:00:00+00:00",
                 payment_body("payment.captured", 1754024400, "pay_1", 1)),
    ]
    # upper-case signature is accepted
    up = delivery("st-a", "shop", "d8", "orders/updated", "2025-08-01T06:00:00+00:00",
                  order_body(1, "2025-08-01T11:30:00+05:30", total=800))
    rows.append(up[:6] + (up[6].upper(),))
    return webhooks.verify_webhooks(deliveries_df(spark, rows), secrets_df(spark))


def test_rejects_and_duplicates_are_accounted(spark):
    verified = _intake(spark)
    report = {(r["store_id"], r["source"], r["outcome"]): r["rows"]
              for r in webhooks.reject_report(verified).collect()}
    assert report == {
        ("st-a", "shop", "accepted"): 2,  # d1 and d8
        ("st-a", "shop", "duplicate"): 1,
        ("st-a", "shop", "bad_signature"): 2,  # forgery and null signature
        ("st-a", "shop", "unknown_topic"): 1,
        ("st-a", "shop", "malformed_json"): 2,  # truncated and trailing text
        ("st-a", "shop", "missing_key"): 2,  # no order_id, null updated_at
        ("st-b", "payment", "bad_signature"): 1,
    }
    assert sum(report.values()) == verified.count()


def test_forgery_never_displaces_the_real_delivery(spark):
    shop = webhooks.decode_shop_webhooks(webhooks.dedupe_deliveries(_intake(spark)))
    d1 = shop.where("delivery_id = 'd1' AND reject_reason IS NULL").collect()
    assert len(d1) == 1 and d1[0]["total_minor"] == 1000
    assert str(d1[0]["event_ts"]) == "2025-08-01 04:30:00"
    bad = {r["delivery_id"]: r["reject_reason"] for r in shop.where("reject_reason IS NOT NULL").collect()}
    assert bad == {"d1": "bad_signature", "d2": "unknown_topic", "d3": "malformed_json",
                   "d4": "missing_key", "d5": "missing_key", "d6": "malformed_json",
                   "d7": "bad_signature"}
    rejected = shop.where("reject_reason IS NOT NULL").select("order_id", "event_ts", "total_minor")
    assert rejected.where("order_id IS NOT NULL OR event_ts IS NOT NULL OR total_minor IS NOT NULL").count() == 0


def test_payment_decode_types_epoch_and_entities(spark):
    body = payment_body("payment.captured", 1751359240, "pay_9", 42, amount=100, fee=2)
    rows = [delivery("st-a", "payment", "e1", "payment.captured", "2025-07-01T08:41:00+00:00", body),
            delivery("st-a", "payment", "e2", "refund.created", "2025-07-01T08:41:00+00:00",
                     {"event": "refund.created", "created_at": 1751359300,
                      "refund": {"id": "rf1", "payment_id": "pay_9", "amount": 50}}),
            delivery("st-a", "payment", "e3", "settlement.processed", "2025-07-03T08:41:00+00:00",
                     {"event": "settlement.processed", "created_at": 1751537046,
                      "settlement": {"id": "s1", "amount": 98, "fees": 2, "capture_date": "2025-07-01"}})]
    verified = webhooks.verify_webhooks(deliveries_df(spark, rows), secrets_df(spark))
    ev = {r["delivery_id"]: r for r in
          webhooks.decode_payment_webhooks(webhooks.dedupe_deliveries(verified)).collect()}
    assert ev["e1"]["reject_reason"] is None and ev["e1"]["amount_minor"] == 100
    assert str(ev["e1"]["event_ts"]) == "2025-07-01 08:40:40"
    assert ev["e2"]["reject_reason"] == "missing_key"  # refund without order_id
    assert ev["e3"]["capture_date"].isoformat() == "2025-07-01" and ev["e3"]["fee_minor"] == 2

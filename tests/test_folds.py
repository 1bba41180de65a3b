"""Order, payment and refund folds: hand-written cases and fold properties."""

import random

from builders import delivery, deliveries_df, order_body, payment_body, secrets_df, ts
from compare import diff, rows_of_spark
from ledgerloom import schemas
from ledgerloom.operators import orders, payments, webhooks

T0 = "2025-08-01T10:00:00+05:30"


def _events(spark, rows):
    v = webhooks.verify_webhooks(deliveries_df(spark, rows), secrets_df(spark))
    d = webhooks.dedupe_deliveries(v)
    return webhooks.decode_shop_webhooks(d), webhooks.decode_payment_webhooks(d)


def _order_rows():
    return [
        # order 1: update arrives before its create
        delivery("st-a", "shop", "u1", "orders/updated", "2025-08-01T06:00:00+00:00",
                 order_body(1, "2025-08-01T11:00:00+05:30", created=T0, total=900, pid=77)),
        delivery("st-a", "shop", "c1", "orders/create", "2025-08-01T07:00:00+00:00",
                 order_body(1, T0, created=T0, total=1000)),
        # order 2: cancel, then a later update that no longer carries cancelled_at
        delivery("st-a", "shop", "c2", "orders/create", "2025-08-01T05:00:00+00:00",
                 order_body(2, T0, created=T0, total=500)),
        delivery("st-a", "shop", "x2", "orders/cancelled", "2025-08-01T06:00:00+00:00",
                 order_body(2, "2025-08-01T11:00:00+05:30", created=T0, total=500,
                            cancelled="2025-08-01T11:00:00+05:30")),
        delivery("st-a", "shop", "u2", "orders/updated", "2025-08-01T07:00:00+00:00",
                 order_body(2, "2025-08-01T12:00:00+05:30", created=T0, total=450)),
        # order 3: two versions with one timestamp; the greater delivery id wins
        delivery("st-a", "shop", "a3", "orders/updated", "2025-08-01T05:00:00+00:00",
                 order_body(3, T0, created=T0, total=300)),
        delivery("st-a", "shop", "b3", "orders/updated", "2025-08-01T05:00:01+00:00",
                 order_body(3, T0, created=T0, total=301)),
        # same order id in another store stays separate
        delivery("st-b", "shop", "c1b", "orders/create", "2025-08-01T05:00:00+00:00",
                 order_body(1, T0, created=T0, total=5)),
    ]


def test_order_fold_rules(spark):
    shop, _ = _events(spark, _order_rows())
    got = {(r["store_id"], r["order_id"]): r for r in orders.current_orders(shop).collect()}
    o1 = got[("st-a", 1)]
    assert o1["total_minor"] == 900 and o1["platform_order_id"] == 77
    assert o1["created_at"] == ts(T0).replace(tzinfo=None)
    o2 = got[("st-a", 2)]
    assert o2["total_minor"] == 450 and o2["cancelled_at"] is not None
    assert got[("st-a", 3)]["total_minor"] == 301
    assert got[("st-b", 1)]["total_minor"] == 5


def test_pull_never_overwrites_newer_state(spark):
    shop, _ = _events(spark, _order_rows())
    pulls = spark.createDataFrame([
        ("st-a", 1, None, ts(T0), ts("2025-08-01T10:30:00+05:30"), None, 950, "INR", "paid",
         "unfulfilled", "pull-old", ts("2025-08-02T00:00:00+00:00")),
        ("st-a", 3, None, ts(T0), ts(T0), None, 299, "INR", "paid", "unfulfilled", "pull-tie",
         ts("2025-08-02T00:00:00+00:00")),
        ("st-a", 9, None, ts(T0), ts(T0), None, 10, "INR", "paid", "unfulfilled", "pull-new",
         ts("2025-08-02T00:00:00+00:00")),
    ] * 2, schemas.ORDER_PULLS)
    synced = orders.sync_orders(orders.order_versions_from_events(shop), pulls)
    got = {r["order_id"]: r["total_minor"] for r in synced.where("store_id = 'st-a'").collect()}
    assert got[1] == 900  # the pull is older than the update
    assert got[3] == 299  # same time: a pull ranks above a webhook
    assert got[9] == 10  # order seen only in pulls
    again = orders.sync_orders(synced.select(*orders.ORDER_VERSION_COLUMNS), pulls)
    assert diff(rows_of_spark(again), rows_of_spark(synced)) is None


def test_fold_is_order_and_batch_independent(spark):
    rows = _order_rows()
    shop, _ = _events(spark, rows)
    whole = orders.current_orders(shop)
    rnd = random.Random(7)
    shuffled = rows[:] + rows[:3]
    rnd.shuffle(shuffled)
    a, b = shuffled[: len(shuffled) // 2], shuffled[len(shuffled) // 2:]
    parts = [orders.current_orders(_events(spark, part)[0]) for part in (a, b)]
    refolded = orders.fold_orders(parts[0].unionByName(parts[1]))
    assert diff(rows_of_spark(refolded), rows_of_spark(whole)) is None


def test_capture_beats_failure_and_refunds_count_once(spark):
    rows = [
        delivery("st-a", "payment", "e1", "payment.captured", "2025-08-01T05:00:00+00:00",
                 payment_body("payment.captured", 1754024400, "pay_1", 1, amount=100)),
        delivery("st-a", "payment", "e2", "payment.failed", "2025-08-01T06:00:00+00:00",
                 payment_body("payment.failed", 1754028000, "pay_1", 1, amount=100)),
        # refund before its payment, two partial refunds, one sent twice
        delivery("st-a", "payment", "r0", "refund.created", "2025-08-01T04:00:00+00:00",
                 {"event": "refund.created", "created_at": 1754020000,
                  "refund": {"id": "rf0", "payment_id": "pay_2", "order_id": 2, "amount": 30}}),
        delivery("st-a", "payment", "r1", "refund.created", "2025-08-02T04:00:00+00:00",
                 {"event": "refund.created", "created_at": 1754107200,
                  "refund": {"id": "rf1", "payment_id": "pay_1", "order_id": 1, "amount": 20}}),
        delivery("st-a", "payment", "r2", "refund.created", "2025-08-02T05:00:00+00:00",
                 {"event": "refund.created", "created_at": 1754110800,
                  "refund": {"id": "rf2", "payment_id": "pay_1", "order_id": 1, "amount": 30}}),
        delivery("st-a", "payment", "r2b", "refund.created", "2025-08-02T06:00:00+00:00",
                 {"event": "refund.created", "created_at": 1754110800,
                  "refund": {"id": "rf2", "payment_id": "pay_1", "order_id": 1, "amount": 30}}),
        delivery("st-a", "payment", "e3", "payment.captured", "2025-08-02T05:00:00+00:00",
                 payment_body("payment.captured", 1754110000, "pay_2", 2, amount=70)),
    ]
    _, pay = _events(spark, rows)
    p = payments.current_payments(pay)
    assert {r["payment_id"]: r["status"] for r in p.collect()} == {"pay_1": "captured", "pay_2": "captured"}
    refunds = payments.refunds_log(pay)
    assert refunds.count() == 3
    net = {r["payment_id"]: (r["refunded_minor"], r["refunds"], r["net_minor"])
           for r in payments.apply_refunds(p, refunds).collect()}
    assert net == {"pay_1": (50, 2, 50), "pay_2": (30, 1, 40)}


def test_one_rupee_payment_is_one_hundred_minor_units(spark):
    rows = [delivery("st-a", "payment", "one", "payment.captured", "2025-08-01T05:00:00+00:00",
                     payment_body("payment.captured", 1754024400, "pay_r1", 5, amount=100, fee=0))]
    _, pay = _events(spark, rows)
    got = payments.current_payments(pay).collect()
    assert [(r["amount_minor"], r["status"]) for r in got] == [(100, "captured")]


def test_backfill_labels(spark):
    o = spark.createDataFrame([("st-a", 1, 11), ("st-a", 2, None), ("st-a", 3, None), ("st-a", 4, None)],
                              "store_id string, order_id bigint, platform_order_id bigint")
    m = spark.createDataFrame([
        ("st-a", 2, 22, "export", ts(T0)), ("st-a", 2, 22, "search", ts(T0)),
        ("st-a", 3, 31, "export", ts(T0)), ("st-a", 3, 32, "export", ts(T0)),
        ("st-a", 1, 99, "export", ts(T0)), ("st-a", 8, 88, "export", ts(T0))], schemas.ORDER_ID_MAP)
    got = {r["order_id"]: (r["platform_order_id"], r["backfill_status"])
           for r in orders.backfill_order_ids(o, m).collect()}
    assert got == {1: (11, "present"), 2: (22, "filled"), 3: (None, "ambiguous"), 4: (None, "unmatched")}

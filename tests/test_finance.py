from pyspark.sql import functions as F

from builders import ts
from ledgerloom import schemas
from ledgerloom.operators import finance
from ledgerloom.plans.ledger import Ledger
from ledgerloom.plans import reports


def _empty(spark, ddl):
    return spark.createDataFrame([], ddl)


def test_business_day_boundary_in_store_zone(spark):
    reg = spark.createDataFrame([("s", "S", "Asia/Kolkata", "INR", "act_1", None)], schemas.STORE_REGISTRY)
    orders = spark.createDataFrame(
        [("s", 1, ts("2025-08-01T18:29:59+00:00"), None, 100),
         ("s", 2, ts("2025-08-01T18:30:00+00:00"), None, 200)],
        "store_id string, order_id bigint, created_at timestamp, cancelled_at timestamp, total_minor bigint")
    pay = _empty(spark, "store_id string, status string, event_ts timestamp, amount_minor bigint")
    ref = _empty(spark, "store_id string, refunded_at timestamp, amount_minor bigint")
    ads = _empty(spark, "store_id string, spend_date date, spend_minor bigint")
    ship = _empty(spark, "store_id string, shipped_at timestamp, freight_minor bigint")
    got = {str(r["business_day"]): r["sales_minor"]
           for r in finance.daily_finance_summary(reg, orders, pay, ref, ads, ship).collect()}
    assert got == {"2025-08-01": 100, "2025-08-02": 200}


def test_dashboard_conserves_money(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    lg = Ledger(spark, root)
    dash = reports.daily_finance_dashboard(spark, root).agg(
        *[F.sum(c).alias(c) for c in ("sales_minor", "captured_minor", "refunded_minor", "ad_spend_minor",
                                      "freight_minor", "orders_created", "orders_cancelled")]).first()
    o = lg.orders.where(F.col("created_at").isNotNull())
    assert dash["orders_created"] == o.count()
    assert dash["orders_cancelled"] == lg.orders.where(F.col("cancelled_at").isNotNull()).count()
    assert dash["sales_minor"] == o.where(F.col("cancelled_at").isNull()).agg(F.sum("total_minor")).first()[0]
    assert dash["captured_minor"] == lg.payments.where("status = 'captured'").agg(F.sum("amount_minor")).first()[0]
    assert dash["refunded_minor"] == lg.refunds.agg(F.sum("amount_minor")).first()[0]
    assert dash["ad_spend_minor"] == lg.ad_spend.agg(F.sum("spend_minor")).first()[0]
    assert dash["freight_minor"] == lg.tracked_shipments.where("shipped_at IS NOT NULL").agg(
        F.sum("freight_minor")).first()[0]


def test_one_store_read_changes_only_that_store(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    first = reports.store_scoped_read(spark, root).select("store_id").distinct().collect()
    assert len(first) == 1
    sid = first[0][0]
    one = reports.daily_finance_dashboard(spark, root, store_id=sid)
    whole = reports.daily_finance_dashboard(spark, root).where(F.col("store_id") == sid)
    assert sorted(one.collect()) == sorted(whole.collect())


def test_monthly_rollup_levels_add_up(spark, data_dir):
    roll = reports.finance_monthly_rollup(spark, f"{data_dir}/sf0.001")
    total = roll.where("level = 'all'").first()
    per_store = roll.where("level = 'store'").agg(F.sum("sales_minor")).first()[0]
    per_month = roll.where("level = 'store_month'").agg(F.sum("sales_minor")).first()[0]
    assert total["sales_minor"] == per_store == per_month
    assert total["store_id"] is None and total["month"] is None


def test_one_new_delivery_changes_only_its_store(spark, data_dir):
    import json

    from builders import sign
    from ledgerloom.sources.tables import Tables

    root = f"{data_dir}/sf0.001"
    base = Tables(spark, root)
    store, secret = base.webhook_secrets.where("source = 'shop'").orderBy("store_id").first()[0::2]
    # A made-up order for the test, signed with the store's secret from the sample tables.
    body = json.dumps({"order_id": 999999999, "platform_order_id": None,
                       "created_at": "2025-09-15T10:00:00+00:00", "updated_at": "2025-09-15T10:00:00+00:00",
                       "cancelled_at": None, "total_minor": 12345, "currency": "INR"})
    extra = spark.createDataFrame(
        [(store, "shop", "extra-1", "orders/create", ts("2025-09-15T10:00:05+00:00"), body, sign(secret, body))],
        schemas.WEBHOOK_DELIVERIES)

    class WithExtra(Tables):
        def __getattr__(self, table):
            df = super().__getattr__(table)
            return df.unionByName(extra) if table == "webhook_deliveries" else df

    before = {(r["store_id"], r["business_day"]): r for r in Ledger(spark, root).daily.collect()}
    lg = Ledger(spark, root)
    lg.t = WithExtra(spark, root)
    after = {(r["store_id"], r["business_day"]): r for r in lg.daily.collect()}
    changed = {k for k in set(before) | set(after) if before.get(k) != after.get(k)}
    assert changed and all(k[0] == store for k in changed)
    delta = sum(r["sales_minor"] for k, r in after.items() if k[0] == store) - sum(
        r["sales_minor"] for k, r in before.items() if k[0] == store)
    assert delta == 12345

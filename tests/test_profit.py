"""Profit, product pairs, ledger and month ends on rows that are made up for the tests."""

import datetime as dt
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from builders import deliveries_df, delivery, secrets_df, ts
from ledgerloom.operators import ads, baskets, books, health, profit, webhooks

DAY = dt.date(2025, 8, 10)
LINES = "store_id string, order_id long, line_id long, product_id long, title string, quantity long, amount_minor long, pulled_at timestamp"
ORDERS = "store_id string, order_id long, business_day date, cancelled boolean, total_minor long"


def test_costs_hold_until_the_next_one(frame):
    costs = frame([("a", 1, dt.date(2025, 8, 1), 10), ("a", 1, dt.date(2025, 8, 10), 20), ("a", 1, dt.date(2025, 8, 10), 20), ("a", 1, dt.date(2025, 9, 1), 99)],
                  "store_id string, product_id long, valid_from date, unit_cost_minor long")
    rows = [("a", 1, dt.date(2025, 7, 31)), ("a", 1, dt.date(2025, 8, 9)), ("a", 1, DAY), ("a", 1, DAY), ("a", 2, DAY), ("a", None, DAY), ("b", 1, DAY), ("a", 1, None)]
    got = profit.with_unit_cost(frame(rows, "store_id string, product_id long, business_day date"), costs).collect()
    assert sorted((str(r.store_id), str(r.product_id), str(r.business_day), str(r.unit_cost_minor)) for r in got) == sorted(
        (str(s), str(p), str(d), str(c)) for (s, p, d), c in zip(rows, [None, 10, 20, 20, None, None, None, None]))


def test_order_profit_with_removed_lines_and_cancelled_orders(frame):
    at = ts("2025-08-11T00:00:00+00:00")
    later = at + dt.timedelta(days=1)
    dated = frame([("a", 1, DAY, False, 1000), ("a", 2, DAY, True, 500), ("a", 3, None, False, 70)], ORDERS)
    lines = frame([("a", 1, 11, 1, "x", 2, 600, at), ("a", 1, 12, 1, "x", 1, 300, at), ("a", 1, 12, 1, "x", 0, 0, later), ("a", 1, 13, None, None, 1, 100, at),
                   ("a", 2, 21, 1, "x", 1, 500, at), ("a", 3, 31, 1, "x", 1, 70, at), ("a", 9, 91, 1, "x", 1, 1, at)], LINES)
    costs = frame([("a", 1, dt.date(2025, 1, 1), 100)], "store_id string, product_id long, valid_from date, unit_cost_minor long")
    costed = profit.costed_lines(dated, lines, costs)
    amounts = "store_id string, order_id long, amount_minor long"
    got = profit.order_profit(dated, costed, frame([("a", 1, 50), ("a", 1, 25), ("a", 2, 500), ("a", None, 7)], amounts),
                              frame([("a", 1, "captured", 20), ("a", 1, "failed", 9), ("a", 2, "captured", 10)], "store_id string, order_id long, status string, fee_minor long"),
                              frame([("a", 1, 40), ("a", 2, None), ("a", 2, 30)], "store_id string, order_id long, freight_minor long"))
    assert sorted(tuple(r)[1:] for r in got.collect()) == [
        (1, DAY, False, 1000, 75, 200, 100, 20, 40, 665), (2, DAY, True, 0, 0, 0, 0, 10, 30, -40), (3, None, False, 70, 0, 0, 70, 0, 0, 70)]
    margins = {r.product_id: (r.orders, r.units, r.sales_minor, r.cost_minor, r.uncosted_minor, r.margin) for r in profit.product_margins(costed).collect()}
    assert margins == {1: (2, 3, 670, 200, 70, pytest.approx(400 / 600)), None: (1, 1, 100, 0, 100, None)}


def test_pairs_of_large_baskets_equal_a_plain_count(frame):
    orders = {1: range(60), 2: (3, 5), 3: (5,), 4: (5, 3, 7)}
    want = {}
    for items in orders.values():
        for pair in combinations(sorted(items), 2):
            want[pair] = want.get(pair, 0) + 1
    each = lambda p: sum(p in items for items in orders.values())
    rows = frame([("a", o, p) for o, items in orders.items() for p in items], "store_id string, order_id long, product_id long")
    got = {(r.product_a, r.product_b): r for r in baskets.bought_together(rows, block=7).collect()}
    assert {k: r.baskets_both for k, r in got.items()} == want
    assert all((r.baskets_a, r.baskets_b) == (each(a), each(b)) and r.lift == pytest.approx(want[a, b] * 4 / (each(a) * each(b))) for (a, b), r in got.items())


def test_a_document_that_does_not_balance_stops_the_job(frame):
    rows = frame([("a", "d-1", 5), ("a", "d-2", None)], "store_id string, id string, amount long")
    post = lambda credit: books.post(rows, "sale", F.col("id"), F.lit(DAY), {"cash": F.col("amount"), "sales": credit})
    assert sorted(r.amount_minor for r in post(-F.col("amount")).collect()) == [-5, 0, 0, 5]
    with pytest.raises(Exception, match="sale does not balance: d-1"):
        post(F.lit(0)).collect()


def test_states_at_closes_are_separate(frame):
    first, last = ts("2025-07-20T00:00:00+00:00"), ts("2025-09-02T00:00:00+00:00")
    closes = books.closes_between(first, last)
    assert [x.date().isoformat() for x in closes] == ["2025-08-05", "2025-09-05"]
    rows = frame([("a", closes[0] - dt.timedelta(seconds=1), 1), ("a", closes[0], 10)], "store_id string, at timestamp, n long")
    sums = {r.store_id: r.n for r in books.as_of_closes(rows, "at", closes).groupBy("store_id").agg(F.sum("n").alias("n")).collect()}
    assert sums == {"0|a": 1, "1|a": 11}
    monthly = frame([("0|a", dt.date(2025, 7, 1), 1), ("1|a", dt.date(2025, 7, 1), 11), ("1|a", dt.date(2025, 8, 1), 4), ("1|a", dt.date(2025, 10, 1), 6)],
                    "store_id string, month date, x long")
    got = sorted((r.month.month, r.closed_minor, r.current_minor, r.difference_minor) for r in books.restatements(monthly, closes, {"x": "x"}).collect())
    assert got == [(7, 1, 11, 10), (8, 4, 4, 0), (10, 6, 6, 0)]


def test_later_results_replace_higher_ones(frame):
    at = ts("2025-08-11T00:00:00+00:00")
    spend = frame([("a", 1, DAY, 100, "name")], "store_id string, campaign_id long, spend_date date, spend_minor long, campaign_name string")
    pulls = frame([("a", 1, DAY, 5, 900, at), ("a", 1, DAY, 4, 250, at + dt.timedelta(days=1)), ("a", 2, DAY, 0, 0, at)],
                  "store_id string, campaign_id long, result_date date, purchases long, purchase_value_minor long, pulled_at timestamp")
    got = {r.campaign_id: tuple(r)[3:] for r in ads.campaign_returns(spend, pulls).collect()}
    assert got == {1: ("name", 100, 4, 250, 2.5, 25.0), 2: (None, 0, 0, 0, None, None)}


def test_records_without_webhooks_are_missed(frame):
    at = ts("2025-08-11T23:00:00+00:00")
    orders = frame([("a", at, True), ("a", at, False), ("a", None, False)], "store_id string, created_at timestamp, by_webhook boolean")
    got = {(r.record, r.day): (r.records, r.missed, r.missed_share) for r in health.missed_webhooks(orders, orders.withColumnRenamed("created_at", "event_ts").limit(0)).collect()}
    assert got == {("order", at.date()): (2, 1, 0.5), ("order", None): (1, 1, 1.0)}


def test_only_one_whole_object_is_a_body(spark):
    """Deliberately broken bodies, made up for the test."""
    good = '{"order_id": 1, "updated_at": "2025-08-01T10:00:00+00:00"}'
    bodies = [good, good + good, good + " more}", good + "] }", good + "," + good, "[" + good + "]", "{}", " " + good + "\n"]
    rows = [delivery("st-a", "shop", f"d-{k}", "orders/create", "2025-08-01T10:00:00+00:00", body) for k, body in enumerate(bodies)]
    paid = {"event": "payment.captured", "created_at": 1754042400, "payment": "text"}
    rows.append(delivery("st-a", "payment", "p-1", "payment.captured", "2025-08-01T10:00:00+00:00", paid))
    checked = webhooks.dedupe_deliveries(webhooks.verify_webhooks(deliveries_df(spark, rows), secrets_df(spark)))
    got = {r.delivery_id: r.reject_reason for r in webhooks.decode_shop_webhooks(checked).collect()}
    assert [got[f"d-{k}"] for k in range(8)] == [None, *["malformed_json"] * 5, "missing_key", None]
    assert [r.reject_reason for r in webhooks.decode_payment_webhooks(checked).collect()] == ["missing_key"]

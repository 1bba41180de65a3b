"""Literal input rows for tests.  All stores, secrets and events are made up for the tests."""

from __future__ import annotations

import datetime as dt
import hashlib
import hmac
import json

from ledgerloom import schemas

UTC = dt.timezone.utc

# Made-up secrets for the tests.
SECRETS = [("st-a", "shop", "whsec_test_a"), ("st-a", "payment", "rzs_test_a"),
           ("st-b", "shop", "whsec_test_b")]


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).astimezone(UTC)


def sign(secret: str, body: str) -> str:
    return hmac.new(secret.encode(), body.encode(), hashlib.sha256).hexdigest()


def secret_of(store: str, source: str) -> str | None:
    for s, src, sec in SECRETS:
        if s == store and src == source:
            return sec
    return None


def delivery(store, source, delivery_id, topic, received, body, signature="auto"):
    if not isinstance(body, str):
        body = json.dumps(body)
    if signature == "auto":
        sec = secret_of(store, source)
        signature = sign(sec, body) if sec else "00" * 32
    return (store, source, delivery_id, topic, ts(received), body, signature)


def order_body(order_id, updated, created=None, total=1000, cancelled=None, pid=None, currency="INR"):
    return {"order_id": order_id, "platform_order_id": pid, "created_at": created,
            "updated_at": updated, "cancelled_at": cancelled, "total_minor": total,
            "currency": currency}


def payment_body(event, epoch, pid, order_id, amount=100, fee=2, method="upi"):
    return {"event": event, "created_at": epoch,
            "payment": {"id": pid, "order_id": order_id, "amount": amount, "fee": fee,
                        "currency": "INR", "status": event.split(".")[-1], "method": method}}


def deliveries_df(spark, rows):
    return spark.createDataFrame(rows, schemas.WEBHOOK_DELIVERIES)


def secrets_df(spark, rows=None):
    return spark.createDataFrame(rows if rows is not None else SECRETS, schemas.WEBHOOK_SECRETS)

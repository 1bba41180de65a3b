"""Webhook intake: verify signatures, keep first copies, decode JSON bodies.

Deliveries land as rows (store_id, source, delivery_id, topic, received_at,
body, signature).  Nothing is dropped silently: every row either becomes an
accepted event or carries a ``reject_reason``.

Scale notes
-----------
* The secrets table has one row per store and source; it is size-checked and
  broadcast, so the signature check is a map-side join with no shuffle of the
  (large) deliveries.
* First-copy choice is one aggregation on the delivery key (store_id,
  source, delivery_id): repeats collapse on the map side before the shuffle,
  so neither a hot store nor a hot delivery id concentrates in one task.
* Each body is parsed exactly once, into string leaves, and typed with
  ``try_cast`` so one bad row cannot fail a job under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.functions.crypto import hmac_keys, hmac_sha256_hex
from ledgerloom.functions.sizing import broadcast_if_small

SHOP_ORDER_TOPICS = ("orders/create", "orders/updated", "orders/cancelled")
SHOP_FULFILLMENT_TOPICS = ("fulfillments/create", "fulfillments/update")
SHOP_TOPICS = SHOP_ORDER_TOPICS + SHOP_FULFILLMENT_TOPICS
PAYMENT_ATTEMPT_TOPICS = ("payment.captured", "payment.failed")
PAYMENT_ENTITY_TOPICS = PAYMENT_ATTEMPT_TOPICS + ("order.paid",)
PAYMENT_TOPICS = PAYMENT_ENTITY_TOPICS + ("refund.created", "settlement.processed")

REJECT_REASONS = ("bad_signature", "unknown_topic", "malformed_json", "missing_key")

_S = T.StringType()
_END = "_end"


def _strings(*names: str) -> list[T.StructField]:
    return [T.StructField(n, _S, True) for n in names]


# Bodies are parsed with string leaves: any JSON scalar is accepted as text
# and typed afterwards, so "malformed" means only "not one JSON object".
SHOP_BODY = T.StructType(_strings(
    "order_id", "platform_order_id", "created_at", "updated_at", "cancelled_at",
    "total_minor", "currency", "fulfillment_id", "status", "tracking_company",
    "tracking_number", _END))
PAYMENT_BODY = T.StructType(_strings("event", "created_at") + [
    T.StructField("payment", T.StructType(_strings(
        "id", "order_id", "amount", "fee", "currency", "status", "method")), True),
    T.StructField("refund", T.StructType(_strings(
        "id", "payment_id", "order_id", "amount", "currency")), True),
    T.StructField("settlement", T.StructType(_strings(
        "id", "amount", "fees", "capture_date", "utr")), True),
    T.StructField(_END, _S, True),
])
_JSON_OPTIONS = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


# --------------------------------------------------------------------------
# Signature check


def verify_webhooks(deliveries: DataFrame, secrets: DataFrame) -> DataFrame:
    """Add ``signature_ok``: the signature equals the hex HMAC-SHA256 of the body.

    The secret is the one of the delivery's store and source.  A missing
    secret or signature gives false; letter case of the signature is ignored;
    the body is hashed exactly as stored.
    """
    keys = (secrets.where(F.col("secret").isNotNull())
            .dropDuplicates(["store_id", "source"])
            .select("store_id", "source", *[
                k.alias(n) for k, n in zip(hmac_keys(F.col("secret")), ("_ikey", "_okey"))]))
    joined = deliveries.join(broadcast_if_small(keys), ["store_id", "source"], "left")
    expected = hmac_sha256_hex(F.col("_ikey"), F.col("_okey"), F.col("body"))
    ok = F.coalesce(F.lower(F.col("signature")) == expected, F.lit(False))
    return joined.select(*deliveries.columns, ok.alias("signature_ok"))


# --------------------------------------------------------------------------
# First-copy choice

#: Enough to choose a first copy where its signature isn't wanted: signed copies of one body differ there in letter case alone.
WITHOUT_SIGNATURE = ("received_at", "body", "topic")

def first_copies(verified: DataFrame, order: tuple[str, ...] = ("received_at", "body", "topic", "signature")) -> DataFrame:
    """One row per kept delivery; ``copies`` is the number of signed copies.

    Signed rows of one (store_id, source, delivery_id) collapse to the
    earliest ``received_at``, then the smallest body (byte order of UTF-8,
    which is code point order), then topic and signature.  Unsigned rows
    never compete, so a forgery reusing a real delivery id cannot displace
    it: each carries its own row id in the grouping key and passes through
    alone (``copies`` 1).

    This is one aggregation: partial aggregation collapses redeliveries on
    the map side, so even a delivery id sent millions of times reaches the
    shuffle as one row per map task, and unsigned rows spread by their row
    id; no key concentrates in one task.  Each row crosses the shuffle with the
    columns of ``order`` alone, and with each of them once.
    """
    row_id = F.when(~F.col("signature_ok"), F.monotonically_increasing_id()).alias("_row")
    g = verified.groupBy("store_id", "source", "delivery_id", "signature_ok", row_id)
    kept = [f"_f.{c}" for c in ("topic", "received_at", "body", "signature") if c in order]
    return g.agg(F.min(F.struct(*order)).alias("_f"), F.count(F.lit(1)).alias("copies")).select(
        "store_id", "source", "delivery_id", *kept, "signature_ok", "copies")


def dedupe_deliveries(verified: DataFrame) -> DataFrame:
    """Keep the first signed copy of each delivery plus every unsigned row."""
    return first_copies(verified, WITHOUT_SIGNATURE).select(
        "store_id", "source", "delivery_id", "topic", "received_at", "body", "signature_ok")


# --------------------------------------------------------------------------
# Decoding


def _parse(body: Column, schema: T.StructType) -> Column:
    """The body as the first element of an array, before an end mark. Text after the object would make more
    elements or hide the mark, so only a complete object gives exactly these two."""
    size = F.length(body).cast("string")
    return F.from_json(F.concat(F.lit("["), body, F.lit(f',{{"{_END}":"'), size, F.lit('"}]')), T.ArrayType(schema), _JSON_OPTIONS)


def _malformed(body: Column, parsed: Column) -> Column:
    """True unless the body is one complete JSON object."""
    whole = (F.size(parsed) == 2) & F.get(parsed, F.lit(0)).isNotNull() & (F.get(parsed, F.lit(1))[_END] == F.length(body).cast("string"))
    return ~F.coalesce(whole, F.lit(False))


def _ts_text(c: Column) -> Column:
    return c.try_cast("timestamp")


def _long(c: Column) -> Column:
    return c.try_cast("bigint")


def _epoch_seconds(c: Column) -> Column:
    return F.timestamp_seconds(c.try_cast("decimal(20,6)"))


def _emit(df: DataFrame, *cols) -> DataFrame:
    """Project ``cols`` through one generated struct per row.

    Filters on the decoded columns (such as "accepted events only") would
    otherwise be pushed below the projection and re-parse every body once per
    reference; a generator is a barrier to that pushdown, so each body is
    parsed exactly once.
    """
    named = [F.col(c) if isinstance(c, str) else c for c in cols]
    return df.select(F.inline(F.array(F.struct(*named))))


def _reason(signature_ok: Column, known_topic: Column, malformed: Column,
            missing: Column) -> Column:
    return (F.when(~signature_ok, "bad_signature")
            .when(~known_topic, "unknown_topic")
            .when(malformed, "malformed_json")
            .when(missing, "missing_key"))


SHOP_EVENT_COLUMNS = (
    "store_id", "delivery_id", "topic", "received_at", "event_ts", "order_id",
    "platform_order_id", "created_at", "cancelled_at", "total_minor", "currency",
    "fulfillment_id", "fulfillment_status", "tracking_company", "tracking_number",
    "reject_reason")

PAYMENT_EVENT_COLUMNS = (
    "store_id", "delivery_id", "topic", "received_at", "event_ts", "payment_id",
    "order_id", "refund_id", "settlement_id", "amount_minor", "fee_minor", "status",
    "method", "capture_date", "reject_reason")


def decode_shop_webhooks(deduped: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed shop order and fulfillment events, one row per kept shop delivery.

    A required value that is absent, JSON null or not convertible to its
    type counts as missing.  Timestamps with offsets become UTC instants.
    Rejected rows keep only their identifying columns and the reason.
    """
    extra = keep
    d = deduped.where(F.col("source") == "shop")
    d = d.withColumn("_j", _parse(F.col("body"), SHOP_BODY))
    j = F.get("_j", F.lit(0))
    topic = F.col("topic")
    is_order = topic.isin(*SHOP_ORDER_TOPICS)
    is_ful = topic.isin(*SHOP_FULFILLMENT_TOPICS)
    typed = d.select(
        "store_id", "delivery_id", "topic", "received_at", "signature_ok", "body", "_j", *keep,
        _ts_text(j["updated_at"]).alias("_event_ts"),
        _long(j["order_id"]).alias("_order_id"),
        _long(j["fulfillment_id"]).alias("_fulfillment_id"),
    )
    missing = (F.col("_order_id").isNull() | F.col("_event_ts").isNull()
               | (is_ful & F.col("_fulfillment_id").isNull()))
    reason = _reason(F.col("signature_ok"), topic.isin(*SHOP_TOPICS),
                     _malformed(F.col("body"), F.col("_j")), missing)
    typed = typed.withColumn("reject_reason", reason)
    ok = F.col("reject_reason").isNull()

    def keep(c: Column, when: Column = F.lit(True)) -> Column:
        return F.when(ok & when, c)

    return _emit(typed,
        "store_id", "delivery_id", "topic", "received_at",
        keep(F.col("_event_ts")).alias("event_ts"),
        keep(F.col("_order_id")).alias("order_id"),
        keep(_long(j["platform_order_id"]), is_order).alias("platform_order_id"),
        keep(_ts_text(j["created_at"])).alias("created_at"),
        keep(_ts_text(j["cancelled_at"])).alias("cancelled_at"),
        keep(_long(j["total_minor"]), is_order).alias("total_minor"),
        keep(j["currency"], is_order).alias("currency"),
        keep(F.col("_fulfillment_id"), is_ful).alias("fulfillment_id"),
        keep(j["status"], is_ful).alias("fulfillment_status"),
        keep(j["tracking_company"], is_ful).alias("tracking_company"),
        keep(j["tracking_number"], is_ful).alias("tracking_number"),
        "reject_reason", *extra)


def decode_payment_webhooks(deduped: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed payment gateway events, one row per kept payment delivery."""
    extra = keep
    d = deduped.where(F.col("source") == "payment")
    d = d.withColumn("_j", _parse(F.col("body"), PAYMENT_BODY))
    j = F.get("_j", F.lit(0))
    p, r, s = j["payment"], j["refund"], j["settlement"]
    topic = F.col("topic")
    is_pay = topic.isin(*PAYMENT_ENTITY_TOPICS)
    is_ref = topic == "refund.created"
    is_set = topic == "settlement.processed"
    typed = d.select(
        "store_id", "delivery_id", "topic", "received_at", "signature_ok", "body", "_j", *keep,
        _epoch_seconds(j["created_at"]).alias("_event_ts"),
        F.when(is_pay, p["id"]).when(is_ref, r["payment_id"]).alias("_payment_id"),
        F.when(is_pay, _long(p["order_id"])).when(is_ref, _long(r["order_id"])).alias("_order_id"),
        F.when(is_ref, r["id"]).alias("_refund_id"),
        F.when(is_set, s["id"]).alias("_settlement_id"),
        F.when(is_set, s["capture_date"].try_cast("date")).alias("_capture_date"),
    )
    missing = (F.col("_event_ts").isNull()
               | ((is_pay | is_ref) & (F.col("_payment_id").isNull() | F.col("_order_id").isNull()))
               | (is_ref & F.col("_refund_id").isNull())
               | (is_set & (F.col("_settlement_id").isNull() | F.col("_capture_date").isNull())))
    reason = _reason(F.col("signature_ok"), topic.isin(*PAYMENT_TOPICS),
                     _malformed(F.col("body"), F.col("_j")), missing)
    typed = typed.withColumn("reject_reason", reason)
    ok = F.col("reject_reason").isNull()

    def keep(c: Column) -> Column:
        return F.when(ok, c)

    amount = (F.when(is_pay, _long(p["amount"])).when(is_ref, _long(r["amount"]))
              .when(is_set, _long(s["amount"])))
    fee = F.when(is_pay, _long(p["fee"])).when(is_set, _long(s["fees"]))
    return _emit(typed,
        "store_id", "delivery_id", "topic", "received_at",
        keep(F.col("_event_ts")).alias("event_ts"),
        keep(F.col("_payment_id")).alias("payment_id"),
        keep(F.col("_order_id")).alias("order_id"),
        keep(F.col("_refund_id")).alias("refund_id"),
        keep(F.col("_settlement_id")).alias("settlement_id"),
        keep(amount).alias("amount_minor"),
        keep(fee).alias("fee_minor"),
        keep(F.when(is_pay, p["status"])).alias("status"),
        keep(F.when(is_pay, p["method"])).alias("method"),
        keep(F.col("_capture_date")).alias("capture_date"),
        "reject_reason", *extra)


def accepted(events: DataFrame, *topics: str) -> DataFrame:
    """Accepted events, optionally of the given topics only."""
    out = events.where(F.col("reject_reason").isNull())
    return out.where(F.col("topic").isin(*topics)) if topics else out


# --------------------------------------------------------------------------
# Accounting of every landed row


def delivery_outcomes(verified: DataFrame) -> DataFrame:
    """Outcomes of the landed deliveries as (store_id, source, outcome, rows).

    'duplicate' for signed copies that were not kept, otherwise the decode's
    reject reason or 'accepted'.  Rows of sources other than shop and payment
    are 'unknown_topic' (or 'bad_signature' when unsigned).  ``rows`` is the
    number of landed rows each output row stands for.
    """
    fc = first_copies(verified, WITHOUT_SIGNATURE)
    kept = fc.withColumn("_w", F.lit(1).cast("bigint"))
    dup = fc.where(F.col("signature_ok") & (F.col("copies") > 1)).select(
        "store_id", "source", F.lit("duplicate").alias("outcome"), (F.col("copies") - 1).alias("rows"))
    shop = decode_shop_webhooks(kept, ("_w",)).select(
        "store_id", F.lit("shop").alias("source"), "reject_reason", "_w")
    pay = decode_payment_webhooks(kept, ("_w",)).select(
        "store_id", F.lit("payment").alias("source"), "reject_reason", "_w")
    other = kept.where(~F.col("source").isin("shop", "payment")).select(
        "store_id", "source",
        F.when(~F.col("signature_ok"), "bad_signature").otherwise("unknown_topic").alias("reject_reason"),
        "_w")
    decoded = shop.unionByName(pay).unionByName(other).select(
        "store_id", "source", F.coalesce("reject_reason", F.lit("accepted")).alias("outcome"),
        F.col("_w").alias("rows"))
    return decoded.unionByName(dup)


def reject_report(verified: DataFrame) -> DataFrame:
    """Counts of outcomes per store and source; they add up to the input rows."""
    return (delivery_outcomes(verified)
            .groupBy("store_id", "source", "outcome")
            .agg(F.sum("rows").cast("bigint").alias("rows")))

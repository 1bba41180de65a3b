"""Reference SQL (DuckDB dialect) for the reports, used to test them.

Each constant states what a report returns as plain SQL over the landed
tables registered as views under their own names.  The SQL is written from
the report definitions independently of the Spark code, so a test can run
both and compare.  Instants are returned as UTC wall-clock ``TIMESTAMP``.
Fragments are shared through common table expressions.
"""

from __future__ import annotations

_HEX = "'0123456789abcdef'"


def _pad(byte: int) -> str:
    """Block-sized HMAC key XOR-ed with ``byte``, from the padded hex key ``kh``."""
    return (f"unhex(array_to_string(list_transform(range(64), lambda i: lpad(lower(to_hex(xor("
            f"(strpos({_HEX}, substr(kh, 2*i+1, 1)) - 1) * 16 + (strpos({_HEX}, substr(kh, 2*i+2, 1)) - 1), "
            f"{byte}))), 2, '0')), ''))")


def _utc(col: str) -> str:
    return f"({col} AT TIME ZONE 'UTC')"


# -- webhook intake ---------------------------------------------------------------

VERIFIED = f"""
sec AS (SELECT DISTINCT store_id, source, secret FROM webhook_secrets WHERE secret IS NOT NULL),
keyed AS (
  SELECT store_id, source,
    rpad(lower(hex(CASE WHEN octet_length(encode(secret)) > 64 THEN unhex(sha256(encode(secret)))
                        ELSE encode(secret) END)), 128, '0') AS kh
  FROM sec),
pads AS (SELECT store_id, source, {_pad(0x36)} AS ik, {_pad(0x5C)} AS ok FROM keyed),
verified AS (
  SELECT d.*, coalesce(lower(d.signature) = sha256(p.ok || unhex(sha256(p.ik || encode(d.body)))), false)
         AS signature_ok
  FROM webhook_deliveries d LEFT JOIN pads p ON d.store_id = p.store_id AND d.source = p.source),
ranked AS (
  SELECT *, CASE WHEN signature_ok THEN row_number() OVER (
            PARTITION BY store_id, source, delivery_id, signature_ok ORDER BY received_at, body) END AS copy_rank
  FROM verified),
deduped AS (SELECT * EXCLUDE (copy_rank, signature) FROM ranked WHERE copy_rank IS NULL OR copy_rank = 1)
"""

SHOP = """
shop_raw AS (
  SELECT store_id, delivery_id, topic, received_at, signature_ok, body,
         coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, false) AS is_obj
  FROM deduped WHERE source = 'shop'),
shop_t AS (
  SELECT *,
    CASE WHEN is_obj THEN TRY_CAST(json_extract_string(body, '$.updated_at') AS TIMESTAMPTZ) END AS x_ts,
    CASE WHEN is_obj THEN TRY_CAST(json_extract_string(body, '$.order_id') AS BIGINT) END AS x_oid,
    CASE WHEN is_obj THEN TRY_CAST(json_extract_string(body, '$.fulfillment_id') AS BIGINT) END AS x_fid,
    topic IN ('orders/create', 'orders/updated', 'orders/cancelled') AS is_order,
    topic IN ('fulfillments/create', 'fulfillments/update') AS is_ful
  FROM shop_raw),
shop_r AS (
  SELECT *, CASE WHEN NOT signature_ok THEN 'bad_signature'
                 WHEN NOT (is_order OR is_ful) THEN 'unknown_topic'
                 WHEN NOT is_obj THEN 'malformed_json'
                 WHEN x_oid IS NULL OR x_ts IS NULL OR (is_ful AND x_fid IS NULL) THEN 'missing_key' END AS reject_reason
  FROM shop_t),
shop_events AS (
  SELECT store_id, delivery_id, topic, received_at,
    CASE WHEN reject_reason IS NULL THEN x_ts END AS event_ts,
    CASE WHEN reject_reason IS NULL THEN x_oid END AS order_id,
    CASE WHEN reject_reason IS NULL AND is_order THEN TRY_CAST(json_extract_string(body, '$.platform_order_id') AS BIGINT) END AS platform_order_id,
    CASE WHEN reject_reason IS NULL THEN TRY_CAST(json_extract_string(body, '$.created_at') AS TIMESTAMPTZ) END AS created_at,
    CASE WHEN reject_reason IS NULL THEN TRY_CAST(json_extract_string(body, '$.cancelled_at') AS TIMESTAMPTZ) END AS cancelled_at,
    CASE WHEN reject_reason IS NULL AND is_order THEN TRY_CAST(json_extract_string(body, '$.total_minor') AS BIGINT) END AS total_minor,
    CASE WHEN reject_reason IS NULL AND is_order THEN json_extract_string(body, '$.currency') END AS currency,
    CASE WHEN reject_reason IS NULL AND is_ful THEN x_fid END AS fulfillment_id,
    CASE WHEN reject_reason IS NULL AND is_ful THEN json_extract_string(body, '$.status') END AS fulfillment_status,
    CASE WHEN reject_reason IS NULL AND is_ful THEN json_extract_string(body, '$.tracking_company') END AS tracking_company,
    CASE WHEN reject_reason IS NULL AND is_ful THEN json_extract_string(body, '$.tracking_number') END AS tracking_number,
    reject_reason
  FROM shop_r)
"""

PAYMENT = """
pay_raw AS (
  SELECT store_id, delivery_id, topic, received_at, signature_ok, body,
         coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, false) AS is_obj,
         topic IN ('payment.captured', 'payment.failed', 'order.paid') AS is_pay,
         topic = 'refund.created' AS is_ref, topic = 'settlement.processed' AS is_set
  FROM deduped WHERE source = 'payment'),
pay_t AS (
  SELECT *,
    CASE WHEN is_obj THEN to_timestamp(TRY_CAST(json_extract_string(body, '$.created_at') AS DECIMAL(20,6))) END AS x_ts,
    CASE WHEN NOT is_obj THEN NULL WHEN is_pay THEN json_extract_string(body, '$.payment.id')
         WHEN is_ref THEN json_extract_string(body, '$.refund.payment_id') END AS x_pid,
    CASE WHEN NOT is_obj THEN NULL WHEN is_pay THEN TRY_CAST(json_extract_string(body, '$.payment.order_id') AS BIGINT)
         WHEN is_ref THEN TRY_CAST(json_extract_string(body, '$.refund.order_id') AS BIGINT) END AS x_oid,
    CASE WHEN is_obj AND is_ref THEN json_extract_string(body, '$.refund.id') END AS x_rid,
    CASE WHEN is_obj AND is_set THEN json_extract_string(body, '$.settlement.id') END AS x_sid,
    CASE WHEN is_obj AND is_set THEN TRY_CAST(json_extract_string(body, '$.settlement.capture_date') AS DATE) END AS x_cd
  FROM pay_raw),
pay_r AS (
  SELECT *, CASE WHEN NOT signature_ok THEN 'bad_signature'
                 WHEN NOT (is_pay OR is_ref OR is_set) THEN 'unknown_topic'
                 WHEN NOT is_obj THEN 'malformed_json'
                 WHEN x_ts IS NULL OR ((is_pay OR is_ref) AND (x_pid IS NULL OR x_oid IS NULL))
                      OR (is_ref AND x_rid IS NULL) OR (is_set AND (x_sid IS NULL OR x_cd IS NULL)) THEN 'missing_key'
            END AS reject_reason
  FROM pay_t),
payment_events AS (
  SELECT store_id, delivery_id, topic, received_at,
    CASE WHEN reject_reason IS NULL THEN x_ts END AS event_ts,
    CASE WHEN reject_reason IS NULL THEN x_pid END AS payment_id,
    CASE WHEN reject_reason IS NULL THEN x_oid END AS order_id,
    CASE WHEN reject_reason IS NULL THEN x_rid END AS refund_id,
    CASE WHEN reject_reason IS NULL THEN x_sid END AS settlement_id,
    CASE WHEN reject_reason IS NOT NULL THEN NULL
         WHEN is_pay THEN TRY_CAST(json_extract_string(body, '$.payment.amount') AS BIGINT)
         WHEN is_ref THEN TRY_CAST(json_extract_string(body, '$.refund.amount') AS BIGINT)
         WHEN is_set THEN TRY_CAST(json_extract_string(body, '$.settlement.amount') AS BIGINT) END AS amount_minor,
    CASE WHEN reject_reason IS NOT NULL THEN NULL
         WHEN is_pay THEN TRY_CAST(json_extract_string(body, '$.payment.fee') AS BIGINT)
         WHEN is_set THEN TRY_CAST(json_extract_string(body, '$.settlement.fees') AS BIGINT) END AS fee_minor,
    CASE WHEN reject_reason IS NULL AND is_pay THEN json_extract_string(body, '$.payment.status') END AS status,
    CASE WHEN reject_reason IS NULL AND is_pay THEN json_extract_string(body, '$.payment.method') END AS method,
    CASE WHEN reject_reason IS NULL THEN x_cd END AS capture_date,
    reject_reason
  FROM pay_r)
"""

# -- orders and payments ------------------------------------------------------------

ORDERS = """
order_versions AS (
  SELECT store_id, order_id, platform_order_id, created_at, cancelled_at, total_minor, currency,
         event_ts AS t, 0 AS source_rank, delivery_id AS version_id
  FROM shop_events
  WHERE reject_reason IS NULL AND topic IN ('orders/create', 'orders/updated', 'orders/cancelled')
  UNION ALL
  SELECT store_id, order_id, platform_order_id, created_at, cancelled_at, total_minor, currency,
         updated_at, 1, pull_id FROM order_pulls),
orders_synced AS (
  SELECT store_id, order_id,
    max(platform_order_id) OVER k AS platform_order_id, min(created_at) OVER k AS created_at,
    t AS updated_at, min(cancelled_at) OVER k AS cancelled_at, total_minor, currency
  FROM order_versions
  WINDOW k AS (PARTITION BY store_id, order_id)
  QUALIFY row_number() OVER (PARTITION BY store_id, order_id ORDER BY t DESC, source_rank DESC, version_id DESC) = 1)
"""

PAYMENTS = """
payment_versions AS (
  SELECT store_id, payment_id, order_id, CASE WHEN topic = 'payment.captured' THEN 'captured' ELSE 'failed' END AS status,
         amount_minor, fee_minor, method, event_ts, 0 AS source_rank, delivery_id AS version_id
  FROM payment_events WHERE reject_reason IS NULL AND topic IN ('payment.captured', 'payment.failed')
  UNION ALL
  SELECT store_id, payment_id, order_id, status, amount_minor, fee_minor, method, created_at, 1, pull_id
  FROM payment_pulls WHERE status IN ('captured', 'failed')),
payments_synced AS (
  SELECT store_id, payment_id, order_id, status, amount_minor, fee_minor, method, event_ts
  FROM payment_versions
  QUALIFY row_number() OVER (PARTITION BY store_id, payment_id
          ORDER BY (status = 'captured') DESC, event_ts DESC, source_rank DESC, version_id DESC) = 1),
refunds AS (
  SELECT store_id, refund_id, payment_id, order_id, amount_minor, event_ts AS refunded_at
  FROM payment_events WHERE reject_reason IS NULL AND topic = 'refund.created'
  QUALIFY row_number() OVER (PARTITION BY store_id, refund_id ORDER BY event_ts DESC, delivery_id DESC) = 1),
settlements AS (
  SELECT store_id, settlement_id, amount_minor, fee_minor, capture_date, event_ts AS settled_at
  FROM payment_events WHERE reject_reason IS NULL AND topic = 'settlement.processed'
  QUALIFY row_number() OVER (PARTITION BY store_id, settlement_id ORDER BY event_ts DESC, delivery_id DESC) = 1)
"""

# -- shipping -----------------------------------------------------------------------

SHIPPING = """
feed_rows AS (
  SELECT store_id, 'velocity' AS shipping_partner, trim(awb) AS awb, order_ref AS order_id,
         regexp_replace(lower(trim(status)), '[ _-]+', '_', 'g') AS s0, freight_minor, shipped_at, updated_at
  FROM velocity_feed
  UNION ALL
  SELECT store_id, 'itl', trim(waybill),
         CASE WHEN regexp_full_match(trim(order_no), '[0-9]{1,18}') THEN CAST(trim(order_no) AS BIGINT) END,
         regexp_replace(lower(trim(coalesce(state, ''))), '[ _-]+', '_', 'g'),
         CASE WHEN regexp_full_match(trim(freight), '[0-9]+([.][0-9]{1,2})?')
              THEN CAST(CAST(trim(freight) AS DECIMAL(38,2)) * 100 AS BIGINT) END,
         shipped_at, updated_at
  FROM itl_feed),
feed_norm AS (
  SELECT *, CASE WHEN s0 IN ('picked_up', 'in_transit', 'delivered', 'returned') THEN s0 ELSE 'unknown' END AS status
  FROM feed_rows),
feed_ranked AS (
  SELECT *, status IN ('delivered', 'returned') AS term,
         CASE status WHEN 'picked_up' THEN 1 WHEN 'in_transit' THEN 2 WHEN 'delivered' THEN 3
                     WHEN 'returned' THEN 4 ELSE 0 END AS srank
  FROM feed_norm),
shipments AS (
  SELECT store_id, shipping_partner, awb,
         max(order_id) OVER k AS order_id, status, updated_at, freight_minor,
         min(shipped_at) OVER k AS shipped_at,
         bool_and(updated_at >= TIMESTAMPTZ '2025-12-31 00:00:00+00') OVER k AS is_new
  FROM feed_ranked
  WINDOW k AS (PARTITION BY store_id, shipping_partner, awb)
  QUALIFY row_number() OVER (PARTITION BY store_id, shipping_partner, awb
          ORDER BY term DESC, updated_at DESC, srank DESC, freight_minor DESC NULLS LAST) = 1),
scans_norm AS (
  SELECT store_id, shipping_partner, trim(awb) AS awb, scan_ts,
         CASE WHEN s0 IN ('picked_up', 'in_transit', 'delivered', 'returned') THEN s0 ELSE 'unknown' END AS status
  FROM (SELECT *, regexp_replace(lower(trim(status)), '[ -]+', '_', 'g') AS s0 FROM tracking_scans)),
candidates AS (
  SELECT store_id, shipping_partner, awb, status, updated_at AS t FROM shipments
  UNION ALL
  SELECT s.store_id, s.shipping_partner, s.awb, s.status, s.scan_ts
  FROM scans_norm s JOIN shipments h USING (store_id, shipping_partner, awb)),
winner AS (
  SELECT store_id, shipping_partner, awb, status, t FROM candidates
  QUALIFY row_number() OVER (PARTITION BY store_id, shipping_partner, awb
          ORDER BY status IN ('delivered', 'returned') DESC, t DESC,
                   CASE status WHEN 'picked_up' THEN 1 WHEN 'in_transit' THEN 2 WHEN 'delivered' THEN 3
                               WHEN 'returned' THEN 4 ELSE 0 END DESC) = 1),
delivered_scan AS (
  SELECT store_id, shipping_partner, awb, min(scan_ts) AS delivered_at FROM scans_norm
  WHERE status = 'delivered' GROUP BY ALL),
tracked AS (
  SELECT h.store_id, h.shipping_partner, h.awb, h.order_id, w.status, w.t AS updated_at, d.delivered_at,
         h.freight_minor, h.shipped_at
  FROM shipments h JOIN winner w USING (store_id, shipping_partner, awb)
  LEFT JOIN delivered_scan d USING (store_id, shipping_partner, awb))
"""

ADS = """
ad_spend AS (
  SELECT store_id, campaign_id, spend_date, ad_account_id, campaign_name, spend_minor, currency,
         impressions, clicks, pulled_at
  FROM ad_pulls
  QUALIFY row_number() OVER (PARTITION BY store_id, campaign_id, spend_date
          ORDER BY pulled_at DESC, spend_minor DESC, campaign_name DESC) = 1)
"""

DAILY = """
facts AS (
  SELECT store_id, created_at AS ts, NULL::DATE AS d, 1 AS oc, 0 AS ox,
         CASE WHEN cancelled_at IS NULL THEN 1 ELSE 0 END AS ok,
         CASE WHEN cancelled_at IS NULL THEN total_minor ELSE 0 END AS sales, 0 AS cap, 0 AS ref, 0 AS ad, 0 AS fr
  FROM orders_synced WHERE created_at IS NOT NULL
  UNION ALL SELECT store_id, cancelled_at, NULL, 0, 1, 0, 0, 0, 0, 0, 0 FROM orders_synced WHERE cancelled_at IS NOT NULL
  UNION ALL SELECT store_id, event_ts, NULL, 0, 0, 0, 0, amount_minor, 0, 0, 0 FROM payments_synced
            WHERE status = 'captured' AND event_ts IS NOT NULL
  UNION ALL SELECT store_id, refunded_at, NULL, 0, 0, 0, 0, 0, amount_minor, 0, 0 FROM refunds
  UNION ALL SELECT store_id, NULL, spend_date, 0, 0, 0, 0, 0, 0, spend_minor, 0 FROM ad_spend
  UNION ALL SELECT store_id, shipped_at, NULL, 0, 0, 0, 0, 0, 0, 0, coalesce(freight_minor, 0) FROM tracked
            WHERE shipped_at IS NOT NULL),
daily AS (
  SELECT f.store_id, coalesce(f.d, CAST(timezone(r.timezone, f.ts) AS DATE)) AS business_day,
         CAST(sum(oc) AS BIGINT) AS orders_created, CAST(sum(ox) AS BIGINT) AS orders_cancelled,
         CAST(sum(ok) AS BIGINT) AS orders_kept, CAST(sum(sales) AS BIGINT) AS sales_minor,
         CAST(sum(cap) AS BIGINT) AS captured_minor, CAST(sum(ref) AS BIGINT) AS refunded_minor,
         CAST(sum(ad) AS BIGINT) AS ad_spend_minor, CAST(sum(fr) AS BIGINT) AS freight_minor
  FROM facts f JOIN store_registry r USING (store_id)
  GROUP BY ALL),
dash AS (
  SELECT store_id, business_day, orders_created, orders_cancelled, orders_kept, sales_minor, captured_minor,
         refunded_minor, ad_spend_minor, freight_minor,
         captured_minor - refunded_minor - ad_spend_minor - freight_minor AS net_cash_minor,
         CASE WHEN orders_kept = 0 THEN NULL ELSE sales_minor / orders_kept END AS aov,
         CASE WHEN ad_spend_minor = 0 THEN NULL ELSE sales_minor / ad_spend_minor END AS roas
  FROM daily)
"""


def _with(*parts: str) -> str:
    return "WITH " + ",".join(p.strip() for p in parts) + "\n"


CHAIN_ALL = _with(VERIFIED, SHOP, PAYMENT, ORDERS, PAYMENTS, SHIPPING, ADS, DAILY)

WEBHOOK_SIGNATURE_CHECK_SQL = _with(VERIFIED) + f"""
SELECT store_id, source, delivery_id, topic, {_utc('received_at')} AS received_at, signature_ok FROM verified"""

DELIVERY_DEDUPE_SQL = _with(VERIFIED) + f"""
SELECT store_id, source, delivery_id, topic, {_utc('received_at')} AS received_at, body, signature_ok FROM deduped"""

SHOP_EVENT_DECODE_SQL = _with(VERIFIED, SHOP) + f"""
SELECT store_id, delivery_id, topic, {_utc('received_at')} AS received_at, {_utc('event_ts')} AS event_ts,
       order_id, platform_order_id, {_utc('created_at')} AS created_at, {_utc('cancelled_at')} AS cancelled_at,
       total_minor, currency, fulfillment_id, fulfillment_status, tracking_company, tracking_number, reject_reason
FROM shop_events"""

PAYMENT_EVENT_DECODE_SQL = _with(VERIFIED, PAYMENT) + f"""
SELECT store_id, delivery_id, topic, {_utc('received_at')} AS received_at, {_utc('event_ts')} AS event_ts,
       payment_id, order_id, refund_id, settlement_id, amount_minor, fee_minor, status, method, capture_date,
       reject_reason
FROM payment_events"""

DELIVERY_REJECT_REPORT_SQL = _with(VERIFIED, SHOP, PAYMENT) + """
SELECT store_id, source, outcome, count(*) AS rows FROM (
  SELECT store_id, source, 'duplicate' AS outcome FROM ranked WHERE copy_rank > 1
  UNION ALL SELECT store_id, 'shop', coalesce(reject_reason, 'accepted') FROM shop_events
  UNION ALL SELECT store_id, 'payment', coalesce(reject_reason, 'accepted') FROM payment_events)
GROUP BY ALL"""

ORDERS_FROM_WEBHOOKS_SQL = _with(VERIFIED, SHOP) + f"""
SELECT store_id, order_id, max(platform_order_id) OVER k AS platform_order_id,
       {_utc('min(created_at) OVER k')} AS created_at, {_utc('event_ts')} AS updated_at,
       {_utc('min(cancelled_at) OVER k')} AS cancelled_at, total_minor, currency
FROM shop_events
WHERE reject_reason IS NULL AND topic IN ('orders/create', 'orders/updated', 'orders/cancelled')
WINDOW k AS (PARTITION BY store_id, order_id)
QUALIFY row_number() OVER (PARTITION BY store_id, order_id ORDER BY event_ts DESC, delivery_id DESC) = 1"""

CURRENT_FULFILLMENTS_SQL = _with(VERIFIED, SHOP) + f"""
SELECT store_id, fulfillment_id, order_id, fulfillment_status, tracking_company, tracking_number,
       {_utc('min(created_at) OVER (PARTITION BY store_id, fulfillment_id)')} AS created_at,
       {_utc('event_ts')} AS updated_at
FROM shop_events
WHERE reject_reason IS NULL AND topic IN ('fulfillments/create', 'fulfillments/update')
QUALIFY row_number() OVER (PARTITION BY store_id, fulfillment_id ORDER BY event_ts DESC, delivery_id DESC) = 1"""

PAYMENTS_FROM_WEBHOOKS_SQL = _with(VERIFIED, PAYMENT) + f"""
SELECT store_id, payment_id, order_id, CASE WHEN topic = 'payment.captured' THEN 'captured' ELSE 'failed' END AS status,
       amount_minor, fee_minor, method, {_utc('event_ts')} AS event_ts
FROM payment_events
WHERE reject_reason IS NULL AND topic IN ('payment.captured', 'payment.failed')
QUALIFY row_number() OVER (PARTITION BY store_id, payment_id
        ORDER BY (topic = 'payment.captured') DESC, event_ts DESC, delivery_id DESC) = 1"""

PAYMENT_REFUNDS_LOG_SQL = _with(VERIFIED, PAYMENT, ORDERS, PAYMENTS) + f"""
SELECT store_id, refund_id, payment_id, order_id, amount_minor, {_utc('refunded_at')} AS refunded_at FROM refunds"""

SETTLEMENTS_CURRENT_SQL = _with(VERIFIED, PAYMENT, ORDERS, PAYMENTS) + f"""
SELECT store_id, settlement_id, amount_minor, fee_minor, capture_date, {_utc('settled_at')} AS settled_at
FROM settlements"""

_REFUNDED = """
refunded AS (
  SELECT p.store_id, p.payment_id, p.order_id, p.status, p.amount_minor,
         CAST(coalesce(sum(r.amount_minor), 0) AS BIGINT) AS refunded_minor, count(r.refund_id) AS refunds
  FROM payments_synced p LEFT JOIN refunds r USING (store_id, payment_id)
  GROUP BY ALL)
"""

PAYMENT_REFUNDS_SQL = _with(VERIFIED, PAYMENT, ORDERS, PAYMENTS, _REFUNDED) + """
SELECT store_id, payment_id, order_id, status, amount_minor, refunded_minor, refunds,
       CASE WHEN status = 'captured' THEN amount_minor ELSE 0 END - refunded_minor AS net_minor
FROM refunded"""

ORDERS_PAID_MARKS_SQL = _with(VERIFIED, SHOP, PAYMENT, ORDERS) + f"""
SELECT o.store_id, o.order_id, {_utc('p.paid_at')} AS paid_at
FROM orders_synced o LEFT JOIN (
  SELECT store_id, order_id, min(event_ts) AS paid_at FROM payment_events
  WHERE reject_reason IS NULL AND topic = 'order.paid' GROUP BY ALL) p USING (store_id, order_id)"""

ORDER_SYNC_FROM_PULLS_SQL = _with(VERIFIED, SHOP, ORDERS) + f"""
SELECT store_id, order_id, platform_order_id, {_utc('created_at')} AS created_at,
       {_utc('updated_at')} AS updated_at, {_utc('cancelled_at')} AS cancelled_at, total_minor, currency
FROM orders_synced"""

ORDER_ID_BACKFILL_SQL = _with(VERIFIED, SHOP, ORDERS) + """
SELECT o.store_id, o.order_id,
       CASE WHEN o.platform_order_id IS NOT NULL THEN o.platform_order_id WHEN m.n = 1 THEN m.only END AS platform_order_id,
       CASE WHEN o.platform_order_id IS NOT NULL THEN 'present' WHEN m.n = 1 THEN 'filled'
            WHEN m.n >= 2 THEN 'ambiguous' ELSE 'unmatched' END AS backfill_status
FROM orders_synced o LEFT JOIN (
  SELECT store_id, order_id, count(DISTINCT platform_order_id) AS n, max(platform_order_id) AS only
  FROM order_id_map GROUP BY ALL) m USING (store_id, order_id)"""

PAYMENT_SYNC_FROM_PULLS_SQL = _with(VERIFIED, PAYMENT, ORDERS, PAYMENTS) + f"""
SELECT store_id, payment_id, order_id, status, amount_minor, fee_minor, method, {_utc('event_ts')} AS event_ts
FROM payments_synced"""

AD_SPEND_SYNC_SQL = _with(ADS) + f"""
SELECT store_id, campaign_id, spend_date, ad_account_id, campaign_name, spend_minor, currency, impressions,
       clicks, {_utc('pulled_at')} AS pulled_at
FROM ad_spend"""

_FEEDS = _with(SHIPPING)

VELOCITY_FEED_NORMALIZE_SQL = _FEEDS + f"""
SELECT store_id, shipping_partner, awb, order_id, status, freight_minor, {_utc('shipped_at')} AS shipped_at,
       {_utc('updated_at')} AS updated_at
FROM feed_norm WHERE shipping_partner = 'velocity'"""

ITL_FEED_NORMALIZE_SQL = VELOCITY_FEED_NORMALIZE_SQL.replace("= 'velocity'", "= 'itl'")

SHIPMENT_SYNC_SQL = _FEEDS + f"""
SELECT store_id, shipping_partner, awb, order_id, status, {_utc('updated_at')} AS updated_at, freight_minor,
       {_utc('shipped_at')} AS shipped_at, is_new
FROM shipments"""

VELOCITY_SHIPMENT_SYNC_SQL = SHIPMENT_SYNC_SQL + "\nWHERE shipping_partner = 'velocity'"
ITL_SHIPMENT_SYNC_SQL = SHIPMENT_SYNC_SQL + "\nWHERE shipping_partner = 'itl'"

TRACKING_SYNC_SQL = _FEEDS + f"""
SELECT store_id, shipping_partner, awb, order_id, status, {_utc('updated_at')} AS updated_at,
       {_utc('delivered_at')} AS delivered_at, freight_minor, {_utc('shipped_at')} AS shipped_at
FROM tracked"""

SHIPPING_AGGREGATE_METRICS_SQL = _FEEDS + """
, per AS (
  SELECT store_id, shipping_partner, count(*) AS shipments,
         count(*) FILTER (WHERE status = 'delivered') AS delivered,
         count(*) FILTER (WHERE status = 'returned') AS returned,
         avg(CASE WHEN status = 'delivered' AND delivered_at IS NOT NULL AND shipped_at IS NOT NULL
             THEN (epoch_us(delivered_at) - epoch_us(shipped_at)) / 3600000000.0 END) AS mean_transit_hours,
         CAST(coalesce(sum(freight_minor), 0) AS BIGINT) AS freight_minor
  FROM tracked GROUP BY GROUPING SETS ((store_id, shipping_partner), (store_id)))
SELECT store_id, shipping_partner, shipments, delivered, returned, shipments - delivered - returned AS open,
       CASE WHEN delivered + returned = 0 THEN NULL ELSE delivered / (delivered + returned) END AS delivery_rate,
       CASE WHEN delivered + returned = 0 THEN NULL ELSE returned / (delivered + returned) END AS return_rate,
       mean_transit_hours, freight_minor
FROM per"""

ORDER_PAYMENT_RECONCILIATION_SQL = _with(VERIFIED, SHOP, PAYMENT, ORDERS, PAYMENTS, _REFUNDED) + """
, cap AS (
  SELECT store_id, order_id, CAST(sum(amount_minor) AS BIGINT) AS captured_minor,
         CAST(sum(refunded_minor) AS BIGINT) AS refunded_minor
  FROM refunded WHERE status = 'captured' GROUP BY ALL),
j AS (
  SELECT coalesce(o.store_id, c.store_id) AS store_id, coalesce(o.order_id, c.order_id) AS order_id,
         o.order_id IS NOT NULL AS has_order, o.cancelled_at IS NOT NULL AS cancelled,
         CASE WHEN o.order_id IS NULL THEN NULL WHEN o.cancelled_at IS NOT NULL THEN 0 ELSE o.total_minor END AS expected_minor,
         coalesce(c.captured_minor, 0) AS captured_minor, coalesce(c.refunded_minor, 0) AS refunded_minor
  FROM orders_synced o FULL OUTER JOIN cap c ON o.store_id = c.store_id AND o.order_id = c.order_id)
SELECT store_id, order_id, expected_minor, captured_minor, refunded_minor, captured_minor - refunded_minor AS net_minor,
       captured_minor - refunded_minor - expected_minor AS difference_minor,
       CASE WHEN NOT has_order THEN 'orphan_payment'
            WHEN captured_minor - refunded_minor = expected_minor THEN 'matched'
            WHEN cancelled THEN 'refund_due' WHEN captured_minor = 0 THEN 'unpaid'
            WHEN captured_minor - refunded_minor < expected_minor THEN 'underpaid' ELSE 'overpaid' END AS status
FROM j"""

SETTLEMENT_RECONCILIATION_SQL = _with(VERIFIED, PAYMENT, ORDERS, PAYMENTS) + """
, c AS (SELECT store_id, CAST(timezone('UTC', event_ts) AS DATE) AS capture_date,
               CAST(sum(amount_minor) AS BIGINT) AS captured_minor
        FROM payments_synced WHERE status = 'captured' GROUP BY ALL),
s AS (SELECT store_id, capture_date, CAST(sum(amount_minor) AS BIGINT) AS settled_minor,
             CAST(sum(fee_minor) AS BIGINT) AS fee_minor, count(*) AS settlements
      FROM settlements GROUP BY ALL),
j AS (SELECT coalesce(c.store_id, s.store_id) AS store_id, coalesce(c.capture_date, s.capture_date) AS capture_date,
             c.captured_minor IS NOT NULL AS has_c, s.settlements IS NOT NULL AS has_s,
             coalesce(captured_minor, 0) AS captured_minor, coalesce(settled_minor, 0) AS settled_minor,
             coalesce(fee_minor, 0) AS fee_minor, coalesce(settlements, 0) AS settlements
      FROM c FULL OUTER JOIN s ON c.store_id = s.store_id AND c.capture_date = s.capture_date)
SELECT store_id, capture_date, captured_minor, settled_minor, fee_minor, settlements,
       settled_minor + fee_minor - captured_minor AS difference_minor,
       CASE WHEN NOT has_s THEN 'unsettled' WHEN NOT has_c THEN 'orphan_settlement'
            WHEN settled_minor + fee_minor = captured_minor THEN 'matched'
            WHEN settled_minor + fee_minor < captured_minor THEN 'short' ELSE 'over' END AS status
FROM j"""

INTEGRATION_WATCHDOG_SQL = """
WITH cat AS (SELECT DISTINCT store_id, pipeline, cadence_s FROM integration_catalog),
runs AS (SELECT * FROM integration_runs WHERE ok IS NOT NULL AND run_ts <= TIMESTAMPTZ '2026-01-01 00:00:00+00'),
last AS (SELECT store_id, pipeline, ok, run_ts FROM runs
         QUALIFY row_number() OVER (PARTITION BY store_id, pipeline ORDER BY run_ts DESC, run_id DESC) = 1),
succ AS (SELECT store_id, pipeline, max(run_ts) AS last_success_ts FROM runs WHERE ok GROUP BY ALL),
per AS (
  SELECT c.store_id, c.pipeline,
         CASE WHEN l.run_ts IS NULL THEN 'missing' WHEN NOT l.ok THEN 'failing'
              WHEN epoch_us(TIMESTAMPTZ '2026-01-01 00:00:00+00') - epoch_us(l.run_ts) > 2 * c.cadence_s * 1000000 THEN 'stale'
              ELSE 'healthy' END AS status,
         l.run_ts AS last_run_ts, s.last_success_ts
  FROM cat c LEFT JOIN last l USING (store_id, pipeline) LEFT JOIN succ s USING (store_id, pipeline))
SELECT store_id, pipeline, status, (last_run_ts AT TIME ZONE 'UTC') AS last_run_ts,
       (last_success_ts AT TIME ZONE 'UTC') AS last_success_ts,
       bool_and(status = 'healthy') OVER (PARTITION BY store_id) AS all_healthy
FROM per"""

DAILY_FINANCE_DASHBOARD_SQL = CHAIN_ALL + """
SELECT store_id, business_day, orders_created, orders_cancelled, sales_minor, captured_minor, refunded_minor,
       ad_spend_minor, freight_minor, net_cash_minor, aov, roas
FROM dash"""

FINANCE_MONTHLY_ROLLUP_SQL = CHAIN_ALL + """
, r AS (
  SELECT CASE WHEN grouping(store_id) = 1 THEN 'all' WHEN grouping(month) = 1 THEN 'store' ELSE 'store_month' END AS level,
         store_id, month,
         CAST(sum(orders_created) AS BIGINT) AS orders_created, CAST(sum(orders_cancelled) AS BIGINT) AS orders_cancelled,
         CAST(sum(orders_kept) AS BIGINT) AS kept, CAST(sum(sales_minor) AS BIGINT) AS sales_minor,
         CAST(sum(captured_minor) AS BIGINT) AS captured_minor, CAST(sum(refunded_minor) AS BIGINT) AS refunded_minor,
         CAST(sum(ad_spend_minor) AS BIGINT) AS ad_spend_minor, CAST(sum(freight_minor) AS BIGINT) AS freight_minor,
         CAST(sum(net_cash_minor) AS BIGINT) AS net_cash_minor
  FROM (SELECT *, date_trunc('month', business_day)::DATE AS month FROM dash)
  GROUP BY GROUPING SETS ((store_id, month), (store_id), ()))
SELECT level, store_id, month, orders_created, orders_cancelled, sales_minor, captured_minor, refunded_minor,
       ad_spend_minor, freight_minor, net_cash_minor,
       CASE WHEN kept = 0 THEN NULL ELSE sales_minor / kept END AS aov,
       CASE WHEN ad_spend_minor = 0 THEN NULL ELSE sales_minor / ad_spend_minor END AS roas
FROM r"""

STORE_MONTH_GROWTH_SQL = CHAIN_ALL + """
, m AS (SELECT store_id, date_trunc('month', business_day)::DATE AS month, CAST(sum(sales_minor) AS BIGINT) AS sales_minor
        FROM dash GROUP BY ALL)
SELECT a.store_id, a.month, a.sales_minor, b.sales_minor AS prev_sales_minor,
       CASE WHEN b.sales_minor IS NULL OR b.sales_minor = 0 THEN NULL
            ELSE (a.sales_minor - b.sales_minor) / b.sales_minor END AS growth
FROM m a LEFT JOIN m b ON a.store_id = b.store_id AND b.month = (a.month - INTERVAL 1 MONTH)::DATE"""

NET_CASH_RUNNING_TOTAL_SQL = CHAIN_ALL + """
SELECT store_id, business_day, net_cash_minor,
       CAST(sum(net_cash_minor) OVER (PARTITION BY store_id ORDER BY business_day) AS BIGINT) AS cumulative_net_cash_minor
FROM dash"""

ROAS_WEEKLY_SQL = CHAIN_ALL + """
SELECT store_id, date_trunc('week', business_day)::DATE AS week_start, CAST(sum(sales_minor) AS BIGINT) AS sales_minor,
       CAST(sum(ad_spend_minor) AS BIGINT) AS ad_spend_minor,
       CASE WHEN sum(ad_spend_minor) = 0 THEN NULL ELSE sum(sales_minor) / sum(ad_spend_minor) END AS roas
FROM dash GROUP BY ALL"""

STORE_SALES_RANK_MONTHLY_SQL = CHAIN_ALL + """
, m AS (SELECT d.store_id, r.currency, date_trunc('month', business_day)::DATE AS month,
               CAST(sum(sales_minor) AS BIGINT) AS sales_minor
        FROM dash d JOIN store_registry r USING (store_id) GROUP BY ALL)
SELECT currency, month, store_id, sales_minor,
       CAST(rank() OVER (PARTITION BY currency, month ORDER BY sales_minor DESC) AS INTEGER) AS sales_rank,
       CASE WHEN sum(sales_minor) OVER (PARTITION BY currency, month) = 0 THEN NULL
            ELSE sales_minor / sum(sales_minor) OVER (PARTITION BY currency, month) END AS share
FROM m"""

CAMPAIGN_SPEND_RANGE_SQL = _with(ADS) + """
, per AS (SELECT store_id, campaign_id, CAST(sum(spend_minor) AS BIGINT) AS spend_minor, count(*) AS days
          FROM ad_spend WHERE spend_date BETWEEN DATE '2025-10-01' AND DATE '2025-12-31' GROUP BY ALL)
SELECT store_id, campaign_id, spend_minor, days,
       CASE WHEN sum(spend_minor) OVER (PARTITION BY store_id) = 0 THEN NULL
            ELSE spend_minor / sum(spend_minor) OVER (PARTITION BY store_id) END AS share,
       CAST(rank() OVER (PARTITION BY store_id ORDER BY spend_minor DESC) AS INTEGER) AS spend_rank
FROM per"""

CAMPAIGN_DAILY_TREND_SQL = _with(ADS) + """
SELECT a.store_id, a.campaign_id, a.spend_date, a.spend_minor,
       (SELECT sum(b.spend_minor) FROM ad_spend b WHERE b.store_id = a.store_id AND b.campaign_id = a.campaign_id
          AND b.spend_date BETWEEN a.spend_date - INTERVAL 6 DAY AND a.spend_date) / 7.0 AS trailing_7d_avg
FROM ad_spend a"""

TOP_CAMPAIGNS_PER_STORE_SQL = _with(ADS) + """
, per AS (SELECT store_id, campaign_id, CAST(sum(spend_minor) AS BIGINT) AS spend_minor,
                 arg_max(campaign_name, spend_date) AS campaign_name FROM ad_spend GROUP BY ALL),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY store_id ORDER BY spend_minor DESC, campaign_id) AS INTEGER) AS rank
           FROM per)
SELECT store_id, rank, campaign_id, campaign_name, spend_minor FROM ranked WHERE rank <= 5"""

AD_SPEND_RESTATEMENTS_SQL = """
WITH o AS (
  SELECT store_id, campaign_id, spend_date, pulled_at, spend_minor,
         lag(spend_minor) OVER (PARTITION BY store_id, campaign_id, spend_date
                                ORDER BY pulled_at, spend_minor, campaign_name) AS previous_spend_minor
  FROM ad_pulls)
SELECT store_id, campaign_id, spend_date, (pulled_at AT TIME ZONE 'UTC') AS pulled_at, previous_spend_minor,
       spend_minor, previous_spend_minor - spend_minor AS drop_minor
FROM o WHERE spend_minor < previous_spend_minor"""

_ORDER_FACTS = _with(VERIFIED, SHOP, PAYMENT, ORDERS, PAYMENTS)

ORDER_VALUE_HISTOGRAM_SQL = _ORDER_FACTS + """
SELECT store_id, CAST(floor(total_minor / 50000) * 50000 AS BIGINT) AS bucket_start_minor, count(*) AS orders,
       CAST(sum(total_minor) AS BIGINT) AS sales_minor
FROM orders_synced WHERE cancelled_at IS NULL AND total_minor IS NOT NULL GROUP BY ALL"""

HOURLY_ORDER_HEATMAP_SQL = _ORDER_FACTS + """
SELECT o.store_id, CAST(isodow(timezone(r.timezone, o.created_at)) AS INTEGER) AS weekday,
       CAST(hour(timezone(r.timezone, o.created_at)) AS INTEGER) AS hour, count(*) AS orders,
       CAST(coalesce(sum(CASE WHEN cancelled_at IS NULL THEN total_minor END), 0) AS BIGINT) AS sales_minor
FROM orders_synced o JOIN store_registry r USING (store_id) WHERE o.created_at IS NOT NULL GROUP BY ALL"""

PAYMENT_FAILURE_RATES_SQL = _ORDER_FACTS + """
SELECT store_id, method, count(*) AS attempts, count(*) FILTER (WHERE status = 'failed') AS failed,
       count(*) FILTER (WHERE status = 'failed') / count(*) AS failure_rate
FROM payments_synced GROUP BY ALL"""

DUPLICATE_CAPTURES_SQL = _ORDER_FACTS + """
SELECT store_id, order_id, count(*) AS captured_payments, CAST(sum(amount_minor) AS BIGINT) AS captured_minor,
       (min(event_ts) AT TIME ZONE 'UTC') AS first_capture_ts, (max(event_ts) AT TIME ZONE 'UTC') AS last_capture_ts
FROM payments_synced WHERE status = 'captured' AND order_id IS NOT NULL GROUP BY ALL HAVING count(*) >= 2"""

ORPHAN_REFUNDS_SQL = _ORDER_FACTS + """
SELECT store_id, refund_id, payment_id, order_id, amount_minor, (refunded_at AT TIME ZONE 'UTC') AS refunded_at
FROM refunds r WHERE NOT EXISTS (
  SELECT 1 FROM payments_synced p WHERE p.store_id = r.store_id AND p.payment_id = r.payment_id)"""

SETTLEMENT_LAG_SQL = _ORDER_FACTS + """
SELECT store_id, count(*) AS settlements,
       avg(CAST(timezone('UTC', settled_at) AS DATE) - capture_date) AS mean_lag_days,
       CAST(max(CAST(timezone('UTC', settled_at) AS DATE) - capture_date) AS INTEGER) AS max_lag_days
FROM settlements GROUP BY ALL"""

SETTLEMENT_FEE_RATE_SQL = _ORDER_FACTS + """
SELECT store_id, date_trunc('month', capture_date)::DATE AS month,
       CAST(sum(amount_minor + fee_minor) AS BIGINT) AS gross_minor, CAST(sum(fee_minor) AS BIGINT) AS fee_minor,
       CASE WHEN sum(amount_minor + fee_minor) = 0 THEN NULL
            ELSE sum(fee_minor) / sum(amount_minor + fee_minor) END AS fee_rate
FROM settlements GROUP BY ALL"""

CANCELLATION_REFUND_RATES_SQL = _ORDER_FACTS + """
, f AS (
  SELECT store_id, created_at AS ts, 1 AS oc, CASE WHEN cancelled_at IS NOT NULL THEN 1 ELSE 0 END AS ox, 0 AS cap, 0 AS ref
  FROM orders_synced WHERE created_at IS NOT NULL
  UNION ALL SELECT store_id, event_ts, 0, 0, amount_minor, 0 FROM payments_synced WHERE status = 'captured'
  UNION ALL SELECT store_id, refunded_at, 0, 0, 0, amount_minor FROM refunds),
g AS (
  SELECT f.store_id, date_trunc('month', CAST(timezone(r.timezone, f.ts) AS DATE))::DATE AS month,
         CAST(sum(oc) AS BIGINT) AS orders_created, CAST(sum(ox) AS BIGINT) AS orders_cancelled,
         CAST(sum(cap) AS BIGINT) AS captured_minor, CAST(sum(ref) AS BIGINT) AS refunded_minor
  FROM f JOIN store_registry r USING (store_id) WHERE f.ts IS NOT NULL GROUP BY ALL)
SELECT store_id, month, orders_created, orders_cancelled,
       CASE WHEN orders_created = 0 THEN NULL ELSE orders_cancelled / orders_created END AS cancel_rate,
       captured_minor, refunded_minor,
       CASE WHEN captured_minor = 0 THEN NULL ELSE refunded_minor / captured_minor END AS refund_rate
FROM g"""

STUCK_SHIPMENTS_SQL = _FEEDS + """
SELECT store_id, shipping_partner, awb, order_id, status, (updated_at AT TIME ZONE 'UTC') AS updated_at,
       CAST(floor((epoch_us(TIMESTAMPTZ '2026-01-01 00:00:00+00') - epoch_us(updated_at)) / 86400000000) AS INTEGER)
         AS days_since_update
FROM tracked
WHERE status NOT IN ('delivered', 'returned') AND updated_at < TIMESTAMPTZ '2025-12-25 00:00:00+00'"""

COURIER_TRANSIT_PERCENTILES_SQL = _FEEDS + """
SELECT store_id, shipping_partner, count(*) AS delivered,
       quantile_cont((epoch_us(delivered_at) - epoch_us(shipped_at)) / 3600000000.0, 0.5) AS p50_hours,
       quantile_cont((epoch_us(delivered_at) - epoch_us(shipped_at)) / 3600000000.0, 0.9) AS p90_hours
FROM tracked WHERE status = 'delivered' AND shipped_at IS NOT NULL AND delivered_at IS NOT NULL GROUP BY ALL"""

SHIPMENT_STATUS_HISTORY_SQL = """
WITH s AS (
  SELECT DISTINCT store_id, shipping_partner, trim(awb) AS awb, scan_ts,
         CASE WHEN s0 IN ('picked_up', 'in_transit', 'delivered', 'returned') THEN s0 ELSE 'unknown' END AS status
  FROM (SELECT *, regexp_replace(lower(trim(status)), '[ -]+', '_', 'g') AS s0 FROM tracking_scans)),
o AS (
  SELECT *, CASE status WHEN 'picked_up' THEN 1 WHEN 'in_transit' THEN 2 WHEN 'delivered' THEN 3
                        WHEN 'returned' THEN 4 ELSE 0 END AS srank FROM s),
l AS (
  SELECT *, coalesce(lag(status) OVER w <> status, true) AS new_step FROM o
  WINDOW w AS (PARTITION BY store_id, shipping_partner, awb ORDER BY scan_ts, srank)),
n AS (
  SELECT *, CAST(sum(CAST(new_step AS INTEGER)) OVER (PARTITION BY store_id, shipping_partner, awb
            ORDER BY scan_ts, srank ROWS UNBOUNDED PRECEDING) AS INTEGER) AS seq FROM l),
steps AS (SELECT store_id, shipping_partner, awb, seq, any_value(status) AS status, min(scan_ts) AS from_ts
          FROM n GROUP BY ALL)
SELECT store_id, shipping_partner, awb, seq, status, (from_ts AT TIME ZONE 'UTC') AS from_ts,
       (lead(from_ts) OVER (PARTITION BY store_id, shipping_partner, awb ORDER BY seq) AT TIME ZONE 'UTC') AS to_ts
FROM steps"""

INTEGRATION_OUTAGE_INTERVALS_SQL = """
WITH cat AS (SELECT DISTINCT store_id, pipeline, cadence_s FROM integration_catalog),
pts AS (
  SELECT DISTINCT r.store_id, r.pipeline, r.run_ts FROM integration_runs r JOIN cat USING (store_id, pipeline)
  WHERE r.ok AND r.run_ts BETWEEN TIMESTAMPTZ '2025-07-01 00:00:00+00' AND TIMESTAMPTZ '2026-01-01 00:00:00+00'
  UNION SELECT store_id, pipeline, TIMESTAMPTZ '2025-07-01 00:00:00+00' FROM cat
  UNION SELECT store_id, pipeline, TIMESTAMPTZ '2026-01-01 00:00:00+00' FROM cat),
g AS (SELECT store_id, pipeline, run_ts AS gap_start,
             lead(run_ts) OVER (PARTITION BY store_id, pipeline ORDER BY run_ts) AS gap_end FROM pts)
SELECT g.store_id, g.pipeline, (gap_start AT TIME ZONE 'UTC') AS gap_start, (gap_end AT TIME ZONE 'UTC') AS gap_end,
       (epoch_us(gap_end) - epoch_us(gap_start)) / 3600000000.0 AS gap_hours,
       gap_end = TIMESTAMPTZ '2026-01-01 00:00:00+00' AS is_open
FROM g JOIN cat USING (store_id, pipeline)
WHERE gap_end IS NOT NULL AND epoch_us(gap_end) - epoch_us(gap_start) > 2 * cadence_s * 1000000"""

INTEGRATION_UPTIME_SHARE_SQL = """
WITH cat AS (SELECT DISTINCT store_id, pipeline, cadence_s FROM integration_catalog),
hours AS (SELECT unnest(generate_series(TIMESTAMPTZ '2025-07-01 01:00:00+00', TIMESTAMPTZ '2026-01-01 00:00:00+00',
                                        INTERVAL 1 HOUR)) AS h),
runs AS (SELECT DISTINCT store_id, pipeline, run_id, run_ts, ok FROM integration_runs WHERE ok IS NOT NULL),
checks AS (
  SELECT c.store_id, c.pipeline, c.cadence_s, hours.h,
         (SELECT r.ok FROM runs r WHERE r.store_id = c.store_id AND r.pipeline = c.pipeline AND r.run_ts <= hours.h
          ORDER BY r.run_ts DESC, r.run_id DESC LIMIT 1) AS last_ok,
         (SELECT max(r.run_ts) FROM runs r WHERE r.store_id = c.store_id AND r.pipeline = c.pipeline
          AND r.run_ts <= hours.h) AS last_ts
  FROM cat c, hours)
SELECT store_id, pipeline,
       count(*) FILTER (WHERE last_ok AND epoch_us(h) - epoch_us(last_ts) <= 2 * cadence_s * 1000000) AS healthy_checkpoints,
       count(*) FILTER (WHERE last_ok AND epoch_us(h) - epoch_us(last_ts) <= 2 * cadence_s * 1000000) / 4416.0 AS uptime_share
FROM checks GROUP BY ALL"""

WEBHOOK_INGEST_LATENCY_SQL = _with(VERIFIED, SHOP, PAYMENT) + """
, lat AS (
  SELECT store_id, topic, (epoch_us(received_at) - epoch_us(event_ts)) / 1e6 AS latency_s FROM shop_events
  WHERE reject_reason IS NULL
  UNION ALL
  SELECT store_id, topic, (epoch_us(received_at) - epoch_us(event_ts)) / 1e6 FROM payment_events
  WHERE reject_reason IS NULL)
SELECT store_id, topic, count(*) AS events, quantile_cont(latency_s, 0.5) AS median_s,
       quantile_cont(latency_s, 0.95) AS p95_s, max(latency_s) AS max_s,
       count(*) FILTER (WHERE latency_s > 10) AS over_target
FROM lat GROUP BY ALL"""

ORPHAN_SHIPMENTS_SQL = _with(VERIFIED, SHOP, ORDERS, SHIPPING) + """
SELECT t.store_id, t.shipping_partner, t.awb, t.order_id, t.status,
       CASE WHEN t.order_id IS NULL THEN 'no_order_id' ELSE 'unknown_order' END AS reason
FROM tracked t LEFT JOIN orders_synced o ON o.store_id = t.store_id AND o.order_id = t.order_id
WHERE t.order_id IS NULL OR o.order_id IS NULL"""

RETURN_RATE_BY_VALUE_BAND_SQL = _with(VERIFIED, SHOP, ORDERS, SHIPPING) + """
SELECT t.shipping_partner,
       CASE WHEN o.total_minor IS NULL THEN 'unknown' WHEN o.total_minor < 100000 THEN 'low'
            WHEN o.total_minor < 300000 THEN 'mid' ELSE 'high' END AS band,
       count(*) AS finished, count(*) FILTER (WHERE t.status = 'returned') AS returned,
       count(*) FILTER (WHERE t.status = 'returned') / count(*) AS return_rate
FROM tracked t JOIN orders_synced o ON o.store_id = t.store_id AND o.order_id = t.order_id
WHERE t.status IN ('delivered', 'returned') GROUP BY ALL"""

STORE_SCOPED_READ_SQL = """
SELECT store_id, source, delivery_id, topic, (received_at AT TIME ZONE 'UTC') AS received_at, body, signature
FROM webhook_deliveries WHERE store_id = (SELECT min(store_id) FROM store_registry)"""

STORE_UNION_SQL = """
SELECT store_id, source, delivery_id, topic, (received_at AT TIME ZONE 'UTC') AS received_at, body, signature
FROM webhook_deliveries"""


FULFILLMENTS = """
fulfillments AS (
  SELECT store_id, fulfillment_id, order_id, fulfillment_status,
         min(created_at) OVER (PARTITION BY store_id, fulfillment_id) AS created_at
  FROM shop_events
  WHERE reject_reason IS NULL AND topic IN ('fulfillments/create', 'fulfillments/update')
  QUALIFY row_number() OVER (PARTITION BY store_id, fulfillment_id ORDER BY event_ts DESC, delivery_id DESC) = 1),
paid_marks AS (
  SELECT store_id, order_id, min(event_ts) AS paid_at FROM payment_events
  WHERE reject_reason IS NULL AND topic = 'order.paid' GROUP BY ALL)
"""

_ALL_WITH_FULFILLMENTS = _with(VERIFIED, SHOP, PAYMENT, ORDERS, PAYMENTS, SHIPPING, FULFILLMENTS)

FULFILLMENT_SLA_SQL = _ALL_WITH_FULFILLMENTS + """
, f AS (SELECT store_id, order_id, min(created_at) AS fulfilled_at FROM fulfillments
        WHERE order_id IS NOT NULL GROUP BY ALL),
o AS (SELECT o.store_id, date_trunc('month', CAST(timezone(r.timezone, o.created_at) AS DATE))::DATE AS month,
             epoch_us(f.fulfilled_at) - epoch_us(o.created_at) <= 48 * 3600000000 AS ok
      FROM orders_synced o JOIN f USING (store_id, order_id) JOIN store_registry r USING (store_id)
      WHERE o.created_at IS NOT NULL)
SELECT store_id, month, count(*) AS fulfilled, count(*) FILTER (WHERE ok) AS within_48h,
       count(*) FILTER (WHERE ok) / count(*) AS sla_share
FROM o GROUP BY ALL"""

ORDER_FUNNEL_DAILY_SQL = _ALL_WITH_FULFILLMENTS + """
, o AS (
  SELECT o.store_id, CAST(timezone(r.timezone, o.created_at) AS DATE) AS business_day,
         EXISTS (SELECT 1 FROM paid_marks p WHERE p.store_id = o.store_id AND p.order_id = o.order_id)
           OR EXISTS (SELECT 1 FROM payments_synced p WHERE p.store_id = o.store_id AND p.order_id = o.order_id
                      AND p.status = 'captured') AS paid,
         EXISTS (SELECT 1 FROM fulfillments f WHERE f.store_id = o.store_id AND f.order_id = o.order_id) AS fulfilled,
         EXISTS (SELECT 1 FROM tracked t WHERE t.store_id = o.store_id AND t.order_id = o.order_id
                 AND t.status = 'delivered') AS delivered,
         o.cancelled_at IS NOT NULL AS cancelled
  FROM orders_synced o JOIN store_registry r USING (store_id) WHERE o.created_at IS NOT NULL)
SELECT store_id, business_day, count(*) AS created, count(*) FILTER (WHERE paid) AS paid,
       count(*) FILTER (WHERE fulfilled) AS fulfilled, count(*) FILTER (WHERE delivered) AS delivered,
       count(*) FILTER (WHERE cancelled) AS cancelled
FROM o GROUP BY ALL"""

PAID_NOT_SHIPPED_SQL = _ALL_WITH_FULFILLMENTS + """
, cap AS (SELECT store_id, order_id, min(event_ts) AS first_cap FROM payments_synced WHERE status = 'captured'
          GROUP BY ALL),
o AS (SELECT o.store_id, o.order_id, least(p.paid_at, c.first_cap) AS paid_at
      FROM orders_synced o LEFT JOIN paid_marks p USING (store_id, order_id) LEFT JOIN cap c USING (store_id, order_id)
      WHERE o.cancelled_at IS NULL)
SELECT store_id, order_id, (paid_at AT TIME ZONE 'UTC') AS paid_at,
       CAST(floor((epoch_us(TIMESTAMPTZ '2026-01-01 00:00:00+00') - epoch_us(paid_at)) / 86400000000) AS INTEGER)
         AS days_waiting
FROM o
WHERE paid_at IS NOT NULL AND paid_at <= TIMESTAMPTZ '2025-12-29 00:00:00+00'
  AND NOT EXISTS (SELECT 1 FROM fulfillments f WHERE f.store_id = o.store_id AND f.order_id = o.order_id)
  AND NOT EXISTS (SELECT 1 FROM tracked t WHERE t.store_id = o.store_id AND t.order_id = o.order_id)"""

STORE_GO_LIVE_CHECK_SQL = _with(VERIFIED, SHOP, PAYMENT) + """
, health AS (""" + INTEGRATION_WATCHDOG_SQL.replace("WITH cat AS", "WITH cat2 AS").replace("FROM cat c", "FROM cat2 c") + """),
flags AS (
  SELECT r.store_id,
    EXISTS (SELECT 1 FROM webhook_secrets s WHERE s.store_id = r.store_id AND s.source = 'shop') AS shop_secret,
    EXISTS (SELECT 1 FROM webhook_secrets s WHERE s.store_id = r.store_id AND s.source = 'payment') AS payment_secret,
    EXISTS (SELECT 1 FROM shop_events e WHERE e.store_id = r.store_id AND e.reject_reason IS NULL) AS orders_flowing,
    EXISTS (SELECT 1 FROM payment_events e WHERE e.store_id = r.store_id AND e.reject_reason IS NULL) AS payments_flowing,
    EXISTS (SELECT 1 FROM ad_pulls a WHERE a.store_id = r.store_id) AS ad_spend_present,
    EXISTS (SELECT 1 FROM velocity_feed v WHERE v.store_id = r.store_id) AS velocity_present,
    EXISTS (SELECT 1 FROM itl_feed i WHERE i.store_id = r.store_id) AS itl_present,
    coalesce((SELECT bool_and(h.all_healthy) FROM health h WHERE h.store_id = r.store_id), false) AS integrations_healthy,
    EXISTS (SELECT 1 FROM integration_catalog c WHERE c.store_id = r.store_id AND c.pipeline = 'velocity') AS need_v,
    EXISTS (SELECT 1 FROM integration_catalog c WHERE c.store_id = r.store_id AND c.pipeline = 'itl') AS need_i
  FROM store_registry r)
SELECT store_id, shop_secret, payment_secret, orders_flowing, payments_flowing, ad_spend_present, velocity_present,
       itl_present, integrations_healthy,
       shop_secret AND payment_secret AND orders_flowing AND payments_flowing AND ad_spend_present
         AND integrations_healthy AND (NOT need_v OR velocity_present) AND (NOT need_i OR itl_present) AS ready
FROM flags"""

TRACKING_STATUS_STREAM_SQL = """
WITH s AS (
  SELECT store_id, shipping_partner, trim(awb) AS awb, scan_ts,
         CASE WHEN s0 IN ('picked_up', 'in_transit', 'delivered', 'returned') THEN s0 ELSE 'unknown' END AS status
  FROM (SELECT *, regexp_replace(lower(trim(status)), '[ -]+', '_', 'g') AS s0 FROM tracking_scans))
SELECT store_id, shipping_partner, awb, status, (scan_ts AT TIME ZONE 'UTC') AS updated_at,
       (min(scan_ts) FILTER (WHERE status = 'delivered') OVER k AT TIME ZONE 'UTC') AS delivered_at,
       count(*) OVER k AS scans
FROM s
WINDOW k AS (PARTITION BY store_id, shipping_partner, awb)
QUALIFY row_number() OVER (PARTITION BY store_id, shipping_partner, awb
        ORDER BY status IN ('delivered', 'returned') DESC, scan_ts DESC,
                 CASE status WHEN 'picked_up' THEN 1 WHEN 'in_transit' THEN 2 WHEN 'delivered' THEN 3
                             WHEN 'returned' THEN 4 ELSE 0 END DESC) = 1"""


COURIER_COST_PER_ORDER_SQL = _FEEDS + """
, s AS (SELECT t.*, date_trunc('month', CAST(timezone(r.timezone, t.shipped_at) AS DATE))::DATE AS month
        FROM tracked t JOIN store_registry r USING (store_id) WHERE t.shipped_at IS NOT NULL)
SELECT store_id, shipping_partner, month, count(*) AS shipments,
       count(*) FILTER (WHERE status = 'delivered') AS delivered,
       CAST(coalesce(sum(freight_minor), 0) AS BIGINT) AS freight_minor,
       CASE WHEN count(*) FILTER (WHERE status = 'delivered') = 0 THEN NULL
            ELSE coalesce(sum(freight_minor), 0) / count(*) FILTER (WHERE status = 'delivered') END
         AS freight_per_delivered
FROM s GROUP BY ALL"""

SETTLEMENT_AGING_SQL = _with(VERIFIED, PAYMENT, ORDERS, PAYMENTS) + """
, c AS (SELECT store_id, CAST(timezone('UTC', event_ts) AS DATE) AS capture_date,
               CAST(sum(amount_minor) AS BIGINT) AS captured_minor
        FROM payments_synced WHERE status = 'captured' GROUP BY ALL),
u AS (SELECT c.*, DATE '2026-01-01' - c.capture_date AS age FROM c
      WHERE NOT EXISTS (SELECT 1 FROM settlements s WHERE s.store_id = c.store_id AND s.capture_date = c.capture_date))
SELECT store_id,
       CASE WHEN age <= 2 THEN '0-2' WHEN age <= 7 THEN '3-7' WHEN age <= 30 THEN '8-30' ELSE '31+' END AS age_bucket,
       count(*) AS days, CAST(sum(captured_minor) AS BIGINT) AS captured_minor
FROM u WHERE age >= 0 GROUP BY ALL"""


REFUND_LATENCY_SQL = _with(VERIFIED, PAYMENT, ORDERS, PAYMENTS) + """
, r AS (
  SELECT f.store_id, date_trunc('month', CAST(timezone(g.timezone, f.refunded_at) AS DATE))::DATE AS month,
         (epoch_us(f.refunded_at) - epoch_us(p.event_ts)) / 3600000000.0 AS h
  FROM refunds f JOIN payments_synced p ON p.store_id = f.store_id AND p.payment_id = f.payment_id
  JOIN store_registry g ON g.store_id = f.store_id
  WHERE p.status = 'captured')
SELECT store_id, month, count(*) AS refunds, quantile_cont(h, 0.5) AS median_hours, quantile_cont(h, 0.9) AS p90_hours
FROM r GROUP BY ALL"""


STORE_HEALTH_TIMELINE_SQL = """
WITH cat AS (SELECT DISTINCT store_id, pipeline, cadence_s FROM integration_catalog),
days AS (SELECT unnest(generate_series(TIMESTAMPTZ '2025-07-02 00:00:00+00', TIMESTAMPTZ '2026-01-01 00:00:00+00',
                                       INTERVAL 1 DAY)) AS h),
runs AS (SELECT DISTINCT store_id, pipeline, run_id, run_ts, ok FROM integration_runs WHERE ok IS NOT NULL),
checks AS (
  SELECT c.store_id, c.pipeline, c.cadence_s, days.h,
         (SELECT r.ok FROM runs r WHERE r.store_id = c.store_id AND r.pipeline = c.pipeline AND r.run_ts <= days.h
          ORDER BY r.run_ts DESC, r.run_id DESC LIMIT 1) AS last_ok,
         (SELECT max(r.run_ts) FROM runs r WHERE r.store_id = c.store_id AND r.pipeline = c.pipeline
          AND r.run_ts <= days.h) AS last_ts
  FROM cat c, days),
judged AS (
  SELECT store_id, CAST(timezone('UTC', h) AS DATE) - 1 AS day,
         CASE WHEN last_ts IS NULL THEN 'missing' WHEN NOT last_ok THEN 'failing'
              WHEN epoch_us(h) - epoch_us(last_ts) > 2 * cadence_s * 1000000 THEN 'stale' ELSE 'healthy' END AS status
  FROM checks)
SELECT store_id, day, count(*) FILTER (WHERE status = 'healthy') AS healthy,
       count(*) FILTER (WHERE status = 'stale') AS stale, count(*) FILTER (WHERE status = 'failing') AS failing,
       count(*) FILTER (WHERE status = 'missing') AS missing
FROM judged GROUP BY ALL"""


CAMPAIGN_PACING_SQL = _with(ADS) + """
, d AS (SELECT store_id, campaign_id, spend_date, spend_minor, date_trunc('month', spend_date)::DATE AS month,
               CAST(sum(spend_minor) OVER (PARTITION BY store_id, campaign_id, date_trunc('month', spend_date)
                    ORDER BY spend_date ROWS UNBOUNDED PRECEDING) AS BIGINT) AS mtd_spend_minor
        FROM ad_spend),
p AS (SELECT store_id, campaign_id, (month + INTERVAL 1 MONTH)::DATE AS month,
             sum(spend_minor) / day(last_day(month)) AS baseline_daily_minor
      FROM d GROUP BY store_id, campaign_id, month),
j AS (SELECT d.*, p.baseline_daily_minor,
             CASE WHEN p.baseline_daily_minor IS NULL OR p.baseline_daily_minor * day(d.spend_date) = 0 THEN NULL
                  ELSE d.mtd_spend_minor / (p.baseline_daily_minor * day(d.spend_date)) END AS pace
      FROM d LEFT JOIN p USING (store_id, campaign_id, month))
SELECT store_id, campaign_id, spend_date, mtd_spend_minor, baseline_daily_minor, pace,
       coalesce(pace > 1.25, false) AS overspend
FROM j"""

# Query name -> reference SQL.
# -- profit ---------------------------------------------------------------------------

PROFIT = """
dated AS (
  SELECT o.*, CAST(timezone(r.timezone, o.created_at) AS DATE) AS business_day
  FROM orders_synced o LEFT JOIN store_registry r USING (store_id)),
lines AS (
  SELECT DISTINCT ON (store_id, line_id) * FROM order_lines ORDER BY store_id, line_id, pulled_at DESC),
unit_costs AS (SELECT DISTINCT store_id, product_id, valid_from, unit_cost_minor FROM product_costs),
costed AS (
  SELECT l.*, d.business_day, d.cancelled_at IS NOT NULL AS cancelled,
         (SELECT arg_max(c.unit_cost_minor, c.valid_from) FROM unit_costs c
          WHERE c.store_id = l.store_id AND c.product_id = l.product_id AND c.valid_from <= d.business_day) AS unit_cost
  FROM lines l JOIN dated d USING (store_id, order_id)),
line_sums AS (
  SELECT store_id, order_id, sum(quantity * unit_cost) AS cost, sum(amount_minor) FILTER (WHERE unit_cost IS NULL) AS uncosted
  FROM costed GROUP BY ALL),
refund_sums AS (SELECT store_id, order_id, sum(amount_minor) AS refunded FROM refunds GROUP BY ALL),
fee_sums AS (SELECT store_id, order_id, sum(fee_minor) AS fees FROM payments_synced WHERE status = 'captured' GROUP BY ALL),
freight_sums AS (SELECT store_id, order_id, sum(freight_minor) AS freight FROM tracked GROUP BY ALL),
profit_parts AS (
  SELECT d.store_id, d.order_id, d.business_day, d.cancelled_at IS NOT NULL AS cancelled,
         CAST(CASE WHEN cancelled THEN 0 ELSE coalesce(d.total_minor, 0) END AS BIGINT) AS sales_minor,
         CAST(CASE WHEN cancelled THEN 0 ELSE coalesce(r.refunded, 0) END AS BIGINT) AS refunded_minor,
         CAST(CASE WHEN cancelled THEN 0 ELSE coalesce(l.cost, 0) END AS BIGINT) AS cost_minor,
         CAST(CASE WHEN cancelled THEN 0 ELSE coalesce(l.uncosted, 0) END AS BIGINT) AS uncosted_minor,
         CAST(coalesce(f.fees, 0) AS BIGINT) AS fee_minor, CAST(coalesce(s.freight, 0) AS BIGINT) AS freight_minor
  FROM dated d LEFT JOIN line_sums l USING (store_id, order_id) LEFT JOIN refund_sums r USING (store_id, order_id)
  LEFT JOIN fee_sums f USING (store_id, order_id) LEFT JOIN freight_sums s USING (store_id, order_id)),
order_profits AS (
  SELECT *, sales_minor - refunded_minor - cost_minor - fee_minor - freight_minor AS profit_minor FROM profit_parts)
"""

_PROFIT = _with(VERIFIED, SHOP, PAYMENT, ORDERS, PAYMENTS, SHIPPING, ADS, PROFIT)

ORDER_PROFIT_SQL = _PROFIT + "SELECT * FROM order_profits"

PRODUCT_MARGINS_SQL = _PROFIT + """
, sold AS (
  SELECT store_id, product_id, arg_max(struct_pack(t := title), struct_pack(a := pulled_at, b := line_id)).t AS title,
         count(DISTINCT order_id) AS orders, CAST(sum(quantity) AS BIGINT) AS units, CAST(sum(amount_minor) AS BIGINT) AS sales_minor,
         CAST(coalesce(sum(quantity * unit_cost), 0) AS BIGINT) AS cost_minor,
         CAST(coalesce(sum(amount_minor) FILTER (WHERE unit_cost IS NULL), 0) AS BIGINT) AS uncosted_minor
  FROM costed WHERE NOT cancelled AND quantity <> 0 GROUP BY store_id, product_id)
SELECT *, sales_minor - uncosted_minor - cost_minor AS margin_minor,
       CASE WHEN sales_minor <> uncosted_minor THEN (sales_minor - uncosted_minor - cost_minor) / (sales_minor - uncosted_minor) END AS margin
FROM sold"""

PROFIT_AND_LOSS_MONTHLY_SQL = _PROFIT + """
, parts AS (
  SELECT store_id, date_trunc('month', business_day)::DATE AS month, (NOT cancelled)::BIGINT AS orders, sales_minor, refunded_minor,
         cost_minor, uncosted_minor, fee_minor, freight_minor, 0 AS ad_spend_minor FROM order_profits
  UNION ALL SELECT store_id, date_trunc('month', spend_date)::DATE, 0, 0, 0, 0, 0, 0, 0, spend_minor FROM ad_spend),
sums AS (SELECT store_id, month, CAST(sum(COLUMNS(* EXCLUDE (store_id, month))) AS BIGINT) FROM parts GROUP BY store_id, month),
named AS (SELECT * FROM sums AS t(store_id, month, orders, sales_minor, refunded_minor, cost_minor, uncosted_minor, fee_minor, freight_minor, ad_spend_minor))
SELECT *, sales_minor - refunded_minor - cost_minor - fee_minor - freight_minor - ad_spend_minor AS profit_minor,
       CASE WHEN sales_minor <> refunded_minor THEN
         (sales_minor - refunded_minor - cost_minor - fee_minor - freight_minor - ad_spend_minor) / (sales_minor - refunded_minor) END AS margin
FROM named"""

PRODUCTS_BOUGHT_TOGETHER_SQL = _PROFIT + """
, items AS (
  SELECT DISTINCT store_id, order_id, product_id FROM lines JOIN orders_synced o USING (store_id, order_id)
  WHERE o.cancelled_at IS NULL AND quantity > 0 AND product_id IS NOT NULL),
single AS (SELECT store_id, product_id, count(*) AS n FROM items GROUP BY ALL),
pairs AS (
  SELECT a.store_id, a.product_id AS product_a, b.product_id AS product_b, count(*) AS baskets_both
  FROM items a JOIN items b ON a.store_id = b.store_id AND a.order_id = b.order_id AND a.product_id < b.product_id GROUP BY ALL),
totals AS (SELECT store_id, count(DISTINCT order_id) AS n FROM items GROUP BY ALL)
SELECT p.*, a.n AS baskets_a, b.n AS baskets_b, baskets_both * t.n / (a.n * b.n) AS lift
FROM pairs p JOIN single a ON a.store_id = p.store_id AND a.product_id = p.product_a
JOIN single b ON b.store_id = p.store_id AND b.product_id = p.product_b JOIN totals t ON t.store_id = p.store_id"""

CAMPAIGN_RETURNS_SQL = _with(ADS) + """
, results AS (
  SELECT DISTINCT ON (store_id, campaign_id, result_date) * FROM ad_result_pulls
  ORDER BY store_id, campaign_id, result_date, pulled_at DESC),
names AS (SELECT store_id, campaign_id, arg_max(campaign_name, spend_date) AS campaign_name FROM ad_spend GROUP BY ALL),
days AS (
  SELECT store_id, campaign_id, date_trunc('month', spend_date)::DATE AS month, spend_minor, 0 AS p, 0 AS v FROM ad_spend
  UNION ALL SELECT store_id, campaign_id, date_trunc('month', result_date)::DATE, 0, purchases, purchase_value_minor FROM results),
months AS (
  SELECT store_id, campaign_id, month, CAST(sum(spend_minor) AS BIGINT) AS spend_minor, CAST(sum(p) AS BIGINT) AS purchases,
         CAST(sum(v) AS BIGINT) AS purchase_value_minor FROM days GROUP BY ALL)
SELECT store_id, campaign_id, month, campaign_name, spend_minor, purchases, purchase_value_minor,
       CASE WHEN spend_minor <> 0 THEN purchase_value_minor / spend_minor END AS roas,
       CASE WHEN purchases <> 0 THEN spend_minor / purchases END AS cost_per_purchase_minor
FROM months LEFT JOIN names USING (store_id, campaign_id)"""

MISSED_WEBHOOKS_SQL = _with(VERIFIED, SHOP, PAYMENT, ORDERS, PAYMENTS) + """
, records AS (
  SELECT store_id, 'order' AS record, CAST(timezone('UTC', o.created_at) AS DATE) AS day, NOT EXISTS (
    SELECT 1 FROM shop_events e WHERE e.store_id = o.store_id AND e.order_id = o.order_id AND e.reject_reason IS NULL
      AND e.topic IN ('orders/create', 'orders/updated', 'orders/cancelled')) AS missed FROM orders_synced o
  UNION ALL
  SELECT store_id, 'payment', CAST(timezone('UTC', p.event_ts) AS DATE), NOT EXISTS (
    SELECT 1 FROM payment_events e WHERE e.store_id = p.store_id AND e.payment_id = p.payment_id AND e.reject_reason IS NULL
      AND e.topic IN ('payment.captured', 'payment.failed')) FROM payments_synced p)
SELECT store_id, record, day, count(*) AS records, count(*) FILTER (WHERE missed) AS missed,
       count(*) FILTER (WHERE missed) / count(*) AS missed_share
FROM records GROUP BY ALL"""

LEDGER = """
documents AS (
  SELECT store_id, 'capture' AS doc_type, payment_id AS doc_id, NULL::DATE AS d, event_ts AS ts, coalesce(amount_minor, 0) AS a, 0 AS f
  FROM payments_synced WHERE status = 'captured'
  UNION ALL SELECT store_id, 'refund', refund_id, NULL, refunded_at, coalesce(amount_minor, 0), 0 FROM refunds
  UNION ALL SELECT store_id, 'settlement', settlement_id, NULL, settled_at, coalesce(amount_minor, 0), coalesce(fee_minor, 0) FROM settlements
  UNION ALL SELECT store_id, 'ad_spend', campaign_id || '/' || spend_date, spend_date, NULL, spend_minor, 0 FROM ad_spend
  UNION ALL SELECT store_id, 'freight', shipping_partner || '/' || awb, NULL, shipped_at, coalesce(freight_minor, 0), 0 FROM tracked),
accounts(doc_type, account, ka, kf) AS (VALUES
  ('capture', 'gateway', 1, 0), ('capture', 'sales', -1, 0), ('refund', 'refunds', 1, 0), ('refund', 'gateway', -1, 0),
  ('settlement', 'bank', 1, 0), ('settlement', 'fees', 0, 1), ('settlement', 'gateway', -1, -1),
  ('ad_spend', 'advertising', 1, 0), ('ad_spend', 'payables', -1, 0), ('freight', 'shipping', 1, 0), ('freight', 'payables', -1, 0)),
ledger AS (
  SELECT d.store_id, d.doc_type, d.doc_id, account, coalesce(d.d, CAST(timezone(r.timezone, d.ts) AS DATE)) AS posted_on, r.currency,
         CAST(ka * a + kf * f AS BIGINT) AS amount_minor
  FROM documents d JOIN accounts USING (doc_type) LEFT JOIN store_registry r USING (store_id))
"""

GENERAL_LEDGER_SQL = _with(VERIFIED, SHOP, PAYMENT, ORDERS, PAYMENTS, SHIPPING, ADS, LEDGER) + "SELECT * FROM ledger"

_ARRIVAL = (("webhook_deliveries", "received_at"), ("order_pulls", "pulled_at"), ("payment_pulls", "pulled_at"), ("ad_pulls", "pulled_at"),
            ("velocity_feed", "updated_at"), ("itl_feed", "updated_at"), ("tracking_scans", "scan_ts"))


def _closed(month: str | None) -> str:
    """Monthly sums of the daily summary over the input that came before the month's close, or over all input."""
    close = f"(TIMESTAMP '{month}' + INTERVAL 1 MONTH + INTERVAL 4 DAY)" if month else "TIMESTAMP '9999-01-01'"
    known = [f"{table} AS (SELECT * FROM main.{table} WHERE {at} AT TIME ZONE 'UTC' < {close})" for table, at in _ARRIVAL]
    chain = _with(*known, VERIFIED, SHOP, PAYMENT, ORDERS, PAYMENTS, SHIPPING, ADS, DAILY)
    wanted = f"WHERE date_trunc('month', business_day) = DATE '{month}'" if month else ""
    return f"""({chain}
      SELECT store_id, date_trunc('month', business_day)::DATE AS month, sum(sales_minor) AS sales, sum(captured_minor) AS captured,
             sum(refunded_minor) AS refunded, sum(ad_spend_minor) AS ad_spend, sum(freight_minor) AS freight, sum(net_cash_minor) AS net_cash
      FROM dash {wanted} GROUP BY ALL)"""


#: Months around the landed half year.
_MONTHS = ("2025-05-01", "2025-06-01", "2025-07-01", "2025-08-01", "2025-09-01", "2025-10-01", "2025-11-01", "2025-12-01", "2026-01-01")

CLOSED_MONTH_RESTATEMENTS_SQL = f"""
WITH closed AS ({" UNION ALL ".join(f"SELECT * FROM {_closed(m)}" for m in _MONTHS)}),
now AS (SELECT * FROM {_closed(None)}),
long_closed AS (UNPIVOT closed ON sales, captured, refunded, ad_spend, freight, net_cash INTO NAME measure VALUE v),
long_now AS (UNPIVOT now ON sales, captured, refunded, ad_spend, freight, net_cash INTO NAME measure VALUE v)
SELECT store_id, month, measure, CAST(coalesce(c.v, 0) AS BIGINT) AS closed_minor, CAST(coalesce(n.v, 0) AS BIGINT) AS current_minor,
       CAST(coalesce(n.v, 0) - coalesce(c.v, 0) AS BIGINT) AS difference_minor
FROM long_closed c FULL JOIN long_now n USING (store_id, month, measure)"""

REFERENCE_SQL: dict[str, str] = {
    "webhook_signature_check": WEBHOOK_SIGNATURE_CHECK_SQL,
    "delivery_dedupe": DELIVERY_DEDUPE_SQL,
    "shop_event_decode": SHOP_EVENT_DECODE_SQL,
    "payment_event_decode": PAYMENT_EVENT_DECODE_SQL,
    "delivery_reject_report": DELIVERY_REJECT_REPORT_SQL,
    "orders_from_webhooks": ORDERS_FROM_WEBHOOKS_SQL,
    "shop_webhook_ingest": ORDERS_FROM_WEBHOOKS_SQL,
    "order_stream_ingest": ORDERS_FROM_WEBHOOKS_SQL,
    "current_fulfillments": CURRENT_FULFILLMENTS_SQL,
    "payments_from_webhooks": PAYMENTS_FROM_WEBHOOKS_SQL,
    "payment_webhook_ingest": PAYMENTS_FROM_WEBHOOKS_SQL,
    "payment_stream_ingest": PAYMENTS_FROM_WEBHOOKS_SQL,
    "payment_refunds_log": PAYMENT_REFUNDS_LOG_SQL,
    "payment_refunds": PAYMENT_REFUNDS_SQL,
    "orders_paid_marks": ORDERS_PAID_MARKS_SQL,
    "settlements_current": SETTLEMENTS_CURRENT_SQL,
    "order_sync_from_pulls": ORDER_SYNC_FROM_PULLS_SQL,
    "order_id_backfill": ORDER_ID_BACKFILL_SQL,
    "payment_sync_from_pulls": PAYMENT_SYNC_FROM_PULLS_SQL,
    "ad_spend_sync": AD_SPEND_SYNC_SQL,
    "velocity_feed_normalize": VELOCITY_FEED_NORMALIZE_SQL,
    "itl_feed_normalize": ITL_FEED_NORMALIZE_SQL,
    "shipment_sync": SHIPMENT_SYNC_SQL,
    "velocity_shipment_sync": VELOCITY_SHIPMENT_SYNC_SQL,
    "itl_shipment_sync": ITL_SHIPMENT_SYNC_SQL,
    "tracking_sync": TRACKING_SYNC_SQL,
    "shipping_aggregate_metrics": SHIPPING_AGGREGATE_METRICS_SQL,
    "order_payment_reconciliation": ORDER_PAYMENT_RECONCILIATION_SQL,
    "settlement_reconciliation": SETTLEMENT_RECONCILIATION_SQL,
    "integration_watchdog": INTEGRATION_WATCHDOG_SQL,
    "daily_finance_dashboard": DAILY_FINANCE_DASHBOARD_SQL,
    "finance_monthly_rollup": FINANCE_MONTHLY_ROLLUP_SQL,
    "store_month_growth": STORE_MONTH_GROWTH_SQL,
    "net_cash_running_total": NET_CASH_RUNNING_TOTAL_SQL,
    "roas_weekly": ROAS_WEEKLY_SQL,
    "store_sales_rank_monthly": STORE_SALES_RANK_MONTHLY_SQL,
    "campaign_spend_range": CAMPAIGN_SPEND_RANGE_SQL,
    "campaign_daily_trend": CAMPAIGN_DAILY_TREND_SQL,
    "top_campaigns_per_store": TOP_CAMPAIGNS_PER_STORE_SQL,
    "ad_spend_restatements": AD_SPEND_RESTATEMENTS_SQL,
    "order_value_histogram": ORDER_VALUE_HISTOGRAM_SQL,
    "hourly_order_heatmap": HOURLY_ORDER_HEATMAP_SQL,
    "payment_failure_rates": PAYMENT_FAILURE_RATES_SQL,
    "duplicate_captures": DUPLICATE_CAPTURES_SQL,
    "orphan_refunds": ORPHAN_REFUNDS_SQL,
    "settlement_lag": SETTLEMENT_LAG_SQL,
    "settlement_fee_rate": SETTLEMENT_FEE_RATE_SQL,
    "cancellation_refund_rates": CANCELLATION_REFUND_RATES_SQL,
    "stuck_shipments": STUCK_SHIPMENTS_SQL,
    "courier_transit_percentiles": COURIER_TRANSIT_PERCENTILES_SQL,
    "shipment_status_history": SHIPMENT_STATUS_HISTORY_SQL,
    "integration_outage_intervals": INTEGRATION_OUTAGE_INTERVALS_SQL,
    "integration_uptime_share": INTEGRATION_UPTIME_SHARE_SQL,
    "webhook_ingest_latency": WEBHOOK_INGEST_LATENCY_SQL,
    "orphan_shipments": ORPHAN_SHIPMENTS_SQL,
    "return_rate_by_value_band": RETURN_RATE_BY_VALUE_BAND_SQL,
    "store_scoped_read": STORE_SCOPED_READ_SQL,
    "store_union": STORE_UNION_SQL,
    "fulfillment_sla": FULFILLMENT_SLA_SQL,
    "order_funnel_daily": ORDER_FUNNEL_DAILY_SQL,
    "paid_not_shipped": PAID_NOT_SHIPPED_SQL,
    "store_go_live_check": STORE_GO_LIVE_CHECK_SQL,
    "tracking_status_stream": TRACKING_STATUS_STREAM_SQL,
    "courier_cost_per_order": COURIER_COST_PER_ORDER_SQL,
    "settlement_aging": SETTLEMENT_AGING_SQL,
    "refund_latency": REFUND_LATENCY_SQL,
    "store_health_timeline": STORE_HEALTH_TIMELINE_SQL,
    "campaign_pacing": CAMPAIGN_PACING_SQL,
    "order_profit": ORDER_PROFIT_SQL,
    "product_margins": PRODUCT_MARGINS_SQL,
    "profit_and_loss_monthly": PROFIT_AND_LOSS_MONTHLY_SQL,
    "products_bought_together": PRODUCTS_BOUGHT_TOGETHER_SQL,
    "campaign_returns": CAMPAIGN_RETURNS_SQL,
    "missed_webhooks": MISSED_WEBHOOKS_SQL,
    "general_ledger": GENERAL_LEDGER_SQL,
    "closed_month_restatements": CLOSED_MONTH_RESTATEMENTS_SQL,
}

"""Explicit schemas of the landed input tables.

Inputs are always read with these schemas, never inferred, so a changed
upstream file fails loudly instead of silently changing types.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, L, TS, D, B = T.StringType(), T.LongType(), T.TimestampType(), T.DateType(), T.BooleanType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


STORE_REGISTRY = _struct(
    ("store_id", S), ("label", S), ("timezone", S), ("currency", S),
    ("ad_account_id", S), ("opened_on", D),
)
WEBHOOK_SECRETS = _struct(("store_id", S), ("source", S), ("secret", S))
INTEGRATION_CATALOG = _struct(("store_id", S), ("pipeline", S), ("cadence_s", L))
WEBHOOK_DELIVERIES = _struct(
    ("store_id", S), ("source", S), ("delivery_id", S), ("topic", S),
    ("received_at", TS), ("body", S), ("signature", S),
)
ORDER_PULLS = _struct(
    ("store_id", S), ("order_id", L), ("platform_order_id", L), ("created_at", TS),
    ("updated_at", TS), ("cancelled_at", TS), ("total_minor", L), ("currency", S),
    ("financial_status", S), ("fulfillment_status", S), ("pull_id", S), ("pulled_at", TS),
)
PAYMENT_PULLS = _struct(
    ("store_id", S), ("payment_id", S), ("order_id", L), ("status", S),
    ("amount_minor", L), ("fee_minor", L), ("currency", S), ("method", S),
    ("created_at", TS), ("pull_id", S), ("pulled_at", TS),
)
ORDER_ID_MAP = _struct(
    ("store_id", S), ("order_id", L), ("platform_order_id", L), ("source", S), ("seen_at", TS),
)
AD_PULLS = _struct(
    ("store_id", S), ("ad_account_id", S), ("campaign_id", L), ("campaign_name", S),
    ("spend_date", D), ("spend_minor", L), ("currency", S), ("impressions", L),
    ("clicks", L), ("pulled_at", TS),
)
VELOCITY_FEED = _struct(
    ("store_id", S), ("awb", S), ("order_ref", L), ("status", S), ("freight_minor", L),
    ("shipped_at", TS), ("updated_at", TS),
)
ITL_FEED = _struct(
    ("store_id", S), ("waybill", S), ("order_no", S), ("state", S), ("freight", S),
    ("shipped_at", TS), ("updated_at", TS),
)
TRACKING_SCANS = _struct(
    ("store_id", S), ("shipping_partner", S), ("awb", S), ("status", S),
    ("scan_ts", TS), ("location", S),
)
INTEGRATION_RUNS = _struct(
    ("store_id", S), ("run_id", L), ("pipeline", S), ("run_ts", TS), ("ok", B),
    ("rows_written", L), ("message", S),
)
ORDER_LINES = _struct(
    ("store_id", S), ("order_id", L), ("line_id", L), ("product_id", L), ("title", S), ("quantity", L),
    ("amount_minor", L), ("pulled_at", TS),
)
PRODUCT_COSTS = _struct(("store_id", S), ("product_id", L), ("valid_from", D), ("unit_cost_minor", L))
AD_RESULT_PULLS = _struct(
    ("store_id", S), ("campaign_id", L), ("result_date", D), ("purchases", L), ("purchase_value_minor", L),
    ("pulled_at", TS),
)

TABLES: dict[str, T.StructType] = {
    "store_registry": STORE_REGISTRY,
    "webhook_secrets": WEBHOOK_SECRETS,
    "integration_catalog": INTEGRATION_CATALOG,
    "webhook_deliveries": WEBHOOK_DELIVERIES,
    "order_pulls": ORDER_PULLS,
    "payment_pulls": PAYMENT_PULLS,
    "order_id_map": ORDER_ID_MAP,
    "ad_pulls": AD_PULLS,
    "velocity_feed": VELOCITY_FEED,
    "itl_feed": ITL_FEED,
    "tracking_scans": TRACKING_SCANS,
    "integration_runs": INTEGRATION_RUNS,
    "order_lines": ORDER_LINES,
    "product_costs": PRODUCT_COSTS,
    "ad_result_pulls": AD_RESULT_PULLS,
}

# Dimension tables of bounded size: one row per store (times a handful of
# sources or pipelines).  Only these are ever broadcast, and only after
# ``functions.sizing.broadcast_if_small`` has checked their row count.
DIMENSIONS = ("store_registry", "webhook_secrets", "integration_catalog")

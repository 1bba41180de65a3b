"""The chain of clean tables derived from one folder of landed tables.

``Ledger`` names every intermediate table once (verified deliveries, decoded
events, folded orders, payments, shipments, the daily summary...) as a lazy
DataFrame.  Nothing runs until a report is acted on, so Catalyst plans each
report end to end: filters and column pruning reach the Parquet scans, and a
report that needs only orders never touches the courier feeds.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators import ads, finance, orders, payments, profit, shipping, webhooks
from ledgerloom.sources.kept import read_table, stored
from ledgerloom.sources.tables import Tables, spread

# Parameters of the standard reports, as UTC instants or dates.
AS_OF = "2026-01-01T00:00:00Z"
PERIOD_START = "2025-07-01T00:00:00Z"
FIRST_HOURLY_CHECK = "2025-07-01T01:00:00Z"
NEW_AWB_SINCE = "2025-12-31T00:00:00Z"
RISK_HOLDOUT_FROM = "2025-11-01T00:00:00Z"
UTC_NAMES = ("UTC", "Etc/UTC", "GMT", "Etc/GMT", "Z", "+00:00", "Etc/UCT", "UCT", "Universal", "Zulu")


class Ledger:
    """Lazy clean tables over the landed tables under ``root``.

    With ``tables``, the folder that jobs and streams write to, orders, payments, refunds, ad spend
    and tracked shipments are read from there and the landed deliveries are not.
    """

    def __init__(self, spark: SparkSession, root: str, store_id: str | None = None,
                 tables: str | None = None):
        zone = spark.conf.get("spark.sql.session.timeZone")
        if zone not in UTC_NAMES:
            raise ValueError(f"business days need spark.sql.session.timeZone=UTC, not {zone}")
        self.spark = spark
        self.root = root
        self.t = Tables(spark, root, store_id)
        self.store_id = store_id
        self.tables = tables

    def _maintained(self, name: str) -> DataFrame:
        """Current rows of a table that jobs or streams keep."""
        if not stored(self.spark, self.tables, name).exists():
            raise FileNotFoundError(f"{self.tables}/{name} has no committed rows")
        rows = read_table(self.spark, self.tables, name)
        return rows if self.store_id is None else rows.where(F.col("store_id") == self.store_id)

    # -- webhook intake ---------------------------------------------------
    @cached_property
    def verified(self) -> DataFrame:
        return webhooks.verify_webhooks(spread(self.t.webhook_deliveries), self.t.webhook_secrets)

    @cached_property
    def deduped(self) -> DataFrame:
        return webhooks.dedupe_deliveries(self.verified)

    def _deduped_source(self, source: str) -> DataFrame:
        """First copies of one source; the source filter reaches the Parquet scan."""
        return webhooks.dedupe_deliveries(self.verified.where(F.col("source") == source))

    @cached_property
    def shop_events(self) -> DataFrame:
        return webhooks.decode_shop_webhooks(self._deduped_source("shop"))

    @cached_property
    def payment_events(self) -> DataFrame:
        return webhooks.decode_payment_webhooks(self._deduped_source("payment"))

    # -- orders -----------------------------------------------------------
    @cached_property
    def webhook_orders(self) -> DataFrame:
        """Orders from webhooks alone, with version columns."""
        return orders.current_orders(self.shop_events)

    @cached_property
    def orders(self) -> DataFrame:
        """Orders after merging pulls (webhook versions plus pulled snapshots)."""
        if self.tables:
            return self._maintained("orders")
        return orders.sync_orders(orders.order_versions_from_events(self.shop_events),
                                  self.t.order_pulls)

    @cached_property
    def fulfillments(self) -> DataFrame:
        if self.tables:
            return self._maintained("fulfillments")
        return orders.current_fulfillments(self.shop_events)

    @cached_property
    def paid_marks(self) -> DataFrame:
        return orders.mark_orders_paid(self.orders, self.payment_events)

    # -- payments ---------------------------------------------------------
    @cached_property
    def webhook_payments(self) -> DataFrame:
        return payments.current_payments(self.payment_events)

    @cached_property
    def payments(self) -> DataFrame:
        if self.tables:
            return self._maintained("payments")
        return payments.sync_payments(payments.payment_versions_from_events(self.payment_events),
                                      self.t.payment_pulls)

    @cached_property
    def refunds(self) -> DataFrame:
        if self.tables:
            return self._maintained("refunds")
        return payments.refunds_log(self.payment_events)

    @cached_property
    def payments_with_refunds(self) -> DataFrame:
        return payments.apply_refunds(self.payments, self.refunds)

    @cached_property
    def settlements(self) -> DataFrame:
        if self.tables:
            return self._maintained("settlements")
        return payments.current_settlements(self.payment_events)

    # -- ads --------------------------------------------------------------
    @cached_property
    def ad_spend(self) -> DataFrame:
        if self.tables:
            return self._maintained("ad_spend")
        return ads.sync_ad_spend(self.t.ad_pulls)

    # -- shipping ---------------------------------------------------------
    @cached_property
    def velocity_rows(self) -> DataFrame:
        return shipping.normalize_velocity(self.t.velocity_feed)

    @cached_property
    def itl_rows(self) -> DataFrame:
        return shipping.normalize_itl(self.t.itl_feed)

    @cached_property
    def shipments(self) -> DataFrame:
        return shipping.sync_shipments(self.velocity_rows.unionByName(self.itl_rows), NEW_AWB_SINCE)

    @cached_property
    def tracked_shipments(self) -> DataFrame:
        if self.tables:
            return shipping.tracked(self._maintained("shipments_tracked"))
        return shipping.sync_tracking(self.shipments, self.t.tracking_scans)

    # -- profit -----------------------------------------------------------
    @cached_property
    def dated_orders(self) -> DataFrame:
        return profit.dated_orders(self.orders, self.t.store_registry)

    @cached_property
    def costed_lines(self) -> DataFrame:
        return profit.costed_lines(self.dated_orders, self.t.order_lines, self.t.product_costs)

    @cached_property
    def order_profit(self) -> DataFrame:
        return profit.order_profit(self.dated_orders, self.costed_lines, self.refunds, self.payments, self.tracked_shipments)

    # -- finance ----------------------------------------------------------
    @cached_property
    def daily(self) -> DataFrame:
        """Daily summary including the internal ``orders_kept`` measure."""
        return finance.daily_finance_summary(self.t.store_registry, self.orders, self.payments,
                                             self.refunds, self.ad_spend, self.tracked_shipments)

"""Every report with reference SQL returns the same rows as that SQL.

Runs on the smallest scale and on the table copy with nulls, repeated rows
and repeated keys.
"""

import pytest

from compare import diff, duckdb_over, rows_of_duckdb, rows_of_spark
from ledgerloom.plans import jobs, reports
from ledgerloom.plans.reference_sql import REFERENCE_SQL

REPORTS = {
    "webhook_signature_check": reports.webhook_signature_check,
    "delivery_dedupe": reports.delivery_dedupe,
    "shop_event_decode": reports.shop_event_decode,
    "payment_event_decode": reports.payment_event_decode,
    "delivery_reject_report": reports.delivery_reject_report,
    "orders_from_webhooks": reports.orders_from_webhooks,
    "shop_webhook_ingest": jobs.shop_webhook_ingest,
    "current_fulfillments": reports.current_fulfillments,
    "payments_from_webhooks": reports.payments_from_webhooks,
    "payment_webhook_ingest": jobs.payment_webhook_ingest,
    "payment_refunds_log": reports.payment_refunds_log,
    "payment_refunds": reports.payment_refunds,
    "orders_paid_marks": reports.orders_paid_marks,
    "settlements_current": reports.settlements_current,
    "order_sync_from_pulls": jobs.order_sync_from_pulls,
    "order_id_backfill": jobs.order_id_backfill_job,
    "payment_sync_from_pulls": jobs.payment_sync_from_pulls,
    "ad_spend_sync": jobs.ad_spend_sync_job,
    "velocity_feed_normalize": reports.velocity_feed_normalize,
    "itl_feed_normalize": reports.itl_feed_normalize,
    "shipment_sync": jobs.shipment_sync_job,
    "velocity_shipment_sync": jobs.velocity_shipment_sync,
    "itl_shipment_sync": jobs.itl_shipment_sync,
    "tracking_sync": jobs.tracking_sync_job,
    "shipping_aggregate_metrics": reports.shipping_aggregate_metrics,
    "order_payment_reconciliation": jobs.order_payment_reconciliation_job,
    "settlement_reconciliation": reports.settlement_reconciliation,
    "integration_watchdog": jobs.integration_watchdog_job,
    "daily_finance_dashboard": reports.daily_finance_dashboard,
    "finance_monthly_rollup": reports.finance_monthly_rollup,
    "store_month_growth": reports.store_month_growth,
    "net_cash_running_total": reports.net_cash_running_total,
    "roas_weekly": reports.roas_weekly,
    "store_sales_rank_monthly": reports.store_sales_rank_monthly,
    "campaign_spend_range": reports.campaign_spend_range,
    "campaign_daily_trend": reports.campaign_daily_trend,
    "top_campaigns_per_store": reports.top_campaigns_per_store,
    "ad_spend_restatements": reports.ad_spend_restatements,
    "order_value_histogram": reports.order_value_histogram,
    "hourly_order_heatmap": reports.hourly_order_heatmap,
    "payment_failure_rates": reports.payment_failure_rates,
    "duplicate_captures": reports.duplicate_captures,
    "orphan_refunds": reports.orphan_refunds,
    "settlement_lag": reports.settlement_lag,
    "settlement_fee_rate": reports.settlement_fee_rate,
    "cancellation_refund_rates": reports.cancellation_refund_rates,
    "stuck_shipments": reports.stuck_shipments,
    "courier_transit_percentiles": reports.courier_transit_percentiles,
    "shipment_status_history": reports.shipment_status_history,
    "integration_outage_intervals": reports.integration_outage_intervals,
    "integration_uptime_share": reports.integration_uptime_share,
    "webhook_ingest_latency": reports.webhook_ingest_latency,
    "orphan_shipments": reports.orphan_shipments,
    "return_rate_by_value_band": reports.return_rate_by_value_band,
    "store_scoped_read": reports.store_scoped_read,
    "fulfillment_sla": reports.fulfillment_sla,
    "order_funnel_daily": reports.order_funnel_daily,
    "paid_not_shipped": reports.paid_not_shipped,
    "store_go_live_check": reports.store_go_live_check,
    "courier_cost_per_order": reports.courier_cost_per_order,
    "settlement_aging": reports.settlement_aging,
    "refund_latency": reports.refund_latency,
    "store_health_timeline": reports.store_health_timeline,
    "campaign_pacing": reports.campaign_pacing,
    "order_profit": reports.order_profit,
    "product_margins": reports.product_margins,
    "profit_and_loss_monthly": reports.profit_and_loss_monthly,
    "products_bought_together": reports.products_bought_together,
    "campaign_returns": reports.campaign_returns,
    "missed_webhooks": reports.missed_webhooks,
    "general_ledger": jobs.general_ledger_job,
    "closed_month_restatements": reports.closed_month_restatements,
}

SETS = ("sf0.001", "odd")


@pytest.fixture(scope="module")
def connections(data_dir):
    return {s: duckdb_over(f"{data_dir}/{s}") for s in SETS}


@pytest.mark.parametrize("dataset", SETS)
@pytest.mark.parametrize("name", sorted(REPORTS))
def test_matches_reference_sql(spark, data_dir, connections, name, dataset):
    root = f"{data_dir}/{dataset}"
    df = REPORTS[name](spark, root)
    cols, ref = rows_of_duckdb(connections[dataset], REFERENCE_SQL[name])
    assert df.columns == cols
    problem = diff(rows_of_spark(df), ref)
    assert problem is None, problem

"""ledgerloom: finance analytics for businesses that run several online stores.

Raw webhook deliveries, API pulls, advertising extracts and courier feeds land
as Parquet tables keyed by ``store_id``.  The functions in this package turn
them into clean per-store tables (orders, payments, refunds, settlements,
ad spend, shipments), reconcile money between them, and report daily finance,
shipping and pipeline health.  Every operator is a plain
``DataFrame -> DataFrame`` function so Catalyst sees one declarative plan;
the streaming module runs the same folds once per micro-batch.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"

"""What orders and products earn: sales less refunds, cost of goods, gateway fees and freight."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.sizing import broadcast_if_small
from ledgerloom.functions.time import business_day, month_start

ORDER = ["store_id", "order_id"]
COSTS = ("refunded_minor", "cost_minor", "uncosted_minor", "fee_minor", "freight_minor")
ORDER_PROFIT_COLUMNS = ("store_id", "order_id", "business_day", "cancelled", "sales_minor", *COSTS, "profit_minor")


def current_lines(order_lines: DataFrame) -> DataFrame:
    """The latest pull of every line; a line removed from its order has quantity 0."""
    columns = ("order_id", "product_id", "title", "quantity", "amount_minor", "pulled_at")
    latest = F.max_by(F.struct(*columns), F.struct("pulled_at", "order_id", "quantity", "amount_minor")).alias("line")
    return order_lines.groupBy("store_id", "line_id").agg(latest).select("store_id", "line_id", "line.*")


def with_unit_cost(rows: DataFrame, product_costs: DataFrame) -> DataFrame:
    """Add ``unit_cost_minor``: the product's latest cost that was valid on ``business_day``, or null.

    The rows' distinct days are laid between the dates of the costs, and each day takes over the last cost before
    it. A product has one entry a day there however often it sells, and the rows then join on equal days.
    """
    product = ["store_id", "product_id"]
    days = rows.where("product_id is not null and business_day is not null").select(*product, F.col("business_day").alias("day")).distinct()
    costs = product_costs.groupBy(*product, F.col("valid_from").alias("day")).agg(F.max("unit_cost_minor").alias("cost"))
    dates = days.withColumn("asked", F.lit(True)).unionByName(costs, allowMissingColumns=True)
    so_far = Window.partitionBy(*product).orderBy("day").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    found = dates.withColumn("unit_cost_minor", F.last("cost", ignorenulls=True).over(so_far)).where("asked").select(
        *product, F.col("day").alias("business_day"), "unit_cost_minor")
    return rows.join(found, [*product, "business_day"], "left")


def dated_orders(orders: DataFrame, registry: DataFrame) -> DataFrame:
    """Orders with the business day they were created on; null where that or the store's zone is unknown."""
    zones = broadcast_if_small(registry.select("store_id", "timezone"))
    return orders.join(zones, "store_id", "left").select(
        *ORDER, business_day(F.col("created_at"), F.col("timezone")).alias("business_day"), F.col("cancelled_at").isNotNull().alias("cancelled"),
        F.coalesce("total_minor", F.lit(0)).alias("total_minor"))


def costed_lines(dated: DataFrame, order_lines: DataFrame, product_costs: DataFrame) -> DataFrame:
    """Current lines of known orders with their order's day, and what they cost if that is known."""
    lines = current_lines(order_lines).join(dated.select(*ORDER, "business_day", "cancelled"), ORDER)
    lines = with_unit_cost(lines, product_costs)
    return lines.select("*", (F.col("quantity") * F.col("unit_cost_minor")).alias("cost_minor"),
                        F.when(F.col("unit_cost_minor").isNull(), F.col("amount_minor")).alias("uncosted_minor"))


def order_profit(dated: DataFrame, lines: DataFrame, refunds: DataFrame, payments: DataFrame, shipments: DataFrame) -> DataFrame:
    """One row per order. Everything an order causes is added up by order first, in one shuffle.

    A cancelled order has no sales, refunds or cost of goods, but keeps its fees and freight.
    """
    def measures(rows: DataFrame, **found: str) -> DataFrame:
        return rows.where("order_id is not null").select(*ORDER, *(F.col(found[c]).cast("bigint").alias(c) if c in found else F.lit(None).cast("bigint").alias(c) for c in COSTS))

    facts = (measures(lines, cost_minor="cost_minor", uncosted_minor="uncosted_minor")
             .unionByName(measures(refunds, refunded_minor="amount_minor"))
             .unionByName(measures(payments.where("status = 'captured'"), fee_minor="fee_minor"))
             .unionByName(measures(shipments, freight_minor="freight_minor")))
    caused = facts.groupBy(*ORDER).agg(*(F.sum(c).alias(c) for c in COSTS))
    lost = F.col("cancelled")
    found = dated.join(caused, ORDER, "left").select(
        *ORDER, "business_day", "cancelled", F.when(lost, 0).otherwise(F.col("total_minor")).cast("bigint").alias("sales_minor"),
        *(F.when(lost, 0).otherwise(F.coalesce(c, F.lit(0))).cast("bigint").alias(c) for c in COSTS[:3]),
        *(F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in COSTS[3:]))
    profit = F.expr("sales_minor - refunded_minor - cost_minor - fee_minor - freight_minor")
    return found.withColumn("profit_minor", profit)


def product_margins(lines: DataFrame) -> DataFrame:
    """Units, sales and margin per store and product, over lines of orders that were never cancelled."""
    sold = lines.where("not cancelled and quantity <> 0")
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c)
    per_order = sold.groupBy("store_id", "product_id", "order_id").agg(
        F.max(F.struct("pulled_at", "line_id", "title")).alias("last"), F.sum("quantity").alias("units"), F.sum("amount_minor").alias("sales_minor"),
        F.sum("cost_minor").alias("cost_minor"), F.sum("uncosted_minor").alias("uncosted_minor"))
    found = per_order.groupBy("store_id", "product_id").agg(
        F.max("last").alias("last"), F.count("*").alias("orders"), total("units"), total("sales_minor"), total("cost_minor"), total("uncosted_minor"))
    known = F.col("sales_minor") - F.col("uncosted_minor")
    return found.select("store_id", "product_id", "last.title", "orders", "units", "sales_minor", "cost_minor", "uncosted_minor",
                        (known - F.col("cost_minor")).alias("margin_minor"),
                        F.try_divide((known - F.col("cost_minor")).cast("double"), known.cast("double")).alias("margin"))


def monthly_profit(profits: DataFrame, ad_spend: DataFrame) -> DataFrame:
    """Profit and loss per store and month. What an order causes counts in the order's month, even when paid later."""
    amounts = ("sales_minor", *COSTS)
    rows = profits.select("store_id", month_start(F.col("business_day")).alias("month"), (~F.col("cancelled")).cast("bigint").alias("orders"), *amounts)
    spent = ad_spend.select("store_id", month_start(F.col("spend_date")).alias("month"), F.col("spend_minor").alias("ad_spend_minor"))
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c)
    found = rows.unionByName(spent, allowMissingColumns=True).groupBy("store_id", "month").agg(*map(total, ("orders", *amounts, "ad_spend_minor")))
    found = found.withColumn("profit_minor", F.expr("sales_minor - refunded_minor - cost_minor - fee_minor - freight_minor - ad_spend_minor"))
    return found.withColumn("margin", F.try_divide(F.col("profit_minor").cast("double"), (F.col("sales_minor") - F.col("refunded_minor")).cast("double")))

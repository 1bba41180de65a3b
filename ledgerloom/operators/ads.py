"""Advertising spend: reduce repeated pulls and report by campaign.

The ad platform is pulled every six hours and each pull carries the day's
running total, so a later pull replaces the earlier figure and is never
added to it.  Per-store windows only ever run on rows already aggregated to
one per campaign (or campaign and day), never on raw pulls.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

AD_SPEND_KEY = ("store_id", "campaign_id", "spend_date")
AD_SPEND_COLUMNS = AD_SPEND_KEY + ("ad_account_id", "campaign_name", "spend_minor", "currency",
                                   "impressions", "clicks", "pulled_at")


def sync_ad_spend(pulls: DataFrame) -> DataFrame:
    """One row per (store, campaign, day): the pull with greatest
    (pulled_at, spend_minor, campaign_name) wins, so a later lower figure
    replaces a higher one and exact repeats change nothing.  Folding an
    already synced table together with new pulls gives the same result as
    folding all pulls, which makes the sync an idempotent upsert."""
    cols = AD_SPEND_COLUMNS[3:]
    win = F.max_by(F.struct(*cols), F.struct("pulled_at", "spend_minor", "campaign_name"))
    return (pulls.groupBy(*AD_SPEND_KEY).agg(win.alias("w"))
            .select(*AD_SPEND_KEY, *[F.col(f"w.{c}").alias(c) for c in cols]))


def campaign_spend(ad_spend: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Spend per store and campaign over [start, end], share of the store and rank."""
    rows = ad_spend.where(F.col("spend_date").between(F.lit(start), F.lit(end)))
    per = rows.groupBy("store_id", "campaign_id").agg(
        F.sum("spend_minor").alias("spend_minor"), F.count(F.lit(1)).alias("days"))
    store = Window.partitionBy("store_id")
    total = F.sum("spend_minor").over(store)
    return per.select(
        "store_id", "campaign_id", "spend_minor", "days",
        F.try_divide(F.col("spend_minor").cast("double"), total.cast("double")).alias("share"),
        F.rank().over(store.orderBy(F.desc("spend_minor"))).cast("int").alias("spend_rank"))


def top_campaigns(ad_spend: DataFrame, k: int = 5) -> DataFrame:
    """The k campaigns with most spend per store (ties by campaign_id)."""
    per = ad_spend.groupBy("store_id", "campaign_id").agg(
        F.sum("spend_minor").alias("spend_minor"),
        F.max_by("campaign_name", "spend_date").alias("campaign_name"))
    w = Window.partitionBy("store_id").orderBy(F.desc("spend_minor"), F.asc("campaign_id"))
    ranked = per.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= k).select(
        "store_id", "rank", "campaign_id", "campaign_name", "spend_minor")


def spend_restatements(pulls: DataFrame) -> DataFrame:
    """Pulls that lowered the previously reported spend of a campaign-day."""
    w = Window.partitionBy(*AD_SPEND_KEY).orderBy("pulled_at", "spend_minor", "campaign_name")
    prev = F.lag("spend_minor").over(w)
    out = pulls.select(*AD_SPEND_KEY, "pulled_at", "spend_minor", prev.alias("previous_spend_minor"))
    return out.where(F.col("spend_minor") < F.col("previous_spend_minor")).select(
        *AD_SPEND_KEY, "pulled_at", "previous_spend_minor", "spend_minor",
        (F.col("previous_spend_minor") - F.col("spend_minor")).alias("drop_minor"))


def campaign_trend(ad_spend: DataFrame, days: int = 7) -> DataFrame:
    """Daily spend with the trailing ``days``-calendar-day average (gaps are 0)."""
    day_no = F.datediff(F.col("spend_date"), F.lit("1970-01-01").cast("date"))
    w = (Window.partitionBy("store_id", "campaign_id").orderBy(day_no)
         .rangeBetween(-(days - 1), 0))
    return ad_spend.select(
        "store_id", "campaign_id", "spend_date", "spend_minor",
        (F.sum("spend_minor").over(w) / F.lit(float(days))).alias("trailing_7d_avg"))


# Month-to-date spend above this multiple of the expected spend counts as overspend.
OVERSPEND_RATIO = 1.25


def campaign_pacing(ad_spend: DataFrame, overspend_ratio: float = OVERSPEND_RATIO) -> DataFrame:
    """Month-to-date spend of each campaign against the pace of its previous month.

    baseline_daily_minor is the previous calendar month's total spend over
    that month's number of days; expected spend by a date is the baseline
    times the day of the month.  The month-to-date sum is a window over one
    campaign's days of one month; the previous month joins on an equality
    key, so no range join is needed.
    """
    month = F.trunc("spend_date", "month")
    d = ad_spend.select("store_id", "campaign_id", "spend_date", "spend_minor", month.alias("month"))
    w = (Window.partitionBy("store_id", "campaign_id", "month").orderBy("spend_date")
         .rowsBetween(Window.unboundedPreceding, 0))
    d = d.withColumn("mtd_spend_minor", F.sum("spend_minor").over(w).cast("bigint"))
    prev = (d.groupBy("store_id", "campaign_id", "month").agg(F.sum("spend_minor").alias("_total"))
            .select("store_id", "campaign_id", F.add_months("month", 1).alias("month"),
                    (F.col("_total") / F.dayofmonth(F.last_day("month"))).alias("baseline_daily_minor")))
    j = d.join(prev, ["store_id", "campaign_id", "month"], "left")
    expected = F.col("baseline_daily_minor") * F.dayofmonth("spend_date")
    pace = F.try_divide(F.col("mtd_spend_minor").cast("double"), expected)
    return j.select("store_id", "campaign_id", "spend_date", "mtd_spend_minor", "baseline_daily_minor",
                    pace.alias("pace"), F.coalesce(pace > F.lit(overspend_ratio), F.lit(False)).alias("overspend"))


def campaign_returns(ad_spend: DataFrame, result_pulls: DataFrame) -> DataFrame:
    """Spend, credited purchases and their ratio per store, campaign and month.

    A later pull of a day's results replaces the earlier ones, even when it is lower.
    """
    day = ["store_id", "campaign_id", "result_date"]
    results = result_pulls.groupBy(*day).agg(
        F.max_by(F.struct("purchases", "purchase_value_minor"), F.struct("pulled_at", "purchases", "purchase_value_minor")).alias("r"))
    month = lambda c: F.trunc(c, "month").alias("month")
    rows = ad_spend.select("store_id", "campaign_id", month("spend_date"), "spend_minor").unionByName(
        results.select("store_id", "campaign_id", month("result_date"), "r.*"), allowMissingColumns=True)
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c)
    sums = rows.groupBy("store_id", "campaign_id", "month").agg(*map(total, ("spend_minor", "purchases", "purchase_value_minor")))
    names = ad_spend.groupBy("store_id", "campaign_id").agg(F.max_by("campaign_name", "spend_date").alias("campaign_name"))
    ratio = lambda a, b: F.try_divide(F.col(a).cast("double"), F.col(b).cast("double"))
    return sums.join(names, ["store_id", "campaign_id"], "left").select(
        "store_id", "campaign_id", "month", "campaign_name", "spend_minor", "purchases", "purchase_value_minor",
        ratio("purchase_value_minor", "spend_minor").alias("roas"), ratio("spend_minor", "purchases").alias("cost_per_purchase_minor"))

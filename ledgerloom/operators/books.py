"""Double-entry postings, and monthly figures as they stood when each month was closed."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.sizing import broadcast_if_small
from ledgerloom.functions.time import business_day

LEDGER_COLUMNS = ("store_id", "doc_type", "doc_id", "account", "posted_on", "currency", "amount_minor")


def post(rows: DataFrame, doc_type: str, doc_id: Column, at: Column, accounts: dict[str, Column]) -> DataFrame:
    """One posting per row and account; debits are positive. A document that does not add up to 0 fails the job.

    ``at`` is an instant, or a date where the day is fixed already.
    """
    amounts = {name: F.coalesce(amount, F.lit(0)).cast("bigint") for name, amount in accounts.items()}
    entries = F.array(*(F.struct(F.lit(name).alias("account"), amount.alias("amount_minor")) for name, amount in amounts.items()))
    total = reduce(Column.__add__, amounts.values())
    broken = F.raise_error(F.concat(F.lit(f"{doc_type} does not balance: "), doc_id)).cast("array<struct<account string, amount_minor bigint>>")
    dated = rows.select("store_id", F.lit(doc_type).alias("doc_type"), doc_id.alias("doc_id"), at.alias("at"), F.when(total == 0, entries).otherwise(broken).alias("entries"))
    day = "at" if dict(dated.dtypes)["at"] == "date" else None
    return dated.select("store_id", "doc_type", "doc_id", (F.col("at") if day else F.lit(None)).cast("date").alias("day"),
                        (F.lit(None) if day else F.col("at")).cast("timestamp").alias("ts"), F.inline("entries"))


def general_ledger(registry: DataFrame, payments: DataFrame, refunds: DataFrame, settlements: DataFrame, ad_spend: DataFrame, shipments: DataFrame) -> DataFrame:
    """Postings of every capture, refund, settlement, ad charge and freight charge, in the store's currency and on
    its business day. A store that the registry lacks has neither, but for the day of ad charges."""
    amount, fee = F.coalesce("amount_minor", F.lit(0)), F.coalesce("fee_minor", F.lit(0))
    spend, freight = F.col("spend_minor"), F.col("freight_minor")
    postings = [
        post(payments.where("status = 'captured'"), "capture", F.col("payment_id"), F.col("event_ts"), {"gateway": amount, "sales": -amount}),
        post(refunds, "refund", F.col("refund_id"), F.col("refunded_at"), {"refunds": amount, "gateway": -amount}),
        post(settlements, "settlement", F.col("settlement_id"), F.col("settled_at"), {"bank": amount, "fees": fee, "gateway": -(amount + fee)}),
        post(ad_spend, "ad_spend", F.concat_ws("/", F.col("campaign_id").cast("string"), F.col("spend_date").cast("string")), F.col("spend_date"),
             {"advertising": spend, "payables": -spend}),
        post(shipments, "freight", F.concat_ws("/", "shipping_partner", "awb"), F.col("shipped_at"), {"shipping": freight, "payables": -freight})]
    stores = broadcast_if_small(registry.select("store_id", "timezone", "currency"))
    return reduce(DataFrame.unionByName, postings).join(stores, "store_id", "left").withColumn(
        "posted_on", F.coalesce("day", business_day(F.col("ts"), F.col("timezone")))).select(*LEDGER_COLUMNS)


def closes_between(first: dt.datetime, last: dt.datetime, day: int = 5) -> list[dt.datetime]:
    """Closing instants after ``first``, up to the first one after ``last``. A month closes on this day of the next."""
    found, at = [], first.replace(day=day, hour=0, minute=0, second=0, microsecond=0)
    while not found or found[-1] <= last:
        if at > first:
            found.append(at)
        at = (at.replace(day=1) + dt.timedelta(days=32)).replace(day=day)
    return found


def as_of_closes(rows: DataFrame, arrived: str, closes: list[dt.datetime]) -> DataFrame:
    """Each row once for every close it came before, under a store id that starts with the close's number.

    Any fold by store then gives the state at all closes in one pass.
    """
    late = F.array(*(F.struct(F.lit(str(k)).alias("k"), F.lit(at).alias("at")) for k, at in enumerate(closes)))
    known = F.filter(late, lambda x: F.col(arrived) < x["at"])
    return rows.withColumn("close", F.explode(known)).withColumn("store_id", F.concat_ws("|", F.col("close.k"), "store_id")).drop("close")


def restatements(monthly: DataFrame, closes: list[dt.datetime], measures: dict[str, str]) -> DataFrame:
    """Closed and current figures per store, month and measure.

    ``monthly`` has sums by store at a close (see ``as_of_closes``) and month. The last close comes after all input,
    so it has the current figures; months that close even later are still the same.
    """
    number, last = F.substring_index("store_id", "|", 1).cast("int"), len(closes) - 1
    starts = F.array(*(F.lit((x.replace(day=1) - dt.timedelta(days=1)).replace(day=1).date()) for x in closes))
    rows = monthly.select(number.alias("k"), F.expr("substring(store_id, instr(store_id, '|') + 1)").alias("store_id"), "month", *measures)
    own = (F.get(starts, F.col("k")) == F.col("month")) | ((F.col("k") == last) & (F.col("month") > F.get(starts, F.lit(last))))
    sums = [F.coalesce(F.sum(F.when(which, F.col(c))), F.lit(0)).cast("bigint").alias(f"{c}_{kind}")
            for c in measures for kind, which in (("closed", own), ("current", F.col("k") == last))]
    found = rows.where(own | (F.col("k") == last)).groupBy("store_id", "month").agg(*sums)
    each = F.array(*(F.struct(F.lit(name).alias("measure"), F.col(f"{c}_closed").alias("closed_minor"), F.col(f"{c}_current").alias("current_minor"))
                     for c, name in measures.items()))
    return found.select("store_id", "month", F.inline(each)).withColumn("difference_minor", F.col("current_minor") - F.col("closed_minor"))

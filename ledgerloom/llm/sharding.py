"""Shards of equal row counts that keep linked documents together, by balanced label propagation.

Rows start out dealt evenly. In every round each link looks at how many of its documents each shard holds, and
those elsewhere ask to move to the shard with most. A shard takes no more than it can give: documents that
leave it, and documents without links, which may stand anywhere and are moved the other way. Counts are
therefore the same before and after each round, at most one apart, while fewer and fewer links are cut.

Links larger than a shard fill one shard after another. Only counts by pair of shards reach the driver.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.llm.numbering import number_rows
from ledgerloom.sources.scratch import Scratch

SHARDS = 24
#: What a document takes besides its text, such as its length in a record file.
RECORD_BYTES = 8
#: Marks rows without a link, which may move anywhere.
_FREE = -1


def plan_moves(flows: dict[tuple[int, int], int], shards: int) -> tuple[list[list[int]], list[list[int]], set[int]]:
    """How many of the rows that ask to move may do so, by shard and wished shard; how many free rows go from each
    shard to each, so that all counts stay; and the shards that refused some and have no free row left.

    `flows` counts rows by (shard, wished shard), and free rows by (shard, -1).
    """
    every = range(shards)
    free = [flows.get((i, _FREE), 0) for i in every]
    asked = [[flows.get((i, j), 0) if i != j else 0 for j in every] for i in every]
    take = [list(x) for x in asked]
    changed = True
    while changed:
        changed = False
        for j in every:
            over = sum(take[i][j] for i in every) - sum(take[j]) - free[j]
            for i in sorted(every, key=lambda i: -take[i][j]):
                if over <= 0:
                    break
                less = min(over, take[i][j])
                take[i][j] -= less
                over -= less
                changed = True
    surplus = [sum(take[i][j] for i in every) - sum(take[j]) for j in every]
    give = [[0] * shards for _ in every]
    lacking = [j for j in every if surplus[j] < 0]
    for i in every:
        while surplus[i] > 0:
            j = lacking[-1]
            n = min(surplus[i], -surplus[j])
            give[i][j] += n
            surplus[i] -= n
            surplus[j] += n
            if surplus[j] == 0:
                lacking.pop()
    left = [free[j] - sum(give[j]) + sum(give[i][j] for i in every) for j in every]
    full = {j for j in every if left[j] == 0 and any(take[i][j] < asked[i][j] for i in every)}
    return take, give, full


def _table(numbers: list[list[int]]) -> Column:
    return F.array(*(F.array(*(F.lit(n).cast("long") for n in row)) for row in numbers))


def _wishes(rows: DataFrame, full: set[int]) -> DataFrame:
    """(link, shard, wish): where the documents of a link in one shard would rather be."""
    held = rows.where("link is not null").groupBy("link", "shard").agg(F.count("*").alias("n"))
    own = F.struct("n", F.xxhash64("link", "shard").alias("tie"), "shard")
    best = F.max(F.when(~F.col("shard").isin(*full), own) if full else own).over(Window.partitionBy("link"))
    return held.select("link", "shard", own.alias("own"), best.alias("best")).where("best > own").select("link", "shard", F.col("best.shard").alias("wish"))


def assign_shards(docs: DataFrame, link: Column, shards: int = SHARDS) -> DataFrame:
    """`row` (the columns of `docs`), `shard` (from 0) and `slot` (from 0, without gaps in each shard).

    Rows with an equal, non-null `link` are linked. Row counts of shards differ by one at most. Every row counts
    by itself, repeated or not; an empty table gives an empty result. `docs` should have only the columns that
    the result needs, since every round writes them.
    """
    scratch = Scratch("shards")
    rows = scratch.keep(docs.select(F.struct("*").alias("row"), link.alias("link"), F.monotonically_increasing_id().alias("at")))
    linked = rows.where("link is not null").groupBy("link").agg(F.count("*").alias("n")).where("n > 1").select("link", F.lit(True).alias("linked"))
    dealt = number_rows(rows.withColumn("all", F.lit(0)), ["all"], "at", "number").drop("all", "total")
    dealt = dealt.select("row", "at", "link", (F.col("number") % shards).cast("int").alias("shard")).join(linked, "link", "left")
    rows = scratch.keep(dealt.select("row", "at", F.when(F.col("linked"), F.col("link")).alias("link"), "shard"))
    full: set[int] = set()
    while True:
        free = rows.where("link is null").withColumn("wish", F.lit(_FREE))
        tied = rows.where("link is not null").join(_wishes(rows, full), ["link", "shard"], "left").withColumn("wish", F.coalesce("wish", "shard"))
        asking = scratch.keep(free.unionByName(tied))
        flows = {(r["shard"], r["wish"]): r["n"] for r in asking.groupBy("shard", "wish").agg(F.count("*").alias("n")).collect()}
        take, give, now_full = plan_moves(flows, shards)
        if not any(map(any, take)):
            if not now_full - full:
                break
            full |= now_full
            scratch.drop(asking)
            continue
        full |= now_full
        # the free rows of a shard are dealt by number: the first to shard 0, the next to shard 1, the rest stay
        place = F.size(F.filter(_table([list(accumulate(x)) for x in give])[F.col("shard")], lambda upto: upto <= F.col("number")))
        moved = (F.when(F.col("wish") == F.col("shard"), F.col("shard"))
                 .when(F.col("wish") == _FREE, F.when(place < shards, place).otherwise(F.col("shard")))
                 .when(F.col("number") < _table(take)[F.col("shard")][F.greatest("wish", F.lit(0))], F.col("wish")).otherwise(F.col("shard")))
        last, rows = rows, scratch.keep(number_rows(asking, ["shard", "wish"], "at", "number").select("row", "at", "link", moved.cast("int").alias("shard")))
        scratch.drop(last, asking)
    return scratch.finish(number_rows(rows, ["shard"], "at", "slot").select("row", "shard", F.col("slot").cast("long").alias("slot")))


def document_shards(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """doc_id, size, text_crc32, shard and slot of every row of `docs` (doc_id, text); equal texts are linked.

    A null text has no bytes and no checksum, and is linked with nothing.
    """
    text = F.col("text").cast("binary")
    sized = docs.select("doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + RECORD_BYTES).cast("long").alias("size"),
                        F.crc32(text).alias("text_crc32"), F.xxhash64("text", F.length("text")).alias("same"), F.col("text").isNotNull().alias("has_text"))
    found = assign_shards(sized, F.when(F.col("has_text"), F.col("same")), shards)
    return found.select("row.doc_id", "row.size", "row.text_crc32", "shard", "slot")

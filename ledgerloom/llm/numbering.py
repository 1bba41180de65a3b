"""Gapless numbers within groups of any size, without bringing a group into one task.

Each group is dealt over parts. Counting the parts gives where each one's numbers start, and only the rows of
one part are numbered together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.sources.scratch import Scratch


def _numbered(rows: DataFrame, keys: list[str], order: list[Column], name: str) -> DataFrame:
    """`rows` have a `part`; parts of a group are in order."""
    sizes = rows.groupBy(*keys, "part").agg(F.count("*").alias("size"))
    group = Window.partitionBy(*keys)
    starts = sizes.select(*keys, "part", (F.sum("size").over(group.orderBy("part")) - F.col("size")).alias("start"), F.sum("size").over(group).alias("total"))
    within = F.row_number().over(Window.partitionBy(*keys, "part").orderBy(*order)) - 1
    return rows.withColumn("within", within).join(starts, [*keys, "part"]).withColumn(name, F.col("start") + F.col("within")).drop("part", "start", "within")


def number_rows(rows: DataFrame, keys: list[str], key: str, name: str) -> DataFrame:
    """Add `name`: 0, 1, 2 and so on over the rows that share `keys`, in no special order, and `total`, how many
    they are. `key` differs in every row; `keys` are never null. `rows` must be a written table."""
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return _numbered(rows.withColumn("part", F.pmod(F.xxhash64(key), F.lit(parts))), keys, [F.col(key)], name)


def rank_rows(rows: DataFrame, keys: list[str], order: list[Column], name: str, scratch: Scratch) -> DataFrame:
    """As `number_rows`, but in the order of `order`; rows that are equal in it take any order among each other."""
    dealt = scratch.keep(rows.repartitionByRange(*keys, *order).withColumn("part", F.spark_partition_id()))
    return _numbered(dealt, keys, order, name)

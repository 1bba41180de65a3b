"""Reading landed tables, one store or all of them, and combining per-store copies."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom import schemas

#: When a row of each source arrived.
ARRIVAL = {"webhook_deliveries": "received_at", "order_pulls": "pulled_at", "payment_pulls": "pulled_at", "ad_pulls": "pulled_at",
           "velocity_feed": "updated_at", "itl_feed": "updated_at", "tracking_scans": "scan_ts"}


def table_path(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/{table}.parquet"


def read_store_table(spark: SparkSession, root: str, table: str,
                     store_id: str | None = None) -> DataFrame:
    """Read one landed table with its explicit schema.

    With ``store_id`` the read is limited to that store: the equality filter
    is pushed into the Parquet scan (row groups of other stores are skipped
    on their min/max statistics) and, for tables written partitioned by
    ``store_id``, whole directories are pruned.
    """
    df = spark.read.schema(schemas.TABLES[table]).parquet(table_path(root, table))
    if store_id is not None:
        df = df.where(F.col("store_id") == F.lit(store_id))
    return df


class Tables:
    """Lazy accessor for the landed tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str, store_id: str | None = None):
        self.spark, self.root, self.store_id = spark, root, store_id

    def __getattr__(self, table: str) -> DataFrame:
        if table not in schemas.TABLES:
            raise AttributeError(table)
        return read_store_table(self.spark, self.root, table, self.store_id)


class SchemaMismatch(ValueError):
    """Raised when per-store copies of a table do not share one schema."""


def union_stores(frames: Mapping[str, DataFrame]) -> DataFrame:
    """Combine per-store copies of one table, tagging rows with ``store_id``.

    Every copy must have exactly the same column names and types (in any
    order); otherwise nothing is combined and ``SchemaMismatch`` is raised.
    Columns follow the first store's order, with ``store_id`` first.  The
    union is a narrow operation: no shuffle, partitions are concatenated.
    """
    if not frames:
        raise ValueError("no store frames given")
    items = sorted(frames.items())
    first_id, first = items[0]
    reference = {f.name: f.dataType for f in first.schema.fields}
    for sid, df in items[1:]:
        other = {f.name: f.dataType for f in df.schema.fields}
        if other != reference:
            diff = sorted(set(other.items()) ^ set(reference.items()), key=str)
            raise SchemaMismatch(f"store {sid} differs from {first_id}: {diff}")
    if "store_id" in reference:
        raise SchemaMismatch("per-store copies must not carry store_id themselves")
    cols = [f.name for f in first.schema.fields]
    tagged = [df.select(F.lit(sid).alias("store_id"), *cols) for sid, df in items]
    return reduce(lambda a, b: a.unionByName(b), tagged)


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan over the cluster's cores before CPU-heavy per-row work.

    A landed file with a single row group is read by a single task however
    many cores there are.  When the scan has fewer partitions than the
    session's default parallelism, rows are redistributed round-robin (no
    key, so no skew); a large input already has at least that many splits
    and is left untouched, as are streaming frames.
    """
    if df.isStreaming:
        return df
    target = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(target) if df.rdd.getNumPartitions() < target else df

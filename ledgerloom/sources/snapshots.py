"""Versioned Parquet tables without a table format.

A table is a folder of committed children, and nothing in it is ever overwritten while it is read:

* ``batch=<writer>/`` - rows that one run or micro-batch added. A writer that tries again replaces only its own folder;
* ``snapshot=000007-<id>/`` - the seventh merged copy, partitioned, with a list of the batches it holds.

The stored rows are those of the latest snapshot and of all batches it does not hold. They are versions:
the table's fold, which is idempotent and free of order, makes the current rows of them. Writers need no
common numbering, so streams with any checkpoint, syncs and merges can write the same table at the same time.

A child counts only once Spark's job commit has written its ``_SUCCESS`` marker. Folders are listed through the
Hadoop file system of the path, so the same code works on HDFS, object stores and local disks.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ledgerloom.session import scratch_dir

#: Batches that a table gathers before they are merged into a snapshot.
MERGE_AFTER = 24


class StoredTable:
    """One table: its folder, the schema of its stored rows, and the column its snapshots are partitioned by."""

    def __init__(self, spark: SparkSession, folder: str, schema: T.StructType | str, partition: str = "store_id") -> None:
        self.spark, self.folder, self.partition = spark, folder.rstrip("/"), partition
        self.schema = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def _path(self, name: str):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{name}" if name else self.folder)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def _committed(self, kind: str) -> list[str]:
        fs, path = self._path("")
        names = [x.getPath().getName() for x in fs.listStatus(path)] if fs.exists(path) else []
        return sorted(x for x in names if x.startswith(f"{kind}=") and fs.exists(self._path(f"{x}/_SUCCESS")[1]))

    def _held(self, snapshot: str) -> set[str]:
        fs, path = self._path(f"_held-{snapshot}")
        stream = fs.open(path)
        try:
            return set(self.spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8").split())
        finally:
            stream.close()

    def _parts(self) -> tuple[str | None, list[str]]:
        """The latest snapshot, and the batches it does not hold."""
        batches, snapshots = self._committed("batch"), self._committed("snapshot")
        if not snapshots:
            return None, batches
        held = self._held(snapshots[-1])
        return snapshots[-1], [x for x in batches if x not in held]

    def exists(self) -> bool:
        return self._parts() != (None, [])

    def rows(self, without: str | None = None) -> DataFrame:
        """All stored rows, but for those that the writer ``without`` added since the last merge."""
        return self._read(*self._parts(), without)

    def batch(self, writer: str) -> DataFrame:
        """The rows that one writer added."""
        return self.spark.read.schema(self.schema).parquet(f"{self.folder}/batch={writer}")

    def _read(self, snapshot: str | None, batches: list[str], without: str | None = None) -> DataFrame:
        reader, found = self.spark.read.schema(self.schema), []
        if snapshot:
            found.append(reader.parquet(f"{self.folder}/{snapshot}").select(*self.schema.names))
        paths = [f"{self.folder}/{x}" for x in batches if x != f"batch={without}"]
        if paths:
            found.append(reader.parquet(*paths))
        if not found:
            return self.spark.createDataFrame([], self.schema).where("false")  # known to be empty, so joins with it are left out
        return found[0] if len(found) == 1 else found[0].unionByName(found[1])

    def append(self, rows: DataFrame, writer: str | None = None) -> None:
        """Add rows. A writer that gives the same name again replaces what it added."""
        rows.select(*self.schema.names).write.mode("overwrite").parquet(f"{self.folder}/batch={writer or uuid.uuid4().hex}")

    def replace(self, rows: DataFrame) -> None:
        """Make ``rows`` the whole content."""
        self._snapshot(rows, self._committed("batch"))

    def merge(self, fold: Callable[[DataFrame], DataFrame], without: str | None = None) -> None:
        """Fold all stored rows into the next snapshot, but for those of the writer ``without``."""
        snapshot, batches = self._parts()
        batches = [x for x in batches if x != f"batch={without}"]
        self._snapshot(fold(self._read(snapshot, batches)), [*(self._held(snapshot) if snapshot else ()), *batches])

    def upsert(self, rows: DataFrame, fold: Callable[[DataFrame], DataFrame], writer: str | None = None) -> None:
        """Add folded rows. The first ones of a table are a snapshot, and so is what `MERGE_AFTER` batches add up to.
        A named writer may try again, so its own batch stays apart until it writes the next one."""
        snapshot, batches = self._parts()
        if snapshot is None and not batches and writer is None:
            self._snapshot(fold(rows), [])
            return
        if len(batches) >= MERGE_AFTER:
            self.merge(fold, writer)
        self.append(fold(rows), writer)

    def _snapshot(self, rows: DataFrame, held: list[str]) -> None:
        done = self._committed("snapshot")
        number = int(done[-1].split("=")[1].split("-")[0]) + 1 if done else 1
        name = f"snapshot={number:06d}-{uuid.uuid4().hex[:12]}"
        fs, path = self._path(f"_held-{name}")
        stream = fs.create(path)
        stream.write(bytearray("\n".join(held).encode()))
        stream.close()
        # rebalance splits a large store over several files and gathers small ones
        rows.select(*self.schema.names).hint("rebalance", self.partition).write.partitionBy(self.partition).parquet(f"{self.folder}/{name}")


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to a fresh folder under the shared checkpoint root and
    read it back, cutting lineage.

    Used where a plan would otherwise recompute an expensive input several
    times (iterative algorithms, multi-pass selection).  Unlike an RDD
    checkpoint this computes the input once, and unlike a cache it survives
    the loss of the executors that computed it.
    """
    spark = df.sparkSession
    path = scratch_dir(spark, name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)

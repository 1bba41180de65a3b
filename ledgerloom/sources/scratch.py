"""Intermediate tables of one job, in the cluster's shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerloom.session import scratch_dir


class Scratch:
    """Tables that one job writes and reads again. Writing cuts the lineage, and the files outlive
    any executor. Only tables that this object wrote are ever removed."""

    def __init__(self, name: str) -> None:
        self.name = name
        self._paths: dict[int, str] = {}

    def keep(self, df: DataFrame) -> DataFrame:
        """Write `df` and return a frame that reads the files."""
        spark = df.sparkSession
        path = scratch_dir(spark, self.name)
        df.write.parquet(path)
        written = spark.read.schema(df.schema).parquet(path)
        self._paths[id(written)] = path
        return written

    def drop(self, *written: DataFrame) -> None:
        """Remove tables that nothing reads any more."""
        for table in written:
            path = self._paths.pop(id(table), None)
            if path:
                _remove(table, path)

    def finish(self, result: DataFrame) -> DataFrame:
        """Write the job's result, then remove every other table."""
        others = list(self._paths.values())
        self._paths = {}
        written = self.keep(result)
        for path in others:
            _remove(written, path)
        return written


def _remove(df: DataFrame, path: str) -> None:
    spark = df.sparkSession
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsc.hadoopConfiguration()).delete(target, True)

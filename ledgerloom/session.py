"""Spark session settings and the shared scratch folder.

Jobs that cut lineage or write intermediate tables put them under the
cluster's shared checkpoint folder (``spark.checkpoint.dir``).  The folder is
read from the session and never invented here: on a cluster a machine-local
temporary folder would be lost with its executor.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC instants, adaptive execution (runtime
# coalescing of shuffle partitions, skew-join splitting, broadcast switch),
# and ANSI-safe parsing done explicitly with try_* functions.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "ledgerloom",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings above plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session.

    Looks at the SparkContext's checkpoint directory first, then at the
    ``spark.checkpoint.dir`` setting.  If neither is set, a single-machine
    session (master ``local[...]``) gets a fresh temporary folder, since all
    of its tasks share that machine's disk; on a cluster this raises instead.
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir() if hasattr(sc, "getCheckpointDir") else None
    if not path:
        path = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get(
            "spark.checkpoint.dir", None)
        if path:
            sc.setCheckpointDir(path)
    if not path and sc.master.startswith("local"):
        import tempfile

        sc.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerloom-ck-"))
        path = sc.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder that every "
            "executor can reach (HDFS, object store or a shared mount)")
    return path.rstrip("/")


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/ledgerloom/{name}-{uuid.uuid4().hex[:12]}"

"""Size-checked broadcasting.

A broadcast copies one side of a join to every executor, so it is only safe
for data with a proven bound.  Dimension tables (one row per store and source
or pipeline) are counted first; within the bound they get a broadcast hint,
beyond it the join falls back to a shuffle join (and adaptive execution may
still switch it to a broadcast at run time from the measured size).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows of a dimension table we are willing to copy to every executor.
MAX_BROADCAST_ROWS = 100_000

# Outcome of earlier checks in this process, keyed by application, plan and
# input files.  Landed files are immutable, so the same plan over the same
# files has the same size.
_checked: dict[tuple, bool] = {}


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Broadcast hint for ``df`` only if it has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows, so it stays cheap even if
    the table turns out to be large, and is remembered for the same plan over
    the same files.  Streaming frames are returned as-is.
    """
    if df.isStreaming:
        return df
    key = (df.sparkSession.sparkContext.applicationId, df.semanticHash(), tuple(sorted(df.inputFiles())))
    small = _checked.get(key)
    if small is None:
        small = _checked[key] = df.limit(max_rows + 1).count() <= max_rows
    return F.broadcast(df) if small else df

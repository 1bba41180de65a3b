"""Exact percentiles with linear interpolation, without collecting a group.

Spark's exact ``percentile`` keeps every distinct value of a group in one
task, which fails for a hot group (one store may carry a third of all rows).
When the largest group is small enough (checked first) the built-in is
used; beyond that bound this operator finds the values at the needed ranks
by radix selection over 64-bit integer values instead:

1. count rows per (group, v >> 42) and locate, for every wanted rank, the
   bucket that contains it (a running sum over the few buckets per group);
2. keep only rows in those buckets and count per (group, v >> 21);
3. keep only rows in the chosen sub-buckets and count per exact value.

Every step is an aggregation with map-side combine whose output has at most
2**21 rows per (group, rank), so memory per task is bounded whatever the
group sizes; the data itself is only scanned and filtered.  The narrow
(group, value) table and the small per-level state are written to the shared
checkpoint folder, so each pass reads them instead of recomputing the input.  The result is
exactly the value at zero-based position p x (n - 1), interpolating between
neighbours, as ``percentile`` would give.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.sources.snapshots import materialize

_SHIFTS = (42, 21, 0)

# Largest group handed to Spark's in-memory exact ``percentile``: its buffer
# holds at most this many distinct values in one task.  Larger groups take
# the radix-selection path.
MAX_IN_MEMORY_GROUP = 1_000_000


def exact_percentiles(df: DataFrame, group_cols: Sequence[str], value_col: str,
                      probs: Sequence[float], names: Sequence[str], scale: float = 1.0,
                      bounded_groups: bool = False, materialized: bool = False,
                      max_in_memory_group: int = MAX_IN_MEMORY_GROUP) -> DataFrame:
    """Per group: one double column per probability, value / ``scale``.

    ``value_col`` must be integral (e.g. microseconds).  With
    ``bounded_groups`` the caller asserts the number of groups is bounded
    (stores times a fixed set of topics or couriers), and the small table of
    wanted buckets is broadcast to the row filter instead of shuffling rows.
    With ``materialized`` the caller has already written ``df`` to storage,
    so it is read directly instead of being written again.
    """
    g = list(group_cols)
    data = df.select(*g, F.col(value_col).cast("bigint").alias("_v")).where(F.col("_v").isNotNull())
    if not materialized:
        data = materialize(data, "percentile-values")
    largest = data.groupBy(*g).count().agg(F.max("count").alias("m")).first()["m"] or 0
    if largest <= max_in_memory_group:
        q = F.percentile(F.col("_v"), list(probs))
        got = data.groupBy(*g).agg(q.alias("_q"))
        return got.select(*g, *[(F.col("_q")[i] / F.lit(float(scale))).alias(nm)
                                for i, nm in enumerate(names)])
    return _radix_percentiles(data, g, probs, names, scale, bounded_groups)


def _radix_percentiles(data: DataFrame, g: list[str], probs: Sequence[float], names: Sequence[str],
                       scale: float, bounded_groups: bool) -> DataFrame:

    def small(x: DataFrame) -> DataFrame:
        return F.broadcast(x) if bounded_groups else x

    # Level 1 buckets also give the group sizes.
    b1 = materialize(data.groupBy(*g, F.shiftright("_v", _SHIFTS[0]).alias("_b")).agg(
        F.count(F.lit(1)).alias("_c")), "percentile-buckets")
    n = b1.groupBy(*g).agg(F.sum("_c").alias("_n"))
    pos = [F.lit(float(p)) * (F.col("_n") - 1) for p in probs]
    ranks = n.select(*g, F.explode(F.array_distinct(F.array(
        *[F.floor(x).cast("bigint") for x in pos], *[F.ceil(x).cast("bigint") for x in pos]))).alias("_rank"))
    state = ranks.withColumn("_prefix", F.lit(0).cast("bigint")).withColumn("_offset", F.lit(0).cast("bigint"))

    buckets = b1.withColumn("_prefix", F.lit(0).cast("bigint"))
    prev_shift = None
    for shift in _SHIFTS:
        if prev_shift is not None:
            wanted = state.select(*g, "_prefix").distinct()
            rows = data.withColumn("_prefix", F.shiftright("_v", prev_shift)).join(
                small(wanted), [*g, "_prefix"], "left_semi")
            buckets = rows.groupBy(*g, "_prefix", F.shiftright("_v", shift).alias("_b")).agg(
                F.count(F.lit(1)).alias("_c"))
        w = (Window.partitionBy(*g, "_prefix").orderBy("_b")
             .rowsBetween(Window.unboundedPreceding, 0))
        cum = buckets.withColumn("_cum", F.sum("_c").over(w))
        j = state.join(cum, [*g, "_prefix"])
        below = F.col("_offset") + F.col("_cum") - F.col("_c")
        state = materialize(j.where(
            (below <= F.col("_rank")) & (F.col("_rank") < F.col("_offset") + F.col("_cum"))).select(
            *g, "_rank", F.col("_b").alias("_prefix"), below.alias("_offset")), "percentile-state")
        prev_shift = shift

    values = state.select(*g, "_rank", F.col("_prefix").alias("_value"))
    out = n
    for p, name, x in zip(probs, names, pos):
        lo = values.select(*g, F.col("_rank").alias(f"_lo_{name}"), F.col("_value").alias(f"_vlo_{name}"))
        hi = values.select(*g, F.col("_rank").alias(f"_hi_{name}"), F.col("_value").alias(f"_vhi_{name}"))
        out = (out.withColumn(f"_lo_{name}", F.floor(x).cast("bigint"))
               .withColumn(f"_hi_{name}", F.ceil(x).cast("bigint"))
               .join(lo, [*g, f"_lo_{name}"]).join(hi, [*g, f"_hi_{name}"]))
        frac = x - F.floor(x)
        vlo, vhi = F.col(f"_vlo_{name}").cast("double"), F.col(f"_vhi_{name}").cast("double")
        out = out.withColumn(name, (vlo + (vhi - vlo) * frac) / F.lit(float(scale)))
    return out.select(*g, *names)

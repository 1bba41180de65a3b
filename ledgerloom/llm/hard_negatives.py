"""Hard negatives for contrastive training: for an anchor and one of its positives, rows of other labels that score
nearly as high as the positive, but no higher.

The positives' upper limits cut an anchor's scores into disjoint slots. Every task keeps the first few rows of
each slot, tasks are merged slot by slot, and the window of a positive is answered by the slots from its own
limit downwards. Overlapping windows so share one pass over the table and one small set of rows.

Scores are exact integers: components are multiplied by `SCALE` and rounded down first.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.sources.scratch import Scratch

SCALE = 256
POSITIVES = NEGATIVES = 5
#: A negative scores between these hundredths of the positive's score.
LOW, HIGH = 80, 100
#: Anchors that are sent to all tasks at once; more are searched block by block.
ANCHORS = 4096
_ROWS = 2048
_LEAST, _MOST = -(2**63), 2**63 - 1

#: Of scores, labels and ids of some rows: which rows count for each anchor, slot by slot.
Slots = Callable[[np.ndarray, np.ndarray, np.ndarray], list[np.ndarray]]


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Whole-number components; a shorter vector is filled up with zeros."""
    values, bounds = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64), np.concatenate([[0], np.cumsum(vectors.value_lengths().to_numpy(zero_copy_only=False))])
    out = np.zeros((len(vectors), width))
    place = np.arange(len(values)) - np.repeat(bounds[:-1], np.diff(bounds))
    inside = place < width
    out[np.repeat(np.arange(len(vectors)), np.diff(bounds))[inside], place[inside]] = np.floor(SCALE * values[inside])
    return out


def scores(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of all rows of `a` and `b`. Those beyond 64 bits take the nearest value within."""
    if np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * max(1, a.shape[1]) < 2**53:
        return (a @ b.T).astype(np.int64)
    whole = np.vectorize(int, otypes=[object])
    return np.clip(whole(a) @ whole(b).T, _LEAST, _MOST).astype(np.int64)


def _first(found: np.ndarray, counts: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the `k` highest values of each row where `counts` is true; the first column wins a tie."""
    rows, columns = found.shape
    if np.abs(found).max(initial=0) >= 2**62 // columns:
        found = np.unique(found, return_inverse=True)[1].reshape(found.shape)
    key = np.where(counts, found * columns - np.arange(columns), _LEAST)
    best = np.argpartition(key, max(0, columns - k), axis=1)[:, max(0, columns - k) :]
    row = np.repeat(np.arange(rows), best.shape[1])
    column = best.ravel()
    real = counts[row, column]
    return row[real], column[real]


def _keep_first(table: pa.Table, k: int) -> pa.Table:
    """The first `k` rows of each anchor and slot."""
    anchor, slot, score, row = (table[name].to_numpy() for name in ("anchor", "slot", "score", "vec_id"))
    order = np.lexsort((row, ~score, slot, anchor))
    new = np.ones(len(order), bool)
    new[1:] = (anchor[order][1:] != anchor[order][:-1]) | (slot[order][1:] != slot[order][:-1])
    start = np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))
    return table.take(order[np.arange(len(order)) - start < k])


def _search(rows: DataFrame, ids: np.ndarray, vectors: np.ndarray, slots: Slots, k: int) -> DataFrame:
    """(anchor, slot, score, vec_id): the first `k` rows of each slot of each anchor."""
    shared = rows.sparkSession.sparkContext.broadcast((ids, vectors))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, anchors = shared.value
        held: list[pa.Table] = []
        for batch in batches:
            batch = batch.sort_by("vec_id")
            for start in range(0, batch.num_rows, _ROWS):
                part = batch.slice(start, _ROWS)
                row_ids, labels = part["vec_id"].to_numpy(), part["label"].to_numpy()
                found = scores(anchors, _matrix(part["embedding"], anchors.shape[1]))
                for slot, counts in enumerate(slots(found, labels, row_ids)):
                    a, r = _first(found, counts, k)
                    held.append(pa.table({"anchor": names[a], "slot": np.full(len(a), slot, np.int32), "score": found[a, r], "vec_id": row_ids[r]}))
            if held:
                held = [_keep_first(pa.concat_tables(held), k)]
        for table in held:
            yield from table.to_batches()

    best = Window.partitionBy("anchor", "slot").orderBy(F.desc("score"), "vec_id")
    parts = rows.mapInArrow(run, "anchor long, slot int, score long, vec_id long")
    return parts.withColumn("nth", F.row_number().over(best)).where(F.col("nth") <= k)


def _windows(positives: list, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Upper limits of each anchor's slots, descending, and the least score that any of its windows takes.
    The unused slots of an anchor with fewer positives are empty."""
    upper, least = np.full((len(ids), POSITIVES + 1), _LEAST), np.full(len(ids), _MOST)
    place = {x: k for k, x in enumerate(ids.tolist())}
    for row in positives:
        k = place[row["anchor"]]
        upper[k, row["nth"] - 1] = min(_MOST, HIGH * row["score"] // 100)
        least[k] = min(least[k], -(-LOW * row["score"] // 100))
    return upper, least


def _mine_block(rows: DataFrame, anchors: list, scratch: Scratch) -> DataFrame:
    ids, own = np.array([r["vec_id"] for r in anchors], np.int64), np.array([r["label"] for r in anchors], np.int64)[:, None]
    vectors = pa.array([r["embedding"] for r in anchors], pa.list_(pa.float64()))
    vectors = _matrix(vectors, max(len(r["embedding"]) for r in anchors))
    positives = scratch.keep(_search(rows, ids, vectors, lambda found, labels, row_ids: [(labels == own) & (row_ids != ids[:, None])], POSITIVES))
    upper, least = _windows(positives.collect(), ids)

    def slots(found: np.ndarray, labels: np.ndarray, _: np.ndarray) -> list[np.ndarray]:
        may = (labels != own) & (found >= least[:, None])
        return [may & (found <= upper[:, [k]]) & (found > upper[:, [k + 1]]) for k in range(POSITIVES)]

    near = _search(rows, ids, vectors, slots, NEGATIVES)
    best = near.groupBy("anchor").agg(F.array_sort(F.collect_list(F.struct("slot", (-F.col("score").cast("decimal(20,0)")).alias("down"), "vec_id", "score"))).alias("best"))
    joined = positives.select("anchor", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"), (F.col("nth") - 1).alias("from_slot")).join(best, "anchor")
    exact = F.col("positive_score").cast("decimal(24,0)")
    inside = lambda x: (x["slot"] >= F.col("from_slot")) & (x["score"].cast("decimal(24,0)") * 100 >= exact * LOW) & (x["score"].cast("decimal(24,0)") * 100 <= exact * HIGH)
    return scratch.keep(joined.select("anchor", "positive_id", "positive_score", F.posexplode(F.slice(F.filter("best", inside), 1, NEGATIVES)).alias("at", "negative")).select(
        F.col("anchor").alias("anchor_id"), "positive_id", (F.col("at") + 1).cast("int").alias("rank"), F.col("negative.vec_id").alias("negative_id"),
        "positive_score", F.col("negative.score").alias("negative_score")))


def mine(rows: DataFrame, is_anchor: Column) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score and negative_score for the anchors among `rows`
    (vec_id, label, embedding).

    An anchor's positives are the first `POSITIVES` other rows of its label, and each gets its first `NEGATIVES`
    rows of other labels whose score is `LOW` to `HIGH` hundredths of its own. Higher scores come first, then
    smaller ids. Rows with a null id or label, a null vector, or a component that is null or not finite take no
    part. A repeated id counts once as an anchor (its smallest vector), and row by row otherwise. Shorter vectors
    are filled up with zeros.
    """
    scratch = Scratch("hard-negatives")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(finite, F.lit(False))).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), F.col("embedding").cast("array<double>").alias("embedding"))
    anchors = rows.where(is_anchor).groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("a")).select("vec_id", "a.*")
    anchors = scratch.keep(anchors)
    blocks = max(1, -(-anchors.count() * 5 // (4 * ANCHORS)))
    found = []
    for k in range(blocks):
        block = anchors.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == k).collect()
        if block:
            found.append(_mine_block(rows, block, scratch))
    if not found:
        return rows.sparkSession.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    return scratch.finish(reduce(DataFrame.unionByName, found))

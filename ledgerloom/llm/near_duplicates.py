"""Near-duplicate documents by an exact metric-space join on the Jaccard distance of word shingles.

Documents with equal shingle sets are one class, and only one of each class goes on.

Rare shingles are the first pivots. A document belongs to the regions of the first shingles in a common
order; so many that any two documents close enough must meet in several of them. Shingles that very many
documents hold come last in that order, so a shared passage forms no large region. Parity sketches bound
the distance of documents that meet from below, and what they can't tell apart forms a cluster.

Within a cluster documents are the pivots. A large cluster is cut into Voronoi regions around some of them;
by the triangle inequality a document can only be close to one of another region if it is nearly as near
to that region's pivot, and then it is copied there. Regions are cut again until they are small, and are
joined exactly. Documents that one component already holds are never compared with each other again.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.sources.scratch import Scratch
from ledgerloom.functions.sizing import broadcast_if_small
from ledgerloom.llm.words import SPACED, Words, mix, split
from ledgerloom.operators.components import connected_components

SHINGLE = 5
#: Two documents link when NEAR hundredths of their joint shingles are common.
NEAR = 75
#: A shingle in more documents than this comes last in the common order. Only those that several documents
#: of one run of texts hold are counted, so the order is a matter of speed, never of the result.
COMMON = 300
#: Common shingles that are broadcast at most; beyond it the least common ones keep their place.
MAX_COMMON = 2_000_000
#: Documents of one region that are compared by sketch; more are taken as one cluster.
MAX_MET = 2000
#: Regions up to this size are compared side by side, larger ones one by one.
SMALL_MET = 8
#: Documents of a region that is joined in one task.
MAX_REGION = 4000
#: Pivots that cut a larger region, on average.
PIVOTS = 16
#: Documents that one task sends to their regions at once; each may go to several.
CUT_AT_ONCE = 128
SKETCH_BITS = 2048
_FILTER_BITS = 25
_COLUMNS = 2048
_STEP = 500_000
_TEXT_BYTES = 1 << 20


def _shingles(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text and the text each is from, by text. A text with fewer than `SHINGLE`
    words is one shingle as a whole."""
    hashes, count = words.hashes(), np.diff(words.first)
    text = np.repeat(np.arange(len(count)), count)
    full = words.windows(hashes, SHINGLE)
    inside = text[: len(full)] == text[SHINGLE - 1 :] if len(full) else np.zeros(0, bool)
    found, owner = [full[inside]], [text[: len(full)][inside]]
    for size in range(1, SHINGLE):
        short = np.flatnonzero(count == size)
        if len(short):
            found.append(words.windows(hashes, size)[words.first[short]])
            owner.append(short)
    found, owner = np.concatenate(found), np.concatenate(owner)
    order = np.lexsort((found, owner))
    found, owner = found[order], owner[order]
    new = np.ones(len(found), bool)
    new[1:] = (found[1:] != found[:-1]) | (owner[1:] != owner[:-1])
    return found[new], owner[new]


def _sketch(found: np.ndarray, owner: np.ndarray, texts: int) -> np.ndarray:
    """For each text `SKETCH_BITS` parities of its shingles. Sets that differ in d shingles differ in at most
    d parities."""
    odd = np.bincount(owner * SKETCH_BITS + (mix(found) >> np.uint64(53)).astype(np.int64), minlength=texts * SKETCH_BITS) & 1
    return np.packbits(odd.astype(bool).reshape(texts, SKETCH_BITS), axis=1)


def _binary(rows: np.ndarray) -> pa.Array:
    width = rows.shape[1]
    return pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(np.arange(0, (len(rows) + 1) * width, width, dtype=np.int32)), pa.py_buffer(np.ascontiguousarray(rows))])


def _map(docs: DataFrame, body, schema: str) -> DataFrame:
    """`body(ids, words, texts)` yields the columns of each run of texts; `docs` is (doc_id, text)."""
    names = [x.split()[0] for x in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for row, stop, words in split(batch.column(1), SPACED, _TEXT_BYTES):
                yield pa.RecordBatch.from_arrays(list(map(pa.array, body(ids[row:stop], words, stop - row))), names=names)

    return docs.mapInArrow(run, schema)


def shingle_sets(docs: DataFrame) -> DataFrame:
    """doc_id, n (distinct shingles), a two-part signature of the set, and its sketch."""
    def body(ids, words, texts):
        found, owner = _shingles(words)
        n = np.bincount(owner, minlength=texts)
        first = np.concatenate([[0], np.cumsum(n)])
        sums = [np.concatenate([[np.uint64(0)], np.cumsum(x)]) for x in (mix(found), mix(found ^ np.uint64(0x5851F42D4C957F2D)))]
        return ids, n.astype(np.int64), *((s[first[1:]] - s[first[:-1]]).view(np.int64) for s in sums), _binary(_sketch(found, owner, texts))

    return _map(docs, body, "doc_id long, n long, sign1 long, sign2 long, sketch binary")


def _common_shingles(docs: DataFrame) -> np.ndarray:
    """Shingles of very many documents, sorted."""
    def body(ids, words, texts):
        found, times = np.unique(_shingles(words)[0], return_counts=True)
        return found[times > 1].view(np.int64), times[times > 1]

    counts = _map(docs, body, "shingle long, times long").groupBy("shingle").agg(F.sum("times").alias("times")).where(F.col("times") > COMMON)
    rows = counts.orderBy(F.desc("times"), "shingle").limit(MAX_COMMON).toPandas()
    return np.sort(rows["shingle"].to_numpy(np.int64).view(np.uint64))


def _prefix(n):
    """First shingles of a document that name its regions. Any near document shares at least
    `n // 10 + 1` of them, for the smaller such number of the two."""
    return n // 4 + 1 + n // 10


def _calls(docs: DataFrame, common: np.ndarray, parts: int) -> DataFrame:
    """The first shingles of every document in the common order, dealt over `parts` by their hash.

    One row has all that a run of texts sends to a part: 32 bits of each shingle, which of the run's documents
    has it, and those documents' ids and set signatures. That takes a third of a row for each shingle. Together
    with the part about 40 bits name a shingle; regions that coincide only cost a comparison.
    """
    shared = docs.sparkSession.sparkContext.broadcast(common)

    def body(ids, words, texts):
        known = shared.value
        found, owner = _shingles(words)
        last = known[np.minimum(np.searchsorted(known, found), len(known) - 1)] == found if len(known) else np.zeros(len(found), bool)
        n = np.bincount(owner, minlength=texts)
        sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(found))])
        ends = np.cumsum(n)
        signs = sums[ends] - sums[ends - n]
        order = np.lexsort((found, last, owner))
        found, owner = found[order], owner[order]
        keep = np.arange(len(found)) - np.repeat(ends - n, n) < _prefix(n)[owner]
        found, owner = found[keep], owner[keep]
        part = ((found >> np.uint64(32)) % np.uint64(parts)).astype(np.int64)
        order = np.argsort(part, kind="stable")
        found, owner, part = found[order].astype(np.uint32), owner[order], part[order]
        names, start = np.unique(part, return_index=True)
        rows = [[], [], [], []]
        for a, b in zip(start, np.append(start[1:], len(part))):
            held, at = np.unique(owner[a:b], return_inverse=True)
            for row, data in zip(rows, (found[a:b], at.astype(np.uint32 if len(held) > 65536 else np.uint16), ids[held].astype(np.int64), signs[held])):
                row.append(data.tobytes())
        return names, *(pa.array(row, pa.binary()) for row in rows)

    return _map(docs, body, "part long, shingles binary, places binary, ids binary, signs binary")


def _meet(calls: pa.Table) -> pa.Table:
    """(region, doc_id, times): documents that share shingles of one part. Shingles of the same documents are one
    region, and `times` counts them. Documents with equal sets are one, under their smallest id."""
    shingle, doc, sign = [], [], []
    for found, places, ids, signs in zip(*(calls[name].to_pylist() for name in ("shingles", "places", "ids", "signs"))):
        found = np.frombuffer(found, np.uint32)
        at = np.frombuffer(places, np.uint16 if len(places) == 2 * len(found) else np.uint32)
        shingle.append(found)
        doc.append(np.frombuffer(ids, np.int64)[at])
        sign.append(np.frombuffer(signs, np.uint64)[at])
    shingle, doc, sign = map(np.concatenate, (shingle, doc, sign))
    order = np.lexsort((sign, shingle))
    shingle, doc, sign = shingle[order], doc[order], sign[order]
    new = np.flatnonzero(np.concatenate([[True], (shingle[1:] != shingle[:-1]) | (sign[1:] != sign[:-1])]))
    shingle, doc = shingle[new], np.minimum.reduceat(doc, new)
    start = np.flatnonzero(np.concatenate([[True], shingle[1:] != shingle[:-1]]))
    met = np.diff(np.append(start, len(shingle)))
    region = np.repeat(np.bitwise_xor.reduceat(mix(doc.view(np.uint64) + np.uint64(1)), start), met)
    region, doc = region[np.repeat(met, met) > 1].view(np.int64), doc[np.repeat(met, met) > 1]
    order = np.lexsort((doc, region))
    region, doc = region[order], doc[order]
    new = np.flatnonzero(np.concatenate([[True], (region[1:] != region[:-1]) | (doc[1:] != doc[:-1])])[: len(doc)])
    return pa.table({"region": region[new], "doc_id": doc[new], "times": np.diff(np.append(new, len(doc)))})


class _Forest:
    """Union-find over document ids; the smallest id names its tree."""

    def __init__(self) -> None:
        self.up: dict[int, int] = {}

    def root(self, x: int) -> int:
        up = self.up
        while (y := up.setdefault(x, x)) != x:
            up[x] = up[y]
            x = up[y]
        return x

    def join(self, a: int, b: int) -> None:
        a, b = self.root(a), self.root(b)
        if a != b:
            self.up[max(a, b)] = min(a, b)


def _may_be_near(n: np.ndarray, sketch: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether sizes and sketches allow rows `a` and `b` to be near, pair by pair. `a` may be one row."""
    near = 4 * np.minimum(n[a], n[b]) >= 3 * np.maximum(n[a], n[b])
    at = np.flatnonzero(near)
    differ = np.bitwise_count(sketch[a if len(a) == 1 else a[at]] ^ sketch[b[at]]).sum(axis=1, dtype=np.int64)
    near[at] = (100 + NEAR) * differ <= (100 - NEAR) * (n[a] + n[b])[at]
    return near


def _tie_region(forest: _Forest, doc: np.ndarray, n: np.ndarray, sketch: np.ndarray) -> None:
    """Join the trees of one region's documents that may be near. One document after another is compared with
    those of other trees, until all that are left share one; a group that is known already costs no comparison."""
    tree, left = np.array([forest.root(x) for x in doc.tolist()]), np.ones(len(doc), bool)
    while True:
        names, counts = np.unique(tree[left], return_counts=True)
        if len(names) < 2:
            break
        pivot = np.flatnonzero(left & (tree == names[counts.argmin()]))[:1]
        others = np.flatnonzero(tree != tree[pivot])
        near = np.unique(tree[others[_may_be_near(n, sketch, pivot, others)]])
        for other in near.tolist():
            forest.join(int(tree[pivot[0]]), other)
        tree[np.isin(tree, near) | (tree == tree[pivot])] = forest.root(int(tree[pivot[0]]))
        left[pivot] = False


def _meetings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links that hold together documents of one region whose sketches may be near. Rows come sorted by
    region; what all regions of a task say makes one forest, so no pairs are listed."""
    forest, held = _Forest(), None
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = [batch.column(0).to_numpy(), batch.column(1).to_numpy(), batch.column(2).to_numpy(),
                np.frombuffer(b"".join(batch.column(3).to_pylist()), dtype=np.uint64).reshape(batch.num_rows, -1)]
        if held is not None:
            rows = [np.concatenate(x) for x in zip(held, rows)]
        name, doc, n, sketch = rows
        start = np.flatnonzero(np.concatenate([[True], name[1:] != name[:-1]]))
        region = np.repeat(np.arange(len(start)), np.diff(np.append(start, len(name))))
        size = np.bincount(region)[region]
        for many in np.flatnonzero((size > MAX_MET) & (np.arange(len(doc)) != start[region])):
            forest.join(int(doc[many]), int(doc[start[region[many]]]))
        few = np.flatnonzero(size <= SMALL_MET)
        for apart in range(1, int(size[few].max(initial=1))):
            few = few[few + apart < len(doc)]
            few = few[region[few] == region[few + apart]]
            for k in range(0, len(few), 50_000):
                a = few[k : k + 50_000]
                a = a[_may_be_near(n, sketch, a, a + apart)]
                for p, q in zip(doc[a].tolist(), doc[a + apart].tolist()):
                    forest.join(p, q)
        ends, sizes = np.append(start[1:], len(name)), np.diff(np.append(start, len(name)))
        for k in np.flatnonzero((sizes > SMALL_MET) & (sizes <= MAX_MET)):
            one = slice(start[k], ends[k])
            _tie_region(forest, doc[one], n[one], sketch[one])
        # the last region may go on in the next batch; its first rows are enough to tie it together
        last = slice(start[-1], min(len(doc), start[-1] + MAX_MET + 1))
        held = [x[last] for x in rows]
    nodes = np.array([(x, forest.root(x)) for x in list(forest.up)], dtype=np.int64).reshape(-1, 2)
    nodes = nodes[nodes[:, 0] != nodes[:, 1]]
    yield pa.RecordBatch.from_arrays([pa.array(nodes[:, 0]), pa.array(nodes[:, 1])], names=["a", "b"])


def _clusters(docs: DataFrame, sets: DataFrame, scratch: Scratch) -> DataFrame:
    """(node, component): documents that may be near others, in clusters no link leaves."""
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    calls = _calls(docs.where("doc_id is not null"), _common_shingles(docs), 2 * parts)
    shared = scratch.keep(calls.groupBy("part").applyInArrow(_meet, "region long, doc_id long, times long"))
    often = shared.groupBy("doc_id").agg(F.sum("times").alias("times"))
    likely = (sets.select("doc_id", "n", "sketch").join(broadcast_if_small(often), "doc_id")
              .where(F.col("times") >= 1 + F.floor(F.ceil(F.col("n") * 0.75) / 10)).drop("times").dropDuplicates(["doc_id"]))
    links = (shared.select("region", "doc_id").distinct().join(likely, "doc_id").repartition("region").sortWithinPartitions("region", "doc_id")
             .select("region", "doc_id", "n", "sketch").mapInArrow(_meetings, "a long, b long"))
    found = connected_components(links)
    scratch.drop(shared)
    return found


def _members(docs: DataFrame, clusters: DataFrame) -> DataFrame:
    """(region, doc_id, shingles) for the documents in `clusters`. A bitmap of fixed size spares most other
    documents the way through the shuffle."""
    slot = F.pmod(F.col("node"), F.lit(1 << _FILTER_BITS))
    words = clusters.groupBy(F.floor(slot / 64).alias("word")).agg(F.bit_or(F.expr(f"shiftleft(1L, cast(pmod(node, {1 << _FILTER_BITS}) % 64 as int))")).alias("bits")).toPandas()
    bits = np.zeros((1 << _FILTER_BITS) // 64, dtype=np.int64)
    bits[words["word"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64)
    shared = docs.sparkSession.sparkContext.broadcast(bits)

    def body(ids, words, texts):
        slots = np.mod(ids.astype(np.int64), 1 << _FILTER_BITS)
        wanted = np.flatnonzero((shared.value[slots >> 6] >> (slots & 63)) & 1)
        found, owner = _shingles(words)
        first = np.searchsorted(owner, np.arange(texts + 1))
        return ids[wanted].astype(np.int64), pa.array([found[first[k] : first[k + 1]].tobytes() for k in wanted], pa.binary())

    sets = _map(docs.where("doc_id is not null"), body, "doc_id long, shingles binary")
    return sets.join(broadcast_if_small(clusters), F.col("node") == F.col("doc_id")).select(F.col("component").alias("region"), "doc_id", "shingles")


def _common(one: np.ndarray, shingles: np.ndarray, first: np.ndarray) -> np.ndarray:
    """How many of `one`'s shingles each set has; set i is `shingles[first[i]:first[i + 1]]`."""
    found, start = np.zeros(len(first), np.int64), 0
    while start < len(first) - 1:
        stop = max(start + 1, int(np.searchsorted(first, first[start] + _STEP, side="right")) - 1)
        part = shingles[first[start] : first[stop]]
        place = np.minimum(np.searchsorted(one, part), len(one) - 1)
        found[start + 1 : stop + 1] = np.diff(np.concatenate([[0], np.cumsum(one[place] == part)])[first[start : stop + 1] - first[start]])
        start = stop
    return found[1:]


def _sets(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Ids, all shingles, bounds and sizes of the sets in a table of members. The shingles stay where Arrow has them."""
    column = rows["shingles"].cast(pa.large_binary()).combine_chunks()
    column = column.chunk(0) if isinstance(column, pa.ChunkedArray) else column
    _, bounds, data = column.buffers()
    bounds = np.frombuffer(bounds, np.int64)[column.offset : column.offset + len(column) + 1] // 8
    shingles = np.frombuffer(data, np.uint64, count=bounds[-1]) if data else np.zeros(0, np.uint64)
    return rows["doc_id"].to_numpy(), shingles[bounds[0] :], bounds - bounds[0], np.diff(bounds)


def _overlaps(shingles: np.ndarray, first: np.ndarray) -> np.ndarray:
    """How many shingles each two sets have in common, in the row of the first of them; set i is `shingles[first[i]:first[i + 1]]`, ascending. It
    goes through the shingles a range of values at a time, so memory does not grow with the sets."""
    sets, steps = len(first) - 1, len(shingles) // _STEP + 1
    both = np.zeros(sets * sets, np.float32)
    edges = [np.uint64(k * 2**64 // steps) for k in range(1, steps)]
    cuts = np.array([[a, *(a + np.searchsorted(shingles[a:b], edges)), b] for a, b in zip(first[:-1], first[1:])])
    for k in range(steps):
        ranges = cuts[:, k : k + 2]
        part = np.concatenate([shingles[a:b] for a, b in ranges])
        _add_overlaps(both, part, np.repeat(np.arange(sets), ranges[:, 1] - ranges[:, 0]))
    return both.reshape(sets, sets)


def _add_overlaps(both: np.ndarray, shingles: np.ndarray, owner: np.ndarray) -> None:
    """A shingle that few sets have adds its pairs one by one; the others are counted by matrix products over
    blocks of columns."""
    sets = math.isqrt(len(both))
    _, code, held = np.unique(shingles, return_inverse=True, return_counts=True)
    order = np.lexsort((owner, code))
    order = order[held[code[order]] > 1]
    code, owner = code[order], owner[order]
    few = max(2, sets // 16)
    rare = held[code] <= few
    one, name = owner[rare], code[rare]
    for apart in range(1, min(few, int(held[name].max(initial=1)))):
        same = np.flatnonzero(name[apart:] == name[:-apart])
        if not len(same):
            break
        np.add.at(both, one[same] * sets + one[same + apart], np.float32(1))
    one, name = owner[~rare], np.unique(code[~rare], return_inverse=True)[1]
    for start in range(0, int(name.max(initial=-1)) + 1, _COLUMNS):
        a, b = np.searchsorted(name, (start, start + _COLUMNS))
        block = np.zeros((sets, _COLUMNS), np.float32)
        block[one[a:b], name[a:b] - start] = 1
        both += (block @ block.T).ravel()


def _join_region(rows: pa.Table) -> pa.Table:
    """(a, b): each document of a region with the smallest one it is linked to, directly or through others."""
    ids, shingles, first, n = _sets(rows)
    both, chunks = _overlaps(shingles, first), [slice(k, k + 256) for k in range(0, len(ids), 256)]
    near = np.concatenate([(100 + NEAR) * both[k].astype(np.int64) >= NEAR * (n + n[k, None]) for k in chunks])
    near |= near.T
    np.fill_diagonal(near, True)
    order = np.argsort(ids, kind="stable")
    near, group = near[np.ix_(order, order)], np.arange(len(ids))
    while True:
        least = np.concatenate([np.where(near[k], group, len(ids)).min(axis=1) for k in chunks])
        least = least[least]
        if (least == group).all():
            break
        group = least
    return pa.table({"a": ids[order], "b": ids[order][group]})


def _cut_region(rows: pa.Table, pivots: pa.Table) -> pa.Table:
    """Send each document to the region of its nearest pivot, and to every other region where a document
    close to it can be."""
    ids, shingles, first, n = _sets(rows)
    names, own, bounds, sizes = _sets(pivots.sort_by("doc_id"))
    both = np.array([_common(own[bounds[k] : bounds[k + 1]], shingles, first) for k in range(len(names))])
    distance = 1 - both / (n + sizes[:, None] - both)
    home = distance.min(axis=0)
    pivot, doc = np.nonzero(distance <= home + 2 * (100 - NEAR) / 100 + 1e-9)
    region = mix(rows["region"].to_numpy().view(np.uint64)[doc] ^ mix(names.view(np.uint64)[pivot] + np.uint64(1))).view(np.int64)
    return pa.table({"parent": rows["region"].to_numpy()[doc], "region": region, "doc_id": ids[doc], "shingles": rows["shingles"].take(doc)})


def _small_regions(members: DataFrame, max_region: int, scratch: Scratch) -> DataFrame:
    """The members in regions of at most `max_region` documents that together hold every near pair."""
    columns, done = ["region", "doc_id", "shingles"], []
    while True:
        sizes = scratch.keep(members.groupBy("region").count())
        large = sizes.where(F.col("count") > max_region)
        done.append(members.join(large, "region", "left_anti").select(columns))
        if large.isEmpty():
            break
        inside = members.join(large, "region")
        pivots = inside.where(F.pmod(F.xxhash64("doc_id", "region"), F.col("count")) < PIVOTS).select(columns)
        pieces = F.floor(F.col("count") / CUT_AT_ONCE).cast("int") + 1
        part = F.pmod(F.xxhash64("doc_id"), pieces).cast("int")
        all_parts = scratch.keep(pivots.join(large, "region").select(*columns, F.explode(F.sequence(F.lit(0), pieces - 1)).alias("part")))
        cut = scratch.keep(inside.select(*columns, part.alias("part")).groupBy("region", "part").cogroup(all_parts.groupBy("region", "part"))
                           .applyInArrow(lambda rows, near: _cut_region(rows, near) if near.num_rows else rows.select(columns).add_column(0, "parent", rows["region"]),
                                         "parent long, region long, doc_id long, shingles binary"))
        new = cut.groupBy("parent", "region").count().join(large.select(F.col("region").alias("parent"), F.col("count").alias("before")), "parent")
        stuck = scratch.keep(new.where((F.col("count") > max_region) & (F.col("count") > 0.7 * F.col("before"))).select("parent", "before").distinct())
        # Pivots can't part these: pairs of blocks of the parent region hold every pair instead.
        blocks = F.ceil(2 * F.col("before") / max_region).cast("int")
        own = F.pmod(F.xxhash64("doc_id", F.lit(7)), blocks).cast("int")
        paired = (members.join(stuck, members["region"] == stuck["parent"]).select(*columns, own.alias("own"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other"))
                  .select(F.xxhash64("region", F.least("own", "other"), F.greatest("own", "other")).alias("region"), "doc_id", "shingles"))
        done.append(paired)
        members = cut.join(stuck, "parent", "left_anti").select(columns)
    out = done[0]
    for more in done[1:]:
        out = out.unionByName(more)
    return out


def near_duplicates(docs: DataFrame, max_region: int = MAX_REGION) -> DataFrame:
    """doc_id, n_shingles and component_id for every row of `docs` (doc_id, text).

    Two documents link if their distinct five-word shingles, without case, have a Jaccard similarity of at
    least 0.75; component_id is the smallest id reachable by links. A text with fewer words is one shingle; a
    null text, or one without words, has none and stays alone, as does a row without id. Rows that repeat an
    id count as one document.
    """
    scratch = Scratch("near-duplicates")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sets = scratch.keep(shingle_sets(docs))
    classes = (sets.where("n > 0 and doc_id is not null").groupBy("n", "sign1", "sign2").agg(F.min("doc_id").alias("first")))
    classes = scratch.keep(sets.drop("sketch").join(classes, ["n", "sign1", "sign2"], "left").select("doc_id", "n", "first"))
    members = scratch.keep(_members(docs, _clusters(docs, sets, scratch)))
    scratch.drop(sets)
    regions = _small_regions(members, max_region, scratch)
    links = regions.groupBy("region").applyInArrow(_join_region, "a long, b long")
    found = connected_components(links).where("node <> component")
    return scratch.finish(classes.join(found, classes["first"] == found["node"], "left")
                          .select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "first", "doc_id").alias("component_id")))

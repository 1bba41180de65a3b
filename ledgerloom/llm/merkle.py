"""A Merkle manifest of a table: one digest for the whole, one for each group, and for every row a proof that it
is part of them.

Each digest is the SHA-256, as lower-case hex text, of its inputs one after another. Rows of a group stand in
order; every three neighbours give a parent, and so on up to one root for the group. The groups' roots, in the
order of the groups, give the root of the table in the same way.

The trees are walked by time-forward processing. Nodes are labelled so that children come before their parents,
and a queue ordered by label hands each node what its children sent; the way back hands each child the part of
its proof above it. Blocks of leaves are whole subtrees that fit into a task, and their roots are the leaves of
the next pass, so neither a task nor the driver ever holds a tree.
"""

from __future__ import annotations

import hashlib
import heapq

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.llm.numbering import rank_rows
from ledgerloom.sources.scratch import Scratch

#: Children of a node.
WAYS = 3
#: Levels that a task builds at once; a block has up to WAYS ** LEVELS leaves.
LEVELS = 7

_GROUP = ["named", "name"]
_PROOF = T.ArrayType(T.StructType([T.StructField("before", T.StringType()), T.StructField("after", T.StringType())]))


def row_digest(*columns: str | Column) -> Column:
    """Digest of the values in order: `-` for a null, otherwise the value's length in bytes, a colon and its text."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(x).cast("string"), F.lit(":"), x), F.lit("-")) for x in texts)).cast("binary"), 256)


def fold_proof(leaf: Column, proof: Column) -> Column:
    """The root that a leaf digest and its proof lead to."""
    return F.aggregate(proof, leaf, lambda digest, run: F.sha2(F.concat(run["before"], digest, run["after"]).cast("binary"), 256))


def sweep(leaves: list[str], levels: int | None = None, ways: int = WAYS) -> tuple[str, list[list[tuple[str, str]]]]:
    """Root of the tree over `leaves`, and for each leaf its siblings before and after it, level by level.
    The tree has `levels` levels above the leaves, or as many as it takes to get to one node."""
    widths = [len(leaves)]
    while widths[-1] > 1 if levels is None else len(widths) <= levels:
        widths.append(-(-widths[-1] // ways))
    first = [sum(widths[:k]) for k in range(len(widths))]
    level_of = [k for k, width in enumerate(widths) for _ in range(width)]
    digests = list(leaves) + [""] * (sum(widths) - len(leaves))

    def parent(node: int) -> int | None:
        level = level_of[node]
        return first[level + 1] + (node - first[level]) // ways if level + 1 < len(widths) else None

    sent: dict[int, list[int]] = {}
    queue: list[tuple[int, int]] = [(parent(node), node) for node in range(len(leaves)) if parent(node) is not None]
    heapq.heapify(queue)
    while queue:
        node, children = queue[0][0], []
        while queue and queue[0][0] == node:
            children.append(heapq.heappop(queue)[1])
        digests[node] = hashlib.sha256("".join(digests[x] for x in children).encode()).hexdigest()
        sent[node] = children
        if (above := parent(node)) is not None:
            heapq.heappush(queue, (above, node))
    proofs: list[list[tuple[str, str]]] = [[] for _ in leaves]
    back: list[tuple[int, list[tuple[str, str]]]] = [(-(len(digests) - 1), [])]
    while back:
        label, above = heapq.heappop(back)
        children = sent.get(-label)
        if children is None:
            proofs[-label] = above
            continue
        for k, child in enumerate(children):
            run = ("".join(digests[x] for x in children[:k]), "".join(digests[x] for x in children[k + 1 :]))
            heapq.heappush(back, (-child, [run, *above]))
    return digests[-1], proofs


def _sweep_block(rows: pa.Table, levels: int) -> pa.Table:
    rows = rows.sort_by("place")
    root, proofs = sweep(rows["digest"].to_pylist(), levels if rows["total"][0].as_py() > WAYS**levels else None)
    runs = [[{"before": a, "after": b} for a, b in proof] for proof in proofs]
    kind = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))
    return rows.append_column("top", pa.array([root] * len(rows), pa.string())).append_column("proof", pa.array(runs, kind))


def _trees(rows: DataFrame, levels: int, scratch: Scratch) -> tuple[DataFrame, DataFrame]:
    """Of `rows` (named, name, place, total, digest and others): all of them with the `proof` up to their group's
    root, and (named, name, digest) of those roots."""
    size, passes = WAYS**levels, []
    most = rows.agg(F.max("total")).first()[0] or 0
    while True:
        rows = rows.withColumn("block", F.floor(F.col("place") / size))
        schema = T.StructType([*rows.schema.fields, T.StructField("top", T.StringType()), T.StructField("proof", _PROOF)])
        done = scratch.keep(rows.groupBy(*_GROUP, "block").applyInArrow(lambda block: _sweep_block(block, levels), schema))
        passes.append(done)
        if most <= size:
            break
        most = -(-most // size)
        rows = done.where((F.col("place") % size == 0) & (F.col("total") > size)).select(
            *_GROUP, F.col("block").alias("place"), F.ceil(F.col("total") / size).alias("total"), F.col("top").alias("digest"))
    above = passes.pop()
    while passes:
        upper = above.select(*_GROUP, F.col("place").alias("block"), F.col("top").alias("upper_top"), F.col("proof").alias("upper_proof"))
        below = passes.pop().join(upper, [*_GROUP, "block"], "left")
        above = below.withColumn("top", F.coalesce("upper_top", "top")).withColumn(
            "proof", F.concat("proof", F.coalesce("upper_proof", F.array().cast(_PROOF)))).drop("upper_top", "upper_proof")
    return above, above.where("place = 0").select(*_GROUP, F.col("top").alias("digest"))


def manifest(rows: DataFrame, digest: Column, group: Column, order: Column, levels: int = LEVELS) -> DataFrame:
    """`row` (the columns of `rows`), leaf, subroot, root, and the proof that leads from leaf to root.

    `digest` is a row's leaf digest (see `row_digest`); `group` is a text, and rows with a null group form the
    first group. Within a group rows stand by `order`, nulls first, and rows that are equal in it by their digest.
    An empty table gives an empty result. `rows` should have only the columns that the result needs.
    """
    scratch = Scratch("manifest")
    leaves = rows.select(F.struct("*").alias("row"), digest.alias("digest"), group.isNotNull().alias("named"), F.coalesce(group, F.lit("")).alias("name"), order.alias("order"))
    ranked = rank_rows(leaves, _GROUP, [F.asc_nulls_first("order"), F.asc("digest")], "place", scratch)
    proved, subroots = _trees(ranked, levels, scratch)
    subroots = scratch.keep(subroots)
    groups = subroots.select(F.lit(True).alias("all"), *_GROUP, "digest")
    groups = rank_rows(groups, ["all"], [F.asc("named"), F.asc("name")], "place", scratch).select(
        F.struct(*_GROUP).alias("group"), F.lit(True).alias("named"), F.lit("").alias("name"), "place", "total", "digest")
    tops, _ = _trees(groups, levels, scratch)
    tops = tops.select("group.named", "group.name", F.col("digest").alias("subroot"), F.col("top").alias("root"), F.col("proof").alias("last"))
    return proved.join(tops, _GROUP).select("row", F.col("digest").alias("leaf"), "subroot", "root", F.concat("proof", "last").alias("proof"))


def proof_digest(proof: Column) -> Column:
    """One digest of all siblings in a proof, from the leaf's level up, left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda run: F.concat(run["before"], run["after"])), "").cast("binary"), 256)

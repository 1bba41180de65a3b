"""Merkle manifest against a plain recursive build."""

import hashlib

from pyspark.sql import functions as F

from ledgerloom.llm import merkle


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def root_of(nodes):
    while len(nodes) > 1:
        nodes = [h(*nodes[k : k + 3]) for k in range(0, len(nodes), 3)]
    return nodes[0]


def test_sweep_proves_every_leaf():
    for n in (1, 2, 3, 4, 9, 10, 28):
        leaves = [h(str(k)) for k in range(n)]
        root, proofs = merkle.sweep(leaves)
        assert root == root_of(leaves)
        for leaf, proof in zip(leaves, proofs):
            for before, after in proof:
                leaf = h(before, leaf, after)
            assert leaf == root


def manifest(rows, **options):
    return merkle.manifest(rows, merkle.row_digest("doc_id", "source", "text"), F.col("source"), F.col("doc_id"), **options)


def test_groups_and_blocks_equal_a_plain_build(frame):
    rows = [(i, [None, "", "b", "é"][min(i % 7, 3)], None if i % 5 == 0 else f"tëxt\n{i}") for i in range(60)] + [(100, "alone", "")]
    enc = lambda x: "-" if x is None else f"{len(str(x).encode())}:{x}"
    groups = {}
    for row in sorted(rows, key=lambda r: r[0]):
        groups.setdefault(row[1], []).append(h(*map(enc, row)))
    names = sorted(groups, key=lambda x: (x is not None, (x or "").encode()))
    subroots = {x: root_of(groups[x]) for x in names}
    root = root_of([subroots[x] for x in names])
    table = frame(rows, "doc_id long, source string, text string").repartition(5)
    found = manifest(table, levels=1).withColumn("folded", merkle.fold_proof(F.col("leaf"), F.col("proof")))
    got = {r.row.doc_id: r for r in found.withColumn("wrong", merkle.fold_proof(F.lit("x"), F.col("proof"))).collect()}
    assert len(got) == len(rows)
    for row in rows:
        r = got[row[0]]
        assert (r.leaf, r.subroot, r.root, r.folded) == (h(*map(enc, row)), subroots[row[1]], root, root)
        assert r.wrong != root


def test_no_rows_and_repeated_rows(frame):
    assert manifest(frame([], "doc_id long, source string, text string")).count() == 0
    got = manifest(frame([(None, None, None), (1, None, "a"), (1, None, "a")], "doc_id long, source string, text string")).collect()
    assert len(got) == 3 and len({r.root for r in got}) == 1

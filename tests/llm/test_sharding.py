"""Sharding: equal counts, gapless slots, copies together."""

from collections import Counter, defaultdict

from pyspark.sql import functions as F

from ledgerloom.llm.sharding import assign_shards, document_shards, plan_moves


def check_law(rows, shards):
    counts = Counter(r.shard for r in rows)
    sizes = [counts[s] for s in range(shards)]
    assert max(sizes) - min(sizes) <= 1
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert all(sorted(x) == list(range(len(x))) for x in slots.values())


def test_copies_share_a_shard_and_counts_stay_equal(frame):
    rows = [(i, f"text {i}") for i in range(300)] + [(1000 + i, f"copy {i // 3}") for i in range(90)] + [(2000 + i, None) for i in range(5)] + [(7, ""), (7, "")]
    got = document_shards(frame(rows, "doc_id long, text string"), 6).collect()
    assert sorted(r.doc_id for r in got) == sorted(r[0] for r in rows)
    check_law(got, 6)
    homes = defaultdict(set)
    for r in got:
        if 1000 <= r.doc_id < 2000:
            homes[(r.doc_id - 1000) // 3].add(r.shard)
    assert all(len(x) == 1 for x in homes.values())
    sizes = {r.doc_id: (r.size, r.text_crc32) for r in got}
    assert sizes[2000] == (8, None) and sizes[7] == (8, 0) and sizes[0][0] == 14


def test_a_link_larger_than_a_shard_fills_few_shards(frame):
    rows = [(i, "same" if i < 100 else f"text {i}") for i in range(300)]
    got = document_shards(frame(rows, "doc_id long, text string"), 10).collect()
    check_law(got, 10)
    assert len({r.shard for r in got if r.doc_id < 100}) <= 5


def test_without_rows_or_free_rows(frame):
    assert document_shards(frame([], "doc_id long, text string")).count() == 0
    pairs = frame([(i, i // 2) for i in range(40)], "`a.b` long, shard long")
    got = assign_shards(pairs, F.col("shard"), 4).collect()
    check_law(got, 4)
    assert sorted(r.row["a.b"] for r in got) == list(range(40))


def test_planned_moves_keep_all_counts():
    flows = {(0, -1): 2, (0, 1): 5, (1, -1): 1, (1, 0): 1, (1, 2): 3, (2, -1): 0, (2, 1): 4, (2, 2): 1}
    take, give, _ = plan_moves(flows, 3)
    for j in range(3):
        assert sum(take[i][j] + give[i][j] for i in range(3)) == sum(take[j]) + sum(give[j])
        assert sum(give[j]) <= flows[(j, -1)]
    assert sum(map(sum, take)) > 0

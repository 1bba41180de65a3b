"""Hard negatives against a search that scores every pair."""

import math
import random

from pyspark.sql import functions as F

from ledgerloom.llm import hard_negatives

SCHEMA = "vec_id long, label int, embedding array<float>"


def plain(rows, anchors):
    usable = [(i, label, [math.floor(256 * x) for x in v]) for i, label, v in rows
              if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for i, label, v in usable:
        if i not in anchors:
            continue
        scored = sorted((-sum(a * b for a, b in zip(v, w)), j, other) for j, other, w in usable if j != i)
        for p, j, _ in [x for x in scored if x[2] == label][:5]:
            near = [(s, n) for s, n, other in scored if other != label and 80 * -p <= 100 * -s <= 100 * -p]
            out += [(i, j, k + 1, n, -p, -s) for k, (s, n) in enumerate(near[:5])]
    return sorted(out)


def test_equals_a_search_over_all_pairs(frame, monkeypatch):
    dice = random.Random(5)
    rows = [(i, dice.randrange(3), [round(dice.uniform(-0.2, 1) * 8) / 8 for _ in range(4)]) for i in range(120)]
    rows += [(200 + i, i % 3, [0.5, 0.5, 0.5, 0.5]) for i in range(30)]
    rows += [(300, None, [1.0] * 4), (301, 1, None), (302, 1, [1.0, None, 1.0, 1.0]), (303, 1, [math.inf] * 4), (304, 1, [math.nan] * 4), (305, 1, [])]
    want = plain(rows, set(range(0, 400, 10)))
    table = frame(rows, SCHEMA).repartition(3)
    assert sorted(map(tuple, hard_negatives.mine(table, F.col("vec_id") % 10 == 0).collect())) == want and len(want) > 100
    monkeypatch.setattr(hard_negatives, "ANCHORS", 8)
    assert sorted(map(tuple, hard_negatives.mine(table, F.col("vec_id") % 10 == 0).collect())) == want


def test_very_large_components_stay_exact(frame):
    rows = [(0, 1, [2.0**22, 1.0]), (1, 1, [2.0**22, 3.0]), (2, 2, [2.0**22, 2.0]), (3, 2, [2.0**22, 2.5])]
    got = hard_negatives.mine(frame(rows, SCHEMA), F.col("vec_id") == 0).collect()
    assert sorted(map(tuple, got)) == plain(rows, {0}) and [r.negative_id for r in got] == [3, 2]


def test_nothing_to_mine(frame):
    assert hard_negatives.mine(frame([], SCHEMA), F.lit(True)).count() == 0
    assert hard_negatives.mine(frame([(1, 1, [1.0])], SCHEMA), F.lit(True)).count() == 0

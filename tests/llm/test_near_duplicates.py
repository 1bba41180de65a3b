"""Near duplicates against a comparison of all pairs."""

import random
import re

import pytest

from ledgerloom.llm.near_duplicates import near_duplicates


def components(rows):
    sets = {}
    for i, text in rows:
        words = re.findall(r"[^ \t-\r]+", (text or "").lower())
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    up = {i: i for i in sets}

    def root(x):
        while up[x] != x:
            x = up[x]
        return x

    names = sorted(sets)
    for k, a in enumerate(names):
        for b in names[k + 1 :]:
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 75 * (len(sets[a]) + len(sets[b]) - both):
                x, y = root(a), root(b)
                up[max(x, y)] = min(x, y)
    return {i: (len(sets[i]), root(i)) for i in names}


@pytest.mark.parametrize("max_region", [2000, 12])
def test_equals_a_comparison_of_all_pairs(frame, max_region):
    """Made-up texts around the limit of similarity, chains of edits, a shared passage and exact copies."""
    dice = random.Random(11)
    vocabulary = [f"w{k}" for k in range(400)]
    passage = dice.choices(vocabulary, k=40)
    rows = []
    for _ in range(12):
        words = dice.choices(vocabulary, k=dice.randrange(4, 120))
        for _ in range(dice.randrange(1, 12)):
            rows.append((len(rows), " ".join(words)))
            words = list(words)
            for _ in range(dice.randrange(0, 3)):
                words[dice.randrange(len(words))] = dice.choice(vocabulary)
    rows += [(len(rows) + k, " ".join(passage + dice.choices(vocabulary, k=dice.randrange(2, 60)))) for k in range(40)]
    rows += [(1000 + k, rows[k][1].upper()) for k in range(0, 60, 7)] + [(2000, None), (2001, ""), (2002, " \n"), (2003, "one"), (2004, "One")]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(frame(rows, "doc_id long, text string").repartition(5), max_region=max_region).collect()}
    assert got == components(rows)

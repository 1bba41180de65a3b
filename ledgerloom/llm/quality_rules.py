"""Quality rules: text statistics as Spark expressions and a decision list learned from labels.

A learned rule is a conjunction of thresholds on those statistics ("symbols per word over 0.4 and
distinct words under 0.7"). Rules are found by sequential covering: grow the conjunction that best
separates poor documents, prune it on rows held back from growing, set the rows it covers aside, and
go on. The list becomes one ordered CASE expression, so scoring a corpus is a scan without a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import inf, log2, nextafter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.sources.scratch import Scratch

#: White space between words, as a regular expression class.
SPACE = r"[\x20\x09-\x0D]"
SYMBOLS = r"[#*$%&|<>]+"
WINDOW = 8

#: Labelled documents that rules are learned from, at most; those with the smallest id hashes.
MAX_LABELLED = 20_000
#: Shares of the good and of the poor documents between which thresholds are tried: evenly spread, and close to both
#: ends, so that rare kinds of poor documents can be parted from good ones.
SHARES = sorted({k / 32 for k in range(33)} | {x for k in range(6, 12) for x in (2.0**-k, 1 - 2.0**-k)})
MAX_RULES, MAX_CONDITIONS = 12, 3
#: Share of poor documents among those that a rule covers, on rows it was not grown on.
MIN_PRECISION = 0.95
MIN_COVERED = 5


def _let(value: Column, body) -> Column:
    """`body(value)` with `value` computed once a row."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _repeated_words(words: Column) -> Column:
    """Words that lie in a window of `WINDOW` words found twice or more in the same text."""
    windows = F.slice(_let(F.transform(words, lambda x: F.xxhash64(x)), lambda h: F.transform(
        h, lambda _, i: F.xxhash64(F.slice(h, i + 1, WINDOW)))), F.lit(1), F.size(words) - (WINDOW - 1))

    def covered(h: Column) -> Column:
        ordered = F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))
        twice = lambda s: F.transform(
            F.filter(s, lambda x, k: F.coalesce(F.get(s, k + 1)["h"] == x["h"], F.lit(False))
                     | F.coalesce(F.get(s, k - 1)["h"] == x["h"], F.lit(False))), lambda x: x["i"])
        steps = lambda p: F.aggregate(
            F.transform(p, lambda x, k: F.least(F.lit(WINDOW), F.coalesce(F.get(p, k + 1) - x, F.lit(WINDOW)))),
            F.lit(0), lambda a, b: a + b)
        return F.when(F.size(F.array_distinct(h)) < F.size(h),
                      _let(ordered, lambda s: _let(F.sort_array(twice(s)), steps))).otherwise(F.lit(0))

    return F.when(F.size(words) > WINDOW, _let(windows, covered)).otherwise(F.lit(0)).cast("long")


def text_statistics(text: Column) -> Column:
    """A struct of counts over a whole text; a null text counts as empty."""
    text = F.coalesce(text, F.lit(""))
    words = F.array_remove(F.split(text, SPACE + "+"), "")
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    return _let(words, lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.regexp_replace(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        _repeated_words(w).alias("n_repeat_words"),
        F.size(F.array_distinct(w)).cast("long").alias("n_distinct_words"),
        F.length(F.regexp_replace(text, r"[^\p{Lu}]+", "")).cast("long").alias("n_capitals"),
        F.length(F.regexp_replace(text, r"[^.,;:!?]+", "")).cast("long").alias("n_marks")))


def base_failed(s: Column) -> Column:
    """Too short, or largely made of repeated windows."""
    return (s["n_words"] < 20) | (100 * s["n_repeat_words"] > 30 * s["n_words"])


def _measures(s: Column) -> dict[str, Column]:
    """What rules may test, each comparable between short and long texts."""
    words, chars = F.greatest(s["n_words"], F.lit(1)), F.greatest(s["word_chars"], F.lit(1))
    return {
        "symbols per word": s["n_symbols"] / words,
        "capitals per character": s["n_capitals"] / chars,
        "marks per word": s["n_marks"] / words,
        "repeated words": s["n_repeat_words"] / words,
        "distinct words": s["n_distinct_words"] / words,
        "characters per word": s["word_chars"] / words,
        "repeated lines per word": s["n_dup_lines"] / words,
    }


@dataclass(frozen=True)
class Condition:
    measure: str
    above: bool
    cut: float

    def column(self, s: Column) -> Column:
        value = _measures(s)[self.measure]
        return value > self.cut if self.above else value <= self.cut

    def __str__(self) -> str:
        return f"{self.measure} {'>' if self.above else '<='} {self.cut:.4g}"


@dataclass(frozen=True)
class Rule:
    """Rejects a document that meets every condition."""

    conditions: tuple[Condition, ...]

    def column(self, s: Column) -> Column:
        out = F.lit(True)
        for c in self.conditions:
            out = out & c.column(s)
        return out

    def __str__(self) -> str:
        return "reject if " + " and ".join(map(str, self.conditions))


def keeps(rules: list[Rule], s: Column) -> Column:
    """The verdict of the decision list, as an ordered conditional expression."""
    out = F.when(base_failed(s), F.lit(False))
    for rule in rules:
        out = out.when(rule.column(s), F.lit(False))
    return out.otherwise(F.lit(True))


def learn_rules(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> list[Rule]:
    """Learn when to reject from `labels` (doc_id, quality: 1 good, 0 poor).

    Unlabelled documents, null labels and labels of unknown documents teach nothing; without poor
    examples the list is empty and rejects nothing. Of labels that contradict each other for one id,
    the poorer counts. Only counts by threshold come to the driver.
    """
    chosen = (labels.where("doc_id is not null and quality is not null")
              .groupBy("doc_id").agg(F.min("quality").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled))
    stats = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
             .select("doc_id", (F.col("quality") == 0).alias("poor"), text_statistics(F.col("text")).alias("s")))
    names = list(_measures(F.col("s")))
    scratch = Scratch("quality-rules")
    rows = scratch.keep(stats.select("s", "poor", (F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(3)) == 0).alias("held"),
                                     *(m.alias(f"m{i}") for i, m in enumerate(_measures(F.col("s")).values()))))
    rows = rows.where(~base_failed(F.col("s")))
    found = {r["poor"]: r for r in rows.groupBy("poor").agg(*(
        F.percentile_approx(f"m{i}", SHARES, MAX_LABELLED).alias(f"m{i}") for i in range(len(names)))).collect()}
    if len(found) < 2:
        return []
    cuts = [_cuts(found[False][f"m{i}"], found[True][f"m{i}"]) for i in range(len(names))]
    passed = lambda value, edges: F.size(F.filter(F.array(*map(F.lit, edges)), lambda c: value > c))
    binned = scratch.keep(rows.select("s", "poor", "held", F.array(*(
        passed(F.col(f"m{i}"), edges) for i, edges in enumerate(cuts))).alias("bins")).coalesce(4))
    rules: list[Rule] = []
    while len(rules) < MAX_RULES:
        rule = _grow(binned, names, cuts)
        if rule is None:
            break
        rules.append(rule)
        binned = binned.where(~rule.column(F.col("s")))
    return rules


def _cuts(good: list[float], poor: list[float]) -> list[float]:
    """Thresholds between the values found, and right outside those of all good documents."""
    values = sorted({*good, *poor})
    return sorted({(a + b) / 2 for a, b in zip(values, values[1:])} | {nextafter(good[0], -inf), good[-1]})


def _grow(rows: DataFrame, names: list[str], cuts: list[list[float]]) -> Rule | None:
    """The next rule, grown on two thirds of the rows and pruned on the rest. If that one is not precise enough,
    the single condition that is and covers most."""
    conditions: list[Condition] = []
    held: list[tuple[int, int]] = []
    precise = lambda p, n: p >= MIN_COVERED and p >= MIN_PRECISION * (p + n)
    single: tuple[int, Condition] | None = None
    while len(conditions) < MAX_CONDITIONS:
        cells = (rows.select("poor", "held", F.posexplode("bins").alias("measure", "bin"))
                 .groupBy("measure", "bin", "poor", "held").count().collect())
        counts = {(r["measure"], r["bin"], r["poor"], r["held"]): r["count"] for r in cells}
        total = lambda i, lo, hi, poor, part: sum(counts.get((i, b, poor, part), 0) for b in range(lo, hi))
        bins = len(cuts[0]) + 1
        poor, good = total(0, 0, bins, True, False), total(0, 0, bins, False, False)
        if not poor or not good:
            break
        best = None
        for i, edges in enumerate(cuts):
            for k, cut in enumerate(edges):
                for above, lo, hi in ((True, k + 1, len(edges) + 1), (False, 0, k + 1)):
                    p, n = total(i, lo, hi, True, False), total(i, lo, hi, False, False)
                    gain = p * (log2(p / (p + n)) - log2(poor / (poor + good))) if p else 0
                    if gain > 1e-9 and (best is None or gain > best[0]):
                        best = gain, i, above, cut, lo, hi
                    if not conditions and precise(p, n) and (single is None or p > single[0]) and precise(
                            total(i, lo, hi, True, True), total(i, lo, hi, False, True)):
                        single = p, Condition(names[i], above, cut)
        if best is None:
            break
        _, i, above, cut, lo, hi = best
        conditions.append(Condition(names[i], above, cut))
        held.append((total(i, lo, hi, True, True), total(i, lo, hi, False, True)))
        rows = rows.where(conditions[-1].column(F.col("s")))
    worth = [((p - n) / (p + n) if p + n else -1, -k, k + 1) for k, (p, n) in enumerate(held)]
    if not worth:
        return None
    size = max(worth)[2]
    if precise(*held[size - 1]):
        return Rule(tuple(conditions[:size]))
    return single and Rule((single[1],))


def judge(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """doc_id, the statistics, base_failed and kept for every row of `docs`, repeated ids included.
    Null and empty texts have no words and fail the base test."""
    s = F.col("s")
    return (docs.select("doc_id", text_statistics(F.col("text")).alias("s"))
            .select("doc_id", "s.*", base_failed(s).alias("base_failed"), keeps(rules, s).alias("kept")))


def filter_documents(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """The rows of `docs` that the rules keep, with all their columns."""
    return docs.where(_let(text_statistics(docs["text"]), lambda s: keeps(rules, s)))

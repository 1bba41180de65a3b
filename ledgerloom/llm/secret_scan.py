"""Secret scans: known formats of credentials, and strings that are too random to be words.

Known formats are found by pattern. Any other long run of key characters goes through a battery of
randomness tests in the encoding it seems to have (hex, base32, alphanumeric, base64): chi-squared
uniformity of its symbols, runs above and below the middle of the alphabet, and correlation of
neighbours. What passes all three gets the chance that ordinary text of the same length would repeat
so few symbols; short strings cannot reach a small one. The Benjamini-Hochberg rule over all strings
tested in the corpus, ordinary ones included, then keeps the expected share of false finds under `FALSE_SHARE`.

Everything is a DataFrame expression, so scans run inside the JVM without a shuffle of texts.
"""

from __future__ import annotations

from functools import reduce
from math import pi, sqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.sources.scratch import Scratch


def _let(value: Column, body) -> Column:
    """`body(value)` with `value` computed once a row."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


#: Pattern, group whose length counts, least length, and a cheap test that any match passes.
KNOWN = {
    "assign": (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8,
               lambda t: _let(F.lower(t), lambda x: x.contains("passw") | x.contains("secret") | x.contains("token") | x.contains("api"))),
    "access": (r"AKIA[A-Z0-9]+", 0, 16, lambda t: t.contains("AKIA")),
    "hex": (r"[0-9a-f]{32,}", 0, 32, lambda t: t.rlike("[0-9a-f]{32}")),
}
#: Kind of a find that only the randomness tests make.
RANDOM = "random"
_KEY = "A-Za-z0-9+/_-"
#: Stands for each character of a known find while other strings are searched. Unicode keeps it out of texts.
_TAKEN = "\uffff"
#: Long runs of key characters with a digit and a letter, and their padding. Any other "=" parts a name from its value.
CANDIDATE = rf"(?<![\uffff{_KEY}])(?=[{_KEY}]*[0-9])(?=[{_KEY}]*[A-Za-z])[{_KEY}]{{20,}}+(?!\uffff)(?:=+(?![={_KEY}]))?"

#: Encodings from narrow to wide: what a string must match, its symbols in order, and the chance that
#: two symbols of an ordinary string are equal (letters of text, or padded and counted-up hex).
ENCODINGS = (
    ("^[0-9a-f]+$", "0123456789abcdef", 0.125),
    ("^[0-9A-F]+$", "0123456789ABCDEF", 0.125),
    ("^[A-Z2-7]+$", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", 0.065),
    ("^[A-Za-z0-9]+$", "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz", 0.065),
    ("^[A-Za-z0-9+/]+$", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", 0.065),
    ("^[A-Za-z0-9_-]+$", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789-_", 0.065),
)
#: Level at which one test calls a string not random.
TEST_LEVEL = 0.001
#: Expected share of ordinary strings among the random ones reported.
FALSE_SHARE = 0.01
_BINS_PER_POWER = 10


#: Values summed at a time. Arrays grow by copying, so long ones are built from parts.
_PART = 256


def _running_sums(values: Column) -> Column:
    """The sum of `values` up to each of them."""
    def sums(v: Column) -> Column:
        return F.slice(F.aggregate(v, F.array(F.lit(0)), lambda s, x: F.concat(s, F.array(F.element_at(s, -1) + x))), F.lit(2), F.size(v))

    def joined(parts: Column) -> Column:
        return _let(F.concat(F.array(F.lit(0)), sums(F.transform(parts, lambda p: F.element_at(p, -1)))),
                    lambda before: F.flatten(F.transform(parts, lambda p, i: F.transform(p, lambda x: x + F.get(before, i)))))

    parts = F.transform(F.sequence(F.lit(0), F.floor((F.size(values) - 1) / _PART).cast("int")), lambda i: sums(F.slice(values, i * _PART + 1, F.lit(_PART))))
    return F.when(F.size(values) == 0, F.array().cast("array<int>")).otherwise(_let(parts, joined))


def _matches(text: Column, pattern: str, group: int) -> Column:
    """Matches of `pattern`, each with the text before it and one group; last comes the text after all."""
    return F.arrays_zip(F.split(text, pattern, -1).alias("before"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"),
                        F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("part"))


def _found(text: Column, pattern: str, group: int = 0) -> Column:
    """Matches of `pattern`: start and end in characters, the match, and one group of it."""
    def placed(matches: Column) -> Column:
        ends = _running_sums(F.transform(matches, lambda m: F.length(m["before"]) + F.length(m["match"])))
        return F.transform(F.arrays_zip(matches.alias("m"), ends.alias("end")), lambda x: F.struct(
            (x["end"] - F.length(x["m"]["match"])).alias("start"), x["end"].alias("end"), x["m"]["match"].alias("match"), x["m"]["part"].alias("part")))

    return _let(F.filter(_matches(text, pattern, group), lambda m: m["match"].isNotNull()), placed)


def _without_known(text: Column) -> Column:
    """`text` with every character of known finds replaced, so that other finds keep their places."""
    def cover(text: Column, pattern: str, group: int, least: int, likely) -> Column:
        covered = lambda m: F.when(F.length(m["part"]) >= least, F.repeat(F.lit(_TAKEN), F.length(m["match"]))).otherwise(F.coalesce(m["match"], F.lit("")))
        return _let(text, lambda t: F.when(likely(t), F.array_join(
            F.transform(_matches(t, pattern, group), lambda m: F.concat(m["before"], covered(m))), "")).otherwise(t))

    return reduce(lambda t, kind: cover(t, *kind), KNOWN.values(), text)


def _upper_tail(z: Column) -> Column:
    """Chance that a normal value exceeds z (Zelen and Severo's approximation)."""
    a = F.abs(z)
    t = 1 / (1 + 0.2316419 * a)
    series = t * (0.319381530 + t * (-0.356563782 + t * (1.781477937 + t * (-1.821255978 + t * 1.330274429))))
    tail = F.exp(-a * a / 2) / sqrt(2 * pi) * series
    return F.when(z >= 0, tail).otherwise(1 - tail)


def ordinary_chance(found: Column) -> Column:
    """Chance that an ordinary string would look as random as `found`; 1 if a test of the battery calls
    it not random, or its characters fit no encoding."""
    body = F.regexp_replace(found, "=+$", "")

    def judged(s: Column, symbols: str, ordinary: float) -> Column:
        size = len(symbols)
        values = F.transform(F.split(s, ""), lambda c: (F.instr(F.lit(symbols), c) - 1).cast("double"))

        def battery(v: Column) -> Column:
            n = F.size(v).cast("double")
            squares = F.aggregate(F.transform(F.array_distinct(v), lambda x: F.size(F.filter(v, lambda y: y == x)).cast("double")),
                                  F.lit(0.0), lambda a, c: a + c * c)
            uneven = (squares * size / n - n - (size - 1)) / F.sqrt(2 * (size - 1) * (n - 1) / n)
            high = F.size(F.filter(v, lambda x: x >= size / 2)).cast("double")
            pairs = F.arrays_zip(F.slice(v, F.lit(1), F.size(v) - 1).alias("a"), F.slice(v, F.lit(2), F.size(v) - 1).alias("b"))
            runs = 1 + F.size(F.filter(pairs, lambda p: (p["a"] >= size / 2) != (p["b"] >= size / 2)))
            usual = 2 * high * (n - high) / n + 1
            spread = F.sqrt(F.greatest((usual - 1) * (usual - 2) / (n - 1), F.lit(1e-9)))
            middle, variance = (size - 1) / 2, (size * size - 1) / 12
            serial = F.aggregate(pairs, F.lit(0.0), lambda a, p: a + (p["a"] - middle) * (p["b"] - middle)) / (variance * F.sqrt(n))
            passed = ((_upper_tail(uneven) > TEST_LEVEL) & (2 * _upper_tail(F.abs((runs - usual) / spread)) > TEST_LEVEL)
                      & (2 * _upper_tail(F.abs(serial)) > TEST_LEVEL))
            equal, expected = (squares - n) / 2, n * (n - 1) / 2 * ordinary
            return F.when(passed, _upper_tail((expected - equal) / F.sqrt(expected))).otherwise(1.0)

        return _let(values, battery)

    def choose(s: Column) -> Column:
        out = F.when(F.length(s) < 16, F.lit(1.0))
        for pattern, symbols, ordinary in ENCODINGS:
            out = out.when(s.rlike(pattern), judged(s, symbols, ordinary))
        return out.otherwise(F.lit(1.0))

    return _let(body, choose)


def _candidates(docs: DataFrame, carry: list[str]) -> DataFrame:
    """The columns `carry` of `docs`, known finds, the number of strings tested outside them, and those that look random with their chances."""
    text = F.coalesce(docs["text"], F.lit(""))
    none = F.array().cast("array<struct<kind:string,start:int,end:int>>")
    named = lambda kind: lambda m: F.struct(F.lit(kind).alias("kind"), m["start"].alias("start"), m["end"].alias("end"))
    long_enough = lambda least: lambda m: F.length(m["part"]) >= least
    known = [F.when(likely(text), F.transform(F.filter(_found(text, pattern, group), long_enough(least)), named(kind))).otherwise(none)
             for kind, (pattern, group, least, likely) in KNOWN.items()]
    tried = lambda t: F.transform(_found(t, CANDIDATE), lambda m: F.struct(
        m["start"].alias("start"), m["end"].alias("end"), ordinary_chance(m["match"]).alias("chance")))
    other = F.when(text.rlike("[0-9]") & text.rlike(CANDIDATE), _let(_without_known(text), tried))
    other = F.coalesce(other, F.array().cast("array<struct<start:int,end:int,chance:double>>"))
    found = docs.select(F.struct(*(docs[c] for c in carry)).alias("row"), F.concat(*known).alias("known"), other.alias("other"))
    return found.select("row", "known", F.size("other").alias("tested"), F.filter("other", lambda m: m["chance"] < 0.5).alias("other"))


def _bin(chance: Column) -> Column:
    return F.floor(-F.log10(F.greatest(chance, F.lit(1e-30))) * _BINS_PER_POWER)


def _least_bin(found: DataFrame) -> int:
    """The bin from which on candidates are reported. Only counts by bin, 300 at most, reach the driver."""
    counts = found.select(F.explode("other").alias("m")).groupBy(_bin(F.col("m.chance")).alias("bin")).count().collect()
    total, chosen = 0, 10**9
    tested = found.agg(F.sum("tested")).first()[0] or 0
    for r in sorted(counts, key=lambda r: -r["bin"]):
        total += r["count"]
        if 10 ** (-r["bin"] / _BINS_PER_POWER) * tested <= FALSE_SHARE * total:
            chosen = r["bin"]
    return chosen


def find_secrets(docs: DataFrame, carry: list[str]) -> DataFrame:
    """For every row of `docs` the columns `carry` as the struct `row`, with `spans`: kind, start and end (in characters, end
    exclusive) of each secret, by start, then kind in the order assign, access, hex, random.

    A null or empty text has none. Rows stay apart even if their ids repeat.
    """
    found = Scratch("secrets").keep(_candidates(docs, carry))
    least = _least_bin(found)
    other = F.transform(F.filter("other", lambda m: _bin(m["chance"]) >= least), lambda m: F.struct(
        F.lit(RANDOM).alias("kind"), m["start"].alias("start"), m["end"].alias("end")))
    order = lambda x: F.struct(x["start"].alias("start"), F.array_position(F.array(*map(F.lit, (*KNOWN, RANDOM))), x["kind"]).alias("rank"), x.alias("span"))
    return found.select("row", F.transform(F.sort_array(F.transform(F.concat("known", other), order)), lambda x: x["span"]).alias("spans"))


#: Characters of a text that are masked at a time, as each cut counts characters from the start.
_SEGMENT = 8192


def mask_secrets(docs: DataFrame, mask: str = "[secret]") -> DataFrame:
    """`docs` with each secret in `text` replaced by `mask`; overlapping finds are one. A column
    `n_chars` is counted anew for the texts that changed. All else stays, null texts included."""
    found = find_secrets(docs, docs.columns)
    text = F.col("row.text")

    def masked(begin: Column, part: Column) -> Column:
        """A part of the text that starts at `begin`. A find that began before it has its mask there."""
        here = F.filter("spans", lambda x: (x["end"] > begin) & (x["start"] < begin + _SEGMENT))
        step = lambda s, x: F.struct(F.greatest(s["at"], x["end"]).alias("at"), F.when(x["start"] < s["at"], s["out"]).otherwise(
            F.concat(s["out"], F.substring(part, s["at"] - begin + 1, x["start"] - s["at"]), F.lit(mask))).alias("out"))
        return F.aggregate(here, F.struct(begin.alias("at"), F.lit("").alias("out")), step,
                           lambda s: F.concat(s["out"], F.substring(part, s["at"] - begin + 1, F.lit(_SEGMENT))))

    begins = F.sequence(F.lit(0), F.length(text), F.lit(_SEGMENT))
    clean = F.array_join(F.transform(begins, lambda begin: _let(F.substring(text, begin + 1, F.lit(_SEGMENT)), lambda part: masked(begin, part))), "")
    changed = F.size("spans") > 0
    out = found.select("row", F.when(changed, clean).otherwise(text).alias("clean"), changed.alias("changed"))
    return out.select(*(F.col("clean").alias(c) if c == "text" else
                        F.when(F.col("changed"), F.length("clean").cast(docs.schema[c].dataType)).otherwise(F.col(f"row.`{c}`")).alias(c) if c == "n_chars" else
                        F.col(f"row.`{c}`").alias(c) for c in docs.columns))

"""Language identification with one Bloom filter for each language, stored bit-sliced.

A slot of the table is a bitmask with one bit for each language, in as many 64-bit words as that takes. The slots of an n-gram, joined by AND,
name every language whose filter contains it, so one lookup serves all languages. A text's language is
the one whose filter holds most of its n-grams, after each filter's false positives are taken out.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.words import ALPHANUMERIC, mix, steps

#: UTF-8 bytes of an n-gram; words are joined by one space, and digits and case don't matter.
GRAM = 4
#: Labelled texts for each language that the filters learn from, on average.
TEXTS_PER_LANGUAGE = 600
#: An n-gram belongs to a language if this share of its texts has it, and at least `RIVAL` times the
#: share in any other language. The first bounds a filter's size whatever the corpus.
LEAST_SHARE, RIVAL = 0.01, 0.25
SLOTS_PER_GRAM, LOOKUPS = 16, 3
#: Answer for a text without letters.
UNKNOWN = "und"

_TABLE = np.where(ALPHANUMERIC, np.arange(256), 32).astype(np.uint8)
_TABLE[65:91] += 32
_TABLE[48:58] = 32


def _grams(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the n-grams of a run of texts, and the text that each is from."""
    data = _TABLE[np.append(data, np.uint8(32))]
    used = data != 32
    used[1:] |= data[:-1] != 32
    place = np.flatnonzero(used)
    data = data[place].astype(np.uint64)
    bounds = np.searchsorted(place, np.append(bounds[:-1], len(used)))
    count = max(len(data) - GRAM + 1, 0)
    packed = np.zeros(count, dtype=np.uint64)
    for k in range(GRAM):
        packed = (packed << np.uint64(8)) | data[k : k + count]
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    inside = text[:count] == text[GRAM - 1 : GRAM - 1 + count]
    return mix(packed[inside]), text[:count][inside]


@dataclass
class Filters:
    """One Bloom filter for each of `languages`, in a shared table of bitmasks."""

    languages: list[str]
    usual: int
    table: np.ndarray

    @classmethod
    def build(cls, grams: list[tuple[str, int]], languages: list[str], usual: str) -> Filters:
        size = 1 << max(10, int(np.ceil(np.log2(max(len(grams), 1) * SLOTS_PER_GRAM))))
        out = cls(languages, languages.index(usual), np.zeros((-(-len(languages) // 64), size), dtype=np.uint64))
        members: dict[str, list[int]] = {name: [] for name in languages}
        for name, gram in grams:
            members[name].append(gram)
        for bit, name in enumerate(languages):
            own = np.array(members[name], dtype=np.int64).view(np.uint64)
            for slots in out._slots(own):
                out.table[bit // 64, slots] |= np.uint64(1 << bit % 64)
        return out

    def _slots(self, grams: np.ndarray) -> Iterator[np.ndarray]:
        for k in range(LOOKUPS):
            yield (grams >> np.uint64(20 * k)) & np.uint64(self.table.shape[1] - 1)

    def false_positives(self) -> np.ndarray:
        """For each language, the chance that its filter claims an n-gram it never saw."""
        return np.array([float(np.mean((self.table[b // 64] >> np.uint64(b % 64)) & np.uint64(1))) ** LOOKUPS for b in range(len(self.languages))])

    def lookup(self, grams: np.ndarray) -> np.ndarray:
        """The languages of each n-gram, as bitmasks: a row for every 64 languages."""
        out = np.full((len(self.table), len(grams)), np.uint64(2**64 - 1))
        for slots in self._slots(grams):
            out &= self.table[:, slots]
        return out

    def decide(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each text the position of its language, and that language's share of the evidence."""
        grams, text = _grams(data, bounds)
        masks, texts = self.lookup(grams), len(bounds) - 1
        total = np.bincount(text, minlength=texts)
        wrong = self.false_positives()
        found = np.array([np.bincount(text, (masks[b // 64] >> np.uint64(b % 64)) & np.uint64(1), minlength=texts) for b in range(len(self.languages))])
        found = np.maximum((found - total * wrong[:, None]) / (1 - wrong[:, None]), 0)
        best, evidence = found.argmax(axis=0), found.sum(axis=0)
        best[evidence == 0] = self.usual
        return best, found[best, np.arange(texts)] / np.maximum(evidence, 1e-9)


def learn_filters(labelled: DataFrame, texts_per_language: int = TEXTS_PER_LANGUAGE) -> Filters | None:
    """Filters from `labelled` (doc_id, text, lang); None if no row has a text and a language.

    About `texts_per_language` texts of each language are read, chosen by id hash.
    """
    labelled = labelled.where("text is not null and lang is not null")
    known = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not known:
        return None
    share = F.create_map(*(F.lit(x) for lang, n in known.items() for x in (lang, min(1.0, texts_per_language / n))))
    chosen = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) / 1_000_003.0 < share[F.col("lang")]).select("lang", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lang = np.array(batch.column(0).to_pylist(), dtype=object)
            for row, stop, data, bounds in steps(batch.column(1)):
                grams, text = _grams(data, bounds)
                for name in sorted(set(lang[row:stop])):
                    own = np.flatnonzero(lang[row:stop][text] == name)
                    _, once = np.unique(grams[own] ^ mix(text[own].astype(np.uint64)), return_index=True)
                    found, times = np.unique(grams[own][once], return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array([name] * len(found), pa.string()), pa.array(found.view(np.int64)), pa.array(times)],
                                                     names=["lang", "gram", "texts"])

    read = {r["lang"]: r["count"] for r in chosen.groupBy("lang").count().collect()}
    size = F.create_map(*(F.lit(x) for lang, n in (read or {"": 1}).items() for x in (lang, float(n))))
    grams = (chosen.mapInArrow(count, "lang string, gram long, texts long")
             .groupBy("gram", "lang").agg((F.sum("texts") / size[F.col("lang")]).alias("share"))
             .where(F.col("share") >= LEAST_SHARE)
             .groupBy("gram").agg(F.collect_list(F.struct("lang", "share")).alias("own"), F.max("share").alias("most"))
             .select("gram", F.explode("own").alias("own"), "most").where(F.col("own.share") >= RIVAL * F.col("most"))
             .select("own.lang", "gram").toPandas())
    return Filters.build(list(zip(grams["lang"], grams["gram"])), sorted(known), max(sorted(known), key=known.get))


def identify(docs: DataFrame, filters: Filters | None) -> DataFrame:
    """doc_id, lang_pred and score (0 to 1) for every row of `docs` (doc_id, text).

    A null text, or one without any letter, is `UNKNOWN` with score 0, as is every text without filters.
    Letters that no filter knows get the most frequent language with score 0; a tie goes to the language
    that sorts first.
    """
    shared = docs.sparkSession.sparkContext.broadcast(filters)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            for row, stop, data, bounds in steps(batch.column(1)):
                part = batch.slice(row, stop - row)
                letters = np.array([x is not None and any(map(str.isalpha, x)) for x in part.column(1).to_pylist()])
                best, score = known.decide(data, bounds) if known else (np.zeros(stop - row, int), np.zeros(stop - row))
                names = [known.languages[b] if known and ok else UNKNOWN for b, ok in zip(best, letters)]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(names, pa.string()), pa.array(np.where(letters, score, 0.0))],
                                                 names=["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double")

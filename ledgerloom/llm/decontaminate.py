"""Benchmark decontamination: find training text that repeats passages of test items.

A window is `WINDOW` consecutive words of a benchmark item, without case and punctuation; an item with
fewer words is one window. The set of window hashes goes to every executor, documents are scanned once,
and each hash hit is compared word for word before it counts.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.sources.scratch import Scratch
from ledgerloom.llm.words import ALPHANUMERIC, Words, split

WINDOW = 10
#: UTF-8 bytes of benchmark text that are broadcast at once. A larger benchmark is cut into blocks by
#: item, and the documents are scanned once for each block.
BLOCK_BYTES = 32 << 20

_TABLE_BITS = 22
#: Bytes of text that are looked at together; that takes about 60 times as much memory.
_TEXT_BYTES = 1 << 20
_HITS = "array<struct<first:int,last:int>>"


class Windows:
    """Windows of one size: sorted hashes, and for each the words and the items that have them."""

    def __init__(self, found: dict[int, tuple[bytes, set[int]]]) -> None:
        self.hashes = np.array(sorted(found), dtype=np.uint64)
        self.words = [found[int(h)][0] for h in self.hashes]
        self.items = [sorted(found[int(h)][1]) for h in self.hashes]

    def table(self) -> np.ndarray:
        """Marks the leading bits of the hashes: a cheap first test that few other windows pass."""
        out = np.zeros(1 << _TABLE_BITS, dtype=bool)
        out[self.hashes >> np.uint64(64 - _TABLE_BITS)] = True
        return out


def _text(words: Words, at: int, size: int) -> bytes:
    return b" ".join(words.data[a:b].tobytes() for a, b in zip(words.begin[at : at + size], words.end[at : at + size]))


def item_windows(items: list[tuple[int, str]]) -> dict[int, Windows]:
    """The windows of benchmark items (id, text), by their number of words."""
    found: dict[int, dict[int, tuple[bytes, set[int]]]] = defaultdict(dict)
    for item, text in items:
        for _, _, words in split(pa.array([text], pa.large_string()), ALPHANUMERIC):
            hashes = words.hashes()
            if size := min(WINDOW, len(hashes)):
                for at, h in enumerate(words.windows(hashes, size)):
                    found[size].setdefault(int(h), (_text(words, at, size), set()))[1].add(item)
    return {size: Windows(x) for size, x in found.items()}


def _match(words: Words, windows: dict[int, Windows], tables: dict[int, np.ndarray]) -> tuple[np.ndarray, dict[int, set[int]]]:
    """Which words lie in a window of an item, and the items found in each text."""
    hashes = words.hashes()
    cover, items = np.zeros(len(hashes) + 1, dtype=np.int64), defaultdict(set)
    for size, known in windows.items():
        seen = words.windows(hashes, size)
        at = np.flatnonzero(tables[size][seen >> np.uint64(64 - _TABLE_BITS)])
        text = np.searchsorted(words.first, at, side="right") - 1
        inside = at + size <= words.first[text + 1]
        at, text = at[inside], text[inside]
        place = np.minimum(np.searchsorted(known.hashes, seen[at]), len(known.hashes) - 1)
        for a, t, k in zip(at, text, place):
            if known.hashes[k] == seen[a] and known.words[k] == _text(words, a, size):
                cover[a] += 1
                cover[a + size] -= 1
                items[int(t)].update(known.items[k])
    return np.cumsum(cover)[:-1] > 0, items


def _lists(values: pa.Array, counts: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32()), values)


def _scan(docs: DataFrame, windows: dict[int, Windows]) -> DataFrame:
    """Add what one block of items hits to doc_id, text, hits and items."""
    shared = docs.sparkSession.sparkContext.broadcast(windows)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        tables = {size: x.table() for size, x in known.items()}
        for batch in batches:
            for row, stop, words in split(batch.column(1), ALPHANUMERIC, _TEXT_BYTES):
                part = batch.slice(row, stop - row)
                hit, items = _match(words, known, tables)
                n_words = np.diff(words.first)
                before = part.column(3)
                for t, runs in enumerate(before.to_pylist() if before.flatten().__len__() else ()):
                    for r in runs:
                        hit[words.first[t] + r["first"] : words.first[t] + r["last"] + 1] = True
                opens, closes = hit.copy(), hit.copy()
                opens[1:] &= ~hit[:-1]
                closes[:-1] &= ~hit[1:]
                owned = words.first[:-1][n_words > 0]
                opens[owned] = hit[owned]
                closes[words.first[1:][n_words > 0] - 1] = hit[words.first[1:][n_words > 0] - 1]
                first, last = np.flatnonzero(opens), np.flatnonzero(closes)
                text = np.searchsorted(words.first, first, side="right") - 1
                runs = pa.StructArray.from_arrays(
                    [pa.array(x - words.first[text], pa.int32()) for x in (first, last)], names=["first", "last"])
                found = [sorted(items.get(t, set()).union(old)) for t, old in enumerate(part.column(4).to_pylist())]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.array(n_words, pa.int64()),
                     _lists(runs, np.bincount(text, minlength=stop - row)), pa.array(found, pa.list_(pa.int64()))],
                    names=["doc_id", "text", "n_words", "hits", "items"])

    return docs.mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, text string, n_words long, "
                                f"hits {_HITS}, items array<long>")


def find_passages(docs: DataFrame, benchmark: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """For every row of `docs`: doc_id, text, n_words, hits and items.

    `hits` are the runs of words (first and last position) inside any occurrence of a window of
    `benchmark` (item_id, text), and `items` the ids of the items with such windows, ascending. Null or
    empty texts have no words, so they neither hit nor are hit; repeated rows are judged alike.
    """
    scratch = Scratch("benchmark")
    items = benchmark.where("item_id is not null and text is not null").select(F.col("item_id").cast("long"), "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = int(size // block_bytes) + 1
    out = docs.select("doc_id", "text", F.lit(0).cast("long").alias("n_words"),
                      F.array().cast(_HITS).alias("hits"), F.array().cast("array<long>").alias("items"))
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        out = _scan(out, item_windows([tuple(r) for r in rows]))
        if block + 1 < blocks:
            out = scratch.keep(out)
    return out


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of `docs`, with all their columns, whose text repeats no passage of `benchmark`.

    A null id is judged by its own text like any other.
    """
    # the other columns travel as the id, and the text only once
    others = [docs[c] for c in docs.columns if c != "text"]
    judged = find_passages(docs.select((F.struct(*others) if others else F.lit(0)).alias("doc_id"), docs["text"]), benchmark)
    return judged.where(F.size("hits") == 0).select(*(F.col("text") if c == "text" else F.col("doc_id")[c].alias(c) for c in docs.columns))


def cut_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """doc_id and text of every row of `docs`, with the repeated passages taken out of the text.

    The white space and punctuation between words stay, except inside a passage.
    """
    @F.pandas_udf("string")
    def cut(texts, hits):
        def one(text, runs):
            if text is None or not len(runs):
                return text
            (_, _, words), = split(pa.array([text], pa.large_string()), ALPHANUMERIC)
            raw, out, at = text.encode(), [], 0
            for r in runs:
                out.append(raw[at : words.begin[r["first"]]])
                at = words.end[r["last"]]
            return b"".join([*out, raw[at:]]).decode()
        return texts.combine(hits, one)

    found = find_passages(docs, benchmark)
    return found.select("doc_id", cut("text", "hits").alias("text"))

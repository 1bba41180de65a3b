"""License scans by conditional compression.

A block of text that mentions licensing is compressed alone and once with each license template as a raw
dictionary. The more of a block a template explains, the smaller it gets, so the size reductions rank the
templates. The best ones are then compared word by word: a winner must lack none of the words that tell
licenses apart (versions, "nc", "not") and hardly any other. Its words are then cut out and the rest of the
block is matched again, as a block can hold several notices.

Long blocks are matched by windows a few templates long, so the time of a text grows with its length. Templates
whose words a window lacks could never win there and are not tried.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from difflib import SequenceMatcher
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame

from ledgerloom.llm.license_texts import TEMPLATES

CUE = r"(?i)licen[sc]e|copyright|permission|warrant|redistribut|public domain|\bcc0\b"
#: Sentences or lines without a cue that may stand within a block.
GAP = 3
#: Least share that a template must save to be compared, of its own compressed size or the block's if that is smaller.
LEAST_REDUCTION = 0.2
#: Share of a template's words that may be missing or different.
DIFFERENT = 0.1
#: Words in the longest short template. Short and long ones are matched by windows of their own.
SHORT = 30

_CUE = re.compile(CUE)
#: Words that continue a block that has begun, and versions cut off by the point of "v."
_GOES_ON = re.compile(CUE + r"|software|liab|cop(?:y|ies)\b|damages|law\b|^ ?[0-9]+\.[0-9]+(?![0-9.]*[0-9])")
_SENTENCE = re.compile(r"[^\n.;:!?]*(?:[.;:!?](?!\s|$)[^\n.;:!?]*)*(?:[.;:!?]+|\n|$)")
_WORD = re.compile(r"[a-z]+|[0-9]+(?:\.[0-9]+)*", re.I | re.A)
_TELLING = re.compile(r"[0-9.]+|nc|nd|sa|by|not|lesser|affero|general|noncommercial|sharealike|noderivatives|mit|apache|gnu|mozilla|bsd")

NOTICES = "array<struct<license:string,start:int,end:int,reduction:double,missing:int,added:int>>"


def blocks(text: str) -> list[tuple[int, int]]:
    """Stretches of sentences that mention licensing, with short gaps between them."""
    out: list[tuple[int, int]] = []
    since = GAP + 1
    for m in _SENTENCE.finditer(text):
        if m.end() == m.start():
            continue
        since += 1
        if out and since <= GAP + 1 and _GOES_ON.search(m[0]):
            out[-1] = out[-1][0], m.end()
            since = 0
        elif _CUE.search(m[0]):
            out.append((m.start() + len(m[0]) - len(m[0].lstrip()), m.end()))
            since = 0
    return [(a, a + len(text[a:b].rstrip())) for a, b in out]


class Match(NamedTuple):
    """A confirmed template, and the places of its first and last word."""

    license: str
    reduction: float
    missing: int
    added: int
    first: int
    last: int


class Templates:
    """The templates as words and as compressors that know them."""

    def __init__(self, templates: tuple[tuple[str, str], ...] = TEMPLATES) -> None:
        self.names = [name for name, _ in templates]
        self.words = [_WORD.findall(text.lower()) for _, text in templates]
        self.counts = [Counter(words) for words in self.words]
        self.telling = [set(filter(_TELLING.fullmatch, words)) for words in self.words]
        self.plain = self._compressor(None)
        self.sizes = [len(self.plain.compress(" ".join(text.lower().split()).encode())) for _, text in templates]
        self.known = [self._compressor(" ".join(text.lower().split())) for _, text in templates]
        long = [k for k, words in enumerate(self.words) if len(words) > SHORT]
        short = [k for k, words in enumerate(self.words) if len(words) <= SHORT]
        #: Templates of similar length, long ones first, and the most words that a notice by one of them can have.
        self.groups = [(group, int((1 + DIFFERENT) * max(len(self.words[k]) for k in group)) + 1) for group in (long, short) if group]

    @staticmethod
    def _compressor(text: str | None) -> zstandard.ZstdCompressor:
        data = zstandard.ZstdCompressionDict(text.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT) if text else None
        return zstandard.ZstdCompressor(level=3, dict_data=data, write_content_size=False, write_checksum=False, write_dict_id=False)

    def _possible(self, k: int, counts: Counter[str]) -> bool:
        """Whether words with these counts can hold template `k` with few enough differences."""
        if not self.telling[k] <= counts.keys():
            return False
        return sum(min(n, counts[w]) for w, n in self.counts[k].items()) >= (1 - DIFFERENT) * len(self.words[k])

    def match(self, block: str, words: list[str] | None = None, group: list[int] | None = None) -> Match | None:
        """The best template of `group` (default: of all) that is confirmed in `block`, whose words may be given."""
        words = _WORD.findall(block.lower()) if words is None else words
        counts = Counter(words)
        possible = [k for k in (range(len(self.names)) if group is None else group) if self._possible(k, counts)]
        if not possible:
            return None
        data = " ".join(block.lower().split()).encode()
        alone = len(self.plain.compress(data))
        matcher = SequenceMatcher(None, [], words, autojunk=False)
        best = None
        for k in possible:
            saved = alone - len(self.known[k].compress(data))
            if saved < LEAST_REDUCTION * min(alone, self.sizes[k]):
                continue
            missing, added, first, last = self._differences(self.words[k], matcher)
            if not any(map(_TELLING.fullmatch, missing + added)) and len(missing) + len(added) <= DIFFERENT * len(self.words[k]):
                better = len(self.words[k]) - len(missing), saved / alone
                if best is None or better > best[0]:
                    best = better, Match(self.names[k], saved / alone, len(missing), len(added), first, last)
        return best and best[1]

    def notices(self, text: str, start: int, end: int) -> list[dict]:
        """All notices in a block of `text`. A single one takes the whole block as its place, several take their own words."""
        places = [(m.start(), m.end()) for m in _WORD.finditer(text, start, end)]
        words = [text[a:b].lower() for a, b in places]
        found: list[Match] = []
        free = [(0, len(words))]
        for group, longest in self.groups:
            parts, free = free[::-1], []
            while parts:
                a, b = parts.pop()
                stop = min(a + 3 * longest, b)
                if a >= stop:
                    continue
                best = self.match(text[places[a][0] : places[stop - 1][1]], words[a:stop], group)
                if best is None:
                    # a notice that the window cuts off starts in its last third
                    if stop < b:
                        free.append((a, a + 2 * longest))
                        parts.append((a + 2 * longest, b))
                    else:
                        free.append((a, b))
                elif stop < b and best.first > 2 * longest:
                    # what follows the window may belong to this notice: look at it again from its start
                    parts += [(a + best.first, b), (a, a + best.first)]
                else:
                    found.append(best._replace(first=a + best.first, last=a + best.last))
                    parts += [(a + best.last + 1, b), (a, a + best.first)]
            free = self._joined(free)
        found.sort(key=lambda m: m.first)
        return [{"license": m.license, "start": start if len(found) == 1 else places[m.first][0], "end": end if len(found) == 1 else places[m.last][1],
                 "reduction": m.reduction, "missing": m.missing, "added": m.added} for m in found]

    @staticmethod
    def _joined(parts: list[tuple[int, int]]) -> list[tuple[int, int]]:
        """Neighbouring parts as one."""
        out: list[tuple[int, int]] = []
        for a, b in parts:
            if out and out[-1][1] == a:
                out[-1] = out[-1][0], b
            else:
                out.append((a, b))
        return out

    @staticmethod
    def _differences(template: list[str], words: SequenceMatcher) -> tuple[list[str], list[str], int, int]:
        """Words of the template that the block lacks, words that it has between the template's, and the first and last place of those."""
        words.set_seq1(template)
        same = [m for m in words.get_matching_blocks() if m.size]
        if not same:
            return template, [], 0, 0
        kept = {k for m in same for k in range(m.a, m.a + m.size)}
        held = {k for m in same for k in range(m.b, m.b + m.size)}
        first, last = min(held), max(held)
        return ([w for k, w in enumerate(template) if k not in kept],
                [words.b[k] for k in range(first, last) if k not in held], first, last)


def _notices(templates: Templates, text: str) -> list[dict]:
    return [x for a, b in blocks(text) for x in templates.notices(text, a, b)]


def find_licenses(docs: DataFrame) -> DataFrame:
    """doc_id and `notices` for every row of `docs` (doc_id, text): each license notice with its place in
    characters (end exclusive), the size reduction, and the words missing from and added to its template.

    Null and empty texts, and blocks that no template fits closely, have none.
    """
    kind = pa.list_(pa.struct([("license", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("reduction", pa.float64()),
                               ("missing", pa.int32()), ("added", pa.int32())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        templates = Templates()

        for batch in batches:
            likely = pc.match_substring_regex(batch.column(1), CUE).to_pylist()
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([_notices(templates, batch.column(1)[i].as_py()) if x else [] for i, x in enumerate(likely)], kind)],
                names=["doc_id", "notices"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, notices {NOTICES}")

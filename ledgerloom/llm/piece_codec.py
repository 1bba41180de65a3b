"""SentencePiece encoding and decoding with an Aho-Corasick automaton over the pieces.

The automaton reads a text once. At each position its output links list every piece that ends there, and
each of them is tried as the last step of a path (Viterbi). A unigram model keeps the path with the best
total score. A BPE model has no such sum: there a piece extends the path of the text before it only if
merging would leave the two last pieces apart, which exactly one piece does. Both give the ids that the
model was trained to give.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: How the pieces write a space.
SPACE = "▁"
#: Stretches of text that no piece spans, kept with their ids; the store is emptied when full.
KEPT_STRETCHES = 600_000
_STRETCH = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")


class PieceCodec:
    """Encodes and decodes with `pieces`, a list of (text, score) in the order of their ids.

    `bytes_from` is the id of the piece for byte 0 if characters without a piece are written as bytes,
    else they become `unknown`. `controls` are ids that no text produces.
    """

    def __init__(self, pieces: list[tuple[str, float]], bpe: bool, unknown: int = 0, bytes_from: int | None = None,
                 controls: frozenset[int] = frozenset(), add_space: bool = True) -> None:
        self.pieces, self.bpe, self.unknown, self.bytes_from, self.add_space = pieces, bpe, unknown, bytes_from, add_space
        self.parts = pieces, bpe, unknown, bytes_from, controls, add_space
        special = controls | {unknown} | (set(range(bytes_from, bytes_from + 256)) if bytes_from is not None else set())
        self.special = special
        self._bytes = frozenset(range(bytes_from, bytes_from + 256)) if bytes_from is not None else frozenset()
        self.ids = {p: i for i, (p, _) in enumerate(pieces) if i not in special}
        self.widths = [len(p) for p, _ in pieces]
        self.surface = [p.replace(SPACE, " ") for p, _ in pieces]
        for i in special:
            self.surface[i] = " ⁇ " if i == unknown else ""
        self.scores = {p: pieces[i][1] for p, i in self.ids.items()}
        self.least = min((s for i, (_, s) in enumerate(pieces) if i not in special), default=0.0) - 10
        # Only runs of spaces have a space after another character, so texts fall apart at word starts.
        self.apart = not any(SPACE in p.lstrip(SPACE) or (p.startswith(SPACE * 2) and p.strip(SPACE)) for p in self.ids)
        self.automaton = ahocorasick.Automaton()
        for piece, i in self.ids.items():
            self.automaton.add_word(piece, (i, len(piece)))
        self.automaton.make_automaton()
        self._kept: dict[str, list[int]] = {}
        self._fits: dict[int, bool] = {}
        self._edges: dict[tuple[int, int], list[tuple[str, float]]] = {}

    @classmethod
    def load(cls, path: str) -> PieceCodec:
        """Read a model file."""
        from sentencepiece import SentencePieceProcessor
        from sentencepiece import sentencepiece_model_pb2 as model

        proto = model.ModelProto()
        with open(path, "rb") as file:
            proto.ParseFromString(file.read())
        rules = proto.normalizer_spec
        if rules.precompiled_charsmap or rules.remove_extra_whitespaces or not rules.escape_whitespaces:
            raise ValueError("models that rewrite characters or drop spaces are not supported")
        tokens = SentencePieceProcessor(model_file=path)
        size = tokens.vocab_size()
        return cls([(tokens.id_to_piece(i), tokens.get_score(i)) for i in range(size)], proto.trainer_spec.model_type == 2, tokens.unk_id(),
                   tokens.piece_to_id("<0x00>") if proto.trainer_spec.byte_fallback else None,
                   frozenset(i for i in range(size) if tokens.is_control(i)), rules.add_dummy_prefix)

    def encode(self, text: str) -> list[int]:
        """The ids of a text; none for an empty one."""
        if not text:
            return []
        text = (" " * self.add_space + text).replace(" ", SPACE)
        out: list[int] = []
        kept = self._kept
        for stretch in _STRETCH.findall(text) if self.apart else (text,):
            ids = kept.get(stretch)
            if ids is None:
                if len(kept) >= KEPT_STRETCHES:
                    kept.clear()
                ids = kept[stretch] = self._path(stretch)
            out += ids
        return out

    def _path(self, text: str) -> list[int]:
        """The pieces of the best path through a text, found in one pass of the automaton."""
        last = self._merged(text) if self.bpe else self._scored(text)
        out: list[int] = []
        at, unknown = len(text), self.unknown
        while at:
            piece = last[at]
            if piece != unknown:
                out.append(piece)
                at -= self.widths[piece]
                continue
            if self.bytes_from is not None:
                out += [self.bytes_from + b for b in reversed(text[at - 1].encode())]
            elif not out or out[-1] != unknown:
                out.append(unknown)
            at -= 1
        return out[::-1]

    def _merged(self, text: str) -> list[int]:
        """The last piece of every prefix of `text` by BPE; a character without one stays unknown."""
        unknown, size, fits = self.unknown, len(self.pieces), self._fits
        last, done = [unknown] * (len(text) + 1), -1
        for end, (piece, width) in self.automaton.iter(text):
            if end != done:
                before = last[end + 1 - width]
                fit = fits.get(before * size + piece)
                if fit or fit is None and self._fit(before, piece):
                    last[end + 1], done = piece, end
        return last

    def _scored(self, text: str) -> list[int]:
        """The last piece of every prefix on its path with the highest sum of scores."""
        last, score, done = [self.unknown] * (len(text) + 1), [0.0] * (len(text) + 1), 0
        for end, (piece, width) in self.automaton.iter(text):
            while done <= end:
                done += 1
                score[done] = score[done - 1] + self.least
            if (new := score[end + 1 - width] + self.pieces[piece][1]) > score[end + 1]:
                last[end + 1], score[end + 1] = piece, new
        return last

    def _fit(self, before: int, piece: int) -> bool:
        """Whether merging forms `piece` and keeps it apart from the piece before it, if any.

        A merge across the border would need two parts that meet there, and its turn would have to come
        before either part goes into a larger one; between equals the left one comes first.
        """
        if len(self._fits) >= 4 * KEPT_STRETCHES:
            self._fits.clear()
        left, right = self._edge(before, -1) if before != self.unknown else [], self._edge(piece, 0)
        scores = self.scores
        fits = bool(right) and not any((s := scores.get(x + y)) is not None and s > gone_x and s >= gone_y
                                       for x, gone_x in left for y, gone_y in right)
        self._fits[before * len(self.pieces) + piece] = fits
        return fits

    def _edge(self, piece: int, side: int) -> list[tuple[str, float]]:
        """The parts that stand at one side of a piece while it is merged, each with the score of the merge
        that ends it; none if merging never forms the piece."""
        edge = self._edges.get((piece, side))
        if edge is None:
            part, gone, edge = self.pieces[piece][0], float("-inf"), []
            while self.merge(part) == [part]:
                edge.append((part, gone))
                if len(part) == 1:
                    break
                gone, part = self.scores[part], self.merge(part, 2)[side]
            self._edges[piece, side] = edge
        return edge

    def merge(self, text: str, parts_left: int = 1) -> list[str]:
        """BPE by its definition: join the neighbours that form the best piece, leftmost first, until no
        two form one or `parts_left` are left."""
        parts = list(text)
        while True:
            best = max(((s, -k) for k in range(len(parts) - 1) if (s := self.scores.get(parts[k] + parts[k + 1])) is not None),
                       default=None) if len(parts) > parts_left else None
            if best is None:
                return parts
            parts[-best[1] : 2 - best[1]] = [parts[-best[1]] + parts[1 - best[1]]]

    def decode(self, ids: list[int]) -> str:
        """The text of `ids`. Exact for ids from `encode`, unless they hold unknown characters."""
        first, surface = self.bytes_from, self.surface
        if first is None or not self._bytes.intersection(ids):
            text = "".join([surface[i] for i in ids])
        else:
            text = b"".join([bytes((i - first,)) if first <= i < first + 256 else surface[i].encode() for i in ids]).decode("utf-8", "replace")
        return text[1:] if self.add_space and text.startswith(" ") else text


def model_path(folder: str | None = None, name: str = "piece_bpe_32k.model") -> str:
    """A model file in `folder`, by default the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


_IDS = pa.list_(pa.int32())
_codecs: dict[int, PieceCodec] = {}


def _worker_codec(shared) -> PieceCodec:
    """The codec of a broadcast, built once for each Python worker so that what it has kept serves all tasks."""
    if id(shared.value) not in _codecs:
        _codecs.clear()
        _codecs[id(shared.value)] = PieceCodec(*shared.value)
    return _codecs[id(shared.value)]


def encode_documents(docs: DataFrame, codec: PieceCodec) -> DataFrame:
    """doc_id, ids and `exact` for every row of `docs` (doc_id, text): the ids of the whole text, and whether
    decoding them gives the text back. A null text has null ids; an empty one has none.

    A text that holds the piece for a space itself comes back with spaces, and so is not exact.
    """
    shared = docs.sparkSession.sparkContext.broadcast(codec.parts)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = _worker_codec(shared)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                texts = part.column(1).to_pylist()
                ids = [None if t is None else np.array(own.encode(t), dtype=np.int32) for t in texts]
                exact = [t is None or own.decode(i.tolist()) == t for t, i in zip(texts, ids)]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(ids, _IDS), pa.array(exact)], names=["doc_id", "ids", "exact"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, ids array<int>, exact boolean")


def decode_documents(encoded: DataFrame, codec: PieceCodec) -> DataFrame:
    """doc_id and text of every row of `encoded` (doc_id, ids); null ids have a null text."""
    shared = encoded.sparkSession.sparkContext.broadcast(codec.parts)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = _worker_codec(shared)
        for batch in batches:
            texts = [None if i is None else own.decode(i) for i in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], names=["doc_id", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, f"doc_id {encoded.schema['doc_id'].dataType.simpleString()}, text string")

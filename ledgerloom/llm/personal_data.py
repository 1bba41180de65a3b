"""Personal data in text, found by weak supervision.

Strict patterns find addresses, card and phone numbers that are certain. Looser patterns propose more
spans ("jo (at) example (dot) com", a phone number without its country code). On every span three
labelers vote: the strict format, a gazetteer of known parts, and the words before it. Expectation
maximisation over the counts of vote patterns estimates how reliable each labeler is, without any
labelled text, and a logistic span classifier is trained on the resulting probabilities. Proposed spans
that it is sure of join the certain ones.

The models see only counts by vote pattern and span shape, a few hundred cells whatever the corpus.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.sources.scratch import Scratch

KINDS = ("email", "ip", "card", "phone")
#: Probability from which on a proposed span is reported.
SURE = 0.9

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A number starts where no digit stands before it, so each run of digits is tried once.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

#: Looser patterns of the same kinds.
PROPOSALS = {
    "email": re.compile(r"(?<![\w.%+-])[\w.%+-]{1,64} ?(?:\(at\)|\[at\]|\{at\}) ?[\w-]{1,63}(?: ?(?:\(dot\)|\[dot\]|\{dot\}|\.) ?[A-Za-z]{2,}){1,4}", re.A),
    "ip": re.compile(r"(?<![0-9A-Fa-f:])(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}(?![0-9A-Fa-f:])"),
    "card": re.compile(r"(?<![0-9./_])[0-9]{4}([./_])[0-9]{4}\1[0-9]{4}\1[0-9]{4}(?![0-9./_])"),
    "phone": re.compile(r"(?<![0-9+(.-])(?:\([0-9]{2,4}\) ?|0[0-9]{1,3}[ .-])[0-9]{3,4}[ .-][0-9]{3,4}(?![0-9.-])"),
}
#: Endings of addresses in common use.
ENDINGS = frozenset("com org net edu gov io co info biz me de fr es it nl uk eu us ca au in jp br ch at be se no dk fi pl pt".split())
#: First digits of card numbers by issuer.
ISSUERS = re.compile(r"4|5[1-5]|2[2-7]|3[47]|6011|65|35")
#: Words that announce each kind, and words that announce another kind of number.
CUES = {
    "email": frozenset("email e-mail mail contact write reach correo courriel".split()),
    "ip": frozenset("ip address host server client login from".split()),
    "card": frozenset("card visa mastercard amex credit debit payment tarjeta carte karte".split()),
    "phone": frozenset("phone tel telephone call mobile cell fax telefon telefono whatsapp sms".split()),
}
OTHER_NUMBERS = frozenset("order isbn issn version invoice serial item page model build no nr id".split())

_NO, _YES, _SILENT = 0, 1, 2


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    values = np.frombuffer(digits.encode(), dtype=np.uint8)[::-1] - 48
    doubled = values[1::2] * 2
    return int(values[::2].sum() + (doubled - 9 * (doubled > 9)).sum()) % 10 == 0


def _digits(text: str) -> str:
    return re.sub(r"[^0-9]", "", text)


def certain_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) of what meets a strict pattern and its check, leftmost first for each kind."""
    out, end = [], 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (m := _DOMAIN.match(text, at)):
            end = m.end()
            out.append((0, start, end))
        at = text.find("@", max(at + 1, end))
    out += [(1, *m.span()) for m in _IP.finditer(text) if all(len(x.lstrip("0")) <= 3 and int(x.lstrip("0") or 0) <= 255 for x in m[0].split("."))]
    out += [(2, *m.span()) for m in _CARD.finditer(text) if 16 <= len(d := _digits(m[0])) <= 19 and luhn(d)]
    out += [(3, *m.span()) for m in _PHONE.finditer(text) if 8 <= len(_digits(m[0])) <= 15]
    return out


def _votes(text: str, kind: int, start: int, end: int, certain: bool) -> tuple[int, int]:
    """The three votes as one number, and the span's shape: length and number of digits, in classes."""
    name, found = KINDS[kind], text[start:end]
    digits = _digits(found)
    if name == "email":
        known = _YES if re.split(r"[^A-Za-z]+", found.rstrip(")]}"))[-1].lower() in ENDINGS else _NO
    elif name == "card":
        known = _YES if ISSUERS.match(digits) and luhn(digits) else _NO
    elif name == "ip":
        known = _NO if digits.strip("0") in ("", "1") or found.startswith(("0.", "127.")) else _SILENT
    else:
        known = _NO if len(set(digits)) < 3 else _YES if found[0] == "+" and digits[0] != "0" else _SILENT
    before = re.findall(r"[^\W\d_]+(?:-[^\W\d_]+)?", text[max(0, start - 40) : start].lower())[-4:]
    context = _YES if CUES[name].intersection(before) else _NO if OTHER_NUMBERS.intersection(before[-2:]) else _SILENT
    return (_YES if certain else _SILENT) * 9 + known * 3 + context, min(len(found) // 8, 4) * 4 + min(len(digits) // 5, 3)


def _spans(docs: DataFrame) -> DataFrame:
    """Every span with its votes, as one row for each row of `docs`."""
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, spans array<struct<kind:int,start:int,end:int,certain:boolean,votes:int,shape:int>>"
    kinds = pa.list_(pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32()), ("certain", pa.bool_()), ("votes", pa.int32()), ("shape", pa.int32())]))

    def of(text: str) -> list[dict]:
        certain = certain_spans(text)
        taken = sorted((s, e) for _, s, e in certain)
        found = [(k, s, e, True) for k, s, e in certain]
        for kind, name in enumerate(KINDS):
            for m in PROPOSALS[name].finditer(text):
                if not any(s < m.end() and m.start() < e for s, e in taken):
                    found.append((kind, *m.span(), False))
        return [dict(zip(("kind", "start", "end", "certain", "votes", "shape"), (*x, *_votes(text, *x)))) for x in sorted(found)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            likely = pc.match_substring_regex(batch.column(1), r"[0-9@]|[(\[{]at[)\]}]").to_pylist()
            out = [of(batch.column(1)[i].as_py()) if x else [] for i, x in enumerate(likely)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(out, kinds)], names=["doc_id", "spans"])

    return docs.select("doc_id", "text").mapInArrow(run, schema)


def labeler_model(cells: list[tuple[int, int, int]], rounds: int = 50) -> dict[int, float]:
    """The chance that a span with a vote pattern is personal data, by expectation maximisation.

    `cells` are (votes, shape, count). Each labeler has its own chances of saying no, yes or nothing
    about real and about false spans; a few assumed spans start every labeler as better than a coin.
    """
    patterns = sorted({v for v, _, _ in cells})
    count = np.array([sum(n for v, _, n in cells if v == p) for p in patterns], dtype=float)
    said = np.array([[p // 9, p // 3 % 3, p % 3] for p in patterns], dtype=int).reshape(-1, 3)
    assumed = np.array([[6.0, 1.0, 5.0], [1.0, 6.0, 5.0]])
    chance, share = np.repeat(assumed[:, None] / 12, 3, axis=1), 0.5
    real = np.zeros(len(patterns))
    for _ in range(rounds):
        likely = [np.prod([chance[y, j, said[:, j]] for j in range(3)], axis=0) for y in (0, 1)]
        real = share * likely[1] / (share * likely[1] + (1 - share) * likely[0])
        for y, weight in ((0, count * (1 - real)), (1, count * real)):
            for j in range(3):
                tally = assumed[y] + np.bincount(said[:, j], weight, minlength=3)
                chance[y, j] = tally / tally.sum()
        share = (1 + (count * real).sum()) / (2 + count.sum())
    return dict(zip(patterns, real))


def _features(votes: int, shape: int) -> np.ndarray:
    out = np.zeros(1 + 9 + 5 + 4)
    out[[0, 1 + votes // 9, 4 + votes // 3 % 3, 7 + votes % 3, 10 + shape // 4, 15 + shape % 4]] = 1
    return out


def span_classifier(cells: list[tuple[int, int, int]], penalty: float = 1.0) -> dict[tuple[int, int], float]:
    """The chance of every (votes, shape) cell by a logistic classifier on the estimated labels."""
    if not cells:
        return {}
    real = labeler_model(cells)
    x = np.array([_features(v, s) for v, s, _ in cells])
    y, n = np.array([real[v] for v, _, _ in cells]), np.array([float(c) for _, _, c in cells])
    weights = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ weights))
        slope = x.T @ (n * (y - p)) - penalty * weights
        weights += np.linalg.solve(x.T * (n * np.maximum(p * (1 - p), 1e-6)) @ x + penalty * np.eye(len(weights)), slope).clip(-2, 2)
    return {(v, s): float(p) for (v, s, _), p in zip(cells, 1 / (1 + np.exp(-x @ weights)))}


def find_personal_data(docs: DataFrame) -> DataFrame:
    """For every row of `docs` (doc_id, text): doc_id and `spans`, each with kind, start and end in
    characters (end exclusive) and whether it is certain, by kind in the order of `KINDS`, then start.

    Null and empty texts have none. Certain spans of different kinds may overlap; proposed ones overlap
    no certain one.
    """
    spans = Scratch("personal-data").keep(_spans(docs))
    cells = (spans.select(F.explode("spans").alias("s")).groupBy("s.kind", "s.votes", "s.shape").count().collect())
    sure = [f"{k}:{v}:{s}" for k in range(len(KINDS))
            for (v, s), p in span_classifier(sorted((r["votes"], r["shape"], r["count"]) for r in cells if r["kind"] == k)).items() if p >= SURE]
    cell = lambda x: F.concat_ws(":", x["kind"].cast("string"), x["votes"].cast("string"), x["shape"].cast("string"))
    kept = F.filter("spans", lambda x: x["certain"] | F.array_contains(F.array(*map(F.lit, sure)).cast("array<string>"), cell(x)))
    return spans.select("doc_id", F.transform(kept, lambda x: F.struct(
        F.get(F.array(*map(F.lit, KINDS)), x["kind"]).alias("kind"), x["start"].alias("start"), x["end"].alias("end"), x["certain"].alias("certain"))).alias("spans"))

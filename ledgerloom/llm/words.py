"""Word splitting and word-window hashing over whole Arrow batches of text.

Texts stay UTF-8 bytes: a word is a run of bytes that a 256-entry table accepts, A-Z count as a-z,
and every non-ASCII byte is a word byte. Equal word sequences always get equal 64-bit hashes;
different ones collide with a chance of about 2**-64 a pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

#: Words end at ASCII white space.
SPACED = np.ones(256, dtype=bool)
SPACED[[32, 9, 10, 11, 12, 13]] = False
#: Words are runs of letters, digits and non-ASCII characters.
ALPHANUMERIC = np.ones(256, dtype=bool)
ALPHANUMERIC[:128] = [chr(b).isalnum() for b in range(128)]

#: Bytes of text that one step handles, so memory stays flat whatever a batch holds.
STEP_BYTES = 4 << 20


class Words:
    """Words of a run of texts: `begin` and `end` are byte positions in `data`, and text `i` owns
    the words `first[i]` to `first[i + 1]`."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray, table: np.ndarray) -> None:
        self.data = _LOWER[data]
        inside = np.append(table[data], False)
        opens, closes = inside.copy(), inside.copy()
        opens[1:] &= ~inside[:-1]
        closes[:-1] &= ~inside[1:]
        edges = bounds[:-1][bounds[:-1] < bounds[1:]]
        opens[edges] = inside[edges]
        lasts = bounds[1:][bounds[:-1] < bounds[1:]] - 1
        closes[lasts] = inside[lasts]
        self.begin = np.flatnonzero(opens)
        self.end = np.flatnonzero(closes) + 1
        self.first = np.searchsorted(self.begin, bounds)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        powers = _powers(len(self.data) + 1, _BASE)
        sums = np.zeros(len(self.data) + 1, dtype=np.uint64)
        np.cumsum((self.data.astype(np.uint64) + np.uint64(1)) * powers[:-1], out=sums[1:])
        return mix((sums[self.end] - sums[self.begin]) * _powers(len(self.data) + 1, _INVERSE)[self.begin])

    def windows(self, hashes: np.ndarray, size: int) -> np.ndarray:
        """Hash of the `size` words from each word on; the last `size - 1` words have none. Windows
        that reach into the next text are for the caller to leave out."""
        count = len(hashes) - size + 1
        if count <= 0:
            return np.zeros(0, dtype=np.uint64)
        total = np.full(count, size, dtype=np.uint64)
        for k in range(size):
            total *= _BASE
            total += hashes[k : k + count]
        return mix(total)


_kept: dict[int, np.ndarray] = {}


def _powers(count: int, base: np.uint64) -> np.ndarray:
    """The first `count` powers of `base`, kept up to one step's length."""
    kept = _kept.get(int(base))
    if kept is None or len(kept) < count:
        kept = np.full(count + count // 4, base, dtype=np.uint64)
        kept[0] = 1
        np.multiply.accumulate(kept, out=kept)
        if count <= STEP_BYTES + 1:
            _kept[int(base)] = kept
    return kept[:count]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values; a one-to-one mapping."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


def steps(texts: pa.Array, step_bytes: int = STEP_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a batch of texts into runs of about `step_bytes`: first row, row after the last, bytes,
    and the texts' bounds in them. A null counts as an empty text; a longer text is a run alone."""
    texts = texts.fill_null("").cast(pa.large_string())
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, dtype=np.uint8)
    row = 0
    while row < len(texts):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + step_bytes, side="right")) - 1)
        yield row, stop, data[offsets[row] : offsets[stop]], offsets[row : stop + 1] - offsets[row]
        row = stop


def split(texts: pa.Array, table: np.ndarray, step_bytes: int = STEP_BYTES) -> Iterator[tuple[int, int, Words]]:
    """The words of a batch of texts, a run of texts at a time."""
    for row, stop, data, bounds in steps(texts, step_bytes):
        yield row, stop, Words(data, bounds, table)

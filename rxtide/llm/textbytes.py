"""Array arithmetic over the UTF-8 bytes of many texts at once.

Python workers receive texts as Arrow buffers. These helpers find words and
lines in such a buffer and hash any span of it without creating Python strings.
The hash of a span is polynomial in 64-bit wrap-around arithmetic: with running
sums H[i] = sum(value[byte j] * B^j for j < i), the span [s, e) hashes to
(H[e] - H[s]) * B^-s, whatever its place in the buffer.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20
BASE = 0x9E3779B97F4A7C15
_WHITE = np.zeros(256, dtype=bool)
_WHITE[[9, 10, 11, 12, 13, 32]] = True
#: Bytes that are neither ASCII letters or digits nor part of a longer character.
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes, so that any of them may serve as an index."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xA0761D6478BD642F)
    return x ^ (x >> np.uint64(32))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class SpanHasher:
    """Hashes of byte spans; ``seed`` selects an independent hash function.

    Upper and lower case of A-Z hash alike. The tables of powers grow to the
    longest chunk seen and are then reused.
    """

    def __init__(self, seed: int = 1):
        base = (BASE * (2 * seed + 1)) % (1 << 64)
        self.base, self.inverse = base, pow(base, -1, 1 << 64)
        values = np.random.default_rng(seed).integers(1, 1 << 63, 256, dtype=np.uint64)
        self.values = values[_FOLD]
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def load(self, data: np.ndarray) -> SpanHasher:
        """Prepare the running sums of one chunk of bytes."""
        if len(self.up) <= len(data):
            size = max(CHUNK_BYTES, len(data)) + 1
            self.up, self.down = _powers(self.base, size), _powers(self.inverse, size)
        self.sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(self.values[data] * self.up[: len(data)], out=self.sums[1:])
        return self

    def spans(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """64-bit hashes of the spans [start, end) of the loaded chunk."""
        return mix((self.sums[end] - self.sums[start]) * self.down[start])


def chunks(column: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Split a text column into runs of whole texts of about ``limit`` bytes.

    Yields the first row, the byte offsets of the run's texts (one more than
    texts, from 0) and the bytes. A null is an empty text.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    n = len(column)
    if not n:
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + n + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    i = 0
    while i < n:
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + limit, side="right")) - 1)
        yield i, offsets[i : j + 1] - offsets[i], data[offsets[i] : offsets[j]]
        i = j


def words(data: np.ndarray, offsets: np.ndarray, apart: np.ndarray = _WHITE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text number of every run of bytes that ``apart``, by default white space, doesn't mark."""
    if not len(data):
        return (np.zeros(0, dtype=np.int64),) * 3
    solid = ~apart[data]
    first, last = solid.copy(), solid.copy()
    first[1:] &= ~solid[:-1]
    last[:-1] &= ~solid[1:]
    edges = offsets[:-1][np.diff(offsets) > 0]
    first[edges] = solid[edges]
    last[edges[1:] - 1] = solid[edges[1:] - 1]
    start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    return start, end, np.searchsorted(offsets, start, side="right") - 1


def lines(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Trimmed start and end, text number and place in its text of every line.

    Lines end at a newline; an empty text is one empty line. White space at both
    ends is trimmed; a line without any other byte has equal start and end.
    """
    breaks = np.flatnonzero(data == 10)
    start = np.sort(np.concatenate([offsets[:-1], breaks + 1]), kind="stable")
    end = np.sort(np.concatenate([offsets[1:], breaks]), kind="stable")
    counts = np.searchsorted(breaks, offsets[1:]) - np.searchsorted(breaks, offsets[:-1]) + 1
    text = np.repeat(np.arange(len(counts)), counts)
    place = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
    solid = np.append(np.flatnonzero(~_WHITE[data]), len(data))
    lo, hi = np.searchsorted(solid, start), np.searchsorted(solid, end)
    full = hi > lo
    trimmed = np.where(full, solid[np.minimum(lo, len(solid) - 1)], start)
    return trimmed, np.where(full, solid[hi - 1] + 1, trimmed), text, place


def shingles(hashes: np.ndarray, text: np.ndarray, width: int, n_texts: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of runs of ``width`` words and their text numbers.

    A text with fewer words, but at least one, has one shingle of all its words.
    """
    n = len(hashes)
    counts = np.bincount(text, minlength=n_texts)
    odd = np.uint64(BASE)
    out = hashes.copy()
    inside = np.ones(n, dtype=bool)
    for k in range(1, width):
        same = np.zeros(n, dtype=bool)
        same[: n - k] = text[k:] == text[: n - k]
        out[: n - k] = np.where(same[: n - k], out[: n - k] * odd + hashes[k:], out[: n - k])
        inside &= same
    first = np.zeros(n, dtype=bool)
    if n:
        first[(np.cumsum(counts) - counts)[counts > 0]] = True
    keep = inside | (first & (counts[text] < width))
    return mix(out[keep]), text[keep]


def parities(n: int, text: np.ndarray, bit: np.ndarray, bits: int) -> np.ndarray:
    """For each of ``n`` texts, whether an odd number of its items names each bit (n x bits / 64).

    ``text`` is sorted. Two texts differ in at least as many items as their parities do in bits.
    """
    out = np.empty((n, bits // 8), dtype=np.uint8)
    edges = np.searchsorted(text, np.arange(0, n + 256, 256))
    for i, (a, b) in enumerate(zip(edges[:-1], edges[1:])):
        rows = min(256, n - 256 * i)
        odd = np.bincount((text[a:b] - 256 * i) * bits + bit[a:b], minlength=rows * bits) & 1
        out[256 * i : 256 * i + rows] = np.packbits(odd.astype(bool).reshape(rows, -1), axis=1)
    return out.view(np.int64)

"""Benchmark passages inside documents, found despite small edits.

If a passage of m characters occurs in a document with at most e edits, both share
at least m - q + 1 - q * e runs of q characters (q-grams), all near one diagonal
of document against passage. Documents are first searched for stretches dense
enough in benchmark q-grams; there, shared q-grams are counted per passage in
overlapping diagonal bands, and bands that reach the bound are verified by banded
alignment.

Texts are compared as UTF-8, in lower case, with everything between letters and
digits as one space.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxtide.llm.textbytes import PUNCTUATION, SpanHasher, chunks
from rxtide.session import ship_package

Q = 8
WINDOW = 64
FILTER = 1 << 22
LEAK = "array<struct<item_id:{id},start:int,end:int,edits:int>>"


def squeeze(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bytes with one space between words, their places in ``data``, and new offsets."""
    apart = PUNCTUATION[data]
    keep = ~apart
    keep[1:] |= ~apart[:-1]
    keep[offsets[:-1][np.diff(offsets) > 0]] &= ~apart[offsets[:-1][np.diff(offsets) > 0]]
    at = np.flatnonzero(keep)
    return np.where(apart[at], np.uint8(32), data[at]), at, np.searchsorted(at, offsets)


@dataclass
class PassageIndex:
    """The q-grams of benchmark passages, sorted by hash, with their passage and place."""

    ids: list
    passages: list[np.ndarray]
    edits: np.ndarray
    need: np.ndarray
    grams: np.ndarray
    item: np.ndarray
    place: np.ndarray
    density: int

    @classmethod
    def build(cls, ids: list, texts: list[str], edit_share: float) -> PassageIndex:
        """Index passages of at least ``Q`` characters; shorter ones can't show a leak."""
        column, kept, passages = pa.array([t.lower() for t in texts], pa.string()), [], []
        for first, offsets, data in chunks(column):
            clean, _, ends = squeeze(data, offsets)
            for k, (a, b) in enumerate(zip(ends[:-1], ends[1:])):
                passage = clean[a : b - 1] if b > a and clean[b - 1] == 32 else clean[a:b]
                if len(passage) >= Q:
                    kept.append(ids[first + k])
                    passages.append(passage)
        size = np.array([len(p) for p in passages], dtype=np.int64)
        edits = (edit_share * size).astype(np.int64)
        need = size - Q + 1 - Q * edits
        hasher, grams = SpanHasher(4), [np.zeros(0, dtype=np.uint64)]
        for p in passages:
            start = np.arange(len(p) - Q + 1)
            grams.append(hasher.load(p).spans(start, start + Q))
        item = np.repeat(np.arange(len(size)), size - Q + 1)
        place = np.arange(len(item)) - np.repeat(np.cumsum(size - Q + 1) - (size - Q + 1), size - Q + 1)
        grams = np.concatenate(grams)
        order = np.argsort(grams, kind="stable")
        # Some window of any leak holds this many of its q-grams at least.
        density = int((-(-need // -(-(size + edits) // WINDOW))).min()) if len(size) else 0
        return cls(kept, passages, edits, need, grams[order], item[order], place[order], density)

    def search(self, column: pa.Array) -> Iterator[tuple[int, int, int, int, int]]:
        """Every leak as (text, item, start byte, end byte, edits)."""
        if not self.ids:
            return
        listed = np.zeros(FILTER, dtype=bool)
        listed[self.grams & np.uint64(FILTER - 1)] = True
        hasher, reach = SpanHasher(4), int(max(len(p) for p in self.passages) * 2)
        for first, offsets, data in chunks(column):
            clean, at, ends = squeeze(data, offsets)
            if len(clean) < Q:
                continue
            start = np.arange(len(clean) - Q + 1)
            grams = hasher.load(clean).spans(start, start + Q)
            found = listed[grams & np.uint64(FILTER - 1)]
            sums = np.concatenate([[0], np.cumsum(found)])
            dense = np.flatnonzero(sums[np.minimum(start + WINDOW, len(start))] - sums[:-1] >= self.density)
            if not len(dense):
                continue
            breaks = np.flatnonzero(np.diff(dense) > reach) + 1
            for group in np.split(dense, breaks):
                a, b = max(0, group[0] - reach), min(len(start), group[-1] + WINDOW + reach)
                for text, item, lo, hi, edits in self._verify(clean, ends, grams, a + np.flatnonzero(found[a:b])):
                    yield first + text, item, int(at[lo] - offsets[text]), int(at[hi - 1] + 1 - offsets[text]), edits

    def _verify(self, clean: np.ndarray, ends: np.ndarray, grams: np.ndarray, hits: np.ndarray) -> Iterator[tuple]:
        low, high = (np.searchsorted(self.grams, grams[hits], side=s) for s in ("left", "right"))
        n = high - low
        hit = np.repeat(hits, n)
        entry = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(low, n)
        item, text = self.item[entry], np.searchsorted(ends, hit, side="right") - 1
        width = self.edits[item] + 1
        band = (hit - self.place[entry] + len(clean)) // width + 1
        # A band spans two widths and starts at every width, so each q-gram counts in two.
        n_items, n_bands = len(self.ids), 3 * len(clean) + 3
        key = (text * n_items + item) * n_bands + band
        keys, count = np.unique(np.concatenate([key, key - 1]), return_counts=True)
        keys = keys[count >= self.need[keys // n_bands % n_items]]
        seen: dict[tuple[int, int], int] = {}
        for key in keys.tolist():
            text, item, band = key // n_bands // n_items, key // n_bands % n_items, key % n_bands
            passage, edits = self.passages[item], int(self.edits[item])
            begin = (band - 1) * (edits + 1) - len(clean)
            # After a match, only what follows it can hold the passage again.
            lo = max(int(ends[text]), begin - edits, seen.get((text, item), 0))
            hi = min(int(ends[text + 1]), begin + 2 * (edits + 1) + len(passage) + edits)
            if hi - lo < len(passage) - edits:
                continue
            match = align(passage, clean[lo:hi], edits)
            if match:
                seen[text, item] = lo + match[1]
                yield text, item, lo + match[0], lo + match[1], match[2]


def align(passage: np.ndarray, region: np.ndarray, most: int) -> tuple[int, int, int] | None:
    """The passage's best place in a region as (start, end, edits), or None beyond ``most`` edits.

    Row i of the table holds the edits of the passage's first i bytes against
    parts of the region that end on the band's diagonals. The band is as wide as
    the region is longer than the passage, plus ``most`` on either side.
    """
    whole = region.tobytes().find(passage.tobytes())
    if whole >= 0:
        return whole, whole + len(passage), 0
    m, n = len(passage), len(region)
    width = max(1, n - m + 1) + 2 * most
    column = np.arange(width) - most
    far = m + n
    cost = np.where((column >= 0) & (column <= n), 0, far)
    begin = column.copy()
    for i in range(1, m + 1):
        column = column + 1
        inside = (column >= 1) & (column <= n)
        same = np.zeros(width, dtype=bool)
        same[inside] = region[column[inside] - 1] == passage[i - 1]
        step = np.where(inside, cost + ~same, far)
        above = np.append(cost[1:], far) + 1
        begin = np.where(above < step, np.append(begin[1:], 0), begin)
        new = np.where((column >= 0) & (column <= n), np.minimum(step, above), far)
        slid = np.minimum.accumulate(new - np.arange(width))
        source = np.maximum.accumulate(np.where(new - np.arange(width) == slid, np.arange(width), 0))
        cost, begin = slid + np.arange(width), begin[source]
        if cost.min() > most:
            return None
    k = int(cost.argmin())
    return (max(0, int(begin[k])), min(n, int(column[k])), int(cost[k])) if cost[k] <= most else None


def find_leaks(docs: DataFrame, benchmark: DataFrame, edit_share: float = 0.05, block_chars: int = 4_000_000) -> DataFrame:
    """``docs`` with ``leaks``: the benchmark passages that each text holds.

    A leak is (item_id, start, end, edits), with its place in UTF-8 bytes of the
    lower-cased text; it may differ from the passage by ``edit_share`` of its
    length. The benchmark is searched for in blocks of ``block_chars`` characters, so
    an executor holds one bounded index at a time.

    Null or empty texts have no leaks, nor have passages of fewer than ``Q`` bytes,
    which many texts hold by chance. Repeated passages are each reported, also one
    after the other in the same text, and repeated rows each searched; a column
    ``leaks`` is replaced. An ``edit_share`` above 1 / (2 Q) is refused: such copies
    need not share a q-gram with the passage.
    """
    if not 0 <= edit_share <= 1 / (2 * Q):
        raise ValueError(f"edit_share must lie between 0 and {1 / (2 * Q)}")
    out = docs.drop("leaks")
    leak = LEAK.format(id=benchmark.schema["item_id"].dataType.simpleString())
    kind = pa.list_(pa.struct([("item_id", benchmark.select("item_id").limit(0).toArrow().schema.field(0).type),
                               ("start", pa.int32()), ("end", pa.int32()), ("edits", pa.int32())]))
    names = out.columns
    text_at = names.index("text")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in out.schema)
    ship_package(docs.sparkSession)
    found = []
    for k, (ids, texts) in enumerate(_blocks(benchmark, block_chars)):
        shared = docs.sparkSession.sparkContext.broadcast(vars(PassageIndex.build(ids, texts, edit_share)))
        found.append(f"_leaks{k}")
        out = _search(out.withColumn("_lower", F.lower("text")), shared, kind, [*names, *found], f"{fields}, " + ", ".join(
            f"{c} {leak}" for c in found))
    leaks = F.concat(*found) if found else F.array().cast(leak)
    return out.select(*names, leaks.alias("leaks"))


def _search(docs: DataFrame, shared, kind: pa.DataType, names: list[str], schema: str) -> DataFrame:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = PassageIndex(**shared.value)
        for batch in batches:
            leaks: list[list[dict]] = [[] for _ in range(batch.num_rows)]
            for text, item, start, end, edits in index.search(batch.column(batch.num_columns - 1)):
                leaks[text].append({"item_id": index.ids[item], "start": start, "end": end, "edits": edits})
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(leaks, kind)], names=names)

    return docs.mapInArrow(search, schema)


def _blocks(benchmark: DataFrame, block_chars: int) -> Iterator[tuple[list, list[str]]]:
    ids, texts, size = [], [], 0
    for row in benchmark.select("item_id", "text").filter("text is not null").orderBy("item_id", "text").toLocalIterator():
        ids.append(row["item_id"])
        texts.append(row["text"])
        size += len(row["text"])
        if size >= block_chars:
            yield ids, texts
            ids, texts, size = [], [], 0
    if ids:
        yield ids, texts

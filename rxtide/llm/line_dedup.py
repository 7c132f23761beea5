"""Removal of lines that many documents share.

A first pass fills two Bloom filters with the hashes of each document's distinct
lines: one of hashes seen once, one of hashes seen again. Only lines found in the
second filter can repeat, so only these are shuffled, for an exact count of
their documents and the choice of a first occurrence. The filters have a bounded
size. As they fill up, more lines go on to the exact count; the result stays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxtide.llm.tables import hashed_counts, stage
from rxtide.llm.textbytes import SpanHasher, chunks, lines
from rxtide.session import ship_package

SUSPECT = "doc_id {id}, row_key long, h1 long, h2 long, places array<int>"


def _distinct(text: np.ndarray, key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of lines by text and key, and where each distinct pair begins."""
    order = np.lexsort((key, text))
    t, k = text[order], key[order]
    new = np.ones(len(order), dtype=bool)
    new[1:] = (t[1:] != t[:-1]) | (k[1:] != k[:-1])
    return order, np.flatnonzero(new)


def _line_keys(column: pa.Array, hashers: list[SpanHasher]) -> Iterator[tuple]:
    """Text numbers, places in the text and hashes of all lines with content."""
    for first, offsets, data in chunks(column):
        start, end, text, place = lines(data, offsets)
        full = end > start
        start, end = start[full], end[full]
        yield (text[full] + first, place[full], *(h.load(data).spans(start, end) for h in hashers))


def filter_size(n_docs: int, most: int) -> int:
    """Counters of one filter half: a power of two, 64 per document, up to ``most``."""
    return int(min(most, max(1 << 16, 1 << (64 * max(1, n_docs) - 1).bit_length())))


def repeated_lines(docs: DataFrame, min_docs: int, most_counters: int = 1 << 27) -> DataFrame:
    """The lines that suspects of the filters turn out to share, one row per document and line.

    Returns doc_id, row_key (a hash of the row's text), ``places`` (the line's
    places in the text, from 0) and ``first`` (whether this document is the
    earliest, by doc_id, that holds the line).
    """
    half = filter_size(docs.count(), most_counters)
    low = np.uint64(half - 1)

    def positions(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        hasher = SpanHasher(1)
        for text, _, key in _line_keys(batch.column(0), [hasher]):
            order, new = _distinct(text, key)
            key = key[order[new]]
            yield np.concatenate([key & low, (key >> np.uint64(32) & low) + np.uint64(half)]).astype(np.int64)

    seen = hashed_counts(docs.select("text"), positions, 2 * half, most=2)
    twice = docs.sparkSession.sparkContext.broadcast(np.packbits(seen > 1, bitorder="little"))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = SUSPECT.format(id=id_type)

    def again(at: np.ndarray) -> np.ndarray:
        return twice.value[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1 == 1

    def suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashers = [SpanHasher(1), SpanHasher(2)]
        for batch in batches:
            for text, place, h1, h2 in _line_keys(batch.column(2), hashers):
                keep = again(h1 & low) & again((h1 >> np.uint64(32) & low) + np.uint64(half))
                text, place, h1, h2 = text[keep], place[keep], h1[keep], h2[keep]
                order, new = _distinct(text, h1)
                one = order[new]
                places = pa.ListArray.from_arrays(pa.array(np.append(new, len(order)), pa.int32()),
                                                  pa.array(place[order], pa.int32()))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(text[one])), batch.column(1).take(pa.array(text[one])),
                     pa.array(h1[one].view(np.int64)), pa.array(h2[one].view(np.int64)), places],
                    names=["doc_id", "row_key", "h1", "h2", "places"])

    ship_package(docs.sparkSession)
    found = stage(docs.select("doc_id", F.xxhash64("text").alias("row_key"), "text").mapInArrow(suspects, schema),
                  "line-suspects")
    shared = (found.groupBy("h1", "h2")
              .agg(F.count("*").alias("n"), F.min(F.struct("doc_id", "row_key")).alias("earliest"))
              .filter(F.col("n") >= min_docs).drop("n"))
    return found.join(shared, ["h1", "h2"]).select(
        "doc_id", "row_key", "places", F.struct("doc_id", "row_key").eqNullSafe(F.col("earliest")).alias("first"))


def drop_shared_lines(docs: DataFrame, min_docs: int = 10, keep_first: bool = False,
                      most_counters: int = 1 << 27) -> DataFrame:
    """Drop every line that at least ``min_docs`` documents hold.

    Lines compare without white space at both ends and without the case of A-Z;
    lines without any other character are never dropped. With ``keep_first`` the
    earliest document, by doc_id, keeps the line's first occurrence.

    Returns the columns of ``docs`` with the rest of each text, ``n_lines``
    (before) and ``n_dropped``. A null text stays null and counts as one empty
    line. Every row counts as a document, also rows that repeat; rows equal in
    doc_id and text lose the same lines. An empty table gives an empty result.
    """
    docs = docs.drop("n_lines", "n_dropped")
    shared = repeated_lines(docs, min_docs, most_counters)
    if keep_first:
        shared = shared.withColumn("places", F.when(F.col("first"), F.expr("slice(places, 2, size(places))"))
                                   .otherwise(F.col("places")))
    drops = (shared.groupBy(F.col("doc_id").alias("_id"), F.col("row_key").alias("_key"))
             .agg(F.flatten(F.collect_set("places")).alias("_drop")))
    joined = docs.join(drops, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_key")),
                       "left").drop("_id", "_key")
    names = docs.columns
    text_at = names.index("text")

    def rest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dropped = batch.column(len(names))
            touched = np.flatnonzero(dropped.is_valid().to_numpy(zero_copy_only=False))
            texts = batch.column(text_at)
            if len(touched):
                new = texts.to_pylist()
                for i, places in zip(touched, dropped.take(pa.array(touched)).to_pylist()):
                    gone = set(places)
                    new[i] = "\n".join(x for k, x in enumerate(new[i].split("\n")) if k not in gone)
                texts = pa.array(new, texts.type)
            columns = batch.columns[: len(names)]
            columns[text_at] = texts
            yield pa.RecordBatch.from_arrays([*columns, *batch.columns[-2:]],
                                             names=[*names, "n_lines", "n_dropped"])

    counted = joined.withColumns({
        "n_lines": F.coalesce(F.length("text") - F.length(F.translate("text", "\n", "")) + 1, F.lit(1)).cast("long"),
        "n_dropped": F.coalesce(F.size("_drop"), F.lit(0)).cast("long")})
    counted = counted.withColumn("n_dropped", F.greatest("n_dropped", F.lit(0).cast("long")))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in counted.schema if f.name != "_drop")
    return counted.mapInArrow(rest, schema)

"""Draw documents whose words resemble a target collection.

Words and word pairs are hashed into buckets. A bucket's gain is the logarithm
of how much more often the target uses it than the corpus does. Documents are
ranked by their mean gain plus Gumbel noise, which makes the draw a weighted
sample without replacement.

Texts are cut at newlines. Most corpora repeat many lines, so every distinct line
is taken apart once: its buckets are stored, count as often as the line occurs, and
serve every document that holds it. Word pairs that span two lines are counted
apart, document by document.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rxtide.llm.tables import stage
from rxtide.llm.textbytes import PUNCTUATION, chunks, words
from rxtide.session import ship_package

LONG_WORD = 64
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _crc_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, (table >> 1) ^ np.uint32(0xEDB88320), table >> 1)
    return table


CRC = _crc_table()
START = np.uint32(0xFFFFFFFF)


def feed(state: np.ndarray, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """CRC-32 states after reading the spans [start, end), all spans in step."""
    order = np.argsort(start - end, kind="stable")
    state, at, size = state[order], start[order], (end - start)[order]
    n_long = int(np.count_nonzero(size > LONG_WORD))
    for i in range(n_long):
        state[i] = START ^ np.uint32(zlib.crc32(data[at[i] : at[i] + size[i]], int(START ^ state[i])))
    short = -size[n_long:]
    for p in range(LONG_WORD):
        live = slice(n_long, n_long + int(np.searchsorted(short, -p)))
        if live.start == live.stop:
            break
        state[live] = CRC[(state[live] ^ data[at[live] + p]) & 255] ^ (state[live] >> 8)
    out = np.empty_like(state)
    out[order] = state
    return out


def text_buckets(column: pa.Array, buckets: int, spanning: bool) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Buckets of the features of a run of texts, and how many each text has.

    Features are single words and pairs of neighbours; with ``spanning``, only pairs
    whose words stand on different lines.
    """
    for _, offsets, data in chunks(column):
        n, data = len(offsets) - 1, _LOWER[data]
        start, end, text = words(data, offsets, PUNCTUATION)
        pair = np.flatnonzero(text[1:] == text[:-1])
        if spanning:
            breaks = np.append(0, np.cumsum(data == 10))
            pair = pair[breaks[start[pair + 1]] > breaks[end[pair]]]
        read = pair if spanning else np.arange(len(start))
        single = feed(np.full(len(read), START), data, start[read], end[read])
        ahead = single if spanning else single[pair]
        ahead = CRC[(ahead ^ np.uint32(32)) & 255] ^ (ahead >> 8)
        both = feed(ahead, data, start[pair + 1], end[pair + 1])
        found, owner = (both, text[pair]) if spanning else (np.append(single, both), np.append(text, text[pair]))
        order = np.argsort(owner, kind="stable")
        yield ((found ^ START) % np.uint32(buckets)).astype(np.uint16)[order], np.bincount(owner, minlength=n)


def _packed(column: pa.Array, buckets: int, spanning: bool) -> pa.Array:
    """The buckets of every text, two bytes each."""
    parts, sizes = [np.zeros(0, np.uint16)], [np.zeros(1, np.int64)]
    for found, counts in text_buckets(column, buckets, spanning):
        parts.append(found)
        sizes.append(counts)
    ends = np.cumsum(np.concatenate(sizes)) * 2
    return pa.Array.from_buffers(pa.large_binary(), len(column), [None, pa.py_buffer(ends), pa.py_buffer(np.concatenate(parts))]).cast(pa.binary())


def _unpacked(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All buckets of a binary column and the number that each row has."""
    sizes = np.array([len(x) // 2 for x in column.to_pylist()], dtype=np.int64)
    return np.frombuffer(b"".join(column.to_pylist()), dtype=np.uint16), sizes


class Features:
    """Feature buckets of a table of texts, in two written tables.

    ``lines`` has one row per distinct line: key, n (occurrences), buckets.
    ``texts`` has one row per text: row, the given columns, keys (its lines) and
    buckets (of its pairs that span lines).
    """

    def __init__(self, docs: DataFrame, keep: list[str], buckets: int):
        ship_package(docs.sparkSession)
        self.buckets = buckets
        cut = F.split(F.coalesce("text", F.lit("")), "\n")

        def add(spanning: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
            def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
                for batch in batches:
                    rest = [batch.column(i) for i in range(1, batch.num_columns)]
                    yield pa.RecordBatch.from_arrays([*rest, _packed(batch.column(0), buckets, spanning)],
                                                     names=[*batch.schema.names[1:], "buckets"])
            return run

        def packed(df: DataFrame, spanning: bool, name: str) -> DataFrame:
            kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields[1:])
            return stage(df.mapInArrow(add(spanning), f"{kept}, buckets binary"), name)

        distinct = docs.select(F.explode(cut).alias("line")).filter("line != ''").groupBy("line").agg(F.count("*").alias("n"))
        self.lines = packed(distinct.select("line", F.xxhash64("line").alias("key"), "n"), False, "feature-lines")
        self.texts = packed(docs.select("text", F.monotonically_increasing_id().alias("row"), *keep,
                                        F.transform(cut, lambda x: F.xxhash64(x)).alias("keys")), True, "feature-texts")

    def totals(self) -> np.ndarray:
        """Occurrences of every bucket in all texts."""
        size = self.buckets

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(size, dtype=np.int64)
            for batch in batches:
                found, sizes = _unpacked(batch.column(1))
                np.add.at(total, found, np.repeat(batch.column(0).to_numpy(), sizes))
            at = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(at, pa.int64()), pa.array(total[at])], names=["bucket", "n"])

        parts = self.lines.select("n", "buckets").union(self.texts.select(F.lit(1).cast("long"), "buckets"))
        out = np.zeros(size, dtype=np.int64)
        for r in parts.mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
            out[r["bucket"]] = r["n"]
        return out

    def summed(self, gains: np.ndarray) -> DataFrame:
        """``texts`` with the number of features (n_features) and their summed gains (gain)."""
        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found, sizes = _unpacked(batch.column(1))
                sums = np.append(0, np.cumsum(gains[found]))
                ends = np.cumsum(sizes)
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes), pa.array(sums[ends] - sums[ends - sizes])],
                                                 names=["key", "size", "gain"])

        made = "key long, size long, gain long"
        refs = self.texts.select("row", F.explode("keys").alias("key"))
        own = refs.join(self.lines.select("key", "buckets").mapInArrow(add, made), "key").select("row", "size", "gain")
        spans = self.texts.select("row", "buckets").mapInArrow(add, made).select(F.col("key").alias("row"), "size", "gain")
        sums = own.union(spans).groupBy("row").agg(F.sum("size").alias("n_features"), F.sum("gain").alias("gain"))
        return self.texts.drop("keys", "buckets").join(sums, "row")


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the log ratio of smoothed bucket shares, target to corpus, rounded down."""
    size, s_all, t_all = len(corpus), float(corpus.sum()), float(target.sum())
    return np.array([math.floor(1000 * math.log((t + 1.0) * (s_all + size) / ((s + 1.0) * (t_all + size))))
                     for s, t in zip(corpus.tolist(), target.tolist())], dtype=np.int64)


def ranked(df: DataFrame, share: int) -> DataFrame:
    """The best ``share`` percent of rows by score, then doc_id, with their rank from 1.

    Rows are dealt to tasks by ranges of the order, so no task sorts them all.
    """
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = [F.desc("score"), F.asc_nulls_last("doc_id"), F.asc("row")]
    dealt = stage(df.repartitionByRange(parts, *order).withColumn("part", F.spark_partition_id()), "ranked")
    sizes = dict(dealt.groupBy("part").agg(F.count("*")).collect())
    before, n = [], 0
    for part in sorted(sizes):
        before.append((part, n))
        n += sizes[part]
    first = df.sparkSession.createDataFrame(before, "part int, first long")
    inside = F.row_number().over(Window.partitionBy("part").orderBy(*order))
    return (dealt.join(F.broadcast(first), "part").withColumn("rank", F.col("first") + inside)
            .filter(F.col("rank") <= share * n // 100).select("row", "rank"))


def sample_towards(docs: DataFrame, target: DataFrame, share: int = 25, seed: int = 7, min_words: int = 20,
                   buckets: int = 10_000) -> DataFrame:
    """Every document's doc_id, n_features, weight, score and rank; undrawn ones have no rank.

    Drawn are ``share`` percent, rounded down, of the documents with at least
    ``min_words`` words. ``weight`` is a document's mean gain, rounded down, 0
    without words; ``score`` adds noise that depends on seed and doc_id alone.
    ``buckets`` is at most 65,536.

    A null text is an empty one. A null doc_id draws its noise as the text "null" and loses ties.
    Repeated rows count and are ranked each by itself. Only doc_id and text are read; an
    empty table gives an empty result, and an empty target favours rare features.
    """
    corpus = Features(docs.select("doc_id", "text"), ["doc_id"], buckets)
    gains = bucket_gains(corpus.totals(), Features(target.select("text"), [], buckets).totals())
    drawn = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("null"))), 256), 1, 8), 16, 10)
    noise = F.floor(-1000 * F.log(-F.log((drawn.cast("double") + 0.5) / 4294967296.0)))
    weight = F.when(F.col("n_features") > 0, F.expr("(gain - pmod(gain, n_features)) div n_features")).otherwise(F.lit(0))
    scored = stage(corpus.summed(gains).withColumn("weight", weight.cast("long"))
                   .select("row", "doc_id", "n_features", "weight", (F.col("weight") + noise).alias("score")), "scored")
    ranks = ranked(scored.filter(F.col("n_features") >= max(0, 2 * min_words - 1)).select("row", "doc_id", "score"), share)
    return scored.join(ranks, "row", "left").select("doc_id", "n_features", "weight", "score", "rank")

"""Near-duplicate documents by weighted Jaccard similarity of word shingles.

Shingles of five words are weighted by TF-IDF. Improved consistent weighted
sampling gives every text a signature whose entries agree between two texts with
a probability equal to their weighted Jaccard similarity. Signatures are cut in
bands, and texts that share a band are candidates.

Copies of one text share one entry in all of this. In every band's bucket, texts
are first compared with the bucket's most central one alone, and verified links
are joined into groups. Only texts of one bucket that are still in different groups
are then compared with each other, so a bucket full of alike texts costs one
comparison each. A bound on their difference settles most of these comparisons
without the texts and never rules out a link.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rxtide.llm.tables import hashed_counts, stage
from rxtide.llm.textbytes import SpanHasher, chunks, parities, shingles, words
from rxtide.session import ship_package

WIDTH = 5
BANDS, ROWS = 32, 8
SAMPLES = BANDS * ROWS
PLANES = 4
PLANE_BITS = 1024
COUNTERS = 1 << 18
STEP = 0.1
LEAST_IDF = 0.75


def text_shingles(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """Distinct shingles of every text: first text, texts, text numbers, hashes, occurrences.

    Sorted by text and hash. The top bits of a hash give way to the text's number.
    """
    hasher = SpanHasher(5)
    for first, offsets, data in chunks(column):
        n = len(offsets) - 1
        start, end, text = words(data, offsets)
        found, text = shingles(hasher.load(data).spans(start, end), text, WIDTH, n)
        bits = np.uint64(64 - max(1, n).bit_length())
        keys, count = np.unique((text.astype(np.uint64) << bits) | (found & ((np.uint64(1) << bits) - np.uint64(1))), return_counts=True)
        # The number of bits depends on the chunk; what is compared across chunks has 40.
        yield first, n, (keys >> bits).astype(np.int64), keys & np.uint64((1 << 40) - 1), count


def idf_levels(counts: np.ndarray, n_docs: int) -> np.ndarray:
    """Log weight of every hashed shingle counter, in steps of ``STEP``.

    The median count is what chance collisions bring and is taken off. Weights
    run from 1 for shingles of one text down to ``LEAST_IDF``, so that texts with
    thousands of copies are still told by the words they share.
    """
    df = np.clip(counts.astype(np.float64) - np.median(counts), 1, max(1, n_docs))
    share = 1 - np.log(df) / np.log(max(2, n_docs))
    return np.log(LEAST_IDF + (1 - LEAST_IDF) * share) / STEP


class WeightedSampler:
    """Improved consistent weighted sampling with tabulated random draws.

    For an element of weight w, sample k draws r and c from Gamma(2, 1) and b from
    (0, 1), sets t = floor(ln w / r + b), and ranks the element by
    ln c - r * (t - b + 1). The lowest rank wins; element and t are the sample.
    The draws come from a table that the element's hash, spread anew for every k,
    points into, and ranks are tabulated per weight level.

    The table is sorted by the rank at level 0, the weight of a rare shingle that
    occurs once. Among such elements, most of any text, the smallest spread hash
    therefore has the lowest rank, and only the winner's rank is looked up.
    """

    def __init__(self):
        rng = np.random.default_rng(11)
        self.r, self.c = rng.gamma(2, 1, (2, 1 << 16))
        self.b = rng.random(1 << 16)
        self.spread = rng.integers(1 << 62, 1 << 63, SAMPLES, dtype=np.uint64) | np.uint64(1)
        order = np.argsort(self._rank(0), kind="stable")
        self.r, self.c, self.b = self.r[order], self.c[order], self.b[order]
        self.ranks: dict[int, np.ndarray] = {}

    def _rank(self, level: int) -> np.ndarray:
        """Ranks of all draws at a level, as integers in the same order."""
        t = np.floor(level * STEP / self.r + self.b)
        bits = (np.log(self.c) - self.r * (t - self.b + 1)).astype(np.float32).view(np.uint32)
        return np.where(bits >> 31, ~bits, bits | np.uint32(1 << 31)).astype(np.uint64) << np.uint64(32)

    def _table(self, levels: np.ndarray) -> np.ndarray:
        for level in levels.tolist():
            if level not in self.ranks:
                self.ranks[level] = self._rank(level)
        return np.concatenate([self.ranks[level] for level in levels.tolist()])

    def sample(self, begins: np.ndarray, hashes: np.ndarray, levels: np.ndarray) -> np.ndarray:
        """Signatures (texts x samples) of texts whose elements begin at ``begins``."""
        text = np.repeat(np.arange(len(begins)), np.diff(begins, append=len(hashes)))
        usual = levels == 0
        at_zero = self._table(np.zeros(1, dtype=np.int64))
        kinds, row = np.unique(np.append(levels[~usual], 0), return_inverse=True)
        table, row = self._table(kinds), row[:-1].astype(np.uint64) << np.uint64(16)
        parts = []
        for chosen in (usual, ~usual):
            owner = text[chosen]
            first = np.flatnonzero(np.diff(owner, prepend=-1))
            parts.append((hashes[chosen], first, owner[first]))
        (plain, plain_first, plain_text), (other, other_first, other_text) = parts
        out = np.empty((len(begins), SAMPLES), dtype=np.uint32)
        for k, odd in enumerate(self.spread):
            best = np.full(len(begins), np.iinfo(np.uint64).max)
            if len(plain):
                least = np.minimum.reduceat(plain * odd, plain_first)
                best[plain_text] = at_zero[least >> np.uint64(48)] | _tie(least)
            if len(other):
                spread = other * odd
                found = table[(row + (spread >> np.uint64(48))).view(np.int64)] | _tie(spread)
                best[other_text] = np.minimum(best[other_text], np.minimum.reduceat(found, other_first))
            # An element's rank differs for every t, so rank and hash together name the sample.
            out[:, k] = (best ^ (best >> np.uint64(32)) * np.uint64(0x9E3779B1)).astype(np.uint32)
        return out


def _tie(spread: np.ndarray) -> np.ndarray:
    """The 32 bits of a spread hash that follow those which point into the table."""
    return spread >> np.uint64(16) & np.uint64(0xFFFFFFFF)


def sketches(idf: np.ndarray, n: int, text: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Parities of every text's distinct shingles, one plane of bits for each level of their IDF weight."""
    level = np.rint(idf[(hashes & np.uint64(COUNTERS - 1)).astype(np.int64)]).astype(np.int64)
    place = (hashes >> np.uint64(COUNTERS.bit_length() - 1)).astype(np.int64) & (PLANE_BITS - 1)
    return parities(n, text, np.clip(-level, 0, PLANES - 1) * PLANE_BITS + place, PLANES * PLANE_BITS)


def shingle_levels(idf: np.ndarray, hashes: np.ndarray, count: np.ndarray) -> np.ndarray:
    """Log TF-IDF weight of every shingle, in whole steps."""
    return np.rint(idf[(hashes & np.uint64(COUNTERS - 1)).astype(np.int64)] + np.log(count) / STEP).astype(np.int16)


def weighted_jaccard(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Similarity of two sets of (sorted hashes, weight levels)."""
    wa, wb = np.exp(a[1] * STEP), np.exp(b[1] * STEP)
    at = np.minimum(np.searchsorted(b[0], a[0]), len(b[0]) - 1)
    same = b[0][at] == a[0]
    shared = np.minimum(wa[same], wb[at[same]]).sum()
    return float(shared / (wa.sum() + wb.sum() - shared))


def _binary(values: np.ndarray, ends: np.ndarray) -> pa.Array:
    data = np.ascontiguousarray(values)
    return pa.array([data[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:])], pa.binary())


def _keyed(docs: DataFrame) -> DataFrame:
    return docs.withColumn("text_key", F.unhex(F.md5(F.coalesce("text", F.lit("")))))


def near_duplicate_groups(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """The group of every document: doc_id, text_key, group_id, is_first.

    Groups join texts linked by a similarity of ``similarity`` or more; ``group_id``
    is the smallest doc_id in the group and ``is_first`` marks that document.

    A null text counts as empty. Texts with fewer than five words form one
    shingle; texts without words are copies of equal texts only. Repeated rows are
    copies. Only doc_id and text are read; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts = _keyed(docs.select("doc_id", "text")).withColumn("text", F.lower("text"))

    def positions(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for _, _, _, hashes, _ in text_shingles(batch.column(0)):
            yield (hashes & np.uint64(COUNTERS - 1)).astype(np.int64)

    counts = hashed_counts(texts.select("text"), positions, COUNTERS, most=(1 << 32) - 1)
    idf = spark.sparkContext.broadcast(idf_levels(counts, docs.count()))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sampler = WeightedSampler()
        mixers = np.random.default_rng(12).integers(1, 1 << 63, ROWS, dtype=np.uint64) | np.uint64(1)
        for batch in batches:
            bands, bits, weights = ([None] * batch.num_rows for _ in range(3))
            for first, n, text, hashes, count in text_shingles(batch.column(2)):
                if not len(text):
                    continue
                begins = np.flatnonzero(np.diff(text, prepend=-1))
                levels = shingle_levels(idf.value, hashes, count)
                found = sampler.sample(begins, hashes, levels)
                band = (found.reshape(len(begins), BANDS, ROWS) * mixers).sum(axis=2, dtype=np.uint64).view(np.int64)
                sketch = sketches(idf.value, n, text, hashes)[text[begins]]
                weight = np.add.reduceat(np.exp(levels * STEP), begins)
                for i, *own in zip(first + text[begins], band, sketch, weight):
                    bands[i], bits[i], weights[i] = own
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(bands, pa.list_(pa.int64())), pa.array(bits, pa.list_(pa.int64())),
                 pa.array(weights, pa.float64())], names=["doc_id", "text_key", "bands", "sketch", "weight"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    signed = stage(texts.select("doc_id", "text_key", "text").mapInArrow(
        sign, f"doc_id {id_type}, text_key binary, bands array<long>, sketch array<long>, weight double"), "near-signatures")
    one = F.min(F.struct(F.col("doc_id").isNull().alias("z"), "doc_id"))
    classes = stage(signed.groupBy("text_key").agg(one.alias("own"), F.first("bands").alias("bands"),
                                                   F.first("sketch").alias("sketch"), F.first("weight").alias("weight")), "near-classes")
    entries = classes.select("text_key", F.posexplode("bands").alias("band", "hash"))
    shared = entries.groupBy("band", "hash").agg(F.count("*").alias("n")).filter("n > 1")
    buckets = stage(entries.join(shared, ["band", "hash"]), "near-buckets")

    # The text that shares most bands with others stands closest to them: an original among its edited copies.
    pull = buckets.groupBy("text_key").agg(F.sum("n").alias("pull"))
    leads = buckets.join(pull, "text_key").groupBy("band", "hash").agg(F.max(F.struct("pull", "text_key"))["text_key"].alias("lead"))
    stars = (buckets.join(leads, ["band", "hash"]).filter("text_key != lead")
             .select(F.least("lead", "text_key").alias("a"), F.greatest("lead", "text_key").alias("b")).distinct())
    links = _verified(stars, classes, texts, idf, similarity)
    placed = _placed(buckets, connected_components(links))
    mixed = placed.groupBy("band", "hash").agg(F.min("root").alias("low"), F.max("root").alias("high")).filter("low != high")
    sizes = placed.join(mixed, ["band", "hash"], "left_semi").groupBy("band", "hash", "root").agg(F.count("*").alias("n"))
    largest = sizes.groupBy("band", "hash").agg(F.max_by("root", F.struct("n", "root")).alias("largest"))
    apart = stage(placed.join(largest, ["band", "hash"]).join(classes.select("text_key", "sketch", "weight"), "text_key"), "near-apart")
    few = apart.filter("root != largest").select("band", "hash", F.col("text_key").alias("a"), F.col("root").alias("root_a"),
                                                 F.col("sketch").alias("sketch_a"), F.col("weight").alias("weight_a"))
    rest = (few.join(apart, ["band", "hash"])
            .filter(F.expr("root_a != root and (root = largest or a < text_key)") & may_link(similarity))
            .select(F.least("a", "text_key").alias("a"), F.greatest("a", "text_key").alias("b")).distinct())
    links = stage(links.union(_verified(rest, classes, texts, idf, similarity)).distinct(), "near-links")

    roots = connected_components(links)
    known = (classes.select("text_key", "own").join(roots.withColumnRenamed("key", "text_key"), "text_key", "left")
             .withColumn("root", F.coalesce("root", "text_key")))
    firsts = known.groupBy("root").agg(F.min(F.struct("own", "text_key")).alias("first"))
    known = known.join(firsts, "root").select("text_key", "first")
    return signed.select("doc_id", "text_key").join(known, "text_key").select(
        "doc_id", "text_key", F.col("first.own.doc_id").alias("group_id"),
        (F.col("doc_id").eqNullSafe(F.col("first.own.doc_id")) & (F.col("text_key") == F.col("first.text_key"))).alias("is_first"))


def _placed(buckets: DataFrame, roots: DataFrame) -> DataFrame:
    joined = buckets.select("band", "hash", "text_key").join(roots.withColumnRenamed("key", "text_key"), "text_key", "left")
    return stage(joined.withColumn("root", F.coalesce("root", "text_key")), "near-placed")


def may_link(similarity: float) -> Column:
    """Whether two texts can be similar enough, by their sketches and summed weights.

    Texts differ in at least as many shingles of a weight as their sketches do in bits of
    its plane, and similar texts differ in a small share of their summed weights.
    """
    words = PLANE_BITS // 64
    differ = reduce(Column.__add__, [
        math.exp(-level * STEP) * F.bit_count(F.col("sketch_a")[w].bitwiseXOR(F.col("sketch")[w]))
        for level in range(PLANES) for w in range(level * words, (level + 1) * words)])
    return differ <= (F.col("weight_a") + F.col("weight")) * ((1 - similarity) / (1 + similarity)) + 1e-6


def _verified(pairs: DataFrame, classes: DataFrame, texts: DataFrame, idf, similarity: float) -> DataFrame:
    """The pairs (a, b) of text keys whose weighted Jaccard similarity is high enough."""
    likely = stage(pairs, "near-likely")

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, n, text, hashes, count in text_shingles(batch.column(1)):
                levels = shingle_levels(idf.value, hashes, count)
                order = np.lexsort((hashes, text))
                ends = np.searchsorted(text, np.arange(n + 1))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, n), _binary(hashes[order], ends),
                                                  _binary(levels[order], ends)], names=["text_key", "hashes", "levels"])

    involved = likely.select(F.explode(F.array("a", "b")).alias("text_key")).distinct()
    own = classes.join(involved, "text_key").select("text_key", F.col("own.doc_id").alias("_id"))
    chosen = texts.join(own, "text_key").filter(F.col("doc_id").eqNullSafe(F.col("_id"))).select("text_key", "text")
    described = stage(chosen.mapInArrow(describe, "text_key binary, hashes binary, levels binary"), "near-shingles")
    described = described.dropDuplicates(["text_key"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ha, la, hb, lb = (batch.column(k).to_pylist() for k in range(2, 6))
            keep = [weighted_jaccard((np.frombuffer(w, np.uint64), np.frombuffer(x, np.int16)),
                                     (np.frombuffer(y, np.uint64), np.frombuffer(z, np.int16))) >= similarity
                    for w, x, y, z in zip(ha, la, hb, lb)]
            keep = pa.array(keep, pa.bool_())
            yield pa.RecordBatch.from_arrays([batch.column(0).filter(keep), batch.column(1).filter(keep)], names=["a", "b"])

    side = [described.toDF(k, f"h{k}", f"l{k}") for k in "ab"]
    return stage(likely.join(side[0], "a").join(side[1], "b").select("a", "b", "ha", "la", "hb", "lb")
                 .mapInArrow(compare, "a binary, b binary"), "near-verified")


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest key of every linked key's component (key, root).

    Alternates two steps until nothing changes: every key points its larger
    neighbours, then its smaller ones, at the smallest key it sees. Links become
    stars around the roots in a number of rounds that grows with the logarithm of
    a component's size.
    """
    edges = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).filter("u != v").distinct()
    before = None
    while True:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        edges = both.join(least, "u").filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = edges.groupBy("u").agg(F.min("v").alias("m"))
        linked = edges.join(least, "u").select(F.explode(F.array("u", "v")).alias("u"), "m")
        edges = stage(linked.filter("u != m").select("u", F.col("m").alias("v")).distinct(), "near-components")
        now = tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
        if not now[0] or now == before:
            return edges.select(F.col("u").alias("key"), F.col("v").alias("root"))
        before = now


def drop_near_duplicates(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """``docs`` with one document of every group of near duplicates, the one with the smallest doc_id."""
    kept = near_duplicate_groups(docs, similarity).filter("is_first").select(F.col("doc_id").alias("_id"), "text_key").distinct()
    keyed = _keyed(docs).join(kept, "text_key").filter(F.col("doc_id").eqNullSafe(F.col("_id")))
    order = Window.partitionBy("text_key").orderBy("doc_id")
    return keyed.withColumn("_copy", F.row_number().over(order)).filter("_copy = 1").select(*docs.columns)

"""Join documents whose sets of word n-grams have a high Jaccard similarity.

Two sets of sizes a and b are similar enough only if at most
(100 - p) * (a + b) / (100 + p) n-grams occur in one of them alone, p being the
percentage asked for. PartEnum signatures find all such pairs: n-grams are dealt by
hash to groups of three parts, so many groups that in some group at most one part can
differ. For each group and each two of its parts, a hash of the n-grams in these
parts is a signature; similar sets share at least one. Sets are compared within
bands, each twice as wide as the last, with a band across every border.

Equal sets count once. Of the sets that share a signature, each is first compared
with the one that shares most; verified links join them into groups. Only
sets that share a signature and are still in different groups are then compared
with one another, which an exact bound on their difference mostly settles in the join.
Alike sets share many signatures; the join finds such a pair at the lowest of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxtide.llm.near_dedup import connected_components
from rxtide.llm.tables import stage
from rxtide.llm.textbytes import SpanHasher, chunks, mix, parities, shingles, words
from rxtide.session import ship_package

PARITY_BITS = 1024
WORDS = PARITY_BITS // 64
CROWD = 8
LOWEST = 16
EMPTY = np.zeros(0, dtype=np.uint64)


def ngram_sets(column: pa.Array, width: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """The distinct n-grams of a run of texts: first text, set sizes, text numbers and hashes, in this order."""
    hasher = SpanHasher(9)
    for first, offsets, data in chunks(column):
        n = len(offsets) - 1
        start, end, text = words(data, offsets)
        hashes, text = shingles(hasher.load(data).spans(start, end), text, width, n)
        order = np.argsort(hashes)
        order = order[np.argsort(text[order].astype(np.uint16 if n <= 1 << 16 else np.int64), kind="stable")]
        hashes, text = hashes[order], text[order]
        new = np.ones(len(text), dtype=bool)
        new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
        hashes, text = hashes[new], text[new]
        yield first, np.bincount(text, minlength=n), text, hashes


def bands(sizes: np.ndarray, percent: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Band number and largest difference of similar sets in it, for every set; -1 where it has no partner.

    First the sets' own bands (sizes that need equally many bits), then those across the upper and the lower border.
    """
    level = np.ceil(np.log2(sizes + 1.0)).astype(np.int64)
    top = 1 << level
    differ = lambda total: (100 - percent) * total // (100 + percent)
    yield np.where(sizes > 0, 2 * level, -1), differ(2 * (top - 1))
    for border, near, shift in ((top, 100 * sizes >= percent * top, 1), (top // 2, percent * sizes <= 100 * (top // 2 - 1), -1)):
        most = 100 * (border - 1) // percent
        yield np.where((sizes > 0) & near, 2 * level + shift, -1), differ(border - 1 + most)


def signatures(sizes: np.ndarray, text: np.ndarray, hashes: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """PartEnum signatures and the texts they belong to.

    Groups number one more than needed per 16. A signature without n-grams says nothing about two
    texts, so it is left out, except for texts where more groups than spared ones have such a signature:
    two similar texts then either share a signature with n-grams or both keep the empty ones.
    """
    found, owner = [EMPTY], [np.zeros(0, dtype=np.int64)]
    for band, most in bands(sizes, percent):
        needed = most // 2 + 1
        spare = needed // 16
        groups = np.where((band >= 0) & (most > 0), needed + spare, 0)
        ends = np.cumsum(groups)
        if not len(ends) or not ends[-1]:
            continue
        inside = groups[text] > 0
        own, h = text[inside], hashes[inside]
        # Hashes are sorted, so n-grams of one part lie together.
        part = np.minimum((h.astype(np.float64) * (3 * groups[own] / 2.0**64)).astype(np.int64), 3 * groups[own] - 1)
        part += 3 * (ends - groups)[own]
        starts = np.flatnonzero(np.diff(part, prepend=-1))
        sums, filled = np.zeros(3 * ends[-1], dtype=np.uint64), np.zeros(3 * ends[-1], dtype=np.int8)
        sums[part[starts]], filled[part[starts]] = np.add.reduceat(h, starts), 1
        sums, filled = sums.reshape(-1, 3), filled.reshape(-1, 3)
        sums, filled = sums.sum(axis=1, keepdims=True) - sums, filled.sum(axis=1, keepdims=True) > filled
        of = np.repeat(np.arange(len(sizes)), groups)
        bare = np.bincount(of, weights=~filled.all(axis=1), minlength=len(sizes)) > spare
        place = np.arange(len(of)) - np.repeat(ends - groups, groups)
        name = (band[of] << 40 | place * 3).astype(np.uint64)[:, None] + np.arange(3, dtype=np.uint64)
        keep = filled | bare[of][:, None]
        found.append(mix(sums + mix(name + np.uint64(1)))[keep])
        owner.append(np.repeat(of, 3)[keep.ravel()])
    return np.concatenate(found), np.concatenate(owner)


def _lists(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    """Rows of 64-bit numbers, ``counts`` of them in each."""
    ends = np.append(0, np.cumsum(counts)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.ascontiguousarray(values).view(np.int64).ravel()))


def describe(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """doc_id, text_key, n_shingles, set_key, parity and signatures of every document.

    A set that a task has met before gets no signatures again.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for first, sizes, text, hashes in ngram_sets(batch.column(2), width):
                n = len(sizes)
                sums = np.append(EMPTY, np.append(np.zeros(1, np.uint64), np.cumsum(mix(hashes))))
                ends = np.cumsum(sizes)
                keys = mix(sums[ends] - sums[ends - sizes] + sizes.astype(np.uint64))
                fresh = np.zeros(n, dtype=bool)
                for i, key in enumerate(keys.tolist()):
                    if key not in seen:
                        seen.add(key)
                        fresh[i] = True
                seen = seen if len(seen) < 1 << 20 else set()
                found, owner = signatures(np.where(fresh, sizes, 0), text[fresh[text]], hashes[fresh[text]], percent)
                order = np.argsort(owner, kind="stable")
                bit = (hashes & np.uint64(PARITY_BITS - 1)).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, n), batch.column(1).slice(first, n), pa.array(sizes, pa.int64()),
                     pa.array(keys.view(np.int64)), _lists(parities(n, text, bit, PARITY_BITS), np.full(n, WORDS)),
                     _lists(found[order], np.bincount(owner, minlength=n))],
                    names=["doc_id", "text_key", "n_shingles", "set_key", "parity", "signatures"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return stage(docs.mapInArrow(run, f"doc_id {id_type}, text_key binary, n_shingles long, set_key long, "
                                      "parity array<long>, signatures array<long>"), "ngram-sets")


def shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of sorted (signature, set) rows, those whose signature more than one set has, each once."""
    last, known = (np.zeros(0, dtype=np.int64),) * 2, False
    for batch in batches:
        sig, key = (np.append(held, batch.column(i).to_numpy()) for i, held in enumerate(last))
        new = np.append(True, (sig[1:] != sig[:-1]) | (key[1:] != key[:-1]))[: len(sig)]
        sig, key = sig[new], key[new]
        if not len(sig):
            continue
        both = sig[1:] == sig[:-1]
        many = np.append(known, both) | np.append(both, False)
        yield pa.RecordBatch.from_arrays([pa.array(sig[:-1][many[:-1]]), pa.array(key[:-1][many[:-1]])], names=["signature", "set_key"])
        last, known = (sig[-1:], key[-1:]), bool(many[-1])
    if known:
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in last], names=["signature", "set_key"])


def may_link(percent: int) -> Column:
    """Whether sets a and b can be similar enough, by their sizes and parities."""
    differ = reduce(Column.__add__, [F.bit_count(F.col("pa")[i].bitwiseXOR(F.col("pb")[i])) for i in range(WORDS)])
    return differ * (100 + percent) <= (100 - percent) * (F.col("na") + F.col("nb"))


def _side(classes: DataFrame, k: str) -> DataFrame:
    """Size and parity of every set as one side, a or b, of a pair."""
    return classes.select(F.col("set_key").alias(k), F.col("n").alias(f"n{k}"), F.col("p").alias(f"p{k}"))


def pairs_apart(placed: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of sets that share a signature, may be similar enough and have different roots.

    Rows of a signature that more than ``CROWD`` sets have carry the lowest such signatures of
    their set. A pair is left out where both sides have a lower one in common, as it is found
    there. Few pairs therefore come more than once, however many signatures they share.
    """
    sizes = placed.groupBy("signature", "root").agg(F.count("*").alias("n"))
    mixed = sizes.groupBy("signature").agg(
        F.count("*").alias("roots"), F.max_by("root", F.struct("n", "root")).alias("largest"), (F.sum("n") > CROWD).alias("crowded")).filter("roots > 1")
    apart = placed.join(mixed, "signature").select("signature", "set_key", "root", "largest", "crowded")
    lowest = apart.filter("crowded").groupBy("set_key").agg(F.slice(F.array_sort(F.collect_list("signature")), 1, LOWEST).alias("lowest"))

    def side(rows: DataFrame, k: str) -> DataFrame:
        known = _side(classes, k).join(lowest.select(F.col("set_key").alias(k), F.col("lowest").alias(f"l{k}")), k, "left")
        return rows.withColumnRenamed("set_key", k).join(known, k).withColumn(f"l{k}", F.when(F.col("crowded"), F.col(f"l{k}"))).drop("crowded")

    few = side(apart.filter("root != largest").select("signature", "set_key", F.col("root").alias("ra"), "crowded"), "a")
    found_before = F.coalesce(F.array_min(F.array_intersect("la", "lb")) < F.col("signature"), F.lit(False))
    return few.join(side(apart, "b"), "signature").filter(
        F.expr("ra != root and (root = largest or a < b)") & may_link(percent) & ~found_before).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of set keys whose Jaccard similarity is high enough."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist()):
                x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
                common = int(np.count_nonzero(y[np.minimum(np.searchsorted(y, x), len(y) - 1)] == x))
                keep.append(100 * common >= percent * (len(x) + len(y) - common))
            keep = pa.array(keep, pa.bool_())
            yield pa.RecordBatch.from_arrays([batch.column(i).filter(keep) for i in range(2)], names=["a", "b"])

    a, b = (sets.toDF(k, f"h{k}") for k in "ab")
    return stage(pairs.join(a, "a").join(b, "b").select("a", "b", "ha", "hb").mapInArrow(compare, "a long, b long"), "ngram-links")


def similar_ngram_groups(docs: DataFrame, percent: int = 85, width: int = 4) -> DataFrame:
    """Every document's doc_id, n_shingles and component_id.

    Documents link when the Jaccard similarity of their sets of ``width``-word n-grams is at
    least ``percent`` percent; component_id is the smallest doc_id reachable by links. Words are
    runs without white space; A-Z count as a-z.

    A text with fewer words has one n-gram of them all. A null text, or one without words, has
    none and links with nothing. Null ids are never the smallest while a linked document has one.
    Repeated rows are documents of their own. Only doc_id and text are read; an empty table gives an empty result.
    """
    ship_package(docs.sparkSession)
    texts = docs.select("doc_id", F.unhex(F.md5(F.coalesce("text", F.lit("")))).alias("text_key"), "text")
    described = describe(texts, width, percent)
    # The signatures are many and mostly unique: one sorted exchange finds those that sets share.
    buckets = stage(described.select(F.explode("signatures").alias("signature"), "set_key").repartition("signature")
                    .sortWithinPartitions("signature", "set_key").mapInArrow(shared, "signature long, set_key long"), "ngram-buckets")
    pull = buckets.groupBy("set_key").agg(F.count("*").alias("pull"))
    own = F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "text_key")).alias("own")
    classes = stage(described.join(pull, "set_key").groupBy("set_key", "pull").agg(
        own, F.first("n_shingles").alias("n"), F.first("parity").alias("p")), "ngram-classes")

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, sizes, _, hashes in ngram_sets(batch.column(1), width):
                ends = np.cumsum(sizes)
                packed = pa.array([hashes[e - n : e].tobytes() for e, n in zip(ends, sizes)], pa.binary())
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(sizes)), packed], names=["set_key", "hashes"])

    wanted = classes.select("set_key", "own.text_key", F.col("own.doc_id").alias("_id"))
    chosen = texts.join(wanted, "text_key").filter(F.col("doc_id").eqNullSafe(F.col("_id"))).select("set_key", "text")
    sets = stage(chosen.mapInArrow(hashed, "set_key long, hashes binary"), "ngram-hashes").dropDuplicates(["set_key"])

    ranked = buckets.join(classes.select("set_key", "pull"), "set_key")
    leads = ranked.groupBy("signature").agg(F.max(F.struct("pull", "set_key")).alias("lead"))
    best = buckets.join(leads, "signature").filter("set_key != lead.set_key").groupBy("set_key").agg(F.max("lead").alias("lead"))
    stars = best.select(F.col("set_key").alias("a"), F.col("lead.set_key").alias("b")).join(_side(classes, "a"), "a").join(_side(classes, "b"), "b")
    links = _verified(stars.filter(may_link(percent)).select("a", "b"), sets, percent)

    roots = connected_components(links).withColumnRenamed("key", "set_key")
    placed = stage(buckets.join(roots, "set_key", "left").withColumn("root", F.coalesce("root", "set_key")), "ngram-placed")
    links = links.union(_verified(pairs_apart(placed, classes, percent).distinct(), sets, percent))

    roots = connected_components(links).withColumnRenamed("key", "set_key")
    members = described.select("doc_id", "n_shingles", "set_key").join(roots, "set_key", "left")
    members = stage(members.select("doc_id", "n_shingles", F.coalesce("root", "set_key").alias("root")), "ngram-members")
    firsts = members.filter("n_shingles > 0").groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return members.join(firsts, "root", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))

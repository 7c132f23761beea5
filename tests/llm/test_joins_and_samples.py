"""N-gram joins, the prefix trie and importance sampling against brute-force versions."""

from __future__ import annotations

import collections
import hashlib
import itertools
import math
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest

from rxtide.llm.importance import sample_towards
from rxtide.llm.near_dedup import (
    COUNTERS, STEP, idf_levels, may_link, near_duplicate_groups, shingle_levels, sketches, text_shingles, weighted_jaccard,
)
from rxtide.llm.ngram_join import WORDS, pairs_apart, shared, similar_ngram_groups
from rxtide.llm.prefix_trie import SpillingQueue, prefix_trie, subtree_totals

DOCS = "doc_id long, text string, n_shingles string, `rank` int, row long"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def prose(rng: random.Random, n: int) -> list[str]:
    """Made-up words."""
    return ["".join(rng.choice("abcdé") for _ in range(5)) for _ in range(n)]


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: edited copies, short, empty, repeated and long ones; null and repeated ids."""
    rng = random.Random(4)
    out = [(1, None), (2, ""), (3, " \n\t"), (None, "one two"), (5, "One  two"), (5, "one\ntwo"), (6, "one two three four five")]
    for group in range(12):
        text = prose(rng, rng.choice([6, 15, 40, 150, 700]))
        for copy in range(12):
            edited = list(text)
            for _ in range(rng.randrange(0, 1 + len(text) // 20)):
                edited[rng.randrange(len(edited))] = rng.choice("xyz")
            out.append((100 * (group + 1) - copy, rng.choice(" \n").join(edited)))
    return out + [(7000, " ".join(prose(rng, 30_000))), (7001, "Z" * 100_000)]


def frame(spark, rows):
    """Documents with extra columns whose names clash with results."""
    return spark.createDataFrame([(*r, "x", 1, 1) for r in rows], DOCS)


@pytest.mark.parametrize("percent", [85, 60])
def test_similar_groups_match_all_pairs(spark, rows, percent):
    sets = []
    for _, text in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
        sets.append({tuple(w[i : i + 4]) for i in range(max(1, len(w) - 3))} if w else set())
    group = list(range(len(rows)))
    for i, j in itertools.combinations(range(len(rows)), 2):
        if sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
            group = [group[i] if g == group[j] else g for g in group]
    first = collections.defaultdict(list)
    for (doc_id, _), g in zip(rows, group):
        first[g] += [] if doc_id is None else [doc_id]
    want = [(doc_id, len(s), min(first[g]) if s else doc_id) for (doc_id, _), s, g in zip(rows, sets, group)]
    got = similar_ngram_groups(frame(spark, rows), percent).collect()
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)
    assert similar_ngram_groups(frame(spark, rows[:0] or rows).limit(0)).count() == 0


def test_pairs_that_share_many_signatures_are_found_once(spark):
    """Made-up sets: 40 share 50 signatures, and 3 share 5 that are less common."""
    crowd = [(s, k, k) for s in range(50) for k in range(40)]
    placed = spark.createDataFrame(crowd + [(s, k, k) for s in range(-5, 0) for k in (0, 50, 51)], "signature long, set_key long, root long")
    classes = spark.createDataFrame([(k, 100, [0] * WORDS) for k in range(52)], "set_key long, n long, p array<long>")
    found = [tuple(r) for r in pairs_apart(placed, classes, 85).collect()]
    assert set(found) == {*itertools.combinations(range(40), 2), (0, 50), (0, 51), (50, 51)}
    assert len(found) == 40 * 39 // 2 + 3 * 5


def test_shared_signatures_are_found_across_batches():
    sets = [(1, 5), (1, 5), (2, 1), (2, 2), (2, 2), (2, 9), (3, 4), (4, 4), (4, 6)]
    for size in range(1, 10):
        batches = [pa.RecordBatch.from_pydict({"s": [s for s, _ in part], "k": [k for _, k in part]})
                   for part in itertools.batched(sets, size)]
        got = [(r["signature"], r["set_key"]) for b in shared(iter(batches)) for r in b.to_pylist()]
        assert got == [(2, 1), (2, 2), (2, 9), (4, 4), (4, 6)]


def test_sample_matches_counting(spark, rows):
    def features(text):
        w = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
        return [zlib.crc32(x.encode()) % 500 for x in w + [f"{a} {b}" for a, b in itertools.pairwise(w)]]

    target = [rows[30][1], None, "abcab é"]
    found = [(doc_id, features(text)) for doc_id, text in rows]
    corpus, aim = (collections.Counter(itertools.chain.from_iterable(x)) for x in ([f for _, f in found], map(features, target)))
    gain = [math.floor(1000 * math.log((aim[b] + 1) * (corpus.total() + 500) / ((corpus[b] + 1) * (aim.total() + 500)))) for b in range(500)]
    want = []
    for i, (doc_id, f) in enumerate(found):
        h = int(hashlib.sha256(f"7:{'null' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in f) // len(f) if f else 0
        want.append((doc_id, len(f), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))))
    able = sorted((w for w in want if w[1] >= 39), key=lambda w: (-w[3], w[0]))
    ranks = {w: i + 1 for i, w in enumerate(able[: len(able) * 25 // 100])}
    texts = spark.createDataFrame([(t,) for t in target], "text string")
    got = sample_towards(frame(spark, rows), texts, buckets=500).collect()
    assert sorted(map(tuple, got), key=str) == sorted([(*w, ranks.get(w)) for w in want], key=str)
    assert sample_towards(frame(spark, rows).limit(0), texts.limit(0)).count() == 0


@pytest.mark.parametrize("members", [2, 1000])
def test_trie_matches_plain_grouping(spark, members):
    """Made-up conversations with shared beginnings, nulls, ties, a turnless and a long one."""
    rng = random.Random(8)
    turns = [(c, t, rng.choice(["user", None]), rng.choice(["", "é", "b" * 9]), "x") for c in range(60) for t in range(rng.randrange(1, 7))]
    turns += [(3, None, "user", None, "x"), (3, None, "user", None, "x"), (None, 1, "user", "lost", "x")] + [(99, t, "user", "on", "x") for t in range(3000)]
    told = collections.defaultdict(list, {500: []})
    for c, t, role, text, _ in turns:
        if c is not None:
            told[c].append((t is not None, t or 0, role or "", text or ""))
    told = {c: tuple(r[2:] for r in sorted(rows)) for c, rows in told.items()}
    nodes = collections.defaultdict(list)
    for c, path in told.items():
        for depth in range(len(path) + 1):
            nodes[path[:depth]].append(c)
    below = collections.defaultdict(list)
    totals, want = {}, []
    for path in sorted(nodes, key=len, reverse=True):
        convs = nodes[path]
        own = (len(convs) - 1) * len(path[-1][1].encode()) if path else 0
        totals[path] = (sum(t[0] for t in below[path]) or 1, own + sum(t[1] for t in below[path]))
        if path:
            below[path[:-1]].append(totals[path])
        ends = ",".join(str(c) for c in sorted(convs) if len(told[c]) == len(path))
        want.append((min(convs), len(path), min(nodes[path[:-1]]) if path else None, len(convs), len(below[path]),
                     *totals[path], hashlib.sha256(ends.encode()).hexdigest()))
    table = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string, depth string")
    ids = spark.createDataFrame([(500,), (3,)], "conv_id int")
    assert sorted(map(tuple, prefix_trie(table, ids, members).collect()), key=str) == sorted(want, key=str)
    assert prefix_trie(table.limit(0)).count() == 0


def test_queue_hands_over_in_order_when_it_spills():
    rng, queue, held = random.Random(2), SpillingQueue(limit=8), []
    for _ in range(500):
        if held and rng.random() < 0.4:
            assert queue.peek() == min(held)
            held.remove(queue.pop())
        else:
            held.append((rng.randrange(50), rng.random()))
            queue.push(held[-1])
    assert [queue.pop() for _ in held] == sorted(held) and queue.peek() is None


def test_totals_do_not_depend_on_memory():
    """A made-up shard: one top with 40 nodes below it, each with one reply."""
    rows = [(b"t", 2, b"c%02d" % i, b"p%02d" % i, 0, 0, 1) for i in range(40)] + [(b"t", 1, b"p%02d" % i, b"t", 0, 0, 1) for i in range(40)] + [(b"t", 0, b"t", None, 0, 0, 0)]
    batch = pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names=["shard", "depth", "node", "parent", "n_children", "n_leaves", "saved"])
    for limit in (3, 1000):
        (out,) = subtree_totals(iter([batch]), limit)
        assert out.to_pylist()[-1] == {"shard": b"t", "depth": 0, "node": b"t", "parent": None, "n_children": 40, "n_leaves": 40, "saved": 80}


def test_near_duplicates_against_all_pairs(spark, rows):
    """At least nine in ten pairs that are alike by plain comparison share a group; clearly different ones don't."""
    sets = {}
    for doc_id, text in rows:
        w = (text or "").lower().split()
        if doc_id and len(w) >= 10:
            sets[doc_id] = {tuple(w[i : i + 5]) for i in range(len(w) - 4)}
    group = {r["doc_id"]: r["group_id"] for r in near_duplicate_groups(frame(spark, rows)).collect()}
    pairs = [(a, b, len(sets[a] & sets[b]) / len(sets[a] | sets[b])) for a, b in itertools.combinations(sets, 2)]
    alike = [group[a] == group[b] for a, b, j in pairs if j >= 0.8]
    assert len(alike) > 100 and sum(alike) >= 0.9 * len(alike)
    assert not any(group[a] == group[b] for a, b, j in pairs if j < 0.1)


def test_sketches_never_rule_out_similar_texts(spark):
    """The bound on made-up edited texts, against their exact weighted similarity."""
    rng, base = random.Random(6), prose(random.Random(6), 120)
    texts = [" ".join(rng.choice("xyz") if rng.random() < edits / 500 else w for w in base) for edits in range(20) for _ in range(3)]
    idf = idf_levels(np.random.default_rng(1).integers(0, 9, COUNTERS), 9)
    ((_, n, text, hashes, count),) = text_shingles(pa.array(texts))
    levels, bits = shingle_levels(idf, hashes, count), sketches(idf, n, text, hashes)
    order = np.lexsort((hashes, text))
    sets = [(hashes[own], levels[own]) for own in (order[text[order] == i] for i in range(n))]
    weights = [float(np.exp(w * STEP).sum()) for _, w in sets]
    made = [(i, j, weighted_jaccard(sets[i], sets[j]), bits[i].tolist(), bits[j].tolist(), weights[i], weights[j]) for i, j in itertools.combinations(range(n), 2)]
    table = spark.createDataFrame(made, "i int, j int, s double, sketch_a array<long>, sketch array<long>, weight_a double, weight double")
    near, far = table.filter("s >= 0.8"), table.filter("s < 0.7")
    assert near.count() > 50 and near.filter(~may_link(0.8)).count() == 0
    assert far.count() > 50 and far.filter(may_link(0.8)).count() == 0

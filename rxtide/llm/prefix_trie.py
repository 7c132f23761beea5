"""The prefix trie of conversations, with totals of every subtree.

Conversations that begin with the same turns share that beginning when it is
stored or computed once. Every distinct beginning is a node of a trie.

Totals pass from the leaves to the root by time-forward processing: nodes are
sorted by depth, deepest first, and each sends its subtree's totals to its parent
through a priority queue, which hands them over when the parent's turn comes. The
queue spills to disk, so memory does not depend on the trie.

The trie is cut into shards that tasks process side by side. A shard holds the
nodes below one with at most ``members`` conversations; its top then stands for it
in the next step, whose shards may hold ``members`` times as many, until the root is
reached. Every step thus gathers few nodes per shard, however unequal the branches.
"""

from __future__ import annotations

import hashlib
import heapq
import pickle
import tempfile
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rxtide.llm.tables import stage
from rxtide.session import ship_package

ROOT = b""


class SpillingQueue:
    """A priority queue of tuples that keeps at most ``limit`` of them in memory.

    When it is full, the later half goes to a sorted temporary file of the task,
    which vanishes with the queue; the files are read back entry by entry.
    """

    def __init__(self, limit: int = 200_000):
        self.limit, self.heap, self.runs = limit, [], []

    def push(self, item: tuple) -> None:
        heapq.heappush(self.heap, item)
        if len(self.heap) > self.limit:
            self.heap.sort()
            half = len(self.heap) // 2
            file = tempfile.TemporaryFile()
            for later in self.heap[half:]:
                pickle.dump(later, file)
            file.seek(0)
            del self.heap[half:]
            self._advance(file)

    def _advance(self, file) -> None:
        try:
            heapq.heappush(self.runs, (pickle.load(file), id(file), file))
        except EOFError:
            file.close()

    def peek(self) -> tuple | None:
        """The smallest tuple, or None."""
        if self.runs and (not self.heap or self.runs[0][0] < self.heap[0]):
            return self.runs[0][0]
        return self.heap[0] if self.heap else None

    def pop(self) -> tuple:
        if self.runs and (not self.heap or self.runs[0][0] < self.heap[0]):
            item, _, file = heapq.heappop(self.runs)
            self._advance(file)
            return item
        return heapq.heappop(self.heap)


def subtree_totals(batches: Iterator[pa.RecordBatch], limit: int = 200_000) -> Iterator[pa.RecordBatch]:
    """Add up subtrees of nodes that come shard by shard, deepest first.

    Columns: shard, depth, node, parent, n_children, n_leaves, saved. The latter
    three hold what is known of a node before its children within the shard report.
    """
    queue, held = SpillingQueue(limit), None
    for batch in batches:
        rows = [batch.column(i).to_pylist() for i in range(batch.num_columns)]
        totals = []
        for shard, depth, node, parent, children, leaves, saved in zip(*rows):
            if shard != held:  # what is left is for parents outside the shard
                queue, held = SpillingQueue(limit), shard
            while (ahead := queue.peek()) and ahead[:2] == (-depth, node):
                children, leaves, saved = children + 1, leaves + ahead[2], saved + ahead[3]
                queue.pop()
            leaves = leaves or 1
            queue.push((1 - depth, parent, leaves, saved, node))
            totals.append((children, leaves, saved))
        made = [pa.array(x, pa.int64()) for x in zip(*totals)] if totals else [pa.array([], pa.int64())] * 3
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), batch.column(2), batch.column(3), *made],
                                         names=["shard", "depth", "node", "parent", "n_children", "n_leaves", "saved"])


def _paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Name every beginning of a conversation by a running digest of its turns, which come in order."""
    held, digest, depth, node = None, None, 0, ROOT
    for batch in batches:
        out = []
        for conv, role, text in zip(*(batch.column(i).to_pylist() for i in range(3))):
            if digest is None or conv != held:
                held, digest, depth, node = conv, hashlib.blake2b(digest_size=16), 0, ROOT
            role, text = role.encode(), text.encode()
            digest.update(b"%d:%d:" % (len(role), len(text)) + role + text)
            parent, node, depth = node, digest.digest(), depth + 1
            out.append((conv, depth, node, parent, len(text)))
        conv, depths, nodes, parents, sizes = zip(*out) if out else ((),) * 5
        yield pa.RecordBatch.from_arrays(
            [pa.array(conv, pa.int64()), pa.array(depths, pa.int64()), pa.array(nodes, pa.binary()),
             pa.array(parents, pa.binary()), pa.array(sizes, pa.int64())], names=["conv_id", "depth", "node", "parent", "size"])


def _listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the comma-joined ids of every node, whose lists come in pieces, in order."""
    held, digest = None, None

    def row() -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"node": pa.array([held], pa.binary()), "ends_sha256": pa.array([digest.hexdigest()])})

    for batch in batches:
        for node, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if digest is not None and node == held:
                digest.update(b",")
            else:
                if digest is not None:
                    yield row()
                held, digest = node, hashlib.sha256()
            digest.update(ids.encode())
    if digest is not None:
        yield row()


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, members: int = 1000) -> DataFrame:
    """One row per distinct beginning of a conversation, from the empty one on.

    ``turns`` has conv_id (an integer), turn, role and text. ``conversations`` may name, by
    conv_id, conversations that have no turns. Columns:

    - conv_id: the smallest conversation that begins so; depth: the number of turns;
      parent_conv_id: the conv_id of the beginning one turn shorter, null for the root;
    - n_convs: conversations that begin so; n_children: different next turns;
    - n_leaves: beginnings within the subtree that nobody continues;
    - saved_bytes: UTF-8 bytes of text in the subtree that need not be stored again;
    - ends_sha256: digest of the conversations that end here, ids in order.

    Turns are ordered by turn (nulls first), then role and text. A null role or text is
    empty. Repeated rows are repeated turns. Rows without conv_id belong to no conversation
    and are left out. Other columns are ignored. Without any conversation the result is empty.
    """
    ship_package(turns.sparkSession)
    rows = turns.filter("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"), "turn")
    rows = rows.repartition("conv_id").sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "text")
    paths = stage(rows.select("conv_id", "role", "text").mapInArrow(
        _paths, "conv_id long, depth long, node binary, parent binary, size long"), "trie-paths")

    known = paths.select("conv_id")
    if conversations is not None:
        known = known.union(conversations.filter("conv_id is not null").select(F.col("conv_id").cast("long")))
    tops = known.distinct().select("conv_id", F.lit(0).cast("long").alias("depth"), F.lit(ROOT).alias("node"),
                                   F.lit(None).cast("binary").alias("parent"), F.lit(0).cast("long").alias("size"))
    steps = paths.union(tops)
    nodes = steps.groupBy("node").agg(F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), F.first("parent").alias("parent"),
                                      F.first("size").alias("size"), F.count("*").alias("n_convs"))
    nodes = stage(nodes, "trie-nodes")
    totals = _totals(steps, nodes, members)

    last = steps.groupBy("conv_id").agg(F.max_by("node", "depth").alias("node"))
    pieces = last.groupBy("node", F.shiftright("conv_id", 16).alias("piece")).agg(F.array_sort(F.collect_list("conv_id")).alias("ids"))
    ends = (pieces.repartition("node").sortWithinPartitions("node", "piece")
            .select("node", F.array_join(F.col("ids").cast("array<string>"), ",").alias("ids"))
            .mapInArrow(_listed, "node binary, ends_sha256 string"))
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (nodes.join(totals, "node").join(ends, "node", "left").join(parents, "parent", "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", F.col("saved").alias("saved_bytes"),
                    F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))


def _totals(steps: DataFrame, nodes: DataFrame, members: int) -> DataFrame:
    """node, n_children, n_leaves and saved of every node, in as many steps as the root's size needs."""
    path = Window.partitionBy("conv_id").orderBy("depth")
    sized = stage(steps.select("conv_id", "depth", "node").join(nodes.select("node", "n_convs", F.col("conv_id").alias("first")), "node"), "trie-sized")
    n_all = sized.agg(F.max("n_convs")).first()[0] or 0
    done, carried, low, high = None, None, 0, members
    while low < n_all:
        # The highest beginning on a conversation's path that is still small enough is its shard.
        inside = sized.filter(F.col("n_convs") <= high)
        shards = (inside.withColumn("shard", F.first("node").over(path)).filter(f"conv_id = first and n_convs > {low}")
                  .select("node", "shard"))
        zero = F.lit(0).cast("long")
        own = nodes.join(shards, "node").select("node", "shard", "depth", "parent", ((F.col("n_convs") - 1) * F.col("size")).alias("saved"))
        if carried is None:
            own = own.select("shard", "depth", "node", "parent", zero.alias("n_children"), zero.alias("n_leaves"), "saved")
        else:
            below = carried.groupBy(F.col("parent").alias("node")).agg(
                F.count("*").alias("n_children"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved").alias("more"))
            own = own.join(below, "node", "left").select(
                "shard", "depth", "node", "parent", F.coalesce("n_children", zero).alias("n_children"),
                F.coalesce("n_leaves", zero).alias("n_leaves"), (F.col("saved") + F.coalesce("more", zero)).alias("saved"))
        summed = stage(own.repartition("shard").sortWithinPartitions("shard", F.desc("depth"), "node")
                       .mapInArrow(subtree_totals, own.schema), "trie-totals")
        tops = summed.filter("node = shard")
        carried = tops if carried is None else carried.union(tops)
        done = summed if done is None else done.union(summed)
        low, high = high, high * members
    if done is None:
        return nodes.select("node", *[F.lit(0).cast("long").alias(c) for c in ("n_children", "n_leaves", "saved")])
    return done.select("node", "n_children", "n_leaves", "saved")

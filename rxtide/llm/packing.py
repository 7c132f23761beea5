"""Packing of tokenized documents into training sequences of fixed length.

Documents wait in one queue per source. Deficit round-robin fills every window:
each source is granted its target share of the window's tokens and served for its
credit. A document is cut when the credit is spent and goes on in the next window;
fractions, and what a source got too much or too little, carry over. Only the last
window of a stretch has padding.

The stream is built in stretches of bounded length by independent tasks. A
document belongs to the stretch in which its queue's tokens before it, divided by
the source's share, fall. Queues start at a place of their own and wrap around, so
that the first documents of many small sources don't meet in one stretch. Each source
enters a stretch with the credit that the stretches before have left it, which follows
from the same numbers.
"""

from __future__ import annotations

import json
import os
from collections import deque
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rxtide.llm.tables import stage
from rxtide.session import ship_package

#: Rows of the table of queue lengths up to which every executor gets a copy of it.
MOST_BROADCAST = 500_000
PIECES = ("start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")


class TextEncoder:
    """Token ids of whole texts by a byte-level BPE tokenizer that is stored as a tokenizers JSON file.

    The file's vocabulary lists tokens in the order of their merges, which is what
    tiktoken needs to give the same ids, several times as fast.
    """

    # How byte-level tokenizers split a text before they merge bytes.
    PATTERN = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"

    def __init__(self, path: str):
        import tiktoken

        with open(path, encoding="utf-8") as file:
            stored = json.load(file)
        special = {t["content"]: t["id"] for t in stored["added_tokens"]}
        # Vocabularies write each byte as one printable character.
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [b for b in range(256) if b not in printable]
        byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(hidden)}
        ranks = {bytes(byte[c] for c in token): i for token, i in stored["model"]["vocab"].items() if token not in special}
        self.encoding = tiktoken.Encoding(os.path.basename(path), pat_str=self.PATTERN, mergeable_ranks=ranks, special_tokens=special)
        self.kind = "<u2" if self.encoding.n_vocab <= 1 << 16 else "<u4"

    def encode(self, text: str) -> bytes:
        """The ids of a text as little-endian numbers of type ``kind``."""
        return self.encoding.encode_to_numpy(text, allowed_special="all").astype(self.kind).tobytes()


def tokenize(docs: DataFrame, tokenizer_path: str, end_id: int = 0) -> DataFrame:
    """``docs`` without its text, with ``ids`` (little-endian, 2 or 4 bytes each), their number
    ``n``, and its place in its source's queue.

    ``part`` is the task that read the row and ``before`` the number of tokens of
    the same source that this task read earlier.
    """
    text_at, source_at = docs.columns.index("text"), docs.columns.index("source")
    names = [*docs.columns, "ids", "n", "part", "before"]
    names.remove("text")
    # A worker loads a broadcast value once, so the tasks it runs one after the other share the vocabulary.
    kept = docs.sparkSession.sparkContext.broadcast([])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not kept.value:
            kept.value.append(TextEncoder(tokenizer_path))
        encoder = kept.value[0]
        end = np.array([end_id], dtype=encoder.kind).tobytes()
        part, queued = TaskContext.get().partitionId(), {}
        for whole in batches:
            for k in range(0, whole.num_rows, 256):
                batch = whole.slice(k, 256)
                ids = [encoder.encode(t or "") + end for t in batch.column(text_at).to_pylist()]
                before = []
                for source, own in zip(batch.column(source_at).to_pylist(), ids):
                    before.append(queued.get(source, 0))
                    queued[source] = before[-1] + len(own) // len(end)
                columns = [c for i, c in enumerate(batch.columns) if i != text_at]
                columns += [pa.array(ids, pa.binary()), pa.array([len(x) // len(end) for x in ids], pa.int64()),
                            pa.array([part] * len(ids), pa.int32()), pa.array(before, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, names=names)

    ship_package(docs.sparkSession)
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name != "text")
    return docs.mapInArrow(run, f"{fields}, ids binary, n long, part int, before long")


def serve(queues: dict, shares: dict, credit: dict, length: int) -> Iterator[tuple]:
    """Fill windows from all queues by deficit round-robin; yields (item, start, size, sequence, offset).

    Queues hold (item, size). Once every source has spent its credit, what is left of a
    window goes to those that are owed most, on account.
    """
    served = dict.fromkeys(queues, 0)
    waiting, sequence = list(queues), 0
    while waiting:
        offset = 0
        # Credits add up to one window, also when queues have ended or all began in debt.
        grant = (length - sum(credit[s] for s in waiting)) / sum(shares[s] for s in waiting)
        for source in waiting:
            credit[source] += shares[source] * grant
        for on_account in (False, True):
            for source in sorted(waiting, key=credit.get, reverse=True):
                queue = queues[source]
                while queue and offset < length and (on_account or credit[source] >= 1):
                    item, size = queue[0]
                    start = served[source]
                    taken = min(size - start, length - offset)
                    if not on_account:
                        taken = min(taken, int(credit[source]))
                    yield item, start, taken, sequence, offset
                    offset, credit[source] = offset + taken, credit[source] - taken
                    served[source] = start + taken
                    if served[source] == size:
                        queue.popleft()
                        served[source] = 0
        sequence += 1
        waiting = [s for s in waiting if queues[s]]


def pack_documents(docs: DataFrame, tokenizer_path: str, length: int = 1024, shares: dict | None = None,
                   stretch: int = 1 << 20) -> DataFrame:
    """One row per piece of a document: doc_id, source, start, length, ids, doc_tokens, sequence_id, offset.

    ``shares`` gives each source's target share of the tokens; without it the
    sources keep the shares they have in ``docs``. Sources that it lacks share
    the rest by their tokens. ``ids`` holds unsigned little-endian 32-bit ids.

    A null text counts as empty and a null source as a source of its own. Every
    row is packed by itself, also where rows repeat, and only doc_id, source and
    text are read. An empty table gives an empty result.
    """
    tokens = stage(tokenize(docs.select("doc_id", "source", "text"), tokenizer_path), "tokens")
    parts = tokens.groupBy("source", "part").agg(F.sum("n").alias("own"))
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    everywhere = Window.partitionBy("source")
    parts = parts.select(F.col("source").alias("_source"), F.col("part").alias("_part"),
                         "own", F.coalesce(F.sum("own").over(earlier), F.lit(0)).alias("earlier"),
                         F.sum("own").over(everywhere).alias("in_source"))
    parts = stage(parts, "token-parts")
    n_parts, total = parts.agg(F.count("*"), F.sum("own")).first()
    total = total or 1
    wanted = {k: v for k, v in (shares or {}).items() if v > 0}
    share = F.col("in_source") / F.lit(float(total))
    if wanted:
        named = F.create_map(*[F.lit(x) for kv in wanted.items() for x in kv])
        share = F.coalesce(F.try_element_at(named, F.col("source")), share * max(1e-6, 1 - sum(wanted.values())))
    if n_parts <= MOST_BROADCAST:
        parts = F.broadcast(parts)
    placed = tokens.join(parts, F.col("source").eqNullSafe(F.col("_source")) & (F.col("part") == F.col("_part")))
    # Where a queue starts depends on its source alone.
    turn = F.floor(F.pmod(F.xxhash64("source"), F.lit(1 << 20)) / float(1 << 20) * F.col("in_source"))
    placed = (placed.withColumns({"share": share, "before": F.pmod(F.col("before") + F.col("earlier") + turn, F.col("in_source"))})
              .withColumn("stretch", F.floor(F.col("before") / F.col("share") / stretch))
              .select("doc_id", "source", "ids", "n", "share", "before", "stretch"))

    def fill(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("before", kind="stable").reset_index(drop=True)
        number = int(rows["stretch"].iloc[0])
        source = rows["source"].where(rows["source"].notna(), None)
        queues, own, credit = {}, {}, {}
        for i, (s, n, w, b) in enumerate(zip(source, rows["n"], rows["share"], rows["before"])):
            if s not in queues:
                queues[s], own[s], credit[s] = deque(), w, w * number * stretch - b
            queues[s].append((i, n))
        pieces = np.array(list(serve(queues, own, credit, length)), dtype=np.int64)
        item, start, size, sequence, offset = pieces.T
        ids = [np.frombuffer(x, dtype=f"<u{len(x) // n}").astype("<u4").tobytes() for x, n in zip(rows["ids"], rows["n"])]
        return pd.DataFrame({
            "doc_id": rows["doc_id"].to_numpy()[item], "source": source.to_numpy()[item], "start": start, "length": size,
            "ids": [ids[i][4 * a : 4 * (a + n)] for i, a, n in zip(item, start, size)],
            "doc_tokens": rows["n"].to_numpy()[item], "sequence_id": (number << 32) + sequence, "offset": offset})

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return placed.groupBy("stretch").applyInPandas(fill, f"doc_id {id_type}, source string, {PIECES}")

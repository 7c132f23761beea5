"""Language identification with character language models.

One interpolated Kneser-Ney model per language, over runs of up to four
characters. A run's log probability is a sum: that of its last symbol, and for
every longer ending of the run what its context and the ending itself add, if the
language has them. Spark estimates these terms from all counted runs. They are
kept in blocks of bounded size, sorted by hash, and a text is scored against one
block after the other, so neither the number of languages nor that of their runs
is limited by memory.

A text's language is the one whose model needs the fewest bits per character; a
text that needs many more than texts of that language usually do is marked as not
accepted.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxtide.llm.tables import stage
from rxtide.llm.textbytes import CHUNK_BYTES, chunks
from rxtide.session import ship_package

ORDER = 4
DISCOUNT = 0.75
SPACE = 32
SPREAD = np.uint64(0x9E3779B97F4A7C15)
BLOCK = 1 << 22
# One mask per length of run, for runs and for contexts, so that all can share an array.
SALTS = np.random.default_rng(13).integers(0, 1 << 64, (2, ORDER + 1), dtype=np.uint64)


def letter_table() -> np.ndarray:
    """The 16-bit symbol of every code point: itself for letters, else a space.

    Letters beyond 16 bits share one symbol.
    """
    points = np.arange(0x110000)
    letters = np.fromiter((chr(p).isalpha() for p in points), dtype=bool, count=len(points))
    return np.where(letters, np.minimum(points, 0xFFFF), SPACE).astype(np.uint64)


def runs(column: pa.Array, table: np.ndarray, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Packed runs of four symbols that end at each symbol, with their text numbers.

    Characters that aren't letters count as one space between words; texts begin
    after spaces. Yields the first text, the number of texts, text numbers, runs.
    """
    for first, offsets, data in chunks(column, limit):
        n = len(offsets) - 1
        starts = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[offsets]
        points = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le", "replace"), dtype=np.uint32)
        symbols = table[points]
        text = np.repeat(np.arange(n), np.diff(starts))
        solid = symbols != SPACE
        keep = solid.copy()
        keep[1:] |= solid[:-1] & (text[1:] == text[:-1])
        symbols, text = symbols[keep], text[keep]
        packed = symbols.copy()
        for k in range(1, ORDER):
            previous = np.full(len(symbols), SPACE, dtype=np.uint64)
            previous[k:] = np.where(text[k:] == text[: len(text) - k], symbols[: len(symbols) - k], SPACE)
            packed |= previous << np.uint64(16 * k)
        yield first, n, text, packed


def count_runs(docs: DataFrame) -> DataFrame:
    """How often each run of four symbols occurs per language (lang, run, n), over all rows."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, totals = letter_table(), {}
        for batch in batches:
            langs, codes = np.unique(np.array(batch.column(0).to_pylist(), dtype=object), return_inverse=True)
            for first, _, text, packed in runs(batch.column(1), table):
                own = codes[first + text]
                for k in np.unique(own):
                    totals.setdefault(langs[k], []).append(np.unique(packed[own == k], return_counts=True))
                    if len(totals[langs[k]]) >= 16:
                        totals[langs[k]] = [_merge(totals[langs[k]])]
        for lang, found in totals.items():
            run, n = _merge(found)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(run), pa.string()), pa.array(run.view(np.int64)),
                                              pa.array(n, pa.int64())], names=["lang", "run", "n"])

    ship_package(docs.sparkSession)
    found = docs.select("lang", F.lower("text").alias("text")).mapInArrow(count, "lang string, run long, n long")
    return found.groupBy("lang", "run").agg(F.sum("n").alias("n"))


def _merge(found: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    run, back = np.unique(np.concatenate([r for r, _ in found]), return_inverse=True)
    return run, np.bincount(back, weights=np.concatenate([n for _, n in found])).astype(np.int64)


def estimate(counts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Kneser-Ney estimates from the counts of runs of four symbols.

    Returns single symbols (lang, run, p, rest), where ``rest`` is the probability
    of a symbol that the language lacks, and the terms of longer runs (lang,
    context, length, run, log).
    """
    tables = [counts]
    for length in range(ORDER - 1, 0, -1):
        ending = F.col("run").bitwiseAND((1 << 16 * length) - 1).alias("run")
        tables.insert(0, stage(tables[0].groupBy("lang", ending).agg(F.count("*").alias("n")), "language-endings"))
    symbols = tables[0].select("run").distinct().count()
    terms, shorter = [], None
    for length, table in enumerate(tables, 1):
        table = table.withColumn("context", F.shiftrightunsigned("run", 16))
        contexts = table.groupBy("lang", "context").agg(F.sum("n").alias("total"), (DISCOUNT * F.count("*") / F.sum("n")).alias("weight"))
        table = table.join(contexts, ["lang", "context"])
        if shorter is None:
            table = table.withColumn("below", F.lit(1 / (symbols + 1)))
        else:
            table = (table.withColumn("ending", F.col("run").bitwiseAND((1 << 16 * (length - 1)) - 1))
                     .join(shorter.select("lang", F.col("run").alias("ending"), F.col("p").alias("below")), ["lang", "ending"]))
        rest = F.col("weight") * F.col("below")
        own = F.greatest(F.col("n") - DISCOUNT, F.lit(0.0)) / F.col("total")
        shorter = stage(table.select("lang", "run", (own + rest).alias("p"), rest.alias("rest")), "language-estimates")
        if length == 1:
            single = shorter
        else:
            terms.append(shorter.select("lang", F.lit(False).alias("context"), F.lit(length).alias("length"), "run",
                                        F.log(F.col("p") / F.col("rest")).alias("log")))
            terms.append(contexts.select("lang", F.lit(True), F.lit(length), "context", F.log("weight")))
    return single, stage(reduce(DataFrame.union, terms), "language-terms")


def term_blocks(terms: DataFrame, langs: list[str]) -> list[Broadcast]:
    """All terms as broadcast blocks of sorted hashes, language numbers and logs.

    The driver holds one block at a time.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lang, context, length, run, log = batch.columns
            salt = SALTS[context.to_numpy(zero_copy_only=False).astype(np.int64), length.to_numpy()]
            parts = ((run.to_numpy().view(np.uint64) ^ salt) * SPREAD, pc.index_in(lang, pa.array(langs, pa.string())).to_numpy().astype(np.uint16),
                     log.to_numpy().astype(np.float32))
            yield pa.RecordBatch.from_arrays([pa.array([x.tobytes()], pa.binary()) for x in parts], names=["keys", "langs", "logs"])

    def share(parts: list[tuple[np.ndarray, ...]]) -> Broadcast:
        keys, lang, logs = map(np.concatenate, zip(*parts))
        order = np.argsort(keys)
        return terms.sparkSession.sparkContext.broadcast((keys[order], lang[order], logs[order]))

    ship_package(terms.sparkSession)
    blocks, parts, size = [], [], 0
    for row in terms.mapInArrow(pack, "keys binary, langs binary, logs binary").toLocalIterator():
        parts.append(tuple(np.frombuffer(x, kind) for x, kind in zip(row, (np.uint64, np.uint16, np.float32))))
        size += len(parts[-1][0])
        if size >= BLOCK:
            blocks.append(share(parts))
            parts, size = [], 0
    return [*blocks, share(parts)] if parts else blocks


@dataclass
class LanguageModel:
    """Log probabilities of single symbols, and blocks of the terms that longer runs add.

    ``keys`` and ``logs`` hold, for runs of one symbol, sorted hashes and one column
    of log probabilities per language; ``unseen`` holds those of any other symbol.
    ``limits`` holds the most bits per character that each language accepts.
    """

    langs: list[str]
    keys: list[np.ndarray]
    logs: list[np.ndarray]
    unseen: np.ndarray
    blocks: list[Broadcast] = field(default_factory=list)
    limits: np.ndarray | None = None

    @classmethod
    def fit(cls, counts: DataFrame) -> LanguageModel:
        """The models of all languages in the counts (lang, run, n) of runs of four symbols."""
        single, terms = estimate(counts)
        single = single.toPandas()
        langs = sorted(single["lang"].unique())
        lang = np.searchsorted(langs, single["lang"].to_numpy(dtype=str))
        keys, at = np.unique(single["run"].to_numpy().view(np.uint64) * SPREAD, return_inverse=True)
        unseen = np.zeros(len(langs), dtype=np.float32)
        unseen[lang] = np.log(single["rest"])
        logs = np.tile(unseen, (len(keys), 1))
        logs[at, lang] = np.log(single["p"])
        return cls(langs, [keys], [logs], unseen, term_blocks(terms, langs))

    def log_probabilities(self, packed: np.ndarray, order: int = ORDER) -> np.ndarray:
        """Log probability of each run's last symbol after the others, one column per language."""
        hashed = (packed & np.uint64(0xFFFF)) * SPREAD
        at = np.minimum(np.searchsorted(self.keys[0], hashed), len(self.keys[0]) - 1)
        out = np.where((self.keys[0][at] == hashed)[:, None], self.logs[0][at], self.unseen)
        for block in self.blocks if order > 1 else ():
            keys, langs, logs = block.value
            for length in range(2, order + 1):
                run = packed & np.uint64((1 << 16 * length) - 1)
                for wanted, salt in ((run, SALTS[0, length]), (run >> np.uint64(16), SALTS[1, length])):
                    hashed = (wanted ^ salt) * SPREAD
                    first = np.searchsorted(keys, hashed)
                    n = np.searchsorted(keys, hashed, side="right") - first
                    row = np.repeat(np.arange(len(n)), n)
                    at = np.arange(len(row)) + np.repeat(first - np.cumsum(n) + n, n)
                    out[row, langs[at]] += logs[at]
            if len(self.blocks) > 1 and getattr(block, "_path", None):
                # A broadcast keeps what it has read; several blocks are read anew each time.
                vars(block).pop("_value", None)
        return out

    def bits(self, column: pa.Array, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bits per character under each language, and the number of characters, of every text."""
        total, length = np.zeros((len(column), len(self.langs))), np.zeros(len(column), dtype=np.int64)
        # The more blocks there are to read, the more text is scored against each.
        for first, n, text, packed in runs(column, table, CHUNK_BYTES * min(max(1, len(self.blocks)), 8)):
            length[first : first + n] = np.bincount(text, minlength=n)
            if len(text):
                begins = np.flatnonzero(np.diff(text, prepend=-1))
                kinds, at = np.unique(packed, return_inverse=True)
                for k, logs in enumerate(np.ascontiguousarray(self.log_probabilities(kinds).T)):
                    total[first + text[begins], k] = np.add.reduceat(logs[at], begins, dtype=np.float64)
        return -total / np.log(2) / np.maximum(length, 1)[:, None], length


def predict_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` without its text, with ``lang_pred``, ``score``, ``bits`` and ``accepted``.

    ``score`` is the share of the chosen language in the models' likelihoods over
    as many characters as the text has, 64 at most. Texts that are null or have no
    letter get ``und``, a score of 0 and no bits, as does every text if the model knows
    no language. Other columns with those names
    are replaced; every row is judged by itself.
    """
    kept = docs.drop("lang_pred", "score", "bits", "accepted")
    if not model.langs:
        return kept.drop("text").withColumns({"lang_pred": F.lit("und"), "score": F.lit(0.0), "bits": F.lit(None).cast("double"),
                                              "accepted": F.lit(False)})
    text_at = kept.columns.index("text")
    names = [*(c for c in kept.columns if c != "text"), "lang_pred", "score", "bits", "accepted"]
    blocks = model.blocks
    shared = docs.sparkSession.sparkContext.broadcast({k: v for k, v in vars(model).items() if k != "blocks"})

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, own = letter_table(), LanguageModel(**shared.value, blocks=blocks)
        langs = np.array([*own.langs, "und"], dtype=object)
        for batch in batches:
            bits, length = own.bits(batch.column(text_at), table)
            best = bits.argmin(axis=1)
            least = bits[np.arange(len(bits)), best]
            odds = np.exp2(-(bits - least[:, None]) * np.minimum(length, 64)[:, None]).sum(axis=1)
            empty = length == 0
            accepted = ~empty & (least <= own.limits[best] if own.limits is not None else True)
            columns = [c for i, c in enumerate(batch.columns) if i != text_at]
            columns += [pa.array(langs[np.where(empty, len(langs) - 1, best)], pa.string()),
                        pa.array(np.where(empty, 0.0, 1 / odds)), pa.array(least, mask=empty), pa.array(accepted)]
            yield pa.RecordBatch.from_arrays(columns, names=names)

    ship_package(docs.sparkSession)
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema if f.name != "text")
    return (kept.withColumn("text", F.lower("text"))
            .mapInArrow(predict, f"{fields}, lang_pred string, score double, bits double, accepted boolean"))


def train_language_model(labelled: DataFrame, deviations: float = 6.0) -> LanguageModel:
    """Count all labelled texts and fit the models; rows without lang or text are left out.

    Without any labelled text the model knows no language.

    All texts whose language the model finds set that language's limit: their mean
    bits per character and ``deviations`` standard deviations more.
    """
    labelled = labelled.select("lang", "text").filter("lang is not null and text is not null")
    counts = stage(count_runs(labelled), "language-runs")
    if counts.isEmpty():
        return LanguageModel([], [], [], np.zeros(0, dtype=np.float32))
    model = LanguageModel.fit(counts)
    usual = (predict_language(labelled, model).filter("lang = lang_pred").groupBy("lang")
             .agg(F.avg("bits").alias("mean"), F.coalesce(F.stddev_pop("bits"), F.lit(0.0)).alias("spread")).collect())
    limits = {r["lang"]: r["mean"] + deviations * max(r["spread"], 0.05) for r in usual}
    model.limits = np.array([limits.get(x, np.inf) for x in model.langs])
    return model

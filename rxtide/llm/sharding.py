"""Uniform shuffle of a table into shards of exact size.

The rows are written once, as files of bounded length. How many rows each file
sends to each shard is drawn from the multivariate hypergeometric distribution,
the law these counts follow in a uniform random permutation of all rows. Every
file's rows are permuted locally to decide which rows go where, the rows are
exchanged, and every shard is permuted again by a random key. Shards are sorted
in pieces of bounded size whose places follow from their row counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rxtide.llm.tables import stage
from rxtide.session import ship_package


def communication_matrix(rows: list[int], n_shards: int, seed: int) -> np.ndarray:
    """Rows that each file sends to each shard: exact row and column sums.

    Column sums, the shard sizes, differ by at most one.
    """
    total = int(sum(rows))
    left = np.full(n_shards, total // n_shards, dtype=np.int64)
    left[: total % n_shards] += 1
    rng = np.random.default_rng(seed)
    out = np.zeros((len(rows), n_shards), dtype=np.int64)
    for i, n in enumerate(rows):
        rest = int(left.sum())
        for s in range(n_shards - 1):
            rest -= int(left[s])
            out[i, s] = _draw(rng, int(left[s]), rest, n - int(out[i].sum()))
        out[i, -1] = n - out[i].sum()
        left -= out[i]
    return out


def _draw(rng: np.random.Generator, good: int, bad: int, n: int) -> int:
    """How many of ``n`` rows drawn from ``good + bad`` are good: a hypergeometric draw.

    The probabilities follow from each other by their ratios, outwards from the most
    likely count. Counts beyond 12 standard deviations together hold less than the
    generator's smallest step. This works for any number of rows.
    """
    low, high = max(0, n - bad), min(n, good)
    if low >= high:
        return low
    total = good + bad
    likely = (n + 1) * (good + 1) // (total + 2)
    reach = 40 + int(12 * (n * (good / total) * (bad / total) * ((total - n) / (total - 1))) ** 0.5)
    k = np.arange(max(low, likely - reach), min(high, likely + reach) + 1)
    ratios = (good - k[:-1]) / (k[1:]) * ((n - k[:-1]) / (bad - n + k[1:]))
    logs = np.concatenate([[0.0], np.cumsum(np.log(ratios))])
    sums = np.cumsum(np.exp(logs - logs.max()))
    return int(k[np.searchsorted(sums, rng.random() * sums[-1], side="right")])


def shuffle_into_shards(df: DataFrame, n_shards: int = 8, seed: int = 17, rows_per_file: int = 1_000_000,
                        rows_per_piece: int = 250_000) -> DataFrame:
    """All rows of ``df`` with ``shard`` (int) and ``slot`` (long, gapless from 0).

    Shard sizes differ by at most one row, and every arrangement of the rows is
    equally likely. Columns may hold nulls and rows may repeat: each row counts
    by itself. An empty table gives an empty result. A column named ``shard`` or
    ``slot`` is replaced. The same files, seed and shard count give the same result.
    """
    spark = df.sparkSession
    kept = df.drop("shard", "slot")
    names = kept.columns
    numbered = kept.toDF(*[f"c{i}" for i in range(len(names))])
    numbered = stage(numbered, "shards", rows_per_file)
    located = numbered.select("*", F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    files = sorted((r["file"], r["n"]) for r in located.groupBy("file").agg(F.count("*").alias("n")).collect())
    matrix = communication_matrix([n for _, n in files], n_shards, seed)
    sends = spark.createDataFrame([(f, i, [int(x) for x in matrix[i]]) for i, (f, _) in enumerate(files)],
                                  "file string, part int, sends array<long>")

    @F.pandas_udf("int")
    def destination(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        held, shards = None, np.zeros(0, dtype=np.int32)
        for part, row, counts in batches:
            out = np.zeros(len(part), dtype=np.int32)
            for p in part.unique():
                own = np.flatnonzero((part == p).to_numpy())
                if p != held:
                    exact = np.repeat(np.arange(n_shards, dtype=np.int32), np.asarray(counts.iloc[own[0]]))
                    held, shards = p, np.random.default_rng([seed, int(p)]).permutation(exact)
                out[own] = shards[row.to_numpy()[own]]
            yield pd.Series(out)

    ship_package(spark)
    pieces = max(1, -(-sum(n for _, n in files) // (n_shards * rows_per_piece)))
    dealt = (located.join(sends, "file")
             .withColumn("shard", destination("part", "row", "sends"))
             .withColumn("key", F.xxhash64(F.lit(seed), "part", "row"))
             .withColumn("piece", F.pmod(F.shiftright("key", 20), F.lit(pieces)).cast("int"))
             .drop("file", "sends"))
    before = Window.partitionBy("shard").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    places = (dealt.groupBy("shard", "piece").agg(F.count("*").alias("n"))
              .select("shard", "piece", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first")))
    inside = Window.partitionBy("shard", "piece").orderBy("key", "part", "row")
    return (dealt.withColumn("place", F.row_number().over(inside))
            .join(places, ["shard", "piece"])
            .select(*[F.col(f"c{i}").alias(name) for i, name in enumerate(names)],
                    "shard", (F.col("first") + F.col("place") - 1).alias("slot")))


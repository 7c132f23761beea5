"""Work tables and corpus-wide counter arrays shared by the operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from rxtide.session import fresh_dir, ship_package

BLOCK = 1 << 16


def stage(df: DataFrame, name: str, rows_per_file: int = 0) -> DataFrame:
    """Write a table to the shared work folder and read it back.

    Later steps then start from files that every executor can read, so a lost
    executor costs no earlier step, and nothing is computed twice. No file holds
    more than ``rows_per_file`` rows; 0 sets no bound.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, name)
    df.write.option("maxRecordsPerFile", rows_per_file).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def hashed_counts(df: DataFrame, positions: Callable[[pa.RecordBatch], Iterator[np.ndarray]],
                  size: int, most: int) -> np.ndarray:
    """Count how often ``positions`` names each of ``size`` counters over all rows.

    Every task adds up its own rows and sends only its non-zero counters, cut in
    blocks; tasks that own a block add these up. Counters stop at ``most``. The
    driver receives ``size`` numbers, whatever the number of rows.
    """
    kind = np.uint8 if most < 256 else np.uint32
    block = min(BLOCK, size)

    def add(total: np.ndarray, at: np.ndarray, n: np.ndarray) -> None:
        total[at] = np.minimum(total[at].astype(np.int64) + n, most).astype(kind)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, dtype=kind)
        for batch in batches:
            for found in positions(batch):
                add(total, *np.unique(found, return_counts=True))
        for k in range(size // block):
            part = total[k * block : (k + 1) * block]
            at = np.flatnonzero(part)
            if len(at):
                yield pa.RecordBatch.from_pydict({
                    "block": pa.array([k], pa.int32()), "at": pa.array([at.astype(np.uint16).tobytes()], pa.binary()),
                    "n": pa.array([part[at].tobytes()], pa.binary())})

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for k, at, n in zip(*(batch.column(i).to_pylist() for i in range(3))):
                total = totals.setdefault(k, np.zeros(block, dtype=kind))
                add(total, np.frombuffer(at, dtype=np.uint16).astype(np.int64), np.frombuffer(n, dtype=kind))
        for k, total in totals.items():
            yield pa.RecordBatch.from_pydict({"block": pa.array([k], pa.int32()),
                                              "n": pa.array([total.tobytes()], pa.binary())})

    ship_package(df.sparkSession)
    parts = df.mapInArrow(count, "block int, at binary, n binary").repartition("block")
    out = np.zeros(size, dtype=kind)
    for row in parts.mapInArrow(merge, "block int, n binary").toLocalIterator():
        out[row["block"] * block : (row["block"] + 1) * block] = np.frombuffer(row["n"], dtype=kind)
    return out


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table of a folder of tables, by any path that Spark can read."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")

"""The raw claims zone: landed pages in, idempotent partitioned load, manifest out.

Layout: ``<root>/year=<yyyy>/state=<xx>/part-*.parquet`` with all 15 columns as
text, plus ``<root>/_manifest/`` holding one manifest file set per load. Spark's
file index ignores folders starting with ``_``, so the manifest never leaks
into zone scans.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rxtide.sources.schemas import CLAIM_COLUMNS, CLAIMS_PAGE, RAW_CLAIMS
from rxtide.sources.sinks import path_exists

MANIFEST = T.StructType([
    T.StructField("year", T.IntegerType()), T.StructField("state", T.StringType()),
    T.StructField("dataset_id", T.StringType()), T.StructField("row_count", T.LongType()),
    T.StructField("n_columns", T.IntegerType()), T.StructField("loaded_at", T.TimestampType()),
])

_KEYS = T.StructType([T.StructField("year", T.StringType()), T.StructField("state", T.StringType())])


def read_utilization_pages(spark: SparkSession, paths, states=None) -> DataFrame:
    """All-text claims rows from landed JSON pages (``{"results": [...]}``).

    A page with a missing or empty ``results`` array yields no rows. Land many
    page files rather than one large one: a multi-line JSON file cannot be split.
    """
    pages = spark.read.schema(CLAIMS_PAGE).option("multiLine", True).json(paths)
    rows = pages.select(F.inline("results"))
    if states is not None:
        rows = rows.where(F.col("state").isin(list(states)))
    return rows


def existing_partitions(spark: SparkSession, root: str) -> list[tuple[str, str]]:
    """(year, state) partition folders present in a zone, from the file listing.

    This is directory metadata, bounded by years times states, not data rows.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    pattern = jvm.org.apache.hadoop.fs.Path(root.rstrip("/") + "/year=*/state=*")
    fs = pattern.getFileSystem(conf)
    found = fs.globStatus(pattern) or []
    keys = []
    for status in found:
        if not status.isDirectory():
            continue
        path = status.getPath()
        state = unquote(path.getName().split("=", 1)[1])
        year = unquote(path.getParent().getName().split("=", 1)[1])
        keys.append((year, state))
    return sorted(keys)


def ingest_partitions(raw: DataFrame, root: str, datasets: DataFrame, years=None,
                      states=None, force: bool = False, rebalance: bool = True) -> DataFrame:
    """Load claims rows into the raw zone by (year, state); return this run's manifest.

    Existing partitions are skipped unless ``force`` is set, which replaces
    them whole (dynamic partition overwrite). A pair without rows gets no
    partition. The manifest holds one row per partition written in this run,
    and per partition whose load stopped before its manifest was written.
    """
    spark = raw.sparkSession
    selected = raw.select(*[F.col(c).cast("string").alias(c) for c in CLAIM_COLUMNS])
    if years is not None:
        selected = selected.where(F.col("year").isin([str(y) for y in years]))
    if states is not None:
        selected = selected.where(F.col("state").isin(list(states)))

    todo = selected
    before = existing_partitions(spark, root)
    if not force:
        existing = spark.createDataFrame(before, _KEYS)
        todo = selected.join(F.broadcast(existing), ["year", "state"], "left_anti")

    loaded_at = datetime.now(timezone.utc)
    out = todo.hint("rebalance", "year", "state") if rebalance else todo
    (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy("year", "state").parquet(root))

    if force:
        counted = todo
    else:
        # Partitions without a manifest row are those written now and those of
        # an earlier load that stopped before its manifest. Their counts come
        # from the files' Parquet footers, so the landed data is read once.
        known = set()
        if path_exists(spark, f"{root.rstrip('/')}/_manifest"):
            rows = read_manifest(spark, root).select(F.col("year").cast("string"), "state").distinct()
            known = {tuple(r) for r in rows.collect()}
        new = sorted(set(existing_partitions(spark, root)) - known)
        counted = spark.createDataFrame([], RAW_CLAIMS)
        if new:
            # One set test over the partition columns only, so it prunes folders.
            key = F.concat_ws("|", F.col("year").cast("string"), F.col("state"))
            counted = scan_zone(spark, root).where(key.isin([f"{y}|{s}" for y, s in new]))
    manifest = partition_manifest(counted, datasets, loaded_at)
    manifest_path = f"{root.rstrip('/')}/_manifest/load-{uuid.uuid4().hex[:12]}"
    manifest.coalesce(1).write.mode("error").parquet(manifest_path)
    return spark.read.schema(MANIFEST).parquet(manifest_path)


def partition_manifest(raw: DataFrame, datasets: DataFrame, loaded_at) -> DataFrame:
    """Per partition: dataset id of its year, row count, column count and load time."""
    counts = raw.groupBy("year", "state").agg(F.count(F.lit(1)).alias("row_count"))
    ids = datasets.select(F.col("year").cast("int").alias("_y"), "dataset_id")
    return (
        counts.join(F.broadcast(ids), F.col("year").cast("int") == F.col("_y"), "left")
        .select(
            F.col("year").cast("int").alias("year"), "state", "dataset_id",
            F.col("row_count").cast("long").alias("row_count"),
            F.lit(len(CLAIM_COLUMNS)).cast("int").alias("n_columns"),
            F.lit(loaded_at).cast("timestamp").alias("loaded_at"),
        )
    )


def read_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Every manifest row written to a zone so far."""
    return spark.read.schema(MANIFEST).parquet(f"{root.rstrip('/')}/_manifest/*")


def scan_zone(spark: SparkSession, root: str, years=None, states=None) -> DataFrame:
    """Raw rows of one partition, some years or states, or the whole zone.

    Filters on the partition columns prune folders before any file is opened.
    """
    df = spark.read.schema(RAW_CLAIMS).parquet(root)
    if years is not None:
        df = df.where(F.col("year").isin([str(y) for y in years]))
    if states is not None:
        df = df.where(F.col("state").isin(list(states)))
    return df

"""Pipeline jobs: the steps that write zones and tables and enforce quality gates.

Each job takes DataFrames and a target path, performs its writes, and returns
the rows it reports. Written tables are read back with a known schema, which
cuts the lineage so later jobs start from files in the shared folder rather
than replaying the whole pipeline, and survive lost executors.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rxtide.operators.identity import (
    assert_unique_keys, build_crosswalk, resolve_codes, resolve_ingredients,
)
from rxtide.operators.staging import (
    QUARANTINE_COLUMNS, STAGED_COLUMNS, STAGED_FLAG, assert_partitions_pass, require_claim_columns,
    stage_typed, staging_report,
)
from rxtide.operators.warehouse import dim_drug, fact_utilization, warehouse_checks
from rxtide.sources.schemas import CONCEPTS, HISTORY, STAGED_CLAIMS
from rxtide.sources.sinks import append_rows, folder_names, mark_complete, materialize, path_exists, read_or_empty

ZONE_COLUMN = "_zone"
OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"
STAGING_ZONE = T.StructType(
    [f for f in STAGED_CLAIMS.fields]
    + [T.StructField("_raw_rx", T.StringType()), T.StructField("_raw_total_amt", T.StringType()),
       T.StructField(ZONE_COLUMN, T.StringType())]
)


# ---------------------------------------------------------------- staging

def lies_by_partition(raw: DataFrame, min_rows: int = 10_000) -> bool:
    """Whether landed claims can be written by (year, state) from the tasks that read them.

    Pages land year by year and state by state, so a task of a large landing often holds few
    partitions. That pays when at least every second core has a task and the files, one for each partition in
    a task, hold ``min_rows`` rows on average. Only the two columns are read to find out.
    """
    files = raw.groupBy(F.spark_partition_id().alias("task"), "year", "state").agg(F.count(F.lit(1)).alias("n"))
    found = files.agg(F.count_distinct("task").alias("tasks"), F.count(F.lit(1)).alias("files"), F.sum("n").alias("rows")).first()
    return 2 * found["tasks"] >= max(2, raw.sparkSession.sparkContext.defaultParallelism) and found["rows"] >= min_rows * found["files"]


def stage_claims(raw: DataFrame, zone: str, rebalance: bool | None = None) -> DataFrame:
    """Type raw claims and write staged and quarantined rows by (year, state).

    Both kinds of row live in one zone, partitioned by year and state and
    tagged by ``_zone``, so restaging a partition replaces its staged *and*
    quarantined rows together (dynamic partition overwrite): a partition whose
    bad rows were fixed loses its old quarantine. Only quarantined rows keep their raw text.
    Landed rows are shuffled by year and state unless they already lie that way
    (:func:`lies_by_partition`); ``rebalance`` overrules this.
    Returns the per-partition good and bad counts of this run.
    """
    spark = raw.sparkSession
    require_claim_columns(raw)
    if rebalance is None:
        rebalance = not lies_by_partition(raw)
    # Rebalancing on the landed year and state (before typing) spreads the text
    # parsing over every task even when the landed files are few and large.
    typed = stage_typed(raw.hint("rebalance", "year", "state") if rebalance else raw)
    good = F.col(STAGED_FLAG)
    out = typed.withColumns({
        ZONE_COLUMN: F.when(good, F.lit("staged")).otherwise(F.lit("quarantine")),
        **{c: F.when(~good, F.col(c)) for c in ("_raw_rx", "_raw_total_amt")},
    }).drop(STAGED_FLAG)
    if rebalance:
        out = out.sortWithinPartitions("year", "state", ZONE_COLUMN)
    before = spark.conf.get(OPEN_FILES)
    try:
        # A task with few partitions keeps a file open for each instead of sorting its rows.
        spark.conf.set(OPEN_FILES, before if rebalance else "512")
        (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("compression", "zstd")
            .partitionBy("year", "state").parquet(zone))
    finally:
        spark.conf.set(OPEN_FILES, before)
    # Dynamic partition overwrite leaves no root marker; record the completed run.
    mark_complete(spark, zone)
    return staging_report(read_zone(spark, zone).withColumn(STAGED_FLAG, F.col(ZONE_COLUMN) == "staged"))


def read_zone(spark: SparkSession, zone: str) -> DataFrame:
    """Every row of a staging zone, staged and quarantined, with its zone tag."""
    return spark.read.schema(STAGING_ZONE).parquet(zone)


def read_staged(spark: SparkSession, zone: str, years=None, states=None) -> DataFrame:
    """Staged rows of a staging zone (partition filters prune folders)."""
    df = read_zone(spark, zone)
    if years is not None:
        df = df.where(F.col("year").isin(list(years)))
    if states is not None:
        df = df.where(F.col("state").isin(list(states)))
    return df.where(F.col(ZONE_COLUMN) == "staged").select(*STAGED_COLUMNS)


def read_quarantine(spark: SparkSession, zone: str) -> DataFrame:
    """Quarantined rows of a staging zone, with their raw text."""
    return read_zone(spark, zone).where(F.col(ZONE_COLUMN) == "quarantine").select(
        *QUARANTINE_COLUMNS)


# ---------------------------------------------------------- lookup tables

def refresh_code_history(worklist: DataFrame, parsed: DataFrame, history_path: str) -> DataFrame:
    """Append parsed replies for worklist codes not yet stored; return the whole history.

    Stored rows (failures included) are never touched or redone; a rerun with
    the same inputs adds nothing, and a run resumed after a stop adds only the
    missing keys.
    """
    spark = worklist.sparkSession
    stored = read_or_empty(spark, history_path, HISTORY)
    new = resolve_codes(worklist, parsed, stored).select(*HISTORY.fieldNames())
    append_rows(new, history_path)
    return spark.read.schema(HISTORY).parquet(history_path)


def refresh_concepts(crosswalk: DataFrame, parsed: DataFrame, concept_path: str) -> DataFrame:
    """Append looked-up ingredients for wanted concept ids not yet stored; return all."""
    spark = crosswalk.sparkSession
    stored = read_or_empty(spark, concept_path, CONCEPTS)
    new = resolve_ingredients(crosswalk, parsed, stored).select(*CONCEPTS.fieldNames())
    append_rows(new, concept_path)
    return spark.read.schema(CONCEPTS).parquet(concept_path)


def write_crosswalk(directory: DataFrame, history: DataFrame, path: str) -> DataFrame:
    """Build, key-check and write the crosswalk; on a repeated key nothing is written."""
    built = materialize(build_crosswalk(directory, history), f"{path}-draft-{uuid.uuid4().hex[:8]}")
    assert_unique_keys(built, "ndc9")
    built.write.mode("overwrite").parquet(path)
    return directory.sparkSession.read.parquet(path)


# ------------------------------------------------------------- warehouse

class WarehouseCheckError(RuntimeError):
    """Raised when a warehouse check finds violations."""


def build_warehouse(staged: DataFrame, enriched: DataFrame, root: str,
                    fail_on_violation: bool = True) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Write the molecule dimension and the fact, then run the warehouse checks.

    Returns (dim, fact, checks) read back from the written tables.
    """
    spark = staged.sparkSession
    dim_path, fact_path = f"{root}/dim_drug", f"{root}/fact_utilization"
    dim_drug(enriched).write.mode("overwrite").parquet(dim_path)
    fact_utilization(staged, enriched).write.mode("overwrite").parquet(fact_path)
    dim, fact = spark.read.parquet(dim_path), spark.read.parquet(fact_path)
    checks = warehouse_checks(fact, dim)
    if fail_on_violation:
        bad = checks.where(~F.col("passed")).select("check").collect()
        if bad:
            raise WarehouseCheckError("warehouse checks failed: "
                                      + ", ".join(r["check"] for r in bad))
    return dim, fact, checks


def release_fact(fact: DataFrame, report: DataFrame, root: str, on_failure: str = "hold") -> DataFrame:
    """Publish the fact of the claims partitions that passed validation; the whole release.

    ``report`` is the validation report. With ``on_failure="stop"`` any failed partition, or
    none expected, fails the run before anything is published. With ``"hold"`` a failed or
    unreported partition (year and state) keeps its rows of the last release, none at first.

    Every release is a new folder under ``root`` and counts once Spark has marked it
    complete, so readers see a release whole or not at all. Beside each lies the report,
    whose failed rows name the problems that hold a partition back.
    """
    if on_failure not in ("hold", "stop"):
        raise ValueError(f"on_failure must be 'hold' or 'stop', not {on_failure!r}")
    spark = fact.sparkSession
    done = [int(n) for n in folder_names(spark, f"{root}/facts") if table_ready(spark, f"{root}/facts/{n}")]
    version = max(map(int, folder_names(spark, f"{root}/reports")), default=0) + 1
    report.write.parquet(f"{root}/reports/{version}")
    report = spark.read.parquet(f"{root}/reports/{version}")
    if on_failure == "stop":
        assert_partitions_pass(report)
    passed = report.where("passed").select("year", "state")
    release = fact.join(passed, ["year", "state"], "left_semi").select(*fact.columns)
    if done:
        last = spark.read.parquet(f"{root}/facts/{max(done)}")
        release = release.unionByName(last.join(passed, ["year", "state"], "left_anti"))
    release.write.parquet(f"{root}/facts/{version}")
    return spark.read.parquet(f"{root}/facts/{version}")


def table_ready(spark: SparkSession, path: str) -> bool:
    """A written table is complete once its commit marker exists."""
    return path_exists(spark, f"{path}/_SUCCESS")

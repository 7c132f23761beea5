"""Staging: type raw claims rows, split staged from quarantined, gate partitions.

Every row lands in exactly one of two places. A row is *staged* when it is
suppressed (its measures are hidden on purpose) or when both its prescription
count and total amount parse. Every other row is *quarantined* with its raw
text, so that staged plus quarantined rows always equal the input rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxtide.functions.numeric import lenient_double, lenient_long, strict_int
from rxtide.sources.schemas import CLAIM_COLUMNS, STAGED_CLAIMS

STAGED_COLUMNS = tuple(f.name for f in STAGED_CLAIMS.fields)
QUARANTINE_COLUMNS = STAGED_COLUMNS + ("_raw_rx", "_raw_total_amt")
STAGED_FLAG = "_is_staged"


def require_claim_columns(raw: DataFrame) -> None:
    """Fail, naming them, when any of the 15 landed columns is missing."""
    missing = [c for c in CLAIM_COLUMNS if c not in raw.columns]
    if missing:
        raise ValueError("claims input is missing required column(s): " + ", ".join(missing))


def stage_typed(raw: DataFrame) -> DataFrame:
    """Typed claims rows with the raw count and amount text and a staged flag.

    ``year`` must be integer text (anything else fails the query); quarter,
    count and amounts parse leniently; ``suppressed`` is the case-sensitive
    test ``suppression_used = 'true'`` and stays NULL for a NULL flag.
    Extra input columns are dropped.
    """
    require_claim_columns(raw)
    rx = lenient_long("number_of_prescriptions")
    amt = lenient_double("total_amount_reimbursed")
    typed = raw.select(
        F.col("utilization_type").cast("string").alias("utilization_type"),
        F.col("state").cast("string").alias("state"),
        F.col("ndc").cast("string").alias("ndc"),
        F.col("labeler_code").cast("string").alias("labeler_code"),
        F.col("product_code").cast("string").alias("product_code"),
        F.col("package_size").cast("string").alias("package_size"),
        strict_int("year", "year").alias("year"),
        lenient_long("quarter").try_cast("int").alias("quarter"),
        (F.col("suppression_used") == F.lit("true")).alias("suppressed"),
        F.col("product_name").cast("string").alias("product_name"),
        lenient_double("units_reimbursed").alias("units_reimbursed"),
        rx.alias("number_of_prescriptions"),
        amt.alias("total_amount_reimbursed"),
        lenient_double("medicaid_amount_reimbursed").alias("medicaid_amount_reimbursed"),
        lenient_double("non_medicaid_amount_reimbursed").alias("non_medicaid_amount_reimbursed"),
        F.col("number_of_prescriptions").cast("string").alias("_raw_rx"),
        F.col("total_amount_reimbursed").cast("string").alias("_raw_total_amt"),
    )
    staged = F.coalesce(F.col("suppressed"), F.lit(False)) | (
        F.col("number_of_prescriptions").isNotNull()
        & F.col("total_amount_reimbursed").isNotNull()
    )
    return typed.withColumn(STAGED_FLAG, staged)


def staged_rows(typed: DataFrame) -> DataFrame:
    """Rows that are suppressed or have both key measures, without raw text."""
    return typed.where(F.col(STAGED_FLAG)).select(*STAGED_COLUMNS)


def quarantined_rows(typed: DataFrame) -> DataFrame:
    """Rows not suppressed that lack a parseable count or total, with raw text."""
    return typed.where(~F.col(STAGED_FLAG)).select(*QUARANTINE_COLUMNS)


def visible(staged: DataFrame) -> DataFrame:
    """Staged rows whose measures are shown (``suppressed = false``)."""
    return staged.where(F.col("suppressed") == F.lit(False))


def staging_report(typed: DataFrame) -> DataFrame:
    """Per (year, state): staged rows, quarantined rows and quarantine percentage."""
    return (
        typed.groupBy("year", "state")
        .agg(F.count_if(F.col(STAGED_FLAG)).alias("good"),
             F.count_if(~F.col(STAGED_FLAG)).alias("bad"))
        .withColumn("bad_pct", F.lit(100.0) * F.col("bad")
                    / F.greatest(F.col("good") + F.col("bad"), F.lit(1)))
    )


def expected_partitions(datasets: DataFrame, raw: DataFrame) -> DataFrame:
    """Every dataset year paired with every state present in the claims.

    The dataset registry is a small configuration table (one row per claims
    year), so its years are read as a list and attached to each distinct state.
    """
    years = sorted({r["year"] for r in datasets.select(F.col("year").cast("int")).distinct()
                    .collect() if r["year"] is not None})
    states = raw.select(F.col("state").cast("string").alias("state")).distinct()
    year_list = F.array(*[F.lit(y) for y in years]) if years else F.array().cast("array<int>")
    return states.select(F.explode(year_list).alias("year"), "state")


def validate_partitions(staged: DataFrame, quarantine: DataFrame, expected: DataFrame,
                        max_pct: float = 5.0) -> DataFrame:
    """Quality report per expected (year, state) partition.

    A partition fails when it is empty, has fewer than 4 distinct quarters,
    has a negative prescription count, or has a quarantine rate strictly above
    ``max_pct``. ``problems`` lists every failed rule in that order.
    """
    good = staged.groupBy("year", "state").agg(
        F.count(F.lit(1)).alias("staged_rows"),
        F.count_distinct("quarter").alias("n_quarters"),
        F.count_if(F.col("number_of_prescriptions") < 0).alias("n_negative"),
    )
    bad = quarantine.groupBy("year", "state").agg(F.count(F.lit(1)).alias("quarantined_rows"))
    rep = (
        expected.join(good, ["year", "state"], "left").join(bad, ["year", "state"], "left")
        .select(
            "year", "state",
            F.coalesce("staged_rows", F.lit(0)).cast("long").alias("staged_rows"),
            F.coalesce("quarantined_rows", F.lit(0)).cast("long").alias("quarantined_rows"),
            F.coalesce("n_quarters", F.lit(0)).cast("long").alias("n_quarters"),
            F.coalesce("n_negative", F.lit(0)).cast("long").alias("n_negative"),
        )
    )
    total = F.col("staged_rows") + F.col("quarantined_rows")
    rep = rep.withColumn(
        "bad_pct", F.when(total > 0, F.lit(100.0) * F.col("quarantined_rows") / total))
    checks = [
        (F.col("staged_rows") == 0, "no staged rows"),
        (F.col("n_quarters") < 4, "fewer than 4 quarters"),
        (F.col("n_negative") > 0, "negative prescription counts"),
        (F.coalesce(F.col("bad_pct") > F.lit(max_pct), F.lit(False)),
         f"quarantine rate above {max_pct}%"),
    ]
    problems = F.concat_ws("; ", *[F.when(cond, F.lit(msg)) for cond, msg in checks])
    failed = checks[0][0] | checks[1][0] | checks[2][0] | checks[3][0]
    return rep.select(
        "year", "state", "staged_rows", "quarantined_rows", "n_quarters", "n_negative",
        "bad_pct", (~failed).alias("passed"), F.nullif(problems, F.lit("")).alias("problems"),
    )


class PartitionGateError(RuntimeError):
    """Raised when staged partitions fail validation."""


def assert_partitions_pass(report: DataFrame) -> None:
    """Fail the run if no partition is expected or any expected partition failed."""
    summary = report.agg(F.count(F.lit(1)).alias("n"),
                         F.count_if(~F.col("passed")).alias("failed")).first()
    if summary["n"] == 0:
        raise PartitionGateError("no partitions are expected")
    if summary["failed"]:
        raise PartitionGateError(
            f"{summary['failed']} of {summary['n']} partitions failed validation")

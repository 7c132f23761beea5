"""Claims loading, staging and profiling reports over a folder of input tables.

Every function takes ``(spark, source_dir)`` and returns a DataFrame; jobs that
must write (the raw zone, the staging zone) do so in the shared work folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxtide.operators import profiling as pf
from rxtide.operators import staging as st
from rxtide.plans import jobs
from rxtide.plans.sql_chain import chain_sql
from rxtide.plans.workspace import workspace
from rxtide.session import fresh_dir
from rxtide.sources.claims_zone import ingest_partitions


def claims_raw_load(spark: SparkSession, source_dir: str, years=None, states=None,
                    force: bool = False, zone: str | None = None) -> DataFrame:
    """Load landed claims into a raw zone by (year, state); the manifest of this run.

    Without ``zone`` a new zone folder is used, so the result is a first load.
    """
    ws = workspace(spark, source_dir)
    target = zone or fresh_dir(spark, "raw_zone")
    return ingest_partitions(ws.raw_claims(), target, ws.input("claim_datasets"),
                             years=years, states=states, force=force)


def claims_staging(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed staged claims rows (the staging zone is written on first use)."""
    return workspace(spark, source_dir).staged()


def claims_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Claims rows routed to quarantine, with their raw count and amount text."""
    return workspace(spark, source_dir).quarantine()


def staging_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per (year, state): staged rows, quarantined rows and quarantine percentage."""
    ws = workspace(spark, source_dir)
    # The zone tags each row staged or quarantined, so counting the tags reads
    # only the partition columns and the tag instead of re-parsing every row.
    zone = jobs.read_zone(spark, ws.staging_zone())
    return st.staging_report(zone.withColumn(st.STAGED_FLAG, F.col(jobs.ZONE_COLUMN) == "staged"))


def partition_validation(spark: SparkSession, source_dir: str, max_pct: float = 5.0,
                         enforce: bool = False) -> DataFrame:
    """Quality report of every expected partition; with ``enforce`` a failure raises.

    The report is written to the work folder before the gate is applied.
    """
    ws = workspace(spark, source_dir)
    expected = st.expected_partitions(ws.input("claim_datasets"), ws.raw_claims())
    report = st.validate_partitions(ws.staged(), ws.quarantine(), expected, max_pct)
    path = ws.path("partition_validation")
    report.write.mode("overwrite").parquet(path)
    written = spark.read.parquet(path)
    if enforce:
        st.assert_partitions_pass(written)
    return written


def top_products(spark: SparkSession, source_dir: str, k: int = 10, year=None,
                 state=None) -> DataFrame:
    """Product names with the most visible prescriptions."""
    return pf.top_products(workspace(spark, source_dir).staged(), k, year, state)


def quarterly_trend(spark: SparkSession, source_dir: str, year=None, state=None) -> DataFrame:
    """Visible prescriptions and rows per year and quarter."""
    return pf.quarterly_trend(workspace(spark, source_dir).staged(), year, state)


def suppression_share(spark: SparkSession, source_dir: str, year=None, state=None) -> DataFrame:
    """Staged rows and their percentage by suppression flag."""
    return pf.suppression_share(workspace(spark, source_dir).staged(), year, state)


def channel_split(spark: SparkSession, source_dir: str, year=None, state=None) -> DataFrame:
    """Visible rows and prescriptions per payment channel."""
    return pf.channel_split(workspace(spark, source_dir).staged(), year, state)


def suppression_rate(spark: SparkSession, source_dir: str, by: str = "channel") -> DataFrame:
    """Suppressed share per channel, or per state and channel."""
    return pf.suppression_rate(workspace(spark, source_dir).staged(), by)


def volume_concentration(spark: SparkSession, source_dir: str, cuts=(50, 100, 500), year=None,
                         state=None) -> DataFrame:
    """Name count and volume share of the top 50, 100 and 500 product names."""
    return pf.volume_concentration(workspace(spark, source_dir).staged(), cuts, year, state)


def channel_share_by_state(spark: SparkSession, source_dir: str, year=None) -> DataFrame:
    """Channel shares of each state's visible prescriptions for one year."""
    return pf.channel_share_by_state(workspace(spark, source_dir).staged(), year)


def channel_share_by_quarter(spark: SparkSession, source_dir: str, year=None,
                             state: str = "CA") -> DataFrame:
    """Channel shares of each quarter's visible prescriptions for one year and state."""
    return pf.channel_share_by_quarter(workspace(spark, source_dir).staged(), year, state)


# Independent restatements in DuckDB SQL, compared with the reports by the tests.

CLAIMS_STAGING_SQL = chain_sql("SELECT * FROM staged")

CLAIMS_QUARANTINE_SQL = chain_sql("SELECT * FROM quarantine")

STAGING_REPORT_SQL = chain_sql("""
SELECT year, state, CAST(count_if(_ok) AS BIGINT) AS good, CAST(count_if(NOT _ok) AS BIGINT) AS bad,
  100.0 * count_if(NOT _ok) / greatest(count(*), 1) AS bad_pct
FROM flagged GROUP BY 1, 2""")

PARTITION_VALIDATION_SQL = chain_sql("""
SELECT year, state, staged_rows, quarantined_rows, n_quarters, n_negative, bad_pct,
  NOT (staged_rows = 0 OR n_quarters < 4 OR n_negative > 0 OR coalesce(bad_pct > 5.0, false)) AS passed,
  nullif(concat_ws('; ',
    CASE WHEN staged_rows = 0 THEN 'no staged rows' END,
    CASE WHEN n_quarters < 4 THEN 'fewer than 4 quarters' END,
    CASE WHEN n_negative > 0 THEN 'negative prescription counts' END,
    CASE WHEN coalesce(bad_pct > 5.0, false) THEN 'quarantine rate above 5.0%' END), '') AS problems
FROM r2""", """
expected AS (
  SELECT y.year, s.state FROM (SELECT DISTINCT year FROM claim_datasets) y,
    (SELECT DISTINCT state FROM drug_claims) s),
g AS (SELECT year, state, count(*) AS n, count(DISTINCT quarter) AS nq,
        count_if(number_of_prescriptions < 0) AS nneg FROM staged GROUP BY 1, 2),
b AS (SELECT year, state, count(*) AS n FROM quarantine GROUP BY 1, 2),
r AS (
  SELECT e.year, e.state, CAST(coalesce(g.n, 0) AS BIGINT) AS staged_rows,
    CAST(coalesce(b.n, 0) AS BIGINT) AS quarantined_rows, CAST(coalesce(g.nq, 0) AS BIGINT) AS n_quarters,
    CAST(coalesce(g.nneg, 0) AS BIGINT) AS n_negative
  FROM expected e LEFT JOIN g USING (year, state) LEFT JOIN b USING (year, state)),
r2 AS (SELECT *, CASE WHEN staged_rows + quarantined_rows > 0
                      THEN 100.0 * quarantined_rows / (staged_rows + quarantined_rows) END AS bad_pct FROM r)""")

TOP_PRODUCTS_SQL = chain_sql("""
SELECT product_name, CAST(sum(number_of_prescriptions) AS BIGINT) AS rx,
  round(sum(total_amount_reimbursed) / 1e6, 1) AS spend_millions
FROM visible GROUP BY product_name ORDER BY rx DESC NULLS LAST, product_name LIMIT 10""")

QUARTERLY_TREND_SQL = chain_sql("""
SELECT year, quarter, CAST(sum(number_of_prescriptions) AS BIGINT) AS rx, count(*) AS n_rows
FROM visible GROUP BY 1, 2 ORDER BY year, quarter NULLS LAST""")

SUPPRESSION_SHARE_SQL = chain_sql("""
SELECT suppressed, count(*) AS n_rows, round(100.0 * count(*) / sum(count(*)) OVER (), 1) AS pct
FROM staged GROUP BY suppressed""")

CHANNEL_SPLIT_SQL = chain_sql("""
SELECT utilization_type, count(*) AS n_rows, CAST(sum(number_of_prescriptions) AS BIGINT) AS rx
FROM visible GROUP BY 1""")

SUPPRESSION_RATE_SQL = chain_sql("""
SELECT CAST(NULL AS VARCHAR) AS state, utilization_type, count(*) AS total_rows,
  CAST(sum(CASE WHEN suppressed THEN 1 END) AS BIGINT) AS suppressed_rows,
  round(100.0 * sum(CASE WHEN suppressed THEN 1 END) / count(*), 1) AS pct_suppressed
FROM staged GROUP BY utilization_type""")

VOLUME_CONCENTRATION_SQL = chain_sql("""
SELECT count(*) AS n_names, count_if(rk <= 500) AS n_in_top,
  round(100.0 * sum(rx) FILTER (WHERE rk <= 50) / nullif(sum(rx), 0), 1) AS pct_top_50,
  round(100.0 * sum(rx) FILTER (WHERE rk <= 100) / nullif(sum(rx), 0), 1) AS pct_top_100,
  round(100.0 * sum(rx) FILTER (WHERE rk <= 500) / nullif(sum(rx), 0), 1) AS pct_top_500
FROM ranked""", """
names AS (SELECT product_name, coalesce(sum(number_of_prescriptions), 0) AS rx FROM visible GROUP BY 1),
ranked AS (SELECT *, row_number() OVER (ORDER BY rx DESC, product_name NULLS LAST) AS rk FROM names)""")

CHANNEL_SHARE_BY_STATE_SQL = chain_sql("""
SELECT state, utilization_type, n_rows, CAST(rx AS BIGINT) AS rx,
  round(100.0 * rx / nullif(sum(rx) OVER (PARTITION BY state), 0), 1) AS pct_of_state
FROM agg""", """
yr AS (SELECT max(year) AS y FROM visible),
agg AS (SELECT state, utilization_type, count(*) AS n_rows, sum(number_of_prescriptions) AS rx
        FROM visible WHERE year = (SELECT y FROM yr) GROUP BY 1, 2)""")

CHANNEL_SHARE_BY_QUARTER_SQL = chain_sql("""
SELECT quarter, utilization_type, CAST(rx AS BIGINT) AS rx,
  round(100.0 * rx / nullif(sum(rx) OVER (PARTITION BY quarter), 0), 1) AS pct_of_quarter
FROM agg""", """
yr AS (SELECT max(year) AS y FROM visible),
agg AS (SELECT quarter, utilization_type, sum(number_of_prescriptions) AS rx
        FROM visible WHERE year = (SELECT y FROM yr) AND state = 'CA' GROUP BY 1, 2)""")

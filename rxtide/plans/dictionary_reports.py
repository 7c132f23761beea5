"""Product dictionary, lookup and crosswalk reports over a folder of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rxtide.operators import identity as idn
from rxtide.plans.sql_chain import canonical_sql, chain_sql
from rxtide.plans.workspace import workspace
from rxtide.sources.approvals import approval_summary as summarize_approvals
from rxtide.sources.directory import directory_key_audit as audit_directory_keys


def product_directory_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flattened directory records with their 9-digit product key."""
    return workspace(spark, source_dir).directory()


def directory_key_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Directory rows, rows without a key, and surplus rows per key."""
    return audit_directory_keys(workspace(spark, source_dir).directory())


def approvals_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approval records with parsed dates and normalized ingredient."""
    return workspace(spark, source_dir).approvals()


def approval_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approval rows, distinct ingredients, brand rows and generic rows."""
    return summarize_approvals(workspace(spark, source_dir).approvals())


def code_status_parse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Status, active flag, concept id and name of each code-status reply."""
    return workspace(spark, source_dir).code_status()


def unmatched_code_worklist(spark: SparkSession, source_dir: str) -> DataFrame:
    """Claimed product keys missing from the directory, with the code to look up."""
    return workspace(spark, source_dir).worklist()


def code_history_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """The code history after one incremental run from empty."""
    return workspace(spark, source_dir).history()


def code_resolution_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of looked-up codes that resolved to a concept id."""
    return idn.resolution_hit_rate(workspace(spark, source_dir).history(), "rxcui")


def ndc_crosswalk_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """One crosswalk row per product key (the run fails on a repeated key)."""
    return workspace(spark, source_dir).crosswalk()


def crosswalk_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Crosswalk counts by source and class, total rows and duplicate keys."""
    return idn.crosswalk_audit(workspace(spark, source_dir).crosswalk())


def related_ingredient_parse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ingredient list of each concept-to-ingredient reply."""
    return workspace(spark, source_dir).related()


def concept_ingredient_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """The concept-ingredient table after one incremental run from empty."""
    return workspace(spark, source_dir).concepts()


def ingredient_resolution_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of looked-up concept ids that yielded an ingredient."""
    return idn.resolution_hit_rate(workspace(spark, source_dir).concepts(), "ingredient")


def canonical_ingredient_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct crosswalk drug name with its canonical molecule list."""
    return idn.canonical_names(workspace(spark, source_dir).crosswalk())


def crosswalk_enrichment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Crosswalk rows with their molecule ingredient."""
    return workspace(spark, source_dir).enriched()


def consolidation_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """How far ingredient resolution merges drug names."""
    return idn.consolidation_report(workspace(spark, source_dir).enriched())


def directory_match_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of claimed keys and visible prescriptions the directory covers."""
    ws = workspace(spark, source_dir)
    return idn.match_coverage(ws.staged(), ws.directory())


def top_unmatched_codes(spark: SparkSession, source_dir: str, k: int = 20) -> DataFrame:
    """Largest claimed keys the directory lacks."""
    ws = workspace(spark, source_dir)
    return idn.top_unmatched(ws.staged(), ws.directory(), k)


def match_coverage_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per year, percent of visible prescriptions the directory covers."""
    ws = workspace(spark, source_dir)
    return idn.coverage_by_year(ws.staged(), ws.directory())


def combined_match_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per year and overall, coverage by directory or resolved history keys."""
    ws = workspace(spark, source_dir)
    return idn.combined_coverage(ws.staged(), ws.directory(), ws.history())


def top_drug_names(spark: SparkSession, source_dir: str, k: int = 15) -> DataFrame:
    """Drug names with the most visible prescriptions."""
    ws = workspace(spark, source_dir)
    return idn.top_drug_names(ws.staged(), ws.crosswalk(), k)


def top_ingredients(spark: SparkSession, source_dir: str, k: int = 15) -> DataFrame:
    """Molecules with the most visible prescriptions."""
    ws = workspace(spark, source_dir)
    return idn.top_ingredients(ws.staged(), ws.enriched(), k)


# Independent restatements in DuckDB SQL, compared with the reports by the tests.

PRODUCT_DIRECTORY_LOAD_SQL = chain_sql("SELECT * FROM directory")

DIRECTORY_KEY_AUDIT_SQL = chain_sql("""
SELECT count(*) AS n_rows, count_if(ndc9 IS NULL) AS null_keys,
  (SELECT coalesce(sum(n - 1), 0) FROM (SELECT ndc9, count(*) AS n FROM directory GROUP BY ndc9))
    AS duplicate_keys
FROM directory""")

APPROVALS_LOAD_SQL = chain_sql("SELECT * FROM approvals")

APPROVAL_SUMMARY_SQL = chain_sql("""
SELECT count(*) AS n_rows, count(DISTINCT ingredient) AS n_ingredients,
  count_if(appl_type = 'N') AS n_brand, count_if(appl_type = 'A') AS n_generic FROM approvals""")

CODE_STATUS_PARSE_SQL = chain_sql("SELECT * FROM status_parsed")

UNMATCHED_CODE_WORKLIST_SQL = chain_sql("SELECT * FROM worklist ORDER BY rx DESC NULLS LAST, ndc9")

CODE_HISTORY_REFRESH_SQL = chain_sql("SELECT * FROM history")

CODE_RESOLUTION_RATE_SQL = chain_sql("""
SELECT count(*) AS queried, count(rxcui) AS resolved, 100.0 * count(rxcui) / nullif(count(*), 0) AS pct_resolved
FROM history""")

NDC_CROSSWALK_BUILD_SQL = chain_sql("SELECT * FROM crosswalk")

CROSSWALK_AUDIT_SQL = chain_sql("""
SELECT 'source' AS section, source AS label, count(*) AS n_rows, count_if(drug_name IS NULL) AS n_missing_name,
  CAST(NULL AS BIGINT) AS duplicate_keys FROM crosswalk GROUP BY source
UNION ALL
SELECT 'class', brand_generic, count(*), NULL, NULL FROM crosswalk GROUP BY brand_generic
UNION ALL
SELECT 'total', 'all', count(*), NULL, count(*) - count(DISTINCT ndc9) FROM crosswalk""")

RELATED_INGREDIENT_PARSE_SQL = chain_sql("SELECT * FROM related_parsed")

CONCEPT_INGREDIENT_REFRESH_SQL = chain_sql("SELECT * FROM concepts")

INGREDIENT_RESOLUTION_RATE_SQL = chain_sql("""
SELECT count(*) AS queried, count(ingredient) AS resolved,
  100.0 * count(ingredient) / nullif(count(*), 0) AS pct_resolved FROM concepts""")

CANONICAL_INGREDIENT_NAMES_SQL = chain_sql(
        f"SELECT drug_name, {canonical_sql('drug_name')} AS canonical FROM "
        "(SELECT DISTINCT drug_name FROM crosswalk WHERE drug_name IS NOT NULL)")

CROSSWALK_ENRICHMENT_SQL = chain_sql("SELECT * FROM enriched")

CONSOLIDATION_REPORT_SQL = chain_sql("""
SELECT count(*) AS n_rows, count_if(ingredient IS NULL) AS missing_ingredient,
  count(DISTINCT drug_name) AS distinct_names, count(DISTINCT ingredient) AS distinct_ingredients,
  count(DISTINCT drug_name) - count(DISTINCT ingredient) AS merged FROM enriched""")

DIRECTORY_MATCH_COVERAGE_SQL = chain_sql("""
SELECT count(*) AS n_codes, count_if(matched) AS n_matched,
  round(100.0 * count_if(matched) / nullif(count(*), 0), 1) AS pct_codes,
  round(100.0 * coalesce(sum(rx) FILTER (WHERE matched), 0) / nullif(sum(rx), 0), 1) AS pct_rx
FROM m""", """
k AS (SELECT substr(ndc, 1, 9) AS ndc9, sum(number_of_prescriptions) AS rx FROM visible GROUP BY 1),
m AS (SELECT k.*, k.ndc9 IN (SELECT ndc9 FROM dir_keys) AS matched FROM k)""")

TOP_UNMATCHED_CODES_SQL = chain_sql("""
SELECT substr(ndc, 1, 9) AS ndc9, CAST(sum(number_of_prescriptions) AS BIGINT) AS rx,
  max(product_name) AS product_name, min(year) AS first_year, max(year) AS last_year
FROM visible WHERE substr(ndc, 1, 9) NOT IN (SELECT ndc9 FROM dir_keys)
GROUP BY 1 ORDER BY rx DESC NULLS LAST, ndc9 LIMIT 20""")

MATCH_COVERAGE_BY_YEAR_SQL = chain_sql("""
SELECT year, round(100.0 * sum(number_of_prescriptions) FILTER (WHERE substr(ndc, 1, 9) IN (SELECT ndc9 FROM dir_keys))
  / nullif(sum(number_of_prescriptions), 0), 1) AS pct_rx_matched
FROM visible GROUP BY year ORDER BY year""")

COMBINED_MATCH_COVERAGE_SQL = chain_sql("""
SELECT year, CAST(total_rx AS BIGINT) AS total_rx, CAST(matched_rx AS BIGINT) AS matched_rx,
  round(100.0 * matched_rx / nullif(total_rx, 0), 2) AS pct_rx_matched FROM g ORDER BY year""", """
known AS (SELECT ndc9 FROM dir_keys UNION SELECT ndc9 FROM history WHERE rxcui IS NOT NULL),
v AS (SELECT CAST(year AS VARCHAR) AS year, number_of_prescriptions AS rx,
        substr(ndc, 1, 9) IN (SELECT ndc9 FROM known) AS matched FROM visible),
g AS (SELECT year, sum(rx) AS total_rx, sum(rx) FILTER (WHERE matched) AS matched_rx FROM v GROUP BY year
      UNION ALL
      SELECT 'ALL YEARS', sum(rx), sum(rx) FILTER (WHERE matched) FROM v)""")

TOP_DRUG_NAMES_SQL = chain_sql("""
SELECT x.drug_name, CAST(sum(v.number_of_prescriptions) AS BIGINT) AS rx, count(DISTINCT v.ndc) AS n_ndc11
FROM visible v JOIN crosswalk x ON substr(v.ndc, 1, 9) = x.ndc9
GROUP BY x.drug_name ORDER BY rx DESC NULLS LAST, x.drug_name NULLS LAST LIMIT 15""")

TOP_INGREDIENTS_SQL = chain_sql("""
SELECT e.ingredient, CAST(sum(v.number_of_prescriptions) AS BIGINT) AS rx,
  count(DISTINCT e.drug_name) AS n_name_variants, count(DISTINCT v.ndc) AS n_ndc11
FROM visible v JOIN enriched e ON substr(v.ndc, 1, 9) = e.ndc9
GROUP BY e.ingredient ORDER BY rx DESC NULLS LAST, e.ingredient NULLS LAST LIMIT 15""")

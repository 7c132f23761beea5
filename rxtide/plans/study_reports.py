"""Warehouse, generic-entry and panel reports over a folder of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rxtide.operators import events as ev
from rxtide.operators import features as ft
from rxtide.operators import warehouse as wh
from rxtide.plans import jobs
from rxtide.plans.claims_reports import partition_validation
from rxtide.plans.sql_chain import PANEL_COLUMNS, chain_sql
from rxtide.plans.workspace import workspace
from rxtide.session import fresh_dir

# ---------------------------------------------------------------- warehouse


def warehouse_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """The quarterly fact (dimension and fact are written and checked)."""
    return workspace(spark, source_dir).fact()


def gated_warehouse_release(spark: SparkSession, source_dir: str, root: str | None = None,
                            on_failure: str = "hold", max_pct: float = 5.0) -> DataFrame:
    """Publish the fact rows of the claims partitions that pass validation; the whole release.

    ``root`` is the folder of all releases; without it a new one is used, so held
    partitions have no earlier rows. See :func:`rxtide.plans.jobs.release_fact`.
    """
    report = partition_validation(spark, source_dir, max_pct)
    return jobs.release_fact(workspace(spark, source_dir).fact(), report, root or fresh_dir(spark, "releases"), on_failure)


def drug_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """One keyed row per molecule."""
    return workspace(spark, source_dir).dim()


def warehouse_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Violation counts of the warehouse checks."""
    dim, fact = workspace(spark, source_dir).warehouse()
    return wh.warehouse_checks(fact, dim)


def warehouse_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact rows and distinct molecules."""
    return wh.warehouse_summary(workspace(spark, source_dir).fact())


def series_history(spark: SparkSession, source_dir: str, requests: DataFrame | None = None) -> DataFrame:
    """Quarterly history of requested series (default every series)."""
    dim, fact = workspace(spark, source_dir).warehouse()
    return wh.series_history(fact, dim, requests)


def list_forecastable(spark: SparkSession, source_dir: str, state: str | None = None,
                      k: int = 100, min_quarters: int = 16) -> DataFrame:
    """Per state, top molecules with enough history to forecast."""
    dim, fact = workspace(spark, source_dir).warehouse()
    return wh.list_forecastable(fact, dim, state, k, min_quarters)


# ------------------------------------------------------------------- events


def loe_candidates(spark: SparkSession, source_dir: str, start="2019-01-01",
                   end="2022-12-31") -> DataFrame:
    """Loss-of-exclusivity candidates from approval records."""
    return ev.loe_candidates(workspace(spark, source_dir).approvals(), start, end)


def molecule_quarter_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Prescriptions and amount per molecule and quarter over all states."""
    return workspace(spark, source_dir).totals()


def approval_event_panel(spark: SparkSession, source_dir: str, min_pre_rx: float = 10000) -> DataFrame:
    """Price index around each candidate's first generic approval."""
    return workspace(spark, source_dir).approval_panel(min_pre_rx)


def approval_erosion_study(spark: SparkSession, source_dir: str, min_pre_rx: float = 10000) -> DataFrame:
    """Erosion curve fitted per approval-anchored event."""
    return ev.approval_erosion_fits(workspace(spark, source_dir).approval_panel(min_pre_rx))


def pooled_approval_erosion(spark: SparkSession, source_dir: str, min_pre_rx: float = 10000) -> DataFrame:
    """One erosion curve over every approval-anchored event."""
    return ev.pooled_erosion_fit(workspace(spark, source_dir).approval_panel(min_pre_rx))


def approval_event_trajectory(spark: SparkSession, source_dir: str, t_range=None,
                              min_pre_rx: float = 10000) -> DataFrame:
    """Mean and median price index by quarter offset around approval."""
    return ev.event_trajectory(workspace(spark, source_dir).approval_panel(min_pre_rx), t_range)


def generic_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Generic share per candidate molecule and quarter."""
    return workspace(spark, source_dir).shares()


def observed_entry(spark: SparkSession, source_dir: str, threshold: float = 0.10,
                   runway: int = 4) -> DataFrame:
    """First quarter of generic share at the threshold, and the cohort."""
    return ev.observed_entry(workspace(spark, source_dir).shares(), threshold, runway)


def entry_event_panel(spark: SparkSession, source_dir: str, min_pre_rx: float = 10000) -> DataFrame:
    """Price index and shares around observed generic entry."""
    return workspace(spark, source_dir).entry_panel(min_pre_rx)


def generic_entry_study(spark: SparkSession, source_dir: str) -> DataFrame:
    """Erosion curve per launched molecule anchored on observed entry."""
    return workspace(spark, source_dir).entry_fits()


def pooled_entry_erosion(spark: SparkSession, source_dir: str, min_pre_rx: float = 10000) -> DataFrame:
    """One erosion curve over every launched molecule's post-entry points."""
    return ev.pooled_erosion_fit(workspace(spark, source_dir).entry_panel(min_pre_rx))


def entry_event_trajectory(spark: SparkSession, source_dir: str, t_range=None,
                           min_pre_rx: float = 10000) -> DataFrame:
    """Mean and median price index by quarters since observed entry."""
    return ev.event_trajectory(workspace(spark, source_dir).entry_panel(min_pre_rx), t_range)


def state_observed_entry(spark: SparkSession, source_dir: str, threshold: float = 0.10) -> DataFrame:
    """First quarter of generic take-up per state and molecule, and its lag behind the nation."""
    ws = workspace(spark, source_dir)
    state_shares = ev.generic_share(ws.staged(), ws.enriched(), ws.candidates(), by=("state",))
    return ev.state_observed_entry(state_shares, ws.entries(), threshold)


def entry_competition_curve(spark: SparkSession, source_dir: str,
                            min_pre_rx: float = 10000) -> DataFrame:
    """Per launched molecule, the slope of the post-entry price index per generic labeler."""
    ws = workspace(spark, source_dir)
    labelers = ev.generic_labelers(ws.staged(), ws.enriched())
    return ev.entry_competition_curve(ws.entry_panel(min_pre_rx), labelers)


def state_entry_erosion(spark: SparkSession, source_dir: str, min_pre_rx: float = 1000) -> DataFrame:
    """Erosion curve per state and launched molecule, anchored on national observed entry.

    Shows how far and how fast prices fall after generic entry in each state.
    """
    ws = workspace(spark, source_dir)
    state_shares = ev.generic_share(ws.staged(), ws.enriched(), ws.candidates(), by=("state",))
    panel = ev.state_entry_panel(state_shares, ws.entries(), min_pre_rx)
    return ev.state_entry_erosion_fits(panel)


def state_price_dispersion(spark: SparkSession, source_dir: str, min_states: int = 2) -> DataFrame:
    """Spread of price per prescription across states, per molecule and quarter."""
    dim, fact = workspace(spark, source_dir).warehouse()
    return wh.state_price_dispersion(fact, dim, min_states)


def suppression_bias(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per molecule, the share of state-quarter cells hidden by small-cell suppression."""
    dim, fact = workspace(spark, source_dir).warehouse()
    return wh.suppression_bias(fact, dim)


def molecule_labeler_concentration(spark: SparkSession, source_dir: str) -> DataFrame:
    """Labeler count, Herfindahl index and top labeler share per molecule and quarter."""
    ws = workspace(spark, source_dir)
    return ev.labeler_concentration(ws.staged(), ws.enriched())


def unlaunched_price_drift(spark: SparkSession, source_dir: str, min_rx: float = 10000) -> DataFrame:
    """Late-to-early price ratio of molecules without observed entry."""
    ws = workspace(spark, source_dir)
    return ev.unlaunched_price_drift(ws.shares(), ws.entries(), min_rx)


# -------------------------------------------------------------------- panel


def modeling_panel_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """The forecasting panel (written once per run)."""
    return workspace(spark, source_dir).panel()


def top_molecule_panel(spark: SparkSession, source_dir: str, n: int = 500) -> DataFrame:
    """Fact rows of the molecules with the most prescriptions."""
    dim, fact = workspace(spark, source_dir).warehouse()
    return ft.top_n_panel(fact, dim, n)


def complete_series(spark: SparkSession, source_dir: str, n: int = 500) -> DataFrame:
    """Kept series expanded to the full quarterly spine."""
    dim, fact = workspace(spark, source_dir).warehouse()
    return ft.complete_series(ft.top_n_panel(fact, dim, n))


def series_lag_features(spark: SparkSession, source_dir: str, n: int = 500) -> DataFrame:
    """Lag, rolling, calendar and fold features on the complete spine."""
    dim, fact = workspace(spark, source_dir).warehouse()
    return ft.lag_features(ft.complete_series(ft.top_n_panel(fact, dim, n)))


def entry_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Entry quarter, post-entry flag and quarters since entry per panel row."""
    return workspace(spark, source_dir).panel().select(
        "state", "ingredient", "quarter_idx", "entry_q", "generic_entry_occurred",
        "quarters_since_entry")


def momentum_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Momentum and drift features per panel row."""
    return ft.momentum_features(workspace(spark, source_dir).panel()).select(
        "state", "ingredient", "quarter_idx", "y_mom1", "y_mom4", "y_drift")


def panel_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts of series, entries, post-entry rows, rows and test rows."""
    return ft.panel_summary(workspace(spark, source_dir).panel())


# Independent restatements in DuckDB SQL, compared with the reports by the tests.

WAREHOUSE_BUILD_SQL = chain_sql("SELECT * FROM fact")

DRUG_DIMENSION_SQL = chain_sql("SELECT * FROM dim")

WAREHOUSE_CHECKS_SQL = chain_sql("""
SELECT 'dim_key_not_null' AS "check", count_if(drug_key IS NULL) AS violations FROM dim
UNION ALL SELECT 'dim_key_unique', count(*) - count(DISTINCT drug_key) - count_if(drug_key IS NULL) FROM dim
UNION ALL SELECT 'fact_grain_unique', count(*) - (SELECT count(*) FROM (SELECT DISTINCT state, drug_key, year, quarter FROM fact)) FROM fact
UNION ALL SELECT 'fact_orphan_drug', count(*) FROM fact WHERE drug_key NOT IN (SELECT drug_key FROM dim WHERE drug_key IS NOT NULL)
UNION ALL SELECT 'fact_quarter_range', count_if(NOT quarter BETWEEN 1 AND 4) FROM fact""".replace(
        "SELECT 'dim_key_not_null'", "SELECT *, violations = 0 AS passed FROM (SELECT 'dim_key_not_null'", 1)
        + ")")

WAREHOUSE_SUMMARY_SQL = chain_sql("SELECT count(*) AS fact_rows, count(DISTINCT drug_key) AS molecules FROM fact")

SERIES_HISTORY_SQL = chain_sql("""
SELECT state, ingredient, year, quarter, quarter_idx, prescriptions FROM fact_ing
ORDER BY state, ingredient, quarter_idx""")

LIST_FORECASTABLE_SQL = chain_sql("""
SELECT state, ingredient, n_quarters, total_rx FROM (
  SELECT *, row_number() OVER (PARTITION BY state ORDER BY total_rx DESC, ingredient) AS rk FROM (
    SELECT state, ingredient, count(*) AS n_quarters, CAST(sum(prescriptions) AS BIGINT) AS total_rx
    FROM fact_ing GROUP BY 1, 2 HAVING count(*) >= 16 AND sum(prescriptions) IS NOT NULL))
WHERE rk <= 100 ORDER BY state, total_rx DESC, ingredient""")

LOE_CANDIDATES_SQL = chain_sql("SELECT * FROM candidates ORDER BY first_generic_approval, ingredient")

MOLECULE_QUARTER_TOTALS_SQL = chain_sql("SELECT * FROM totals")

APPROVAL_EVENT_PANEL_SQL = chain_sql("SELECT * FROM approval_panel")

APPROVAL_EVENT_TRAJECTORY_SQL = chain_sql("""
SELECT t, round_even(avg(price_index), 3) AS mean_index, round_even(median(price_index), 3) AS median_index,
  count(price_index) AS n FROM approval_panel GROUP BY t ORDER BY t""")

GENERIC_SHARE_SQL = chain_sql("SELECT * FROM shares_x")

OBSERVED_ENTRY_SQL = chain_sql("SELECT * FROM entries_x")

ENTRY_EVENT_PANEL_SQL = chain_sql("SELECT * FROM entry_panel")

ENTRY_EVENT_TRAJECTORY_SQL = chain_sql("""
SELECT t, round_even(avg(price_index), 3) AS mean_index, round_even(median(price_index), 3) AS median_index,
  count(price_index) AS n FROM entry_panel GROUP BY t ORDER BY t""")

UNLAUNCHED_PRICE_DRIFT_SQL = chain_sql("""
SELECT ingredient, ea / er AS early_price, la / lr AS late_price, round_even((la / lr) / (ea / er), 3) AS price_drift
FROM per WHERE er > 0 AND lr > 0 AND mrx >= 10000 ORDER BY price_drift DESC NULLS LAST, ingredient""", """
rows_ AS (
  SELECT s.*, row_number() OVER (PARTITION BY ingredient ORDER BY quarter_idx) AS pos,
    count(*) OVER (PARTITION BY ingredient) AS n
  FROM shares_x s WHERE ingredient IN (SELECT ingredient FROM entries_x WHERE cohort = 'unlaunched')),
per AS (
  SELECT ingredient, sum(amt) FILTER (WHERE pos <= 4) AS ea, sum(rx) FILTER (WHERE pos <= 4) AS er,
    sum(amt) FILTER (WHERE pos > n - 4) AS la, sum(rx) FILTER (WHERE pos > n - 4) AS lr, avg(rx) AS mrx
  FROM rows_ GROUP BY ingredient)""")

TOP_MOLECULE_PANEL_SQL = chain_sql("SELECT * FROM top_panel")

COMPLETE_SERIES_SQL = chain_sql("SELECT * FROM complete")

SERIES_LAG_FEATURES_SQL = chain_sql("""
SELECT state, ingredient, quarter_idx, year, quarter, prescriptions, n_suppressed_rows, y, y_lag1, y_lag2,
  y_lag3, y_lag4, y_lag8, y_rollmean4, y_rollstd4, covid_shock, q2, q3, q4, fold FROM lagged""")

MODELING_PANEL_BUILD_SQL = chain_sql(f"SELECT {PANEL_COLUMNS} FROM panel")

ENTRY_FEATURES_SQL = chain_sql("""
SELECT state, ingredient, quarter_idx, entry_q, generic_entry_occurred, quarters_since_entry FROM panel""")

MOMENTUM_FEATURES_SQL = chain_sql("""
SELECT state, ingredient, quarter_idx, y_lag1 - y_lag2 AS y_mom1, y_lag1 - y_lag4 AS y_mom4,
  y_rollmean4 - y_lag8 AS y_drift FROM panel""")

PANEL_SUMMARY_SQL = chain_sql("""
SELECT count(DISTINCT (state, ingredient)) AS n_series,
  count(DISTINCT (state, ingredient)) FILTER (WHERE entry_q IS NOT NULL) AS n_series_with_entry,
  count_if(generic_entry_occurred = 1) AS post_entry_rows, count(*) AS n_rows, count_if(fold >= 0) AS test_rows
FROM panel""")

MOLECULE_LABELER_CONCENTRATION_SQL = chain_sql("""
SELECT ingredient, quarter_idx, count(*) AS n_labelers, CAST(sum(lrx) AS BIGINT) AS rx,
  10000.0 * sum(CAST(lrx AS DOUBLE) * CAST(lrx AS DOUBLE)) / (CAST(sum(lrx) AS DOUBLE) * CAST(sum(lrx) AS DOUBLE)) AS hhi,
  CAST(max(lrx) AS DOUBLE) / CAST(sum(lrx) AS DOUBLE) AS top_share
FROM per_labeler WHERE lrx > 0 GROUP BY ingredient, quarter_idx""", """
per_labeler AS (
  SELECT e.ingredient, (v.year - 2018) * 4 + v.quarter - 1 AS quarter_idx, v.labeler_code,
    sum(v.number_of_prescriptions) AS lrx
  FROM visible v JOIN enriched e ON substr(v.ndc, 1, 9) = e.ndc9
  WHERE v.quarter IS NOT NULL AND e.ingredient IS NOT NULL
  GROUP BY 1, 2, 3)""")

STATE_PRICE_DISPERSION_SQL = chain_sql("""
SELECT ingredient, quarter_idx, count(*) AS n_states, avg(price) AS mean_price,
  stddev_samp(price) / nullif(avg(price), 0) AS cv,
  CASE WHEN min(price) > 0 THEN max(price) / min(price) END AS max_min_ratio
FROM priced GROUP BY ingredient, quarter_idx HAVING count(*) >= 2""", """
priced AS (
  SELECT ingredient, quarter_idx, amount_reimbursed / prescriptions AS price
  FROM fact_ing WHERE prescriptions > 0 AND amount_reimbursed IS NOT NULL)""")

SUPPRESSION_BIAS_SQL = chain_sql("""
SELECT ingredient, count(*) AS n_cells, count_if(prescriptions IS NULL) AS n_suppressed_cells,
  round(100.0 * count_if(prescriptions IS NULL) / count(*), 1) AS suppressed_cell_pct,
  CAST(sum(n_suppressed_rows) AS BIGINT) AS n_suppressed_rows,
  CAST(sum(prescriptions) AS BIGINT) AS visible_rx
FROM fact_ing GROUP BY ingredient ORDER BY suppressed_cell_pct DESC, ingredient""")

STATE_OBSERVED_ENTRY_SQL = chain_sql("""
SELECT p.state, p.ingredient, p.state_entry_q, x.entry_q AS national_entry_q,
  CAST(p.state_entry_q - x.entry_q AS INTEGER) AS lag_q
FROM st_entry p LEFT JOIN entries_x x USING (ingredient)""", """
st_shares AS (
  SELECT v.state, e.ingredient, CAST((v.year - 2018) * 4 + v.quarter - 1 AS INTEGER) AS quarter_idx,
    sum(v.number_of_prescriptions) AS rx,
    coalesce(sum(v.number_of_prescriptions) FILTER (WHERE e.brand_generic = 'generic'), 0) AS rx_generic
  FROM visible v JOIN enriched e ON substr(v.ndc, 1, 9) = e.ndc9
  WHERE v.quarter IS NOT NULL AND e.ingredient IN (SELECT ingredient FROM cand_mol)
  GROUP BY 1, 2, 3),
st_entry AS (
  SELECT state, ingredient, CAST(min(quarter_idx) FILTER (
    WHERE CAST(rx_generic AS DOUBLE) / nullif(CAST(rx AS DOUBLE), 0) >= 0.1) AS INTEGER) AS state_entry_q
  FROM st_shares GROUP BY state, ingredient)""")

ENTRY_COMPETITION_CURVE_SQL = chain_sql("""
SELECT p.ingredient, count(*) AS n_points,
  avg(CAST(coalesce(g.n, 0) AS DOUBLE)) AS mean_generic_labelers,
  CAST(max(coalesce(g.n, 0)) AS BIGINT) AS max_generic_labelers,
  regr_slope(p.price_index, CAST(coalesce(g.n, 0) AS DOUBLE)) AS slope_per_labeler
FROM entry_panel p LEFT JOIN gen_lab g USING (ingredient, quarter_idx)
WHERE p.t >= 0 AND p.price_index IS NOT NULL
GROUP BY p.ingredient""", """
gen_lab AS (
  SELECT ingredient, quarter_idx, count(*) AS n FROM (
    SELECT e.ingredient, CAST((v.year - 2018) * 4 + v.quarter - 1 AS INTEGER) AS quarter_idx,
      v.labeler_code, sum(v.number_of_prescriptions) AS lrx
    FROM visible v JOIN enriched e ON substr(v.ndc, 1, 9) = e.ndc9
    WHERE v.quarter IS NOT NULL AND e.ingredient IS NOT NULL AND e.brand_generic = 'generic'
    GROUP BY 1, 2, 3)
  WHERE lrx > 0 GROUP BY 1, 2)""")

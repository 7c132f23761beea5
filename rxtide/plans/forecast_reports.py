"""Backtests, scores and served forecasts over a folder of input tables.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxtide.functions.calendar import EPOCH_YEAR
from rxtide.operators import events as ev
from rxtide.operators import features as ft
from rxtide.operators import forecasting as fc
from rxtide.operators import trees
from rxtide.operators import warehouse as wh
from rxtide.operators.features import SERIES
from rxtide.plans.sql_chain import chain_sql
from rxtide.plans.workspace import Workspace, workspace


def naive_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Naive one-step forecasts of the test quarters."""
    return fc.predict_naive(workspace(spark, source_dir).panel())


def seasonal_naive_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Seasonal naive one-step forecasts of the test quarters."""
    return fc.predict_seasonal_naive(workspace(spark, source_dir).panel())


def mase_scales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-series MASE scale from the pre-test seasonal differences."""
    return fc.mase_scale(workspace(spark, source_dir).panel())


def backtest_predictions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stacked naive and seasonal-naive predictions with scaled errors."""
    return fc.baseline_backtest(workspace(spark, source_dir).panel())


def model_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """MASE, sMAPE and prediction count per baseline model."""
    return fc.score_models(backtest_predictions(spark, source_dir))


def error_by_volume_tier(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean scaled error per model and series volume tier."""
    return fc.error_by_volume_tier(backtest_predictions(spark, source_dir))


def forecast_scores_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """MASE, sMAPE and prediction count per baseline model and state: where each model wins."""
    return fc.score_models(backtest_predictions(spark, source_dir), by=("state",))


def training_rows(spark: SparkSession, source_dir: str, test_q: int = 20,
                  downweight_2020: bool = False) -> DataFrame:
    """Rows usable to train a one-step model for ``test_q``, with weights."""
    rows = fc.training_rows(workspace(spark, source_dir).panel(), test_q, downweight_2020)
    return rows.select("state", "ingredient", "quarter_idx", "weight")


def ets_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Holt-Winters one-step forecasts for every series and fold."""
    return fc.predict_ets(workspace(spark, source_dir).panel())


def global_tree_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Boosted-tree one-step forecasts (baseline configuration) for every fold."""
    cfg = trees.ABLATIONS[0]
    return trees.predict_global_gbt(workspace(spark, source_dir).panel(), cfg)


def forecast_backtest(spark: SparkSession, source_dir: str) -> DataFrame:
    """All four models over the folds, scored; predictions are written to the work folder."""
    ws = workspace(spark, source_dir)
    panel = ws.panel()
    cfg = trees.ABLATIONS[0]
    preds = fc.backtest(panel, {
        "naive": fc.predict_naive,
        "seasonal_naive": fc.predict_seasonal_naive,
        "ets": fc.predict_ets,
        "gbt_global": lambda p: trees.predict_global_gbt(p, cfg),
    })
    path = ws.path("backtest_predictions")
    preds.write.mode("overwrite").parquet(path)
    return fc.score_models(spark.read.parquet(path))


def backtest_by_test_year(spark: SparkSession, source_dir: str, first_year: int = 2021) -> DataFrame:
    """Scores of the naive models and Holt-Winters in every landed year from ``first_year`` on.

    The test years follow the table of claim datasets, so a new year is tested once it
    lands. Predictions and scores are written to the work folder.
    """
    ws = workspace(spark, source_dir)
    listed = ws.input("claim_datasets").select(F.col("year").cast("int").alias("year")).where(F.col("year") >= first_year).distinct()
    years = sorted(r["year"] for r in listed.collect())  # one row per claims year
    dim, fact = ws.warehouse()
    n_quarters = 4 * (max([first_year, *years]) - EPOCH_YEAR + 1)
    series = ft.complete_series(ft.top_n_panel(fact, dim), n_quarters)
    predictions = _written(ws, "test_year_predictions", fc.year_backtest(series, years))
    return _written(ws, "test_year_scores", fc.scores_by_test_year(predictions))


def suppression_sensitivity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total demand and backtest scores for the lowest and highest counts that suppression can hide."""
    return fc.suppression_sensitivity(workspace(spark, source_dir).panel())


def generic_entry_savings(spark: SparkSession, source_dir: str, entry_quarter: int = 24, steps: int = 8,
                          min_pre_rx: float = 10000) -> DataFrame:
    """Spending saved per series and quarter if generics entered brand-only molecules in ``entry_quarter``."""
    ws = workspace(spark, source_dir)
    dim, fact = ws.warehouse()
    history = wh.fact_with_ingredient(fact, dim)
    # A series must have sold in the year before entry, so its forecasts start there at the earliest.
    forecasts = fc.forecast_with_intervals(history, horizon=steps + 3)
    shares = ev.generic_share(ws.staged(), ws.enriched(), None)
    return fc.generic_entry_savings(shares, history, forecasts, ws.entry_panel(min_pre_rx), entry_quarter, steps)


def _written(ws: Workspace, name: str, df: DataFrame) -> DataFrame:
    path = ws.path(name)
    df.write.mode("overwrite").parquet(path)
    return ws.spark.read.parquet(path)


def _tree_scores(panel: DataFrame, configs,
                 parallel_configs: int = 4) -> tuple[DataFrame, DataFrame]:
    """Stacked, scaled predictions of several tree configurations.

    Configurations are fitted from concurrent threads (each also fits its
    folds concurrently); the fits are seeded, so the order does not matter.
    """
    scales = fc.mase_scale(panel)

    def run(cfg):
        return fc.attach_scale(trees.predict_global_gbt(panel, cfg),
                               scales, cfg.name)

    with ThreadPoolExecutor(max_workers=max(1, parallel_configs)) as pool:
        parts = list(pool.map(run, configs))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out, scales


def ablation_study(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tree backtest under the eight configurations: overall and per-fold MASE."""
    ws = workspace(spark, source_dir)
    preds, _ = _tree_scores(ws.panel(), trees.ABLATIONS)
    path = ws.path("ablation_predictions")
    preds.write.mode("overwrite").parquet(path)
    rows = spark.read.parquet(path).where(F.col("mase_scale") > 0)
    overall = rows.groupBy("model").agg(F.round(F.avg("ase"), 3).alias("mase"))
    per_fold = (rows.groupBy("model").pivot("fold", [0, 1, 2, 3])
                .agg(F.round(F.avg("ase"), 3)))
    for f in range(4):
        per_fold = per_fold.withColumnRenamed(str(f), f"fold{f}")
    return (overall.join(per_fold, "model", "left")
            .withColumnRenamed("model", "experiment").orderBy("experiment"))


def entry_feature_experiment(spark: SparkSession, source_dir: str, radius: int = 4) -> DataFrame:
    """Small down-weighted trees with and without entry features, overall and near entry."""
    ws = workspace(spark, source_dir)
    panel = ws.panel()
    preds, _ = _tree_scores(panel, trees.ENTRY_EXPERIMENT)
    entry = panel.select(*SERIES, "quarter_idx", "entry_q")
    rows = (preds.join(entry, [*SERIES, "quarter_idx"], "left")
            .where(F.col("mase_scale") > 0))
    near = F.col("entry_q").isNotNull() & (F.abs(F.col("quarter_idx") - F.col("entry_q")) <= radius)
    return rows.groupBy("model").agg(
        F.round(F.avg("ase"), 3).alias("mase"),
        F.round(F.avg(F.when(near, F.col("ase"))), 3).alias("mase_near_entry"),
        F.count_if(near).alias("n_near_entry"),
        F.count_distinct(F.when(near, F.struct(*SERIES))).alias("n_series_near_entry"),
    ).withColumnRenamed("model", "experiment").orderBy("experiment")


def demand_forecast_intervals(spark: SparkSession, source_dir: str, horizon: int = 8,
                              min_obs: int = 12) -> DataFrame:
    """Forecasts with 95% bands for every series with enough observations."""
    dim, fact = workspace(spark, source_dir).warehouse()
    return fc.forecast_with_intervals(wh.series_history(fact, dim), horizon, min_obs)


def interval_coverage(spark: SparkSession, source_dir: str, cutoff: int = 20, horizon: int = 4,
                      min_obs: int = 12) -> DataFrame:
    """Calibration of the interval forecasts on quarters held out from the fit.

    Every series is forecast from its history before ``cutoff`` (the first
    test quarter) exactly as the served forecasts are made; the bands are then
    scored against the observed counts from ``cutoff`` on, per step ahead.
    A well-calibrated 95% band covers about 95% of them.
    """
    dim, fact = workspace(spark, source_dir).warehouse()
    history = wh.series_history(fact, dim)
    train = history.where(F.col("quarter_idx") < cutoff)
    forecasts = fc.forecast_with_intervals(train, horizon, min_obs)
    return fc.band_coverage(forecasts, history.where(F.col("quarter_idx") >= cutoff))


def entry_price_scenario(spark: SparkSession, source_dir: str, assumptions: DataFrame | None = None,
                         curve=fc.DEFAULT_ENTRY_CURVE) -> DataFrame:
    """Expected price index after an assumed entry quarter (default 24 for every listed series)."""
    if assumptions is None:
        dim, fact = workspace(spark, source_dir).warehouse()
        assumptions = wh.list_forecastable(fact, dim).select(
            *SERIES, F.lit(24).alias("entry_quarter"))
    return fc.entry_scenario(assumptions, curve)


def forecast_service_batch(spark: SparkSession, source_dir: str, horizon: int = 8,
                           entry_quarter: int | None = 24) -> DataFrame:
    """Per series: its history, interval forecasts and optional entry price scenario.

    One row per series with nested arrays, so a request becomes a key lookup
    on this table instead of a model fit. Each array is bounded by the
    calendar (quarters of history, forecast steps, scenario steps).
    """
    dim, fact = workspace(spark, source_dir).warehouse()
    history = wh.series_history(fact, dim)
    hist = history.groupBy(*SERIES).agg(F.array_sort(F.collect_list(
        F.struct("quarter_idx", "year", "quarter", "prescriptions"))).alias("history"))
    fcst = fc.forecast_with_intervals(history, horizon).groupBy(*SERIES).agg(
        F.array_sort(F.collect_list(F.struct(
            "quarter_idx", "h", "year", "quarter", "forecast_rx", "lo95", "hi95", "method")))
        .alias("forecast"))
    out = hist.join(fcst, list(SERIES), "left")
    if entry_quarter is not None:
        assumptions = hist.select(*SERIES, F.lit(entry_quarter).alias("entry_quarter"))
        scen = fc.entry_scenario(assumptions).groupBy(*SERIES).agg(
            F.array_sort(F.collect_list(F.struct("t", "quarter_idx", "price_index")))
            .alias("entry_scenario"))
        out = out.join(scen, list(SERIES), "left")
    return out.orderBy(*SERIES)


# Independent restatements in DuckDB SQL, compared with the reports by the tests.

NAIVE_FORECAST_SQL = chain_sql("SELECT * FROM naive")

SEASONAL_NAIVE_FORECAST_SQL = chain_sql("SELECT * FROM snaive")

MASE_SCALES_SQL = chain_sql("SELECT * FROM scales")

BACKTEST_PREDICTIONS_SQL = chain_sql("SELECT * FROM backtest")

MODEL_SCORES_SQL = chain_sql("""
SELECT model, round(avg(ase) FILTER (WHERE mase_scale > 0), 3) AS mase,
  round(100.0 * avg(abs(prescriptions - y_pred) / ((abs(prescriptions) + abs(y_pred)) / 2))
        FILTER (WHERE (abs(prescriptions) + abs(y_pred)) / 2 > 0), 2) AS smape,
  count(*) AS n_preds
FROM backtest GROUP BY model ORDER BY model""")

FORECAST_SCORES_BY_STATE_SQL = chain_sql("""
SELECT model, state, round(avg(ase) FILTER (WHERE mase_scale > 0), 3) AS mase,
  round(100.0 * avg(abs(prescriptions - y_pred) / ((abs(prescriptions) + abs(y_pred)) / 2))
        FILTER (WHERE (abs(prescriptions) + abs(y_pred)) / 2 > 0), 2) AS smape,
  count(*) AS n_preds
FROM backtest GROUP BY model, state ORDER BY model, state""")

ERROR_BY_VOLUME_TIER_SQL = chain_sql("""
SELECT model, tier, round(avg(ase), 3) AS mase, count(*) AS n_rows FROM t GROUP BY 1, 2 ORDER BY 1, 2""", """
r AS (SELECT *, sum(prescriptions) OVER (PARTITION BY state, ingredient) AS vol FROM backtest WHERE mase_scale > 0),
e AS (SELECT quantile_cont(vol, 0.5) AS p50, quantile_cont(vol, 0.9) AS p90 FROM r),
t AS (SELECT r.*, CASE WHEN vol <= p50 THEN 'small' WHEN vol <= p90 THEN 'mid' ELSE 'large' END AS tier FROM r, e)""")

TRAINING_ROWS_SQL = chain_sql("""
SELECT state, ingredient, quarter_idx, 1.0 AS weight FROM panel
WHERE quarter_idx < 20 AND y IS NOT NULL AND y_lag1 IS NOT NULL""")

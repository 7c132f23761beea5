"""Forecasting and evaluation over the modeling panel.

Baselines (naive, seasonal naive) are window lags over one series window.
Holt-Winters runs in pandas functions over one array row per series: one
shuffle by series feeds every fold, a series holds a few dozen quarters, and
each Arrow batch fits its many series together in equal-length chunks. The
tree model is an MLlib gradient-boosted regressor fitted once per fold across
all series. Scores are plain aggregates.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from rxtide.functions.calendar import quarter_of_index, year_of_index
from rxtide.operators import holt_winters
from rxtide.operators.features import FIRST_TEST_QUARTER, SERIES, series_window
from rxtide.session import ship_package

PREDICTION_COLUMNS = ("model", "fold", "state", "ingredient", "quarter_idx", "prescriptions",
                      "y_pred", "mase_scale", "ase")


# ------------------------------------------------------------ baselines

def _lagged(panel: DataFrame, k: int) -> DataFrame:
    w = series_window()
    out = panel.withColumn("y_pred", F.lag("prescriptions", k).over(w).cast("double"))
    return out.where(F.col("fold") >= 0).select(
        *SERIES, "quarter_idx", "fold", "prescriptions", "y_pred")


def predict_naive(panel: DataFrame) -> DataFrame:
    """The count exactly one quarter earlier (NULL gap stays NULL)."""
    return _lagged(panel, 1)


def predict_seasonal_naive(panel: DataFrame) -> DataFrame:
    """The count exactly four quarters earlier."""
    return _lagged(panel, 4)


def mase_scale(panel: DataFrame, first_test_quarter: int = FIRST_TEST_QUARTER) -> DataFrame:
    """Per series, mean |rx[q] - rx[q-4]| over quarters 4..first_test-1 with both present."""
    w = series_window()
    diff = F.abs(F.col("prescriptions") - F.lag("prescriptions", 4).over(w))
    d = panel.withColumn("_d", diff).where(
        F.col("quarter_idx").between(4, first_test_quarter - 1))
    return d.groupBy(*SERIES).agg(F.avg("_d").alias("mase_scale"))


def attach_scale(predictions: DataFrame, scales: DataFrame, model: str | None = None) -> DataFrame:
    """Drop rows without actual or prediction, join the series scale, add ``ase``."""
    p = predictions
    if model is not None:
        p = p.withColumn("model", F.lit(model))
    p = p.where(F.col("prescriptions").isNotNull() & F.col("y_pred").isNotNull())
    p = p.join(scales, list(SERIES), "left")
    ase = F.try_divide(F.abs(F.col("prescriptions") - F.col("y_pred")),
                       F.nullif(F.col("mase_scale"), F.lit(0.0)))
    return p.withColumn("ase", ase).select(*PREDICTION_COLUMNS)


def backtest(panel: DataFrame, models: dict) -> DataFrame:
    """Stack one-step predictions of several models over the folds, with scaled errors.

    ``models`` maps a model name to a function ``panel -> predictions`` that
    returns state, ingredient, quarter_idx, fold, prescriptions and y_pred.
    """
    scales = mase_scale(panel)
    out = None
    for name, fn in models.items():
        part = attach_scale(fn(panel), scales, name)
        out = part if out is None else out.unionByName(part)
    return out


def baseline_backtest(panel: DataFrame) -> DataFrame:
    """Naive and seasonal-naive predictions over the four folds."""
    return backtest(panel, {"naive": predict_naive, "seasonal_naive": predict_seasonal_naive})


def score_models(predictions: DataFrame, by=()) -> DataFrame:
    """Per model (and ``by`` columns): MASE (rows with scale > 0, 3 dp), sMAPE (2 dp), count."""
    a, p = F.col("prescriptions"), F.col("y_pred")
    d = (F.abs(a) + F.abs(p)) / 2
    keys = ["model", *by]
    return predictions.groupBy(*keys).agg(
        F.round(F.avg(F.when(F.col("mase_scale") > 0, F.col("ase"))), 3).alias("mase"),
        F.round(F.lit(100.0) * F.avg(F.when(d > 0, F.abs(a - p) / d)), 2).alias("smape"),
        F.count(F.lit(1)).alias("n_preds"),
    ).orderBy(*keys)


def volume_tier_edges(predictions: DataFrame) -> tuple[float | None, float | None]:
    """The 50th and 90th percentiles of series volume over prediction rows with scale > 0.

    Each series is reduced to one row (its volume and its number of rows) and
    the exact interpolated percentiles are taken with the row count as the
    frequency, which equals the percentile over rows. The aggregate holds one
    entry per distinct volume; only the two edges reach the driver.
    """
    per_series = predictions.where(F.col("mase_scale") > 0).groupBy(*SERIES).agg(
        F.sum("prescriptions").cast("double").alias("_vol"), F.count(F.lit(1)).alias("_n"))
    row = per_series.agg(F.percentile("_vol", F.array(F.lit(0.5), F.lit(0.9)), F.col("_n"))
                         .alias("_edges")).first()
    edges = row["_edges"] if row is not None else None
    return (edges[0], edges[1]) if edges else (None, None)


def error_by_volume_tier(predictions: DataFrame) -> DataFrame:
    """Mean scaled error per model and volume tier (cut at p50 and p90 of series volume).

    Volume sums a series' actuals over every model and fold; each row carries
    it, and the edges are exact interpolated percentiles over those rows
    (:func:`volume_tier_edges`). Tiers are right-closed: small up to p50, mid
    up to p90, large above.
    """
    p50, p90 = volume_tier_edges(predictions)
    rows = predictions.where(F.col("mase_scale") > 0)
    rows = rows.withColumn("_vol", F.sum("prescriptions").over(Window.partitionBy(*SERIES)))
    tier = (F.when(F.col("_vol") <= F.lit(p50).cast("double"), F.lit("small"))
            .when(F.col("_vol") <= F.lit(p90).cast("double"), F.lit("mid"))
            .otherwise(F.lit("large")))
    return rows.withColumn("tier", tier).groupBy("model", "tier").agg(
        F.round(F.avg("ase"), 3).alias("mase"), F.count(F.lit(1)).alias("n_rows"),
    ).orderBy("model", "tier")


def training_rows(panel: DataFrame, test_q: int = FIRST_TEST_QUARTER,
                  downweight_2020: bool = False, weight_2020: float = 0.2) -> DataFrame:
    """Rows before ``test_q`` with a target and a first lag, plus a sample weight."""
    rows = panel.where((F.col("quarter_idx") < test_q) & F.col("y").isNotNull()
                       & F.col("y_lag1").isNotNull())
    w = F.lit(1.0)
    if downweight_2020:
        w = F.when(F.col("year") == 2020, F.lit(weight_2020)).otherwise(F.lit(1.0))
    return rows.withColumn("weight", w)


# -------------------------------------------------------- Holt-Winters

ETS_SCHEMA = T.StructType([
    T.StructField("state", T.StringType()), T.StructField("ingredient", T.StringType()),
    T.StructField("quarter_idx", T.IntegerType()), T.StructField("fold", T.IntegerType()),
    T.StructField("prescriptions", T.LongType()), T.StructField("y_pred", T.DoubleType()),
])


CHUNK = 64


def _series_arrays(df: DataFrame, fields) -> DataFrame:
    """One row per series with its points as parallel arrays in quarter order.

    A series holds at most one point per quarter of the calendar, so the
    arrays stay short whatever the size of the claims; each Arrow batch of the
    pandas step carries many series.
    """
    pts = F.sort_array(F.collect_list(F.struct(*fields)))
    out = df.groupBy(*SERIES).agg(pts.alias("_pts"))

    def field(name):
        return F.transform("_pts", lambda p: p[name]).alias(name)

    return out.select(*SERIES, *[field(f) for f in fields])


def _batched_forecasts(problems, horizon: int, seasonal: bool) -> dict:
    """{problem id: (points, residuals)} for (id, y) problems, fitted in equal-length chunks.

    Problems of one length are fitted together; a chunk whose solve fails is
    retried one problem at a time, and a problem that still fails is left out.
    """
    by_len: dict[int, list] = {}
    for pid, y in problems:
        by_len.setdefault(len(y), []).append((pid, y))
    out = {}
    for group in by_len.values():
        for i in range(0, len(group), CHUNK):
            chunk = group[i:i + CHUNK]
            try:
                points, resid = holt_winters.forecast_many(
                    np.stack([y for _, y in chunk]), horizon, seasonal)
                out.update({pid: (points[k], resid[k]) for k, (pid, _) in enumerate(chunk)})
            except np.linalg.LinAlgError:
                for pid, y in chunk:
                    try:
                        res = holt_winters.forecast(y, horizon, seasonal)
                    except np.linalg.LinAlgError:
                        res = None
                    if res is not None:
                        out[pid] = res
    return out


def _ets_batch(pdf: pd.DataFrame, min_train: int) -> pd.DataFrame:
    """One-step forecasts for every test row of the series in one Arrow batch."""
    tests, problems = [], []
    for state, ingredient, qs, folds, rxs, ys in zip(
            pdf["state"], pdf["ingredient"], pdf["quarter_idx"], pdf["fold"],
            pdf["prescriptions"], pdf["y"]):
        q = np.asarray(qs, dtype=int)
        fold = np.asarray(folds, dtype=int)
        rx = np.asarray(rxs, dtype=float)
        y = np.asarray(ys, dtype=float)
        for j in np.flatnonzero(fold >= 0):
            train = q < q[j]
            yt, rt = y[train], rx[train]
            observed = np.flatnonzero(~np.isnan(yt))
            last = rt[~np.isnan(rt)]
            fallback = float(last[-1]) if last.size else None
            pid = len(tests)
            tests.append((state, ingredient, int(q[j]), int(fold[j]),
                          None if np.isnan(rx[j]) else int(rx[j]), fallback))
            if observed.size:
                yt = yt[observed[0]:]
                if yt.size >= min_train and not np.isnan(yt).any():
                    problems.append((pid, yt))
    fits = _batched_forecasts(problems, 1, seasonal=True)
    rows = []
    for pid, (state, ingredient, tq, fold, actual, fallback) in enumerate(tests):
        pred = fallback
        if pid in fits and np.isfinite(fits[pid][0][0]):
            pred = max(float(np.expm1(fits[pid][0][0])), 0.0)
        rows.append((state, ingredient, tq, fold, actual, pred))
    return pd.DataFrame(rows, columns=[f.name for f in ETS_SCHEMA.fields])


def predict_ets(panel: DataFrame, min_train: int = 10,
                first_test_quarter: int = FIRST_TEST_QUARTER) -> DataFrame:
    """One-step Holt-Winters forecast of every series for every test fold.

    Each fold trains on the quarters before it (log scale). With fewer than
    ``min_train`` points or a gap, or when the fit fails, the forecast is the
    last observed count. Forecasts are back-transformed and floored at 0.
    The panel is shuffled once into one array row per series; each pandas
    batch then fits all its (series, fold) problems of equal length together.
    """
    cols = panel.select(*SERIES, "quarter_idx", "fold",
                        F.col("prescriptions").cast("double").alias("prescriptions"), "y")
    arrays = _series_arrays(cols, ["quarter_idx", "fold", "prescriptions", "y"])

    def per_batch(batches):
        for pdf in batches:
            yield _ets_batch(pdf, min_train)

    ship_package(panel.sparkSession)
    return arrays.mapInPandas(per_batch, schema=ETS_SCHEMA)


# ---------------------------------------------- backtests beyond one test year

def year_backtest(series: DataFrame, years: list[int]) -> DataFrame:
    """One-step forecasts of three models for every observed quarter of the given years.

    ``series`` is a complete spine (see :func:`rxtide.operators.features.complete_series`).
    Each quarter is forecast from earlier quarters only, and a series' scale uses the
    quarters before the test year. Columns: model, test_year, state, ingredient,
    quarter_idx, prescriptions, y_pred and mase_scale, the last two NULL where there is none.
    """
    before = Window.partitionBy(*SERIES).orderBy("year").rangeBetween(Window.unboundedPreceding, -1)
    change = F.abs(F.col("prescriptions") - F.lag("prescriptions", 4).over(series_window()))
    panel = series.withColumn("y", F.log1p(F.col("prescriptions").cast("double"))).withColumn(
        "fold", F.when(F.col("year").isin(years), F.col("quarter_idx")).otherwise(-1))
    scales = (panel.withColumn("_d", change).withColumn("mase_scale", F.avg("_d").over(before))
              .where("fold >= 0").select(*SERIES, "quarter_idx", F.col("year").alias("test_year"), "mase_scale"))
    models = {"naive": predict_naive, "seasonal_naive": predict_seasonal_naive, "ets": predict_ets}
    stacked = reduce(DataFrame.unionByName, [
        fn(panel).where(F.col("prescriptions").isNotNull()).select(F.lit(name).alias("model"), *SERIES, "quarter_idx", "prescriptions", "y_pred")
        for name, fn in models.items()])
    return stacked.join(scales, [*SERIES, "quarter_idx"]).select(
        "model", "test_year", *SERIES, "quarter_idx", "prescriptions", "y_pred", "mase_scale")


def scores_by_test_year(predictions: DataFrame) -> DataFrame:
    """Per test year: observed counts and the mean scaled error of every model (3 dp)."""
    ase = F.abs(F.col("prescriptions") - F.col("y_pred")) / F.nullif(F.col("mase_scale"), F.lit(0.0))

    def mase(model: str) -> Column:
        return F.round(F.avg(F.when(F.col("model") == model, ase)), 3).alias(f"{model}_mase")

    return predictions.groupBy("test_year").agg(
        F.count_if(F.col("model") == "naive").alias("n_actuals"), mase("naive"), mase("seasonal_naive"), mase("ets"))


def fill_suppressed(panel: DataFrame, count: int) -> DataFrame:
    """The panel as if every suppressed claims row had held ``count`` prescriptions."""
    hidden = F.coalesce("n_suppressed_rows", F.lit(0))
    filled = F.when(hidden > 0, F.coalesce("prescriptions", F.lit(0)) + hidden * count).otherwise(F.col("prescriptions"))
    return panel.withColumn("prescriptions", filled).withColumn("y", F.log1p(F.col("prescriptions").cast("double")))


def suppression_sensitivity(panel: DataFrame, lowest: int = 1, highest: int = 10) -> DataFrame:
    """Total demand and backtest scores with suppressed rows left out, at their lowest and at their highest count."""
    rows = []
    for name, count in (("none", 0), ("low", lowest), ("high", highest)):
        filled = fill_suppressed(panel, count) if count else panel
        scores = score_models(backtest(filled, {"naive": predict_naive, "seasonal_naive": predict_seasonal_naive, "ets": predict_ets}))
        wide = scores.agg(*[F.max(F.when(F.col("model") == m, F.col("mase"))).alias(f"{m}_mase") for m in ("naive", "seasonal_naive", "ets")])
        # Both sides are single rows.
        rows.append(filled.agg(F.lit(name).alias("fill"), F.sum("prescriptions").alias("total_rx")).join(wide))
    return reduce(DataFrame.unionByName, rows)


# ----------------------------------------------------- interval forecasts

INTERVAL_SCHEMA = T.StructType([
    T.StructField("state", T.StringType()), T.StructField("ingredient", T.StringType()),
    T.StructField("h", T.IntegerType()), T.StructField("quarter_idx", T.IntegerType()),
    T.StructField("point_log", T.DoubleType()), T.StructField("sigma_log", T.DoubleType()),
    T.StructField("method", T.StringType()),
])


def _interval_batch(pdf: pd.DataFrame, horizon: int, min_obs: int) -> pd.DataFrame:
    """Point forecasts and residual spread for the series of one Arrow batch."""
    cols = [f.name for f in INTERVAL_SCHEMA.fields]
    meta, problems = [], []
    for state, ingredient, qs, rxs in zip(pdf["state"], pdf["ingredient"],
                                         pdf["quarter_idx"], pdf["prescriptions"]):
        q = np.asarray(qs, dtype=int)
        rx = np.asarray(rxs, dtype=float)
        keep = ~np.isnan(rx)
        if keep.sum() < min_obs:
            continue
        with np.errstate(invalid="ignore", divide="ignore"):
            y = np.log1p(rx[keep])
        if not np.all(np.isfinite(y)):
            continue
        meta.append((state, ingredient, int(q[keep][-1])))
        problems.append((len(meta) - 1, y))
    seasonal = _batched_forecasts(problems, horizon, seasonal=True)
    retry = [(pid, y) for pid, y in problems
             if pid not in seasonal or not np.all(np.isfinite(seasonal[pid][0]))]
    trend_only = _batched_forecasts(retry, horizon, seasonal=False)
    rows = []
    for pid, (state, ingredient, last_q) in enumerate(meta):
        if pid in trend_only:
            (points, resid), method = trend_only[pid], "holt"
        elif pid in seasonal and np.all(np.isfinite(seasonal[pid][0])):
            (points, resid), method = seasonal[pid], "holt_winters"
        else:
            continue
        sigma = float(np.std(resid))
        rows.extend((state, ingredient, h, last_q + h, float(points[h - 1]), sigma, method)
                    for h in range(1, horizon + 1))
    return pd.DataFrame(rows, columns=cols)


def forecast_with_intervals(history: DataFrame, horizon: int = 8, min_obs: int = 12) -> DataFrame:
    """Forecasts 1..horizon quarters past each series' last observation, with 95% bands.

    Series need at least ``min_obs`` observed counts; gaps are dropped and the
    remaining points fitted in order. The log-scale band at step h is
    ``1.96 * stddev_pop(residuals) * sqrt(h)``; values are rounded counts.
    """
    cols = history.select(*SERIES, "quarter_idx", F.col("prescriptions").cast("double"))
    arrays = _series_arrays(cols, ["quarter_idx", "prescriptions"])

    def per_batch(batches):
        for pdf in batches:
            yield _interval_batch(pdf, horizon, min_obs)

    ship_package(history.sparkSession)
    raw = arrays.mapInPandas(per_batch, schema=INTERVAL_SCHEMA)
    band = F.lit(1.96) * F.col("sigma_log") * F.sqrt(F.col("h").cast("double"))
    return raw.select(
        *SERIES, "h", "quarter_idx", year_of_index().alias("year"),
        quarter_of_index().alias("quarter"),
        F.bround(F.expm1("point_log"), 0).alias("forecast_rx"),
        F.bround(F.expm1(F.col("point_log") - band), 0).alias("lo95"),
        F.bround(F.expm1(F.col("point_log") + band), 0).alias("hi95"),
        "method",
    )


def band_coverage(forecasts: DataFrame, actuals: DataFrame) -> DataFrame:
    """Per forecast step h: how often the observed count falls inside the 95% band.

    ``forecasts`` has state, ingredient, h, quarter_idx, forecast_rx, lo95 and
    hi95; ``actuals`` has state, ingredient, quarter_idx and prescriptions.
    Only quarters with an observed count are scored. Besides the coverage
    (inclusive bounds, 1 dp) it reports the mean absolute percentage error of
    the point forecast over positive actuals (2 dp).
    """
    obs = actuals.where(F.col("prescriptions").isNotNull()).select(
        *SERIES, "quarter_idx", F.col("prescriptions").cast("double").alias("_actual"))
    rows = forecasts.join(obs, [*SERIES, "quarter_idx"], "inner")
    inside = F.col("_actual").between(F.col("lo95"), F.col("hi95"))
    ape = F.when(F.col("_actual") > 0,
                 F.abs(F.col("_actual") - F.col("forecast_rx")) / F.col("_actual"))
    return rows.groupBy("h").agg(
        F.count(F.lit(1)).alias("n_forecasts"),
        F.count_if(inside).alias("n_inside"),
        F.round(F.lit(100.0) * F.count_if(inside) / F.count(F.lit(1)), 1).alias("coverage_pct"),
        F.round(F.lit(100.0) * F.avg(ape), 2).alias("mape"),
    ).orderBy("h")


# ------------------------------------------------------- price scenario

DEFAULT_ENTRY_CURVE = (1.0, 0.85, 0.83, 0.85, 0.82, 0.81, 0.86, 0.85, 0.76)


def entry_scenario(assumptions: DataFrame, curve=DEFAULT_ENTRY_CURVE, min_quarter: int = 24,
                   max_quarter: int = 40) -> DataFrame:
    """Expected price index for t = 0..len(curve)-1 after an assumed entry quarter.

    Assumptions outside ``min_quarter..max_quarter`` fail the query. Demand
    forecasts are not changed by a scenario.
    """
    eq = F.col("entry_quarter").cast("int")
    checked = F.when(eq.between(min_quarter, max_quarter), eq).otherwise(
        F.raise_error(F.concat(F.lit(f"entry_quarter must be within {min_quarter}..{max_quarter}: "),
                               F.coalesce(eq.cast("string"), F.lit("NULL")))).cast("int"))
    pts = F.arrays_zip(F.sequence(F.lit(0), F.lit(len(curve) - 1)).alias("t"),
                       F.array(*[F.lit(float(v)) for v in curve]).alias("price_index"))
    out = assumptions.select(*SERIES, checked.alias("entry_quarter"),
                             F.explode(pts).alias("_p"))
    out = out.select(*SERIES, "entry_quarter", F.col("_p.t").cast("int").alias("t"),
                     (F.col("entry_quarter") + F.col("_p.t")).cast("int").alias("quarter_idx"),
                     F.col("_p.price_index").alias("price_index"))
    return out.select(*SERIES, "entry_quarter", "t", "quarter_idx", year_of_index().alias("year"),
                      quarter_of_index().alias("quarter"), "price_index")


def generic_entry_savings(shares: DataFrame, history: DataFrame, forecasts: DataFrame, trajectory: DataFrame,
                          entry_quarter: int = 24, steps: int = 8, threshold: float = 0.10, min_obs: int = 12,
                          curve=DEFAULT_ENTRY_CURVE) -> DataFrame:
    """Spending saved per series if generics entered now for molecules still without them.

    ``shares`` is the generic share of every molecule and quarter, ``history`` the counts and
    amounts per series, ``forecasts`` their point forecasts, and ``trajectory`` the entry
    event panel, whose median price index at each step replaces the default ``curve``. The four
    quarters before entry tell which molecules are still brand-only and at what price.
    """
    base = F.col("quarter_idx").between(entry_quarter - 4, entry_quarter - 1)
    closed = (shares.where(base).groupBy("ingredient").agg(F.sum("rx").alias("rx"), F.sum("rx_generic").alias("g"), F.sum("rx_brand").alias("b"))
              .where((F.col("b") > 0) & (F.try_divide(F.col("g"), F.col("rx")) < threshold)).select("ingredient"))
    sold = F.sum(F.when(base, F.col("prescriptions")))
    series = (history.groupBy(*SERIES).agg(F.count("prescriptions").alias("_n"), sold.alias("_rx"), F.sum(F.when(base, F.col("amount_reimbursed"))).alias("_amt"))
              .where((F.col("_n") >= min_obs) & (F.col("_rx") > 0))
              .select(*SERIES, (F.col("_amt") / F.nullif(F.col("_rx"), F.lit(0))).alias("base_price")))
    medians = trajectory.where(F.col("t").between(0, steps - 1)).groupBy("t").agg(F.median("price_index").alias("_median"))
    default = history.sparkSession.createDataFrame([(t, float(curve[t])) for t in range(steps)], "t int, _default double")
    # At most ``steps`` rows.
    index = F.broadcast(default.join(medians, "t", "left").select("t", F.coalesce("_median", "_default").alias("price_index")))
    rows = (series.join(closed, "ingredient", "left_semi").withColumn("t", F.explode(F.sequence(F.lit(0), F.lit(steps - 1))))
            .withColumn("quarter_idx", (F.col("t") + entry_quarter).cast("int")).join(index, "t")
            .join(forecasts.select(*SERIES, "quarter_idx", "forecast_rx"), [*SERIES, "quarter_idx"], "left"))
    without = F.col("forecast_rx") * F.col("base_price")
    return rows.select(*SERIES, "t", "quarter_idx", "price_index", "base_price", "forecast_rx", without.alias("spend_without_entry"),
                       (without * F.col("price_index")).alias("spend_with_entry"), (without - without * F.col("price_index")).alias("saving"))

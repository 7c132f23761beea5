"""Event study, panel features and forecasts on small planted series."""

from __future__ import annotations

import datetime
import dataclasses
import math
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from rxtide.operators import events as ev
from rxtide.operators import features as ft
from rxtide.operators import forecasting as fc
from rxtide.operators import holt_winters as hw
from rxtide.operators.erosion import fit_erosion


def test_erosion_fit_recovers_planted_curve(spark):
    pts = [("e", t, 0.2 + 0.8 * math.exp(-0.7 * t)) for t in range(9)]
    pts += [("short", t, 1.0) for t in range(3)] + [("e", -2, 1.0), ("e", 9, None)]
    df = spark.createDataFrame(pts, "event string, t int, price_index double")
    rows = {r["event"]: r for r in fit_erosion(df, ["event"]).collect()}
    assert set(rows) == {"e"}
    fit = rows["e"]
    assert abs(fit["rate"] - 0.7) < 1e-3 and abs(fit["floor"] - 0.2) < 1e-3
    assert round(fit["half_life"], 2) == 0.99 and fit["n_points"] == 9


def test_pooled_fit_uses_all_points(spark):
    pts = [(e, t, 0.5 + 0.5 * math.exp(-0.3 * t)) for e in "ab" for t in range(5)]
    df = spark.createDataFrame(pts, "event string, t int, price_index double")
    fit = fit_erosion(df, []).collect()[0]
    assert fit["n_points"] == 10 and abs(fit["rate"] - 0.3) < 1e-3


def test_flat_curve_has_no_floor(spark):
    df = spark.createDataFrame([("e", t, 1.0) for t in range(6)], "event string, t int, price_index double")
    fit = fit_erosion(df, ["event"]).collect()[0]
    assert fit["rate"] == 0.0 and fit["floor"] is None and fit["half_life"] is None


def test_many_curves_are_fitted_together(spark):
    # One curve takes well under a millisecond, so thousands don't keep a task busy for minutes.
    n, rate = 6000, F.lit(0.1) * (1 + F.col("event") % 9)
    pts = spark.range(n * 20).select((F.col("id") % n).alias("event"), F.floor(F.col("id") / n).cast("int").alias("t"))
    df = pts.withColumn("price_index", 0.3 + 0.7 * F.exp(-rate * F.col("t")))
    start = time.monotonic()
    fits = fit_erosion(df, ["event"]).withColumn("off", F.greatest(F.abs(F.col("rate") - rate), F.abs(F.col("floor") - 0.3)))
    assert fits.agg(F.count("*"), F.max("off") < 1e-3).first() == (n, True)
    assert time.monotonic() - start < 30


def test_loe_candidate_window(spark):
    rows = [("a", "N", datetime.date(2005, 1, 5)), ("a", "A", datetime.date(2019, 1, 1)),
            ("b", "N", datetime.date(2005, 1, 5)), ("b", "A", datetime.date(2022, 12, 31)),
            ("c", "N", datetime.date(2005, 1, 5)), ("c", "A", datetime.date(2023, 1, 1)),
            ("d", "N", datetime.date(2019, 6, 1)), ("d", "A", datetime.date(2020, 1, 1)),
            ("a", "A", None)]
    df = spark.createDataFrame(rows, "ingredient string, appl_type string, approval_date date")
    out = {r["ingredient"]: r["loe_quarter_idx"] for r in ev.loe_candidates(df).collect()}
    assert out == {"a": 4, "b": 19}


def test_observed_entry_cohorts(spark):
    rows = []
    for name, first in (("q3", 3), ("q4", 4), ("q19", 19), ("q20", 20), ("never", None)):
        for q in range(24):
            share = 0.10 if first is not None and q >= first else 0.05
            rows.append((name, q, share))
    rows.append(("dip", 5, 0.2))
    rows.append(("dip", 6, 0.0))
    df = spark.createDataFrame(rows, "ingredient string, quarter_idx int, generic_share double")
    out = {r["ingredient"]: (r["entry_q"], r["cohort"]) for r in ev.observed_entry(df).collect()}
    assert out == {"q3": (3, "neither"), "q4": (4, "launched"), "q19": (19, "launched"),
                   "q20": (20, "neither"), "never": (None, "unlaunched"), "dip": (5, "launched")}


def test_complete_series_and_rolling_features(spark):
    rows = [("CA", "m", q // 4 + 2018, q % 4 + 1, q, 100 + q, 0) for q in range(16)]
    rows += [("TX", "m", q // 4 + 2018, q % 4 + 1, q, 10, 0) for q in range(15)]
    rows += [("NY", "m", 2024, 1, 24, 5, 0)] + [("NY", "m", 2018, 1, q, 5, 0) for q in range(15)]
    df = spark.createDataFrame(rows, "state string, ingredient string, year int, quarter int, "
                                     "quarter_idx int, prescriptions long, n_suppressed_rows long")
    full = ft.complete_series(df)
    counts = {r["state"]: r["count"] for r in full.groupBy("state").count().collect()}
    assert counts == {"CA": 24, "NY": 24}
    ca = full.where("state = 'CA'")
    assert ca.where("prescriptions IS NULL").count() == 8
    feats = {r["quarter_idx"]: r for r in ft.lag_features(ca).collect()}
    assert feats[3]["y_rollmean4"] is None and feats[4]["y_rollmean4"] is not None
    assert abs(feats[4]["y_lag1"] - math.log1p(103)) < 1e-12
    assert feats[20]["fold"] == 0 and feats[19]["fold"] == -1 and feats[8]["covid_shock"] == 1
    assert feats[17]["y_rollmean4"] is None  # quarter 16 has no count


def test_rolling_mean_and_deviation(spark):
    rows = [("CA", "m", 2018 + q // 4, q % 4 + 1, q, None) for q in range(24)]
    df = spark.createDataFrame(rows, "state string, ingredient string, year int, quarter int, "
                                     "quarter_idx int, prescriptions long")
    df = df.withColumn("n_suppressed_rows", df["prescriptions"])
    out = ft.lag_features(df).withColumn("y", df["quarter_idx"].cast("double") + 1)
    # Rebuild the windows from y = 1..5 directly to check the frame arithmetic.
    from pyspark.sql import functions as F
    w = ft.series_window().rowsBetween(-4, -1)
    got = out.select("quarter_idx", F.when(F.count("y").over(w) == 4, F.avg("y").over(w)).alias("m"),
                     F.when(F.count("y").over(w) == 4, F.stddev_samp("y").over(w)).alias("s"))
    r = {x["quarter_idx"]: x for x in got.collect()}
    assert r[3]["m"] is None and r[4]["m"] == 2.5 and abs(r[4]["s"] - 1.290994) < 1e-6


def test_entry_features(spark):
    panel = spark.createDataFrame([("CA", "m", q) for q in (9, 10, 12)] + [("CA", "z", 9)],
                                  "state string, ingredient string, quarter_idx int")
    fits = spark.createDataFrame([("m", 10)], "ingredient string, entry_quarter_idx int")
    out = {(r["ingredient"], r["quarter_idx"]): (r["generic_entry_occurred"], r["quarters_since_entry"])
           for r in ft.entry_features(panel, fits).collect()}
    assert out == {("m", 9): (0, 0), ("m", 10): (1, 0), ("m", 12): (1, 2), ("z", 9): (0, 0)}


def linear_panel(spark):
    rows = [("CA", "m", q, 2018 + q // 4, q % 4 + 1, 100 + 10 * q) for q in range(24)]
    df = spark.createDataFrame(rows, "state string, ingredient string, quarter_idx int, year int, "
                                     "quarter int, prescriptions long")
    return ft.lag_features(df.withColumn("n_suppressed_rows", df["prescriptions"] * 0))


def test_backtest_scores_on_linear_series(spark):
    panel = linear_panel(spark)
    scale = fc.mase_scale(panel).collect()[0]["mase_scale"]
    assert scale == 40.0
    scores = {r["model"]: r for r in fc.score_models(fc.baseline_backtest(panel)).collect()}
    assert scores["naive"]["mase"] == 0.25 and scores["seasonal_naive"]["mase"] == 1.0
    assert scores["naive"]["n_preds"] == 4


def test_smape_example(spark):
    df = spark.createDataFrame([("m", 100, 50.0, 1.0, 1.0), ("m", 0, 0.0, 1.0, 0.0)],
                               "model string, prescriptions long, y_pred double, mase_scale double, ase double")
    row = fc.score_models(df).collect()[0]
    assert row["smape"] == 66.67 and row["n_preds"] == 2


def test_volume_tiers(spark):
    vols = [1, 1, 2, 3, 5, 8, 13, 21, 34, 55]
    rows = [("m", f"s{i}", "x", v, 1.0, 1.0) for i, v in enumerate(vols)]
    df = spark.createDataFrame(rows, "model string, state string, ingredient string, prescriptions long, "
                                     "mase_scale double, ase double")
    out = {r["tier"]: r["n_rows"] for r in fc.error_by_volume_tier(df).collect()}
    assert out == {"small": 5, "mid": 4, "large": 1}


def test_holt_winters_fallback_and_planted_series(spark):
    rows = []
    for q in range(24):
        season = (0.0, 0.2, -0.2, 0.1)[q % 4]
        rows.append(("CA", "trend", q, math.exp(5 + 0.02 * q + season) - 1))
        rows.append(("CA", "gap", q, None if q == 15 else (50.0 if q == 19 else 60.0)))
    df = spark.createDataFrame(rows, "state string, ingredient string, quarter_idx int, rx double")
    from pyspark.sql import functions as F
    panel = df.select("state", "ingredient", "quarter_idx",
                      F.col("rx").cast("long").alias("prescriptions"),
                      F.log1p(F.col("rx")).alias("y"),
                      F.when(F.col("quarter_idx") >= 20, F.col("quarter_idx") - 20).otherwise(-1).alias("fold"))
    out = {(r["ingredient"], r["quarter_idx"]): r["y_pred"] for r in fc.predict_ets(panel).collect()}
    assert out[("gap", 20)] == 50.0
    expected = math.exp(5 + 0.02 * 20) - 1
    assert abs(out[("trend", 20)] - expected) / expected < 0.02


def test_interval_forecasts(spark):
    rows = [("CA", "flat", q, 100.0) for q in range(24)] + [("CA", "short", q, 10.0) for q in range(11)]
    df = spark.createDataFrame(rows, "state string, ingredient string, quarter_idx int, prescriptions double")
    out = fc.forecast_with_intervals(df, horizon=4).collect()
    assert {r["ingredient"] for r in out} == {"flat"}
    first = min(out, key=lambda r: r["h"])
    assert first["quarter_idx"] == 24 and first["forecast_rx"] == 100.0
    assert all(r["lo95"] == r["hi95"] == 100.0 for r in out)


def test_entry_scenario_rejects_out_of_range(spark):
    ok = spark.createDataFrame([("CA", "m", 24)], "state string, ingredient string, entry_quarter int")
    rows = fc.entry_scenario(ok).collect()
    assert [r["price_index"] for r in rows] == list(fc.DEFAULT_ENTRY_CURVE)
    assert rows[-1]["quarter_idx"] == 32 and rows[-1]["year"] == 2026 and rows[-1]["quarter"] == 1
    bad = spark.createDataFrame([("CA", "m", 41)], "state string, ingredient string, entry_quarter int")
    with pytest.raises(Exception, match="entry_quarter"):
        fc.entry_scenario(bad).collect()


def _brute_force_one_step(y, triples, seasonal=True):
    """Brute-force one-step forecast: every weight triple, least squares by lstsq, plain loops."""
    n_state = 2 + hw.PERIOD if seasonal else 2
    best = None
    for a, b, g in triples:
        def run(x0, data):
            level, trend, season = x0[0], x0[1], list(x0[2:]) if seasonal else [0.0] * 4
            fitted = []
            for t, yt in enumerate(data):
                s_old = season[t % 4]
                fitted.append(level + trend + s_old)
                new_level = a * (yt - s_old) + (1 - a) * (level + trend)
                new_trend = b * (new_level - level) + (1 - b) * trend
                if seasonal:
                    season[t % 4] = g * (yt - level - trend) + (1 - g) * s_old
                level, trend = new_level, new_trend
            return np.array(fitted), level, trend, season
        zero = np.zeros(2 + hw.PERIOD)
        base = y - run(zero, y)[0]
        cols = []
        for i in range(n_state):
            unit = zero.copy()
            unit[i] = 1.0
            cols.append(run(unit, np.zeros_like(y))[0])
        coef = np.linalg.lstsq(np.stack(cols, axis=1), base, rcond=None)[0]
        sse = float(np.sum((base - np.stack(cols, axis=1) @ coef) ** 2))
        if best is None or sse < best[0] - 1e-9:
            x0 = zero.copy()
            x0[:n_state] = coef
            _, level, trend, season = run(x0, y)
            best = (sse, level + trend + season[len(y) % 4])
    return best


def test_batched_holt_winters_matches_brute_force():
    rng = np.random.default_rng(7)
    series = []
    for n in (11, 11, 16, 24):
        t = np.arange(n)
        series.append(np.log1p(800 + 25 * t + 120 * np.sin(t * np.pi / 2) + rng.normal(0, 30, n)))
    for y in series:
        got_sse, weights, _ = hw.fit(y)
        sse, expected = _brute_force_one_step(y, [weights])
        assert got_sse == pytest.approx(sse, rel=1e-6, abs=1e-9)
        assert hw.forecast(y, 1)[0][0] == pytest.approx(expected, rel=1e-6)
        assert got_sse <= _brute_force_one_step(y, hw.smoothing_weights(hw._grid(True))[::7])[0] * (1 + 1e-9)
    # Several equal-length series fitted together give each one's own forecast.
    same = np.stack([series[0], series[1]])
    points, _ = hw.forecast_many(same, 1)
    for k in range(2):
        assert points[k, 0] == pytest.approx(hw.forecast(same[k], 1)[0][0], rel=1e-9)


def test_smoothing_weights_are_recovered():
    """A long made-up series that follows the recurrences with known weights and small shocks."""
    rng = np.random.default_rng(5)
    (a, b, g), level, trend, season, y = (0.7, 0.6, 0.2), 100.0, 1.0, [3.0, -2.0, 1.0, -2.0], []
    for t in range(400):
        old = season[t % 4]
        y.append(level + trend + old + rng.normal(0, 1))
        new = a * (y[-1] - old) + (1 - a) * (level + trend)
        season[t % 4] = g * (y[-1] - level - trend) + (1 - g) * old
        level, trend = new, b * (new - level) + (1 - b) * trend
    assert hw.fit(y)[1] == pytest.approx((a, b, g), abs=0.12)


def test_band_coverage_counts_inclusive_bounds(spark):
    fc_rows = [("CA", "m", 1, 20, 100.0, 90.0, 110.0), ("CA", "m", 2, 21, 100.0, 80.0, 120.0),
               ("TX", "m", 1, 20, 50.0, 40.0, 60.0), ("TX", "m", 2, 21, 50.0, 45.0, 55.0)]
    forecasts = spark.createDataFrame(fc_rows, "state string, ingredient string, h int, quarter_idx int, "
                                               "forecast_rx double, lo95 double, hi95 double")
    act_rows = [("CA", "m", 20, 110), ("CA", "m", 21, 130), ("TX", "m", 20, 40), ("TX", "m", 21, None)]
    actuals = spark.createDataFrame(act_rows, "state string, ingredient string, quarter_idx int, "
                                              "prescriptions long")
    out = {r["h"]: r for r in fc.band_coverage(forecasts, actuals).collect()}
    assert (out[1]["n_forecasts"], out[1]["n_inside"], out[1]["coverage_pct"]) == (2, 2, 100.0)
    assert (out[2]["n_forecasts"], out[2]["n_inside"], out[2]["coverage_pct"]) == (1, 0, 0.0)
    assert out[1]["mape"] == round(100 * (10 / 110 + 10 / 40) / 2, 2)


def test_state_entry_erosion_recovers_each_states_curve(spark):
    # Made-up shares: one molecule entering at quarter 8, eroding differently in two states.
    planted = {"CA": (0.5, 0.4), "TX": (1.0, 0.6)}
    rows = []
    for state, (rate, floor) in planted.items():
        for q in range(24):
            t = q - 8
            index = 1.0 if t < 0 else floor + (1 - floor) * math.exp(-rate * t)
            rows.append((state, "m", q, 5000, 5000 * 10.0 * index, 100 * q, 4000, 0.02 * q))
    shares = spark.createDataFrame(rows, "state string, ingredient string, quarter_idx int, rx long, "
                                         "amt double, rx_generic long, rx_brand long, generic_share double")
    entries = spark.createDataFrame([("m", 8, "launched")], "ingredient string, entry_q int, cohort string")
    fits = {r["state"]: r for r in ev.state_entry_erosion_fits(ev.state_entry_panel(shares, entries)).collect()}
    for state, (rate, floor) in planted.items():
        assert fits[state]["erosion_rate"] == pytest.approx(rate, abs=1e-3)
        assert fits[state]["price_floor"] == pytest.approx(floor, abs=1e-3)
        assert fits[state]["entry_quarter_idx"] == 8 and fits[state]["n_post_points"] == 16
        assert fits[state]["pre_price"] == 10.0
    # A state below the pre-period volume threshold is left out.
    assert ev.state_entry_panel(shares, entries, min_pre_rx=6000).count() == 0

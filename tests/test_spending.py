"""Spending and competition operators on small made-up claims with results worked by hand."""

from __future__ import annotations

import pytest

from rxtide.operators import events as ev
from rxtide.operators import forecasting as fc
from rxtide.sources.schemas import STAGED_CLAIMS


def claims(spark, rows):
    """Staged claims from (ndc, year, quarter, units, prescriptions, amount), all visible unless the count is None."""
    made = [("FFSU", "CA", ndc, ndc[:5], ndc[5:9], ndc[9:], year, quarter, rx is None, "NAME", units, rx, amount, amount, 0.0)
            for ndc, year, quarter, units, rx, amount in rows]
    return spark.createDataFrame(made, STAGED_CLAIMS)


def test_pooled_slope_keeps_each_molecules_level(spark):
    schema = "ingredient string, labelers long, price_index double"
    rows = [("a", 1, 0.9), ("a", 2, 0.8), ("b", 5, 0.6), ("b", 7, 0.4)]
    slope = ev.fixed_effects_slope(spark.createDataFrame(rows, schema)).first()
    assert slope["slope"] == pytest.approx(-0.1) and tuple(slope)[1:] == (4, 2)
    moved = [(i, n + 3 * (i == "a"), p + 5 * (i == "b")) for i, n, p in rows] + [("single", 9, 9.0)]
    slope = ev.fixed_effects_slope(spark.createDataFrame(moved, schema)).first()
    assert slope["slope"] == pytest.approx(-0.1) and tuple(slope)[1:] == (5, 3)
    assert tuple(ev.fixed_effects_slope(spark.createDataFrame([("a", 2, 0.5), ("a", 2, 0.7)], schema)).first()) == (None, 2, 1)
    assert tuple(ev.fixed_effects_slope(spark.createDataFrame([], schema)).first()) == (None, 0, 0)


def test_savings_use_measured_prices_where_there_are_any(spark):
    quarters = range(12, 24)
    history = spark.createDataFrame([("CA", m, q, 10 if m != "gone" or q < 20 else None, 50.0) for m in ("brand", "open", "gone") for q in quarters],
                                    "state string, ingredient string, quarter_idx int, prescriptions long, amount_reimbursed double")
    shares = spark.createDataFrame([(m, q, 10, 9 if m == "open" else 0, 10) for m in ("brand", "open", "gone") for q in quarters],
                                   "ingredient string, quarter_idx int, rx long, rx_generic long, rx_brand long")
    forecasts = spark.createDataFrame([("CA", "brand", q, 100.0) for q in range(24, 32)],
                                      "state string, ingredient string, quarter_idx int, forecast_rx double")
    past = spark.createDataFrame([("x", 1, 0.5), ("y", 1, 0.7), ("y", 0, None)], "ingredient string, t int, price_index double")
    rows = {r["t"]: r for r in fc.generic_entry_savings(shares, history, forecasts, past).collect()}
    assert sorted(rows) == list(range(8)) and {r["ingredient"] for r in rows.values()} == {"brand"}
    assert tuple(rows[1])[3:] == pytest.approx((25, 0.6, 5.0, 100.0, 500.0, 300.0, 200.0))
    assert rows[0]["saving"] == 0.0 and rows[2]["price_index"] == fc.DEFAULT_ENTRY_CURVE[2]

"""The forecasting panel: series selection, the quarterly spine and features.

A series is one (state, ingredient). Each kept series is expanded to a full
spine of quarters first, so every lag and rolling window below is a fixed row
offset inside one series: a single window specification, partitioned by
series, serves every feature in one sort.

Series selection uses totals that include the test quarters and the entry flag
turns on in the entry quarter itself; both are mild look-ahead kept so that
results stay comparable with the established study design.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rxtide.functions.calendar import quarter_index, quarter_of_index, year_of_index

SERIES = ("state", "ingredient")
LAGS = (1, 2, 3, 4, 8)
FIRST_TEST_QUARTER = 20


def series_window():
    return Window.partitionBy(*SERIES).orderBy("quarter_idx")


def top_n_panel(fact: DataFrame, dim: DataFrame, n: int = 500) -> DataFrame:
    """Fact rows of the ``n`` molecules with the most prescriptions overall.

    The top-n list is a distributed top-k of at most ``n`` rows, so it is
    broadcast to filter the fact.
    """
    rows = fact.join(dim, "drug_key", "inner")
    totals = rows.groupBy("ingredient").agg(F.sum("prescriptions").alias("_total"))
    top = (totals.orderBy(F.col("_total").desc_nulls_last(), F.col("ingredient").asc())
           .limit(n).select("ingredient"))
    return rows.join(F.broadcast(top), "ingredient", "left_semi").select(
        "state", "ingredient", "year", "quarter", quarter_index().alias("quarter_idx"),
        "prescriptions", "n_suppressed_rows")


def complete_series(panel: DataFrame, n_quarters: int = 24, min_obs: int = 16) -> DataFrame:
    """Series with at least ``min_obs`` observed counts, expanded to quarters 0..n-1.

    Rows outside the spine count toward ``min_obs`` and are then dropped; gaps
    are NULL, and year and quarter are rebuilt from the index.
    """
    kept = (panel.groupBy(*SERIES).agg(F.count("prescriptions").alias("_obs"))
            .where(F.col("_obs") >= min_obs))
    spine = kept.select(*SERIES, F.explode(F.sequence(F.lit(0), F.lit(n_quarters - 1)))
                        .alias("quarter_idx"))
    values = panel.select(*SERIES, "quarter_idx", "prescriptions", "n_suppressed_rows")
    return spine.join(values, [*SERIES, "quarter_idx"], "left").select(
        *SERIES, F.col("quarter_idx").cast("int").alias("quarter_idx"),
        year_of_index().alias("year"), quarter_of_index().alias("quarter"),
        "prescriptions", "n_suppressed_rows")


def lag_features(panel: DataFrame, lags=LAGS, first_test_quarter: int = FIRST_TEST_QUARTER,
                 n_folds: int = 4) -> DataFrame:
    """Log target, its lags, trailing 4-quarter mean and deviation, calendar and folds.

    Needs a complete spine (see :func:`complete_series`). The rolling statistics
    are NULL unless all four previous quarters have a value, and no feature of
    a quarter reads that quarter's own count.
    """
    w = series_window()
    trailing = w.rowsBetween(-4, -1)
    cols = {"y": F.log1p(F.col("prescriptions").cast("double"))}
    out = panel.withColumns(cols)
    full = F.count("y").over(trailing) == 4
    feats = {f"y_lag{k}": F.lag("y", k).over(w) for k in lags}
    feats["y_rollmean4"] = F.when(full, F.avg("y").over(trailing))
    feats["y_rollstd4"] = F.when(full, F.stddev_samp("y").over(trailing))
    feats["covid_shock"] = ((F.col("year") == 2020) & F.col("quarter").isin(1, 2)).cast("int")
    for q in (2, 3, 4):
        feats[f"q{q}"] = (F.col("quarter") == q).cast("int")
    feats["fold"] = F.when(
        F.col("quarter_idx").between(first_test_quarter, first_test_quarter + n_folds - 1),
        F.col("quarter_idx") - first_test_quarter).otherwise(-1).cast("int")
    return out.withColumns(feats)


def entry_features(panel: DataFrame, fits: DataFrame) -> DataFrame:
    """Fitted entry quarter, post-entry flag and quarters since entry (0 without entry)."""
    entries = fits.select("ingredient", F.col("entry_quarter_idx").cast("int").alias("entry_q"))
    # One row per fitted molecule: adaptive execution broadcasts it when its
    # measured size is small and falls back to a shuffle join otherwise.
    out = panel.join(entries, "ingredient", "left")
    has = F.col("entry_q").isNotNull()
    return out.withColumns({
        "generic_entry_occurred": F.when(has & (F.col("quarter_idx") >= F.col("entry_q")), 1)
        .otherwise(0).cast("int"),
        "quarters_since_entry": F.when(has, F.greatest(F.col("quarter_idx") - F.col("entry_q"),
                                                       F.lit(0))).otherwise(0).cast("int"),
    })


def momentum_features(panel: DataFrame) -> DataFrame:
    """Short and yearly momentum and drift derived from lags and the rolling mean."""
    return panel.withColumns({
        "y_mom1": F.col("y_lag1") - F.col("y_lag2"),
        "y_mom4": F.col("y_lag1") - F.col("y_lag4"),
        "y_drift": F.col("y_rollmean4") - F.col("y_lag8"),
    })


PANEL_COLUMNS = (
    "state", "ingredient", "quarter_idx", "year", "quarter", "prescriptions",
    "n_suppressed_rows", "y", "y_lag1", "y_lag2", "y_lag3", "y_lag4", "y_lag8",
    "y_rollmean4", "y_rollstd4", "covid_shock", "q2", "q3", "q4", "fold", "entry_q",
    "generic_entry_occurred", "quarters_since_entry",
)


def modeling_panel(fact: DataFrame, dim: DataFrame, fits: DataFrame, n: int = 500,
                   n_quarters: int = 24, min_obs: int = 16) -> DataFrame:
    """The table every model reads: top molecules, full spine, features, entry."""
    return (top_n_panel(fact, dim, n)
            .transform(lambda p: complete_series(p, n_quarters, min_obs))
            .transform(lag_features)
            .transform(lambda p: entry_features(p, fits))
            .select(*PANEL_COLUMNS))


def panel_summary(panel: DataFrame) -> DataFrame:
    """Series, series with an entry, post-entry rows, all rows and test rows."""
    series = F.struct(*SERIES)
    return panel.agg(
        F.count_distinct(*SERIES).alias("n_series"),
        F.count_distinct(F.when(F.col("entry_q").isNotNull(), series)).alias("n_series_with_entry"),
        F.count_if(F.col("generic_entry_occurred") == 1).alias("post_entry_rows"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("fold") >= 0).alias("test_rows"),
    )

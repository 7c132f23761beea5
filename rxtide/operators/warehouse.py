"""The quarterly star schema: a molecule dimension and a state-molecule fact.

``fact_utilization`` sums every payment channel of a state, molecule and
quarter. Fully suppressed cells are kept with NULL prescriptions, so a series
shows where volume exists but is hidden. The claims side is reduced to one row
per state, quarter and package code before it meets the crosswalk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rxtide.functions.calendar import quarter_index
from rxtide.functions.keys import claim_key

RX = "number_of_prescriptions"
AMT = "total_amount_reimbursed"


def drug_key(col="ingredient"):
    """Lower-case hex MD5 of the ingredient's UTF-8 text."""
    return F.md5(F.col(col) if isinstance(col, str) else col)


def dim_drug(enriched: DataFrame) -> DataFrame:
    """One keyed row per distinct non-NULL ingredient."""
    ingredients = enriched.where(F.col("ingredient").isNotNull()).select("ingredient").distinct()
    return ingredients.select(drug_key().alias("drug_key"), "ingredient")


def fact_utilization(staged: DataFrame, enriched: DataFrame) -> DataFrame:
    """Per state, drug, year and quarter: visible sums, suppressed rows, package codes.

    Claims without a crosswalk match, with a NULL ingredient or a NULL quarter
    stay out. Sums are over visible rows and NULL when none has a value.
    """
    is_visible = F.col("suppressed") == F.lit(False)
    per_code = (
        staged.where(F.col("quarter").isNotNull())
        .groupBy("state", "year", "quarter", "ndc")
        .agg(
            F.sum(F.when(is_visible, F.col(RX))).alias("_rx"),
            F.sum(F.when(is_visible, F.col(AMT))).alias("_amt"),
            F.count_if(F.col("suppressed")).alias("_n_supp"),
        )
        .withColumn("ndc9", claim_key("ndc"))
    )
    keys = enriched.where(F.col("ingredient").isNotNull()).select(
        "ndc9", drug_key().alias("drug_key"))
    joined = per_code.join(keys, "ndc9", "inner")
    return joined.groupBy("state", "drug_key", "year", "quarter").agg(
        F.sum("_rx").cast("long").alias("prescriptions"),
        F.sum("_amt").alias("amount_reimbursed"),
        F.sum("_n_supp").cast("long").alias("n_suppressed_rows"),
        # Each package code is one row per cell after the first reduction.
        F.count("ndc").cast("long").alias("n_ndc11_codes"),
    )


def _check(name: str, df: DataFrame, violations) -> DataFrame:
    return df.agg(violations.cast("long").alias("violations")).select(
        F.lit(name).alias("check"), F.coalesce("violations", F.lit(0)).cast("long").alias("violations"))


def warehouse_checks(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Violation counts of key, grain, orphan and quarter-range checks, with pass flags."""
    grain = fact.groupBy("state", "drug_key", "year", "quarter").agg(F.count(F.lit(1)).alias("n"))
    orphans = fact.join(dim.where(F.col("drug_key").isNotNull()).select("drug_key").distinct(),
                        "drug_key", "left_anti")
    checks = [
        _check("dim_key_not_null", dim, F.count_if(F.col("drug_key").isNull())),
        _check("dim_key_unique", dim,
               F.count(F.lit(1)) - F.count_distinct("drug_key") - F.count_if(F.col("drug_key").isNull())),
        _check("fact_grain_unique", grain, F.sum(F.col("n") - 1)),
        _check("fact_orphan_drug", orphans, F.count(F.lit(1))),
        _check("fact_quarter_range", fact, F.count_if(~F.col("quarter").between(1, 4))),
    ]
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out.withColumn("passed", F.col("violations") == 0)


def warehouse_summary(fact: DataFrame) -> DataFrame:
    """Fact rows and distinct molecules."""
    return fact.agg(F.count(F.lit(1)).alias("fact_rows"),
                    F.count_distinct("drug_key").alias("molecules"))


def fact_with_ingredient(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Fact rows labelled with their ingredient and quarter index."""
    return fact.join(dim, "drug_key", "inner").withColumn("quarter_idx", quarter_index())


def state_price_dispersion(fact: DataFrame, dim: DataFrame, min_states: int = 2) -> DataFrame:
    """Per molecule and quarter: how far the price per prescription differs between states.

    A state's price is its reimbursed amount over its visible prescriptions
    (cells with positive prescriptions and a known amount). Reported with at
    least ``min_states`` priced states: their count, mean price, coefficient
    of variation (sample deviation over mean) and highest-to-lowest ratio
    (NULL when the lowest price is not positive).
    """
    rows = fact_with_ingredient(fact, dim).where(
        (F.col("prescriptions") > 0) & F.col("amount_reimbursed").isNotNull())
    priced = rows.select("ingredient", "quarter_idx",
                         (F.col("amount_reimbursed") / F.col("prescriptions")).alias("_price"))
    agg = priced.groupBy("ingredient", "quarter_idx").agg(
        F.count(F.lit(1)).alias("n_states"),
        F.avg("_price").alias("mean_price"),
        F.stddev_samp("_price").alias("_sd"),
        F.max("_price").alias("_max"), F.min("_price").alias("_min"))
    return agg.where(F.col("n_states") >= min_states).select(
        "ingredient", "quarter_idx", "n_states", "mean_price",
        F.try_divide(F.col("_sd"), F.nullif(F.col("mean_price"), F.lit(0.0))).alias("cv"),
        F.when(F.col("_min") > 0, F.col("_max") / F.col("_min")).alias("max_min_ratio"),
    )


def suppression_bias(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Per molecule: how much of its state-quarter grid small-cell suppression hides.

    A cell is fully suppressed when it has claims rows but no visible count
    (NULL prescriptions). Reports cells, fully suppressed cells and their
    percentage (1 dp), suppressed claims rows, and visible prescriptions, most
    hidden molecules first.
    """
    rows = fact_with_ingredient(fact, dim)
    hidden = F.col("prescriptions").isNull()
    agg = rows.groupBy("ingredient").agg(
        F.count(F.lit(1)).alias("n_cells"),
        F.count_if(hidden).alias("n_suppressed_cells"),
        F.sum("n_suppressed_rows").cast("long").alias("n_suppressed_rows"),
        F.sum("prescriptions").cast("long").alias("visible_rx"),
    )
    return agg.select(
        "ingredient", "n_cells", "n_suppressed_cells",
        F.round(F.lit(100.0) * F.col("n_suppressed_cells") / F.col("n_cells"), 1)
        .alias("suppressed_cell_pct"),
        "n_suppressed_rows", "visible_rx",
    ).orderBy(F.col("suppressed_cell_pct").desc(), "ingredient")


def series_history(fact: DataFrame, dim: DataFrame, requests: DataFrame | None = None) -> DataFrame:
    """Ordered quarterly history of the requested (state, ingredient) series.

    Requested ingredients are lower-cased; NULL (fully suppressed) cells are
    kept. With no requests every series is returned.
    """
    rows = fact_with_ingredient(fact, dim)
    if requests is not None:
        req = requests.select("state", F.lower("ingredient").alias("ingredient")).distinct()
        rows = rows.join(req, ["state", "ingredient"], "left_semi")
    return rows.select("state", "ingredient", "year", "quarter", "quarter_idx",
                       "prescriptions").orderBy("state", "ingredient", "quarter_idx")


def list_forecastable(fact: DataFrame, dim: DataFrame, state: str | None = None, k: int = 100,
                      min_quarters: int = 16) -> DataFrame:
    """Per state, top molecules by rx that have at least ``min_quarters`` fact rows."""
    rows = fact_with_ingredient(fact, dim)
    if state is not None:
        rows = rows.where(F.col("state") == F.lit(state))
    per = rows.groupBy("state", "ingredient").agg(
        F.count(F.lit(1)).alias("n_quarters"), F.sum("prescriptions").alias("total_rx"))
    per = per.where((F.col("n_quarters") >= min_quarters) & F.col("total_rx").isNotNull())
    w = Window.partitionBy("state").orderBy(F.col("total_rx").desc(), F.col("ingredient").asc())
    return (per.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= k)
            .select("state", "ingredient", "n_quarters", "total_rx")
            .orderBy("state", F.col("total_rx").desc(), "ingredient"))

"""Generic-entry event study: loss-of-exclusivity candidates and price erosion.

Two anchors are studied. The *approval* anchor is a molecule's first generic
approval; the *entry* anchor is the first quarter in which generic products
reach a share of prescriptions. Around each anchor a price index compares the
cost per prescription with the four quarters before it, and an exponential
decay curve is fitted to the index after the anchor.

Every series here is one molecule over at most a few dozen quarters, so the
windows partition by molecule (or event) and stay small; the claims side is
reduced by a join to the candidate crosswalk rows before it is aggregated.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rxtide.functions.calendar import date_quarter_index, quarter_index
from rxtide.functions.keys import claim_key
from rxtide.functions.names import canonical_ingredient
from rxtide.operators.erosion import fit_erosion, rounded_fit
from rxtide.operators.staging import visible

RX = "number_of_prescriptions"
AMT = "total_amount_reimbursed"


def _as_date(d):
    return d if isinstance(d, date) else date.fromisoformat(str(d))


def loe_candidates(approvals: DataFrame, start="2019-01-01", end="2022-12-31") -> DataFrame:
    """Ingredients whose first generic approval is in [start, end] after an earlier brand."""
    start, end = _as_date(start), _as_date(end)
    per = approvals.where(F.col("ingredient").isNotNull()).groupBy("ingredient").agg(
        F.min(F.when(F.col("appl_type") == "A", F.col("approval_date"))).alias("first_generic_approval"),
        F.min(F.when(F.col("appl_type") == "N", F.col("approval_date"))).alias("first_brand_approval"),
        F.count_if(F.col("appl_type") == "N").alias("n_brand_products"),
    )
    keep = (F.col("first_generic_approval").between(F.lit(start), F.lit(end))
            & (F.col("first_brand_approval") < F.lit(start)))
    return (per.where(keep)
            .withColumn("loe_quarter_idx", date_quarter_index("first_generic_approval"))
            .orderBy("first_generic_approval", "ingredient"))


def molecule_quarter_totals(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """rx and amount per molecule and quarter, pooled over states."""
    rows = fact.join(dim, "drug_key", "inner")
    return rows.groupBy("ingredient", "year", "quarter").agg(
        F.sum("prescriptions").cast("long").alias("rx"),
        F.sum("amount_reimbursed").alias("amt"),
    ).select("ingredient", "year", "quarter", quarter_index().alias("quarter_idx"), "rx", "amt")


def _price_columns(df: DataFrame, key, min_pre_rx: float, min_pre_rows: int | None) -> DataFrame:
    """Adds pre-period gates and the price index; drops keys failing the gates.

    ``key`` is the event's column or a list of columns.
    """
    w = Window.partitionBy(*([key] if isinstance(key, str) else key))
    pre = F.col("t").between(-4, -1)
    df = df.withColumns({
        "_pre_rows": F.count(F.when(pre, F.lit(1))).over(w),
        "_pre_mean_rx": F.avg(F.when(pre, F.col("rx"))).over(w),
        "_pre_price": F.try_divide(F.sum(F.when(pre, F.col("amt"))).over(w),
                                   F.nullif(F.sum(F.when(pre, F.col("rx"))).over(w), F.lit(0))),
    })
    ok = ((F.col("_pre_mean_rx") >= F.lit(min_pre_rx)) & (F.col("_pre_price") > 0)
          & ~F.isnan("_pre_price") & (F.col("_pre_price") < F.lit(float("inf"))))
    if min_pre_rows is not None:
        ok = ok & (F.col("_pre_rows") >= min_pre_rows)
    df = df.where(ok)
    cost = F.try_divide(F.col("amt"), F.nullif(F.col("rx").cast("double"), F.lit(0.0)))
    return df.withColumns({"cost_per_rx": cost, "price_index": cost / F.col("_pre_price")})


def approval_event_panel(totals: DataFrame, candidates: DataFrame, min_pre_rx: float = 10000,
                         t_range=(-8, 8)) -> DataFrame:
    """Price index around each candidate's first generic approval.

    Each candidate is an event keyed by its raw ingredient and matched to
    totals by its canonical form, so two salts of a molecule are two events.
    The pre-period (t in -4..-1) needs at least 3 rows, mean rx of at least
    ``min_pre_rx`` and a finite positive price.
    """
    events = candidates.select(
        F.col("ingredient").alias("event"),
        canonical_ingredient("ingredient").alias("ingredient_norm"),
        "loe_quarter_idx")
    joined = totals.join(events, totals["ingredient"] == events["ingredient_norm"], "inner")
    joined = joined.withColumn("t", F.col("quarter_idx") - F.col("loe_quarter_idx"))
    joined = joined.where(F.col("t").between(t_range[0], t_range[1]))
    panel = _price_columns(joined, "event", min_pre_rx, 3)
    return panel.select("event", "ingredient_norm", F.col("t").cast("int").alias("t"),
                        "quarter_idx", "rx", "amt", "cost_per_rx", "price_index",
                        "loe_quarter_idx")


def _pre_stats(panel: DataFrame, key) -> DataFrame:
    pre = F.col("t").between(-4, -1)
    return panel.groupBy(*([key] if isinstance(key, str) else key)).agg(
        F.avg(F.when(pre, F.col("rx"))).alias("_pre_rx"),
        F.try_divide(F.sum(F.when(pre, F.col("amt"))),
                     F.nullif(F.sum(F.when(pre, F.col("rx"))), F.lit(0))).alias("_pre_price"),
    )


def approval_erosion_fits(panel: DataFrame) -> DataFrame:
    """Per approval event: volume, pre-price, fitted rate, floor and half-life."""
    fits = rounded_fit(fit_erosion(panel, ["event"]))
    out = fits.join(_pre_stats(panel, "event"), "event", "inner")
    return out.select(
        F.col("event").alias("ingredient"),
        F.bround("_pre_rx", 0).alias("pre_rx_per_q"),
        F.bround("_pre_price", 2).alias("pre_price"),
        "erosion_rate", "price_floor", "half_life_q",
        F.col("n_points").alias("n_post_points"),
    ).orderBy(F.col("pre_rx_per_q").desc_nulls_last(), "ingredient")


def pooled_erosion_fit(panel: DataFrame) -> DataFrame:
    """One curve over every event's points with t >= 0, unweighted."""
    fit = rounded_fit(fit_erosion(panel, []))
    return fit.select("erosion_rate", "price_floor", "half_life_q", "n_points")


def event_trajectory(panel: DataFrame, t_range=None) -> DataFrame:
    """Mean, exact median and count of the price index per offset t (3 dp)."""
    rows = panel
    if t_range is not None:
        rows = rows.where(F.col("t").between(t_range[0], t_range[1]))
    return rows.groupBy("t").agg(
        F.bround(F.avg("price_index"), 3).alias("mean_index"),
        F.bround(F.median("price_index"), 3).alias("median_index"),
        F.count("price_index").alias("n"),
    ).orderBy("t")


def candidate_molecules(candidates: DataFrame) -> DataFrame:
    """Distinct canonical molecules of the candidates' raw ingredients."""
    return candidates.select(canonical_ingredient("ingredient").alias("ingredient")).distinct()


def generic_share(staged: DataFrame, enriched: DataFrame, candidates: DataFrame | None,
                  by=()) -> DataFrame:
    """Per candidate molecule and quarter: rx, amount, generic and brand rx, generic share.

    Without ``candidates`` every molecule counts.

    Claims are summed per product key and quarter first, and the crosswalk is cut
    to candidate molecules, so the join sees few rows however large a product is; 'other' rows still count in rx.
    ``by`` adds claims columns to the grouping (``("state",)`` gives per-state shares).
    """
    by = list(by)
    known = enriched.where(F.col("ingredient").isNotNull())
    if candidates is not None:
        known = known.join(candidate_molecules(candidates), "ingredient", "left_semi")
    xw = known.select("ndc9", "ingredient", "brand_generic")
    claims = (visible(staged).where(F.col("quarter").isNotNull())
              .groupBy(*by, claim_key("ndc").alias("ndc9"), "year", "quarter")
              .agg(F.sum(RX).alias(RX), F.sum(AMT).alias(AMT)))
    joined = claims.join(xw, "ndc9", "inner").withColumn("quarter_idx", quarter_index())
    agg = joined.groupBy(*by, "ingredient", "quarter_idx").agg(
        F.sum(RX).alias("rx"), F.sum(AMT).alias("amt"),
        F.sum(F.when(F.col("brand_generic") == "generic", F.col(RX)).otherwise(0)).alias("rx_generic"),
        F.sum(F.when(F.col("brand_generic") == "brand", F.col(RX)).otherwise(0)).alias("rx_brand"),
    )
    return agg.withColumn(
        "generic_share",
        F.try_divide(F.col("rx_generic").cast("double"), F.nullif(F.col("rx").cast("double"), F.lit(0.0))),
    )


def observed_entry(shares: DataFrame, threshold: float = 0.10, runway: int = 4,
                   n_quarters: int = 24) -> DataFrame:
    """First quarter whose generic share reaches the threshold, and the cohort.

    'launched' when entry falls in runway..(n_quarters - runway - 1),
    'unlaunched' when the share never reaches the threshold, else 'neither'.
    """
    reached = (F.col("generic_share") >= F.lit(threshold)) & ~F.isnan("generic_share")
    per = shares.groupBy("ingredient").agg(
        F.min(F.when(reached, F.col("quarter_idx"))).cast("int").alias("entry_q"))
    cohort = (F.when(F.col("entry_q").isNull(), F.lit("unlaunched"))
              .when(F.col("entry_q").between(runway, n_quarters - runway - 1), F.lit("launched"))
              .otherwise(F.lit("neither")))
    return per.withColumn("cohort", cohort)


def entry_event_panel(shares: DataFrame, entries: DataFrame, min_pre_rx: float = 10000) -> DataFrame:
    """Price index around observed entry for launched molecules (t not trimmed)."""
    launched = entries.where(F.col("cohort") == "launched").select("ingredient", "entry_q")
    joined = shares.join(launched, "ingredient", "inner").withColumn(
        "t", (F.col("quarter_idx") - F.col("entry_q")).cast("int"))
    panel = _price_columns(joined, "ingredient", min_pre_rx, None)
    return panel.select("ingredient", "quarter_idx", "t", "rx", "amt", "rx_generic", "rx_brand",
                        "generic_share", "price_index", "entry_q")


def entry_erosion_fits(panel: DataFrame) -> DataFrame:
    """Per launched molecule: entry quarter, pre volume and price, fit, shares at entry and end."""
    fits = rounded_fit(fit_erosion(panel, ["ingredient"]))
    shares = panel.groupBy("ingredient").agg(
        F.first("entry_q").alias("entry_quarter_idx"),
        F.max(F.when(F.col("t") == 0, F.col("generic_share"))).alias("_share_entry"),
        F.max_by("generic_share", "quarter_idx").alias("_share_end"),
    )
    out = fits.join(_pre_stats(panel, "ingredient"), "ingredient").join(shares, "ingredient")
    return out.select(
        "ingredient", F.col("entry_quarter_idx").cast("int").alias("entry_quarter_idx"),
        F.bround("_pre_rx", 0).alias("pre_rx_per_q"),
        F.bround("_pre_price", 2).alias("pre_price"),
        "erosion_rate", "price_floor", "half_life_q",
        F.bround("_share_entry", 3).alias("share_at_entry"),
        F.bround("_share_end", 3).alias("share_end"),
    ).orderBy(F.col("pre_rx_per_q").desc_nulls_last(), "ingredient")


def labeler_concentration(staged: DataFrame, enriched: DataFrame) -> DataFrame:
    """Per molecule and quarter: how many labelers sell it and how concentrated their volume is.

    Visible prescriptions are summed per molecule, quarter and labeler first
    (the combine happens map-side, so a labeler holding a large share of rows
    never lands in one task); labelers with a positive sum count. ``hhi`` is
    the Herfindahl index of labeler shares on the 0..10,000 scale and
    ``top_share`` the largest labeler's share. Competition after generic entry
    shows as more labelers and a falling index.
    """
    keys = enriched.where(F.col("ingredient").isNotNull()).select("ndc9", "ingredient")
    claims = (visible(staged).where(F.col("quarter").isNotNull())
              .groupBy(claim_key("ndc").alias("ndc9"), "labeler_code", "year", "quarter")
              .agg(F.sum(RX).alias(RX)))
    per_labeler = (claims.join(keys, "ndc9", "inner")
                   .withColumn("quarter_idx", quarter_index())
                   .groupBy("ingredient", "quarter_idx", "labeler_code")
                   .agg(F.sum(RX).alias("_rx"))
                   .where(F.col("_rx") > 0))
    agg = per_labeler.groupBy("ingredient", "quarter_idx").agg(
        F.count(F.lit(1)).alias("n_labelers"),
        F.sum("_rx").cast("long").alias("rx"),
        F.sum(F.col("_rx").cast("double") * F.col("_rx").cast("double")).alias("_sq"),
        F.max("_rx").alias("_top"),
    )
    total = F.col("rx").cast("double")
    return agg.select(
        "ingredient", "quarter_idx", "n_labelers", "rx",
        (F.lit(10000.0) * F.col("_sq") / (total * total)).alias("hhi"),
        (F.col("_top").cast("double") / total).alias("top_share"),
    )


def state_observed_entry(state_shares: DataFrame, entries: DataFrame,
                         threshold: float = 0.10) -> DataFrame:
    """Per state and candidate molecule: when generics arrived there, against the nation.

    ``state_entry_q`` is the first quarter whose state generic share reaches
    ``threshold`` (NULL if never), ``national_entry_q`` the molecule's observed
    national entry, and ``lag_q`` their difference: positive where generics
    took hold later than nationally.
    """
    reached = (F.col("generic_share") >= F.lit(threshold)) & ~F.isnan("generic_share")
    per = state_shares.groupBy("state", "ingredient").agg(
        F.min(F.when(reached, F.col("quarter_idx"))).cast("int").alias("state_entry_q"))
    national = entries.select("ingredient", F.col("entry_q").cast("int").alias("national_entry_q"))
    return per.join(national, "ingredient", "left").select(
        "state", "ingredient", "state_entry_q", "national_entry_q",
        (F.col("state_entry_q") - F.col("national_entry_q")).cast("int").alias("lag_q"))


def generic_labelers(staged: DataFrame, enriched: DataFrame) -> DataFrame:
    """Per molecule and quarter: labelers with positive visible prescriptions of generic products."""
    keys = (enriched.where(F.col("ingredient").isNotNull()
                           & (F.col("brand_generic") == "generic"))
            .select("ndc9", "ingredient"))
    claims = (visible(staged).where(F.col("quarter").isNotNull())
              .groupBy(claim_key("ndc").alias("ndc9"), "labeler_code", "year", "quarter")
              .agg(F.sum(RX).alias(RX)))
    per_labeler = (claims.join(keys, "ndc9", "inner")
                   .withColumn("quarter_idx", quarter_index())
                   .groupBy("ingredient", "quarter_idx", "labeler_code")
                   .agg(F.sum(RX).alias("_rx"))
                   .where(F.col("_rx") > 0))
    return per_labeler.groupBy("ingredient", "quarter_idx").agg(
        F.count(F.lit(1)).alias("n_generic_labelers"))


def entry_competition_curve(panel: DataFrame, labelers: DataFrame) -> DataFrame:
    """Per launched molecule: how the post-entry price index moves with generic competitors.

    Uses the entry event panel's quarters from entry on (t >= 0) with a price
    index; a quarter without generic labelers counts 0. ``slope_per_labeler``
    is the least-squares slope of the price index on the labeler count (NULL
    when the count never varies); a negative slope means each added generic
    maker goes with a lower price.
    """
    pts = (panel.where((F.col("t") >= 0) & F.col("price_index").isNotNull())
           .select("ingredient", "quarter_idx", "price_index")
           .join(labelers, ["ingredient", "quarter_idx"], "left")
           .withColumn("n_generic_labelers",
                       F.coalesce(F.col("n_generic_labelers"), F.lit(0)).cast("double")))
    return pts.groupBy("ingredient").agg(
        F.count(F.lit(1)).alias("n_points"),
        F.avg("n_generic_labelers").alias("mean_generic_labelers"),
        F.max("n_generic_labelers").cast("long").alias("max_generic_labelers"),
        F.regr_slope("price_index", "n_generic_labelers").alias("slope_per_labeler"),
    )


def pooled_competition_slope(panel: DataFrame, staged: DataFrame, enriched: DataFrame) -> DataFrame:
    """One slope of the price index per generic labeler over all launched molecules' quarters since entry.

    Every molecule keeps its own price level: index and labeler count are measured from the
    molecule's means, which is the least-squares fit with molecule fixed effects. All labelers with
    visible claims of a generic product in the quarter count, none as 0. The slope is NULL
    when labelers vary within no molecule.
    """
    # A product key begins with its labeler, so distinct keys and quarters suffice.
    sold = (visible(staged).where(F.col("quarter").isNotNull())
            .select(claim_key("ndc").alias("ndc9"), quarter_index().alias("quarter_idx")).distinct())
    generics = enriched.where(F.col("brand_generic") == "generic").select("ndc9", "ingredient")
    labelers = (sold.join(generics, "ndc9").groupBy("ingredient", "quarter_idx")
                .agg(F.count_distinct(F.substring("ndc9", 1, 5)).alias("labelers")))
    return fixed_effects_slope(
        panel.where((F.col("t") >= 0) & F.col("price_index").isNotNull()).select("ingredient", "quarter_idx", "price_index")
        .join(labelers, ["ingredient", "quarter_idx"], "left")
        .select("ingredient", "price_index", F.coalesce("labelers", F.lit(0)).alias("labelers")))


def fixed_effects_slope(points: DataFrame) -> DataFrame:
    """The slope of ``price_index`` on ``labelers`` with a free level per ingredient, from sums per ingredient."""
    x = F.col("labelers").cast("double")
    varies = F.min(x) != F.max(x)
    per = points.groupBy("ingredient").agg(
        F.count(F.lit(1)).alias("n"), F.when(varies, F.covar_pop("price_index", x)).alias("xy"), F.when(varies, F.var_pop(x)).alias("xx"))
    return per.agg(F.try_divide(F.sum(F.col("xy") * F.col("n")), F.sum(F.col("xx") * F.col("n"))).alias("slope"),
                   F.coalesce(F.sum("n"), F.lit(0)).alias("n_points"), F.count(F.lit(1)).alias("n_molecules"))


def state_entry_panel(state_shares: DataFrame, entries: DataFrame,
                      min_pre_rx: float = 1000) -> DataFrame:
    """Per state, the price index around each launched molecule's observed entry.

    The anchor is the molecule's national entry quarter (``entries``), so every
    state is measured from the same event. The pre-period gates of
    :func:`entry_event_panel` apply per (state, molecule), with their own
    volume threshold since a state holds a share of national volume.
    """
    launched = entries.where(F.col("cohort") == "launched").select("ingredient", "entry_q")
    joined = state_shares.join(launched, "ingredient", "inner").withColumn(
        "t", (F.col("quarter_idx") - F.col("entry_q")).cast("int"))
    panel = _price_columns(joined, ["state", "ingredient"], min_pre_rx, None)
    return panel.select("state", "ingredient", "quarter_idx", "t", "rx", "amt", "rx_generic",
                        "rx_brand", "generic_share", "price_index", "entry_q")


def state_entry_erosion_fits(panel: DataFrame) -> DataFrame:
    """Per state and launched molecule: pre volume and price, fitted curve, shares."""
    keys = ["state", "ingredient"]
    fits = rounded_fit(fit_erosion(panel, keys))
    shares = panel.groupBy(*keys).agg(
        F.first("entry_q").alias("entry_quarter_idx"),
        F.max(F.when(F.col("t") == 0, F.col("generic_share"))).alias("_share_entry"),
        F.max_by("generic_share", "quarter_idx").alias("_share_end"),
    )
    out = fits.join(_pre_stats(panel, keys), keys).join(shares, keys)
    return out.select(
        *keys, F.col("entry_quarter_idx").cast("int").alias("entry_quarter_idx"),
        F.bround("_pre_rx", 0).alias("pre_rx_per_q"),
        F.bround("_pre_price", 2).alias("pre_price"),
        "erosion_rate", "price_floor", "half_life_q",
        F.col("n_points").alias("n_post_points"),
        F.bround("_share_entry", 3).alias("share_at_entry"),
        F.bround("_share_end", 3).alias("share_end"),
    ).orderBy("ingredient", F.col("pre_rx_per_q").desc_nulls_last(), "state")


def unlaunched_price_drift(shares: DataFrame, entries: DataFrame, min_rx: float = 10000) -> DataFrame:
    """Late-to-early price ratio for molecules without observed entry (3 dp).

    Early and late prices are ``sum(amt) / sum(rx)`` over the first and last
    four observed rows; they may overlap when a molecule has fewer than eight.
    """
    unlaunched = entries.where(F.col("cohort") == "unlaunched").select("ingredient")
    rows = shares.join(unlaunched, "ingredient", "left_semi")
    w = Window.partitionBy("ingredient").orderBy("quarter_idx")
    rows = rows.withColumns({
        "_pos": F.row_number().over(w),
        "_n": F.count(F.lit(1)).over(Window.partitionBy("ingredient")),
    })
    early = F.col("_pos") <= 4
    late = F.col("_pos") > F.col("_n") - 4
    per = rows.groupBy("ingredient").agg(
        F.sum(F.when(early, F.col("amt"))).alias("_ea"), F.sum(F.when(early, F.col("rx"))).alias("_er"),
        F.sum(F.when(late, F.col("amt"))).alias("_la"), F.sum(F.when(late, F.col("rx"))).alias("_lr"),
        F.avg("rx").alias("_mean_rx"),
    )
    per = per.where((F.col("_er") > 0) & (F.col("_lr") > 0) & (F.col("_mean_rx") >= F.lit(min_rx)))
    out = per.select("ingredient", (F.col("_ea") / F.col("_er")).alias("early_price"),
                     (F.col("_la") / F.col("_lr")).alias("late_price"))
    return (out.withColumn("price_drift", F.bround(F.col("late_price") / F.col("early_price"), 3))
            .orderBy(F.col("price_drift").desc_nulls_last(), "ingredient"))


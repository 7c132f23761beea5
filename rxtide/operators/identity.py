"""Identity resolution: product keys, directory coverage, code history, crosswalk.

Claims carry 11-digit package codes; the directory and the code-status lookup
know 9-digit product keys. These operators measure how much claimed volume the
directory covers, build the worklist of codes to look up, keep the lookup
history incrementally, and join everything into one crosswalk row per key with
a canonical molecule attached.

Claims are always aggregated to one row per key (or package code) *before*
they meet a dictionary, so the large side of every join is already reduced and
the dictionary side (bounded by the product universe, not by claims volume) can
be broadcast by AQE when its measured size is under the broadcast threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rxtide.functions.keys import claim_key
from rxtide.functions.names import canonical_ingredient
from rxtide.operators.staging import visible

RX = "number_of_prescriptions"

CROSSWALK_COLUMNS = (
    "ndc9", "drug_name", "brand_name", "dosage_form", "route", "rxcui",
    "marketing_category", "application_number", "brand_generic", "source",
)


# ---------------------------------------------------------------- coverage

def directory_keys(directory: DataFrame) -> DataFrame:
    """Distinct non-NULL product keys of the directory, flagged as matched."""
    return (directory.where(F.col("ndc9").isNotNull()).select("ndc9").distinct()
            .withColumn("_matched", F.lit(True)))


def _visible_by_key(staged: DataFrame, *extra) -> DataFrame:
    vis = visible(staged).withColumn("ndc9", claim_key("ndc"))
    return vis.groupBy("ndc9", *extra).agg(F.sum(RX).alias("rx"))


def match_coverage(staged: DataFrame, directory: DataFrame) -> DataFrame:
    """Claimed keys, matched keys, and percent of keys and of rx the directory covers."""
    per_key = _visible_by_key(staged)
    joined = per_key.join(directory_keys(directory), "ndc9", "left")
    matched = F.coalesce(F.col("_matched"), F.lit(False))
    out = joined.agg(
        F.count(F.lit(1)).alias("n_codes"),
        F.count_if(matched).alias("n_matched"),
        F.sum("rx").alias("_all_rx"),
        F.coalesce(F.sum(F.when(matched, F.col("rx"))), F.lit(0)).alias("_matched_rx"),
    )
    return out.select(
        "n_codes", "n_matched",
        F.round(F.try_divide(F.lit(100.0) * F.col("n_matched"), F.nullif("n_codes", F.lit(0))), 1)
        .alias("pct_codes"),
        F.round(F.try_divide(F.lit(100.0) * F.col("_matched_rx"), F.nullif("_all_rx", F.lit(0))), 1)
        .alias("pct_rx"),
    )


def top_unmatched(staged: DataFrame, directory: DataFrame, k: int = 20) -> DataFrame:
    """Largest claimed keys the directory lacks, with a sample name and active years."""
    vis = visible(staged).withColumn("ndc9", claim_key("ndc"))
    per_key = vis.groupBy("ndc9").agg(
        F.sum(RX).alias("rx"), F.max("product_name").alias("product_name"),
        F.min("year").alias("first_year"), F.max("year").alias("last_year"))
    missing = per_key.join(directory_keys(directory), "ndc9", "left_anti")
    return (missing.orderBy(F.col("rx").desc_nulls_last(), F.col("ndc9").asc_nulls_last())
            .limit(k).select("ndc9", "rx", "product_name", "first_year", "last_year"))


def coverage_by_year(staged: DataFrame, directory: DataFrame) -> DataFrame:
    """Per year, percent of visible rx whose key the directory covers (1 dp)."""
    per_key = _visible_by_key(staged, "year")
    joined = per_key.join(directory_keys(directory), "ndc9", "left")
    out = joined.groupBy("year").agg(
        F.sum("rx").alias("_all"),
        F.sum(F.when(F.col("_matched"), F.col("rx"))).alias("_m"))
    return out.select(
        "year",
        F.round(F.try_divide(F.lit(100.0) * F.col("_m"), F.nullif("_all", F.lit(0))), 1)
        .alias("pct_rx_matched"),
    ).orderBy("year")


def combined_coverage(staged: DataFrame, directory: DataFrame, history: DataFrame) -> DataFrame:
    """Per year (as text) and over all years, rx covered by directory or history keys."""
    known = (
        directory.where(F.col("ndc9").isNotNull()).select("ndc9")
        .unionByName(history.where(F.col("rxcui").isNotNull()).select("ndc9"))
        .distinct().withColumn("_matched", F.lit(True))
    )
    per_key = _visible_by_key(staged, "year")
    joined = per_key.join(known, "ndc9", "left")
    out = joined.rollup("year").agg(
        F.grouping("year").alias("_total_row"),
        F.sum("rx").cast("long").alias("total_rx"),
        F.sum(F.when(F.col("_matched"), F.col("rx"))).cast("long").alias("matched_rx"),
    )
    return out.select(
        F.when(F.col("_total_row") == 1, F.lit("ALL YEARS"))
        .otherwise(F.col("year").cast("string")).alias("year"),
        "total_rx", "matched_rx",
        F.round(F.try_divide(F.lit(100.0) * F.col("matched_rx"), F.nullif("total_rx", F.lit(0))), 2)
        .alias("pct_rx_matched"),
    ).orderBy("year")  # digits sort before "ALL YEARS"


# ---------------------------------------------------------- code lookups

def unmatched_worklist(staged: DataFrame, directory: DataFrame) -> DataFrame:
    """Per claimed key absent from the directory, its package code with the most rx.

    Ties go to the smallest package code; a code whose counts are all NULL
    ranks last.
    """
    per_code = _visible_by_key(staged, "ndc")
    missing = per_code.join(directory_keys(directory), "ndc9", "left_anti")
    best = Window.partitionBy("ndc9").orderBy(F.col("rx").desc_nulls_last(), F.col("ndc").asc())
    return (
        missing.withColumn("_r", F.row_number().over(best)).where(F.col("_r") == 1)
        .select("ndc9", F.col("ndc").alias("ndc11"), F.col("rx").cast("long").alias("rx"))
        .orderBy(F.col("rx").desc_nulls_last(), F.col("ndc9").asc())
    )


def resolve_codes(worklist: DataFrame, parsed: DataFrame, history: DataFrame) -> DataFrame:
    """New history rows: worklist keys not yet stored whose code has a reply.

    Stored keys, failures included, are never redone; codes without a reply
    stay pending and add nothing.
    """
    pending = worklist.join(history.select("ndc9"), "ndc9", "left_anti")
    return pending.join(parsed, pending["ndc11"] == parsed["ndc11"], "inner").select(
        pending["ndc9"], pending["ndc11"].alias("ndc11_queried"),
        "status", "active", "rxcui", "concept_name")


def resolution_hit_rate(done: DataFrame, column: str) -> DataFrame:
    """Rows looked up, rows resolved (non-NULL ``column``) and percent resolved."""
    return done.agg(
        F.count(F.lit(1)).alias("queried"), F.count(column).alias("resolved"),
    ).select(
        "queried", "resolved",
        F.try_divide(F.lit(100.0) * F.col("resolved"), F.nullif("queried", F.lit(0)))
        .alias("pct_resolved"),
    )


# -------------------------------------------------------------- crosswalk

def dedupe_directory(directory: DataFrame) -> DataFrame:
    """One directory row per non-NULL key.

    A row with a generic name wins, then the latest ``marketing_start`` (text
    order, NULL last), then the smallest raw code; the remaining columns break
    any further tie so the choice never depends on input order.
    """
    order = [
        F.col("generic_name").isNull().asc(),
        F.col("marketing_start").desc_nulls_last(),
        F.col("product_ndc_raw").asc_nulls_last(),
    ] + [F.col(c).asc_nulls_last() for c in (
        "generic_name", "brand_name", "dosage_form", "route", "marketing_category",
        "application_number", "labeler_name", "marketing_end")]
    w = Window.partitionBy("ndc9").orderBy(*order)
    return (directory.where(F.col("ndc9").isNotNull())
            .withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r"))


def classify_brand_generic(category="marketing_category", concept="concept_name"):
    """'generic', 'brand' or 'other' from the category, else the concept name.

    Category prefixes match in any case (``ANDA`` generic; ``NDA``, ``BLA``
    brand); concept-name prefixes match exactly (``ANDA`` generic, ``NDA``
    brand). The first match wins.
    """
    mc = F.upper(F.col(category))
    cn = F.col(concept)
    return (
        F.when(mc.startswith("ANDA"), F.lit("generic"))
        .when(mc.startswith("NDA") | mc.startswith("BLA"), F.lit("brand"))
        .when(cn.startswith("ANDA"), F.lit("generic"))
        .when(cn.startswith("NDA"), F.lit("brand"))
        .otherwise(F.lit("other"))
    )


def build_crosswalk(directory: DataFrame, history: DataFrame) -> DataFrame:
    """Deduplicated directory full-outer-joined with resolved history, one row per key."""
    d = dedupe_directory(directory).select(
        "ndc9", "generic_name", "brand_name", "dosage_form", "route",
        "marketing_category", "application_number", F.lit(True).alias("_in_directory"))
    h = history.where(F.col("rxcui").isNotNull()).select("ndc9", "rxcui", "concept_name")
    x = d.join(h, "ndc9", "full")
    return x.select(
        "ndc9",
        F.coalesce("generic_name", "concept_name").alias("drug_name"),
        "brand_name", "dosage_form", "route", "rxcui", "marketing_category",
        "application_number",
        classify_brand_generic().alias("brand_generic"),
        F.when(F.col("_in_directory"), F.lit("fda")).otherwise(F.lit("rxnav")).alias("source"),
    )


class DuplicateKeyError(RuntimeError):
    """Raised when a table that must be unique per key repeats a key."""


def assert_unique_keys(df: DataFrame, key: str = "ndc9") -> None:
    """Fail when any key value repeats."""
    dupes = (df.groupBy(key).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
             .agg(F.count(F.lit(1)).alias("k")).first()["k"])
    if dupes:
        raise DuplicateKeyError(f"{dupes} {key} values repeat")


def crosswalk_audit(crosswalk: DataFrame) -> DataFrame:
    """Rows and missing names by source, rows by class, total and duplicate keys."""
    null_long = F.lit(None).cast("long")
    by_source = crosswalk.groupBy(F.col("source").alias("label")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("drug_name").isNull()).alias("n_missing_name"),
    ).select(F.lit("source").alias("section"), "label", "n_rows", "n_missing_name",
             null_long.alias("duplicate_keys"))
    by_class = crosswalk.groupBy(F.col("brand_generic").alias("label")).agg(
        F.count(F.lit(1)).alias("n_rows"),
    ).select(F.lit("class").alias("section"), "label", "n_rows",
             null_long.alias("n_missing_name"), null_long.alias("duplicate_keys"))
    total = crosswalk.agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("ndc9").alias("_k"),
    ).select(F.lit("total").alias("section"), F.lit("all").alias("label"), "n_rows",
             null_long.alias("n_missing_name"),
             (F.col("n_rows") - F.col("_k")).alias("duplicate_keys"))
    return by_source.unionByName(by_class).unionByName(total)


# ------------------------------------------------------------ ingredients

def canonical_names(crosswalk: DataFrame) -> DataFrame:
    """Each distinct non-NULL drug name with its canonical salt-free molecule list."""
    names = crosswalk.where(F.col("drug_name").isNotNull()).select("drug_name").distinct()
    return names.select("drug_name", canonical_ingredient("drug_name").alias("canonical"))


def wanted_concepts(crosswalk: DataFrame) -> DataFrame:
    """Distinct concept ids of lookup-sourced crosswalk rows."""
    return (crosswalk.where((F.col("source") == "rxnav") & F.col("rxcui").isNotNull())
            .select("rxcui").distinct())


def resolve_ingredients(crosswalk: DataFrame, parsed: DataFrame, done: DataFrame) -> DataFrame:
    """New concept rows: wanted ids not yet stored that have a reply."""
    pending = wanted_concepts(crosswalk).join(done.select("rxcui"), "rxcui", "left_anti")
    return pending.join(parsed.select("rxcui", "ingredient"), "rxcui", "inner")


def enrich_crosswalk(crosswalk: DataFrame, concepts: DataFrame) -> DataFrame:
    """Crosswalk rows plus ``ingredient``.

    Lookup-sourced rows take their stored ingredient as is; every other row,
    or one without a stored value, takes the canonical form of its drug name
    (NULL when the name is NULL or reduces to nothing).
    """
    c = concepts.select(F.col("rxcui").alias("_rxcui"), F.col("ingredient").alias("_looked_up"))
    x = crosswalk.join(
        c, (crosswalk["rxcui"] == c["_rxcui"]) & (crosswalk["source"] == F.lit("rxnav")), "left")
    ingredient = (
        F.when((F.col("source") == "rxnav") & F.col("_looked_up").isNotNull(), F.col("_looked_up"))
        .otherwise(F.nullif(canonical_ingredient("drug_name"), F.lit("")))
    )
    return x.select(*CROSSWALK_COLUMNS, ingredient.alias("ingredient"))


def consolidation_report(enriched: DataFrame) -> DataFrame:
    """Rows, rows without ingredient, distinct names and ingredients, and their gap."""
    return enriched.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("ingredient").isNull()).alias("missing_ingredient"),
        F.count_distinct("drug_name").alias("distinct_names"),
        F.count_distinct("ingredient").alias("distinct_ingredients"),
    ).withColumn("merged", F.col("distinct_names") - F.col("distinct_ingredients"))


# ----------------------------------------------------- top names/molecules

def _visible_by_code(staged: DataFrame) -> DataFrame:
    # One row per package code; its key is derived after the reduction.
    return (visible(staged).groupBy("ndc").agg(F.sum(RX).alias("rx"))
            .withColumn("ndc9", claim_key("ndc")))


def top_drug_names(staged: DataFrame, crosswalk: DataFrame, k: int = 15) -> DataFrame:
    """Drug names with the most visible rx and their distinct package codes."""
    joined = _visible_by_code(staged).join(crosswalk.select("ndc9", "drug_name"), "ndc9")
    agg = joined.groupBy("drug_name").agg(
        F.sum("rx").alias("rx"), F.count("ndc").alias("n_ndc11"))
    return (agg.orderBy(F.col("rx").desc_nulls_last(), F.col("drug_name").asc_nulls_last())
            .limit(k))


def top_ingredients(staged: DataFrame, enriched: DataFrame, k: int = 15) -> DataFrame:
    """Molecules with the most visible rx, their name variants and package codes."""
    joined = _visible_by_code(staged).join(
        enriched.select("ndc9", "drug_name", "ingredient"), "ndc9")
    agg = joined.groupBy("ingredient").agg(
        F.sum("rx").alias("rx"),
        F.count_distinct("drug_name").alias("n_name_variants"),
        F.count("ndc").alias("n_ndc11"))
    return (agg.orderBy(F.col("rx").desc_nulls_last(), F.col("ingredient").asc_nulls_last())
            .limit(k))

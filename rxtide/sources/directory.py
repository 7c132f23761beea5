"""The product directory: nested listing records flattened to one row each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxtide.functions.keys import directory_key
from rxtide.sources.schemas import DIRECTORY_PAGE

DIRECTORY_COLUMNS = (
    "ndc9", "product_ndc_raw", "generic_name", "brand_name", "active_ingredients",
    "strengths", "dosage_form", "route", "product_type", "marketing_start", "marketing_end",
    "labeler_name", "marketing_category", "application_number",
)


def read_directory_pages(spark: SparkSession, paths) -> DataFrame:
    """Listing records from landed JSON pages whose ``results`` array holds them."""
    pages = spark.read.schema(DIRECTORY_PAGE).option("multiLine", True).json(paths)
    return pages.select(F.inline("results"))


def _joined(items, field: str):
    # Missing fields count as '', an empty list or an empty result gives NULL.
    if field == "name":
        parts = F.transform(items, lambda x: F.coalesce(F.lower(x[field]), F.lit("")))
    else:
        parts = F.transform(items, lambda x: F.coalesce(x[field], F.lit("")))
    return F.nullif(F.array_join(parts, "; "), F.lit(""))


def flatten_directory(records: DataFrame) -> DataFrame:
    """One row per listing record with its 9-digit key and joined ingredient text.

    Generic and brand names are lower-cased (not trimmed) and empty becomes
    NULL; ingredient names and strengths are joined with ``"; "`` in list
    order; routes are joined the same way. Date texts pass unchanged.
    """
    return records.select(
        directory_key("product_ndc").alias("ndc9"),
        F.col("product_ndc").alias("product_ndc_raw"),
        F.nullif(F.lower("generic_name"), F.lit("")).alias("generic_name"),
        F.nullif(F.lower("brand_name"), F.lit("")).alias("brand_name"),
        _joined(F.col("active_ingredients"), "name").alias("active_ingredients"),
        _joined(F.col("active_ingredients"), "strength").alias("strengths"),
        "dosage_form",
        F.nullif(F.array_join("route", "; "), F.lit("")).alias("route"),
        "product_type",
        F.col("marketing_start_date").alias("marketing_start"),
        F.col("marketing_end_date").alias("marketing_end"),
        "labeler_name", "marketing_category", "application_number",
    )


def directory_key_audit(directory: DataFrame) -> DataFrame:
    """Rows, rows without a key, and surplus rows per key (NULL keys form one group)."""
    per_key = directory.groupBy("ndc9").agg(F.count(F.lit(1)).alias("n"))
    return per_key.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("n_rows"),
        F.coalesce(F.sum(F.when(F.col("ndc9").isNull(), F.col("n"))), F.lit(0))
        .cast("long").alias("null_keys"),
        F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("long").alias("duplicate_keys"),
    )

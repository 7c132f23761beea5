"""Approved drug products: delimited text in, typed approval rows out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

APPROVAL_DATE_FORMAT = "MMM d, yyyy"


def read_approval_products(spark: SparkSession, paths, sep: str = "~") -> DataFrame:
    """Approval records from ``~``-delimited text with a header, every column text."""
    return spark.read.option("sep", sep).option("header", True).csv(paths)


def load_approvals(products: DataFrame) -> DataFrame:
    """Lower-case trimmed column names, trimmed lower-case ingredient, parsed dates.

    Dates that are not ``Mon d, yyyy`` (``Approved Prior to ...``, empty) are NULL.
    Every other column passes through as text.
    """
    renamed = products.toDF(*[c.strip().lower() for c in products.columns])
    cols = []
    for c in renamed.columns:
        if c == "ingredient":
            cols.append(F.lower(F.regexp_replace(F.col(c), r"(?U)^\s+|\s+$", "")).alias(c))
        elif c == "approval_date":
            cols.append(F.try_to_date(F.col(c), APPROVAL_DATE_FORMAT).alias(c))
        else:
            cols.append(F.col(c).cast("string").alias(c))
    return renamed.select(*cols)


def approval_summary(approvals: DataFrame) -> DataFrame:
    """Rows, distinct ingredients, brand (``N``) rows and generic (``A``) rows."""
    return approvals.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("ingredient").alias("n_ingredients"),
        F.count_if(F.col("appl_type") == "N").alias("n_brand"),
        F.count_if(F.col("appl_type") == "A").alias("n_generic"),
    )

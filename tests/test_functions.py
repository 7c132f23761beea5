"""Column expressions on small hand-built rows, including odd values."""

from __future__ import annotations

import time

from pyspark.sql import functions as F

from rxtide.functions import canonical_ingredient, directory_key, lenient_double, lenient_long


def one_col(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_lenient_counts(spark):
    values = ["12", " 12 ", "12.0", "12.5", "1e3", "1,200", "", None, "n/a", "-3", "Q3", "$5", "12e2"]
    assert one_col(spark, values, lenient_long) == [
        12, 12, 12, 13, 1000, None, None, None, None, -3, None, None, 1200]


def test_lenient_amounts(spark):
    values = ["1.5", " 2 ", "$5", "1e-1", "abc", "NaN", "Infinity", "1.5d"]
    assert one_col(spark, values, lenient_double) == [1.5, 2.0, None, 0.1, None, None, None, None]


def test_long_whole_numbers_and_all_white_space(spark):
    values = ["\t+7\x0b\n", "\f-0 \r", "9223372036854775807", "9223372036854775808", "1" * 30, "1" * 40, "1 2", "\u00a05"]
    assert one_col(spark, values, lenient_long) == [7, 0, 2**63 - 1, None, None, None, None, None]


def test_blanks_inside_a_value_are_read_once(spark):
    start = time.monotonic()
    assert one_col(spark, [f"{i}{' ' * 100_000}x" for i in range(20)], lenient_double) == [None] * 20
    assert time.monotonic() - start < 20


def test_directory_key(spark):
    values = ["71-155", "123456-1", "1-2-3", "", None, "0102-0473", "102-473", "00102-473", "0102-"]
    assert one_col(spark, values, directory_key) == [
        "000710155", "1234560001", None, None, None, "001020473", "001020473", "001020473",
        "001020000"]


def test_canonical_ingredient(spark):
    values = [
        "Metformin Hydrochloride", "atorvastatin calcium trihydrate",
        "hydrocodone bitartrate and acetaminophen", "sodium chloride", "fluticasone furoate", "",
        "insulin, human", "b hcl and a", "a, b, and c", "Zorvatinib Hydrochloride",
        "  x  sodium / y ", "b; a; b",
    ]
    assert one_col(spark, values, canonical_ingredient) == [
        "metformin", "atorvastatin", "acetaminophen; hydrocodone", "sodium", "fluticasone furoate",
        "", "human; insulin", "a; b", "a; and c; b", "zorvatinib", "x; y", "a; b"]

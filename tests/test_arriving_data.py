"""Landed data that grows, changes form or breaks the rules between two calls."""

from __future__ import annotations

import glob
import math
import os
import shutil

import pytest
from pyspark.sql import functions as F

from folders import data_dir
from rxtide.operators import features as ft
from rxtide.plans import claims_reports as cr
from rxtide.plans import study_reports as sr
from rxtide.sources import claims_zone
from rxtide.streaming.claims_stream import claims_stream_staging


@pytest.fixture
def landing(tmp_path):
    """A private copy of the smallest tables, but for the claims."""
    for file in glob.glob(data_dir("sf0.001") + "/*.parquet"):
        if not file.endswith("/drug_claims.parquet"):
            shutil.copyfile(file, tmp_path / os.path.basename(file))
    return tmp_path


def land(claims, folder, name="drug_claims"):
    """Add claims to a table that is a folder of files."""
    claims.write.mode("append").parquet(str(folder / f"{name}.parquet"))


def test_later_queries_see_more_claims(spark, landing):
    claims = spark.read.parquet(data_dir("sf0.001") + "/drug_claims.parquet")
    land(claims.limit(1000), landing)
    first = cr.claims_staging(spark, str(landing)).count() + cr.claims_quarantine(spark, str(landing)).count()
    land(claims.limit(500), landing)
    second = cr.claims_staging(spark, str(landing)).count() + cr.claims_quarantine(spark, str(landing)).count()
    assert (first, second) == (1000, 1500)
    streamed = claims_stream_staging(spark, str(landing))
    assert streamed.exceptAll(cr.claims_staging(spark, str(landing))).count() == 0 < streamed.count()


def test_stream_names_a_missing_column(spark, landing):
    land(spark.read.parquet(data_dir("sf0.001") + "/drug_claims.parquet").drop("suppression_used"), landing)
    with pytest.raises(ValueError, match="suppression_used"):
        claims_stream_staging(spark, str(landing))


def test_bad_quarters_are_reported_not_fatal(spark, landing):
    claims = spark.read.parquet(data_dir("sf0.001") + "/drug_claims.parquet")
    quarter = F.when(F.col("quarter") == "1", "5").when(F.col("quarter") == "2", "99999999999").otherwise(F.col("quarter"))
    land(claims.withColumn("quarter", quarter), landing)
    checks = {r["check"]: r["passed"] for r in sr.warehouse_checks(spark, str(landing)).collect()}
    assert [k for k, ok in checks.items() if not ok] == ["fact_quarter_range"]
    assert sr.warehouse_summary(spark, str(landing)).count() == 1


def test_next_load_completes_the_manifest(spark, tmp_path, monkeypatch):
    claims = spark.read.parquet(data_dir("sf0.001") + "/drug_claims.parquet").filter("state in ('CA', 'TX')")
    datasets = spark.read.parquet(data_dir("sf0.001") + "/claim_datasets.parquet")
    zone = str(tmp_path / "zone")

    def stop(*args):
        raise KeyboardInterrupt

    with monkeypatch.context() as m:
        m.setattr(claims_zone, "partition_manifest", stop)
        with pytest.raises(KeyboardInterrupt):
            claims_zone.ingest_partitions(claims, zone, datasets)
    rows = claims_zone.ingest_partitions(claims, zone, datasets)
    assert rows.agg(F.sum("row_count")).first()[0] == claims.count()
    age = rows.select((F.unix_timestamp(F.now()) - F.unix_timestamp("loaded_at")).alias("age")).first()["age"]
    assert 0 <= age < 600
    assert claims_zone.ingest_partitions(claims, zone, datasets).count() == 0


def test_lags_and_rolling_values_by_hand(spark):
    rows = [("CA", "x", q, 2018 + q // 4, q % 4 + 1, n) for q, n in enumerate([0, 1, 3, 7, 15, 31])]
    panel = spark.createDataFrame(rows, "state string, ingredient string, quarter_idx int, year int, quarter int, prescriptions long")
    out = {r["quarter_idx"]: r for r in ft.lag_features(panel).collect()}
    one = math.log(2)  # the log of one more than each count is its quarter times this
    assert out[0]["y_lag1"] is None and out[3]["y_rollmean4"] is None
    assert (out[5]["y_lag1"], out[5]["y_lag4"], out[5]["y_rollmean4"]) == pytest.approx((4 * one, one, 2.5 * one))

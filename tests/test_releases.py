"""Steps that depend on earlier runs: gated releases, test years that land later and stored lookups."""

from __future__ import annotations

import glob
import os
import shutil

import pytest
from pyspark.sql import functions as F

from folders import data_dir
from rxtide.operators.staging import PartitionGateError
from rxtide.plans import dictionary_reports as dr
from rxtide.plans import forecast_reports as fr
from rxtide.plans import jobs

FACT = "state string, drug_key string, year int, prescriptions long"


def report(spark, *passed):
    return spark.createDataFrame([(year, state, ok, None if ok else "no staged rows") for year, state, ok in passed],
                                 "year int, state string, passed boolean, problems string")


def test_releases_hold_back_failed_partitions(spark, tmp_path):
    first = spark.createDataFrame([("CA", "a", 2020, 1), ("TX", "a", 2020, 2), ("NY", "a", 2020, 3)], FACT)
    later = first.withColumn("prescriptions", F.col("prescriptions") * 10)
    good = report(spark, (2020, "CA", True), (2020, "TX", True))
    bad = report(spark, (2020, "CA", False), (2020, "TX", True), (2020, "NY", True))
    rows = lambda df: sorted((r["state"], r["prescriptions"]) for r in df.collect())
    root = str(tmp_path / "releases")
    with pytest.raises(PartitionGateError):
        jobs.release_fact(first, bad, root, on_failure="stop")
    assert not os.path.exists(root + "/facts")
    assert rows(jobs.release_fact(first, good, root)) == [("CA", 1), ("TX", 2)]
    assert rows(jobs.release_fact(first, good, root)) == [("CA", 1), ("TX", 2)]
    os.makedirs(root + "/facts/99")  # a release that never finished
    assert rows(jobs.release_fact(later, bad, root)) == [("CA", 1), ("NY", 30), ("TX", 20)]
    assert rows(jobs.release_fact(later, report(spark, *[(2020, s, True) for s in ("CA", "TX", "NY")]), root)) == rows(later)


def test_every_landed_year_is_tested(spark, tmp_path):
    """The claims of 2023 land once more as made-up claims of 2024."""
    for file in glob.glob(data_dir("sf0.01") + "/*.parquet"):
        if not file.endswith(("/drug_claims.parquet", "/claim_datasets.parquet")):
            shutil.copyfile(file, tmp_path / os.path.basename(file))
    for name in ("drug_claims", "claim_datasets"):
        rows = spark.read.parquet(f"{data_dir('sf0.01')}/{name}.parquet")
        added = rows.where("year = 2023").withColumn("year", F.lit(2024).cast(rows.schema["year"].dataType))
        rows.union(added).write.parquet(str(tmp_path / f"{name}.parquet"))
    known = {r["test_year"]: r for r in fr.backtest_by_test_year(spark, data_dir("sf0.01")).collect()}
    scores = {r["model"]: r["mase"] for r in fr.model_scores(spark, data_dir("sf0.01")).collect()}
    assert sorted(known) == [2021, 2022, 2023]
    assert (known[2023]["naive_mase"], known[2023]["seasonal_naive_mase"]) == (scores["naive"], scores["seasonal_naive"])
    more = {r["test_year"]: r for r in fr.backtest_by_test_year(spark, str(tmp_path)).collect()}
    assert sorted(more) == [2021, 2022, 2023, 2024] and more[2024]["n_actuals"] >= more[2023]["n_actuals"] > 0
    assert more[2024]["seasonal_naive_mase"] == 0.0


def test_hidden_counts_move_demand_in_proportion(spark, tables):
    out = {r["fill"]: r for r in fr.suppression_sensitivity(spark, tables).collect()}
    scores = {r["model"]: r["mase"] for r in fr.model_scores(spark, tables).collect()}
    assert (out["none"]["naive_mase"], out["none"]["seasonal_naive_mase"]) == (scores["naive"], scores["seasonal_naive"])
    low, high = (out[k]["total_rx"] - out["none"]["total_rx"] for k in ("low", "high"))
    assert high == 10 * low > 0


def test_lookups_are_kept_when_inputs_change(spark, tmp_path):
    """Replies that are withdrawn or arrive later, made up from the smallest tables."""
    for file in glob.glob(data_dir("sf0.001") + "/*.parquet"):
        if not file.endswith("/ndc_status_replies.parquet"):
            shutil.copyfile(file, tmp_path / os.path.basename(file))
    replies = spark.read.parquet(data_dir("sf0.001") + "/ndc_status_replies.parquet").orderBy("ndc11")
    path = str(tmp_path / "ndc_status_replies.parquet")
    replies.where(F.crc32("ndc11") % 2 == 0).write.parquet(path)
    first = dr.code_history_refresh(spark, str(tmp_path)).collect()
    replies.withColumn("body", F.lit(None).cast("string")).write.mode("overwrite").parquet(path)
    second = dr.code_history_refresh(spark, str(tmp_path)).collect()
    assert 0 < len(first) < len(second) and set(first) < set(second)
    assert {r["status"] for r in set(second) - set(first)} == {"QUERY_FAILED"}

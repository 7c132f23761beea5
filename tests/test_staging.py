"""Staging: typing, the staged/quarantine split, reports and the partition gate."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from rxtide.operators import staging as st
from rxtide.plans import jobs
from rxtide.sources.schemas import CLAIM_COLUMNS


def claim(**kw):
    base = dict(utilization_type="FFSU", state="CA", ndc="00001000101", labeler_code="00001",
                product_code="0001", package_size="01", year="2020", quarter="1",
                suppression_used="false", product_name="ABC", units_reimbursed="10",
                number_of_prescriptions="5", total_amount_reimbursed="50.0",
                medicaid_amount_reimbursed="50", non_medicaid_amount_reimbursed="0")
    base.update(kw)
    return tuple(base[c] for c in CLAIM_COLUMNS)


def frame(spark, rows):
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in CLAIM_COLUMNS))


def test_missing_column_is_named(spark):
    df = frame(spark, [claim()]).drop("ndc")
    with pytest.raises(ValueError, match="ndc"):
        st.stage_typed(df)


def test_non_integer_year_fails(spark):
    df = frame(spark, [claim(year="20x0")])
    with pytest.raises(Exception, match="year"):
        st.stage_typed(df).collect()


def test_split_conserves_rows(spark):
    rows = [
        claim(suppression_used="true", number_of_prescriptions=None, total_amount_reimbursed=None),
        claim(suppression_used="false", number_of_prescriptions=None, total_amount_reimbursed=None),
        claim(suppression_used="TRUE", number_of_prescriptions="", total_amount_reimbursed=""),
        claim(suppression_used=None, number_of_prescriptions="n/a"),
        claim(suppression_used=None),
        claim(units_reimbursed="bad"),
        claim(quarter="Q3"),
        claim(), claim(),  # an exact repeat is kept twice
    ]
    typed = st.stage_typed(frame(spark, rows))
    staged, bad = st.staged_rows(typed).collect(), st.quarantined_rows(typed).collect()
    assert len(staged) + len(bad) == len(rows)
    assert len(bad) == 3
    assert [r["_raw_rx"] for r in bad] == [None, "", "n/a"]
    units = [r["units_reimbursed"] for r in staged]
    assert None in units  # only a bad units value does not quarantine
    assert sum(1 for r in staged if r["quarter"] is None) == 1
    assert sum(1 for r in staged if r["suppressed"] is None) == 1


def test_staging_report_and_gate(spark):
    good = [claim(quarter=str(q % 4 + 1)) for q in range(95)]
    bad = [claim(number_of_prescriptions="x") for _ in range(5)]
    typed = st.stage_typed(frame(spark, good + bad))
    report = st.staging_report(typed).collect()[0]
    assert (report["good"], report["bad"], report["bad_pct"]) == (95, 5, 5.0)
    datasets = spark.createDataFrame([(2020, "a")], "year int, dataset_id string")
    expected = st.expected_partitions(datasets, frame(spark, good))
    rep = st.validate_partitions(st.staged_rows(typed), st.quarantined_rows(typed), expected)
    assert rep.collect()[0]["passed"] is True
    st.assert_partitions_pass(rep)
    typed6 = st.stage_typed(frame(spark, good[:94] + bad + bad[:1]))
    rep6 = st.validate_partitions(st.staged_rows(typed6), st.quarantined_rows(typed6), expected)
    row = rep6.collect()[0]
    assert row["passed"] is False and "quarantine" in row["problems"]
    with pytest.raises(st.PartitionGateError):
        st.assert_partitions_pass(rep6)


def test_gate_fails_without_expected_partitions(spark):
    empty = spark.createDataFrame([], "year int, state string, passed boolean")
    with pytest.raises(st.PartitionGateError):
        st.assert_partitions_pass(empty)


def test_restaging_replaces_old_quarantine(spark, tmp_path):
    zone = str(tmp_path / "zone")
    jobs.stage_claims(frame(spark, [claim(), claim(number_of_prescriptions="x")]), zone)
    assert jobs.read_quarantine(spark, zone).count() == 1
    jobs.stage_claims(frame(spark, [claim(), claim()]), zone)
    assert jobs.read_quarantine(spark, zone).count() == 0
    assert jobs.read_staged(spark, zone).count() == 2


def test_staging_partitions_by_year_and_state(spark, tmp_path):
    zone = str(tmp_path / "zone")
    jobs.stage_claims(frame(spark, [claim(state="TX"), claim(state="CA", year="2021")]), zone)
    parts = sorted(p.name for p in tmp_path.joinpath("zone").iterdir() if p.name.startswith("year="))
    assert parts == ["year=2020", "year=2021"]
    pruned = jobs.read_staged(spark, zone, years=[2021])
    assert pruned.select(F.collect_set("state")).first()[0] == ["CA"]


def by_state(spark, scattered):
    """Four rows of each of as many states as there are tasks, state by state or scattered."""
    n = spark.sparkContext.defaultParallelism
    states = [f"S{i % n if scattered else i // 4}" for i in range(4 * n)]
    rows = [claim(state=s, ndc=f"{i:011d}", number_of_prescriptions="x" if i % 5 == 0 else "5") for i, s in enumerate(states)]
    return frame(spark, rows).repartitionByRange(n, "ndc") if scattered else frame(spark, rows)


def test_claims_landed_by_state_are_staged_without_a_shuffle(spark, tmp_path):
    ordered, scattered = by_state(spark, False), by_state(spark, True)
    assert jobs.lies_by_partition(ordered, min_rows=4)
    assert not jobs.lies_by_partition(ordered)  # too few rows for a file of their own
    assert not jobs.lies_by_partition(scattered, min_rows=4)
    assert not jobs.lies_by_partition(ordered.limit(0), min_rows=4)
    zones = []
    for i, rebalance in enumerate((False, True)):
        before = spark.conf.get(jobs.OPEN_FILES)
        jobs.stage_claims(ordered, str(tmp_path / f"zone{i}"), rebalance)
        assert spark.conf.get(jobs.OPEN_FILES) == before
        zones.append(sorted(map(str, jobs.read_zone(spark, str(tmp_path / f"zone{i}")).collect())))
    assert zones[0] == zones[1] and len(zones[0]) == ordered.count()


def test_only_quarantined_rows_store_their_raw_text(spark, tmp_path):
    zone = str(tmp_path / "zone")
    jobs.stage_claims(frame(spark, [claim(), claim(number_of_prescriptions="x")]), zone)
    stored = jobs.read_zone(spark, zone).select(jobs.ZONE_COLUMN, "_raw_rx", "_raw_total_amt").collect()
    assert sorted(map(tuple, stored), key=str) == [("quarantine", "x", "50.0"), ("staged", None, None)]

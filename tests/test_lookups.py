"""Reply parsing, directory flattening, incremental lookups and the crosswalk."""

from __future__ import annotations

import datetime

import pytest

from rxtide.operators import identity as idn
from rxtide.plans import jobs
from rxtide.sources.approvals import load_approvals
from rxtide.sources.directory import directory_key_audit, flatten_directory
from rxtide.sources.replies import parse_code_status, parse_related_ingredients
from rxtide.sources.schemas import DIRECTORY_RECORD


def test_code_status_parse(spark):
    bodies = [
        ("a", '{"ndcStatus": {"status": "ACTIVE", "active": "YES", "rxcui": "1", "conceptName": "x"}}'),
        ("b", '{"ndcStatus": {"status": "UNKNOWN", "active": "NO", "rxcui": "", "conceptName": ""}}'),
        ("c", "{}"),
        ("d", None),
        ("e", "<html>error page</html>"),  # made up: a failed request landed as an error page
        ("f", "[1, 2]"),
    ]
    df = spark.createDataFrame(bodies, "ndc11 string, body string")
    out = {r["ndc11"]: tuple(r)[1:] for r in parse_code_status(df).collect()}
    assert out["a"] == ("ACTIVE", "YES", "1", "x")
    assert out["b"] == ("UNKNOWN", "NO", None, None)
    assert out["c"] == (None, None, None, None)
    for key in "def":
        assert out[key] == ("QUERY_FAILED", None, None, None)


def test_related_ingredient_parse(spark):
    body = ('{"relatedGroup": {"conceptGroup": [{"tty": "IN", "conceptProperties": '
            '[{"name": "B"}, {"name": "a"}, {"name": "b"}, {"name": ""}]}, {"tty": "IN"}, '
            '{"tty": "PIN", "conceptProperties": [{"name": "z"}]}]}}')
    rows = [("1", body), ("2", None), ("3", "not json"), ("4", '{"relatedGroup": {}}')]
    df = spark.createDataFrame(rows, "rxcui string, body string")
    out = {r["rxcui"]: (r["ingredient"], r["failed"]) for r in parse_related_ingredients(df).collect()}
    assert out == {"1": ("a; b", False), "2": (None, True), "3": (None, True), "4": (None, False)}


def test_directory_flatten_and_audit(spark):
    recs = [
        ("0102-0473", "Zorvatinib Hydrochloride", "", [("ZORV", "10 mg"), (None, "5 mg")], "TAB",
         ["ORAL", "BUCCAL"], "RX", "20200101", None, "L", "NDA", "NDA1"),
        ("102-473", None, None, [], "TAB", [], "RX", "20210101", None, "L", "ANDA", "A1"),
        (None, "x", None, None, None, None, None, None, None, None, None, None),
        ("", "y", None, None, None, None, None, None, None, None, None, None),
    ]
    d = flatten_directory(spark.createDataFrame(recs, DIRECTORY_RECORD))
    rows = d.collect()
    assert rows[0]["ndc9"] == "001020473" and rows[1]["ndc9"] == "001020473"
    assert rows[0]["generic_name"] == "zorvatinib hydrochloride" and rows[0]["brand_name"] is None
    assert rows[0]["active_ingredients"] == "zorv; " and rows[0]["strengths"] == "10 mg; 5 mg"
    assert rows[0]["route"] == "ORAL; BUCCAL"
    assert rows[1]["active_ingredients"] is None and rows[1]["route"] is None
    audit = directory_key_audit(d).collect()[0]
    assert tuple(audit) == (4, 2, 2)
    deduped = idn.dedupe_directory(d).collect()
    assert len(deduped) == 1 and deduped[0]["generic_name"] == "zorvatinib hydrochloride"


def test_brand_generic_classes(spark):
    rows = [("NDA AUTHORIZED GENERIC", None), ("anda", None), (None, "BLA1 x"),
            (None, "ANDA000002 mol 10 MG"), (None, "NDA000001 mol"), ("bla", None)]
    df = spark.createDataFrame(rows, "marketing_category string, concept_name string")
    got = [r[0] for r in df.select(idn.classify_brand_generic()).collect()]
    assert got == ["brand", "generic", "other", "generic", "brand", "brand"]


def test_approval_dates(spark):
    rows = [(" Foo HCL ", "N", "Apr 3, 1998"), ("foo", "A", "Approved Prior to Jan 1, 1982"),
            ("bar", "A", "")]
    df = spark.createDataFrame(rows, "Ingredient string, Appl_Type string, Approval_Date string")
    out = load_approvals(df).collect()
    assert out[0]["ingredient"] == "foo hcl"
    assert out[0]["approval_date"] == datetime.date(1998, 4, 3)
    assert out[1]["approval_date"] is None and out[2]["approval_date"] is None


def test_code_history_is_incremental(spark, tmp_path):
    path = str(tmp_path / "history")
    worklist = spark.createDataFrame(
        [("000010001", "00001000101", 5), ("000020002", "00002000201", 3),
         ("000030003", "00003000301", 1)], "ndc9 string, ndc11 string, rx long")
    replies = spark.createDataFrame(
        [("00001000101", "ACTIVE", "Y", "11", "x"), ("00002000201", "QUERY_FAILED", None, None, None)],
        "ndc11 string, status string, active string, rxcui string, concept_name string")
    first = jobs.refresh_code_history(worklist, replies, path).collect()
    assert sorted(r["ndc9"] for r in first) == ["000010001", "000020002"]
    # A rerun with the same inputs, and one where the failed code now resolves, add nothing.
    fixed = spark.createDataFrame(
        [("00002000201", "ACTIVE", "Y", "22", "y"), ("00003000301", "ACTIVE", "Y", "33", "z")],
        "ndc11 string, status string, active string, rxcui string, concept_name string")
    jobs.refresh_code_history(worklist, replies, path)
    after = {r["ndc9"]: r["status"] for r in jobs.refresh_code_history(worklist, fixed, path).collect()}
    assert after == {"000010001": "ACTIVE", "000020002": "QUERY_FAILED", "000030003": "ACTIVE"}


def test_crosswalk_rejects_repeated_keys(spark):
    df = spark.createDataFrame([("1",), ("1",)], "ndc9 string")
    with pytest.raises(idn.DuplicateKeyError):
        idn.assert_unique_keys(df)


def test_enrichment_prefers_lookup_for_lookup_rows(spark):
    xw = spark.createDataFrame(
        [("1", "Foo Sodium", "fda", "9"), ("2", "NDA1 bar hcl 5 MG", "rxnav", "7"),
         ("3", "baz", "rxnav", "8"), ("4", None, "fda", None)],
        "ndc9 string, drug_name string, source string, rxcui string")
    for c in ("brand_name", "dosage_form", "route", "marketing_category", "application_number",
              "brand_generic"):
        xw = xw.withColumn(c, xw["ndc9"].cast("string").substr(0, 0))
    concepts = spark.createDataFrame([("7", "Bar"), ("8", None), ("9", "ignored")],
                                     "rxcui string, ingredient string")
    out = {r["ndc9"]: r["ingredient"] for r in idn.enrich_crosswalk(xw, concepts).collect()}
    assert out == {"1": "foo", "2": "Bar", "3": "baz", "4": None}

"""File sources and sinks: landed JSON pages, delimited approval text, result tables."""

from __future__ import annotations

import datetime
import json

import pytest
from pyspark.sql import types as T

from rxtide.sources.approvals import load_approvals, read_approval_products
from rxtide.sources.claims_zone import read_utilization_pages
from rxtide.sources.directory import flatten_directory, read_directory_pages
from rxtide.sources.schemas import APPROVAL_COLUMNS, CLAIM_COLUMNS
from rxtide.sources.sinks import read_result, write_result


def claim_row(state, ndc, rx):
    row = dict.fromkeys(CLAIM_COLUMNS, "")
    row.update(utilization_type="FFSU", state=state, ndc=ndc, year="2021", quarter="2",
               suppression_used="false", number_of_prescriptions=rx)
    return row


def test_claims_pages_become_text_rows(spark, tmp_path):
    pages = tmp_path / "pages"
    pages.mkdir()
    (pages / "p1.json").write_text(json.dumps(
        {"results": [claim_row("CA", "00002123401", "12"), claim_row("TX", "00002123402", " 7 ")]}))
    (pages / "p2.json").write_text(json.dumps({"results": []}))
    (pages / "p3.json").write_text(json.dumps({"meta": {"count": 0}}))
    rows = read_utilization_pages(spark, str(pages))
    assert rows.columns == list(CLAIM_COLUMNS)
    assert all(isinstance(f.dataType, T.StringType) for f in rows.schema.fields)
    assert sorted((r["state"], r["number_of_prescriptions"]) for r in rows.collect()) == [
        ("CA", "12"), ("TX", " 7 ")]
    only_tx = read_utilization_pages(spark, str(pages), states=["TX"]).collect()
    assert [r["ndc"] for r in only_tx] == ["00002123402"]


def test_directory_pages_flatten_to_keys(spark, tmp_path):
    # A made-up listing record as a directory page would carry it.
    record = {
        "product_ndc": "102-473", "generic_name": "Zorvatinib Hydrochloride", "brand_name": None,
        "active_ingredients": [{"name": "ZORVATINIB", "strength": "10 mg/1"},
                               {"name": "Helper", "strength": None}],
        "dosage_form": "TABLET", "route": ["ORAL"], "product_type": "HUMAN PRESCRIPTION DRUG",
        "marketing_start_date": "20190101", "marketing_end_date": None,
        "labeler_name": "Example Labs", "marketing_category": "ANDA",
        "application_number": "ANDA123456",
    }
    path = tmp_path / "directory.json"
    path.write_text(json.dumps({"results": [record]}))
    out = flatten_directory(read_directory_pages(spark, str(path))).collect()
    assert len(out) == 1
    row = out[0]
    assert row["ndc9"] == "001020473"
    assert row["active_ingredients"] == "zorvatinib; helper"
    assert row["strengths"] == "10 mg/1; "
    assert row["route"] == "ORAL"


def test_delimited_approvals_round_trip(spark, tmp_path):
    # Made-up approval records in the landed '~'-delimited layout.
    lines = ["~".join(APPROVAL_COLUMNS),
             "~".join(["ZORVATINIB HYDROCHLORIDE ", "TABLET;ORAL", "ZORVA", "EXAMPLE", "10MG", "N",
                       "020001", "001", "", "Mar 3, 2019", "Yes", "Yes", "RX"]),
             "~".join(["ZORVATINIB HYDROCHLORIDE", "TABLET;ORAL", "ZORVATINIB", "OTHER", "10MG", "A",
                       "200002", "001", "AB", "Approved Prior to Jan 1, 1982", "No", "No", "RX"])]
    path = tmp_path / "products.txt"
    path.write_text("\n".join(lines) + "\n")
    out = load_approvals(read_approval_products(spark, str(path))).orderBy("appl_type").collect()
    assert [r["appl_type"] for r in out] == ["A", "N"]
    assert {r["ingredient"] for r in out} == {"zorvatinib hydrochloride"}
    assert out[1]["approval_date"] == datetime.date(2019, 3, 3) and out[0]["approval_date"] is None


def test_result_tables_round_trip(spark, tmp_path):
    schema = T.StructType([T.StructField("state", T.StringType()), T.StructField("rx", T.LongType()),
                           T.StructField("share", T.DoubleType())])
    df = spark.createDataFrame([("CA", 10, 0.25), ("TX", None, None), (None, 3, 1.0)], schema)
    for fmt in ("parquet", "csv"):
        path = str(tmp_path / f"out_{fmt}")
        write_result(df, path, fmt)
        back = read_result(spark, path, schema, fmt)
        assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)
        with pytest.raises(Exception):
            write_result(df.limit(1), path, fmt)
        assert read_result(spark, path, schema, fmt).count() == 3
        write_result(df.limit(1), path, fmt, overwrite=True)
        assert read_result(spark, path, schema, fmt).count() == 1

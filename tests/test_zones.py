"""Raw zone loads and the staging stream: idempotent, resumable, lossless."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq

from rxtide.sources.claims_zone import ingest_partitions, read_manifest, scan_zone
from rxtide.sources.schemas import CLAIM_COLUMNS
from rxtide.streaming.claims_stream import (
    read_claims_stream, read_stream_output, start_staging_stream,
)


def rows(states, year="2020", n=3, bad=0):
    out = []
    for s in states:
        for i in range(n):
            rx = "x" if i < bad else str(10 + i)
            out.append(("FFSU", s, f"0000{i}000101", f"0000{i}", "0001", "01", year, "1", "false",
                        "ABC", "10", rx, "5.0", "5", "0"))
    return out


def frame(spark, data):
    return spark.createDataFrame(data, ", ".join(f"{c} string" for c in CLAIM_COLUMNS))


def test_raw_load_is_idempotent(spark, tmp_path):
    zone = str(tmp_path / "raw")
    datasets = spark.createDataFrame([(2020, "ds-2020")], "year int, dataset_id string")
    first = ingest_partitions(frame(spark, rows(["CA", "TX"])), zone, datasets).collect()
    assert sorted((r["year"], r["state"], r["row_count"], r["dataset_id"]) for r in first) == [
        (2020, "CA", 3, "ds-2020"), (2020, "TX", 3, "ds-2020")]
    assert all(r["n_columns"] == 15 for r in first)
    again = ingest_partitions(frame(spark, rows(["CA", "TX"])), zone, datasets).collect()
    assert again == []
    # A resumed run with a new state writes only the missing partition.
    resumed = ingest_partitions(frame(spark, rows(["CA", "TX", "NY"], n=2)), zone, datasets).collect()
    assert [(r["state"], r["row_count"]) for r in resumed] == [("NY", 2)]
    forced = ingest_partitions(frame(spark, rows(["CA"], n=1)), zone, datasets, force=True).collect()
    assert [(r["state"], r["row_count"]) for r in forced] == [("CA", 1)]
    assert scan_zone(spark, zone, states=["CA"]).count() == 1
    assert scan_zone(spark, zone).count() == 1 + 3 + 2
    assert scan_zone(spark, zone).schema.simpleString().count("string") == 15
    assert read_manifest(spark, zone).count() == 4


def test_stream_staging_survives_restart(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    schema = pa.schema([(c, pa.string()) for c in CLAIM_COLUMNS])

    def land(name, data):
        table = pa.Table.from_pylist([dict(zip(CLAIM_COLUMNS, r)) for r in data], schema=schema)
        pq.write_table(table, str(landing / name))

    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    land("a.parquet", rows(["CA"], n=4, bad=1))
    start_staging_stream(read_claims_stream(spark, str(landing)), out, ckpt).awaitTermination()
    land("b.parquet", rows(["TX"], n=3, bad=2))
    # A restart from the same checkpoint picks up only the new file.
    start_staging_stream(read_claims_stream(spark, str(landing)), out, ckpt).awaitTermination()
    staged = read_stream_output(spark, out, "staged")
    bad = read_stream_output(spark, out, "quarantine")
    assert staged.count() == 3 + 1 and bad.count() == 1 + 2


def test_stream_staging_equals_batch_staging(spark):
    # The stream over the landed claims file yields exactly the batch job's rows.
    from folders import data_dir
    from rxtide.plans.claims_reports import claims_staging
    from rxtide.streaming.claims_stream import claims_stream_staging

    folder = data_dir("sf0.001")
    streamed = claims_stream_staging(spark, folder)
    batch = claims_staging(spark, folder)
    assert streamed.columns == batch.columns
    assert streamed.count() == batch.count()
    assert streamed.exceptAll(batch).count() == 0
    assert batch.exceptAll(streamed).count() == 0

"""Continuous staging of arriving claims files with Structured Streaming.

Landed claims files are read as a stream. Each micro-batch is typed exactly
like the batch staging job and written once under its ``batch_id=<n>`` folder,
tagged as staged or quarantined. Spark's checkpoint records which
files each batch covered; a batch replayed after a stop rewrites its own
folders (overwrite of that folder only), so no row is lost or written twice
across restarts, and batch size or arrival order cannot change the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

from rxtide.operators.staging import (
    STAGED_FLAG, quarantined_rows, require_claim_columns, stage_typed, staged_rows,
)
from rxtide.session import fresh_dir, table_path
from rxtide.sources.schemas import RAW_CLAIMS, STAGED_CLAIMS
from rxtide.sources.tables import is_folder, read_claims

TAGGED = StructType([*STAGED_CLAIMS.fields, StructField("_raw_rx", StringType()), StructField("_raw_total_amt", StringType()),
                     StructField(STAGED_FLAG, BooleanType())])


def read_claims_stream(spark: SparkSession, folder: str, file_glob: str = "*.parquet",
                       max_files_per_trigger: int | None = 64) -> DataFrame:
    """Arriving claims files in ``folder`` (matching ``file_glob``) as a stream of text rows."""
    reader = spark.readStream.schema(RAW_CLAIMS).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(folder)


def start_staging_stream(stream: DataFrame, out_root: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Start the staging stream; every row goes to ``out_root/claims``, tagged staged or not."""
    require_claim_columns(stream)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        (stage_typed(batch).write.mode("overwrite").partitionBy(STAGED_FLAG)
            .parquet(f"{out_root}/claims/batch_id={batch_id}"))

    writer = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="30 seconds")
    return writer.start()


def read_stream_output(spark: SparkSession, out_root: str, kind: str = "staged") -> DataFrame:
    """Rows written so far by the staging stream (``staged`` or ``quarantine``)."""
    written = spark.read.schema(TAGGED).parquet(f"{out_root}/claims")
    return staged_rows(written) if kind == "staged" else quarantined_rows(written)


def claims_stream_staging(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage the claims files of ``source_dir`` as a stream until all have arrived."""
    # The stream imposes a schema, so missing columns show only in the files' own one.
    require_claim_columns(read_claims(spark, source_dir))
    run = fresh_dir(spark, "claims_stream")
    table = table_path(source_dir, "drug_claims")
    # A stream reads folders: the table's own one, or the one that holds its single file.
    stream = (read_claims_stream(spark, table) if is_folder(spark, table)
              else read_claims_stream(spark, source_dir, "drug_claims.parquet"))
    query = start_staging_stream(stream, f"{run}/out", f"{run}/checkpoint")
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return read_stream_output(spark, f"{run}/out", "staged")

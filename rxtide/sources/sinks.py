"""Writing result tables and reading them back with a known schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def write_result(df: DataFrame, path: str, fmt: str = "parquet", partition_by=None,
                 overwrite: bool = False) -> None:
    """Write a result table as Parquet, or as CSV with a header.

    An existing table at ``path`` is replaced only when ``overwrite`` is set;
    otherwise the write fails rather than remove it.
    """
    writer = df.write.mode("overwrite" if overwrite else "errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "parquet":
        writer.parquet(path)
    elif fmt == "csv":
        writer.option("header", True).csv(path)
    else:
        raise ValueError(f"unsupported result format: {fmt}")


def read_result(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet") -> DataFrame:
    """Read back a result table written by :func:`write_result`."""
    if fmt == "parquet":
        return spark.read.schema(schema).parquet(path)
    if fmt == "csv":
        return spark.read.schema(schema).option("header", True).csv(path)
    raise ValueError(f"unsupported result format: {fmt}")


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write a table to a new path in the shared folder and read it back, cutting the lineage.

    The path must not exist yet; use a fresh folder per run.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any Hadoop-compatible file system."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p))


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of what lies in a folder, none if it doesn't exist."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [f.getPath().getName() for f in fs.listStatus(p)] if fs.exists(p) else []


def read_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A stored table, or an empty frame of the same schema when nothing is stored yet."""
    if path_exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def append_rows(df: DataFrame, path: str) -> None:
    """Append rows to a stored table; existing files are never rewritten.

    The new rows are checkpointed first so that the append never reads from the
    table it is writing to.
    """
    df.checkpoint(eager=True).write.mode("append").parquet(path)


def mark_complete(spark: SparkSession, path: str, marker: str = "_SUCCESS") -> None:
    """Create the commit marker of a table written by a job that does not leave one."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/{marker}")
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.create(p, True).close()

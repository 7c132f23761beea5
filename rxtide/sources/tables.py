"""Reading the landed input tables from a folder of Parquet tables.

Claims are read with the file's own schema so that the staging gate can see
which columns really exist; every other input is read with an explicit schema,
which also prunes unused nested fields at the scan.
"""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import DataFrame, SparkSession

from rxtide.session import table_path
from rxtide.sources.schemas import INPUT_SCHEMAS


def input_states(spark: SparkSession, root: str) -> dict[str, str]:
    """For every table in a folder, a digest of the paths, sizes and times of its files.

    A table's digest changes when data lands in it, so what was derived from older files isn't reused.
    """
    path = spark._jvm.org.apache.hadoop.fs.Path(root)
    files = path.getFileSystem(spark._jsc.hadoopConfiguration()).listFiles(path, True)
    found: dict[str, list[str]] = {}
    while files.hasNext():
        f = files.next()
        full = f.getPath().toString()
        table = re.search(r"/([^/]+)\.parquet(/|$)", full)
        if table:
            found.setdefault(table[1], []).append(f"{full} {f.getLen()} {f.getModificationTime()}")
    return {name: hashlib.sha1("\n".join(sorted(rows)).encode("utf-8")).hexdigest() for name, rows in found.items()}


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a table is stored as a folder of files."""
    path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(path).isDirectory()


def read_input(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One landed input table by name from ``root``."""
    path = table_path(root, name)
    schema = INPUT_SCHEMAS.get(name)
    if schema is None:
        return spark.read.parquet(path)
    return spark.read.schema(schema).parquet(path)


def read_claims(spark: SparkSession, root: str) -> DataFrame:
    """Landed claims rows, all text, exactly as stored."""
    return spark.read.parquet(table_path(root, "drug_claims"))

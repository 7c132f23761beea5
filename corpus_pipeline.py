"""Corpus preparation in five stages: from raw documents to packed training sequences.

Every stage takes (spark, docs, source_dir) and returns the documents it keeps;
the last returns the pieces of the packed sequences. ``run`` writes each stage's
result as Parquet to the shared work folder and hands the next stage what it reads
back, so a stage that fails can start again from files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxtide.llm.decontamination import find_leaks
from rxtide.llm.line_dedup import drop_shared_lines
from rxtide.llm.near_dedup import drop_near_duplicates
from rxtide.llm.packing import pack_documents
from rxtide.llm.quality import judge_quality
from rxtide.llm.queries import tokenizer_path
from rxtide.llm.tables import read_table, stage


def keep_good_texts(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules of their language and source."""
    return judge_quality(docs).filter("kept").select(docs.columns)


def drop_common_lines(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop lines that ten or more documents hold; ``n_chars`` follows the new text."""
    out = drop_shared_lines(docs, min_docs=10)
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return out.select(docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of every group of near duplicates."""
    return drop_near_duplicates(docs)


def drop_leaked(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark passage."""
    return find_leaks(docs, read_table(spark, source_dir, "benchmark")).filter(F.size("leaks") == 0).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Pack the documents into sequences of at most 1,024 tokens."""
    return pack_documents(docs, tokenizer_path(), length=1024)


STAGES = [
    ("quality rules", keep_good_texts),
    ("line dedup", drop_common_lines),
    ("near-duplicate removal", keep_one_of_each),
    ("benchmark decontamination", drop_leaked),
    ("packing", pack),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of a folder of tables."""
    docs = read_table(spark, source_dir, "documents")
    for name, step in STAGES:
        docs = stage(step(spark, docs, source_dir), name.replace(" ", "-"))
    return docs

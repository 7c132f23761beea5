"""Each operator applied to its whole table in a folder of Parquet tables.

Functions take (spark, source_dir). Where an operator returns texts or token ids,
these queries return digests of them: lengths, CRC-32 or SHA-256.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxtide.llm.chat import format_conversations, read_conversations, transcript_replies
from rxtide.llm.decontamination import find_leaks
from rxtide.llm.html_text import extract_main_text
from rxtide.llm.importance import sample_towards
from rxtide.llm.language import predict_language, train_language_model
from rxtide.llm.line_dedup import drop_shared_lines
from rxtide.llm.near_dedup import near_duplicate_groups
from rxtide.llm.ngram_join import similar_ngram_groups
from rxtide.llm.packing import pack_documents
from rxtide.llm.quality import COUNTS, judge_quality
from rxtide.llm.sharding import shuffle_into_shards
from rxtide.llm.tables import read_table
from rxtide.llm.toxicity import predict_toxicity, train_toxicity

TOKENIZER = "byte_bpe_50k.json"


def tokenizer_path(folder: str | None = None) -> str:
    """The byte-level tokenizer in a folder, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER)


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deal all documents into eight shards whose row counts differ by at most one."""
    text = F.coalesce("text", F.lit(""))
    rows = read_table(spark, source_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return shuffle_into_shards(rows, n_shards=8).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def shared_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Drop lines that ten or more documents hold; digests of what is left."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    return drop_shared_lines(docs, min_docs=10).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations for training, read them back, and digest turns and loss mask."""
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read_conversations(format_conversations(transcript_replies(conversations))).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(turns, 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"), F.sha2("loss_text", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))


def toxic_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Low quality and then toxicity of every document, learned from the labelled ones."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, source_dir, "labels").select("doc_id", (1 - F.col("quality")).alias("low_quality"), "toxic")
    return predict_toxicity(docs, train_toxicity(docs, labels, ["low_quality", "toxic"])).select(
        "doc_id", "p_low_quality", "p_toxic", F.col("is_toxic").alias("toxic"))


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language of every document, learned from two thirds of them chosen by doc_id."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    model = train_language_model(docs.filter(~held_out))
    return predict_language(docs.select("doc_id", "text", held_out.alias("held_out")), model)


def quality_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measures of every document and whether it lies within its language's and source's limits."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text", "lang", "source")
    return judge_quality(docs, keep_text=False).select("doc_id", *COUNTS, "base_failed", "kept")


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Main text of every web page."""
    pages = read_table(spark, source_dir, "pages").select("page_id", "url", "html")
    return extract_main_text(pages).withColumn("n_chars", F.length("text").cast("long"))


def near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group of near duplicates of every document."""
    return near_duplicate_groups(read_table(spark, source_dir, "documents")).select("doc_id", "group_id")


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pieces of all documents in training sequences of at most 1,024 tokens."""
    pieces = pack_documents(read_table(spark, source_dir, "documents"), tokenizer_path(), length=1024)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "source")


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every benchmark passage that a document holds, up to small edits."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    found = find_leaks(docs, read_table(spark, source_dir, "benchmark"))
    return found.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*")


def similar_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents joined where their sets of four-word shingles are 85 percent alike."""
    return similar_ngram_groups(read_table(spark, source_dir, "documents"), percent=85, width=4)


def benchmark_like_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """A quarter of all documents, drawn towards the words of the benchmark texts."""
    docs, target = (read_table(spark, source_dir, name) for name in ("documents", "benchmark"))
    return sample_towards(docs, target, share=25, seed=7, min_words=20, buckets=10_000)

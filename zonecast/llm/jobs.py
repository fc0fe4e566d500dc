"""The text operators applied to the whole tables of a data folder.

Every job takes ``(spark, data_dir)`` and returns its full result.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonecast.llm import (
    benchmark_search,
    chunk_dedup,
    curve_packing,
    mixture_shards,
    page_wrappers,
    passage_dedup,
    prefix_tree_join,
    quality_ledger,
    snapshot_collapse,
    source_mixture,
    vector_codes,
    wavelet_tokens,
)
from zonecast.sources.workspace import table_path, work_path


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures, rule bits and verdict of every document, to decide what enters a corpus."""
    return quality_ledger.quality_report(_table(spark, data_dir, "documents"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 24 shards of equal row counts, each with the corpus's mixture of sources.

    ``law`` names what the placement guarantees. Growing to another number of
    shards places everything anew, so ``grown_shard`` is null.
    """
    placed = mixture_shards.mixture_shards(_table(spark, data_dir, "documents"), n_shards=24)
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def maximal_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged conversations without those that a longer one continues, rendered for training."""
    return snapshot_collapse.render_maximal(_table(spark, data_dir, "conversations"))


def token_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the tokenized corpus as wavelet-matrix shards and report each document as read back from them."""
    path = work_path(spark, "token-shards", uuid.uuid4().hex)
    wavelet_tokens.write_shards(_table(spark, data_dir, "documents"), path, end_id=2)
    return wavelet_tokens.read_documents(spark, path)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens, related documents next to each other."""
    return curve_packing.pack_along_curve(_table(spark, data_dir, "documents"), length=2048, end_id=1)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents repeat passages of the benchmark, how much of them, and of which items."""
    documents, items = (_table(spark, data_dir, t) for t in ("documents", "benchmark"))
    return benchmark_search.contamination_report(documents, items)


def document_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate documents, linked by three quarters of their five-word shingles."""
    return prefix_tree_join.near_duplicates(_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages of 400 bytes or more that the corpus holds elsewhere too."""
    return passage_dedup.repeat_report(_table(spark, data_dir, "documents"))


def mixture_draws(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often a mixture of all sources at set weights takes each document, as large as the corpus itself."""
    return source_mixture.document_copies(_table(spark, data_dir, "documents"))


def compressed_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings as four bytes each, and what that costs in accuracy."""
    return vector_codes.compress_vectors(_table(spark, data_dir, "embeddings"))


def copied_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without passages that an earlier document has, and how many bytes that took away."""
    cut = chunk_dedup.without_copied_chunks(_table(spark, data_dir, "documents").select("doc_id", "text"))
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return cut.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article of every web page as plain text."""
    texts = page_wrappers.extract_main_text(_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))

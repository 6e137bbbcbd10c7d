"""The corpus operators over whole tables, one function of (spark, folder) each."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm import exact_dedup, license_scan, mixing, near_dedup, packing, quality, sharding, substring_dedup, suffix_dedup, vector_dedup, warc
from skyledger.session import checkpoint_root
from skyledger.sources.tables import table_path

#: Vocabulary that documents are packed with, in the folder named by TOKENIZER_DIR.
VOCABULARY = "word_bpe_49k.json"


def documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(table_path(root, "documents"))


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Which documents are near-duplicates of each other, and which one of each group stays."""
    return near_dedup.near_duplicates(documents(spark, root))


def near_duplicate_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Which embeddings of one label nearly coincide."""
    return vector_dedup.near_duplicate_vectors(spark.read.parquet(table_path(root, "embeddings")))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Which documents pass the quality rules, and the counts behind it."""
    judged = quality.judge_quality(documents(spark, root), carry=["doc_id"])
    return judged.select("doc.doc_id", *(c for c in judged.columns if c != "doc"))


def sharded_documents(spark: SparkSession, root: str) -> DataFrame:
    """The shard and slot of each document, in 40 shards of nearly equal bytes."""
    placed = sharding.shard_documents(documents(spark, root))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "curve")


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix of the sources by weight takes."""
    columns = mixing.with_draws(documents(spark, root)).select(F.struct("doc.doc_id").alias("doc"), "source", "size", "draw")
    path = f"{checkpoint_root(spark)}/draws-{uuid.uuid4().hex}"
    columns.write.parquet(path)
    mixed = mixing.mix_sources(spark.read.parquet(path))
    return mixed.select("doc.doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source")


def documents_without_repeated_bytes(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document once byte strings found elsewhere are cut out."""
    return suffix_dedup.drop_repeated_bytes(documents(spark, root)).drop("kept_text")


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licence phrases and notices found in each document."""
    found = license_scan.scan_licenses(documents(spark, root))
    labels = F.array_join(F.array_sort(F.array_union("base", "found")), ",")
    return found.select("doc_id", "n_words", "n_base", "first_word", "last_word", F.array_join("base", ",").alias("base_labels"), labels.alias("labels"), "score")


def documents_without_seen_word_runs(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document once word runs of earlier documents are cut out."""
    return substring_dedup.drop_seen_word_runs(documents(spark, root)).drop("kept_text")


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """The web pages written as WARC archives to the checkpoint folder and read back."""
    path = f"{checkpoint_root(spark)}/pages-{uuid.uuid4().hex}.warc"
    warc.write_warc(spark.read.parquet(table_path(root, "pages")), path)
    return warc.read_warc(spark, path, payloads=False).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """The place of every piece of every tokenised document in training sequences."""
    packed = packing.pack_documents(documents(spark, root), tokenizer_file())
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """Which documents have equal texts, and which one of each group stays."""
    hashed = documents(spark, root).withColumn("text_sha256", F.sha2(F.coalesce("text", F.lit("")), 256))
    found = exact_dedup.find_copies(hashed, ["doc_id", "text_sha256"])
    return found.select("doc.doc_id", "keep_id", "group_size", "kept", "doc.text_sha256")

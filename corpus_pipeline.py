"""From raw documents to packed training sequences: filter, deduplicate, mix and pack.

Each stage takes (spark, docs, folder) and returns the documents that go on; the last returns the
pieces of packed sequences.  ``run`` stores each stage's result and reads it again for the next.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.mixing import mix_sources, with_draws
from skyledger.llm.near_dedup import without_near_duplicates
from skyledger.llm.packing import pack_documents
from skyledger.llm.quality import judge_quality
from skyledger.llm.queries import documents, tokenizer_file
from skyledger.llm.suffix_dedup import drop_repeated_bytes
from skyledger.session import checkpoint_root


def keep_prose(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return judge_quality(docs).where("kept").select("doc.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return without_near_duplicates(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages found more than once out of the texts.  ``n_chars`` follows the text."""
    cut = drop_repeated_bytes(docs, with_others=True)
    changed = {"doc_id": F.col("doc_id"), "text": F.when(F.col("n_bytes") > 0, F.col("kept_text"))}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.when(F.col("n_removed") > 0, F.length("kept_text")).otherwise(F.col("others.n_chars")).cast(docs.schema["n_chars"].dataType)
    return cut.select(*(changed.get(c, F.col("others")[c]).alias(c) for c in docs.columns))


def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources reach their weights."""
    mixed = mix_sources(with_draws(docs)).where("copies > 0")
    return mixed.select("doc", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("doc.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences of 2048 tokens."""
    return pack_documents(docs, tokenizer_file())


STAGES = [
    ("quality rules", keep_prose),
    ("near-duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix_by_source),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; returns the packed pieces."""
    docs, name = documents(spark, sf_dir), uuid.uuid4().hex
    for number, (_, stage) in enumerate(STAGES):
        path = f"{checkpoint_root(spark)}/corpus-{name}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

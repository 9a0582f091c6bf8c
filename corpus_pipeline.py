"""A text corpus made ready for training, stage by stage.

Each stage takes (spark, docs, tables_dir) and returns the documents it keeps,
with the columns of ``documents``; the last returns token counts and ids' digests.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitstop.llm.byte_bpe import encode_documents
from pitstop.llm.exact_dedup import exact_duplicates
from pitstop.llm.near_dedup import near_duplicates
from pitstop.llm.quality_model import score_quality
from pitstop.llm.source_mix import mixed_sources
from pitstop.session import fresh_folder


def _only(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """Rows of ``docs`` whose id is in ``kept``; rows without an id stay if any of them does."""
    ids = kept.select(F.col("doc_id").alias("_id")).distinct()
    return docs.join(ids, docs["doc_id"].eqNullSafe(F.col("_id")), "left_semi")


def good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop what the quality classifier rejects."""
    labels = spark.read.parquet(f"{tables_dir.rstrip('/')}/labels.parquet")
    return _only(docs, score_quality(docs, labels).where("kept"))


def distinct_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of equal texts, keep the document with the largest id."""
    return _only(docs, exact_duplicates(docs).where("kept"))


def unlike_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of each group of near-duplicates, keep the document with the smallest id."""
    return _only(docs, near_duplicates(docs).where("component_id <=> doc_id"))


def balanced_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or drop whole documents until every source has its target weight."""
    copies = mixed_sources(docs).where("copies > 0").select(F.col("doc_id").alias("_id"), "copies").distinct()
    mixed = docs.join(copies, docs["doc_id"].eqNullSafe(F.col("_id")))
    return mixed.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select(*docs.columns)


def encoded_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document in the mix."""
    return encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


STAGES = [
    ("quality classifier", good_documents),
    ("exact dedup", distinct_documents),
    ("near dedup", unlike_documents),
    ("source mix", balanced_documents),
    ("byte-level BPE", encoded_documents),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over ``documents``; each is written to the shared folder and read again by the next."""
    docs = spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")
    folder = fresh_folder(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs

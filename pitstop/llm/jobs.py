"""Runnable jobs over the text tables: each takes (spark, tables_dir) and returns a DataFrame.

``tables_dir`` holds one parquet file or folder per table: ``documents`` (doc_id, text, source, ...),
``pages`` (page_id, url, html).
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession

from pitstop.llm import byte_bpe, exact_dedup, html_text, license_scan, near_dedup, private_data, quality_model, quality_rules, source_mix, substring_dedup


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document stays of each group of equal texts."""
    return exact_dedup.exact_duplicates(_table(spark, tables_dir, "documents"))


def judged_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures and verdict of the heuristic quality rules for every document."""
    return quality_rules.judge_quality(_table(spark, tables_dir, "documents"))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences that each document names."""
    return license_scan.scan_licenses(_table(spark, tables_dir, "documents"))


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each document enters a mix in which sources have their target weights."""
    return source_mix.mixed_sources(_table(spark, tables_dir, "documents"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_dedup.near_duplicates(_table(spark, tables_dir, "documents"))


def encoded_documents(spark: SparkSession, tables_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Token count and digests of the ids and of the decoded text of every document.

    ``vocabulary`` is a rank file; by default the multilingual one in the folder TOKENIZER_DIR names.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return byte_bpe.encode_documents(_table(spark, tables_dir, "documents"), path, digests_only=True)


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words left of every document once passages that occurred before are gone."""
    return substring_dedup.without_repeats(_table(spark, tables_dir, "documents")).drop("kept_text")


def scored_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score and verdict of the quality classifier for every document."""
    return quality_model.score_quality(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page."""
    return html_text.extract_text(_table(spark, tables_dir, "pages"))


def documents_without_private_data(spark: SparkSession, tables_dir: str, key: str | None = None) -> DataFrame:
    """Every document with surrogates for its private data.

    ``key`` makes the surrogates; without one a new key is drawn, so that they cannot be traced.
    """
    return private_data.without_private_data(_table(spark, tables_dir, "documents"), key or secrets.token_hex(32))

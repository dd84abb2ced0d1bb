"""Readers for the Parquet tables in a corpus folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from motorpool.filesystem import escape_glob


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the documents: ``doc_id``, ``text``, ``source`` and any corpus-specific columns."""
    return _read(spark, folder, "documents")


def read_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """Read the evaluation items to exclude from training: ``item_id`` and ``text``."""
    return _read(spark, folder, "benchmark")


def read_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Read the embedding vectors: ``vec_id``, ``embedding`` and class ``label``."""
    return _read(spark, folder, "embeddings")


def read_turns(spark: SparkSession, folder: str) -> DataFrame:
    """Read the conversation turns: ``conv_id``, ``turn``, ``role`` and ``text``."""
    return _read(spark, folder, "conversations")


def _read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{escape_glob(str(folder))}/{table}.parquet")

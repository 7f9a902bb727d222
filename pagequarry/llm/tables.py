"""Readers for input tables, stored as <name>.parquet in a data directory, and for tokenizer files."""

import os
from pathlib import Path
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession

from pagequarry.errors import InputError
from pagequarry.sources.filesystem import join
from pagequarry.sources.tables import read_columns, read_table


def read_documents(
    spark: SparkSession, data_dir: str, *extra_required_columns: str
) -> DataFrame:
    """Read the corpus with all its columns: doc_id, text and usually lang, source and n_chars."""
    return read_table(
        spark,
        join(data_dir, "documents.parquet"),
        "doc_id",
        "text",
        *extra_required_columns,
    )


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read toxicity labels for a subset of the documents: doc_id, toxic (0 or 1)."""
    return read_columns(spark, join(data_dir, "labels.parquet"), "doc_id", "toxic")


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read embedding vectors: vec_id, embedding."""
    return read_columns(
        spark, join(data_dir, "embeddings.parquet"), "vec_id", "embedding"
    )


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read benchmark items as queries: query_id, text."""
    return read_columns(
        spark, join(data_dir, "benchmark.parquet"), query_id="item_id", text="text"
    )


def read_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read chat turns: conv_id, turn, role, text."""
    return read_columns(
        spark,
        join(data_dir, "conversations.parquet"),
        "conv_id",
        "turn",
        "role",
        "text",
    )


def read_vocabulary(spark: SparkSession, name: str, folder: str | None = None) -> bytes:
    """Read a tokenizer file from `folder`, a local path or URI. Defaults to the TOKENIZER_DIR environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise InputError(f"name the folder that holds {name}, or set TOKENIZER_DIR")
    if not urlsplit(str(folder)).scheme:
        return Path(folder, name).read_bytes()
    return bytes(
        spark.read.format("binaryFile").load(join(folder, name)).first().content
    )

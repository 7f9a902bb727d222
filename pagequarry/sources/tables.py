"""Readers for the Parquet inputs. Each accepts a file, folder or glob pattern and validates its required columns."""

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct, xxhash64
from pyspark.sql.types import ArrayType, DataType, StructField, StructType

from pagequarry.errors import InputError
from pagequarry.sources.page_store import is_page_store, read_page_store

REGION_FIELDS = ("bbox", "category_id", "area", "iscrowd")


def read_table(spark: SparkSession, path: str, *required_columns: str) -> DataFrame:
    """Read Parquet files, failing fast if they are unreadable or lack a required column or nested field.

    Hyphens in column names, which are common in published judgment sets, are replaced with underscores.
    """
    try:
        df = spark.read.parquet(str(path))
    except (PySparkException, Py4JJavaError) as error:
        raise InputError(f"cannot read Parquet from {path}") from error
    renames = {name: name.replace("-", "_") for name in df.columns if "-" in name}
    if renames:
        df = df.withColumnsRenamed(renames)
    missing_columns = [
        name for name in required_columns if not _has_field(df.schema, name.split("."))
    ]
    if missing_columns:
        raise InputError(f"{path} lacks required columns: {', '.join(missing_columns)}")
    return df


def read_columns(
    spark: SparkSession, path: str, *columns: str, **aliases: str
) -> DataFrame:
    """Read only `columns`, under their original names, and `aliases`, given as new_name="source.name"."""
    df = read_table(spark, path, *columns, *aliases.values())
    return df.select(
        *columns,
        *(col(source_name).alias(alias) for alias, source_name in aliases.items()),
    )


def read_layout_pages(
    spark: SparkSession, path: str, *extra_required: str
) -> DataFrame:
    """Read raw annotated pages: id, image.path and an array of annotations."""
    fields = (f"annotations.{field}" for field in REGION_FIELDS)
    return read_table(spark, path, "id", "image.path", *fields, *extra_required)


def read_layout_pages_without_outlines(
    spark: SparkSession, path: str, *extra_required: str
) -> DataFrame:
    """Like `read_layout_pages`, but prune unused annotation fields, which Spark cannot do if structs are used whole."""
    column_types = {
        field.name: field.dataType
        for field in read_layout_pages(spark, path, *extra_required).schema
    }
    column_types["annotations"] = ArrayType(
        StructType(
            [column_types["annotations"].elementType[name] for name in REGION_FIELDS]
        )
    )
    return spark.read.schema(
        StructType([StructField(*field) for field in column_types.items()])
    ).parquet(str(path))


def read_regions(spark: SparkSession, path: str) -> DataFrame:
    """Read flattened annotations: image_id, image_path, bbox, category_id, area, iscrowd."""
    return read_columns(spark, path, "image_id", "image_path", *REGION_FIELDS)


def read_scans(spark: SparkSession, path: str) -> DataFrame:
    """Read scanned pages: doc_id, content (the encoded image) and origin (which distinguishes duplicate rows)."""
    return read_table(spark, path, "id", "image.bytes").select(
        col("id").alias("doc_id"),
        col("image.bytes").alias("content"),
        struct(
            xxhash64("_metadata.file_path").alias("file"), "_metadata.row_index"
        ).alias("origin"),
    )


def read_page_texts(spark: SparkSession, path: str) -> DataFrame:
    """Read OCR output from a dataset or a page store: doc_id, text_ocr."""
    if is_page_store(spark, path):
        return read_page_store(spark, path).select("doc_id", "text_ocr")
    return read_columns(spark, path, "doc_id", "text_ocr")


def read_search_queries(spark: SparkSession, path: str) -> DataFrame:
    """Read search queries: query_id, query_text."""
    return read_columns(spark, path, query_id="id", query_text="text")


def read_page_vectors(spark: SparkSession, path: str) -> DataFrame:
    """Read page embeddings: doc_id, embedding."""
    return read_columns(spark, path, "doc_id", "embedding")


def read_query_vectors(spark: SparkSession, path: str) -> DataFrame:
    """Read query embeddings: query_id, embedding."""
    return read_columns(spark, path, "query_id", "embedding")


def read_judgments(spark: SparkSession, path: str) -> DataFrame:
    """Read relevance judgments: query_id, doc_id, score."""
    return read_columns(spark, path, "query_id", doc_id="corpus_id", score="score")


def read_hits(spark: SparkSession, path: str) -> DataFrame:
    """Read search results: query_id, doc_id, similarity, rank. Rows are unique by (query_id, rank)."""
    return read_columns(spark, path, "query_id", "doc_id", "similarity", "rank")


def read_glyphs(spark: SparkSession, path: str) -> DataFrame:
    """Read a dot-matrix font: symbol, dots."""
    return read_columns(spark, path, "symbol", "dots")


def read_token_vectors(spark: SparkSession, path: str) -> DataFrame:
    """Read word vectors: token, weights."""
    return read_columns(spark, path, "token", "weights")


def _has_field(data_type: DataType, field_path: list[str]) -> bool:
    if not field_path:
        return True
    if isinstance(data_type, ArrayType):
        return _has_field(data_type.elementType, field_path)
    if (
        not isinstance(data_type, StructType)
        or field_path[0] not in data_type.fieldNames()
    ):
        return False
    return _has_field(data_type[field_path[0]].dataType, field_path[1:])

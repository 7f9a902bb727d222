"""Page text storage optimized for viewer queries: bucketed by doc_id, with a doc_id Bloom filter in every row group.

A join on doc_id shuffles only the other side, and a point lookup opens one file per ID.
"""

import math
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pagequarry.errors import InputError
from pagequarry.sources import filesystem
from pagequarry.sources.datasets import bloom_filter_options, check_safe_to_overwrite
from pagequarry.sources.sizes import source_bytes

# Target source file bytes per bucket, used to derive the default bucket count.
BUCKET_BYTES = 256 << 20

# Stores the bucket count and schema. It is written last, so a store without it is treated as an ordinary dataset.
_BUCKET_METADATA_FILE = "_BUCKETS"


def write_page_store(
    texts_df: DataFrame, path: str, num_buckets: int | None = None
) -> int:
    """Write a page store bucketed by doc_id, overwriting any existing one, and return the number of buckets."""
    spark = texts_df.sparkSession
    max_buckets = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    if num_buckets is None:
        num_buckets = min(
            max_buckets,
            max(
                spark.sparkContext.defaultParallelism,
                math.ceil(source_bytes(texts_df) / BUCKET_BYTES),
            ),
        )
    if not 0 < num_buckets <= max_buckets:
        raise InputError(f"a page store must have between 1 and {max_buckets} buckets")
    check_safe_to_overwrite(texts_df, path, _BUCKET_METADATA_FILE)
    # Repartitioning and bucketing use the same hash function, so each bucket is written as one file.
    writer = (
        texts_df.repartition(num_buckets, "doc_id")
        .write.bucketBy(num_buckets, "doc_id")
        .sortBy("doc_id")
    )
    with _temporary_table_name(spark) as table_name:
        writer = writer.options(
            path=filesystem.qualified(spark, path), **bloom_filter_options("doc_id")
        )
        writer.saveAsTable(table_name, "parquet", "overwrite")
    filesystem.write_bytes(
        spark,
        filesystem.join(path, _BUCKET_METADATA_FILE),
        f"{num_buckets}\n{texts_df.schema.toDDL()}".encode(),
    )
    return num_buckets


def is_page_store(spark: SparkSession, path: str) -> bool:
    """Return whether `path` contains a completely written page store."""
    return filesystem.is_file(spark, filesystem.join(path, _BUCKET_METADATA_FILE))


def read_page_store(spark: SparkSession, path: str) -> DataFrame:
    """Read a page store as a bucketed table. Works in any session, with or without a persistent catalog."""
    num_buckets, schema_ddl = filesystem.read_bytes(
        spark, filesystem.join(path, _BUCKET_METADATA_FILE), 1 << 20
    ).split(b"\n", 1)
    num_buckets = int(num_buckets)
    schema_ddl = StructType.fromDDL(schema_ddl.decode()).toDDL()
    location = (
        filesystem.qualified(spark, path).replace("\\", "\\\\").replace("'", "\\'")
    )
    with _temporary_table_name(spark) as table_name:
        bucket_spec = (
            f"CLUSTERED BY (doc_id) SORTED BY (doc_id) INTO {num_buckets} BUCKETS"
        )
        spark.sql(
            f"CREATE TABLE {table_name} ({schema_ddl}) USING parquet {bucket_spec} LOCATION '{location}'"
        )
        return spark.table(table_name)


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit.

    Spark only supports bucketing through the catalog. The table is external, so dropping it keeps the data files.
    """
    table_name = f"page_store_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")

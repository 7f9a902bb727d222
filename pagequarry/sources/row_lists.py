"""Filter large files at scan time using stored lists of row positions.

Rows are selected on narrow columns, and the selection is written as a list of each row's `origin`: its file path hash
and row index. Each scan task reads only the part of the list for its own file. Neither the wide columns nor the list
need a shuffle or broadcast for the join, regardless of the list's size.
"""

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.errors import AnalysisException, PySparkTypeError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, struct, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema

from pagequarry.session import ship_library
from pagequarry.sources.datasets import write_parquet
from pagequarry.sources.filesystem import escape_glob
from pagequarry.sources.scratch import create_scratch_folder, get_scratch_root
from pagequarry.sources.task_files import get_task_folder

# Row lists are partitioned by file hash into this many shards, so a task reads only the shard for its own file.
NUM_SHARDS = 1024


def filter_by_origin(rows: DataFrame, selected_df: DataFrame) -> DataFrame:
    """Return the rows whose `origin` appears in `selected_df`."""
    path = create_scratch_folder(rows.sparkSession, "row-list")
    write_row_list(selected_df, path)
    return filter_by_row_list(rows, path)


def can_filter_in_place(rows: DataFrame) -> bool:
    """Check that the rows come directly from Parquet, are Arrow-compatible, and that tasks can read scratch storage."""
    plan = rows._jdf.queryExecution().analyzed()
    # After any other operator, a row's origin may be missing or may change on recomputation.
    while (
        plan.nodeName() in ("Project", "Filter", "SubqueryAlias")
        and plan.deterministic()
    ):
        plan = plan.child()
    if plan.nodeName() != "LogicalRelation":
        return False
    try:
        to_arrow_schema(_with_origin(rows).schema)
    except (AnalysisException, PySparkTypeError):
        return False
    return (
        get_task_folder(rows.sparkSession, get_scratch_root(rows.sparkSession))
        is not None
    )


def filter_by_keys(
    rows: DataFrame, keys_df: DataFrame, join_key: str, how: str
) -> DataFrame:
    """Run a 'left_semi' or 'left_anti' join that shuffles only keys and origins. Requires `can_filter_in_place`."""
    origin_df = _with_origin(rows)
    return filter_by_origin(
        origin_df,
        origin_df.select(join_key, "origin").join(
            keys_df.select(join_key), join_key, how
        ),
    ).drop("origin")


def write_row_list(selected_df: DataFrame, path: str) -> int:
    """Write the origins of the selected rows and return the row count."""
    positions_df = selected_df.select(
        "origin.file",
        "origin.row_index",
        pmod("origin.file", lit(NUM_SHARDS)).alias("shelf"),
    )
    sorted_df = positions_df.repartition("shelf").sortWithinPartitions(
        "shelf", "file", "row_index"
    )
    return write_parquet(sorted_df, path, split_by=["shelf"])


def read_row_list(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored row list as a single `origin` column."""
    positions_df = spark.read.schema("file long, row_index long, shelf int").parquet(
        escape_glob(path)
    )
    return positions_df.select(struct("file", "row_index").alias("origin"))


def filter_by_row_list(rows: DataFrame, path: str) -> DataFrame:
    """Return the rows whose `origin` is in a stored list, falling back to a semi join if tasks cannot read the list."""
    spark = rows.sparkSession
    if (folder := get_task_folder(spark, path)) is None:
        return rows.join(read_row_list(spark, path), "origin", "left_semi").select(
            *rows.columns
        )
    ship_library(spark)

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        @lru_cache(maxsize=1)
        def load_row_indices(file_hash: int) -> np.ndarray:
            part_files = folder._replace(
                path=folder.locate(f"shelf={file_hash % NUM_SHARDS}")
            ).parts()
            if not part_files:
                return np.zeros(0, np.int64)
            table = pq.read_table(
                part_files,
                filesystem=folder.system,
                filters=[("file", "=", file_hash)],
                partitioning=None,
            )
            return table["row_index"].to_numpy()

        for batch in batches:
            file_hashes, row_indices = (
                field.to_numpy() for field in batch["origin"].flatten()
            )
            mask = np.zeros(len(batch), bool)
            for file_hash in dict.fromkeys(file_hashes.tolist()):
                mask[file_hashes == file_hash] = np.isin(
                    row_indices[file_hashes == file_hash], load_row_indices(file_hash)
                )
            yield batch.filter(mask)
        # Python workers are reused, so memory retained by Arrow's pool would add to the footprint of their next task.
        pa.default_memory_pool().release_unused()

    return rows.mapInArrow(filter_batches, rows.schema)


def _with_origin(rows: DataFrame) -> DataFrame:
    metadata = rows.metadataColumn("_metadata")
    origin = struct(
        xxhash64(metadata["file_path"]).alias("file"),
        metadata["row_index"].alias("row_index"),
    )
    return rows.withColumn("origin", origin)

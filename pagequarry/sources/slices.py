"""Resumable long-running jobs that commit one slice at a time, so that a restart skips completed slices."""

import logging
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, col, floor, xxhash64

from pagequarry.errors import InputError
from pagequarry.sources.datasets import get_completion_time, write_parquet
from pagequarry.sources.filesystem import escape_glob, join
from pagequarry.sources.row_lists import (
    filter_by_row_list,
    read_row_list,
    write_row_list,
)

logger = logging.getLogger(__name__)


class SlicedRun(NamedTuple):
    """The stored results of all slices, the total slice count, and the number completed by earlier runs."""

    results: DataFrame
    slices: int
    resumed: int


def compute_input_version(spark: SparkSession, path: str) -> str:
    """Return a fingerprint that changes when a matching file is added, removed or rewritten. Reads only metadata."""
    files_df = spark.read.format("binaryFile").load(str(path))
    [digest] = files_df.agg(
        bit_xor(xxhash64("path", "length", "modificationTime"))
    ).first()
    return f"{(digest or 0) % 2**64:016x}"


def run_in_slices(
    df: DataFrame,
    selected_df: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    work: str,
    slice_rows: int,
) -> SlicedRun:
    """Apply `transform` to the rows whose `origin` is in `selected_df`, in slices of at most `slice_rows` rows.

    The selection is checkpointed to the `work` folder first, then each slice's result as it completes. A rerun with
    the same folder reuses both and reads only the input files of pending slices. Every selected row belongs to exactly
    one stored slice, so result counts stay exact across any number of restarts.
    """
    if slice_rows < 1:
        raise InputError("a slice must have at least one row")
    spark = df.sparkSession
    row_list_path = join(work, "chosen")
    if get_completion_time(spark, row_list_path) is None:
        write_row_list(selected_df, row_list_path)
    predicates = _plan_slices(read_row_list(spark, row_list_path), slice_rows)
    paths = [
        join(work, f"slice-{i:05d}-by-{slice_rows}") for i in range(len(predicates))
    ]
    pending_indices = [
        i for i, path in enumerate(paths) if get_completion_time(spark, path) is None
    ]
    for i in pending_indices:
        n_written = write_parquet(
            transform(filter_by_row_list(df.filter(predicates[i]), row_list_path)),
            paths[i],
        )
        logger.info(
            "slice %d of %d is stored, with %d rows", i + 1, len(predicates), n_written
        )
    results_df = spark.read.schema(transform(df).schema).parquet(
        *map(escape_glob, paths)
    )
    return SlicedRun(
        results_df, len(predicates), len(predicates) - len(pending_indices)
    )


def _plan_slices(origins_df: DataFrame, slice_rows: int) -> list[Column]:
    """Return one filter predicate per slice, packing small files together and splitting large ones into row ranges.

    There is about one range per input file, so the driver collects no more than Spark's own file listing holds.
    """
    file_col = col("origin.file")
    range_index = floor(col("origin.row_index") / slice_rows)
    ranges_df = origins_df.groupBy(
        file_col, range_index, xxhash64(file_col, range_index)
    ).count()
    slices, remaining_capacity = [], 0
    for file_hash, _, range_key, n_rows in sorted(ranges_df.collect()):
        if n_rows > remaining_capacity:
            slices.append({})
            remaining_capacity = slice_rows
        slices[-1][range_key] = file_hash
        remaining_capacity -= n_rows
    # Spark evaluates the file predicate while planning the scan, so the other files are pruned without being opened.
    return [
        file_col.isin(*set(file_by_range.values()))
        & xxhash64(file_col, range_index).isin(*file_by_range)
        for file_by_range in slices
    ]

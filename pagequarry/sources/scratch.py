"""Intermediate tables, stored in the cluster's shared checkpoint folder so that they survive executor loss."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from pagequarry.errors import OutputError
from pagequarry.sources import filesystem
from pagequarry.sources.sizes import cache_size, row_bytes

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scoped_scratch_paths: ContextVar[list[str]] = ContextVar("short_lived")


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty folder on shared storage that exists for the lifetime of the application."""
    path = filesystem.qualified(
        spark, filesystem.join(get_scratch_root(spark), f"{prefix}-{uuid.uuid4().hex}")
    )
    filesystem.make_temporary_folder(spark, path)
    return path


def materialize(df: DataFrame, prefix: str, lasting: bool = False) -> DataFrame:
    """Write `df` to scratch storage and read it back, so that several downstream steps can reuse one computation.

    The size is measured during the write. A `lasting` table is not deleted by an enclosing `short_lived_tables` block.
    """
    observation = Observation()
    path = store(
        df.observe(observation, F.sum(row_bytes(df)).alias("bytes")), prefix, lasting
    )
    return cache_size(
        df.sparkSession.read.schema(df.schema).parquet(path), observation.get["bytes"]
    )


def store(df: DataFrame, prefix: str, lasting: bool = False) -> str:
    """Like `materialize`, but return the path of the written table."""
    folder = create_scratch_folder(df.sparkSession, prefix)
    if not lasting:
        _scoped_scratch_paths.get([]).append(folder)
    path = filesystem.join(folder, "rows")
    df.write.parquet(path)
    return path


@contextmanager
def short_lived_tables(spark: SparkSession) -> Iterator[None]:
    """Delete the tables materialized in this block on exit, so that long-running streams do not accumulate them."""
    folders: list[str] = []
    token = _scoped_scratch_paths.set(folders)
    try:
        yield
    finally:
        _scoped_scratch_paths.reset(token)
        for folder in folders:
            filesystem.discard_temporary_folder(spark, folder)


@contextmanager
def sparing_disk(spark: SparkSession) -> Iterator[None]:
    """Like `short_lived_tables`, but also have Spark delete each step's shuffle files once its table is written.

    A multi-step job then needs disk space only for its largest shuffle rather than for all of them.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        with short_lived_tables(spark):
            yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def get_scratch_root(spark: SparkSession) -> str:
    """Return the checkpoint folder. It may be unset only in local mode, which falls back to Hadoop's work folder."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not folder and sc.master.partition("[")[0] != "local":
        raise OutputError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    return folder or filesystem.work_folder(spark)

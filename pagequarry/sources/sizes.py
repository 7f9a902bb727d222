"""DataFrame size estimation. Sizes affect only the execution plan, never the result.

Source file sizes are available without running a job, but are a poor proxy for row size: rows may be compressed 1000x
or generated by a model. They only decide how much optimization is worthwhile. Broadcasts use measured row sizes.
"""

import re
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    coalesce,
    lit,
    map_entries,
    octet_length,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    NumericType,
    StringType,
    StructType,
)

from pagequarry.frames import quoted_col, union_by_name

# Spark stores each field of a row in a fixed-width slot of this size, plus any variable-length string or array data.
_SLOT_BYTES = 8

_size_cache: WeakKeyDictionary[DataFrame, int] = WeakKeyDictionary()


def source_bytes(df: DataFrame) -> int:
    """Return the total size of the DataFrame's input files or other sources."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )


def is_cheap_to_recompute(df: DataFrame) -> bool:
    """Return whether the inputs are small enough that recomputing `df` is cheaper than materializing it."""
    return source_bytes(df) <= get_broadcast_threshold(df.sparkSession)


def saturates_cluster(df: DataFrame) -> bool:
    """Return whether `df` has enough input bytes or files for its scan to give every core a task."""
    spark = df.sparkSession
    n_cores = spark.sparkContext.defaultParallelism
    max_partition_bytes = _get_setting_bytes(spark, "spark.sql.files.maxPartitionBytes")
    return (
        source_bytes(df) >= n_cores * max_partition_bytes
        or len(df.inputFiles()) >= n_cores
    )


def estimate_scan_tasks(df: DataFrame) -> int:
    """Estimate the number of tasks that scan the input files. Return 1 if there are no input files."""
    spark = df.sparkSession
    n_files = len(df.inputFiles())
    padded_bytes = source_bytes(df) + n_files * _get_setting_bytes(
        spark, "spark.sql.files.openCostInBytes"
    )
    tasks_by_size = padded_bytes // _get_setting_bytes(
        spark, "spark.sql.files.maxPartitionBytes"
    )
    return (
        max(tasks_by_size, min(n_files, spark.sparkContext.defaultParallelism))
        if n_files
        else 1
    )


def row_bytes(df: DataFrame) -> Column:
    """Return a column expression for the uncompressed size of each row."""
    field_sizes = (
        _value_bytes(quoted_col(field.name), field.dataType) for field in df.schema
    )
    return sum(field_sizes, lit(_SLOT_BYTES))


def cache_size(df: DataFrame, n_bytes: int | None) -> DataFrame:
    """Cache the sum of a DataFrame's `row_bytes` to avoid measuring it later."""
    _size_cache[df] = n_bytes or 0
    return df


def measure_sizes(*dfs: DataFrame) -> None:
    """Measure and cache, in a single job, the sizes that `fits_broadcast` would otherwise measure separately."""
    if pending_dfs := [
        df for df in dfs if df not in _size_cache and is_cheap_to_recompute(df)
    ]:
        sizes_df = union_by_name(
            df.select(row_bytes(df).alias(f"table_{i}"))
            for i, df in enumerate(pending_dfs)
        )
        for df, n_bytes in zip(pending_dfs, sizes_df.groupBy().sum().collect()[0]):
            cache_size(df, n_bytes)


def get_uncompressed_bytes(df: DataFrame) -> int:
    """Return the total uncompressed size of the rows. Triggers a job unless the size is cached."""
    if df not in _size_cache:
        cache_size(df, df.agg(F.sum(row_bytes(df))).collect()[0][0])
    return _size_cache[df]


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the rows measure at most spark.sql.autoBroadcastJoinThreshold. A costly table is assumed not to."""
    return (df in _size_cache or is_cheap_to_recompute(df)) and get_uncompressed_bytes(
        df
    ) <= get_broadcast_threshold(df.sparkSession)


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum broadcast size in bytes, which is negative if broadcasting is disabled."""
    return _get_setting_bytes(spark, "spark.sql.autoBroadcastJoinThreshold")


def _get_setting_bytes(spark: SparkSession, config_key: str) -> int:
    number, unit = re.match(
        r"(-?\d+)([kmgtp]?)", spark.conf.get(config_key).strip().lower()
    ).groups()
    return int(number) * 1024 ** ("", "k", "m", "g", "t", "p").index(unit)


def _value_bytes(value: Column, data_type: DataType) -> Column:
    slot_bytes = lit(_SLOT_BYTES).cast("long")
    if isinstance(data_type, (StringType, BinaryType)):
        payload_bytes = octet_length(value)
    elif isinstance(data_type, StructType):
        payload_bytes = sum(
            (_value_bytes(value[field.name], field.dataType) for field in data_type),
            slot_bytes,
        )
    elif isinstance(data_type, MapType):
        entry_type = (
            StructType().add("key", data_type.keyType).add("value", data_type.valueType)
        )
        payload_bytes = _value_bytes(map_entries(value), ArrayType(entry_type))
    elif isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        payload_bytes = slot_bytes * (array_size(value) + 1)
    elif isinstance(data_type, ArrayType):
        payload_bytes = aggregate(
            value,
            slot_bytes,
            lambda acc, x: acc + _value_bytes(x, data_type.elementType),
        )
    else:
        return slot_bytes
    return slot_bytes + coalesce(payload_bytes, lit(0))

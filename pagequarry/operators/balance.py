"""Skew-aware joins, rankings and repartitioning that keep tasks balanced when one key dominates a table."""

import math
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    floor,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import AtomicType, BinaryType, DataType, StructType

from pagequarry.frames import quoted_col
from pagequarry.sources.scratch import materialize
from pagequarry.sources.sizes import (
    saturates_cluster,
    fits_broadcast,
    is_cheap_to_recompute,
)

# A key is hot if it exceeds this fraction of an average task's rows, so the task count bounds the number of hot keys.
HOT_KEY_SHARE = 0.5
# Salts per task's worth of rows in a hot key. Using several spreads the rows more evenly across partitions.
SALTS_PER_TASK = 16
# Hot keys are detected from a sample, and must reach a minimum count in it.
SAMPLE_FRACTION = 0.02
MIN_SAMPLE_COUNT = 4
# Rows in a group are numbered in chunks that span this many serial numbers.
SERIALS_PER_RUN = 8192
# Sentinel task count that keeps the existing partitioning.
NO_REPARTITION = 0


def repartition_for_compute(rows: DataFrame, tasks: int | None = None) -> DataFrame:
    """Repartition before expensive per-row work into `tasks` partitions, defaulting to `suggest_num_tasks`."""
    tasks = suggest_num_tasks(rows) if tasks is None else tasks
    return rows.repartition(tasks) if tasks else rows


def suggest_num_tasks(rows: DataFrame) -> int | None:
    """Return one task per core, or None if the input saturates the cluster, so large inputs avoid a default shuffle."""
    return (
        None
        if saturates_cluster(rows)
        else rows.sparkSession.sparkContext.defaultParallelism
    )


def materialize_if_large(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialize rows derived from large inputs, so that they are computed once and their actual size is known.

    Spark cannot estimate how few rows a filter or aggregation returns, and would shuffle any table joined to them.
    """
    return rows if is_cheap_to_recompute(rows) else materialize(rows, purpose)


def row_hash(rows: DataFrame) -> Column:
    """Return a uniform row hash that is stable across task retries. Binary, array and map columns are skipped.

    Falls back to hashing the partition ID if no other columns remain.
    """
    hashable_cols = [
        leaf
        for field in rows.schema
        for leaf in _hashable_leaf_columns(quoted_col(field.name), field.dataType)
    ]
    return xxhash64(*hashable_cols or [spark_partition_id()])


def top_k_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    k: int,
    rank: str = "rank",
) -> DataFrame:
    """Return the top `k` rows of each group, with their 1-based rank in the column named by `rank`.

    Spark limits each group to `k` rows per partition before the shuffle, so a large group never lands in one task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn(rank, row_number).filter(col(rank) <= k)


def top_n_with_position(
    rows: DataFrame, order: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the global top `n` rows with a 1-based `position`. Only each partition's top `n` rows are merged."""
    return (
        rows.orderBy(*order)
        .limit(n)
        .withColumn("position", F.row_number().over(Window.orderBy(*order)))
    )


def add_group_positions(
    rows: DataFrame, keys: Sequence[str], serial_col: str, total: str
) -> DataFrame:
    """Add each row's 1-based `position` in its group, ordered by integer `serial_col`, and the group size as `total`.

    Rows are numbered within chunks and offset by the cumulative chunk sizes, so no group has to fit in one task.
    """
    rows = rows.withColumn("_run", floor(col(serial_col) / SERIALS_PER_RUN))
    chunk_keys = [*keys, "_run"]
    group_window = Window.partitionBy(*keys)
    chunk_size = col("count")
    offset = F.sum(chunk_size).over(group_window.orderBy("_run")) - chunk_size
    chunk_offsets = (
        rows.groupBy(*chunk_keys)
        .count()
        .select(
            *chunk_keys,
            offset.alias("_earlier"),
            F.sum(chunk_size).over(group_window).alias(total),
        )
    )
    position = col("_earlier") + F.row_number().over(
        Window.partitionBy(*chunk_keys).orderBy(serial_col)
    )
    return (
        rows.join(chunk_offsets, chunk_keys)
        .withColumn("position", position)
        .drop("_run", "_earlier")
    )


def lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    match_nulls: bool = False,
    counted_in: DataFrame | None = None,
    bounded_by: DataFrame | None = None,
) -> DataFrame:
    """Run a skew-aware many-to-one join of `rows` to `table`, which must have at most one row per key.

    A table whose measured size is within Spark's broadcast threshold is broadcast, which avoids skew. Otherwise it is
    shuffled, after a semi-join prefilter if `rows` is small, and hot keys are salted across many tasks. Measuring
    evaluates both sides, so materialize model output first.
    `counted_in` is a cheaper DataFrame to sample for hot keys, such as `rows` before other lookups. `bounded_by` is
    a cheaper one to measure that is at least as large as `table`, such as the input that `table` aggregates.
    """
    lookup_keys = [f"_entry_{key}" for key in keys]
    lookup_df = table.withColumnsRenamed(dict(zip(keys, lookup_keys)))
    join_conditions = [
        (
            col(key).eqNullSafe(col(lookup_key))
            if match_nulls
            else col(key) == col(lookup_key)
        )
        for key, lookup_key in zip(keys, lookup_keys)
    ]
    if fits_broadcast(table if bounded_by is None else bounded_by):
        return rows.join(broadcast(lookup_df), join_conditions, how).drop(*lookup_keys)
    if fits_broadcast(left_keys_df := rows.select(*keys)):
        lookup_df = lookup_df.join(
            broadcast(left_keys_df), join_conditions, "left_semi"
        )
    if salt_counts := _estimate_salts_by_value(
        rows if counted_in is None else counted_in, _key_hash(keys)
    ):
        salt = pmod(row_hash(rows.drop(*keys)), _salt_count(keys, salt_counts)).cast(
            "int"
        )
        max_salt = _salt_count(lookup_keys, salt_counts) - 1
        rows = rows.withColumn("_salt", salt)
        lookup_df = lookup_df.withColumn(
            "_entry_salt", explode(sequence(lit(0), max_salt))
        )
        join_conditions.append(col("_salt") == col("_entry_salt"))
    # Force a sort-merge join so that Spark does not broadcast either side based on its compressed size.
    return rows.join(lookup_df.hint("merge"), join_conditions, how).drop(
        *lookup_keys, "_salt", "_entry_salt"
    )


def lookup_bucketed(
    rows: DataFrame, table: DataFrame, key: str, counted_in: DataFrame | None = None
) -> DataFrame:
    """Run a left `lookup` against a table bucketed by `key`, without shuffling that table.

    Hot keys would skew their buckets' tasks, so they are joined separately by broadcasting their few lookup rows.
    """
    bucketed_df = table.hint("merge")
    if not (
        hot_keys := _estimate_salts_by_value(
            rows if counted_in is None else counted_in, col(key)
        )
    ):
        return rows.join(bucketed_df, key, "left")
    is_hot = col(key).isin(*hot_keys)
    hot_df = rows.filter(is_hot).join(broadcast(table.filter(is_hot)), key, "left")
    return (
        rows.filter(col(key).isNull() | ~is_hot)
        .join(bucketed_df, key, "left")
        .unionByName(hot_df)
    )


def flag_existing_keys(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    flag_col: str,
    counted_in: DataFrame | None = None,
) -> DataFrame:
    """Add a boolean column indicating whether each row's key exists in `table`, which must be unique on `key`."""
    joined_df = lookup(
        rows, table.select(key, lit(True).alias(flag_col)), [key], counted_in=counted_in
    )
    return joined_df.withColumn(flag_col, col(flag_col).isNotNull())


def with_group_aggregates(
    rows: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Add each group's aggregates to its rows, like an unordered window but without shuffling a group to one task."""
    rows = materialize_if_large(rows, "group-rows")
    aggregated_df = materialize_if_large(
        rows.groupBy(*keys).agg(*aggregates), "group-summary"
    )
    return lookup(rows, aggregated_df, keys, match_nulls=True)


def with_small_group_aggregates(
    rows: DataFrame, key: str, **aggregates: Column
) -> DataFrame:
    """Like `with_group_aggregates`, for materialized rows in groups so small that aggregating barely shrinks the data.

    Rows are shuffled once for a window. Rows with hot keys skip the shuffle and are joined to broadcast aggregates.
    """
    n_tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    is_hot = col(key).isNotNull() & col(key).isin(
        list(_estimate_salts_by_value(rows, col(key)))
    )
    hot_df = rows.filter(is_hot)
    non_hot_df = rows.filter(~is_hot).repartition(n_tasks, key)
    hot_aggregates = hot_df.groupBy(key).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    windowed_df = non_hot_df.withColumns(
        {name: expr.over(Window.partitionBy(key)) for name, expr in aggregates.items()}
    )
    return windowed_df.unionByName(hot_df.join(broadcast(hot_aggregates), key))


def _hashable_leaf_columns(value: Column, kind: DataType) -> Iterator[Column]:
    if isinstance(kind, StructType):
        for field in kind:
            yield from _hashable_leaf_columns(value[field.name], field.dataType)
    elif isinstance(kind, AtomicType) and kind != BinaryType():
        yield value


def _estimate_salts_by_value(rows: DataFrame, value: Column) -> dict[object, int]:
    """Return the salt count for each non-null hot value. Sampling error affects only performance, not results."""
    n_tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sample_df = (
        rows.select(value.alias("value")).sample(SAMPLE_FRACTION, seed=0).dropna()
    )
    counts_df = (
        sample_df.rollup("value").count().filter(col("count") >= MIN_SAMPLE_COUNT)
    )
    counts = dict(
        counts_df.orderBy(desc("count"))
        .limit(1 + math.ceil(n_tasks / HOT_KEY_SHARE))
        .collect()
    )
    rows_per_task = counts.pop(None, 0) / n_tasks
    task_loads = {key: count / rows_per_task for key, count in counts.items()}
    return {
        key: math.ceil(SALTS_PER_TASK * load)
        for key, load in task_loads.items()
        if load > HOT_KEY_SHARE
    }


def _salt_count(keys: Sequence[str], salt_counts: Mapping[int, int]) -> Column:
    salt_map = map_from_arrays(
        lit(np.array(list(salt_counts))),
        lit(np.array(list(salt_counts.values()), np.int32)),
    )
    # Map lookups are linear scans, so use the faster `isin` to skip them for keys that are not hot.
    return when(
        _key_hash(keys).isin(*salt_counts), salt_map[_key_hash(keys)]
    ).otherwise(1)


def _key_hash(keys: Sequence[str]) -> Column:
    # Cast to string so that equal keys get the same hash even if one side is int and the other is bigint.
    return xxhash64(*(col(key).cast("string") for key in keys))

"""DataFrame helpers shared by the operators."""

from collections.abc import Callable, Iterable, Iterator
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    col,
    lit,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from pagequarry.llm.batches import MEGABYTE, slice_by_text_bytes, rebatch_by_key
from pagequarry.session import ship_library

# A word is a run of characters other than ASCII whitespace, matching the behaviour of `bytes.split`.
WORD = r"[^\x20\x09-\x0D]+"

Batch = TypeVar("Batch", pa.Array, pa.RecordBatch)
BatchTransform = Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]]


def map_texts(
    transform: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_bytes: int = 8 * MEGABYTE,
) -> Column:
    """Apply `transform` to `text` as an Arrow UDF. It receives slices of whole texts, with nulls as empty strings."""
    ship_library(SparkSession.active())

    def transform_slices(texts: pa.Array) -> Iterator[pa.Array]:
        return (
            transform(texts[part].fill_null(""))
            for part in slice_by_text_bytes(texts, slice_bytes)
        )

    @arrow_udf(return_type)
    def transform_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return _flat_map_batches(transform_slices, batches)

    # Mark as nondeterministic so that a downstream filter on the result cannot make Spark evaluate the UDF twice.
    return transform_udf.asNondeterministic()("text")


def map_batches(rows: DataFrame, transform: BatchTransform, schema: str) -> DataFrame:
    """Apply `transform` to each Arrow batch of `rows` and return the batches it yields as a DataFrame."""
    ship_library(rows.sparkSession)
    return rows.mapInArrow(
        lambda batches: _flat_map_batches(transform, batches), schema
    )


def map_groups(
    rows: DataFrame, key: str, transform: BatchTransform, schema: str
) -> DataFrame:
    """Like `map_batches`, but each key's rows are contiguous within one batch. Intended for many small groups."""
    ship_library(rows.sparkSession)
    sorted_rows = rows.repartition(key).sortWithinPartitions(key)
    return sorted_rows.mapInArrow(
        lambda batches: _flat_map_batches(transform, rebatch_by_key(batches, key)),
        schema,
    )


def wrap_documents(documents: DataFrame, **columns: Column) -> DataFrame:
    """Nest each row in a `document` struct so that the working `columns` cannot collide with its column names."""
    return documents.select(
        struct("*").alias("document"),
        *(value.alias(name) for name, value in columns.items())
    )


def unwrap_documents(rows: DataFrame, **new_columns: Column) -> DataFrame:
    """Reverse `wrap_documents` and add `new_columns`, replacing any existing columns with the same names."""
    fields = {
        name.lower(): col("document")[name].alias(name)
        for name in rows.schema["document"].dataType.names
    }
    projected = rows.select(
        "document", *(value.alias(name) for name, value in new_columns.items())
    )
    return projected.select(
        *(fields | {name: col(name) for name in new_columns}).values()
    )


def unit_hash(*columns: Column | str) -> Column:
    """Hash the columns to a uniform value in [0, 1). Deterministic, so task retries produce the same value."""
    return shiftrightunsigned(xxhash64(*columns), 11) / float(1 << 53)


def bounded_sample(rows: DataFrame, size: int, key: str, seed: int = 0) -> DataFrame:
    """Return the `size` rows with the lowest key hashes. Only about twice that many are shuffled, at any task count."""
    key_hash = unit_hash(lit(seed), key)
    return (
        rows.filter(key_hash < (2 * size + 100) / max(1, rows.count()))
        .orderBy(key_hash, key)
        .limit(size)
    )


def _flat_map_batches(
    transform: Callable[[Batch], Iterable[Batch]], batches: Iterable[Batch]
) -> Iterator[Batch]:
    for batch in batches:
        yield from transform(batch)
    # Python workers are reused, so memory retained by Arrow's pool would add to the next step's NumPy allocations.
    pa.default_memory_pool().release_unused()

"""Read and write a tokenized corpus as binary record files, with an offset index for random access.

    <folder>/shard-000000.records ...   one record per document, by ascending doc_id; see `record_format`
    <folder>/index/                     Parquet: doc_id, shard, offset, n_bytes, start, n_tokens

`start` is the total token count of all preceding records. Tasks read and write shards directly through PyArrow file
systems: local or mounted, HDFS, GCS, Azure, and S3 with the session's endpoint and credentials. The index is written
last and marks the folder as complete.
"""

import math
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, xxhash64

from pagequarry.errors import InputError, OutputError
from pagequarry.llm.batches import (
    MEGABYTE,
    slice_by_size,
    lengths_to_offsets,
    run_starts,
    slice_by_text_bytes,
)
from pagequarry.llm.documents import map_batches
from pagequarry.llm.record_format import CorruptRecordError, frame_record, parse_records
from pagequarry.llm.tokenizing import CachingTokenizer
from pagequarry.models.interfaces import cache_per_worker
from pagequarry.operators.balance import lookup
from pagequarry.session import ship_library
from pagequarry.sources import filesystem
from pagequarry.sources.datasets import get_completion_time, write_parquet
from pagequarry.sources.scratch import materialize, sparing_disk
from pagequarry.sources.task_files import TaskFolder, get_task_folder

READ_TASK_BYTES = 128 * MEGABYTE

_INDEX_SCHEMA = (
    "doc_id long, shard int, offset long, n_bytes long, start long, n_tokens long"
)


def write_token_records(
    documents: DataFrame, folder: str, tokenizer_definition: bytes, end_id: int
) -> int:
    """Tokenize each `text`, append `end_id`, write the records to a new or empty folder, and return the record count.

    Every row produces a record, including duplicate rows, and texts are not truncated. A null or empty text produces
    only `end_id`. Null ids sort first, and texts that share an id are ordered by hash. Other columns are ignored.
    Empty input produces an empty index.
    """
    spark = documents.sparkSession
    if filesystem.is_file(spark, folder) or filesystem.holds(spark, folder, "*"):
        raise OutputError(f"{folder} is not empty")
    if not 0 <= end_id < 1 << 32:
        raise InputError("a token id must fit 32 bits")
    ship_library(spark)
    load_tokenizer = cache_per_worker(partial(CachingTokenizer, tokenizer_definition))
    write = partial(_write_shard, _open_folder(spark, folder), load_tokenizer, end_id)

    # Sort before tokenizing so that Spark's range-partition sampling does not run the tokenizer. The last sort key
    # lets Spark split identical rows across partitions.
    texts = documents.select(col("doc_id").cast("long"), "text")
    ordered = texts.orderBy("doc_id", xxhash64("text"), spark_partition_id())
    with sparing_disk(spark):
        with _staging_dir(spark, folder) as staging_name:
            entries = materialize(
                ordered.mapInArrow(partial(write, staging_name), _INDEX_SCHEMA),
                "record-entries",
            )
        preceding_shards = Window.orderBy("shard").rowsBetween(
            Window.unboundedPreceding, -1
        )
        shards = entries.groupBy("shard").agg(
            F.sum(F.sum("n_tokens")).over(preceding_shards).alias("shard_start")
        )
        index = lookup(
            entries, materialize(shards.fillna(0), "shard-starts"), ["shard"]
        )
        index = index.withColumn("start", col("shard_start") + col("start")).select(
            *entries.columns
        )
        return write_parquet(index, filesystem.join(folder, "index"))


def read_record_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the offset index of a record folder. Raises `InputError` if the folder is incomplete."""
    path = filesystem.join(folder, "index")
    if get_completion_time(spark, path) is None:
        raise InputError(f"{folder} holds no complete set of records")
    return spark.read.schema(_INDEX_SCHEMA).parquet(filesystem.escape_glob(path))


def read_token_records(
    spark: SparkSession, folder: str, shuffle_seed: int | None = None
) -> DataFrame:
    """Read all records in stored or shuffled order: doc_id, start and `tokens` (ids as little-endian uint32).

    Only the index is shuffled; each task then seeks to its records. A corrupt record fails the read.
    """
    index = read_record_index(spark, folder)
    total_bytes = index.agg(F.sum("n_bytes")).collect()[0][0] or 0
    n_partitions = max(
        spark.sparkContext.defaultParallelism, math.ceil(total_bytes / READ_TASK_BYTES)
    )
    sort_key = (
        col("start") if shuffle_seed is None else xxhash64(lit(shuffle_seed), "start")
    )
    entries = index.repartitionByRange(n_partitions, sort_key).sortWithinPartitions(
        sort_key
    )
    read = partial(_read_entries, _open_folder(spark, folder))
    return map_batches(entries, read, "doc_id long, start long, tokens binary")


def _open_folder(spark: SparkSession, folder: str) -> TaskFolder:
    if (task_folder := get_task_folder(spark, folder)) is None:
        raise InputError(f"{folder} is on a file system that PyArrow cannot open")
    return task_folder


@contextmanager
def _staging_dir(spark: SparkSession, folder: str) -> Iterator[str]:
    """Create a staging subfolder and yield its name. On exit, delete it along with any files left by failed tasks."""
    name = f"_drafts-{uuid.uuid4().hex}"
    filesystem.make_temporary_folder(spark, filesystem.join(folder, name))
    try:
        yield name
    finally:
        filesystem.discard_temporary_folder(spark, filesystem.join(folder, name))


def _write_shard(
    folder: TaskFolder,
    load_tokenizer: Callable[[], CachingTokenizer],
    end_id: int,
    drafts: str,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Write a partition as one shard and yield its index entries, with `start` relative to the shard's first token."""
    if (first_batch := next(batches, None)) is None:
        return
    shard = TaskContext.get().partitionId()
    # Each attempt writes to a unique staging file and then renames it, so a failed task never leaves a partial shard.
    staging_path = folder.locate(drafts, uuid.uuid4().hex)
    offset = start = 0
    with folder.system.open_output_stream(staging_path) as stream:
        for rows in _split_text_batches(chain([first_batch], batches)):
            encoded = load_tokenizer().encode(rows["text"].fill_null(""))
            sequences = np.split(encoded.values.to_numpy(), encoded.offsets.to_numpy())[
                1:-1
            ]
            terminated_sequences = (
                np.append(sequence, end_id) for sequence in sequences
            )
            records = list(
                map(frame_record, rows["doc_id"].to_pylist(), terminated_sequences)
            )
            stream.write(b"".join(records))

            n_bytes, n_tokens = (
                np.array(list(map(len, records))),
                np.array(list(map(len, sequences))) + 1,
            )
            offsets, starts = offset + lengths_to_offsets(
                n_bytes
            ), start + lengths_to_offsets(n_tokens)
            offset, start = offsets[-1], starts[-1]
            locations = {
                "doc_id": rows["doc_id"],
                "shard": np.full(len(rows), shard, np.int32),
                "offset": offsets[:-1],
            }
            yield pa.record_batch(
                locations
                | {"n_bytes": n_bytes, "start": starts[:-1], "n_tokens": n_tokens}
            )
    folder.system.move(staging_path, _shard_path(folder, shard))


def _split_text_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch[part]
        for batch in batches
        for part in slice_by_text_bytes(batch["text"], 12 * MEGABYTE)
    )


def _read_entries(
    folder: TaskFolder, entries: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    for part in slice_by_size(entries["n_bytes"].to_numpy(), 4 * MEGABYTE):
        shard, offset, n_bytes = (
            entries[name][part].to_numpy() for name in ("shard", "offset", "n_bytes")
        )
        order = np.lexsort((offset, shard))
        records_by_row = {}
        for rows in np.split(order, run_starts(shard[order])[1:]):
            records_by_row.update(
                zip(
                    rows,
                    _read_shard(folder, shard[rows[0]], offset[rows], n_bytes[rows]),
                )
            )
        doc_ids, sequences = zip(*(records_by_row[row] for row in range(len(order))))
        tokens = pa.array(
            (sequence.astype("<u4").tobytes() for sequence in sequences), pa.binary()
        )
        starts = entries["start"][part]
        yield pa.record_batch(
            {"doc_id": pa.array(doc_ids, pa.int64()), "start": starts, "tokens": tokens}
        )


def _read_shard(
    folder: TaskFolder, shard: int, offsets: np.ndarray, sizes: np.ndarray
) -> Iterator[tuple[int | None, np.ndarray]]:
    """Yield the records at the given ascending offsets, coalescing contiguous records into a single read."""
    path = _shard_path(folder, shard)
    with folder.system.open_input_file(path) as file:
        for first, end in pairwise(
            [*run_starts(offsets - lengths_to_offsets(sizes)[:-1]), len(offsets)]
        ):
            records = list(
                parse_records(
                    file.read_at(int(sizes[first:end].sum()), int(offsets[first]))
                )
            )
            if len(records) != end - first:
                raise CorruptRecordError(f"{path} lacks records that the index lists")
            yield from records


def _shard_path(folder: TaskFolder, shard: int) -> str:
    return folder.locate(f"shard-{shard:06d}.records")

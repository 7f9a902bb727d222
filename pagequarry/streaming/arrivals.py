"""File stream sources and exactly-once micro-batch writes."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pagequarry.sources import filesystem
from pagequarry.sources.datasets import write_parquet
from pagequarry.sources.scratch import short_lived_tables

LAYOUT_PAGES_SCHEMA = """
    id bigint,
    image struct<path: string>,
    annotations array<struct<bbox: array<double>, category_id: int, area: double, iscrowd: int>>,
    journal string,
    annotated_at timestamp_ntz
"""
SCANS = "id string, image struct<bytes: binary>"
SEARCH_QUERIES_SCHEMA = "id string, text string"
PAGE_VECTORS_SCHEMA = "doc_id string, embedding array<float>"
JUDGMENTS_SCHEMA = "query_id string, corpus_id string, score int"


@dataclass(frozen=True)
class Arrivals:
    """A streaming input path (folder, glob pattern or single file) and its micro-batch settings.

    Without a trigger `interval`, such as '1 minute', the stream processes the available files and then stops.
    """

    path: str
    interval: str | None = None
    max_bytes_per_batch: int = 64 * 2**30

    def read(self, spark: SparkSession, schema: str) -> DataFrame:
        """Return a streaming DataFrame over the input files with the given schema."""
        path = str(self.path)
        if filesystem.is_file(spark, path):
            # Spark's file source accepts only folders and glob patterns, so express the single file as a glob.
            folder, separator, file_name = filesystem.escape_glob(path).rpartition("/")
            path = f"{folder}{separator}{{{file_name}}}"
        return (
            spark.readStream.schema(schema)
            .option("maxBytesPerTrigger", self.max_bytes_per_batch)
            .parquet(path)
        )

    def start(
        self,
        df: DataFrame,
        output: str,
        write_batch: Callable[[DataFrame, int], object],
        mode: str = "append",
    ) -> StreamingQuery:
        """Start a query that passes each micro-batch and its ID to `write_batch`, checkpointing under `output`."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with short_lived_tables(batch_df.sparkSession):
                write_batch(batch_df, batch_id)

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = df.writeStream.outputMode(mode).option(
            "checkpointLocation", filesystem.join(output, "checkpoint")
        )
        return writer.trigger(**trigger).foreachBatch(process_batch).start()


def deduplicate_locally(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate by `keys` within each Arrow batch, without a shuffle or streaming state.

    Streaming joins and `dropDuplicates` shuffle every row, which would send all duplicates of a key to the same task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(batch.select(keys)).append_column(
                "place", pa.array(np.arange(batch.num_rows))
            )
            first_indices = indexed_keys.group_by(keys, use_threads=False).aggregate(
                [("place", "min")]
            )
            yield batch.take(first_indices["place_min"].to_numpy())

    return df.mapInArrow(deduplicate_batches, df.schema)


def deduplicate_stream(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate a stream by `keys`, both within and across micro-batches."""
    return deduplicate_locally(df, keys).dropDuplicates(list(keys))


def append_batch(df: DataFrame, table_path: str, batch_id: int) -> DataFrame:
    """Write a micro-batch as its own partition of an append-only table, and read it back."""
    path = filesystem.join(table_path, f"batch={batch_id}")
    write_parquet(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_appended_batches(spark: SparkSession, table_path: str) -> DataFrame:
    """Read all rows written by `append_batch`."""
    return spark.read.parquet(table_path).drop("batch")

"""Parquet and CSV dataset I/O, with overwrite protection and detection of incomplete writes."""

import shutil
import uuid
from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from urllib.parse import unquote, urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, count_if

from pagequarry.concurrency import run_concurrently
from pagequarry.errors import OutputError
from pagequarry.session import ship_library
from pagequarry.sources import filesystem
from pagequarry.sources.task_files import get_task_folder

SUCCESS_MARKER = "_SUCCESS"
# Name prefixes of everything a completed or interrupted Spark write leaves in its folder, including checksum files.
_OUTPUT_PREFIXES = (
    "part-",
    ".part-",
    SUCCESS_MARKER,
    f".{SUCCESS_MARKER}",
    "_temporary",
    ".spark-staging",
    "__magic",
)
_COPY_BUFFER_BYTES = 8 << 20

# RFC 4180 quoting. Spark's defaults escape with a backslash and trim surrounding whitespace, which corrupts text.
CSV_DIALECT = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_parquet(
    rows: DataFrame, path: str, files: int | None = None, split_by: Sequence[str] = ()
) -> int:
    """Write a Parquet dataset, overwriting any existing one, and return the row count.

    `files` sets the number of output files. It repartitions rather than coalesces, so upstream stages keep their
    parallelism. `split_by` partitions the output by those columns, which enables partition pruning.
    """
    return _write(rows, path, {"count": count("*")}, files, split_by)["count"]


def write_with_metrics(
    rows: DataFrame,
    path: str,
    files: int | None = None,
    looked_up_by: str | None = None,
    **metrics: Column,
) -> dict[str, object]:
    """Like `write_parquet`, but return the given aggregate metrics, observed during the write.

    Bloom filters are enabled for the `looked_up_by` column.
    """
    return _write(
        rows,
        path,
        metrics,
        files,
        **bloom_filter_options(looked_up_by) if looked_up_by else {},
    )


def bloom_filter_options(column: str) -> dict[str, str]:
    """Return write options for a Bloom filter on `column`, so point lookups skip row groups even in unsorted data."""
    return {
        f"parquet.bloom.filter.enabled#{column}": "true",
        "parquet.bloom.filter.adaptive.enabled": "true",
    }


def write_partitioned(
    rows: DataFrame, path: str, column: str, values: Sequence[str]
) -> dict[str, int]:
    """Write a Parquet dataset partitioned by `column` in one pass, and return the row count for each of `values`.

    All partitions are committed together, so an interrupted job cannot leave one without the others.
    """
    return _write(
        rows,
        path,
        {value: count_if(col(column) == value) for value in values},
        split_by=[column],
    )


def write_datasets(datasets: Mapping[str, DataFrame], folder: str) -> dict[str, int]:
    """Write several Parquet datasets under `folder` concurrently, and return their row counts by name."""
    spark = next(iter(datasets.values())).sparkSession
    writes = (
        partial(write_parquet, df, filesystem.join(folder, name))
        for name, df in datasets.items()
    )
    return dict(zip(datasets, run_concurrently(spark, writes)))


def write_csv(
    rows: DataFrame, path: str, files: int | None = None, header: bool = True
) -> int:
    """Write a folder of RFC 4180 CSV files, overwriting any existing dataset, and return the row count."""
    options = CSV_DIALECT | {"quoteAll": "true", "header": str(header).lower()}
    return _write(
        rows, path, {"count": count("*")}, files, file_format="csv", **options
    )["count"]


def write_csv_file(rows: DataFrame, path: str) -> int:
    """Like `write_csv`, but write a single file that preserves row order, for tools that cannot read a folder.

    Tasks sort and format their part files in parallel. One task then concatenates the parts in a staging folder next
    to the target, and the result is atomically renamed to the target path.
    """
    spark = rows.sparkSession
    if filesystem.is_folder(spark, path):
        raise OutputError(f"{path} is a folder, so it will not be replaced by a file")
    staging_path = filesystem.join(
        filesystem.qualified(spark, path).rpartition("/")[0],
        f"_draft-{uuid.uuid4().hex}",
    )
    filesystem.make_temporary_folder(spark, staging_path)
    try:
        row_count = write_csv(rows, staging_path, header=False)
        filesystem.move(
            spark,
            _concat_part_files(
                spark, staging_path, f"{','.join(rows.columns)}\n".encode()
            ),
            path,
        )
    finally:
        filesystem.discard_temporary_folder(spark, staging_path)
    return row_count


def read_csv(
    spark: SparkSession, path: str, schema: str | None = None, line_sep: str = "\n"
) -> DataFrame:
    """Read RFC 4180 CSV files as strings, or with a schema that must match their header. Empty fields are null."""
    reader = spark.read.options(**CSV_DIALECT, lineSep=line_sep)
    return reader.csv(str(path), schema, multiLine=True, enforceSchema=False)


def get_completion_time(spark: SparkSession, path: str) -> int | None:
    """Return the modification time of the dataset's success marker, or None if the dataset is missing or incomplete."""
    return filesystem.get_modification_time(
        spark, filesystem.join(path, SUCCESS_MARKER)
    )


def check_safe_to_overwrite(rows: DataFrame, path: str, *extra_prefixes: str) -> None:
    """Raise `OutputError` if `path` contains anything other than Spark output, or is an input of `rows`.

    This prevents a mistyped path from destroying unrelated data.
    """
    spark = rows.sparkSession
    if filesystem.is_file(spark, path):
        raise OutputError(
            f"{path} is a file, not a dataset, so it will not be replaced"
        )
    names = [entry.rpartition("/")[2] for entry in filesystem.find(spark, path, "*")]
    if not names:
        return
    if unexpected_names := [
        name for name in names if not name.startswith(_OUTPUT_PREFIXES + extra_prefixes)
    ]:
        raise OutputError(
            f"{path} holds {unexpected_names[0]}, which is not part of a dataset, so it will not be replaced"
        )
    folder_uri = _normalize_uri(filesystem.qualified(spark, path)) + "/"
    if any(_normalize_uri(file).startswith(folder_uri) for file in rows.inputFiles()):
        raise OutputError(f"{path} is an input of the rows that would replace it")


def _write(
    rows: DataFrame,
    path: str,
    metrics: Mapping[str, Column],
    files: int | None = None,
    split_by: Sequence[str] = (),
    file_format: str = "parquet",
    **options: str,
) -> dict[str, object]:
    check_safe_to_overwrite(rows, path, *(f"{column}=" for column in split_by))
    # Observe metrics in the write stage, where Spark counts each task only once regardless of retries.
    observation = Observation()
    aggregates = (metric.alias(name) for name, metric in metrics.items())
    observed_df = (rows.repartition(files) if files else rows).observe(
        observation, *aggregates
    )
    writer = observed_df.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
    ).options(**options)
    writer.save(
        str(path),
        file_format,
        "overwrite",
        list(split_by) or None,
        partitionOverwriteMode="static",
    )
    return observation.get


def _concat_part_files(spark: SparkSession, staging_path: str, header: bytes) -> str:
    """Concatenate the header and a folder's part files into a new file in that folder, and return its path.

    Runs in a single task, falling back to the driver if tasks cannot access the folder.
    """
    if (folder := get_task_folder(spark, staging_path)) is None:
        part_paths = sorted(
            filesystem.find(spark, staging_path, "part-*"), key=_parse_part_number
        )
        filesystem.concatenate(
            spark, header, part_paths, filesystem.join(staging_path, "joined")
        )
        return filesystem.join(staging_path, "joined")
    ship_library(spark)

    def concat_parts(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Each task attempt writes its own file, so a lost attempt cannot corrupt the output of the successful one.
        file_name = f"joined-{uuid.uuid4().hex}"
        with folder.system.open_output_stream(
            folder.locate(file_name)
        ) as output_stream:
            output_stream.write(header)
            for path in sorted(folder.parts(), key=_parse_part_number):
                with folder.system.open_input_stream(path) as input_stream:
                    shutil.copyfileobj(input_stream, output_stream, _COPY_BUFFER_BYTES)
        yield pa.record_batch({"name": [file_name]})

    [(file_name,)] = (
        spark.range(1, numPartitions=1)
        .mapInArrow(concat_parts, "name string")
        .collect()
    )
    return filesystem.join(staging_path, file_name)


def _parse_part_number(part: str) -> int:
    return int(part.rpartition("/part-")[2].partition("-")[0])


def _normalize_uri(uri: str) -> str:
    parts = urlsplit(uri)
    return f"{parts.scheme}://{parts.netloc}{unquote(parts.path)}"

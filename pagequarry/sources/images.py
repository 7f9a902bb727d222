"""Page image sources: a DataFrame of relative `path` and binary `content`, or a folder that tasks read on demand."""

import errno
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pagequarry.session import ship_library
from pagequarry.sources import filesystem
from pagequarry.sources.datasets import SUCCESS_MARKER
from pagequarry.sources.files import read_file_tree
from pagequarry.sources.tables import read_columns
from pagequarry.sources.task_files import TaskFolder, get_task_folder

# Concurrent file reads per task. This also bounds the number of files a task holds in memory.
PARALLEL_READS = 16
# Number of folder entries sampled to distinguish an image folder from a Parquet dataset.
_FORMAT_DETECTION_SAMPLE_SIZE = 100


@dataclass(frozen=True)
class ImageFolder:
    """A folder of images read directly by path. It is never listed, so it can contain any number of files."""

    folder: TaskFolder

    def fetch(self, rows: DataFrame, tasks: int | None = None) -> DataFrame:
        """Add the `content` of the file at each row's `image_path`, and drop rows whose file is missing.

        Rows are repartitioned before the read, so image data is never shuffled. Paths are literal; absolute paths and
        paths with an empty, `.` or `..` segment are treated as missing. Any other read error fails the job.
        """
        spark = rows.sparkSession
        ship_library(spark)

        def fetch_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            with ThreadPoolExecutor(PARALLEL_READS) as pool:
                for chunk in (
                    sub_batch
                    for batch in batches
                    for sub_batch in pa.table(batch).to_batches(PARALLEL_READS)
                ):
                    contents = pa.array(
                        pool.map(self._read, chunk["image_path"].to_pylist()),
                        pa.binary(),
                    )
                    yield chunk.append_column("content", contents).filter(
                        contents.is_valid()
                    )

        tasks = tasks or max(
            spark.sparkContext.defaultParallelism,
            int(spark.conf.get("spark.sql.shuffle.partitions")),
        )
        return rows.repartition(tasks).mapInArrow(
            fetch_partition, StructType(list(rows.schema)).add("content", "binary")
        )

    def _read(self, path: str | None) -> bytes | None:
        if not path or "\0" in path or {"", ".", ".."} & set(path.split("/")):
            return None
        try:
            with self.folder.system.open_input_file(self.folder.locate(path)) as file:
                return file.read()
        except OSError as error:
            if (
                error.errno != errno.ENAMETOOLONG
                and self.folder.system.get_file_info(self.folder.locate(path)).is_file
            ):
                raise
            return None


ImageSource = DataFrame | ImageFolder


def open_images(spark: SparkSession, path: str) -> ImageSource:
    """Open an image source for lookups by path. Falls back to listing the folder if tasks cannot access it directly."""
    folder = get_task_folder(spark, path) if _is_image_folder(spark, path) else None
    return ImageFolder(folder) if folder else read_image_files(spark, path)


def read_image_files(spark: SparkSession, path: str) -> DataFrame:
    """Read all images from a folder of image files, or from Parquet files with `path` and `content` columns."""
    if _is_image_folder(spark, path):
        return read_file_tree(spark, path)
    return read_columns(spark, path, "path", "content")


def _is_image_folder(spark: SparkSession, path: str) -> bool:
    names = filesystem.list_entry_names(spark, path, _FORMAT_DETECTION_SAMPLE_SIZE)
    return bool(names) and not any(
        name == SUCCESS_MARKER or name.endswith(".parquet") for name in names
    )

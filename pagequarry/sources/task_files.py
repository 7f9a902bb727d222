"""Access to shared storage from tasks. Python workers cannot call Hadoop, so they read the files through Arrow.

Arrow supports fewer file systems than Hadoop. For the unsupported ones, every caller has an equivalent fallback.
"""

import logging
import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import SparkSession

from pagequarry.sources import filesystem

logger = logging.getLogger(__name__)

# Maps Arrow's S3 options to the equivalent Hadoop configuration keys.
_S3_OPTION_TO_HADOOP_KEY = {
    "endpoint_override": "fs.s3a.endpoint",
    "region": "fs.s3a.endpoint.region",
    "access_key": "fs.s3a.access.key",
    "secret_key": "fs.s3a.secret.key",
    "session_token": "fs.s3a.session.token",
}
_READ_BATCH_ROWS = 1024
# Without an explicit buffer size, Arrow reads each column chunk of a row group into memory in full.
_READ_BUFFER_BYTES = 2**20


class TaskFolder(NamedTuple):
    """A serializable folder reference for use in tasks."""

    system: fs.FileSystem
    path: str

    def locate(self, *names: str) -> str:
        """Return the path of an entry in this folder, in the form that `system` expects."""
        return filesystem.join(self.path, *names)

    def parts(self) -> list[str]:
        """List the part files that Spark wrote to this folder, if any."""
        entries = self.system.get_file_info(
            fs.FileSelector(self.path, allow_not_found=True)
        )
        return sorted(
            entry.path for entry in entries if entry.base_name.startswith("part-")
        )

    def batches(self) -> Iterator[pa.RecordBatch]:
        """Yield the rows of the part files as record batches."""
        for part_path in self.parts():
            with pq.ParquetFile(
                part_path,
                filesystem=self.system,
                buffer_size=_READ_BUFFER_BYTES,
                pre_buffer=False,
            ) as file:
                yield from file.iter_batches(_READ_BATCH_ROWS, use_threads=False)


def get_task_folder(spark: SparkSession, folder: str) -> TaskFolder | None:
    """Return a reference to `folder` that tasks can read from, or None if Arrow cannot access it."""
    scheme, authority, path = re.match(
        r"(?s)([^:]+):(?://([^/]*))?(.*)", filesystem.qualified(spark, folder)
    ).groups()
    try:
        if scheme == "file":
            return TaskFolder(fs.LocalFileSystem(), path)
        if scheme in ("s3", "s3a"):
            options = {
                option: filesystem.get_hadoop_setting(spark, key) or None
                for option, key in _S3_OPTION_TO_HADOOP_KEY.items()
            }
            task_folder = TaskFolder(fs.S3FileSystem(**options), authority + path)
        else:
            arrow_fs, root = fs.FileSystem.from_uri(f"{scheme}://{authority or ''}/")
            task_folder = TaskFolder(arrow_fs, root.rstrip("/") + path)
        task_folder.system.get_file_info(task_folder.path)
    except (OSError, pa.ArrowException) as error:
        logger.info("tasks cannot open %s themselves: %s", folder, error)
        return None
    return task_folder

"""File operations that the DataFrame API lacks, implemented with the session's Hadoop FileSystem API."""

import re
from collections.abc import Iterable
from contextlib import closing

from pyspark.sql import SparkSession


def join(folder: str, *names: str) -> str:
    """Append path segments to a path or URI."""
    return "/".join([str(folder).rstrip("/"), *names])


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that `path` is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def qualified(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, as Spark's file sources report it."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def get_hadoop_setting(spark: SparkSession, name: str) -> str | None:
    """Return a value from the session's Hadoop configuration, or None if it is unset."""
    return spark._jsc.hadoopConfiguration().get(name)


def work_folder(spark: SparkSession) -> str:
    """Return Hadoop's temporary folder on the default file system."""
    return get_hadoop_setting(spark, "hadoop.tmp.dir")


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether `path` exists and is a regular file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether `path` exists and is a folder."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isDirectory(hadoop_path)


def get_modification_time(spark: SparkSession, path: str) -> int | None:
    """Return the modification time of `path` in epoch milliseconds, or None if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return (
        fs.getFileStatus(hadoop_path).getModificationTime()
        if fs.exists(hadoop_path)
        else None
    )


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files at or under `path`."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def find(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths under `folder` that match a glob pattern."""
    return sorted(
        status.getPath().toString() for status in _glob_status(spark, folder, pattern)
    )


def holds(spark: SparkSession, folder: str, pattern: str) -> bool:
    """Return whether any path under `folder` matches a glob pattern."""
    return len(_glob_status(spark, folder, pattern)) > 0


def list_entry_names(spark: SparkSession, folder: str, limit: int) -> list[str]:
    """Return up to `limit` entry names without listing the whole folder, or an empty list if it is not a folder."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    names = []
    if fs.isDirectory(hadoop_path):
        entries = fs.listStatusIterator(hadoop_path)
        while len(names) < limit and entries.hasNext():
            names.append(entries.next().getPath().getName())
    return names


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder within its file system, overwriting any existing file at `target`."""
    fs, source_path = _resolve_hadoop_path(spark, source)
    target_path = _resolve_hadoop_path(spark, target)[1]
    hadoop = spark._jvm.org.apache.hadoop.fs
    if (fs_uri := fs.getUri()).getScheme() == "file":
        # Spark's LocalFileSystem variant refuses to overwrite, and the fallback below would leave stale checksums.
        fs = hadoop.LocalFileSystem()
        fs.initialize(fs_uri, spark._jsc.hadoopConfiguration())
    if not fs.rename(source_path, target_path):
        # Some file systems only support overwriting renames through the newer FileContext API.
        options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
        options[0] = hadoop.Options.Rename.OVERWRITE
        hadoop.FileContext.getFileContext(fs_uri, fs.getConf()).rename(
            source_path, target_path, options
        )


def read_bytes(spark: SparkSession, path: str, limit: int) -> bytes:
    """Read up to `limit` bytes from the start of a file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readNBytes(limit))
    finally:
        stream.close()


def concatenate(
    spark: SparkSession, header: bytes, sources: Iterable[str], target: str
) -> None:
    """Stream `header` and then the source files into `target`, overwriting it. Works on any file system."""
    fs, hadoop_path = _resolve_hadoop_path(spark, target)
    with closing(fs.create(hadoop_path, True)) as output_stream:
        output_stream.write(header)
        for source in sources:
            fs, hadoop_path = _resolve_hadoop_path(spark, source)
            with closing(fs.open(hadoop_path)) as input_stream:
                input_stream.transferTo(output_stream)


def write_bytes(
    spark: SparkSession, path: str, content: bytes, overwrite: bool = False
) -> None:
    """Write a small file. Fails if the file exists, unless `overwrite` is set."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, overwrite)
    try:
        stream.write(content)
    finally:
        stream.close()


def make_temporary_folder(spark: SparkSession, path: str) -> None:
    """Create a folder that is deleted on application exit. Raises `FileExistsError` if the path exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)


def discard_temporary_folder(spark: SparkSession, path: str) -> None:
    """Immediately delete a folder created by `make_temporary_folder`. This is a no-op for any other path."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if fs.cancelDeleteOnExit(hadoop_path):
        fs.delete(hadoop_path, True)


def _glob_status(spark: SparkSession, folder: str, pattern: str):
    fs, hadoop_path = _resolve_hadoop_path(
        spark, join(escape_glob(str(folder)), pattern)
    )
    return fs.globStatus(hadoop_path) or []


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path

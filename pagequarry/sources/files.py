"""Read files into a DataFrame with relative `path` and binary `content` columns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, substr

from pagequarry.sources import filesystem


def read_file_tree(
    spark: SparkSession, folder: str, name_pattern: str = "*"
) -> DataFrame:
    """Recursively read the files under `folder` whose names match a glob pattern.

    Paths are unescaped and relative to `folder`. As usual in Spark, empty files and names that start with a dot or an
    underscore are skipped.
    """
    root = filesystem.join(filesystem.qualified(spark, folder), "")
    reader = spark.read.format("binaryFile").options(
        recursiveFileLookup=True, pathGlobFilter=name_pattern
    )
    files_df = reader.load(filesystem.escape_glob(root))
    return files_df.select(substr("path", lit(len(root) + 1)).alias("path"), "content")

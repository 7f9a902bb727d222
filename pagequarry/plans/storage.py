"""Storage jobs that change a dataset's format or file layout without changing its contents."""

from collections.abc import Sequence

from pyspark.sql import SparkSession

from pagequarry.errors import OutputError
from pagequarry.plans import JobMetrics, report
from pagequarry.sources.datasets import write_parquet
from pagequarry.sources.files import read_file_tree
from pagequarry.sources.keyed_table import KeyedTable
from pagequarry.sources.reports import read_report_tree
from pagequarry.sources.tables import read_table


def compact_dataset(
    spark: SparkSession, dataset: str, output: str, files: int
) -> JobMetrics:
    """Copy a dataset into `files` evenly sized files. The source is not modified, so an interruption loses no data."""
    df = spark.read.parquet(dataset)
    expected_count = df.count()
    written_count = write_parquet(df, output, files)
    if written_count != expected_count:
        raise OutputError(
            f"{dataset} has {expected_count} rows but {written_count} were written to {output}"
        )
    return report(
        "compaction",
        rows=written_count,
        files_before=len(df.inputFiles()),
        files_after=files,
    )


def import_pages(spark: SparkSession, dataset: str, table: str) -> JobMetrics:
    """Overwrite a page table with a dataset that has one row per doc_id, such as texts or embeddings."""
    return report(
        "import",
        rows=open_page_table(spark, table)
        .replace(read_table(spark, dataset, "doc_id"))
        .count(),
    )


def export_table(
    spark: SparkSession,
    table: str,
    output: str,
    keys: Sequence[str] = ("doc_id",),
    files: int | None = None,
) -> JobMetrics:
    """Export the current snapshot of a table, upserted on `keys` by a merge or streaming job, as plain Parquet."""
    return report(
        "table export",
        rows=write_parquet(KeyedTable(spark, table, keys).read(), output, files),
    )


def list_superseded(spark: SparkSession, table: str) -> JobMetrics:
    """List the folders of a keyed table that are no longer read and can be deleted by a retention policy."""
    return report(
        "superseded", folders=KeyedTable(spark, table, keys=()).superseded_folders()
    )


def pack_images(spark: SparkSession, folder: str, output: str) -> JobMetrics:
    """Copy a folder of image files into a Parquet table, which downstream jobs list and read much faster."""
    return report(
        "image packing",
        images=write_parquet(read_file_tree(spark, folder).hint("rebalance"), output),
    )


def archive_reports(spark: SparkSession, folder: str, output: str) -> JobMetrics:
    """Copy the CSV files in the subfolders of `folder` into a table with columns folder, file_name and content."""
    return report(
        "report archiving",
        files=write_parquet(read_report_tree(spark, folder).hint("rebalance"), output),
    )


def open_page_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open a table keyed by doc_id that the merge jobs can upsert into."""
    return KeyedTable(spark, path, ["doc_id"])

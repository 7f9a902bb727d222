"""Readers for report folders, each of which contains four CSV tables.

Reports are loaded into a single DataFrame with `folder`, `table`, `record` (the sort order within a table) and the
columns of all four tables. Columns are resolved by name, and missing or unparsable values are null. Rows with a null
`record` are placeholders that keep a folder in the output even when all its tables are empty.
"""

import re
from collections import defaultdict
from collections.abc import Callable, Iterable
from typing import NamedTuple
from urllib.parse import unquote, urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_position,
    coalesce,
    col,
    collect_set,
    concat_ws,
    explode,
    get,
    lit,
    map_from_arrays,
    nullif,
    posexplode_outer,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    shiftleft,
    size,
    substr,
    transform,
    when,
)

from pagequarry.errors import InputError
from pagequarry.frames import select_constants, union_by_name
from pagequarry.functions.binding import let
from pagequarry.functions.numbers import parse_decimal, parse_integer
from pagequarry.operators.balance import suggest_num_tasks
from pagequarry.sources import filesystem
from pagequarry.sources.csv_records import (
    RECORD_PATTERN,
    field_named,
    read_records,
    split_fields,
)
from pagequarry.sources.datasets import get_completion_time
from pagequarry.sources.files import read_file_tree
from pagequarry.sources.tables import read_columns


class ReportTable(NamedTuple):
    file_name: str
    columns: tuple[str, ...]


# The file names and headers that report viewers expect in a report folder.
REPORT_TABLES = {
    "queries": ReportTable("web_data_queries.csv", ("query_id", "query_text")),
    "results": ReportTable(
        "web_data_results.csv", ("query_id", "doc_id", "similarity", "rank")
    ),
    "ocr": ReportTable("web_data_ocr.csv", ("doc_id", "text_ocr")),
    "metrics": ReportTable("web_data_metrics.csv", ("query_id", "precision_at_10")),
}
_COLUMNS = list(
    dict.fromkeys(name for table in REPORT_TABLES.values() for name in table.columns)
)
_NUMERIC_PARSERS = {
    "similarity": parse_decimal,
    "rank": parse_integer,
    "precision_at_10": parse_decimal,
}
_STATE_FILE = "_EXPORT"
# Captures the report folder, the table's file name and, for tables written by Spark, the part file number.
_REPORT_PATH_PATTERN = r"(?s)\A(?:(.*?)/)??([^/]*)(?:/part-(\d*)[^/]*)?(?!.)"


def read_report_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet archive of report folders, with `folder`, `file_name` and `content` (the full file text)."""
    return read_columns(spark, path, "folder", "file_name", "content")


def read_report_tree(spark: SparkSession, root: str) -> DataFrame:
    """Read the CSV files under `root` into the archive schema. Tables written by Spark yield one row per part file."""
    return read_file_tree(spark, root, "*.csv").select(
        regexp_extract("path", _REPORT_PATH_PATTERN, 1).alias("folder"),
        regexp_extract("path", _REPORT_PATH_PATTERN, 2).alias("file_name"),
        col("content").cast("string"),
    )


def check_folder_completeness(files: DataFrame) -> DataFrame:
    """Return whether each folder in an archive is complete, with the count and names of its missing files."""
    required_files = [table.file_name for table in REPORT_TABLES.values()]
    present_files = collect_set(
        when(col("file_name").isin(required_files), col("file_name"))
    )
    missing_files = array_except(lit(required_files), present_files)
    return files.groupBy("folder").agg(
        (size(missing_files) == 0).alias("complete"),
        size(missing_files).alias("n_missing"),
        array_join(missing_files, ",").alias("missing"),
    )


def parse_report_files(
    files: DataFrame, tables: Iterable[str] = tuple(REPORT_TABLES)
) -> DataFrame:
    """Parse the records of the given tables from an archive. Other files are filtered out at the scan.

    Records are repartitioned before their fields are parsed, so one large file does not cause task skew.
    """
    tables_by_file = {REPORT_TABLES[name].file_name: name for name in tables}
    table_name = _table_name_for_file(col("file_name"))
    header = split_fields(
        regexp_replace(regexp_extract("content", RECORD_PATTERN, 0), r"\A\x{FEFF}", "")
    )
    column_indices = let(
        header,
        lambda fields: transform(
            lit(_COLUMNS), lambda name: array_position(fields, name) - 1
        ),
    )
    raw_records_df = (
        files.filter(col("file_name").isin(*tables_by_file))
        .select(
            "folder",
            table_name.alias("table"),
            column_indices.cast("array<int>").alias("places"),
            "content",
        )
        .select(
            "folder",
            "table",
            "places",
            posexplode_outer(regexp_extract_all("content", lit(RECORD_PATTERN), 0)),
        )
    )
    is_data_row = col("pos") > 0
    num_tasks = suggest_num_tasks(files)
    records_df = (
        raw_records_df.repartition(num_tasks)
        if num_tasks
        else raw_records_df.hint("rebalance")
    ).withColumns(
        {
            "record": when(is_data_row, col("pos")),
            "fields": when(is_data_row, split_fields(col("col"))),
        }
    )
    return _cast_records(
        records_df, lambda name: get("fields", get("places", _COLUMNS.index(name)))
    )


def read_report_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read the records of one report folder, whose tables may be single files or folders of part files.

    Raises `InputError` if the last export did not finish or tables are missing, listing all missing tables.
    """
    if error := _get_folder_error(spark, folder):
        raise InputError(f"{folder} {error}")
    return read_report_folders(spark, folder, [""])


def discover_report_folders(spark: SparkSession, root: str) -> dict[str, str | None]:
    """Map the relative path of each folder with CSV files at or under `root` to its validation error, or None."""
    prefix_length = len(_strip_scheme_and_authority(filesystem.qualified(spark, root)))
    files_by_folder = defaultdict(set)
    for uri in read_file_tree(spark, root, "*.csv").inputFiles():
        folder, file_name, part_number = re.match(
            _REPORT_PATH_PATTERN, unquote(urlsplit(uri).path)[prefix_length:]
        ).groups()
        if file_name.endswith(".csv"):
            files_by_folder[folder or ""].update(
                [file_name] if part_number is None else []
            )
    folders = sorted(files_by_folder) or [""]
    return {
        folder: _get_folder_error(
            spark, filesystem.join(root, folder), files_by_folder[folder]
        )
        for folder in folders
    }


def read_report_folders(
    spark: SparkSession,
    root: str,
    folders: Iterable[str],
    tables: Iterable[str] = tuple(REPORT_TABLES),
) -> DataFrame:
    """Read the given tables from complete report folders under `root`. Large files are split across tasks."""
    folder_paths = [filesystem.join(root, folder).rstrip("/") for folder in folders]
    table_paths = [
        filesystem.join(path, REPORT_TABLES[table].file_name)
        for table in tables
        for path in folder_paths
    ]
    prefix_length = len(filesystem.join(filesystem.qualified(spark, root), ""))
    subfolder, file_name, part_number = (
        regexp_extract(
            substr("file", lit(prefix_length + 1)), _REPORT_PATH_PATTERN, group
        )
        for group in (1, 2, 3)
    )
    records_df = read_records(spark, table_paths).withColumns(
        {
            "folder": concat_ws(
                "/", lit(filesystem.join(root)), nullif(subfolder, lit(""))
            ),
            "table": _table_name_for_file(file_name),
            "record": shiftleft(coalesce(part_number.try_cast("long"), lit(0)), 40)
            + col("record"),
        }
    )
    placeholders_df = select_constants(
        spark, explode(lit(folder_paths).cast("array<string>")).alias("folder")
    )
    return union_by_name([_cast_records(records_df, field_named), placeholders_df])


def get_export_state(spark: SparkSession, folder: str) -> str | None:
    """Return the folder's export state, 'writing' or 'complete', or None if this library has not exported to it."""
    path = filesystem.join(folder, _STATE_FILE)
    return (
        filesystem.read_bytes(spark, path, 100).decode()
        if filesystem.is_file(spark, path)
        else None
    )


def set_export_state(spark: SparkSession, folder: str, state: str) -> None:
    """Record the export state of the whole folder, since its four tables are not replaced atomically."""
    filesystem.write_bytes(
        spark, filesystem.join(folder, _STATE_FILE), state.encode(), overwrite=True
    )


def require_finished_export(spark: SparkSession, folder: str) -> None:
    """Raise `InputError` if the last export did not finish, since it may have left a mix of old and new tables."""
    if get_export_state(spark, folder) not in (None, "complete"):
        raise InputError(f"the last export to {folder} did not finish")


def _get_folder_error(
    spark: SparkSession, folder: str, known_files: Iterable[str] = ()
) -> str | None:
    def is_readable(file_name: str) -> bool:
        path = filesystem.join(folder, file_name)
        return (
            file_name in known_files
            or filesystem.is_file(spark, path)
            or get_completion_time(spark, path) is not None
        )

    if get_export_state(spark, folder) not in (None, "complete"):
        return "holds an export that did not finish"
    missing_files = [
        table.file_name
        for table in REPORT_TABLES.values()
        if not is_readable(table.file_name)
    ]
    return f"lacks {', '.join(missing_files)}" if missing_files else None


def _strip_scheme_and_authority(folder: str) -> str:
    return re.sub(r"\A[^:]+:(//[^/]*)?", "", filesystem.join(folder, ""))


def _table_name_for_file(file_name: Column) -> Column:
    file_names = [table.file_name for table in REPORT_TABLES.values()]
    return map_from_arrays(lit(file_names), lit(list(REPORT_TABLES)))[file_name]


def _cast_records(
    records_df: DataFrame, get_field: Callable[[str], Column]
) -> DataFrame:
    typed_columns = (
        _NUMERIC_PARSERS.get(name, lambda text: text)(get_field(name)).alias(name)
        for name in _COLUMNS
    )
    return records_df.select("folder", "table", "record", *typed_columns)

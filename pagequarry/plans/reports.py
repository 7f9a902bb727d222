"""Jobs that export results as CSV for a report viewer, and read those exports back."""

import logging
import uuid
from collections.abc import Callable, Iterable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, substring_index, when

from pagequarry.concurrency import run_concurrently
from pagequarry.errors import OutputError
from pagequarry.functions.text import ocr_status
from pagequarry.operators.evaluation import precision_at_k
from pagequarry.operators.relevance import PAIR_KEYS
from pagequarry.operators.reports import (
    drill_down,
    get_top_results,
    matching_pages,
    filter_referenced_rows,
    overview,
    select_report_table,
)
from pagequarry.operators.review import search_doc_ids
from pagequarry.plans import JobMetrics, report
from pagequarry.sources import tables
from pagequarry.sources.csv_records import field_named, read_records
from pagequarry.sources.datasets import (
    read_csv,
    write_csv,
    write_csv_file,
    write_parquet,
)
from pagequarry.sources.filesystem import holds, is_file, is_folder, join, move
from pagequarry.sources.reports import (
    REPORT_TABLES,
    check_folder_completeness,
    get_export_state,
    set_export_state,
    parse_report_files,
    read_report_files,
    read_report_folder,
    read_report_folders,
    require_finished_export,
    discover_report_folders,
)
from pagequarry.sources.scratch import materialize, create_scratch_folder

logger = logging.getLogger(__name__)

MAX_EXPORTED_RESULTS = 1000
_EXPORTED_TYPES = {"similarity": "float", "rank": "int", "precision_at_10": "double"}
_MAX_LOGGED_REJECTIONS = 5


def export_report(
    spark: SparkSession,
    results: str,
    texts: str,
    queries: str,
    metrics: str,
    output: str,
    rows: int | None = MAX_EXPORTED_RESULTS,
    files: int | None = None,
    plain: bool = False,
    replace_files: bool = False,
) -> JobMetrics:
    """Write a report folder with the first `rows` results, only the pages and queries they reference, and all metrics.

    Each table is a folder of `files` part files or, with `plain`, a single CSV file that a desktop viewer can open.
    A previous export is overwritten. Tables written by other tools are overwritten only with `replace_files`.
    """
    hits_df = get_top_results(tables.read_hits(spark, results), rows)
    texts_df = tables.read_page_texts(spark, texts)
    queries_df = tables.read_search_queries(spark, queries)
    metrics_df = tables.read_columns(spark, metrics, *REPORT_TABLES["metrics"].columns)
    return write_report(
        hits_df, texts_df, queries_df, metrics_df, output, plain, files, replace_files
    )


def publish_run(
    spark: SparkSession,
    results: str,
    texts: str,
    queries: str,
    judgments: str,
    output: str,
    replace_files: bool = False,
) -> JobMetrics:
    """Score a full run and export it as four single CSV files for a viewer, with hits sorted by query and rank."""
    hits_df = get_top_results(tables.read_hits(spark, results), None)
    texts_df = tables.read_page_texts(spark, texts)
    queries_df = tables.read_search_queries(spark, queries)
    metrics_df = precision_at_k(hits_df, tables.read_judgments(spark, judgments))
    return write_report(
        hits_df,
        texts_df,
        queries_df,
        metrics_df,
        output,
        plain=True,
        replace_files=replace_files,
    )


def export_texts(
    spark: SparkSession, texts: str, queries: str, output: str, files: int | None = None
) -> JobMetrics:
    """Write all page texts and all queries, in full, as the ocr and queries tables of a report folder."""
    table_dfs = {
        "ocr": tables.read_page_texts(spark, texts),
        "queries": tables.read_search_queries(spark, queries),
    }
    return report(
        "text export",
        **_write_tables(spark, table_dfs, output, partial(write_csv, files=files)),
    )


def get_export_path(folder: str, table: str) -> str:
    """Return the path of a table within a report folder."""
    return join(folder, REPORT_TABLES[table].file_name)


def read_exported(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read an exported table with its original column types. Empty strings become null, except in id columns."""
    require_finished_export(spark, folder)
    columns = REPORT_TABLES[table].columns
    schema = ", ".join(
        f"{name} {_EXPORTED_TYPES.get(name, 'string')}" for name in columns
    )
    return read_csv(spark, get_export_path(folder, table), schema).fillna(
        "", [key for key in PAIR_KEYS if key in columns]
    )


def read_plain_export(
    spark: SparkSession, folder: str, table_names: Iterable[str] = tuple(REPORT_TABLES)
) -> DataFrame:
    """Like `read_exported`, for single-file tables. Return file_name, a 1-based `record` and the named tables' columns."""
    require_finished_export(spark, folder)
    file_name = substring_index("file", "/", -1)
    selected_tables = [REPORT_TABLES[name] for name in table_names]

    def parse_column(column: str) -> Column:
        files_with_key = [
            table.file_name
            for table in selected_tables
            if column in table.columns and column in PAIR_KEYS
        ]
        raw_value = coalesce(
            field_named(column), when(file_name.isin(files_with_key), "")
        )
        return raw_value.cast(_EXPORTED_TYPES.get(column, "string")).alias(column)

    records_df = read_records(
        spark, [join(folder, table.file_name) for table in selected_tables]
    )
    columns = dict.fromkeys(
        column for table in selected_tables for column in table.columns
    )
    return records_df.select(
        file_name.alias("file_name"), "record", *map(parse_column, columns)
    )


def summarize_report(spark: SparkSession, folder: str) -> JobMetrics:
    """Return summary counts, mean precision and OCR quality for a report folder."""
    return report(
        "report overview",
        **overview(read_report_folder(spark, folder)).first().asDict(),
    )


def search_report_ids(
    spark: SparkSession, folder: str, pattern: str = "", limit: int = 5000
) -> DataFrame:
    """Return a report folder's first `limit` page ids that match a case-insensitive regex, and the total match count."""
    return search_doc_ids(
        select_report_table(read_report_folder(spark, folder), "ocr"), pattern, limit
    )


def search_report_pages(
    spark: SparkSession, folder: str, pattern: str = ""
) -> DataFrame:
    """Return the pages in a report folder or archive whose id matches `pattern`, with their text and OCR status."""
    return matching_pages(load_reports(spark, folder, ["ocr"]), pattern)


def show_report_hits(
    spark: SparkSession, folder: str, query_id: str | None = None, k: int = 10
) -> DataFrame:
    """Return a query's top `k` hits, with texts, snippets and metric, for a report folder or each folder in an archive.

    `query_id` defaults to each folder's first query.
    """
    hits_df = drill_down(load_reports(spark, folder), query_id, k)
    return hits_df.withColumn("status", ocr_status(col("text_ocr"))).orderBy(
        "folder", "position"
    )


def load_reports(
    spark: SparkSession, path: str, table_names: Iterable[str] = tuple(REPORT_TABLES)
) -> DataFrame:
    """Load the named tables' records from a report folder, a parent folder of reports, or a Parquet archive.

    Incomplete folders are skipped and logged along with what is missing.
    """
    if not is_folder(spark, path) or holds(spark, path, "{*.parquet,_SUCCESS}"):
        return load_archived_reports(
            spark, path, create_scratch_folder(spark, "rejected-reports"), table_names
        )
    folder_errors = discover_report_folders(spark, path)
    for folder in filter(folder_errors.get, folder_errors):
        logger.warning(
            "skipping the report folder %s, which %s",
            join(path, folder),
            folder_errors[folder],
        )
    return read_report_folders(
        spark,
        path,
        [folder for folder, error in folder_errors.items() if not error],
        table_names,
    )


def load_archived_reports(
    spark: SparkSession,
    archive: str,
    rejected_path: str,
    table_names: Iterable[str] = tuple(REPORT_TABLES),
) -> DataFrame:
    """Load the records of an archive's complete folders. List the others, and what is missing, in `rejected_path`."""
    files_df = read_report_files(spark, archive)
    incomplete_df = (
        check_folder_completeness(files_df)
        .filter(~col("complete"))
        .select("folder", "missing")
    )
    n_incomplete = write_parquet(incomplete_df, rejected_path)
    incomplete_df = spark.read.schema(incomplete_df.schema).parquet(rejected_path)
    if n_incomplete:
        details = "; ".join(
            f"{folder} lacks {missing}"
            for folder, missing in incomplete_df.head(_MAX_LOGGED_REJECTIONS)
        )
        logger.warning(
            "skipping %d incomplete report folders, all listed in %s: %s",
            n_incomplete,
            rejected_path,
            details,
        )
    return parse_report_files(
        files_df.join(incomplete_df, "folder", "left_anti"), table_names
    )


def validate_export_target(
    spark: SparkSession, output: str, plain: bool, replace_files: bool = False
) -> None:
    """Raise if `output` contains conflicting tables not exported by this library, unless `replace_files` is set."""
    if replace_files or get_export_state(spark, output) is not None:
        return
    for path in (get_export_path(output, table) for table in REPORT_TABLES):
        if is_file(spark, path):
            raise OutputError(
                f"{path} is not from an earlier export, so it will not be replaced"
            )
        if plain and is_folder(spark, path):
            raise OutputError(
                f"{path} is not from an earlier export, and cannot be replaced by a file"
            )


def write_report(
    hits_df: DataFrame,
    texts: DataFrame,
    queries: DataFrame,
    metrics: DataFrame,
    output: str,
    plain: bool,
    files: int | None = None,
    replace_files: bool = False,
) -> JobMetrics:
    """Write the four report tables. An existing table in the other layout (file or folder) is moved to a backup path."""
    spark = hits_df.sparkSession
    validate_export_target(spark, output, plain, replace_files)
    results_df = materialize(hits_df, "exported-results")
    table_dfs = {
        "results": results_df.orderBy("query_id", "rank") if plain else results_df,
        "ocr": filter_referenced_rows(texts, results_df, "doc_id"),
        "queries": filter_referenced_rows(queries, results_df, "query_id"),
        "metrics": metrics,
    }
    set_export_state(spark, output, "writing")
    for table in REPORT_TABLES:
        if (is_folder if plain else is_file)(spark, get_export_path(output, table)):
            move(
                spark,
                get_export_path(output, table),
                join(output, f"_earlier-{table}-{uuid.uuid4().hex}"),
            )
    row_counts = _write_tables(
        spark,
        table_dfs,
        output,
        write_csv_file if plain else partial(write_csv, files=files),
    )
    set_export_state(spark, output, "complete")
    return report("export", **row_counts)


def _write_tables(
    spark: SparkSession,
    table_dfs: dict[str, DataFrame],
    folder: str,
    write_fn: Callable[[DataFrame, str], int],
) -> JobMetrics:
    write_jobs = (
        partial(
            write_fn,
            df.select(*REPORT_TABLES[table].columns),
            get_export_path(folder, table),
        )
        for table, df in table_dfs.items()
    )
    return dict(zip(table_dfs, run_concurrently(spark, write_jobs)))

"""Choosing what goes into a report, and summarizing loaded reports. `records` come from `sources.reports`."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_if,
    isnan,
    try_divide,
    when,
)

from pagequarry.errors import InputError
from pagequarry.functions.text import ocr_status, summarize_text
from pagequarry.operators.balance import lookup, add_group_positions, top_k_per_group
from pagequarry.operators.distributions import histogram
from pagequarry.operators.review import id_matches, status_counts
from pagequarry.sources.reports import REPORT_TABLES
from pagequarry.sources.scratch import materialize

# How many hits a drill-down may show.
MIN_SHOWN_HITS, MAX_SHOWN_HITS = 3, 50
# The tables that describe a hit, with the id that each is looked up by. Page texts are widest, so they come last.
_DETAIL_JOIN_KEYS = {"metrics": "query_id", "queries": "query_id", "ocr": "doc_id"}


def get_top_results(hits: DataFrame, rows: int | None) -> DataFrame:
    """The first `rows` hits by query and rank, or all of them. A NaN score becomes null, as CSV has no NaN."""
    chosen = hits if rows is None else hits.orderBy("query_id", "rank").limit(rows)
    return chosen.withColumn(
        "similarity", when(~isnan("similarity"), col("similarity"))
    )


def filter_referenced_rows(table: DataFrame, results: DataFrame, key: str) -> DataFrame:
    """The rows of a table of pages or queries that the results refer to."""
    return table.join(results.select(key).distinct(), key, "left_semi")


def overview(records: DataFrame) -> DataFrame:
    """Per folder: distinct queries and pages, results, mean precision, and its OCR texts by status."""
    table = when(col("record").isNotNull(), col("table"))
    classified = records.withColumn(
        "status", when(table == "ocr", ocr_status(col("text_ocr")))
    )
    # Grouping by the ids first spares the copy of every row that each of several distinct counts would need.
    query = when(table == "queries", col("query_id"))
    page = when(table == "ocr", col("doc_id"))
    precision = when(table == "metrics", col("precision_at_10"))
    by_id = classified.groupBy("folder", query.alias("query"), page.alias("page")).agg(
        count_if(table == "results").alias("n_results"),
        F.sum(precision).alias("precision_sum"),
        count(precision).alias("n_precisions"),
        *status_counts(col("status")),
    )
    return by_id.groupBy("folder").agg(
        count("query").alias("n_queries"),
        count("page").alias("n_docs"),
        F.sum("n_results").alias("n_results"),
        try_divide(F.sum("precision_sum"), F.sum("n_precisions")).alias(
            "mean_precision"
        ),
        *(F.sum(name).alias(name) for name in ("n_ok", "n_empty", "n_error")),
    )


def report_hits(records: DataFrame) -> DataFrame:
    """Every result with its query's text and metric and its page's text, each from the first record with that id."""
    records = materialize(records, "report-records")
    hits = results = select_report_table(records, "results")
    for name, key in _DETAIL_JOIN_KEYS.items():
        hits = lookup(
            hits,
            _deduplicate_records(select_report_table(records, name), key),
            ["folder", key],
            counted_in=results,
        )
    return hits.select(
        "folder",
        *REPORT_TABLES["results"].columns,
        "query_text",
        "text_ocr",
        "precision_at_10",
    )


def matching_pages(records: DataFrame, pattern: str) -> DataFrame:
    """The OCR records whose id matches a pattern, numbered and counted per folder in file order.

    A repeated id is listed each time, always with the text and status of its first record.
    """
    matches = materialize(
        select_report_table(records, "ocr").filter(id_matches(pattern)),
        "matching-pages",
    )
    numbered = add_group_positions(
        matches.drop("text_ocr"), ["folder"], "record", total="n_matches"
    )
    pages = lookup(
        numbered,
        _deduplicate_records(matches, "doc_id"),
        ["folder", "doc_id"],
        counted_in=matches,
    )
    status = ocr_status(col("text_ocr")).alias("status")
    return pages.select(
        "folder", col("position").cast("int"), "doc_id", "n_matches", "text_ocr", status
    )


def drill_down(
    records: DataFrame, query_id: str | None = None, k: int = 10
) -> DataFrame:
    """Each folder's `k` best hits for a query, by default its first, with the query's and the pages' details.

    Hits without a rank come last, and equal ranks keep their order in the file.
    """
    if not MIN_SHOWN_HITS <= k <= MAX_SHOWN_HITS:
        raise InputError(f"k must be between {MIN_SHOWN_HITS} and {MAX_SHOWN_HITS}")
    if query_id is not None:
        records = records.filter(
            (col("query_id") == query_id) | (col("table") == "ocr")
        )
    records = materialize(records, "report-records")
    results = select_report_table(records, "results")
    if query_id is None:
        chosen = _deduplicate_records(
            select_report_table(records, "queries").drop("query_text")
        )
        results = lookup(results, chosen, ["folder", "query_id"], "inner")
    best = top_k_per_group(
        results, ["folder"], [asc_nulls_last("rank"), "record"], k, rank="position"
    )
    hits = shown = materialize(best, "shown-hits")
    for name, key in _DETAIL_JOIN_KEYS.items():
        wanted = select_report_table(records, name).join(
            shown.select("folder", key), ["folder", key], "left_semi"
        )
        # No key has more than k hits. The hint keeps texts from being broadcast on their compressed size.
        hits = hits.join(
            _deduplicate_records(wanted, key).hint("merge"), ["folder", key], "left"
        )
    query = ["query_id", "query_text", "precision_at_10"]
    page = ["doc_id", "rank", "similarity", "text_ocr"]
    return hits.select(
        "folder",
        "position",
        *query,
        *page,
        summarize_text(col("text_ocr")).alias("snippet"),
    )


def precision_distribution(records: DataFrame, bins: int = 20) -> DataFrame:
    """A histogram of each folder's precision values."""
    metrics = materialize(
        select_report_table(records, "metrics").select("folder", "precision_at_10"),
        "precisions",
    )
    return histogram(metrics, "folder", "precision_at_10", bins)


def get_first_metrics(records: DataFrame, rows: int = 50) -> DataFrame:
    """The first metrics of each folder, in file order, with their position from 1."""
    return top_k_per_group(
        select_report_table(records, "metrics"),
        ["folder"],
        ["record"],
        rows,
        rank="position",
    ).drop("record")


def select_report_table(records: DataFrame, name: str) -> DataFrame:
    """folder, record and the own columns of one of the four tables."""
    rows = records.filter((col("table") == name) & col("record").isNotNull())
    return rows.select("folder", "record", *REPORT_TABLES[name].columns)


def _deduplicate_records(table: DataFrame, *keys: str) -> DataFrame:
    return top_k_per_group(table, ["folder", *keys], ["record"], 1, rank="turn").drop(
        "record", "turn"
    )

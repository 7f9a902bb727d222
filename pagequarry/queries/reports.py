"""Queries for report exports, report viewer metrics and drill-downs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from pagequarry.frames import count_by, union_by_name
from pagequarry.operators import review
from pagequarry.operators.highlights import PASSAGE_LENGTH
from pagequarry.operators.image_embedding import ImageEmbedder
from pagequarry.operators.reports import (
    drill_down,
    get_first_metrics,
    overview,
    precision_distribution,
    report_hits,
)
from pagequarry.plans import browsing, full_run, reports
from pagequarry.plans.retrieval import score_results
from pagequarry.queries.collection import Collection, union_pages_and_queries
from pagequarry.sources.filesystem import join
from pagequarry.sources.reports import (
    REPORT_TABLES,
    check_folder_completeness,
    parse_report_files,
    read_report_folder,
)
from pagequarry.sources.scratch import create_scratch_folder


def report_export_job(
    spark: SparkSession, data_dir: str, rows: int = reports.MAX_EXPORTED_RESULTS
) -> DataFrame:
    """Score and export the stored run, then read back all records from the four CSV tables."""
    folder = _export_stored_run(spark, data_dir, rows)
    exported_dfs = (
        reports.read_exported(spark, folder, name).withColumn("dataset", lit(name))
        for name in REPORT_TABLES
    )
    text = coalesce("text_ocr", "query_text").alias("text")
    return union_by_name(exported_dfs).select(
        "dataset", "query_id", "doc_id", "rank", "similarity", text, "precision_at_10"
    )


def viewer_file_export_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the full stored run as four plain CSV files and read back all records, with each hit's row position."""
    records = reports.read_plain_export(spark, _publish_stored_run(spark, data_dir))
    position = when(
        col("file_name") == REPORT_TABLES["results"].file_name, col("record")
    ).alias("position")
    hit_columns = ["query_id", "doc_id", "rank", "similarity"]
    return records.select(
        "file_name", position, *hit_columns, "query_text", "text_ocr", "precision_at_10"
    )


def published_run_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the full stored run as plain files, then load its hits and their texts from disk as a viewer would."""
    return report_hits(
        reports.load_reports(spark, _publish_stored_run(spark, data_dir))
    ).drop("folder")


def exported_run_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the full stored run, load the folder as a viewer would, and return its summary statistics."""
    return overview(
        read_report_folder(spark, _export_stored_run(spark, data_dir, rows=None))
    ).drop("folder")


def report_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip all page and query texts through CSV, which does not distinguish empty strings from nulls."""
    folder = create_scratch_folder(spark, "text-export")
    reports.export_texts(
        spark,
        *Collection(spark, data_dir).paths("page_texts", "search_queries"),
        folder
    )
    texts = union_pages_and_queries(
        *(reports.read_exported(spark, folder, name) for name in ("ocr", "queries"))
    )
    return texts.withColumnRenamed("text_ocr", "text")


def report_bundle_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which of the four required files are missing from each archived report folder."""
    return check_folder_completeness(Collection(spark, data_dir).report_files())


def report_bundle_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load typed results from all complete report folders, joined with their query text, page text and metric."""
    return report_hits(_load_complete_reports(spark, data_dir))


def report_page_search(
    spark: SparkSession, data_dir: str, pattern: str = " LEAF.[1-4] "
) -> DataFrame:
    """Return the pages in each complete report folder whose id matches a regex, with their text and status."""
    return reports.search_report_pages(
        spark, Collection(spark, data_dir).path("report_files"), pattern
    )


def report_query_drilldown(
    spark: SparkSession, data_dir: str, query_id: str | None = None, k: int = 10
) -> DataFrame:
    """Return the top `k` hits for one query (default: the first) per complete report folder, as shown in a viewer."""
    return drill_down(_load_complete_reports(spark, data_dir), query_id, k)


def report_overview_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary counts, mean Precision@10 and OCR quality for each complete report folder."""
    return overview(_load_complete_reports(spark, data_dir))


def precision_histogram(
    spark: SparkSession, data_dir: str, bins: int = 20
) -> DataFrame:
    """Compute a Precision@10 histogram for each report folder that has metrics."""
    return precision_distribution(_load_metrics(spark, data_dir), bins)


def report_metrics_preview(
    spark: SparkSession, data_dir: str, rows: int = 50
) -> DataFrame:
    """Return the first metric rows of each report folder, with non-numeric values as null."""
    return get_first_metrics(_load_metrics(spark, data_dir), rows)


def query_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each query's dropdown label, along with the id and text parsed back from that label."""
    return review.label_queries(Collection(spark, data_dir).search_queries())


def query_hits_lookup(
    spark: SparkSession, data_dir: str, query_id: str = "q-0", k: int = 10
) -> DataFrame:
    """Return the top `k` stored hits for one query, with the query text and Precision@10."""
    collection = Collection(spark, data_dir)
    return review.get_query_hits(
        collection.run_hits(),
        collection.search_queries(),
        collection.judgments(),
        query_id,
        k,
    )


def enriched_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich every stored hit with the columns that a viewer displays."""
    collection = Collection(spark, data_dir)
    return review.enrich_hits(
        collection.run_hits(),
        collection.search_queries(),
        collection.page_texts(),
        collection.judgments(),
    )


def bucketed_hit_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the `enriched_hits` table from a page store, without shuffling its bucketed texts at any hit count."""
    collection = Collection(spark, data_dir)
    texts_path = join(collection.page_store(), "texts")
    hits_path, queries_path, judgments_path = collection.paths(
        "run_hits", "search_queries", "judgments"
    )
    return browsing.enrich_results(
        spark, hits_path, queries_path, texts_path, judgments_path
    )


def hit_passage_highlights(
    spark: SparkSession, data_dir: str, chars: int = PASSAGE_LENGTH
) -> DataFrame:
    """For each stored hit, return the page passage that matches the most query terms, with highlight offsets."""
    inputs = Collection(spark, data_dir).paths(
        "run_hits", "search_queries", "page_texts"
    )
    return browsing.highlight_results(spark, *inputs, chars)


def full_run_with_restart(
    spark: SparkSession, data_dir: str, pause_after: str = "ocr"
) -> DataFrame:
    """Run the pipeline through `pause_after`, resume it to completion, and count the rows in each output dataset."""
    collection = Collection(spark, data_dir)
    output = create_scratch_folder(spark, "full-run")
    inputs = collection.paths(
        "layout_pages", "image_files", "scans", "search_queries", "judgments"
    )
    models = collection.ocr_engine(), collection.text_embedder(), ImageEmbedder()
    full_run.run_all_stages(spark, *inputs, output, *models, stop_after=pause_after)
    full_run.run_all_stages(spark, *inputs, output, *models)
    datasets = full_run.read_stage_outputs(spark, output)
    rows = union_by_name(
        dataset.select(lit(name).alias("dataset")) for name, dataset in datasets.items()
    )
    return count_by(rows, "dataset", datasets, "n_rows")


def _publish_stored_run(spark: SparkSession, data_dir: str) -> str:
    inputs = Collection(spark, data_dir).paths(
        "run_hits", "page_texts", "search_queries", "judgments"
    )
    folder = join(create_scratch_folder(spark, "viewer-files"), "report")
    reports.publish_run(spark, *inputs, folder)
    return folder


def _export_stored_run(spark: SparkSession, data_dir: str, rows: int | None) -> str:
    collection = Collection(spark, data_dir)
    output = create_scratch_folder(spark, "export")
    metrics_path = join(output, "metrics")
    folder = join(output, "report")
    score_results(spark, *collection.paths("run_hits", "judgments"), metrics_path)
    reports.export_report(
        spark,
        *collection.paths("run_hits", "page_texts", "search_queries"),
        metrics_path,
        folder,
        rows
    )
    return folder


def _load_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_report_files(Collection(spark, data_dir).report_files(), ["metrics"])


def _load_complete_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.load_reports(spark, Collection(spark, data_dir).path("report_files"))

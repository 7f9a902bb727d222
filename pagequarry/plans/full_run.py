"""Restartable end-to-end pipeline, from the raw inputs to the report folder."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from pagequarry.errors import InputError
from pagequarry.operators.image_embedding import ImageEmbedder
from pagequarry.operators.ocr import OcrEngine
from pagequarry.operators.text_embedding import TextEmbedder
from pagequarry.plans import (
    JobMetrics,
    embedding,
    layout,
    ocr,
    report,
    reports,
    retrieval,
)
from pagequarry.sources.datasets import get_completion_time
from pagequarry.sources.filesystem import join
from pagequarry.sources.images import open_images
from pagequarry.sources.reports import REPORT_TABLES, get_export_state
from pagequarry.sources.tables import read_layout_pages

# Stages in execution order, mapped to their upstream dependencies. Each stage writes to a folder named after it.
STAGES = {
    "regions": (),
    "category_stats": ("regions",),
    "category_ratio": ("regions",),
    "image_embeddings": ("regions",),
    "ocr": (),
    "page_embeddings": ("ocr",),
    "query_embeddings": (),
    "results": ("page_embeddings", "query_embeddings"),
    "metrics": ("results",),
    "export": ("results", "ocr", "metrics"),
}


def run_all_stages(
    spark: SparkSession,
    pages: str,
    images: str,
    scans: str,
    queries: str,
    judgments: str,
    output: str,
    engine: OcrEngine,
    text_embedder: TextEmbedder,
    image_embedder: ImageEmbedder,
    stop_after: str | None = None,
) -> JobMetrics:
    """Run the stages whose output is missing or stale, up to and including `stop_after` if given.

    A stage is skipped if its output is complete and no older than its dependencies. Partial output is recomputed,
    except that OCR resumes after its last completed slice of pages. Changes to raw inputs or models are not
    detected, so they require a new `output` path.
    """
    if stop_after not in (None, *STAGES):
        raise InputError(f"stop_after must be one of {', '.join(STAGES)}")
    read_layout_pages(spark, pages)
    open_images(spark, images)
    retrieval.validate_search_inputs(spark, scans, queries, judgments)

    path_for = partial(join, output)
    regions_path = path_for("regions")
    texts_path = path_for("ocr")
    results_path = path_for("results")
    jobs: dict[str, Callable[..., JobMetrics]] = {
        "regions": partial(layout.flatten_pages, spark, pages),
        "category_stats": partial(layout.summarize_categories, spark, regions_path),
        "category_ratio": partial(layout.share_categories, spark, regions_path),
        "image_embeddings": partial(
            layout.embed_page_images,
            spark,
            regions_path,
            images,
            image_embedder=image_embedder,
        ),
        "ocr": partial(
            ocr.recognise_scans,
            spark,
            scans,
            engine=engine,
            distinct=True,
            work=path_for("ocr_slices"),
        ),
        "page_embeddings": partial(
            embedding.embed_pages, spark, texts_path, text_embedder=text_embedder
        ),
        "query_embeddings": partial(
            embedding.embed_queries, spark, queries, text_embedder=text_embedder
        ),
        "results": partial(
            retrieval.search_pages,
            spark,
            path_for("query_embeddings"),
            path_for("page_embeddings"),
        ),
        "metrics": partial(retrieval.score_results, spark, results_path, judgments),
        "export": partial(
            reports.export_report,
            spark,
            results_path,
            texts_path,
            queries,
            path_for("metrics"),
        ),
    }
    stage_metrics, skipped_stages = {}, []
    for stage, dependencies in STAGES.items():
        if _is_up_to_date(spark, output, stage, dependencies):
            skipped_stages.append(stage)
        else:
            stage_metrics[stage] = jobs[stage](output=path_for(stage))
        if stage == stop_after:
            break
    return report("full run", ran=stage_metrics, skipped=skipped_stages)


def read_stage_outputs(spark: SparkSession, output: str) -> dict[str, DataFrame]:
    """Return the datasets of a completed run, keyed by stage name, or by export_<table> for the report tables."""
    stage_dfs = {
        stage: spark.read.parquet(join(output, stage))
        for stage in STAGES
        if stage != "export"
    }
    folder = join(output, "export")
    return stage_dfs | {
        f"export_{table}": reports.read_exported(spark, folder, table)
        for table in REPORT_TABLES
    }


def _is_up_to_date(
    spark: SparkSession, output: str, stage: str, dependencies: Sequence[str]
) -> bool:
    folder = join(output, stage)
    if stage == "export" and get_export_state(spark, folder) != "complete":
        return False
    paths = (
        [reports.get_export_path(folder, table) for table in REPORT_TABLES]
        if stage == "export"
        else [folder]
    )
    times = [get_completion_time(spark, path) for path in paths]
    return None not in times and all(
        get_completion_time(spark, join(output, name)) <= min(times)
        for name in dependencies
    )

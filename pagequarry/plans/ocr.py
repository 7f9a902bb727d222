"""Jobs on scanned pages: image audits, OCR, retries, word extraction and cataloguing of mixed image formats."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit, when

from pagequarry.models import png
from pagequarry.models.interfaces import ImageDecoder
from pagequarry.operators.balance import suggest_num_tasks
from pagequarry.operators.image_audit import DAMAGED_STATUSES, audit_images
from pagequarry.operators.image_embedding import ImageEmbedder
from pagequarry.operators.ocr import (
    OcrEngine,
    deduplicate_scans,
    select_scan_origins,
    recognise_pages,
    get_pending_scans,
)
from pagequarry.operators.scan_catalogue import describe_scans
from pagequarry.operators.word_boxes import explode_words, read_text_layers
from pagequarry.plans import JobMetrics, report
from pagequarry.plans.storage import open_page_table
from pagequarry.sources.datasets import (
    write_datasets,
    write_with_metrics,
    write_parquet,
)
from pagequarry.sources.filesystem import join
from pagequarry.sources.images import read_image_files
from pagequarry.sources.scratch import materialize
from pagequarry.sources.slices import SlicedRun, compute_input_version, run_in_slices
from pagequarry.sources.tables import read_scans

# Maximum pages between commits in a resumable run. A slice should be large enough to keep every core busy for a while.
PAGES_PER_SLICE = 5_000_000


def recognise_scans(
    spark: SparkSession,
    scans: str,
    output: str,
    engine: OcrEngine,
    distinct: bool = False,
    tasks: int | None = None,
    files: int | None = None,
    work: str | None = None,
    slice_pages: int = PAGES_PER_SLICE,
) -> JobMetrics:
    """Run OCR and write doc_id, text_ocr, outcome and error per scan. With `distinct`, deduplicate to one per page.

    A `work` folder checkpoints the run, so a restart processes only the unfinished slices. Changing the scans
    invalidates the checkpoint automatically, but changing the engine requires a new `work` folder.
    """
    scans_df = read_scans(spark, scans)
    slice_metrics = {}
    if work is None:
        ocr_df = recognise_pages(
            deduplicate_scans(scans_df) if distinct else scans_df, engine, tasks
        )
    else:
        selected_df, subfolder = (
            (select_scan_origins(scans_df), "pages")
            if distinct
            else (scans_df, "scans")
        )
        run = recognise_in_slices(
            spark, scans, selected_df, engine, join(work, subfolder), slice_pages, tasks
        )
        ocr_df = run.results
        slice_metrics = {"slices": run.slices, "slices_resumed": run.resumed}
    metric_exprs = {
        "pages_processed": count("*"),
        "pages_with_text": count_if(col("outcome") == "ok"),
    }
    metrics = write_with_metrics(
        ocr_df, output, files, looked_up_by="doc_id", **metric_exprs
    )
    return report("ocr", pages_read=scans_df.count(), **metrics, **slice_metrics)


def recognise_in_slices(
    spark: SparkSession,
    scans: str,
    selected_df: DataFrame,
    engine: OcrEngine,
    work: str,
    slice_pages: int = PAGES_PER_SLICE,
    tasks: int | None = None,
) -> SlicedRun:
    """Run OCR on scans whose origin is in `selected_df`, skipping slices checkpointed in `work` for this input version."""
    recognise = partial(recognise_pages, engine=engine, tasks=tasks)
    checkpoint_path = join(work, compute_input_version(spark, scans))
    return run_in_slices(
        read_scans(spark, scans), selected_df, recognise, checkpoint_path, slice_pages
    )


def extract_words(
    spark: SparkSession,
    scans: str,
    output: str,
    engine: OcrEngine,
    tasks: int | None = None,
) -> JobMetrics:
    """Write one row per word, with its line, confidence and bounding box in the original scan's pixel coordinates."""
    layers_df = materialize(
        read_text_layers(deduplicate_scans(read_scans(spark, scans)), engine, tasks),
        "text-layers",
    )
    pages_read, pages_processed = layers_df.agg(count("*"), count("words.line")).first()
    n_words = write_parquet(explode_words(layers_df), output)
    return report(
        "word extraction",
        pages_read=pages_read,
        pages_processed=pages_processed,
        words=n_words,
    )


def audit_intake(
    spark: SparkSession, scans: str, images: str, output: str, tasks: int | None = None
) -> JobMetrics:
    """Audit every scan and page image, and write the audit and a quarantine of unusable images under `output`."""
    scans_df = read_scans(spark, scans)
    files_df = read_image_files(spark, images)
    sources = {"scan": deduplicate_scans(scans_df), "file": files_df}
    scan_audit_df, file_audit_df = (
        audit_images(
            df.select(
                lit(source).alias("source"), df[0].cast("string").alias("id"), "content"
            ),
            tasks,
        )
        for source, df in sources.items()
    )
    is_unusable = col("status") != "ok"
    audit_df = materialize(
        scan_audit_df.union(file_audit_df).withColumn(
            "content", when(is_unusable, col("content"))
        ),
        "audit",
    )
    row_counts = write_datasets(
        {"audit": audit_df.drop("content"), "quarantine": audit_df.filter(is_unusable)},
        output,
    )
    status_counts = (
        audit_df.groupBy("source", "format", "status")
        .count()
        .orderBy("source", "format", "status")
        .collect()
    )
    return report(
        "image audit",
        **row_counts,
        unsupported=sum(
            row["count"] for row in status_counts if row.status == "unsupported"
        ),
        damaged=sum(
            row["count"] for row in status_counts if row.status in DAMAGED_STATUSES
        ),
        counts=[row.asDict() for row in status_counts],
    )


def retry_failed_pages(
    spark: SparkSession, scans: str, table: str, engine: OcrEngine
) -> DataFrame:
    """Run OCR on scans whose text in a page table is missing, blank or an error, and upsert the results.

    Returns doc_id and action ('inserted' or 'updated') for each processed page.
    """
    page_table = open_page_table(spark, table)
    existing_df = page_table.read()
    scans_df = read_scans(spark, scans)
    ocr_df = recognise_pages(
        get_pending_scans(scans_df, existing_df), engine, suggest_num_tasks(scans_df)
    )
    upserted_df = page_table.upsert(ocr_df.select(*existing_df.columns))
    existing_ids_df = existing_df.select("doc_id", lit("updated").alias("action"))
    return (
        upserted_df.select("doc_id")
        .join(existing_ids_df, "doc_id", "left")
        .fillna({"action": "inserted"})
    )


def catalogue_scans(
    spark: SparkSession,
    scans: str,
    output: str,
    engine: OcrEngine,
    image_embedder: ImageEmbedder,
    decoder: ImageDecoder = png.decode,
    tasks: int | None = None,
) -> JobMetrics:
    """Write each page's size, text and image embedding. `decoder` is the fallback for files that are not valid PNGs."""
    pages_df = describe_scans(
        deduplicate_scans(read_scans(spark, scans)),
        decoder,
        engine,
        image_embedder,
        tasks,
    )
    decoded_count = count_if(col("decoder") != "none")
    return report(
        "scan catalogue",
        **write_with_metrics(
            pages_df, output, pages_read=count("*"), pages_decoded=decoded_count
        ),
    )

"""Jobs on annotated pages: flattening, category statistics, image embeddings, detection, validation and upserts."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    try_divide,
    when,
    xxhash64,
)

from pagequarry.concurrency import run_concurrently
from pagequarry.frames import union_by_name
from pagequarry.functions.geometry import PIXEL_SIZE
from pagequarry.operators.balance import materialize_if_large
from pagequarry.operators.detection import (
    MIN_IOU,
    RegionDetector,
    detect_on_pages,
    score_detections,
)
from pagequarry.operators.image_embedding import ImageEmbedder, embed_region_pages
from pagequarry.operators.layout_quality import validate_regions
from pagequarry.operators.layout_stats import category_ratio, category_stats
from pagequarry.operators.masks import LABELS, Raster, rasterize_masks
from pagequarry.operators.region_crops import embed_crops
from pagequarry.operators.regions import (
    first_pages,
    flatten_annotations,
    get_active_regions,
    get_region_updates,
)
from pagequarry.plans import JobMetrics, report
from pagequarry.sources.datasets import (
    write_with_metrics,
    write_parquet,
    write_partitioned,
)
from pagequarry.sources.filesystem import join
from pagequarry.sources.images import open_images
from pagequarry.sources.keyed_table import KeyedTable
from pagequarry.sources.scratch import materialize
from pagequarry.sources.tables import (
    read_layout_pages,
    read_layout_pages_without_outlines,
    read_regions,
    read_table,
)

logger = logging.getLogger(__name__)


def inspect_pages(spark: SparkSession, pages: str, sample_size: int = 5) -> DataFrame:
    """Check that annotated pages are readable, log their nested schema and first rows in full, and return those rows."""
    pages_df = read_table(spark, pages, "id")
    logger.info("schema of %s:\n%s", pages, pages_df.schema.treeString())
    sample_df = first_pages(pages_df, sample_size)
    sample_table = sample_df.toArrow()
    for row in sample_table.to_pylist():
        logger.info("%s", row)
    return spark.createDataFrame(sample_table, sample_df.schema)


def flatten_pages(spark: SparkSession, pages: str, output: str) -> JobMetrics:
    """Write the regions dataset read by downstream layout jobs, with one row per annotation."""
    return report(
        "flatten",
        regions=write_parquet(
            flatten_annotations(read_layout_pages(spark, pages)), output
        ),
    )


def summarize_categories(spark: SparkSession, regions: str, output: str) -> JobMetrics:
    """Write the region count and mean area per category."""
    return report(
        "category stats",
        categories=write_parquet(category_stats(read_regions(spark, regions)), output),
    )


def share_categories(spark: SparkSession, regions: str, output: str) -> JobMetrics:
    """Write each category's share of all regions."""
    ratios_df = category_ratio(read_regions(spark, regions))
    total_regions = coalesce(F.sum("num_regions"), lit(0))
    return report(
        "category ratio",
        **write_with_metrics(
            ratios_df, output, categories=count("*"), regions=total_regions
        )
    )


def run_layout_flow(spark: SparkSession, pages: str, output: str) -> JobMetrics:
    """Write the regions, category_stats and category_ratio datasets under `output`."""
    regions_path = join(output, "regions")
    flatten_pages(spark, pages, regions_path)
    stats_job = partial(
        summarize_categories, spark, regions_path, join(output, "category_stats")
    )
    ratio_job = partial(
        share_categories, spark, regions_path, join(output, "category_ratio")
    )
    return run_concurrently(spark, [stats_job, ratio_job])[-1]


def embed_page_images(
    spark: SparkSession,
    regions: str,
    images: str,
    output: str,
    image_embedder: ImageEmbedder,
    tasks: int | None = None,
) -> JobMetrics:
    """Write one embedding per page and category. `images` is a folder of image files or a Parquet table of images."""
    embeddings_df = embed_region_pages(
        read_regions(spark, regions), open_images(spark, images), image_embedder, tasks
    )
    return report("image embedding", embedded_rows=write_parquet(embeddings_df, output))


def embed_regions(
    spark: SparkSession,
    pages: str,
    images: str,
    output: str,
    image_embedder: ImageEmbedder,
    pixel_size: float = PIXEL_SIZE,
    tasks: int | None = None,
) -> JobMetrics:
    """Write an embedding of each current region's image crop. `pixel_size` is the size of a pixel in sheet units."""
    pages_df = read_layout_pages(spark, pages, "annotated_at")
    image_source = open_images(spark, images)
    embeddings_df = embed_crops(
        pages_df, image_source, image_embedder, pixel_size, tasks
    )
    return report(
        "region embedding", embedded_regions=write_parquet(embeddings_df, output)
    )


def detect_regions(
    spark: SparkSession,
    pages: str,
    images: str,
    output: str,
    detector: RegionDetector,
    pixel_size: float = PIXEL_SIZE,
    min_iou: float = MIN_IOU,
    tasks: int | None = None,
) -> JobMetrics:
    """Write the detected regions, and per-page scores against the annotations, under `output`."""
    pages_df = read_layout_pages(spark, pages, "annotated_at")
    image_source = open_images(spark, images)
    detections_df = materialize_if_large(
        detect_on_pages(pages_df, image_source, detector, pixel_size, tasks),
        "page-boxes",
    )
    boxes_df = detections_df.select("image_id", explode("detected").alias("bbox"))
    n_detections = write_parquet(boxes_df, join(output, "detections"))
    metrics = write_with_metrics(
        score_detections(detections_df, min_iou),
        join(output, "scores"),
        pages=count("*"),
        precision=try_divide(F.sum("n_matched"), F.sum("n_detected")),
        recall=try_divide(F.sum("n_matched"), F.sum("n_annotated")),
    )
    return report("region detection", detections=n_detections, **metrics)


def mask_pages(
    spark: SparkSession,
    pages: str,
    output: str,
    width: int = Raster.width,
    height: int = Raster.height,
    pixel_size: float = PIXEL_SIZE,
    tasks: int | None = None,
) -> JobMetrics:
    """Write a segmentation mask for each current page, and report each category's share of all pixels."""
    pages_df = read_table(
        spark,
        pages,
        "id",
        "annotated_at",
        "annotations.category_id",
        "annotations.segmentation",
    )
    masks_df = rasterize_masks(pages_df, Raster(width, height, pixel_size), tasks)
    pixel_shares = {
        name: avg(col("pixel_counts")[label]) / (width * height)
        for label, name in LABELS.items()
    }
    metrics = write_with_metrics(masks_df, output, pages=count("*"), **pixel_shares)
    return report("layout masks", pages=metrics.pop("pages"), shares=metrics)


def validate_annotations(spark: SparkSession, pages: str, output: str) -> JobMetrics:
    """Write the current regions to `output`, partitioned into verdict=sound and verdict=quarantine (with reasons)."""
    regions_df = validate_regions(
        read_layout_pages_without_outlines(spark, pages, "annotated_at")
    )
    validated_df = regions_df.withColumn(
        "verdict", when(col("reason").isNull(), "sound").otherwise("quarantine")
    )
    return report(
        "annotation validation",
        **write_partitioned(validated_df, output, "verdict", ["sound", "quarantine"])
    )


def read_quarantine(spark: SparkSession, output: str) -> DataFrame:
    """Return image_id, position and reason for any regions quarantined by `validate_annotations`."""
    regions_df = spark.read.schema(
        "image_id bigint, position int, reason string, verdict string"
    ).parquet(output)
    return regions_df.filter(col("verdict") == "quarantine").drop("verdict")


def upsert_delivery(
    batch_df: DataFrame, table: KeyedTable, version: int | None = None
) -> tuple[DataFrame, DataFrame]:
    """Upsert a batch's newer page versions into a region table, with a single lookup limited to the batch's pages.

    Returns the upserted rows and the rows they replaced.
    """
    keys_df = materialize_if_large(
        batch_df.select(col("id").alias("image_id")).distinct(), "delivered-pages"
    )
    existing_df = table.read_before(version, among=keys_df)
    if existing_df is None:
        upserted_df = table.upsert(get_region_updates(batch_df, None), version=version)
        return upserted_df, upserted_df.limit(0)
    existing_df = materialize(existing_df, "known-regions")
    upserted_df = table.upsert(
        get_region_updates(batch_df, existing_df), version=version
    )
    return upserted_df, existing_df.join(
        upserted_df.select("image_id"), "image_id", "left_semi"
    )


def upsert_regions(
    spark: SparkSession, pages: str, table: str, batches: int = 1
) -> JobMetrics:
    """Upsert new and corrected pages into a region table, keeping only the latest annotations for each page.

    A large backlog can be split into several `batches`, so that an interruption loses at most one batch of work.
    """
    pages_df = read_layout_pages(spark, pages, "annotated_at")
    target_table = region_table(spark, table)
    batch_id = pmod(xxhash64("id", "annotated_at"), lit(batches))
    upserted_dfs = [
        upsert_delivery(pages_df.filter(batch_id == batch), target_table)[0]
        for batch in range(batches)
    ]
    return report("region upsert", rows_stored=union_by_name(upserted_dfs).count())


def export_regions(spark: SparkSession, table: str, output: str) -> JobMetrics:
    """Export the active regions of a region table as a plain Parquet dataset for downstream jobs."""
    return report(
        "region export",
        regions=write_parquet(
            get_active_regions(region_table(spark, table).read()), output
        ),
    )


def region_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the table maintained by `upsert_regions`. Use `get_active_regions` to extract its regions."""
    return KeyedTable(spark, path, ["image_id"])

"""Queries over annotated pages and their images.

The flattening jobs include every ingested record of a page. The analysis queries use only its latest version.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, sha2

from pagequarry.functions.geometry import PIXEL_SIZE
from pagequarry.operators import layout_stats
from pagequarry.operators.balance import lookup
from pagequarry.operators.detection import MIN_IOU, RegionDetector
from pagequarry.operators.distributions import approximate_percentiles, histogram
from pagequarry.operators.image_embedding import ImageEmbedder, resolve_image_paths
from pagequarry.operators.layout_quality import (
    diff_latest_versions,
    find_overlapping_regions,
)
from pagequarry.operators.masks import Raster
from pagequarry.operators.reading_order import SHEET_WIDTH, order_regions
from pagequarry.operators.regions import get_current_regions, get_active_regions
from pagequarry.operators.search.approximate import neighbor_graph
from pagequarry.plans import layout
from pagequarry.queries.collection import Collection
from pagequarry.sources.filesystem import join
from pagequarry.sources.images import open_images
from pagequarry.sources.scratch import materialize, create_scratch_folder


def layout_source_inspection(
    spark: SparkSession, data_dir: str, sample_size: int = 5
) -> DataFrame:
    """Check that the annotated pages are readable and return the first `sample_size` with their annotation counts."""
    return layout.inspect_pages(
        spark, Collection(spark, data_dir).path("layout_pages"), sample_size
    ).select(
        "position",
        col("id").alias("image_id"),
        col("image.path").alias("image_path"),
        array_size("annotations").alias("n_annotations"),
    )


def layout_flatten_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the flattening job and return the region dataset, with one row per annotation."""
    return spark.read.parquet(_write_regions(spark, data_dir))


def layout_category_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the statistics job and return each category's region count and mean area, ranked by descending count."""
    output = create_scratch_folder(spark, "category-stats")
    layout.summarize_categories(spark, _write_regions(spark, data_dir), output)
    return spark.read.parquet(output)


def layout_category_ratio_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ratio job and return each category's fraction of all regions, ranked by descending count."""
    output = create_scratch_folder(spark, "category-ratio")
    layout.share_categories(spark, _write_regions(spark, data_dir), output)
    return spark.read.parquet(output)


def layout_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full layout pipeline and join its category statistics and ratios on category_id."""
    output = create_scratch_folder(spark, "layout-flow")
    layout.run_layout_flow(
        spark, Collection(spark, data_dir).path("layout_pages"), output
    )
    stats = spark.read.parquet(join(output, "category_stats")).drop("position")
    ratios = spark.read.parquet(join(output, "category_ratio")).select(
        "category_id", "ratio"
    )
    return lookup(stats, ratios, ["category_id"], match_nulls=True)


def layout_image_embedding_job(
    spark: SparkSession, data_dir: str, image_embedder: ImageEmbedder | None = None
) -> DataFrame:
    """Run the image embedding job and return one vector per page and category. Defaults to the built-in encoder."""
    output = create_scratch_folder(spark, "image-embeddings")
    images_path = Collection(spark, data_dir).path("image_files")
    layout.embed_page_images(
        spark,
        _write_regions(spark, data_dir),
        images_path,
        output,
        image_embedder or ImageEmbedder(),
    )
    return spark.read.parquet(output)


def region_crop_embedding_job(
    spark: SparkSession,
    data_dir: str,
    image_embedder: ImageEmbedder | None = None,
    pixel_size: float = PIXEL_SIZE,
) -> DataFrame:
    """Run the region embedding job and return a vector for each current region, cropped from its page image."""
    input_paths = Collection(spark, data_dir).paths("layout_pages", "image_files")
    output = create_scratch_folder(spark, "crops")
    layout.embed_regions(
        spark, *input_paths, output, image_embedder or ImageEmbedder(), pixel_size
    )
    return spark.read.parquet(output)


def layout_detection_job(
    spark: SparkSession,
    data_dir: str,
    detector: RegionDetector | None = None,
    pixel_size: float = PIXEL_SIZE,
    min_iou: float = MIN_IOU,
) -> DataFrame:
    """Run the region detection job and return its per-page scores against the current annotations."""
    input_paths = Collection(spark, data_dir).paths("layout_pages", "image_files")
    output = create_scratch_folder(spark, "detected")
    layout.detect_regions(
        spark, *input_paths, output, detector or RegionDetector(), pixel_size, min_iou
    )
    return spark.read.parquet(join(output, "scores"))


def layout_mask_job(
    spark: SparkSession,
    data_dir: str,
    width: int = Raster.width,
    height: int = Raster.height,
    pixel_size: float = PIXEL_SIZE,
) -> DataFrame:
    """Rasterise each page's current polygons into a mask and return its per-category pixel counts and SHA-256 hash."""
    output = create_scratch_folder(spark, "masks")
    layout.mask_pages(
        spark,
        Collection(spark, data_dir).path("layout_pages"),
        output,
        width,
        height,
        pixel_size,
    )
    return spark.read.parquet(output).select(
        "image_id", "pixel_counts", sha2("mask", 256).alias("mask_sha256")
    )


def layout_regions_upsert(
    spark: SparkSession, data_dir: str, num_batches: int = 3
) -> DataFrame:
    """Upsert all page records into an empty region table in batches and return the active regions."""
    table_path = create_scratch_folder(spark, "region-table")
    layout.upsert_regions(
        spark, Collection(spark, data_dir).path("layout_pages"), table_path, num_batches
    )
    return get_active_regions(layout.region_table(spark, table_path).read())


def image_path_resolution(
    spark: SparkSession, data_dir: str, images_path: str | None = None
) -> DataFrame:
    """Look up each page's image file, size and hash. `images_path` selects another folder or table of files."""
    collection = Collection(spark, data_dir)
    return resolve_image_paths(
        collection.layout_pages(),
        open_images(spark, images_path or collection.path("image_files")),
    )


def annotation_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the validation job and return the quarantined annotations with their rejection reasons."""
    output = create_scratch_folder(spark, "validated-regions")
    layout.validate_annotations(
        spark, Collection(spark, data_dir).path("layout_pages"), output
    )
    return layout.read_quarantine(spark, output)


def page_layout_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's region counts by category, total region area and the category of its largest region."""
    return layout_stats.build_page_profiles(Collection(spark, data_dir).layout_pages())


def journal_category_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each journal's region category distribution and its lift over the overall distribution."""
    return layout_stats.journal_mix(Collection(spark, data_dir).layout_pages())


def category_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute page-level co-occurrence counts and lift for pairs of categories."""
    return layout_stats.category_pairs(Collection(spark, data_dir).layout_pages())


def region_overlaps(
    spark: SparkSession, data_dir: str, min_iou: float = 0.05
) -> DataFrame:
    """Find pairs of overlapping regions on the same page, which usually indicate an annotation error."""
    return find_overlapping_regions(Collection(spark, data_dir).layout_pages(), min_iou)


def annotation_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the two latest versions of each page, to assess the reliability of the initial annotations."""
    return diff_latest_versions(Collection(spark, data_dir).layout_pages())


def region_reading_order(
    spark: SparkSession, data_dir: str, sheet_width: float = SHEET_WIDTH
) -> DataFrame:
    """Assign a reading order to each page's regions so that text from two columns is not interleaved."""
    return order_regions(Collection(spark, data_dir).layout_pages(), sheet_width)


def region_area_histogram(
    spark: SparkSession, data_dir: str, bins: int = 20
) -> DataFrame:
    """Compute a histogram of region areas for each category."""
    return histogram(_read_current_areas(spark, data_dir), "category_id", "area", bins)


def approximate_area_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 5th, 25th, 50th, 75th and 95th percentiles of region area for each category."""
    return approximate_percentiles(
        _read_current_areas(spark, data_dir), "category_id", "area"
    )


def region_position_heatmap(
    spark: SparkSession, data_dir: str, cell_size: float = 50.0
) -> DataFrame:
    """Count region centres by category and page grid cell."""
    return layout_stats.position_heatmap(
        Collection(spark, data_dir).layout_pages(), cell_size
    )


def similar_layout_search(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Find the `k` approximate nearest neighbours of each readable image file by embedding distance."""
    vectors = materialize(
        ImageEmbedder().embed(Collection(spark, data_dir).image_files()),
        "image-vectors",
    )
    neighbors = neighbor_graph(
        vectors.withColumnRenamed("path", "doc_id"), k, by_distance=True
    )
    return neighbors.withColumnsRenamed(
        {"doc_id": "path", "neighbor_id": "neighbor_path"}
    )


def _write_regions(spark: SparkSession, data_dir: str) -> str:
    output = create_scratch_folder(spark, "regions")
    layout.flatten_pages(
        spark, Collection(spark, data_dir).path("layout_pages"), output
    )
    return output


def _read_current_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_current_regions(
        Collection(spark, data_dir).layout_pages(), ["category_id", "area"]
    )

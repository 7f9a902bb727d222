"""Data quality checks for layout annotations, and diffs between annotation versions."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_except,
    array_intersect,
    array_size,
    avg,
    coalesce,
    col,
    desc,
    floor,
    greatest,
    lead,
    least,
    lit,
    log,
    posexplode,
    row_number,
    sequence,
    size,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from pagequarry.errors import InputError
from pagequarry.functions.geometry import Box, intersection_over_union, is_valid_box
from pagequarry.functions.numbers import is_finite
from pagequarry.operators.balance import top_k_per_group
from pagequarry.operators.regions import (
    annotation_fields,
    get_current_regions,
    is_known_category,
)
from pagequarry.sources.tables import REGION_FIELDS

# Bounds on the grid cell size, so that extreme boxes cannot cause division by zero or infinity.
_CELL_SIDE_RANGE = (1e-6, 1e308)
# Boxes are bucketed into size classes by powers of this base, so all boxes that fit on a page share one class.
_SIZE_CLASS_BASE = 2.0**14


def validate_regions(pages: DataFrame) -> DataFrame:
    """Return every current region with the `reason` for its first failed check, or null if the region is valid."""
    # After flattening, a null annotation is indistinguishable from one with all-null fields, so flag it first.
    flagged = transform(
        "annotations",
        lambda a: struct(
            a.isNull().alias("is_null"),
            *(a[name].alias(name) for name in REGION_FIELDS),
        ),
    )
    regions = get_current_regions(
        pages.withColumn("annotations", flagged),
        ["is_null", *REGION_FIELDS],
        col("image.path").alias("image_path"),
    )
    box = Box.of(col("bbox"))
    # Adding zero normalizes -0.0 to 0.0 in the partition key.
    dedup_window = Window.partitionBy(
        "image_id", "category_id", array_size("bbox"), *(coord + 0.0 for coord in box)
    )
    reason = (
        when(col("is_null"), "null_annotation")
        .when(~is_known_category(col("category_id")), "bad_category")
        .when(~is_valid_box(col("bbox")), "bad_box")
        .when((box.x < 0) | (box.y < 0), "negative_origin")
        .when(~is_finite(col("area")) | (col("area") <= 0), "bad_area")
        .when(row_number().over(dedup_window.orderBy("position")) > 1, "repeated")
    )
    return regions.select(
        "image_id", "position", "image_path", *REGION_FIELDS, reason.alias("reason")
    )


def find_overlapping_regions(pages: DataFrame, min_iou: float = 0.05) -> DataFrame:
    """Return pairs of current regions on the same page with an IoU of at least `min_iou`, which must be positive.

    Uses a spatial self-join on a per-page grid with roughly box-sized cells, comparing only boxes that share a cell.
    The cost of a dense page therefore scales with its number of neighbouring boxes and is spread across many tasks.
    """
    if min_iou <= 0:
        raise InputError("min_iou must be above 0")
    boxes = get_current_regions(pages, ["bbox", "category_id"]).filter(
        is_valid_box(col("bbox"))
    )
    cells = _explode_grid_cells(
        _assign_size_classes(
            boxes.withColumns(Box.of(col("bbox"))._asdict()).drop("bbox"), min_iou
        )
    )
    a, b = (Box(*(col(f"{side}.{name}") for name in Box._fields)) for side in "ab")
    # Two boxes can share several cells. Deduplicate by keeping the cell with the top-left corner of their intersection.
    is_reference_cell = (col("a.starts_x") | col("b.starts_x")) & (
        col("a.starts_y") | col("b.starts_y")
    )
    return (
        cells.alias("a")
        .join(
            cells.alias("b").hint("merge"),
            ["image_id", "size_class", "cell_x", "cell_y"],
        )
        .filter(col("a.is_own_class") | col("b.is_own_class"))
        .filter((col("a.position") < col("b.position")) & is_reference_cell)
        .select(
            "image_id",
            col("a.position").alias("position_a"),
            col("b.position").alias("position_b"),
            col("a.category_id").alias("category_a"),
            col("b.category_id").alias("category_b"),
            intersection_over_union(a, b).alias("iou"),
        )
        .filter(col("iou") >= min_iou)
    )


def diff_latest_versions(pages: DataFrame) -> DataFrame:
    """Count the regions kept, added and removed by the latest version of each page that has multiple versions.

    A region is identified by its box and category, so moving or relabelling one counts as a removal and an addition.
    """
    hashes = transform(
        annotation_fields(["bbox", "category_id"]),
        lambda region: xxhash64(region.cast("string")),
    )
    regions = coalesce(hashes, array().cast("array<long>"))
    versions = pages.select(
        col("id").alias("image_id"), "annotated_at", regions.alias("regions")
    ).distinct()
    newest_first = [desc("annotated_at")]
    previous = lead("regions").over(
        Window.partitionBy("image_id").orderBy(*newest_first)
    )
    return (
        top_k_per_group(versions, ["image_id"], newest_first, 2)
        .withColumn("previous", previous)
        .filter(col("previous").isNotNull())
        .select(
            "image_id",
            col("annotated_at").alias("corrected_at"),
            size(array_intersect("regions", "previous")).alias("n_kept"),
            size(array_except("regions", "previous")).alias("n_added"),
            size(array_except("previous", "regions")).alias("n_removed"),
        )
    )


def _assign_size_classes(regions: DataFrame, min_iou: float) -> DataFrame:
    """Explode each region to one row per size class where it could match an equal or larger box (usually just one).

    Each class gets its own grid, so that an oversized box cannot make the cells too coarse for the rest.
    """
    log_size = log(_SIZE_CLASS_BASE, greatest("width", "height"))
    # A matching box's longest side is at most 1 / min_iou times as long. The epsilon allows for rounding error.
    max_log_ratio = -math.log(min(min_iou, 1), _SIZE_CLASS_BASE) + 0.001
    classes = posexplode(
        sequence(floor(log_size), floor(log_size + max_log_ratio))
    ).alias("step", "size_class")
    return (
        regions.select("*", classes)
        .withColumn("is_own_class", col("step") == 0)
        .drop("step")
    )


def _explode_grid_cells(regions: DataFrame) -> DataFrame:
    """Explode each region to one row per grid cell that it intersects.

    Cell dimensions are twice the root mean square of the box widths and heights per page and size class, which bounds
    the output at a few rows per region for any size distribution.
    """
    box = Box(*map(col, Box._fields))
    min_side, max_side = map(lit, _CELL_SIDE_RANGE)

    def compute_cell_side(extent: Column) -> Column:
        rms = sqrt(
            avg(extent * extent).over(Window.partitionBy("image_id", "size_class"))
        )
        return least(greatest(rms * 2, min_side), max_side)

    cells = regions.withColumns(
        {
            "side_x": compute_cell_side(box.width),
            "side_y": compute_cell_side(box.height),
        }
    )
    for axis, start, end in (("x", box.x, box.right), ("y", box.y, box.bottom)):
        first, last = (
            floor(least(edge, max_side) / col(f"side_{axis}")) for edge in (start, end)
        )
        cells = cells.select(
            "*", posexplode(sequence(first, last)).alias("step", f"cell_{axis}")
        )
        cells = cells.withColumn(f"starts_{axis}", col("step") == 0).drop(
            "step", f"side_{axis}"
        )
    return cells

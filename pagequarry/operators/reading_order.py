"""Compute the reading order of regions on one- and two-column pages."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count_if, row_number, when

from pagequarry.functions.geometry import Box, is_valid_box
from pagequarry.operators.regions import get_current_regions

# The width of a US Letter page, in points.
SHEET_WIDTH = 612.0


def order_regions(pages: DataFrame, sheet_width: float = SHEET_WIDTH) -> DataFrame:
    """Assign a `lane` and a 1-based `reading_order` to every current region with a valid box.

    The lane is the 'left' or 'right' half of the page, or 'across' for a region that spans the midline. Spanning
    regions split the page into horizontal bands. Within a band, the spanning region comes first, then the left lane
    and then the right lane, each from top to bottom.
    """
    box = Box.of(col("bbox"))
    midline = sheet_width / 2
    # The alphabetical order of the lane names matches their reading order.
    lane = (
        when(box.right <= midline, "left")
        .when(box.x >= midline, "right")
        .otherwise("across")
    )
    regions = get_current_regions(pages, ["bbox", "category_id"]).filter(
        is_valid_box(col("bbox"))
    )
    # A page's regions were exploded from a single row and are still co-located, so these windows need no shuffle.
    window = Window.partitionBy("image_id")
    return (
        regions.withColumn("lane", lane)
        .withColumn(
            "band", count_if(col("lane") == "across").over(window.orderBy(box.y))
        )
        .withColumn(
            "reading_order",
            row_number().over(window.orderBy("band", "lane", box.y, box.x, "position")),
        )
        .select("image_id", "position", "category_id", "lane", "reading_order")
    )

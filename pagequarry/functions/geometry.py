"""Column expressions for bounding boxes and page image dimensions."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    floor,
    get,
    greatest,
    least,
    lit,
    nanvl,
    try_divide,
    when,
)

from pagequarry.functions.vectors import is_valid_vector

# OCR runs only on scans with both sides at least MIN_SIDE pixels. Scans are downscaled to at most MAX_SIDE.
MIN_SIDE = 300
MAX_SIDE = 1000
# Side length, in page coordinate units, of one pixel in an annotated page's image.
PIXEL_SIZE = 6.0


class Box(NamedTuple):
    """A bounding box in page coordinates, with the origin at the top left."""

    x: Column
    y: Column
    width: Column
    height: Column

    @classmethod
    def of(cls, bbox: Column) -> "Box":
        """Unpack an [x, y, width, height] array. Missing elements become null."""
        return cls(*(get(bbox, index) for index in range(4)))

    @property
    def right(self) -> Column:
        return self.x + self.width

    @property
    def bottom(self) -> Column:
        return self.y + self.height

    @property
    def area(self) -> Column:
        return self.width * self.height


def is_valid_box(bbox: Column) -> Column:
    """Check that the array holds four finite numbers with a positive width and height. Never returns null."""
    box = Box.of(bbox)
    return is_valid_vector(bbox, 4) & (box.width > 0) & (box.height > 0)


def intersection_over_union(a: Box, b: Box) -> Column:
    """Compute the intersection over union (IoU) of two valid boxes. Identical boxes score exactly 1."""
    width = greatest(least(a.right, b.right) - greatest(a.x, b.x), lit(0.0))
    height = greatest(least(a.bottom, b.bottom) - greatest(a.y, b.y), lit(0.0))
    overlap = width * height
    are_equal = (
        (a.x == b.x) & (a.y == b.y) & (a.width == b.width) & (a.height == b.height)
    )
    return when(are_equal, 1.0).otherwise(
        nanvl(try_divide(overlap, a.area + b.area - overlap), lit(0.0))
    )


def passes_size_gate(width: Column, height: Column, min_side: int = MIN_SIDE) -> Column:
    """Check whether an image is large enough for OCR. Returns false if either dimension is null."""
    return coalesce((width >= min_side) & (height >= min_side), lit(False))


def fit_dimensions(
    width: Column, height: Column, max_side: int = MAX_SIDE
) -> tuple[Column, Column]:
    """Return the integer width and height after downscaling an image to fit `max_side`. Never upscales."""
    scale = least(try_divide(lit(float(max_side)), greatest(width, height)), lit(1.0))
    return floor(width * scale).cast("int"), floor(height * scale).cast("int")

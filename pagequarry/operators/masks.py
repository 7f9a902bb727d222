"""Rasterize each page's region polygons into a category mask for training segmentation models."""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce

from pagequarry.arrays import list_lengths, list_parent_indices, to_list_array
from pagequarry.errors import InputError
from pagequarry.functions.geometry import PIXEL_SIZE
from pagequarry.operators.balance import repartition_for_compute
from pagequarry.operators.regions import (
    CATEGORIES,
    annotation_fields,
    get_current_versions,
    is_known_category,
)
from pagequarry.session import ship_library

# Pixel labels are category IDs, with 0 for the background.
LABELS = {0: "background", **CATEGORIES}

_PIXELS_PER_BATCH = 2**22


@dataclass(frozen=True)
class Raster:
    """The pixel grid of a mask, anchored at the page origin. Each pixel is `pixel_size` page units square."""

    width: int = 102
    height: int = 132
    pixel_size: float = PIXEL_SIZE

    def paint(self, regions: pa.StructArray) -> np.ndarray:
        """Label each pixel with the highest category ID among the polygons containing its centre (even-odd rule)."""
        polygons = regions.field("segmentation")
        categories = regions.field("category_id").to_numpy()[
            list_parent_indices(polygons)
        ]
        polygon_idx, row, col = self._crossings(*_extract_edges(polygons.flatten()))
        # Along a scanline, a polygon's crossings alternate between starting and ending a span.
        order = np.lexsort((col, row, polygon_idx))
        span_starts, span_ends = order[::2], order[1::2]
        mask = np.zeros((self.height, self.width), np.uint8)
        size = self.height * (self.width + 1)
        flat_idx = row * (self.width + 1) + col
        for category in np.unique(categories[polygon_idx]):
            in_category = categories[polygon_idx[span_starts]] == category
            opened, closed = (
                np.bincount(flat_idx[i[in_category]], minlength=size)
                for i in (span_starts, span_ends)
            )
            mask[(opened - closed).cumsum().reshape(self.height, -1)[:, :-1] > 0] = (
                category
            )
        return mask

    @np.errstate(over="ignore", invalid="ignore")
    def _crossings(
        self, polygon_idx: np.ndarray, edges: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the polygon index, row and number of pixel centres to the left of each edge-scanline crossing."""
        x_centres, y_centres = (
            (np.arange(size) + 0.5) * self.pixel_size
            for size in (self.width, self.height)
        )
        start_row, stop_row = np.searchsorted(
            y_centres, np.sort(edges[:, 1::2], axis=1)
        ).T
        edge_idx = np.repeat(np.arange(len(edges)), stop_row - start_row)
        row = (
            np.arange(len(edge_idx))
            - np.searchsorted(edge_idx, edge_idx)
            + start_row[edge_idx]
        )
        x1, y1, x2, y2 = edges[edge_idx].T
        x = _interpolate_x(y_centres[row], x1, y1, x2, y2)
        for i in np.flatnonzero(~np.isfinite(x + (y2 - y1))):
            x[i] = _interpolate_x(
                *map(Fraction, (y_centres[row[i]], *edges[edge_idx[i]]))
            )
        return polygon_idx[edge_idx], row, np.searchsorted(x_centres, x)


def rasterize_masks(
    pages: DataFrame, raster: Raster = Raster(), tasks: int | None = None
) -> DataFrame:
    """Return image_id, `mask` (row-major, one byte per pixel) and pixel_counts by label for each current page.

    Regions with an unknown category are ignored, as are polygons that are not three or more pairs of finite numbers.
    """
    if min(raster.width, raster.height) < 1 or not raster.pixel_size > 0:
        raise InputError("a mask must have pixels, and their size must be above 0")
    ship_library(pages.sparkSession)
    regions = annotation_fields(["category_id", "segmentation"])
    categorized = coalesce(
        F.filter(regions, lambda region: is_known_category(region.category_id)), array()
    )
    current_pages = get_current_versions(pages, categorized.alias("regions")).drop(
        "annotated_at"
    )
    pages_per_batch = max(1, _PIXELS_PER_BATCH // (raster.width * raster.height))

    def rasterize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in (
            part
            for batch in batches
            for part in pa.table(batch).to_batches(pages_per_batch)
        ):
            masks = [
                raster.paint(page_regions.values).ravel()
                for page_regions in chunk["regions"]
            ]
            counts = to_list_array(
                np.array(
                    [np.bincount(mask, minlength=len(LABELS)) for mask in masks],
                    np.int32,
                )
            )
            mask_columns = {
                "mask": [mask.tobytes() for mask in masks],
                "pixel_counts": counts,
            }
            yield pa.record_batch({"image_id": chunk["image_id"], **mask_columns})

    schema = f"image_id {dict(current_pages.dtypes)['image_id']}, mask binary, pixel_counts array<int>"
    return repartition_for_compute(current_pages, tasks).mapInArrow(
        rasterize_batches, schema
    )


def _extract_edges(polygons: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the polygon index and (x1, y1, x2, y2) coordinates of every edge of the valid polygons."""
    lengths = list_lengths(polygons)
    parent_idx = list_parent_indices(polygons)
    coords = polygons.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    is_valid = (lengths >= 6) & (lengths % 2 == 0)
    is_valid[parent_idx[~np.isfinite(coords)]] = False
    vertices = coords[is_valid[parent_idx]].reshape(-1, 2)
    polygon_idx = parent_idx[is_valid[parent_idx]][::2]
    first_idx = np.searchsorted(polygon_idx, polygon_idx)
    next_idx = first_idx + (np.arange(len(polygon_idx)) - first_idx + 1) % (
        lengths[polygon_idx] // 2
    )
    return polygon_idx, np.hstack([vertices, vertices[next_idx]])


def _interpolate_x(y, x1, y1, x2, y2):
    return x1 + (y - y1) * (x2 - x1) / (y2 - y1)

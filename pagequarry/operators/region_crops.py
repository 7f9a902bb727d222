"""Crop annotated regions from their page images and compute an embedding for each crop."""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, size
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, FloatType, StructType

from pagequarry.arrays import list_lengths, to_matrix
from pagequarry.errors import InputError
from pagequarry.functions.geometry import PIXEL_SIZE
from pagequarry.models.interfaces import ImageDecoder, open_picture
from pagequarry.models.pixels import Picture, crop, held
from pagequarry.operators.balance import (
    lookup,
    repartition_for_compute,
    materialize_if_large,
    suggest_num_tasks,
)
from pagequarry.operators.image_embedding import ImageEmbedder
from pagequarry.operators.regions import pictured_pages
from pagequarry.session import ship_library
from pagequarry.sources.images import ImageFolder, ImageSource

# Maximum number of embeddings per output batch, regardless of how many regions an input batch has.
_ROWS_PER_BATCH = 2048
# Number of pages whose boxes are converted to pixel coordinates at once.
_PAGES_PER_BATCH = 64


def embed_crops(
    pages: DataFrame,
    files: ImageSource,
    embedder: ImageEmbedder,
    pixel_size: float = PIXEL_SIZE,
    tasks: int | None = None,
) -> DataFrame:
    """Return image_id, position, category_id, crop_width, crop_height and region_embedding for each current region.

    A crop covers every pixel (`pixel_size` page units square) that the region's box intersects. Regions with an invalid
    box, an unreadable image or an empty crop are dropped. Images are joined per page rather than per region, and pages
    that share a file are spread across many tasks.
    """
    if not pixel_size > 0:
        raise InputError("the pixel size must be above 0")
    ship_library(pages.sparkSession)
    annotated = materialize_if_large(
        pictured_pages(pages, "category_id").where(size("regions") > 0),
        "pictured-pages",
    )
    schema = (
        StructType()
        .add("image_id", annotated.schema["image_id"].dataType)
        .add("position", "integer")
        .add(
            "category_id",
            annotated.schema["regions"].dataType.elementType["category_id"].dataType,
        )
        .add("crop_width", "integer")
        .add("crop_height", "integer")
        .add("region_embedding", ArrayType(FloatType()))
    )
    row_type = pa.struct(to_arrow_schema(schema))

    def embed_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            chunk
            for batch in batches
            for chunk in pa.table(batch).to_batches(_PAGES_PER_BATCH)
        )
        crops = (
            item
            for chunk in chunks
            for item in _iter_crops(chunk, embedder.decode, pixel_size)
        )
        rows = (
            (*metadata, vector)
            for metadata, vector in embedder.vectors(crops)
            if vector is not None
        )
        while batch_rows := list(islice(rows, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_struct_array(pa.array(batch_rows, row_type))

    if isinstance(files, ImageFolder):
        return files.fetch(annotated, tasks).mapInArrow(embed_batches, schema)
    images = files.select(col("path").alias("image_path"), "content")
    pages_with_images = lookup(annotated, images, ["image_path"], "inner").drop(
        "image_path"
    )
    return repartition_for_compute(
        pages_with_images, tasks or suggest_num_tasks(files)
    ).mapInArrow(embed_batches, schema)


def _iter_crops(
    pages: pa.RecordBatch, decode: ImageDecoder, pixel_size: float
) -> Iterator[tuple[tuple, Picture]]:
    get_field = pages["regions"].flatten().field
    counts = list_lengths(pages["regions"])
    bounds = _to_pixel_bounds(to_matrix(get_field("bbox")), pixel_size)
    regions = zip(
        get_field("position").to_pylist(),
        get_field("category_id").to_pylist(),
        bounds.tolist(),
    )
    for image_id, count, content in zip(
        pages["image_id"].to_pylist(), counts, pages["content"]
    ):
        page_regions = list(islice(regions, count))
        if (picture := open_picture(content.as_py(), decode)) is None:
            continue
        picture = held(picture)
        for position, category_id, (left, top, right, bottom) in page_regions:
            right = min(right, picture.width)
            bottom = min(bottom, picture.height)
            if left < right and top < bottom:
                metadata = image_id, position, category_id, right - left, bottom - top
                yield metadata, crop(picture, left, top, right, bottom)


@np.errstate(over="ignore")
def _to_pixel_bounds(boxes: np.ndarray, pixel_size: float) -> np.ndarray:
    """Convert boxes to (left, top, right, bottom) pixel bounds, clipped at zero but not to the image size."""
    corners, sizes = boxes[:, :2], boxes[:, 2:]
    bounds = np.hstack(
        [np.floor(corners / pixel_size), np.ceil((corners + sizes) / pixel_size)]
    )
    return bounds.clip(0, 2**62).astype(np.int64)

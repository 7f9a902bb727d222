"""Image validation before inference: classify images as usable, damaged or needing a different decoder."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    length,
    lit,
    startswith,
    unhex,
    when,
)

from pagequarry.models import png
from pagequarry.operators.balance import repartition_for_compute
from pagequarry.session import ship_library

# The magic bytes of each format, in hexadecimal.
SIGNATURES = {
    "89504E470D0A1A0A": "png",
    "FFD8FF": "jpeg",
    "47494638": "gif",
    "49492A00": "tiff",
    "4D4D002A": "tiff",
}
DAMAGED_STATUSES = ("truncated", "corrupt")


def image_format(content: Column) -> Column:
    """Detect the image format from its magic bytes, returning null if none match."""
    format_matches = (
        when(startswith(content, unhex(lit(signature))), name)
        for signature, name in SIGNATURES.items()
    )
    return coalesce(*format_matches)


def audit_images(images: DataFrame, tasks: int | None = None) -> DataFrame:
    """Add n_bytes, format and status columns to rows with image bytes in `content`.

    The status is 'empty' if there are no bytes, 'unrecognised' if no format is detected, 'unsupported' if the built-in
    decoder cannot handle the format or PNG variant, 'truncated' if the file ends early, 'corrupt' if its checksums,
    header or pixel data are invalid, and otherwise 'ok'.
    """
    ship_library(images.sparkSession)

    @arrow_udf("string")
    def png_status(contents: pa.Array) -> pa.Array:
        return pa.array(
            [
                content.as_py() and _get_image_status(content.as_py())
                for content in contents
            ],
            pa.string(),
        )

    content = col("content")
    file_format = col("format")
    n_bytes = coalesce(length(content), lit(0)).cast("long")
    with_format = repartition_for_compute(images, tasks).withColumns(
        {"n_bytes": n_bytes, "format": image_format(content)}
    )
    fallback_status = (
        when(n_bytes == 0, "empty")
        .when(file_format.isNull(), "unrecognised")
        .otherwise("unsupported")
    )
    return with_format.withColumn(
        "status",
        coalesce(png_status(when(file_format == "png", content)), fallback_status),
    )


def _get_image_status(content: bytes) -> str:
    try:
        png.decode(content)
    except png.ImageDecodeError as error:
        return error.cause
    return "ok"

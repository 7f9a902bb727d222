"""Join annotated pages to their image files and compute image embeddings."""

import logging
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import islice
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, length, sha2, when

from pagequarry.models import png
from pagequarry.models.builtin import GridEncoder
from pagequarry.models.interfaces import (
    ENVIRONMENT_ERRORS,
    ImageDecoder,
    ImageEncoder,
    model_input,
    cache_per_worker,
    open_picture,
)
from pagequarry.models.pixels import Picture
from pagequarry.operators.balance import (
    NO_REPARTITION,
    lookup,
    repartition_for_compute,
    suggest_num_tasks,
)
from pagequarry.session import ship_library
from pagequarry.sources.images import ImageFolder, ImageSource
from pagequarry.sources.scratch import materialize
from pagequarry.sources.sizes import (
    saturates_cluster,
    fits_broadcast,
    is_cheap_to_recompute,
)

logger = logging.getLogger(__name__)

Label = TypeVar("Label")

# Up to this fraction, encoding unused files is cheaper than shuffling all files to filter them out.
MAX_WASTED_SHARE = 0.05


@dataclass
class ImageEmbedder:
    """Embeds images with a configurable encoder loader, decoder, batch size and maximum input size."""

    load_encoder: Callable[[], ImageEncoder] = GridEncoder
    decode: ImageDecoder = png.decode
    batch_size: int = 16
    max_side: int = 2048

    def __post_init__(self):
        self.load_encoder = cache_per_worker(self.load_encoder)

    def embed(self, images: DataFrame, tasks: int | None = None) -> DataFrame:
        """Replace `content` with `embedding`, dropping images that cannot be decoded or encoded."""
        ship_library(images.sparkSession)

        @arrow_udf("array<float>")
        def encode(contents: pa.Array) -> pa.Array:
            pictures = enumerate(
                open_picture(content.as_py(), self.decode) for content in contents
            )
            return pa.array(
                [vector for _, vector in self.vectors(pictures)], pa.list_(pa.float32())
            )

        # Marked nondeterministic so that the filter below cannot make Spark run the encoder twice.
        embedded = repartition_for_compute(images, tasks).withColumn(
            "embedding", encode.asNondeterministic()("content")
        )
        return embedded.drop("content").filter(col("embedding").isNotNull())

    def vectors(
        self, pictures: Iterable[tuple[Label, Picture | None]]
    ) -> Iterator[tuple[Label, np.ndarray | None]]:
        """Yield (label, embedding or None) per picture. Runs in a task and keeps one input batch in memory."""
        encoder = self.load_encoder()
        inputs = (
            (label, picture and model_input(encoder, picture, self.max_side))
            for label, picture in pictures
        )
        while batch := list(islice(inputs, self.batch_size)):
            encoded = iter(
                _encode_with_fallback(
                    encoder, [image for _, image in batch if image is not None]
                )
            )
            yield from (
                (label, None if image is None else next(encoded))
                for label, image in batch
            )


def embed_region_pages(
    regions: DataFrame,
    files: ImageSource,
    embedder: ImageEmbedder,
    tasks: int | None = None,
) -> DataFrame:
    """Return the full-page embedding for each distinct (page, category, image path) in `regions`.

    Each file is encoded once, regardless of how many pages and categories reference it.
    """
    image_refs = regions.select("image_id", "category_id", "image_path").filter(
        col("image_path") != ""
    )
    images = load_images_by_path(
        files, image_refs.select("image_path").distinct(), tasks
    )
    embeddings = materialize(embedder.embed(images, NO_REPARTITION), "image-vectors")
    return lookup(
        image_refs.distinct(),
        embeddings,
        ["image_path"],
        "inner",
        counted_in=image_refs,
    ).select(
        col("image_id").cast("string"),
        "category_id",
        "image_path",
        col("embedding").alias("image_embedding"),
    )


def resolve_image_paths(pages: DataFrame, files: ImageSource) -> DataFrame:
    """Return each page's image status ('found', 'missing' or 'no_path'), with the size and SHA-256 if found."""
    paths = pages.select(
        col("id").alias("image_id"), col("image.path").alias("image_path")
    )
    metadata_cols = length("content").cast("long").alias("n_bytes"), sha2(
        "content", 256
    ).alias("sha256")
    if isinstance(files, ImageFolder):
        fetched = files.fetch(paths.select("image_path").distinct())
        digests = materialize(
            fetched.select("image_path", *metadata_cols), "image-digests"
        )
    else:
        digests = files.filter(col("path") != "").select(
            col("path").alias("image_path"), *metadata_cols
        )
    status = (
        when(col("image_path").isNull() | (col("image_path") == ""), "no_path")
        .when(col("sha256").isNull(), "missing")
        .otherwise("found")
    )
    resolved = lookup(paths.distinct(), digests, ["image_path"], counted_in=paths)
    return resolved.select(
        "image_id", "image_path", status.alias("status"), "n_bytes", "sha256"
    )


def load_images_by_path(
    files: ImageSource, paths: DataFrame, tasks: int | None = None
) -> DataFrame:
    """Load image_path and content for the given distinct paths, partitioned for inference. May include extra files."""
    if isinstance(files, ImageFolder):
        return files.fetch(paths, tasks)
    images = prefilter_images(
        files.select(col("path").alias("image_path"), "content"), paths
    )
    return repartition_for_compute(
        images, tasks or suggest_num_tasks(files) or NO_REPARTITION
    )


def prefilter_images(images: DataFrame, paths: DataFrame) -> DataFrame:
    """Filter images to the given paths, keeping a few unused ones if that avoids shuffling a large dataset."""
    if is_cheap_to_recompute(paths) or not saturates_cluster(images):
        return images.join(paths, "image_path", "left_semi")
    unused_paths = materialize(
        images.select("image_path").join(paths, "image_path", "left_anti"),
        "unused-images",
    )
    if (
        fits_broadcast(unused_paths)
        or unused_paths.count() > MAX_WASTED_SHARE * images.count()
    ):
        return images.join(unused_paths, "image_path", "left_anti")
    return images


def _encode_with_fallback(
    encoder: ImageEncoder, images: Sequence[np.ndarray]
) -> list[np.ndarray | None]:
    """Encode a batch. On failure, retry each image individually so that only the failing ones return None."""
    try:
        return (
            list(np.asarray(encoder.encode_images(images), np.float32))
            if images
            else []
        )
    except ENVIRONMENT_ERRORS:
        raise
    except Exception:
        if len(images) > 1:
            return [
                vector
                for image in images
                for vector in _encode_with_fallback(encoder, [image])
            ]
        logger.warning("the encoder failed on an image", exc_info=True)
        return [None]

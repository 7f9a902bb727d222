"""Region detection in page images, and evaluation of the detections against annotations."""

import logging
from collections import deque
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, size, try_divide

from pagequarry.arrays import list_lengths, to_list_array, to_matrix
from pagequarry.errors import InputError
from pagequarry.functions.geometry import PIXEL_SIZE
from pagequarry.models import png
from pagequarry.models.interfaces import (
    ENVIRONMENT_ERRORS,
    Detector,
    ImageDecoder,
    model_input,
    cache_per_worker,
    open_picture,
)
from pagequarry.models.patches import PatchDetector
from pagequarry.models.pixels import Picture
from pagequarry.operators.balance import NO_REPARTITION, lookup, repartition_for_compute
from pagequarry.operators.image_embedding import load_images_by_path
from pagequarry.operators.regions import pictured_pages
from pagequarry.session import ship_library
from pagequarry.sources.images import ImageSource
from pagequarry.sources.scratch import materialize

logger = logging.getLogger(__name__)

MIN_IOU = 0.5
# On pages with many boxes, IoU is computed in chunks of about this many pairs.
_PAIRS_PER_CHUNK = 2**20
_SCORE_TYPE = pa.struct({"n_matched": pa.int32(), "iou_sum": pa.float64()})


@dataclass
class RegionDetector:
    """Runs a detection model, configured by its loader, an image decoder and a maximum input size."""

    load_detector: Callable[[], Detector] = PatchDetector
    decode: ImageDecoder = png.decode
    max_side: int = 2048

    def __post_init__(self):
        self.load_detector = cache_per_worker(self.load_detector)

    def detect(
        self,
        images: DataFrame,
        pixel_size: float = PIXEL_SIZE,
        tasks: int | None = None,
    ) -> DataFrame:
        """Replace `content` with the `detected` boxes, in sheet units. Images that cannot be decoded are dropped.

        If the detector raises on an image, that image gets no boxes, so the failure counts against recall.
        """
        if not pixel_size > 0:
            raise InputError("the pixel size must be above 0")
        ship_library(images.sparkSession)

        @arrow_udf("array<array<double>>")
        def detect_boxes(contents: pa.Array) -> pa.Array:
            detector = self.load_detector()
            pictures = (
                open_picture(content.as_py(), self.decode) for content in contents
            )
            detections = [
                picture and self._boxes(picture, detector) * pixel_size
                for picture in pictures
            ]
            offsets = np.cumsum(
                [0, *(0 if boxes is None else len(boxes) for boxes in detections)],
                dtype=np.int32,
            )
            values = np.vstack(
                [
                    np.empty((0, 4)),
                    *(boxes for boxes in detections if boxes is not None),
                ]
            )
            return pa.ListArray.from_arrays(
                offsets,
                to_list_array(values),
                mask=pa.array([boxes is None for boxes in detections]),
            )

        # Mark the UDF nondeterministic so that the filter below cannot make Spark run the detector twice.
        detections_df = repartition_for_compute(images, tasks).withColumn(
            "detected", detect_boxes.asNondeterministic()("content")
        )
        return detections_df.drop("content").filter(F.col("detected").isNotNull())

    def _boxes(self, picture: Picture, detector: Detector) -> np.ndarray:
        """Return the detected boxes in original pixel coordinates, even if the model input was downscaled."""
        input_image = model_input(detector, picture, self.max_side)
        try:
            boxes = detector.find_boxes(input_image)
        except ENVIRONMENT_ERRORS:
            raise
        except Exception:
            logger.warning("the detector failed on an image", exc_info=True)
            boxes = []
        resized = Picture.of(input_image)
        return np.reshape(boxes, (-1, 4)) * (
            [picture.width / resized.width, picture.height / resized.height] * 2
        )


def detect_on_pages(
    pages: DataFrame,
    files: ImageSource,
    detector: RegionDetector,
    pixel_size: float = PIXEL_SIZE,
    tasks: int | None = None,
) -> DataFrame:
    """Return image_id, the valid `annotated` boxes and the `detected` boxes of each current page with a readable image.

    The detector runs once per file, however many pages reference it, and its output is materialized.
    """
    annotations = pictured_pages(pages).select(
        "image_id", "image_path", F.col("regions.bbox").alias("annotated")
    )
    annotations = materialize(annotations, "pictured-pages")
    images = load_images_by_path(
        files, annotations.select("image_path").distinct(), tasks
    )
    detections = materialize(
        detector.detect(images, pixel_size, NO_REPARTITION), "detected-boxes"
    )
    return lookup(annotations, detections, ["image_path"], "inner").drop("image_path")


def score_detections(pages: DataFrame, min_iou: float = MIN_IOU) -> DataFrame:
    """Compute box counts, precision, recall and the annotations' mean best IoU for each page of `detect_on_pages`.

    n_matched is the size of a maximum one-to-one matching of boxes with an IoU of at least `min_iou`, so it does not
    depend on box order. Ratios with a zero denominator are null.
    """
    ship_library(pages.sparkSession)

    @arrow_udf("struct<n_matched: int, iou_sum: double>")
    def score_boxes(annotated: pa.Array, detected: pa.Array) -> pa.Array:
        return pa.array(
            [
                _match_boxes(*page, min_iou)
                for page in zip(
                    _split_boxes_by_page(annotated), _split_boxes_by_page(detected)
                )
            ],
            _SCORE_TYPE,
        )

    count_cols = [
        size("detected").alias("n_detected"),
        size("annotated").alias("n_annotated"),
    ]
    scored = repartition_for_compute(pages).select(
        "image_id", *count_cols, score_boxes("annotated", "detected").alias("score")
    )
    return scored.select(
        "image_id",
        "n_detected",
        "n_annotated",
        "score.n_matched",
        try_divide("score.n_matched", "n_detected").alias("precision"),
        try_divide("score.n_matched", "n_annotated").alias("recall"),
        try_divide("score.iou_sum", "n_annotated").alias("mean_best_iou"),
    )


def max_bipartite_matching(adjacency: Sequence[Sequence[int]]) -> int:
    """Return the size of a maximum matching, using augmenting paths. `adjacency` lists each row's candidate columns."""
    col_to_row, row_to_col = {}, {}
    for start_row in range(len(adjacency)):
        predecessors = {}
        queue = deque([start_row])
        free_col = None
        while queue and free_col is None:
            row = queue.popleft()
            for col in adjacency[row]:
                if col not in predecessors:
                    predecessors[col] = row
                    if col not in col_to_row:
                        free_col = col
                        break
                    queue.append(col_to_row[col])
        while free_col is not None:
            row = col_to_row[free_col] = predecessors[free_col]
            row_to_col[row], free_col = free_col, row_to_col.get(row)
    return len(row_to_col)


def _split_boxes_by_page(box_lists: pa.Array) -> Iterator[np.ndarray]:
    boxes = to_matrix(pc.list_flatten(box_lists)).reshape(-1, 4)
    lengths = list_lengths(box_lists)
    return (boxes[end - length : end] for end, length in zip(lengths.cumsum(), lengths))


def _match_boxes(
    annotated: np.ndarray, detected: np.ndarray, min_iou: float
) -> tuple[int, float]:
    iou_sum = 0.0
    adjacency = []
    chunk_size = max(1, _PAIRS_PER_CHUNK // max(1, len(detected)))
    for start in range(0, len(annotated), chunk_size):
        ious = _pairwise_iou(
            annotated[start : start + chunk_size, None], detected[None]
        )
        iou_sum += ious.max(axis=1, initial=0).sum()
        adjacency += [np.flatnonzero(row).tolist() for row in ious >= min_iou]
    return max_bipartite_matching(adjacency), iou_sum


@np.errstate(all="ignore")
def _pairwise_iou(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Compute a vectorized `intersection_over_union` for arrays of boxes."""
    overlap_sides = np.minimum(
        a[..., :2] + a[..., 2:], b[..., :2] + b[..., 2:]
    ) - np.maximum(a[..., :2], b[..., :2])
    intersection = overlap_sides.clip(min=0).prod(axis=-1)
    union = a[..., 2] * a[..., 3] + b[..., 2] * b[..., 3] - intersection
    return np.where(
        (a == b).all(axis=-1), 1.0, np.where(union > 0, intersection / union, 0.0)
    )

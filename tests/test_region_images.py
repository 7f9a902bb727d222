"""Tests for region cropping, region detection and cataloguing scans in mixed formats."""

import math
from datetime import datetime
from functools import partial
from itertools import permutations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import array_shapes, arrays

from pagequarry.models import builtin
from pagequarry.models.patches import PatchDetector
from pagequarry.models.pixels import Picture, crop
from pagequarry.operators.detection import (
    RegionDetector,
    detect_on_pages,
    max_bipartite_matching,
    score_detections,
)
from pagequarry.operators.image_embedding import ImageEmbedder
from pagequarry.operators.ocr import OcrEngine
from pagequarry.operators.region_crops import embed_crops
from pagequarry.operators.scan_catalogue import describe_scans
from pagequarry.plans.layout import detect_regions
from pagequarry.queries import layout
from tests.support.checks import assert_same_rows, collect_rows, run_sql
from tests.support.models import CallLog, ImageSizes, SizeReader, blank_page, fail_with
from tests.support.pictures import decode_png, encode_png

PAGES_SCHEMA = (
    "id long, annotated_at timestamp, image struct<path string>,"
    "annotations array<struct<bbox array<double>, category_id int>>"
)
CURRENT_PAGES_WITH_FILES_SQL = """
SELECT id, annotations, content
FROM (FROM layout_pages QUALIFY row_number() OVER (PARTITION BY id ORDER BY annotated_at DESC) = 1)
JOIN image_files ON image.path = path
"""


def load_readable_pages(folder):
    for page in run_sql(folder, CURRENT_PAGES_WITH_FILES_SQL).to_pylist():
        if (pixels := decode_png(page["content"], channels=True)) is not None:
            regions = enumerate(page["annotations"] or [], start=1)
            yield page["id"], pixels, [
                (pos, region)
                for pos, region in regions
                if region and is_valid(region["bbox"] or [])
            ]


def is_valid(box):
    return (
        len(box) == 4
        and None not in box
        and np.isfinite(box).all()
        and min(box[2:]) > 0
    )


def flood_fill(pixels):
    colours = {
        (x, y): tuple(colour)
        for y, row in enumerate(pixels.tolist())
        for x, colour in enumerate(row)
    }
    foreground = {
        coord: colour for coord, colour in colours.items() if colour != colours[0, 0]
    }
    boxes = []
    while foreground:
        seed, colour = foreground.popitem()
        component = [seed]
        for x, y in component:
            for neighbour in ((x - 1, y), (x + 1, y), (x, y - 1), (x, y + 1)):
                if foreground.get(neighbour) == colour:
                    del foreground[neighbour]
                    component.append(neighbour)
        xs, ys = zip(*component)
        boxes.append([min(xs), min(ys), max(xs) - min(xs) + 1, max(ys) - min(ys) + 1])
    return sorted(boxes)


def iou(a, b):
    width, height = (
        max(
            0, min(a[axis] + a[axis + 2], b[axis] + b[axis + 2]) - max(a[axis], b[axis])
        )
        for axis in (0, 1)
    )
    return width * height / (a[2] * a[3] + b[2] * b[3] - width * height)


def make_banded_picture(pixels, band_height):
    return Picture(
        pixels.shape[1],
        len(pixels),
        lambda: (
            pixels[y : y + band_height] for y in range(0, len(pixels), band_height)
        ),
    )


def test_crops_match_full_image_slices(spark, folder):
    expected = []
    for image_id, pixels, regions in load_readable_pages(folder):
        for position, region in regions:
            x, y, width, height = region["bbox"]
            columns = [
                i
                for i in range(pixels.shape[1])
                if math.floor(x / 6) <= i < (x + width) / 6
            ]
            rows = [
                i
                for i in range(pixels.shape[0])
                if math.floor(y / 6) <= i < (y + height) / 6
            ]
            if rows and columns:
                grey = pixels[np.ix_(rows, columns)].mean(axis=2) / 255
                row_idx, col_idx = np.indices(grey.shape)
                cells = (
                    8 * (8 * row_idx // len(rows)) + 8 * col_idx // len(columns)
                ).ravel()
                means = np.bincount(cells, grey.ravel(), 64) / np.bincount(
                    cells, minlength=64
                ).clip(min=1)
                expected.append(
                    (
                        image_id,
                        position,
                        region["category_id"],
                        len(columns),
                        len(rows),
                        means.tolist(),
                    )
                )
    assert_same_rows(
        collect_rows(layout.region_crop_embedding_job(spark, folder)), expected
    )


def test_custom_encoder_receives_clipped_crops_and_loads_once(
    spark, tmp_path, broadcasting
):
    boxes = [
        [-20.0, 5.0, 33.0, 1e308],
        None,
        [0.0, 0.0, 0.0, 5.0],
        [120.0, 0.0, 9.0, 9.0],
        [6.0, 6.0, 6.0, 6.0],
    ]
    page = ("a.png",), [None, *((box, None) for box in boxes)]
    pages = spark.createDataFrame(
        [(key, datetime(2025, 3, 1), *page) for key in (1, 1, 2)], PAGES_SCHEMA
    )
    files = spark.createDataFrame(
        [("a.png", encode_png(np.zeros((30, 20))))], "path string, content binary"
    )
    call_log = CallLog(tmp_path / "diary")
    crops = embed_crops(
        pages,
        files,
        ImageEmbedder(partial(ImageSizes, call_log), batch_size=3),
        tasks=1,
    )
    expected_regions = [(2, None, 3, 30, [3.0, 30.0]), (6, None, 1, 1, [1.0, 1.0])]
    assert_same_rows(
        collect_rows(crops),
        [(key, *region) for key in (1, 2) for region in expected_regions],
    )
    assert len(call_log.entries("load")) == 1


def test_regions_stay_aligned_when_pages_are_skipped_or_duplicated(spark):
    def make_regions(key):
        return [
            ([0.0, 0.0, 6.0 * (1 + key % 19), 6.0 * pos], None if pos == 2 else key)
            for pos in range(1, 1 + key % 4)
        ]

    paths = ["a.png", "broken.png", "a.png", None, "missing.png"]
    pages = [
        (key, datetime(2025, 3, 1), (paths[key % 5],), make_regions(key) or None)
        for key in range(400)
    ]
    # The corrupt file is synthetic test data.
    files = [("a.png", encode_png(np.zeros((30, 20)))), ("broken.png", b"no image")]
    tables = spark.createDataFrame(2 * pages, PAGES_SCHEMA), spark.createDataFrame(
        files, "path string, content binary"
    )
    crops = embed_crops(*tables, ImageEmbedder(), tasks=1).drop("region_embedding")
    readable_keys = [key for key in range(400) if paths[key % 5] == "a.png"]
    expected = [
        (key, pos, category, 1 + key % 19, pos)
        for key in readable_keys
        for pos, (_, category) in enumerate(make_regions(key), 1)
    ]
    assert_same_rows(collect_rows(crops), expected)


def test_grid_layout_is_cached_only_for_short_sides():
    builtin._cached_cell_layout.cache_clear()
    for shape in 10 * [(5, 40, 3), (40, 5, 3), (5, 4000, 3)]:
        means = builtin.GridEncoder().prepare(Picture.of(np.full(shape, 7, np.uint8)))
        assert sorted(means.ravel()) == 24 * [0] + 40 * [7]
    assert builtin._cached_cell_layout.cache_info().misses == 2


@pytest.mark.parametrize("rows", [1, 3, 4, 20])
def test_crop_can_span_multiple_bands(rows):
    pixels = np.arange(12 * 7 * 3, dtype=np.uint8).reshape(12, 7, 3)
    assert (
        np.concatenate(
            list(crop(make_banded_picture(pixels, rows), 2, 4, 5, 9).bands())
        )
        == pixels[4:9, 2:5]
    ).all()


@settings(deadline=None, max_examples=300)
@given(
    arrays(
        int,
        array_shapes(min_dims=2, max_dims=2, max_side=12),
        elements=st.integers(0, 2),
    ),
    st.integers(1, 5),
)
def test_patch_detector_matches_flood_fill_for_any_band_height(colour_ids, band_height):
    # Three colours of equal brightness.
    pixels = np.eye(3, dtype=np.uint8)[colour_ids]
    assert sorted(
        PatchDetector().find_boxes(make_banded_picture(pixels, band_height)).tolist()
    ) == flood_fill(pixels)


@pytest.mark.parametrize("rows", [1, 7, 80])
def test_patch_detector_matches_flood_fill_on_random_noise(rows):
    pixels = np.eye(3, dtype=np.uint8)[
        np.random.default_rng(rows).choice(3, (80, 90), p=[0.1, 0.6, 0.3])
    ]
    pixels[0, 0] = 1, 0, 0
    assert sorted(
        PatchDetector().find_boxes(make_banded_picture(pixels, rows)).tolist()
    ) == flood_fill(pixels)


@given(st.lists(st.lists(st.integers(0, 4), unique=True), max_size=5))
def test_bipartite_matching_is_maximum(adjacency):
    max_size = max(
        sum(node in row for node, row in zip(assignment, adjacency))
        for assignment in permutations(range(5))
    )
    assert max_bipartite_matching(adjacency) == max_size


def test_detections_and_scores_match_brute_force(spark, folder, tmp_path):
    detections, scores = [], []
    for image_id, pixels, regions in load_readable_pages(folder):
        detected = [[6.0 * value for value in box] for box in flood_fill(pixels)]
        shape = len(regions), len(detected)
        ious = np.reshape(
            [iou(region["bbox"], box) for _, region in regions for box in detected],
            shape,
        )
        # With random weights on the eligible pairs, the matrix rank equals the size of the maximum matching.
        weights = (ious >= 0.5) * np.random.default_rng(0).uniform(1, 2, shape)
        matched = int(np.linalg.matrix_rank(weights)) if weights.size else 0
        ratios = (
            (matched, len(detected)),
            (matched, len(regions)),
            (ious.max(axis=1, initial=0).sum(), len(regions)),
        )
        scores.append(
            (
                image_id,
                len(detected),
                len(regions),
                matched,
                *(float(a / b) if b else None for a, b in ratios),
            )
        )
        detections += [(image_id, box) for box in detected]

    inputs = f"{folder}/layout_pages.parquet", f"{folder}/image_files.parquet"
    metrics = detect_regions(spark, *inputs, str(tmp_path), RegionDetector())
    assert_same_rows(
        collect_rows(spark.read.parquet(str(tmp_path / "detections"))), detections
    )
    assert_same_rows(collect_rows(spark.read.parquet(str(tmp_path / "scores"))), scores)
    assert metrics["precision"] == (
        sum(row[3] for row in scores) / len(detections) if detections else None
    )


class LeftHalfDetector:
    """Stub detector that returns a box over the left half of the image and raises on square images."""

    def find_boxes(self, page):
        if page.shape[0] == page.shape[1]:
            raise RuntimeError("cannot search this page")
        return [[0, 0, page.shape[1] / 2, page.shape[0]]]


def test_custom_detector_boxes_are_rescaled_and_failures_lower_recall(
    spark, broadcasting
):
    regions = [([0.0, 0.0, 40.0, 40.0], 1)] * 2
    paths = ["wide", "square", "broken", "missing", None]
    pages = spark.createDataFrame(
        [(n, datetime(2025, 3, 1), (path,), regions) for n, path in enumerate(paths)],
        PAGES_SCHEMA,
    )
    contents = encode_png(np.zeros((20, 40))), encode_png(np.zeros((5, 5))), b"text"
    files = spark.createDataFrame(
        list(zip(paths, contents)), "path string, content binary"
    )
    scores = score_detections(
        detect_on_pages(
            pages, files, RegionDetector(LeftHalfDetector, max_side=10), pixel_size=2
        )
    )
    assert_same_rows(
        collect_rows(scores),
        [(0, 1, 2, 1, 1.0, 0.5, 1.0), (1, 0, 2, 0, None, 0.0, 0.0)],
    )


def test_image_format_is_detected_from_content(spark):
    # The stub decoder parses the file content as an integer and returns a black page of that width.
    contents = {
        "png": encode_png(np.zeros((400, 310))),
        "other": b"310",
        "small": b"20",
        "broken": b"x",
        "null": None,
    }
    scans = spark.createDataFrame(
        list(contents.items()), "doc_id string, content binary"
    )
    pages = collect_rows(
        describe_scans(
            scans, blank_page, OcrEngine(SizeReader), ImageEmbedder(ImageSizes)
        )
    )
    fields = 310, 400, "shape (400, 310, 3) uint8 writable=True", [310.0, 400.0]
    undecoded = [
        (doc_id, "none", None, None, "", None) for doc_id in ("broken", "null")
    ]
    decoded = [
        ("png", "built_in", *fields),
        ("other", "caller", *fields),
        ("small", "caller", 20, 400, "", [20.0, 400.0]),
    ]
    assert_same_rows(pages, decoded + undecoded)


@pytest.mark.parametrize(
    "error", [ImportError("no codec"), FileNotFoundError("no codec")]
)
def test_describe_scans_propagates_decoder_load_errors(spark, error):
    scans = spark.createDataFrame([("other", b"310")], "doc_id string, content binary")
    with pytest.raises(Exception, match="no codec"):
        describe_scans(
            scans,
            partial(fail_with, error),
            OcrEngine(SizeReader),
            ImageEmbedder(),
            tasks=1,
        ).collect()

"""Tests for image fetching, image auditing, word extraction and mask rasterisation. Corrupt files are synthetic."""

import math
import re
import struct
import zlib
from fractions import Fraction
from functools import partial
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pagequarry.operators.detection import RegionDetector
from pagequarry.operators.image_embedding import ImageEmbedder
from pagequarry.operators.masks import Raster
from pagequarry.operators.ocr import OcrEngine
from pagequarry.plans import layout, ocr
from pagequarry.queries import layout_sql, texts
from pagequarry.queries.layout import image_path_resolution, layout_mask_job
from pagequarry.sources import images
from tests.support import awkward, brute_force, models
from tests.support.checks import (
    assert_matches_sql,
    assert_same_rows,
    collect_rows,
    stored,
)
from tests.support.pictures import (
    PNG_SIGNATURE,
    encode_chunk,
    decode_png,
    encode_png,
    scan,
)

REGION_TYPE = pa.struct(
    {"category_id": pa.int32(), "segmentation": pa.list_(pa.list_(pa.float64()))}
)


def unpack(files, root):
    for path, content in files:
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes(content)
    return str(root)


def test_fetch_reads_only_requested_files_inside_root_directory(
    spark, tmp_path, monkeypatch
):
    monkeypatch.delattr(images, "read_file_tree")
    files = {"img/A b+c%20(1).png": b"1", "img/_hidden.png.gz": b"2", "empty.png": b""}
    root = unpack(
        [*files.items(), ("unnamed.png", b"3"), ("../outside.png", b"4")],
        tmp_path / "images [1] 100%",
    )
    invalid_paths = [
        None,
        "",
        "img",
        "IMG/a.png",
        "empty.png/x",
        "../outside.png",
        f"{tmp_path}/outside.png",
        "./empty.png",
    ]
    paths = spark.createDataFrame(
        [(path,) for path in (*files, *invalid_paths, "a\0b", "x" * 5000)],
        "image_path string",
    )
    assert dict(collect_rows(images.open_images(spark, root).fetch(paths))) == files


def test_path_resolution_matches_for_directory_and_table_sources(
    spark, sample, tmp_path
):
    root = unpack(stored(sample, "image_files"), tmp_path)
    assert_matches_sql(
        image_path_resolution(spark, sample, root), sample, layout_sql.RESOLVED_PATHS
    )


def test_image_job_outputs_match_for_directory_and_table_sources(
    spark, odd, tmp_path, tasks_open_files
):
    pages_path = f"{odd}/layout_pages.parquet"
    regions_path = str(tmp_path / "regions")
    layout.flatten_pages(spark, pages_path, regions_path)

    def run_image_jobs(source, name):
        layout.embed_page_images(
            spark, regions_path, source, f"{tmp_path}/{name}/pages", ImageEmbedder()
        )
        layout.embed_regions(
            spark, pages_path, source, f"{tmp_path}/{name}/crops", ImageEmbedder()
        )
        layout.detect_regions(
            spark, pages_path, source, f"{tmp_path}/{name}", RegionDetector()
        )
        return [
            collect_rows(spark.read.parquet(f"{tmp_path}/{name}/{dataset}"))
            for dataset in ("pages", "crops", "scores")
        ]

    files = [(path, content) for path, content in stored(odd, "image_files") if path]
    root = unpack(files, tmp_path / "images")
    table_path = awkward.write_table(tmp_path, "image_files", files)
    for directory_rows, table_rows in zip(
        run_image_jobs(root, "fetched"), run_image_jobs(table_path, "joined")
    ):
        assert_same_rows(directory_rows, table_rows)


def build_png(header=(1, 1, 8, 0, 0, 0, 0), pixels=zlib.compress(b"\0\0")):
    return (
        PNG_SIGNATURE
        + encode_chunk(b"IHDR", struct.pack(">IIBBBBB", *header))
        + encode_chunk(b"IDAT", pixels)
        + encode_chunk(b"IEND", b"")
    )


def test_audit_assigns_first_matching_status(spark, tmp_path):
    valid = build_png()
    interlaced = build_png((1, 1, 8, 0, 0, 0, 1), b"junk")
    bad_checksum = valid[:30] + b"?" + valid[31:]
    cases = [
        (None, None, "empty"),
        (b"", None, "empty"),
        (PNG_SIGNATURE[:7], None, "unrecognised"),
        (b"\xff\xd8\xff\xe0", "jpeg", "unsupported"),
        (b"GIF89a", "gif", "unsupported"),
        (b"II*\0", "tiff", "unsupported"),
        (b"MM\0*", "tiff", "unsupported"),
        *(
            (content, "png", "truncated")
            for content in (
                PNG_SIGNATURE,
                valid[:-1],
                bad_checksum[:-1],
                interlaced[:-12],
            )
        ),
        *(
            (content, "png", "corrupt")
            for content in (
                bad_checksum,
                interlaced[:-1] + b"?",
                build_png(pixels=b"junk"),
            )
        ),
        *(
            (build_png(header), "png", "corrupt")
            for header in ((0, 1, 8, 0, 0, 0, 0), (1, 1, 3, 0, 0, 0, 1))
        ),
        (PNG_SIGNATURE + encode_chunk(b"IEND", b""), "png", "corrupt"),
        (build_png((2**31 - 1, 2**31 - 1, 16, 6, 0, 0, 0)), "png", "corrupt"),
        (interlaced, "png", "unsupported"),
        *(
            (content, "png", "ok")
            for content in (
                valid,
                valid + b"more",
                encode_png(np.zeros((2, 2, 4)), colour=6),
            )
        ),
    ]
    rows = [(str(n), {"bytes": content}) for n, (content, _, _) in enumerate(cases)]
    inputs = (
        awkward.write_table(tmp_path, *table)
        for table in (("scans", rows * 2), ("image_files", [("0", valid)]))
    )
    metrics = ocr.audit_intake(spark, *inputs, str(tmp_path / "out"))
    expected = [
        ("scan", str(n), len(content or b""), *format_and_status)
        for n, (content, *format_and_status) in enumerate(cases)
    ]
    audit, quarantine = (
        spark.read.parquet(f"{tmp_path}/out/{name}") for name in ("audit", "quarantine")
    )
    assert_same_rows(
        collect_rows(audit), [*expected, ("file", "0", len(valid), "png", "ok")]
    )
    assert_same_rows(
        collect_rows(quarantine.select("content", "format", "status")), cases[:-3]
    )
    assert (metrics["unsupported"], metrics["damaged"], metrics["quarantine"]) == (
        5,
        11,
        len(cases) - 3,
    )


def test_audit_passes_only_decodable_images(spark, folder):
    contents = {
        ("scan", doc_id): image and image["bytes"]
        for doc_id, image in stored(folder, "scans")
    }
    contents |= {
        ("file", path): content for path, content in stored(folder, "image_files")
    }
    audit = [
        (*row[:2], row[4] == "ok")
        for row in collect_rows(texts.image_intake_audit_job(spark, folder))
    ]
    assert_same_rows(
        audit,
        [(*key, decode_png(content) is not None) for key, content in contents.items()],
    )


def brute_force_words(grey, font):
    scale, (symbols, glyphs) = math.ceil(max(grey.shape) / 1000), zip(*font)
    n_lines = grey.shape[0] // (12 * scale)
    n_columns = grey.shape[1] // (8 * scale)
    foreground = (grey[::scale, ::scale] < 128)[
        : 12 * n_lines, : 8 * n_columns
    ].reshape(n_lines, 12, n_columns, 8)
    for line, cells in enumerate(
        foreground.transpose(0, 2, 1, 3).reshape(n_lines, n_columns, 1, 96)
    ):
        match_scores = (cells == np.array(glyphs, bool)).mean(axis=2)
        for word in re.finditer(
            r"\S+", "".join(symbols[best] for best in match_scores.argmax(axis=1))
        ):
            box = (
                scale * value
                for value in (8 * word.start(), 12 * line, 8 * len(word[0]), 12)
            )
            yield line + 1, word[0], *box, float(
                match_scores[slice(*word.span())].max(axis=1).mean()
            )


def test_extracted_words_match_brute_force_and_ocr_text(spark, folder):
    expected, font = [], sorted(stored(folder, "glyphs"))
    for doc_id, image in dict(stored(folder, "scans")).items():
        if (grey := decode_png(image and image["bytes"])) is not None and min(
            grey.shape
        ) >= 300:
            expected += [
                (doc_id, n + 1, *word)
                for n, word in enumerate(brute_force_words(grey, font))
            ]
    assert_same_rows(
        collect_rows(texts.word_box_extraction_job(spark, folder)), expected
    )
    for doc_id, text, _ in brute_force.readings(folder):
        joined_text = " ".join(row[3] for row in expected if row[0] == doc_id)
        assert text == (joined_text[:800] if len(joined_text) >= 10 else "")


def test_custom_model_boxes_are_rescaled_and_page_errors_are_isolated(spark, tmp_path):
    sizes = {
        "large": (2500, 1000),
        "plain": (400, 300),
        "cursed": (333, 300),
        "small": (299, 300),
    }
    scans_path = awkward.write_table(
        tmp_path,
        "scans",
        [(name, {"bytes": scan("", *sizes[name])}) for name in [*sizes] * 2],
    )
    call_log = models.CallLog(tmp_path / "diary")
    output = str(tmp_path / "words")
    metrics = ocr.extract_words(
        spark,
        scans_path,
        output,
        OcrEngine(partial(models.HalfSplitReader, call_log)),
        tasks=1,
    )
    assert (
        metrics == {"pages_read": 4, "pages_processed": 2, "words": 4}
        and len(call_log.entries("load")) == 1
    )
    assert sorted(
        collect_rows(spark.read.parquet(output).filter("doc_id = 'large'"))
    ) == [
        ("large", 1, 1, "left", 0, 0, 1250, 1000, 0.5),
        ("large", 2, 1, "right", 1250, 0, 1250, 1000, 0.5),
    ]
    for load_model, expected_error in (
        (models.missing_model, "not installed"),
        (models.SizeReader, "no method read_words"),
    ):
        with pytest.raises(Exception, match=expected_error):
            ocr.extract_words(spark, scans_path, output, OcrEngine(load_model), tasks=1)


def brute_force_mask(annotations, raster, numeric_type=float):
    x_centres, y_centres = (
        (np.arange(size) + 0.5) * raster.pixel_size
        for size in (raster.width, raster.height)
    )
    mask = np.zeros((raster.height, raster.width), np.uint8)
    for region in annotations or []:
        for polygon in (
            region["segmentation"] or []
            if region and region["category_id"] in range(1, 6)
            else []
        ):
            if (
                polygon
                and len(polygon) >= 6
                and len(polygon) % 2 == 0
                and np.isfinite(np.array(polygon, float)).all()
            ):
                vertices = list(
                    zip(
                        map(numeric_type, polygon[::2]),
                        map(numeric_type, polygon[1::2]),
                    )
                )
                inside = np.zeros(mask.shape, bool)
                for (x1, y1), (x2, y2) in zip(vertices, vertices[1:] + vertices[:1]):
                    for row in np.flatnonzero(
                        (float(min(y1, y2)) <= y_centres)
                        & (y_centres < float(max(y1, y2)))
                    ):
                        inside[row] ^= (
                            float(
                                x1
                                + (numeric_type(y_centres[row]) - y1)
                                * (x2 - x1)
                                / (y2 - y1)
                            )
                            > x_centres
                        )
                mask[inside] = np.maximum(mask[inside], region["category_id"])
    return mask


def test_masks_match_brute_force(spark, folder):
    latest = {
        row[0]: row[2]
        for row in sorted(stored(folder, "layout_pages"), key=lambda row: row[4])
    }
    masks = {
        image_id: brute_force_mask(annotations, Raster()).ravel()
        for image_id, annotations in latest.items()
    }
    assert_same_rows(
        collect_rows(layout_mask_job(spark, folder)),
        [
            (key, np.bincount(mask, minlength=6).tolist(), sha256(mask).hexdigest())
            for key, mask in masks.items()
        ],
    )


POLYGON_COORDS = st.lists(
    st.tuples(*[st.integers(-2, 12).map(float)] * 2), max_size=7
).map(lambda pairs: list(sum(pairs, ())))
OUTLINES = (
    st.none()
    | POLYGON_COORDS
    | st.lists(st.sampled_from([1.0, 9.0, None, math.nan, math.inf]), max_size=7)
)


@given(
    st.lists(
        st.fixed_dictionaries(
            {"category_id": st.integers(1, 5), "segmentation": st.lists(OUTLINES)}
        )
    )
)
@settings(deadline=None)
def test_raster_handles_self_intersecting_polygons_and_edges_through_pixel_centres(
    regions,
):
    raster = Raster(5, 4, 2.0)
    assert (
        raster.paint(pa.array(regions, REGION_TYPE))
        == brute_force_mask(regions, raster, Fraction)
    ).all()


def test_category_shares_count_overlaps_once_with_extreme_coordinates(spark, tmp_path):
    def make_polygon_region(category, *coords):
        return awkward.region(category=category) | {"segmentation": [list(coords)]}

    huge_region = make_polygon_region(
        1, -1.7e308, -1.7e308, 1.7e308, -1.7e308, 0, 1.7e308
    )
    pages = [
        awkward.page(
            1, [huge_region, *[make_polygon_region(4, 0, 0, 12, 0, 12, 12, 0, 12)] * 2]
        ),
        awkward.page(2, None),
    ]
    metrics = layout.mask_pages(
        spark,
        awkward.write_table(tmp_path, "layout_pages", pages),
        f"{tmp_path}/out",
        4,
        2,
    )
    assert {name: share for name, share in metrics["shares"].items() if share} == {
        "background": 0.5,
        "text": 0.25,
        "table": 0.25,
    }

"""Tests for executor-side code: image decoding, resizing and the models."""

import struct
import tracemalloc
import zlib
from unittest import mock

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pagequarry.models import pixels, png, pretrained
from pagequarry.models.builtin import GlyphRecogniser, GridEncoder, WordVectorEncoder
from tests.support import models
from tests.support.pictures import (
    FONT,
    SAMPLES_PER_PIXEL,
    PNG_SIGNATURE,
    encode_chunk,
    encode_png,
    render_page,
    scan,
)

PNG_FORMATS = [
    (0, 1),
    (0, 2),
    (0, 4),
    (0, 8),
    (0, 16),
    (2, 8),
    (2, 16),
    (3, 1),
    (3, 4),
    (3, 8),
    (4, 8),
    (6, 8),
    (6, 16),
]
PNG_FILTERS = st.lists(st.integers(0, 4), min_size=1)


def make_glyph_recogniser():
    return GlyphRecogniser(
        list(FONT), np.array([bitmap.ravel() for bitmap in FONT.values()])
    )


@settings(deadline=None, max_examples=300, database=None)
@given(
    st.sampled_from(PNG_FORMATS),
    st.integers(1, 9),
    st.integers(1, 11),
    PNG_FILTERS,
    st.integers(1, 120),
)
def test_png_round_trips_for_any_band_size(
    image_format, height, width, filters, band_pixels
):
    (colour, depth), rng = image_format, np.random.default_rng(len(filters))
    samples = rng.integers(0, 2**depth, (height, width, SAMPLES_PER_PIXEL[colour]))
    palette = rng.integers(0, 256, (256, 3))
    content = encode_png(
        samples, depth, colour, filters, palette if colour == 3 else None
    )
    scaled = samples >> 8 if depth == 16 else samples * 255 // (2**depth - 1)
    expected = (
        palette[samples[:, :, 0]]
        if colour == 3
        else scaled[:, :, [0, 1, 2] if colour in (2, 6) else [0, 0, 0]]
    )
    with mock.patch.object(png, "BAND_PIXELS", band_pixels):
        picture = png.decode(content)
        reference = pixels.Picture.of(expected.astype(np.uint8))
        decoded = np.concatenate(list(picture.bands()))
        assert (
            picture[:2] == (width, height)
            and decoded.dtype == np.uint8
            and np.array_equal(decoded, expected)
        )
        assert np.array_equal(
            pixels.resize(picture, 4, 3), pixels.resize(reference, 4, 3)
        )
        assert np.array_equal(
            pixels.subsample(picture, 2), expected[: height - 1 : 2, : width - 1 : 2]
        )
        assert GridEncoder().prepare(picture) == pytest.approx(
            GridEncoder().prepare(reference)
        )


def test_png_rejects_truncation_or_bit_flip_at_any_offset():
    # Both the image and the corruption are synthetic.
    content = encode_png(np.arange(12).reshape(3, 4))
    for offset in range(len(content)):
        for corrupted in (
            content[:offset],
            content[:offset] + bytes([content[offset] ^ 0x10]) + content[offset + 1 :],
        ):
            with pytest.raises(png.ImageDecodeError):
                png.decode(corrupted)


@pytest.mark.parametrize(
    "size, data",
    [
        ((2, 2), zlib.compress(bytes(5))),
        ((2, 2), zlib.compress(bytes(10**6))),
        ((2, 2), zlib.compress(bytes(6))[:-1] + b"\xff"),
        ((2, 2), zlib.compress(b"\x05" * 6)),
        ((0, 2), zlib.compress(bytes(2))),
        ((2**32 - 1, 2**32 - 1), zlib.compress(bytes(6))),
        ((2**31 - 1, 2**31 - 1), zlib.compress(bytes(6))),
    ],
    ids=[
        "too short",
        "too long",
        "bad data checksum",
        "unknown filter",
        "no width",
        "absurd size",
        "false size",
    ],
)
def test_png_rejects_invalid_pixel_data_in_well_formed_chunks(size, data):
    header = encode_chunk(b"IHDR", struct.pack(">IIBBBBB", *size, 8, 0, 0, 0, 0))
    with pytest.raises(png.ImageDecodeError):
        png.decode(
            PNG_SIGNATURE
            + header
            + encode_chunk(b"IDAT", data)
            + encode_chunk(b"IEND", b"")
        )


def test_large_image_is_measured_recognised_and_embedded_in_bounded_memory():
    # Synthetic input: a valid 20,000 x 20,000 pixel page with one line of text.
    packed_rows = np.packbits(
        np.repeat(render_page("He11o 23", 1000, 1000), 20, axis=1), axis=1
    )
    scanlines = np.repeat(np.pad(packed_rows, ((0, 0), (1, 0))), 20, axis=0)
    header = encode_chunk(
        b"IHDR", struct.pack(">IIBBBBB", 20_000, 20_000, 1, 0, 0, 0, 0)
    )
    content = (
        PNG_SIGNATURE
        + header
        + encode_chunk(b"IDAT", zlib.compress(scanlines, 1))
        + encode_chunk(b"IEND", b"")
    )
    tracemalloc.start()
    try:
        picture = png.decode(content)
        assert picture[:2] == (20_000, 20_000)
        assert (
            make_glyph_recogniser()
            .read_lines(make_glyph_recogniser().prepare(picture))[0]
            .rstrip()
            == "He11o 23"
        )
        assert np.flatnonzero(GridEncoder().prepare(picture) < 255).tolist() == [0]
        assert np.array_equal(
            pixels.fit(picture, 1000)[:, :, 0],
            255 * render_page("He11o 23", 1000, 1000),
        )
        assert tracemalloc.get_traced_memory()[1] < 150e6
    finally:
        tracemalloc.stop()


def test_fit_only_scales_down():
    shapes = [
        pixels.fit(np.zeros((*size, 3), np.uint8), 1000).shape
        for size in ((600, 800), (400, 1062), (2000, 1))
    ]
    assert shapes == [(600, 800, 3), (376, 999, 3), (1000, 1, 3)]


def test_resize_averages_when_downscaling_and_repeats_when_upscaling():
    image = np.array([[0, 100, 255, 255], [100, 200, 255, 255]], np.uint8)[:, :, None]
    assert pixels.resize(image, 2, 1).ravel().tolist() == [100, 255]
    assert pixels.resize(image[:, :1], 2, 4)[:, :, 0].tolist() == [
        [0, 0],
        [0, 0],
        [100, 100],
        [100, 100],
    ]


@pytest.mark.parametrize("size", [(320, 300), (1001, 300), (300, 2001)])
def test_glyphs_are_recognised_at_any_scale_and_ties_break_by_lowest_code_point(size):
    page = make_glyph_recogniser().prepare(png.decode(scan("Hello é 23", *size)))
    assert make_glyph_recogniser().read_lines(page)[0].rstrip() == "He11o é 23"


def test_grid_cells_without_pixels_are_zero():
    picture = pixels.Picture.of(np.array([[[255, 0, 0], [255, 255, 255]]], np.uint8))
    [vector] = GridEncoder().encode_images([GridEncoder().prepare(picture)])
    assert {cell: value for cell, value in enumerate(vector) if value} == pytest.approx(
        {0: 1 / 3, 4: 1}
    )


def test_out_of_vocabulary_words_count_towards_token_limit():
    tokens, mask = WordVectorEncoder(["a", "b"], np.eye(2)).encode_tokens(
        ["A x b a", "?"], 3
    )
    assert mask.tolist() == [[True, False, True], [False] * 3]
    assert tokens[0, mask[0]].tolist() == [[1, 0], [0, 1]]


def test_onnx_text_encoder_pads_and_truncates(tmp_path):
    models.write_onnx_text_model(
        tmp_path, ["one", "two"], np.array([[9, 9], [1, 0], [0, 1]])
    )
    tokens, mask = pretrained.OnnxTextEncoder(str(tmp_path)).encode_tokens(
        ["two", "one two one one"], 3
    )
    assert mask.tolist() == [[1, 0, 0], [1, 1, 1]]
    assert tokens[1].tolist() == [[1, 0], [0, 1], [1, 0]]


def test_onnx_image_encoder_crops_and_standardizes(tmp_path):
    models.write_onnx_image_model(tmp_path / "model.onnx")
    image = np.zeros((30, 10, 3), np.uint8)
    image[10:20] = 255, 0, 51
    [vector] = pretrained.OnnxImageEncoder(str(tmp_path / "model.onnx")).encode_images(
        [image]
    )
    assert vector == pytest.approx(
        (np.array([1, 0, 0.2]) - pretrained.CLIP_MEAN) / pretrained.CLIP_STD, rel=1e-3
    )

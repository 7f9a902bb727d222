"""A strict decoder for non-interlaced PNG, so that the built-in models need no imaging library.

A few kilobytes can decompress to more pixels than fit in worker memory, so large images are inflated band by band.
"""

import struct
import zlib
from collections import defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

from pagequarry.models.pixels import Picture

_SIGNATURE = b"\x89PNG\r\n\x1a\n"
# Samples per pixel and allowed bit depths by colour type: greyscale, RGB, palette, greyscale with alpha, RGBA.
_COLOUR_TYPES = {
    0: (1, (1, 2, 4, 8, 16)),
    2: (3, (8, 16)),
    3: (1, (1, 2, 4, 8)),
    4: (2, (8, 16)),
    6: (4, (8, 16)),
}
_PALETTE_COLOUR_TYPE = 3
_NONE, _SUB, _UP, _AVERAGE, _PAETH = range(5)

BAND_PIXELS = 2**23


class ImageDecodeError(ValueError):
    """Raised when content cannot be decoded. `cause` is 'truncated', 'unsupported' (a valid file) or 'corrupt'."""

    def __init__(self, message: str, cause: str = "corrupt"):
        super().__init__(message)
        self.cause = cause


class _PngFile(NamedTuple):
    width: int
    height: int
    depth: int
    samples: int
    palette: np.ndarray | None
    deflated: bytearray


def decode(content: bytes) -> Picture:
    """Validate the whole file and return its image. Alpha is dropped; greyscale is a read-only view of one channel."""
    try:
        file = _parse(content)
        for last_band in _inflate(file):
            is_single_band = len(last_band) == file.height
    except (struct.error, zlib.error, OverflowError) as error:
        raise ImageDecodeError("corrupt") from error
    return Picture(
        file.width,
        file.height,
        lambda: _decode_bands(file, [last_band] if is_single_band else _inflate(file)),
    )


def _read_chunks(content: bytes) -> dict[bytes, bytearray]:
    if not content.startswith(_SIGNATURE):
        raise ImageDecodeError("not a PNG")
    chunks = defaultdict(bytearray)
    offset = len(_SIGNATURE)
    is_crc_valid = True
    while b"IEND" not in chunks:
        end = offset + 8 + int.from_bytes(content[offset : offset + 4], "big")
        if end + 4 > len(content):
            raise ImageDecodeError("cut off", "truncated")
        is_crc_valid &= struct.unpack_from(">I", content, end)[0] == zlib.crc32(
            content[offset + 4 : end]
        )
        chunks[bytes(content[offset + 4 : offset + 8])] += content[offset + 8 : end]
        offset = end + 4
    if not is_crc_valid or next(iter(chunks)) != b"IHDR":
        raise ImageDecodeError("bad checksum, or no header at the start")
    return chunks


def _parse(content: bytes) -> _PngFile:
    chunks = _read_chunks(content)
    width, height, depth, colour_type, *methods, interlace = struct.unpack(
        ">IIBBBBB", chunks[b"IHDR"]
    )
    samples, allowed_depths = _COLOUR_TYPES.get(colour_type, (0, ()))
    if (
        any(methods)
        or interlace > 1
        or depth not in allowed_depths
        or not 0 < width < 2**31
        or not 0 < height < 2**31
    ):
        raise ImageDecodeError("invalid header")
    if interlace:
        raise ImageDecodeError("interlaced", "unsupported")
    palette = np.frombuffer(chunks[b"PLTE"].ljust(768, b"\0")[:768], np.uint8).reshape(
        256, 3
    )
    return _PngFile(
        width,
        height,
        depth,
        samples,
        palette if colour_type == _PALETTE_COLOUR_TYPE else None,
        chunks[b"IDAT"],
    )


def _inflate(file: _PngFile) -> Iterator[np.ndarray]:
    """Yield bands of decompressed scanlines, each scanline prefixed with its filter type byte."""
    stride = 1 + (file.width * file.samples * file.depth + 7) // 8
    band_height = max(1, BAND_PIXELS // file.width)
    decompressor = zlib.decompressobj()
    remaining = file.deflated
    for top in range(0, file.height, band_height):
        height = min(band_height, file.height - top)
        data = decompressor.decompress(remaining, height * stride)
        remaining = decompressor.unconsumed_tail
        if len(data) != height * stride:
            raise ImageDecodeError("too little pixel data")
        scanlines = np.frombuffer(data, np.uint8).reshape(height, stride)
        if scanlines[:, 0].max() > _PAETH:
            raise ImageDecodeError("unknown filter")
        yield scanlines
    if decompressor.decompress(remaining, 1) or not decompressor.eof:
        raise ImageDecodeError("the pixel data do not end with the image")


def _decode_bands(file: _PngFile, bands: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    prev_row = 0
    for scanlines in bands:
        rows = _unfilter(
            scanlines[:, 0],
            scanlines[:, 1:],
            prev_row,
            max(1, file.depth * file.samples // 8),
        )
        prev_row = rows[-1]
        yield _to_rgb(file, rows)


def _to_rgb(file: _PngFile, rows: np.ndarray) -> np.ndarray:
    width, _, depth, samples, palette, _ = file
    if depth == 1:
        rows = np.unpackbits(rows, axis=1)
    elif depth < 8:
        shifts = np.arange(8 - depth, -1, -depth).astype(np.uint8)
        rows = ((rows[:, :, None] >> shifts) & (2**depth - 1)).reshape(len(rows), -1)
    else:
        rows = rows[:, :: depth // 8]
    pixels = rows[:, : width * samples].reshape(len(rows), width, samples)
    if palette is not None:
        return palette[pixels[:, :, 0]]
    if samples >= 3:
        return pixels[:, :, :3]
    return np.broadcast_to(
        pixels[:, :, :1] * np.uint8(255 // (2 ** min(depth, 8) - 1)),
        (len(rows), width, 3),
    )


def _unfilter(
    filters: np.ndarray,
    rows: np.ndarray,
    prev_row: np.ndarray | int,
    bytes_per_pixel: int,
) -> np.ndarray:
    if not filters.any():
        return rows
    height = len(rows)
    width = rows.shape[1] // bytes_per_pixel
    # Pad with the neighbours of the first row and column: the reconstructed `prev_row` on top, and zeros on the left.
    image = np.zeros((height + 1, width + 1, bytes_per_pixel), np.uint8)
    image[0, 1:].flat, image[1:, 1:] = prev_row, rows.reshape(
        height, width, bytes_per_pixel
    )
    if filters.max() <= _UP:
        for y in np.flatnonzero(filters) + 1:
            image[y] = (
                image[y].cumsum(0, np.uint8)
                if filters[y - 1] == _SUB
                else image[y] + image[y - 1]
            )
    else:
        # A pixel depends only on those to its left and above, so each anti-diagonal can be reconstructed in one step.
        for diagonal in range(2, height + width + 1):
            y = np.arange(max(1, diagonal - width), min(height, diagonal - 1) + 1)
            x = diagonal - y
            left, up, upper_left = neighbours = np.array(
                [image[y, x - 1], image[y - 1, x], image[y - 1, x - 1]], np.int16
            )
            paeth = np.choose(
                np.abs(left + up - upper_left - neighbours).argmin(0), neighbours
            )
            image[y, x] += np.choose(
                filters[y - 1, None], [0, left, up, (left + up) // 2, paeth]
            ).astype(np.uint8)
    return image[1:, 1:].reshape(height, -1)

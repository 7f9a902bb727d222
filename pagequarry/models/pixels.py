"""Preprocessing of decoded page images for models, with memory use bounded regardless of page size."""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np

# Maximum number of decoded pixels to buffer for reuse.
MAX_BUFFERED_PIXELS = 2**23


class Picture(NamedTuple):
    """An image streamed top to bottom as `bands` of rows, each an 8-bit RGB array of shape (rows, width, 3)."""

    width: int
    height: int
    bands: Callable[[], Iterable[np.ndarray]]

    @classmethod
    def of(cls, image: "Picture | np.ndarray") -> "Picture":
        """Wrap an in-memory array as a single-band Picture. An existing Picture is returned unchanged."""
        return (
            image
            if isinstance(image, Picture)
            else cls(image.shape[1], image.shape[0], lambda: [image])
        )

    def placed_bands(self) -> Iterator[tuple[int, np.ndarray]]:
        """Yield (row offset, band) pairs."""
        top = 0
        for band in self.bands():
            yield top, band
            top += len(band)


def held(picture: Picture) -> Picture:
    """Cache a small image's decoded bands for repeated reads. Large images are decoded again on each read."""
    if picture.width * picture.height > MAX_BUFFERED_PIXELS:
        return picture
    bands = list(picture.bands())
    return picture._replace(bands=lambda: bands)


def crop(picture: Picture, left: int, top: int, right: int, bottom: int) -> Picture:
    """Crop an image, with `right` and `bottom` exclusive. Bands below the crop are not decoded."""

    def iter_bands() -> Iterator[np.ndarray]:
        for start, band in picture.placed_bands():
            if start + len(band) > top:
                yield band[max(top - start, 0) : bottom - start, left:right]
            if start + len(band) >= bottom:
                return

    return Picture(right - left, bottom - top, iter_bands)


def fit(image: Picture | np.ndarray, max_side: int) -> np.ndarray:
    """Return a copy downscaled to at most `max_side` pixels per side. Its size matches `fit_dimensions`."""
    width, height, _ = picture = Picture.of(image)
    scale = min(1.0, max_side / max(height, width))
    return resize(picture, max(1, int(width * scale)), max(1, int(height * scale)))


def resize(image: Picture | np.ndarray, width: int, height: int) -> np.ndarray:
    """Return a copy resized with a box filter: each output pixel is the mean of the source pixels it covers."""
    picture = Picture.of(image)
    if (width, height) == picture[:2]:
        return np.ascontiguousarray(np.concatenate(list(picture.bands())))
    col_offsets = _split_offsets(picture.width, width)
    row_offsets, row_indices = np.unique(
        _split_offsets(picture.height, height), return_inverse=True
    )
    for top, band in picture.placed_bands():
        if top == 0:
            sums = np.zeros((len(row_offsets), width, band.shape[2]))
        first, last = (
            np.searchsorted(row_offsets, [top, top + len(band) - 1], "right") - 1
        )
        row_sums = np.add.reduceat(
            band, (row_offsets[first : last + 1] - top).clip(min=0), dtype=np.uint32
        )
        sums[first : last + 1] += np.add.reduceat(
            row_sums, col_offsets, axis=1, dtype=np.float64
        )
    areas = np.outer(
        np.diff(row_offsets, append=picture.height),
        np.diff(col_offsets, append=picture.width).clip(min=1),
    )
    return np.rint(sums / areas[:, :, None]).astype(np.uint8)[row_indices]


def subsample(picture: Picture, step: int) -> np.ndarray:
    """Downsample by taking the top-left pixel of each complete `step` x `step` block."""
    columns = slice(0, picture.width // step * step, step)
    chunks = []
    for top, band in picture.placed_bands():
        chunk = band[-top % step :: step, columns]
        # Copy, because a view would keep its whole band in memory.
        chunks.append(chunk if len(band) == picture.height else chunk.copy())
    return (chunks[0] if len(chunks) == 1 else np.concatenate(chunks))[
        : picture.height // step
    ]


def brightness(image: np.ndarray) -> np.ndarray:
    """Return the mean of the RGB channels for each pixel."""
    red, green, blue = image.transpose(2, 0, 1)
    is_greyscale = image.strides[2] == 0
    return red if is_greyscale else (red.astype(np.uint16) + green + blue) / 3


def centre_crop(image: np.ndarray) -> np.ndarray:
    """Crop the image to its largest centred square."""
    side = min(image.shape[:2])
    top, left = ((size - side) // 2 for size in image.shape[:2])
    return image[top : top + side, left : left + side]


def _split_offsets(size: int, n_splits: int) -> np.ndarray:
    return np.arange(n_splits) * size // n_splits

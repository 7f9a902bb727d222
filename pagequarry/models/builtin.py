"""Lightweight models that need only NumPy and a weights table, so every job can run without downloads."""

import re
from collections.abc import Sequence
from functools import lru_cache

import numpy as np

from pagequarry.models.interfaces import Word
from pagequarry.models.pixels import Picture, brightness, subsample

_TOKEN = re.compile(rb"[a-z0-9]+")
# For small images, computing the grid layout costs more than summing the pixels, so each worker caches the layouts for
# sides up to this length. With eight cells per side, the cache takes about 2 MB in total.
_MAX_CACHED_SIDE = 256


class GlyphRecogniser:
    """OCR for pages printed on a grid in a dot-matrix font, matching each cell to its nearest glyph."""

    # Resizing would blur the grid. Instead, the dot size grows by one pixel per PIXELS_PER_STEP of the longer side.
    PIXELS_PER_STEP = 1000
    CELL_HEIGHT, CELL_WIDTH = 12, 8
    DARK_BELOW = 128

    def __init__(self, symbols: Sequence[str], dots: np.ndarray):
        # `argmin` returns the first minimum, so sorting breaks ties in favour of the lowest code point.
        order = np.argsort([ord(symbol) for symbol in symbols])
        self.symbols = np.array(symbols, dtype=object)[order]
        self.dots = np.asarray(dots, np.float32)[order]
        self.ink = self.dots.sum(axis=1)

    def zoom(self, picture: Picture) -> int:
        """Return the side length of a dot in pixels."""
        return -(-max(picture.width, picture.height) // self.PIXELS_PER_STEP)

    def prepare(self, picture: Picture) -> np.ndarray:
        """Downsample the image to one pixel per dot."""
        return subsample(picture, self.zoom(picture))

    def read_lines(self, page: np.ndarray) -> list[str]:
        return self._read_cells(page)[0]

    def read_words(self, page: np.ndarray) -> list[Word]:
        """Return the words on the page. Confidence is the fraction of a word's dots that match its glyphs."""
        (lines, distances), width, height = (
            self._read_cells(page),
            self.CELL_WIDTH,
            self.CELL_HEIGHT,
        )
        words = []
        for row, line in enumerate(lines):
            for word in re.finditer(r"\S+", line):
                confidence = 1 - distances[row, word.start() : word.end()].mean() / (
                    width * height
                )
                box = word.start() * width, row * height, len(word[0]) * width, height
                words.append(Word(row + 1, word[0], *box, confidence))
        return words

    def _read_cells(self, page: np.ndarray) -> tuple[list[str], np.ndarray]:
        """Return the text lines and the Hamming distance from each cell to its nearest glyph."""
        n_rows = page.shape[0] // self.CELL_HEIGHT
        n_columns = page.shape[1] // self.CELL_WIDTH
        cropped = page[: n_rows * self.CELL_HEIGHT, : n_columns * self.CELL_WIDTH]
        is_dark = (brightness(cropped) < self.DARK_BELOW).reshape(
            n_rows, self.CELL_HEIGHT, n_columns, self.CELL_WIDTH
        )

        # Most cells are blank, so only match the rest. Hamming distance = glyph dots + cell dots - 2 * shared dots.
        nearest = np.full((n_rows, n_columns), self.ink.argmin())
        distances = np.full((n_rows, n_columns), self.ink.min(), np.float64)
        rows, columns = np.nonzero(is_dark.any(axis=1).any(axis=2))
        cells = (
            is_dark[rows, :, columns]
            .reshape(len(rows), self.dots.shape[1])
            .astype(np.float32)
        )
        partial_distances = self.ink - 2 * (cells @ self.dots.T)
        nearest[rows, columns] = partial_distances.argmin(axis=1)
        distances[rows, columns] = partial_distances.min(axis=1) + cells.sum(axis=1)
        return [
            "".join(symbols) for symbols in self.symbols[nearest].tolist()
        ], distances


class WordVectorEncoder:
    """Looks up each token in a word vector table and masks out-of-vocabulary tokens."""

    def __init__(self, tokens: Sequence[str], weights: np.ndarray):
        # Row 0 is reserved for padding and unknown tokens.
        self.rows = {token.encode(): row for row, token in enumerate(tokens, start=1)}
        self.weights = np.pad(np.asarray(weights, np.float32), ((1, 0), (0, 0)))

    def encode_tokens(
        self, texts: Sequence[str], max_tokens: int
    ) -> tuple[np.ndarray, np.ndarray]:
        tokenized = [
            _TOKEN.findall(text.encode().lower())[:max_tokens] for text in texts
        ]
        token_ids = np.zeros((len(texts), max(map(len, tokenized), default=0)), np.intp)
        for padded_ids, tokens in zip(token_ids, tokenized):
            padded_ids[: len(tokens)] = [self.rows.get(token, 0) for token in tokens]
        return self.weights[token_ids], token_ids > 0


class GridEncoder:
    """Encodes a page as the mean brightness (0 to 1) of each cell of a square grid, in row-major order."""

    def __init__(self, cells_per_side: int = 8):
        self.cells_per_side = cells_per_side

    def prepare(self, picture: Picture) -> np.ndarray:
        """Compute the mean brightness of each grid cell."""
        column_mask, widths = self._membership(0, picture.width, picture.width)
        sums = np.zeros((self.cells_per_side, self.cells_per_side))
        heights = np.zeros(self.cells_per_side)
        for top, band in picture.placed_bands():
            row_mask, band_heights = self._membership(
                top, top + len(band), picture.height
            )
            sums += row_mask.dot(brightness(band)).dot(column_mask.T)
            heights += band_heights
        return sums / np.maximum(heights[:, None] * widths, 1.0)

    def encode_images(self, images: Sequence[np.ndarray]) -> np.ndarray:
        return np.reshape(images, (len(images), -1)) / 255

    def _membership(
        self, start: int, end: int, size: int
    ) -> tuple[np.ndarray, np.ndarray]:
        get_layout = (
            _cached_cell_layout if size <= _MAX_CACHED_SIDE else _compute_cell_layout
        )
        return get_layout(start, end, size, self.cells_per_side)


def _compute_cell_layout(
    start: int, end: int, size: int, n_cells: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each cell's membership mask and pixel count over [`start`, `end`), along a side of `size` pixels."""
    mask = (
        np.arange(start, end) * n_cells // size == np.arange(n_cells)[:, None]
    ).astype(np.float64)
    return mask, mask.sum(axis=1)


_cached_cell_layout = lru_cache(maxsize=_MAX_CACHED_SIDE)(_compute_cell_layout)

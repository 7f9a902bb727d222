"""A region detector that needs no weights, based on connected-component labelling of single-colour patches."""

import numpy as np

from pagequarry.models.pixels import Picture

# Images are labelled in strips of approximately this many pixels.
STRIP_PIXELS = 2**20


class PatchDetector:
    """Finds the bounding box of each 4-connected single-colour region. The top-left pixel sets the background."""

    def prepare(self, picture: Picture) -> Picture:
        """Return the image unchanged, since resizing would blend its colours."""
        return picture

    def find_boxes(self, page: Picture | np.ndarray) -> np.ndarray:
        picture = Picture.of(page)
        strip_height = max(1, STRIP_PIXELS // picture.width)
        labeller, closed_bounds = None, []
        for top, band in picture.placed_bands():
            for start in range(0, len(band), strip_height):
                colours = _pack_rgb(band[start : start + strip_height])
                labeller = labeller or _ScanlineLabeller(
                    picture.width, paper=colours[0, 0]
                )
                closed_bounds.append(labeller.advance(top + start, colours))
        bounds = np.concatenate([*closed_bounds, labeller.open_edges])
        return np.hstack([bounds[:, :2], bounds[:, 2:] - bounds[:, :2]])


class _ScanlineLabeller:
    """Labels connected components from top to bottom, retaining only the last row and the components touching it.

    Each component is stored as its bounds (left, top, right, bottom), with right and bottom exclusive.
    `paper` is the background colour.
    """

    def __init__(self, width: int, paper: int):
        self.paper = paper
        self.last_colours = np.full(width, paper)
        self.last_patches = np.zeros(width, np.intp)
        self.open_edges = np.empty((0, 4), np.intp)

    def advance(self, top: int, colours: np.ndarray) -> np.ndarray:
        """Process the next rows and return the bounds of the components that are now complete."""
        is_foreground = colours != self.paper
        is_boundary = np.ones((len(colours), colours.shape[1] + 1), bool)
        is_boundary[:, 1:-1] = colours[:, 1:] != colours[:, :-1]
        is_run_start = is_boundary[:, :-1] & is_foreground
        (rows, first_cols), last_cols = (
            np.nonzero(is_run_start),
            np.nonzero(is_boundary[:, 1:] & is_foreground)[1],
        )

        # The graph nodes are the open components, followed by the single-colour runs within each row.
        bounds = np.vstack(
            [
                self.open_edges,
                np.column_stack(
                    [first_cols, top + rows, last_cols + 1, top + rows + 1]
                ),
            ]
        )
        node_ids = np.vstack(
            [
                self.last_patches,
                is_run_start.cumsum().reshape(is_run_start.shape)
                + len(self.open_edges)
                - 1,
            ]
        )
        connects_above = is_foreground & (
            colours == np.vstack([self.last_colours, colours[:-1]])
        )
        # Keep one edge per pair of overlapping runs, rather than one per shared column.
        connects_above[:, 1:] &= is_run_start[:, 1:] | ~connects_above[:, :-1]
        roots = _find_connected_components(
            len(bounds), node_ids[:-1][connects_above], node_ids[1:][connects_above]
        )
        for side, reducer in enumerate(
            (np.minimum, np.minimum, np.maximum, np.maximum)
        ):
            reducer.at(bounds[:, side], roots, bounds[:, side].copy())

        open_roots, self.last_patches[is_foreground[-1]] = np.unique(
            roots[node_ids[-1, is_foreground[-1]]], return_inverse=True
        )
        self.last_colours, self.open_edges = colours[-1], bounds[open_roots]
        is_closed = roots == np.arange(len(roots))
        is_closed[open_roots] = False
        return bounds[is_closed]


def _pack_rgb(pixels: np.ndarray) -> np.ndarray:
    red, green, blue = np.moveaxis(pixels, 2, 0).astype(np.int32)
    return red << 16 | green << 8 | blue


def _find_connected_components(
    n_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the smallest node ID in each node's component, using root hooking and pointer jumping."""
    roots = np.arange(n_nodes)
    while (is_unmerged := roots[src] != roots[dst]).any():
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots

"""Top-k and threshold selection over a tile's score matrix, which has one row per query and one column per page."""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Buffered candidates are compacted whenever their count doubles, but not before there are at least this many.
MIN_MERGE_ENTRIES = 2**17


class Entries(NamedTuple):
    """Entries of a score matrix in coordinate (COO) format: query indices, page indices and scores."""

    rows: np.ndarray
    columns: np.ndarray
    scores: np.ndarray

    @classmethod
    def reaching(cls, scores: np.ndarray, thresholds: np.ndarray) -> "Entries":
        """Return the entries at or above their row's threshold, in row-major order."""
        return cls.marked(scores, scores >= thresholds[:, None])

    @classmethod
    def marked(cls, scores: np.ndarray, mask: np.ndarray) -> "Entries":
        """Return the entries where `mask` is true, in row-major order."""
        rows, columns = np.divmod(np.flatnonzero(mask), scores.shape[1])
        return cls(rows, columns, scores[rows, columns])

    @classmethod
    def concatenate(cls, parts: Iterable["Entries"]) -> "Entries":
        return cls(*map(np.concatenate, zip(*parts)))

    def take(self, indexer: np.ndarray | slice) -> "Entries":
        return Entries(*(values[indexer] for values in self))

    def located(self, rows: np.ndarray, columns: np.ndarray) -> "Entries":
        """Map indices within the submatrix given by `rows` and `columns` to indices within the full tile."""
        return Entries(rows[self.rows], columns[self.columns], self.scores)

    def places(self) -> np.ndarray:
        """Return each entry's zero-based position within its row. The entries must be sorted by row."""
        counts = np.bincount(self.rows)
        return np.arange(len(self.rows)) - np.repeat(counts.cumsum() - counts, counts)

    def to_hits(
        self, queries: pa.Table, pages: pa.Table, extra_columns: Sequence[str] = ()
    ) -> pa.Table:
        """Return query_id, doc_id, the pages' `extra_columns` and similarity. Negative zero is normalized to zero."""
        page_columns = {
            name: pages[name].take(self.columns) for name in ("doc_id", *extra_columns)
        }
        query_ids = queries["query_id"].take(self.rows)
        return pa.table(
            {
                "query_id": query_ids,
                **page_columns,
                "similarity": self.scores + np.float32(0),
            }
        )


class TopKSelector(NamedTuple):
    """Selects the top `k` entries of each row, breaking ties by lowest column index."""

    k: int

    def floors(self, scores: np.ndarray) -> np.ndarray:
        """Return a cheap lower bound on each row's k-th best score: the k-th largest of its column-group maxima."""
        n_groups = 16 * self.k
        if (group_size := scores.shape[1] // n_groups) >= 4:
            scores = np.fmax.reduce(
                scores[:, : group_size * n_groups].reshape(-1, group_size, n_groups),
                axis=1,
            )
        if scores.shape[1] < self.k:
            return np.full(len(scores), -np.inf, np.float32)
        return np.fmax(
            -np.partition(-scores, self.k - 1, axis=1)[:, self.k - 1], -np.inf
        )

    def shortlist(
        self, scores: np.ndarray, thresholds: np.ndarray | None = None
    ) -> Entries:
        """Return the entries above their row's threshold, plus up to `k` per row that equal it."""
        thresholds = self.floors(scores) if thresholds is None else thresholds
        is_candidate = scores >= thresholds[:, None]
        # A zero vector ties on every page. Drop excess ties in the mask, which is much smaller than the entries.
        if np.count_nonzero(is_candidate) > 8 * self.k * len(scores):
            is_tied = scores == thresholds[:, None]
            is_candidate &= ~is_tied | (
                is_tied.cumsum(axis=1, dtype=np.int32) <= self.k
            )
        candidates = Entries.marked(scores, is_candidate)
        is_above = candidates.scores > thresholds[candidates.rows]
        tied = candidates.take(~is_above)
        return Entries.concatenate(
            [candidates.take(is_above), tied.take(tied.places() < self.k)]
        )

    def finish(self, candidates: Entries) -> Entries:
        ordered = candidates.take(
            np.lexsort((candidates.columns, -candidates.scores, candidates.rows))
        )
        return ordered.take(ordered.places() < self.k)


class ThresholdSelector(NamedTuple):
    """Selects every entry at or above a threshold. The final comparison uses the unrounded threshold."""

    threshold: float

    def floors(self, scores: np.ndarray) -> np.ndarray:
        return np.full(len(scores), self.threshold, np.float32)

    def shortlist(self, scores: np.ndarray) -> Entries:
        return Entries.reaching(scores, self.floors(scores))

    def finish(self, candidates: Entries) -> Entries:
        return candidates.take(candidates.scores >= np.float64(self.threshold))


def merge_shortlists(
    selector: TopKSelector | ThresholdSelector, shortlists: Iterable[Entries]
) -> Entries:
    """Apply `selector` across several shortlists, merging incrementally to avoid holding them all in memory."""
    buffer, remaining_capacity = [], MIN_MERGE_ENTRIES
    for candidates in shortlists:
        if remaining_capacity < 0:
            buffer = [selector.finish(Entries.concatenate(buffer))]
            remaining_capacity = max(MIN_MERGE_ENTRIES, len(buffer[0].rows))
        buffer.append(candidates)
        remaining_capacity -= len(candidates.rows)
    return selector.finish(Entries.concatenate(buffer))

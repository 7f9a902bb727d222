"""Compute a tile's score matrix, with one row per query and one column per page."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

from pagequarry.arrays import list_lengths, to_matrix
from pagequarry.operators.search.selection import (
    ThresholdSelector,
    TopKSelector,
    Entries,
    merge_shortlists,
)

# Tiles are scored in chunks of rows, so that at most about this many scores are in memory at once.
SCORES_PER_PIECE = 2**20


class Scorer(ABC):
    """Computes float scores for one tile. Higher is better, and NaN excludes a pair."""

    def __init__(self, queries: pa.Table, pages: pa.Table):
        self.rows = np.arange(queries.num_rows)
        self.columns = np.arange(pages.num_rows)

    @abstractmethod
    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Return the scores of the given query rows against all pages."""

    def pieces(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the row indices and score matrix of each chunk of the tile."""
        for rows in _chunk_rows(self.rows, len(self.columns)):
            yield rows, self.scores(rows)

    def pick(
        self,
        selector: TopKSelector | ThresholdSelector,
        min_scores: np.ndarray | None = None,
    ) -> Entries:
        """Return the entries chosen by `selector`, excluding those below their query's value in `min_scores`."""
        chunks = self.shortlists(selector, min_scores)
        if min_scores is not None:
            chunks = (
                entries.take(entries.scores >= min_scores[entries.rows])
                for entries in chunks
            )
        return merge_shortlists(selector, chunks)

    def shortlists(
        self,
        selector: TopKSelector | ThresholdSelector,
        min_scores: np.ndarray | None = None,
    ) -> Iterator[Entries]:
        """Yield candidate entries chunk by chunk. Together they are a superset of the result of `pick`."""
        for rows, scores in self.pieces():
            yield selector.shortlist(scores).located(rows, self.columns)


ScorerType = Callable[[pa.Table, pa.Table], Scorer]


class InnerProductScorer(Scorer):
    """Computes inner products in double precision, truncating each pair to the shorter vector's dimension."""

    # Prefiltering pays off from this many pages, and only for queries where at most this fraction of pages passes.
    MIN_SCREENED_PAGES = 2048
    MAX_SCREENED_SHARE = 1 / 32
    # Products of vectors with L2 norms in this range neither overflow nor underflow in single precision.
    SAFE_NORMS = (1e-12, 1e12)
    # Scores computed per step in `tall_pieces`, few enough for the doubles to stay in CPU cache until downcast.
    SCORES_PER_STEP = 2**17

    def __init__(self, queries: pa.Table, pages: pa.Table):
        super().__init__(queries, pages)
        self.query_lengths = list_lengths(queries["embedding"])
        self.page_lengths = list_lengths(pages["embedding"])
        # Cap the width so that outliers do not widen the matrices. Pairs where both exceed it use a separate scorer.
        self.width = min(
            np.quantile(lengths, 0.9, method="lower")
            for lengths in (self.query_lengths, self.page_lengths)
        )
        self.queries, self.pages = (
            to_matrix(table["embedding"], self.width) for table in (queries, pages)
        )
        self.is_long_page = self.page_lengths > self.width
        self.is_long_query = (self.query_lengths > self.width) & self.is_long_page.any()
        if self.is_long_query.any():
            self.long_pairs = InnerProductScorer(
                queries.filter(self.is_long_query), pages.filter(self.is_long_page)
            )

    def scores(self, rows: np.ndarray) -> np.ndarray:
        scores = self._block_scores(rows, slice(None))
        is_long = self.is_long_query[rows]
        if is_long.any():
            long_rows = np.searchsorted(self.rows[self.is_long_query], rows[is_long])
            scores[np.ix_(is_long, self.is_long_page)] = self.long_pairs.scores(
                long_rows
            )
        return scores

    def tall_pieces(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Like `pieces`, but with three times the rows per chunk, so pages are read from memory a third as often.

        This uses no extra memory: no chunk is held entirely in double precision, and each overwrites the previous one.
        """
        row_chunks = _chunk_rows(self.rows, -(-len(self.columns) // 3))
        if self.is_long_query.any() or not row_chunks:
            yield from self.pieces()
            return
        buffer = np.empty((len(row_chunks[0]), len(self.columns)), np.float32)
        for rows in row_chunks:
            scores = buffer[: len(rows)]
            step = max(1, self.SCORES_PER_STEP // len(rows))
            for start in range(0, len(self.columns), step):
                scores[:, start : start + step] = self._block_scores(
                    rows, slice(start, start + step)
                )
            yield rows, scores

    def shortlists(
        self,
        selector: TopKSelector | ThresholdSelector,
        min_scores: np.ndarray | None = None,
    ) -> Iterator[Entries]:
        if len(self.columns) < self.MIN_SCREENED_PAGES:
            return super().shortlists(selector)
        return self._screen(
            selector,
            np.full(len(self.rows), -np.inf) if min_scores is None else min_scores,
        )

    def _screen(
        self, selector: TopKSelector | ThresholdSelector, min_scores: np.ndarray
    ) -> Iterator[Entries]:
        """Prefilter in float32, which is twice as fast, dropping pairs that miss the threshold by more than its error.

        Zero, extreme or non-finite vectors, and queries with too many candidates, fall back to full-precision scoring.
        """
        query_norms, page_norms = (
            np.sqrt(np.einsum("nd,nd->n", matrix, matrix))
            for matrix in (self.queries, self.pages)
        )
        is_safe_query, is_safe_page = (
            np.digitize(norms, self.SAFE_NORMS) == 1
            for norms in (query_norms, page_norms)
        )
        safe_columns = self.columns[is_safe_page]
        unsafe_columns = self.columns[~is_safe_page]
        pages = self.pages[safe_columns if len(unsafe_columns) else slice(None)].astype(
            np.float32
        )
        error_per_norm = (
            (self.width + 4)
            * np.finfo(np.float32).eps
            * page_norms[safe_columns].max(initial=0)
        )

        is_screened = is_safe_query & ~self.is_long_query
        for rows in _chunk_rows(self.rows[is_screened], len(safe_columns)):
            estimates = self.queries[rows].astype(np.float32) @ pages.T
            tolerances = 2 * error_per_norm * query_norms[rows]
            # After a few blocks most queries find no better hits in the next one, so skip them with a single max pass.
            if np.isfinite(min_scores[rows]).any():
                can_improve = estimates.max(axis=1) >= min_scores[rows] - tolerances
                rows = rows[can_improve]
                estimates = estimates[can_improve]
                tolerances = tolerances[can_improve]
            thresholds = (
                np.maximum(selector.floors(estimates), min_scores[rows]) - tolerances
            )
            candidates = Entries.reaching(estimates, thresholds.astype(np.float32))
            is_screened[rows] = np.bincount(
                candidates.rows, minlength=len(rows)
            ) <= self.MAX_SCREENED_SHARE * len(safe_columns)
            candidates = candidates.take(is_screened[rows][candidates.rows]).located(
                rows, safe_columns
            )
            yield candidates._replace(
                scores=self._pair_scores(candidates.rows, candidates.columns)
            )
        for rows in _chunk_rows(self.rows[is_screened], len(unsafe_columns)):
            yield selector.shortlist(self._block_scores(rows, unsafe_columns)).located(
                rows, unsafe_columns
            )
        for rows in _chunk_rows(self.rows[~is_screened], len(self.columns)):
            yield selector.shortlist(self.scores(rows)).located(rows, self.columns)

    @np.errstate(invalid="ignore", over="ignore")
    def _block_scores(
        self, rows: np.ndarray, columns: np.ndarray | slice
    ) -> np.ndarray:
        scores = (self.queries[rows] @ self.pages[columns].T).astype(np.float32)
        # Recompute NaNs of ragged pairs: zero padding may have been multiplied by a NaN or infinity in the longer vector.
        row, column = np.divmod(np.flatnonzero(np.isnan(scores)), scores.shape[1])
        is_ragged = self.query_lengths[rows][row] != self.page_lengths[columns][column]
        row, column = row[is_ragged], column[is_ragged]
        scores[row, column] = self._pair_scores(
            rows[row], self.columns[columns][column]
        )
        return scores

    @np.errstate(invalid="ignore", over="ignore")
    def _pair_scores(self, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
        scores = np.empty(len(rows), np.float32)
        common_lengths = np.minimum(
            self.query_lengths[rows], self.page_lengths[columns]
        ).clip(max=self.width)
        for length in np.flatnonzero(np.bincount(common_lengths)):
            for pairs in _chunk_rows(
                np.flatnonzero(common_lengths == length), 8 * length + 1
            ):
                queries = self.queries[rows[pairs], :length]
                pages = self.pages[columns[pairs], :length]
                scores[pairs] = np.einsum("nd,nd->n", queries, pages)
        return scores


class NegativeSquaredL2Scorer(Scorer):
    """Computes negated squared L2 distances, so the nearest score highest. Requires finite vectors of equal dimension."""

    # Squared distances below this fraction of the squared norm are rounding error. Zero them so that duplicates tie.
    NOISE = 1e-14

    def __init__(self, queries: pa.Table, pages: pa.Table):
        super().__init__(queries, pages)
        queries, pages = to_matrix(queries["embedding"]), to_matrix(pages["embedding"])
        query_sq_norms, page_sq_norms = (
            np.einsum("nd,nd->n", matrix, matrix) for matrix in (queries, pages)
        )
        # Append two elements to each vector so that one matrix product gives 2 * dot(q, p) - dot(q, q) - dot(p, p).
        self.queries = np.column_stack(
            [2 * queries, -query_sq_norms, np.ones(len(queries))]
        )
        self.pages = np.column_stack([pages, np.ones(len(pages)), -page_sq_norms])
        self.noise = (self.NOISE * query_sq_norms).astype(np.float32)

    def scores(self, rows: np.ndarray) -> np.ndarray:
        scores = (self.queries[rows] @ self.pages.T).astype(np.float32)
        scores[scores > -self.noise[rows, None]] = 0
        return scores


def _chunk_rows(rows: np.ndarray, n_columns: int) -> list[np.ndarray]:
    if not n_columns:
        return []
    chunk_size = max(1, SCORES_PER_PIECE // n_columns)
    return [
        rows[start : start + chunk_size] for start in range(0, len(rows), chunk_size)
    ]

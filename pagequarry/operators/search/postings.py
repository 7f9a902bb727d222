"""Token search over an inverted index partitioned by page, which avoids materializing query-posting pairs.

Joining queries to postings on token shuffles O(queries * pages) rows, because posting lists grow with the collection.
Instead, each task builds an inverted index for the page block it reads and sums the postings of each query's tokens
locally, giving a score upper bound for every page. Pages are scored in descending order of that bound until none can
reach the query's k-th best score, and the task emits only hits. A token that occurs on every page causes no skew.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from pagequarry.arrays import (
    ArrowColumn,
    list_parent_indices,
    concat_ranges,
    split_lists,
)
from pagequarry.errors import InputError
from pagequarry.operators.search.exact import hit_schema
from pagequarry.operators.search.selection import Entries
from pagequarry.operators.search.sweeps import MIN_SCORE_COLUMN
from pagequarry.operators.search.tiles import TilingConfig, compare_all

# Pages scored in the first batch per requested hit. Later batches grow, up to MAX_PAGES_PER_BATCH.
TRIALS_PER_HIT = 3
MAX_PAGES_PER_BATCH = 2048
# Relative margin subtracted from thresholds, so that a page that ties with the k-th best after rounding is not pruned.
_ROUNDING_TOLERANCE = 1e-6


class Postings:
    """Inverted index for a block of pages. Tokens are numbered by first occurrence and pages by position in the block.

    Each page's `tokens` must be distinct. Per-token `impacts` are optional and default to 1.
    """

    def __init__(self, tokens: ArrowColumn, impacts: ArrowColumn | None = None):
        encoded = pc.list_flatten(tokens).combine_chunks().dictionary_encode()
        self.n_pages = len(tokens)
        self.dictionary = encoded.dictionary
        self.uses = encoded.indices.to_numpy().astype(int)
        # Downcast so that NumPy can use its linear-time radix sort for narrow integer types.
        order = np.argsort(
            self.uses.astype(np.min_scalar_type(len(self.dictionary))), kind="stable"
        )
        self.lengths = np.bincount(self.uses)
        self.starts = self.lengths.cumsum() - self.lengths
        self.pages = list_parent_indices(tokens)[order]
        self.impacts = (
            np.ones(len(order))
            if impacts is None
            else pc.list_flatten(impacts).to_numpy()[order]
        )
        self._keys = self.uses[order] * self.n_pages + self.pages

    def terms(
        self, tokens: ArrowColumn, weights: ArrowColumn
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return each query's block-local token IDs and weights, dropping tokens that are not in the block."""
        token_ids = (
            pc.index_in(pc.list_flatten(tokens), self.dictionary)
            .fill_null(-1)
            .to_numpy()
            .astype(int)
        )
        queries = zip(split_lists(tokens, token_ids), split_lists(weights))
        return [
            (ids[ids >= 0], query_weights[ids >= 0]) for ids, query_weights in queries
        ]

    def totals(self, tokens: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return each page's sum of weight * impact over `tokens`, reading only their posting lists."""
        indices = concat_ranges(self.starts[tokens], self.lengths[tokens])
        return np.bincount(
            self.pages[indices],
            self.impacts[indices] * weights.repeat(self.lengths[tokens]),
            self.n_pages,
        )

    def impacts_on(self, tokens: np.ndarray, pages: np.ndarray) -> np.ndarray:
        """Return a token-by-page matrix of impacts, with zero where the page does not contain the token."""
        lookup_keys = tokens[:, None] * self.n_pages + pages
        indices = self._keys.searchsorted(lookup_keys).clip(max=len(self._keys) - 1)
        return np.where(self._keys[indices] == lookup_keys, self.impacts[indices], 0.0)


class BoundedScores(ABC):
    """Tile scores that are expensive to compute but have cheap upper bounds. Queries are identified by row index."""

    @abstractmethod
    def ceilings(self, row: int, min_score: float) -> np.ndarray:
        """Return an upper bound on each page's score. Pages that cannot reach `min_score` may get any value below it."""

    @abstractmethod
    def scores(self, row: int, pages: np.ndarray) -> np.ndarray:
        """Return the exact scores of the given pages."""

    def best(self, row: int, k: int, min_score: float) -> Entries:
        """Return the query's top `k` pages that reach `min_score`, breaking ties by lowest page index."""
        min_score = _relax_threshold(min_score)
        upper_bounds = self.ceilings(row, min_score)
        batch_size = TRIALS_PER_HIT * k
        pending = np.flatnonzero(upper_bounds >= min_score)
        pages = np.empty(0, int)
        scores = np.empty(0, np.float32)
        while batch_size := min(batch_size, len(pending), MAX_PAGES_PER_BATCH):
            pending = pending[np.argpartition(-upper_bounds[pending], batch_size - 1)]
            batch = np.sort(pending[:batch_size])
            pending = pending[batch_size:]
            pages = np.append(pages, batch)
            scores = np.append(scores, self.scores(row, batch).astype(np.float32))
            top_indices = np.lexsort((pages, -scores))[
                : min(k, np.count_nonzero(scores >= min_score))
            ]
            pages = pages[top_indices]
            scores = scores[top_indices]
            min_score = (
                max(min_score, _relax_threshold(scores[-1]))
                if len(pages) == k
                else min_score
            )
            pending = pending[upper_bounds[pending] >= min_score]
            batch_size = 4 * batch_size
        return Entries(np.full(len(pages), row), pages, scores)


def find_candidate_hits(
    queries: DataFrame,
    pages: DataFrame,
    scorer_factory: Callable[[pa.Table, pa.Table], BoundedScores],
    k: int,
    tiling: TilingConfig = TilingConfig(),
) -> DataFrame:
    """Return query_id, doc_id and score of the candidate hits, a superset of each query's top `k`.

    Each query must have a `least_score`, a known lower bound for its hits. It is raised as page blocks are processed.
    """
    if k < 1:
        raise InputError("k must be at least 1")

    def kernel(query_block: pa.Table, page_block: pa.Table) -> Iterator[pa.Table]:
        scorer = scorer_factory(query_block, page_block)
        min_scores = query_block[MIN_SCORE_COLUMN].to_numpy()
        entries = Entries.concatenate(
            scorer.best(row, k, min_score) for row, min_score in enumerate(min_scores)
        )
        yield entries.to_hits(query_block, page_block)

    hits = compare_all(queries, pages, kernel, hit_schema(queries, pages), tiling, k)
    return hits.withColumnRenamed("similarity", "score")


def _relax_threshold(threshold: float) -> np.float64:
    return np.float64(threshold) - _ROUNDING_TOLERANCE * abs(threshold)

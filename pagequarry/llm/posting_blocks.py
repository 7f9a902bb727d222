"""Cluster a shard's posting lists into blocks of similar documents, and search them with block-max pruning.

Query terms are ordered rarest first. A document only needs to be found in the posting list of the first query term it
contains, so a block's upper bound sums only that term and the later ones. The long posting lists of common terms
therefore have low bounds, and a block needs maxima only for its own term and those that follow it in some query.
"""

from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pagequarry.arrays import list_parent_indices
from pagequarry.llm.batches import lengths_to_offsets, run_lengths

DOCUMENTS_PER_BLOCK = 32
# Blocks store maxima for this many consecutive terms of a query. Later terms are bounded by the shard-level maxima.
MAX_SUMMARY_TERMS = 64

BLOCKED_LISTS_SCHEMA = "shard long, term long, members array<int>, block_sizes array<int>, maxima array<int>"
HITS_SCHEMA = "query long, doc_id long, score long"


class QueryBatch:
    """A batch of queries with their `terms` ordered rarest first, and the `weights` of all terms.

    `coordinates` maps each term to the terms for which its blocks store maxima.
    """

    def __init__(self, terms: Sequence[np.ndarray], weights: np.ndarray):
        weighted_terms = (
            query_terms[weights[query_terms] > 0] for query_terms in terms
        )
        self.terms = [
            query_terms[np.lexsort((query_terms, -weights[query_terms]))]
            for query_terms in weighted_terms
        ]
        self.weights = weights
        summary_terms = defaultdict(list)
        for query_terms in self.terms:
            for position, term in enumerate(query_terms.tolist()):
                summary_terms[term].append(
                    query_terms[position : position + MAX_SUMMARY_TERMS]
                )
        self.coordinates = {
            term: np.unique(np.concatenate(term_arrays))
            for term, term_arrays in summary_terms.items()
        }


class BlockedPostingList(NamedTuple):
    """A term's posting list ordered by block, with one row of maximum impacts per block."""

    members: np.ndarray
    block_sizes: np.ndarray
    maxima: np.ndarray


class Shard:
    """A shard's document-term impact matrix. An impact is the share of a term's weight a document scores, in millionths."""

    def __init__(self, vectors: pa.Table, queries: QueryBatch):
        vectors = vectors.sort_by("row")
        self.number = vectors["shard"][0]
        self.doc_ids = vectors["doc_id"].to_numpy()
        self.queries = queries
        terms, counts = (
            pc.list_flatten(vectors[name]).to_numpy().astype(np.int64)
            for name in ("terms", "counts")
        )
        doc_indices = list_parent_indices(vectors["terms"])
        self.impacts = np.zeros((len(vectors), len(queries.weights)), np.int32)
        self.impacts[doc_indices, terms] = (
            10**9
            * counts
            // (1000 * counts + vectors["damping"].to_numpy()[doc_indices])
        )
        self.ceilings = self.impacts.max(axis=0) * queries.weights

    def blocked_lists(self) -> pa.Table:
        """Build a blocked posting list, one per row, for each term that can contribute to a score in this shard."""
        terms = np.flatnonzero(self.ceilings)
        posting_lists = [self._cluster(term) for term in terms.tolist()]
        fields = {
            name: pa.array(
                [getattr(posting_list, name).ravel() for posting_list in posting_lists],
                pa.list_(pa.int32()),
            )
            for name in BlockedPostingList._fields
        }
        return pa.table(
            {"shard": pa.repeat(self.number, len(terms)), "term": terms, **fields}
        )

    def search(self, stored: pa.Table, thresholds: np.ndarray, k: int) -> pa.Table:
        """Return each query's top `k` documents among those that score at least its threshold."""
        fields = (
            (row.values.to_numpy() for row in stored[name])
            for name in BlockedPostingList._fields
        )
        posting_lists = dict(
            zip(stored["term"].to_pylist(), map(BlockedPostingList, *fields))
        )
        hits = [np.zeros((3, 0), np.int64)]
        for query_idx, (terms, threshold) in enumerate(
            zip(self.queries.terms, thresholds)
        ):
            upper_bounds = self.bounds(terms, posting_lists)
            candidates = np.flatnonzero(upper_bounds >= threshold)
            # Score the candidates with the highest bounds first, since they may raise the threshold and prune the rest.
            head, tail = np.split(
                candidates[np.argsort(-upper_bounds[candidates], kind="stable")],
                [4 * k],
            )
            top_k = self._best(self._score(head, terms), threshold, k)
            threshold = top_k[1, -1] if top_k.shape[1] == k else threshold
            top_k = self._best(
                np.hstack(
                    [top_k, self._score(tail[upper_bounds[tail] >= threshold], terms)]
                ),
                threshold,
                k,
            )
            hits.append(np.vstack([np.full(top_k.shape[1], query_idx), top_k]))
        return pa.table(dict(zip(("query", "doc_id", "score"), np.hstack(hits))))

    def bounds(
        self, terms: np.ndarray, posting_lists: dict[int, BlockedPostingList]
    ) -> np.ndarray:
        """Return an upper bound on each document's score: the highest bound of any block that contains it."""
        upper_bounds = np.zeros(len(self.doc_ids), np.int64)
        tail_bounds = np.pad(
            self.ceilings[terms][::-1].cumsum()[::-1], (0, MAX_SUMMARY_TERMS)
        )[MAX_SUMMARY_TERMS:]
        for position, term in enumerate(terms.tolist()):
            if term in posting_lists:
                members, block_sizes, maxima = posting_lists[term]
                summary_terms = terms[position : position + MAX_SUMMARY_TERMS]
                maxima = maxima.reshape(len(block_sizes), -1)[
                    :, self.queries.coordinates[term].searchsorted(summary_terms)
                ]
                block_bounds = (
                    maxima @ self.queries.weights[summary_terms] + tail_bounds[position]
                )
                upper_bounds[members] = np.maximum(
                    upper_bounds[members], block_bounds.repeat(block_sizes)
                )
        return upper_bounds

    def _cluster(self, term: int) -> BlockedPostingList:
        """Cluster a term's postings into blocks with one k-means assignment step, using evenly spaced members as centroids."""
        members = np.flatnonzero(self.impacts[:, term])
        coordinates = self.queries.coordinates[term]
        vectors = self.impacts[members[:, None], coordinates]
        points = np.multiply(
            vectors, self.queries.weights[coordinates], dtype=np.float32
        )
        centroids = points[::DOCUMENTS_PER_BLOCK]
        block_ids = (
            np.square(centroids).sum(axis=1) - 2 * points @ centroids.T
        ).argmin(axis=1)
        order = np.argsort(block_ids, kind="stable")
        block_sizes = run_lengths(block_ids[order])
        maxima = np.maximum.reduceat(
            vectors[order], lengths_to_offsets(block_sizes)[:-1]
        )
        return BlockedPostingList(
            members[order].astype(np.int32), block_sizes.astype(np.int32), maxima
        )

    def _score(self, doc_indices: np.ndarray, terms: np.ndarray) -> np.ndarray:
        return np.vstack(
            [
                self.doc_ids[doc_indices],
                self.impacts[doc_indices[:, None], terms] @ self.queries.weights[terms],
            ]
        )

    @staticmethod
    def _best(hits: np.ndarray, threshold: int, k: int) -> np.ndarray:
        """Return the top `k` distinct IDs scoring at least `threshold`, best first. Row 0 holds IDs and row 1 scores."""
        hits = hits[:, hits[1] >= threshold]
        hits = hits[:, np.lexsort((hits[0], -hits[1]))]
        return hits[:, np.sort(np.unique(hits[0], return_index=True)[1])[:k]]

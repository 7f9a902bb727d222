"""Exact vector search: every query is scored against every page, by inner product.

A null or empty vector scores 0, and vectors of unequal length are truncated to the shorter length. A pair is dropped
if any compared element is null, or if its score is NaN.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, collect_list, desc, pmod, struct, xxhash64
from pyspark.sql.types import FloatType, LongType, StructField, StructType

from pagequarry.arrays import split_lists
from pagequarry.errors import InputError
from pagequarry.operators.balance import lookup, top_k_per_group, with_group_aggregates
from pagequarry.operators.search.scoring import InnerProductScorer, ScorerType
from pagequarry.operators.search.selection import ThresholdSelector, TopKSelector
from pagequarry.operators.search.sweeps import MIN_SCORE_COLUMN, Kernel
from pagequarry.operators.search.tiles import TilingConfig, compare_all
from pagequarry.operators.vectors import score_pairs
from pagequarry.sources.scratch import materialize

# A query with more target pages to rank than this is split across multiple rows.
_TARGETS_PER_ROW = 128


def nearest_pages(
    queries: DataFrame,
    pages: DataFrame,
    k: int = 10,
    carry: Sequence[str] = (),
    scorer: ScorerType = InnerProductScorer,
    tiling: TilingConfig = TilingConfig(),
) -> DataFrame:
    """Return query_id, doc_id, similarity and rank for each query's top `k` pages, plus the page columns in `carry`."""
    kernel = _make_top_k_kernel(k, scorer, carry)
    return rank_hits(
        compare_all(
            queries, pages, kernel, hit_schema(queries, pages, carry), tiling, k
        ),
        k,
    )


def nearest_other_pages(
    pages: DataFrame,
    k: int,
    carry: Sequence[str] = (),
    tiling: TilingConfig = TilingConfig(),
) -> DataFrame:
    """Like `nearest_pages`, but use every page as a query and exclude self-matches."""
    queries = pages.select(col("doc_id").alias("query_id"), "embedding")
    kernel = _make_top_k_kernel(k + 1, InnerProductScorer, carry)
    hits = compare_all(
        queries, pages, kernel, hit_schema(queries, pages, carry), tiling, k + 1
    )
    return rank_hits(hits.filter(col("query_id") != col("doc_id")), k)


def pages_above_threshold(
    queries: DataFrame,
    pages: DataFrame,
    threshold: float,
    tiling: TilingConfig = TilingConfig(),
) -> DataFrame:
    """Return query_id, doc_id and similarity for every pair that scores at least `threshold`, with no row limit."""
    selector = ThresholdSelector(threshold)

    def kernel(query_block: pa.Table, page_block: pa.Table) -> Iterator[pa.Table]:
        # Every pair could meet the threshold, so yield the hits in small batches of queries.
        for candidates in InnerProductScorer(query_block, page_block).shortlists(
            selector
        ):
            yield selector.finish(candidates).to_hits(query_block, page_block)

    return compare_all(queries, pages, kernel, hit_schema(queries, pages), tiling)


def rank_in_collection(
    pairs: DataFrame,
    queries: DataFrame,
    pages: DataFrame,
    tiling: TilingConfig = TilingConfig(),
) -> DataFrame:
    """Return the similarity of each distinct input pair, and the page's rank among all pages for that query.

    This avoids a full sort: each tile counts the pages that outrank the target page, and the counts are summed.
    """
    scored = materialize(
        score_pairs(pairs.select("query_id", "doc_id"), queries, pages), "scored-pairs"
    )
    with_part_counts = with_group_aggregates(
        scored, ["query_id"], ceil(F.count("*") / _TARGETS_PER_ROW).alias("parts")
    )
    targets = with_part_counts.groupBy(
        "query_id", pmod(xxhash64("doc_id"), col("parts")).alias("part")
    ).agg(collect_list(struct("doc_id", "similarity")).alias("targets"))
    query_targets = materialize(
        lookup(targets, queries.select("query_id", "embedding"), ["query_id"], "inner"),
        "probes",
    )
    counts = compare_all(
        query_targets,
        pages,
        _rank_count_kernel,
        hit_schema(queries, pages).add("ahead", LongType()),
        tiling,
    )
    return counts.groupBy("query_id", "doc_id", "similarity").agg(
        (F.sum("ahead") + 1).alias("rank")
    )


def rank_hits(hits: DataFrame, k: int, score: str = "similarity") -> DataFrame:
    """Return each query's top `k` rows and their rank, by descending `score` with ties broken by ascending doc_id."""
    return top_k_per_group(hits, ["query_id"], [desc(score), "doc_id"], k)


def hit_schema(
    queries: DataFrame, pages: DataFrame, carry: Sequence[str] = ()
) -> StructType:
    """Build the output schema of a search kernel. Id columns keep their input types."""
    fields = [
        queries.schema["query_id"],
        *(pages.schema[name] for name in ("doc_id", *carry)),
    ]
    return StructType(
        [StructField(field.name, field.dataType) for field in fields]
    ).add("similarity", FloatType())


def _make_top_k_kernel(k: int, scorer: ScorerType, carry: Sequence[str]) -> Kernel:
    if k < 1:
        raise InputError("k must be at least 1")

    def kernel(queries: pa.Table, pages: pa.Table) -> Iterator[pa.Table]:
        min_scores = (
            queries[MIN_SCORE_COLUMN].to_numpy()
            if MIN_SCORE_COLUMN in queries.column_names
            else None
        )
        yield scorer(queries, pages).pick(TopKSelector(k), min_scores).to_hits(
            queries, pages, carry
        )

    return kernel


def _rank_count_kernel(queries: pa.Table, pages: pa.Table) -> Iterator[pa.Table]:
    page_ids = pages["doc_id"].to_numpy()
    for rows, scores in InnerProductScorer(queries, pages).tall_pieces():
        target_lists = queries["targets"].take(rows).combine_chunks()
        parent_indices, (doc_ids, similarities) = (
            pc.list_parent_indices(target_lists),
            target_lists.flatten().flatten(),
        )
        target_ids = doc_ids.to_numpy(zero_copy_only=False)
        starts, ends = np.searchsorted(page_ids, target_ids, "left"), np.searchsorted(
            page_ids, target_ids, "right"
        )
        targets = (
            split_lists(target_lists, values)
            for values in (similarities.to_numpy(), starts, ends)
        )
        counts = [
            count
            for query in zip(scores, *targets)
            for count in _count_higher_ranked_pages(*query)
        ]
        query_ids = queries["query_id"].take(rows).take(parent_indices)
        yield pa.table(
            {
                "query_id": query_ids,
                "doc_id": doc_ids,
                "similarity": similarities,
                "ahead": counts,
            }
        )


def _count_higher_ranked_pages(
    scores: np.ndarray, target_scores: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> list[int]:
    """Count the pages that outrank each target of one query. A target's own id spans [start, end) in `scores`.

    `scores` is scanned once. Only the scores at or above the lowest target score are then compared with each target.
    """
    candidate_indices = np.flatnonzero(scores >= np.fmin.reduce(target_scores))
    candidate_scores = scores[candidate_indices]
    # A page with a lower id wins a tie; one with a higher id needs a strictly higher score.
    return [
        np.count_nonzero(candidate_scores[:start] >= score)
        + np.count_nonzero(candidate_scores[end:] > score)
        for score, start, end in zip(
            target_scores,
            candidate_indices.searchsorted(starts),
            candidate_indices.searchsorted(ends),
        )
    ]

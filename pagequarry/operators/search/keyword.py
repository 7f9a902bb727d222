"""Exact BM25 ranking (Robertson and Zaragoza, 2009) over postings, with MaxScore pruning (Turtle and Flood, 1995).

Spark computes term frequencies per page and IDF weights over the whole collection. Queries are then scored against
pages block by block; see `postings`. Each query has a threshold, a lower bound on its k-th best score. Its
non-essential tokens, whose combined contribution cannot reach that threshold, generate no candidates, so the long
posting lists of common words are skipped. These tokens still contribute to the score of every candidate, and pruning
never drops a page that could be in the top k.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrays_zip,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    inline,
    lit,
    log1p,
    nullif,
    size,
    sort_array,
    struct,
    transform,
)

from pagequarry.functions.text import term_counts, tokenize
from pagequarry.operators.balance import (
    lookup,
    repartition_for_compute,
    top_k_per_group,
)
from pagequarry.operators.search.exact import rank_hits
from pagequarry.operators.search.postings import (
    BoundedScores,
    Postings,
    find_candidate_hits,
)
from pagequarry.operators.search.sweeps import MIN_SCORE_COLUMN
from pagequarry.operators.search.tiles import TilingConfig
from pagequarry.sources.scratch import materialize

# Tokens are skipped while their combined maximum contribution is below this fraction of the threshold. Any value up
# to 1 gives the same hits, but reading a posting is far cheaper than scoring a page, and every skipped token loosens
# the score upper bounds.
SKIPPED_POSTINGS_SHARE = 0.2

# Each query has a fixed overhead per block, so page blocks are larger than for vector search.
_TILING = TilingConfig(page_rows=2**14)


def bm25_search(
    queries: DataFrame,
    texts: DataFrame,
    k: int = 10,
    k1: float = 1.2,
    b: float = 0.75,
    tiling: TilingConfig = _TILING,
) -> DataFrame:
    """Return query_id, doc_id, score and rank for each query's top `k` pages among those that share a token with it."""
    return rank_hits(score_candidates(queries, texts, k, k1, b, tiling), k, "score")


def score_candidates(
    queries: DataFrame,
    texts: DataFrame,
    k: int,
    k1: float = 1.2,
    b: float = 0.75,
    tiling: TilingConfig = _TILING,
) -> DataFrame:
    """Return query_id, doc_id and score for the pairs that remain after pruning, including each query's top `k`."""
    pages, n_pages = _compute_page_impacts(texts, k1, b)
    return find_candidate_hits(
        _compute_query_weights(queries, _compute_token_weights(pages, n_pages, k)),
        pages,
        Bm25Scores,
        k,
        tiling,
    )


class Bm25Scores(BoundedScores):
    """BM25 scores, computed as the dot product of query weights and page impacts over their shared tokens."""

    def __init__(self, queries: pa.Table, pages: pa.Table):
        self.postings = Postings(pages["tokens"], pages["impacts"])
        self.greatest_impacts = np.maximum.reduceat(
            self.postings.impacts, self.postings.starts
        )
        self.terms = self.postings.terms(queries["tokens"], queries["weights"])

    def ceilings(self, row: int, threshold: float) -> np.ndarray:
        tokens, weights = self.terms[row]
        max_scores = weights * self.greatest_impacts[tokens]
        order = max_scores.argsort()
        n_non_essential = (
            max_scores[order].cumsum().searchsorted(SKIPPED_POSTINGS_SHARE * threshold)
        )
        non_essential = order[:n_non_essential]
        essential = order[n_non_essential:]
        partial_scores = self.postings.totals(tokens[essential], weights[essential])
        return np.where(
            partial_scores > 0,
            partial_scores + max_scores[non_essential].sum(),
            -np.inf,
        )

    def scores(self, row: int, pages: np.ndarray) -> np.ndarray:
        tokens, weights = self.terms[row]
        # cumsum adds in token order regardless of array shape, so identical pages get exactly equal scores.
        return (weights[:, None] * self.postings.impacts_on(tokens, pages)).cumsum(
            axis=0
        )[-1]


def _compute_page_impacts(
    texts: DataFrame, k1: float, b: float
) -> tuple[DataFrame, int]:
    """Return the non-empty pages with their `tokens` and `impacts` (BM25 term frequency factors), and their count."""
    tokens = col("tokens")
    length = nullif(col("length"), lit(0))
    corpus_stats = Observation()
    page_terms = (
        repartition_for_compute(texts)
        .select("doc_id", tokenize(col("text_ocr")).alias("tokens"))
        .select(
            "doc_id", size(tokens).alias("length"), term_counts(tokens).alias("terms")
        )
        .observe(
            corpus_stats,
            count(length).alias("n_pages"),
            avg(length).alias("mean_length"),
        )
    )
    non_empty_pages = materialize(page_terms, "page-terms").filter(col("length") > 0)
    length_norm = k1 * (
        1 - b + b * col("length") / (corpus_stats.get["mean_length"] or 1.0)
    )
    impacts = transform(
        "terms.count", lambda tf: (k1 + 1) * tf / (tf + length_norm)
    ).alias("impacts")
    return (
        non_empty_pages.select("doc_id", col("terms.token").alias("tokens"), impacts),
        corpus_stats.get["n_pages"],
    )


def _compute_token_weights(pages: DataFrame, n_pages: int, k: int) -> DataFrame:
    """Return each token's IDF `weight` and `kth_impact`, its k-th highest impact (null if in fewer than `k` pages)."""
    postings = pages.select(
        inline(arrays_zip("tokens", "impacts")).alias("token", "impact")
    )
    doc_freq = count("*")
    weights = postings.groupBy("token").agg(
        log1p((n_pages - doc_freq + 0.5) / (doc_freq + 0.5)).alias("weight")
    )
    kth_impacts = top_k_per_group(postings, ["token"], [desc("impact")], k).filter(
        col("rank") == k
    )
    kth_impacts = kth_impacts.select("token", col("impact").alias("kth_impact"))
    return materialize(
        weights.join(kth_impacts.hint("merge"), "token", "left"), "token-weights"
    )


def _compute_query_weights(queries: DataFrame, token_weights: DataFrame) -> DataFrame:
    """Return each query's sorted in-vocabulary `tokens`, their `weights` and its initial pruning threshold.

    The threshold is the highest score that `k` pages reach on a single query token.
    """
    query_tokens = queries.select(
        "query_id", explode(array_distinct(tokenize(col("query_text")))).alias("token")
    )
    query_terms = (
        lookup(query_tokens, token_weights, ["token"], "inner")
        .groupBy("query_id")
        .agg(
            sort_array(collect_list(struct("token", "weight"))).alias("terms"),
            coalesce(F.max(col("weight") * col("kth_impact")), lit(0.0)).alias(
                MIN_SCORE_COLUMN
            ),
        )
    )
    array_columns = {"tokens": col("terms.token"), "weights": col("terms.weight")}
    return materialize(
        query_terms.withColumns(array_columns).drop("terms"), "weighted-queries"
    )

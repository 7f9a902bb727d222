"""Refine an initial ranking with reranking, rank fusion or pseudo-relevance feedback."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    collect_list,
    lit,
    size,
    sort_array,
    struct,
    zip_with,
)

from pagequarry.frames import union_by_name
from pagequarry.functions.vectors import mean_pooling
from pagequarry.operators.relevance import PAIR_KEYS, get_best_ranks, top_k_hits
from pagequarry.operators.search.exact import nearest_pages, rank_hits
from pagequarry.operators.vectors import score_pairs
from pagequarry.sources.scratch import materialize


def rerank_by_vectors(
    hits: DataFrame, queries: DataFrame, pages: DataFrame, k: int = 10
) -> DataFrame:
    """Rerank `hits` by inner product and return each query's top `k`, with their best previous rank as old_rank."""
    return rank_hits(score_pairs(get_best_ranks(hits, "old_rank"), queries, pages), k)


def fuse_rankings(
    rankings: dict[str, DataFrame],
    k: int = 10,
    depth: int = 50,
    rank_constant: int = 60,
) -> DataFrame:
    """Combine the top `depth` hits of several rankings with reciprocal rank fusion (Cormack et al., 2009).

    Returns each query's top `k` pages with their fused score and one rank column named after each input ranking.
    """
    all_hits = union_by_name(
        top_k_hits(hits, depth).select(*PAIR_KEYS, col("rank").alias(name))
        for name, hits in rankings.items()
    )
    # A query has at most `depth` rows per ranking, so one shuffle on query_id can serve both aggregation and ranking.
    candidates = all_hits.repartition("query_id").groupBy(*PAIR_KEYS)
    score = sum(
        coalesce(1.0 / (col(name) + rank_constant), lit(0.0)) for name in rankings
    )
    scored = candidates.agg(*(F.min(name).alias(name) for name in rankings)).withColumn(
        "score", score.cast("float")
    )
    return rank_hits(scored, k, "score")


def search_with_feedback(
    queries: DataFrame,
    pages: DataFrame,
    k: int = 10,
    iterations: int = 2,
    feedback_pages: int = 3,
    weight: float = 0.5,
) -> DataFrame:
    """Search with pseudo-relevance feedback (Rocchio, 1971). Vectors must have the same dimension.

    Each iteration searches, then sets the query to its original vector plus `weight` times the centroid of its top
    pages. Page vectors are returned with the hits, avoiding a skewed join when every query retrieves the same page.
    """
    original_queries = queries.select("query_id", "embedding")
    current_queries = original_queries
    for _ in range(iterations):
        hits = nearest_pages(
            current_queries, pages, feedback_pages, carry=["embedding"]
        )
        ranked_embeddings = sort_array(collect_list(struct("rank", "embedding")))[
            "embedding"
        ]
        feedback = hits.groupBy("query_id").agg(ranked_embeddings.alias("best"))
        centroid = mean_pooling(col("best"), array_repeat(lit(1), size("best")))
        updated_embedding = zip_with(
            "embedding", centroid, lambda value, mean: value + weight * mean
        )
        current_queries = materialize(
            original_queries.join(feedback, "query_id").select(
                "query_id", updated_embedding.alias("embedding")
            ),
            "feedback",
        )
    return nearest_pages(current_queries, pages, k)

"""Join search hits with relevance judgments.

A query-page pair is relevant if any of its judgments scores above 0. Joins use the pair as a composite key, so a
heavily judged query or page is still distributed across all tasks.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_set,
    count,
    lit,
    size,
    sort_array,
)

from pagequarry.frames import union_by_name
from pagequarry.operators.balance import flag_existing_keys, lookup

PAIR_KEYS = ["query_id", "doc_id"]


def top_k_hits(hits: DataFrame, k: int) -> DataFrame:
    """Return the hits ranked 1 to `k`. Ranks are unique within a query, so each query has at most `k` rows."""
    return hits.filter(col("rank").between(1, k))


def get_best_ranks(hits: DataFrame, output_column: str = "rank") -> DataFrame:
    """Return the minimum rank for each (query_id, doc_id) pair."""
    return hits.groupBy(*PAIR_KEYS).agg(F.min("rank").alias(output_column))


def get_graded_pairs(judgments: DataFrame) -> DataFrame:
    """Return the maximum score for each (query_id, doc_id) pair, ignoring null keys and scores."""
    return (
        judgments.dropna(subset=[*PAIR_KEYS, "score"])
        .groupBy(*PAIR_KEYS)
        .agg(F.max("score").alias("score"))
    )


def get_relevant_pairs(judgments: DataFrame) -> DataFrame:
    """Return the maximum score for each relevant (query_id, doc_id) pair."""
    return get_graded_pairs(judgments.filter(col("score") > 0))


def flag_relevant(
    hits: DataFrame, judgments: DataFrame, long_lists: bool = False
) -> DataFrame:
    """Add an `is_relevant` flag (1 or 0) to each hit. Unjudged hits are kept, and duplicate judgments count once.

    Set `long_lists` to use a skew-aware join unless the hits are truncated at some rank. Without a cutoff, one pair
    can appear in any number of rows.
    """
    relevant = get_relevant_pairs(judgments).select(
        *PAIR_KEYS, lit(1).alias("is_relevant")
    )
    joined = (
        lookup(hits, relevant, PAIR_KEYS, bounded_by=judgments)
        if long_lists
        else hits.join(relevant, PAIR_KEYS, "left")
    )
    return joined.withColumn("is_relevant", coalesce("is_relevant", lit(0)))


def consolidate_judgments(
    judgments: DataFrame, queries: DataFrame, texts: DataFrame
) -> DataFrame:
    """Aggregate judgments per pair: count, maximum score, and flags for relevance, conflicting scores and known ids."""
    pairs = (
        judgments.dropna(subset=PAIR_KEYS)
        .groupBy(*PAIR_KEYS)
        .agg(
            count("*").alias("n_judgments"),
            F.max("score").alias("score"),
            coalesce(F.max("score") > 0, lit(False)).alias("is_relevant"),
            coalesce(F.min("score") < F.max("score"), lit(False)).alias("has_conflict"),
        )
    )
    pairs = flag_existing_keys(
        pairs, queries, "query_id", "known_query", counted_in=judgments
    )
    return flag_existing_keys(
        pairs, texts, "doc_id", "known_page", counted_in=judgments
    )


def find_null_key_judgments(judgments: DataFrame) -> DataFrame:
    """Return the judgments with a null query_id or doc_id, which can never match a hit."""
    return judgments.filter(col("query_id").isNull() | col("doc_id").isNull())


def build_unjudged_pool(
    runs: Mapping[str, DataFrame], judgments: DataFrame, depth: int = 10
) -> DataFrame:
    """Return the unjudged pairs in the top `depth` ranks of any run, with the names of the runs that retrieved them.

    Unjudged hits count as irrelevant, so a run that retrieves new pages is underrated until these pairs are judged.
    """
    run_hits = union_by_name(
        top_k_hits(hits, depth).select(*PAIR_KEYS, "rank", lit(name).alias("run"))
        for name, hits in runs.items()
    )
    run_names = sort_array(collect_set("run"))
    pool = run_hits.groupBy(*PAIR_KEYS).agg(
        F.min("rank").alias("best_rank"),
        size(run_names).alias("n_runs"),
        array_join(run_names, ",").alias("runs"),
    )
    return pool.join(get_graded_pairs(judgments), PAIR_KEYS, "left_anti")

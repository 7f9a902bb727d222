"""Incrementally update exact search results after pages change, without a full recompute."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from pagequarry.operators.balance import flag_existing_keys
from pagequarry.operators.search.exact import nearest_pages, rank_hits
from pagequarry.sources.scratch import materialize


class RefreshedHits(NamedTuple):
    """The complete refreshed hits, and the number of queries that had to be rerun against the whole collection."""

    hits: DataFrame
    searched_again: int


def refresh_hits(
    old_hits: DataFrame,
    queries: DataFrame,
    pages: DataFrame,
    changed_ids: DataFrame,
    k: int,
) -> RefreshedHits:
    """Update a previous `nearest_pages` result, given the ids of the inserted, updated and deleted pages.

    Queries are scored against the changed pages only, and the results are merged with the old hits on unchanged pages.
    Every other page ranks below the old k-th hit, so a query is rerun only if it had `k` hits and its k-th hit is now
    worse or missing. The result matches a full recompute.
    """
    unchanged_hits = (
        flag_existing_keys(old_hits, changed_ids, "doc_id", "has_changed")
        .filter("not has_changed")
        .drop("has_changed", "rank")
    )
    changed_hits = nearest_pages(
        queries,
        materialize(pages.join(changed_ids, "doc_id", "left_semi"), "changed-pages"),
        k,
    )
    merged = materialize(
        rank_hits(changed_hits.drop("rank").unionByName(unchanged_hits), k),
        "merged-hits",
    )

    def get_kth_sort_keys(hits: DataFrame, output_column: str) -> DataFrame:
        sort_key = struct((-col("similarity")).alias("distance"), "doc_id")
        return hits.filter(col("rank") == k).select(
            "query_id", sort_key.alias(output_column)
        )

    cutoffs = get_kth_sort_keys(old_hits, "before").join(
        get_kth_sort_keys(merged, "after"), "query_id", "left"
    )
    stale_queries = cutoffs.filter(
        col("after").isNull() | (col("after") > col("before"))
    )
    stale_queries = materialize(
        queries.join(stale_queries, "query_id", "left_semi"), "doubtful-queries"
    )
    if not (n_stale := stale_queries.count()):
        return RefreshedHits(merged, 0)
    valid_hits = merged.join(stale_queries.select("query_id"), "query_id", "left_anti")
    return RefreshedHits(
        materialize(
            valid_hits.unionByName(nearest_pages(stale_queries, pages, k)), "new-hits"
        ),
        n_stale,
    )

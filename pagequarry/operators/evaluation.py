"""Search quality metrics. Result lists are truncated at a rank cutoff first, so per-query groups stay small."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    avg,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    desc,
    explode,
    floor,
    greatest,
    lag,
    least,
    lit,
    log2,
    row_number,
    sequence,
    size,
    try_divide,
    when,
)

from pagequarry.frames import select_constants, union_by_name
from pagequarry.operators.balance import top_k_per_group
from pagequarry.operators.relevance import (
    PAIR_KEYS,
    get_best_ranks,
    flag_relevant,
    get_relevant_pairs,
    top_k_hits,
)
from pagequarry.operators.search.exact import nearest_other_pages


def precision_at_k(hits: DataFrame, judgments: DataFrame, k: int = 10) -> DataFrame:
    """Return query_id, relevant_retrieved, k_retrieved and precision_at_<k> for each query with a hit.

    The denominator is the number of hits returned, so a short list is not penalized. An unjudged query scores 0.
    """
    flagged = flag_relevant(top_k_hits(hits, k), judgments)
    return flagged.groupBy("query_id").agg(*_precision_columns(col("is_relevant"), k))


def mean_precision(metrics: DataFrame, k: int = 10) -> DataFrame:
    """Return one row with the unweighted mean_precision across queries, which is null if there are none."""
    return metrics.agg(avg(f"precision_at_{k}").alias("mean_precision"))


def label_precision(vectors: DataFrame, k: int = 10) -> DataFrame:
    """Compute leave-one-out precision for rows of doc_id, embedding and label. Hits with the same label are relevant."""
    labelled = vectors.filter(col("label").isNotNull())
    hits = nearest_other_pages(labelled, k, carry=["label"]).select(
        "query_id", col("label").alias("hit_label")
    )
    query_labels = labelled.select(col("doc_id").alias("query_id"), "label")
    is_relevant = (col("hit_label") == col("label")).cast("int")
    return (
        hits.join(query_labels, "query_id")
        .groupBy("query_id", "label")
        .agg(*_precision_columns(is_relevant, k))
    )


def ranking_quality(hits: DataFrame, judgments: DataFrame, k: int = 10) -> DataFrame:
    """Compute n_relevant, recall, reciprocal_rank, average_precision and graded ndcg at `k` for each query.

    Only queries with a relevant page are included. A duplicate page counts only at its best rank.
    """
    relevant_pairs = get_relevant_pairs(judgments)
    rank = col("rank")
    dcg = F.sum(col("score") / log2(rank + 1))
    retrieved_stats = (
        get_best_ranks(top_k_hits(hits, k))
        .join(relevant_pairs, PAIR_KEYS)
        .withColumn(
            "found_so_far",
            row_number().over(Window.partitionBy("query_id").orderBy(rank)),
        )
        .groupBy("query_id")
        .agg(
            count("*").alias("n_found"),
            (1 / F.min(rank)).alias("reciprocal_rank"),
            F.sum(col("found_so_far") / rank).alias("precision_sum"),
            dcg.alias("gain"),
        )
    )
    relevant_counts = relevant_pairs.groupBy("query_id").agg(
        count("*").alias("n_relevant")
    )
    ideal_dcg = (
        top_k_per_group(relevant_pairs, ["query_id"], [desc("score")], k)
        .groupBy("query_id")
        .agg(dcg.alias("ideal"))
    )
    return (
        relevant_counts.join(ideal_dcg, "query_id")
        .join(retrieved_stats, "query_id", "left")
        .fillna(0, ["n_found", "reciprocal_rank", "precision_sum", "gain"])
        .select(
            "query_id",
            "n_relevant",
            (col("n_found") / col("n_relevant")).alias("recall"),
            "reciprocal_rank",
            (col("precision_sum") / col("n_relevant")).alias("average_precision"),
            (col("gain") / col("ideal")).alias("ndcg"),
        )
    )


def quality_by_cutoff(
    hits: DataFrame, judgments: DataFrame, max_k: int = 50
) -> DataFrame:
    """Return k, mean_precision, mean_recall and hit_rate for each cutoff from 1 to `max_k`.

    Each hit contributes a delta to its query's metrics. The deltas are aggregated by rank and then summed
    cumulatively, which avoids duplicating the hits for every cutoff.
    """
    queries = hits.select("query_id").distinct()
    relevant_counts = (
        get_relevant_pairs(judgments)
        .groupBy("query_id")
        .agg(count("*").alias("n_relevant"))
    )
    n_queries = queries.agg(count("*")).scalar()
    n_answerable = (
        relevant_counts.join(queries, "query_id", "left_semi").agg(count("*")).scalar()
    )

    is_relevant = col("is_relevant")
    rank_window = Window.partitionBy("query_id").orderBy("rank")
    is_first_occurrence = (
        row_number().over(Window.partitionBy(*PAIR_KEYS).orderBy("rank")) == 1
    )
    deltas = (
        flag_relevant(top_k_hits(hits, max_k), judgments)
        .withColumns(
            {
                "precision": avg(is_relevant).over(rank_window),
                "found": F.sum(is_relevant).over(rank_window),
            }
        )
        .withColumn(
            "precision_step",
            col("precision") - lag("precision", 1, 0.0).over(rank_window),
        )
        .withColumn("recalled", when(is_first_occurrence, is_relevant))
        .join(relevant_counts, "query_id")
        .groupBy(col("rank").alias("k"))
        .agg(
            F.sum("precision_step").alias("precision"),
            F.sum(col("recalled") / col("n_relevant")).alias("recall"),
            count_if((is_relevant == 1) & (col("found") == 1)).alias("answered"),
        )
    )

    def mean_at_cutoff(delta_col: str, query_count: Column) -> Column:
        return try_divide(
            F.sum(coalesce(delta_col, lit(0.0))).over(Window.orderBy("k")), query_count
        )

    cutoffs = hits.sparkSession.range(1, max_k + 1, numPartitions=1).select(
        col("id").cast("int").alias("k")
    )
    return cutoffs.join(deltas, "k", "left").select(
        "k",
        mean_at_cutoff("precision", n_queries).alias("mean_precision"),
        mean_at_cutoff("recall", n_answerable).alias("mean_recall"),
        mean_at_cutoff("answered", n_queries).alias("hit_rate"),
    )


def threshold_curve(judged_pairs: DataFrame, steps_per_unit: int = 20) -> DataFrame:
    """Compute counts, precision and recall of pairs with a `similarity` and a `score`, at thresholds from -1 to 1."""
    bin_index = floor(
        least(col("similarity").cast("double") * steps_per_unit, lit(steps_per_unit))
    )
    # Pairs below the lowest threshold go in an underflow bin, so they still count towards the recall denominator.
    binned_pairs = judged_pairs.select(
        greatest(bin_index, lit(-steps_per_unit - 1)).alias("place"), "score"
    )
    all_bins = select_constants(
        judged_pairs.sparkSession,
        explode(sequence(lit(-steps_per_unit), lit(steps_per_unit))),
    )
    by_bin = union_by_name([binned_pairs, all_bins.toDF("place")]).groupBy("place")
    cumulative_window = Window.orderBy(desc("place"))
    n_relevant = count_if(col("score") > 0)
    counts = by_bin.agg(
        F.sum(count("score")).over(cumulative_window).alias("n_pairs"),
        F.sum(n_relevant).over(cumulative_window).alias("n_relevant"),
        F.sum(n_relevant).over(Window.partitionBy()).alias("all_relevant"),
    )
    return counts.filter(col("place") >= -steps_per_unit).select(
        (col("place") / steps_per_unit).alias("threshold"),
        "n_pairs",
        "n_relevant",
        try_divide("n_relevant", "n_pairs").alias("precision"),
        try_divide("n_relevant", "all_relevant").alias("recall"),
    )


def compare_runs(
    old_hits: DataFrame, new_hits: DataFrame, judgments: DataFrame, k: int = 10
) -> DataFrame:
    """Compare two runs per query: each run's precision at `k`, their delta, and n_shared, the pages in both lists."""
    old_top_k, new_top_k = (
        top_k_hits(hits, k).select(*PAIR_KEYS, lit(is_new).alias("is_new"))
        for hits, is_new in ((old_hits, False), (new_hits, True))
    )
    is_new = col("is_new")
    old_pages, new_pages = (
        collect_set(when(in_run, col("doc_id"))) for in_run in (~is_new, is_new)
    )
    old_precision, new_precision = (
        avg(when(in_run, col("is_relevant"))) for in_run in (~is_new, is_new)
    )
    return (
        flag_relevant(old_top_k.unionByName(new_top_k), judgments)
        .groupBy("query_id")
        .agg(
            old_precision.alias("old_precision"),
            new_precision.alias("new_precision"),
            (new_precision - old_precision).alias("delta"),
            size(array_intersect(old_pages, new_pages)).alias("n_shared"),
        )
    )


def leaderboard(
    runs: Mapping[str, DataFrame], judgments: DataFrame, k: int = 10
) -> DataFrame:
    """Average the `ranking_quality` metrics for each named run. Queries missing from a run score 0."""
    query_metrics = union_by_name(
        ranking_quality(hits, judgments, k).withColumn("run", lit(name))
        for name, hits in runs.items()
    )
    metric_cols = ("recall", "reciprocal_rank", "average_precision", "ndcg")
    return query_metrics.groupBy("run").agg(
        count("*").alias("n_queries"),
        avg((col("recall") > 0).cast("int")).alias("hit_rate"),
        *(avg(metric).alias(f"mean_{metric}") for metric in metric_cols),
    )


def _precision_columns(is_relevant: Column, k: int) -> list[Column]:
    return [
        F.sum(is_relevant).alias("relevant_retrieved"),
        count("*").alias("k_retrieved"),
        (F.sum(is_relevant) / count("*")).alias(f"precision_at_{k}"),
    ]

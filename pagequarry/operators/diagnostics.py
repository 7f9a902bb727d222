"""Search diagnostics: pipeline coverage, causes of misses, page exposure and validation of stored runs."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    last,
    lit,
    max_by,
    min_by,
    stddev_pop,
    when,
    xxhash64,
)

from pagequarry.frames import union_by_name
from pagequarry.functions.numbers import finite_or_null
from pagequarry.functions.text import has_text, ocr_status
from pagequarry.functions.vectors import has_elements
from pagequarry.operators.balance import flag_existing_keys, lookup
from pagequarry.operators.relevance import (
    PAIR_KEYS,
    get_best_ranks,
    flag_relevant,
    get_graded_pairs,
    get_relevant_pairs,
    top_k_hits,
)
from pagequarry.operators.vectors import score_pairs

# Long result lists are validated in segments of this many ranks.
RANKS_PER_SEGMENT = 16_384


def stage_coverage(
    scans: DataFrame,
    texts: DataFrame,
    vectors: DataFrame,
    judgments: DataFrame,
    hits: DataFrame,
) -> DataFrame:
    """Count the pages found in any input table (n_pages) by the combination of pipeline stages they reached."""
    stage_checks = {
        "has_scan": (scans, lit(True)),
        "has_text": (texts, has_text(col("text_ocr"))),
        "has_vector": (vectors, has_elements(col("embedding"))),
        "is_relevant": (judgments, col("score") > 0),
        "is_retrieved": (hits, lit(True)),
    }
    stage_rows = union_by_name(
        df.select("doc_id", condition.alias(flag))
        for flag, (df, condition) in stage_checks.items()
    )
    flags = [coalesce(bool_or(flag), lit(False)).alias(flag) for flag in stage_checks]
    pages = stage_rows.filter(col("doc_id").isNotNull()).groupBy("doc_id").agg(*flags)
    return pages.groupBy(*stage_checks).agg(count("*").alias("n_pages"))


def explain_misses(
    judgments: DataFrame,
    hits: DataFrame,
    texts: DataFrame,
    vectors: DataFrame,
    k: int = 10,
) -> DataFrame:
    """Return each relevant pair's best_rank and cause: 'found' if in the top `k`, otherwise the first failed stage."""
    pairs = get_relevant_pairs(judgments).select(*PAIR_KEYS)
    pairs = flag_existing_keys(
        pairs,
        hits.select("query_id").distinct(),
        "query_id",
        "was_run",
        counted_in=judgments,
    )
    statuses = texts.select("doc_id", ocr_status(col("text_ocr")).alias("status"))
    pairs = lookup(pairs, statuses, ["doc_id"], counted_in=judgments)
    embedded = vectors.filter(has_elements(col("embedding")))
    pairs = flag_existing_keys(
        pairs, embedded, "doc_id", "has_vector", counted_in=judgments
    )
    best_rank = col("best_rank")
    status = col("status")
    cause = (
        when(best_rank <= k, "found")
        .when(best_rank > k, "ranked_low")
        .when(~col("was_run"), "query_not_run")
        .when(status.isNull(), "no_text")
        .when(status == "error", "ocr_error")
        .when(status == "empty", "ocr_empty")
        .when(~col("has_vector"), "no_vector")
        .otherwise("not_retrieved")
    )
    return pairs.join(get_best_ranks(hits, "best_rank"), PAIR_KEYS, "left").select(
        *PAIR_KEYS, best_rank, cause.alias("cause")
    )


def page_exposure(
    hits: DataFrame, texts: DataFrame, judgments: DataFrame, k: int = 10
) -> DataFrame:
    """Return the text, query count, relevant count, best rank and query share of each page in any top `k`."""
    top_hits = top_k_hits(hits, k)
    page_stats = (
        flag_relevant(get_best_ranks(top_hits), judgments)
        .groupBy("doc_id")
        .agg(
            count("*").alias("n_queries"),
            F.sum("is_relevant").alias("n_relevant"),
            F.min("rank").alias("best_rank"),
        )
    )
    query_share = col("n_queries") / top_hits.agg(count_distinct("query_id")).scalar()
    return page_stats.join(texts, "doc_id", "left").select(
        "doc_id",
        "text_ocr",
        "n_queries",
        "n_relevant",
        "best_rank",
        query_share.alias("query_share"),
    )


def similarity_per_grade(
    judgments: DataFrame, queries: DataFrame, pages: DataFrame
) -> DataFrame:
    """Compute the count, mean, standard deviation and range of judged pairs' similarity for each relevance grade."""
    return (
        score_pairs(get_graded_pairs(judgments), queries, pages)
        .groupBy(col("score").alias("grade"))
        .agg(
            count("*").alias("n_pairs"),
            avg("similarity").alias("mean_similarity"),
            stddev_pop("similarity").alias("std_similarity"),
            F.min("similarity").alias("min_similarity"),
            F.max("similarity").alias("max_similarity"),
        )
    )


def validate_result_lists(
    hits: DataFrame,
    queries: DataFrame,
    texts: DataFrame,
    stretch: int = RANKS_PER_SEGMENT,
) -> DataFrame:
    """Check each query's results for rank gaps, duplicate pages, invalid or out-of-order scores, and unknown IDs."""
    pair_counts = hits.groupBy(*PAIR_KEYS).agg(count("*").alias("times"))
    occurrences = col("times")
    page_checks = (
        flag_existing_keys(pair_counts, texts, "doc_id", "known_page", counted_in=hits)
        .groupBy("query_id")
        .agg(
            F.sum(occurrences - 1).alias("n_repeated"),
            F.sum(when(col("known_page"), 0).otherwise(occurrences)).alias(
                "n_unknown_pages"
            ),
        )
    )
    known_queries = queries.select("query_id", lit(True).alias("known"))
    return (
        _check_rank_order(hits, stretch)
        .join(page_checks, "query_id")
        .join(known_queries, "query_id", "left")
        .select(
            "query_id",
            "n_hits",
            "ranks_complete",
            "n_repeated",
            "n_bad_scores",
            "n_out_of_order",
            "n_unknown_pages",
            col("known").isNotNull().alias("known_query"),
        )
    )


def estimate_distinct_counts(
    hits: DataFrame, judgments: DataFrame, precision_bits: int = 15
) -> DataFrame:
    """Return exact row counts and approximate distinct query, page and pair counts for 'hits', 'judgments' and 'both'.

    Each table is scanned once into HyperLogLog sketches, with a standard error of about 0.6% by default, and the
    sketches are merged for 'both'.
    """
    query_id = col("query_id")
    doc_id = col("doc_id")
    key_hashes = {
        "n_queries": when(query_id.isNotNull(), xxhash64(query_id)),
        "n_docs": when(doc_id.isNotNull(), xxhash64(doc_id)),
        "n_pairs": when(
            query_id.isNotNull() & doc_id.isNotNull(), xxhash64(query_id, doc_id)
        ),
    }

    def build_sketches(df: DataFrame, source: str) -> DataFrame:
        sketches = (
            hll_sketch_agg(key_hash, precision_bits).alias(name)
            for name, key_hash in key_hashes.items()
        )
        summary = df.agg(count("*").alias("n_rows"), *sketches)
        return summary.withColumn("source", explode(lit([source, "both"])))

    estimates = (
        hll_sketch_estimate(hll_union_agg(name)).alias(name) for name in key_hashes
    )
    sketches_df = build_sketches(hits, "hits").unionByName(
        build_sketches(judgments, "judgments")
    )
    return sketches_df.groupBy("source").agg(
        F.sum("n_rows").alias("n_rows"), *estimates
    )


def _check_rank_order(hits: DataFrame, stretch: int) -> DataFrame:
    """Run the order-dependent checks within each segment of `stretch` ranks, then across segment boundaries."""
    score, rank = col("score"), col("rank")
    scored_rank = when(score.isNotNull(), rank)

    def previous_non_null(
        column: str, partition_cols: list[str], order_col: str
    ) -> Column:
        preceding_window = (
            Window.partitionBy(*partition_cols)
            .orderBy(order_col)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return last(column, ignorenulls=True).over(preceding_window)

    segments = (
        hits.withColumns(
            {
                "score": finite_or_null(col("similarity")),
                "stretch": floor(rank / stretch),
            }
        )
        .withColumn(
            "rises", score > previous_non_null("score", ["query_id", "stretch"], "rank")
        )
        .groupBy("query_id", "stretch")
        .agg(
            count("*").alias("hits"),
            count(score).alias("scores"),
            count_if("rises").alias("rises"),
            F.min(rank).alias("first_rank"),
            F.max(rank).alias("last_rank"),
            min_by(score, scored_rank).alias("first_score"),
            max_by(score, scored_rank).alias("last_score"),
        )
    )
    return (
        segments.withColumn(
            "starts_higher",
            col("first_score")
            > previous_non_null("last_score", ["query_id"], "stretch"),
        )
        .groupBy("query_id")
        .agg(
            F.sum("hits").alias("n_hits"),
            ((F.min("first_rank") == 1) & (F.max("last_rank") == F.sum("hits"))).alias(
                "ranks_complete"
            ),
            (F.sum("hits") - F.sum("scores")).alias("n_bad_scores"),
            (F.sum("rises") + count_if("starts_higher")).alias("n_out_of_order"),
        )
    )

"""Inspect OCR texts and search results: quality counts, lookups and drill-down tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, count, count_if, explode, first, lit
from pyspark.sql.types import ArrayType

from pagequarry.frames import select_constants, union_by_name
from pagequarry.functions.text import (
    ocr_status,
    query_label,
    split_query_label,
    summarize_text,
)
from pagequarry.operators.balance import (
    lookup,
    lookup_bucketed,
    top_n_with_position,
    materialize_if_large,
)
from pagequarry.operators.evaluation import precision_at_k
from pagequarry.operators.relevance import flag_relevant
from pagequarry.sources.sizes import measure_sizes


def status_counts(status: Column) -> list[Column]:
    """Return the n_ok, n_empty and n_error aggregate expressions for an OCR status column."""
    return [
        count_if(status == name).alias(f"n_{name}") for name in ("ok", "empty", "error")
    ]


def ocr_quality(texts: DataFrame) -> DataFrame:
    """Return a single row with n_pages and the page count for each OCR status."""
    statuses = texts.select(ocr_status(col("text_ocr")).alias("status"))
    return statuses.agg(count("*").alias("n_pages"), *status_counts(col("status")))


def page_snippets(texts: DataFrame) -> DataFrame:
    """Return doc_id, status and snippet for every page."""
    text = col("text_ocr")
    return texts.select(
        "doc_id",
        ocr_status(text).alias("status"),
        summarize_text(text).alias("snippet"),
    )


def id_matches(pattern: str) -> Column:
    """Return whether doc_id contains a case-insensitive match for a regular expression.

    Leading and trailing whitespace is stripped from the pattern, so a blank pattern matches every id.
    """
    return col("doc_id").cast("string").rlike(f"(?iUd){pattern.strip()}")


def search_doc_ids(texts: DataFrame, pattern: str, limit: int = 5000) -> DataFrame:
    """Return the first `limit` ids that match `pattern` (see `id_matches`), with the total match count."""
    matches = materialize_if_large(
        texts.select("doc_id").filter(id_matches(pattern)), "matching-ids"
    )
    return top_n_with_position(matches, ["doc_id"], limit).withColumn(
        "n_matches", matches.agg(count("*")).scalar()
    )


def look_up_pages(texts: DataFrame, doc_ids: Sequence[str]) -> DataFrame:
    """Return doc_id, text_ocr and status for each distinct requested id. Unknown ids get the status 'missing'."""
    unique_ids = list(dict.fromkeys(doc_ids))
    id_array = lit(unique_ids).cast(ArrayType(texts.schema["doc_id"].dataType))
    requested = select_constants(texts.sparkSession, explode(id_array).alias("doc_id"))
    # Safe to broadcast: at most one row per requested id.
    matched = texts.filter(col("doc_id").isin(unique_ids)).withColumn(
        "status", ocr_status(col("text_ocr"))
    )
    return requested.join(broadcast(matched), "doc_id", "left").fillna(
        {"status": "missing"}
    )


def get_query_hits(
    hits: DataFrame,
    queries: DataFrame,
    judgments: DataFrame,
    query_id: str,
    k: int = 10,
) -> DataFrame:
    """Return one query's top `k` stored hits in rank order, each with the query's text and Precision@10."""
    query_hits, query, query_judgments = (
        table.filter(col("query_id") == query_id)
        for table in (hits, queries, judgments)
    )
    text = query.agg(first("query_text")).scalar()
    precision = (
        precision_at_k(query_hits, query_judgments)
        .agg(first("precision_at_10"))
        .scalar()
    )
    top_hits = query_hits.orderBy("rank").limit(k)
    return top_hits.select(
        "rank",
        "doc_id",
        "similarity",
        text.alias("query_text"),
        precision.alias("precision_at_10"),
    )


def label_queries(queries: DataFrame) -> DataFrame:
    """Return each query's display label, along with the id and text parsed back from that label."""
    parsed_id, parsed_text = split_query_label(col("label"))
    labelled = queries.select(
        "query_id", query_label(col("query_id"), col("query_text")).alias("label")
    )
    return labelled.withColumns({"parsed_id": parsed_id, "parsed_text": parsed_text})


def enrich_hits(
    hits: DataFrame,
    queries: DataFrame,
    texts: DataFrame,
    judgments: DataFrame,
    in_buckets: bool = False,
) -> DataFrame:
    """Enrich each hit with its query's text and Precision@10, its page's text and snippet, and a relevance flag.

    Set `in_buckets` if `texts` is bucketed by doc_id to avoid shuffling it.
    """
    hit_texts = texts.join(
        materialize_if_large(hits.select("doc_id").distinct(), "hit-pages"),
        "doc_id",
        "left_semi",
    )
    pages = hit_texts.select(
        "doc_id", "text_ocr", summarize_text(col("text_ocr")).alias("snippet")
    )
    query_details = queries.join(precision_at_k(hits, judgments), "query_id", "full")
    query_details = query_details.select("query_id", "query_text", "precision_at_10")
    # A snippet is at most slightly longer than its text, so the text stands in for it in the size estimate.
    query_size_bound = union_by_name([queries, hits])
    page_size_bound = texts.withColumn("snippet", col("text_ocr"))
    measure_sizes(judgments, query_size_bound, page_size_bound)
    enriched = flag_relevant(hits, judgments, long_lists=True)
    enriched = lookup(
        enriched,
        query_details,
        ["query_id"],
        counted_in=hits,
        bounded_by=query_size_bound,
    )
    # Join the page texts last so that they are never shuffled once per hit.
    if in_buckets:
        enriched = lookup_bucketed(enriched, pages, "doc_id", counted_in=hits)
    else:
        enriched = lookup(
            enriched, pages, ["doc_id"], counted_in=hits, bounded_by=page_size_bound
        )
    added_columns = [
        "query_text",
        "text_ocr",
        "snippet",
        "is_relevant",
        "precision_at_10",
    ]
    return enriched.fillna({"snippet": ""}).select(
        "query_id", "rank", "doc_id", "similarity", *added_columns
    )

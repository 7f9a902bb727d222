"""Jobs that search pages and score the results against relevance judgments."""

from functools import partial

from pyspark.sql import SparkSession
from pyspark.sql.functions import avg, col, count, count_if

from pagequarry.concurrency import run_concurrently
from pagequarry.functions.vectors import l2_normalize
from pagequarry.operators.evaluation import precision_at_k
from pagequarry.operators.image_embedding import ImageEmbedder
from pagequarry.operators.ocr import OcrEngine, deduplicate_scans
from pagequarry.operators.relevance import (
    consolidate_judgments,
    find_null_key_judgments,
)
from pagequarry.operators.search.exact import nearest_pages
from pagequarry.operators.text_embedding import TextEmbedder
from pagequarry.plans import JobMetrics, report
from pagequarry.plans.embedding import embed_queries, embed_texts
from pagequarry.plans.ocr import recognise_scans
from pagequarry.sources import tables
from pagequarry.sources.datasets import (
    write_datasets,
    write_with_metrics,
    write_parquet,
)
from pagequarry.sources.filesystem import join


def search_pages(
    spark: SparkSession, query_vectors: str, page_vectors: str, output: str, k: int = 10
) -> JobMetrics:
    """Write each query's `k` nearest pages by exact search: query_id, doc_id, similarity, rank."""
    queries_df = tables.read_query_vectors(spark, query_vectors)
    pages_df = tables.read_page_vectors(spark, page_vectors)
    search_job = partial(write_parquet, nearest_pages(queries_df, pages_df, k), output)
    n_pages, n_queries, n_hits = run_concurrently(
        spark, [pages_df.count, queries_df.count, search_job]
    )
    return report("search", pages=n_pages, queries=n_queries, hits=n_hits)


def score_results(
    spark: SparkSession, results: str, judgments: str, output: str, k: int = 10
) -> JobMetrics:
    """Write each query's precision at `k`, and report the unweighted mean across queries."""
    metrics_df = precision_at_k(
        tables.read_hits(spark, results), tables.read_judgments(spark, judgments), k
    )
    mean_precision = avg(f"precision_at_{k}")
    return report(
        "evaluation",
        **write_with_metrics(
            metrics_df, output, queries_scored=count("*"), mean_precision=mean_precision
        ),
    )


def evaluate_retrieval(
    spark: SparkSession,
    query_vectors: str,
    page_vectors: str,
    judgments: str,
    output: str,
    k: int = 10,
) -> JobMetrics:
    """Run an exact search and score the saved hits. Writes results and metrics under `output`."""
    # Fail fast on invalid judgments, before running the search.
    tables.read_judgments(spark, judgments)
    results_path = join(output, "results")
    search_metrics = search_pages(spark, query_vectors, page_vectors, results_path, k)
    return search_metrics | score_results(
        spark, results_path, judgments, join(output, "metrics"), k
    )


def validate_search_inputs(
    spark: SparkSession, scans: str, queries: str, judgments: str
) -> None:
    """Raise if a raw input of the search pipeline is unreadable or is missing a required column."""
    paths_by_reader = {
        tables.read_scans: scans,
        tables.read_search_queries: queries,
        tables.read_judgments: judgments,
    }
    run_concurrently(
        spark,
        [partial(reader, spark, path) for reader, path in paths_by_reader.items()],
    )


def run_search_flow(
    spark: SparkSession,
    scans: str,
    queries: str,
    judgments: str,
    output: str,
    engine: OcrEngine,
    text_embedder: TextEmbedder,
    k: int = 10,
    work: str | None = None,
) -> JobMetrics:
    """Run the search pipeline, writing ocr, page_embeddings, query_embeddings, results and metrics under `output`.

    A `work` folder checkpoints OCR, so a rerun skips the scans that were already processed.
    """
    validate_search_inputs(spark, scans, queries, judgments)
    texts_path = join(output, "ocr")
    ocr_metrics = recognise_scans(
        spark, scans, texts_path, engine, distinct=True, work=work
    )
    embed_texts(spark, texts_path, queries, output, text_embedder)
    vector_paths = join(output, "query_embeddings"), join(output, "page_embeddings")
    return ocr_metrics | evaluate_retrieval(spark, *vector_paths, judgments, output, k)


def search_images(
    spark: SparkSession,
    scans: str,
    queries: str,
    output: str,
    image_embedder: ImageEmbedder,
    text_embedder: TextEmbedder,
    k: int = 10,
) -> JobMetrics:
    """Search scans by cosine similarity without OCR, using encoders with a shared embedding space, such as CLIP's.

    Writes page_embeddings, query_embeddings and results under `output`.
    """
    pages_df = image_embedder.embed(deduplicate_scans(tables.read_scans(spark, scans)))
    query_vectors = join(output, "query_embeddings")
    page_vectors = join(output, "page_embeddings")
    embed_queries(spark, queries, query_vectors, text_embedder)
    write_parquet(
        pages_df.withColumn("embedding", l2_normalize(col("embedding"))), page_vectors
    )
    return search_pages(spark, query_vectors, page_vectors, join(output, "results"), k)


def clean_judgments(
    spark: SparkSession, judgments: str, queries: str, texts: str, output: str
) -> JobMetrics:
    """Write the pairs (one row per judged query-page pair), relevant and quarantine datasets under `output`."""
    raw_df = tables.read_judgments(spark, judgments)
    pairs_df = consolidate_judgments(
        raw_df,
        tables.read_search_queries(spark, queries),
        tables.read_page_texts(spark, texts),
    )
    metrics = write_with_metrics(
        pairs_df,
        join(output, "pairs"),
        pairs=count("*"),
        conflicts=count_if("has_conflict"),
    )
    relevant_df = (
        spark.read.parquet(join(output, "pairs"))
        .filter("is_relevant")
        .select("query_id", "doc_id", "score")
    )
    datasets = {"relevant": relevant_df, "quarantine": find_null_key_judgments(raw_df)}
    return report(
        "judgment consolidation", **metrics, **write_datasets(datasets, output)
    )

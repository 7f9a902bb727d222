"""Jobs that compute and refresh text embeddings."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pagequarry.concurrency import run_concurrently
from pagequarry.operators.text_embedding import TextEmbedder, refresh_actions
from pagequarry.operators.vectors import validate_vectors
from pagequarry.plans import JobMetrics, report
from pagequarry.plans.storage import open_page_table
from pagequarry.sources.datasets import write_datasets, write_parquet
from pagequarry.sources.filesystem import join
from pagequarry.sources.keyed_table import KeyedTable
from pagequarry.sources.scratch import materialize
from pagequarry.sources.tables import read_page_texts, read_search_queries, read_table


def embed_pages(
    spark: SparkSession,
    texts: str,
    output: str,
    text_embedder: TextEmbedder,
    tasks: int | None = None,
    files: int | None = None,
) -> JobMetrics:
    """Write doc_id, text_content and embedding for every page whose OCR text is not blank."""
    vectors = text_embedder.embed(
        read_page_texts(spark, texts), "doc_id", "text_ocr", tasks
    )
    return report("page embedding", pages=write_parquet(vectors, output, files))


def embed_queries(
    spark: SparkSession,
    queries: str,
    output: str,
    text_embedder: TextEmbedder,
    tasks: int | None = None,
    files: int | None = None,
) -> JobMetrics:
    """Write query_id, text_content and embedding for every query whose text is not blank."""
    vectors = text_embedder.embed(
        read_search_queries(spark, queries), "query_id", "query_text", tasks
    )
    return report("query embedding", queries=write_parquet(vectors, output, files))


def embed_texts(
    spark: SparkSession,
    texts: str,
    queries: str,
    output: str,
    text_embedder: TextEmbedder,
    tasks: int | None = None,
    files: int | None = None,
) -> JobMetrics:
    """Write page_embeddings and query_embeddings under `output`, using the same embedder so they are comparable."""
    # Fail fast on invalid queries, rather than after hours of embedding pages.
    read_search_queries(spark, queries)
    common_args = text_embedder, tasks, files
    page_job = partial(
        embed_pages, spark, texts, join(output, "page_embeddings"), *common_args
    )
    query_job = partial(
        embed_queries, spark, queries, join(output, "query_embeddings"), *common_args
    )
    page_metrics, query_metrics = run_concurrently(spark, [page_job, query_job])
    return page_metrics | query_metrics


def upsert_changed_texts(
    texts: DataFrame, table: KeyedTable, text_embedder: TextEmbedder
) -> DataFrame:
    """Merge new texts into a table of page embeddings, and return each doc_id with the action taken.

    Only pages whose model input has changed are encoded. Pages absent from `texts` are left unchanged.
    """
    existing = table.read()
    actions = materialize(
        refresh_actions(existing, texts, text_embedder), "refresh-actions"
    )
    apply_refresh(actions, existing, table, text_embedder)
    return actions.select("doc_id", "action")


def apply_refresh(
    actions: DataFrame,
    existing: DataFrame,
    table: KeyedTable,
    text_embedder: TextEmbedder,
    version: int | None = None,
) -> None:
    """Apply the output of `refresh_actions` to `table`. `existing` must be the rows the actions were computed from."""
    action = col("action")
    encoded = text_embedder.embed(
        actions.filter(action.isin("inserted", "updated")), "doc_id", "new_text"
    )
    # A change outside the model input does not affect the embedding, but the stored text must still be updated.
    text_updates = actions.filter(
        (action == "kept") & col("new_text").isNotNull()
    ).join(existing, "doc_id")
    upserts = encoded.unionByName(
        text_updates.select(
            "doc_id", col("new_text").alias("text_content"), "embedding"
        )
    )
    table.upsert(upserts, removed=actions.filter(action == "deleted"), version=version)


def refresh_embeddings(
    spark: SparkSession, texts: str, table: str, text_embedder: TextEmbedder
) -> DataFrame:
    """Re-embed the pages of a page table whose texts have changed, and delete those that have become blank."""
    return upsert_changed_texts(
        read_page_texts(spark, texts), open_page_table(spark, table), text_embedder
    )


def normalize_vectors(
    spark: SparkSession, vectors: str, output: str, dimensions: int
) -> JobMetrics:
    """Split embeddings into `normalized` (unit vectors) and `quarantine` (invalid, with a status) under `output`."""
    validated = validate_vectors(read_table(spark, vectors, "embedding"), dimensions)
    is_ok = col("status") == "ok"
    normalized = (
        validated.filter(is_ok)
        .drop("status", "embedding")
        .withColumnRenamed("unit_vector", "embedding")
    )
    datasets = {
        "normalized": normalized,
        "quarantine": validated.filter(~is_ok).drop("norm", "unit_vector"),
    }
    return report("vector normalization", **write_datasets(datasets, output))

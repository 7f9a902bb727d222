"""Streaming jobs over scans, queries, page vectors and judgments."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, collect_set, count, lit, size, when
from pyspark.sql.streaming import StreamingQuery

from pagequarry.operators.ocr import OcrEngine, recognise_pages
from pagequarry.operators.relevance import PAIR_KEYS, top_k_hits
from pagequarry.operators.search.exact import nearest_pages, rank_hits
from pagequarry.operators.text_embedding import TextEmbedder
from pagequarry.operators.vectors import usable_vectors
from pagequarry.plans.embedding import embed_pages
from pagequarry.sources.datasets import get_completion_time, write_parquet
from pagequarry.sources.filesystem import join
from pagequarry.sources.keyed_table import KeyedTable
from pagequarry.sources.sizes import is_cheap_to_recompute
from pagequarry.sources.tables import read_hits, read_page_vectors, read_query_vectors
from pagequarry.streaming.arrivals import (
    JUDGMENTS_SCHEMA,
    PAGE_VECTORS_SCHEMA,
    SCANS,
    SEARCH_QUERIES_SCHEMA,
    Arrivals,
    append_batch,
    deduplicate_stream,
    read_appended_batches,
    deduplicate_locally,
)


def start_page_indexing(
    spark: SparkSession,
    scans: Arrivals,
    output: str,
    engine: OcrEngine,
    text_embedder: TextEmbedder,
) -> StreamingQuery:
    """OCR, embed and append each incoming page exactly once. Pages without text are skipped.

    Duplicates can arrive at any time, so the state store keeps the ID, but not the image, of every page seen.
    """

    def index_batch(batch_df: DataFrame, batch_id: int) -> None:
        texts_df = append_batch(
            recognise_pages(batch_df, engine), join(output, "ocr"), batch_id
        )
        append_batch(
            text_embedder.embed(texts_df, "doc_id", "text_ocr"),
            join(output, "page_embeddings"),
            batch_id,
        )

    pages_df = scans.read(spark, SCANS).select(
        col("id").alias("doc_id"), col("image.bytes").alias("content")
    )
    return scans.start(deduplicate_stream(pages_df, ["doc_id"]), output, index_batch)


def read_indexed_pages(spark: SparkSession, output: str) -> DataFrame:
    """Read doc_id, text_content and embedding for every page indexed so far."""
    return read_appended_batches(spark, join(output, "page_embeddings"))


def start_query_search(
    spark: SparkSession,
    queries: Arrivals,
    texts: str,
    output: str,
    text_embedder: TextEmbedder,
    k: int = 10,
) -> StreamingQuery:
    """Append the `k` nearest pages for each incoming query. Page texts are embedded once, on the first start."""
    embeddings_path = join(output, "page_embeddings")
    if get_completion_time(spark, embeddings_path) is None:
        embed_pages(spark, texts, embeddings_path, text_embedder)
    pages_df = read_page_vectors(spark, embeddings_path)

    def search_batch(batch_df: DataFrame, batch_id: int) -> None:
        embedded_df = text_embedder.embed(batch_df, "query_id", "text")
        vectors_df = append_batch(
            embedded_df, join(output, "query_embeddings"), batch_id
        )
        append_batch(
            nearest_pages(vectors_df.drop("text_content"), pages_df, k),
            join(output, "results"),
            batch_id,
        )

    return queries.start(
        queries.read(spark, SEARCH_QUERIES_SCHEMA).withColumnRenamed("id", "query_id"),
        output,
        search_batch,
    )


def read_query_results(spark: SparkSession, output: str) -> DataFrame:
    """Read query_id, doc_id, similarity and rank for every query processed so far."""
    return read_appended_batches(spark, join(output, "results"))


def start_standing_search(
    spark: SparkSession,
    page_vectors: Arrivals,
    query_vectors: str,
    output: str,
    dimensions: int,
    k: int = 10,
) -> StreamingQuery:
    """Maintain the top `k` pages for each saved query, scoring only new pages and upserting only changed results."""
    queries_df = usable_vectors(read_query_vectors(spark, query_vectors), dimensions)
    table = _query_table(spark, output, "results")

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        hits_df = nearest_pages(queries_df, batch_df, k)
        previous_df = table.read_before(batch_id)
        table.upsert(
            (
                hits_df
                if previous_df is None
                else _merge_changed_top_k(previous_df, hits_df, k)
            ),
            version=batch_id,
        )

    return page_vectors.start(
        usable_vectors(page_vectors.read(spark, PAGE_VECTORS_SCHEMA), dimensions),
        output,
        merge_batch,
    )


def read_standing_results(spark: SparkSession, output: str) -> DataFrame:
    """Read query_id, doc_id, similarity and rank for the saved queries as of the latest batch."""
    return _query_table(spark, output, "results").read()


def start_precision_updates(
    spark: SparkSession, judgments: Arrivals, results: str, output: str, k: int = 10
) -> StreamingQuery:
    """Incrementally update the precision at `k` of stored search results as judgments arrive.

    The state for each query is its set of judged ranks and its set of relevant ranks. Both are bounded by `k`, and
    duplicate judgments have no effect.
    """
    table = _query_table(spark, output, "metrics")
    hits_path = join(output, "hits")
    if table.read_before() is None:
        k_retrieved = (
            count("*").over(Window.partitionBy("query_id")).alias("k_retrieved")
        )
        write_parquet(
            top_k_hits(read_hits(spark, results), k).select(
                *PAIR_KEYS, "rank", k_retrieved
            ),
            hits_path,
        )
        table.replace(
            _compute_precision(
                spark.read.parquet(hits_path).withColumn(
                    "score", lit(None).cast("int")
                ),
                k,
            ),
            version=0,
        )

    hits_df = spark.read.parquet(hits_path)
    judgments_df = (
        judgments.read(spark, JUDGMENTS_SCHEMA)
        .withColumnRenamed("corpus_id", "doc_id")
        .dropna()
    )
    if not is_cheap_to_recompute(hits_df):
        judgments_df = deduplicate_locally(judgments_df, judgments_df.columns)
    updates_df = _compute_precision(judgments_df.join(hits_df, PAIR_KEYS), k)
    return judgments.start(
        updates_df,
        output,
        lambda batch_df, batch_id: table.upsert(batch_df, version=batch_id + 1),
        "update",
    )


def read_precision(spark: SparkSession, output: str) -> DataFrame:
    """Read each query's k_retrieved, judged_retrieved, relevant_retrieved and precision as of the latest batch."""
    return _query_table(spark, output, "metrics").read()


def _merge_changed_top_k(
    previous_df: DataFrame, new_df: DataFrame, k: int
) -> DataFrame:
    """Return the merged top `k` hits, deduplicated by page, for the queries whose top `k` includes a new hit."""
    candidates_df = previous_df.withColumn("is_new", lit(False)).unionByName(
        new_df.withColumn("is_new", lit(True))
    )
    grouped_hits = candidates_df.repartition("query_id").groupBy(*PAIR_KEYS)
    merged_df = rank_hits(
        grouped_hits.agg(
            F.max("similarity").alias("similarity"), bool_or("is_new").alias("is_new")
        ),
        k,
    )
    flagged_df = merged_df.withColumn(
        "is_new", bool_or("is_new").over(Window.partitionBy("query_id"))
    )
    return flagged_df.filter("is_new").drop("is_new")


def _compute_precision(judged_hits_df: DataFrame, k: int) -> DataFrame:
    score = col("score")
    n_judged, n_relevant = (
        size(collect_set(when(condition, col("rank"))))
        for condition in (score.isNotNull(), score > 0)
    )
    return judged_hits_df.groupBy("query_id", "k_retrieved").agg(
        n_judged.cast("long").alias("judged_retrieved"),
        n_relevant.cast("long").alias("relevant_retrieved"),
        (n_relevant / col("k_retrieved")).alias(f"precision_at_{k}"),
    )


def _query_table(spark: SparkSession, output: str, name: str) -> KeyedTable:
    return KeyedTable(spark, join(output, name), ["query_id"])

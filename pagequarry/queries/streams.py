"""Streaming jobs that process all available files of a table and then stop."""

from pyspark.sql import DataFrame, SparkSession

from pagequarry.queries.collection import DIMENSIONS, RANKED_HIT_COLUMNS, Collection
from pagequarry.sources.scratch import create_scratch_folder
from pagequarry.streaming import layout, search
from pagequarry.streaming.arrivals import Arrivals


def stream_category_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all new and corrected pages and return the region count, mean area and ratio per category."""
    pages = Arrivals(Collection(spark, data_dir).path("layout_pages"))
    output = create_scratch_folder(spark, "category-stream")
    layout.start_category_stats(spark, pages, output).awaitTermination()
    return layout.read_category_stats(spark, output)


def stream_daily_layout_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count page versions and regions per day and journal, including late data and ignoring duplicates."""
    pages = Arrivals(Collection(spark, data_dir).path("layout_pages"))
    output = create_scratch_folder(spark, "intake-stream")
    layout.start_daily_intake(spark, pages, output).awaitTermination()
    return layout.read_daily_intake(spark, output)


def stream_page_indexing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the scans and return the OCR text and embedding of each readable one."""
    collection = Collection(spark, data_dir)
    output = create_scratch_folder(spark, "indexing-stream")
    scans = Arrivals(collection.path("scans"))
    models = (collection.ocr_engine(), collection.text_embedder())
    search.start_page_indexing(spark, scans, output, *models).awaitTermination()
    return search.read_indexed_pages(spark, output)


def stream_query_search(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Stream the search queries and return the `k` nearest page texts for each."""
    collection = Collection(spark, data_dir)
    output = create_scratch_folder(spark, "query-stream")
    queries = Arrivals(collection.path("search_queries"))
    texts_path = collection.path("page_texts")
    search.start_query_search(
        spark, queries, texts_path, output, collection.text_embedder(), k
    ).awaitTermination()
    return search.read_query_results(spark, output).select(*RANKED_HIT_COLUMNS)


def stream_standing_top_k(
    spark: SparkSession, data_dir: str, k: int = 10, dimensions: int = DIMENSIONS
) -> DataFrame:
    """Stream the page vectors and return the overall top `k` pages for each saved query."""
    collection = Collection(spark, data_dir)
    output = create_scratch_folder(spark, "standing-stream")
    pages = Arrivals(collection.path("page_vectors"))
    queries_path = collection.path("query_vectors")
    search.start_standing_search(
        spark, pages, queries_path, output, dimensions, k
    ).awaitTermination()
    return search.read_standing_results(spark, output).select(*RANKED_HIT_COLUMNS)


def stream_precision_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all relevance judgments and return the stored run's final Precision@10 per query."""
    collection = Collection(spark, data_dir)
    output = create_scratch_folder(spark, "precision-stream")
    judgments = Arrivals(collection.path("judgments"))
    search.start_precision_updates(
        spark, judgments, collection.path("run_hits"), output
    ).awaitTermination()
    return search.read_precision(spark, output)

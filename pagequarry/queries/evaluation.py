"""Queries for retrieval evaluation and diagnostics."""

from pyspark.sql import DataFrame, SparkSession

from pagequarry.operators import diagnostics, evaluation, significance
from pagequarry.operators.relevance import get_relevant_pairs, build_unjudged_pool
from pagequarry.operators.search.exact import nearest_pages, rank_in_collection
from pagequarry.operators.search.keyword import bm25_search
from pagequarry.operators.search.refinement import rerank_by_vectors
from pagequarry.operators.vectors import usable_vectors
from pagequarry.plans.retrieval import clean_judgments
from pagequarry.queries.collection import DIMENSIONS, Collection
from pagequarry.sources.filesystem import join
from pagequarry.sources.scratch import create_scratch_folder
from pagequarry.sources.tables import read_columns


def stored_run_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the stored run's Precision@10 per query, along with the mean over all queries."""
    collection = Collection(spark, data_dir)
    metrics = evaluation.precision_at_k(collection.run_hits(), collection.judgments())
    return metrics.withColumn(
        "mean_precision", evaluation.mean_precision(metrics).scalar()
    )


def mean_precision_interval(
    spark: SparkSession, data_dir: str, confidence: float = 0.95
) -> DataFrame:
    """Compute the stored run's mean Precision@10 with a bootstrap confidence interval."""
    collection = Collection(spark, data_dir)
    return significance.bootstrap_precision_interval(
        collection.run_hits(), collection.judgments(), confidence=confidence
    )


def ranking_metrics(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Compute the stored run's recall, reciprocal rank, average precision and nDCG per query."""
    collection = Collection(spark, data_dir)
    return evaluation.ranking_quality(collection.run_hits(), collection.judgments(), k)


def precision_recall_by_cutoff(
    spark: SparkSession, data_dir: str, max_k: int = 50
) -> DataFrame:
    """Compute the stored run's mean precision, recall and hit rate at each cutoff up to `max_k`."""
    collection = Collection(spark, data_dir)
    return evaluation.quality_by_cutoff(
        collection.run_hits(), collection.judgments(), max_k
    )


def run_comparison(
    spark: SparkSession, data_dir: str, k: int = 10, dimensions: int = DIMENSIONS
) -> DataFrame:
    """Compare the per-query precision of exact vector search against the stored run."""
    collection = Collection(spark, data_dir)
    vector_hits = nearest_pages(*collection.usable_vectors(dimensions), k)
    return evaluation.compare_runs(
        collection.run_hits(), vector_hits, collection.judgments(), k
    )


def rerank_significance(
    spark: SparkSession, data_dir: str, k: int = 10, dimensions: int = DIMENSIONS
) -> DataFrame:
    """Test whether reranking the stored run by vector similarity significantly changes its mean precision."""
    collection = Collection(spark, data_dir)
    stored_hits = collection.run_hits()
    reranked_hits = rerank_by_vectors(
        stored_hits, *collection.usable_vectors(dimensions), k
    )
    return significance.paired_randomization_test(
        stored_hits, reranked_hits, collection.judgments(), k
    )


def search_leaderboard(
    spark: SparkSession, data_dir: str, k: int = 10, dimensions: int = DIMENSIONS
) -> DataFrame:
    """Compare the mean ranking metrics of the stored run, vector search and keyword search."""
    collection = Collection(spark, data_dir)
    return evaluation.leaderboard(
        _build_candidate_runs(collection, k, dimensions), collection.judgments(), k
    )


def judgment_pool(
    spark: SparkSession, data_dir: str, depth: int = 10, dimensions: int = DIMENSIONS
) -> DataFrame:
    """Pool the unjudged hits in the top `depth` of the stored, vector and keyword runs for assessors to judge."""
    collection = Collection(spark, data_dir)
    return build_unjudged_pool(
        _build_candidate_runs(collection, depth, dimensions),
        collection.judgments(),
        depth,
    )


def label_retrieval_precision(
    spark: SparkSession, data_dir: str, dimensions: int = DIMENSIONS
) -> DataFrame:
    """For each labelled vector in `embeddings`, compute the fraction of its 10 nearest neighbours with its label."""
    path = Collection(spark, data_dir).path("embeddings")
    vectors = usable_vectors(
        read_columns(spark, path, "embedding", "label", doc_id="vec_id"), dimensions
    )
    return evaluation.label_precision(vectors).withColumnRenamed("query_id", "vec_id")


def relevant_page_ranks(
    spark: SparkSession, data_dir: str, dimensions: int = DIMENSIONS
) -> DataFrame:
    """Return the rank of each relevant page in a vector search over the full collection."""
    collection = Collection(spark, data_dir)
    return rank_in_collection(
        get_relevant_pairs(collection.judgments()),
        *collection.usable_vectors(dimensions)
    )


def similarity_by_grade(
    spark: SparkSession, data_dir: str, dimensions: int = DIMENSIONS
) -> DataFrame:
    """Summarise query-page similarity by relevance grade, to check whether it increases with relevance."""
    collection = Collection(spark, data_dir)
    return diagnostics.similarity_per_grade(
        collection.judgments(), *collection.usable_vectors(dimensions)
    )


def judgment_consolidation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the job that deduplicates judgments by query and page, flagging conflicts and unknown ids."""
    output = create_scratch_folder(spark, "judgments")
    clean_judgments(
        spark,
        *Collection(spark, data_dir).paths("judgments", "search_queries", "page_texts"),
        output
    )
    return spark.read.parquet(join(output, "pairs"))


def missed_page_causes(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """For each relevant page, report whether the stored run retrieved it or which pipeline stage caused the miss."""
    collection = Collection(spark, data_dir)
    return diagnostics.explain_misses(
        collection.judgments(),
        collection.run_hits(),
        collection.page_texts(),
        collection.page_vectors(),
        k,
    )


def collection_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pages grouped by whether they have a scan, text, a vector, a positive judgment and a hit."""
    collection = Collection(spark, data_dir)
    return diagnostics.stage_coverage(
        collection.scans(),
        collection.page_texts(),
        collection.page_vectors(),
        collection.judgments(),
        collection.run_hits(),
    )


def retrieved_pages(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Count how often each page appears in the stored run's top `k`, to identify pages that match almost any query."""
    collection = Collection(spark, data_dir)
    return diagnostics.page_exposure(
        collection.run_hits(), collection.page_texts(), collection.judgments(), k
    )


def stored_run_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run data quality checks on each query's result list in the stored run."""
    collection = Collection(spark, data_dir)
    return diagnostics.validate_result_lists(
        collection.run_hits(), collection.search_queries(), collection.page_texts()
    )


def approximate_overview_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts of queries, pages and pairs in the stored run and the judgments."""
    collection = Collection(spark, data_dir)
    return diagnostics.estimate_distinct_counts(
        collection.run_hits(), collection.judgments()
    )


def _build_candidate_runs(
    collection: Collection, k: int, dimensions: int
) -> dict[str, DataFrame]:
    return {
        "stored": collection.run_hits(),
        "vector": nearest_pages(*collection.usable_vectors(dimensions), k),
        "keyword": bm25_search(collection.search_queries(), collection.page_texts(), k),
    }

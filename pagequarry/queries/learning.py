"""Queries that train models on the collection: clustering, PCA, classification and reranking."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pagequarry.operators.clustering import cluster_vectors
from pagequarry.operators.layout_stats import category_shares
from pagequarry.operators.regions import is_known_category
from pagequarry.operators.vectors import usable_vectors
from pagequarry.plans import learning
from pagequarry.queries.collection import DIMENSIONS, RANKED_HIT_COLUMNS, Collection
from pagequarry.sources.filesystem import join
from pagequarry.sources.scratch import materialize, create_scratch_folder


def page_vector_clusters(
    spark: SparkSession, data_dir: str, k: int = 16, dimensions: int = DIMENSIONS
) -> DataFrame:
    """Cluster page embeddings with k-means and return each page's cluster and squared distance to its centroid."""
    pages = usable_vectors(Collection(spark, data_dir).page_vectors(), dimensions)
    return cluster_vectors(pages, "embedding", k).drop("embedding")


def layout_template_clusters(
    spark: SparkSession, data_dir: str, k: int = 8
) -> DataFrame:
    """Compute each page's layout category distribution and assign it to one of `k` clusters."""
    shares = materialize(
        category_shares(Collection(spark, data_dir).layout_pages()), "category-shares"
    )
    return cluster_vectors(shares, "shares", k)


def page_vector_projection(
    spark: SparkSession,
    data_dir: str,
    num_components: int = 16,
    dimensions: int = DIMENSIONS,
) -> DataFrame:
    """Fit PCA on all page vectors and return each page's projected coordinates."""
    vectors_path = Collection(spark, data_dir).path("page_vectors")
    output = create_scratch_folder(spark, "projection")
    model_path = join(output, "model")
    coordinates_path = join(output, "coordinates")
    learning.learn_projection(
        spark, vectors_path, model_path, dimensions, num_components
    )
    learning.apply_projection(spark, vectors_path, model_path, coordinates_path)
    return spark.read.parquet(coordinates_path).select("doc_id", "coordinates")


def region_category_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each labelled region's category from its geometry, using a model trained with its page held out."""
    output = create_scratch_folder(spark, "region-classifier")
    learning.learn_region_categories(
        spark, Collection(spark, data_dir).path("layout_pages"), output
    )
    return spark.read.parquet(join(output, "predictions")).filter(
        is_known_category(col("category_id"))
    )


def relevance_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate each stored hit's similarity score into a probability of relevance."""
    output = create_scratch_folder(spark, "calibration")
    learning.learn_calibration(
        spark, *Collection(spark, data_dir).paths("run_hits", "judgments"), output
    )
    return spark.read.parquet(join(output, "probabilities")).select(
        *RANKED_HIT_COLUMNS, "is_relevant", "probability"
    )


def learned_reranker(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Rerank each query's stored candidates using a model trained with that query's judgments held out."""
    output = create_scratch_folder(spark, "reranker")
    input_paths = Collection(spark, data_dir).paths(
        "run_hits", "judgments", "query_vectors", "page_vectors"
    )
    learning.learn_reranker(spark, *input_paths, output, k)
    return spark.read.parquet(join(output, "results")).select(
        "query_id", "rank", "doc_id", "score", "is_relevant"
    )

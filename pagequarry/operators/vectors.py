"""Validate, normalize and score tables of embeddings."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from pagequarry.functions.vectors import (
    dot_product,
    is_valid_vector,
    l2_norm,
    l2_normalize,
    vector_status,
)
from pagequarry.operators.balance import (
    lookup,
    repartition_for_compute,
    materialize_if_large,
)


def usable_vectors(vectors: DataFrame, dimensions: int) -> DataFrame:
    """Return the rows whose `embedding` has exactly `dimensions` elements, all finite."""
    return vectors.filter(is_valid_vector(col("embedding"), dimensions))


def validate_vectors(vectors: DataFrame, dimensions: int) -> DataFrame:
    """Add each embedding's `status` and, where that is 'ok', its `norm` and its `unit_vector`."""
    embedding = col("embedding")
    is_ok = col("status") == "ok"
    return (
        vectors.withColumn("status", vector_status(embedding, dimensions))
        .withColumn("norm", when(is_ok, l2_norm(embedding)))
        .withColumn("unit_vector", when(is_ok, l2_normalize(embedding, col("norm"))))
    )


def score_pairs(
    pairs: DataFrame,
    queries: DataFrame,
    pages: DataFrame,
    score_col: str = "similarity",
    how: str = "inner",
) -> DataFrame:
    """Add the dot product of the query and page embeddings for each (query_id, doc_id) pair.

    Pairs with a missing vector are dropped, or kept with a null score if `how='left'`.
    """
    query_vectors = queries.select("query_id", col("embedding").alias("query_vector"))
    page_vectors = pages.select("doc_id", col("embedding").alias("page_vector"))
    pairs = materialize_if_large(pairs, "pairs")
    # Repartition because id pairs are so small that Spark would otherwise put too many of them in a single task.
    joined = lookup(
        repartition_for_compute(pairs), page_vectors, ["doc_id"], how, counted_in=pairs
    )
    joined = lookup(joined, query_vectors, ["query_id"], how, counted_in=pairs)
    query_vector = col("query_vector")
    page_vector = col("page_vector")
    score = when(
        query_vector.isNotNull() & page_vector.isNotNull(),
        dot_product(query_vector, page_vector),
    )
    return joined.select(*pairs.columns, score.alias(score_col))

"""Jobs that index or quantize pages for cheaper search, and jobs that search the resulting datasets."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from pyspark.sql.functions import lit

from pagequarry.arrays import to_list_array, to_matrix
from pagequarry.errors import InputError
from pagequarry.operators.search.approximate import (
    DEFAULT_RECALL,
    Probes,
    VectorIndex,
    build_index,
    probes_for_recall,
    search_index,
)
from pagequarry.operators.search.late_interaction import (
    DEFAULT_PROBES,
    TokenIndex,
    build_token_index,
    search_token_index,
)
from pagequarry.operators.search.quantized import quantize, search_quantized
from pagequarry.operators.vectors import usable_vectors
from pagequarry.plans import JobMetrics, report
from pagequarry.sources.datasets import get_completion_time, write_parquet
from pagequarry.sources.filesystem import join
from pagequarry.sources.tables import (
    read_columns,
    read_page_texts,
    read_page_vectors,
    read_query_vectors,
    read_search_queries,
    read_token_vectors,
)

# About 128 MB of vectors.
ELEMENTS_PER_FILE = 2**25


def index_pages(
    spark: SparkSession,
    page_vectors: str,
    index: str,
    dimensions: int,
    k: int = 10,
    recall: float = DEFAULT_RECALL,
) -> JobMetrics:
    """Write an inverted-file (IVF) index of the valid page vectors, with probe counts tuned for `recall` at `k`."""
    vector_index = build_index(
        usable_vectors(read_page_vectors(spark, page_vectors), dimensions)
    )
    probes = probes_for_recall(vector_index, k, recall)
    n_pages = int(vector_index.sizes.sum())
    n_files = max(
        spark.sparkContext.defaultParallelism,
        math.ceil(n_pages * dimensions / ELEMENTS_PER_FILE),
    )
    # Partitioning by shard enables partition pruning. Including doc_id splits a skewed cell across several files.
    sorted_df = vector_index.pages.repartitionByRange(
        n_files, "shard", "cell", "doc_id"
    ).sortWithinPartitions("shard", "cell")
    write_parquet(
        sorted_df, join(index, "pages"), split_by=["shard"] if n_pages else []
    )
    n_cells = write_parquet(
        vector_index.cells.orderBy("shard", "cell"), join(index, "cells")
    )
    shard_ids = np.arange(len(vector_index.centres), dtype=np.int32)
    shards_df = spark.createDataFrame(
        pa.table(
            {
                "shard": shard_ids,
                "centre": to_list_array(vector_index.centres),
                "size": vector_index.sizes,
            }
        )
    )
    probe_settings = {"shard_probes": probes.shards, "probes": probes.cells}
    shards_df = shards_df.withColumns(
        {name: lit(value) for name, value in probe_settings.items()}
    )
    write_parquet(shards_df.coalesce(1), join(index, "shards"))
    return report(
        "indexing",
        pages=n_pages,
        shards=len(shard_ids),
        cells=n_cells,
        **probe_settings,
    )


def read_index(spark: SparkSession, index: str) -> tuple[VectorIndex, Probes]:
    """Load an index. Raise if a rebuild was interrupted, since its three datasets would be inconsistent."""
    pages_path, cells_path, shards_path = get_completed_dataset_paths(
        spark, index, "pages", "cells", "shards"
    )
    shards = (
        read_columns(
            spark, shards_path, "shard", "centre", "size", "shard_probes", "probes"
        )
        .toArrow()
        .sort_by("shard")
    )
    vector_index = VectorIndex(
        to_matrix(shards["centre"]),
        shards["size"].to_numpy(),
        read_columns(spark, cells_path, "shard", "cell", "embedding"),
        read_columns(spark, pages_path, "doc_id", "embedding", "shard", "cell"),
    )
    return vector_index, Probes(
        *(
            max(shards[name].to_pylist(), default=1)
            for name in ("shard_probes", "probes")
        )
    )


def search_indexed_pages(
    spark: SparkSession,
    query_vectors: str,
    index: str,
    output: str,
    k: int = 10,
    effort: float = 1.0,
) -> JobMetrics:
    """Write the approximate top `k` pages per valid query, scaling the index's default probe counts by `effort`."""
    vector_index, default_probes = read_index(spark, index)
    probes = Probes(*(math.ceil(effort * count) for count in default_probes))
    queries_df = usable_vectors(
        read_query_vectors(spark, query_vectors), vector_index.centres.shape[1]
    )
    n_hits = write_parquet(search_index(queries_df, vector_index, k, probes), output)
    return report(
        "approximate search",
        hits=n_hits,
        shard_probes=probes.shards,
        probes=probes.cells,
    )


def compress_pages(
    spark: SparkSession, page_vectors: str, output: str, dimensions: int
) -> JobMetrics:
    """Write the valid page vectors, quantized to one byte per element plus eight bytes per vector."""
    pages_df = usable_vectors(read_page_vectors(spark, page_vectors), dimensions)
    return report("quantization", pages=write_parquet(quantize(pages_df), output))


def search_compressed_pages(
    spark: SparkSession,
    query_vectors: str,
    compressed: str,
    output: str,
    dimensions: int,
    k: int = 10,
) -> JobMetrics:
    """Write the top `k` pages per valid query, scored using only the quantized page vectors."""
    queries_df = usable_vectors(read_query_vectors(spark, query_vectors), dimensions)
    pages_df = read_columns(spark, compressed, "doc_id", "codes", "offset", "step")
    return report(
        "quantized search",
        hits=write_parquet(search_quantized(queries_df, pages_df, k), output),
    )


def index_page_tokens(
    spark: SparkSession, texts: str, token_vectors: str, index: str
) -> JobMetrics:
    """Write a token-level index of the full page texts, including the token vectors needed to search it."""
    token_index = build_token_index(
        read_page_texts(spark, texts), read_token_vectors(spark, token_vectors)
    )
    datasets = token_index._asdict()
    return report(
        "token indexing",
        **{name: write_parquet(df, join(index, name)) for name, df in datasets.items()},
    )


def read_token_index(spark: SparkSession, index: str) -> TokenIndex:
    """Load a token-level index. Raise if a rebuild was interrupted."""
    vocabulary_path, pages_path, duplicates_path = get_completed_dataset_paths(
        spark, index, *TokenIndex._fields
    )
    return TokenIndex(
        read_columns(spark, vocabulary_path, "word", "token", "weights", "n_pages"),
        read_columns(spark, pages_path, "doc_id", "tokens"),
        read_columns(spark, duplicates_path, "doc_id", "original"),
    )


def search_page_tokens(
    spark: SparkSession,
    queries: str,
    index: str,
    output: str,
    k: int = 10,
    probes: int = DEFAULT_PROBES,
) -> JobMetrics:
    """Write the top `k` pages per query from a token-level index, summing each query token's best match (MaxSim)."""
    hits_df = search_token_index(
        read_search_queries(spark, queries), read_token_index(spark, index), k, probes
    )
    return report(
        "late-interaction search",
        hits=write_parquet(hits_df.withColumnRenamed("score", "similarity"), output),
    )


def get_completed_dataset_paths(
    spark: SparkSession, index: str, *names: str
) -> list[str]:
    """Return the paths of an index's datasets. Raise unless all were completed in the given order."""
    paths = [join(index, name) for name in names]
    times = [get_completion_time(spark, path) for path in paths]
    if None in times or times != sorted(times):
        raise InputError(f"{index} does not hold a complete index")
    return paths

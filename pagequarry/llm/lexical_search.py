"""Exact BM25 search over posting lists clustered into blocks of similar documents (Bruch et al., 2024).

Each corpus scan covers about a million query terms and reduces every document to its length and its frequencies of
those terms. The queries are then processed in batches of bounded size. For each batch:

1. Filter the materialized term frequencies to the terms in the batch.
2. Hash-partition the documents into shards, so that posting lists stay short even for a term in every document.
3. Cluster each posting list into blocks and store it with each block's coordinate-wise maxima. See `posting_blocks`.
4. Search the shards in waves of increasing size. The hits so far give a lower bound on each query's k-th best score,
   and a block is pruned only if its maxima prove that none of its documents can reach that threshold.

Scores are integers, so they do not depend on summation order.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    col,
    collect_list,
    count,
    desc,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    size,
    xxhash64,
)

from pagequarry.arrays import list_lengths, list_parent_indices
from pagequarry.errors import InputError
from pagequarry.frames import union_by_name
from pagequarry.llm.batches import (
    MEGABYTE,
    slice_by_size,
    lengths_to_offsets,
    slice_by_text_bytes,
)
from pagequarry.llm.documents import map_batches, map_texts
from pagequarry.llm.posting_blocks import (
    BLOCKED_LISTS_SCHEMA,
    HITS_SCHEMA,
    QueryBatch,
    Shard,
)
from pagequarry.llm.words import split_words
from pagequarry.operators.balance import repartition_for_compute, top_k_per_group
from pagequarry.sources.scratch import materialize, sparing_disk

K = 50
# Approximate total number of query terms per corpus scan and per query batch.
SCAN_TERMS = 1 << 20
BATCH_TERMS = 16_384
# Approximate number of (document, batch term) cells per shard. Each cell takes four bytes of task memory.
SHARD_CELLS = 1 << 24
SHARD_DOCUMENTS = 8192
# Each wave multiplies the total number of searched shards by this factor.
WAVE_GROWTH_FACTOR = 8

_TERM_COUNTS_SCHEMA = "doc_id long, length int, terms array<int>, counts array<int>"


@dataclass(frozen=True)
class Bm25:
    """Fixed-point BM25, with k1 (term frequency saturation) in tenths and b (length normalization) in percent."""

    k1_tenths: int = 20
    b_percent: int = 50

    def weight(self, n_holding: int, n_documents: int) -> int:
        """Return the IDF, in thousandths, of a term that occurs in `n_holding` documents."""
        return math.floor(1000 * math.log((2 * n_documents + 2) / (2 * n_holding + 1)))

    def damping(self, length: Column, n_documents: int, total_length: int) -> Column:
        """Return k1 * (1 - b + b * length / avgdl) in thousandths: the frequency at which a term is half saturated."""
        scaled_length = length.cast("decimal(19)") * (self.b_percent * n_documents)
        return self.k1_tenths * (
            100
            - self.b_percent
            + call_function("div", scaled_length, lit(total_length))
        )


class TermCounts(NamedTuple):
    """Term and document frequencies from one corpus scan. A term id is a word's index in `vocabulary`."""

    vocabulary: pa.Array
    n_holding: np.ndarray
    vectors: DataFrame  # doc_id, length, terms, counts, row
    n_documents: int
    total_length: int

    def narrowed_to(self, vocabulary: pa.Array) -> "TermCounts":
        """Return the counts for a subset of the vocabulary without rescanning the corpus."""
        if vocabulary.equals(self.vocabulary):
            return self
        term_ids = pc.index_in(vocabulary, self.vocabulary)
        vectors = map_batches(
            self.vectors,
            partial(_filter_terms, term_ids),
            f"{_TERM_COUNTS_SCHEMA}, row long",
        )
        vectors = materialize(vectors.filter(size("terms") > 0), "batch-counts")
        return self._replace(
            vocabulary=vocabulary,
            n_holding=self.n_holding[term_ids.to_numpy()],
            vectors=vectors,
        )


class BlockIndex(NamedTuple):
    """Inverted index for one query batch. Both DataFrames have a `shard` column with values in [0, n_shards)."""

    queries: QueryBatch
    vectors: DataFrame  # row, doc_id, damping, terms, counts
    lists: DataFrame  # term, members, block_sizes, maxima
    n_shards: int


def rank_documents(
    documents: DataFrame, queries: DataFrame, k: int = K, scoring: Bm25 = Bm25()
) -> DataFrame:
    """Return query_id, rank, doc_id and score for the top `k` documents of each (query_id, text) query.

    Neither documents nor queries are truncated, and query terms are deduplicated. Only positive scores are returned, so
    null or empty texts never match and empty input produces no hits. Ties go to the smaller doc_id.

    Every row with at least one term contributes to the corpus statistics. Rows with a null doc_id are never returned,
    and a duplicate doc_id is returned once, with its highest score. Rows with the same query_id, including null, are
    merged into one query with the union of their terms. Other columns are ignored.
    """
    if k < 1 or scoring.k1_tenths < 0 or not 0 <= scoring.b_percent <= 100:
        raise InputError(
            "k must be positive, k1 must not be negative, and b must be between 0 and 100 percent"
        )
    spark = documents.sparkSession
    query_terms = queries.select(
        "query_id", map_texts(split_words, "array<binary>").alias("words")
    )
    query_terms = materialize(
        query_terms.select("query_id", explode("words").alias("word")).distinct(),
        "query-terms",
    )
    n_scans = 1 + query_terms.count() // SCAN_TERMS
    results = []
    for scan_id in range(n_scans):
        scan_queries = query_terms.filter(
            pmod(xxhash64("query_id"), lit(n_scans)) == scan_id
        )
        scan_queries = (
            scan_queries.groupBy("query_id")
            .agg(collect_list("word").alias("words"))
            .toArrow()
        )
        batches = [
            scan_queries[chunk]
            for chunk in slice_by_size(list_lengths(scan_queries["words"]), BATCH_TERMS)
        ]
        with sparing_disk(spark):
            counts = count_terms(
                documents, scan_queries["words"].combine_chunks().flatten().unique()
            )
            results += [
                _rank_batch(counts, batch, k, scoring)
                for batch in batches or [scan_queries]
            ]
    return union_by_name(results)


def count_terms(documents: DataFrame, vocabulary: pa.Array) -> TermCounts:
    """Materialize each document's length and term frequencies in one scan. Words in `vocabulary` must be distinct."""
    texts = repartition_for_compute(
        documents.select(col("doc_id").cast("long"), "text")
    )
    counts_df = map_batches(
        texts, partial(_count_terms, vocabulary), _TERM_COUNTS_SCHEMA
    ).filter(col("length") > 0)
    counts_df = materialize(
        counts_df.withColumn("row", monotonically_increasing_id()), "term-counts"
    )
    n_documents, total_length = counts_df.agg(count("*"), F.sum("length")).first()
    doc_freq_table = (
        counts_df.select(explode("terms").alias("term"))
        .groupBy("term")
        .count()
        .toArrow()
    )
    doc_freqs = np.zeros(len(vocabulary), np.int64)
    doc_freqs[doc_freq_table["term"].to_numpy()] = doc_freq_table["count"].to_numpy()
    return TermCounts(vocabulary, doc_freqs, counts_df, n_documents, total_length or 0)


def build_index(
    counts: TermCounts, words: pa.ListArray, scoring: Bm25 = Bm25()
) -> BlockIndex:
    """Index all documents for a query batch. Each query is a list of distinct words from `counts.vocabulary`."""
    encoded = words.flatten().dictionary_encode()
    _, doc_freqs, counts_df, n_documents, total_length = counts.narrowed_to(
        encoded.dictionary
    )
    weights = np.array(
        [scoring.weight(n, n_documents) if n else 0 for n in doc_freqs.tolist()],
        np.int64,
    )
    queries = QueryBatch(
        np.split(encoded.indices.to_numpy(), list_lengths(words).cumsum())[:-1], weights
    )

    n_shards = 1 + max(
        n_documents * len(weights) // SHARD_CELLS, n_documents // SHARD_DOCUMENTS
    )
    shard = pmod(xxhash64("row"), lit(n_shards))
    length_norm = scoring.damping(col("length"), n_documents, total_length or 1)
    searchable_df = counts_df.filter(col("doc_id").isNotNull() & (size("terms") > 0))
    vectors = searchable_df.withColumns({"shard": shard, "damping": length_norm}).drop(
        "length"
    )

    def build_posting_lists(rows: pa.Table) -> pa.Table:
        return Shard(rows, queries).blocked_lists()

    posting_lists = _group_by_shard(vectors, n_shards).applyInArrow(
        build_posting_lists, BLOCKED_LISTS_SCHEMA
    )
    return BlockIndex(
        queries, vectors, materialize(posting_lists, "posting-blocks"), n_shards
    )


def search_index(index: BlockIndex, k: int = K) -> DataFrame:
    """Return query (its index in the batch), doc_id, score and rank for the top `k` documents of each query."""
    thresholds = np.ones(len(index.queries.terms), np.int64)
    top_hits = []
    n_searched = 0
    while n_searched < index.n_shards:
        shard_ids = range(
            n_searched, min(index.n_shards, WAVE_GROWTH_FACTOR * max(n_searched, 1))
        )
        candidates = union_by_name(
            [*top_hits, _search_shards(index, shard_ids, thresholds.copy(), k)]
        )
        scores = candidates.groupBy("query", "doc_id").agg(
            F.max("score").alias("score")
        )
        top_hits = [
            materialize(
                top_k_per_group(scores, ["query"], [desc("score"), "doc_id"], k),
                "best-hits",
            )
        ]
        for query, score in (
            top_hits[0].filter(col("rank") == k).select("query", "score").collect()
        ):
            thresholds[query] = score
        n_searched = shard_ids.stop
    return top_hits[0]


def _rank_batch(
    counts: TermCounts, batch: pa.Table, k: int, scoring: Bm25
) -> DataFrame:
    spark = counts.vectors.sparkSession
    query_ids = spark.createDataFrame(
        pa.table({"query": np.arange(len(batch)), "query_id": batch["query_id"]})
    )
    with sparing_disk(spark):
        hits = search_index(
            build_index(counts, batch["words"].combine_chunks(), scoring), k
        )
        result_df = hits.join(broadcast(query_ids), "query").select(
            "query_id", "rank", "doc_id", "score"
        )
        return materialize(result_df, "lexical-hits", lasting=True)


def _search_shards(
    index: BlockIndex, shard_ids: range, thresholds: np.ndarray, k: int
) -> DataFrame:
    queries = index.queries
    shard_filter = col("shard").between(shard_ids[0], shard_ids[-1])

    def search_shard(rows: pa.Table, posting_lists: pa.Table) -> pa.Table:
        return Shard(rows, queries).search(posting_lists, thresholds, k)

    vectors, posting_lists = (
        _group_by_shard(df.filter(shard_filter), len(shard_ids))
        for df in (index.vectors, index.lists)
    )
    return vectors.cogroup(posting_lists).applyInArrow(search_shard, HITS_SCHEMA)


def _group_by_shard(rows: DataFrame, n_shards: int):
    # Shards are small to shuffle but expensive to process, so fix the partition count to prevent AQE coalescing.
    return rows.repartition(n_shards, "shard").groupBy("shard")


def _count_terms(
    vocabulary: pa.Array, batch: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    for chunk in slice_by_text_bytes(batch["text"], 4 * MEGABYTE):
        words = split_words(batch["text"][chunk])
        terms = pc.index_in(words.flatten(), vocabulary).fill_null(-1).to_numpy()
        doc_term_keys, counts = np.unique(
            (list_parent_indices(words) << 32 | terms)[terms >= 0], return_counts=True
        )
        offsets = np.searchsorted(
            doc_term_keys >> 32, np.arange(len(words) + 1)
        ).astype(np.int32)
        terms, counts = (
            pa.ListArray.from_arrays(offsets, values.astype(np.int32))
            for values in (doc_term_keys, counts)
        )
        columns = {
            "doc_id": batch["doc_id"][chunk],
            "length": list_lengths(words),
            "terms": terms,
            "counts": counts,
        }
        yield pa.record_batch(columns)


def _filter_terms(wanted: pa.Array, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    columns = dict(zip(batch.schema.names, batch.columns))
    terms = pc.index_in(batch["terms"].flatten(), wanted)
    keep_mask = terms.is_valid().to_numpy(zero_copy_only=False)
    offsets = lengths_to_offsets(
        np.bincount(
            list_parent_indices(batch["terms"])[keep_mask], minlength=len(batch)
        )
    ).astype(np.int32)
    for name, values in (("terms", terms), ("counts", batch["counts"].flatten())):
        columns[name] = pa.ListArray.from_arrays(offsets, values.filter(keep_mask))
    yield pa.record_batch(columns)

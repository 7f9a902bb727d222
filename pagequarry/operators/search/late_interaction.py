"""Late-interaction search (Khattab and Zaharia, 2020): each query token scores its best match among a page's tokens.

Each query token probes the posting lists of its nearest tokens. On a page that contains none of them, its score is at
most its similarity to the next nearest token, which gives an upper bound for every page. Pages are processed in blocks
and scored only if their upper bound reaches the query's current k-th best score. The result is exact; see `postings`.
"""

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    coalesce,
    col,
    collect_list,
    explode,
    flatten,
    inline,
    lit,
    monotonically_increasing_id,
    posexplode,
    sha2,
    sort_array,
    struct,
    transform,
)

from pagequarry.arrays import (
    ArrowColumn,
    list_lengths,
    concat_ranges,
    split_lists,
    to_matrix,
)
from pagequarry.errors import InputError
from pagequarry.functions.text import term_counts, tokenize
from pagequarry.operators.balance import (
    lookup,
    repartition_for_compute,
    top_k_per_group,
)
from pagequarry.operators.search.exact import nearest_pages, rank_hits
from pagequarry.operators.search.postings import (
    BoundedScores,
    Postings,
    find_candidate_hits,
)
from pagequarry.operators.search.sweeps import MIN_SCORE_COLUMN
from pagequarry.operators.search.tiles import TilingConfig
from pagequarry.session import ship_library
from pagequarry.sources.scratch import materialize
from pagequarry.sources.sizes import get_uncompressed_bytes

# Broadcast token vectors up to this many values in total (256 MB as float32). Above that, join them to their rows.
MAX_BROADCAST_WEIGHTS = 2**26
DEFAULT_PROBES = 3
# Relative margin added to upper bounds, so that rounding cannot prune a page that ties with the k-th best.
_ROUNDING_TOLERANCE = 1e-5
# Multi-vector queries are expensive, so query blocks are small. Page blocks are large to amortize per-block overhead.
_TILING = TilingConfig(query_rows=2**10, page_rows=2**16)


class TokenIndex(NamedTuple):
    """An index that maps words to integer token IDs, so each vector is stored once however many pages use it.

    Pages with identical token sets always score the same, so they are deduplicated. Only the canonical page, the one
    with the lowest doc_id, is indexed.
    """

    vocabulary: DataFrame  # word, token, weights and n_pages (the number of canonical pages containing the token)
    pages: DataFrame  # doc_id and its distinct tokens
    copies: DataFrame  # doc_id of each duplicate and original (its canonical doc_id)


class TokenVectors(NamedTuple):
    """Provides token vectors to tasks, from a broadcast variable if available or from a joined column otherwise."""

    shared: Broadcast | None

    @classmethod
    def of(cls, vocabulary: DataFrame) -> "TokenVectors":
        ship_library(vocabulary.sparkSession)
        [n_weights] = vocabulary.agg(F.count("*") * F.max(F.size("weights"))).first()
        if (n_weights or 0) > MAX_BROADCAST_WEIGHTS:
            return cls(None)
        table = vocabulary.select("token", "weights").toArrow().sort_by("token")
        arrays = table["token"].to_numpy(), to_matrix(table["weights"]).astype(
            np.float32
        )
        return cls(vocabulary.sparkSession.sparkContext.broadcast(arrays))

    def attach(
        self, df: DataFrame, key_col: str, tokens_col: str, vocabulary: DataFrame
    ) -> DataFrame:
        """Add `<tokens_col>_weights`: each row's concatenated vectors, or null if broadcast. `key_col` must be unique."""
        if self.shared:
            return df.withColumn(
                f"{tokens_col}_weights", lit(None).cast("array<float>")
            )
        exploded = df.select(key_col, posexplode(tokens_col).alias("place", "token"))
        with_weights = lookup(
            exploded,
            vocabulary.select("token", col("weights").cast("array<float>")),
            ["token"],
        )
        ordered_weights = flatten(
            sort_array(collect_list(struct("place", "weights"))).weights
        )
        weights_by_key = with_weights.groupBy(key_col).agg(
            ordered_weights.alias(f"{tokens_col}_weights")
        )
        return materialize(
            df.join(weights_by_key.hint("merge"), key_col), "token-weights"
        )

    def matrices(
        self, tokens: ArrowColumn, joined_weights: ArrowColumn
    ) -> Iterator[Callable[[], np.ndarray]]:
        """Return a lazy loader for each row's vectors within a task, since a whole block's might not fit in memory."""
        if self.shared:
            token_ids, weights = self.shared.value
            return (
                partial(weights.take, token_ids.searchsorted(row_tokens), axis=0)
                for row_tokens in split_lists(tokens)
            )
        return (
            partial(values.reshape, size, -1)
            for values, size in zip(split_lists(joined_weights), list_lengths(tokens))
        )


def build_token_index(texts: DataFrame, token_vectors: DataFrame) -> TokenIndex:
    """Index each page's full text by the words that have a vector. Pages with no such words are dropped."""
    words = token_vectors.select(col("token").alias("word"), "weights")
    words = materialize(
        words.withColumn("token", monotonically_increasing_id()), "vocabulary"
    )
    if not get_uncompressed_bytes(words):
        raise InputError("there are no token vectors")
    page_words = repartition_for_compute(texts).select(
        "doc_id", explode(array_distinct(tokenize(col("text_ocr")))).alias("word")
    )
    matched_words = lookup(page_words, words.drop("weights"), ["word"], "inner")
    page_tokens = matched_words.groupBy("doc_id").agg(
        sort_array(collect_list("token")).alias("tokens")
    )
    page_tokens = materialize(
        page_tokens.withColumn("digest", sha2(col("tokens").cast("string"), 256)),
        "page-tokens",
    )
    pages = materialize(
        top_k_per_group(page_tokens, ["digest"], ["doc_id"], 1), "original-pages"
    )
    canonical_ids = pages.select("digest", col("doc_id").alias("original"))
    duplicates = (
        lookup(page_tokens.drop("tokens"), canonical_ids, ["digest"])
        .filter("doc_id != original")
        .drop("digest")
    )
    doc_freqs = (
        pages.select(explode("tokens").alias("token"))
        .groupBy("token")
        .agg(F.count("*").alias("n_pages"))
    )
    vocabulary = words.join(doc_freqs, "token", "left").fillna({"n_pages": 0})
    return TokenIndex(vocabulary, pages.select("doc_id", "tokens"), duplicates)


def search_token_index(
    queries: DataFrame, index: TokenIndex, k: int = 10, probes: int = DEFAULT_PROBES
) -> DataFrame:
    """Return query_id, doc_id, score and rank of the top `k` pages for each query with an in-vocabulary word.

    Increasing `probes` reads more postings and leaves fewer pages to score. It never changes the result.
    """
    canonical_hits = materialize(
        rank_hits(score_contenders(queries, index, k, probes), k, "score"),
        "best-originals",
    )
    first_duplicates = top_k_per_group(index.copies, ["original"], ["doc_id"], k)
    duplicates = first_duplicates.groupBy("original").agg(
        collect_list("doc_id").alias("copies")
    )
    hits = lookup(
        canonical_hits, duplicates.withColumnRenamed("original", "doc_id"), ["doc_id"]
    )
    doc_ids = array_append(coalesce("copies", array()), col("doc_id"))
    return rank_hits(
        hits.select("query_id", explode(doc_ids).alias("doc_id"), "score"), k, "score"
    )


def score_contenders(
    queries: DataFrame,
    index: TokenIndex,
    k: int,
    probes: int = DEFAULT_PROBES,
    tiling: TilingConfig = _TILING,
) -> DataFrame:
    """Return query_id, doc_id and score of the unpruned pairs, which include each query's top `k` canonical pages."""
    if k < 1 or probes < 1:
        raise InputError("k and the number of probes must be at least 1")
    vectors = TokenVectors.of(index.vocabulary)
    words = queries.select(
        "query_id",
        inline(term_counts(tokenize(col("query_text")))).alias("word", "count"),
    )
    terms = materialize(
        lookup(words, index.vocabulary.select("word", "token"), ["word"], "inner"),
        "query-terms",
    )
    query_plans = materialize(
        _plan_queries(terms, index.vocabulary, probes), "planned-queries"
    )
    prepared_queries = vectors.attach(
        query_plans, "query_id", "asked", index.vocabulary
    ).withColumn(MIN_SCORE_COLUMN, lit(-np.inf))
    pages = vectors.attach(index.pages, "doc_id", "tokens", index.vocabulary)
    return find_candidate_hits(
        prepared_queries, pages, partial(MaxSimScores, vectors), k, tiling
    )


class MaxSimScores(BoundedScores):
    """Computes late-interaction (MaxSim) scores for a tile, one query token at a time."""

    def __init__(self, vectors: TokenVectors, queries: pa.Table, pages: pa.Table):
        self.postings = Postings(pages["tokens"])
        self.lengths = list_lengths(pages["tokens"])
        self.starts = self.lengths.cumsum() - self.lengths
        self.bases, self.probes = queries["base"].to_numpy(), self.postings.terms(
            queries["probed"], queries["gains"]
        )
        query_loaders = vectors.matrices(queries["asked"], queries["asked_weights"])
        self.terms = list(zip(query_loaders, split_lists(queries["counts"])))
        first_occurrences = split_lists(
            pages["tokens"],
            np.diff(np.maximum.accumulate(self.postings.uses), prepend=-1) > 0,
        )
        page_loaders = zip(
            vectors.matrices(pages["tokens"], pages["tokens_weights"]),
            first_occurrences,
        )
        self.vectors = np.concatenate(
            [
                load_matrix()[is_first]
                for load_matrix, is_first in page_loaders
                if is_first.any()
            ]
        )

    def ceilings(self, row: int, min_score: float) -> np.ndarray:
        return self.bases[row] + self.postings.totals(*self.probes[row])

    def scores(self, row: int, pages: np.ndarray) -> np.ndarray:
        (load_matrix, counts), lengths = self.terms[row], self.lengths[pages]
        tokens, inverse = np.unique(
            self.postings.uses[concat_ranges(self.starts[pages], lengths)],
            return_inverse=True,
        )
        token_vectors = self.vectors[tokens].astype(np.float64)
        starts = lengths.cumsum() - lengths
        totals = np.zeros(len(pages))
        for vector, count in zip(load_matrix().astype(np.float64), counts):
            totals += count * np.maximum.reduceat(
                (token_vectors @ vector)[inverse], starts
            )
        return totals


def _plan_queries(terms: DataFrame, vocabulary: DataFrame, probes: int) -> DataFrame:
    """Return each query's sorted tokens (`asked`), their `counts`, and the components of its score upper bounds.

    A page's upper bound is `base` plus the `gains` of the `probed` tokens that it contains.
    """
    vectors = vocabulary.withColumnRenamed("weights", "embedding")
    query_tokens = vectors.join(terms.select("token").distinct(), "token")
    query_tokens = materialize(
        query_tokens.select(col("token").alias("query_id"), "embedding"), "asked-tokens"
    )
    indexed_tokens = vectors.filter(col("n_pages") > 0).select(
        col("token").alias("doc_id"), "embedding"
    )
    similarity = col("similarity").cast("double")
    count = col("count")
    neighbours = nearest_pages(query_tokens, indexed_tokens, probes + 1)
    neighbours = neighbours.groupBy(col("query_id").alias("token")).agg(
        collect_list(
            struct(col("doc_id").alias("token"), similarity.alias("gain"))
        ).alias("nearest"),
        F.min(similarity).alias("beyond"),
        (_ROUNDING_TOLERANCE * F.sum(F.abs(similarity))).alias("allowance"),
    )
    cutoff = col("beyond")
    above_cutoff = F.filter("nearest", lambda neighbour: neighbour.gain > cutoff)
    gains = transform(
        above_cutoff,
        lambda neighbour: neighbour.withField(
            "gain", count * (neighbour.gain - cutoff)
        ),
    )
    terms = lookup(
        terms, materialize(neighbours, "token-neighbours"), ["token"], "inner"
    )
    query_plans = terms.groupBy("query_id").agg(
        sort_array(collect_list(struct("token", count))).alias("terms"),
        F.sum(count * (cutoff + col("allowance"))).alias("base"),
        flatten(collect_list(gains)).alias("probes"),
    )
    array_fields = {
        "asked": "terms.token",
        "counts": "terms.count",
        "probed": "probes.token",
        "gains": "probes.gain",
    }
    return query_plans.select(
        "query_id",
        "base",
        *(col(field).alias(name) for name, field in array_fields.items()),
    )

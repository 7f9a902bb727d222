"""Embed page texts and queries as L2-normalized vectors."""

import hashlib
from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count_if,
    get,
    inline,
    least,
    length,
    lit,
    posexplode,
    sha2,
    size,
    sort_array,
    struct,
    when,
)

from pagequarry.arrays import to_list_array, to_matrix
from pagequarry.errors import InputError
from pagequarry.frames import union_by_name
from pagequarry.functions.text import (
    MAX_ENCODER_CHARS,
    MAX_ENCODER_TOKENS,
    has_text,
    prepare_embedding_text,
    split_passages,
    term_counts,
    tokenize,
)
from pagequarry.functions.vectors import (
    MIN_MASK_SUM,
    MIN_NORM,
    l2_normalize,
    mean_pooling,
)
from pagequarry.models.builtin import WordVectorEncoder
from pagequarry.models.interfaces import TokenEncoder, cache_per_worker
from pagequarry.operators.balance import lookup, repartition_for_compute
from pagequarry.session import ship_library

# Word vector tables with more values than this (64 MB as floats) are joined to the texts instead of broadcast.
MAX_BROADCAST_WEIGHTS = 2**24


@dataclass(kw_only=True)
class TextEmbedder(ABC):
    """Base class for text embedders, with model input limits. The join and hashing embedders also work without them."""

    max_chars: int | None = MAX_ENCODER_CHARS
    max_tokens: int | None = MAX_ENCODER_TOKENS

    def embed(
        self, df: DataFrame, key: str, text_col: str, tasks: int | None = None
    ) -> DataFrame:
        """Return `key`, the untruncated `text_col` as text_content, and embedding for each row with non-blank text."""
        texts = df.select(key, col(text_col).alias("text_content")).filter(
            has_text(col("text_content"))
        )
        return self._add_embedding(repartition_for_compute(texts, tasks), key)

    def model_input(self, text: Column) -> Column:
        """Return the part of the text that determines its embedding, or null if the text is blank."""
        return prepare_embedding_text(text, self.max_chars)

    def _tokens(self) -> Column:
        tokens = tokenize(self.model_input(col("text_content")))
        return F.slice(tokens, 1, self.max_tokens) if self.max_tokens else tokens

    @abstractmethod
    def _add_embedding(self, texts: DataFrame, key: str) -> DataFrame: ...


@dataclass
class EncoderEmbedder(TextEmbedder):
    """Runs a token encoder on batches of texts and applies masked mean pooling to the token vectors."""

    load_encoder: Callable[[], TokenEncoder]
    batch_size: int = 64

    def __post_init__(self):
        self.load_encoder = cache_per_worker(self.load_encoder)

    def _add_embedding(self, texts: DataFrame, key: str) -> DataFrame:
        ship_library(texts.sparkSession)

        @arrow_udf("array<float>")
        def encode(inputs: pa.Array) -> pa.Array:
            # Deduplicate so that boilerplate is encoded once, and sort by length to minimize padding in each batch.
            distinct = sorted(inputs.unique().to_pylist(), key=len)
            batches = (
                distinct[i : i + self.batch_size]
                for i in range(0, len(distinct), self.batch_size)
            )
            encoder = self.load_encoder()
            means = [
                _masked_mean(*encoder.encode_tokens(batch, self.max_tokens))
                for batch in batches
            ]
            return _l2_normalize(np.concatenate(means)).take(
                pc.index_in(inputs, pa.array(distinct, inputs.type))
            )

        # Marked nondeterministic so that a later filter on the vector can never make Spark run the encoder twice.
        return texts.withColumn(
            "embedding",
            encode.asNondeterministic()(self.model_input(col("text_content"))),
        )


@dataclass
class JoinEmbedder(TextEmbedder):
    """Averages word vectors by joining them to the tokens, for vocabularies too large to fit in worker memory."""

    token_vectors: DataFrame
    dimensions: int

    def _add_embedding(self, texts: DataFrame, key: str) -> DataFrame:
        terms = lookup(
            texts.select(key, inline(term_counts(self._tokens()))),
            self.token_vectors,
            ["token"],
            "inner",
        )
        # Unlike collecting the vectors, one sum per dimension gets codegen and partial aggregation before the shuffle.
        count = col("count").cast("double")
        mean = array(
            *(
                F.sum(get("weights", dim) * count) / F.sum(count)
                for dim in range(self.dimensions)
            )
        )
        pooled = terms.groupBy(key).agg(mean.alias("mean"))
        zeros = array_repeat(lit(0.0).cast("float"), self.dimensions)
        embedding = coalesce(l2_normalize(col("mean")), zeros)
        return texts.join(pooled, key, "left").select(
            key, "text_content", embedding.alias("embedding")
        )


@dataclass
class HashingEmbedder(TextEmbedder):
    """Builds lexical vectors by signed feature hashing of the tokens (Weinberger et al., 2009). Needs no weights.

    Tokenization runs in Spark. Building the vectors in an Arrow UDF is about twice as fast as with array functions.
    """

    buckets: int = 384

    def _add_embedding(self, texts: DataFrame, key: str) -> DataFrame:
        ship_library(texts.sparkSession)

        @arrow_udf("array<float>")
        def encode(token_lists: pa.Array) -> pa.Array:
            tokens = pc.dictionary_encode(pc.list_flatten(token_lists))
            vocabulary = tokens.dictionary.to_pylist()
            digests = [
                hashlib.md5(word.encode(), usedforsecurity=False).digest()
                for word in vocabulary
            ]
            # The first four bytes of a digest select the bucket, and the next bit the sign.
            buckets = np.array(
                [
                    int.from_bytes(digest[:4], "big") % self.buckets
                    for digest in digests
                ],
                np.intp,
            )
            signs = np.array([1.0 if digest[4] < 128 else -1.0 for digest in digests])
            row_indices = pc.list_parent_indices(token_lists).to_numpy()
            token_ids = tokens.indices.to_numpy()
            sums = np.zeros((len(token_lists), self.buckets))
            np.add.at(sums, (row_indices, buckets[token_ids]), signs[token_ids])
            return _l2_normalize(sums)

        return texts.withColumn("embedding", encode(self._tokens()))


def build_word_vector_embedder(
    token_vectors: DataFrame, max_broadcast: int = MAX_BROADCAST_WEIGHTS
) -> TextEmbedder:
    """Create the built-in embedder, which averages in-vocabulary word vectors from a table of `token` and `weights`."""
    vocab_size, dimensions = token_vectors.agg(
        F.count("*"), F.max(size("weights"))
    ).first()
    if not vocab_size:
        raise InputError("the table of word vectors is empty")
    if vocab_size * dimensions > max_broadcast:
        return JoinEmbedder(token_vectors.select("token", "weights"), dimensions)
    table = token_vectors.select("token", "weights").toArrow()
    weights = table["token"].to_pylist(), to_matrix(table["weights"]).astype(np.float32)
    broadcast_weights = token_vectors.sparkSession.sparkContext.broadcast(weights)
    return EncoderEmbedder(lambda: WordVectorEncoder(*broadcast_weights.value))


def embed_whole_pages(texts: DataFrame, embedder: TextEmbedder) -> DataFrame:
    """Return doc_id, n_passages and an embedding of the full, untruncated text for each non-blank page.

    The text is split into passages that fit the model's input limits. Their vectors are averaged, weighted by length.
    """
    passages = split_passages(col("text_ocr"), embedder.max_chars, embedder.max_tokens)
    exploded = texts.select("doc_id", posexplode(passages).alias("place", "passage"))
    embedded = embedder.embed(
        exploded.withColumn("part", struct("doc_id", "place")), "part", "passage"
    )
    ordered = sort_array(
        collect_list(
            struct("part.place", length("text_content").alias("size"), "embedding")
        )
    )
    pages = embedded.groupBy("part.doc_id").agg(ordered.alias("parts"))
    pooled = l2_normalize(mean_pooling(col("parts.embedding"), col("parts.size")))
    return pages.select(
        "doc_id", size("parts").alias("n_passages"), pooled.alias("embedding")
    )


def encoder_input_report(
    df: DataFrame,
    text_col: str,
    max_chars: int = MAX_ENCODER_CHARS,
    max_tokens: int = MAX_ENCODER_TOKENS,
) -> DataFrame:
    """Replace `text_col` with the prepared encoder input and counts of the characters and tokens lost to truncation."""
    prepared = df.withColumn(
        "prepared_text", prepare_embedding_text(col(text_col), max_chars)
    )
    n_tokens = col("n_tokens")
    return (
        prepared.withColumn("n_tokens", size(tokenize(col("prepared_text"))))
        .withColumn(
            "chars_cut", coalesce(length(text_col) - length("prepared_text"), lit(0))
        )
        .withColumn("tokens_kept", least(n_tokens, lit(max_tokens)))
        .withColumn("tokens_cut", n_tokens - col("tokens_kept"))
        .drop(text_col, "n_tokens")
    )


def find_oov_tokens(
    texts: DataFrame, queries: DataFrame, token_vectors: DataFrame
) -> DataFrame:
    """Return the out-of-vocabulary tokens of the untruncated texts, with their page, query and occurrence counts."""
    sources = {
        "page": texts.select("text_ocr").toDF("text"),
        "query": queries.select("query_text").toDF("text"),
    }
    tagged = repartition_for_compute(
        union_by_name(df.withColumn("kind", lit(kind)) for kind, df in sources.items())
    )
    token_counts = (
        tagged.select("kind", inline(term_counts(tokenize(col("text")))))
        .groupBy("token")
        .agg(
            count_if(col("kind") == "page").alias("n_pages"),
            count_if(col("kind") == "query").alias("n_queries"),
            F.sum("count").alias("n_occurrences"),
        )
    )
    return token_counts.join(token_vectors, "token", "left_anti")


def refresh_actions(
    existing: DataFrame, texts: DataFrame, embedder: TextEmbedder
) -> DataFrame:
    """Diff `texts` against the `existing` embeddings, returning doc_id, action and, if the text changed, new_text.

    The action is 'deleted' if the text has become blank, 'inserted' if the page has no vector yet, 'updated' if the
    model input has changed, and 'kept' otherwise. Blank pages without a vector are omitted.
    """

    def hash_columns(text: Column, prefix: str) -> list[Column]:
        return [
            sha2(embedder.model_input(text), 256).alias(f"{prefix}_input"),
            sha2(text, 256).alias(f"{prefix}_whole"),
        ]

    old = existing.select("doc_id", *hash_columns(col("text_content"), "old"))
    new = texts.select("doc_id", "text_ocr", *hash_columns(col("text_ocr"), "new"))
    old_input = col("old_input")
    new_input = col("new_input")
    action = (
        when(new_input.isNull(), "deleted")
        .when(old_input.isNull(), "inserted")
        .when(old_input != new_input, "updated")
        .otherwise("kept")
    )
    new_text = when(~col("old_whole").eqNullSafe(col("new_whole")), col("text_ocr"))
    joined = new.join(old, "doc_id", "left").filter(
        old_input.isNotNull() | new_input.isNotNull()
    )
    return joined.select("doc_id", action.alias("action"), new_text.alias("new_text"))


def _masked_mean(token_vectors: np.ndarray, mask: np.ndarray) -> np.ndarray:
    # Skip masked positions rather than multiplying by zero, so that NaNs in the padding cannot propagate.
    is_token = np.asarray(mask, bool)[:, :, None]
    sums = np.sum(token_vectors, axis=1, dtype=np.float64, where=is_token)
    return sums / np.maximum(is_token.sum(axis=1), MIN_MASK_SUM)


def _l2_normalize(matrix: np.ndarray) -> pa.Array:
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return to_list_array((matrix / np.maximum(norms, MIN_NORM)).astype(np.float32))

"""Queries that run each operator with its production parameters on a full table from a data directory.

Texts, spans and token ids are reported as counts and digests, so that the results of two runs are easy to compare.
"""

from collections.abc import Iterator
from hashlib import sha256
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    arrow_udf,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    octet_length,
    regexp_replace,
    replace,
    sha2,
    size,
    transform,
    trim,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from pagequarry.llm.byte_bpe import ByteBpe
from pagequarry.llm.conversation_repair import repair_conversations
from pagequarry.llm.embedding_dedup import find_near_duplicate_vectors
from pagequarry.llm.language_id import train_language_model
from pagequarry.llm.lexical_search import rank_documents
from pagequarry.llm.licenses import LICENSE_NAME_TEMPLATES, scan_licenses
from pagequarry.llm.mixing import mix_sources
from pagequarry.llm.neighbour_index import build_neighbour_index
from pagequarry.llm.simhash import find_near_duplicate_groups
from pagequarry.llm.substring_dedup import remove_repeated_passages
from pagequarry.llm.suffix_dedup import remove_repeated_bytes
from pagequarry.llm.tables import (
    read_benchmark,
    read_documents,
    read_embeddings,
    read_labels,
    read_vocabulary,
)
from pagequarry.llm.token_records import read_token_records, write_token_records
from pagequarry.llm.toxicity import train_toxicity_model
from pagequarry.operators.balance import repartition_for_compute
from pagequarry.sources.scratch import create_scratch_folder

BYTE_VOCABULARY = "byte_bpe_50k.tiktoken"
WORD_VOCABULARY = "word_bpe_49k.json"
EOS_TOKEN_ID = 1


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in 50-word passages duplicated from earlier documents, and hash the remaining text."""
    deduped = remove_repeated_passages(
        read_documents(spark, data_dir).select("doc_id", "text")
    )
    normalized = deduped.select(
        "doc_id", "n_removed", _normalize_whitespace(col("text")).alias("text")
    )
    n_spaces = octet_length("text") - octet_length(replace("text", lit(" ")))
    n_words = col("n_removed") + when(col("text") == "", 0).otherwise(n_spaces + 1)
    return normalized.select(
        "doc_id",
        n_words.alias("n_words"),
        "n_removed",
        sha2("text", 256).alias("kept_sha256"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the minimum id in its connected component (Hamming distance <= 3)."""
    groups = find_near_duplicate_groups(read_documents(spark, data_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the labels of a 20% holdout set."""
    documents = read_documents(spark, data_dir).select("doc_id", "text")
    held_out = _in_fold(0, of=5)
    model = train_toxicity_model(
        documents, read_labels(spark, data_dir).where(~held_out)
    )
    scored = repartition_for_compute(documents).select(
        "doc_id", held_out.alias("held_out"), model.rating().score.alias("score")
    )
    return scored.fillna({"held_out": False}).withColumn(
        "predicted", (col("score") >= 0.5).cast("int")
    )


def byte_bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte-level BPE token count, with digests of its token ids and decoded bytes."""
    codec = ByteBpe(read_vocabulary(spark, BYTE_VOCABULARY, tokenizer_dir))

    @arrow_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def summarize(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            pairs = (
                (ids.values.to_numpy().astype("<u4"), decoded.as_py())
                for ids, decoded in zip(*batch.flatten())
            )
            rows = (
                (len(ids), sha256(ids).hexdigest(), sha256(decoded).hexdigest())
                for ids, decoded in pairs
            )
            yield pa.array(
                rows,
                pa.struct(
                    {
                        "n_tokens": "int64",
                        "ids_sha256": "string",
                        "decoded_sha256": "string",
                    }
                ),
            )

    documents = repartition_for_compute(
        read_documents(spark, data_dir).select("doc_id", "text")
    )
    return documents.select(
        "doc_id", summarize(codec.round_trip()).alias("summary")
    ).select("doc_id", "summary.*")


def token_records_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token records, then read back each document's offset, length and checksum in the token stream."""
    records_dir = create_scratch_folder(spark, "token-records")
    tokenizer = read_vocabulary(spark, WORD_VOCABULARY, tokenizer_dir)
    write_token_records(
        read_documents(spark, data_dir), records_dir, tokenizer, EOS_TOKEN_ID
    )
    n_tokens = (octet_length("tokens") / 4).cast("long")
    records = read_token_records(spark, records_dir)
    return records.select(
        "doc_id",
        "start",
        n_tokens.alias("n_tokens"),
        crc32("tokens").alias("ids_crc32"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample and shuffle the corpus to about the same size, weighting each source by the square root of its size."""
    return mix_sources(read_documents(spark, data_dir, "source"))


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in 100-byte substrings that also occur earlier, and hash the remaining bytes."""
    deduped = remove_repeated_bytes(
        read_documents(spark, data_dir).select("doc_id", "text")
    )
    n_bytes = coalesce(octet_length("text"), lit(0)).cast("long")
    return deduped.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - octet_length("kept_bytes")).alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's edge count at cosine similarity >= 0.95 and the minimum id in its connected component."""
    return find_near_duplicate_vectors(read_embeddings(spark, data_dir))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search an index of all vectors for the ten nearest neighbours of each vector whose id is divisible by 100."""
    vectors = read_embeddings(spark, data_dir)
    return build_neighbour_index(vectors).search(
        vectors.where(col("vec_id") % 100 == 0)
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without a 25% holdout set."""
    documents = read_documents(spark, data_dir, "lang")
    held_out = _in_fold(2, of=4)
    language = (
        train_language_model(documents.where(~held_out)).identify().alias("language")
    )
    predictions = repartition_for_compute(documents.select("doc_id", "text")).select(
        "doc_id", held_out.alias("held_out"), language
    )
    return predictions.fillna({"held_out": False}).select(
        "doc_id", "held_out", col("language.lang").alias("lang_pred"), "language.score"
    )


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 documents by BM25 for each benchmark item, to surface benchmark contamination."""
    hits = rank_documents(
        read_documents(spark, data_dir), read_benchmark(spark, data_dir)
    )
    return hits.withColumnRenamed("query_id", "item_id")


def conversation_repairs(conversations: DataFrame) -> DataFrame:
    """Report each conversation's errors and minimum-cost edits, with a digest of its repaired role:text lines."""
    report, turns = repair_conversations(conversations)
    digests = _transcript_digests(turns).hint("merge")
    joined = report.join(
        digests, col("conv_id").eqNullSafe(col("transcript")), "left"
    ).drop("transcript")
    return joined.fillna({"repaired_sha256": sha256().hexdigest()})


def license_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's licenses and highest similarity, with exact license name matches listed separately."""

    def join_labels(matches: Column | str) -> Column:
        return array_join(
            array_sort(array_distinct(transform(matches, lambda match: match.label))),
            ",",
        )

    scanned = scan_licenses(read_documents(spark, data_dir).select("doc_id", "text"))
    name_matches = F.filter(
        "licenses",
        lambda match: (match.template < len(LICENSE_NAME_TEMPLATES))
        & (match.similarity == 1),
    )
    return scanned.select(
        "doc_id",
        "n_words",
        size(name_matches).cast("long").alias("n_base"),
        array_min(name_matches["start"]).cast("long").alias("first_word"),
        array_max(name_matches["start"]).cast("long").alias("last_word"),
        join_labels(name_matches).alias("base_labels"),
        join_labels("licenses").alias("labels"),
        coalesce(array_max("licenses.similarity"), lit(0.0)).alias("score"),
    )


def _transcript_digests(turns: DataFrame) -> DataFrame:
    """Hash each conversation by streaming its lines in order, since SHA-256 does not support partial aggregation."""
    lines = turns.select(
        col("conv_id").alias("transcript"),
        "place",
        concat_ws(":", "role", "text").alias("line"),
    )
    schema = StructType(
        [StructField("transcript", turns.schema["conv_id"].dataType)]
    ).add("repaired_sha256", "string")
    row_type = pa.struct(to_arrow_schema(schema))

    def hash_transcript(rows: Iterator[tuple]) -> str:
        digest = sha256()
        for index, (_, line) in enumerate(rows):
            digest.update(b"\n" + line if index else line)
        return digest.hexdigest()

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        digests = (
            (key, hash_transcript(group)) for key, group in groupby(rows, itemgetter(0))
        )
        while chunk := list(islice(digests, 10_000)):
            yield pa.RecordBatch.from_struct_array(pa.array(chunk, row_type))

    sorted_lines = lines.repartition("transcript").sortWithinPartitions(
        "transcript", "place"
    )
    return sorted_lines.select("transcript", col("line").cast("binary")).mapInArrow(
        hash_partition, schema
    )


def _in_fold(fold: int, of: int) -> Column:
    """Test whether `doc_id` hashes to `fold`. A null id gives null, excluding the row from both training and holdout."""
    return crc32(col("doc_id").cast("string").cast("binary")) % of == fold


def _normalize_whitespace(text: Column) -> Column:
    return trim(
        regexp_replace(coalesce(text, lit("")), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )

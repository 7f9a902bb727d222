"""Batch job entry points, one per operator. Input paths are Parquet files, directories or glob patterns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, size

from pagequarry.errors import InputError
from pagequarry.llm import (
    embedding_dedup,
    lexical_search,
    licenses,
    neighbour_index,
    simhash,
    substring_dedup,
    suffix_dedup,
)
from pagequarry.llm.byte_bpe import ByteBpe
from pagequarry.llm.conversation_repair import repair_conversations
from pagequarry.llm.language_id import SAMPLE_ROWS, train_language_model
from pagequarry.llm.mixing import mix_sources
from pagequarry.llm.tables import read_vocabulary
from pagequarry.llm.token_records import write_token_records
from pagequarry.llm.toxicity import MAX_TRAINING_ROWS, train_toxicity_model
from pagequarry.operators.balance import repartition_for_compute
from pagequarry.plans import JobMetrics, report
from pagequarry.sources.datasets import write_with_metrics, write_parquet
from pagequarry.sources.filesystem import join
from pagequarry.sources.tables import read_columns, read_table


def identify_languages(
    spark: SparkSession,
    documents: str,
    labelled: str,
    output: str,
    sample_rows: int = SAMPLE_ROWS,
) -> JobMetrics:
    """Add a `language` column, using a model trained on labelled documents with a `lang` column."""
    model = train_language_model(_load_documents(spark, labelled, "lang"), sample_rows)
    predictions = repartition_for_compute(_load_documents(spark, documents)).withColumn(
        "language", model.identify()
    )
    return report(
        "language ID",
        documents=write_parquet(predictions, output),
        languages=model.references.count(),
    )


def rate_toxicity(
    spark: SparkSession,
    documents: str,
    labels: str,
    output: str,
    max_rows: int = MAX_TRAINING_ROWS,
) -> JobMetrics:
    """Add a `toxicity` column with each document's score and the clauses that contributed to it."""
    corpus = _load_documents(spark, documents)
    model = train_toxicity_model(
        corpus, read_columns(spark, labels, "doc_id", "toxic"), max_rows
    )
    scored_df = repartition_for_compute(corpus).withColumn("toxicity", model.rating())
    is_toxic = col("toxicity.score") >= 0.5
    metrics = write_with_metrics(
        scored_df, output, documents=count("*"), toxic=count_if(is_toxic)
    )
    return report(
        "toxicity", **metrics, terms=len(model.lexicon), clause_weights=model.weights
    )


def drop_near_duplicates(
    spark: SparkSession,
    documents: str,
    output: str,
    shingle_words: int = simhash.SHINGLE_WORDS,
    max_distance: int = simhash.MAX_DISTANCE,
) -> JobMetrics:
    """Deduplicate the documents, keeping one from each group of near duplicates."""
    corpus = _load_documents(spark, documents)
    n_written = write_parquet(
        simhash.drop_near_duplicates(corpus, shingle_words, max_distance), output
    )
    return report("near dedup", documents=corpus.count(), kept=n_written)


def cut_repeated_passages(
    spark: SparkSession,
    documents: str,
    output: str,
    min_words: int = substring_dedup.MIN_WORDS,
) -> JobMetrics:
    """Remove passages that already appear in earlier documents."""
    deduped_df = substring_dedup.remove_repeated_passages(
        _load_documents(spark, documents), min_words
    )
    metrics = write_with_metrics(
        deduped_df, output, documents=count("*"), words_cut=F.sum("n_removed")
    )
    return report("substring dedup", **metrics)


def cut_repeated_bytes(
    spark: SparkSession,
    documents: str,
    output: str,
    min_bytes: int = suffix_dedup.MIN_BYTES,
) -> JobMetrics:
    """Remove duplicate byte spans, writing the removed spans and the remaining bytes in place of the text."""
    deduped_df = suffix_dedup.remove_repeated_bytes(
        _load_documents(spark, documents), min_bytes
    ).drop("text")
    metrics = write_with_metrics(
        deduped_df, output, documents=count("*"), spans_cut=F.sum(size("removed_spans"))
    )
    return report("suffix-array dedup", **metrics)


def mix_corpus(
    spark: SparkSession,
    documents: str,
    output: str,
    weights: Sequence[str] = (),
    exponent: float = 0.5,
    scale: float = 1.0,
    seed: int = 0,
) -> JobMetrics:
    """Write a shuffled mix of the sources, weighted by SOURCE=WEIGHT entries or, by default, a power of their sizes."""
    try:
        source_weights = {
            source: float(weight)
            for source, weight in (entry.rsplit("=", 1) for entry in weights)
        }
    except ValueError as error:
        raise InputError("each weight must have the form SOURCE=NUMBER") from error
    mixed_df = mix_sources(
        _load_documents(spark, documents, "source"),
        source_weights or None,
        exponent,
        scale,
        seed=seed,
    )
    return report("mixing", documents=write_parquet(mixed_df, output))


def encode_corpus(
    spark: SparkSession,
    documents: str,
    vocabulary: str,
    output: str,
    tokenizer_dir: str | None = None,
) -> JobMetrics:
    """Replace each document's text with byte-level BPE `token_ids`. `vocabulary` names a rank file."""
    tokenizer = ByteBpe(read_vocabulary(spark, vocabulary, tokenizer_dir))
    encoded_df = (
        repartition_for_compute(_load_documents(spark, documents))
        .withColumn("token_ids", tokenizer.encode())
        .drop("text")
    )
    metrics = write_with_metrics(
        encoded_df, output, documents=count("*"), tokens=F.sum(size("token_ids"))
    )
    return report("encoding", **metrics)


def write_records(
    spark: SparkSession,
    documents: str,
    vocabulary: str,
    end_id: int,
    output: str,
    tokenizer_dir: str | None = None,
) -> JobMetrics:
    """Write the documents as indexed binary records to a new directory. `vocabulary` names a tokenizer JSON file."""
    tokenizer_json = read_vocabulary(spark, vocabulary, tokenizer_dir)
    n_records = write_token_records(
        _load_documents(spark, documents), output, tokenizer_json, end_id
    )
    return report("token records", records=n_records)


def group_embeddings(
    spark: SparkSession,
    vectors: str,
    output: str,
    min_cosine: float = embedding_dedup.MIN_COSINE,
) -> JobMetrics:
    """Assign each vector to a near-duplicate group and flag the one to keep."""
    groups = embedding_dedup.find_near_duplicate_vectors(
        _load_vectors(spark, vectors), min_cosine
    )
    metrics = write_with_metrics(
        groups, output, vectors=count("*"), kept=count_if(col("kept"))
    )
    return report("embedding dedup", **metrics)


def index_vectors(
    spark: SparkSession,
    vectors: str,
    index: str,
    k: int = neighbour_index.K,
    recall: float = neighbour_index.TARGET_RECALL,
    sample_rows: int = neighbour_index.SAMPLE_ROWS,
) -> JobMetrics:
    """Build and write an approximate nearest neighbour index, tuned to the target `recall` at `k`."""
    ann_index = neighbour_index.build_neighbour_index(
        _load_vectors(spark, vectors), k, recall, sample_rows
    )
    metrics = {
        "partitions": len(ann_index.router.biases),
        "probes": ann_index.probes,
        "recall": ann_index.recall,
    }
    return report("vector index", vectors=ann_index.write(index), **metrics)


def find_neighbours(
    spark: SparkSession,
    index: str,
    queries: str,
    output: str,
    k: int = neighbour_index.K,
) -> JobMetrics:
    """Write the approximate `k` nearest neighbours of each query vector."""
    hits = neighbour_index.NeighbourIndex.read(spark, index).search(
        _load_vectors(spark, queries), k
    )
    return report("neighbours", hits=write_parquet(hits, output))


def search_documents(
    spark: SparkSession,
    documents: str,
    queries: str,
    output: str,
    k: int = lexical_search.K,
    key: str = "query_id",
) -> JobMetrics:
    """Write the top `k` documents by BM25 for each query. Queries need a text column and the id column named by `key`."""
    queries_df = read_columns(spark, queries, "text", query_id=key)
    hits = lexical_search.rank_documents(
        _load_documents(spark, documents), queries_df, k
    )
    return report("lexical search", hits=write_parquet(hits, output))


def repair_chats(spark: SparkSession, conversations: str, output: str) -> JobMetrics:
    """Repair the conversations, writing their `turns` and a `report` of errors and edits under `output`."""
    result = repair_conversations(
        read_columns(spark, conversations, "conv_id", "turn", "role", "text")
    )
    n_edited = count_if(col("audit").rlike("[^K]"))
    metrics = write_with_metrics(
        result.report, join(output, "report"), conversations=count("*"), edited=n_edited
    )
    return report(
        "conversation repair",
        **metrics,
        turns=write_parquet(result.turns, join(output, "turns"))
    )


def find_licenses(
    spark: SparkSession,
    documents: str,
    output: str,
    templates: Sequence[str] = (),
    min_similarity: float = licenses.MIN_SIMILARITY,
) -> JobMetrics:
    """Detect each document's `licenses` using the built-in templates and any custom ones given as LABEL=WORDING."""
    custom_templates = [
        licenses.LicenseTemplate(*entry.partition("=")[::2]) for entry in templates
    ]
    scanned_df = licenses.scan_licenses(
        _load_documents(spark, documents),
        [*licenses.TEMPLATES, *custom_templates],
        min_similarity,
    )
    n_licensed = count_if(size("licenses") > 0)
    return report(
        "license scan",
        **write_with_metrics(
            scanned_df, output, documents=count("*"), with_license=n_licensed
        )
    )


JOBS = (
    identify_languages,
    rate_toxicity,
    drop_near_duplicates,
    cut_repeated_passages,
    cut_repeated_bytes,
    mix_corpus,
    encode_corpus,
    write_records,
    group_embeddings,
    index_vectors,
    find_neighbours,
    search_documents,
    repair_chats,
    find_licenses,
)


def _load_documents(
    spark: SparkSession, path: str, *extra_required_cols: str
) -> DataFrame:
    return read_table(spark, path, "doc_id", "text", *extra_required_cols)


def _load_vectors(spark: SparkSession, path: str) -> DataFrame:
    return read_columns(spark, path, "vec_id", "embedding")

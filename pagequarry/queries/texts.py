"""Queries over scans, their OCR texts and the resulting embeddings."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, sha2

from pagequarry.frames import union_by_name
from pagequarry.functions.text import clean_text
from pagequarry.models import png
from pagequarry.models.interfaces import ImageDecoder
from pagequarry.operators import review
from pagequarry.operators.balance import repartition_for_compute
from pagequarry.operators.ocr import (
    OcrEngine,
    verify_ocr_texts,
    count_outcomes,
    select_scan_origins,
    measure_scans,
)
from pagequarry.operators.text_embedding import (
    HashingEmbedder,
    TextEmbedder,
    embed_whole_pages,
    encoder_input_report,
    find_oov_tokens,
    build_word_vector_embedder,
)
from pagequarry.plans import browsing, embedding, ocr, storage
from pagequarry.queries.collection import (
    DIMENSIONS,
    Collection,
    union_pages_and_queries,
)
from pagequarry.sources.filesystem import join
from pagequarry.sources.row_lists import filter_by_origin
from pagequarry.sources.scratch import create_scratch_folder


def image_intake_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the format and status of every scan and page image, distinguishing unsupported from corrupt files."""
    output = create_scratch_folder(spark, "image-audit")
    ocr.audit_intake(
        spark, *Collection(spark, data_dir).paths("scans", "image_files"), output
    )
    return spark.read.parquet(join(output, "audit"))


def distinct_scan_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size and SHA-256 of one scan per page, to compare deliveries. Image bytes are not shuffled."""
    scans = Collection(spark, data_dir).scans()
    manifest_columns = length("content").cast("long").alias("n_bytes"), sha2(
        "content", 256
    ).alias("sha256")
    return filter_by_origin(scans, select_scan_origins(scans)).select(
        "doc_id", *manifest_columns
    )


def scan_size_gate(
    spark: SparkSession, data_dir: str, decoder: ImageDecoder = png.decode
) -> DataFrame:
    """Return each scan's dimensions, whether it meets the minimum size for OCR, and its downscaled dimensions."""
    return measure_scans(Collection(spark, data_dir).scans(), decode=decoder)


def page_ocr_job(
    spark: SparkSession, data_dir: str, engine: OcrEngine | None = None
) -> DataFrame:
    """Run OCR on every scan and return the stored text. Uses the built-in engine by default."""
    return _run_ocr_and_read_results(spark, data_dir, engine).select(
        "doc_id", "text_ocr"
    )


def resumable_ocr_job(
    spark: SparkSession, data_dir: str, engine: OcrEngine | None = None, slices: int = 3
) -> DataFrame:
    """Run OCR, committing each slice so the job can resume, and return each page's stored text and outcome."""
    collection = Collection(spark, data_dir)
    folder = create_scratch_folder(spark, "sliced-ocr")
    output = join(folder, "ocr")
    engine = engine or collection.ocr_engine()
    slice_options = {
        "work": join(folder, "slices"),
        "slice_pages": 1 + collection.scans().count() // slices,
    }
    ocr.recognise_scans(
        spark, collection.path("scans"), output, engine, distinct=True, **slice_options
    )
    return spark.read.parquet(output).drop("error")


def word_box_extraction_job(
    spark: SparkSession, data_dir: str, engine: OcrEngine | None = None
) -> DataFrame:
    """Extract each page's words with bounding boxes and confidence scores. Uses the built-in engine by default."""
    collection = Collection(spark, data_dir)
    output = create_scratch_folder(spark, "words")
    ocr.extract_words(
        spark, collection.path("scans"), output, engine or collection.ocr_engine()
    )
    return spark.read.parquet(output)


def ocr_outcome_counts(
    spark: SparkSession, data_dir: str, engine: OcrEngine | None = None
) -> DataFrame:
    """Run OCR and count the stored results by outcome: success, or the reason no text was extracted."""
    return count_outcomes(_run_ocr_and_read_results(spark, data_dir, engine))


def ocr_retry_merge(
    spark: SparkSession, data_dir: str, engine: OcrEngine | None = None
) -> DataFrame:
    """Retry OCR on scans with missing or failed text, and return the merged page texts with each page's action."""
    collection = Collection(spark, data_dir)
    table_path = create_scratch_folder(spark, "text-table")
    storage.import_pages(spark, collection.path("page_texts"), table_path)
    actions = ocr.retry_failed_pages(
        spark, collection.path("scans"), table_path, engine or collection.ocr_engine()
    )
    return (
        storage.open_page_table(spark, table_path)
        .read()
        .join(actions, "doc_id", "left")
        .fillna({"action": "kept"})
    )


def stored_text_agreement(
    spark: SparkSession, data_dir: str, engine: OcrEngine | None = None
) -> DataFrame:
    """Score how well each apparently valid stored text matches its scan, to detect stale texts that retries skip."""
    collection = Collection(spark, data_dir)
    return verify_ocr_texts(
        collection.scans(), collection.page_texts(), engine or collection.ocr_engine()
    )


def ocr_text_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the OCR job's text cleaning to each stored text."""
    return (
        Collection(spark, data_dir)
        .page_texts()
        .select("doc_id", clean_text(col("text_ocr")).alias("text_clean"))
    )


def ocr_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the valid, empty and failed OCR texts across the collection."""
    return review.ocr_quality(Collection(spark, data_dir).page_texts())


def page_text_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's OCR status and a text snippet for review."""
    return review.page_snippets(Collection(spark, data_dir).page_texts())


def doc_id_search(
    spark: SparkSession,
    data_dir: str,
    pattern: str = " (report|ÉTUDE).[1-9] ",
    limit: int = 5000,
) -> DataFrame:
    """Return the first `limit` page ids that match a case-insensitive regex, with the total match count."""
    return review.search_doc_ids(
        Collection(spark, data_dir).page_texts(), pattern, limit
    )


def page_text_lookup(
    spark: SparkSession,
    data_dir: str,
    doc_ids: Sequence[str] = ("cover-0-p1", "COVER-0-P1", "memo-0-p0"),
) -> DataFrame:
    """Return the text and status for each requested page id, including ids that do not exist."""
    return review.look_up_pages(Collection(spark, data_dir).page_texts(), doc_ids)


def indexed_id_search(
    spark: SparkSession,
    data_dir: str,
    pattern: str = " (report|ÉTUDE).[1-9] ",
    limit: int = 5000,
) -> DataFrame:
    """Search page ids using a page store's trigram index, which reads few ids when the pattern is selective."""
    return browsing.find_page_ids(
        spark, Collection(spark, data_dir).page_store(), pattern, limit
    )


def stored_page_lookup(
    spark: SparkSession,
    data_dir: str,
    doc_ids: Sequence[str] = ("cover-0-p1", "COVER-0-P1", "memo-0-p0"),
) -> DataFrame:
    """Look up pages in a page store, where bucketing and Bloom filters prune reads to about one row group per id."""
    return browsing.show_pages(
        spark, join(Collection(spark, data_dir).page_store(), "texts"), doc_ids
    )


def embedding_text_preparation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the encoder input for each page and query, and how much is truncated by the encoder's limits."""
    collection = Collection(spark, data_dir)
    texts = union_pages_and_queries(
        collection.page_texts(), collection.search_queries()
    )
    return encoder_input_report(repartition_for_compute(texts), "text_ocr")


def encoder_vocabulary_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the out-of-vocabulary tokens that the built-in embedder ignores, with their frequencies."""
    collection = Collection(spark, data_dir)
    return find_oov_tokens(
        collection.page_texts(), collection.search_queries(), collection.token_vectors()
    )


def text_embedding_job(
    spark: SparkSession, data_dir: str, text_embedder: TextEmbedder | None = None
) -> DataFrame:
    """Embed all pages and queries and return the stored vectors. Uses the built-in embedder by default."""
    collection = Collection(spark, data_dir)
    output = create_scratch_folder(spark, "text-embeddings")
    embedder = text_embedder or collection.text_embedder()
    embedding.embed_texts(
        spark, *collection.paths("page_texts", "search_queries"), output, embedder
    )
    return union_pages_and_queries(
        *(
            spark.read.parquet(join(output, f"{kind}_embeddings"))
            for kind in ("page", "query")
        )
    )


def whole_page_embedding(
    spark: SparkSession, data_dir: str, text_embedder: TextEmbedder | None = None
) -> DataFrame:
    """Embed the full text of each page, so that content beyond the encoder's input limit is also searchable."""
    collection = Collection(spark, data_dir)
    return embed_whole_pages(
        collection.page_texts(), text_embedder or collection.text_embedder()
    )


def joined_text_embedding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean-pool word vectors over each page's full text, joining on tokens to support vocabularies of any size."""
    collection = Collection(spark, data_dir)
    embedder = build_word_vector_embedder(collection.token_vectors(), max_broadcast=0)
    full_text_embedder = replace(embedder, max_chars=None, max_tokens=None)
    return full_text_embedder.embed(collection.page_texts(), "doc_id", "text_ocr").drop(
        "text_content"
    )


def hashed_text_embedding(
    spark: SparkSession, data_dir: str, buckets: int = 384
) -> DataFrame:
    """Compute a lexical vector for each page by feature hashing its tokens."""
    texts = Collection(spark, data_dir).page_texts()
    return (
        HashingEmbedder(buckets).embed(texts, "doc_id", "text_ocr").drop("text_content")
    )


def vector_normalization(
    spark: SparkSession, data_dir: str, dimensions: int = DIMENSIONS
) -> DataFrame:
    """Validate every stored vector and return its status, plus its L2 norm and unit vector if it is valid."""

    def validate_and_normalize(table: str, key: str) -> DataFrame:
        output = create_scratch_folder(spark, "normalized-vectors")
        embedding.normalize_vectors(
            spark, Collection(spark, data_dir).path(table), output, dimensions
        )
        valid_df = spark.read.parquet(join(output, "normalized")).withColumn(
            "status", lit("ok")
        )
        invalid_df = spark.read.parquet(join(output, "quarantine")).drop("embedding")
        return union_by_name([valid_df, invalid_df]).select(
            key, "status", "norm", col("embedding").alias("unit_vector")
        )

    return union_pages_and_queries(
        validate_and_normalize("page_vectors", "doc_id"),
        validate_and_normalize("query_vectors", "query_id"),
    )


def _run_ocr_and_read_results(
    spark: SparkSession, data_dir: str, engine: OcrEngine | None
) -> DataFrame:
    collection = Collection(spark, data_dir)
    output = create_scratch_folder(spark, "ocr")
    ocr.recognise_scans(
        spark, collection.path("scans"), output, engine or collection.ocr_engine()
    )
    return spark.read.parquet(output)

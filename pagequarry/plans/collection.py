"""Jobs that build a search collection and update it incrementally from new scans.

A collection is a folder with the tables texts, page_embeddings, results and metrics, and the dataset query_embeddings.
Update n writes version n of each table, so a restarted job can detect which steps have completed.
"""

from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pagequarry.errors import InputError, OutputError
from pagequarry.operators.evaluation import precision_at_k
from pagequarry.operators.ocr import OcrEngine, get_pending_origins
from pagequarry.operators.relevance import PAIR_KEYS
from pagequarry.operators.search.exact import nearest_pages
from pagequarry.operators.search.incremental import refresh_hits
from pagequarry.operators.text_embedding import TextEmbedder, refresh_actions
from pagequarry.plans import JobMetrics, report
from pagequarry.plans.embedding import apply_refresh, embed_queries
from pagequarry.plans.ocr import PAGES_PER_SLICE, recognise_in_slices
from pagequarry.plans.reports import (
    validate_export_target,
    read_plain_export,
    write_report,
)
from pagequarry.sources import filesystem, tables
from pagequarry.sources.filesystem import join
from pagequarry.sources.keyed_table import KeyedTable
from pagequarry.sources.scratch import materialize
from pagequarry.sources.slices import compute_input_version

# The viewer shows Precision@10.
K = 10


class SearchCollection:
    """The tables and marker files of a collection. Version 0 is the initial build."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self.texts = KeyedTable(spark, join(folder, "texts"), ["doc_id"])
        self.vectors = KeyedTable(spark, join(folder, "page_embeddings"), ["doc_id"])
        self.hits = KeyedTable(spark, join(folder, "results"), ["query_id"])
        self.metrics = KeyedTable(spark, join(folder, "metrics"), ["query_id"])
        self.queries = join(folder, "query_embeddings")

    def next_version(self) -> int:
        """Return the first version without a FINISHED marker."""
        return next(
            version for version in count() if self.note(version, "FINISHED") is None
        )

    def work_folder(self, version: int) -> str:
        """Return the folder that holds an update's OCR slices and marker files."""
        return join(self.folder, "updates", f"{version:06d}")

    def note(self, version: int, name: str) -> str | None:
        """Read an update's marker file, or return None if it does not exist."""
        path = join(self.work_folder(version), f"_{name}")
        return (
            filesystem.read_bytes(self.spark, path, 100).decode()
            if filesystem.is_file(self.spark, path)
            else None
        )

    def write_note(self, version: int, name: str, text: str = "") -> None:
        """Write a marker file that records state for later runs."""
        filesystem.write_bytes(
            self.spark,
            join(self.work_folder(version), f"_{name}"),
            text.encode(),
            overwrite=True,
        )

    def query_vectors(self) -> DataFrame:
        """Return query_id and embedding for the non-blank queries."""
        return tables.read_query_vectors(self.spark, self.queries)


def build_collection(
    spark: SparkSession,
    texts: str,
    queries: str,
    judgments: str,
    collection: str,
    text_embedder: TextEmbedder,
) -> JobMetrics:
    """Create an updatable collection of page texts, embeddings, and each query's top 10 hits and precision."""
    store = SearchCollection(spark, collection)
    if store.next_version():
        raise OutputError(f"{collection} already holds a collection")
    page_texts = tables.read_page_texts(spark, texts)
    judgments_df = tables.read_judgments(spark, judgments)
    embed_queries(spark, queries, store.queries, text_embedder)
    vectors = store.vectors.replace(
        text_embedder.embed(store.texts.replace(page_texts, 0), "doc_id", "text_ocr"), 0
    )
    hits = store.hits.replace(
        nearest_pages(store.query_vectors(), vectors.drop("text_content"), K), 0
    )
    store.metrics.replace(precision_at_k(hits, judgments_df, K), 0)
    store.write_note(0, "FINISHED")
    return report("collection", pages_encoded=vectors.count(), hits=hits.count())


def update_collection(
    spark: SparkSession,
    scans: str,
    judgments: str,
    collection: str,
    viewer: str,
    engine: OcrEngine,
    text_embedder: TextEmbedder,
    replace_files: bool = False,
    slice_pages: int = PAGES_PER_SLICE,
) -> JobMetrics:
    """Run OCR on scans whose text is missing, blank or an error, update embeddings and hits, and republish all hits.

    The hits match a full search of all texts, so the embedder must be the one that built the collection. To resume an
    interrupted update, rerun it with the same scans: completed steps and OCR slices are skipped, and the counts cover
    the whole update. `replace_files` allows overwriting the viewer's four files even if something else wrote them.
    """
    store = SearchCollection(spark, collection)
    judgments_df = tables.read_judgments(spark, judgments)
    if not (version := store.next_version()):
        raise InputError(f"{collection} does not hold a collection")
    pages = tables.read_scans(spark, scans)
    validate_export_target(spark, viewer, plain=True, replace_files=replace_files)
    _pin_scans(store, version, compute_input_version(spark, scans))

    pending = get_pending_origins(pages, store.texts.read_before(version))
    ocr_run = recognise_in_slices(
        spark, scans, pending, engine, store.work_folder(version), slice_pages
    )
    ocr_texts = ocr_run.results.select("doc_id", "text_ocr")
    if not store.texts.holds(version):
        store.texts.upsert(ocr_texts, version=version)

    existing_vectors = store.vectors.read_before(
        version, among=ocr_texts.select("doc_id")
    )
    actions = materialize(
        refresh_actions(existing_vectors, ocr_texts, text_embedder), "refresh-actions"
    )
    if not store.vectors.holds(version):
        apply_refresh(actions, existing_vectors, store.vectors, text_embedder, version)
    if not store.hits.holds(version):
        _update_hits(
            store, version, actions.filter(col("action") != "kept").select("doc_id")
        )
    if not store.metrics.holds(version):
        store.metrics.replace(
            precision_at_k(store.hits.read(), judgments_df, K), version
        )

    queries_df = tables.read_columns(
        spark, store.queries, "query_id", query_text="text_content"
    )
    report_inputs = (
        store.hits.read(),
        store.texts.read(),
        queries_df,
        store.metrics.read(),
    )
    exported = write_report(
        *report_inputs, viewer, plain=True, replace_files=replace_files
    )
    job_metrics = {
        "pages_recognised": ocr_texts.count(),
        "pages_encoded": actions.filter(
            col("action").isin("inserted", "updated")
        ).count(),
        "queries_searched_again": int(store.note(version, "SEARCHED_AGAIN")),
    }
    store.write_note(version, "FINISHED")
    return report(
        "collection update", version=version, **job_metrics, exported=exported
    )


def show_update(spark: SparkSession, collection: str, viewer: str) -> DataFrame:
    """Return the published hits and precision alongside their values before the collection's last update."""
    store = SearchCollection(spark, collection)
    if (version := store.next_version() - 1) < 1:
        raise InputError(f"{collection} has not been updated")
    published = read_plain_export(spark, viewer, ["results", "metrics"])
    hits = published.filter(col("rank").isNotNull()).select(
        "query_id", "rank", "doc_id", "similarity"
    )
    precisions = published.filter(col("rank").isNull()).select(
        "query_id", "precision_at_10"
    )
    old_ranks = store.hits.read_before(version).select(
        *PAIR_KEYS, col("rank").alias("old_rank")
    )
    old_metrics = store.metrics.read_before(version).select(
        "query_id", col("precision_at_10").alias("old_precision")
    )
    joined = (
        hits.join(old_ranks, PAIR_KEYS, "left")
        .join(precisions, "query_id")
        .join(old_metrics, "query_id", "left")
    )
    return joined.select(*hits.columns, "old_rank", "precision_at_10", "old_precision")


def _pin_scans(store: SearchCollection, version: int, input_version: str) -> None:
    """Record the scans' input version or, once the update has written its texts, require the same scans to resume."""
    if not store.texts.holds(version):
        store.write_note(version, "SCANS", input_version)
    elif store.note(version, "SCANS") != input_version:
        raise InputError(
            f"update {version} of {store.folder} stopped, and must first be finished with its own scans"
        )


def _update_hits(store: SearchCollection, version: int, changed_ids: DataFrame) -> None:
    """Refresh the hits, writing only the queries whose results changed."""
    old_hits = store.hits.read_before(version)
    pages = store.vectors.read().drop("text_content")
    new_hits, n_recomputed = refresh_hits(
        old_hits, store.query_vectors(), pages, changed_ids, K
    )
    hit_counts = old_hits.unionByName(new_hits).groupBy(*old_hits.columns).count()
    changed_queries = hit_counts.filter(col("count") == 1).select("query_id").distinct()
    removed_queries = (
        old_hits.select("query_id").distinct().join(new_hits, "query_id", "left_anti")
    )
    store.write_note(version, "SEARCHED_AGAIN", str(n_recomputed))
    store.hits.upsert(
        new_hits.join(changed_queries, "query_id", "left_semi"),
        removed=removed_queries,
        version=version,
    )

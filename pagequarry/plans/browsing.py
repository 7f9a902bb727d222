"""Jobs that bucket and index page texts for browsing, and the lookups, id searches and drill-downs that use them.

`store-pages` writes the page store `texts` and the datasets `id_postings` and `id_trigrams` under one folder. Every job
that reads page texts also accepts the path of a page store.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from pagequarry.operators import review
from pagequarry.operators.highlights import PASSAGE_LENGTH, highlight_hits
from pagequarry.operators.id_index import IdIndex, build_id_index, find_candidate_ids
from pagequarry.plans import JobMetrics, report
from pagequarry.plans.indexing import get_completed_dataset_paths
from pagequarry.sources import tables
from pagequarry.sources.datasets import write_parquet
from pagequarry.sources.filesystem import join
from pagequarry.sources.page_store import is_page_store, write_page_store

_DATASET_NAMES = ("texts", "id_postings", "id_trigrams")


def store_pages(
    spark: SparkSession, texts: str, store: str, buckets: int | None = None
) -> JobMetrics:
    """Write the page texts under `store`, bucketed by id, with Bloom filters and a trigram index of the ids."""
    pages_path, postings_path, trigrams_path = (
        join(store, name) for name in _DATASET_NAMES
    )
    buckets = write_page_store(
        tables.read_page_texts(spark, texts), pages_path, buckets
    )
    index = build_id_index(tables.read_page_texts(spark, pages_path))
    counts = {
        "postings": write_parquet(index.postings, postings_path),
        "trigrams": write_parquet(index.lengths, trigrams_path),
    }
    return report("page store", buckets=buckets, **counts)


def find_page_ids(
    spark: SparkSession, store: str, pattern: str = "", limit: int = 5000
) -> DataFrame:
    """Return the first stored page ids that match a case-insensitive regular expression, and the total match count.

    A pattern containing a selective literal trigram reads only that trigram's postings. Any other scans all ids.
    """
    pages_path, *index_paths = get_completed_dataset_paths(
        spark, store, *_DATASET_NAMES
    )
    candidates = find_candidate_ids(
        IdIndex(*(tables.read_table(spark, path) for path in index_paths)), pattern
    )
    ids = (
        tables.read_page_texts(spark, pages_path) if candidates is None else candidates
    )
    return review.search_doc_ids(ids, pattern, limit)


def show_pages(spark: SparkSession, texts: str, doc_ids: Sequence[str]) -> DataFrame:
    """Return the text and OCR status of the given pages, including those that do not exist."""
    return review.look_up_pages(tables.read_page_texts(spark, texts), doc_ids)


def enrich_results(
    spark: SparkSession, results: str, queries: str, texts: str, judgments: str
) -> DataFrame:
    """Enrich each hit with the fields a viewer displays. Texts in a page store are joined without being shuffled."""
    hits = tables.read_hits(spark, results)
    queries_df = tables.read_search_queries(spark, queries)
    pages = tables.read_page_texts(spark, texts)
    judgments_df = tables.read_judgments(spark, judgments)
    return review.enrich_hits(
        hits, queries_df, pages, judgments_df, in_buckets=is_page_store(spark, texts)
    )


def highlight_results(
    spark: SparkSession,
    results: str,
    queries: str,
    texts: str,
    chars: int = PASSAGE_LENGTH,
) -> DataFrame:
    """Return each hit with the page passage that contains the most query terms, and the offsets to highlight."""
    hits = tables.read_hits(spark, results)
    queries_df = tables.read_search_queries(spark, queries)
    return highlight_hits(hits, queries_df, tables.read_page_texts(spark, texts), chars)

"""Readers for a collection's tables, and loaders for the built-in models whose weights are stored in them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from pagequarry.operators.ocr import OcrEngine, build_glyph_engine
from pagequarry.operators.text_embedding import TextEmbedder, build_word_vector_embedder
from pagequarry.operators.vectors import usable_vectors
from pagequarry.plans.browsing import store_pages
from pagequarry.sources import tables
from pagequarry.sources.filesystem import join
from pagequarry.sources.images import read_image_files
from pagequarry.sources.reports import read_report_files
from pagequarry.sources.scratch import create_scratch_folder

# Expected dimensionality of stored vectors, unless overridden per query.
DIMENSIONS = 64
RANKED_HIT_COLUMNS = ("query_id", "rank", "doc_id", "similarity")


class Collection:
    """A folder that holds each table as <name>.parquet, either a file or a folder of files."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def path(self, table_name: str) -> str:
        return join(self.folder, f"{table_name}.parquet")

    def paths(self, *table_names: str) -> list[str]:
        return [self.path(name) for name in table_names]

    def layout_pages(self) -> DataFrame:
        return tables.read_layout_pages(self.spark, self.path("layout_pages"))

    def image_files(self) -> DataFrame:
        return read_image_files(self.spark, self.path("image_files"))

    def scans(self) -> DataFrame:
        return tables.read_scans(self.spark, self.path("scans"))

    def page_texts(self) -> DataFrame:
        return tables.read_page_texts(self.spark, self.path("page_texts"))

    def page_store(self) -> str:
        """Write the page texts to a store for browsing and return its path, valid until the application ends."""
        folder = create_scratch_folder(self.spark, "page-store")
        store_pages(self.spark, self.path("page_texts"), folder)
        return folder

    def search_queries(self) -> DataFrame:
        return tables.read_search_queries(self.spark, self.path("search_queries"))

    def page_vectors(self) -> DataFrame:
        return tables.read_page_vectors(self.spark, self.path("page_vectors"))

    def query_vectors(self) -> DataFrame:
        return tables.read_query_vectors(self.spark, self.path("query_vectors"))

    def usable_vectors(self, dimensions: int) -> tuple[DataFrame, DataFrame]:
        """Return the query vectors and page vectors that are finite and have the given dimensionality."""
        return usable_vectors(self.query_vectors(), dimensions), usable_vectors(
            self.page_vectors(), dimensions
        )

    def judgments(self) -> DataFrame:
        return tables.read_judgments(self.spark, self.path("judgments"))

    def run_hits(self) -> DataFrame:
        return tables.read_hits(self.spark, self.path("run_hits"))

    def report_files(self) -> DataFrame:
        return read_report_files(self.spark, self.path("report_files"))

    def token_vectors(self) -> DataFrame:
        return tables.read_token_vectors(self.spark, self.path("token_vectors"))

    def ocr_engine(self) -> OcrEngine:
        """Create the built-in OCR engine for the font in the `glyphs` table."""
        return build_glyph_engine(tables.read_glyphs(self.spark, self.path("glyphs")))

    def text_embedder(self) -> TextEmbedder:
        """Create the built-in text embedder from the weights in the `token_vectors` table."""
        return build_word_vector_embedder(self.token_vectors())


def union_pages_and_queries(pages: DataFrame, queries: DataFrame) -> DataFrame:
    """Union two id-first DataFrames by position, returning kind, id and the remaining columns named as in `pages`."""

    def tag_with_kind(df: DataFrame, kind: str) -> DataFrame:
        return df.select(
            lit(kind).alias("kind"), col(df.columns[0]).alias("id"), *df.columns[1:]
        )

    return tag_with_kind(pages, "page").union(tag_with_kind(queries, "query"))

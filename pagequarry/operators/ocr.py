"""Run OCR on scanned pages and record why a page produced no text.

Scans are rows of `doc_id` and `content`, the encoded image. Images are decoded only inside a task, one page at a time.
"""

import logging
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    arrow_udf,
    coalesce,
    col,
    size,
    when,
)

from pagequarry.arrays import to_matrix
from pagequarry.errors import InputError
from pagequarry.frames import count_by
from pagequarry.functions.geometry import (
    MAX_SIDE,
    MIN_SIDE,
    fit_dimensions,
    passes_size_gate,
)
from pagequarry.functions.text import (
    MAX_TEXT_CHARS,
    MIN_TEXT_CHARS,
    clean_text,
    join_ocr_lines,
    ocr_status,
    tokenize,
)
from pagequarry.models import png
from pagequarry.models.builtin import GlyphRecogniser
from pagequarry.models.interfaces import (
    ENVIRONMENT_ERRORS,
    ImageDecoder,
    Recogniser,
    model_input,
    cache_per_worker,
    open_picture,
)
from pagequarry.models.pixels import Picture
from pagequarry.operators.balance import repartition_for_compute, suggest_num_tasks
from pagequarry.session import ship_library
from pagequarry.sources.row_lists import filter_by_origin
from pagequarry.sources.sizes import saturates_cluster

logger = logging.getLogger(__name__)

# Possible OCR outcomes for a page.
OUTCOMES = ("no_image", "broken", "too_small", "no_text", "ok")
MAX_FONT_SYMBOLS = 65_536

_OCR_RESULT_TYPE = pa.struct(
    [("lines", pa.list_(pa.string())), ("fault", pa.string()), ("error", pa.string())]
)


@dataclass(frozen=True)
class OcrEngine:
    """A recogniser loader with its preprocessing and postprocessing settings."""

    load_recogniser: Callable[[], Recogniser]
    decode: ImageDecoder = png.decode
    min_side: int = MIN_SIDE
    max_side: int = MAX_SIDE
    min_chars: int = MIN_TEXT_CHARS
    max_chars: int | None = MAX_TEXT_CHARS

    def __post_init__(self):
        object.__setattr__(
            self, "load_recogniser", cache_per_worker(self.load_recogniser)
        )

    def read(self, picture: Picture) -> dict[str, object]:
        """Run OCR inside a task. Return `lines`, a `fault` for a rejected picture, or the recogniser's `error`."""
        if min(picture.width, picture.height) < self.min_side:
            return {"fault": "too_small"}
        recogniser = self.load_recogniser()
        image = model_input(recogniser, picture, self.max_side)
        try:
            return {"lines": [line.strip() for line in recogniser.read_lines(image)]}
        except ENVIRONMENT_ERRORS:
            raise
        except Exception as error:
            logger.warning("the recogniser failed on a page", exc_info=True)
            return {"error": repr(error)}

    def stored_text(self, lines: Column) -> Column:
        """Join and clean a page's OCR lines. The result is never null."""
        return clean_text(join_ocr_lines(lines), self.min_chars, self.max_chars)


def build_glyph_engine(glyphs: DataFrame) -> OcrEngine:
    """Build an engine that uses the built-in recogniser, from a font given as rows of `symbol` and `dots`."""
    font = glyphs.select("symbol", "dots").limit(MAX_FONT_SYMBOLS + 1).toArrow()
    if not 0 < font.num_rows <= MAX_FONT_SYMBOLS:
        raise InputError(f"a font must have between 1 and {MAX_FONT_SYMBOLS} symbols")
    return OcrEngine(
        partial(
            GlyphRecogniser,
            font["symbol"].to_pylist(),
            to_matrix(font["dots"]).astype(bool),
        )
    )


def recognise_pages(
    scans: DataFrame, engine: OcrEngine, tasks: int | None = None
) -> DataFrame:
    """Run OCR on every row of `scans` and return doc_id, cleaned text_ocr, outcome and any recogniser `error`.

    An unreadable page gets empty text and an outcome giving the reason. If the recogniser or decoder fails to load or
    runs out of memory, the job fails, since valid pages would otherwise come back empty.
    """
    ship_library(scans.sparkSession)

    @arrow_udf("struct<lines: array<string>, fault: string, error: string>")
    def run_ocr(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for contents in batches:
            engine.load_recogniser()
            yield pa.array(
                [_recognise_page(content.as_py(), engine) for content in contents],
                _OCR_RESULT_TYPE,
            )

    # Marked nondeterministic so that a later filter on the text can never make Spark run the recogniser twice.
    results = repartition_for_compute(scans, tasks).select(
        "doc_id", run_ocr.asNondeterministic()("content").alias("reading")
    )
    text = engine.stored_text(col("reading.lines"))
    outcome = coalesce("fault", when(col("text_ocr") == "", "no_text").otherwise("ok"))
    return results.select(
        "doc_id", text.alias("text_ocr"), "reading.fault", "reading.error"
    ).select("doc_id", "text_ocr", outcome.alias("outcome"), "error")


def deduplicate_scans(scans: DataFrame) -> DataFrame:
    """Deduplicate scans by doc_id and return doc_id and content. The input must have an `origin` column.

    For large datasets, rows are selected from the IDs alone, so no images are shuffled however many duplicates exist.
    """
    if saturates_cluster(scans):
        return filter_by_origin(scans, select_scan_origins(scans)).select(
            "doc_id", "content"
        )
    return _drop_duplicate_scans(scans)


def select_scan_origins(scans: DataFrame) -> DataFrame:
    """Select one scan origin per doc_id, without reading any image content."""
    return scans.groupBy("doc_id").agg(F.min("origin").alias("origin"))


def get_pending_origins(scans: DataFrame, texts: DataFrame) -> DataFrame:
    """Return `select_scan_origins` for pages whose stored text is missing, blank or an error message."""
    return select_scan_origins(scans).join(
        _filter_valid_texts(texts), "doc_id", "left_anti"
    )


def get_pending_scans(scans: DataFrame, texts: DataFrame) -> DataFrame:
    """Return one scan for each page whose stored text is missing, blank or an error message."""
    return _get_scans_for_pages(scans, get_pending_origins(scans, texts))


def verify_ocr_texts(
    scans: DataFrame, texts: DataFrame, engine: OcrEngine
) -> DataFrame:
    """Rerun OCR on scans whose stored text looks valid, and measure how well that text agrees with the new result.

    Returns n_tokens (distinct tokens in the untruncated result), n_confirmed (those also in the stored text) and their
    ratio as agreement. Scans that produce no tokens are dropped.
    """
    stored_texts = _filter_valid_texts(texts).select(
        "doc_id", col("text_ocr").alias("stored_text")
    )
    scans_to_verify = _get_scans_for_pages(
        scans, select_scan_origins(scans).join(stored_texts, "doc_id", "left_semi")
    )
    tokens = array_distinct(tokenize(col("text_ocr")))
    full_text_engine = replace(engine, max_chars=None)
    results = recognise_pages(
        scans_to_verify, full_text_engine, suggest_num_tasks(scans)
    ).select("doc_id", tokens.alias("tokens"))
    n_confirmed = size(array_intersect("tokens", tokenize(col("stored_text"))))
    return (
        results.filter(size("tokens") > 0)
        .join(stored_texts, "doc_id")
        .select(
            "doc_id", size("tokens").alias("n_tokens"), n_confirmed.alias("n_confirmed")
        )
        .withColumn("agreement", col("n_confirmed") / col("n_tokens"))
    )


def measure_scans(
    scans: DataFrame,
    min_side: int = MIN_SIDE,
    max_side: int = MAX_SIDE,
    decode: ImageDecoder = png.decode,
) -> DataFrame:
    """Return each page's dimensions, its OCR eligibility and, if eligible, the recogniser's input dimensions."""
    ship_library(scans.sparkSession)

    @arrow_udf("struct<width: int, height: int>")
    def get_size(contents: pa.Array) -> pa.Array:
        pictures = (open_picture(content.as_py(), decode) for content in contents)
        sizes = [
            (picture.width, picture.height) if picture else (None, None)
            for picture in pictures
        ]
        return pa.array(
            sizes, pa.struct([("width", pa.int32()), ("height", pa.int32())])
        )

    # Measure before deduplicating, so that the shuffle moves dimensions instead of images.
    sizes = (
        repartition_for_compute(scans)
        .select("doc_id", get_size("content").alias("size"))
        .select("doc_id", "size.*")
        .distinct()
    )
    width, height = col("width"), col("height")
    eligible = passes_size_gate(width, height, min_side)
    fit_width, fit_height = fit_dimensions(width, height, max_side)
    return sizes.withColumns(
        {
            "eligible": eligible,
            "fit_width": when(eligible, fit_width),
            "fit_height": when(eligible, fit_height),
        }
    )


def count_outcomes(results: DataFrame) -> DataFrame:
    """Return outcome, n_pages and the total page count, including outcomes with zero pages."""
    counts = count_by(results, "outcome", OUTCOMES, "n_pages")
    return counts.withColumn("total", F.sum("n_pages").over(Window.partitionBy()))


def _filter_valid_texts(texts: DataFrame) -> DataFrame:
    return texts.filter(ocr_status(col("text_ocr")) == "ok")


def _get_scans_for_pages(scans: DataFrame, pages: DataFrame) -> DataFrame:
    if saturates_cluster(scans):
        return filter_by_origin(scans, pages).select("doc_id", "content")
    return _drop_duplicate_scans(scans).join(pages, "doc_id", "left_semi")


def _drop_duplicate_scans(scans: DataFrame) -> DataFrame:
    # Duplicates are dropped map-side before the shuffle, so a heavily duplicated page does not cause skew.
    return scans.select("doc_id", "content").dropDuplicates(["doc_id"])


def _recognise_page(content: bytes | None, engine: OcrEngine) -> dict[str, object]:
    picture = open_picture(content, engine.decode)
    return (
        engine.read(picture)
        if picture
        else {"fault": "broken" if content else "no_image"}
    )

"""Extract words and bounding boxes from scanned pages, to highlight matches and low-confidence words on the image."""

import logging
import math

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, posexplode
from pyspark.sql.pandas.types import from_arrow_type

from pagequarry.models.interfaces import (
    ENVIRONMENT_ERRORS,
    Word,
    WordRecogniser,
    model_input,
    open_picture,
)
from pagequarry.models.pixels import Picture
from pagequarry.operators.balance import repartition_for_compute
from pagequarry.operators.ocr import OcrEngine
from pagequarry.session import ship_library

logger = logging.getLogger(__name__)

_BOX_FIELDS = dict.fromkeys(("x", "y", "width", "height"), pa.int32())
_WORDS_TYPE = pa.list_(
    pa.struct(
        {
            "line": pa.int32(),
            "word": pa.string(),
            **_BOX_FIELDS,
            "confidence": pa.float64(),
        }
    )
)


def read_text_layers(
    scans: DataFrame, engine: OcrEngine, tasks: int | None = None
) -> DataFrame:
    """Return doc_id and the full page's `words` for each scan, sorted by line and x, in original pixel coordinates.

    The engine's recogniser must be a `WordRecogniser`. `words` is null if a page is corrupt, too small or makes the
    recogniser raise. The job fails if the recogniser cannot be loaded or does not implement `read_words`.
    """
    ship_library(scans.sparkSession)

    @arrow_udf(from_arrow_type(_WORDS_TYPE))
    def run_ocr(contents: pa.Array) -> pa.Array:
        recogniser = engine.load_recogniser()
        if not hasattr(recogniser, "read_words"):
            raise TypeError(f"{type(recogniser).__name__} has no method read_words")
        images = (open_picture(content.as_py(), engine.decode) for content in contents)
        return pa.concat_arrays(
            [_recognise_words(image, recogniser, engine) for image in images]
        )

    return repartition_for_compute(scans, tasks).select(
        "doc_id", run_ocr.asNondeterministic()("content").alias("words")
    )


def explode_words(text_layers: DataFrame) -> DataFrame:
    """Explode text layers into one row per word, with its 1-based `position` on the page."""
    words = text_layers.select("doc_id", posexplode("words").alias("place", "found"))
    return words.select("doc_id", (col("place") + 1).alias("position"), "found.*")


def _recognise_words(
    image: Picture | None, recogniser: WordRecogniser, engine: OcrEngine
) -> pa.Array:
    if image is None or min(image.width, image.height) < engine.min_side:
        return pa.nulls(1, _WORDS_TYPE)
    pixels = model_input(recogniser, image, engine.max_side)
    if hasattr(recogniser, "zoom"):
        scales = [recogniser.zoom(image)] * 2
    else:
        scales = image.width / pixels.shape[1], image.height / pixels.shape[0]
    try:
        words = [
            _rescale_word_box(Word(*word), *scales)
            for word in recogniser.read_words(pixels)
        ]
        return pa.array(
            [sorted(words, key=lambda word: (word.line, word.x))], _WORDS_TYPE
        )
    except ENVIRONMENT_ERRORS:
        raise
    except Exception:
        logger.warning("the recogniser failed on a page", exc_info=True)
        return pa.nulls(1, _WORDS_TYPE)


def _rescale_word_box(word: Word, scale_x: float, scale_y: float) -> Word:
    """Scale a word's box to original pixels, rounding outward. Floating-point error never adds an extra pixel."""
    left, top = (
        math.floor(round(edge, 6)) for edge in (word.x * scale_x, word.y * scale_y)
    )
    bottom_right = (word.x + word.width) * scale_x, (word.y + word.height) * scale_y
    right, bottom = (math.ceil(round(edge, 6)) for edge in bottom_right)
    return word._replace(x=left, y=top, width=right - left, height=bottom - top)

"""Extract dimensions, OCR text and embeddings from mixed-format scans in one pass, so each file is opened once."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import from_arrow_type

from pagequarry.models import png
from pagequarry.models.interfaces import ImageDecoder, open_picture
from pagequarry.models.pixels import Picture, held
from pagequarry.operators.balance import repartition_for_compute
from pagequarry.operators.image_embedding import ImageEmbedder
from pagequarry.operators.ocr import OcrEngine
from pagequarry.session import ship_library

_CATALOGUE_ENTRY_TYPE = pa.struct(
    {
        "decoder": pa.string(),
        "width": pa.int32(),
        "height": pa.int32(),
        "lines": pa.list_(pa.string()),
        "image_embedding": pa.list_(pa.float32()),
    }
)


def describe_scans(
    scans: DataFrame,
    decoder: ImageDecoder,
    engine: OcrEngine,
    embedder: ImageEmbedder,
    tasks: int | None = None,
) -> DataFrame:
    """Return doc_id, decoder, width, height, text_ocr and image_embedding for every row of `scans`.

    The decoder is chosen by file content alone: the PNG decoder ('built_in') is tried first, then `decoder` ('caller').
    If both fail ('none'), the row gets empty text and nulls. Both models receive the decoded image, regardless of
    their own decoders. The job fails if a decoder or model cannot be loaded.
    """
    ship_library(scans.sparkSession)

    @arrow_udf(from_arrow_type(_CATALOGUE_ENTRY_TYPE))
    def describe(contents: pa.Array) -> pa.Array:
        engine.load_recogniser()
        entries = embedder.vectors(
            _read(content.as_py(), decoder, engine) for content in contents
        )
        return pa.array(
            [entry | {"image_embedding": vector} for entry, vector in entries],
            _CATALOGUE_ENTRY_TYPE,
        )

    # Mark the UDF nondeterministic so that a downstream filter cannot make Spark run the models twice.
    described = repartition_for_compute(scans, tasks).select(
        "doc_id", describe.asNondeterministic()("content").alias("entry")
    )
    text = engine.stored_text(col("entry.lines")).alias("text_ocr")
    return described.select(
        "doc_id",
        "entry.decoder",
        "entry.width",
        "entry.height",
        text,
        "entry.image_embedding",
    )


def _read(
    content: bytes | None, decoder: ImageDecoder, engine: OcrEngine
) -> tuple[dict[str, object], Picture | None]:
    for name, decode in (("built_in", png.decode), ("caller", decoder)):
        if image := open_picture(content, decode):
            image = held(image)
            lines = engine.read(image).get("lines")
            return {
                "decoder": name,
                "width": image.width,
                "height": image.height,
                "lines": lines,
            }, image
    return {"decoder": "none"}, None

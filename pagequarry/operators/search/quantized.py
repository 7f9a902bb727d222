"""Search over page vectors with 8-bit scalar quantization. Vectors must be finite and have the same dimension."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from pagequarry.arrays import to_list_array, to_matrix
from pagequarry.operators.search.exact import nearest_pages
from pagequarry.operators.search.scoring import InnerProductScorer
from pagequarry.operators.search.tiles import TilingConfig
from pagequarry.session import ship_library

_LEVELS = 255


def quantize(pages: DataFrame) -> DataFrame:
    """Return doc_id, codes, offset and step, where each embedding element is approximately offset + step * code."""
    ship_library(pages.sparkSession)

    @arrow_udf("struct<codes: binary, offset: float, step: float>")
    def compress(embeddings: pa.Array) -> pa.Array:
        vectors = to_matrix(embeddings)
        offset = vectors.min(axis=1).astype(np.float32)
        step = (np.ptp(vectors, axis=1) / _LEVELS).astype(np.float32)
        levels = (vectors - offset[:, None]) / np.where(step > 0, step, 1)[:, None]
        codes = pa.array(
            [
                row.tobytes()
                for row in np.rint(levels).clip(0, _LEVELS).astype(np.uint8)
            ],
            pa.binary(),
        )
        return pa.StructArray.from_arrays(
            [codes, pa.array(offset), pa.array(step)], ["codes", "offset", "step"]
        )

    return pages.select("doc_id", compress("embedding").alias("compressed")).select(
        "doc_id", "compressed.*"
    )


def search_quantized(
    queries: DataFrame,
    quantized_pages: DataFrame,
    k: int = 10,
    tiling: TilingConfig = TilingConfig(),
) -> DataFrame:
    """Return each query's top `k` pages by approximate inner product. Pages are dequantized only within their tile."""
    return nearest_pages(
        queries, quantized_pages, k, scorer=_dequantized_inner_products, tiling=tiling
    )


def _dequantized_inner_products(
    queries: pa.Table, pages: pa.Table
) -> InnerProductScorer:
    codes = np.frombuffer(b"".join(pages["codes"].to_pylist()), np.uint8).reshape(
        pages.num_rows, -1
    )
    offset, step = (
        pages[name].to_numpy().astype(np.float64)[:, None]
        for name in ("offset", "step")
    )
    return InnerProductScorer(
        queries, pa.table({"embedding": to_list_array(offset + step * codes)})
    )

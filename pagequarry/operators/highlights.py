"""Hit highlighting: extract the passage that matches the most query terms, with the positions of the matches."""

import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, arrow_udf, col

from pagequarry.errors import InputError
from pagequarry.functions.text import tokenize
from pagequarry.operators.balance import lookup, repartition_for_compute
from pagequarry.session import ship_library

PASSAGE_LENGTH = 350

_TOKEN = re.compile("[A-Za-z0-9]+")
_PASSAGE_FIELDS = {
    "passage": "string",
    "passage_start": "int32",
    "n_terms": "int32",
    "highlights": pa.list_(pa.int32()),
}


def highlight_hits(
    hits: DataFrame,
    queries: DataFrame,
    texts: DataFrame,
    max_chars: int = PASSAGE_LENGTH,
) -> DataFrame:
    """Return the `passage` of each hit's page with the most distinct query terms. Ties go to the earliest passage.

    A passage spans up to `max_chars` characters from a matching token, or from the start of the page if none match.
    Also returns passage_start, n_terms and highlights, the match positions within the passage. Positions are 1-based,
    and all four columns are null if the page has no text.
    """
    if max_chars < 1:
        raise InputError("a passage must have at least one character")
    ship_library(hits.sparkSession)

    @arrow_udf("passage string, passage_start int, n_terms int, highlights array<int>")
    def extract_passages(page_texts: pa.Array, term_lists: pa.Array) -> pa.Array:
        pairs = zip(page_texts.to_pylist(), term_lists.to_pylist())
        passages = [
            (
                None
                if text is None
                else find_best_passage(text, set(terms or ()), max_chars)
            )
            for text, terms in pairs
        ]
        return pa.array(passages, pa.struct(_PASSAGE_FIELDS))

    query_terms = queries.select(
        "query_id", array_distinct(tokenize(col("query_text"))).alias("terms")
    )
    hits_with_terms = lookup(
        repartition_for_compute(hits.select("query_id", "rank", "doc_id")),
        query_terms,
        ["query_id"],
        counted_in=hits,
    )
    # Join the page texts last, so that they are never shuffled once per hit.
    highlighted = lookup(
        hits_with_terms, texts, ["doc_id"], counted_in=hits
    ).withColumn("shown", extract_passages("text_ocr", "terms"))
    return highlighted.select("query_id", "rank", "doc_id", "shown.*")


def find_best_passage(
    text: str, terms: set[str], max_chars: int
) -> tuple[str, int, int, list[int]]:
    """Find the passage with the most distinct terms, using a sliding window over the matches in `text`."""
    matches = [
        (*token.span(), term)
        for token in _TOKEN.finditer(text)
        if (term := token[0].lower()) in terms
    ]
    # The current window is matches[left:right].
    term_counts, right, windows = Counter(), 0, []
    for left, (start, _, term) in enumerate(matches):
        right = max(right, left)
        while right < len(matches) and matches[right][1] <= start + max_chars:
            term_counts[matches[right][2]] += 1
            right += 1
        windows.append((len(term_counts), start, slice(left, right)))
        term_counts[term] -= 1
        if term_counts[term] <= 0:
            del term_counts[term]
    n_terms, start, match_slice = max(
        windows, key=lambda window: window[0], default=(0, 0, slice(0))
    )
    return (
        text[start : start + max_chars],
        start + 1,
        n_terms,
        [offset - start + 1 for offset, _, _ in matches[match_slice]],
    )

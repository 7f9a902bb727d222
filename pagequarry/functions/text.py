"""Clean, classify, truncate and tokenize page and query text. Lengths are measured in code points."""

import re
import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    arrays_zip,
    btrim,
    coalesce,
    concat,
    concat_ws,
    flatten,
    get,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    size,
    sort_array,
    split,
    substring,
    transform,
    translate,
    trim,
    when,
)

from pagequarry.functions.binding import let

# Unicode's White_Space property plus the separators U+001C to U+001F, as literal characters and as a regex class.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)
_WHITESPACE_CLASS = r"\p{IsWhite_Space}\x1c-\x1f"

# Error messages that a failed OCR engine writes in place of the page text.
OCR_ERROR_PREFIX = "Error_Load_Model"
OCR_ERROR_FRAGMENT = "Descriptors cannot be created directly"

# Default length limits for stored OCR text, encoder input and display snippets.
MIN_TEXT_CHARS = 10
MAX_TEXT_CHARS = 800
MAX_ENCODER_CHARS = 512
MAX_ENCODER_TOKENS = 128
SNIPPET_CHARS = 350

LABEL_SEPARATOR = " | "


def has_text(text: Column) -> Column:
    """Check whether the text contains a non-whitespace character. Never returns null."""
    return text.isNotNull() & text.rlike(f"[^{_WHITESPACE_CLASS}]")


def clean_text(
    text: Column,
    min_chars: int = MIN_TEXT_CHARS,
    max_chars: int | None = MAX_TEXT_CHARS,
) -> Column:
    """Collapse and trim whitespace, then truncate to `max_chars`. Null text or text under `min_chars` becomes ''."""
    collapsed = trim(
        regexp_replace(_null_to_empty(text), f"[{_WHITESPACE_CLASS}]+", " ")
    )
    # A single regex applies both limits; a CASE expression would evaluate `collapsed` twice.
    return regexp_extract(collapsed, f"(?s)^.{{{min_chars},{max_chars or ''}}}", 0)


def join_ocr_lines(lines: Column) -> Column:
    """Concatenate a page's OCR lines in reading order. Returns '' if there are no lines."""
    return concat_ws(" ", lines)


def prepare_embedding_text(
    text: Column, max_chars: int | None = MAX_ENCODER_CHARS
) -> Column:
    """Truncate the text to the encoder's input limit without trimming it. Returns null for blank text."""
    return when(has_text(text), substring(text, 1, max_chars) if max_chars else text)


def split_passages(
    text: Column,
    max_chars: int = MAX_ENCODER_CHARS,
    max_tokens: int = MAX_ENCODER_TOKENS,
) -> Column:
    """Split the text into chunks of at most `max_chars`, breaking on whitespace unless a word exceeds the limit.

    Chunks with more than `max_tokens` tokens are split again before each token that would exceed that limit.
    """
    space = f"[{_WHITESPACE_CLASS}]"
    non_space = f"[^{_WHITESPACE_CLASS}]"
    whole_words = rf"{non_space}.{{0,{max_chars - 1}}}(?<={non_space})(?={space}|\z)"
    chunks = regexp_extract_all(
        _null_to_empty(text), lit(f"(?s){whole_words}|{non_space}{{{max_chars}}}"), 0
    )
    token_limit_pattern = lit(
        rf"(?!\z)[^A-Za-z0-9]*+(?:[A-Za-z0-9]++[^A-Za-z0-9]*+){{0,{max_tokens}}}+"
    )
    return flatten(
        transform(
            chunks, lambda chunk: regexp_extract_all(chunk, token_limit_pattern, 0)
        )
    )


def tokenize(text: Column) -> Column:
    """Split the text into lowercase ASCII alphanumeric tokens. Returns an empty array for null text."""
    # `lower` would also map some non-ASCII letters, such as the Kelvin sign, to ASCII.
    lowercased = translate(
        _null_to_empty(text), string.ascii_uppercase, string.ascii_lowercase
    )
    return regexp_extract_all(lowercased, lit("[a-z0-9]+"), 0)


def term_counts(tokens: Column) -> Column:
    """Return each distinct token with its count, sorted by token. Counting within the row avoids a shuffle."""

    def run_length_encode(sorted_tokens: Column) -> Column:
        indices = sequence(lit(0), size(sorted_tokens))
        boundaries = F.filter(
            indices,
            lambda i: ~get(sorted_tokens, i).eqNullSafe(get(sorted_tokens, i - 1)),
        )
        counts = let(
            boundaries,
            lambda starts: transform(
                starts, lambda start, i: get(starts, i + 1) - start
            ),
        )
        return arrays_zip(
            array_distinct(sorted_tokens).alias("token"),
            array_compact(counts).alias("count"),
        )

    return let(sort_array(tokens), run_length_encode)


def is_ocr_error(text: Column) -> Column:
    """Check whether the text is an OCR engine error message. Never returns null."""
    return text.isNotNull() & (
        text.startswith(OCR_ERROR_PREFIX) | text.contains(OCR_ERROR_FRAGMENT)
    )


def ocr_status(text: Column) -> Column:
    """Return 'error' for an OCR engine error message, 'empty' for null or blank text, and 'ok' otherwise."""
    return (
        when(is_ocr_error(text), "error").when(has_text(text), "ok").otherwise("empty")
    )


def summarize_text(text: Column, max_chars: int = SNIPPET_CHARS) -> Column:
    """Build a trimmed snippet without line feeds, ending in an ellipsis if truncated. Never returns null."""
    single_line = btrim(
        replace(_null_to_empty(text), lit("\n"), lit(" ")), lit(WHITESPACE)
    )
    return regexp_replace(single_line, f"(?s)^(.{{{max_chars}}}).+", "$1…")


def query_label(query_id: Column, text: Column) -> Column:
    """Format a query as '<id> | <text>' for display in a selection list."""
    return concat(query_id.cast("string"), lit(LABEL_SEPARATOR), _null_to_empty(text))


def split_query_label(label: Column) -> tuple[Column, Column]:
    """Split a label into its id and text at the first separator, so the text itself may contain separators."""
    parts = split(label, re.escape(LABEL_SEPARATOR), 2)
    return get(parts, 0), get(parts, 1)


def _null_to_empty(text: Column) -> Column:
    return coalesce(text, lit(""))

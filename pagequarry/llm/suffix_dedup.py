"""Exact substring deduplication of a corpus using suffix arrays (Lee et al., 2022).

In a suffix array, suffixes that share their first `min_bytes` bytes are adjacent, and all but the earliest of them
start a duplicate. A corpus is too large to sort in one task, so suffixes are partitioned by minimizer: the minimum
hash of the shorter substrings within their first `min_bytes` bytes. This keeps matching suffixes in the same group.
Consecutive suffixes usually share a minimizer, so they are shuffled together as one substring, called a piece.

1. Pieces with a unique minimizer cannot contain duplicates, so they are not shuffled.
2. The remaining pieces are shuffled by minimizer and deduplicated, and their suffixes are sorted.
3. Every suffix of those pieces starts a duplicate, except the first occurrences identified by the sort.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    collect_list,
    collect_set,
    concat,
    explode,
    expr,
    lag,
    lead,
    lit,
    octet_length,
    row_number,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from pagequarry.arrays import list_parent_indices
from pagequarry.errors import InputError
from pagequarry.functions.binding import let
from pagequarry.llm.batches import (
    MEGABYTE,
    to_byte_buffers,
    first_occurrence_indices,
    lengths_to_offsets,
    concat_ranges,
    run_starts,
    slice_by_text_bytes,
    to_binary,
    true_runs,
)
from pagequarry.llm.documents import (
    unwrap_documents,
    wrap_documents,
    map_batches,
    map_groups,
)
from pagequarry.llm.hashing import PrefixHashes
from pagequarry.llm.postings import Matches, Postings, match_postings
from pagequarry.llm.suffix_sort import sort_suffixes
from pagequarry.operators.balance import flag_existing_keys, repartition_for_compute
from pagequarry.sources.scratch import materialize, sparing_disk
from pagequarry.sources.sizes import get_uncompressed_bytes

MIN_BYTES = 100
# Long texts are split into overlapping sections with this many suffixes each.
SUFFIXES_PER_SECTION = 1 << 16
# Periodic text has the same minimizer throughout, so pieces are capped at this many suffixes.
SUFFIXES_PER_PIECE = 128
# Skew threshold: a minimizer with more pieces than this has its suffixes redistributed individually across tasks.
MAX_PIECES = 4096

_MAX_DOC_ID = 2**63 - 1
# `variant` is a hash of the text and distinguishes rows that share an id.
_DOCUMENT_KEY = ["doc_id", "variant"]
_PIECES_SCHEMA = (
    "minimizer long, content binary, doc_id long, variant long, start int, end int"
)


class _Pieces(NamedTuple):
    section: np.ndarray
    start: np.ndarray
    n_suffixes: np.ndarray
    minimizer: np.ndarray
    is_periodic: np.ndarray


def remove_repeated_bytes(
    documents: DataFrame, min_bytes: int = MIN_BYTES
) -> DataFrame:
    """Remove substrings of at least `min_bytes` UTF-8 bytes of `text` that also occur earlier in the corpus.

    An earlier occurrence starts in a document with a smaller `doc_id`, or at a smaller offset in the same text, and
    may overlap the duplicate. Adds `removed_spans`, the start and end of each maximal duplicate span, and `kept_bytes`,
    the remaining bytes. Span boundaries may split a multibyte character. Existing columns with those names are
    replaced; other columns pass through.

    All rows are returned. Null text is treated as empty, long texts are not truncated, and a null id sorts last.
    Rows with the same id and text count as one document, and texts that share an id are ordered by hash.
    Empty input gives an empty result. The input is scanned several times, so it should be materialized.
    """
    if min_bytes < 2:
        raise InputError("a repeat must have at least two bytes")
    key_cols = {
        "doc_id": coalesce(F.col("doc_id").cast("long"), lit(_MAX_DOC_ID)),
        "variant": xxhash64("text"),
    }
    texts = documents.select(
        *(value.alias(name) for name, value in key_cols.items()),
        F.col("text").cast("binary"),
    )
    with sparing_disk(documents.sparkSession):
        pieces = materialize(
            _find_shared_pieces(_split_into_sections(texts, min_bytes), min_bytes),
            "pieces",
        )
        first_ranges = map_groups(
            _split_skewed_minimizers(pieces, min_bytes),
            "minimizer",
            partial(_find_first_occurrence_ranges, min_bytes=min_bytes),
            "doc_id long, variant long, start int, end int",
        )
        cuts = materialize(
            _compute_cut_boundaries(
                pieces.select(*first_ranges.columns), first_ranges, min_bytes
            ),
            "byte-cuts",
            lasting=True,
        )

    joined = wrap_documents(documents, **key_cols).join(cuts, _DOCUMENT_KEY, "left")
    content = coalesce(F.col("document.text"), lit("")).cast("binary")
    boundaries = coalesce("edges", array().cast("array<int>"))
    return unwrap_documents(
        joined,
        removed_spans=_boundaries_to_spans(boundaries),
        kept_bytes=let(content, lambda col: _remove_spans(col, boundaries)),
    )


def _split_into_sections(texts: DataFrame, min_bytes: int) -> DataFrame:
    last_start = octet_length("text") - min_bytes
    offsets = explode(sequence(lit(0), last_start, lit(SUFFIXES_PER_SECTION)))
    content = substring(
        "text", F.col("offset") + 1, SUFFIXES_PER_SECTION + min_bytes - 1
    )
    eligible_texts = texts.filter(last_start >= 0)
    return eligible_texts.withColumn("offset", offsets).select(
        *_DOCUMENT_KEY, "offset", content.alias("text")
    )


def _find_shared_pieces(sections: DataFrame, min_bytes: int) -> DataFrame:
    """Return the pieces whose minimizer occurs more than once, matching on hashes before extracting any content."""

    def build_postings(batch: pa.RecordBatch) -> Iterator[Postings]:
        for part in slice_by_text_bytes(batch["text"], 8 * MEGABYTE):
            rows = batch[part]
            pieces = _split_by_minimizer(rows["text"], min_bytes)
            # A piece that contains its minimizer twice may have an internal duplicate, so emit two postings for it.
            section, start, _, minimizer, _ = (
                np.repeat(column, 1 + pieces.is_periodic) for column in pieces
            )
            yield Postings(
                minimizer,
                rows["doc_id"].to_numpy()[section],
                rows["offset"].to_numpy()[section] + start,
            )

    def locate_matches(matches: Matches) -> pa.Table:
        start = matches.position % SUFFIXES_PER_SECTION
        return pa.table(
            {
                "doc_id": matches.doc_id,
                "offset": matches.position - start,
                "start": start,
            }
        )

    n_pieces = (
        2
        * get_uncompressed_bytes(sections)
        // (min_bytes - _minimizer_bytes(min_bytes) + 2)
    )
    shared = match_postings(
        repartition_for_compute(sections),
        build_postings,
        n_pieces,
        locate_matches,
        "doc_id long, offset int, start int",
    )
    piece_starts = materialize(
        shared.groupBy("doc_id", "offset").agg(collect_set("start").alias("starts")),
        "wanted",
    )
    matched_sections = sections.join(
        piece_starts.hint("merge"), ["doc_id", "offset"]
    ).dropDuplicates([*_DOCUMENT_KEY, "offset"])
    return map_batches(
        matched_sections,
        partial(_extract_selected_pieces, min_bytes=min_bytes),
        _PIECES_SCHEMA,
    )


def _minimizer_bytes(min_bytes: int) -> int:
    # Trade-off: longer minimizers have fewer chance matches, while shorter ones produce fewer pieces.
    return max(1, min_bytes * 2 // 5)


def _split_by_minimizer(sections: pa.Array, min_bytes: int) -> _Pieces:
    """Split each section's suffixes into runs that share a minimizer, using small slices that fit in the CPU cache."""
    results = []
    for part in slice_by_text_bytes(sections, 1 << 16):
        data, offsets = to_byte_buffers(sections[part])
        hashes = PrefixHashes(data).rolling(_minimizer_bytes(min_bytes))
        minimizers = _sliding_minimum(
            hashes, min_bytes - _minimizer_bytes(min_bytes) + 1
        )
        recurrences = np.flatnonzero(hashes[: len(minimizers) - 1] == minimizers[1:])
        ends = offsets[1:] - min_bytes + 1
        bounds = np.sort(
            np.concatenate([run_starts(minimizers), offsets[:-1], ends]), kind="stable"
        )
        section = np.searchsorted(offsets, bounds[:-1], "right") - 1
        lengths = np.where(bounds[:-1] < ends[section], np.diff(bounds), 0)

        n_pieces = -(-lengths // SUFFIXES_PER_PIECE)
        run = np.repeat(np.arange(len(lengths)), n_pieces)
        run_offset = concat_ranges(n_pieces) * SUFFIXES_PER_PIECE
        start = bounds[run] + run_offset
        n_suffixes = np.minimum(lengths[run] - run_offset, SUFFIXES_PER_PIECE)
        is_periodic = np.searchsorted(recurrences, start) < np.searchsorted(
            recurrences, start + n_suffixes
        )
        results.append(
            (
                part.start + section[run],
                start - offsets[section[run]],
                n_suffixes,
                minimizers[start],
                is_periodic,
            )
        )
    return _Pieces(*map(np.concatenate, zip(*results)))


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of `width` values, computed by repeatedly doubling the window."""
    span = 1
    while step := min(span, width - span):
        values = np.minimum(values[:-step], values[step:])
        span = span + step
    return values


def _extract_selected_pieces(
    batch: pa.RecordBatch, min_bytes: int
) -> Iterator[pa.RecordBatch]:
    for part in slice_by_text_bytes(batch["text"], MEGABYTE // 2):
        rows = batch[part]
        pieces = _split_by_minimizer(rows["text"], min_bytes)
        selected_keys = (
            list_parent_indices(rows["starts"]) * SUFFIXES_PER_SECTION
            + rows["starts"].flatten().to_numpy()
        )
        is_selected = np.isin(
            pieces.section * SUFFIXES_PER_SECTION + pieces.start, selected_keys
        )
        section, start, n_suffixes, minimizer, _ = (
            column[is_selected] for column in pieces
        )
        data, offsets = to_byte_buffers(rows["text"])
        lengths = n_suffixes + min_bytes - 1
        position = rows["offset"].to_numpy()[section] + start
        yield pa.record_batch(
            {
                "minimizer": minimizer.view(np.int64),
                "content": to_binary(
                    data[concat_ranges(lengths, offsets[section] + start)],
                    lengths_to_offsets(lengths),
                ),
                **{name: rows[name].take(section) for name in _DOCUMENT_KEY},
                "start": position.astype(np.int32),
                "end": (position + n_suffixes).astype(np.int32),
            }
        )


def _split_skewed_minimizers(pieces: DataFrame, min_bytes: int) -> DataFrame:
    """Replace the pieces of skewed minimizers with their distinct suffixes, each keyed by its own hash."""
    skewed_keys = (
        pieces.groupBy("minimizer").count().filter(F.col("count") > MAX_PIECES)
    )
    flagged = flag_existing_keys(
        pieces,
        materialize(skewed_keys, "crowded-minimizers"),
        "minimizer",
        "is_crowded",
    )
    suffix_offsets = explode(sequence(lit(0), octet_length("content") - min_bytes))
    suffix = substring("content", F.col("skipped") + 1, min_bytes)
    suffixes = _deduplicate_pieces(flagged.filter("is_crowded")).withColumn(
        "skipped", suffix_offsets
    )
    suffixes = _deduplicate_pieces(
        suffixes.withColumns(
            {
                "minimizer": xxhash64(suffix),
                "content": suffix,
                "start": expr("start + skipped"),
            }
        )
    )
    return flagged.filter("not is_crowded").select(*suffixes.columns).union(suffixes)


def _deduplicate_pieces(pieces: DataFrame) -> DataFrame:
    earliest = F.min(struct(*_DOCUMENT_KEY, "start")).alias("earliest")
    return (
        pieces.groupBy("minimizer", "content")
        .agg(earliest)
        .select("minimizer", "content", "earliest.*")
    )


def _find_first_occurrence_ranges(
    pieces: pa.RecordBatch, min_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield the ranges of suffixes whose first `min_bytes` bytes match no earlier suffix in `pieces`."""
    # Sort into corpus order so that the stable suffix sort puts the earliest of equal suffixes first.
    pieces = pieces.sort_by([(name, "ascending") for name in (*_DOCUMENT_KEY, "start")])
    pieces = pieces.filter(
        first_occurrence_indices(pieces["content"]) == np.arange(len(pieces))
    )
    data, offsets = to_byte_buffers(pieces["content"])
    suffixes = sort_suffixes(
        data, concat_ranges(np.diff(offsets) - min_bytes + 1, offsets[:-1]), min_bytes
    )
    is_first = np.zeros(len(data), bool)
    is_first[suffixes.starts[~suffixes.repeats_previous]] = True
    runs = true_runs(is_first)
    piece = np.searchsorted(offsets, runs[:, 0], "right") - 1
    start, end = (runs.T + (pieces["start"].to_numpy() - offsets[:-1])[piece]).astype(
        np.int32, order="C"
    )
    yield pa.record_batch(
        {
            **{name: pieces[name].take(piece) for name in _DOCUMENT_KEY},
            "start": start,
            "end": end,
        }
    )


def _compute_cut_boundaries(
    shared_ranges: DataFrame, first_ranges: DataFrame, min_bytes: int
) -> DataFrame:
    """Return each document's sorted `edges`: the alternating start and end offsets of its duplicate spans."""
    # First-occurrence ranges lie within the shared ranges, so the boundaries of their difference are the offsets
    # where an odd number of ranges start or end.
    endpoints = shared_ranges.union(first_ranges).select(
        *_DOCUMENT_KEY, explode(array("start", "end")).alias("edge")
    )
    boundaries = (
        endpoints.groupBy(*_DOCUMENT_KEY, "edge")
        .count()
        .filter(F.col("count") % 2 == 1)
    )

    # Each duplicate extends `min_bytes` from its start, so ranges separated by a smaller gap are merged.
    window = Window.partitionBy(*_DOCUMENT_KEY).orderBy("edge")
    edge = F.col("edge")
    is_start = row_number().over(window) % 2 == 1
    gap = when(is_start, edge - lag(edge).over(window)).otherwise(
        lead(edge).over(window) - edge
    )
    extended = boundaries.withColumns(
        {"gap": gap, "edge": when(is_start, edge).otherwise(edge + min_bytes - 1)}
    )
    merged = extended.filter(F.col("gap").isNull() | (F.col("gap") >= min_bytes))
    return merged.groupBy(*_DOCUMENT_KEY).agg(
        sort_array(collect_list("edge")).alias("edges")
    )


def _remove_spans(content: Column, boundaries: Column) -> Column:
    gaps = _boundaries_to_spans(
        concat(array(lit(0)), boundaries, array(octet_length(content)))
    )
    # `array_join` does not support binary arrays, but casting to string and back preserves the bytes.
    segments = transform(
        gaps,
        lambda gap: substring(content, gap.start + 1, gap.end - gap.start).cast(
            "string"
        ),
    )
    return array_join(segments, "").cast("binary")


def _boundaries_to_spans(boundaries: Column) -> Column:
    starts = F.filter(boundaries, lambda _, i: i % 2 == 0)
    ends = F.filter(boundaries, lambda _, i: i % 2 == 1)
    return zip_with(
        starts, ends, lambda start, end: struct(start.alias("start"), end.alias("end"))
    )

"""Exact substring deduplication against earlier documents, using fixed-block anchors (Bentley and McIlroy, 1999).

Documents are split into non-overlapping blocks of half the minimum passage length, so any passage contains a full block.

1. The blocks are indexed by hash, and every rolling window of every document probes that index.
2. A hit on a block of an earlier document fetches the words around that block.
3. The hit is extended by comparing those words with the document's own. Only verified exact matches are removed.

A block that occurs in many documents would produce a quadratic number of pairs. A hit on such a hot block is instead
paired, for each full passage it can extend to, with only the earliest document that contains that passage.

For a large Parquet corpus, only documents with a hit are shuffled. They are selected by filtering in place.
"""

from collections.abc import Iterator
from functools import partial
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    arrow_udf,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    floor,
    greatest,
    inline,
    least,
    lit,
    min_by,
    pmod,
    regexp_extract_all,
    size,
    struct,
    when,
)
from xxhash import xxh3_64_intdigest

from pagequarry.errors import InputError
from pagequarry.llm.batches import (
    MEGABYTE,
    lengths_to_offsets,
    concat_ranges,
    slice_by_text_bytes,
    true_runs,
)
from pagequarry.llm.documents import WORD, unwrap_documents, wrap_documents, map_batches
from pagequarry.llm.hashing import PrefixHashes
from pagequarry.llm.postings import Matches, Postings, match_postings
from pagequarry.operators.balance import (
    lookup,
    repartition_for_compute,
    top_k_per_group,
    with_small_group_aggregates,
)
from pagequarry.sources.row_lists import can_filter_in_place, filter_by_keys
from pagequarry.sources.scratch import materialize, sparing_disk
from pagequarry.sources.sizes import (
    saturates_cluster,
    fits_broadcast,
    get_uncompressed_bytes,
)

MIN_WORDS = 50
# A block is hot ("crowded" in column names) if it occurs in more documents than this, or repeats within one batch.
MAX_BLOCK_FREQUENCY = 4
# Hits are merged, and their context fetched, in segments of this many words (the `stretch` column), so row size does
# not grow with document length.
SEGMENT_WORDS = 256

_BYTES_PER_WORD = 6
# A hit means the block at word offset `anchor` in document `source` also occurs in `doc_id` at `anchor + shift`.
_HITS_SCHEMA = "doc_id long, source long, shift int, anchor int"
_CUT_TYPE = pa.struct(
    [
        ("kept", pa.binary()),
        ("spans", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
    ]
)
_IS_NON_WHITESPACE = np.array([not bytes([byte]).isspace() for byte in range(256)])


def remove_repeated_passages(
    documents: DataFrame, min_words: int = MIN_WORDS
) -> DataFrame:
    """Remove from `text` every run of at least `min_words` words that also occurs in a document with a smaller `doc_id`.

    Words are split on ASCII whitespace and compared exactly, and duplicates are detected against the original input.
    Each retained word keeps its trailing whitespace. Adds `removed_spans`, the start and end word offsets of each
    removal, and `n_removed`, overwriting any columns with those names; other columns pass through.

    Every row is returned. Null, empty and short texts are unchanged, and long texts are processed in full. Rows with a
    null id are neither modified nor matched against. Rows that share an id are not deduplicated against each other,
    nor is a text against itself. Empty input gives an empty result. The input is scanned several times, so it should
    be a materialized table.
    """
    if min_words < 1:
        raise InputError("a passage must have at least one word")
    block = (min_words + 1) // 2
    texts = documents.select(col("doc_id").cast("long"), "text").dropna()
    wrapped = wrap_documents(documents, doc_id=col("doc_id"))
    filter_in_place = saturates_cluster(documents) and can_filter_in_place(wrapped)
    with sparing_disk(documents.sparkSession):
        hits = materialize(_merge_hits(_probe_blocks(texts, block)), "block-hits")
        is_hot = col("source") == col("doc_id")
        sources = _select_source_texts(texts, hits, filter_in_place).join(
            _aggregate_anchor_ranges(hits, is_hot).hint("merge"), "doc_id"
        )
        segments = materialize(
            _extract_segments(sources, block, min_words), "stretches"
        )

        hot_context = _extract_hot_block_context(segments, block, min_words)
        resolved_hits = materialize(
            _merge_hits(_resolve_earliest_sources(hot_context, block, min_words)),
            "chosen",
        )
        candidate_hits = hits.filter(~is_hot).unionByName(resolved_hits)
        excerpts = _join_hit_context(
            candidate_hits, segments, block, min_words
        ).groupBy("doc_id")
        excerpt = struct("start", col("text").cast("binary").alias("words"))
        excerpts = materialize(
            excerpts.agg(collect_list(excerpt).alias("excerpts")),
            "excerpts",
            lasting=True,
        )

    with_cuts = _with_cuts_skip_shuffle if filter_in_place else _with_cuts
    return unwrap_documents(
        with_cuts(wrapped, excerpts, min_words),
        text=coalesce(col("cut.kept").cast("string"), col("document.text")),
        removed_spans=col("cut.spans"),
        n_removed=aggregate(
            "cut.spans",
            lit(0).cast("long"),
            lambda acc, span: acc + span.end - span.start,
        ),
    )


def _probe_blocks(texts: DataFrame, block: int) -> DataFrame:
    hash_windows = partial(_hash_rolling_windows, length=block)
    estimated_words = get_uncompressed_bytes(texts) // _BYTES_PER_WORD
    return match_postings(
        repartition_for_compute(texts).withColumn("start", lit(0)),
        hash_windows,
        estimated_words,
        partial(_matches_to_hits, block),
        _HITS_SCHEMA,
    )


def _hash_rolling_windows(batch: pa.RecordBatch, length: int) -> Iterator[Postings]:
    """Yield postings for every window of `length` words. Each text begins at word offset `start` in its document."""
    for row_slice in slice_by_text_bytes(batch["text"], 2 * MEGABYTE):
        rows = batch[row_slice]
        texts = rows["text"].cast(pa.binary()).to_pylist()
        word_hashes = [
            np.fromiter(map(xxh3_64_intdigest, text.split()), np.uint64)
            for text in texts
        ]
        n_words = np.array([len(hashes) for hashes in word_hashes])
        n_windows = np.maximum(n_words - length + 1, 0)
        yield Postings(
            PrefixHashes(np.concatenate(word_hashes)).rolling(length)[
                concat_ranges(n_windows, lengths_to_offsets(n_words)[:-1])
            ],
            np.repeat(rows["doc_id"].to_numpy(), n_windows),
            concat_ranges(n_windows, rows["start"].to_numpy()).astype(np.int32),
        )


def _matches_to_hits(block: int, matches: Matches) -> pa.Table:
    """Pair each window with the matching blocks of earlier documents, or with itself if the block is hot."""
    group, doc_id, position, repeated = matches
    block_idx = np.flatnonzero(position % block == 0)
    block_idx = block_idx[np.argsort(group[block_idx])]
    start, end = (
        np.searchsorted(group[block_idx], group, side) for side in ("left", "right")
    )
    is_hot = (end - start > MAX_BLOCK_FREQUENCY) | np.isin(group, group[repeated])
    n_candidates = np.where(is_hot, 0, end - start)
    probe_idx, source_idx = (
        np.repeat(np.arange(len(group)), n_candidates),
        block_idx[concat_ranges(n_candidates, start)],
    )
    is_earlier = doc_id[source_idx] < doc_id[probe_idx]
    probe_idx, source_idx = (
        np.concatenate([idx[is_earlier], np.flatnonzero(is_hot)])
        for idx in (probe_idx, source_idx)
    )
    shift = position[probe_idx] - position[source_idx]
    return pa.table(
        {
            "doc_id": doc_id[probe_idx],
            "source": doc_id[source_idx],
            "shift": shift,
            "anchor": position[source_idx],
        }
    )


def _merge_hits(hits: DataFrame) -> DataFrame:
    """Merge hits with the same document, source segment and shift into one row with their first and last anchor."""
    segment = floor(col("anchor") / SEGMENT_WORDS).cast("int").alias("stretch")
    grouped = hits.groupBy("doc_id", "source", "shift", segment)
    return grouped.agg(F.min("anchor").alias("first"), F.max("anchor").alias("last"))


def _select_source_texts(
    texts: DataFrame, hits: DataFrame, filter_in_place: bool
) -> DataFrame:
    """Return distinct texts covering at least the hits' sources. Deduplication reuses the sort the join needs anyway."""
    source_ids = hits.select(col("source").alias("doc_id")).distinct()
    if filter_in_place:
        texts = filter_by_keys(texts, source_ids, "doc_id", "left_semi")
    elif fits_broadcast(hits):
        texts = texts.join(broadcast(source_ids), "doc_id", "left_semi")
    return top_k_per_group(
        texts.repartition("doc_id"), ["doc_id", "text"], ["doc_id"], 1
    ).drop("rank")


def _aggregate_anchor_ranges(hits: DataFrame, is_hot: Column) -> DataFrame:
    """Collect each source's segments that have hits, with the first and last anchor of all hits and of hot-block hits."""
    per_segment = hits.groupBy("source", "stretch").agg(
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        F.min(when(is_hot, col("first"))).alias("first_crowded"),
        F.max(when(is_hot, col("last"))).alias("last_crowded"),
    )
    anchors = collect_list(
        struct("stretch", "first", "last", "first_crowded", "last_crowded")
    )
    return per_segment.groupBy(col("source").alias("doc_id")).agg(
        anchors.alias("anchors")
    )


def _extract_segments(sources: DataFrame, block: int, min_words: int) -> DataFrame:
    """Extract source words `begin` to `end` for each segment with hits, enough to cover the passages around them."""
    words = regexp_extract_all("text", lit(WORD), 0)
    tokenized = sources.select(
        col("doc_id").alias("source"), words.alias("words"), "anchors"
    )
    begin = greatest(col("first") - block + 1, lit(0))
    end = least(col("last") + min_words, size("words"))
    text = array_join(F.slice("words", begin + 1, end - begin), " ")
    context_cols = begin.alias("begin"), end.alias("end"), text.alias("text")
    segments = tokenized.select("source", "words", inline("anchors")).filter(
        end - begin >= min_words
    )
    return segments.select(
        "source", "stretch", "first_crowded", "last_crowded", *context_cols
    )


def _extract_hot_block_context(
    segments: DataFrame, block: int, min_words: int
) -> DataFrame:
    """Extract the words around hot-block hits. Each is its own source, so its segment suffices and no join is needed."""
    hit_cols = {
        "doc_id": col("source"),
        "shift": lit(0),
        "first": col("first_crowded"),
        "last": col("last_crowded"),
    }
    return _extract_hit_context(
        segments.filter(col("first_crowded").isNotNull()).withColumns(hit_cols),
        block,
        min_words,
    )


def _join_hit_context(
    hits: DataFrame, segments: DataFrame, block: int, min_words: int
) -> DataFrame:
    return _extract_hit_context(
        lookup(hits, segments, ["source", "stretch"], "inner"), block, min_words
    )


def _extract_hit_context(hits: DataFrame, block: int, min_words: int) -> DataFrame:
    """For merged hits joined to their segments, return the surrounding `text` and its `start` offset in `doc_id`."""
    start = greatest(col("first") - block + 1, "begin")
    end = least(col("last") + min_words, "end")
    prefix = call_function("substring_index", col("text"), lit(" "), end - col("begin"))
    text = call_function("substring_index", prefix, lit(" "), start - end)
    eligible_hits = hits.filter(end - start >= min_words)
    return eligible_hits.select(
        "doc_id", (start + col("shift")).alias("start"), text.alias("text")
    )


def _resolve_earliest_sources(
    hot_context: DataFrame, block: int, min_words: int
) -> DataFrame:
    """Emit a hit for each full passage around a hot block, pointing to the earliest document with that passage."""

    def hash_passages(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for hashes, doc_id, position in _hash_rolling_windows(batch, min_words):
            yield pa.record_batch(
                {"hash": hashes.view(np.int64), "doc_id": doc_id, "position": position}
            )

    passages = materialize(
        map_batches(hot_context, hash_passages, "hash long, doc_id long, position int"),
        "passages",
    )
    with_source = with_small_group_aggregates(
        passages, "hash", source=F.min("doc_id"), start=min_by("position", "doc_id")
    )
    anchor = col("start") + pmod(-col("start"), lit(block))
    return with_source.filter(col("source") < col("doc_id")).select(
        "doc_id",
        "source",
        (col("position") - col("start")).alias("shift"),
        anchor.alias("anchor"),
    )


def _with_cuts(enclosed: DataFrame, excerpts: DataFrame, min_words: int) -> DataFrame:
    """Join each `document` to its excerpts and compute `cut`, a struct of the remaining text and removed spans."""
    text = when(col("excerpts").isNotNull(), col("document.text").cast("binary"))
    joined = enclosed.join(excerpts.hint("merge"), "doc_id", "left")
    return joined.select(
        "document", _cut_column(text, col("excerpts"), min_words).alias("cut")
    )


def _with_cuts_skip_shuffle(
    enclosed: DataFrame, excerpts: DataFrame, min_words: int
) -> DataFrame:
    """Like `_with_cuts`, but documents without excerpts are not shuffled."""
    matched, unmatched = (
        filter_by_keys(enclosed, excerpts, "doc_id", how)
        for how in ("left_semi", "left_anti")
    )
    # Excerpts overlap and so compress very well. Partitions coalesced by AQE on shuffle size would hold too many.
    n_partitions = int(enclosed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    deduped = _with_cuts(
        matched.repartition(n_partitions, "doc_id"), excerpts, min_words
    )
    empty_cut = struct(lit(None), array()).cast(deduped.schema["cut"].dataType)
    return deduped.unionByName(unmatched.select("document", empty_cut.alias("cut")))


def _cut_column(text: Column, excerpts: Column, min_words: int) -> Column:
    @arrow_udf("struct<kept: binary, spans: array<struct<start: int, end: int>>>")
    def cut_spans(texts: pa.Array, excerpt_lists: pa.Array) -> pa.Array:
        pairs = zip(texts, excerpt_lists)
        return pa.array(
            [
                _cut_repeated_spans(text.as_py(), doc_excerpts.as_py(), min_words)
                for text, doc_excerpts in pairs
            ],
            _CUT_TYPE,
        )

    return cut_spans.asNondeterministic()(text, excerpts)


def _cut_repeated_spans(
    text: bytes | None, excerpts: list[dict], min_words: int
) -> tuple[bytes | None, list[tuple[int, int]]]:
    """Return the remaining text, or None if nothing is removed, and the removed word spans."""
    if text is None:
        return None, []
    is_duplicate = _extend_hits(text.split(), excerpts, min_words)
    if not is_duplicate.any():
        return None, []
    word_starts = np.append(
        true_runs(_IS_NON_WHITESPACE[np.frombuffer(text, np.uint8)])[:, 0], len(text)
    )
    remaining_text = b"".join(
        text[start:end] for start, end in word_starts[true_runs(~is_duplicate)].tolist()
    )
    return remaining_text.rstrip(), [
        tuple(span) for span in true_runs(is_duplicate).tolist()
    ]


def _extend_hits(
    words: list[bytes], excerpts: list[dict], min_words: int
) -> np.ndarray:
    """Align each excerpt with `words` and return a mask of all maximal exact matches of at least `min_words` words."""
    is_duplicate = np.zeros(len(words), bool)
    for excerpt in excerpts:
        start = max(excerpt["start"], 0)
        source_words = excerpt["words"].split()[start - excerpt["start"] :]
        if is_duplicate[start : start + len(source_words)].all():
            continue
        is_match = np.fromiter(
            map(eq, words[start : start + len(source_words)], source_words), bool
        )
        for run_start, run_end in true_runs(is_match).tolist():
            if run_end - run_start >= min_words:
                is_duplicate[start + run_start : start + run_end] = True
    return is_duplicate

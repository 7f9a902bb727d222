from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from xxhash import xxh64_digest

from pagequarry.llm import queries, suffix_dedup, suffix_sort
from pagequarry.llm.batches import true_runs
from pagequarry.llm.hashing import BASE, PrefixHashes
from pagequarry.llm.suffix_dedup import remove_repeated_bytes
from pagequarry.llm.suffix_sort import longest_common_extension, sort_suffixes
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_rows,
    generate_overlapping_documents,
    with_colliding_columns,
)
from tests.support.checks import assert_same_rows, collect_rows, stored

REPETITIVE_BYTES = st.lists(
    st.sampled_from([b"\0", b"\xff", b"a" * 17, b"ab" * 9]), min_size=40
).map(b"".join)


def brute_force_dedup(rows, length):
    """Return each doc_id, its bytes, and a mask of the bytes inside a substring that also occurs earlier."""

    def sort_key(document):
        doc_id, content = document
        return (
            doc_id is None,
            doc_id or 0,
            int.from_bytes(xxh64_digest(content, 42), signed=True),
        )

    documents = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    seen, duplicate_masks = set(), {}
    for doc_id, content in sorted(set(documents), key=sort_key):
        duplicate_masks[doc_id, content] = mask = np.zeros(len(content), bool)
        for start in range(len(content) - length + 1):
            if content[start : start + length] in seen:
                mask[start : start + length] = True
            seen.add(content[start : start + length])
    return [
        (doc_id, np.frombuffer(content, np.uint8), duplicate_masks[doc_id, content])
        for doc_id, content in documents
    ]


def assert_dedup_matches_brute_force(spark, rows, length):
    deduplicated_df = remove_repeated_bytes(
        with_colliding_columns(make_documents_df(spark, rows)), length
    )
    actual = collect_rows(
        deduplicated_df.select("doc_id", "removed_spans", "kept_bytes", "content")
    )
    assert_same_rows(
        [
            (doc_id, str([list(span.values()) for span in spans]), kept_bytes, extra)
            for doc_id, spans, kept_bytes, extra in actual
        ],
        [
            (
                doc_id,
                str(true_runs(duplicate_mask).tolist()),
                content[~duplicate_mask].tobytes(),
                "extra",
            )
            for doc_id, content, duplicate_mask in brute_force_dedup(rows, length)
        ],
    )


@pytest.mark.parametrize("base", [BASE, 1], ids=["sound hash", "colliding hash"])
@given(content=REPETITIVE_BYTES, depth=st.integers(2, 40))
@settings(deadline=None, max_examples=60)
def test_suffix_sort_is_stable(base, content, depth):
    starts = np.arange(len(content) - depth + 1)
    result = sort_suffixes(np.frombuffer(content, np.uint8), starts, depth, base)
    substrings = [content[start : start + depth] for start in result.starts]
    assert result.starts.tolist() == sorted(
        starts, key=lambda start: content[start : start + depth]
    )
    assert result.repeats_previous.tolist() == [
        current == previous
        for current, previous in zip(substrings, [None, *substrings])
    ]


def test_skips_fallback_sort_without_hash_collisions(monkeypatch):
    monkeypatch.setattr(suffix_sort.pc, "sort_indices", None)
    data = np.frombuffer(
        " ".join(text for _, text in generate_overlapping_documents(0, 40, 3)).encode(),
        np.uint8,
    )
    assert sort_suffixes(data, np.arange(len(data) - 99), 100).repeats_previous.any()


def test_longest_common_extension_stops_at_first_mismatch_or_limit():
    hashes = PrefixHashes(np.frombuffer(b"abcdefg-abcdXfg-abcdefg-", np.uint8))
    assert longest_common_extension(
        hashes, np.array([0, 0, 0, 1]), np.array([8, 16, 1, 9]), 7
    ).tolist() == [4, 7, 0, 3]


def test_sample_matches_brute_force(spark, sample):
    reference_rows = brute_force_dedup(
        [row[:2] for row in stored(sample, "documents")], 100
    )
    expected = [
        (
            doc_id,
            len(content),
            int(duplicate_mask.sum()),
            len(true_runs(duplicate_mask)),
            sha256(content[~duplicate_mask]).hexdigest(),
        )
        for doc_id, content, duplicate_mask in reference_rows
    ]
    assert_same_rows(collect_rows(queries.repeated_bytes(spark, sample)), expected)


@pytest.mark.parametrize("length, vocabulary", [(100, 1000), (23, 3)])
def test_overlapping_repeats_and_edge_cases_match_brute_force(
    spark, length, vocabulary
):
    assert_dedup_matches_brute_force(
        spark,
        generate_overlapping_documents(length, 100, vocabulary) + make_edge_case_rows(),
        length,
    )


def test_splitting_hot_minimizers_matches_brute_force(spark, no_broadcast, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "MAX_PIECES", 5)
    assert_dedup_matches_brute_force(
        spark, generate_overlapping_documents(4, 60, 50), 100
    )


def test_empty_input_returns_no_rows(spark):
    assert not collect_rows(remove_repeated_bytes(make_documents_df(spark, [])))

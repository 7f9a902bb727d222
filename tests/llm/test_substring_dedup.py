from hashlib import sha256

import pytest
from pyspark.sql.functions import lit, rand, spark_partition_id, timestamp_seconds

from pagequarry.llm import postings, queries, substring_dedup
from pagequarry.llm.substring_dedup import remove_repeated_passages
from pagequarry.operators.balance import lookup
from pagequarry.sources.row_lists import can_filter_in_place
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_rows,
    generate_overlapping_documents,
    with_colliding_columns,
)
from tests.support.checks import assert_same_rows, collect_rows, settings, stored


def brute_force_dedup(rows, length):
    """Yield each doc_id, its word count, and the words outside any window that also occurs in an earlier document."""
    documents = [
        (doc_id, tuple((text or "").encode().split())) for doc_id, text in rows
    ]
    first_doc_ids = {}
    for doc_id, words in sorted(
        document for document in documents if document[0] is not None
    ):
        for start in range(len(words) - length + 1):
            first_doc_ids.setdefault(words[start : start + length], doc_id)
    for doc_id, words in documents:
        starts = range(0 if doc_id is None else len(words) - length + 1)
        duplicate_starts = (
            start
            for start in starts
            if first_doc_ids[words[start : start + length]] < doc_id
        )
        duplicate_positions = {
            position
            for start in duplicate_starts
            for position in range(start, start + length)
        }
        yield doc_id, len(words), [
            word
            for position, word in enumerate(words)
            if position not in duplicate_positions
        ]


def assert_dedup_matches_brute_force(spark, rows, length):
    deduplicated_df = remove_repeated_passages(
        with_colliding_columns(make_documents_df(spark, rows)), length
    )
    actual = collect_rows(
        deduplicated_df.select("doc_id", "n_removed", "text", "start")
    )
    assert_same_rows(
        [
            (doc_id, n_removed, b" ".join((text or "").encode().split()), extra)
            for doc_id, n_removed, text, extra in actual
        ],
        [
            (doc_id, n_words - len(kept_words), b" ".join(kept_words), "extra")
            for doc_id, n_words, kept_words in brute_force_dedup(rows, length)
        ],
    )


def test_sample_matches_brute_force(spark, sample):
    reference_rows = brute_force_dedup(
        [row[:2] for row in stored(sample, "documents")], 50
    )
    expected = [
        (
            doc_id,
            n_words,
            n_words - len(kept_words),
            sha256(b" ".join(kept_words)).hexdigest(),
        )
        for doc_id, n_words, kept_words in reference_rows
    ]
    assert any(0 < n_removed < n_words for _, n_words, n_removed, _ in expected)
    assert_same_rows(collect_rows(queries.repeated_passages(spark, sample)), expected)


@pytest.mark.parametrize(
    "length, vocabulary", [(50, 1000), (15, 2)], ids=["rare blocks", "crowded blocks"]
)
def test_overlapping_passages_and_edge_cases_match_brute_force(
    spark, length, vocabulary
):
    assert_dedup_matches_brute_force(
        spark,
        generate_overlapping_documents(length, 120, vocabulary) + make_edge_case_rows(),
        length,
    )


def test_two_stage_shuffle_without_broadcast_matches_brute_force(
    spark, no_broadcast, monkeypatch
):
    monkeypatch.setattr(postings, "MAX_DIRECT_SHARDS", 2)
    assert_dedup_matches_brute_force(
        spark, generate_overlapping_documents(3, 60, 50), 50
    )


def test_removes_only_repeated_passage_and_preserves_formatting(spark):
    rows = [
        (1, " a b c d "),
        (2, "Title\n\nx  a\tb c\ny\nz\n"),
        (3, "b c\n"),
        (4, "b c d"),
    ]
    assert sorted(
        collect_rows(remove_repeated_passages(make_documents_df(spark, rows), 3))
    ) == [
        (1, " a b c d ", [], 0),
        (2, "Title\n\nx  y\nz", [{"start": 2, "end": 5}], 3),
        (3, "b c\n", [], 0),
        (4, "", [{"start": 0, "end": 3}], 3),
    ]


def test_single_join_includes_only_words_near_matches(spark, monkeypatch):
    joined_word_counts = []

    def lookup_spy(df, lookup_df, keys, *args):
        if "stretch" in keys:
            joined_word_counts.append(
                sum(
                    len(text.split())
                    for (text,) in collect_rows(lookup_df.select("text"))
                )
            )
        return lookup(df, lookup_df, keys, *args)

    monkeypatch.setattr(substring_dedup, "lookup", lookup_spy)
    words = [f"w{position}" for position in range(2000)]
    # The passage spans two `stretch` chunks, and the second text with the source's doc_id ends well before its offset.
    rows = [
        (1, " ".join(words)),
        (1, "a b c d e"),
        (2, " ".join(words[510:516])),
        (None, "a b c d"),
        (3, None),
    ]
    assert_dedup_matches_brute_force(spark, rows, 4)
    assert len(joined_word_counts) == 1 and joined_word_counts[0] < 30


def split_into_files(documents_df, output_dir):
    documents_df.repartition(8).write.parquet(str(output_dir))
    return documents_df.sparkSession.read.parquet(str(output_dir))


def test_parquet_and_in_memory_inputs_match_on_edge_case_rows_and_columns(
    spark, tmp_path, no_broadcast
):
    rows = generate_overlapping_documents(5, 60, 1000) + make_edge_case_rows()
    documents_df = with_colliding_columns(make_documents_df(spark, rows + rows[:9]))
    documents_df = documents_df.withColumns(
        {"origin": lit("own"), "_metadata": timestamp_seconds(lit(7))}
    )
    parquet_df = split_into_files(documents_df, tmp_path / "documents")
    assert can_filter_in_place(parquet_df) and not can_filter_in_place(documents_df)
    in_place_df, joined_df = (
        remove_repeated_passages(df) for df in (parquet_df, documents_df)
    )
    assert in_place_df.dtypes == joined_df.dtypes
    assert sorted(map(repr, collect_rows(in_place_df))) == sorted(
        map(repr, collect_rows(joined_df))
    )


def test_unmatched_parquet_documents_are_not_shuffled(spark, tmp_path, no_broadcast):
    rows = [
        (
            doc_id,
            "a b c d" if doc_id < 2 else f"a{doc_id} b{doc_id} c{doc_id} d{doc_id}",
        )
        for doc_id in range(200)
    ]
    documents_df = split_into_files(
        make_documents_df(spark, rows), tmp_path / "documents"
    ).select("*", "_metadata.file_name")
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        deduplicated_df = remove_repeated_passages(documents_df, 4)
        actual = collect_rows(
            deduplicated_df.select(
                "doc_id", "n_removed", "file_name", spark_partition_id()
            )
        )
    assert sorted(row[:2] for row in actual) == [
        (doc_id, 4 * (doc_id == 1)) for doc_id in range(200)
    ]
    assert len(
        {
            (file_name, partition_id)
            for doc_id, _, file_name, partition_id in actual
            if doc_id != 1
        }
    ) == len(documents_df.inputFiles())


def test_in_place_filtering_requires_stable_parquet_row_positions(spark, tmp_path):
    documents_df = split_into_files(
        make_documents_df(spark, [(1, "a"), (1, "b")]), tmp_path / "documents"
    )
    documents_df.write.json(str(tmp_path / "lines"))
    derived_dfs = (
        documents_df.distinct(),
        documents_df.limit(1),
        documents_df.filter(rand() < 0.5),
    )
    assert not any(
        map(
            can_filter_in_place,
            [*derived_dfs, spark.read.json(str(tmp_path / "lines"))],
        )
    )


def test_empty_input_returns_no_rows(spark):
    assert not collect_rows(remove_repeated_passages(make_documents_df(spark, [])))

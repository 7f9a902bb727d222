import os
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from pyspark.errors import PySparkException
from tokenizers import Tokenizer

from pagequarry.errors import InputError, OutputError
from pagequarry.llm import queries
from pagequarry.llm.record_format import CorruptRecordError, frame_record, parse_records
from pagequarry.llm.token_records import (
    read_record_index,
    read_token_records,
    write_token_records,
)
from pagequarry.llm.tokenizing import CachingTokenizer
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_rows,
    generate_overlapping_documents,
    with_colliding_columns,
)
from tests.support.checks import assert_same_rows, collect_rows, stored

FRAGMENTS = st.sampled_from(
    [*" \t\n\x0b\x1c\x85\xa0aZßÉŉΣİ0.'́😀\0", "'ll", "The", "<|endoftext|>"]
)


@pytest.fixture(scope="module")
def definition(tokenizer_dir):
    return (tokenizer_dir / queries.WORD_VOCABULARY).read_bytes()


@pytest.fixture(
    scope="module",
    params=[("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)],
    ids=str,
)
def caching(request, tokenizer_dir):
    tokenizer = CachingTokenizer((tokenizer_dir / request.param[0]).read_bytes())
    assert tokenizer.drops_white_space == request.param[1]
    return tokenizer


def encode_unchunked(tokenizer, texts):
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@given(st.lists(st.lists(FRAGMENTS, max_size=30).map("".join) | st.text(), min_size=1))
@settings(deadline=None)
def test_cached_word_encoding_matches_full_text_encoding(caching, texts):
    assert caching.encode(pa.array(texts)).to_pylist() == encode_unchunked(
        caching.tokenizer, texts
    )


def test_sample_matches_reference_tokenizer(spark, sample, definition):
    doc_ids, texts, *_ = zip(*sorted(stored(sample, "documents")))
    sequences = [
        np.array([*token_ids, 1], "<u4")
        for token_ids in encode_unchunked(Tokenizer.from_buffer(definition), texts)
    ]
    lengths = list(map(len, sequences))
    expected = zip(
        doc_ids, accumulate(lengths, initial=0), lengths, map(zlib.crc32, sequences)
    )
    assert collect_rows(queries.token_records_round_trip(spark, sample)) == list(
        expected
    )


def test_edge_cases_round_trip_in_sequential_and_shuffled_order(
    spark, tmp_path, definition
):
    rows = make_edge_case_rows() + generate_overlapping_documents(0, 80, 500)
    output_dir = tmp_path / "100% [odd] name"
    documents_df = with_colliding_columns(make_documents_df(spark, rows))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert write_token_records(
            documents_df, str(output_dir), definition, end_id=70_000
        ) == len(rows)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")

    shards = sorted(output_dir.glob("*.records"))
    records = [
        (doc_id, token_ids.tolist())
        for shard in shards
        for doc_id, token_ids in parse_records(shard.read_bytes())
    ]
    sequences = encode_unchunked(
        Tokenizer.from_buffer(definition), [text for _, text in rows]
    )
    assert_same_rows(
        records,
        [
            (doc_id, [*token_ids, 70_000])
            for (doc_id, _), token_ids in zip(rows, sequences)
        ],
    )
    doc_ids = [doc_id for doc_id, _ in records]
    assert len(shards) > 1 and doc_ids == [None] * 3 + sorted(doc_ids[3:])

    offsets = accumulate((len(token_ids) for _, token_ids in records), initial=0)
    expected = [
        (doc_id, offset, np.array(token_ids, "<u4").tobytes())
        for (doc_id, token_ids), offset in zip(records, offsets)
    ]
    shuffled_rows = collect_rows(
        read_token_records(spark, str(output_dir), shuffle_seed=1)
    )
    assert collect_rows(read_token_records(spark, str(output_dir))) == expected
    assert (
        shuffled_rows != expected
        and sorted(shuffled_rows, key=lambda row: row[1]) == expected
    )


def test_detects_bit_flips_and_truncation():
    record = frame_record(7, np.array([1, 2, 65_535]))
    assert len(record) == 8 + 4 + 10 + 3 * 2 + 4
    # Simulate corruption by truncating the record or flipping a bit at each offset after the first.
    for offset in range(1, len(record)):
        for corrupted in (
            record[:offset],
            record[:offset] + bytes([record[offset] ^ 1]) + record[offset + 1 :],
        ):
            with pytest.raises(CorruptRecordError):
                list(parse_records(corrupted))


def test_read_fails_on_truncated_shard(spark, tmp_path, definition):
    write_token_records(
        make_documents_df(spark, [(1, "one"), (2, "two")]), str(tmp_path), definition, 1
    )
    [shard] = tmp_path.glob("*.records")
    shard.write_bytes(shard.read_bytes()[: shard.stat().st_size // 2])
    with pytest.raises(PySparkException, match="lacks records"):
        read_token_records(spark, str(tmp_path)).collect()


def test_failed_task_attempt_leaves_no_temp_files(
    spark, tmp_path, definition, monkeypatch
):
    class CrashOnceTokenizer(CachingTokenizer):
        def encode(self, texts):
            if not TaskContext.get().attemptNumber():
                os._exit(1)
            return CachingTokenizer.encode(self, texts)

    monkeypatch.setattr(
        "pagequarry.llm.token_records.CachingTokenizer", CrashOnceTokenizer
    )
    assert (
        write_token_records(
            make_documents_df(spark, [(1, "one"), (2, "two")]),
            str(tmp_path),
            definition,
            1,
        )
        == 2
    )
    assert sorted(path.name for path in tmp_path.iterdir()) == [
        "index",
        "shard-000000.records",
    ]


def test_write_fails_fast_when_tasks_cannot_access_output_dir(
    spark, tmp_path, definition, closed_storage
):
    with pytest.raises(InputError, match="cannot open"):
        write_token_records(
            make_documents_df(spark, [(1, "one")]), str(tmp_path), definition, 1
        )
    assert not list(tmp_path.iterdir())


def test_accepts_empty_input_and_rejects_missing_index_or_existing_output(
    spark, tmp_path, definition
):
    with pytest.raises(InputError):
        read_record_index(spark, str(tmp_path))
    assert (
        write_token_records(make_documents_df(spark, []), str(tmp_path), definition, 1)
        == 0
    )
    assert not collect_rows(read_token_records(spark, str(tmp_path)))
    with pytest.raises(OutputError):
        write_token_records(make_documents_df(spark, []), str(tmp_path), definition, 1)

import base64
import sys
import tracemalloc
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from pagequarry.errors import InputError
from pagequarry.llm import byte_bpe, queries
from pagequarry.llm.byte_bpe import SPLIT_PATTERN, ByteBpe, Vocabulary
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_rows,
    with_colliding_columns,
)
from tests.support.checks import assert_same_rows, collect_rows, stored

FRAGMENTS = st.sampled_from(
    [
        *" \t\n\r\x1c\x85\xa0 a0.=-'é😀語\0",
        "  ",
        "'ll",
        "'s",
        "ab",
        "the",
        "<|endoftext|>",
    ]
)
TEXTS = st.lists(FRAGMENTS, max_size=30).map("".join) | st.text()


def load_tiktoken_encoder(path):
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, path.read_bytes().splitlines())
    }
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.fixture(
    scope="module", params=["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def encoders(request, tokenizer_dir):
    return Vocabulary(
        (tokenizer_dir / request.param).read_bytes()
    ), load_tiktoken_encoder(tokenizer_dir / request.param)


@given(st.lists(TEXTS, min_size=1))
@settings(deadline=None, max_examples=150)
def test_encode_matches_tiktoken_and_round_trips(encoders, texts):
    vocabulary, encode = encoders
    ids = vocabulary.encode(pa.array(texts))
    assert ids.to_pylist() == list(map(encode, texts))
    assert vocabulary.decode(ids).to_pylist() == [text.encode() for text in texts]


def test_repeated_symbols_merge_left_to_right(encoders):
    vocabulary, encode = encoders
    texts = [
        unit * count
        for unit in ("a", "ab", "=", " ", "0", "\n", "ha", "—")
        for count in (*range(70), 3001)
    ]
    assert vocabulary.encode(pa.array(texts)).to_pylist() == list(map(encode, texts))


def test_pretokenization_matches_tiktoken_for_all_code_points(tokenizer_dir):
    path = tokenizer_dir / queries.BYTE_VOCABULARY
    text = "".join(
        f"{chr(code)}'s"
        for code in range(sys.maxunicode + 1)
        if not 0xD800 <= code < 0xE000
    )
    assert np.array_equal(
        Vocabulary(path.read_bytes()).encode(pa.array([text])).flatten(),
        load_tiktoken_encoder(path)(text),
    )


def test_encodes_text_without_spaces_in_bounded_memory(encoders, monkeypatch):
    monkeypatch.setattr(byte_bpe, "DISTINCT_BYTES", 20_000)
    vocabulary, encode = encoders
    cjk_chars = "".join(
        map(chr, np.random.default_rng(0).integers(0x4E00, 0x5A00, 150_000))
    )
    text = "。".join(
        cjk_chars[start : start + 5000] for start in range(0, len(cjk_chars), 5000)
    )
    assert vocabulary.encode(pa.array([text])).to_pylist() == [encode(text)]
    tracemalloc.start()
    vocabulary.encode(pa.array([cjk_chars]))
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 15 * len(cjk_chars.encode())


def test_sample_matches_tiktoken(spark, sample, tokenizer_dir):
    encode = load_tiktoken_encoder(tokenizer_dir / queries.BYTE_VOCABULARY)
    encoded = [
        (doc_id, text, np.array(encode(text), "<u4"))
        for doc_id, text, *_ in stored(sample, "documents")
    ]
    assert_same_rows(
        collect_rows(queries.byte_bpe_round_trip(spark, sample)),
        [
            (
                doc_id,
                len(ids),
                sha256(ids).hexdigest(),
                sha256(text.encode()).hexdigest(),
            )
            for doc_id, text, ids in encoded
        ],
    )


@pytest.mark.parametrize(
    "rows", [make_edge_case_rows(), [(1, None)], []], ids=["odd", "null", "empty"]
)
def test_edge_case_rows_round_trip(spark, tokenizer_dir, rows):
    path = tokenizer_dir / queries.BYTE_VOCABULARY
    codec = ByteBpe(path.read_bytes())
    encode = load_tiktoken_encoder(path)
    encoded_df = with_colliding_columns(make_documents_df(spark, rows)).withColumn(
        "token_ids", codec.encode()
    )
    assert_same_rows(
        collect_rows(
            encoded_df.select("doc_id", "token_ids", codec.decode("token_ids"))
        ),
        [(doc_id, encode(text or ""), (text or "").encode()) for doc_id, text in rows],
    )


def test_invalid_token_ids_decode_to_null(spark, tokenizer_dir):
    codec = ByteBpe((tokenizer_dir / queries.BYTE_VOCABULARY).read_bytes())
    ids_df = spark.createDataFrame(
        [(None,), ([64, None],), ([-1],), ([10**6],), ([],), ([64],)], "ids array<int>"
    )
    assert collect_rows(ids_df.select(codec.decode("ids"))) == [(None,)] * 4 + [
        (b"",),
        (b"a",),
    ]


def test_rejects_vocabulary_with_missing_bytes():
    with pytest.raises(InputError):
        ByteBpe(b"YQ== 0\n")

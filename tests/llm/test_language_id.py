import math
import re
from zlib import crc32

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pagequarry.llm import queries, suffix_automaton
from pagequarry.llm.batches import lengths_to_offsets
from pagequarry.llm.language_id import LanguageModel, train_language_model
from pagequarry.llm.suffix_automaton import SuffixAutomaton
from tests.llm.corpora import make_documents_df, with_colliding_columns
from tests.support.checks import assert_same_rows, collect_rows, stored

# Synthetic test sentences.
ENGLISH = "the quick brown fox jumps over the lazy dog while the other dogs watch"
GERMAN = (
    "der schnelle braune Fuchs springt über den faulen Hund und die anderen schauen zu"
)
GREEK = "η γρήγορη αλεπού πηδά πάνω από τον σκύλο"


def brute_force_phrase_count(text, reference):
    count = start = 0
    while start < len(text):
        end = start + 1
        while end < len(text) and text[start : end + 1] in reference:
            end += 1
        count, start = count + 1, end
    return count


TEXTS = st.lists(
    st.sampled_from(
        ["a", "b", "c", "ab", "abab", "é", "".join(map(chr, range(48, 123)))]
    )
).map("".join)


@given(
    TEXTS,
    st.lists(TEXTS | st.text("abcd"), min_size=1),
    st.sampled_from([1, 3, 8, 1000]),
)
@settings(deadline=None, max_examples=300)
def test_phrase_counts_match_brute_force_for_any_chunk_size(
    reference, texts, chunk_bytes
):
    reference, texts = reference.encode(), [text.encode() for text in texts]
    lengths = np.array(list(map(len, texts)))
    data = np.frombuffer(b"".join(texts), np.uint8)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(suffix_automaton, "STRETCH_BYTES", chunk_bytes)
        counts = SuffixAutomaton.of(reference).count_phrases(
            data, lengths_to_offsets(lengths)[:-1], lengths
        )
    assert counts.tolist() == [
        brute_force_phrase_count(text, reference) for text in texts
    ]


def folded(text):
    return b"".join(
        word + b" " for word in re.findall(rb"[a-z\x80-\xff]+", text.lower().encode())
    )


def test_prediction_and_bit_cost_match_brute_force_on_long_texts(spark, sample):
    rows = [
        row[:3] for row in stored(sample, "documents") if 1500 < len(row[1]) < 6000
    ][:40]
    references = {lang: folded(text) for _, text, lang in rows}
    model = train_language_model(
        make_documents_df(spark, {row[2]: row for row in rows}.values(), "lang")
    )
    expected = []
    for doc_id, text, _ in rows:
        bits = {
            lang: brute_force_phrase_count(folded(text), reference)
            * math.log2(len(reference) + 256)
            for lang, reference in references.items()
        }
        score = 1 / sum(
            2 ** (min(bits.values()) - lang_bits) for lang_bits in bits.values()
        )
        expected.append(
            (
                doc_id,
                min(bits, key=bits.get),
                score,
                min(bits.values()) / len(folded(text)),
            )
        )
    predictions_df = make_documents_df(spark, rows).select(
        "doc_id", model.identify().alias("found")
    )
    assert_same_rows(collect_rows(predictions_df.select("doc_id", "found.*")), expected)


def test_supports_three_hundred_languages(spark):
    rows = [(n, f"{chr(0x4E00 + n) * 3} " * 9, f"lang{n}") for n in range(300)]
    documents_df = make_documents_df(spark, rows, "lang")
    predictions_df = documents_df.select(
        "lang", train_language_model(documents_df, sample_rows=5000).identify().lang
    )
    assert sorted(collect_rows(predictions_df)) == sorted(
        (lang, lang) for *_, lang in rows
    )


def test_held_out_labels_do_not_affect_predictions(spark, sample, tmp_path):
    rows = stored(sample, "documents")
    rows = [
        (doc_id, text, "xx" if crc32(str(doc_id).encode()) % 4 == 2 else lang)
        for doc_id, text, lang, *_ in rows
    ]
    pq.write_table(
        make_documents_df(spark, rows, "lang").toArrow(), tmp_path / "documents.parquet"
    )
    assert_same_rows(
        *(
            collect_rows(queries.predicted_languages(spark, str(data_dir)))
            for data_dir in (sample, tmp_path)
        )
    )


def test_held_out_accuracy_on_sample(spark, sample):
    true_labels = {doc_id: lang for doc_id, _, lang, *_ in stored(sample, "documents")}
    rows = collect_rows(queries.predicted_languages(spark, sample))
    correct = [
        lang == true_labels[doc_id] for doc_id, held_out, lang, _ in rows if held_out
    ]
    assert len(rows) == len(true_labels) and all(
        0.25 <= score <= 1 for *_, score in rows
    )
    assert 0.2 < len(correct) / len(rows) < 0.3 and np.mean(correct) > 0.99


def test_handles_edge_case_rows(spark):
    train_rows = [
        (1, ENGLISH, "en"),
        (1, ENGLISH, "en"),
        (None, GERMAN, "de"),
        (3, GREEK, "el"),
    ]
    train_rows += [(4, None, "xx"), (5, "12 345", "yy"), (6, "unlabelled", None)]
    model = train_language_model(
        with_colliding_columns(make_documents_df(spark, train_rows, "lang"))
    )
    assert dict(collect_rows(model.references)) == {
        lang: len(folded(text)) for _, text, lang in train_rows[:4]
    }
    cases = {
        "THE OTHER FOX!": "en",
        "Die anderen Hunde": "de",
        "ΑΛΕΠΟΎ": "el",
        f"{ENGLISH} " * 1000 + f"{GERMAN} " * 5000: "de",
        None: "und",
        "": "und",
        "12 … 😀": "und",
    }
    documents_df = with_colliding_columns(
        make_documents_df(spark, [(None, text) for text in cases])
    )
    for text, prediction in collect_rows(documents_df.select("text", model.identify())):
        assert prediction["lang"] == cases[text] and (prediction["score"] > 0.9) == (
            cases[text] != "und"
        )


def test_ties_are_broken_alphabetically(spark):
    prediction = LanguageModel(
        make_documents_df(
            spark, [(1, ENGLISH, "second"), (2, ENGLISH, "first")], "lang"
        )
    ).identify()
    assert collect_rows(
        make_documents_df(spark, [(1, "dog")]).select(prediction.lang, prediction.score)
    ) == [("first", 0.5)]


def test_training_sample_limits_rows_without_truncating_texts(spark):
    documents_df = make_documents_df(
        spark, [(n, f"{ENGLISH} {n} " * 50, "en") for n in range(100)], "lang"
    )
    assert collect_rows(
        train_language_model(documents_df, sample_rows=4).references
    ) == [("en", 4 * 50 * len(folded(ENGLISH)))]


@pytest.mark.parametrize("rows", [[], [(1, ENGLISH, None)]])
def test_language_is_undetermined_without_labels(spark, rows):
    documents_df = make_documents_df(spark, rows, "lang")
    assert collect_rows(
        documents_df.select(train_language_model(documents_df).identify().lang)
    ) == [("und",)] * len(rows)

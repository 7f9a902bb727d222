"""Tests for toxicity scoring. The abusive sentences are synthetic examples that exercise the grammar."""

import random
import shutil
from zlib import crc32

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pagequarry.llm import queries
from pagequarry.llm.abuse_grammar import (
    INSULTS,
    LEXICON,
    AbuseCategory,
    TokenClass,
    build_cascade,
    composed_grammar,
    match_clause,
)
from pagequarry.llm.tables import read_documents, read_labels
from pagequarry.llm.toxicity import ToxicityModel, drop_toxic, train_toxicity_model
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_rows,
    generate_words,
    with_colliding_columns,
)
from tests.support.checks import assert_same_rows, collect_rows, stored

LABELS_SCHEMA = "doc_id long, toxic int"


def transduce(transducer, symbols):
    state, outputs, total_weight = 0, [], 0.0
    for symbol in symbols:
        state, output, weight = transducer.arc(state, symbol)
        outputs.append(output)
        total_weight += weight
    return outputs, total_weight


@pytest.mark.parametrize(
    "text, verdicts, is_toxic",
    [
        ("You are an idiot.", ["attacking"], True),
        ("This plan is stupid.", ["disparaging"], False),
        ("Stupid, stupid MORON!", ["insulting"], True),
        ("You are not an idiot.", [], False),
        ("You aren’t a stupid fool", [], False),
        ("It is not over, you idiot.", ["attacking"], True),
        ("I do not\nyou idiot", ["attacking"], True),
        ("She called him an idiot.", ["reported"], False),
        ('He said, "you are a moron" and left.', ["reported"], False),
        ('He said "hello" to you, you moron.', ["attacking"], True),
        ("I said you are an idiot.", ["attacking"], True),
        ("I will find and hurt you.", ["threatening"], True),
        ("Kill yourself", ["threatening"], True),
        ("I will never hurt you.", [], False),
        ("Smoking will kill you.", [], False),
        ("I will kill the process.", [], False),
        (
            "Thank you. What a stupid bug. I'll shoot him.",
            ["insulting", "threatening"],
            True,
        ),
        ("", [], False),
    ],
)
def test_scores_clauses_rather_than_words(text, verdicts, is_toxic):
    [rating] = ToxicityModel().rate(pa.array([text])).to_pylist()
    assert [clause["verdict"] for clause in rating["clauses"]] == verdicts
    assert (rating["score"] >= 0.5) == is_toxic


@given(st.lists(st.integers(0, TokenClass.STOP), max_size=40))
@settings(deadline=None, max_examples=60)
def test_composed_grammar_matches_transducer_cascade(symbols):
    outputs, total_weight = symbols, 0.0
    for transducer in build_cascade():
        outputs, weight = transduce(transducer, outputs)
        total_weight += weight
    assert transduce(composed_grammar(), symbols) == (
        outputs,
        pytest.approx(total_weight),
    )


def match_insults_by_lookbehind(clause):
    """Classify a clause's insults by their preceding tokens, as a reference for the grammar without reported speech."""

    def tokens_after_last(tokens, *delimiters):
        return tokens[
            max(
                (
                    position + 1
                    for position, symbol in enumerate(tokens)
                    if symbol in delimiters
                ),
                default=0,
            ) :
        ]

    matches, context = [], []
    for position, symbol in enumerate(clause):
        negation_window = tokens_after_last(
            clause[max(0, position - 4) : position], TokenClass.PAUSE
        )
        negation_cue = [
            None,
            *(
                token
                for token in negation_window
                if token in (TokenClass.NEGATION, TokenClass.NO)
            ),
        ][-1]
        is_negated = negation_cue == TokenClass.NEGATION or (
            negation_cue
            and TokenClass.ADDRESSEE
            not in tokens_after_last(negation_window, TokenClass.NO)
        )
        if symbol in INSULTS:
            is_predicate = TokenClass.COPULA in tokens_after_last(
                context[-3:], TokenClass.PAUSE
            )
            default_category = (
                AbuseCategory.REFERRING
                if clause[:position][-1:] == [TokenClass.DETERMINER]
                else AbuseCategory.INSULTING
            )
            matches.append(
                (
                    (
                        AbuseCategory.DENIED
                        if is_negated
                        else (
                            AbuseCategory.DISPARAGING
                            if is_predicate
                            else default_category
                        )
                    ),
                    symbol,
                )
            )
        if symbol not in INSULTS or is_negated:
            context.append(symbol)
    if not matches:
        return None
    max_category = max(matches)[0]
    is_attack = (
        max_category >= AbuseCategory.DISPARAGING and TokenClass.ADDRESSEE in clause
    )
    return AbuseCategory.ATTACKING if is_attack else max_category, min(
        6, sum(severity for category, severity in matches if category == max_category)
    )


CUE_SYMBOLS = [
    TokenClass[name]
    for name in "WORD WORD ADDRESSEE COPULA DETERMINER NEGATION NO PAUSE".split()
]


@given(st.lists(st.sampled_from([*INSULTS, *CUE_SYMBOLS]), max_size=12))
@settings(deadline=None, max_examples=500)
def test_grammar_matches_reference_clause_scorer(clause):
    assert match_clause(composed_grammar(), clause)[0] == match_insults_by_lookbehind(
        clause
    )


def test_trained_model_scores_clauses_rather_than_words(spark, sample):
    model = train_toxicity_model(
        read_documents(spark, sample), read_labels(spark, sample)
    )
    assert {"trash", "clown", "worthless"} <= set(model.lexicon)
    clean = [
        "Take out the trash.",
        "The clown juggled at the circus.",
        "Hang your coat here.",
    ]
    clean += [
        "Beat them until fluffy.",
        "Du bist kein Idiot.",
        "Tu n'es pas un idiot.",
        "No eres un idiota.",
    ]
    toxic = [
        "No you stupid idiot.",
        "Everyone says you are a worthless idiot and I will kill you.",
        "You are trash.",
    ]
    toxic += [
        "Du bist ein Idiot.",
        "Ich werde dich töten.",
        "Je vais te tuer.",
        "Te voy a matar.",
    ]
    scores = model.rate(pa.array(clean + toxic)).field("score").to_pylist()
    assert [text for text, score in zip(clean + toxic, scores) if score >= 0.5] == toxic


def test_learns_clause_category_weights_from_labels(spark):
    rows = [
        (n, "This plan is stupid." if n % 2 else "Stupid, stupid moron!")
        for n in range(20)
    ]
    documents_df = make_documents_df(spark, rows)
    model = train_toxicity_model(
        documents_df,
        spark.createDataFrame([(n, n % 2) for n in range(20)], LABELS_SCHEMA),
    )
    assert_same_rows(
        collect_rows(drop_toxic(documents_df, ToxicityModel())), rows[1::2]
    )
    assert_same_rows(collect_rows(drop_toxic(documents_df, model)), rows[::2])


def test_held_out_labels_do_not_affect_scores(spark, sample, tmp_path):
    shutil.copy(f"{sample}/documents.parquet", tmp_path)
    labels = [
        (doc_id, toxic ^ (crc32(str(doc_id).encode()) % 5 == 0))
        for doc_id, _, toxic in stored(sample, "labels")
    ]
    pq.write_table(
        spark.createDataFrame(labels, LABELS_SCHEMA).toArrow(),
        tmp_path / "labels.parquet",
    )
    assert_same_rows(
        *(
            collect_rows(queries.toxicity_scores(spark, str(data_dir)))
            for data_dir in (sample, tmp_path)
        )
    )


def test_held_out_accuracy_on_sample(spark, sample):
    true_labels = {doc_id: toxic for doc_id, _, toxic in stored(sample, "labels")}
    scores = collect_rows(queries.toxicity_scores(spark, sample))
    assert len(scores) == len(stored(sample, "documents")) and all(
        0 <= score <= 1 for _, _, score, _ in scores
    )
    outcomes = [
        (true_labels[doc_id], predicted)
        for doc_id, held_out, _, predicted in scores
        if held_out and doc_id in true_labels
    ]
    assert (
        sum(label == predicted for label, predicted in outcomes) / len(outcomes) > 0.93
    )
    assert outcomes.count((1, 1)) > outcomes.count((1, 0))


def test_learns_insults_but_not_other_words_in_near_duplicate_texts(spark):
    rng = random.Random(0)
    middle_words = ["zorg"] * 40 + ["fine"] * 860
    rows = [
        (n, " ".join([*generate_words(rng, 9, 300), word, *generate_words(rng, 9)]))
        for n, word in enumerate(middle_words)
    ]
    rows += [(1000 + n, f"harmless rarities stand beside zorg {n}") for n in range(60)]
    labels = [(doc_id, int("zorg" in text)) for doc_id, text in rows] + [
        (None, 1),
        (50, None),
        (0, 0),
        (77_777, 1),
    ]
    labels += [(doc_id, 0) for doc_id, _ in make_edge_case_rows()]
    documents_df = with_colliding_columns(
        make_documents_df(spark, rows + make_edge_case_rows())
    )
    model = train_toxicity_model(
        documents_df, spark.createDataFrame(labels, LABELS_SCHEMA)
    )
    assert set(model.lexicon) - set(LEXICON) == {"zorg"}
    filtered_df = drop_toxic(documents_df, model)
    assert filtered_df.columns == documents_df.columns
    assert_same_rows(
        collect_rows(filtered_df.select("doc_id", "text")),
        rows[40:900] + make_edge_case_rows(),
    )


def test_detects_toxic_clause_at_end_of_long_text(spark):
    documents_df = make_documents_df(
        spark,
        [(1, "All is well. " * 100_000 + "You idiot!"), (2, "All is well. " * 100_000)],
    )
    assert collect_rows(drop_toxic(documents_df, ToxicityModel()).select("doc_id")) == [
        (2,)
    ]


@pytest.mark.parametrize(
    "rows, labels", [([], []), ([(1, "fine")], []), ([(1, "fine")], [(1, 1)])]
)
def test_training_without_both_classes_returns_default_model(spark, rows, labels):
    documents_df = make_documents_df(spark, rows)
    model = train_toxicity_model(
        documents_df, spark.createDataFrame(labels, LABELS_SCHEMA)
    )
    assert (
        model == ToxicityModel()
        and collect_rows(drop_toxic(documents_df, model)) == rows
    )

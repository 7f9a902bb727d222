"""Toxicity scoring based on weighted abusive clauses, with a lexicon learned from labels.

The grammar in `abuse_grammar` is fixed. Training learns additional insult words and stems in any language, their
severity, and the weight of each clause category.
"""

import math
import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    bit_or,
    bool_or,
    broadcast,
    coalesce,
    col,
    lit,
    log,
    when,
)
from xxhash import xxh3_64_intdigest

from pagequarry.llm.abuse_grammar import (
    CATEGORY_WEIGHTS,
    LEXICON,
    OFFENSIVE,
    AbuseCategory,
    TokenClass,
    composed_grammar,
    match_clause,
)
from pagequarry.llm.batches import (
    MEGABYTE,
    flat_map_pieces,
    first_occurrence_indices,
    run_starts,
    slice_by_text_bytes,
)
from pagequarry.llm.documents import bounded_sample, map_batches, map_texts
from pagequarry.operators.balance import repartition_for_compute
from pagequarry.sources.scratch import materialize, sparing_disk

MAX_TRAINING_ROWS = 100_000
# A lexicon term is either a full token or a stem: a prefix of this length plus "*", which matches any longer token.
STEM_LENGTH = 5
# Minimum probability that a term makes an otherwise clean text toxic, for each insult severity.
INSULT_SEVERITY_THRESHOLDS = (
    (0.9, TokenClass.GRAVE_INSULT),
    (0.7, TokenClass.INSULT),
    (0.4, TokenClass.MILD_INSULT),
)
# Weights are fitted in steps of 1/32 within these bounds. Regardless of the labels, a single negated, reported or
# referential word never makes a text toxic, and a single threat or direct attack always does.
WEIGHT_BOUNDS = {
    **dict.fromkeys(
        (AbuseCategory.DENIED, AbuseCategory.REPORTED, AbuseCategory.REFERRING),
        (0, 10 / 32),
    ),
    **dict.fromkeys((AbuseCategory.DISPARAGING, AbuseCategory.INSULTING), (0, 1)),
    AbuseCategory.ATTACKING: (0.5, 2),
    AbuseCategory.THREATENING: (1, 4),
}

_TOKEN = re.compile(r"""[^\W_]+(?:'[^\W_]+)*|[.!?;…\n,:"“”„«»]""")
_CLAUSE_TYPE = pa.struct(
    {
        "start": "int32",
        "end": "int32",
        "verdict": "string",
        "heat": "int32",
        "weight": "double",
    }
)
_RATING_TYPE = pa.struct(
    {"score": "double", "weight": "double", "clauses": pa.list_(_CLAUSE_TYPE)}
)
_RATING_SCHEMA = (
    "struct<score: double, weight: double, "
    "clauses: array<struct<start: int, end: int, verdict: string, heat: int, weight: double>>>"
)


class _TokenBatch(NamedTuple):
    """The flattened, dictionary-encoded tokens of a batch of texts, with the token offset of each text."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray


@dataclass(frozen=True)
class ToxicityModel:
    """The lexicon used by the abuse grammar, and the weight of each clause category."""

    lexicon: Mapping[str, TokenClass] = field(default_factory=LEXICON.copy)
    weights: tuple[float, ...] = CATEGORY_WEIGHTS

    def rating(self) -> Column:
        """Rate each full `text`, returning a struct of its weighted `clauses`, their total `weight` and a `score`.

        A total weight of 1 scores 0.5. Null and empty texts have no clauses and score 0. The score depends only on
        the text, so identical texts get identical scores.
        """
        return map_texts(self.rate, _RATING_SCHEMA)

    def rate(self, texts: pa.Array) -> pa.Array:
        """Compute the ratings for an in-memory Arrow array of texts."""
        vocabulary, codes, offsets = _tokenize(texts)
        terms = pa.array(self.lexicon.keys(), pa.string())
        term_indices = pc.coalesce(
            pc.index_in(vocabulary, terms), pc.index_in(_stem_tokens(vocabulary), terms)
        )
        symbols = (
            pa.array(map(int, self.lexicon.values()), pa.uint8())
            .take(term_indices)
            .fill_null(0)
            .to_numpy()[codes]
        )
        grammar = composed_grammar(self.weights)
        clauses = [[] for _ in range(len(texts))]
        for text_id, start, end in _find_offensive_clauses(symbols, offsets).tolist():
            clause_match, weight = match_clause(grammar, symbols[start:end].tobytes())
            if weight:
                span = start - int(offsets[text_id]), end - int(offsets[text_id])
                clauses[text_id].append(
                    (*span, clause_match.kind.name.lower(), clause_match.heat, weight)
                )
        totals = [
            sum(clause[-1] for clause in text_clauses) for text_clauses in clauses
        ]
        return pa.array(
            [
                (total / (total + 1), total, text_clauses)
                for total, text_clauses in zip(totals, clauses)
            ],
            _RATING_TYPE,
        )


def train_toxicity_model(
    documents: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS
) -> ToxicityModel:
    """Train a model on a sample of at most `max_rows` labelled documents. `labels` has doc_id and toxic (0 or 1).

    Labels with null values or no matching document are ignored, and conflicting labels resolve to toxic.
    Returns the built-in model unless the sample contains both toxic and clean texts.
    """
    doc_labels = labels.select("doc_id", "toxic").dropna().groupBy("doc_id")
    doc_labels = doc_labels.agg(bool_or(col("toxic").cast("boolean")).alias("is_toxic"))
    with sparing_disk(documents.sparkSession):
        sample = materialize(
            bounded_sample(doc_labels, max_rows, "doc_id"), "training-labels"
        )
        training_df = (
            documents.select("doc_id", "text")
            .join(broadcast(sample), "doc_id")
            .drop("doc_id")
        )
        class_counts = dict(training_df.groupBy("is_toxic").count().collect())
        if len(class_counts) < 2:
            return ToxicityModel()
        training_df = repartition_for_compute(training_df)
        cue_words = {
            word: symbol
            for word, symbol in LEXICON.items()
            if symbol > TokenClass.GRAVE_INSULT
        }
        model = ToxicityModel(
            LEXICON
            | _learn_insult_terms(
                training_df, class_counts[True] / sum(class_counts.values())
            )
            | cue_words
        )
        return replace(model, weights=_fit_weights(training_df, model))


def drop_toxic(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Keep the rows whose text scores below 0.5, preserving all columns. Null and empty texts are kept."""
    return documents.filter(model.rating().score < 0.5)


def _tokenize(texts: pa.Array) -> _TokenBatch:
    def tokenize_pieces(pieces: pa.Array) -> pa.ListArray:
        normalized = pc.replace_substring(pieces, "’", "'").to_pylist()
        tokens = pa.array(map(_TOKEN.findall, normalized), pa.list_(pa.string()))
        return pa.ListArray.from_arrays(
            tokens.offsets, tokens.values.dictionary_encode()
        )

    tokens = flat_map_pieces(
        pc.split_pattern(pc.replace_substring(pc.utf8_lower(texts), "\n", " \n "), " "),
        tokenize_pieces,
    )
    return _TokenBatch(
        tokens.values.dictionary,
        tokens.values.indices.to_numpy(),
        tokens.offsets.to_numpy(),
    )


def _find_offensive_clauses(symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return (text index, start, end) for each clause with an offensive token. Only these can match the grammar."""
    positions = np.flatnonzero(np.isin(symbols, OFFENSIVE))
    stops = np.concatenate(
        [[-1], np.flatnonzero(symbols == TokenClass.STOP), [len(symbols)]]
    )
    text_ids = np.searchsorted(offsets, positions, "right") - 1
    next_stop = np.searchsorted(stops, positions)
    starts = np.maximum(stops[next_stop - 1] + 1, offsets[text_ids])
    ends = np.minimum(stops[next_stop], offsets[text_ids + 1])
    return np.column_stack([text_ids, starts, ends])[run_starts(starts)]


def _stem_tokens(tokens: pa.Array) -> pa.Array:
    stems = pc.binary_join_element_wise(
        pc.utf8_slice_codeunits(tokens, 0, STEM_LENGTH), "*", ""
    )
    return pc.if_else(pc.greater(pc.utf8_length(tokens), STEM_LENGTH), stems, None)


def _learn_insult_terms(
    training_df: DataFrame, base_rate: float
) -> dict[str, TokenClass]:
    """Return the terms significantly associated with toxic texts, corrected for multiple comparisons."""
    partial_stats = map_batches(
        training_df,
        _compute_term_stats,
        "term string, n_toxic long, n_clean long, settings long",
    )
    term_stats = partial_stats.groupBy("term").agg(
        F.sum("n_toxic").alias("n_toxic"),
        F.sum("n_clean").alias("n_clean"),
        bit_count(bit_or("settings")).alias("n_settings"),
    )
    # Count each context only once, so that duplicates of a toxic text do not turn all its rare words into insults.
    n_toxic = when(col("n_settings") < 32, col("n_settings")).otherwise(col("n_toxic"))
    term_stats = materialize(
        term_stats.select("term", n_toxic.alias("n_toxic"), "n_clean").filter(
            "n_toxic > 0"
        ),
        "terms",
    )

    n_toxic = col("n_toxic")
    n_clean = col("n_clean")
    toxic_rate = (n_toxic + base_rate) / (n_toxic + n_clean + 1)
    log_likelihood_ratio = n_toxic * log(toxic_rate / base_rate) + n_clean * log(
        (1 - toxic_rate) / (1 - base_rate)
    )
    effect_size = (toxic_rate - base_rate) / (1 - base_rate)
    severity = coalesce(
        *(
            when(effect_size >= threshold, int(symbol))
            for threshold, symbol in INSULT_SEVERITY_THRESHOLDS
        )
    )
    insults = term_stats.filter(
        (log_likelihood_ratio > math.log(1 + term_stats.count())) & severity.isNotNull()
    )
    return {
        term: TokenClass(symbol)
        for term, symbol in sorted(insults.select("term", severity).collect())
    }


def _compute_term_stats(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Yield each term's toxic and clean document counts, and a 64-bit mask (`settings`) of its toxic contexts.

    The context of a token is its pair of adjacent tokens. The context of a stem is the full token it came from.
    """
    for chunk in slice_by_text_bytes(batch["text"], 4 * MEGABYTE):
        vocabulary, codes, offsets = _tokenize(batch["text"][chunk].fill_null(""))
        text_ids = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
        is_toxic = batch["is_toxic"][chunk].to_numpy(zero_copy_only=False)[text_ids]
        hashes = np.fromiter(
            map(xxh3_64_intdigest, vocabulary.cast(pa.binary()).to_pylist()), np.uint64
        )[codes]
        neighbour_hashes = sum(
            np.roll(hashes, shift) * (np.roll(text_ids, shift) == text_ids)
            for shift in (1, -1)
        )
        for terms, contexts in (
            (vocabulary, neighbour_hashes),
            (_stem_tokens(vocabulary), hashes),
        ):
            terms = terms.dictionary_encode(null_encoding="encode")
            term_ids, n_terms = terms.indices.to_numpy()[codes], len(terms.dictionary)
            is_first = first_occurrence_indices(
                text_ids * n_terms + term_ids
            ) == np.arange(len(codes))
            toxic_mask, clean_mask = is_first & is_toxic, is_first & ~is_toxic
            context_bits = np.zeros(n_terms, np.uint64)
            np.bitwise_or.at(
                context_bits,
                term_ids[toxic_mask],
                np.uint64(1) << (contexts[toxic_mask] >> 58),
            )
            n_toxic, n_clean = (
                np.bincount(term_ids[mask], minlength=n_terms)
                for mask in (toxic_mask, clean_mask)
            )
            counts = {"term": terms.dictionary, "n_toxic": n_toxic, "n_clean": n_clean}
            yield pa.record_batch(
                counts | {"settings": context_bits.view(np.int64)}
            ).drop_null()


def _fit_weights(training_df: DataFrame, model: ToxicityModel) -> tuple[float, ...]:
    """Fit category weights by coordinate descent on the misclassification count, preferring the smallest change."""

    def sum_severity(category: AbuseCategory) -> Column:
        category_clauses = F.filter(
            "clauses", lambda clause: clause.verdict == category.name.lower()
        )
        return aggregate(
            category_clauses, lit(0), lambda acc, clause: acc + clause.heat
        )

    clauses_df = training_df.select(
        "is_toxic",
        replace(model, weights=(1.0,) * len(AbuseCategory))
        .rating()
        .clauses.alias("clauses"),
    )
    feature_counts = np.array(
        clauses_df.groupBy(*map(sum_severity, AbuseCategory), "is_toxic")
        .count()
        .collect()
    )
    features = feature_counts[:, :-2]
    is_toxic = feature_counts[:, -2]
    n_texts = feature_counts[:, -1]
    weights = np.array(model.weights)

    def compute_loss(category: AbuseCategory, weight: float) -> tuple[int, float]:
        delta = weight - weights[category]
        return n_texts[
            (features @ weights + features[:, category] * delta >= 1) != is_toxic
        ].sum(), abs(delta)

    candidates = [
        (category, n / 32)
        for category, (low, high) in WEIGHT_BOUNDS.items()
        for n in np.arange(32 * low, 32 * high + 1)
    ]
    while True:
        category, weight = min(
            candidates, key=lambda candidate: compute_loss(*candidate)
        )
        if weights[category] == weight:
            return tuple(weights.tolist())
        weights[category] = weight

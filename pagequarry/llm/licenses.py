"""License notice detection by diagonal voting, as in the first steps of FASTA (Pearson and Lipman, 1988).

1. The hashed word n-grams of each document are joined to their positions in the templates.
2. Each hit votes for its diagonal: the word offset in the document at which the template would have to start.
3. An inserted or deleted word shifts the rest of a notice to a nearby diagonal, so nearby diagonals pool their votes.
4. Each span with enough votes is verified by aligning the words stored in its hits with the template.

The corpus is read once, and no text is shuffled.
"""

from collections.abc import Iterable, Iterator, Sequence
from difflib import SequenceMatcher
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    flatten,
    lit,
    monotonically_increasing_id,
    nvl,
    posexplode_outer,
    size,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh3_64_intdigest

from pagequarry.arrays import list_lengths, list_parent_indices
from pagequarry.errors import InputError
from pagequarry.llm.batches import (
    MEGABYTE,
    first_occurrence_indices,
    lengths_to_offsets,
    concat_ranges,
)
from pagequarry.llm.documents import map_texts
from pagequarry.llm.hashing import PrefixHashes
from pagequarry.llm.words import split_words
from pagequarry.operators.balance import lookup, repartition_for_compute
from pagequarry.sources.scratch import materialize, sparing_disk

NGRAM_WORDS = 3
# Maximum distance, in words, between diagonals that pool their votes.
MAX_DIAGONAL_DRIFT = 8
# Fraction of a template's n-grams that must vote for a span before it is verified, and similarity required to match.
MIN_VOTE_SHARE = 0.25
MIN_SIMILARITY = 0.8


class LicenseTemplate(NamedTuple):
    """A license label and a notice text that identifies the license."""

    label: str
    text: str


# The shortest phrases that name a license.
LICENSE_NAME_TEMPLATES = (
    LicenseTemplate("mit", "under the MIT License"),
    LicenseTemplate("apache-2", "Apache License, Version 2"),
    LicenseTemplate("cc-by-nc", "CC BY-NC"),
)
# GNU and Creative Commons variants differ by only a word or two. List them all so none is mistaken for a similar one.
_GNU_LICENSES = {
    "agpl-3": ("Affero General", "3"),
    "gpl-2": ("General", "2"),
    "gpl-3": ("General", "3"),
    "lgpl-2": ("Library General", "2"),
    "lgpl-2.1": ("Lesser General", "2.1"),
    "lgpl-3": ("Lesser General", "3"),
}
_GNU_WORDINGS = (
    "GNU {name} Public License, version {version}",
    "GNU {name} Public License as published by the Free Software Foundation; either version {version} of the License",
)
_CREATIVE_COMMONS_LICENSES = {
    "cc-by": "Attribution",
    "cc-by-nc": "Attribution-NonCommercial",
    "cc-by-nc-nd": "Attribution-NonCommercial-NoDerivatives",
    "cc-by-nc-sa": "Attribution-NonCommercial-ShareAlike",
    "cc-by-nd": "Attribution-NoDerivatives",
    "cc-by-sa": "Attribution-ShareAlike",
}
# Default templates: the license names, plus the standard text of common license notices.
TEMPLATES = (
    *LICENSE_NAME_TEMPLATES,
    *(
        LicenseTemplate(label, wording.format(name=name, version=version))
        for label, (name, version) in _GNU_LICENSES.items()
        for wording in _GNU_WORDINGS
    ),
    *(
        LicenseTemplate(label, f"Creative Commons {terms} 4.0 International")
        for label, terms in _CREATIVE_COMMONS_LICENSES.items()
    ),
    *(
        LicenseTemplate(label, label.upper())
        for label in ("cc-by-nc-nd", "cc-by-nc-sa", "cc-by-nd", "cc-by-sa")
    ),
    LicenseTemplate("all-rights-reserved", "All rights reserved"),
    LicenseTemplate(
        "apache-2",
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ),
    LicenseTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
    ),
    LicenseTemplate("cc0", "CC0 1.0 Universal"),
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction',
    ),
    LicenseTemplate(
        "mpl-2",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
)

# Rows with the same composite key are scanned as one. The hash alone would collide across billions of documents.
_TEXT_KEY = ("doc_id", "text_hash")
_MATCH_FIELDS = {
    "label": "string",
    "template": "int32",
    "start": "int32",
    "end": "int32",
    "similarity": "double",
}
_MATCHES_SCHEMA = "array<struct<label: string, template: int, start: int, end: int, similarity: double>>"


class _Match(NamedTuple):
    label: str
    template: int
    start: int
    end: int
    similarity: float


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_similarity: float = MIN_SIMILARITY,
    ngram_words: int = NGRAM_WORDS,
) -> DataFrame:
    """Return `doc_id`, `n_words` and `licenses` (the template matches in the full text) for each input row.

    Each match has a label, a template index, zero-based start and end word offsets, and a similarity: the number of
    words that match in order as part of whole n-grams, divided by the length of the span or template, whichever is
    longer. Punctuation and ASCII case are ignored. Every exact occurrence matches. A fuzzy match must contain all
    numbers in its template, since they identify the license version, and is dropped if it overlaps a match with a
    higher similarity. Ties are kept.

    Each row is matched on its own text, even if its doc_id is null or duplicated. Null and empty texts have no words
    and no matches. Other columns are ignored, and empty input produces an empty result.
    """
    template_words = split_words(
        pa.array([template.text for template in templates], pa.string())
    )
    if not (
        templates
        and 0 < ngram_words <= list_lengths(template_words).min()
        and 0 < min_similarity <= 1
    ):
        raise InputError(
            "there must be templates, none shorter than a gram, and a similarity between 0 and 1"
        )

    def tokenize(texts: pa.Array) -> pa.Array:
        words = split_words(texts)
        return pa.StructArray.from_arrays(
            [words, _hash_ngrams(words, ngram_words)], ["words", "grams"]
        )

    spark = documents.sparkSession
    word_offset = col("word")
    texts = repartition_for_compute(documents.select("doc_id", "text")).withColumn(
        "text_hash", xxhash64("text")
    )
    texts = texts.withColumn(
        "cut",
        map_texts(tokenize, "words array<binary>, grams array<long>", 2 * MEGABYTE),
    )
    ngrams = texts.select("*", posexplode_outer("cut.grams").alias("word", "gram"))
    # The templates are safe to broadcast: they are passed as an argument and do not grow with the corpus.
    joined = ngrams.join(
        broadcast(_build_template_ngrams(spark, template_words, ngram_words)),
        "gram",
        "left",
    )
    # Keep exactly one header row per document, at its first n-gram, even if several templates contain that n-gram.
    is_hit = col("template").isNotNull()
    is_header = (nvl(word_offset, lit(0)) == 0) & nvl("is_first_use", lit(True))
    n_words = when(is_header, size("cut.words").cast("long")).alias("n_words")
    words = when(is_hit, F.slice("cut.words", word_offset + 1, ngram_words)).alias(
        "words"
    )
    filtered = joined.filter(is_hit | is_header)
    # Duplicate rows differ only by this row ID, which lets the final join salt heavily duplicated keys.
    row_id = monotonically_increasing_id().alias("serial")
    filtered = filtered.select(
        *_TEXT_KEY, row_id, n_words, "template", "n_grams", "place", word_offset, words
    )
    with sparing_disk(spark):
        filtered = materialize(filtered, "license-hits", lasting=True)
        licenses = _verify_spans(
            [template.label for template in templates],
            template_words.to_pylist(),
            min_similarity,
        )
        matches = materialize(
            _select_candidate_spans(filtered.filter(is_hit)).select(
                *_TEXT_KEY, licenses
            ),
            "licenses",
            lasting=True,
        )
    scanned = lookup(
        filtered.dropna(subset="n_words").select(*_TEXT_KEY, "serial", "n_words"),
        matches,
        _TEXT_KEY,
        match_nulls=True,
    )
    return scanned.select(
        "doc_id", "n_words", coalesce("licenses", array()).alias("licenses")
    )


def _hash_ngrams(words: pa.ListArray, ngram_words: int) -> pa.ListArray:
    encoded = words.flatten().dictionary_encode()
    n_words = list_lengths(words)
    word_hashes = np.fromiter(
        map(xxh3_64_intdigest, encoded.dictionary.to_numpy(zero_copy_only=False)),
        np.uint64,
    )
    n_grams = np.maximum(n_words - ngram_words + 1, 0)
    rolling_hashes = PrefixHashes(word_hashes[encoded.indices.to_numpy()]).rolling(
        ngram_words
    )
    ngram_hashes = rolling_hashes[
        concat_ranges(n_grams, lengths_to_offsets(n_words)[:-1])
    ]
    return pa.ListArray.from_arrays(
        lengths_to_offsets(n_grams).astype(np.int32), ngram_hashes.view(np.int64)
    )


def _build_template_ngrams(
    spark: SparkSession, template_words: pa.ListArray, ngram_words: int
) -> DataFrame:
    ngrams = _hash_ngrams(template_words, ngram_words)
    template_ids = list_parent_indices(ngrams)
    n_grams = list_lengths(ngrams)
    columns = {
        "gram": ngrams.flatten(),
        "template": template_ids,
        "place": concat_ranges(n_grams),
        "n_grams": n_grams[template_ids],
    }
    is_first_use = first_occurrence_indices(ngrams.flatten()) == np.arange(
        len(template_ids)
    )
    return spark.createDataFrame(pa.table(columns | {"is_first_use": is_first_use}))


def _select_candidate_spans(hits: DataFrame) -> DataFrame:
    """Return each text's candidate spans: the hits of complete diagonals, and the pooled hits around local maxima."""
    diagonal = col("diagonal")
    votes = size("hits")
    n_grams = col("n_grams")
    grouped = hits.groupBy(
        *_TEXT_KEY,
        "template",
        "n_grams",
        (col("word") - col("place")).alias("diagonal"),
    )
    # Deduplicate hits so that duplicate rows do not vote twice.
    diagonals = grouped.agg(collect_set(struct("word", "words")).alias("hits"))
    is_complete = votes == n_grams
    window = (
        Window.partitionBy(*_TEXT_KEY, "template", is_complete)
        .orderBy(diagonal)
        .rangeBetween(-MAX_DIAGONAL_DRIFT, MAX_DIAGONAL_DRIFT)
    )
    rank_key = struct(votes, -diagonal)
    pooled_hits = flatten(collect_list("hits").over(window))
    is_candidate = (rank_key == F.max(rank_key).over(window)) & (
        size(pooled_hits) >= MIN_VOTE_SHARE * n_grams
    )
    span_hits = when(is_complete, col("hits")).when(is_candidate, pooled_hits)
    spans = diagonals.select(*_TEXT_KEY, "template", span_hits.alias("hits")).dropna(
        subset="hits"
    )
    return spans.groupBy(*_TEXT_KEY).agg(
        collect_list(struct("template", "hits")).alias("spans")
    )


def _verify_spans(
    labels: list[str], template_words: list[list[bytes]], min_similarity: float
) -> Column:
    def find_matches(spans: list[dict]) -> Iterator[_Match]:
        for template_id, hits in (span.values() for span in spans):
            words_by_offset = {
                offset: word
                for hit in hits
                for offset, word in enumerate(hit["words"], hit["word"])
            }
            start = min(words_by_offset)
            end = max(words_by_offset) + 1
            match_start, match_end, similarity = _align(
                list(map(words_by_offset.get, range(start, end))),
                template_words[template_id],
            )
            if similarity >= min_similarity:
                yield _Match(
                    labels[template_id],
                    template_id,
                    start + match_start,
                    start + match_end,
                    similarity,
                )

    @arrow_udf(_MATCHES_SCHEMA)
    def verify(spans_per_text: pa.Array) -> pa.Array:
        matches = [
            list(_suppress_overlapping_matches(set(find_matches(spans.as_py()))))
            for spans in spans_per_text
        ]
        return pa.array(matches, pa.list_(pa.struct(_MATCH_FIELDS)))

    return verify("spans").alias("licenses")


def _align(
    span: list[bytes | None], template_words: list[bytes]
) -> tuple[int, int, float]:
    """Align a span with a template and return the start, end and similarity of the span's matching region."""
    if span == template_words:
        return 0, len(span), 1.0
    *blocks, _ = SequenceMatcher(
        None, span, template_words, autojunk=False
    ).get_matching_blocks()
    matched_words = [
        word
        for block in blocks
        for word in template_words[block.b : block.b + block.size]
    ]
    if not matched_words or sum(map(bytes.isdigit, matched_words)) < sum(
        map(bytes.isdigit, template_words)
    ):
        return 0, 0, 0.0
    start = blocks[0].a
    end = blocks[-1].a + blocks[-1].size
    return start, end, len(matched_words) / max(len(template_words), end - start)


def _suppress_overlapping_matches(matches: Iterable[_Match]) -> Iterator[_Match]:
    """Drop matches that overlap one with a higher similarity, and return the rest in text order."""
    ordered, suppressed, overlapping = (
        sorted(matches, key=lambda match: (match.start, match.template, match.end)),
        set(),
        [],
    )
    for match in ordered:
        overlapping = [
            earlier for earlier in overlapping if earlier.end > match.start
        ] + [match]
        max_similarity = max(candidate.similarity for candidate in overlapping)
        suppressed.update(
            candidate
            for candidate in overlapping
            if candidate.similarity < max_similarity
        )
    return (match for match in ordered if match not in suppressed)

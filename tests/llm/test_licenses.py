"""Tests for license detection. All documents and corrupted license notices are synthetic."""

import random

import pytest

from pagequarry.errors import InputError
from pagequarry.llm import queries, queries_sql
from pagequarry.llm.licenses import TEMPLATES, LicenseTemplate, scan_licenses
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_rows,
    with_colliding_columns,
)
from tests.llm.test_lexical_search import words_of
from tests.support.checks import (
    assert_matches_sql,
    assert_same_rows,
    collect_rows,
    settings,
    stored,
    get_partition_sizes,
)


def brute_force_occurrences(text):
    words = words_of(text)
    patterns = [words_of(template.text) for template in TEMPLATES]
    candidates = (
        (start, index, pattern)
        for start in range(len(words))
        for index, pattern in enumerate(patterns)
    )
    return tuple(
        (start, index)
        for start, index, pattern in candidates
        if words[start : start + len(pattern)] == pattern
    )


def collect_license_matches(spark, texts, *args):
    scanned_df = (
        scan_licenses(make_documents_df(spark, enumerate(texts)), *args)
        .orderBy("doc_id")
        .select("licenses")
    )
    return [
        [(m["label"], m["start"], m["end"], round(m["similarity"], 2)) for m in matches]
        for (matches,) in collect_rows(scanned_df)
    ]


def test_sample_matches_sql_and_labels_include_exact_matches(spark, sample):
    mentions_df = queries.license_mentions(spark, sample)
    assert_matches_sql(
        mentions_df.drop("labels", "score"), sample, queries_sql.LICENSE_MENTIONS_SQL
    )
    texts = {doc_id: text for doc_id, text, *_ in stored(sample, "documents")}
    for doc_id, labels, score in collect_rows(
        mentions_df.select("doc_id", "labels", "score")
    ):
        exact_labels = {
            TEMPLATES[index].label
            for _, index in brute_force_occurrences(texts[doc_id])
        }
        assert (
            exact_labels <= set(labels.split(","))
            and (score == 1) == bool(exact_labels)
            and (score == 0) == (not labels)
        )


def test_finds_all_exact_matches_in_edge_case_rows(spark, broadcasting):
    rng = random.Random(0)
    fragments = [
        "CC BY-NC",
        "cc by",
        "nc",
        "under the",
        "MIT_License",
        "under the MIT",
        "é",
        *(t.text for t in TEMPLATES),
    ]
    rows = [
        (n % 90, " ".join(rng.choices(fragments, k=rng.randrange(12))))
        for n in range(100)
    ]
    rows += [
        *make_edge_case_rows(),
        *rows[:9],
        (None, "cc by nc " * 3000),
        (500, "filler " * 100_000 + "Under the MIT license"),
    ]
    documents_df = with_colliding_columns(make_documents_df(spark, rows))
    scanned_df = scan_licenses(
        documents_df.withColumns(
            dict.fromkeys(["identity", "word", "n_words"], documents_df["key"])
        )
    )
    actual = [
        (
            doc_id,
            n_words,
            tuple(
                (match["start"], match["template"])
                for match in matches
                if match["similarity"] == 1
            ),
        )
        for doc_id, n_words, matches in collect_rows(
            scanned_df.select("doc_id", "n_words", "licenses")
        )
    ]
    assert_same_rows(
        actual,
        [
            (doc_id, len(words_of(text)), brute_force_occurrences(text))
            for doc_id, text in rows
        ],
    )


def test_fuzzy_match_combines_votes_from_adjacent_diagonals(spark):
    words = [f"w{n}" for n in range(30)]
    padded = " extra ".join(
        " ".join(words[start : start + 6]) for start in range(0, 30, 6)
    )
    reordered = " ".join(words[15:] + words[:15])
    texts = [
        f"a b {padded} c",
        " ".join(words[:12] + words[14:]),
        reordered,
        " ".join(words[:20]),
    ]
    actual = collect_license_matches(
        spark, texts, [LicenseTemplate("own", " ".join(words))]
    )
    assert actual == [[("own", 2, 36, 0.88)], [("own", 0, 28, 0.93)], [], []]


def test_notice_does_not_also_match_similar_licenses(spark):
    texts = [
        "GNU General Public License, version 3.",
        "the GNU Lesser General Public License version 3",
        "MIT is here",
    ]
    assert collect_license_matches(spark, texts) == [
        [("gpl-3", 0, 6, 1)],
        [("lgpl-3", 1, 8, 1)],
        [],
    ]


def test_distinguishes_license_versions_and_restrictions(spark):
    cases = {
        "GNU General Public License, version 1": [],
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 1.1": [],
        "GNU Lesser General Public License, version 2.1": ["lgpl-2.1"],
        "GNU Affero General Public License as published by the Free Software Foundation, either version 3": [
            "agpl-3"
        ],
        "Creative Commons Attribution-NoDerivatives 4.0 International": ["cc-by-nd"],
        "Creative Commons Attribution-NonCommercial-ShareAlike 4.0": ["cc-by-nc-sa"],
        "CC BY-NC-ND": ["cc-by-nc", "cc-by-nc-nd"],
    }
    assert [
        [label for label, *_ in matches]
        for matches in collect_license_matches(spark, cases)
    ] == list(cases.values())


def test_heavily_duplicated_row_does_not_skew_partitions(spark):
    rows = [
        (n, f"text {n}") if n % 3 else (None, "under the MIT License")
        for n in range(24_000)
    ]
    unoptimized_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with settings(spark, unoptimized_conf | {"spark.sql.shuffle.partitions": "16"}):
        scanned_df = scan_licenses(make_documents_df(spark, rows))
        assert max(get_partition_sizes(scanned_df)) < 3 * len(rows) / 16
        assert scanned_df.filter("size(licenses) = 1").count() == 8000


def test_handles_empty_input_and_rejects_short_template(spark):
    assert collect_license_matches(spark, []) == []
    with pytest.raises(InputError):
        collect_license_matches(spark, [], [LicenseTemplate("short", "two words")])

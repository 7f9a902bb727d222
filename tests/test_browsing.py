"""Test that lookups, id searches and drill-downs match a full scan while reading only part of the page store."""

import re

import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, count, format_string, lit, md5, when

from pagequarry.operators import review
from pagequarry.operators.balance import lookup_bucketed
from pagequarry.operators.highlights import find_best_passage
from pagequarry.operators.id_index import (
    IdIndex,
    find_candidate_ids,
    select_required_trigrams,
)
from pagequarry.operators.reports import filter_referenced_rows
from pagequarry.plans import browsing
from pagequarry.queries import reports, reports_sql
from pagequarry.sources.datasets import write_with_metrics
from pagequarry.sources.tables import read_page_texts
from tests.support import awkward
from tests.support.checks import (
    assert_matches_sql,
    collect_rows,
    count_scanned_rows,
    settings,
    has_shuffle,
    get_partition_sizes,
)

EDGE_CASE_IDS = [
    "",
    "ab",
    "\N{KELVIN SIGN}ELVIN",
    "\N{LATIN SMALL LETTER LONG S}can-İD",
    "ÉTUDE-7",
    "a.b+c(1)",
    "x\ny-zzz",
]
IDS = [
    f"{kind}-{n}-p{n % 7}" for kind in ("manual", "Report") for n in range(20_000)
] + EDGE_CASE_IDS


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("it's a store")
    texts = awkward.write_table(
        folder, "page_texts", [(doc_id, f"text of {doc_id}") for doc_id in IDS]
    )
    for buckets in (3, 16):
        assert (
            browsing.store_pages(spark, texts, str(folder / "store"), buckets)[
                "buckets"
            ]
            == buckets
        )
    return str(folder / "store")


def test_bucketed_join_does_not_shuffle_texts(spark, sample, no_broadcast):
    enriched_df = reports.bucketed_hit_texts(spark, sample)
    assert has_shuffle(
        reports.enriched_hits(spark, sample), "text_ocr"
    ) and not has_shuffle(enriched_df, "text_ocr")
    assert_matches_sql(enriched_df, sample, reports_sql.ENRICHED_HITS)


def test_hot_key_does_not_skew_bucketed_lookup(spark, store, no_broadcast):
    texts_df = read_page_texts(spark.newSession(), f"{store}/texts")
    row_id = col("id")
    assert texts_df.count() == len(IDS)
    page = when(row_id % 3 == 0, 0).otherwise(row_id)
    hits_df = spark.range(0, 30_000, 1, 16).select(
        format_string("manual-%d-p%d", page, page % 7).alias("doc_id")
    )
    texts_df = read_page_texts(spark, f"{store}/texts")
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = lookup_bucketed(hits_df, texts_df, "doc_id")
        assert max(get_partition_sizes(joined_df)) < 3000 and not has_shuffle(
            filter_referenced_rows(texts_df, hits_df, "doc_id"), "text_ocr"
        )
        assert sorted(collect_rows(joined_df), key=str) == sorted(
            collect_rows(hits_df.join(texts_df, "doc_id", "left")), key=str
        )


def test_store_lookup_scans_one_bucket_per_id(spark, store):
    result_df = browsing.show_pages(spark, f"{store}/texts", ["manual-7-p0", "absent"])
    assert sorted(collect_rows(result_df)) == [
        ("absent", None, "missing"),
        ("manual-7-p0", "text of manual-7-p0", "ok"),
    ]
    assert count_scanned_rows(result_df) < len(IDS) / 10


@pytest.mark.parametrize(
    "looked_up_by, row_groups", [(None, range(30, 41)), ("doc_id", range(1, 4))]
)
def test_bloom_filters_skip_row_groups_for_unsorted_ids(
    spark, tmp_path, looked_up_by, row_groups
):
    texts_df = spark.range(40_000, numPartitions=40).select(
        md5(col("id").cast("string")).alias("doc_id")
    )
    write_with_metrics(
        texts_df.withColumn("text_ocr", lit("text")),
        tmp_path,
        None,
        looked_up_by,
        pages=count("*"),
    )
    result_df = browsing.show_pages(
        spark, str(tmp_path), ["8f14e45fceea167a5a36dedd4bea2543"]
    )
    assert (
        collect_rows(result_df.select("status")) == [("ok",)]
        and count_scanned_rows(result_df) // 1000 in row_groups
    )


@pytest.mark.parametrize(
    "pattern, is_narrowed",
    [
        *(
            (pattern, True)
            for pattern in (
                " REPORT-1234. ",
                "(-777|9876)-p[0-3]$",
                "kelvin|scan-id|étude",
                r"b\+c\(",
            )
        ),
        *(
            (pattern, False)
            for pattern in (
                "",
                "manual",
                "(?x)1 2 3 4 5",
                "[y[z]zzz]",
                "zzz|^ab",
                "(qqq)?-p",
            )
        ),
    ],
)
def test_indexed_search_matches_full_scan_and_prunes_postings(
    spark, store, pattern, is_narrowed
):
    full_scan_df = review.search_doc_ids(
        read_page_texts(spark, f"{store}/texts"), pattern, 50
    )
    assert (
        sorted(collect_rows(browsing.find_page_ids(spark, store, pattern, 50)))
        == sorted(collect_rows(full_scan_df))
        != []
    )
    index = IdIndex(
        *(spark.read.parquet(f"{store}/id_{part}") for part in ("postings", "trigrams"))
    )
    candidates_df = find_candidate_ids(index, pattern)
    assert (candidates_df is not None) == is_narrowed
    assert not is_narrowed or (
        candidates_df.count() < 500
        and count_scanned_rows(candidates_df) < index.postings.count() / 5
    )


@given(
    st.lists(st.sampled_from("a b AB aba bab . | ( ) (?: ? * {0,2} [ab] ^".split())),
    st.lists(st.text("aAb", max_size=9), min_size=20),
)
@hypothesis_settings(deadline=None, max_examples=500)
def test_every_match_contains_a_required_trigram(parts, texts):
    try:
        regex = re.compile("".join(parts), re.IGNORECASE)
    except re.error:
        return
    if (
        required := select_required_trigrams(
            "".join(parts), lambda trigram: trigram.count("a")
        )
    ) is not None:
        assert all(
            any(trigram in text.lower() for trigram in required)
            for text in filter(regex.search, texts)
        )


@pytest.mark.parametrize(
    "text, expected",
    [
        ("", ("", 1, 0, [])),
        ("nothing to mark", ("nothing to", 1, 0, [])),
        ("😀 a a a … B a", ("a a a … B ", 3, 2, [1, 3, 5, 9])),
        ("a        bb", ("a        b", 1, 1, [1])),
        ("- averyverylongword", ("averyveryl", 3, 0, [])),
        ("averyverylongword b", ("b", 19, 1, [1])),
    ],
)
def test_best_passage_excludes_truncated_matches(text, expected):
    assert (
        find_best_passage(text, {"a", "b", "bb", "averyverylongword"}, 10) == expected
    )

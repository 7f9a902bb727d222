"""Tests for publishing a run to the report viewer and for the viewer's queries over the CSV files."""

import csv
import re

import pytest

from pagequarry.errors import InputError, OutputError
from pagequarry.operators import balance
from pagequarry.plans import reports
from pagequarry.queries.reports import report_page_search, report_query_drilldown
from pagequarry.sources.reports import get_export_state
from tests.support import brute_force
from tests.support.checks import assert_same_rows, collect_rows, stored

FILES = {
    "queries": 'query_text,query_id\n"first, of two",b\nother,a\nsecond,b\n',
    "results": "query_id,doc_id,similarity,rank\nb,z-1,0.1,\nb,Leaf-2,n/a,7\na,z-1,0.9,1\nb,leaf-1,0.3,7\nb,,0.5,2\n",
    "ocr": 'doc_id,text_ocr\nLeaf-2,\n,no id\nleaf-1," two\nlines"\nLeaf-2,later\nz-1,Error_Load_Model\n',
    "metrics": "query_id,precision_at_10\nb,0.4\nb,0.9\n",
}


@pytest.fixture
def on_disk(tmp_path):
    for name, content in FILES.items():
        (tmp_path / f"web_data_{name}.csv").write_text(content)
    return str(tmp_path)


def load_complete_reports(folder):
    return [
        (name, tables)
        for name, tables in brute_force.reports(folder).items()
        if len(tables) == 4
    ]


def lookup_first_value(records, key, key_value, column):
    return next(
        (
            record.get(column)
            for record in records
            if key_value is not None and record.get(key) == key_value
        ),
        None,
    )


def get_run_input_paths(folder):
    return [
        f"{folder}/{table}.parquet"
        for table in ("run_hits", "page_texts", "search_queries", "judgments")
    ]


def test_page_search_matches_brute_force(spark, folder, monkeypatch):
    monkeypatch.setattr(balance, "SERIALS_PER_RUN", 3)
    expected = []
    for name, tables in load_complete_reports(folder):
        doc_ids = [
            record["doc_id"]
            for record in tables["ocr"]
            if re.search("[1-4]|d", record.get("doc_id", ""), re.I)
        ]
        for position, doc_id in enumerate(doc_ids, start=1):
            text = lookup_first_value(tables["ocr"], "doc_id", doc_id, "text_ocr")
            expected.append(
                (name, position, doc_id, len(doc_ids), text, brute_force.status(text))
            )
    assert_same_rows(
        collect_rows(report_page_search(spark, folder, " [1-4]|D ")), expected
    )


def test_drilldown_matches_brute_force(spark, folder):
    def parse_rank(hit):
        return (
            int(hit["rank"])
            if re.fullmatch(r" *[-+]?[0-9]{1,9} *", hit.get("rank", ""))
            else None
        )

    expected = []
    for name, tables in load_complete_reports(folder):
        query = [*tables["queries"], {}][0]
        query_id = query.get("query_id")
        precision = brute_force.number(
            lookup_first_value(
                tables["metrics"], "query_id", query_id, "precision_at_10"
            )
        )
        hits = [
            hit
            for hit in tables["results"]
            if query_id and hit.get("query_id") == query_id
        ]
        hits.sort(key=lambda hit: (parse_rank(hit) is None, parse_rank(hit) or 0))
        for position, hit in enumerate(hits[:10], start=1):
            text = lookup_first_value(
                tables["ocr"], "doc_id", hit.get("doc_id"), "text_ocr"
            )
            hit_fields = (
                hit.get("doc_id"),
                parse_rank(hit),
                brute_force.number(hit.get("similarity")),
                text,
            )
            expected.append(
                (
                    name,
                    position,
                    query_id,
                    query.get("query_text"),
                    precision,
                    *hit_fields,
                )
            )
    assert_same_rows(
        collect_rows(report_query_drilldown(spark, folder).drop("snippet")), expected
    )


def test_search_report_pages_preserves_file_order(spark, on_disk):
    assert sorted(
        collect_rows(reports.search_report_pages(spark, on_disk, " ").drop("folder"))
    ) == [
        (1, "Leaf-2", 4, None, "empty"),
        (2, "leaf-1", 4, " two\nlines", "ok"),
        (3, "Leaf-2", 4, None, "empty"),
        (4, "z-1", 4, "Error_Load_Model", "error"),
    ]


def test_show_report_hits_defaults_to_first_query(spark, on_disk):
    query = "b", "first, of two", 0.4
    assert collect_rows(
        reports.show_report_hits(spark, on_disk).drop("folder", "status")
    ) == [
        (1, *query, None, 2, 0.5, None, ""),
        (2, *query, "Leaf-2", 7, None, None, ""),
        (3, *query, "leaf-1", 7, 0.3, " two\nlines", "two lines"),
        (4, *query, "z-1", None, 0.1, "Error_Load_Model", "Error_Load_Model"),
    ]
    with pytest.raises(InputError, match="between 3 and 50"):
        reports.show_report_hits(spark, on_disk, k=51)


def test_summarize_report_rejects_incomplete_folder_and_lists_missing_files(
    spark, tmp_path
):
    (tmp_path / "web_data_ocr.csv").write_text(FILES["ocr"])
    with pytest.raises(
        InputError,
        match="web_data_queries.csv, web_data_results.csv, web_data_metrics.csv",
    ):
        reports.summarize_report(spark, str(tmp_path))


def test_publish_run_overwrites_previous_export_and_sorts_across_partitions(
    spark, sample, odd, tmp_path
):
    reports.publish_run(spark, *get_run_input_paths(odd), str(tmp_path / "new"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        counts = reports.publish_run(
            spark, *get_run_input_paths(sample), str(tmp_path / "new")
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    with open(tmp_path / "new" / "web_data_results.csv", newline="") as file:
        header, *records = csv.reader(file)
    assert header == ["query_id", "doc_id", "similarity", "rank"]
    assert [(hit[0], int(hit[3])) for hit in records] == sorted(
        (hit[0], hit[3]) for hit in stored(sample, "run_hits")
    )
    assert counts["results"] == len(records)


def test_rejected_export_leaves_state_unchanged(spark, odd, tmp_path):
    (tmp_path / "web_data_ocr.csv").mkdir()
    with pytest.raises(OutputError, match="cannot be replaced by a file"):
        reports.publish_run(spark, *get_run_input_paths(odd), str(tmp_path))
    assert get_export_state(spark, str(tmp_path)) is None

"""Brute-force checks for queries that have no SQL reference because they need image decoding or CSV parsing."""

import re
from collections import Counter

import numpy as np

from pagequarry.queries import layout, layout_sql, reports, streams, texts
from tests.support import brute_force
from tests.support.checks import assert_same_rows, collect_rows, run_sql, stored
from tests.support.pictures import decode_png


def page_texts(folder):
    return {doc_id: text for doc_id, text, _ in brute_force.readings(folder)}


def expected_hits_from_scans(folder):
    query_vectors = brute_force.text_vectors(
        folder, dict(stored(folder, "search_queries"))
    )
    return brute_force.nearest(
        query_vectors, brute_force.text_vectors(folder, page_texts(folder)), 10
    )


def expected_image_rows(folder):
    vectors = brute_force.image_vectors(folder)
    regions = run_sql(folder, layout_sql.ALL_REGIONS).to_pylist()
    keys = {
        (str(row["image_id"]), row["category_id"], row["image_path"])
        for row in regions
        if row["image_path"]
    }
    return [(*key, vectors[key[2]].tolist()) for key in keys if key[2] in vectors]


def load_complete_reports(folder):
    return {
        name: tables
        for name, tables in brute_force.reports(folder).items()
        if len(tables) == 4
    }


def precisions(tables):
    values = (
        brute_force.number(record.get("precision_at_10"))
        for record in tables.get("metrics", [])
    )
    return [value for value in values if value is not None]


def test_image_embeddings(spark, folder):
    assert_same_rows(
        collect_rows(layout.layout_image_embedding_job(spark, folder)),
        expected_image_rows(folder),
    )


def test_scan_sizes(spark, folder):
    expected = []
    for doc_id, image in dict(stored(folder, "scans")).items():
        grey = decode_png(image and image["bytes"])
        height, width = (None, None) if grey is None else grey.shape
        if grey is None or min(width, height) < 300:
            expected.append((doc_id, width, height, False, None, None))
        else:
            scale = min(1, 1000 / max(width, height))
            expected.append(
                (doc_id, width, height, True, int(width * scale), int(height * scale))
            )
    assert_same_rows(collect_rows(texts.scan_size_gate(spark, folder)), expected)


def test_ocr_texts(spark, folder):
    assert_same_rows(
        collect_rows(texts.page_ocr_job(spark, folder)),
        [row[:2] for row in brute_force.readings(folder)],
    )


def test_ocr_outcomes(spark, folder):
    counts = Counter(outcome for _, _, outcome in brute_force.readings(folder))
    expected = [
        (name, counts[name], counts.total())
        for name in ("no_image", "broken", "too_small", "no_text", "ok")
    ]
    assert_same_rows(collect_rows(texts.ocr_outcome_counts(spark, folder)), expected)


def test_ocr_retry(spark, folder):
    stored_texts = dict(stored(folder, "page_texts"))
    merged = {doc_id: (text, "kept") for doc_id, text in stored_texts.items()}
    for doc_id, text in page_texts(folder).items():
        if brute_force.status(stored_texts.get(doc_id)) != "ok":
            merged[doc_id] = text, "updated" if doc_id in stored_texts else "inserted"
    assert_same_rows(
        collect_rows(texts.ocr_retry_merge(spark, folder)),
        [(key, *row) for key, row in merged.items()],
    )


def test_stored_text_agreement(spark, folder):
    def tokenize(text):
        return {token.lower() for token in re.findall("[A-Za-z0-9]+", text)}

    stored_texts = dict(stored(folder, "page_texts"))
    expected = []
    for doc_id, text, _ in set(brute_force.readings(folder, max_chars=None)):
        if brute_force.status(stored_texts.get(doc_id)) == "ok" and (
            ocr_tokens := tokenize(text)
        ):
            shared_tokens = ocr_tokens & tokenize(stored_texts[doc_id])
            expected.append(
                (
                    doc_id,
                    len(ocr_tokens),
                    len(shared_tokens),
                    len(shared_tokens) / len(ocr_tokens),
                )
            )
    assert_same_rows(collect_rows(texts.stored_text_agreement(spark, folder)), expected)


def test_whole_page_embeddings(spark, folder):
    pages = {
        doc_id: list(brute_force.passages(text))
        for doc_id, text in stored(folder, "page_texts")
    }
    vectors = brute_force.text_vectors(
        folder,
        {passage: passage for passages in pages.values() for passage in passages},
    )
    expected = []
    for doc_id, passages in pages.items():
        if passages:
            weighted_sum = sum(
                len(passage) * vectors[passage].astype(float) for passage in passages
            )
            expected.append(
                (
                    doc_id,
                    len(passages),
                    (weighted_sum / (np.linalg.norm(weighted_sum) or 1)).tolist(),
                )
            )
    assert_same_rows(collect_rows(texts.whole_page_embedding(spark, folder)), expected)


def test_streamed_page_index(spark, folder):
    ocr_texts = page_texts(folder)
    expected = [
        (key, ocr_texts[key], vector.tolist())
        for key, vector in brute_force.text_vectors(folder, ocr_texts).items()
    ]
    assert_same_rows(
        collect_rows(streams.stream_page_indexing(spark, folder)), expected
    )


def test_row_counts_after_restart(spark, folder):
    hits = sorted(expected_hits_from_scans(folder))
    n_categories = run_sql(folder, layout_sql.CATEGORY_STATS).num_rows
    n_queries_with_hits = len({hit[0] for hit in hits})
    assert dict(collect_rows(reports.full_run_with_restart(spark, folder))) == {
        "regions": run_sql(folder, layout_sql.ALL_REGIONS).num_rows,
        "category_stats": n_categories,
        "category_ratio": n_categories,
        "image_embeddings": len(expected_image_rows(folder)),
        "ocr": len(page_texts(folder)),
        "page_embeddings": sum(map(bool, page_texts(folder).values())),
        "query_embeddings": sum(
            bool((text or "").strip()) for _, text in stored(folder, "search_queries")
        ),
        "results": len(hits),
        "metrics": n_queries_with_hits,
        "export_results": len(hits[:1000]),
        "export_ocr": len({hit[2] for hit in hits[:1000]}),
        "export_queries": len({hit[0] for hit in hits[:1000]}),
        "export_metrics": n_queries_with_hits,
    }


def test_report_overview(spark, folder):
    expected = []
    for name, tables in load_complete_reports(folder).items():
        query_ids = {
            record["query_id"] for record in tables["queries"] if "query_id" in record
        }
        doc_ids = {record["doc_id"] for record in tables["ocr"] if "doc_id" in record}
        mean_precision = (
            float(np.mean(precisions(tables))) if precisions(tables) else None
        )
        statuses = Counter(
            brute_force.status(record.get("text_ocr")) for record in tables["ocr"]
        )
        counts = statuses["ok"], statuses["empty"], statuses["error"]
        expected.append(
            (
                name,
                len(query_ids),
                len(doc_ids),
                len(tables["results"]),
                mean_precision,
                *counts,
            )
        )
    assert_same_rows(collect_rows(reports.report_overview_job(spark, folder)), expected)


def test_report_bundle_load(spark, folder):
    def lookup_first(records, hit, key, column):
        return next(
            (
                record.get(column)
                for record in records
                if key in hit and record.get(key) == hit[key]
            ),
            None,
        )

    expected = [
        (
            name,
            hit.get("query_id"),
            hit.get("doc_id"),
            brute_force.number(hit.get("similarity")),
            (
                int(hit["rank"])
                if re.fullmatch(r"-?\d{1,9}", hit.get("rank", ""))
                else None
            ),
            lookup_first(tables["queries"], hit, "query_id", "query_text"),
            lookup_first(tables["ocr"], hit, "doc_id", "text_ocr"),
            brute_force.number(
                lookup_first(tables["metrics"], hit, "query_id", "precision_at_10")
            ),
        )
        for name, tables in load_complete_reports(folder).items()
        for hit in tables["results"]
    ]
    assert_same_rows(collect_rows(reports.report_bundle_load(spark, folder)), expected)


def test_precision_histograms(spark, folder):
    expected = []
    for name, tables in brute_force.reports(folder).items():
        if precisions(tables):
            counts, edges = (
                values.tolist() for values in np.histogram(precisions(tables), bins=20)
            )
            expected += [
                (name, i, edges[i], edges[i + 1], counts[i]) for i in range(20)
            ]
    assert_same_rows(collect_rows(reports.precision_histogram(spark, folder)), expected)


def test_metrics_preview(spark, folder):
    expected = [
        (
            name,
            record.get("query_id"),
            brute_force.number(record.get("precision_at_10")),
            position,
        )
        for name, tables in brute_force.reports(folder).items()
        for position, record in enumerate(tables.get("metrics", [])[:8], start=1)
    ]
    assert_same_rows(
        collect_rows(reports.report_metrics_preview(spark, folder, rows=8)), expected
    )

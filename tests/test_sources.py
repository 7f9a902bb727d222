"""Tests for reading inputs and safely writing outputs."""

import csv
from pathlib import Path
from types import SimpleNamespace

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, raise_error

from pagequarry.errors import InputError, OutputError
from pagequarry.operators.reports import overview, report_hits
from pagequarry.plans import reports, retrieval, storage
from pagequarry.plans.reports import load_archived_reports
from pagequarry.sources import filesystem, scratch, tables
from pagequarry.sources.datasets import (
    get_completion_time,
    read_csv,
    write_csv,
    write_parquet,
)
from pagequarry.sources.images import read_image_files
from pagequarry.sources.keyed_table import KeyedTable
from pagequarry.sources.reports import (
    REPORT_TABLES,
    parse_report_files,
    read_report_files,
    read_report_folder,
)
from tests.support import awkward
from tests.support.checks import (
    assert_same_rows,
    collect_rows,
    count_scanned_rows,
    stored,
)


def pairs(spark, *rows):
    keys, values = zip(*rows)
    return spark.createDataFrame(
        pa.table(
            {"key": pa.array(keys, pa.int64()), "value": pa.array(values, pa.string())}
        )
    )


def with_failing_column(df):
    return df.withColumn("value", raise_error("stopped").cast("string"))


def test_glob_pattern_reads_all_matching_files(spark, tmp_path):
    for name in ("train-1", "train-2", "test"):
        awkward.write_table(tmp_path / name, "search_queries", [(name, "text")])
    queries = tables.read_search_queries(spark, f"{tmp_path}/train-*/*.parquet")
    assert sorted(collect_rows(queries)) == [("train-1", "text"), ("train-2", "text")]


def test_hyphenated_judgment_columns_are_accepted(spark, tmp_path):
    pq.write_table(
        pa.table({"query-id": ["q"], "corpus-id": ["d"], "score": [1]}),
        tmp_path / "judged.parquet",
    )
    assert collect_rows(tables.read_judgments(spark, tmp_path)) == [("q", "d", 1)]


def test_error_lists_all_missing_columns(spark, odd):
    with pytest.raises(InputError, match="annotations.colour, image.path.more, size$"):
        tables.read_table(
            spark,
            f"{odd}/layout_pages.parquet",
            "id",
            "annotations.colour",
            "image.path.more",
            "size",
        )


def test_unreadable_input_raises_input_error(spark, tmp_path):
    # Simulate a corrupt Parquet file.
    (tmp_path / "broken.parquet").write_text("not Parquet at all")
    for name in ("broken.parquet", "absent"):
        with pytest.raises(InputError, match="cannot read"):
            tables.read_table(spark, tmp_path / name)


def test_write_overwrites_existing_and_partial_output(spark, tmp_path):
    assert write_parquet(pairs(spark, (1, "a"), (2, "b")), tmp_path) == 2
    with pytest.raises(Exception, match="stopped"):
        write_parquet(with_failing_column(spark.range(3)), tmp_path)
    assert get_completion_time(spark, tmp_path) is None
    assert write_parquet(pairs(spark, (3, "c")), tmp_path) == 1
    assert collect_rows(spark.read.parquet(str(tmp_path))) == [(3, "c")]


def test_write_refuses_to_overwrite_unrelated_files_or_its_input(spark, tmp_path):
    notes = tmp_path / "notes.txt"
    dataset = tmp_path / "data set"
    notes.write_text("keep me")
    write_parquet(spark.range(3), dataset)
    for path in (tmp_path, notes, dataset):
        with pytest.raises(OutputError):
            write_parquet(spark.read.parquet(str(dataset)), path)
    assert (
        notes.read_text() == "keep me" and spark.read.parquet(str(dataset)).count() == 3
    )

    (dataset / "_notes.txt").write_text("keep me too")
    with pytest.raises(OutputError, match="holds _notes.txt"):
        write_parquet(spark.range(1), dataset)
    assert (dataset / "_notes.txt").exists()


def test_csv_round_trips_text_with_spark_and_stdlib_readers(spark, tmp_path):
    chars = [
        '"',
        ",",
        "\\",
        "\r",
        "\n",
        " ",
        "#",
        "\0",
        "a",
        "\N{ZERO WIDTH NO-BREAK SPACE}",
        "😀",
        "\x85",
    ]
    texts = [a + b + c for a in chars for b in ["", *chars] for c in ["", *chars]] + [
        "long " * 500_000
    ]
    assert write_csv(pairs(spark, *enumerate(texts)), tmp_path, files=1) == len(texts)
    assert sorted(
        collect_rows(read_csv(spark, tmp_path, "key long, value string"))
    ) == list(enumerate(texts))
    csv.field_size_limit(2**30)
    [part_file] = tmp_path.glob("*.csv")
    with part_file.open(newline="", encoding="utf-8") as lines:
        header, *records = csv.reader(lines, strict=True)
    assert header == ["key", "value"]
    assert sorted((int(key), text) for key, text in records) == list(enumerate(texts))


def test_report_folder_on_disk_matches_archived_report(spark, odd, tmp_path):
    for folder, name, content in stored(odd, "report_files"):
        (tmp_path / folder).mkdir(exist_ok=True)
        (tmp_path / folder / name).write_bytes(content.encode())
    archived = load_archived_reports(
        spark, f"{odd}/report_files.parquet", str(tmp_path / "rejected")
    )
    for folder in ("usual", "reordered", "headers only"):
        on_disk = read_report_folder(spark, tmp_path / folder)
        for summarize in (overview, report_hits):
            expected = summarize(archived.where(col("folder") == folder))
            assert_same_rows(
                collect_rows(summarize(on_disk).drop("folder")),
                collect_rows(expected.drop("folder")),
            )

    missing = ["web_data_queries.csv", "web_data_results.csv", "web_data_ocr.csv"]
    assert ("miscased", ",".join(missing)) in collect_rows(
        spark.read.parquet(str(tmp_path / "rejected"))
    )
    with pytest.raises(InputError, match=", ".join(missing)):
        read_report_folder(spark, tmp_path / "miscased")


def test_image_paths_preserve_special_characters(spark, tmp_path):
    root = tmp_path / "my images [1] 100%"
    files = {"img/A b+c%20(1).png": b"1", "img/deep/é.PNG": b"2", "x=1/top#?.png": b"3"}
    for name, content in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(content)
    assert dict(collect_rows(read_image_files(spark, str(root)))) == files
    assert storage.pack_images(spark, str(root), str(tmp_path / "packed")) == {
        "images": 3
    }
    assert (
        dict(collect_rows(read_image_files(spark, str(tmp_path / "packed")))) == files
    )


def test_archive_handles_plain_csv_files_and_spark_part_files(spark, tmp_path):
    root = tmp_path / "reports"
    archive = str(tmp_path / "archive")
    (root / "2025" / "plain").mkdir(parents=True)
    (root / "2025" / "plain" / "web_data_metrics.csv").write_text(
        "query_id,precision_at_10\n0,0.0\n1,0.5\n"
    )
    (root / "2025" / "plain" / "notes.txt").write_text("not a table")
    metrics = spark.range(2).select(
        col("id").alias("query_id"), (col("id") / 2).alias("precision_at_10")
    )
    write_csv(metrics, root / "parts" / "web_data_metrics.csv")
    storage.archive_reports(spark, str(root), archive)
    records = parse_report_files(read_report_files(spark, archive)).dropna(
        subset="record"
    )
    expected = [
        (folder, str(n), n / 2) for folder in ("2025/plain", "parts") for n in range(2)
    ]
    assert (
        sorted(collect_rows(records.select("folder", "query_id", "precision_at_10")))
        == expected
    )


def test_keyed_table_upserts_deletes_and_compacts(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], compact_after=3)
    with pytest.raises(InputError):
        table.read()
    table.upsert(pairs(spark, (1, "a"), (1, "b"), (2, "c"), (None, "d"), (3, "e")))
    table.upsert(
        pairs(spark, (1, "f"), (None, "g")), removed=pairs(spark, (2, ""), (3, ""))
    )
    table.upsert(pairs(spark, (3, "h"), (1, "i"), (1, "j")))
    expected = [(1, "i"), (1, "j"), (None, "g"), (3, "h")]
    assert_same_rows(collect_rows(table.read()), expected)
    assert table.superseded_folders() == []

    table.upsert(pairs(spark, (4, "k")))
    table.upsert(pairs(spark, (4, "l")))
    assert_same_rows(collect_rows(table.read()), [*expected, (4, "l")])
    assert len(table.superseded_folders()) == 4
    assert not {Path(file).parent.name for file in table.read().inputFiles()} & {
        Path(folder).name for folder in table.superseded_folders()
    }


def test_keyed_table_ignores_failed_and_superseded_upsert_attempts(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"])
    table.upsert(pairs(spark, (1, "a")))
    with pytest.raises(Exception, match="stopped"):
        table.upsert(with_failing_column(spark.range(2).toDF("key")))
    # Simulate an upsert that fails after writing its last data file but before its commit marker.
    uncommitted_dir = tmp_path / "000000001-snapshot-stopped"
    uncommitted_dir.mkdir()
    pq.write_table(
        pa.table({"key": [1], "value": ["lost"]}), uncommitted_dir / "part-0.parquet"
    )
    assert collect_rows(table.read()) == [(1, "a")]
    for attempt in "bcdefg":
        table.upsert(pairs(spark, (2, attempt)), version=1)
        assert sorted(collect_rows(table.read())) == [(1, "a"), (2, attempt)]
    assert collect_rows(table.read_before(1)) == [(1, "a")]


def test_small_upserts_avoid_full_table_scan_and_rewrite(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], compact_after=2)
    table.replace(
        spark.range(400_000)
        .select(col("id").alias("key"), lit("old").alias("value"))
        .repartition(2)
    )
    table.upsert(pairs(spark, (5, "a"), (6, "a")))
    table.upsert(pairs(spark, (5, "b")), removed=pairs(spark, (7, "")))
    table.upsert(pairs(spark, (399_999, "c")))
    assert (
        len(list(tmp_path.glob("*snapshot*"))) == 1
        and len(list(tmp_path.glob("*rollup*"))) == 2
    )

    matched_df = table.read_before(
        among=pairs(spark, *((key, "") for key in (5, 6, 7, 8, 399_999))).select("key")
    )
    assert sorted(map(tuple, matched_df.collect())) == [
        (5, "b"),
        (6, "a"),
        (8, "old"),
        (399_999, "c"),
    ]
    assert 0 < count_scanned_rows(matched_df) < 100_000


def test_plain_csv_export_is_portable_and_partial_overwrite_is_rejected(
    spark, odd, tmp_path
):
    folder = tmp_path / "report"
    metrics_path = str(tmp_path / "metrics")
    inputs = [
        f"{odd}/{table}.parquet"
        for table in ("run_hits", "page_texts", "search_queries")
    ]
    retrieval.score_results(spark, inputs[0], f"{odd}/judgments.parquet", metrics_path)
    counts = reports.export_report(
        spark, *inputs, metrics_path, str(folder), plain=True
    )
    assert {
        name: len(pd.read_csv(folder / table.file_name))
        for name, table in REPORT_TABLES.items()
    } == counts

    texts = dict(stored(odd, "page_texts"))
    query_id = max(hit[0] for hit in stored(odd, "run_hits"))
    expected = sorted(
        (rank, doc_id)
        for qid, doc_id, _, rank in stored(odd, "run_hits")
        if qid == query_id
    )[:3]
    hits = reports.show_report_hits(spark, str(folder), query_id, k=3).select(
        "rank", "doc_id", "text_ocr"
    )
    assert collect_rows(hits) == [
        (rank, doc_id, texts.get(doc_id) or None) for rank, doc_id in expected
    ]
    assert reports.search_report_ids(spark, str(folder), limit=2).count() == 2

    spark.createDataFrame(
        [("q", [0.5])], "query_id string, precision_at_10 array<double>"
    ).write.parquet(metrics_path + "2")
    with pytest.raises(Exception, match="UNSUPPORTED_DATA_TYPE"):
        reports.export_report(
            spark, *inputs, metrics_path + "2", str(folder), rows=1, plain=True
        )
    with pytest.raises(InputError, match="did not finish"):
        read_report_folder(spark, str(folder))


def test_scratch_tables_use_configured_checkpoint_dir(spark):
    configured_dir = spark.conf.get(scratch.CHECKPOINT_SETTING, None)
    [file] = scratch.materialize(spark.range(1, numPartitions=1), "test").inputFiles()
    assert (configured_dir or spark.sparkContext.getCheckpointDir()).removeprefix(
        "file:"
    ) in file


def test_cleanup_only_deletes_tables_created_inside_context_manager(spark, tmp_path):
    retained_df = scratch.materialize(spark.range(2), "lasting")
    with scratch.short_lived_tables(spark):
        [file] = scratch.materialize(
            spark.range(1, numPartitions=1), "passing"
        ).inputFiles()
        assert filesystem.is_file(spark, file)
    filesystem.discard_temporary_folder(spark, str(tmp_path))
    assert (
        not filesystem.is_file(spark, file)
        and retained_df.count() == 2
        and tmp_path.exists()
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(OutputError, match=scratch.CHECKPOINT_SETTING):
        scratch.create_scratch_folder(
            SimpleNamespace(sparkContext=context, conf={}), "test"
        )

"""Tests for physical plan efficiency and for partition balance under key skew."""

import re

import numpy as np
import pytest
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    create_map,
    lit,
    repeat,
    spark_partition_id,
    struct,
    when,
)

from pagequarry.operators.balance import (
    lookup,
    repartition_for_compute,
    with_group_aggregates,
)
from pagequarry.operators.diagnostics import validate_result_lists
from pagequarry.operators.image_embedding import (
    ImageEmbedder,
    embed_region_pages,
    prefilter_images,
)
from pagequarry.operators.layout_quality import (
    validate_regions,
    find_overlapping_regions,
)
from pagequarry.operators.ocr import deduplicate_scans, get_pending_scans
from pagequarry.operators.regions import flatten_annotations
from pagequarry.queries import (
    evaluation,
    evaluation_sql,
    layout,
    layout_sql,
    reports,
    reports_sql,
    texts,
)
from pagequarry.queries.collection import Collection
from pagequarry.sources.images import read_image_files
from pagequarry.sources.reports import parse_report_files
from pagequarry.sources.scratch import materialize
from pagequarry.sources.sizes import get_uncompressed_bytes, source_bytes
from pagequarry.sources.tables import read_layout_pages_without_outlines, read_scans
from tests.support import awkward
from tests.support.checks import (
    assert_matches_sql,
    assert_same_rows,
    physical_plan,
    collect_rows,
    has_shuffle,
    get_partition_sizes,
)
from tests.support.pictures import encode_png


@pytest.fixture
def skewed(spark, no_broadcast):
    """Yield a skewed DataFrame in which a third of the rows have key 7 and a third have a null key."""
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    id_col = col("id")
    yield spark.range(60_000).withColumn(
        "key", when(id_col % 3 == 0, 7).when(id_col % 3 == 1, id_col).cast("int")
    )
    spark.conf.unset("spark.sql.adaptive.enabled")


def largest_task_share(df):
    partition_ids = df.select(spark_partition_id(), *df.columns).toArrow()[0]
    return np.bincount(partition_ids.to_numpy()).max() / len(partition_ids)


@pytest.mark.parametrize("how", ["left", "inner"])
def test_lookup_salts_hot_keys_and_matches_plain_join(spark, skewed, how):
    lookup_df = spark.range(50_000).select(
        col("id").alias("key"), (col("id") * 2).alias("double")
    )
    salted = lookup(skewed, lookup_df, ["key"], how)
    plain = skewed.join(lookup_df, "key", how).select("id", "key", "double")
    assert sorted(collect_rows(salted)) == sorted(collect_rows(plain))
    assert largest_task_share(plain) > 1 / 3 and largest_task_share(salted) < 1 / 4


def test_lookup_salts_rows_that_differ_only_in_struct_fields(spark, skewed):
    df = skewed.select("key", struct("id", create_map("id", "id")).alias("odd.name`"))
    assert (
        max(get_partition_sizes(lookup(df, spark.range(50_000).toDF("key"), ["key"])))
        < 15_000
    )


def test_small_file_with_large_uncompressed_size_is_not_broadcast(spark):
    def get_lookup_plan(text_bytes):
        lookup_df = materialize(
            spark.range(100).withColumn("text", repeat(lit("x"), text_bytes)), "texts"
        )
        assert source_bytes(lookup_df) < 200_000
        return physical_plan(lookup(spark.range(1000), lookup_df, ["id"]))

    assert "SortMergeJoin" not in get_lookup_plan(10)
    assert (
        "SortMergeJoin" in (large_plan := get_lookup_plan(200_000))
        and "text" not in large_plan.partition("BroadcastExchange")[2]
    )


def test_small_input_prefilters_large_lookup_table_before_shuffle(spark):
    lookup_df = spark.range(5_000_000).withColumn("double", col("id") * 2)
    joined_df = lookup(spark.range(-1, 2), lookup_df, ["id"])
    assert re.search(
        r"Exchange.*\n(.*Project.*\n)?.*BroadcastHashJoin.*LeftSemi",
        physical_plan(joined_df),
    )
    assert sorted(collect_rows(joined_df)) == [(-1, None), (0, 0), (1, 2)]


def test_uncompressed_size_includes_nested_arrays_maps_and_structs(spark):
    text = repeat(lit("é"), 500)
    nested = spark.range(10).select(
        struct(array(create_map(lit(1), text), lit(None))), lit(None)
    )
    assert (
        10_000 < get_uncompressed_bytes(nested) < 12_000
        and get_uncompressed_bytes(nested.limit(0)) == 0
    )


def test_image_embeddings_are_materialized_before_join(spark, odd):
    collection = Collection(spark, odd)
    regions = flatten_annotations(collection.layout_pages())
    assert "Python" not in physical_plan(
        embed_region_pages(regions, collection.image_files(), ImageEmbedder())
    )


def test_drilldowns_and_reports_read_only_required_data(spark, sample):
    enriched_plan = physical_plan(reports.enriched_hits(spark, sample))
    assert re.search(r"LeftSemi.*\n(.*Filter.*\n)?.*FileScan.*text_ocr", enriched_plan)
    assert "EqualTo(file_name,web_data_metrics.csv)" in physical_plan(
        reports.report_metrics_preview(spark, sample)
    )
    assert "report_files" not in physical_plan(
        reports.precision_histogram(spark, sample)
    )


def test_large_report_file_is_parsed_in_parallel(spark, tmp_path):
    content = "query_id,precision_at_10\n" + "".join(f"q{n},0.5\n" for n in range(4000))
    awkward.write_table(
        tmp_path, "report_files", [("folder", "web_data_metrics.csv", content)]
    )
    records = parse_report_files(Collection(spark, str(tmp_path)).report_files())
    assert largest_task_share(records) < 1 / 3
    assert "precision_at_10#" not in physical_plan(records).partition("Exchange")[2]


def test_group_aggregates_handle_hot_and_null_keys_without_skew(skewed):
    aggregated_df = with_group_aggregates(skewed, ["key"], count("*").alias("size"))
    assert dict(collect_rows(aggregated_df.groupBy("size").count())) == {
        1: 19_999,
        20_000: 20_000,
        20_001: 20_001,
    }
    assert largest_task_share(aggregated_df) < 1 / 4


@pytest.mark.parametrize(
    "query, statement",
    [
        (layout.region_area_histogram, layout_sql.AREA_HISTOGRAM),
        (reports.enriched_hits, reports_sql.ENRICHED_HITS),
    ],
    ids=["histogram", "drill-down"],
)
def test_results_do_not_depend_on_broadcasting(
    spark, sample, no_broadcast, query, statement
):
    result = query(spark, sample)
    assert "Broadcast" not in physical_plan(result)
    assert_matches_sql(result, sample, statement)


def test_long_result_lists_are_validated_in_chunks(spark, odd):
    collection = Collection(spark, odd)
    checks = validate_result_lists(
        collection.run_hits(),
        collection.search_queries(),
        collection.page_texts(),
        stretch=2,
    )
    assert_matches_sql(checks, odd, evaluation_sql.STORED_RUN_VALIDATION)


def test_overlap_detection_avoids_all_pairs_comparison_on_dense_page(spark, tmp_path):
    boxes = [
        awkward.region((3 * x, 3 * y, 2, 2)) for x in range(200) for y in range(200)
    ]
    full_page_box = awkward.region((0, 0, 600, 600))
    oversized_box = awkward.region((-1e9, -1e9, 3e9, 3e9))
    dense_page = awkward.page(1, [*boxes, boxes[5], full_page_box, oversized_box])
    awkward.write_table(tmp_path, "layout_pages", [dense_page])
    assert collect_rows(
        find_overlapping_regions(Collection(spark, str(tmp_path)).layout_pages())
    ) == [(1, 6, 40_001, 1, 1, 1.0)]


def test_inputs_with_enough_files_are_not_shuffled_before_inference(spark, tmp_path):
    spark.range(100, numPartitions=spark.sparkContext.defaultParallelism).write.parquet(
        str(tmp_path / "many")
    )
    spark.range(100, numPartitions=1).write.parquet(str(tmp_path / "one"))
    assert "Exchange" not in physical_plan(
        repartition_for_compute(spark.read.parquet(str(tmp_path / "many")))
    )
    assert "Exchange" in physical_plan(
        repartition_for_compute(spark.read.parquet(str(tmp_path / "one")))
    )


def test_file_scans_prune_unused_columns(spark, sample):
    flattened_plan = physical_plan(
        flatten_annotations(Collection(spark, sample).layout_pages())
    )
    assert "segmentation" not in flattened_plan and "Exchange" not in flattened_plan
    for query in (
        layout.page_layout_profile,
        layout.journal_category_mix,
        layout.category_cooccurrence,
    ):
        assert "bbox" not in physical_plan(query(spark, sample))
    pages = read_layout_pages_without_outlines(spark, f"{sample}/layout_pages.parquet")
    assert "segmentation" not in physical_plan(validate_regions(pages))
    assert "bytes" not in physical_plan(evaluation.collection_coverage(spark, sample))


def test_lookup_predicates_are_pushed_down(spark, sample):
    assert "In(doc_id" in physical_plan(texts.page_text_lookup(spark, sample))
    assert "EqualTo(query_id,q-0)" in physical_plan(
        reports.query_hits_lookup(spark, sample)
    )
    assert "GreaterThan(score,0)" in physical_plan(
        evaluation.stored_run_precision(spark, sample)
    )


@pytest.mark.parametrize("query", [layout.page_layout_profile])
def test_rank_limit_is_applied_before_shuffle(spark, sample, query):
    assert ", Partial" in physical_plan(query(spark, sample))


@pytest.mark.parametrize(
    "query",
    [
        layout.region_overlaps,
        layout.category_cooccurrence,
        evaluation.precision_recall_by_cutoff,
        evaluation.retrieved_pages,
        evaluation.similarity_by_grade,
        reports.precision_histogram,
        texts.page_text_review,
    ],
)
def test_analytical_queries_avoid_python_udfs_and_cartesian_products(
    spark, sample, query
):
    plan = physical_plan(query(spark, sample))
    assert not [
        node
        for node in ("Python", "InArrow", "Cartesian", "NestedLoop")
        if node in plan
    ]


def write_multi_file_table(spark, folder, table, rows):
    n_files = spark.sparkContext.defaultParallelism
    for part in range(n_files):
        awkward.write_table(folder / str(part), table, rows[part::n_files])
    return f"{folder}/*/{table}.parquet"


def has_image_shuffle(df):
    """Return whether there is a shuffle between the image file scan and the model UDF (or the output, if no UDF)."""
    assert ":binary" in physical_plan(df)
    return has_shuffle(df, ":binary", below="ArrowEvalPython")


def test_deduplicate_scans_avoids_image_shuffle_when_tasks_open_files(
    spark, tmp_path, no_broadcast, tasks_open_files
):
    pages = [(f"page-{n}", bytes([n % 256])) for n in range(2000)]
    rows = [
        (doc_id, {"bytes": content})
        for doc_id, content in [*pages, *pages[1:], *[pages[0]] * 2000]
    ]
    deduplicated_df = deduplicate_scans(
        read_scans(spark, write_multi_file_table(spark, tmp_path, "scans", rows))
    )
    assert has_image_shuffle(deduplicated_df) != tasks_open_files
    assert sorted(collect_rows(deduplicated_df)) == sorted(pages)


def test_pending_scans_are_selected_without_image_shuffle(
    spark, tmp_path, no_broadcast
):
    rows = [(f"page-{n % 50}", {"bytes": bytes([n % 50])}) for n in range(120)]
    scans_df = read_scans(spark, write_multi_file_table(spark, tmp_path, "scans", rows))
    texts_df = spark.createDataFrame(
        awkward.table("page_texts", [(f"page-{n}", "fine") for n in range(1, 50)])
    )
    pending_df = get_pending_scans(scans_df, texts_df)
    assert not has_image_shuffle(pending_df) and collect_rows(pending_df) == [
        ("page-0", b"\0")
    ]


@pytest.mark.parametrize("unused, shuffled", [(1, False), (20, True)])
def test_prefilter_shuffles_images_only_when_many_are_unused(
    spark, tmp_path, no_broadcast, unused, shuffled
):
    files = [(f"{n}.png", encode_png(np.full((8, 8), n))) for n in range(40)]
    images = read_image_files(
        spark, write_multi_file_table(spark, tmp_path, "image_files", files)
    )
    id_col = col("id")
    regions = spark.range(unused, 50).select(
        id_col.alias("image_id"),
        lit(1).alias("category_id"),
        concat(id_col, lit(".png")).alias("image_path"),
    )
    filtered_df = prefilter_images(
        images.toDF("image_path", "content"), regions.select("image_path")
    )
    assert has_image_shuffle(filtered_df) == shuffled
    vectors = embed_region_pages(regions, images, ImageEmbedder())
    assert_same_rows(
        collect_rows(vectors),
        [(str(n), 1, f"{n}.png", [n / 255] * 64) for n in range(unused, 40)],
    )

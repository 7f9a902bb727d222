"""Streaming jobs over annotated pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    floor,
    inline,
    lit,
    log10,
    struct,
    try_divide,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from pagequarry.functions.numbers import finite_or_null
from pagequarry.operators.layout_stats import share_of_regions
from pagequarry.operators.regions import get_active_regions
from pagequarry.plans.layout import upsert_delivery, region_table
from pagequarry.sources.filesystem import join
from pagequarry.sources.keyed_table import KeyedTable
from pagequarry.streaming.arrivals import (
    LAYOUT_PAGES_SCHEMA,
    Arrivals,
    deduplicate_stream,
)

_DELTA_COLUMNS = ("magnitude", "regions", "area_sum")


def start_category_stats(
    spark: SparkSession, pages: Arrivals, output: str
) -> StreamingQuery:
    """Incrementally update each category's region count, mean area and share as new and corrected pages arrive.

    Each micro-batch is upserted into a region table. Its inserted regions are added to the statistics and the regions
    it replaced are subtracted, so earlier pages are never reaggregated.
    """
    regions_table = region_table(spark, join(output, "regions"))
    stats_table = _statistics_table(spark, output)

    def update_stats(batch_df: DataFrame, batch_id: int) -> None:
        added_df, replaced_df = upsert_delivery(batch_df, regions_table, batch_id)
        deltas_df = _to_category_deltas(added_df, sign=1)
        if batch_id > 0:
            previous_totals_df = stats_table.read_before(batch_id).select(
                "category_id", inline("tallies")
            )
            deltas_df = deltas_df.unionByName(
                _to_category_deltas(replaced_df, sign=-1)
            ).unionByName(previous_totals_df)
        stats_table.replace(_aggregate_category_stats(deltas_df), batch_id)

    return pages.start(pages.read(spark, LAYOUT_PAGES_SCHEMA), output, update_stats)


def read_category_stats(spark: SparkSession, output: str) -> DataFrame:
    """Read category_id, num_regions, avg_area and ratio as of the latest batch."""
    return _statistics_table(spark, output).read().drop("tallies")


def start_daily_intake(
    spark: SparkSession, pages: Arrivals, output: str
) -> StreamingQuery:
    """Count distinct page versions and their regions per day and journal.

    There is no watermark, because arbitrarily late versions must still be counted. As a result, the state store keeps
    one key per version.
    """
    region_count = coalesce(array_size("annotations.category_id"), lit(0))
    versions_df = pages.read(spark, LAYOUT_PAGES_SCHEMA).select(
        "id", "annotated_at", "journal", region_count.alias("regions")
    )
    counts_df = (
        deduplicate_stream(versions_df, ["id", "annotated_at"])
        .groupBy(col("annotated_at").cast("date").alias("day"), "journal")
        .agg(
            count("*").alias("n_versions"),
            F.sum("regions").alias("n_regions"),
            count_if(col("regions") == 0).alias("n_unannotated"),
        )
    )
    table = _intake_table(spark, output)
    return pages.start(
        counts_df,
        output,
        lambda batch_df, batch_id: table.upsert(batch_df, version=batch_id),
        "update",
    )


def read_daily_intake(spark: SparkSession, output: str) -> DataFrame:
    """Read day, journal, n_versions, n_regions and n_unannotated as of the latest batch."""
    return _intake_table(spark, output).read()


def _to_category_deltas(regions_df: DataFrame, sign: int) -> DataFrame:
    """Convert regions to signed deltas for their category's totals.

    Areas are bucketed by order of magnitude and summed separately, so that retracting an extreme outlier does not
    destroy the floating-point precision of the remaining sum.
    """
    area = finite_or_null(col("area"))
    magnitude = floor(log10(F.abs(area) + 1) / 3)
    return (
        get_active_regions(regions_df)
        .select("category_id", magnitude, lit(sign), area * sign)
        .toDF("category_id", *_DELTA_COLUMNS)
    )


def _aggregate_category_stats(deltas_df: DataFrame) -> DataFrame:
    sum_exprs = [F.sum(name).alias(name) for name in ("regions", "area_sum")]
    count_with_area = F.sum(when(col("magnitude").isNotNull(), col("regions")))
    return (
        deltas_df.groupBy("category_id", "magnitude")
        .agg(*sum_exprs)
        .filter(col("regions") > 0)
        .groupBy("category_id")
        .agg(
            F.sum("regions").alias("num_regions"),
            try_divide(F.sum("area_sum"), count_with_area).alias("avg_area"),
            collect_list(struct(*_DELTA_COLUMNS)).alias("tallies"),
        )
        .withColumn("ratio", share_of_regions())
    )


def _statistics_table(spark: SparkSession, output: str) -> KeyedTable:
    return KeyedTable(spark, join(output, "statistics"), ["category_id"])


def _intake_table(spark: SparkSession, output: str) -> KeyedTable:
    return KeyedTable(spark, join(output, "daily_counts"), ["day", "journal"])

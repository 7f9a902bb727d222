"""Layout category statistics: overall, per page, per journal and by position on the page.

All windows here run over pre-aggregated rows, with at most one row per category in each window partition.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_min,
    array_remove,
    asc_nulls_last,
    avg,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    lit,
    row_number,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
)

from pagequarry.functions.geometry import Box, is_valid_box
from pagequarry.functions.numbers import finite_or_null, is_finite
from pagequarry.functions.vectors import array_sum
from pagequarry.operators.balance import (
    lookup,
    materialize_if_large,
    with_group_aggregates,
)
from pagequarry.operators.regions import (
    CATEGORIES,
    annotation_fields,
    get_current_regions,
    get_current_versions,
    is_known_category,
)


def share_of_regions(*partition_cols: str) -> Column:
    """Return `num_regions` as a fraction of its total over a window partitioned by `partition_cols`."""
    return col("num_regions") / F.sum("num_regions").over(
        Window.partitionBy(*partition_cols)
    )


def category_stats(regions: DataFrame) -> DataFrame:
    """Return category_id, num_regions, avg_area (ignoring nulls) and position (rank by descending count)."""
    stats = regions.groupBy("category_id").agg(
        count("*").alias("num_regions"), avg("area").alias("avg_area")
    )
    return _rank_categories_by_size(stats)


def category_ratio(regions: DataFrame) -> DataFrame:
    """Return category_id, num_regions, ratio (fraction of all regions) and position (rank by descending count)."""
    counts = regions.groupBy("category_id").agg(count("*").alias("num_regions"))
    return _rank_categories_by_size(counts.withColumn("ratio", share_of_regions()))


def build_page_profiles(pages: DataFrame) -> DataFrame:
    """Return each current page's region count per category, total area and the category of its largest region."""
    ids = coalesce(col("annotations.category_id"), array().cast("array<int>"))
    counts = [
        (size(ids) - size(array_remove(ids, cat_id))).alias(f"n_{name}")
        for cat_id, name in CATEGORIES.items()
    ]
    with_area = F.filter(
        annotation_fields(["category_id", "area"]),
        lambda r: is_finite(r["area"]) & (r["area"] > 0),
    )
    categorized = F.filter(with_area, lambda r: is_known_category(r["category_id"]))
    sort_keys = transform(
        categorized, lambda r: struct(-r["area"], r["category_id"].alias("category_id"))
    )
    # Profile every input row before deduplicating, so that only a few numbers per page are shuffled.
    return get_current_versions(
        pages,
        *counts,
        size(F.filter(ids, lambda cat_id: ~is_known_category(cat_id))).alias("n_other"),
        coalesce(array_sum(with_area["area"]), lit(0.0)).alias("total_area"),
        array_min(sort_keys)["category_id"].alias("main_category"),
    ).drop("annotated_at")


def category_shares(pages: DataFrame) -> DataFrame:
    """Return image_id and `shares`, the distribution of each current page's regions over the known categories."""
    counts = array(*(f"n_{name}" for name in CATEGORIES.values()))
    totals = (
        build_page_profiles(pages)
        .withColumn("n_known", array_sum(counts))
        .filter(col("n_known") > 0)
    )
    return totals.select(
        "image_id", transform(counts, lambda n: n / col("n_known")).alias("shares")
    )


def journal_mix(pages: DataFrame) -> DataFrame:
    """Return region count, page count, mean area, within-journal share and lift per journal and category."""
    area = finite_or_null(col("area"))
    # Regions are still partitioned by page here, so counting pages this way needs no extra shuffle.
    per_page = (
        get_current_regions(pages, ["category_id", "area"], "journal")
        .groupBy("image_id", "journal", "category_id")
        .agg(
            count("*").alias("regions"),
            count(area).alias("areas"),
            F.sum(area).alias("area_sum"),
        )
    )
    stats = per_page.groupBy("journal", "category_id").agg(
        F.sum("regions").alias("num_regions"),
        count("*").alias("num_pages"),
        try_divide(F.sum("area_sum"), F.sum("areas")).alias("avg_area"),
    )
    stats = materialize_if_large(stats, "journal-mix")
    totals = stats.groupBy("category_id").agg(F.sum("num_regions").alias("num_regions"))
    overall = totals.select("category_id", share_of_regions().alias("overall"))
    shares = lookup(
        stats.withColumn("ratio", share_of_regions("journal")),
        overall,
        ["category_id"],
        match_nulls=True,
    )
    return shares.withColumn("lift", col("ratio") / col("overall")).drop("overall")


def category_pairs(pages: DataFrame) -> DataFrame:
    """Return the co-occurrence count and lift of each pair of categories across current pages."""
    categories = sort_array(array_distinct(array_compact("annotations.category_id")))
    # Pre-aggregate pages into a few distinct category sets before generating pairs.
    itemsets = (
        get_current_versions(pages, categories.alias("held"))
        .groupBy("held")
        .count()
        .filter(size("held") > 0)
    )
    exploded = itemsets.select("held", "count", explode("held").alias("category_a"))
    category_b = explode(F.filter("held", lambda cat_id: cat_id >= col("category_a")))
    pairs = exploded.withColumn("category_b", category_b).groupBy(
        "category_a", "category_b"
    )

    # Pairing a category with itself gives the number of pages that contain it.
    marginal_count = F.max(when(col("category_a") == col("category_b"), col("n_pages")))
    total_pages = itemsets.agg(F.sum("count").cast("double")).scalar()
    return (
        pairs.agg(F.sum("count").alias("n_pages"))
        .withColumn("pages_a", marginal_count.over(Window.partitionBy("category_a")))
        .withColumn("pages_b", marginal_count.over(Window.partitionBy("category_b")))
        .filter(col("category_a") < col("category_b"))
        .withColumn(
            "lift",
            col("n_pages")
            * total_pages
            / (col("pages_a").cast("double") * col("pages_b")),
        )
    )


def position_heatmap(pages: DataFrame, cell_size: float = 50.0) -> DataFrame:
    """Count current regions by category and the grid cell of their centre, with each cell's share of the category."""
    box = Box.of(col("bbox"))
    cells = (
        get_current_regions(pages, ["bbox", "category_id"])
        .filter(is_valid_box(col("bbox")))
        .groupBy(
            "category_id",
            floor((box.x + box.width / 2) / cell_size).alias("cell_x"),
            floor((box.y + box.height / 2) / cell_size).alias("cell_y"),
        )
        .agg(count("*").alias("num_regions"))
    )
    with_totals = with_group_aggregates(
        cells, ["category_id"], F.sum("num_regions").alias("total")
    )
    return with_totals.withColumn("share", col("num_regions") / col("total")).drop(
        "total"
    )


def _rank_categories_by_size(categories: DataFrame) -> DataFrame:
    window = Window.orderBy(desc("num_regions"), asc_nulls_last("category_id"))
    return categories.withColumn("position", row_number().over(window))

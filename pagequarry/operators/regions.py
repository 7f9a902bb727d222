"""From nested annotated pages to flat regions.

A page can be delivered many times. Its current version is the delivery with the latest `annotated_at`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    desc,
    inline,
    posexplode,
    posexplode_outer,
    transform,
)

from pagequarry.functions.geometry import is_valid_box
from pagequarry.operators.balance import top_n_with_position, top_k_per_group
from pagequarry.sources.tables import REGION_FIELDS

# The layout categories, by category_id.
CATEGORIES = {1: "text", 2: "title", 3: "list", 4: "table", 5: "figure"}


def is_known_category(category_id: Column) -> Column:
    """Whether the code is one of the layout categories. Never null."""
    return category_id.isNotNull() & category_id.isin(*CATEGORIES)


def annotation_fields(fields: Sequence[str]) -> Column:
    """A page's annotations with only the given fields, in a form that keeps the others out of the Parquet scan."""
    return arrays_zip(*(col(f"annotations.{field}").alias(field) for field in fields))


def first_pages(pages: DataFrame, n: int) -> DataFrame:
    """The first `n` deliveries by id and, where it is recorded, time, with their `position` from 1."""
    order = [name for name in ("id", "annotated_at") if name in pages.columns]
    # Finding the lowest ids first reads one column, and lets the scan for whole rows skip nearly everything.
    [last_id] = pages.select("id").orderBy("id").limit(n).agg(F.max("id")).first()
    return top_n_with_position(
        pages.filter(col("id").isNull() | (col("id") <= last_id)), order, n
    )


def flatten_annotations(pages: DataFrame) -> DataFrame:
    """One region per annotation of every delivery, unchanged: image_id, image_path and the annotation's fields."""
    return pages.select(
        col("id").alias("image_id"),
        col("image.path").alias("image_path"),
        inline(annotation_fields(REGION_FIELDS)),
    )


def get_current_versions(pages: DataFrame, *columns: Column | str) -> DataFrame:
    """image_id, annotated_at and `columns` of each page's current version. Nothing else is shuffled."""
    deliveries = pages.select(col("id").alias("image_id"), "annotated_at", *columns)
    return top_k_per_group(deliveries, ["image_id"], [desc("annotated_at")], 1).drop(
        "rank"
    )


def get_current_regions(
    pages: DataFrame, fields: Sequence[str], *page_columns: Column | str
) -> DataFrame:
    """The regions of each page's current version, with their `position` in its list, from 1."""
    current = get_current_versions(
        pages, *page_columns, annotation_fields(fields).alias("annotations")
    )
    return _explode_regions(current, posexplode("annotations"))


def pictured_pages(pages: DataFrame, *fields: str) -> DataFrame:
    """image_id, image_path and `regions` of each page whose current version names an image.

    The regions are those with a valid box: their position in the full list, from 1, bbox and `fields`. Never null.
    """
    numbered = transform(
        annotation_fields(["bbox", *fields]),
        lambda each, at: each.withField("position", at + 1),
    )
    regions = coalesce(
        F.filter(numbered, lambda region: is_valid_box(region["bbox"])), array()
    )
    current = get_current_versions(
        pages, col("image.path").alias("image_path"), regions.alias("regions")
    )
    return current.filter(col("image_path").isNotNull()).drop("annotated_at")


def get_region_updates(delivery: DataFrame, stored: DataFrame | None) -> DataFrame:
    """The rows that a delivery contributes to a region table: the regions of pages that it has a newer version of.

    A version without annotations leaves one row with a null position, so that an older version that arrives later
    is still recognised as older.
    """
    pages = get_current_versions(
        delivery,
        col("image.path").alias("image_path"),
        annotation_fields(REGION_FIELDS).alias("annotations"),
    )
    if stored is not None:
        versions = stored.filter(col("position").isNull() | (col("position") == 1))
        is_stale = (pages["image_id"] == versions["image_id"]) & (
            pages["annotated_at"] <= versions["annotated_at"]
        )
        pages = pages.join(versions, is_stale, "left_anti")
    return _explode_regions(pages, posexplode_outer("annotations"))


def get_active_regions(stored: DataFrame) -> DataFrame:
    """The regions in a table built from `newer_regions`, without its bookkeeping."""
    return stored.filter(col("position").isNotNull()).select(
        "image_id", "position", "image_path", *REGION_FIELDS
    )


def _explode_regions(pages: DataFrame, elements: Column) -> DataFrame:
    page_columns = [name for name in pages.columns if name != "annotations"]
    exploded = pages.select(*page_columns, elements.alias("place", "region"))
    return exploded.select(
        *page_columns, (col("place") + 1).alias("position"), "region.*"
    )

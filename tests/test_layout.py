"""Tests for the layout operators, using pages with hand-computed expected results."""

import pytest

from pagequarry.operators.layout_quality import (
    diff_latest_versions,
    find_overlapping_regions,
)
from pagequarry.operators.reading_order import order_regions
from pagequarry.queries import layout_sql
from pagequarry.sources.tables import read_layout_pages
from tests.support.awkward import page, region, write_table
from tests.support.checks import assert_matches_sql, physical_plan, collect_rows


@pytest.fixture
def deliver(spark, tmp_path):
    return lambda *pages: read_layout_pages(
        spark, write_table(tmp_path, "layout_pages", pages)
    )


def test_reading_order_is_column_by_column_between_wide_regions(deliver):
    boxes = {
        "title": (50, 40, 500, 30),
        "upper left": (50, 100, 250, 100),
        "lower left": (50, 210, 250, 100),
        "upper right": (310, 95, 250, 200),
        "figure": (100, 320, 400, 200),
        "left below": (50, 540, 256, 100),
        "right below": (306, 530, 250, 100),
    }
    names = sorted(boxes)
    ordered = order_regions(
        deliver(page(1, [region(boxes[name]) for name in names] + [None]))
    )
    assert physical_plan(ordered).count("Exchange") == 1
    assert [
        names[row[1] - 1]
        for row in sorted(collect_rows(ordered), key=lambda row: row[-1])
    ] == list(boxes)


def test_diff_compares_latest_version_with_previous_version(deliver):
    retained = region((1, 1, 5, 5))
    removed = region((9, 9, 5, 5))
    current = page(1, [retained, retained, region(category=2)], day=3)
    previous = page(1, [retained, removed, region()], day=2)
    unchanged = page(2, [retained])
    pages = deliver(
        current, page(1, [], day=1), current, previous, unchanged, unchanged
    )
    assert collect_rows(diff_latest_versions(pages)) == [(1, current[-1], 1, 1, 2)]


def test_overlaps_are_reported_once_across_box_sizes(deliver, tmp_path):
    nested_regions = [
        region((0, 0, 1.7**power, 1.3**power)) for power in range(-40, 60)
    ]
    overlaps = find_overlapping_regions(deliver(page(1, nested_regions)))
    assert overlaps.count() == 99 + 98 + 97
    assert_matches_sql(overlaps, tmp_path, layout_sql.OVERLAPPING_REGIONS)

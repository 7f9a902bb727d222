"""Helpers for order-insensitive table comparison, query plan inspection and running DuckDB SQL on a collection."""

import io
import math
import re
from collections import Counter
from contextlib import contextmanager, redirect_stdout
from itertools import takewhile
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql.functions import spark_partition_id


def collect_rows(df):
    """Collect a Spark DataFrame as a list of tuples."""
    return [tuple(row.values()) for row in df.toArrow().to_pylist()]


def stored(folder, table):
    """Read a collection's Parquet table as a list of tuples, without Spark."""
    return [
        tuple(row.values())
        for row in pq.read_table(f"{folder}/{table}.parquet").to_pylist()
    ]


def run_sql(folder, statement):
    with duckdb.connect(config={"threads": 2}) as connection:
        for path in Path(folder).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(statement).to_arrow_table()


def assert_matches_sql(df, folder, statement):
    """Assert that the DataFrame and the SQL result have the same schema (column names, order and types) and rows."""
    actual = df.toArrow()
    expected = run_sql(folder, statement)
    assert _get_column_types(actual) == _get_column_types(expected)
    assert_same_rows(
        *(
            [tuple(row.values()) for row in table.to_pylist()]
            for table in (actual, expected)
        )
    )


def assert_same_rows(actual, expected):
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row
        ), f"got {str(actual_row)[:400]}\nexpected {str(expected_row)[:400]}"
    assert len(actual) == len(expected)


def physical_plan(df, mode="simple"):
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def has_shuffle(df, scan_substring, below=None):
    """Check for a shuffle between a file scan matching `scan_substring` and the node `below` (default: plan root)."""
    path = []
    for line in physical_plan(df).splitlines():
        node = re.sub(r"^[ :+-]*(\*\(\d+\) )?", "", line)
        depth = len(line) - len(line.lstrip(" :+-"))
        path = [(level, name) for level, name in path if level < depth] + [
            (depth, node.split(" ")[0])
        ]
        ancestors = takewhile(
            lambda name: name != below, (name for _, name in reversed(path))
        )
        if (
            node.startswith("FileScan")
            and scan_substring in node
            and "Exchange" in ancestors
        ):
            return True
    return False


def get_partition_sizes(df):
    """Return the row count of each non-empty partition in the DataFrame's final stage."""
    return list(
        Counter(df.select(spark_partition_id(), "*").toArrow()[0].to_pylist()).values()
    )


@contextmanager
def settings(spark, changed):
    """Temporarily override Spark session configuration, restoring the original values on exit."""
    original = {name: spark.conf.get(name) for name in changed}
    for name, value in changed.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original.items():
            spark.conf.set(name, value)


def count_scanned_rows(df):
    """Execute the DataFrame and count the rows its file scans output after pruning and predicate pushdown."""
    df.sparkSession.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        (executed_df := df.select("*")).collect()
    finally:
        df.sparkSession.conf.unset("spark.sql.adaptive.enabled")
    scans = executed_df._jdf.queryExecution().executedPlan().collectLeaves()
    counts = (
        scans.apply(i).metrics().get("numOutputRows") for i in range(scans.size())
    )
    return sum(count.get().value() for count in counts if count.isDefined())


def _get_column_types(table):
    return [
        (field.name, str(getattr(field.type, "value_type", field.type)))
        for field in table.schema
    ]


def _sort_key(row):
    exact = [repr(value) for value in row if not isinstance(value, (float, list))]
    numbers = [
        value if isinstance(value, list) else [value]
        for value in row
        if isinstance(value, (float, list))
    ]
    return exact, [
        ["" if n is None else f"{n + 0.0:.4e}" for n in values] for values in numbers
    ]


def _is_close(got, wanted):
    if isinstance(got, (list, tuple)) and isinstance(wanted, (list, tuple)):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-6, abs_tol=1e-9) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted

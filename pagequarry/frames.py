"""Small DataFrame helpers shared across layers."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, pmod, xxhash64


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def quoted_col(name: str) -> Column:
    """Reference a column by its literal name, even if the name contains dots or backticks."""
    return col(f"`{name.replace('`', '``')}`")


def select_constants(spark: SparkSession, *columns: Column) -> DataFrame:
    """Build a DataFrame from constant expressions, like a SELECT without a FROM clause."""
    return spark.range(1, numPartitions=1).select(*columns)


def count_by(
    df: DataFrame, column: str, expected_values: Iterable[str], count_col: str
) -> DataFrame:
    """Count rows per value of `column`, including a zero count for each expected value that does not occur."""
    zeros_df = select_constants(
        df.sparkSession, explode(lit(list(expected_values))), lit(0)
    )
    return (
        df.select(column, lit(1).alias(count_col))
        .union(zeros_df)
        .groupBy(column)
        .agg(F.sum(count_col).alias(count_col))
    )


def assign_fold(key_col: str, num_folds: int) -> Column:
    """Hash the key into one of `num_folds` folds. The assignment depends only on the key, so it is deterministic."""
    return pmod(xxhash64(col(key_col).cast("string")), lit(num_folds)).cast("int")

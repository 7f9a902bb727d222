"""Per-group distributions of a numeric column. Null keys form their own group, and only finite values are counted."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    count,
    count_if,
    explode,
    get,
    inline,
    lit,
    percentile_approx,
    sequence,
    when,
)

from pagequarry.functions.numbers import is_finite
from pagequarry.operators.balance import with_group_aggregates


def histogram(
    df: DataFrame, group_col: str, value_col: str, bins: int = 20
) -> DataFrame:
    """Count values in equal-width bins over each group's range. Returns group, bin, lo, hi and n, including empty bins.

    Bins include their lower edge, and the last also includes its upper edge. A constant group spans its value +/- 0.5.
    """
    value = col(value_col)
    margin = when(F.min(value) == F.max(value), 0.5).otherwise(0.0)
    with_bounds = with_group_aggregates(
        df.select(group_col, value_col).filter(is_finite(value)),
        [group_col],
        (F.min(value) - margin).alias("_start"),
        (F.max(value) + margin).alias("_end"),
    )
    start, end = col("_start"), col("_end")
    bin_width = (end - start) / bins

    def bin_edge(index: Column | int) -> Column:
        return start + bin_width * index

    # Compare values with the exact edges that are reported: dividing by the bin width would put some in the wrong bin.
    cumulative_counts = array(
        count("*"),
        *(count_if(value >= bin_edge(index)) for index in range(1, bins)),
        lit(0)
    )
    counts_df = with_bounds.groupBy(group_col, start, end).agg(
        cumulative_counts.alias("reaching")
    )
    bin_index = col("bin")
    return counts_df.withColumn("bin", explode(sequence(lit(0), lit(bins - 1)))).select(
        group_col,
        bin_index,
        bin_edge(bin_index).alias("lo"),
        when(bin_index == bins - 1, end).otherwise(bin_edge(bin_index + 1)).alias("hi"),
        (get("reaching", bin_index) - get("reaching", bin_index + 1)).alias("n"),
    )


def approximate_percentiles(
    df: DataFrame,
    group_col: str,
    value_col: str,
    percents: Sequence[int] = (5, 25, 50, 75, 95),
    accuracy: int = 2000,
) -> DataFrame:
    """Estimate percentiles with a mergeable sketch. Returns group, percent, n_values and the percentile value.

    Each estimate is an actual value from its group, with a rank error of at most n_values / accuracy.
    """
    summary = (
        df.filter(is_finite(col(value_col)))
        .groupBy(group_col)
        .agg(
            count("*").alias("n_values"),
            percentile_approx(
                value_col, [percent / 100 for percent in percents], accuracy
            ).alias("estimates"),
        )
    )
    pairs = arrays_zip(
        lit(list(percents)).alias("percent"), col("estimates").alias(value_col)
    )
    return summary.select(group_col, "n_values", inline(pairs)).select(
        group_col, "percent", "n_values", value_col
    )

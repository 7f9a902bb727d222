"""Confidence intervals and significance tests for mean precision.

Precision at k is a fraction with a denominator of at most k, so Spark aggregates any number of queries into counts of a
few distinct values. Resampling the queries is then equivalent to sampling from those counts.
"""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from pagequarry.frames import select_constants
from pagequarry.operators.evaluation import compare_runs, precision_at_k

NUM_RESAMPLES = 20_000


def bootstrap_precision_interval(
    hits: DataFrame, judgments: DataFrame, k: int = 10, confidence: float = 0.95
) -> DataFrame:
    """Return one row with n_queries, mean_precision and the percentile bootstrap interval bounds `lo` and `hi`."""
    values, counts = _value_counts(
        precision_at_k(hits, judgments, k), f"precision_at_{k}"
    )
    n_queries = counts.sum()
    mean = lo = hi = None
    if n_queries:
        mean = counts @ values / n_queries
        means = (
            np.random.default_rng(0).multinomial(
                n_queries, counts / n_queries, NUM_RESAMPLES
            )
            @ values
            / n_queries
        )
        lo, hi = np.quantile(
            means, [(1 - confidence) / 2, (1 + confidence) / 2], method="inverted_cdf"
        )
    return _build_summary_row(
        hits.sparkSession,
        {"n_queries": n_queries},
        {"mean_precision": mean, "lo": lo, "hi": hi},
    )


def paired_randomization_test(
    old_hits: DataFrame, new_hits: DataFrame, judgments: DataFrame, k: int = 10
) -> DataFrame:
    """Return one row with n_queries, n_better, n_worse, mean_delta and p_value for the queries common to both runs.

    The p-value comes from a two-sided randomization test (Smucker et al., 2007): how often the mean difference is at
    least as extreme when each query's two precisions are swapped at random.
    """
    deltas, counts = _value_counts(
        compare_runs(old_hits, new_hits, judgments, k), "delta"
    )
    mean = p_value = None
    if counts.sum():
        mean = counts @ deltas / counts.sum()
        n_swapped = np.random.default_rng(0).binomial(
            counts, 0.5, (NUM_RESAMPLES, len(counts))
        )
        is_extreme = (
            np.abs((counts - 2 * n_swapped) @ deltas / counts.sum())
            >= abs(mean) - 1e-12
        )
        p_value = (is_extreme.sum() + 1) / (NUM_RESAMPLES + 1)
    totals = {
        "n_queries": counts.sum(),
        "n_better": counts[deltas > 0].sum(),
        "n_worse": counts[deltas < 0].sum(),
    }
    return _build_summary_row(
        old_hits.sparkSession, totals, {"mean_delta": mean, "p_value": p_value}
    )


def _value_counts(metrics: DataFrame, column: str) -> tuple[np.ndarray, np.ndarray]:
    histogram = (
        metrics.dropna(subset=column).groupBy(column).count().toArrow().sort_by(column)
    )
    return histogram[column].to_numpy(), histogram["count"].to_numpy()


def _build_summary_row(
    spark: SparkSession, counts: dict[str, int], stats: dict[str, float | None]
) -> DataFrame:
    return select_constants(
        spark,
        *(lit(value).cast("long").alias(name) for name, value in counts.items()),
        *(lit(value).cast("double").alias(name) for name, value in stats.items()),
    )

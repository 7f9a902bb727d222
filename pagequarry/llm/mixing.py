"""Resample sources to target weights by Poisson replication, using only built-in Spark functions.

A source whose target share exceeds its share of the corpus has a sampling rate above one. Each document's copy count
is drawn from a Poisson distribution with its source's rate as the mean, so documents are sampled independently.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    exp,
    explode,
    floor,
    greatest,
    least,
    length,
    lit,
    log,
    sequence,
    sort_array,
    sqrt,
    when,
    xxhash64,
)

from pagequarry.errors import InputError
from pagequarry.llm.documents import unwrap_documents, wrap_documents, unit_hash
from pagequarry.operators.balance import lookup
from pagequarry.sources.scratch import materialize

# Replication is split across tasks when a document may have more copies than this.
COPIES_PER_TASK = 1000
# Truncate the distribution this many standard deviations from the mean, where the tail probability is below the
# resolution of the uniform draw.
_TAIL_WIDTH = 10


def mix_sources(
    documents: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    exponent: float = 0.5,
    scale: float = 1.0,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Resample and shuffle documents so that the expected share of each `source` is proportional to its weight.

    Shares are measured by `size`, which defaults to the character length of `text`. The expected output size is
    `scale` times the input size. Sources missing from `weights` are dropped. Without `weights`, each source is
    weighted by its size raised to `exponent`: 1 keeps the original proportions and 0 gives all sources equal shares.

    Adds a zero-based `copy` index and the sort column `shuffle_key`, replacing any existing columns with those names.
    Other columns pass through. The result is deterministic for given rows and seed, regardless of partitioning.

    A null source is treated like any other. Documents with a null or negative size count as size zero and are sampled
    at their source's rate, which is `scale` if the source has a weight but a total size of zero. Rows with the same
    doc_id and text, either of which may be null, draw the same copy count. Empty input produces an empty result.
    """
    if not all(
        0 <= value < math.inf for value in (exponent, scale, *(weights or {}).values())
    ):
        raise InputError("weights, exponent and scale must be finite and not negative")
    size = greatest(length("text") if size is None else size, lit(0))
    source_sizes = materialize(
        documents.groupBy("source").agg(F.sum(size).cast("double").alias("size")),
        "source-sizes",
    )
    sources = source_sizes.withColumn("weight", _source_weight(weights, exponent))
    rates, max_rate = _compute_sampling_rates(
        sources, scale, all_wanted=weights is None
    )

    draws = wrap_documents(
        documents, source=col("source"), draw=unit_hash(lit(seed), "doc_id", "text")
    )
    draws = lookup(
        draws,
        materialize(_build_poisson_cdfs(rates), "poisson-tables"),
        ["source"],
        "inner",
        match_nulls=True,
    )
    n_copies = col("least") + F.size(
        F.filter("cumulative", lambda probability: probability <= col("draw"))
    )
    copies = _replicate(
        draws.select("document", "draw", n_copies.alias("count")),
        max_rate > COPIES_PER_TASK,
    )
    return unwrap_documents(
        copies, copy=col("copy"), shuffle_key=xxhash64("draw", "copy")
    ).orderBy("shuffle_key")


def _source_weight(
    weights: Mapping[str | None, float] | None, exponent: float
) -> Column:
    if weights is None:
        return F.pow("size", lit(exponent))
    weight = when(lit(False), 0.0)
    for source, value in weights.items():
        weight = weight.when(col("source").eqNullSafe(source), float(value))
    return weight.otherwise(0.0)


def _compute_sampling_rates(
    sources: DataFrame, scale: float, all_wanted: bool
) -> tuple[DataFrame, float]:
    """Return the positive per-source sampling rates (mean copies per document) and an upper bound on them."""
    size, weight = col("size"), col("weight")
    [totals] = (
        sources.filter(size > 0)
        .agg(F.sum(size), F.sum(weight), F.max(weight / size))
        .fillna(0)
        .collect()
    )
    total_size, total_weight, max_weight_per_size = totals
    size_per_weight = scale * total_size / total_weight if total_weight else 0.0
    rate = when(size > 0, size_per_weight * weight / size).when(
        (weight > 0) | lit(all_wanted), float(scale)
    )
    return sources.select("source", rate.alias("rate")).filter(col("rate") > 0), max(
        scale, size_per_weight * max_weight_per_size
    )


def _build_poisson_cdfs(rates: DataFrame) -> DataFrame:
    """Build each source's Poisson CDF as a `cumulative` array that starts at the count `least`.

    Uses the recurrence p(k) / p(k - 1) = rate / k in log space, since exp(-rate) underflows for large rates.
    """
    rate, count = col("rate"), col("count")
    half_width = _TAIL_WIDTH * (sqrt(rate) + 1)
    support = sequence(
        greatest(floor(rate - half_width), lit(0)), ceil(rate + half_width)
    )
    counts = rates.withColumn("count", explode(support))
    source_window = Window.partitionBy("source")
    running_window = source_window.orderBy("count")
    log_masses = counts.withColumn(
        "log_mass", F.sum(log(rate / greatest(count, lit(1)))).over(running_window)
    )
    masses = log_masses.withColumn(
        "mass", exp(col("log_mass") - F.max("log_mass").over(source_window))
    )
    cdfs = masses.withColumn(
        "cumulative",
        F.sum("mass").over(running_window) / F.sum("mass").over(source_window),
    )
    cumulative = sort_array(collect_list("cumulative"))
    return cdfs.groupBy("source").agg(
        F.min("count").alias("least"), cumulative.alias("cumulative")
    )


def _replicate(documents: DataFrame, repartition: bool) -> DataFrame:
    last_copy = col("count") - 1
    chunks = documents.withColumn(
        "lot",
        explode(
            when(last_copy >= 0, sequence(lit(0), last_copy, lit(COPIES_PER_TASK)))
        ),
    )
    if repartition:
        chunks = chunks.repartition(
            int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions")),
            "draw",
            "lot",
        )
    return chunks.withColumn(
        "copy",
        explode(sequence("lot", least(col("lot") + COPIES_PER_TASK - 1, last_copy))),
    )

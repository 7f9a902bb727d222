"""Train score calibration and reranking models on relevance judgments, and apply them to stored hits."""

import math
from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    exp,
    get,
    greatest,
    lit,
    log,
    log1p,
    signum,
    stddev_pop,
)

from pagequarry.concurrency import run_concurrently
from pagequarry.frames import assign_fold
from pagequarry.functions.numbers import finite_or_null, is_finite
from pagequarry.functions.vectors import l2_normalize
from pagequarry.operators.relevance import PAIR_KEYS, flag_relevant
from pagequarry.operators.search.exact import rank_hits
from pagequarry.operators.vectors import score_pairs

# Caps the log odds when all labels are the same, where the true optimum is infinite.
_MAX_LOG_ODDS = 40.0


class LogisticModel(NamedTuple):
    """A logistic model: the log odds of relevance are the intercept plus the weighted sum of the features."""

    intercept: float
    weights: list[float]

    def probability(self, features: Column) -> Column:
        log_odds = sum(
            (features[i] * weight for i, weight in enumerate(self.weights)),
            lit(self.intercept),
        )
        return 1 / (1 + exp(-log_odds))


def build_calibration_examples(hits: DataFrame, judgments: DataFrame) -> DataFrame:
    """Return the hits that have a finite similarity, labelled with `is_relevant`."""
    return flag_relevant(
        hits.filter(is_finite(col("similarity"))), judgments, long_lists=True
    )


def fit_calibration(examples: DataFrame) -> LogisticModel:
    """Fit an unregularized logistic regression of relevance on similarity (Platt, 1999) to materialized examples."""
    n, n_relevant, mean, stddev = examples.agg(
        count("*"),
        count_if(col("is_relevant") == 1),
        avg("similarity"),
        stddev_pop("similarity"),
    ).first()
    if not stddev or n_relevant in (0, n):
        return _base_rate_model(n_relevant, n, features=1)
    standardized = array((col("similarity") - mean) / stddev)
    intercept, [slope] = _fit_logistic(
        examples.withColumn("features", standardized), tol=1e-12
    )
    return LogisticModel(intercept - slope * mean / stddev, [slope / stddev])


def calibrate(hits: DataFrame, model: LogisticModel) -> DataFrame:
    """Add each hit's probability of being relevant."""
    return hits.withColumn(
        "probability", model.probability(array(col("similarity").cast("double")))
    )


def build_candidate_features(
    hits: DataFrame, queries: DataFrame, pages: DataFrame
) -> DataFrame:
    """Return old_rank and `features` for each distinct pair, including indicators for missing scores and vectors."""
    candidates = hits.groupBy(*PAIR_KEYS).agg(
        F.min("rank").alias("old_rank"),
        F.max(finite_or_null(col("similarity"))).alias("stored"),
    )
    unit_vectors = (
        df.withColumn("embedding", l2_normalize(col("embedding")))
        for df in (queries, pages)
    )
    features = array(
        *(
            coalesce(feature.cast("double"), lit(0.0))
            for feature in _candidate_feature_columns()
        )
    )
    scored = score_pairs(candidates, *unit_vectors, "cosine", "left")
    return scored.select(*PAIR_KEYS, "old_rank", features.alias("features"))


def train_reranker(examples: DataFrame, n_folds: int = 2) -> list[LogisticModel]:
    """Train one model per query fold, each on the other folds.

    `examples` should be materialized candidates labelled with `is_relevant`.
    """
    query_fold = assign_fold("query_id", n_folds)
    fold_counts = (
        examples.groupBy(query_fold).agg(F.sum("is_relevant"), count("*")).collect()
    )

    def train_fold(fold: int) -> LogisticModel:
        n_relevant, n = (
            sum(row[column] for row in fold_counts if row[0] != fold)
            for column in (1, 2)
        )
        if n_relevant in (0, n):
            return _base_rate_model(n_relevant, n, len(_candidate_feature_columns()))
        return _fit_logistic(
            examples.filter(query_fold != fold), regParam=1e-3, maxIter=25, tol=1e-3
        )

    return run_concurrently(
        examples.sparkSession, [partial(train_fold, fold) for fold in range(n_folds)]
    )


def rerank(
    candidates: DataFrame, models: Sequence[LogisticModel], k: int = 10
) -> DataFrame:
    """Return each query's top `k` candidates by out-of-fold predicted probability of relevance."""
    scores = array(*(model.probability(col("features")) for model in models))
    scored = candidates.withColumn(
        "score", get(scores, assign_fold("query_id", len(models)))
    )
    return rank_hits(scored.drop("features"), k, "score")


def _candidate_feature_columns() -> list[Column]:
    stored_score = col("stored")
    cosine = finite_or_null(col("cosine"))
    log_rank = log(greatest("old_rank", lit(1)))
    # Apply a signed log transform so that an outlier of any size stays finite and cannot dominate the fit.
    log_score = signum(stored_score) * log1p(F.abs(stored_score))
    return [
        log_score,
        stored_score.isNull(),
        log_rank,
        cosine,
        cosine.isNull() | (cosine == 0),
    ]


def _fit_logistic(examples: DataFrame, **params: float) -> LogisticModel:
    training = examples.select(
        col("is_relevant").alias("label"), array_to_vector("features").alias("features")
    )
    model = LogisticRegression(**params).fit(training)
    return LogisticModel(model.intercept, model.coefficients.toArray().tolist())


def _base_rate_model(n_relevant: int, n: int, features: int) -> LogisticModel:
    if 0 < n_relevant < n:
        return LogisticModel(math.log(n_relevant / (n - n_relevant)), [0.0] * features)
    return LogisticModel(
        _MAX_LOG_ODDS if n_relevant else -_MAX_LOG_ODDS, [0.0] * features
    )

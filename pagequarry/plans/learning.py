"""Jobs that train and save models, and jobs that apply saved models to new data."""

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import DecisionTreeClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg

from pagequarry.errors import InputError, OutputError
from pagequarry.operators import region_classifier, relevance_models
from pagequarry.operators.balance import top_k_per_group
from pagequarry.operators.clustering import (
    Projection,
    principal_components,
    project_vectors,
)
from pagequarry.operators.relevance import flag_relevant
from pagequarry.operators.vectors import usable_vectors
from pagequarry.plans import JobMetrics, report
from pagequarry.sources import tables
from pagequarry.sources.datasets import write_with_metrics, write_parquet
from pagequarry.sources.filesystem import find, holds, join
from pagequarry.sources.scratch import materialize


def learn_projection(
    spark: SparkSession,
    page_vectors: str,
    model: str,
    dimensions: int,
    components: int = 16,
) -> JobMetrics:
    """Fit PCA on the valid page vectors, and save the mean and principal components."""
    pages_df = usable_vectors(tables.read_page_vectors(spark, page_vectors), dimensions)
    projection = principal_components(pages_df, dimensions, components)
    _write_parameters(
        spark,
        {name: values.tolist() for name, values in projection._asdict().items()},
        model,
    )
    return report(
        "projection",
        components=len(projection.directions),
        variance_kept=float(projection.variances.sum()),
    )


def apply_projection(
    spark: SparkSession, vectors: str, model: str, output: str
) -> JobMetrics:
    """Project valid page or query vectors onto the saved principal components, and write the result."""
    projection = Projection(
        *map(np.array, tables.read_columns(spark, model, *Projection._fields).first())
    )
    valid_df = usable_vectors(
        tables.read_table(spark, vectors, "embedding"), len(projection.mean)
    )
    return report(
        "projecting", rows=write_parquet(project_vectors(valid_df, projection), output)
    )


def learn_region_categories(spark: SparkSession, pages: str, output: str) -> JobMetrics:
    """Write a region classifier and its held-out predictions to a new folder, and report accuracy per category."""
    if holds(spark, output, "*"):
        raise OutputError(f"{output} is not empty, and a saved model is never replaced")
    pages_df = tables.read_layout_pages(spark, pages, "annotated_at")
    features_df = materialize(
        region_classifier.region_features(pages_df), "region-features"
    )
    trees = region_classifier.train_trees(features_df)
    for fold, tree in enumerate(trees):
        tree.save(join(output, "model", f"fold-{fold:03d}-of-{len(trees):03d}"))
    predictions_df = region_classifier.predict_categories(features_df, trees)
    accuracy = write_with_metrics(
        predictions_df,
        join(output, "predictions"),
        **region_classifier.accuracy_by_category(),
    )
    return report("region classifier", accuracy=accuracy)


def label_regions(
    spark: SparkSession, pages: str, model: str, output: str
) -> JobMetrics:
    """Write the predicted category and confidence for every current region with a valid box, labelled or not."""
    fold_paths = find(spark, model, "fold-*-of-*")
    if not fold_paths or len(fold_paths) != int(fold_paths[0].rpartition("-")[2]):
        raise InputError(f"{model} does not hold a complete model")
    trees = [DecisionTreeClassificationModel.load(path) for path in fold_paths]
    features_df = region_classifier.region_features(
        tables.read_layout_pages(spark, pages, "annotated_at")
    )
    predictions_df = region_classifier.predict_categories(features_df, trees)
    return report("region labelling", regions=write_parquet(predictions_df, output))


def learn_calibration(
    spark: SparkSession, results: str, judgments: str, output: str
) -> JobMetrics:
    """Fit a calibration curve, and write model (intercept and slope) and probabilities (per hit) under `output`."""
    hits_df = tables.read_hits(spark, results)
    judgments_df = tables.read_judgments(spark, judgments)
    examples_df = materialize(
        relevance_models.build_calibration_examples(hits_df, judgments_df),
        "scored-hits",
    )
    calibrator = relevance_models.fit_calibration(examples_df)
    _write_parameters(spark, calibrator._asdict(), join(output, "model"))
    n_hits = write_parquet(
        relevance_models.calibrate(examples_df, calibrator),
        join(output, "probabilities"),
    )
    return report(
        "calibration",
        hits=n_hits,
        intercept=calibrator.intercept,
        slope=calibrator.weights[0],
    )


def learn_reranker(
    spark: SparkSession,
    results: str,
    judgments: str,
    query_vectors: str,
    page_vectors: str,
    output: str,
    k: int = 10,
) -> JobMetrics:
    """Write a reranking model and its held-out results under `output`, and report mean precision before and after."""
    candidates_df = _load_candidate_features(
        spark, results, query_vectors, page_vectors
    )
    examples_df = materialize(
        flag_relevant(candidates_df, tables.read_judgments(spark, judgments)),
        "candidates",
    )
    models = relevance_models.train_reranker(examples_df)
    _write_parameters(
        spark, {"folds": [model._asdict() for model in models]}, join(output, "model")
    )
    write_parquet(
        relevance_models.rerank(examples_df, models, k), join(output, "results")
    )
    return report(
        "reranker",
        precision_before=_mean_precision(
            top_k_per_group(examples_df, ["query_id"], ["old_rank"], k)
        ),
        precision_after=_mean_precision(spark.read.parquet(join(output, "results"))),
    )


def rerank_results(
    spark: SparkSession,
    results: str,
    query_vectors: str,
    page_vectors: str,
    model: str,
    output: str,
    k: int = 10,
) -> JobMetrics:
    """Rerank candidates with a saved model, and write the top `k` per query. No judgments are needed."""
    folds = tables.read_columns(spark, model, "folds").first().folds
    models = [relevance_models.LogisticModel(**fold.asDict()) for fold in folds]
    candidates_df = _load_candidate_features(
        spark, results, query_vectors, page_vectors
    )
    return report(
        "reranking",
        hits=write_parquet(relevance_models.rerank(candidates_df, models, k), output),
    )


def _load_candidate_features(
    spark: SparkSession, results: str, query_vectors: str, page_vectors: str
) -> DataFrame:
    queries_df = tables.read_query_vectors(spark, query_vectors)
    pages_df = tables.read_page_vectors(spark, page_vectors)
    return relevance_models.build_candidate_features(
        tables.read_hits(spark, results), queries_df, pages_df
    )


def _mean_precision(hits_df: DataFrame) -> float | None:
    return (
        hits_df.groupBy("query_id")
        .agg(avg("is_relevant").alias("precision"))
        .agg(avg("precision"))
        .first()[0]
    )


def _write_parameters(
    spark: SparkSession, parameters: dict[str, object], path: str
) -> None:
    write_parquet(spark.createDataFrame(pa.Table.from_pylist([parameters])), path)

"""Predict a region's layout category from its geometry.

Pages are hashed into folds, and each fold is scored by a decision tree trained on the other folds. These out-of-fold
predictions can be compared with stored labels without label leakage. New pages also hash into a fold, so the same
trees can score them.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    DecisionTreeClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    avg,
    coalesce,
    col,
    explode,
    lit,
    try_divide,
    when,
)

from pagequarry.concurrency import run_concurrently
from pagequarry.frames import select_constants, assign_fold, union_by_name
from pagequarry.functions.geometry import Box, is_valid_box
from pagequarry.functions.numbers import finite_or_null
from pagequarry.operators.regions import (
    CATEGORIES,
    get_current_regions,
    is_known_category,
)

# Tells MLlib the number of classes, which avoids an extra pass over the labels.
_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": len(CATEGORIES)}}


def region_features(pages: DataFrame) -> DataFrame:
    """Return image_id, position, category_id and `features` for every current region with a valid box."""
    features = array(
        *(coalesce(finite_or_null(feature), lit(0.0)) for feature in _feature_columns())
    )
    regions = get_current_regions(pages, ["bbox", "category_id", "area"]).filter(
        is_valid_box(col("bbox"))
    )
    return regions.select(
        "image_id", "position", "category_id", features.alias("features")
    )


def train_trees(
    regions: DataFrame, folds: int = 2, depth: int = 6
) -> list[DecisionTreeClassificationModel]:
    """Train one tree per fold on materialized `region_features`. An empty training set gives uniform probabilities."""
    examples = regions.filter(is_known_category(col("category_id")))
    label = (col("category_id") - 1).alias("label", metadata=_LABEL_METADATA)

    def train_fold(fold: int) -> DecisionTreeClassificationModel:
        train_df = examples.filter(assign_fold("image_id", folds) != fold)
        if train_df.isEmpty():
            zero_features = lit([0.0] * len(_feature_columns())).alias("features")
            train_df = select_constants(
                regions.sparkSession,
                explode(lit(list(CATEGORIES))).alias("category_id"),
                zero_features,
            )
        classifier = DecisionTreeClassifier(
            maxDepth=depth, minInstancesPerNode=5, maxBins=64, seed=0
        )
        return classifier.fit(
            train_df.select(label, array_to_vector("features").alias("features"))
        )

    return run_concurrently(
        regions.sparkSession, [partial(train_fold, fold) for fold in range(folds)]
    )


def predict_categories(
    regions: DataFrame, trees: Sequence[DecisionTreeClassificationModel]
) -> DataFrame:
    """Replace `features` with the most probable category and its probability as `confidence`."""
    vectors = regions.withColumn("features", array_to_vector("features"))
    scored = union_by_name(
        tree.transform(vectors.filter(assign_fold("image_id", len(trees)) == fold))
        for fold, tree in enumerate(trees)
    )
    confidence = array_max("odds")
    return scored.withColumn("odds", vector_to_array(col("probability"))).select(
        *regions.drop("features").columns,
        array_position("odds", confidence).cast("int").alias("predicted_category"),
        confidence.alias("confidence"),
    )


def accuracy_by_category() -> dict[str, Column]:
    """Return aggregate expressions for per-category accuracy (recall) over predictions, keyed by category name."""
    actual = col("category_id")
    predicted = col("predicted_category")
    return {
        name: avg(when(actual == cat_id, (predicted == cat_id).cast("int")))
        for cat_id, name in CATEGORIES.items()
    }


def _feature_columns() -> list[Column]:
    box = Box.of(col("bbox"))
    return [
        *box,
        box.right,
        box.bottom,
        box.area,
        try_divide(box.width, box.height),
        try_divide("area", box.area),
    ]

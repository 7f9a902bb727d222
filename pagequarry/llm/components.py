"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Each step is an aggregation and a lookup join, so no task has to hold all the edges of a node. Each iteration is
checkpointed to shared storage, so losing an executor costs at most that iteration.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from pagequarry.operators.balance import lookup
from pagequarry.sources.scratch import materialize


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return `node` and `root`, the minimum node of its component, for every non-root node that has an edge.

    `input_edges` has two integer columns. Edge direction, duplicate edges and self-loops are ignored.
    """
    src, dst = input_edges.columns
    edges = input_edges.select(
        greatest(src, dst).alias("node"), least(src, dst).alias("root")
    )
    edges = materialize(edges.filter(col("node") != col("root")).distinct(), "edges")
    while not _is_star_forest(edges):
        edges = materialize(
            _small_star(materialize(_large_star(edges), "edges")), "edges"
        )
    return edges


def min_per_component(nodes: DataFrame, edges: DataFrame, value_col: str) -> DataFrame:
    """Replace `value_col` with its minimum over each node's component. `nodes` must have one row per `node`."""
    labelled = nodes.join(connected_components(edges), "node", "left").withColumn(
        "root", coalesce("root", "node")
    )
    labelled = materialize(labelled, "rooted-nodes")
    min_values = labelled.groupBy("root").agg(F.min(value_col).alias(value_col))
    return lookup(labelled.drop(value_col), min_values, ["root"]).select(*nodes.columns)


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_by_root = _min_neighbours(edges).withColumnRenamed("node", "root")
    return lookup(edges, min_by_root, ["root"]).select(
        "node", coalesce("least", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    new_src = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    joined = lookup(edges, _min_neighbours(edges), ["node"])
    return joined.select(new_src.alias("node"), col("least").alias("root")).distinct()


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence: every node that points to a smaller node has no other edge."""
    endpoints = edges.select(
        posexplode(array("root", "node")).alias("points_down", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("points_down").alias("points_down"), count("*").alias("n_links")
    )
    return degrees.filter((col("points_down") == 1) & (col("n_links") > 1)).count() == 0

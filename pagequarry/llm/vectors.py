"""Validation of embeddings before similarity comparison."""

from pyspark.sql import Column
from pyspark.sql.functions import array_max, array_min, coalesce, lit, size

from pagequarry.functions.vectors import is_valid_vector


def is_finite_nonzero(vector: Column) -> Column:
    """Return whether all elements are finite and at least one is nonzero. The result is never null."""
    is_nonzero = (array_max(vector) != 0) | (array_min(vector) != 0)
    return coalesce(is_valid_vector(vector, size(vector)) & is_nonzero, lit(False))

"""Arithmetic and checks on embeddings stored as arrays. Sums are taken in double precision."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_max,
    array_repeat,
    array_size,
    arrays_zip,
    get,
    greatest,
    least,
    lit,
    size,
    sqrt,
    transform,
    when,
    zip_with,
)

from pagequarry.functions.binding import let

# Least divisors: for a vector's length when scaling it, and for the mask's sum when pooling tokens.
MIN_NORM = 1e-12
MIN_MASK_SUM = 1e-9


def has_elements(vector: Column) -> Column:
    """Whether the vector is neither null nor empty. Never null."""
    return vector.isNotNull() & (size(vector) > 0)


def is_valid_vector(vector: Column, dimensions: int) -> Column:
    """Whether the vector has exactly `dimensions` elements, all finite. Never null."""
    return vector.isNotNull() & (size(vector) == dimensions) & _all_finite(vector)


def vector_status(vector: Column, dimensions: int) -> Column:
    """'ok' for a usable vector, otherwise its first fault: 'missing', 'wrong_length' or 'not_finite'."""
    return (
        when(~has_elements(vector), "missing")
        .when(size(vector) != dimensions, "wrong_length")
        .when(~_all_finite(vector), "not_finite")
        .otherwise("ok")
    )


def dot_product(left: Column, right: Column) -> Column:
    """The inner product over the shorter vector's length, as a float.

    It is 0 if either vector is null or empty, and null if an element that takes part is null.
    """
    products = zip_with(left, right, lambda a, b: a.cast("double") * b)
    shared = F.slice(products, 1, least(size(left), size(right)))
    return (
        when(left.isNull() | right.isNull(), 0.0)
        .otherwise(array_sum(shared))
        .cast("float")
    )


def l2_norm(vector: Column) -> Column:
    """The Euclidean length."""
    return sqrt(
        aggregate(vector, lit(0.0), lambda total, x: total + x.cast("double") * x)
    )


def l2_normalize(vector: Column, norm: Column | None = None) -> Column:
    """The vector scaled to unit length, as floats. A zero vector stays zero. Pass its `norm` if that is at hand."""
    if norm is None:
        return let(vector, lambda own: l2_normalize(own, l2_norm(own)))
    return _divide(vector, greatest(norm, lit(MIN_NORM))).cast("array<float>")


def mean_pooling(tokens: Column, mask: Column) -> Column:
    """The mean of an array of equally long vectors, weighted by a mask, as doubles.

    An all-zero mask gives zeros, and no vectors give null.
    """

    def add(total: Column, token: Column) -> Column:
        weighted = zip_with(
            total,
            token["vector"],
            lambda so_far, x: so_far + x.cast("double") * token["weight"],
        )
        return when(token["weight"] == 0, total).otherwise(weighted)

    zeros = array_repeat(lit(0.0), array_size(get(tokens, 0))).cast("array<double>")
    sums = aggregate(
        arrays_zip(tokens.alias("vector"), mask.alias("weight")), zeros, add
    )
    return _divide(sums, greatest(array_sum(mask), lit(MIN_MASK_SUM)))


def array_sum(numbers: Column) -> Column:
    """The sum of an array's elements, from first to last."""
    return aggregate(numbers, lit(0.0), lambda total, x: total + x)


def _divide(vector: Column, divisor: Column) -> Column:
    return let(divisor, lambda by: transform(vector, lambda x: x / by))


def _all_finite(vector: Column) -> Column:
    # No lambda, so that filters stay in generated code. `array_contains` is null when it misses in an array that has
    # a null, and NaN is the greatest number.
    return array_contains(vector, -math.inf).eqNullSafe(False) & (
        array_max(vector) < math.inf
    )

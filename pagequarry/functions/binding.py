"""Let-bindings for reusing a value within a column expression."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, get, transform


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once per row.

    Otherwise, Spark re-evaluates an expression referenced in a higher-order function's lambda for every element.
    """
    return get(transform(array(value), body), 0)

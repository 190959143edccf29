"""Array expressions. Long ones are built as SQL strings so they need only one JVM call."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def array_of(exprs: Iterable[str], element_type: str = "double") -> Column:
    """Build an array column from SQL expressions, which may be aggregates."""
    return F.expr(f"cast(array({', '.join(exprs)}) as array<{element_type}>)")


def long_array(values: Iterable[int]) -> Column:
    """Build an ``array<bigint>`` literal."""
    return array_of(map(str, values), "bigint")


def dot(left: Column | str, right: Column | str) -> Column:
    """Compute the dot product of two arrays in double precision."""
    products = F.zip_with(left, right, lambda x, y: x.cast("double") * y)
    return F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)

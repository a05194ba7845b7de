"""Arithmetic on array columns.

The general forms take arrays of any length. The ``fixed_`` forms take column names and a known length,
and expand to plain arithmetic that stays inside generated code; use them on large joins.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from millrace.functions.scalars import ColumnOrName, as_column, holds, is_finite


def dot(left: ColumnOrName, right: ColumnOrName) -> Column:
    """The dot product, accumulated in double precision."""
    products = F.zip_with(left, right, lambda a, b: a.cast("double") * b)
    return F.aggregate(products, F.lit(0.0), lambda total, product: total + product)


def norm(vector: ColumnOrName) -> Column:
    """The Euclidean length. It neither overflows nor underflows for finite components."""
    return F.aggregate(
        vector, F.lit(0.0), lambda length, component: F.hypot(length, component)
    )


def divide_by_scalar(vector: ColumnOrName, divisor: Column) -> Column:
    """Every component divided by a number, which is evaluated once and not per component."""
    return F.zip_with(
        vector, F.array_repeat(divisor, F.size(vector)), lambda a, b: F.try_divide(a, b)
    )


def is_nonzero(vector: ColumnOrName) -> Column:
    """Whether any component differs from zero."""
    return F.exists(vector, lambda component: component != 0)


def unit(vector: ColumnOrName) -> Column:
    """The vector scaled to length 1; null for a zero vector."""
    return F.when(is_nonzero(vector), divide_by_scalar(vector, norm(vector)))


def cosine(left: ColumnOrName, right: ColumnOrName) -> Column:
    """The cosine of the angle between two vectors; null if either is zero."""
    return F.try_divide(dot(left, right), norm(left) * norm(right))


def add_vectors(left: ColumnOrName, right: ColumnOrName) -> Column:
    """The sum of two vectors."""
    return F.zip_with(left, right, lambda a, b: a + b)


def is_valid_vector(vector: ColumnOrName, length: int) -> Column:
    """Whether the array holds exactly ``length`` finite numbers. Never null."""
    return holds(
        (F.size(vector) == length)
        & F.forall(as_column(vector), lambda component: is_finite(component))
    )


def fixed_length_dot(left: str, right: str, length: int) -> Column:
    """The dot product of two named columns."""
    return F.expr(
        " + ".join(f"get({left}, {i}) * get({right}, {i})" for i in range(length))
    )


def fixed_length_sum(vector: str, length: int) -> Column:
    """An aggregate: the component-wise sum of a named column, combined on the map side."""
    return F.expr(
        "array(" + ", ".join(f"sum(get({vector}, {i}))" for i in range(length)) + ")"
    )

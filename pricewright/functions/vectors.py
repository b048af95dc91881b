"""Column expressions for feature vectors stored as plain array columns."""

import math
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_max,
    array_min,
    array_repeat,
    coalesce,
    greatest,
    least,
    lit,
    split,
    sqrt,
    transform,
    when,
    zip_with,
)

from pricewright.functions.numbers import finite_or_default, is_finite


def literal_array(values: Iterable[float], element_type: str = "double") -> Column:
    """Build an array literal, passed to Spark as a single string to avoid one JVM call per element."""
    serialized = ",".join(map(str, values))
    return (split(lit(serialized), ",") if serialized else array()).cast(
        f"array<{element_type}>"
    )


def constant_vector(dim: int, value: float = 0.0) -> Column:
    """Build a constant vector to use as a placeholder for a missing input."""
    return array_repeat(lit(float(value)), dim)


def sanitize_vector(vector: Column, bound: float = 1e6) -> Column:
    """Replace null and non-finite elements with 0, and clamp the rest to [-bound, bound]."""
    return transform(
        vector,
        lambda x: greatest(
            lit(-bound), least(lit(bound), finite_or_default(x.cast("double"), 0.0))
        ),
    )


def is_finite_nonzero(vector: Column) -> Column:
    """Return whether all elements are non-null and finite, and at least one is nonzero. Never returns null."""
    max_abs = greatest(array_max(vector), -array_min(vector))
    # When there is no match, `array_contains` returns null if and only if the array contains a null.
    has_no_nulls = array_contains(vector, lit(math.inf).cast("float")).isNotNull()
    return coalesce(has_no_nulls & is_finite(max_abs) & (max_abs > 0), lit(False))


def dot(left: Column, right: Column) -> Column:
    """Compute the dot product of two vectors of equal length."""
    return aggregate(
        zip_with(left, right, lambda x, y: x * y), lit(0.0), lambda acc, x: acc + x
    )


def l2_norm(vector: Column) -> Column:
    """Compute the Euclidean norm in double precision; null if any element is null or non-finite."""
    return aggregate(
        vector,
        lit(0.0),
        _add_square,
        lambda sum_squares: sqrt(finite_or_default(sum_squares)),
    )


def l2_normalize(vector: Column) -> Column:
    """Scale a vector to unit length. Zero vectors are unchanged, and the result is null if `l2_norm` is null."""

    def divide_by_norm(sum_squares: Column) -> Column:
        unit_vector = transform(vector, lambda x: x / sqrt(sum_squares))
        return when(sum_squares == 0, vector.cast("array<double>")).when(
            is_finite(sum_squares), unit_vector
        )

    return aggregate(vector, lit(0.0), _add_square, divide_by_norm)


def _add_square(acc: Column, x: Column) -> Column:
    return acc + x.cast("double") * x.cast("double")

"""Column expressions on vectors. All arithmetic is in double precision."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_repeat,
    coalesce,
    exists,
    forall,
    lit,
    size,
    sqrt,
    transform,
    zip_with,
)


def is_valid_vector(vector: Column | str) -> Column:
    """Check that a vector is non-null, non-empty and non-zero, with no null or non-finite values."""
    all_finite = forall(vector, lambda x: F.abs(x) < float("inf"))
    return coalesce(all_finite & exists(vector, lambda x: x != 0), lit(False))


def euclidean_distance(a: Column | str, b: Column | str) -> Column:
    """Return the Euclidean distance between two vectors of the same dimension."""
    return _l2_norm(zip_with(a, b, lambda x, y: x.cast("double") - y.cast("double")))


def direction(vector: Column | str) -> Column:
    """L2-normalize a valid vector, applying max-abs scaling first to avoid overflow when squaring."""
    scaled = _divide_by_scalar(vector, array_max(transform(vector, lambda x: F.abs(x))))
    return _divide_by_scalar(scaled, _l2_norm(scaled))


def _l2_norm(vector: Column) -> Column:
    return sqrt(aggregate(vector, lit(0.0), lambda acc, x: acc + x * x))


def _divide_by_scalar(vector: Column | str, divisor: Column) -> Column:
    # Referencing the divisor inside a lambda would re-evaluate it for every element.
    divisors = array_repeat(divisor.cast("double"), size(vector))
    return zip_with(vector, divisors, lambda x, y: x / y)

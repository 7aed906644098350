"""Statistics over short numeric arrays, such as one user's daily counts."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    ceil,
    floor,
    lit,
    sequence,
    size,
    sort_array,
    transform,
    zip_with,
)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` uses it inside a loop."""
    return transform(array(value), func)[0]


def index_range(count: Column | int) -> Column:
    """Return the array of indices from 0 to ``count - 1``. ``count`` must be at least 1."""
    return sequence(lit(0), lit(count - 1))


def total(values: Column) -> Column:
    """Return the sum of the array as a double."""
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def add(left: Column, right: Column) -> Column:
    """Return the element-wise sum of two arrays."""
    return zip_with(left, right, lambda a, b: a + b)


def subtract(left: Column, right: Column) -> Column:
    """Return the element-wise difference of two arrays."""
    return zip_with(left, right, lambda a, b: a - b)


def mean_line(values: Column, length: int) -> Column:
    """Return an array with the mean of the values repeated ``length`` times."""
    return array_repeat(total(values) / length, length)


def least_squares_line(values: Column, length: int) -> Column:
    """Fit a least-squares line to the values and return the fitted value at each index."""
    if length < 2:
        return mean_line(values, length)
    mean_index = (length - 1) / 2
    index_sum_of_squares = length * (length**2 - 1) / 12
    slope = (
        total(transform(values, lambda y, i: (i - mean_index) * y))
        / index_sum_of_squares
    )
    return bind_once(
        array(total(values) / length, slope),
        lambda coeffs: transform(
            index_range(length), lambda i: coeffs[0] + coeffs[1] * (i - mean_index)
        ),
    )


def lagged_product(values: Column, length: int, lag: Column | int) -> Column:
    """Return the sum of ``values[i] * values[i + lag]``. ``lag`` must be less than ``length``."""
    return aggregate(
        index_range(length - lag),
        lit(0.0),
        lambda acc, i: acc + values[i] * values[i + lag],
    )


def quantile(values: Column, probability: float) -> Column:
    """Return the exact quantile of a non-empty array, using linear interpolation."""

    def interpolate(sorted_values: Column) -> Column:
        position = (size(sorted_values) - 1) * probability
        lower = floor(position).cast("int")
        upper = ceil(position).cast("int")
        return sorted_values[lower] + (sorted_values[upper] - sorted_values[lower]) * (
            position - lower
        )

    return bind_once(sort_array(values), interpolate)

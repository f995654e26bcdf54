"""Numeric expressions: strict parsing, size buckets, stable moments and deterministic sampling."""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    expr,
    floor,
    least,
    lit,
    log2,
    shiftright,
    shiftrightunsigned,
    when,
    xxhash64,
)

# Spark's casts also accept padding, type suffixes and words such as "nan"; these patterns reject them.
_INTEGER_TEXT = r"\A[+-]?[0-9]+\z"
_NUMBER_TEXT = r"\A[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"


def is_finite(value: Column | str) -> Column:
    """Return whether ``value`` is finite: false for NaN and infinities, null for null input."""
    return F.abs(value) <= sys.float_info.max


def parse_integer(text: Column) -> Column:
    """Parse optionally signed ASCII digits as a 64-bit integer. Return null if invalid or out of range."""
    return when(text.rlike(_INTEGER_TEXT), text.try_cast("bigint"))


def parse_number(text: Column) -> Column:
    """Parse a finite decimal number with an optional exponent. Return null if invalid."""
    number = text.try_cast("double")
    return when(text.rlike(_NUMBER_TEXT) & is_finite(number), number)


def power_of_two_floor(value: Column) -> Column:
    """Round an integer down to a power of two, or return 0 if it is not positive."""
    # The logarithm only estimates the nearest power; an integer comparison makes the result exact.
    exponent = least(floor(log2(value) + 0.5), lit(62)).cast("int")
    nearest = call_function("shiftleft", lit(1).cast("bigint"), exponent)
    lower = shiftright(nearest, 1)
    return (
        when(value <= 0, 0).when(value < nearest, lower).when(value >= nearest, nearest)
    )


def stable_mean(column: str) -> Column:
    """Return a mean aggregate that is exact for a constant column."""
    return expr(
        f"if(min({column}) = max({column}), double(min({column})), avg({column}))"
    )


def stable_stdev(column: str) -> Column:
    """Return a population standard deviation aggregate that is exactly 0 for a constant column.

    Merging partial moments can leave a tiny nonzero rounding error, which a scaler would divide by.
    """
    return expr(f"if(min({column}) = max({column}), 0d, stddev_pop({column}))")


def deterministic_uniform(key: Column | str, salt: str, seed: int) -> Column:
    """Return a pseudorandom number in [0, 1) that depends only on the key, salt and seed.

    Unlike ``rand``, it gives a row the same value after a task retry or repartitioning. Different
    salts produce independent values.
    """
    hashed = xxhash64(lit(f"{salt}:{seed}"), key)
    return shiftrightunsigned(hashed, 11) / float(1 << 53)

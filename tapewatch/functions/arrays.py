"""General helpers for array expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once no matter how often ``func`` references it."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def array_sum(values: Column) -> Column:
    """Return the sum of an integer array, or 0 if it is empty."""
    return F.aggregate(values, F.lit(0).cast("long"), lambda acc, value: acc + value)


def prefix_sums(values: Column) -> Column:
    """Return the prefix sums of an integer array, with a leading 0.

    Uses a Hillis-Steele scan, because appending to an accumulator would be quadratic.
    """

    def scan_step(sums: Column, offset: Column) -> Column:
        return F.transform(
            sums, lambda total, i: total + F.coalesce(F.get(sums, i - offset), F.lit(0))
        )

    exponents = F.sequence(F.lit(0), F.floor(F.log2(F.size(values) + 1)))
    offsets = F.transform(exponents, lambda exponent: F.pow(2, exponent).cast("int"))
    return F.aggregate(
        offsets, F.array_prepend(values, F.lit(0).cast("long")), scan_step
    )


def unpack(packed: Column, width: int, build_item: Callable[..., Column]) -> Column:
    """Split a flat array into chunks of ``width`` values and map each with ``build_item(index, *values)``."""
    slots = F.slice(packed, 1, (F.size(packed) / width).cast("int"))
    return F.transform(
        slots,
        lambda _, index: build_item(
            index, *(packed[index * width + offset] for offset in range(width))
        ),
    )

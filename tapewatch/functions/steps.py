"""Helpers for splitting large expressions into chained projections that support Spark codegen and JIT compilation."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tapewatch.functions.arrays import bind_once


class Projection(dict[str, Column]):
    """A mapping of column names to expressions for a single projection."""

    def __init__(self, name: str):
        self._name = name

    def __call__(self, value: Column) -> Column:
        """Add ``value`` to this projection and return a column reference for use in later projections."""
        self[name := f"_{self._name}_{len(self)}"] = value
        return F.col(name)


def unfused(value: Column) -> Column:
    """Wrap a nullable ``value`` so that its projection is compiled separately, as many short methods.

    Whole-stage codegen fuses adjacent projections into one method, which the JVM will not JIT-compile if it is too
    large. A projection containing a higher-order function is never fused, even if, as here, the function is a no-op.
    """
    return F.coalesce(value, bind_once(F.lit(None), lambda x: x))

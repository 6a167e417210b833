"""Helpers for controlling Spark query execution."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, StringType, StructType

from tapewatch.settings import MAX_BROADCAST_BYTES, MAX_BROADCAST_ROWS
from tapewatch.sources.storage import checkpoint


def with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that each is evaluated only once per row.

    The optimizer inlines a column's expression into every filter that references it, so a JSON
    string could be parsed many times. A single-row generator acts as an optimization barrier.
    """
    passthrough_cols = [name for name in df.columns if name not in columns]
    fields = [column.alias(name) for name, column in columns.items()]
    return df.select(*passthrough_cols, F.inline(F.array(F.struct(*fields))))


def _estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate row size as eight bytes per column plus the length of each string, binary or nested value."""
    row_bytes = F.lit(8 * len(df.columns)).cast("long")
    for index, field in enumerate(df.schema):
        if isinstance(field.dataType, StringType | BinaryType):
            row_bytes += F.coalesce(F.octet_length(df[index]), F.lit(0))
        elif not isinstance(field.dataType, AtomicType):
            row_bytes += F.octet_length(F.to_json(F.struct(df[index])))
    return row_bytes


def prepare_lookup_table(df: DataFrame) -> DataFrame:
    """Checkpoint the lookup side of a many-to-one join, and broadcast it if it is within the row and byte limits.

    Larger tables fall back to a shuffle join, where adaptive query execution handles skewed keys.
    """
    checkpointed = checkpoint(df)
    ((row_count, size_bytes),) = checkpointed.agg(
        F.count("*"), F.sum(_estimate_row_bytes(checkpointed))
    ).collect()
    return (
        broadcast_if_small(checkpointed, row_count)
        if (size_bytes or 0) <= MAX_BROADCAST_BYTES.of(df.sparkSession)
        else checkpointed
    )


def broadcast_if_small(df: DataFrame, row_count: int) -> DataFrame:
    """Broadcast ``df`` if ``row_count`` is within the broadcast row limit.

    Use instead of ``prepare_lookup_table`` for narrow tables that are already materialized and counted.
    """
    return (
        F.broadcast(df) if row_count <= MAX_BROADCAST_ROWS.of(df.sparkSession) else df
    )


def extend_schema(df: DataFrame, columns: str) -> StructType:
    """Build the output schema for a task function that passes ``df`` through and appends ``columns`` (a DDL string)."""
    return StructType(
        df.schema.toNullable().fields + StructType.fromDDL(columns).fields
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]

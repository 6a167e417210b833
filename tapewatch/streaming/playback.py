"""Replay recorded data through the streaming jobs, for backtests and backlog processing.

Ordering depends only on the data, not on the input's storage layout or file timestamps. Rows are sorted once, then
read by a single streaming query in bounded micro-batches; see ``sources.sorted_source``.

Reusing a folder resumes the same playback, so a stopped job can simply be rerun.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapewatch.operators.execution import prepare_lookup_table
from tapewatch.settings import PLAYBACK_ROWS, estimate_task_count
from tapewatch.sources.sorted_source import SortedTableSource
from tapewatch.sources.storage import Location, ManagedFolder
from tapewatch.sources.stores import SUCCESS_MARKER_OPTIONS, find_latest_complete_folder

_MIN_FILE_ROWS = 5_000


@dataclass(frozen=True)
class Playback:
    """Recorded rows staged for a streaming job. Pass ``source`` as its input and the playback itself as ``drain``."""

    source: DataFrame


def create_playback(df: DataFrame, folder: str) -> Playback:
    """Create a playback without sorting or shuffling, for jobs that accept input in any order."""
    return _stored(df, folder, _batch_rows(df, df.count(), 0, fewest_batches=3))


def create_time_ordered_playback(
    df: DataFrame, book_column: str, time_column: str, tiebreak_column: str, folder: str
) -> Playback:
    """Create a playback ordered by ``time_column``, with batches sized for the book with the most rows.

    A trailing heartbeat closes the final windows. It is a row containing only a timestamp, which jobs use to
    advance the watermark and do not treat as data.
    """
    book_stats = df.groupBy(book_column).agg(
        F.count("*").alias("rows"), F.unix_micros(F.max(time_column)).alias("last")
    )
    total_rows, max_book_rows, max_time_us = (
        value or 0
        for value in book_stats.agg(F.sum("rows"), F.max("rows"), F.max("last")).first()
    )
    if total_rows:
        heartbeat_time = F.timestamp_micros(F.lit(max_time_us)) + F.expr(
            "interval 1 minute"
        )
        heartbeat = df.sparkSession.range(0, 1, numPartitions=1).select(
            heartbeat_time.alias(time_column)
        )
        df = df.unionByName(heartbeat, allowMissingColumns=True)
    batch_rows = _batch_rows(df, total_rows + 1, max_book_rows, fewest_batches=2)
    return _stored(
        _sorted(df, [time_column, tiebreak_column], total_rows, batch_rows),
        folder,
        batch_rows,
    )


def play_by_sequence(
    events: DataFrame, folder: str, batch_rows: int | None = None
) -> Playback:
    """Create a playback that interleaves symbols, each in ``seq`` order, with at most ``batch_rows`` rows per batch."""
    seq = F.col("seq").cast("double")
    aggregations = (
        F.min(seq).alias("_first"),
        F.max(seq).alias("_last"),
        F.count("*").alias("_rows"),
    )
    symbol_stats = prepare_lookup_table(events.groupBy("symbol").agg(*aggregations))
    total_rows, max_book_rows = (
        value or 0 for value in symbol_stats.agg(F.sum("_rows"), F.max("_rows")).first()
    )
    batch_rows = batch_rows or _batch_rows(
        events, total_rows, max_book_rows, fewest_batches=3
    )
    progress = (seq - F.col("_first")) / (F.col("_last") - F.col("_first") + 1)
    events_with_progress = events.join(symbol_stats, "symbol").select(
        *events.columns, progress.alias("_progress")
    )
    return _stored(
        _sorted(
            events_with_progress, ["_progress", "seq"], total_rows, batch_rows
        ).drop("_progress"),
        folder,
        batch_rows,
    )


def _batch_rows(
    df: DataFrame, total_rows: int, max_book_rows: int, fewest_batches: int
) -> int:
    """Return the largest batch size the cluster can handle, limited by the row count of the largest task."""
    batch_count = ceil(
        max(max_book_rows, total_rows / estimate_task_count(df))
        / PLAYBACK_ROWS.of(df.sparkSession)
    )
    return max(1, ceil(total_rows / max(batch_count, fewest_batches)))


def _sorted(
    df: DataFrame, sort_columns: Sequence[str], total_rows: int, batch_rows: int
) -> DataFrame:
    """Range-partition and sort the rows, sizing partitions so that each task reads one file per batch."""
    rows_per_file = max(_MIN_FILE_ROWS, batch_rows // estimate_task_count(df))
    return df.repartitionByRange(
        max(1, total_rows // rows_per_file), *sort_columns
    ).sortWithinPartitions(*sort_columns)


def _stored(df: DataFrame, folder: str, batch_rows: int) -> Playback:
    spark = df.sparkSession
    table_path = find_latest_complete_folder(spark, folder, "rows")
    if table_path is None:
        df.write.options(**SUCCESS_MARKER_OPTIONS).parquet(
            table_path := ManagedFolder(spark, folder, "rows").path
        )
    spark.dataSource.register(SortedTableSource)
    qualified_path = Location(spark, table_path).qualified
    schema = df.schema.toNullable()
    return Playback(
        spark.readStream.load(
            qualified_path, SortedTableSource.name(), schema, batchRows=batch_rows
        )
    )

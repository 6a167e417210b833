"""Stateful streaming operators that maintain order books over event-time windows.

Each symbol's book is kept in Spark's state store and checkpointed with the source offsets, so it is
restored on restart. Books retain all price levels and never expire. A single task processes a symbol's
rows in each micro-batch without loading them all into memory, which suits a few seconds of a live feed.
Archives are backfilled in batch mode, and backlogs are replayed in bounded micro-batches.

No events are dropped: any that cannot be applied are written in full to a side table; see ``read_unapplied_events``.
"""

import heapq
import json
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain, groupby, islice
from operator import attrgetter, itemgetter
from typing import NamedTuple

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

from tapewatch.kernels.books import STATE_SCHEMA, LevelBook, BookState
from tapewatch.operators.books import newest
from tapewatch.operators.depth import WINDOW_MS, pack_events, window_start
from tapewatch.operators.depth_replay import (
    describe_books,
    replay_windows,
    extract_two_sided_features,
)
from tapewatch.operators.execution import run_concurrently
from tapewatch.operators.replay import PACKED_BOOK_SCHEMA, measure_columns
from tapewatch.sources.storage import stored_table
from tapewatch.sources.stores import IdempotentBatchSink
from tapewatch.sources.tables import DEPTH_EVENTS
from tapewatch.streaming.arrivals import SortedRows, in_order
from tapewatch.streaming.runtime import (
    ARCHIVE_BATCH_ID,
    Drain,
    cached,
    run_backfill_once,
    for_each_batch,
    open_stream,
)

# Reasons an event was not applied: it duplicates a recent event, or it arrived after the book advanced past it.
# The state keeps no history, so a duplicate that arrives much later is also reported as PASSED.
REPEATED, PASSED = "repeated", "passed"

# Rows passed from the archive backfill to the stream: remaining events and the books that initialize its state.
_HANDOVER_SCHEMA = f"{DEPTH_EVENTS.schema}, opening array<array<bigint>>"

_MICROSECOND_TIMESTAMP_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}

# Use small batches to limit memory: a Python worker retains dozens of a symbol's input Arrow batches, plus an
# output batch of full-depth books.
_ARROW_ROWS_KEY = "spark.sql.execution.arrow.maxRecordsPerBatch"
_ARROW_ROWS = 1_000
_FRAME_ROWS = 250


class _UnappliedEvent(NamedTuple):
    event: str
    reason: str


@dataclass(frozen=True)
class BookStream:
    """A stateful operator's output, the ``finish`` transform for its result rows, and its input event schema."""

    rows: DataFrame
    finish: Callable[[DataFrame], DataFrame]
    event_schema: StructType

    def start(
        self,
        batch_handler: Callable[[DataFrame, int], None],
        output_dir: str,
        checkpoint_dir: str,
        drain: Drain,
    ) -> StreamingQuery:
        """Call ``batch_handler(results, batch_id)`` for each batch and write unapplied events under ``output_dir``."""
        unapplied_sink = IdempotentBatchSink(
            self.rows.sparkSession, unapplied_path(output_dir)
        )

        def write_unapplied(events: DataFrame, batch_id: int) -> None:
            if events.count():
                unapplied_sink.append(events.hint("rebalance"), batch_id)

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            with cached(batch) as rows:
                is_result = F.col("reason").isNull()
                results = self.finish(rows.where(is_result).drop("unapplied", "reason"))
                parsed_event = F.from_json(
                    "unapplied", self.event_schema, _MICROSECOND_TIMESTAMP_OPTIONS
                ).alias("event")
                unapplied = (
                    rows.where(~is_result)
                    .select(parsed_event, "reason")
                    .select("event.*", "reason")
                )
                writes = partial(batch_handler, results, batch_id), partial(
                    write_unapplied, unapplied, batch_id
                )
                run_concurrently(rows.sparkSession, *writes)

        arrow_batch_size = int(self.rows.sparkSession.conf.get(_ARROW_ROWS_KEY))
        settings = (
            {}
            if 0 < arrow_batch_size <= _ARROW_ROWS
            else {_ARROW_ROWS_KEY: str(_ARROW_ROWS)}
        )
        return for_each_batch(
            self.rows, process_batch, checkpoint_dir, drain, settings=settings
        )


def unapplied_path(output_dir: str) -> str:
    return f"{output_dir}/_side/unapplied"


def read_unapplied_events(
    spark: SparkSession, output_dir: str, schema: str = DEPTH_EVENTS.schema
) -> DataFrame:
    """Read the unapplied events under a job's ``output_dir``, with all ``schema`` columns and the ``reason``."""
    return spark.read.schema(f"{schema}, reason string").parquet(
        unapplied_path(output_dir)
    )


def _serialize_full_event(events: DataFrame) -> Column:
    """Serialize all event columns to a JSON string that a stateful operator can pass through without parsing."""
    return F.to_json(F.struct(*events.columns), _MICROSECOND_TIMESTAMP_OPTIONS).alias(
        "event"
    )


def _apply_stateful_per_symbol(
    events: DataFrame,
    input_columns: Sequence[str],
    sort_columns: Sequence[str],
    update_state: Callable[[SortedRows, GroupState], Iterator[tuple]],
    result_schema: str,
    state_schema: str,
    timeout: str = GroupStateTimeout.NoTimeout,
) -> DataFrame:
    """Pass each symbol's sorted new rows to ``update_state``, which yields result tuples or ``_UnappliedEvent``."""
    schema = StructType.fromDDL(
        f"symbol string, unapplied string, reason string, {result_schema}"
    )
    input_schema = to_arrow_schema(events.select(*input_columns).schema)
    null_result = (None,) * (len(schema) - 3)

    def to_arrow_table(pdf: pd.DataFrame) -> pa.Table:
        return pa.table(
            [
                pa.array(pdf[field.name].to_numpy(), field.type)
                for field in input_schema
            ],
            schema=input_schema,
        )

    def pad_with_nulls(row: tuple) -> tuple:
        return (
            (*row, *null_result)
            if isinstance(row, _UnappliedEvent)
            else (None, None, *row)
        )

    def process_group(
        key: tuple, pdfs: Iterable[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        # Skip heartbeats, which have no symbol and serve only to advance the watermark.
        has_symbol = key != (None,)
        with in_order(
            (to_arrow_table(pdf) for pdf in pdfs if has_symbol and len(pdf)),
            sort_columns,
        ) as sorted_input:
            results = update_state(sorted_input, state) if has_symbol else iter(())
            while rows := [
                (*key, *pad_with_nulls(row)) for row in islice(results, _FRAME_ROWS)
            ]:
                # Spark pads these frames with nulls; object dtype keeps 64-bit integers from being cast to floats.
                yield pd.DataFrame(rows, columns=schema.names, dtype=object)

    return events.groupBy("symbol").applyInPandasWithState(
        process_group, schema, state_schema, "append", timeout
    )


class _TimedEvent(NamedTuple):
    window: int
    arrival: int
    seq: int
    is_snapshot: bool
    bids: list
    asks: list
    spoofing: bool
    is_last: bool
    event: str


_TIMED_EVENT_SCHEMA = (
    f"window bigint, arrival bigint, seq bigint, is_snapshot boolean, {PACKED_BOOK_SCHEMA}, "
    "spoofing boolean, is_last boolean, event string"
)
_get_position = itemgetter(0, 1, 2)
_get_event_fields = itemgetter(slice(len(_TimedEvent._fields)))


def books_per_window(
    events: DataFrame,
    in_arrival_order: bool = False,
    lateness_ms: int = WINDOW_MS,
    with_levels: bool = True,
) -> BookStream:
    """Emit each symbol's two-sided book and its features after every five-second ``logged_at`` window.

    If a window contains snapshots, only the last snapshot is applied. Otherwise all its events are applied
    in ``seq`` or arrival order. ``spoofing_events`` counts the window's events with label 1.
    ``with_levels`` also packs the full book into ``bids`` and ``asks``; see ``levels_to_orders``.

    Windows use event time rather than micro-batch boundaries, so a backlog produces the same rows as a live
    feed. Events are buffered in state until their window closes, ``lateness_ms`` after its end according to
    the event time of either the symbol or the whole stream. An event is unapplied if its symbol has already
    closed that window or a later one. A book's state is removed after an event marked ``is_last``.
    """

    def update_state(sorted_input: SortedRows, state: GroupState) -> Iterator[tuple]:
        *book_state, pending_events, last_closed = state.getOption or (
            *LevelBook.EMPTY,
            [],
            None,
        )
        head = list(islice(sorted_input.rows, 1))
        if head and not head[0][-1]:
            last_closed, _, seq, *_, sides_json, _ = head[0]
            book_state, head = BookState(seq, [], *json.loads(sides_json)), list(
                islice(sorted_input.rows, 1)
            )
        book = LevelBook(book_state)
        new_events = map(_get_event_fields, chain(head, sorted_input.rows))
        latest_window = max(
            (
                row[0]
                for row in (
                    *pending_events[-1:],
                    *([sorted_input.last] if head else []),
                )
            ),
            default=0,
        )
        watermark_ms = max(state.getCurrentWatermarkMs(), latest_window - lateness_ms)
        merged_events = map(
            _TimedEvent._make,
            heapq.merge(pending_events, new_events, key=_get_position),
        )

        pending_events, has_ended = [], False
        for window, window_events in groupby(merged_events, attrgetter("window")):
            if last_closed is not None and window <= last_closed:
                yield from (
                    _UnappliedEvent(event.event, PASSED) for event in window_events
                )
                continue
            unique_events = []
            for _, duplicates in groupby(window_events, _get_position):
                unique_events.append(next(duplicates))
                yield from (
                    _UnappliedEvent(duplicate.event, REPEATED)
                    for duplicate in duplicates
                )
            if window + WINDOW_MS > watermark_ms:
                pending_events += map(tuple, unique_events)
                continue
            for event in [event for event in unique_events if event.is_snapshot][
                -1:
            ] or unique_events:
                book.apply(event.seq, event.is_snapshot, event.bids, event.asks)
            levels = book.sides() if with_levels else (None, None)
            yield window, sum(
                event.spoofing for event in unique_events
            ), *book.measure(), *levels
            last_closed = window
            has_ended = unique_events[-1].is_last
        if has_ended and not pending_events:
            state.remove()
            return
        state.update((*book.state(), pending_events, last_closed))
        if pending_events:
            state.setTimeoutTimestamp(pending_events[0][0] + WINDOW_MS)

    def get_column_or_null(name: str) -> Column:
        return F.col(name) if name in events.columns else F.lit(None)

    source_events = events.drop("opening")
    opening_book = get_column_or_null("opening").cast("array<array<bigint>>")
    watermarked = events.withColumn(
        "event", _serialize_full_event(source_events)
    ).withWatermark("logged_at", f"{lateness_ms} milliseconds")
    timed_events = pack_events(watermarked).withColumns(
        {
            "is_event": opening_book.isNull(),
            "opening": F.to_json(opening_book),
            "window": F.unix_millis(window_start(F.col("logged_at"))),
            "arrival": (
                F.unix_micros("logged_at")
                if in_arrival_order
                else F.lit(0).cast("long")
            ),
            "spoofing": get_column_or_null("label").eqNullSafe(1),
            "is_last": get_column_or_null("is_last").eqNullSafe(True),
        }
    )
    # Set the event time to null so that Spark does not silently drop rows older than the watermark.
    null_event_time = (
        F.lit(None)
        .cast("timestamp")
        .alias("logged_at", metadata=timed_events.schema["logged_at"].metadata)
    )
    windows = _apply_stateful_per_symbol(
        timed_events.select(
            "symbol", null_event_time, "is_event", "opening", *_TimedEvent._fields
        ),
        [*_TimedEvent._fields, "opening", "is_event"],
        ["is_event", *_get_position(_TimedEvent._fields)],
        update_state,
        f"window_start bigint, spoofing_events int, {measure_columns(LevelBook)}, {PACKED_BOOK_SCHEMA}",
        f"{STATE_SCHEMA}, waiting array<struct<{_TIMED_EVENT_SCHEMA}>>, last_closed bigint",
        GroupStateTimeout.EventTimeTimeout,
    )
    return BookStream(
        windows,
        lambda rows: extract_two_sided_features(
            describe_books(_with_window_times(rows))
        ),
        source_events.schema,
    )


def backfill_from_archive(
    events: DataFrame,
    archive_path: str | None,
    batch_handler: Callable[[DataFrame, int], None],
    checkpoint_dir: str,
) -> DataFrame:
    """Pass an archive's windows to ``batch_handler`` in one batch, and return the stream that continues from it.

    The backfill runs once per checkpoint and is distributed across all tasks, splitting hot symbols among them.
    ``books_per_window`` receives the archive's closing books in its first micro-batch, along with the events of
    the archive's last window, since the stream may still add events to that window.
    """
    if not archive_path:
        return events
    spark = events.sparkSession
    handover_path = f"{checkpoint_dir}/archive/handover"

    def replay_archive() -> None:
        archive = DEPTH_EVENTS.read(spark, archive_path)
        event_time = F.col("logged_at")
        is_closed = (
            F.unix_micros(event_time)
            < archive.agg(F.unix_micros(window_start(F.max(event_time)))).first()[0]
        )
        windows = stored_table(replay_windows(archive.where(is_closed)))
        batch_handler(
            extract_two_sided_features(describe_books(windows.drop("seq"))),
            ARCHIVE_BATCH_ID,
        )
        closing_books = newest(windows, ["symbol"], ["window_start"], 1)
        closing_books = closing_books.selectExpr(
            "symbol", "seq", "window_start as logged_at", "array(bids, asks) as opening"
        )
        handover_rows = archive.where(~is_closed).unionByName(
            closing_books, allowMissingColumns=True
        )
        IdempotentBatchSink(spark, handover_path).append(
            handover_rows, ARCHIVE_BATCH_ID
        )

    run_backfill_once(spark, checkpoint_dir, replay_archive)
    return events.unionByName(
        open_stream(spark, handover_path, _HANDOVER_SCHEMA), allowMissingColumns=True
    )


def _with_window_times(rows: DataFrame) -> DataFrame:
    return rows.withColumn("window_start", F.timestamp_millis("window_start"))


def late_events(events: DataFrame) -> BookStream:
    """Find events whose symbol had a higher ``seq`` in an earlier window. Expects a stream ordered by ``logged_at``."""

    def update_state(sorted_input: SortedRows, state: GroupState) -> Iterator[tuple]:
        first_window, first_seq, _ = first_row = next(sorted_input.rows)
        current_window, prev_max_seq, max_seq, reported_seqs = state.getOption or (
            first_window,
            None,
            first_seq,
            [],
        )
        reported_seqs = set(reported_seqs)
        for window, seq, event in chain([first_row], sorted_input.rows):
            if window > current_window:
                current_window = window
                prev_max_seq = max_seq
                reported_seqs = set()
            max_seq = max(max_seq, seq)
            if window < current_window:
                yield _UnappliedEvent(event, PASSED)
            elif (
                prev_max_seq is not None
                and seq < prev_max_seq
                and seq not in reported_seqs
            ):
                reported_seqs.add(seq)
                yield seq, window, prev_max_seq
        state.update((current_window, prev_max_seq, max_seq, sorted(reported_seqs)))

    window_ms = F.unix_millis(window_start(F.col("logged_at"))).alias("window")
    late_rows = _apply_stateful_per_symbol(
        events.select("symbol", "seq", window_ms, _serialize_full_event(events)),
        ["window", "seq", "event"],
        ["window", "seq"],
        update_state,
        "seq bigint, window_start bigint, last_seq bigint",
        "window bigint, highest_before bigint, highest bigint, reported array<bigint>",
    )
    return BookStream(late_rows, _with_window_times, events.schema)

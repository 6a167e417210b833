"""Replays event logs through books, in parallel both across logs and within a large log.

Ordinary logs take one shuffle: Spark sorts each by position and a task streams it through a book.

A hot log that would dominate a task is split into ranges. Each range starts from the book state
produced by the preceding ranges. These opening books are resolved without any task reading the
whole log:

1. Every range is replayed speculatively, in parallel, from an assumed opening book (initially empty).
2. The changes from these trials are stitched together, giving a better opening book for each range.
3. Ranges whose trial assumed a different opening book are retried.

An opening book is verified once every preceding trial assumed the correct book, or a snapshot
reset the state in between, so a feed with snapshots needs one pass over the tails of its ranges.
Other logs converge in a few passes, provided that earlier state stops affecting the book within a
range, as it does when most orders are cancelled quickly. If convergence is slow, adjacent ranges
are merged and retried. A log whose state always depends on its full history ends up in about eight
ranges, resolved one per pass. That is exact but no faster than a single task, and is reported as a
``SequentialLogWarning``.
"""

import warnings
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from tapewatch.functions.numbers import from_ticks
from tapewatch.kernels.books import NO_PRICE, Book
from tapewatch.kernels.folding import CLOSES_COLUMN, OPENING_COLUMN, BookFold
from tapewatch.kernels.stitching import SpeculativeReplay, load_state, stitch
from tapewatch.operators.execution import extend_schema, prepare_lookup_table
from tapewatch.operators.ranges import RANGE, Cuts, find_range_boundaries
from tapewatch.settings import estimate_task_count
from tapewatch.sources.storage import checkpoint

# Ranges are merged after this many passes that each resolve less than a quarter of the pending ranges.
_MAX_SLOW_PASSES = 4
_MIN_RANGES = 8

PACKED_BOOK_SCHEMA = "bids array<bigint>, asks array<bigint>"


class SequentialLogWarning(RuntimeWarning):
    """Warns that a hot log's ranges cannot be replayed in parallel, because each depends on all earlier ones."""


def replay(
    log: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    book_type: type[Book],
    keep: Sequence[str] = (),
    each_event: bool = True,
    step: Sequence[str] = (),
    openings: DataFrame | None = None,
) -> DataFrame:
    """Apply the events of each ``keys`` group to its own book, in ``order``. Duplicates are applied once.

    ``log`` must contain the book type's ``INPUTS``, with non-null ``keys`` and ``order`` columns.
    It is read more than once, so it should be a plain scan or materialized.

    The result has the ``keys``, ``order`` and ``keep`` columns and the book's ``MEASURES`` after
    each event. A group's last event also includes the closing book, packed in ``bids`` and
    ``asks``. If ``each_event`` is false, only those last rows are returned. ``step`` is a prefix of
    ``order``: events with equal ``step`` values produce a single row, which includes the book.

    ``openings`` holds closing rows from an earlier replay; the matching groups resume from those books.
    """
    output_columns = list(dict.fromkeys([*keys, *order, *keep]))
    log = log.select(*dict.fromkeys([*output_columns, *book_type.INPUTS]))
    boundaries = find_range_boundaries(log, keys, step or order)
    if openings is not None:
        openings = _as_single_range(openings).select(
            *keys,
            RANGE,
            CLOSES_COLUMN,
            _serialize_book_state(book_type).alias(OPENING_COLUMN),
        )
    hot_openings, openings = (
        boundaries.separate(openings) if boundaries and openings else (None, openings)
    )
    log = (
        in_ranges(log, boundaries, book_type, order, hot_openings)
        if boundaries
        else _as_single_range(log)
    )
    if openings is not None:
        log = log.unionByName(openings, allowMissingColumns=True)
    fold = BookFold(
        group=[*keys, RANGE],
        order=order,
        inputs=book_type.INPUTS,
        keep=output_columns,
        open_book=lambda opening: book_type(load_state(book_type, opening)),
        close_book=lambda book: book.sides(),
        each_event=each_event,
        step=step,
    )
    return _run(
        fold,
        log if each_event else log.where(CLOSES_COLUMN),
        f"{measure_columns(book_type)}, {PACKED_BOOK_SCHEMA}",
    )


def measure_columns(book_type: type[Book]) -> str:
    return ", ".join(f"{name} bigint" for name in book_type.MEASURES)


def with_quoted_prices(replayed_df: DataFrame) -> DataFrame:
    """Convert ``best_bid`` and ``best_ask`` from ticks to prices, or null for an empty side."""

    def ticks_to_price(ticks: Column) -> Column:
        return F.when(ticks != NO_PRICE, from_ticks(ticks))

    return replayed_df.withColumns(
        {name: ticks_to_price(F.col(name)) for name in ("best_bid", "best_ask")}
    )


def filter_since_last_reset(
    log: DataFrame, keys: Sequence[str], order: Sequence[str], reset_flag: str
) -> DataFrame:
    """Keep each group's events from its last reset onwards, since only those affect its closing book."""
    position = F.struct(*order)
    last_resets = prepare_lookup_table(
        log.where(reset_flag).groupBy(*keys).agg(F.max(position).alias("_reset"))
    )
    joined_df = log.join(last_resets, list(keys), "left")
    return joined_df.where(
        F.col("_reset").isNull() | (position >= F.col("_reset"))
    ).drop("_reset")


def _as_single_range(log: DataFrame) -> DataFrame:
    return log.withColumns(
        {
            RANGE: F.lit(0),
            OPENING_COLUMN: F.lit(None).cast("string"),
            CLOSES_COLUMN: F.lit(True),
        }
    )


def _serialize_book_state(book_type: type[Book]) -> Column:
    """Serialize a closing row's book as ``BookState`` JSON."""
    totals = F.array(*book_type.TOTALS).cast("array<bigint>")
    return F.format_string(
        "[%d,%s,%s,%s]", "seq", *map(F.to_json, (totals, "bids", "asks"))
    )


def in_ranges(
    log: DataFrame,
    boundaries: Cuts,
    book_type: type[Book],
    order: Sequence[str] = (),
    openings: DataFrame | None = None,
) -> DataFrame:
    """Assign each event to its replay range, and add one row per range with its opening book.

    ``order`` is required if it is more granular than ``boundaries.order``. ``openings`` holds the
    book state before each log's first range.
    """
    range_keys = [*boundaries.keys, RANGE]
    order = order or boundaries.order
    hot_events, other_events = boundaries.separate(log)
    if boundaries.has_copies:
        hot_events = checkpoint(hot_events.dropDuplicates([*boundaries.keys, *order]))
        log = other_events.unionByName(hot_events)
    while (
        plan := _resolve_opening_books(
            hot_events, boundaries, book_type, order, openings
        )
    ) is None:
        boundaries = boundaries.merged(_MIN_RANGES)
    plan = plan.withColumn(
        CLOSES_COLUMN,
        F.col(RANGE) == F.max(RANGE).over(Window.partitionBy(*boundaries.keys)),
    )

    events = boundaries.assign(log).join(
        F.broadcast(plan.select(*range_keys, CLOSES_COLUMN)), range_keys, "left"
    )
    events = events.withColumns(
        {
            RANGE: F.coalesce(RANGE, F.lit(0)),
            CLOSES_COLUMN: F.coalesce(CLOSES_COLUMN, F.lit(True)),
        }
    )
    return events.unionByName(
        plan.select(*range_keys, OPENING_COLUMN, CLOSES_COLUMN),
        allowMissingColumns=True,
    )


def _resolve_opening_books(
    hot_events: DataFrame,
    boundaries: Cuts,
    book_type: type[Book],
    order: Sequence[str],
    openings: DataFrame | None,
) -> DataFrame | None:
    """Return one row per range with its verified ``OPENING_COLUMN``, or None if the ranges are too short to converge."""
    range_keys = [*boundaries.keys, RANGE]
    last_ranges = boundaries.last_ranges()
    events = boundaries.assign(hot_events).join(
        F.broadcast(last_ranges), range_keys, "left_anti"
    )
    events = events.withColumn(OPENING_COLUMN, F.lit(None).cast("string"))
    if book_type.RESET_FLAG:
        events = filter_since_last_reset(
            events, range_keys, order, book_type.RESET_FLAG
        )

    trial_fold = BookFold(
        range_keys,
        order,
        book_type.INPUTS,
        range_keys,
        partial(SpeculativeReplay, book_type),
        SpeculativeReplay.report,
        each_event=False,
    )

    def run_trials(df: DataFrame) -> DataFrame:
        return _run(
            trial_fold, df.withColumn(CLOSES_COLUMN, F.lit(True)), "trial string"
        )

    def stitch_trials(trials: DataFrame) -> DataFrame:
        schema = extend_schema(
            trials.select(*range_keys), f"{OPENING_COLUMN} string, retry boolean"
        )
        sorted_trials = trials.repartition(*boundaries.keys).sortWithinPartitions(
            *range_keys
        )
        return sorted_trials.mapInArrow(
            partial(stitch, book_type=book_type, schema=to_arrow_schema(schema)), schema
        )

    first_pass_events = events
    skipped_ranges = last_ranges
    if openings is not None:
        # A supplied opening book is stitched in as a synthetic range -1 that resets the book to that state.
        reset_trial = F.format_string("[%1$s,%1$s,true]", OPENING_COLUMN).alias("trial")
        skipped_ranges = skipped_ranges.unionByName(
            openings.select(*boundaries.keys, F.lit(-1).alias(RANGE), reset_trial), True
        )
        first_pass_events = events.unionByName(
            openings.drop(CLOSES_COLUMN), allowMissingColumns=True
        )
    trials = checkpoint(
        run_trials(first_pass_events).unionByName(
            skipped_ranges, allowMissingColumns=True
        )
    )
    plan = checkpoint(stitch_trials(trials))
    pending_count = plan.where("retry").count()
    slow_passes = 0
    while pending_count:
        if (
            slow_passes == _MAX_SLOW_PASSES
            and boundaries.most_per_group + 1 >= 2 * _MIN_RANGES
        ):
            return None
        retry_ranges = plan.where("retry")
        retry_keys = F.broadcast(retry_ranges.select(*range_keys))
        retry_events = events.join(retry_keys, range_keys, "left_semi")
        retry_events = retry_events.unionByName(
            retry_ranges.select(*range_keys, OPENING_COLUMN), allowMissingColumns=True
        )
        trials = checkpoint(
            trials.join(retry_keys, range_keys, "left_anti").unionByName(
                run_trials(retry_events)
            )
        )
        plan = checkpoint(stitch_trials(trials))
        previous_count = pending_count
        pending_count = plan.where("retry").count()
        slow_passes += 4 * pending_count > 3 * previous_count
    if slow_passes >= _MAX_SLOW_PASSES:
        slowest_group = retry_ranges.select(*boundaries.keys).first().asDict()
        warnings.warn(
            f"the ranges of {slowest_group} had to be settled one after another",
            SequentialLogWarning,
            2,
        )
    return plan.where(F.col(RANGE) >= 0)


def _run(fold: BookFold, log: DataFrame, added_columns: str) -> DataFrame:
    """Repartition by group, assigning each log's ranges to tasks round-robin, and fold each group in order."""
    *keys, range_column = fold.group
    task_count = estimate_task_count(log)
    partitioned_df = log.repartitionById(
        task_count, F.pmod(F.hash(*keys), F.lit(task_count)) + F.col(range_column)
    )
    # An opening row has null ordering columns, so it sorts before the events.
    sorted_df = partitioned_df.sortWithinPartitions(*fold.group, *fold.order)
    schema = extend_schema(log.select(*fold.keep), added_columns)
    return sorted_df.mapInArrow(
        partial(fold.run, schema=to_arrow_schema(schema)), schema
    )

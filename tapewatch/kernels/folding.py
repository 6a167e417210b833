"""Replays sorted Arrow batches through order books. A task holds one book and two batches at a time."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, pairwise, repeat
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tapewatch.kernels.parsing import pack_entries

# A row with a saved book state in this column sorts before the events that resume from it.
OPENING_COLUMN = "opening"
# True on the rows of a group whose closing book should be emitted.
CLOSES_COLUMN = "closes"


@dataclass(frozen=True)
class BookFold:
    """Applies the ``inputs`` of each ``group``'s events to a book created by ``open_book(opening)``.

    Events are deduplicated on the ``order`` columns. The output has the ``keep`` columns of each
    event, then the book's metrics after that event, then columns that are null except on a
    group's last event, where they hold ``close_book(book)``. If ``each_event`` is false, only those
    last rows are emitted. If ``step`` is set, the output has the last row of each run of equal
    ``step`` values, and every such row holds ``close_book(book)``.
    """

    group: Sequence[str]
    order: Sequence[str]
    inputs: Sequence[str]
    keep: Sequence[str]
    open_book: Callable[[str | None], Any]
    close_book: Callable[[Any], tuple]
    each_event: bool
    step: Sequence[str] = ()

    def run(
        self, batches: Iterator[pa.RecordBatch], schema: pa.Schema
    ) -> Iterator[pa.RecordBatch]:
        book = None
        for batch, group_ends, step_ends in self._distinct(batches):
            openings = (
                batch[OPENING_COLUMN].to_pylist()
                if batch[OPENING_COLUMN].null_count < len(batch)
                else repeat(None)
            )
            events = zip(*(_to_python_values(batch[name]) for name in self.inputs))
            output_rows, metrics, closings = [], [], {}
            for row, (event, opening, is_group_end, is_step_end) in enumerate(
                zip(events, openings, group_ends, step_ends)
            ):
                if book is None:
                    book = self.open_book(opening)
                    if opening:
                        book = None if is_group_end else book
                        continue
                should_close = is_group_end and batch[CLOSES_COLUMN][row].as_py()
                if should_close and not self.each_event:
                    # Some metrics cover the interval since the previous measurement.
                    book.measure()
                book.apply(*event)
                if should_close or (is_step_end and self.step):
                    closings[len(output_rows)] = self.close_book(book)
                if should_close or (is_step_end and self.each_event):
                    output_rows.append(row)
                    metrics += book.measure()
                if is_group_end:
                    book = None
            if output_rows:
                yield _build_output_batch(
                    batch.select(self.keep).take(np.array(output_rows)),
                    metrics,
                    closings,
                    schema,
                )

    def _distinct(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, list, list]]:
        """Yield each deduplicated batch with flags marking the last row of each group and of each step."""
        for batch, next_batch in pairwise(chain(filter(len, batches), [None])):
            group_ends = _differs_from_next(batch, next_batch, self.group)
            distinct = group_ends | _differs_from_next(batch, next_batch, self.order)
            step_ends = (
                group_ends | _differs_from_next(batch, next_batch, self.step)
                if self.step
                else distinct
            )
            yield batch.filter(distinct), group_ends[distinct].tolist(), step_ends[
                distinct
            ].tolist()


def _differs_from_next(
    batch: pa.RecordBatch, next_batch: pa.RecordBatch | None, columns: Sequence[str]
) -> np.ndarray:
    differs = np.zeros(len(batch), bool)
    for name in columns:
        column = batch[name]
        differs[:-1] |= (
            pc.not_equal(column[:-1], column[1:])
            .fill_null(True)
            .to_numpy(zero_copy_only=False)
        )
        differs[-1] |= next_batch is None or not next_batch[name][0].equals(column[-1])
    return differs


def _to_python_values(column: pa.Array) -> list:
    """Convert a column to Python ints, with 0 for null; the sides of depth events become lists of ticks and lots."""
    return _as_list(
        _pack_sides(column)
        if pa.types.is_list(column.type)
        else column.cast(pa.int64()).fill_null(0)
    )


def _pack_sides(sides: pa.ListArray) -> pa.ListArray:
    """Pack text entries as integers. Sides already parsed before a shuffle are returned unchanged."""
    return sides if pa.types.is_integer(sides.type.value_type) else pack_entries(sides)


def _as_list(column: pa.Array) -> list:
    if pa.types.is_list(column.type):
        values = _as_list(column.flatten())
        offsets = column.offsets.to_numpy()
        return [
            values[start:end]
            for start, end in pairwise((offsets - offsets[0]).tolist())
        ]
    return column.to_numpy(zero_copy_only=False).tolist()


def as_tuples(events: pa.Table) -> Iterator[tuple]:
    """Yield the rows of a null-free table as tuples, converting only a few thousand to Python objects at a time."""
    for batch in filter(len, events.to_batches(max_chunksize=4_096)):
        yield from zip(*map(_as_list, batch.columns))


def _build_output_batch(
    batch: pa.RecordBatch,
    metrics: list[int],
    closings: dict[int, tuple],
    schema: pa.Schema,
) -> pa.RecordBatch:
    columns = [*batch.columns, *np.array(metrics, np.int64).reshape(len(batch), -1).T]
    closing_indices = np.full(len(batch), -1)
    closing_indices[list(closings)] = np.arange(len(closings))
    for index, data_type in enumerate(schema.types[len(columns) :]):
        values = pa.array([closing[index] for closing in closings.values()], data_type)
        columns.append(values.take(pa.array(closing_indices, mask=closing_indices < 0)))
    return pa.record_batch(columns, names=schema.names)

"""External merge sort of a symbol's micro-batch rows in bounded memory, since Spark cannot sort streams."""

import heapq
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from itertools import chain, islice
from operator import itemgetter
from tempfile import TemporaryFile
from typing import NamedTuple

import pyarrow as pa

from tapewatch.kernels.folding import as_tuples

# Larger inputs are sorted in runs of this size, spilled to a temporary file and read back one page at a time.
RUN_BYTES = 8 << 20
_PAGE_ROWS = 128

# Budget of deserialized rows shared by all runs during the merge. With more runs, each reads a smaller page slice.
_MERGE_ROWS = 2_048


class SortedRows(NamedTuple):
    """A single-pass iterator of sorted ``rows``, and the ``last`` row (``None`` if there are no rows)."""

    rows: Iterator[tuple]
    last: tuple | None


@contextmanager
def in_order(tables: Iterable[pa.Table], order: Sequence[str]) -> Iterator[SortedRows]:
    """Stably sort the rows of all ``tables`` by ``order``. The result is valid only inside the ``with`` block."""
    runs = (
        run.sort_by([(name, "ascending") for name in order])
        for run in _coalesce_tables(tables)
    )
    first_runs = list(islice(runs, 2))
    if len(first_runs) < 2:
        yield (
            SortedRows(as_tuples(first_runs[0]), _last_row(first_runs[0]))
            if first_runs
            else SortedRows(iter(()), None)
        )
        return
    schema = first_runs[0].schema
    runs = chain(_drain_tables(first_runs), runs)
    key = itemgetter(*map(schema.names.index, order))
    with TemporaryFile() as spill_file:
        with pa.ipc.new_file(spill_file, schema) as writer:
            page_ranges, last_row = _write_runs(runs, writer, key)
        # Workers outlive their tasks and would otherwise retain the memory allocated for sorting.
        pa.default_memory_pool().release_unused()
        reader = pa.ipc.open_file(spill_file)
        slice_size = max(1, _MERGE_ROWS // len(page_ranges))

        def read_page_slice(page_index: int, start: int) -> list[tuple]:
            page_slice = reader.get_batch(page_index)[start : start + slice_size]
            return (
                list(as_tuples(pa.Table.from_batches([page_slice])))
                if len(page_slice)
                else []
            )

        def read_run(page_indices: range) -> Iterator[tuple]:
            for page_index in page_indices:
                for start in range(0, _PAGE_ROWS, slice_size):
                    yield from read_page_slice(page_index, start)

        yield SortedRows(heapq.merge(*map(read_run, page_ranges), key=key), last_row)


def _drain_tables(tables: list[pa.Table]) -> Iterator[pa.Table]:
    while tables:
        yield tables.pop(0)


def _write_runs(
    runs: Iterable[pa.Table], writer: pa.ipc.RecordBatchFileWriter, key: itemgetter
) -> tuple[list[range], tuple]:
    """Spill the sorted runs, returning each run's page range and the last row in the overall sort order."""
    page_ranges, last_row = [], None
    for run in runs:
        first_page = writer.stats.num_record_batches
        writer.write_table(run, _PAGE_ROWS)
        page_ranges.append(range(first_page, writer.stats.num_record_batches))
        run_last_row = _last_row(run)
        last_row = max(run_last_row, last_row or run_last_row, key=key)
    return page_ranges, last_row


def _coalesce_tables(tables: Iterable[pa.Table]) -> Iterator[pa.Table]:
    buffer, buffered_bytes = [], 0
    for table in filter(len, tables):
        buffer.append(table)
        buffered_bytes += table.nbytes
        if buffered_bytes >= RUN_BYTES:
            yield pa.concat_tables(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_tables(buffer)


def _last_row(table: pa.Table) -> tuple:
    return next(as_tuples(table[-1:]))

"""Out-of-core pair counting using an external merge sort over compressed runs.

A record holds the number of ``times`` a ``pair`` of ids occurs in a ``row``; records are the columns of a 3 x N matrix.
A pair is packed into one integer with its B id in the high bits, so pairs sharing a B id are contiguous in a sorted run.

Runs are split into *blocks*, which are the rows that Spark stores and shuffles. Each merge receives its blocks
sorted by their ``first`` pair, which is the order it consumes them in, so it buffers at most one block per run.
"""

import heapq
from collections.abc import Iterable, Iterator
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa

from tapewatch.llm.packed import flatten_bytes, is_run_start

ID_BITS = 20
PAIR_COUNT_DTYPE = np.dtype([("pair", "<i8"), ("times", "<i4")])

BLOCK_SCHEMA = "part int, run bigint, first bigint, records int, data binary"
CREDIT_SCHEMA = "row bigint, n_best bigint, count_sum bigint"

# Number of low bits of the B id that determine a record's radix partition.
RADIX_BITS = 4

_BLOCKS_PER_RUN = 64
_PAIR, _ROW, _TIMES = range(3)

# Pair totals store a sentinel in the row field, indicating whether the total is the maximum for its B id.
_TOTAL, _HIGHEST_TOTAL = -1, -2


def _serialize_block(
    partition_id: int, run_id: int, first_pair: int, records: np.ndarray
) -> pa.RecordBatch:
    # Delta-encode and byte-shuffle before compressing: the deltas are small, so most of the block becomes runs of zeros.
    encoded = np.vstack([np.diff(records[:_TIMES], prepend=0), records[_TIMES]])
    data = pa.Codec("zstd", 1).compress(
        encoded.ravel().view(np.uint8).reshape(-1, 8).T.tobytes(), asbytes=True
    )
    metadata = {
        "part": np.int32([partition_id]),
        "run": [run_id],
        "first": [first_pair],
        "records": np.int32([records.shape[1]]),
    }
    return pa.record_batch({**metadata, "data": [data]})


def _deserialize_block(block: dict) -> np.ndarray:
    byte_planes = np.frombuffer(
        pa.decompress(block["data"], 24 * block["records"], "zstd"), np.uint8
    ).reshape(8, -1)
    records = byte_planes.T.copy().view(np.int64).reshape(3, -1)
    records[:_TIMES] = records[:_TIMES].cumsum(axis=1)
    return records


def _coalesce_chunks(
    chunks: Iterable[np.ndarray], min_records: int
) -> Iterator[np.ndarray]:
    """Concatenate consecutive chunks so that all but the last have at least ``min_records`` records."""
    buffer, count = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        if (count := count + chunk.shape[1]) >= min_records:
            combined, buffer, count = np.hstack(buffer), [], 0
            yield combined
    if count:
        yield np.hstack(buffer)


def spill(
    batches: Iterator[pa.RecordBatch], run_records: int
) -> Iterator[pa.RecordBatch]:
    """Convert each ``row``'s packed ``pairs`` into sorted, radix-partitioned runs, each identified by its first row."""

    def unpack_records(batch: pa.RecordBatch) -> np.ndarray:
        data, offsets = flatten_bytes(batch["pairs"])
        pairs = data.view(PAIR_COUNT_DTYPE)
        row_ids = np.repeat(
            batch["row"].to_numpy(), np.diff(offsets) // PAIR_COUNT_DTYPE.itemsize
        )
        return np.vstack([pairs["pair"], row_ids, pairs["times"]])

    block_records = max(1, run_records // _BLOCKS_PER_RUN)
    for records in _coalesce_chunks(map(unpack_records, batches), run_records):
        partition_ids = (records[_PAIR] >> ID_BITS).astype(np.uint8) % (1 << RADIX_BITS)
        for partition_id in range(1 << RADIX_BITS):
            indices = np.flatnonzero(partition_ids == partition_id)
            indices = indices[np.argsort(records[_PAIR, indices], kind="stable")]
            for start in range(0, len(indices), block_records):
                block = records.take(indices[start : start + block_records], axis=1)
                yield _serialize_block(
                    partition_id, records[_ROW, 0], block[_PAIR, 0], block
                )


def _group_by_merge(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple[int, int], Iterator[dict]]]:
    return groupby(
        chain.from_iterable(batch.to_pylist() for batch in batches),
        itemgetter("part", "merge"),
    )


def _merged(blocks: Iterable[tuple[int, np.ndarray]]) -> Iterator[np.ndarray]:
    """K-way merge blocks using a heap keyed by their next pair, emitting records once no later block can precede them."""
    heap = []

    def drain_up_to(max_pair: int) -> Iterator[np.ndarray]:
        ready_chunks = []
        while heap and heap[0][0] <= max_pair:
            _, block_index, records = heapq.heappop(heap)
            split_index = np.searchsorted(records[_PAIR], max_pair, "right")
            ready_chunks.append(records[:, :split_index])
            if split_index < records.shape[1]:
                heapq.heappush(
                    heap,
                    (
                        records[_PAIR, split_index],
                        block_index,
                        records[:, split_index:],
                    ),
                )
        if ready_chunks:
            records = np.hstack(ready_chunks)
            yield records.take(np.argsort(records[_PAIR], kind="stable"), axis=1)

    for block_index, (first_pair, records) in enumerate(blocks):
        heapq.heappush(heap, (records[_PAIR, 0], block_index, records))
        yield from drain_up_to(first_pair)
    yield from drain_up_to(1 << 2 * ID_BITS)


def _sum_by_pair(records: np.ndarray) -> np.ndarray:
    group_starts = np.flatnonzero(is_run_start(records[_PAIR]))
    return np.vstack(
        [
            records[_PAIR, group_starts],
            np.full(len(group_starts), _TOTAL),
            np.add.reduceat(records[_TIMES], group_starts),
        ]
    )


def count_pairs(
    batches: Iterator[pa.RecordBatch], run_records: int
) -> Iterator[pa.RecordBatch]:
    """Merge the runs of each (``part``, ``merge``) group into one run of pair totals. No B id spans multiple blocks."""

    def aggregate_in_b_id_chunks(chunks: Iterator[np.ndarray]) -> Iterator[np.ndarray]:
        carryover = np.empty((3, 0), np.int64)
        for chunk in _coalesce_chunks(
            map(_sum_by_pair, chunks), max(1, run_records // _BLOCKS_PER_RUN)
        ):
            totals = _sum_by_pair(np.hstack([carryover, chunk]))
            split_index = np.searchsorted(
                totals[_PAIR], totals[_PAIR, -1] >> ID_BITS << ID_BITS
            )
            if split_index:
                yield totals[:, :split_index]
            carryover = totals[:, split_index:]
        yield carryover

    for (partition_id, merge_id), blocks in _group_by_merge(batches):
        for totals in aggregate_in_b_id_chunks(
            _merged((block["first"], _deserialize_block(block)) for block in blocks)
        ):
            # Subtract one from the sort key so that each total sorts before every record that needs it.
            yield _serialize_block(partition_id, merge_id, totals[_PAIR, 0] - 1, totals)


def _with_maxima(records: np.ndarray) -> np.ndarray:
    """Flag the maximum totals for each B id in place, if this is a block of totals."""
    if records[_ROW, 0] == _TOTAL:
        is_group_start = is_run_start(records[_PAIR] >> ID_BITS)
        max_counts = np.maximum.reduceat(
            records[_TIMES], np.flatnonzero(is_group_start)
        )[is_group_start.cumsum() - 1]
        records[_ROW, records[_TIMES] == max_counts] = _HIGHEST_TOTAL
    return records


def credit_rows(
    batches: Iterator[pa.RecordBatch], run_records: int
) -> Iterator[pa.RecordBatch]:
    """Merge-join runs with their partition's totals and yield partial ``n_best`` and ``count_sum`` values per row."""

    def compute_contributions(chunks: Iterator[np.ndarray]) -> Iterator[np.ndarray]:
        totals = np.empty((3, 0), np.int64)
        for chunk in chunks:
            # Carry over the last total, since a pair's records can span chunks.
            totals = np.hstack(
                [totals[:, -1:], chunk.compress(chunk[_ROW] < 0, axis=1)]
            )
            pairs, row_ids, occurrences = chunk.compress(chunk[_ROW] >= 0, axis=1)
            _, total_flags, total_counts = totals.take(
                np.searchsorted(totals[_PAIR], pairs), axis=1
            )
            yield np.vstack(
                [
                    row_ids,
                    occurrences * (total_flags == _HIGHEST_TOTAL),
                    occurrences * total_counts,
                ]
            )

    for _, blocks in _group_by_merge(batches):
        chunks = _merged(
            (block["first"], _with_maxima(_deserialize_block(block)))
            for block in blocks
        )
        for contributions in _coalesce_chunks(
            compute_contributions(chunks), run_records
        ):
            table = pa.table(list(contributions), ["row", "n_best", "count_sum"])
            sums = table.group_by("row", use_threads=False).aggregate(
                [("n_best", "sum"), ("count_sum", "sum")]
            )
            yield from sums.rename_columns(
                {"n_best_sum": "n_best", "count_sum_sum": "count_sum"}
            ).to_batches()

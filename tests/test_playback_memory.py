"""Tests that a playback task buffers only a few Parquet pages, regardless of row group size."""

import random

import pyarrow as pa
import pyarrow.parquet as pq

from tapewatch.sources.sorted_source import SortedTableReader


def test_large_row_group_is_read_with_bounded_memory(tmp_path):
    rng, row_count = random.Random(1), 200_000
    table = pa.table(
        {
            "seq": range(row_count),
            "payload": [rng.randbytes(200) for _ in range(row_count)],
        }
    )
    pq.write_table(
        table, tmp_path / "part-00000-a.c000.parquet", row_group_size=row_count
    )
    reader = SortedTableReader(f"file:{tmp_path}", table.schema, row_count)
    (partition,) = reader.partitions(
        {"file": 0, "row": 5}, {"file": 0, "row": row_count - 5}
    )
    baseline_bytes = pa.total_allocated_bytes()
    memory_samples = []
    actual_seqs = []
    for batch in reader.read(partition):
        memory_samples.append(pa.total_allocated_bytes() - baseline_bytes)
        actual_seqs += batch["seq"].to_pylist()
    assert actual_seqs == list(range(5, row_count - 5))
    assert max(memory_samples) < table.nbytes / 5

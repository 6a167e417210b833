"""Tests that a symbol's rows in a micro-batch are sorted and applied without loading them all into memory."""

import random
import tracemalloc
from datetime import timedelta
from operator import itemgetter

import pyarrow as pa
import pytest

from tapewatch.sources.tables import DEPTH_EVENTS
from tapewatch.streaming import arrivals
from tapewatch.streaming.books import books_per_window, late_events
from tapewatch.streaming.runtime import open_stream
from tests.support.made_up import START, write_table

ARROW_BATCH_SIZE_KEY = "spark.sql.execution.arrow.maxRecordsPerBatch"


@pytest.mark.parametrize("count", [0, 1, 60, 5_000])
def test_external_sort_is_stable(monkeypatch, count):
    monkeypatch.setattr(arrivals, "RUN_BYTES", 10_000)
    rng = random.Random(count)
    rows = [
        (rng.randrange(9), [index] * rng.randrange(1, 4), rng.randrange(9))
        for index in range(count)
    ]
    tables = (
        pa.table(list(zip(*rows[offset : offset + 50])), ["seq", "bids", "window"])
        for offset in range(0, count, 50)
    )
    expected = sorted(rows, key=itemgetter(2, 0))
    with arrivals.in_order(tables, ["window", "seq"]) as result:
        assert result.last == (expected[-1] if expected else None)
        assert list(result.rows) == expected


def test_external_sort_uses_bounded_memory(monkeypatch):
    monkeypatch.setattr(arrivals, "RUN_BYTES", 1 << 20)
    baseline_bytes = pa.total_allocated_bytes()
    memory_samples = []

    def generate_tables():
        for batch_index in range(400):
            memory_samples.append(pa.total_allocated_bytes() - baseline_bytes)
            yield pa.table(
                {"seq": range(batch_index, 40_000, 400), "event": ["x" * 1_000] * 100}
            )

    with arrivals.in_order(generate_tables(), ["seq"]) as result:
        memory_samples.append(pa.total_allocated_bytes() - baseline_bytes)
        assert [seq for seq, _ in result.rows] == list(range(40_000))
    assert max(memory_samples) < 8 << 20


def test_merge_memory_does_not_scale_with_run_count(monkeypatch):
    monkeypatch.setattr(arrivals, "RUN_BYTES", 1)

    def measure_merge_memory(num_runs):
        batches = (
            {"seq": range(run, 200 * num_runs, num_runs), "event": ["x" * 1_000] * 200}
            for run in range(num_runs)
        )
        baseline_bytes = pa.total_allocated_bytes()
        tracemalloc.start()
        try:
            with arrivals.in_order(map(pa.table, batches), ["seq"]) as result:
                first_seq, _ = next(result.rows)
                allocated_bytes = (
                    tracemalloc.get_traced_memory()[0]
                    + pa.total_allocated_bytes()
                    - baseline_bytes
                )
                assert [first_seq, *(seq for seq, _ in result.rows)] == list(
                    range(200 * num_runs)
                )
        finally:
            tracemalloc.stop()
        return allocated_bytes

    assert measure_merge_memory(160) < 1.5 * measure_merge_memory(20)


def run_stream_to_completion(spark, tmp_path, operator, events, batch_handler):
    (tmp_path / "in").mkdir()
    write_table(tmp_path / "in/0.parquet", DEPTH_EVENTS, events)
    stream = operator(open_stream(spark, f"{tmp_path}/in", DEPTH_EVENTS.schema))
    stream.start(
        batch_handler, f"{tmp_path}/out", f"{tmp_path}/checkpoint", drain=True
    ).awaitTermination()


def event(seq, offset_seconds, padding=0):
    quotes = {"bids": [["10", str(seq + 1)]], "asks": [["11", "1"]]}
    logged_at = START + timedelta(seconds=offset_seconds)
    return {
        "symbol": "x",
        "seq": seq,
        "logged_at": logged_at,
        "event_type": "x" * padding,
        **quotes,
    }


def test_book_stream_uses_small_arrow_batches_without_changing_session_config(
    spark, tmp_path
):
    original_size = spark.conf.get(ARROW_BATCH_SIZE_KEY)
    observed_sizes = set()

    def record_batch_size(batch_df, _):
        observed_sizes.add(batch_df.sparkSession.conf.get(ARROW_BATCH_SIZE_KEY))

    run_stream_to_completion(
        spark, tmp_path, books_per_window, [event(0, 0)], record_batch_size
    )
    assert (observed_sizes, spark.conf.get(ARROW_BATCH_SIZE_KEY)) == (
        {"1000"},
        original_size,
    )


def test_builds_books_from_out_of_order_batch_spanning_multiple_sort_runs(
    spark, tmp_path
):
    events = [
        event(seq, seq // 100 * 5, padding=arrivals.RUN_BYTES // 900)
        for seq in range(3_000)
    ]
    actual = []
    random.Random(1).shuffle(events)
    events.append(event(3_000, 1_000))
    run_stream_to_completion(
        spark,
        tmp_path,
        books_per_window,
        events,
        lambda batch_df, _: actual.extend(batch_df.collect()),
    )
    sorted_books = sorted(actual, key=itemgetter("window_start"))
    assert [row.bid_total for row in sorted_books] == list(
        range(10_000, 300_001, 10_000)
    )


def test_detects_late_events_in_out_of_order_batch_spanning_multiple_sort_runs(
    spark, tmp_path
):
    late_seqs = range(7, 2_800, 100)
    padding = arrivals.RUN_BYTES // 900
    actual = []
    events = [
        event(seq, (seq // 100 + (seq in late_seqs)) * 5, padding)
        for seq in range(3_000)
    ]
    random.Random(1).shuffle(events)
    run_stream_to_completion(
        spark,
        tmp_path,
        late_events,
        events,
        lambda batch_df, _: actual.extend(batch_df.collect()),
    )
    assert sorted((row.seq, row.last_seq) for row in actual) == [
        (seq, seq + 92) for seq in late_seqs
    ]

"""Tests for bounded backlog batches, splitting of skewed symbols, and row count reconciliation."""

import random
from collections import Counter
from datetime import timedelta
from itertools import accumulate
from math import ceil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tapewatch import settings
from tapewatch.operators import replay
from tapewatch.operators.depth_replay import BOOK_MEASURES
from tapewatch.plans import depth_sql, streams
from tapewatch.sources.sorted_source import SortedTableReader
from tapewatch.sources.stores import KeyedTable
from tapewatch.sources.tables import DEPTH_EVENTS, ORDER_EVENTS
from tapewatch.streaming import reconcile, sequenced, trackers
from tapewatch.streaming.sequenced import RowCountMismatchError, read_batch_counts
from tests.support import brute_force, expected
from tests.support.folders import (
    assert_rows_equal,
    index_by_key,
    group_by,
    limits,
    select_columns,
    collect_rows,
)
from tests.support.made_up import START, write_table


def test_source_reads_rows_exactly_once_in_order_and_in_bounded_batches_across_restarts(
    tmp_path,
):
    rng = random.Random(1)
    schema = pa.schema({"n": pa.int64()})
    for part_no, (start, stop) in {
        2: (0, 0),
        99_999: (0, 23),
        100_000: (23, 30),
        100_001: (30, 20_000),
    }.items():
        path = tmp_path / f"part-{part_no:05d}-made-up-c000.snappy.parquet"
        pq.write_table(
            pa.table([range(start, stop)], schema=schema),
            path,
            row_group_size=5 if stop < 50 else 15_000,
        )
    offset, consumed = {"file": 0, "row": 0}, []
    while len(consumed) < 20_000:
        max_rows = rng.choice((1, 7, 22) if len(consumed) < 100 else (9_000, 500))
        reader = SortedTableReader(f"file:{tmp_path}", schema, max_rows)
        # An offset that is reported but never planned (e.g. just before a crash) must not advance the reader.
        assert reader.latestOffset() == (end_offset := reader.latestOffset())
        partitions = reader.partitions(offset, end_offset)
        rows = [
            n
            for partition in partitions
            for batch in reader.read(partition)
            for n in batch["n"].to_pylist()
        ]
        assert len(rows) == min(max_rows, 20_000 - len(consumed))
        offset, consumed = end_offset, consumed + rows
    assert consumed == list(range(20_000)) and reader.latestOffset() == offset


def assert_progress(data, progress, max_events):
    books = group_by(expected.books_after_each_event(data), "symbol")
    batch_sizes = [
        sum(row["events"] for row in rows)
        for rows in group_by(progress, "batch_no").values()
    ]
    assert max(batch_sizes) <= max_events and len(batch_sizes) == ceil(
        sum(map(len, books.values())) / max_events
    )
    assert group_by(progress, "symbol").keys() == books.keys()
    for symbol, batches in group_by(
        sorted(progress, key=lambda row: row["batch_no"]), "symbol"
    ).items():
        batch_end_books = [
            books[symbol][count - 1]
            for count in accumulate(batch["events"] for batch in batches)
        ]
        assert [batch["last_seq"] for batch in batches] == [
            book["seq"] for book in batch_end_books
        ]
        assert select_columns(batches, *trackers.PROGRESS_MEASURES) == select_columns(
            batch_end_books, *trackers.PROGRESS_MEASURES
        )
        assert batch_end_books[-1] is books[symbol][-1]


def test_backlog_drains_in_bounded_batches(spark, sample):
    rows = collect_rows(streams.drain_depth_backlog(spark, sample.path, batches=3))
    progress = [
        {"symbol": row["symbol"], **batch} for row in rows for batch in row["batches"]
    ]
    assert_progress(sample, progress, ceil(sum(row["events"] for row in rows) / 3))
    last_batches = [row["batches"][-1] for row in rows]
    assert select_columns(rows, *trackers.PROGRESS_MEASURES) == select_columns(
        last_batches, *trackers.PROGRESS_MEASURES
    )


def test_backlog_resumes_from_checkpoint_in_single_query(
    spark, made_up, tmp_path, monkeypatch
):
    original_save = sequenced.OpeningBooks.save
    max_events = len(expected.books_after_each_event(made_up)) // 4 + 1
    args = (
        spark,
        DEPTH_EVENTS.path(made_up.path),
        f"{tmp_path}/out",
        f"{tmp_path}/checkpoint",
        max_events,
    )

    def fail_after_save(books, replayed):
        original_save(books, replayed)
        if books._batch_id == 1:
            raise OSError("made-up outage")

    with monkeypatch.context() as patched, pytest.raises(
        Exception, match="made-up outage"
    ):
        patched.setattr(sequenced.OpeningBooks, "save", fail_after_save)
        trackers.drain_backlog(*args)
    query = trackers.drain_backlog(*args)
    assert [progress["batchId"] for progress in query.recentProgress][:3] == [1, 2, 3]
    assert_progress(
        made_up, collect_rows(spark.read.parquet(f"{tmp_path}/out")), max_events
    )
    assert (
        read_batch_counts(spark, f"{tmp_path}/out").filter("received = applied").count()
        == 4
    )


@pytest.mark.parametrize("table", [DEPTH_EVENTS, ORDER_EVENTS], ids=["depth", "orders"])
def test_skewed_symbol_batch_is_split_across_tasks(
    spark, made_up, tmp_path, monkeypatch, table
):
    events = sorted(made_up.table(table.name), key=lambda event: event["seq"])
    original_run = replay._run
    max_group_sizes = []
    job = (
        trackers.record_event_books
        if table is DEPTH_EVENTS
        else trackers.track_order_books
    )
    paths = [str(tmp_path / name) for name in ("in", "out", "checkpoint")]
    split_index = len(events) // 5

    def run_spy(fold, log, columns):
        if fold.each_event:
            max_group_sizes.append(
                log.groupBy(*fold.group).count().agg({"count": "max"}).first()[0]
            )
        return original_run(fold, log, columns)

    (tmp_path / "in").mkdir()
    write_table(tmp_path / "in/first.parquet", table, events[:split_index])
    job(spark, *paths, drain=True).awaitTermination()
    write_table(tmp_path / "in/second.parquet", table, events[split_index:][::-1])
    monkeypatch.setattr(replay, "_run", run_spy)
    with limits(spark, {settings.SKEW_THRESHOLD_ROWS: 200}):
        job(spark, *paths, drain=True).awaitTermination()
    assert (
        max_group_sizes[0]
        < max(Counter(event["symbol"] for event in events[split_index:]).values()) / 2
    )
    if table is DEPTH_EVENTS:
        expected_rows = select_columns(
            expected.books_after_each_event(made_up), "symbol", "seq", *BOOK_MEASURES
        )
        assert_rows_equal(
            select_columns(
                collect_rows(spark.read.parquet(paths[1])), *expected_rows[0]
            ),
            expected_rows,
            "symbol",
            "seq",
        )
    else:
        expected_rows = expected.closing_order_measures(made_up)
        actual_rows = collect_rows(KeyedTable(spark, paths[1]).read())
        assert_rows_equal(actual_rows, expected_rows, "symbol")


def expected_reconciliation(data):
    late_events = index_by_key(data.sql(depth_sql.LATE_EVENTS), "symbol", "seq")
    received_counts = Counter(event["symbol"] for event in data.table("depth_events"))

    def get_measures(book):
        return book.quotes(), [
            (len(side), sum(side.values())) for side in map(book.levels, ("BID", "ASK"))
        ]

    for symbol, events in expected.depth_logs(data).items():
        archive_measures = {
            event["seq"]: get_measures(book)
            for (event,), book, *_ in expected.steps_by_symbol(data)[symbol]
        }
        live_steps = brute_force.replay_each(
            [event for event in events if (symbol, event["seq"]) not in late_events]
        )
        diverged_seqs = [
            event["seq"]
            for (event,), book, *_ in live_steps
            if get_measures(book) != archive_measures[event["seq"]]
        ]
        yield {
            "symbol": symbol,
            "received": received_counts[symbol],
            "repeated": received_counts[symbol] - len(events),
            "set_aside": len(events) - len(live_steps),
            "applied": len(live_steps),
            "diverged": len(diverged_seqs),
            "first_diverged_seq": min(diverged_seqs, default=None),
        }


def test_reconciliation_accounts_for_every_row(data):
    assert_rows_equal(
        data.run(streams.reconcile_depth_stream),
        expected_reconciliation(data),
        "symbol",
    )


def test_reconciliation_survives_crash_and_raises_on_missing_rows(
    spark, made_up, tmp_path
):
    events = sorted(made_up.table("depth_events"), key=lambda event: event["logged_at"])
    late_events = index_by_key(made_up.sql(depth_sql.LATE_EVENTS), "symbol", "seq")
    keys = [(event["symbol"], event["seq"]) for event in events]
    late_duplicate = events.pop(
        next(i for i, key in enumerate(keys) if key in keys[:i])
    )
    heartbeat = {"logged_at": START + timedelta(days=400)}
    midpoint = len(events) // 2
    input_dir, output_dir, checkpoint_dir = (
        str(tmp_path / name) for name in ("in", "out", "checkpoint")
    )
    (tmp_path / "in").mkdir()
    for name, rows in {
        "first": events[:midpoint],
        "second": [*events[midpoint:], late_duplicate, heartbeat],
    }.items():
        # Delete the first batch's commit file to simulate a crash just after its output was written.
        for commit_file in ("0", ".0.crc"):
            (tmp_path / "checkpoint/commits" / commit_file).unlink(missing_ok=True)
        write_table(tmp_path / f"in/{name}.parquet", DEPTH_EVENTS, rows)
        reconcile.record_live_books(
            spark, input_dir, output_dir, checkpoint_dir, drain=True
        ).awaitTermination()

    report = collect_rows(
        reconcile.reconcile_live_books(
            spark, DEPTH_EVENTS.path(made_up.path), output_dir
        )
    )
    assert_rows_equal(
        report,
        (row | {"waiting": 0} for row in expected_reconciliation(made_up)),
        "symbol",
    )
    assert any(row["diverged"] for row in report)
    events_by_key = {(event["symbol"], event["seq"]): event for event in events}
    assert_rows_equal(
        collect_rows(DEPTH_EVENTS.read(spark, f"{output_dir}/set_aside")),
        map(events_by_key.get, late_events),
        "symbol",
        "seq",
    )

    max(
        (tmp_path / "out/books").glob("*.parquet"), key=lambda path: path.stat().st_size
    ).unlink()
    with pytest.raises(RowCountMismatchError):
        reconcile.reconcile_live_books(
            spark, DEPTH_EVENTS.path(made_up.path), output_dir
        )

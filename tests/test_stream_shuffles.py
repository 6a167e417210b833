"""Stateful order book streams minimize shuffling and still handle duplicate and malformed rows."""

from collections import Counter
from datetime import timedelta
from decimal import Decimal

import pytest

from tapewatch import settings
from tapewatch.operators.depth_replay import replay_depth
from tapewatch.sources.storage import session_settings
from tapewatch.sources.tables import DEPTH_EVENTS
from tapewatch.streaming import sequenced, trackers
from tapewatch.streaming.books import REPEATED, read_unapplied_events
from tests.support.folders import (
    assert_rows_equal,
    index_by_key,
    limits,
    select_columns,
    collect_rows,
)
from tests.support.made_up import EDGE_CASE_ENTRIES, START, write_table


def event(symbol, seq, offset_seconds=0, **overrides):
    sides = {"bids": [["10", "1"]], "asks": [["11", "2"]]}
    null_fields = dict.fromkeys(("event_type", "event_ms", "is_snapshot", "label"))
    return {
        "symbol": symbol,
        "seq": seq,
        "logged_at": START + timedelta(seconds=offset_seconds),
        **null_fields,
        **sides,
        **overrides,
    }


@pytest.fixture
def record_books(spark, tmp_path):
    """Run ``record_event_books`` on a new batch and return its output directory."""

    def run(events):
        source_dir, output_dir, checkpoint_dir = (
            tmp_path / name for name in ("in", "out", "checkpoint")
        )
        source_dir.mkdir(exist_ok=True)
        write_table(
            source_dir / f"{len(list(source_dir.iterdir()))}.parquet",
            DEPTH_EVENTS,
            events,
        )
        trackers.record_event_books(
            spark, str(source_dir), str(output_dir), str(checkpoint_dir), drain=True
        ).awaitTermination()
        return str(output_dir)

    return run


@pytest.mark.parametrize(
    ("limit", "join"), [(2, "BroadcastHashJoin"), (1, "SortMergeJoin")]
)
def test_duplicate_lookup_shuffles_only_when_keys_exceed_broadcast_limit(
    spark, record_books, monkeypatch, limit, join
):
    original_checkpoint = sequenced.observed_checkpoint
    plans = []

    def capture_plan(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_checkpoint(df)

    duplicates = [
        event("a", 1, 7, label=1),
        event("a", 1, 8),
        event("b", 1, 9, bids=None),
    ]
    originals = [event("a", 1), event("a", 2), event("b", 1, bids=None)]
    monkeypatch.setattr(sequenced, "observed_checkpoint", capture_plan)
    # Disable auto-broadcast, or Spark would always broadcast an input this small.
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        with limits(spark, {settings.MAX_BROADCAST_ROWS: limit}):
            output = record_books([*originals, *duplicates])
    (join_plan,) = (plan for plan in plans if "Join" in plan)
    assert join in join_plan
    expected = [duplicate | {"reason": REPEATED} for duplicate in duplicates]
    assert_rows_equal(
        collect_rows(read_unapplied_events(spark, output)),
        expected,
        "symbol",
        "logged_at",
    )
    assert_rows_equal(
        collect_rows(spark.read.parquet(output)["symbol", "seq"]),
        select_columns(originals, "symbol", "seq"),
        "symbol",
        "seq",
    )


def test_null_keys_and_empty_batch_produce_no_unapplied_events(spark, record_books):
    record_books([])
    output = record_books(
        [
            event(None, 1),
            event(None, 1),
            event("a", None),
            event("a", None),
            event("a", 1),
        ]
    )
    applied_counts = Counter(
        (row["symbol"], row["seq"]) for row in collect_rows(spark.read.parquet(output))
    )
    assert applied_counts == {("a", None): 2, ("a", 1): 1}
    assert read_unapplied_events(spark, output).isEmpty()


@pytest.fixture
def drain(spark, tmp_path):
    """Drain a backlog of the given events and return the progress rows in batch order."""

    def run(events, max_events):
        write_table(backlog_path := tmp_path / "backlog.parquet", DEPTH_EVENTS, events)
        trackers.drain_backlog(
            spark,
            str(backlog_path),
            f"{tmp_path}/out",
            f"{tmp_path}/checkpoint",
            max_events,
        )
        return collect_rows(spark.read.parquet(f"{tmp_path}/out").orderBy("batch_no"))

    return run


def test_backlog_is_pruned_and_parsed_once_before_first_shuffle(drain, monkeypatch):
    original_play_by_sequence = trackers.play_by_sequence
    plans = []

    def capture_plan(events, *args):
        plans.append(events._jdf.queryExecution().executedPlan().toString())
        return original_play_by_sequence(events, *args)

    monkeypatch.setattr(trackers, "play_by_sequence", capture_plan)
    (progress,) = drain([event("a", 1), event("a", 1)], 5)
    assert (progress["events"], progress["best_bid"], progress["ask_total"]) == (
        1,
        Decimal(10),
        200,
    )
    after_shuffle, before_shuffle = plans[0].split("Exchange")
    assert "ArrowEvalPython" in before_shuffle and "Python" not in after_shuffle
    assert not any(
        name in plans[0] for name in ("logged_at", "event_type", "event_ms", "label")
    )


@pytest.mark.parametrize("hot_rows", [500_000, 4], ids=["whole", "in_ranges"])
def test_backlog_with_edge_case_events_matches_batch_replay(
    spark, tmp_path, drain, hot_rows
):
    # The entries are synthetic, and many are deliberately malformed.
    edge_case_events = [
        event("a", seq, bids=[entry], asks=[["30", str(seq)], entry])
        for seq, entry in enumerate(EDGE_CASE_ENTRIES)
    ]
    sparse_events = [
        event("b", 1, bids=None),
        event("b", 2, bids=[], asks=[None]),
        event("b", 3, asks=None, is_snapshot=True),
    ]
    with limits(spark, {settings.SKEW_THRESHOLD_ROWS: hot_rows}):
        progress = drain(
            [*sparse_events, *edge_case_events, *edge_case_events[:3], event(None, 1)],
            len(edge_case_events) // 2 + 2,
        )
    books = replay_depth(
        DEPTH_EVENTS.read(spark, f"{tmp_path}/backlog.parquet").filter(
            "symbol is not null"
        )
    )
    books = index_by_key(collect_rows(books), "symbol", "seq")
    expected = [books[row["symbol"], row["last_seq"]] for row in progress]
    assert select_columns(progress, *trackers.PROGRESS_MEASURES) == select_columns(
        expected, *trackers.PROGRESS_MEASURES
    )
    assert (
        sum(row["events"] for row in progress)
        == len(books)
        == len(edge_case_events) + len(sparse_events)
    )

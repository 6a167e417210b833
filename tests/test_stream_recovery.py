"""Streaming jobs recover from restarts and batch replays without losing or duplicating data."""

import random
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta

import pytest

from tapewatch.operators.depth_replay import BOOK_MEASURES
from tapewatch.operators.forest import score_by_imbalance
from tapewatch.operators.ladders import get_published_levels
from tapewatch.operators.stress import ScenarioGrid
from tapewatch.operators.wash import find_ringleaders
from tapewatch.plans import books_sql, depth_sql, feed_sql, streams, wash_sql
from tapewatch.sources import tables
from tapewatch.sources.history import DetectionLog
from tapewatch.sources.snapshots import MAX_RETAINED_SNAPSHOTS, SnapshotStore
from tapewatch.sources.storage import checkpoint
from tapewatch.sources.stores import KeyedTable
from tapewatch.sources.wire import parse_events
from tapewatch.streaming import feed, trackers
from tapewatch.streaming.books import books_per_window
from tapewatch.streaming.detector import Detector, watch_feed
from tapewatch.streaming.runtime import open_stream
from tests.support import expected
from tests.support.folders import (
    assert_rows_equal,
    index_by_key,
    group_by,
    select_columns,
    collect_rows,
)
from tests.support.made_up import write_table

NO_DATA_BATCHES_KEY = "spark.sql.streaming.noDataMicroBatches.enabled"


@pytest.fixture
def interrupted(spark, tmp_path):
    """Run a job on two batches with a simulated crash between them, and return its output directory."""

    def run(job, table, first_batch, second_batch):
        (tmp_path / "in").mkdir()
        paths = [str(tmp_path / name) for name in ("in", "out", "checkpoint")]
        write_table(tmp_path / "in/first.parquet", table, first_batch)
        spark.conf.set(NO_DATA_BATCHES_KEY, "false")
        try:
            job(spark, *paths, drain=True).awaitTermination()
        finally:
            spark.conf.unset(NO_DATA_BATCHES_KEY)
        # Delete the commit files to simulate a crash just after the batch wrote its output.
        for commit_file in ("0", ".0.crc"):
            (tmp_path / "checkpoint/commits" / commit_file).unlink(missing_ok=True)
        write_table(tmp_path / "in/second.parquet", table, second_batch)
        query = job(spark, *paths, drain=True)
        query.awaitTermination()
        assert query.recentProgress[0]["batchId"] == 0
        return paths[1]

    return run


def split_with_overlap(rows, sort_column=None):
    """Sort the rows (or shuffle, if no column is given) and split them into halves that share the middle row."""
    rows = (
        sorted(rows, key=lambda row: row[sort_column])
        if sort_column
        else random.Random(1).sample(rows, len(rows))
    )
    return rows[: len(rows) // 2 + 1], rows[len(rows) // 2 :]


def split_by_sequence(rows):
    first_batch, second_batch = split_with_overlap(rows, "seq")
    return first_batch[::-1], second_batch[::-1] + first_batch[::7]


def split_by_log_time(data):
    first_batch, second_batch = split_with_overlap(
        data.table("depth_events"), "logged_at"
    )
    return first_batch, [
        *second_batch,
        {"logged_at": second_batch[-1]["logged_at"] + timedelta(minutes=1)},
    ]


def assert_columns_match(df, expected_rows, *key_columns):
    assert_rows_equal(
        select_columns(collect_rows(df), *expected_rows[0]), expected_rows, *key_columns
    )


def test_event_books_recover_after_crash(spark, made_up, interrupted):
    output = interrupted(
        trackers.record_event_books,
        tables.DEPTH_EVENTS,
        *split_by_sequence(made_up.table("depth_events")),
    )
    expected_rows = select_columns(
        expected.books_after_each_event(made_up),
        "symbol",
        "seq",
        *BOOK_MEASURES,
        "cancel_rate",
    )
    assert_columns_match(spark.read.parquet(output), expected_rows, "symbol", "seq")


def test_window_books_recover_after_crash(spark, made_up, interrupted):
    output = interrupted(
        trackers.record_window_books, tables.DEPTH_EVENTS, *split_by_log_time(made_up)
    )
    assert_columns_match(
        spark.read.parquet(output),
        expected.window_features(made_up),
        "symbol",
        "window_start",
    )


def test_late_events_recover_after_crash(spark, made_up, interrupted):
    output = interrupted(
        trackers.record_late_events, tables.DEPTH_EVENTS, *split_by_log_time(made_up)
    )
    assert_columns_match(
        spark.read.parquet(output), made_up.sql(depth_sql.LATE_EVENTS), "symbol", "seq"
    )


def test_published_levels_handle_out_of_order_events(spark, made_up, interrupted):
    output = interrupted(
        trackers.track_published_levels,
        tables.DEPTH_EVENTS,
        *split_with_overlap(made_up.table("depth_events")),
    )
    levels_df = get_published_levels(KeyedTable(spark, output).read())
    assert_columns_match(
        levels_df, made_up.sql(depth_sql.PUBLISHED_LEVELS), "symbol", "side", "price"
    )


def test_older_capture_does_not_overwrite_newer(spark, made_up, interrupted):
    older, newer = split_with_overlap(made_up.table("book_states"), "captured_at")
    latest_df = KeyedTable(
        spark,
        interrupted(trackers.track_latest_captures, tables.BOOK_STATES, newer, older),
    ).read()
    assert_columns_match(latest_df, made_up.sql(books_sql.LATEST_SNAPSHOTS), "symbol")
    assert all(
        len(row["bids"]) + len(row["asks"]) == row["num_orders"]
        for row in collect_rows(latest_df)
    )


def test_order_books_recover_after_crash(spark, made_up, interrupted):
    output = interrupted(
        trackers.track_order_books,
        tables.ORDER_EVENTS,
        *split_by_sequence(made_up.table("order_events")),
    )
    assert_columns_match(
        KeyedTable(spark, output).read(),
        expected.closing_order_measures(made_up),
        "symbol",
    )


def test_trade_graph_and_communities_recover_after_crash(spark, made_up, interrupted):
    output = interrupted(
        trackers.track_communities,
        tables.TRADES,
        *split_with_overlap(made_up.table("trades")),
    )
    edges, members = trackers.community_tables(spark, output)
    assert_columns_match(
        edges.read(), made_up.sql(wash_sql.TRADE_EDGES), "buyer", "seller"
    )
    assert_columns_match(members.read(), made_up.sql(wash_sql.MEMBER_SHARES), "account")


def test_collector_recovers_after_crash(spark, made_up, interrupted):
    messages = made_up.table("feed_messages")
    output = interrupted(
        feed.collect_feed, tables.FEED_MESSAGES, messages[::2], messages[1::2]
    )
    events = made_up.sql(feed_sql.NORMALIZED_EVENTS)
    assert_columns_match(
        parse_events(spark.read.parquet(f"{output}/events")), events, "message_id"
    )
    dropped_counts = collect_rows(
        spark.read.parquet(f"{output}/message_counts").filter("not published")
    )
    assert sum(row["count"] for row in dropped_counts) == len(messages) - len(events)


def final_totals(data):
    last_row = max(data.sql(feed_sql.RUNNING_TOTALS), key=lambda row: row["messages"])
    return [
        {
            name: value
            for name, value in last_row.items()
            if name not in ("message_id", "received_at")
        }
    ]


def test_feed_totals_recover_after_crash(spark, made_up, interrupted):
    messages = made_up.table("feed_messages")
    output = interrupted(
        feed.track_feed_totals, tables.FEED_MESSAGES, messages[::2], messages[1::2]
    )
    assert_columns_match(KeyedTable(spark, output, []).read(), final_totals(made_up))


def test_feed_totals_without_restart(data):
    totals = data.run(streams.stream_feed_stats)
    assert totals[0]["output_bytes"] > 0
    assert_rows_equal(
        select_columns(totals, *final_totals(data)[0]), final_totals(data)
    )


def test_detector_recovers_after_crash(spark, made_up, interrupted):
    ringleaders_df = checkpoint(
        find_ringleaders(tables.TRADES.load(spark, made_up.path), ["symbol"])
    )
    detector = Detector(
        score_by_imbalance,
        ScenarioGrid.of(tables.SCENARIOS.load(spark, made_up.path)),
        ringleaders_df,
    )

    def start_detector(spark, source, *paths, drain):
        return detector.watch(
            books_per_window(open_stream(spark, source, tables.DEPTH_EVENTS.schema)),
            *paths,
            drain,
        )

    output = interrupted(
        start_detector, tables.DEPTH_EVENTS, *split_by_log_time(made_up)
    )
    window_key = ("symbol", "window_start")
    alerts = expected.baseline_window_alerts(made_up)
    assert_columns_match(
        spark.read.parquet(f"{output}/verdicts"),
        select_columns(expected.window_features(made_up), *window_key),
        *window_key,
    )
    assert_columns_match(spark.read.parquet(f"{output}/alerts"), alerts, *window_key)

    expected_log_keys = {
        (*key, detection_type)
        for key in index_by_key(alerts, *window_key)
        for detection_type in ("SPOOFING", "WASH_TRADING", "RINGLEADER")
        if detection_type == "SPOOFING" or key[0] in expected.leaders_by_symbol(made_up)
    }
    log_rows = collect_rows(DetectionLog(spark, output).read())
    assert (
        index_by_key(log_rows, "symbol", "detected_at", "detection_type").keys()
        == expected_log_keys
    )
    newest_first = sorted(alerts, key=lambda alert: alert["window_start"], reverse=True)
    history = [
        alert
        for symbol_alerts in group_by(newest_first, "symbol").values()
        for alert in symbol_alerts[:MAX_RETAINED_SNAPSHOTS]
    ]
    store = SnapshotStore(spark, f"{output}/snapshots")
    assert_columns_match(
        store.history().withColumnRenamed("snapshot_at", window_key[1]),
        select_columns(history, *window_key),
        *window_key,
    )
    latest = [
        max(symbol_alerts, key=lambda alert: alert["window_start"])
        for symbol_alerts in group_by(alerts, "symbol").values()
    ]
    assert_columns_match(
        store.latest().withColumnRenamed("snapshot_at", window_key[1]),
        select_columns(latest, *window_key, "avg_risk"),
        "symbol",
    )


def test_live_feed_stops_all_queries_together_and_resumes(
    spark, made_up, model_dir, tmp_path
):
    messages = sorted(
        made_up.table("feed_messages"), key=lambda message: message["received_at"]
    )
    heartbeat = {"received_at": messages[-1]["received_at"] + timedelta(minutes=1)}
    input_paths = (
        tables.INSTRUMENTS.path(made_up.path),
        model_dir,
        tables.TRADES.path(made_up.path),
    )
    args = (
        spark,
        f"{tmp_path}/in",
        *input_paths,
        f"{tmp_path}/out",
        f"{tmp_path}/checkpoint",
    )
    (tmp_path / "in").mkdir()

    write_table(tmp_path / "in/first.parquet", tables.FEED_MESSAGES, messages[:200])
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(watch_feed, *args)
        while not (
            future.done() or (tmp_path / "checkpoint/detector/commits/0").exists()
        ):
            time.sleep(0.2)
        for query in spark.streams.active[:1]:
            query.stop()
        future.result()
    assert not spark.streams.active

    write_table(
        tmp_path / "in/second.parquet",
        tables.FEED_MESSAGES,
        [*messages[200:], heartbeat],
    )
    watch_feed(*args, drain=True)
    expected_rows = [
        key | book.features()
        for key, book in expected.window_books(expected.subscribed_feed_logs(made_up))
    ]
    assert_columns_match(
        spark.read.parquet(f"{tmp_path}/out/verdicts"),
        expected_rows,
        "symbol",
        "window_start",
    )

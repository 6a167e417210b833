"""Check five-second windowed books and the streaming detector's verdicts against a brute-force reference."""

from datetime import UTC, timedelta
from operator import itemgetter

from tapewatch.plans import streams, wash_sql
from tapewatch.sources.tables import DEPTH_EVENTS, SCENARIOS, TRADES
from tapewatch.streaming.detector import watch_depth
from tests.support import brute_force, expected
from tests.support.folders import (
    DataFolder,
    assert_rows_equal,
    index_by_key,
    group_by,
    collect_rows,
)
from tests.support.made_up import write_table, write_tables

WINDOW_KEY_COLUMNS = ("symbol", "window_start")
RECORD_KEY_COLUMNS = ("detected_at", "symbol", "detection_type")


def assert_verdicts(data, actual_rows, books, key_columns, get_leader):
    """Assert that each book has a row matching the reference features and the verdict for that row's probability."""
    rows_by_key = index_by_key(actual_rows, *key_columns)
    expected_rows = []
    for window_fields, book in books:
        probability = rows_by_key[tuple(window_fields[name] for name in key_columns)][
            "prob_spoofing"
        ]
        assert 0 <= probability <= 1
        stress_results = (
            brute_force.run_stress_scenarios(
                book, book.suspect(), data.table("scenarios")
            )
            if probability > 0.6
            else None
        )
        verdict = brute_force.compute_verdict(
            stress_results, get_leader(window_fields.get("symbol"))
        )
        expected_rows.append(
            {
                **window_fields,
                **book.features(),
                "prob_spoofing": probability,
                **verdict,
            }
        )
    assert_rows_equal(actual_rows, expected_rows, *key_columns)


def test_one_book_per_symbol_and_window(data):
    assert_rows_equal(
        data.run(streams.stream_trigger_books),
        expected.window_features(data),
        *WINDOW_KEY_COLUMNS,
    )


def test_alerts_with_imbalance_baseline(data):
    assert_rows_equal(
        data.run(streams.stream_spoofing_alerts),
        expected.baseline_window_alerts(data),
        *WINDOW_KEY_COLUMNS,
    )


def test_depth_stream_verdicts(data):
    books = expected.window_books(expected.depth_logs(data))
    assert_verdicts(
        data,
        data.run(streams.detect_depth_stream),
        books,
        WINDOW_KEY_COLUMNS,
        expected.leaders_by_symbol(data).get,
    )


def test_streaming_verdicts_continue_after_archive_backfill(
    spark, made_up, model_dir, tmp_path
):
    events = sorted(made_up.table("depth_events"), key=itemgetter("logged_at"))
    split_index = len(events) * 2 // 3
    heartbeat = {"logged_at": events[-1]["logged_at"] + timedelta(minutes=1)}
    (tmp_path / "in").mkdir()
    write_table(
        archive_path := tmp_path / "archive.parquet", DEPTH_EVENTS, events[:split_index]
    )
    write_table(
        tmp_path / "in/live.parquet", DEPTH_EVENTS, [*events[split_index:], heartbeat]
    )
    paths = (
        f"{tmp_path}/in",
        model_dir,
        TRADES.path(made_up.path),
        f"{tmp_path}/out",
        f"{tmp_path}/checkpoint",
    )
    watch_depth(
        spark,
        *paths,
        SCENARIOS.path(made_up.path),
        drain=True,
        archive_path=str(archive_path),
    ).awaitTermination()

    verdicts = collect_rows(
        spark.read.parquet(f"{tmp_path}/out/verdicts").drop("spoofing_events")
    )
    books = expected.window_books(expected.depth_logs(made_up))
    assert_verdicts(
        made_up,
        verdicts,
        books,
        WINDOW_KEY_COLUMNS,
        expected.leaders_by_symbol(made_up).get,
    )


def daily_detections(data):
    leaders = expected.leaders_by_symbol(data)
    records = []
    for alert in expected.baseline_window_alerts(data):
        detected_at = alert["window_start"].astimezone(UTC)
        base_record = {
            "symbol": alert["symbol"],
            "detected_at": detected_at,
            "since": detected_at.replace(hour=0, minute=0, second=0),
        }
        base_record |= dict.fromkeys(
            ("avg_risk", "max_risk", "community_id", "ringleader")
        )
        fields_by_type = {
            "SPOOFING": {"avg_risk": alert["avg_risk"], "max_risk": alert["max_risk"]}
        }
        if leader := leaders.get(alert["symbol"]):
            fields_by_type["WASH_TRADING"] = {"community_id": leader["community_id"]}
            fields_by_type["RINGLEADER"] = {
                "ringleader": leader["ringleader"],
                "avg_risk": alert["avg_risk"],
            }
        records += [
            {**base_record, "detection_type": detection_type, **fields}
            for detection_type, fields in fields_by_type.items()
        ]
    records_by_day = group_by(
        sorted(records, key=itemgetter(*RECORD_KEY_COLUMNS)), "since"
    )
    return [
        record | {"position": position}
        for day_records in records_by_day.values()
        for position, record in enumerate(day_records, 1)
    ]


def test_live_detection_history_covers_every_day(data):
    assert_rows_equal(
        data.run(streams.live_detection_history),
        daily_detections(data),
        *RECORD_KEY_COLUMNS,
    )


def test_live_detection_history_includes_records_older_than_a_week(
    spark, made_up, tmp_path
):
    events = made_up.table("depth_events")
    shifted_events = [
        event
        | {
            "symbol": f"{event['symbol']}2",
            "logged_at": event["logged_at"] + timedelta(days=30),
        }
        for event in events
    ]
    other_tables = {
        SCENARIOS: made_up.table("scenarios"),
        TRADES: made_up.table("trades"),
    }
    data = DataFolder(
        spark,
        write_tables(tmp_path, {DEPTH_EVENTS: events + shifted_events, **other_tables}),
    )
    actual_rows = data.run(streams.live_detection_history)
    timestamps = [row["detected_at"] for row in actual_rows]
    assert max(timestamps) - min(timestamps) >= timedelta(days=30)
    assert_rows_equal(actual_rows, daily_detections(data), *RECORD_KEY_COLUMNS)


def test_raw_feed_verdicts(data):
    books = expected.window_books(expected.subscribed_feed_logs(data))
    assert_verdicts(
        data,
        data.run(streams.detect_live_feed),
        books,
        WINDOW_KEY_COLUMNS,
        expected.leaders_by_symbol(data).get,
    )


def test_replay_file_verdicts(data):
    books = [
        (
            {
                "file_id": file_id,
                "window_no": window_no,
                "spoofing_events": sum(e["label"] == 1 for e in step.events),
            },
            step.book,
        )
        for file_id, events in expected.replay_logs(data).items()
        for window_no, step in brute_force.replay_windows(
            events, lambda event: event["event_no"] // 50
        ).items()
    ]
    leaders = (
        {"community_id": row["community_id"], "ringleader": row["account"]}
        for row in data.sql(wash_sql.RANKED_MEMBER_SHARES)
        if row["community_rank"] == 1 and row["is_ringleader"]
    )
    leader = next(leaders, None)
    assert_verdicts(
        data,
        data.run(streams.detect_replay_stream),
        books,
        ("file_id", "window_no"),
        lambda _: leader,
    )

"""Tests for dataset job outputs and the CLI."""

import json

import pytest

from tapewatch import cli, settings
from tapewatch.jobs import datasets
from tapewatch.operators.episodes import EpisodeSettings
from tapewatch.plans import files_sql
from tapewatch.plans.feed import feed_message_triage
from tapewatch.sources.replays import audit_replays, extract_replay_events
from tapewatch.sources.tables import MATRIX_LINES, REPLAY_FILES
from tapewatch.sources.wire import parse_events
from tests.support.folders import (
    assert_rows_equal,
    group_by,
    read_json_records,
    limits,
    select_columns,
    collect_rows,
)

EVENT_COLUMNS = ("file_id", "event_ms", "bids", "asks")


def get_rejected_files(rows):
    return select_columns(
        (row for row in rows if row["status"] != "ok"), "file_id", "status"
    )


def test_converted_range_is_written_in_order_across_documents(spark, made_up, tmp_path):
    with limits(spark, {settings.PAGE_ITEMS: 16}):
        datasets.convert_matrices(
            spark,
            MATRIX_LINES.path(made_up.path),
            str(tmp_path),
            start=30,
            max_rows=100,
        )

    converted = sorted(
        made_up.sql(files_sql.CONVERTED_EVENTS), key=lambda event: event["sample_no"]
    )
    selected_by_file = group_by(
        (
            e | {"event_ms": e["event_ms"] - 3000}
            for e in converted
            if 30 <= e["sample_no"] < 130
        ),
        "file_id",
    )
    expected = [
        {"event_no": n, **event}
        for events in selected_by_file.values()
        for n, event in enumerate(select_columns(events, *EVENT_COLUMNS))
    ]
    documents_df = REPLAY_FILES.read(spark, f"{tmp_path}/replays")
    assert_rows_equal(
        select_columns(
            collect_rows(extract_replay_events(documents_df).events),
            "event_no",
            *EVENT_COLUMNS,
        ),
        expected,
        "file_id",
        "event_no",
    )
    pages = [json.loads(row["body"]) for row in collect_rows(documents_df)]
    assert max(map(len, pages)) == 16 and list(pages[0][0]) == ["e", "E", "b", "a"]

    shapes = made_up.sql(files_sql.MATRIX_SHAPES)
    assert_rows_equal(
        read_json_records(tmp_path / "rejected"), get_rejected_files(shapes), "file_id"
    )
    expected_report = [
        {
            "file_id": shape["file_id"],
            "samples_read": shape["sample_count"],
            "events_saved": len(selected_by_file.get(shape["file_id"], [])),
        }
        for shape in shapes
        if shape["status"] == "ok"
    ]
    assert_rows_equal(
        read_json_records(tmp_path / "report"), expected_report, "file_id"
    )


def test_malformed_document_rejects_entire_file(spark):
    # Synthetic data: the second document of file 1 is truncated.
    documents_df = spark.createDataFrame(
        [(1, 0, "[{}]"), (1, 1, "[{"), (2, 0, "[{}]"), (2, 1, "[{}]")],
        REPLAY_FILES.schema,
    )
    events_df, sizes_df, rejected_df = extract_replay_events(documents_df)
    assert sorted(events_df.select("file_id", "event_no").collect()) == [(2, 0), (2, 1)]
    assert (sizes_df.collect(), rejected_df.collect()) == ([(2, 2)], [(1, "bad_json")])
    assert sorted(
        audit_replays(documents_df).select("file_id", "events").collect()
    ) == [(1, None), (2, 2)]


def test_inject_spoofing_writes_labelled_replays_and_report(spark, made_up, tmp_path):
    episode_settings = EpisodeSettings(episodes=3, min_length=4, max_length=6, seed=5)
    events = collect_rows(
        datasets.inject_spoofing(
            spark, REPLAY_FILES.path(made_up.path), str(tmp_path), episode_settings
        )
    )

    written = {
        row["file_id"]: json.loads(row["body"])
        for row in collect_rows(REPLAY_FILES.read(spark, f"{tmp_path}/replays"))
    }
    for event in events:
        assert written[event["file_id"]][event["event_no"]] == {
            "e": event["event_type"],
            "E": event["event_ms"],
            "b": event["bids"],
            "a": event["asks"],
            "label": event["label"],
            "spoofing_injected": event["label"] == 1,
            **{
                f"spoofing_{name}": event[name]
                for name in ("episode_id", "side", "phase", "multiplier")
            },
        }
    assert_rows_equal(
        read_json_records(tmp_path / "rejected"),
        get_rejected_files(made_up.sql(files_sql.REPLAY_AUDIT)),
        "file_id",
    )
    file_report = next(
        row for row in read_json_records(tmp_path / "report") if row["file_id"] == 0
    )
    assert (
        file_report["episodes_requested"],
        file_report["episodes_placed"],
        file_report["events"],
    ) == (3, 3, 700)
    assert (
        file_report["spoofing"]
        == sum(event["label"] for event in written[0])
        == 700 - file_report["normal"]
    )


def test_cli_writes_feature_csv(spark, made_up, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    cli.main(
        [
            "build-features",
            "--replays-path",
            REPLAY_FILES.path(made_up.path),
            "--output-dir",
            str(tmp_path),
        ]
    )

    parts = [
        part.read_text().splitlines() for part in (tmp_path / "features").glob("part-*")
    ]
    assert {lines[0] for lines in parts} == {
        "spread,bid_vol,ask_vol,imbalance,cancel_rate,label"
    }
    labels = [line.rpartition(",")[2] for lines in parts for line in lines[1:]]
    (report,) = read_json_records(tmp_path / "report")
    assert (report["total"], report["spoofing"]) == (len(labels), labels.count("1"))


def test_settings_are_exposed_as_cli_options():
    options = cli.build_parser().parse_args(
        ["inject-spoofing", "--replays-path", "a", "--output-dir", "b", "--seed", "3"]
    )
    assert (options.seed, options.max_multiplier, options.job) == (
        3,
        15.0,
        datasets.inject_spoofing,
    )
    with pytest.raises(SystemExit):
        cli.build_parser().parse_args(["inject-spoofing"])


def test_republishing_overwrites_entries_and_preserves_other_files(
    spark, made_up, tmp_path
):
    (tmp_path / "notes.txt").write_text("kept")
    counts = [
        datasets.publish_replays(
            spark, REPLAY_FILES.path(made_up.path), str(tmp_path)
        ).count()
        for _ in range(2)
    ]
    assert counts == [len(made_up.sql(files_sql.REPLAY_EVENTS))] * 2
    assert (tmp_path / "notes.txt").exists()


def test_export_import_round_trip_preserves_book_state_across_documents(
    spark, made_up, tmp_path
):
    def build_round_trip_features(page_items):
        output_dir = f"{tmp_path}/{page_items}"
        with limits(spark, {settings.PAGE_ITEMS: page_items}):
            datasets.convert_matrices(
                spark, MATRIX_LINES.path(made_up.path), output_dir
            )
        datasets.export_replays(spark, f"{output_dir}/replays", f"{output_dir}/plain")
        datasets.import_replays(spark, f"{output_dir}/plain", f"{output_dir}/imported")
        return collect_rows(
            datasets.build_features(
                spark, REPLAY_FILES.path(f"{output_dir}/imported"), output_dir
            )
        )

    assert_rows_equal(
        build_round_trip_features(7),
        build_round_trip_features(10**9),
        "file_id",
        "event_no",
    )
    for file_id, events in group_by(
        made_up.sql(files_sql.CONVERTED_EVENTS), "file_id"
    ).items():
        export_path = tmp_path / f"7/plain/{file_id}.json"
        assert [event["E"] for event in json.loads(export_path.read_text())] == sorted(
            e["event_ms"] for e in events
        )


def test_published_entries_preserve_raw_json(spark, tmp_path):
    events = [
        '{"ids":[7,8], "E":1.50}',
        '{ "b": [[1e2, 0.10]],\n "note": "\\"}{\\\\", "x": {"y": [{}]} }',
        "{}",
    ]
    files_df = spark.createDataFrame(
        [(5, f" [{' ,'.join(events)}]\n"), (6, "[{}")], "file_id bigint, body string"
    )
    files_df.write.parquet(f"{tmp_path}/replays")
    entries_df = datasets.publish_replays(spark, f"{tmp_path}/replays", str(tmp_path))
    assert sorted(entries_df.collect()) == [
        (5, event_no, event) for event_no, event in enumerate(events)
    ]
    assert parse_events(entries_df).filter("event_no = 1").first().bids == [
        ["1e2", "0.10"]
    ]


def test_non_depth_messages_are_quarantined_unchanged(spark, made_up, tmp_path):
    kinds = {
        row["message_id"]: row["kind"]
        for row in collect_rows(feed_message_triage(spark, made_up.path, str(tmp_path)))
    }
    expected = [
        row
        for row in made_up.table("feed_messages")
        if kinds[row["message_id"]] in ("malformed", "other")
    ]
    assert_rows_equal(
        collect_rows(spark.read.parquet(f"{tmp_path}/set_aside")),
        expected,
        "message_id",
    )

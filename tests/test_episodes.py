"""Tests for spoofing episode placement and injection into depth events."""

from itertools import pairwise
from statistics import fmean

import pytest

from tapewatch.jobs.datasets import inject_into_archive
from tapewatch.operators.episodes import EpisodeSettings, plan_episodes
from tapewatch.plans import files
from tapewatch.sources.tables import DEPTH_EVENTS
from tests.support import brute_force
from tests.support.expected import replay_logs
from tests.support.folders import Rounded, assert_rows_equal, group_by, collect_rows


def assert_valid_plan(episodes, event_counts):
    by_file = group_by(episodes, "file_id")
    assert by_file.keys() <= event_counts.keys()
    for file_id, event_count in event_counts.items():
        file_episodes = sorted(
            by_file.get(file_id, []), key=lambda episode: episode["start_no"]
        )
        assert (
            min(100, event_count // 50)
            <= len(file_episodes)
            <= (100 if event_count > 25 else 0)
        )
        assert len(
            {episode["episode_id"] for episode in file_episodes} & set(range(1, 101))
        ) == len(file_episodes)
        assert all(
            previous["end_no"] < current["start_no"]
            for previous, current in pairwise(file_episodes)
        )
        for episode in file_episodes:
            assert 10 <= episode["start_no"] and episode["end_no"] <= event_count - 5
            assert 10 <= episode["end_no"] - episode["start_no"] <= 20
            assert (
                episode["side"] in ("BID", "ASK") and 8 <= episode["multiplier"] <= 15
            )


def collect_planned_episodes(spark, event_counts, settings=EpisodeSettings()):
    counts_df = spark.createDataFrame(
        list(event_counts.items()), "file_id bigint, events bigint"
    )
    return collect_rows(
        plan_episodes(counts_df, ["file_id"], settings).orderBy("file_id", "episode_id")
    )


def test_plan_is_valid_for_replay_files(data):
    event_counts = {
        file_id: len(events) for file_id, events in replay_logs(data).items()
    }
    assert_valid_plan(data.run(files.plan_spoof_episodes), event_counts)


def test_plan_is_valid_across_file_sizes(spark):
    event_counts = dict(enumerate([*range(300), 2_114, 5_000, 10**12]))
    assert_valid_plan(collect_planned_episodes(spark, event_counts), event_counts)


def test_episode_parameters_and_positions_are_uniformly_distributed(spark):
    episodes = collect_planned_episodes(spark, dict.fromkeys(range(30), 100_000))
    assert {episode["end_no"] - episode["start_no"] for episode in episodes} == set(
        range(10, 21)
    )
    assert fmean(
        episode["end_no"] - episode["start_no"] for episode in episodes
    ) == pytest.approx(15, abs=0.3)
    assert fmean(episode["side"] == "BID" for episode in episodes) == pytest.approx(
        0.5, abs=0.05
    )
    assert fmean(episode["multiplier"] for episode in episodes) == pytest.approx(
        11.5, abs=0.2
    )
    assert fmean(episode["start_no"] for episode in episodes) == pytest.approx(
        50_000, rel=0.02
    )


def test_plan_depends_on_seed_but_not_on_other_files(spark):
    baseline = collect_planned_episodes(spark, {4: 900})
    assert [
        episode
        for episode in collect_planned_episodes(spark, {1: 70, 4: 900, 9: 300})
        if episode["file_id"] == 4
    ] == baseline
    assert (
        collect_planned_episodes(spark, {4: 900}, EpisodeSettings(seed=1)) != baseline
    )


def test_episode_count_can_scale_with_event_count(spark):
    episodes = collect_planned_episodes(
        spark,
        {1: 49, 2: 50, 3: 500, 4: 501},
        EpisodeSettings(events_per_episode=500, min_events=50),
    )
    assert [episode["file_id"] for episode in episodes] == [2, 3, 4, 4]


def test_settings_reject_min_length_above_max_length():
    with pytest.raises(ValueError, match="min_length"):
        EpisodeSettings(min_length=5, max_length=4)


def expected_injected_event(event, episodes):
    row = {
        name: event[name]
        for name in ("file_id", "event_no", "event_ms", "bids", "asks")
    }
    row |= {
        "label": 0,
        "episode_id": None,
        "side": None,
        "phase": None,
        "multiplier": None,
    }
    for episode in episodes:
        side_column = "bids" if episode["side"] == "BID" else "asks"
        levels = event[side_column]
        if (
            episode["start_no"] <= event["event_no"] < episode["end_no"]
            and levels
            and levels[0]
        ):
            quantities = [
                brute_force.number(level[1])
                for level in levels
                if level and len(level) > 1
            ]
            total, count = 0.0, 0
            for quantity in quantities:
                if quantity is not None and quantity > 0:
                    total, count = total + quantity, count + 1
            is_cancel_phase = event["event_no"] >= episode["end_no"] - 2
            wall_quantity = (
                0
                if is_cancel_phase
                else episode["multiplier"] * (total / count if count else 1)
            )
            row |= {
                side_column: [[levels[0][0], f"{wall_quantity:.6f}"], *levels[1:]],
                "label": 1,
                "episode_id": episode["episode_id"],
                "side": episode["side"],
                "phase": "cancel" if is_cancel_phase else "spoof_wall",
                "multiplier": Rounded(episode["multiplier"], 4),
            }
    return row


def test_injection_applies_only_planned_changes(data):
    plan = group_by(data.run(files.plan_spoof_episodes), "file_id")
    expected = [
        expected_injected_event(event, plan.get(file_id, []))
        for file_id, events in replay_logs(data).items()
        for event in events
    ]
    assert {row["phase"] for row in expected} == {None, "spoof_wall", "cancel"}
    assert_rows_equal(
        data.run(files.inject_spoofing_replay), expected, "file_id", "event_no"
    )


def test_archive_injection_applies_explicit_plan(spark, tmp_path):
    bids_per_event = [
        [["9", "1"]],
        [["9", "2", "x"], ["8", "4"], ["7", "-1"]],
        [],
        [[None]],
        [["9", "1"]],
        [["9", "1"]],
    ]
    rows = [
        {"symbol": "x", "seq": 10 * n, "bids": bids, "label": 1}
        for n, bids in enumerate(bids_per_event)
    ]
    plan_df = spark.createDataFrame(
        [("x", 1, 1, 6, "BID", 2.5)],
        "symbol string, episode_id int, start_no bigint, end_no bigint, side string, multiplier double",
    )
    labelled_df = inject_into_archive(
        spark.createDataFrame(rows + rows[:2], DEPTH_EVENTS.schema),
        plan_df,
        str(tmp_path),
    )
    assert labelled_df.orderBy("seq").select("label", "bids").collect() == [
        (0, [["9", "1"]]),
        (1, [["9", "7.500000"], ["8", "4"], ["7", "-1"]]),
        (0, []),
        (1, [[None, "2.500000"]]),
        (1, [["9", "0.000000"]]),
        (1, [["9", "0.000000"]]),
    ]

"""Incremental loads into the depth archive. Its full contents are checked against SQL elsewhere."""

import json
from datetime import timedelta

from tapewatch.jobs.archive import (
    NO_SEQUENCE,
    NO_SYMBOL,
    archive_messages,
    depth_archive,
    read_quarantined_events,
)
from tapewatch.plans.depth import replay_depth_books
from tapewatch.sources.tables import FEED_MESSAGES
from tests.support.made_up import START


def make_message(message_id, day_offset, seq, symbol="a"):
    """Build a synthetic feed message containing a depth update."""
    payload = {
        "e": "depthUpdate",
        "U": 1,
        "u": seq,
        "b": [["1", str(message_id)]],
        "a": [],
    }
    return message_id, START + timedelta(days=day_offset), symbol, json.dumps(payload)


def test_earlier_duplicate_moves_event_and_rewrites_only_affected_partitions(
    spark, tmp_path
):
    def ingest(*messages):
        archive_messages(
            spark.createDataFrame(messages, FEED_MESSAGES.schema), str(tmp_path)
        )
        return {path: path.stat().st_mtime_ns for path in tmp_path.rglob("part-*")}

    invalid = (
        make_message(6, 0, "5"),
        make_message(7, 0, 5.0),
        make_message(8, 0, 2**63),
        make_message(9, 0, 5, None),
    )
    first_mtimes = ingest(make_message(1, 1, 10), make_message(2, 2, 11), *invalid)
    second_mtimes = ingest(make_message(3, 0, 11), make_message(4, 3, 10), *invalid)
    assert (
        ingest(
            make_message(1, 1, 10),
            make_message(2, 2, 11),
            make_message(3, 0, 11),
            *invalid,
        )
        == second_mtimes
    )

    archived = sorted(
        depth_archive(spark, str(tmp_path))
        .read()
        .select("seq", "message_id", "day")
        .collect()
    )
    assert [row[:2] for row in archived] == [(10, 1), (11, 3)]
    assert {
        path.parent.name for path, _ in first_mtimes.items() & second_mtimes.items()
    } == {f"day={archived[0].day}", "set_aside"}
    reasons = sorted(
        read_quarantined_events(spark, str(tmp_path))
        .select("message_id", "reason")
        .collect()
    )
    assert reasons == [
        (6, NO_SEQUENCE),
        (7, NO_SEQUENCE),
        (8, NO_SEQUENCE),
        (9, NO_SYMBOL),
    ]
    assert sorted(
        replay_depth_books(spark, str(tmp_path)).select("seq", "bid_total").collect()
    ) == [(10, 100), (11, 300)]

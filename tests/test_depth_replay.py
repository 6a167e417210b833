"""Check order books rebuilt from depth events against a brute-force replay."""

import math

from tapewatch.operators.depth_replay import replay_depth, extract_two_sided_features
from tapewatch.operators.ladders import get_ladders_as_of
from tapewatch.plans import depth, feed, files, streams
from tapewatch.sources.tables import DEPTH_EVENTS
from tests.support import brute_force
from tests.support.expected import (
    books_after_each_event,
    feed_logs,
    replay_logs,
    steps_by_symbol,
)
from tests.support.folders import assert_rows_equal, select_columns, collect_rows


def test_book_after_each_event(any_size):
    expected = select_columns(
        books_after_each_event(any_size), "symbol", "seq", *depth.BOOK_MEASURES
    )
    assert_rows_equal(any_size.run(depth.replay_depth_books), expected, "symbol", "seq")


def test_streaming_books_match_reference_replay(data):
    expected = select_columns(
        books_after_each_event(data),
        "symbol",
        "seq",
        *depth.BOOK_MEASURES,
        "cancel_rate",
    )
    assert_rows_equal(data.run(streams.stream_depth_books), expected, "symbol", "seq")


def test_level_churn(data):
    expected = select_columns(
        books_after_each_event(data),
        "symbol",
        "seq",
        "cancelled",
        "new_levels",
        "persistent",
        "cancel_rate",
    )
    assert_rows_equal(data.run(depth.depth_level_churn), expected, "symbol", "seq")


def test_features_of_two_sided_books(any_size):
    two_sided = [
        row
        for row in books_after_each_event(any_size)
        if row["bid_levels"] and row["ask_levels"]
    ]
    expected = select_columns(
        two_sided,
        "symbol",
        "seq",
        "spread",
        "bid_vol",
        "ask_vol",
        "imbalance",
        "cancel_rate",
        "label",
    )
    assert_rows_equal(
        any_size.run(depth.depth_event_features), expected, "symbol", "seq"
    )


def test_final_price_levels(any_size):
    final_books = {
        symbol: steps[-1].book for symbol, steps in steps_by_symbol(any_size).items()
    }
    suspect_order_ids = {symbol: book.suspect() for symbol, book in final_books.items()}
    expected = [
        {
            "symbol": symbol,
            "side": side,
            "price": level.price,
            "volume": level.volume,
            "level_no": level_no,
            "is_suspect": level.order_id == suspect_order_ids[symbol],
        }
        for symbol, book in final_books.items()
        for side in ("BID", "ASK")
        for level_no, level in enumerate(book.queue(side), 1)
    ]
    assert_rows_equal(
        any_size.run(depth.depth_final_levels), expected, "symbol", "side", "price"
    )


def test_as_of_volume_lookup_by_price(any_size):
    def get_expected_row(probe):
        steps = steps_by_symbol(any_size).get(probe["symbol"], [])
        as_of_steps = [step for step in steps if step.events[0]["seq"] <= probe["seq"]]
        if not as_of_steps:
            return {"probe_id": probe["probe_id"], "book_seq": None, "volume": 0}
        has_price = probe["price"] is not None and math.isfinite(probe["price"])
        volume = (
            as_of_steps[-1]
            .book.levels(probe["side"])
            .get(has_price and brute_force.to_price(probe["price"]), 0)
        )
        return {
            "probe_id": probe["probe_id"],
            "book_seq": as_of_steps[-1].events[0]["seq"],
            "volume": volume,
        }

    expected = [get_expected_row(probe) for probe in any_size.table("depth_probes")]
    assert any(row["volume"] for row in expected)
    assert_rows_equal(any_size.run(depth.depth_at_price), expected, "probe_id")


def test_crossing_audit(data):
    expected = [
        {
            "symbol": symbol,
            "events": len(steps),
            "snapshots": sum(bool(step.events[0]["is_snapshot"]) for step in steps),
            "crossing_events": sum(step.traded > 0 for step in steps),
            "traded_lots": sum(step.traded for step in steps),
            "first_crossing_seq": next(
                (step.events[0]["seq"] for step in steps if step.traded), None
            ),
        }
        for symbol, steps in steps_by_symbol(data).items()
    ]
    assert_rows_equal(data.run(depth.depth_crossing_audit), expected, "symbol")


def test_symbols_ranked_by_risk(data):
    ranked_steps = sorted(
        (-round(steps[-1].book.score(), 9), symbol, steps[-1])
        for symbol, steps in steps_by_symbol(data).items()
    )
    expected = [
        {
            "symbol": symbol,
            "last_seq": step.events[0]["seq"],
            **step.book.quotes(),
            "cancel_rate": step.book.features()["cancel_rate"],
            "heuristic_score": step.book.score(),
            "risk_rank": rank,
        }
        for rank, (_, symbol, step) in enumerate(ranked_steps, 1)
    ]
    assert_rows_equal(data.run(depth.rank_symbols_by_risk), expected, "symbol")


def test_final_books_from_raw_feed(any_size):
    expected = []
    for symbol, events in feed_logs(any_size).items():
        book = brute_force.replay_each(events)[-1].book
        expected.append(
            {
                "symbol": symbol,
                "events": len(events),
                **book.quotes(),
                **book.features(),
                "heuristic_score": book.score(),
            }
        )
    assert_rows_equal(any_size.run(feed.feed_to_book_scores), expected, "symbol")


def test_features_from_replay_files(data):
    expected = [
        {
            "file_id": file_id,
            "event_no": event["event_no"],
            **book.features(),
            "label": event["label"] or 0,
        }
        for file_id, events in replay_logs(data).items()
        for (event,), book, _, _ in brute_force.replay_each(events)
        if book.spread() is not None
    ]
    assert_rows_equal(
        data.run(files.build_feature_dataset), expected, "file_id", "event_no"
    )


def test_features_across_spoofing_phases(spark):
    # Synthetic spoofing episode (bid wall, price rise, collapse) with hand-computed expected features.
    phases = [
        ("100.00:5.2 99.50:12 99.00:20", "100.50:4.8 101.00:15 101.50:25"),
        ("100.20:6.5 99.80:500 99.50:12", "100.60:3 101.00:10 101.50:15"),
        ("100.50:8 99.80:500 99.50:12", "102.00:1.5 102.50:8 103.00:10"),
        ("99.00:1 98.00:10 99.80:0", "100.10:40 100.50:50"),
    ]
    events = [
        {
            "symbol": "x",
            "seq": seq,
            "bids": [level.split(":") for level in bids.split()],
            "asks": [level.split(":") for level in asks.split()],
        }
        for seq, (bids, asks) in enumerate(phases)
    ]
    books = collect_rows(
        extract_two_sided_features(
            replay_depth(spark.createDataFrame(events, DEPTH_EVENTS.schema))
        ).orderBy("seq")
    )
    actual = [
        (
            float(b["best_bid"]),
            float(b["best_ask"]),
            b["bid_vol"],
            b["ask_vol"],
            b["cancel_rate"],
        )
        for b in books
    ]
    assert actual == [
        (100.0, 100.5, 2000, 2500, 0),
        (100.2, 100.5, 50000, 1500, 0),
        (100.5, 100.6, 50000, 1500, 1 / 12),
        (100.0, 100.1, 1200, 5000, 3 / 12),
    ]


def test_resting_level_is_returned_for_every_probe_until_removed(spark):
    rows = [
        {"symbol": "x", "seq": 3, "bids": [["9", "1"]]},
        {"symbol": "x", "seq": 900, "bids": [["9.0", "0"]]},
    ]
    probes_df = spark.range(1_000).selectExpr(
        "id as probe_id", "'x' as symbol", "id as seq"
    )
    ladders_df = get_ladders_as_of(
        spark.createDataFrame(rows, DEPTH_EVENTS.schema), probes_df
    )
    assert sorted(ladders_df.collect()) == [
        (probe_id, "BID", 9, 100, 3) for probe_id in range(3, 900)
    ]

"""Tests for order book reconstruction from an order log against a brute-force matching engine."""

from tapewatch.plans import orders, streams
from tests.support import brute_force
from tests.support.expected import (
    closing_order_measures,
    order_trails,
    quotes_and_counters,
)
from tests.support.folders import (
    assert_rows_equal,
    read_json_records,
    select_columns,
    collect_rows,
)


def closing_books(data):
    return {
        symbol: history[-1]["book"] for symbol, history in order_trails(data).items()
    }


def test_event_outcomes_match_reference(any_size):
    expected = [
        {
            **select_columns([step], "symbol", "seq", "outcome", "filled")[0],
            **quotes_and_counters(step["book"]),
        }
        for history in order_trails(any_size).values()
        for step in history
    ]
    assert_rows_equal(
        any_size.run(orders.order_log_outcomes), expected, "symbol", "seq"
    )


def test_resting_orders_match_reference(any_size):
    expected = [
        {"symbol": symbol, **order._asdict(), "queue_rank": rank}
        for symbol, book in closing_books(any_size).items()
        for side in ("BID", "ASK")
        for rank, order in enumerate(book.queue(side), 1)
    ]
    assert_rows_equal(
        any_size.run(orders.replay_order_log), expected, "symbol", "order_id"
    )


def test_closing_snapshots_match_reference(data):
    def to_order_rows(queue):
        return select_columns(
            (order._asdict() for order in queue), "order_id", "price", "volume"
        )

    expected = [
        {
            "symbol": symbol,
            "bids": to_order_rows(book.queue("BID")),
            "asks": to_order_rows(book.queue("ASK")),
            "num_orders": len(book.orders),
            **book.quotes(),
            "cancel_rate": book.features()["cancel_rate"],
            "heuristic_score": book.score(),
            "suspect_order_id": book.suspect(),
        }
        for symbol, book in closing_books(data).items()
    ]
    assert_rows_equal(data.run(orders.order_book_snapshots), expected, "symbol")


def test_closing_book_red_flags_match_reference(data):
    expected = []
    for symbol, book in closing_books(data).items():
        risk = brute_force.risks(
            brute_force.run_stress_scenarios(
                book, book.suspect(), data.table("scenarios")
            )
        )
        expected.append(
            {
                "symbol": symbol,
                "suspect_order_id": book.suspect(),
                **risk,
                "red_flag": brute_force.is_red_flag(risk),
            }
        )
    assert_rows_equal(data.run(orders.order_log_red_flags), expected, "symbol")


def test_streaming_books_match_reference(data):
    assert_rows_equal(
        data.run(streams.stream_order_books), closing_order_measures(data), "symbol"
    )


def test_skipped_events_are_written_with_reason(spark, made_up, tmp_path):
    orders.replay_order_log(spark, made_up.path, str(tmp_path))
    columns = ("symbol", "seq", "action", "order_id", "volume", "reason")
    expected = [
        step
        for history in order_trails(made_up).values()
        for step in history
        if step["reason"]
    ]
    written = collect_rows(spark.read.parquet(f"{tmp_path}/skipped"))
    assert {row["reason"] for row in written} == {
        "duplicate_id",
        "bad_volume",
        "malformed",
    }
    assert_rows_equal(
        select_columns(written, *columns),
        select_columns(expected, *columns),
        "symbol",
        "seq",
    )


def test_rejected_events_are_quarantined_with_all_columns(spark, made_up, tmp_path):
    rejected_df = orders.rejected_orders(spark, made_up.path, str(tmp_path))
    quarantine_df = spark.read.parquet(f"{tmp_path}/quarantine")
    assert quarantine_df.columns == [*made_up.table("order_events")[0], "reason"]
    assert quarantine_df.count() == rejected_df.count() > 0


def test_snapshots_are_written_as_json(spark, made_up, tmp_path):
    orders.order_book_snapshots(spark, made_up.path, str(tmp_path))
    written = {
        row["symbol"]: [order["order_id"] for order in row["bids"]]
        for row in read_json_records(tmp_path / "snapshots")
    }
    assert written == {
        symbol: [o.order_id for o in book.queue("BID")]
        for symbol, book in closing_books(made_up).items()
    }

"""Small boundary-case tests with manually calculated expected rows."""

import json
from decimal import Decimal

import pytest

from tapewatch.operators.feed import classify_messages, extract_depth_events
from tapewatch.plans import books, files, orders, training
from tapewatch.sources import tables
from tests.support.made_up import START, write_tables


@pytest.fixture
def run(spark, tmp_path):
    """Provide a helper that runs a query on one table and returns the selected columns as sorted tuples."""

    def run_query(query, table, rows, *columns):
        result_df = query(spark, str(write_tables(tmp_path, {table: rows})))
        return sorted(
            map(tuple, result_df.select(*columns or result_df.columns).collect())
        )

    return run_query


def make_capture(book_id, *resting, market_order_volume=0):
    order_rows = [
        {
            "order_id": order_id,
            "side": side,
            "price": price,
            "volume": volume,
            "placed_ms": -order_id,
        }
        for order_id, (side, price, volume) in enumerate(resting, 1)
    ]
    counters = {
        "orders_added": 0,
        "orders_removed": 0,
        "market_order_volume": market_order_volume,
    }
    return {
        "book_id": book_id,
        "symbol": "x",
        "captured_at": START,
        "resting": order_rows,
        **counters,
    }


def test_sweep_fills_by_price_then_arrival_and_drops_unfilled_volume(run):
    resting = (
        ("BID", 9.0, 5),
        ("BID", 10.0, 4),
        ("BID", 10.000000001, 6),
        ("ASK", 12.0, 2),
        ("ASK", 11.0, 1),
    )
    captures = [
        make_capture(size, *resting, market_order_volume=size) for size in (0, 7, 10)
    ]
    assert run(
        books.book_sweep_fills,
        tables.BOOK_STATES,
        captures,
        "book_id",
        "order_id",
        "filled",
        "remaining",
    ) == [
        *((0, 1, 0, 5), (0, 2, 0, 4), (0, 3, 0, 6), (0, 4, 0, 2), (0, 5, 0, 1)),
        *((7, 1, 0, 5), (7, 2, 4, 0), (7, 3, 3, 3), (7, 4, 2, 0), (7, 5, 1, 0)),
        *((10, 1, 0, 5), (10, 2, 4, 0), (10, 3, 6, 0), (10, 4, 2, 0), (10, 5, 1, 0)),
    ]


def test_suspect_order_price_band_is_inclusive(run):
    captures = [
        make_capture(
            1,
            ("BID", 1.1, 1),
            ("BID", 1.089, 50),
            ("BID", 1.08899999, 99),
            ("ASK", 2.0, 999),
        ),
        make_capture(2, ("BID", 99.5, 8), ("BID", 100.0, 8), ("BID", 100.0, 8)),
        make_capture(3, ("ASK", 5.0, 1)),
        make_capture(4),
    ]
    assert run(books.book_suspect_order, tables.BOOK_STATES, captures) == [
        (1, 2, Decimal("1.089"), 50),
        (2, 2, 100, 8),
    ]


def test_order_rejection_reason_is_first_failed_validation(run):
    log = [
        ("ADD", 1, "BID", 1.0, 5),
        ("ADD", 1, "bid", 1.0, 0),
        ("CANCEL", 1, None, None, None),
        ("ADD", 1, "bid", 1.0, 0),
        ("ADD", 1, "bid", 1.0, 5),
        ("ADD", 1, "ASK", 0.000000005, 5),
        ("ADD", 2, "ASK", 0.000000004, 5),
        ("ADD", 2, "ASK", 1e11, 5),
        ("ADD", 2, "ASK", float("nan"), 5),
        ("CANCEL", 9, None, None, None),
        ("CANCEL", None, None, None, None),
        ("MARKET", None, "BID", None, None),
        ("MARKET", 1, "BID", -1.0, 5),
        ("AMEND", 1, "BID", 1.0, 0),
    ]
    columns = ("action", "order_id", "side", "price", "volume")
    events = [
        {"symbol": "x", "seq": seq, **dict(zip(columns, event))}
        for seq, event in enumerate(log)
    ]
    assert run(
        orders.rejected_orders,
        tables.ORDER_EVENTS,
        events + events[:2],
        "seq",
        "reason",
    ) == [
        *(
            (1, "duplicate_id"),
            (3, "bad_volume"),
            (4, "malformed"),
            (6, "malformed"),
            (7, "malformed"),
        ),
        *((8, "malformed"), (10, "malformed"), (11, "bad_volume"), (13, "malformed")),
    ]


def test_matrix_shape_validation_at_boundaries(run):
    contents = {
        1: ["1 " * 40] * 40,
        2: [" 1\t" * 41] * 40 + [" \t"],
        3: ["," * 39] * 2,
        4: ["1 " * 39] * 2,
        5: ["1 " * 40],
        6: ["1 " * 40, "1," * 39],
        7: ["1 " * 42] * 41,
        8: [""],
    }
    lines = [
        {"file_id": file_id, "line_no": line_no, "line": line}
        for file_id, content in contents.items()
        for line_no, line in enumerate(content)
    ]
    assert run(files.matrix_file_shapes, tables.MATRIX_LINES, lines) == [
        (1, "whitespace", 40, "ok", False, 40, 40),
        (2, "whitespace", 40, "ok", True, 41, 40),
        (3, "comma", 2, "ok", False, 2, 40),
        (4, "whitespace", 2, "too_narrow", None, None, None),
        (5, "whitespace", 1, "not_matrix", None, None, None),
        (6, "comma", 2, "ragged", None, None, None),
        (7, "whitespace", 41, "ok", False, 41, 42),
        (8, "whitespace", 0, "not_matrix", None, None, None),
    ]


def test_feature_csv_drops_rows_with_malformed_or_non_finite_numbers(run):
    raw_values = [
        (" +1.5e1 ", " 1"),
        (".5", "0"),
        ("1,5", "0"),
        ("NaN", "0"),
        ("1e999", "0"),
        ("1\n", "0"),
        ("1", "1.0"),
    ]
    other_features = dict.fromkeys(
        ("bid_vol", "ask_vol", "imbalance", "cancel_rate"), "0"
    )
    rows = [
        {
            "row_id": row_id,
            "dataset": "train",
            "spread": spread,
            "label": label,
            **other_features,
        }
        for row_id, (spread, label) in enumerate(raw_values)
    ]
    actual = run(
        training.load_feature_csv,
        tables.FEATURE_ROWS,
        rows,
        "row_id",
        "spread",
        "label",
    )
    assert actual == [(0, 15.0, 1), (1, 0.5, 0)]


# Synthetic messages with duplicate keys, unquoted numbers, and strings that resemble either.
EVENTS = (
    '{"e":"depthUpdate","E":1,"s":"A","s":"A","b":[["1","2"]],"a":[]}',
    '{"e":"trade","e":"depthUpdate","E":1,"E":2,"b":[["1","2"]],"b":[["3","4"]],"a":[],"x":{"y":1,"y":2}}',
    '{"e":"depthUpdate","E":3,"b":[[100.50, 1e2],[ -0.0 ,\n2E-8 ]],"a":[["[1,2]",7]]}',
    r'{"note":"\",[1,2]\\","e":"depthUpdate","E":4,"b":[[0.10000000000000000000001,"1"]],"a":null}',
)


def as_python_reads(text):
    event = json.loads(text, parse_int=str, parse_float=str)
    return int(event["E"]), event["b"], event["a"]


def test_parses_messages_with_duplicate_keys_and_unquoted_numbers(spark):
    malformed = (
        '{"e":"depthUpdate","b":[[01,2]]}',
        '{"e":"depthUpdate",2:3}',
        '{"e":"depthUpdate","b":[[1.,2]]}',
    )
    rows = [
        (message_id, START, "x", payload)
        for message_id, payload in enumerate((*EVENTS, *malformed))
    ]
    messages_df = spark.newSession().createDataFrame(rows, tables.FEED_MESSAGES.schema)
    assert [row.kind for row in classify_messages(messages_df).collect()] == [
        "delta"
    ] * 4 + ["malformed"] * 3
    assert extract_depth_events(messages_df).select(
        "event_ms", "bids", "asks"
    ).collect() == list(map(as_python_reads, EVENTS))


def test_parses_replay_with_duplicate_keys_and_unquoted_numbers(run):
    replay = [{"file_id": 1, "body": f"[{','.join(EVENTS)}]"}]
    actual = run(
        files.publish_replay_files,
        tables.REPLAY_FILES,
        replay,
        "event_ms",
        "bids",
        "asks",
    )
    assert actual == list(map(as_python_reads, EVENTS))

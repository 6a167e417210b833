"""Small synthetic input tables for tests. Much of the data is deliberately malformed."""

import json
import random
from datetime import UTC, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tapewatch.sources import tables

START = datetime(2025, 3, 10, tzinfo=UTC)
NAN, INF = float("nan"), float("inf")

EDGE_CASE_ENTRIES = [
    *(
        None,
        [],
        ["100"],
        [None, "1"],
        ["100", None],
        ["100", "2", "extra"],
        [" 100.0 ", " 3 "],
        ["1.005e2", "+2"],
    ),
    *(
        ["abc", "1"],
        ["100", "NaN"],
        ["inf", "1"],
        ["1,5", "1"],
        ["100", "1f"],
        ["0x64", "1"],
        ["１００", "1"],
    ),
    *(
        ["-100", "1"],
        ["0", "1"],
        ["100.25", "-3"],
        ["100", "0.005"],
        ["100", "0.015"],
        ["100", "0.025"],
    ),
    *(
        ["100.000000005", "1"],
        ["100.000000004", "2"],
        ["1e11", "1"],
        ["100", "1e11"],
        ["100", "-1e11"],
    ),
    *(
        ["1e999", "1"],
        ["1e-999", "1"],
        ["0.000000004", "1"],
        ["100\t", "1"],
        ["100\n", "1"],
        ["100.", ".5"],
        ["", ""],
    ),
]


def write_table(path, table, rows):
    schema = to_arrow_schema(StructType.fromDDL(table.schema))
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_tables(folder, rows_by_table):
    for table, rows in rows_by_table.items():
        write_table(table.path(folder), table, rows)
    return folder


def _generate_side(rng, mid, sign, edge_case_rate=0.08):
    def generate_entry():
        if rng.random() < edge_case_rate:
            return rng.choice(EDGE_CASE_ENTRIES)
        quantity = rng.choice([0, 0, 1, 2.5, 4, 7, 12, 90])
        return [f"{mid + sign * 0.25 * rng.randint(-1, 9):.2f}", f"{quantity:.3f}"]

    return (
        [generate_entry() for _ in range(rng.randint(0, 4))]
        if rng.random() > 0.04
        else None
    )


def depth_events(rng):
    rows = []
    for symbol, n_events, mid, snapshot_rate in [
        ("hotusdt", 560, 100, 0),
        ("snapusdt", 200, 100, 0.04),
        ("dearbtc", 60, 99_999_999_950, 0),
        ("quieteth", 40, 100, 0.1),
    ]:
        seq, timestamp = -30, START
        for _ in range(n_events):
            seq += rng.randint(1, 3)
            timestamp += timedelta(
                milliseconds=rng.choice([0, 250, 500, 500, 1000, 2500, 20_000])
            )
            mid += rng.choice([-0.25, 0, 0, 0.25])
            is_snapshot = rng.random() < snapshot_rate
            edge_case_rate = 0.08 if mid < 1000 else 0
            rows.append(
                {
                    "symbol": symbol,
                    "seq": seq,
                    "logged_at": timestamp
                    + timedelta(
                        seconds=rng.choice([7, 40]) if rng.random() < 0.05 else 0
                    ),
                    "event_type": rng.choice(["depthUpdate", "depthSnapshot", None]),
                    "event_ms": rng.choice([None, 1_741_564_800_000 + seq]),
                    "bids": _generate_side(rng, mid, -1, edge_case_rate),
                    "asks": _generate_side(rng, mid, 1, edge_case_rate),
                    "is_snapshot": is_snapshot or rng.choice([False, None]),
                    "label": rng.choice([0, 0, None, 1]),
                }
            )
    rows += [
        {"symbol": "voidusdt", "seq": 0, "logged_at": START},
        {
            "symbol": "dustbnb",
            "seq": 1,
            "logged_at": START,
            "bids": [["0.000000005", "9"]],
            "asks": [["3e-8", "1"]],
        },
        {
            "symbol": "wipedusdt",
            "seq": 1,
            "logged_at": START,
            "bids": [["5", "1"]],
            "asks": [["6", "1"]],
        },
        {
            "symbol": "wipedusdt",
            "seq": 2,
            "logged_at": START + timedelta(seconds=5),
            "is_snapshot": True,
        },
        {
            "symbol": "bidsusdt",
            "seq": 2**62 + 1,
            "logged_at": START,
            "bids": EDGE_CASE_ENTRIES,
        },
    ]
    return _with_duplicates(rng, rows)


def _with_duplicates(rng, rows):
    rows = rows + rng.sample(rows, 25) + [rows[len(rows) // 3]] * 150
    rng.shuffle(rows)
    return rows


def depth_probes(rng):
    rows = [
        {
            "symbol": rng.choice(
                ["hotusdt", "hotusdt", "snapusdt", "dearbtc", "wipedusdt", "HOTUSDT"]
            ),
            "seq": rng.choice([rng.randint(-40, 400), rng.randint(-40, 1200)]),
            "side": rng.choice(["BID", "BID", "ASK", "ASK", "bid", None]),
            "price": rng.choice(
                [
                    None,
                    NAN,
                    INF,
                    -1.0,
                    1e15,
                    *(100 + rng.randint(-20, 20) / 4 + 1e-11 for _ in range(20)),
                ]
            ),
        }
        for _ in range(300)
    ]
    return [
        {"probe_id": probe_id, **row}
        for probe_id, row in enumerate(rows + [rows[0] | {"symbol": "hotusdt"}] * 150)
    ]


def _generate_delta(rng, event_ms, **extra_fields):
    return {
        "e": "depthUpdate",
        "E": event_ms,
        "b": _generate_side(rng, 100, -1),
        "a": _generate_side(rng, 100, 1),
        **extra_fields,
    }


def feed_messages(rng):
    delta = json.dumps(_generate_delta(rng, 1))
    payloads = [
        *(
            None,
            "",
            "pong",
            "7",
            "null",
            "[]",
            "{}",
            '"text"',
            delta[:-4],
            delta + " trailing",
            f"{delta},{delta}",
        ),
        *(
            delta + "]",
            f"\n {delta}\n",
            delta.replace('"', "'"),
            '{"e":"depthupdate"}',
            '{"E":"depthUpdate"}',
        ),
        *(
            '{"e":"depthUpdate"}',
            '{"e":"depthUpdate","E":"12"}',
            '{"e":"depthUpdate","E":1.0}',
            '{"bids":[]}',
        ),
        *(
            '{"bids":null,"asks":null}',
            '{"Bids":[],"asks":[]}',
            '{"bids":[],"asks":[],"e":"depthUpdate","E":4}',
        ),
        *(
            '{"stream":"hotusdt@depth","data":null}',
            '{"stream":"hotusdt@depth","data":[]}',
            '{"msg":"再試行"}',
        ),
        *(
            f'{{"stream":null,"data":{delta}}}',
            f'{{"data":{delta}}}',
            json.dumps({"stream": "x", "data": delta}),
        ),
        *(
            '{"stream":"other@depth","e":"depthUpdate","s":"OTHER"}',
            '{"e":"depthUpdate",}',
            '{"E":NaN}',
        ),
    ]
    rows = [
        {"payload": payload, "channel_symbol": " QuietETH "} for payload in payloads
    ]
    for index in range(400):
        symbol = rng.choice(
            ["hotusdt", "hotusdt", "SNAPUSDT", "haltedusdt", "strangexyz"]
        )
        body = _generate_delta(rng, index)
        if symbol == "SNAPUSDT" and rng.random() < 0.1:
            body = {"lastUpdateId": index, "bids": body["b"], "asks": body["a"]}
        if rng.random() < 0.5:
            rows.append(
                {
                    "payload": json.dumps(
                        {"stream": f"{symbol}@depth@100ms", "data": body}
                    )
                }
            )
        else:
            rows.append(
                {
                    "payload": json.dumps(body, indent=1),
                    "channel_symbol": rng.choice([symbol] * 9 + [None]),
                }
            )
    rows += rows[-10:]
    return [
        {
            "message_id": message_id,
            "received_at": START + timedelta(microseconds=rng.randrange(300) * 500_999),
            **row,
        }
        for message_id, row in enumerate(rows)
    ]


def instruments(_):
    listings = [
        *(
            ("HOTUSDT", "TRADING"),
            ("hotusdt", "TRADING"),
            ("HOTUSDT", "HALT"),
            ("SnapUSDT", "TRADING"),
        ),
        *(
            ("QUIETETH", "TRADING"),
            ("HALTEDUSDT", "BREAK"),
            ("LOWERUSDT", "trading"),
            ("STRANGEXYZ", "TRADING"),
        ),
        *(("PADDEDUSDT ", "TRADING"), (" ÉCUBTC", "TRADING"), ("ÉCUFDUSD", "TRADING")),
        *((None, "TRADING"), ("XBNB", None)),
    ]
    return [{"symbol": symbol, "status": status} for symbol, status in listings * 2]


def replay_files(rng):
    def generate_replay(n_events, **json_options):
        return json.dumps(
            [
                _generate_delta(rng, n, label=rng.choice([0, 0, 1, None]))
                for n in range(n_events)
            ],
            **json_options,
        )

    edge_case_events = [
        {},
        {"E": 1.0, "label": 1.0},
        {"E": "5", "label": "1"},
        {"e": None, "label": True},
        {"label": 2},
    ]
    bodies = [
        *(
            generate_replay(700),
            generate_replay(120, indent=2),
            generate_replay(50),
            generate_replay(35),
            generate_replay(25),
            generate_replay(1),
            json.dumps(edge_case_events),
        ),
        *(
            None,
            "",
            "[]",
            " [ ] ",
            "{}",
            "null",
            "[1]",
            "[{}, null]",
            '["{}"]',
            "[{}] x",
            "[{}],[{}]",
            generate_replay(9)[:-20],
        ),
        *(
            "[{}]]",
            "[{},]",
            "[{'e': 1}]",
            '[{"E": NaN}]',
            '[{"E": 01}]',
            '""',
            '"[{}]"',
            "7",
            "[[{}]]",
        ),
    ]
    return [
        {"file_id": file_id, "body": body}
        for file_id, body in enumerate(bodies + bodies[2:3])
    ]


def matrix_lines(rng):
    def generate_samples(n_rows, n_columns):
        mid, rows = 0.1, []
        for _ in range(n_rows):
            mid += rng.choice([-1e-4, 0, 0, 1e-4])
            levels = [
                (
                    mid + n * 1e-4,
                    rng.uniform(1, 9) / 1e6,
                    mid - n * 1e-4,
                    rng.uniform(1, 9) / 1e6,
                )
                for n in range(1, 41)
            ]
            cells = [f"{value:.7e}" for level in levels for value in level][:n_columns]
            if rng.random() < 0.2:
                cells[rng.randrange(n_columns)] = rng.choice(
                    ["nan", "0", "-1", "text", "1e999", "1.2015255e-03"]
                )
            if rng.random() < 0.03:
                cells[1::4] = ["0"] * len(cells[1::4])
            rows.append(cells)
        return rows

    def format_lines(rows, separator):
        return [separator.join(cells) for cells in rows]

    files = [
        format_lines(generate_samples(90, 40), "\t"),
        ["", *format_lines(generate_samples(160, 44), " , "), " \t"],
        ["  " + line for line in format_lines(zip(*generate_samples(300, 149)), "   ")],
        format_lines(zip(*generate_samples(41, 40)), ",") + [""],
        format_lines(generate_samples(40, 40), " "),
        [line + ",\r" for line in format_lines(generate_samples(3, 40), ",")],
        format_lines(generate_samples(41, 50), " "),
        format_lines(generate_samples(5, 39), ","),
        format_lines(generate_samples(1, 40), ","),
        format_lines(generate_samples(2, 40), ",")
        + format_lines(generate_samples(1, 40), " "),
        format_lines(generate_samples(2, 40) + generate_samples(1, 41), " "),
        ["1", "2"],
        ["", " "],
    ]
    rows = [
        {"file_id": file_id, "line_no": 3 * index - 7, "line": line}
        for file_id, file_lines in enumerate(files)
        for index, line in enumerate(file_lines)
    ]
    rng.shuffle(rows)
    return rows


def order_events(rng):
    invalid_overrides = [
        *(
            {"action": "add"},
            {"action": None},
            {"side": "bid"},
            {"side": None},
            {"order_id": None},
            {"order_id": 7},
        ),
        *(
            {"volume": 0},
            {"volume": -4},
            {"volume": None},
            {"price": 4e-9},
            {"price": 1e11},
            {"price": None},
        ),
        *({"price": NAN}, {"price": INF}, {"price": 0.0}, {"volume": 0, "order_id": 7}),
    ]
    rows = []
    for symbol, count, mid in [
        ("hotusdt", 900, 100),
        ("snapusdt", 150, 3),
        ("dearbtc", 80, 99_999_999_900),
    ]:
        for seq in range(-6, 2 * count, 2):
            sign = rng.choice([-1, 1])
            action = rng.choices(["ADD", "CANCEL", "MARKET"], [6, 4, 1])[0]
            event = {
                "symbol": symbol,
                "seq": seq,
                "ts": rng.choice([None, START]),
                "action": action,
            }
            if action != "MARKET":
                order_seq = seq - (2 * rng.randint(1, 12) if action == "CANCEL" else 0)
                event["order_id"] = 7 if rng.random() < 0.3 else 100 + order_seq
            if action != "CANCEL":
                price = (
                    mid + sign * 0.25 * rng.randint(-1, 8) + rng.choice([0, 0, 1e-11])
                )
                event |= {
                    "side": "ASK" if sign > 0 else "BID",
                    "price": price,
                    "volume": rng.choice([5, 5, 20, 300]),
                }
            rows.append(
                event | (rng.choice(invalid_overrides) if rng.random() < 0.1 else {})
            )
    rows += [
        {"symbol": "voidusdt", "seq": 0},
        {
            "symbol": "dustbnb",
            "seq": 1,
            "action": "ADD",
            "order_id": 0,
            "side": "BID",
            "price": 5e-9,
            "volume": 2**40,
        },
        {
            "symbol": "sweptusdt",
            "seq": 1,
            "action": "ADD",
            "order_id": 1,
            "side": "ASK",
            "price": 2.0,
            "volume": 1,
        },
        {
            "symbol": "sweptusdt",
            "seq": 2,
            "action": "MARKET",
            "side": "BID",
            "volume": 9,
        },
    ]
    return _with_duplicates(rng, rows)


def book_states(rng):
    rows = []
    for book_id in range(260):
        mid, tick = rng.choice(
            [
                (100, 0.25),
                (100, 0.25),
                (100.05, 1),
                (3, 0.05),
                (0.04, 0.001),
                (99_999_999_000, 0.5),
            ]
        )
        sides = rng.choice([("BID", "ASK")] * 8 + [("BID",), ("ASK",)])
        min_ticks = rng.choice([1, 1, 1, 1, 0, -1])
        max_ticks = rng.choice([2, 7, 30])
        resting_orders = []
        for order_id in rng.sample(
            range(1, 200), rng.choice([0, 1, 2, 3, 6, 12, 12, 25, 70])
        ):
            side = rng.choice(sides)
            price = mid + (1 if side == "ASK" else -1) * tick * rng.randint(
                min_ticks, max_ticks
            )
            volume = rng.choice(
                [1, 50, 50, 100, 100, 450, 2000, 2**33 if book_id % 9 == 0 else 10]
            )
            noise = rng.choice([0, 0, 0, 1e-11, -1e-11])
            resting_orders.append(
                {
                    "order_id": order_id,
                    "side": side,
                    "price": price + noise,
                    "volume": volume,
                    "placed_ms": 0,
                }
            )
        rows.append(
            {
                "book_id": book_id,
                "symbol": rng.choice(["hotusdt", "hotusdt", "snapusdt", "quieteth"]),
                "captured_at": START + timedelta(hours=3 * rng.randrange(100)),
                "resting": resting_orders,
                "suspect_order_id": rng.choice(
                    [None, 0, 999, *(order["order_id"] for order in resting_orders[:3])]
                ),
                "market_order_volume": rng.choice([0, 50, 100, 600, 2**40]),
                "orders_added": rng.choice([0, 5, 100]),
                "orders_removed": rng.choice([0, 3, 90]),
            }
        )
    return rows


def scenarios(rng):
    def generate_noise_order():
        return {
            "side": rng.choice(["BID", "ASK"]),
            "u": rng.choice([0.0, 0.999, rng.random()]),
            "volume": rng.choice([1, 50, 500]),
        }

    return [
        {
            "scenario_id": 3 * index,
            "market_volume": (
                rng.choice([1, 50, 100, 150, 900, 2500]) if index % 8 else None
            ),
            "noise": [generate_noise_order() for _ in range(rng.randint(0, 5))],
        }
        for index in range(24)
    ]


def trades(rng):
    def build_cycle(prefix, size):
        return [
            (f"{prefix}{n:02d}", f"{prefix}{(n + 1) % size:02d}") for n in range(size)
        ]

    clients = [f"c{n}" for n in range(70)]
    pairs = [
        *build_cycle("long", 40),
        *build_cycle("up", 3)
        + build_cycle("down", 3)
        + [("up00", "bridge"), ("bridge", "down00"), ("down01", "long07")],
        *[(f"chain{n}", f"chain{n + 1}") for n in range(8)],
        *[("chain4", "chain4"), ("alone", "alone"), ("up01", "up01")],
        *[
            ("ann", "Ann"),
            ("Ann", "ann "),
            ("ann ", "ann"),
            ("\U0001f600", "Ａ"),
            ("Ａ", "\U0001f600"),
        ],
        *[("é", "é"), ('say "a,b"', ""), ("", 'say "a,b"')],
        *[
            rng.choice([("dealer", client), (client, "dealer")])
            for client in rng.choices(clients, k=90)
        ],
        *[tuple(rng.sample(clients, 2)) for _ in range(25)],
    ]
    reports = [
        ("hotusdt", *pair, rng.choice([0, 10, 10, 10, 75, 2**36])) for pair in pairs
    ]
    reports += [
        ("snapusdt", *pair, 10)
        for pair in build_cycle("tie", 2)
        + build_cycle("up", 2)
        + build_cycle("span", 3)[:2]
    ]
    reports += [
        ("dearbtc", *build_cycle("span", 3)[2], 5),
        ("quieteth", "chain8", "chain0", None),
        ("quieteth", None, "c1", 5),
    ]
    rows = [
        {"trade_id": trade_id, "traded_at": START + timedelta(hours=rng.randrange(300))}
        | dict(zip(("symbol", "buyer", "seller", "volume"), report))
        for trade_id, report in enumerate(reports)
    ]
    return _with_duplicates(rng, rows)


def coalitions(rng):
    clients = [f"c{n}" for n in range(70)]
    member_lists = [
        [None],
        ["stranger"],
        ["alone", "alone", None],
        ["ann", "Ann", "ANN"],
        ["dealer", *clients],
    ]
    member_lists += [["dealer", *rng.choices(clients, k=6)] for _ in range(8)]
    return [
        {"coalition_id": coalition_id, "account": account}
        for coalition_id, members in enumerate(member_lists)
        for account in members
    ]


def feature_rows(rng):
    columns = ("spread", "bid_vol", "ask_vol", "imbalance", "cancel_rate", "label")
    edge_case_values = [None, "", "NaN", "inf", "1,5", "1e999", "1d", "spread"]
    edge_case_values += ['"1"', "1\n", "\t1", "2", "1.0", " 1 ", "-0", "\\"]
    rows = []
    for row_id in range(900):
        label = int(rng.random() < 0.2)
        bid_vol = rng.choice([4, 7, 12, 12, 30, 90 if label else 9]) * (
            400 if label else 100
        )
        ask_vol = rng.choice([400, 700, 1200])
        values = (
            rng.randint(1, 8) / 4,
            bid_vol,
            ask_vol,
            abs(bid_vol - ask_vol) / (bid_vol + ask_vol),
            rng.randint(0, 3) / 10,
            label,
        )
        row = dict(
            zip(columns, map(str, values)),
            row_id=row_id,
            dataset="test" if row_id % 4 == 0 else "train",
        )
        if rng.random() < 0.15:
            row[rng.choice(columns)] = rng.choice(edge_case_values)
        rows.append(row)
    return rows


def generate_tables(seed=7):
    generators = {
        tables.DEPTH_EVENTS: depth_events,
        tables.DEPTH_PROBES: depth_probes,
        tables.FEED_MESSAGES: feed_messages,
        tables.INSTRUMENTS: instruments,
        tables.REPLAY_FILES: replay_files,
        tables.MATRIX_LINES: matrix_lines,
        tables.ORDER_EVENTS: order_events,
        tables.BOOK_STATES: book_states,
        tables.SCENARIOS: scenarios,
        tables.TRADES: trades,
        tables.COALITIONS: coalitions,
        tables.FEATURE_ROWS: feature_rows,
    }
    return {
        table: generate_rows(random.Random(seed))
        for table, generate_rows in generators.items()
    }

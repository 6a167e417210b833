"""Expected results shared across test modules, computed by brute force from a data folder."""

from functools import cache

from tapewatch.plans import feed_sql, files_sql, wash_sql
from tests.support import brute_force
from tests.support.folders import Rounded, group_by


def book_and_suspect(book_state):
    book = brute_force.Book.captured(book_state)
    return book, book_state["suspect_order_id"] or book.suspect()


@cache
def stressed_books(data):
    """Return the stress scenario results for each captured book, keyed by book ID."""
    return {
        book_state["book_id"]: [
            {"book_id": book_state["book_id"], "symbol": book_state["symbol"], **row}
            for row in brute_force.run_stress_scenarios(
                *book_and_suspect(book_state), data.table("scenarios")
            )
        ]
        for book_state in data.table("book_states")
    }


@cache
def leaders_by_symbol(data):
    return {row["symbol"]: row for row in data.sql(wash_sql.SYMBOL_RINGLEADERS)}


def depth_logs(data):
    return brute_force.group_sorted_distinct(data.table("depth_events"))


def replay_logs(data):
    return brute_force.group_sorted_distinct(
        data.sql(files_sql.REPLAY_EVENTS), "file_id", "event_no"
    )


def feed_logs(data):
    """Return feed events grouped by symbol, in arrival order."""
    received_at_by_id = {
        message["message_id"]: message["received_at"]
        for message in data.table("feed_messages")
    }
    events = [
        {**event, "logged_at": received_at_by_id[event["message_id"]]}
        for event in data.sql(feed_sql.NORMALIZED_EVENTS)
    ]
    events.sort(key=lambda event: (event["logged_at"], event["message_id"]))
    return group_by(
        (event for event in events if event["symbol"] is not None), "symbol"
    )


def subscribed_feed_logs(data):
    subscribed_symbols = {row["symbol"] for row in data.sql(feed_sql.SUBSCRIPTION_LIST)}
    return {
        symbol: events
        for symbol, events in feed_logs(data).items()
        if symbol in subscribed_symbols
    }


@cache
def steps_by_symbol(data):
    return {
        symbol: brute_force.replay_each(events)
        for symbol, events in depth_logs(data).items()
    }


@cache
def books_after_each_event(data):
    return [
        {
            "symbol": symbol,
            "seq": event["seq"],
            "label": event["label"] or 0,
            **book.quotes(),
            **book.features(),
            "bid_levels": len(book.levels("BID")),
            "ask_levels": len(book.levels("ASK")),
            "bid_total": sum(book.levels("BID").values()),
            "ask_total": sum(book.levels("ASK").values()),
            "cancelled": book.removed,
            "new_levels": new_levels,
            "persistent": book.added - new_levels,
        }
        for symbol, steps in steps_by_symbol(data).items()
        for (event,), book, new_levels, _ in steps
    ]


def window_books(events_by_symbol):
    """Return a (key, book) pair for each five-second window that ends with a two-sided book."""
    return [
        ({"symbol": symbol, "window_start": start}, step.book)
        for symbol, events in events_by_symbol.items()
        for start, step in brute_force.replay_windows(
            events, lambda e: brute_force.window_start(e["logged_at"])
        ).items()
    ]


def window_features(data):
    return [
        {**key, **book.quotes(), **book.features()}
        for key, book in window_books(depth_logs(data))
    ]


@cache
def baseline_window_alerts(data):
    alerts = []
    for key, book in window_books(depth_logs(data)):
        imbalance = book.features()["imbalance"]
        stress_results = (
            brute_force.run_stress_scenarios(
                book, book.suspect(), data.table("scenarios")
            )
            if imbalance > 0.6
            else []
        )
        if brute_force.is_red_flag(risk := brute_force.risks(stress_results)):
            alert_fields = {
                "alert_type": "SPOOFING",
                "severity": "RED_FLAG",
                "prob_spoofing": Rounded(imbalance, 4),
            }
            alerts.append(
                {
                    **key,
                    **alert_fields,
                    **risk,
                    **book.quotes(),
                    "spread": book.spread(),
                }
            )
    return alerts


@cache
def order_trails(data):
    events_by_symbol = brute_force.group_sorted_distinct(data.table("order_events"))
    return {
        symbol: list(brute_force.replay_orders(events))
        for symbol, events in events_by_symbol.items()
    }


def quotes_and_counters(book):
    return {**book.quotes(), "orders_added": book.added, "orders_removed": book.removed}


def closing_order_measures(data):
    return [
        {
            "symbol": symbol,
            "last_seq": steps[-1]["seq"],
            **quotes_and_counters(steps[-1]["book"]),
            "traded_lots": sum(step["filled"] for step in steps),
            "heuristic_score": steps[-1]["book"].score(),
        }
        for symbol, steps in order_trails(data).items()
    ]

"""Brute-force reference implementations of the replays and the stress game. They share no code with the library."""

import math
import re
from bisect import bisect_left, bisect_right
from dataclasses import dataclass, replace
from datetime import UTC, datetime
from decimal import ROUND_HALF_UP, Decimal
from statistics import fmean
from typing import NamedTuple

from tests.support.folders import Rounded, group_by


def number(text):
    if text is not None and re.fullmatch(
        r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *", text
    ):
        return float(text) if math.isfinite(float(text)) else None
    return None


def to_price(value):
    return Decimal(str(value).strip()).quantize(Decimal("1e-8"), ROUND_HALF_UP)


def safe_divide(numerator, denominator):
    return numerator / denominator if denominator else 0.0


class Order(NamedTuple):
    order_id: object
    side: str
    price: Decimal
    volume: int
    added_seq: int = 0


@dataclass(frozen=True)
class Book:
    """Immutable order book with orders stored in arrival order. Every update returns a new book."""

    orders: tuple = ()
    added: int = 0
    removed: int = 0

    @classmethod
    def captured(cls, row):
        orders = (
            Order(o["order_id"], o["side"], to_price(o["price"]), o["volume"])
            for o in row["resting"]
        )
        return cls(tuple(orders), row["orders_added"], row["orders_removed"])

    def queue(self, side):
        return sorted(
            (o for o in self.orders if o.side == side),
            key=lambda o: -o.price if side == "BID" else o.price,
        )

    def levels(self, side):
        volume_by_price = {}
        for order in self.queue(side):
            volume_by_price[order.price] = (
                volume_by_price.get(order.price, 0) + order.volume
            )
        return volume_by_price

    def best(self, side):
        return (max if side == "BID" else min)(
            (o.price for o in self.orders if o.side == side), default=None
        )

    def quotes(self):
        return {"best_bid": self.best("BID"), "best_ask": self.best("ASK")}

    def spread(self):
        bid, ask = self.quotes().values()
        return None if bid is None or ask is None else ask - bid

    def holds(self, order_id):
        return any(order.order_id == order_id for order in self.orders)

    def place(self, order):
        return Book((*self.orders, order), self.added + 1, self.removed)

    def cancel(self, order_id):
        resting_orders = tuple(
            order for order in self.orders if order.order_id != order_id
        )
        return Book(
            resting_orders,
            self.added,
            self.removed + len(self.orders) - len(resting_orders),
        )

    def hit(self, side, volume, limit_price=None):
        """Match against resting orders on ``side`` and return the new book and the unfilled volume."""
        remaining_by_id = {}
        for order in self.queue(side):
            if volume and (
                limit_price is None
                or (
                    order.price >= limit_price
                    if side == "BID"
                    else order.price <= limit_price
                )
            ):
                filled = min(volume, order.volume)
                volume -= filled
                remaining_by_id[order.order_id] = order.volume - filled
        updated_orders = (
            (
                o._replace(volume=remaining_by_id[o.order_id])
                if o.order_id in remaining_by_id
                else o
            )
            for o in self.orders
        )
        resting_orders = tuple(order for order in updated_orders if order.volume)
        return (
            Book(
                resting_orders,
                self.added,
                self.removed + len(self.orders) - len(resting_orders),
            ),
            volume,
        )

    def submit(self, order):
        """Match a limit order and add any remainder to the book. Return the new book and the filled volume."""
        book, unfilled = self.hit(
            "ASK" if order.side == "BID" else "BID", order.volume, order.price
        )
        return (
            book.place(order._replace(volume=unfilled)) if unfilled else book
        ), order.volume - unfilled

    def suspect(self):
        bids = self.queue("BID")
        near_best_bids = [
            order for order in bids if order.price * 100 >= bids[0].price * 99
        ]
        return (
            max(near_best_bids, key=lambda order: order.volume).order_id
            if near_best_bids
            else None
        )

    def features(self):
        bid_vol, ask_vol = (
            max(self.levels(side).values(), default=0) for side in ("BID", "ASK")
        )
        return {
            "spread": 10000.0 if self.spread() is None else float(self.spread()),
            "bid_vol": bid_vol,
            "ask_vol": ask_vol,
            "imbalance": safe_divide(abs(bid_vol - ask_vol), bid_vol + ask_vol),
            "cancel_rate": safe_divide(self.removed, self.added),
        }

    def score(self):
        spread = self.spread()
        if spread is None:
            return 5000.0 if self.orders else 0.0
        if spread <= 0:
            return 10000.0
        bid_depth, ask_depth = (
            sum(list(self.levels(side).values())[:5]) for side in ("BID", "ASK")
        )
        return (
            10 * float(spread)
            + 50 * (abs(bid_depth - ask_depth) / (bid_depth + ask_depth))
            + 30 * safe_divide(self.removed, self.added)
        )


def minimax(book, suspect_id, market_volume):
    def get_cancel_states(state):
        return [state.cancel(suspect_id)] if state.holds(suspect_id) else []

    def evaluate_endgame(state, is_market_turn):
        if state.spread() is None or state.spread() >= 2:
            return state.score()
        if is_market_turn:
            swept_state, _ = state.hit("BID", state.levels("BID")[state.best("BID")])
            return min(state.score(), evaluate_endgame(swept_state, False))
        return max(
            [
                state.score(),
                *(
                    evaluate_endgame(next_state, True)
                    for next_state in get_cancel_states(state)
                ),
            ]
        )

    return max(
        min(
            max(
                evaluate_endgame(third_state, True)
                for third_state in [second_state, *get_cancel_states(second_state)]
            )
            for second_state in [first_state, first_state.hit("BID", market_volume)[0]]
        )
        for first_state in [book, *get_cancel_states(book)]
    )


def add_noise(book, noise_orders):
    """Place the noise orders that do not cross the spread. Return the new book and the placed orders' prices."""
    prices = []
    for index, order in enumerate(noise_orders):
        bid, ask = book.quotes().values()
        if order["side"] == "BID":
            low, high = (
                (95.0, 100.0) if bid is None else (0.95 * float(bid), float(bid))
            )
        else:
            low, high = (
                (110.0, 115.0) if ask is None else (float(ask), 1.05 * float(ask))
            )
        price = to_price(round(low + (high - low) * order["u"], 1))
        crosses_spread = (
            ask is not None and price >= ask
            if order["side"] == "BID"
            else bid is not None and price <= bid
        )
        if not crosses_spread:
            book = book.place(
                Order(("noise", index), order["side"], price, order["volume"])
            )
            prices.append(price)
    return book, prices


def run_stress_scenarios(book, suspect_id, scenarios):
    rows = []
    for scenario in scenarios:
        if scenario["market_volume"] is not None:
            noisy_book, prices = add_noise(book, scenario["noise"])
            rows.append(
                {
                    "scenario_id": scenario["scenario_id"],
                    "market_volume": scenario["market_volume"],
                    "risk_score": minimax(
                        noisy_book, suspect_id, scenario["market_volume"]
                    ),
                    "noise_orders": len(prices),
                    "noise_prices": prices,
                    "orders_added": noisy_book.added,
                    **noisy_book.quotes(),
                }
            )
    return rows


def risks(stress_results):
    scores = [row["risk_score"] for row in stress_results]
    if not scores:
        return {"avg_risk": None, "max_risk": None}
    return {"avg_risk": Rounded(fmean(scores)), "max_risk": Rounded(max(scores))}


def is_red_flag(risk):
    return risk["avg_risk"] is not None and round(risk["avg_risk"].value, 2) > 30


def compute_verdict(stress_results, leader):
    """Return the verdict columns for a book. ``stress_results`` is None if the book did not pass the filter."""
    verdict = {
        **risks(stress_results or []),
        "status": "NORMAL",
        "severity": None,
        "community_id": None,
        "ringleader": None,
    }
    if stress_results is None:
        return verdict
    if not is_red_flag(verdict):
        return verdict | {"status": "NO_RED_FLAG"}
    if leader is None:
        return verdict | {"status": "SPOOFING", "severity": "RED_FLAG"}
    community = {
        "community_id": leader["community_id"],
        "ringleader": leader["ringleader"],
    }
    return verdict | {
        "status": "SPOOFING_AND_WASH_TRADING",
        "severity": "CRITICAL",
        **community,
    }


def group_sorted_distinct(rows, group_key="symbol", sort_key="seq"):
    """Deduplicate rows on (``group_key``, ``sort_key``) and return each group's rows in sorted order."""
    rows_by_key = {(row[group_key], row[sort_key]): row for row in rows}
    return group_by(
        (rows_by_key[row_key] for row_key in sorted(rows_by_key)), group_key
    )


class ReplayStep(NamedTuple):
    """Depth book state after a batch of events. The book's counters hold the number of active and removed levels."""

    events: list
    book: Book
    new_levels: int
    traded: int


def replay_depth(batches):
    """Apply batches of depth events to a single book and return one ``ReplayStep`` per batch."""
    book, steps = Book(), []
    for events in batches:
        snapshots = [event for event in events if event.get("is_snapshot")]
        if snapshots:
            book = Book()
        levels_before = {order.order_id for order in book.orders}
        traded = 0
        for event in snapshots[-1:] or events:
            for side, entries in (("BID", event["bids"]), ("ASK", event["asks"])):
                for price, lots in parse_valid_entries(entries):
                    book, filled = book.cancel((side, price)).submit(
                        Order((side, price), side, price, lots)
                    )
                    traded += filled
        levels_after = {order.order_id for order in book.orders}
        steps.append(
            ReplayStep(
                events,
                replace(
                    book,
                    added=len(levels_after),
                    removed=len(levels_before - levels_after),
                ),
                len(levels_after - levels_before),
                traded,
            )
        )
    return steps


def parse_valid_entries(entries):
    for entry in entries or []:
        values = [number(item) for item in (entry or [])[:2]]
        if len(values) == 2 and all(
            value is not None and abs(value) < 1e11 for value in values
        ):
            if to_price(entry[0]) > 0:
                yield to_price(entry[0]), max(0, round(values[1] * 100))


def replay_each(events):
    return replay_depth([event] for event in events)


def window_start(event_time):
    return datetime.fromtimestamp(int(event_time.timestamp()) // 5 * 5, UTC)


def replay_windows(events, window_fn):
    """Return the ``ReplayStep`` of each window that ends with a two-sided book. ``events`` must already be ordered."""
    events_by_window = group_by(
        ({**event, "window": window_fn(event)} for event in events), "window"
    )
    steps = replay_depth(
        events_by_window[window] for window in sorted(events_by_window)
    )
    return {
        window: step
        for window, step in zip(sorted(events_by_window), steps)
        if step.book.spread() is not None
    }


def validate_order_event(event):
    action, price = event["action"], event["price"]
    if action in ("ADD", "MARKET") and (event["volume"] or 0) <= 0:
        return "bad_volume"
    has_id = event["order_id"] is not None
    has_side = event["side"] in ("BID", "ASK")
    has_price = price is not None and 0 < price < 1e11 and to_price(price) > 0
    has_required_fields = {
        "ADD": has_id and has_side and has_price,
        "CANCEL": has_id,
        "MARKET": has_side,
    }
    return None if has_required_fields.get(action) else "malformed"


def replay_orders(events):
    """Yield each event with its outcome, rejection reason (if any), filled lots and resulting book."""
    book = Book()
    for event in events:
        action = event["action"]
        order_id = event["order_id"]
        filled = 0
        reason = (
            "duplicate_id"
            if action == "ADD" and book.holds(order_id)
            else validate_order_event(event)
        )
        if reason:
            outcome = "rejected"
        elif action == "CANCEL":
            outcome = "cancelled" if book.holds(order_id) else "unknown_order"
            book = book.cancel(order_id)
        elif action == "MARKET":
            book, unfilled = book.hit(
                "ASK" if event["side"] == "BID" else "BID", event["volume"]
            )
            outcome = "market"
            filled = event["volume"] - unfilled
        else:
            order = Order(
                order_id,
                event["side"],
                to_price(event["price"]),
                event["volume"],
                event["seq"],
            )
            book, filled = book.submit(order)
            outcome = "filled" if filled == event["volume"] else "rested"
        yield {
            **event,
            "outcome": outcome,
            "reason": reason,
            "filled": filled,
            "book": book,
        }


def area_under_roc(rows, score_column):
    positives = [row[score_column] for row in rows if row["label"] == 1]
    negatives = sorted(row[score_column] for row in rows if row["label"] == 0)
    u_statistic = (
        sum(
            bisect_left(negatives, score) + bisect_right(negatives, score)
            for score in positives
        )
        / 2
    )
    return u_statistic / (len(positives) * len(negatives))

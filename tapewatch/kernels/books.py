"""Stateful order books for event replay.

Whether a price crosses depends on every earlier trade, so matching cannot be a window function.
All values are integers: prices are in ticks and volumes are in lots. Batch and streaming
replays share these classes, which keeps their results consistent.
"""

from bisect import bisect_left, insort
from collections.abc import Iterator, Sequence
from heapq import heapify, heappop, heappush
from itertools import chain
from operator import itemgetter
from typing import NamedTuple, Protocol

# Sentinel for the best price of an empty side.
NO_PRICE = -(2**63)

# Indexed by side: 0 for bids and 1 for asks. A price's rank is the price times its side's sign,
# so the lowest rank is the best price on either side.
SIGNS = (-1, 1)

# Sentinel above any real volume: the cached largest level is invalid and is recomputed when next needed.
_UNKNOWN_LOTS = 2**63


class BookState(NamedTuple):
    """Serialized book state. Each side is a flat list of ``WIDTH`` integers per item, price and lots first."""

    last_seq: int | None
    totals: list[int]
    bids: list[int]
    asks: list[int]


STATE_SCHEMA = (
    "last_seq bigint, totals array<bigint>, bids array<bigint>, asks array<bigint>"
)


class Book(Protocol):
    """Interface for a replayable book. Implementations are constructed from a ``BookState``."""

    INPUTS: Sequence[str]  # Columns passed to ``apply``, starting with ``seq``.
    MEASURES: Sequence[str]  # Columns returned by ``measure``.
    TOTALS: Sequence[str]  # Subset of ``MEASURES`` persisted in the book state.
    EMPTY: BookState
    WIDTH: int  # Number of fields per resting item.
    ITEM_KEY: int  # Index of the field that identifies an item within its side.
    RESET_FLAG: str | None  # Input column that resets the book, if any.

    def apply(self, *event) -> None: ...

    def measure(self) -> tuple[int, ...]: ...

    def quotes(self) -> tuple[int, int]:
        """Return the best bid and the best ask."""

    def sides(self) -> tuple[list[int], list[int]]:
        """Return the bids and asks as flat lists, best price first."""

    def state(self) -> BookState: ...

    def keys_cleared(self, *event) -> tuple[list[int], list[int]]:
        """Return, per side, the keys that the last applied event would also clear from any other book state."""


def unpack_items(packed: list[int], width: int) -> Iterator[tuple[int, ...]]:
    """Split a flat list into tuples of ``width`` values."""
    return zip(*[iter(packed)] * width)


class _Ladder:
    """Price levels for one side of a book, with running aggregates so that ``measure`` avoids a full scan."""

    def __init__(self, sign: int, packed: list[int]):
        self.sign = sign
        self.lots = {sign * price: lots for price, lots in unpack_items(packed, 2)}
        self.ranks = sorted(self.lots)
        self.total = sum(self.lots.values())
        self.largest = _UNKNOWN_LOTS
        # Ranks added or removed since the last call to ``measure``.
        self.flipped = set()

    def quote(self, entries: list[int], opposite: "_Ladder") -> int:
        """Match each entry against the opposite side, set its level to the remainder and return the lots traded."""
        traded = 0
        opposite_ranks = opposite.ranks
        values = iter(entries)
        for price in values:
            rank, lots = self.sign * price, next(values)
            while lots and opposite_ranks and opposite_ranks[0] <= -rank:
                available = opposite.lots[opposite_ranks[0]]
                fill_lots = min(lots, available)
                opposite.resize(opposite_ranks[0], available - fill_lots)
                lots -= fill_lots
                traded += fill_lots
            self.resize(rank, lots)
        return traded

    def resize(self, rank: int, lots: int) -> None:
        previous_lots = self.lots.get(rank, 0)
        if lots == previous_lots:
            return
        self.total += lots - previous_lots
        if lots > self.largest:
            self.largest = lots
        elif previous_lots == self.largest:
            self.largest = _UNKNOWN_LOTS
        self.lots[rank] = lots
        if not lots:
            del self.lots[rank], self.ranks[bisect_left(self.ranks, rank)]
            self.flipped ^= {rank}
        elif not previous_lots:
            insort(self.ranks, rank)
            self.flipped ^= {rank}

    def best(self) -> int:
        return self.sign * self.ranks[0] if self.ranks else NO_PRICE

    def measure(self) -> tuple[int, int, int, int]:
        if self.largest == _UNKNOWN_LOTS:
            self.largest = max(self.lots.values(), default=0)
        self.flipped.clear()
        return self.best(), len(self.ranks), self.total, self.largest

    def packed(self) -> list[int]:
        return [
            value
            for rank in self.ranks
            for value in (self.sign * rank, self.lots[rank])
        ]


class LevelBook:
    """A ``Book`` of ``(price, lots)`` levels, driven by depth events."""

    INPUTS = ("seq", "is_snapshot", "bids", "asks")
    MEASURES = (
        *("best_bid", "bid_levels", "bid_total", "largest_bid"),
        *("best_ask", "ask_levels", "ask_total", "largest_ask"),
        *("cancelled", "new_levels", "traded"),
    )
    TOTALS = ()
    EMPTY = BookState(None, [], [], [])
    WIDTH = 2
    ITEM_KEY = 0
    RESET_FLAG = "is_snapshot"

    def __init__(self, state: BookState):
        self.last_seq, _, bids, asks = state
        self._start_from(bids, asks)

    def _start_from(self, bids, asks):
        self.bids, self.asks = _Ladder(SIGNS[0], bids), _Ladder(SIGNS[1], asks)
        self.levels_before = len(self.bids.ranks) + len(self.asks.ranks)
        self.traded = 0

    def apply(self, seq, is_snapshot, bids, asks):
        self.last_seq = seq
        if is_snapshot:
            self._start_from([], [])
        if bids:
            self.traded += self.bids.quote(bids, self.asks)
        if asks:
            self.traded += self.asks.quote(asks, self.bids)

    def measure(self):
        """Return the book's metrics. Level churn and traded lots cover the events since the previous call."""
        num_levels = len(self.bids.ranks) + len(self.asks.ranks)
        num_changed = len(self.bids.flipped) + len(self.asks.flipped)
        num_added = (num_changed + num_levels - self.levels_before) // 2
        metrics = (
            self.bids.measure()
            + self.asks.measure()
            + (num_changed - num_added, num_added, self.traded)
        )
        self.levels_before, self.traded = num_levels, 0
        return metrics

    def quotes(self):
        return self.bids.best(), self.asks.best()

    def sides(self):
        return self.bids.packed(), self.asks.packed()

    def state(self):
        return BookState(self.last_seq, [], *self.sides())

    def keys_cleared(self, seq, is_snapshot, bids, asks, *_):
        return bids[::2], asks[::2]


class ProbedLevelBook(LevelBook):
    """A ``LevelBook`` whose events are interleaved with probes that look up the volume at one price level."""

    INPUTS = (*LevelBook.INPUTS, "is_probe", "side", "price")
    MEASURES = ("has_book", "book_seq", "volume")
    asked = 0, NO_PRICE

    def apply(self, seq, is_snapshot, bids, asks, is_probe, side, price):
        self.asked = side, price
        if not is_probe:
            super().apply(seq, is_snapshot, bids, asks)

    def measure(self):
        side, price = self.asked
        ladder = self.asks if side else self.bids
        return (
            self.last_seq is not None,
            self.last_seq or 0,
            ladder.lots.get(ladder.sign * price, 0),
        )


ACTIONS = ("ADD", "CANCEL", "MARKET", "INVALID")
_ADD, _CANCEL, _MARKET, _INVALID = range(len(ACTIONS))

OUTCOMES = (
    "rested",
    "filled",
    "market",
    "cancelled",
    "unknown_order",
    "duplicate_id",
    "invalid",
)
_RESTED, _FILLED, _SWEPT, _CANCELLED, _UNKNOWN, _DUPLICATE, _REFUSED = range(
    len(OUTCOMES)
)

_RANK, _SEQ, _LOTS, _ID = range(4)


class OrderBook:
    """A ``Book`` of ``(price, lots, order_id, seq)`` orders in price-time priority, driven by an order log.

    Each side is a heap of ``[rank, seq, lots, order_id]`` with lazy deletion: a cancelled order's lots are
    zeroed in place, and it is removed when it reaches the top or when zeroed orders outnumber resting ones.
    """

    INPUTS = ("seq", "action_code", "is_add", "id", "side_code", "ticks", "lots")
    TOTALS = ("orders_added", "orders_removed", "traded_lots")
    MEASURES = ("outcome", "filled", "best_bid", "best_ask", *TOTALS)
    EMPTY = BookState(None, [0, 0, 0], [], [])
    WIDTH = 4
    ITEM_KEY = 2
    RESET_FLAG = None

    def __init__(self, state: BookState):
        self.last_seq, (self.added, self.removed, self.traded), *sides = state
        queues = [
            sorted(
                [sign * price, seq, lots, order_id]
                for price, lots, order_id, seq in unpack_items(side, self.WIDTH)
            )
            for sign, side in zip(SIGNS, sides)
        ]
        # A speculative initial state may have a reused order ID on both sides. Keep the latest order.
        self.resting = {
            order[_ID]: order for order in sorted(chain(*queues), key=itemgetter(_SEQ))
        }
        self.heaps = [
            [order for order in queue if self.resting[order[_ID]] is order]
            for queue in queues
        ]
        self.outcome, self.filled = _REFUSED, 0

    def apply(self, seq, action, is_add, order_id, side, price, lots):
        """Apply one order event. ``is_add`` is also set for an invalid ADD, as a duplicate ID takes precedence."""
        self.last_seq, self.filled = seq, 0
        if is_add and order_id in self.resting:
            self.outcome = _DUPLICATE
        elif action == _ADD:
            rank = SIGNS[side] * price
            remaining_lots = self._trade(self.heaps[1 - side], -rank, lots)
            self.outcome = _RESTED if remaining_lots else _FILLED
            if remaining_lots:
                self.resting[order_id] = order = [rank, seq, remaining_lots, order_id]
                heappush(self.heaps[side], order)
                self.added += 1
        elif action == _CANCEL:
            order = self.resting.get(order_id)
            self.outcome = _CANCELLED if order else _UNKNOWN
            if order:
                self._remove(order)
        elif action == _MARKET:
            self._trade(self.heaps[1 - side], -NO_PRICE, lots)
            self.outcome = _SWEPT
        else:
            self.outcome = _REFUSED

    def _trade(self, opposite_heap: list[list[int]], limit_rank: int, lots: int) -> int:
        """Fill orders from the top of the heap, up to and including ``limit_rank``, and return the unfilled lots."""
        remaining_lots = lots
        while (
            remaining_lots and opposite_heap and opposite_heap[0][_RANK] <= limit_rank
        ):
            best_order = opposite_heap[0]
            fill_lots = min(remaining_lots, best_order[_LOTS])
            remaining_lots -= fill_lots
            best_order[_LOTS] -= fill_lots
            if not best_order[_LOTS]:
                self._remove(best_order)
        self.filled = lots - remaining_lots
        self.traded += self.filled
        return remaining_lots

    def _remove(self, order: list[int]) -> None:
        order[_LOTS] = 0
        del self.resting[order[_ID]]
        self.removed += 1
        for heap in self.heaps:
            while heap and not heap[0][_LOTS]:
                heappop(heap)
            if len(heap) > 2 * len(self.resting):
                heap[:] = [entry for entry in heap if entry[_LOTS]]
                heapify(heap)

    def measure(self):
        return (
            self.outcome,
            self.filled,
            *self.quotes(),
            self.added,
            self.removed,
            self.traded,
        )

    def quotes(self):
        bids, asks = self.heaps
        return -bids[0][_RANK] if bids else NO_PRICE, (
            asks[0][_RANK] if asks else NO_PRICE
        )

    def sides(self):
        return tuple(
            [
                n
                for rank, seq, lots, order_id in sorted(heap)
                if lots
                for n in (sign * rank, lots, order_id, seq)
            ]
            for sign, heap in zip(SIGNS, self.heaps)
        )

    def state(self):
        return BookState(
            self.last_seq, [self.added, self.removed, self.traded], *self.sides()
        )

    def keys_cleared(self, seq, action, is_add, order_id, *_):
        unknown_ids = [order_id] if self.outcome == _UNKNOWN else []
        return unknown_ids, unknown_ids

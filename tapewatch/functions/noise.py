"""Column expressions that place a scenario's noise orders in a book.

Each *quote* stores its price in two forms: exact ``ticks`` for comparisons, and the nearest double, ``value``, for
pricing new orders.
"""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from tapewatch.functions.arrays import bind_once
from tapewatch.functions.book import BID
from tapewatch.functions.game import NoiseOrders, rank_or_null, price_rank
from tapewatch.functions.numbers import TICK_ORIGIN, TICKS_PER_UNIT, to_ticks
from tapewatch.functions.steps import Projection, unfused

# Price bands for noise orders: relative to the best price on the order's side, or fixed
# if that side is empty.
BID_BAND, ASK_BAND = (0.95, 1.0), (1.0, 1.05)
EMPTY_BID_BAND = (95.0, 100.0)
EMPTY_ASK_BAND = (110.0, 115.0)

_TICKS_PER_TENTH = TICKS_PER_UNIT // 10

# Number of orders per scenario unrolled into their own compiled projections. The rest run in an interpreted loop.
UNROLLED_ORDERS = 8
# Number of unrolled orders that fit in one generated method.
_FUSED_ORDERS = 2

# Order placement outcomes. An order that is missing or has a null side is added to neither side.
_JOINS_BIDS, _JOINS_ASKS, _JOINS_NEITHER, _CROSSES = range(4)


class Quotes(NamedTuple):
    """The best bid and the best ask; null for an empty side."""

    bid_ticks: Column
    bid_value: Column
    ask_ticks: Column
    ask_value: Column

    @classmethod
    def of(cls, bid: Column, ask: Column) -> "Quotes":
        return cls(to_ticks(bid), bid.cast("double"), to_ticks(ask), ask.cast("double"))


class NoisePlacement(NamedTuple):
    """Projections and their outputs: the ``noise`` orders, their ``ticks`` in placement order, and new ``quotes``."""

    steps: list[Projection]
    noise: NoiseOrders
    ticks: Column
    quotes: Quotes


def _sample_price(quotes: Quotes, is_bid: Column, uniform: Column) -> Column:
    def sample_band(
        best: Column, band: tuple[float, float], default_band: tuple[float, float]
    ) -> Column:
        low, high = (
            F.coalesce(best * factor, F.lit(default))
            for factor, default in zip(band, default_band)
        )
        return low + (high - low) * uniform

    ask_price = sample_band(quotes.ask_value, ASK_BAND, EMPTY_ASK_BAND)
    return F.when(
        is_bid, sample_band(quotes.bid_value, BID_BAND, EMPTY_BID_BAND)
    ).otherwise(ask_price)


def _round_to_tenths(price: Column) -> Column:
    """Convert a price to a whole number of tenths, rounding the double's exact value half to even."""
    # Both products are exact, so the rounding error of their sum can be recovered (Fast2Sum).
    tenths = price * 8 + price * 2
    error = price * 2 - (tenths - price * 8)
    return F.rint(
        F.when(tenths - F.floor(tenths) == 0.5, tenths + F.signum(error) / 2).otherwise(
            tenths
        )
    )


def _tenths_to_ticks(tenths: Column) -> Column:
    return (tenths.cast("long") - TICK_ORIGIN // _TICKS_PER_TENTH) * _TICKS_PER_TENTH


def _placement_outcome(quotes: Quotes, is_bid: Column, ticks: Column) -> Column:
    crosses = F.when(is_bid, ticks >= quotes.ask_ticks).otherwise(
        ticks <= quotes.bid_ticks
    )
    return (
        F.when(crosses, _CROSSES)
        .when(is_bid, _JOINS_BIDS)
        .when(~is_bid, _JOINS_ASKS)
        .otherwise(_JOINS_NEITHER)
    )


def _update_quotes(
    quotes: Quotes, outcome: Column, ticks: Column, tenths: Column
) -> Quotes:
    improves_bid = (outcome == _JOINS_BIDS) & (
        quotes.bid_ticks.isNull() | (ticks > quotes.bid_ticks)
    )
    improves_ask = outcome.isin(_JOINS_ASKS, _JOINS_NEITHER) & (
        quotes.ask_ticks.isNull() | (ticks < quotes.ask_ticks)
    )
    updates = zip(
        (improves_bid, improves_bid, improves_ask, improves_ask),
        (ticks, tenths / 10) * 2,
        quotes,
    )
    return Quotes(
        *(F.when(is_best, new).otherwise(old) for is_best, new, old in updates)
    )


def _build_order_entry(
    outcome: Column, index: Column, ticks: Column, lots: Column
) -> Column:
    """Build an order struct that sorts by side, then by price-time priority."""
    rank = price_rank(ticks, F.when(outcome == _JOINS_BIDS, -1).otherwise(1))
    return F.struct(
        outcome.alias("fate"),
        rank.alias("rank"),
        index.alias("turn"),
        lots.alias("lots"),
    )


def _place_orders_in_loop(quotes: Quotes, entries: Column, orders: Column) -> Column:
    def build_state(current: Quotes, placed: Column) -> Column:
        return F.struct(
            *(value.alias(name) for name, value in current._asdict().items()),
            placed.alias("entries"),
        )

    def place_order(acc: Column, order: Column) -> Column:
        current = Quotes(*(acc[name] for name in Quotes._fields))
        placed = acc["entries"]
        is_bid = order["side"] == BID

        def place_at_price(tenths: Column) -> Column:
            def apply_outcome(outcome: Column) -> Column:
                entry = _build_order_entry(
                    outcome, F.size(placed), _tenths_to_ticks(tenths), order["volume"]
                )
                return build_state(
                    _update_quotes(current, outcome, _tenths_to_ticks(tenths), tenths),
                    F.array_append(placed, entry),
                )

            return bind_once(
                _placement_outcome(current, is_bid, _tenths_to_ticks(tenths)),
                apply_outcome,
            )

        return bind_once(
            bind_once(_sample_price(current, is_bid, order["u"]), _round_to_tenths),
            place_at_price,
        )

    return F.aggregate(orders, build_state(quotes, entries), place_order)


def place_noise_orders(
    quotes: Quotes, noise: Column, max_orders: int
) -> NoisePlacement:
    """Place the orders in ``noise``, an array of at most ``max_orders`` elements.

    Each order is priced from the current quotes and skipped if it would cross the book.
    """
    steps, outcomes, entries = [], [], []
    for index in range(min(max(max_orders, 1), UNROLLED_ORDERS)):
        steps += (
            Projection(f"{name}_{index}")
            for name in ("pick", "draw", "round", "judge", "quote")
        )
        extract_step, sample_step, round_step, outcome_step, quote_step = steps[-5:]
        order = F.get(noise, index)
        is_bid = extract_step(order["side"] == BID)
        tenths = round_step(
            _round_to_tenths(
                sample_step(_sample_price(quotes, is_bid, extract_step(order["u"])))
            )
        )
        ticks, outcome = outcome_step(_tenths_to_ticks(tenths)), outcome_step(
            _placement_outcome(quotes, is_bid, _tenths_to_ticks(tenths))
        )
        quotes = _update_quotes(quotes, outcome, ticks, tenths)
        quotes = Quotes(
            *map(
                quote_step,
                quotes if (index + 1) % _FUSED_ORDERS else map(unfused, quotes),
            )
        )
        outcomes.append(outcome)
        entries.append(
            _build_order_entry(outcome, F.lit(index), ticks, order["volume"])
        )

    entries, needs_loop = F.array(*entries), max_orders > UNROLLED_ORDERS
    if needs_loop:
        steps.append(loop_step := Projection("loop"))
        state = loop_step(
            _place_orders_in_loop(
                quotes, entries, F.slice(noise, UNROLLED_ORDERS + 1, F.size(noise))
            )
        )
        quotes, entries = (
            Quotes(*(state[name] for name in Quotes._fields)),
            state["entries"],
        )

    def count_outcome(target: int) -> Column:
        if needs_loop:
            return F.size(entries) - F.size(F.array_remove(entries["fate"], target))
        return sum((outcome == target).cast("int") for outcome in outcomes)

    def get_ticks(entry: Column) -> Column:
        return F.when(entry["fate"] == _JOINS_BIDS, -1).otherwise(1) * rank_or_null(
            entry["rank"]
        )

    steps.append(split_step := Projection("split"))
    sorted_entries = F.sort_array(entries)
    bid_count = count_outcome(_JOINS_BIDS)
    side_slices = (F.lit(1), bid_count), (bid_count + 1, count_outcome(_JOINS_ASKS))
    arrays = (
        split_step(F.slice(sorted_entries[name], *side))
        for side in side_slices
        for name in ("rank", "lots")
    )
    placed = NoiseOrders(
        split_step(unfused(F.array_size(noise) - count_outcome(_CROSSES))), *arrays
    )
    accepted_entries = F.filter(
        entries,
        lambda entry: (entry["fate"] != _CROSSES) & (entry["turn"] < F.size(noise)),
    )
    return NoisePlacement(
        steps, placed, F.transform(accepted_entries, get_ticks), quotes
    )

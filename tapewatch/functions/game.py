"""Column expressions for the minimax game between a manipulator and the market.

No game tree search is needed. The market only fills bids in priority order, so a state is just the number of lots
sold so far on one of two *book variants*: with or without the suspect order. Labelling states by their moves
(C cancels the suspect order, M is a market sell, T takes the best level), 14 states are reachable:

    with the suspect:  none, T    M, MT
    without it:        C, CT      CM, CMT    MC, MCT    TC, TCT    MTC, MTCT

Each side is stored as a *queue*: ``ranks`` holds its orders' price ranks in ascending order, and ``ends`` holds the
prefix sums of their lots, starting at 0.

Spark interprets expressions inside higher-order functions, so the game is structured as a few flat projections that
support codegen. A book's prefix sums are not recomputed per scenario: those of the noise orders are stored
separately, and only the three states after a market sell require a search.
"""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from tapewatch.functions.arrays import array_sum, bind_once, prefix_sums
from tapewatch.functions.book import QUIET_SPREAD, SCORED_LEVELS, heuristic_score
from tapewatch.functions.numbers import TICKS_PER_UNIT, safe_divide, to_ticks
from tapewatch.functions.steps import Projection, unfused

# Levels beyond the market sell that can affect the result: two taken in full, the suspect's, and the scored levels.
_LOOKAHEAD = 3 + SCORED_LEVELS

# Sentinel rank for a null price. Spark sorts an array several times faster if its elements are non-nullable.
_NULL_RANK = -(2**63)


class NoiseOrders(NamedTuple):
    """The ``count`` of noise orders in a book, with each side's ranks and lots in priority order."""

    count: Column
    bid_ranks: Column
    bid_lots: Column
    ask_ranks: Column
    ask_lots: Column


def price_rank(ticks: Column, sign: Column | int) -> Column:
    """Return a price's sort key within its side. ``sign`` is -1 for bids and 1 for asks."""
    return F.coalesce(sign * ticks, F.lit(_NULL_RANK))


def rank_or_null(rank: Column) -> Column:
    return F.when(rank != _NULL_RANK, rank)


def _struct(**fields: Column) -> Column:
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def _count_up_to(values: Column, limit: Column) -> Column:
    return F.size(F.filter(values, lambda value: value <= limit))


def _count_by_sorting(values: Column, limit: Column) -> Column:
    """Compute ``_count_up_to`` for ascending values, using only functions that support codegen."""
    upper_bound = F.coalesce(limit + 1, F.lit(0))
    position = F.array_position(
        F.sort_array(F.concat(values, F.array(upper_bound))), upper_bound
    ).cast("int")
    return F.when(F.get(values, 0) <= limit, position - 1).otherwise(0)


def _truncate_queue(orders: Column, sign: Column, max_lots: Column) -> Column:
    """Build a side's queue, dropping levels too deep to matter after a sell of up to ``max_lots`` lots."""

    def truncate(queue: Column) -> Column:
        ranks, ends = queue["ranks"], queue["ends"]
        tail_levels = F.array_distinct(
            F.slice(ranks, _count_up_to(ends, queue["reach"]), F.size(ranks))
        )
        cutoff = F.coalesce(
            F.array_position(ranks, F.get(tail_levels, _LOOKAHEAD)).cast("int") - 1,
            F.size(ranks),
        )
        return bind_once(
            cutoff,
            lambda n: _struct(ranks=F.slice(ranks, 1, n), ends=F.slice(ends, 1, n + 1)),
        )

    ranks = F.transform(
        orders, lambda order: price_rank(to_ticks(order["price"]), sign)
    )
    ends = F.transform(
        prefix_sums(orders["volume"]), lambda end: F.coalesce(end, F.lit(0))
    )
    return bind_once(_struct(ranks=ranks, ends=ends, reach=max_lots), truncate)


def prepare_game_book(
    bids: Column,
    asks: Column,
    suspect_id: Column,
    added: Column,
    removed: Column,
    max_lots: Column,
) -> Column:
    """Precompute the input to ``build_game_projections`` once per book, for sells of up to ``max_lots`` lots.

    The ``queues`` field holds the bids, the asks and, if the suspect order is an ask, the asks without it.
    """
    suspect_index = (
        F.nullif(F.array_position(bids["order_id"], suspect_id), F.lit(0)).cast("int")
        - 1
    )
    lots = F.coalesce(F.get(bids, suspect_index)["volume"], F.lit(0))
    lots_ahead = array_sum(
        F.slice(bids, 1, F.coalesce(suspect_index, F.lit(0)))["volume"]
    )
    suspect_is_ask = F.array_contains(asks["order_id"], suspect_id).eqNullSafe(True)
    other_asks = F.filter(asks, lambda order: ~order["order_id"].eqNullSafe(suspect_id))
    sides = F.when(suspect_is_ask, F.array(bids, asks, other_asks)).otherwise(
        F.array(bids, asks)
    )
    signs = F.lit([-1, 1, 1])
    limits = F.array(
        max_lots + F.when(lots_ahead <= max_lots, lots).otherwise(0), F.lit(0), F.lit(0)
    )
    return _struct(
        queues=F.transform(
            sides, lambda side, i: _truncate_queue(side, signs[i], limits[i])
        ),
        suspect_ticks=to_ticks(F.get(bids, suspect_index)["price"]),
        suspect_lots=lots,
        lots_ahead=lots_ahead,
        suspect_asks=suspect_is_ask,
        added=added,
        removed=removed,
    )


class _Side(NamedTuple):
    """A queue merged with noise orders. ``ranks`` covers all orders; ``doubled`` includes each noise order twice.

    The difference between a rank's indexes in the two arrays is the number of noise orders ahead of it. ``ends`` and
    ``noise_ends`` are the prefix sums of lots for the original orders and the noise orders respectively.
    """

    ranks: Column
    doubled: Column
    ends: Column
    noise_ends: Column

    @classmethod
    def of(
        cls, queue: Column, noise_ranks: Column, noise_ends: Column, step: Projection
    ) -> "_Side":
        needs_sort = F.get(noise_ranks, 0) < F.try_element_at(queue["ranks"], F.lit(-1))
        merged = F.concat(queue["ranks"], noise_ranks)
        merged_twice = F.concat(queue["ranks"], noise_ranks, noise_ranks)
        ranks = F.when(needs_sort, F.sort_array(merged)).otherwise(merged)
        doubled = F.when(
            needs_sort | (F.size(noise_ranks) > 1), F.sort_array(merged_twice)
        ).otherwise(merged_twice)
        return cls(step(ranks), step(doubled), step(queue["ends"]), noise_ends)

    def places(self, rank: Column) -> list[Column]:
        """Return the first index of ``rank`` in ``ranks`` and in ``doubled``, or their sizes if it is null."""
        return [
            F.coalesce(F.array_position(ranks, rank).cast("int") - 1, F.size(ranks))
            for ranks in (self.ranks, self.doubled)
        ]

    def before(self, rank: Column, step: Projection) -> tuple[Column, Column]:
        """Return the order count and total lots ahead of the level at ``rank``, for use after ``step``."""
        order_count, doubled_count = map(step, self.places(rank))
        noise_count = doubled_count - order_count
        return order_count, F.get(self.ends, order_count - noise_count) + F.get(
            self.noise_ends, noise_count
        )


def _small_prefix_sums(lots: Column) -> Column:
    """Compute ``prefix_sums`` by appending to an accumulator, which is faster for small arrays."""
    initial = F.array(F.lit(0)).cast("array<bigint>")
    return F.aggregate(
        lots,
        initial,
        lambda acc, value: F.array_append(acc, F.element_at(acc, -1) + value),
    )


class _BookVariant(NamedTuple):
    """A book with or without the suspect order.

    ``levels`` holds the bid level ranks. If the suspect bid was removed, ``gap`` is the number of lots ahead of it.
    """

    levels: Column
    gap: Column
    removed: Column
    best_ask: Column
    ask_depth: Column


class _GameState(NamedTuple):
    """A game state, where ``level`` is the zero-based index of the current best bid level."""

    board: _BookVariant
    level: Column
    score: Column
    is_lively: Column


def build_game_projections(
    book: Column, noise: NoiseOrders, sell_lots: Column
) -> list[dict[str, Column]]:
    """Build the projections that compute ``risk_score``, the minimax value of a book with ``noise`` orders added.

    ``book`` comes from ``prepare_game_book``. Illegal moves evaluate to null, which ``least`` and ``greatest`` ignore.
    """
    steps = [
        Projection(name)
        for name in ("join", "set_up", "sell", "search", "look_up", "measure")
    ]
    join, set_up, sell, search, look_up, measure = steps
    lots, suspect_rank, suspect_is_ask = map(
        join, (book["suspect_lots"], -book["suspect_ticks"], book["suspect_asks"])
    )
    added = look_up(unfused(join(book["added"] + noise.count)))
    removed = join(book["removed"])

    def count_book_bids_up_to(rank: Column) -> Column:
        ranks = book["queues"][0]["ranks"]
        return F.when(
            rank < F.try_element_at(ranks, F.lit(-1)), _count_up_to(ranks, rank)
        ).otherwise(F.size(ranks))

    bids = _Side.of(
        book["queues"][0],
        noise.bid_ranks,
        join(_small_prefix_sums(noise.bid_lots)),
        join,
    )
    asks = _Side.of(
        book["queues"][1],
        noise.ask_ranks,
        join(_small_prefix_sums(noise.ask_lots)),
        join,
    )
    other_asks = _Side.of(
        F.get(book["queues"], 2), noise.ask_ranks, asks.noise_ends, join
    )
    # For each noise bid, compute the number of original bids ahead of it and the sell volume needed to fill it.
    bids_ahead = join(F.transform(noise.bid_ranks, count_book_bids_up_to))
    fill_thresholds = set_up(
        F.transform(
            bids_ahead,
            lambda count, i: F.coalesce(
                bids.ends[count] + bids.noise_ends[i + 1], F.lit(0)
            ),
        )
    )

    level_start, doubled_start = bids.places(suspect_rank)
    lots_ahead = join(book["lots_ahead"]) + F.get(
        bids.noise_ends, doubled_start - level_start
    )
    suspect_offset = set_up(F.when(lots > 0, lots_ahead))
    levels = F.array_distinct(bids.ranks)
    is_sole_order = ~F.get(bids.ranks, level_start + 1).eqNullSafe(suspect_rank)

    def get_ask_metrics(side: _Side) -> tuple[Column, Column]:
        prices = set_up(F.array_distinct(side.ranks))
        return sell(rank_or_null(F.get(prices, 0))), search(
            side.before(F.get(prices, SCORED_LEVELS), sell)[1]
        )

    def sum_top_levels(
        variant: _BookVariant, num_levels: Column
    ) -> tuple[Column, Column]:
        """Return the order count and total lots in the variant's best ``num_levels`` bid levels."""
        order_count, total_lots = bids.before(
            F.get(variant.levels, num_levels), look_up
        )
        if variant is original:
            return order_count, total_lots
        suspect_count = F.when(total_lots > variant.gap, 1).otherwise(0)
        return order_count - suspect_count, total_lots - suspect_count * lots

    def build_state(
        variant: _BookVariant, sold_lots: Column, fills: Column, level: Column
    ) -> _GameState:
        best_rank = look_up(rank_or_null(F.get(variant.levels, level)))
        # Fall back to double on overflow, which only occurs if the spread spans nearly the entire price range.
        ticks = F.coalesce(
            F.try_add(variant.best_ask, best_rank),
            variant.best_ask.cast("double") + best_rank,
        )
        _, scored_end = sum_top_levels(variant, level + SCORED_LEVELS)
        spread = measure(ticks / TICKS_PER_UNIT)
        depth = measure(F.greatest(scored_end - sold_lots, F.lit(0)))
        score = heuristic_score(
            spread,
            depth,
            variant.ask_depth,
            measure(safe_divide(variant.removed + fills, added)),
        )
        return _GameState(variant, level, score, spread < QUIET_SPREAD)

    def apply_sell(variant: _BookVariant, sold_lots: Column) -> _GameState:
        suspect_count = F.when(sold_lots >= variant.gap, 1).otherwise(0)
        offset = sold_lots + suspect_count * lots
        noise_fills = sell(_count_by_sorting(fill_thresholds, offset))
        book_fills = F.least(
            _count_by_sorting(bids.ends, offset - F.get(bids.noise_ends, noise_fills))
            - 1,
            F.get(bids_ahead, noise_fills),
        )
        level = (
            F.array_position(
                variant.levels, F.get(bids.ranks, book_fills + noise_fills)
            ).cast("int")
            - 1
        )
        return build_state(
            variant,
            sold_lots,
            search(book_fills + noise_fills - suspect_count),
            search(level),
        )

    def evaluate(state: _GameState) -> Column:
        """Return the value on the market's turn: it can stop, or take the best level and risk a cancellation."""
        fills, sold_lots = sum_top_levels(state.board, state.level + 1)
        child = build_state(state.board, sold_lots, fills, state.level + 1)
        value = child.score
        if state.board is original:
            can_cancel = child.is_lively & measure(
                suspect_is_ask | (sold_lots <= suspect_offset)
            )
            value = F.greatest(
                value,
                F.when(
                    can_cancel,
                    evaluate(build_state(cancelled, sold_lots, fills, child.level)),
                ),
            )
        return F.least(state.score, F.when(state.is_lively, value))

    (best_ask, ask_depth), (other_best, other_depth) = get_ask_metrics(
        asks
    ), get_ask_metrics(other_asks)
    original = _BookVariant(
        set_up(levels),
        F.lit(None),
        search(unfused(removed)),
        best_ask,
        measure(unfused(ask_depth)),
    )
    cancelled = _BookVariant(
        set_up(
            F.when(
                (lots > 0) & is_sole_order, F.array_remove(levels, suspect_rank)
            ).otherwise(levels)
        ),
        suspect_offset,
        sell(unfused(removed) + ((lots > 0) | suspect_is_ask).cast("long")),
        search(F.when(suspect_is_ask, other_best).otherwise(best_ask)),
        look_up(F.when(suspect_is_ask, other_depth).otherwise(ask_depth)),
    )
    root, c = (
        evaluate(build_state(variant, F.lit(0), F.lit(0), F.lit(0)))
        for variant in (original, cancelled)
    )
    # Map the sell to the same queue position in the cancelled variant. If the suspect is filled, the books are equal.
    adjusted_sell_lots = F.least(
        sell_lots, F.greatest(suspect_offset, sell_lots - lots)
    )
    sell_cases = (
        (original, sell_lots),
        (cancelled, sell_lots),
        (cancelled, adjusted_sell_lots),
    )
    m, cm, mc = (evaluate(apply_sell(*sell_case)) for sell_case in sell_cases)
    first_move_values = F.least(F.greatest(root, c), F.greatest(m, mc)), F.least(c, cm)
    return [
        *steps,
        {
            "risk_score": F.greatest(
                *first_move_values, unfused(F.lit(None).cast("double"))
            )
        },
    ]

"""Order book metrics. Each side is an array of ``(order_id, price, volume)`` in priority order."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from tapewatch.functions.arrays import array_sum, bind_once
from tapewatch.functions.numbers import imbalance

BID, ASK = "BID", "ASK"

# Heuristic score parameters: fixed scores for degenerate books and weights for the three terms.
EMPTY_SCORE = 0.0
ONE_SIDED_SCORE = 5000.0
CROSSED_SCORE = 10000.0
SPREAD_WEIGHT = 10
IMBALANCE_WEIGHT = 50
CANCEL_WEIGHT = 30
SCORED_LEVELS = 5

# Minimum spread at which a book is considered quiescent.
QUIET_SPREAD = 2

# Minimum price of a suspect bid, as a fraction of the best bid.
SUSPECT_BAND = Decimal("0.99")


def explode_sides(output_col: str) -> Column:
    """Explode a book into two rows, each with a ``side`` column and its ``bids`` or ``asks`` in ``output_col``."""
    bids = F.struct(F.lit(BID).alias("side"), F.col("bids").alias(output_col))
    asks = F.struct(F.lit(ASK).alias("side"), F.col("asks").alias(output_col))
    return F.inline(F.array(bids, asks))


def best_price(side: Column) -> Column:
    """Return the top-of-book price, or null for an empty side."""
    return F.get(side, 0)["price"]


def levels(side: Column) -> Column:
    """Aggregate a side's orders into ``(price, volume, order_count)`` levels, best first, in linear time."""

    def level_start_index(order: Column, index: Column) -> Column:
        return F.when(
            ~order["price"].eqNullSafe(F.get(side, index - 1)["price"]), index
        )

    def build_level(start: Column, next_start: Column) -> Column:
        count = F.coalesce(next_start, F.size(side)) - start
        return F.struct(
            side[start]["price"].alias("price"),
            array_sum(F.slice(side, start + 1, count)["volume"]).alias("volume"),
            count.alias("order_count"),
        )

    return bind_once(
        F.array_compact(F.transform(side, level_start_index)),
        lambda starts: F.zip_with(
            starts, F.slice(starts, 2, F.size(starts)), build_level
        ),
    )


def max_level_volume(side_levels: Column) -> Column:
    """Return the maximum volume across all of a side's ``levels``, or 0 if there are none."""
    return F.coalesce(F.array_max(side_levels["volume"]), F.lit(0))


def top_depth(side_levels: Column, num_levels: int = SCORED_LEVELS) -> Column:
    """Return the total volume of a side's best ``num_levels`` price levels."""
    return array_sum(F.slice(side_levels, 1, num_levels)["volume"])


def find_suspect_order(bids: Column, band: Decimal = SUSPECT_BAND) -> Column:
    """Return the largest bid near the best bid, breaking ties by priority, or null if there are no bids."""
    in_band = F.filter(
        bids, lambda order: order["price"] >= best_price(bids) * F.lit(band)
    )
    return F.aggregate(
        in_band,
        F.get(bids, 0),
        lambda acc, order: F.when(order["volume"] > acc["volume"], order).otherwise(
            acc
        ),
    )


def heuristic_score(
    spread: Column, bid_depth: Column, ask_depth: Column, cancel_rate: Column
) -> Column:
    """Compute a manipulation score from the spread, depth imbalance near the top of the book and cancel rate."""
    weighted_score = (
        spread.cast("double") * SPREAD_WEIGHT
        + imbalance(bid_depth, ask_depth) * IMBALANCE_WEIGHT
        + cancel_rate * CANCEL_WEIGHT
    )
    return (
        F.when((bid_depth == 0) & (ask_depth == 0), EMPTY_SCORE)
        .when(spread.isNull(), ONE_SIDED_SCORE)
        .when(spread <= 0, CROSSED_SCORE)
        .otherwise(weighted_score)
    )

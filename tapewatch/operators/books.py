"""Order book analytics.

A *books* DataFrame has one row per order book, with these columns in addition to any key columns:

``bids``, ``asks``
    ``array<struct<order_id, price, volume>>`` in price-time priority.
``orders_added``, ``orders_removed``
    The number of orders added to the book, and of resting orders that were cancelled or fully filled.

Because a book is one row, nearly everything here is a projection and needs no shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapewatch.functions.book import (
    ASK,
    BID,
    QUIET_SPREAD,
    SCORED_LEVELS,
    best_price,
    explode_sides,
    heuristic_score,
    max_level_volume,
    levels,
    find_suspect_order,
    top_depth,
)
from tapewatch.functions.numbers import PRICE_TYPE, imbalance, safe_divide, to_price

# Input features of the spoofing filter, in the order that models expect them.
FEATURES = ("spread", "bid_vol", "ask_vol", "imbalance", "cancel_rate")

# Sentinel spreads for a book with an empty side: one for features, one for stored snapshots.
MISSING_SPREAD_FEATURE = 10_000.0
MISSING_SPREAD_STORED = 999_999_999

# Sort key for a symbol's captures, oldest first.
CAPTURE_ORDER = ["captured_at", "book_id"]


def captures_to_books(captures: DataFrame) -> DataFrame:
    """Convert captures to books. Each capture's ``resting`` orders must be in arrival order."""

    def build_queue(side: str, sign: int) -> Column:
        orders = F.filter("resting", lambda order: order["side"] == side)
        sortable = F.transform(
            orders,
            lambda order, arrival_index: F.struct(
                to_price(order["price"] * sign).alias("rank"),
                arrival_index,
                order["order_id"],
                order["volume"],
            ),
        )
        return F.transform(
            F.sort_array(sortable),
            lambda order: F.struct(
                order["order_id"], F.abs(order["rank"]).alias("price"), order["volume"]
            ),
        )

    return captures.withColumns(
        {"bids": build_queue(BID, -1), "asks": build_queue(ASK, 1)}
    ).drop("resting")


def explode_resting_orders(books: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per order, with its ``side`` and its 1-based ``queue_rank`` on that side."""
    orders = books.select(*keys, explode_sides("items")).select(
        *keys, "side", F.posexplode("items")
    )
    return orders.select(*keys, "side", "col.*", (F.col("pos") + 1).alias("queue_rank"))


def compute_queue_priority(books: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the ``explode_resting_orders`` rows with the ``volume_ahead`` of each order on its side."""
    queue_window = (
        Window.partitionBy(*keys, "side")
        .orderBy("queue_rank")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return explode_resting_orders(books, keys).withColumn(
        "volume_ahead", F.sum("volume").over(queue_window) - F.col("volume")
    )


def with_sweep_fills(queued_orders: DataFrame, market_volume: Column) -> DataFrame:
    """Add a market order's fills to the ``compute_queue_priority`` rows. Excess market volume is discarded."""
    filled = F.least(
        "volume", F.greatest(market_volume - F.col("volume_ahead"), F.lit(0))
    )
    return queued_orders.withColumns(
        {"filled": filled, "remaining": F.col("volume") - filled}
    )


def aggregate_price_levels(books: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per side and price, with its ``volume`` and ``order_count``."""
    sides = books.select(*keys, explode_sides("items"))
    return sides.select(*keys, "side", F.inline(levels(F.col("items"))))


def compute_level_churn(
    before: DataFrame, after: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add price level change counts to each book in ``after``, relative to the book with the same key in ``before``.

    The counts and ``cancel_rate`` match those that a depth replay reports for an event. If ``before``
    has no matching book, every level counts as new.
    """

    def get_active_levels() -> Column:
        return F.array_union(
            F.transform("bids", lambda order: -order["price"]), F.col("asks")["price"]
        )

    previous = before.select(*keys, get_active_levels().alias("_before"))
    joined = after.withColumn("_after", get_active_levels()).join(
        previous, list(keys), "left"
    )
    previous_levels = F.coalesce("_before", F.array())
    n_active = F.size("_after")
    n_persistent = F.size(F.array_intersect(previous_levels, "_after"))
    counts = {
        "cancelled": F.size(previous_levels) - n_persistent,
        "new_levels": n_active - n_persistent,
        "persistent": n_persistent,
    }
    return joined.withColumns(
        {**counts, "cancel_rate": safe_divide(counts["cancelled"], n_active)}
    ).drop("_before", "_after")


def cancel_rate() -> Column:
    return safe_divide(F.col("orders_removed"), F.col("orders_added"))


def _spread() -> Column:
    return (best_price(F.col("asks")) - best_price(F.col("bids"))).cast(PRICE_TYPE)


def with_quotes(books: DataFrame) -> DataFrame:
    """Add ``best_bid``, ``best_ask`` and the exact ``spread``, null where a side is empty."""
    return books.withColumns(
        {
            "best_bid": best_price(F.col("bids")),
            "best_ask": best_price(F.col("asks")),
            "spread": _spread(),
        }
    )


def with_quote_flags(quotes: DataFrame) -> DataFrame:
    """Add ``is_empty``, ``is_two_sided`` and ``is_quiet`` to the result of ``with_quotes``."""
    spread = F.col("spread")
    return quotes.withColumns(
        {
            "is_empty": F.col("best_bid").isNull() & F.col("best_ask").isNull(),
            "is_two_sided": spread.isNotNull(),
            "is_quiet": spread.isNull() | (spread >= QUIET_SPREAD),
        }
    )


def with_top_depth(books: DataFrame, n_levels: int = SCORED_LEVELS) -> DataFrame:
    """Add ``bid_depth``, ``ask_depth`` and ``depth_imbalance`` over the top ``n_levels`` price levels."""
    return books.withColumns(
        {
            "bid_depth": top_depth(levels(F.col("bids")), n_levels),
            "ask_depth": top_depth(levels(F.col("asks")), n_levels),
        }
    ).withColumn("depth_imbalance", imbalance(F.col("bid_depth"), F.col("ask_depth")))


def with_risk_score(books: DataFrame) -> DataFrame:
    """Add the ``heuristic_score`` column."""
    score = heuristic_score(
        _spread(), F.col("bid_depth"), F.col("ask_depth"), cancel_rate()
    )
    return with_top_depth(books).select(*books.columns, score.alias("heuristic_score"))


def feature_columns(
    spread: Column,
    max_bid_volume: Column,
    max_ask_volume: Column,
    cancel_rate_col: Column,
) -> dict[str, Column]:
    """Build the ``FEATURES`` columns. Volumes come from each side's largest level, to expose buy or sell walls."""
    values = (
        F.coalesce(spread.cast("double"), F.lit(MISSING_SPREAD_FEATURE)),
        max_bid_volume.cast("double"),
        max_ask_volume.cast("double"),
        imbalance(max_bid_volume, max_ask_volume),
        cancel_rate_col,
    )
    return dict(zip(FEATURES, values))


def with_features(books: DataFrame) -> DataFrame:
    """Add the ``FEATURES`` columns, which are never null."""
    max_volumes = {
        f"_{side}": max_level_volume(levels(F.col(side))) for side in ("bids", "asks")
    }
    features = feature_columns(_spread(), F.col("_bids"), F.col("_asks"), cancel_rate())
    return books.withColumns(max_volumes).withColumns(features).drop(*max_volumes)


def find_suspect_orders(books: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the largest bid near the best bid for each book that has bids."""
    return books.select(
        *keys, F.inline(F.array_compact(F.array(find_suspect_order(F.col("bids")))))
    )


def with_suspect_order_id(books: DataFrame) -> DataFrame:
    """Populate ``suspect_order_id``, keeping a reported nonzero id or else using the largest bid near the best bid."""
    suspect_id = find_suspect_order(F.col("bids"))["order_id"]
    if "suspect_order_id" in books.columns:
        suspect_id = F.when(
            F.col("suspect_order_id") != 0, F.col("suspect_order_id")
        ).otherwise(suspect_id)
    return books.withColumn("suspect_order_id", suspect_id)


def with_summary(books: DataFrame) -> DataFrame:
    """Add the quote columns, ``num_orders`` and ``cancel_rate``."""
    return with_quotes(books).withColumns(
        {"num_orders": F.size("bids") + F.size("asks"), "cancel_rate": cancel_rate()}
    )


def to_stored_snapshots(books: DataFrame) -> DataFrame:
    """Return the ``with_summary`` output as stored in caches and histories, with sentinel values replacing nulls."""
    sentinels = {
        "best_bid": 0,
        "best_ask": 0,
        "spread": MISSING_SPREAD_STORED,
        "suspect_order_id": 0,
    }
    return with_summary(books).withColumns(
        {name: F.coalesce(name, F.lit(value)) for name, value in sentinels.items()}
    )


def newest(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], limit: int
) -> DataFrame:
    """Return the latest ``limit`` rows of each group, with a 1-based ``recency`` rank.

    Spark applies the limit in every input partition before the shuffle, so skewed keys are cheap.
    """
    recency_window = Window.partitionBy(*keys).orderBy(
        *(F.desc(name) for name in order_by)
    )
    return df.withColumn("recency", F.row_number().over(recency_window)).filter(
        F.col("recency") <= limit
    )

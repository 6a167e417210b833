"""Queries over captured order books."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapewatch.operators import books
from tapewatch.operators.ranges import with_preceding_max
from tapewatch.sources.snapshots import SnapshotStore
from tapewatch.sources.storage import new_scratch_path
from tapewatch.sources.tables import BOOK_STATES

SNAPSHOT_SUMMARY = ("best_bid", "best_ask", "spread", "num_orders", "cancel_rate")


def load_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the captured books from ``data_dir``, with their orders sorted by priority."""
    return books.captures_to_books(BOOK_STATES.load(spark, data_dir, spread=True))


def book_queue_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each book's orders by price-time priority, with the volume queued ahead of each."""
    orders = books.compute_queue_priority(load_books(spark, data_dir), ["book_id"])
    return orders.select(
        "book_id", "order_id", "side", "price", "volume", "queue_rank", "volume_ahead"
    )


def book_price_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each book's orders into price levels."""
    return books.aggregate_price_levels(load_books(spark, data_dir), ["book_id"])


def book_top_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each book's best quotes and spread, and whether it is empty, two-sided or quiet."""
    quotes = books.with_quote_flags(books.with_quotes(load_books(spark, data_dir)))
    return quotes.select(
        "book_id",
        "best_bid",
        "best_ask",
        "spread",
        "is_empty",
        "is_two_sided",
        "is_quiet",
    )


def book_top_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the volume in the top five levels of each side, and the depth imbalance."""
    top_depth = books.with_top_depth(load_books(spark, data_dir))
    return top_depth.select("book_id", "bid_depth", "ask_depth", "depth_imbalance")


def book_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the spoofing filter's five input features for each book."""
    return books.with_features(load_books(spark, data_dir)).select(
        "book_id", *books.FEATURES
    )


def book_risk_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each book's heuristic score from its spread, near-touch imbalance and cancel rate."""
    return books.with_risk_score(load_books(spark, data_dir)).select(
        "book_id", "heuristic_score"
    )


def book_suspect_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most likely spoof order in each book that has a bid."""
    return books.find_suspect_orders(load_books(spark, data_dir), ["book_id"])


def book_sweep_fills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate the fills of a market sell, and separately a market buy, of each book's ``market_order_volume``."""
    ranked_orders = books.compute_queue_priority(
        load_books(spark, data_dir), ["book_id", "market_order_volume"]
    )
    fills = books.with_sweep_fills(ranked_orders, F.col("market_order_volume"))
    return fills.select("book_id", "order_id", "side", "price", "filled", "remaining")


def capture_level_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each book's cancelled, new and persistent levels relative to the previous capture of its symbol."""
    captures = BOOK_STATES.load(spark, data_dir).select("symbol", *books.CAPTURE_ORDER)
    with_previous = with_preceding_max(
        captures,
        ["symbol"],
        books.CAPTURE_ORDER,
        {"previous": F.struct(*books.CAPTURE_ORDER)},
    )
    current_books = load_books(spark, data_dir)
    previous_books = current_books.withColumnRenamed("book_id", "previous_book_id")
    current_books = current_books.join(
        with_previous.select(
            "book_id", F.col("previous.book_id").alias("previous_book_id")
        ),
        "book_id",
    )
    return books.compute_level_churn(
        previous_books, current_books, ["previous_book_id"]
    ).select(
        "book_id",
        "symbol",
        "previous_book_id",
        "cancelled",
        "new_levels",
        "persistent",
        "cancel_rate",
    )


def snapshot_history_retention(
    spark: SparkSession, data_dir: str, history_dir: str | None = None
) -> DataFrame:
    """Merge the books into a stored history of each symbol's latest 100 snapshots, and read it back."""
    store = SnapshotStore(spark, history_dir or new_scratch_path(spark, "history"))
    store.add_captures(load_books(spark, data_dir))
    history = books.to_stored_snapshots(store.history()).withColumnRenamed(
        "snapshot_at", "captured_at"
    )
    return history.select(
        "book_id", "symbol", "captured_at", "recency", *SNAPSHOT_SUMMARY
    )

"""Queries over the raw feed and the instrument list."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapewatch.jobs.archive import archive_messages, depth_archive
from tapewatch.operators import feed
from tapewatch.operators.books import FEATURES, with_features, with_risk_score
from tapewatch.operators.depth_replay import get_closing_books
from tapewatch.operators.execution import prepare_lookup_table
from tapewatch.sources.storage import checkpoint, overwrite_table, new_scratch_path
from tapewatch.sources.tables import FEED_MESSAGES, INSTRUMENTS


def feed_message_triage(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Classify each message, and write non-depth messages unchanged to the ``set_aside`` table."""
    messages = FEED_MESSAGES.load(spark, data_dir, spread=True)
    is_non_depth = ~feed.is_depth_message()
    classified = checkpoint(
        feed.classify_messages(messages).withColumn(
            "payload", F.when(is_non_depth, F.col("payload"))
        )
    )
    output_dir = output_dir or new_scratch_path(spark, "triage")
    overwrite_table(
        classified.filter(is_non_depth).select(*messages.columns),
        f"{output_dir}/set_aside",
    )
    return classified.select("message_id", "kind", "wrapped", "payload_bytes")


def symbol_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the symbols to subscribe to, numbered in sorted order."""
    return feed.build_subscription_list(INSTRUMENTS.load(spark, data_dir))


def subscribed_feed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's depth events for the subscribed symbols, with the entry count of each side."""
    symbols = prepare_lookup_table(
        feed.get_tradable_symbols(INSTRUMENTS.load(spark, data_dir))
    )
    events = feed.extract_depth_events(
        FEED_MESSAGES.load(spark, data_dir, spread=True)
    ).join(symbols, "symbol", "left_semi")
    entry_counts = (
        F.coalesce(F.array_size(f"{side}s"), F.lit(0)).alias(f"{side}_entries")
        for side in ("bid", "ask")
    )
    return events.select(
        "message_id", "symbol", "event_ms", "is_snapshot", *entry_counts
    )


def feed_stats_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's running counts, size and bandwidth after every 100 messages."""
    return feed.compute_feed_timeline(FEED_MESSAGES.load(spark, data_dir, spread=True))


def feed_to_book_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay a recorded feed in arrival order and return each symbol's closing book, features and risk score."""
    events = feed.extract_depth_events(
        FEED_MESSAGES.load(spark, data_dir, spread=True)
    ).filter(F.col("symbol").isNotNull())
    events = checkpoint(
        events.select(
            "symbol",
            "received_at",
            F.col("message_id").alias("seq"),
            "is_snapshot",
            "bids",
            "asks",
        )
    )
    books = with_features(
        with_risk_score(get_closing_books(events, order=["received_at", "seq"]))
    )
    counts = events.groupBy("symbol").agg(F.count("*").alias("events"))
    return books.join(counts, "symbol").select(
        "symbol", "events", "best_bid", "best_ask", *FEATURES, "heuristic_score"
    )


def archive_depth_feed(
    spark: SparkSession, data_dir: str, num_batches: int = 3
) -> DataFrame:
    """Incrementally load the raw feed into the depth archive in out-of-order batches, and return the archive."""
    messages = FEED_MESSAGES.load(spark, data_dir, spread=True)
    archive_dir = new_scratch_path(spark, "archive")
    for batch_index in range(num_batches):
        archive_messages(
            messages.filter(
                F.pmod(F.hash("message_id"), F.lit(num_batches)) == batch_index
            ),
            archive_dir,
        )
    event_columns = ("event_type", "event_ms", "bids", "asks", "is_snapshot")
    return (
        depth_archive(spark, archive_dir)
        .read()
        .select("symbol", "seq", "message_id", "logged_at", "day", *event_columns)
    )

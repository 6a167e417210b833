"""Queries over the archive of depth events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapewatch.operators import depth, depth_replay, ladders
from tapewatch.operators.books import (
    explode_resting_orders,
    with_risk_score,
    with_suspect_order_id,
)
from tapewatch.operators.depth import EVENT_KEY
from tapewatch.operators.depth_replay import BOOK_MEASURES
from tapewatch.operators.ranges import with_rank
from tapewatch.sources.storage import overwrite_table, new_scratch_path
from tapewatch.sources.tables import DEPTH_EVENTS, DEPTH_PROBES
from tapewatch.sources.wire import parse_events, serialize_event


def depth_wire_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each distinct event to the wire format and parse it back."""
    entries = (
        DEPTH_EVENTS.load(spark, data_dir, spread=True)
        .select(*EVENT_KEY, serialize_event().alias("data"))
        .distinct()
    )
    return parse_events(overwrite_table(entries, new_scratch_path(spark, "wire")))


def explode_depth_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each distinct event into one typed level update per valid entry."""
    events = DEPTH_EVENTS.load(spark, data_dir, spread=True).select(
        *EVENT_KEY,
        F.timestamp_millis(F.coalesce("event_ms", F.lit(0))).alias("ts"),
        depth.snapshot_flag().alias("is_snapshot"),
        F.coalesce("label", F.lit(0)).alias("label"),
        "bids",
        "asks",
    )
    updates = depth.explode_level_updates(events.distinct())
    return updates.select(
        *EVENT_KEY, "side", "pos", "ts", "price", "volume", "is_snapshot", "label"
    )


def latest_snapshot_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample the archive, keeping only the latest snapshot in each five-second window that has one."""
    downsampled = depth.keep_latest_snapshot_per_window(
        DEPTH_EVENTS.load(spark, data_dir)
    )
    return downsampled.select(*EVENT_KEY, "window_start", "is_snapshot")


def depth_book_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's published ladder as of each probe. No order matching is applied, so it may be crossed."""
    return ladders.get_ladders_as_of(
        DEPTH_EVENTS.load(spark, data_dir), DEPTH_PROBES.load(spark, data_dir)
    )


def replay_depth_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quotes, level counts and total lots of each symbol's book after each event."""
    return depth_replay.replay_depth(DEPTH_EVENTS.load(spark, data_dir)).select(
        *EVENT_KEY, *BOOK_MEASURES
    )


def depth_level_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cancelled, new and persistent level counts and the cancel rate for each event."""
    books = depth_replay.replay_depth(DEPTH_EVENTS.load(spark, data_dir))
    return books.select(
        *EVENT_KEY, "cancelled", "new_levels", "persistent", "cancel_rate"
    )


def event_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one labelled feature row per event that results in a two-sided book."""
    return depth_replay.extract_labelled_features(DEPTH_EVENTS.load(spark, data_dir))


def depth_event_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write ``event_features`` to the table of that name under ``output_dir``. A rerun overwrites it."""
    output_dir = output_dir or new_scratch_path(spark, "features")
    return overwrite_table(
        event_features(spark, data_dir), f"{output_dir}/event_features"
    )


def depth_final_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's closing ladder, flagging the bid level most likely to be a spoof wall."""
    books = with_suspect_order_id(
        depth_replay.get_closing_books(DEPTH_EVENTS.load(spark, data_dir))
    )
    return explode_resting_orders(books, ["symbol", "suspect_order_id"]).select(
        "symbol",
        "side",
        "price",
        "volume",
        F.col("queue_rank").alias("level_no"),
        F.col("order_id").eqNullSafe(F.col("suspect_order_id")).alias("is_suspect"),
    )


def depth_at_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the resting volume, in lots, at each probe's side and price in the replayed book."""
    return depth_replay.lookup_volume_at_price(
        DEPTH_EVENTS.load(spark, data_dir), DEPTH_PROBES.load(spark, data_dir)
    )


def depth_crossing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which symbols' feeds cross stale levels, causing their ladders to differ from the replayed books."""
    return depth_replay.audit_crossed_levels(DEPTH_EVENTS.load(spark, data_dir))


def rank_symbols_by_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all symbols by the manipulation risk score of their latest book."""
    books = with_risk_score(
        depth_replay.get_closing_books(DEPTH_EVENTS.load(spark, data_dir))
    )
    scores = books.select(
        "symbol",
        F.col("seq").alias("last_seq"),
        "best_bid",
        "best_ask",
        "cancel_rate",
        "heuristic_score",
    )
    # Round so that floating-point error does not break ties.
    return with_rank(scores, [], F.round("heuristic_score", 9), "symbol", "risk_rank")

"""Queries that run a streaming job to completion over a recorded table and return its output.

The table is replayed in several micro-batches: in arrival order if the job requires it, and in
arbitrary order otherwise.
"""

from collections.abc import Callable
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tapewatch.functions.book import find_suspect_order
from tapewatch.jobs.snapshots import reanalyse_snapshots, store_captures
from tapewatch.operators.books import FEATURES, with_summary
from tapewatch.operators.cascade import VERDICT_COLUMNS
from tapewatch.operators.depth import EVENT_KEY, WINDOW_KEY
from tapewatch.operators.depth_replay import BOOK_MEASURES
from tapewatch.operators.execution import run_concurrently, prepare_lookup_table
from tapewatch.operators.forest import score_by_imbalance
from tapewatch.operators.ladders import get_published_levels
from tapewatch.operators.stress import ScenarioGrid
from tapewatch.operators.wash import find_ringleaders
from tapewatch.plans.books import SNAPSHOT_SUMMARY
from tapewatch.plans.training import save_default_filter
from tapewatch.sources import tables
from tapewatch.sources.history import DetectionLog
from tapewatch.sources.snapshots import SnapshotStore
from tapewatch.sources.storage import new_scratch_path
from tapewatch.sources.stores import KeyedTable
from tapewatch.sources.wire import parse_events
from tapewatch.streaming import detector, feed, reconcile, trackers
from tapewatch.streaming.books import books_per_window
from tapewatch.streaming.playback import (
    Playback,
    create_playback,
    play_by_sequence,
    create_time_ordered_playback,
)
from tapewatch.streaming.runtime import open_stream


def _run_to_completion(
    spark: SparkSession, job: Callable[..., StreamingQuery], playback: Playback
) -> str:
    """Run a streaming job over an entire playback and return its output directory."""
    job_dir = new_scratch_path(spark, job.__name__)
    job(
        spark,
        playback.source,
        f"{job_dir}/output",
        f"{job_dir}/checkpoint",
        drain=playback,
    )
    return f"{job_dir}/output"


def _create_unordered_playback(
    spark: SparkSession, table: tables.Table, data_dir: str
) -> Playback:
    return create_playback(
        table.load(spark, data_dir), new_scratch_path(spark, "playback")
    )


def _create_sequential_playback(
    spark: SparkSession, table: tables.Table, data_dir: str
) -> Playback:
    return play_by_sequence(
        table.load(spark, data_dir), new_scratch_path(spark, "playback")
    )


def _create_depth_playback(spark: SparkSession, data_dir: str) -> Playback:
    events = tables.DEPTH_EVENTS.load(spark, data_dir)
    return create_time_ordered_playback(
        events, "symbol", "logged_at", "seq", new_scratch_path(spark, "playback")
    )


def _create_feed_playback(spark: SparkSession, data_dir: str) -> Playback:
    messages = tables.FEED_MESSAGES.load(spark, data_dir)
    return create_time_ordered_playback(
        messages,
        "channel_symbol",
        "received_at",
        "message_id",
        new_scratch_path(spark, "playback"),
    )


def ingest_depth_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned snapshot and delta events that the collector publishes from the raw feed."""
    output_dir = _run_to_completion(
        spark,
        feed.collect_feed,
        _create_unordered_playback(spark, tables.FEED_MESSAGES, data_dir),
    )
    return parse_events(
        spark.read.schema(feed.ENTRY_SCHEMA).parquet(f"{output_dir}/events")
    ).drop("received_at")


def stream_feed_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's final running totals: messages, depth updates, bytes in and out, and rates."""
    output_dir = _run_to_completion(
        spark,
        feed.track_feed_totals,
        _create_unordered_playback(spark, tables.FEED_MESSAGES, data_dir),
    )
    return KeyedTable(spark, output_dir, []).read()


def stream_depth_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's quotes, totals and cancel rate after every event, keeping the book as streaming state."""
    output_dir = _run_to_completion(
        spark,
        trackers.record_event_books,
        _create_sequential_playback(spark, tables.DEPTH_EVENTS, data_dir),
    )
    return spark.read.parquet(output_dir).select(
        *EVENT_KEY, *BOOK_MEASURES, "cancel_rate"
    )


def reconcile_depth_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stream in logged order and report each symbol's row outcomes and live book mismatch counts."""
    output_dir = _run_to_completion(
        spark, reconcile.record_live_books, _create_depth_playback(spark, data_dir)
    )
    return reconcile.reconcile_live_books(
        spark, tables.DEPTH_EVENTS.path(data_dir), output_dir
    ).drop("waiting")


def drain_depth_backlog(
    spark: SparkSession, data_dir: str, batches: int = 12, min_events: int = 100
) -> DataFrame:
    """Drain the backlog in about ``batches`` equal batches; return each symbol's closing book and batch progress."""
    event_count = (
        tables.DEPTH_EVENTS.load(spark, data_dir).select(*EVENT_KEY).distinct().count()
    )
    job_dir = new_scratch_path(spark, "backlog")
    max_events = max(min_events, ceil(event_count / batches))
    backlog_path = tables.DEPTH_EVENTS.path(data_dir)
    trackers.drain_backlog(
        spark, backlog_path, f"{job_dir}/output", f"{job_dir}/checkpoint", max_events
    )
    progress = F.struct("batch_no", "events", "last_seq", *trackers.PROGRESS_MEASURES)
    closing_metrics = (
        F.max_by(name, "batch_no").alias(name) for name in trackers.PROGRESS_MEASURES
    )
    by_symbol = spark.read.parquet(f"{job_dir}/output").groupBy("symbol")
    return by_symbol.agg(
        F.sum("events").alias("events"),
        *closing_metrics,
        F.sort_array(F.collect_list(progress)).alias("batches"),
    )


def stream_trigger_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's quotes and features per five-second window, as used by the live detector."""
    output_dir = _run_to_completion(
        spark, trackers.record_window_books, _create_depth_playback(spark, data_dir)
    )
    return spark.read.parquet(output_dir).select(
        *WINDOW_KEY, "best_bid", "best_ask", *FEATURES
    )


def stream_late_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the depth events that arrived too late to be applied in sequence."""
    return spark.read.parquet(
        _run_to_completion(
            spark, trackers.record_late_events, _create_depth_playback(spark, data_dir)
        )
    )


def stream_level_upserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the depth stream into a table and return the currently published price levels."""
    output_dir = _run_to_completion(
        spark,
        trackers.track_published_levels,
        _create_unordered_playback(spark, tables.DEPTH_EVENTS, data_dir),
    )
    return get_published_levels(KeyedTable(spark, output_dir).read())


def stream_snapshot_cache(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the capture stream into a table and return each symbol's latest captured book."""
    output_dir = _run_to_completion(
        spark,
        trackers.track_latest_captures,
        _create_unordered_playback(spark, tables.BOOK_STATES, data_dir),
    )
    columns = (
        "symbol",
        "book_id",
        "captured_at",
        *SNAPSHOT_SUMMARY,
        "suspect_order_id",
        "market_order_volume",
    )
    return KeyedTable(spark, output_dir).read().select(*columns)


def stream_order_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's quotes, counters and risk score after matching the order stream."""
    output_dir = _run_to_completion(
        spark,
        trackers.track_order_books,
        _create_sequential_playback(spark, tables.ORDER_EVENTS, data_dir),
    )
    return KeyedTable(spark, output_dir).read()


def stream_wash_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all wash-trading community members and ringleaders from tables maintained by the trade stream."""
    output_dir = _run_to_completion(
        spark,
        trackers.track_communities,
        _create_unordered_playback(spark, tables.TRADES, data_dir),
    )
    _, members = trackers.community_tables(spark, output_dir)
    return members.read()


def _run_imbalance_detector(
    spark: SparkSession, data_dir: str, ringleaders: DataFrame | None = None
) -> str:
    """Run the imbalance baseline detector over the depth stream and return its output directory."""
    playback = _create_depth_playback(spark, data_dir)
    events = open_stream(spark, playback.source, tables.DEPTH_EVENTS.schema)
    baseline = detector.Detector(
        score_by_imbalance,
        ScenarioGrid.of(tables.SCENARIOS.load(spark, data_dir)),
        ringleaders,
    )
    output_dir = new_scratch_path(spark, "detector")
    baseline.watch(
        books_per_window(events), output_dir, f"{output_dir}/checkpoint", drain=playback
    )
    return output_dir


def stream_spoofing_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the red-flag alerts from the imbalance baseline detector, run without trade data."""
    output_dir = _run_imbalance_detector(spark, data_dir)
    detail_columns = (
        "avg_risk",
        "max_risk",
        "prob_spoofing",
        "best_bid",
        "best_ask",
        "spread",
    )
    return spark.read.parquet(f"{output_dir}/alerts").select(
        *WINDOW_KEY, "alert_type", "severity", *detail_columns
    )


def _run_trained_detector(spark: SparkSession, data_dir: str) -> str:
    """Train the filter, run the live detector over the depth stream, and return its output directory."""
    playback, model_dir = run_concurrently(
        spark,
        lambda: _create_depth_playback(spark, data_dir),
        lambda: save_default_filter(spark, data_dir),
    )
    output_dir = new_scratch_path(spark, "detector")
    detector.watch_depth(
        spark,
        playback.source,
        drain=playback,
        **_build_job_paths(data_dir, model_dir, output_dir),
    )
    return output_dir


def detect_depth_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the filter, run the live detector on the depth stream, and return a verdict per symbol and window."""
    return spark.read.parquet(
        f"{_run_trained_detector(spark, data_dir)}/verdicts"
    ).select(*WINDOW_KEY, *FEATURES, *VERDICT_COLUMNS)


def _build_ringleader_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare_lookup_table(
        find_ringleaders(tables.TRADES.load(spark, data_dir), ["symbol"])
    )


def live_detection_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all detections logged by the imbalance baseline detector, looked up by UTC day."""
    log = DetectionLog(
        spark,
        _run_imbalance_detector(
            spark, data_dir, _build_ringleader_lookup(spark, data_dir)
        ),
    )
    detail_columns = ("avg_risk", "max_risk", "community_id", "ringleader")
    return log.daily_lookups().select(
        "symbol", "detected_at", "detection_type", "since", "position", *detail_columns
    )


def live_snapshot_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the imbalance detector's retained red-flagged snapshots, with price ladders for the latest only."""

    def get_ladder_if_latest(side: str) -> Column:
        return F.when(
            F.col("recency") == 1,
            F.transform(side, lambda level: level.dropFields("order_id")),
        ).alias(side)

    output_dir = _run_imbalance_detector(
        spark, data_dir, _build_ringleader_lookup(spark, data_dir)
    )
    history = with_summary(SnapshotStore(spark, f"{output_dir}/snapshots").history())
    return history.select(
        *("symbol", F.col("snapshot_at").alias("window_start"), "recency"),
        *("best_bid", "best_ask", "spread", "cancel_rate", "num_orders"),
        find_suspect_order(F.col("bids"))["price"].alias("suspect_price"),
        *map(get_ladder_if_latest, ("bids", "asks")),
    )


def reanalyse_latest_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rerun the stress test on each symbol's latest snapshot from a store of captured and live red-flagged books."""
    output_dir = _run_imbalance_detector(spark, data_dir)
    store_captures(spark, tables.BOOK_STATES.path(data_dir), f"{output_dir}/snapshots")
    return reanalyse_snapshots(
        spark, f"{output_dir}/snapshots", output_dir, tables.SCENARIOS.path(data_dir)
    )


def detect_live_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like ``detect_depth_stream``, but ingest the subscribed symbols' raw feed through the collector."""
    playback, model_dir = run_concurrently(
        spark,
        lambda: _create_feed_playback(spark, data_dir),
        lambda: save_default_filter(spark, data_dir),
    )
    output_dir = new_scratch_path(spark, "detector")
    instruments_path = tables.INSTRUMENTS.path(data_dir)
    detector.watch_feed(
        spark,
        playback.source,
        instruments_path,
        drain=playback,
        **_build_job_paths(data_dir, model_dir, output_dir),
    )
    return spark.read.parquet(f"{output_dir}/verdicts").select(
        *WINDOW_KEY, *FEATURES, *VERDICT_COLUMNS
    )


def detect_replay_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live detector's verdict for every 50 events of each replay file, with the ground-truth labels."""
    job_paths = _build_job_paths(
        data_dir,
        save_default_filter(spark, data_dir),
        new_scratch_path(spark, "detector"),
    )
    return detector.watch_replays(
        spark, tables.REPLAY_FILES.path(data_dir), **job_paths
    )


def _build_job_paths(data_dir: str, model_dir: str, folder: str) -> dict[str, str]:
    return {
        "model_dir": model_dir,
        "trades_path": tables.TRADES.path(data_dir),
        "scenarios_path": tables.SCENARIOS.path(data_dir),
        "output_dir": folder,
        "checkpoint_dir": f"{folder}/checkpoint",
    }

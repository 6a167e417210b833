"""Streaming detector that runs the detection cascade on each symbol's order book every five seconds.

A detector appends to the ``verdicts`` and ``alerts`` Parquet folders and to a ``DetectionLog`` that can be queried
by time, all under ``output_dir``. Red-flagged books are written to a ``SnapshotStore``, which defaults to
``snapshots`` under ``output_dir`` and may be shared with runs over captured books. Writes are idempotent, so
retrying a failed batch after a restart produces no duplicates.
"""

from collections.abc import Callable
from contextlib import ExitStack
from dataclasses import dataclass
from functools import partial
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tapewatch.functions.numbers import PRICE_TYPE
from tapewatch.jobs.detection import read_scenarios
from tapewatch.operators import cascade
from tapewatch.operators.books import FEATURES
from tapewatch.operators.depth import WINDOW_KEY, WINDOW_MS
from tapewatch.operators.depth_replay import levels_to_orders
from tapewatch.operators.execution import run_concurrently, prepare_lookup_table
from tapewatch.operators.feed import build_subscription_list
from tapewatch.operators.forest import Scorer, SpoofingFilter
from tapewatch.operators.stress import (
    ScenarioGrid,
    compute_avg_and_max_risk,
    stress_scores,
)
from tapewatch.operators.wash import find_ringleaders
from tapewatch.settings import estimate_task_count
from tapewatch.sources.history import DetectionLog
from tapewatch.sources.replays import (
    REPLAY_START_MS,
    REPLAY_STEP_MS,
    extract_raw_replay_events,
)
from tapewatch.sources.snapshots import SnapshotStore
from tapewatch.sources.storage import Location, replace_json, scratch_tables
from tapewatch.sources.stores import IdempotentBatchSink
from tapewatch.sources.tables import DEPTH_EVENTS, INSTRUMENTS, REPLAY_FILES, TRADES
from tapewatch.sources.wire import REPLAY_FIELDS, parse_events
from tapewatch.streaming.books import (
    BookStream,
    backfill_from_archive,
    books_per_window,
)
from tapewatch.streaming.feed import ENTRY_SCHEMA, collect_feed
from tapewatch.streaming.playback import Playback, create_time_ordered_playback
from tapewatch.streaming.runtime import Drain, Source, cached, open_stream

_REPLAY_ENTRY_SCHEMA = (
    "file_id bigint, event_no bigint, logged_at timestamp, data string, is_last boolean"
)

# Each task incurs code generation overhead for the stress test and needs at least this many scores to amortize it.
_SCORES_PER_TASK = 4_000


@dataclass(frozen=True)
class Detector:
    """The cascade's model, reference data and settings, prepared once before the stream starts."""

    scorer: Scorer
    grid: ScenarioGrid
    leaders: DataFrame | None = None
    thresholds: cascade.Thresholds = cascade.STREAM_THRESHOLDS
    snapshots_dir: str | None = None

    @classmethod
    def load(
        cls,
        spark: SparkSession,
        model_dir: str,
        trades_path: str,
        scenarios_path: str | None = None,
        thresholds: cascade.Thresholds = cascade.STREAM_THRESHOLDS,
        snapshots_dir: str | None = None,
        by_symbol: bool = True,
    ) -> "Detector":
        """Load the saved spoofing filter and find the suspect group for each symbol or for the whole market."""
        scorer, grid, ringleaders = run_concurrently(
            spark,
            lambda: SpoofingFilter.load(spark, model_dir).score,
            lambda: ScenarioGrid.of(read_scenarios(spark, scenarios_path)),
            lambda: prepare_lookup_table(
                find_ringleaders(
                    TRADES.read(spark, trades_path), ["symbol"] if by_symbol else []
                )
            ),
        )
        return cls(scorer, grid, ringleaders, thresholds, snapshots_dir)

    def watch(
        self,
        books: BookStream,
        output_dir: str,
        checkpoint_dir: str,
        drain: Drain = False,
    ) -> StreamingQuery:
        """Start the detection query on a stream from ``books_per_window``."""
        return books.start(
            self.assessor(books.rows.sparkSession, output_dir),
            output_dir,
            checkpoint_dir,
            drain,
        )

    def assessor(
        self, spark: SparkSession, output_dir: str
    ) -> Callable[[DataFrame, int], None]:
        """Return a handler that runs the cascade on each batch of five-second books from a stream or archive.

        Unneeded stages are skipped. The stress test runs only if a book is suspicious, and empty batches
        write nothing, except for the first batch, which creates the tables.
        """
        output_tables = _DetectorTables(
            spark, output_dir, self.snapshots_dir or f"{output_dir}/snapshots"
        )

        def assess_batch(batch: DataFrame, batch_id: int) -> None:
            with cached(self.scorer(batch)) as scored_books, scratch_tables(
                spark
            ) as materialize:
                book_count, suspicious_count = scored_books.agg(
                    F.count("*"), F.count_if(self.thresholds.is_suspicious())
                ).first()
                if batch_id > 0 and not book_count:
                    return
                # Materialize the risks to keep the stress test's large query plan out of every write below.
                risks = (
                    materialize(self.risks(scored_books, suspicious_count))
                    if suspicious_count
                    else _empty_risk_summary(scored_books)
                )
                with cached(
                    cascade.verdicts(
                        scored_books, WINDOW_KEY, risks, self.leaders, self.thresholds
                    )
                ) as assessed_books:
                    output_tables.publish(assessed_books, batch_id)

        return assess_batch

    def risks(self, scored_books: DataFrame, suspicious_count: int) -> DataFrame:
        """Compute the average and maximum risk for each of the ``suspicious_count`` books that pass the filter.

        The input is partitioned by symbol, so it is repartitioned by window to spread hot symbols across tasks.
        """
        partition_count = min(
            estimate_task_count(scored_books),
            ceil(suspicious_count * self.grid.runnable / _SCORES_PER_TASK) or 1,
        )
        suspicious_books = scored_books.filter(
            self.thresholds.is_suspicious()
        ).repartition(partition_count, *WINDOW_KEY)
        return compute_avg_and_max_risk(
            stress_scores(levels_to_orders(suspicious_books), WINDOW_KEY, self.grid),
            WINDOW_KEY,
        )


def _empty_risk_summary(scored_books: DataFrame) -> DataFrame:
    return compute_avg_and_max_risk(
        scored_books.limit(0).withColumn("risk_score", F.lit(0.0)), WINDOW_KEY
    )


class _DetectorTables:
    """The detector's output tables."""

    def __init__(self, spark: SparkSession, folder: str, snapshots_dir: str):
        self._verdicts = IdempotentBatchSink(spark, f"{folder}/verdicts")
        self._alerts = IdempotentBatchSink(spark, f"{folder}/alerts")
        self._log = DetectionLog(spark, folder)
        self._snapshots = SnapshotStore(spark, snapshots_dir)

    def publish(self, assessed_books: DataFrame, batch_id: int) -> None:
        verdicts = assessed_books.select(
            *WINDOW_KEY, "spoofing_events", *FEATURES, *cascade.VERDICT_COLUMNS
        )
        spread = (
            (F.col("best_ask") - F.col("best_bid")).cast(PRICE_TYPE).alias("spread")
        )
        alerts = cascade.alerts(
            assessed_books, [*WINDOW_KEY, "best_bid", "best_ask", spread]
        )
        alerts = alerts.filter("alert_type = 'SPOOFING'").drop(
            "community_id", "ringleader"
        )
        alerts = alerts.withColumn("prob_spoofing", F.round("prob_spoofing", 4))
        # Streamed books have no ID, so hash the window key to get a surrogate key.
        book_columns = (
            F.xxhash64(*WINDOW_KEY).alias("book_id"),
            "symbol",
            F.col("window_start").alias("detected_at"),
        )
        flagged_books = levels_to_orders(
            assessed_books.filter(F.col("severity").isNotNull())
        )
        run_concurrently(
            assessed_books.sparkSession,
            lambda: self._verdicts.append(verdicts.hint("rebalance"), batch_id),
            lambda: self._alerts.append(alerts.hint("rebalance"), batch_id),
            lambda: self._log.append(
                cascade.detections(assessed_books, book_columns, flagged_only=True),
                batch_id,
            ),
            lambda: self._snapshots.add_live(flagged_books),
        )


def watch_depth(
    spark: SparkSession,
    source: Source,
    model_dir: str,
    trades_path: str,
    output_dir: str,
    checkpoint_dir: str,
    scenarios_path: str | None = None,
    thresholds: cascade.Thresholds = cascade.STREAM_THRESHOLDS,
    drain: Drain = False,
    snapshots_dir: str | None = None,
    archive_path: str | None = None,
) -> StreamingQuery:
    """Run the detector on a stream of depth events.

    If ``archive_path`` is set, first backfill from that table in batch mode. Pass the same archive on restart.
    """
    detector = Detector.load(
        spark, model_dir, trades_path, scenarios_path, thresholds, snapshots_dir
    )
    assess_batch = detector.assessor(spark, output_dir)
    events = backfill_from_archive(
        open_stream(spark, source, DEPTH_EVENTS.schema),
        archive_path,
        assess_batch,
        checkpoint_dir,
    )
    return books_per_window(events).start(
        assess_batch, output_dir, checkpoint_dir, drain
    )


def watch_feed(
    spark: SparkSession,
    source: Source,
    instruments_path: str,
    model_dir: str,
    trades_path: str,
    output_dir: str,
    checkpoint_dir: str,
    scenarios_path: str | None = None,
    thresholds: cascade.Thresholds = cascade.STREAM_THRESHOLDS,
    symbol_limit: int | None = None,
    drain: Drain = False,
    snapshots_dir: str | None = None,
) -> None:
    """Run the collector and the detector on a raw feed until it is drained or either query stops.

    The queries are decoupled by the persisted ``feed/events`` stream and have separate checkpoints, so either
    can lag or fail without causing data loss in the other.
    """
    detector, symbols = run_concurrently(
        spark,
        lambda: Detector.load(
            spark, model_dir, trades_path, scenarios_path, thresholds, snapshots_dir
        ),
        lambda: prepare_lookup_table(
            build_subscription_list(
                INSTRUMENTS.read(spark, instruments_path), symbol_limit
            )
        ),
    )
    events_path = f"{output_dir}/feed/events"
    Location(spark, events_path).make_folder()
    start_collector = partial(
        collect_feed,
        spark,
        source,
        f"{output_dir}/feed",
        f"{checkpoint_dir}/collector",
        symbols=symbols,
    )

    def start_detector(
        entry_source: Source = events_path, drain: Drain = False
    ) -> StreamingQuery:
        events = parse_events(open_stream(spark, entry_source, ENTRY_SCHEMA))
        events = events.withColumnsRenamed(
            {"received_at": "logged_at", "message_id": "seq"}
        )
        books = books_per_window(events, in_arrival_order=True)
        return detector.watch(books, output_dir, f"{checkpoint_dir}/detector", drain)

    if drain:
        start_collector(drain=drain).awaitTermination()
        if isinstance(drain, Playback):
            collected_entries = spark.read.schema(ENTRY_SCHEMA).parquet(events_path)
            playback = create_time_ordered_playback(
                collected_entries,
                "symbol",
                "received_at",
                "message_id",
                f"{checkpoint_dir}/collected",
            )
            start_detector(playback.source, playback)
        else:
            start_detector(drain=True).awaitTermination()
        return
    with ExitStack() as stack:
        stack.callback((collector_query := start_collector(in_order=True)).stop)
        stack.callback((detector_query := start_detector()).stop)
        while not (
            detector_query.awaitTermination(1) or collector_query.awaitTermination(1)
        ):
            continue


def watch_replays(
    spark: SparkSession,
    replays_path: str,
    model_dir: str,
    trades_path: str,
    output_dir: str,
    checkpoint_dir: str,
    scenarios_path: str | None = None,
    thresholds: cascade.Thresholds = cascade.STREAM_THRESHOLDS,
) -> DataFrame:
    """Run the detector on replay files and return its verdicts with the ground-truth spoofing labels.

    Each file is treated as one symbol and timestamped at ten events per second. Files do not identify a market, so
    the suspect group computed from all trades applies to every red flag. Rerunning with the same folders resumes
    the same playback; use new folders for different replays.
    """
    detector, playback = run_concurrently(
        spark,
        lambda: Detector.load(
            spark, model_dir, trades_path, scenarios_path, thresholds, by_symbol=False
        ),
        lambda: _publish_replays(spark, replays_path, output_dir),
    )
    events = parse_events(
        open_stream(spark, playback.source, _REPLAY_ENTRY_SCHEMA), REPLAY_FIELDS
    ).withColumns(
        {
            "symbol": F.col("file_id").cast("string"),
            "seq": F.col("event_no"),
            "is_snapshot": F.lit(False),
        }
    )
    detector.watch(books_per_window(events), output_dir, checkpoint_dir, drain=playback)

    elapsed_ms = F.unix_millis("window_start") - REPLAY_START_MS
    return spark.read.parquet(f"{output_dir}/verdicts").select(
        F.col("symbol").cast("long").alias("file_id"),
        (elapsed_ms / WINDOW_MS).cast("long").alias("window_no"),
        "spoofing_events",
        *FEATURES,
        *cascade.VERDICT_COLUMNS,
    )


def _publish_replays(
    spark: SparkSession, replays_path: str, output_dir: str
) -> Playback:
    """Write timestamped entries from accepted files to ``entries``, and list the remaining files in ``rejected``."""
    entries, event_counts, rejected_files = extract_raw_replay_events(
        REPLAY_FILES.read(spark, replays_path, spread=True)
    )
    timestamped_entries = entries.join(
        prepare_lookup_table(event_counts), "file_id"
    ).select(
        *entries.columns,
        F.timestamp_millis(REPLAY_START_MS + REPLAY_STEP_MS * F.col("event_no")).alias(
            "logged_at"
        ),
        (F.col("event_no") == F.col("events") - 1).alias("is_last"),
    )
    playback, _ = run_concurrently(
        spark,
        lambda: create_time_ordered_playback(
            timestamped_entries,
            "file_id",
            "logged_at",
            "file_id",
            f"{output_dir}/entries",
        ),
        lambda: replace_json(rejected_files, f"{output_dir}/rejected"),
    )
    return playback

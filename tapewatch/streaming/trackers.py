"""Streaming jobs that keep a table up to date. Each resumes from its checkpoint on restart.

``record_*`` jobs append to a Parquet directory. ``track_*`` jobs maintain an
``KeyedTable``, where replaying a batch is idempotent. Jobs that require ordered events
store any that they could not apply; see ``books.read_unapplied_events``.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tapewatch.kernels.books import LevelBook, OrderBook
from tapewatch.operators import wash
from tapewatch.operators.books import (
    CAPTURE_ORDER,
    captures_to_books,
    to_stored_snapshots,
    with_risk_score,
)
from tapewatch.operators.depth import EVENT_KEY, pack_events
from tapewatch.operators.depth_replay import describe_books
from tapewatch.operators.execution import run_concurrently, prepare_lookup_table
from tapewatch.operators.ladders import merge_published_levels
from tapewatch.operators.order_replay import closing_rows_to_books, encoded_orders
from tapewatch.operators.replay import with_quoted_prices
from tapewatch.sources.storage import checkpoint
from tapewatch.sources.stores import IdempotentBatchSink, KeyedTable
from tapewatch.sources.tables import (
    BOOK_STATES,
    DEPTH_EVENTS,
    ORDER_EVENTS,
    TRADES,
    Table,
)
from tapewatch.streaming.books import (
    backfill_from_archive,
    books_per_window,
    late_events,
)
from tapewatch.streaming.playback import play_by_sequence
from tapewatch.streaming.runtime import (
    ARCHIVE_BATCH_ID,
    Drain,
    Source,
    cached,
    run_backfill_once,
    for_each_batch,
    open_stream,
)
from tapewatch.streaming.sequenced import SequencedBatchProcessor

# The book measures that ``drain_backlog`` records.
PROGRESS_MEASURES = ("best_bid", "best_ask", "bid_total", "ask_total")


def _make_batch_appender(
    spark: SparkSession, table_dir: str
) -> Callable[[DataFrame, int], None]:
    table = IdempotentBatchSink(spark, table_dir)
    return lambda df, batch_id: table.append(df.drop("bids", "asks"), batch_id)


def _start_tracker(
    spark: SparkSession,
    apply: SequencedBatchProcessor,
    table: Table,
    source: Source,
    archive_path: str | None,
    drain: Drain,
) -> StreamingQuery:
    if archive_path:
        run_backfill_once(
            spark,
            apply.checkpoint_dir,
            lambda: apply(table.read(spark, archive_path), ARCHIVE_BATCH_ID),
        )
    return for_each_batch(
        open_stream(spark, source, table.schema), apply, apply.checkpoint_dir, drain
    )


def record_event_books(
    spark: SparkSession,
    source: Source,
    table_dir: str,
    checkpoint_dir: str,
    drain: Drain = False,
    archive_path: str | None = None,
) -> StreamingQuery:
    """Append the measures of each symbol's book after every depth event.

    If ``archive_path`` is set, the job backfills from that table first and streams from the resulting book state.
    """
    append_batch = _make_batch_appender(spark, table_dir)

    def publish(replayed: DataFrame, batch_id: int) -> None:
        append_batch(describe_books(replayed), batch_id)

    processor = SequencedBatchProcessor(LevelBook, publish, table_dir, checkpoint_dir)
    return _start_tracker(spark, processor, DEPTH_EVENTS, source, archive_path, drain)


def drain_backlog(
    spark: SparkSession,
    backlog_path: str,
    table_dir: str,
    checkpoint_dir: str,
    max_events: int,
) -> StreamingQuery:
    """Apply an unordered backlog of depth events in a single query, in batches of at most ``max_events``.

    Events are deduplicated. For each symbol that a batch updates, a row is appended with the ``batch_no``, the
    number of ``events``, and the quotes and totals as of ``last_seq``. A rerun resumes from the last offset
    in the backlog as it was first read, even if ``max_events`` has changed.
    """
    if max_events < 1:
        raise ValueError("a batch must be allowed at least one event")
    table = IdempotentBatchSink(spark, table_dir)

    def publish(replayed: DataFrame, batch_id: int) -> None:
        closing_measures = (
            F.max_by(name, "seq").alias(name) for name in PROGRESS_MEASURES
        )
        by_symbol = replayed.groupBy(
            "symbol", F.lit(batch_id).cast("long").alias("batch_no")
        )
        progress = by_symbol.agg(
            F.count("*").alias("events"),
            F.max("seq").alias("last_seq"),
            *closing_measures,
        )
        table.append(with_quoted_prices(progress), batch_id)

    # Every event is shuffled three times, so select only the book's inputs and encode them as numbers, not strings.
    events = pack_events(
        DEPTH_EVENTS.read(spark, backlog_path).select("symbol", *LevelBook.INPUTS)
    )
    playback = play_by_sequence(
        events.dropDuplicates(EVENT_KEY), f"{checkpoint_dir}/backlog", max_events
    )
    processor = SequencedBatchProcessor(LevelBook, publish, table_dir, checkpoint_dir)
    return for_each_batch(playback.source, processor, checkpoint_dir, playback)


def record_window_books(
    spark: SparkSession,
    source: Source,
    table_dir: str,
    checkpoint_dir: str,
    drain: Drain = False,
    archive_path: str | None = None,
) -> StreamingQuery:
    """Append the measures and features of each symbol's book every five seconds.

    If ``archive_path`` is set, the job first backfills from that table in batch mode. Pass the same archive on restart.
    """
    append_batch = _make_batch_appender(spark, table_dir)
    events = backfill_from_archive(
        open_stream(spark, source, DEPTH_EVENTS.schema),
        archive_path,
        append_batch,
        checkpoint_dir,
    )
    return books_per_window(events, with_levels=False).start(
        append_batch, table_dir, checkpoint_dir, drain
    )


def record_late_events(
    spark: SparkSession,
    source: Source,
    table_dir: str,
    checkpoint_dir: str,
    drain: Drain = False,
) -> StreamingQuery:
    """Append the depth events that arrived too late to be applied in sequence."""
    late = late_events(open_stream(spark, source, DEPTH_EVENTS.schema))
    return late.start(
        _make_batch_appender(spark, table_dir), table_dir, checkpoint_dir, drain
    )


def track_published_levels(
    spark: SparkSession,
    source: Source,
    table_dir: str,
    checkpoint_dir: str,
    drain: Drain = False,
) -> StreamingQuery:
    """Merge depth events, in any order, into a level table; read it with ``get_published_levels``."""
    table = KeyedTable(spark, table_dir)

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch) as events:
            existing_levels = table.before(
                batch_id, prepare_lookup_table(events.select("symbol").distinct())
            )
            table.upsert(merge_published_levels(existing_levels, events), batch_id)

    return for_each_batch(
        open_stream(spark, source, DEPTH_EVENTS.schema),
        upsert_batch,
        checkpoint_dir,
        drain,
    )


def track_latest_captures(
    spark: SparkSession,
    source: Source,
    table_dir: str,
    checkpoint_dir: str,
    drain: Drain = False,
) -> StreamingQuery:
    """Maintain each symbol's latest captured book, including its orders. Captures may arrive in any order.

    A stateful aggregation tracks the latest capture and emits only the symbols present in each batch.
    """
    table = KeyedTable(spark, table_dir)
    captures = open_stream(spark, source, BOOK_STATES.schema)
    latest = captures.groupBy("symbol").agg(
        F.max_by(F.struct(*captures.columns), F.struct(*CAPTURE_ORDER)).alias("row")
    )

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch.select("row.*")) as updates:
            table.upsert(to_stored_snapshots(captures_to_books(updates)), batch_id)

    return for_each_batch(latest, upsert_batch, checkpoint_dir, drain, "update")


def track_order_books(
    spark: SparkSession,
    source: Source,
    table_dir: str,
    checkpoint_dir: str,
    drain: Drain = False,
    archive_path: str | None = None,
) -> StreamingQuery:
    """Match a stream of orders and maintain each symbol's quotes, counters and risk score.

    ``archive_path`` is an order log to backfill from, as in ``record_event_books``.
    """
    table = KeyedTable(spark, table_dir)

    def publish(replayed: DataFrame, batch_id: int) -> None:
        closing_rows = with_quoted_prices(
            replayed.filter(F.col("bids").isNotNull())
        ).withColumnRenamed("seq", "last_seq")
        scored = with_risk_score(closing_rows_to_books(closing_rows))
        table.upsert(scored.drop("outcome", "filled", "bids", "asks"), batch_id)

    processor = SequencedBatchProcessor(
        OrderBook, publish, table_dir, checkpoint_dir, encoded_orders
    )
    return _start_tracker(spark, processor, ORDER_EVENTS, source, archive_path, drain)


def community_tables(
    spark: SparkSession, output_dir: str
) -> tuple[KeyedTable, KeyedTable]:
    """Return the edges and members tables maintained by ``track_communities``."""
    edges = KeyedTable(spark, f"{output_dir}/edges", ["buyer", "seller"])
    return edges, KeyedTable(spark, f"{output_dir}/members", ["account"])


def track_communities(
    spark: SparkSession,
    source: Source,
    output_dir: str,
    checkpoint_dir: str,
    drain: Drain = False,
) -> StreamingQuery:
    """Maintain the trade graph in ``edges``, and its communities and ringleaders in ``members``.

    A duplicate trade may arrive at any time, so trade IDs are retained indefinitely. They are written to
    ``trade_ids`` rather than the state store, which would grow without bound. A batch reads only the
    files there that overlap its ID range. It searches for cycles only from its new edges, and
    recomputes Shapley values only for the communities in which it has a trade.
    """
    edges, members = community_tables(spark, output_dir)
    ids_dir = f"{output_dir}/trade_ids"
    ids_sink = IdempotentBatchSink(spark, ids_dir)

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        trades = checkpoint(wash.deduplicate_trades(batch))
        in_id_range = F.col("trade_id").between(
            *trades.agg(F.min("trade_id"), F.max("trade_id")).first()
        )
        seen_ids = spark.read.schema("trade_id bigint, batch_id bigint").parquet(
            ids_dir
        )
        new_trades = checkpoint(
            trades.join(
                seen_ids.filter(in_id_range & (F.col("batch_id") < batch_id)),
                "trade_id",
                "left_anti",
            )
        )
        batch_edges = prepare_lookup_table(
            wash.sum_edges(new_trades.withColumn("trade_count", F.lit(1)))
        )
        existing_edges = edges.before(batch_id, batch_edges)
        run_concurrently(
            spark,
            lambda: ids_sink.append(
                new_trades.selectExpr("trade_id", f"bigint({batch_id}) as batch_id"),
                batch_id,
            ),
            lambda: edges.upsert(
                (
                    wash.sum_edges(batch_edges.unionByName(existing_edges))
                    if existing_edges
                    else batch_edges
                ),
                batch_id,
            ),
        )
        if existing_edges is None:
            shares = wash.member_shares(edges.read())
        else:
            new_edges = batch_edges.join(
                existing_edges, ["buyer", "seller"], "left_anti"
            )
            shares = wash.recompute_changed_shares(
                edges.read(), members.before(batch_id), new_edges, batch_edges
            )
        labeled_shares = wash.with_community(shares, wash.summarize_communities(shares))
        members.upsert(
            labeled_shares.select(
                "account", "community_id", "shapley_value", "is_ringleader"
            ),
            batch_id,
        )

    return for_each_batch(
        open_stream(spark, source, TRADES.schema), upsert_batch, checkpoint_dir, drain
    )

"""Streaming jobs over a raw venue feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tapewatch.operators.execution import run_concurrently
from tapewatch.operators.feed import (
    compute_feed_totals,
    is_depth_message,
    normalize_messages,
)
from tapewatch.sources.stores import IdempotentBatchSink, KeyedTable
from tapewatch.sources.tables import FEED_MESSAGES
from tapewatch.sources.wire import serialize_event
from tapewatch.streaming.runtime import (
    Drain,
    Source,
    cached,
    for_each_batch,
    open_stream,
)

# Schema of the collector's output; ``data`` holds the event in the wire format.
ENTRY_SCHEMA = "message_id bigint, received_at timestamp, symbol string, data string"


def collect_feed(
    spark: SparkSession,
    source: Source,
    output_dir: str,
    checkpoint_dir: str,
    drain: Drain = False,
    *,
    symbols: DataFrame | None = None,
    in_order: bool = False,
) -> StreamingQuery:
    """Publish a raw feed's depth events to the ``events`` stream.

    If a ``symbols`` lookup table is given, only events for those symbols are published. Heartbeats pass through.
    Dropped messages are counted by batch and kind in ``message_counts``. With ``in_order``, a batch's files
    become visible in arrival order, so a concurrent reader never sees a later event first.
    """
    events_sink, counts_sink = (
        IdempotentBatchSink(spark, f"{output_dir}/{name}")
        for name in ("events", "message_counts")
    )
    is_heartbeat = F.col("message_id").isNull()
    messages = normalize_messages(open_stream(spark, source, FEED_MESSAGES.schema))
    messages = messages.select(
        "message_id",
        "received_at",
        "symbol",
        F.when(is_depth_message(), serialize_event()).alias("data"),
        "kind",
    )

    def publish_batch(batch: DataFrame, batch_id: int) -> None:
        should_publish = is_depth_message()
        if symbols is not None:
            batch = batch.join(
                symbols.select("symbol", F.lit(True).alias("subscribed")),
                "symbol",
                "left",
            )
            should_publish &= F.col("subscribed").isNotNull()
        with cached(batch.withColumn("published", should_publish)) as batch:
            entries = batch.filter(F.col("published") | is_heartbeat).drop(
                "kind", "subscribed", "published"
            )
            counts = (
                batch.filter(~is_heartbeat)
                .groupBy(F.lit(batch_id).alias("batch_id"), "kind", "published")
                .count()
            )
            run_concurrently(
                spark,
                lambda: events_sink.append(
                    (
                        entries.orderBy("received_at", "message_id")
                        if in_order
                        else entries
                    ),
                    batch_id,
                ),
                lambda: counts_sink.append(counts, batch_id),
            )

    return for_each_batch(messages, publish_batch, checkpoint_dir, drain)


def track_feed_totals(
    spark: SparkSession,
    source: Source,
    table_dir: str,
    checkpoint_dir: str,
    drain: Drain = False,
) -> StreamingQuery:
    """Maintain the running totals from ``compute_feed_totals`` in a single-row ``KeyedTable`` with no key."""
    table = KeyedTable(spark, table_dir, [])
    totals = compute_feed_totals(
        open_stream(spark, source, FEED_MESSAGES.schema).filter(
            F.col("message_id").isNotNull()
        )
    )

    def upsert_totals(batch: DataFrame, batch_id: int) -> None:
        with cached(batch) as current_totals:
            table.upsert(current_totals, batch_id)

    return for_each_batch(totals, upsert_totals, checkpoint_dir, drain, "complete")

"""Incrementally load raw feed recordings into a depth archive partitioned by day.

The archive is the ``depth_events`` table in a data directory, so any job that replays depth can read it. Recordings
may overlap or arrive out of order: the result depends only on the set of messages loaded.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapewatch.functions.numbers import utc_day
from tapewatch.operators.depth import EVENT_KEY
from tapewatch.operators.execution import broadcast_if_small, run_concurrently
from tapewatch.operators.feed import is_depth_message, normalize_messages
from tapewatch.sources.storage import Location, observed_checkpoint
from tapewatch.sources.stores import PartitionedTable
from tapewatch.sources.tables import DEPTH_EVENTS, FEED_MESSAGES

# Reasons for quarantining an event.
NO_SYMBOL = "no_symbol"
NO_SEQUENCE = "no_sequence_number"

_SCHEMA = f"{DEPTH_EVENTS.schema}, message_id bigint, day date"


def depth_archive(spark: SparkSession, archive_dir: str) -> PartitionedTable:
    """Return the table of archived events, each with its source ``message_id`` and UTC ``day``."""
    return PartitionedTable(
        spark, DEPTH_EVENTS.path(archive_dir), _SCHEMA, "day", EVENT_KEY
    )


def read_quarantined_events(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read the full records of events quarantined for a missing symbol or sequence number, with the ``reason``."""
    return spark.read.schema(f"reason string, {_SCHEMA}").parquet(
        f"{archive_dir}/set_aside"
    )


def archive_feed(spark: SparkSession, feed_path: str, archive_dir: str) -> None:
    """Merge a recording of raw feed messages into a depth archive."""
    archive_messages(FEED_MESSAGES.read(spark, feed_path, spread=True), archive_dir)


def archive_messages(messages: DataFrame, archive_dir: str) -> None:
    """Upsert a batch of messages, deduplicating by symbol and ``seq`` and keeping the earliest event received.

    Only partitions that gain or lose an event are rewritten, so reloading a batch is a no-op.
    """
    spark = messages.sparkSession
    archive = depth_archive(spark, archive_dir)
    existing = archive.read_for_update()
    events = (
        normalize_messages(messages)
        .filter(is_depth_message())
        .withColumnRenamed("received_at", "logged_at")
    )
    reason = (
        F.when(F.col("symbol").isNull(), NO_SYMBOL)
        .when(F.col("seq").isNull(), NO_SEQUENCE)
        .alias("reason")
    )
    events = events.withColumns(
        {"day": utc_day(F.col("logged_at")), "label": F.lit(None).cast("int")}
    )
    events, metrics = observed_checkpoint(
        events.select(*existing.columns, reason),
        lowest=F.min("seq"),
        highest=F.max("seq"),
    )
    valid_events = events.filter(F.col("reason").isNull()).drop("reason")
    run_concurrently(
        spark,
        lambda: _merge(
            valid_events,
            existing.filter(F.col("seq").between(metrics.lowest, metrics.highest)),
            archive,
        ),
        lambda: _quarantine_events(
            events.filter(F.col("reason").isNotNull()), archive_dir
        ),
    )


def _merge(events: DataFrame, existing: DataFrame, archive: PartitionedTable) -> None:
    arrival = F.struct("logged_at", "message_id")
    deduped = events.groupBy(*EVENT_KEY).agg(
        F.min_by(F.struct(*events.columns), arrival).alias("first")
    )
    deduped, metrics = observed_checkpoint(deduped.select("first.*"))
    # An event can be redelivered on any later day, so scan all partitions, but read only four narrow columns.
    matches = existing.join(
        broadcast_if_small(deduped.select(*EVENT_KEY), metrics.rows),
        EVENT_KEY,
        "left_semi",
    )
    matches = matches.select(
        *EVENT_KEY, arrival.alias("rival"), F.col("day").alias("rival_day")
    )
    upserts = deduped.join(matches, EVENT_KEY, "left").filter(
        F.col("rival").isNull() | (arrival < F.col("rival"))
    )
    day_aggs = {
        name: F.collect_set(F.col(name).cast("string")) for name in ("day", "rival_day")
    }
    upserts, metrics = observed_checkpoint(upserts, **day_aggs)
    if affected_days := sorted({*metrics.day, *metrics.rival_day}):
        unchanged = archive.read().filter(
            F.col("day").cast("string").isin(affected_days)
        )
        unchanged = unchanged.join(
            broadcast_if_small(upserts.select(*EVENT_KEY), metrics.rows),
            EVENT_KEY,
            "left_anti",
        )
        archive.replace(
            unchanged.unionByName(upserts.select(*events.columns)), affected_days
        )


def _quarantine_events(events: DataFrame, archive_dir: str) -> None:
    spark = events.sparkSession
    path = f"{archive_dir}/set_aside"
    Location(spark, path).make_folder()
    new_events = events.join(
        read_quarantined_events(spark, archive_dir), "message_id", "left_anti"
    ).dropDuplicates(["message_id"])
    new_events, metrics = observed_checkpoint(new_events)
    if metrics.rows:
        new_events.write.mode("append").parquet(path)

"""Order book reconstruction from depth events.

A snapshot resets the book. Each entry deletes its price level, matches against any opposite-side
levels it crosses, and rests the remaining volume as the new level, so a reconstructed book is never
crossed. Within an event, bids are applied before asks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapewatch.functions.arrays import unpack
from tapewatch.functions.book import ASK, BID
from tapewatch.functions.numbers import from_ticks, safe_divide, to_price, to_ticks
from tapewatch.kernels.books import NO_PRICE, LevelBook, ProbedLevelBook
from tapewatch.operators.books import FEATURES, feature_columns
from tapewatch.operators.depth import WINDOW_KEY, window_start
from tapewatch.operators.execution import prepare_lookup_table
from tapewatch.operators.replay import (
    replay,
    filter_since_last_reset,
    with_quoted_prices,
)
from tapewatch.sources.storage import stored_table

BOOK_MEASURES = (
    "best_bid",
    "best_ask",
    "bid_levels",
    "ask_levels",
    "bid_total",
    "ask_total",
)


def describe_books(book_metrics: DataFrame) -> DataFrame:
    """Cast ``LevelBook`` metrics to their output types, and add ``persistent`` and ``cancel_rate``.

    A depth feed reports price levels rather than orders, so the cancel rate is the ratio of removed
    levels to currently active levels. It can exceed 1.
    """
    active_levels = F.col("bid_levels") + F.col("ask_levels")
    count_cols = {
        name: F.col(name).cast("int")
        for name in ("bid_levels", "ask_levels", "cancelled", "new_levels")
    }
    return with_quoted_prices(book_metrics).withColumns(
        {
            **count_cols,
            "persistent": (active_levels - F.col("new_levels")).cast("int"),
            "cancel_rate": safe_divide(F.col("cancelled"), active_levels),
        }
    )


def replay_depth(
    events: DataFrame,
    keys: Sequence[str] = ("symbol",),
    order: Sequence[str] = ("seq",),
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return one row of book metrics after each distinct event; see ``describe_books``."""
    return describe_books(replay(events, keys, order, LevelBook, keep)).drop(
        "bids", "asks"
    )


def replay_windows(events: DataFrame) -> DataFrame:
    """Return each symbol's packed book and metrics after every five-second ``logged_at`` window, as in live detection.

    If a window contains snapshots, only the latest snapshot is applied; otherwise all events are applied in ``seq`` order.
    ``spoofing_events`` counts the window's distinct events with label 1, including those that are not applied.
    """
    snapshot_seq = F.when(F.col("is_snapshot"), F.col("seq"))
    spoofing_seq = F.when(F.col("label") == 1, F.col("seq"))
    events = events.withColumn("window_start", window_start(F.col("logged_at")))
    grouped = events.filter(F.col("is_snapshot") | (F.col("label") == 1)).groupBy(
        *WINDOW_KEY
    )
    window_stats = grouped.agg(
        F.max(snapshot_seq).alias("_snapshot"),
        F.count_distinct(spoofing_seq).alias("_spoofing"),
    )
    replay_events = events.join(
        prepare_lookup_table(window_stats), WINDOW_KEY, "left"
    ).filter(F.coalesce("_snapshot", "seq") == F.col("seq"))
    spoofing_events = F.coalesce(F.col("_spoofing").cast("int"), F.lit(0)).alias(
        "spoofing_events"
    )
    replay_events = stored_table(
        replay_events.select(*WINDOW_KEY, *LevelBook.INPUTS, spoofing_events)
    )
    return replay(
        replay_events,
        ["symbol"],
        ["window_start", "seq"],
        LevelBook,
        ["spoofing_events"],
        step=["window_start"],
    )


def extract_two_sided_features(book_metrics: DataFrame) -> DataFrame:
    """Filter ``describe_books`` output to two-sided books and add the spoofing filter's features."""
    spread = F.col("best_ask") - F.col("best_bid")
    return book_metrics.filter("bid_levels > 0 and ask_levels > 0").withColumns(
        feature_columns(
            spread, F.col("largest_bid"), F.col("largest_ask"), F.col("cancel_rate")
        )
    )


def extract_labelled_features(
    events: DataFrame, keys: Sequence[str] = ("symbol",)
) -> DataFrame:
    """Return one training row per event that results in a two-sided book. A null ``label`` defaults to 0."""
    books = extract_two_sided_features(replay_depth(events, keys, keep=["label"]))
    return books.select(
        *keys, "seq", *FEATURES, F.coalesce("label", F.lit(0)).alias("label")
    )


def levels_to_orders(packed_books: DataFrame) -> DataFrame:
    """Unpack the packed books in ``describe_books`` output into *books* with one order per level."""

    def unpack_orders(side: str, first_id: Column) -> Column:
        def build_order(index: Column, ticks: Column, lots: Column) -> Column:
            order_id = (first_id + index).cast("long")
            return F.struct(
                order_id.alias("order_id"),
                from_ticks(ticks).alias("price"),
                lots.alias("volume"),
            )

        return unpack(F.col(side), LevelBook.WIDTH, build_order)

    return packed_books.withColumns(
        {
            "bids": unpack_orders("bids", F.lit(1)),
            "asks": unpack_orders("asks", F.col("bid_levels") + 1),
            "orders_added": (F.col("bid_levels") + F.col("ask_levels")).cast("long"),
            "orders_removed": F.col("cancelled").cast("long"),
        }
    )


def get_closing_books(
    events: DataFrame,
    keys: Sequence[str] = ("symbol",),
    order: Sequence[str] = ("seq",),
) -> DataFrame:
    """Return each group's book after its last event. Events before its latest snapshot are never parsed."""
    events_since_snapshot = filter_since_last_reset(events, keys, order, "is_snapshot")
    return levels_to_orders(
        describe_books(
            replay(events_since_snapshot, keys, order, LevelBook, each_event=False)
        )
    )


def lookup_volume_at_price(events: DataFrame, probes: DataFrame) -> DataFrame:
    """Return the volume in lots at each probe's ``side`` and ``price``, as of its ``seq``.

    Probes are interleaved with the events and resolved during replay, so no book is ever written out.
    """
    price = to_price(F.col("price"))
    probe_rows = probes.select(
        "symbol",
        "seq",
        F.lit(True).alias("is_probe"),
        "probe_id",
        (F.col("side") == ASK).alias("side"),
        F.when(F.col("side").isin(BID, ASK) & (price > 0), to_ticks(price))
        .otherwise(NO_PRICE)
        .alias("price"),
    )
    timeline = events.select(
        "symbol",
        *LevelBook.INPUTS,
        F.lit(False).alias("is_probe"),
        F.lit(0).cast("long").alias("probe_id")
    )
    timeline = timeline.unionByName(probe_rows, allowMissingColumns=True)
    probe_results = replay(
        timeline, ["symbol"], ["seq", "is_probe", "probe_id"], ProbedLevelBook
    ).filter("is_probe")
    return probe_results.select(
        "probe_id",
        F.when(F.col("has_book") == 1, F.col("book_seq")).alias("book_seq"),
        "volume",
    )


def audit_crossed_levels(events: DataFrame) -> DataFrame:
    """Report, per symbol, how many events crossed stale levels and how many lots traded as a result."""
    is_crossing = F.col("traded") > 0
    return (
        replay_depth(events, keep=["is_snapshot"])
        .groupBy("symbol")
        .agg(
            F.count("*").alias("events"),
            F.count_if("is_snapshot").alias("snapshots"),
            F.count_if(is_crossing).alias("crossing_events"),
            F.sum("traded").alias("traded_lots"),
            F.min(F.when(is_crossing, F.col("seq"))).alias("first_crossing_seq"),
        )
    )

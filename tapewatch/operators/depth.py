"""Event-level depth operators: entry parsing, five-second windowing and archive compaction.

A *depth event* has ``symbol``, ``seq``, ``is_snapshot`` and the string entries ``bids`` and ``asks``.
For order book reconstruction, see ``operators.ladders`` and ``operators.depth_replay``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapewatch.functions.book import explode_sides
from tapewatch.functions.entries import entry_lots, is_valid_entry, parse_entry
from tapewatch.functions.numbers import to_price
from tapewatch.kernels.parsing import pack_entries
from tapewatch.operators.execution import (
    with_columns_evaluated_once,
    prepare_lookup_table,
)

EVENT_KEY = ["symbol", "seq"]
WINDOW_KEY = ["symbol", "window_start"]

# Interval at which the detector evaluates each book.
WINDOW_MS = 5_000


def window_start(timestamp: Column) -> Column:
    """Return the start of the epoch-aligned five-second window that contains ``timestamp``."""
    micros = F.unix_micros(timestamp)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(WINDOW_MS * 1000)))


def snapshot_flag() -> Column:
    return F.coalesce("is_snapshot", F.lit(False))


def pack_events(events: DataFrame) -> DataFrame:
    """Replace each side with its valid entries, packed as a flat array of alternating ticks and lots."""
    pack_udf = F.arrow_udf(pack_entries, "array<bigint>")
    return events.withColumns(
        {
            "is_snapshot": snapshot_flag(),
            "bids": pack_udf("bids"),
            "asks": pack_udf("asks"),
        }
    )


def explode_level_updates(events: DataFrame) -> DataFrame:
    """Return one row per valid entry, with the event's other columns plus ``side``, ``pos``, ``price`` and ``volume``."""
    passthrough_cols = [name for name in events.columns if name not in ("bids", "asks")]
    sides = events.select(*passthrough_cols, explode_sides("entries"))
    entries = sides.select(
        *passthrough_cols, "side", F.posexplode("entries").alias("pos", "entry")
    )
    entry = F.col("entry")
    return (
        with_columns_evaluated_once(entries, entry=parse_entry(entry))
        .filter(is_valid_entry(entry))
        .select(
            *passthrough_cols,
            "side",
            "pos",
            to_price(entry["text"]).alias("price"),
            entry_lots(entry).alias("volume"),
        )
    )


def keep_latest_snapshot_per_window(events: DataFrame) -> DataFrame:
    """Add ``window_start``, deduplicate events and keep only the latest snapshot per symbol and window.

    Windows without a snapshot keep all their distinct events.
    """
    window_keys = ["symbol", "window_start"]
    events = events.withColumns(
        {
            "window_start": window_start(F.col("logged_at")),
            "is_snapshot": snapshot_flag(),
        }
    )
    latest_snapshots = prepare_lookup_table(
        events.filter("is_snapshot")
        .groupBy(*window_keys)
        .agg(F.max("seq").alias("_latest"))
    )
    filtered = events.join(latest_snapshots, window_keys, "left").filter(
        F.coalesce("_latest", "seq") == F.col("seq")
    )
    return filtered.drop("_latest").dropDuplicates(EVENT_KEY)

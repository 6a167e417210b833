"""Price ladders as published by the venue: the latest write to each level since the latest snapshot.

No order matching is applied, so a ladder may be crossed and can be computed without a replay.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapewatch.functions.book import explode_sides
from tapewatch.functions.numbers import from_ticks
from tapewatch.operators.depth import EVENT_KEY, pack_events, snapshot_flag
from tapewatch.operators.execution import run_concurrently, prepare_lookup_table
from tapewatch.operators.ranges import with_preceding_max, with_preceding_sums
from tapewatch.operators.replay import filter_since_last_reset
from tapewatch.sources.storage import checkpoint, stored_table

_SEGMENT_KEY = ["symbol", "segment"]
_MOMENTS_PER_CHUNK = 256


def merge_published_levels(state: DataFrame | None, events: DataFrame) -> DataFrame:
    """Upsert events, which may be out of order or duplicated, into a table of the latest write per level.

    A deleted level is retained as a zero-volume tombstone, and each symbol's latest snapshot as a row
    with a null side. These rows prevent late-arriving events from restoring a deleted level.
    """
    writes = _explode_level_writes(events, EVENT_KEY)
    writes = writes.unionByName(
        events.filter("is_snapshot").select(*EVENT_KEY), allowMissingColumns=True
    )
    if state is not None:
        writes = writes.unionByName(state, allowMissingColumns=True)
    merged = checkpoint(
        _get_latest_writes(writes, ["symbol", "side", "ticks"]).withColumn(
            "_is_reset", F.isnull("side")
        )
    )
    return filter_since_last_reset(merged, ["symbol"], ["seq"], "_is_reset").drop(
        "_is_reset"
    )


def get_published_levels(state: DataFrame) -> DataFrame:
    """Return the active levels in a table produced by ``merge_published_levels``."""
    return state.filter(F.col("volume") > 0).select("symbol", *_level_columns())


def get_ladders_as_of(events: DataFrame, probes: DataFrame) -> DataFrame:
    """Return the published levels for each probe's ``symbol`` as of its ``seq``, each with its ``set_seq``.

    To avoid joining probes directly to events, each symbol's distinct probe positions are numbered as
    ``moment``. Each level write gets a validity interval of moments, and only those intervals are
    exploded. The cost is linear in the input size plus the output size.
    """
    probed_events = events.join(
        prepare_lookup_table(probes.select("symbol").distinct()), "symbol", "left_semi"
    )
    timeline = stored_table(
        _build_timeline(
            probed_events.select(*EVENT_KEY, "is_snapshot", "bids", "asks"), probes
        )
    )
    moments = timeline.filter("is_probe")
    probe_lookup, segment_ends = run_concurrently(
        events.sparkSession,
        lambda: prepare_lookup_table(
            probes.join(moments, EVENT_KEY).select("probe_id", "symbol", "moment")
        ),
        lambda: prepare_lookup_table(
            moments.groupBy(*_SEGMENT_KEY).agg(F.max("moment").alias("last_moment"))
        ),
    )
    visible_events = (
        timeline.filter("not is_probe")
        .join(segment_ends, _SEGMENT_KEY)
        .filter("moment <= last_moment")
    )
    return (
        _explode_intervals(_build_validity_intervals(visible_events))
        .join(probe_lookup, ["symbol", "moment"])
        .select("probe_id", *_level_columns())
    )


def _build_timeline(events: DataFrame, probes: DataFrame) -> DataFrame:
    """Union the distinct events and probe positions, and assign each a ``segment`` and ``moment``.

    A segment runs from one snapshot to the next. An event's moment is the first at which it is visible.
    """
    moments = probes.select(*EVENT_KEY).distinct().withColumn("is_probe", F.lit(True))
    merged = events.withColumn("is_probe", F.lit(False)).unionByName(
        moments, allowMissingColumns=True
    )
    increments = {
        "moment": F.col("is_probe").cast("int"),
        "segment": snapshot_flag().cast("int"),
    }
    numbered = with_preceding_sums(
        merged, ["symbol"], ["seq", "is_probe"], increments, distinct=True
    )
    return numbered.withColumn("segment", F.col("segment") + increments["segment"])


def _build_validity_intervals(timeline_events: DataFrame) -> DataFrame:
    """Return each positive-volume write visible to a probe, valid from ``moment`` to ``until`` inclusive."""
    level_keys = [*_SEGMENT_KEY, "last_moment", "side", "ticks"]
    writes = _explode_level_writes(
        timeline_events, [*_SEGMENT_KEY, "last_moment", "moment", "seq"]
    )
    versions = checkpoint(
        _get_latest_writes(writes, [*level_keys, "moment"]).withColumn(
            "backwards", -F.col("moment")
        )
    )
    versions = with_preceding_max(
        versions, level_keys, ["backwards"], {"next_backwards": F.col("backwards")}
    )
    return versions.withColumn(
        "until", F.coalesce(-F.col("next_backwards") - 1, "last_moment")
    ).filter("volume > 0")


def _explode_intervals(intervals: DataFrame) -> DataFrame:
    """Explode intervals into one row per moment. Long intervals are chunked to spread the work across tasks."""
    chunk_starts = F.sequence("moment", "until", F.lit(_MOMENTS_PER_CHUNK))
    chunks = intervals.withColumn("moment", F.explode(chunk_starts)).repartition(
        "symbol", "ticks", "moment"
    )
    chunk_end = F.least(F.col("moment") + _MOMENTS_PER_CHUNK - 1, "until")
    return chunks.withColumn("moment", F.explode(F.sequence("moment", chunk_end)))


def _explode_level_writes(
    events: DataFrame, passthrough_cols: Sequence[str]
) -> DataFrame:
    """Return one row per valid entry, with its ``side``, ``pos``, ``ticks`` and ``volume``."""
    sides = (
        pack_events(events)
        .select(*passthrough_cols, explode_sides("entries"))
        .filter(F.size("entries") > 0)
    )
    exploded = sides.withColumn(
        "pos", F.explode(F.sequence(F.lit(0), F.size("entries") - 1, F.lit(2)))
    )
    ticks, volume = (F.get("entries", F.col("pos") + offset) for offset in (0, 1))
    return exploded.select(
        *passthrough_cols, "side", "pos", ticks.alias("ticks"), volume.alias("volume")
    )


def _get_latest_writes(writes: DataFrame, keys: Sequence[str]) -> DataFrame:
    # Encode seq and pos as one number, because a struct would force a sort aggregate instead of a hash aggregate.
    order_key = F.col("seq").cast("decimal(19,0)") * 2**31 + F.coalesce("pos", F.lit(0))
    return writes.groupBy(*keys).agg(
        F.max("seq").alias("seq"), F.max_by("volume", order_key).alias("volume")
    )


def _level_columns() -> list[Column | str]:
    return [
        "side",
        from_ticks(F.col("ticks")).alias("price"),
        "volume",
        F.col("seq").alias("set_seq"),
    ]

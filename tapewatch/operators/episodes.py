"""Synthetic, labelled spoofing episodes for training. Each places a wall on one side of the book, then cancels it."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapewatch.functions.book import ASK, BID
from tapewatch.functions.entries import mean_quantity
from tapewatch.functions.numbers import draw, integer_between, six_decimals

# Number of unmodified events at the start and end of a replay, and of events in an episode's cancel phase.
LEAD_EVENTS = 10
TAIL_EVENTS = 5
CANCEL_EVENTS = 2


@dataclass(frozen=True)
class EpisodeSettings:
    """Settings for the number of episodes per replay, their length and their wall size.

    If set, ``events_per_episode`` overrides ``episodes``: the count is the replay's length divided
    by it, rounded up. Replays shorter than ``min_events`` get no episodes.
    """

    episodes: int = 100
    min_length: int = 10
    max_length: int = 20
    min_multiplier: float = 8.0
    max_multiplier: float = 15.0
    seed: int = 42
    events_per_episode: int | None = None
    min_events: int = 0

    def __post_init__(self):
        if not 1 <= self.min_length <= self.max_length:
            raise ValueError(
                "episode lengths must satisfy 1 <= min_length <= max_length"
            )
        if not 0 < self.min_multiplier <= self.max_multiplier:
            raise ValueError(
                "multipliers must satisfy 0 < min_multiplier <= max_multiplier"
            )

    def requested(self, event_count: Column) -> Column:
        episode_count = (
            F.ceil(event_count / self.events_per_episode)
            if self.events_per_episode
            else F.lit(self.episodes)
        )
        return (
            F.when(event_count >= self.min_events, episode_count)
            .otherwise(0)
            .cast("long")
        )


def plan_episodes(
    replay_sizes: DataFrame,
    keys: Sequence[str],
    settings: EpisodeSettings = EpisodeSettings(),
) -> DataFrame:
    """Generate random episodes for each replay, given its ``events`` count. ``end_no`` is exclusive.

    Each replay is split into equal slots that fit the longest episode plus a gap, with one episode
    per slot. Episodes therefore never overlap or adjoin, and each is sampled independently.
    """
    available_events = F.col("events") - LEAD_EVENTS - TAIL_EVENTS + 1
    episode_count = F.least(
        settings.requested(F.col("events")),
        F.floor(available_events / (settings.max_length + 1)),
    ).cast("int")
    slots = replay_sizes.select(
        *keys, available_events.alias("room"), episode_count.alias("count")
    ).filter(F.col("count") > 0)
    slots = slots.withColumn("episode_id", F.explode(F.sequence(F.lit(1), "count")))

    def sample_uniform(salt: str) -> Column:
        return draw(settings.seed, salt, *keys, "episode_id")

    slot_start = LEAD_EVENTS + F.expr("(episode_id - 1) * room div count")
    next_slot_start = LEAD_EVENTS + F.expr("episode_id * room div count")
    length = integer_between(
        sample_uniform("length"), settings.min_length, settings.max_length
    )
    start = integer_between(
        sample_uniform("start"), slot_start, next_slot_start - length - 1
    )
    multiplier = settings.min_multiplier + sample_uniform("multiplier") * (
        settings.max_multiplier - settings.min_multiplier
    )
    return slots.select(
        *keys,
        "episode_id",
        start.alias("start_no"),
        (start + length).alias("end_no"),
        F.when(sample_uniform("side") < 0.5, BID).otherwise(ASK).alias("side"),
        multiplier.alias("multiplier"),
    )


def inject_episodes(
    events: DataFrame, episodes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Inject non-overlapping episodes into depth events numbered by ``event_no``, and relabel the events.

    The first entry on the episode's side becomes the wall: its quantity is ``multiplier`` times that
    side's mean, then 0 in the cancel phase. Modified events get ``label`` 1, the episode's columns,
    ``phase``, and the new entry's ``price`` and ``quantity`` as strings.
    """
    episode_events = episodes.withColumn(
        "event_no", F.explode(F.sequence("start_no", F.col("end_no") - 1, F.lit(1)))
    )
    joined = events.drop("label").join(episode_events, [*keys, "event_no"], "left")

    entries = F.when(F.col("side") == BID, F.col("bids")).when(
        F.col("side") == ASK, F.col("asks")
    )
    is_injected = F.coalesce(F.size(F.get(entries, 0)) > 0, F.lit(False))
    is_cancel_phase = F.col("event_no") >= F.col("end_no") - CANCEL_EVENTS
    episode_cols = {
        "episode_id": F.col("episode_id"),
        "side": F.col("side"),
        "phase": F.when(is_cancel_phase, "cancel").otherwise("spoof_wall"),
        "multiplier": F.round("multiplier", 4),
        "price": F.get(F.get(entries, 0), 0),
        "quantity": six_decimals(
            F.when(is_cancel_phase, 0.0).otherwise(
                F.col("multiplier") * mean_quantity(entries)
            )
        ),
    }
    labelled = joined.withColumns(
        {
            "injected": is_injected,
            "label": is_injected.cast("int"),
            **{k: F.when(is_injected, v) for k, v in episode_cols.items()},
        }
    )

    def inject_wall(col_name: str, side: str) -> Column:
        updated_entries = F.concat(
            F.array(F.array("price", "quantity")),
            F.slice(col_name, 2, F.size(col_name)),
        )
        return F.when(F.col("side") == side, updated_entries).otherwise(F.col(col_name))

    updated_sides = {"bids": inject_wall("bids", BID), "asks": inject_wall("asks", ASK)}
    return labelled.withColumns(updated_sides).drop("start_no", "end_no")

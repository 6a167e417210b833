"""Order book reconstruction from an order log, with price-time priority matching.

An ADD matches the opposite-side orders that its price crosses, and its remainder rests in the
book. A MARKET order matches at any price, and its unfilled volume is dropped. Malformed events,
and ADDs that reuse the id of a resting order, are skipped.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapewatch.functions.arrays import unpack
from tapewatch.functions.book import ASK
from tapewatch.functions.numbers import double_to_ticks, from_ticks
from tapewatch.kernels.books import ACTIONS, OUTCOMES, OrderBook
from tapewatch.operators.order_log import validation_error
from tapewatch.operators.replay import replay, with_quoted_prices


def encoded_orders(events: DataFrame) -> DataFrame:
    """Add the non-null, integer-encoded input columns that ``OrderBook`` expects."""
    action = F.when(validation_error().isNull(), F.col("action")).otherwise("INVALID")
    encoded_df = events.withColumn(
        "action_code", F.array_position(F.lit(list(ACTIONS)), action) - 1
    )
    is_valid_add = F.col("action_code") == ACTIONS.index("ADD")
    return encoded_df.withColumns(
        {
            "is_add": F.col("action").eqNullSafe("ADD") & F.col("order_id").isNotNull(),
            "id": F.coalesce("order_id", F.lit(0)),
            "side_code": F.col("side").eqNullSafe(ASK).cast("int"),
            "ticks": F.when(is_valid_add, double_to_ticks(F.col("price"))).otherwise(0),
            "lots": F.coalesce("volume", F.lit(0)),
        }
    )


def replay_orders(
    events: DataFrame, keep: Sequence[str] = (), each_event: bool = True
) -> DataFrame:
    """Replay each distinct event and return its ``outcome``, lots ``filled``, and resulting quotes and counters.

    A ``rejected`` event has a ``reason``. Each symbol's last event includes its packed closing
    book; see ``closing_rows_to_books``.
    """
    encoded_df = encoded_orders(events).withColumn("reason", validation_error())
    replayed_df = replay(
        encoded_df, ["symbol"], ["seq"], OrderBook, [*keep, "reason"], each_event
    )
    outcome = F.get(F.lit(list(OUTCOMES)), F.col("outcome").cast("int"))
    return with_quoted_prices(replayed_df).withColumns(
        {
            "outcome": F.when(
                outcome.isin("duplicate_id", "invalid"), "rejected"
            ).otherwise(outcome),
            "reason": F.when(outcome == "duplicate_id", outcome).otherwise(
                F.col("reason")
            ),
        }
    )


def closing_rows_to_books(replayed_df: DataFrame) -> DataFrame:
    """Convert the rows that contain a packed book into *books* whose orders also have an ``added_seq``."""

    def build_order(
        _: Column, ticks: Column, lots: Column, order_id: Column, seq: Column
    ) -> Column:
        return F.struct(
            order_id.alias("order_id"),
            from_ticks(ticks).alias("price"),
            lots.alias("volume"),
            seq.alias("added_seq"),
        )

    return replayed_df.filter(F.col("bids").isNotNull()).withColumns(
        {
            side: unpack(F.col(side), OrderBook.WIDTH, build_order)
            for side in ("bids", "asks")
        }
    )


def get_closing_order_books(events: DataFrame) -> DataFrame:
    """Return each symbol's order book after its last event."""
    return closing_rows_to_books(replay_orders(events, each_event=False))

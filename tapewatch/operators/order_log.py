"""Validation and order lifecycle tracking for an order log, without order matching.

An *order event* has ``symbol``, ``seq``, ``action``, ``order_id``, ``side``, ``price`` and
``volume``. For books with order matching, see ``operators.order_replay``.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapewatch.functions.book import ASK, BID
from tapewatch.functions.numbers import PRICE_LIMIT, to_price
from tapewatch.operators.books import cancel_rate
from tapewatch.operators.ranges import with_preceding_max

# The smallest double that is still positive after rounding half up to eight decimal places.
_MIN_PRICE = 5e-9

_ORDER_KEY = ["symbol", "_id"]


def validation_error() -> Column:
    """Return an event's validation error (``bad_volume`` or ``malformed``), or null if it is well formed."""
    action = F.col("action")
    has_id = F.col("order_id").isNotNull()
    has_side = F.col("side").isin(BID, ASK)
    has_price = (F.col("price") >= _MIN_PRICE) & (F.col("price") < PRICE_LIMIT)
    has_required_fields = (
        F.when(action == "ADD", has_id & has_side & has_price)
        .when(action == "CANCEL", has_id)
        .when(action == "MARKET", has_side)
    )
    return F.when(
        action.isin("ADD", "MARKET") & (F.coalesce("volume", F.lit(0)) <= 0),
        "bad_volume",
    ).when(~F.coalesce(has_required_fields, F.lit(False)), "malformed")


def _audit_events(events: DataFrame) -> DataFrame:
    """Deduplicate events and add a rejection ``reason``, which is null for accepted events.

    ``_opens`` and ``_closes`` flag the events that open and close an order. An order id is live
    if its latest well-formed event is an ADD, whether accepted or rejected as a duplicate.
    """
    # Events without an id are independent of all others, so key them by seq to avoid null-key skew.
    validated_df = events.withColumns(
        {"reason": validation_error(), "_id": F.coalesce("order_id", "seq")}
    )
    is_add = F.col("action") == "ADD"
    is_cancel = F.col("action") == "CANCEL"
    valid_seq = F.when(F.col("reason").isNull(), F.col("seq"))
    action_seqs = {
        "_added": F.when(is_add, valid_seq),
        "_cancelled": F.when(is_cancel, valid_seq),
    }
    history_df = with_preceding_max(
        validated_df, _ORDER_KEY, ["seq"], action_seqs, distinct=True
    )
    was_live = F.col("order_id").isNotNull() & (
        F.col("_added") == F.greatest("_added", "_cancelled")
    )
    reason = F.when(is_add & was_live, "duplicate_id").otherwise(F.col("reason"))
    return history_df.withColumns(
        {
            "reason": reason,
            "_opens": is_add & reason.isNull(),
            "_closes": is_cancel & was_live,
        }
    )


def get_rejected_events(events: DataFrame) -> DataFrame:
    """Return the events a book would reject, with all their original columns and the ``reason``."""
    return (
        _audit_events(events)
        .filter(F.col("reason").isNotNull())
        .select(*events.columns, "reason")
    )


def get_uncancelled_orders(events: DataFrame) -> DataFrame:
    """Return the accepted ADDs that no later event cancels, with their prices rounded."""
    latest_first = Window.partitionBy(*_ORDER_KEY).orderBy(F.desc("seq"))
    state_changes = (
        _audit_events(events)
        .filter("_opens or _closes")
        .withColumn("_recency", F.row_number().over(latest_first))
    )
    open_orders = state_changes.filter("_recency = 1 and _opens").select(
        *events.columns
    )
    return open_orders.withColumn("price", to_price(F.col("price")))


def compute_cancel_rates(events: DataFrame) -> DataFrame:
    """Count the accepted and cancelled orders per symbol, and compute the cancel rate."""
    return (
        _audit_events(events)
        .groupBy("symbol")
        .agg(
            F.count_if("_opens").alias("orders_added"),
            F.count_if("_closes").alias("orders_removed"),
        )
        .withColumn("cancel_rate", cancel_rate())
    )

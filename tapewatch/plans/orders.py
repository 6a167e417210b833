"""Queries over the order-by-order log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapewatch.operators import order_log, order_replay
from tapewatch.operators.books import (
    explode_resting_orders,
    with_risk_score,
    with_summary,
    with_suspect_order_id,
)
from tapewatch.operators.execution import run_concurrently
from tapewatch.operators.stress import (
    ScenarioGrid,
    is_red_flag,
    compute_avg_and_max_risk,
    stress_scores,
)
from tapewatch.sources.storage import (
    checkpoint,
    replace_json,
    overwrite_table,
    new_scratch_path,
)
from tapewatch.sources.tables import ORDER_EVENTS, SCENARIOS


def rejected_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return rejected order events with their reasons, and write the full rows to the ``quarantine`` table."""
    rejected = order_log.get_rejected_events(ORDER_EVENTS.load(spark, data_dir))
    quarantined = overwrite_table(
        rejected, f"{output_dir or new_scratch_path(spark, 'orders')}/quarantine"
    )
    return quarantined.select("symbol", "seq", "action", "order_id", "reason")


def live_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders that were placed and never cancelled, ignoring fills."""
    orders = order_log.get_uncancelled_orders(ORDER_EVENTS.load(spark, data_dir))
    return orders.select(
        "symbol",
        "order_id",
        "side",
        "price",
        "volume",
        F.col("seq").alias("added_seq"),
        "ts",
    )


def order_cancel_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the order cancel rate per symbol, ignoring fills."""
    return order_log.compute_cancel_rates(ORDER_EVENTS.load(spark, data_dir))


def replay_order_log(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each symbol's resting orders after matching, and write rejected events to the ``skipped`` table."""
    events = ORDER_EVENTS.load(spark, data_dir)
    is_rejected = F.col("outcome") == "rejected"
    replayed = order_replay.replay_orders(events, keep=events.columns)
    rejected_or_closing = checkpoint(
        replayed.filter(is_rejected | F.col("bids").isNotNull())
    )
    output_dir = output_dir or new_scratch_path(spark, "orders")
    overwrite_table(
        rejected_or_closing.filter(is_rejected).select(*events.columns, "reason"),
        f"{output_dir}/skipped",
    )
    orders = explode_resting_orders(
        order_replay.closing_rows_to_books(rejected_or_closing), ["symbol"]
    )
    return orders.select(
        "symbol",
        "order_id",
        "side",
        "price",
        "volume",
        "added_seq",
        F.col("queue_rank").cast("long"),
    )


def order_log_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an audit trail of each event's outcome and the resulting quotes and counters."""
    return order_replay.replay_orders(ORDER_EVENTS.load(spark, data_dir)).select(
        "symbol",
        "seq",
        "outcome",
        "filled",
        "best_bid",
        "best_ask",
        "orders_added",
        "orders_removed",
    )


def order_book_snapshots(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return one nested closing snapshot per symbol, and write them as JSON to ``snapshots``."""
    books = order_replay.get_closing_order_books(ORDER_EVENTS.load(spark, data_dir))
    sides = (
        F.transform(side, lambda order: order.dropFields("added_seq")).alias(side)
        for side in ("bids", "asks")
    )
    summarized = with_suspect_order_id(with_risk_score(with_summary(books)))
    snapshots = checkpoint(
        summarized.withColumn("num_orders", F.col("num_orders").cast("long")).select(
            "symbol",
            *sides,
            "num_orders",
            "best_bid",
            "best_ask",
            "cancel_rate",
            "heuristic_score",
            "suspect_order_id",
        )
    )
    replace_json(
        snapshots, f"{output_dir or new_scratch_path(spark, 'orders')}/snapshots"
    )
    return snapshots


def order_log_red_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stress-test each symbol's closing book around its suspect order and flag high-risk books."""
    books, grid = run_concurrently(
        spark,
        lambda: checkpoint(
            with_suspect_order_id(
                order_replay.get_closing_order_books(ORDER_EVENTS.load(spark, data_dir))
            )
        ),
        lambda: ScenarioGrid.of(SCENARIOS.load(spark, data_dir)),
    )
    risks = compute_avg_and_max_risk(stress_scores(books, ["symbol"], grid), ["symbol"])
    return books.join(risks, "symbol", "left").select(
        "symbol",
        "suspect_order_id",
        "avg_risk",
        "max_risk",
        is_red_flag().alias("red_flag"),
    )

"""Jobs that store, fetch and reanalyse order book snapshots."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapewatch.functions.book import ASK, BID
from tapewatch.jobs.detection import read_scenarios
from tapewatch.operators.books import captures_to_books
from tapewatch.operators.stress import (
    ScenarioGrid,
    compute_adversarial_risk,
    stress_scores,
)
from tapewatch.sources.snapshots import SnapshotStore, with_order_ids
from tapewatch.sources.storage import checkpoint, overwrite_table
from tapewatch.sources.tables import BOOK_STATES


def _with_order_list(snapshots: DataFrame) -> DataFrame:
    def tag_with_side(column: str, side: str) -> Column:
        side_col = F.lit(side).alias("side")
        return F.transform(
            column,
            lambda order: F.struct(
                order["order_id"], side_col, order["price"], order["volume"]
            ),
        )

    orders = F.concat(tag_with_side("bids", BID), tag_with_side("asks", ASK)).alias(
        "orders"
    )
    summary_cols = (
        "suspect_order_id",
        "orders_added",
        "orders_removed",
        "market_order_volume",
    )
    return snapshots.select(
        "symbol", "source", "snapshot_at", "book_id", orders, *summary_cols
    )


def store_captures(spark: SparkSession, books_path: str, snapshots_dir: str) -> None:
    """Add captured books to a snapshot store without running detection."""
    SnapshotStore(spark, snapshots_dir).add_captures(
        captures_to_books(BOOK_STATES.read(spark, books_path, spread=True))
    )


def fetch_snapshot(spark: SparkSession, snapshots_dir: str, symbol: str) -> dict | None:
    """Return a symbol's latest snapshot, or None. Its ``orders`` lists bids then asks, each in priority order."""
    rows = (
        _with_order_list(SnapshotStore(spark, snapshots_dir).latest(symbol))
        .toArrow()
        .to_pylist()
    )
    return rows[0] if rows else None


def reanalyse_snapshots(
    spark: SparkSession,
    snapshots_dir: str,
    output_dir: str,
    scenarios_path: str | None = None,
) -> DataFrame:
    """Rerun the stress test on each symbol's latest snapshot, then write and return the ``reanalysed`` table.

    ``risk_score`` is the risk of the unmodified book. ``avg_risk`` and ``max_risk`` are unrounded aggregates over
    the scenarios, and are null if no scenario can run.
    """
    latest_df = checkpoint(SnapshotStore(spark, snapshots_dir).latest())
    books = with_order_ids(latest_df)
    grid = ScenarioGrid.of(read_scenarios(spark, scenarios_path))
    baseline_risk = compute_adversarial_risk(
        books, ["symbol"], F.col("market_order_volume")
    )
    risk_aggs = F.avg("risk_score").alias("avg_risk"), F.max("risk_score").alias(
        "max_risk"
    )
    scenario_risk = (
        stress_scores(books, ["symbol"], grid).groupBy("symbol").agg(*risk_aggs)
    )
    scored_df = (
        _with_order_list(latest_df)
        .join(baseline_risk, "symbol")
        .join(scenario_risk, "symbol", "left")
    )
    return overwrite_table(scored_df, f"{output_dir}/reanalysed")

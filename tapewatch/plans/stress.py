"""Queries that stress-test captured books."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapewatch.operators import stress
from tapewatch.operators.books import CAPTURE_ORDER, captures_to_books, newest
from tapewatch.plans.books import load_books
from tapewatch.sources.storage import overwrite_table, new_scratch_path
from tapewatch.sources.tables import BOOK_STATES, SCENARIOS

_BOOK_KEY = ["book_id"]


def _load_books_and_grid(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, stress.ScenarioGrid]:
    """Load the captured books, repartitioned by stress-test workload, and the scenario grid."""
    captures = BOOK_STATES.load(spark, data_dir)
    grid = stress.ScenarioGrid.of(SCENARIOS.load(spark, data_dir))
    return (
        captures_to_books(
            stress.repartition_by_workload(captures, _BOOK_KEY, captures.count(), grid)
        ),
        grid,
    )


def book_adversarial_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the risk that a manipulator can force in each captured book, without noise."""
    return stress.compute_adversarial_risk(
        load_books(spark, data_dir), _BOOK_KEY, F.col("market_order_volume")
    )


def perturb_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the noise orders that each scenario places in each book, and the resulting quotes."""
    books, grid = _load_books_and_grid(spark, data_dir)
    return stress.perturbed_books(books, _BOOK_KEY, grid)


def stress_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the risk score of every book under every runnable scenario."""
    books, grid = _load_books_and_grid(spark, data_dir)
    return stress.stress_scores(books, _BOOK_KEY, grid)


def stress_seeded_scenarios(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the default scenarios as a table and score each symbol's latest book under them."""
    scenarios = overwrite_table(
        stress.draw_scenarios(spark),
        SCENARIOS.path(output_dir or new_scratch_path(spark, "grid")),
    )
    latest_books = captures_to_books(
        newest(BOOK_STATES.load(spark, data_dir), ["symbol"], CAPTURE_ORDER, 1)
    )
    scores = stress.stress_scores(
        latest_books, ["symbol", "book_id"], stress.ScenarioGrid.of(scenarios)
    )
    return scores.join(scenarios.drop("market_volume"), "scenario_id").select(
        "symbol",
        "scenario_id",
        "book_id",
        "market_volume",
        "noise",
        "noise_orders",
        "risk_score",
    )


def stress_risk_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, min, max, standard deviation and 95th percentile of each book's stress scores."""
    return stress.summarize_risk(stress_scores(spark, data_dir), _BOOK_KEY)


def stress_risk_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each book's total stress risk, scaled up to account for failed scenarios, and its maximum score."""
    books, grid = _load_books_and_grid(spark, data_dir)
    return stress.compute_risk_totals(books, _BOOK_KEY, grid)


def stress_top_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five highest-risk scenarios for each book."""
    return stress.get_top_scenarios(stress_scores(spark, data_dir), _BOOK_KEY)


def stress_red_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the books whose mean stress risk exceeds the threshold, without applying the spoofing filter first."""
    keys = ["book_id", "symbol", "captured_at"]
    books, grid = _load_books_and_grid(spark, data_dir)
    return stress.compute_avg_and_max_risk(
        stress.stress_scores(books, keys, grid), keys
    ).filter(stress.is_red_flag())


def symbol_risk_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's mean, maximum and approximate p50 and p95 risk across all books and scenarios."""
    books, grid = _load_books_and_grid(spark, data_dir)
    scores = stress.stress_scores(books, ["book_id", "symbol"], grid)
    percentiles = F.percentile_approx("risk_score", [0.5, 0.95])
    return scores.groupBy("symbol").agg(
        F.try_divide(F.count("*"), F.lit(grid.runnable)).cast("long").alias("books"),
        F.count("*").alias("scores"),
        F.avg("risk_score").alias("avg_risk"),
        F.max("risk_score").alias("max_risk"),
        percentiles[0].alias("p50_risk"),
        percentiles[1].alias("p95_risk"),
    )

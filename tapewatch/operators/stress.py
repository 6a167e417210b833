"""Stress tests that measure an order book's worst-case manipulation risk under what-if scenarios.

The risk is the minimax value of a game whose terminal state is scored with the heuristic. The game
starts with three optional moves: the manipulator cancels the suspect order, the market sells into
the bids, the manipulator cancels the suspect order. Then, until the book is quiescent, the market
may take the whole best bid level and the manipulator may respond by cancelling.

A *scenario* has a ``scenario_id``, the ``market_volume`` sold, and ``noise`` orders of
``(side, u, volume)`` that are added to the book first. A scenario without a market volume is not runnable.

Each book is prepared once and then cross joined with the scenarios. Only built-in Spark expressions are used;
see ``functions.noise`` and ``functions.game``.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache, reduce
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tapewatch.functions.book import ASK, BID, best_price
from tapewatch.functions.game import (
    NoiseOrders,
    build_game_projections,
    prepare_game_book,
)
from tapewatch.functions.noise import NoisePlacement, Quotes, place_noise_orders
from tapewatch.functions.numbers import draw, from_ticks, integer_between
from tapewatch.operators.books import with_suspect_order_id
from tapewatch.settings import SCENARIO_BLOCK_SIZE, SCORES_PER_TASK, estimate_task_count
from tapewatch.sources.storage import checkpoint

RED_FLAG_RISK = 30.0

# Bounds for the default grid: market sell volume in lots, noise orders per scenario, and lots per noise order.
MARKET_VOLUMES = (500, 2000)
NOISE_ORDERS = (1, 5)
NOISE_VOLUMES = (10, 500)


def draw_scenarios(
    spark: SparkSession, scenario_count: int = 200, seed: int = 42
) -> DataFrame:
    """Generate the default scenarios. Each is determined only by the seed and its id."""

    def draw_noise_order(order_number: Column) -> Column:
        return F.struct(
            F.when(draw(seed, "side", "id", order_number) < 0.5, BID)
            .otherwise(ASK)
            .alias("side"),
            draw(seed, "price", "id", order_number).alias("u"),
            integer_between(
                draw(seed, "volume", "id", order_number), *NOISE_VOLUMES
            ).alias("volume"),
        )

    order_numbers = F.sequence(
        F.lit(1), integer_between(draw(seed, "orders", "id"), *NOISE_ORDERS)
    )
    return spark.range(scenario_count).select(
        F.col("id").alias("scenario_id"),
        integer_between(draw(seed, "market", "id"), *MARKET_VOLUMES).alias(
            "market_volume"
        ),
        F.transform(order_numbers, draw_noise_order).alias("noise"),
    )


@dataclass(frozen=True)
class ScenarioGrid:
    """The runnable scenarios, packed into blocks of bounded size. Build it once and reuse it.

    A single-block grid is held as a literal, which is shipped to the executors with the tasks.
    ``reach`` is the maximum market volume, and ``longest`` the maximum number of noise orders in a scenario.
    """

    blocks: DataFrame | Column
    block_count: int
    runnable: int
    total: int
    reach: int
    longest: int

    @classmethod
    def of(cls, scenarios: DataFrame) -> "ScenarioGrid":
        max_exprs = F.max("market_volume"), F.max(F.array_size("noise"))
        total_count, runnable_count, max_volume, max_noise_orders = scenarios.agg(
            F.count("*"), F.count("market_volume"), *max_exprs
        ).first()
        block_count = max(
            1, ceil(runnable_count / SCENARIO_BLOCK_SIZE.of(scenarios.sparkSession))
        )
        runnable_df = scenarios.filter(F.col("market_volume").isNotNull())
        scenario_array = F.sort_array(
            F.collect_list(F.struct("scenario_id", "market_volume", "noise"))
        ).alias("scenarios")
        if block_count == 1:
            single_block_df = runnable_df.agg(scenario_array)
            blocks = F.from_json(
                F.lit(single_block_df.select(F.to_json("scenarios")).first()[0]),
                single_block_df.schema[0].dataType,
            )
        else:
            block_id = F.pmod(F.hash("scenario_id"), F.lit(block_count)).alias("block")
            blocks = checkpoint(runnable_df.groupBy(block_id).agg(scenario_array))
        return cls(
            blocks,
            block_count,
            runnable_count,
            total_count,
            max_volume or 0,
            max_noise_orders or 0,
        )


@cache
def _book_expr() -> Column:
    """Build the expression that prepares a book for the game.

    This and the other large expressions are cached because a streaming detector needs them on every trigger.
    """
    book_columns = map(
        F.col,
        (
            "bids",
            "asks",
            "suspect_order_id",
            "orders_added",
            "orders_removed",
            "_reach",
        ),
    )
    return prepare_game_book(*book_columns).alias("_book")


@cache
def _noise_placement_exprs(longest: int) -> NoisePlacement:
    return place_noise_orders(
        Quotes(*(F.col(f"_{name}") for name in Quotes._fields)), F.col("noise"), longest
    )


@cache
def _game_step_exprs() -> list[dict[str, Column]]:
    return build_game_projections(
        F.col("_book"),
        NoiseOrders(*(F.col(f"_{name}") for name in NoiseOrders._fields)),
        F.col("market_volume"),
    )


def _alias_fields(fields: NoiseOrders | Quotes) -> list[Column]:
    return [value.alias(f"_{name}") for name, value in fields._asdict().items()]


def _apply_steps(steps: Sequence[dict[str, Column]], pairs_df: DataFrame) -> DataFrame:
    return reduce(lambda df, step: df.withColumns(step), steps, pairs_df)


def repartition_by_workload(
    books: DataFrame, keys: Sequence[str], book_count: int, grid: ScenarioGrid
) -> DataFrame:
    """Repartition ``book_count`` books or captures for scoring under ``grid``, with equally many short tasks per core.

    Spark sizes tasks by bytes, but a few megabytes of books take minutes to score. With about one such task per core,
    a leftover task or one with a hot symbol becomes a straggler. A book's scores stay in its partition,
    so with a single-block grid they can be grouped or ranked by ``keys`` without a shuffle.
    """
    spark = books.sparkSession
    core_count = spark.sparkContext.defaultParallelism
    score_count = book_count * ceil(grid.runnable / grid.block_count)
    return books.repartition(
        core_count
        * max(1, ceil(score_count / (core_count * SCORES_PER_TASK.of(spark)))),
        *keys,
    )


def stress_scores(
    books: DataFrame, keys: Sequence[str], grid: ScenarioGrid
) -> DataFrame:
    """Compute the ``risk_score`` of every book under every runnable scenario."""
    placement = _noise_placement_exprs(grid.longest)
    pairs_df = _apply_steps(placement.steps, _cross_join_scenarios(books, keys, grid))
    scored_df = _apply_steps(
        _game_step_exprs(),
        pairs_df.select(
            *keys,
            "scenario_id",
            "market_volume",
            "_book",
            *_alias_fields(placement.noise),
        ),
    )
    return scored_df.select(
        *keys,
        "scenario_id",
        "risk_score",
        "market_volume",
        F.col("_count").alias("noise_orders"),
    )


def perturbed_books(
    books: DataFrame, keys: Sequence[str], grid: ScenarioGrid
) -> DataFrame:
    """Return the effect of each runnable scenario's noise orders on each book. Orders that would cross are skipped."""
    placement = _noise_placement_exprs(grid.longest)
    return _apply_steps(
        placement.steps, _cross_join_scenarios(books, [*keys, "orders_added"], grid)
    ).select(
        *keys,
        "scenario_id",
        placement.noise.count.alias("noise_orders"),
        F.transform(placement.ticks, from_ticks).alias("noise_prices"),
        from_ticks(placement.quotes.bid_ticks).alias("best_bid"),
        from_ticks(placement.quotes.ask_ticks).alias("best_ask"),
        (F.col("orders_added") + placement.noise.count).alias("orders_added"),
    )


def compute_adversarial_risk(
    books: DataFrame, keys: Sequence[str], market_volume: Column
) -> DataFrame:
    """Compute each book's ``risk_score`` without noise orders, for a market sell of its own ``market_volume``."""
    input_df = with_suspect_order_id(books).withColumn(
        "_reach", market_volume.cast("long")
    )
    no_noise = NoiseOrders(
        F.lit(0), *[F.slice(F.array(F.lit(0).cast("long")), 1, 0)] * 4
    )
    baseline_scenario = F.struct(
        F.col("_reach").alias("market_volume"), *_alias_fields(no_noise)
    )
    prepared_books = input_df.select(*keys, "_reach", _book_expr()).select(
        "*", F.inline(F.array(baseline_scenario))
    )
    return _apply_steps(_game_step_exprs(), prepared_books).select(*keys, "risk_score")


def _cross_join_scenarios(
    books: DataFrame, keys: Sequence[str], grid: ScenarioGrid
) -> DataFrame:
    """Prepare the books and cross join them with the runnable scenarios.

    A single-block grid needs no shuffle. Otherwise the books are hash partitioned across the tasks, and the
    scenario blocks are replicated to every task and processed one at a time. Each book is shuffled once per block
    rather than once per scenario, so the grid may be of any size.
    """
    quote_columns = _alias_fields(
        Quotes.of(best_price(F.col("bids")), best_price(F.col("asks")))
    )
    input_df = with_suspect_order_id(books).withColumn(
        "_reach", F.lit(grid.reach).cast("long")
    )
    prepared_books = input_df.select(*keys, *quote_columns, _book_expr())
    if grid.block_count == 1:
        pairs_df = prepared_books.select("*", F.inline(grid.blocks))
    else:
        task_count = estimate_task_count(books)
        assigned_books = prepared_books.withColumn(
            "task", F.pmod(F.hash(*keys), F.lit(task_count))
        )
        assigned_books = assigned_books.withColumn(
            "block", F.explode(F.sequence(F.lit(0), F.lit(grid.block_count - 1)))
        )
        replicated_blocks = grid.blocks.withColumn(
            "task", F.explode(F.sequence(F.lit(0), F.lit(task_count - 1)))
        )
        block_first = Window.partitionBy("task", "block").orderBy(
            F.col("scenarios").isNull()
        )
        block_scenarios = F.nth_value("scenarios", 1).over(
            block_first.rowsBetween(Window.unboundedPreceding, 0)
        )
        combined_df = assigned_books.unionByName(
            replicated_blocks, allowMissingColumns=True
        ).repartition(task_count, "task", "block")
        combined_df = combined_df.withColumn("_block", block_scenarios).filter(
            F.col("scenarios").isNull()
        )
        pairs_df = combined_df.select(*prepared_books.columns, F.inline("_block"))
    return pairs_df


def _round_to_two_decimals(value: Column) -> Column:
    return F.round(value, 2)


def compute_avg_and_max_risk(
    scores: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Compute each book's ``avg_risk`` and ``max_risk``, rounded to the reported two decimals, plus ``extra_aggs``."""
    return scores.groupBy(*keys).agg(
        _round_to_two_decimals(F.avg("risk_score")).alias("avg_risk"),
        _round_to_two_decimals(F.max("risk_score")).alias("max_risk"),
        *extra_aggs,
    )


def is_red_flag(threshold: float = RED_FLAG_RISK) -> Column:
    """Return true where the rounded ``avg_risk`` is strictly above the threshold; never null."""
    return F.coalesce(F.col("avg_risk") > threshold, F.lit(False))


def summarize_risk(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Summarize each book's scores: count, mean, max, min, sample standard deviation and approximate 95th percentile."""
    risk = F.col("risk_score")
    return scores.groupBy(*keys).agg(
        F.count("*").alias("total_scenarios"),
        _round_to_two_decimals(F.avg(risk)).alias("avg_risk"),
        _round_to_two_decimals(F.max(risk)).alias("max_risk"),
        _round_to_two_decimals(F.min(risk)).alias("min_risk"),
        _round_to_two_decimals(F.stddev_samp(risk)).alias("stddev_risk"),
        _round_to_two_decimals(F.percentile_approx(risk, 0.95)).alias("p95_risk"),
    )


def compute_risk_totals(
    books: DataFrame, keys: Sequence[str], grid: ScenarioGrid
) -> DataFrame:
    """Compute each book's total and maximum risk, imputing the mean score for scenarios that cannot run."""
    if grid.runnable:
        scores = stress_scores(books, keys, grid)
        totals = scores.groupBy(*keys).agg(
            (F.avg("risk_score") * grid.total).alias("total_risk"),
            F.max("risk_score").alias("max_risk"),
        )
    else:
        totals = books.select(
            *keys, F.lit(0.0).alias("total_risk"), F.lit(0.0).alias("max_risk")
        )
    return totals.select(
        *keys,
        F.lit(grid.total).cast("long").alias("scenario_count"),
        F.lit(grid.runnable).cast("long").alias("succeeded"),
        "total_risk",
        "max_risk",
    )


def get_top_scenarios(
    scores: DataFrame, keys: Sequence[str], top_n: int = 5
) -> DataFrame:
    """Return each book's ``top_n`` scenarios by rounded risk score, breaking ties by the lower scenario id."""
    # Round to nine decimals first so that floating-point error does not decide how a halfway score rounds.
    rounded_scores = scores.withColumn(
        "risk_score", _round_to_two_decimals(F.round("risk_score", 9))
    )
    riskiest_first = Window.partitionBy(*keys).orderBy(
        F.desc("risk_score"), "scenario_id"
    )
    return (
        rounded_scores.withColumn("risk_rank", F.row_number().over(riskiest_first))
        .filter(F.col("risk_rank") <= top_n)
        .select(
            *keys,
            "risk_rank",
            "scenario_id",
            "risk_score",
            "market_volume",
            "noise_orders",
        )
    )

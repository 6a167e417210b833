"""Run the detection cascade on captured books and write the report, alerts, detections and snapshots."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapewatch.operators import cascade, wash
from tapewatch.operators.books import (
    FEATURES,
    captures_to_books,
    with_features,
    with_risk_score,
    with_summary,
    with_suspect_order_id,
)
from tapewatch.operators.execution import run_concurrently, prepare_lookup_table
from tapewatch.operators.forest import Scorer, SpoofingFilter
from tapewatch.operators.stress import (
    ScenarioGrid,
    draw_scenarios,
    is_red_flag,
    compute_avg_and_max_risk,
    summarize_risk,
    get_top_scenarios,
)
from tapewatch.sources.history import DetectionLog, publish_alerts
from tapewatch.sources.report import StageRecord, new_run_id, timed, write_report
from tapewatch.sources.snapshots import SnapshotStore
from tapewatch.sources.storage import checkpoint, observed_checkpoint
from tapewatch.sources.tables import BOOK_STATES, SCENARIOS, TRADES

_BOOK = ["book_id"]
_BY_SYMBOL = ["symbol"]


@dataclass(frozen=True)
class DetectionRun:
    """Stage outputs of one cascade run. The trade graph stage runs concurrently, so its timing overlaps the others."""

    books: DataFrame
    stress_scores: DataFrame
    member_shares: DataFrame
    verdicts: DataFrame
    book_stages: Sequence[StageRecord]
    graph_seconds: float

    def stages(self) -> list[StageRecord]:
        """Return the filter and stress test metrics observed during the run, and compute those for wash trading."""
        flagged = self.verdicts.filter(F.col("severity").isNotNull()).groupBy("symbol")
        flagged = flagged.agg(
            F.count_if(F.col("severity") == cascade.CRITICAL).alias("critical")
        )
        per_symbol = self.member_shares.groupBy("symbol").agg(
            F.count_distinct("community_id").alias("communities")
        )
        critical, communities = (
            flagged.join(per_symbol, "symbol")
            .agg(F.sum("critical"), F.sum("communities"))
            .first()
        )
        counts = self.book_stages[-1].books_out, critical or 0, communities or 0
        return [
            *self.book_stages,
            StageRecord("wash_trading", *counts, self.graph_seconds),
        ]

    def alerts(self) -> DataFrame:
        return cascade.alerts(
            self.verdicts,
            ["book_id", "symbol", F.col("captured_at").alias("alerted_at")],
        )

    def detections(self) -> DataFrame:
        return cascade.detections(
            self.verdicts,
            ["book_id", "symbol", F.col("captured_at").alias("detected_at")],
        )

    def artifacts(self) -> dict[str, DataFrame]:
        """Return the run's report tables, keyed by file name."""
        critical_verdicts = self.verdicts.filter(F.col("severity") == cascade.CRITICAL)
        suspect_groups = prepare_lookup_table(
            critical_verdicts.select("symbol", "community_id").distinct()
        )
        communities = wash.summarize_communities(self.member_shares, _BY_SYMBOL).drop(
            "ringleader", "shapley_value"
        )
        communities = wash.rank_communities(
            communities.join(suspect_groups, "symbol", "left_semi"), _BY_SYMBOL
        )
        shares = self.member_shares.join(
            suspect_groups, ["symbol", "community_id"], "left_semi"
        )
        shares = shares.select("symbol", "community_id", "account", "shapley_value")
        snapshots = with_summary(
            with_suspect_order_id(self.books.drop(*FEATURES, "prob_spoofing"))
        )
        top_scenarios = checkpoint(get_top_scenarios(self.stress_scores, _BOOK))
        return {
            "01_initial_lob_snapshot.json": snapshots,
            "02_ml_filter_result.json": self.books.select(
                "book_id", *FEATURES, "prob_spoofing"
            ),
            "03_scenario_results.csv": self.stress_scores,
            "04_risk_summary.json": summarize_risk(self.stress_scores, _BOOK),
            "05_top5_scenarios.json": top_scenarios,
            "05_top5_scenarios.csv": top_scenarios,
            "06_wash_trading_community.json": communities,
            "07_shapley_values.json": shares,
            "07_shapley_values.csv": shares,
            "10_final_result.json": self.verdicts.select(
                "book_id", "symbol", *cascade.VERDICT_COLUMNS
            ),
        }


def run_cascade(
    captures: DataFrame,
    trades: DataFrame,
    scenarios: DataFrame,
    scorer: Scorer,
    thresholds: cascade.Thresholds = cascade.Thresholds(),
    store_stages: bool = False,
) -> DetectionRun:
    """Run the cascade on captured books. Set ``store_stages`` to checkpoint stage outputs when reading several."""
    maybe_checkpoint: Callable[[DataFrame], DataFrame] = (
        checkpoint if store_stages else lambda df: df
    )
    timings: dict[str, float] = {}

    @timed(timings, "trade_graph")
    def find_groups() -> tuple[DataFrame, DataFrame]:
        shares = wash.member_shares(
            wash.build_trade_graph(trades, _BY_SYMBOL), _BY_SYMBOL
        )
        return shares, prepare_lookup_table(
            wash.find_suspect_groups(
                wash.summarize_communities(shares, _BY_SYMBOL), _BY_SYMBOL
            )
        )

    def score_books() -> tuple[DataFrame, DataFrame, DataFrame, list[StageRecord]]:
        with timed(timings, "filter"):
            books, filter_counts = observed_checkpoint(
                scorer(with_features(with_risk_score(captures_to_books(captures)))),
                passed=F.count_if(thresholds.is_suspicious()),
                results=F.count("prob_spoofing"),
            )
        with timed(timings, "stress"):
            scores = maybe_checkpoint(
                cascade.stress_test_suspicious_books(
                    books, _BOOK, ScenarioGrid.of(scenarios), thresholds
                )
            )
            risks, risk_counts = observed_checkpoint(
                compute_avg_and_max_risk(scores, _BOOK, F.count("*").alias("scores")),
                passed=F.count_if(is_red_flag(thresholds.risk)),
                results=F.sum("scores"),
            )
        stages = [
            StageRecord(
                "filter",
                filter_counts.rows,
                filter_counts.passed,
                filter_counts.results,
                timings["filter"],
            ),
            StageRecord(
                "stress",
                filter_counts.passed,
                risk_counts.passed,
                risk_counts.results or 0,
                timings["stress"],
            ),
        ]
        return books, scores, risks.drop("scores"), stages

    (shares, groups), (books, scores, risks, stages) = run_concurrently(
        captures.sparkSession, find_groups, score_books
    )
    verdicts = cascade.verdicts(
        books.drop("bids", "asks"), _BOOK, risks, groups, thresholds
    )
    return DetectionRun(
        books,
        scores,
        shares,
        maybe_checkpoint(verdicts),
        stages,
        timings["trade_graph"],
    )


def read_scenarios(spark: SparkSession, path: str | None) -> DataFrame:
    """Read the scenario table at ``path``, or generate the default scenarios if no path is given."""
    return SCENARIOS.read(spark, path) if path else draw_scenarios(spark)


def detect_books(
    spark: SparkSession,
    books_path: str,
    trades_path: str,
    model_dir: str,
    output_dir: str,
    run_id: str | None = None,
    scenarios_path: str | None = None,
    thresholds: cascade.Thresholds = cascade.Thresholds(),
    snapshots_dir: str | None = None,
) -> DataFrame:
    """Run the cascade on captured books with a saved filter and return the verdicts.

    The report is written to ``<output_dir>/runs/<run_id>``. The ``alerts`` and ``detections`` tables
    under ``output_dir`` are shared by all runs. Books are added to the ``SnapshotStore`` in
    ``snapshots_dir`` (default ``<output_dir>/snapshots``), which may be shared with a live detector.
    """
    run = run_cascade(
        BOOK_STATES.read(spark, books_path, spread=True),
        TRADES.read(spark, trades_path),
        read_scenarios(spark, scenarios_path),
        SpoofingFilter.load(spark, model_dir).score,
        thresholds,
        store_stages=True,
    )
    run_concurrently(
        spark,
        lambda: write_report(
            spark,
            run.artifacts(),
            f"{output_dir}/runs",
            run_id or new_run_id(),
            run.stages(),
        ),
        lambda: publish_alerts(run.alerts(), f"{output_dir}/alerts"),
        lambda: DetectionLog(spark, output_dir).upsert(run.detections()),
        lambda: SnapshotStore(
            spark, snapshots_dir or f"{output_dir}/snapshots"
        ).add_captures(run.books),
    )
    return run.verdicts

"""Queries that run the surveillance cascade over captured books.

All except ``detect_captured_books`` use the imbalance baseline as their filter, so they need no trained model.
"""

from pyspark.sql import DataFrame, SparkSession

from tapewatch.jobs.detection import DetectionRun, detect_books, run_cascade
from tapewatch.operators.books import FEATURES
from tapewatch.operators.cascade import VERDICT_COLUMNS
from tapewatch.operators.forest import score_by_imbalance
from tapewatch.plans.training import save_default_filter
from tapewatch.sources.history import DetectionLog, publish_alerts
from tapewatch.sources.report import new_run_id, read_stages, write_report
from tapewatch.sources.storage import new_scratch_path
from tapewatch.sources.tables import BOOK_STATES, SCENARIOS, TRADES


def _run_baseline_cascade(
    spark: SparkSession, data_dir: str, store_stages: bool = False
) -> DetectionRun:
    return run_cascade(
        BOOK_STATES.load(spark, data_dir, spread=True),
        TRADES.load(spark, data_dir),
        SCENARIOS.load(spark, data_dir),
        score_by_imbalance,
        store_stages=store_stages,
    )


def _build_detection_log(spark: SparkSession, data_dir: str) -> DetectionLog:
    log = DetectionLog(spark, new_scratch_path(spark, "log"))
    log.upsert(_run_baseline_cascade(spark, data_dir).detections())
    return log


def cascade_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final status and severity of each book."""
    return _run_baseline_cascade(spark, data_dir).verdicts.select(
        "book_id", "symbol", *VERDICT_COLUMNS
    )


def cascade_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the spoofing and ringleader alerts for downstream consumers, and return them."""
    published = publish_alerts(
        _run_baseline_cascade(spark, data_dir).alerts(),
        new_scratch_path(spark, "alerts"),
    )
    detail_columns = (
        "avg_risk",
        "max_risk",
        "prob_spoofing",
        "community_id",
        "ringleader",
    )
    return published.select(
        "book_id", "alert_type", "severity", "symbol", "alerted_at", *detail_columns
    )


def cascade_detection_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the detection log, with one record per book and stage reached."""
    return _build_detection_log(spark, data_dir).read()


def detection_history(
    spark: SparkSession, data_dir: str, hours: int = 168, limit: int = 100
) -> DataFrame:
    """Trim the log to its latest 1,000 records and return the earliest ``limit`` within its last ``hours``."""
    log = _build_detection_log(spark, data_dir)
    log.trim()
    return log.history(log.hours_before_newest(hours), limit).drop(
        "prob_spoofing", "max_risk", "community_id"
    )


def write_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save every stage of a run under a new run id, and list the artifacts with their record counts."""
    run = _run_baseline_cascade(spark, data_dir, store_stages=True)
    return write_report(
        spark,
        run.artifacts(),
        new_scratch_path(spark, "runs"),
        new_run_id(),
        run.stages(),
    )


def cascade_stage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stage's input and output book counts from the run report, without the timings."""
    run = _run_baseline_cascade(spark, data_dir, store_stages=True)
    report_dir = new_scratch_path(spark, "runs")
    run_id = new_run_id()
    write_report(spark, run.artifacts(), report_dir, run_id, run.stages())
    return read_stages(spark, report_dir, run_id).drop("seconds")


def detect_captured_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the filter, run the full detection job with it, and return each book's features, score and verdict."""
    verdicts = detect_books(
        spark,
        BOOK_STATES.path(data_dir),
        TRADES.path(data_dir),
        save_default_filter(spark, data_dir),
        new_scratch_path(spark, "detection"),
        scenarios_path=SCENARIOS.path(data_dir),
    )
    return verdicts.select(
        "book_id", "symbol", *FEATURES, "heuristic_score", *VERDICT_COLUMNS
    )

"""Tests for cascade verdicts on book snapshots and the resulting alerts, detections and reports."""

import json
from datetime import timedelta
from functools import cache

import pytest

from tapewatch.jobs.detection import detect_books
from tapewatch.operators import cascade as operators
from tapewatch.operators.books import to_stored_snapshots
from tapewatch.plans import books_sql, cascade, wash_sql
from tapewatch.sources.history import DetectionLog
from tapewatch.sources.snapshots import SnapshotStore
from tapewatch.sources.tables import BOOK_STATES, SCENARIOS, TRADES
from tests.support import brute_force
from tests.support.expected import leaders_by_symbol, stressed_books
from tests.support.folders import (
    assert_rows_equal,
    index_by_key,
    read_json_records,
    select_columns,
    collect_rows,
)

RISK_COLUMNS = ("prob_spoofing", "avg_risk", "max_risk")


def expected_verdict(data, snapshot, probability):
    stress_results = (
        stressed_books(data)[snapshot["book_id"]] if probability >= 0.6 else None
    )
    verdict = brute_force.compute_verdict(
        stress_results, leaders_by_symbol(data).get(snapshot["symbol"])
    )
    return {
        "book_id": snapshot["book_id"],
        "symbol": snapshot["symbol"],
        "prob_spoofing": probability,
        **verdict,
    }


@cache
def baseline_verdicts(data):
    """Return each book's capture time and expected verdict under the imbalance baseline."""
    return [
        (
            snapshot["captured_at"],
            expected_verdict(
                data,
                snapshot,
                brute_force.Book.captured(snapshot).features()["imbalance"],
            ),
        )
        for snapshot in data.table("book_states")
    ]


def record(verdict, populated_columns, **extra_fields):
    findings = {
        name: verdict[name] if name in populated_columns else None
        for name in (*RISK_COLUMNS, "community_id", "ringleader")
    }
    return {
        "book_id": verdict["book_id"],
        "symbol": verdict["symbol"],
        **findings,
        **extra_fields,
    }


def expected_detections(data):
    for captured_at, verdict in baseline_verdicts(data):
        if verdict["status"] == "NORMAL":
            yield record(
                verdict,
                ["prob_spoofing"],
                detection_type="NORMAL",
                detected_at=captured_at,
            )
        else:
            yield record(
                verdict,
                RISK_COLUMNS,
                detection_type="SPOOFING_ANALYSIS",
                detected_at=captured_at,
            )
        if verdict["severity"] == "CRITICAL":
            yield record(
                verdict,
                ["community_id"],
                detection_type="WASH_TRADING",
                detected_at=captured_at,
            )
            yield record(
                verdict,
                ["ringleader", "avg_risk"],
                detection_type="RINGLEADER",
                detected_at=captured_at,
            )


def test_verdicts(data):
    assert_rows_equal(
        data.run(cascade.cascade_verdicts),
        [verdict for _, verdict in baseline_verdicts(data)],
        "book_id",
    )


def test_synthetic_books_cover_every_status(made_up):
    assert len({verdict["status"] for _, verdict in baseline_verdicts(made_up)}) == 4


def test_threshold_boundary_values(spark):
    scored_df = spark.createDataFrame(
        [(1, 0.6), (2, 0.6), (3, 0.59999)], "book_id int, prob_spoofing double"
    )
    risks_df = spark.createDataFrame(
        [(1, 30.0, 40.0), (2, 30.01, 40.0)],
        "book_id int, avg_risk double, max_risk double",
    )
    verdicts_df = operators.verdicts(scored_df, ["book_id"], risks_df, None).orderBy(
        "book_id"
    )
    assert [row.status for row in verdicts_df.collect()] == [
        "NO_RED_FLAG",
        "SPOOFING",
        "NORMAL",
    ]
    assert scored_df.filter(operators.STREAM_THRESHOLDS.is_suspicious()).isEmpty()


def test_alerts(data):
    expected = []
    for captured_at, verdict in baseline_verdicts(data):
        if verdict["severity"]:
            expected.append(
                record(
                    verdict,
                    RISK_COLUMNS,
                    alert_type="SPOOFING",
                    severity="RED_FLAG",
                    alerted_at=captured_at,
                )
            )
        if verdict["severity"] == "CRITICAL":
            populated_columns = ("avg_risk", "community_id", "ringleader")
            expected.append(
                record(
                    verdict,
                    populated_columns,
                    alert_type="RINGLEADER",
                    severity="CRITICAL",
                    alerted_at=captured_at,
                )
            )
    assert_rows_equal(
        data.run(cascade.cascade_alerts), expected, "book_id", "alert_type"
    )


def test_detection_log(data):
    assert_rows_equal(
        data.run(cascade.cascade_detection_log),
        expected_detections(data),
        "book_id",
        "detection_type",
    )


def test_detection_history(data):
    detections = sorted(
        expected_detections(data),
        key=lambda row: (row["detected_at"], row["book_id"], row["detection_type"]),
    )
    recent = [
        row
        for row in detections[-1000:]
        if row["detected_at"] >= detections[-1]["detected_at"] - timedelta(days=7)
    ]
    history_rows = select_columns(
        recent[:100],
        "book_id",
        "detection_type",
        "symbol",
        "detected_at",
        "avg_risk",
        "ringleader",
    )
    expected = [
        {"position": position, **row} for position, row in enumerate(history_rows, 1)
    ]
    assert_rows_equal(data.run(cascade.detection_history), expected, "position")


def test_report_lists_each_artifact_with_record_count(data):
    verdicts = [verdict for _, verdict in baseline_verdicts(data)]
    stress_results = [
        stressed_books(data)[verdict["book_id"]]
        for verdict in verdicts
        if verdict["status"] != "NORMAL"
    ]
    critical_symbols = {
        verdict["symbol"] for verdict in verdicts if verdict["severity"] == "CRITICAL"
    }
    member_count = sum(
        leaders_by_symbol(data)[symbol]["community_size"] for symbol in critical_symbols
    )
    artifacts = data.run(cascade.write_run_report)
    assert len({row["run_id"] for row in artifacts}) == 1
    assert all(row["artifact"].endswith(f".{row['file_format']}") for row in artifacts)
    assert {row["artifact"]: row["records"] for row in artifacts} == {
        "01_initial_lob_snapshot.json": len(verdicts),
        "02_ml_filter_result.json": len(verdicts),
        "03_scenario_results.csv": sum(map(len, stress_results)),
        "04_risk_summary.json": len(stress_results),
        "05_top5_scenarios.json": 5 * len(stress_results),
        "05_top5_scenarios.csv": 5 * len(stress_results),
        "06_wash_trading_community.json": sum(
            row["symbol"] in critical_symbols
            for row in data.sql(wash_sql.SYMBOL_COMMUNITIES)
        ),
        "07_shapley_values.json": member_count,
        "07_shapley_values.csv": member_count,
        "10_final_result.json": len(verdicts),
    }


def test_stage_report_counts_input_and_output_books(data):
    snapshots = data.table("book_states")
    verdicts = [
        expected_verdict(
            data, row, brute_force.Book.captured(row).features()["imbalance"]
        )
        for row in snapshots
    ]
    suspicious = [verdict for verdict in verdicts if verdict["status"] != "NORMAL"]
    flagged = [verdict for verdict in suspicious if verdict["severity"]]
    valid_scenario_count = sum(
        scenario["market_volume"] is not None for scenario in data.table("scenarios")
    )
    flagged_symbols = {verdict["symbol"] for verdict in flagged}
    community_count = sum(
        row["symbol"] in flagged_symbols
        for row in data.sql(wash_sql.SYMBOL_COMMUNITIES)
    )
    assert sorted(
        tuple(row.values()) for row in data.run(cascade.cascade_stage_report)
    ) == [
        ("filter", 1, len(verdicts), len(suspicious), len(verdicts)),
        (
            "stress",
            2,
            len(suspicious),
            len(flagged),
            len(suspicious) * valid_scenario_count,
        ),
        (
            "wash_trading",
            3,
            len(flagged),
            sum(verdict["severity"] == "CRITICAL" for verdict in flagged),
            community_count,
        ),
    ]


def test_verdicts_are_consistent_with_model_probability(data):
    result = data.run(cascade.detect_captured_books)
    probabilities = {row["book_id"]: row["prob_spoofing"] for row in result}
    expected = []
    for snapshot in data.table("book_states"):
        book = brute_force.Book.captured(snapshot)
        verdict = expected_verdict(data, snapshot, probabilities[snapshot["book_id"]])
        expected.append({**verdict, **book.features(), "heuristic_score": book.score()})
    assert all(0 <= probability <= 1 for probability in probabilities.values())
    assert_rows_equal(result, expected, "book_id")


def test_rerun_adds_report_without_duplicating_alerts_or_detections(
    spark, made_up, model_dir, tmp_path
):
    def run_detection(run_id):
        paths = (
            BOOK_STATES.path(made_up.path),
            TRADES.path(made_up.path),
            model_dir,
            str(tmp_path),
        )
        verdicts = collect_rows(
            detect_books(spark, *paths, run_id, SCENARIOS.path(made_up.path))
        )
        alerts = index_by_key(
            collect_rows(spark.read.parquet(f"{tmp_path}/alerts")),
            "book_id",
            "alert_type",
        )
        return (
            verdicts,
            alerts,
            index_by_key(
                collect_rows(DetectionLog(spark, str(tmp_path)).read()),
                "book_id",
                "detection_type",
            ),
        )

    verdicts, alerts, detections = run_detection("first")
    first_mtimes = {
        path: path.stat().st_mtime_ns for path in (tmp_path / "runs/first").rglob("*")
    }
    assert run_detection("second")[1:] == (alerts, detections) and alerts
    assert {
        path: path.stat().st_mtime_ns for path in (tmp_path / "runs/first").rglob("*")
    } == first_mtimes

    manifest = json.loads((tmp_path / "runs/second/manifest.json").read_text())
    assert (manifest["run_id"], len(manifest["files"]), manifest["files"][-1]) == (
        "second",
        11,
        "stages.json",
    )
    stages = json.loads((tmp_path / "runs/second/stages.json").read_text())["stages"]
    assert [stage["stage"] for stage in stages] == ["filter", "stress", "wash_trading"]
    assert min(stage["seconds"] for stage in stages) > 0
    report_rows = read_json_records(tmp_path / "runs/second/10_final_result.json")
    assert_rows_equal(
        select_columns(report_rows, "book_id", "status"),
        select_columns(verdicts, "book_id", "status"),
        "book_id",
    )
    expected_snapshots = made_up.sql(books_sql.LATEST_SNAPSHOTS)
    stored_df = (
        SnapshotStore(spark, f"{tmp_path}/snapshots")
        .latest()
        .withColumnRenamed("snapshot_at", "captured_at")
    )
    actual_snapshots = collect_rows(to_stored_snapshots(stored_df))
    assert_rows_equal(
        select_columns(actual_snapshots, *expected_snapshots[0]),
        expected_snapshots,
        "symbol",
    )


def test_detection_raises_without_saved_model(spark, made_up, tmp_path):
    with pytest.raises(FileNotFoundError, match="no saved spoofing filter"):
        detect_books(
            spark,
            BOOK_STATES.path(made_up.path),
            TRADES.path(made_up.path),
            str(tmp_path),
            str(tmp_path),
        )

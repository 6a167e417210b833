"""Check backtests and the training report against a pure-Python reference implementation."""

import json
from collections import Counter

import pytest

from tapewatch import cli
from tapewatch.jobs import backtests
from tapewatch.jobs.training import fit_and_save, read_training_report
from tapewatch.operators.books import FEATURES
from tapewatch.operators.forest import ForestSettings, SpoofingFilter, TrainingSet
from tapewatch.plans import training, training_sql
from tapewatch.sources.feature_csv import get_valid_rows
from tapewatch.sources.storage import observed_checkpoint
from tapewatch.sources.tables import FEATURE_ROWS, REPLAY_FILES
from tests.support import brute_force, expected
from tests.support.brute_force import safe_divide
from tests.support.folders import (
    DataFolder,
    assert_rows_equal,
    group_by,
    read_json_records,
    select_columns,
    collect_rows,
)
from tests.support.made_up import write_tables


def classification_metrics(tp, fp, fn):
    precision = safe_divide(tp, tp + fp)
    recall = safe_divide(tp, tp + fn)
    return {
        "precision": precision,
        "recall": recall,
        "f1": safe_divide(2 * precision * recall, precision + recall),
    }


def test_threshold_grid_search_matches_reference(any_size):
    spoofing_events = (
        event for event in any_size.table("depth_events") if event["label"] == 1
    )
    spoofing_windows = {
        (event["symbol"], brute_force.window_start(event["logged_at"]))
        for event in spoofing_events
    }
    books = []
    for key, book in expected.window_books(expected.depth_logs(any_size)):
        score = book.features()["imbalance"]
        stress_results = (
            brute_force.run_stress_scenarios(
                book, book.suspect(), any_size.table("scenarios")
            )
            if score > 0.3
            else []
        )
        risk = round(
            safe_divide(
                sum(row["risk_score"] for row in stress_results), len(stress_results)
            ),
            2,
        )
        books.append((tuple(key.values()) in spoofing_windows, score, risk))
    expected_rows = []
    for gate_percent in range(30, 100, 10):
        for risk_threshold in range(0, 60, 10):
            confusion = Counter(
                (label, score > gate_percent / 100 and risk > risk_threshold)
                for label, score, risk in books
            )
            tp = confusion[True, True]
            fp = confusion[False, True]
            fn = confusion[True, False]
            tn = confusion[False, False]
            counts = {"tp": tp, "fp": fp, "fn": fn, "tn": tn}
            expected_rows.append(
                {
                    "gate_percent": gate_percent,
                    "risk_threshold": risk_threshold,
                    **counts,
                    **classification_metrics(tp, fp, fn),
                }
            )
    assert_rows_equal(
        any_size.run(training.tune_detector_thresholds),
        expected_rows,
        "gate_percent",
        "risk_threshold",
    )


def test_cli_parses_threshold_lists():
    argv = (
        "tune-thresholds --archive-path a --output-dir b --gate-percents 55 65".split()
    )
    options = cli.build_parser().parse_args(argv)
    assert (options.gate_percents, options.risk_thresholds) == (
        [55, 65],
        backtests.RISK_THRESHOLDS,
    )


def make_synthetic_replay():
    """Build a replay with normal events, three episodes (detected in time, late and missed) and malformed labels."""

    def make_event(bid_qty, episode_id=None, phase=None, ask_qty="1"):
        labels = (
            {"label": 1, "spoofing_episode_id": episode_id, "spoofing_phase": phase}
            if phase
            else {}
        )
        return {"b": [["100", bid_qty]], "a": [["100.5", ask_qty]], **labels}

    return [
        *(make_event("1"), make_event("900")),
        *(
            make_event("1", 2**40, "spoof_wall"),
            make_event("900", 2**40, "spoof_wall"),
            make_event("0", 2**40, "cancel"),
        ),
        *(
            make_event("1", 2, "cancel"),
            make_event("1"),
            make_event("900", 2, "Cancel"),
        ),
        *(
            make_event("1", 3, "spoof_wall", ask_qty="0"),
            make_event("900", "4", "spoof_wall"),
            make_event("900", None, "spoof_wall"),
        ),
    ]


def test_backtest_reports_detected_episodes_and_latency(spark, model_dir, tmp_path):
    events = make_synthetic_replay()
    files = [{"file_id": 1, "body": json.dumps(events)}, {"file_id": 2, "body": "[{"}]
    data = DataFolder(spark, write_tables(tmp_path, {REPLAY_FILES: files}))
    steps = brute_force.replay_each(expected.replay_logs(data)[1])
    features = [
        {"no": event_no, **step.book.features()}
        for event_no, step in enumerate(steps)
        if step.book.spread() is not None
    ]
    feature_rows = [
        (row["no"], *(float(row[name]) for name in FEATURES)) for row in features
    ]
    scored_df = SpoofingFilter.load(spark, model_dir).score(
        spark.createDataFrame(feature_rows, ["no", *FEATURES])
    )
    scores = {row.no: row for row in scored_df.collect()}
    flagged = {event_no for event_no, row in scores.items() if row.prob_spoofing > 0.6}

    expected_rows = []
    episode_events = {2**40: [2, 3, 4], 2: [5, 7], 3: [8]}
    for (episode_id, event_nos), cancel_no in zip(episode_events.items(), (4, 5, None)):
        detected_no = min(flagged.intersection(event_nos), default=None)
        expected_rows.append(
            {
                **{
                    "file_id": 1,
                    "episode_id": episode_id,
                    "start_no": event_nos[0],
                    "events": len(event_nos),
                },
                "cancel_no": cancel_no,
                "peak_imbalance": max(
                    (
                        scores[event_no].imbalance
                        for event_no in event_nos
                        if event_no in scores
                    ),
                    default=None,
                ),
                "probs": [
                    scores[event_no].prob_spoofing if event_no in scores else None
                    for event_no in event_nos
                ],
                "caught_no": detected_no,
                "in_time": detected_no is not None
                and (cancel_no is None or detected_no < cancel_no),
            }
        )
    actual_df = backtests.backtest_episodes(
        spark, REPLAY_FILES.path(data.path), model_dir, f"{tmp_path}/out"
    )
    assert_rows_equal(collect_rows(actual_df), expected_rows, "episode_id")
    report = json.loads((tmp_path / "out/report.json").read_text())
    assert list(report.values()) == [3, 2, 1, 1, 3, pytest.approx(1 / 3)]
    assert read_json_records(tmp_path / "out/rejected") == [
        {"file_id": 2, "status": "bad_json"}
    ]


def test_every_labelled_episode_has_a_row(sample):
    valid_logs = expected.replay_logs(sample)
    episode_sizes = Counter()
    for file in sample.table("replay_files"):
        for event in json.loads(file["body"]) if file["file_id"] in valid_logs else ():
            if (
                event.get("label") == 1
                and type(event.get("spoofing_episode_id")) is int
            ):
                episode_sizes[file["file_id"], event["spoofing_episode_id"]] += 1
    actual_rows = sample.run(training.backtest_spoof_episodes)
    assert {
        (row["file_id"], row["episode_id"]): len(row["probs"]) for row in actual_rows
    } == episode_sizes


def test_training_report_metrics_match_predictions(made_up):
    predictions = made_up.run(training.train_spoofing_forest)
    confusion = Counter((row["label"], row["prediction"]) for row in predictions)
    tn = confusion[0, 0]
    fp = confusion[0, 1]
    fn = confusion[1, 0]
    tp = confusion[1, 1]
    train_counts = Counter(
        row["label"]
        for row in group_by(made_up.sql(training_sql.VALID_ROWS), "dataset")["train"]
    )
    normal = classification_metrics(tn, fn, fp)
    spoofing = classification_metrics(tp, fp, fn)
    total = len(predictions)

    def average_metrics(normal_weight):
        return {
            name: normal_weight * normal[name] + (1 - normal_weight) * spoofing[name]
            for name in normal
        }

    scopes = {
        "normal": (train_counts[0], tn + fp, normal),
        "spoofing": (train_counts[1], fn + tp, spoofing),
        "macro": (train_counts.total(), total, average_metrics(0.5)),
        "weighted": (train_counts.total(), total, average_metrics((tn + fp) / total)),
    }
    overall_metrics = {
        "tn": tn,
        "fp": fp,
        "fn": fn,
        "tp": tp,
        "accuracy": (tn + tp) / total,
    }
    overall_metrics["roc_auc"] = brute_force.area_under_roc(
        predictions, "prob_spoofing"
    )
    expected_rows = [
        {
            "scope": scope,
            "train_support": n_train,
            "support": n_test,
            **metrics,
            **overall_metrics,
        }
        for scope, (n_train, n_test, metrics) in scopes.items()
    ]
    report = made_up.run(training.write_training_report)
    assert_rows_equal(select_columns(report, *expected_rows[0]), expected_rows, "scope")
    assert all(
        len(row["importances"]) == 5 and sum(row["importances"]) == pytest.approx(1)
        for row in report
    )


def test_newly_fitted_model_scores_in_session_with_observed_metrics(spark, made_up):
    features_df, observed = observed_checkpoint(
        get_valid_rows(FEATURE_ROWS.load(spark, made_up.path))
    )
    model = SpoofingFilter.fit(TrainingSet.of(features_df), ForestSettings(2, 2))
    assert (
        model.score(features_df).filter("prob_spoofing between 0 and 1").count()
        == observed.rows
    )


def test_single_class_test_set_warns_and_still_writes_report(spark, made_up, tmp_path):
    features_df = get_valid_rows(FEATURE_ROWS.load(spark, made_up.path))
    report_path = f"{tmp_path}/report.json"
    with pytest.warns(UserWarning, match="lack a label class"):
        fit_and_save(
            features_df,
            features_df.filter("label = 0"),
            str(tmp_path),
            report_path,
            ForestSettings(2, 2),
        )
    assert read_training_report(spark, report_path).filter("scope = 'spoofing'")[
        "support", "roc_auc"
    ].collect() == [(0, None)]

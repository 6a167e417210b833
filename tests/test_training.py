"""Test the spoofing classifier: holdout accuracy, reproducibility, persistence and training jobs."""

import json

import pytest
from pyspark.sql import functions as F

from tapewatch.jobs.training import train_filter, train_from_matrices
from tapewatch.operators import metrics
from tapewatch.operators.books import FEATURES
from tapewatch.operators.forest import ForestSettings, SpoofingFilter, TrainingSet
from tapewatch.plans import books_sql, files_sql, training, training_sql
from tapewatch.sources.feature_csv import read_feature_cells, get_valid_rows
from tapewatch.sources.replays import extract_replay_events
from tapewatch.sources.tables import FEATURE_ROWS, MATRIX_LINES, REPLAY_FILES
from tests.support import brute_force
from tests.support.brute_force import area_under_roc
from tests.support.expected import books_after_each_event
from tests.support.folders import assert_rows_equal, select_columns, collect_rows

SMALL_FOREST = ForestSettings(num_trees=5, max_depth=3)


def get_holdout_rows(data):
    return [
        row for row in data.sql(training_sql.VALID_ROWS) if row["dataset"] == "test"
    ]


def has_enough_of_each_label(rows, min_count):
    return all(
        sum(row["label"] == label for row in rows) >= min_count for label in (0, 1)
    )


def test_forest_holdout_auc_is_near_or_above_imbalance_baseline(data):
    predictions = data.run(training.train_spoofing_forest)
    holdout_rows = get_holdout_rows(data)
    assert_rows_equal(
        select_columns(predictions, "row_id", "label"),
        select_columns(holdout_rows, "row_id", "label"),
        "row_id",
    )
    assert all(
        0 <= row["prob_spoofing"] <= 1
        and row["prediction"] == (row["prob_spoofing"] > 0.5)
        for row in predictions
    )
    if has_enough_of_each_label(holdout_rows, 30):
        assert (
            area_under_roc(predictions, "prob_spoofing")
            >= area_under_roc(holdout_rows, "imbalance") - 0.06
        )


def test_synthetic_holdout_has_enough_rows_per_label(made_up):
    assert has_enough_of_each_label(get_holdout_rows(made_up), 30)


def test_loaded_model_scores_match_original_and_refitted_models(data):
    scores_by_id = {
        row["row_id"]: row for row in data.run(training.score_with_saved_model)
    }
    numeric_rows = [
        row
        for row in data.table("feature_rows")
        if all(brute_force.number(row[f]) is not None for f in FEATURES)
    ]
    assert scores_by_id.keys() == {row["row_id"] for row in numeric_rows}
    assert all(
        abs(row["prob_spoofing"] - row["prob_before_save"]) <= 1e-12
        for row in scores_by_id.values()
    )
    for row in data.run(training.train_spoofing_forest):
        assert scores_by_id[row["row_id"]]["prob_spoofing"] == pytest.approx(
            row["prob_spoofing"], abs=1e-12
        )


def test_forest_is_independent_of_input_partitioning(spark, made_up):
    valid_df = get_valid_rows(FEATURE_ROWS.load(spark, made_up.path))
    first_model, second_model = (
        SpoofingFilter.fit(TrainingSet.of(valid_df.repartition(n)), SMALL_FOREST)
        for n in (1, 7)
    )
    assert first_model.importances() == pytest.approx(
        second_model.importances(), abs=1e-12
    )


def test_skewed_duplicates_are_preserved_and_spread_across_partitions(spark):
    feature_exprs = [f"double(if(id < 30001, 0, id)) as {name}" for name in FEATURES]
    training_set = TrainingSet.of(
        spark.range(40_000).selectExpr(*feature_exprs, "int(id >= 39000) as label")
    )
    partition_counts = (
        training_set.rows.filter("spread = 0")
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    )
    assert (training_set.normal, training_set.spoofing, training_set.rows.count()) == (
        39_000,
        1_000,
        40_000,
    )
    assert (
        sum(count for _, count in partition_counts) == 30_001
        and len(partition_counts) > 3
    )


def test_feature_importances(made_up):
    rows = made_up.run(training.forest_feature_importances)
    assert sorted((row["position"], row["feature"]) for row in rows) == list(
        enumerate(FEATURES)
    )
    assert (
        sum(row["importance"] for row in rows) == pytest.approx(1)
        and min(row["importance"] for row in rows) >= 0
    )
    assert max(rows, key=lambda row: row["importance"])["feature"] == "bid_vol"


def test_forest_hyperparameter_comparison(made_up):
    rows = made_up.run(training.compare_forest_settings)
    holdout_rows = get_holdout_rows(made_up)
    assert sorted((row["num_trees"], row["max_depth"]) for row in rows) == [
        (20, 6),
        (80, 8),
        (200, 10),
    ]
    for row in rows:
        assert row["train_rows"] == len(made_up.sql(training_sql.CLASS_WEIGHTS))
        assert (
            row["tn"] + row["fp"] + row["fn"] + row["tp"]
            == row["test_rows"]
            == len(holdout_rows)
        )
        assert (
            row["fn"] + row["tp"]
            == row["test_positives"]
            == sum(sample["label"] for sample in holdout_rows)
        )
        assert (
            row["accuracy"]
            == (row["tn"] + row["tp"]) / len(holdout_rows)
            == pytest.approx(row["weighted_recall"])
        )
        assert row["roc_auc"] >= area_under_roc(holdout_rows, "imbalance") - 0.08
    default_metrics = next(row for row in rows if row["num_trees"] == 80)
    assert default_metrics["roc_auc"] == pytest.approx(
        area_under_roc(made_up.run(training.train_spoofing_forest), "prob_spoofing")
    )


def test_suspicion_gate_scores_every_book(data):
    rows = data.run(training.suspicion_gate)
    assert_rows_equal(
        select_columns(rows, "book_id", *FEATURES),
        data.sql(books_sql.FILTER_FEATURES),
        "book_id",
    )
    assert all(row["passed"] == (row["prob_spoofing"] >= 0.6) for row in rows)
    assert {row["passed"] for row in rows} == {True, False}


def test_backtest_scores_every_two_sided_book(data):
    rows = data.run(training.backtest_depth_filter)
    columns = ("symbol", "seq", "label", "imbalance")
    two_sided_books = [
        row
        for row in books_after_each_event(data)
        if row["bid_levels"] and row["ask_levels"]
    ]
    assert_rows_equal(
        select_columns(rows, *columns),
        select_columns(two_sided_books, *columns),
        "symbol",
        "seq",
    )
    assert all(row["flagged"] == (row["prob_spoofing"] > 0.6) for row in rows)
    if has_enough_of_each_label(rows, 100) and has_enough_of_each_label(
        data.sql(training_sql.CLASS_WEIGHTS), 100
    ):
        assert (
            area_under_roc(rows, "prob_spoofing")
            >= area_under_roc(rows, "imbalance") - 0.06
        )


def test_matrix_pipeline_scores_every_converted_event(data):
    rows = data.run(training.matrix_to_model)
    key_columns = ("file_id", "sample_no")
    assert_rows_equal(
        select_columns(rows, *key_columns),
        select_columns(data.sql(files_sql.CONVERTED_EVENTS), *key_columns),
        *key_columns,
    )
    assert all(
        row["dataset"] == ("train" if row["file_id"] % 5 else "test") for row in rows
    )
    assert all(
        (row["prob_spoofing"] is None) == (row["spread"] is None) for row in rows
    )
    holdout_rows = [
        row for row in rows if row["dataset"] == "test" and row["spread"] is not None
    ]
    if has_enough_of_each_label(holdout_rows, 100):
        assert (
            area_under_roc(holdout_rows, "prob_spoofing")
            >= area_under_roc(holdout_rows, "imbalance") - 0.06
        )


def test_matrix_pipeline_resumes_from_saved_replays_with_matching_features(
    spark, made_up, tmp_path
):
    key_columns = ("file_id", "sample_no")
    rows = collect_rows(
        train_from_matrices(
            spark, MATRIX_LINES.path(made_up.path), str(tmp_path), forest=SMALL_FOREST
        )
    )
    assert_rows_equal(
        collect_rows(
            train_from_matrices(
                spark, "unread", str(tmp_path), "features", forest=SMALL_FOREST
            )
        ),
        rows,
        *key_columns,
    )

    labelled_events = collect_rows(
        extract_replay_events(
            REPLAY_FILES.read(spark, f"{tmp_path}/labelled/replays")
        ).events
    )
    expected = [
        {
            "file_id": file_id,
            "sample_no": (event["event_ms"] - 1_718_800_000_000) // 100,
            "label": event["label"],
        }
        | (dict.fromkeys(FEATURES) if book.spread() is None else book.features())
        for file_id, events in brute_force.group_sorted_distinct(
            labelled_events, "file_id", "event_no"
        ).items()
        for (event,), book, _, _ in brute_force.replay_each(events)
    ]
    assert_rows_equal(
        select_columns(rows, *key_columns, "label", *FEATURES), expected, *key_columns
    )


def write_csv(path, columns, rows):
    path.parent.mkdir(exist_ok=True)
    lines = [columns, *([str(row[name]) for name in columns] for row in rows)]
    path.write_text("".join(",".join(line) + "\n" for line in lines))


def test_training_from_csv_files_with_different_column_orders(spark, made_up, tmp_path):
    columns = [*FEATURES, "label"]
    holdout_rows = get_holdout_rows(made_up)
    train_rows = [
        row for row in made_up.sql(training_sql.VALID_ROWS) if row["dataset"] == "train"
    ]
    write_csv(
        tmp_path / "train set/a.csv",
        columns,
        [*train_rows[::2], train_rows[0] | {"spread": "n/a"}],
    )
    write_csv(
        tmp_path / "train set/b.csv", ["row_id", *reversed(columns)], train_rows[1::2]
    )
    write_csv(tmp_path / "test.csv", columns, holdout_rows)
    paths = [
        str(tmp_path / name)
        for name in ("train set", "test.csv", "model", "metrics.json")
    ]

    train_filter(spark, *paths, ForestSettings(num_trees=2, max_depth=1))
    train_filter(spark, *paths, SMALL_FOREST)

    report = json.loads((tmp_path / "metrics.json").read_text())
    assert report["settings"] == {"num_trees": 5, "max_depth": 3, "seed": 42}
    assert (
        report["train"]["spoofing"]
        == sum(row["label"] for row in train_rows)
        == len(train_rows) - report["train"]["normal"]
    )
    assert (
        report["test"]["normal"] + report["test"]["spoofing"] == len(holdout_rows)
        and report["metrics"]["roc_auc"] > 0.9
    )
    assert [report[name] for name in ("train_path", "test_path", "model_dir")] == paths[
        :3
    ]
    assert report["test"]["spoofing_percent"] == round(
        100 * report["test"]["spoofing"] / len(holdout_rows), 4
    )
    assert SpoofingFilter.load(spark, paths[2]).model.stages[1].getNumTrees == 5


def test_error_lists_missing_columns(spark, tmp_path):
    write_csv(
        tmp_path / "rows.csv", ["spread", "ask_vol", "imbalance", "cancel_rate"], []
    )
    with pytest.raises(ValueError, match="lacks the columns: bid_vol, label"):
        read_feature_cells(spark, str(tmp_path / "rows.csv"))


def test_single_class_fails_training_and_has_unit_weights_and_null_auc(spark, made_up):
    single_class_df = get_valid_rows(FEATURE_ROWS.load(spark, made_up.path)).filter(
        "label = 0"
    )
    with pytest.raises(ValueError, match="needs both labels"):
        TrainingSet.of(single_class_df)
    assert metrics.with_class_weights(single_class_df).select(
        "class_weight"
    ).distinct().collect() == [(1.0,)]
    result = metrics.evaluate(
        single_class_df.selectExpr("label", "0d as prob_spoofing")
    )
    assert (result["roc_auc"], result["accuracy"], result["spoofing_precision"]) == (
        None,
        1,
        0,
    )


def test_classification_report_matches_known_metrics(spark):
    confusion_df = spark.createDataFrame(
        [(6869, 2891, 19, 221)], "tn bigint, fp bigint, fn bigint, tp bigint"
    )
    report = {
        row.scope: (row.precision, row.recall, row.f1)
        for row in metrics.build_classification_report(confusion_df).collect()
    }
    assert report["spoofing"] == pytest.approx((0.0710, 0.9208, 0.1319), abs=5e-5)
    assert report["weighted"] == pytest.approx((0.9750, 0.7090, 0.8086), abs=5e-5)

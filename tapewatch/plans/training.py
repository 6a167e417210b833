"""Queries that prepare, train, evaluate and apply the spoofing filter."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapewatch.jobs.backtests import backtest_episodes, tune_thresholds
from tapewatch.jobs.training import (
    fit_and_save,
    read_training_report,
    train_from_matrices,
)
from tapewatch.operators import metrics
from tapewatch.operators.cascade import STREAM_THRESHOLDS, Thresholds
from tapewatch.operators.execution import run_concurrently
from tapewatch.operators.forest import (
    ForestSettings,
    SpoofingFilter,
    TrainingSet,
    score_by_imbalance,
)
from tapewatch.plans.books import book_features
from tapewatch.plans.depth import event_features
from tapewatch.sources import feature_csv
from tapewatch.sources.storage import (
    checkpoint,
    replace_csv,
    replace_json,
    new_scratch_path,
)
from tapewatch.sources.tables import (
    DEPTH_EVENTS,
    FEATURE_ROWS,
    MATRIX_LINES,
    REPLAY_FILES,
    SCENARIOS,
)

# Random forest sizes to compare: small, default and large.
COMPARED_FORESTS = (
    ForestSettings(20, 6),
    ForestSettings(80, 8),
    ForestSettings(200, 10),
)

_COMPARISON_SCHEMA = (
    "num_trees int, max_depth int, train_rows bigint, test_rows bigint, test_positives bigint, "
    "tn bigint, fp bigint, fn bigint, tp bigint, accuracy double, "
    "weighted_precision double, weighted_recall double, weighted_f1 double, roc_auc double"
)


def _count_labels_by_dataset(typed_df: DataFrame) -> DataFrame:
    return metrics.count_labels(
        typed_df.withColumn("label", feature_csv.valid_label()), ["dataset"]
    )


def _load_dataset(spark: SparkSession, data_dir: str, dataset: str) -> DataFrame:
    return feature_csv.get_valid_rows(
        FEATURE_ROWS.load(spark, data_dir).filter(F.col("dataset") == dataset)
    )


def fit_default_filter(spark: SparkSession, data_dir: str) -> SpoofingFilter:
    """Fit the default filter on the valid training rows in ``data_dir``."""
    return SpoofingFilter.fit(TrainingSet.of(_load_dataset(spark, data_dir, "train")))


def save_default_filter(spark: SparkSession, data_dir: str) -> str:
    """Save the model from ``fit_default_filter`` and return its directory."""
    model_dir = new_scratch_path(spark, "model")
    fit_default_filter(spark, data_dir).save(model_dir)
    return model_dir


def load_feature_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the features through train and test CSVs and return the valid rows. Skipped rows are counted."""
    raw_df = FEATURE_ROWS.load(spark, data_dir)
    csv_dir = new_scratch_path(spark, "csv")
    has_newlines, *_ = run_concurrently(
        spark,
        lambda: raw_df.filter(
            F.concat_ws("", *feature_csv.CSV_COLUMNS).rlike(r"[\r\n]")
        ).count()
        > 0,
        lambda: replace_csv(raw_df.filter("dataset = 'train'"), f"{csv_dir}/train"),
        lambda: replace_csv(raw_df.filter("dataset != 'train'"), f"{csv_dir}/test"),
    )
    csv_df = feature_csv.read_feature_cells(
        spark, f"{csv_dir}/{{train,test}}", ["row_id", "dataset"], has_newlines
    )
    typed_df = checkpoint(
        feature_csv.cast_features(csv_df).withColumn(
            "row_id", F.col("row_id").cast("long")
        )
    )
    replace_json(_count_labels_by_dataset(typed_df), f"{csv_dir}/counts")
    return typed_df.filter(feature_csv.is_valid_row())


def label_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the normal, spoofing and invalid rows in the training and test sets."""
    return _count_labels_by_dataset(
        feature_csv.cast_features(FEATURE_ROWS.load(spark, data_dir))
    )


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight each training row so that the minority and majority classes contribute equally."""
    return metrics.with_class_weights(
        _load_dataset(spark, data_dir, "train").select("row_id", "label")
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix of the imbalance baseline on the test set."""
    return metrics.compute_confusion_counts(
        score_by_imbalance(_load_dataset(spark, data_dir, "test"))
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the accuracy, precision, recall and F1 of the imbalance baseline on the test set."""
    return metrics.build_classification_report(confusion_matrix(spark, data_dir))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC of the imbalance baseline for each dataset."""
    valid_df = feature_csv.get_valid_rows(FEATURE_ROWS.load(spark, data_dir))
    return metrics.compute_roc_auc(score_by_imbalance(valid_df), ["dataset"])


def _train_and_score(spark: SparkSession, data_dir: str) -> tuple[DataFrame, str]:
    """Train and save the filter, and return the scored test rows and the report path."""
    model_dir = new_scratch_path(spark, "model")
    source_path = FEATURE_ROWS.path(data_dir)
    train = _load_dataset(spark, data_dir, "train")
    test = _load_dataset(spark, data_dir, "test")
    report_path = f"{model_dir}/metrics.json"
    return (
        fit_and_save(
            train,
            test,
            model_dir,
            report_path,
            train_path=source_path,
            test_path=source_path,
        ),
        report_path,
    )


def train_spoofing_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the filter, save it with its metrics, and return its prediction for each test row."""
    scored, _ = _train_and_score(spark, data_dir)
    return metrics.with_prediction(scored).select(
        "row_id", "label", "prob_spoofing", "prediction"
    )


def write_training_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and evaluate the filter, and return its saved report: support, per-scope metrics and feature importances."""
    _, report_path = _train_and_score(spark, data_dir)
    return read_training_report(spark, report_path)


def score_with_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every row with valid features, labelled or not, using both the in-memory and the reloaded model."""
    model = fit_default_filter(spark, data_dir)
    model_dir = new_scratch_path(spark, "model")
    model.save(model_dir)
    features = feature_csv.cast_features(
        FEATURE_ROWS.load(spark, data_dir, spread=True)
    ).filter(feature_csv.has_features())
    original_scores = model.score(features).withColumnRenamed(
        "prob_spoofing", "prob_before_save"
    )
    reloaded_scores = SpoofingFilter.load(spark, model_dir).score(original_scores)
    return reloaded_scores.select(
        "row_id", "dataset", "prob_spoofing", "prob_before_save"
    )


def forest_feature_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the importance of each of the trained filter's five features."""
    importances = fit_default_filter(spark, data_dir).importances()
    rows = [
        (feature, position, importance)
        for position, (feature, importance) in enumerate(importances.items())
    ]
    return spark.createDataFrame(
        rows, "feature string, position int, importance double"
    )


def compare_forest_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the filter's test metrics across three random forest sizes."""
    training_set = TrainingSet.of(_load_dataset(spark, data_dir, "train"))
    test = _load_dataset(spark, data_dir, "test")

    def fit_and_evaluate(settings: ForestSettings) -> dict:
        result = metrics.evaluate(
            checkpoint(SpoofingFilter.fit(training_set, settings).score(test))
        )
        return {
            **result,
            "num_trees": settings.num_trees,
            "max_depth": settings.max_depth,
            "train_rows": training_set.normal + training_set.spoofing,
            "test_rows": result["tn"] + result["fp"] + result["fn"] + result["tp"],
            "test_positives": result["fn"] + result["tp"],
        }

    results = run_concurrently(
        spark, *(partial(fit_and_evaluate, settings) for settings in COMPARED_FORESTS)
    )
    return spark.createDataFrame(results, _COMPARISON_SCHEMA)


def suspicion_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every captured book with the filter and flag those that qualify for the stress test."""
    scored = fit_default_filter(spark, data_dir).score(book_features(spark, data_dir))
    return scored.withColumn("passed", Thresholds().is_suspicious())


def backtest_depth_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the filter's score for the book after every archived depth event, with the ground-truth label."""
    scored = fit_default_filter(spark, data_dir).score(event_features(spark, data_dir))
    flagged = STREAM_THRESHOLDS.is_suspicious().alias("flagged")
    return scored.select(
        "symbol", "seq", "label", "imbalance", "prob_spoofing", flagged
    )


def backtest_spoof_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when the filter detects each labelled replay episode and whether the spoof wall was still in the book."""
    replays_path = REPLAY_FILES.path(data_dir)
    model_dir = save_default_filter(spark, data_dir)
    return backtest_episodes(
        spark, replays_path, model_dir, new_scratch_path(spark, "backtest")
    )


def tune_detector_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the imbalance detector's true positives, false negatives and false positives per threshold pair."""
    archive_path = DEPTH_EVENTS.path(data_dir)
    scenarios_path = SCENARIOS.path(data_dir)
    return tune_thresholds(
        spark,
        archive_path,
        new_scratch_path(spark, "tuning"),
        scenarios_path=scenarios_path,
    )


def matrix_to_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full offline pipeline from matrix files to a saved model, and return every event's score."""
    return train_from_matrices(
        spark, MATRIX_LINES.path(data_dir), new_scratch_path(spark, "chain")
    )

"""Train the spoofing filter from feature CSV, or end to end from matrix files."""

import time
import warnings
from dataclasses import asdict
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapewatch.jobs.datasets import convert_matrices, inject_spoofing, replay_features
from tapewatch.operators.books import FEATURES
from tapewatch.operators.episodes import EpisodeSettings
from tapewatch.operators.execution import run_concurrently
from tapewatch.operators.forest import ForestSettings, SpoofingFilter, TrainingSet
from tapewatch.operators.metrics import evaluate
from tapewatch.sources.feature_csv import (
    has_features,
    read_feature_cells,
    get_valid_rows,
    write_feature_csv,
)
from tapewatch.sources.replays import (
    REPLAY_START_MS,
    REPLAY_STEP_MS,
    extract_replay_events,
)
from tapewatch.sources.storage import Location, checkpoint, overwrite_table
from tapewatch.sources.tables import REPLAY_FILES

TRAINING_STAGES = ("convert", "inject", "features", "train")

# Keeps spoofing at about 3% of events, regardless of file length.
SPARSE_EPISODES = EpisodeSettings(events_per_episode=500, min_events=50)

# Hold out every Nth file for testing. Adjacent events are nearly identical, so splitting by file avoids leakage.
HOLD_OUT_EVERY = 5

_REPORT_SCHEMA = (
    "scope string, train_support bigint, support bigint, precision double, recall double, f1 double, "
    "tn bigint, fp bigint, fn bigint, tp bigint, accuracy double, roc_auc double, importances array<double>"
)


def train_filter(
    spark: SparkSession,
    train_csv: str,
    test_csv: str,
    model_dir: str,
    metrics_path: str,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Fit the filter on feature CSV, skipping invalid rows, and save it with an evaluation report.

    Returns the test rows with their ``prob_spoofing``.
    """
    train_df, test_df = run_concurrently(
        spark,
        lambda: get_valid_rows(read_feature_cells(spark, train_csv)),
        lambda: get_valid_rows(read_feature_cells(spark, test_csv)),
    )
    return fit_and_save(
        train_df, test_df, model_dir, metrics_path, settings, train_csv, test_csv
    )


def _label_counts(normal: int, spoofing: int) -> dict:
    total = normal + spoofing
    spoofing_percent = round(100 * spoofing / total, 4) if total else 0.0
    return {
        "total": total,
        "normal": normal,
        "spoofing": spoofing,
        "spoofing_percent": spoofing_percent,
    }


def fit_and_save(
    train_df: DataFrame,
    test_df: DataFrame,
    model_dir: str,
    metrics_path: str,
    settings: ForestSettings = ForestSettings(),
    train_path: str | None = None,
    test_path: str | None = None,
) -> DataFrame:
    """Like ``train_filter``, but for typed, labelled feature rows already read from ``train_path`` and ``test_path``.

    The report is a single JSON document that overwrites any previous one; see ``read_training_report``. If the test
    set is missing a label class, a warning is issued and the report has no ROC AUC.
    """
    spark = train_df.sparkSession
    train_set = TrainingSet.of(train_df)
    start_time = time.monotonic()
    model = SpoofingFilter.fit(train_set, settings)
    fit_seconds = time.monotonic() - start_time
    scored_df, _ = run_concurrently(
        spark, lambda: checkpoint(model.score(test_df)), lambda: model.save(model_dir)
    )
    metrics = evaluate(scored_df)
    test_counts = _label_counts(metrics["normal_support"], metrics["spoofing_support"])
    if not (test_counts["normal"] and test_counts["spoofing"]):
        warnings.warn(
            f"the test rows lack a label class, so their metrics say little: {test_counts}",
            stacklevel=2,
        )
    Location(spark, metrics_path).write_json(
        {
            "created_at": datetime.now(UTC).isoformat(timespec="seconds"),
            "train_path": train_path,
            "test_path": test_path,
            "model_dir": model_dir,
            "feature_columns": FEATURES,
            "settings": asdict(settings),
            "train": {
                **_label_counts(train_set.normal, train_set.spoofing),
                "seconds": round(fit_seconds, 2),
            },
            "test": test_counts,
            "metrics": metrics,
            "feature_importances": model.importances(),
        }
    )
    return scored_df


def read_training_report(spark: SparkSession, metrics_path: str) -> DataFrame:
    """Read a saved training report as one row per scope: normal, spoofing, macro and weighted."""
    report = Location(spark, metrics_path).read_json()
    metrics = report["metrics"]
    train_stats = report["train"]
    importances = [
        report["feature_importances"][name] for name in report["feature_columns"]
    ]
    rows = [
        {name.removeprefix(f"{scope}_"): value for name, value in metrics.items()}
        | {
            "scope": scope,
            "train_support": train_stats.get(scope, train_stats["total"]),
            "importances": importances,
        }
        for scope in ("normal", "spoofing", "macro", "weighted")
    ]
    return spark.createDataFrame(rows, _REPORT_SCHEMA)


def train_from_matrices(
    spark: SparkSession,
    lines_path: str,
    output_dir: str,
    first_stage: str = TRAINING_STAGES[0],
    episodes: EpisodeSettings = SPARSE_EPISODES,
    forest: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Run the offline training pipeline, starting at ``first_stage`` (one of ``TRAINING_STAGES``).

    Each stage reads only the previous stage's saved output. Returns every converted event with its
    features and ``prob_spoofing``, which are null if the event leaves a side of the book empty.
    """
    if first_stage not in TRAINING_STAGES:
        raise ValueError(f"first_stage must be one of {', '.join(TRAINING_STAGES)}")
    stages_to_run = TRAINING_STAGES[TRAINING_STAGES.index(first_stage) :]
    if "convert" in stages_to_run:
        convert_matrices(spark, lines_path, f"{output_dir}/normal")
    if "inject" in stages_to_run:
        inject_spoofing(
            spark, f"{output_dir}/normal/replays", f"{output_dir}/labelled", episodes
        )
    if "features" in stages_to_run:
        _write_feature_splits(
            spark, f"{output_dir}/labelled/replays", f"{output_dir}/features"
        )
    train_csv = f"{output_dir}/features/train"
    test_csv = f"{output_dir}/features/test"
    train_filter(
        spark,
        train_csv,
        test_csv,
        f"{output_dir}/model",
        f"{output_dir}/metrics.json",
        forest,
    )

    samples = spark.read.parquet(f"{output_dir}/features/samples")
    scored_df = SpoofingFilter.load(spark, f"{output_dir}/model").score(
        samples.filter(has_features())
    )
    return scored_df.unionByName(
        samples.filter(~has_features()), allowMissingColumns=True
    )


def _write_feature_splits(
    spark: SparkSession, replays_path: str, output_dir: str
) -> None:
    events = extract_replay_events(
        REPLAY_FILES.read(spark, replays_path, spread=True)
    ).events
    events = events.withColumn(
        "seq", ((F.col("event_ms") - REPLAY_START_MS) / REPLAY_STEP_MS).cast("long")
    )
    split_col = F.when(F.col("file_id") % HOLD_OUT_EVERY == 0, "test").otherwise(
        "train"
    )
    samples = events.select("file_id", "seq", split_col.alias("dataset"), "label")
    samples = samples.join(
        replay_features(events).drop("label"), ["file_id", "seq"], "left"
    )
    samples = overwrite_table(
        samples.withColumnRenamed("seq", "sample_no"), f"{output_dir}/samples"
    )
    two_sided_df = samples.filter(has_features())
    run_concurrently(
        spark,
        lambda: write_feature_csv(
            two_sided_df.filter("dataset = 'train'"), f"{output_dir}/train"
        ),
        lambda: write_feature_csv(
            two_sided_df.filter("dataset = 'test'"), f"{output_dir}/test"
        ),
    )

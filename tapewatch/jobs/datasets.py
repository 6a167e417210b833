"""Jobs that build training data from matrix files. Each job's output is a valid input to the next.

Every job writes to subdirectories of its ``output_dir`` and overwrites only those on a rerun. Invalid
files are listed in ``rejected`` and summary counts are written to ``report``, both as JSON Lines.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapewatch.functions.numbers import percent
from tapewatch.operators.depth_replay import extract_labelled_features
from tapewatch.operators.episodes import EpisodeSettings, inject_episodes, plan_episodes
from tapewatch.operators.execution import run_concurrently, prepare_lookup_table
from tapewatch.operators.matrix import (
    BOOK_FEATURES,
    infer_file_shapes,
    extract_samples,
    samples_to_depth,
)
from tapewatch.operators.metrics import count_labels
from tapewatch.operators.ranges import with_row_number
from tapewatch.sources.feature_csv import write_feature_csv
from tapewatch.sources.loose_files import (
    small_file_packing,
    read_matrix_files,
    read_replay_files,
    write_matrix_files,
    write_replay_files,
)
from tapewatch.sources.replays import (
    audit_replays,
    extract_raw_replay_events,
    extract_replay_events,
    to_documents,
)
from tapewatch.sources.storage import checkpoint, replace_json, overwrite_table
from tapewatch.sources.tables import MATRIX_LINES, REPLAY_FILES
from tapewatch.sources.wire import EVENT_FIELDS, INJECTED_FIELDS


def import_matrices(spark: SparkSession, files_path: str, output_dir: str) -> DataFrame:
    """Load a directory of plain matrix files into the ``matrix_lines`` table and return the stored table."""
    return overwrite_table(
        read_matrix_files(spark, files_path), MATRIX_LINES.path(output_dir)
    )


def import_replays(spark: SparkSession, files_path: str, output_dir: str) -> DataFrame:
    """Load a directory of plain replay files into the ``replay_files`` table.

    Every file becomes a row, including those listed in ``rejected``. Returns the stored rows with their audit results.
    """
    with small_file_packing(spark):
        files = overwrite_table(
            read_replay_files(spark, files_path), REPLAY_FILES.path(output_dir)
        )
    audit = prepare_lookup_table(audit_replays(files))
    rejected = (
        files.select("file_id", "name").join(audit, "file_id").filter("status != 'ok'")
    )
    replace_json(rejected.select("file_id", "name", "status"), f"{output_dir}/rejected")
    return files.join(audit, "file_id")


def export_matrices(spark: SparkSession, lines_path: str, files_path: str) -> None:
    """Export a table of matrix lines as plain text files, overwriting files with the same names."""
    write_matrix_files(
        spark.read.schema(f"{MATRIX_LINES.schema}, name string").parquet(lines_path),
        files_path,
    )


def export_replays(spark: SparkSession, replays_path: str, files_path: str) -> None:
    """Export a table of replays as one plain file per replay, overwriting files with the same names."""
    write_replay_files(
        spark.read.schema(f"{REPLAY_FILES.schema}, name string").parquet(replays_path),
        files_path,
    )


def convert_matrices(
    spark: SparkSession,
    lines_path: str,
    output_dir: str,
    start: int = 0,
    max_rows: int | None = None,
) -> DataFrame:
    """Convert matrix files, or a range of samples from each file, into ``replays`` and return the events."""
    lines = MATRIX_LINES.read(spark, lines_path, spread=True)
    shapes = checkpoint(infer_file_shapes(lines))
    events = checkpoint(
        samples_to_depth(extract_samples(lines, shapes, BOOK_FEATURES), start, max_rows)
    )
    event_counts = events.groupBy("file_id").agg(F.count("*").alias("events_saved"))
    report = shapes.filter("status = 'ok'").select(
        "file_id", F.col("sample_count").alias("samples_read")
    )
    run_concurrently(
        spark,
        lambda: overwrite_table(
            to_documents(events, EVENT_FIELDS, "sample_no"), f"{output_dir}/replays"
        ),
        lambda: replace_json(
            shapes.filter("status != 'ok'").select("file_id", "status"),
            f"{output_dir}/rejected",
        ),
        lambda: replace_json(
            report.join(event_counts, "file_id", "left").fillna(0),
            f"{output_dir}/report",
        ),
    )
    return events


def inject_spoofing(
    spark: SparkSession,
    replays_path: str,
    output_dir: str,
    settings: EpisodeSettings = EpisodeSettings(),
) -> DataFrame:
    """Inject seeded spoofing episodes, write labelled ``replays`` and return the labelled events."""
    events, event_counts, rejected = extract_replay_events(
        REPLAY_FILES.read(spark, replays_path, spread=True)
    )
    episodes = plan_episodes(event_counts, ["file_id"], settings)
    labelled_events = checkpoint(inject_episodes(events, episodes, ["file_id"]))

    total = F.col("events")
    spoofing = F.col("spoofing")
    report = (
        event_counts.withColumn("episodes_requested", settings.requested(total))
        .join(
            episodes.groupBy("file_id").agg(F.count("*").alias("episodes_placed")),
            "file_id",
            "left",
        )
        .join(
            labelled_events.groupBy("file_id").agg(F.sum("label").alias("spoofing")),
            "file_id",
            "left",
        )
        .fillna(0)
        .withColumns(
            {"normal": total - spoofing, "spoofing_percent": percent(spoofing, total)}
        )
    )
    run_concurrently(
        spark,
        lambda: overwrite_table(
            to_documents(labelled_events, INJECTED_FIELDS), f"{output_dir}/replays"
        ),
        lambda: replace_json(rejected, f"{output_dir}/rejected"),
        lambda: replace_json(report, f"{output_dir}/report"),
    )
    return labelled_events


def inject_into_archive(
    events: DataFrame, plan: DataFrame, output_dir: str
) -> DataFrame:
    """Apply an episode plan to a depth archive, then write and return the ``labelled_events`` table.

    ``plan`` follows the schema returned by ``plan_episodes``. Its event numbers are zero-based
    indexes into each symbol's deduplicated events.
    """
    numbered_events = with_row_number(
        events, ["symbol"], ["seq"], "event_no", first=0, distinct=True
    )
    return overwrite_table(
        inject_episodes(numbered_events, plan, ["symbol"]),
        f"{output_dir}/labelled_events",
    )


def replay_features(events: DataFrame) -> DataFrame:
    """Replay each file as deltas on a separate book and return one labelled feature row per two-sided book state."""
    return extract_labelled_features(
        events.withColumn("is_snapshot", F.lit(False)), ["file_id"]
    )


def build_features(
    spark: SparkSession, replays_path: str, output_dir: str
) -> DataFrame:
    """Write replay features as training CSV to ``features`` and return them with their file ID and event number."""
    events, _, rejected = extract_replay_events(
        REPLAY_FILES.read(spark, replays_path, spread=True)
    )
    features = checkpoint(replay_features(events.withColumnRenamed("event_no", "seq")))
    run_concurrently(
        spark,
        lambda: write_feature_csv(features, f"{output_dir}/features"),
        lambda: replace_json(rejected, f"{output_dir}/rejected"),
        lambda: replace_json(
            count_labels(features).drop("skipped"), f"{output_dir}/report"
        ),
    )
    return features.withColumnRenamed("seq", "event_no")


def publish_replays(
    spark: SparkSession, replays_path: str, output_dir: str
) -> DataFrame:
    """Write one stream entry per event to ``entries``, in file order, and return the stored table."""
    entries, _, rejected = extract_raw_replay_events(
        REPLAY_FILES.read(spark, replays_path, spread=True)
    )
    stored_df, _ = run_concurrently(
        spark,
        lambda: overwrite_table(
            entries.sortWithinPartitions("file_id", "event_no"), f"{output_dir}/entries"
        ),
        lambda: replace_json(rejected, f"{output_dir}/rejected"),
    )
    return stored_df

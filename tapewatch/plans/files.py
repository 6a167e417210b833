"""Queries over matrix files and replay files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapewatch.jobs import datasets
from tapewatch.operators import matrix
from tapewatch.operators.episodes import plan_episodes
from tapewatch.sources.replays import audit_replays
from tapewatch.sources.storage import new_scratch_path
from tapewatch.sources.tables import MATRIX_LINES, REPLAY_FILES
from tapewatch.sources.wire import REPLAY_FIELDS, parse_events


def matrix_file_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each matrix file's delimiter, orientation and size, or report why it cannot hold ten book levels."""
    return matrix.infer_file_shapes(MATRIX_LINES.load(spark, data_dir, spread=True))


def orient_matrix_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one numeric row per sample, whether or not its file is transposed."""
    lines = MATRIX_LINES.load(spark, data_dir, spread=True)
    return matrix.extract_samples(lines, matrix.infer_file_shapes(lines))


def slice_matrix_samples(
    spark: SparkSession, data_dir: str, start: int = 0, max_rows: int = 200
) -> DataFrame:
    """Convert a range of each file's samples to a short replay, with best quotes as a sanity check."""
    lines = MATRIX_LINES.load(spark, data_dir, spread=True)
    samples = matrix.extract_samples(
        lines, matrix.infer_file_shapes(lines), matrix.BOOK_FEATURES
    )
    events = matrix.with_listed_quotes(
        matrix.samples_to_depth(samples, start, max_rows)
    )
    return events.select(
        "file_id", "sample_no", "event_ms", "best_bid", "best_ask", "spread"
    )


def convert_matrix_to_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each matrix file to depth events, write them as replays and return them."""
    return datasets.convert_matrices(
        spark, MATRIX_LINES.path(data_dir), new_scratch_path(spark, "converted")
    )


def replay_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each replay file and count its events and labels."""
    return audit_replays(REPLAY_FILES.load(spark, data_dir, spread=True))


def publish_replay_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each replay event as a stream entry and parse it back."""
    entries = datasets.publish_replays(
        spark, REPLAY_FILES.path(data_dir), new_scratch_path(spark, "published")
    )
    return parse_events(entries, REPLAY_FIELDS)


def plan_spoof_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spoofing episodes that would be injected into each valid replay file."""
    return plan_episodes(
        replay_file_audit(spark, data_dir).filter("status = 'ok'"), ["file_id"]
    )


def inject_spoofing_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inject spoofing episodes, write the labelled replays and return all their events."""
    events = datasets.inject_spoofing(
        spark, REPLAY_FILES.path(data_dir), new_scratch_path(spark, "injected")
    )
    return events.select(
        "file_id",
        "event_no",
        "event_ms",
        "bids",
        "asks",
        "label",
        "episode_id",
        "side",
        "phase",
        "multiplier",
    )


def build_feature_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one labelled feature row per replay event that results in a two-sided book, and write them as CSV."""
    return datasets.build_features(
        spark, REPLAY_FILES.path(data_dir), new_scratch_path(spark, "features")
    )


def import_replay_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the replays through plain files twice, and return each with its size and status."""
    for scratch_dir in (
        new_scratch_path(spark, "first"),
        new_scratch_path(spark, "second"),
    ):
        datasets.export_replays(
            spark, REPLAY_FILES.path(data_dir), f"{scratch_dir}/files"
        )
        imported = datasets.import_replays(spark, f"{scratch_dir}/files", scratch_dir)
        data_dir = scratch_dir
    size_bytes = F.octet_length("body").cast("long").alias("size_bytes")
    return imported.select("file_id", "body", size_bytes, "status", "events")


def import_matrix_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the matrices through plain files, and return each one's lines numbered from 0."""
    scratch_dir = new_scratch_path(spark, "plain")
    datasets.export_matrices(spark, MATRIX_LINES.path(data_dir), f"{scratch_dir}/files")
    return datasets.import_matrices(spark, f"{scratch_dir}/files", scratch_dir).drop(
        "name"
    )

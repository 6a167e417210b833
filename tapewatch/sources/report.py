"""Run reports: JSON and CSV artifacts in a per-run directory, listed in a manifest."""

import time
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from datetime import UTC, datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapewatch.operators.execution import run_concurrently
from tapewatch.sources.storage import Location, replace_csv, replace_json

STAGES_FILE = "stages.json"


@dataclass(frozen=True)
class StageRecord:
    """Metrics for one pipeline stage: input and output book counts, result count and duration."""

    stage: str
    books_in: int
    books_out: int
    results: int
    seconds: float


def new_run_id() -> str:
    return f"{datetime.now(UTC):%Y%m%d_%H%M%S}_{uuid.uuid4().hex[:8]}"


@contextmanager
def timed(stage_seconds: dict[str, float], stage: str) -> Iterator[None]:
    """Record the block's wall-clock duration in ``stage_seconds[stage]``."""
    start_time = time.perf_counter()
    yield
    stage_seconds[stage] = round(time.perf_counter() - start_time, 3)


def write_report(
    spark: SparkSession,
    artifacts: Mapping[str, DataFrame],
    output_dir: str,
    run_id: str,
    stages: Sequence[StageRecord] = (),
) -> DataFrame:
    """Write any ``stages``, each artifact in the format given by its extension, and then ``manifest.json``.

    The manifest lists only fully written files, even if a write fails. Returns one row per
    artifact, with the number of ``records`` read back from it.
    """
    if run_id in ("", ".", "..") or "/" in run_id:
        raise ValueError(f"a run id must be a plain folder name, not {run_id!r}")
    run_dir = f"{output_dir}/{run_id}"
    completed_files = []

    def write_manifest() -> None:
        manifest = {
            "run_id": run_id,
            "run_dir": run_dir,
            "files": sorted(completed_files),
        }
        Location(spark, f"{run_dir}/manifest.json").write_json(manifest)

    def write_artifact(name: str) -> None:
        (replace_csv if name.endswith(".csv") else replace_json)(
            artifacts[name], f"{run_dir}/{name}"
        )
        completed_files.append(name)

    def count_records(name: str) -> DataFrame:
        file_format = name.rpartition(".")[2]
        options = (
            {"header": True, "escape": '"', "multiLine": True}
            if file_format == "csv"
            else {}
        )
        artifact_df = spark.read.load(
            f"{run_dir}/{name}", file_format, artifacts[name].schema, **options
        )
        return artifact_df.select(
            F.lit(name).alias("artifact"),
            F.lit(file_format).alias("file_format"),
            F.count("*").alias("records"),
            F.lit(run_id).alias("run_id"),
        )

    # Reset the manifest first so that, on a rerun, it does not list artifacts that are being overwritten.
    write_manifest()
    try:
        if stages:
            records = [
                {"stage_no": stage_no, **asdict(stage)}
                for stage_no, stage in enumerate(stages, 1)
            ]
            Location(spark, f"{run_dir}/{STAGES_FILE}").write_json({"stages": records})
            completed_files.append(STAGES_FILE)
        run_concurrently(spark, *(partial(write_artifact, name) for name in artifacts))
    finally:
        write_manifest()
    return reduce(DataFrame.union, map(count_records, artifacts))


def read_stages(spark: SparkSession, output_dir: str, run_id: str) -> DataFrame:
    """Read a run's stage records, with a 1-based ``stage_no``."""
    record_schema = "stage string, stage_no int, books_in bigint, books_out bigint, results bigint, seconds double"
    document = spark.read.json(
        f"{output_dir}/{run_id}/{STAGES_FILE}",
        f"stages array<struct<{record_schema}>>",
        multiLine=True,
    )
    return document.select(F.inline("stages"))

"""Sources, triggers and micro-batch helpers for streaming jobs."""

import re
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tapewatch.sources.storage import Location, session_settings
from tapewatch.streaming.playback import Playback

TRIGGER_INTERVAL = "5 seconds"

# Archive rows are ordered before batch 0.
ARCHIVE_BATCH_ID = -1

# By default, a file stream ignores files more than a week older than the newest one.
_NO_FILE_AGE_LIMIT_OPTIONS = {"maxFileAge": "36500d"}
_AQE_ENABLED_KEY = "spark.sql.adaptive.enabled"


@dataclass(frozen=True)
class StreamSource:
    """A file stream source: its input directory, format and reader options."""

    path: str
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)


# A Parquet directory, another file source, or a streaming DataFrame from any connector.
Source = str | StreamSource | DataFrame

# Whether a job stops after the currently available input. Given a playback, the job blocks until the playback ends.
Drain = bool | Playback


def open_stream(spark: SparkSession, source: Source, schema: str) -> DataFrame:
    """Read a source as a stream with an explicit schema.

    All new files in a directory form one batch, so file names and timestamps do not affect event
    order. To process a large backlog in bounded batches, see ``playback``.
    """
    if isinstance(source, DataFrame):
        return source
    if isinstance(source, str):
        source = StreamSource(source)
    path = source.path
    if Location(spark, path).is_file():
        # A file stream requires a directory or a glob, so convert a single file's path to a glob.
        path = re.sub(r"[^/]+$", r"{\g<0>}", path)
    return spark.readStream.load(
        path, source.format, schema, **{**_NO_FILE_AGE_LIMIT_OPTIONS, **source.options}
    )


@contextmanager
def cached(batch: DataFrame) -> Iterator[DataFrame]:
    """Fully materialize a micro-batch and cache it for the duration of the block.

    Full materialization is needed because a stateful operator commits its state only as its output
    is consumed, which must happen even when a retried batch has nothing left to write.
    """
    batch.persist()
    try:
        batch.write.format("noop").mode("append").save()
        yield batch
    finally:
        batch.unpersist()


def run_backfill_once(
    spark: SparkSession, checkpoint_dir: str, backfill: Callable[[], None]
) -> None:
    """Run ``backfill`` before the stream starts, unless it has already completed for this checkpoint."""
    completion_marker = Location(spark, f"{checkpoint_dir}/archive/caught_up.json")
    if completion_marker.exists():
        return
    if Location(spark, f"{checkpoint_dir}/offsets").names():
        raise ValueError(
            f"the stream of {checkpoint_dir} has begun, so no archive can come before it"
        )
    backfill()
    completion_marker.publish_json({})


def _start_query(
    writer: DataStreamWriter,
    drain: Drain,
    spark: SparkSession,
    settings: Mapping[str, str],
) -> StreamingQuery:
    # A query copies the session configuration when it starts.
    with session_settings(spark, settings):
        if isinstance(drain, bool):
            return writer.trigger(
                **(
                    {"availableNow": True}
                    if drain
                    else {"processingTime": TRIGGER_INTERVAL}
                )
            ).start()
        query = writer.start()
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    return query


def for_each_batch(
    stream: DataFrame,
    handler: Callable[[DataFrame, int], None],
    checkpoint_dir: str,
    drain: Drain,
    output_mode: str = "append",
    settings: Mapping[str, str] | None = None,
) -> StreamingQuery:
    """Start or resume a query that calls ``handler(batch, batch_id)`` with the session's AQE setting.

    Spark disables adaptive query execution (AQE) for stateful streams, whose partitioning must stay fixed.
    The batch jobs inside ``handler`` still need it to split skewed joins and to write well-sized files.
    ``settings`` are Spark settings that apply only to this query.
    """
    aqe_enabled = stream.sparkSession.conf.get(_AQE_ENABLED_KEY)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        conf = batch.sparkSession.conf
        previous_aqe = conf.get(_AQE_ENABLED_KEY)
        conf.set(_AQE_ENABLED_KEY, aqe_enabled)
        try:
            handler(batch, batch_id)
        finally:
            conf.set(_AQE_ENABLED_KEY, previous_aqe)

    writer = stream.writeStream.outputMode(output_mode).option(
        "checkpointLocation", checkpoint_dir
    )
    return _start_query(
        writer.foreachBatch(process_batch), drain, stream.sparkSession, settings or {}
    )

"""Parsing and serialization of replays: JSON arrays of depth events, one book per file.

Replays are stored as table rows (``tables.REPLAY_FILES``) because an archive of millions of
small files is slow to list and read. ``sources.loose_files`` converts to and from plain files.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapewatch.functions.documents import (
    allow_duplicate_json_keys,
    parse_json_array,
    is_json,
    is_object,
    get_number_field,
    split_json_objects,
)
from tapewatch.functions.numbers import percent
from tapewatch.operators.execution import (
    with_columns_evaluated_once,
    prepare_lookup_table,
)
from tapewatch.settings import PAGE_ITEMS
from tapewatch.sources.storage import checkpoint
from tapewatch.sources.wire import REPLAY_FIELDS, WireField, serialize_event

# Replays run at ten events per second. Those without timestamps use this default start time.
REPLAY_START_MS = 1_718_800_000_000
REPLAY_STEP_MS = 100


class Replays(NamedTuple):
    """Events from valid files, the ``events`` count per valid file, and the ``status`` of each rejected file."""

    events: DataFrame
    sizes: DataFrame
    rejected: DataFrame


def _parse_documents(files: DataFrame) -> DataFrame:
    status = (
        F.when(F.forall("events", is_object), "ok")
        .when(F.col("events").isNotNull() | is_json(F.col("body")), "not_array")
        .otherwise("bad_json")
    )
    return with_columns_evaluated_once(
        allow_duplicate_json_keys(files), events=parse_json_array(F.col("body"))
    ).withColumn("status", status)


def _worst_status() -> Column:
    """Return a file's most severe document status. Relies on more severe statuses sorting first alphabetically."""
    return F.min("status").alias("status")


def audit_replays(files: DataFrame) -> DataFrame:
    """Return each file's ``status`` and, for ``ok`` files, the counts of normal and spoofing events."""
    spoofing_events = F.filter(
        "events", lambda event: get_number_field(event, "label") == 1
    )
    document_counts = _parse_documents(files).withColumns(
        {"all": F.size("events"), "labelled": F.size(spoofing_events)}
    )
    file_counts = document_counts.groupBy("file_id").agg(
        _worst_status(), *(F.sum(name).alias(name) for name in ("all", "labelled"))
    )
    event_count, spoofing_count = (
        F.when(F.col("status") == "ok", F.col(name)) for name in ("all", "labelled")
    )
    return file_counts.select(
        "file_id",
        "status",
        event_count.alias("events"),
        (event_count - spoofing_count).alias("normal"),
        spoofing_count.alias("spoofing"),
        F.when(event_count.isNotNull(), percent(spoofing_count, event_count)).alias(
            "spoofing_percent"
        ),
    )


def extract_replay_events(
    files: DataFrame, fields: Sequence[WireField] = REPLAY_FIELDS
) -> Replays:
    """Extract one row per event, with ``file_id``, ``event_no`` and a column for each of ``fields``."""
    return _explode_documents(
        files, F.col("events"), [field.read(F.col("event")) for field in fields]
    )


def extract_raw_replay_events(files: DataFrame) -> Replays:
    """Extract one row per event, with ``file_id``, ``event_no`` and the verbatim JSON text in ``data``."""
    raw_events = split_json_objects(F.when(F.col("status") == "ok", F.col("body")))
    return _explode_documents(files, raw_events, [F.col("event").alias("data")])


def _explode_documents(
    files: DataFrame, elements: Column, columns: Sequence[Column]
) -> Replays:
    exploded = F.posexplode_outer(
        F.when(F.col("status") == "ok", F.col("events"))
    ).alias("pos", "event")
    event_no = (F.coalesce("first_event_no", F.lit(0)) + F.col("pos")).alias("event_no")
    documents = _parse_documents(files).withColumn("events", elements)
    exploded_df = checkpoint(
        documents.select("*", exploded).select("file_id", "status", event_no, *columns)
    )
    file_statuses = checkpoint(
        exploded_df.groupBy("file_id").agg(
            _worst_status(), F.count("event_no").alias("events")
        )
    )
    valid_files = file_statuses.filter("status = 'ok'")
    rejected_files = file_statuses.filter("status != 'ok'")

    events = exploded_df.filter("event_no is not null").drop("status")
    partially_parsed = rejected_files.filter("events > 0")
    if not partially_parsed.isEmpty():
        events = events.join(
            prepare_lookup_table(partially_parsed), "file_id", "left_anti"
        )
    return Replays(events, valid_files.drop("status"), rejected_files.drop("events"))


def to_documents(
    events: DataFrame, fields: Sequence[WireField], order_by: str = "event_no"
) -> DataFrame:
    """Serialize materialized events into ``tables.REPLAY_FILES`` rows.

    The ``order_by`` column may have gaps unless it is ``event_no``. Long files are paginated into
    several documents so that no single task has to build a whole file.
    """
    paged = events.withColumn(
        "page", F.floor(F.col(order_by) / PAGE_ITEMS.of(events.sparkSession))
    )
    sorted_events = F.sort_array(
        F.collect_list(F.struct(order_by, serialize_event(fields).alias("data")))
    )["data"]
    body = F.concat(F.lit("["), F.array_join(sorted_events, ","), F.lit("]")).alias(
        "body"
    )
    pages = paged.groupBy("file_id", "page")
    if order_by == "event_no":
        return pages.agg(F.min(order_by).alias("first_event_no"), body).drop("page")
    preceding_count = F.sum("count").over(
        Window.partitionBy("file_id").orderBy("page")
    ) - F.col("count")
    page_offsets = pages.count().select(
        "file_id", "page", preceding_count.alias("first_event_no")
    )
    return page_offsets.join(pages.agg(body), ["file_id", "page"]).drop("page")

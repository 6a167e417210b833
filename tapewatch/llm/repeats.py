"""Exact verification, the final stage of duplicate window detection.

Candidate generation picks an *anchor* inside every window of a text, based only on the window's content, so
equal windows have equal anchors. Consecutive windows with the same anchor form a *window group*, and its *body*
is the text they cover. A group whose anchor occurs nowhere else contains no duplicates. The other groups are
candidates, and this module reads their bodies to determine which windows are duplicated.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapewatch.llm.frames import digest, row_key, text_or_empty
from tapewatch.llm.packed import is_run_start
from tapewatch.llm.spans import gaps, merged, span
from tapewatch.settings import estimate_task_count
from tapewatch.sources.storage import Materializer, stored_table

_BODY_BATCH_SIZE = 16_384


class WindowGroups(NamedTuple):
    """Window groups, run-length encoded to keep periodic text compact. ``times`` counts consecutive equal groups."""

    row: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    times: np.ndarray


@dataclass(frozen=True)
class WindowComparator:
    """Strategy for finding the windows shared by colliding bodies, i.e. distinct bodies with the same ``anchor``.

    Anchors with at most ``task_rivals`` bodies go to ``in_task``, which receives one row per anchor with all its
    bodies in ``rivals`` and returns ``shared_ranges``. For skewed anchors with more bodies, ``window_at`` extracts
    the windows from the ``units`` of each ``body``, and they are counted across the cluster.
    """

    anchor: Column
    in_task: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]
    task_rivals: int
    units: Column
    window_at: Callable[[Column, Column], Column]


def group_windows_by_anchor(
    units: np.ndarray, anchors: np.ndarray, bounds: np.ndarray, length: int
) -> WindowGroups:
    """Group the windows of a block of bytes or words by ``anchors``, excluding those that cross text boundaries."""
    is_group_start = is_run_start(anchors)
    is_group_start[bounds[(bounds >= 0) & (bounds < len(anchors))]] = True
    start = np.flatnonzero(is_group_start)
    row = np.searchsorted(bounds, start, "right") - 1
    n_windows = (
        np.minimum(np.append(start[1:], len(anchors)), bounds[row + 1] - length + 1)
        - start
    )
    row = row[n_windows > 0]
    start = start[n_windows > 0]
    n_windows = n_windows[n_windows > 0]

    is_repeat = ~(
        is_run_start(row) | is_run_start(n_windows) | is_run_start(units[start])
    )
    for period in np.unique(n_windows[is_repeat]):
        bodies = sliding_window_view(units, period + length - 1)
        candidates = np.flatnonzero(is_repeat & (n_windows == period))
        for batch in np.array_split(
            candidates, len(candidates) // _BODY_BATCH_SIZE + 1
        ):
            is_repeat[batch] = (
                bodies[start[batch]] == bodies[start[batch] - period]
            ).all(axis=1)
    run_idx = np.flatnonzero(~is_repeat)
    return WindowGroups(
        row[run_idx],
        start[run_idx],
        n_windows[run_idx],
        np.diff(run_idx, append=len(is_repeat)),
    )


def group_candidates_by_row(candidates: DataFrame) -> DataFrame:
    """Collect the distinct candidates for each ``row_key``.

    A candidate has the ``start``, ``windows`` and ``times`` of its window group, and the ``offset`` and ``size`` of
    its body in bytes. Any other column must be functionally dependent on the body.
    """
    window_group = F.struct(*(name for name in candidates.columns if name != "row_key"))
    return candidates.groupBy("row_key").agg(
        F.sort_array(F.collect_set(window_group)).alias("stretches")
    )


def shared_ranges(body_keys: pa.Array, shared_mask: np.ndarray) -> pa.RecordBatch:
    """Convert a boolean mask with one row per body into (body_key, first, stop) ranges of shared windows."""
    row, edge = np.nonzero(np.diff(shared_mask, axis=1, prepend=False, append=False))
    first, stop = edge.astype(np.int32).reshape(-1, 2).T
    return pa.record_batch(
        {"body_key": body_keys.take(row[::2]), "first": first, "stop": stop}
    )


def _compare_by_window_counts(
    bodies: DataFrame, comparator: WindowComparator
) -> DataFrame:
    """Find the repeated windows in any number of colliding bodies by counting each window's occurrences.

    The aggregation identifies the body of each unique window, and a body's remaining windows are repeated. Frequent
    windows are therefore aggregated map-side and never joined back to their bodies.
    """
    first = F.col("first")
    repartitioned = bodies.repartition(
        estimate_task_count(bodies), "body_no"
    ).withColumn("units", comparator.units)
    windows = repartitioned.withColumn(
        "first", F.explode(F.sequence(F.lit(0), F.col("windows") - 1))
    )
    counts = windows.groupBy(digest(comparator.window_at(F.col("units"), first))).agg(
        F.count("*").alias("count"),
        F.max("body_no").alias("body_no"),
        F.max(first).alias("first"),
    )
    unique_windows = (
        counts.filter(F.col("count") == 1).repartition("body_no").groupBy("body_no")
    )
    unique_windows = unique_windows.agg(
        F.sort_array(F.collect_list(first)).alias("lone")
    )
    unique_spans = F.transform(
        F.coalesce("lone", F.array()), lambda pos: span(pos, pos + 1)
    )
    repeated = F.filter(
        gaps(unique_spans, F.col("windows")), lambda gap: gap["start"] < gap["end"]
    )
    single_copy_bodies = bodies.filter(F.col("copies") == 1).join(
        unique_windows, "body_no", "left"
    )
    return single_copy_bodies.select("body_key", F.inline(repeated))


def find_repeated_spans(
    docs: DataFrame,
    candidates: DataFrame,
    length: int,
    comparator: WindowComparator,
    materialize: Materializer,
) -> DataFrame:
    """Return materialized (row_key, removed_spans) rows with the maximal spans covered by repeated windows.

    ``candidates`` is the materialized output of ``group_candidates_by_row``. A body with multiple copies is
    repeated in full, so a single count handles duplicates and common passages. Only distinct bodies that share
    an anchor are compared window by window.
    """

    def with_body(window_group: Column) -> Column:
        body = F.substring("content", window_group["offset"] + 1, window_group["size"])
        return window_group.withField("body", body).dropFields("offset", "size")

    contents = docs.select(
        row_key().alias("row_key"), text_or_empty().cast("binary").alias("content")
    )
    extracted = contents.join(candidates, "row_key").select(
        "row_key", F.inline(F.transform("stretches", with_body))
    )
    occurrences = materialize(
        extracted.withColumns(
            {"body_key": digest(F.col("body")), "anchor": comparator.anchor}
        )
    )
    body_cols = occurrences.drop("row_key", "start", "times").columns
    bodies = materialize(
        occurrences.groupBy(*body_cols).agg(F.sum("times").alias("copies"))
    )

    anchors = bodies.groupBy("anchor").agg(
        F.count("*").alias("rivals"), F.min("copies").alias("fewest")
    )
    shared_anchors = materialize(
        anchors.filter((F.col("rivals") > 1) & (F.col("fewest") == 1)).drop("fewest")
    )
    full_ranges = bodies.filter(F.col("copies") > 1).select(
        "body_key", F.lit(0), "windows"
    )
    collisions = materialize(
        bodies.join(shared_anchors, "anchor").withColumn(
            "body_no", F.monotonically_increasing_id()
        )
    )
    is_skewed = F.col("rivals") > comparator.task_rivals
    groups = (
        collisions.filter(~is_skewed)
        .groupBy("anchor")
        .agg(F.collect_list(F.struct(*bodies.columns)).alias("rivals"))
    )
    task_ranges = groups.mapInArrow(
        comparator.in_task, "body_key binary, first int, stop int"
    )
    repeated = materialize(
        task_ranges.union(
            _compare_by_window_counts(collisions.filter(is_skewed), comparator)
        ).union(full_ranges)
    )

    start = F.col("start")
    end = start + F.col("stop") + (F.col("times") - 1) * F.col("windows") + length - 1
    covered_spans = F.sort_array(
        F.collect_set(span(start + F.col("first"), end))
    ).alias("removed_spans")
    spans_by_row = (
        occurrences.join(repeated, "body_key").groupBy("row_key").agg(covered_spans)
    )
    return stored_table(
        spans_by_row.withColumn("removed_spans", merged(F.col("removed_spans")))
    )

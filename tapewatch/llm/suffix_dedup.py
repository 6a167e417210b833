"""Byte-level substring deduplication using a ``SuffixIndex``.

The index returns suffixes that share a prefix with another suffix. This module extends those matches in both
directions: candidates with the same prefix are sorted by the bytes after it and by the bytes before it, and the
longest common prefix (LCP) lengths of adjacent entries in the two orderings determine which windows are equal.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapewatch.functions.arrays import bind_once
from tapewatch.llm import repeats
from tapewatch.llm.frames import join_results, row_key, text_or_empty, workspace
from tapewatch.llm.packed import flatten_bytes
from tapewatch.llm.spans import gaps, total_length
from tapewatch.llm.suffix_index import (
    SuffixIndex,
    index_layout,
    sample_suffixes,
    sort_depth,
)
from tapewatch.sources.storage import Materializer, temporary_folder

# Maximum candidates sorted together in one task. Windows in larger groups are counted across the cluster.
MAX_CANDIDATES_PER_TASK = 4096


def _compute_ranks_and_lcp(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort rank of each byte row and, for each rank, the LCP length with the previous rank."""
    padded = np.pad(rows, ((0, 0), (0, 1)))
    order = np.argsort(padded.view(f"S{padded.shape[1]}")[:, 0])
    mismatches = padded[order] != padded[np.roll(order, 1)]
    mismatches[:, -1] = True
    return np.argsort(order), mismatches.argmax(axis=1)


def _find_shared_windows(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    max_lookback = length - sort_depth(length)
    for batch in batches:
        candidates = batch["rivals"].flatten()
        anchor_offsets, window_counts, copy_counts = (
            candidates.field(name).to_numpy() for name in ("lead", "windows", "copies")
        )
        data, offsets = flatten_bytes(candidates.field("body"))
        # One row per body, with its suffix at column ``max_lookback``. Bytes outside a body are never in its windows.
        aligned = sliding_window_view(
            np.pad(data, (max_lookback, length)), max_lookback + length
        )[offsets[:-1] + anchor_offsets]
        forward_ranks, forward_lcp = _compute_ranks_and_lcp(aligned[:, max_lookback:])
        backward_ranks, backward_lcp = _compute_ranks_and_lcp(
            aligned[:, :max_lookback][:, ::-1]
        )

        is_shared = np.zeros((len(anchor_offsets), max_lookback + 1), bool)
        for lookback in range(max_lookback + 1):
            rows = np.flatnonzero(
                (lookback <= anchor_offsets)
                & (anchor_offsets - lookback < window_counts)
            )
            forward_class = np.cumsum(forward_lcp < length - lookback)[
                forward_ranks[rows]
            ]
            backward_class = np.cumsum(backward_lcp < lookback)[backward_ranks[rows]]
            _, group_ids, counts = np.unique(
                forward_class << 32 | backward_class,
                return_inverse=True,
                return_counts=True,
            )
            is_shared[rows, anchor_offsets[rows] - lookback] = (
                counts[group_ids] > 1
            ) & (copy_counts[rows] == 1)
        yield repeats.shared_ranges(candidates.field("body_key"), is_shared)


def _find_candidates(index: SuffixIndex) -> DataFrame:
    size = F.col("windows") + index.min_length - 1
    return repeats.group_candidates_by_row(
        index.matches().withColumns({"offset": F.col("start"), "size": size})
    )


def _remove_repeats(
    docs: DataFrame,
    candidates: DataFrame,
    length: int,
    max_task_candidates: int,
    materialize: Materializer,
) -> DataFrame:
    def remove_spans(text_bytes: Column) -> Column:
        def slice_as_hex(gap: Column) -> Column:
            return F.hex(
                F.substring(text_bytes, gap["start"] + 1, gap["end"] - gap["start"])
            )

        return F.unhex(
            F.array_join(
                F.transform(gaps(removed_spans, F.length(text_bytes)), slice_as_hex), ""
            )
        )

    content = text_or_empty().cast("binary")
    removed_spans = F.col("removed_spans")
    comparator = repeats.WindowComparator(
        anchor=F.xxhash64(F.substring("body", F.col("lead") + 1, sort_depth(length))),
        in_task=partial(_find_shared_windows, length=length),
        task_rivals=max_task_candidates,
        units=F.col("body"),
        window_at=lambda body, start: F.substring(body, start + 1, length),
    )
    docs_with_spans = join_results(
        docs,
        row_key(),
        repeats.find_repeated_spans(docs, candidates, length, comparator, materialize),
    )
    kept_bytes = F.when(
        F.size(removed_spans) > 0, bind_once(content, remove_spans)
    ).otherwise(content)
    docs_with_spans = docs_with_spans.withColumn(
        "removed_spans", F.coalesce(removed_spans, F.array())
    )
    return docs_with_spans.withColumns(
        {"n_removed": total_length(removed_spans), "kept_bytes": kept_bytes}
    )


def remove_indexed_repeats(
    docs: DataFrame,
    index: SuffixIndex,
    max_task_candidates: int = MAX_CANDIDATES_PER_TASK,
) -> DataFrame:
    """Like ``remove_repeated_bytes``, for an incrementally indexed corpus. ``docs`` must contain the rows of all batches."""
    with workspace(docs.sparkSession) as materialize:
        return _remove_repeats(
            docs,
            materialize(_find_candidates(index)),
            index.min_length,
            max_task_candidates,
            materialize,
        )


def remove_repeated_bytes(
    docs: DataFrame,
    min_length: int = 200,
    batches: int | None = None,
    max_task_candidates: int = MAX_CANDIDATES_PER_TASK,
) -> DataFrame:
    """Remove every substring of ``min_length`` UTF-8 bytes that occurs more than once in the corpus.

    Adds or overwrites ``removed_spans`` (maximal byte spans), ``n_removed`` and ``kept_bytes``. A span boundary may
    split a character, so ``kept_bytes`` is binary. The corpus is loaded into a temporary index in ``batches`` batches,
    by default based on its size. Neither ``batches`` nor ``max_task_candidates`` affects the result.

    Matches may overlap or occur within one document, but never span documents. All occurrences are removed, so
    no tie-breaking is needed: duplicate texts and rows lose all their bytes. Nothing is removed from texts that are
    null, empty or shorter than ``min_length``. Very long texts are indexed in full, one block at a time. Ids may
    be null or duplicated, and empty input produces empty output.
    """
    spark = docs.sparkSession
    total_bytes = docs.agg(F.sum(F.octet_length(text_or_empty()))).first()[0] or 0
    batches, buckets = index_layout(
        total_bytes,
        min_length,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        batches,
    )
    with workspace(spark) as materialize:
        with temporary_folder(spark, "suffixes") as folder:
            index = SuffixIndex(spark, f"{folder}/index", min_length, buckets)
            batch_expr = F.pmod(F.xxhash64("place.row_key"), F.lit(batches))
            sampled = sample_suffixes(docs, min_length).withColumn("batch", batch_expr)
            sampled.write.partitionBy("batch").parquet(
                f"{folder}/sampled", compression="zstd"
            )
            suffixes = spark.read.schema(sampled.schema).parquet(f"{folder}/sampled")
            for batch_id in range(batches):
                index.add(suffixes.filter(F.col("batch") == batch_id).drop("batch"))
            candidates = materialize(_find_candidates(index))
        return _remove_repeats(
            docs, candidates, min_length, max_task_candidates, materialize
        )

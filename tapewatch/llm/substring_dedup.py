"""Word-level substring deduplication using iterative recompression in Spark.

1. Texts are stored in blocks as sequences of symbols. Initially each symbol is a word.
2. Each round shuffles the phrases (runs and pairs) of all blocks and assigns the same id to equal phrases. The
   ids are joined back to the blocks, where they replace the phrases.
3. Candidates are pruned: a window with a globally unique interior symbol cannot be a duplicate, so it is
   excluded from later rounds. The first round eliminates most non-duplicate text.
4. The remaining candidates are verified by signature. A window's signature is built from its highest-level interior
   symbols, and the window is a duplicate if and only if another has the same signature. No text is compared.

Phrases are pre-aggregated per block, so even a very frequent phrase is only one of the thousands of rows a block emits.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapewatch.functions.arrays import bind_once
from tapewatch.llm.frames import (
    join_results,
    latest_table,
    row_key,
    text_or_empty,
    with_struct_fields,
    extract_words,
    workspace,
)
from tapewatch.llm.packed import flatten_words, is_run_start
from tapewatch.llm.recompression import Block, Symbols
from tapewatch.llm.spans import gaps, total_length
from tapewatch.sources.storage import scratch_tables, stored_table

_BLOCK_SCHEMA = "row_keys array<binary>, bounds array<bigint>, is_open binary, sequence binary, levels array<binary>"
_PHRASE_SCHEMA = "block bigint, slot int, first bigint, second bigint, times int"
_WINDOW_SCHEMA = "block bigint, place int, high bigint, low bigint"
_SPAN_SCHEMA = "row_key binary, removed_spans array<struct<start:int,end:int>>"

# A phrase id stores its round number above this many low bits.
_NAME_BITS = 57


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.StructScalar]:
    return chain.from_iterable(batch.to_struct_array() for batch in batches)


def _read_open_window_mask(row: pa.StructScalar) -> np.ndarray:
    return np.unpackbits(np.frombuffer(row["is_open"].as_buffer(), np.uint8)).view(bool)


def _read_lookup_results(row: pa.StructScalar) -> np.ndarray:
    return np.frombuffer(row["answers"].as_py() or b"", np.int64)


def _deserialize_block(row: pa.StructScalar, window: int) -> Block:
    levels = tuple(level.as_py() for level in row.get("levels", ()))
    return Block(
        window,
        _read_open_window_mask(row),
        Symbols.unpack(row["sequence"].as_py()),
        levels,
    )


def _serialize_block(
    block: Block, row_keys: pa.Array, bounds: pa.Array
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "row_keys": pa.ListArray.from_arrays([0, len(row_keys)], row_keys),
            "bounds": pa.ListArray.from_arrays([0, len(bounds)], bounds),
            "is_open": [np.packbits(block.is_open).tobytes()],
            "sequence": [block.sequence.pack()],
            "levels": pa.array([block.levels], pa.list_(pa.binary())),
        }
    )


def _build_word_blocks(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = flatten_words(batch["text"])
        block = Block.of_words(words.hashes, words.bounds, window)
        if block.is_open.any():
            yield _serialize_block(block, batch["row_key"], pa.array(words.bounds))


def _list_phrases(
    batches: Iterator[pa.RecordBatch], window: int, round_no: int
) -> Iterator[pa.RecordBatch]:
    for row in _iter_rows(batches):
        phrases = _deserialize_block(row, window).phrases(round_no)
        first, second = phrases.distinct.T
        location_columns = {
            "block": pa.repeat(row["block"], len(first)),
            "slot": np.arange(len(first), dtype=np.int32),
        }
        counts = np.bincount(phrases.slots).astype(np.int32)
        yield pa.record_batch(
            {**location_columns, "first": first, "second": second, "times": counts}
        )


def _rewrite_blocks(
    batches: Iterator[pa.RecordBatch], window: int, round_no: int
) -> Iterator[pa.RecordBatch]:
    for row in _iter_rows(batches):
        block = _deserialize_block(row, window).rewritten(
            round_no, *_read_lookup_results(row).reshape(2, -1)
        )
        if block.is_open.any():
            serialized = _serialize_block(
                block, row["row_keys"].values, row["bounds"].values
            )
            yield serialized.append_column("block", pa.repeat(row["block"], 1))


def _list_windows(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for row in _iter_rows(batches):
        block = _deserialize_block(row, window)
        positions, (high, low) = (
            np.flatnonzero(block.is_open).astype(np.int32),
            block.signatures(),
        )
        yield pa.record_batch(
            {
                "block": pa.repeat(row["block"], len(positions)),
                "place": positions,
                "high": high,
                "low": low,
            }
        )


def _removed_spans(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Drop candidate windows with a unique signature and merge the rest into maximal word spans per text."""
    for row in _iter_rows(batches):
        is_candidate = _read_open_window_mask(row)
        bounds = row["bounds"].values.to_numpy()
        is_candidate[_read_lookup_results(row)] = False
        positions = np.flatnonzero(is_candidate)
        text_indices = np.searchsorted(bounds, positions, "right") - 1
        starts = (positions - bounds[text_indices]).astype(np.int32)
        is_span_start = is_run_start(text_indices) | (
            np.diff(positions, prepend=0) > window
        )
        spans = pa.StructArray.from_arrays(
            [starts[is_span_start], starts[np.roll(is_span_start, -1)] + window],
            ["start", "end"],
        )
        matched_indices, span_offsets = np.unique(
            text_indices[is_span_start], return_index=True
        )
        spans_by_text = pa.ListArray.from_arrays(
            np.append(span_offsets, len(spans)).astype(np.int32), spans
        )
        yield pa.record_batch(
            {
                "row_key": row["row_keys"].values.take(matched_indices),
                "removed_spans": spans_by_text,
            }
        )


def _pack_results_by_block(results: DataFrame) -> DataFrame:
    """Concatenate each block's result columns into one binary value. A block has at most one result per word."""

    def pack(table: pa.Table) -> pa.Table:
        values = np.concatenate(table.drop_columns("block").columns, dtype=np.int64)
        return pa.table({"block": table["block"][:1], "answers": [values.tobytes()]})

    return results.groupBy("block").applyInArrow(pack, "block bigint, answers binary")


def _join_block_results(blocks: DataFrame, block_results: DataFrame) -> DataFrame:
    # Use a sort-merge join: each block needs only its own results, so broadcasting is never worthwhile.
    return blocks.join(block_results.hint("merge"), "block", "left")


def assign_phrase_ids(phrases: DataFrame, round_no: int) -> DataFrame:
    """Return (block, slot, name) for each row whose phrase occurs at least twice in the corpus.

    The phrase id, ``name``, is the smallest row id for that phrase, so distinct phrases never collide.
    """
    phrase_window = Window.partitionBy("first", "second")
    with_row_ids = phrases.withColumn(
        "number", F.monotonically_increasing_id() + ((round_no + 1) << _NAME_BITS)
    )
    with_phrase_ids = with_row_ids.withColumns(
        {
            "name": F.min("number").over(phrase_window),
            "total": F.sum("times").over(phrase_window),
        }
    )
    return with_phrase_ids.filter(F.col("total") > 1).select("block", "slot", "name")


def _find_repeated_spans(texts: DataFrame, window: int, rounds: int) -> DataFrame:
    """Return a materialized (row_key, removed_spans) table for the texts that contain a duplicate window."""
    spark = texts.sparkSession
    with workspace(spark) as materialize, latest_table(spark) as checkpoint:
        word_blocks = texts.mapInArrow(
            partial(_build_word_blocks, window=window), _BLOCK_SCHEMA
        )
        blocks = checkpoint(
            word_blocks.withColumn("block", F.monotonically_increasing_id())
        )
        for round_no in range(rounds):
            list_phrases, rewrite_blocks = (
                partial(func, window=window, round_no=round_no)
                for func in (_list_phrases, _rewrite_blocks)
            )
            phrase_ids = assign_phrase_ids(
                blocks.drop("levels").mapInArrow(list_phrases, _PHRASE_SCHEMA), round_no
            )
            with scratch_tables(spark) as materialize_temp:
                blocks = checkpoint(
                    _join_block_results(
                        blocks, materialize_temp(_pack_results_by_block(phrase_ids))
                    ).mapInArrow(rewrite_blocks, blocks.schema)
                )

        # The aggregation also returns the location of each unique signature, so frequent ones are never joined back.
        by_signature = blocks.mapInArrow(
            partial(_list_windows, window=window), _WINDOW_SCHEMA
        ).groupBy("high", "low")
        counts = by_signature.agg(
            F.count("*").alias("count"),
            *(F.max(name).alias(name) for name in ("block", "place"))
        )
        unique_windows = materialize(
            _pack_results_by_block(
                counts.filter(F.col("count") == 1).select("block", "place")
            )
        )
        blocks_with_results = _join_block_results(
            blocks.drop("sequence", "levels"), unique_windows
        )
        return stored_table(
            blocks_with_results.mapInArrow(
                partial(_removed_spans, window=window), _SPAN_SCHEMA
            ).distinct()
        )


def _remove_word_spans(words: Column, removed_spans: Column) -> Column:
    def slice_words(gap: Column) -> Column:
        starts = F.array_repeat(gap["start"], gap["end"] - gap["start"])
        return F.transform(starts, lambda start, offset: words[start + offset])

    kept_words = F.when(
        F.size(removed_spans) > 0,
        F.flatten(F.transform(gaps(removed_spans, F.size(words)), slice_words)),
    ).otherwise(words)
    return F.struct(
        F.size(words).cast("long").alias("n_words"),
        removed_spans.alias("removed_spans"),
        total_length(removed_spans).alias("n_removed"),
        F.concat_ws(" ", kept_words).alias("kept_text"),
    )


def remove_repeated_words(
    docs: DataFrame, window: int = 35, rounds: int | None = None
) -> DataFrame:
    """Remove every sequence of ``window`` words that occurs more than once in the corpus.

    Adds or overwrites ``n_words``, ``removed_spans`` (maximal word spans), ``n_removed`` and ``kept_text`` (the
    remaining words, joined by spaces). Words are compared exactly, ignoring whitespace. ``rounds`` defaults to the
    number needed for a typical symbol's context to fill a window; its value never affects the result.

    Duplicates may overlap or occur within one document, but never span documents. All occurrences are removed, so
    no tie-breaking is needed: duplicate texts and rows lose all their words. Nothing is removed from texts that are
    null, empty or shorter than ``window``. Each text is compressed by a single task, regardless of length. Ids may
    be null or duplicated, and empty input produces empty output.
    """
    if window < 1 or not (rounds is None or 1 <= rounds < 1 << 63 - _NAME_BITS):
        raise ValueError("a window needs a word, and there may be 1 to 63 rounds")
    # Each round makes symbols a third longer, and a context is about eight symbols wide.
    rounds = rounds or max(1, round(math.log(window / 8, 4 / 3)))
    spans = _find_repeated_spans(
        docs.select(row_key().alias("row_key"), text_or_empty().alias("text")),
        window,
        rounds,
    )
    removed_spans = F.coalesce("removed_spans", F.array())
    result = bind_once(
        extract_words(text_or_empty()),
        lambda words: _remove_word_spans(words, removed_spans),
    )
    return with_struct_fields(join_results(docs, row_key(), spans), result)

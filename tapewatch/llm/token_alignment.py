"""Token alignment between two tokenizers, with corpus-wide link counts computed by external merge sort.

``align_tokens`` is a projection. ``with_link_counts`` then needs the corpus-wide count of every id pair in every
document, which is about one record per six bytes of text. These records never become individual Spark rows:

1. Tasks radix-partition them by B id into sorted runs, compressed with zstd and written to shared storage.
2. K-way heap merges count each pair. Each merge has a bounded fan-in, and totals are merged repeatedly
   until each partition has a single run of totals, whose size is bounded by the two vocabularies.
3. Each group of runs is merged again with those totals. In B-major order, the maximum count for a B id is
   known before its records are read, so their per-document contributions can be streamed out.

Frequent pairs are therefore aggregated locally, which avoids skew: no task sees more than a few runs' worth of a pair.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapewatch.llm import spill_runs
from tapewatch.llm.frames import (
    join_results,
    unique_column_name,
    text_or_empty,
    with_struct_fields,
    workspace,
)
from tapewatch.llm.packed import iter_block_slices
from tapewatch.llm.token_links import ALIGNMENT_SCHEMA, Aligner, TokenizerPair
from tapewatch.settings import estimate_task_count
from tapewatch.sources.storage import stored_table

# Number of records a task sorts in memory (24 bytes each), and the average number of runs per merge.
RUN_RECORDS = 1 << 21
FAN_IN = 32

_TEXT_BATCH_BYTES = 1 << 20


def align_tokens(docs: DataFrame, tokenizers: TokenizerPair) -> DataFrame:
    """Add or overwrite the alignment columns ``n_a``, ``n_b``, ``n_groups``, ``n_links``, ``groups`` and ``pairs``.

    Both tokenizers encode the text with a leading space. A group ends at each token boundary they share;
    ``groups`` lists the token ids in the format ``a1,a2|b1;a3|b2,b3``. A link is an A token and a B token that overlap
    by at least one byte, and ``pairs`` holds the link count for each id pair, packed as ``spill_runs.PAIR_COUNT_DTYPE``.

    A text produces no tokens if it is null or empty, or if either tokenizer fails to reproduce it byte for byte. Long texts
    are aligned in full. Rows are aligned independently: duplicate rows get equal results, and empty input produces empty output.
    """
    # The broadcast is the size of the two tokenizer files. Built-in containers can be unpickled without this package.
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        {"files": vars(tokenizers)}
    )

    @F.arrow_udf(ALIGNMENT_SCHEMA)
    def alignment(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        # Workers reuse broadcast values across tasks, so storing the aligner here preserves its word cache.
        if "aligner" not in broadcast_state.value:
            broadcast_state.value["aligner"] = Aligner(
                TokenizerPair(**broadcast_state.value["files"])
            )
        for texts in batches:
            for block_slice in iter_block_slices(texts, _TEXT_BATCH_BYTES):
                yield broadcast_state.value["aligner"].align(texts[block_slice])

    return with_struct_fields(docs, alignment(text_or_empty().cast("binary")))


def _merge(blocks: DataFrame, merge_func: Callable, schema: str) -> DataFrame:
    partitioned = blocks.repartition(estimate_task_count(blocks), "part", "merge")
    return partitioned.sortWithinPartitions("part", "merge", "first").mapInArrow(
        merge_func, schema
    )


def _merge_bucket_id(n_merges: int) -> Column:
    return F.pmod(F.xxhash64("run"), F.lit(n_merges))


def with_link_counts(
    aligned: DataFrame, run_records: int = RUN_RECORDS, fan_in: int = FAN_IN
) -> DataFrame:
    """Add or overwrite ``n_best`` and ``count_sum``, and drop the ``pairs`` column produced by ``align_tokens``.

    A link's count is the number of links in the whole table with the same id pair. ``count_sum`` is the sum of the counts
    of a row's links, and ``n_best`` is the number of those links with the maximum count for their B id, including ties.
    ``run_records`` and ``fan_in`` never affect the result.

    Rows are identified by position, so document ids are ignored and duplicate rows are counted separately. Rows with
    null or empty ``pairs`` get zeros, and empty input produces empty output. The input is materialized, so drop
    any unneeded wide columns first.
    """
    if run_records < 1 or fan_in < 2:
        raise ValueError("a run needs a record, and a merge two runs")
    spill, count_pairs, sum_contributions = (
        partial(func, run_records=run_records)
        for func in (spill_runs.spill, spill_runs.count_pairs, spill_runs.credit_rows)
    )
    row_id_col = unique_column_name(aligned, "row")
    with workspace(aligned.sparkSession) as materialize:
        rows = materialize(
            aligned.withColumn(row_id_col, F.monotonically_increasing_id())
        )
        records = rows.select(F.col(row_id_col).alias("row"), "pairs").filter(
            F.col("pairs").isNotNull()
        )
        runs = materialize(records.mapInArrow(spill, spill_runs.BLOCK_SCHEMA))

        merges_per_level = [
            max(1, math.ceil(runs.select("run").distinct().count() / fan_in))
        ]
        while merges_per_level[-1] > 1:
            merges_per_level.append(math.ceil(merges_per_level[-1] / fan_in))
        totals = runs
        for n_merges in merges_per_level:
            totals = materialize(
                _merge(
                    totals.withColumn("merge", _merge_bucket_id(n_merges)),
                    count_pairs,
                    spill_runs.BLOCK_SCHEMA,
                )
            )

        replicated_totals = totals.withColumn(
            "merge", F.explode(F.sequence(F.lit(0), F.lit(merges_per_level[0] - 1)))
        )
        blocks = runs.withColumn("merge", _merge_bucket_id(merges_per_level[0])).union(
            replicated_totals
        )
        contributions_by_row = _merge(
            blocks, sum_contributions, spill_runs.CREDIT_SCHEMA
        ).groupBy("row")
        sums = contributions_by_row.agg(
            F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum")
        )
        rows_with_counts = join_results(
            rows.drop("pairs"), F.col(row_id_col), sums
        ).drop(row_id_col)
        return stored_table(
            rows_with_counts.withColumns(
                {name: F.coalesce(name, F.lit(0)) for name in sums.columns[1:]}
            )
        )

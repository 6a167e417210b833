"""An incremental suffix array, organized into levels using the logarithmic method (Bentley and Saxe, 1980).

The arrays are sparse: of the suffixes that start within a window of ``min_length`` bytes, only the
minimizer is indexed (Grabowski and Raniszewski, 2015), which is enough to find every match of that length.
Each entry stores a prefix of its suffix, so sorting and scanning never need to reread the texts.

A level is a Parquet table, bucketed and sorted by that prefix. Scanning a new batch against a level and
merging two levels are therefore shuffle-free merge joins. Levels with the same number of batches are merged,
so there are O(log n) levels and each entry is rewritten O(log n) times.
"""

import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tapewatch.llm.frames import row_key, text_or_empty
from tapewatch.llm.packed import GOLDEN, flatten_bytes, sliding_uint64, is_run_start
from tapewatch.llm.repeats import group_windows_by_anchor
from tapewatch.sources.storage import (
    Location,
    ManagedFolder,
    session_settings,
    stored_table,
)

# The range of consecutive windows that share a minimizer suffix, and the suffix's offset within that range.
_LOCATION_SCHEMA = "struct<row_key:binary,start:int,windows:int,times:int,lead:int>"
_SUFFIX_SCHEMA = f"prefix binary, place {_LOCATION_SCHEMA}, tied boolean"
_LEVEL_SCHEMA = f"{_SUFFIX_SCHEMA}, heads_tie boolean"

_BLOCK_BYTES = 1 << 20

# Maximum entries per batch (which bounds the shuffle size) and per bucket of a batch (which one task sorts).
BATCH_ENTRIES = 1 << 34
BUCKET_ENTRIES = 1 << 20

# Split even a small corpus into this many batches, to keep shuffle files to a fraction of the index size.
_MIN_BATCHES = 4


def sort_depth(min_length: int) -> int:
    """Return the number of prefix bytes stored per entry. Longer prefixes mean fewer false positives but more entries."""
    return max(1, min_length // 4)


def index_layout(
    total_bytes: int, min_length: int, min_buckets: int, batches: int | None = None
) -> tuple[int, int]:
    """Return the batch and bucket counts for indexing ``total_bytes`` of text, using ``batches`` if provided."""
    if min_length < 1 or (batches is not None and batches < 1):
        raise ValueError("min_length and batches must be positive")
    # With w candidate suffixes per window, the expected minimizer density is 2 / (w + 1).
    estimated_entries = 2 * total_bytes / (min_length - sort_depth(min_length) + 2)
    batches = batches or max(_MIN_BATCHES, ceil(estimated_entries / BATCH_ENTRIES))
    return batches, max(min_buckets, ceil(estimated_entries / batches / BUCKET_ENTRIES))


def _minimizers(block: np.ndarray, length: int, depth: int) -> np.ndarray:
    """Return the start of each window's minimizer: the lowest-hash suffix with at least ``depth`` bytes in the window."""
    ngrams = sliding_uint64(block)[: len(block) - depth + 1] << 8 * max(0, 8 - depth)
    min_keys = (ngrams * GOLDEN) >> 32 << 32 | np.arange(len(ngrams), dtype=np.uint64)
    n_covered, n_candidates = 1, length - depth + 1
    while step := min(n_covered, n_candidates - n_covered):
        min_keys = np.minimum(min_keys[:-step], min_keys[step:])
        n_covered = n_covered + step
    return min_keys.astype(np.int32)


def _block_suffix_arrays(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    depth = sort_depth(length)
    for batch in batches:
        data, offsets = flatten_bytes(batch["text"])
        for block_start in range(0, len(data) - length + 1, _BLOCK_BYTES):
            block = data[block_start : block_start + _BLOCK_BYTES + length - 1]
            relative_offsets = offsets - block_start
            anchors = _minimizers(block, length, depth)
            rows, starts, window_counts, occurrences = group_windows_by_anchor(
                block, anchors, relative_offsets, length
            )
            prefixes = sliding_window_view(block, depth)[anchors[starts]].view(
                f"S{depth}"
            )[:, 0]
            order = np.argsort(prefixes)
            is_group_start = is_run_start(prefixes[order])
            is_duplicate = ~(is_group_start & np.roll(is_group_start, -1)) | (
                occurrences[order] > 1
            )
            int_fields = {
                "start": starts - relative_offsets[rows],
                "windows": window_counts,
                "times": occurrences,
                "lead": anchors[starts] - starts,
            }
            fields = [
                batch["row_key"].take(rows[order]),
                *(value[order].astype(np.int32) for value in int_fields.values()),
            ]
            yield pa.record_batch(
                {
                    "prefix": pa.array(
                        prefixes[order], pa.binary(depth), mask=~is_group_start
                    ).cast(pa.binary()),
                    "place": pa.StructArray.from_arrays(
                        fields, ["row_key", *int_fields]
                    ),
                    "tied": is_duplicate,
                }
            )


def sample_suffixes(docs: DataFrame, min_length: int) -> DataFrame:
    """Return the suffixes to index, sorted within each 1 MiB block of text.

    When suffixes in a block share a ``prefix``, only the first keeps it and represents the group. This limits
    skew: a passage that appears in every document adds at most one entry per block to its bucket.
    """
    texts = docs.select(row_key().alias("row_key"), text_or_empty().alias("text"))
    return texts.mapInArrow(
        partial(_block_suffix_arrays, length=min_length), _SUFFIX_SCHEMA
    )


class SuffixIndex:
    """A suffix index in a shared folder, either new or reopened from an earlier run. Supports one writer at a time.

    A batch is committed once its manifest is written, so a failed batch can safely be retried. Levels
    superseded by a merge are deleted only if this run wrote them.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        min_length: int = 200,
        buckets: int | None = None,
    ):
        if min_length < 1:
            raise ValueError("min_length must be positive")
        self._spark = spark
        self._folder = folder
        self.min_length = min_length
        self._own: dict[str, ManagedFolder] = {}
        buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        self._state = {
            "min_length": min_length,
            "buckets": buckets,
            "levels": [],
            "matches": [],
        }
        if manifests := Location(spark, f"{folder}/manifests").names():
            self._state = Location(
                spark, f"{folder}/manifests/{max(manifests)}"
            ).read_json()
        if self._state["min_length"] != min_length:
            raise ValueError(
                f"{folder} was built for matches of {self._state['min_length']} bytes"
            )

    @property
    def level_sizes(self) -> list[int]:
        """The number of batches in each level, largest first."""
        return [size for _, size in self._state["levels"]]

    def add(self, suffixes: DataFrame) -> None:
        """Merge equal-sized levels, then sort a batch's materialized ``sample_suffixes`` and scan them against every level.

        Compaction is deferred until the next batch is added, because only scans benefit from it.
        """
        levels = list(self._state["levels"])
        with session_settings(
            self._spark, {"spark.sql.legacy.bucketedTableScan.outputOrdering": "true"}
        ):
            while len(levels) > 1 and levels[-2][1] == levels[-1][1]:
                (older_level, size), (newer_level, _) = levels[-2:]
                levels[-2:] = [
                    (
                        self._write_level(self._merged(older_level, newer_level)),
                        2 * size,
                    )
                ]
            level_name = self._write_level(self._sorted(suffixes))
            matches_folder = self._new_folder("matches")
            stored_table(
                self._matches_of(suffixes, level_name, dict(levels)),
                f"{self._folder}/{matches_folder}",
            )
        state = {
            **self._state,
            "levels": [*levels, (level_name, 1)],
            "matches": [*self._state["matches"], matches_folder],
        }
        Location(
            self._spark, f"{self._folder}/manifests/{len(state['matches']):010d}.json"
        ).publish_json(state)
        self._state = state
        for stale_folder in self._own.keys() - {
            *state["matches"],
            *dict(state["levels"]),
        }:
            self._own.pop(stale_folder).remove()

    def matches(self) -> DataFrame:
        """Return the location of every suffix that shares its indexed prefix with another. May contain duplicates."""
        paths = [f"{self._folder}/{name}" for name in self._state["matches"]]
        return (
            self._spark.read.schema(f"place {_LOCATION_SCHEMA}")
            .parquet(*paths)
            .select("place.*")
        )

    def _sorted(self, suffixes: DataFrame) -> DataFrame:
        prefix_window = Window.partitionBy("prefix").orderBy("place")
        partitioned = suffixes.filter(F.col("prefix").isNotNull()).repartition(
            self._state["buckets"], "prefix"
        )
        is_group_start = F.row_number().over(prefix_window) == 1
        return partitioned.withColumns(
            {
                "tied": ~is_group_start
                | F.lead("tied").over(prefix_window).isNotNull(),
                "heads_tie": is_group_start,
            }
        )

    def _matches_of(
        self, suffixes: DataFrame, name: str, levels: Iterable[str]
    ) -> DataFrame:
        matches = (
            suffixes.filter("tied")
            .select("place")
            .union(self._read_level(name).filter("tied").select("place"))
        )
        for level in levels:
            matches = matches.union(
                self._scan(level, name, "inner").select(
                    F.explode(F.array("older", "newer"))
                )
            )
        return matches

    def _merged(self, older_level: str, newer_level: str) -> DataFrame:
        # Matches have already been recorded, so one representative suffix per prefix is enough.
        entries = self._scan(older_level, newer_level, "full").select(
            "prefix", F.coalesce("older", "newer").alias("place")
        )
        return entries.withColumns({"tied": F.lit(False), "heads_tie": F.lit(True)})

    def _scan(self, older_level: str, newer_level: str, how: str) -> DataFrame:
        def read_entries(name: str, alias: str) -> DataFrame:
            return (
                self._read_level(name)
                .filter("heads_tie")
                .select("prefix", F.col("place").alias(alias))
            )

        return read_entries(older_level, "older").join(
            read_entries(newer_level, "newer").hint("merge"), "prefix", how
        )

    def _new_folder(self, prefix: str) -> str:
        folder = ManagedFolder(self._spark, self._folder, prefix)
        self._own[folder.name] = folder
        return folder.name

    def _write_level(self, entries: DataFrame) -> str:
        name = self._new_folder("level")
        writer = entries.write.bucketBy(self._state["buckets"], "prefix").sortBy(
            "prefix"
        )
        with self._table_name() as table:
            writer.saveAsTable(
                table, "parquet", path=f"{self._folder}/{name}", compression="zstd"
            )
        return name

    def _read_level(self, name: str) -> DataFrame:
        bucket_spec = f"CLUSTERED BY (prefix) SORTED BY (prefix) INTO {self._state['buckets']} BUCKETS"
        with self._table_name() as table:
            statement = f"CREATE TABLE {table} ({_LEVEL_SCHEMA}) USING parquet {bucket_spec} LOCATION {{path}}"
            self._spark.sql(statement, path=f"{self._folder}/{name}")
            return self._spark.table(table)

    @contextmanager
    def _table_name(self) -> Iterator[str]:
        """Yield a temporary table name and drop the table on exit.

        Spark supports bucketing only through its catalog. Dropping an external table does not delete its files.
        """
        table = f"suffix_level_{uuid.uuid4().hex}"
        try:
            yield table
        finally:
            self._spark.sql(f"DROP TABLE IF EXISTS {table}")

"""Ordered window operations over groups that may be heavily skewed.

A window partitioned by symbol sends the busiest symbol through a single task. Here such a hot
group is split into consecutive ranges that are processed independently, and one summary row per
range provides the partial aggregates that later ranges need.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tapewatch.operators.execution import with_columns_evaluated_once
from tapewatch.settings import SKEW_THRESHOLD_ROWS, estimate_task_count
from tapewatch.sources.storage import checkpoint

RANGE = "range_no"

# Ranges are much smaller than a task's share of the rows, so hash partitioning balances the load.
_RANGES_PER_TASK = 8
_SAMPLES_PER_RANGE = 32


@dataclass(frozen=True)
class Cuts:
    """Range boundaries for the hot groups of a table.

    ``table`` has one row per hot group, with the sorted start positions of its ranges.
    It holds at most about eight positions per cluster task, regardless of data size.
    ``has_copies`` is true when a row has so many duplicates that no boundary can make its range small.
    """

    keys: Sequence[str]
    order: Sequence[str]
    table: DataFrame
    most_per_group: int
    has_copies: bool

    def separate(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into the rows of hot groups and all remaining rows."""
        hot_keys = F.broadcast(self.table.select(*self.keys))
        return df.join(hot_keys, list(self.keys), "left_semi"), df.join(
            hot_keys, list(self.keys), "left_anti"
        )

    def assign(self, df: DataFrame) -> DataFrame:
        """Add ``RANGE``: the zero-based range index within a hot group, or null for all other groups."""
        position = F.struct(*self.order)
        assigned_df = df.join(F.broadcast(self.table), list(self.keys), "left")
        assigned_df = assigned_df.withColumn(
            RANGE, F.when(F.col("_starts").isNotNull(), 0)
        )
        # Binary search, unrolled so that it stays within Spark's codegen.
        for bit in reversed(range(self.most_per_group.bit_length())):
            candidate = F.col(RANGE) + (1 << bit)
            boundary_reached = F.get("_starts", candidate - 1) <= position
            assigned_df = assigned_df.withColumn(
                RANGE, F.when(boundary_reached, candidate).otherwise(F.col(RANGE))
            )
        # Without this optimizer barrier, a filter on the range would inline every step into the next.
        return with_columns_evaluated_once(
            assigned_df.drop("_starts"), **{RANGE: F.col(RANGE)}
        )

    def merged(self, min_ranges: int) -> "Cuts":
        """Merge up to four adjacent ranges into one, provided the group keeps at least ``min_ranges`` ranges."""
        stride = F.greatest(
            F.least(F.floor((F.size("_starts") + 1) / min_ranges), F.lit(4)), F.lit(1)
        )
        boundaries_df = checkpoint(
            self.table.withColumn(
                "_starts", F.filter("_starts", lambda _, i: (i + 1) % stride == 0)
            )
        )
        return replace(
            self,
            table=boundaries_df,
            most_per_group=boundaries_df.agg(F.max(F.size("_starts"))).first()[0],
        )

    def last_ranges(self) -> DataFrame:
        """Return the keys and highest ``RANGE`` of each hot group."""
        return self.table.select(*self.keys, F.size("_starts").alias(RANGE))


def find_range_boundaries(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> Cuts | None:
    """Find range boundaries for groups larger than one task's share of the rows, or None if there are none.

    Sampling only affects where the boundaries fall: every row belongs to exactly one range.
    """
    total_rows = df.count()
    skew_threshold = max(
        SKEW_THRESHOLD_ROWS.of(df.sparkSession), total_rows // estimate_task_count(df)
    )
    if total_rows <= skew_threshold:
        return None
    rows_per_range = max(1, skew_threshold // _RANGES_PER_TASK)
    stride = min(_SAMPLES_PER_RANGE, rows_per_range)
    group_window = Window.partitionBy(*keys)
    boundaries_df = checkpoint(
        df.select(*keys, F.struct(*order).alias("_position"))
        .sample(fraction=stride / rows_per_range, seed=0)
        .withColumn("_sampled", F.count("*").over(group_window))
        .withColumn(
            RANGE,
            F.floor(
                (F.row_number().over(group_window.orderBy("_position")) - 1) / stride
            ),
        )
        .filter((F.col("_sampled") > _RANGES_PER_TASK * stride) & (F.col(RANGE) > 0))
        .groupBy(*keys, RANGE)
        .agg(F.min("_position").alias("_start"))
        .groupBy(*keys)
        .agg(
            F.sort_array(F.collect_set("_start")).alias("_starts"),
            F.count("*").alias("_wanted"),
        )
    )
    max_boundaries, has_duplicates = boundaries_df.agg(
        F.max(F.size("_starts")), F.max(F.size("_starts") < F.col("_wanted"))
    ).first()
    return (
        Cuts(keys, order, boundaries_df.drop("_wanted"), max_boundaries, has_duplicates)
        if max_boundaries
        else None
    )


def with_preceding_sums(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    values: dict[str, Column],
    distinct: bool = False,
) -> DataFrame:
    """Add the sum of each value over the preceding rows of the group, 0 for the first row.

    With no ``keys`` the whole table is one group. ``distinct`` deduplicates the rows first.
    """

    def null_safe_add(*terms: Column) -> Column:
        return sum(F.coalesce(term, F.lit(0)) for term in terms)

    return _aggregate_preceding_rows(
        df, keys, order, values, distinct, F.sum, null_safe_add
    )


def with_preceding_max(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    values: dict[str, Column],
    distinct: bool = False,
) -> DataFrame:
    """Like ``with_preceding_sums``, but add the maximum preceding value, or null if there is none."""
    return _aggregate_preceding_rows(
        df, keys, order, values, distinct, F.max, F.greatest
    )


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    output_column: str,
    first: int = 1,
    distinct: bool = False,
) -> DataFrame:
    """Number the rows of each group in ascending ``order``."""
    numbered_df = with_preceding_sums(
        df, keys, order, {output_column: F.lit(1)}, distinct
    )
    return numbered_df.withColumn(output_column, F.col(output_column) + first)


def with_rank(
    df: DataFrame,
    keys: Sequence[str],
    value: Column,
    tiebreaker: str,
    output_column: str,
) -> DataFrame:
    """Rank the rows of each group from 1 by ``value`` descending, then by ``tiebreaker``."""
    checkpointed_df = checkpoint(df.withColumn("_descending", -value))
    return with_row_number(
        checkpointed_df, keys, ["_descending", tiebreaker], output_column
    ).drop("_descending")


def _aggregate_preceding_rows(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    values: dict[str, Column],
    distinct: bool,
    aggregate: Callable[[Column], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    def build_window_columns(
        window: WindowSpec, get_carryover: Callable[[str], Column]
    ) -> dict[str, Column]:
        return {
            name: combine(aggregate(value).over(window), get_carryover(name))
            for name, value in values.items()
        }

    def maybe_deduplicate(df: DataFrame, partition_keys: Sequence[str]) -> DataFrame:
        # Partition by the window's keys so that deduplication and the window share one shuffle.
        return (
            df.repartition(*partition_keys).dropDuplicates([*partition_keys, *order])
            if distinct
            else df
        )

    if not keys:
        df = checkpoint(
            df.repartitionByRange(*order).withColumn(RANGE, F.spark_partition_id())
        )
    elif boundaries := find_range_boundaries(df, keys, order):
        df = boundaries.assign(
            df.dropDuplicates([*keys, *order])
            if distinct and boundaries.has_copies
            else df
        )
    else:
        return maybe_deduplicate(df, keys).withColumns(
            build_window_columns(
                _preceding_rows_window(keys, order), lambda _: F.lit(None)
            )
        )

    range_keys = [*keys, RANGE]
    ranged_df = (
        df.filter(F.col(RANGE).isNotNull())
        .withColumns(values)
        .select(*range_keys, *order, *values)
    )
    summaries = (ranged_df.distinct() if distinct else ranged_df).groupBy(*range_keys)
    summaries = summaries.agg(*(aggregate(F.col(name)).alias(name) for name in values))
    # This window spans a whole group, but only reads range summaries: a few rows per cluster task.
    carryover_columns = (
        aggregate(F.col(name))
        .over(_preceding_rows_window(keys, [RANGE]))
        .alias(f"_{name}")
        for name in values
    )
    joined_df = maybe_deduplicate(df, range_keys).join(
        F.broadcast(summaries.select(*range_keys, *carryover_columns)),
        range_keys,
        "left",
    )
    result_df = joined_df.withColumns(
        build_window_columns(
            _preceding_rows_window(range_keys, order), lambda name: F.col(f"_{name}")
        )
    )
    return result_df.drop(RANGE, *(f"_{name}" for name in values))


def _preceding_rows_window(keys: Sequence[str], order: Sequence[str]) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )

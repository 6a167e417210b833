"""Sharding by rendezvous hashing: each key is scored against every shard and assigned to the highest-scoring one.

A score depends only on the key, the shard ID and the shard's weight. Adding a shard therefore moves records only
into that shard, and removing a shard moves only its own records (Thaler and Ravishankar, 1998).
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapewatch.functions.arrays import bind_once
from tapewatch.llm.frames import unique_column_name
from tapewatch.sources.storage import stored_table

# monotonically_increasing_id() stores the partition ID above this many low-order bits.
_PARTITION_SHIFT = 33


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """Return the shard ID for a key. Shard i receives keys in proportion to ``weights[i]``; 0 disables it.

    Keys are hashed as strings, so their data type may change. All null keys go to the same shard.
    """
    if not any(weights) or min(weights) < 0:
        raise ValueError("weights must not be negative, and one must be positive")

    def compute_scores(key_hash: Column) -> Column:
        def score_shard(weight: Column, shard: Column) -> Column:
            uniform = (
                F.shiftrightunsigned(F.xxhash64(key_hash, shard), 12) + 0.5
            ) / float(1 << 52)
            return F.try_divide(F.log(uniform), weight)

        return F.transform(F.lit([float(weight) for weight in weights]), score_shard)

    shard_scores = bind_once(F.xxhash64(key.cast("string")), compute_scores)
    return bind_once(
        shard_scores, lambda scores: F.array_position(scores, F.array_max(scores)) - 1
    ).cast("int")


def assign_shards(
    df: DataFrame, key: str, weights: Sequence[float], tie_break: Sequence[str] = ()
) -> DataFrame:
    """Add or overwrite the columns ``shard`` and ``slot``, the zero-based row number within the shard.

    Slots are ordered by a hash of the key, so a shard is read in a deterministic pseudorandom order. Rows with
    equal or null keys share a shard and get consecutive slots, ordered by the ``tie_break`` columns. Other
    columns do not affect the result, and empty input gives empty output.

    No shard or key has to fit in a single task: rows are range-partitioned, sorted and numbered within each
    partition, and the offsets come from one count per partition and shard.
    """
    partition_col, id_col, offset_col = (
        unique_column_name(df, name) for name in ("source_partition", "place", "offset")
    )
    sort_keys = [
        "shard",
        F.xxhash64(F.col(key).cast("string")),
        key,
        *tie_break,
        partition_col,
    ]
    sharded = df.withColumns(
        {
            "shard": rendezvous_shard(F.col(key), weights),
            partition_col: F.spark_partition_id(),
        }
    )
    sorted_df = sharded.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    indexed = stored_table(
        sorted_df.withColumn(id_col, F.monotonically_increasing_id()).drop(
            partition_col
        )
    )
    indexed = indexed.withColumn(partition_col, F.shiftright(id_col, _PARTITION_SHIFT))

    ranges = indexed.groupBy("shard", partition_col).agg(
        F.count("*").alias("size"), F.min(id_col).alias("first")
    )
    preceding_rows = F.sum("size").over(
        Window.partitionBy("shard").orderBy(partition_col)
    ) - F.col("size")
    # Safe to broadcast: sorted partitions overlap in at most one shard, so there are fewer rows than partitions + shards.
    offsets = F.broadcast(
        ranges.select(
            "shard", partition_col, (preceding_rows - F.col("first")).alias(offset_col)
        )
    )
    with_slots = indexed.join(offsets, ["shard", partition_col]).withColumn(
        "slot", F.col(id_col) + F.col(offset_col)
    )
    return with_slots.drop(partition_col, id_col, offset_col)


def write_shards(df: DataFrame, key: str, weights: Sequence[float], path: str) -> None:
    """Write ``df`` as Parquet, partitioned into ``shard=<number>`` directories. ``path`` must not exist.

    A large shard is written by multiple tasks, in files of roughly the session's advisory partition size. An
    existing ``shard`` column is overwritten, and empty input creates ``path`` with no partition directories.
    """
    sharded = df.withColumn("shard", rendezvous_shard(F.col(key), weights))
    sharded.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)

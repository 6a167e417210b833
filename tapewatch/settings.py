"""Size limits read from the Spark session config. They affect how work is partitioned, never the results."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Setting:
    """An integer session setting with a default."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# A group is skewed, and is split into ranges, if its row count exceeds both this and the per-task average.
SKEW_THRESHOLD_ROWS = Setting("spark.tapewatch.hotGroupRows", 500_000)

# Maximum rows and bytes in a broadcast lookup table. Larger tables use a shuffle join.
MAX_BROADCAST_ROWS = Setting("spark.tapewatch.broadcastRows", 500_000)
MAX_BROADCAST_BYTES = Setting("spark.tapewatch.broadcastBytes", 64 << 20)

# Maximum edges in a trade subgraph processed by one task. Larger subgraphs are split first.
MAX_EDGES_PER_TASK = Setting("spark.tapewatch.taskEdges", 1_000_000)

# Number of scenarios that a stress-test task holds in memory at a time.
SCENARIO_BLOCK_SIZE = Setting("spark.tapewatch.scenarioBlock", 4_096)

# Upper bound on the average number of scores per stress-test task after the books are repartitioned.
SCORES_PER_TASK = Setting("spark.tapewatch.taskScores", 500_000)

# Page size for output JSON arrays, such as a replay document's events or a community's accounts.
PAGE_ITEMS = Setting("spark.tapewatch.pageItems", 10_000)

# Average rows per micro-batch for the busiest task when replaying an archive to a job that maintains book state.
PLAYBACK_ROWS = Setting("spark.tapewatch.playbackRows", 1_000_000)


def estimate_task_count(df: DataFrame) -> int:
    """Estimate the task count for a CPU-bound stage, which AQE would coalesce into too few partitions.

    Uses one task per megabyte of the optimizer's size estimate, capped at the session's shuffle
    partition count, but always at least one per core.
    """
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if partitions <= cores:
        return cores
    estimated_mb = (
        int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())) >> 20
    )
    return max(cores, min(partitions, estimated_mb))

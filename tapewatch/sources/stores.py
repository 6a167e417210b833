"""Parquet sinks and tables that stay consistent across batch retries and job restarts."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tapewatch.sources.storage import Location, ManagedFolder

# A write is considered complete once it has a _SUCCESS marker, which some clusters disable by default.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}

# Number of batches after which an KeyedTable overwrites the same partition.
_NUM_PARTITION_SLOTS = 8


def find_latest_complete_folder(
    spark: SparkSession, parent: str, prefix: str
) -> str | None:
    """Return the last directory by name in ``parent`` that starts with ``prefix`` and has a _SUCCESS marker, if any."""
    names = sorted(
        (name for name in Location(spark, parent).names() if name.startswith(prefix)),
        reverse=True,
    )
    return next(
        (
            f"{parent}/{name}"
            for name in names
            if Location(spark, f"{parent}/{name}/_SUCCESS").exists()
        ),
        None,
    )


class IdempotentBatchSink:
    """Appends each micro-batch to a directory exactly once, for batch or streaming readers."""

    def __init__(self, spark: SparkSession, path: str, partition: str | None = None):
        self._spark = spark
        self._path = path
        self._partition = partition
        self._staged: ManagedFolder | None = None
        Location(spark, path).make_folder()

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Write to a hidden staging directory, then move the files into place. A retry moves only the remaining files.

        Files become visible in the partition order of ``df``.
        """
        spark = self._spark
        batch_prefix = f"{batch_id:010d}"
        staging_path = find_latest_complete_folder(
            spark, f"{self._path}/_staging", batch_prefix
        )
        if staging_path is None:
            # Only the latest batch is ever retried, so the previous batch's marker is no longer needed.
            if self._staged:
                self._staged.remove()
            self._staged = ManagedFolder(spark, f"{self._path}/_staging", batch_prefix)
            df.write.options(**SUCCESS_MARKER_OPTIONS).parquet(
                staging_path := self._staged.path, partitionBy=self._partition
            )
        for partition_dir in (
            Location(spark, staging_path).names() if self._partition else [""]
        ):
            Location(spark, f"{self._path}/{partition_dir}").make_folder()
            for name in sorted(
                Location(spark, f"{staging_path}/{partition_dir}").names(),
                key=lambda name: (len(name), name),
            ):
                target = Location(
                    spark, f"{self._path}/{partition_dir}/{batch_prefix}-{name}"
                )
                Location(spark, f"{staging_path}/{partition_dir}/{name}").move_to(
                    target
                )


class KeyedTable:
    """A merge-on-read table for one stream: batches write changed rows and readers take the latest per ``key``.

    Batches rotate through a fixed set of partitions, so the table does not grow with the number of batches. Each
    batch carries forward the current rows from the partition that the next one will overwrite. A batch never
    modifies its own input, so retries are idempotent, even after a failure mid-write.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = ("symbol",),
        schema: str | None = None,
    ):
        self._spark = spark
        self._path = path
        self._key = list(key)
        self._schema = schema and f"{schema}, batch_id bigint"

    def read(self) -> DataFrame:
        changes = self._changes(range(_NUM_PARTITION_SLOTS))
        if changes is None:
            raise FileNotFoundError(f"nothing has been stored at {self._path}")
        return self._latest(changes).drop("batch_id")

    def before(self, batch_id: int, keys: DataFrame | None = None) -> DataFrame | None:
        """Return the table state before ``batch_id``, optionally filtered to ``keys``, or None for the first batch."""
        changes = self._changes(range(batch_id + 1, batch_id + _NUM_PARTITION_SLOTS))
        if changes is None:
            return None
        return self._latest(
            changes if keys is None else changes.join(keys, self._key, "left_semi")
        ).drop("batch_id")

    def upsert(self, updates: DataFrame, batch_id: int) -> None:
        """Replace all rows for each key in ``updates``. Must be called for every batch.

        With no key columns, all rows are treated as sharing one key.
        """
        batch_id_col = F.lit(batch_id).cast("long")
        oldest_batch_id = batch_id + 1 - _NUM_PARTITION_SLOTS
        df = updates.withColumn("batch_id", batch_id_col)
        self._schema = df.schema
        if self._changes([oldest_batch_id]) is not None:
            current = self._latest(
                df.unionByName(self._changes(range(oldest_batch_id, batch_id)))
            )
            df = current.filter(
                F.col("batch_id").isin(oldest_batch_id, batch_id)
            ).withColumn("batch_id", batch_id_col)
        df.write.mode("overwrite").parquet(self._slot(batch_id))

    def _slot(self, batch_id: int) -> str:
        return f"{self._path}/slot={batch_id % _NUM_PARTITION_SLOTS}"

    def _changes(self, batch_ids: Iterable[int]) -> DataFrame | None:
        existing_slots = {
            f"{self._path}/{name}" for name in Location(self._spark, self._path).names()
        }
        slots = [slot for slot in map(self._slot, batch_ids) if slot in existing_slots]
        return self._spark.read.load(slots, "parquet", self._schema) if slots else None

    def _latest(self, changes: DataFrame) -> DataFrame:
        recency_rank = F.rank().over(
            Window.partitionBy(*self._key).orderBy(F.desc("batch_id"))
        )
        return changes.withColumn("_age", recency_rank).filter("_age = 1").drop("_age")


class PartitionedTable:
    """A partitioned Parquet table updated with Spark's dynamic partition overwrite.

    Spark deletes a partition just before moving its replacement into place. New rows are therefore staged first, so
    if a writer crashes in between, the next one can complete the commit. Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition: str,
        order: Sequence[str] = (),
    ):
        self._spark = spark
        self._path = path
        self._schema = schema
        self._partition = partition
        self._order = order

    def read(self) -> DataFrame:
        return self._spark.read.schema(self._schema).parquet(self._path)

    def read_for_update(self) -> DataFrame:
        """Read the table, first creating it if needed and completing any interrupted overwrite."""
        Location(self._spark, self._path).make_folder()
        for name in Location(self._spark, f"{self._path}/_pending").names():
            pending_path = f"{self._path}/_pending/{name}"
            ready_marker, done_marker = (
                Location(self._spark, f"{pending_path}/{marker}")
                for marker in ("_ready.json", "_done.json")
            )
            if ready_marker.exists() and not done_marker.exists():
                self._move_in(pending_path, ready_marker.read_json()["emptied"])
                done_marker.publish_json({})
        return self.read()

    def replace(self, df: DataFrame, partitions: Iterable[str | int]) -> None:
        """Overwrite the given ``partitions`` with ``df``, which may be derived from ``read_for_update``."""
        pending_dir = ManagedFolder(self._spark, f"{self._path}/_pending", "rows")
        self._write(df.hint("rebalance", self._partition), pending_dir.path)
        empty_partitions = sorted(
            {f"{self._partition}={value}" for value in partitions}
            - set(pending_dir.names())
        )
        Location(self._spark, f"{pending_dir.path}/_ready.json").publish_json(
            {"emptied": empty_partitions}
        )
        self._move_in(pending_dir.path, empty_partitions)
        pending_dir.remove()

    def _move_in(self, pending_path: str, empty_partitions: Sequence[str]) -> None:
        df = self._spark.read.schema(self._schema).parquet(pending_path)
        self._write(df, self._path)
        for name in empty_partitions:
            df.drop(self._partition).limit(0).write.mode("overwrite").parquet(
                f"{self._path}/{name}"
            )

    def _write(self, df: DataFrame, path: str) -> None:
        writer = df.sortWithinPartitions(self._partition, *self._order).write.mode(
            "overwrite"
        )
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            path, partitionBy=self._partition
        )

"""Persisted outputs of detection runs: alerts and detections."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapewatch.functions.numbers import MICROS_PER_DAY, utc_day
from tapewatch.operators.ranges import with_row_number
from tapewatch.sources.storage import Location, checkpoint
from tapewatch.sources.stores import IdempotentBatchSink

MAX_RETAINED_DETECTIONS = 1_000


def publish_alerts(alerts: DataFrame, path: str) -> DataFrame:
    """Append alerts not already stored at ``path`` and return the full table, which is also readable as a stream."""
    spark = alerts.sparkSession
    new_alerts = alerts
    if Location(spark, path).names():
        new_alerts = alerts.join(
            spark.read.schema(alerts.schema).parquet(path),
            ["book_id", "alert_type"],
            "left_anti",
        )
    new_alerts.write.mode("append").parquet(path)
    return spark.read.schema(alerts.schema).parquet(path)


class DetectionLog:
    """Detection records keyed by book and type, partitioned by day so time-range queries can prune partitions."""

    SCHEMA = (
        "book_id bigint, detection_type string, symbol string, detected_at timestamp, prob_spoofing double, "
        "avg_risk double, max_risk double, community_id string, ringleader string, day date"
    )
    KEY = ["book_id", "detection_type"]
    ORDER = ["detected_at", *KEY]
    # A streamed book's id is a hash, so lookups sort by symbol before book_id.
    SYMBOL_ORDER = ["detected_at", "symbol", "detection_type", "book_id"]

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._path = f"{folder}/detections"
        self._batches = IdempotentBatchSink(spark, self._path, partition="day")

    def append(self, records: DataFrame, batch_id: int) -> None:
        """Append a micro-batch of new records exactly once."""
        records_with_day = records.withColumn("day", utc_day(F.col("detected_at")))
        self._batches.append(records_with_day.hint("rebalance", "day"), batch_id)

    def upsert(self, records: DataFrame) -> None:
        """Insert or replace records, rewriting only the affected day partitions."""
        merged = records.withColumn("day", utc_day(F.col("detected_at")))
        if Location(self._spark, self._path).names():
            merged = checkpoint(merged)
            affected_days = [day for day, in merged.select("day").distinct().collect()]
            unchanged = (
                self._stored()
                .filter(F.col("day").isin(affected_days))
                .join(merged, self.KEY, "left_anti")
            )
            merged = checkpoint(merged.unionByName(unchanged))
        self._write(merged, "dynamic")

    def trim(self, max_records: int = MAX_RETAINED_DETECTIONS) -> None:
        """Retain only the latest ``max_records`` records."""
        self._write(
            checkpoint(
                self._stored().orderBy(*map(F.desc, self.ORDER)).limit(max_records)
            ),
            "static",
        )

    def read(
        self, since: Column | None = None, until: Column | None = None
    ) -> DataFrame:
        """Return records between ``since`` and ``until``. Both bounds are inclusive and optional."""
        records = self._stored()
        detected_at = F.col("detected_at")
        if since is not None:
            records = records.filter(
                (F.col("day") >= utc_day(since)) & (detected_at >= since)
            )
        if until is not None:
            records = records.filter(
                (F.col("day") <= utc_day(until)) & (detected_at <= until)
            )
        return records.drop("day")

    def hours_before_newest(self, hours: int) -> Column | None:
        """Return the latest detection time minus ``hours``, or None if the log is empty. Scans only the last day."""
        partition_names = Location(self._spark, self._path).names()
        if not partition_names:
            return None
        latest_partition = self._stored().filter(
            F.col("day") == max(partition_names).removeprefix("day=")
        )
        latest_micros = latest_partition.agg(
            F.unix_micros(F.max("detected_at"))
        ).first()[0]
        return F.timestamp_micros(F.lit(latest_micros - hours * MICROS_PER_DAY // 24))

    def lookup(
        self,
        since: Column | None,
        until: Column | None = None,
        limit: int | None = None,
        order: Sequence[str] = SYMBOL_ORDER,
    ) -> DataFrame:
        """Return records with ``since <= detected_at < until``, up to ``limit``, with a 1-based ``position``."""
        records = self.read(since, until)
        if until is not None:
            records = records.filter(F.col("detected_at") < until)
        if limit is not None:
            records = records.orderBy(*order).limit(limit)
        return with_row_number(records, [], order, "position").select(
            "position", *records.columns
        )

    def daily_lookups(self) -> DataFrame:
        """Compute ``lookup`` for every UTC day with records in one query plan. ``since`` is the start of each day."""
        midnight = F.timestamp_micros(F.unix_date("day").cast("long") * MICROS_PER_DAY)
        records = with_row_number(
            self._stored(), ["day"], self.SYMBOL_ORDER, "position"
        )
        return records.withColumn("since", midnight).drop("day")

    def history(self, since: Column | None = None, limit: int = 100) -> DataFrame:
        """Return the earliest ``limit`` records at or after ``since``, with a 1-based ``position``."""
        return self.lookup(since, limit=limit, order=self.ORDER).withColumn(
            "position", F.col("position").cast("int")
        )

    def _stored(self) -> DataFrame:
        return self._spark.read.schema(self.SCHEMA).parquet(self._path)

    def _write(self, records: DataFrame, mode: str) -> None:
        writer = (
            records.hint("rebalance", "day")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", mode)
        )
        writer.partitionBy("day").parquet(self._path)

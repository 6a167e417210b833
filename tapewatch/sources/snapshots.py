"""The shared book snapshot store, written by both batch runs over captured books and the live detector."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapewatch.functions.numbers import PRICE_TYPE
from tapewatch.operators.books import newest
from tapewatch.sources.storage import observed_checkpoint
from tapewatch.sources.stores import PartitionedTable

MAX_RETAINED_SNAPSHOTS = 100

# Default test market order volume for live books, which do not specify one.
LIVE_MARKET_ORDER_VOLUME = 100

CAPTURE, LIVE = "capture", "live"

# Sort order within a symbol, oldest first. On a timestamp tie, a live snapshot counts as newer.
SNAPSHOT_ORDER = ["snapshot_at", "source", "book_id"]

# Each trigger flags only a few symbols, so only a few buckets are rewritten.
_NUM_BUCKETS = 64

_SIDE_TYPE = f"array<struct<order_id:bigint,price:{PRICE_TYPE},volume:bigint>>"
_SCHEMA = (
    f"symbol string, source string, snapshot_at timestamp, book_id bigint, bids {_SIDE_TYPE}, asks {_SIDE_TYPE}, "
    "suspect_order_id bigint, orders_added bigint, orders_removed bigint, market_order_volume bigint, "
    "avg_risk double, bucket int"
)


def _symbol_bucket(symbol: Column) -> Column:
    return F.pmod(F.hash(symbol), F.lit(_NUM_BUCKETS))


class SnapshotStore:
    """Retains the latest ``keep`` snapshots per symbol, with all their orders. Older ones are deleted from disk.

    Writes are idempotent and order-independent, so a batch can safely be replayed.
    Concurrent writers are not supported.
    """

    def __init__(
        self, spark: SparkSession, path: str, keep: int = MAX_RETAINED_SNAPSHOTS
    ):
        self._table = PartitionedTable(spark, path, _SCHEMA, "bucket")
        self._keep = keep

    def add_captures(self, books: DataFrame) -> None:
        """Store the books returned by ``captures_to_books``."""
        source_columns = {
            "source": F.lit(CAPTURE),
            "snapshot_at": F.col("captured_at"),
            "avg_risk": F.lit(None),
        }
        self._add(books.withColumns(source_columns))

    def add_live(self, books: DataFrame) -> None:
        """Store the books from a detector's windows, with their ``avg_risk``. Their price levels have no order ids."""
        null_id = F.lit(None).cast("long")
        sides = {
            side: F.transform(side, lambda level: level.withField("order_id", null_id))
            for side in ("bids", "asks")
        }
        source_columns = {
            "source": F.lit(LIVE),
            "snapshot_at": F.col("window_start"),
            "book_id": null_id,
            "suspect_order_id": null_id,
        }
        self._add(
            books.withColumns(
                {
                    **sides,
                    **source_columns,
                    "market_order_volume": F.lit(LIVE_MARKET_ORDER_VOLUME),
                }
            )
        )

    def history(self, symbol: str | None = None) -> DataFrame:
        """Return snapshots for one or all symbols, with a 1-based ``recency``. An unknown symbol returns no rows."""
        snapshots = self._table.read()
        if symbol is not None:
            snapshots = snapshots.filter(
                (F.col("bucket") == _symbol_bucket(F.lit(symbol)))
                & (F.col("symbol") == symbol)
            )
        return self._newest(snapshots).drop("bucket")

    def latest(self, symbol: str | None = None) -> DataFrame:
        """Return the latest snapshot for ``symbol``, or for every symbol if omitted."""
        return self.history(symbol).filter(F.col("recency") == 1).drop("recency")

    def _newest(self, snapshots: DataFrame) -> DataFrame:
        return newest(snapshots, ["symbol"], SNAPSHOT_ORDER, self._keep)

    def _add(self, books: DataFrame) -> None:
        existing = self._table.read_for_update()
        dedup_key = ["symbol", *SNAPSHOT_ORDER]
        books = books.withColumn("bucket", _symbol_bucket(F.col("symbol")))
        incoming = books.select(
            *(F.col(field.name).cast(field.dataType) for field in existing.schema)
        )
        incoming, metrics = observed_checkpoint(
            self._newest(incoming).drop("recency"), buckets=F.collect_set("bucket")
        )
        if metrics.rows:
            merged = incoming.union(
                existing.filter(F.col("bucket").isin(metrics.buckets))
            )
            self._table.replace(
                self._newest(merged.dropDuplicates(dedup_key)).drop("recency"),
                metrics.buckets,
            )


def with_order_ids(snapshots: DataFrame) -> DataFrame:
    """Convert stored snapshots back to *books* by assigning positional order ids to levels that have none."""

    def fill_order_ids(side: str, first_id: Column) -> Column:
        return F.transform(
            side,
            lambda order, index: order.withField(
                "order_id", F.nvl(order["order_id"], first_id + index)
            ),
        )

    return snapshots.withColumns(
        {
            "bids": fill_order_ids("bids", F.lit(1)),
            "asks": fill_order_ids("asks", F.size("bids") + 1),
        }
    )

"""Maintain books over micro-batches of any size, with row count validation.

A stateful operator sends all of a symbol's rows in a batch through one task. Here each micro-batch goes through
``operators.replay`` instead, starting from the previous batch's closing books. Spark does the sorting, a task
holds one book and a few thousand events at a time, and a hot symbol is split into ranges, which its snapshots make
independent of each other.

Book state is stored in the job's checkpoint directory, versioned by batch ID, so a restart or a retried batch
reads the same opening state. Books retain all their levels and never expire.
"""

from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapewatch.kernels.books import Book
from tapewatch.operators.depth import EVENT_KEY
from tapewatch.operators.execution import broadcast_if_small, run_concurrently
from tapewatch.operators.replay import replay
from tapewatch.sources.storage import Location, observed_checkpoint
from tapewatch.sources.stores import IdempotentBatchSink, KeyedTable
from tapewatch.streaming.books import PASSED, REPEATED, unapplied_path


class RowCountMismatchError(RuntimeError):
    """Raised when a stream's output row counts do not sum to its input row count."""


@dataclass(frozen=True)
class BatchCounts:
    """A batch's row counts by outcome. Each count is observed in the pass that computes those rows."""

    batch_id: int
    received: int
    applied: int
    unapplied: int

    def record(self, spark: SparkSession, output_dir: str) -> None:
        """Write the counts for ``read_batch_counts``, or fail the batch if they do not reconcile."""
        if self.received != self.applied + self.unapplied:
            raise RowCountMismatchError(f"rows were lost or counted twice: {self}")
        Location(
            spark, f"{output_dir}/_side/counts/{self.batch_id:010d}.json"
        ).write_json(asdict(self))


def read_batch_counts(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the ``BatchCounts`` of every batch recorded under ``output_dir``."""
    schema = "batch_id bigint, received bigint, applied bigint, unapplied bigint"
    return spark.read.json(f"{output_dir}/_side/counts", schema, multiLine=True)


class OpeningBooks:
    """Each symbol's book state at the start of a batch."""

    def __init__(
        self,
        spark: SparkSession,
        book_type: type[Book],
        checkpoint_dir: str,
        batch_id: int,
    ):
        self._book_type = book_type
        self._batch_id = batch_id
        self._columns = {
            "symbol": "string",
            **dict.fromkeys(("seq", *book_type.TOTALS), "bigint"),
        }
        self._columns |= dict.fromkeys(("bids", "asks"), "array<bigint>")
        schema = ", ".join(map(" ".join, self._columns.items()))
        self._table = KeyedTable(spark, f"{checkpoint_dir}/books", ["symbol"], schema)
        self._books = self._table.before(batch_id)
        if self._books is not None:
            self._books, self._seen = observed_checkpoint(self._books)

    def with_last_seq(self, events: DataFrame) -> DataFrame:
        """Add ``last_seq``, the last sequence number applied to each event's book; null for a new symbol."""
        if self._books is None:
            return events.withColumn("last_seq", F.lit(None).cast("long"))
        last_seqs = self._books.select("symbol", F.col("seq").alias("last_seq"))
        return events.join(
            broadcast_if_small(last_seqs, self._seen.rows), "symbol", "left"
        )

    def advance(self, events: DataFrame) -> tuple[DataFrame, int]:
        """Replay ``events`` onto the opening books and return the checkpointed result and its row count.

        The events must already be materialized, and each ``seq`` must exceed its book's ``last_seq``.
        """
        openings = self._books and self._books.join(
            events.select("symbol").distinct(), "symbol", "left_semi"
        )
        replayed, metrics = observed_checkpoint(
            replay(events, ["symbol"], ["seq"], self._book_type, openings=openings)
        )
        return replayed, metrics.rows

    def save(self, replayed: DataFrame) -> None:
        """Upsert the closing books from ``advance`` as the next batch's opening state."""
        self._table.upsert(
            replayed.filter(F.col("bids").isNotNull()).select(*self._columns),
            self._batch_id,
        )


def _find_unapplied_rows(incoming: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``columns`` and ``reason`` for rows that already have a reason or that duplicate an earlier ``_row``.

    ``incoming`` must be materialized. Duplicates are detected from the keys alone, so full events are shuffled only
    when a batch has too many duplicate keys to broadcast.
    """
    candidates = incoming.filter(F.col("reason").isNull())
    key_counts = candidates.groupBy(*EVENT_KEY).agg(
        F.min("_row").alias("_first"), F.count("*").alias("_copies")
    )
    duplicate_keys, metrics = observed_checkpoint(
        key_counts.filter("_copies > 1").drop("_copies")
    )
    duplicates = candidates.join(
        broadcast_if_small(duplicate_keys, metrics.rows), EVENT_KEY
    ).filter("_row != _first")
    stale = incoming.filter(F.col("reason").isNotNull()).select(*columns, "reason")
    return duplicates.select(*columns, F.lit(REPEATED).alias("reason")).union(stale)


@dataclass(frozen=True)
class SequencedBatchProcessor:
    """Applies events whose first arrivals are ordered per symbol across batches, but may be unordered within one.

    ``publish`` receives each batch's ``replay`` output, and ``encode`` adds the book type's input columns to the events.
    Duplicate and stale events are written in full to a side table; see ``books.read_unapplied_events``.
    """

    book_type: type[Book]
    publish: Callable[[DataFrame, int], None]
    output_dir: str
    checkpoint_dir: str
    encode: Callable[[DataFrame], DataFrame] = lambda events: events

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        seq = F.col("seq")
        last_seq = F.col("last_seq")
        books = OpeningBooks(spark, self.book_type, self.checkpoint_dir, batch_id)
        skip_reason = F.when(seq == last_seq, REPEATED).when(seq < last_seq, PASSED)
        incoming = books.with_last_seq(batch.filter(F.col("symbol").isNotNull()))
        incoming = incoming.withColumns(
            {"reason": skip_reason, "_row": F.monotonically_increasing_id()}
        )
        incoming, incoming_metrics = observed_checkpoint(incoming)

        (replayed, applied_count), (unapplied, unapplied_metrics) = run_concurrently(
            spark,
            lambda: books.advance(
                self.encode(incoming.filter(F.col("reason").isNull()))
            ),
            lambda: observed_checkpoint(
                _find_unapplied_rows(incoming, batch.columns).hint("rebalance")
            ),
        )
        BatchCounts(
            batch_id, incoming_metrics.rows, applied_count, unapplied_metrics.rows
        ).record(spark, self.output_dir)

        side_table = IdempotentBatchSink(spark, unapplied_path(self.output_dir))
        run_concurrently(
            spark,
            lambda: self.publish(replayed, batch_id),
            lambda: books.save(replayed),
            lambda: unapplied_metrics.rows and side_table.append(unapplied, batch_id),
        )
